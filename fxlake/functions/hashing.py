"""Content and lineage digests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARK = "\\N"  # the two characters backslash and N stand for a NULL field
REFERENCE_TAG = "ECB_REFERENCE_RATE"  # last field of every Merkle leaf text


def fixed10(x: Column) -> Column:
    """A number in plain notation with exactly ten decimals, ties away from zero; NULL stays NULL.

    (``format_string`` alone would write a NULL as the text ``null``, and a
    negative zero with its sign, though it equals zero.)
    """
    return F.when(x.isNotNull(), F.format_string("%.10f", F.when(x == 0, F.lit(0.0)).otherwise(x)))


def content_hash(kind: Column, open_: Column, high: Column, low: Column, close: Column,
                 volume: Column) -> Column:
    """SHA-256 hex of ``kind|open|high|low|close|volume``.

    Only these six fields tell a correction from a replay; numbers carry ten
    decimals and a NULL is written as backslash-N, so equal values always hash
    equally and a NULL never collides with a value.
    """
    parts = [F.coalesce(kind, F.lit(NULL_MARK))]
    parts += [F.coalesce(fixed10(c), F.lit(NULL_MARK)) for c in (open_, high, low, close, volume)]
    return F.sha2(F.concat_ws("|", *parts), 256)


def row_content_hash() -> Column:
    return content_hash(F.col("source_kind"), F.col("open"), F.col("high"), F.col("low"),
                        F.col("close"), F.col("volume"))


def leaf_text(timestamp: Column, pair: Column, close: Column) -> Column:
    """``yyyy-MM-dd|BASE|QUOTE|close with 10 decimals|ECB_REFERENCE_RATE``."""
    return F.concat_ws(
        "|", F.date_format(timestamp, "yyyy-MM-dd"), F.substring_index(pair, "/", 1),
        F.substring_index(pair, "/", -1), fixed10(close), F.lit(REFERENCE_TAG))


def hex_sha256(text: Column) -> Column:
    return F.sha2(text, 256)
