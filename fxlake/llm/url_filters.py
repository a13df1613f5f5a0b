"""URL filters: host and path rules first, then a list of blocked pages.

The list becomes a blocked Bloom filter, a small table with one row of 256 bits
per block.  Looking a URL up touches one row.  The few that may be listed are
settled by an exact join with the list, which removes false positives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.config import maybe_broadcast
from fxlake.llm.text import lower_ascii

BITS_PER_URL = 16
_WORDS = 4  # of 64 bits in each block; a URL sets one bit in each


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host, path and query, without scheme, ``www.``, fragment, tracking parameters or a last slash.

    NULL for a URL without a host, which can't be listed.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(r"^(utm_\w+|ref|fbclid|gclid)(=|$)")))
    page = F.concat(F.regexp_replace(url_host(url), r"^www\.|:(80|443)$", ""), F.regexp_replace(url_path(url), "/+$", ""))
    return F.when(url_host(url) != "", F.concat(page, F.when(F.size(kept) > 0, F.concat(
        F.lit("?"), F.array_join(kept, "&"))).otherwise("")))


def _bits(url: Column) -> list[Column]:
    """One bit for each word of the URL's block, from separate parts of a hash."""
    h = F.xxhash64(url, F.lit("bits"))
    return [F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
        for i in range(_WORDS)]


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """The blocked Bloom filter of the column ``listed_url``: rows (block, w0 .. w3)."""
    words = listed.select(F.pmod(F.xxhash64("listed_url"), F.lit(blocks)).alias("block"),
                          *[b.alias(f"b{i}") for i, b in enumerate(_bits(F.col("listed_url")))])
    return words.groupBy("block").agg(*[F.bit_or(f"b{i}").alias(f"w{i}") for i in range(_WORDS)])


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits as a struct (rule, verdict), or NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def filter_urls(pages: DataFrame, blocked: DataFrame, rules=RULES) -> DataFrame:
    """Rows (page_id, host, path, rule, verdict), one per page.

    ``blocked`` has a column ``url``.  A page that no rule fits is blocked when
    the canonical form of its URL is that of a blocked one.  URLs that are NULL
    or have no ``://`` have neither host nor path and are allowed.
    """
    listed = (blocked.select(canonical_url(F.col("url")).alias("listed_url")).where("listed_url IS NOT NULL").distinct())
    blocks = listed.count() * BITS_PER_URL // (64 * _WORDS) + 1
    url = F.col("url")
    asked = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"),
                         canonical_url(url).alias("page_url"))
    asked = asked.select("*", matching_rule(F.col("host"), F.col("path"), rules).alias("fit"),
                         F.pmod(F.xxhash64("page_url"), F.lit(blocks)).alias("block"))
    possible = F.col("fit").isNull() & F.col("w0").isNotNull()
    for i, bit in enumerate(_bits(F.col("page_url"))):
        possible = possible & (F.col(f"w{i}").bitwiseAND(bit) != 0)
    # Pages that can't be listed get keys of their own, which match nothing and spread evenly.
    key = F.when(possible, F.col("page_url")).otherwise(F.concat(F.lit(" "), F.xxhash64("page_id", "page_url").cast("string")))
    seen = asked.join(maybe_broadcast(bloom_filter(listed, blocks)), "block", "left").select("page_id", "host", "path", "fit", key.alias("key"))
    found = seen.join(maybe_broadcast(listed), F.col("key") == F.col("listed_url"), "left")
    by_list = F.when(F.col("listed_url").isNotNull(), "block").otherwise("allow")
    return found.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                        F.coalesce("fit.verdict", by_list).alias("verdict"))
