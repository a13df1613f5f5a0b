"""Currency-pair spelling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed pair: three letters A-Z, a slash, three letters A-Z, nothing after
# (\z, unlike $, does not match before a final newline).
PAIR_PATTERN = r"^[A-Z]{3}/[A-Z]{3}\z"


def normalize_pair(pair: Column) -> Column:
    """Upper-case, turn '-' and '_' into '/', and split a six-letter code 3 + 3.

    White space is not trimmed and other characters are kept, so the result is
    only a spelling fix; :func:`is_well_formed` decides whether it is valid.
    Applying it twice gives the same result as once.  NULL stays NULL.
    """
    slashed = F.translate(F.upper(pair), "-_", "//")
    return (F.when(~slashed.contains("/") & (F.length(slashed) == 6),
                   F.concat(F.substring(slashed, 1, 3), F.lit("/"), F.substring(slashed, 4, 3)))
            .otherwise(slashed))


def is_well_formed(pair: Column) -> Column:
    """True when ``pair`` is exactly BASE/QUOTE; false for NULL."""
    return F.coalesce(pair.rlike(PAIR_PATTERN), F.lit(False))


def request_pair(base: Column, quote: Column) -> Column:
    """The pair a fetch asked for: upper-cased base, '/', upper-cased quote."""
    return F.concat(F.upper(base), F.lit("/"), F.upper(quote))
