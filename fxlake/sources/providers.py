"""Parsers for landed provider responses.

``fetch_attempts`` holds one row per call to a provider: a transport ``error``
or the raw JSON ``body``.  Each distinct attempt is parsed once, by the parser
of its ``data_source``, into an array of canonical rows, so classification,
the ``since`` rule and validation are array expressions on one row per
attempt and only the rows that are needed get exploded.

The pair always comes from the request (upper-cased base and quote), never
from the body.  Numbers are read from text: a value that is not a plain
decimal number (``''``, ``'N/A'``, ``'1,2345'``) becomes NULL without costing
the rest of the row or the body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, MapType, StringType, StructField, StructType,
)

from fxlake.functions.pairs import normalize_pair, request_pair
from fxlake.functions.validation import failure_reason

ALPHA_VANTAGE = "alpha_vantage"
TWELVE_DATA = "twelve_data"
EXCHANGE_RATE_API = "exchange_rate_api"
ECB = "ecb_via_frankfurter"
SOURCES = (ALPHA_VANTAGE, TWELVE_DATA, EXCHANGE_RATE_API, ECB)

# JSON keys the adapters read, as the providers spell them.
AV_SERIES = "Time Series FX (Daily)"
AV_FIELDS = {"open": "1. open", "high": "2. high", "low": "3. low", "close": "4. close"}

_S = StringType()
# Entries are read as JSON text first and parsed one by one, so an entry of the
# wrong shape costs its own fields and not the body.
AV_SCHEMA = StructType([StructField(AV_SERIES, MapType(_S, _S))])
AV_ENTRY = MapType(_S, _S)
TD_SCHEMA = StructType([StructField("values", ArrayType(_S))])
TD_ENTRY = StructType([StructField(n, _S) for n in ("datetime", "open", "high", "low", "close", "volume")])
ERA_SCHEMA = StructType([StructField("time_last_update_unix", _S),
                         StructField("conversion_rates", MapType(_S, _S))])
ECB_SCHEMA = ArrayType(_S)
ECB_ENTRY = StructType([StructField(n, _S) for n in ("date", "base", "quote", "rate")])

PLAIN_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

ROW_FIELDS = ["position", "timestamp", "source_kind", "open", "high", "low", "close", "volume"]
CANONICAL = ["attempt_id", "position", "fetched_at", "since", "data_source", "currency_pair",
             "timestamp", "source_kind", "open", "high", "low", "close", "volume"]


def number(text: Column) -> Column:
    """A decimal number written as text, or NULL when it is not one."""
    return F.when(text.rlike(PLAIN_NUMBER), F.trim(text).try_cast("double"))


def _row(position, timestamp, kind, open_, high, low, close, volume) -> Column:
    null = F.lit(None).cast("double")
    vals = [open_, high, low, close, volume]
    return F.struct(
        position.cast("int").alias("position"), timestamp.alias("timestamp"),
        F.lit(kind).alias("source_kind"),
        *[(null if v is None else v).alias(n)
          for v, n in zip(vals, ["open", "high", "low", "close", "volume"])])


def _date(text: Column) -> Column:
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))


def _datetime(text: Column) -> Column:
    """An ISO date, or date and time with an optional fraction and offset (``Z``, ``+02:00`` or ``+0200``)."""
    full = text.rlike(r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d:?\d\d)?$")
    with_colon = F.regexp_replace(text, r"(:\d\d(?:\.\d+)?[+-]\d\d)(\d\d)$", "$1:$2")
    return F.when(full, with_colon.try_cast("timestamp")).otherwise(_date(text))


def is_json(body: Column) -> Column:
    """Whether a body is one JSON value; repeated keys are allowed.

    Inside brackets it must be the only element, and inside braces a value:
    either wrapping alone would let a stray closing sign of its own kind pass.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.coalesce(alone & F.json_object_keys(F.concat(F.lit('{"v":'), body, F.lit("}"))).isNotNull(), F.lit(False))


def _is_object(body: Column) -> Column:
    return body.rlike(r"^\s*\{")


def _is_array(body: Column) -> Column:
    return body.rlike(r"^\s*\[")


def _alpha_vantage(body: Column, series: Column):
    shape = F.when(~_is_object(body) | F.coalesce(F.size(series) <= 0, F.lit(True)), "no_series")
    # A repeated date key counts once: in its first place, with its last value.
    keys, all_entries = F.array_distinct(F.map_keys(series)), F.map_entries(series)
    once = F.when(F.size(keys) == F.size(all_entries), all_entries).otherwise(F.transform(keys, lambda k: F.struct(
        k.alias("key"), F.element_at(F.filter(all_entries, lambda e: e["key"] == k), -1)["value"].alias("value"))))
    entries = F.transform(once, lambda e: F.struct(
        e["key"].alias("day"), F.from_json(e["value"], AV_ENTRY).alias("bar")))
    rows = F.transform(entries, lambda e, i: _row(
        i, _date(e["day"]), "ohlc",
        *[number(F.try_element_at(e["bar"], F.lit(AV_FIELDS[f]))) for f in ("open", "high", "low", "close")],
        None))
    return shape, rows


def _twelve_data(body: Column, values: Column):
    shape = F.when(~_is_object(body) | F.coalesce(F.size(values) <= 0, F.lit(True)), "no_values")
    rows = F.transform(F.transform(values, lambda v: F.from_json(v, TD_ENTRY)), lambda v, i: _row(
        i, _datetime(v["datetime"]), "ohlc", number(v["open"]), number(v["high"]),
        number(v["low"]), number(v["close"]), number(v["volume"])))
    return shape, rows


def _exchange_rate_api(body: Column, parsed: Column, quote: Column, fetched_at: Column):
    rates = parsed["conversion_rates"]
    has_quote = F.coalesce(_is_object(body) & F.map_contains_key(rates, F.upper(quote)), F.lit(False))
    epoch = number(parsed["time_last_update_unix"])
    moment = F.when(epoch.isNull() | (epoch == 0), fetched_at).otherwise(F.timestamp_seconds(epoch))
    close = number(F.try_element_at(rates, F.upper(quote)))
    shape = F.when(~has_quote, "no_quote")
    rows = F.when(has_quote, F.array(_row(F.lit(0), moment, "reference_rate", None, None, None, close, None)))
    return shape, rows


def _ecb(body: Column, items: Column, quote: Column):
    want = F.upper(quote)
    tagged = F.transform(F.transform(items, lambda v: F.from_json(v, ECB_ENTRY)), lambda v, i: F.struct(
        (v["quote"] == want).alias("_keep"),
        _row(i, _date(v["date"]), "reference_rate", None, None, None, number(v["rate"]), None).alias("_r")))
    rows = F.transform(F.filter(tagged, lambda t: F.coalesce(t["_keep"], F.lit(False))), lambda t: t["_r"])
    shape = F.when(~_is_array(body), "wrong_shape").when(F.coalesce(F.size(rows) <= 0, F.lit(True)), "no_rows")
    return shape, rows


def _row_type():
    from pyspark.sql.types import DoubleType, IntegerType, TimestampType
    return StructType([
        StructField("position", IntegerType()), StructField("timestamp", TimestampType()),
        StructField("source_kind", _S),
        *[StructField(n, DoubleType()) for n in ("open", "high", "low", "close", "volume")]])


def _since_keeps(source: Column, since: Column, r: Column) -> Column:
    """The provider's inclusive lower bound on one parsed row (a struct)."""
    by_day = F.to_date(r["timestamp"]) >= F.to_date(since)
    bounded = (F.when(source == ALPHA_VANTAGE, r["timestamp"] >= since)
               .when(source.isin(TWELVE_DATA, ECB), by_day)
               .otherwise(F.lit(True)))
    return F.coalesce(since.isNull() | bounded, F.lit(False))


def _row_reason(pair: Column, source: Column, r: Column) -> Column:
    return failure_reason(pair, source, r["timestamp"], r["source_kind"], r["open"], r["high"],
                          r["low"], r["close"], r["volume"])


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """One row per ``attempt_id``; rows landed twice are identical copies."""
    return attempts.dropDuplicates(["attempt_id"])


def parsed_attempts(attempts: DataFrame, dedup: bool = True, strict: bool = False) -> DataFrame:
    """Distinct attempts with their parse, classification and row counts.

    Adds ``currency_pair`` (from the request), ``_rows`` (every parsed row),
    ``_kept`` (rows passing the ``since`` rule, each with ``failure_reason``),
    ``outcome`` (NULL when usable, else why not), ``row_count`` and
    ``valid_row_count``.  ``dedup=False`` skips the de-duplication for callers
    whose aggregate already ignores copies.  By default a response is usable
    when one valid row remains (invalid rows go to quarantine); ``strict=True``
    fails the whole response on its first invalid row instead.
    """
    body, ds, quote = F.col("body"), F.col("data_source"), F.col("quote")
    # Parse each body once, by its own source's schema, in its own column;
    # everything below reads these columns.
    a = (distinct_attempts(attempts) if dedup else attempts).withColumn(
        "_ok", F.col("error").isNull() & is_json(body))
    ok = F.col("_ok")
    a = a.select(
        "*",
        F.when(ok & (ds == ALPHA_VANTAGE), F.from_json(body, AV_SCHEMA)[AV_SERIES]).alias("_av"),
        F.when(ok & (ds == TWELVE_DATA), F.from_json(body, TD_SCHEMA)["values"]).alias("_td"),
        F.when(ok & (ds == EXCHANGE_RATE_API), F.from_json(body, ERA_SCHEMA)).alias("_era"),
        F.when(ok & (ds == ECB) & _is_array(body), F.from_json(body, ECB_SCHEMA)).alias("_ecb"))
    parsers = {
        ALPHA_VANTAGE: _alpha_vantage(body, F.col("_av")),
        TWELVE_DATA: _twelve_data(body, F.col("_td")),
        EXCHANGE_RATE_API: _exchange_rate_api(body, F.col("_era"), quote, F.col("fetched_at")),
        ECB: _ecb(body, F.col("_ecb"), quote),
    }
    shape = rows = None
    for source, (s, r) in parsers.items():
        shape = F.when(ds == source, s) if shape is None else shape.when(ds == source, s)
        rows = F.when(ds == source, r) if rows is None else rows.when(ds == source, r)
    usable_body = ok
    empty = F.array().cast(ArrayType(_row_type()))
    a = a.withColumn("currency_pair", request_pair(F.col("base"), quote))
    a = a.withColumn("_shape", F.when(usable_body, shape))
    a = a.withColumn("_rows", F.when(usable_body & F.col("_shape").isNull(), F.coalesce(rows, empty))
                     .otherwise(empty))
    a = a.drop("_av", "_td", "_era", "_ecb")
    pair = normalize_pair(F.col("currency_pair"))
    kept = F.transform(
        F.filter("_rows", lambda r: _since_keeps(ds, F.col("since"), r)),
        lambda r: F.struct(*[r[f].alias(f) for f in ROW_FIELDS],
                           _row_reason(pair, ds, r).alias("failure_reason")))
    a = a.withColumn("_kept", kept)
    a = a.withColumn("row_count", F.size("_kept").cast("bigint"))
    a = a.withColumn("valid_row_count", F.size(F.filter("_kept", lambda r: r["failure_reason"].isNull()))
                     .cast("bigint"))
    outcome = (F.when(F.col("error").isNotNull(), F.col("error"))
               .when(~usable_body, "invalid_json")
               .when(F.col("_shape").isNotNull(), F.col("_shape"))
               .when(F.col("row_count") == 0, "empty_response")
               .when(F.col("valid_row_count") == 0, "no_valid_rows"))
    if strict:
        first_bad = F.filter("_kept", lambda r: r["failure_reason"].isNotNull())[0]["failure_reason"]
        outcome = outcome.when(F.col("valid_row_count") < F.col("row_count"), F.concat(F.lit("invalid_row: "), first_bad))
    return a.withColumn("outcome", outcome)


def classify_attempts(attempts: DataFrame, strict: bool = False) -> DataFrame:
    """Every distinct attempt's outcome (NULL when usable) and row counts."""
    return parsed_attempts(attempts, strict=strict).select("attempt_id", "data_source", "outcome", "row_count",
                                            "valid_row_count")


def _explode(parsed: DataFrame, array_col: str, extra=()) -> DataFrame:
    cols = ["attempt_id", "fetched_at", "since", "data_source", "currency_pair", *extra]
    return parsed.select(*cols, F.inline(array_col))


def canonical_rates(attempts: DataFrame) -> DataFrame:
    """Every parsed row of every distinct attempt, with the attempt attached."""
    parsed = parsed_attempts(attempts).where(F.col("data_source").isin(*SOURCES))
    return _explode(parsed, "_rows").select(*CANONICAL)


def filter_since(attempts: DataFrame) -> DataFrame:
    """Canonical rows kept by their provider's inclusive ``since`` bound."""
    parsed = parsed_attempts(attempts).where(F.col("data_source").isin(*SOURCES))
    return _explode(parsed, "_kept").select(*CANONICAL)


def _source_rows(attempts: DataFrame, source: str, with_position: bool) -> DataFrame:
    rows = canonical_rates(attempts.where(F.col("data_source") == source))
    cols = ["attempt_id", *(["position"] if with_position else []), "data_source", "currency_pair",
            "timestamp", "source_kind", "open", "high", "low", "close", "volume"]
    return rows.select(*cols)


def parse_alpha_vantage(attempts: DataFrame) -> DataFrame:
    return _source_rows(attempts, ALPHA_VANTAGE, with_position=True)


def parse_twelve_data(attempts: DataFrame) -> DataFrame:
    return _source_rows(attempts, TWELVE_DATA, with_position=True)


def parse_exchange_rate_api(attempts: DataFrame) -> DataFrame:
    return _source_rows(attempts, EXCHANGE_RATE_API, with_position=False)


def parse_ecb(attempts: DataFrame) -> DataFrame:
    return _source_rows(attempts, ECB, with_position=True)
