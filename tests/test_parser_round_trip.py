"""Round trip: stored rows serialised in each provider's body shape parse back to the same rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fxlake.sources import providers
from fxlake.sources.tables import read_table
from tests.conftest import same_rows, tables_dir

FETCHED = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)


def _num(c):
    return F.format_string("%.6f", F.col(c))


def _bodies(rates, source):
    """One landed attempt per series-month, its body built with to_json (made up for the test)."""
    key = ["data_source", "currency_pair", F.date_trunc("month", "timestamp").alias("month")]
    day = F.date_format("timestamp", "yyyy-MM-dd")
    if source == "twelve_data":
        item = F.struct(F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss").alias("datetime"),
                        _num("open").alias("open"), _num("high").alias("high"), _num("low").alias("low"),
                        _num("close").alias("close"),
                        F.coalesce(F.format_string("%.0f", F.col("volume")), F.lit("")).alias("volume"))
        body = F.to_json(F.struct(F.array_sort(F.collect_list(F.struct("timestamp", item.alias("v"))))
                                  .alias("values")))
        agg = rates.groupBy(*key).agg(body.alias("raw"))
        agg = agg.withColumn("body", F.regexp_replace(F.regexp_replace(
            "raw", r'\{"timestamp":"[^"]*","v":', ""), r"\}\}", "}"))
    elif source == "alpha_vantage":
        fields = F.struct(_num("open").alias("1. open"), _num("high").alias("2. high"),
                          _num("low").alias("3. low"), _num("close").alias("4. close"))
        series = F.map_from_entries(F.collect_list(F.struct(day, fields)))
        agg = rates.groupBy(*key).agg(F.to_json(F.struct(series.alias("Time Series FX (Daily)"))).alias("body"))
    else:
        item = F.struct(day.alias("date"), F.split("currency_pair", "/")[0].alias("base"),
                        F.split("currency_pair", "/")[1].alias("quote"), F.col("close").alias("rate"))
        agg = rates.groupBy(*key).agg(F.to_json(F.collect_list(item)).alias("body"))
    ids = F.xxhash64("data_source", "currency_pair", "month")
    return agg.select(ids.alias("attempt_id"), F.lit("run").alias("run_id"), ids.alias("request_id"),
                      F.lit(source).alias("data_source"), F.lit(1).alias("attempt"),
                      F.split("currency_pair", "/")[0].alias("base"), F.split("currency_pair", "/")[1].alias("quote"),
                      F.lit(None).cast("timestamp").alias("since"), F.lit(FETCHED).alias("fetched_at"),
                      F.lit(5).cast("bigint").alias("latency_ms"), F.lit(None).cast("string").alias("error"),
                      "body")


def _round_trip(spark, stored_source, provider, cols):
    rates = read_table(spark, tables_dir("sf0.01"), "stored_rates").where(F.col("data_source") == stored_source)
    if provider in ("alpha_vantage", "ecb_via_frankfurter"):
        rates = rates.where(F.hour("timestamp") == 0)
    parsed = providers.canonical_rates(_bodies(rates, provider))
    want = rates.select("currency_pair", "timestamp", *[F.round(c, 6).alias(c) for c in cols])
    got = parsed.select("currency_pair", "timestamp", *[F.round(c, 6).alias(c) for c in cols])
    assert want.count() > 0
    assert same_rows(got.collect(), want.collect())


def test_twelve_data_round_trip(spark):
    _round_trip(spark, "twelve_data", "twelve_data", ["open", "high", "low", "close", "volume"])


def test_alpha_vantage_round_trip(spark):
    _round_trip(spark, "alpha_vantage", "alpha_vantage", ["open", "high", "low", "close"])


def test_ecb_round_trip(spark):
    _round_trip(spark, "ecb_via_frankfurter", "ecb_via_frankfurter", ["close"])
