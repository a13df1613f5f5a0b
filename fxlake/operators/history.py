"""What was known when: versions of landed observations and the rates known at an instant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.functions.pairs import request_pair
from fxlake.operators import series
from fxlake.operators.landing import KEY, VALUES, validated
from fxlake.operators.quality import seconds_between


def _valid(landing: DataFrame) -> DataFrame:
    return validated(landing).where(F.col("failure_reason").isNull()).withColumn("currency_pair", F.col("normalised_pair"))


def rate_version_history(landing: DataFrame, chunk_rows: int = series.CHUNK_ROWS) -> DataFrame:
    """Every version of each valid observation with the period in which it was the current one.

    A fetch starts a version when any value differs from the fetch before it.
    Of several rows of one fetch the largest landing id counts.  However often
    an observation was fetched, no task holds more than ``chunk_rows`` of it.
    """
    fetched = _valid(landing).groupBy(*KEY, "fetched_at").agg(F.max_by(F.struct(*VALUES), "landing_id").alias("now"))
    largest = series.largest_series(fetched, KEY)
    laid, lay = series.layout(fetched, 1, KEY, ["fetched_at"], chunk_rows, largest)
    laid = laid.withColumn("before", F.lag("now").over(lay.window()))
    starts = series.finish(laid, lay).where(~F.col("before").eqNullSafe(F.col("now"))).drop("before")
    numbered = series.ordinal(starts, KEY, ["fetched_at"], chunk_rows, largest).withColumn("version", F.col("_rn") + 1).drop("_rn")
    laid, lay = series.layout(numbered, 1, KEY, [F.desc("fetched_at")], chunk_rows, largest)
    ended = series.finish(laid.withColumn("valid_to", F.lag("fetched_at").over(lay.window())), lay)
    return ended.select(*KEY, F.col("version").cast("long"), F.col("fetched_at").alias("valid_from"), "valid_to", "now.*")


def known_rates(requests: DataFrame, landing: DataFrame) -> DataFrame:
    """For each request, the newest valid observation that every source had delivered for its pair by then.

    Rows are summed up by the hour of their arrival first.  A request is
    answered from the hours before its own and from the rows of its own hour,
    so no request meets more rows than that, however often its pair is asked for.
    """
    place = ["data_source", "currency_pair", "hour"]
    rows = _valid(landing).select("data_source", "currency_pair", F.col("fetched_at").alias("at"), F.struct(
        "timestamp", "fetched_at", "landing_id", "source_kind", "close").alias("known")).withColumn("hour", F.date_trunc("hour", "at"))
    sources = rows.select("data_source", "currency_pair").distinct()
    asked = requests.dropDuplicates(["request_id"]).select(
        "request_id", request_pair(F.col("base"), F.col("quote")).alias("currency_pair"), F.col("requested_at").alias("at"))
    asked = asked.join(sources, "currency_pair").withColumn("hour", F.date_trunc("hour", "at"))

    hours = rows.groupBy(*place).agg(F.max("known").alias("known")).unionByName(
        asked.select(*place).distinct(), allowMissingColumns=True).groupBy(*place).agg(F.max("known").alias("known"), F.count("*").alias("n"))
    earlier = Window.partitionBy("data_source", "currency_pair").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*place, F.max("known").over(earlier).alias("earlier"))

    same_hour = rows.join(asked.select(*place).distinct(), place, "left_semi").unionByName(asked, allowMissingColumns=True)
    until = Window.partitionBy(*place).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = same_hour.withColumn("known", F.max("known").over(until)).where(F.col("request_id").isNotNull()).join(hours, place)
    found = found.withColumn("known", F.greatest("known", "earlier")).where(F.col("known").isNotNull())
    return found.select("request_id", "data_source", "currency_pair", F.col("at").alias("requested_at"), "known.timestamp", "known.source_kind",
                        "known.close", "known.fetched_at", "known.landing_id",
                        seconds_between(F.col("at"), F.col("known.timestamp")).alias("age_seconds"))


def rejection_followup(landing: DataFrame) -> DataFrame:
    """Every observation with a rejected row, and whether it is missing, stands on an older version or was repaired."""
    rows = validated(landing).withColumn("currency_pair", F.col("normalised_pair")).withColumn("bad", F.col("failure_reason").isNotNull())
    newest = F.struct("fetched_at", "landing_id")
    seen = rows.groupBy(*KEY).agg(
        F.count_if("bad").alias("rejected_rows"), F.count_if(~F.col("bad")).alias("valid_rows"),
        F.max(F.when(F.col("bad"), F.struct("fetched_at", "landing_id", "failure_reason"))).alias("last"),
        F.max_by("bad", newest).alias("ends_bad"))
    status = F.when(F.col("valid_rows") == 0, "missing").when(F.col("ends_bad"), "outdated").otherwise("repaired")
    return seen.where("rejected_rows > 0").select(*KEY, "rejected_rows", "valid_rows", F.col("last.fetched_at").alias("last_rejected_at"),
                                                  F.col("last.failure_reason").alias("last_reason"), status.alias("status"))


def provider_outages(attempts: DataFrame, least: int = 3, chunk_rows: int = series.CHUNK_ROWS) -> DataFrame:
    """Every unbroken series of at least ``least`` failed calls of a provider, with its recovery.

    A failure's place among all calls less its place among the failures is the
    number of successes before it, which names its series; the success of that
    number ends it.  Places come from a global sort where a provider has many calls.
    """
    order = ["fetched_at", "attempt_id"]
    calls = attempts.dropDuplicates(["attempt_id"]).select("data_source", *order, "request_id", F.col("error").isNotNull().alias("failed"))
    placed = series.ordinal(calls, ["data_source"], order, chunk_rows).withColumnRenamed("_rn", "place")
    failures = series.ordinal(placed.where("failed"), ["data_source"], order, chunk_rows).withColumn("successes", F.col("place") - F.col("_rn"))
    ends = series.ordinal(placed.where("NOT failed"), ["data_source"], order, chunk_rows).select(
        "data_source", F.col("_rn").alias("successes"), F.col("fetched_at").alias("recovered_at"))
    outages = failures.groupBy("data_source", "successes").agg(
        F.min("fetched_at").alias("started_at"), F.max("fetched_at").alias("last_failure_at"), F.count("*").alias("failures"),
        F.count_distinct("request_id").alias("affected_requests")).where(F.col("failures") >= least)
    found = series.ordinal(outages.join(ends, ["data_source", "successes"], "left"), ["data_source"], ["successes"], chunk_rows)
    return found.select("data_source", (F.col("_rn") + 1).cast("long").alias("outage"), "started_at", "last_failure_at", "recovered_at",
                        "failures", "affected_requests")
