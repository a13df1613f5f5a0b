"""Capability-aware provider failover over whole tables of requests and attempts.

Providers are tried in priority order, each up to ``max_attempts`` times; the
first usable response wins and providers are never mixed within a request.
Here the loop becomes aggregates: a request's winner is the minimum of
``(priority, attempt, fetched_at, attempt_id)`` over its usable considered
attempts, and its failure trail is the ordered list of the attempts before it.

The provider registry has one row per provider, so eligibility is a broadcast
equi-join on the capability a request needs (checked for size), not a
cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.config import maybe_broadcast, ts_lit

NO_PROVIDER = "No provider satisfies the requested capabilities"
ALL_FAILED = "All eligible providers failed: "
MAX_ATTEMPTS = 3
PROVIDER_LIMIT = 10_000  # registry rows above which the registry is not broadcast


# Capabilities a request may require, the registry flag that grants each, and its bit.
CAPABILITIES = (("require_ohlc", "supports_ohlc", 1), ("require_volume", "supports_volume", 2),
                ("require_historical", "supports_historical", 4))


def _mask(df: DataFrame, pairs) -> Column:
    """Bit mask of the boolean columns in ``pairs`` that are true (absent columns count as false)."""
    bits = [F.when(F.coalesce(F.col(c), F.lit(False)), F.lit(bit)).otherwise(F.lit(0))
            for c, bit in pairs if c in df.columns]
    out = F.lit(0)
    for b in bits:
        out = out.bitwiseOR(b)
    return out


def _offers(registry: DataFrame) -> DataFrame:
    """Each provider once per subset of its capabilities, keyed by that subset's bit mask.

    A request then joins on the mask of what it requires: an equi-join on a
    registry of at most eight rows per provider, not a cross join.
    """
    supported = _mask(registry, [(grant, bit) for _, grant, bit in CAPABILITIES])
    every = F.sequence(F.lit(0), F.lit(sum(bit for _, _, bit in CAPABILITIES)))
    offers = (registry.select("data_source", "priority", supported.alias("_has"), F.explode(every).alias("_need"))
              .where((F.col("_need").bitwiseAND(F.bitwise_not(F.col("_has")))) == 0)
              .select("_need", "data_source", "priority"))
    return maybe_broadcast(offers, PROVIDER_LIMIT)


def eligible_providers(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per eligible ``(request_id, data_source)`` with priority; an error row otherwise.

    A provider is eligible when it has every capability the request requires:
    ``require_ohlc``, and ``require_volume`` / ``require_historical`` when the
    requests carry those columns.
    """
    need = _mask(requests, [(req, bit) for req, _, bit in CAPABILITIES])
    req = requests.select("request_id", need.alias("_need"))
    joined = req.join(_offers(registry), "_need", "left")
    return joined.select(
        "request_id", "data_source", "priority",
        F.when(F.col("data_source").isNull(), F.lit(NO_PROVIDER)).alias("error"))


def considered_attempts(eligible: DataFrame, parsed: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Attempts of an eligible provider numbered 1..max_attempts, with their priority."""
    elig = eligible.where(F.col("data_source").isNotNull()).select("request_id", "data_source", "priority")
    att = parsed.where(F.col("attempt").between(1, max_attempts))
    return att.join(elig, ["request_id", "data_source"], "inner").withColumn(
        "_order", F.struct("priority", "attempt", "fetched_at", "attempt_id"))


def winners(considered: DataFrame) -> DataFrame:
    """Per request, the first usable considered attempt in ``(priority, attempt)`` order."""
    usable = considered.where(F.col("outcome").isNull())
    best = usable.groupBy("request_id").agg(F.min("_order").alias("_win"))
    return best.select("request_id", F.col("_win"), F.col("_win.attempt_id").alias("win_attempt_id"))


def resolve_failover(requests: DataFrame, eligible: DataFrame, considered: DataFrame) -> DataFrame:
    """Per request: status 'ok' with the winner, 'no_eligible_provider' or 'all_failed'."""
    won = winners(considered)
    wins = (considered.join(won, (considered.request_id == won.request_id)
                            & (considered.attempt_id == won.win_attempt_id), "left_semi")
            .select("request_id", "data_source", "attempt_id", "attempt"))
    has_eligible = (eligible.groupBy("request_id")
                    .agg(F.count("data_source").alias("_n_eligible")))
    out = (requests.select("request_id").join(has_eligible, "request_id", "left")
           .join(wins, "request_id", "left"))
    status = (F.when(F.col("attempt_id").isNotNull(), "ok")
              .when(F.coalesce(F.col("_n_eligible"), F.lit(0)) == 0, "no_eligible_provider")
              .otherwise("all_failed"))
    return out.select("request_id", status.alias("status"), "data_source", "attempt_id", "attempt")


def failure_trail(requests: DataFrame, eligible: DataFrame, considered: DataFrame) -> DataFrame:
    """Per request: ordered failures before the winner and the single error when none won.

    A request has at most (eligible providers x max_attempts) considered attempts,
    so its list is bounded by the retry policy.
    """
    won = winners(considered)
    failed = considered.where(F.col("outcome").isNotNull()).join(won, "request_id", "left")
    before = failed.where(F.col("_win").isNull() | (F.col("_order") < F.col("_win")))
    text = F.concat_ws(": ", F.col("data_source"), F.concat(F.lit("attempt "), F.col("attempt").cast("string")),
                       F.col("outcome"))
    trails = before.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_order").alias("o"), text.alias("t")))).alias("_trail"))
    has_eligible = eligible.groupBy("request_id").agg(F.count("data_source").alias("_n_eligible"))
    out = (requests.select("request_id").join(has_eligible, "request_id", "left")
           .join(trails, "request_id", "left").join(won, "request_id", "left"))
    failures = F.coalesce(F.transform("_trail", lambda x: x["t"]), F.array().cast("array<string>"))
    error = (F.when(F.col("_win").isNotNull(), F.lit(None).cast("string"))
             .when(F.coalesce(F.col("_n_eligible"), F.lit(0)) == 0, F.lit(NO_PROVIDER))
             .otherwise(F.concat(F.lit(ALL_FAILED), F.array_join(failures, " | "))))
    no_eligible = F.coalesce(F.col("_n_eligible"), F.lit(0)) == 0
    failures = F.when(no_eligible, F.array().cast("array<string>")).otherwise(failures)
    return out.select("request_id", failures.alias("failures"), error.alias("error"))


def provider_health(attempts: DataFrame, registry: DataFrame, as_of, threshold: int = 3,
                    cooldown_seconds: int = 3600) -> DataFrame:
    """Down after ``threshold`` transport failures since the last success, while the newest is recent."""
    now = ts_lit(as_of)
    att = attempts.dropDuplicates(["attempt_id"]).where(F.col("fetched_at") <= now)
    failure = F.col("error").isNotNull()
    last_ok = att.groupBy("data_source").agg(
        F.max(F.when(~failure, F.col("fetched_at"))).alias("last_success_at"))
    last_ok = maybe_broadcast(last_ok, PROVIDER_LIMIT)
    since_ok = att.join(last_ok, "data_source", "left").groupBy("data_source").agg(
        F.first("last_success_at").alias("last_success_at"),
        F.count_if(failure & (F.col("last_success_at").isNull()
                              | (F.col("fetched_at") > F.col("last_success_at")))).alias("failures_since_success"),
        F.max(F.when(failure, F.col("fetched_at"))).alias("last_failure_at"))
    out = registry.select("data_source").join(since_ok, "data_source", "left")
    fails = F.coalesce(F.col("failures_since_success"), F.lit(0)).cast("bigint")
    recent = (F.unix_micros(now) - F.unix_micros(F.col("last_failure_at"))) <= cooldown_seconds * 1_000_000
    down = (fails >= threshold) & F.coalesce(recent, F.lit(False))
    return out.select("data_source", "last_success_at", fails.alias("failures_since_success"),
                      "last_failure_at", down.alias("is_down"))


def select_provider(requests: DataFrame, eligible: DataFrame, health: DataFrame) -> DataFrame:
    """The first eligible provider that is not down, or why there is none."""
    up = maybe_broadcast(health.select("data_source", "is_down"), PROVIDER_LIMIT)
    cand = eligible.join(up, "data_source", "left")
    available = ~F.coalesce(F.col("is_down"), F.lit(False))
    per = cand.groupBy("request_id").agg(
        F.count("data_source").alias("_n"),
        F.min(F.when(available & F.col("data_source").isNotNull(),
                     F.struct("priority", "data_source"))).alias("_best"))
    out = requests.select("request_id").join(per, "request_id", "left")
    status = (F.when(F.coalesce(F.col("_n"), F.lit(0)) == 0, "no_eligible_provider")
              .when(F.col("_best").isNull(), "all_down").otherwise("ok"))
    return out.select("request_id", F.col("_best.data_source").alias("data_source"), status.alias("status"))
