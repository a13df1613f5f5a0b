"""Extraction jobs: parse landed responses, resolve failover, report provider health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.config import fresh_dir
from fxlake.operators import failover as fo
from fxlake.operators import payloads
from fxlake.plans.tables import write_once
from fxlake.sources import providers
from fxlake.sources.tables import Tables

HEALTH_AS_OF = "2026-08-25T06:30:00Z"  # instant at which provider state is judged
HEALTH_THRESHOLD = 3
HEALTH_COOLDOWN_SECONDS = 3600


class Extraction:
    """Shared frames of one extraction: parsed attempts, eligibility and considered attempts.

    Attempts are parsed once and written (without their bodies) below
    ``work_dir``, or a fresh folder of the shared root; every later frame reads
    that table instead of parsing the bodies again.
    """

    def __init__(self, spark, tables_dir, max_attempts: int = fo.MAX_ATTEMPTS, attempts=None,
                 work_dir: str | None = None):
        t = Tables(spark, tables_dir)
        self.requests = t.fetch_requests
        self.registry = t.provider_registry
        self.attempts = t.fetch_attempts if attempts is None else attempts
        parsed = providers.parsed_attempts(self.attempts).drop("body", "_rows")
        self.parsed = write_once(parsed, work_dir or fresh_dir(spark, "parsed_attempts"))
        self.eligible = fo.eligible_providers(self.requests, self.registry)
        decision = self.parsed.select("attempt_id", "request_id", "data_source", "attempt", "fetched_at",
                                      "outcome")
        self.considered = fo.considered_attempts(self.eligible, decision, max_attempts)

    def resolved(self) -> DataFrame:
        return fo.resolve_failover(self.requests, self.eligible, self.considered)

    def trail(self) -> DataFrame:
        return fo.failure_trail(self.requests, self.eligible, self.considered)

    def winning_rows(self) -> DataFrame:
        """Rows of each request's winning attempt after its since rule, with failure reasons."""
        wins = self.resolved().where(F.col("status") == "ok").select("request_id", "attempt_id")
        won = self.parsed.join(wins, ["request_id", "attempt_id"], "inner")
        return won.select("request_id", "attempt_id", "data_source", "currency_pair", "fetched_at",
                          F.inline("_kept"))


def _attempts(spark, tables_dir) -> DataFrame:
    return Tables(spark, tables_dir).fetch_attempts


def parse_alpha_vantage(spark, tables_dir) -> DataFrame:
    return providers.parse_alpha_vantage(_attempts(spark, tables_dir))


def parse_twelve_data(spark, tables_dir) -> DataFrame:
    return providers.parse_twelve_data(_attempts(spark, tables_dir))


def parse_exchange_rate_api(spark, tables_dir) -> DataFrame:
    return providers.parse_exchange_rate_api(_attempts(spark, tables_dir))


def parse_ecb(spark, tables_dir) -> DataFrame:
    return providers.parse_ecb(_attempts(spark, tables_dir))


def classify_attempts(spark, tables_dir) -> DataFrame:
    return providers.classify_attempts(_attempts(spark, tables_dir))


def canonical_rates(spark, tables_dir) -> DataFrame:
    return providers.canonical_rates(_attempts(spark, tables_dir))


def filter_since(spark, tables_dir) -> DataFrame:
    return providers.filter_since(_attempts(spark, tables_dir))


def eligible_providers(spark, tables_dir) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fo.eligible_providers(t.fetch_requests, t.provider_registry)


def provider_health(spark, tables_dir, as_of=HEALTH_AS_OF, threshold=HEALTH_THRESHOLD,
                    cooldown_seconds=HEALTH_COOLDOWN_SECONDS) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fo.provider_health(t.fetch_attempts, t.provider_registry, as_of, threshold, cooldown_seconds)


def select_provider(spark, tables_dir, as_of=HEALTH_AS_OF, threshold=HEALTH_THRESHOLD,
                    cooldown_seconds=HEALTH_COOLDOWN_SECONDS) -> DataFrame:
    t = Tables(spark, tables_dir)
    health = fo.provider_health(t.fetch_attempts, t.provider_registry, as_of, threshold, cooldown_seconds)
    return fo.select_provider(t.fetch_requests, fo.eligible_providers(t.fetch_requests, t.provider_registry),
                              health)


def resolve_failover(spark, tables_dir, max_attempts=fo.MAX_ATTEMPTS) -> DataFrame:
    return Extraction(spark, tables_dir, max_attempts).resolved()


def failure_trail(spark, tables_dir, max_attempts=fo.MAX_ATTEMPTS) -> DataFrame:
    return Extraction(spark, tables_dir, max_attempts).trail()


def winning_rates(spark, tables_dir, max_attempts=fo.MAX_ATTEMPTS) -> DataFrame:
    rows = Extraction(spark, tables_dir, max_attempts).winning_rows()
    return rows.select("request_id", "attempt_id", "position", "data_source", "currency_pair", "timestamp",
                       "source_kind", "open", "high", "low", "close", "volume", "fetched_at",
                       "failure_reason")


def extract_with_failover(spark, tables_dir, max_attempts=fo.MAX_ATTEMPTS) -> DataFrame:
    """Per request: the winning provider, how many valid records it gave, and the failure trail."""
    ex = Extraction(spark, tables_dir, max_attempts)
    counts = ex.parsed.select("attempt_id", "valid_row_count")
    res = ex.resolved().join(counts, "attempt_id", "left")
    out = res.join(ex.trail(), "request_id", "left")
    ok = F.col("status") == "ok"
    return out.select(
        "request_id", "status", F.when(ok, F.col("data_source")).alias("data_source"),
        F.when(ok, F.coalesce(F.col("valid_row_count"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
        .alias("record_count"),
        "failures", "error")


def provider_win_share(spark, tables_dir, max_attempts=fo.MAX_ATTEMPTS) -> DataFrame:
    """Per provider and pair: requests it was tried for, requests it won, and its usable attempts.

    Counts only considered attempts (eligible provider, attempt within the cap),
    so the shares say how each provider performs where failover actually
    depends on it, which is what its priority should reflect.
    """
    ex = Extraction(spark, tables_dir, max_attempts)
    pairs = ex.parsed.select("attempt_id", "currency_pair")
    tried = ex.considered.join(pairs, "attempt_id")
    wins = ex.resolved().where(F.col("status") == "ok").select("request_id", F.col("data_source").alias("_winner"))
    per = tried.join(wins, "request_id", "left").groupBy("data_source", "currency_pair").agg(
        F.count_distinct("request_id").alias("requests_tried"),
        F.count_distinct(F.when(F.col("_winner") == F.col("data_source"), F.col("request_id")))
        .alias("requests_won"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("outcome").isNull()).alias("usable_attempts"))
    return per.select("data_source", "currency_pair", "requests_tried", "requests_won", "attempts",
                      "usable_attempts", (F.col("requests_won") / F.col("requests_tried")).alias("win_share"),
                      (F.col("usable_attempts") / F.col("attempts")).alias("usable_share"))


def latency_quantiles_approx(spark, tables_dir, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 call latency per provider (rank error about 1/accuracy)."""
    att = providers.distinct_attempts(_attempts(spark, tables_dir))
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    agg = att.groupBy("data_source").agg(F.count(F.lit(1)).alias("attempts"), q.alias("_q"))
    return agg.select("data_source", "attempts", *[F.col("_q")[i].cast("bigint").alias(n)
                                                   for i, n in enumerate(["p50_ms", "p95_ms", "p99_ms"])])


def provider_daily_success(spark, tables_dir) -> DataFrame:
    """Per provider and UTC day: calls, transport failures, usable responses and mean latency."""
    parsed = providers.parsed_attempts(_attempts(spark, tables_dir)).drop("_rows", "_kept")
    agg = parsed.groupBy("data_source", F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("error").isNotNull()).alias("transport_failures"),
        F.count_if(F.col("outcome").isNull()).alias("usable"),
        F.avg("latency_ms").alias("mean_latency_ms"))
    return agg.select("data_source", "day", "attempts", "transport_failures", "usable",
                      (F.col("usable") / F.col("attempts")).alias("usable_share"), "mean_latency_ms")


def payload_drift(spark, tables_dir) -> DataFrame:
    """Every field and type in the landed responses, so that a renamed, dropped or retyped one is noticed."""
    return payloads.payload_drift(_attempts(spark, tables_dir))


# Reference SQL (DuckDB, tables registered as views under their names).

ELIGIBLE_PROVIDERS_SQL = """
SELECT r.request_id, p.data_source, p.priority,
       CASE WHEN p.data_source IS NULL THEN 'No provider satisfies the requested capabilities' END AS error
FROM fetch_requests r LEFT JOIN provider_registry p ON (NOT r.require_ohlc OR p.supports_ohlc)
"""

PROVIDER_HEALTH_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM fetch_attempts
           WHERE fetched_at <= TIMESTAMPTZ '2026-08-25 06:30:00+00'),
s AS (SELECT data_source, max(fetched_at) FILTER (WHERE error IS NULL) AS last_success_at,
             max(fetched_at) FILTER (WHERE error IS NOT NULL) AS last_failure_at
      FROM a GROUP BY data_source),
f AS (SELECT a.data_source, count(*) FILTER (WHERE a.error IS NOT NULL
             AND (s.last_success_at IS NULL OR a.fetched_at > s.last_success_at)) AS n
      FROM a JOIN s USING (data_source) GROUP BY a.data_source)
SELECT p.data_source, s.last_success_at, coalesce(f.n, 0)::BIGINT AS failures_since_success, s.last_failure_at,
       coalesce(f.n, 0) >= 3 AND coalesce(epoch_us(TIMESTAMPTZ '2026-08-25 06:30:00+00')
                                          - epoch_us(s.last_failure_at) <= 3600000000, false) AS is_down
FROM provider_registry p LEFT JOIN s USING (data_source) LEFT JOIN f USING (data_source)
"""

LATENCY_COUNTS_SQL = """
SELECT data_source, count(*)::BIGINT AS attempts
FROM (SELECT DISTINCT ON (attempt_id) * FROM fetch_attempts) GROUP BY data_source
"""
