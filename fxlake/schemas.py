"""Declared schemas of every table the engine reads or writes.

Times are UTC instants (``TIMESTAMP``), prices and volumes doubles.  Columns
are nullable so that raw inputs can hold bad rows; the required columns of
the stored tables are enforced by validation, not by Parquet.
"""

from pyspark.sql.types import (
    BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, D, T, L, I, B = StringType(), DoubleType(), TimestampType(), LongType(), IntegerType(), BooleanType()

RATE_FIELDS = [
    ("data_source", S), ("currency_pair", S), ("timestamp", T), ("source_kind", S),
    ("open", D), ("high", D), ("low", D), ("close", D), ("volume", D),
]

STORED_RATES = _schema(*RATE_FIELDS, ("provider_payload_hash", S), ("ingested_at", T), ("updated_at", T))

RATE_LANDING = _schema(
    ("landing_id", L), ("run_id", S), ("fetched_at", T), *RATE_FIELDS)

FETCH_ATTEMPTS = _schema(
    ("attempt_id", L), ("run_id", S), ("request_id", L), ("data_source", S), ("attempt", I),
    ("base", S), ("quote", S), ("since", T), ("fetched_at", T), ("latency_ms", L),
    ("error", S), ("body", S))

FETCH_REQUESTS = _schema(
    ("request_id", L), ("run_id", S), ("base", S), ("quote", S), ("since", T),
    ("require_ohlc", B), ("requested_at", T))

PROVIDER_REGISTRY = _schema(
    ("data_source", S), ("priority", I), ("supports_ohlc", B), ("supports_volume", B),
    ("supports_historical", B), ("frequency", S), ("requires_api_key", B))

INGESTION_WATERMARKS = _schema(
    ("data_source", S), ("currency_pair", S), ("watermark", T),
    ("last_successful_run_id", S), ("updated_at", T))

SEALED_ROOTS = _schema(
    ("batch_id", S), ("data_source", S), ("currency_pair", S), ("leaf_count", L),
    ("merkle_root", S), ("created_at", T))

QUARANTINE = _schema(
    ("quarantine_id", S), ("data_source", S), ("currency_pair", S), ("source_timestamp", T),
    ("failure_reason", S), ("payload", S), ("quarantined_at", T))

RUN_REPORT = _schema(
    ("run", L), ("run_id", S), ("requests", L), ("failed_requests", L), ("rejected_rows", L),
    ("inserted_rows", L), ("updated_rows", L), ("stored_rows", L), ("changed_series", L))

FALLBACK_RATES = _schema(("currency_pair", S), ("timestamp", T), ("close", D))

TABLES = {
    "stored_rates": STORED_RATES,
    "rate_landing": RATE_LANDING,
    "fetch_attempts": FETCH_ATTEMPTS,
    "fetch_requests": FETCH_REQUESTS,
    "provider_registry": PROVIDER_REGISTRY,
    "ingestion_watermarks": INGESTION_WATERMARKS,
    "sealed_roots": SEALED_ROOTS,
    "fallback_rates": FALLBACK_RATES,
    "quarantine": QUARANTINE,
}

STORED_COLUMNS = [f.name for f in STORED_RATES.fields]
RATE_COLUMNS = [name for name, _ in RATE_FIELDS]
