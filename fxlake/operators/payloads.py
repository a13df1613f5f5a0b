"""A catalogue of the fields and types in providers' responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.config import materialize, settled
from fxlake.sources.providers import is_json

_REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"
#: Field names that are data: dates and currency codes.
DATA_NAME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[A-Z]{3})\z"


def _kind(value: Column) -> Column:
    """object, array, string, boolean, null or number."""
    schema = F.schema_of_variant(value)
    kind = F.when(schema.startswith("OBJECT<"), "object").when(schema.startswith("ARRAY<"), "array")
    return kind.when(schema == "STRING", "string").when(schema == "BOOLEAN", "boolean").when(schema == "VOID", "null").otherwise("number")


def _parts(value: Column, kind: Column) -> Column:
    """The fields or elements right inside a value, each with its step of the path."""
    fields = F.map_entries(F.variant_get(value, "$", "map<string,variant>"))
    named = F.transform(fields, lambda f: F.struct(
        F.concat(F.lit("."), F.when(f["key"].rlike(DATA_NAME), "*").otherwise(f["key"])).alias("step"), f["value"].alias("part")))
    listed = F.transform(F.variant_get(value, "$", "array<variant>"), lambda e: F.struct(F.lit("[]").alias("step"), e.alias("part")))
    return F.when(kind == "object", named).when(kind == "array", listed)


def _levels(attempts: DataFrame) -> DataFrame:
    """Rows (attempt_id, data_source, fetched_at, path, value_type), one level of nesting after the other."""
    whole = attempts.where(F.col("error").isNull() & is_json(F.col("body"))).select(
        "attempt_id", "data_source", "fetched_at", F.lit("$").alias("path"), F.try_parse_json("body").alias("value"))
    found, values = None, whole.where(F.col("value").isNotNull())
    while True:
        level = materialize(values.withColumn("value_type", _kind(F.col("value"))), "payload-level")
        seen = level.drop("value").distinct()
        found = seen if found is None else found.unionByName(seen)
        inside = level.where(F.col("value_type").isin("object", "array"))
        if inside.isEmpty():
            return found
        values = inside.select("attempt_id", "data_source", "fetched_at", "path", F.inline(_parts(F.col("value"), F.col("value_type")))).select(
            "attempt_id", "data_source", "fetched_at", F.concat("path", "step").alias("path"), F.col("part").alias("value"))


def payload_drift(attempts: DataFrame) -> DataFrame:
    """Per source, path and type of value: in how many bodies it occurs, their share, and when first and last.

    A path is ``$`` for the whole body, then ``.name`` for a field, with dates and
    currency codes written ``*``, and ``[]`` for an element.  Of a name repeated in
    one object the last value counts.  Bodies that are no JSON are left out.
    """
    spark = attempts.sparkSession
    before = spark.conf.get(_REPEATED_NAMES)
    spark.conf.set(_REPEATED_NAMES, "true")
    try:
        found = settled(lambda: _levels(attempts).distinct(), "payload-paths")
    finally:
        spark.conf.set(_REPEATED_NAMES, before)
    bodies = found.where("path = '$'").groupBy("data_source").agg(F.count("*").alias("all"))
    return found.groupBy("data_source", "path", "value_type").agg(
        F.count("*").alias("bodies"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")
    ).join(bodies, "data_source").select(
        "data_source", "path", "value_type", "bodies", (F.col("bodies") / F.col("all")).alias("share"), "first_seen", "last_seen")
