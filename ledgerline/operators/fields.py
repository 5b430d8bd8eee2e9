"""Which fields vendors send in their payloads, counted in the cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.normalize import DOC, with_parsed_payload


def _entries(value: Column, prefix: Column | None = None) -> Column:
    """The keys of an object variant with their values; keys begin with ``prefix`` and a dot."""
    pairs = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))

    def named(pair: Column) -> Column:
        field = pair["key"] if prefix is None else F.concat(prefix, F.lit("."), pair["key"])
        return F.struct(field.alias("field"), pair["value"].alias("value"))

    return F.transform(pairs, named)


def _is_object(entry: Column) -> Column:
    return F.schema_of_variant(entry["value"]).startswith("OBJECT")


def payload_fields(raw: DataFrame, levels: int) -> DataFrame:
    """One row per vendor, event type and field, nested down to ``levels``, in one scan.

    A field is the dotted path to a value that isn't an object; arrays are values. If payloads go deeper, there
    are rows whose field is null, and the caller has to ask for more levels.
    """
    left = F.col("left")
    rows = with_parsed_payload(raw).select("vendor", "event_type", "ingested_at", _entries(F.col(DOC)).alias("left"))
    rows = rows.withColumn("found", F.array().cast("array<struct<field:string,kind:string>>"))
    for _ in range(levels):
        leaves = F.transform(
            F.filter(left, lambda e: ~_is_object(e)),
            lambda e: F.struct(e["field"].alias("field"), F.regexp_extract(F.schema_of_variant(e["value"]), "^[A-Z]+", 0).alias("kind")),
        )
        inner = F.flatten(F.transform(F.filter(left, _is_object), lambda e: _entries(e["value"], e["field"])))
        rows = rows.select("vendor", "event_type", "ingested_at", F.concat("found", leaves).alias("found"), inner.alias("left"))
    deeper = F.when(F.size("left") > 0, F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("OBJECT").alias("kind"))))
    found = F.concat("found", F.coalesce(deeper, F.array().cast("array<struct<field:string,kind:string>>")))
    # A key with a dot in it can name the same field as a nested one: the event still counts once.
    once = F.transform(
        F.array_distinct(F.transform(found, lambda e: e["field"])),
        lambda field: F.struct(
            field.alias("field"),
            F.array_distinct(F.transform(F.filter(found, lambda e: e["field"].eqNullSafe(field)), lambda e: e["kind"])).alias("kinds"),
        ),
    )
    carried = rows.select("vendor", "event_type", "ingested_at", F.explode(once).alias("entry"))
    kinds = F.col("entry.kinds")

    def of_type(name: str, *raw_kinds: str) -> Column:
        return F.when(F.max(F.arrays_overlap(kinds, F.array(*map(F.lit, raw_kinds)))), F.lit(name))

    return carried.groupBy("vendor", "event_type", F.col("entry.field").alias("field")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.array_contains(kinds, "VOID")).alias("null_events"),
        F.concat_ws(
            ",",
            of_type("array", "ARRAY"),
            of_type("boolean", "BOOLEAN"),
            of_type("number", "BIGINT", "DECIMAL", "DOUBLE", "FLOAT"),
            of_type("string", "STRING"),
        ).alias("value_types"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    )
