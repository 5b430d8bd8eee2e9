"""Structured Streaming jobs: restartable feed ingestion, live event counts, streaming normalisation.

Each job reads its source as a file stream, keeps its progress in a
checkpoint folder and writes through ``foreachBatch`` into the same atomic
table store the batch jobs use. A micro-batch's writes are keyed by its batch
id, so when a restart replays a batch it replaces that batch's output instead
of adding to it.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgerline import schemas
from ledgerline.operators.normalize import keep_last, normalize_with_doc_id
from ledgerline.plans.jobs import Lake, ingest_live_feed
from ledgerline.sinks.fs import is_dir

STREAM_KEYS = schemas.ENTITY_KEYS

# Columns of the events a feed stream inserts: the raw envelope plus the line it came from.
LIVE_INSERT_SCHEMA = StructType(
    [f for f in schemas.RAW_EVENT.fields if f.name != "doc_id"]
    + [
        StructField("source_file", schemas.FEED_LINE["source_file"].dataType),
        StructField("line_no", schemas.FEED_LINE["line_no"].dataType),
    ]
)


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _run(query_builder, checkpoint: str):
    """Process everything available now, in as many micro-batches as the source splits it into."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files arriving under a folder; ``path`` may also name one file in a folder.

    A table named ``<name>.parquet`` can be either: one file, or a folder of part files.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path.endswith(".parquet") and not is_dir(spark, path):
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream with this checkpoint; it outlives restarts."""
    about = spark.read.text(f"{checkpoint}/metadata").first()["value"]
    return json.loads(about)["id"]


def live_ingest_stream(
    lake: Lake, feed_path: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Ingest feed files as a restartable stream into the raw store; returns the events that this stream inserted.

    Each micro-batch runs the batch admission rules at its own processing
    time. The duplicate check is an anti-join against the whole store (no
    watermark), so an event id is never inserted twice and late events are
    always kept.
    """
    spark = lake.spark

    def load_prefix() -> str:
        return f"stream-{stream_id(spark, checkpoint)}-"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_live_feed(lake, batch, _now(), load_id=f"{load_prefix()}{batch_id:09d}")

    stream = file_stream(spark, feed_path, schemas.FEED_LINE, max_files)
    _run(stream.writeStream.foreachBatch(per_batch), checkpoint)
    own = [load for load in lake.store.loads("raw_events") if load.startswith(load_prefix())]
    inserted = lake.store.read_loads("raw_events", own)
    if inserted is None:
        return spark.createDataFrame([], LIVE_INSERT_SCHEMA)
    return inserted.select(*LIVE_INSERT_SCHEMA.fieldNames())


def stream_event_counts(lake: Lake, raw_path: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Running raw-event counts per (arrival day, vendor, event type), restartable.

    A stateful aggregation without a watermark: rows arriving late for an
    earlier day still count in that day. State holds one row per group
    (days x vendors x types), not per event. Each batch rewrites the small
    result table as one snapshot.
    """
    spark = lake.spark
    counts = (
        file_stream(spark, raw_path, schemas.RAW_EVENT, max_files)
        .groupBy(F.to_date("ingested_at").alias("ingest_date"), "vendor", "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        lake.store.replace("stream_event_counts", batch)

    _run(counts.writeStream.outputMode("complete").foreachBatch(per_batch), checkpoint)
    current = lake.store.read("stream_event_counts")
    return spark.createDataFrame([], counts.schema) if current is None else current


def stream_transform(
    lake: Lake, raw_path: str, checkpoint: str, entities: tuple[str, ...] = ("orders",), max_files: int | None = None
) -> dict[str, DataFrame]:
    """Normalise raw events as a stream into silver tables kept current by key.

    Each micro-batch appends only its own normalised rows, tagged with the raw
    document that produced them, as one load of a log-structured table; the
    current table is the last row per key by document id over all loads.
    Writes therefore grow with the batch, not with the table, and a later
    event replaces an earlier one whatever the batch boundaries. The result
    equals the batch normalisation apart from ``_ingested_at`` (the
    processing time of the batch that wrote the winning row).
    """
    spark = lake.spark

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        run_ts = _now()
        for entity in entities:
            fresh = normalize_with_doc_id(batch, entity, run_ts)
            lake.store.append(f"stream_silver_{entity}", fresh, f"batch-{stream_id(spark, checkpoint)}-{batch_id:09d}")

    stream = file_stream(spark, raw_path, schemas.RAW_EVENT, max_files)
    _run(stream.writeStream.foreachBatch(per_batch), checkpoint)
    return {entity: current_silver(lake, entity) for entity in entities}


def current_silver(lake: Lake, entity: str) -> DataFrame:
    """The current rows of a streamed silver table: last row per key by raw document id."""
    schema = schemas.ENTITY_SCHEMAS[entity]
    log_rows = lake.store.read(f"stream_silver_{entity}")
    if log_rows is None:
        return lake.spark.createDataFrame([], schema)
    latest = keep_last(log_rows, STREAM_KEYS[entity], order_col="_doc_id")
    return latest.select(*schema.fieldNames())


def compact_silver(lake: Lake, entity: str) -> DataFrame:
    """Rewrite a streamed silver table as one snapshot of its current rows (keeps ``_doc_id``)."""
    log_rows = lake.store.read(f"stream_silver_{entity}")
    if log_rows is None:
        return current_silver(lake, entity)
    latest = keep_last(log_rows, STREAM_KEYS[entity], order_col="_doc_id")
    lake.store.replace(f"stream_silver_{entity}", latest)
    return current_silver(lake, entity)
