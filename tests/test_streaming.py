import os
import tempfile
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import normalize
from ledgerline.plans import catalog
from ledgerline.sources.tables import read_table
from ledgerline.streaming import jobs as streaming
from tests.conftest import data_dir


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet folders numbered by a hash of a column."""
    for i in range(parts):
        df.where(F.abs(F.hash("doc_id" if "doc_id" in df.columns else "line_no")) % parts == i).write.parquet(
            f"{folder}/part{i}"
        )


def _copy_parts(spark, src, dst, names):
    for name in names:
        spark.read.parquet(f"{src}/{name}").write.parquet(f"{dst}/{name}.parquet")


def test_stream_transform_restart_equals_batch(spark):
    folder = data_dir("sf0.001")
    raw = read_table(spark, folder, "raw_events")
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split_into_files(raw, staging, 3)
    incoming = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lake = catalog.lake_for(spark, folder, "test_stream_transform")
    checkpoint = f"{lake.root}/checkpoint"
    _copy_parts(spark, staging, incoming, ["part0"])
    streaming.stream_transform(lake, incoming, checkpoint, max_files=1)
    _copy_parts(spark, staging, incoming, ["part1", "part2"])
    got = streaming.stream_transform(lake, incoming, checkpoint, max_files=1)["orders"]
    expected = normalize.normalize_orders(raw)
    cols = [c for c in expected.columns if c != "_ingested_at"]
    assert got.select(cols).exceptAll(expected.select(cols)).count() == 0
    assert expected.select(cols).exceptAll(got.select(cols)).count() == 0
    compacted = streaming.compact_silver(lake, "orders")
    assert compacted.select(cols).exceptAll(got.select(cols)).count() == 0
    assert got.select(cols).exceptAll(compacted.select(cols)).count() == 0


def test_stream_event_counts_restart_counts_each_row_once(spark):
    folder = data_dir("odd")
    raw = read_table(spark, folder, "raw_events")
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split_into_files(raw, staging, 2)
    incoming = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lake = catalog.lake_for(spark, folder, "test_stream_counts")
    checkpoint = f"{lake.root}/checkpoint"
    _copy_parts(spark, staging, incoming, ["part0"])
    streaming.stream_event_counts(lake, incoming, checkpoint)
    _copy_parts(spark, staging, incoming, ["part1"])
    got = streaming.stream_event_counts(lake, incoming, checkpoint)
    expected = raw.groupBy(F.to_date("ingested_at").alias("ingest_date"), "vendor", "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_live_ingest_stream_restart_equals_batch(spark):
    folder = data_dir("sf0.001")
    feed = read_table(spark, folder, "feed_lines")
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, day_filter in enumerate([F.col("feed_date") <= "2025-03-11", F.col("feed_date") > "2025-03-11"]):
        feed.where(day_filter).write.parquet(f"{staging}/part{i}")
    incoming = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lake = catalog.lake_for(spark, folder, "test_live_stream")
    checkpoint = f"{lake.root}/checkpoint"
    _copy_parts(spark, staging, incoming, ["part0"])
    streaming.live_ingest_stream(lake, incoming, checkpoint)
    _copy_parts(spark, staging, incoming, ["part1"])
    got = streaming.live_ingest_stream(lake, incoming, checkpoint)
    batch = catalog.live_ingest(spark, folder)
    cols = ["event_id", "event_type", "event_time", "vendor", "payload", "source_file", "line_no"]
    assert got.count() == got.select("event_id").distinct().count()
    assert got.select(cols).exceptAll(batch.select(cols)).count() == 0
    assert batch.select(cols).exceptAll(got.select(cols)).count() == 0


def _root_with_folder_tables(spark):
    """A data folder whose tables are folders of several part files, as Spark writes them."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Events and feed lines made up for the test.
    days = [datetime(2025, 3, 10, 23, 59, tzinfo=timezone.utc), datetime(2025, 3, 11, tzinfo=timezone.utc)]
    events = [
        (f"d{i}", f"e{i}", "order.created", "2025-03-10T10:00:00Z", None if i == 5 else "v1",
         f'{{"order_id": "o{i % 4}", "status": "s{i}"}}', days[i % 2])
        for i in range(6)
    ]
    lines = [
        ("f.jsonl", i, date(2025, 3, 11), f'{{"event_id": "e{i}", "event_type": "order.created", "payload": {{}}}}')
        for i in range(4, 9)
    ]
    for name, rows, schema in [("raw_events", events, schemas.RAW_EVENT), ("feed_lines", lines, schemas.FEED_LINE)]:
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def test_stream_event_counts_reads_a_table_of_part_files(spark):
    got = catalog.stream_event_counts(spark, _root_with_folder_tables(spark))
    assert {tuple(r) for r in got.collect()} == {
        (date(2025, 3, 10), "v1", "order.created", 3),
        (date(2025, 3, 11), "v1", "order.created", 2),
        (date(2025, 3, 11), None, "order.created", 1),
    }


def test_stream_transform_reads_a_table_of_part_files(spark):
    got = catalog.stream_transform(spark, _root_with_folder_tables(spark))
    assert sorted((r["order_id"], r["status"]) for r in got.collect()) == [
        ("o0", "s4"), ("o1", "s5"), ("o2", "s2"), ("o3", "s3")
    ]


def test_live_ingest_stream_reads_a_table_of_part_files(spark):
    got = catalog.live_ingest_stream(spark, _root_with_folder_tables(spark))
    assert sorted(r["event_id"] for r in got.collect()) == ["e6", "e7", "e8"]


def test_stream_event_counts_of_a_store_without_files_are_empty(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(f"{root}/raw_events.parquet")
    got = catalog.stream_event_counts(spark, root)
    assert got.columns == ["ingest_date", "vendor", "event_type", "events"] and got.count() == 0
