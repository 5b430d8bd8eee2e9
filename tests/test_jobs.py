from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import normalize
from ledgerline.plans import catalog, jobs
from ledgerline.sinks import csv as csv_sink
from ledgerline.sources.tables import read_table
from tests.conftest import data_dir

RUN_TS = datetime(2025, 3, 17, tzinfo=timezone.utc)
ORDER_COLS = schemas.ORDERS.fieldNames()


def _orders(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDERS)


def test_incremental_load_rerun_after_crash_equals_one_run(spark, monkeypatch):
    folder = data_dir("sf0.001")
    good = catalog.lake_for(spark, folder, "test_incr_good")
    jobs.incremental_load(good, RUN_TS)

    crashed = catalog.lake_for(spark, folder, "test_incr_crash")
    original = jobs.load_facts

    def failing(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError("made-up crash after the fact writes")

    monkeypatch.setattr(jobs, "load_facts", failing)
    with pytest.raises(RuntimeError):
        jobs.incremental_load(crashed, RUN_TS)
    monkeypatch.setattr(jobs, "load_facts", original)
    old_marks = {r["entity"]: r["high_water"] for r in read_table(spark, folder, "load_marks").collect()}
    assert {r["entity"]: r["high_water"] for r in crashed.table("load_marks").collect()} == old_marks
    jobs.incremental_load(crashed, RUN_TS)

    for table in ["fact_orders", "fact_payments", "fact_refunds", "fact_shipments", "load_marks"]:
        a, b = good.table(table), crashed.table(table)
        assert a.count() == b.count(), table
        assert a.exceptAll(b).count() == 0, table
    for entity in ["orders", "payments", "refunds", "shipments"]:
        a, b = jobs.silver_table(good, entity), jobs.silver_table(crashed, entity)
        assert a.count() == b.count() and a.exceptAll(b).count() == 0, entity
        compacted = jobs.compact_silver(good, entity)
        assert compacted.exceptAll(a).count() == 0 and a.exceptAll(compacted).count() == 0
    for entity in ["payments", "orders"]:
        a = csv_sink.read_folder(spark, f"{good.csv_root}/{entity}", schemas.ENTITY_SCHEMAS[entity])
        b = csv_sink.read_folder(spark, f"{crashed.csv_root}/{entity}", schemas.ENTITY_SCHEMAS[entity])
        assert a.count() == b.count() and a.exceptAll(b).count() == 0
    marks = {r["entity"]: r["high_water"] for r in good.table("load_marks").collect()}
    assert set(marks) == {"orders", "payments", "refunds", "shipments"}
    assert all(v == datetime(2025, 3, 17) for v in marks.values())


def test_incremental_batches_equal_one_load_for_keep_non_null_orders(spark):
    folder = data_dir("sf0.001")
    raw = read_table(spark, folder, "raw_events")
    doc_ids = sorted(r["doc_id"] for r in raw.select("doc_id").collect())
    cut = doc_ids[len(doc_ids) // 2]
    first = raw.where(F.col("doc_id") < cut)
    second = raw.where(F.col("doc_id") >= cut)
    rows_all = normalize.order_rows(normalize.route_by_entity(raw, "order"))
    whole = normalize.combine_orders_keep_non_null(rows_all)
    part1 = normalize.combine_orders_keep_non_null(normalize.order_rows(normalize.route_by_entity(first, "order")))
    part2 = normalize.combine_orders_keep_non_null(normalize.order_rows(normalize.route_by_entity(second, "order")))
    combined = normalize.combine_orders_keep_non_null(
        part1.withColumn("_seq", F.lit(1)).unionByName(part2.withColumn("_seq", F.lit(2))), order_col="_seq"
    )
    cols = whole.columns
    assert whole.exceptAll(combined.select(cols)).count() == 0
    assert combined.select(cols).exceptAll(whole).count() == 0


def test_full_reload_twice_gives_same_counts(spark):
    folder = data_dir("sf0.001")
    lake = catalog.lake_for(spark, folder, "test_full_reload")
    first = {r["table_name"]: r["row_count"] for r in jobs.full_reload(lake, RUN_TS).collect()}
    second = {r["table_name"]: r["row_count"] for r in jobs.full_reload(lake, RUN_TS).collect()}
    assert first == second
    assert first["fact_shipments"] >= read_table(spark, folder, "fact_shipments").count()


def test_daily_summary_rewrite_replaces_only_its_dates(spark):
    folder = data_dir("sf0.001")
    lake = catalog.lake_for(spark, folder, "test_summary")
    everything = jobs.write_daily_summary(lake, *jobs.order_dates(lake.table("fact_orders")), RUN_TS).count()
    again = jobs.write_daily_summary(lake, datetime(2025, 1, 1).date(), datetime(2025, 1, 31).date(), RUN_TS)
    assert again.count() == everything


def test_refresh_dimensions_keeps_old_tables_when_empty(spark):
    folder = data_dir("sf0.001")
    lake = catalog.lake_for(spark, folder, "test_dims")
    orders = normalize.normalize_orders(read_table(spark, folder, "raw_events"), RUN_TS)
    counts = {r["dimension"]: r["row_count"] for r in jobs.refresh_dimensions(lake, orders).collect()}
    assert counts["dim_date"] == 1461 and counts["dim_product"] == 1
    empty = orders.limit(0)
    again = {r["dimension"]: r["row_count"] for r in jobs.refresh_dimensions(lake, empty).collect()}
    assert again == counts
    files = {r["file_name"]: r for r in jobs.exported_files(lake).collect()}
    assert files["dim_date.csv"]["header"] == "date_key,day_of_week,week_number,month,month_name,quarter,year,is_weekend"
    assert files["dim_date.csv"]["data_rows"] == 1461
    assert files["dim_customer.csv"]["data_rows"] == counts["dim_customer"]
    first_day = lake.table("dim_date").where(F.col("date_key") == "2023-01-01").first()
    assert first_day["day_of_week"] == "Sunday" and first_day["week_number"] == 52 and first_day["is_weekend"]


def test_warehouse_schema_creates_missing_tables_once(spark):
    folder = data_dir("sf0.001")
    lake = jobs.Lake(spark, catalog.new_run_dir(spark, "test_schema"), {"fact_orders": f"{folder}/fact_orders.parquet"})
    first = {r["table_name"]: r["created"] for r in jobs.create_warehouse_schema(lake).collect()}
    assert first["fact_orders"] is False and first["fact_payments"] is True
    second = {r["table_name"]: r["created"] for r in jobs.create_warehouse_schema(lake).collect()}
    assert not any(second.values())
    assert lake.table("fact_payments").schema == schemas.PAYMENTS


def test_table_load_modes(spark):
    folder = data_dir("sf0.001")
    batch = catalog._batch(spark, folder, "refunds", RUN_TS).count()
    stored = read_table(spark, folder, "fact_refunds").count()
    assert catalog.table_load(spark, folder, mode="append").count() == stored + batch
    assert catalog.table_load(spark, folder, mode="truncate").count() == (batch if batch else stored)


def test_append_new_facts_skips_stored_ids(spark):
    folder = data_dir("sf0.001")
    appended = catalog.append_new_facts(spark, folder)
    stored = read_table(spark, folder, "fact_payments").select("payment_id")
    assert appended.join(stored, "payment_id", "left_semi").count() == 0
    assert appended.count() == appended.select("payment_id").distinct().count()


def test_store_loads_are_idempotent_and_compact_keeps_contents(spark):
    from ledgerline.sinks.store import Warehouse

    store = Warehouse(spark, catalog.new_run_dir(spark, "test_store"), schemas={"t": schemas.LOAD_MARKS})
    assert not store.exists("t") and store.read("t") is None
    rows = [("a", datetime(2025, 1, 1)), ("b", datetime(2025, 1, 2))]  # made-up marks
    store.append("t", spark.createDataFrame(rows[:1], schemas.LOAD_MARKS), "l1")
    store.append("t", spark.createDataFrame(rows[1:], schemas.LOAD_MARKS), "l2")
    store.append("t", spark.createDataFrame(rows[1:], schemas.LOAD_MARKS), "l2")  # a rerun of load l2
    assert store.load_count("t") == 2 and store.read("t").count() == 2
    assert store.read("t", exclude_load="l2").count() == 1
    before = sorted(store.read("t").collect())
    store.compact("t")
    assert store.load_count("t") == 0 and sorted(store.read("t").collect()) == before
    store.append("t", spark.createDataFrame([("c", datetime(2025, 1, 3))], schemas.LOAD_MARKS), "l3")
    assert store.read("t").count() == 3


def test_silver_upsert_query_replaces_matched_rows_whole(spark):
    folder = data_dir("sf0.001")
    out = catalog.silver_upsert(spark, folder)
    assert out.columns == schemas.ORDERS.fieldNames()
    assert out.count() == out.select("order_id").distinct().count()
    batch = catalog._batch(spark, folder, "orders", RUN_TS)
    assert batch.exceptAll(out.join(batch.select("order_id"), "order_id", "left_semi")).count() == 0
    untouched = read_table(spark, folder, "fact_orders").join(batch.select("order_id"), "order_id", "left_anti")
    assert untouched.exceptAll(out).count() == 0
