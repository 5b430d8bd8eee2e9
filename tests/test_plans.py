from datetime import date

from ledgerline.plans import catalog, jobs
from ledgerline.sources.tables import read_table
from tests.conftest import RUN_TS, data_dir


def _plan(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_normalisers_and_marts_run_without_python(spark):
    folder = data_dir("sf0.001")
    raw = read_table(spark, folder, "raw_events")
    from ledgerline.operators import marts, normalize

    frames = [fn(raw) for fn in normalize.NORMALIZERS.values()]
    frames.append(
        marts.daily_summary(
            read_table(spark, folder, "fact_orders"), read_table(spark, folder, "fact_refunds"),
            read_table(spark, folder, "fact_payments"), None, None, RUN_TS,
        )
    )
    for df in frames:
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_date_range_reaches_the_parquet_scan(spark):
    from ledgerline.operators import marts

    folder = data_dir("sf0.001")
    orders = read_table(spark, folder, "fact_orders")
    plan = _plan(marts.daily_orders(orders, date(2025, 1, 1), date(2025, 1, 31)))
    assert "GreaterThanOrEqual(created_at" in plan and "LessThan(created_at" in plan


def test_incremental_marks_reach_the_parquet_scan(spark):
    folder = data_dir("sf0.001")
    raw = read_table(spark, folder, "raw_events")
    marks = {r["entity"]: r["high_water"] for r in read_table(spark, folder, "load_marks").collect()}
    marks.setdefault("shipments", min(marks.values()))
    plan = _plan(jobs.extract_batches(raw, marks, RUN_TS))
    assert plan.count("FileScan") == 1
    assert "GreaterThan(ingested_at" in plan and "LessThanOrEqual(ingested_at" in plan
