"""Ready-to-run reports and jobs over a data folder, one function per report.

Every function takes ``(spark, root)`` where ``root`` holds the input tables as
``<root>/<name>.parquet`` (the feed lines, the raw event store, historical
export records, the warehouse facts, load marks and exchange rates) and
returns a DataFrame. Jobs that write (loads, merges, exports) write into a
fresh folder below the cluster's checkpoint directory and return what they
wrote, read back from storage; the input folder is never modified.

Run times and date ranges are parameters; when a caller gives none, the
functions run as of now and over the whole date range of the data.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import analysis, buyers, dimensions, ingest, items, marts, normalize, quality, timelines
from ledgerline.operators.merge import merge_orders as merge_orders_plan
from ledgerline.operators.merge import new_by_key, upsert, upsert_counts
from ledgerline.plans import jobs, maintenance, nightly
from ledgerline.run_time import run_time
from ledgerline.session import new_run_dir
from ledgerline.sources.feed import classify_lines, quarantine, staged_lines
from ledgerline.sources.files import with_file_name
from ledgerline.sources.tables import read_table, table_path

SEEDED_TABLES = ["raw_events", "fact_orders", "fact_payments", "fact_refunds", "fact_shipments", "load_marks"]


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def lake_for(spark: SparkSession, root: str, purpose: str) -> jobs.Lake:
    """A fresh work area whose tables start as the input folder's tables."""
    seeds = {name: table_path(root, name) for name in SEEDED_TABLES}
    return jobs.Lake(spark, new_run_dir(spark, purpose), seeds)


def _marks(spark: SparkSession, root: str) -> dict[str, datetime]:
    return {r["entity"]: r["high_water"] for r in _t(spark, root, "load_marks").collect()}


def _batch(spark: SparkSession, root: str, entity: str, run_ts: datetime) -> DataFrame:
    return jobs.entity_batch(_t(spark, root, "raw_events"), _marks(spark, root), entity, run_ts)


# -- sources and admission -------------------------------------------------------------------


def admit_live_events(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Feed lines as admitted raw events (repeats kept), restamped with the run time; rejects go to quarantine."""
    run_ts = run_time(run_ts)
    lake = lake_for(spark, root, "admit_live_events")
    lines = lake.store.append("feed_staging", staged_lines(_t(spark, root, "feed_lines"), run_ts), "admission")
    rejects = lines.where(F.col("verdict") != "admitted").withColumn("reason", F.col("verdict"))
    lake.store.append("quarantine", rejects, "admission")
    return lines.where(F.col("verdict") == "admitted").select(
        "source_file", "line_no", "event_id", "event_type", "event_time", "vendor", "payload", "ingested_at"
    )


def quarantine_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines that cannot be admitted, with the reason, written to the quarantine table."""
    lake = lake_for(spark, root, "quarantine_feed_lines")
    rejects = quarantine(classify_lines(_t(spark, root, "feed_lines")))
    return lake.store.append("quarantine", rejects, "inspection")


def anomaly_gate(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Load the feed days with at most 5% bad lines; returns each day's share and whether it was loaded."""
    run_ts = run_time(run_ts)
    lake = lake_for(spark, root, "anomaly_gate")
    jobs.ingest_live_feed(lake, _t(spark, root, "feed_lines"), run_ts, max_reject_pct=5.0)
    return quality.anomaly_gate(_t(spark, root, "feed_lines"))


def raw_insert_if_absent(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Per admitted feed line: inserted, already_stored or repeat_in_batch; the inserted events are stored.

    The outcomes are judged against the store as it was before this load and
    written first; the load then appends exactly the lines marked inserted.
    """
    run_ts = run_time(run_ts)
    lake = lake_for(spark, root, "raw_insert_if_absent")
    feed = _t(spark, root, "feed_lines")
    outcomes = lake.store.append(
        "feed_outcomes", ingest.feed_outcomes(feed, lake.table("raw_events")), jobs.load_id_of(run_ts)
    )
    _, report = jobs.ingest_live_feed(lake, feed, run_ts)
    counts = {r["outcome"]: r["n"] for r in outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).collect()}
    jobs.log.info("raw insert outcomes: %s (inserted %s)", counts, report.inserted)
    return outcomes


def live_ingest(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Ingest the feed into a copy-on-write raw store; returns the inserted events."""
    run_ts = run_time(run_ts)
    lake = lake_for(spark, root, "live_ingest")
    inserted, _ = jobs.ingest_live_feed(lake, _t(spark, root, "feed_lines"), run_ts)
    return inserted


def backfill_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Replay the feed day by day into the raw store; returns every inserted event with its feed day."""
    lake = lake_for(spark, root, "backfill_by_day")
    return jobs.backfill_by_day(lake, _t(spark, root, "feed_lines"))


def bootstrap_load(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Load historical export records into the raw store; returns the inserted events."""
    run_ts = run_time(run_ts)
    lake = lake_for(spark, root, "bootstrap_load")
    inserted, _ = jobs.load_historical(lake, _t(spark, root, "bootstrap_records"), run_ts)
    return inserted


def dedup_raw_store(spark: SparkSession, root: str) -> DataFrame:
    """The raw store collapsed to the first stored copy of each event id."""
    return ingest.dedup_raw_store(_t(spark, root, "raw_events"))


def feed_duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per feed day and vendor: admitted lines, repeats of an id seen earlier in the feed, ids already stored."""
    return quality.feed_duplicate_profile(_t(spark, root, "feed_lines"), _t(spark, root, "raw_events"))


def feed_lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per feed day and vendor: events (first line per id), late ones (over two hours), and the largest lag."""
    return quality.feed_lateness_profile(_t(spark, root, "feed_lines"))


def conflicting_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Event ids that arrive more than once with different payloads; the first copy is the one stored."""
    return quality.conflicting_duplicates(_t(spark, root, "feed_lines"))


# -- historical records --------------------------------------------------------------------------


def wrap_historical(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Every historical export record in the six-field raw envelope, with its content-derived event id."""
    run_ts = run_time(run_ts)
    return ingest.wrap_historical(_t(spark, root, "bootstrap_records"), run_ts)


def content_event_id(spark: SparkSession, root: str) -> DataFrame:
    """The SHA-256 content id of every historical record (file base name plus key-sorted record)."""
    return wrap_historical(spark, root).select("export_file", "position", "event_id")


def event_type_from_file(spark: SparkSession, root: str) -> DataFrame:
    """The event type each historical export file's records get, from the file's base name."""
    files = with_file_name(_t(spark, root, "bootstrap_records").select("export_file").distinct())
    return files.select("export_file", ingest.event_type_from_file(F.col("file_name")).alias("event_type"))


def infer_event_time(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Each historical record's event time: the first time-like key present, else the run time."""
    run_ts = run_time(run_ts)
    return wrap_historical(spark, root, run_ts).select("export_file", "position", "event_time")


def infer_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Each historical record's vendor: vendor_id, else vendor, else 'unknown'."""
    return wrap_historical(spark, root).select("export_file", "position", "vendor")


# -- normalisation ---------------------------------------------------------------------------------


def route_by_entity(spark: SparkSession, root: str, word: str = "order") -> DataFrame:
    """Raw events that belong to an entity by a word contained in their event type, ignoring case."""
    return normalize.route_by_entity(_t(spark, root, "raw_events"), word).select("doc_id", "event_type")


def flatten_payload(spark: SparkSession, root: str) -> DataFrame:
    """Every raw payload as columns: nested keys as dotted names, arrays kept whole as JSON text."""
    return analysis.flatten_payload(_t(spark, root, "raw_events"))


def attribute_vendor(spark: SparkSession, root: str) -> DataFrame:
    """The vendor each order event is attributed to: the payload's vendor string, else the envelope's."""
    return normalize.attribute_vendor(_t(spark, root, "raw_events"))


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Each raw event time parsed to UTC by the accepted formats; anything else is null."""
    return normalize.parse_event_times(_t(spark, root, "raw_events"))


def normalize_orders(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Silver orders: one current row per order id, columns resolved from the vendors' key names."""
    run_ts = run_time(run_ts)
    lake = lake_for(spark, root, "normalize_orders")
    batch = normalize.normalize_orders(_t(spark, root, "raw_events"), run_ts)
    return jobs.write_silver(lake, "orders", batch, run_ts)


def normalize_payments(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Silver payments: one row per payment id; status kept as received."""
    run_ts = run_time(run_ts)
    lake = lake_for(spark, root, "normalize_payments")
    batch = normalize.normalize_payments(_t(spark, root, "raw_events"), run_ts)
    return jobs.write_silver(lake, "payments", batch, run_ts)


def normalize_refunds(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Silver refunds: one row per refund id, with a stable surrogate id where the source has none."""
    run_ts = run_time(run_ts)
    lake = lake_for(spark, root, "normalize_refunds")
    batch = normalize.normalize_refunds(_t(spark, root, "raw_events"), run_ts)
    return jobs.write_silver(lake, "refunds", batch, run_ts)


def normalize_shipments(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Silver shipments: one row per shipment id with last status and dispatch/delivery milestones."""
    run_ts = run_time(run_ts)
    lake = lake_for(spark, root, "normalize_shipments")
    batch = normalize.normalize_shipments(_t(spark, root, "raw_events"), run_ts)
    return jobs.write_silver(lake, "shipments", batch, run_ts)


def normalize_orders_batch_mode(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Orders by the legacy batch-wide rule: one alias per column for the whole batch."""
    run_ts = run_time(run_ts)
    return normalize.normalize_orders_batch_mode(_t(spark, root, "raw_events"), run_ts)


def normalize_orders_keep_non_null(
    spark: SparkSession, root: str, run_ts: datetime | None = None
) -> DataFrame:
    """Orders where a sparse update cannot erase known values: latest known changing fields, first known fixed ones."""
    run_ts = run_time(run_ts)
    return normalize.normalize_orders_keep_non_null(_t(spark, root, "raw_events"), run_ts)


def surrogate_refund_id(spark: SparkSession, root: str) -> DataFrame:
    """The refund id each refund event gets, surrogate ids included."""
    return normalize.refund_ids(_t(spark, root, "raw_events"))


def shipment_milestones(spark: SparkSession, root: str) -> DataFrame:
    """Dispatch and delivery times of shipment events that carry a status-update history."""
    return normalize.shipment_update_rows(_t(spark, root, "raw_events")).select(
        "doc_id", "dispatched_at", "delivered_at"
    )


def shipment_last_status(spark: SparkSession, root: str) -> DataFrame:
    """The current status of shipment events that carry a status-update history (last entry by position)."""
    return normalize.shipment_update_rows(_t(spark, root, "raw_events")).select("doc_id", "status")


def incremental_extract(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Per entity, the raw events after its high-water mark and up to the run time."""
    run_ts = run_time(run_ts)
    batches = jobs.extract_batches(_t(spark, root, "raw_events"), _marks(spark, root), run_ts)
    return batches.select("entity", "doc_id")


def dates_to_refresh(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Summary dates an incremental batch can change (late events included), with the entities that touch each."""
    run_ts = run_time(run_ts)
    batches = {e: _batch(spark, root, e, run_ts) for e in ("orders", "payments", "refunds")}
    return analysis.dates_to_refresh(batches)


# -- warehouse tables and jobs ------------------------------------------------------------------------


def silver_upsert(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Upsert the incremental orders batch into a silver table that starts as fact_orders."""
    run_ts = run_time(run_ts)
    lake = lake_for(spark, root, "silver_upsert")
    batch = lake.store.append("batch_orders", _batch(spark, root, "orders", run_ts), jobs.load_id_of(run_ts))
    target = lake.table("fact_orders")
    counts = upsert_counts(target, batch, "order_id").first()
    jobs.log.info("silver upsert: %s inserted, %s changed", counts["inserted"], counts["changed"])
    if not counts["rows"]:
        return target
    merged = upsert(target, batch, "order_id").withColumn(jobs.RUN_ORDER, F.lit(jobs.load_id_of(run_ts)))
    written = lake.store.replace("silver_orders", merged)
    return written.select(*target.columns)


def merge_orders(
    spark: SparkSession, root: str, run_ts: datetime | None = None, keep_non_null: bool = False
) -> DataFrame:
    """Merge the incremental orders batch into fact_orders; returns fact_orders after the merge."""
    run_ts = run_time(run_ts)
    lake = lake_for(spark, root, "merge_orders")
    batch = jobs.entity_batch(_t(spark, root, "raw_events"), _marks(spark, root), "orders", run_ts, keep_non_null)
    batch = lake.store.append("batch_orders", batch, jobs.load_id_of(run_ts))
    return lake.store.replace("fact_orders", merge_orders_plan(lake.table("fact_orders"), batch, keep_non_null))


def merge_orders_keep_non_null(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Merge the incremental orders batch so that no known value is lost and late creation events fill gaps."""
    run_ts = run_time(run_ts)
    return merge_orders(spark, root, run_ts, keep_non_null=True)


def append_new_facts(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Append the incremental payments batch to fact_payments where the id is new; returns the appended rows."""
    run_ts = run_time(run_ts)
    lake = lake_for(spark, root, "append_new_facts")
    batch = _batch(spark, root, "payments", run_ts)
    load_id = jobs.load_id_of(run_ts)
    existing = lake.store.read("fact_payments", exclude_load=load_id)
    return lake.store.append("fact_payments", new_by_key(batch, existing, "payment_id"), load_id)


def table_load(
    spark: SparkSession, root: str, run_ts: datetime | None = None, mode: str = "append"
) -> DataFrame:
    """Load the incremental refunds batch into fact_refunds by append or truncate."""
    run_ts = run_time(run_ts)
    lake = lake_for(spark, root, "table_load")
    batch = _batch(spark, root, "refunds", run_ts)
    if batch.isEmpty():
        return lake.table("fact_refunds")
    if mode == "truncate":
        return lake.store.replace("fact_refunds", batch)
    if mode != "append":
        raise ValueError(f"mode must be 'append' or 'truncate', not {mode!r}")
    lake.store.append("fact_refunds", batch, jobs.load_id_of(run_ts))
    return lake.table("fact_refunds")


def incremental_load(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Run one incremental load; returns the new marks."""
    run_ts = run_time(run_ts)
    lake = lake_for(spark, root, "incremental_load")
    return jobs.incremental_load(lake, run_ts)


def full_reload(
    spark: SparkSession,
    root: str,
    run_ts: datetime | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Reprocess all raw events into the facts, rebuild the summary and the DQ report."""
    run_ts = run_time(run_ts)
    lake = lake_for(spark, root, "full_reload")
    return jobs.full_reload(lake, run_ts, start, end)


def refresh_dimensions(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Rebuild, replace and export the four dimensions from normalised orders; returns row counts."""
    run_ts = run_time(run_ts)
    lake = lake_for(spark, root, "refresh_dimensions")
    return jobs.refresh_dimensions(lake, normalize.normalize_orders(_t(spark, root, "raw_events"), run_ts))


def dimension_csv_export(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Export the dimensions as CSV with headers; returns each file's header and data row count."""
    run_ts = run_time(run_ts)
    lake = lake_for(spark, root, "dimension_csv_export")
    jobs.refresh_dimensions(lake, normalize.normalize_orders(_t(spark, root, "raw_events"), run_ts))
    return jobs.exported_files(lake)


def warehouse_schema(spark: SparkSession, root: str) -> DataFrame:
    """Create the star-schema tables that are absent (fact_orders exists as the input's)."""
    lake = jobs.Lake(spark, new_run_dir(spark, "warehouse_schema"), {"fact_orders": table_path(root, "fact_orders")})
    return jobs.create_warehouse_schema(lake)


def dq_report(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Write the dated data-quality report and return it as one row."""
    run_ts = run_time(run_ts)
    lake = lake_for(spark, root, "dq_report")
    return jobs.write_dq_report(lake, run_ts)


# -- dimensions -------------------------------------------------------------------------------------


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension: each customer of the normalised orders with the time of their first order."""
    return dimensions.dim_customer(normalize.normalize_orders(_t(spark, root, "raw_events")))


def dim_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Vendor dimension: each vendor of the normalised orders."""
    return dimensions.dim_vendor(normalize.normalize_orders(_t(spark, root, "raw_events")))


# -- marts ---------------------------------------------------------------------------------------------


def daily_orders(spark: SparkSession, root: str, start: date | None = None, end: date | None = None) -> DataFrame:
    """Orders and gross amount per creation day and vendor, any status."""
    return marts.daily_orders(_t(spark, root, "fact_orders"), start, end)


def daily_orders_by_currency(
    spark: SparkSession, root: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Orders and gross amount per creation day, vendor and currency, so currencies can be read apart."""
    return marts.daily_orders_by_currency(_t(spark, root, "fact_orders"), start, end)


def daily_refunds(spark: SparkSession, root: str, start: date | None = None, end: date | None = None) -> DataFrame:
    """Refund amount per refund day and vendor."""
    return marts.daily_refunds(_t(spark, root, "fact_refunds"), start, end)


def daily_payments(
    spark: SparkSession, root: str, start: date | None = None, end: date | None = None, case_sensitive: bool = False
) -> DataFrame:
    """Successful and failed payments per attempt day and vendor."""
    return marts.daily_payments(_t(spark, root, "fact_payments"), start, end, case_sensitive)


def daily_summary(
    spark: SparkSession,
    root: str,
    start: date | None = None,
    end: date | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Daily revenue per vendor: orders, gross, refunds, net, successful and failed payments; all dates by default."""
    run_ts = run_time(run_ts)
    lake = lake_for(spark, root, "daily_summary")
    if start is None and end is None:
        start, end = jobs.order_dates(lake.table("fact_orders"))
    written = jobs.write_daily_summary(lake, start, end, run_ts)
    return written.where(marts.in_day_range(F.col("report_date").cast("timestamp"), start, end))


def daily_summary_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the summary for two overlapping date ranges on successive nights; returns the table after both."""
    lake = lake_for(spark, root, "daily_summary_rerun")
    first, last = jobs.order_dates(lake.table("fact_orders"))
    written = lake.store.replace("fact_order_daily", spark.createDataFrame([], schemas.DAILY_SUMMARY))
    night = datetime(2025, 3, 17, tzinfo=timezone.utc)
    nights = [(first, date(2025, 2, 15), night), (date(2025, 2, 1), last, night + timedelta(days=1))]
    for start, end, run_ts in nights:
        if start and end and start <= end:
            written = jobs.write_daily_summary(lake, start, end, run_ts)
    return written


def daily_summary_ngn(
    spark: SparkSession,
    root: str,
    start: date | None = None,
    end: date | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """The daily summary with USD amounts converted to NGN at each day's carried-forward rate."""
    run_ts = run_time(run_ts)
    return marts.daily_summary_ngn(
        _t(spark, root, "fact_orders"), _t(spark, root, "fact_refunds"), _t(spark, root, "fact_payments"),
        _t(spark, root, "fx_rates"), start, end, run_ts,
    )


def fx_daily_filled(spark: SparkSession, root: str) -> DataFrame:
    """The USD/NGN rate for every calendar day of the series, carried forward over gaps."""
    return marts.fx_daily_filled(_t(spark, root, "fx_rates"))


def order_status_mix(spark: SparkSession, root: str) -> DataFrame:
    """Orders and gross amount per vendor and (lower-cased) status."""
    return marts.order_status_mix(_t(spark, root, "fact_orders"))


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Payments per vendor and method, with successes and the method's share of the vendor."""
    return marts.payment_method_mix(_t(spark, root, "fact_payments"))


def refund_reason_mix(spark: SparkSession, root: str) -> DataFrame:
    """Refunds and amounts per vendor and reason, with the reason's share of the vendor."""
    return marts.refund_reason_mix(_t(spark, root, "fact_refunds"))


def vendor_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One row per vendor: orders, gross revenue, refunds, payments and success rate."""
    return marts.vendor_scorecard(
        _t(spark, root, "fact_orders"), _t(spark, root, "fact_payments"), _t(spark, root, "fact_refunds")
    )


def order_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """One row per order with its payments, paid and refunded amounts, shipments and delivery state."""
    return marts.order_lifecycle(
        _t(spark, root, "fact_orders"), _t(spark, root, "fact_payments"),
        _t(spark, root, "fact_refunds"), _t(spark, root, "fact_shipments"),
    )


def refund_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose refunds exceed what was successfully paid for them."""
    return marts.refund_reconciliation(_t(spark, root, "fact_refunds"), _t(spark, root, "fact_payments"))


def delivery_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50/p90/p99 dispatch-to-delivery hours per vendor."""
    return analysis.delivery_time_quantiles(normalize.normalize_shipments(_t(spark, root, "raw_events")))


def shipment_silver_gold_drift(spark: SparkSession, root: str) -> DataFrame:
    """Shipments whose current state differs from the warehouse row written first."""
    return analysis.shipment_silver_gold_drift(
        normalize.normalize_shipments(_t(spark, root, "raw_events")), _t(spark, root, "fact_shipments")
    )


def approx_daily_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers per arrival day and vendor from order-created events."""
    return quality.approx_daily_buyers(_t(spark, root, "raw_events"))


def schema_drift_profile(spark: SparkSession, root: str) -> DataFrame:
    """Raw events per vendor, event type and payload key set, exposing schema drift."""
    return quality.schema_drift_profile(_t(spark, root, "raw_events"))


def unknown_order_references(spark: SparkSession, root: str) -> DataFrame:
    """Payment, refund and shipment events per vendor and type that reference an unknown order."""
    raw = _t(spark, root, "raw_events")
    known = _t(spark, root, "fact_orders").select("order_id").unionByName(
        normalize.normalize_orders(raw).select("order_id")
    )
    return quality.unknown_order_references(raw, known)


# -- data quality ------------------------------------------------------------------------------------


def dq_events_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Raw events per event type."""
    return quality.events_by_type(_t(spark, root, "raw_events"))


def dq_paid_without_payment(spark: SparkSession, root: str) -> DataFrame:
    """Count of paid orders without any payment row."""
    found = quality.paid_orders_without_payment(_t(spark, root, "fact_orders"), _t(spark, root, "fact_payments"))
    return quality.count_as(found, "paid_orders_without_payment")


def dq_orphan_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Count of refunds that point at no known order."""
    found = quality.orphan_refunds(_t(spark, root, "fact_refunds"), _t(spark, root, "fact_orders"))
    return quality.count_as(found, "refunds_without_orders")


def dq_late_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Count of refunds issued after their order's last update."""
    found = quality.late_refunds(_t(spark, root, "fact_refunds"), _t(spark, root, "fact_orders"))
    return quality.count_as(found, "late_refunds")


def dq_payment_success_rate(spark: SparkSession, root: str, case_sensitive: bool = False) -> DataFrame:
    """Payment success rate per vendor, lowest first."""
    return quality.payment_success_rate(_t(spark, root, "fact_payments"), case_sensitive)


def dq_violation_rows(spark: SparkSession, root: str) -> DataFrame:
    """The individual rows behind the three counting checks."""
    return quality.violation_rows(
        _t(spark, root, "fact_orders"), _t(spark, root, "fact_payments"), _t(spark, root, "fact_refunds")
    )



# -- streaming -----------------------------------------------------------------------------------------


def live_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the feed as a restartable stream into a copy-on-write raw store; returns the inserted events."""
    from ledgerline.streaming import jobs as streaming

    lake = lake_for(spark, root, "live_ingest_stream")
    return streaming.live_ingest_stream(lake, table_path(root, "feed_lines"), f"{lake.root}/checkpoint")


def stream_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running event counts per arrival day, vendor and type over the raw store read as a stream."""
    from ledgerline.streaming import jobs as streaming

    lake = lake_for(spark, root, "stream_event_counts")
    return streaming.stream_event_counts(lake, table_path(root, "raw_events"), f"{lake.root}/checkpoint")


def stream_transform(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders kept current by a stream over the raw store."""
    from ledgerline.streaming import jobs as streaming

    lake = lake_for(spark, root, "stream_transform")
    tables = streaming.stream_transform(lake, table_path(root, "raw_events"), f"{lake.root}/checkpoint")
    return tables["orders"]


# -- exports and raw files ---------------------------------------------------------------------------


def csv_append_batch(spark: SparkSession, root: str, folder: str, run_ts: datetime | None = None) -> DataFrame:
    """Append the incremental payments batch to the payments CSV folder; returns the folder read back."""
    run_ts = run_time(run_ts)
    from ledgerline.sinks import csv as csv_sink

    batch = _batch(spark, root, "payments", run_ts)
    csv_sink.append_batch(batch, folder, jobs.load_id_of(run_ts))
    return csv_sink.read_folder(spark, folder, schemas.PAYMENTS)


def ingest_counts(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """One live-feed load's report: lines read, rejected, duplicates (admitted but not new) and inserted."""
    run_ts = run_time(run_ts)
    lake = lake_for(spark, root, "ingest_counts")
    _, report = jobs.ingest_live_feed(lake, _t(spark, root, "feed_lines"), run_ts)
    return spark.createDataFrame(
        [(report.read, report.rejected, report.duplicates, report.inserted)],
        "lines_read bigint, rejected bigint, duplicates bigint, inserted bigint",
    )


def normalize_payments_batch_mode(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Payments by the legacy batch-wide alias rule."""
    run_ts = run_time(run_ts)
    return normalize.normalize_batch_mode(_t(spark, root, "raw_events"), "payments", run_ts)


def normalize_refunds_batch_mode(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Refunds by the legacy rule: surrogate ids only when no refund of the batch has an id."""
    run_ts = run_time(run_ts)
    return normalize.normalize_batch_mode(_t(spark, root, "raw_events"), "refunds", run_ts)


def normalize_shipments_batch_mode(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Shipments by the legacy rule: one row with an update history switches the whole batch to histories."""
    run_ts = run_time(run_ts)
    return normalize.normalize_batch_mode(_t(spark, root, "raw_events"), "shipments", run_ts)


def resolve_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Every order event with its standard columns resolved from the key aliases, before keeping one per key."""
    return normalize.order_rows(normalize.route_by_entity(_t(spark, root, "raw_events"), "order"))


# -- nightly runs, upkeep and reports over the raw store -------------------------------------------------


def load_all_sources(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Load the historical exports and the live feed into one raw store; returns it with the load of each row."""
    run_ts = run_time(run_ts)
    lake = lake_for(spark, root, "load_all_sources")
    return jobs.load_all_sources(lake, _t(spark, root, "bootstrap_records"), _t(spark, root, "feed_lines"), run_ts)


def incremental_summary(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Load new events into the facts and revise the summary of the days that they changed; returns the summary."""
    return nightly.load_and_summarise(lake_for(spark, root, "incremental_summary"), run_time(run_ts))


def warehouse_load_gate(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Load the entities whose new events have at most 5% anomalies; returns the figures of each entity."""
    return nightly.gated_load(lake_for(spark, root, "warehouse_load_gate"), run_time(run_ts))


def repair_fact_shipments(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """fact_shipments with one row per shipment in its current state."""
    return maintenance.repair_shipments(lake_for(spark, root, "repair_fact_shipments"), run_time(run_ts))


def reconcile_raw_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Per entity: ids in the raw store and in the facts, and which are matched, pending, lost or only in the facts."""
    return maintenance.reconcile(lake_for(spark, root, "reconcile_raw_to_warehouse"))


def payload_field_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every payload field per vendor and event type: how often, with which types, and since when."""
    return maintenance.catalogue_fields(lake_for(spark, root, "payload_field_catalog"))


def fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    """The order-item fact table, built from the item lists of raw orders."""
    lake = lake_for(spark, root, "fact_order_items")
    return lake.store.replace("fact_order_items", items.order_items(_t(spark, root, "raw_events")))


def shipment_timeline(spark: SparkSession, root: str) -> DataFrame:
    """When each shipment was created, picked up, in transit and delivered, over all its events."""
    return timelines.shipment_timeline(_t(spark, root, "raw_events"))


def buyer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many buyers of each first-order month ordered again in each later month."""
    return buyers.cohort_retention(_t(spark, root, "raw_events"))


def buyer_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The profile of every buyer, known by email or customer id, written as a table."""
    lake = lake_for(spark, root, "buyer_profiles")
    with lake.store.staged(buyers.orders_with_buyers(_t(spark, root, "raw_events"))) as orders:
        return lake.store.replace("buyer_profiles", buyers.buyer_profiles(orders, _t(spark, root, "fx_rates")))


def roll_back_load(
    spark: SparkSession,
    root: str,
    start: datetime = datetime(2025, 2, 10),
    end: datetime = datetime(2025, 2, 11),
    run_ts: datetime | None = None,
) -> DataFrame:
    """fact_orders after the events that arrived from ``start`` to before ``end`` are withdrawn."""
    return maintenance.roll_back_load(lake_for(spark, root, "roll_back_load"), start, end, run_time(run_ts))


def product_returns(spark: SparkSession, root: str) -> DataFrame:
    """Per product: units and amounts sold and returned, and the return rate."""
    return items.product_returns(_t(spark, root, "raw_events"))


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The product dimension, filled with the products that orders name; an empty result keeps the old table."""
    lake = lake_for(spark, root, "product_catalog")
    with lake.store.staged(items.product_catalog(_t(spark, root, "raw_events"))) as found:
        if not found.isEmpty():
            lake.store.replace("dim_product", found)
    return lake.table("dim_product")


def revenue_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Per day and vendor: orders and revenue as known at the day's close, and as known now."""
    lake = lake_for(spark, root, "revenue_restatement")
    with lake.store.staged(timelines.order_arrivals(_t(spark, root, "raw_events"))) as arrivals:
        return lake.store.replace("revenue_restatement", timelines.revenue_restatement(arrivals))


def vendor_outages(spark: SparkSession, root: str, max_silence: timedelta = timedelta(hours=6)) -> DataFrame:
    """Stretches in which a vendor that otherwise sends events sent none."""
    return timelines.vendor_outages(_t(spark, root, "raw_events"), max_silence)


def order_history(spark: SparkSession, root: str) -> DataFrame:
    """The history of every order's states, written as a table."""
    return lake_for(spark, root, "order_history").store.replace("order_history", timelines.order_history(_t(spark, root, "raw_events")))
