"""Jobs: the loading and reporting runs, composed from lazy operators and atomic sinks.

Every job takes its run time (``run_ts``) as an argument and derives a load id
from it, so rerunning a job for the same run time after a crash replaces that
run's partial writes instead of repeating them.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from ledgerline import schemas
from ledgerline.functions.timestamps import timestamp_literal, utc
from ledgerline.operators import dimensions, marts, quality
from ledgerline.operators.ingest import (
    RAW_COLUMNS,
    admitted_to_insert,
    historical_events_to_insert,
    next_epoch,
    with_doc_ids,
    wrap_historical,
)
from ledgerline.operators.merge import merge_orders, new_by_key
from ledgerline.operators.normalize import (
    NORMALIZERS,
    keep_last,
    names_entity,
    normalize_orders_keep_non_null,
    route_by_entity,
)
from ledgerline.session import configure
from ledgerline.sinks import csv as csv_sink
from ledgerline.sinks.fs import path_exists
from ledgerline.sinks.store import Warehouse
from ledgerline.sources.feed import staged_lines as stage_feed_lines
from ledgerline.specs import ENTITY_WORDS

log = logging.getLogger(__name__)

ENTITIES = ["orders", "payments", "refunds", "shipments"]
FACT_TABLES = {
    "orders": "fact_orders",
    "payments": "fact_payments",
    "refunds": "fact_refunds",
    "shipments": "fact_shipments",
}
# Silver tables are log-structured: each run appends its batch tagged with the
# run's load id (which sorts in run order); the current row per key is the one
# with the greatest tag.
RUN_ORDER = "_run_order"
SILVER_SCHEMAS = {
    entity: StructType(schema.fields + [StructField(RUN_ORDER, StringType())])
    for entity, schema in schemas.ENTITY_SCHEMAS.items()
}

TABLE_SCHEMAS = {
    "raw_events": schemas.RAW_EVENT,
    "withdrawn_events": schemas.RAW_EVENT,
    "days_to_summarise": StructType([StructField("report_date", DateType())]),
    "load_marks": schemas.LOAD_MARKS,
    "quarantine": schemas.QUARANTINE,
    "fact_order_items": schemas.ORDER_ITEMS,
    **{f"silver_{entity}": schema for entity, schema in SILVER_SCHEMAS.items()},
    **{name: schema for name, (schema, _) in schemas.WAREHOUSE.items()},
}
TABLE_KEYS = {name: keys for name, (_, keys) in schemas.WAREHOUSE.items()} | {"fact_order_items": ["order_id", "item_no"]}


def load_id_of(run_ts: datetime, job: str = "", source: str = "") -> str:
    """A file-name-safe name for a load: its run time, job and input, so that only a rerun has the same one."""
    return "-".join(part for part in (utc(run_ts).strftime("%Y%m%dT%H%M%S%fZ"), job, source) if part)


def content_sum(columns: list[str]) -> Column:
    """An aggregate over rows' contents that doesn't depend on their order."""
    return F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))


def content_token(*found: object) -> str:
    """A short name for an input whose counts and content sum were found."""
    return hashlib.md5(repr(found).encode()).hexdigest()[:16]


@dataclass
class Lake:
    """Where a deployment keeps its tables.

    ``root`` holds every table the jobs write. ``seeds`` names read-only
    Parquet tables that hold a table's contents until the jobs first replace
    it (for example the raw store and facts that earlier loads left).
    """

    spark: SparkSession
    root: str
    seeds: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        configure(self.spark)
        self.store = Warehouse(self.spark, f"{self.root}/tables", self.seeds, TABLE_SCHEMAS, TABLE_KEYS)

    @property
    def csv_root(self) -> str:
        return f"{self.root}/csv"

    @property
    def export_root(self) -> str:
        return f"{self.root}/warehouse_exports"

    @property
    def reports_root(self) -> str:
        return f"{self.root}/reports"

    def table(self, name: str) -> DataFrame:
        return self.store.read_or_empty(name)

    def required(self, name: str) -> DataFrame:
        """A table that must exist."""
        found = self.store.read(name)
        if found is None:
            raise LookupError(f"table {name} is missing")
        return found


# -- schema -------------------------------------------------------------------------------


def create_warehouse_schema(lake: Lake) -> DataFrame:
    """Create every star-schema table that does not exist yet as an empty typed table.

    Returns one row per table: table_name, created (false when it existed),
    its column types and key columns, and how many of its rows there are and
    lack a key. Later writes of a row without a key fail.
    """
    rows = []
    for name, (schema, keys) in schemas.WAREHOUSE.items():
        created = False
        if not lake.store.exists(name):
            lake.store.replace(name, lake.spark.createDataFrame([], schema))
            created = True
        table = lake.store.read_or_empty(name)
        lacking = F.count_if(reduce(lambda a, b: a | b, [F.col(key).isNull() for key in keys]))
        counts = table.agg(F.count(F.lit(1)), lacking).first()
        ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        rows.append((name, created, ddl, ",".join(keys), *counts))
    return lake.spark.createDataFrame(
        rows,
        "table_name string, created boolean, columns string, key_columns string, row_count bigint, null_keys bigint",
    )


# -- raw store ingestion ----------------------------------------------------------------------


@dataclass
class IngestReport:
    read: int
    rejected: int
    duplicates: int
    inserted: int
    load_id: str
    refused_days: list = field(default_factory=list)


def ingest_live_feed(
    lake: Lake,
    feed: DataFrame,
    run_ts: datetime,
    load_id: str | None = None,
    max_reject_pct: float | None = None,
) -> tuple[DataFrame, IngestReport]:
    """Admit feed lines into the raw store; each event id is inserted once, ever.

    The lines are parsed once into a staged copy, from which quarantine,
    inserts and counts are derived and which is removed afterwards. Rejected
    lines go to the quarantine table with their reason. Returns the inserted
    events (with source_file and line_no) and the read, rejected, duplicate and
    inserted counts. ``load_id`` (default: from the run time and the lines)
    keys the writes, so repeating a load replaces it and no other load does.

    With ``max_reject_pct``, a feed day whose share of rejected lines exceeds
    it is left out (its rejects are quarantined all the same). Nothing of it
    is remembered as loaded, so a later load can take the day in.
    """
    origin = ["source_file", "line_no", "feed_date"]
    with lake.store.staged(stage_feed_lines(feed, run_ts)) as lines:
        rejected = F.col("verdict") != "admitted"
        contents = content_sum([c for c in lines.columns if c != "ingested_at"])
        read, bad, contents = lines.agg(F.count(F.lit(1)), F.count_if(rejected), contents).first()
        load_id = load_id or load_id_of(run_ts, "live", content_token(read, contents))
        store = lake.store.read_or_empty("raw_events", exclude_load=load_id)
        quarantined = lines.where(rejected).select(*origin, "line", F.col("verdict").alias("reason"))
        lake.store.append("quarantine", quarantined, load_id)
        admitted, taken = lines.where(~rejected), read - bad
        refused_days: list = []
        if max_reject_pct is not None:
            per_day = lines.groupBy("feed_date").agg(F.count(F.lit(1)).alias("lines"), F.count_if(rejected).alias("bad"))
            refused = per_day.where(F.lit(100.0) * F.col("bad") / F.col("lines") > F.lit(max_reject_pct)).collect()
            # One row per feed day: a calendar-sized list.
            refused_days = [r["feed_date"] for r in refused]
            taken -= sum(r["lines"] - r["bad"] for r in refused)
        if refused_days:
            log.warning("anomaly gate: not loading feed days %s", refused_days)
            admitted = admitted.where(~F.col("feed_date").isin(refused_days))
        events = with_doc_ids(admitted_to_insert(admitted, store), ["feed_date", "source_file", "line_no"], next_epoch(store, run_ts))
        written = lake.store.append("raw_events", events, load_id, extra=origin)
    inserted = written.count()
    report = IngestReport(read, bad, taken - inserted, inserted, load_id, refused_days)
    log.info("live ingest %s: %s", load_id, report)
    return written.select(*RAW_COLUMNS, "source_file", "line_no"), report


def backfill_by_day(lake: Lake, feed: DataFrame) -> DataFrame:
    """Replay the feed one feed day at a time, oldest first; each day runs at the end of that day.

    Each day's insert is appended before the next day starts, so a later day
    sees every id an earlier day stored. Returns the union of inserted rows.
    """
    days = [r["feed_date"] for r in feed.select("feed_date").distinct().orderBy("feed_date").collect()]
    load_ids = []
    for day in days:
        run_ts = datetime(day.year, day.month, day.day) + timedelta(days=1)
        _, report = ingest_live_feed(lake, feed.where(F.col("feed_date") == F.lit(day)), run_ts)
        load_ids.append(report.load_id)
    inserted = lake.store.read_loads("raw_events", load_ids)
    if inserted is None:
        inserted = lake.spark.createDataFrame([], schemas.RAW_EVENT).withColumn("feed_date", F.lit(None).cast("date"))
    return inserted.select(*RAW_COLUMNS, "feed_date")


def load_historical(lake: Lake, records: DataFrame, run_ts: datetime) -> tuple[DataFrame, dict]:
    """Envelope historical export records and insert those whose event id the store lacks."""
    with lake.store.staged(wrap_historical(records, run_ts)) as events:
        contents = content_sum(["export_file", "position", "event_id"])
        total, contents = events.agg(F.count(F.lit(1)), contents).first()
        load_id = load_id_of(run_ts, "historical", content_token(total, contents))
        store = lake.store.read_or_empty("raw_events", exclude_load=load_id)
        fresh = historical_events_to_insert(events, store)
        fresh = with_doc_ids(fresh, ["export_file", "position"], next_epoch(store, run_ts))
        written = lake.store.append("raw_events", fresh, load_id)
    inserted = written.count()
    counts = {"records": total, "inserted": inserted, "skipped": total - inserted, "load_id": load_id}
    log.info("bootstrap %s: %s", load_id, counts)
    return written.select(*RAW_COLUMNS), counts


def load_all_sources(lake: Lake, records: DataFrame, feed: DataFrame, run_ts: datetime) -> DataFrame:
    """Load historical exports, then the live feed, into the raw store; each adds only ids that it lacks by then.

    Returns the whole store, with ``load`` telling rows of earlier loads
    (stored) from those of this run (historical, live).
    """
    _, historical = load_historical(lake, records, run_ts)
    _, live = ingest_live_feed(lake, feed, run_ts)
    log.info(
        "all sources: historical %s inserted, %s skipped; live %s inserted, %s duplicates, %s rejected",
        historical["inserted"], historical["skipped"], live.inserted, live.duplicates, live.rejected,
    )
    loads = {"historical": historical["load_id"], "live": live.load_id}
    found = lake.store.read_or_empty("raw_events", exclude_load=loads.values()).withColumn("load", F.lit("stored"))
    for name, load_id in loads.items():
        rows = lake.store.read_loads("raw_events", [load_id])
        found = found.unionByName(rows.select(*schemas.RAW_EVENT.fieldNames(), F.lit(name).alias("load")))
    return found


# -- incremental and full loads -------------------------------------------------------------------


def read_marks(lake: Lake) -> dict[str, datetime]:
    """The current high-water mark per entity (a handful of rows)."""
    marks = lake.store.read("load_marks")
    if marks is None:
        return {}
    return {r["entity"]: r["high_water"] for r in marks.collect()}


def extract_batches(raw: DataFrame, marks: dict[str, datetime], run_ts: datetime | None = None) -> DataFrame:
    """(entity, raw event columns) for events with mark < ingested_at <= run_ts, per entity, in one scan.

    Comparisons are on timestamps, so events arriving during a run wait for
    the next run instead of being read twice. An event whose type names
    several entities belongs to each of them.
    """
    arrived = F.col("ingested_at")
    if run_ts is not None:
        raw = raw.where(arrived <= timestamp_literal(run_ts))
    known = [marks.get(entity) for entity in ENTITY_WORDS]
    if None not in known:
        # The least mark reaches the Parquet scan, which then skips older row groups.
        raw = raw.where(arrived > timestamp_literal(min(known)))
    belongs = []
    for entity, word in ENTITY_WORDS.items():
        due = names_entity(F.col("event_type"), word)
        if marks.get(entity) is not None:
            due &= arrived > timestamp_literal(marks[entity])
        belongs.append(F.when(due, F.lit(entity)))
    return raw.withColumn("entity", F.explode(F.array_compact(F.array(*belongs))))


def entity_batch(
    raw: DataFrame, marks: dict[str, datetime], entity: str, run_ts: datetime, keep_non_null: bool = False
) -> DataFrame:
    """Normalised batch of one entity for an incremental run; ``keep_non_null`` is for orders."""
    word = ENTITY_WORDS[entity]
    cond = F.col("ingested_at") <= timestamp_literal(run_ts)
    if marks.get(entity) is not None:
        cond = cond & (F.col("ingested_at") > timestamp_literal(marks[entity]))
    return batch_normalizer(entity, keep_non_null)(route_by_entity(raw, word).where(cond), run_ts)


def batch_normalizer(entity: str, keep_non_null: bool) -> Callable[[DataFrame, datetime], DataFrame]:
    """The function that turns an entity's raw events into its batch."""
    return normalize_orders_keep_non_null if keep_non_null and entity == "orders" else NORMALIZERS[entity]


def load_facts(lake: Lake, batches: dict[str, DataFrame], load_id: str, keep_non_null: bool = False) -> None:
    """Merge orders into fact_orders; append only new payments, refunds and shipments.

    Each fact table is written by its own job; the four touch disjoint tables
    and run concurrently.
    """

    def load(entity: str) -> None:
        table = FACT_TABLES[entity]
        if entity == "orders":
            target = lake.store.read_or_empty(table)
            lake.store.replace(table, merge_orders(target, batches[entity], keep_non_null))
            return
        existing = lake.store.read(table, exclude_load=load_id)
        key = schemas.ENTITY_KEYS[entity]
        lake.store.append(table, new_by_key(batches[entity], existing, key), load_id)

    run_concurrently(load, [e for e in ENTITIES if e in batches])


def run_concurrently(fn, items: list) -> list:
    """Run ``fn`` over independent items as concurrent Spark jobs; errors propagate."""
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        return list(pool.map(fn, items))


def incremental_load(
    lake: Lake,
    run_ts: datetime,
    keep_non_null: bool = False,
    admit: Callable[[DataFrame], Sequence[str]] | None = None,
    before_marks: Callable[[dict[str, DataFrame]], None] | None = None,
) -> DataFrame:
    """One incremental run: batches since each mark -> silver, CSV, facts; marks last.

    With ``keep_non_null`` a sparse update keeps an order's known values, both
    within the batch and in fact_orders, so the table does not depend on how
    events are split into runs. ``admit`` is given the new events and names the
    entities to load (default: all); the others keep their marks, so a later
    run takes their events in. ``before_marks`` is called with the batches once
    the facts are written.

    The raw store is scanned once: the new events are staged by entity, and
    each entity's batch is written once, so every sink reads the same rows.
    Returns the new marks (of empty batches too).
    """
    marks = read_marks(lake)
    since = hashlib.md5(repr(sorted(marks.items())).encode()).hexdigest()[:16]
    load_id = load_id_of(run_ts, "incremental", since)

    def stage(entity: str) -> DataFrame:
        rows = batch_normalizer(entity, keep_non_null)(events.where(F.col("entity") == entity), run_ts)
        batch = lake.store.append(f"batch_{entity}", rows, load_id)
        # Upsert by appending: the batch's rows win over earlier runs' rows on read.
        lake.store.append(f"silver_{entity}", batch.withColumn(RUN_ORDER, F.lit(load_id)), load_id)
        csv_sink.append_batch(batch, f"{lake.csv_root}/{entity}", load_id)
        return batch

    with lake.store.staged(extract_batches(lake.table("raw_events"), marks, run_ts), "entity") as events:
        entities = ENTITIES if admit is None else list(admit(events))
        # The entities touch disjoint tables, so their jobs are submitted
        # concurrently and share the cluster instead of queueing behind each other.
        batches = dict(zip(entities, run_concurrently(stage, entities), strict=True))
    load_facts(lake, batches, load_id, keep_non_null=keep_non_null)
    if before_marks is not None:
        before_marks(batches)
    new_marks = marks | {entity: utc(run_ts) for entity in entities}
    return lake.store.replace("load_marks", lake.spark.createDataFrame(list(new_marks.items()), schemas.LOAD_MARKS))


def write_silver(lake: Lake, entity: str, batch: DataFrame, run_ts: datetime) -> DataFrame:
    """Upsert a normalised batch into the entity's silver table; returns the batch as written."""
    load_id = load_id_of(run_ts)
    written = lake.store.append(f"silver_{entity}", batch.withColumn(RUN_ORDER, F.lit(load_id)), load_id)
    return written.select(*schemas.ENTITY_SCHEMAS[entity].fieldNames())


def silver_table(lake: Lake, entity: str) -> DataFrame:
    """The current silver rows of an entity: per key, the row of the latest run that wrote it."""
    log_rows = lake.store.read_or_empty(f"silver_{entity}")
    latest = keep_last(log_rows, schemas.ENTITY_KEYS[entity], order_col=RUN_ORDER)
    return latest.select(*schemas.ENTITY_SCHEMAS[entity].fieldNames())


def compact_silver(lake: Lake, entity: str) -> DataFrame:
    """Rewrite a silver table as one snapshot of its current rows; reads then touch one folder."""
    log_rows = lake.store.read_or_empty(f"silver_{entity}")
    lake.store.replace(f"silver_{entity}", keep_last(log_rows, schemas.ENTITY_KEYS[entity], order_col=RUN_ORDER))
    return silver_table(lake, entity)


def compact_tables(lake: Lake) -> None:
    """Fold the loads of every fact and silver table into one snapshot each; run it apart from the loads."""
    for entity in ENTITIES:
        lake.store.compact(FACT_TABLES[entity])
        compact_silver(lake, entity)


def order_dates(orders: DataFrame) -> tuple[date | None, date | None]:
    """The first and last creation date in an orders table."""
    day = F.to_date("created_at")
    return tuple(orders.agg(F.min(day), F.max(day)).first())


def full_reload(
    lake: Lake, run_ts: datetime, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Reprocess every raw event into the facts, rebuild the daily summary, write the DQ report.

    The summary covers every date with orders unless a range is given. Silver tables and marks
    are untouched. Returns (table_name, row_count) per fact table.
    """
    load_id = load_id_of(run_ts, "reload")

    # Each normalised batch is written once and read by every sink after it,
    # instead of being recomputed from the raw store by each of them.
    def stage(entity: str) -> DataFrame:
        rows = NORMALIZERS[entity](events.where(F.col("entity") == entity), run_ts)
        return lake.store.append(f"reload_{entity}", rows, load_id)

    with lake.store.staged(extract_batches(lake.table("raw_events"), {}), "entity") as events:
        batches = dict(zip(ENTITIES, run_concurrently(stage, ENTITIES), strict=True))
    load_facts(lake, batches, load_id)
    if start is None and end is None:
        start, end = order_dates(lake.table("fact_orders"))
    write_daily_summary(lake, start, end, run_ts)
    write_dq_report(lake, run_ts)
    rows = [(table, lake.table(table).count()) for table in FACT_TABLES.values()]
    return lake.spark.createDataFrame(rows, "table_name string, row_count bigint")


def write_daily_summary(lake: Lake, start: date | None, end: date | None, run_ts: datetime) -> DataFrame:
    """Overwrite the summary for exactly the dates in the range (default: yesterday); other dates keep their rows."""
    if start is None and end is None:
        start = end = utc(run_ts).date() - timedelta(days=1)
    summary = marts.daily_summary(
        lake.table("fact_orders"), lake.table("fact_refunds"), lake.table("fact_payments"), start, end, run_ts
    )
    existing = lake.store.read("fact_order_daily")
    if existing is not None:
        outside = ~marts.in_day_range(F.col("report_date").cast("timestamp"), start, end)
        kept = existing.where(outside | F.col("report_date").isNull())
        summary = kept.unionByName(schemas.conform(summary, schemas.DAILY_SUMMARY))
    return lake.store.replace("fact_order_daily", summary)


# -- data-quality report ---------------------------------------------------------------------------


def dq_report_row(lake: Lake, run_ts: datetime) -> dict:
    """Run the five checks; a failing check records its error and the others still run."""
    result: dict = {"generated_at": utc(run_ts), "errors": {}}

    def run(name, fn):
        try:
            result[name] = fn()
        except Exception as exc:  # a failing check must not stop the report
            result[name] = None
            result["errors"][name] = f"{type(exc).__name__}: {exc}"

    def events_by_type() -> dict:
        counts: dict = {}
        for r in quality.events_by_type(lake.required("raw_events")).collect():
            name = "null" if r["event_type"] is None else r["event_type"]
            counts[name] = counts.get(name, 0) + r["events"]
        return counts

    def count(check, *tables: str) -> int:
        return check(*map(lake.required, tables)).count()

    run("events_by_type", events_by_type)
    run(
        "paid_orders_without_payment",
        lambda: count(quality.paid_orders_without_payment, "fact_orders", "fact_payments"),
    )
    run("refunds_without_orders", lambda: count(quality.orphan_refunds, "fact_refunds", "fact_orders"))
    run(
        "payment_success_rate_by_vendor",
        lambda: [
            (r["vendor_id"], r["success_rate_pct"])
            for r in quality.payment_success_rate(lake.required("fact_payments")).collect()
        ],
    )
    run("late_refunds", lambda: count(quality.late_refunds, "fact_refunds", "fact_orders"))
    return result


def write_dq_report(lake: Lake, run_ts: datetime) -> DataFrame:
    """Write the dated JSON report ``dq_report_<date>.json`` and return it read back."""
    row = dq_report_row(lake, run_ts)
    report = lake.spark.createDataFrame(
        [
            (
                row["generated_at"],
                row.get("events_by_type"),
                row.get("paid_orders_without_payment"),
                row.get("refunds_without_orders"),
                row.get("payment_success_rate_by_vendor"),
                row.get("late_refunds"),
                row["errors"],
            )
        ],
        schemas.DQ_REPORT,
    )
    path = f"{lake.reports_root}/dq_report_{utc(run_ts).date().isoformat()}.json"
    report.coalesce(1).write.mode("overwrite").option("timestampFormat", csv_sink.TIMESTAMP_FORMAT).json(path)
    return (
        lake.spark.read.schema(schemas.DQ_REPORT)
        .option("timestampFormat", csv_sink.TIMESTAMP_FORMAT)
        .json(path)
    )


# -- dimensions ----------------------------------------------------------------------------------

DIMENSION_HEADERS_FROM_SCHEMA = {
    "dim_date": schemas.DIM_DATE,
    "dim_customer": schemas.DIM_CUSTOMER,
    "dim_vendor": schemas.DIM_VENDOR,
    "dim_product": schemas.DIM_PRODUCT,
}


def build_dimensions(spark: SparkSession, orders: DataFrame) -> dict[str, DataFrame]:
    return {
        "dim_date": dimensions.dim_date(spark),
        "dim_customer": dimensions.dim_customer(orders),
        "dim_vendor": dimensions.dim_vendor(orders),
        "dim_product": dimensions.dim_product(spark),
    }


def refresh_dimensions(lake: Lake, orders: DataFrame) -> DataFrame:
    """Rebuild and replace the four dimensions from normalised orders, then export them as CSV.

    An empty customer or vendor result keeps the previous table and export.
    Returns (dimension, row_count) after the run.
    """
    used = orders.select("customer_id", "vendor_id", "created_at")
    dims = build_dimensions(lake.spark, lake.store.replace("dimension_orders", used))
    rows = []
    for name, df in dims.items():
        written = lake.store.read(name)
        if name in ("dim_customer", "dim_vendor") and df.isEmpty():
            log.warning("%s is empty; keeping the previous table", name)
        else:
            written = lake.store.replace(name, df)
            csv_sink.replace_export(written, f"{lake.export_root}/{name}.csv")
        rows.append((name, 0 if written is None else written.count()))
    return lake.spark.createDataFrame(rows, "dimension string, row_count bigint")


def exported_files(lake: Lake) -> DataFrame:
    """(file_name, header, data_rows) for each dimension export that exists."""
    frames = []
    for name in DIMENSION_HEADERS_FROM_SCHEMA:
        path = f"{lake.export_root}/{name}.csv"
        if not path_exists(lake.spark, path):
            continue
        about = csv_sink.first_line_and_rows(lake.spark, path)
        frames.append(about.select(F.lit(f"{name}.csv").alias("file_name"), "header", "data_rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
