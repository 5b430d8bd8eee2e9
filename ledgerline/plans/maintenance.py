"""Upkeep of stored tables: compaction, repair and reconciliation. Run these jobs apart from loads."""

from __future__ import annotations

import logging
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.timestamps import timestamp_literal
from ledgerline.operators.analysis import shipment_silver_gold_drift
from ledgerline.operators.fields import payload_fields
from ledgerline.operators.normalize import (
    ROW_BUILDERS,
    TIMES,
    combine_orders_keep_non_null,
    keep_last,
    normalize_shipments,
    route_by_entity,
)
from ledgerline.plans import jobs, nightly
from ledgerline.sinks.fs import total_bytes

log = logging.getLogger(__name__)

#: Size of the files that compaction aims at.
FILE_BYTES = 256 << 20


@dataclass
class Compaction:
    files_before: int
    files_after: int


def compact_raw_store(lake: jobs.Lake, file_bytes: int = FILE_BYTES) -> tuple[DataFrame, Compaction]:
    """Rewrite the raw store as few files of about ``file_bytes``; returns it read back, and the file counts.

    Neighbouring files are read together, so no row is shuffled. The new files become the store at once, when Spark
    commits them; until then, and if the run fails, readers see the old ones.
    """
    store = lake.required("raw_events")
    before = store.inputFiles()
    files = max(1, -(-total_bytes(lake.spark, before) // file_bytes))
    written = lake.store.replace("raw_events", store.coalesce(files).sortWithinPartitions("doc_id"))
    report = Compaction(len(before), len(written.inputFiles()))
    log.info("raw store: %s files before compaction, %s after", report.files_before, report.files_after)
    return lake.required("raw_events"), report


def repair_shipments(lake: jobs.Lake, run_ts: datetime) -> DataFrame:
    """Replace fact_shipments by one row per shipment in its current state; returns the table.

    A shipment with raw events takes its normalised row whole. Any other keeps its latest stored row; among rows
    stored at the same time the greatest by the other columns is kept, so a second repair finds nothing to do.
    """
    stored = lake.required("fact_shipments")
    received = lake.table("raw_events").where(F.col("ingested_at") <= timestamp_literal(run_ts))
    order = ["_ingested_at", "delivered_at", "dispatched_at", "status", "carrier", "order_id", "vendor_id"]
    with lake.store.staged(normalize_shipments(received, run_ts)) as current:
        others = stored.join(current.select("shipment_id"), "shipment_id", "left_anti")
        others = others.groupBy("shipment_id").agg(F.max(F.struct(*order)).alias("row")).select("shipment_id", "row.*")
        rows, ids = stored.agg(F.count(F.lit(1)), F.count_distinct("shipment_id")).first()
        advanced = shipment_silver_gold_drift(current, stored).count()
        written = lake.store.replace("fact_shipments", others.unionByName(current))
    log.info("fact_shipments: %s repeated rows removed, %s shipments advanced", rows - ids, advanced)
    return written


def rows_without(stored: DataFrame, entity: str, withdrawn: DataFrame, others: DataFrame, run_ts: datetime) -> tuple[DataFrame, DataFrame]:
    """Ids that the withdrawn events name, and the rows that the other events give for those of them that are stored.

    Joins are null-safe because a filter on the id would otherwise be pushed below the parsing of payloads, which then runs twice.
    """
    key, word = schemas.ENTITY_KEYS[entity], jobs.ENTITY_WORDS[entity]
    touched = ROW_BUILDERS[entity](route_by_entity(withdrawn, word)).select(key).distinct()
    wanted = stored.select(F.col(key).alias("id")).join(touched.select(F.col(key).alias("id")), "id", "left_semi").distinct()
    rows = ROW_BUILDERS[entity](route_by_entity(others, word))
    rows = rows.join(wanted, rows[key].eqNullSafe(wanted["id"]), "left_semi")
    current = combine_orders_keep_non_null(rows) if entity == "orders" else keep_last(rows, key)
    return touched, schemas.conform(current.withColumn("_ingested_at", timestamp_literal(run_ts)), schemas.ENTITY_SCHEMAS[entity])


def roll_back_load(lake: jobs.Lake, start: datetime, end: datetime, run_ts: datetime) -> DataFrame:
    """Withdraw the raw events that arrived from ``start`` to before ``end``; returns fact_orders.

    Every stored order, payment, refund and shipment that they name takes the row that all other events give it, or
    goes if none names it. The summary follows for each day that this changes. The events move to withdrawn_events.

    They leave the raw store last, and days that await their summary are noted before any fact changes. So a run that
    fails is made good by running it again, and another run after a whole one finds nothing to do. Parquet has
    no deletes: the raw store is written anew.
    """
    raw, arrived = lake.required("raw_events"), F.col("ingested_at")
    faulty = (arrived >= timestamp_literal(start)) & (arrived < timestamp_literal(end))
    if raw.where(faulty).isEmpty():
        log.info("no events arrived from %s to %s; nothing to roll back", start, end)
        return lake.required("fact_orders")
    load_id = jobs.load_id_of(run_ts, "rollback")
    withdrawn = lake.store.append("withdrawn_events", raw.where(faulty), load_id)
    others = raw.where(~F.coalesce(faulty, F.lit(False)))
    with ExitStack() as stack:
        facts, days = {}, []
        for entity, table in jobs.FACT_TABLES.items():
            key, stored = schemas.ENTITY_KEYS[entity], lake.table(table)
            touched, current = (stack.enter_context(lake.store.staged(rows)) for rows in rows_without(stored, entity, withdrawn, others, run_ts))
            facts[table] = stored.join(touched, key, "left_anti").unionByName(current)
            if entity != "shipments":
                changed = stored.join(touched, key, "left_semi").unionByName(current)
                days.append(changed.select(F.to_date(TIMES[entity][0]).alias("report_date")))
        if lake.store.exists("days_to_summarise"):  # a run that failed may have left some
            days.append(lake.table("days_to_summarise"))
        waiting = lake.store.replace("days_to_summarise", reduce(DataFrame.unionByName, days).where(F.col("report_date").isNotNull()).distinct())
        for table, rows in facts.items():
            lake.store.replace(table, rows)
    if lake.store.exists(nightly.SUMMARY):
        nightly.refresh_summary_days(lake, waiting, run_ts)
    else:
        jobs.write_daily_summary(lake, *jobs.order_dates(lake.table("fact_orders")), run_ts)
    lake.store.replace("days_to_summarise", waiting.limit(0))
    lake.store.replace("raw_events", others)
    return lake.required("fact_orders")


def reconcile(lake: jobs.Lake) -> DataFrame:
    """Per entity: which raw ids reached the facts, which wait for a load, and which were lost.

    Raw ids are reduced to one row with their first arrival before they meet the warehouse's ids.
    """
    marks = jobs.read_marks(lake)
    reports = []
    # A row builder passes doc_id through as it is, so the arrival time travels in its place.
    raw = lake.table("raw_events").withColumn("doc_id", F.col("ingested_at"))
    for entity, table in jobs.FACT_TABLES.items():
        key = F.col(schemas.ENTITY_KEYS[entity]).alias("id")
        events = route_by_entity(raw, jobs.ENTITY_WORDS[entity])
        received = ROW_BUILDERS[entity](events).select(key, "doc_id").groupBy("id").agg(F.min("doc_id").alias("first_seen"), F.lit(True).alias("raw"))
        stored = lake.table(table).select(key).distinct().withColumn("stored", F.lit(True))
        both = received.where(F.col("id").isNotNull()).join(stored.where(F.col("id").isNotNull()), "id", "full")
        new = F.lit(True) if marks.get(entity) is None else F.col("first_seen") > timestamp_literal(marks[entity])
        missing = F.col("stored").isNull()
        counts = {
            "raw_ids": F.col("raw"),
            "warehouse_ids": F.col("stored"),
            "matched": F.col("raw") & F.col("stored"),
            "pending": missing & new,
            "lost": missing & ~F.coalesce(new, F.lit(False)),
            "warehouse_only": F.col("raw").isNull(),
        }
        reports.append(both.agg(*[F.count_if(found).alias(name) for name, found in counts.items()]).select(F.lit(entity).alias("entity"), "*"))
    return reduce(DataFrame.unionByName, reports)


def catalogue_fields(lake: jobs.Lake, levels: int = 4) -> DataFrame:
    """Write the catalogue of payload fields; payloads nested deeper than ``levels`` are scanned again with twice as many."""
    while True:
        found = lake.store.replace("payload_fields", payload_fields(lake.table("raw_events"), levels))
        if found.where(F.col("field").isNull()).isEmpty():
            return found
        levels *= 2
