"""Nightly runs: incremental loads behind a quality gate, and a summary kept up to date day by day."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.timestamps import timestamp_literal
from ledgerline.operators import marts
from ledgerline.operators.normalize import TIMES, event_faults
from ledgerline.plans import jobs

log = logging.getLogger(__name__)

SUMMARY = "fact_order_daily"


def changed_days(lake: jobs.Lake, batches: dict[str, DataFrame], marks: dict[str, datetime]) -> DataFrame:
    """Distinct report days whose summary the batches can change, once they are in the facts.

    Days are taken from the stored rows, not from the events: an update without a creation time changes
    the day that its order was created on. Payments and refunds count only if they were stored after the last
    mark, which leaves out repeats of older ones and takes in what a run stored before it failed.
    """
    parts = []
    for entity in ("orders", "payments", "refunds"):
        key, day = schemas.ENTITY_KEYS[entity], TIMES[entity][0]
        stored = lake.table(jobs.FACT_TABLES[entity])
        if entity != "orders" and marks.get(entity) is not None:
            stored = stored.where(F.col("_ingested_at") > timestamp_literal(marks[entity]))
        stored = stored.join(batches[entity].select(key), key, "left_semi")
        parts.append(stored.select(F.to_date(day).alias("report_date")))
    return reduce(DataFrame.unionByName, parts).where(F.col("report_date").isNotNull()).distinct()


def refresh_summary_days(lake: jobs.Lake, days: DataFrame, run_ts: datetime) -> DataFrame:
    """Compute the summary of the given days anew and replace their rows; other days keep theirs."""
    with lake.store.staged(days) as days:
        first, last = days.agg(F.min("report_date"), F.max("report_date")).first()
        if first is None:
            return lake.table(SUMMARY)

        def of_these_days(entity: str) -> DataFrame:
            time = TIMES[entity][0]
            rows = lake.table(jobs.FACT_TABLES[entity]).where(marts.in_day_range(F.col(time), first, last))
            return rows.withColumn("report_date", F.to_date(time)).join(days, "report_date", "left_semi").drop("report_date")

        fresh = marts.daily_summary(*map(of_these_days, ("orders", "refunds", "payments")), None, None, run_ts)
        kept = lake.table(SUMMARY).join(days, "report_date", "left_anti")
        return lake.store.replace(SUMMARY, kept.unionByName(schemas.conform(fresh, schemas.DAILY_SUMMARY)))


def load_and_summarise(lake: jobs.Lake, run_ts: datetime) -> DataFrame:
    """Load new raw events into the facts, then bring the daily summary up to date for the days they changed.

    The summary is built in full only where there is none yet. Marks advance last, so a failed run is made
    good by the next one. Returns the summary table.
    """
    if not lake.store.exists(SUMMARY):
        jobs.write_daily_summary(lake, *jobs.order_dates(lake.table("fact_orders")), run_ts)
    marks = jobs.read_marks(lake)

    def refresh(batches: dict[str, DataFrame]) -> None:
        refresh_summary_days(lake, changed_days(lake, batches, marks), run_ts)

    jobs.incremental_load(lake, run_ts, before_marks=refresh)
    return lake.table(SUMMARY)


def gate_report(events: DataFrame, max_anomaly_pct: float) -> DataFrame:
    """One row per entity: its new events, how many of them are anomalous, and whether they may be loaded."""
    reports = []
    for entity in jobs.ENTITIES:
        faults = event_faults(events.where(F.col("entity") == entity), entity)
        counts = faults.agg(
            F.count(F.lit(1)).alias("events"), F.count_if("unusable").alias("unusable"), F.count_if("bad_value").alias("bad_values")
        )
        reports.append(counts.select(F.lit(entity).alias("entity"), "*"))
    anomalies = 100.0 * (F.col("unusable") + F.col("bad_values"))
    share = F.when(F.col("events") > 0, anomalies / F.col("events")).otherwise(F.lit(0.0))
    found = reduce(DataFrame.unionByName, reports).withColumn("anomaly_pct", share)
    return found.withColumn("proceed", F.col("anomaly_pct") <= max_anomaly_pct)


def gated_load(lake: jobs.Lake, run_ts: datetime, max_anomaly_pct: float = 5.0) -> DataFrame:
    """Load the entities whose new events are sound enough; returns the gate's report.

    A halted entity keeps its mark, so its events can be loaded once they are mended or the limit is raised.
    """
    reports = []

    def admit(events: DataFrame) -> list[str]:
        report = lake.store.append("load_gate", gate_report(events, max_anomaly_pct), jobs.load_id_of(run_ts, "gate"))
        reports.append(report)
        rows = report.collect()
        for row in rows:
            if not row["proceed"]:
                log.error("load of %s halted: %.1f %% of %s events are anomalous", row["entity"], row["anomaly_pct"], row["events"])
        return [row["entity"] for row in rows if row["proceed"]]

    jobs.incremental_load(lake, run_ts, admit=admit)
    return reports[0]
