"""Timelines from events that arrive late and out of order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.json import as_text, first_scalar, resolve_scalars
from ledgerline.functions.timestamps import parse_timestamp, timestamp_literal
from ledgerline.operators.marts import money_sum
from ledgerline.operators.normalize import (
    DOC,
    ORDER_CHANGING,
    ORDER_FIXED,
    combine_orders_keep_non_null,
    order_rows,
    route_by_entity,
    with_parsed_payload,
)
from ledgerline.specs import SHIPMENT_ALIASES, STATUS_TIME_KEYS

#: Columns of a shipment's timeline and the status that each stands for.
MILESTONES = {
    "created_at": "CREATED",
    "picked_up_at": "PICKED_UP",
    "in_transit_at": "IN_TRANSIT",
    "delivered_at": "DELIVERED",
}


def _step(status: Column, time: Column) -> Column:
    return F.struct(F.upper(status).alias("status"), parse_timestamp(time).alias("time"))


def shipment_timeline(raw: DataFrame) -> DataFrame:
    """When each shipment was created, picked up, in transit and delivered: the earliest time of each status.

    The least time over all events doesn't depend on their order, and repeated events add nothing. Each event is
    first reduced to its own four times, so only those are shuffled, however long its history is.
    """
    events = with_parsed_payload(route_by_entity(raw, "shipment"))
    events = events.withColumn("_updates", F.try_variant_get(DOC, "$.updates", "array<variant>"))
    keys = {name: SHIPMENT_ALIASES[name] for name in ("shipment_id", "status", "dispatched_at", "delivered_at")}
    rows = resolve_scalars(events, DOC, keys | {"at": STATUS_TIME_KEYS}, ["_updates"])
    listed = F.transform(
        F.filter("_updates", lambda u: F.schema_of_variant(u).startswith("OBJECT")),
        lambda u: _step(as_text(first_scalar(u, ["status"])), as_text(first_scalar(u, ["time"]))),
    )
    flat = F.array(
        _step(as_text(F.col("status")), as_text(F.col("at"))),
        _step(F.lit("PICKED_UP"), as_text(F.col("dispatched_at"))),
        _step(F.lit("DELIVERED"), as_text(F.col("delivered_at"))),
    )
    steps = rows.select(
        as_text(F.col("shipment_id")).alias("shipment_id"), F.when(F.col("_updates").isNotNull(), listed).otherwise(flat).alias("steps")
    )

    def first(status: str) -> Column:
        return F.array_min(F.transform(F.filter("steps", lambda s: s["status"] == status), lambda s: s["time"]))

    times = steps.select("shipment_id", *[first(status).alias(name) for name, status in MILESTONES.items()])
    return times.groupBy("shipment_id").agg(*[F.min(name).alias(name) for name in MILESTONES]).where("shipment_id IS NOT NULL")


def vendor_outages(raw: DataFrame, max_silence: timedelta = timedelta(hours=6)) -> DataFrame:
    """Stretches longer than ``max_silence`` in which a vendor sent no live event, up to the store's last arrival.

    Times less than ``max_silence`` apart can't enclose an outage, so each vendor is first reduced to the first and
    last time in every such span. What is sorted per vendor then grows with the calendar, not with its events.
    """
    reach = timestamp_literal(raw.agg(F.max("ingested_at")).first()[0])
    live = raw.where(~F.coalesce(F.lower("event_type").startswith("historical_"), F.lit(False)))
    times = live.select("vendor", parse_timestamp(F.col("event_time")).alias("time")).where(F.col("time") <= reach)
    span = F.floor(F.unix_micros("time") / F.lit(max_silence // timedelta(microseconds=1)))
    spans = times.groupBy("vendor", span.alias("span")).agg(F.min("time").alias("first"), F.max("time").alias("last"))
    following = F.lead("first").over(Window.partitionBy("vendor").orderBy("span"))
    gaps = spans.select(
        "vendor", F.col("last").alias("silent_from"), F.coalesce(following, reach).alias("silent_to"), following.isNull().alias("ongoing")
    )
    length = F.unix_micros("silent_to") - F.unix_micros("silent_from")
    gaps = gaps.where(length > max_silence // timedelta(microseconds=1))
    return gaps.select("vendor", "silent_from", "silent_to", (length / 3_600_000_000).alias("silent_hours"), "ongoing")


def order_arrivals(raw: DataFrame) -> DataFrame:
    """Resolved order rows in which ``doc_id`` is replaced by event_id, ingested_at and the document's ``doc``."""
    # The row builder passes doc_id through as it is, so the other columns travel in its place.
    events = route_by_entity(raw, "order").withColumn("doc_id", F.struct("ingested_at", F.col("doc_id").alias("doc"), "event_id"))
    return order_rows(events).where(F.col("order_id").isNotNull()).select("doc_id.*", "order_id", *ORDER_CHANGING, *ORDER_FIXED)


def order_history(raw: DataFrame) -> DataFrame:
    """Each order's states over time: a row per unbroken period with the same state, from its first event on.

    A state holds the last known status, amount and update time and the first known customer, vendor, currency and
    creation time of what had arrived by then. Later copies of an event change nothing.
    """
    rows, arrival = order_arrivals(raw), F.struct("ingested_at", "doc")
    event = F.coalesce(F.concat(F.lit("e"), "event_id"), F.concat(F.lit("d"), "doc"))
    rows = rows.groupBy(event.alias("event")).agg(F.min_by(F.struct(*rows.columns), arrival).alias("row")).select("row.*")
    by_arrival = Window.partitionBy("order_id").orderBy("ingested_at", "doc")
    so_far = by_arrival.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = [F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ORDER_CHANGING]
    state += [F.first(c, ignorenulls=True).over(so_far).alias(c) for c in ORDER_FIXED]
    known = rows.select("order_id", "ingested_at", "doc", F.struct(*state).alias("state"), F.lead("ingested_at").over(by_arrival).alias("next"))
    # Events that arrive at the same time make one state.
    known = known.where(~F.col("next").eqNullSafe(F.col("ingested_at")))
    changed = known.withColumn("before", F.lag("state").over(by_arrival)).where(~F.col("before").eqNullSafe(F.col("state")))
    fields = ("customer_id", "vendor_id", "status", "gross_amount", "currency", "created_at", "updated_at")
    return changed.select(
        "order_id", F.col("ingested_at").alias("valid_from"), F.lead("ingested_at").over(by_arrival).alias("valid_to"), *[f"state.{c}" for c in fields]
    )


def revenue_restatement(arrivals: DataFrame) -> DataFrame:
    """Each day's orders and revenue as known when the day closed, and as known now; takes stored order arrivals."""
    now = combine_orders_keep_non_null(arrivals, "doc").where(F.col("created_at").isNotNull())
    close = F.date_add(F.to_date("created_at"), 1).cast("timestamp")
    now = now.select("order_id", "vendor_id", "gross_amount", F.to_date("created_at").alias("report_date"), close.alias("close"))
    early = arrivals.select("order_id", "ingested_at", "doc", F.col("gross_amount").alias("amount"), F.col("created_at").isNotNull().alias("dated"))
    early = early.join(now.select("order_id", "close"), "order_id").where(F.col("ingested_at") < F.col("close"))
    amount = F.max_by("amount", F.when(F.col("amount").isNotNull(), F.col("doc")))
    early = early.groupBy("order_id").agg(F.max("dated").alias("known"), amount.alias("amount"))
    known = F.coalesce(F.col("known"), F.lit(False))
    return now.join(early, "order_id", "left").groupBy("report_date", "vendor_id").agg(
        F.count_if(known).alias("orders_at_close"),
        F.coalesce(money_sum(F.when(known, F.col("amount"))), F.lit(0.0)).alias("revenue_at_close"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(money_sum("gross_amount"), F.lit(0.0)).alias("revenue"),
    )
