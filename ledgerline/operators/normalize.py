"""Raw events -> silver entities (orders, payments, refunds, shipments).

Each normaliser routes raw events by a word in their type, parses the payload
once, resolves every standard column from its list of key aliases, parses
times, drops rows without a key and keeps one row per key: the last event by
``doc_id`` (insertion order of the raw store).

Keeping the last row per key is a ``max_by`` aggregation rather than a window:
Spark combines rows map-side before the shuffle, so a key that holds a large
share of all events does not end up sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline import schemas
from ledgerline.functions.json import (
    as_double,
    as_text,
    first_scalar,
    first_string,
    has_key,
    parse_object,
    resolve_scalars,
)
from ledgerline.functions.timestamps import parse_timestamp, timestamp_literal
from ledgerline.specs import (
    LEGACY_ORDER_ALIASES,
    LEGACY_PAYMENT_ALIASES,
    LEGACY_REFUND_ALIASES,
    LEGACY_SHIPMENT_ALIASES,
    ORDER_ALIASES,
    PAYMENT_ALIASES,
    REFUND_ALIASES,
    SHIPMENT_ALIASES,
)

DOC = "_doc"


def names_entity(event_type: Column, word: str) -> Column:
    """Whether an event type contains an entity's word, ignoring case."""
    return F.lower(event_type).contains(word.lower())


def route_by_entity(raw: DataFrame, word: str) -> DataFrame:
    """Raw events whose event_type contains ``word``, ignoring case; null types never match."""
    return raw.where(names_entity(F.col("event_type"), word))


def with_parsed_payload(events: DataFrame) -> DataFrame:
    """Add ``_doc``, the payload as a variant object (null when invalid or not an object)."""
    return events.withColumn(DOC, parse_object(F.col("payload")))


def _doc() -> Column:
    return F.col(DOC)


def _stamp(run_ts: datetime | None) -> Column:
    return timestamp_literal(run_ts)


def keep_last(rows: DataFrame, key: str, order_col: str = "doc_id") -> DataFrame:
    """One row per non-null ``key``: the whole row with the greatest ``order_col``.

    Rows with a null key get a null ordering, so ``max_by`` returns null for
    that group and it is dropped after the aggregate. Filtering the key
    before the aggregate would let the optimizer push the filter below the
    projection and parse every payload twice.
    """
    others = [c for c in rows.columns if c != key]
    ordering = F.when(F.col(key).isNotNull(), F.col(order_col))
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*others), ordering).alias("_row"))
    return latest.where(F.col("_row").isNotNull()).select(key, "_row.*")


# -- row-level resolution -----------------------------------------------------------


def _resolve(events: DataFrame, aliases: Mapping[str, Sequence[str]], keep: Sequence[str]) -> DataFrame:
    """Parsed events with one variant column per standard column (first scalar alias)."""
    return resolve_scalars(with_parsed_payload(events), DOC, aliases, keep)


def _amount(column: str) -> Column:
    """A resolved scalar as double; numeric text counts, NaN becomes null."""
    return F.nanvl(as_double(F.col(column)), F.lit(None).cast("double"))


def _text(column: str) -> Column:
    return as_text(F.col(column))


def _time(column: str) -> Column:
    return parse_timestamp(as_text(F.col(column)))


def order_rows(
    events: DataFrame, aliases: Mapping[str, Sequence[str]] = ORDER_ALIASES, extra: Mapping[str, Column] | None = None
) -> DataFrame:
    """One resolved order row per order event (no dedup): doc_id, the order columns and ``extra`` ones of the parsed payload."""
    extra = dict(extra or {})
    parsed = with_parsed_payload(events).withColumns(extra)
    resolved = resolve_scalars(parsed, DOC, aliases, ["doc_id", "vendor", *extra])
    return resolved.select(
        "doc_id",
        *extra,
        _text("order_id").alias("order_id"),
        _text("customer_id").alias("customer_id"),
        F.coalesce(_text("vendor_id"), F.col("vendor")).alias("vendor_id"),
        _text("status").alias("status"),
        _amount("gross_amount").alias("gross_amount"),
        _text("currency").alias("currency"),
        _time("created_at").alias("created_at"),
        _time("updated_at").alias("updated_at"),
    )


def payment_rows(events: DataFrame, aliases: Mapping[str, Sequence[str]] = PAYMENT_ALIASES) -> DataFrame:
    """One resolved payment row per payment event; the vendor is the envelope's."""
    resolved = _resolve(events, aliases, ["doc_id", "vendor"])
    return resolved.select(
        "doc_id",
        _text("payment_id").alias("payment_id"),
        _text("order_id").alias("order_id"),
        F.col("vendor").alias("vendor_id"),
        _text("status").alias("status"),
        _amount("amount").alias("amount"),
        _text("currency").alias("currency"),
        _text("payment_method").alias("payment_method"),
        _time("attempted_at").alias("attempted_at"),
    )


def surrogate_refund_id(order_id: Column, refunded_at_text: Column, event_id: Column) -> Column:
    """MD5 of order id followed directly by the unparsed refund time; MD5 of event_id if either is null."""
    return F.when(
        order_id.isNotNull() & refunded_at_text.isNotNull(), F.md5(F.concat(order_id, refunded_at_text))
    ).otherwise(F.md5(event_id))


def refund_rows(events: DataFrame, aliases: Mapping[str, Sequence[str]] = REFUND_ALIASES) -> DataFrame:
    """One resolved refund row per refund event, with the surrogate id applied per row."""
    resolved = _resolve(events, aliases, ["doc_id", "vendor", "event_id"])
    texts = resolved.select(
        "doc_id",
        "vendor",
        "event_id",
        _text("refund_id").alias("source_refund_id"),
        _text("order_id").alias("order_id"),
        _text("payment_id").alias("payment_id"),
        _amount("amount").alias("amount"),
        _text("currency").alias("currency"),
        _text("reason").alias("reason"),
        _text("refunded_at").alias("refunded_at_text"),
    )
    return texts.select(
        "doc_id",
        F.coalesce(
            F.col("source_refund_id"),
            surrogate_refund_id(F.col("order_id"), F.col("refunded_at_text"), F.col("event_id")),
        ).alias("refund_id"),
        "order_id",
        "payment_id",
        F.col("vendor").alias("vendor_id"),
        "amount",
        "currency",
        "reason",
        parse_timestamp(F.col("refunded_at_text")).alias("refunded_at"),
    )


def _updates(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.updates", "array<variant>")


def _status_text(update: Column) -> Column:
    return F.try_variant_get(update, "$.status", "string")


def _first_time_with_status(updates: Column, status: str) -> Column:
    matches = F.filter(updates, lambda u: F.upper(_status_text(u)) == F.lit(status))
    return F.try_variant_get(F.get(matches, 0), "$.time", "string")


def milestone_texts(updates: Column) -> tuple[Column, Column]:
    """The unparsed dispatch and delivery times of a status-update history."""
    dispatched = F.coalesce(_first_time_with_status(updates, "PICKED_UP"), _first_time_with_status(updates, "CREATED"))
    return dispatched, _first_time_with_status(updates, "DELIVERED")


def update_milestones(updates: Column) -> tuple[Column, Column, Column]:
    """(last status, dispatched_at, delivered_at) from a status-update history.

    The last status is taken by position; dispatch is the first PICKED_UP,
    else the first CREATED; delivery the first DELIVERED. Status matching
    ignores case; entries that are not objects or have no status are skipped.
    """
    last_status = _status_text(F.try_element_at(updates, F.lit(-1)))
    dispatched, delivered = milestone_texts(updates)
    return last_status, parse_timestamp(dispatched), parse_timestamp(delivered)


def shipment_rows(events: DataFrame, aliases: Mapping[str, Sequence[str]] = SHIPMENT_ALIASES) -> DataFrame:
    """One resolved shipment row per shipment event.

    With an ``updates`` array, status and milestones come from it; otherwise
    from the flat aliases. The choice is made per row.
    """
    parsed = with_parsed_payload(events).withColumn("_updates", _updates(_doc()))
    resolved = resolve_scalars(parsed, DOC, aliases, ["doc_id", "vendor", "_updates"])
    updates = F.col("_updates")
    last_status, dispatched, delivered = update_milestones(updates)
    has_updates = updates.isNotNull()
    return resolved.select(
        "doc_id",
        _text("shipment_id").alias("shipment_id"),
        _text("order_id").alias("order_id"),
        F.col("vendor").alias("vendor_id"),
        F.when(has_updates, last_status).otherwise(_text("status")).alias("status"),
        _text("carrier").alias("carrier"),
        F.when(has_updates, dispatched).otherwise(_time("dispatched_at")).alias("dispatched_at"),
        F.when(has_updates, delivered).otherwise(_time("delivered_at")).alias("delivered_at"),
    )


# Columns whose values must convert to a number or to a time.
AMOUNTS = {"orders": ["gross_amount"], "payments": ["amount"], "refunds": ["amount"], "shipments": []}
TIMES = {
    "orders": ["created_at", "updated_at"],
    "payments": ["attempted_at"],
    "refunds": ["refunded_at"],
    "shipments": ["dispatched_at", "delivered_at"],
}


def event_faults(events: DataFrame, entity: str) -> DataFrame:
    """Per event of an entity: ``unusable`` (no JSON object or no key) and ``bad_value`` (an amount or time that converts to none).

    Columns are resolved as the entity's normaliser does.
    """
    key = schemas.ENTITY_KEYS[entity]
    parsed = with_parsed_payload(events).withColumn("_updates", _updates(_doc())).withColumn("_parsed", _doc().isNotNull())
    rows = resolve_scalars(parsed, DOC, ENTITY_ALIASES[entity], ["event_id", "_updates", "_parsed"])
    own_key = _text(key)
    if entity == "refunds":
        own_key = F.coalesce(own_key, surrogate_refund_id(_text("order_id"), _text("refunded_at"), F.col("event_id")))
    times = {column: _text(column) for column in TIMES[entity]}
    if entity == "shipments":
        listed = dict(zip(TIMES[entity], milestone_texts(F.col("_updates")), strict=True))
        times = {c: F.when(F.col("_updates").isNotNull(), listed[c]).otherwise(text) for c, text in times.items()}
    bad = [_text(column).isNotNull() & _amount(column).isNull() for column in AMOUNTS[entity]]
    bad += [text.isNotNull() & parse_timestamp(text).isNull() for text in times.values()]
    unusable = ~F.col("_parsed") | own_key.isNull()
    return rows.select(unusable.alias("unusable"), (~unusable & reduce(or_, bad)).alias("bad_value"))


# -- entity normalisers -------------------------------------------------------------


def _finish(rows: DataFrame, key: str, schema, run_ts: datetime | None) -> DataFrame:
    latest = keep_last(rows, key)
    return schemas.conform(latest.withColumn("_ingested_at", _stamp(run_ts)), schema)


def normalize_with_doc_id(raw: DataFrame, entity: str, run_ts: datetime | None = None) -> DataFrame:
    """An entity's normalised rows plus ``_doc_id``, the raw document that won each key.

    Used where batches are combined later (streaming upserts), so that the
    later document still wins whatever order the batches arrive in.
    """
    word, key, schema = ENTITY_SPECS[entity]
    rows = ROW_BUILDERS[entity](route_by_entity(raw, word))
    latest = keep_last(rows, key).withColumnRenamed("doc_id", "_doc_id")
    with_doc = StructType(schema.fields + [StructField("_doc_id", StringType())])
    return schemas.conform(latest.withColumn("_ingested_at", _stamp(run_ts)), with_doc)


def normalize_orders(raw: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """One current row per order_id from order events; the last event by doc_id wins whole."""
    return _finish(order_rows(route_by_entity(raw, "order")), "order_id", schemas.ORDERS, run_ts)


def normalize_payments(raw: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """One row per payment_id; status kept as received."""
    return _finish(payment_rows(route_by_entity(raw, "payment")), "payment_id", schemas.PAYMENTS, run_ts)


def normalize_refunds(raw: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """One row per refund_id, with a stable surrogate id where the source has none."""
    return _finish(refund_rows(route_by_entity(raw, "refund")), "refund_id", schemas.REFUNDS, run_ts)


def normalize_shipments(raw: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """One row per shipment_id with last status and dispatch and delivery milestones."""
    return _finish(
        shipment_rows(route_by_entity(raw, "shipment")), "shipment_id", schemas.SHIPMENTS, run_ts
    )


# Per-event row builders (before one row per key is kept).
ROW_BUILDERS = {"orders": order_rows, "payments": payment_rows, "refunds": refund_rows, "shipments": shipment_rows}
ENTITY_ALIASES = {
    "orders": ORDER_ALIASES,
    "payments": PAYMENT_ALIASES,
    "refunds": REFUND_ALIASES,
    "shipments": SHIPMENT_ALIASES,
}
LEGACY_ALIASES = {
    "orders": LEGACY_ORDER_ALIASES,
    "payments": LEGACY_PAYMENT_ALIASES,
    "refunds": LEGACY_REFUND_ALIASES,
    "shipments": LEGACY_SHIPMENT_ALIASES,
}

ENTITY_SPECS = {
    "orders": ("order", "order_id", schemas.ORDERS),
    "payments": ("payment", "payment_id", schemas.PAYMENTS),
    "refunds": ("refund", "refund_id", schemas.REFUNDS),
    "shipments": ("shipment", "shipment_id", schemas.SHIPMENTS),
}

NORMALIZERS = {
    "orders": normalize_orders,
    "payments": normalize_payments,
    "refunds": normalize_refunds,
    "shipments": normalize_shipments,
}

# Order columns that change over an order's life (take the latest known value)
# and those fixed at creation (take the first known value).
ORDER_CHANGING = ["status", "gross_amount", "updated_at"]
ORDER_FIXED = ["customer_id", "vendor_id", "currency", "created_at"]


def combine_orders_keep_non_null(rows: DataFrame, order_col: str = "doc_id", extra: Sequence[str] = ()) -> DataFrame:
    """Per order_id: changing fields take their last non-null value, fixed fields and ``extra`` ones their first.

    ``rows`` holds order columns and an ordering column. The rule is
    associative over consecutive batches, so incremental loads equal one load.
    """
    order = F.col(order_col)
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in ORDER_CHANGING]
    aggs += [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in [*ORDER_FIXED, *extra]]
    aggs.append(F.count("order_id").alias("_events"))
    combined = rows.groupBy("order_id").agg(*aggs)
    # Null ids are dropped after the aggregate (count of a null id is 0), so the
    # test cannot be pushed below the payload parsing and evaluated twice.
    return combined.where(F.col("_events") > 0).drop("_events")


def normalize_orders_keep_non_null(raw: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Orders where a sparse update cannot erase known values."""
    combined = combine_orders_keep_non_null(order_rows(route_by_entity(raw, "order")))
    return schemas.conform(combined.withColumn("_ingested_at", _stamp(run_ts)), schemas.ORDERS)


# -- legacy batch-wide alias resolution ------------------------------------------------


def batch_alias_choice(events: DataFrame, aliases: Mapping[str, Sequence[str]]) -> dict[str, str | None]:
    """For each column, the first alias present as a top-level key anywhere in the batch.

    One aggregation of presence flags over the batch; its single row (one
    flag per alias) is all that reaches the driver.
    """
    parsed = with_parsed_payload(events)
    flags = []
    names = []
    for column, keys in aliases.items():
        for i, key in enumerate(keys):
            names.append((column, key))
            flags.append(F.max(has_key(_doc(), key).cast("int")).alias(f"f{len(flags)}"))
    row = parsed.agg(*flags).first()
    choice: dict[str, str | None] = {column: None for column in aliases}
    for i, (column, key) in enumerate(names):
        if choice[column] is None and row is not None and row[i] == 1:
            choice[column] = key
    return choice


def _pick(choice: Mapping[str, str | None], column: str) -> Column:
    key = choice[column]
    return first_scalar(_doc(), [key]) if key else F.lit(None).cast("variant")


def normalize_orders_batch_mode(
    raw: DataFrame,
    run_ts: datetime | None = None,
    aliases: Mapping[str, Sequence[str]] = LEGACY_ORDER_ALIASES,
) -> DataFrame:
    """Orders by the legacy rule: one alias per column for the whole batch.

    A row lacking the chosen key gets null even if another alias holds a
    value; if the vendor column is null on every row, every row takes the
    envelope's vendor. Nested keys are never read.
    """
    return normalize_batch_mode(raw, "orders", run_ts, aliases)


def normalize_batch_mode(
    raw: DataFrame,
    entity: str,
    run_ts: datetime | None = None,
    aliases: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Any entity by the legacy batch-wide rule.

    Each column uses the first alias present as a key anywhere in the batch,
    for every row. Refunds get surrogate ids only when no refund of the batch
    has one (a missing part is hashed as the text ``nan``); otherwise rows
    without an id are dropped. Shipments take status and milestones from
    update histories for every row as soon as one row has an ``updates`` key.
    """
    word, key, schema = ENTITY_SPECS[entity]
    aliases = aliases or LEGACY_ALIASES[entity]
    events = route_by_entity(raw, word)
    extra = {"_updates": ["updates"]} if entity == "shipments" else {}
    choice = batch_alias_choice(events, {**aliases, **extra})
    parsed = with_parsed_payload(events)
    text = {c: as_text(_pick(choice, c)) for c in aliases}
    rows = parsed.select(
        "doc_id",
        "vendor",
        "event_id",
        _updates(_doc()).alias("_updates"),
        *[
            (as_double(_pick(choice, c)) if c in ("gross_amount", "amount") else text[c]).alias(c)
            for c in aliases
        ],
    )
    if entity == "orders":
        vendor_all_null = rows.where(F.col("vendor_id").isNotNull()).isEmpty()
        if vendor_all_null:
            rows = rows.withColumn("vendor_id", F.col("vendor"))
    else:
        rows = rows.withColumn("vendor_id", F.col("vendor"))
    for c in ("created_at", "updated_at", "attempted_at", "refunded_at", "dispatched_at", "delivered_at"):
        if c in aliases:
            rows = rows.withColumn(f"_raw_{c}", F.col(c)).withColumn(c, parse_timestamp(F.col(c)))
    if entity == "refunds":
        if rows.where(F.col("refund_id").isNotNull()).isEmpty():
            order_part = F.coalesce(F.col("order_id"), F.lit("nan"))
            time_part = F.coalesce(F.col("_raw_refunded_at"), F.lit("nan"))
            rows = rows.withColumn("refund_id", F.md5(F.concat(order_part, time_part)))
    if entity == "shipments" and choice["_updates"] is not None:
        last_status, dispatched, delivered = update_milestones(F.col("_updates"))
        rows = rows.select(
            *[c for c in rows.columns if c not in ("status", "dispatched_at", "delivered_at")],
            last_status.alias("status"),
            dispatched.alias("dispatched_at"),
            delivered.alias("delivered_at"),
        )
    return _finish(rows.select("doc_id", *schema.fieldNames()[:-1]), key, schema, run_ts)


# -- single-purpose projections ---------------------------------------------------------


def attribute_vendor(raw: DataFrame) -> DataFrame:
    """Order events -> (doc_id, vendor_id): the payload's vendor string if any, else the envelope's."""
    events = with_parsed_payload(route_by_entity(raw, "order"))
    return events.select(
        "doc_id",
        F.coalesce(first_string(_doc(), ORDER_ALIASES["vendor_id"]), F.col("vendor")).alias("vendor_id"),
    )


def refund_ids(raw: DataFrame) -> DataFrame:
    """Refund events -> (doc_id, refund_id) with the surrogate rule applied per row."""
    return refund_rows(route_by_entity(raw, "refund")).select("doc_id", "refund_id")


def shipment_update_rows(raw: DataFrame) -> DataFrame:
    """Shipment events whose payload has an updates array, with their milestones."""
    events = with_parsed_payload(route_by_entity(raw, "shipment"))
    updates = _updates(_doc())
    last_status, dispatched, delivered = update_milestones(updates)
    return events.where(updates.isNotNull()).select(
        "doc_id",
        last_status.alias("status"),
        dispatched.alias("dispatched_at"),
        delivered.alias("delivered_at"),
    )


def parse_event_times(raw: DataFrame) -> DataFrame:
    """(doc_id, event_time, parsed) for every raw event."""
    return raw.select("doc_id", "event_time", parse_timestamp(F.col("event_time")).alias("parsed"))


def referenced_order_id(events: DataFrame) -> DataFrame:
    """Parsed events with ``ref_order_id``: the order id a payment, refund or shipment points at."""
    resolved = _resolve(events, {"ref": PAYMENT_ALIASES["order_id"]}, events.columns)
    return resolved.withColumn("ref_order_id", as_text(F.col("ref"))).drop("ref")
