from datetime import datetime, timezone

import pandas as pd
import pytest

from ledgerline.operators import normalize
from ledgerline.sources.tables import read_table
from ledgerline.specs import ORDER_ALIASES, PAYMENT_ALIASES, REFUND_ALIASES, SHIPMENT_ALIASES
from tests import row_statements as ref

RUN_TS = datetime(2025, 3, 17, tzinfo=timezone.utc)
SPECS = {
    "orders": (ORDER_ALIASES, "order_id"),
    "payments": (PAYMENT_ALIASES, "payment_id"),
    "refunds": (REFUND_ALIASES, "refund_id"),
    "shipments": (SHIPMENT_ALIASES, "shipment_id"),
}


def _raw_rows(spark, folder):
    pdf = pd.read_parquet(f"{folder}/raw_events.parquet")
    return [
        {k: (None if (v is None or (isinstance(v, float) and pd.isna(v))) else v) for k, v in r.items()}
        for r in pdf.to_dict("records")
    ]


def _norm(v):
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float):
        return round(v, 6)
    return v


@pytest.mark.parametrize("entity", ["orders", "payments", "refunds", "shipments"])
def test_normalizers_match_row_by_row_statement(spark, small_dir, entity):
    spec, key = SPECS[entity]
    expected = ref.normalize(_raw_rows(spark, small_dir), entity, spec)
    got = normalize.NORMALIZERS[entity](read_table(spark, small_dir, "raw_events"), RUN_TS).collect()
    got_map = {r[key]: r.asDict() for r in got}
    assert set(got_map) == set(expected)
    for k, row in expected.items():
        g = got_map[k]
        for col, v in row.items():
            if col == "doc_id":
                continue
            assert _norm(g[col]) == _norm(v), (entity, k, col, g[col], v)
        assert g["_ingested_at"] is not None


def test_keep_non_null_law_over_consecutive_batches(spark):
    # Made-up events: a sparse update before and after its order's creation.
    rows = [
        ("a1", "e1", "order_updated", None, "v1", '{"order_id": "O1", "status": "PAID"}'),
        ("a2", "e2", "order_created", None, "v1", '{"order_id": "O1", "amount": 10, "customer_id": "C1"}'),
        ("a3", "e3", "order_updated", None, "v1", '{"order_id": "O1", "updated_at": "2025-01-02T00:00:00Z"}'),
        ("a4", "e4", "order_created", None, "v2", '{"order_id": "O2", "amount": "7.5", "state": "Lagos"}'),
    ]
    raw = spark.createDataFrame(
        rows, "doc_id string, event_id string, event_type string, event_time string, vendor string, payload string"
    )
    whole = {r["order_id"]: r for r in normalize.normalize_orders_keep_non_null(raw, RUN_TS).collect()}
    assert whole["O1"]["status"] == "PAID"
    assert whole["O1"]["gross_amount"] == 10.0
    assert whole["O1"]["customer_id"] == "C1"
    assert whole["O2"]["status"] is None  # a region is no status
    assert whole["O2"]["gross_amount"] == 7.5
    plain = {r["order_id"]: r for r in normalize.normalize_orders(raw, RUN_TS).collect()}
    assert plain["O1"]["gross_amount"] is None  # the last sparse update wins whole


def test_batch_mode_uses_one_alias_for_the_whole_batch(spark):
    # Made-up order events using two different id aliases.
    rows = [
        ("a1", "e1", "order_created", None, "v1", '{"order_id": "A", "state": "open"}'),
        ("a2", "e2", "order_created", None, "v2", '{"orderId": "B", "status": "paid"}'),
    ]
    raw = spark.createDataFrame(
        rows, "doc_id string, event_id string, event_type string, event_time string, vendor string, payload string"
    )
    batch = {r["order_id"]: r for r in normalize.normalize_orders_batch_mode(raw, RUN_TS).collect()}
    assert set(batch) == {"A"}
    assert batch["A"]["status"] is None and batch["A"]["vendor_id"] == "v1"
    row_mode = {r["order_id"] for r in normalize.normalize_orders(raw, RUN_TS).collect()}
    assert row_mode == {"A", "B"}


def test_surrogate_refund_id_example(spark):
    # Made-up refund event without an id.
    raw = spark.createDataFrame(
        [("a1", "e1", "refund_issued", None, "v", '{"order_id": "ORD-1", "refunded_at": "2025-01-15T10:30:05Z"}')],
        "doc_id string, event_id string, event_type string, event_time string, vendor string, payload string",
    )
    assert normalize.refund_ids(raw).first()["refund_id"] == "18fd2ea39c9ce8d03db2644aa9b5a729"


def test_shipment_milestones_from_update_history(spark):
    # Made-up update history: out of order, mixed case, a bare string and a null status.
    payload = (
        '{"shipment_id": "S1", "updates": [{"status": "CREATED", "time": "2025-01-01T00:00:00Z"}, '
        '{"status": "delivered", "time": "2025-01-03T00:00:00Z"}, "junk", {"status": null}, '
        '{"status": "PICKED_UP", "time": "2025-01-02T00:00:00Z"}]}'
    )
    raw = spark.createDataFrame(
        [("a1", "e1", "shipment_updated", None, "v", payload)],
        "doc_id string, event_id string, event_type string, event_time string, vendor string, payload string",
    )
    row = normalize.shipment_update_rows(raw).first()
    assert row["dispatched_at"] == datetime(2025, 1, 2)
    assert row["delivered_at"] == datetime(2025, 1, 3)
    assert row["status"] == "PICKED_UP"


RAW_DDL = "doc_id string, event_id string, event_type string, event_time string, vendor string, payload string"


def test_batch_mode_refunds_make_ids_only_when_none_has_one(spark):
    # Made-up refunds: none carries an id, one lacks its time.
    rows = [
        ("a1", "e1", "refund_issued", None, "v", '{"order_id": "ORD-1", "refunded_at": "2025-01-15T10:30:05Z"}'),
        ("a2", "e2", "refund_issued", None, "v", '{"order_id": "ORD-2"}'),
    ]
    raw = spark.createDataFrame(rows, RAW_DDL)
    got = {r["order_id"]: r["refund_id"] for r in normalize.normalize_batch_mode(raw, "refunds", RUN_TS).collect()}
    import hashlib

    assert got["ORD-1"] == "18fd2ea39c9ce8d03db2644aa9b5a729"
    assert got["ORD-2"] == hashlib.md5(b"ORD-2nan").hexdigest()
    mixed = spark.createDataFrame(rows + [("a3", "e3", "refund_issued", None, "v", '{"refund_id": "R3", "order_id": "ORD-3"}')], RAW_DDL)
    assert {r["refund_id"] for r in normalize.normalize_batch_mode(mixed, "refunds", RUN_TS).collect()} == {"R3"}
    row_mode = {r["refund_id"] for r in normalize.normalize_refunds(mixed, RUN_TS).collect()}
    assert len(row_mode) == 3


def test_batch_mode_shipments_switch_to_update_histories(spark):
    # Made-up shipments: one with an update history, one with flat fields only.
    rows = [
        ("a1", "e1", "shipment_updated", None, "v",
         '{"shipment_id": "S1", "updates": [{"status": "CREATED", "time": "2025-01-01T00:00:00Z"}]}'),
        ("a2", "e2", "shipment_updated", None, "v",
         '{"shipment_id": "S2", "status": "DELIVERED", "delivered_at": "2025-01-02T00:00:00Z"}'),
    ]
    raw = spark.createDataFrame(rows, RAW_DDL)
    batch = {r["shipment_id"]: r for r in normalize.normalize_batch_mode(raw, "shipments", RUN_TS).collect()}
    assert batch["S1"]["status"] == "CREATED" and batch["S1"]["dispatched_at"] == datetime(2025, 1, 1)
    assert batch["S2"]["status"] is None and batch["S2"]["delivered_at"] is None
    row_mode = {r["shipment_id"]: r for r in normalize.normalize_shipments(raw, RUN_TS).collect()}
    assert row_mode["S2"]["status"] == "DELIVERED" and row_mode["S2"]["delivered_at"] == datetime(2025, 1, 2)


def test_amount_text_and_nan_become_double_or_null(spark):
    # Made-up payments: numeric text, NaN text and junk text as amounts.
    rows = [
        ("a1", "e1", "payment_succeeded", None, "v", '{"payment_id": "P1", "amount": "12.50"}'),
        ("a2", "e2", "payment_succeeded", None, "v", '{"payment_id": "P2", "amount": "NaN"}'),
        ("a3", "e3", "payment_succeeded", None, "v", '{"payment_id": "P3", "amount": "abc"}'),
    ]
    raw = spark.createDataFrame(rows, RAW_DDL)
    got = {r["payment_id"]: r["amount"] for r in normalize.normalize_payments(raw, RUN_TS).collect()}
    assert got == {"P1": 12.5, "P2": None, "P3": None}
