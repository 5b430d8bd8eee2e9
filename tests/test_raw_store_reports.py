"""Reports over the raw store against hand-made rows. All events are made up for the tests."""

import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators.buyers import buyer_profiles, cohort_retention, orders_with_buyers
from ledgerline.operators.fields import payload_fields
from ledgerline.operators.timelines import (
    order_arrivals,
    order_history,
    revenue_restatement,
    shipment_timeline,
    vendor_outages,
)

START = datetime(2025, 3, 1)


def events(spark, payloads, event_type="order_created", vendor="v"):
    """Raw events that arrive an hour apart; a text stands for a payload as it is."""
    rows = [
        (f"{n:024x}", f"e{n}", event_type, None, vendor, p if isinstance(p, str | None) else json.dumps(p), START + timedelta(hours=n))
        for n, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, schemas.RAW_EVENT)


def test_a_timeline_does_not_depend_on_the_order_of_events(spark):
    payloads = [
        {"id": "S", "updates": [{"status": "delivered", "time": "2025-03-05"}, {"status": "CREATED", "time": "2025-03-02"}, "lost", None]},
        {"id": "S", "updates": [{"status": "created", "time": "2025-03-01 10:00"}, {"status": "in_transit", "time": "bad"}, {"time": "2024-01-01"}]},
        {"shipmentId": "S", "status": "In_Transit", "update_time": None, "time": 1740960000, "shipped_at": "2025-03-02"},
        {"tracking": "T", "status": "returned", "ts": "2025-03-02", "delivery_date": "2025/03/09 00:00:00"},
        {"id": "U", "updates": []}, {"status": "CREATED", "time": "2025-03-02"}, "[1]", None,
    ]
    want = {
        "S": (datetime(2025, 3, 1, 10), datetime(2025, 3, 2), datetime(2025, 3, 3), datetime(2025, 3, 5)),
        "T": (None, None, None, datetime(2025, 3, 9)),
        "U": (None,) * 4,
    }
    for given in (payloads, payloads[::-1], payloads + payloads):
        found = shipment_timeline(events(spark, given, "shipment_updated")).collect()
        assert {r[0]: tuple(r[1:]) for r in found} == want and len(found) == 3


def test_every_payload_field_is_counted(spark):
    payloads = [
        {"orderId": 1, "order": {"id": "x", "deep": {"er": {"est": [1]}}, "none": {}}, "n": None},
        {"orderid": "y", "order": "text", "n": 1.5, "a.b": 1, "a": {"b": True}},
        '{"n": 1, "n": "last", "big": 1e300}', '{"broken": ', "[1]", None, "{}",
    ]
    rows = payload_fields(events(spark, payloads), 4).collect()
    found = {r["field"]: (r["events"], r["null_events"], r["value_types"]) for r in rows}
    assert len(rows) == len(found) and found == {
        "orderId": (1, 0, "number"), "orderid": (1, 0, "string"), "order": (1, 0, "string"), "order.id": (1, 0, "string"),
        "order.deep.er.est": (1, 0, "array"), "n": (3, 1, "number,string"), "a.b": (1, 0, "boolean,number"), "big": (1, 0, "number"),
    }
    seen = {r["field"]: (r["first_seen"], r["last_seen"]) for r in rows}
    assert seen["n"] == (START, START + timedelta(hours=2))
    shallow = {r["field"]: r["events"] for r in payload_fields(events(spark, payloads), 2).collect()}
    assert shallow[None] == 1 and "order.deep.er.est" not in shallow


def test_cohorts_follow_buyers_over_months(spark):
    payloads = [
        {"email": " Ann@x.org ", "created_at": "2025-01-05"},
        {"customer": {"email": "ann@X.org"}, "created_at": "2025-03-05", "customer_id": "9"},
        {"buyer": {"email": " "}, "customer_id": "bob", "created_at": "2025-01-31"},
        {"customer_id": "ann@x.org", "created_at": "2025-02-01"},
        {"customer_id": "bob", "created_at": "2025-01-01"},
        {"email": "late@x.org", "created_at": "soon"}, {"created_at": "2025-01-01"}, "{", None,
    ]
    want = {(date(2025, 1, 1), 0, 2, 2, 100.0), (date(2025, 1, 1), 2, 1, 2, 50.0), (date(2025, 2, 1), 0, 1, 1, 100.0)}
    for given in (payloads, payloads * 3):
        assert {tuple(r) for r in cohort_retention(events(spark, given)).collect()} == want


@pytest.mark.parametrize("report", [shipment_timeline, cohort_retention, order_history, lambda raw: payload_fields(raw, 3)])
def test_reports_of_an_empty_store_are_empty(spark, report):
    assert report(events(spark, [])).count() == 0


def test_outages_are_gaps_between_neighbouring_times(spark):
    hours = [0, 1, 7, 13.001, 30, 29, 90, None]  # the next to last is after the store's reach
    rows = events(spark, ["{}"] * len(hours)).withColumn("n", F.conv(F.substring("doc_id", 17, 8), 16, 10).cast("int"))
    times = F.array(*[F.lit(None if h is None else (START + timedelta(hours=h)).isoformat()) for h in hours])
    rows = rows.withColumn("event_time", times[F.col("n")]).drop("n").withColumn("ingested_at", F.lit(START + timedelta(hours=40)))
    found = sorted(vendor_outages(rows).collect())
    ends = [((r["silent_from"] - START) / timedelta(hours=1), (r["silent_to"] - START) / timedelta(hours=1), r["ongoing"]) for r in found]
    assert ends == [(7, 13.001, False), (13.001, 29, False), (30, 40, True)] and found[2]["silent_hours"] == 10
    assert vendor_outages(rows.withColumn("event_type", F.lit("Historical_order"))).count() == 0
    assert vendor_outages(rows.limit(0)).count() == 0


def test_an_orders_states_follow_its_events(spark):
    payloads = [
        {"id": "A", "status": "new"}, {"id": "A", "amount": 5, "created_at": "2025-03-01"}, {"id": "A", "status": "new"},
        {"id": "A", "status": "paid", "amount": 7, "customer_id": "c"}, {"id": "A", "status": "new"}, {"status": "lost"},
    ]
    rows = events(spark, payloads)
    late_copy = rows.where("event_id = 'e0'").withColumn("doc_id", F.lit("f" * 24)).withColumn("ingested_at", F.lit(START + timedelta(days=9)))
    # The third and fourth events arrive together.
    rows = rows.withColumn("ingested_at", F.when(F.col("event_id") == "e2", F.lit(START + timedelta(hours=3))).otherwise(F.col("ingested_at")))
    found = order_history(rows.unionByName(late_copy)).orderBy("valid_from").collect()
    hours = [((r["valid_from"] - START) // timedelta(hours=1), r["status"], r["gross_amount"], r["customer_id"]) for r in found]
    assert hours == [(0, "new", None, None), (1, "new", 5.0, None), (3, "paid", 7.0, "c"), (4, "new", 7.0, "c")]
    assert [r["valid_to"] for r in found] == [r["valid_from"] for r in found[1:]] + [None]


def test_revenue_is_restated_by_late_events(spark):
    payloads = [
        {"id": "A", "amount": 5, "created_at": "2025-03-01"}, {"id": "B", "amount": 1}, {"id": "C", "amount": 3, "created_at": "2025-02-01"},
        *[{"id": "A"}] * 22, {"id": "A", "amount": 8}, {"id": "B", "created_at": "2025-03-01"}, {"id": "D", "amount": 9},
    ]
    found = revenue_restatement(order_arrivals(events(spark, payloads))).orderBy("report_date").collect()
    assert [tuple(r) for r in found] == [(date(2025, 2, 1), "v", 0, 0.0, 1, 3.0), (date(2025, 3, 1), "v", 1, 5.0, 2, 9.0)]


def test_each_order_counts_for_one_buyer(spark):
    payloads = [
        {"id": "A", "customer_id": "7", "amount": 10, "currency": "usd", "created_at": "2025-03-02", "vendor": "w"},
        {"id": "A", "email": " Ann@x.org"}, {"id": "A", "email": "late@x.org", "amount": 20},
        {"id": "B", "buyer": {"email": "ANN@x.org"}, "amount": 5, "created_at": "2025-03-09", "vendor": "a"},
        {"id": "C", "customer_id": "ann@x.org", "amount": 1, "currency": "USD"},
        {"id": "D", "customer_id": " Bob", "created_at": "2025-03-01", "amount": 1e25}, {"id": "E", "amount": 9}, {"email": "no@order.id"},
        {"id": "F", "email": "ann@x.org", "amount": 3, "created_at": "2025-03-05", "vendor": "w"}, "{", None,
    ]
    fx = spark.createDataFrame([(date(2025, 3, 1), 1000), (date(2025, 3, 3), 2000)], "rate_date date, usdngn long")
    day = [datetime(2025, 3, n) for n in range(1, 10)]
    want = {
        ("ann@x.org", "email", 3, day[1], day[8], "w", 20 * 1000 + 5 + 3.0), ("ann@x.org", "customer_id", 1, None, None, "v", 0.0),
        (" Bob", "customer_id", 1, day[0], day[0], "v", 1e25),
    }
    for given in (payloads, payloads * 2):
        found = buyer_profiles(orders_with_buyers(events(spark, given)), fx)
        assert {tuple(r[c] for c in ("buyer", "id_kind", "orders", "first_order_at", "last_order_at", "top_vendor", "spend_ngn")) for r in found.collect()} == want
    assert buyer_profiles(orders_with_buyers(events(spark, [])), fx).count() == 0
