"""Nightly runs and upkeep of tables. All events and stored rows are made up for the tests."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import marts
from ledgerline.plans import jobs, maintenance, nightly
from ledgerline.session import new_run_dir
from tests.test_raw_store_reports import START, events

RUN_TS = START + timedelta(days=9)


def lake_of(spark, **tables):
    lake = jobs.Lake(spark, new_run_dir(spark, "test_nightly"))
    for name, rows in tables.items():
        lake.store.replace(name, rows)
    return lake


def typed_events(spark, rows):
    """Raw events from (event type, hours after the start, payload)."""
    found = events(spark, [payload for *_, payload in rows]).withColumn("n", F.conv(F.substring("doc_id", 17, 8), 16, 10).cast("int"))
    types, hours = (F.array(*[F.lit(row[at]) for row in rows]) for at in (0, 1))
    arrived = F.lit(START) + F.make_dt_interval(hours=hours[F.col("n")])
    return found.withColumn("event_type", types[F.col("n")]).withColumn("ingested_at", arrived).drop("n")


EVENTS = [
    ("order_created", 1, {"id": "A", "amount": 10, "created_at": "2025-03-01"}),
    ("order_created", 1, {"id": "B", "amount": 5, "created_at": "2025-03-02"}),
    ("order_created", 2, {"id": "C", "amount": 7, "created_at": "2025-03-03"}),
    ("payment_succeeded", 2, {"id": "P", "order_id": "A", "status": "success", "paid_at": "2025-03-01"}),
    ("order_updated", 30, {"id": "B", "amount": 50}),
    ("refund_issued", 31, {"order_id": "A", "amount": 3, "refunded_at": "2025-03-01"}),
    ("payment_succeeded", 32, {"id": "P", "order_id": "A", "status": "success", "paid_at": "2025-03-01"}),
    ("payment_failed", 50, {"id": "Q", "order_id": "C", "status": "failed", "paid_at": "2025-03-03"}),
    ("order_created", 51, {"id": "D", "amount": 1, "created_at": "2025-03-04"}),
]


def full_summary(lake):
    facts = [lake.table(name) for name in ("fact_orders", "fact_refunds", "fact_payments")]
    return marts.daily_summary(*facts, None, None, RUN_TS).drop("_computed_at")


def test_the_summary_equals_a_full_rebuild_after_every_run(spark):
    lake = lake_of(spark, raw_events=typed_events(spark, EVENTS))
    computed = []
    for hours in (3, 40, 60, 70):
        summary = nightly.load_and_summarise(lake, START + timedelta(hours=hours))
        assert sorted(summary.drop("_computed_at").collect()) == sorted(full_summary(lake).collect())
        computed.append({r["report_date"].day: (r["_computed_at"] - START) / timedelta(hours=1) for r in summary.collect()})
    assert computed == [{1: 3, 2: 3, 3: 3}, {1: 40, 2: 40, 3: 3}, {1: 40, 2: 40, 3: 60, 4: 60}, {1: 40, 2: 40, 3: 60, 4: 60}]


def test_a_later_run_makes_good_a_summary_that_failed(spark, monkeypatch):
    lake = lake_of(spark, raw_events=typed_events(spark, EVENTS))
    nightly.load_and_summarise(lake, START + timedelta(hours=3))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(nightly, "refresh_summary_days", lambda *args: (_ for _ in ()).throw(RuntimeError("made-up failure")))
        nightly.load_and_summarise(lake, START + timedelta(hours=40))
    summary = nightly.load_and_summarise(lake, START + timedelta(hours=60))
    assert sorted(summary.drop("_computed_at").collect()) == sorted(full_summary(lake).collect())


def test_the_gate_halts_an_entity_whose_events_are_anomalous(spark):
    rows = [
        ("order_created", 1, {"id": "A", "amount": "N/A"}), ("order_created", 1, {"amount": "N/A"}), ("order_created", 1, "[]"),
        ("order_created", 1, {"id": "A", "amount": "7.5", "created_at": "2025-03-01"}),
        ("order_created", 1, {"id": "A", "amount": "", "created_at": "soon"}),
        ("payment_succeeded", 1, {"id": "P", "amount": 1}), ("refund_issued", 1, "{"),
        ("shipment_updated", 1, {"id": "S", "shipped_at": "bad", "updates": [{"status": "created", "time": "2025-03-01"}]}),
        ("shipment_updated", 99, {"id": "T", "shipped_at": "bad"}),
    ]
    lake = lake_of(spark, raw_events=typed_events(spark, rows))
    found = {r["entity"]: tuple(r)[1:] for r in nightly.gated_load(lake, START + timedelta(hours=9)).collect()}
    assert found == {
        "orders": (5, 2, 2, 80.0, False), "payments": (1, 0, 0, 0.0, True), "refunds": (1, 1, 0, 100.0, False),
        "shipments": (1, 0, 0, 0.0, True),
    }
    assert set(jobs.read_marks(lake)) == {"payments", "shipments"}
    assert lake.table("fact_orders").count() == 0 and lake.table("fact_payments").count() == 1
    again = {r["entity"]: tuple(r)[1:] for r in nightly.gated_load(lake, START + timedelta(hours=10), max_anomaly_pct=100.0).collect()}
    assert again["orders"] == (5, 2, 2, 80.0, True) and again["payments"] == (0, 0, 0, 0.0, True)
    assert lake.table("fact_orders").count() == 1 and len(jobs.read_marks(lake)) == 4


def shipments(spark, rows):
    return spark.createDataFrame(rows, schemas.SHIPMENTS)


def test_repaired_shipments_have_one_current_row(spark):
    early, late = START - timedelta(days=9), START - timedelta(days=5)
    stored = [
        ("S", "A", "v", "CREATED", "x", None, None, early), ("S", "A", "v", "CREATED", "x", None, None, late),
        ("T", "B", "v", "a", None, None, None, late), ("T", "B", "v", "b", None, None, None, late),
        ("T", "B", "v", "z", None, None, late, early), ("s", None, None, None, None, None, None, early),
    ]
    raw = typed_events(spark, [
        ("shipment_updated", 1, {"id": "S", "status": "DELIVERED", "delivered_at": "2025-03-01"}),
        ("shipment_updated", 2, {"id": "N"}), ("shipment_updated", 999, {"id": "future"}),
    ])
    lake = lake_of(spark, fact_shipments=shipments(spark, stored), raw_events=raw)
    want = {
        ("S", None, "v", "DELIVERED", None, None, START, RUN_TS), ("N", None, "v", None, None, None, None, RUN_TS),
        ("T", "B", "v", "b", None, None, None, late), ("s", None, None, None, None, None, None, early),
    }
    for _ in range(2):
        rows = maintenance.repair_shipments(lake, RUN_TS).collect()
        assert len(rows) == 4 and {tuple(r) for r in rows} == want
    with pytest.raises(LookupError):
        maintenance.repair_shipments(lake_of(spark, raw_events=raw), RUN_TS)


def test_every_raw_id_is_matched_pending_or_lost(spark):
    raw = typed_events(spark, [
        ("shipment_updated", 1, {"id": "S"}), ("shipment_updated", 1, {"id": "s"}), ("shipment_updated", 9, {"id": "new"}),
        ("shipment_updated", 9, {"id": "s"}), ("shipment_updated", 1, {}), ("order_created", 1, {"id": "A"}),
    ])
    stored = [(key, None, None, None, None, None, None, START) for key in ("S", "S", "gone")]
    marks = spark.createDataFrame([("shipments", START + timedelta(hours=5))], schemas.LOAD_MARKS)
    lake = lake_of(spark, raw_events=raw, fact_shipments=shipments(spark, stored), load_marks=marks)
    found = {r["entity"]: tuple(r)[1:] for r in maintenance.reconcile(lake).collect()}
    assert found == {"orders": (1, 0, 0, 1, 0, 0), "payments": (0,) * 6, "refunds": (0,) * 6, "shipments": (3, 2, 1, 1, 1, 1)}


def test_compaction_changes_files_and_no_row(spark, monkeypatch):
    texts = ["", None, " A\r\n", "é\t", "{}"]
    lake = jobs.Lake(spark, new_run_dir(spark, "test_compaction"))
    for load in range(3):
        rows = events(spark, texts).withColumn("doc_id", F.concat(F.lit(f"{load}"), "doc_id")).withColumn("vendor", F.col("payload"))
        lake.store.append("raw_events", rows.repartition(4), f"load{load}")
    before = sorted(map(str, lake.table("raw_events").collect()))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="a row has no doc_id"):
        patch.setitem(lake.store.keys, "raw_events", ["doc_id"])
        lake.store.replace("raw_events", lake.table("raw_events").withColumn("doc_id", F.lit(None)))
    assert sorted(map(str, lake.table("raw_events").collect())) == before
    for files_before in (12, 1):
        store, report = maintenance.compact_raw_store(lake)
        assert (report.files_before, report.files_after) == (files_before, 1)
        assert sorted(map(str, store.collect())) == before


@pytest.mark.parametrize("fails_at", ["fact_payments", nightly.SUMMARY])
def test_a_load_is_rolled_back_even_after_a_run_that_failed(spark, monkeypatch, fails_at):
    rows = [
        *EVENTS, ("order_updated", 100, {"id": "B", "amount": 999, "created_at": "2025-03-08"}),
        ("order_created", 100, {"id": "E", "amount": 4, "created_at": "2025-03-05"}), ("payment_failed", 101, {"id": "P", "paid_at": "2025-03-06"}),
        ("refund_issued", 101, {"id": "R", "amount": 1, "refunded_at": "2025-03-02"}), ("order_updated", 101, {"id": "unloaded"}),
        ("order_created", 200, {"id": "E2", "amount": 4, "created_at": "2025-03-05"}), ("shipment_created", 101, {"id": "S"}),
    ]
    sound = [row for row in rows if not 100 <= row[1] < 102]
    raw, run = typed_events(spark, rows), START + timedelta(hours=150)
    lake, other = lake_of(spark, raw_events=raw), lake_of(spark, raw_events=typed_events(spark, sound))
    for each in (lake, other):
        jobs.incremental_load(each, run, keep_non_null=True)
        nightly.load_and_summarise(each, run)
    lake.store.replace("fact_orders", lake.table("fact_orders").where("order_id <> 'unloaded'"))
    begin, end = START + timedelta(hours=100), START + timedelta(hours=102)
    replace = lake.store.replace

    def failing(name, found):
        if name == fails_at:
            raise OSError("made up for the test")
        return replace(name, found)

    monkeypatch.setattr(lake.store, "replace", failing)
    with pytest.raises(OSError):
        maintenance.roll_back_load(lake, begin, end, RUN_TS)
    monkeypatch.undo()
    for _ in range(2):
        found = maintenance.roll_back_load(lake, begin, end, RUN_TS)
        assert {r["order_id"]: r["_ingested_at"] for r in found.collect()} == {"A": run, "B": RUN_TS, "C": run, "D": run}
        for table in jobs.FACT_TABLES.values():
            facts = [sorted(map(str, each.table(table).drop("_ingested_at").collect())) for each in (lake, other)]
            assert facts[0] == facts[1], table
        assert sorted(lake.table(nightly.SUMMARY).drop("_computed_at").collect()) == sorted(full_summary(lake).collect())
        assert lake.table("withdrawn_events").count() == 6 and lake.table("raw_events").count() == len(sound)
