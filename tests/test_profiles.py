import hashlib
import json
from collections import Counter, defaultdict
from datetime import datetime

import pandas as pd

from ledgerline.plans import catalog
from ledgerline.specs import ORDER_ALIASES, SHIPMENT_ALIASES
from tests import row_statements as ref
from tests.conftest import RUN_TS


def _rows(folder, table):
    pdf = pd.read_parquet(f"{folder}/{table}.parquet")
    out = []
    for r in pdf.to_dict("records"):
        out.append({k: (None if v is None or (not isinstance(v, (str, list, dict)) and pd.isna(v)) else v)
                    for k, v in r.items()})
    return out


def _admitted(folder):
    rows = sorted(_rows(folder, "feed_lines"), key=lambda r: (r["feed_date"], r["source_file"], r["line_no"]))
    out = []
    for r in rows:
        verdict, obj = ref.classify_line(r["line"])
        if verdict == "admitted":
            out.append((r, obj))
    return out


def test_parse_timestamps_row_by_row(spark, small_dir):
    got = {r["doc_id"]: r["parsed"] for r in catalog.parse_timestamps(spark, small_dir).collect()}
    for r in _rows(small_dir, "raw_events"):
        want = ref.parse_ts(r["event_time"])
        want = None if want is None else want.replace(tzinfo=None)
        assert got[r["doc_id"]] == want, (r["event_time"], got[r["doc_id"]], want)


def test_parse_timestamps_accepted_shapes(spark):
    from ledgerline.functions.timestamps import parse_timestamp

    cases = {
        "2025-01-15T10:30:05Z": datetime(2025, 1, 15, 10, 30, 5),
        "2025-01-15 10:30": datetime(2025, 1, 15, 10, 30),
        "2025/01/15 10:30:05": datetime(2025, 1, 15, 10, 30, 5),
        "2025-01-15T10:30:05": datetime(2025, 1, 15, 10, 30, 5),
        "1736937005": datetime(2025, 1, 15, 10, 30, 5),
        "2025-01-15": datetime(2025, 1, 15),
        "2025-01-15T10:30+01:00": datetime(2025, 1, 15, 9, 30),
        " 2025-01-15T10:30:05.250Z ": datetime(2025, 1, 15, 10, 30, 5, 250000),
        "junk": None,
        "10:30": None,
        "2025": datetime(1970, 1, 1, 0, 33, 45),  # digits only: epoch seconds
        "31/02/2023": None,
        "2023-02-31": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["p"] for r in df.select("t", parse_timestamp(df["t"]).alias("p")).collect()}
    assert got == cases


def test_anomaly_gate(spark, small_dir):
    per_day = defaultdict(lambda: [0, 0])
    for r in _rows(small_dir, "feed_lines"):
        verdict, _ = ref.classify_line(r["line"])
        if verdict == "blank":
            continue
        per_day[r["feed_date"]][0] += 1
        per_day[r["feed_date"]][1] += verdict != "admitted"
    got = {r["feed_date"]: r for r in catalog.anomaly_gate(spark, small_dir).collect()}
    assert set(got) == set(per_day)
    for day, (lines, rejected) in per_day.items():
        pct = 100.0 * rejected / lines if lines else 0.0
        assert got[day]["lines"] == lines and got[day]["rejected"] == rejected
        assert abs(got[day]["reject_pct"] - pct) < 1e-9 and got[day]["proceed"] == (pct <= 5)


def test_feed_duplicate_profile(spark, small_dir):
    stored = {r["event_id"] for r in _rows(small_dir, "raw_events") if r["event_id"] is not None}
    seen = set()
    want = defaultdict(lambda: [0, 0, 0])
    for r, obj in _admitted(small_dir):
        key = (r["feed_date"], obj.get("vendor"))
        want[key][0] += 1
        want[key][1] += obj["event_id"] in seen
        want[key][2] += obj["event_id"] in stored
        seen.add(obj["event_id"])
    got = {
        (r["feed_date"], r["vendor"]): [r["admitted"], r["repeats"], r["already_stored"]]
        for r in catalog.feed_duplicate_profile(spark, small_dir).collect()
    }
    assert got == dict(want)


def test_feed_lateness_profile(spark, small_dir):
    seen = set()
    want = defaultdict(lambda: [0, 0, None])
    for r, obj in _admitted(small_dir):
        if obj["event_id"] in seen:
            continue
        seen.add(obj["event_id"])
        key = (r["feed_date"], obj.get("vendor"))
        want[key][0] += 1
        a = ref.parse_ts(obj.get("ingested_at") if isinstance(obj.get("ingested_at"), str) else None)
        e = ref.parse_ts(obj.get("event_time") if isinstance(obj.get("event_time"), str) else None)
        if a is not None and e is not None:
            lag = (a - e).total_seconds()
            want[key][1] += lag > 7200
            want[key][2] = lag if want[key][2] is None else max(want[key][2], lag)
    got = {
        (r["feed_date"], r["vendor"]): [r["events"], r["late_events"], r["max_lag_seconds"]]
        for r in catalog.feed_lateness_profile(spark, small_dir).collect()
    }
    assert got == {k: [v[0], v[1], None if v[2] is None else int(v[2] // 1)] for k, v in want.items()}


def test_schema_drift_profile(spark, small_dir):
    want = Counter()
    for r in _rows(small_dir, "raw_events"):
        obj = ref.load_obj(r["payload"])
        key_set = ",".join(sorted(obj)) if obj is not None else None
        want[(r["vendor"], r["event_type"], key_set)] += 1
    got = {
        (r["vendor"], r["event_type"], r["key_set"]): r["events"]
        for r in catalog.schema_drift_profile(spark, small_dir).collect()
    }
    assert got == dict(want)


def test_historical_columns_row_by_row(spark, small_dir):
    rows = {(r["export_file"], r["position"]): r for r in catalog.wrap_historical(spark, small_dir).collect()}
    for rec in _rows(small_dir, "bootstrap_records"):
        obj = json.loads(rec["record"])
        base = rec["export_file"].rsplit("/", 1)[-1]
        got = rows[(rec["export_file"], rec["position"])]
        canonical = json.dumps(obj, sort_keys=True)
        assert got["event_id"] == hashlib.sha256(f"{base}:{canonical}".encode()).hexdigest()
        expected_time = "2025-03-17T00:00:00+00:00"
        for k in ["created_at", "order_date", "payment_date", "shipped_at", "refund_date"]:
            if k in obj:
                expected_time = None if obj[k] is None else (obj[k] if isinstance(obj[k], str) else json.dumps(obj[k]))
                break
        assert got["event_time"] == expected_time
        vendor = "unknown"
        for k in ["vendor_id", "vendor"]:
            if isinstance(obj.get(k), str) and obj[k] != "":
                vendor = obj[k]
                break
        assert got["vendor"] == vendor


def test_unknown_order_references(spark, small_dir):
    raw = _rows(small_dir, "raw_events")
    known = {r["order_id"] for r in _rows(small_dir, "fact_orders")}
    known |= set(ref.normalize(raw, "orders", ORDER_ALIASES))
    want = Counter()
    aliases = ["order_id", "orderId", "orderRef", "order.id", "order"]
    for r in raw:
        t = (r["event_type"] or "").lower()
        if not any(w in t for w in ("payment", "refund", "shipment")):
            continue
        ref_id = ref.scalar_text(ref.first_scalar(ref.load_obj(r["payload"]) or {}, aliases))
        if ref_id is None or ref_id not in known:
            want[(r["vendor"], r["event_type"])] += 1
    got = {(r["vendor"], r["event_type"]): r["unknown_refs"] for r in catalog.unknown_order_references(spark, small_dir).collect()}
    assert got == dict(want)


def test_shipment_silver_gold_drift(spark, small_dir):
    current = ref.normalize(_rows(small_dir, "raw_events"), "shipments", SHIPMENT_ALIASES)
    by_id = defaultdict(list)
    for r in _rows(small_dir, "fact_shipments"):
        by_id[r["shipment_id"]].append(r)

    def ts(v):
        if v is None:
            return None
        v = pd.Timestamp(v)
        return v.tz_convert("UTC").tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()

    want = set()
    for sid, rows in by_id.items():
        if sid not in current:
            continue
        first = min(ts(r["_ingested_at"]) for r in rows)
        cur = current[sid]
        for r in rows:
            if ts(r["_ingested_at"]) != first:
                continue
            c = (cur["status"], ts(cur["dispatched_at"]), ts(cur["delivered_at"]))
            w = (r["status"], ts(r["dispatched_at"]), ts(r["delivered_at"]))
            if c != w:
                want.add(sid)
    got = {r["shipment_id"] for r in catalog.shipment_silver_gold_drift(spark, small_dir).collect()}
    assert got == want


def test_dates_to_refresh(spark, small_dir):
    from ledgerline.specs import PAYMENT_ALIASES, REFUND_ALIASES

    marks = {r["entity"]: pd.Timestamp(r["high_water"]) for r in _rows(small_dir, "load_marks")}
    run_ts = pd.Timestamp(RUN_TS)
    raw = _rows(small_dir, "raw_events")
    dates = defaultdict(set)
    for entity, spec, col in [
        ("orders", ORDER_ALIASES, "created_at"),
        ("payments", PAYMENT_ALIASES, "attempted_at"),
        ("refunds", REFUND_ALIASES, "refunded_at"),
    ]:
        batch = [
            r for r in raw
            if (entity not in marks or pd.Timestamp(r["ingested_at"]) > marks[entity])
            and pd.Timestamp(r["ingested_at"]) <= run_ts
        ]
        for row in ref.normalize(batch, entity, spec).values():
            if row[col] is not None:
                dates[row[col].date()].add(entity)
    want = {d: ",".join(sorted(s)) for d, s in dates.items()}
    got = {r["report_date"]: r["source"] for r in catalog.dates_to_refresh(spark, small_dir).collect()}
    assert got == want


def test_approx_daily_buyers_within_error(spark, small_dir):
    exact = defaultdict(set)
    for r in _rows(small_dir, "raw_events"):
        if r["event_type"] != "order_created":
            continue
        obj = ref.load_obj(r["payload"]) or {}
        v = ref.first_scalar(obj, ["customer.email", "buyer.email", "buyerEmail", "email"])
        if v is None:
            continue
        day = pd.Timestamp(r["ingested_at"]).tz_convert("UTC").date()
        exact[(day, r["vendor"])].add(str(v).strip().lower())
    got = {(r["ingest_date"], r["vendor"]): r["buyers"] for r in catalog.approx_daily_buyers(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for k, buyers in exact.items():
        n = len(buyers)
        assert abs(got[k] - n) <= 0.05 * n or (n < 20 and got[k] == n), (k, got[k], n)


def test_delivery_time_quantiles_rank_error(spark, small_dir):
    current = ref.normalize(_rows(small_dir, "raw_events"), "shipments", SHIPMENT_ALIASES)
    hours = defaultdict(list)
    for row in current.values():
        a, b = row["dispatched_at"], row["delivered_at"]
        if a is not None and b is not None and b >= a:
            hours[row["vendor_id"]].append((b - a).total_seconds() / 3600)
    got = {r["vendor_id"]: r for r in catalog.delivery_time_quantiles(spark, small_dir).collect()}
    assert set(got) == set(hours)
    for vendor, values in hours.items():
        values.sort()
        n = len(values)
        assert got[vendor]["shipments"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[vendor][col]
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n) + 1


def test_batch_mode_orders_row_by_row(spark, small_dir):
    from ledgerline.specs import LEGACY_ORDER_ALIASES

    raw = [r for r in _rows(small_dir, "raw_events") if r["event_type"] and "order" in r["event_type"].lower()]
    objs = {r["doc_id"]: ref.load_obj(r["payload"]) or {} for r in raw}
    choice = {}
    for col, keys in LEGACY_ORDER_ALIASES.items():
        choice[col] = next((k for k in keys if any(k in o for o in objs.values())), None)

    def val(obj, col):
        k = choice[col]
        v = obj.get(k) if k else None
        return None if isinstance(v, (dict, list)) else v

    rows = []
    for r in raw:
        o = objs[r["doc_id"]]
        rows.append({
            "doc_id": r["doc_id"], "vendor": r["vendor"],
            "order_id": ref.scalar_text(val(o, "order_id")),
            "customer_id": ref.scalar_text(val(o, "customer_id")),
            "vendor_id": ref.scalar_text(val(o, "vendor_id")),
            "status": ref.scalar_text(val(o, "status")),
            "gross_amount": ref.to_double(val(o, "gross_amount")),
            "currency": ref.scalar_text(val(o, "currency")),
            "created_at": ref.parse_ts(ref.scalar_text(val(o, "created_at"))),
            "updated_at": ref.parse_ts(ref.scalar_text(val(o, "updated_at"))),
        })
    if all(r["vendor_id"] is None for r in rows):
        for r in rows:
            r["vendor_id"] = r["vendor"]
    want = ref.keep_last(rows, "order_id")
    got = {r["order_id"]: r for r in catalog.normalize_orders_batch_mode(spark, small_dir).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        for col in ["customer_id", "vendor_id", "status", "gross_amount", "currency"]:
            assert got[k][col] == w[col], (k, col)
        for col in ["created_at", "updated_at"]:
            assert got[k][col] == (None if w[col] is None else w[col].replace(tzinfo=None)), (k, col)


def test_attribute_vendor_row_by_row(spark, small_dir):
    got = {r["doc_id"]: r["vendor_id"] for r in catalog.attribute_vendor(spark, small_dir).collect()}
    want = {}
    for r in _rows(small_dir, "raw_events"):
        if not r["event_type"] or "order" not in r["event_type"].lower():
            continue
        obj = ref.load_obj(r["payload"]) or {}
        v = next((obj[k] for k in ["vendor_id", "vendorId", "vendor"] if isinstance(obj.get(k), str)), None)
        want[r["doc_id"]] = v if v is not None else r["vendor"]
    assert got == want


def test_incremental_extract_bounds(spark, small_dir):
    marks = {r["entity"]: pd.Timestamp(r["high_water"]) for r in _rows(small_dir, "load_marks")}
    run_ts = pd.Timestamp(RUN_TS)
    words = {"orders": "order", "payments": "payment", "refunds": "refund", "shipments": "shipment"}
    want = set()
    for r in _rows(small_dir, "raw_events"):
        t = (r["event_type"] or "").lower()
        ts = pd.Timestamp(r["ingested_at"])
        for entity, word in words.items():
            if word in t and ts <= run_ts and (entity not in marks or ts > marks[entity]):
                want.add((entity, r["doc_id"]))
    got = {(r["entity"], r["doc_id"]) for r in catalog.incremental_extract(spark, small_dir).collect()}
    assert got == want


def test_flatten_payload_columns_hold_path_values(spark, small_dir):
    flat = catalog.flatten_payload(spark, small_dir)
    rows = {r["doc_id"]: r.asDict() for r in flat.collect()}
    for r in _rows(small_dir, "raw_events")[:300]:
        obj = ref.load_obj(r["payload"])
        got = rows[r["doc_id"]]
        for col, value in got.items():
            if col == "doc_id" or value is None:
                continue
            expected = obj
            for part in col.split("."):
                expected = expected.get(part) if isinstance(expected, dict) else None
            if isinstance(expected, (list, dict)):
                assert json.loads(value) == expected, (col, value)
            elif isinstance(expected, (int, float)) and not isinstance(expected, bool):
                assert float(value) == float(expected), (col, value)
            elif expected is not None and not isinstance(value, (datetime,)):
                assert str(value) == str(expected) or str(value).lower() == str(expected).lower(), (col, value, expected)


def test_per_row_shipment_history_queries(spark, small_dir):
    milestones = {r["doc_id"]: r for r in catalog.shipment_milestones(spark, small_dir).collect()}
    statuses = {r["doc_id"]: r["status"] for r in catalog.shipment_last_status(spark, small_dir).collect()}
    want_ids = set()
    for r in _rows(small_dir, "raw_events"):
        if not r["event_type"] or "shipment" not in r["event_type"].lower():
            continue
        obj = ref.load_obj(r["payload"]) or {}
        updates = obj.get("updates")
        if not isinstance(updates, list):
            continue
        want_ids.add(r["doc_id"])
        expected = ref.normalize([{**r, "doc_id": r["doc_id"]}], "shipments", SHIPMENT_ALIASES)
        row = next(iter(expected.values()), None)
        if row is None:
            continue
        assert statuses[r["doc_id"]] == row["status"]
        for col in ["dispatched_at", "delivered_at"]:
            w = row[col]
            assert milestones[r["doc_id"]][col] == (None if w is None else w.replace(tzinfo=None))
    assert set(milestones) == want_ids == set(statuses)
