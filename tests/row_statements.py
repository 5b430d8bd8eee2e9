"""Plain-Python statements of what the jobs compute, row by row, for comparison in tests.

These are deliberately naive (whole tables in memory, one row at a time) and
only ever run on the small test tables.
"""

from __future__ import annotations

import hashlib
import json
import re
from datetime import datetime, timedelta, timezone

ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}(?::?\d{2})?)?)?$")
SLASH = re.compile(r"^(\d{4})/(\d{2})/(\d{2}) (\d{2}):(\d{2}):(\d{2})$")


def parse_ts(text):
    if text is None:
        return None
    t = text.strip()
    m = ISO.match(t)
    try:
        if m:
            day, hh, mm, ss, frac, zone = m.groups()
            base = datetime.strptime(day, "%Y-%m-%d")
            if hh is None:
                return base.replace(tzinfo=timezone.utc)
            micro = int((frac[1:] + "000000")[:6]) if frac else 0
            value = base.replace(hour=int(hh), minute=int(mm), second=int(ss or 0), microsecond=micro)
            offset = timedelta(0)
            if zone and zone != "Z":
                sign = 1 if zone[0] == "+" else -1
                digits = zone[1:].replace(":", "")
                offset = sign * timedelta(hours=int(digits[:2]), minutes=int(digits[2:4] or 0))
            return (value - offset).replace(tzinfo=timezone.utc)
        m = SLASH.match(t)
        if m:
            y, mo, d, hh, mm, ss = map(int, m.groups())
            return datetime(y, mo, d, hh, mm, ss, tzinfo=timezone.utc)
        if re.fullmatch(r"\d{1,12}", t) and int(t) <= 253402300799:
            return datetime.fromtimestamp(int(t), tz=timezone.utc)
    except ValueError:
        return None
    return None


def load_obj(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def get_path(obj, alias):
    cur = obj
    for part in alias.split("."):
        if not isinstance(cur, dict) or part not in cur:
            return None
        cur = cur[part]
    return cur


def scalar_text(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def first_scalar(obj, aliases):
    for a in aliases:
        v = get_path(obj, a)
        if v is not None and not isinstance(v, (dict, list)):
            return v
    return None


def to_double(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    try:
        return float(v)
    except ValueError:
        return None


def resolve(obj, spec):
    return {col: first_scalar(obj or {}, aliases) for col, aliases in spec.items()}


def keep_last(rows, key):
    best = {}
    for r in sorted(rows, key=lambda r: r["doc_id"]):
        if r[key] is not None:
            best[r[key]] = r
    return best


def normalize(raw_rows, entity, specs):
    word = {"orders": "order", "payments": "payment", "refunds": "refund", "shipments": "shipment"}[entity]
    out = []
    for e in raw_rows:
        if e["event_type"] is None or word not in e["event_type"].lower():
            continue
        obj = load_obj(e["payload"])
        v = resolve(obj, specs)
        row = {"doc_id": e["doc_id"]}
        if entity == "orders":
            row.update(
                order_id=scalar_text(v["order_id"]),
                customer_id=scalar_text(v["customer_id"]),
                vendor_id=e["vendor"] if v["vendor_id"] is None else scalar_text(v["vendor_id"]),
                status=scalar_text(v["status"]),
                gross_amount=to_double(v["gross_amount"]),
                currency=scalar_text(v["currency"]),
                created_at=parse_ts(scalar_text(v["created_at"])),
                updated_at=parse_ts(scalar_text(v["updated_at"])),
            )
            key = "order_id"
        elif entity == "payments":
            row.update(
                payment_id=scalar_text(v["payment_id"]),
                order_id=scalar_text(v["order_id"]),
                vendor_id=e["vendor"],
                status=scalar_text(v["status"]),
                amount=to_double(v["amount"]),
                currency=scalar_text(v["currency"]),
                payment_method=scalar_text(v["payment_method"]),
                attempted_at=parse_ts(scalar_text(v["attempted_at"])),
            )
            key = "payment_id"
        elif entity == "refunds":
            oid = scalar_text(v["order_id"])
            rtext = scalar_text(v["refunded_at"])
            rid = scalar_text(v["refund_id"])
            if rid is None:
                if oid is not None and rtext is not None:
                    rid = hashlib.md5((oid + rtext).encode()).hexdigest()
                elif e["event_id"] is not None:
                    rid = hashlib.md5(e["event_id"].encode()).hexdigest()
            row.update(
                refund_id=rid,
                order_id=oid,
                payment_id=scalar_text(v["payment_id"]),
                vendor_id=e["vendor"],
                amount=to_double(v["amount"]),
                currency=scalar_text(v["currency"]),
                reason=scalar_text(v["reason"]),
                refunded_at=parse_ts(rtext),
            )
            key = "refund_id"
        else:
            updates = (obj or {}).get("updates")
            if isinstance(updates, list):
                def st(u):
                    return u.get("status") if isinstance(u, dict) else None

                def first_time(name):
                    for u in updates:
                        s = st(u)
                        if isinstance(s, str) and s.upper() == name:
                            return scalar_text(u.get("time"))
                    return None

                last = updates[-1] if updates else None
                status = scalar_text(st(last)) if last is not None else None
                dispatched = parse_ts(first_time("PICKED_UP") or first_time("CREATED"))
                delivered = parse_ts(first_time("DELIVERED"))
            else:
                status = scalar_text(v["status"])
                dispatched = parse_ts(scalar_text(v["dispatched_at"]))
                delivered = parse_ts(scalar_text(v["delivered_at"]))
            row.update(
                shipment_id=scalar_text(v["shipment_id"]),
                order_id=scalar_text(v["order_id"]),
                vendor_id=e["vendor"],
                status=status,
                carrier=scalar_text(v["carrier"]),
                dispatched_at=dispatched,
                delivered_at=delivered,
            )
            key = "shipment_id"
        out.append(row)
    return keep_last(out, key)


def classify_line(line):
    t = line.strip()
    if not t:
        return "blank", None
    obj = load_obj(t)
    if obj is None:
        return "malformed", None
    eid = obj.get("event_id")
    if eid is None or eid == "":
        return "missing_event_id", obj
    return "admitted", obj
