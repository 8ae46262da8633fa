"""A plain-Python statement of the reservation rules, used as a brute-force check.

It reads the same delivery table with ``json`` and applies the rules record by
record; the tests compare its routes, failed fields and hashes with the Spark
jobs.
"""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import json
import math
import re

STATUSES = {"provisional", "waiting_list", "confirmed", "cancelled", "no_show", "checked_in", "checked_out"}
DATE_RE = re.compile(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
TS_RE = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,6})$")
WHOLE_RE = re.compile(r"^\s*[+-]?[0-9]+\s*$")
DEC_RE = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
MISSING = object()
INT_MIN, INT_MAX = -2**31, 2**31 - 1


def is_str_ok(v):
    return isinstance(v, str) and v.strip() != ""


def as_date(v):
    if not isinstance(v, str) or not DATE_RE.match(v):
        return None
    y, m, d = (int(x) for x in v.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def as_ts(v):
    if not isinstance(v, str):
        return None
    m = TS_RE.match(v)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int(frac.ljust(6, "0")))
    except ValueError:
        return None


def as_int(v):
    if isinstance(v, bool) or v is None or v is MISSING:
        return None
    if isinstance(v, int):
        n = v
    elif isinstance(v, float):
        if not math.isfinite(v):
            return None
        n = int(v)
    elif isinstance(v, str) and WHOLE_RE.match(v):
        n = int(v.strip())
    else:
        return None
    return n if INT_MIN <= n <= INT_MAX else None


def as_money(v):
    if isinstance(v, bool) or v is None or v is MISSING:
        return None
    if isinstance(v, (int, float)):
        if isinstance(v, float) and not math.isfinite(v):
            return None
        d = decimal.Decimal(repr(v))
    elif isinstance(v, str) and DEC_RE.match(v.strip()):
        d = decimal.Decimal(v.strip())
    else:
        return None
    q = d.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return q if abs(q) < decimal.Decimal(10) ** 16 else None


def header_failures(r: dict) -> list[str]:
    out = []
    h = r.get("hotel_id", MISSING)
    if not (is_str_ok(h) and WHOLE_RE.match(h) and INT_MIN <= int(h.strip()) <= INT_MAX):
        out.append("hotel_id")
    if not is_str_ok(r.get("reservation_id", MISSING)):
        out.append("reservation_id")
    if not (is_str_ok(r.get("status", MISSING)) and r["status"] in STATUSES):
        out.append("status")
    for f in ("arrival_date", "departure_date"):
        if as_date(r.get(f, MISSING)) is None:
            out.append(f)
    for f in ("created_at", "updated_at"):
        if as_ts(r.get(f, MISSING)) is None:
            out.append(f)
    return out


def stay_failures(s) -> list[str]:
    if not isinstance(s, dict):
        return ["stay"]
    out = [f for f in ("start_date", "end_date") if as_date(s.get(f, MISSING)) is None]
    out += [f for f in ("room_type_id", "room_type_name") if not is_str_ok(s.get(f, MISSING))]
    a = as_int(s.get("number_of_adults", MISSING))
    if a is None or a < 1:
        out.append("number_of_adults")
    c = as_int(s.get("number_of_children", MISSING))
    if c is None or c < 0:
        out.append("number_of_children")
    for f in ("room_revenue_gross_amount", "room_revenue_net_amount"):
        if as_money(s.get(f, MISSING)) is None:
            out.append(f)
    for f in ("fnb_gross_amount", "fnb_net_amount"):
        if f in s and as_money(s[f]) is None:
            out.append(f)
    return out


def canonical_hash(value) -> str:
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


class DupDict(dict):
    """An object that repeated one of its keys (a strict JSON reader refuses it)."""


def _mark_dupes(pairs):
    keys = [k for k, _ in pairs]
    return (DupDict if len(keys) != len(set(keys)) else dict)(pairs)


def _has_dupes(value) -> bool:
    if isinstance(value, DupDict):
        return True
    if isinstance(value, dict):
        return any(_has_dupes(v) for v in value.values())
    if isinstance(value, list):
        return any(_has_dupes(v) for v in value)
    return False


def _has_fraction(value) -> bool:
    if isinstance(value, float):
        return True
    if isinstance(value, dict):
        return any(_has_fraction(v) for v in value.values())
    if isinstance(value, list):
        return any(_has_fraction(v) for v in value)
    return False


REJECTED_RECORD = {"route": "rejected", "failed_fields": ["record"], "valid": 0, "invalid": 0,
                   "hash": None, "stay_hashes": [], "fraction": False}


def validate_record(r) -> dict:
    """Route, failed header fields, valid/invalid stay counts and hashes of one parsed record."""
    if not isinstance(r, dict) or _has_dupes(r):
        return dict(REJECTED_RECORD)
    failed = header_failures(r)
    header_ok = not failed
    arrival = as_date(r.get("arrival_date", MISSING))
    departure = as_date(r.get("departure_date", MISSING))
    if header_ok:
        header_ok = arrival < departure and as_ts(r["updated_at"]) >= as_ts(r["created_at"])
    stays = r.get("stay_dates", MISSING)
    if not isinstance(stays, list) or not stays:
        header_ok = False
        stays = stays if isinstance(stays, list) else []
    valid, invalid = [], []
    for s in stays:
        ok = not stay_failures(s)
        if ok:
            start, end = as_date(s["start_date"]), as_date(s["end_date"])
            ok = start <= end and arrival is not None and departure is not None \
                and arrival <= start and end <= departure
        (valid if ok else invalid).append(s)
    if not header_ok:
        route = "rejected"
    else:
        route = "accepted_partial" if invalid else "accepted"
    digest = canonical_hash({**r, "stay_dates": valid}) if header_ok else None
    return {"route": route, "failed_fields": failed, "valid": len(valid), "invalid": len(invalid),
            "hash": digest, "stay_hashes": [canonical_hash(s) for s in valid],
            "fraction": _has_fraction(r)}


def file_records(body: str):
    """Parsed records of a delivery body, or None when it has no data list.

    Bare NaN and infinities become strings, as the Spark reader turns them into
    text when it splits the envelope.
    """
    try:
        doc = json.loads(body, object_pairs_hook=_mark_dupes,
                         parse_constant=lambda name: name)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("data"), list):
        return None
    return doc["data"]
