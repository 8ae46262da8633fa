"""Field profile of delivered records against a plain-Python count."""

import os
from collections import Counter

import duckdb
import pytest

from roomledger.jobs import deliveries
from tests import plain_validator as pv

STRINGS = ["hotel_id", "reservation_id", "status"]
DATES = ["arrival_date", "departure_date"]
STAMPS = ["created_at", "updated_at"]


def _kind(value):
    if value is pv.MISSING:
        return "missing"
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, str):
        return "string"
    if isinstance(value, (int, float)):
        return "number"
    return "object" if isinstance(value, dict) else "array"


def _rule(name):
    if name == "status":
        return lambda v: pv.is_str_ok(v) and v in pv.STATUSES
    if name in STRINGS or name in ("room_type_id", "room_type_name"):
        return pv.is_str_ok
    if name in DATES or name in ("start_date", "end_date"):
        return lambda v: pv.as_date(v) is not None
    if name in STAMPS:
        return lambda v: pv.as_ts(v) is not None
    if name == "number_of_adults":
        return lambda v: (pv.as_int(v) or 0) >= 1
    if name == "number_of_children":
        return lambda v: pv.as_int(v) is not None and pv.as_int(v) >= 0
    return lambda v: pv.as_money(v) is not None


ACCEPTED = {"string": {"string"}, "int": {"number", "string"}, "number": {"number", "string"}}
STAY_FIELDS = {"start_date": "string", "end_date": "string", "room_type_id": "string", "room_type_name": "string",
               "number_of_adults": "int", "number_of_children": "int", "room_revenue_gross_amount": "number",
               "room_revenue_net_amount": "number", "fnb_gross_amount": "number", "fnb_net_amount": "number"}


def _expected(tables_dir):
    out = {}

    def add(field, value, accepted, rule, optional=False):
        c = out.setdefault(field, Counter())
        kind = _kind(value)
        c["checked"] += 1
        c["missing"] += kind == "missing"
        c["nulls"] += kind == "null"
        c["wrong_type"] += kind not in ("missing", "null") and accepted is not None and kind not in accepted
        if rule is not None and not (optional and kind == "missing"):
            c["failed"] += not rule(None if value is pv.MISSING else value)

    for (body,) in duckdb.sql(f"SELECT body FROM '{tables_dir}/reservation_files.parquet'").fetchall():
        for record in pv.file_records(body) or []:
            if not isinstance(record, dict) or pv._has_dupes(record):
                continue
            for name in STRINGS + DATES + STAMPS:
                add(name, record.get(name, pv.MISSING), {"string"}, _rule(name))
            for name in ("source_name", "source_id"):
                add(name, record.get(name, pv.MISSING), None, None)
            stays = record.get("stay_dates", pv.MISSING)
            add("stay_dates", stays, {"array"}, lambda v: isinstance(v, list) and len(v) > 0)
            for stay in stays if isinstance(stays, list) else []:
                for name, kind in STAY_FIELDS.items():
                    value = stay.get(name, pv.MISSING) if isinstance(stay, dict) else pv.MISSING
                    add(name, value, ACCEPTED[kind], _rule(name), optional=name.startswith("fnb"))
    return {k: tuple(v[c] for c in ("checked", "missing", "nulls", "wrong_type", "failed")) for k, v in out.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_counts(spark, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r.field_name: (r.checked, r.missing, r.nulls, r.wrong_type, r.failed)
           for r in deliveries.data_quality_profile(spark, tables_dir).collect()}
    assert got == _expected(tables_dir)
