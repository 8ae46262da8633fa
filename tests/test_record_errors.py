"""Logic rules, error lists, parsed times and reject payloads against plain Python, on odd deliveries."""

import json

import duckdb
import pytest

from roomledger.jobs import deliveries
from tests import plain_validator as pv

DATES = ("arrival_date", "departure_date")
TIMES = ("created_at", "updated_at")


@pytest.fixture(scope="module")
def records(odd):
    """(file, time, position) -> record; None where it isn't a proper object."""
    rows = duckdb.sql(f"SELECT file_name, modified_at, body FROM '{odd}/reservation_files.parquet'").fetchall()
    return {(name, time, at): record if isinstance(record, dict) and not pv._has_dupes(record) else None
            for name, time, body in rows for at, record in enumerate(pv.file_records(body) or [])}


def key(row):
    return row.file_name, row.modified_at, row.source_pos


def stays_of(record):
    stays = record.get("stay_dates")
    return stays if isinstance(stays, list) else []


def record_logic(record):
    """(arrival before departure, not updated before created) of a record with proper fields."""
    arrival, departure = (pv.as_date(record[name]) for name in DATES)
    created, updated = (pv.as_ts(record[name]) for name in TIMES)
    return arrival < departure, updated >= created


def stay_logic(record, stay):
    """(start not after end, inside the reservation) of a stay with proper fields."""
    start, end = pv.as_date(stay["start_date"]), pv.as_date(stay["end_date"])
    arrival, departure = (pv.as_date(record.get(name)) for name in DATES)
    return start <= end, None not in (arrival, departure) and arrival <= start and end <= departure


def record_errors(record):
    """Names of the fields that a record's errors are about, in order."""
    if record is None:
        return ["record"]
    failed = pv.header_failures(record)
    if not failed:
        failed = [name for name, ok in zip(("arrival_date", "updated_at"), record_logic(record)) if not ok]
    return failed + ([] if stays_of(record) else ["stay_dates"])


def stay_errors(record, stay):
    failed = pv.stay_failures(stay)
    return failed or [name for name, ok in zip(("start_date", "end_date"), stay_logic(record, stay)) if not ok]


def test_logic_rules(spark, odd, records):
    clean = {at: record for at, record in records.items() if record is not None and not pv.header_failures(record)}
    found = {key(r): (r.arrival_ok, r.updated_ok) for r in deliveries.validate_reservation_logic(spark, odd).collect()}
    assert found == {at: record_logic(record) for at, record in clean.items()}
    found = {(*key(r), r.stay_index): (r.order_ok, r.window_ok)
             for r in deliveries.validate_stay_logic(spark, odd).collect()}
    assert found == {(*at, k): stay_logic(record, stay) for at, record in records.items() if record is not None
                     for k, stay in enumerate(stays_of(record)) if not pv.stay_failures(stay)}


def test_every_error_is_listed_in_order(spark, odd, records):
    found = {(*key(r), r.stay_index): [e.field_name for e in r.errors]
             for r in deliveries.collect_errors(spark, odd).collect()}
    expected = {(*at, None): record_errors(record) for at, record in records.items()}
    expected |= {(*at, k): stay_errors(record, stay) for at, record in records.items() if record is not None
                 for k, stay in enumerate(stays_of(record))}
    assert found == expected


def test_parsed_dates_and_times(spark, odd, records):
    proper = {at: record or {} for at, record in records.items()}  # broken records have no fields
    found = {(*key(r), r.field_name): (r.strict_ok, r.value_or_null)
             for r in deliveries.parse_date(spark, odd).where("stay_index IS NULL").collect()}
    assert found == {(*at, name): (record.get(name) is None or pv.as_date(record[name]) is not None,
                                   pv.as_date(record.get(name))) for at, record in proper.items() for name in DATES}
    found = {(*key(r), r.field_name): r.value_or_null for r in deliveries.parse_timestamp(spark, odd).collect()}
    assert found == {(*at, name): pv.as_ts(record.get(name)) for at, record in proper.items() for name in TIMES}


def test_reject_payloads_carry_the_stays_with_their_errors(spark, odd, records):
    seen = set()
    for row in deliveries.rejected_payload(spark, odd).collect():
        record = records[key(row)]
        errors = record_errors(record)
        seen.add(key(row))
        assert row.reject_kind == ("full" if errors else "partial") and row.top_level_errors == len(errors)
        if record is None:
            continue
        judged = [(stay, stay_errors(record, stay)) for stay in stays_of(record)]
        expected = [(stay, failed) for stay, failed in judged if errors or failed]
        payload = json.loads(row.payload)
        wrapped = payload.get("stay_dates") or []
        assert row.wrapped_stays == len(wrapped) == len(expected)
        for entry, (stay, failed) in zip(wrapped, expected):
            assert entry["stay"] == stay and [e["field_name"] for e in entry.get("errors") or []] == failed
        assert {k: v for k, v in payload.items() if k != "stay_dates"} == {
            k: v for k, v in record.items() if k != "stay_dates"}
    assert seen == {at for at, record in records.items()
                    if record_errors(record) or any(stay_errors(record, stay) for stay in stays_of(record))}
