"""Validation jobs against the plain-Python statement of the rules, on real deliveries."""

import duckdb
import pytest

from roomledger.jobs import deliveries
from tests import plain_validator as pv


def _expected(tables_dir):
    rows = duckdb.sql(f"SELECT file_name, modified_at, body FROM '{tables_dir}/reservation_files.parquet'").fetchall()
    out = {}
    for name, modified, body in rows:
        records = pv.file_records(body)
        for pos, record in enumerate(records or []):
            out[(name, modified, pos)] = pv.validate_record(record)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    import os
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return tables_dir, _expected(tables_dir)


def test_routes_and_stay_counts(spark, case):
    tables_dir, expected = case
    got = {(r.file_name, r.modified_at, r.source_pos): (r.route, r.valid_stays, r.invalid_stays)
           for r in deliveries.route_records(spark, tables_dir).collect()}
    want = {k: (v["route"], v["valid"], v["invalid"]) for k, v in expected.items()}
    assert got == want


def test_failed_header_fields(spark, case):
    tables_dir, expected = case
    got = {(r.file_name, r.modified_at, r.source_pos): list(r.failed_fields)
           for r in deliveries.validate_reservation_fields(spark, tables_dir).collect()}
    assert got == {k: v["failed_fields"] for k, v in expected.items()}


def test_content_hashes_match_plain_json(spark, case):
    tables_dir, expected = case
    got = {(r.file_name, r.modified_at, r.source_pos): (r.reservation_hash, list(r.stay_hashes))
           for r in deliveries.content_hash(spark, tables_dir).collect()}
    accepted = {k for k, v in expected.items() if v["hash"] is not None}
    assert set(got) == accepted
    comparable = [k for k in accepted if not expected[k]["fraction"]]
    assert comparable
    for k in comparable:
        assert got[k] == (expected[k]["hash"], expected[k]["stay_hashes"]), k


def test_replayed_versions_hit_stored_hashes_like_plain_json(spark):
    import os
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    stored = {r[0] for r in duckdb.sql(
        f"SELECT reservation_hash FROM '{tables_dir}/reservation_imports.parquet'").fetchall()}
    spark_hits = sum(1 for r in deliveries.content_hash(spark, tables_dir).select("reservation_hash").collect()
                     if r.reservation_hash in stored)
    plain_hits = sum(1 for v in _expected(tables_dir).values() if v["hash"] in stored)
    assert plain_hits > 0
    assert spark_hits == plain_hits


def _expected_stay_fields(tables_dir):
    rows = duckdb.sql(f"SELECT file_name, modified_at, body FROM '{tables_dir}/reservation_files.parquet'").fetchall()
    out = {}
    for name, modified, body in rows:
        for pos, record in enumerate(pv.file_records(body) or []):
            if not isinstance(record, dict) or pv._has_dupes(record):
                continue
            stays = record.get("stay_dates")
            for index, stay in enumerate(stays if isinstance(stays, list) else []):
                out[(name, modified, pos, index)] = pv.stay_failures(stay)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stay_failed_fields(spark, scale):
    import os
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {(r.file_name, r.modified_at, r.source_pos, r.stay_index): list(r.failed_fields)
           for r in deliveries.validate_stay_fields(spark, tables_dir).collect()}
    assert got == _expected_stay_fields(tables_dir)
