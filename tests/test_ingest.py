"""Ingest sequences on the delivered tables: run once, replay, restart after a stop."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from roomledger import schemas
from roomledger.jobs import ingest as jobs
from roomledger.plans import ingest
from roomledger.sources.tables import HotelTables

TIME = dt.datetime(2027, 1, 10, 6)


@pytest.fixture(scope="module")
def tables_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _fresh(spark, tables_dir, purpose):
    tables = HotelTables(spark, tables_dir)
    return tables, ingest.history_store(spark, jobs.store_root(spark, purpose), tables)


def test_ledger_matches_standalone_jobs(spark, tables_dir):
    from roomledger.jobs import deliveries
    ledger = {(r.source_filename, r.modified_at): r for r in jobs.ingest_once(spark, tables_dir).collect()}
    versions = jobs.append_new_reservations(spark, tables_dir)
    per_file = {(r.source_filename, r.modified_at): r["count"]
                for r in versions.groupBy("source_filename", "modified_at").count().collect()}
    for key, n in per_file.items():
        assert ledger[key].new_versions == n
    assert sum(r.new_versions for r in ledger.values()) == versions.count()
    routes = deliveries.route_records(spark, tables_dir)
    assert sum(r.accepted for r in ledger.values() if r.kind == "reservations") == \
        routes.where(F.col("route") != "rejected").count()
    assert sum(r.rejected for r in ledger.values()) == routes.where(F.col("reject_rows") == 1).count()


def test_appends_hold_every_unknown_hash_once(spark, tables_dir):
    from roomledger.jobs import deliveries
    tables = HotelTables(spark, tables_dir)
    delivered = deliveries.content_hash(spark, tables_dir).select("reservation_hash", "stay_hashes").collect()
    known = {r.reservation_hash for r in tables.reservation_imports.select("reservation_hash").collect()}
    appended = [r.reservation_hash for r in jobs.append_new_reservations(spark, tables_dir).collect()]
    assert sorted(appended) == sorted({r.reservation_hash for r in delivered} - known)
    pair = ["reservation_hash", "stay_date_hash"]
    known = {tuple(r) for r in tables.reservation_stay_dates.select(*pair).collect()}
    appended = [tuple(r) for r in jobs.append_new_stays(spark, tables_dir).select(*pair).collect()]
    assert sorted(appended) == sorted({(r.reservation_hash, s) for r in delivered for s in r.stay_hashes} - known)


def test_quarantine_holds_every_reject_once(spark, tables_dir):
    from roomledger.jobs import deliveries
    key = ["file_name", "modified_at", "source_pos"]
    routes = deliveries.route_records(spark, tables_dir).where("reject_rows = 1").select(*key, "invalid_stays")
    stored = jobs.quarantine_rejected(spark, tables_dir).collect()
    assert sorted(tuple(r)[:3] for r in stored) == sorted(tuple(r)[:3] for r in routes.collect())
    assert all((r.error_count > 0) == (r.reject_kind == "full") for r in stored)


def test_replay_under_new_names_adds_nothing(spark, tables_dir):
    rows = jobs.ingest_replay_idempotent(spark, tables_dir).collect()
    assert rows and all(r.new_versions == 0 and r.new_stays == 0 for r in rows)
    first_df = jobs.ingest_once(spark, tables_dir).where(F.col("kind") == "reservations")
    first = {("replay_" + r.source_filename, r.modified_at): r for r in first_df.collect()}
    assert {(r.source_filename, r.modified_at) for r in rows} == set(first) and len(rows) == len(first)
    for r in rows:
        original = first[r.source_filename, r.modified_at]
        assert (r.accepted, r.rejected, r.outcome) == (original.accepted, original.rejected, original.outcome)


def test_restart_after_stop_equals_clean_run(spark, tables_dir):
    tables, clean = _fresh(spark, tables_dir, "clean")
    ingest.ingest_batch(clean, tables.inventory_rows, tables.reservation_files, TIME)
    restarted = {r.table_name: (r.row_count, r.repeated_rows)
                 for r in jobs.ingest_restart_after_stop(spark, tables_dir).collect()}
    assert restarted == {r.table_name: (r.row_count, r.repeated_rows) for r in jobs.table_repeats(clean).collect()}


def test_stopped_run_is_invisible(spark, tables_dir):
    tables, store = _fresh(spark, tables_dir, "stopped")
    before = store.read("reservation_imports").count()
    ingest.ingest_batch(store, tables.inventory_rows, tables.reservation_files, TIME, stop_before_ledger=True)
    assert store.read("reservation_imports").count() == before
    assert store.read("ledger").count() == 0


def test_replay_summary_totals_match_run_once(spark, tables_dir):
    summary = jobs.replay_deliveries_in_order(spark, tables_dir).collect()
    ledger = jobs.ingest_once(spark, tables_dir).collect()
    assert sum(r.new_versions for r in summary) == sum(r.new_versions for r in ledger)
    assert sum(r.new_stays for r in summary) == sum(r.new_stays for r in ledger)
    assert sum(r.files for r in summary) == len(ledger)
    last = max(summary, key=lambda r: r.delivered_at)
    loaded = [r for r in ledger if r.kind == "inventory" and r.outcome == "loaded"]
    assert last.active_inventory_file == max(loaded, key=lambda r: r.modified_at).source_filename


def test_own_rules_route_records_without_edits_to_the_library(spark, tables_dir):
    from roomledger.jobs import deliveries
    plain = {tuple(r)[:3]: r for r in deliveries.route_records(spark, tables_dir).collect()}
    rows = jobs.ingest_with_own_rules(spark, tables_dir).collect()
    assert len(rows) == len(plain)
    failed = set()
    for r in rows:
        before = plain[tuple(r)[:3]]
        failed |= set(r.failed_rules)
        if not r.failed_rules:
            assert (r.route, r.valid_stays, r.invalid_stays) == (before.route, before.valid_stays, before.invalid_stays)
        assert before.route != "rejected" or not r.failed_rules
        assert ("long_stay" in r.failed_rules) == (r.route == "rejected" != before.route)
        assert ("negative_revenue" in r.failed_rules) == (r.valid_stays < before.valid_stays)
    assert failed


def test_only_rejects_keep_what_was_delivered(spark):
    stay = ('{"start_date": "2026-03-01", "end_date": "2026-03-02", "room_type_id": "A", "room_type_name": "A", '
            '"number_of_adults": %d, "number_of_children": 0, "room_revenue_gross_amount": 1, '
            '"room_revenue_net_amount": 1}')
    record = ('{"hotel_id": "1", "reservation_id": "r", "status": "confirmed", "arrival_date": "2026-03-01", '
              '"departure_date": "2026-03-02", "created_at": "2026-02-01 00:00:00.0", '
              '"updated_at": "2026-02-01 00:00:00.0", "stay_dates": [%s]}')
    body = '{"data": [%s, %s]}' % (record % (stay % 1), record % f"{stay % 1}, {stay % 0}")  # made up for the test
    files = spark.createDataFrame([("a.json", TIME, len(body), body)], schemas.RESERVATION_FILES)
    rows = ingest.validated_batch(files).orderBy("source_pos").select(
        "route", F.col("record_json").isNotNull().alias("record"),
        F.transform("stays", lambda s: s["stay"].isNotNull()).alias("stays"),
        F.size("valid_stays").alias("valid")).collect()
    assert [tuple(row) for row in rows] == [("accepted", False, [False], 1), ("accepted_partial", True, [True, True], 1)]
