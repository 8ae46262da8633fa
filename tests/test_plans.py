"""Physical plan checks: filters reach the scans, lookups are broadcast, no Python in the hot path."""

import datetime as dt
import os

from roomledger.operators import analytics, nights
from roomledger.plans import reporting
from roomledger.sources import reservation_json
from roomledger.sources.tables import HotelTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _tables(spark):
    return HotelTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_report_pushes_hotel_filter_into_both_scans(spark):
    plan = _plan(reporting.kpi_report(_tables(spark), [2006], dt.date(2026, 3, 1), dt.date(2026, 3, 31)))
    pushed = [line for line in plan.splitlines() if "FileScan parquet" in line and "PushedFilters" in line]
    with_hotel = [line for line in pushed if "EqualTo(hotel_id,2006)" in line or "In(hotel_id" in line]
    assert len(with_hotel) >= 2, pushed


def test_daily_kpis_plan_shape(spark):
    plan = _plan(reporting.kpi_daily(_tables(spark)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    # The top-1 version per reservation is limited before the shuffle as well.
    assert plan.count("WindowGroupLimit") >= 2
    # Partial aggregation before the nightly shuffle.
    assert "partial_count" in plan and "partial_sum" in plan


def test_nights_plan_scans_only_needed_columns(spark):
    plan = _plan(reporting.kpi_daily(_tables(spark)))
    stay_scans = [line for line in plan.splitlines() if "reservation_stay_dates" in line and "ReadSchema" in line]
    assert stay_scans
    for line in stay_scans:
        schema = line.split("ReadSchema:")[1]
        assert "room_type_name" not in schema and "fnb_gross_amount" not in schema


def test_each_delivery_is_parsed_once(spark):
    records = reservation_json.records(_tables(spark).reservation_files)
    assert records._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_version_reports_scan_the_history_once(spark):
    imports = _tables(spark).reservation_imports
    for report in (nights.latest_with_versions(imports), analytics.updated_at_ties(imports)):
        assert _plan(report).count("FileScan parquet") == 1
