"""Report exports: what the written documents hold equals the report rows."""

import os

from roomledger.jobs import stored
from roomledger.plans import reporting
from roomledger.sources.tables import HotelTables


def test_csv_documents_round_trip(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    tables = HotelTables(spark, tables_dir)
    written = stored.export_kpi_csv(spark, tables_dir)
    names = reporting.export_requests(tables, "CSV").select("request_id", "report_name")
    expected = (reporting.kpi_report_batch(tables).join(names, "request_id")
                .select("request_id", "report_name", "hotel_id", "night_of_stay", "occupancy_percentage",
                        "total_net_revenue", "adr"))
    got = written.drop("line_no")
    assert sorted(got.collect()) == sorted(expected.collect())
    # Lines follow the header newest night first.
    ordered = written.orderBy("request_id", "line_no").collect()
    for a, b in zip(ordered, ordered[1:]):
        if a.request_id == b.request_id:
            assert a.night_of_stay > b.night_of_stay and b.line_no == a.line_no + 1
