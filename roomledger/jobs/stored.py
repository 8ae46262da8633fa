"""Jobs over the stored history: nightly facts, daily KPIs and reports.

Each function takes ``(spark, tables_dir)`` -- a session and the folder holding
the stored tables (``reservation_imports``, ``reservation_stay_dates``,
``rejected_imports``), the raw deliveries (``inventory_rows``,
``reservation_files``) and the report requests (``kpi_requests``) -- and returns
the job's result as a lazy DataFrame.  They are the entry points a scheduler
or notebook calls; the logic lives in :mod:`roomledger.operators` and
:mod:`roomledger.plans`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger import schemas
from roomledger.operators import inventory as inv
from roomledger.operators import kpi, nights
from roomledger.plans import availability, ingest, reporting
from roomledger.session import output_folder
from roomledger.sources import catalog, exports
from roomledger.sources.staging import stage
from roomledger.sources.store import Store
from roomledger.sources.tables import HotelTables


def _tables(spark: SparkSession, tables_dir: str) -> HotelTables:
    return HotelTables(spark, tables_dir)


def _inventory(spark, tables_dir):
    return reporting.inventory_views(_tables(spark, tables_dir).inventory_rows)


# --- inventory -----------------------------------------------------------

def read_inventory_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory data lines with values as delivered text."""
    return inv.inventory_lines(_tables(spark, tables_dir).inventory_rows)


def inventory_batch_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files per pickup; only single-file pickups pass."""
    lines = inv.inventory_lines(_tables(spark, tables_dir).inventory_rows)
    return inv.pickup_gate(lines).select("pickup_at", "source_filename", "files_in_pickup", "passes_gate")


def validate_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-or-nothing line check of every inventory file."""
    return inv.validate_files(inv.inventory_lines(_tables(spark, tables_dir).inventory_rows))


def inventory_typed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines of accepted inventory files with the active flag."""
    return _inventory(spark, tables_dir).typed.select(
        "source_filename", "pickup_at", "line_no", "hotel_id", "room_type_id", "quantity", "is_active")


def inventory_snapshot_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the accepted snapshots to a stored inventory; the room-type keys it then has active."""
    store = Store(spark, output_folder(spark, "inventory"))
    ingest.ingest_batch(store, _tables(spark, tables_dir).inventory_rows, None, dt.datetime.now())
    return inv.snapshot_keys(inv.active_lines(store.read("inventory")))


def inventory_history_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of hotel room types across accepted snapshots."""
    return inv.history_validity(_inventory(spark, tables_dir).typed)


def room_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global capacity of the default KPI."""
    return inv.room_capacity(_inventory(spark, tables_dir).active)


# --- versions and nights ---------------------------------------------------

def latest_reservation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every reservation with its version count."""
    t = _tables(spark, tables_dir)
    return nights.latest_with_versions(t.reservation_imports).select(
        "hotel_id", "reservation_id", "reservation_hash", "status", "arrival_date",
        "departure_date", "updated_at", "versions")


def dedupe_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored stays with exact repeats per version collapsed."""
    return nights.dedupe_stays(_tables(spark, tables_dir).reservation_stay_dates)


def current_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stays of each reservation's current version; a stay kept under two reservations counts once."""
    t = _tables(spark, tables_dir)
    current = nights.current_versions(t.reservation_imports).select(*nights.VERSION_KEY)
    return nights.dedupe_stays(t.reservation_stay_dates).join(current, nights.VERSION_KEY).select(
        "hotel_id", "reservation_id", "reservation_hash", "stay_date_hash",
        "start_date", "end_date", "room_type_id", "revenue_net_amount")


def flag_inventory_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current stays flagged when their room type is unknown to the active inventory."""
    flagged = nights.flag_mismatch(current_stays(spark, tables_dir), _inventory(spark, tables_dir).active_keys)
    return flagged.select("reservation_hash", "stay_date_hash", "hotel_id", "room_type_id",
                          "is_inventory_mismatched")


def expand_nights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every night of every current stay, amounts repeated."""
    t = _tables(spark, tables_dir)
    segs = nights.current_segments(nights.current_versions(t.reservation_imports), t.reservation_stay_dates)
    return nights.expand(segs).select("hotel_id", "reservation_id", "stay_date_hash", "stay_night",
                                      "room_type_id", "revenue_net_amount")


def flag_cancelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reservations with the cancelled flag."""
    cur = nights.current_versions(_tables(spark, tables_dir).reservation_imports)
    return cur.select("hotel_id", "reservation_id", "status", nights.is_cancelled().alias("is_cancelled"))


def overlapping_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reservations holding some night more than once."""
    t = _tables(spark, tables_dir)
    return nights.overlap_nights(t.reservation_imports, t.reservation_stay_dates)


def drop_overlapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nights of current reservations without any doubled night."""
    t = _tables(spark, tables_dir)
    segs = nights.current_segments(nights.current_versions(t.reservation_imports), t.reservation_stay_dates)
    kept = nights.flag_overlaps(segs).where(~F.col("is_overlapping"))
    return nights.expand(kept).select("hotel_id", "reservation_id", "stay_night", "room_type_id",
                                      "revenue_net_amount")


def reservation_nights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nightly facts of current, non-overlapping reservations with both flags."""
    return reporting.reservation_nights(_tables(spark, tables_dir))


def kpi_eligible_nights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nights that count for KPIs."""
    facts = reporting.reservation_nights(_tables(spark, tables_dir))
    return kpi.eligible_nights(facts).select("hotel_id", "reservation_id", "stay_night",
                                             "revenue_net_amount")


# --- KPIs -------------------------------------------------------------------

def _totals(spark, tables_dir):
    facts = reporting.reservation_nights(_tables(spark, tables_dir))
    return kpi.nightly_totals(kpi.eligible_nights(facts))


def occupied_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reservations per hotel and night among eligible nights."""
    return _totals(spark, tables_dir).select("hotel_id", "stay_night", "occupied_rooms")


def nightly_net_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact net room revenue per hotel and night among eligible nights."""
    return _totals(spark, tables_dir).select("hotel_id", "stay_night", "total_net_revenue")


def attach_capacity(spark: SparkSession, tables_dir: str, capacity: str = "row_count") -> DataFrame:
    """Occupied rooms per hotel-night with the capacity they are divided by."""
    totals = _totals(spark, tables_dir)
    with_cap = kpi.attach_capacity(totals, _inventory(spark, tables_dir).active, capacity)
    return with_cap.select("hotel_id", "stay_night", "occupied_rooms",
                           F.col("capacity").cast("bigint").alias("capacity"))


def occupancy_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupancy percentage per hotel-night."""
    daily = reporting.kpi_daily(_tables(spark, tables_dir))
    return daily.select("hotel_id", F.col("night_of_stay").alias("stay_night"), "occupancy_percentage")


def adr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average daily rate per hotel-night."""
    daily = reporting.kpi_daily(_tables(spark, tables_dir))
    return daily.select("hotel_id", F.col("night_of_stay").alias("stay_night"), "adr")


def kpi_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily KPIs for every hotel and night with eligible bookings."""
    return reporting.kpi_daily(_tables(spark, tables_dir)).select(*kpi.KPI_COLUMNS)


def kpi_daily_by_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily KPIs with per-hotel capacity from active room quantities."""
    daily = reporting.kpi_daily(_tables(spark, tables_dir), capacity="quantity")
    return daily.select("hotel_id", "night_of_stay", F.col("capacity").cast("bigint").alias("capacity"),
                        "occupancy_percentage", "total_net_revenue", "adr")


def kpi_daily_all_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily KPIs with every loaded inventory line taking part in lookup and capacity."""
    daily = reporting.kpi_daily(_tables(spark, tables_dir), inventory_scope="all")
    return daily.select(*kpi.KPI_COLUMNS)


def order_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily KPI rows with their report position (hotel ascending, night descending)."""
    daily = reporting.kpi_daily(_tables(spark, tables_dir))
    return kpi.with_position(daily).select("position", "hotel_id", "night_of_stay")


def busiest_hotel(spark: SparkSession, tables_dir: str) -> tuple[int, dt.date, dt.date]:
    """The hotel with the most stored versions and the full span of its stays.

    A one-row aggregate fetched to parameterise the report jobs.
    """
    stays = _tables(spark, tables_dir).reservation_stay_dates
    top = (stays.groupBy("hotel_id")
           .agg(F.count("*").alias("n"), F.min("start_date").alias("a"), F.max("end_date").alias("b"))
           .orderBy(F.col("n").desc(), "hotel_id").limit(1).collect())
    if not top:
        return 0, dt.date(2026, 1, 1), dt.date(2026, 12, 31)
    return top[0]["hotel_id"], top[0]["a"], top[0]["b"]


def filter_hotel_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI rows of the busiest hotel over its whole span."""
    hotel, start, end = busiest_hotel(spark, tables_dir)
    daily = reporting.kpi_daily(_tables(spark, tables_dir))
    return kpi.filter_hotels_range(daily, [hotel], start, end).select(
        "hotel_id", "night_of_stay", "occupancy_percentage", "total_net_revenue", "adr")


def _report_exclusions(start: dt.date) -> list:
    # Three nights inside the span, one repeated and one outside it.
    first = start + dt.timedelta(days=3)
    return [first, first, start + dt.timedelta(days=10), dt.date(1999, 1, 1)]


def exclude_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest hotel's KPI rows with a few nights excluded."""
    hotel, start, end = busiest_hotel(spark, tables_dir)
    daily = reporting.kpi_daily(_tables(spark, tables_dir))
    rows = kpi.filter_hotels_range(daily, [hotel], start, end)
    return kpi.exclude_nights(rows, _report_exclusions(start)).select(
        "hotel_id", "night_of_stay", "occupancy_percentage", "total_net_revenue", "adr")


def kpi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship report: the busiest hotel over its whole span, newest night first, also written as CSV."""
    hotel, start, end = busiest_hotel(spark, tables_dir)
    tables, excluded = _tables(spark, tables_dir), _report_exclusions(start)
    rows = stage(reporting.kpi_report(tables, [hotel], start, end, excluded), "report")
    reporting.export_report(tables, hotel, start, end, excluded, "CSV", output_folder(spark, "report"), rows=rows)
    return rows


def kpi_report_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid report request answered in one job and written as the document it asks for."""
    tables = _tables(spark, tables_dir)
    answers = stage(reporting.kpi_report_batch(tables), "answers")
    path = output_folder(spark, "reports")
    for kind in reporting.SUPPORTED_EXPORTS:
        reporting.export_reports(tables, kind, f"{path}/{kind.lower()}", answers=answers)
    return answers


def kpi_report_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid request as its own report with line positions."""
    return reporting.kpi_report_variants(_tables(spark, tables_dir))


def room_type_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rooms sold and left per hotel, room type and night."""
    return availability.room_type_availability(_tables(spark, tables_dir))


def kpi_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booked nights and revenue that the KPIs count or leave out, by reason."""
    return availability.kpi_reconciliation(_tables(spark, tables_dir))


CANCELLATION_COST = """
SELECT r.*, k.adr
FROM (SELECT hotel_id, stay_night, count(DISTINCT reservation_id) AS cancelled_rooms,
             CAST(sum(revenue_net_amount) AS DECIMAL(28, 2)) AS cancelled_net_revenue
      FROM view_reservations WHERE is_cancelled GROUP BY hotel_id, stay_night) r
LEFT JOIN view_kpi k ON k.hotel_id = r.hotel_id AND k.night_of_stay = r.stay_night"""


def sql_over_views(spark: SparkSession, tables_dir: str, statement: str = CANCELLATION_COST) -> DataFrame:
    """Answer an SQL statement over the stored tables and views; by default, what cancellations cost each night."""
    catalog.register_views(spark, _tables(spark, tables_dir))
    return spark.sql(statement)


def report_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File name of every valid request's report."""
    return reporting.report_names(_tables(spark, tables_dir).kpi_requests)


def export_kpi_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one CSV per valid CSV request and return what the files hold."""
    path = output_folder(spark, "csv-reports")
    reporting.export_reports(_tables(spark, tables_dir), "CSV", path)
    return exports.parse_csv_lines(exports.read_documents(spark, path))


def export_kpi_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one HTML document per valid HTML request; per document its lines and table rows."""
    path = output_folder(spark, "html-reports")
    reporting.export_reports(_tables(spark, tables_dir), "HTML", path)
    lines = exports.read_documents(spark, path)
    return lines.groupBy("request_id", "report_name").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("line").startswith("<tr><td>2")).alias("table_rows"))


def invalid_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report requests that get no report, with the reason."""
    return reporting.invalid_requests(_tables(spark, tables_dir))


def write_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the stored versions to a new table, then replace it; rows written and rows after each."""
    rows = _tables(spark, tables_dir).reservation_imports
    path = output_folder(spark, "write-table")
    out = []
    for mode in ("append", "overwrite"):
        written = catalog.write_table(rows, path, schemas.RESERVATION_IMPORTS, mode)
        after = catalog.read_table(spark, path, schemas.RESERVATION_IMPORTS).count()
        out.append((mode, written, after))
    return spark.createDataFrame(out, "mode string, rows_written bigint, rows_after bigint")
