"""Reporting jobs over the stored tables: nightly facts, daily KPIs, reports.

Every job takes DataFrames (or a :class:`~roomledger.sources.tables.HotelTables`)
and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions.kpi_math import report_file_name
from roomledger.operators import inventory as inv
from roomledger.operators import kpi, nights
from roomledger.sources import exports
from roomledger.sources.staging import stage

SUPPORTED_EXPORTS = ("CSV", "HTML")


@dataclass
class InventoryViews:
    """Derived inventory frames: typed accepted lines and the active snapshot.

    ``rows`` is the raw inventory table; every derived key set has at most as
    many rows, which is what the broadcast size checks count.
    """

    typed: DataFrame
    rows: DataFrame

    @property
    def active(self) -> DataFrame:
        return inv.active_lines(self.typed)

    @property
    def active_keys(self) -> DataFrame:
        return self.active.select("hotel_id", "room_type_id").distinct()

    def line_counts(self) -> DataFrame:
        """Lines per (hotel, room type) over every accepted snapshot."""
        return self.typed.groupBy("hotel_id", "room_type_id").agg(F.count("*").alias("lines"))


def inventory_views(inventory_rows: DataFrame, staged: bool = False) -> InventoryViews:
    """Typed inventory of the delivered rows.

    The typed snapshot feeds the room-type lookup and the capacity scalar of the
    same query.  It is a few thousand rows, so recomputing it for each use costs
    less than writing it out (measured); ``staged=True`` materialises it once,
    which pays off when many queries share it.
    """
    typed = inv.typed_rows(inv.inventory_lines(inventory_rows))
    return InventoryViews(stage(typed) if staged else typed, inventory_rows)


def reservation_nights(tables, inventory_scope: str = "active") -> DataFrame:
    """Nightly facts; ``inventory_scope='all'`` pairs nights with every loaded line."""
    views = inventory_views(tables.inventory_rows)
    if inventory_scope == "active":
        return nights.reservation_nights(tables.reservation_imports, tables.reservation_stay_dates,
                                         views.active_keys)
    if inventory_scope == "all":
        return nights.reservation_nights(tables.reservation_imports, tables.reservation_stay_dates,
                                         views.active_keys, views.line_counts())
    raise ValueError(f"unknown inventory scope {inventory_scope!r}")


def kpi_daily(tables, capacity: str = "row_count", inventory_scope: str = "active") -> DataFrame:
    """Occupancy, net revenue and ADR for every hotel and night with eligible bookings."""
    views = inventory_views(tables.inventory_rows)
    facts = reservation_nights(tables, inventory_scope)
    capacity_lines = views.active if inventory_scope == "active" else views.typed
    return kpi.daily_kpis(facts, capacity_lines, capacity)


def kpi_report(tables, hotel_ids, start: dt.date, end: dt.date, exclude_dates=()) -> DataFrame:
    """One report: chosen hotels, inclusive range, excluded nights removed, with position.

    The hotel filter reaches both scans (a reservation never changes hotel);
    overlaps are still decided on each reservation's whole stay, and segments are
    clipped to the range before they are expanded, so only reported nights are
    generated.  Capacity stays global.
    """
    hotel_ids = list(hotel_ids)
    views = inventory_views(tables.inventory_rows)
    imports = tables.reservation_imports.where(F.col("hotel_id").isin(hotel_ids))
    stays = tables.reservation_stay_dates.where(F.col("hotel_id").isin(hotel_ids))
    kept = nights.kept_segments(imports, stays, views.active_keys)
    facts = nights.expand(kept, start=F.greatest(F.col("start_date"), F.lit(start)),
                          end=F.least(F.col("end_date"), F.lit(end)))
    daily = kpi.daily_kpis(facts, views.active)
    daily = kpi.exclude_nights(daily, exclude_dates)
    order = Window.partitionBy("hotel_id").orderBy(F.col("night_of_stay").desc())
    return daily.select(F.row_number().over(order).cast("bigint").alias("position"),
                        "hotel_id", "night_of_stay", "occupancy_percentage",
                        "total_net_revenue", "adr")


def normalised_export(export_type: F.Column) -> F.Column:
    return F.upper(F.trim(export_type))


def request_validity(requests: DataFrame) -> DataFrame:
    """Every request with ``is_valid`` and, for invalid ones, a ``reason``."""
    kind = normalised_export(F.col("export_type"))
    reason = (F.when(F.col("hotel_id").isNull(), F.lit("missing_hotel"))
              .when(F.col("start_date").isNull() | F.col("end_date").isNull(), F.lit("missing_range"))
              .when(F.col("start_date") > F.col("end_date"), F.lit("reversed_range"))
              .when(~kind.isin(*SUPPORTED_EXPORTS), F.lit("unsupported_export_type")))
    return (requests.withColumn("export_kind", kind)
            .withColumn("reason", reason)
            .withColumn("is_valid", F.col("reason").isNull()))


def report_names(requests: DataFrame) -> DataFrame:
    """File name of each valid request's report."""
    valid = request_validity(requests).where(F.col("is_valid"))
    return valid.select("request_id", report_file_name(
        F.col("hotel_id"), F.col("start_date"), F.col("end_date"),
        F.lower(F.col("export_kind"))).alias("report_name"))


def kpi_report_batch(tables, daily: DataFrame | None = None) -> DataFrame:
    """Answer every valid report request in one job.

    Each request is expanded into its nights and equi-joined with the daily KPIs
    on (hotel, night), so the join key spreads even a hot hotel over many tasks
    and no range join is needed.  Ranges are first clipped to the nights that any stay
    covers.  Excluded nights are removed per request.
    """
    daily = kpi_daily(tables) if daily is None else daily
    stays = tables.reservation_stay_dates
    clipped = request_validity(tables.kpi_requests).where(F.col("is_valid")).select(
        "request_id", "hotel_id", "exclude_dates",
        F.greatest("start_date", stays.agg(F.min("start_date")).scalar()).alias("first"),
        F.least("end_date", stays.agg(F.max("end_date")).scalar()).alias("last"))
    wanted = nights.expand(clipped, "night_of_stay", F.col("first"), F.col("last"))
    wanted = wanted.where(~F.coalesce(F.array_contains("exclude_dates", F.col("night_of_stay")),
                                      F.lit(False)))
    return (wanted.join(daily, ["hotel_id", "night_of_stay"])
            .select("request_id", "hotel_id", "night_of_stay", "occupancy_percentage",
                    "total_net_revenue", "adr"))


def kpi_report_variants(tables) -> DataFrame:
    """Every valid request as a report of its own, with line positions from its newest night."""
    newest_first = Window.partitionBy("request_id").orderBy(F.col("night_of_stay").desc())
    return kpi_report_batch(tables).select(
        "request_id", F.row_number().over(newest_first).cast("bigint").alias("position"), "hotel_id", "night_of_stay",
        "occupancy_percentage", "total_net_revenue", "adr")


def export_requests(tables, kind: str) -> DataFrame:
    """Valid requests of one export kind with their report name."""
    valid = request_validity(tables.kpi_requests).where(F.col("is_valid") & (F.col("export_kind") == kind))
    return valid.withColumn("report_name", report_file_name(
        F.col("hotel_id"), F.col("start_date"), F.col("end_date"), F.lit(kind.lower())))


def invalid_requests(tables) -> DataFrame:
    """Requests that get no report, with the reason."""
    return request_validity(tables.kpi_requests).where(~F.col("is_valid")).select(
        "request_id", "hotel_id", "start_date", "end_date", "export_type", "reason")


def export_reports(tables, kind: str, path: str, report_time: dt.datetime | None = None,
                   answers: DataFrame | None = None) -> None:
    """Write one document per valid request of ``kind`` (``CSV`` or ``HTML``) below ``path``.

    ``answers`` are the rows of :func:`kpi_report_batch` where they were computed already.
    """
    requests = export_requests(tables, kind)
    rows = ((kpi_report_batch(tables) if answers is None else answers)
            .join(requests.select("request_id", "report_name"), "request_id"))
    if kind == "CSV":
        lines = exports.csv_lines(requests, rows)
    else:
        lines = exports.html_lines(requests, rows, report_time or dt.datetime.now())
    exports.write_documents(lines, path)


def export_report(tables, hotel_id: int, start: dt.date, end: dt.date, exclude_dates, kind: str,
                  path: str, report_time: dt.datetime | None = None, rows: DataFrame | None = None) -> str:
    """Run one report and write it as CSV or HTML below ``path``; returns the report name.

    ``rows`` are the report's rows where they were computed already.

    The document is ``kpi_<hotel>_<yyyy_MM_dd>_to_<yyyy_MM_dd>.<csv|html>``, newest
    night first.
    """
    kind = kind.strip().upper()
    if kind not in SUPPORTED_EXPORTS:
        raise ValueError(f"export type must be CSV or HTML, not {kind!r}")
    spark = tables.spark
    name = (f"kpi_{hotel_id}_{start:%Y_%m_%d}_to_{end:%Y_%m_%d}.{kind.lower()}")
    request = spark.createDataFrame(
        [(name, hotel_id, start, end, [d for d in (exclude_dates or []) if d is not None])],
        "report_name string, hotel_id int, start_date date, end_date date, exclude_dates array<date>")
    rows = kpi_report(tables, [hotel_id], start, end, exclude_dates) if rows is None else rows
    rows = rows.withColumn("report_name", F.lit(name))
    if kind == "CSV":
        lines = exports.csv_lines(request, rows)
    else:
        lines = exports.html_lines(request, rows, report_time or dt.datetime.now())
    exports.write_documents(lines, path)
    return name
