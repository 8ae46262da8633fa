"""Booking-behaviour, revenue and display reports over the stored history.

Each function takes ``(spark, tables_dir)`` (see :mod:`roomledger.jobs`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.functions.kpi_math import euro_text, percent_text
from roomledger.operators import pickup
from roomledger.operators import analytics as an
from roomledger.operators import inventory as inv
from roomledger.operators import kpi, nights
from roomledger.plans import reporting
from roomledger.sources.tables import HotelTables

# Default point in time of the as-of job: inside the stored history.
AS_OF = dt.datetime(2026, 3, 1, 0, 0, 0)


def _t(spark, tables_dir) -> HotelTables:
    return HotelTables(spark, tables_dir)


def _current(spark, tables_dir) -> DataFrame:
    return nights.current_versions(_t(spark, tables_dir).reservation_imports)


def reservation_version_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions per reservation and time from creation to the last change."""
    return an.version_churn(_t(spark, tables_dir).reservation_imports)


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status changes between consecutive versions, per hotel."""
    return an.status_transitions(_t(spark, tables_dir).reservation_imports).select(
        "hotel_id", "from_status", "to_status", "transitions")


def late_version_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions stored after a newer version of the same reservation."""
    return an.late_versions(_t(spark, tables_dir).reservation_imports)


def updated_at_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reservations whose newest update time is shared by different versions."""
    return an.updated_at_ties(_t(spark, tables_dir).reservation_imports).select(
        "hotel_id", "reservation_id", "tied_versions", "winner_hash")


def booking_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead time buckets of current reservations per hotel."""
    return an.lead_time_mix(_current(spark, tables_dir)).select(
        "hotel_id", "bucket", "reservations", "avg_lead_days")


def length_of_stay_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current non-cancelled reservations by length of stay per hotel."""
    return an.length_of_stay_mix(_current(spark, tables_dir))


def cancellation_rate_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of current reservations cancelled per hotel and arrival month."""
    return an.cancellation_rate(_current(spark, tables_dir))


def on_the_books_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rooms on the books per hotel and night 0 to 90 days before the night."""
    t = _t(spark, tables_dir)
    return an.on_the_books(t.reservation_imports, t.reservation_stay_dates)


def _facts(spark, tables_dir):
    return reporting.reservation_nights(_t(spark, tables_dir))


def kpi_monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly KPIs per hotel plus an all-hotels total."""
    return an.monthly_rollup(kpi.eligible_nights(_facts(spark, tables_dir)))


def revpar_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per available room for each hotel and night."""
    t = _t(spark, tables_dir)
    views = reporting.inventory_views(t.inventory_rows)
    return an.revpar(reporting.kpi_daily(t), inv.hotel_quantities(views.active))


def rolling_occupancy_7_nights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-night trailing occupancy and revenue per hotel."""
    t = _t(spark, tables_dir)
    views = reporting.inventory_views(t.inventory_rows)
    capacity = inv.room_capacity(views.active).select("room_count").scalar()
    return an.rolling_7_nights(reporting.kpi_daily(t), capacity)


def channel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue and room nights per hotel, month and booking source."""
    t = _t(spark, tables_dir)
    views = reporting.inventory_views(t.inventory_rows)
    kept = nights.kept_segments(t.reservation_imports, t.reservation_stay_dates, views.active_keys)
    eligible = nights.expand(kept).where(~F.col("is_cancelled") & ~F.col("is_inventory_mismatched"))
    return an.channel_mix(eligible).select("hotel_id", "month", "source_name", "room_nights",
                                           "net_revenue", "share")


def mismatched_room_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room types booked but unknown to the active inventory."""
    t = _t(spark, tables_dir)
    views = reporting.inventory_views(t.inventory_rows)
    return an.mismatched_room_types(reporting.reservation_nights(t), views.active_keys).select(
        "hotel_id", "room_type_id", "reservations", "nights", "net_revenue", "hotel_known")


def approx_occupied_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct reservations per hotel and month."""
    return an.approx_monthly_rooms(kpi.eligible_nights(_facts(spark, tables_dir)))


def approx_adr_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate ADR quartiles and 95th percentile per hotel."""
    return an.adr_quantiles(reporting.kpi_daily(_t(spark, tables_dir)))


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored quarantine errors per file, failing field and scope."""
    return an.reject_reasons(_t(spark, tables_dir).rejected_imports)


def format_kpi_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display strings of every daily KPI row."""
    daily = reporting.kpi_daily(_t(spark, tables_dir))
    return daily.select("hotel_id", "night_of_stay",
                        percent_text(F.col("occupancy_percentage")).alias("occupancy_text"),
                        euro_text(F.col("total_net_revenue")).alias("revenue_text"),
                        euro_text(F.col("adr")).alias("adr_text"))


def format_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored dates and timestamps as report text."""
    imports = _t(spark, tables_dir).reservation_imports
    return imports.select("source_filename", "ingested_at",
                          F.date_format("arrival_date", "yyyy_MM_dd").alias("arrival_text"),
                          F.substring(F.col("created_at").cast("string"), 1, 19).alias("created_text"),
                          F.rpad(F.concat(F.col("updated_at").cast("string"), F.when(
                              F.length(F.col("updated_at").cast("string")) == 19, F.lit(".")).otherwise(F.lit(""))),
                              26, "0").alias("updated_text"))


def reservation_nights_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Nightly facts as they stood at ``as_of``: only rows stored by then."""
    t = _t(spark, tables_dir)
    stamp = F.lit(as_of).cast("timestamp_ntz")
    lines = inv.inventory_lines(t.inventory_rows.where(F.col("pickup_at") <= stamp))
    active_keys = inv.typed_rows(lines).where("is_active").select("hotel_id", "room_type_id").distinct()
    facts = nights.reservation_nights(t.reservation_imports.where(F.col("ingested_at") <= stamp),
                                      t.reservation_stay_dates.where(F.col("ingested_at") <= stamp),
                                      active_keys)
    return facts.select("hotel_id", "reservation_id", "stay_night", "status", "room_type_id",
                        "revenue_net_amount", "is_inventory_mismatched", "is_cancelled")


def cancellation_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation probability of open bookings, from a model trained on past arrivals."""
    from roomledger.plans import models
    t = _t(spark, tables_dir)
    return models.cancellation_risk(t.reservation_imports, t.reservation_stay_dates)


def occupancy_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast final rooms per hotel and future night from the hotel's pace curve."""
    from roomledger.plans import models
    t = _t(spark, tables_dir)
    rooms = inv.hotel_quantities(reporting.inventory_views(t.inventory_rows).active)
    return models.occupancy_forecast(t.reservation_imports, t.reservation_stay_dates, rooms)


def booking_pickup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's new, changed and cancelled bookings moved the books."""
    t = HotelTables(spark, tables_dir)
    return pickup.booking_pickup(t.reservation_imports, t.reservation_stay_dates)


def reject_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which rejected reservations were later delivered correctly, and which are open."""
    t = HotelTables(spark, tables_dir)
    return pickup.reject_corrections(t.rejected_imports, t.reservation_imports)
