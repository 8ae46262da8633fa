"""Daily KPIs per hotel and night: occupancy, net revenue and ADR.

Only nights neither cancelled nor inventory-mismatched count.  After overlap
removal a reservation holds a night at most once, so the distinct reservation
count per (hotel, night) is a plain row count: one partial + final hash
aggregate, no distinct aggregation.

Capacity is by default the number of active inventory lines carrying a quantity,
over all hotels (one scalar, attached through a scalar subquery); the
``quantity`` mode uses each hotel's sum of active room quantities instead,
joined as a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions.kpi_math import adr, occupancy_percentage
from roomledger.operators import inventory as inv

KPI_COLUMNS = ["hotel_id", "night_of_stay", "occupied_rooms", "occupancy_percentage",
               "total_net_revenue", "adr"]


def eligible_nights(nights: DataFrame) -> DataFrame:
    """Nights that count for KPIs: not cancelled and not inventory-mismatched."""
    return nights.where(~F.col("is_cancelled") & ~F.col("is_inventory_mismatched"))


def nightly_totals(eligible: DataFrame) -> DataFrame:
    """Occupied rooms and exact net revenue per hotel and night."""
    return (eligible.groupBy("hotel_id", "stay_night")
            .agg(F.count("*").alias("occupied_rooms"),
                 F.sum("revenue_net_amount").alias("total_net_revenue")))


def attach_capacity(totals: DataFrame, active_inventory: DataFrame,
                    capacity: str = "row_count") -> DataFrame:
    """Add ``capacity``: the global line count (default) or the hotel's room quantity."""
    if capacity == "row_count":
        room_count = inv.room_capacity(active_inventory).select("room_count").scalar()
        return totals.withColumn("capacity", room_count)
    if capacity == "quantity":
        rooms = inv.hotel_quantities(active_inventory)
        return (totals.join(rooms, "hotel_id", "left")
                .withColumnRenamed("rooms", "capacity"))
    raise ValueError(f"unknown capacity mode {capacity!r}")


def with_kpis(totals_with_capacity: DataFrame) -> DataFrame:
    """Occupancy percentage and ADR from totals and capacity."""
    return (totals_with_capacity
            .withColumn("occupancy_percentage",
                        occupancy_percentage(F.col("occupied_rooms"), F.col("capacity")))
            .withColumn("adr", adr(F.col("total_net_revenue"), F.col("occupied_rooms")))
            .withColumnRenamed("stay_night", "night_of_stay"))


def daily_kpis(nights: DataFrame, active_inventory: DataFrame,
               capacity: str = "row_count") -> DataFrame:
    """KPI row per hotel and night with eligible bookings (with ``capacity``)."""
    totals = nightly_totals(eligible_nights(nights))
    return with_kpis(attach_capacity(totals, active_inventory, capacity))


def with_position(kpis: DataFrame) -> DataFrame:
    """Report order as ``position``: hotel ascending, then night descending, from 1.

    Computed without a single global sort: each row's rank inside its hotel plus
    the number of rows of all smaller hotels (a running sum over the per-hotel
    counts, one row per hotel).
    """
    per_hotel = kpis.groupBy("hotel_id").agg(F.count("*").alias("_n"))
    offsets = per_hotel.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(
            Window.orderBy("hotel_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    in_hotel = Window.partitionBy("hotel_id").orderBy(F.col("night_of_stay").desc())
    return (kpis.withColumn("_rank", F.row_number().over(in_hotel))
            .join(offsets.select("hotel_id", "_offset"), "hotel_id")
            .withColumn("position", (F.col("_offset") + F.col("_rank")).cast("bigint"))
            .drop("_offset", "_rank"))


def filter_hotels_range(kpis: DataFrame, hotel_ids, start, end) -> DataFrame:
    """KPI rows of the chosen hotels with start <= night <= end (inclusive)."""
    return kpis.where(F.col("hotel_id").isin(list(hotel_ids))
                      & F.col("night_of_stay").between(F.lit(start), F.lit(end)))


def exclude_nights(kpis: DataFrame, dates) -> DataFrame:
    """Drop the listed nights; repeats and dates outside the range are harmless."""
    dates = [d for d in (dates or []) if d is not None]
    if not dates:
        return kpis
    return kpis.where(~F.col("night_of_stay").isin([F.lit(d) for d in dates]))
