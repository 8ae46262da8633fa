"""What is sold, what is left and what the KPIs leave out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.operators import inventory as inv
from roomledger.operators import nights
from roomledger.plans import reporting


def room_type_availability(tables) -> DataFrame:
    """Rooms sold and left per hotel, room type and night; negative where overbooked.

    A reservation holds a night once after overlap removal, so its rows are counted
    without a distinct.
    """
    facts = reporting.reservation_nights(tables).where(~F.col("is_cancelled") & ~F.col("is_inventory_mismatched"))
    rooms = inv.snapshot_keys(reporting.inventory_views(tables.inventory_rows).active).select(
        "hotel_id", "room_type_id", F.coalesce("total_quantity", F.lit(0)).cast("bigint").alias("rooms"))
    sold = facts.groupBy("hotel_id", "room_type_id", "stay_night").agg(F.count("*").alias("rooms_sold"))
    return (sold.join(rooms, ["hotel_id", "room_type_id"])
            .select("hotel_id", "room_type_id", "stay_night", "rooms", "rooms_sold",
                    (F.col("rooms") - F.col("rooms_sold")).alias("rooms_left")))


def kpi_reconciliation(tables) -> DataFrame:
    """Booked nights and revenue per hotel, month and what became of them in the KPIs.

    Sums are made per reservation first: the number of reservations needs no distinct
    count, and a large hotel spreads over its reservations.
    """
    segments = nights.current_segments(nights.current_versions(tables.reservation_imports),
                                       tables.reservation_stay_dates)
    keys = reporting.inventory_views(tables.inventory_rows).active_keys
    flagged = nights.flag_mismatch(nights.flag_overlaps(segments), keys)
    outcome = (F.when(F.col("is_overlapping"), "overlapping").when(nights.is_cancelled(), "cancelled")
               .when(F.col("is_inventory_mismatched"), "unknown_room_type").otherwise("reported"))
    booked = nights.expand(flagged.withColumn("outcome", outcome))
    group = ["hotel_id", "month", "outcome"]
    per_reservation = (booked.withColumn("month", F.trunc("stay_night", "month"))
                       .groupBy(*group, "reservation_id")
                       .agg(F.count("*").alias("nights"), F.sum("revenue_net_amount").alias("net")))
    return per_reservation.groupBy(*group).agg(
        F.sum("nights").alias("room_nights"), F.count("*").alias("reservations"),
        F.sum("net").cast("decimal(28,2)").alias("net_revenue"))
