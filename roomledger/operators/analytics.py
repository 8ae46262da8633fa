"""Booking-behaviour and revenue reports built on the stored history.

All are grouped aggregations or windows keyed by reservation or hotel; none
collects a group into one task.  Windows partitioned by reservation are bounded
by that reservation's versions; calendar windows by hotel are bounded by the
calendar span, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.operators import nights

RES_KEY = ["hotel_id", "reservation_id"]
PACE_DAYS = [0, 7, 14, 30, 60, 90]
LEAD_BUCKETS = [(None, 0, "<0"), (0, 7, "0-6"), (7, 30, "7-29"), (30, 90, "30-89"),
                (90, 180, "90-179"), (180, None, "180+")]


VERSION_KEY = ["hotel_id", "reservation_id", "reservation_hash"]


def one_row_per_version(imports: DataFrame, keep: str = "earliest") -> DataFrame:
    """One header row per version (reservation and content hash): its earliest (or latest) stored copy."""
    pick = F.min_by if keep == "earliest" else F.max_by
    cols = [c for c in imports.columns if c not in VERSION_KEY]
    return (imports.groupBy(*VERSION_KEY)
            .agg(pick(F.struct(*cols), "ingested_at").alias("_row"))
            .select(*VERSION_KEY, "_row.*"))


def version_churn(imports: DataFrame) -> DataFrame:
    """Versions per reservation and hours from creation to the last change."""
    return (imports.groupBy(*RES_KEY)
            .agg(F.count_distinct("reservation_hash").alias("versions"),
                 F.count("*").alias("stored_rows"),
                 F.min("updated_at").alias("first_updated_at"),
                 F.max("updated_at").alias("last_updated_at"),
                 F.min("created_at").alias("_created"),
                 F.max(F.lower("status") == "cancelled").alias("ever_cancelled"))
            .withColumn("hours_to_last_change",
                        F.timestamp_diff("MICROSECOND", F.col("_created"), F.col("last_updated_at")) / 3.6e9)
            .select(*RES_KEY, "versions", "stored_rows", "first_updated_at", "last_updated_at",
                    "hours_to_last_change", "ever_cancelled"))


def status_transitions(imports: DataFrame) -> DataFrame:
    """Status pairs of consecutive versions, counted per hotel."""
    versions = one_row_per_version(imports)
    order = Window.partitionBy(*RES_KEY).orderBy("updated_at", "ingested_at", "reservation_hash")
    pairs = (versions.withColumn("from_status", F.lag("status").over(order))
             .withColumn("_previous", F.lag("reservation_hash").over(order))
             .where(F.col("_previous").isNotNull())
             .withColumnRenamed("status", "to_status"))
    return pairs.groupBy("hotel_id", "from_status", "to_status").agg(F.count("*").alias("transitions"))


def late_versions(imports: DataFrame) -> DataFrame:
    """Versions stored after a newer version of the same reservation was already stored.

    Per reservation, the earliest ingest among strictly newer versions is a
    running minimum over versions ordered by ``updated_at`` descending; a version
    is late when that minimum is earlier than its own ingest.  No pairs are built.
    """
    versions = one_row_per_version(imports)
    newer = (Window.partitionBy(*RES_KEY)
             .orderBy(F.timestamp_diff("MICROSECOND", F.col("updated_at"), F.lit("1970-01-01").cast("timestamp_ntz")))
             .rangeBetween(Window.unboundedPreceding, -1))
    return (versions.withColumn("newer_ingested_at", F.min("ingested_at").over(newer))
            .where(F.col("newer_ingested_at") < F.col("ingested_at"))
            .select(*RES_KEY, "reservation_hash", "updated_at", "ingested_at", "newer_ingested_at"))


def updated_at_ties(imports: DataFrame) -> DataFrame:
    """Reservations whose newest ``updated_at`` is shared by different versions."""
    winner = F.max_by("reservation_hash", F.struct("ingested_at", "reservation_hash"))
    # Dealt by reservation once, which serves both groupings.
    by_time = (imports.select(*RES_KEY, "updated_at", "ingested_at", "reservation_hash").repartition(*RES_KEY)
               .groupBy(*RES_KEY, "updated_at")
               .agg(F.count_distinct("reservation_hash").alias("tied_versions"), winner.alias("winner_hash")))
    return (by_time.groupBy(*RES_KEY)
            .agg(F.max_by(F.struct("tied_versions", "winner_hash"), "updated_at").alias("newest"))
            .select(*RES_KEY, "newest.*").where("tied_versions > 1"))


def lead_time_mix(current: DataFrame) -> DataFrame:
    """Booking lead time buckets per hotel with counts and the exact mean lead."""
    lead = F.datediff(F.col("arrival_date"), F.to_date(F.col("created_at")))
    bucket = None
    for low, high, label in LEAD_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (lead >= low)
        if high is not None:
            cond = cond & (lead < high)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    return (current.withColumn("lead_days", lead).withColumn("bucket", bucket)
            .groupBy("hotel_id", "bucket")
            .agg(F.count("*").alias("reservations"), F.avg("lead_days").alias("avg_lead_days")))


def length_of_stay_mix(current: DataFrame) -> DataFrame:
    """Current non-cancelled reservations by header length of stay."""
    return (current.where(~nights.is_cancelled())
            .withColumn("nights", F.datediff("departure_date", "arrival_date").cast("int"))
            .groupBy("hotel_id", "nights").agg(F.count("*").alias("reservations")))


def cancellation_rate(current: DataFrame) -> DataFrame:
    """Share of current reservations cancelled, per hotel and arrival month."""
    return (current.withColumn("arrival_month", F.trunc("arrival_date", "month"))
            .groupBy("hotel_id", "arrival_month")
            .agg(F.count("*").alias("reservations"), F.count_if(nights.is_cancelled()).alias("cancelled"))
            .withColumn("cancel_rate", F.col("cancelled") / F.col("reservations")))


def version_intervals(imports: DataFrame) -> DataFrame:
    """When each version was the one in effect: ``[valid_from, valid_to)`` by ``updated_at``.

    Versions are ordered by ``updated_at`` then ingest; a version followed by one
    with the same ``updated_at`` is never in effect (empty interval).
    """
    versions = one_row_per_version(imports, keep="latest")
    order = Window.partitionBy(*RES_KEY).orderBy("updated_at", "ingested_at", "reservation_hash")
    return (versions.withColumn("valid_from", F.col("updated_at"))
            .withColumn("valid_to", F.lead("updated_at").over(order))
            .where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))


def on_the_books(imports: DataFrame, stays: DataFrame, days_before=PACE_DAYS) -> DataFrame:
    """Rooms on the books per hotel and night as they stood ``d`` days before the night.

    Every stored version was in effect for an interval.  For each ``d`` that leaves one
    range of its stay nights ``n`` with ``n - d`` inside the interval, and only that range
    is expanded.  Counting is a grouped distinct count per (hotel, night, d).
    """
    def first_midnight(time: str) -> F.Column:
        return F.to_date(F.col(time) + F.expr("INTERVAL '0 23:59:59.999999' DAY TO SECOND"))

    intervals = version_intervals(imports).where(~nights.is_cancelled()).select(
        *VERSION_KEY, first_midnight("valid_from").alias("from_day"), first_midnight("valid_to").alias("to_day"))
    segs = (stays.select(*VERSION_KEY, "stay_date_hash", "start_date", "end_date")
            .dropDuplicates([*VERSION_KEY, "stay_date_hash"])
            .join(intervals, VERSION_KEY)
            .withColumn("days_before", F.explode(F.array(*[F.lit(d) for d in days_before]))))
    on_books = nights.expand(
        segs, start=F.greatest("start_date", F.date_add("from_day", F.col("days_before"))),
        end=F.least("end_date", F.date_add("to_day", F.col("days_before") - 1)))
    return (on_books.select("hotel_id", "stay_night", "days_before", "reservation_id").distinct()
            .groupBy("hotel_id", "stay_night", F.col("days_before").cast("int").alias("days_before"))
            .agg(F.count("*").alias("rooms_on_books")))


def monthly_rollup(eligible: DataFrame) -> DataFrame:
    """Monthly KPIs per hotel plus an all-hotels row (hotel null) per month.

    ADR is rounded from the exact decimal quotient, halves away from zero.
    """
    rows = eligible.withColumn("month", F.trunc("stay_night", "month"))
    out = (rows.rollup("month", "hotel_id")
           .agg(F.count("*").alias("room_nights"),
                F.count_distinct("stay_night").alias("booked_nights"),
                F.sum("revenue_net_amount").alias("net_revenue"),
                F.grouping_id().alias("_level"))
           .where(F.col("_level") < 3))
    return out.select("hotel_id", "month", "room_nights", "booked_nights", "net_revenue",
                      F.round(F.col("net_revenue") / F.col("room_nights"), 2).cast("double").alias("adr"))


def revpar(kpis: DataFrame, hotel_rooms: DataFrame) -> DataFrame:
    """Revenue per available room: net revenue over the hotel's active room quantity.

    Rounded from the exact decimal quotient to cents, halves away from zero.
    """
    rooms = hotel_rooms
    return (kpis.join(rooms, "hotel_id", "left")
            .select("hotel_id", "night_of_stay", F.col("rooms").alias("rooms_available"),
                    F.when(F.col("rooms") > 0,
                           F.round(F.col("total_net_revenue") / F.col("rooms"), 2).cast("double"))
                    .alias("revpar")))


def rolling_7_nights(kpis: DataFrame, capacity) -> DataFrame:
    """Seven-night trailing rooms, revenue and occupancy over each hotel's calendar.

    A booked night is followed by the empty nights up to the next booked one.
    """
    booked = F.col("night_of_stay")
    following = F.lead(booked).over(Window.partitionBy("hotel_id").orderBy(booked))
    filled = (kpis.withColumn("_last", F.coalesce(F.date_sub(following, 1), booked))
              .withColumn("night", F.explode(F.sequence(booked, "_last")))
              .select("hotel_id", "night", *[F.when(F.col("night") == booked, F.col(c)).alias(c)
                                             for c in ("occupied_rooms", "total_net_revenue")]))
    trailing = Window.partitionBy("hotel_id").orderBy("night").rowsBetween(-6, 0)
    rooms_7 = F.coalesce(F.sum("occupied_rooms").over(trailing), F.lit(0)).cast("bigint")
    revenue_7 = F.coalesce(F.sum("total_net_revenue").over(trailing), F.lit(0)).cast("decimal(28,2)")
    return (filled.select("hotel_id", "night", rooms_7.alias("rooms_7"), revenue_7.alias("revenue_7"))
            .withColumn("occupancy_7", F.when(capacity > 0, F.round(
                F.col("rooms_7").cast("double") / (F.lit(7.0) * capacity) * 100.0, 2))))


def channel_mix(eligible_with_source: DataFrame) -> DataFrame:
    """Room nights, net revenue and share per hotel, month and booking source."""
    per = (eligible_with_source.withColumn("month", F.trunc("stay_night", "month"))
           .groupBy("hotel_id", "month", "source_name")
           .agg(F.count("*").alias("room_nights"), F.sum("revenue_net_amount").alias("net_revenue")))
    month_total = Window.partitionBy("hotel_id", "month")
    return per.withColumn("share", F.col("room_nights") / F.sum("room_nights").over(month_total))


def mismatched_room_types(facts: DataFrame, active_keys: DataFrame) -> DataFrame:
    """Booked room types unknown to the active inventory, with the nights and revenue they lose."""
    known_hotels = active_keys.select("hotel_id").distinct().withColumn("hotel_known", F.lit(True))
    lost = (facts.where(F.col("is_inventory_mismatched") & ~F.col("is_cancelled"))
            .groupBy("hotel_id", "room_type_id")
            .agg(F.count_distinct("reservation_id").alias("reservations"),
                 F.count("*").alias("nights"),
                 F.sum("revenue_net_amount").alias("net_revenue")))
    return (lost.join(known_hotels, "hotel_id", "left")
            .withColumn("hotel_known", F.coalesce("hotel_known", F.lit(False))))


def approx_monthly_rooms(eligible: DataFrame, lg_k: int = 12) -> DataFrame:
    """Distinct reservations per hotel and month from mergeable HLL sketches.

    ``lg_k=12`` gives about 1.6% relative standard error; small groups are
    counted exactly in the sketch's list and set modes.
    """
    return (eligible.withColumn("month", F.trunc("stay_night", "month"))
            .groupBy("hotel_id", "month")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("reservation_id", lg_k)).alias("approx_reservations")))


def adr_quantiles(kpis: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate ADR quartiles and 95th percentile per hotel (rank error 1/accuracy)."""
    q = F.percentile_approx("adr", [0.25, 0.5, 0.75, 0.95], accuracy)
    return (kpis.groupBy("hotel_id").agg(F.count("*").alias("nights"), q.alias("q"))
            .select("hotel_id", "nights", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])]))


def reject_reasons(rejected: DataFrame) -> DataFrame:
    """Stored quarantine errors per file, failing field and scope (header or stay).

    Stored payloads may hold bare ``NaN`` (written by lenient JSON writers), so
    they are read with ``from_json``, which accepts it, and a row counts as
    unparseable only when its payload or error list is not JSON at all.  JSON of
    another shape, such as ``null`` or stays that are no list, holds no errors.
    Wrapped stays carry their errors under ``validation_errors`` (or ``errors``).
    """
    def is_json(text: str) -> F.Column:
        values = F.from_json(F.concat(F.lit("["), F.col(text), F.lit("]")), "array<string>")
        return F.coalesce(F.size(values) == 1, F.lit(False))

    named = "array<struct<field_name: string>>"
    payload = F.from_json("rejected_row", "struct<stay_dates: array<string>>")
    stay = f"struct<validation_errors: {named}, errors: {named}>"
    errors = F.from_json(F.concat(F.lit('{"e":'), F.col("validation_errors"), F.lit("}")), f"struct<e: {named}>")
    rows = (rejected.withColumn("_row_id", F.monotonically_increasing_id())
            .withColumn("_p", payload).withColumn("_e", errors))
    ok = is_json("rejected_row") & is_json("validation_errors")
    empty = F.array().cast(named)
    stays = F.transform(F.coalesce("_p.stay_dates", F.array().cast("array<string>")), lambda s: F.from_json(s, stay))
    stay_names = F.flatten(F.transform(
        stays, lambda s: F.transform(F.coalesce(s["validation_errors"], s["errors"], empty), lambda e: e["field_name"])))
    header_names = F.transform(F.coalesce(F.col("_e.e"), empty), lambda e: e["field_name"])
    tagged = rows.select(
        "source_filename", "_row_id",
        F.when(ok, F.concat(
            F.transform(header_names, lambda n: F.struct(n.alias("field_name"), F.lit("header").alias("scope"))),
            F.transform(stay_names, lambda n: F.struct(n.alias("field_name"), F.lit("stay").alias("scope")))))
        .otherwise(F.array(F.struct(F.lit("<unparseable>").alias("field_name"),
                                    F.lit("header").alias("scope")))).alias("errs"))
    return (tagged.select("source_filename", "_row_id", F.explode("errs").alias("e"))
            .groupBy("source_filename", F.col("e.field_name").alias("field_name"), F.col("e.scope").alias("scope"))
            .agg(F.count("*").alias("errors"), F.count_distinct("_row_id").alias("rows")))
