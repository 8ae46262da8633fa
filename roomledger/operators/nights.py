"""From stored versions to nightly facts.

Steps, each a DataFrame -> DataFrame function:

* :func:`current_versions` -- one version per (hotel, reservation): newest
  ``updated_at``, then newest ingest.  Status filters come later, so a booking
  whose newest version is cancelled stays cancelled.
* :func:`current_segments` -- stays of the current version, exact repeats of a
  stay collapsed.
* :func:`flag_overlaps` -- a reservation holding a night more than once is
  found on segments, before any explode: sorted by start, a segment overlaps when
  it starts on or before the latest end seen so far.
* :func:`flag_mismatch` -- (hotel, room type) unknown to the inventory.
* :func:`expand` -- one row per night, both ends included, amounts repeated.

Shuffles: headers once on the reservation key (top-1 per key, with a partial
group limit before the exchange), headers and stays once on the version key
(hotel, reservation, hash) for the join; the dedupe and both overlap windows
reuse that partitioning.  The inventory side is a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


RES_KEY = ["hotel_id", "reservation_id"]
VERSION_KEY = ["hotel_id", "reservation_id", "reservation_hash"]
HEADER_COLUMNS = ["hotel_id", "reservation_id", "reservation_hash", "status",
                  "arrival_date", "departure_date", "source_name", "source_id",
                  "created_at", "updated_at", "ingested_at"]
STAY_COLUMNS = ["reservation_hash", "stay_date_hash", "start_date", "end_date",
                "room_type_id", "room_type_name", "number_of_adults", "number_of_children",
                "revenue_gross_amount", "revenue_net_amount", "fnb_gross_amount", "fnb_net_amount",
                "ingested_at"]


def newest_first() -> list:
    """Version order: newest update, then newest ingest; the hash makes it total."""
    return [F.col("updated_at").desc(), F.col("ingested_at").desc(), F.col("reservation_hash").desc()]


def current_versions(imports: DataFrame) -> DataFrame:
    """The current version of every reservation (one row per hotel and reservation)."""
    order = Window.partitionBy(*RES_KEY).orderBy(*newest_first())
    return (imports.select(*HEADER_COLUMNS)
            .withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") == 1).drop("_rank"))


def latest_with_versions(imports: DataFrame) -> DataFrame:
    """Current version per reservation plus the number of distinct versions stored."""
    newest = F.max_by(F.struct(*[c for c in HEADER_COLUMNS if c not in RES_KEY]),
                      F.struct("updated_at", "ingested_at", "reservation_hash"))
    return (imports.groupBy(*RES_KEY)
            .agg(newest.alias("_newest"), F.count_distinct("reservation_hash").alias("versions"))
            .select(*RES_KEY, "_newest.*", "versions"))


def dedupe_stays(stays: DataFrame) -> DataFrame:
    """One row per (version, stay hash): the newest copy, with the number of copies.

    Copies stored at the same instant are ordered by hotel and reservation id so
    that the choice is deterministic.
    """
    keep = ["hotel_id", "reservation_id", "start_date", "end_date", "room_type_id",
            "revenue_net_amount"]
    newest = F.struct("ingested_at", "hotel_id", "reservation_id")
    return (stays.groupBy("reservation_hash", "stay_date_hash")
            .agg(F.max_by(F.struct(*keep), newest).alias("_copy"),
                 F.count("*").alias("copies"))
            .select("reservation_hash", "stay_date_hash", "_copy.*", "copies"))


def current_segments(current: DataFrame, stays: DataFrame, state: str | None = None) -> DataFrame:
    """Distinct stays of each current version, carrying the current header columns.

    Stays join their version on (hotel, reservation, version hash), so a stay
    never moves to another reservation's key.  Of the copies of a stay (same
    version and stay hash) the newest stored one is kept.  The de-duplication and
    the overlap windows after it are partitioned by the same version key as the
    join, so all three share one shuffle.

    ``state`` names a column of delivery times in ``current`` where it holds a reservation's
    versions at several of them; each then gets the stays delivered up to its time.
    """
    states = [state] if state else []
    header = current.select("reservation_hash", "hotel_id", "reservation_id", "status",
                            "arrival_date", "departure_date", "source_name",
                            "created_at", "updated_at", *states)
    by_version = Window.partitionBy(*VERSION_KEY, *states).orderBy("stay_date_hash", F.col("ingested_at").desc())
    rows = stays.select(*RES_KEY, *STAY_COLUMNS, *(["modified_at"] if state else [])).join(header, VERSION_KEY)
    if state:
        rows = rows.where(F.col("modified_at").isNull() | (F.col("modified_at") <= F.col(state))).drop("modified_at")
    return (rows
            .withColumn("_previous", F.lag("stay_date_hash").over(by_version))
            .where(F.col("_previous").isNull() | (F.col("_previous") != F.col("stay_date_hash")))
            .drop("_previous", "ingested_at"))


def flag_overlaps(segments: DataFrame, extra_overlap: F.Column | None = None, state: str | None = None) -> DataFrame:
    """Add ``is_overlapping``: some night of the reservation is held more than once.

    Segments with start after end hold no night and are dropped here.
    ``extra_overlap`` marks segments that double their own nights (used when a
    room type matches several inventory lines).  ``state`` is that of :func:`current_segments`.
    """
    version = [*VERSION_KEY, state] if state else VERSION_KEY
    ordered = Window.partitionBy(*version).orderBy(
        "start_date", "end_date", "stay_date_hash").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*version)
    seg_overlap = F.coalesce(F.col("start_date") <= F.max("end_date").over(ordered), F.lit(False))
    if extra_overlap is not None:
        seg_overlap = seg_overlap | extra_overlap
    return (segments.where(F.col("start_date") <= F.col("end_date"))
            .withColumn("_seg_overlap", seg_overlap)
            .withColumn("is_overlapping", F.max("_seg_overlap").over(whole))
            .drop("_seg_overlap"))


def flag_mismatch(segments: DataFrame, inventory_keys: DataFrame) -> DataFrame:
    """Add ``is_inventory_mismatched``: (hotel, room type) is not an inventory key.

    Text is compared exactly.  ``inventory_keys`` must hold distinct keys so that
    each segment stays one row.
    """
    keys = inventory_keys.select("hotel_id", "room_type_id").withColumn("_known", F.lit(True))
    return (segments.join(keys, ["hotel_id", "room_type_id"], "left")
            .withColumn("is_inventory_mismatched", F.col("_known").isNull())
            .drop("_known"))


def expand(segments: DataFrame, night: str = "stay_night",
           start: F.Column | None = None, end: F.Column | None = None) -> DataFrame:
    """One row per night from ``start`` to ``end`` (default the stay's own dates)."""
    start = F.col("start_date") if start is None else start
    end = F.col("end_date") if end is None else end
    return (segments.where(start <= end)
            .withColumn(night, F.explode(F.sequence(start, end))))


NIGHT_COLUMNS = ["hotel_id", "reservation_id", "stay_night", "status", "arrival_date",
                 "departure_date", "start_date", "end_date", "room_type_id", "room_type_name",
                 "number_of_adults", "number_of_children", "revenue_gross_amount",
                 "revenue_net_amount", "fnb_gross_amount", "fnb_net_amount", "reservation_hash",
                 "is_inventory_mismatched", "is_cancelled"]


def is_cancelled() -> F.Column:
    return F.lower(F.col("status")) == "cancelled"


def kept_segments(imports: DataFrame, stays: DataFrame, inventory_keys: DataFrame,
                  inventory_line_counts: DataFrame | None = None) -> DataFrame:
    """Current, non-overlapping segments with both flags, not yet expanded.

    With ``inventory_line_counts`` (hotel, room type, lines) every night is
    paired with each matching inventory line, as the all-snapshot lookup does, so a
    key listed twice doubles its nights and drops the reservation.
    """
    segments = current_segments(current_versions(imports), stays)
    if inventory_line_counts is None:
        flagged = flag_overlaps(segments)
        flagged = flag_mismatch(flagged, inventory_keys)
    else:
        counts = inventory_line_counts.select("hotel_id", "room_type_id", "lines")
        segments = segments.join(counts, ["hotel_id", "room_type_id"], "left")
        flagged = flag_overlaps(segments, extra_overlap=F.coalesce(F.col("lines") > 1, F.lit(False)))
        flagged = (flagged.withColumn("is_inventory_mismatched", F.col("lines").isNull())
                   .drop("lines"))
    return (flagged.where(~F.col("is_overlapping")).drop("is_overlapping")
            .withColumn("is_cancelled", is_cancelled()))


def reservation_nights(imports: DataFrame, stays: DataFrame, inventory_keys: DataFrame,
                       inventory_line_counts: DataFrame | None = None) -> DataFrame:
    """Nightly facts of current, non-overlapping reservations with both flags."""
    kept = kept_segments(imports, stays, inventory_keys, inventory_line_counts)
    return expand(kept).select(*NIGHT_COLUMNS)


def overlap_nights(imports: DataFrame, stays: DataFrame) -> DataFrame:
    """Per overlapping current reservation: the number of doubled nights and the first one.

    This report needs the doubled nights themselves, so it counts per night over
    the expanded stays (cancelled and mismatched rows included).
    """
    nights = expand(current_segments(current_versions(imports), stays))
    doubled = (nights.groupBy(*RES_KEY, "stay_night").count().where(F.col("count") > 1))
    return (doubled.groupBy(*RES_KEY)
            .agg(F.count("*").alias("overlap_nights"),
                 F.min("stay_night").alias("first_overlap_night")))
