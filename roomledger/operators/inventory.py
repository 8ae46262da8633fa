"""Room inventory: pickup gate, all-or-nothing file validation, snapshots.

Inventory deliveries are full snapshots of every hotel's room types.  A pickup
(one run of the collector) may find several files; their order is unknown, so a
pickup with more than one file is refused as a whole.  A file is accepted only
if every line is valid.  Accepted snapshots are applied in pickup order and the
last one is the active inventory; history is kept.

The inventory grows with the number of hotels, not with deliveries, so the
derived key sets are small, and Spark broadcasts them where their size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions.text import is_blank, strip, whole_number_to_int

FILE_KEY = ["source_filename", "pickup_at"]


def inventory_lines(rows: DataFrame) -> DataFrame:
    """Data lines of every inventory file, values kept as delivered text.

    Rows equal in (file, pickup, line) are copies of one line and count once
    (they are equal in every column, so a plain ``distinct`` collapses them);
    repeated content on different lines stays separate.  Extra columns such as
    room labels are dropped.  Lines are clustered by pickup first, so the
    de-duplication, the per-file checks and the per-pickup gate share one
    shuffle (a pickup holds a few snapshot files of bounded size).
    """
    return (rows.select("source_filename", "pickup_at", "line_no", "hotel_id", "room_type_id", "quantity")
            .repartition("pickup_at").distinct())


def line_is_valid() -> F.Column:
    """Line rule: integer hotel id, non-blank room type, whole quantity >= 0."""
    hotel = whole_number_to_int(F.col("hotel_id"))
    quantity = F.when(F.col("quantity").rlike(r"^ *[+-]?[0-9]+ *$"),
                      F.trim(F.col("quantity")).try_cast("int"))
    return (~is_blank(F.col("hotel_id")) & hotel.isNotNull()
            & ~is_blank(F.col("room_type_id"))
            & quantity.isNotNull() & (quantity >= 0))


def file_summary(lines: DataFrame) -> DataFrame:
    """One row per inventory file and pickup: gate, line checks, outcome and active flag.

    ``passes_gate``: the pickup holds exactly one file.  ``is_valid``: every line
    valid and at least one line.  ``outcome`` is ``loaded`` or ``refused`` (reason
    ``multiple_files`` first, then ``invalid_rows``).  ``is_active`` marks the
    loaded file with the newest pickup.  The windows run over this per-file
    summary, whose size is the number of delivered files.
    """
    checked = lines.withColumn("_ok", F.coalesce(line_is_valid(), F.lit(False)))
    per_file = (checked.groupBy(*FILE_KEY)
                .agg(F.count("*").alias("lines"),
                     F.count_if(~F.col("_ok")).alias("bad_lines"),
                     F.min(F.when(~F.col("_ok"), F.col("line_no"))).alias("first_bad_line")))
    gate = per_file.withColumn("files_in_pickup", F.count("*").over(Window.partitionBy("pickup_at")))
    reason = (F.when(F.col("files_in_pickup") != 1, F.lit("multiple_files"))
              .when((F.col("bad_lines") > 0) | (F.col("lines") == 0), F.lit("invalid_rows")))
    flagged = (gate.withColumn("passes_gate", F.col("files_in_pickup") == 1)
               .withColumn("is_valid", (F.col("bad_lines") == 0) & (F.col("lines") > 0))
               .withColumn("reason", reason)
               .withColumn("outcome", F.when(reason.isNull(), F.lit("loaded")).otherwise(F.lit("refused"))))
    newest = F.max(F.when(F.col("outcome") == "loaded", F.col("pickup_at"))).over(Window.partitionBy())
    return flagged.withColumn("is_active", (F.col("outcome") == "loaded") & (F.col("pickup_at") == newest))


def pickup_gate(lines: DataFrame) -> DataFrame:
    """One row per file and pickup; a pickup passes only if it holds one file."""
    return file_summary(lines).select("pickup_at", "source_filename", "files_in_pickup", "passes_gate")


def validate_files(lines: DataFrame) -> DataFrame:
    """All-or-nothing check of each file: counts, bad lines, first bad line."""
    return file_summary(lines).select(*FILE_KEY, "lines", "bad_lines", "is_valid", "first_bad_line")


def file_outcomes(lines: DataFrame) -> DataFrame:
    """Gate and rules per file: outcome ``loaded`` or ``refused`` with a reason."""
    return file_summary(lines).select(*FILE_KEY, "files_in_pickup", "passes_gate", "lines", "bad_lines",
                                      "is_valid", "outcome", "reason")


def typed_lines(lines: DataFrame, summary: DataFrame) -> DataFrame:
    """Typed lines of loaded files with the summary's active flag."""
    loaded = summary.where(F.col("outcome") == "loaded").select(*FILE_KEY, "is_active")
    return (lines.join(loaded, FILE_KEY)
            .select("source_filename", "pickup_at", "line_no",
                    strip(F.col("hotel_id")).try_cast("int").alias("hotel_id"),
                    "room_type_id",
                    F.trim(F.col("quantity")).try_cast("int").alias("quantity"),
                    "is_active"))


def typed_rows(lines: DataFrame) -> DataFrame:
    """Typed lines of accepted files, with ``is_active`` on the newest accepted file."""
    return typed_lines(lines, file_summary(lines))


def mark_active(inventory: DataFrame) -> DataFrame:
    """Flag the lines of the snapshot with the greatest pickup time as active.

    The newest pickup is a single scalar, computed as a scalar subquery over the
    (small) inventory and compared on every row.
    """
    newest = inventory.agg(F.max("pickup_at")).scalar()
    return inventory.withColumn("is_active", F.coalesce(F.col("pickup_at") == newest, F.lit(False)))


def active_lines(typed: DataFrame) -> DataFrame:
    """Lines of the active snapshot."""
    return typed.where(F.col("is_active"))


def snapshot_keys(active: DataFrame) -> DataFrame:
    """Distinct (hotel, room type) keys of the active snapshot with line counts and quantities."""
    return (active.groupBy("hotel_id", "room_type_id")
            .agg(F.count("*").alias("quantity_rows"),
                 F.sum("quantity").cast("bigint").alias("total_quantity"),
                 F.max("source_filename").alias("snapshot_file")))


def room_capacity(active: DataFrame) -> DataFrame:
    """Capacity of the default KPI: lines carrying a quantity, over all hotels.

    One row: ``room_count`` (lines with a quantity) and ``total_quantity``;
    both 0 when no file was accepted.
    """
    return active.agg(F.count("quantity").alias("room_count"),
                      F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"))


def hotel_quantities(active: DataFrame) -> DataFrame:
    """Per-hotel sum of active room quantities; null where the sum is 0."""
    return (active.groupBy("hotel_id")
            .agg(F.sum("quantity").cast("bigint").alias("rooms"))
            .select("hotel_id", F.when(F.col("rooms") > 0, F.col("rooms")).alias("rooms")))


def history_validity(typed: DataFrame) -> DataFrame:
    """Validity intervals of every hotel room type across accepted snapshots.

    A run is a maximal sequence of consecutive snapshots in which the key appears
    with the same total quantity.  ``valid_to`` is the pickup time of the next
    accepted snapshot after the run (null when the run reaches the newest one).
    """
    snapshots = typed.select("pickup_at").distinct()
    order = Window.orderBy("pickup_at")
    snapshots = (snapshots.withColumn("snap_no", F.row_number().over(order))
                 .withColumn("next_pickup", F.lead("pickup_at").over(order)))
    per_key = (typed.groupBy("hotel_id", "room_type_id", "pickup_at")
               .agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
               .join(snapshots, "pickup_at"))
    key_order = Window.partitionBy("hotel_id", "room_type_id").orderBy("snap_no")
    starts = (per_key
              .withColumn("_prev_no", F.lag("snap_no").over(key_order))
              .withColumn("_prev_qty", F.lag("total_quantity").over(key_order))
              .withColumn("_new_run", F.col("_prev_no").isNull()
                          | (F.col("_prev_no") != F.col("snap_no") - 1)
                          | (F.col("_prev_qty") != F.col("total_quantity")))
              .withColumn("_run", F.sum(F.col("_new_run").cast("int")).over(
                  key_order.rowsBetween(Window.unboundedPreceding, 0))))
    return (starts.groupBy("hotel_id", "room_type_id", "_run")
            .agg(F.min_by("pickup_at", "snap_no").alias("valid_from"),
                 F.max_by("next_pickup", "snap_no").alias("valid_to"),
                 F.first("total_quantity").alias("total_quantity"))
            .select("hotel_id", "room_type_id", "valid_from", "valid_to", "total_quantity"))
