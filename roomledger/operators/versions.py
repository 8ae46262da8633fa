"""Skip-known appends: only versions and stays not stored yet, each once.

Repeats inside the delivery keep one copy -- the last copy in the earliest file -- chosen
with a top-1 window whose partial group limit runs before the exchange, so a
version repeated a million times does not pile up in one task.  What is left meets the
history's key column, the only one scanned, in a merge join on the same partitions.  It is
never a broadcast: hashes don't compress, so Spark guesses their size far too low, and all
of them would pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unseen(delivery: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``delivery`` whose key is not stored yet."""
    return delivery.join(stored.select(*keys).hint("merge"), keys, "left_anti")


def kept_copy_order(extra: list | None = None) -> list:
    """Which copy of a repeated version is kept: earliest file, last position in it."""
    return [F.col("modified_at").asc(), F.col("source_filename").asc(),
            F.col("source_pos").desc()] + (extra or [])


def keep_one(rows: DataFrame, keys: list[str], order: list) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")


def new_versions(headers: DataFrame, stored_imports: DataFrame) -> DataFrame:
    """Headers whose content hash is not stored yet, one row per hash."""
    return unseen(keep_one(headers, ["reservation_hash"], kept_copy_order()), stored_imports, ["reservation_hash"])


def new_stays(stays: DataFrame, stored_stays: DataFrame) -> DataFrame:
    """Stays whose (version hash, stay hash) pair is not stored yet, one row per pair."""
    pair = ["reservation_hash", "stay_date_hash"]
    return unseen(keep_one(stays, pair, kept_copy_order([F.col("stay_index").asc()])), stored_stays, pair)


def batch_repeats(headers: DataFrame) -> DataFrame:
    """Versions delivered more than once in this delivery, and the copy that is kept."""
    rank_key = F.struct(F.col("modified_at"), F.col("source_filename"), -F.col("source_pos"))
    return (headers.groupBy("reservation_hash")
            .agg(F.first("hotel_id").alias("hotel_id"),
                 F.first("reservation_id").alias("reservation_id"),
                 F.count("*").alias("copies"),
                 F.count_distinct("source_filename", "modified_at").alias("files"),
                 F.min_by(F.struct("source_filename", "source_pos"), rank_key).alias("kept"))
            .where(F.col("copies") > 1)
            .select("reservation_hash", "hotel_id", "reservation_id", "copies", "files",
                    F.col("kept.source_filename").alias("kept_file"),
                    F.col("kept.source_pos").alias("kept_pos")))
