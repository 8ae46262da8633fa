"""Ingest runs: deliveries in, stored tables and a ledger out.

One run (:func:`ingest_batch`) takes the inventory rows and reservation files
waiting for it:

1. inventory pickups are gated (one file per pickup) and checked line by line;
   accepted snapshots join the stored inventory, where the newest pickup becomes the active one;
2. reservation files are unwrapped and every record validated once (the
   validated batch is staged, because headers, stays, rejects and the ledger all
   read it);
3. rejects go to the quarantine with their reasons, once per delivery;
4. only versions and stays whose content hash is not stored yet are appended,
   one copy each (the last copy in the earliest file);
5. the ledger -- one row per input file with its outcome and counts -- is
   written last and commits the batch (see :mod:`roomledger.sources.store`).

Rows appended by a run get ``ingested_at`` = run time plus the file's rank in
the run (seconds) plus the record position (microseconds), so ingest order inside
a run breaks ties on ``updated_at`` the way a sequential loader would.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions.text import strip
from roomledger.operators import inventory as inv
from roomledger.operators import validation as val
from roomledger.operators import versions
from roomledger.sources import reservation_json as rj
from roomledger.sources.staging import stage
from roomledger.sources.store import Store, new_attempt

LEDGER_COLUMNS = ["source_filename", "modified_at", "kind", "outcome", "accepted", "rejected",
                  "new_versions", "new_stays"]
FILE_ID = ["source_filename", "modified_at"]


def _order_stamp(rows: DataFrame, ingest_time: dt.datetime) -> DataFrame:
    """``ingested_at`` from run time, file rank and position."""
    return rows.withColumn("ingested_at", F.lit(ingest_time).cast("timestamp_ntz")
                           + F.make_dt_interval(secs=(F.col("file_rank") + F.col("source_pos") / 1e6)
                                                .cast("decimal(18,6)"))).drop("file_rank")


def inventory_part(store: Store, inventory_rows: DataFrame, batch_id: int, attempt: str,
                   ingest_time: dt.datetime) -> DataFrame:
    """Add accepted snapshots to the stored inventory, the newest one active; return their ledger rows."""
    lines = inv.inventory_lines(inventory_rows)
    outcomes = inv.file_outcomes(lines)
    accepted = outcomes.where(F.col("outcome") == "loaded").select(*inv.FILE_KEY)
    typed = (lines.join(accepted, inv.FILE_KEY, "left_semi")
             .select("source_filename", "pickup_at", "line_no",
                     strip(F.col("hotel_id")).try_cast("int").alias("hotel_id"),
                     "room_type_id", F.trim("quantity").try_cast("int").alias("quantity"),
                     F.lit(ingest_time).cast("timestamp_ntz").alias("ingested_at")))
    store.append("inventory", inv.mark_active(store.read("inventory").unionByName(typed, allowMissingColumns=True)),
                 batch_id, attempt)
    return outcomes.select(
        "source_filename", F.col("pickup_at").alias("modified_at"), F.lit("inventory").alias("kind"),
        "outcome", "reason",
        F.when(F.col("outcome") == "loaded", F.col("lines")).otherwise(F.lit(0)).cast("bigint").alias("accepted"),
        F.lit(0).cast("bigint").alias("rejected"), F.lit(0).cast("bigint").alias("new_versions"),
        F.lit(0).cast("bigint").alias("new_stays"))


def validated_batch(files: DataFrame, rules: Sequence[val.OwnRule] = ()) -> DataFrame:
    """Validated records of the waiting files, computed once and staged; ``rules`` are the caller's own.

    ``file_rank`` is the place of a record's file by modification time and name.
    """
    ranked = files.select("file_name", "modified_at").distinct().withColumn(
        "file_rank", F.dense_rank().over(Window.orderBy("modified_at", "file_name")))
    validated = val.for_staging(val.validate(rj.records(files), rules))
    return val.from_staging(stage(validated.join(ranked, ["file_name", "modified_at"], "left"), "validated"))


def reservation_part(store: Store, files: DataFrame, batch_id: int, attempt: str,
                     ingest_time: dt.datetime, stored_imports: DataFrame,
                     stored_stays: DataFrame, validated: DataFrame) -> DataFrame:
    """Quarantine rejects, append new versions and stays; return the files' ledger rows."""
    rejects = val.rejects(validated).withColumnRenamed("file_name", "source_filename")
    rejects = _order_stamp(rejects, ingest_time)
    store.append("rejected_imports", rejects, batch_id, attempt)

    headers = val.headers(validated)
    fresh_versions = versions.new_versions(headers, stored_imports)
    store.append("reservation_imports", _order_stamp(fresh_versions, ingest_time), batch_id, attempt)

    stays = val.stay_rows(validated)
    fresh_stays = versions.new_stays(stays, stored_stays)
    store.append("reservation_stay_dates", _order_stamp(fresh_stays, ingest_time), batch_id, attempt)

    return _reservation_ledger(files, validated,
                               store.read_attempt("reservation_imports", batch_id, attempt),
                               store.read_attempt("reservation_stay_dates", batch_id, attempt))


def file_failures(files: DataFrame, validated: DataFrame) -> DataFrame:
    """Per input file: why it yields no records (``unreadable``, ``no_data``) or null.

    Only files without any record are parsed again, and those are the empty or
    broken ones, so the large envelopes are parsed once.
    """
    with_records = validated.select("file_name", "modified_at").distinct()
    loaded = with_records.withColumn("failure", F.lit(None).cast("string"))
    rest = files.join(with_records, ["file_name", "modified_at"], "left_anti")
    return loaded.unionByName(rj.envelopes(rest).select("file_name", "modified_at", "failure"))


def _reservation_ledger(files, validated, appended_imports, appended_stays):
    envelopes = file_failures(files, validated).withColumnRenamed("file_name", "source_filename")
    per_file = (validated.groupBy(F.col("file_name").alias("source_filename"), "modified_at")
                .agg(F.count_if(F.col("header_ok")).alias("accepted"),
                     (F.count_if(~F.col("header_ok"))
                      + F.count_if(F.col("route") == "accepted_partial")).alias("rejected")))
    new_v = appended_imports.groupBy(*FILE_ID).agg(F.count("*").alias("new_versions"))
    new_s = appended_stays.groupBy(*FILE_ID).agg(F.count("*").alias("new_stays"))
    # One row for each file, grouped by file already: merging them takes no broadcast.
    for counts in (per_file, new_v, new_s):
        envelopes = envelopes.join(counts.hint("merge"), FILE_ID, "left")
    return (envelopes
            .select(*FILE_ID, F.lit("reservations").alias("kind"),
                    F.when(F.col("failure").isNotNull(), F.lit("failed")).otherwise(F.lit("loaded")).alias("outcome"),
                    F.when(F.col("failure") == "unreadable", F.lit("unreadable"))
                    .when(F.col("failure") == "no_data", F.lit("no_data")).alias("reason"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("accepted", "rejected", "new_versions", "new_stays")]))


def _not_in_ledger(store: Store, rows: DataFrame, name: str, time: str) -> DataFrame:
    """Deliveries whose (file name, time) has no ledger row yet.

    Files are dealt out by name and time anyway, so looking them up there takes no broadcast.
    """
    done = store.read("ledger", with_history=False).select(
        F.col("source_filename").alias("_name"), F.col("modified_at").alias("_time"))
    return rows.join(done.hint("shuffle_hash"), (F.col(name) == F.col("_name")) & (F.col(time) == F.col("_time")), "left_anti")


def ingest_batch(store: Store, inventory_rows: DataFrame | None, files: DataFrame | None,
                 ingest_time: dt.datetime, stop_before_ledger: bool = False,
                 only_new_files: bool = False, rules: Sequence[val.OwnRule] = (),
                 validated: DataFrame | None = None) -> DataFrame:
    """One ingest run over the waiting deliveries; returns this run's ledger rows.

    ``stop_before_ledger`` writes all data but not the ledger, as a run that dies
    at that point would (used to show that a retry reaches the same state).
    ``only_new_files`` leaves out files that the ledger has already, by name and
    modification time, so a micro-batch that is delivered again changes nothing.
    ``rules`` are validation rules of the caller's own; ``validated`` is the
    :func:`validated_batch` of ``files`` where it was computed already.
    """
    if only_new_files:
        if inventory_rows is not None:
            inventory_rows = _not_in_ledger(store, inventory_rows, "source_filename", "pickup_at")
        if files is not None:
            files = _not_in_ledger(store, files, "file_name", "modified_at")
    batch_id, attempt = store.next_batch(), new_attempt()
    parts = []
    if inventory_rows is not None:
        parts.append(inventory_part(store, inventory_rows, batch_id, attempt, ingest_time))
    if files is not None:
        parts.append(reservation_part(store, files, batch_id, attempt, ingest_time,
                                      store.read("reservation_imports"),
                                      store.read("reservation_stay_dates"),
                                      validated_batch(files, rules) if validated is None else validated))
    ledger = parts[0]
    for part in parts[1:]:
        ledger = ledger.unionByName(part)
    ledger = ledger.withColumn("ingested_at", F.lit(ingest_time).cast("timestamp_ntz"))
    if stop_before_ledger:
        return ledger.limit(0)
    store.append("ledger", ledger, batch_id, attempt)
    return store.read_attempt("ledger", batch_id, attempt)


def history_store(spark, root: str, tables) -> Store:
    """A store at ``root`` on top of the history held in ``tables`` (HotelTables)."""
    return Store(spark, root, base={
        "reservation_imports": tables.reservation_imports,
        "reservation_stay_dates": tables.reservation_stay_dates,
        "rejected_imports": tables.rejected_imports,
    })


def replay_summary(inventory_rows: DataFrame, files: DataFrame, stored_imports: DataFrame,
                   stored_stays: DataFrame) -> DataFrame:
    """Backfill summary: every delivery time ingested in order, as one set computation.

    Deliveries are the distinct file modification times and inventory pickup
    times.  Record validation does not depend on earlier state, and a version
    (or stay) is new exactly in the first delivery that holds it when it is not
    in the history, so the per-delivery counts come from per-hash minima instead
    of a driver loop of ingest runs.  The active inventory after each delivery
    is the newest accepted pickup at or before it (a running last value over the
    delivery timeline, one row per delivery).
    """
    lines = inv.inventory_lines(inventory_rows)
    outcomes = inv.file_outcomes(lines)
    inventory_files = outcomes.select(
        F.col("pickup_at").alias("delivered_at"), F.lit(1).alias("files"),
        F.when(F.col("outcome") == "loaded", F.col("lines")).otherwise(F.lit(0)).cast("bigint").alias("accepted"),
        F.lit(0).cast("bigint").alias("rejected"))
    validated = validated_batch(files)
    per_file = (files.select("file_name", "modified_at").distinct()
                .join(validated.groupBy("file_name", "modified_at").agg(
                    F.count_if(F.col("header_ok")).alias("accepted"),
                    (F.count_if(~F.col("header_ok")) + F.count_if(F.col("route") == "accepted_partial"))
                    .alias("rejected")), ["file_name", "modified_at"], "left")
                .select(F.col("modified_at").alias("delivered_at"), F.lit(1).alias("files"),
                        F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
                        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected")))
    activity = (inventory_files.unionByName(per_file).groupBy("delivered_at")
                .agg(F.sum("files").cast("bigint").alias("files"), F.sum("accepted").cast("bigint").alias("accepted"),
                     F.sum("rejected").cast("bigint").alias("rejected")))

    headers = val.headers(validated)
    first_v = (versions.unseen(headers, stored_imports, ["reservation_hash"])
               .groupBy("reservation_hash").agg(F.min("modified_at").alias("delivered_at"))
               .groupBy("delivered_at").agg(F.count("*").alias("new_versions")))
    stays = val.stay_rows(validated)
    first_s = (versions.unseen(stays, stored_stays, ["reservation_hash", "stay_date_hash"])
               .groupBy("reservation_hash", "stay_date_hash").agg(F.min("modified_at").alias("delivered_at"))
               .groupBy("delivered_at").agg(F.count("*").alias("new_stays")))

    accepted_inventory = outcomes.where(F.col("outcome") == "loaded").select(
        F.col("pickup_at").alias("delivered_at"), F.col("source_filename").alias("_file"))
    timeline = (activity.select("delivered_at", F.lit(1).alias("_order"), F.lit(None).cast("string").alias("_file"))
                .unionByName(accepted_inventory.withColumn("_order", F.lit(0))))
    running = Window.orderBy("delivered_at", "_order").rowsBetween(Window.unboundedPreceding, 0)
    active = (timeline.withColumn("active_inventory_file", F.last("_file", ignorenulls=True).over(running))
              .where(F.col("_order") == 1).select("delivered_at", "active_inventory_file"))
    return (activity.join(first_v, "delivered_at", "left").join(first_s, "delivered_at", "left")
            .join(active, "delivered_at", "left")
            .select("delivered_at", "files", "accepted", "rejected",
                    F.coalesce("new_versions", F.lit(0)).cast("bigint").alias("new_versions"),
                    F.coalesce("new_stays", F.lit(0)).cast("bigint").alias("new_stays"),
                    "active_inventory_file"))
