"""Ingest jobs: run-once ingest, replays, restart after a stop.

Each function takes ``(spark, tables_dir)``: the folder's ``inventory_rows`` and
``reservation_files`` are the waiting deliveries, and its
``reservation_imports``, ``reservation_stay_dates`` and ``rejected_imports`` the
history stored by earlier loads.  New rows are written to a fresh store folder
below the session's shared folder (``spark.checkpoint.dir``, else the SQL
warehouse folder); the history is read, never modified.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.operators.validation import RECORD_KEY, OwnRule, failed_rules
from roomledger.plans import ingest
from roomledger.plans.ingest import LEDGER_COLUMNS
from roomledger.session import output_folder
from roomledger.sources.store import LINEAGE
from roomledger.sources.tables import HotelTables

# Default run time of the ingest jobs: after every delivery in the tables.
INGEST_TIME = dt.datetime(2027, 1, 10, 6, 0, 0)


def store_root(spark: SparkSession, purpose: str) -> str:
    """A new folder for one job's stored tables (see :func:`roomledger.session.output_folder`)."""
    return output_folder(spark, purpose)


def _store(spark, tables_dir, purpose):
    tables = HotelTables(spark, tables_dir)
    return tables, ingest.history_store(spark, store_root(spark, purpose), tables)


def ingest_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-once ingest of every waiting delivery; one ledger row per file."""
    tables, store = _store(spark, tables_dir, "ingest")
    ledger = ingest.ingest_batch(store, tables.inventory_rows, tables.reservation_files, INGEST_TIME)
    return ledger.select(*LEDGER_COLUMNS)


def file_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome, reason and record counts of every input file."""
    tables, store = _store(spark, tables_dir, "ledger")
    ledger = ingest.ingest_batch(store, tables.inventory_rows, tables.reservation_files, INGEST_TIME)
    return ledger.select("source_filename", "modified_at", "kind", "outcome", "reason", "accepted", "rejected")


def _stored_by_ingest(spark, tables_dir, table):
    """Rows that an ingest of the waiting reservation files appended to a stored table."""
    tables, store = _store(spark, tables_dir, table)
    ingest.ingest_batch(store, None, tables.reservation_files, INGEST_TIME)
    return store.read(table, with_history=False)


def append_new_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the waiting files; the versions this appended: each once, none that was stored."""
    return _stored_by_ingest(spark, tables_dir, "reservation_imports").select(
        "reservation_hash", "hotel_id", "reservation_id", "status", "updated_at", "source_filename", "modified_at",
        "source_pos")


def append_new_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the waiting files; the stays this appended: each once per version, none that was stored."""
    return _stored_by_ingest(spark, tables_dir, "reservation_stay_dates").select(
        "reservation_hash", "stay_date_hash", "hotel_id", "reservation_id", "start_date", "end_date", "room_type_id",
        "revenue_net_amount")


def quarantine_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the waiting files; the rejects this put into quarantine, with their numbers of errors."""
    return _stored_by_ingest(spark, tables_dir, "rejected_imports").select(
        F.col("source_filename").alias("file_name"), "modified_at", "source_pos", "reject_kind",
        F.col("top_level_errors").alias("error_count"), "stay_error_count")


def long_stay() -> Column:
    return F.datediff("departure_date", "arrival_date") <= 60


def negative_revenue(stay: Column) -> Column:
    delivered = F.try_variant_get(stay["stay"], "$.room_revenue_net_amount", "double")
    return (delivered >= 0) | (F.lower("status") == "cancelled")


HOUSE_RULES = (OwnRule("long_stay", long_stay, "a reservation may last 60 days at most"),
               OwnRule("negative_revenue", negative_revenue, "only cancelled reservations may have negative revenue",
                       for_stays=True))


def ingest_with_own_rules(spark: SparkSession, tables_dir: str, rules: Sequence[OwnRule] = HOUSE_RULES) -> DataFrame:
    """Ingest the waiting files under the caller's rules as well; each record's route and the rules it failed."""
    tables, store = _store(spark, tables_dir, "own-rules")
    validated = ingest.validated_batch(tables.reservation_files, rules)
    ingest.ingest_batch(store, None, tables.reservation_files, INGEST_TIME, validated=validated)
    return validated.select(*RECORD_KEY, "route", F.size("valid_stays").alias("valid_stays"),
                            F.size("invalid_stays").alias("invalid_stays"), failed_rules(rules).alias("failed_rules"))


def ingest_replay_idempotent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, then deliver every reservation file again under a new name."""
    tables, store = _store(spark, tables_dir, "replay")
    ingest.ingest_batch(store, tables.inventory_rows, tables.reservation_files, INGEST_TIME)
    again = tables.reservation_files.withColumn("file_name", F.concat(F.lit("replay_"), "file_name"))
    ledger = ingest.ingest_batch(store, None, again, INGEST_TIME + dt.timedelta(hours=1))
    return ledger.select("source_filename", "modified_at", "outcome", "accepted", "rejected", "new_versions", "new_stays")


def ingest_restart_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run stopped before its ledger, then restarted: row counts and repeats per table."""
    tables, store = _store(spark, tables_dir, "restart")
    ingest.ingest_batch(store, tables.inventory_rows, tables.reservation_files, INGEST_TIME,
                        stop_before_ledger=True)
    ingest.ingest_batch(store, tables.inventory_rows, tables.reservation_files,
                        INGEST_TIME + dt.timedelta(minutes=5))
    return table_repeats(store)


def table_repeats(store) -> DataFrame:
    """Per stored table: rows, and rows repeating another row apart from ingest time and batch."""
    ignore = {"ingested_at", "batch_id", "attempt"}
    parts = []
    for name in ["inventory", "reservation_imports", "reservation_stay_dates", "rejected_imports", "ledger"]:
        df = store.read(name)
        lineage = {column for column, _ in LINEAGE.get(name, []) if column != "source_filename"}
        content = [c for c in df.columns if c not in ignore | lineage]
        copies = df.groupBy(*content).agg(F.count("*").alias("n"))
        parts.append(copies.agg(F.lit(name).alias("table_name"),
                                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
                                F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("repeated_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def replay_deliveries_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery ingested in arrival order: per delivery time, counts and active inventory."""
    tables = HotelTables(spark, tables_dir)
    return ingest.replay_summary(tables.inventory_rows, tables.reservation_files,
                                 tables.reservation_imports, tables.reservation_stay_dates)
