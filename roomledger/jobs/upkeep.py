"""Upkeep jobs: KPIs renewed batch by batch, and stored tables laid out for their readers.

Each function takes ``(spark, tables_dir)`` like the other jobs.  What they write goes to a
fresh folder below the session's shared folder; the given tables are read, never modified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from roomledger import schemas
from roomledger.jobs.ingest import INGEST_TIME, store_root
from roomledger.plans import ingest, reporting, upkeep
from roomledger.sources.layout import HotelLayout
from roomledger.sources.staging import stage
from roomledger.sources.store import Store
from roomledger.sources.tables import HotelTables


def kpi_daily_incremental(spark: SparkSession, tables_dir: str, steps: int = 2) -> DataFrame:
    """Daily KPIs of the history, kept current while the waiting files arrive in ``steps`` parts.

    Only the hotel nights of changed reservations are renewed, and the result equals
    a computation over everything stored, whatever the number of steps.
    """
    tables, root = HotelTables(spark, tables_dir), store_root(spark, "incremental")
    store = ingest.history_store(spark, f"{root}/store", tables)
    inventory = reporting.inventory_views(tables.inventory_rows, staged=True)
    current = upkeep.CurrentBookings(store, f"{root}/current", inventory.active_keys)
    current.start()
    for step, files in enumerate(upkeep.in_order(tables.reservation_files, steps)):
        ingest.ingest_batch(store, None, files, INGEST_TIME + dt.timedelta(days=step))
        current.renew()
    return current.kpis(inventory.active)


def night_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each waiting delivery adds, changes and removes among the booked nights, for downstream systems."""
    tables, root = HotelTables(spark, tables_dir), store_root(spark, "feed")
    store = ingest.history_store(spark, f"{root}/store", tables)
    keys = stage(reporting.inventory_views(tables.inventory_rows).active_keys, "inventory-keys")
    current = upkeep.CurrentBookings(store, f"{root}/current", keys)
    current.start()
    ingest.ingest_batch(store, None, tables.reservation_files, INGEST_TIME)
    feed = current.changes_by_delivery()
    current.renew()
    return feed


def layout_by_hotel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay the stored reservations out by hotel; per table and hotel, the files its report opens."""
    tables = HotelTables(spark, tables_dir)
    layout = HotelLayout(spark, store_root(spark, "by-hotel"), {
        "reservation_imports": schemas.RESERVATION_IMPORTS, "reservation_stay_dates": schemas.RESERVATION_STAY_DATES})
    layout.write({name: getattr(tables, name) for name in layout.names})
    return layout.files_by_hotel(layout.names[0]).unionByName(layout.files_by_hotel(layout.names[1]))


COMPACTED = ["inventory", "reservation_imports", "reservation_stay_dates", "rejected_imports"]


def compact(store: Store) -> DataFrame:
    """Write the stored tables into fewer files; rows and files of each, before and after."""
    counts = [{name: (store.read(name).count(), store.files(name)) for name in COMPACTED}]
    store.compact()
    counts.append({name: (store.read(name).count(), store.files(name)) for name in COMPACTED})
    rows = [(name, counts[0][name][0], counts[1][name][0], counts[0][name][1], counts[1][name][1]) for name in COMPACTED]
    return store.spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_after bigint, files_before bigint, files_after bigint")
