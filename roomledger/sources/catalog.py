"""Writing stored tables and answering SQL over them.

:func:`write_table` appends rows by column name (missing columns become null)
or replaces a table in one step (:mod:`roomledger.sources.snapshots`), and reports
how many rows it wrote, counted from the footers of the written files.

:func:`register_views` names the stored tables and the two derived views --
``view_reservations`` (nightly facts) and ``view_kpi`` (daily KPIs) -- as
temporary views, so analysts can use ``spark.sql``; the views are the same
lazy plans the jobs build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roomledger.sources.snapshots import Snapshots


def _table(spark: SparkSession, path: str, schema: StructType) -> Snapshots:
    return Snapshots(spark, path.rstrip("/"), {"rows": schema})


def write_table(rows: DataFrame, path: str, schema: StructType, mode: str = "append") -> int:
    """Write ``rows`` to the table at ``path`` with ``schema``; return the rows written.

    Columns are matched by name; a column the rows lack is written as null.
    An empty input writes nothing and changes nothing.  Readers see the table as it was
    until all rows are there, also if the job stops midway.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be append or overwrite, not {mode!r}")
    table = _table(rows.sparkSession, path, schema)
    folder = table.write("rows", rows)
    written = table.read_folders("rows", [folder]).count()
    if written:
        kept = table.latest()[2].get("rows", []) if mode == "append" else []
        table.publish({"rows": [*kept, folder]})
    return written


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return _table(spark, path, schema).read("rows")


def register_views(spark: SparkSession, tables) -> list[str]:
    """Temporary views over the stored tables plus ``view_reservations`` and ``view_kpi``."""
    from roomledger.plans import reporting
    reporting.inventory_views(tables.inventory_rows).typed.createOrReplaceTempView("inventory")
    names = ["inventory"]
    for name in ("inventory_rows", "reservation_imports", "reservation_stay_dates", "rejected_imports",
                 "kpi_requests"):
        getattr(tables, name).createOrReplaceTempView(name)
        names.append(name)
    reporting.reservation_nights(tables).createOrReplaceTempView("view_reservations")
    reporting.kpi_daily(tables).select(
        "hotel_id", "night_of_stay", "occupancy_percentage", "total_net_revenue", "adr").createOrReplaceTempView("view_kpi")
    return names + ["view_reservations", "view_kpi"]
