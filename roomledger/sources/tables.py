"""Access to the stored tables and raw delivery tables in one folder.

A folder holds one Parquet dataset per table (``<name>.parquet``).  Tables are
read lazily with their declared schema so that Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roomledger import schemas
from roomledger.session import read_few_rows_at_once


class HotelTables:
    """Lazy handles on the hotel tables below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _read(self, name: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}.parquet")

    @cached_property
    def inventory_rows(self) -> DataFrame:
        return self._read("inventory_rows", schemas.INVENTORY_ROWS)

    @cached_property
    def reservation_files(self) -> DataFrame:
        read_few_rows_at_once(self.spark)
        return self._read("reservation_files", schemas.RESERVATION_FILES)

    @cached_property
    def reservation_imports(self) -> DataFrame:
        return self._read("reservation_imports", schemas.RESERVATION_IMPORTS)

    @cached_property
    def reservation_stay_dates(self) -> DataFrame:
        return self._read("reservation_stay_dates", schemas.RESERVATION_STAY_DATES)

    @cached_property
    def rejected_imports(self) -> DataFrame:
        return self._read("rejected_imports", schemas.REJECTED_IMPORTS)

    @cached_property
    def kpi_requests(self) -> DataFrame:
        return self._read("kpi_requests", schemas.KPI_REQUESTS)
