"""Stored tables laid out by hotel, so that reading one hotel opens few files.

Rows are sorted by hotel and reservation over all files, so a file holds a range of hotels
and a large hotel fills several files.  The lowest and highest hotel of every file are kept
beside the data; a reader that wants some hotels opens only the files whose range holds one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomledger.sources.snapshots import Snapshots

RANGES = "table_name string, path string, lowest int, highest int, rows bigint"


class HotelLayout:
    """Tables with a column ``hotel_id`` at ``path``, each sorted into files by hotel."""

    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, StructType]):
        self.names = list(schemas)
        self.tables = Snapshots(spark, path, schemas | {"ranges": StructType.fromDDL(RANGES)})

    def write(self, tables: dict[str, DataFrame], rows_per_file: int = 2_000_000, least_files: int = 16) -> None:
        """Write the tables anew and read them from then on; a stop midway leaves the old ones.

        Rows stay as they are, repeats included.
        """
        folders, ranges = {}, []
        for name, rows in tables.items():
            files = max(least_files, -(-rows.count() // rows_per_file))
            placed = rows.repartitionByRange(files, "hotel_id", "reservation_id").sortWithinPartitions("hotel_id")
            folders[name] = [self.tables.write(name, placed)]
            written = self.tables.read_folders(name, folders[name]).select("hotel_id", "_metadata.file_path")
            ranges.append(written.groupBy(F.lit(name).alias("table_name"), F.col("file_path").alias("path")).agg(
                F.min("hotel_id").alias("lowest"), F.max("hotel_id").alias("highest"), F.count("*").alias("rows")))
        # A table that isn't written now keeps the ranges of its files.
        old = self.tables.read("ranges").where(~F.col("table_name").isin(list(tables)))
        for part in ranges:
            old = old.unionByName(part)
        folders["ranges"] = [self.tables.write("ranges", old.coalesce(1))]
        self.tables.publish(folders)

    def read(self, name: str, hotel_ids: list[int] | None = None) -> DataFrame:
        """A table, or its rows of some hotels from the files that can hold them."""
        if hotel_ids is None:
            return self.tables.read(name)
        wanted = F.lit(False)
        for hotel in hotel_ids:
            wanted |= F.lit(hotel).between(F.col("lowest"), F.col("highest"))
        ranges = self.tables.read("ranges").where((F.col("table_name") == name) & wanted)
        files = [row.path for row in ranges.select("path").collect()]
        return self.tables.read_folders(name, files).where(F.col("hotel_id").isin(hotel_ids))

    def files_by_hotel(self, name: str) -> DataFrame:
        """(table_name, hotel_id, rows, files, files_opened) of every hotel in a table."""
        ranges = self.tables.read("ranges").where(F.col("table_name") == name)
        hotels = self.tables.read(name).groupBy("hotel_id").agg(F.count("*").alias("rows"))
        opened = (hotels.join(ranges.select("lowest", "highest"), F.col("hotel_id").between(
            F.col("lowest"), F.col("highest"))).groupBy("hotel_id").agg(F.count("*").alias("files_opened")))
        return hotels.join(opened, "hotel_id").select(
            F.lit(name).alias("table_name"), "hotel_id", "rows", ranges.agg(F.count("*")).scalar().alias("files"),
            "files_opened")
