"""Tables that are replaced as a whole, or in part, in one step.

Layout below ``path`` (a shared folder)::

    data/<table>/<id>/part-*.parquet        rows, written once and never changed
    versions/version=<n>/part-*.parquet     which folders make up each table

Rows are written first and nobody reads them.  A version is one small file, which appears
by one rename, so readers see all tables as before or all as after.  A job that stops midway
leaves the old version readable.  Nothing is deleted: earlier versions stay readable until a
storage lifecycle rule expires them.  One writer at a time is assumed.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass
class Snapshots:
    """Named tables with their schemas; ``upto`` is a number that the writer publishes along with them."""

    spark: SparkSession
    path: str
    schemas: dict[str, StructType]

    def latest(self) -> tuple[int, int, dict[str, list[str]]]:
        """(version, upto, folders of each table); version 0 where nothing was published."""
        try:
            # Lists the version files without opening them.
            listed = (self.spark.read.format("binaryFile").option("recursiveFileLookup", True)
                      .load(f"{self.path}/versions").select("path").agg(F.max("path")).first()[0])
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            listed = None
        if not listed:
            return 0, 0, {}
        version = int(re.findall(r"version=(\d+)", listed)[-1])
        rows = self.spark.read.schema("name string, folders array<string>, upto bigint").parquet(
            f"{self.path}/versions/version={version:012d}").collect()
        return version, max(row.upto for row in rows), {row.name: row.folders for row in rows}

    def read(self, name: str) -> DataFrame:
        return self.read_folders(name, self.latest()[2].get(name, []))

    def read_folders(self, name: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*folders)

    def write(self, name: str, rows: DataFrame) -> str:
        """Write ``rows``, columns matched by name and missing ones null; the folder isn't read until published."""
        folder = f"{self.path}/data/{name}/{uuid.uuid4().hex}"
        columns = [(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                   for f in self.schemas[name].fields]
        rows.select(*columns).write.parquet(folder)
        return folder

    def publish(self, changed: dict[str, list[str]], upto: int = 0) -> int:
        """Make ``changed`` folders the content of their tables; the other tables stay."""
        version, _, folders = self.latest()
        rows = [(name, some, upto) for name, some in (folders | changed).items()]
        (self.spark.createDataFrame(rows, "name string, folders array<string>, upto bigint").coalesce(1)
         .write.mode("append").parquet(f"{self.path}/versions/version={version + 1:012d}"))
        return version + 1
