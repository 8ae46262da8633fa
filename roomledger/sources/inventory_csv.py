"""Inventory CSV files: data lines by header name, values kept as text.

Files are small snapshots (one line per hotel room type), read whole so that
line numbers are exact: each file is split into lines, the header gives the
column positions, and fields are parsed quote-aware with ``from_csv``.  A quoted
field may hold line breaks; its line then counts as one.  Blank lines are skipped; a short line leaves its missing fields null; extra columns
are dropped.  The result has the shape of the ``inventory_rows`` table, with
the file's modification time standing for the pickup time unless one is given.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WANTED = ["hotel_id", "room_type_id", "quantity"]
# A line with its quoted fields, up to the line break outside quotes.
LINE = r'((?:[^"\n]++|"[^"]*+")*+)(?:\n|$)'


def read_inventory_csv(spark: SparkSession, folder: str, sep: str = ",", line_sep: str = "\n",
                       pickup_at: dt.datetime | None = None, glob: str = "*.csv") -> DataFrame:
    """Data lines of every CSV file in ``folder`` with file name, pickup time and line number."""
    files = (spark.read.option("pathGlobFilter", glob).text(folder, wholetext=True)
             .select("value", F.col("_metadata.file_name").alias("source_filename"),
                     F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("_mtime")))
    text = F.replace(F.replace("value", F.lit(line_sep), F.lit("\n")), F.lit("\r\n"), F.lit("\n"))
    lines = files.select(
        "source_filename",
        (F.lit(pickup_at).cast("timestamp_ntz") if pickup_at else F.col("_mtime")).alias("pickup_at"),
        F.posexplode(F.regexp_extract_all(text, F.lit(LINE), F.lit(1))).alias("pos", "line"))
    lines = lines.where(F.trim(F.col("line")) != "")
    width = lines.where(F.col("pos") == 0).agg(F.max(F.size(F.split("line", re.escape(sep))))).first()[0] or 1
    schema = ", ".join(f"c{i} string" for i in range(width))
    parsed = lines.withColumn("cells", F.from_csv(F.col("line"), schema, {"sep": sep, "multiLine": "true"}))
    cells = F.array(*[F.col("cells")[f"c{i}"] for i in range(width)])
    headers = (parsed.where(F.col("pos") == 0)
               .select("source_filename", "pickup_at", cells.alias("header")))
    data = parsed.where(F.col("pos") > 0).select("source_filename", "pickup_at",
                                                 (F.col("pos") + 1).cast("int").alias("line_no"),
                                                 cells.alias("values"))
    joined = data.join(headers, ["source_filename", "pickup_at"])
    return joined.select(
        "source_filename", "pickup_at", "line_no",
        *[_by_name(name).alias(name) for name in WANTED])


def _by_name(name: str) -> F.Column:
    """The value under header ``name``; null when the header lacks it or the line is short."""
    at = F.array_position("header", name).cast("int")
    return F.when(at > 0, F.element_at("values", at))
