"""Reservation JSON deliveries: files to one row per record.

A delivery file is one JSON object ``{"data": [reservation, ...]}``.  The
envelope is split first with a string-typed schema, so each record keeps its own
JSON text: a record with duplicate keys or a bare ``NaN`` only spoils itself,
not the whole file.  Records are then parsed into variants by the validation
step.

A file is the unit of parallelism for the envelope parse (it cannot be split).  One
task may read all of them, as a table of files is often a single Parquet row group, so
the files are dealt out before they are unwrapped.  Their records are redistributed by a
hash of their identity right after; validation then runs on all executors even when one
file is large.
Their number of partitions is fixed: few bytes take long to validate, and adaptive
execution, which goes by bytes, would merge them into a few long tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger import schemas

FILE_KEY = ["file_name", "modified_at"]
_CORRUPT = "_corrupt_record"
_ENVELOPE = "struct<data: array<string>, _corrupt_record: string>"
_ANY_OBJECT = "struct<data: string, _corrupt_record: string>"


def read_reservation_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``*.json`` file of ``folder`` as one row (name, modification time, size, body)."""
    raw = (spark.read.option("pathGlobFilter", "*.json")
           .text(folder, wholetext=True).select("value", "_metadata"))
    return raw.select(F.col("_metadata.file_name").alias("file_name"),
                      F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
                      F.col("_metadata.file_size").alias("file_size"),
                      F.col("value").alias("body"))


def envelopes(files: DataFrame) -> DataFrame:
    """Per file: the record texts of its ``data`` list, or why there are none.

    ``failure`` is ``unreadable`` when the body is not JSON, ``no_data`` when it
    is JSON but not an object with a ``data`` array, else null.  The body is parsed
    once: what a generator yields isn't computed again for each column that reads it.
    """
    options = {"columnNameOfCorruptRecord": _CORRUPT}
    parsed = files.select(*FILE_KEY, "file_size", "body",
                          F.explode(F.array(F.from_json("body", _ENVELOPE, options))).alias("_env"))
    broken = F.col("_env").isNull() | F.col(f"_env.{_CORRUPT}").isNotNull()
    unreadable = (F.col("body").isNull()
                  | ~F.ltrim(F.col("body")).startswith("{")
                  | F.from_json("body", _ANY_OBJECT, options).getField(_CORRUPT).isNotNull())
    failure = (F.when(broken, F.when(unreadable, F.lit("unreadable")).otherwise(F.lit("no_data")))
               .when(F.col("_env.data").isNull(), F.lit("no_data")))
    return (parsed.withColumn("failure", failure)
            .select(*FILE_KEY, "file_size", "failure", F.when(F.col("failure").isNull(), F.col("_env.data")).alias("items")))


def records(files: DataFrame, spread: bool = True) -> DataFrame:
    """One row per element of each readable file's ``data`` list.

    ``source_pos`` is the 0-based position, ``is_null`` marks a JSON ``null``
    element and ``record_json`` keeps the element's JSON text.
    """
    if spread:
        partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        files = files.repartition(partitions, *FILE_KEY)
    rows = (envelopes(files).where(F.col("failure").isNull())
            .select(*FILE_KEY, F.posexplode("items").alias("source_pos", "record_json"))
            .select(*FILE_KEY, F.col("source_pos").cast("bigint").alias("source_pos"),
                    F.col("record_json").isNull().alias("is_null"), "record_json"))
    if spread:
        rows = rows.repartition(partitions, *FILE_KEY, "source_pos")
    return rows


def empty_files(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.RESERVATION_FILES)
