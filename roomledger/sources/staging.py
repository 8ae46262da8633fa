"""Materialising an intermediate result once, for plans that read it several times.

Validated deliveries feed headers, stays, rejects and the ledger; computing the
validation once and reading the result keeps plans small and avoids repeating
the per-record work.  With a shared folder (``spark.checkpoint.dir``, which every
executor and a restarted driver can read) the result is written there once as a
Parquet table and read back, which also cuts the lineage.  Without one the
result is persisted in executor memory and disk; Spark recomputes lost blocks
from lineage if an executor dies.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from roomledger.session import fresh_folder, shared_root


def stage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Compute ``df`` once and return a frame that reads the materialised result."""
    spark = df.sparkSession
    if shared_root(spark, required=False):
        path = fresh_folder(spark, purpose)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    staged = df.persist(StorageLevel.MEMORY_AND_DISK)
    staged.count()
    return staged
