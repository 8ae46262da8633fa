"""Removal of lines that many sites share.

Tasks build a HyperLogLog sketch of the sites of every line, and aggregation merges
them.  Only lines whose estimate lies near the threshold get an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.sources.staging import stage

# Sketches of 2**10 registers: a standard error of 3.3 %; three of them count as near.
REGISTERS_LOG2, NEAR = 10, 0.1


def boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """(line, first_doc) of the lines (line, doc_id, site) found on at least ``min_sites`` sites."""
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(REGISTERS_LOG2))).alias("sites"),
        F.min("doc_id").alias("first_doc"))
    likely = stage(spread.where(F.col("sites") >= min_sites * (1 - NEAR)), "line-sites")
    near = likely.where(F.col("sites") <= min_sites * (1 + NEAR)).select("line")
    exact = (lines.join(near, "line", "left_semi").select("line", "site").distinct()
             .groupBy("line").agg(F.count("site").alias("exact")))
    return (likely.join(exact, "line", "left")
            .where(F.coalesce("exact", "sites") >= min_sites).select("line", "first_doc"))


def remove_boilerplate(docs: DataFrame, min_sites: int = 10, site: str = "source") -> DataFrame:
    """The rows and columns of ``docs`` (doc_id, text, a site column, ...) without boilerplate lines.

    A line, trimmed of blanks, is boilerplate if it stands on at least ``min_sites`` different
    sites.  The document with the smallest doc_id keeps it, so no line is lost altogether.
    Null and empty texts and empty lines stay as they are; rows without site count for no
    site; rows without doc_id stay unchanged; no rows give none.
    """
    split = F.split("text", "\n", -1)
    lines = stage(docs.where("doc_id IS NOT NULL").select("doc_id", F.col(site).alias("site"), F.posexplode(split))
                  .where("trim(col) <> ''")
                  .select("doc_id", "site", "pos", F.xxhash64(F.trim("col")).alias("line")), "lines")
    found = (lines.join(boilerplate_lines(lines, min_sites), "line").where("doc_id > first_doc")
             .groupBy(F.col("doc_id").alias("found_in")).agg(F.collect_set("pos").alias("places")))
    rows = docs.select(F.struct("*").alias("row")).join(found, F.col("row.doc_id") == F.col("found_in"), "left")
    rest = F.array_join(F.filter(F.split("row.text", "\n", -1), lambda _, k: ~F.array_contains("places", k)), "\n")
    return rows.select(F.when(F.col("places").isNull(), F.col("row"))
                       .otherwise(F.col("row").withField("text", rest)).alias("row")).select("row.*")
