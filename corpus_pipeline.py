"""From raw documents to packed training windows.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm import boilerplate_lines, near_copies, packing, quality_model, queries, suffix_duplicates
from roomledger.sources.staging import stage


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality network doesn't reject."""
    network = queries.quality_network(docs, queries.table(spark, tables_dir, "labels"))
    rejected = quality_model.score(docs, network).where(F.col("score") < queries.LEAST_QUALITY)
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that many sites share."""
    return boilerplate_lines.remove_boilerplate(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    copies = near_copies.near_copies(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_duplicate_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without long strings that an earlier one has; characters cut in two go as well."""
    rest = suffix_duplicates.remove_duplicate_strings(docs, keep_first=True).where("n_removed > 0").select(
        F.col("doc_id").alias("cut_id"), F.try_validate_utf8(F.col("kept").cast("string")).alias("whole"), "kept")
    rows = docs.select(F.struct("*").alias("row")).join(rest, F.col("row.doc_id") == F.col("cut_id"), "left")
    text = F.coalesce("whole", F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", ""))
    return rows.select(F.when(F.col("cut_id").isNull(), F.col("row"))
                       .otherwise(F.col("row").withField("text", text)).alias("row")).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in training windows."""
    return packing.pack(docs, queries.tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality", good_quality),
    ("boilerplate lines", without_boilerplate),
    ("near-copies", one_of_each_group),
    ("duplicate strings", without_duplicate_strings),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = queries.table(spark, tables_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
