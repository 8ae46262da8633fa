"""Named jobs over the tables of a text corpus: each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm import (boilerplate_lines, license_scan, main_text, near_copies, packing, quality_model,
                            ranked_search, repeated_passages, spot_signatures, subwords, suffix_duplicates, vector_copies)

# Documents that score less are rejected.
LEAST_QUALITY = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_copies.near_copies(table(spark, tables_dir, "documents"), words=4, similarity=0.8)


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    return license_scan.scan_licenses(table(spark, tables_dir, "documents"))


def without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without lines found on ten sites or more."""
    return boilerplate_lines.remove_boilerplate(table(spark, tables_dir, "documents"))


def quality_network(docs: DataFrame, labels: DataFrame) -> quality_model.QualityModel:
    """Fitted without the fifth of the documents that is held out for measuring."""
    return quality_model.train(docs, labels.where(~held_out()))


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that a reader would call a document good."""
    docs = table(spark, tables_dir, "documents")
    scores = quality_model.score(docs, quality_network(docs, table(spark, tables_dir, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def packed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in training windows of 1,024 tokens."""
    pieces = packing.pack(table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier one has."""
    rest = repeated_passages.remove_repeated_passages(table(spark, tables_dir, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def without_duplicate_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur elsewhere."""
    rest = suffix_duplicates.remove_duplicate_strings(table(spark, tables_dir, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    encoded = subwords.encode_and_decode(table(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def fingerprints_after_edit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fingerprints tell a half-replaced text and an unrelated one from the original.

    The edited text ends with the first half-length of the next document by descending doc_id.
    """
    docs = table(spark, tables_dir, "documents").where("doc_id IS NOT NULL").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    described = spot_signatures.lined_up(docs).select("*", spot_signatures.described(F.col("text")).alias("given"))
    signed = spot_signatures.with_next(described).withColumn("n_chars", F.length("text").cast("long"))
    edited = signed.withColumn("edited", F.expr(
        "substring(text, 1, n_chars - n_chars div 2) || substring(next.text, 1, n_chars div 2)"))
    both = edited.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "given", "next",
                         spot_signatures.described(F.col("edited")).alias("changed"))
    return both.select(
        "doc_id", "n_chars", "edited_sha256", spot_signatures.fingerprint(F.col("given")).alias("fingerprint"),
        spot_signatures.fingerprint(F.col("changed")).alias("edited_fingerprint"),
        spot_signatures.fingerprint_likeness(F.col("given"), F.col("changed")).alias("near_edited"),
        spot_signatures.fingerprint_likeness(F.col("given"), F.col("next.given")).alias("near_next"))


def vector_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return vector_copies.vector_copies(table(spark, tables_dir, "embeddings"), similarity=0.95)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that answer each benchmark item best."""
    return ranked_search.search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = main_text.main_texts(table(spark, tables_dir, "pages"))
    return texts.select("*", F.length("text").cast("long").alias("n_chars"))
