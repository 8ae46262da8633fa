"""The article of a web page, told from its surroundings by the other pages of the same host.

Every page is reduced to the layout of its containers.  Each layout is aligned with the most
common one of its host by simple tree matching, so that containers of different pages that
play the same part share a place.  A text that stands in its place on nearly all pages of the
host, whatever their headline, belongs to the template; the texts that vary are the content.
Menus, footers, forms, adverts, comments and the like are left out by what they are, as they
may vary, too.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.llm import page_trees
from roomledger.sources.staging import stage

# A template text is seen under this many different headlines, and under this share of its host's.
LEAST_HEADLINES, LEAST_SHARE = 5, 0.9

OUTLINE = "host string, page long, layout string, headline long, places array<int>, texts array<long>"


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - 2**63


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for host, key, html in zip(*(batch[x].to_pylist() for x in ("host", "page", "html"))):
            page = page_trees.read_page(html)
            blocks = page_trees.content_blocks(page)
            layout, place = page_trees.outline(page)
            headline = next((block.text for block in blocks if block.cell in ("h1", "h2")), "")
            rows.append((host, key, layout, _hash(page.title + "\n" + headline), [place[x.node] for x in blocks],
                         [_hash(block.cell + " " + block.text) for block in blocks]))
        columns = zip(*rows) if rows else [[]] * 6
        types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)],
                                         names=["host", "page", "layout", "headline", "places", "texts"])


def template_blocks(pages: DataFrame) -> DataFrame:
    """(host, page, template): which content blocks of ``pages`` (host, page, html) are template text."""
    outlines = stage(pages.mapInArrow(_outlines, OUTLINE), "page-outlines")
    layouts = outlines.groupBy("host", "layout").agg(F.count("*").alias("n"))
    models = layouts.groupBy("host").agg(F.max_by("layout", F.struct("n", "layout")).alias("model"))

    @F.pandas_udf("array<int>")
    def aligned(layout: pd.Series, model: pd.Series) -> pd.Series:
        return pd.Series([page_trees.align(*pair) for pair in zip(layout, model)], dtype=object)

    places = layouts.join(models, "host").select("host", "layout", aligned("layout", "model").alias("matched"))
    blocks = (outlines.join(places, ["host", "layout"])
              .select("host", "page", "headline", "matched", F.posexplode(F.arrays_zip("places", "texts")))
              .select("host", "page", "headline", "pos", F.col("col.texts").alias("text"),
                      F.get("matched", F.col("col.places")).alias("place")).where("place IS NOT NULL"))
    headlines = blocks.groupBy("host", "place").agg(F.count_distinct("headline").alias("all_headlines"))
    template = (blocks.groupBy("host", "place", "text").agg(F.count_distinct("headline").alias("headlines"))
                .where(F.col("headlines") >= LEAST_HEADLINES).join(headlines, ["host", "place"])
                .where(F.col("headlines") >= LEAST_SHARE * F.col("all_headlines")).select("host", "place", "text"))
    found = blocks.join(template, ["host", "place", "text"]).groupBy("host", "page")
    # Written first, so that Spark knows its size: the pages needn't move to meet a small table.
    return stage(found.agg(F.collect_set("pos").alias("template")), "page-templates")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for html, template in zip(batch["html"].to_pylist(), batch["template"].to_pylist()):
            blocks = page_trees.content_blocks(page_trees.read_page(html or ""))
            left_out = set(template or ())
            out.append("\n\n".join(block.text for k, block in enumerate(blocks) if k not in left_out))
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(out, pa.string())],
                                         names=["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html, ...).

    ``text`` has the article's blocks in page order with an empty line between them, white
    space inside a block as one blank, character references decoded.  Null and empty pages
    have an empty text.  Pages without host, and hosts with few headlines, have no template.
    Repeated pages are treated alike and count once; other columns are not read; no rows
    give none.
    """
    host = F.lower(F.regexp_extract("url", "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.selectExpr("CAST(page_id AS LONG) AS page_id", "url", "html").select(
        "*", F.when(host != "", host).alias("host"), F.xxhash64("html").alias("page"))
    template = template_blocks(rows.where("host IS NOT NULL AND html IS NOT NULL").select("host", "page", "html"))
    return rows.join(template, ["host", "page"], "left").select("page_id", "url", "html", "template").mapInArrow(
        _texts, "page_id long, url string, text string")
