"""The whole corpus pipeline on small tables."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def decoded(rows):
    """The text of every document, from its pieces."""
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = {}
    for row in rows:
        pieces.setdefault(row.doc_id, {})[row.start] = np.frombuffer(row.ids, "<u4").tolist()
    return {doc: library.decode([x for start in sorted(parts) for x in parts[start]][:-1], skip_special_tokens=False)
            for doc, parts in pieces.items()}


def test_pipeline_keeps_one_copy_of_everything(spark, corpus, texts, tmp_path):
    tables = str(tmp_path)
    corpus.write.parquet(f"{tables}/documents.parquet")
    # Made-up labels: everything is good, so that the first stage has to keep all.
    spark.createDataFrame([(k, 1) for k in texts], "doc_id long, quality int").write.parquet(f"{tables}/labels.parquet")
    found = decoded(corpus_pipeline.run(spark, tables).collect())
    base, long = texts[1], next(k for k, text in texts.items() if len(text) > 20_000)
    assert found[1] == base and 4 not in found  # the same in capitals
    assert found[long] == texts[long]
    passage = texts[10][:400]  # stands first in document 10 and last in an earlier one
    assert sum(passage[:300] in text for text in found.values()) == 1


def test_pipeline_without_rows(spark, corpus, tmp_path):
    tables = str(tmp_path)
    corpus.limit(0).write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tables}/labels.parquet")
    assert corpus_pipeline.run(spark, tables).count() == 0
