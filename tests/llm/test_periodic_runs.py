"""Runs of repeated phrases against a plain search of every start and period."""

import random

from roomledger.llm.periodic_runs import collapse_runs, run_report


def plain_runs(words):
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        for start in range(len(words) - period):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            grows = start > 0 and words[start - 1] == words[start - 1 + period]
            if end - start >= max(6, 4 * period) and not grows:
                runs.setdefault((start, end - start), period)
    return sorted((start, length, period) for (start, length), period in runs.items())


def without_repeats(words, runs):
    repeats = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(word for k, word in enumerate(words) if k not in repeats)


def made_up_texts():
    """Random words with phrases repeated two to eight times, made up for the test."""
    rng = random.Random(1)
    for _ in range(300):
        words = [rng.choice(rng.choice(["ab", "abcdé"])) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 2)):
            phrase = [rng.choice("abcx") for _ in range(rng.randint(1, 9))]
            at = rng.randint(0, len(words))
            words[at:at] = phrase * rng.randint(2, 8) + phrase[:rng.randint(0, len(phrase))]
        yield rng.choice([" ", " \t", "\n"]).join(words)


def test_runs_equal_a_plain_search(spark):
    texts = [*made_up_texts(), None, "", " \n", "word", "de " * 3000, "a b " * 2 + "a", "same text " * 5, "same text " * 5]
    rows = [(k, text, "clash") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = {row.doc_id: row for row in collapse_runs(docs).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        words = (text or "").split()
        runs = [(0, 3000, 1)] if len(words) == 3000 else plain_runs(words)
        assert [tuple(run) for run in found[k].runs] == runs and found[k].n_words == len(words)
        assert found[k].text == without_repeats(words, runs)


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 4 + "y " + "c " * 8), (2, "no run"), (3, None)],
                                 "doc_id long, text string")
    rows = {row.doc_id: row for row in run_report(docs).collect()}
    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (2, 1, 8, 2, 4000)
    assert rows[2].n_runs == 0 and rows[2].start is None and rows[2].runs_sha256 == rows[3].collapsed_sha256
    assert run_report(docs.limit(0)).count() == 0
