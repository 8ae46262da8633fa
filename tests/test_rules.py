"""Single validation rules on hand-written JSON values, accept and reject tables."""

import pytest
from pyspark.sql import functions as F

from roomledger.functions import rules
from roomledger.functions.rules import Value

# JSON texts of field values; None means the key is missing.
CASES = {
    "string": (lambda v: rules.check_string(v, "f"),
               ['"A"', '" A "'], ['""', '"\\t"', "1035", "null", None]),
    "int_min_1": (lambda v: rules.check_int(v, "f", 1, 2147483647),
                  ["2", '"2"', '" 2 "', "2.7"], ["0", "0.9", '"2.7"', '""', "true", "null", None, "3000000000"]),
    "number": (lambda v: rules.check_number(v, "f"),
               ["0", "-5.5", '"12.30"', '"1e2"'],
               ['"nan"', '"inf"', '"1,5"', '"1.5d"', '""', "true", "null", None, '"NaN"', '"Infinity"']),
    "boolean": (lambda v: rules.check_boolean(v, "f"),
                ["true", '" FALSE "'], ['"yes"', '""', "1", "null", None]),
    "date": (lambda v: rules.check_date(v, "f"),
             ['"2026-05-01"', '"2026-5-1"'],
             ['"2026-02-30"', '"2026"', '" 2026-05-01"', "20260501", '"2026-05-01 00:00:00"', "null", None]),
    "timestamp": (lambda v: rules.check_timestamp(v, "f"),
                  ['"2026-05-01 01:02:03.000000"', '"2026-05-01 1:2:3.5"'],
                  ['"2026-05-01 01:02:03"', '"2026-05-01 01:02:03.1234567"', '"2026-05-01T01:02:03.5Z"',
                   '"2026-02-30 01:02:03.5"', '" 2026-05-01 01:02:03.5"', "null", None]),
}


def _evaluate(spark, rule, texts):
    docs = [(i, '{"f": ' + t + "}" if t is not None else "{}") for i, t in enumerate(texts)]
    df = spark.createDataFrame(docs, "i int, doc string")
    value = rules.field_of(F.parse_json("doc"), "f")
    check = rule(Value.of(rules.atoms(value)))
    return {r.i: r.ok for r in df.select("i", check.ok.alias("ok")).collect()}


@pytest.mark.parametrize("name", sorted(CASES))
def test_rule_table(spark, name):
    rule, accept, reject = CASES[name]
    got = _evaluate(spark, rule, accept + reject)
    assert [got[i] for i in range(len(accept))] == [True] * len(accept)
    assert [got[len(accept) + i] for i in range(len(reject))] == [False] * len(reject)


def test_int_truncates_fractions_and_number_rounds_half_up(spark):
    df = spark.createDataFrame([('{"a": 2.7, "n": "1.005", "m": -2.675}',)], "doc string")
    v = F.parse_json("doc")
    a = rules.check_int(Value.of(rules.atoms(rules.field_of(v, "a"))), "a", 1, 10)
    n = rules.check_number(Value.of(rules.atoms(rules.field_of(v, "n"))), "n")
    m = rules.check_number(Value.of(rules.atoms(rules.field_of(v, "m"))), "m")
    row = df.select(a.value.alias("a"), n.value.cast("string").alias("n"), m.value.cast("string").alias("m")).first()
    assert (row.a, row.n, row.m) == (2, "1.01", "-2.68")


def test_bound_computes_its_value_once(spark):
    value = F.parse_json(F.concat(F.lit('"'), F.col("id").cast("string"), F.lit('"')))
    row = spark.range(1).select(rules.atoms(value).alias("a")).first()
    assert (row.a.kind, row.a.text, row.a.json) == ("string", "0", None)
    seen = rules.bound(F.rand(), lambda x: x == x + 0)
    assert spark.range(50).select(seen.alias("same")).where("same").count() == 50
