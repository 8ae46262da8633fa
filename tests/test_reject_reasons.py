"""Error counts over stored rejects of every shape; the payloads are made up for the test."""

from roomledger.operators.analytics import reject_reasons

ERRORS = '[{"field_name": "status"}]'
STAY = '{"row": 1, "validation_errors": [{"field_name": "adults"}]}'
CASES = [
    ('{"stay_dates": [%s]}' % STAY, ERRORS, {("status", "header"), ("adults", "stay")}),
    ('{"stay_dates": [5, null, %s]}' % STAY, ERRORS, {("status", "header"), ("adults", "stay")}),
    ('{"stay_dates": "none"}', ERRORS, {("status", "header")}),
    ('{"stay_dates": {"a": 1}}', ERRORS, {("status", "header")}),
    ("null", ERRORS, {("status", "header")}),
    ('{"a": NaN}', ERRORS, {("status", "header")}),
    ('{"a": 1}', "5", set()),
    ('{"a": ', ERRORS, {("<unparseable>", "header")}),
    ('{"a": 1}', "[", {("<unparseable>", "header")}),
    ("", ERRORS, {("<unparseable>", "header")}),
]


def test_only_text_that_is_not_json_is_unparseable(spark):
    rows = [(str(k), payload, errors) for k, (payload, errors, _) in enumerate(CASES)]
    found = reject_reasons(spark.createDataFrame(rows, "source_filename string, rejected_row string, "
                                                       "validation_errors string")).collect()
    assert {(r.source_filename, r.field_name, r.scope) for r in found} == {
        (str(k), *error) for k, (_, _, expected) in enumerate(CASES) for error in expected}
    assert all((r.errors, r["rows"]) == (1, 1) for r in found)
