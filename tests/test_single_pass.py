"""Jobs over deliveries run the validation rules once for each record, whatever they filter by."""

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from roomledger import schemas
from roomledger.jobs import deliveries
from roomledger.operators import validation
from roomledger.sources import reservation_json

RULES = ["updated_at must not be before created_at", "start_date must not be after end_date"]


def optimized_plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain(True)
    return text.getvalue().split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("delivered"))
    body = '{"data": [{"hotel_id": "1"}]}'
    files = spark.createDataFrame([("a.json", dt.datetime(2026, 1, 1), len(body), body)], schemas.RESERVATION_FILES)
    files.write.parquet(f"{folder}/reservation_files.parquet")
    return folder


@pytest.mark.parametrize("job", [
    "batch_repeats",
    "cast_stay_measures",
    "rejected_payload",
    "stay_segments",
    "content_hash",
    "reservation_headers",
    "collect_errors",
    "validate_stay_logic",
    "validate_stay_fields",
])
def test_rules_run_once(spark, delivered, job):
    fields = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    try:
        once, plan = (optimized_plan(getattr(deliveries, name)(spark, delivered)) for name in ("route_records", job))
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", fields)
    assert [plan.count(rule) for rule in RULES] == [once.count(rule) for rule in RULES]


def test_small_deliveries_are_validated_in_many_tasks(spark):
    body = '{"data": [' + ", ".join('{"hotel_id": "1"}' for _ in range(200)) + "]}"
    files = spark.createDataFrame([("a.json", dt.datetime(2026, 1, 1), len(body), body)], schemas.RESERVATION_FILES)
    tasks = reservation_json.records(files).select(F.spark_partition_id()).distinct().count()
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_the_schema_of_all_stays_is_described_once_at_most(spark, delivered):
    records = reservation_json.records(spark.read.parquet(f"{delivered}/reservation_files.parquet"))
    plan = optimized_plan(validation.record_atoms(records).select("stay_dates_kind", "stays_a"))
    assert plan.count("$.stay_dates, VariantType") == 1


def test_stay_rules_are_compiled(spark, delivered):
    """Spark interprets what runs inside ``transform``, so no pattern is matched there."""
    plan = optimized_plan(deliveries.stay_segments(spark, delivered))
    assert "RLIKE" in plan
    assert not re.search(r"RLIKE\([^,]*lambda", plan)


def test_checked_stays_return_to_their_record_without_a_shuffle(spark, delivered):
    rows = deliveries.stay_segments(spark, delivered)
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        rows.explain()
    # One deals out the files, one their records.
    assert text.getvalue().count("Exchange ") == 2


def test_repeated_files_keep_their_stays_apart_and_in_order(spark):
    stays = ", ".join(f'{{"start_date": "{i}"}}' for i in range(300))
    body = f'{{"data": [{{"stay_dates": [{stays}]}}, {{"stay_dates": []}}, {{"stay_dates": 1}}]}}'
    file = ("a.json", dt.datetime(2026, 1, 1), len(body), body)
    records = reservation_json.records(spark.createDataFrame([file, file], schemas.RESERVATION_FILES))
    found = validation.validate(records).select("source_pos", "stays.stay_index").collect()
    assert sorted(found, key=lambda row: row.source_pos) == (
        [(0, list(range(300)))] * 2 + [(1, [])] * 2 + [(2, None)] * 2)
