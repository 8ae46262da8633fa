"""Streams from several sources, after a lost checkpoint, and after new inventory."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from roomledger.sources.inventory_csv import read_inventory_csv

TIME = dt.datetime(2026, 4, 30, 7)


def _deliver(folder, name, records, at):
    folder.mkdir(exist_ok=True)
    path = folder / name
    path.write_text(json.dumps({"data": records}))
    os.utime(path, (at, at))


def test_wide_files_and_quoted_line_breaks_load(spark, tmp_path):
    extra = [f"x{k}" for k in range(100)]
    (tmp_path / "rooms.csv").write_text(
        ",".join(["label", *extra, "hotel_id", "room_type_id", "quantity"]) + "\n"
        + ",".join(['"two\nlines"', *extra, "7", "001", "3"]) + "\n" + ",".join(["plain", *extra, "8", "002", "4"]) + "\n")
    rows = read_inventory_csv(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r.hotel_id, r.room_type_id, r.quantity) for r in rows] == [("7", "001", "3"), ("8", "002", "4")]


def test_times_do_not_pass_through_the_session_zone(spark):
    from roomledger.functions.rules import parse_timestamp_text
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        row = spark.createDataFrame([("2026-03-29 02:30:00.5",)], "t string").select(
            parse_timestamp_text(F.col("t")).cast("string").alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.t == "2026-03-29 02:30:00.5"
