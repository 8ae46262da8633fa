"""Hashes of stored versions and stays are looked up without a broadcast."""

import contextlib
import datetime as dt
import io

from roomledger.operators import versions


def test_stored_hashes_are_not_broadcast(spark):
    rows = [(h, file, pos, dt.datetime(2026, 1, 1)) for h, file, pos in
            [("new", "a", 0), ("new", "a", 1), ("new", "b", 2), ("known", "a", 2)]]
    delivery = spark.createDataFrame(
        rows, "reservation_hash string, source_filename string, source_pos bigint, modified_at timestamp_ntz")
    fresh = versions.new_versions(delivery, spark.createDataFrame([("known",), ("known",)], "reservation_hash string"))
    assert [(r.reservation_hash, r.source_filename, r.source_pos) for r in fresh.collect()] == [("new", "a", 1)]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        fresh.explain()
    assert "Broadcast" not in plan.getvalue()
