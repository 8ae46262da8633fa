"""Whole-table properties: every record is routed; the two overlap tests agree."""

import os

import pytest
from pyspark.sql import functions as F

from roomledger.jobs import deliveries, ingest
from roomledger.operators import nights
from roomledger.sources.tables import HotelTables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_record_is_accepted_rejected_or_both(spark, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    records = deliveries.read_reservation_json(spark, tables_dir).select("file_name", "modified_at", "source_pos")
    headers = deliveries.reservation_headers(spark, tables_dir).select(
        F.col("source_filename").alias("file_name"), "modified_at", "source_pos")
    rejects = ingest.quarantine_rejected(spark, tables_dir)
    full = rejects.where(F.col("reject_kind") == "full").select("file_name", "modified_at", "source_pos")
    partial = rejects.where(F.col("reject_kind") == "partial").select("file_name", "modified_at", "source_pos")
    assert headers.intersect(full).count() == 0
    assert partial.subtract(headers).count() == 0
    assert records.count() == headers.unionByName(full).count()
    assert records.subtract(headers.unionByName(full)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_segment_overlaps_match_per_night_counts(spark, scale):
    t = HotelTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
    segments = nights.current_segments(nights.current_versions(t.reservation_imports), t.reservation_stay_dates)
    by_segments = (nights.flag_overlaps(segments).where("is_overlapping")
                   .select("hotel_id", "reservation_id").distinct())
    by_nights = nights.overlap_nights(t.reservation_imports, t.reservation_stay_dates).select(
        "hotel_id", "reservation_id")
    assert sorted(by_segments.collect()) == sorted(by_nights.collect())
