"""Nightly facts as of a past time: after every ingest they equal the current facts."""

import datetime as dt
import os

import pytest

from roomledger.jobs import analytics, stored

COLUMNS = ["hotel_id", "reservation_id", "stay_night", "status", "room_type_id", "revenue_net_amount",
           "is_inventory_mismatched", "is_cancelled"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_as_of_after_all_ingests_equals_current(spark, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    later = analytics.reservation_nights_as_of(spark, tables_dir, as_of=dt.datetime(2100, 1, 1))
    now = stored.reservation_nights(spark, tables_dir).select(*COLUMNS)
    assert sorted(later.collect()) == sorted(now.collect())


def test_as_of_before_any_ingest_is_empty(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert analytics.reservation_nights_as_of(spark, tables_dir, as_of=dt.datetime(2000, 1, 1)).count() == 0
