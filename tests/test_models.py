"""Predictive jobs: what the risk model learns, and the forecast of made-up bookings."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from roomledger.plans import models
from roomledger.sources.tables import HotelTables

IMPORTS = ("hotel_id int, reservation_id string, reservation_hash string, status string, arrival_date date, "
           "departure_date date, source_name string, source_id string, created_at timestamp_ntz, "
           "updated_at timestamp_ntz, ingested_at timestamp_ntz")
STAYS = ("hotel_id int, reservation_id string, reservation_hash string, stay_date_hash string, start_date date, "
         "end_date date, number_of_adults int, number_of_children int, revenue_net_amount decimal(18,2)")


def booking(name, arrival, booked, status="confirmed", changed=None, hotel=1, source="web"):
    """A made-up version of a one-night booking and its stay."""
    changed = changed or booked
    version = f"{name}-{changed}"
    header = (hotel, name, version, status, arrival, arrival + dt.timedelta(1), source, None, booked, changed, changed)
    return header, (hotel, name, version, "stay", arrival, arrival, 2, 0, None)


def tables(spark, bookings):
    headers, stays = zip(*bookings)
    return spark.createDataFrame(headers, IMPORTS), spark.createDataFrame(stays, STAYS)


def test_risk_is_learned_from_first_versions_and_holds_for_later_arrivals(spark):
    # Made up: bookings from "agency" are cancelled later, others are not; every tenth breaks the rule.
    rows, start = [], dt.datetime(2026, 1, 1)
    for k in range(300):
        arrival, source = dt.date(2026, 2, 1) + dt.timedelta(k // 5), "agency" if k % 3 == 0 else "web"
        rows.append(booking(f"r{k}", arrival, start, source=source))
        if (source == "agency") != (k % 10 == 0):
            rows.append(booking(f"r{k}", arrival, start, "cancelled", start + dt.timedelta(3), source=source))
    rows.append(booking("never open", dt.date(2026, 2, 1), start, "cancelled"))
    features = models.first_version_features(*tables(spark, rows))
    assert features.count() == 300
    later = F.col("current_arrival") >= "2026-03-15"
    scored = models.cancellation_pipeline().fit(features.where(~later)).transform(features.where(later))
    assert BinaryClassificationEvaluator(labelCol="label").evaluate(scored) > 0.8
    right = scored.where("prediction = label").count() / scored.count()
    base = scored.where("label = 0").count() / scored.count()
    assert right > base + 0.1


def test_scores_are_probabilities_for_open_bookings(spark, sf001):
    t = HotelTables(spark, sf001)
    rows = models.cancellation_risk(t.reservation_imports, t.reservation_stay_dates).collect()
    assert rows
    assert all(0.0 <= r.cancel_probability <= 1.0 for r in rows)
    assert len({(r.hotel_id, r.reservation_id) for r in rows}) == len(rows)


def test_forecast_adds_mean_pickup_and_covers_empty_nights(spark):
    day = lambda n: dt.date(2026, 3, 1) + dt.timedelta(n)
    at = lambda n: dt.datetime(2026, 3, 1) + dt.timedelta(n)
    rows = [booking("early", day(0), at(-20)), booking("late", day(0), at(-3)), booking("late2", day(1), at(-1)),
            booking("gone", day(1), at(-30)), booking("gone", day(1), at(-30), "cancelled", at(-1)),
            booking("next", day(4), at(1)), booking("other", day(6), at(1), hotel=2)]
    rooms = spark.createDataFrame([(1, 1), (3, 5)], "hotel_id int, rooms long")
    found = models.occupancy_forecast(*tables(spark, rows), rooms, as_of=at(2), days_before=[0, 3]).collect()
    got = {(r.hotel_id, r.days_ahead): (r.rooms_on_books, r.pickup, r.forecast_rooms) for r in found}
    assert set(got) == {(hotel, ahead) for hotel in (1, 2, 3) for ahead in range(5)}
    # Past nights 0 and 1 ended with 2 and 1 rooms; three days before they had 2 and 1 (the one cancelled later).
    assert got[1, 0] == (0, 0.0, 0.0) and got[1, 2] == (1, 0.0, 1.0)
    assert got[2, 4] == (1, 0.0, 1.0) and got[3, 4] == (0, 0.0, 0.0)
    found = models.occupancy_forecast(*tables(spark, rows), rooms, as_of=at(2), days_before=[0, 7]).collect()
    # Seven days before, night 0 had 1 room and night 1 had 1: half a room is gained a night.
    got = {(r.hotel_id, r.days_ahead): r.forecast_rooms for r in found}
    assert got[1, 4] == 0.5 and got[1, 2] == 1.0
