"""Predictive jobs on the version history: cancellation risk and occupancy forecast.

Neither looks ahead: risk is learned from what a booking's first version said, and
pickup from nights that have passed.  Both are built from Spark aggregations over the stored tables and, for the
classifier, Spark ML (logistic regression on a vector of per-reservation
features).  The "as of" time is the newest ``updated_at`` in the history unless
given, obtained as a scalar subquery so that nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.operators import analytics, nights
from roomledger.sources.staging import stage

RES_KEY = ["hotel_id", "reservation_id"]
NUMERIC_FEATURES = ["lead_days", "stay_nights", "segments", "adults", "children", "net_per_night",
                    "arrival_month", "arrival_weekday"]
CATEGORICAL_FEATURES = ["first_status", "source"]


def first_version_features(imports: DataFrame, stays: DataFrame) -> DataFrame:
    """Features of each reservation's first version, plus its current outcome.

    Reservations whose first version is cancelled already leave nothing to predict.
    """
    first = analytics.one_row_per_version(imports)
    order = Window.partitionBy(*RES_KEY).orderBy("updated_at", "ingested_at", "reservation_hash")
    first = (first.withColumn("_n", F.row_number().over(order)).where(F.col("_n") == 1).drop("_n")
             .where(~nights.is_cancelled()))
    stay_stats = (stays.dropDuplicates([*analytics.VERSION_KEY, "stay_date_hash"])
                  .groupBy(*analytics.VERSION_KEY)
                  .agg(F.count("*").alias("segments"),
                       F.sum("number_of_adults").alias("adults"),
                       F.sum("number_of_children").alias("children"),
                       F.avg("revenue_net_amount").cast("double").alias("net_per_night")))
    current = nights.current_versions(imports).select(
        *RES_KEY, nights.is_cancelled().cast("double").alias("label"),
        F.col("status").alias("current_status"), F.col("arrival_date").alias("current_arrival"))
    return (first.join(stay_stats, analytics.VERSION_KEY, "left").join(current, RES_KEY)
            .select(*RES_KEY, "label", "current_status", "current_arrival",
                    F.datediff("arrival_date", F.to_date("created_at")).cast("double").alias("lead_days"),
                    F.datediff("departure_date", "arrival_date").cast("double").alias("stay_nights"),
                    F.coalesce("segments", F.lit(0)).cast("double").alias("segments"),
                    F.coalesce("adults", F.lit(0)).cast("double").alias("adults"),
                    F.coalesce("children", F.lit(0)).cast("double").alias("children"),
                    F.coalesce("net_per_night", F.lit(0.0)).alias("net_per_night"),
                    F.month("arrival_date").cast("double").alias("arrival_month"),
                    F.dayofweek("arrival_date").cast("double").alias("arrival_weekday"),
                    F.col("status").alias("first_status"),
                    F.coalesce("source_name", F.lit("unknown")).alias("source")))


def cancellation_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL_FEATURES],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES + [f"{c}_vec" for c in CATEGORICAL_FEATURES],
                                outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                               standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def split_known_open(features: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Reservations whose arrival has passed (outcome known) and open ones still to arrive."""
    known = features.where(F.col("current_arrival") < F.to_date(as_of))
    open_ = features.where((F.col("current_arrival") >= F.to_date(as_of)) & (F.col("label") == 0))
    return known, open_


def cancellation_risk(imports: DataFrame, stays: DataFrame, as_of=None) -> DataFrame:
    """Train on reservations already past arrival; score open (not cancelled, future) bookings."""
    as_of = imports.agg(F.max("updated_at")).scalar() if as_of is None else F.lit(as_of)
    features = stage(first_version_features(imports, stays), "booking-features")
    known, open_ = split_known_open(features, as_of)
    model = cancellation_pipeline().fit(known)
    scored = model.transform(open_)
    return scored.select(*RES_KEY, F.col("current_arrival").alias("arrival_date"), "first_status", "source",
                         vector_to_array("probability")[1].alias("cancel_probability"))


# --- occupancy forecast from pace curves ---------------------------------------------

def occupancy_forecast(imports: DataFrame, stays: DataFrame, hotel_rooms: DataFrame, as_of=None,
                       days_before=analytics.PACE_DAYS) -> DataFrame:
    """Forecast occupied rooms per hotel and future night from its pace curve.

    A hotel's pickup at ``d`` days out is the mean number of rooms it gained between
    ``d`` days before a night and the night itself, over all nights from its first to the
    as-of time, those that had nothing booked yet included.  A future night is forecast as
    its rooms on the books plus the pickup of the pace point closest to its days ahead, not
    below 0 nor above the hotel's rooms (``hotel_rooms``: hotel_id, rooms).  Every hotel
    with bookings or rooms gets every night up to the last one that any hotel has booked.
    """
    as_of_col = imports.agg(F.max("updated_at")).scalar() if as_of is None else F.lit(as_of).cast("timestamp_ntz")
    today = F.to_date(as_of_col)
    pace = (analytics.on_the_books(imports, stays, sorted({0, *days_before}))
            .where(F.col("stay_night") < today).groupBy("hotel_id")
            .agg(F.datediff(today, F.min("stay_night")).alias("past_nights"),
                 *[F.sum(F.when(F.col("days_before") == d, F.col("rooms_on_books")).otherwise(0)).alias(f"rooms_{d}")
                   for d in {0, *days_before}]))
    now = stage(_on_books_at(imports, stays, as_of_col).where(F.col("stay_night") >= today), "on-the-books")
    hotels = (hotel_rooms.select("hotel_id", "rooms").join(pace, "hotel_id", "full")
              .join(now.select("hotel_id").distinct(), "hotel_id", "full"))
    last = now.agg(F.max("stay_night")).scalar()
    calendar = hotels.where(last.isNotNull()).withColumn("stay_night", F.explode(F.sequence(today, last)))
    ahead = F.datediff("stay_night", today)
    closest = F.array_min(F.array(*[F.struct(F.abs(ahead - d).alias("off"), F.lit(d).alias("days_before"),
                                             ((F.col("rooms_0") - F.col(f"rooms_{d}")) / F.col("past_nights"))
                                             .alias("pickup")) for d in days_before]))
    forecast = F.greatest(F.lit(0.0), F.col("rooms_on_books") + F.col("pickup"))
    return (calendar.join(now, ["hotel_id", "stay_night"], "left")
            .select("hotel_id", "stay_night", ahead.alias("days_ahead"), "rooms",
                    F.coalesce("rooms_on_books", F.lit(0)).alias("rooms_on_books"),
                    F.coalesce(closest["pickup"], F.lit(0.0)).alias("pickup"))
            .withColumn("forecast_rooms", F.round(F.least(forecast, F.col("rooms")), 2)))


def _on_books_at(imports: DataFrame, stays: DataFrame, as_of) -> DataFrame:
    """Rooms on the books per hotel and night at one as-of time (versions in effect then)."""
    intervals = analytics.version_intervals(imports).where(~nights.is_cancelled())
    in_effect = intervals.where((F.col("valid_from") <= as_of)
                                & (F.col("valid_to").isNull() | (as_of < F.col("valid_to"))))
    segs = (stays.select(*analytics.VERSION_KEY, "stay_date_hash", "start_date", "end_date")
            .dropDuplicates([*analytics.VERSION_KEY, "stay_date_hash"])
            .join(in_effect.select(*analytics.VERSION_KEY), analytics.VERSION_KEY))
    return (nights.expand(segs).select("hotel_id", "stay_night", "reservation_id").distinct()
            .groupBy("hotel_id", "stay_night").agg(F.count("*").alias("rooms_on_books")))
