"""Declared schemas of every table the package reads or writes.

Nothing is inferred: timestamps are ``timestamp_ntz`` (wall clock, no zone),
money is ``decimal(18,2)`` and sums widen to ``decimal(28,2)``.
"""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, IntegerType, LongType,
    MapType, StringType, StructField, StructType, TimestampNTZType,
)

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


INVENTORY_ROWS = _struct(
    ("source_filename", StringType()), ("pickup_at", TimestampNTZType()),
    ("line_no", IntegerType()), ("hotel_id", StringType()),
    ("room_type_id", StringType()), ("quantity", StringType()),
    ("room_label", StringType()),
)

RESERVATION_FILES = _struct(
    ("file_name", StringType()), ("modified_at", TimestampNTZType()),
    ("file_size", LongType()), ("body", StringType()),
)

RESERVATION_IMPORTS = _struct(
    ("hotel_id", IntegerType()), ("reservation_id", StringType()),
    ("status", StringType()), ("arrival_date", DateType()),
    ("departure_date", DateType()), ("source_name", StringType()),
    ("source_id", StringType()), ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()), ("source_filename", StringType()),
    ("ingested_at", TimestampNTZType()), ("reservation_hash", StringType()),
)

RESERVATION_STAY_DATES = _struct(
    ("hotel_id", IntegerType()), ("reservation_id", StringType()),
    ("start_date", DateType()), ("end_date", DateType()),
    ("room_type_id", StringType()), ("room_type_name", StringType()),
    ("number_of_adults", IntegerType()), ("number_of_children", IntegerType()),
    ("revenue_gross_amount", MONEY), ("revenue_net_amount", MONEY),
    ("fnb_gross_amount", MONEY), ("fnb_net_amount", MONEY),
    ("created_at", TimestampNTZType()), ("updated_at", TimestampNTZType()),
    ("ingested_at", TimestampNTZType()), ("reservation_hash", StringType()),
    ("stay_date_hash", StringType()),
)

REJECTED_IMPORTS = _struct(
    ("rejected_row", StringType()), ("validation_errors", StringType()),
    ("source_filename", StringType()), ("ingested_at", TimestampNTZType()),
)

KPI_REQUESTS = _struct(
    ("request_id", LongType()), ("hotel_id", IntegerType()),
    ("start_date", DateType()), ("end_date", DateType()),
    ("exclude_dates", ArrayType(DateType())), ("export_type", StringType()),
    ("requested_at", TimestampNTZType()),
)

# One validation failure.  ``code`` is stable per rule; ``metadata`` carries the
# rule parameters (bounds, patterns, allowed values).
VALIDATION_ERROR = StructType([
    StructField("code", StringType()),
    StructField("field_name", StringType()),
    StructField("value", StringType()),
    StructField("message", StringType()),
    StructField("metadata", MapType(StringType(), StringType())),
])
VALIDATION_ERRORS = ArrayType(VALIDATION_ERROR)

# Stored inventory: every accepted snapshot line, history kept; the newest snapshot is active.
INVENTORY = _struct(
    ("hotel_id", IntegerType()), ("room_type_id", StringType()),
    ("quantity", IntegerType()), ("source_filename", StringType()),
    ("pickup_at", TimestampNTZType()), ("line_no", IntegerType()),
    ("ingested_at", TimestampNTZType()), ("is_active", BooleanType()),
)

# One row per input file and ingest run.
LEDGER = _struct(
    ("source_filename", StringType()), ("modified_at", TimestampNTZType()),
    ("kind", StringType()), ("outcome", StringType()), ("reason", StringType()),
    ("accepted", LongType()), ("rejected", LongType()),
    ("new_versions", LongType()), ("new_stays", LongType()),
    ("ingested_at", TimestampNTZType()),
)

BOOL = BooleanType()
