"""Jobs over raw reservation deliveries: unwrap, validate, route, hash.

Each function takes ``(spark, tables_dir)`` and reads the ``reservation_files``
table of that folder (one row per delivered file: name, modification time,
size, body).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.functions import rules
from roomledger.functions.rules import Value
from roomledger.operators import field_checks as fc
from roomledger.operators import validation as val
from roomledger.operators import versions
from roomledger.sources import reservation_json as rj
from roomledger.sources.tables import HotelTables

KEY = ["file_name", "modified_at", "source_pos"]


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return HotelTables(spark, tables_dir).reservation_files


def _records(spark, tables_dir) -> DataFrame:
    return rj.records(_files(spark, tables_dir))


def _atoms(spark, tables_dir) -> DataFrame:
    return val.record_atoms(_records(spark, tables_dir))


def _validated(spark, tables_dir) -> DataFrame:
    return val.validate(_records(spark, tables_dir))


def read_reservation_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of each readable file's data list, kept as JSON text."""
    return _records(spark, tables_dir).select(*KEY, "is_null", "record_json")


# --- single rules ----------------------------------------------------------

def check_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """String rule on ids and status of every record and room fields of every stay."""
    a = _atoms(spark, tables_dir)
    rows = fc.header_rows(a, fc.STRING_HEADER).unionByName(fc.stay_rows(a, fc.STRING_STAY))
    return rows.select(*KEY, "stay_index", "field_name", "is_valid")


def check_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer rule on guest counts of every stay."""
    return fc.stay_rows(_atoms(spark, tables_dir), fc.INT_STAY, "int").select(
        *KEY, "stay_index", "field_name", "is_valid", "value")


def check_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number rule on room amounts (and food and beverage amounts where present)."""
    return fc.stay_rows(_atoms(spark, tables_dir), fc.NUMBER_STAY, "decimal(18,2)").select(
        *KEY, "stay_index", "field_name", "is_valid", "value")


def check_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date rule on arrival and departure of records and start and end of stays."""
    a = _atoms(spark, tables_dir)
    rows = fc.header_rows(a, fc.DATE_HEADER, "date").unionByName(fc.stay_rows(a, fc.DATE_STAY, "date"))
    return rows.select(*KEY, "stay_index", "field_name", "is_valid", "value")


def check_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timestamp rule on created_at and updated_at of every record."""
    return fc.header_rows(_atoms(spark, tables_dir), fc.TIMESTAMP_HEADER, "timestamp_ntz").select(
        *KEY, "field_name", "is_valid", "value")


def check_boolean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boolean rule applied to every top-level value of every parseable record.

    Shows which delivered values a boolean field would accept (JSON booleans,
    or true / false text in any case with padding).
    """
    parsed = val.parse(_records(spark, tables_dir)).where(F.col("record_ok"))
    entries = parsed.select(*KEY, F.explode(F.try_variant_get("v", "$", "map<string,variant>"))
                            .alias("field_name", "value_v"))
    check = rules.check_boolean(Value(rules.json_kind(F.col("value_v")),
                                      F.try_variant_get("value_v", "$", "string"),
                                      F.to_json("value_v")), "value")
    return entries.select(*KEY, "field_name", check.ok.alias("is_valid"), check.value.alias("value"))


def parse_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date fields parsed strictly (``strict_ok``) and leniently (null on error)."""
    a = _atoms(spark, tables_dir)
    rows = fc.header_rows(a, fc.DATE_HEADER, "date").unionByName(fc.stay_rows(a, fc.DATE_STAY, "date"))
    null_in = F.col("kind").isin("missing", "null")
    return rows.select(*KEY, "stay_index", "field_name",
                       (F.col("value").isNotNull() | null_in).alias("strict_ok"),
                       F.col("value").alias("value_or_null"))


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """created_at and updated_at parsed with the default pattern, null on error."""
    return fc.header_rows(_atoms(spark, tables_dir), fc.TIMESTAMP_HEADER, "timestamp_ntz").select(
        *KEY, "field_name", F.col("value").alias("value_or_null"))


def data_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered field: checked, missing, null, wrong JSON type, failing its rule."""
    return fc.profile(_atoms(spark, tables_dir))


# --- record and stay validation ---------------------------------------------

def validate_reservation_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing header fields of every record, in rule order."""
    v = _validated(spark, tables_dir)
    return v.select(*KEY, F.transform("field_errors", lambda e: e["field_name"]).alias("failed_fields"))


def validate_reservation_logic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-field header rules of records whose header fields are clean."""
    v = _validated(spark, tables_dir)
    return v.where(F.col("record_ok") & (F.size("field_errors") == 0)).select(
        *KEY, "arrival_ok", "updated_ok")


def validate_stays_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every non-null parseable record has a non-empty stay list."""
    v = _validated(spark, tables_dir)
    return v.where(F.col("record_ok")).select(*KEY, "stays_present",
                                              F.col("stay_count").cast("int").alias("stay_count"))


def _stays(validated: DataFrame) -> DataFrame:
    return validated.select(*KEY, F.explode("stays").alias("s"))


def validate_stay_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing fields of every stay element, in rule order."""
    return _stays(_validated(spark, tables_dir)).select(
        *KEY, F.col("s.stay_index").cast("int").alias("stay_index"),
        F.col("s.failed_fields").alias("failed_fields"))


def validate_stay_logic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order and window rules of stays whose fields are clean."""
    return (_stays(_validated(spark, tables_dir)).where(F.size("s.failed_fields") == 0)
            .select(*KEY, F.col("s.stay_index").cast("int").alias("stay_index"),
                    F.col("s.order_ok").alias("order_ok"), F.col("s.window_ok").alias("window_ok")))


def collect_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered error lists per record (scope header) and per stay (scope stay)."""
    v = _validated(spark, tables_dir)

    def slim(errors):
        return F.transform(errors, lambda e: F.struct(
            e["code"].alias("code"), e["field_name"].alias("field_name"),
            e["value"].alias("value"), e["message"].alias("message")))

    def entry(scope, index, errors):
        return F.struct(F.lit(scope).alias("scope"), index.cast("int").alias("stay_index"), slim(errors).alias("errors"))

    stays = F.transform("stays", lambda s: entry("stay", s["stay_index"], s["errors"]))
    header = F.array(entry("header", F.lit(None), F.col("header_errors")))
    return v.select(*KEY, F.inline(F.concat(header, F.coalesce(stays, F.array()))))


def route_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted, partially accepted or rejected, with stay counts."""
    return val.routes(_validated(spark, tables_dir)).select(
        *KEY, "route", F.col("valid_stays").cast("int").alias("valid_stays"),
        F.col("invalid_stays").cast("int").alias("invalid_stays"),
        F.col("reject_rows").cast("int").alias("reject_rows"))


def rejected_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records rebuilt as JSON with errors attached to their stays."""
    return val.rejects(_validated(spark, tables_dir)).select(
        *KEY, "reject_kind", F.col("wrapped_stays").cast("int").alias("wrapped_stays"),
        F.col("top_level_errors").cast("int").alias("top_level_errors"),
        F.col("rejected_row").alias("payload"))


def reservation_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed header row per accepted record with lineage and content hash."""
    return val.headers(_validated(spark, tables_dir))


def stay_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed row per valid stay of each accepted record."""
    return val.stay_rows(_validated(spark, tables_dir)).select(
        "source_filename", "modified_at", "source_pos", F.col("stay_index").cast("int").alias("stay_index"),
        "hotel_id", "reservation_id", "start_date", "end_date", "room_type_id", "room_type_name",
        "number_of_adults", "number_of_children", "revenue_gross_amount", "revenue_net_amount",
        "fnb_gross_amount", "fnb_net_amount", "created_at", "updated_at", "reservation_hash",
        "stay_date_hash")


def content_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content hash of every accepted record and of each of its valid stays."""
    v = val.accepted(_validated(spark, tables_dir))
    return v.select(*KEY, "reservation_hash",
                    F.transform("valid_stays", lambda s: s["stay_hash"]).alias("stay_hashes"))


def cast_stay_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed guest counts and amounts of every valid stay of an accepted record."""
    rows = val.stay_rows(_validated(spark, tables_dir))
    return rows.select(F.col("source_filename").alias("file_name"), "modified_at", "source_pos",
                       F.col("stay_index").cast("int").alias("stay_index"),
                       F.col("number_of_adults").alias("adults"),
                       F.col("number_of_children").alias("children"),
                       F.col("revenue_gross_amount").alias("gross"),
                       F.col("revenue_net_amount").alias("net"),
                       F.col("fnb_gross_amount").alias("fnb_gross"),
                       F.col("fnb_net_amount").alias("fnb_net"))


def batch_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions delivered more than once in the delivery, and which copy is kept."""
    return versions.batch_repeats(val.headers(_validated(spark, tables_dir)))
