"""Reservation record validation, routing and typed rows.

Input: one row per delivered record (see :func:`roomledger.sources.reservation_json.records`).
:func:`validate` parses each record into a variant and adds, in narrow projections:

* header field errors (ids, status, dates, timestamps), in rule order;
* header logic errors (arrival before departure, updated not before created),
  evaluated only when the header fields are clean;
* the stays-present error (``stay_dates`` a non-empty list), always evaluated;
* per stay, on a row of its own: field errors, then logic errors (start not
  after end, inside the reservation window) only when the stay's fields are clean,
  the typed values and the stay's content hash;
* the route: ``rejected`` when the header fails, otherwise ``accepted`` or
  ``accepted_partial`` (some stays invalid; the record is kept with its valid
  stays and the invalid ones are quarantined separately);
* the content hash of the accepted version (valid stays only, in order).

Stays get rows of their own because Spark compiles expressions on columns but interprets
those inside ``transform``.  The rows of one record stay in their partition, so putting the
record together again takes no shuffle, and validation scales with the number of executors.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.functions import hashing
from roomledger.functions.text import whole_number_to_int
from roomledger.functions.rules import (
    STATUSES, Check, Value, atoms, bound, check_date, check_int, check_number, check_string,
    check_timestamp, column_atoms, error_struct, errors_of, field_of, json_kind, some_of,
)

RECORD_KEY = ["file_name", "modified_at", "source_pos"]
RECORD_COLUMNS = RECORD_KEY + ["is_null", "record_json"]

HEADER_FIELDS = ["hotel_id", "reservation_id", "status", "arrival_date", "departure_date",
                 "created_at", "updated_at"]
STAY_FIELDS = ["start_date", "end_date", "room_type_id", "room_type_name", "number_of_adults",
               "number_of_children", "room_revenue_gross_amount", "room_revenue_net_amount",
               "fnb_gross_amount", "fnb_net_amount"]
OPTIONAL_STAY_FIELDS = ["fnb_gross_amount", "fnb_net_amount"]
INT_MAX = 2147483647


def hotel_id_check(value: Value) -> Check:
    """Non-blank string whose trimmed text is an integer that fits int."""
    base = check_string(value, "hotel_id")
    as_int = whole_number_to_int(base.value)
    ok = base.ok & F.coalesce(as_int.isNotNull(), F.lit(False))
    message = F.when(base.ok, F.lit("must be an integer that fits int")).otherwise(base.message)
    return Check("hotel_id", "invalid_hotel_id", ok, F.when(ok, as_int), value, message, {})


def header_checks(field: Callable[[str], Value]) -> list[Check]:
    """Field rules of a reservation header, in rule order."""
    return [
        hotel_id_check(field("hotel_id")),
        check_string(field("reservation_id"), "reservation_id"),
        check_string(field("status"), "status", allowed=STATUSES),
        check_date(field("arrival_date"), "arrival_date"),
        check_date(field("departure_date"), "departure_date"),
        check_timestamp(field("created_at"), "created_at"),
        check_timestamp(field("updated_at"), "updated_at"),
    ]


def stay_checks(field: Callable[[str], Value]) -> list[Check]:
    """Field rules of one stay, in rule order (food and beverage only when present)."""
    return [
        check_date(field("start_date"), "start_date"),
        check_date(field("end_date"), "end_date"),
        check_string(field("room_type_id"), "room_type_id"),
        check_string(field("room_type_name"), "room_type_name"),
        check_int(field("number_of_adults"), "number_of_adults", 1, INT_MAX),
        check_int(field("number_of_children"), "number_of_children", 0, INT_MAX),
        check_number(field("room_revenue_gross_amount"), "room_revenue_gross_amount"),
        check_number(field("room_revenue_net_amount"), "room_revenue_net_amount"),
        check_number(field("fnb_gross_amount"), "fnb_gross_amount").optional(),
        check_number(field("fnb_net_amount"), "fnb_net_amount").optional(),
    ]


def _logic_error(code: str, field: str, value: Column, message: str) -> Column:
    return error_struct(code, field, value, F.lit(message))


def _delivered(value: Column, name: str) -> Column:
    """The field as delivered: a string's text, other values as JSON, null if missing."""
    return F.try_variant_get(value, f"$.{name}", "string")


def _fields(value: Column, names: Sequence[str]) -> Column:
    """Keys of a JSON object as a struct of variants, read in one go; null if it is no object."""
    return F.try_variant_get(value, "$", f"struct<{', '.join(f'{name}: variant' for name in names)}>")


def _stay_atoms(stay: Column, index: Column) -> Column:
    """Per stay: the element, its kind and the atoms of every rule field.

    The kind of an object or list is costly to get from its schema, which describes all it holds.
    """
    return bound(_fields(stay, STAY_FIELDS), lambda f: F.struct(
        index.alias("stay_index"), stay.alias("stay"),
        F.when(f.isNotNull(), F.lit("object")).otherwise(json_kind(stay)).alias("kind"),
        *[atoms(f[name]).alias(name) for name in STAY_FIELDS]))


TYPED_STAY_FIELDS = {
    "start_date": "start_date", "end_date": "end_date", "room_type_id": "room_type_id",
    "room_type_name": "room_type_name", "number_of_adults": "number_of_adults",
    "number_of_children": "number_of_children",
    "room_revenue_gross_amount": "revenue_gross_amount",
    "room_revenue_net_amount": "revenue_net_amount",
    "fnb_gross_amount": "fnb_gross_amount", "fnb_net_amount": "fnb_net_amount",
}


STAY_VALUE_COLUMNS = list(TYPED_STAY_FIELDS.values())


def _stay_steps() -> list[list[Column]]:
    """Column lists of the projections that check a row per stay; the last makes it a struct."""
    atom_columns = [F.col(f"s_{name}") for name in STAY_FIELDS]
    checks = stay_checks(lambda name: Value.of(F.col(f"s_{name}")))
    stay, arrival, departure = F.col("stay"), F.col("record.arrival_date"), F.col("record.departure_date")
    kept = [*[F.col(c) for c in RECORD_KEY], F.col("_row"), F.col("record"), F.col("stay_index"), stay]
    fields = [*kept, _fields(stay, STAY_FIELDS).alias("fields")]
    values = [*kept, F.when(F.col("fields").isNotNull(), F.lit("object")).otherwise(json_kind(stay)).alias("stay_kind"),
              *[column_atoms(F.col("fields")[name]).alias(f"s_{name}") for name in STAY_FIELDS]]
    typed = [*kept, F.col("stay_kind"), *atom_columns, *[c.value.alias(TYPED_STAY_FIELDS[c.field]) for c in checks]]

    field_errors = F.when(F.col("stay_kind") == "object", errors_of(
        [c.given(F.col(TYPED_STAY_FIELDS[c.field])) for c in checks])).otherwise(
        F.array(error_struct("invalid_stay", "stay", F.to_json(stay), F.lit("stay must be an object"))))
    typed_columns = [F.col(c) for c in STAY_VALUE_COLUMNS]
    order_ok = F.col("start_date") <= F.col("end_date")
    window_ok = F.coalesce((arrival <= F.col("start_date")) & (F.col("end_date") <= departure), F.lit(False))
    checked = [*kept, *typed_columns, field_errors.alias("field_errors"),
               order_ok.alias("order_ok"), window_ok.alias("window_ok")]

    clean = F.size("field_errors") == 0
    logic_errors = some_of([
        (~F.col("order_ok"), _logic_error(
            "stay_start_after_end", "start_date", _delivered(stay, "start_date"),
            "start_date must not be after end_date")),
        (~F.col("window_ok"), _logic_error(
            "stay_outside_window", "end_date", _delivered(stay, "end_date"),
            "stay must lie within arrival_date and departure_date"))])
    logic = [*kept, *typed_columns, F.col("field_errors"),
             F.when(clean, F.col("order_ok")).alias("order_ok"), F.when(clean, F.col("window_ok")).alias("window_ok"),
             F.when(clean, logic_errors).otherwise(F.col("field_errors")).alias("errors")]

    whole = F.struct(
        F.col("stay_index"), stay, F.transform("field_errors", lambda e: e["field_name"]).alias("failed_fields"),
        F.col("order_ok"), F.col("window_ok"), F.col("errors"), (F.size("errors") == 0).alias("is_valid"),
        *typed_columns, hashing.content_hash(stay).alias("stay_hash"))
    return [fields, values, typed, checked, logic,
            [*kept[:4], F.when(F.coalesce("stay_index", F.lit(0)) == 0, F.col("record")).alias("record"),
             F.when(F.col("stay_index").isNotNull(), whole).alias("s")]]


def _with_checked_stays(headers: DataFrame, steps: list[list[Column]]) -> DataFrame:
    """Check each record's stays on rows of their own and gather them, in order, as ``stays``.

    Keys may repeat, so each record gets a number as well.  Only its first row carries it whole.
    """
    record = [c for c in headers.columns if c not in (*RECORD_KEY, "stays_raw")]
    rows = headers.select(*RECORD_KEY, F.monotonically_increasing_id().alias("_row"), F.struct(
        *record, F.col("stays_raw").isNotNull().alias("has_list")).alias("record"), "stays_raw").select(
        *RECORD_KEY, "_row", "record", F.posexplode_outer("stays_raw").alias("stay_index", "stay"))
    for columns in steps:
        rows = rows.select(*columns)
    whole = rows.groupBy(*RECORD_KEY, "_row").agg(
        F.first("record", ignorenulls=True).alias("record"), F.collect_list("s").alias("stays"))
    in_order = F.when(F.size("stays") < 2, F.col("stays")).otherwise(
        F.array_sort("stays", lambda a, b: a["stay_index"] - b["stay_index"]))
    return whole.select(*RECORD_KEY, *[F.col("record")[c].alias(c) for c in record],
                        F.when(F.col("record.has_list"), in_order).alias("stays"))


def parse(records: DataFrame) -> DataFrame:
    """Add the record variant ``v`` and whether it is a usable JSON object."""
    v = F.try_parse_json(F.col("record_json"))
    return (records.withColumn("v", v)
            .withColumn("record_ok", ~F.col("is_null") & F.col("v").isNotNull()
                        & F.ltrim(F.col("record_json")).startswith("{")))


def _header_atoms(records: DataFrame) -> DataFrame:
    """Parse each record and break every header field into atoms; stays are left as ``stays_raw``."""
    v, names = F.col("v"), HEADER_FIELDS + ["source_name", "source_id"]
    parsed = parse(records).select(
        *RECORD_COLUMNS, "v", "record_ok", _fields(v, names).alias("fields"),
        F.when(F.col("record_ok"), F.try_variant_get(v, "$.stay_dates", "array<variant>")).alias("stays_raw"))
    return parsed.select(*RECORD_COLUMNS, "v", "record_ok", "stays_raw",
                         *[column_atoms(F.col("fields")[name]).alias(f"a_{name}") for name in names])


def record_atoms(records: DataFrame) -> DataFrame:
    """Parse each record and break every rule field, those of its stays included, into atoms."""
    parsed = _header_atoms(records)
    stays_kind = F.when(F.col("stays_raw").isNotNull(), F.lit("array")).otherwise(
        json_kind(field_of(F.col("v"), "stay_dates")))
    return parsed.select(
        *[c for c in parsed.columns if c != "stays_raw"], F.when(F.col("record_ok"), stays_kind).alias("stay_dates_kind"),
        F.transform("stays_raw", _stay_atoms).alias("stays_a"))


@dataclass(frozen=True)
class OwnRule:
    """A caller's rule for records, or with ``for_stays`` for each stay.

    ``holds`` gives the condition as a column; a record or stay fails where it is false (not
    where it is null).  For records it is called without argument and may use the typed header
    columns (``hotel_id``, ``status``, ``arrival_date``, ...).  For stays it is called with the
    stay, a struct of its typed values and of ``stay``, the stay as delivered.
    """

    name: str
    holds: Callable[..., Column]
    message: str = "own rule failed"
    for_stays: bool = False

    def failure(self, *stay: Column) -> Column:
        error = error_struct(self.name, "stay_dates" if self.for_stays else "record", F.lit(None), F.lit(self.message))
        return F.when(~self.holds(*stay), error)


def _with_own_rules(checked: DataFrame, rules: Sequence[OwnRule]) -> DataFrame:
    """Add failures of own rules where the built-in ones found nothing."""
    clean = F.col("record_ok") & (F.size("header_errors") == 0)
    record = [rule.failure() for rule in rules if not rule.for_stays]
    stay_rules = [rule for rule in rules if rule.for_stays]
    if stay_rules:
        def check(s: Column) -> Column:
            errors = F.when(clean & s["is_valid"], F.array_compact(F.array(*[rule.failure(s) for rule in stay_rules]))
                            ).otherwise(s["errors"])
            return s.withField("errors", errors).withField("is_valid", s["is_valid"] & (F.size(errors) == 0))
        # Before the record's rules: a stay is checked whether or not those fail.
        checked = checked.withColumn("stays", F.transform("stays", check))
    if record:
        checked = checked.withColumn("header_errors", F.when(clean, F.array_compact(F.array(*record)))
                                     .otherwise(F.col("header_errors")))
    return checked


def failed_rules(rules: Sequence[OwnRule]) -> Column:
    """Names of the own rules that a validated record or any of its stays fails, in the order given."""
    codes = F.concat(F.transform("header_errors", lambda e: e["code"]), F.coalesce(
        F.flatten(F.transform("stays", lambda s: F.transform(s["errors"], lambda e: e["code"]))), F.array()))
    return F.array_intersect(F.array(*[F.lit(rule.name) for rule in rules]).cast("array<string>"), codes)


def validate(records: DataFrame, rules: Sequence[OwnRule] = ()) -> DataFrame:
    """Validate records; one row per record with errors, stays, route and content hash.

    ``rules`` are the caller's own, which run where the built-in ones find nothing wrong.
    Their failures count like built-in ones.

    The rule expressions are wide, so the job turns off Catalyst's constraint
    propagation for its session (it only infers extra filters and is quadratic in
    expression size), and the expression trees are built once per JVM and reused.
    It also lowers the size from which Spark splits generated code: Java doesn't
    compile methods of more than 8,000 bytes but interprets them, row by row.
    """
    spark = records.sparkSession
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    header_steps, stay_steps, route_steps = _steps(_jvm_key(spark))
    out = _header_atoms(records)
    for columns in header_steps:
        out = out.select(*columns)
    out = _with_checked_stays(out, stay_steps).withColumn("v", F.try_parse_json("record_json"))
    if rules:
        out = _computed_once(_with_own_rules(out, rules))
    for columns in route_steps:
        out = out.select(*columns)
    return out


def _computed_once(rows: DataFrame) -> DataFrame:
    """The same rows, from a generator: filters on its columns stay above it.

    Spark moves a filter below projections by repeating their expressions in it, so each filter
    on a validated record would run all the rules again.
    """
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))


def _jvm_key(spark) -> int:
    return id(spark.sparkContext._jsc)


@functools.lru_cache(maxsize=4)
def _steps(_jvm: int) -> tuple[list[list[Column]], list[list[Column]], list[list[Column]]]:
    """Column lists of the validation's projections: of headers, of stays, of whole records."""
    return _header_steps(), _stay_steps(), _route_steps()


def _header_steps() -> list[list[Column]]:
    base = [F.col(c) for c in (*RECORD_COLUMNS, "v", "record_ok", "stays_raw")]
    checks = header_checks(lambda name: Value.of(F.col(f"a_{name}")))
    typed_columns = [F.col(c) for c in (*HEADER_FIELDS, "source_name", "source_id")]
    typed = [*base, *[F.col(f"a_{name}") for name in HEADER_FIELDS], *[c.value.alias(c.field) for c in checks],
             _optional_text(Value.of(F.col("a_source_name"))).alias("source_name"),
             _optional_text(Value.of(F.col("a_source_id"))).alias("source_id"),
             F.when(F.col("record_ok"), F.coalesce(F.size("stays_raw"), F.lit(0))).alias("stay_count")]

    record_error = F.array(error_struct(
        "invalid_record", "record", F.col("record_json"),
        F.when(F.col("is_null"), F.lit("record is null"))
        .otherwise(F.lit("record is not a valid JSON object"))))
    field_errors = F.when(F.col("record_ok"), errors_of([c.given(F.col(c.field)) for c in checks])).otherwise(record_error)
    checked = [*base, *typed_columns, F.col("stay_count"), field_errors.alias("field_errors"),
               (F.col("arrival_date") < F.col("departure_date")).alias("arrival_ok"),
               (F.col("updated_at") >= F.col("created_at")).alias("updated_ok"),
               (F.col("record_ok") & (F.col("stay_count") > 0)).alias("stays_present")]

    clean_fields = F.col("record_ok") & (F.size("field_errors") == 0)
    arrival_ok, updated_ok, stays_present = F.col("arrival_ok"), F.col("updated_ok"), F.col("stays_present")
    logic_errors = some_of([
        (~arrival_ok, _logic_error(
            "arrival_not_before_departure", "arrival_date", _delivered(F.col("v"), "arrival_date"),
            "arrival_date must be before departure_date")),
        (~updated_ok, _logic_error(
            "updated_before_created", "updated_at", _delivered(F.col("v"), "updated_at"),
            "updated_at must not be before created_at"))])
    stays_error = F.when(F.col("record_ok") & ~stays_present, F.array(error_struct(
        "stays_missing", "stay_dates", _delivered(F.col("v"), "stay_dates"),
        F.lit("stay_dates must be a non-empty list"))))
    logic = [*[F.col(c) for c in RECORD_COLUMNS], F.col("record_ok"), F.col("stays_raw"), F.col("field_errors"),
             *typed_columns, F.col("stay_count"), F.when(clean_fields, arrival_ok).alias("arrival_ok"),
             F.when(clean_fields, updated_ok).alias("updated_ok"), stays_present,
             F.concat(F.col("field_errors"), F.when(clean_fields, logic_errors).otherwise(F.array()),
                      F.coalesce(stays_error, F.array())).alias("header_errors"),
             F.when(F.col("record_ok"), hashing.content_hash(F.col("v"))).alias("delivered_hash")]
    return [typed, checked, logic]


def _route_steps() -> list[list[Column]]:
    header_ok = F.col("record_ok") & (F.size("header_errors") == 0)
    valid_stays = F.coalesce(F.filter("stays", lambda s: s["is_valid"]), F.array())
    invalid_stays = F.coalesce(F.filter("stays", lambda s: ~s["is_valid"]), F.array())
    route = (F.when(~header_ok, F.lit("rejected"))
             .when(F.size(invalid_stays) > 0, F.lit("accepted_partial"))
             .otherwise(F.lit("accepted")))
    routed = [F.col("*"), header_ok.alias("header_ok"), route.alias("route"),
              valid_stays.alias("valid_stays"), invalid_stays.alias("invalid_stays")]
    hashed = [F.col("*"), F.when(F.col("header_ok"), hashing.record_hash(
        F.col("v"), F.col("valid_stays"), F.size("invalid_stays") == 0, F.col("delivered_hash"))).alias("reservation_hash")]
    return [routed, hashed]


STAGED_COLUMNS = RECORD_COLUMNS + ["record_ok", "header_ok", "route", *HEADER_FIELDS, "source_name",
                                   "source_id", "header_errors", "stays", "reservation_hash"]


def for_staging(validated: DataFrame) -> DataFrame:
    """The columns later steps need, each stay list held once (valid and invalid are filters).

    Only rejects are rebuilt from what was delivered, so fully accepted records leave that out.
    """
    whole = F.col("route") == "accepted"
    typed = F.transform("stays", lambda s: s.withField("stay", F.lit(None).cast("variant")))
    return validated.select(*STAGED_COLUMNS).withColumns({
        "record_json": F.when(~whole, F.col("record_json")), "stays": F.when(whole, typed).otherwise(F.col("stays"))})


def from_staging(staged: DataFrame) -> DataFrame:
    """Re-derive the stay splits and the record variant (parsed again only where it is used)."""
    return (staged
            .withColumn("valid_stays", F.coalesce(F.filter("stays", lambda s: s["is_valid"]), F.array()))
            .withColumn("invalid_stays", F.coalesce(F.filter("stays", lambda s: ~s["is_valid"]), F.array()))
            .withColumn("v", F.try_parse_json("record_json")))


def _optional_text(value: Value) -> Column:
    """Optional text field: the string, JSON text for other values, null when missing or null."""
    return (F.when(value.kind == "string", value.text)
            .when(value.kind.isin("missing", "null"), F.lit(None).cast("string"))
            .otherwise(value.json))


def routes(validated: DataFrame) -> DataFrame:
    """Route summary per record."""
    return validated.select(
        *RECORD_KEY, "route",
        F.size("valid_stays").alias("valid_stays"),
        F.size("invalid_stays").alias("invalid_stays"),
        F.when(F.col("route") == "accepted", 0).otherwise(1).alias("reject_rows"))


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("header_ok"))


def _rank(validated: DataFrame) -> list[str]:
    """The column with the file's place in its batch, if the batch has one."""
    return [c for c in validated.columns if c == "file_rank"]


def headers(validated: DataFrame) -> DataFrame:
    """Typed header row per accepted record, with lineage and content hash."""
    return accepted(validated).select(
        "hotel_id", "reservation_id", "status", "arrival_date", "departure_date",
        "source_name", "source_id", "created_at", "updated_at",
        F.col("file_name").alias("source_filename"), "modified_at", "source_pos",
        "reservation_hash", *_rank(validated))


def stay_rows(validated: DataFrame) -> DataFrame:
    """Typed row per valid stay of each accepted record, with both hashes."""
    rows = accepted(validated).select(
        F.col("file_name").alias("source_filename"), "modified_at", "source_pos",
        "hotel_id", "reservation_id", "created_at", "updated_at", "reservation_hash", *_rank(validated),
        F.explode("valid_stays").alias("s"))
    return rows.select(
        "source_filename", "modified_at", "source_pos", F.col("s.stay_index").alias("stay_index"),
        "hotel_id", "reservation_id",
        "s.start_date", "s.end_date", "s.room_type_id", "s.room_type_name",
        "s.number_of_adults", "s.number_of_children", "s.revenue_gross_amount",
        "s.revenue_net_amount", "s.fnb_gross_amount", "s.fnb_net_amount",
        "created_at", "updated_at", "reservation_hash",
        F.col("s.stay_hash").alias("stay_date_hash"), *_rank(validated))


def rejects(validated: DataFrame) -> DataFrame:
    """Quarantine rows: full rejects (header failed) and partial rejects (invalid stays).

    The payload is the record's JSON with ``stay_dates`` replaced by
    ``{stay, errors}`` wrappers: every stay for a full reject (errors null on
    valid ones), only the invalid stays for a partial reject.  Top-level errors
    are the header errors for a full reject and an empty list for a partial one.
    """
    full, unusable = ~F.col("header_ok"), ~F.col("record_ok")
    wrapped = F.when(full, F.transform("stays", lambda s: F.struct(
        s["stay"].alias("stay"), F.when(~s["is_valid"], s["errors"]).alias("errors")))
    ).otherwise(F.transform("invalid_stays", lambda s: F.struct(s["stay"].alias("stay"), s["errors"].alias("errors"))))
    rows = validated.where(full | (F.col("route") == "accepted_partial")).select(
        *RECORD_KEY, F.when(full, F.lit("full")).otherwise(F.lit("partial")).alias("reject_kind"),
        F.when(unusable, F.coalesce(F.col("record_json"), F.lit("null")))
        .otherwise(hashing.replace_stays_json(F.col("v"), wrapped)).alias("rejected_row"),
        F.when(full, F.col("header_errors")).otherwise(F.array()).alias("errors"),
        F.when(full, F.coalesce(F.size("stays"), F.lit(0))).otherwise(F.size("invalid_stays")).alias("wrapped_stays"),
        F.size("invalid_stays").alias("stay_error_count"), *_rank(validated))
    return rows.select(
        *RECORD_KEY, "reject_kind", "rejected_row",
        F.to_json(F.transform("errors", lambda e: F.struct(
            e["message"].alias("message"), e["field_name"].alias("field_name"),
            e["value"].alias("value"), e["metadata"].alias("metadata"), e["code"].alias("code"))))
        .alias("validation_errors"),
        F.size("errors").alias("top_level_errors"),
        "wrapped_stays", "stay_error_count", *_rank(validated))
