"""Validation rules as column expressions over JSON values (``VariantType``).

A delivered value keeps its JSON type in a variant, so the rules can tell a
missing key from a JSON ``null`` and from a number where text is required.
Every rule builder returns a :class:`Check`: whether the value passes, its typed
value, and an error struct for the error list.  Nothing runs per row in Python;
the rules compose into ordinary projections and ``transform`` lambdas.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomledger.functions.text import is_blank, strip, whole_number_to_int

# The reservation statuses a record may carry (exact, case-sensitive).
STATUSES = ["provisional", "waiting_list", "confirmed", "cancelled", "no_show",
            "checked_in", "checked_out"]

# Default text patterns: year-month-day with one- or two-digit month and day,
# and the same followed by hour:minute:second and one to six fraction digits.
DATE_PATTERN = "yyyy-M-d"
TIMESTAMP_PATTERN = "yyyy-M-d H:m:s.SSSSSS"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\.[0-9]{1,6}$"
DECIMAL_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
MONEY_TYPE = "decimal(18,2)"


@dataclass
class Value:
    """A JSON value broken into atoms that the rules read: kind, text and JSON form.

    Build the atoms once with :func:`atoms` (one projection or one ``transform``
    step) and let every rule refer to them, instead of re-deriving them inside
    each rule.
    """

    kind: Column
    text: Column
    json: Column

    @staticmethod
    def of(atoms_struct: Column) -> "Value":
        return Value(atoms_struct["kind"], atoms_struct["text"], atoms_struct["json"])

    def shown(self) -> Column:
        """The value as an error reports it: strings bare, other JSON as JSON."""
        return F.when(self.kind == "string", self.text).otherwise(self.json)


def atoms(value: Column) -> Column:
    """``struct(kind, text, json)`` of a variant (see :func:`json_kind`).

    ``text`` is set for JSON strings, ``json`` (the value serialised) for
    everything else, so the common string fields are not serialised twice.
    """
    return bound(F.struct(value.alias("value"), F.schema_of_variant(value).alias("schema")),
                 lambda v: _atoms(v["value"], v["schema"]))


def column_atoms(value: Column) -> Column:
    """:func:`atoms` for a column of its own, which Spark compiles; inside ``transform`` it interprets them."""
    return _atoms(value, F.schema_of_variant(value))


def _atoms(value: Column, schema: Column) -> Column:
    is_text = schema == "STRING"
    return F.struct(_kind(schema).alias("kind"),
                    F.when(is_text, F.try_variant_get(value, "$", "string")).alias("text"),
                    F.when(~F.coalesce(is_text, F.lit(False)), F.to_json(value)).alias("json"))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it.

    Inside ``transform`` lambdas Spark computes an expression anew at each place that names it.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


@dataclass
class Check:
    """One rule applied to one field."""

    field: str
    code: str
    ok: Column
    value: Column
    raw: Value
    message: Column
    params: dict
    required: bool = True

    def given(self, value: Column) -> "Check":
        """The same check where its typed value, null if the rule fails, is computed already."""
        ok = value.isNotNull()
        return replace(self, value=value, ok=ok if self.required else (self.raw.kind == "missing") | ok)

    def error(self) -> Column:
        """The error struct to report when the rule fails."""
        return error_struct(self.code, self.field, self.raw.shown(), self.message, self.params)

    def optional(self) -> "Check":
        """The same rule, passing when the key is absent."""
        return replace(self, ok=(self.raw.kind == "missing") | self.ok, required=False)


def error_struct(code: str, field: str, value: Column, message: Column, params: dict | None = None) -> Column:
    meta = F.create_map(*[x for k, v in (params or {}).items() for x in (F.lit(k), F.lit(str(v)))]) \
        if params else F.lit(None).cast("map<string,string>")
    return F.struct(F.lit(code).alias("code"), F.lit(field).alias("field_name"),
                    value.cast("string").alias("value"), message.alias("message"),
                    meta.alias("metadata"))


def field_of(record: Column, name: str) -> Column:
    """A key of a JSON object as a variant; SQL null when the key is absent."""
    return F.try_variant_get(record, f"$.{name}", "variant")


def json_kind(value: Column) -> Column:
    """missing, null, string, number, boolean, object or array."""
    return bound(F.schema_of_variant(value), _kind)


def _kind(schema: Column) -> Column:
    return (F.when(schema.isNull(), F.lit("missing"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema == "VOID", F.lit("null"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("number")))


def _presence_message(kind: Column, expected: str) -> Column:
    return (F.when(kind == "missing", F.lit("is required"))
            .when(kind == "null", F.lit("must not be null"))
            .otherwise(F.concat(F.lit(f"must be {expected}, got "), kind)))


def check_string(value: Value, field: str, allow_blank: bool = False,
                 allowed: list[str] | None = None) -> Check:
    """A JSON string; optionally non-blank and one of ``allowed`` (exact match, untrimmed)."""
    kind, text = value.kind, value.text
    ok = kind == "string"
    message = _presence_message(kind, "a string")
    if not allow_blank:
        ok = ok & ~is_blank(text)
        message = F.when(kind == "string", F.lit("must not be blank")).otherwise(message)
    params = {}
    if allowed is not None:
        ok = ok & text.isin(allowed)
        params = {"allowed_values": ",".join(allowed)}
        message = F.when((kind == "string") & ~is_blank(text),
                         F.lit("must be one of " + ", ".join(allowed))).otherwise(message)
    code = "not_allowed_value" if allowed is not None else "invalid_string"
    ok = F.coalesce(ok, F.lit(False))
    return Check(field, code, ok, F.when(ok, text), value, message, params)


def check_int(value: Value, field: str, min_value: int | None = None,
              max_value: int | None = None) -> Check:
    """An integer: JSON integers, JSON fractions truncated toward zero, or whole-number text.

    Booleans, null, blank text and fractional text fail; so do values outside int.
    """
    kind, text = value.kind, value.text
    from_number = value.json.try_cast("double").try_cast("int")
    from_text = whole_number_to_int(text)
    number = F.when(kind == "number", from_number).when(kind == "string", from_text)
    ok = number.isNotNull()
    if min_value is not None:
        ok = ok & (number >= min_value)
    if max_value is not None:
        ok = ok & (number <= max_value)
    message = (F.when(kind.isin("number", "string") & number.isNull(), F.lit("must be an integer"))
               .when(number.isNotNull(), F.lit(f"must be between {min_value} and {max_value}"))
               .otherwise(_presence_message(kind, "an integer")))
    ok = F.coalesce(ok, F.lit(False))
    return Check(field, "invalid_int", ok, F.when(ok, number), value, message,
                 {"min_value": min_value, "max_value": max_value})


def check_number(value: Value, field: str, min_value=None, max_value=None) -> Check:
    """A finite number or numeric text (optional exponent), as ``decimal(18,2)`` half up.

    NaN and infinity in any spelling, blank text, booleans and null fail, and so
    does a number that does not fit ``decimal(18,2)``.
    """
    kind = value.kind
    stripped = strip(value.text)
    amount = (F.when(kind == "number", value.json.try_cast(MONEY_TYPE))
              .when((kind == "string") & stripped.rlike(DECIMAL_SHAPE), stripped.try_cast(MONEY_TYPE)))
    ok = amount.isNotNull()
    if min_value is not None:
        ok = ok & (amount >= min_value)
    if max_value is not None:
        ok = ok & (amount <= max_value)
    message = (F.when(kind.isin("number", "string"), F.lit("must be a finite number"))
               .otherwise(_presence_message(kind, "a number")))
    ok = F.coalesce(ok, F.lit(False))
    return Check(field, "invalid_number", ok, F.when(ok, amount), value, message,
                 {"min_value": min_value, "max_value": max_value})


def check_boolean(value: Value, field: str) -> Check:
    """A JSON boolean, or the text true / false in any case with padding."""
    kind = value.kind
    word = F.lower(strip(value.text))
    parsed = (F.when(kind == "boolean", value.json == "true")
              .when(word == "true", F.lit(True)).when(word == "false", F.lit(False)))
    ok = F.coalesce(parsed.isNotNull(), F.lit(False))
    return Check(field, "invalid_boolean", ok, parsed, value,
                 F.when(kind == "string", F.lit("must be true or false"))
                 .otherwise(_presence_message(kind, "a boolean")), {})


def parse_date_text(text: Column, pattern: str = DATE_PATTERN, shape: str | None = DATE_SHAPE) -> Column:
    """Date text to a date by ``pattern``; null when it does not match or is not a real date."""
    parsed = (text.try_cast("date") if (pattern, shape) == (DATE_PATTERN, DATE_SHAPE)
              else F.try_to_timestamp(text, F.lit(pattern)).cast("timestamp_ntz").cast("date"))
    guarded = text.rlike(shape) if shape else F.lit(True)
    return F.when(guarded, parsed)


def parse_timestamp_text(text: Column, shape: str | None = TIMESTAMP_SHAPE) -> Column:
    """Timestamp text to ``timestamp_ntz`` (microseconds); null when it does not match.

    Read without a time zone, so hours that a zone skips in spring stay as they are.
    """
    parsed = text.try_cast("timestamp_ntz")
    guarded = text.rlike(shape) if shape else F.lit(True)
    return F.when(guarded, parsed)


def check_date(value: Value, field: str, pattern: str = DATE_PATTERN, shape: str = DATE_SHAPE,
               min_date=None, max_date=None) -> Check:
    """A JSON string holding a real calendar date in ``pattern``; inclusive bounds."""
    parsed = parse_date_text(value.text, pattern, shape)
    ok = parsed.isNotNull()
    if min_date is not None:
        ok = ok & (parsed >= F.lit(min_date))
    if max_date is not None:
        ok = ok & (parsed <= F.lit(max_date))
    ok = F.coalesce(ok, F.lit(False))
    message = F.when(value.kind == "string", F.lit(f"must be a date like {pattern}")) \
        .otherwise(_presence_message(value.kind, "a date string"))
    return Check(field, "invalid_date", ok, F.when(ok, parsed), value, message, {"pattern": pattern})


def check_timestamp(value: Value, field: str, pattern: str = TIMESTAMP_PATTERN,
                    shape: str = TIMESTAMP_SHAPE, min_ts=None, max_ts=None) -> Check:
    """A JSON string holding a real date and time in ``pattern``; inclusive bounds."""
    parsed = parse_timestamp_text(value.text, shape)
    ok = parsed.isNotNull()
    if min_ts is not None:
        ok = ok & (parsed >= F.lit(min_ts))
    if max_ts is not None:
        ok = ok & (parsed <= F.lit(max_ts))
    ok = F.coalesce(ok, F.lit(False))
    message = F.when(value.kind == "string", F.lit(f"must be a timestamp like {pattern}")) \
        .otherwise(_presence_message(value.kind, "a timestamp string"))
    return Check(field, "invalid_timestamp", ok, F.when(ok, parsed), value, message, {"pattern": pattern})


def errors_of(checks) -> Column:
    """Failing checks' errors in rule order (empty array when all pass)."""
    return some_of([(~c.ok, c.error()) for c in checks])


def some_of(errors: Sequence[tuple[Column, Column]]) -> Column:
    """Of (condition, error) pairs those errors whose condition holds; their list is only built if there is one."""
    listed = F.array_compact(F.array(*[F.when(failed, error) for failed, error in errors]))
    return F.when(functools.reduce(operator.or_, [failed for failed, _ in errors]), listed).otherwise(F.array())
