"""Content hashes of delivered records and stays.

A version's identity is the SHA-256 (lowercase hex) of its JSON with keys sorted
at every level, compact separators, non-ASCII characters unescaped and values as
delivered (a string ``"100"`` differs from the number ``100``).  Variant objects
keep their keys sorted, so ``to_json`` of a variant is that canonical form; two
spellings of one number (``2.70`` and ``2.7``) serialise alike.  Unknown keys
take part; ``stay_dates`` holds only the valid stays, in delivered order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_hash(value: Column) -> Column:
    """SHA-256 hex of a JSON value in canonical form."""
    return F.sha2(F.to_json(value), 256)


def _without_stays(record: Column) -> Column:
    as_map = F.try_variant_get(record, "$", "map<string,variant>")
    return F.map_filter(as_map, lambda k, _: k != "stay_dates")


def with_stays(record: Column, stays: Column) -> Column:
    """The record as a variant object with ``stay_dates`` replaced by ``stays`` (array)."""
    return F.to_variant_object(F.map_concat(
        _without_stays(record),
        F.create_map(F.lit("stay_dates"), F.to_variant_object(stays))))


def record_hash(record: Column, valid_stays: Column, all_stays_valid: Column, delivered_hash: Column) -> Column:
    """Hash of the accepted version: the record with only its valid stays, in order.

    When every stay is valid that is ``delivered_hash``, the record's own; only records
    that lost stays are rebuilt.
    """
    rebuilt = content_hash(with_stays(record, F.transform(valid_stays, lambda s: s["stay"])))
    return F.when(all_stays_valid, delivered_hash).otherwise(rebuilt)


def replace_stays_json(record: Column, wrapped: Column) -> Column:
    """JSON text of the record with ``stay_dates`` replaced by ``wrapped`` structs."""
    return F.to_json(with_stays(record, wrapped))
