"""Strict JSON parsing built on ``from_json``.

By default, ``from_json`` accepts single quotes and ``NaN``, ignores trailing content after the
first value, coerces any value to a string if the schema asks for one, and allows duplicate map keys.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    map_values,
    reverse,
    schema_of_variant,
    size,
    transform,
    when,
    xxhash64,
)

_SENTINEL_FIELD = "end_of_text"
_CORRUPT_RECORD_COLUMN = "damaged_text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def _parse(text: Column, schema: str) -> Column:
    """Call ``from_json`` with non-standard JSON syntax disabled."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, binding it to a lambda variable to avoid re-evaluation."""
    return transform(array(value), func)[0]


def _parse_single_object(text: Column, object_type: str) -> Column:
    """Parse exactly one JSON object; return null for any other input.

    The text is wrapped in an array and followed by a sentinel element containing its hash. The
    parser reaches the sentinel only if the object is complete and has no trailing content.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(
        lit('{"parts":['), text, lit(f',{{"{_SENTINEL_FIELD}":"'), sentinel, lit('"}]}')
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        has_sentinel = get(parsed["parts"], 1)[_SENTINEL_FIELD] == sentinel
        return when(
            has_sentinel & parsed[_CORRUPT_RECORD_COLUMN].isNull(),
            get(parsed["parts"], 0),
        )

    schema = f"parts array<{object_type}>, {_CORRUPT_RECORD_COLUMN} string"
    return _evaluate_once(_parse(wrapped, schema), unwrap_if_valid)


def object_fields(text: Column, fields_ddl: str) -> Column:
    """Parse exactly one JSON object into a struct; return null for any other input.

    ``fields_ddl`` declares string or variant fields. String fields accept any value as text. For
    duplicate keys, the last value is kept.
    """
    return _parse_single_object(text, f"struct<{fields_ddl}, {_SENTINEL_FIELD} string>")


def object_members(text: Column) -> Column:
    """Parse exactly one JSON object into a string map; return null for any other input.

    Strings are unquoted and other values become compact JSON. For duplicate keys, the last value
    is kept.
    """
    return _deduplicate_keys(_parse_single_object(text, "map<string, string>"))


def _deduplicate_keys(parsed: Column) -> Column:
    """Keep only the last entry for each key in a map parsed from JSON."""

    def keep_last_entries(members: Column) -> Column:
        keys, count = map_keys(members), size(members)
        last_entries = F.filter(
            map_entries(members),
            lambda entry, index: array_position(reverse(keys), entry["key"])
            == count - index,
        )
        has_duplicates = size(array_distinct(keys)) < count
        return when(has_duplicates, map_from_entries(last_entries)).otherwise(members)

    return _evaluate_once(parsed, keep_last_entries)


def is_string(value: Column) -> Column:
    """Check whether a variant holds a JSON string."""
    return schema_of_variant(value) == "STRING"


def has_object_member(text: Column, name: str) -> Column:
    """Check whether member ``name`` is a nested object. JSON-encoded strings do not count."""
    return _parse(text, f"{name} struct<{_SENTINEL_FIELD} string>")[name].isNotNull()


def _variant_members(text: Column) -> Column:
    return _deduplicate_keys(_parse(text, "map<string, variant>"))


def integer_members(text: Column) -> Column:
    """Parse a JSON object into a map; return null unless all values are unquoted integers or null."""
    schema = "map<string, bigint>"

    def is_integer_or_null(value: Column) -> Column:
        return value.isNull() | schema_of_variant(value).isin("BIGINT", "VOID")

    def cast_if_all_integers(members: Column) -> Column:
        return when(
            forall(map_values(members), is_integer_or_null), members.cast(schema)
        )

    # The fast path fails on an invalid value even if a later duplicate key overrides it.
    fast_path = _deduplicate_keys(_parse(text, schema))
    return coalesce(
        fast_path, _evaluate_once(_variant_members(text), cast_if_all_integers)
    )


def string_members(text: Column) -> Column:
    """Return a map of the string-valued members of a JSON object."""
    strings = map_filter(_variant_members(text), lambda _, value: is_string(value))
    return strings.cast("map<string, string>")
