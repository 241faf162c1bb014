"""Validate and parse the JSON payloads and headers of Kafka messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    is_valid_utf8,
    lit,
    map_entries,
    regexp_replace,
    schema_of_variant,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StringType, StructType

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A parser may reformat or reject any number other than a short integer. The pattern matches the
# next such number outside string literals; group 1 captures the text before it.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SHORT_INTEGER = r"(?:0|-?[1-9]\d{0,18}+)(?![\d.eE])"
_LOSSY_NUMBER_PATTERN = (
    rf'\G((?:[^"\d-]++|{_STRING}|{_SHORT_INTEGER})*+)(-?\d[\d.eE+-]*+)'
)
# These numbers are quoted and prefixed with this arbitrary marker so that parsing preserves them.
_NUMBER_MARKER = "7c1f9e52b4d8a036number"


def payload_defect(payload: Column) -> Column:
    """Return why a payload is not a single JSON object: invalid_utf8, invalid_json or not_object.

    Valid and null payloads return null. Spark's JSON reader ignores anything after the first
    value, so the payload is wrapped in an array with its own hash appended as a sentinel: the
    hash is the second element only if the payload is a single, complete value. Long digit
    sequences are truncated for this check, because the parser limits their length but JSON does not.
    """
    text = payload.cast("string")
    truncated = regexp_replace(text, r"(\d{100})\d++", "$1")
    sentinel = xxhash64(payload).cast("string")
    wrapped = concat(lit("["), truncated, lit(","), sentinel, lit("]"))
    trailing_values = F.slice(from_json(wrapped, "array<string>", _STRICT_JSON), 2, 2)
    return (
        when(payload.isNull(), None)
        .when(~is_valid_utf8(text), "invalid_utf8")
        .when(~trailing_values.eqNullSafe(array(sentinel)), "invalid_json")
        .when(~text.rlike(r"^\s*\{"), "not_object")
    )


def parse_json_fields(payload: Column, schema: StructType) -> Column:
    """Parse a JSON object into a struct, dropping fields that are not in `schema`.

    Field names are case-sensitive. Integer fields accept only JSON integers and are null
    otherwise. String fields accept any value as its JSON text, with numbers preserved verbatim
    at any depth; only the whitespace between tokens in a nested value is dropped.
    """
    parsed = array(from_json(_mark_numbers(payload), schema, _STRICT_JSON))
    return transform(parsed, lambda fields: _unmark_numbers(fields, schema))[0]


def _mark_numbers(payload: Column) -> Column:
    return regexp_replace(
        payload.cast("string"), _LOSSY_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"'
    )


def _unmark_numbers(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = (
            _unmark_numbers(value[f.name], f.dataType).alias(f.name) for f in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, StringType):
        unmarked = regexp_replace(
            value, f'^{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*)"', "$1"
        )
        return when(value.contains(_NUMBER_MARKER), unmarked).otherwise(value)
    return value


def get_string_field(payload: Column, name: str) -> Column:
    """Return a top-level field if it is a JSON string, otherwise null."""
    value = from_json(_mark_numbers(payload), f"`{name}` variant", _STRICT_JSON)[name]
    text = value.cast("string")
    return when(
        (schema_of_variant(value) == "STRING") & ~text.startswith(_NUMBER_MARKER), text
    )


def get_top_level_fields(payload: Column) -> Column:
    """Return an object's fields as an ordered array of (key, value). JSON nulls become SQL nulls."""
    return map_entries(
        from_json(_mark_numbers(payload), "map<string,string>", _STRICT_JSON)
    )


def get_last_header(headers: Column, name: str) -> Column:
    """Return the value of the last `name` header as an unvalidated string, or null if absent."""
    matching = F.filter(headers, lambda header: header["key"] == name)
    return try_element_at(matching, lit(-1))["value"].cast("string")
