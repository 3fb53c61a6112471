"""Strict JSON parsing.

Spark's JSON functions stop after the first value and ignore the rest. To detect trailing text,
these parsers wrap the input in an array and check that parsing reaches a final sentinel element.
The sentinel is random, so an input that closes the array itself cannot forge it.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    flatten,
    from_json,
    get,
    get_json_object,
    is_variant_null,
    lit,
    lower,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    to_json,
    try_parse_json,
    when,
    zip_with,
)

_SENTINEL = f"mark_{uuid4().hex[:16]}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Matches a fractional number that exceeds the 15-digit precision of a double.
_LONG_FRACTION_PATTERN = r"[:,\[]-?(?=\d+\.)[\d.]{17}"
_LONG_NUMBER_PATTERN = r"(?=[-.\d]{16})-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"

# Options for `to_json` and the JSON writer that preserve nulls and microseconds.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def parse_json_strict(text: Column, fields_ddl: str) -> Column:
    """Parse a JSON object with the schema `fields_ddl`; extract it with `unwrap_parsed_json`.

    The result's `corrupt` field is set on a syntax error or a schema mismatch.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    schema = (
        f"{_SENTINEL} array<struct<{fields_ddl}, {_SENTINEL} boolean>>, corrupt string"
    )
    return from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def unwrap_parsed_json(parsed: Column) -> Column:
    """Extract the object from `parse_json_strict`; null unless the text was exactly one object."""
    elements = parsed[_SENTINEL]
    return when((size(elements) == 2) & get(elements, 1)[_SENTINEL], get(elements, 0))


def parse_variant(text: Column) -> Column:
    """Parse text as a variant; null unless it is exactly one JSON value."""

    def is_single_value(elements: Column) -> Column:
        return (size(elements) == 2) & (
            get(elements, 1).try_cast("string") == _SENTINEL
        )

    wrapped = concat(lit("["), text, lit(f',"{_SENTINEL}"]'))
    values = try_parse_json(wrapped).cast("array<variant>")
    return get(flatten(F.filter(array(values), is_single_value)), 0)


def quote_long_numbers(text: Column, keys: Collection[str]) -> Column:
    """Quote numeric values of `keys` that would lose precision when parsed as doubles."""
    if not keys:
        return text
    key_regex = "|".join(map(re.escape, sorted(keys)))
    return regexp_replace(
        text, rf'("(?:{key_regex})"\s*+:\s*+)({_LONG_NUMBER_PATTERN})', '$1"$2"'
    )


def json_type_name(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    scalar_type = lower(schema_of_variant(value))
    return (
        when(is_variant_null(value), "null")
        .when(_is_object(value), "object")
        .when(value.try_cast("array<struct<>>").isNotNull(), "array")
        .when(scalar_type == "string", "string")
        .when(scalar_type == "boolean", "boolean")
        .otherwise("number")
    )


def parse_json_array(text: Column) -> Column:
    """Split a JSON array into one JSON string per element; null unless the text is one array.

    Objects are extracted with `from_json`, which preserves key order and distinguishes 4.0 from 4.
    It parses fractional numbers as doubles, though, so an object that would lose precision is
    serialized from its variant instead.
    """

    def serialize_element(element_json: Column, variant: Column) -> Column:
        variant_json = to_json(variant)
        is_lossless_object = _is_object(variant) & ~variant_json.rlike(
            _LONG_FRACTION_PATTERN
        )
        return when(is_lossless_object, _unescape_emoji(element_json)).otherwise(
            variant_json
        )

    variants = parse_variant(text).try_cast("array<variant>")
    return zip_with(from_json(text, "array<string>"), variants, serialize_element)


def _is_object(value: Column) -> Column:
    return value.try_cast("struct<>").isNotNull()


def _unescape_emoji(json: Column) -> Column:
    """Unescape the surrogate pairs that `from_json` escapes when it returns objects as strings."""
    other_escapes_doubled = regexp_replace(json, r"\\\\|\\(?!uD[89A-F])", "$0$0")
    quotes_escaped = replace(other_escapes_doubled, lit('"'), lit('\\"'))
    decoded = get_json_object(concat(lit('["'), quotes_escaped, lit('"]')), "$[0]")
    return when(json.contains("\\uD"), decoded).otherwise(json)
