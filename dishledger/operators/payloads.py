"""Parse and validate JSON payloads against a declared schema.

Every scalar is first read as a string and then matched against the regex for its type. This accepts
quoted numbers and distinguishes a missing value (null) from an invalid one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, to_json, when

from dishledger.functions.json_text import (
    parse_variant,
    parse_json_strict,
    quote_long_numbers,
    unwrap_parsed_json,
)
from dishledger.functions.money import AMOUNT_TYPE

VALID = "sound"
NOT_JSON = "not_json"
BAD_FIELD = "bad_field"


@dataclass(frozen=True)
class ScalarType:
    """A SQL type and the regex (`spelling`) that a JSON value must match to be cast to it."""

    sql_type: str
    spelling: str | None = None


TEXT = ScalarType("string")
TIME = ScalarType(
    "timestamp_ntz", r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
)
INT = ScalarType("int", r"-?\d+")
MONEY = ScalarType(AMOUNT_TYPE, r"[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d{1,3})?")


@dataclass(frozen=True)
class Field:
    """A payload field: either a scalar or an array of objects with nested fields.

    `path` is the JSON key, or `key.inner_key`; it defaults to the column name. An invalid value in
    an `extra` field becomes null without invalidating the payload.
    """

    column: str
    kind: ScalarType | tuple[Field, ...]
    path: str | None = None
    extra: bool = False

    @property
    def keys(self) -> list[str]:
        """The segments of the field's JSON path."""
        return (self.path or self.column).split(".")

    @property
    def is_list(self) -> bool:
        """Whether the value is an array of objects."""
        return not isinstance(self.kind, ScalarType)

    @property
    def definition(self) -> str:
        """The column's DDL definition."""
        if not self.is_list:
            return f"{self.column} {self.kind.sql_type}"
        return f"{self.column} array<struct<{', '.join(item.definition for item in self.kind)}>>"


def parse_payloads(rows: DataFrame, column: str, fields: Sequence[Field]) -> DataFrame:
    """Parse the JSON in `column`, adding a typed column for each field and a `verdict`.

    The verdict is `not_json` unless the text is exactly one JSON object, `bad_field` if a non-null
    field does not match its type, and otherwise `sound`. Invalid values become null.
    """
    schema = _string_schema_ddl(fields)
    json = col("_json")
    first_pass = col("_first")
    parsed = col("_parsed")

    # Reparse only the few payloads that fail, from a canonical copy. This separates syntax errors
    # from schema mismatches and lets a duplicate key's last value override an invalid first one.
    canonical = to_json(parse_variant(json))
    fallback = parse_json_strict(when(canonical.startswith("{"), canonical), schema)

    schema_mismatch = "_parsed.corrupt is not null"
    has_invalid_list = (
        schema_mismatch if any(field.is_list for field in fields) else "false"
    )
    verdict = f"""case
        when {has_invalid_list} then '{BAD_FIELD}'
        when _text is null then '{NOT_JSON}'
        when {_any_cast_failed_sql(fields, "_text", "_typed")} then '{BAD_FIELD}'
        else '{VALID}' end"""

    # The `inline` generator blocks predicate pushdown, which would repeat the parsing per filter.
    return (
        rows.withColumn("_json", quote_long_numbers(col(column), _money_keys(fields)))
        .withColumn("_first", parse_json_strict(json, schema))
        .withColumn(
            "_parsed",
            when(first_pass["corrupt"].isNull(), first_pass).otherwise(fallback),
        )
        .withColumn("_text", unwrap_parsed_json(parsed))
        .withColumn("_typed", expr(_typed_struct_sql(fields, "_text")))
        .select(
            *rows.columns,
            expr(f"inline(array(struct(_typed.*, {verdict} as verdict)))"),
        )
    )


def _money_keys(fields: Sequence[Field]) -> set[str]:
    scalar_keys = {field.keys[-1] for field in fields if field.kind == MONEY}
    return scalar_keys.union(
        *(_money_keys(field.kind) for field in fields if field.is_list)
    )


def _string_schema_ddl(fields: Sequence[Field]) -> str:
    """Build the payload's DDL schema with every scalar typed as a string."""
    field_ddls = []
    for field in fields:
        key, *inner_keys = field.keys
        sql_type = (
            f"array<struct<{_string_schema_ddl(field.kind)}>>"
            if field.is_list
            else "string"
        )
        for inner_key in reversed(inner_keys):
            sql_type = f"struct<`{inner_key}` {sql_type}>"
        field_ddls.append(f"`{key}` {sql_type}")
    return ", ".join(field_ddls)


def _field_path_sql(parent: str, field: Field) -> str:
    return parent + "".join(f".`{key}`" for key in field.keys)


def _typed_struct_sql(fields: Sequence[Field], parent: str) -> str:
    """Build SQL that casts the string fields of `parent` to their declared types."""
    struct_args = []
    for field in fields:
        value = raw_value = _field_path_sql(parent, field)
        if field.is_list:
            value = f"transform({raw_value}, item -> {_typed_struct_sql(field.kind, 'item')})"
        elif field.kind.spelling:
            matches_pattern = f"{raw_value} rlike r'^{field.kind.spelling}\\z'"
            value = f"if({matches_pattern}, try_cast({raw_value} as {field.kind.sql_type}), null)"
        struct_args.append(f"'{field.column}', {value}")
    return f"named_struct({', '.join(struct_args)})"


def _any_cast_failed_sql(
    fields: Sequence[Field], raw_struct: str, typed_struct: str
) -> str:
    """Build SQL that is true if any non-null value in `raw_struct` is null in `typed_struct`."""
    conditions = []
    for field in fields:
        raw_value = _field_path_sql(raw_struct, field)
        value = f"{typed_struct}.`{field.column}`"
        if field.is_list:
            is_invalid = f"item is null or {_any_cast_failed_sql(field.kind, 'item', 'converted')}"
            flags = f"zip_with({raw_value}, {value}, (item, converted) -> {is_invalid})"
            conditions.append(f"array_contains({flags}, true)")
        elif field.kind.spelling and not field.extra:
            conditions.append(f"({raw_value} is not null and {value} is null)")
    return " or ".join(conditions) or "false"
