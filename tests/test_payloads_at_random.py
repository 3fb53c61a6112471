"""Fuzz the payload parser against a Python reference with synthetic, randomly corrupted JSON."""

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from dishledger.operators.payloads import INT, MONEY, TEXT, TIME, parse_payloads
from dishledger.sources.staging import DELIVERIES, EVENTS, ORDERS, RESTAURANTS

VALID_VALUES_BY_TYPE = {
    TEXT: ['"a"', '"Юля 🍕"', r'"\"\\é\n"', '""'],
    INT: ["5", '"-12"', "0", "2147483647"],
    MONEY: ["7", "10.005", '"-0.125"', "999999999999.99", "1.5e3"],
    TIME: ['"2024-02-29 10:00:00"', '"2024-12-31T23:59:59.999999"'],
}
ARBITRARY_JSON_VALUES = [
    "null",
    "true",
    "4.0",
    '"x"',
    '""',
    "[]",
    "{}",
    "[1]",
    "[{}]",
    '{"id": []}',
    "1e15",
]


class SchemaMismatchError(Exception):
    pass


def document(rng, fields):
    members = []
    for field in rng.choices(fields, k=rng.randint(0, len(fields) + 1)):
        if field.is_list:
            items = [document(rng, field.kind) for _ in range(rng.randrange(3))]
            value = f"[{', '.join(items)}]"
        else:
            value = rng.choice(VALID_VALUES_BY_TYPE[field.kind])
        for key in reversed(field.keys[1:]):
            value = f'{{"{key}": {value}}}'
        value = rng.choice(ARBITRARY_JSON_VALUES) if rng.random() < 0.12 else value
        members.append(f'"{field.keys[0]}": {value}')
    return (
        rng.choice(ARBITRARY_JSON_VALUES)
        if rng.random() < 0.04
        else f"{{{', '.join(members)}}}"
    )


def corrupt(rng, text):
    pos = rng.randrange(len(text) + 1)
    return (
        text[:pos]
        + rng.choice(["", *'{}[]",: 0'])
        + text[pos + rng.choice([0, 1, 999]) :]
    )


def parse_scalar(field_type, value):
    if field_type is TEXT:
        return True
    if not isinstance(value, str) or not re.fullmatch(field_type.spelling, value):
        raise SchemaMismatchError
    try:
        if field_type is TIME:
            return datetime.fromisoformat(value)
        number = Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
    except (ValueError, ArithmeticError) as error:
        raise SchemaMismatchError from error
    if not (-(2**31) <= number < 2**31 if field_type is INT else abs(number) < 10**12):
        raise SchemaMismatchError
    return number


def parse_object(fields, parent):
    if not isinstance(parent, dict):
        raise SchemaMismatchError
    return [parse_field(field, parent) for field in fields]


def parse_field(field, value):
    for key in field.keys:
        value = value.get(key) if isinstance(value, dict) else None
    if value is None:
        return None
    if field.is_list:
        if not isinstance(value, list):
            raise SchemaMismatchError
        return [parse_object(field.kind, item) for item in value]
    try:
        return parse_scalar(field.kind, value)
    except SchemaMismatchError:
        if field.extra:
            return None
        raise


def parse_payload_in_python(fields, text):
    try:
        value = json.loads(text, parse_int=str, parse_float=str)
        return parse_object(fields, value) if isinstance(value, dict) else "not_json"
    except ValueError:
        return "not_json"
    except SchemaMismatchError:
        return "bad_field"


def without_texts(value):
    """Replace strings with True to compare presence only, since JSON serialization can vary."""
    if isinstance(value, list | tuple):
        return list(map(without_texts, value))
    return True if isinstance(value, str) else value


@pytest.mark.parametrize(
    "source", [RESTAURANTS, ORDERS, EVENTS, DELIVERIES], ids=lambda s: s.name
)
def test_spark_parser_matches_python_reference(spark, source):
    rng = Random(source.name)
    texts = [document(rng, source.fields) for _ in range(6000)]
    texts += [corrupt(rng, text) for text in texts]
    df = spark.createDataFrame([(text,) for text in set(texts)], "text string")
    for text, *values, verdict in parse_payloads(df, "text", source.fields).collect():
        actual = without_texts(values) if verdict == "sound" else verdict
        assert actual == parse_payload_in_python(source.fields, text), text
