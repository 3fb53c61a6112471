"""Tests for JSON parsing. The payloads are synthetic, and many are deliberately malformed."""

import json
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from dishledger.functions.json_text import parse_json_array
from dishledger.operators.payloads import parse_payloads
from dishledger.reports.staging_health import profile_payload_fields
from dishledger.sources.staging import DELIVERIES, ORDERS, RESTAURANTS
from tests import builders as make
from tests.builders import parse_ts
from tests.comparing import rows


@pytest.fixture
def check(spark):
    def assert_parsed(source, column, expected):
        payloads_df = spark.createDataFrame(
            [(text,) for text in expected], "text string"
        )
        parsed = parse_payloads(payloads_df, "text", source.fields).selectExpr(
            "text", "verdict", column
        )
        assert {
            text: (verdict, value) for text, verdict, value in parsed.collect()
        } == expected

    return assert_parsed


def test_payload_must_be_a_single_json_object(check):
    texts = [
        None,
        "",
        " ",
        "null",
        "5",
        '"text"',
        "plain",
        "[]",
        '[{"rate": 5}]',
        '{"rate": 5',
    ]
    texts += [
        '{"rate": 5} x',
        '{"rate": 5}}',
        '{"rate": 5}]',
        "{}{}",
        "{},{}",
        '{},"x":1',
    ]
    texts += [
        "{'rate': 5}",
        '{"rate": 5,}',
        '{"rate": NaN}',
        '{"rate": 05}',
        '{"a": "\t"}',
    ]
    texts += [
        '{"delivery_id":"x"}],"z":[{"b":2}',
        "{},{}]}",
        "{},0]",
        '{}],"ended":true}',
    ]
    check(DELIVERIES, "rate", dict.fromkeys(texts, ("not_json", None)))
    check(DELIVERIES, "rate", {"{}": ("sound", None), ' \n{"rate": 5} ': ("sound", 5)})


def test_integers_may_be_quoted_but_not_fractional(check):
    valid = {"5": 5, '"5"': 5, '"-007"': -7, "2147483647": 2**31 - 1, "null": None}
    invalid = [
        "4.5",
        "4.0",
        "1e2",
        '"five"',
        '""',
        '" 5"',
        '"5\\n"',
        "2147483648",
        "true",
        "[5]",
    ]
    expected = {
        f'{{"rate": {text}}}': ("sound", value) for text, value in valid.items()
    }
    check(
        DELIVERIES,
        "rate",
        expected | {f'{{"rate": {x}}}': ("bad_field", None) for x in invalid},
    )


def test_money_is_rounded_half_away_from_zero(check):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        '"2.674"': "2.67",
        "12345678.9": "12345678.90",
    }
    valid |= {
        "999999999999.99": "999999999999.99",
        "999999999999.99499": "999999999999.99",
    }
    valid |= {"2.67499999999999982": "2.67", "-267.499999999999982e-2": "-2.67"}
    invalid = ["999999999999.995", "1e30", '"1,50"', '"NaN"', '"1e-999999999"', "{}"]
    expected = {
        f'{{"tip_sum": {text}}}': ("sound", Decimal(value))
        for text, value in valid.items()
    }
    expected |= {f'{{"tip_sum": {text}}}': ("bad_field", None) for text in invalid}
    check(DELIVERIES, "tip_sum", expected)


def test_timestamps_must_be_complete_and_valid(check):
    valid = [
        "2024-02-29 23:59:59",
        "2024-03-31T02:30:00.5",
        "2024-04-01 10:00:00.123456",
    ]
    invalid = [
        "2024-04-31 10:00:00",
        "2024-04-01",
        "2024-04-01 24:00:00",
        "2024-04-01 10:00:60",
    ]
    invalid += [
        "2024-04-01 10:00:00Z",
        "2024-04-01 10:00:00.1234567",
        "2024-4-1 10:00:00",
    ]
    expected = {
        json.dumps({"order_ts": text}): ("sound", parse_ts(text)) for text in valid
    }
    expected |= {
        json.dumps({"order_ts": text}): ("bad_field", None) for text in invalid
    }
    check(DELIVERIES, "order_ts", expected)


def test_invalid_extra_fields_and_unknown_fields_are_ignored(check):
    check(
        DELIVERIES,
        "delivery_ts",
        {'{"delivery_ts": "soon", "Rate": 4.5}': ("sound", None)},
    )


def test_text_fields_accept_any_json_value(check):
    values = {
        '"a\\u00e9"': "aé",
        "17": "17",
        "true": "true",
        '{"k": [1]}': '{"k":[1]}',
        '""': "",
    }
    expected = {
        f'{{"address": {text}}}': ("sound", value) for text, value in values.items()
    }
    check(DELIVERIES, "address", expected)


def test_nested_field_is_null_when_parent_is_not_an_object(check):
    parents = ['"u1"', '""', "7", "null", '[{"id": "u1"}]', '"{\\"id\\": \\"u1\\"}"']
    expected = {
        f'{{"user": {text}, "_id": "o1"}}': ("sound", [None, "o1"]) for text in parents
    }
    check(ORDERS, "array(user_id, order_key)", expected)


def test_array_elements_must_be_objects_with_valid_fields(check):
    valid = {"[]": [], "null": None, '[{}, {"price": "2"}]': [None, Decimal(2)]}
    invalid = dict.fromkeys(['"none"', '"[]"', '""', "{}", "3"]) | {"[null]": [None]}
    invalid['[{"price": 1}, {"price": "free"}]'] = [Decimal(1), None]
    expected = {
        f'{{"menu": {text}}}': ("sound", prices) for text, prices in valid.items()
    }
    expected |= {
        f'{{"menu": {text}}}': ("bad_field", prices) for text, prices in invalid.items()
    }
    check(RESTAURANTS, "menu.product_price", expected)
    malformed = [
        '{"menu": [1]}',
        '{"menu": [{}, "x"], "name": "A"}',
        '{"menu": [[{}]]}',
    ]
    check(RESTAURANTS, "0", dict.fromkeys(malformed, ("bad_field", 0)))


def test_duplicate_keys_use_last_value(check):
    check(DELIVERIES, "rate", {'{"rate": "x", "rate": 4}': ("sound", 4)})
    check(DELIVERIES, "rate", {'{"rate": 4, "rate": null}': ("sound", None)})
    check(RESTAURANTS, "menu", {'{"menu": "none", "menu": []}': ("sound", [])})
    check(ORDERS, "user_id", {'{"user": {"id": "u1"}, "user": 5}': ("sound", None)})


def test_parse_json_array_preserves_values_and_unescapes_unicode(spark):
    values = [
        {"b": 'Юля 🍕 "q" \\ \n \\uD83D', "a": None, "n": 4.0},
        "{}",
        None,
        7,
        [1],
        {},
    ]
    bodies = [json.dumps(values), "[]", "[] x", "{}", "[1,", None]
    df = spark.createDataFrame(list(enumerate(bodies)), "n int, body string")
    actual = [texts for _, texts in rows(df, "n", parse_json_array(col("body")))]
    assert [json.loads(text) for text in actual[0]] == values
    assert "Юля 🍕" in actual[0][0] and "4.0" in actual[0][0]
    assert actual[1:] == [[], None, None, None, None]


def test_parse_json_array_preserves_decimal_precision(spark):
    record = '{"latitude":55.75582600000000001234}'
    assert spark.range(1).select(parse_json_array(lit(f"[{record}]"))).first()[0] == [
        record
    ]


def test_field_profile_reports_raw_json_types(stage):
    payload = (
        '{"s":"1", "n":1.5, "b":false, "z":null, "l":[1], "o":{"i":1}, "r":1, "r":""}'
    )
    staging = stage(make.with_overrides(make.user("u1"), object_value=payload))
    assert dict(rows(profile_payload_fields(staging), "field", "json_type")) == {
        "s": "string",
        "n": "number",
        "b": "boolean",
        "z": "null",
        "l": "array",
        "o": "object",
        "r": "string",
    }
