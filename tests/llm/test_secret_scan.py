"""Test secret scanning against a Python regex reference. All credentials and addresses are fake."""

import re
from random import Random

from dishledger.llm import secret_scan
from dishledger.llm.secret_scan import redact_secrets, scan_secrets
from tests.comparing import rows
from tests.llm.corpus import get_physical_plan, table

ACCESS = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef" * 2
KEY = "madeUp0/" * 5
FRAGMENTS = [
    *[
        "Password",
        "passwd",
        "SECRET",
        "token",
        "api_key",
        "apiKey",
        "toKen",
        "ſecret",
        "AKIA",
    ],
    *[
        "=",
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
        "😀",
        "é",
        "short",
        "long-enough",
        "A1" * 6,
        ACCESS,
    ],
    *[HEX, HEX[:31]],
]
PATTERNS = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        8,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 16),
    ("hex", "([0-9a-f]+)", 32),
]


def reference_scan(text):
    matches = [
        (match.start(), pattern_index, match.end(), kind)
        for pattern_index, (kind, pattern, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def test_strong_spans_match_regex_reference(spark):
    rng = Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(600)]
    texts += [
        None,
        "",
        "token=secret = long-enough",
        f"é😀 {HEX}\n" * 20_000,
        "f" * 500_000,
    ]
    result_rows = scan_secrets(table(spark, enumerate(texts))).collect()
    strong_spans = {
        row.doc_id: [span[:3] for span in row.secrets if not span.weak]
        for row in result_rows
    }
    assert strong_spans == {
        doc_id: reference_scan(text) for doc_id, text in enumerate(texts)
    }


def test_weak_matches_require_nearby_complementary_match(spark):
    expected = {
        "user=anna": [],
        f"pwd=abc12 {KEY}": [],
        "user=anna host=db.invalid": [],
        "user=anna\n \npwd=abc12": [],
        f"{ACCESS}{' ' * 201}{KEY}": [],
        f"{ACCESS}{' ' * 200}{KEY}": [KEY],
        f"{KEY}{' ' * 200}{ACCESS}": [KEY],
        "user=anna\npwd: 'abc12'": ["anna", "abc12"],
        "login: anna password=long-enough": ["anna"],
        "login: anna password=long-enough!?": ["anna", "long-enough!?"],
        f"curl https://api.invalid/v1 -H {HEX}": ["api.invalid"],
        "postgres://anna:pw@db.invalid:5432/shop": ["anna", "pw", "db.invalid:5432"],
    }
    texts = list(expected)
    result_rows = rows(scan_secrets(table(spark, enumerate(texts))))
    weak_values = [
        [texts[doc_id][span.value_start : span.end] for span in spans if span.weak]
        for doc_id, spans in result_rows
    ]
    assert dict(zip(texts, weak_values)) == expected


def test_redacts_rows_independently_with_duplicate_or_null_ids(spark):
    secret_text, redacted_text = f'😀 token = "{HEX}" {ACCESS}', '😀 token = "#" #'
    docs_df = table(
        spark,
        [
            (1, secret_text),
            (1, secret_text),
            (1, "clean"),
            (None, HEX),
            (None, None),
            (2, ""),
        ],
    )
    redacted_df = redact_secrets(docs_df, mask="#")
    assert redacted_df.columns == docs_df.columns
    assert rows(redacted_df, "doc_id", "text") == [
        *[(None, None), (None, "#")],
        *[(1, "clean"), (1, redacted_text), (1, redacted_text), (2, "")],
    ]
    assert set(rows(redacted_df, "source", "row", "spans")) == {("clash",) * 3}


def test_physical_plans_have_no_python_udfs_or_cross_joins(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "pin", lambda df: df)
    docs_df = spark.range(1).selectExpr("id as doc_id", "string(id) as text")
    plans = get_physical_plan(scan_secrets(docs_df)) + get_physical_plan(
        redact_secrets(docs_df)
    )
    assert "LeftSemi" in plans and not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|Nested", plans
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(scan_secrets(table(spark, [])))
        == rows(redact_secrets(table(spark, [])))
        == []
    )
