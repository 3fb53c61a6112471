"""Detect credentials in text using only Spark SQL.

Strong patterns are always reported. Weak patterns, such as a user name, short password or URL, are
too common to report on their own. They are reported only as part of a credential: a secret with a
nearby identifier or endpoint in the same scope. Scopes are separated by blank lines.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from dishledger.llm.spans import merge_spans, replace_spans
from dishledger.llm.steps import shuffle_hash_join
from dishledger.operators.joins import lookup
from dishledger.scratch import pin

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
_SCOPE = "scope"


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose only capture group, which must end the match, is the sensitive value.

    Matches are leftmost and non-overlapping; values shorter than `min_length` are then dropped.
    If `hints` are given, they act as a prefilter: the regex runs only on texts that contain one.
    """

    kind: str
    role: str
    pattern: str
    min_length: int = 1
    hints: tuple[str, ...] = ()
    weak: bool = False


def _assignment_pattern(name_pattern: str, value_pattern: str) -> str:
    return rf"""(?i:{name_pattern})["']?\x20*+[:=]\x20*+["']?({value_pattern})"""


_SIGNS, _URL = (":", "="), ("://",)
_BASE64 = "[A-Za-z0-9+/]"
_UNQUOTED = r"""[^\s"',;<>]++"""
_URL_PART = r"[^\s:/@]++"
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_WEAK_SECRET_NAMES = (
    f"{_SECRET_NAMES}|secret_?(?:access_?)?key|(?<![a-z])(?:pass|pwd|pin)"
)
_ACCOUNT_NAMES = (
    "(?<![a-z])(?:user(?:_?name)?|login|uid|account|(?:user|client|account|key)_?id)"
)
_HOST_NAMES = "(?<![a-z])(?:host(?:name)?|server|endpoint)"
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_BASE64}*?[{char_range}])" for char_range in ("0-9", "a-z", "A-Z")
)
_BARE_KEY_PATTERN = (
    f"(?<!{_BASE64})(?={_BASE64}{{20}}){_MIXED_CHARS_LOOKAHEAD}({_BASE64}++=?=?)"
)

STRONG_RULES = (
    SecretRule(
        "assign",
        SECRET,
        _assignment_pattern(_SECRET_NAMES, "[A-Za-z0-9+/_.=-]+"),
        8,
        _SIGNS,
    ),
    SecretRule("access", IDENTIFIER, "(AKIA[A-Z0-9]+)", 16, ("AKIA",)),
    SecretRule("hex", SECRET, "([0-9a-f]{32,})"),
)
WEAK_RULES = (
    SecretRule(
        "account",
        IDENTIFIER,
        _assignment_pattern(_ACCOUNT_NAMES, _UNQUOTED),
        2,
        _SIGNS,
        weak=True,
    ),
    SecretRule(
        "url_account",
        IDENTIFIER,
        f"://({_URL_PART})(?=:{_URL_PART}@|@)",
        1,
        _URL,
        weak=True,
    ),
    SecretRule(
        "password",
        SECRET,
        _assignment_pattern(_WEAK_SECRET_NAMES, _UNQUOTED),
        4,
        _SIGNS,
        weak=True,
    ),
    SecretRule(
        "url_password", SECRET, f"://{_URL_PART}:({_URL_PART})(?=@)", 1, _URL, weak=True
    ),
    # A bare key has no marker of its own, so use the hints of the matches that could confirm it.
    SecretRule("key", SECRET, _BARE_KEY_PATTERN, 20, (*_SIGNS, "AKIA"), weak=True),
    SecretRule(
        "host",
        ENDPOINT,
        _assignment_pattern(_HOST_NAMES, _UNQUOTED),
        2,
        _SIGNS,
        weak=True,
    ),
    SecretRule(
        "url_host",
        ENDPOINT,
        r"://(?:[^\s/@]++@)?([\w.-]++(?::\d++)?)",
        2,
        _URL,
        weak=True,
    ),
)
RULES = STRONG_RULES + WEAK_RULES
_BLANK_LINE = SecretRule(
    "blank_line", _SCOPE, r"(\n[\x20\t\r]*+\n)", 1, ("\n\n", "\n ", "\n\t", "\n\r")
)


def scan_secrets(
    docs: DataFrame, *, rules: Sequence[SecretRule] = RULES, max_distance: int = 200
) -> DataFrame:
    """Return each row's `doc_id` and `secrets` (`kind`, `start`, `end`, `value_start`, `weak`).

    A span covers the full match, such as `token=...`, and its value begins at `value_start`.
    Offsets are in code points with an exclusive end. Matches are sorted by start, then by rule. A
    weak match is reported if its value is within `max_distance` characters of a complementary
    match's value in the same scope and is not already covered by a strong match's value.

    Null and empty texts have no secrets, and long texts are not truncated. Each row's result
    depends only on its own text, including duplicate rows and rows with a null id.
    """
    match_struct = struct("start", "rule", "end", "value_start", "kind", "weak")
    matches_by_source = (
        _find_secrets(docs, rules, max_distance)
        .groupBy("source")
        .agg(sort_array(collect_list(match_struct)).alias("found"))
    )
    output_fields = ("kind", "start", "end", "value_start", "weak")
    secrets = transform(
        "found", lambda x: struct(*[x[name].alias(name) for name in output_fields])
    )
    return lookup(
        docs.select("doc_id", _source_key()), matches_by_source, "source"
    ).select("doc_id", coalesce(secrets, array()).alias("secrets"))


def redact_secrets(
    docs: DataFrame,
    *,
    mask: str = "[REDACTED]",
    rules: Sequence[SecretRule] = RULES,
    max_distance: int = 200,
) -> DataFrame:
    """Replace each value that `scan_secrets` finds with `mask`, preserving all rows and columns.

    Only the few texts that match a pattern are shuffled for the join with their spans.
    """
    candidate_docs = pin(docs.filter(_is_candidate(rules)))
    value_spans = _find_secrets(candidate_docs, rules, max_distance).withColumn(
        "start", col("value_start")
    )
    spans = merge_spans(value_spans, "source")
    docs_with_spans = shuffle_hash_join(
        candidate_docs.select(struct("*").alias("row"), _source_key()), spans, "source"
    )
    redacted_row = col("row").withField(
        "text", replace_spans(col("row.text"), col("spans"), mask)
    )
    return docs.filter(~_is_candidate(rules)).union(
        docs_with_spans.select(redacted_row.alias("row")).select("row.*")
    )


def _is_candidate(rules: Sequence[SecretRule]) -> Column:
    """Check whether the text matches a strong rule or a weak rule with the `SECRET` role."""
    conditions = [
        _has_match(rule) for rule in rules if not rule.weak or rule.role == SECRET
    ]
    return coalesce(reduce(operator.or_, conditions, lit(False)), lit(False))


def _has_match(rule: SecretRule) -> Column:
    text = col("text")
    passes_prefilter = reduce(
        operator.or_, map(text.contains, rule.hints), lit(not rule.hints)
    )
    return passes_prefilter & text.rlike(rule.pattern)


def _source_key() -> Column:
    """Build a join key that identifies a text even when ids are null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("digest")).alias("source")


def _find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule], max_distance: int
) -> DataFrame:
    """Return all strong matches, plus weak matches that have a complementary match nearby.

    The range join uses bins of about `max_distance` characters, each holding a bounded number of
    matches. A text full of credentials therefore costs no more than many texts with one each.
    """
    matches = pin(_explode_matches(docs, rules))

    def explode_bins(margin: int) -> Column:
        bounds = col("value_start") - margin, col("end") + margin
        return explode(
            sequence(*[floor(offset / (max_distance + 1)) for offset in bounds])
        )

    weak_matches = (
        matches.filter("weak").withColumn("cell", explode_bins(max_distance)).alias("a")
    )
    all_matches = matches.withColumn("cell", explode_bins(0)).alias("b")
    join_condition = expr(
        f"""a.source = b.source and a.scope = b.scope and a.cell = b.cell
        and (a.role = '{SECRET}') != (b.role = '{SECRET}')
        and b.value_start <= a.end + {max_distance} and a.value_start <= b.end + {max_distance}"""
    )
    confirmed_matches = (
        weak_matches.join(all_matches, join_condition, "left_semi")
        .drop("cell")
        .distinct()
    )
    return matches.filter("not weak").unionByName(confirmed_matches)


def _explode_matches(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return one row per rule match, with its offsets and scope index."""
    rule_matches = [
        _extract_rule_matches(rule, index)
        for index, rule in enumerate([*rules, _BLANK_LINE])
    ]
    matches = (
        docs.select(_source_key(), "text")
        .select("source", inline(array(*rule_matches)))
        .select("*", posexplode("matches").alias("ordinal", "match"))
        .select(
            "source", "rule", "kind", "role", "weak", "min_length", "ordinal", "match.*"
        )
        .distinct()
        .repartition("source")
    )
    end_offset = F.sum("advance").over(
        Window.partitionBy("source", "rule").orderBy("ordinal")
    )
    with_offsets = (
        matches.withColumn("end", end_offset)
        .withColumn("start", col("end") - col("length"))
        .withColumn("value_start", col("end") - col("value_length"))
        .filter("value_length >= min_length")
    )
    running_window = Window.partitionBy("source").orderBy("value_start")
    is_scope_boundary = col("role") == _SCOPE
    with_scopes = with_offsets.withColumns(
        {
            "scope": count_if(is_scope_boundary).over(running_window),
            "covered": F.max(when(col("weak"), 0).otherwise(col("end"))).over(
                running_window
            ),
        }
    )
    should_keep = ~is_scope_boundary & (~col("weak") | (col("end") > col("covered")))
    return with_scopes.filter(should_keep).select(
        "source", "scope", "rule", "kind", "role", "weak", "start", "value_start", "end"
    )


def _extract_rule_matches(rule: SecretRule, number: int) -> Column:
    """Extract each match's `length`, `value_length` and `advance` from the previous match's end.

    Spark has no function that returns the offsets of all matches. Instead, each match is extracted
    with the text since the previous one, so a cumulative sum of those lengths gives the end offsets.
    """
    text = col("text")

    def extract_lengths(pattern: str, group: int) -> Column:
        return transform(
            regexp_extract_all(text, lit(pattern), group), lambda x: length(x)
        )

    end_deltas = extract_lengths(rf"\G(?s:.*?)(?:{rule.pattern})", 0)
    matches = arrays_zip(
        end_deltas, extract_lengths(rule.pattern, 0), extract_lengths(rule.pattern, 1)
    ).cast("array<struct<advance: int, length: int, value_length: int>>")
    return struct(
        lit(number).alias("rule"),
        *[
            lit(getattr(rule, name)).alias(name)
            for name in ("kind", "role", "weak", "min_length")
        ],
        when(_has_match(rule), matches).alias("matches"),
    )
