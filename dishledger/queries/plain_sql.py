"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The statements share no code with the Spark jobs, and the tests compare the two. Each file in `sql/`
defines one relation and may select from the others by name.

A file `load_<table>.sql` is a template for one run of an incremental load. It is referenced as
`load_<table>__<schedule><n>` for run n of a schedule, and refers to the current and previous runs
as `__now` and `__before`. It reads rows staged before `:cutoff` and loads those after `:cursor`.
Feed input is limited to responses before `:fetched_before` and deliveries up to `:last_day`.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

# Cutoffs per schedule: each run reads only the rows staged before its cutoff.
_SCHEDULES = {
    "run": ("2024-05-15 15:00:00", "infinity", "infinity"),
    "day": ("2024-07-12", "2024-07-13", "2024-07-14", "infinity"),
    "fed": (
        "2024-07-12 06:00:00",
        "2024-07-13 06:00:00",
        "2024-07-14 06:00:00",
        "infinity",
    ),
    "heir": ("2024-06-16", "infinity"),
}
# Only these runs stage the feeds, each up to the given date.
_LAST_DAYS = {
    "fed1": "2024-07-11",
    "fed2": "2024-07-12",
    "fed3": "2024-07-13",
    "fed4": "infinity",
}
# This run repeats the second with a 14-day lookback from the cursors of the first two.
_RELOAD_RUN = "run3"
# The takeover run resumes from the cursors in `wf_settings`; the handover run settles up to them.
_TAKEOVER, _HANDOVER = "heir2", "heir1"

# Macros such as `as_time(column)` cast a string to a payload type, returning null if invalid.
_PAYLOAD_TYPES = {
    "time": (
        r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
        "TIMESTAMP",
    ),
    "int": (r"-?\d+", "INTEGER"),
    "money": (r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?", "DECIMAL(14, 2)"),
}


def statement(name: str) -> str:
    """Build a self-contained SELECT for the named relation, with its dependencies as CTEs."""
    definitions: dict[str, str] = {}

    def add_definition(relation: str) -> None:
        sql = _definition(relation)
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency not in definitions and has_sql(dependency):
                add_definition(dependency)
        definitions[relation] = sql

    add_definition(name)
    ctes = [
        f"{relation} AS MATERIALIZED (\n{sql}\n)"
        for relation, sql in definitions.items()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def has_sql(name: str) -> bool:
    """Return whether a SQL file exists for the relation."""
    return (_SQL_DIR / f"{name.partition('__')[0]}.sql").is_file()


def _definition(relation: str) -> str:
    stem, _, run_id = relation.partition("__")
    sql = (_SQL_DIR / f"{stem}.sql").read_text(encoding="utf-8").strip()
    if run_id.endswith("0"):
        table = stem.removeprefix("load_")
        return f"SELECT *, '' AS action, NULL::TIMESTAMP AS cursor_ts FROM {table} WHERE false"
    for placeholder, value in (
        _build_placeholders(stem, run_id).items() if run_id else ()
    ):
        sql = sql.replace(placeholder, value)
    return re.sub(r"as_(time|int|money)\((\w+)\)", _expand_reader_macro, sql)


def _build_placeholders(stem: str, run_id: str) -> dict[str, str]:
    schedule = run_id[:-1]
    run_number = int(run_id[-1])
    cutoff = _SCHEDULES[schedule][run_number - 1]
    entity = stem.removeprefix("load_").replace("settlement", "dm_settlement")
    migrated_cursor = (
        f"SELECT max(update_ts) FROM wf_settings WHERE entity_name = '{entity}'"
    )
    start_cursor = "(FROM saved)"
    if run_id == _RELOAD_RUN:
        start_cursor = f"least({start_cursor}, (SELECT max(cursor_ts) FROM {stem}__run1)) - INTERVAL 14 DAYS"
    return {
        ":saved": (
            migrated_cursor
            if run_id == _TAKEOVER
            else f"SELECT max(cursor_ts) FROM {stem}__before"
        ),
        ":cursor": f"coalesce({start_cursor}, '-infinity')",
        ":cutoff": f"TIMESTAMP '{cutoff}'",
        ":settled_until": (
            f"({migrated_cursor})" if run_id == _HANDOVER else "TIMESTAMP 'infinity'"
        ),
        ":fetched_before": f"TIMESTAMP '{cutoff if run_id in _LAST_DAYS else '-infinity'}'",
        ":last_day": f"DATE '{_LAST_DAYS.get(run_id, 'infinity')}'",
        "__now": f"__{run_id}",
        "__before": f"__{schedule}{run_number - 1}",
    }


def _expand_reader_macro(match: re.Match[str]) -> str:
    (pattern, sql_type), column = _PAYLOAD_TYPES[match[1]], match[2]
    return f"if(regexp_full_match({column}, '{pattern}'), TRY_CAST({column} AS {sql_type}), NULL)"
