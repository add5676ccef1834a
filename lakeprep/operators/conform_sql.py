"""Plain-SQL rendering of a :class:`~lakeprep.operators.conform.TableSpec`.

The SQL states the cleaning rules independently of the Spark expressions in
:mod:`lakeprep.functions.cleaning` (DuckDB dialect), so tests can compare the two
implementations of the same declaration. Every function returns SQL text.
"""

from __future__ import annotations

from lakeprep.functions.cleaning import FALSE_WORDS, TRUE_WORDS
from lakeprep.operators.conform import ColumnSpec, QualityRule, TableSpec

NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
TS_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?"


def q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def num_text(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '{NUMBER_RE}') THEN trim({x}) END)"


def num_sign(x: str) -> str:
    t = num_text(x)
    return (f"(CASE WHEN {t} IS NULL THEN NULL WHEN regexp_full_match({t}, '[+-]?0*(\\.0*)?') THEN 0 "
            f"WHEN starts_with({t}, '-') THEN -1 ELSE 1 END)")


def to_int(x: str) -> str:
    t = num_text(x)
    whole = f"regexp_extract({t}, '^([+-]?)', 1) || coalesce(nullif(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0')"
    return f"TRY_CAST(CASE WHEN {t} IS NOT NULL THEN {whole} END AS INTEGER)"


def to_ts(x: str) -> str:
    return f"TRY_CAST(CASE WHEN regexp_full_match(trim({x}), '{TS_RE}') THEN trim({x}) END AS TIMESTAMP)"


def to_bool(x: str) -> str:
    w = f"lower(trim({x}))"
    true = ", ".join(q(v) for v in TRUE_WORDS)
    false = ", ".join(q(v) for v in FALSE_WORDS)
    return (f"(CASE WHEN {w} IN ({true}) THEN TRUE WHEN {w} IN ({false}) THEN FALSE "
            f"WHEN {num_sign(x)} IS NOT NULL THEN {num_sign(x)} <> 0 END)")


def title(x: str) -> str:
    return (f"array_to_string(list_transform(string_split(lower(trim({x})), ' '), "
            f"lambda w: upper(w[1:1]) || w[2:]), ' ')")


def mapped(x: str, spellings) -> str:
    table: dict[str, str] = {}
    for canonical in spellings.values():
        table.setdefault(canonical.upper(), canonical)
    for spelling, canonical in spellings.items():
        table[spelling.upper()] = canonical
    whens = " ".join(f"WHEN {q(k)} THEN {q(v)}" for k, v in sorted(table.items()))
    return f"(CASE upper({x}) {whens} ELSE {x} END)"


def column_sql(c: ColumnSpec, x: str | None = None) -> str:
    x = x or c.source
    r = c.rule
    if r == "trim":
        return f"trim({x})"
    if r == "id":
        return f"upper(trim({x}))"
    if r == "email":
        return f"lower(trim({x}))"
    if r == "title":
        return title(x)
    if r == "map":
        return mapped(x, c.spellings or {})
    if r == "int":
        return to_int(x)
    if r == "dec":
        return f"TRY_CAST({num_text(x)} AS DECIMAL(10,2))"
    if r == "ts":
        return to_ts(x)
    if r == "date":
        return f"CAST({to_ts(x)} AS DATE)"
    if r == "boolean":
        return to_bool(x)
    raise ValueError(r)


def violated_sql(r: QualityRule) -> str:
    x = r.column
    if r.check == "null":
        return f"({x} IS NULL)"
    if r.check == "negative":
        return f"coalesce({num_sign(x)} = -1, FALSE)"
    if r.check == "non_positive":
        return f"coalesce({num_sign(x)} <= 0, FALSE)"
    if r.check == "before":
        return f"coalesce(CAST({to_ts(x)} AS DATE) < DATE {q(r.bound)}, FALSE)"
    raise ValueError(r.check)


def kept_sql(spec: TableSpec, before_stage: int | None = None) -> str:
    rules = [r for r in spec.drop_rules() if before_stage is None or r.stage < before_stage]
    return " AND ".join(f"NOT {violated_sql(r)}" for r in rules) or "TRUE"


def clean_select_sql(spec: TableSpec, source: str | None = None, keep: tuple[str, ...] = ()) -> str:
    """SELECT of the cleaned rows of ``spec`` from table ``source`` (default: its name)."""
    nullified = {r.column: r for r in spec.rules if r.action == "nullify"}
    exprs = []
    for c in spec.columns:
        e = column_sql(c)
        if c.source in nullified:
            e = f"(CASE WHEN NOT {violated_sql(nullified[c.source])} THEN {e} END)"
        exprs.append(f"CAST({e} AS {duck_type(c.data_type)}) AS {c.target}")
    exprs += list(keep)
    return f"SELECT {', '.join(exprs)} FROM {source or spec.name} WHERE {kept_sql(spec)}"


def duck_type(t: str) -> str:
    return {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP", "date": "DATE",
            "boolean": "BOOLEAN"}.get(t, t.upper())


def rule_counts_sql(spec: TableSpec) -> list[str]:
    """One SELECT per row rule: ``(table_name, column_name, check_name, action, violations)``."""
    out = []
    for r in spec.rules:
        if r.is_row_rule:
            out.append(
                f"SELECT {q(spec.name)} AS table_name, {q(r.column)} AS column_name, {q(r.check_name)} AS check_name, "
                f"{q(r.action)} AS action, CAST(count(*) FILTER (WHERE {violated_sql(r)} AND "
                f"{kept_sql(spec, r.stage)}) AS BIGINT) AS violations FROM {spec.name}"
            )
    return out
