"""Declarative cleaning of one raw table into a typed, rule-checked table.

A :class:`TableSpec` lists the target columns (each a raw column plus a cleaning
rule from :mod:`lakeprep.functions.cleaning`) and the ordered data-quality rules.
From one spec we derive, all lazily and as plain DataFrame plans:

* :func:`conform`          the cleaned rows (drop rules applied, nullify rules applied)
* :func:`rejected_rows`    the dropped rows, each under the first rule that dropped it
* :func:`violation_counts` one count per rule, all row rules in a single aggregate
* :func:`cast_failures`    non-NULL raw values that cleaning turned into NULL
* :func:`domain_violations` cleaned values outside a documented value list

Rules run in stages. A rule counts only rows that survived the drop rules of all
earlier stages; rules sharing a stage see the same input. Range rules test the raw
number (see :func:`lakeprep.functions.cleaning.number_sign`), so ``0.004`` passes
``> 0`` although it is stored as ``0.00``; NULL and non-numbers pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.functions import cleaning as C

# Cleaning rule name -> (function, Spark type of its result).
TRANSFORMS = {
    "trim": (C.clean_text, "string"),
    "id": (C.clean_identifier, "string"),
    "email": (C.clean_email, "string"),
    "title": (C.clean_title, "string"),
    "map": (None, "string"),
    "int": (C.cast_integer, "int"),
    "dec": (C.cast_decimal, "decimal(10,2)"),
    "ts": (C.parse_timestamp, "timestamp_ntz"),
    "date": (C.parse_date, "date"),
    "boolean": (C.cast_boolean, "boolean"),
}

# Rules whose result can be NULL for a non-NULL raw value (a failed conversion).
CONVERTING_RULES = ("int", "dec", "ts", "date", "boolean")

LANDING_COLUMNS = ("ingestion_timestamp", "source_filename", "load_date")


@dataclass(frozen=True)
class ColumnSpec:
    """One target column: ``target`` is ``rule`` applied to raw column ``source``."""

    target: str
    source: str
    rule: str
    spellings: Mapping[str, str] | None = None
    description: str = ""

    @property
    def data_type(self) -> str:
        return TRANSFORMS[self.rule][1]

    def expression(self, raw: Column) -> Column:
        if self.rule == "map":
            return C.standardize(raw, self.spellings or {})
        return TRANSFORMS[self.rule][0](raw)


@dataclass(frozen=True)
class QualityRule:
    """A data-quality rule on raw column ``column``.

    ``check`` is one of ``null``, ``negative`` (number below 0), ``non_positive``
    (number 0 or less), ``before`` (date part before ``bound``), ``duplicate``
    (raw ``key`` groups seen twice or more) or ``mismatch`` (cross-table, counted
    by the caller). ``action`` is ``drop``, ``nullify`` or ``flag``.
    """

    column: str
    check: str
    action: str
    stage: int
    key: tuple[str, ...] = ()
    bound: str | None = None
    name: str | None = None

    @property
    def check_name(self) -> str:
        return self.name or self.check

    @property
    def is_row_rule(self) -> bool:
        return self.check in ("null", "negative", "non_positive", "before")

    def violated(self, df: DataFrame | None = None) -> Column:
        """Row-level predicate, never NULL."""
        raw = F.col(self.column)
        if self.check == "null":
            pred = raw.isNull()
        elif self.check == "negative":
            pred = C.number_sign(raw) == -1
        elif self.check == "non_positive":
            pred = C.number_sign(raw) <= 0
        elif self.check == "before":
            pred = C.parse_date(raw) < F.lit(self.bound).cast("date")
        else:
            raise ValueError(f"{self.check} is not a row rule")
        return F.coalesce(pred, F.lit(False))


@dataclass(frozen=True)
class TableSpec:
    name: str
    source_columns: tuple[str, ...]
    columns: tuple[ColumnSpec, ...]
    rules: tuple[QualityRule, ...] = field(default_factory=tuple)
    description: str = ""

    @property
    def target_columns(self) -> list[str]:
        return [c.target for c in self.columns]

    @property
    def schema_ddl(self) -> str:
        return ", ".join(f"{c.target} {c.data_type}" for c in self.columns)

    def drop_rules(self) -> list[QualityRule]:
        return [r for r in self.rules if r.action == "drop" and r.is_row_rule]

    def survives_before(self, stage: int) -> Column:
        """True for rows not dropped by any drop rule of an earlier stage."""
        preds = [~r.violated() for r in self.drop_rules() if r.stage < stage]
        return reduce(lambda a, b: a & b, preds, F.lit(True))

    def kept(self) -> Column:
        preds = [~r.violated() for r in self.drop_rules()]
        return reduce(lambda a, b: a & b, preds, F.lit(True))

    def first_drop_rule(self) -> Column:
        """Index of the first drop rule (listed order) a row breaks, else NULL."""
        expr = None
        for i, r in enumerate(self.drop_rules()):
            expr = F.when(r.violated(), F.lit(i)) if expr is None else expr.when(r.violated(), F.lit(i))
        return expr if expr is not None else F.lit(None).cast("int")


def conform(raw: DataFrame, spec: TableSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Cleaned rows of ``raw`` under ``spec``: drop rules, nullify rules, projection.

    ``keep`` names raw columns (such as the landing columns) carried through
    unchanged after the target columns.
    """
    kept = raw.filter(spec.kept())
    nullified = {r.column: r for r in spec.rules if r.action == "nullify" and r.is_row_rule}
    exprs = []
    for c in spec.columns:
        value = c.expression(F.col(c.source))
        rule = nullified.get(c.source)
        if rule is not None and c.rule in CONVERTING_RULES:
            value = F.when(~rule.violated(), value)
        exprs.append(value.cast(c.data_type).alias(c.target))
    return kept.select(*exprs, *[F.col(k) for k in keep])


def row_rule_counts(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """One row: ``rows``, ``kept`` and one count per row rule (``r<i>``), in a single pass."""
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(spec.kept()).alias("kept")]
    for i, r in enumerate(spec.rules):
        if r.is_row_rule:
            aggs.append(F.count_if(r.violated() & spec.survives_before(r.stage)).alias(f"r{i}"))
    return raw.agg(*aggs)


def duplicate_groups(raw: DataFrame, key: Sequence[str]) -> DataFrame:
    """Raw key values held by two or more rows, with ``occurrences``.

    NULL forms a group of its own, as in SQL ``GROUP BY``. Partial aggregation runs
    before the shuffle, so a hot key costs one row per partition, not one per row.
    """
    return (
        raw.groupBy(*[F.col(k) for k in key])
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") >= 2)
    )


def violation_counts(
    raw: DataFrame,
    spec: TableSpec,
    extra: Mapping[int, DataFrame] | None = None,
) -> DataFrame:
    """``(table_name, column_name, check_name, action, violations)``, one row per rule.

    Row rules come from one aggregate; duplicate rules from a grouped count each;
    rules that need other tables (``mismatch``) take a one-row, one-column
    ``violations`` frame from ``extra`` keyed by the rule's index.
    """
    extra = dict(extra or {})

    def entry(r: QualityRule, count: Column) -> Column:
        return F.struct(F.lit(spec.name).alias("table_name"), F.lit(r.column).alias("column_name"), F.lit(r.check_name).alias("check_name"),
                        F.lit(r.action).alias("action"), count.cast("long").alias("violations"))

    parts = []
    by_row = [entry(r, F.col(f"r{i}")) for i, r in enumerate(spec.rules) if r.is_row_rule]
    if by_row:
        parts.append(row_rule_counts(raw, spec).select(F.inline(F.array(*by_row))))
    for i, r in enumerate(spec.rules):
        if r.is_row_rule:
            continue
        if r.check == "duplicate":
            count = duplicate_groups(raw, r.key).agg(F.count(F.lit(1)).alias("violations"))
        elif i in extra:
            count = extra[i]
        else:
            raise ValueError(f"rule {r} of {spec.name} needs an extra count")
        parts.append(count.select(F.inline(F.array(entry(r, F.col("violations"))))))
    return reduce(DataFrame.unionByName, parts)


def rejected_rows(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Every raw row a drop rule removes, under the first rule that removes it.

    ``record`` holds the row's source columns as a JSON object of strings (NULL
    values kept as JSON null), so the quarantine keeps the text exactly as received.
    """
    rules = spec.drop_rules()
    if not rules:
        return raw.sparkSession.createDataFrame(
            [], "table_name string, column_name string, check_name string, "
            "source_filename string, load_date date, record string"
        )
    idx = spec.first_drop_rule()
    column_names = F.array(*[F.lit(r.column) for r in rules])
    check_names = F.array(*[F.lit(r.check_name) for r in rules])
    record = F.to_json(
        F.struct(*[F.col(c) for c in spec.source_columns]), {"ignoreNullFields": "false"}
    )
    return (
        raw.withColumn("_rule", idx)
        .filter(F.col("_rule").isNotNull())
        .select(
            F.lit(spec.name).alias("table_name"),
            F.element_at(column_names, F.col("_rule") + 1).alias("column_name"),
            F.element_at(check_names, F.col("_rule") + 1).alias("check_name"),
            F.col("source_filename"),
            F.col("load_date"),
            record.alias("record"),
        )
    )


def cast_failures(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Per converting column of the kept rows: non-NULL raw values and those that failed.

    A value turned to NULL by a nullify rule is not a failure.
    """
    kept = raw.filter(spec.kept())
    cols = [c for c in spec.columns if c.rule in CONVERTING_RULES]
    if not cols:
        return raw.sparkSession.createDataFrame(
            [], "table_name string, column_name string, source_column string, "
            "non_null long, failures long"
        )
    aggs = []
    for i, c in enumerate(cols):
        src = F.col(c.source)
        aggs.append(F.count_if(src.isNotNull()).alias(f"n{i}"))
        nullified = [r.violated() for r in spec.rules if r.action == "nullify" and r.is_row_rule and r.column == c.source]
        failed = reduce(lambda a, b: a & ~b, nullified, src.isNotNull() & c.expression(src).isNull())
        aggs.append(F.count_if(failed).alias(f"f{i}"))
    counts = kept.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c.target).alias("column_name"),
                F.lit(c.source).alias("source_column"),
                F.col(f"n{i}").cast("long").alias("non_null"),
                F.col(f"f{i}").cast("long").alias("failures"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return counts.select(F.inline(rows)).select(
        F.lit(spec.name).alias("table_name"), "column_name", "source_column", "non_null", "failures"
    )


def domain_violations(clean: DataFrame, table: str, allowed: Mapping[str, Sequence[str]]) -> DataFrame:
    """Distinct non-NULL values outside each column's documented list, with ``rows``.

    Comparison is exact: a padded or differently cased value is outside.
    """
    named = F.array(*[
        F.struct(F.lit(column).alias("column_name"), F.when(~F.col(column).isin(*values), F.col(column)).alias("value"))
        for column, values in allowed.items()])
    return (clean.select(F.inline(named)).filter("value IS NOT NULL").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", "rows"))
