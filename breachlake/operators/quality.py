"""Data-quality rules.

A rule yields ``affected_records``; zero is PASS, otherwise a critical rule FAILs and a
warning rule WARNs. Rules report only; a failure stops nothing.

Three shapes of rule, by how they are evaluated:

* **Row rules** carry a per-row ``failing`` predicate. Their measure is ``count_if(failing)``,
  and the same predicate lists the rows behind the count (quarantine) and feeds the
  streaming counts.
* **Cell rules** carry an aggregate ``measure`` that may count several cells per row, or
  count columns (the share of missing values).
* **Table rules** need a shuffle of their own: key uniqueness and duplicate rows group by the
  key or the whole row; foreign keys use an anti join.

All row and cell rules of one table are evaluated in a single aggregate over one scan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachlake.functions.numeric import finite, is_missing
from breachlake.operators.clean import surplus_rows
from breachlake.operators.relational import orphan_rows

CRITICAL = "critical"
WARNING = "warning"

RESULT_COLUMNS = ["dataset", "rule_id", "severity", "status", "affected_records", "criterion", "description"]


@dataclass(frozen=True)
class Rule:
    dataset: str
    rule_id: str
    severity: str
    criterion: str
    description: str
    failing: Column | None = None
    measure: Column | None = None
    table: Callable[[Mapping[str, DataFrame]], DataFrame] | None = None

    @property
    def aggregate(self) -> Column | None:
        """The aggregate expression that counts affected records, for single-pass rules."""
        if self.measure is not None:
            return self.measure
        if self.failing is not None:
            return F.count_if(self.failing)
        return None


def status_of(affected: Column, severity: Column) -> Column:
    return (
        F.when(affected == 0, F.lit("PASS"))
        .when(severity == F.lit(CRITICAL), F.lit("FAIL"))
        .otherwise(F.lit("WARN"))
    )


# ----------------------------------------------------------------------------- rule builders
def rule_not_null(dataset: str, column: str, rule_id: str, criterion: str, description: str) -> Rule:
    """Rows whose ``column`` is NULL."""
    return Rule(dataset, rule_id, CRITICAL, criterion, description, failing=F.col(column).isNull())


def rule_unique(dataset: str, keys: Sequence[str], rule_id: str, criterion: str, description: str) -> Rule:
    """Rows beyond the first per key value; NULL counts as one value."""

    def count(tables: Mapping[str, DataFrame]) -> DataFrame:
        groups = tables[dataset].groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
        return groups.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint").alias("affected_records"))

    return Rule(dataset, rule_id, CRITICAL, criterion, description, table=count)


def rule_no_duplicate_rows(
    dataset: str, columns: Sequence[str], rule_id: str, criterion: str, description: str, severity: str = WARNING
) -> Rule:
    """Surplus identical rows over ``columns``: group size minus one, summed (NULLs and NaNs equal)."""

    def count(tables: Mapping[str, DataFrame]) -> DataFrame:
        return surplus_rows(tables[dataset], columns, "affected_records")

    return Rule(dataset, rule_id, severity, criterion, description, table=count)


def rule_parseable(dataset: str, column: str, parse: Callable[[Column], Column], rule_id: str, criterion: str, description: str) -> Rule:
    """Non-NULL values that ``parse`` turns into NULL."""
    c = F.col(column)
    return Rule(dataset, rule_id, CRITICAL, criterion, description, failing=c.isNotNull() & parse(c).isNull())


def rule_max_missing(
    dataset: str, columns: Mapping[str, bool], share: float, rule_id: str, criterion: str, description: str, severity: str = WARNING
) -> Rule:
    """Number of columns whose missing share (NULL, or NaN for doubles) exceeds ``share``.
    ``columns`` maps each column to whether it is floating point."""
    total = F.count(F.lit(1))
    parts = [
        F.when(F.count_if(is_missing(F.col(c), dbl)) > total * F.lit(share), F.lit(1)).otherwise(F.lit(0))
        for c, dbl in columns.items()
    ]
    measure = parts[0]
    for p in parts[1:]:
        measure = measure + p
    return Rule(dataset, rule_id, severity, criterion, description, measure=measure.cast("bigint"))


def rule_pattern(dataset: str, column: str, regex: str, rule_id: str, criterion: str, description: str) -> Rule:
    """Rows whose whole value does not match ``regex``; NULL fails. Anchored with ``\\A``/``\\z``
    so a trailing newline cannot slip through as it would before ``$``."""
    anchored = r"\A(?:" + regex + r")\z"
    matches = F.coalesce(F.col(column).rlike(anchored), F.lit(False))
    return Rule(dataset, rule_id, CRITICAL, criterion, description, failing=~matches)


def rule_domain(
    dataset: str, column: str, allowed: Sequence[str], allow_null: bool, rule_id: str, criterion: str, description: str, severity: str = CRITICAL
) -> Rule:
    """Rows whose value is outside ``allowed`` (exact comparison); NULL passes only with ``allow_null``."""
    inside = F.coalesce(F.col(column).isin(*allowed), F.lit(allow_null))
    return Rule(dataset, rule_id, severity, criterion, description, failing=~inside)


def rule_ordered(dataset: str, low: Column, high: Column, rule_id: str, criterion: str, description: str) -> Rule:
    """Rows with ``low > high``, both present (NULL comparisons never count)."""
    return Rule(dataset, rule_id, CRITICAL, criterion, description, failing=F.coalesce(low > high, F.lit(False)))


def rule_range(dataset: str, columns: Sequence[str], lo: float, hi: float, rule_id: str, criterion: str, description: str) -> Rule:
    """Cells outside ``[lo, hi]``, summed over ``columns``; NULL and NaN never count.
    With one column it is a row rule and lists its rows."""
    outside = [F.coalesce((finite(F.col(c)) < lo) | (finite(F.col(c)) > hi), F.lit(False)) for c in columns]
    if len(columns) == 1:
        return Rule(dataset, rule_id, CRITICAL, criterion, description, failing=outside[0])
    measure = F.count_if(outside[0])
    for o in outside[1:]:
        measure = measure + F.count_if(o)
    return Rule(dataset, rule_id, CRITICAL, criterion, description, measure=measure.cast("bigint"))


def rule_non_negative(dataset: str, columns: Sequence[str], rule_id: str, criterion: str, description: str) -> Rule:
    """Negative cells summed over ``columns`` (a row can count more than once); one column is a row rule."""
    negative = [F.coalesce(finite(F.col(c)) < 0, F.lit(False)) for c in columns]
    if len(columns) == 1:
        return Rule(dataset, rule_id, CRITICAL, criterion, description, failing=negative[0])
    measure = F.count_if(negative[0])
    for n in negative[1:]:
        measure = measure + F.count_if(n)
    return Rule(dataset, rule_id, CRITICAL, criterion, description, measure=measure.cast("bigint"))


def rule_within_bounds(dataset: str, column: str, lo: str, hi: str, rule_id: str, criterion: str, description: str) -> Rule:
    """Rows outside their own ``[lo, hi]``, counted only when all three values are present."""
    v, a, b = finite(F.col(column)), finite(F.col(lo)), finite(F.col(hi))
    failing = F.coalesce((v < a) | (v > b), F.lit(False)) & v.isNotNull() & a.isNotNull() & b.isNotNull()
    return Rule(dataset, rule_id, CRITICAL, criterion, description, failing=failing)


def rule_foreign_key(dataset: str, column: str, parent: str, parent_column: str, rule_id: str, criterion: str, description: str) -> Rule:
    """Rows whose key matches no parent key (NULL matches only NULL), every repeat counted."""

    def count(tables: Mapping[str, DataFrame]) -> DataFrame:
        orphans = orphan_rows(
            tables[dataset].select(column), tables[parent].select(F.col(parent_column).alias(column)), column
        )
        return orphans.agg(F.count(F.lit(1)).cast("bigint").alias("affected_records"))

    return Rule(dataset, rule_id, CRITICAL, criterion, description, table=count)


# ----------------------------------------------------------------------------- evaluation
def _metadata(spark, rules: Sequence[Rule]) -> DataFrame:
    return spark.createDataFrame(
        [(r.dataset, r.rule_id, r.severity, r.criterion, r.description) for r in rules],
        "dataset string, rule_id string, severity string, criterion string, description string",
    )


def measure_rules(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """``dataset, rule_id, affected_records`` for every rule."""
    parts = []
    by_dataset: dict[str, list[Rule]] = {}
    for r in rules:
        if r.aggregate is not None:
            by_dataset.setdefault(r.dataset, []).append(r)
        else:
            parts.append(
                r.table(tables).select(
                    F.lit(r.dataset).alias("dataset"), F.lit(r.rule_id).alias("rule_id"), "affected_records"
                )
            )
    for dataset, rs in by_dataset.items():
        one_pass = tables[dataset].agg(*[r.aggregate.cast("bigint").alias(f"_r{i}") for i, r in enumerate(rs)])
        long = one_pass.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(r.rule_id).alias("rule_id"), F.col(f"_r{i}").alias("affected_records"))
                        for i, r in enumerate(rs)
                    ]
                )
            ).alias("_m")
        )
        parts.append(long.select(F.lit(dataset).alias("dataset"), "_m.rule_id", "_m.affected_records"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_rules(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """The rule report: one row per (dataset, rule_id) with severity, status and counts."""
    spark = next(iter(tables.values())).sparkSession
    counts = measure_rules(tables, rules)
    meta = _metadata(spark, rules)
    joined = meta.join(counts, on=["dataset", "rule_id"], how="left")
    affected = F.coalesce(F.col("affected_records"), F.lit(0)).cast("bigint")
    return joined.select(
        "dataset",
        "rule_id",
        "severity",
        status_of(affected, F.col("severity")).alias("status"),
        affected.alias("affected_records"),
        "criterion",
        "description",
    )


def rule_summary(results: DataFrame) -> DataFrame:
    """Rules per status that occurs."""
    return results.groupBy("status").agg(F.count(F.lit(1)).alias("rules"))


def violation_rows(
    tables: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    carry: Sequence[str],
) -> DataFrame:
    """The rows behind every row rule and foreign-key rule: ``dataset, rule_id, <carry>``.

    One scan per table: each row gets the array of rules it fails, which is exploded.
    """
    parts = []
    by_dataset: dict[str, list[Rule]] = {}
    for r in rules:
        if r.failing is not None:
            by_dataset.setdefault(r.dataset, []).append(r)
    for dataset, rs in by_dataset.items():
        ids = F.filter(
            F.array(*[F.when(r.failing, F.lit(r.rule_id)) for r in rs]), lambda x: x.isNotNull()
        )
        df = tables[dataset].select(*carry, F.explode(ids).alias("rule_id"))
        parts.append(df.select(F.lit(dataset).alias("dataset"), "rule_id", *carry))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
