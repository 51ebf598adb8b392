"""Grouped helpers shared by reports: null-safe key joins and multi-column quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachlake.operators.ordering import approx_quantiles, exact_quantiles


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL (grouped results keep a NULL group)."""
    keys = list(keys)
    if not keys:
        return _single_row_join(left, right)
    alias = {k: f"_r_{k}" for k in keys}
    r = right.select(*[F.col(c).alias(alias[c]) if c in alias else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[alias[k]])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*alias.values())


def _single_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two one-row aggregates side by side on a constant key."""
    return left.withColumn("_one", F.lit(1)).join(right.withColumn("_one", F.lit(1)), "_one").drop("_one")


def grouped_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probs: Sequence[float],
    names: Sequence[str],
    exact: bool = True,
    accuracy: int = 10_000,
) -> DataFrame:
    """Quantiles of several numeric columns per group in one pass, in long format:
    ``keys..., column_name, n, <names>``. NULL and NaN values are skipped."""
    keys = list(keys)
    if not columns:
        types = dict(df.dtypes)
        schema = ", ".join([f"`{k}` {types[k]}" for k in keys] + ["column_name string", "n bigint"] + [f"`{n}` double" for n in names])
        return df.sparkSession.createDataFrame([], schema)
    long = df.select(
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
        ).alias("_cv"),
    ).select(*keys, "_cv.column_name", "_cv.value")
    if exact:
        return exact_quantiles(long, keys + ["column_name"], "value", probs, names)
    return approx_quantiles(long, keys + ["column_name"], "value", probs, names, accuracy)


def quantile_columns(
    df: DataFrame,
    keys: Sequence[str],
    spec: Sequence[tuple[str, float, str]],
    exact: bool = True,
    accuracy: int = 10_000,
) -> DataFrame:
    """Wide quantiles per group: ``spec`` lists (value column, probability, output name).
    Groups without any value of a column get NULL for it; groups absent from ``df`` are absent."""
    keys = list(keys)
    columns = sorted({c for c, _, _ in spec})
    probs = sorted({p for _, p, _ in spec})
    names = [f"_q{i}" for i in range(len(probs))]
    long = grouped_quantiles(df, keys, columns, probs, names, exact, accuracy)
    aggs = []
    for col, p, out in spec:
        q = names[probs.index(p)]
        aggs.append(F.max(F.when(F.col("column_name") == col, F.col(q))).alias(out))
    for col in columns:
        aggs.append(F.max(F.when(F.col("column_name") == col, F.col("n"))).alias(f"_n_{col}"))
    grouped = long.groupBy(*keys) if keys else long.groupBy()
    return grouped.agg(*aggs)
