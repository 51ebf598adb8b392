"""Joins, rankings, ordering and unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breachlake.operators.ordering import positions_within

def left_join_suffixed(
    left: DataFrame,
    rights: Sequence[tuple[DataFrame, str]],
    on: str,
    null_safe: bool = True,
) -> DataFrame:
    """Left-join each right table in turn on ``on``; right-hand names that collide with
    columns already present get the table's suffix. With ``null_safe`` NULL keys match."""
    out = left
    for right, suffix in rights:
        taken = set(out.columns)
        renamed = right.select(
            F.col(on).alias("_rkey"),
            *[F.col(c).alias(c + suffix if c in taken else c) for c in right.columns if c != on],
        )
        cond = out[on].eqNullSafe(renamed["_rkey"]) if null_safe else out[on] == renamed["_rkey"]
        out = out.join(renamed, cond, "left").drop("_rkey")
    return out


def orphan_rows(child: DataFrame, parent: DataFrame, on: str) -> DataFrame:
    """Child rows whose key is absent from the parent; a NULL key matches only a NULL key."""
    keys = parent.select(F.col(on).alias("_pkey")).distinct()
    return child.join(keys, child[on].eqNullSafe(keys["_pkey"]), "left_anti")


def dense_rank_within(df: DataFrame, partition: Sequence[str], order: Column, name: str) -> DataFrame:
    """Dense rank within ``partition`` in ``order`` (e.g. ``F.desc_nulls_last("x")``)."""
    return df.withColumn(name, F.dense_rank().over(Window.partitionBy(*partition).orderBy(order)).cast("int"))


def top_k_values(df: DataFrame, column: str, k: int, count_name: str = "n") -> DataFrame:
    """The ``k`` most frequent non-null values with counts and ``position``; ties by value."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.desc(count_name), F.asc(column)).limit(k)
    return top.withColumn(
        "position", F.row_number().over(Window.orderBy(F.desc(count_name), F.asc(column))).cast("int")
    )


def keep_top_categories(df: DataFrame, column: str, k: int) -> DataFrame:
    """Rows whose ``column`` value is among the ``k`` most frequent (ties by value)."""
    top = top_k_values(df, column, k).select(column)
    return df.join(F.broadcast(top), on=column, how="left_semi")


def order_by_levels(df: DataFrame, column: str, levels: Sequence[str]) -> DataFrame:
    """Rows in a declared level order with a 1-based ``position``. A missing level appears
    with NULLs, an undeclared one is dropped."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(i + 1, lvl) for i, lvl in enumerate(levels)], f"position int, {column} string")
    return grid.join(df, on=column, how="left").orderBy("position")


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group in ``order``; Spark plans it as a window group limit."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def ecdf_positions(df: DataFrame, by: Sequence[str], value: str, name: str = "position") -> DataFrame:
    """Within each group sort ``value`` ascending and give the i-th row ``i / (n - 1)``
    (0 when n = 1); tied values take consecutive distinct positions. Exact and distributed:
    see :func:`positions_within`."""
    ranked = positions_within(df, by, [F.col(value)])
    pos = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(F.col("_pos") / (F.col("_n") - 1))
    return ranked.withColumn(name, pos.cast("double")).drop("_pos", "_n")


def union_reports(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack per-table results by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def sort_rows(df: DataFrame, keys: Sequence[tuple[str, bool]], limit: int | None = None) -> DataFrame:
    """Sort by ``(column, ascending)`` pairs with NULLs last in either direction; with
    ``limit`` Spark plans a top-k (``TakeOrderedAndProject``) instead of a full sort."""
    order = [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last() for c, asc in keys]
    out = df.orderBy(*order)
    return out.limit(limit) if limit is not None else out
