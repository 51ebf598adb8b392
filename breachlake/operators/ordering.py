"""Exact order statistics that stay distributed when one group holds a large share of the rows.

Two strategies give the same answer:

* **Bounded groups.** When a size check shows that the largest group has at most
  ``in_memory_limit`` values, Spark's exact ``percentile`` aggregate and a ``row_number``
  window are used; a group of that size fits one task's memory.
* **Unbounded groups.** Otherwise the rows are range-sorted on (group, value, random
  tie-break). Range partitioning splits even one huge group, or one hot repeated value,
  across many tasks. Each row's position inside its group is then its index inside its
  sorted partition plus the rows of that group in earlier partitions, a prefix sum over a
  table with one row per (partition, group). The sorted rows are checkpointed so that the
  positions stay fixed however often they are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breachlake.functions.numeric import finite
from breachlake.operators.broadcasting import broadcast_if_small
from breachlake.session import work_dir

#: Largest group (in values) handled by the in-memory path. A percentile buffer holds a
#: group's distinct values (about 5 MB at this size), and an aggregation task keeps up to
#: 128 group buffers before it falls back to sorting, so a task stays well under 1 GB.
IN_MEMORY_LIMIT = 100_000

_TIEBREAK_SEED = 20240917


def _null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    cond = F.lit(True)
    for a, b in pairs:
        cond = cond & left[a].eqNullSafe(right[b])
    return cond


def largest_group(df: DataFrame, keys: Sequence[str]) -> int:
    """Row count of the largest group of ``keys`` (one small aggregate job)."""
    if keys:
        sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        row = sizes.agg(F.max("_n")).first()
    else:
        row = df.agg(F.count(F.lit(1))).first()
    return int(row[0] or 0)


def _sorted_positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Add ``_pos`` (0-based position within its group) and ``_n`` through a global sort."""
    spark = df.sparkSession
    work_dir(spark)  # checkpoint() needs the shared folder
    ordered = (
        df.withColumn("_tb", F.rand(_TIEBREAK_SEED))
        .orderBy(*[F.col(k).asc_nulls_first() for k in keys], *order, F.col("_tb"))
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id() is (partition index << 33) + index inside the partition.
    ordered = ordered.withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    )
    key_alias = [f"_k{i}" for i in range(len(keys))]
    segments = ordered.groupBy("_pid", *keys).agg(
        F.count(F.lit(1)).alias("_c"), F.min("_local").alias("_first")
    )
    by_group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    segments = segments.withColumn(
        "_before",
        F.coalesce(
            F.sum("_c").over(by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).withColumn("_n", F.sum("_c").over(by_group))
    segments = segments.select(
        F.col("_pid").alias("_spid"),
        *[F.col(k).alias(a) for k, a in zip(keys, key_alias)],
        "_before",
        "_first",
        "_n",
    )
    cond = (ordered["_pid"] == segments["_spid"]) & _null_safe_on(
        ordered, segments, list(zip(keys, key_alias))
    )
    joined = ordered.join(segments, cond, "inner")
    out_cols = [c for c in df.columns]
    return joined.select(
        *[ordered[c] for c in out_cols],
        (F.col("_before") + F.col("_local") - F.col("_first")).cast("bigint").alias("_pos"),
        F.col("_n").cast("bigint").alias("_n"),
    )


def positions_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    in_memory_limit: int | None = None,
) -> DataFrame:
    """Add ``_pos``, the 0-based position of each row within its ``keys`` group in ``order``,
    and ``_n``, the group size. Rows equal in ``order`` take consecutive distinct positions.
    NULL keys form one group.
    """
    limit = IN_MEMORY_LIMIT if in_memory_limit is None else in_memory_limit
    keys = list(keys)
    if largest_group(df, keys) <= limit:
        part = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
        return df.withColumn(
            "_pos", (F.row_number().over(part.orderBy(*order)) - 1).cast("bigint")
        ).withColumn("_n", F.count(F.lit(1)).over(part).cast("bigint"))
    return _sorted_positions(df, keys, order)


def _interpolate(lo: Column, hi: Column, pos: Column) -> Column:
    lo_i = F.floor(pos)
    hi_i = F.ceil(pos)
    return F.when(hi_i == lo_i, lo).otherwise((hi_i - pos) * lo + (pos - lo_i) * hi)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    in_memory_limit: int | None = None,
) -> DataFrame:
    """Exact quantiles per group by linear interpolation at ``p * (n - 1)``.

    NULL and NaN values are ignored. Returns one row per group that has a value, with the
    group keys, ``n`` (values used) and one column per name. NULL keys form one group.
    """
    if len(probs) != len(names):
        raise ValueError("one name per probability")
    keys = list(keys)
    limit = IN_MEMORY_LIMIT if in_memory_limit is None else in_memory_limit
    base = df.select(*keys, finite(F.col(value)).alias("_v")).where(F.col("_v").isNotNull())
    if largest_group(base, keys) <= limit:
        grouped = base.groupBy(*keys) if keys else base.groupBy()
        out = grouped.agg(
            F.count(F.lit(1)).alias("n"), F.percentile("_v", [float(p) for p in probs]).alias("_q")
        )
        return out.select(
            *keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)]
        )
    bracketed = _bracketed_quantiles(base, keys, probs, names)
    if bracketed is not None:
        return bracketed
    return _quantiles_from_positions(_sorted_positions(base, keys, [F.col("_v")]), keys, probs, names)


def _quantiles_from_positions(ranked: DataFrame, keys: Sequence[str], probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Interpolated quantiles from rows carrying ``_pos``, ``_n`` and ``_v``."""
    targets = []
    aggs = [F.first("_n").alias("n")]
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        targets += [F.col("_pos") == F.floor(pos), F.col("_pos") == F.ceil(pos)]
        aggs += [
            F.max(F.when(F.col("_pos") == F.floor(pos), F.col("_v"))).alias(f"_lo{i}"),
            F.max(F.when(F.col("_pos") == F.ceil(pos), F.col("_v"))).alias(f"_hi{i}"),
        ]
    hit = targets[0]
    for t in targets[1:]:
        hit = hit | t
    grouped = ranked.where(hit)
    grouped = grouped.groupBy(*keys) if keys else grouped.groupBy()
    out = grouped.agg(*aggs)
    return out.select(
        *keys,
        F.col("n").cast("bigint").alias("n"),
        *[
            _interpolate(F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.lit(float(p)) * (F.col("n") - 1)).alias(name)
            for i, (p, name) in enumerate(zip(probs, names))
        ],
    )


#: Sketch accuracy used to bracket target ranks before the exact step.
BRACKET_ACCURACY = 10_000


def _bracketed_quantiles(
    base: DataFrame, keys: Sequence[str], probs: Sequence[float], names: Sequence[str], accuracy: int | None = None
) -> DataFrame | None:
    """Exact quantiles for large groups without sorting whole groups.

    1. One aggregate per group: ``n``, minimum, maximum and a mergeable quantile sketch read at
       ``p - d`` and ``p + d`` (``d`` three times the sketch's rank error), which brackets the
       values at the target ranks ``floor(p(n-1))`` and ``ceil(p(n-1))``.
    2. One pass counts the values below each bracket and keeps only the values inside it,
       about ``6n / accuracy`` per group and probability.
    3. Those few values are ranked exactly (``positions_within``); the rank of a value is the
       count below its bracket plus its position inside it. A bracket whose ends are equal
       (a heavily repeated value) needs no ranking at all.

    Returns ``None`` when a bracket misses its target rank (the sketch's error bound was not
    met); the caller then ranks whole groups instead.
    """
    keys = list(keys)
    accuracy = accuracy or BRACKET_ACCURACY
    d = 3.0 / accuracy
    points = sorted({min(1.0, max(0.0, p + sign * d)) for p in probs for sign in (-1, 1)})
    grouped = base.groupBy(*keys) if keys else base.groupBy()
    stats = grouped.agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", points, accuracy).alias("_sk"),
    )
    cols = []
    for i, p in enumerate(probs):
        lo_p, hi_p = max(0.0, p - d), min(1.0, p + d)
        lo = F.when(F.lit(lo_p) <= 0.0, F.col("_min")).otherwise(F.col("_sk")[points.index(lo_p)])
        hi = F.when(F.lit(hi_p) >= 1.0, F.col("_max")).otherwise(F.col("_sk")[points.index(hi_p)])
        cols += [lo.alias(f"_L{i}"), hi.alias(f"_U{i}")]
    key_alias = [f"_k{j}" for j in range(len(keys))]
    bounds = stats.select(*[F.col(k).alias(a) for k, a in zip(keys, key_alias)], "_n", *cols)
    bounds = broadcast_if_small(work_table(bounds, "quantile_bounds"))  # so that the values themselves stay where they are
    if keys:
        joined = base.join(bounds, _null_safe_on(base, bounds, list(zip(keys, key_alias))), "inner")
    else:
        joined = _attach_single_row(base, bounds)
    below = (joined.groupBy(*keys) if keys else joined.groupBy()).agg(
        *[F.count_if(F.col("_v") < F.col(f"_L{i}")).alias(f"_below{i}") for i in range(len(probs))],
        *[F.count_if((F.col("_v") >= F.col(f"_L{i}")) & (F.col("_v") <= F.col(f"_U{i}"))).alias(f"_in{i}") for i in range(len(probs))],
    )
    below = work_table(below.select(*[F.col(k).alias(a) for k, a in zip(keys, key_alias)], *[c for c in below.columns if c not in keys]), "quantile_below")
    summary = _join_aliased(bounds, below, key_alias, "inner") if keys else _attach_single_row(bounds, below)
    checks = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        checks.append((F.floor(pos) < F.col(f"_below{i}")) | (F.ceil(pos) >= F.col(f"_below{i}") + F.col(f"_in{i}")))
    miss = checks[0]
    for c in checks[1:]:
        miss = miss | c
    if summary.where(miss).limit(1).count() > 0:
        return None
    # Values inside each bracket, one group per (keys, probability); equal ends need no ranking.
    inside = []
    for i in range(len(probs)):
        part = joined.where((F.col("_v") >= F.col(f"_L{i}")) & (F.col("_v") <= F.col(f"_U{i}")) & (F.col(f"_L{i}") < F.col(f"_U{i}")))
        inside.append(part.select(*keys, F.lit(i).alias("_i"), "_v"))
    pool = inside[0]
    for part in inside[1:]:
        pool = pool.unionByName(part)
    ranked = positions_within(pool, keys + ["_i"], [F.col("_v")])
    picks = ranked.select(*[F.col(k).alias(a) for k, a in zip(keys, key_alias)], "_i", F.col("_pos").alias("_rel"), "_v")
    parts = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo_rank, hi_rank = F.floor(pos) - F.col(f"_below{i}"), F.ceil(pos) - F.col(f"_below{i}")
        mine = picks.where(F.col("_i") == i).drop("_i")
        sel = summary.select(*key_alias, "_n", f"_L{i}", f"_U{i}", f"_below{i}")
        sel = _join_aliased(sel, mine, key_alias, "left") if keys else _attach_single_row(sel, mine, how="left")
        agg_keys = [F.col(a) for a in key_alias]
        g = sel.groupBy(*agg_keys) if keys else sel.groupBy()
        parts.append(
            g.agg(
                F.first("_n").alias("n"),
                F.first(f"_L{i}").alias("_L"),
                F.first(f"_U{i}").alias("_U"),
                F.max(F.when(F.col("_rel") == lo_rank, F.col("_v"))).alias("_lo"),
                F.max(F.when(F.col("_rel") == hi_rank, F.col("_v"))).alias("_hi"),
            ).select(
                *agg_keys,
                "n",
                F.when(F.col("_L") == F.col("_U"), F.col("_L"))
                .otherwise(_interpolate(F.col("_lo"), F.col("_hi"), F.lit(float(p)) * (F.col("n") - 1)))
                .alias(names[i]),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = _join_aliased(out, part.drop("n"), key_alias, "inner") if keys else _attach_single_row(out, part.drop("n"))
    return out.select(*[F.col(a).alias(k) for k, a in zip(keys, key_alias)], F.col("n").cast("bigint"), *names)


def _join_aliased(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on same-named key columns where NULL equals NULL, keeping the left keys."""
    r = right.select(*[F.col(c).alias(f"{c}_r") if c in keys else F.col(c) for c in right.columns])
    cond = _null_safe_on(left, r, [(k, f"{k}_r") for k in keys])
    return left.join(r, cond, how).drop(*[f"{k}_r" for k in keys])


def _attach_single_row(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join a frame to a one-row frame (whole-table statistics) on a constant key; the one
    row is broadcast, so the other side is not shuffled."""
    return left.withColumn("_one", F.lit(1)).join(F.broadcast(right.withColumn("_one", F.lit(1))), "_one", how).drop("_one")


def work_table(df: DataFrame, name: str) -> DataFrame:
    """Checkpoint a small intermediate table into the shared work folder (cuts lineage)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles: each result is an actual value whose rank is within
    ``n / accuracy`` of the target. Mergeable sketches, so any group size is fine."""
    keys = list(keys)
    base = df.select(*keys, finite(F.col(value)).alias("_v")).where(F.col("_v").isNotNull())
    grouped = base.groupBy(*keys) if keys else base.groupBy()
    out = grouped.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", [float(p) for p in probs], accuracy).alias("_q"),
    )
    return out.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def column_medians(df: DataFrame, columns: Sequence[str], in_memory_limit: int | None = None) -> dict:
    """Exact whole-table medians of several columns, as driver-side scalars (one per column)."""
    if not columns:
        return {}
    long = unpivot_values(df, columns)
    rows = exact_quantiles(long, ["column_name"], "value", [0.5], ["median"], in_memory_limit).collect()
    found = {r["column_name"]: r["median"] for r in rows}
    return {c: found.get(c) for c in columns}


def medians_of_counts(counts: DataFrame, columns: Sequence[str]) -> dict:
    """Exact medians of ``column_name, value, n``, where each value stands for ``n`` rows; None without values.

    Counts of a value are summed up first, so negative ones take rows away. The different values are sorted over
    all tasks once, and the sums of whole partitions tell at which position each partition starts.
    """
    totals = counts.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.sum("n").alias("n")).where("n > 0")
    ordered = work_table(totals.repartitionByRange("column_name", "value").withColumn("_part", F.spark_partition_id()), "counts")
    by_column = Window.partitionBy("column_name")
    starts = ordered.groupBy("column_name", "_part").agg(F.sum("n").alias("_c")).select(
        "column_name", "_part", (F.sum("_c").over(by_column.orderBy("_part")) - F.col("_c")).alias("_start"), F.sum("_c").over(by_column).alias("_n"))
    end = F.col("_start") + F.sum("n").over(Window.partitionBy("column_name", "_part").orderBy("value"))
    placed = ordered.join(starts, ["column_name", "_part"]).withColumn("_end", end)

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_end") > rank) & (F.col("_end") - F.col("n") <= rank), F.col("value")))

    middles = placed.groupBy("column_name").agg(at(F.floor((F.col("_n") - 1) / 2)).alias("lo"), at(F.floor(F.col("_n") / 2)).alias("hi")).collect()
    found = {r["column_name"]: r["lo"] if r["lo"] == r["hi"] else 0.5 * r["lo"] + 0.5 * r["hi"] for r in middles}
    return {c: found.get(c) for c in columns}


def unpivot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long format ``(column_name, value double)`` of numeric columns."""
    return df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                    for c in columns
                ]
            )
        ).alias("_cv")
    ).select("_cv.column_name", "_cv.value")


#: Percentile grid read from the sketch when target ranks differ from group to group
#: (sketch percentages must be constants); step 1/GRID_STEPS.
GRID_STEPS = 1000


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], value: str, targets: DataFrame, in_memory_limit: int | None = None
) -> DataFrame:
    """The value at a given 0-based rank in each group, ranks ascending by ``value``.

    ``targets`` has the group keys and ``_r`` (the rank wanted). Returns the keys, ``_r`` and
    ``_value``. NULL and NaN values are ignored. Groups are never fully sorted: a sketch read
    on a fixed percentile grid brackets each target rank, one pass counts the values below the
    bracket, and only the values inside it are ranked. A bracket that misses its rank falls
    back to ranking whole groups with the distributed sort.
    """
    keys = list(keys)
    limit = IN_MEMORY_LIMIT if in_memory_limit is None else in_memory_limit
    key_alias = [f"_k{j}" for j in range(len(keys))]
    base = df.select(*keys, finite(F.col(value)).alias("_v")).where(F.col("_v").isNotNull())
    tgt = targets.select(*[F.col(k).alias(a) for k, a in zip(keys, key_alias)], F.col("_r").cast("bigint"))
    if largest_group(base, keys) <= limit:
        ranked = positions_within(base, keys, [F.col("_v")], in_memory_limit=limit)
    else:
        ranked = _ranked_near_targets(base, keys, key_alias, tgt)
        if ranked is None:
            ranked = _sorted_positions(base, keys, [F.col("_v")])
    picked = ranked.select(*[F.col(k).alias(a) for k, a in zip(keys, key_alias)], F.col("_pos"), F.col("_v"))
    joined = _join_aliased(tgt, picked, key_alias, "left") if keys else _attach_single_row(tgt, picked, how="left")
    hit = joined.where(F.col("_pos") == F.col("_r"))
    return hit.select(*[F.col(a).alias(k) for k, a in zip(keys, key_alias)], "_r", F.col("_v").alias("_value"))


def _ranked_near_targets(base: DataFrame, keys: Sequence[str], key_alias: Sequence[str], tgt: DataFrame) -> DataFrame | None:
    """Rows inside each group's bracket with their exact group-wide ``_pos``; ``None`` when a
    bracket misses its target rank."""
    accuracy = BRACKET_ACCURACY
    grid = [i / GRID_STEPS for i in range(GRID_STEPS + 1)]
    d = 3.0 / accuracy
    grouped = base.groupBy(*keys) if keys else base.groupBy()
    stats = grouped.agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", grid, accuracy).alias("_sk"),
    ).select(*[F.col(k).alias(a) for k, a in zip(keys, key_alias)], "_n", "_min", "_max", "_sk")
    stats = _join_aliased(stats, tgt, key_alias, "inner") if keys else _attach_single_row(stats, tgt)
    p = F.when(F.col("_n") > 1, F.col("_r") / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    lo_i = F.floor((p - d) * GRID_STEPS).cast("int")
    hi_i = F.ceil((p + d) * GRID_STEPS).cast("int")
    bounds = stats.select(
        *key_alias, "_n", "_r",
        F.when(lo_i <= 0, F.col("_min")).otherwise(F.element_at("_sk", lo_i + 1)).alias("_L"),
        F.when(hi_i >= GRID_STEPS, F.col("_max")).otherwise(F.element_at("_sk", hi_i + 1)).alias("_U"),
    )
    bounds = broadcast_if_small(work_table(bounds, "rank_bounds"))
    joined = _join_with_alias(base, bounds, keys, key_alias)
    counts = (joined.groupBy(*keys) if keys else joined.groupBy()).agg(
        F.count_if(F.col("_v") < F.col("_L")).alias("_below"),
        F.count_if((F.col("_v") >= F.col("_L")) & (F.col("_v") <= F.col("_U"))).alias("_in"),
    ).select(*[F.col(k).alias(a) for k, a in zip(keys, key_alias)], "_below", "_in")
    counts = work_table(counts, "rank_counts")
    summary = _join_aliased(bounds, counts, key_alias, "inner") if keys else _attach_single_row(bounds, counts)
    if summary.where((F.col("_r") < F.col("_below")) | (F.col("_r") >= F.col("_below") + F.col("_in"))).limit(1).count() > 0:
        return None
    inside = joined.where((F.col("_v") >= F.col("_L")) & (F.col("_v") <= F.col("_U"))).select(*keys, "_v")
    ranked = positions_within(inside, keys, [F.col("_v")])
    below = summary.select(*key_alias, "_below")
    ranked = _join_with_alias(ranked, below, keys, key_alias)
    return ranked.select(*keys, "_v", (F.col("_pos") + F.col("_below")).alias("_pos"))


def _join_with_alias(df: DataFrame, small: DataFrame, keys: Sequence[str], key_alias: Sequence[str]) -> DataFrame:
    """Attach a per-group table keyed by aliased columns to rows keyed by ``keys``."""
    if not keys:
        return _attach_single_row(df, small)
    return df.join(small, _null_safe_on(df, small, list(zip(keys, key_alias))), "inner").drop(*key_alias)
