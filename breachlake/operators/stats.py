"""Profiling and statistics operators; every result is a small DataFrame computed on the executors.

Per-column work is done in long format (``column_name, value``), so one aggregate covers all
columns and the column list only shapes the plan. Exact quantiles come from
:mod:`breachlake.operators.ordering`, which stays distributed for groups of any size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breachlake.functions.numeric import finite, is_missing, round_half_even
from breachlake.functions.text import float_text
from breachlake.operators.broadcasting import broadcast_if_small
from breachlake.operators.clean import surplus_rows
from breachlake.operators.grouping import join_on_keys
from breachlake.operators.ordering import approx_quantiles, exact_quantiles, unpivot_values, work_table


#: Columns whose sketch estimate is at most this many values get an exact distinct count.
EXACT_DISTINCT_BELOW = 10_000


def _names_frame(spark, names: Sequence[str]) -> DataFrame:
    rows = [(i, n) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "_order int, column_name string")


# ----------------------------------------------------------------------------- missingness
def missingness(df: DataFrame, dataset: str, columns: Mapping[str, bool], places: int = 2) -> DataFrame:
    """Columns with a missing value (NULL, or NaN in doubles): count, percentage of rows and
    the reading order as ``rank`` (worst first, ties by column name)."""
    names = list(columns)
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(F.col(c), columns[c])).alias(f"_m{i}") for i, c in enumerate(names)],
    )
    long = counts.select(
        "_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("nulls")) for i, c in enumerate(names)])
        ).alias("_c"),
    ).select("_rows", "_c.column_name", "_c.nulls")
    long = long.where(F.col("nulls") > 0).withColumn(
        "null_pct", round_half_even(F.col("nulls") * 100.0 / F.col("_rows"), places)
    )
    w = Window.orderBy(F.desc("null_pct"), F.desc("nulls"), F.asc("column_name"))
    return long.select(
        F.lit(dataset).alias("dataset"),
        "column_name",
        F.col("nulls").cast("bigint"),
        "null_pct",
        F.row_number().over(w).cast("int").alias("rank"),
    )


# ----------------------------------------------------------------------------- profiles
def _typed_long(df: DataFrame) -> DataFrame:
    """One row per (column, cell): ``column_name`` plus the value in a typed slot (``s``
    text, ``d`` floating point, ``l`` integral, ``o`` anything else as text)."""
    numeric_int = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)
    cells = []
    for f in df.schema.fields:
        c = F.col(f.name)
        is_s = isinstance(f.dataType, T.StringType)
        is_d = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        is_l = isinstance(f.dataType, numeric_int)
        cells.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                (c if is_s else F.lit(None).cast("string")).alias("s"),
                (c.cast("double") if is_d else F.lit(None).cast("double")).alias("d"),
                (c.cast("bigint") if is_l else F.lit(None).cast("bigint")).alias("l"),
                (c.cast("string") if not (is_s or is_d or is_l) else F.lit(None).cast("string")).alias("o"),
                c.isNull().alias("is_null"),
            )
        )
    return df.select(F.explode(F.array(*cells)).alias("_v")).select("_v.*")


def column_profile(df: DataFrame, dataset: str, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Per column: Spark type, NULL count and percentage, distinct non-NULL values and (exact
    mode) the smallest non-NULL value as text. NaN is a value here, not a NULL.

    Everything is computed in long format, one row per (column, cell): NULL counts and
    minimums are a grouped aggregate on the column name, exact distinct counts group
    (column, typed value) once, and the approximate mode keeps one HyperLogLog++ sketch per
    column. A wide aggregate over every column would generate code too large to compile."""
    spark = df.sparkSession
    fields = df.schema.fields
    meta = spark.createDataFrame(
        [(i, f.name, f.dataType.simpleString(), isinstance(f.dataType, (T.DoubleType, T.FloatType))) for i, f in enumerate(fields)],
        "_order int, column_name string, data_type string, _is_double boolean",
    )
    long = _typed_long(df)
    per_column = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("is_null")).alias("nulls"),
        F.min("s").alias("_min_s"),
        F.min("d").alias("_min_d"),
        F.min("l").alias("_min_l"),
        F.min("o").alias("_min_o"),
    )
    values = long.where(~F.col("is_null"))
    if exact:
        distinct = values.select("column_name", "s", "d", "l", "o").distinct().groupBy("column_name").agg(
            F.count(F.lit(1)).alias("distinct_values")
        )
    else:
        hashed = values.select("column_name", F.xxhash64("s", "d", "l", "o").alias("h"))
        sketch = hashed.groupBy("column_name").agg(F.approx_count_distinct("h", rsd).alias("_approx"))
        # A sketch can be a value or two off on a column with few values, which is a large
        # relative error there; those columns are counted exactly (their distinct sets are
        # small, so the partial aggregate keeps the shuffle small). One row per column.
        small = [r["column_name"] for r in sketch.collect() if r["_approx"] <= EXACT_DISTINCT_BELOW]
        exact_small = (
            values.where(F.col("column_name").isin(*small)).select("column_name", "s", "d", "l", "o").distinct()
            .groupBy("column_name").agg(F.count(F.lit(1)).alias("_exact"))
        )
        distinct = sketch.join(exact_small, "column_name", "left").select(
            "column_name", F.coalesce(F.col("_exact"), F.col("_approx")).alias("distinct_values")
        )
    out = meta.join(per_column, "column_name", "left").join(distinct, "column_name", "left")
    example = F.when(F.col("_is_double"), float_text(F.col("_min_d"))).otherwise(
        F.coalesce(F.col("_min_s"), F.col("_min_l").cast("string"), F.col("_min_o"))
    )
    return out.select(
        F.lit(dataset).alias("dataset"),
        "column_name",
        "data_type",
        F.col("nulls").cast("bigint"),
        round_half_even(F.col("nulls") * 100.0 / F.col("_rows"), 2).alias("null_pct"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
        *([example.alias("example")] if exact else []),
    )


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample deviation, minimum, quartiles and maximum of each numeric column,
    over non-NULL, non-NaN values. Quartiles interpolate at ``p * (n - 1)`` (exact) or are
    actual values within ``n / accuracy`` ranks (approximate)."""
    spark = df.sparkSession
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.LongType, T.IntegerType))]
    long = unpivot_values(df, columns).withColumn("value", finite(F.col("value"))).where(F.col("value").isNotNull())
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    probs, names = [0.25, 0.5, 0.75], ["q25", "q50", "q75"]
    if exact:
        quarts = exact_quantiles(long, ["column_name"], "value", probs, names).drop("n")
    else:
        quarts = approx_quantiles(long, ["column_name"], "value", probs, names, accuracy).drop("n")
    grid = _names_frame(spark, columns)
    out = grid.join(moments, "column_name", "left").join(quarts, "column_name", "left")
    return out.orderBy("_order").select(
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


# ----------------------------------------------------------------------------- frequencies
def value_counts(df: DataFrame, columns: Sequence[str], places: int = 3) -> DataFrame:
    """Frequencies of each value (NULL included) of several columns, with the share of all rows."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("_cv")
    ).select("_cv.*")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("column_name"))
    return counts.select("column_name", "value", F.col("n").cast("bigint"), round_half_even(F.col("n") / total, places).alias("share"))


def crosstab(df: DataFrame, row: str, col: str, count_name: str = "n") -> DataFrame:
    """Counts for every pair of a row value and a column value that each occur (NULLs dropped),
    zero-filled. The pairs come from the two lists of different values."""
    clean = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = clean.groupBy(row, col).agg(F.count(F.lit(1)).alias(count_name))
    pairs = counts.select(row).distinct().crossJoin(counts.select(col).distinct())
    return pairs.join(counts, [row, col], "left").select(row, col, F.coalesce(count_name, F.lit(0)).cast("bigint").alias(count_name))


# ----------------------------------------------------------------------------- distributions
def box_stats(df: DataFrame, by: str, value: str) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and counts beyond them."""
    rows = df.select(by, finite(F.col(value)).alias("_v")).where(F.col("_v").isNotNull() & F.col(by).isNotNull())
    q = exact_quantiles(rows, [by], "_v", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    q = broadcast_if_small(work_table(q.withColumn("iqr", F.col("q3") - F.col("q1")), "quartiles"))
    j = rows.join(q, on=by, how="inner")
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    whiskers = j.groupBy(by).agg(
        F.min(F.when(F.col("_v") >= lo_fence, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= hi_fence, F.col("_v"))).alias("whisker_high"),
    )
    whiskers = broadcast_if_small(work_table(whiskers, "whiskers"))
    j2 = rows.join(whiskers, on=by, how="inner")
    outliers = j2.groupBy(by).agg(
        F.count_if(F.col("_v") < F.col("whisker_low")).alias("outliers_low"),
        F.count_if(F.col("_v") > F.col("whisker_high")).alias("outliers_high"),
    )
    out = q.join(whiskers, by).join(outliers, by)
    return out.select(
        by, F.col("n").cast("bigint"), "q1", "median", "q3", "iqr", "whisker_low", "whisker_high",
        F.col("outliers_low").cast("bigint"), F.col("outliers_high").cast("bigint"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r of every pair (lower triangle: y listed before x), each pair on its own
    complete rows; NULL when fewer than two rows or a side is constant. One aggregate."""
    vals = df.select(*[finite(F.col(c)).alias(f"_c{i}") for i, c in enumerate(columns)])
    pairs = [(i, j) for i in range(len(columns)) for j in range(i)]
    aggs = []
    for k, (i, j) in enumerate(pairs):
        x, y = f"_c{i}", f"_c{j}"
        aggs += [
            F.regr_count(x, y).alias(f"_n{k}"),
            F.regr_sxx(x, y).alias(f"_a{k}"),
            F.regr_syy(x, y).alias(f"_b{k}"),
            F.regr_sxy(x, y).alias(f"_s{k}"),
        ]
    one = vals.agg(*aggs)
    structs = []
    for k, (i, j) in enumerate(pairs):
        n = F.col(f"_n{k}")
        r = F.try_divide(F.col(f"_s{k}"), F.sqrt(F.col(f"_a{k}") * F.col(f"_b{k}")))
        r = F.when((n >= 2) & (F.col(f"_a{k}") > 0) & (F.col(f"_b{k}") > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
        structs.append(
            F.struct(F.lit(columns[i]).alias("x"), F.lit(columns[j]).alias("y"), n.cast("bigint").alias("n"), r.alias("r"))
        )
    return one.select(F.explode(F.array(*structs)).alias("_p")).select("_p.*")


def pearson_moments(df: DataFrame, x: str, y: str) -> DataFrame:
    """n, r and the regression line of ``y`` on ``x`` over rows where both are finite."""
    vals = df.select(finite(F.col(x)).alias("_x"), finite(F.col(y)).alias("_y")).where(
        F.col("_x").isNotNull() & F.col("_y").isNotNull()
    )
    return vals.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx("_y", "_x").alias("sxx"),
        F.regr_syy("_y", "_x").alias("syy"),
        F.regr_sxy("_y", "_x").alias("sxy"),
        F.avg("_x").alias("mx"),
        F.avg("_y").alias("my"),
        F.min("_x").alias("xmin"),
        F.max("_x").alias("xmax"),
    )


def linear_trend(df: DataFrame, x: str, y: str, points: int = 200) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` at ``points`` evenly spaced x from min to max."""
    m = pearson_moments(df, x, y)
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    m = m.withColumn("slope", slope).withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx"))
    grid = m.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    )
    xv = F.col("xmin") + F.col("point") * (F.col("xmax") - F.col("xmin")) / F.lit(float(points - 1))
    return grid.select(
        F.col("point").cast("int"),
        xv.alias("x"),
        (F.col("intercept") + F.col("slope") * xv).alias("y"),
        "slope",
        "intercept",
    )


def group_histogram(
    df: DataFrame, by: str, value: str, bins: int, levels: Sequence[str] | None = None
) -> DataFrame:
    """Equal-width histogram over each group's own range (widened by 0.5 each way when the
    range is a single value). Bins are closed below and open above, the last closed at both
    ends; empty bins are kept. Also the group's size and exact median."""
    rows = df.select(by, finite(F.col(value)).alias("_v")).where(F.col("_v").isNotNull() & F.col(by).isNotNull())
    if levels is not None:
        rows = rows.where(F.col(by).isin(*levels))
    ranges = rows.groupBy(by).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    ranges = ranges.select(
        by,
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    ranges = broadcast_if_small(work_table(ranges, "ranges"))
    # The division may miss an edge by a rounding error, so the guess is held against the edges returned below.
    guess = F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")).cast("int") + 1
    binned = rows.join(ranges, by).withColumn("_g", guess)
    moved = F.when(F.col("_v") >= F.col("_lo") + F.col("_g") * F.col("_w"), F.col("_g") + 1).when(
        F.col("_v") < F.col("_lo") + (F.col("_g") - 1) * F.col("_w"), F.col("_g") - 1
    )
    binned = binned.withColumn("bin", F.least(F.lit(bins), F.coalesce(moved, F.col("_g"))))
    counts = binned.groupBy(by, "bin").agg(F.count(F.lit(1)).alias("n"))
    med = exact_quantiles(rows, [by], "_v", [0.5], ["band_median"]).withColumnRenamed("n", "band_n")
    grid = ranges.select(by, "_lo", "_w", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [by, "bin"], "left").join(med, by, "left")
    lower = F.col("_lo") + (F.col("bin") - 1) * F.col("_w")
    upper = F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * F.col("_w"))
    return out.select(
        by,
        F.col("bin").cast("int"),
        lower.alias("lower"),
        upper.alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.col("band_n").cast("bigint"),
        "band_median",
    )


def compare_medians(df: DataFrame, flag: str, value: str, labels: tuple[str, str] = ("1", "0")) -> DataFrame:
    """Row counts and exact medians of ``value`` for flag 1 and flag 0, and the relative gap in
    percent, NULL when the flag-0 median it is measured against is 0 or NULL."""
    rows = df.select(F.col(flag).cast("int").alias("_f"), finite(F.col(value)).alias("_v")).where(F.col("_v").isNotNull())
    med = exact_quantiles(rows, ["_f"], "_v", [0.5], ["m"])
    one = med.agg(
        F.coalesce(F.max(F.when(F.col("_f") == 1, F.col("n"))), F.lit(0)).cast("bigint").alias("n_a"),
        F.coalesce(F.max(F.when(F.col("_f") == 0, F.col("n"))), F.lit(0)).cast("bigint").alias("n_b"),
        F.max(F.when(F.col("_f") == 1, F.col("m"))).alias("m_a"),
        F.max(F.when(F.col("_f") == 0, F.col("m"))).alias("m_b"),
    )
    gap = F.when(F.col("m_b") != 0, (F.col("m_a") - F.col("m_b")) / F.col("m_b") * 100.0)
    return one.withColumn("gap", gap)


def table_shape(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows, columns, missing cells (NULL, or NaN in doubles) and surplus identical rows."""
    cols = list(columns) if columns is not None else df.columns
    types = dict(df.dtypes)
    missing = None
    for c in cols:
        m = F.count_if(is_missing(F.col(c), types[c] in ("double", "float")))
        missing = m if missing is None else missing + m
    shape = df.agg(F.count(F.lit(1)).alias("rows"), missing.cast("bigint").alias("null_cells"))
    return join_on_keys(shape, surplus_rows(df, cols, "duplicate_rows"), []).withColumn("columns", F.lit(len(cols)).cast("int"))
