"""Leakage-safe feature preparation: split, caps, fills, encodings and robust scaling.

Every statistic is fitted on training rows only and applied unchanged to any other rows.
Fits are aggregates whose results are small (a few numbers or a level list per column);
they are collected into a plain ``dict`` (the *fitted state*), which the transform turns
back into column expressions. The same state is stored with a saved model, so scoring
one row alone gives the same result as scoring it in a batch.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breachlake.functions.numeric import finite
from breachlake.operators.grouping import grouped_quantiles
from breachlake.operators import ordering
from breachlake.operators.ordering import values_at_ranks

#: Most one-hot levels accepted for one column; more would mean a free-text column slipped in.
MAX_LEVELS = 10_000


@dataclass(frozen=True)
class FeatureSpec:
    """Which column plays which role in the Gold matrix, and the label."""

    ordinal: Mapping[str, Sequence[str]]
    onehot: Sequence[str]
    capped: Sequence[str]
    scaled: Sequence[str]
    boolean: Sequence[str]
    passthrough: Sequence[str]
    label: str
    missing_category: str = "nao_informado"
    cap_k: float = 1.5
    drop_first: bool = True
    passthrough_fill: float = -1.0
    extra: dict = field(default_factory=dict)

    def roles(self) -> list[tuple[str, str]]:
        out = [(c, "ordinal") for c in self.ordinal]
        out += [(c, "onehot") for c in self.onehot]
        out += [(c, "capped_scaled") for c in self.capped]
        out += [(c, "scaled") for c in self.scaled]
        out += [(c, "boolean") for c in self.boolean]
        out += [(c, "passthrough") for c in self.passthrough]
        out.append((self.label, "label"))
        return out


# ----------------------------------------------------------------------------- split
def test_quotas(class_counts: Mapping[int, int], test_share: float) -> dict[int, int]:
    """Exact per-class test quotas: ``ceil(share * n)`` in total, each class the floor of its
    proportional share, remaining slots to the largest remainders (ties to the smaller class
    value). Classes of 435 and 415 at 0.2 give 87 and 83."""
    n = sum(class_counts.values())
    share = Fraction(str(test_share))
    total = math.ceil(share * n)
    exact = {c: Fraction(total * k, n) if n else Fraction(0) for c, k in class_counts.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quotas.values())
    order = sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, label: str, key: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` (train/test) with exact per-class test quotas.

    Within a class, rows are ordered by ``md5("<seed>:<key>")`` and then the key, and the
    first ``quota`` go to test: the same input and seed give the same split whatever the
    partitioning. Classes are not sorted: the first 52 bits of the digest (exact in a double)
    give a numeric order, the value at rank ``quota - 1`` of each class is found with
    :func:`values_at_ranks`, rows below it go to test, and the few rows equal to it are
    ordered by the full digest and the key to fill the quota exactly.
    """
    counts = {int(r[0]): int(r[1]) for r in df.groupBy(label).count().collect()}
    quotas = test_quotas(counts, test_share)
    spark = df.sparkSession
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))))
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(label) == c, F.lit(q)).otherwise(quota)
    if max(counts.values(), default=0) <= ordering.IN_MEMORY_LIMIT:
        # Every class fits one task: number its rows with a window directly.
        order = Window.partitionBy(label).orderBy("_h", F.col(key).asc_nulls_first())
        ranked = df.withColumn("_h", digest).withColumn("_rank", F.row_number().over(order))
        return ranked.withColumn("split", F.when(F.col("_rank") <= quota, F.lit("test")).otherwise(F.lit("train"))).select(
            *df.columns, "split"
        )
    rows = df.withColumn("_h", digest).withColumn("_h52", F.conv(F.substring("_h", 1, 13), 16, 10).cast("double"))
    wanted = [(c, q - 1) for c, q in quotas.items() if q > 0]
    if not wanted:
        return df.withColumn("split", F.lit("train"))
    targets = spark.createDataFrame(wanted, f"{label} int, _r bigint")
    cut = values_at_ranks(rows.withColumn(label, F.col(label).cast("int")), [label], "_h52", targets)
    cut = cut.select(F.col(label).alias("_c"), F.col("_value").alias("_t"))
    marked = rows.join(F.broadcast(cut), rows[label].cast("int") == F.col("_c"), "left").withColumn("_q", quota)
    below = marked.where(F.col("_h52") < F.col("_t")).groupBy(F.col(label).alias("_bl")).agg(F.count(F.lit(1)).alias("_b"))
    ties = marked.where(F.col("_h52") == F.col("_t"))
    ties = ties.join(F.broadcast(below), ties[label] == F.col("_bl"), "left").withColumn(
        "_tie_rank", F.row_number().over(Window.partitionBy(label).orderBy("_h", F.col(key).asc_nulls_first()))
    )
    chosen = ties.where(F.col("_tie_rank") <= F.col("_q") - F.coalesce(F.col("_b"), F.lit(0))).select(
        F.col(key).alias("_tk"), F.lit(True).alias("_tie_test")
    )
    out = marked.join(chosen, marked[key].eqNullSafe(chosen["_tk"]), "left")
    is_test = F.coalesce(F.col("_h52") < F.col("_t"), F.lit(False)) | F.coalesce(F.col("_tie_test"), F.lit(False))
    return out.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train"))).select(*df.columns, "split")


# ----------------------------------------------------------------------------- caps
def fit_caps(train: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """``column_name, q1, q3, lower, upper`` with limits ``q1 - k*iqr`` and ``q3 + k*iqr``."""
    q = grouped_quantiles(train, [], columns, [0.25, 0.75], ["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "column_name", "q1", "q3", (F.col("q1") - k * iqr).alias("lower"), (F.col("q3") + k * iqr).alias("upper")
    )


def caps_dict(caps: DataFrame) -> dict[str, tuple[float, float]]:
    return {r["column_name"]: (r["lower"], r["upper"]) for r in caps.collect()}


def clip(df: DataFrame, caps: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Clip each capped column (as double) into its limits; NULL stays NULL."""
    out = {}
    for c, (lo, hi) in caps.items():
        v = F.col(c).cast("double")
        if lo is None or hi is None:
            out[c] = v
            continue
        out[c] = F.when(v < lo, F.lit(float(lo))).when(v > hi, F.lit(float(hi))).otherwise(v)
    return df.withColumns(out)


def outlier_counts(frames: Mapping[str, DataFrame], caps: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Values strictly outside the caps per column and split (``frames`` maps split -> rows)."""
    parts = []
    for split, df in frames.items():
        aggs = []
        for c, (lo, hi) in caps.items():
            v = finite(F.col(c))
            aggs.append(
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(split).alias("split"),
                    F.count_if(v < F.lit(lo)).cast("bigint").alias("below"),
                    F.count_if(v > F.lit(hi)).cast("bigint").alias("above"),
                )
            )
        one = df.agg(F.array(*aggs).alias("_a"))
        parts.append(one.select(F.explode("_a").alias("_o")).select("_o.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("total", F.col("below") + F.col("above"))


# ----------------------------------------------------------------------------- fills
def fit_fills(train: DataFrame, spec: FeatureSpec) -> DataFrame:
    """``column_name, strategy, fill_text, fill_number`` for ordinal, one-hot, capped, scaled
    and boolean columns. ``train`` must already be capped. Medians interpolate; the boolean
    mode is false on a tie (and when there is no value)."""
    spark = train.sparkSession
    numeric = list(spec.capped) + list(spec.scaled)
    med = grouped_quantiles(train, [], numeric, [0.5], ["median"]).select("column_name", "median")
    mode = _boolean_modes(train, spec.boolean)
    cats = list(spec.ordinal) + list(spec.onehot)
    grid = spark.createDataFrame(
        [(i, c, s) for i, (c, s) in enumerate([(c, "constant") for c in cats] + [(c, "median") for c in numeric] + [(c, "mode") for c in spec.boolean])],
        "_order int, column_name string, strategy string",
    )
    out = grid.join(med, "column_name", "left").join(mode, "column_name", "left")
    return out.orderBy("_order").select(
        "column_name",
        "strategy",
        F.when(F.col("strategy") == "constant", F.lit(spec.missing_category)).otherwise(F.col("fill_text")).alias("fill_text"),
        F.when(F.col("strategy") == "median", F.col("median")).alias("fill_number"),
    )


def _boolean_modes(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, fill_text``: the most frequent non-NULL value, false on a tie."""
    if not columns:
        return train.sparkSession.createDataFrame([], "column_name string, fill_text string")
    counts = train.agg(
        *[F.count_if(F.col(c).cast("boolean")).alias(f"_t{i}") for i, c in enumerate(columns)],
        *[F.count_if(~F.col(c).cast("boolean")).alias(f"_f{i}") for i, c in enumerate(columns)],
    )
    modes = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.when(F.col(f"_t{i}") > F.col(f"_f{i}"), F.lit("true")).otherwise(F.lit("false")).alias("fill_text"),
        )
        for i, c in enumerate(columns)
    ]
    return counts.select(F.explode(F.array(*modes)).alias("_m")).select("_m.*")


def fills_dict(fills: DataFrame) -> dict[str, object]:
    out = {}
    for r in fills.collect():
        if r["strategy"] == "median":
            out[r["column_name"]] = r["fill_number"]
        elif r["strategy"] == "mode":
            out[r["column_name"]] = r["fill_text"] == "true"
        else:
            out[r["column_name"]] = r["fill_text"]
    return out


def impute(df: DataFrame, fills: Mapping[str, object], booleans: Sequence[str] = ()) -> DataFrame:
    """Apply fitted fills to NULL (and NaN) values."""
    types = dict(df.dtypes)
    out = {}
    for c, v in fills.items():
        if c not in types:
            continue
        col = F.col(c)
        if c in booleans:
            out[c] = F.coalesce(col.cast("boolean"), F.lit(bool(v)))
        elif isinstance(v, str):
            out[c] = F.coalesce(col.cast("string"), F.lit(v))
        elif v is None:
            out[c] = finite(col)
        else:
            out[c] = F.coalesce(finite(col), F.lit(float(v)))
    return df.withColumns(out)


# ----------------------------------------------------------------------------- encodings
def ordinal_codes(df: DataFrame, levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Zero-based position of each value in its declared level list; unknown or NULL is -1."""
    return df.withColumns(
        {
            c: (F.coalesce(F.array_position(F.array(*[F.lit(v) for v in lv]), F.col(c)), F.lit(0)) - 1).cast("int")
            for c, lv in levels.items()
        }
    )


def fit_onehot_levels(train: DataFrame, columns: Sequence[str], drop_first: bool = True) -> DataFrame:
    """Distinct training levels per column in code-point order:
    ``column_name, level, position, output_column, gold_kept``."""
    if not columns:
        return train.sparkSession.createDataFrame([], "column_name string, level string, position int, output_column string, gold_kept boolean")
    long = train.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in columns])).alias("_l")
    ).select("_l.*")
    levels = long.where(F.col("level").isNotNull()).distinct()
    # Binary collation orders strings by UTF-8 bytes, i.e. by code point.
    w = F.row_number().over(Window.partitionBy("column_name").orderBy("level"))
    return levels.select(
        "column_name",
        "level",
        w.cast("int").alias("position"),
        F.concat(F.col("column_name"), F.lit("_"), F.col("level")).alias("output_column"),
    ).withColumn("gold_kept", (F.col("position") > 1) if drop_first else F.lit(True))


def levels_dict(levels: DataFrame) -> dict[str, list[str]]:
    """Level lists per column; refuses a column with more than ``MAX_LEVELS`` levels."""
    sizes = levels.groupBy("column_name").count().collect()
    for r in sizes:
        if r["count"] > MAX_LEVELS:
            raise ValueError(f"{r['column_name']} has {r['count']} levels; too many to one-hot encode")
    out: dict[str, list[str]] = {}
    for r in levels.orderBy("column_name", "position").collect():
        out.setdefault(r["column_name"], []).append(r["level"])
    return out


def onehot_columns(levels: Mapping[str, Sequence[str]], drop_first: bool) -> list[tuple[str, str, str]]:
    """(input column, level, output column) for every indicator kept."""
    out = []
    for c, lv in levels.items():
        for i, v in enumerate(lv):
            if drop_first and i == 0:
                continue
            out.append((c, v, f"{c}_{v}"))
    return out


# ----------------------------------------------------------------------------- scaling
def fit_robust_scale(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, center, scale``: median, and q3 - q1 (1 when that is 0)."""
    q = grouped_quantiles(train, [], columns, [0.25, 0.5, 0.75], ["q1", "center", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return q.select("column_name", "center", F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("scale"))


def scale_dict(scale: DataFrame) -> dict[str, tuple[float, float]]:
    return {r["column_name"]: (r["center"], r["scale"]) for r in scale.collect()}


# ----------------------------------------------------------------------------- composed
def fit_gold(train: DataFrame, spec: FeatureSpec) -> dict:
    """Fit caps, fills, one-hot levels and scaling on training rows; return the fitted state.
    Numbers of which no training row has one are filled with 0."""
    caps = caps_dict(fit_caps(train, spec.capped, spec.cap_k))
    capped = clip(train, caps)
    fills = {c: 0.0 if v is None else v for c, v in fills_dict(fit_fills(capped, spec)).items()}
    filled = impute(capped, fills, spec.boolean)
    levels = levels_dict(fit_onehot_levels(filled, spec.onehot, spec.drop_first))
    scale = scale_dict(fit_robust_scale(filled, list(spec.capped) + list(spec.scaled)))
    return {
        "kind": "gold",
        "caps": {c: list(v) for c, v in caps.items()},
        "fills": fills,
        "levels": levels,
        "scale": {c: list(v) for c, v in scale.items()},
        "ordinal": {c: list(v) for c, v in spec.ordinal.items()},
        "onehot": list(spec.onehot),
        "numeric": list(spec.capped) + list(spec.scaled),
        "boolean": list(spec.boolean),
        "passthrough": list(spec.passthrough),
        "passthrough_fill": spec.passthrough_fill,
        "drop_first": spec.drop_first,
        "label": spec.label,
    }


def gold_feature_names(state: Mapping) -> list[str]:
    names = list(state["ordinal"])
    names += [out for _, _, out in onehot_columns(state["levels"], state["drop_first"])]
    names += list(state["numeric"]) + list(state["boolean"]) + list(state["passthrough"])
    return names


def transform_gold(df: DataFrame, state: Mapping, keep: Sequence[str] = ()) -> DataFrame:
    """Gold features in order: ordinal, one-hot, capped/scaled numeric, boolean, passthrough,
    then the label when present; ``keep`` columns (such as the key) come first."""
    x = clip(df, {c: tuple(v) for c, v in state["caps"].items()})
    x = impute(x, state["fills"], state["boolean"])
    x = ordinal_codes(x, state["ordinal"])
    cols = [F.col(c).cast("double").alias(c) for c in state["ordinal"]]
    for c, v, out in onehot_columns(state["levels"], state["drop_first"]):
        cols.append(F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)).alias(out))
    for c in state["numeric"]:
        center, scale = state["scale"][c]
        cols.append(((F.col(c).cast("double") - F.lit(center)) / F.lit(scale)).alias(c))
    for c in state["boolean"]:
        cols.append(F.col(c).cast("boolean").cast("double").alias(c))
    for c in state["passthrough"]:
        cols.append(F.coalesce(F.col(c).cast("double"), F.lit(float(state["passthrough_fill"]))).alias(c))
    label = [F.col(state["label"]).cast("int").alias(state["label"])] if state["label"] in df.columns else []
    return x.select(*[F.col(k) for k in keep], *cols, *label)


def fit_baseline(train: DataFrame, label: str, text: Sequence[str], boolean: Sequence[str], numeric: Sequence[str],
                 missing_category: str = "nao_informado") -> dict:
    """Minimal preparation on the same split: every text column fully one-hot encoded after a
    constant fill, mode fill for booleans, median fill for numbers; no capping or scaling."""
    spark = train.sparkSession
    spec = FeatureSpec(ordinal={}, onehot=list(text), capped=[], scaled=list(numeric), boolean=list(boolean),
                       passthrough=[], label=label, missing_category=missing_category, drop_first=False)
    fills = fills_dict(fit_fills(train, spec))
    filled = impute(train, fills, boolean)
    levels = levels_dict(fit_onehot_levels(filled, text, False)) if text else {}
    return {
        "kind": "baseline",
        "caps": {},
        "fills": fills,
        "levels": levels,
        "scale": {c: [0.0, 1.0] for c in numeric},
        "ordinal": {},
        "onehot": list(text),
        "numeric": list(numeric),
        "boolean": list(boolean),
        "passthrough": [],
        "passthrough_fill": -1.0,
        "drop_first": False,
        "label": label,
    }


def fitted_parameter_log(caps: DataFrame, fills: DataFrame, levels: DataFrame, scale: DataFrame) -> DataFrame:
    """Every fitted preparation parameter as one long table:
    ``column_name, technique, parameter, value_text, value_number``."""
    s, d = "string", "double"
    parts = [
        caps.select("column_name", F.lit("iqr_cap").alias("technique"), F.explode(F.array(
            F.struct(F.lit("lower").alias("parameter"), F.lit(None).cast(s).alias("value_text"), F.col("lower").cast(d).alias("value_number")),
            F.struct(F.lit("upper").alias("parameter"), F.lit(None).cast(s).alias("value_text"), F.col("upper").cast(d).alias("value_number")),
        )).alias("_p")),
        fills.select("column_name", F.concat(F.lit("impute_"), F.col("strategy")).alias("technique"), F.explode(F.array(
            F.struct(F.lit("fill").alias("parameter"), F.col("fill_text").alias("value_text"), F.col("fill_number").alias("value_number")),
        )).alias("_p")),
        levels.select("column_name", F.lit("one_hot").alias("technique"), F.explode(F.array(
            F.struct(F.concat(F.lit("level_"), F.col("position").cast(s)).alias("parameter"), F.col("level").alias("value_text"), F.lit(None).cast(d).alias("value_number")),
        )).alias("_p")),
        scale.select("column_name", F.lit("robust_scale").alias("technique"), F.explode(F.array(
            F.struct(F.lit("center").alias("parameter"), F.lit(None).cast(s).alias("value_text"), F.col("center").cast(d).alias("value_number")),
            F.struct(F.lit("scale").alias("parameter"), F.lit(None).cast(s).alias("value_text"), F.col("scale").cast(d).alias("value_number")),
        )).alias("_p")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("column_name", "technique", "_p.parameter", "_p.value_text", "_p.value_number")
