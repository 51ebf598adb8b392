"""Gold layer: the seeded stratified split of the ML table, fitted preparation, feature
tables, the three decision trees, their comparison and the saved best model.

The split keeps ``incident_id`` so every Gold row stays traceable to its incident. All
preparation is fitted on training rows and stored with the models.
"""

from __future__ import annotations

import json
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlake.operators import features as fx
from breachlake.operators import models as mx
from breachlake.plans import incidents as inc
from breachlake.plans.catalog import Lake, lake_for
from breachlake.plans.silver import silver_master_ml
from breachlake.sources.reports import write_report

GOLD = "gold"


def gold_spec() -> fx.FeatureSpec:
    return fx.FeatureSpec(
        ordinal=inc.ORDINAL_LEVELS,
        onehot=inc.ONEHOT_COLUMNS,
        capped=inc.CAPPED_COLUMNS,
        scaled=inc.SCALED_ONLY_COLUMNS,
        boolean=inc.BOOLEAN_COLUMNS,
        passthrough=inc.PASSTHROUGH_COLUMNS,
        label=inc.LABEL,
        missing_category=inc.MISSING_CATEGORY,
    )


def gold_inputs(ml: DataFrame) -> DataFrame:
    """The ML table without identifier and free-text columns, keeping ``incident_id``."""
    drop = [c for c in inc.GOLD_DROP if c in ml.columns and c != inc.KEY]
    return ml.drop(*drop)


def feature_roles(ml: DataFrame) -> DataFrame:
    """Each Gold input column of the ML table with its preparation role."""
    spark = ml.sparkSession
    roles = dict(gold_spec().roles())
    cols = [c for c in ml.columns if c not in inc.GOLD_DROP]
    return spark.createDataFrame([(c, roles.get(c, "dropped")) for c in cols], "column_name string, role string")


def split_table(lake: Lake, rebuild: bool = False) -> DataFrame:
    """The Gold inputs with ``split``, seeded and stratified on the label (materialised)."""
    return lake.table(
        GOLD,
        "ml_split",
        lambda: fx.stratified_split(gold_inputs(silver_master_ml(lake)), inc.LABEL, inc.KEY, inc.TEST_SHARE, inc.SPLIT_SEED),
        rebuild,
    )


def _state(lake: Lake, name: str, rebuild: bool = False) -> dict:
    """The ``gold`` or ``baseline`` preparation state, fitted on the training rows and kept as JSON."""
    fit = {"gold": lambda train: fx.fit_gold(train, gold_spec()), "baseline": baseline_state}[name]

    def write(path: str) -> None:
        state = fit(split_table(lake).where(F.col("split") == "train"))
        lake.spark.createDataFrame([(json.dumps(state),)], "state string").coalesce(1).write.mode("overwrite").text(path)

    return json.loads(lake.spark.read.text(lake.product(GOLD, f"{name}_state", write, rebuild)).first()[0])


def fitted_states(lake: Lake, rebuild: bool = False) -> tuple[dict, dict]:
    """Gold and baseline preparation states fitted on the training rows."""
    split_table(lake, rebuild)
    gold, baseline = lake.together(lambda: _state(lake, "gold", rebuild), lambda: _state(lake, "baseline", rebuild))
    return gold, baseline


def baseline_state(train: DataFrame) -> dict:
    """Baseline preparation by column type: text one-hot, booleans mode, numbers median."""
    cols = [(n, t) for n, t in train.dtypes if n not in (inc.KEY, inc.LABEL, "split")]
    text = [n for n, t in cols if t == "string"]
    boolean = [n for n, t in cols if t == "boolean"]
    numeric = [n for n, t in cols if t not in ("string", "boolean", "timestamp")]
    return fx.fit_baseline(train, inc.LABEL, text, boolean, numeric, inc.MISSING_CATEGORY)


def feature_tables(lake: Lake, rebuild: bool = False) -> tuple[DataFrame, DataFrame]:
    """Gold and baseline feature rows of both splits: ``incident_id, split, features..., label``."""
    fitted_states(lake, rebuild)

    def build(name: str) -> DataFrame:
        prepared = lambda: fx.transform_gold(split_table(lake), _state(lake, name), keep=[inc.KEY, "split"])
        return lake.table(GOLD, f"{name}_features", prepared, rebuild)

    gold, baseline = lake.together(lambda: build("gold"), lambda: build("baseline"))
    return gold, baseline


def build_gold(lake: Lake, rebuild: bool = True) -> DataFrame:
    """The Gold feature rows of both splits, also written as one table each."""
    features = feature_tables(lake, rebuild)[0]

    def write(part: str) -> DataFrame:
        return lake.table(GOLD, f"gold_{part}", lambda: lake.read(GOLD, "gold_features").where(F.col("split") == part).drop("split"), rebuild)

    lake.together(lambda: write("train"), lambda: write("test"))
    return features


# ----------------------------------------------------------------------------- models
def _model_path(lake: Lake, name: str) -> str:
    return lake.path("models", name)


def compare_models(lake: Lake, rebuild: bool = False) -> DataFrame:
    """Train the three trees on train rows, score test rows, pick the best Gold model by F1
    (ties: first configuration), save every model with its preparation, write metrics.
    ``rebuild`` retrains the trees; the split and fitted preparation are reused if present."""
    return lake.table(GOLD, "model_metrics", lambda: _train_and_score(lake), rebuild)


def _train_and_score(lake: Lake) -> DataFrame:
    # The split and the fitted preparation are Gold inputs: reused when already built.
    gold, baseline = fitted_states(lake)
    split = split_table(lake)
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")

    def scores(order: int, name: str, layer: str, impurity: str, depth: int, leaf: int) -> DataFrame:
        state = dict(gold if layer == "gold" else baseline)
        # Stored with the model: how the rows were split and what each feature is.
        state["split"] = {"label": inc.LABEL, "key": inc.KEY, "test_share": inc.TEST_SHARE, "seed": inc.SPLIT_SEED}
        state["feature_names"] = fx.gold_feature_names(state)
        model = mx.train_tree(train, state, impurity, depth, leaf, seed=inc.SPLIT_SEED, keep=[inc.KEY])
        lake.save("models", name, model.write().overwrite().save)
        scored = mx.predict(model, test)
        metrics = mx.classification_metrics(scored, inc.LABEL, "prediction")
        return metrics.select(
            F.lit(order).alias("_order"), F.lit(name).alias("model"), F.lit(layer).alias("layer"),
            F.lit(impurity).alias("impurity"), F.lit(depth).alias("max_depth"), F.lit(leaf).alias("min_leaf"),
            "accuracy", "precision", "recall", "f1",
        )

    rows = lake.together(*[partial(scores, order, *config) for order, config in enumerate(inc.TREE_CONFIGS)])
    table = rows[0]
    for r in rows[1:]:
        table = table.unionByName(r)
    table = lake.write(table, GOLD, "_model_scores")
    best = (
        table.where(F.col("layer") == "gold").orderBy(F.desc("f1"), F.asc("_order")).limit(1).select(F.col("model").alias("_best"))
    )
    out = table.join(F.broadcast(best), table["model"] == best["_best"], "left").select(
        "model", "layer", "impurity", F.col("max_depth").cast("int"), F.col("min_leaf").cast("int"),
        "accuracy", "precision", "recall", "f1", F.col("_best").isNotNull().alias("is_best"), "_order",
    )
    lake.save("reports", "model_metrics", lambda path: write_report(out.drop("_order"), path, ["layer", "model"]))
    return out.orderBy("_order").drop("_order")


def best_model_name(lake: Lake) -> str:
    return compare_models(lake).where(F.col("is_best")).select("model").first()[0]


# ----------------------------------------------------------------------------- jobs
def build_gold_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split, fit and write the Gold train and test feature tables; returns both with ``split``."""
    return build_gold(lake_for(spark, source_dir), rebuild=True)


def gold_feature_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold feature rows of train and test (ordinal, one-hot, numeric, boolean, passthrough, label)."""
    return feature_tables(lake_for(spark, source_dir))[0]


def baseline_feature_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Baseline feature rows of the same split: full one-hot, mode and median fills only."""
    return feature_tables(lake_for(spark, source_dir))[1]


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """``incident_id, flag_alto_impacto, split`` for every ML row."""
    return split_table(lake_for(spark, source_dir)).select(inc.KEY, F.col(inc.LABEL).cast("int"), "split")


def class_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label classes in the full ML table and in the train and test sets."""
    split = split_table(lake_for(spark, source_dir))
    y = F.col(inc.LABEL).cast("int")
    sets = split.select(F.explode(F.array(F.lit("full"), F.col("split"))).alias("dataset"), y.alias("_y"))
    out = sets.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_y") == 0).alias("negatives"), F.count_if(F.col("_y") == 1).alias("positives")
    )
    from breachlake.functions.numeric import round_half_even

    every = spark.createDataFrame([("full",), ("train",), ("test",)], "dataset string")
    out = every.join(out, "dataset", "left").fillna(0, ["rows", "negatives", "positives"])
    return out.select(
        "dataset", F.col("rows").cast("bigint"), F.col("negatives").cast("bigint"), F.col("positives").cast("bigint"),
        round_half_even(F.try_divide("positives", "rows"), 4).alias("positive_share"),
    )


def feature_role_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """The preparation role of every Gold input column of the ML table."""
    return feature_roles(silver_master_ml(lake_for(spark, source_dir)))


def ordinal_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three ordered categories of the ML table as zero-based level positions."""
    ml = silver_master_ml(lake_for(spark, source_dir))
    return fx.ordinal_codes(ml.select(inc.KEY, *inc.ORDINAL_LEVELS), inc.ORDINAL_LEVELS)


def model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train, score, rank and save the three trees; writes the metrics CSV."""
    return compare_models(lake_for(spark, source_dir), rebuild=True)


def tree_structure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Node-by-node description of the best Gold tree, all its levels."""
    lake = lake_for(spark, source_dir)
    name = best_model_name(lake)
    gold, _ = fitted_states(lake)
    return mx.tree_nodes(spark, _model_path(lake, name), fx.gold_feature_names(gold))


def score_incidents_saved_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every ML row with the saved best Gold model, reloaded from storage."""
    return score_incidents(lake_for(spark, source_dir))


def score_incidents(lake: Lake) -> DataFrame:
    model = PipelineModel.load(_model_path(lake, best_model_name(lake)))
    rows = gold_inputs(silver_master_ml(lake))
    return mx.predict(model, rows).select(inc.KEY, "prediction", "probability")
