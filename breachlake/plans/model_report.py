"""Reports on the Gold preparation, and on the best Gold model beside the Silver baseline."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlake.functions.numeric import finite, is_missing
from breachlake.operators.features import fit_gold
from breachlake.operators.models import classification_metrics, confusion_matrix, predict, train_tree
from breachlake.plans import incidents as inc
from breachlake.plans.catalog import lake_for
from breachlake.plans.gold import compare_models, fitted_states, gold_inputs, gold_spec, split_table
from breachlake.plans.silver import silver_master_ml
from breachlake.sources.reports import write_report

#: Names of the confusion matrix's cells, by actual and predicted class.
CELLS = {(0, 0): "true_negatives", (0, 1): "false_positives", (1, 0): "false_negatives", (1, 1): "true_positives"}

#: What Gold does to a column, by the column's role.
TECHNIQUES = {
    "capped_scaled": ["iqr_cap", "impute_median", "robust_scale"],
    "scaled": ["impute_median", "robust_scale"],
    "ordinal": ["impute_constant", "ordinal_encode"],
    "onehot": ["impute_constant", "one_hot"],
    "boolean": ["impute_mode"],
    "passthrough": ["passthrough"],
}


def gold_vs_baseline_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confusion counts and scores of the best Gold model and of the Silver baseline, one row each.

    Both models are reloaded from storage. The comparison and each model's confusion matrix are written as CSV.
    """
    lake = lake_for(spark, source_dir)
    test = split_table(lake).where("split = 'test'")
    rows = []
    for one in compare_models(lake).where("is_best or layer = 'silver'").collect():
        matrix = confusion_matrix(predict(PipelineModel.load(lake.path("models", one["model"])), test), inc.LABEL, "prediction")
        cells = matrix.collect()
        write_report(spark.createDataFrame(cells, matrix.schema), lake.path("reports", f"{one['model']}_confusion_matrix"), ["actual", "predicted"])
        counts = {CELLS[c["actual"], c["predicted"]]: c["n"] for c in cells}
        rows.append((one["layer"], one["model"], *[counts[name] for name in CELLS.values()], one["accuracy"], one["precision"], one["recall"], one["f1"]))
    schema = ", ".join(["layer string, model string", *[f"{name} bigint" for name in CELLS.values()], "accuracy double, precision double, recall double, f1 double"])
    return write_report(spark.createDataFrame(rows, schema), lake.path("reports", "gold_vs_baseline"), ["layer"])


def gold_preparation_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """What Gold preparation does to each column of the ML table, one row per technique; also written as CSV.

    ``train_cells`` and ``test_cells`` count the values outside the fitted caps, or the missing values of a fill
    or of a column passed through. All counts come from one pass over the split.
    """
    lake = lake_for(spark, source_dir)
    caps, split = fitted_states(lake)[0]["caps"], split_table(lake)
    types = dict(split.dtypes)

    def entry(column: str, technique: str) -> F.Column:
        lower, upper = caps[column] if technique == "iqr_cap" else (None, None)
        if technique == "iqr_cap":
            touched = (finite(F.col(column)) < lower) | (finite(F.col(column)) > upper)
        elif technique == "passthrough" or technique.startswith("impute_"):
            touched = is_missing(F.col(column), types[column] in ("double", "float"))
        else:
            touched = None
        cells = [F.lit(None) if touched is None else F.count_if(touched & (F.col("split") == part)) for part in ("train", "test")]
        return F.struct(
            F.lit(column).alias("column_name"), F.lit(technique).alias("technique"), cells[0].cast("bigint").alias("train_cells"),
            cells[1].cast("bigint").alias("test_cells"), F.lit(lower).cast("double").alias("lower"), F.lit(upper).cast("double").alias("upper"))

    entries = [entry(column, technique) for column, role in gold_spec().roles() for technique in TECHNIQUES.get(role, [])]
    entries += [entry(column, "dropped") for column in inc.GOLD_DROP]
    log = split.agg(F.array(*entries).alias("log")).select(F.inline("log"))
    return write_report(log, lake.path("reports", "gold_preparation_log"))


def backtest(ml: DataFrame) -> DataFrame:
    """How well the Gold trees, trained on all earlier years, tell the high-impact incidents of the next one.

    One row per test year and tree. Preparation is fitted anew on the rows of the earlier years alone. Where these share
    one label, every prediction is that label.
    """
    spark, year, label = ml.sparkSession, F.col("ano_incidente"), F.col(inc.LABEL).cast("int")
    rows = gold_inputs(ml.where(year.isNotNull()))
    sizes = rows.groupBy(year).agg(F.count("*").alias("n"), F.count_if(label == 1).alias("positives")).orderBy(year).collect()
    out, n_train, n_positive = [], 0, 0
    for size in sizes:
        test_year = size["ano_incidente"]
        train, test = rows.where(year < test_year), rows.where(year == test_year)
        both = 0 < n_positive < n_train
        state = fit_gold(train, gold_spec()) if both else None
        for name, layer, impurity, depth, leaf in inc.TREE_CONFIGS if n_train else []:
            if layer != "gold":
                continue
            if both:
                scored = predict(train_tree(train, state, impurity, depth, leaf, seed=inc.SPLIT_SEED, keep=[inc.KEY]), test)
            else:
                scored = test.withColumn("prediction", F.lit(int(n_positive > 0)))
            scored = scored.select(inc.LABEL, "prediction").persist()
            found = scored.where("prediction = 1").count()
            scores = classification_metrics(scored, inc.LABEL, "prediction").first()
            scored.unpersist()
            out.append((test_year, name, n_train, size["n"], size["positives"], found, *[scores[m] for m in ("accuracy", "precision", "recall", "f1")]))
        n_train, n_positive = n_train + size["n"], n_positive + size["positives"]
    return spark.createDataFrame(out, "test_year int, model string, train_rows bigint, test_rows bigint, test_positives bigint, predicted_positives bigint, "
                                      "accuracy double, precision double, recall double, f1 double")


def model_backtest_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`backtest` over the ML table, also written as CSV."""
    lake = lake_for(spark, source_dir)
    return write_report(backtest(silver_master_ml(lake)), lake.path("reports", "model_backtest"), ["test_year", "model"])
