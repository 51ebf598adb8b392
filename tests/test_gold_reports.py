"""The Gold reports agree with the split, the ML table and the model comparison they describe."""

from __future__ import annotations

from pyspark.sql import functions as F

from breachlake.plans import gold, incidents as inc, model_report, silver


def test_preparation_log_counts_every_missing_value(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    log = model_report.gold_preparation_log(spark, sf).collect()
    assert len({(r["column_name"], r["technique"]) for r in log}) == len(log)
    assert sum(r["technique"] == "dropped" for r in log) == 17
    ml = silver.silver_master_ml_table(spark, sf)
    fills = [r for r in log if r["technique"].startswith("impute_") or r["technique"] == "passthrough"]
    missing = ml.agg(*[F.count_if(F.col(r["column_name"]).isNull()).alias(r["column_name"]) for r in fills]).first()
    assert {r["column_name"]: r["train_cells"] + r["test_cells"] for r in fills} == missing.asDict()
    assert all(r["lower"] < r["upper"] for r in log if r["technique"] == "iqr_cap")


def test_both_models_are_scored_on_the_whole_test_set(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    report = {r["layer"]: r for r in model_report.gold_vs_baseline_report(spark, sf).collect()}
    models = {r["model"]: r for r in gold.compare_models(gold.lake_for(spark, sf)).collect()}
    test = next(r for r in gold.class_balance(spark, sf).collect() if r["dataset"] == "test")
    assert set(report) == {"gold", "silver"} and models[report["gold"]["model"]]["is_best"]
    for row in report.values():
        assert row["true_positives"] + row["false_negatives"] == test["positives"]
        assert row["true_negatives"] + row["false_positives"] == test["negatives"]
        assert abs(row["accuracy"] - (row["true_positives"] + row["true_negatives"]) / test["rows"]) < 1e-12
        assert row["f1"] == models[row["model"]]["f1"]


def test_backtest_learns_from_earlier_years_alone(spark, data_dir):
    ml = silver.silver_master_ml_table(spark, f"{data_dir}/sf0.001")
    years = [r[0] for r in ml.select("ano_incidente").where("ano_incidente is not null").distinct().orderBy("ano_incidente").collect()][-3:]
    # Made-up labels: the first year has one class only, so the next one's predictions are all alike.
    label = F.when(F.col("ano_incidente") == years[0], 0).when(F.col("ano_incidente") == years[1], F.col(inc.LABEL)).otherwise(F.col("flag_ransomware"))
    rows = ml.where(F.col("ano_incidente").isin(years)).withColumn(inc.LABEL, label.cast("int"))
    found = {(r["test_year"], r["model"]): r for r in model_report.backtest(rows).collect()}
    assert {y for y, _ in found} == set(years[1:]) and len(found) == 4
    sizes = {y: rows.where(F.col("ano_incidente") == y).count() for y in years}
    for (year, _), r in found.items():
        assert r["test_rows"] == sizes[year] and r["train_rows"] == sum(n for y, n in sizes.items() if y < year)
        if year == years[1]:
            assert r["predicted_positives"] == 0 and r["recall"] == 0
    changed = rows.withColumn(inc.LABEL, F.when(F.col("ano_incidente") == years[2], 1 - F.col(inc.LABEL)).otherwise(F.col(inc.LABEL)))
    again = {(r["test_year"], r["model"]): r for r in model_report.backtest(changed).collect()}
    assert all(again[k]["predicted_positives"] == r["predicted_positives"] for k, r in found.items())
