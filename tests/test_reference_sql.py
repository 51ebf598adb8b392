"""Every query with reference SQL returns what the SQL returns, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from breachlake.plans import exploration, gold, impact, quality_report, ranking, silver
from breachlake.plans.reference_sql import reference_queries
from tests.compare import assert_same, duck

QUERIES = {
    "build_silver_layer": silver.build_silver_layer,
    "silver_financial_clean": silver.silver_financial_clean,
    "silver_market_clean": silver.silver_market_clean,
    "silver_master_join": silver.silver_master_join,
    "incident_derived_columns": exploration.incident_derived_columns,
    "high_impact_label": exploration.high_impact_label,
    "incident_weekday": exploration.incident_weekday,
    "sector_attack_ranking": ranking.sector_attack_ranking,
    "category_value_counts": exploration.category_value_counts,
    "top_countries": exploration.top_countries,
    "median_downtime_by_vector": exploration.median_downtime_by_vector,
    "median_detection_days_by_size": exploration.median_detection_days_by_size,
    "incidents_by_year_vector": exploration.incidents_by_year_vector,
    "median_loss_by_vector": exploration.median_loss_by_vector,
    "loss_box_stats_by_vector": exploration.loss_box_stats_by_vector,
    "ransomware_vs_other_loss": exploration.ransomware_vs_other_loss,
    "long_downtime_incidents": exploration.long_downtime_incidents,
    "sector_names": exploration.sector_names,
    "sector_impact_shares": exploration.sector_impact_shares,
    "sector_vector_impact_profile": exploration.sector_vector_impact_profile,
    "correlation_matrix": exploration.correlation_matrix,
    "detection_downtime_trend": exploration.detection_downtime_trend,
    "detection_days_histogram_by_size": exploration.detection_days_histogram_by_size,
    "loss_ecdf_ransomware": exploration.loss_ecdf_ransomware,
    "orphan_impact_rows": quality_report.orphan_impact_rows,
    "dedup_full_rows": exploration.dedup_full_rows,
    "silver_dedup_removed_rows": exploration.silver_dedup_removed_rows,
    "missingness_report": exploration.missingness_report,
    "top_missing_columns": exploration.top_missing_columns,
    "describe_numeric": exploration.describe_numeric,
    "rule_key_integrity": quality_report.rule_key_integrity,
    "rule_full_row_duplicates": quality_report.rule_full_row_duplicates,
    "rule_date_parse": quality_report.rule_date_parse,
    "rule_high_missing_columns": quality_report.rule_high_missing_columns,
    "rule_country_iso2": quality_report.rule_country_iso2,
    "rule_category_domains": quality_report.rule_category_domains,
    "rule_date_order": quality_report.rule_date_order,
    "rule_value_ranges": quality_report.rule_value_ranges,
    "rule_non_negative": quality_report.rule_non_negative,
    "rule_foreign_keys": quality_report.rule_foreign_keys,
    "quality_rule_summary": quality_report.quality_rule_summary,
    "sector_monthly_loss_trend": exploration.sector_monthly_loss_trend,
    "threat_actor_activity": exploration.threat_actor_activity,
    "silver_master_ml": silver.silver_master_ml_table,
    "ordinal_encode": gold.ordinal_encode,
    "stratified_split": gold.stratified_split,
    "class_balance": gold.class_balance,
    "leakage_checklist": silver.leakage_checklist,
    "feature_role_selection": gold.feature_role_selection,
    "table_summary": exploration.table_summary,
    "column_profile": exploration.column_profile,
    "market_reaction_by_vector": impact.market_reaction_by_vector,
    "repeat_victim_companies": impact.repeat_victim_companies,
    "affected_system_impact": impact.affected_system_impact,
    "loss_development_by_year": impact.loss_development_by_year,
}


def test_every_reference_query_is_checked():
    assert set(reference_queries()) == set(QUERIES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference(spark, data_dir, folder, name):
    sf = f"{data_dir}/{folder}"
    expected = duck(sf, reference_queries()[name])
    assert_same(QUERIES[name](spark, sf), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_profile_within_bound(spark, data_dir, folder):
    sf = f"{data_dir}/{folder}"
    exact = {(r["dataset"], r["column_name"]): r for r in exploration.column_profile(spark, sf).collect()}
    approx = {(r["dataset"], r["column_name"]): r for r in exploration.column_profile_approx(spark, sf).collect()}
    assert set(exact) == set(approx)
    for k, r in approx.items():
        e = exact[k]
        assert (r["data_type"], r["nulls"], r["null_pct"]) == (e["data_type"], e["nulls"], e["null_pct"])
        assert abs(r["distinct_values"] - e["distinct_values"]) <= 0.05 * e["distinct_values"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_violation_rows_add_up_to_rule_counts(spark, data_dir, folder):
    sf = f"{data_dir}/{folder}"
    rows = {(r["dataset"], r["rule_id"]): r["count"] for r in quality_report.rule_violation_rows(spark, sf).groupBy("dataset", "rule_id").count().collect()}
    report = {(r["dataset"], r["rule_id"]): r["affected_records"] for r in quality_report.bronze_quality_rules(spark, sf).collect()}
    assert rows and all(report[k] == n for k, n in rows.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_quartiles_are_near_rank_values(spark, data_dir, folder):
    import numpy as np

    sf = f"{data_dir}/{folder}"
    master = silver.silver_master_join(spark, sf).toPandas()
    approx = {r["column_name"]: r for r in exploration.describe_numeric_approx(spark, sf).collect()}
    for col, r in approx.items():
        values = np.sort(master[col].astype("float64").dropna().to_numpy())
        if len(values) == 0:
            continue
        n = len(values)
        assert r["n"] == n and r["min"] == values[0] and r["max"] == values[-1]
        for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            lo = np.searchsorted(values, r[name], side="left")
            hi = np.searchsorted(values, r[name], side="right") - 1
            target = p * (n - 1)
            slack = max(1.0, 0.001 * n)
            assert lo <= hi and lo - slack <= target <= hi + slack, (col, name)


def test_approximate_ranking_medians_are_near_middle(spark, data_dir):
    import numpy as np
    from pyspark.sql import functions as F

    sf = f"{data_dir}/sf0.01"
    inc = silver.build_silver_layer(spark, sf).select("incident_id", "industry_primary", "attack_vector_primary", "downtime_hours")
    fin = silver.silver_financial_clean(spark, sf).select(F.col("incident_id").alias("_fid"), "direct_loss_usd")
    joined = inc.join(fin, inc["incident_id"] == fin["_fid"], "left")
    groups = {
        (r["industry_primary"], r["attack_vector_primary"]): r
        for r in joined.groupBy("industry_primary", "attack_vector_primary")
        .agg(F.sort_array(F.collect_list("direct_loss_usd")).alias("loss"), F.sort_array(F.collect_list("downtime_hours")).alias("down"))
        .collect()
    }
    exact = {(r["industry_primary"], r["attack_vector_primary"]): r for r in ranking.sector_attack_ranking(spark, sf).collect()}
    for r in ranking.sector_attack_ranking_approx(spark, sf).collect():
        key = (r["industry_primary"], r["attack_vector_primary"])
        assert r["incidentes"] == exact[key]["incidentes"]
        for field, name in [("loss", "perda_mediana_usd"), ("down", "downtime_mediano_horas")]:
            values = np.array(groups[key][field], dtype="float64")
            if len(values) == 0:
                assert r[name] is None
                continue
            lo, hi = np.searchsorted(values, r[name], "left"), np.searchsorted(values, r[name], "right") - 1
            mid, slack = 0.5 * (len(values) - 1), max(1.0, 0.001 * len(values))
            assert lo <= hi and lo - slack <= mid <= hi + slack
