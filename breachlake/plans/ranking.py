"""Sector ranking: attack vectors ranked by median direct loss within each industry.

Silver incidents are left-joined to Silver financial impact (NULL ids never match), grouped
by (industry, vector) with NULLs as their own groups, and ranked with a dense rank over the
small grouped result. The medians are exact by default; the approximate variant uses
mergeable sketches for very large inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlake.operators.grouping import join_on_keys, quantile_columns
from breachlake.operators.relational import dense_rank_within
from breachlake.plans import incidents as inc
from breachlake.plans.catalog import lake_for
from breachlake.plans.silver import silver_financial, silver_incidents

GROUP = ["industry_primary", "attack_vector_primary"]


def sector_attack_ranking_frame(incidents: DataFrame, financial: DataFrame, exact: bool = True, stage=None) -> DataFrame:
    """The ranking. ``stage`` may materialise the narrow joined rows (a written table), so
    the counts, the size check and the medians read them instead of re-running the join."""
    left = incidents.select(inc.KEY, *GROUP, "downtime_hours")
    right = financial.select(F.col(inc.KEY).alias("_fkey"), "direct_loss_usd")
    joined = left.join(right, left[inc.KEY] == right["_fkey"], "left").drop("_fkey")
    if stage is not None:
        joined = stage(joined)
    counts = joined.groupBy(*GROUP).agg(F.count(inc.KEY).alias("incidentes"))
    medians = quantile_columns(
        joined,
        GROUP,
        [("direct_loss_usd", 0.5, "perda_mediana_usd"), ("downtime_hours", 0.5, "downtime_mediano_horas")],
        exact=exact,
    )
    out = join_on_keys(counts, medians, GROUP, "left")
    out = dense_rank_within(out, ["industry_primary"], F.desc_nulls_last("perda_mediana_usd"), "rank_perda_no_setor")
    return out.select(
        *GROUP,
        F.col("incidentes").cast("bigint"),
        F.col("perda_mediana_usd").cast("double"),
        F.col("downtime_mediano_horas").cast("double"),
        "rank_perda_no_setor",
    )


def _ranking_job(spark: SparkSession, source_dir: str, exact: bool, name: str) -> DataFrame:
    lake = lake_for(spark, source_dir)
    frame = sector_attack_ranking_frame(
        silver_incidents(lake), silver_financial(lake), exact, stage=lambda df: lake.write(df, "staging", f"{name}_join")
    )
    return lake.write(frame, "gold_reports", name)


def sector_attack_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact ranking, written as Parquet (overwriting) and read back."""
    return _ranking_job(spark, source_dir, True, "sector_attack_ranking")


def sector_attack_ranking_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Same ranking with approximate medians (each an actual value within 0.1% of rank)."""
    return _ranking_job(spark, source_dir, False, "sector_attack_ranking_approx")
