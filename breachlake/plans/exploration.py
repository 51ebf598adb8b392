"""Exploratory reports over raw and Silver tables: profiles, frequencies, medians,
distributions, correlations and the deduplication audit. Each job returns a small table
computed on the executors; the charts of an analysis notebook are drawn from these."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachlake.functions.dates import weekday_name
from breachlake.functions.numeric import finite, round_half_even
from breachlake.functions.distributions import t_two_sided_p
from breachlake.operators import stats as st
from breachlake.operators.grouping import join_on_keys, quantile_columns
from breachlake.operators.broadcasting import broadcast_if_small
from breachlake.operators.relational import ecdf_positions, order_by_levels, top_k_values
from breachlake.plans import incidents as inc
from breachlake.plans.catalog import Lake, lake_for
from breachlake.plans.quality_report import source_columns
from breachlake.plans.silver import silver_financial, silver_incidents, silver_market, silver_master, silver_master_ml


def _lake(spark: SparkSession, source_dir: str) -> Lake:
    return lake_for(spark, source_dir)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ----------------------------------------------------------------------------- raw profiles
def missingness_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw column with missing values, per feed, worst first."""
    lake = _lake(spark, source_dir)
    return _union([st.missingness(lake.raw(n), n, source_columns(lake.raw(n))) for n in inc.FEEDS])


def top_missing_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight columns with most missing values in each raw feed."""
    return missingness_report(spark, source_dir).where(F.col("rank") <= 8)


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type, NULLs, exact distinct count and smallest value of every raw column."""
    lake = _lake(spark, source_dir)
    return _union([st.column_profile(lake.raw(n), n, exact=True) for n in inc.FEEDS])


def column_profile_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same profile with sketch-based distinct counts, for very large inputs."""
    lake = _lake(spark, source_dir)
    return _union([st.column_profile(lake.raw(n), n, exact=False) for n in inc.FEEDS])


def table_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, columns, missing cells, duplicate rows and rows removed by Silver deduplication,
    for the raw feeds and the Silver tables."""
    lake = _lake(spark, source_dir)
    parts = []
    raw_rows = {}
    for n in inc.FEEDS:
        raw = lake.raw(n)
        cols = list(source_columns(raw))
        shape = st.table_shape(raw, cols)
        raw_rows[n] = shape
        parts.append(shape.select(F.lit("raw").alias("layer"), F.lit(n).alias("dataset"), "*", F.lit(None).cast("bigint").alias("removed_rows")))
    silver = {
        inc.INCIDENTS: silver_incidents(lake),
        inc.FINANCIAL: silver_financial(lake),
        inc.MARKET: silver_market(lake),
        "silver_master": silver_master(lake),
        "silver_master_ml": silver_master_ml(lake),
    }
    for n, df in silver.items():
        shape = st.table_shape(df)
        if n in raw_rows:
            removed = raw_rows[n].select(F.col("rows").alias("_raw_rows"))
            shape = join_on_keys(shape, removed, []).withColumn("removed_rows", (F.col("_raw_rows") - F.col("rows")).cast("bigint")).drop("_raw_rows")
        else:
            shape = shape.withColumn("removed_rows", F.lit(None).cast("bigint"))
        parts.append(shape.select(F.lit("silver").alias("layer"), F.lit(n).alias("dataset"), "*"))
    return _union(parts).select(
        "layer", "dataset", F.col("rows").cast("bigint"), F.col("columns").cast("int"),
        F.col("null_cells").cast("bigint"), F.col("duplicate_rows").cast("bigint"), "removed_rows",
    )


def describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact description of every numeric column of the Silver master."""
    return st.describe_numeric(silver_master(_lake(spark, source_dir)), exact=True)


def describe_numeric_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same description with sketch quartiles (each an actual value within 0.1% of rank)."""
    return st.describe_numeric(silver_master(_lake(spark, source_dir)), exact=False)


# ----------------------------------------------------------------------------- Silver incidents
def incident_derived_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar parts, delays, flags and size band of each Silver incident."""
    return silver_incidents(_lake(spark, source_dir)).select(
        inc.KEY, "ano_incidente", "mes_incidente", "trimestre_incidente", "dias_ate_descoberta",
        "dias_ate_divulgacao", "flag_ransomware", "flag_atribuicao_conhecida", "porte_empresa",
    )


def high_impact_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """The high-impact label of each Silver incident."""
    return silver_incidents(_lake(spark, source_dir)).select(inc.KEY, F.col(inc.LABEL).cast("int"))


def incident_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """The English weekday name of each Silver incident's date."""
    return silver_incidents(_lake(spark, source_dir)).select(inc.KEY, weekday_name(F.col("incident_date")).alias("dia_semana"))


def category_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequencies and shares of the main Silver incident categories, NULL included."""
    df = silver_incidents(_lake(spark, source_dir))
    cols = ["attack_vector_primary", "attribution_confidence", "porte_empresa", "data_source_type", inc.LABEL]
    return st.value_counts(df, cols, places=3)


def incidents_by_year_vector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents per (year, attack vector), zero-filled over observed years and vectors."""
    df = silver_incidents(_lake(spark, source_dir))
    return st.crosstab(df, "ano_incidente", "attack_vector_primary", "incidents")


def top_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten headquarters countries with most Silver incidents."""
    return top_k_values(silver_incidents(_lake(spark, source_dir)), "country_hq", 10, "incidents")


def median_downtime_by_vector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents and median downtime per attack vector."""
    df = silver_incidents(_lake(spark, source_dir)).where(F.col("attack_vector_primary").isNotNull())
    counts = df.groupBy("attack_vector_primary").agg(F.count(F.lit(1)).cast("bigint").alias("incidents"))
    med = quantile_columns(df, ["attack_vector_primary"], [("downtime_hours", 0.5, "mediana_downtime")])
    return counts.join(med, "attack_vector_primary", "left").select("attack_vector_primary", "incidents", "mediana_downtime")


def median_detection_days_by_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median days to discovery per size band, in the declared band order."""
    df = silver_incidents(_lake(spark, source_dir)).where(F.col("dias_ate_descoberta").isNotNull())
    med = quantile_columns(df, ["porte_empresa"], [("dias_ate_descoberta", 0.5, "mediana_dias")])
    med = med.select("porte_empresa", F.col("_n_dias_ate_descoberta").alias("incidents"), "mediana_dias")
    out = order_by_levels(med, "porte_empresa", inc.SIZE_BANDS)
    return out.select(
        "position", "porte_empresa", F.coalesce(F.col("incidents"), F.lit(0)).cast("bigint").alias("incidents"), "mediana_dias"
    )


# ----------------------------------------------------------------------------- master reports
def _with_loss(lake: Lake) -> DataFrame:
    return silver_master(lake).where(finite(F.col("direct_loss_usd")).isNotNull())


def median_loss_by_vector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median direct loss per attack vector, highest first."""
    df = _with_loss(_lake(spark, source_dir)).where(F.col("attack_vector_primary").isNotNull())
    med = quantile_columns(df, ["attack_vector_primary"], [("direct_loss_usd", 0.5, "mediana_perda")])
    w = Window.orderBy(F.desc_nulls_last("mediana_perda"), F.asc("attack_vector_primary"))
    return med.select(
        "attack_vector_primary", F.col("_n_direct_loss_usd").cast("bigint").alias("incidents"), "mediana_perda",
        F.row_number().over(w).cast("int").alias("position"),
    )


def loss_box_stats_by_vector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot statistics of direct loss per attack vector."""
    return st.box_stats(_with_loss(_lake(spark, source_dir)), "attack_vector_primary", "direct_loss_usd")


def ransomware_vs_other_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median direct loss of ransomware against every other vector, with the gap in percent."""
    out = st.compare_medians(_with_loss(_lake(spark, source_dir)), "flag_ransomware", "direct_loss_usd")
    return out.select(
        F.col("n_a").alias("n_ransomware"), F.col("n_b").alias("n_outros"), F.col("m_a").alias("mediana_ransomware"),
        F.col("m_b").alias("mediana_outros"), F.col("gap").alias("diferenca_pct"),
    )


CORRELATION_COLUMNS = [
    "downtime_hours", "data_compromised_records", "direct_loss_usd", "company_revenue_usd", "employee_count",
    "dias_ate_descoberta", "dias_ate_divulgacao", "recovery_cost_usd", "regulatory_fine_usd", inc.LABEL,
]


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of ten master columns (lower triangle)."""
    return st.correlation_matrix(silver_master(_lake(spark, source_dir)), CORRELATION_COLUMNS)


def detection_downtime_pearson(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson r of days to discovery and downtime, with t and the two-sided p-value."""
    m = st.pearson_moments(silver_master(_lake(spark, source_dir)), "dias_ate_descoberta", "downtime_hours")
    ok = (F.col("n") >= 3) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))))
    m = m.select(F.col("n").cast("bigint").alias("n"), r.alias("r"))
    t = F.when(F.abs(F.col("r")) < 1, F.col("r") * F.sqrt((F.col("n") - 2) / (1 - F.col("r") * F.col("r"))))
    t = F.when(F.col("r").isNotNull(), F.coalesce(t, F.when(F.col("r") > 0, F.lit(float("inf"))).otherwise(F.lit(float("-inf")))))
    n, r, t = m.withColumn("t", t).first()
    return spark.createDataFrame([(n, r, t, t_two_sided_p(spark, t, n - 2))], "n bigint, r double, t double, p_value double")


def detection_downtime_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares line of downtime on days to discovery at 200 points."""
    return st.linear_trend(silver_master(_lake(spark, source_dir)), "dias_ate_descoberta", "downtime_hours", 200)


def detection_days_histogram_by_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """20-bin histogram of days to discovery over each size band's own range."""
    return st.group_histogram(
        silver_master(_lake(spark, source_dir)), "porte_empresa", "dias_ate_descoberta", 20, inc.SIZE_BANDS
    )


def loss_ecdf_ransomware(spark: SparkSession, source_dir: str) -> DataFrame:
    """Empirical cumulative positions of direct loss for ransomware and for the rest."""
    df = _with_loss(_lake(spark, source_dir)).select(
        F.when(F.col("flag_ransomware") == 1, F.lit("ransomware")).otherwise(F.lit("outros")).alias("grupo"),
        "direct_loss_usd",
    )
    return ecdf_positions(df, ["grupo"], "direct_loss_usd", "position").select("grupo", "direct_loss_usd", "position")


def long_downtime_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master incidents with downtime above 400 hours and a known detection delay."""
    df = silver_master(_lake(spark, source_dir))
    d = finite(F.col("downtime_hours"))
    return df.where(F.col("dias_ate_descoberta").isNotNull() & d.isNotNull() & (d > 400)).select(
        inc.KEY, "attack_vector_primary", "dias_ate_descoberta", "downtime_hours"
    )


def _sector_rows(lake: Lake) -> DataFrame:
    """Master rows with ``setor``: the NAICS sector name of the industry code, or the code itself."""
    master = silver_master(lake)
    naics = broadcast_if_small(lake.raw(inc.NAICS).select(F.col("naics_code").alias("_code"), "sector_name"))
    joined = master.join(naics, master["industry_primary"] == naics["_code"], "left")
    return joined.withColumn("setor", F.coalesce(F.col("sector_name"), F.col("industry_primary"))).drop("_code", "sector_name")


def sector_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sector name of each master row's industry code; unknown codes pass through."""
    return _sector_rows(_lake(spark, source_dir)).select(inc.KEY, "industry_primary", "setor")


def sector_impact_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Low- and high-impact counts and shares for the ten most frequent sectors."""
    rows = _sector_rows(_lake(spark, source_dir)).where(F.col("setor").isNotNull())
    counts = rows.groupBy("setor").agg(
        F.count_if(F.col(inc.LABEL) == 0).alias("baixo_impacto"),
        F.count_if(F.col(inc.LABEL) == 1).alias("alto_impacto"),
        F.count(F.lit(1)).alias("_rows"),
    )
    top = counts.orderBy(F.desc("_rows"), F.asc("setor")).limit(10)
    total = F.col("baixo_impacto") + F.col("alto_impacto")
    w = Window.orderBy(F.desc("total"), F.asc("setor"))
    return top.select(
        "setor", F.col("baixo_impacto").cast("bigint"), F.col("alto_impacto").cast("bigint"), total.cast("bigint").alias("total"),
    ).select(
        "*",
        round_half_even(F.col("baixo_impacto") / F.col("total"), 2).alias("share_baixo"),
        round_half_even(F.col("alto_impacto") / F.col("total"), 2).alias("share_alto"),
        F.row_number().over(w).cast("int").alias("position"),
    )


def sector_vector_impact_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (sector, vector): incidents, high-impact share and direct-loss quartiles."""
    rows = _sector_rows(_lake(spark, source_dir))
    keys = ["setor", "attack_vector_primary"]
    counts = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if(F.col(inc.LABEL) == 1).alias("_alto")
    )
    q = quantile_columns(
        rows, keys, [("direct_loss_usd", 0.25, "loss_q1"), ("direct_loss_usd", 0.5, "loss_median"), ("direct_loss_usd", 0.75, "loss_q3")]
    )
    out = join_on_keys(counts, q, keys, "left")
    return out.select(
        *keys, F.col("incidents").cast("bigint"), round_half_even(F.col("_alto") / F.col("incidents"), 4).alias("alto_impacto_share"),
        F.coalesce(F.col("_n_direct_loss_usd"), F.lit(0)).cast("bigint").alias("loss_n"), "loss_q1", "loss_median", "loss_q3",
    )


# ----------------------------------------------------------------------------- dedup audits
def _rows_equal(left: DataFrame, right: DataFrame, columns: list[str]) -> F.Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def silver_dedup_removed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows dropped by Silver as later repeats of an incident_id, and whether each is an
    exact copy of the kept row. The kept row per key is a partial aggregate (skew-safe); the
    join back is many-to-one on the key."""
    from breachlake.operators.clean import keep_first

    lake = _lake(spark, source_dir)
    parts = []
    for n in inc.FEEDS:
        raw = lake.raw(n)
        compare = [c for c in raw.columns if c not in inc.FILE_ORDER and c != inc.KEY]
        kept = keep_first(raw, [inc.KEY], list(inc.FILE_ORDER))
        k = kept.select(*[F.col(c).alias(f"_k_{c}") for c in kept.columns])
        cond = raw[inc.KEY].eqNullSafe(k[f"_k_{inc.KEY}"])
        j = raw.join(k, cond, "inner").where(
            (F.col("src_file") != F.col("_k_src_file")) | (F.col("src_line") != F.col("_k_src_line"))
        )
        same = F.lit(True)
        for c in compare:
            same = same & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
        parts.append(j.select(F.lit(n).alias("dataset"), inc.KEY, "src_file", "src_line", same.alias("identical")))
    return _union(parts)


def dedup_full_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per group of identical raw rows (all columns but file and line), with the file
    and line of its first copy in file order."""
    lake = _lake(spark, source_dir)
    parts = []
    for n in inc.FEEDS:
        raw = lake.raw(n)
        compare = [c for c in raw.columns if c not in inc.FILE_ORDER]
        first = raw.groupBy(*compare).agg(F.min(F.struct("src_file", "src_line")).alias("_first"))
        parts.append(first.select(F.lit(n).alias("dataset"), inc.KEY, "_first.src_file", "_first.src_line"))
    return _union(parts)


def sector_monthly_loss_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sector and incident month (UTC): incidents, incidents with a direct loss, and the
    exact median direct loss, for the time view of the risk overview. Rows without an
    incident date are left out; a NULL sector is its own group."""
    rows = _sector_rows(_lake(spark, source_dir)).where(F.col("incident_date").isNotNull())
    rows = rows.withColumn("mes", F.date_trunc("month", F.col("incident_date")))
    keys = ["setor", "mes"]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("incidents"))
    med = quantile_columns(rows, keys, [("direct_loss_usd", 0.5, "mediana_perda")])
    out = join_on_keys(counts, med, keys, "left")
    return out.select(
        "setor", "mes", "incidents", F.coalesce(F.col("_n_direct_loss_usd"), F.lit(0)).cast("bigint").alias("loss_n"), "mediana_perda"
    )


def threat_actor_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per attributed threat group (unknown groups left out): incidents, distinct victim
    companies, first and last incident date, exact median downtime and the ransomware share
    (rounded half to even at 4 places). Distinct victims are counted with a two-level
    aggregate, so a very active group is reduced inside every task."""
    df = silver_incidents(_lake(spark, source_dir)).where(
        F.col("attributed_group").isNotNull() & (F.col("attributed_group") != inc.MISSING_CATEGORY)
    )
    key = ["attributed_group"]
    counts = df.groupBy(*key).agg(
        F.count(F.lit(1)).cast("bigint").alias("incidents"),
        F.min("incident_date").alias("first_incident"),
        F.max("incident_date").alias("last_incident"),
        round_half_even(F.avg(F.col("flag_ransomware").cast("double")), 4).alias("ransomware_share"),
    )
    victims = (
        df.where(F.col("company_name").isNotNull()).groupBy(*key, "company_name").agg(F.lit(1).alias("_one"))
        .groupBy(*key).agg(F.count(F.lit(1)).cast("bigint").alias("victims"))
    )
    med = quantile_columns(df, key, [("downtime_hours", 0.5, "mediana_downtime")])
    out = counts.join(victims, key, "left").join(med.drop("_n_downtime_hours"), key, "left")
    return out.select(
        "attributed_group", "incidents", F.coalesce(F.col("victims"), F.lit(0)).cast("bigint").alias("victims"),
        "first_incident", "last_incident", "mediana_downtime", "ransomware_share",
    )
