"""Silver layer: clean, deduplicate, derive and label the feeds, join them into the master
and cut the leakage-safe ML table.

Canonical order per feed: parse dates, normalise text, fill gaps, keep the first row per
incident in file order, derive columns. Medians used for fills are taken over all raw rows,
medians used for the label over the deduplicated rows (a fitted statistic, one scalar each).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlake.functions.dates import date_parts, elapsed_days, weekday_name
from breachlake.functions.flags import band, category_flag, rounded_delta, safe_ratio, threshold_flag
from breachlake.functions.numeric import finite
from breachlake.operators.clean import (
    apply_leakage_policy,
    coerce_booleans,
    dedup_rows,
    drop_columns,
    fill_constants,
    fill_median,
    keep_first,
    normalize_texts,
    parse_timestamps,
)
from breachlake.operators.ordering import column_medians
from breachlake.operators.relational import left_join_suffixed
from breachlake.plans import incidents as inc
from breachlake.plans.catalog import Lake, lake_for
from breachlake.sources.reports import write_report

DERIVED_INCIDENT_COLUMNS = [
    "ano_incidente", "mes_incidente", "trimestre_incidente", "dias_ate_descoberta",
    "dias_ate_divulgacao", "flag_ransomware", "porte_empresa", "flag_atribuicao_conhecida",
]


# --------------------------------------------------------------------------- incidents
def prepare_incidents(raw: DataFrame) -> DataFrame:
    """Typed and normalised incident rows, before median fills and deduplication."""
    df = coerce_booleans(raw, ["is_public_company", "incident_date_estimated"])
    df = parse_timestamps(df, inc.DATE_COLUMNS[inc.INCIDENTS])
    df = normalize_texts(df, inc.INCIDENT_TEXT_COLUMNS)
    return fill_constants(df, inc.INCIDENT_FILLS)


def derive_incident_columns(df: DataFrame, size_null_label: str | None = inc.SIZE_UNKNOWN) -> DataFrame:
    """Calendar parts, detection and disclosure delays, flags and the company size band."""
    parts = date_parts(F.col("incident_date"))
    size = band(F.col("employee_count"), inc.SIZE_EDGES, inc.SIZE_BANDS, size_null_label or inc.SIZE_BANDS[-1])
    return df.withColumns(
        {
            "ano_incidente": parts["year"],
            "mes_incidente": parts["month"],
            "trimestre_incidente": parts["quarter"],
            "dias_ate_descoberta": elapsed_days(F.col("incident_date"), F.col("discovery_date")),
            "dias_ate_divulgacao": elapsed_days(F.col("discovery_date"), F.col("disclosure_date")),
            "flag_ransomware": category_flag(F.col("attack_vector_primary"), ["ransomware"]),
            "porte_empresa": size,
            "flag_atribuicao_conhecida": category_flag(F.col("attribution_confidence"), inc.KNOWN_ATTRIBUTION),
        }
    )


def label_high_impact(df: DataFrame, medians: dict | None = None) -> DataFrame:
    """``flag_alto_impacto``: 1 when downtime and compromised records both reach their medians
    over ``df`` (NULL or NaN gives 0). ``df`` should be materialised: the medians are one job."""
    if medians is None:
        medians = column_medians(df, inc.LABEL_INPUTS)
    cond = F.lit(True)
    for c in inc.LABEL_INPUTS:
        m = medians.get(c)
        if m is None:
            cond = F.lit(False)
        else:
            cond = cond & (finite(F.col(c)) >= F.lit(float(m)))
    return df.withColumn(inc.LABEL, threshold_flag(cond))


def incidents_from_raw(raw: DataFrame, stage) -> DataFrame:
    """Canonical Silver incidents from raw rows. ``stage`` materialises the deduplicated,
    unlabelled rows (a written table), so the label medians and the final write read them
    instead of recomputing the deduplication."""
    _, medians = fill_median(prepare_incidents(raw), inc.INCIDENT_MEDIAN_FILLS)
    fills = {c: float(m) for c, m in medians.items() if m is not None}
    df = keep_first(raw, [inc.KEY], list(inc.FILE_ORDER), lambda rows: fill_constants(prepare_incidents(rows), fills))
    df = derive_incident_columns(df).drop(*inc.FILE_ORDER)
    return label_high_impact(stage(df))


def silver_incidents(lake: Lake, rebuild: bool = False) -> DataFrame:
    """Canonical Silver incidents (41 columns), materialised in the lake."""

    def build() -> DataFrame:
        return incidents_from_raw(lake.raw(inc.INCIDENTS), lambda df: lake.write(df, "staging", "incidents_unlabelled"))

    return lake.table("silver", inc.INCIDENTS, build, rebuild)


# --------------------------------------------------------------------------- financial
def prepare_financial(raw: DataFrame) -> DataFrame:
    """Typed, normalised and filled financial rows, before deduplication."""
    df = parse_timestamps(raw, inc.DATE_COLUMNS[inc.FINANCIAL])
    df = normalize_texts(df, inc.FINANCIAL_TEXT_COLUMNS)
    return fill_constants(df, inc.FINANCIAL_FILLS)


def clean_financial(raw: DataFrame) -> DataFrame:
    df = keep_first(raw, [inc.KEY], list(inc.FILE_ORDER), prepare_financial).drop(*inc.FILE_ORDER)
    return df.withColumns(
        {
            "proporcao_seguro": safe_ratio(F.col("insurance_payout_usd"), F.col("total_loss_usd"), 4),
            "flag_resgate_pago": threshold_flag(F.col("ransom_paid_usd") > 0),
        }
    )


def silver_financial(lake: Lake, rebuild: bool = False) -> DataFrame:
    return lake.table("silver", inc.FINANCIAL, lambda: clean_financial(lake.raw(inc.FINANCIAL)), rebuild)


# --------------------------------------------------------------------------- market
def prepare_market(raw: DataFrame) -> DataFrame:
    """Typed and filled market rows, before deduplication."""
    df = parse_timestamps(raw, inc.DATE_COLUMNS[inc.MARKET])
    df = coerce_booleans(df, ["earnings_announcement_within_7d"])
    return fill_constants(df, inc.MARKET_FILLS)


def clean_market(raw: DataFrame) -> DataFrame:
    df = keep_first(raw, [inc.KEY], list(inc.FILE_ORDER), prepare_market).drop(*inc.FILE_ORDER)
    return df.withColumns(
        {
            "flag_queda_acentuada": threshold_flag(F.col("abnormal_return_1d") < -0.05),
            "aumento_volatilidade": rounded_delta(
                F.col("post_incident_volatility_30d"), F.col("pre_incident_volatility_30d"), 4
            ),
        }
    )


def silver_market(lake: Lake, rebuild: bool = False) -> DataFrame:
    return lake.table("silver", inc.MARKET, lambda: clean_market(lake.raw(inc.MARKET)), rebuild)


# --------------------------------------------------------------------------- master
def silver_feeds(lake: Lake, rebuild: bool = False) -> list[DataFrame]:
    """The Silver incidents, financial and market tables, made at the same time."""
    return lake.together(*[lambda make=make: make(lake, rebuild) for make in (silver_incidents, silver_financial, silver_market)])


def join_master(incidents: DataFrame, financial: DataFrame, market: DataFrame) -> DataFrame:
    """Incidents left-joined to financial, then market; colliding names get ``_fin``/``_mkt``."""
    return left_join_suffixed(
        incidents, [(financial, inc.FINANCIAL_SUFFIX), (market, inc.MARKET_SUFFIX)], inc.KEY, null_safe=True
    )


def silver_master(lake: Lake, rebuild: bool = False) -> DataFrame:
    return lake.table(
        "silver",
        "silver_master",
        lambda: join_master(*silver_feeds(lake)),
        rebuild,
    )


def silver_master_ml(lake: Lake, rebuild: bool = False) -> DataFrame:
    return lake.table(
        "silver",
        "silver_master_ml",
        lambda: apply_leakage_policy(silver_master(lake), lake.raw(inc.POLICY), inc.LABEL),
        rebuild,
    )


# --------------------------------------------------------------------------- standalone
def standalone_tables(lake: Lake) -> dict[str, DataFrame]:
    """The standalone Silver variant: fill, parse, normalise, whole-row then key dedup,
    derive, label, then per-table leakage drops. Each table is materialised."""
    order = list(inc.FILE_ORDER)
    out = {}
    for name in inc.FEEDS:
        df = lake.raw(name)
        df = fill_constants(df, inc.STANDALONE_FILLS[name])
        if name == inc.INCIDENTS:
            df, _ = fill_median(df, inc.INCIDENT_MEDIAN_FILLS)
        df = parse_timestamps(df, inc.DATE_COLUMNS[name])
        df = coerce_booleans(df, inc.BOOLEAN_TEXTS)
        df = normalize_texts(df, inc.STANDALONE_TEXT_COLUMNS[name])
        df = dedup_rows(df, order)
        df = keep_first(df, [inc.KEY], order).drop(*order)
        if name == inc.INCIDENTS:
            df = derive_incident_columns(df, size_null_label=None)
            df = df.withColumn("dia_semana_incidente", weekday_name(F.col("incident_date")))
            staged = lake.write(df, "staging", "standalone_incidents_unlabelled")
            df = label_high_impact(staged)
        elif name == inc.FINANCIAL:
            df = df.withColumns(
                {
                    "proporcao_seguro": safe_ratio(F.col("insurance_payout_usd"), F.col("total_loss_usd"), 4),
                    "flag_resgate_pago": threshold_flag(F.col("ransom_paid_usd") > 0),
                }
            )
        else:
            df = df.withColumns(
                {
                    "flag_queda_acentuada": threshold_flag(F.col("abnormal_return_1d") < -0.05),
                    "aumento_volatilidade": rounded_delta(
                        F.col("post_incident_volatility_30d"), F.col("pre_incident_volatility_30d"), 4
                    ),
                }
            )
        df = drop_columns(df, inc.STANDALONE_DROPS[name])
        out[name] = lake.write(df, "silver_standalone", name)
    return out


# --------------------------------------------------------------------------- checklist
def leakage_checklist_frame(policy: DataFrame, master: DataFrame, ml: DataFrame) -> DataFrame:
    """Per policy row: whether the master has the column and whether the ML table drops it.
    Column lists are schema metadata, turned into a small frame and joined to the policy."""
    spark = policy.sparkSession
    ml_cols = set(ml.columns)
    present = spark.createDataFrame(
        [(c, c not in ml_cols) for c in master.columns], "column_name string, _dropped boolean"
    )
    joined = policy.join(F.broadcast(present), on="column_name", how="left")
    return joined.select(
        "dataset",
        "column_name",
        "action",
        F.col("_dropped").isNotNull().alias("present"),
        F.coalesce(F.col("_dropped"), F.lit(False)).alias("dropped"),
    )


# --------------------------------------------------------------------------- jobs
def build_silver_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild every Silver table from the raw feeds and write the leakage checklist;
    returns the canonical Silver incidents."""
    lake = lake_for(spark, source_dir)
    incidents = silver_feeds(lake, rebuild=True)[0]
    master = silver_master(lake, rebuild=True)
    ml = silver_master_ml(lake, rebuild=True)
    policy = lake.raw(inc.POLICY)
    write_report(leakage_checklist_frame(policy, master, ml), lake.path("reports", "leakage_checklist"))
    write_report(
        policy.select("dataset", "column_name", "risk_type", "rationale", "action"),
        lake.path("reports", "leakage_policy"),
    )
    return incidents


def silver_financial_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver financial impact: one cleaned row per incident with insurance share and ransom flag."""
    return silver_financial(lake_for(spark, source_dir))


def silver_market_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver market impact: one cleaned row per incident with sharp-drop flag and volatility change."""
    return silver_market(lake_for(spark, source_dir))


def silver_master_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide Silver master: 93 columns, one row per Silver incident."""
    return silver_master(lake_for(spark, source_dir))


def silver_master_ml_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The leakage-safe ML table (written as Parquet) and the policy checklist report."""
    lake = lake_for(spark, source_dir)
    ml = silver_master_ml(lake, rebuild=True)
    policy = lake.raw(inc.POLICY)
    write_report(
        policy.select("dataset", "column_name", "risk_type", "rationale", "action"),
        lake.path("reports", "leakage_policy"),
    )
    return ml


def leakage_checklist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit each leakage-policy entry against the master and the ML table (also as CSV)."""
    lake = lake_for(spark, source_dir)
    frame = leakage_checklist_frame(lake.raw(inc.POLICY), silver_master(lake), silver_master_ml(lake))
    return write_report(frame, lake.path("reports", "leakage_checklist"))


def build_silver_standalone(spark: SparkSession, source_dir: str) -> DataFrame:
    """The standalone Silver variant, written as its own Silver tables; returns its master."""
    lake = lake_for(spark, source_dir)
    tables = standalone_tables(lake)
    master = left_join_suffixed(
        tables[inc.INCIDENTS],
        [(tables[inc.FINANCIAL], inc.FINANCIAL_SUFFIX), (tables[inc.MARKET], inc.MARKET_SUFFIX)],
        inc.KEY,
        null_safe=True,
    )
    return lake.write(master, "silver_standalone", "silver_master")
