"""Reports on whom incidents hit and how hard: repeat victims, harm per affected system, share-price
reactions, and the history of re-sent incident versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachlake.functions.dates import elapsed_days, parse_timestamp
from breachlake.functions.numeric import finite
from breachlake.functions.text import normalize_text
from breachlake.operators.clean import keep_first, parse_timestamps
from breachlake.operators.grouping import join_on_keys, quantile_columns
from breachlake.operators.ordering import positions_within
from breachlake.plans import incidents as inc
from breachlake.plans.catalog import lake_for
from breachlake.plans.silver import silver_financial, silver_incidents, silver_market


def market_reaction_by_vector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per attack vector, over incidents with market data: mean abnormal returns, shares of sharp drops and of
    significant reactions (p-value below 0.05, among valid ones), and median days until the price recovered."""
    lake = lake_for(spark, source_dir)
    key = "attack_vector_primary"
    market = silver_market(lake).select(
        inc.KEY, "abnormal_return_1d", "car_0_to_30", "flag_queda_acentuada", "p_value_1d",
        F.when(F.col("days_to_price_recovery") >= 0, F.col("days_to_price_recovery")).alias("recovery_days"),
    )
    rows = silver_incidents(lake).select(inc.KEY, key).join(market, inc.KEY)
    p_value = F.col("p_value_1d")
    means = rows.groupBy(key).agg(
        F.count("*").alias("incidents"),
        F.avg(finite(F.col("abnormal_return_1d"))).alias("mean_abnormal_return_1d"),
        F.avg(finite(F.col("car_0_to_30"))).alias("mean_car_0_to_30"),
        (F.count_if(F.col("flag_queda_acentuada") == 1) / F.count("*")).alias("sharp_drop_share"),
        F.avg(F.when(p_value.between(0, 1), (p_value < 0.05).cast("double"))).alias("significant_share"),
    )
    medians = quantile_columns(rows, [key], [("recovery_days", 0.5, "median_recovery_days")])
    return join_on_keys(means, medians.select(key, "median_recovery_days"), [key])


def repeat_victim_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies with two or more dated incidents: first and last one, shortest and median gap in whole days.

    Names are compared trimmed and in lower case. Each incident is followed first within its month, then across
    months, so that even a company with very many incidents is never sorted in one task.
    """
    incidents = silver_incidents(lake_for(spark, source_dir))
    dated = incidents.select(normalize_text(F.col("company_name")).alias("company"), "incident_date").where("company != '' and incident_date is not null")
    times = dated.groupBy("company", "incident_date").agg(F.count("*").alias("n")).withColumn("month", F.date_trunc("month", "incident_date"))
    within_month = Window.partitionBy("company", "month").orderBy("incident_date")
    months = times.groupBy("company", "month").agg(F.min("incident_date").alias("first"))
    months = months.select("company", "month", F.lead("first").over(Window.partitionBy("company").orderBy("month")).alias("next_month"))
    times = times.withColumn("next", F.lead("incident_date").over(within_month)).join(months, ["company", "month"])
    times = times.withColumn("next", F.coalesce("next", "next_month"))

    to_next = F.struct(F.col("next").alias("until"), elapsed_days(F.col("incident_date"), F.col("next")).alias("days"), F.lit(1).cast("bigint").alias("times"))
    same_time = F.struct(F.col("incident_date").alias("until"), F.lit(0).cast("bigint").alias("days"), (F.col("n") - 1).alias("times"))
    gaps = times.select("company", "incident_date", F.inline(F.array(to_next, same_time))).where("until is not null and times > 0")
    return gaps.groupBy("company").agg(
        (F.sum("times") + 1).alias("incidents"), F.min("incident_date").alias("first_incident"), F.max("until").alias("last_incident"),
        F.min("days").alias("shortest_gap_days"), F.percentile("days", 0.5, F.col("times")).alias("median_gap_days"),
    )


def affected_system_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Affected systems ranked by median direct loss, with incidents, median downtime and high-impact share.

    Downtime is taken as reported, before Silver fills gaps. A system that an incident names twice counts once.
    """
    lake = lake_for(spark, source_dir)
    order = list(inc.FILE_ORDER)
    raw = lake.raw(inc.INCIDENTS).select(inc.KEY, F.col("downtime_hours").alias("reported_downtime"), *order)
    names = F.array_distinct(F.transform(F.split("systems_affected", ";"), normalize_text))
    incidents = silver_incidents(lake).select(inc.KEY, inc.LABEL, F.filter(names, lambda name: name != "").alias("systems")).where(F.size("systems") > 0)
    rows = join_on_keys(incidents, keep_first(raw, [inc.KEY], order).drop(*order), [inc.KEY])
    rows = rows.join(silver_financial(lake).select(inc.KEY, "direct_loss_usd"), inc.KEY, "left")
    rows = lake.write(rows.select(F.explode("systems").alias("system"), inc.LABEL, "reported_downtime", "direct_loss_usd"), "staging", "affected_systems")

    counts = rows.groupBy("system").agg(F.count("*").alias("incidents"), (F.count_if(F.col(inc.LABEL) == 1) / F.count("*")).alias("high_impact_share"))
    medians = quantile_columns(rows, ["system"], [("reported_downtime", 0.5, "median_downtime_hours"), ("direct_loss_usd", 0.5, "median_direct_loss_usd")])
    ranked = positions_within(counts.join(medians, "system", "left"), [], [F.desc_nulls_last("median_direct_loss_usd"), F.asc("system")])
    return ranked.select(
        "system", "incidents", "median_downtime_hours", "median_direct_loss_usd", "high_impact_share", (F.col("_pos") + 1).cast("int").alias("impact_rank"))


def loss_development_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the known total loss of each incident year grows with the years, as late reports and revisions arrive.

    A state holds what was known at the end of a year: the latest financial row of each incident until then. Later rows
    never change it. Each incident's rows are reduced to the last one of every year, which counts until the next such row.
    """
    lake = lake_for(spark, source_dir)
    sent = parse_timestamps(lake.raw(inc.FINANCIAL), ["updated_at"]).where(F.col("updated_at").isNotNull())
    loss = F.coalesce(finite(F.col("total_loss_usd")), F.lit(0.0))
    yearly = sent.groupBy(inc.KEY, F.year("updated_at").alias("known_in")).agg(F.max_by(loss, F.struct("updated_at", *inc.FILE_ORDER)).alias("loss"))
    years = silver_incidents(lake).select(inc.KEY, "ano_incidente").where("ano_incidente is not null")
    known = lake.write(years.join(yearly, inc.KEY), "staging", "loss_versions")
    last = known.agg(F.max("known_in")).first()[0]

    first, until = F.greatest(F.col("known_in") - F.col("ano_incidente"), F.lit(0)), F.col("until") - F.col("ano_incidente")
    spans = known.withColumn("until", F.coalesce(F.lead("known_in").over(Window.partitionBy(inc.KEY).orderBy("known_in")) - 1, F.lit(last)))
    states = spans.where(first <= until).select("ano_incidente", F.explode(F.sequence(first, until)).alias("development_year"), "loss")
    sums = states.groupBy("ano_incidente", "development_year").agg(F.count("*").alias("incidents"), F.sum("loss").alias("known_loss_usd"))
    every = known.where(F.col("ano_incidente") <= last).select("ano_incidente").distinct()
    every = every.select("ano_incidente", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("ano_incidente"))).alias("development_year"))
    out = every.join(sums, ["ano_incidente", "development_year"], "left").fillna(0, ["incidents", "known_loss_usd"])
    before = F.lag("known_loss_usd").over(Window.partitionBy("ano_incidente").orderBy("development_year"))
    return out.withColumn("development_factor", F.try_divide("known_loss_usd", before))


def incident_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each incident in file order, with its validity and the columns that changed.

    A row opens a version if it differs from the row before it in anything but its place. The history is
    written with all source columns as the Silver table ``incident_versions``. Rows without an id are left out.
    """
    lake = lake_for(spark, source_dir)
    raw = lake.raw(inc.INCIDENTS).where(F.col(inc.KEY).isNotNull())
    compared = sorted(c for c in raw.columns if c not in inc.FILE_ORDER)
    in_order = Window.partitionBy(inc.KEY).orderBy(*inc.FILE_ORDER)
    rows = raw.withColumn("_before", F.lag(F.struct(*compared)).over(in_order))
    changes = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in compared]))
    rows = rows.withColumn("changed_columns", F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(changes))
    versions = rows.where(F.col("_before").isNull() | (F.size("changed_columns") > 0)).drop("_before")
    versions = versions.withColumn("valid_from", parse_timestamp(F.col("updated_at"))).withColumns({
        "version": F.row_number().over(in_order),
        "valid_to": F.lead("valid_from").over(in_order),
        "is_current": F.lead("src_file").over(in_order).isNull(),
    })
    history = lake.write(versions, "silver", "incident_versions")
    return history.select(inc.KEY, "version", "valid_from", "valid_to", "is_current", "changed_columns", *inc.FILE_ORDER)
