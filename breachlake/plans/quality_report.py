"""The 36 Bronze data-quality rules of the incident feeds and the jobs that report on them.

Rules look at source columns only; ``src_file`` and ``src_line`` take part in none. The rule
table is written as CSV, sorted by dataset, severity and rule id; failing rows are written as
a quarantine table beside Bronze.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlake.functions.dates import parse_timestamp
from breachlake.operators import quality as q
from breachlake.operators.relational import orphan_rows
from breachlake.plans import incidents as inc
from breachlake.plans.catalog import Lake, lake_for
from breachlake.session import replace_mode

FINANCIAL_AMOUNTS = [
    "direct_loss_usd", "ransom_demanded_usd", "ransom_paid_usd", "recovery_cost_usd", "legal_fees_usd",
    "regulatory_fine_usd", "insurance_payout_usd", "total_loss_usd", "total_loss_lower_bound",
    "total_loss_upper_bound", "inflation_adjusted_usd",
]
MARKET_PRICES = [
    "price_7d_before", "price_disclosure_day", "price_1d_after", "price_7d_after", "price_30d_after",
    "market_cap_at_disclosure", "pre_incident_volatility_30d", "post_incident_volatility_30d",
]
INCIDENT_AMOUNTS = ["company_revenue_usd", "employee_count", "data_compromised_records", "downtime_hours"]


def source_columns(df: DataFrame) -> dict[str, bool]:
    """Source columns (all but the file-order columns), mapped to whether they are doubles."""
    return {
        name: dtype in ("double", "float") for name, dtype in df.dtypes if name not in inc.FILE_ORDER
    }


def incident_rules(tables: Mapping[str, DataFrame]) -> list[q.Rule]:
    """The 36 rules over the three raw feeds."""
    rules: list[q.Rule] = []
    for name in inc.FEEDS:
        cols = source_columns(tables[name])
        rules += [
            q.rule_not_null(name, inc.KEY, "pk_not_null", "no rows with a null incident_id",
                            "Counts rows without a key. Joins skip them; ask the sender for the missing ids."),
            q.rule_unique(name, [inc.KEY], "pk_unique", "no rows beyond the first of each incident_id",
                          "Counts surplus rows per key, null being one key. Silver keeps the first row in file order."),
            q.rule_no_duplicate_rows(name, list(cols), "full_row_duplicates", "no surplus copies of a row",
                                     "Counts copies that agree in all source columns, nulls included. Look for a file sent twice."),
            q.rule_max_missing(name, cols, 0.5, "high_missing_columns", "no columns that are mostly empty",
                               "Counts columns, not rows: those with more nulls and NaNs than values. Statistics on them are weak."),
        ]
        for c in inc.DATE_COLUMNS[name]:
            rules.append(
                q.rule_parseable(name, c, parse_timestamp, f"date_parse_{c}", f"no unreadable text in {c}",
                                 f"Counts filled values of {c} from which no date can be read. Silver turns them into null.")
            )
    d = {c: parse_timestamp(F.col(c)) for c in ("incident_date", "discovery_date", "disclosure_date")}
    rules += [
        q.rule_pattern(inc.INCIDENTS, "country_hq", "[A-Z]{2}", "country_hq_iso2", "two capital letters, nothing else",
                       "Counts countries spelled in another way, nulls too. Map them before grouping by country."),
        q.rule_domain(inc.INCIDENTS, "attack_vector_primary", inc.ATTACK_VECTORS, False, "attack_vector_domain",
                      "only listed attack vectors",
                      "Counts rows whose vector is null or not listed as spelled. Silver mends case and blanks; new kinds of attack need a list entry."),
        q.rule_domain(inc.INCIDENTS, "attribution_confidence", inc.ATTRIBUTION_CONFIDENCE, True,
                      "attribution_confidence_domain", "only listed confidence levels, or null",
                      "Counts rows with an unlisted level. Nulls pass, as many incidents are never attributed.", severity=q.WARNING),
        q.rule_ordered(inc.INCIDENTS, d["incident_date"], d["discovery_date"], "discovery_after_incident",
                       "no incident found before it began", "Counts rows where both dates are readable and in the wrong order. Delays computed from them are negative."),
        q.rule_ordered(inc.INCIDENTS, d["discovery_date"], d["disclosure_date"], "disclosure_after_discovery",
                       "no incident published before it was found", "Counts rows where both dates are readable and in the wrong order. Check which of the two was mistyped."),
        q.rule_range(inc.INCIDENTS, ["quality_score"], 0, 100, "quality_score_range", "scores from 0 to 100",
                     "Counts scores off the curators' scale; missing ones pass. Do not filter by score until they are mended."),
        q.rule_non_negative(inc.INCIDENTS, INCIDENT_AMOUNTS, "non_negative_numeric", "no cells below zero",
                            "Counts cells of revenue, staff, records and downtime, so one row can count several times. Often a sign was mistyped."),
        q.rule_non_negative(inc.FINANCIAL, FINANCIAL_AMOUNTS, "non_negative_numeric", "no amounts below zero",
                            "Counts cells over all money columns, so one row can count several times. Refunds booked as losses look like this."),
        q.rule_ordered(inc.FINANCIAL, F.col("insurance_payout_usd"), F.col("total_loss_usd"), "insurance_lte_total",
                       "no payout above the whole loss", "Counts rows with both amounts where the insurer paid more than was lost. The loss may have been revised since."),
        q.rule_within_bounds(inc.FINANCIAL, "total_loss_usd", "total_loss_lower_bound", "total_loss_upper_bound",
                             "total_inside_bounds", "no loss outside its own estimate",
                             "Counts rows with a total and both estimates where it lies outside them. Rows that lack one of the three pass."),
        q.rule_foreign_key(inc.FINANCIAL, inc.KEY, inc.INCIDENTS, inc.KEY, "fk_incident_exists",
                           "no losses without an incident",
                           "Counts rows whose key no incident has. The master lacks them, but their incident may still arrive."),
        q.rule_non_negative(inc.MARKET, MARKET_PRICES, "non_negative_prices",
                            "no quotes below zero",
                            "Counts cells over prices, market value and volatility. Returns based on such prices are meaningless."),
        q.rule_range(inc.MARKET, ["p_value_1d", "p_value_30d"], 0, 1, "p_values_between_0_1", "probabilities from 0 to 1",
                     "Counts cells of both tests that are no probability; missing ones pass. Leave them out when counting significant results."),
        q.rule_non_negative(inc.MARKET, ["volume_ratio_disclosure"], "volume_ratio_non_negative",
                            "no ratio below zero", "Counts rows whose traded volume is a negative multiple of the usual one, which no real trading gives."),
        q.rule_foreign_key(inc.MARKET, inc.KEY, inc.INCIDENTS, inc.KEY, "fk_incident_exists",
                           "no price reactions without an incident",
                           "Counts rows whose key no incident has. The master lacks them, but their incident may still arrive."),
    ]
    return rules


def raw_tables(lake: Lake) -> dict[str, DataFrame]:
    return {name: lake.raw(name) for name in inc.FEEDS}


def rule_report(tables: Mapping[str, DataFrame], rule_ids: Sequence[str] | None = None) -> DataFrame:
    """Evaluate the incident rules (all, or those named) into the rule table."""
    rules = incident_rules(tables)
    if rule_ids is not None:
        rules = [r for r in rules if r.rule_id in rule_ids]
    return q.run_rules(tables, rules)


# ----------------------------------------------------------------------------- jobs
SORT = ["dataset", "severity", "rule_id"]


def bronze_quality_rules_table(lake: Lake, rebuild: bool = False) -> DataFrame:
    """The 36-rule report, materialised and also written as a sorted CSV report."""

    def build() -> DataFrame:
        return rule_report(raw_tables(lake))

    report = lake.table("quality", "bronze_quality_rules", build, rebuild)
    if rebuild or not lake.exists("reports", "bronze_quality_rules_csv"):
        report.orderBy(*SORT).coalesce(1).write.mode(replace_mode(lake.spark, lake.path("reports", "bronze_quality_rules_csv"))).option("header", True).csv(
            lake.path("reports", "bronze_quality_rules_csv")
        )
    return report


def bronze_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate all 36 rules over the raw feeds; writes the sorted CSV rule table."""
    return bronze_quality_rules_table(lake_for(spark, source_dir), rebuild=True)


def _subset(spark: SparkSession, source_dir: str, rule_ids: Sequence[str], datasets: Sequence[str] | None = None) -> DataFrame:
    lake = lake_for(spark, source_dir)
    tables = raw_tables(lake)
    rules = [r for r in incident_rules(tables) if r.rule_id in rule_ids and (datasets is None or r.dataset in datasets)]
    return q.run_rules(tables, rules).select("dataset", "rule_id", "severity", "status", "affected_records")


def rule_key_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """pk_not_null and pk_unique for each raw feed."""
    return _subset(spark, source_dir, ["pk_not_null", "pk_unique"])


def rule_full_row_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus identical rows per raw feed (warning)."""
    return _subset(spark, source_dir, ["full_row_duplicates"])


def rule_date_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unparseable non-null date texts per date column of each feed."""
    ids = sorted({f"date_parse_{c}" for cols in inc.DATE_COLUMNS.values() for c in cols})
    return _subset(spark, source_dir, ids)


def rule_high_missing_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns more than half missing per feed (warning)."""
    return _subset(spark, source_dir, ["high_missing_columns"])


def rule_country_iso2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents whose headquarters country is not exactly two upper-case ASCII letters."""
    return _subset(spark, source_dir, ["country_hq_iso2"], [inc.INCIDENTS])


def rule_category_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attack vectors and attribution confidences outside their declared domains."""
    return _subset(spark, source_dir, ["attack_vector_domain", "attribution_confidence_domain"], [inc.INCIDENTS])


def rule_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Milestones out of order: discovery, disclosure, and insurance above total loss."""
    return _subset(
        spark, source_dir, ["discovery_after_incident", "disclosure_after_discovery", "insurance_lte_total"],
        [inc.INCIDENTS, inc.FINANCIAL],
    )


def rule_value_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores outside 0-100, p-values outside 0-1 and totals outside their bounds."""
    return _subset(spark, source_dir, ["quality_score_range", "p_values_between_0_1", "total_inside_bounds"])


def rule_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negative numeric cells in the raw feeds."""
    return _subset(spark, source_dir, ["non_negative_numeric", "non_negative_prices", "volume_ratio_non_negative"])


def rule_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Financial and market rows whose incident does not exist."""
    return _subset(spark, source_dir, ["fk_incident_exists"])


def quality_rule_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rules per status, plus a Markdown quality report listing failures, then warnings."""
    lake = lake_for(spark, source_dir)
    report = bronze_quality_rules_table(lake)
    summary = q.rule_summary(report)
    _write_markdown_report(lake, report)
    return summary


def _write_markdown_report(lake: Lake, report: DataFrame) -> None:
    """Render the bounded rule table (36 rows) as Markdown lines and write it as one text file."""
    flagged = report.where(F.col("status") != "PASS").select(
        F.when(F.col("status") == "FAIL", 0).otherwise(1).alias("_o"),
        "rule_id",
        F.concat(
            F.lit("- "), F.col("status"), F.lit(" "), F.col("dataset"), F.lit("."), F.col("rule_id"),
            F.lit(": "), F.col("affected_records").cast("string"), F.lit(" affected ("), F.col("criterion"),
            F.lit(")"),
        ).alias("line"),
        "dataset",
    )
    counts = report.groupBy("status").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(-1).alias("_o"), F.col("status").alias("rule_id"),
        F.concat(F.lit("- "), F.col("status"), F.lit(": "), F.col("n").cast("string"), F.lit(" rules")).alias("line"),
        F.lit("").alias("dataset"),
    )
    header = report.sparkSession.createDataFrame(
        [(-2, "", "# Bronze quality report", "")], "_o int, rule_id string, line string, dataset string"
    )
    lines = header.unionByName(counts).unionByName(flagged).orderBy("_o", "dataset", "rule_id").select("line")
    lines.coalesce(1).write.mode(replace_mode(lake.spark, lake.path("reports", "bronze_quality_report_md"))).text(lake.path("reports", "bronze_quality_report_md"))


def rule_violation_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows behind each row-counting rule, traced to file and line; written as a quarantine table."""
    lake = lake_for(spark, source_dir)
    tables = raw_tables(lake)
    rules = incident_rules(tables)
    carry = ["src_file", "src_line", inc.KEY]
    rows = q.violation_rows(tables, rules, carry)
    parent = tables[inc.INCIDENTS].select(inc.KEY)
    for name in (inc.FINANCIAL, inc.MARKET):
        orphans = orphan_rows(tables[name].select(*carry), parent, inc.KEY)
        rows = rows.unionByName(
            orphans.select(F.lit(name).alias("dataset"), F.lit("fk_incident_exists").alias("rule_id"), *carry)
        )
    return lake.write(rows.select("dataset", "rule_id", "src_file", "src_line", inc.KEY), "bronze", "_quarantine")


def orphan_impact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Financial and market rows whose incident does not exist, for quarantine."""
    lake = lake_for(spark, source_dir)
    parent = lake.raw(inc.INCIDENTS).select(inc.KEY)
    parts = []
    for name in (inc.FINANCIAL, inc.MARKET):
        orphans = orphan_rows(lake.raw(name), parent, inc.KEY)
        parts.append(orphans.select(F.lit(name).alias("dataset"), inc.KEY, "src_file", "src_line"))
    return parts[0].unionByName(parts[1])
