"""Settings of the incident preset: table names, schemas, category domains and fills.

Only this module knows the incident feeds; the operators take column names as arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

INCIDENTS = "incidents_master"
FINANCIAL = "financial_impact"
MARKET = "market_impact"
POLICY = "leakage_policy"
NAICS = "naics_sectors"
FEEDS = (INCIDENTS, FINANCIAL, MARKET)

KEY = "incident_id"
LABEL = "flag_alto_impacto"
#: File order: the drop file, then the line inside it.
FILE_ORDER = ("src_file", "src_line")

_S, _D, _L = T.StringType(), T.DoubleType(), T.LongType()


def _schema(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


#: Source columns of each feed as delivered (dates and booleans are text).
SOURCE_SCHEMAS = {
    INCIDENTS: _schema(
        [
            ("incident_id", _S), ("company_name", _S), ("company_revenue_usd", _D), ("country_hq", _S),
            ("industry_primary", _S), ("industry_secondary", _S), ("employee_count", _L),
            ("is_public_company", _S), ("stock_ticker", _S), ("incident_date", _S),
            ("incident_date_estimated", _S), ("discovery_date", _S), ("disclosure_date", _S),
            ("attack_vector_primary", _S), ("attack_vector_secondary", _S), ("attack_chain", _S),
            ("attributed_group", _S), ("attribution_confidence", _S), ("data_compromised_records", _D),
            ("data_type", _S), ("systems_affected", _S), ("downtime_hours", _D),
            ("data_source_primary", _S), ("data_source_secondary", _S), ("data_source_type", _S),
            ("confidence_tier", _L), ("quality_score", _D), ("quality_grade", _S), ("review_flag", _S),
            ("notes", _S), ("created_at", _S), ("updated_at", _S),
        ]
    ),
    FINANCIAL: _schema(
        [
            ("incident_id", _S), ("direct_loss_usd", _D), ("direct_loss_method", _S),
            ("ransom_demanded_usd", _D), ("ransom_paid_usd", _D), ("ransom_source", _S),
            ("recovery_cost_usd", _D), ("legal_fees_usd", _D), ("regulatory_fine_usd", _D),
            ("insurance_payout_usd", _D), ("total_loss_usd", _D), ("total_loss_method", _S),
            ("total_loss_lower_bound", _D), ("total_loss_upper_bound", _D), ("inflation_adjusted_usd", _D),
            ("cpi_index_used", _S), ("notes", _S), ("created_at", _S), ("updated_at", _S),
        ]
    ),
    MARKET: _schema(
        [
            ("incident_id", _S), ("stock_ticker", _S), ("price_7d_before", _D), ("price_disclosure_day", _D),
            ("price_1d_after", _D), ("price_7d_after", _D), ("price_30d_after", _D),
            ("volume_avg_30d_baseline", _L), ("volume_disclosure_day", _L), ("sector_index", _S),
            ("sector_return_same_period", _D), ("abnormal_return_1d", _D), ("abnormal_return_7d", _D),
            ("abnormal_return_30d", _D), ("car_neg1_to_pos1", _D), ("car_0_to_7", _D), ("car_0_to_30", _D),
            ("car_0_to_90", _D), ("t_statistic_1d", _D), ("p_value_1d", _D), ("t_statistic_30d", _D),
            ("p_value_30d", _D), ("earnings_announcement_within_7d", _S), ("market_cap_at_disclosure", _D),
            ("volume_ratio_disclosure", _D), ("pre_incident_volatility_30d", _D),
            ("post_incident_volatility_30d", _D), ("days_to_price_recovery", _D), ("notes", _S),
            ("created_at", _S), ("updated_at", _S),
        ]
    ),
}

#: Text columns that hold dates or stamps, per feed.
DATE_COLUMNS = {
    INCIDENTS: ["incident_date", "discovery_date", "disclosure_date", "created_at", "updated_at"],
    FINANCIAL: ["created_at", "updated_at"],
    MARKET: ["created_at", "updated_at"],
}

#: Allowed attack vectors and attribution confidences (the quality rules' domains).
ATTACK_VECTORS = ["ransomware", "phishing", "data_breach", "apt", "malware", "ddos", "supply_chain", "trojan", "backdoor"]
ATTRIBUTION_CONFIDENCE = ["confirmed", "probable", "suspected", "unknown"]

#: Cell values that the CSV reader treats as missing (besides empty cells).
NA_TOKENS = ["NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>", "#N/A"]

#: Canonical Silver incidents: text columns trimmed and lower-cased, and NULL fills.
INCIDENT_TEXT_COLUMNS = [
    "attack_vector_primary", "attack_vector_secondary", "attribution_confidence",
    "data_type", "data_source_type", "quality_grade",
]
INCIDENT_FILLS = {
    "attribution_confidence": "unknown",
    "stock_ticker": "nao_listada",
    "industry_secondary": "nao_informado",
    "attack_vector_secondary": "nao_informado",
    "attributed_group": "nao_informado",
    "attack_chain": "nao_informado",
    "data_type": "nao_informado",
    "notes": "nao_informado",
    "review_flag": "nao_informado",
    "data_source_secondary": "nao_informado",
}
INCIDENT_MEDIAN_FILLS = ["data_compromised_records", "downtime_hours"]
LABEL_INPUTS = ["downtime_hours", "data_compromised_records"]

FINANCIAL_TEXT_COLUMNS = ["direct_loss_method", "total_loss_method"]
FINANCIAL_FILLS = {
    "ransom_demanded_usd": 0.0,
    "ransom_paid_usd": 0.0,
    "regulatory_fine_usd": 0.0,
    "insurance_payout_usd": 0.0,
    "ransom_source": "nao_informado",
    "notes": "nao_informado",
}
MARKET_FILLS = {"days_to_price_recovery": -1.0, "notes": "nao_informado"}

#: Standalone Silver variant: other lower-cased columns, other fill labels, whole-row
#: deduplication first, and per-table leakage drops before the join.
STANDALONE_TEXT_COLUMNS = {
    INCIDENTS: [
        "attack_vector_primary", "attack_vector_secondary", "attribution_confidence", "data_type",
        "data_source_type", "quality_grade", "country_hq", "industry_primary", "industry_secondary",
        "attributed_group",
    ],
    FINANCIAL: ["direct_loss_method", "total_loss_method", "ransom_source"],
    MARKET: ["sector_index"],
}
STANDALONE_FILLS = {
    INCIDENTS: {**INCIDENT_FILLS, "attribution_confidence": "nao_informado"},
    FINANCIAL: {**FINANCIAL_FILLS, "ransom_source": "nao_aplicavel"},
    MARKET: dict(MARKET_FILLS),
}
STANDALONE_DROPS = {
    INCIDENTS: ["quality_score", "quality_grade", "review_flag", "disclosure_date", "updated_at"],
    FINANCIAL: [
        "total_loss_usd", "total_loss_method", "total_loss_lower_bound", "total_loss_upper_bound",
        "inflation_adjusted_usd", "ransom_paid_usd", "insurance_payout_usd", "updated_at",
    ],
    MARKET: [
        "days_to_price_recovery", "price_30d_after", "car_0_to_30", "car_0_to_90",
        "abnormal_return_30d", "p_value_30d", "t_statistic_30d", "updated_at",
    ],
}

#: Company size bands by employee count (upper edges are exclusive).
SIZE_EDGES = [100, 500, 5000]
SIZE_BANDS = ["micro", "pequena", "media", "grande"]
SIZE_UNKNOWN = "nao_informado"
KNOWN_ATTRIBUTION = ["confirmed", "probable"]

#: Suffixes for colliding right-hand names in the master join.
FINANCIAL_SUFFIX = "_fin"
MARKET_SUFFIX = "_mkt"

#: Gold preparation roles.
GOLD_DROP = [
    "incident_id", "company_name", "stock_ticker", "attack_chain", "attributed_group", "systems_affected",
    "data_source_primary", "data_source_secondary", "notes", "cpi_index_used", "ransom_source",
    "incident_date", "industry_secondary", "direct_loss_method", "country_hq", "attack_vector_secondary",
    "sector_index",
]
ORDINAL_LEVELS = {
    "attack_vector_primary": ["phishing", "ddos", "malware", "trojan", "data_breach", "supply_chain", "backdoor", "apt", "ransomware"],
    "attribution_confidence": ["unknown", "suspected", "probable", "confirmed"],
    "porte_empresa": ["micro", "pequena", "media", "grande"],
}
ONEHOT_COLUMNS = ["industry_primary", "data_source_type", "data_type"]
CAPPED_COLUMNS = ["company_revenue_usd", "employee_count"]
SCALED_ONLY_COLUMNS = ["price_7d_before", "volume_avg_30d_baseline", "pre_incident_volatility_30d"]
#: Columns of the feeds that hold booleans as text.
BOOLEAN_TEXTS = ["is_public_company", "incident_date_estimated", "earnings_announcement_within_7d"]
BOOLEAN_COLUMNS = ["is_public_company", "incident_date_estimated", "earnings_announcement_within_7d", "flag_ransomware", "flag_atribuicao_conhecida"]
PASSTHROUGH_COLUMNS = ["ano_incidente", "mes_incidente", "trimestre_incidente", "confidence_tier"]
MISSING_CATEGORY = "nao_informado"

SPLIT_SEED = 42
TEST_SHARE = 0.2

#: Decision-tree configurations: name, layer, impurity, max depth, min rows per leaf.
TREE_CONFIGS = [
    ("gold_tree_depth_3_gini", "gold", "gini", 3, 10),
    ("gold_tree_depth_6_entropy", "gold", "entropy", 6, 5),
    ("silver_baseline_tree", "silver", "entropy", 6, 5),
]
