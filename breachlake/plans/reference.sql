-- Reference SQL (DuckDB dialect) that the tests use to check the Spark queries.
-- Views carry the table names: incidents_master, financial_impact, market_impact,
-- leakage_policy, naics_sectors. Every '-- query: NAME' section runs as
-- 'WITH <the ctes section> <query>'.
-- ctes
inc_prepared AS (
  SELECT
    incident_id AS incident_id,
    company_name AS company_name,
    company_revenue_usd AS company_revenue_usd,
    country_hq AS country_hq,
    industry_primary AS industry_primary,
    coalesce(industry_secondary, 'nao_informado') AS industry_secondary,
    employee_count AS employee_count,
    CASE WHEN is_public_company IS NULL THEN NULL WHEN lower(regexp_replace(is_public_company, '^\s+|\s+$', '', 'g')) IN ('true','t','yes','y','1') THEN true WHEN lower(regexp_replace(is_public_company, '^\s+|\s+$', '', 'g')) IN ('false','f','no','n','0') THEN false ELSE error('not a boolean: ' || is_public_company) END AS is_public_company,
    coalesce(stock_ticker, 'nao_listada') AS stock_ticker,
    CASE WHEN regexp_full_match(regexp_replace(incident_date, '^\s+|\s+$', '', 'g'), '([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN try_cast(regexp_extract(regexp_replace(incident_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 1) || ' ' || coalesce(nullif(regexp_extract(regexp_replace(incident_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 2), ''), '00:00') || ':' || coalesce(nullif(regexp_extract(regexp_replace(incident_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3), ''), '00') || regexp_extract(regexp_replace(incident_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 4) || coalesce(nullif(replace(regexp_extract(regexp_replace(incident_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 5), 'Z', '+00:00'), ''), '+00:00') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS incident_date,
    CASE WHEN incident_date_estimated IS NULL THEN NULL WHEN lower(regexp_replace(incident_date_estimated, '^\s+|\s+$', '', 'g')) IN ('true','t','yes','y','1') THEN true WHEN lower(regexp_replace(incident_date_estimated, '^\s+|\s+$', '', 'g')) IN ('false','f','no','n','0') THEN false ELSE error('not a boolean: ' || incident_date_estimated) END AS incident_date_estimated,
    CASE WHEN regexp_full_match(regexp_replace(discovery_date, '^\s+|\s+$', '', 'g'), '([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN try_cast(regexp_extract(regexp_replace(discovery_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 1) || ' ' || coalesce(nullif(regexp_extract(regexp_replace(discovery_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 2), ''), '00:00') || ':' || coalesce(nullif(regexp_extract(regexp_replace(discovery_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3), ''), '00') || regexp_extract(regexp_replace(discovery_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 4) || coalesce(nullif(replace(regexp_extract(regexp_replace(discovery_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 5), 'Z', '+00:00'), ''), '+00:00') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS discovery_date,
    CASE WHEN regexp_full_match(regexp_replace(disclosure_date, '^\s+|\s+$', '', 'g'), '([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN try_cast(regexp_extract(regexp_replace(disclosure_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 1) || ' ' || coalesce(nullif(regexp_extract(regexp_replace(disclosure_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 2), ''), '00:00') || ':' || coalesce(nullif(regexp_extract(regexp_replace(disclosure_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3), ''), '00') || regexp_extract(regexp_replace(disclosure_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 4) || coalesce(nullif(replace(regexp_extract(regexp_replace(disclosure_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 5), 'Z', '+00:00'), ''), '+00:00') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS disclosure_date,
    lower(regexp_replace(attack_vector_primary, '^\s+|\s+$', '', 'g')) AS attack_vector_primary,
    coalesce(lower(regexp_replace(attack_vector_secondary, '^\s+|\s+$', '', 'g')), 'nao_informado') AS attack_vector_secondary,
    coalesce(attack_chain, 'nao_informado') AS attack_chain,
    coalesce(attributed_group, 'nao_informado') AS attributed_group,
    coalesce(lower(regexp_replace(attribution_confidence, '^\s+|\s+$', '', 'g')), 'unknown') AS attribution_confidence,
    CASE WHEN isnan(data_compromised_records) THEN NULL ELSE data_compromised_records END AS data_compromised_records,
    coalesce(lower(regexp_replace(data_type, '^\s+|\s+$', '', 'g')), 'nao_informado') AS data_type,
    systems_affected AS systems_affected,
    CASE WHEN isnan(downtime_hours) THEN NULL ELSE downtime_hours END AS downtime_hours,
    data_source_primary AS data_source_primary,
    coalesce(data_source_secondary, 'nao_informado') AS data_source_secondary,
    lower(regexp_replace(data_source_type, '^\s+|\s+$', '', 'g')) AS data_source_type,
    confidence_tier AS confidence_tier,
    quality_score AS quality_score,
    lower(regexp_replace(quality_grade, '^\s+|\s+$', '', 'g')) AS quality_grade,
    coalesce(review_flag, 'nao_informado') AS review_flag,
    coalesce(notes, 'nao_informado') AS notes,
    CASE WHEN regexp_full_match(regexp_replace(created_at, '^\s+|\s+$', '', 'g'), '([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN try_cast(regexp_extract(regexp_replace(created_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 1) || ' ' || coalesce(nullif(regexp_extract(regexp_replace(created_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 2), ''), '00:00') || ':' || coalesce(nullif(regexp_extract(regexp_replace(created_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3), ''), '00') || regexp_extract(regexp_replace(created_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 4) || coalesce(nullif(replace(regexp_extract(regexp_replace(created_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 5), 'Z', '+00:00'), ''), '+00:00') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS created_at,
    CASE WHEN regexp_full_match(regexp_replace(updated_at, '^\s+|\s+$', '', 'g'), '([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN try_cast(regexp_extract(regexp_replace(updated_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 1) || ' ' || coalesce(nullif(regexp_extract(regexp_replace(updated_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 2), ''), '00:00') || ':' || coalesce(nullif(regexp_extract(regexp_replace(updated_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3), ''), '00') || regexp_extract(regexp_replace(updated_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 4) || coalesce(nullif(replace(regexp_extract(regexp_replace(updated_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 5), 'Z', '+00:00'), ''), '+00:00') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS updated_at,
    src_file, src_line
  FROM incidents_master
),
inc_fill_medians AS (
  SELECT median(data_compromised_records) AS m_records, median(downtime_hours) AS m_downtime FROM inc_prepared
),
inc_first AS (
  SELECT * EXCLUDE (rn) FROM (
  SELECT
    p.incident_id,
    p.company_name,
    p.company_revenue_usd,
    p.country_hq,
    p.industry_primary,
    p.industry_secondary,
    p.employee_count,
    p.is_public_company,
    p.stock_ticker,
    p.incident_date,
    p.incident_date_estimated,
    p.discovery_date,
    p.disclosure_date,
    p.attack_vector_primary,
    p.attack_vector_secondary,
    p.attack_chain,
    p.attributed_group,
    p.attribution_confidence,
    coalesce(p.data_compromised_records, m.m_records) AS data_compromised_records,
    p.data_type,
    p.systems_affected,
    coalesce(p.downtime_hours, m.m_downtime) AS downtime_hours,
    p.data_source_primary,
    p.data_source_secondary,
    p.data_source_type,
    p.confidence_tier,
    p.quality_score,
    p.quality_grade,
    p.review_flag,
    p.notes,
    p.created_at,
    p.updated_at,
    p.src_file,
    p.src_line,
    row_number() OVER (PARTITION BY p.incident_id ORDER BY p.src_file, p.src_line) AS rn
  FROM inc_prepared p, inc_fill_medians m
  ) WHERE rn = 1
),
inc_derived AS (
  SELECT *,
    CAST(year(incident_date) AS INTEGER) AS ano_incidente,
    CAST(month(incident_date) AS INTEGER) AS mes_incidente,
    CAST(quarter(incident_date) AS INTEGER) AS trimestre_incidente,
    CAST(floor((epoch_us(discovery_date) - epoch_us(incident_date)) / 86400000000.0) AS BIGINT) AS dias_ate_descoberta,
    CAST(floor((epoch_us(disclosure_date) - epoch_us(discovery_date)) / 86400000000.0) AS BIGINT) AS dias_ate_divulgacao,
    CAST(CASE WHEN attack_vector_primary = 'ransomware' THEN 1 ELSE 0 END AS INTEGER) AS flag_ransomware,
    CASE WHEN employee_count IS NULL THEN 'nao_informado' WHEN employee_count < 100 THEN 'micro'
         WHEN employee_count < 500 THEN 'pequena' WHEN employee_count < 5000 THEN 'media' ELSE 'grande' END AS porte_empresa,
    CAST(CASE WHEN attribution_confidence IN ('confirmed', 'probable') THEN 1 ELSE 0 END AS INTEGER) AS flag_atribuicao_conhecida
  FROM inc_first
),
inc_label_medians AS (
  SELECT median(downtime_hours) AS m_downtime, median(data_compromised_records) AS m_records FROM inc_derived
),
silver_incidents AS (
  SELECT d.* EXCLUDE (src_file, src_line),
    CAST(CASE WHEN d.downtime_hours >= l.m_downtime AND d.data_compromised_records >= l.m_records THEN 1 ELSE 0 END AS INTEGER) AS flag_alto_impacto
  FROM inc_derived d, inc_label_medians l
),
fin_prepared AS (
  SELECT
    incident_id AS incident_id,
    direct_loss_usd AS direct_loss_usd,
    lower(regexp_replace(direct_loss_method, '^\s+|\s+$', '', 'g')) AS direct_loss_method,
    coalesce(ransom_demanded_usd, 0.0) AS ransom_demanded_usd,
    coalesce(ransom_paid_usd, 0.0) AS ransom_paid_usd,
    coalesce(ransom_source, 'nao_informado') AS ransom_source,
    recovery_cost_usd AS recovery_cost_usd,
    legal_fees_usd AS legal_fees_usd,
    coalesce(regulatory_fine_usd, 0.0) AS regulatory_fine_usd,
    coalesce(insurance_payout_usd, 0.0) AS insurance_payout_usd,
    total_loss_usd AS total_loss_usd,
    lower(regexp_replace(total_loss_method, '^\s+|\s+$', '', 'g')) AS total_loss_method,
    total_loss_lower_bound AS total_loss_lower_bound,
    total_loss_upper_bound AS total_loss_upper_bound,
    inflation_adjusted_usd AS inflation_adjusted_usd,
    cpi_index_used AS cpi_index_used,
    coalesce(notes, 'nao_informado') AS notes,
    CASE WHEN regexp_full_match(regexp_replace(created_at, '^\s+|\s+$', '', 'g'), '([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN try_cast(regexp_extract(regexp_replace(created_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 1) || ' ' || coalesce(nullif(regexp_extract(regexp_replace(created_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 2), ''), '00:00') || ':' || coalesce(nullif(regexp_extract(regexp_replace(created_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3), ''), '00') || regexp_extract(regexp_replace(created_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 4) || coalesce(nullif(replace(regexp_extract(regexp_replace(created_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 5), 'Z', '+00:00'), ''), '+00:00') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS created_at,
    CASE WHEN regexp_full_match(regexp_replace(updated_at, '^\s+|\s+$', '', 'g'), '([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN try_cast(regexp_extract(regexp_replace(updated_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 1) || ' ' || coalesce(nullif(regexp_extract(regexp_replace(updated_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 2), ''), '00:00') || ':' || coalesce(nullif(regexp_extract(regexp_replace(updated_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3), ''), '00') || regexp_extract(regexp_replace(updated_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 4) || coalesce(nullif(replace(regexp_extract(regexp_replace(updated_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 5), 'Z', '+00:00'), ''), '+00:00') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS updated_at,
    row_number() OVER (PARTITION BY incident_id ORDER BY src_file, src_line) AS rn
  FROM financial_impact
),
silver_financial AS (
  SELECT * EXCLUDE (rn),
    coalesce(round_even((CASE WHEN total_loss_usd <> 0 THEN insurance_payout_usd / total_loss_usd END) * 10000, 0) / 10000, 0.0) AS proporcao_seguro,
    CAST(CASE WHEN ransom_paid_usd > 0 THEN 1 ELSE 0 END AS INTEGER) AS flag_resgate_pago
  FROM fin_prepared WHERE rn = 1
),
mkt_prepared AS (
  SELECT
    incident_id AS incident_id,
    stock_ticker AS stock_ticker,
    price_7d_before AS price_7d_before,
    price_disclosure_day AS price_disclosure_day,
    price_1d_after AS price_1d_after,
    price_7d_after AS price_7d_after,
    price_30d_after AS price_30d_after,
    volume_avg_30d_baseline AS volume_avg_30d_baseline,
    volume_disclosure_day AS volume_disclosure_day,
    sector_index AS sector_index,
    sector_return_same_period AS sector_return_same_period,
    abnormal_return_1d AS abnormal_return_1d,
    abnormal_return_7d AS abnormal_return_7d,
    abnormal_return_30d AS abnormal_return_30d,
    car_neg1_to_pos1 AS car_neg1_to_pos1,
    car_0_to_7 AS car_0_to_7,
    car_0_to_30 AS car_0_to_30,
    car_0_to_90 AS car_0_to_90,
    t_statistic_1d AS t_statistic_1d,
    p_value_1d AS p_value_1d,
    t_statistic_30d AS t_statistic_30d,
    p_value_30d AS p_value_30d,
    CASE WHEN earnings_announcement_within_7d IS NULL THEN NULL WHEN lower(regexp_replace(earnings_announcement_within_7d, '^\s+|\s+$', '', 'g')) IN ('true','t','yes','y','1') THEN true WHEN lower(regexp_replace(earnings_announcement_within_7d, '^\s+|\s+$', '', 'g')) IN ('false','f','no','n','0') THEN false ELSE error('not a boolean: ' || earnings_announcement_within_7d) END AS earnings_announcement_within_7d,
    market_cap_at_disclosure AS market_cap_at_disclosure,
    volume_ratio_disclosure AS volume_ratio_disclosure,
    pre_incident_volatility_30d AS pre_incident_volatility_30d,
    post_incident_volatility_30d AS post_incident_volatility_30d,
    coalesce(days_to_price_recovery, -1.0) AS days_to_price_recovery,
    coalesce(notes, 'nao_informado') AS notes,
    CASE WHEN regexp_full_match(regexp_replace(created_at, '^\s+|\s+$', '', 'g'), '([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN try_cast(regexp_extract(regexp_replace(created_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 1) || ' ' || coalesce(nullif(regexp_extract(regexp_replace(created_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 2), ''), '00:00') || ':' || coalesce(nullif(regexp_extract(regexp_replace(created_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3), ''), '00') || regexp_extract(regexp_replace(created_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 4) || coalesce(nullif(replace(regexp_extract(regexp_replace(created_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 5), 'Z', '+00:00'), ''), '+00:00') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS created_at,
    CASE WHEN regexp_full_match(regexp_replace(updated_at, '^\s+|\s+$', '', 'g'), '([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN try_cast(regexp_extract(regexp_replace(updated_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 1) || ' ' || coalesce(nullif(regexp_extract(regexp_replace(updated_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 2), ''), '00:00') || ':' || coalesce(nullif(regexp_extract(regexp_replace(updated_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3), ''), '00') || regexp_extract(regexp_replace(updated_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 4) || coalesce(nullif(replace(regexp_extract(regexp_replace(updated_at, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 5), 'Z', '+00:00'), ''), '+00:00') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS updated_at,
    row_number() OVER (PARTITION BY incident_id ORDER BY src_file, src_line) AS rn
  FROM market_impact
),
silver_market AS (
  SELECT * EXCLUDE (rn),
    CAST(CASE WHEN abnormal_return_1d < -0.05 THEN 1 ELSE 0 END AS INTEGER) AS flag_queda_acentuada,
    round_even((post_incident_volatility_30d - pre_incident_volatility_30d) * 10000, 0) / 10000 AS aumento_volatilidade
  FROM mkt_prepared WHERE rn = 1
),
silver_master AS (
  SELECT i.*,
    f.direct_loss_usd, f.direct_loss_method, f.ransom_demanded_usd, f.ransom_paid_usd, f.ransom_source, f.recovery_cost_usd, f.legal_fees_usd, f.regulatory_fine_usd, f.insurance_payout_usd, f.total_loss_usd, f.total_loss_method, f.total_loss_lower_bound, f.total_loss_upper_bound, f.inflation_adjusted_usd, f.cpi_index_used, f.notes AS notes_fin, f.created_at AS created_at_fin, f.updated_at AS updated_at_fin, f.proporcao_seguro, f.flag_resgate_pago,
    m.stock_ticker AS stock_ticker_mkt, m.price_7d_before, m.price_disclosure_day, m.price_1d_after, m.price_7d_after, m.price_30d_after, m.volume_avg_30d_baseline, m.volume_disclosure_day, m.sector_index, m.sector_return_same_period, m.abnormal_return_1d, m.abnormal_return_7d, m.abnormal_return_30d, m.car_neg1_to_pos1, m.car_0_to_7, m.car_0_to_30, m.car_0_to_90, m.t_statistic_1d, m.p_value_1d, m.t_statistic_30d, m.p_value_30d, m.earnings_announcement_within_7d, m.market_cap_at_disclosure, m.volume_ratio_disclosure, m.pre_incident_volatility_30d, m.post_incident_volatility_30d, m.days_to_price_recovery, m.notes AS notes_mkt, m.created_at AS created_at_mkt, m.updated_at AS updated_at_mkt, m.flag_queda_acentuada, m.aumento_volatilidade
  FROM silver_incidents i
  LEFT JOIN silver_financial f ON i.incident_id IS NOT DISTINCT FROM f.incident_id
  LEFT JOIN silver_market m ON i.incident_id IS NOT DISTINCT FROM m.incident_id
),
inc AS (SELECT * FROM incidents_master),
fin AS (SELECT * FROM financial_impact),
mkt AS (SELECT * FROM market_impact),
-- Date text that parses: trimmed, ISO shape, and a real instant.
parsed_inc AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(incident_date, E' \t\n\r\x0b\x0c'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN try_cast(trim(incident_date, E' \t\n\r\x0b\x0c') AS TIMESTAMPTZ) END AS p_incident,
    CASE WHEN regexp_full_match(trim(discovery_date, E' \t\n\r\x0b\x0c'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN try_cast(trim(discovery_date, E' \t\n\r\x0b\x0c') AS TIMESTAMPTZ) END AS p_discovery,
    CASE WHEN regexp_full_match(trim(disclosure_date, E' \t\n\r\x0b\x0c'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN try_cast(trim(disclosure_date, E' \t\n\r\x0b\x0c') AS TIMESTAMPTZ) END AS p_disclosure,
    CASE WHEN regexp_full_match(trim(created_at, E' \t\n\r\x0b\x0c'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN try_cast(trim(created_at, E' \t\n\r\x0b\x0c') AS TIMESTAMPTZ) END AS p_created,
    CASE WHEN regexp_full_match(trim(updated_at, E' \t\n\r\x0b\x0c'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN try_cast(trim(updated_at, E' \t\n\r\x0b\x0c') AS TIMESTAMPTZ) END AS p_updated
  FROM inc),
rule_rows AS (
  SELECT 'incidents_master' AS dataset, 'pk_not_null' AS rule_id, count(*) FILTER (WHERE incident_id IS NULL) AS affected_records FROM inc
  UNION ALL SELECT 'financial_impact', 'pk_not_null', count(*) FILTER (WHERE incident_id IS NULL) FROM fin
  UNION ALL SELECT 'market_impact', 'pk_not_null', count(*) FILTER (WHERE incident_id IS NULL) FROM mkt
  UNION ALL SELECT 'incidents_master', 'pk_unique', coalesce(sum(c - 1), 0) FROM (SELECT count(*) c FROM inc GROUP BY incident_id)
  UNION ALL SELECT 'financial_impact', 'pk_unique', coalesce(sum(c - 1), 0) FROM (SELECT count(*) c FROM fin GROUP BY incident_id)
  UNION ALL SELECT 'market_impact', 'pk_unique', coalesce(sum(c - 1), 0) FROM (SELECT count(*) c FROM mkt GROUP BY incident_id)
  UNION ALL SELECT 'incidents_master', 'full_row_duplicates', (SELECT count(*) FROM inc) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (src_file, src_line) FROM inc))
  UNION ALL SELECT 'financial_impact', 'full_row_duplicates', (SELECT count(*) FROM fin) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (src_file, src_line) FROM fin))
  UNION ALL SELECT 'market_impact', 'full_row_duplicates', (SELECT count(*) FROM mkt) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (src_file, src_line) FROM mkt))
  UNION ALL SELECT 'incidents_master', 'date_parse_incident_date', count(*) FILTER (WHERE incident_date IS NOT NULL AND p_incident IS NULL) FROM parsed_inc
  UNION ALL SELECT 'incidents_master', 'date_parse_discovery_date', count(*) FILTER (WHERE discovery_date IS NOT NULL AND p_discovery IS NULL) FROM parsed_inc
  UNION ALL SELECT 'incidents_master', 'date_parse_disclosure_date', count(*) FILTER (WHERE disclosure_date IS NOT NULL AND p_disclosure IS NULL) FROM parsed_inc
  UNION ALL SELECT 'incidents_master', 'date_parse_created_at', count(*) FILTER (WHERE created_at IS NOT NULL AND p_created IS NULL) FROM parsed_inc
  UNION ALL SELECT 'incidents_master', 'date_parse_updated_at', count(*) FILTER (WHERE updated_at IS NOT NULL AND p_updated IS NULL) FROM parsed_inc
  UNION ALL SELECT 'financial_impact', 'date_parse_created_at', count(*) FILTER (WHERE created_at IS NOT NULL AND NOT coalesce(regexp_full_match(trim(created_at, E' \t\n\r\x0b\x0c'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?') AND try_cast(trim(created_at, E' \t\n\r\x0b\x0c') AS TIMESTAMPTZ) IS NOT NULL, false)) FROM fin
  UNION ALL SELECT 'financial_impact', 'date_parse_updated_at', count(*) FILTER (WHERE updated_at IS NOT NULL AND NOT coalesce(regexp_full_match(trim(updated_at, E' \t\n\r\x0b\x0c'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?') AND try_cast(trim(updated_at, E' \t\n\r\x0b\x0c') AS TIMESTAMPTZ) IS NOT NULL, false)) FROM fin
  UNION ALL SELECT 'market_impact', 'date_parse_created_at', count(*) FILTER (WHERE created_at IS NOT NULL AND NOT coalesce(regexp_full_match(trim(created_at, E' \t\n\r\x0b\x0c'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?') AND try_cast(trim(created_at, E' \t\n\r\x0b\x0c') AS TIMESTAMPTZ) IS NOT NULL, false)) FROM mkt
  UNION ALL SELECT 'market_impact', 'date_parse_updated_at', count(*) FILTER (WHERE updated_at IS NOT NULL AND NOT coalesce(regexp_full_match(trim(updated_at, E' \t\n\r\x0b\x0c'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?') AND try_cast(trim(updated_at, E' \t\n\r\x0b\x0c') AS TIMESTAMPTZ) IS NOT NULL, false)) FROM mkt
  UNION ALL SELECT 'incidents_master', 'discovery_after_incident', count(*) FILTER (WHERE p_discovery < p_incident) FROM parsed_inc
  UNION ALL SELECT 'incidents_master', 'disclosure_after_discovery', count(*) FILTER (WHERE p_disclosure < p_discovery) FROM parsed_inc
  UNION ALL SELECT 'incidents_master', 'country_hq_iso2', count(*) FILTER (WHERE country_hq IS NULL OR NOT regexp_full_match(country_hq, '[A-Z]{2}')) FROM inc
  UNION ALL SELECT 'incidents_master', 'attack_vector_domain', count(*) FILTER (WHERE attack_vector_primary IS NULL OR attack_vector_primary NOT IN ('ransomware','phishing','data_breach','apt','malware','ddos','supply_chain','trojan','backdoor')) FROM inc
  UNION ALL SELECT 'incidents_master', 'attribution_confidence_domain', count(*) FILTER (WHERE attribution_confidence NOT IN ('confirmed','probable','suspected','unknown')) FROM inc
  UNION ALL SELECT 'incidents_master', 'quality_score_range', count(*) FILTER (WHERE NOT isnan(quality_score) AND (quality_score < 0 OR quality_score > 100)) FROM inc
  UNION ALL SELECT 'incidents_master', 'non_negative_numeric',
     count(*) FILTER (WHERE company_revenue_usd < 0) + count(*) FILTER (WHERE employee_count < 0)
   + count(*) FILTER (WHERE data_compromised_records < 0) + count(*) FILTER (WHERE downtime_hours < 0 AND NOT isnan(downtime_hours)) FROM inc
  UNION ALL SELECT 'financial_impact', 'non_negative_numeric',
     count(*) FILTER (WHERE direct_loss_usd < 0) + count(*) FILTER (WHERE ransom_demanded_usd < 0) + count(*) FILTER (WHERE ransom_paid_usd < 0)
   + count(*) FILTER (WHERE recovery_cost_usd < 0) + count(*) FILTER (WHERE legal_fees_usd < 0) + count(*) FILTER (WHERE regulatory_fine_usd < 0)
   + count(*) FILTER (WHERE insurance_payout_usd < 0) + count(*) FILTER (WHERE total_loss_usd < 0) + count(*) FILTER (WHERE total_loss_lower_bound < 0)
   + count(*) FILTER (WHERE total_loss_upper_bound < 0) + count(*) FILTER (WHERE inflation_adjusted_usd < 0) FROM fin
  UNION ALL SELECT 'financial_impact', 'insurance_lte_total', count(*) FILTER (WHERE insurance_payout_usd > total_loss_usd) FROM fin
  UNION ALL SELECT 'financial_impact', 'total_inside_bounds', count(*) FILTER (WHERE total_loss_usd IS NOT NULL AND total_loss_lower_bound IS NOT NULL AND total_loss_upper_bound IS NOT NULL
     AND (total_loss_usd < total_loss_lower_bound OR total_loss_usd > total_loss_upper_bound)) FROM fin
  UNION ALL SELECT 'financial_impact', 'fk_incident_exists', count(*) FROM fin f WHERE NOT EXISTS (SELECT 1 FROM inc i WHERE i.incident_id IS NOT DISTINCT FROM f.incident_id)
  UNION ALL SELECT 'market_impact', 'non_negative_prices',
     count(*) FILTER (WHERE price_7d_before < 0) + count(*) FILTER (WHERE price_disclosure_day < 0) + count(*) FILTER (WHERE price_1d_after < 0)
   + count(*) FILTER (WHERE price_7d_after < 0) + count(*) FILTER (WHERE price_30d_after < 0) + count(*) FILTER (WHERE market_cap_at_disclosure < 0)
   + count(*) FILTER (WHERE pre_incident_volatility_30d < 0) + count(*) FILTER (WHERE post_incident_volatility_30d < 0) FROM mkt
  UNION ALL SELECT 'market_impact', 'p_values_between_0_1',
     count(*) FILTER (WHERE p_value_1d < 0 OR p_value_1d > 1) + count(*) FILTER (WHERE p_value_30d < 0 OR p_value_30d > 1) FROM mkt
  UNION ALL SELECT 'market_impact', 'volume_ratio_non_negative', count(*) FILTER (WHERE volume_ratio_disclosure < 0) FROM mkt
  UNION ALL SELECT 'market_impact', 'fk_incident_exists', count(*) FROM mkt m WHERE NOT EXISTS (SELECT 1 FROM inc i WHERE i.incident_id IS NOT DISTINCT FROM m.incident_id)
  UNION ALL SELECT 'incidents_master', 'high_missing_columns', CASE WHEN count(*) FILTER (WHERE incident_id IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE company_name IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE company_revenue_usd IS NULL OR isnan(company_revenue_usd)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE country_hq IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE industry_primary IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE industry_secondary IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE employee_count IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE is_public_company IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE stock_ticker IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE incident_date IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE incident_date_estimated IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE discovery_date IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE disclosure_date IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE attack_vector_primary IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE attack_vector_secondary IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE attack_chain IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE attributed_group IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE attribution_confidence IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE data_compromised_records IS NULL OR isnan(data_compromised_records)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE data_type IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE systems_affected IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE downtime_hours IS NULL OR isnan(downtime_hours)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE data_source_primary IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE data_source_secondary IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE data_source_type IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE confidence_tier IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE quality_score IS NULL OR isnan(quality_score)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE quality_grade IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE review_flag IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE notes IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE created_at IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE updated_at IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END FROM incidents_master
  UNION ALL SELECT 'financial_impact', 'high_missing_columns', CASE WHEN count(*) FILTER (WHERE incident_id IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE direct_loss_usd IS NULL OR isnan(direct_loss_usd)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE direct_loss_method IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE ransom_demanded_usd IS NULL OR isnan(ransom_demanded_usd)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE ransom_paid_usd IS NULL OR isnan(ransom_paid_usd)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE ransom_source IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE recovery_cost_usd IS NULL OR isnan(recovery_cost_usd)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE legal_fees_usd IS NULL OR isnan(legal_fees_usd)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE regulatory_fine_usd IS NULL OR isnan(regulatory_fine_usd)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE insurance_payout_usd IS NULL OR isnan(insurance_payout_usd)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE total_loss_usd IS NULL OR isnan(total_loss_usd)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE total_loss_method IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE total_loss_lower_bound IS NULL OR isnan(total_loss_lower_bound)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE total_loss_upper_bound IS NULL OR isnan(total_loss_upper_bound)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE inflation_adjusted_usd IS NULL OR isnan(inflation_adjusted_usd)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE cpi_index_used IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE notes IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE created_at IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE updated_at IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END FROM financial_impact
  UNION ALL SELECT 'market_impact', 'high_missing_columns', CASE WHEN count(*) FILTER (WHERE incident_id IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE stock_ticker IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE price_7d_before IS NULL OR isnan(price_7d_before)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE price_disclosure_day IS NULL OR isnan(price_disclosure_day)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE price_1d_after IS NULL OR isnan(price_1d_after)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE price_7d_after IS NULL OR isnan(price_7d_after)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE price_30d_after IS NULL OR isnan(price_30d_after)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE volume_avg_30d_baseline IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE volume_disclosure_day IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE sector_index IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE sector_return_same_period IS NULL OR isnan(sector_return_same_period)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE abnormal_return_1d IS NULL OR isnan(abnormal_return_1d)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE abnormal_return_7d IS NULL OR isnan(abnormal_return_7d)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE abnormal_return_30d IS NULL OR isnan(abnormal_return_30d)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE car_neg1_to_pos1 IS NULL OR isnan(car_neg1_to_pos1)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE car_0_to_7 IS NULL OR isnan(car_0_to_7)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE car_0_to_30 IS NULL OR isnan(car_0_to_30)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE car_0_to_90 IS NULL OR isnan(car_0_to_90)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE t_statistic_1d IS NULL OR isnan(t_statistic_1d)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE p_value_1d IS NULL OR isnan(p_value_1d)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE t_statistic_30d IS NULL OR isnan(t_statistic_30d)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE p_value_30d IS NULL OR isnan(p_value_30d)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE earnings_announcement_within_7d IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE market_cap_at_disclosure IS NULL OR isnan(market_cap_at_disclosure)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE volume_ratio_disclosure IS NULL OR isnan(volume_ratio_disclosure)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE pre_incident_volatility_30d IS NULL OR isnan(pre_incident_volatility_30d)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE post_incident_volatility_30d IS NULL OR isnan(post_incident_volatility_30d)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE days_to_price_recovery IS NULL OR isnan(days_to_price_recovery)) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE notes IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE created_at IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE updated_at IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END FROM market_impact
),
rule_counts AS (
  SELECT dataset, rule_id,
    CASE WHEN rule_id IN ('full_row_duplicates', 'high_missing_columns', 'attribution_confidence_domain') THEN 'warning' ELSE 'critical' END AS severity,
    CAST(affected_records AS BIGINT) AS affected_records
  FROM rule_rows
),
silver_master_ml AS (
  SELECT incident_id, company_name, company_revenue_usd, country_hq, industry_primary, industry_secondary, employee_count, is_public_company, stock_ticker, incident_date, incident_date_estimated, attack_vector_primary, attack_vector_secondary, attack_chain, attributed_group, attribution_confidence, data_type, systems_affected, data_source_primary, data_source_secondary, data_source_type, confidence_tier, notes, ano_incidente, mes_incidente, trimestre_incidente, flag_ransomware, porte_empresa, flag_atribuicao_conhecida, flag_alto_impacto, direct_loss_method, ransom_source, cpi_index_used, price_7d_before, volume_avg_30d_baseline, sector_index, earnings_announcement_within_7d, pre_incident_volatility_30d FROM silver_master
),
split_counts AS (
  SELECT flag_alto_impacto AS y, count(*) AS n FROM silver_master_ml GROUP BY 1
),
split_total AS (
  SELECT sum(n) AS n_all, (sum(n) + 4) // 5 AS t FROM split_counts
),
split_floor AS (
  SELECT c.y, (s.t * c.n) // s.n_all AS fl, (s.t * c.n) % s.n_all AS rem, s.t FROM split_counts c, split_total s
),
split_quota AS (
  SELECT y, fl + CASE WHEN row_number() OVER (ORDER BY rem DESC, y) <= t - sum(fl) OVER () THEN 1 ELSE 0 END AS q FROM split_floor
),
ml_split AS (
  SELECT m.*, CASE WHEN row_number() OVER (PARTITION BY m.flag_alto_impacto
      ORDER BY md5('42:' || coalesce(m.incident_id, '')), m.incident_id NULLS FIRST) <= q.q THEN 'test' ELSE 'train' END AS split
  FROM silver_master_ml m JOIN split_quota q ON m.flag_alto_impacto = q.y
)
-- query: build_silver_layer
SELECT * FROM silver_incidents
-- query: silver_financial_clean
SELECT * FROM silver_financial
-- query: silver_market_clean
SELECT * FROM silver_market
-- query: silver_master_join
SELECT * FROM silver_master
-- query: incident_derived_columns
SELECT incident_id, ano_incidente, mes_incidente, trimestre_incidente, dias_ate_descoberta, dias_ate_divulgacao, flag_ransomware, flag_atribuicao_conhecida, porte_empresa FROM silver_incidents
-- query: high_impact_label
SELECT incident_id, flag_alto_impacto FROM silver_incidents
-- query: incident_weekday
SELECT incident_id, strftime(incident_date, '%A') AS dia_semana FROM silver_incidents
-- query: sector_attack_ranking
SELECT industry_primary, attack_vector_primary, incidentes, perda_mediana_usd, downtime_mediano_horas,
  CAST(dense_rank() OVER (PARTITION BY industry_primary ORDER BY perda_mediana_usd DESC NULLS LAST) AS INTEGER) AS rank_perda_no_setor
FROM (
  SELECT i.industry_primary, i.attack_vector_primary, CAST(count(i.incident_id) AS BIGINT) AS incidentes,
    median(f.direct_loss_usd) AS perda_mediana_usd, median(i.downtime_hours) AS downtime_mediano_horas
  FROM silver_incidents i LEFT JOIN silver_financial f ON i.incident_id = f.incident_id
  GROUP BY ALL
)
-- query: category_value_counts
SELECT column_name, value, n, round_even(n * 1000.0 / sum(n) OVER (PARTITION BY column_name), 0) / 1000 AS share FROM (
SELECT 'attack_vector_primary' AS column_name, CAST(attack_vector_primary AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n FROM silver_incidents GROUP BY attack_vector_primary
  UNION ALL SELECT 'attribution_confidence' AS column_name, CAST(attribution_confidence AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n FROM silver_incidents GROUP BY attribution_confidence
  UNION ALL SELECT 'porte_empresa' AS column_name, CAST(porte_empresa AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n FROM silver_incidents GROUP BY porte_empresa
  UNION ALL SELECT 'data_source_type' AS column_name, CAST(data_source_type AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n FROM silver_incidents GROUP BY data_source_type
  UNION ALL SELECT 'flag_alto_impacto' AS column_name, CAST(flag_alto_impacto AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n FROM silver_incidents GROUP BY flag_alto_impacto
)
-- query: top_countries
SELECT country_hq, incidents, CAST(row_number() OVER (ORDER BY incidents DESC, country_hq) AS INTEGER) AS position
FROM (SELECT country_hq, CAST(count(*) AS BIGINT) AS incidents FROM silver_incidents WHERE country_hq IS NOT NULL GROUP BY 1)
ORDER BY incidents DESC, country_hq LIMIT 10
-- query: median_downtime_by_vector
SELECT attack_vector_primary, CAST(count(*) AS BIGINT) AS incidents, median(CASE WHEN isnan(downtime_hours) THEN NULL ELSE downtime_hours END) AS mediana_downtime
FROM silver_incidents WHERE attack_vector_primary IS NOT NULL GROUP BY 1
-- query: median_detection_days_by_size
SELECT CAST(b.position AS INTEGER) AS position, b.porte_empresa, CAST(coalesce(s.incidents, 0) AS BIGINT) AS incidents, s.mediana_dias
FROM (VALUES (1, 'micro'), (2, 'pequena'), (3, 'media'), (4, 'grande')) b(position, porte_empresa)
LEFT JOIN (SELECT porte_empresa, count(*) AS incidents, median(dias_ate_descoberta) AS mediana_dias FROM silver_incidents
           WHERE dias_ate_descoberta IS NOT NULL GROUP BY 1) s USING (porte_empresa)
-- query: incidents_by_year_vector
WITH c AS (SELECT ano_incidente, attack_vector_primary FROM silver_incidents WHERE ano_incidente IS NOT NULL AND attack_vector_primary IS NOT NULL)
SELECT y.ano_incidente, v.attack_vector_primary, CAST(count(c.ano_incidente) AS BIGINT) AS incidents
FROM (SELECT DISTINCT ano_incidente FROM c) y CROSS JOIN (SELECT DISTINCT attack_vector_primary FROM c) v
LEFT JOIN c ON c.ano_incidente = y.ano_incidente AND c.attack_vector_primary = v.attack_vector_primary
GROUP BY ALL
-- query: median_loss_by_vector
SELECT attack_vector_primary, incidents, mediana_perda,
  CAST(row_number() OVER (ORDER BY mediana_perda DESC NULLS LAST, attack_vector_primary) AS INTEGER) AS position
FROM (SELECT attack_vector_primary, CAST(count(*) AS BIGINT) AS incidents, median(direct_loss_usd) AS mediana_perda
      FROM silver_master WHERE direct_loss_usd IS NOT NULL AND attack_vector_primary IS NOT NULL GROUP BY 1)
-- query: loss_box_stats_by_vector
WITH r AS (SELECT attack_vector_primary AS v, direct_loss_usd AS x FROM silver_master WHERE direct_loss_usd IS NOT NULL AND attack_vector_primary IS NOT NULL),
q AS (SELECT v, CAST(count(*) AS BIGINT) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM r GROUP BY v),
w AS (SELECT q.*, q3 - q1 AS iqr,
        (SELECT min(x) FROM r WHERE r.v = q.v AND x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
        (SELECT max(x) FROM r WHERE r.v = q.v AND x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high FROM q)
SELECT v AS attack_vector_primary, n, q1, median, q3, iqr, whisker_low, whisker_high,
  (SELECT CAST(count(*) AS BIGINT) FROM r WHERE r.v = w.v AND x < w.whisker_low) AS outliers_low,
  (SELECT CAST(count(*) AS BIGINT) FROM r WHERE r.v = w.v AND x > w.whisker_high) AS outliers_high
FROM w
-- query: ransomware_vs_other_loss
SELECT CAST(count(*) FILTER (WHERE flag_ransomware = 1) AS BIGINT) AS n_ransomware,
  CAST(count(*) FILTER (WHERE flag_ransomware = 0) AS BIGINT) AS n_outros,
  median(direct_loss_usd) FILTER (WHERE flag_ransomware = 1) AS mediana_ransomware,
  median(direct_loss_usd) FILTER (WHERE flag_ransomware = 0) AS mediana_outros,
  CASE WHEN median(direct_loss_usd) FILTER (WHERE flag_ransomware = 0) <> 0 THEN
    (median(direct_loss_usd) FILTER (WHERE flag_ransomware = 1) - median(direct_loss_usd) FILTER (WHERE flag_ransomware = 0))
    / median(direct_loss_usd) FILTER (WHERE flag_ransomware = 0) * 100 END AS diferenca_pct
FROM silver_master WHERE direct_loss_usd IS NOT NULL
-- query: long_downtime_incidents
SELECT incident_id, attack_vector_primary, dias_ate_descoberta, downtime_hours FROM silver_master
WHERE dias_ate_descoberta IS NOT NULL AND downtime_hours IS NOT NULL AND NOT isnan(downtime_hours) AND downtime_hours > 400
-- query: sector_names
SELECT m.incident_id, m.industry_primary, coalesce(n.sector_name, m.industry_primary) AS setor
FROM silver_master m LEFT JOIN naics_sectors n ON m.industry_primary = n.naics_code
-- query: sector_impact_shares
WITH s AS (SELECT coalesce(n.sector_name, m.industry_primary) AS setor, m.flag_alto_impacto AS y
           FROM silver_master m LEFT JOIN naics_sectors n ON m.industry_primary = n.naics_code),
c AS (SELECT setor, CAST(count(*) FILTER (WHERE y = 0) AS BIGINT) AS baixo_impacto, CAST(count(*) FILTER (WHERE y = 1) AS BIGINT) AS alto_impacto,
             count(*) AS rows_ FROM s WHERE setor IS NOT NULL GROUP BY 1 ORDER BY rows_ DESC, setor LIMIT 10)
SELECT setor, baixo_impacto, alto_impacto, baixo_impacto + alto_impacto AS total,
  round_even(baixo_impacto * 100.0 / (baixo_impacto + alto_impacto), 0) / 100 AS share_baixo,
  round_even(alto_impacto * 100.0 / (baixo_impacto + alto_impacto), 0) / 100 AS share_alto,
  CAST(row_number() OVER (ORDER BY baixo_impacto + alto_impacto DESC, setor) AS INTEGER) AS position
FROM c
-- query: sector_vector_impact_profile
WITH s AS (SELECT coalesce(n.sector_name, m.industry_primary) AS setor, m.attack_vector_primary, m.flag_alto_impacto AS y, m.direct_loss_usd AS x
           FROM silver_master m LEFT JOIN naics_sectors n ON m.industry_primary = n.naics_code)
SELECT setor, attack_vector_primary, CAST(count(*) AS BIGINT) AS incidents,
  round_even(count(*) FILTER (WHERE y = 1) * 10000.0 / count(*), 0) / 10000 AS alto_impacto_share,
  CAST(count(x) AS BIGINT) AS loss_n, quantile_cont(x, 0.25) AS loss_q1, quantile_cont(x, 0.5) AS loss_median, quantile_cont(x, 0.75) AS loss_q3
FROM s GROUP BY ALL
-- query: correlation_matrix
SELECT 'data_compromised_records' AS x, 'downtime_hours' AS y, CAST(regr_count(CAST(data_compromised_records AS DOUBLE), CAST(downtime_hours AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(data_compromised_records AS DOUBLE), CAST(downtime_hours AS DOUBLE)) >= 2 AND regr_sxx(CAST(data_compromised_records AS DOUBLE), CAST(downtime_hours AS DOUBLE)) > 0 AND regr_syy(CAST(data_compromised_records AS DOUBLE), CAST(downtime_hours AS DOUBLE)) > 0 THEN corr(CAST(data_compromised_records AS DOUBLE), CAST(downtime_hours AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'direct_loss_usd' AS x, 'downtime_hours' AS y, CAST(regr_count(CAST(direct_loss_usd AS DOUBLE), CAST(downtime_hours AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(direct_loss_usd AS DOUBLE), CAST(downtime_hours AS DOUBLE)) >= 2 AND regr_sxx(CAST(direct_loss_usd AS DOUBLE), CAST(downtime_hours AS DOUBLE)) > 0 AND regr_syy(CAST(direct_loss_usd AS DOUBLE), CAST(downtime_hours AS DOUBLE)) > 0 THEN corr(CAST(direct_loss_usd AS DOUBLE), CAST(downtime_hours AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'direct_loss_usd' AS x, 'data_compromised_records' AS y, CAST(regr_count(CAST(direct_loss_usd AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(direct_loss_usd AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) >= 2 AND regr_sxx(CAST(direct_loss_usd AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) > 0 AND regr_syy(CAST(direct_loss_usd AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) > 0 THEN corr(CAST(direct_loss_usd AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'company_revenue_usd' AS x, 'downtime_hours' AS y, CAST(regr_count(CAST(company_revenue_usd AS DOUBLE), CAST(downtime_hours AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(company_revenue_usd AS DOUBLE), CAST(downtime_hours AS DOUBLE)) >= 2 AND regr_sxx(CAST(company_revenue_usd AS DOUBLE), CAST(downtime_hours AS DOUBLE)) > 0 AND regr_syy(CAST(company_revenue_usd AS DOUBLE), CAST(downtime_hours AS DOUBLE)) > 0 THEN corr(CAST(company_revenue_usd AS DOUBLE), CAST(downtime_hours AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'company_revenue_usd' AS x, 'data_compromised_records' AS y, CAST(regr_count(CAST(company_revenue_usd AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(company_revenue_usd AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) >= 2 AND regr_sxx(CAST(company_revenue_usd AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) > 0 AND regr_syy(CAST(company_revenue_usd AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) > 0 THEN corr(CAST(company_revenue_usd AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'company_revenue_usd' AS x, 'direct_loss_usd' AS y, CAST(regr_count(CAST(company_revenue_usd AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(company_revenue_usd AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) >= 2 AND regr_sxx(CAST(company_revenue_usd AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) > 0 AND regr_syy(CAST(company_revenue_usd AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) > 0 THEN corr(CAST(company_revenue_usd AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'employee_count' AS x, 'downtime_hours' AS y, CAST(regr_count(CAST(employee_count AS DOUBLE), CAST(downtime_hours AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(employee_count AS DOUBLE), CAST(downtime_hours AS DOUBLE)) >= 2 AND regr_sxx(CAST(employee_count AS DOUBLE), CAST(downtime_hours AS DOUBLE)) > 0 AND regr_syy(CAST(employee_count AS DOUBLE), CAST(downtime_hours AS DOUBLE)) > 0 THEN corr(CAST(employee_count AS DOUBLE), CAST(downtime_hours AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'employee_count' AS x, 'data_compromised_records' AS y, CAST(regr_count(CAST(employee_count AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(employee_count AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) >= 2 AND regr_sxx(CAST(employee_count AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) > 0 AND regr_syy(CAST(employee_count AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) > 0 THEN corr(CAST(employee_count AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'employee_count' AS x, 'direct_loss_usd' AS y, CAST(regr_count(CAST(employee_count AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(employee_count AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) >= 2 AND regr_sxx(CAST(employee_count AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) > 0 AND regr_syy(CAST(employee_count AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) > 0 THEN corr(CAST(employee_count AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'employee_count' AS x, 'company_revenue_usd' AS y, CAST(regr_count(CAST(employee_count AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(employee_count AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) >= 2 AND regr_sxx(CAST(employee_count AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) > 0 AND regr_syy(CAST(employee_count AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) > 0 THEN corr(CAST(employee_count AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'dias_ate_descoberta' AS x, 'downtime_hours' AS y, CAST(regr_count(CAST(dias_ate_descoberta AS DOUBLE), CAST(downtime_hours AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(dias_ate_descoberta AS DOUBLE), CAST(downtime_hours AS DOUBLE)) >= 2 AND regr_sxx(CAST(dias_ate_descoberta AS DOUBLE), CAST(downtime_hours AS DOUBLE)) > 0 AND regr_syy(CAST(dias_ate_descoberta AS DOUBLE), CAST(downtime_hours AS DOUBLE)) > 0 THEN corr(CAST(dias_ate_descoberta AS DOUBLE), CAST(downtime_hours AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'dias_ate_descoberta' AS x, 'data_compromised_records' AS y, CAST(regr_count(CAST(dias_ate_descoberta AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(dias_ate_descoberta AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) >= 2 AND regr_sxx(CAST(dias_ate_descoberta AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) > 0 AND regr_syy(CAST(dias_ate_descoberta AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) > 0 THEN corr(CAST(dias_ate_descoberta AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'dias_ate_descoberta' AS x, 'direct_loss_usd' AS y, CAST(regr_count(CAST(dias_ate_descoberta AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(dias_ate_descoberta AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) >= 2 AND regr_sxx(CAST(dias_ate_descoberta AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) > 0 AND regr_syy(CAST(dias_ate_descoberta AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) > 0 THEN corr(CAST(dias_ate_descoberta AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'dias_ate_descoberta' AS x, 'company_revenue_usd' AS y, CAST(regr_count(CAST(dias_ate_descoberta AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(dias_ate_descoberta AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) >= 2 AND regr_sxx(CAST(dias_ate_descoberta AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) > 0 AND regr_syy(CAST(dias_ate_descoberta AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) > 0 THEN corr(CAST(dias_ate_descoberta AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'dias_ate_descoberta' AS x, 'employee_count' AS y, CAST(regr_count(CAST(dias_ate_descoberta AS DOUBLE), CAST(employee_count AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(dias_ate_descoberta AS DOUBLE), CAST(employee_count AS DOUBLE)) >= 2 AND regr_sxx(CAST(dias_ate_descoberta AS DOUBLE), CAST(employee_count AS DOUBLE)) > 0 AND regr_syy(CAST(dias_ate_descoberta AS DOUBLE), CAST(employee_count AS DOUBLE)) > 0 THEN corr(CAST(dias_ate_descoberta AS DOUBLE), CAST(employee_count AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'dias_ate_divulgacao' AS x, 'downtime_hours' AS y, CAST(regr_count(CAST(dias_ate_divulgacao AS DOUBLE), CAST(downtime_hours AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(dias_ate_divulgacao AS DOUBLE), CAST(downtime_hours AS DOUBLE)) >= 2 AND regr_sxx(CAST(dias_ate_divulgacao AS DOUBLE), CAST(downtime_hours AS DOUBLE)) > 0 AND regr_syy(CAST(dias_ate_divulgacao AS DOUBLE), CAST(downtime_hours AS DOUBLE)) > 0 THEN corr(CAST(dias_ate_divulgacao AS DOUBLE), CAST(downtime_hours AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'dias_ate_divulgacao' AS x, 'data_compromised_records' AS y, CAST(regr_count(CAST(dias_ate_divulgacao AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(dias_ate_divulgacao AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) >= 2 AND regr_sxx(CAST(dias_ate_divulgacao AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) > 0 AND regr_syy(CAST(dias_ate_divulgacao AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) > 0 THEN corr(CAST(dias_ate_divulgacao AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'dias_ate_divulgacao' AS x, 'direct_loss_usd' AS y, CAST(regr_count(CAST(dias_ate_divulgacao AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(dias_ate_divulgacao AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) >= 2 AND regr_sxx(CAST(dias_ate_divulgacao AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) > 0 AND regr_syy(CAST(dias_ate_divulgacao AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) > 0 THEN corr(CAST(dias_ate_divulgacao AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'dias_ate_divulgacao' AS x, 'company_revenue_usd' AS y, CAST(regr_count(CAST(dias_ate_divulgacao AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(dias_ate_divulgacao AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) >= 2 AND regr_sxx(CAST(dias_ate_divulgacao AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) > 0 AND regr_syy(CAST(dias_ate_divulgacao AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) > 0 THEN corr(CAST(dias_ate_divulgacao AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'dias_ate_divulgacao' AS x, 'employee_count' AS y, CAST(regr_count(CAST(dias_ate_divulgacao AS DOUBLE), CAST(employee_count AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(dias_ate_divulgacao AS DOUBLE), CAST(employee_count AS DOUBLE)) >= 2 AND regr_sxx(CAST(dias_ate_divulgacao AS DOUBLE), CAST(employee_count AS DOUBLE)) > 0 AND regr_syy(CAST(dias_ate_divulgacao AS DOUBLE), CAST(employee_count AS DOUBLE)) > 0 THEN corr(CAST(dias_ate_divulgacao AS DOUBLE), CAST(employee_count AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'dias_ate_divulgacao' AS x, 'dias_ate_descoberta' AS y, CAST(regr_count(CAST(dias_ate_divulgacao AS DOUBLE), CAST(dias_ate_descoberta AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(dias_ate_divulgacao AS DOUBLE), CAST(dias_ate_descoberta AS DOUBLE)) >= 2 AND regr_sxx(CAST(dias_ate_divulgacao AS DOUBLE), CAST(dias_ate_descoberta AS DOUBLE)) > 0 AND regr_syy(CAST(dias_ate_divulgacao AS DOUBLE), CAST(dias_ate_descoberta AS DOUBLE)) > 0 THEN corr(CAST(dias_ate_divulgacao AS DOUBLE), CAST(dias_ate_descoberta AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'recovery_cost_usd' AS x, 'downtime_hours' AS y, CAST(regr_count(CAST(recovery_cost_usd AS DOUBLE), CAST(downtime_hours AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(recovery_cost_usd AS DOUBLE), CAST(downtime_hours AS DOUBLE)) >= 2 AND regr_sxx(CAST(recovery_cost_usd AS DOUBLE), CAST(downtime_hours AS DOUBLE)) > 0 AND regr_syy(CAST(recovery_cost_usd AS DOUBLE), CAST(downtime_hours AS DOUBLE)) > 0 THEN corr(CAST(recovery_cost_usd AS DOUBLE), CAST(downtime_hours AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'recovery_cost_usd' AS x, 'data_compromised_records' AS y, CAST(regr_count(CAST(recovery_cost_usd AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(recovery_cost_usd AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) >= 2 AND regr_sxx(CAST(recovery_cost_usd AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) > 0 AND regr_syy(CAST(recovery_cost_usd AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) > 0 THEN corr(CAST(recovery_cost_usd AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'recovery_cost_usd' AS x, 'direct_loss_usd' AS y, CAST(regr_count(CAST(recovery_cost_usd AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(recovery_cost_usd AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) >= 2 AND regr_sxx(CAST(recovery_cost_usd AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) > 0 AND regr_syy(CAST(recovery_cost_usd AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) > 0 THEN corr(CAST(recovery_cost_usd AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'recovery_cost_usd' AS x, 'company_revenue_usd' AS y, CAST(regr_count(CAST(recovery_cost_usd AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(recovery_cost_usd AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) >= 2 AND regr_sxx(CAST(recovery_cost_usd AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) > 0 AND regr_syy(CAST(recovery_cost_usd AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) > 0 THEN corr(CAST(recovery_cost_usd AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'recovery_cost_usd' AS x, 'employee_count' AS y, CAST(regr_count(CAST(recovery_cost_usd AS DOUBLE), CAST(employee_count AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(recovery_cost_usd AS DOUBLE), CAST(employee_count AS DOUBLE)) >= 2 AND regr_sxx(CAST(recovery_cost_usd AS DOUBLE), CAST(employee_count AS DOUBLE)) > 0 AND regr_syy(CAST(recovery_cost_usd AS DOUBLE), CAST(employee_count AS DOUBLE)) > 0 THEN corr(CAST(recovery_cost_usd AS DOUBLE), CAST(employee_count AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'recovery_cost_usd' AS x, 'dias_ate_descoberta' AS y, CAST(regr_count(CAST(recovery_cost_usd AS DOUBLE), CAST(dias_ate_descoberta AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(recovery_cost_usd AS DOUBLE), CAST(dias_ate_descoberta AS DOUBLE)) >= 2 AND regr_sxx(CAST(recovery_cost_usd AS DOUBLE), CAST(dias_ate_descoberta AS DOUBLE)) > 0 AND regr_syy(CAST(recovery_cost_usd AS DOUBLE), CAST(dias_ate_descoberta AS DOUBLE)) > 0 THEN corr(CAST(recovery_cost_usd AS DOUBLE), CAST(dias_ate_descoberta AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'recovery_cost_usd' AS x, 'dias_ate_divulgacao' AS y, CAST(regr_count(CAST(recovery_cost_usd AS DOUBLE), CAST(dias_ate_divulgacao AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(recovery_cost_usd AS DOUBLE), CAST(dias_ate_divulgacao AS DOUBLE)) >= 2 AND regr_sxx(CAST(recovery_cost_usd AS DOUBLE), CAST(dias_ate_divulgacao AS DOUBLE)) > 0 AND regr_syy(CAST(recovery_cost_usd AS DOUBLE), CAST(dias_ate_divulgacao AS DOUBLE)) > 0 THEN corr(CAST(recovery_cost_usd AS DOUBLE), CAST(dias_ate_divulgacao AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'regulatory_fine_usd' AS x, 'downtime_hours' AS y, CAST(regr_count(CAST(regulatory_fine_usd AS DOUBLE), CAST(downtime_hours AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(regulatory_fine_usd AS DOUBLE), CAST(downtime_hours AS DOUBLE)) >= 2 AND regr_sxx(CAST(regulatory_fine_usd AS DOUBLE), CAST(downtime_hours AS DOUBLE)) > 0 AND regr_syy(CAST(regulatory_fine_usd AS DOUBLE), CAST(downtime_hours AS DOUBLE)) > 0 THEN corr(CAST(regulatory_fine_usd AS DOUBLE), CAST(downtime_hours AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'regulatory_fine_usd' AS x, 'data_compromised_records' AS y, CAST(regr_count(CAST(regulatory_fine_usd AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(regulatory_fine_usd AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) >= 2 AND regr_sxx(CAST(regulatory_fine_usd AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) > 0 AND regr_syy(CAST(regulatory_fine_usd AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) > 0 THEN corr(CAST(regulatory_fine_usd AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'regulatory_fine_usd' AS x, 'direct_loss_usd' AS y, CAST(regr_count(CAST(regulatory_fine_usd AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(regulatory_fine_usd AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) >= 2 AND regr_sxx(CAST(regulatory_fine_usd AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) > 0 AND regr_syy(CAST(regulatory_fine_usd AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) > 0 THEN corr(CAST(regulatory_fine_usd AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'regulatory_fine_usd' AS x, 'company_revenue_usd' AS y, CAST(regr_count(CAST(regulatory_fine_usd AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(regulatory_fine_usd AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) >= 2 AND regr_sxx(CAST(regulatory_fine_usd AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) > 0 AND regr_syy(CAST(regulatory_fine_usd AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) > 0 THEN corr(CAST(regulatory_fine_usd AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'regulatory_fine_usd' AS x, 'employee_count' AS y, CAST(regr_count(CAST(regulatory_fine_usd AS DOUBLE), CAST(employee_count AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(regulatory_fine_usd AS DOUBLE), CAST(employee_count AS DOUBLE)) >= 2 AND regr_sxx(CAST(regulatory_fine_usd AS DOUBLE), CAST(employee_count AS DOUBLE)) > 0 AND regr_syy(CAST(regulatory_fine_usd AS DOUBLE), CAST(employee_count AS DOUBLE)) > 0 THEN corr(CAST(regulatory_fine_usd AS DOUBLE), CAST(employee_count AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'regulatory_fine_usd' AS x, 'dias_ate_descoberta' AS y, CAST(regr_count(CAST(regulatory_fine_usd AS DOUBLE), CAST(dias_ate_descoberta AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(regulatory_fine_usd AS DOUBLE), CAST(dias_ate_descoberta AS DOUBLE)) >= 2 AND regr_sxx(CAST(regulatory_fine_usd AS DOUBLE), CAST(dias_ate_descoberta AS DOUBLE)) > 0 AND regr_syy(CAST(regulatory_fine_usd AS DOUBLE), CAST(dias_ate_descoberta AS DOUBLE)) > 0 THEN corr(CAST(regulatory_fine_usd AS DOUBLE), CAST(dias_ate_descoberta AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'regulatory_fine_usd' AS x, 'dias_ate_divulgacao' AS y, CAST(regr_count(CAST(regulatory_fine_usd AS DOUBLE), CAST(dias_ate_divulgacao AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(regulatory_fine_usd AS DOUBLE), CAST(dias_ate_divulgacao AS DOUBLE)) >= 2 AND regr_sxx(CAST(regulatory_fine_usd AS DOUBLE), CAST(dias_ate_divulgacao AS DOUBLE)) > 0 AND regr_syy(CAST(regulatory_fine_usd AS DOUBLE), CAST(dias_ate_divulgacao AS DOUBLE)) > 0 THEN corr(CAST(regulatory_fine_usd AS DOUBLE), CAST(dias_ate_divulgacao AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'regulatory_fine_usd' AS x, 'recovery_cost_usd' AS y, CAST(regr_count(CAST(regulatory_fine_usd AS DOUBLE), CAST(recovery_cost_usd AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(regulatory_fine_usd AS DOUBLE), CAST(recovery_cost_usd AS DOUBLE)) >= 2 AND regr_sxx(CAST(regulatory_fine_usd AS DOUBLE), CAST(recovery_cost_usd AS DOUBLE)) > 0 AND regr_syy(CAST(regulatory_fine_usd AS DOUBLE), CAST(recovery_cost_usd AS DOUBLE)) > 0 THEN corr(CAST(regulatory_fine_usd AS DOUBLE), CAST(recovery_cost_usd AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'flag_alto_impacto' AS x, 'downtime_hours' AS y, CAST(regr_count(CAST(flag_alto_impacto AS DOUBLE), CAST(downtime_hours AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(flag_alto_impacto AS DOUBLE), CAST(downtime_hours AS DOUBLE)) >= 2 AND regr_sxx(CAST(flag_alto_impacto AS DOUBLE), CAST(downtime_hours AS DOUBLE)) > 0 AND regr_syy(CAST(flag_alto_impacto AS DOUBLE), CAST(downtime_hours AS DOUBLE)) > 0 THEN corr(CAST(flag_alto_impacto AS DOUBLE), CAST(downtime_hours AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'flag_alto_impacto' AS x, 'data_compromised_records' AS y, CAST(regr_count(CAST(flag_alto_impacto AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(flag_alto_impacto AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) >= 2 AND regr_sxx(CAST(flag_alto_impacto AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) > 0 AND regr_syy(CAST(flag_alto_impacto AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) > 0 THEN corr(CAST(flag_alto_impacto AS DOUBLE), CAST(data_compromised_records AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'flag_alto_impacto' AS x, 'direct_loss_usd' AS y, CAST(regr_count(CAST(flag_alto_impacto AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(flag_alto_impacto AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) >= 2 AND regr_sxx(CAST(flag_alto_impacto AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) > 0 AND regr_syy(CAST(flag_alto_impacto AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) > 0 THEN corr(CAST(flag_alto_impacto AS DOUBLE), CAST(direct_loss_usd AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'flag_alto_impacto' AS x, 'company_revenue_usd' AS y, CAST(regr_count(CAST(flag_alto_impacto AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(flag_alto_impacto AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) >= 2 AND regr_sxx(CAST(flag_alto_impacto AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) > 0 AND regr_syy(CAST(flag_alto_impacto AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) > 0 THEN corr(CAST(flag_alto_impacto AS DOUBLE), CAST(company_revenue_usd AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'flag_alto_impacto' AS x, 'employee_count' AS y, CAST(regr_count(CAST(flag_alto_impacto AS DOUBLE), CAST(employee_count AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(flag_alto_impacto AS DOUBLE), CAST(employee_count AS DOUBLE)) >= 2 AND regr_sxx(CAST(flag_alto_impacto AS DOUBLE), CAST(employee_count AS DOUBLE)) > 0 AND regr_syy(CAST(flag_alto_impacto AS DOUBLE), CAST(employee_count AS DOUBLE)) > 0 THEN corr(CAST(flag_alto_impacto AS DOUBLE), CAST(employee_count AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'flag_alto_impacto' AS x, 'dias_ate_descoberta' AS y, CAST(regr_count(CAST(flag_alto_impacto AS DOUBLE), CAST(dias_ate_descoberta AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(flag_alto_impacto AS DOUBLE), CAST(dias_ate_descoberta AS DOUBLE)) >= 2 AND regr_sxx(CAST(flag_alto_impacto AS DOUBLE), CAST(dias_ate_descoberta AS DOUBLE)) > 0 AND regr_syy(CAST(flag_alto_impacto AS DOUBLE), CAST(dias_ate_descoberta AS DOUBLE)) > 0 THEN corr(CAST(flag_alto_impacto AS DOUBLE), CAST(dias_ate_descoberta AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'flag_alto_impacto' AS x, 'dias_ate_divulgacao' AS y, CAST(regr_count(CAST(flag_alto_impacto AS DOUBLE), CAST(dias_ate_divulgacao AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(flag_alto_impacto AS DOUBLE), CAST(dias_ate_divulgacao AS DOUBLE)) >= 2 AND regr_sxx(CAST(flag_alto_impacto AS DOUBLE), CAST(dias_ate_divulgacao AS DOUBLE)) > 0 AND regr_syy(CAST(flag_alto_impacto AS DOUBLE), CAST(dias_ate_divulgacao AS DOUBLE)) > 0 THEN corr(CAST(flag_alto_impacto AS DOUBLE), CAST(dias_ate_divulgacao AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'flag_alto_impacto' AS x, 'recovery_cost_usd' AS y, CAST(regr_count(CAST(flag_alto_impacto AS DOUBLE), CAST(recovery_cost_usd AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(flag_alto_impacto AS DOUBLE), CAST(recovery_cost_usd AS DOUBLE)) >= 2 AND regr_sxx(CAST(flag_alto_impacto AS DOUBLE), CAST(recovery_cost_usd AS DOUBLE)) > 0 AND regr_syy(CAST(flag_alto_impacto AS DOUBLE), CAST(recovery_cost_usd AS DOUBLE)) > 0 THEN corr(CAST(flag_alto_impacto AS DOUBLE), CAST(recovery_cost_usd AS DOUBLE)) END AS r FROM silver_master
UNION ALL SELECT 'flag_alto_impacto' AS x, 'regulatory_fine_usd' AS y, CAST(regr_count(CAST(flag_alto_impacto AS DOUBLE), CAST(regulatory_fine_usd AS DOUBLE)) AS BIGINT) AS n, CASE WHEN regr_count(CAST(flag_alto_impacto AS DOUBLE), CAST(regulatory_fine_usd AS DOUBLE)) >= 2 AND regr_sxx(CAST(flag_alto_impacto AS DOUBLE), CAST(regulatory_fine_usd AS DOUBLE)) > 0 AND regr_syy(CAST(flag_alto_impacto AS DOUBLE), CAST(regulatory_fine_usd AS DOUBLE)) > 0 THEN corr(CAST(flag_alto_impacto AS DOUBLE), CAST(regulatory_fine_usd AS DOUBLE)) END AS r FROM silver_master
-- query: detection_downtime_trend
WITH r AS (SELECT CAST(dias_ate_descoberta AS DOUBLE) AS x, downtime_hours AS y FROM silver_master
           WHERE dias_ate_descoberta IS NOT NULL AND downtime_hours IS NOT NULL AND NOT isnan(downtime_hours)),
m AS (SELECT CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope,
             CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept, min(x) AS lo, max(x) AS hi FROM r)
SELECT CAST(p.point AS INTEGER) AS point, lo + p.point * (hi - lo) / 199 AS x, intercept + slope * (lo + p.point * (hi - lo) / 199) AS y, slope, intercept
FROM m, range(200) p(point)
-- query: detection_days_histogram_by_size
WITH r AS (SELECT porte_empresa AS b, CAST(dias_ate_descoberta AS DOUBLE) AS v FROM silver_master
           WHERE dias_ate_descoberta IS NOT NULL AND porte_empresa IN ('micro', 'pequena', 'media', 'grande')),
g AS (SELECT b, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo, CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi,
             CAST(count(*) AS BIGINT) AS band_n, median(v) AS band_median FROM r GROUP BY b),
bins AS (SELECT g.*, CAST(k.k AS INTEGER) AS bin FROM g, range(1, 21) k(k)),
c AS (SELECT r.b, least(20, CAST(floor((r.v - g.lo) / ((g.hi - g.lo) / 20)) AS INTEGER) + 1) AS bin, count(*) AS n FROM r JOIN g USING (b) GROUP BY ALL)
SELECT bins.b AS porte_empresa, bins.bin, bins.lo + (bins.bin - 1) * ((bins.hi - bins.lo) / 20) AS lower,
  CASE WHEN bins.bin = 20 THEN bins.hi ELSE bins.lo + bins.bin * ((bins.hi - bins.lo) / 20) END AS upper,
  CAST(coalesce(c.n, 0) AS BIGINT) AS n, bins.band_n, bins.band_median
FROM bins LEFT JOIN c ON c.b = bins.b AND c.bin = bins.bin
-- query: loss_ecdf_ransomware
SELECT grupo, direct_loss_usd,
  CASE WHEN count(*) OVER (PARTITION BY grupo) = 1 THEN 0.0
       ELSE (row_number() OVER (PARTITION BY grupo ORDER BY direct_loss_usd) - 1) / (count(*) OVER (PARTITION BY grupo) - 1) END AS position
FROM (SELECT CASE WHEN flag_ransomware = 1 THEN 'ransomware' ELSE 'outros' END AS grupo, direct_loss_usd FROM silver_master WHERE direct_loss_usd IS NOT NULL)
-- query: orphan_impact_rows
SELECT 'financial_impact' AS dataset, incident_id, src_file, src_line FROM financial_impact f
WHERE NOT EXISTS (SELECT 1 FROM incidents_master i WHERE i.incident_id IS NOT DISTINCT FROM f.incident_id)
UNION ALL
SELECT 'market_impact', incident_id, src_file, src_line FROM market_impact m
WHERE NOT EXISTS (SELECT 1 FROM incidents_master i WHERE i.incident_id IS NOT DISTINCT FROM m.incident_id)
-- query: dedup_full_rows
SELECT 'incidents_master' AS dataset, incident_id, min_by(src_file, (src_file, src_line)) AS src_file, min_by(src_line, (src_file, src_line)) AS src_line FROM incidents_master GROUP BY incident_id, company_name, company_revenue_usd, country_hq, industry_primary, industry_secondary, employee_count, is_public_company, stock_ticker, incident_date, incident_date_estimated, discovery_date, disclosure_date, attack_vector_primary, attack_vector_secondary, attack_chain, attributed_group, attribution_confidence, data_compromised_records, data_type, systems_affected, downtime_hours, data_source_primary, data_source_secondary, data_source_type, confidence_tier, quality_score, quality_grade, review_flag, notes, created_at, updated_at
UNION ALL
SELECT 'financial_impact' AS dataset, incident_id, min_by(src_file, (src_file, src_line)) AS src_file, min_by(src_line, (src_file, src_line)) AS src_line FROM financial_impact GROUP BY incident_id, direct_loss_usd, direct_loss_method, ransom_demanded_usd, ransom_paid_usd, ransom_source, recovery_cost_usd, legal_fees_usd, regulatory_fine_usd, insurance_payout_usd, total_loss_usd, total_loss_method, total_loss_lower_bound, total_loss_upper_bound, inflation_adjusted_usd, cpi_index_used, notes, created_at, updated_at
UNION ALL
SELECT 'market_impact' AS dataset, incident_id, min_by(src_file, (src_file, src_line)) AS src_file, min_by(src_line, (src_file, src_line)) AS src_line FROM market_impact GROUP BY incident_id, stock_ticker, price_7d_before, price_disclosure_day, price_1d_after, price_7d_after, price_30d_after, volume_avg_30d_baseline, volume_disclosure_day, sector_index, sector_return_same_period, abnormal_return_1d, abnormal_return_7d, abnormal_return_30d, car_neg1_to_pos1, car_0_to_7, car_0_to_30, car_0_to_90, t_statistic_1d, p_value_1d, t_statistic_30d, p_value_30d, earnings_announcement_within_7d, market_cap_at_disclosure, volume_ratio_disclosure, pre_incident_volatility_30d, post_incident_volatility_30d, days_to_price_recovery, notes, created_at, updated_at
-- query: silver_dedup_removed_rows
SELECT 'incidents_master' AS dataset, r.incident_id, r.src_file, r.src_line, (r.company_name IS NOT DISTINCT FROM k.company_name AND r.company_revenue_usd IS NOT DISTINCT FROM k.company_revenue_usd AND r.country_hq IS NOT DISTINCT FROM k.country_hq AND r.industry_primary IS NOT DISTINCT FROM k.industry_primary AND r.industry_secondary IS NOT DISTINCT FROM k.industry_secondary AND r.employee_count IS NOT DISTINCT FROM k.employee_count AND r.is_public_company IS NOT DISTINCT FROM k.is_public_company AND r.stock_ticker IS NOT DISTINCT FROM k.stock_ticker AND r.incident_date IS NOT DISTINCT FROM k.incident_date AND r.incident_date_estimated IS NOT DISTINCT FROM k.incident_date_estimated AND r.discovery_date IS NOT DISTINCT FROM k.discovery_date AND r.disclosure_date IS NOT DISTINCT FROM k.disclosure_date AND r.attack_vector_primary IS NOT DISTINCT FROM k.attack_vector_primary AND r.attack_vector_secondary IS NOT DISTINCT FROM k.attack_vector_secondary AND r.attack_chain IS NOT DISTINCT FROM k.attack_chain AND r.attributed_group IS NOT DISTINCT FROM k.attributed_group AND r.attribution_confidence IS NOT DISTINCT FROM k.attribution_confidence AND r.data_compromised_records IS NOT DISTINCT FROM k.data_compromised_records AND r.data_type IS NOT DISTINCT FROM k.data_type AND r.systems_affected IS NOT DISTINCT FROM k.systems_affected AND r.downtime_hours IS NOT DISTINCT FROM k.downtime_hours AND r.data_source_primary IS NOT DISTINCT FROM k.data_source_primary AND r.data_source_secondary IS NOT DISTINCT FROM k.data_source_secondary AND r.data_source_type IS NOT DISTINCT FROM k.data_source_type AND r.confidence_tier IS NOT DISTINCT FROM k.confidence_tier AND r.quality_score IS NOT DISTINCT FROM k.quality_score AND r.quality_grade IS NOT DISTINCT FROM k.quality_grade AND r.review_flag IS NOT DISTINCT FROM k.review_flag AND r.notes IS NOT DISTINCT FROM k.notes AND r.created_at IS NOT DISTINCT FROM k.created_at AND r.updated_at IS NOT DISTINCT FROM k.updated_at) AS identical
FROM incidents_master r JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY src_file, src_line) AS rn FROM incidents_master) WHERE rn = 1) k
  ON r.incident_id IS NOT DISTINCT FROM k.incident_id
WHERE r.src_file <> k.src_file OR r.src_line <> k.src_line
UNION ALL
SELECT 'financial_impact' AS dataset, r.incident_id, r.src_file, r.src_line, (r.direct_loss_usd IS NOT DISTINCT FROM k.direct_loss_usd AND r.direct_loss_method IS NOT DISTINCT FROM k.direct_loss_method AND r.ransom_demanded_usd IS NOT DISTINCT FROM k.ransom_demanded_usd AND r.ransom_paid_usd IS NOT DISTINCT FROM k.ransom_paid_usd AND r.ransom_source IS NOT DISTINCT FROM k.ransom_source AND r.recovery_cost_usd IS NOT DISTINCT FROM k.recovery_cost_usd AND r.legal_fees_usd IS NOT DISTINCT FROM k.legal_fees_usd AND r.regulatory_fine_usd IS NOT DISTINCT FROM k.regulatory_fine_usd AND r.insurance_payout_usd IS NOT DISTINCT FROM k.insurance_payout_usd AND r.total_loss_usd IS NOT DISTINCT FROM k.total_loss_usd AND r.total_loss_method IS NOT DISTINCT FROM k.total_loss_method AND r.total_loss_lower_bound IS NOT DISTINCT FROM k.total_loss_lower_bound AND r.total_loss_upper_bound IS NOT DISTINCT FROM k.total_loss_upper_bound AND r.inflation_adjusted_usd IS NOT DISTINCT FROM k.inflation_adjusted_usd AND r.cpi_index_used IS NOT DISTINCT FROM k.cpi_index_used AND r.notes IS NOT DISTINCT FROM k.notes AND r.created_at IS NOT DISTINCT FROM k.created_at AND r.updated_at IS NOT DISTINCT FROM k.updated_at) AS identical
FROM financial_impact r JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY src_file, src_line) AS rn FROM financial_impact) WHERE rn = 1) k
  ON r.incident_id IS NOT DISTINCT FROM k.incident_id
WHERE r.src_file <> k.src_file OR r.src_line <> k.src_line
UNION ALL
SELECT 'market_impact' AS dataset, r.incident_id, r.src_file, r.src_line, (r.stock_ticker IS NOT DISTINCT FROM k.stock_ticker AND r.price_7d_before IS NOT DISTINCT FROM k.price_7d_before AND r.price_disclosure_day IS NOT DISTINCT FROM k.price_disclosure_day AND r.price_1d_after IS NOT DISTINCT FROM k.price_1d_after AND r.price_7d_after IS NOT DISTINCT FROM k.price_7d_after AND r.price_30d_after IS NOT DISTINCT FROM k.price_30d_after AND r.volume_avg_30d_baseline IS NOT DISTINCT FROM k.volume_avg_30d_baseline AND r.volume_disclosure_day IS NOT DISTINCT FROM k.volume_disclosure_day AND r.sector_index IS NOT DISTINCT FROM k.sector_index AND r.sector_return_same_period IS NOT DISTINCT FROM k.sector_return_same_period AND r.abnormal_return_1d IS NOT DISTINCT FROM k.abnormal_return_1d AND r.abnormal_return_7d IS NOT DISTINCT FROM k.abnormal_return_7d AND r.abnormal_return_30d IS NOT DISTINCT FROM k.abnormal_return_30d AND r.car_neg1_to_pos1 IS NOT DISTINCT FROM k.car_neg1_to_pos1 AND r.car_0_to_7 IS NOT DISTINCT FROM k.car_0_to_7 AND r.car_0_to_30 IS NOT DISTINCT FROM k.car_0_to_30 AND r.car_0_to_90 IS NOT DISTINCT FROM k.car_0_to_90 AND r.t_statistic_1d IS NOT DISTINCT FROM k.t_statistic_1d AND r.p_value_1d IS NOT DISTINCT FROM k.p_value_1d AND r.t_statistic_30d IS NOT DISTINCT FROM k.t_statistic_30d AND r.p_value_30d IS NOT DISTINCT FROM k.p_value_30d AND r.earnings_announcement_within_7d IS NOT DISTINCT FROM k.earnings_announcement_within_7d AND r.market_cap_at_disclosure IS NOT DISTINCT FROM k.market_cap_at_disclosure AND r.volume_ratio_disclosure IS NOT DISTINCT FROM k.volume_ratio_disclosure AND r.pre_incident_volatility_30d IS NOT DISTINCT FROM k.pre_incident_volatility_30d AND r.post_incident_volatility_30d IS NOT DISTINCT FROM k.post_incident_volatility_30d AND r.days_to_price_recovery IS NOT DISTINCT FROM k.days_to_price_recovery AND r.notes IS NOT DISTINCT FROM k.notes AND r.created_at IS NOT DISTINCT FROM k.created_at AND r.updated_at IS NOT DISTINCT FROM k.updated_at) AS identical
FROM market_impact r JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY src_file, src_line) AS rn FROM market_impact) WHERE rn = 1) k
  ON r.incident_id IS NOT DISTINCT FROM k.incident_id
WHERE r.src_file <> k.src_file OR r.src_line <> k.src_line
-- query: missingness_report
SELECT dataset, column_name, nulls, round_even(nulls * 10000.0 / rows_, 0) / 100 AS null_pct,
  CAST(row_number() OVER (PARTITION BY dataset ORDER BY round_even(nulls * 10000.0 / rows_, 0) / 100 DESC, nulls DESC, column_name) AS INTEGER) AS rank
FROM (
SELECT 'incidents_master' AS dataset, 'incident_id' AS column_name, CAST(count(*) FILTER (WHERE incident_id IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'company_name' AS column_name, CAST(count(*) FILTER (WHERE company_name IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'company_revenue_usd' AS column_name, CAST(count(*) FILTER (WHERE company_revenue_usd IS NULL OR isnan(company_revenue_usd)) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'country_hq' AS column_name, CAST(count(*) FILTER (WHERE country_hq IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'industry_primary' AS column_name, CAST(count(*) FILTER (WHERE industry_primary IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'industry_secondary' AS column_name, CAST(count(*) FILTER (WHERE industry_secondary IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'employee_count' AS column_name, CAST(count(*) FILTER (WHERE employee_count IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'is_public_company' AS column_name, CAST(count(*) FILTER (WHERE is_public_company IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'stock_ticker' AS column_name, CAST(count(*) FILTER (WHERE stock_ticker IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'incident_date' AS column_name, CAST(count(*) FILTER (WHERE incident_date IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'incident_date_estimated' AS column_name, CAST(count(*) FILTER (WHERE incident_date_estimated IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'discovery_date' AS column_name, CAST(count(*) FILTER (WHERE discovery_date IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'disclosure_date' AS column_name, CAST(count(*) FILTER (WHERE disclosure_date IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'attack_vector_primary' AS column_name, CAST(count(*) FILTER (WHERE attack_vector_primary IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'attack_vector_secondary' AS column_name, CAST(count(*) FILTER (WHERE attack_vector_secondary IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'attack_chain' AS column_name, CAST(count(*) FILTER (WHERE attack_chain IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'attributed_group' AS column_name, CAST(count(*) FILTER (WHERE attributed_group IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'attribution_confidence' AS column_name, CAST(count(*) FILTER (WHERE attribution_confidence IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'data_compromised_records' AS column_name, CAST(count(*) FILTER (WHERE data_compromised_records IS NULL OR isnan(data_compromised_records)) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'data_type' AS column_name, CAST(count(*) FILTER (WHERE data_type IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'systems_affected' AS column_name, CAST(count(*) FILTER (WHERE systems_affected IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'downtime_hours' AS column_name, CAST(count(*) FILTER (WHERE downtime_hours IS NULL OR isnan(downtime_hours)) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'data_source_primary' AS column_name, CAST(count(*) FILTER (WHERE data_source_primary IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'data_source_secondary' AS column_name, CAST(count(*) FILTER (WHERE data_source_secondary IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'data_source_type' AS column_name, CAST(count(*) FILTER (WHERE data_source_type IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'confidence_tier' AS column_name, CAST(count(*) FILTER (WHERE confidence_tier IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'quality_score' AS column_name, CAST(count(*) FILTER (WHERE quality_score IS NULL OR isnan(quality_score)) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'quality_grade' AS column_name, CAST(count(*) FILTER (WHERE quality_grade IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'review_flag' AS column_name, CAST(count(*) FILTER (WHERE review_flag IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'notes' AS column_name, CAST(count(*) FILTER (WHERE notes IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'created_at' AS column_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'updated_at' AS column_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'financial_impact' AS dataset, 'incident_id' AS column_name, CAST(count(*) FILTER (WHERE incident_id IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'direct_loss_usd' AS column_name, CAST(count(*) FILTER (WHERE direct_loss_usd IS NULL OR isnan(direct_loss_usd)) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'direct_loss_method' AS column_name, CAST(count(*) FILTER (WHERE direct_loss_method IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'ransom_demanded_usd' AS column_name, CAST(count(*) FILTER (WHERE ransom_demanded_usd IS NULL OR isnan(ransom_demanded_usd)) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'ransom_paid_usd' AS column_name, CAST(count(*) FILTER (WHERE ransom_paid_usd IS NULL OR isnan(ransom_paid_usd)) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'ransom_source' AS column_name, CAST(count(*) FILTER (WHERE ransom_source IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'recovery_cost_usd' AS column_name, CAST(count(*) FILTER (WHERE recovery_cost_usd IS NULL OR isnan(recovery_cost_usd)) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'legal_fees_usd' AS column_name, CAST(count(*) FILTER (WHERE legal_fees_usd IS NULL OR isnan(legal_fees_usd)) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'regulatory_fine_usd' AS column_name, CAST(count(*) FILTER (WHERE regulatory_fine_usd IS NULL OR isnan(regulatory_fine_usd)) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'insurance_payout_usd' AS column_name, CAST(count(*) FILTER (WHERE insurance_payout_usd IS NULL OR isnan(insurance_payout_usd)) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'total_loss_usd' AS column_name, CAST(count(*) FILTER (WHERE total_loss_usd IS NULL OR isnan(total_loss_usd)) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'total_loss_method' AS column_name, CAST(count(*) FILTER (WHERE total_loss_method IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'total_loss_lower_bound' AS column_name, CAST(count(*) FILTER (WHERE total_loss_lower_bound IS NULL OR isnan(total_loss_lower_bound)) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'total_loss_upper_bound' AS column_name, CAST(count(*) FILTER (WHERE total_loss_upper_bound IS NULL OR isnan(total_loss_upper_bound)) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'inflation_adjusted_usd' AS column_name, CAST(count(*) FILTER (WHERE inflation_adjusted_usd IS NULL OR isnan(inflation_adjusted_usd)) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'cpi_index_used' AS column_name, CAST(count(*) FILTER (WHERE cpi_index_used IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'notes' AS column_name, CAST(count(*) FILTER (WHERE notes IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'created_at' AS column_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'updated_at' AS column_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'incident_id' AS column_name, CAST(count(*) FILTER (WHERE incident_id IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'stock_ticker' AS column_name, CAST(count(*) FILTER (WHERE stock_ticker IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'price_7d_before' AS column_name, CAST(count(*) FILTER (WHERE price_7d_before IS NULL OR isnan(price_7d_before)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'price_disclosure_day' AS column_name, CAST(count(*) FILTER (WHERE price_disclosure_day IS NULL OR isnan(price_disclosure_day)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'price_1d_after' AS column_name, CAST(count(*) FILTER (WHERE price_1d_after IS NULL OR isnan(price_1d_after)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'price_7d_after' AS column_name, CAST(count(*) FILTER (WHERE price_7d_after IS NULL OR isnan(price_7d_after)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'price_30d_after' AS column_name, CAST(count(*) FILTER (WHERE price_30d_after IS NULL OR isnan(price_30d_after)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'volume_avg_30d_baseline' AS column_name, CAST(count(*) FILTER (WHERE volume_avg_30d_baseline IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'volume_disclosure_day' AS column_name, CAST(count(*) FILTER (WHERE volume_disclosure_day IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'sector_index' AS column_name, CAST(count(*) FILTER (WHERE sector_index IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'sector_return_same_period' AS column_name, CAST(count(*) FILTER (WHERE sector_return_same_period IS NULL OR isnan(sector_return_same_period)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'abnormal_return_1d' AS column_name, CAST(count(*) FILTER (WHERE abnormal_return_1d IS NULL OR isnan(abnormal_return_1d)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'abnormal_return_7d' AS column_name, CAST(count(*) FILTER (WHERE abnormal_return_7d IS NULL OR isnan(abnormal_return_7d)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'abnormal_return_30d' AS column_name, CAST(count(*) FILTER (WHERE abnormal_return_30d IS NULL OR isnan(abnormal_return_30d)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'car_neg1_to_pos1' AS column_name, CAST(count(*) FILTER (WHERE car_neg1_to_pos1 IS NULL OR isnan(car_neg1_to_pos1)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'car_0_to_7' AS column_name, CAST(count(*) FILTER (WHERE car_0_to_7 IS NULL OR isnan(car_0_to_7)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'car_0_to_30' AS column_name, CAST(count(*) FILTER (WHERE car_0_to_30 IS NULL OR isnan(car_0_to_30)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'car_0_to_90' AS column_name, CAST(count(*) FILTER (WHERE car_0_to_90 IS NULL OR isnan(car_0_to_90)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 't_statistic_1d' AS column_name, CAST(count(*) FILTER (WHERE t_statistic_1d IS NULL OR isnan(t_statistic_1d)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'p_value_1d' AS column_name, CAST(count(*) FILTER (WHERE p_value_1d IS NULL OR isnan(p_value_1d)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 't_statistic_30d' AS column_name, CAST(count(*) FILTER (WHERE t_statistic_30d IS NULL OR isnan(t_statistic_30d)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'p_value_30d' AS column_name, CAST(count(*) FILTER (WHERE p_value_30d IS NULL OR isnan(p_value_30d)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'earnings_announcement_within_7d' AS column_name, CAST(count(*) FILTER (WHERE earnings_announcement_within_7d IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'market_cap_at_disclosure' AS column_name, CAST(count(*) FILTER (WHERE market_cap_at_disclosure IS NULL OR isnan(market_cap_at_disclosure)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'volume_ratio_disclosure' AS column_name, CAST(count(*) FILTER (WHERE volume_ratio_disclosure IS NULL OR isnan(volume_ratio_disclosure)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'pre_incident_volatility_30d' AS column_name, CAST(count(*) FILTER (WHERE pre_incident_volatility_30d IS NULL OR isnan(pre_incident_volatility_30d)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'post_incident_volatility_30d' AS column_name, CAST(count(*) FILTER (WHERE post_incident_volatility_30d IS NULL OR isnan(post_incident_volatility_30d)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'days_to_price_recovery' AS column_name, CAST(count(*) FILTER (WHERE days_to_price_recovery IS NULL OR isnan(days_to_price_recovery)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'notes' AS column_name, CAST(count(*) FILTER (WHERE notes IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'created_at' AS column_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'updated_at' AS column_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
) WHERE nulls > 0
-- query: top_missing_columns
SELECT * FROM (SELECT dataset, column_name, nulls, round_even(nulls * 10000.0 / rows_, 0) / 100 AS null_pct,
  CAST(row_number() OVER (PARTITION BY dataset ORDER BY round_even(nulls * 10000.0 / rows_, 0) / 100 DESC, nulls DESC, column_name) AS INTEGER) AS rank
FROM (
SELECT 'incidents_master' AS dataset, 'incident_id' AS column_name, CAST(count(*) FILTER (WHERE incident_id IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'company_name' AS column_name, CAST(count(*) FILTER (WHERE company_name IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'company_revenue_usd' AS column_name, CAST(count(*) FILTER (WHERE company_revenue_usd IS NULL OR isnan(company_revenue_usd)) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'country_hq' AS column_name, CAST(count(*) FILTER (WHERE country_hq IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'industry_primary' AS column_name, CAST(count(*) FILTER (WHERE industry_primary IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'industry_secondary' AS column_name, CAST(count(*) FILTER (WHERE industry_secondary IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'employee_count' AS column_name, CAST(count(*) FILTER (WHERE employee_count IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'is_public_company' AS column_name, CAST(count(*) FILTER (WHERE is_public_company IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'stock_ticker' AS column_name, CAST(count(*) FILTER (WHERE stock_ticker IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'incident_date' AS column_name, CAST(count(*) FILTER (WHERE incident_date IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'incident_date_estimated' AS column_name, CAST(count(*) FILTER (WHERE incident_date_estimated IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'discovery_date' AS column_name, CAST(count(*) FILTER (WHERE discovery_date IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'disclosure_date' AS column_name, CAST(count(*) FILTER (WHERE disclosure_date IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'attack_vector_primary' AS column_name, CAST(count(*) FILTER (WHERE attack_vector_primary IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'attack_vector_secondary' AS column_name, CAST(count(*) FILTER (WHERE attack_vector_secondary IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'attack_chain' AS column_name, CAST(count(*) FILTER (WHERE attack_chain IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'attributed_group' AS column_name, CAST(count(*) FILTER (WHERE attributed_group IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'attribution_confidence' AS column_name, CAST(count(*) FILTER (WHERE attribution_confidence IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'data_compromised_records' AS column_name, CAST(count(*) FILTER (WHERE data_compromised_records IS NULL OR isnan(data_compromised_records)) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'data_type' AS column_name, CAST(count(*) FILTER (WHERE data_type IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'systems_affected' AS column_name, CAST(count(*) FILTER (WHERE systems_affected IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'downtime_hours' AS column_name, CAST(count(*) FILTER (WHERE downtime_hours IS NULL OR isnan(downtime_hours)) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'data_source_primary' AS column_name, CAST(count(*) FILTER (WHERE data_source_primary IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'data_source_secondary' AS column_name, CAST(count(*) FILTER (WHERE data_source_secondary IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'data_source_type' AS column_name, CAST(count(*) FILTER (WHERE data_source_type IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'confidence_tier' AS column_name, CAST(count(*) FILTER (WHERE confidence_tier IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'quality_score' AS column_name, CAST(count(*) FILTER (WHERE quality_score IS NULL OR isnan(quality_score)) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'quality_grade' AS column_name, CAST(count(*) FILTER (WHERE quality_grade IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'review_flag' AS column_name, CAST(count(*) FILTER (WHERE review_flag IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'notes' AS column_name, CAST(count(*) FILTER (WHERE notes IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'created_at' AS column_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'incidents_master' AS dataset, 'updated_at' AS column_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM incidents_master
  UNION ALL SELECT 'financial_impact' AS dataset, 'incident_id' AS column_name, CAST(count(*) FILTER (WHERE incident_id IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'direct_loss_usd' AS column_name, CAST(count(*) FILTER (WHERE direct_loss_usd IS NULL OR isnan(direct_loss_usd)) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'direct_loss_method' AS column_name, CAST(count(*) FILTER (WHERE direct_loss_method IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'ransom_demanded_usd' AS column_name, CAST(count(*) FILTER (WHERE ransom_demanded_usd IS NULL OR isnan(ransom_demanded_usd)) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'ransom_paid_usd' AS column_name, CAST(count(*) FILTER (WHERE ransom_paid_usd IS NULL OR isnan(ransom_paid_usd)) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'ransom_source' AS column_name, CAST(count(*) FILTER (WHERE ransom_source IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'recovery_cost_usd' AS column_name, CAST(count(*) FILTER (WHERE recovery_cost_usd IS NULL OR isnan(recovery_cost_usd)) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'legal_fees_usd' AS column_name, CAST(count(*) FILTER (WHERE legal_fees_usd IS NULL OR isnan(legal_fees_usd)) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'regulatory_fine_usd' AS column_name, CAST(count(*) FILTER (WHERE regulatory_fine_usd IS NULL OR isnan(regulatory_fine_usd)) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'insurance_payout_usd' AS column_name, CAST(count(*) FILTER (WHERE insurance_payout_usd IS NULL OR isnan(insurance_payout_usd)) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'total_loss_usd' AS column_name, CAST(count(*) FILTER (WHERE total_loss_usd IS NULL OR isnan(total_loss_usd)) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'total_loss_method' AS column_name, CAST(count(*) FILTER (WHERE total_loss_method IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'total_loss_lower_bound' AS column_name, CAST(count(*) FILTER (WHERE total_loss_lower_bound IS NULL OR isnan(total_loss_lower_bound)) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'total_loss_upper_bound' AS column_name, CAST(count(*) FILTER (WHERE total_loss_upper_bound IS NULL OR isnan(total_loss_upper_bound)) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'inflation_adjusted_usd' AS column_name, CAST(count(*) FILTER (WHERE inflation_adjusted_usd IS NULL OR isnan(inflation_adjusted_usd)) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'cpi_index_used' AS column_name, CAST(count(*) FILTER (WHERE cpi_index_used IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'notes' AS column_name, CAST(count(*) FILTER (WHERE notes IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'created_at' AS column_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'financial_impact' AS dataset, 'updated_at' AS column_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM financial_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'incident_id' AS column_name, CAST(count(*) FILTER (WHERE incident_id IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'stock_ticker' AS column_name, CAST(count(*) FILTER (WHERE stock_ticker IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'price_7d_before' AS column_name, CAST(count(*) FILTER (WHERE price_7d_before IS NULL OR isnan(price_7d_before)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'price_disclosure_day' AS column_name, CAST(count(*) FILTER (WHERE price_disclosure_day IS NULL OR isnan(price_disclosure_day)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'price_1d_after' AS column_name, CAST(count(*) FILTER (WHERE price_1d_after IS NULL OR isnan(price_1d_after)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'price_7d_after' AS column_name, CAST(count(*) FILTER (WHERE price_7d_after IS NULL OR isnan(price_7d_after)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'price_30d_after' AS column_name, CAST(count(*) FILTER (WHERE price_30d_after IS NULL OR isnan(price_30d_after)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'volume_avg_30d_baseline' AS column_name, CAST(count(*) FILTER (WHERE volume_avg_30d_baseline IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'volume_disclosure_day' AS column_name, CAST(count(*) FILTER (WHERE volume_disclosure_day IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'sector_index' AS column_name, CAST(count(*) FILTER (WHERE sector_index IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'sector_return_same_period' AS column_name, CAST(count(*) FILTER (WHERE sector_return_same_period IS NULL OR isnan(sector_return_same_period)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'abnormal_return_1d' AS column_name, CAST(count(*) FILTER (WHERE abnormal_return_1d IS NULL OR isnan(abnormal_return_1d)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'abnormal_return_7d' AS column_name, CAST(count(*) FILTER (WHERE abnormal_return_7d IS NULL OR isnan(abnormal_return_7d)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'abnormal_return_30d' AS column_name, CAST(count(*) FILTER (WHERE abnormal_return_30d IS NULL OR isnan(abnormal_return_30d)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'car_neg1_to_pos1' AS column_name, CAST(count(*) FILTER (WHERE car_neg1_to_pos1 IS NULL OR isnan(car_neg1_to_pos1)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'car_0_to_7' AS column_name, CAST(count(*) FILTER (WHERE car_0_to_7 IS NULL OR isnan(car_0_to_7)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'car_0_to_30' AS column_name, CAST(count(*) FILTER (WHERE car_0_to_30 IS NULL OR isnan(car_0_to_30)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'car_0_to_90' AS column_name, CAST(count(*) FILTER (WHERE car_0_to_90 IS NULL OR isnan(car_0_to_90)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 't_statistic_1d' AS column_name, CAST(count(*) FILTER (WHERE t_statistic_1d IS NULL OR isnan(t_statistic_1d)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'p_value_1d' AS column_name, CAST(count(*) FILTER (WHERE p_value_1d IS NULL OR isnan(p_value_1d)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 't_statistic_30d' AS column_name, CAST(count(*) FILTER (WHERE t_statistic_30d IS NULL OR isnan(t_statistic_30d)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'p_value_30d' AS column_name, CAST(count(*) FILTER (WHERE p_value_30d IS NULL OR isnan(p_value_30d)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'earnings_announcement_within_7d' AS column_name, CAST(count(*) FILTER (WHERE earnings_announcement_within_7d IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'market_cap_at_disclosure' AS column_name, CAST(count(*) FILTER (WHERE market_cap_at_disclosure IS NULL OR isnan(market_cap_at_disclosure)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'volume_ratio_disclosure' AS column_name, CAST(count(*) FILTER (WHERE volume_ratio_disclosure IS NULL OR isnan(volume_ratio_disclosure)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'pre_incident_volatility_30d' AS column_name, CAST(count(*) FILTER (WHERE pre_incident_volatility_30d IS NULL OR isnan(pre_incident_volatility_30d)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'post_incident_volatility_30d' AS column_name, CAST(count(*) FILTER (WHERE post_incident_volatility_30d IS NULL OR isnan(post_incident_volatility_30d)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'days_to_price_recovery' AS column_name, CAST(count(*) FILTER (WHERE days_to_price_recovery IS NULL OR isnan(days_to_price_recovery)) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'notes' AS column_name, CAST(count(*) FILTER (WHERE notes IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'created_at' AS column_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
  UNION ALL SELECT 'market_impact' AS dataset, 'updated_at' AS column_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS nulls, count(*) AS rows_ FROM market_impact
) WHERE nulls > 0) WHERE rank <= 8
-- query: describe_numeric
SELECT column_name, n, mean, std, min, q25, q50, q75, max FROM (
SELECT 0 AS o, 'company_revenue_usd' AS column_name, CAST(count(CASE WHEN isnan(CAST(company_revenue_usd AS DOUBLE)) THEN NULL ELSE CAST(company_revenue_usd AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(company_revenue_usd AS DOUBLE)) THEN NULL ELSE CAST(company_revenue_usd AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(company_revenue_usd AS DOUBLE)) THEN NULL ELSE CAST(company_revenue_usd AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(company_revenue_usd AS DOUBLE)) THEN NULL ELSE CAST(company_revenue_usd AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(company_revenue_usd AS DOUBLE)) THEN NULL ELSE CAST(company_revenue_usd AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(company_revenue_usd AS DOUBLE)) THEN NULL ELSE CAST(company_revenue_usd AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(company_revenue_usd AS DOUBLE)) THEN NULL ELSE CAST(company_revenue_usd AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(company_revenue_usd AS DOUBLE)) THEN NULL ELSE CAST(company_revenue_usd AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(company_revenue_usd AS DOUBLE)) THEN NULL ELSE CAST(company_revenue_usd AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 1 AS o, 'employee_count' AS column_name, CAST(count(CASE WHEN isnan(CAST(employee_count AS DOUBLE)) THEN NULL ELSE CAST(employee_count AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(employee_count AS DOUBLE)) THEN NULL ELSE CAST(employee_count AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(employee_count AS DOUBLE)) THEN NULL ELSE CAST(employee_count AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(employee_count AS DOUBLE)) THEN NULL ELSE CAST(employee_count AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(employee_count AS DOUBLE)) THEN NULL ELSE CAST(employee_count AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(employee_count AS DOUBLE)) THEN NULL ELSE CAST(employee_count AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(employee_count AS DOUBLE)) THEN NULL ELSE CAST(employee_count AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(employee_count AS DOUBLE)) THEN NULL ELSE CAST(employee_count AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(employee_count AS DOUBLE)) THEN NULL ELSE CAST(employee_count AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 2 AS o, 'data_compromised_records' AS column_name, CAST(count(CASE WHEN isnan(CAST(data_compromised_records AS DOUBLE)) THEN NULL ELSE CAST(data_compromised_records AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(data_compromised_records AS DOUBLE)) THEN NULL ELSE CAST(data_compromised_records AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(data_compromised_records AS DOUBLE)) THEN NULL ELSE CAST(data_compromised_records AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(data_compromised_records AS DOUBLE)) THEN NULL ELSE CAST(data_compromised_records AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(data_compromised_records AS DOUBLE)) THEN NULL ELSE CAST(data_compromised_records AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(data_compromised_records AS DOUBLE)) THEN NULL ELSE CAST(data_compromised_records AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(data_compromised_records AS DOUBLE)) THEN NULL ELSE CAST(data_compromised_records AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(data_compromised_records AS DOUBLE)) THEN NULL ELSE CAST(data_compromised_records AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(data_compromised_records AS DOUBLE)) THEN NULL ELSE CAST(data_compromised_records AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 3 AS o, 'downtime_hours' AS column_name, CAST(count(CASE WHEN isnan(CAST(downtime_hours AS DOUBLE)) THEN NULL ELSE CAST(downtime_hours AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(downtime_hours AS DOUBLE)) THEN NULL ELSE CAST(downtime_hours AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(downtime_hours AS DOUBLE)) THEN NULL ELSE CAST(downtime_hours AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(downtime_hours AS DOUBLE)) THEN NULL ELSE CAST(downtime_hours AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(downtime_hours AS DOUBLE)) THEN NULL ELSE CAST(downtime_hours AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(downtime_hours AS DOUBLE)) THEN NULL ELSE CAST(downtime_hours AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(downtime_hours AS DOUBLE)) THEN NULL ELSE CAST(downtime_hours AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(downtime_hours AS DOUBLE)) THEN NULL ELSE CAST(downtime_hours AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(downtime_hours AS DOUBLE)) THEN NULL ELSE CAST(downtime_hours AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 4 AS o, 'confidence_tier' AS column_name, CAST(count(CASE WHEN isnan(CAST(confidence_tier AS DOUBLE)) THEN NULL ELSE CAST(confidence_tier AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(confidence_tier AS DOUBLE)) THEN NULL ELSE CAST(confidence_tier AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(confidence_tier AS DOUBLE)) THEN NULL ELSE CAST(confidence_tier AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(confidence_tier AS DOUBLE)) THEN NULL ELSE CAST(confidence_tier AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(confidence_tier AS DOUBLE)) THEN NULL ELSE CAST(confidence_tier AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(confidence_tier AS DOUBLE)) THEN NULL ELSE CAST(confidence_tier AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(confidence_tier AS DOUBLE)) THEN NULL ELSE CAST(confidence_tier AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(confidence_tier AS DOUBLE)) THEN NULL ELSE CAST(confidence_tier AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(confidence_tier AS DOUBLE)) THEN NULL ELSE CAST(confidence_tier AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 5 AS o, 'quality_score' AS column_name, CAST(count(CASE WHEN isnan(CAST(quality_score AS DOUBLE)) THEN NULL ELSE CAST(quality_score AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(quality_score AS DOUBLE)) THEN NULL ELSE CAST(quality_score AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(quality_score AS DOUBLE)) THEN NULL ELSE CAST(quality_score AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(quality_score AS DOUBLE)) THEN NULL ELSE CAST(quality_score AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(quality_score AS DOUBLE)) THEN NULL ELSE CAST(quality_score AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(quality_score AS DOUBLE)) THEN NULL ELSE CAST(quality_score AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(quality_score AS DOUBLE)) THEN NULL ELSE CAST(quality_score AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(quality_score AS DOUBLE)) THEN NULL ELSE CAST(quality_score AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(quality_score AS DOUBLE)) THEN NULL ELSE CAST(quality_score AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 6 AS o, 'ano_incidente' AS column_name, CAST(count(CASE WHEN isnan(CAST(ano_incidente AS DOUBLE)) THEN NULL ELSE CAST(ano_incidente AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(ano_incidente AS DOUBLE)) THEN NULL ELSE CAST(ano_incidente AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(ano_incidente AS DOUBLE)) THEN NULL ELSE CAST(ano_incidente AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(ano_incidente AS DOUBLE)) THEN NULL ELSE CAST(ano_incidente AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(ano_incidente AS DOUBLE)) THEN NULL ELSE CAST(ano_incidente AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(ano_incidente AS DOUBLE)) THEN NULL ELSE CAST(ano_incidente AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(ano_incidente AS DOUBLE)) THEN NULL ELSE CAST(ano_incidente AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(ano_incidente AS DOUBLE)) THEN NULL ELSE CAST(ano_incidente AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(ano_incidente AS DOUBLE)) THEN NULL ELSE CAST(ano_incidente AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 7 AS o, 'mes_incidente' AS column_name, CAST(count(CASE WHEN isnan(CAST(mes_incidente AS DOUBLE)) THEN NULL ELSE CAST(mes_incidente AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(mes_incidente AS DOUBLE)) THEN NULL ELSE CAST(mes_incidente AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(mes_incidente AS DOUBLE)) THEN NULL ELSE CAST(mes_incidente AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(mes_incidente AS DOUBLE)) THEN NULL ELSE CAST(mes_incidente AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(mes_incidente AS DOUBLE)) THEN NULL ELSE CAST(mes_incidente AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(mes_incidente AS DOUBLE)) THEN NULL ELSE CAST(mes_incidente AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(mes_incidente AS DOUBLE)) THEN NULL ELSE CAST(mes_incidente AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(mes_incidente AS DOUBLE)) THEN NULL ELSE CAST(mes_incidente AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(mes_incidente AS DOUBLE)) THEN NULL ELSE CAST(mes_incidente AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 8 AS o, 'trimestre_incidente' AS column_name, CAST(count(CASE WHEN isnan(CAST(trimestre_incidente AS DOUBLE)) THEN NULL ELSE CAST(trimestre_incidente AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(trimestre_incidente AS DOUBLE)) THEN NULL ELSE CAST(trimestre_incidente AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(trimestre_incidente AS DOUBLE)) THEN NULL ELSE CAST(trimestre_incidente AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(trimestre_incidente AS DOUBLE)) THEN NULL ELSE CAST(trimestre_incidente AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(trimestre_incidente AS DOUBLE)) THEN NULL ELSE CAST(trimestre_incidente AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(trimestre_incidente AS DOUBLE)) THEN NULL ELSE CAST(trimestre_incidente AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(trimestre_incidente AS DOUBLE)) THEN NULL ELSE CAST(trimestre_incidente AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(trimestre_incidente AS DOUBLE)) THEN NULL ELSE CAST(trimestre_incidente AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(trimestre_incidente AS DOUBLE)) THEN NULL ELSE CAST(trimestre_incidente AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 9 AS o, 'dias_ate_descoberta' AS column_name, CAST(count(CASE WHEN isnan(CAST(dias_ate_descoberta AS DOUBLE)) THEN NULL ELSE CAST(dias_ate_descoberta AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(dias_ate_descoberta AS DOUBLE)) THEN NULL ELSE CAST(dias_ate_descoberta AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(dias_ate_descoberta AS DOUBLE)) THEN NULL ELSE CAST(dias_ate_descoberta AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(dias_ate_descoberta AS DOUBLE)) THEN NULL ELSE CAST(dias_ate_descoberta AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(dias_ate_descoberta AS DOUBLE)) THEN NULL ELSE CAST(dias_ate_descoberta AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(dias_ate_descoberta AS DOUBLE)) THEN NULL ELSE CAST(dias_ate_descoberta AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(dias_ate_descoberta AS DOUBLE)) THEN NULL ELSE CAST(dias_ate_descoberta AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(dias_ate_descoberta AS DOUBLE)) THEN NULL ELSE CAST(dias_ate_descoberta AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(dias_ate_descoberta AS DOUBLE)) THEN NULL ELSE CAST(dias_ate_descoberta AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 10 AS o, 'dias_ate_divulgacao' AS column_name, CAST(count(CASE WHEN isnan(CAST(dias_ate_divulgacao AS DOUBLE)) THEN NULL ELSE CAST(dias_ate_divulgacao AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(dias_ate_divulgacao AS DOUBLE)) THEN NULL ELSE CAST(dias_ate_divulgacao AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(dias_ate_divulgacao AS DOUBLE)) THEN NULL ELSE CAST(dias_ate_divulgacao AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(dias_ate_divulgacao AS DOUBLE)) THEN NULL ELSE CAST(dias_ate_divulgacao AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(dias_ate_divulgacao AS DOUBLE)) THEN NULL ELSE CAST(dias_ate_divulgacao AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(dias_ate_divulgacao AS DOUBLE)) THEN NULL ELSE CAST(dias_ate_divulgacao AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(dias_ate_divulgacao AS DOUBLE)) THEN NULL ELSE CAST(dias_ate_divulgacao AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(dias_ate_divulgacao AS DOUBLE)) THEN NULL ELSE CAST(dias_ate_divulgacao AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(dias_ate_divulgacao AS DOUBLE)) THEN NULL ELSE CAST(dias_ate_divulgacao AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 11 AS o, 'flag_ransomware' AS column_name, CAST(count(CASE WHEN isnan(CAST(flag_ransomware AS DOUBLE)) THEN NULL ELSE CAST(flag_ransomware AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(flag_ransomware AS DOUBLE)) THEN NULL ELSE CAST(flag_ransomware AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(flag_ransomware AS DOUBLE)) THEN NULL ELSE CAST(flag_ransomware AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(flag_ransomware AS DOUBLE)) THEN NULL ELSE CAST(flag_ransomware AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(flag_ransomware AS DOUBLE)) THEN NULL ELSE CAST(flag_ransomware AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(flag_ransomware AS DOUBLE)) THEN NULL ELSE CAST(flag_ransomware AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(flag_ransomware AS DOUBLE)) THEN NULL ELSE CAST(flag_ransomware AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(flag_ransomware AS DOUBLE)) THEN NULL ELSE CAST(flag_ransomware AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(flag_ransomware AS DOUBLE)) THEN NULL ELSE CAST(flag_ransomware AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 12 AS o, 'flag_atribuicao_conhecida' AS column_name, CAST(count(CASE WHEN isnan(CAST(flag_atribuicao_conhecida AS DOUBLE)) THEN NULL ELSE CAST(flag_atribuicao_conhecida AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(flag_atribuicao_conhecida AS DOUBLE)) THEN NULL ELSE CAST(flag_atribuicao_conhecida AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(flag_atribuicao_conhecida AS DOUBLE)) THEN NULL ELSE CAST(flag_atribuicao_conhecida AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(flag_atribuicao_conhecida AS DOUBLE)) THEN NULL ELSE CAST(flag_atribuicao_conhecida AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(flag_atribuicao_conhecida AS DOUBLE)) THEN NULL ELSE CAST(flag_atribuicao_conhecida AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(flag_atribuicao_conhecida AS DOUBLE)) THEN NULL ELSE CAST(flag_atribuicao_conhecida AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(flag_atribuicao_conhecida AS DOUBLE)) THEN NULL ELSE CAST(flag_atribuicao_conhecida AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(flag_atribuicao_conhecida AS DOUBLE)) THEN NULL ELSE CAST(flag_atribuicao_conhecida AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(flag_atribuicao_conhecida AS DOUBLE)) THEN NULL ELSE CAST(flag_atribuicao_conhecida AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 13 AS o, 'flag_alto_impacto' AS column_name, CAST(count(CASE WHEN isnan(CAST(flag_alto_impacto AS DOUBLE)) THEN NULL ELSE CAST(flag_alto_impacto AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(flag_alto_impacto AS DOUBLE)) THEN NULL ELSE CAST(flag_alto_impacto AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(flag_alto_impacto AS DOUBLE)) THEN NULL ELSE CAST(flag_alto_impacto AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(flag_alto_impacto AS DOUBLE)) THEN NULL ELSE CAST(flag_alto_impacto AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(flag_alto_impacto AS DOUBLE)) THEN NULL ELSE CAST(flag_alto_impacto AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(flag_alto_impacto AS DOUBLE)) THEN NULL ELSE CAST(flag_alto_impacto AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(flag_alto_impacto AS DOUBLE)) THEN NULL ELSE CAST(flag_alto_impacto AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(flag_alto_impacto AS DOUBLE)) THEN NULL ELSE CAST(flag_alto_impacto AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(flag_alto_impacto AS DOUBLE)) THEN NULL ELSE CAST(flag_alto_impacto AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 14 AS o, 'direct_loss_usd' AS column_name, CAST(count(CASE WHEN isnan(CAST(direct_loss_usd AS DOUBLE)) THEN NULL ELSE CAST(direct_loss_usd AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(direct_loss_usd AS DOUBLE)) THEN NULL ELSE CAST(direct_loss_usd AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(direct_loss_usd AS DOUBLE)) THEN NULL ELSE CAST(direct_loss_usd AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(direct_loss_usd AS DOUBLE)) THEN NULL ELSE CAST(direct_loss_usd AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(direct_loss_usd AS DOUBLE)) THEN NULL ELSE CAST(direct_loss_usd AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(direct_loss_usd AS DOUBLE)) THEN NULL ELSE CAST(direct_loss_usd AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(direct_loss_usd AS DOUBLE)) THEN NULL ELSE CAST(direct_loss_usd AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(direct_loss_usd AS DOUBLE)) THEN NULL ELSE CAST(direct_loss_usd AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(direct_loss_usd AS DOUBLE)) THEN NULL ELSE CAST(direct_loss_usd AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 15 AS o, 'ransom_demanded_usd' AS column_name, CAST(count(CASE WHEN isnan(CAST(ransom_demanded_usd AS DOUBLE)) THEN NULL ELSE CAST(ransom_demanded_usd AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(ransom_demanded_usd AS DOUBLE)) THEN NULL ELSE CAST(ransom_demanded_usd AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(ransom_demanded_usd AS DOUBLE)) THEN NULL ELSE CAST(ransom_demanded_usd AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(ransom_demanded_usd AS DOUBLE)) THEN NULL ELSE CAST(ransom_demanded_usd AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(ransom_demanded_usd AS DOUBLE)) THEN NULL ELSE CAST(ransom_demanded_usd AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(ransom_demanded_usd AS DOUBLE)) THEN NULL ELSE CAST(ransom_demanded_usd AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(ransom_demanded_usd AS DOUBLE)) THEN NULL ELSE CAST(ransom_demanded_usd AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(ransom_demanded_usd AS DOUBLE)) THEN NULL ELSE CAST(ransom_demanded_usd AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(ransom_demanded_usd AS DOUBLE)) THEN NULL ELSE CAST(ransom_demanded_usd AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 16 AS o, 'ransom_paid_usd' AS column_name, CAST(count(CASE WHEN isnan(CAST(ransom_paid_usd AS DOUBLE)) THEN NULL ELSE CAST(ransom_paid_usd AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(ransom_paid_usd AS DOUBLE)) THEN NULL ELSE CAST(ransom_paid_usd AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(ransom_paid_usd AS DOUBLE)) THEN NULL ELSE CAST(ransom_paid_usd AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(ransom_paid_usd AS DOUBLE)) THEN NULL ELSE CAST(ransom_paid_usd AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(ransom_paid_usd AS DOUBLE)) THEN NULL ELSE CAST(ransom_paid_usd AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(ransom_paid_usd AS DOUBLE)) THEN NULL ELSE CAST(ransom_paid_usd AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(ransom_paid_usd AS DOUBLE)) THEN NULL ELSE CAST(ransom_paid_usd AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(ransom_paid_usd AS DOUBLE)) THEN NULL ELSE CAST(ransom_paid_usd AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(ransom_paid_usd AS DOUBLE)) THEN NULL ELSE CAST(ransom_paid_usd AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 17 AS o, 'recovery_cost_usd' AS column_name, CAST(count(CASE WHEN isnan(CAST(recovery_cost_usd AS DOUBLE)) THEN NULL ELSE CAST(recovery_cost_usd AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(recovery_cost_usd AS DOUBLE)) THEN NULL ELSE CAST(recovery_cost_usd AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(recovery_cost_usd AS DOUBLE)) THEN NULL ELSE CAST(recovery_cost_usd AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(recovery_cost_usd AS DOUBLE)) THEN NULL ELSE CAST(recovery_cost_usd AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(recovery_cost_usd AS DOUBLE)) THEN NULL ELSE CAST(recovery_cost_usd AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(recovery_cost_usd AS DOUBLE)) THEN NULL ELSE CAST(recovery_cost_usd AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(recovery_cost_usd AS DOUBLE)) THEN NULL ELSE CAST(recovery_cost_usd AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(recovery_cost_usd AS DOUBLE)) THEN NULL ELSE CAST(recovery_cost_usd AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(recovery_cost_usd AS DOUBLE)) THEN NULL ELSE CAST(recovery_cost_usd AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 18 AS o, 'legal_fees_usd' AS column_name, CAST(count(CASE WHEN isnan(CAST(legal_fees_usd AS DOUBLE)) THEN NULL ELSE CAST(legal_fees_usd AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(legal_fees_usd AS DOUBLE)) THEN NULL ELSE CAST(legal_fees_usd AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(legal_fees_usd AS DOUBLE)) THEN NULL ELSE CAST(legal_fees_usd AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(legal_fees_usd AS DOUBLE)) THEN NULL ELSE CAST(legal_fees_usd AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(legal_fees_usd AS DOUBLE)) THEN NULL ELSE CAST(legal_fees_usd AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(legal_fees_usd AS DOUBLE)) THEN NULL ELSE CAST(legal_fees_usd AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(legal_fees_usd AS DOUBLE)) THEN NULL ELSE CAST(legal_fees_usd AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(legal_fees_usd AS DOUBLE)) THEN NULL ELSE CAST(legal_fees_usd AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(legal_fees_usd AS DOUBLE)) THEN NULL ELSE CAST(legal_fees_usd AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 19 AS o, 'regulatory_fine_usd' AS column_name, CAST(count(CASE WHEN isnan(CAST(regulatory_fine_usd AS DOUBLE)) THEN NULL ELSE CAST(regulatory_fine_usd AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(regulatory_fine_usd AS DOUBLE)) THEN NULL ELSE CAST(regulatory_fine_usd AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(regulatory_fine_usd AS DOUBLE)) THEN NULL ELSE CAST(regulatory_fine_usd AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(regulatory_fine_usd AS DOUBLE)) THEN NULL ELSE CAST(regulatory_fine_usd AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(regulatory_fine_usd AS DOUBLE)) THEN NULL ELSE CAST(regulatory_fine_usd AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(regulatory_fine_usd AS DOUBLE)) THEN NULL ELSE CAST(regulatory_fine_usd AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(regulatory_fine_usd AS DOUBLE)) THEN NULL ELSE CAST(regulatory_fine_usd AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(regulatory_fine_usd AS DOUBLE)) THEN NULL ELSE CAST(regulatory_fine_usd AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(regulatory_fine_usd AS DOUBLE)) THEN NULL ELSE CAST(regulatory_fine_usd AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 20 AS o, 'insurance_payout_usd' AS column_name, CAST(count(CASE WHEN isnan(CAST(insurance_payout_usd AS DOUBLE)) THEN NULL ELSE CAST(insurance_payout_usd AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(insurance_payout_usd AS DOUBLE)) THEN NULL ELSE CAST(insurance_payout_usd AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(insurance_payout_usd AS DOUBLE)) THEN NULL ELSE CAST(insurance_payout_usd AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(insurance_payout_usd AS DOUBLE)) THEN NULL ELSE CAST(insurance_payout_usd AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(insurance_payout_usd AS DOUBLE)) THEN NULL ELSE CAST(insurance_payout_usd AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(insurance_payout_usd AS DOUBLE)) THEN NULL ELSE CAST(insurance_payout_usd AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(insurance_payout_usd AS DOUBLE)) THEN NULL ELSE CAST(insurance_payout_usd AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(insurance_payout_usd AS DOUBLE)) THEN NULL ELSE CAST(insurance_payout_usd AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(insurance_payout_usd AS DOUBLE)) THEN NULL ELSE CAST(insurance_payout_usd AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 21 AS o, 'total_loss_usd' AS column_name, CAST(count(CASE WHEN isnan(CAST(total_loss_usd AS DOUBLE)) THEN NULL ELSE CAST(total_loss_usd AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(total_loss_usd AS DOUBLE)) THEN NULL ELSE CAST(total_loss_usd AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(total_loss_usd AS DOUBLE)) THEN NULL ELSE CAST(total_loss_usd AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(total_loss_usd AS DOUBLE)) THEN NULL ELSE CAST(total_loss_usd AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(total_loss_usd AS DOUBLE)) THEN NULL ELSE CAST(total_loss_usd AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(total_loss_usd AS DOUBLE)) THEN NULL ELSE CAST(total_loss_usd AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(total_loss_usd AS DOUBLE)) THEN NULL ELSE CAST(total_loss_usd AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(total_loss_usd AS DOUBLE)) THEN NULL ELSE CAST(total_loss_usd AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(total_loss_usd AS DOUBLE)) THEN NULL ELSE CAST(total_loss_usd AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 22 AS o, 'total_loss_lower_bound' AS column_name, CAST(count(CASE WHEN isnan(CAST(total_loss_lower_bound AS DOUBLE)) THEN NULL ELSE CAST(total_loss_lower_bound AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(total_loss_lower_bound AS DOUBLE)) THEN NULL ELSE CAST(total_loss_lower_bound AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(total_loss_lower_bound AS DOUBLE)) THEN NULL ELSE CAST(total_loss_lower_bound AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(total_loss_lower_bound AS DOUBLE)) THEN NULL ELSE CAST(total_loss_lower_bound AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(total_loss_lower_bound AS DOUBLE)) THEN NULL ELSE CAST(total_loss_lower_bound AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(total_loss_lower_bound AS DOUBLE)) THEN NULL ELSE CAST(total_loss_lower_bound AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(total_loss_lower_bound AS DOUBLE)) THEN NULL ELSE CAST(total_loss_lower_bound AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(total_loss_lower_bound AS DOUBLE)) THEN NULL ELSE CAST(total_loss_lower_bound AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(total_loss_lower_bound AS DOUBLE)) THEN NULL ELSE CAST(total_loss_lower_bound AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 23 AS o, 'total_loss_upper_bound' AS column_name, CAST(count(CASE WHEN isnan(CAST(total_loss_upper_bound AS DOUBLE)) THEN NULL ELSE CAST(total_loss_upper_bound AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(total_loss_upper_bound AS DOUBLE)) THEN NULL ELSE CAST(total_loss_upper_bound AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(total_loss_upper_bound AS DOUBLE)) THEN NULL ELSE CAST(total_loss_upper_bound AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(total_loss_upper_bound AS DOUBLE)) THEN NULL ELSE CAST(total_loss_upper_bound AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(total_loss_upper_bound AS DOUBLE)) THEN NULL ELSE CAST(total_loss_upper_bound AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(total_loss_upper_bound AS DOUBLE)) THEN NULL ELSE CAST(total_loss_upper_bound AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(total_loss_upper_bound AS DOUBLE)) THEN NULL ELSE CAST(total_loss_upper_bound AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(total_loss_upper_bound AS DOUBLE)) THEN NULL ELSE CAST(total_loss_upper_bound AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(total_loss_upper_bound AS DOUBLE)) THEN NULL ELSE CAST(total_loss_upper_bound AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 24 AS o, 'inflation_adjusted_usd' AS column_name, CAST(count(CASE WHEN isnan(CAST(inflation_adjusted_usd AS DOUBLE)) THEN NULL ELSE CAST(inflation_adjusted_usd AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(inflation_adjusted_usd AS DOUBLE)) THEN NULL ELSE CAST(inflation_adjusted_usd AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(inflation_adjusted_usd AS DOUBLE)) THEN NULL ELSE CAST(inflation_adjusted_usd AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(inflation_adjusted_usd AS DOUBLE)) THEN NULL ELSE CAST(inflation_adjusted_usd AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(inflation_adjusted_usd AS DOUBLE)) THEN NULL ELSE CAST(inflation_adjusted_usd AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(inflation_adjusted_usd AS DOUBLE)) THEN NULL ELSE CAST(inflation_adjusted_usd AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(inflation_adjusted_usd AS DOUBLE)) THEN NULL ELSE CAST(inflation_adjusted_usd AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(inflation_adjusted_usd AS DOUBLE)) THEN NULL ELSE CAST(inflation_adjusted_usd AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(inflation_adjusted_usd AS DOUBLE)) THEN NULL ELSE CAST(inflation_adjusted_usd AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 25 AS o, 'proporcao_seguro' AS column_name, CAST(count(CASE WHEN isnan(CAST(proporcao_seguro AS DOUBLE)) THEN NULL ELSE CAST(proporcao_seguro AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(proporcao_seguro AS DOUBLE)) THEN NULL ELSE CAST(proporcao_seguro AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(proporcao_seguro AS DOUBLE)) THEN NULL ELSE CAST(proporcao_seguro AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(proporcao_seguro AS DOUBLE)) THEN NULL ELSE CAST(proporcao_seguro AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(proporcao_seguro AS DOUBLE)) THEN NULL ELSE CAST(proporcao_seguro AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(proporcao_seguro AS DOUBLE)) THEN NULL ELSE CAST(proporcao_seguro AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(proporcao_seguro AS DOUBLE)) THEN NULL ELSE CAST(proporcao_seguro AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(proporcao_seguro AS DOUBLE)) THEN NULL ELSE CAST(proporcao_seguro AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(proporcao_seguro AS DOUBLE)) THEN NULL ELSE CAST(proporcao_seguro AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 26 AS o, 'flag_resgate_pago' AS column_name, CAST(count(CASE WHEN isnan(CAST(flag_resgate_pago AS DOUBLE)) THEN NULL ELSE CAST(flag_resgate_pago AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(flag_resgate_pago AS DOUBLE)) THEN NULL ELSE CAST(flag_resgate_pago AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(flag_resgate_pago AS DOUBLE)) THEN NULL ELSE CAST(flag_resgate_pago AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(flag_resgate_pago AS DOUBLE)) THEN NULL ELSE CAST(flag_resgate_pago AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(flag_resgate_pago AS DOUBLE)) THEN NULL ELSE CAST(flag_resgate_pago AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(flag_resgate_pago AS DOUBLE)) THEN NULL ELSE CAST(flag_resgate_pago AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(flag_resgate_pago AS DOUBLE)) THEN NULL ELSE CAST(flag_resgate_pago AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(flag_resgate_pago AS DOUBLE)) THEN NULL ELSE CAST(flag_resgate_pago AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(flag_resgate_pago AS DOUBLE)) THEN NULL ELSE CAST(flag_resgate_pago AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 27 AS o, 'price_7d_before' AS column_name, CAST(count(CASE WHEN isnan(CAST(price_7d_before AS DOUBLE)) THEN NULL ELSE CAST(price_7d_before AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(price_7d_before AS DOUBLE)) THEN NULL ELSE CAST(price_7d_before AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(price_7d_before AS DOUBLE)) THEN NULL ELSE CAST(price_7d_before AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(price_7d_before AS DOUBLE)) THEN NULL ELSE CAST(price_7d_before AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(price_7d_before AS DOUBLE)) THEN NULL ELSE CAST(price_7d_before AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(price_7d_before AS DOUBLE)) THEN NULL ELSE CAST(price_7d_before AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(price_7d_before AS DOUBLE)) THEN NULL ELSE CAST(price_7d_before AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(price_7d_before AS DOUBLE)) THEN NULL ELSE CAST(price_7d_before AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(price_7d_before AS DOUBLE)) THEN NULL ELSE CAST(price_7d_before AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 28 AS o, 'price_disclosure_day' AS column_name, CAST(count(CASE WHEN isnan(CAST(price_disclosure_day AS DOUBLE)) THEN NULL ELSE CAST(price_disclosure_day AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(price_disclosure_day AS DOUBLE)) THEN NULL ELSE CAST(price_disclosure_day AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(price_disclosure_day AS DOUBLE)) THEN NULL ELSE CAST(price_disclosure_day AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(price_disclosure_day AS DOUBLE)) THEN NULL ELSE CAST(price_disclosure_day AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(price_disclosure_day AS DOUBLE)) THEN NULL ELSE CAST(price_disclosure_day AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(price_disclosure_day AS DOUBLE)) THEN NULL ELSE CAST(price_disclosure_day AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(price_disclosure_day AS DOUBLE)) THEN NULL ELSE CAST(price_disclosure_day AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(price_disclosure_day AS DOUBLE)) THEN NULL ELSE CAST(price_disclosure_day AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(price_disclosure_day AS DOUBLE)) THEN NULL ELSE CAST(price_disclosure_day AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 29 AS o, 'price_1d_after' AS column_name, CAST(count(CASE WHEN isnan(CAST(price_1d_after AS DOUBLE)) THEN NULL ELSE CAST(price_1d_after AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(price_1d_after AS DOUBLE)) THEN NULL ELSE CAST(price_1d_after AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(price_1d_after AS DOUBLE)) THEN NULL ELSE CAST(price_1d_after AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(price_1d_after AS DOUBLE)) THEN NULL ELSE CAST(price_1d_after AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(price_1d_after AS DOUBLE)) THEN NULL ELSE CAST(price_1d_after AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(price_1d_after AS DOUBLE)) THEN NULL ELSE CAST(price_1d_after AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(price_1d_after AS DOUBLE)) THEN NULL ELSE CAST(price_1d_after AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(price_1d_after AS DOUBLE)) THEN NULL ELSE CAST(price_1d_after AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(price_1d_after AS DOUBLE)) THEN NULL ELSE CAST(price_1d_after AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 30 AS o, 'price_7d_after' AS column_name, CAST(count(CASE WHEN isnan(CAST(price_7d_after AS DOUBLE)) THEN NULL ELSE CAST(price_7d_after AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(price_7d_after AS DOUBLE)) THEN NULL ELSE CAST(price_7d_after AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(price_7d_after AS DOUBLE)) THEN NULL ELSE CAST(price_7d_after AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(price_7d_after AS DOUBLE)) THEN NULL ELSE CAST(price_7d_after AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(price_7d_after AS DOUBLE)) THEN NULL ELSE CAST(price_7d_after AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(price_7d_after AS DOUBLE)) THEN NULL ELSE CAST(price_7d_after AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(price_7d_after AS DOUBLE)) THEN NULL ELSE CAST(price_7d_after AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(price_7d_after AS DOUBLE)) THEN NULL ELSE CAST(price_7d_after AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(price_7d_after AS DOUBLE)) THEN NULL ELSE CAST(price_7d_after AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 31 AS o, 'price_30d_after' AS column_name, CAST(count(CASE WHEN isnan(CAST(price_30d_after AS DOUBLE)) THEN NULL ELSE CAST(price_30d_after AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(price_30d_after AS DOUBLE)) THEN NULL ELSE CAST(price_30d_after AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(price_30d_after AS DOUBLE)) THEN NULL ELSE CAST(price_30d_after AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(price_30d_after AS DOUBLE)) THEN NULL ELSE CAST(price_30d_after AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(price_30d_after AS DOUBLE)) THEN NULL ELSE CAST(price_30d_after AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(price_30d_after AS DOUBLE)) THEN NULL ELSE CAST(price_30d_after AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(price_30d_after AS DOUBLE)) THEN NULL ELSE CAST(price_30d_after AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(price_30d_after AS DOUBLE)) THEN NULL ELSE CAST(price_30d_after AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(price_30d_after AS DOUBLE)) THEN NULL ELSE CAST(price_30d_after AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 32 AS o, 'volume_avg_30d_baseline' AS column_name, CAST(count(CASE WHEN isnan(CAST(volume_avg_30d_baseline AS DOUBLE)) THEN NULL ELSE CAST(volume_avg_30d_baseline AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(volume_avg_30d_baseline AS DOUBLE)) THEN NULL ELSE CAST(volume_avg_30d_baseline AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(volume_avg_30d_baseline AS DOUBLE)) THEN NULL ELSE CAST(volume_avg_30d_baseline AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(volume_avg_30d_baseline AS DOUBLE)) THEN NULL ELSE CAST(volume_avg_30d_baseline AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(volume_avg_30d_baseline AS DOUBLE)) THEN NULL ELSE CAST(volume_avg_30d_baseline AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(volume_avg_30d_baseline AS DOUBLE)) THEN NULL ELSE CAST(volume_avg_30d_baseline AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(volume_avg_30d_baseline AS DOUBLE)) THEN NULL ELSE CAST(volume_avg_30d_baseline AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(volume_avg_30d_baseline AS DOUBLE)) THEN NULL ELSE CAST(volume_avg_30d_baseline AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(volume_avg_30d_baseline AS DOUBLE)) THEN NULL ELSE CAST(volume_avg_30d_baseline AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 33 AS o, 'volume_disclosure_day' AS column_name, CAST(count(CASE WHEN isnan(CAST(volume_disclosure_day AS DOUBLE)) THEN NULL ELSE CAST(volume_disclosure_day AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(volume_disclosure_day AS DOUBLE)) THEN NULL ELSE CAST(volume_disclosure_day AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(volume_disclosure_day AS DOUBLE)) THEN NULL ELSE CAST(volume_disclosure_day AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(volume_disclosure_day AS DOUBLE)) THEN NULL ELSE CAST(volume_disclosure_day AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(volume_disclosure_day AS DOUBLE)) THEN NULL ELSE CAST(volume_disclosure_day AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(volume_disclosure_day AS DOUBLE)) THEN NULL ELSE CAST(volume_disclosure_day AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(volume_disclosure_day AS DOUBLE)) THEN NULL ELSE CAST(volume_disclosure_day AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(volume_disclosure_day AS DOUBLE)) THEN NULL ELSE CAST(volume_disclosure_day AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(volume_disclosure_day AS DOUBLE)) THEN NULL ELSE CAST(volume_disclosure_day AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 34 AS o, 'sector_return_same_period' AS column_name, CAST(count(CASE WHEN isnan(CAST(sector_return_same_period AS DOUBLE)) THEN NULL ELSE CAST(sector_return_same_period AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(sector_return_same_period AS DOUBLE)) THEN NULL ELSE CAST(sector_return_same_period AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(sector_return_same_period AS DOUBLE)) THEN NULL ELSE CAST(sector_return_same_period AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(sector_return_same_period AS DOUBLE)) THEN NULL ELSE CAST(sector_return_same_period AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(sector_return_same_period AS DOUBLE)) THEN NULL ELSE CAST(sector_return_same_period AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(sector_return_same_period AS DOUBLE)) THEN NULL ELSE CAST(sector_return_same_period AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(sector_return_same_period AS DOUBLE)) THEN NULL ELSE CAST(sector_return_same_period AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(sector_return_same_period AS DOUBLE)) THEN NULL ELSE CAST(sector_return_same_period AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(sector_return_same_period AS DOUBLE)) THEN NULL ELSE CAST(sector_return_same_period AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 35 AS o, 'abnormal_return_1d' AS column_name, CAST(count(CASE WHEN isnan(CAST(abnormal_return_1d AS DOUBLE)) THEN NULL ELSE CAST(abnormal_return_1d AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(abnormal_return_1d AS DOUBLE)) THEN NULL ELSE CAST(abnormal_return_1d AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(abnormal_return_1d AS DOUBLE)) THEN NULL ELSE CAST(abnormal_return_1d AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(abnormal_return_1d AS DOUBLE)) THEN NULL ELSE CAST(abnormal_return_1d AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(abnormal_return_1d AS DOUBLE)) THEN NULL ELSE CAST(abnormal_return_1d AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(abnormal_return_1d AS DOUBLE)) THEN NULL ELSE CAST(abnormal_return_1d AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(abnormal_return_1d AS DOUBLE)) THEN NULL ELSE CAST(abnormal_return_1d AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(abnormal_return_1d AS DOUBLE)) THEN NULL ELSE CAST(abnormal_return_1d AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(abnormal_return_1d AS DOUBLE)) THEN NULL ELSE CAST(abnormal_return_1d AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 36 AS o, 'abnormal_return_7d' AS column_name, CAST(count(CASE WHEN isnan(CAST(abnormal_return_7d AS DOUBLE)) THEN NULL ELSE CAST(abnormal_return_7d AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(abnormal_return_7d AS DOUBLE)) THEN NULL ELSE CAST(abnormal_return_7d AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(abnormal_return_7d AS DOUBLE)) THEN NULL ELSE CAST(abnormal_return_7d AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(abnormal_return_7d AS DOUBLE)) THEN NULL ELSE CAST(abnormal_return_7d AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(abnormal_return_7d AS DOUBLE)) THEN NULL ELSE CAST(abnormal_return_7d AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(abnormal_return_7d AS DOUBLE)) THEN NULL ELSE CAST(abnormal_return_7d AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(abnormal_return_7d AS DOUBLE)) THEN NULL ELSE CAST(abnormal_return_7d AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(abnormal_return_7d AS DOUBLE)) THEN NULL ELSE CAST(abnormal_return_7d AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(abnormal_return_7d AS DOUBLE)) THEN NULL ELSE CAST(abnormal_return_7d AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 37 AS o, 'abnormal_return_30d' AS column_name, CAST(count(CASE WHEN isnan(CAST(abnormal_return_30d AS DOUBLE)) THEN NULL ELSE CAST(abnormal_return_30d AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(abnormal_return_30d AS DOUBLE)) THEN NULL ELSE CAST(abnormal_return_30d AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(abnormal_return_30d AS DOUBLE)) THEN NULL ELSE CAST(abnormal_return_30d AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(abnormal_return_30d AS DOUBLE)) THEN NULL ELSE CAST(abnormal_return_30d AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(abnormal_return_30d AS DOUBLE)) THEN NULL ELSE CAST(abnormal_return_30d AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(abnormal_return_30d AS DOUBLE)) THEN NULL ELSE CAST(abnormal_return_30d AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(abnormal_return_30d AS DOUBLE)) THEN NULL ELSE CAST(abnormal_return_30d AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(abnormal_return_30d AS DOUBLE)) THEN NULL ELSE CAST(abnormal_return_30d AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(abnormal_return_30d AS DOUBLE)) THEN NULL ELSE CAST(abnormal_return_30d AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 38 AS o, 'car_neg1_to_pos1' AS column_name, CAST(count(CASE WHEN isnan(CAST(car_neg1_to_pos1 AS DOUBLE)) THEN NULL ELSE CAST(car_neg1_to_pos1 AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(car_neg1_to_pos1 AS DOUBLE)) THEN NULL ELSE CAST(car_neg1_to_pos1 AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(car_neg1_to_pos1 AS DOUBLE)) THEN NULL ELSE CAST(car_neg1_to_pos1 AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(car_neg1_to_pos1 AS DOUBLE)) THEN NULL ELSE CAST(car_neg1_to_pos1 AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(car_neg1_to_pos1 AS DOUBLE)) THEN NULL ELSE CAST(car_neg1_to_pos1 AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(car_neg1_to_pos1 AS DOUBLE)) THEN NULL ELSE CAST(car_neg1_to_pos1 AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(car_neg1_to_pos1 AS DOUBLE)) THEN NULL ELSE CAST(car_neg1_to_pos1 AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(car_neg1_to_pos1 AS DOUBLE)) THEN NULL ELSE CAST(car_neg1_to_pos1 AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(car_neg1_to_pos1 AS DOUBLE)) THEN NULL ELSE CAST(car_neg1_to_pos1 AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 39 AS o, 'car_0_to_7' AS column_name, CAST(count(CASE WHEN isnan(CAST(car_0_to_7 AS DOUBLE)) THEN NULL ELSE CAST(car_0_to_7 AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(car_0_to_7 AS DOUBLE)) THEN NULL ELSE CAST(car_0_to_7 AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(car_0_to_7 AS DOUBLE)) THEN NULL ELSE CAST(car_0_to_7 AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(car_0_to_7 AS DOUBLE)) THEN NULL ELSE CAST(car_0_to_7 AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(car_0_to_7 AS DOUBLE)) THEN NULL ELSE CAST(car_0_to_7 AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(car_0_to_7 AS DOUBLE)) THEN NULL ELSE CAST(car_0_to_7 AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(car_0_to_7 AS DOUBLE)) THEN NULL ELSE CAST(car_0_to_7 AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(car_0_to_7 AS DOUBLE)) THEN NULL ELSE CAST(car_0_to_7 AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(car_0_to_7 AS DOUBLE)) THEN NULL ELSE CAST(car_0_to_7 AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 40 AS o, 'car_0_to_30' AS column_name, CAST(count(CASE WHEN isnan(CAST(car_0_to_30 AS DOUBLE)) THEN NULL ELSE CAST(car_0_to_30 AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(car_0_to_30 AS DOUBLE)) THEN NULL ELSE CAST(car_0_to_30 AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(car_0_to_30 AS DOUBLE)) THEN NULL ELSE CAST(car_0_to_30 AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(car_0_to_30 AS DOUBLE)) THEN NULL ELSE CAST(car_0_to_30 AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(car_0_to_30 AS DOUBLE)) THEN NULL ELSE CAST(car_0_to_30 AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(car_0_to_30 AS DOUBLE)) THEN NULL ELSE CAST(car_0_to_30 AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(car_0_to_30 AS DOUBLE)) THEN NULL ELSE CAST(car_0_to_30 AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(car_0_to_30 AS DOUBLE)) THEN NULL ELSE CAST(car_0_to_30 AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(car_0_to_30 AS DOUBLE)) THEN NULL ELSE CAST(car_0_to_30 AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 41 AS o, 'car_0_to_90' AS column_name, CAST(count(CASE WHEN isnan(CAST(car_0_to_90 AS DOUBLE)) THEN NULL ELSE CAST(car_0_to_90 AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(car_0_to_90 AS DOUBLE)) THEN NULL ELSE CAST(car_0_to_90 AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(car_0_to_90 AS DOUBLE)) THEN NULL ELSE CAST(car_0_to_90 AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(car_0_to_90 AS DOUBLE)) THEN NULL ELSE CAST(car_0_to_90 AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(car_0_to_90 AS DOUBLE)) THEN NULL ELSE CAST(car_0_to_90 AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(car_0_to_90 AS DOUBLE)) THEN NULL ELSE CAST(car_0_to_90 AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(car_0_to_90 AS DOUBLE)) THEN NULL ELSE CAST(car_0_to_90 AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(car_0_to_90 AS DOUBLE)) THEN NULL ELSE CAST(car_0_to_90 AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(car_0_to_90 AS DOUBLE)) THEN NULL ELSE CAST(car_0_to_90 AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 42 AS o, 't_statistic_1d' AS column_name, CAST(count(CASE WHEN isnan(CAST(t_statistic_1d AS DOUBLE)) THEN NULL ELSE CAST(t_statistic_1d AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(t_statistic_1d AS DOUBLE)) THEN NULL ELSE CAST(t_statistic_1d AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(t_statistic_1d AS DOUBLE)) THEN NULL ELSE CAST(t_statistic_1d AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(t_statistic_1d AS DOUBLE)) THEN NULL ELSE CAST(t_statistic_1d AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(t_statistic_1d AS DOUBLE)) THEN NULL ELSE CAST(t_statistic_1d AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(t_statistic_1d AS DOUBLE)) THEN NULL ELSE CAST(t_statistic_1d AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(t_statistic_1d AS DOUBLE)) THEN NULL ELSE CAST(t_statistic_1d AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(t_statistic_1d AS DOUBLE)) THEN NULL ELSE CAST(t_statistic_1d AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(t_statistic_1d AS DOUBLE)) THEN NULL ELSE CAST(t_statistic_1d AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 43 AS o, 'p_value_1d' AS column_name, CAST(count(CASE WHEN isnan(CAST(p_value_1d AS DOUBLE)) THEN NULL ELSE CAST(p_value_1d AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(p_value_1d AS DOUBLE)) THEN NULL ELSE CAST(p_value_1d AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(p_value_1d AS DOUBLE)) THEN NULL ELSE CAST(p_value_1d AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(p_value_1d AS DOUBLE)) THEN NULL ELSE CAST(p_value_1d AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(p_value_1d AS DOUBLE)) THEN NULL ELSE CAST(p_value_1d AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(p_value_1d AS DOUBLE)) THEN NULL ELSE CAST(p_value_1d AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(p_value_1d AS DOUBLE)) THEN NULL ELSE CAST(p_value_1d AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(p_value_1d AS DOUBLE)) THEN NULL ELSE CAST(p_value_1d AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(p_value_1d AS DOUBLE)) THEN NULL ELSE CAST(p_value_1d AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 44 AS o, 't_statistic_30d' AS column_name, CAST(count(CASE WHEN isnan(CAST(t_statistic_30d AS DOUBLE)) THEN NULL ELSE CAST(t_statistic_30d AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(t_statistic_30d AS DOUBLE)) THEN NULL ELSE CAST(t_statistic_30d AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(t_statistic_30d AS DOUBLE)) THEN NULL ELSE CAST(t_statistic_30d AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(t_statistic_30d AS DOUBLE)) THEN NULL ELSE CAST(t_statistic_30d AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(t_statistic_30d AS DOUBLE)) THEN NULL ELSE CAST(t_statistic_30d AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(t_statistic_30d AS DOUBLE)) THEN NULL ELSE CAST(t_statistic_30d AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(t_statistic_30d AS DOUBLE)) THEN NULL ELSE CAST(t_statistic_30d AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(t_statistic_30d AS DOUBLE)) THEN NULL ELSE CAST(t_statistic_30d AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(t_statistic_30d AS DOUBLE)) THEN NULL ELSE CAST(t_statistic_30d AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 45 AS o, 'p_value_30d' AS column_name, CAST(count(CASE WHEN isnan(CAST(p_value_30d AS DOUBLE)) THEN NULL ELSE CAST(p_value_30d AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(p_value_30d AS DOUBLE)) THEN NULL ELSE CAST(p_value_30d AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(p_value_30d AS DOUBLE)) THEN NULL ELSE CAST(p_value_30d AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(p_value_30d AS DOUBLE)) THEN NULL ELSE CAST(p_value_30d AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(p_value_30d AS DOUBLE)) THEN NULL ELSE CAST(p_value_30d AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(p_value_30d AS DOUBLE)) THEN NULL ELSE CAST(p_value_30d AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(p_value_30d AS DOUBLE)) THEN NULL ELSE CAST(p_value_30d AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(p_value_30d AS DOUBLE)) THEN NULL ELSE CAST(p_value_30d AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(p_value_30d AS DOUBLE)) THEN NULL ELSE CAST(p_value_30d AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 46 AS o, 'market_cap_at_disclosure' AS column_name, CAST(count(CASE WHEN isnan(CAST(market_cap_at_disclosure AS DOUBLE)) THEN NULL ELSE CAST(market_cap_at_disclosure AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(market_cap_at_disclosure AS DOUBLE)) THEN NULL ELSE CAST(market_cap_at_disclosure AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(market_cap_at_disclosure AS DOUBLE)) THEN NULL ELSE CAST(market_cap_at_disclosure AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(market_cap_at_disclosure AS DOUBLE)) THEN NULL ELSE CAST(market_cap_at_disclosure AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(market_cap_at_disclosure AS DOUBLE)) THEN NULL ELSE CAST(market_cap_at_disclosure AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(market_cap_at_disclosure AS DOUBLE)) THEN NULL ELSE CAST(market_cap_at_disclosure AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(market_cap_at_disclosure AS DOUBLE)) THEN NULL ELSE CAST(market_cap_at_disclosure AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(market_cap_at_disclosure AS DOUBLE)) THEN NULL ELSE CAST(market_cap_at_disclosure AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(market_cap_at_disclosure AS DOUBLE)) THEN NULL ELSE CAST(market_cap_at_disclosure AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 47 AS o, 'volume_ratio_disclosure' AS column_name, CAST(count(CASE WHEN isnan(CAST(volume_ratio_disclosure AS DOUBLE)) THEN NULL ELSE CAST(volume_ratio_disclosure AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(volume_ratio_disclosure AS DOUBLE)) THEN NULL ELSE CAST(volume_ratio_disclosure AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(volume_ratio_disclosure AS DOUBLE)) THEN NULL ELSE CAST(volume_ratio_disclosure AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(volume_ratio_disclosure AS DOUBLE)) THEN NULL ELSE CAST(volume_ratio_disclosure AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(volume_ratio_disclosure AS DOUBLE)) THEN NULL ELSE CAST(volume_ratio_disclosure AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(volume_ratio_disclosure AS DOUBLE)) THEN NULL ELSE CAST(volume_ratio_disclosure AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(volume_ratio_disclosure AS DOUBLE)) THEN NULL ELSE CAST(volume_ratio_disclosure AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(volume_ratio_disclosure AS DOUBLE)) THEN NULL ELSE CAST(volume_ratio_disclosure AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(volume_ratio_disclosure AS DOUBLE)) THEN NULL ELSE CAST(volume_ratio_disclosure AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 48 AS o, 'pre_incident_volatility_30d' AS column_name, CAST(count(CASE WHEN isnan(CAST(pre_incident_volatility_30d AS DOUBLE)) THEN NULL ELSE CAST(pre_incident_volatility_30d AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(pre_incident_volatility_30d AS DOUBLE)) THEN NULL ELSE CAST(pre_incident_volatility_30d AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(pre_incident_volatility_30d AS DOUBLE)) THEN NULL ELSE CAST(pre_incident_volatility_30d AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(pre_incident_volatility_30d AS DOUBLE)) THEN NULL ELSE CAST(pre_incident_volatility_30d AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(pre_incident_volatility_30d AS DOUBLE)) THEN NULL ELSE CAST(pre_incident_volatility_30d AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(pre_incident_volatility_30d AS DOUBLE)) THEN NULL ELSE CAST(pre_incident_volatility_30d AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(pre_incident_volatility_30d AS DOUBLE)) THEN NULL ELSE CAST(pre_incident_volatility_30d AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(pre_incident_volatility_30d AS DOUBLE)) THEN NULL ELSE CAST(pre_incident_volatility_30d AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(pre_incident_volatility_30d AS DOUBLE)) THEN NULL ELSE CAST(pre_incident_volatility_30d AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 49 AS o, 'post_incident_volatility_30d' AS column_name, CAST(count(CASE WHEN isnan(CAST(post_incident_volatility_30d AS DOUBLE)) THEN NULL ELSE CAST(post_incident_volatility_30d AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(post_incident_volatility_30d AS DOUBLE)) THEN NULL ELSE CAST(post_incident_volatility_30d AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(post_incident_volatility_30d AS DOUBLE)) THEN NULL ELSE CAST(post_incident_volatility_30d AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(post_incident_volatility_30d AS DOUBLE)) THEN NULL ELSE CAST(post_incident_volatility_30d AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(post_incident_volatility_30d AS DOUBLE)) THEN NULL ELSE CAST(post_incident_volatility_30d AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(post_incident_volatility_30d AS DOUBLE)) THEN NULL ELSE CAST(post_incident_volatility_30d AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(post_incident_volatility_30d AS DOUBLE)) THEN NULL ELSE CAST(post_incident_volatility_30d AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(post_incident_volatility_30d AS DOUBLE)) THEN NULL ELSE CAST(post_incident_volatility_30d AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(post_incident_volatility_30d AS DOUBLE)) THEN NULL ELSE CAST(post_incident_volatility_30d AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 50 AS o, 'days_to_price_recovery' AS column_name, CAST(count(CASE WHEN isnan(CAST(days_to_price_recovery AS DOUBLE)) THEN NULL ELSE CAST(days_to_price_recovery AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(days_to_price_recovery AS DOUBLE)) THEN NULL ELSE CAST(days_to_price_recovery AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(days_to_price_recovery AS DOUBLE)) THEN NULL ELSE CAST(days_to_price_recovery AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(days_to_price_recovery AS DOUBLE)) THEN NULL ELSE CAST(days_to_price_recovery AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(days_to_price_recovery AS DOUBLE)) THEN NULL ELSE CAST(days_to_price_recovery AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(days_to_price_recovery AS DOUBLE)) THEN NULL ELSE CAST(days_to_price_recovery AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(days_to_price_recovery AS DOUBLE)) THEN NULL ELSE CAST(days_to_price_recovery AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(days_to_price_recovery AS DOUBLE)) THEN NULL ELSE CAST(days_to_price_recovery AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(days_to_price_recovery AS DOUBLE)) THEN NULL ELSE CAST(days_to_price_recovery AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 51 AS o, 'flag_queda_acentuada' AS column_name, CAST(count(CASE WHEN isnan(CAST(flag_queda_acentuada AS DOUBLE)) THEN NULL ELSE CAST(flag_queda_acentuada AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(flag_queda_acentuada AS DOUBLE)) THEN NULL ELSE CAST(flag_queda_acentuada AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(flag_queda_acentuada AS DOUBLE)) THEN NULL ELSE CAST(flag_queda_acentuada AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(flag_queda_acentuada AS DOUBLE)) THEN NULL ELSE CAST(flag_queda_acentuada AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(flag_queda_acentuada AS DOUBLE)) THEN NULL ELSE CAST(flag_queda_acentuada AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(flag_queda_acentuada AS DOUBLE)) THEN NULL ELSE CAST(flag_queda_acentuada AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(flag_queda_acentuada AS DOUBLE)) THEN NULL ELSE CAST(flag_queda_acentuada AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(flag_queda_acentuada AS DOUBLE)) THEN NULL ELSE CAST(flag_queda_acentuada AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(flag_queda_acentuada AS DOUBLE)) THEN NULL ELSE CAST(flag_queda_acentuada AS DOUBLE) END) AS max FROM silver_master
UNION ALL SELECT 52 AS o, 'aumento_volatilidade' AS column_name, CAST(count(CASE WHEN isnan(CAST(aumento_volatilidade AS DOUBLE)) THEN NULL ELSE CAST(aumento_volatilidade AS DOUBLE) END) AS BIGINT) AS n, avg(CASE WHEN isnan(CAST(aumento_volatilidade AS DOUBLE)) THEN NULL ELSE CAST(aumento_volatilidade AS DOUBLE) END) AS mean, CASE WHEN count(CASE WHEN isnan(CAST(aumento_volatilidade AS DOUBLE)) THEN NULL ELSE CAST(aumento_volatilidade AS DOUBLE) END) >= 2 THEN stddev_samp(CASE WHEN isnan(CAST(aumento_volatilidade AS DOUBLE)) THEN NULL ELSE CAST(aumento_volatilidade AS DOUBLE) END) END AS std, min(CASE WHEN isnan(CAST(aumento_volatilidade AS DOUBLE)) THEN NULL ELSE CAST(aumento_volatilidade AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST(aumento_volatilidade AS DOUBLE)) THEN NULL ELSE CAST(aumento_volatilidade AS DOUBLE) END, 0.25) AS q25, quantile_cont(CASE WHEN isnan(CAST(aumento_volatilidade AS DOUBLE)) THEN NULL ELSE CAST(aumento_volatilidade AS DOUBLE) END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(CAST(aumento_volatilidade AS DOUBLE)) THEN NULL ELSE CAST(aumento_volatilidade AS DOUBLE) END, 0.75) AS q75, max(CASE WHEN isnan(CAST(aumento_volatilidade AS DOUBLE)) THEN NULL ELSE CAST(aumento_volatilidade AS DOUBLE) END) AS max FROM silver_master
)
-- query: rule_key_integrity
SELECT dataset, rule_id, severity, CASE WHEN affected_records = 0 THEN 'PASS' WHEN severity = 'critical' THEN 'FAIL' ELSE 'WARN' END AS status, affected_records
FROM rule_counts
WHERE rule_id IN ('pk_not_null', 'pk_unique')
-- query: rule_full_row_duplicates
SELECT dataset, rule_id, severity, CASE WHEN affected_records = 0 THEN 'PASS' WHEN severity = 'critical' THEN 'FAIL' ELSE 'WARN' END AS status, affected_records
FROM rule_counts
WHERE rule_id IN ('full_row_duplicates')
-- query: rule_date_parse
SELECT dataset, rule_id, severity, CASE WHEN affected_records = 0 THEN 'PASS' WHEN severity = 'critical' THEN 'FAIL' ELSE 'WARN' END AS status, affected_records
FROM rule_counts
WHERE rule_id IN ('date_parse_incident_date', 'date_parse_discovery_date', 'date_parse_disclosure_date', 'date_parse_created_at', 'date_parse_updated_at')
-- query: rule_high_missing_columns
SELECT dataset, rule_id, severity, CASE WHEN affected_records = 0 THEN 'PASS' WHEN severity = 'critical' THEN 'FAIL' ELSE 'WARN' END AS status, affected_records
FROM rule_counts
WHERE rule_id IN ('high_missing_columns')
-- query: rule_country_iso2
SELECT dataset, rule_id, severity, CASE WHEN affected_records = 0 THEN 'PASS' WHEN severity = 'critical' THEN 'FAIL' ELSE 'WARN' END AS status, affected_records
FROM rule_counts
WHERE rule_id IN ('country_hq_iso2')
-- query: rule_category_domains
SELECT dataset, rule_id, severity, CASE WHEN affected_records = 0 THEN 'PASS' WHEN severity = 'critical' THEN 'FAIL' ELSE 'WARN' END AS status, affected_records
FROM rule_counts
WHERE rule_id IN ('attack_vector_domain', 'attribution_confidence_domain')
-- query: rule_date_order
SELECT dataset, rule_id, severity, CASE WHEN affected_records = 0 THEN 'PASS' WHEN severity = 'critical' THEN 'FAIL' ELSE 'WARN' END AS status, affected_records
FROM rule_counts
WHERE rule_id IN ('discovery_after_incident', 'disclosure_after_discovery', 'insurance_lte_total')
-- query: rule_value_ranges
SELECT dataset, rule_id, severity, CASE WHEN affected_records = 0 THEN 'PASS' WHEN severity = 'critical' THEN 'FAIL' ELSE 'WARN' END AS status, affected_records
FROM rule_counts
WHERE rule_id IN ('quality_score_range', 'p_values_between_0_1', 'total_inside_bounds')
-- query: rule_non_negative
SELECT dataset, rule_id, severity, CASE WHEN affected_records = 0 THEN 'PASS' WHEN severity = 'critical' THEN 'FAIL' ELSE 'WARN' END AS status, affected_records
FROM rule_counts
WHERE rule_id IN ('non_negative_numeric', 'non_negative_prices', 'volume_ratio_non_negative')
-- query: rule_foreign_keys
SELECT dataset, rule_id, severity, CASE WHEN affected_records = 0 THEN 'PASS' WHEN severity = 'critical' THEN 'FAIL' ELSE 'WARN' END AS status, affected_records
FROM rule_counts
WHERE rule_id IN ('fk_incident_exists')
-- query: quality_rule_summary
SELECT status, CAST(count(*) AS BIGINT) AS rules FROM (SELECT dataset, rule_id, severity, CASE WHEN affected_records = 0 THEN 'PASS' WHEN severity = 'critical' THEN 'FAIL' ELSE 'WARN' END AS status, affected_records
FROM rule_counts
WHERE rule_id IN ('attack_vector_domain', 'attribution_confidence_domain', 'country_hq_iso2', 'date_parse_created_at', 'date_parse_disclosure_date', 'date_parse_discovery_date', 'date_parse_incident_date', 'date_parse_updated_at', 'disclosure_after_discovery', 'discovery_after_incident', 'fk_incident_exists', 'full_row_duplicates', 'high_missing_columns', 'insurance_lte_total', 'non_negative_numeric', 'non_negative_prices', 'p_values_between_0_1', 'pk_not_null', 'pk_unique', 'quality_score_range', 'total_inside_bounds', 'volume_ratio_non_negative')) GROUP BY status
-- query: sector_monthly_loss_trend
SELECT coalesce(n.sector_name, m.industry_primary) AS setor, date_trunc('month', m.incident_date) AS mes,
  CAST(count(*) AS BIGINT) AS incidents, CAST(count(m.direct_loss_usd) AS BIGINT) AS loss_n, median(m.direct_loss_usd) AS mediana_perda
FROM silver_master m LEFT JOIN naics_sectors n ON m.industry_primary = n.naics_code
WHERE m.incident_date IS NOT NULL
GROUP BY ALL
-- query: threat_actor_activity
SELECT attributed_group, CAST(count(*) AS BIGINT) AS incidents, CAST(count(DISTINCT company_name) AS BIGINT) AS victims,
  min(incident_date) AS first_incident, max(incident_date) AS last_incident,
  median(CASE WHEN isnan(downtime_hours) THEN NULL ELSE downtime_hours END) AS mediana_downtime,
  round_even(avg(CAST(flag_ransomware AS DOUBLE)) * 10000, 0) / 10000 AS ransomware_share
FROM silver_incidents
WHERE attributed_group IS NOT NULL AND attributed_group <> 'nao_informado'
GROUP BY attributed_group
-- query: silver_master_ml
SELECT * FROM silver_master_ml
-- query: ordinal_encode
SELECT incident_id,
  CAST(coalesce(list_position(['phishing', 'ddos', 'malware', 'trojan', 'data_breach', 'supply_chain', 'backdoor', 'apt', 'ransomware'], attack_vector_primary), 0) - 1 AS INTEGER) AS attack_vector_primary,
  CAST(coalesce(list_position(['unknown', 'suspected', 'probable', 'confirmed'], attribution_confidence), 0) - 1 AS INTEGER) AS attribution_confidence,
  CAST(coalesce(list_position(['micro', 'pequena', 'media', 'grande'], porte_empresa), 0) - 1 AS INTEGER) AS porte_empresa
FROM silver_master_ml
-- query: stratified_split
SELECT incident_id, CAST(flag_alto_impacto AS INTEGER) AS flag_alto_impacto, split FROM ml_split
-- query: class_balance
SELECT dataset, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE flag_alto_impacto = 0) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE flag_alto_impacto = 1) AS BIGINT) AS positives,
  round_even(count(*) FILTER (WHERE flag_alto_impacto = 1) * 10000.0 / count(*), 0) / 10000 AS positive_share
FROM (SELECT 'full' AS dataset, flag_alto_impacto FROM ml_split UNION ALL SELECT split, flag_alto_impacto FROM ml_split)
GROUP BY dataset
-- query: leakage_checklist
SELECT p.dataset, p.column_name, p.action, m.column_name IS NOT NULL AS present, coalesce(m.dropped, false) AS dropped
FROM leakage_policy p LEFT JOIN (VALUES ('incident_id', false), ('company_name', false), ('company_revenue_usd', false), ('country_hq', false), ('industry_primary', false), ('industry_secondary', false), ('employee_count', false), ('is_public_company', false), ('stock_ticker', false), ('incident_date', false), ('incident_date_estimated', false), ('discovery_date', true), ('disclosure_date', true), ('attack_vector_primary', false), ('attack_vector_secondary', false), ('attack_chain', false), ('attributed_group', false), ('attribution_confidence', false), ('data_compromised_records', true), ('data_type', false), ('systems_affected', false), ('downtime_hours', true), ('data_source_primary', false), ('data_source_secondary', false), ('data_source_type', false), ('confidence_tier', false), ('quality_score', true), ('quality_grade', true), ('review_flag', true), ('notes', false), ('created_at', true), ('updated_at', true), ('ano_incidente', false), ('mes_incidente', false), ('trimestre_incidente', false), ('dias_ate_descoberta', true), ('dias_ate_divulgacao', true), ('flag_ransomware', false), ('porte_empresa', false), ('flag_atribuicao_conhecida', false), ('flag_alto_impacto', false), ('direct_loss_usd', true), ('direct_loss_method', false), ('ransom_demanded_usd', true), ('ransom_paid_usd', true), ('ransom_source', false), ('recovery_cost_usd', true), ('legal_fees_usd', true), ('regulatory_fine_usd', true), ('insurance_payout_usd', true), ('total_loss_usd', true), ('total_loss_method', true), ('total_loss_lower_bound', true), ('total_loss_upper_bound', true), ('inflation_adjusted_usd', true), ('cpi_index_used', false), ('notes_fin', true), ('created_at_fin', true), ('updated_at_fin', true), ('proporcao_seguro', true), ('flag_resgate_pago', true), ('stock_ticker_mkt', true), ('price_7d_before', false), ('price_disclosure_day', true), ('price_1d_after', true), ('price_7d_after', true), ('price_30d_after', true), ('volume_avg_30d_baseline', false), ('volume_disclosure_day', true), ('sector_index', false), ('sector_return_same_period', true), ('abnormal_return_1d', true), ('abnormal_return_7d', true), ('abnormal_return_30d', true), ('car_neg1_to_pos1', true), ('car_0_to_7', true), ('car_0_to_30', true), ('car_0_to_90', true), ('t_statistic_1d', true), ('p_value_1d', true), ('t_statistic_30d', true), ('p_value_30d', true), ('earnings_announcement_within_7d', false), ('market_cap_at_disclosure', true), ('volume_ratio_disclosure', true), ('pre_incident_volatility_30d', false), ('post_incident_volatility_30d', true), ('days_to_price_recovery', true), ('notes_mkt', true), ('created_at_mkt', true), ('updated_at_mkt', true), ('flag_queda_acentuada', true), ('aumento_volatilidade', true)) m(column_name, dropped) ON p.column_name = m.column_name
-- query: feature_role_selection
SELECT column_name, role FROM (VALUES ('attack_vector_primary', 'ordinal'), ('attribution_confidence', 'ordinal'), ('porte_empresa', 'ordinal'), ('industry_primary', 'onehot'), ('data_source_type', 'onehot'), ('data_type', 'onehot'), ('company_revenue_usd', 'capped_scaled'), ('employee_count', 'capped_scaled'), ('price_7d_before', 'scaled'), ('volume_avg_30d_baseline', 'scaled'), ('pre_incident_volatility_30d', 'scaled'), ('is_public_company', 'boolean'), ('incident_date_estimated', 'boolean'), ('earnings_announcement_within_7d', 'boolean'), ('flag_ransomware', 'boolean'), ('flag_atribuicao_conhecida', 'boolean'), ('ano_incidente', 'passthrough'), ('mes_incidente', 'passthrough'), ('trimestre_incidente', 'passthrough'), ('confidence_tier', 'passthrough'), ('flag_alto_impacto', 'label')) v(column_name, role)
-- query: table_summary
SELECT 'raw' AS layer, 'incidents_master' AS dataset, CAST(count(*) AS BIGINT) AS rows, CAST(32 AS INTEGER) AS columns, CAST(count(*) FILTER (WHERE incident_id IS NULL) + count(*) FILTER (WHERE company_name IS NULL) + count(*) FILTER (WHERE company_revenue_usd IS NULL OR isnan(company_revenue_usd)) + count(*) FILTER (WHERE country_hq IS NULL) + count(*) FILTER (WHERE industry_primary IS NULL) + count(*) FILTER (WHERE industry_secondary IS NULL) + count(*) FILTER (WHERE employee_count IS NULL) + count(*) FILTER (WHERE is_public_company IS NULL) + count(*) FILTER (WHERE stock_ticker IS NULL) + count(*) FILTER (WHERE incident_date IS NULL) + count(*) FILTER (WHERE incident_date_estimated IS NULL) + count(*) FILTER (WHERE discovery_date IS NULL) + count(*) FILTER (WHERE disclosure_date IS NULL) + count(*) FILTER (WHERE attack_vector_primary IS NULL) + count(*) FILTER (WHERE attack_vector_secondary IS NULL) + count(*) FILTER (WHERE attack_chain IS NULL) + count(*) FILTER (WHERE attributed_group IS NULL) + count(*) FILTER (WHERE attribution_confidence IS NULL) + count(*) FILTER (WHERE data_compromised_records IS NULL OR isnan(data_compromised_records)) + count(*) FILTER (WHERE data_type IS NULL) + count(*) FILTER (WHERE systems_affected IS NULL) + count(*) FILTER (WHERE downtime_hours IS NULL OR isnan(downtime_hours)) + count(*) FILTER (WHERE data_source_primary IS NULL) + count(*) FILTER (WHERE data_source_secondary IS NULL) + count(*) FILTER (WHERE data_source_type IS NULL) + count(*) FILTER (WHERE confidence_tier IS NULL) + count(*) FILTER (WHERE quality_score IS NULL OR isnan(quality_score)) + count(*) FILTER (WHERE quality_grade IS NULL) + count(*) FILTER (WHERE review_flag IS NULL) + count(*) FILTER (WHERE notes IS NULL) + count(*) FILTER (WHERE created_at IS NULL) + count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS null_cells, (SELECT CAST(count(*) AS BIGINT) FROM incidents_master) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT incident_id, company_name, company_revenue_usd, country_hq, industry_primary, industry_secondary, employee_count, is_public_company, stock_ticker, incident_date, incident_date_estimated, discovery_date, disclosure_date, attack_vector_primary, attack_vector_secondary, attack_chain, attributed_group, attribution_confidence, data_compromised_records, data_type, systems_affected, downtime_hours, data_source_primary, data_source_secondary, data_source_type, confidence_tier, quality_score, quality_grade, review_flag, notes, created_at, updated_at FROM incidents_master)) AS duplicate_rows, CAST(NULL AS BIGINT) AS removed_rows FROM incidents_master
UNION ALL
SELECT 'raw' AS layer, 'financial_impact' AS dataset, CAST(count(*) AS BIGINT) AS rows, CAST(19 AS INTEGER) AS columns, CAST(count(*) FILTER (WHERE incident_id IS NULL) + count(*) FILTER (WHERE direct_loss_usd IS NULL OR isnan(direct_loss_usd)) + count(*) FILTER (WHERE direct_loss_method IS NULL) + count(*) FILTER (WHERE ransom_demanded_usd IS NULL OR isnan(ransom_demanded_usd)) + count(*) FILTER (WHERE ransom_paid_usd IS NULL OR isnan(ransom_paid_usd)) + count(*) FILTER (WHERE ransom_source IS NULL) + count(*) FILTER (WHERE recovery_cost_usd IS NULL OR isnan(recovery_cost_usd)) + count(*) FILTER (WHERE legal_fees_usd IS NULL OR isnan(legal_fees_usd)) + count(*) FILTER (WHERE regulatory_fine_usd IS NULL OR isnan(regulatory_fine_usd)) + count(*) FILTER (WHERE insurance_payout_usd IS NULL OR isnan(insurance_payout_usd)) + count(*) FILTER (WHERE total_loss_usd IS NULL OR isnan(total_loss_usd)) + count(*) FILTER (WHERE total_loss_method IS NULL) + count(*) FILTER (WHERE total_loss_lower_bound IS NULL OR isnan(total_loss_lower_bound)) + count(*) FILTER (WHERE total_loss_upper_bound IS NULL OR isnan(total_loss_upper_bound)) + count(*) FILTER (WHERE inflation_adjusted_usd IS NULL OR isnan(inflation_adjusted_usd)) + count(*) FILTER (WHERE cpi_index_used IS NULL) + count(*) FILTER (WHERE notes IS NULL) + count(*) FILTER (WHERE created_at IS NULL) + count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS null_cells, (SELECT CAST(count(*) AS BIGINT) FROM financial_impact) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT incident_id, direct_loss_usd, direct_loss_method, ransom_demanded_usd, ransom_paid_usd, ransom_source, recovery_cost_usd, legal_fees_usd, regulatory_fine_usd, insurance_payout_usd, total_loss_usd, total_loss_method, total_loss_lower_bound, total_loss_upper_bound, inflation_adjusted_usd, cpi_index_used, notes, created_at, updated_at FROM financial_impact)) AS duplicate_rows, CAST(NULL AS BIGINT) AS removed_rows FROM financial_impact
UNION ALL
SELECT 'raw' AS layer, 'market_impact' AS dataset, CAST(count(*) AS BIGINT) AS rows, CAST(31 AS INTEGER) AS columns, CAST(count(*) FILTER (WHERE incident_id IS NULL) + count(*) FILTER (WHERE stock_ticker IS NULL) + count(*) FILTER (WHERE price_7d_before IS NULL OR isnan(price_7d_before)) + count(*) FILTER (WHERE price_disclosure_day IS NULL OR isnan(price_disclosure_day)) + count(*) FILTER (WHERE price_1d_after IS NULL OR isnan(price_1d_after)) + count(*) FILTER (WHERE price_7d_after IS NULL OR isnan(price_7d_after)) + count(*) FILTER (WHERE price_30d_after IS NULL OR isnan(price_30d_after)) + count(*) FILTER (WHERE volume_avg_30d_baseline IS NULL) + count(*) FILTER (WHERE volume_disclosure_day IS NULL) + count(*) FILTER (WHERE sector_index IS NULL) + count(*) FILTER (WHERE sector_return_same_period IS NULL OR isnan(sector_return_same_period)) + count(*) FILTER (WHERE abnormal_return_1d IS NULL OR isnan(abnormal_return_1d)) + count(*) FILTER (WHERE abnormal_return_7d IS NULL OR isnan(abnormal_return_7d)) + count(*) FILTER (WHERE abnormal_return_30d IS NULL OR isnan(abnormal_return_30d)) + count(*) FILTER (WHERE car_neg1_to_pos1 IS NULL OR isnan(car_neg1_to_pos1)) + count(*) FILTER (WHERE car_0_to_7 IS NULL OR isnan(car_0_to_7)) + count(*) FILTER (WHERE car_0_to_30 IS NULL OR isnan(car_0_to_30)) + count(*) FILTER (WHERE car_0_to_90 IS NULL OR isnan(car_0_to_90)) + count(*) FILTER (WHERE t_statistic_1d IS NULL OR isnan(t_statistic_1d)) + count(*) FILTER (WHERE p_value_1d IS NULL OR isnan(p_value_1d)) + count(*) FILTER (WHERE t_statistic_30d IS NULL OR isnan(t_statistic_30d)) + count(*) FILTER (WHERE p_value_30d IS NULL OR isnan(p_value_30d)) + count(*) FILTER (WHERE earnings_announcement_within_7d IS NULL) + count(*) FILTER (WHERE market_cap_at_disclosure IS NULL OR isnan(market_cap_at_disclosure)) + count(*) FILTER (WHERE volume_ratio_disclosure IS NULL OR isnan(volume_ratio_disclosure)) + count(*) FILTER (WHERE pre_incident_volatility_30d IS NULL OR isnan(pre_incident_volatility_30d)) + count(*) FILTER (WHERE post_incident_volatility_30d IS NULL OR isnan(post_incident_volatility_30d)) + count(*) FILTER (WHERE days_to_price_recovery IS NULL OR isnan(days_to_price_recovery)) + count(*) FILTER (WHERE notes IS NULL) + count(*) FILTER (WHERE created_at IS NULL) + count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS null_cells, (SELECT CAST(count(*) AS BIGINT) FROM market_impact) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT incident_id, stock_ticker, price_7d_before, price_disclosure_day, price_1d_after, price_7d_after, price_30d_after, volume_avg_30d_baseline, volume_disclosure_day, sector_index, sector_return_same_period, abnormal_return_1d, abnormal_return_7d, abnormal_return_30d, car_neg1_to_pos1, car_0_to_7, car_0_to_30, car_0_to_90, t_statistic_1d, p_value_1d, t_statistic_30d, p_value_30d, earnings_announcement_within_7d, market_cap_at_disclosure, volume_ratio_disclosure, pre_incident_volatility_30d, post_incident_volatility_30d, days_to_price_recovery, notes, created_at, updated_at FROM market_impact)) AS duplicate_rows, CAST(NULL AS BIGINT) AS removed_rows FROM market_impact
UNION ALL
SELECT 'silver' AS layer, 'incidents_master' AS dataset, CAST(count(*) AS BIGINT) AS rows, CAST(41 AS INTEGER) AS columns, CAST(count(*) FILTER (WHERE incident_id IS NULL) + count(*) FILTER (WHERE company_name IS NULL) + count(*) FILTER (WHERE company_revenue_usd IS NULL OR isnan(company_revenue_usd)) + count(*) FILTER (WHERE country_hq IS NULL) + count(*) FILTER (WHERE industry_primary IS NULL) + count(*) FILTER (WHERE industry_secondary IS NULL) + count(*) FILTER (WHERE employee_count IS NULL) + count(*) FILTER (WHERE is_public_company IS NULL) + count(*) FILTER (WHERE stock_ticker IS NULL) + count(*) FILTER (WHERE incident_date IS NULL) + count(*) FILTER (WHERE incident_date_estimated IS NULL) + count(*) FILTER (WHERE discovery_date IS NULL) + count(*) FILTER (WHERE disclosure_date IS NULL) + count(*) FILTER (WHERE attack_vector_primary IS NULL) + count(*) FILTER (WHERE attack_vector_secondary IS NULL) + count(*) FILTER (WHERE attack_chain IS NULL) + count(*) FILTER (WHERE attributed_group IS NULL) + count(*) FILTER (WHERE attribution_confidence IS NULL) + count(*) FILTER (WHERE data_compromised_records IS NULL OR isnan(data_compromised_records)) + count(*) FILTER (WHERE data_type IS NULL) + count(*) FILTER (WHERE systems_affected IS NULL) + count(*) FILTER (WHERE downtime_hours IS NULL OR isnan(downtime_hours)) + count(*) FILTER (WHERE data_source_primary IS NULL) + count(*) FILTER (WHERE data_source_secondary IS NULL) + count(*) FILTER (WHERE data_source_type IS NULL) + count(*) FILTER (WHERE confidence_tier IS NULL) + count(*) FILTER (WHERE quality_score IS NULL OR isnan(quality_score)) + count(*) FILTER (WHERE quality_grade IS NULL) + count(*) FILTER (WHERE review_flag IS NULL) + count(*) FILTER (WHERE notes IS NULL) + count(*) FILTER (WHERE created_at IS NULL) + count(*) FILTER (WHERE updated_at IS NULL) + count(*) FILTER (WHERE ano_incidente IS NULL) + count(*) FILTER (WHERE mes_incidente IS NULL) + count(*) FILTER (WHERE trimestre_incidente IS NULL) + count(*) FILTER (WHERE dias_ate_descoberta IS NULL) + count(*) FILTER (WHERE dias_ate_divulgacao IS NULL) + count(*) FILTER (WHERE flag_ransomware IS NULL) + count(*) FILTER (WHERE porte_empresa IS NULL) + count(*) FILTER (WHERE flag_atribuicao_conhecida IS NULL) + count(*) FILTER (WHERE flag_alto_impacto IS NULL) AS BIGINT) AS null_cells, (SELECT CAST(count(*) AS BIGINT) FROM silver_incidents) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT incident_id, company_name, company_revenue_usd, country_hq, industry_primary, industry_secondary, employee_count, is_public_company, stock_ticker, incident_date, incident_date_estimated, discovery_date, disclosure_date, attack_vector_primary, attack_vector_secondary, attack_chain, attributed_group, attribution_confidence, data_compromised_records, data_type, systems_affected, downtime_hours, data_source_primary, data_source_secondary, data_source_type, confidence_tier, quality_score, quality_grade, review_flag, notes, created_at, updated_at, ano_incidente, mes_incidente, trimestre_incidente, dias_ate_descoberta, dias_ate_divulgacao, flag_ransomware, porte_empresa, flag_atribuicao_conhecida, flag_alto_impacto FROM silver_incidents)) AS duplicate_rows, (SELECT count(*) FROM incidents_master) - count(*) AS removed_rows FROM silver_incidents
UNION ALL
SELECT 'silver' AS layer, 'financial_impact' AS dataset, CAST(count(*) AS BIGINT) AS rows, CAST(21 AS INTEGER) AS columns, CAST(count(*) FILTER (WHERE incident_id IS NULL) + count(*) FILTER (WHERE direct_loss_usd IS NULL OR isnan(direct_loss_usd)) + count(*) FILTER (WHERE direct_loss_method IS NULL) + count(*) FILTER (WHERE ransom_demanded_usd IS NULL OR isnan(ransom_demanded_usd)) + count(*) FILTER (WHERE ransom_paid_usd IS NULL OR isnan(ransom_paid_usd)) + count(*) FILTER (WHERE ransom_source IS NULL) + count(*) FILTER (WHERE recovery_cost_usd IS NULL OR isnan(recovery_cost_usd)) + count(*) FILTER (WHERE legal_fees_usd IS NULL OR isnan(legal_fees_usd)) + count(*) FILTER (WHERE regulatory_fine_usd IS NULL OR isnan(regulatory_fine_usd)) + count(*) FILTER (WHERE insurance_payout_usd IS NULL OR isnan(insurance_payout_usd)) + count(*) FILTER (WHERE total_loss_usd IS NULL OR isnan(total_loss_usd)) + count(*) FILTER (WHERE total_loss_method IS NULL) + count(*) FILTER (WHERE total_loss_lower_bound IS NULL OR isnan(total_loss_lower_bound)) + count(*) FILTER (WHERE total_loss_upper_bound IS NULL OR isnan(total_loss_upper_bound)) + count(*) FILTER (WHERE inflation_adjusted_usd IS NULL OR isnan(inflation_adjusted_usd)) + count(*) FILTER (WHERE cpi_index_used IS NULL) + count(*) FILTER (WHERE notes IS NULL) + count(*) FILTER (WHERE created_at IS NULL) + count(*) FILTER (WHERE updated_at IS NULL) + count(*) FILTER (WHERE proporcao_seguro IS NULL OR isnan(proporcao_seguro)) + count(*) FILTER (WHERE flag_resgate_pago IS NULL) AS BIGINT) AS null_cells, (SELECT CAST(count(*) AS BIGINT) FROM silver_financial) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT incident_id, direct_loss_usd, direct_loss_method, ransom_demanded_usd, ransom_paid_usd, ransom_source, recovery_cost_usd, legal_fees_usd, regulatory_fine_usd, insurance_payout_usd, total_loss_usd, total_loss_method, total_loss_lower_bound, total_loss_upper_bound, inflation_adjusted_usd, cpi_index_used, notes, created_at, updated_at, proporcao_seguro, flag_resgate_pago FROM silver_financial)) AS duplicate_rows, (SELECT count(*) FROM financial_impact) - count(*) AS removed_rows FROM silver_financial
UNION ALL
SELECT 'silver' AS layer, 'market_impact' AS dataset, CAST(count(*) AS BIGINT) AS rows, CAST(33 AS INTEGER) AS columns, CAST(count(*) FILTER (WHERE incident_id IS NULL) + count(*) FILTER (WHERE stock_ticker IS NULL) + count(*) FILTER (WHERE price_7d_before IS NULL OR isnan(price_7d_before)) + count(*) FILTER (WHERE price_disclosure_day IS NULL OR isnan(price_disclosure_day)) + count(*) FILTER (WHERE price_1d_after IS NULL OR isnan(price_1d_after)) + count(*) FILTER (WHERE price_7d_after IS NULL OR isnan(price_7d_after)) + count(*) FILTER (WHERE price_30d_after IS NULL OR isnan(price_30d_after)) + count(*) FILTER (WHERE volume_avg_30d_baseline IS NULL) + count(*) FILTER (WHERE volume_disclosure_day IS NULL) + count(*) FILTER (WHERE sector_index IS NULL) + count(*) FILTER (WHERE sector_return_same_period IS NULL OR isnan(sector_return_same_period)) + count(*) FILTER (WHERE abnormal_return_1d IS NULL OR isnan(abnormal_return_1d)) + count(*) FILTER (WHERE abnormal_return_7d IS NULL OR isnan(abnormal_return_7d)) + count(*) FILTER (WHERE abnormal_return_30d IS NULL OR isnan(abnormal_return_30d)) + count(*) FILTER (WHERE car_neg1_to_pos1 IS NULL OR isnan(car_neg1_to_pos1)) + count(*) FILTER (WHERE car_0_to_7 IS NULL OR isnan(car_0_to_7)) + count(*) FILTER (WHERE car_0_to_30 IS NULL OR isnan(car_0_to_30)) + count(*) FILTER (WHERE car_0_to_90 IS NULL OR isnan(car_0_to_90)) + count(*) FILTER (WHERE t_statistic_1d IS NULL OR isnan(t_statistic_1d)) + count(*) FILTER (WHERE p_value_1d IS NULL OR isnan(p_value_1d)) + count(*) FILTER (WHERE t_statistic_30d IS NULL OR isnan(t_statistic_30d)) + count(*) FILTER (WHERE p_value_30d IS NULL OR isnan(p_value_30d)) + count(*) FILTER (WHERE earnings_announcement_within_7d IS NULL) + count(*) FILTER (WHERE market_cap_at_disclosure IS NULL OR isnan(market_cap_at_disclosure)) + count(*) FILTER (WHERE volume_ratio_disclosure IS NULL OR isnan(volume_ratio_disclosure)) + count(*) FILTER (WHERE pre_incident_volatility_30d IS NULL OR isnan(pre_incident_volatility_30d)) + count(*) FILTER (WHERE post_incident_volatility_30d IS NULL OR isnan(post_incident_volatility_30d)) + count(*) FILTER (WHERE days_to_price_recovery IS NULL OR isnan(days_to_price_recovery)) + count(*) FILTER (WHERE notes IS NULL) + count(*) FILTER (WHERE created_at IS NULL) + count(*) FILTER (WHERE updated_at IS NULL) + count(*) FILTER (WHERE flag_queda_acentuada IS NULL) + count(*) FILTER (WHERE aumento_volatilidade IS NULL OR isnan(aumento_volatilidade)) AS BIGINT) AS null_cells, (SELECT CAST(count(*) AS BIGINT) FROM silver_market) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT incident_id, stock_ticker, price_7d_before, price_disclosure_day, price_1d_after, price_7d_after, price_30d_after, volume_avg_30d_baseline, volume_disclosure_day, sector_index, sector_return_same_period, abnormal_return_1d, abnormal_return_7d, abnormal_return_30d, car_neg1_to_pos1, car_0_to_7, car_0_to_30, car_0_to_90, t_statistic_1d, p_value_1d, t_statistic_30d, p_value_30d, earnings_announcement_within_7d, market_cap_at_disclosure, volume_ratio_disclosure, pre_incident_volatility_30d, post_incident_volatility_30d, days_to_price_recovery, notes, created_at, updated_at, flag_queda_acentuada, aumento_volatilidade FROM silver_market)) AS duplicate_rows, (SELECT count(*) FROM market_impact) - count(*) AS removed_rows FROM silver_market
UNION ALL
SELECT 'silver' AS layer, 'silver_master' AS dataset, CAST(count(*) AS BIGINT) AS rows, CAST(93 AS INTEGER) AS columns, CAST(count(*) FILTER (WHERE incident_id IS NULL) + count(*) FILTER (WHERE company_name IS NULL) + count(*) FILTER (WHERE company_revenue_usd IS NULL OR isnan(company_revenue_usd)) + count(*) FILTER (WHERE country_hq IS NULL) + count(*) FILTER (WHERE industry_primary IS NULL) + count(*) FILTER (WHERE industry_secondary IS NULL) + count(*) FILTER (WHERE employee_count IS NULL) + count(*) FILTER (WHERE is_public_company IS NULL) + count(*) FILTER (WHERE stock_ticker IS NULL) + count(*) FILTER (WHERE incident_date IS NULL) + count(*) FILTER (WHERE incident_date_estimated IS NULL) + count(*) FILTER (WHERE discovery_date IS NULL) + count(*) FILTER (WHERE disclosure_date IS NULL) + count(*) FILTER (WHERE attack_vector_primary IS NULL) + count(*) FILTER (WHERE attack_vector_secondary IS NULL) + count(*) FILTER (WHERE attack_chain IS NULL) + count(*) FILTER (WHERE attributed_group IS NULL) + count(*) FILTER (WHERE attribution_confidence IS NULL) + count(*) FILTER (WHERE data_compromised_records IS NULL OR isnan(data_compromised_records)) + count(*) FILTER (WHERE data_type IS NULL) + count(*) FILTER (WHERE systems_affected IS NULL) + count(*) FILTER (WHERE downtime_hours IS NULL OR isnan(downtime_hours)) + count(*) FILTER (WHERE data_source_primary IS NULL) + count(*) FILTER (WHERE data_source_secondary IS NULL) + count(*) FILTER (WHERE data_source_type IS NULL) + count(*) FILTER (WHERE confidence_tier IS NULL) + count(*) FILTER (WHERE quality_score IS NULL OR isnan(quality_score)) + count(*) FILTER (WHERE quality_grade IS NULL) + count(*) FILTER (WHERE review_flag IS NULL) + count(*) FILTER (WHERE notes IS NULL) + count(*) FILTER (WHERE created_at IS NULL) + count(*) FILTER (WHERE updated_at IS NULL) + count(*) FILTER (WHERE ano_incidente IS NULL) + count(*) FILTER (WHERE mes_incidente IS NULL) + count(*) FILTER (WHERE trimestre_incidente IS NULL) + count(*) FILTER (WHERE dias_ate_descoberta IS NULL) + count(*) FILTER (WHERE dias_ate_divulgacao IS NULL) + count(*) FILTER (WHERE flag_ransomware IS NULL) + count(*) FILTER (WHERE porte_empresa IS NULL) + count(*) FILTER (WHERE flag_atribuicao_conhecida IS NULL) + count(*) FILTER (WHERE flag_alto_impacto IS NULL) + count(*) FILTER (WHERE direct_loss_usd IS NULL OR isnan(direct_loss_usd)) + count(*) FILTER (WHERE direct_loss_method IS NULL) + count(*) FILTER (WHERE ransom_demanded_usd IS NULL OR isnan(ransom_demanded_usd)) + count(*) FILTER (WHERE ransom_paid_usd IS NULL OR isnan(ransom_paid_usd)) + count(*) FILTER (WHERE ransom_source IS NULL) + count(*) FILTER (WHERE recovery_cost_usd IS NULL OR isnan(recovery_cost_usd)) + count(*) FILTER (WHERE legal_fees_usd IS NULL OR isnan(legal_fees_usd)) + count(*) FILTER (WHERE regulatory_fine_usd IS NULL OR isnan(regulatory_fine_usd)) + count(*) FILTER (WHERE insurance_payout_usd IS NULL OR isnan(insurance_payout_usd)) + count(*) FILTER (WHERE total_loss_usd IS NULL OR isnan(total_loss_usd)) + count(*) FILTER (WHERE total_loss_method IS NULL) + count(*) FILTER (WHERE total_loss_lower_bound IS NULL OR isnan(total_loss_lower_bound)) + count(*) FILTER (WHERE total_loss_upper_bound IS NULL OR isnan(total_loss_upper_bound)) + count(*) FILTER (WHERE inflation_adjusted_usd IS NULL OR isnan(inflation_adjusted_usd)) + count(*) FILTER (WHERE cpi_index_used IS NULL) + count(*) FILTER (WHERE notes_fin IS NULL) + count(*) FILTER (WHERE created_at_fin IS NULL) + count(*) FILTER (WHERE updated_at_fin IS NULL) + count(*) FILTER (WHERE proporcao_seguro IS NULL OR isnan(proporcao_seguro)) + count(*) FILTER (WHERE flag_resgate_pago IS NULL) + count(*) FILTER (WHERE stock_ticker_mkt IS NULL) + count(*) FILTER (WHERE price_7d_before IS NULL OR isnan(price_7d_before)) + count(*) FILTER (WHERE price_disclosure_day IS NULL OR isnan(price_disclosure_day)) + count(*) FILTER (WHERE price_1d_after IS NULL OR isnan(price_1d_after)) + count(*) FILTER (WHERE price_7d_after IS NULL OR isnan(price_7d_after)) + count(*) FILTER (WHERE price_30d_after IS NULL OR isnan(price_30d_after)) + count(*) FILTER (WHERE volume_avg_30d_baseline IS NULL) + count(*) FILTER (WHERE volume_disclosure_day IS NULL) + count(*) FILTER (WHERE sector_index IS NULL) + count(*) FILTER (WHERE sector_return_same_period IS NULL OR isnan(sector_return_same_period)) + count(*) FILTER (WHERE abnormal_return_1d IS NULL OR isnan(abnormal_return_1d)) + count(*) FILTER (WHERE abnormal_return_7d IS NULL OR isnan(abnormal_return_7d)) + count(*) FILTER (WHERE abnormal_return_30d IS NULL OR isnan(abnormal_return_30d)) + count(*) FILTER (WHERE car_neg1_to_pos1 IS NULL OR isnan(car_neg1_to_pos1)) + count(*) FILTER (WHERE car_0_to_7 IS NULL OR isnan(car_0_to_7)) + count(*) FILTER (WHERE car_0_to_30 IS NULL OR isnan(car_0_to_30)) + count(*) FILTER (WHERE car_0_to_90 IS NULL OR isnan(car_0_to_90)) + count(*) FILTER (WHERE t_statistic_1d IS NULL OR isnan(t_statistic_1d)) + count(*) FILTER (WHERE p_value_1d IS NULL OR isnan(p_value_1d)) + count(*) FILTER (WHERE t_statistic_30d IS NULL OR isnan(t_statistic_30d)) + count(*) FILTER (WHERE p_value_30d IS NULL OR isnan(p_value_30d)) + count(*) FILTER (WHERE earnings_announcement_within_7d IS NULL) + count(*) FILTER (WHERE market_cap_at_disclosure IS NULL OR isnan(market_cap_at_disclosure)) + count(*) FILTER (WHERE volume_ratio_disclosure IS NULL OR isnan(volume_ratio_disclosure)) + count(*) FILTER (WHERE pre_incident_volatility_30d IS NULL OR isnan(pre_incident_volatility_30d)) + count(*) FILTER (WHERE post_incident_volatility_30d IS NULL OR isnan(post_incident_volatility_30d)) + count(*) FILTER (WHERE days_to_price_recovery IS NULL OR isnan(days_to_price_recovery)) + count(*) FILTER (WHERE notes_mkt IS NULL) + count(*) FILTER (WHERE created_at_mkt IS NULL) + count(*) FILTER (WHERE updated_at_mkt IS NULL) + count(*) FILTER (WHERE flag_queda_acentuada IS NULL) + count(*) FILTER (WHERE aumento_volatilidade IS NULL OR isnan(aumento_volatilidade)) AS BIGINT) AS null_cells, (SELECT CAST(count(*) AS BIGINT) FROM silver_master) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT incident_id, company_name, company_revenue_usd, country_hq, industry_primary, industry_secondary, employee_count, is_public_company, stock_ticker, incident_date, incident_date_estimated, discovery_date, disclosure_date, attack_vector_primary, attack_vector_secondary, attack_chain, attributed_group, attribution_confidence, data_compromised_records, data_type, systems_affected, downtime_hours, data_source_primary, data_source_secondary, data_source_type, confidence_tier, quality_score, quality_grade, review_flag, notes, created_at, updated_at, ano_incidente, mes_incidente, trimestre_incidente, dias_ate_descoberta, dias_ate_divulgacao, flag_ransomware, porte_empresa, flag_atribuicao_conhecida, flag_alto_impacto, direct_loss_usd, direct_loss_method, ransom_demanded_usd, ransom_paid_usd, ransom_source, recovery_cost_usd, legal_fees_usd, regulatory_fine_usd, insurance_payout_usd, total_loss_usd, total_loss_method, total_loss_lower_bound, total_loss_upper_bound, inflation_adjusted_usd, cpi_index_used, notes_fin, created_at_fin, updated_at_fin, proporcao_seguro, flag_resgate_pago, stock_ticker_mkt, price_7d_before, price_disclosure_day, price_1d_after, price_7d_after, price_30d_after, volume_avg_30d_baseline, volume_disclosure_day, sector_index, sector_return_same_period, abnormal_return_1d, abnormal_return_7d, abnormal_return_30d, car_neg1_to_pos1, car_0_to_7, car_0_to_30, car_0_to_90, t_statistic_1d, p_value_1d, t_statistic_30d, p_value_30d, earnings_announcement_within_7d, market_cap_at_disclosure, volume_ratio_disclosure, pre_incident_volatility_30d, post_incident_volatility_30d, days_to_price_recovery, notes_mkt, created_at_mkt, updated_at_mkt, flag_queda_acentuada, aumento_volatilidade FROM silver_master)) AS duplicate_rows, CAST(NULL AS BIGINT) AS removed_rows FROM silver_master
UNION ALL
SELECT 'silver' AS layer, 'silver_master_ml' AS dataset, CAST(count(*) AS BIGINT) AS rows, CAST(38 AS INTEGER) AS columns, CAST(count(*) FILTER (WHERE incident_id IS NULL) + count(*) FILTER (WHERE company_name IS NULL) + count(*) FILTER (WHERE company_revenue_usd IS NULL OR isnan(company_revenue_usd)) + count(*) FILTER (WHERE country_hq IS NULL) + count(*) FILTER (WHERE industry_primary IS NULL) + count(*) FILTER (WHERE industry_secondary IS NULL) + count(*) FILTER (WHERE employee_count IS NULL) + count(*) FILTER (WHERE is_public_company IS NULL) + count(*) FILTER (WHERE stock_ticker IS NULL) + count(*) FILTER (WHERE incident_date IS NULL) + count(*) FILTER (WHERE incident_date_estimated IS NULL) + count(*) FILTER (WHERE attack_vector_primary IS NULL) + count(*) FILTER (WHERE attack_vector_secondary IS NULL) + count(*) FILTER (WHERE attack_chain IS NULL) + count(*) FILTER (WHERE attributed_group IS NULL) + count(*) FILTER (WHERE attribution_confidence IS NULL) + count(*) FILTER (WHERE data_type IS NULL) + count(*) FILTER (WHERE systems_affected IS NULL) + count(*) FILTER (WHERE data_source_primary IS NULL) + count(*) FILTER (WHERE data_source_secondary IS NULL) + count(*) FILTER (WHERE data_source_type IS NULL) + count(*) FILTER (WHERE confidence_tier IS NULL) + count(*) FILTER (WHERE notes IS NULL) + count(*) FILTER (WHERE ano_incidente IS NULL) + count(*) FILTER (WHERE mes_incidente IS NULL) + count(*) FILTER (WHERE trimestre_incidente IS NULL) + count(*) FILTER (WHERE flag_ransomware IS NULL) + count(*) FILTER (WHERE porte_empresa IS NULL) + count(*) FILTER (WHERE flag_atribuicao_conhecida IS NULL) + count(*) FILTER (WHERE flag_alto_impacto IS NULL) + count(*) FILTER (WHERE direct_loss_method IS NULL) + count(*) FILTER (WHERE ransom_source IS NULL) + count(*) FILTER (WHERE cpi_index_used IS NULL) + count(*) FILTER (WHERE price_7d_before IS NULL OR isnan(price_7d_before)) + count(*) FILTER (WHERE volume_avg_30d_baseline IS NULL) + count(*) FILTER (WHERE sector_index IS NULL) + count(*) FILTER (WHERE earnings_announcement_within_7d IS NULL) + count(*) FILTER (WHERE pre_incident_volatility_30d IS NULL OR isnan(pre_incident_volatility_30d)) AS BIGINT) AS null_cells, (SELECT CAST(count(*) AS BIGINT) FROM silver_master_ml) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT incident_id, company_name, company_revenue_usd, country_hq, industry_primary, industry_secondary, employee_count, is_public_company, stock_ticker, incident_date, incident_date_estimated, attack_vector_primary, attack_vector_secondary, attack_chain, attributed_group, attribution_confidence, data_type, systems_affected, data_source_primary, data_source_secondary, data_source_type, confidence_tier, notes, ano_incidente, mes_incidente, trimestre_incidente, flag_ransomware, porte_empresa, flag_atribuicao_conhecida, flag_alto_impacto, direct_loss_method, ransom_source, cpi_index_used, price_7d_before, volume_avg_30d_baseline, sector_index, earnings_announcement_within_7d, pre_incident_volatility_30d FROM silver_master_ml)) AS duplicate_rows, CAST(NULL AS BIGINT) AS removed_rows FROM silver_master_ml
-- query: column_profile
SELECT 'incidents_master' AS dataset, 'incident_id' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE incident_id IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE incident_id IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT incident_id) AS BIGINT) AS distinct_values, CAST(min(incident_id) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'company_name' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE company_name IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE company_name IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT company_name) AS BIGINT) AS distinct_values, CAST(min(company_name) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'company_revenue_usd' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE company_revenue_usd IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE company_revenue_usd IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT company_revenue_usd) AS BIGINT) AS distinct_values, CAST(min(company_revenue_usd) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'country_hq' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE country_hq IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE country_hq IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT country_hq) AS BIGINT) AS distinct_values, CAST(min(country_hq) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'industry_primary' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE industry_primary IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE industry_primary IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT industry_primary) AS BIGINT) AS distinct_values, CAST(min(industry_primary) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'industry_secondary' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE industry_secondary IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE industry_secondary IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT industry_secondary) AS BIGINT) AS distinct_values, CAST(min(industry_secondary) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'employee_count' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE employee_count IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE employee_count IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT employee_count) AS BIGINT) AS distinct_values, CAST(min(employee_count) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'is_public_company' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE is_public_company IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE is_public_company IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT is_public_company) AS BIGINT) AS distinct_values, CAST(min(is_public_company) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'stock_ticker' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE stock_ticker IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE stock_ticker IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT stock_ticker) AS BIGINT) AS distinct_values, CAST(min(stock_ticker) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'incident_date' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE incident_date IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE incident_date IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT incident_date) AS BIGINT) AS distinct_values, CAST(min(incident_date) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'incident_date_estimated' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE incident_date_estimated IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE incident_date_estimated IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT incident_date_estimated) AS BIGINT) AS distinct_values, CAST(min(incident_date_estimated) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'discovery_date' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE discovery_date IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE discovery_date IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT discovery_date) AS BIGINT) AS distinct_values, CAST(min(discovery_date) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'disclosure_date' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE disclosure_date IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE disclosure_date IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT disclosure_date) AS BIGINT) AS distinct_values, CAST(min(disclosure_date) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'attack_vector_primary' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE attack_vector_primary IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE attack_vector_primary IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT attack_vector_primary) AS BIGINT) AS distinct_values, CAST(min(attack_vector_primary) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'attack_vector_secondary' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE attack_vector_secondary IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE attack_vector_secondary IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT attack_vector_secondary) AS BIGINT) AS distinct_values, CAST(min(attack_vector_secondary) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'attack_chain' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE attack_chain IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE attack_chain IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT attack_chain) AS BIGINT) AS distinct_values, CAST(min(attack_chain) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'attributed_group' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE attributed_group IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE attributed_group IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT attributed_group) AS BIGINT) AS distinct_values, CAST(min(attributed_group) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'attribution_confidence' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE attribution_confidence IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE attribution_confidence IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT attribution_confidence) AS BIGINT) AS distinct_values, CAST(min(attribution_confidence) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'data_compromised_records' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE data_compromised_records IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE data_compromised_records IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT data_compromised_records) AS BIGINT) AS distinct_values, CAST(min(data_compromised_records) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'data_type' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE data_type IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE data_type IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT data_type) AS BIGINT) AS distinct_values, CAST(min(data_type) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'systems_affected' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE systems_affected IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE systems_affected IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT systems_affected) AS BIGINT) AS distinct_values, CAST(min(systems_affected) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'downtime_hours' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE downtime_hours IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE downtime_hours IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT downtime_hours) AS BIGINT) AS distinct_values, CAST(min(downtime_hours) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'data_source_primary' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE data_source_primary IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE data_source_primary IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT data_source_primary) AS BIGINT) AS distinct_values, CAST(min(data_source_primary) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'data_source_secondary' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE data_source_secondary IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE data_source_secondary IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT data_source_secondary) AS BIGINT) AS distinct_values, CAST(min(data_source_secondary) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'data_source_type' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE data_source_type IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE data_source_type IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT data_source_type) AS BIGINT) AS distinct_values, CAST(min(data_source_type) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'confidence_tier' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE confidence_tier IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE confidence_tier IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT confidence_tier) AS BIGINT) AS distinct_values, CAST(min(confidence_tier) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'quality_score' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE quality_score IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE quality_score IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT quality_score) AS BIGINT) AS distinct_values, CAST(min(quality_score) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'quality_grade' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE quality_grade IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE quality_grade IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT quality_grade) AS BIGINT) AS distinct_values, CAST(min(quality_grade) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'review_flag' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE review_flag IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE review_flag IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT review_flag) AS BIGINT) AS distinct_values, CAST(min(review_flag) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'notes' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE notes IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE notes IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT notes) AS BIGINT) AS distinct_values, CAST(min(notes) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'created_at' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE created_at IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT created_at) AS BIGINT) AS distinct_values, CAST(min(created_at) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'updated_at' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE updated_at IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT updated_at) AS BIGINT) AS distinct_values, CAST(min(updated_at) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'src_file' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE src_file IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE src_file IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT src_file) AS BIGINT) AS distinct_values, CAST(min(src_file) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'incidents_master' AS dataset, 'src_line' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE src_line IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE src_line IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT src_line) AS BIGINT) AS distinct_values, CAST(min(src_line) AS VARCHAR) AS example FROM incidents_master
UNION ALL
SELECT 'financial_impact' AS dataset, 'incident_id' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE incident_id IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE incident_id IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT incident_id) AS BIGINT) AS distinct_values, CAST(min(incident_id) AS VARCHAR) AS example FROM financial_impact
UNION ALL
SELECT 'financial_impact' AS dataset, 'direct_loss_usd' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE direct_loss_usd IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE direct_loss_usd IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT direct_loss_usd) AS BIGINT) AS distinct_values, CAST(min(direct_loss_usd) AS VARCHAR) AS example FROM financial_impact
UNION ALL
SELECT 'financial_impact' AS dataset, 'direct_loss_method' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE direct_loss_method IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE direct_loss_method IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT direct_loss_method) AS BIGINT) AS distinct_values, CAST(min(direct_loss_method) AS VARCHAR) AS example FROM financial_impact
UNION ALL
SELECT 'financial_impact' AS dataset, 'ransom_demanded_usd' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE ransom_demanded_usd IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE ransom_demanded_usd IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT ransom_demanded_usd) AS BIGINT) AS distinct_values, CAST(min(ransom_demanded_usd) AS VARCHAR) AS example FROM financial_impact
UNION ALL
SELECT 'financial_impact' AS dataset, 'ransom_paid_usd' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE ransom_paid_usd IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE ransom_paid_usd IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT ransom_paid_usd) AS BIGINT) AS distinct_values, CAST(min(ransom_paid_usd) AS VARCHAR) AS example FROM financial_impact
UNION ALL
SELECT 'financial_impact' AS dataset, 'ransom_source' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE ransom_source IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE ransom_source IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT ransom_source) AS BIGINT) AS distinct_values, CAST(min(ransom_source) AS VARCHAR) AS example FROM financial_impact
UNION ALL
SELECT 'financial_impact' AS dataset, 'recovery_cost_usd' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE recovery_cost_usd IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE recovery_cost_usd IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT recovery_cost_usd) AS BIGINT) AS distinct_values, CAST(min(recovery_cost_usd) AS VARCHAR) AS example FROM financial_impact
UNION ALL
SELECT 'financial_impact' AS dataset, 'legal_fees_usd' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE legal_fees_usd IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE legal_fees_usd IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT legal_fees_usd) AS BIGINT) AS distinct_values, CAST(min(legal_fees_usd) AS VARCHAR) AS example FROM financial_impact
UNION ALL
SELECT 'financial_impact' AS dataset, 'regulatory_fine_usd' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE regulatory_fine_usd IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE regulatory_fine_usd IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT regulatory_fine_usd) AS BIGINT) AS distinct_values, CAST(min(regulatory_fine_usd) AS VARCHAR) AS example FROM financial_impact
UNION ALL
SELECT 'financial_impact' AS dataset, 'insurance_payout_usd' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE insurance_payout_usd IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE insurance_payout_usd IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT insurance_payout_usd) AS BIGINT) AS distinct_values, CAST(min(insurance_payout_usd) AS VARCHAR) AS example FROM financial_impact
UNION ALL
SELECT 'financial_impact' AS dataset, 'total_loss_usd' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE total_loss_usd IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE total_loss_usd IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT total_loss_usd) AS BIGINT) AS distinct_values, CAST(min(total_loss_usd) AS VARCHAR) AS example FROM financial_impact
UNION ALL
SELECT 'financial_impact' AS dataset, 'total_loss_method' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE total_loss_method IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE total_loss_method IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT total_loss_method) AS BIGINT) AS distinct_values, CAST(min(total_loss_method) AS VARCHAR) AS example FROM financial_impact
UNION ALL
SELECT 'financial_impact' AS dataset, 'total_loss_lower_bound' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE total_loss_lower_bound IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE total_loss_lower_bound IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT total_loss_lower_bound) AS BIGINT) AS distinct_values, CAST(min(total_loss_lower_bound) AS VARCHAR) AS example FROM financial_impact
UNION ALL
SELECT 'financial_impact' AS dataset, 'total_loss_upper_bound' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE total_loss_upper_bound IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE total_loss_upper_bound IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT total_loss_upper_bound) AS BIGINT) AS distinct_values, CAST(min(total_loss_upper_bound) AS VARCHAR) AS example FROM financial_impact
UNION ALL
SELECT 'financial_impact' AS dataset, 'inflation_adjusted_usd' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE inflation_adjusted_usd IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE inflation_adjusted_usd IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT inflation_adjusted_usd) AS BIGINT) AS distinct_values, CAST(min(inflation_adjusted_usd) AS VARCHAR) AS example FROM financial_impact
UNION ALL
SELECT 'financial_impact' AS dataset, 'cpi_index_used' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE cpi_index_used IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE cpi_index_used IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT cpi_index_used) AS BIGINT) AS distinct_values, CAST(min(cpi_index_used) AS VARCHAR) AS example FROM financial_impact
UNION ALL
SELECT 'financial_impact' AS dataset, 'notes' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE notes IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE notes IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT notes) AS BIGINT) AS distinct_values, CAST(min(notes) AS VARCHAR) AS example FROM financial_impact
UNION ALL
SELECT 'financial_impact' AS dataset, 'created_at' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE created_at IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT created_at) AS BIGINT) AS distinct_values, CAST(min(created_at) AS VARCHAR) AS example FROM financial_impact
UNION ALL
SELECT 'financial_impact' AS dataset, 'updated_at' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE updated_at IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT updated_at) AS BIGINT) AS distinct_values, CAST(min(updated_at) AS VARCHAR) AS example FROM financial_impact
UNION ALL
SELECT 'financial_impact' AS dataset, 'src_file' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE src_file IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE src_file IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT src_file) AS BIGINT) AS distinct_values, CAST(min(src_file) AS VARCHAR) AS example FROM financial_impact
UNION ALL
SELECT 'financial_impact' AS dataset, 'src_line' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE src_line IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE src_line IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT src_line) AS BIGINT) AS distinct_values, CAST(min(src_line) AS VARCHAR) AS example FROM financial_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'incident_id' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE incident_id IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE incident_id IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT incident_id) AS BIGINT) AS distinct_values, CAST(min(incident_id) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'stock_ticker' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE stock_ticker IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE stock_ticker IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT stock_ticker) AS BIGINT) AS distinct_values, CAST(min(stock_ticker) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'price_7d_before' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE price_7d_before IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE price_7d_before IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT price_7d_before) AS BIGINT) AS distinct_values, CAST(min(price_7d_before) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'price_disclosure_day' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE price_disclosure_day IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE price_disclosure_day IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT price_disclosure_day) AS BIGINT) AS distinct_values, CAST(min(price_disclosure_day) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'price_1d_after' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE price_1d_after IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE price_1d_after IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT price_1d_after) AS BIGINT) AS distinct_values, CAST(min(price_1d_after) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'price_7d_after' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE price_7d_after IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE price_7d_after IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT price_7d_after) AS BIGINT) AS distinct_values, CAST(min(price_7d_after) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'price_30d_after' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE price_30d_after IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE price_30d_after IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT price_30d_after) AS BIGINT) AS distinct_values, CAST(min(price_30d_after) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'volume_avg_30d_baseline' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE volume_avg_30d_baseline IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE volume_avg_30d_baseline IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT volume_avg_30d_baseline) AS BIGINT) AS distinct_values, CAST(min(volume_avg_30d_baseline) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'volume_disclosure_day' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE volume_disclosure_day IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE volume_disclosure_day IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT volume_disclosure_day) AS BIGINT) AS distinct_values, CAST(min(volume_disclosure_day) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'sector_index' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE sector_index IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE sector_index IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT sector_index) AS BIGINT) AS distinct_values, CAST(min(sector_index) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'sector_return_same_period' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE sector_return_same_period IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE sector_return_same_period IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT sector_return_same_period) AS BIGINT) AS distinct_values, CAST(min(sector_return_same_period) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'abnormal_return_1d' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE abnormal_return_1d IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE abnormal_return_1d IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT abnormal_return_1d) AS BIGINT) AS distinct_values, CAST(min(abnormal_return_1d) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'abnormal_return_7d' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE abnormal_return_7d IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE abnormal_return_7d IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT abnormal_return_7d) AS BIGINT) AS distinct_values, CAST(min(abnormal_return_7d) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'abnormal_return_30d' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE abnormal_return_30d IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE abnormal_return_30d IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT abnormal_return_30d) AS BIGINT) AS distinct_values, CAST(min(abnormal_return_30d) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'car_neg1_to_pos1' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE car_neg1_to_pos1 IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE car_neg1_to_pos1 IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT car_neg1_to_pos1) AS BIGINT) AS distinct_values, CAST(min(car_neg1_to_pos1) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'car_0_to_7' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE car_0_to_7 IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE car_0_to_7 IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT car_0_to_7) AS BIGINT) AS distinct_values, CAST(min(car_0_to_7) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'car_0_to_30' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE car_0_to_30 IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE car_0_to_30 IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT car_0_to_30) AS BIGINT) AS distinct_values, CAST(min(car_0_to_30) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'car_0_to_90' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE car_0_to_90 IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE car_0_to_90 IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT car_0_to_90) AS BIGINT) AS distinct_values, CAST(min(car_0_to_90) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 't_statistic_1d' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE t_statistic_1d IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE t_statistic_1d IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT t_statistic_1d) AS BIGINT) AS distinct_values, CAST(min(t_statistic_1d) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'p_value_1d' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE p_value_1d IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE p_value_1d IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT p_value_1d) AS BIGINT) AS distinct_values, CAST(min(p_value_1d) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 't_statistic_30d' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE t_statistic_30d IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE t_statistic_30d IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT t_statistic_30d) AS BIGINT) AS distinct_values, CAST(min(t_statistic_30d) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'p_value_30d' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE p_value_30d IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE p_value_30d IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT p_value_30d) AS BIGINT) AS distinct_values, CAST(min(p_value_30d) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'earnings_announcement_within_7d' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE earnings_announcement_within_7d IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE earnings_announcement_within_7d IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT earnings_announcement_within_7d) AS BIGINT) AS distinct_values, CAST(min(earnings_announcement_within_7d) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'market_cap_at_disclosure' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE market_cap_at_disclosure IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE market_cap_at_disclosure IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT market_cap_at_disclosure) AS BIGINT) AS distinct_values, CAST(min(market_cap_at_disclosure) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'volume_ratio_disclosure' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE volume_ratio_disclosure IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE volume_ratio_disclosure IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT volume_ratio_disclosure) AS BIGINT) AS distinct_values, CAST(min(volume_ratio_disclosure) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'pre_incident_volatility_30d' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE pre_incident_volatility_30d IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE pre_incident_volatility_30d IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT pre_incident_volatility_30d) AS BIGINT) AS distinct_values, CAST(min(pre_incident_volatility_30d) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'post_incident_volatility_30d' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE post_incident_volatility_30d IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE post_incident_volatility_30d IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT post_incident_volatility_30d) AS BIGINT) AS distinct_values, CAST(min(post_incident_volatility_30d) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'days_to_price_recovery' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE days_to_price_recovery IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE days_to_price_recovery IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT days_to_price_recovery) AS BIGINT) AS distinct_values, CAST(min(days_to_price_recovery) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'notes' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE notes IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE notes IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT notes) AS BIGINT) AS distinct_values, CAST(min(notes) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'created_at' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE created_at IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT created_at) AS BIGINT) AS distinct_values, CAST(min(created_at) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'updated_at' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE updated_at IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT updated_at) AS BIGINT) AS distinct_values, CAST(min(updated_at) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'src_file' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE src_file IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE src_file IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT src_file) AS BIGINT) AS distinct_values, CAST(min(src_file) AS VARCHAR) AS example FROM market_impact
UNION ALL
SELECT 'market_impact' AS dataset, 'src_line' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE src_line IS NULL) AS BIGINT) AS nulls, round_even(count(*) FILTER (WHERE src_line IS NULL) * 10000.0 / count(*), 0) / 100 AS null_pct, CAST(count(DISTINCT src_line) AS BIGINT) AS distinct_values, CAST(min(src_line) AS VARCHAR) AS example FROM market_impact
-- query: market_reaction_by_vector
SELECT i.attack_vector_primary, CAST(count(*) AS BIGINT) AS incidents,
  avg(CASE WHEN NOT isnan(m.abnormal_return_1d) THEN m.abnormal_return_1d END) AS mean_abnormal_return_1d,
  avg(CASE WHEN NOT isnan(m.car_0_to_30) THEN m.car_0_to_30 END) AS mean_car_0_to_30,
  count(*) FILTER (WHERE m.flag_queda_acentuada = 1) / count(*) AS sharp_drop_share,
  avg(CASE WHEN m.p_value_1d BETWEEN 0 AND 1 THEN CASE WHEN m.p_value_1d < 0.05 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END END) AS significant_share,
  median(CASE WHEN m.days_to_price_recovery >= 0 AND NOT isnan(m.days_to_price_recovery) THEN m.days_to_price_recovery END) AS median_recovery_days
FROM silver_incidents i JOIN silver_market m ON i.incident_id = m.incident_id GROUP BY 1
-- query: repeat_victim_companies
WITH named AS (SELECT lower(regexp_replace(company_name, '^[\s\x0b\x{85}\p{Z}]+|[\s\x0b\x{85}\p{Z}]+$', '', 'g')) AS company, incident_date FROM silver_incidents),
followed AS (SELECT *, lead(incident_date) OVER (PARTITION BY company ORDER BY incident_date) AS later FROM named WHERE company <> '' AND incident_date IS NOT NULL),
gaps AS (SELECT *, CAST(floor((epoch_us(later) - epoch_us(incident_date)) / 86400000000.0) AS BIGINT) AS days FROM followed)
SELECT company, CAST(count(*) AS BIGINT) AS incidents, min(incident_date) AS first_incident, max(incident_date) AS last_incident,
  min(days) AS shortest_gap_days, median(days) AS median_gap_days
FROM gaps GROUP BY company HAVING count(*) > 1
-- query: affected_system_impact
WITH reported AS (SELECT incident_id, downtime_hours FROM incidents_master QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY src_file, src_line) = 1),
named AS (SELECT incident_id, flag_alto_impacto, unnest(string_split(systems_affected, ';')) AS part FROM silver_incidents),
systems AS (SELECT DISTINCT incident_id, flag_alto_impacto, lower(regexp_replace(part, '^[\s\x0b\x{85}\p{Z}]+|[\s\x0b\x{85}\p{Z}]+$', '', 'g')) AS system FROM named),
harm AS (SELECT s.system, CAST(count(*) AS BIGINT) AS incidents,
    median(CASE WHEN NOT isnan(r.downtime_hours) THEN r.downtime_hours END) AS median_downtime_hours,
    median(CASE WHEN NOT isnan(f.direct_loss_usd) THEN f.direct_loss_usd END) AS median_direct_loss_usd,
    count(*) FILTER (WHERE s.flag_alto_impacto = 1) / count(*) AS high_impact_share
  FROM systems s JOIN reported r ON s.incident_id IS NOT DISTINCT FROM r.incident_id LEFT JOIN silver_financial f ON s.incident_id = f.incident_id
  WHERE s.system <> '' GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY median_direct_loss_usd DESC NULLS LAST, system) AS INTEGER) AS impact_rank FROM harm
-- query: loss_development_by_year
WITH sent AS (SELECT i.ano_incidente, f.incident_id, f.updated_at, f.rn, CASE WHEN isnan(f.total_loss_usd) THEN 0 ELSE coalesce(f.total_loss_usd, 0) END AS loss
  FROM silver_incidents i JOIN fin_prepared f ON i.incident_id = f.incident_id WHERE i.ano_incidente IS NOT NULL AND f.updated_at IS NOT NULL),
ends AS (SELECT ano_incidente, CAST(unnest(range(0, (SELECT max(year(updated_at)) FROM sent) - ano_incidente + 1)) AS INTEGER) AS development_year
  FROM (SELECT DISTINCT ano_incidente FROM sent)),
latest AS (SELECT e.ano_incidente, e.development_year, s.loss FROM ends e JOIN sent s ON s.ano_incidente = e.ano_incidente AND year(s.updated_at) <= e.ano_incidente + e.development_year
  QUALIFY row_number() OVER (PARTITION BY e.ano_incidente, e.development_year, s.incident_id ORDER BY s.updated_at DESC, s.rn DESC) = 1),
states AS (SELECT e.ano_incidente, e.development_year, CAST(count(l.loss) AS BIGINT) AS incidents, CAST(coalesce(sum(l.loss), 0) AS DOUBLE) AS known_loss_usd
  FROM ends e LEFT JOIN latest l USING (ano_incidente, development_year) GROUP BY 1, 2),
grown AS (SELECT *, lag(known_loss_usd) OVER (PARTITION BY ano_incidente ORDER BY development_year) AS before FROM states)
SELECT * EXCLUDE (before), CASE WHEN before <> 0 THEN known_loss_usd / before END AS development_factor FROM grown
