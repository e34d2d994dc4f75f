"""DuckDB reference SQL for the data-quality queries, used by the tests to compute expected results."""

from flowsieve.operators.sql import (
    BRONZE,
    FLOW_FLOATS,
    PROBE_FLOATS,
    SILVER,
    impute_sql,
    unpivot_sql,
)
from flowsieve.schema import FLOW_COLUMNS, FLOW_SCHEMA, MEASURES
from flowsieve.sources.sql import CSV_FIELDS, csv_value

_CONTENT_COLUMNS = ", ".join(FLOW_COLUMNS)

_FIRST_INVALID_COLUMN = " ".join(
    f"WHEN fields[{position}] <> '' AND {csv_value(position)} IS NULL THEN '{name}'"
    for position, name in enumerate(FLOW_SCHEMA.names, 1)
)

CSV_QUARANTINE = f"""
SELECT line_id, file_name, line_no, field_count,
    CASE WHEN field_count < 22 THEN 'too_few_fields' WHEN field_count > 22 THEN 'too_many_fields'
         ELSE 'bad_value' END AS reason,
    bad_column
FROM (
    SELECT *, len(fields)::INT AS field_count,
        CASE WHEN len(fields) <> 22 THEN NULL {_FIRST_INVALID_COLUMN} END AS bad_column
    FROM ({CSV_FIELDS})
) WHERE field_count <> 22 OR bad_column IS NOT NULL
"""

FLOW_VALIDATION = """
SELECT row_idx, flow_id, 'unknown_label' AS rule_name FROM flows WHERE label IS NULL OR label NOT IN ('ddos', 'Benign')
UNION ALL SELECT row_idx, flow_id, 'missing_key_column' FROM flows
    WHERE coalesce(src_ip, '') = '' OR dst_port IS NULL OR flow_duration IS NULL OR fwd_pkts IS NULL OR bwd_pkts IS NULL
UNION ALL SELECT row_idx, flow_id, 'port_out_of_range' FROM flows WHERE dst_port < 0 OR dst_port > 65535
UNION ALL SELECT row_idx, flow_id, 'negative_measure' FROM flows WHERE least(flow_duration, fwd_pkts, bwd_pkts) < 0
UNION ALL SELECT row_idx, flow_id, 'repeated_flow_id' FROM flows
    QUALIFY row_idx > min(row_idx) OVER (PARTITION BY flow_id)
"""

SILVER_LINEAGE = f"""
SELECT row_idx, flow_id, min(row_idx) OVER w AS first_row_idx, count(*) OVER w AS group_size,
    raw IS NOT DISTINCT FROM arg_min(raw, row_idx) OVER w AS same_before_cleaning
FROM ({impute_sql(f"SELECT *, [{', '.join(FLOW_FLOATS)}] AS raw FROM flows")})
WINDOW w AS (PARTITION BY {_CONTENT_COLUMNS}) QUALIFY group_size > 1
"""

_NEEDS_IMPUTATION = " OR ".join(
    f"(isfinite({name}) IS NOT TRUE AND (SELECT bool_or(isfinite({name})) FROM flows))"
    for name in FLOW_FLOATS
)

LAYER_RECONCILIATION = f"""
WITH raw AS (
    SELECT label, count(*) AS raw_rows, count(DISTINCT flow_id) AS flow_ids,
        count(*) FILTER (gets_filled) AS filled_rows
    FROM (SELECT *, {_NEEDS_IMPUTATION} AS gets_filled FROM flows) GROUP BY label
), bronze AS (
    SELECT label, count(*) AS distinct_bronze_rows FROM (SELECT DISTINCT * FROM ({BRONZE})) GROUP BY label
), silver AS (
    SELECT label, count(*) AS silver_rows FROM ({SILVER}) GROUP BY label
)
SELECT raw.*, distinct_bronze_rows, silver_rows FROM raw
JOIN bronze ON raw.label IS NOT DISTINCT FROM bronze.label JOIN silver ON raw.label IS NOT DISTINCT FROM silver.label
"""

LABEL_CONFLICTS = f"""
SELECT min(row_idx) AS first_row_idx, src_ip, dst_ip, dst_port,
    count(*) FILTER (label = 'ddos') AS attack_rows, count(*) FILTER (label = 'Benign') AS benign_rows
FROM flows WHERE label IN ('ddos', 'Benign')
GROUP BY {", ".join(name for name in FLOW_COLUMNS if name != "label")} HAVING count(DISTINCT label) = 2
"""

IMPUTATION_IMPACT = f"""
WITH cells AS (
    SELECT label, column_name, CASE WHEN isfinite(value) THEN value END AS number,
        coalesce(number, avg(number) OVER (PARTITION BY column_name)) AS filled
    FROM ({unpivot_sql("flows", FLOW_FLOATS, "label")})
)
SELECT label, column_name, count(*) AS row_count, count(*) - count(number) AS gap_count,
    avg(number) AS observed_mean, avg(filled) AS filled_mean
FROM cells GROUP BY ALL
"""

COLUMN_PROFILE = f"""
SELECT column_name, count(*) FILTER (value IS NULL) AS null_count, count(*) FILTER (isnan(value)) AS nan_count,
    count(*) FILTER (isinf(value)) AS infinite_count, count(number) AS finite_count,
    count(DISTINCT number) AS distinct_count, min(number) AS min_value, max(number) AS max_value,
    avg(number) AS mean_value, stddev_pop(number) AS stddev_value
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS number FROM ({unpivot_sql("flows", MEASURES)}))
GROUP BY column_name
"""

FEATURE_SEPARATION = f"""
WITH cells AS (
    SELECT column_name, label, CASE WHEN isfinite(value) AND label IN ('ddos', 'Benign') THEN value END AS number
    FROM ({unpivot_sql("flows", MEASURES, "label")})
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY column_name ORDER BY number NULLS LAST)
        + (count(*) OVER (PARTITION BY column_name, number) - 1) / 2 AS mid_rank
    FROM cells
)
SELECT column_name, count(number) FILTER (label = 'ddos') AS attack_values,
    count(number) FILTER (label = 'Benign') AS benign_values,
    (sum(mid_rank) FILTER (label = 'ddos' AND number IS NOT NULL) - attack_values * (attack_values + 1) / 2)
        / nullif(attack_values * benign_values, 0) AS auc
FROM ranked GROUP BY column_name
"""

MESSAGES = "(SELECT DISTINCT ON (message_id) * FROM flow_feed)"

FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT column_name, is_old, CASE WHEN isfinite(value) THEN value END AS number
    FROM ({unpivot_sql("flows", MEASURES, "true AS is_old")} UNION ALL {unpivot_sql(MESSAGES, MEASURES, "false")})
), shares AS (
    SELECT *,
        count(number) FILTER (is_old) OVER so_far / nullif(count(number) FILTER (is_old) OVER whole, 0) AS old_share,
        count(number) FILTER (NOT is_old) OVER so_far
            / nullif(count(number) FILTER (NOT is_old) OVER whole, 0) AS new_share
    FROM cells WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY number)
)
SELECT column_name, count(number) FILTER (is_old) AS old_count, count(number) FILTER (NOT is_old) AS new_count,
    max(abs(old_share - new_share)) AS ks_distance
FROM shares GROUP BY column_name
"""

REDUNDANT_FEATURES = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM probe_flows),
cells AS MATERIALIZED (FROM ({unpivot_sql("numbered", PROBE_FLOATS, "row_no")}) WHERE isfinite(value))
SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS row_count,
    corr(a.value, b.value) AS correlation
FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.column_name < b.column_name
GROUP BY column_a, column_b
HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value) AND abs(correlation) >= 0.9
"""

LATE_FLOW_AUDIT = f"""
WITH lags AS (
    SELECT label, epoch_us(max(started_at) OVER (ORDER BY sent_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP))
        - epoch_us(started_at) AS lag
    FROM {MESSAGES} WHERE started_at IS NOT NULL
)
SELECT allowed_seconds, (SELECT count(*) FROM lags) AS total_messages,
    (SELECT count(*) FROM lags WHERE lag > allowed_seconds * 1000000::BIGINT) AS late_messages,
    (SELECT count(*) FROM lags WHERE lag > allowed_seconds * 1000000::BIGINT AND label = 'ddos') AS late_attack_messages
FROM (VALUES (60), (600), (3600), (86400)) allowances(allowed_seconds)
"""
