"""DuckDB statements of what the batch jobs store. The tests compare the queries with them."""

from flowsieve.operators.sql import PROBE_FLOATS, SILVER, clean_sql
from flowsieve.sources.sql import (
    CSV_CELLS,
    CSV_COLUMN_TYPES,
    CSV_FLOWS,
    JSON_CELLS,
    JSON_FLOWS,
    JSON_KEY_TYPES,
    try_cast_sql,
)


def round_half_up_sql(numerator: str, denominator: str, decimals: int) -> str:
    """A ratio of integers with halves rounded away from zero, free of floating-point error."""
    scale = 10**decimals
    magnitude = f"(2 * {scale} * abs({numerator})::HUGEINT + {denominator}) // nullif(2 * {denominator}, 0)"
    return f"(sign({numerator}) * ({magnitude}))::DOUBLE / {scale}"


_TOP_SOURCE_IPS = """
SELECT src_ip, count(*) AS attack_count FROM silver WHERE is_attack
GROUP BY src_ip ORDER BY attack_count DESC, src_ip NULLS LAST LIMIT 20
"""

_TRAFFIC_BY_LABEL = """
SELECT label, count(*) AS total_flows, sum(fwd_pkts)::BIGINT AS total_fwd_packets,
    sum(bwd_pkts)::BIGINT AS total_bwd_packets
FROM silver GROUP BY label ORDER BY label NULLS FIRST
"""

_ATTACK_RATE_BY_PORT = f"""
SELECT *, {round_half_up_sql("attack_flows", "total_flows", 4)} AS attack_rate
FROM (SELECT dst_port, count(*) AS total_flows, count(*) FILTER (is_attack) AS attack_flows FROM silver GROUP BY 1)
ORDER BY attack_rate DESC, total_flows DESC, dst_port NULLS LAST LIMIT 20
"""

_FLOW_DURATION_STATS = f"""
SELECT label, {round_half_up_sql("sum(flow_duration)", "count(flow_duration)", 2)} AS mean_duration,
    min(flow_duration) AS min_duration, max(flow_duration) AS max_duration
FROM silver GROUP BY label
"""


def _silver_cte(rows: str, attack_label: str = "ddos") -> str:
    return f"WITH silver AS MATERIALIZED (SELECT *, label = '{attack_label}' AS is_attack FROM ({rows}))"


def combined_gold_sql(silver: str, attack_label: str = "ddos") -> str:
    """The four reports on the rows of a statement, as one table."""
    return f"""
    {_silver_cte(silver, attack_label)}
    SELECT report_name, src_ip, label, dst_port, * EXCLUDE (report_name, src_ip, label, dst_port) FROM (
        SELECT 'top_source_ips' AS report_name, * FROM ({_TOP_SOURCE_IPS})
        UNION ALL BY NAME SELECT 'traffic_by_label' AS report_name, * FROM ({_TRAFFIC_BY_LABEL})
        UNION ALL BY NAME SELECT 'attack_rate_by_port' AS report_name, * FROM ({_ATTACK_RATE_BY_PORT})
        UNION ALL BY NAME SELECT 'flow_duration_stats' AS report_name, * FROM ({_FLOW_DURATION_STATS})
    )"""


def _inferred_gold_sql(cells: str, types: str) -> str:
    """The stacked reports from one row per line and column. The names ``types`` and ``records`` stay in scope."""
    roles = {
        "fwd_pkts": "Tot Fwd Pkts",
        "bwd_pkts": "Tot Bwd Pkts",
        "flow_duration": "Flow Duration",
    }
    measures = ", ".join(
        f"{try_cast_sql(f'record[{header!r}]', 'double')} AS {name}"
        for name, header in roles.items()
    )
    return rf"""
    WITH types AS MATERIALIZED ({types}), numbers AS MATERIALIZED (
        SELECT *, if(isfinite(TRY_CAST(text AS DOUBLE)), TRY_CAST(text AS DOUBLE), NULL) AS number FROM ({cells})
    ), filled AS (
        SELECT line_id, column_name, CASE
            WHEN data_type = 'double' THEN regexp_replace((coalesce(number, mean) + 0)::VARCHAR, '\.0$', '')
            WHEN data_type LIKE '%int' THEN TRY_CAST(text AS BIGINT)::VARCHAR ELSE text END AS value
        FROM numbers JOIN types USING (column_name)
        JOIN (SELECT column_name, avg(number) AS mean FROM numbers GROUP BY 1) USING (column_name)
    ), records AS MATERIALIZED (
        SELECT DISTINCT map_from_entries(list((column_name, value) ORDER BY column_name)) AS record
        FROM filled GROUP BY line_id
    ), silver AS MATERIALIZED (
        SELECT record['Src IP'] AS src_ip, record['Label'] AS label, label = 'ddos' AS is_attack,
            {try_cast_sql("record['Dst Port']", "bigint")} AS dst_port, {measures}
        FROM records)
    SELECT report_name, src_ip, label, dst_port, * EXCLUDE (report_name, src_ip, label, dst_port) FROM (
        SELECT 'top_source_ips' AS report_name, * FROM ({_TOP_SOURCE_IPS})
        UNION ALL BY NAME SELECT 'traffic_by_label' AS report_name, label, count(*) AS total_flows,
            sum(fwd_pkts) AS total_fwd_packets, sum(bwd_pkts) AS total_bwd_packets FROM silver GROUP BY label
        UNION ALL BY NAME SELECT 'attack_rate_by_port' AS report_name, * FROM ({_ATTACK_RATE_BY_PORT})
        UNION ALL BY NAME SELECT 'flow_duration_stats' AS report_name, label,
            round(avg(flow_duration), 2) AS mean_duration, min(flow_duration) AS min_duration,
            max(flow_duration) AS max_duration FROM silver GROUP BY label
    )"""


GOLD_AND_INFERRED_CSV_COLUMNS = f"""
{_inferred_gold_sql(CSV_CELLS, CSV_COLUMN_TYPES)}
UNION ALL BY NAME SELECT 'bronze_schema' AS report_name, * FROM types
"""

GOLD_AND_INFERRED_JSON_COLUMNS = f"""
{_inferred_gold_sql(JSON_CELLS, JSON_KEY_TYPES)}
UNION ALL BY NAME SELECT 'silver_schema' AS report_name, column_name, data_type, count(value) AS value_count,
    avg(TRY_CAST(value AS DOUBLE)) FILTER (data_type = 'double') AS mean_value
FROM (SELECT unnest(map_keys(record)) AS column_name, unnest(map_values(record)) AS value FROM records)
JOIN types USING (column_name) GROUP BY ALL
"""

TOP_SOURCE_IPS = _silver_cte(SILVER) + _TOP_SOURCE_IPS

TRAFFIC_BY_LABEL = _silver_cte(SILVER) + _TRAFFIC_BY_LABEL

ATTACK_RATE_BY_PORT = _silver_cte(SILVER) + _ATTACK_RATE_BY_PORT

FLOW_DURATION_STATS = _silver_cte(SILVER) + _FLOW_DURATION_STATS

LABEL_OVERVIEW = f"""
SELECT traffic.*, durations.* EXCLUDE (label)
FROM ({TRAFFIC_BY_LABEL}) traffic JOIN ({FLOW_DURATION_STATS}) durations
    ON traffic.label IS NOT DISTINCT FROM durations.label
"""

BRONZE_FROM_CSV = f"SELECT * EXCLUDE (row_idx, flow_id) FROM ({CSV_FLOWS})"

SILVER_FROM_CSV = clean_sql(BRONZE_FROM_CSV)

SILVER_FROM_JSON = clean_sql(JSON_FLOWS)

GOLD_FROM_FLOWS = combined_gold_sql(SILVER)

GOLD_FROM_CSV = combined_gold_sql(SILVER_FROM_CSV)

_PROBE_SILVER = f"""
SELECT client_addr AS src_ip, verdict AS label, server_port AS dst_port, span_us AS flow_duration,
    pkts_out AS fwd_pkts, pkts_back AS bwd_pkts
FROM ({clean_sql("SELECT * EXCLUDE (record_no) FROM probe_flows", PROBE_FLOATS)})
"""

GOLD_FROM_PROBE = f"""
SELECT * RENAME (src_ip AS client_addr, label AS verdict, dst_port AS server_port)
FROM ({combined_gold_sql(_PROBE_SILVER, "attack")})
"""

LATEST_EXPORTED = "FROM flows QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY row_idx DESC) = 1"

LATEST_MESSAGES = """
FROM flow_feed QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY sent_at DESC, message_id DESC) = 1
"""

CURRENT_FLOWS = f"""
SELECT flow_id, * EXCLUDE (flow_id) FROM ({LATEST_MESSAGES})
UNION ALL BY NAME
SELECT * EXCLUDE (row_idx) FROM ({LATEST_EXPORTED}) WHERE flow_id NOT IN (SELECT flow_id FROM flow_feed)
"""

BACKFILLED_DAILY_TRAFFIC = f"""
WITH both_kinds AS (
    SELECT *, false AS is_late FROM flows
    UNION ALL BY NAME
    SELECT *, true AS is_late FROM ({LATEST_MESSAGES}) WHERE flow_id NOT IN (SELECT flow_id FROM flows)
)
SELECT started_at::DATE AS flow_date, label, count(*) AS total_flows, sum(fwd_pkts)::BIGINT AS total_fwd_packets,
    sum(bwd_pkts)::BIGINT AS total_bwd_packets, bool_or(bool_or(is_late)) OVER (PARTITION BY flow_date) AS rewritten
FROM both_kinds GROUP BY flow_date, label
"""

LABEL_HISTORY = f"""
WITH versions AS (
    SELECT DISTINCT flow_id, sent_at, message_id, label FROM flow_feed
    UNION ALL BY NAME SELECT flow_id, label FROM ({LATEST_EXPORTED})
), runs AS (
    FROM versions WINDOW w AS (PARTITION BY flow_id ORDER BY sent_at NULLS FIRST, message_id)
    QUALIFY row_number() OVER w = 1 OR label IS DISTINCT FROM lag(label) OVER w
)
SELECT flow_id, (row_number() OVER w)::INT AS version_no, label, sent_at AS valid_from, lead(sent_at) OVER w AS valid_to
FROM runs WINDOW w AS (PARTITION BY flow_id ORDER BY sent_at NULLS FIRST, message_id)
"""

ARCHIVE_TOTALS = f"""
SELECT origin, started_at::DATE AS flow_date, label, count(*) AS total_flows,
    sum(fwd_pkts)::BIGINT AS total_fwd_packets, sum(bwd_pkts)::BIGINT AS total_bwd_packets,
    if(flow_date < DATE '2025-02-15', 0, total_flows) AS stored_flows
FROM (
    SELECT 'json_lines' AS origin, * FROM ({JSON_FLOWS})
    UNION ALL BY NAME SELECT 'csv_lines' AS origin, * FROM ({CSV_FLOWS})
    UNION ALL BY NAME SELECT 'flows' AS origin, * FROM flows
) GROUP BY origin, flow_date, label
"""
