"""DuckDB reference queries for the streams' output after all input is processed. Tests compare the two results."""

from flowsieve.operators.sql import FLOW_FLOATS
from flowsieve.plans.sql import LATEST_MESSAGES, round_half_up_sql, combined_gold_sql
from flowsieve.quality.sql import MESSAGES
from flowsieve.schema import FLOW_COLUMNS, ID_COLUMNS
from flowsieve.sources.sql import CSV_FIELDS, csv_value
from flowsieve.traffic.sql import build_episodes_sql

_TYPED_FIELDS = ", ".join(
    f"{csv_value(position)} AS {name}"
    for position, name in enumerate(FLOW_COLUMNS, len(ID_COLUMNS) + 1)
)

BRONZE_BY_FILE = f"SELECT file_name, {_TYPED_FIELDS} FROM ({CSV_FIELDS})"

_EXPORT_MEANS_IN_GAPS = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} "
    f"ELSE (SELECT avg({name}::DOUBLE)::{sql_type} FROM flows WHERE isfinite({name})) END AS {name}"
    for name, sql_type in FLOW_FLOATS.items()
)

FEED_SILVER = f"""
SELECT DISTINCT * EXCLUDE (message_id, sent_at, flow_id) REPLACE ({_EXPORT_MEANS_IN_GAPS}) FROM flow_feed
"""

FEED_GOLD = combined_gold_sql(LATEST_MESSAGES)

PORT_WINDOWS = f"""
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, started_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM {MESSAGES} WHERE started_at IS NOT NULL
)
SELECT window_start, dst_port, count(*) AS total_messages, count(*) FILTER (label = 'ddos') AS attack_messages,
    {round_half_up_sql("attack_messages", "total_messages", 4)} AS attack_rate
FROM placed GROUP BY window_start, dst_port
"""

FEED_EPISODES = f"""
SELECT dst_ip, min(started_at) AS episode_start, max(started_at) AS episode_end, count(*) AS attack_messages,
    coalesce(sum(fwd_pkts), 0)::BIGINT AS attack_packets
FROM ({build_episodes_sql(MESSAGES)}) GROUP BY dst_ip, episode
"""

FLOOD_ALERTS = f"""
WITH RECURSIVE crowded AS MATERIALIZED (
    SELECT dst_ip, alert_at, count(*) AS recent_messages, count(DISTINCT src_ip) AS recent_sources
    FROM (SELECT DISTINCT dst_ip, sent_at AS alert_at FROM flow_feed) JOIN {MESSAGES} USING (dst_ip)
    WHERE sent_at > alert_at - INTERVAL 5 MINUTE AND sent_at <= alert_at GROUP BY ALL HAVING count(*) >= 5
), raised(dst_ip, alert_at) AS (
    SELECT dst_ip, min(alert_at) FROM crowded GROUP BY dst_ip
    UNION ALL
    SELECT dst_ip, min(crowded.alert_at) FROM raised JOIN crowded USING (dst_ip)
    WHERE crowded.alert_at >= raised.alert_at + INTERVAL 30 MINUTE GROUP BY dst_ip
)
FROM raised JOIN crowded USING (dst_ip, alert_at)
"""

KNOWN_ATTACKER_MESSAGES = f"""
SELECT message_id, flow_id, src_ip, dst_ip, label, past_attack_flows, last_attack_at
FROM {MESSAGES} JOIN (
    SELECT src_ip, count(*) AS past_attack_flows, max(started_at) AS last_attack_at
    FROM flows WHERE label = 'ddos' GROUP BY src_ip
) USING (src_ip)
"""
