"""DuckDB statements of what the traffic queries return, written the plain way. The tests compare the two."""

from flowsieve.operators.sql import SILVER

_OCTET_PATTERN = r"(0|[1-9]\d?|1\d\d|2[0-4]\d|25[0-5])"


def _ipv4_to_int_sql(text: str) -> str:
    octets = " + ".join(
        f"TRY_CAST(split_part({text}, '.', {n}) AS BIGINT) * {256 ** (4 - n)}"
        for n in range(1, 5)
    )
    return rf"CASE WHEN regexp_full_match({text}, '({_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}') THEN {octets} END"


def build_episodes_sql(flows: str) -> str:
    """The attack flows of a table, each with the number of its target's ``episode``."""
    return f"""
    SELECT *, count(*) FILTER (pause > INTERVAL 300 SECOND) OVER (PARTITION BY dst_ip ORDER BY started_at) AS episode
    FROM (
        SELECT *, started_at - lag(started_at) OVER (PARTITION BY dst_ip ORDER BY started_at) AS pause
        FROM {flows} WHERE label = 'ddos' AND dst_ip IS NOT NULL AND started_at IS NOT NULL
    )"""


DAILY_TOP_SOURCES = f"""
WITH ranks AS MATERIALIZED (
    SELECT started_at::DATE AS flow_date,
        (row_number() OVER (PARTITION BY flow_date ORDER BY count(*) DESC, src_ip NULLS LAST))::INT AS source_rank,
        src_ip, count(*) AS attack_count
    FROM ({SILVER}) WHERE label = 'ddos' AND started_at IS NOT NULL GROUP BY flow_date, src_ip
)
SELECT today.*, earlier.source_rank AS previous_rank
FROM ranks today
LEFT JOIN ranks earlier ON earlier.flow_date = today.flow_date - 1 AND earlier.src_ip IS NOT DISTINCT FROM today.src_ip
WHERE today.source_rank <= 20
"""

PORT_RISK_RANKING = f"""
WITH ports AS (
    SELECT dst_port, count(*) AS n, count(*) FILTER (label = 'ddos') AS attack_flows, attack_flows / n AS p,
        1.96::DOUBLE AS z
    FROM ({SILVER}) GROUP BY dst_port HAVING attack_flows > 0
)
SELECT dst_port, n AS total_flows, attack_flows,
    (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS rate_lower_bound,
    (row_number() OVER (ORDER BY rate_lower_bound DESC, dst_port NULLS LAST))::INT AS port_rank
FROM ports
"""

DURATION_PERCENTILES = f"""
WITH sorted AS (
    SELECT label, count(flow_duration) AS n, list(flow_duration ORDER BY flow_duration NULLS LAST) AS durations
    FROM ({SILVER}) GROUP BY label
)
SELECT label, n AS duration_count, durations[(n * 50 + 99) // 100] AS p50_duration,
    durations[(n * 90 + 99) // 100] AS p90_duration, durations[(n * 99 + 99) // 100] AS p99_duration
FROM sorted
"""

TRAFFIC_CUBE = """
SELECT grouping(flow_date, protocol, label)::INT AS rolled_up, flow_date, protocol, label, count(*) AS total_flows,
    count(DISTINCT src_ip) AS distinct_sources, sum(fwd_pkts)::BIGINT AS total_fwd_packets,
    sum(bwd_pkts)::BIGINT AS total_bwd_packets
FROM (SELECT *, started_at::DATE AS flow_date FROM flows) GROUP BY CUBE (flow_date, protocol, label) HAVING count(*) > 0
"""

_ATTACK_VECTOR = """
    CASE WHEN protocol = 6 AND syn_count > 0 AND ack_count = 0 THEN 'syn_flood'
         WHEN protocol = 6 AND flow_duration >= 10000000 THEN 'slow_tcp'
         WHEN protocol = 6 THEN 'tcp_flood'
         WHEN protocol = 17 AND src_port IN (53, 123, 1900, 11211) THEN 'reflection'
         WHEN protocol = 17 THEN 'udp_flood'
         ELSE 'other' END"""

ATTACK_VECTOR_MIX = f"""
SELECT started_at::DATE AS flow_date, {_ATTACK_VECTOR} AS attack_vector,
    count(*) AS attack_flows, coalesce(sum(fwd_bytes), 0)::BIGINT AS attack_bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY flow_date) AS flow_share
FROM flows WHERE label = 'ddos' GROUP BY flow_date, attack_vector
"""

SOURCE_PROFILES = """
SELECT src_ip, count(*) AS total_flows, count(*) FILTER (label = 'ddos') AS attack_flows,
    count(DISTINCT dst_ip) AS distinct_targets, count(DISTINCT dst_port) AS distinct_ports,
    count(*) FILTER (bwd_pkts = 0) AS unanswered_flows, min(started_at) AS first_seen, max(started_at) AS last_seen,
    list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2] AS median_gap_us
FROM (
    SELECT *, epoch_us(started_at) - epoch_us(lag(started_at) OVER (PARTITION BY src_ip ORDER BY started_at)) AS gap
    FROM flows WHERE src_ip IS NOT NULL
) GROUP BY src_ip
"""

TARGET_PROFILES = """
SELECT dst_ip, count(*) AS attack_flows, coalesce(sum(fwd_bytes), 0)::BIGINT AS attack_bytes,
    count(DISTINCT src_ip) AS attack_sources, first(src_ip ORDER BY source_flows DESC, src_ip) AS top_source,
    max(source_flows) AS top_source_flows, first(dst_port ORDER BY port_flows DESC, dst_port) AS top_port
FROM (
    SELECT *, count(src_ip) OVER (PARTITION BY dst_ip, src_ip) AS source_flows,
        count(dst_port) OVER (PARTITION BY dst_ip, dst_port) AS port_flows
    FROM flows WHERE label = 'ddos' AND dst_ip IS NOT NULL
) GROUP BY dst_ip
"""

SPOOFING_ESTIMATE = f"""
SELECT dst_ip, {_ATTACK_VECTOR} AS attack_vector, count(*) AS attack_flows,
    count(*) FILTER (src_ip IS NOT NULL AND 1 IN (ids, connections)) AS one_off_flows,
    one_off_flows / attack_flows AS one_off_share
FROM (
    SELECT *, count(DISTINCT flow_id) OVER own AS ids,
        count(DISTINCT (src_port, dst_ip, dst_port, protocol, started_at)) OVER own AS connections
    FROM flows WINDOW own AS (PARTITION BY src_ip)
)
WHERE label = 'ddos' AND dst_ip IS NOT NULL GROUP BY dst_ip, attack_vector
"""

SOURCE_ENTROPY = """
SELECT dst_ip, hour_start, count(*) AS total_flows, avg(log2(flows / source_flows)) AS source_entropy,
    avg(log2(flows / port_flows)) AS port_entropy
FROM (
    SELECT dst_ip, date_trunc('hour', started_at) AS hour_start,
        count(*) OVER (PARTITION BY dst_ip, hour_start) AS flows,
        count(*) OVER (PARTITION BY dst_ip, hour_start, src_ip) AS source_flows,
        count(*) OVER (PARTITION BY dst_ip, hour_start, dst_port) AS port_flows
    FROM flows WHERE dst_ip IS NOT NULL AND started_at IS NOT NULL
) GROUP BY ALL
"""

SCANNING_SOURCES = """
SELECT src_ip, date_trunc('hour', started_at) AS hour_start, count(*) AS probe_count,
    count(DISTINCT dst_ip) AS distinct_targets, count(DISTINCT dst_port) AS distinct_ports,
    count(DISTINCT (dst_ip, dst_port)) AS distinct_endpoints
FROM flows
WHERE protocol = 6 AND syn_count > 0 AND ack_count = 0
    AND src_ip IS NOT NULL AND dst_ip IS NOT NULL AND dst_port IS NOT NULL AND started_at IS NOT NULL
GROUP BY src_ip, hour_start HAVING distinct_endpoints >= 10
"""

_NETWORK_OWNER_CTES = rf"""
WITH blocks AS (
    SELECT block_id, network_name, {_ipv4_to_int_sql("split_part(cidr_block, '/', 1)")} AS low,
        1::BIGINT << (32 - split_part(cidr_block, '/', 2)::INT) AS size
    FROM address_blocks WHERE regexp_full_match(cidr_block, '[^/]*/(\d|[12]\d|3[0-2])')
), owners AS (
    SELECT src_ip, first(network_name ORDER BY size, block_id DESC) AS network_name
    FROM (SELECT DISTINCT src_ip, {_ipv4_to_int_sql("src_ip")} AS address FROM flows)
    JOIN blocks ON address >= low AND address < low + size WHERE low % size = 0 GROUP BY src_ip
)"""

ATTACK_BY_NETWORK = f"""{_NETWORK_OWNER_CTES}
SELECT network_name, count(*) AS total_flows, count(*) FILTER (label = 'ddos') AS attack_flows,
    count(DISTINCT src_ip) FILTER (label = 'ddos') AS attack_sources
FROM flows LEFT JOIN owners USING (src_ip) GROUP BY network_name
"""

REFLECTOR_INVENTORY = f"""{_NETWORK_OWNER_CTES}
SELECT network_name, service, count(DISTINCT src_ip) AS reflectors, count(*) AS attack_flows,
    coalesce(sum(fwd_bytes), 0)::BIGINT AS attack_bytes
FROM flows LEFT JOIN owners USING (src_ip)
JOIN (VALUES (53, 'dns'), (123, 'ntp'), (1900, 'ssdp'), (11211, 'memcached')) known(src_port, service) USING (src_port)
WHERE label = 'ddos' AND protocol = 17 AND src_ip IS NOT NULL GROUP BY ALL
"""

_PREFIX_LEVEL_CTES = ", ".join(
    f"""counted_{length} AS (
        SELECT address, explained, {length} AS prefix_length, address >> {32 - length} << {32 - length} AS network,
            count(*) OVER (PARTITION BY network) AS attack_flows,
            count(*) FILTER (NOT explained) OVER (PARTITION BY network) AS residual_flows,
            residual_flows > 0 AND residual_flows * 100 >= count(*) OVER () AS reported
        FROM after_{length + 8}
    ), after_{length} AS (SELECT address, explained OR reported AS explained FROM counted_{length})"""
    for length in (32, 24, 16, 8, 0)
)

HEAVY_ATTACK_PREFIXES = f"""
WITH after_40 AS (
    SELECT {_ipv4_to_int_sql("src_ip")} AS address, false AS explained
    FROM flows WHERE label = 'ddos' AND address IS NOT NULL
), {_PREFIX_LEVEL_CTES}
SELECT DISTINCT concat_ws('.', network >> 24, (network >> 16) % 256, (network >> 8) % 256, network % 256)
    || '/' || prefix_length AS cidr_block, prefix_length, attack_flows, residual_flows
FROM ({" UNION ALL ".join(f"FROM counted_{length}" for length in (32, 24, 16, 8, 0))}) WHERE reported
"""

ATTACKER_RETENTION = """
WITH active AS (
    SELECT DISTINCT src_ip, started_at::DATE AS flow_date,
        (min(started_at) OVER (PARTITION BY src_ip))::DATE AS first_date
    FROM flows WHERE label = 'ddos' AND src_ip IS NOT NULL AND started_at IS NOT NULL
), cohorts AS (SELECT first_date, count(DISTINCT src_ip) AS cohort_sources FROM active GROUP BY first_date)
SELECT first_date, (flow_date - first_date)::INT AS days_later, count(*) AS active_sources, cohort_sources
FROM active JOIN cohorts USING (first_date) GROUP BY ALL
"""

BLOCKLIST_BACKTEST = """
WITH dated AS (SELECT started_at::DATE AS flow_date, src_ip, label FROM flows WHERE started_at IS NOT NULL),
listed AS (
    SELECT dates.flow_date, src_ip, true AS is_listed
    FROM (SELECT DISTINCT flow_date FROM dated) dates JOIN dated ON dated.flow_date < dates.flow_date
    WHERE label = 'ddos' AND src_ip IS NOT NULL GROUP BY dates.flow_date, src_ip
    QUALIFY row_number() OVER (PARTITION BY dates.flow_date ORDER BY count(*) DESC, src_ip) <= 20
)
SELECT flow_date, (SELECT count(*) FROM listed other WHERE other.flow_date = dated.flow_date)::INT AS listed_sources,
    count(*) FILTER (label = 'ddos') AS attack_flows,
    count(*) FILTER (label = 'ddos' AND is_listed) AS blocked_attack_flows,
    count(*) FILTER (label = 'Benign') AS benign_flows,
    count(*) FILTER (label = 'Benign' AND is_listed) AS blocked_benign_flows
FROM dated LEFT JOIN listed USING (flow_date, src_ip) GROUP BY flow_date
"""

ALLOWLIST_BACKTEST = """
WITH dated AS (SELECT started_at::DATE AS flow_date, src_ip, label FROM flows WHERE started_at IS NOT NULL),
records AS (
    SELECT src_ip, min(flow_date) FILTER (label = 'Benign') AS first_benign,
        min(flow_date) FILTER (label = 'ddos') AS first_attack
    FROM dated GROUP BY src_ip
), judged AS (
    SELECT *, first_benign < flow_date AND (first_attack < flow_date) IS NOT TRUE AS admitted
    FROM dated LEFT JOIN records USING (src_ip)
)
SELECT flow_date, count(*) FILTER (label = 'ddos') AS attack_flows,
    count(*) FILTER (label = 'ddos' AND admitted) AS admitted_attack_flows,
    count(*) FILTER (label = 'Benign') AS benign_flows,
    count(*) FILTER (label = 'Benign' AND admitted) AS admitted_benign_flows
FROM judged GROUP BY flow_date
"""

RATE_LIMIT_BACKTEST = """
WITH paced AS (
    SELECT label, count(*) OVER (PARTITION BY src_ip, date_trunc('minute', started_at)) AS pace
    FROM flows WHERE src_ip IS NOT NULL AND started_at IS NOT NULL
), judged AS (
    SELECT *, greatest(pace - flows_per_minute, 0) / pace AS chance_of_drop
    FROM (VALUES (1), (2), (5), (10), (30), (100)) limits(flows_per_minute) LEFT JOIN paced ON pace > 0
)
SELECT flows_per_minute, count(*) FILTER (label = 'ddos') AS attack_flows,
    coalesce(sum(chance_of_drop) FILTER (label = 'ddos'), 0) AS dropped_attack_flows,
    count(*) FILTER (label = 'Benign') AS benign_flows,
    coalesce(sum(chance_of_drop) FILTER (label = 'Benign'), 0) AS dropped_benign_flows
FROM judged GROUP BY flows_per_minute
"""

ATTACK_SIGNATURES = """
WITH matches AS (
    SELECT DISTINCT row_idx, label, dst_ip, protocol, port.test AS dst_port, reflector.test AS src_port,
        handshake.test AS half_open, size.test AS packet_bytes_from
    FROM flows,
        unnest([NULL, dst_port]) port(test),
        unnest([NULL, if(protocol = 17 AND src_port IN (53, 123, 1900, 11211), src_port, NULL)]) reflector(test),
        unnest([NULL, if(protocol = 6 AND syn_count > 0 AND ack_count = 0, true, NULL)]) handshake(test),
        unnest([NULL, if(fwd_pkts > 0 AND fwd_bytes >= 0, fwd_bytes // fwd_pkts // 128 * 128, NULL)]) size(test)
    WHERE dst_ip IS NOT NULL AND protocol IS NOT NULL
), rules AS (
    SELECT * EXCLUDE (row_idx, label), count(*) FILTER (label = 'ddos') AS matched_attack_flows,
        count(*) FILTER (label = 'Benign') AS matched_benign_flows
    FROM matches GROUP BY ALL
), hosts AS (
    SELECT dst_ip, count(*) FILTER (label = 'ddos') AS attack_flows, count(*) FILTER (label = 'Benign') AS benign_flows
    FROM flows GROUP BY dst_ip
)
SELECT rules.*, matched_attack_flows / attack_flows AS attack_coverage,
    matched_benign_flows / greatest(benign_flows, 1) AS benign_share
FROM rules JOIN hosts USING (dst_ip)
WHERE matched_attack_flows > 0 AND matched_benign_flows * 49 <= matched_attack_flows
    AND matched_benign_flows * 50 <= benign_flows
QUALIFY row_number() OVER (
    PARTITION BY dst_ip ORDER BY matched_attack_flows DESC, matched_benign_flows,
        list_count([dst_port, src_port, half_open::INT, packet_bytes_from]) DESC, protocol,
        dst_port NULLS FIRST, src_port NULLS FIRST, half_open NULLS FIRST, packet_bytes_from NULLS FIRST
) = 1
"""

ATTACK_EPISODES = f"""
SELECT dst_ip, min(started_at) AS episode_start, max(started_at) AS episode_end, count(*) AS attack_flows,
    count(DISTINCT src_ip) AS attack_sources, coalesce(sum(fwd_pkts), 0)::BIGINT AS attack_packets
FROM ({build_episodes_sql("flows")}) GROUP BY dst_ip, episode
"""

PEAK_CONCURRENT_FLOWS = """
WITH spans AS (
    SELECT dst_ip, label, started_at, started_at + to_microseconds(flow_duration) AS ended_at FROM flows
    WHERE dst_ip IS NOT NULL AND started_at IS NOT NULL AND flow_duration BETWEEN 1 AND 86400000000
), instants AS (
    SELECT DISTINCT dst_ip, started_at AS peak_at, count(*) OVER (PARTITION BY dst_ip) AS total_flows FROM spans
)
SELECT dst_ip, total_flows, count(*) AS peak_flows, peak_at, count(*) FILTER (label = 'ddos') AS attack_flows_at_peak
FROM instants JOIN spans USING (dst_ip) WHERE started_at <= peak_at AND peak_at < ended_at
GROUP BY dst_ip, total_flows, peak_at
QUALIFY row_number() OVER (PARTITION BY dst_ip ORDER BY count(*) DESC, peak_at) = 1
"""

BANDWIDTH_TIMELINE = """
WITH spans AS (
    SELECT label, flow_duration, epoch_us(started_at) AS begins, begins + flow_duration AS ends,
        greatest(fwd_bytes, 0)::DOUBLE + greatest(bwd_bytes, 0) AS bytes,
        unnest(range(epoch_us(date_trunc('minute', started_at)), greatest(ends, begins + 1), 60000000)) AS minute
    FROM flows WHERE started_at IS NOT NULL AND flow_duration BETWEEN 0 AND 86400000000
), shares AS (
    SELECT *, CASE WHEN flow_duration = 0 THEN bytes
        ELSE bytes * (least(ends, minute + 60000000) - greatest(begins, minute)) / flow_duration END AS share
    FROM spans
)
SELECT make_timestamp(minute) AS minute_start, count(*) AS active_flows, sum(share) AS total_bytes,
    coalesce(sum(share) FILTER (label = 'ddos'), 0) AS attack_bytes
FROM shares GROUP BY minute
"""

VOLUME_SPIKES = """
WITH windows AS (
    SELECT dst_ip, time_bucket(INTERVAL 5 MINUTE, started_at) AS window_start, count(*) AS total_flows,
        count(*) FILTER (label = 'ddos') AS attack_flows
    FROM flows WHERE dst_ip IS NOT NULL AND started_at IS NOT NULL GROUP BY ALL
)
SELECT now.dst_ip, now.window_start, now.total_flows, coalesce(sum(past.total_flows), 0) / 12 AS baseline_flows,
    now.attack_flows
FROM windows now LEFT JOIN windows past ON past.dst_ip = now.dst_ip
    AND past.window_start >= now.window_start - INTERVAL 1 HOUR AND past.window_start < now.window_start
WHERE now.total_flows >= 10 GROUP BY 1, 2, 3, 5 HAVING now.total_flows > 5 * baseline_flows
"""

DETECTION_DELAY = f"""
SELECT attacks.dst_ip, min(started_at) AS episode_start, count(*) AS attack_flows,
    min(window_start) + INTERVAL 5 MINUTE AS detected_at,
    (epoch_us(detected_at) - epoch_us(episode_start)) / 1e6 AS delay_seconds,
    arg_min(spikes.attack_flows, window_start) AS surge_attack_flows, arg_min(total_flows, window_start) AS surge_flows
FROM ({build_episodes_sql("flows")}) attacks LEFT JOIN ({VOLUME_SPIKES}) spikes
    ON spikes.dst_ip = attacks.dst_ip AND window_start = time_bucket(INTERVAL 5 MINUTE, started_at)
    AND 2 * spikes.attack_flows >= total_flows
GROUP BY attacks.dst_ip, episode
"""

BENIGN_FLOWS_UNDER_ATTACK = """
WITH attacks AS (SELECT dst_ip, started_at FROM flows WHERE label = 'ddos' AND started_at IS NOT NULL), benign AS (
    SELECT *, EXISTS (
        FROM attacks WHERE attacks.dst_ip = flows.dst_ip
            AND attacks.started_at BETWEEN flows.started_at - INTERVAL 60 SECOND AND flows.started_at
    ) AS under_attack
    FROM flows WHERE label = 'Benign' AND started_at IS NOT NULL AND dst_ip IN (SELECT dst_ip FROM attacks)
)
SELECT dst_ip, under_attack, count(*) AS benign_flows, count(*) FILTER (bwd_pkts = 0) AS unanswered_flows,
    count(DISTINCT src_ip) AS benign_sources
FROM benign GROUP BY ALL
"""

HEAVY_SOURCES = """
SELECT src_ip, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS total_attack_flows
FROM flows WHERE label = 'ddos' AND src_ip IS NOT NULL GROUP BY src_ip
QUALIFY estimated_count * 1000 >= total_attack_flows
"""

EXACT_ROLLING_SOURCES = """
WITH seen AS (
    SELECT dst_ip, started_at::DATE AS flow_date, src_ip FROM flows
    WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND started_at IS NOT NULL
), days AS (
    SELECT dst_ip, flow_date, count(*) AS total_flows, count(DISTINCT src_ip) AS day_sources FROM seen GROUP BY ALL
)
SELECT days.*, count(DISTINCT src_ip) AS week_sources
FROM days JOIN seen ON seen.dst_ip = days.dst_ip AND days.flow_date - seen.flow_date BETWEEN 0 AND 6 GROUP BY ALL
"""
