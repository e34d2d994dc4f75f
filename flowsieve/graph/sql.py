"""DuckDB statements of what the graph queries return, written the plain way. The tests compare the two."""


def _bidirectional_edges_sql(condition: str) -> str:
    """Each link in both directions, as ``a`` and ``b``."""
    linked = f"FROM flows WHERE src_ip <> dst_ip AND {condition}"
    return (
        f"SELECT src_ip AS a, dst_ip AS b {linked} UNION SELECT dst_ip, src_ip {linked}"
    )


_ATTACK_EDGES = _bidirectional_edges_sql("label = 'ddos'")

ATTACK_COMPONENTS = f"""
WITH RECURSIVE arcs AS MATERIALIZED ({_ATTACK_EDGES}), reached(address, origin) AS (
    SELECT a, a FROM arcs GROUP BY a HAVING a < min(b)
    UNION SELECT b, origin FROM reached JOIN arcs ON a = address WHERE origin < b
), members AS (SELECT address, min(origin) AS component_id FROM reached GROUP BY address),
degrees AS (SELECT a AS address, count(*) AS degree FROM arcs GROUP BY a)
SELECT address, component_id, count(*) OVER w AS component_size, (sum(degree) OVER w // 2)::BIGINT AS component_links
FROM members JOIN degrees USING (address) WINDOW w AS (PARTITION BY component_id)
"""

ATTACK_CORE = f"""
WITH RECURSIVE arcs AS MATERIALIZED ({_ATTACK_EDGES}), peeled(a, b, is_final) AS (
    SELECT a, b, false FROM arcs
    UNION ALL
    SELECT a, b, bool_and(stays) OVER () FROM (
        SELECT a, b, least(count(*) OVER (PARTITION BY a), count(*) OVER (PARTITION BY b)) >= 3 AS stays
        FROM peeled WHERE NOT is_final
    ) QUALIFY stays
)
SELECT a AS address, count(*) AS core_degree, (SELECT count(*) FROM arcs WHERE arcs.a = peeled.a) AS total_degree
FROM peeled WHERE is_final GROUP BY a
"""

SHARED_ATTACKER_TARGETS = """
WITH attacks AS (
    SELECT *, count(*) OVER (PARTITION BY dst_ip) AS sources
    FROM (SELECT DISTINCT src_ip, dst_ip FROM flows WHERE label = 'ddos' AND src_ip IS NOT NULL AND dst_ip IS NOT NULL)
)
SELECT a.dst_ip AS target_a, b.dst_ip AS target_b, a.sources AS sources_a, b.sources AS sources_b,
    count(*) AS shared_sources, count(*) / (a.sources + b.sources - count(*)) AS jaccard
FROM attacks a JOIN attacks b ON a.src_ip = b.src_ip AND a.dst_ip < b.dst_ip
GROUP BY 1, 2, 3, 4 HAVING shared_sources >= 2 AND jaccard >= 0.1
"""

_SUSPICION_STEPS = ", ".join(f"""step_{step} AS MATERIALIZED (
        SELECT nodes.*, 0.15 * nodes.base + 0.85 * sum(earlier.score / earlier.degree) AS score
        FROM nodes JOIN arcs ON a = nodes.address JOIN step_{step - 1} earlier ON b = earlier.address
        GROUP BY 1, 2, 3, 4
    )""" for step in range(1, 11))

SUSPICION_RANK = f"""
WITH arcs AS MATERIALIZED ({_bidirectional_edges_sql("true")}),
seeds AS (SELECT DISTINCT src_ip FROM flows WHERE src_ip <> dst_ip AND label = 'ddos'),
nodes AS MATERIALIZED (
    SELECT *, CASE WHEN is_seed THEN 1 / (SELECT count(*) FROM seeds) ELSE 0 END AS base
    FROM (SELECT a AS address, count(*) AS degree, a IN (FROM seeds) AS is_seed FROM arcs GROUP BY a)
), step_0 AS (SELECT *, base AS score FROM nodes), {_SUSPICION_STEPS}
SELECT address, is_seed, score FROM step_10
"""
