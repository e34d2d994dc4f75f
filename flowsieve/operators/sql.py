"""DuckDB reference SQL for the cleaning steps, used by the tests to verify query results."""

from collections.abc import Collection, Mapping

FLOW_FLOATS = {
    "byte_rate": "DOUBLE",
    "pkt_rate": "DOUBLE",
    "iat_mean": "DOUBLE",
    "iat_std": "DOUBLE",
    "pkt_len_mean": "FLOAT",
    "bulk_rate": "DOUBLE",
}

PROBE_FLOATS = {
    f"{direction}_{measure}_{statistic}": "DOUBLE"
    for direction in ("fwd", "bwd", "any")
    for measure in ("len", "gap", "hdr", "win", "ttl", "load", "active", "idle")
    for statistic in ("min", "max", "mean", "std", "rate")
}


def impute_sql(query: str, float_columns: Mapping[str, str] = FLOW_FLOATS) -> str:
    """Build SQL that replaces null and non-finite floats in the result of ``query`` with the column mean."""
    replacements = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} "
        f"ELSE (avg({name}::DOUBLE) FILTER (isfinite({name})) OVER ())::{dtype} END AS {name}"
        for name, dtype in float_columns.items()
    )
    return f"SELECT * REPLACE ({replacements}) FROM ({query})"


def clean_sql(query: str, float_columns: Mapping[str, str] = FLOW_FLOATS) -> str:
    return f"SELECT DISTINCT * FROM ({impute_sql(query, float_columns)})"


def unpivot_sql(table: str, columns: Collection[str], id_exprs: str = "NULL") -> str:
    """Build SQL that unpivots ``columns`` into rows of ``id_exprs``, ``column_name`` and a double ``value``."""
    names = ", ".join(f"'{name}'" for name in columns)
    values = ", ".join(f"{name}::DOUBLE" for name in columns)
    return f"SELECT {id_exprs}, unnest([{names}]) AS column_name, unnest([{values}]) AS value FROM {table}"


BRONZE = "SELECT * EXCLUDE (row_idx, flow_id) FROM flows"

INFINITE_TO_NULL = f"""
SELECT * REPLACE ({", ".join(f"CASE WHEN NOT isinf({name}) THEN {name} END AS {name}" for name in FLOW_FLOATS)})
FROM flows
"""

COLUMN_MEANS = f"""
SELECT column_name, avg(value) FILTER (isfinite(value)) AS mean_value,
    count(*) FILTER (isfinite(value)) AS finite_count, count(*) - finite_count AS gap_count
FROM ({unpivot_sql("probe_flows", PROBE_FLOATS)}) GROUP BY column_name
"""

IMPUTED_FLOWS = impute_sql("FROM flows")

DISTINCT_FLOWS = f"SELECT DISTINCT * FROM ({BRONZE})"

SILVER = clean_sql(BRONZE)
