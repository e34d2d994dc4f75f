"""DuckDB reference SQL for the readers. Tests compare the Spark query results against these statements."""

from flowsieve.schema import EXPORT_LAYOUT, ID_COLUMNS

_DUCKDB_TYPES = {"timestamp_ntz": "TIMESTAMP", "string": "VARCHAR"}
_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|-?Infinity|-?inf|NaN|nan"
_CSV_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "float": _NUMBER,
    "double": _NUMBER,
    "timestamp_ntz": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d\.\d{6}",
    "string": ".+",
}
_JSON_TYPE_CHECKS = {
    "int": r"regexp_full_match({json}, '-?\d+')",
    "bigint": r"regexp_full_match({json}, '-?\d+')",
    "float": r"""regexp_full_match({json}, '-?\d.*|"(-?Infinity|NaN)"')""",
    "double": r"""regexp_full_match({json}, '-?\d.*|"(-?Infinity|NaN)"')""",
    "timestamp_ntz": r"""regexp_full_match({json}, '"[\d-]+T[\d:.]+"')""",
    "string": """starts_with({json}, '"')""",
}


def try_cast_sql(expr: str, spark_type: str) -> str:
    """Build SQL that casts a string expression to the given Spark type, yielding null if it is empty or invalid."""
    cast_expr = f"TRY_CAST({expr} AS {_DUCKDB_TYPES.get(spark_type, spark_type)})"
    return f"CASE WHEN regexp_full_match({expr}, '{_CSV_PATTERNS[spark_type]}') THEN {cast_expr} END"


def csv_value(position: int) -> str:
    """Build SQL that casts the CSV field at the 1-based ``position`` to its declared type."""
    return try_cast_sql(
        f"fields[{position}]", EXPORT_LAYOUT[position - 1][2].simpleString()
    )


def _json_value(key: str, kind: str) -> str:
    path = f"""'$."{key}"'"""
    type_check = _JSON_TYPE_CHECKS[kind].format(
        json=f"json_extract(object, {path})::VARCHAR"
    )
    return f"CASE WHEN {type_check} THEN TRY_CAST(json_extract_string(object, {path}) AS {_DUCKDB_TYPES.get(kind, kind)}) END"


CSV_FIELDS = """
SELECT * FROM (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE f END
    ) AS fields
    FROM csv_lines WHERE trim(line_text) <> ''
) WHERE fields[1] <> 'Unnamed: 0'
"""

CSV_FLOWS = f"""
SELECT {", ".join(f"{csv_value(position)} AS {name}" for position, (name, _, _) in enumerate(EXPORT_LAYOUT, 1))}
FROM ({CSV_FIELDS})
"""

CSV_CELLS = f"""
SELECT line_id, unnest({[header for name, header, _ in EXPORT_LAYOUT if name not in ID_COLUMNS]}) AS column_name,
    nullif(unnest(fields[{len(ID_COLUMNS) + 1}:{len(EXPORT_LAYOUT)}]), '') AS text
FROM ({CSV_FIELDS})
"""

_NARROWEST_TYPE_CASES = " ".join(
    f"WHEN count({try_cast_sql('text', kind)}) THEN '{kind.removesuffix('_ntz')}'"
    for kind in ("int", "bigint", "double", "timestamp_ntz")
)

CSV_COLUMN_TYPES = f"""
SELECT column_name, CASE count(text) WHEN 0 THEN 'string' {_NARROWEST_TYPE_CASES} ELSE 'string' END AS data_type,
    count(text) AS value_count
FROM ({CSV_CELLS}) GROUP BY column_name
"""

JSON_OBJECTS = """
SELECT * FROM (SELECT line_id, CASE WHEN json_valid(line_text) THEN line_text END AS object FROM json_lines)
WHERE json_type(object) = 'OBJECT'
"""

_JSON_COLUMNS = ", ".join(
    f"{_json_value(header, data_type.simpleString())} AS {name}"
    for name, header, data_type in EXPORT_LAYOUT
    if name not in ID_COLUMNS
)

JSON_FLOWS = f"SELECT {_JSON_COLUMNS} FROM ({JSON_OBJECTS})"

JSON_KEY_TYPES = f"""
WITH members AS (
    SELECT member.key AS column_name, member.type AS kind, member.value::VARCHAR AS written
    FROM ({JSON_OBJECTS}), json_each(object) AS member
    WHERE member.type <> 'NULL'
), marked AS (
    SELECT *, written IN ('"Infinity"', '"-Infinity"', '"NaN"') AS is_non_finite FROM members
)
SELECT column_name,
    CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT') AND TRY_CAST(written AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR is_non_finite) THEN 'double'
         ELSE 'string' END AS data_type,
    count(*) AS value_count, count(*) FILTER (is_non_finite) AS non_finite_count
FROM marked GROUP BY column_name
"""

JSON_CELLS = f"""
WITH members AS (
    SELECT line_id, member.key AS column_name, member.value ->> '$' AS text
    FROM ({JSON_OBJECTS}), json_each(object) AS member)
SELECT line_id, column_name, text
FROM (SELECT line_id, unnest((SELECT list(column_name) FROM ({JSON_KEY_TYPES}))) AS column_name FROM ({JSON_OBJECTS}))
LEFT JOIN members USING (line_id, column_name)
"""
