"""Test helpers for building small inputs, running DuckDB queries, and comparing tables regardless of row order."""

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsieve.schema import EXPORT_SCHEMA, FEED_SCHEMA, FLOW_SCHEMA
from flowsieve.sources.tables import create_small_dataframe

INF, NAN = math.inf, math.nan
NOON = datetime(2025, 3, 5, 12)
CSV_HEADER = ",".join(EXPORT_SCHEMA.names)

DEFAULT_FLOW = {
    "src_ip": "10.0.0.1",
    "src_port": 40000,
    "dst_ip": "10.9.0.1",
    "dst_port": 80,
    "protocol": 6,
    "started_at": NOON,
    "flow_duration": 1000,
    "fwd_pkts": 2,
    "bwd_pkts": 1,
    "fwd_bytes": 200,
    "bwd_bytes": 100,
    "syn_count": 1,
    "ack_count": 1,
    "byte_rate": 8.0,
    "pkt_rate": 4.0,
    "iat_mean": 2.0,
    "iat_std": 1.0,
    "pkt_len_mean": 100.0,
    "bulk_rate": None,
    "label": "ddos",
}


def seconds_after_noon(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def make_arrow_table(records: Iterable[Mapping], schema: StructType | str) -> pa.Table:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_flow_records(overrides: Iterable[Mapping]) -> pa.Table:
    """Build one default attack flow per mapping of column overrides, indexed from 0."""
    records = (
        {"row_idx": i, "flow_id": f"f{i}", **DEFAULT_FLOW, **override}
        for i, override in enumerate(overrides)
    )
    return make_arrow_table(records, FLOW_SCHEMA)


def make_message_records(overrides: Iterable[Mapping]) -> pa.Table:
    """Build one message per mapping, sent one second apart with unique flow IDs unless overridden."""
    records = (
        {
            "message_id": i,
            "sent_at": seconds_after_noon(i),
            "flow_id": f"m{i}",
            **DEFAULT_FLOW,
            **override,
        }
        for i, override in enumerate(overrides)
    )
    return make_arrow_table(records, FEED_SCHEMA)


def make_flows_df(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    return spark.createDataFrame(make_flow_records(overrides), FLOW_SCHEMA)


def make_messages_df(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    return spark.createDataFrame(make_message_records(overrides), FEED_SCHEMA)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_dataframe(spark, list(rows), schema)


def write_tables(data_dir: Path, **tables: pa.Table) -> str:
    """Write the tables as Parquet input for the built-in queries and return the data directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_lines(path: Path, *lines: str) -> str:
    """Write a text file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), "utf-8")
    return str(path.parent)


def make_csv_line(**overrides: object) -> str:
    """Format the default flow as a CSV export line. Overrides are written without quoting or escaping."""
    record = {"row_idx": 0, "flow_id": "f", **DEFAULT_FLOW, **overrides}
    return ",".join(_format_csv_field(record[name]) for name in FLOW_SCHEMA.names)


def list_data_files(table_dir: Path) -> set[Path]:
    """List the part files. Spark generates new file names on every write, so an unchanged set means no rewrite."""
    return set(table_dir.rglob("part-*"))


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return conn.sql(query).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets. Floats are compared with a tolerance, and NaN equals NaN."""
    expected_rows = (
        collect_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else map(tuple, expected)
    )
    actual_sorted = sorted(collect_rows(actual), key=_sort_key)
    expected_sorted = sorted(expected_rows, key=_sort_key)
    assert len(actual_sorted) == len(
        expected_sorted
    ), f"{len(actual_sorted)} rows instead of {len(expected_sorted)}: {actual_sorted[:5]} and {expected_sorted[:5]}"
    for row, expected_row in zip(actual_sorted, expected_sorted, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, which must be non-empty to be meaningful."""
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)
    assert expected.num_rows > 0
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def area_under_curve(scores: pd.DataFrame, score_col: str) -> float:
    """Compute ROC AUC: the probability that an attack flow scores higher than a benign one."""
    labelled = scores[scores.label.isin(["ddos", "Benign"])]
    is_attack = labelled.label == "ddos"
    n_attacks = is_attack.sum()
    n_benign = (~is_attack).sum()
    return (
        labelled[score_col].rank()[is_attack].sum() - n_attacks * (n_attacks + 1) / 2
    ) / (n_attacks * n_benign)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _format_csv_field(value: object) -> str:
    if isinstance(value, datetime):
        return value.isoformat(" ", "microseconds")
    return "" if value is None else str(value)


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so that floating-point error cannot reorder rows."""
    exact = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    approximate = [
        f"{value + 0.0:.5e}" if isinstance(value, float) else str(value is None)
        for value in row
    ]
    return exact, approximate


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs
