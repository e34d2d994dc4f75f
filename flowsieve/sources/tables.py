"""Parquet input tables for the predefined queries, each stored at ``<data_dir>/<name>.parquet``.

``flows``           the typed flow export
``flow_feed``       subsequent messages from flow meters: new, re-sent and corrected flows
``csv_lines``       raw CSV exports, archived line by line
``json_lines``      an uncleaned JSON Lines layer, archived line by line
``probe_flows``     a wide export from a second meter, with different column names
``address_blocks``  the owners of IPv4 ranges
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flows")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_feed")


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model parameters. Uses Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
