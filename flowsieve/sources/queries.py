"""Predefined reader and writer queries over a directory of tables (see :mod:`flowsieve.sources.tables`)."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.schema import BRONZE_FILE_SCHEMA, EXPORT_SCHEMA, with_table_names
from flowsieve.sources.archive import restore_files
from flowsieve.sources.csv_files import CsvDialect, read_csv
from flowsieve.sources.csv_types import infer_column_types
from flowsieve.sources.json_files import infer_key_types, read_json
from flowsieve.sources.tables import read_table

RESTORED_EXPORT_DIALECT = CsvDialect(
    first_header=EXPORT_SCHEMA.names[0], export_types_only=True
)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV exports as typed flows, including the identifier columns."""
    return with_table_names(
        read_csv(
            spark,
            restore_files(read_table(spark, data_dir, "csv_lines")),
            EXPORT_SCHEMA,
        )
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of the archived CSV exports from a 10% sample of their lines."""
    exports_path = restore_files(read_table(spark, data_dir, "csv_lines"))
    return infer_column_types(
        spark, exports_path, sampling_ratio=0.1, dialect=RESTORED_EXPORT_DIALECT
    )


def bronze_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived JSON Lines layer as typed flows, preserving infinities and NaNs."""
    layer_path = restore_files(read_table(spark, data_dir, "json_lines"))
    return with_table_names(read_json(spark, layer_path, BRONZE_FILE_SCHEMA))


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and value counts for each key in the archived JSON Lines layer."""
    return infer_key_types(
        spark, restore_files(read_table(spark, data_dir, "json_lines"))
    )
