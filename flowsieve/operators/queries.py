"""Predefined queries for each cleaning step, over a directory of tables (see :mod:`flowsieve.sources.tables`)."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.operators import cleaning
from flowsieve.schema import ID_COLUMNS
from flowsieve.sources.tables import read_flows, read_table


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flows without the two ID columns, which would prevent deduplication."""
    return cleaning.drop_columns(read_flows(spark, data_dir), ID_COLUMNS)


def infinite_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flows with infinite floating-point values replaced by null."""
    return cleaning.infinite_to_null(read_flows(spark, data_dir))


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputation mean and missing value count for each floating-point column of the wide export."""
    return cleaning.column_means(read_table(spark, data_dir, "probe_flows"))


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flows with missing floating-point values imputed with column means."""
    return cleaning.impute_mean(read_flows(spark, data_dir))


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct flow records after dropping the ID columns, leaving values unchanged."""
    return cleaning.deduplicate(drop_columns(spark, data_dir))
