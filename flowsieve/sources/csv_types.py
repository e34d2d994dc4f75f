"""Infer the column types of CSV exports and cast their fields to those types without data loss.

Spark's built-in inference falls back to string for any column that contains ``inf`` or a repeated header row.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from flowsieve.functions.columns import all_of, column, quote_all
from flowsieve.functions.parsing import ORDINARY_TIME, parse_as
from flowsieve.schema import INFERRED_TYPE
from flowsieve.sources.csv_files import PLAIN_CSV, CsvDialect, read_text_fields
from flowsieve.sources.tables import create_small_dataframe

# Inferable types, narrowest first, mapped to the Spark type used to read them.
# Integers are always read as 64-bit to keep the layer's schema stable across runs.
_SPARK_TYPE_BY_KIND = {
    "int": "bigint",
    "bigint": "bigint",
    "double": "double",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "string": "string",
}
# The wider types that each type can be promoted to, in addition to string.
_TYPE_PROMOTIONS = {
    "int": ("bigint", "double"),
    "bigint": ("double",),
    "date": ("timestamp",),
}


def infer_column_types(
    spark: SparkSession,
    path: str,
    sampling_ratio: float = 1,
    dialect: CsvDialect = PLAIN_CSV,
    tolerance: float = 0,
) -> DataFrame:
    """Return each column's ``column_name``, 1-based ``column_no`` and ``data_type`` from :func:`infer_schema`."""
    schema = infer_schema(
        read_text_fields(spark, path, dialect, sampling_ratio), dialect, tolerance
    )
    rows = [
        (field.name, column_no, field.metadata[INFERRED_TYPE])
        for column_no, field in enumerate(schema, start=1)
    ]
    return create_small_dataframe(
        spark, rows, "column_name STRING, column_no INT, data_type STRING"
    )


def infer_csv_schema(
    spark: SparkSession,
    path: str,
    sampling_ratio: float = 1,
    dialect: CsvDialect = PLAIN_CSV,
    tolerance: float = 0,
) -> StructType:
    """Infer the schema of the CSV files from all lines, or from a random sample if ``sampling_ratio`` is below 1."""
    schema = infer_schema(
        read_text_fields(spark, path, dialect, sampling_ratio), dialect, tolerance
    )
    if not schema:
        raise ValueError(f"no CSV header found in {path}")
    return schema


def infer_schema(
    raw_df: DataFrame, dialect: CsvDialect = PLAIN_CSV, tolerance: float = 0
) -> StructType:
    """Infer the narrowest type that fits each string column. All-null columns remain strings.

    Unparseable values such as ``n/a`` are ignored if their fraction of the non-null values is at most ``tolerance``.
    """
    values = raw_df.select(
        F.posexplode(F.array(quote_all(raw_df.columns)).cast("array<string>"))
    )
    counts_df = (
        values.where(F.isnotnull("col"))
        .groupBy("pos", _narrowest_type(F.col("col"), dialect))
        .count()
    )
    type_counts = [{} for _ in raw_df.columns]
    for position, kind, count in counts_df.collect():
        type_counts[position][kind] = count
    inferred = zip(
        raw_df.columns,
        (_common_type(counts, tolerance) for counts in type_counts),
        strict=True,
    )
    types = {kind: DataType.fromDDL(name) for kind, name in _SPARK_TYPE_BY_KIND.items()}
    return StructType(
        [
            StructField(name, types[kind], metadata={INFERRED_TYPE: kind})
            for name, kind in inferred
        ]
    )


def cast_fields(
    raw_df: DataFrame, schema: StructType, dialect: CsvDialect, strict: bool = True
) -> DataFrame:
    """Cast string columns to their inferred types. Invalid values fail the job if ``strict``, otherwise become null."""

    def cast_field(field: StructField) -> Column:
        text = column(field.name)
        parsed = _parse_field(field, dialect)
        message = F.concat(
            F.lit(
                f"{field.name} was inferred as {field.metadata[INFERRED_TYPE]} but holds: "
            ),
            text,
        )
        validated = (
            F.coalesce(parsed, F.when(text.isNotNull(), F.raise_error(message)))
            if strict
            else parsed
        )
        return validated.alias(field.name, metadata=field.metadata)

    return raw_df.select([cast_field(field) for field in schema])


def find_type_mismatches(
    raw_df: DataFrame, schema: StructType, dialect: CsvDialect
) -> DataFrame:
    """Return one row per value that fails to cast: ``column_name``, ``value`` and all ``fields`` of its line."""

    def build_mismatch(field: StructField) -> Column:
        text = column(field.name)
        entry = F.struct(F.lit(field.name).alias("column_name"), text.alias("value"))
        return F.when(text.isNotNull() & _parse_field(field, dialect).isNull(), entry)

    mismatches = F.inline(
        F.array_compact(F.array([build_mismatch(field) for field in schema]))
    )
    return raw_df.select(mismatches, F.array(quote_all(raw_df.columns)).alias("fields"))


def _parse_field(field: StructField, dialect: CsvDialect) -> Column:
    return _get_parser(field.metadata[INFERRED_TYPE], dialect)(column(field.name))


def _get_parser(kind: str, dialect: CsvDialect) -> Callable[[Column], Column]:
    def parse_timestamp(text: Column) -> Column:
        fallback = parse_as(
            text, "timestamp_ntz", None if dialect.export_types_only else ORDINARY_TIME
        )
        if dialect.time_format is None:
            return fallback
        custom_format = F.lit(dialect.time_format)
        is_custom = (
            _has_separators(text, dialect.time_format)
            & F.try_to_timestamp(text, custom_format).isNotNull()
        )
        return F.when(is_custom, F.to_timestamp_ntz(text, custom_format)).otherwise(
            fallback
        )

    return (
        parse_timestamp
        if kind == "timestamp"
        else lambda text: parse_as(text, _SPARK_TYPE_BY_KIND[kind])
    )


def _has_separators(text: Column, time_format: str) -> Column:
    """Check that the text contains every separator that precedes the format's first optional or quoted section.

    This rules out other formats without the cost of the exception Spark throws internally on a failed parse.
    """
    required_prefix = re.split(r"[\[']", time_format)[0]
    return all_of(
        text.contains(separator)
        for separator in "/.,-:"
        if separator in required_prefix
    )


def _narrowest_type(text: Column, dialect: CsvDialect) -> Column:
    """Return the narrowest type of each value. Checks short-circuit, so most values need only one or two."""
    other_kinds = (
        ["double", "timestamp"]
        if dialect.export_types_only
        else ["double", "boolean", "timestamp"]
    )
    # Check dates first: all their characters are valid in numbers, and each failed numeric cast costs an exception.
    is_date = (F.octet_length(text) == len("yyyy-MM-dd")) & parse_as(
        text, "date"
    ).isNotNull()
    date_cases = [] if dialect.export_types_only else [F.when(is_date, "date")]
    integer_cases = (
        F.when(parse_as(text, kind).isNotNull(), kind) for kind in ("int", "bigint")
    )
    other_cases = (
        F.when(_get_parser(kind, dialect)(text).isNotNull(), kind)
        for kind in other_kinds
    )
    return F.coalesce(*date_cases, *integer_cases, *other_cases, F.lit("string"))


def _common_type(type_counts: dict[str, int], tolerance: float) -> str:
    """Return the narrowest type that all observed types promote to, ignoring strings within ``tolerance``."""
    within_tolerance = type_counts.get("string", 0) <= tolerance * sum(
        type_counts.values()
    )
    observed = [
        kind for kind in type_counts if kind != "string" or not within_tolerance
    ] or ["string"]
    return next(
        kind
        for kind in _SPARK_TYPE_BY_KIND
        if all(kind in (t, *_TYPE_PROMOTIONS.get(t, ()), "string") for t in observed)
    )
