"""Read potentially malformed JSON Lines files with a declared or inferred schema.

JSON has no infinity or NaN literals, so writers quote them. Spark's built-in inference then treats the whole column
as string, and type-based cleaning skips it. This module keeps such columns numeric.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from flowsieve.functions.numbers import total
from flowsieve.functions.parsing import ISO_TIME, parse_as
from flowsieve.schema import INFERRED_TYPE

_STRICT_SYNTAX = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NON_FINITE = ("Infinity", "-Infinity", "NaN")


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read each line that is exactly one valid JSON object as a row. Missing and mistyped values become null.

    Columns inferred as string also preserve numbers and nested values as their raw JSON text.
    """
    raw_schema = StructType(
        [StructField(field.name, _type_to_parse(field)) for field in schema]
    )
    # Select fields by position, since keys may differ only in case.
    positional = StructType(
        [
            StructField(f"field_{index}", field.dataType)
            for index, field in enumerate(raw_schema)
        ]
    )
    df = _read_object_lines(spark, path).select(
        F.inline(F.array(F.from_json("value", raw_schema).cast(positional)))
    )
    values = (
        _validate_value(F.col(name), field)
        for name, field in zip(positional.names, schema, strict=True)
    )
    return df.select(
        [
            value.alias(f.name, metadata=f.metadata)
            for value, f in zip(values, schema, strict=True)
        ]
    )


def infer_key_types(spark: SparkSession, path: str) -> DataFrame:
    """Infer the type of each top-level key that has at least one non-null value.

    Returns ``column_name``, ``data_type``, ``value_count`` and ``non_finite_count``. The type is ``bigint`` for
    integers, ``double`` for any mix of numbers and the three quoted non-finite values, and ``string`` otherwise.
    """
    members = _read_object_lines(spark, path).select(
        F.explode(F.from_json("value", "MAP<STRING, VARIANT>")).alias(
            "column_name", "member"
        )
    )
    kind = F.col("kind")
    is_non_finite = F.col("is_non_finite")
    type_counts = (
        members.where(F.isnotnull("member") & ~F.is_variant_null("member"))
        .withColumn("kind", F.schema_of_variant("member"))
        .withColumn(
            "is_non_finite",
            (kind == "STRING") & F.col("member").cast("string").isin(*_NON_FINITE),
        )
        .groupBy("column_name", "kind", "is_non_finite")
        .count()
    )
    data_type = (
        F.when(F.every(kind == "BIGINT"), "bigint")
        .when(F.every(kind.rlike("^(BIGINT|DECIMAL|DOUBLE)") | is_non_finite), "double")
        .otherwise("string")
    )
    return type_counts.groupBy("column_name").agg(
        data_type.alias("data_type"),
        F.sum("count").alias("value_count"),
        total("count", where=is_non_finite).alias("non_finite_count"),
    )


def infer_json_schema(spark: SparkSession, path: str) -> StructType:
    """Build a schema for :func:`read_json` from :func:`infer_key_types`, with fields sorted by name."""
    key_types = sorted(infer_key_types(spark, path).collect())
    if not key_types:
        raise ValueError(f"no JSON values found in {path}")
    fields = (
        StructField(name, DataType.fromDDL(kind), metadata={INFERRED_TYPE: kind})
        for name, kind, *_ in key_types
    )
    return StructType(list(fields))


def _read_object_lines(spark: SparkSession, path: str) -> DataFrame:
    # The parser stops after a line's first value, so wrap the line in brackets to make trailing text a parse error.
    objects = F.from_json(
        F.concat(F.lit("["), "value", F.lit("]")), "ARRAY<STRUCT<>>", _STRICT_SYNTAX
    )
    is_braced = F.btrim("value", F.lit(" \t")).like("{%}")
    return spark.read.text(path, recursiveFileLookup=True).where(
        is_braced & (F.array_size(objects) == 1)
    )


def _type_to_parse(field: StructField) -> DataType:
    """Return the type to parse a field as. Declared strings use variant, or Spark would coerce numbers and objects."""
    if isinstance(field.dataType, StringType) and INFERRED_TYPE not in field.metadata:
        return VariantType()
    return (
        StringType() if isinstance(field.dataType, TimestampNTZType) else field.dataType
    )


def _validate_value(value: Column, field: StructField) -> Column:
    if isinstance(_type_to_parse(field), VariantType):
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    if isinstance(field.dataType, TimestampNTZType):
        return parse_as(value, "timestamp_ntz", ISO_TIME)
    return value
