"""Strict CSV ingestion that quarantines lines a permissive read would silently pad, truncate or fill with nulls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import quote, quote_all
from flowsieve.functions.parsing import parse_as
from flowsieve.schema import (
    BRONZE_FILE_SCHEMA,
    EXPORT_LAYOUT,
    EXPORT_SCHEMA,
    FLOW_SCHEMA,
)
from flowsieve.sources.csv_files import is_blank, split_line
from flowsieve.sources.layers import split_into_layers

_LINE_COLUMNS = ("line_id", "file_name", "line_no", "line_text")
_DIAGNOSTIC_COLUMNS = ("field_count", "reason", "bad_column")
_TEXT_FIELDS = {name: f"{name}_text" for name in FLOW_SCHEMA.names}

_QUOTED_TEXT = '(^|,)"(?:[^"]++|"")*+'


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each non-blank, non-header line, adding diagnostics and typed columns named by CSV header.

    ``reason`` is null for a valid line, ``too_few_fields`` or ``too_many_fields`` for a wrong ``field_count``, or
    ``bad_value``. For a bad value, ``bad_column`` is the first column that fails to parse, named as in the table.
    """
    line = F.col("line_text")
    typed = {
        header: parse_as(F.col(_TEXT_FIELDS[name]), dtype.simpleString())
        for name, header, dtype in EXPORT_LAYOUT
    }
    parse_failures = (
        F.when(F.isnotnull(_TEXT_FIELDS[name]) & F.isnull(quote(header)), name)
        for name, header, _ in EXPORT_LAYOUT
    )
    field_count_diff = F.col("field_count") - len(EXPORT_LAYOUT)
    reason = (
        F.when(field_count_diff < 0, "too_few_fields")
        .when(field_count_diff > 0, "too_many_fields")
        .when(F.isnotnull("bad_column"), "bad_value")
    )
    return (
        lines.where(~is_blank(line))
        .select(*_LINE_COLUMNS, split_line(line, list(_TEXT_FIELDS.values())))
        .where(~F.col(_TEXT_FIELDS["row_idx"]).eqNullSafe(EXPORT_SCHEMA.names[0]))
        .withColumns({"field_count": _field_count(line), **typed})
        .withColumn(
            "bad_column", F.when(field_count_diff == 0, F.coalesce(*parse_failures))
        )
        .withColumn("reason", reason)
        .select(*_LINE_COLUMNS, *_DIAGNOSTIC_COLUMNS, *quote_all(typed))
    )


def ingest_with_quarantine(
    lines: DataFrame, root: str, file_format: str = "json"
) -> dict[str, str]:
    """Overwrite ``root`` with the bronze and quarantine layers and return their paths.

    ``bronze`` holds valid lines as typed rows. ``quarantine`` holds invalid lines with their raw text and diagnostics.
    """
    routed = validate_lines(lines).withColumn(
        "layer", F.when(F.isnull("reason"), "bronze").otherwise("quarantine")
    )
    layer_columns = {
        "bronze": BRONZE_FILE_SCHEMA.names,
        "quarantine": [*_LINE_COLUMNS, *_DIAGNOSTIC_COLUMNS],
    }
    return split_into_layers(routed, root, layer_columns, file_format)


def _field_count(line: Column) -> Column:
    """Count the fields in a line as the number of unquoted commas plus one."""
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_TEXT, "$1")
    ).otherwise(line)
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )
