"""Validate typed flows against the export rules: known labels, required columns, value ranges and unique IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import any_of, column, is_true, quote_all
from flowsieve.schema import TABLE_ROLES, ColumnRoles
from flowsieve.sources.layers import split_into_layers
from flowsieve.sources.scratch import write_scratch_table

MAX_PORT = 65535


def row_rules(roles: ColumnRoles = TABLE_ROLES) -> dict[str, Column]:
    """Return the row-level validation rules as a mapping of rule name to violation condition."""
    label, source, port, *measures = map(column, roles.columns)
    return {
        "unknown_label": ~is_true(label.isin(roles.attack_label, roles.benign_label)),
        "missing_key_column": (source == "")
        | any_of(key.isNull() for key in (source, port, *measures)),
        "port_out_of_range": ~port.between(0, MAX_PORT),
        "negative_measure": F.least(*measures) < 0,
    }


def with_rule_violations(
    flows: DataFrame, roles: ColumnRoles = TABLE_ROLES
) -> DataFrame:
    """Add the ``broken_rules`` array column. All but the first row per ``flow_id`` are flagged as duplicates."""
    roles.require(flows)
    # Both joins use the unique row index as the join key, so a heavily duplicated flow ID cannot cause skew.
    first_rows = flows.groupBy("flow_id").agg(F.min("row_idx").alias("row_idx"))
    duplicates = write_scratch_table(
        flows.select("row_idx").join(first_rows, "row_idx", "left_anti"), "repeats"
    )
    flagged = flows.join(
        duplicates.withColumn("_is_repeat", F.lit(True)), "row_idx", "left"
    )
    rules = row_rules(roles) | {"repeated_flow_id": F.col("_is_repeat")}
    violations = (
        F.when(condition, F.lit([name])).otherwise(F.array())
        for name, condition in rules.items()
    )
    return flagged.select(
        *quote_all(flows.columns), F.concat(*violations).alias("broken_rules")
    )


def split_valid_flows(
    flows: DataFrame, root: str, roles: ColumnRoles = TABLE_ROLES
) -> dict[str, str]:
    """Overwrite ``root`` with two Parquet tables and return their paths. Fail early if a required column is missing.

    ``valid`` holds rows with no violations. ``quarantine`` holds each invalid row once, with its ``broken_rules``.
    """
    validated = with_rule_violations(flows, roles)
    routed = validated.withColumn(
        "layer", F.when(F.size("broken_rules") == 0, "valid").otherwise("quarantine")
    )
    return split_into_layers(
        routed,
        root,
        {"valid": flows.columns, "quarantine": validated.columns},
        "parquet",
    )


def explode_violations(validated: DataFrame) -> DataFrame:
    """Return one row per flow and violated rule."""
    return validated.select(
        "row_idx", "flow_id", F.explode("broken_rules").alias("rule_name")
    )
