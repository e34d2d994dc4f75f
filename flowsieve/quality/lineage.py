"""Lineage and reconciliation for the cleaning of an export: duplicate rows, imputed values and label conflicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import (
    any_of,
    column,
    quote_all,
    null_safe_join_condition,
)
from flowsieve.functions.flows import is_attack, is_benign, is_labelled
from flowsieve.functions.numbers import finite, total, aggregate_without_overflow
from flowsieve.operators.cleaning import fill_missing_values, fit_means
from flowsieve.operators.measures import resolve_column_names, unpivot_values
from flowsieve.operators.skew import HotKeys
from flowsieve.schema import ID_COLUMNS
from flowsieve.sources.scratch import checkpoint, write_scratch_table


def silver_lineage(flows: DataFrame) -> DataFrame:
    """Return the exported rows that deduplicate to the same silver row as another exported row.

    ``first_row_idx`` identifies the duplicate group and ``group_size`` is its row count. ``same_before_cleaning`` is
    false for a row that matches the group's first row only after imputation.
    """
    means = fit_means(flows)
    content_columns = _content_columns(flows)
    raw_columns = {f"_raw_{index}": column(name) for index, name in enumerate(means)}
    hashed = fill_missing_values(flows.withColumns(raw_columns), means).withColumn(
        "_hash", F.xxhash64(*quote_all(content_columns))
    )

    # Most rows have a unique hash and cannot be duplicates. Compare only the rest column by column.
    duplicate_hashes = write_scratch_table(
        hashed.groupBy("_hash").count().where(F.col("count") > 1), "shared-hashes"
    )
    hot_keys = HotKeys.from_counts(duplicate_hashes, ["_hash"], "count")
    candidates = checkpoint(
        hot_keys.join(hashed, duplicate_hashes.select("_hash"), ["_hash"], "left_semi")
    )

    groups = candidates.groupBy("_hash", *quote_all(content_columns)).agg(
        F.min("row_idx").alias("first_row_idx"),
        F.count("*").alias("group_size"),
        *(F.min_by(name, "row_idx").alias(name) for name in raw_columns),
    )
    members = hot_keys.scatter(candidates, ["_hash"]).alias("member")
    first_rows = hot_keys.replicate(
        groups.where(F.col("group_size") > 1), ["_hash"]
    ).alias("first")
    return members.join(
        first_rows,
        null_safe_join_condition(
            "member", "first", hot_keys.salted(["_hash"]) + content_columns
        ),
    ).select(
        *ID_COLUMNS,
        "first_row_idx",
        "group_size",
        null_safe_join_condition("member", "first", raw_columns).alias(
            "same_before_cleaning"
        ),
    )


def layer_reconciliation(flows: DataFrame) -> DataFrame:
    """Count raw rows, distinct flow IDs, imputed rows, and distinct rows before and after imputation, per label."""
    means = fit_means(flows)
    content_columns = quote_all(_content_columns(flows))
    needs_imputation = any_of(
        finite(column(name)).isNull()
        for name, mean in means.items()
        if mean is not None
    )
    raw_counts = flows.groupBy("label").agg(
        F.count("*").alias("raw_rows"),
        F.count_distinct("flow_id").alias("flow_ids"),
        F.count_if(needs_imputation).alias("filled_rows"),
    )
    silver = (
        fill_missing_values(flows.select(content_columns).distinct(), means)
        .groupBy(content_columns)
        .agg(F.count("*").alias("_merged"))
    )
    layer_counts = silver.groupBy("label").agg(
        F.sum("_merged").alias("distinct_bronze_rows"),
        F.count("*").alias("silver_rows"),
    )
    counts = raw_counts.unionByName(layer_counts, allowMissingColumns=True)
    return counts.groupBy("label").agg(
        *(total(metric).alias(metric) for metric in counts.columns[1:])
    )


def label_conflicts(flows: DataFrame) -> DataFrame:
    """Find records labelled as both attack and benign, which remain as two rows after deduplication."""
    feature_columns = quote_all(
        name for name in _content_columns(flows) if name != "label"
    )
    return (
        flows.where(is_labelled())
        .groupBy(feature_columns)
        .agg(
            F.min("row_idx").alias("first_row_idx"),
            F.count_if(is_attack()).alias("attack_rows"),
            F.count_if(is_benign()).alias("benign_rows"),
        )
        .where(F.least("attack_rows", "benign_rows") > 0)
        .select(
            "first_row_idx",
            "src_ip",
            "dst_ip",
            "dst_port",
            "attack_rows",
            "benign_rows",
        )
    )


def imputation_impact(flows: DataFrame) -> DataFrame:
    """Return the mean per label and floating-point column, before and after imputation with the global mean."""
    means = fit_means(flows)
    values = unpivot_values(flows, list(means), "label").withColumn(
        "value", finite("value")
    )
    observed_stats = values.groupBy("label", "column_no").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("value")).alias("gap_count"),
        aggregate_without_overflow(F.avg, "value").alias("observed_mean"),
    )
    fill_value = F.get(F.lit(list(means.values())).cast("array<double>"), "column_no")
    missing_ratio = F.col("gap_count") / F.col("row_count")
    imputed_mean = (
        F.coalesce("observed_mean", F.lit(0.0)) * (1 - missing_ratio)
        + fill_value * missing_ratio
    )
    return resolve_column_names(
        observed_stats.withColumn("filled_mean", imputed_mean), list(means)
    )


def _content_columns(flows: DataFrame) -> list[str]:
    return [name for name in flows.columns if name not in ID_COLUMNS]
