"""Refresh pipeline: raw exports to bronze, bronze to silver, silver to gold.

Stages exchange data only through stored layers and fully overwrite their output, so each is idempotent and can run alone.
"""

import logging
from collections.abc import Callable, Mapping
from time import sleep

from pyspark.sql import DataFrame, SparkSession

from flowsieve.operators.cleaning import clean, drop_columns
from flowsieve.operators.reports import FlowTally, cast_numeric_role_columns
from flowsieve.operators.tasks import case_sensitive_names
from flowsieve.plans.gold import publish_reports
from flowsieve.plans.settings import RefreshSettings
from flowsieve.sources.csv_files import read_csv, read_text_fields
from flowsieve.sources.csv_types import infer_schema, find_type_mismatches, cast_fields
from flowsieve.sources.layers import read_layer, write_layer
from flowsieve.sources.storage import require_disjoint_paths

log = logging.getLogger(__name__)

# Default retry count and delay for a failed stage.
RETRIES = 2
RETRY_DELAY_SECONDS = 30

type Stage = Callable[[SparkSession, RefreshSettings], None]


class StageFailed(RuntimeError):
    """Raised when a stage exhausts its retries. Later stages have not run; the last error is chained as the cause."""

    def __init__(self, stage: str, attempts: int):
        super().__init__(f"stage {stage} failed on attempt {attempts}, its last")
        self.stage = stage
        self.attempts = attempts


def ingest(spark: SparkSession, settings: RefreshSettings) -> None:
    """Overwrite bronze with the raw flows, dropping the configured columns. Flow records are not shuffled."""
    input_path, bronze_path = settings.paths("input_path", "bronze_path")
    require_disjoint_paths(spark, input_path, bronze_path)
    with case_sensitive_names(spark):
        if settings.input_format != "csv":
            flows = read_layer(
                spark, input_path, settings.input_schema, settings.input_format
            )
        elif settings.input_schema is not None:
            flows = read_csv(spark, input_path, settings.input_schema, settings.csv)
        else:
            flows = _read_csv_with_inferred_types(spark, settings)
        write_layer(
            drop_columns(flows, settings.drop_columns),
            bronze_path,
            settings.layer_format,
        )


def transform(spark: SparkSession, settings: RefreshSettings) -> None:
    """Read bronze, impute missing values, deduplicate, and overwrite silver."""
    require_disjoint_paths(spark, *settings.paths("bronze_path", "silver_path"))
    with case_sensitive_names(spark):
        bronze = read_layer(
            spark, settings.bronze_path, settings.layer_schema, settings.layer_format
        )
        write_layer(
            clean(bronze, settings.clean_types),
            settings.silver_path,
            settings.layer_format,
        )


def aggregate(spark: SparkSession, settings: RefreshSettings) -> None:
    """Compute the reports from silver and overwrite the four gold tables."""
    require_disjoint_paths(spark, *settings.paths("silver_path", "gold_path"))
    with case_sensitive_names(spark):
        silver = read_layer(
            spark, settings.silver_path, settings.layer_schema, settings.layer_format
        )
        if settings.input_schema is None:
            silver = cast_numeric_role_columns(silver, settings.roles)
        aggregates = FlowTally.of(silver, settings.roles)
        publish_reports(
            aggregates, settings.gold_path, settings.gold_format, settings.top_rows
        )


def _read_csv_with_inferred_types(
    spark: SparkSession, settings: RefreshSettings
) -> DataFrame:
    """Read the CSV input with schema inference. Type mismatches go to ``rejects_path`` if set, or fail the read."""
    path = settings.input_path
    dialect = settings.csv
    rejects_path = settings.rejects_path
    fields = read_text_fields(spark, path, dialect)
    if not fields.columns:
        raise ValueError(f"no CSV header found in {path}")
    sample = (
        fields
        if settings.sampling_ratio == 1
        else read_text_fields(spark, path, dialect, settings.sampling_ratio)
    )
    schema = infer_schema(
        drop_columns(sample, settings.drop_columns), dialect, settings.type_tolerance
    )
    log.info("inferred schema: %s", schema.simpleString())
    if rejects_path:
        layer_paths = (settings.bronze_path, settings.silver_path, settings.gold_path)
        require_disjoint_paths(spark, path, rejects_path, *filter(None, layer_paths))
        write_layer(find_type_mismatches(fields, schema, dialect), rejects_path)
    return cast_fields(fields, schema, dialect, strict=not rejects_path)


STAGES: Mapping[str, Stage] = {
    "ingest": ingest,
    "transform": transform,
    "aggregate": aggregate,
}


def scheduled_refresh(
    spark: SparkSession,
    settings: RefreshSettings,
    retries: int = RETRIES,
    pause_seconds: float = RETRY_DELAY_SECONDS,
    stages: Mapping[str, Stage] = STAGES,
) -> dict[str, int]:
    """Run the stages in order, retrying only the failed stage. This is the entry point for a nightly scheduler.

    Returns the number of attempts per stage, or raises :class:`StageFailed`.
    """
    if retries < 0:
        raise ValueError("retries must not be negative")
    require_disjoint_paths(
        spark, *settings.paths("input_path", "bronze_path", "silver_path", "gold_path")
    )
    attempts_by_stage = {}
    for name, stage in stages.items():
        for attempt in range(1, retries + 2):
            log.info("stage %s, attempt %d", name, attempt)
            try:
                stage(spark, settings)
            except Exception as error:
                if attempt > retries:
                    raise StageFailed(name, attempt) from error
                log.warning(
                    "stage %s failed, trying again in %s s: %s",
                    name,
                    pause_seconds,
                    error,
                )
                sleep(pause_seconds)
            else:
                attempts_by_stage[name] = attempt
                break
    return attempts_by_stage


def full_refresh(spark: SparkSession, settings: RefreshSettings) -> None:
    """Run all three stages without retries, raising :class:`StageFailed` on the first failure."""
    scheduled_refresh(spark, settings, retries=0)
