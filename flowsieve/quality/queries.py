"""Predefined data-quality queries over a directory of tables (see :mod:`flowsieve.sources.tables`)."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.quality import distributions, drift, lateness, lineage
from flowsieve.quality.quarantine import ingest_with_quarantine
from flowsieve.quality.redundancy import correlated_pairs
from flowsieve.quality.validation import split_valid_flows, explode_violations
from flowsieve.sources.layers import read_layer
from flowsieve.sources.scratch import new_folder
from flowsieve.sources.tables import read_feed, read_flows, read_table


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run strict ingestion on the archived CSV lines and return the quarantined lines with their reasons."""
    paths = ingest_with_quarantine(
        read_table(spark, data_dir, "csv_lines"), new_folder(spark, "strict-ingest")
    )
    return read_layer(spark, paths["quarantine"]).drop("line_text")


def flow_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the flows into valid and quarantine tables and return one row per rule violation."""
    paths = split_valid_flows(
        read_flows(spark, data_dir), new_folder(spark, "validation")
    )
    return explode_violations(read_layer(spark, paths["quarantine"]))


def silver_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported flows that are deduplicated into the same silver row."""
    return lineage.silver_lineage(read_flows(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per label from the raw export through to silver."""
    return lineage.layer_reconciliation(read_flows(spark, data_dir))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flow records that are labelled both attack and benign."""
    return lineage.label_conflicts(read_flows(spark, data_dir))


def imputation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much global mean imputation shifts the per-label means."""
    return lineage.imputation_impact(read_flows(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure before cleaning: missing and infinite counts, range, mean and standard deviation."""
    return distributions.column_profile(read_flows(spark, data_dir))


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well each individual measure separates attack from benign flows, using AUC."""
    return distributions.feature_separation(read_flows(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's distribution drift between the export and the feed."""
    return drift.feature_drift(read_flows(spark, data_dir), read_feed(spark, data_dir))


def redundant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column pairs in the wide export with an absolute correlation of at least 0.9."""
    return correlated_pairs(read_table(spark, data_dir, "probe_flows"))


def late_flow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed messages that an allowed lateness of a minute, ten minutes, an hour or a day would drop."""
    return lateness.late_flow_audit(read_feed(spark, data_dir))
