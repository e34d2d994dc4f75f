"""Versioned gold releases, giving readers a consistent snapshot of all four tables and a diff between releases."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.columns import column
from flowsieve.operators.reports import FlowTally
from flowsieve.plans.gold import (
    publish_reports,
    read_report,
    read_reports,
    write_report,
)
from flowsieve.sources import storage


@dataclass(frozen=True)
class GoldReleases:
    """Store gold release ``n`` in ``root/release-<n>``. A release is committed by the marker file
    ``release-<n>.published``, created atomically after all its tables are written, and is then immutable.
    """

    spark: SparkSession
    root: str

    def folder(self, version: int) -> str:
        return f"{self.root}/release-{version}"

    def numbers(self) -> list[int]:
        """Return the published versions in ascending order. The last is the current release."""
        markers = storage.glob_names(self.spark, f"{self.root}/release-*.published")
        return sorted(
            int(marker.removeprefix("release-").removesuffix(".published"))
            for marker in markers
        )

    def publish(self, aggregates: FlowTally, version: int) -> None:
        """Publish the four reports, overwriting output from any failed attempt. No-op if already published."""
        if version not in self.numbers():
            publish_reports(aggregates, self.folder(version))
            storage.write_text(self.spark, f"{self.folder(version)}.published", "")

    def read(self, version: int | None = None) -> dict[str, DataFrame]:
        """Read the four reports of a release, defaulting to the current one."""
        matching_versions = [
            published for published in self.numbers() if version in (published, None)
        ]
        if not matching_versions:
            raise LookupError(f"no such release is published in {self.root}")
        return read_reports(self.spark, self.folder(matching_versions[-1]))

    def record_changes(self, old_version: int, new_version: int) -> DataFrame:
        """Diff the metrics of two releases, write the result to the newer release's ``changes`` table, and return it.

        There is one row per ``report_name``, ``group_key`` and ``measure_name``, with its ``old_value``, its
        ``new_value`` and a ``change_type`` of ``added``, ``removed``, ``same`` or ``changed``.
        """
        is_new, value = F.col("is_new"), F.col("value")
        metrics = (
            _unpivot_report_metrics(report, name).withColumn(
                "is_new", F.lit(is_new_version)
            )
            for version, is_new_version in ((old_version, False), (new_version, True))
            for name, report in self.read(version).items()
        )
        old_value = F.max(F.when(~is_new, value))
        new_value = F.max(F.when(is_new, value))
        matched_change_type = F.when(old_value.eqNullSafe(new_value), "same").otherwise(
            "changed"
        )
        change_type = (
            F.when(F.every(is_new), "added")
            .when(F.every(~is_new), "removed")
            .otherwise(matched_change_type)
        )
        changes = (
            reduce(DataFrame.union, metrics)
            .groupBy("report_name", "group_key", "measure_name")
            .agg(
                old_value.alias("old_value"),
                new_value.alias("new_value"),
                change_type.alias("change_type"),
            )
        )
        write_report(changes, self.folder(new_version), "changes")
        return read_report(self.spark, self.folder(new_version), "changes")


def _unpivot_report_metrics(report: DataFrame, report_name: str) -> DataFrame:
    group_key, *measures = report.columns
    key_columns = [
        F.lit(report_name).alias("report_name"),
        column(group_key).cast("string").alias("group_key"),
    ]
    metrics = report.select(
        *key_columns, *(F.col(measure).cast("double") for measure in measures)
    )
    return metrics.unpivot(
        ["report_name", "group_key"], measures, "measure_name", "value"
    )
