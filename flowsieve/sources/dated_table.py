"""Date-partitioned Parquet tables that are updated by rewriting only the affected partitions.

The tables are plain partitioned Parquet, so any reader can use them. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowsieve.functions.columns import column, quote_all, null_safe_join_condition
from flowsieve.functions.times import Dates, on_dates
from flowsieve.sources import storage
from flowsieve.sources.scratch import Workspace
from flowsieve.sources.tables import create_small_dataframe

_NULL_DATE_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def distinct_dates(df: DataFrame, date_column: str) -> Dates:
    """Collect the distinct dates. The result size is bounded by the date range, regardless of the row count."""
    dates = df.select(date_column).distinct().select(column(date_column).cast("string"))
    return [day for (day,) in dates.collect()]


@dataclass(frozen=True)
class ChangeSet:
    """Rows to insert and the keys of existing rows to delete first. Both include the table's date column."""

    insert: DataFrame
    delete: DataFrame


@dataclass(frozen=True)
class RewriteResult:
    """The date partitions that a change rewrote, and the subset that it left empty."""

    dates: Dates
    emptied: Dates


@dataclass(frozen=True)
class DatePartitionedTable:
    """A Parquet table partitioned by ``date_column``, which must be in ``schema``. Null dates get their own partition."""

    spark: SparkSession
    path: str
    schema: StructType
    date_column: str

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``dates``. A table that was never written reads as empty."""
        storage.make_folder(self.spark, self.path)
        df = self._scan(self.path)
        return (
            df if dates is None else df.where(on_dates(column(self.date_column), dates))
        )

    def create(self, df: DataFrame) -> None:
        """Create or overwrite the entire table."""
        storage.require_replaceable(self.spark, self.path)
        self._write(self._clustered(df), self.path, "static")

    def replace_dates(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in ``df``, leaving all others untouched."""
        self._write(self._clustered(df), self.path, "dynamic")

    def clear_dates(self, dates: Dates) -> None:
        """Truncate the given date partitions."""
        for day in dates:
            empty_df = create_small_dataframe(self.spark, [], self.schema).drop(
                self.date_column
            )
            empty_df.write.parquet(
                f"{self.path}/{self._folder_of(day)}", mode="overwrite"
            )

    def apply(
        self,
        batch_id: str | int,
        build_changes: Callable[[DataFrame, Workspace], ChangeSet],
    ) -> RewriteResult:
        """Apply the change set that ``build_changes`` derives from the existing rows. Idempotent per ``batch_id``.

        The change set is evaluated more than once, so ``build_changes`` should materialize expensive results in the
        workspace it receives. All affected partitions are staged before any is published. An interrupted write loses
        no data: the next call publishes the staged rows before it reads the table.
        """
        for marker in storage.glob_names(self.spark, f"{self._journal}/*.staged"):
            self._publish(marker.removesuffix(".staged"))
        if not storage.exists(self.spark, f"{self._journal}/{batch_id}.done"):
            self._stage(
                batch_id, build_changes(self.read(), Workspace(f"{self._journal}/work"))
            )
            self._publish(batch_id)
        return self._recorded(f"{batch_id}.done")

    def _stage(self, batch_id: str | int, changes: ChangeSet) -> None:
        affected_df = changes.insert.select(self.date_column).union(
            changes.delete.select(self.date_column)
        )
        dates = distinct_dates(affected_df, self.date_column)
        condition = null_safe_join_condition(
            "stored", "deleted", changes.delete.columns
        )
        retained_df = (
            self.read(dates)
            .alias("stored")
            .join(changes.delete.alias("deleted"), condition, "left_anti")
        )
        self._write(
            self._clustered(retained_df.unionByName(changes.insert)),
            self._staged_rows,
            "static",
        )
        staged_partitions = set(
            storage.glob_names(self.spark, f"{self._staged_rows}/*=*")
        )
        emptied_dates = [
            day for day in dates if self._folder_of(day) not in staged_partitions
        ]
        journal_entry = json.dumps({"dates": dates, "emptied": emptied_dates})
        storage.write_text(
            self.spark, f"{self._journal}/{batch_id}.staged", journal_entry
        )

    def _publish(self, batch_id: str | int) -> None:
        self._write(self._scan(self._staged_rows), self.path, "dynamic")
        self.clear_dates(self._recorded(f"{batch_id}.staged").emptied)
        storage.rename(
            self.spark,
            f"{self._journal}/{batch_id}.staged",
            f"{self._journal}/{batch_id}.done",
        )

    def _recorded(self, marker: str) -> RewriteResult:
        return RewriteResult(
            **json.loads(storage.read_text(self.spark, f"{self._journal}/{marker}"))
        )

    def _scan(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(path)
            .select(quote_all(self.schema.names))
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by date to avoid small files. Spark splits any date that is too large for one task."""
        return df.hint("rebalance", self.date_column)

    def _write(self, df: DataFrame, path: str, overwrite_mode: str) -> None:
        writer = df.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(path, mode="overwrite", partitionBy=self.date_column)

    def _folder_of(self, day: str | None) -> str:
        return f"{self.date_column}={day or _NULL_DATE_FOLDER}"

    @property
    def _journal(self) -> str:
        return f"{self.path}/_journal"

    @property
    def _staged_rows(self) -> str:
        return f"{self._journal}/rows"
