"""Incremental silver refresh that matches a full rebuild while parsing each CSV file only once.

New files change the column means, and with them every previously imputed value. Silver is therefore stored in two
parts. Complete rows never change and are append-only. Rows with missing values are stored separately and re-imputed
once at the end of a run, overwriting the previous result. Overall means are derived from stored per-batch means, and
a run reads little more than the hashes of existing complete rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.functions.columns import all_of, is_true
from flowsieve.functions.numbers import is_finite
from flowsieve.operators.cleaning import (
    Means,
    column_means,
    columns_of_type,
    drop_columns,
    fill_missing_values,
)
from flowsieve.plans.growing_silver import IncrementalSilver
from flowsieve.schema import BRONZE_SCHEMA, EXPORT_SCHEMA, ID_HEADERS, with_table_names
from flowsieve.sources.csv_files import watch_csv
from flowsieve.sources.storage import (
    exists,
    glob_names,
    require_disjoint_paths,
    write_text,
)


@dataclass(frozen=True)
class IncrementalRefresh:
    """Refreshes ``bronze``, ``means``, ``gaps``, ``complete`` and ``filled`` under ``root`` from ``landing``.

    Ingested files are tracked by Spark's file source checkpoint in ``root/ingested``. Files are assigned a batch ID
    before they are read, and every batch write overwrites a directory, so retrying an interrupted run never
    ingests a file twice.
    """

    spark: SparkSession
    landing: str
    root: str

    def silver(self) -> DataFrame:
        """Return the union of the stored complete and imputed rows."""
        _, base_batch_id = self._overall_means()
        return self._part("complete", base_batch_id).read().union(self._read("filled"))

    def bronze(self) -> DataFrame:
        return self._read("bronze").drop("batch")

    def run(self) -> None:
        """Ingest any files that have arrived since the last run and refresh silver."""
        require_disjoint_paths(self.spark, self.landing, self.root)
        stream_df = with_table_names(
            drop_columns(watch_csv(self.spark, self.landing, EXPORT_SCHEMA), ID_HEADERS)
        )
        writer = stream_df.writeStream.foreachBatch(self.take_batch).trigger(
            availableNow=True
        )
        writer.start(checkpointLocation=f"{self.root}/ingested").awaitTermination()
        # Write the marker last, so an interrupted imputation is retried even if there are no new files.
        batch_count = len(list(glob_names(self.spark, f"{self.root}/means/batch=*")))
        marker_path = f"{self.root}/filled/_batches-{batch_count}"
        if batch_count and not exists(self.spark, marker_path):
            self._fill_again(*self._overall_means())
            write_text(self.spark, marker_path, "")

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a parsed batch to bronze, store its means, and append its new rows to ``complete`` or ``gaps``."""
        self._store(batch_df, "bronze", batch_id)
        batch_df = self._read(f"bronze/batch={batch_id}")
        self._store(column_means(batch_df), "means", batch_id)
        means, base_batch_id = self._overall_means()

        is_complete = all_of(
            is_true(is_finite(name)) for name, mean in means.items() if mean is not None
        )
        incomplete_df = batch_df.where(~is_complete)
        if 0 < batch_id == base_batch_id:
            incomplete_df = incomplete_df.union(
                self._read("bronze").where(F.col("batch") < batch_id).drop("batch")
            )
        for name, df in {
            "gaps": incomplete_df,
            "complete": batch_df.where(is_complete),
        }.items():
            self._part(name, base_batch_id).append_unseen(
                fill_missing_values(df, dict.fromkeys(means)), batch_id - base_batch_id
            )

    def _overall_means(self) -> tuple[Means, int]:
        """Return the means across all batches and the ID of the latest batch that gave a column its first finite value.

        All rows from earlier batches are missing a value in that column, even if they counted as complete at ingestion.
        """
        batch_means = self.spark.read.parquet(f"{self.root}/means").where(
            F.col("finite_count") > 0
        )
        weight = F.col("finite_count") / F.sum("finite_count").over(
            Window.partitionBy("column_name")
        )
        weighted = batch_means.withColumn("part", F.col("mean_value") * weight)
        column_stats = (
            weighted.groupBy("column_name").agg(F.sum("part"), F.min("batch")).collect()
        )
        means = dict.fromkeys(columns_of_type(self.bronze())) | {
            name: mean for name, mean, _ in column_stats
        }
        return means, max(
            (first_batch_id for _, _, first_batch_id in column_stats), default=0
        )

    def _fill_again(self, means: Means, base_batch_id: int) -> None:
        imputed_df = fill_missing_values(
            self._part("gaps", base_batch_id).read(), means
        )
        self._part("complete", base_batch_id).unseen(imputed_df).write.parquet(
            f"{self.root}/filled", mode="overwrite"
        )

    def _part(self, name: str, base_batch_id: int) -> IncrementalSilver:
        return IncrementalSilver(
            self.spark, f"{self.root}/{name}/since-{base_batch_id}"
        )

    def _store(self, df: DataFrame, table: str, batch_id: int) -> None:
        df.write.parquet(f"{self.root}/{table}/batch={batch_id}", mode="overwrite")

    def _read(self, relative_path: str) -> DataFrame:
        return self.spark.read.schema(BRONZE_SCHEMA).parquet(
            f"{self.root}/{relative_path}"
        )
