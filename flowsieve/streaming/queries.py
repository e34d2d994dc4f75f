"""Queries that run the streaming jobs on a directory of input tables (see :mod:`flowsieve.sources.tables`).

The archived input is replayed in batches. After each batch the job resumes from its checkpoint, processes the
available data and stops. Its output table is returned after the last batch.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from flowsieve.sources.archive import (
    BatchedDelivery,
    deliver_feed,
    deliver_files,
    restored_file_name,
)
from flowsieve.sources.scratch import new_folder
from flowsieve.sources.tables import read_feed, read_flows, read_table
from flowsieve.streaming import jobs


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports into bronze file by file, tagging each row with its source file name."""
    delivery = deliver_files(read_table(spark, data_dir, "csv_lines"))
    return _replay_through_job(
        delivery,
        _RestoredFileNameBronzeJob(spark, delivery.folder, new_folder(spark, "stream")),
    )


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's distinct flow records, with missing values imputed from the export's column means."""
    return _replay_feed(
        jobs.SilverJob, read_feed(spark, data_dir), read_flows(spark, data_dir)
    )


def stream_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the four gold tables, computed from the latest version of each flow in the feed."""
    return _replay_feed(jobs.GoldJob, read_feed(spark, data_dir))


def stream_port_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attack rate of each port over ten-minute windows that slide every five minutes."""
    return _replay_feed(jobs.PortWindowsJob, read_feed(spark, data_dir))


def stream_attack_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's attack episodes per target."""
    return _replay_feed(jobs.EpisodesJob, read_feed(spark, data_dir))


def stream_flood_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for targets with at least five messages in five minutes, with a 30-minute cooldown per target."""
    return _replay_feed(jobs.AlertsJob, read_feed(spark, data_dir))


def stream_known_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's messages whose source IP appears as an attacker in the export."""
    return _replay_feed(
        jobs.KnownAttackersJob, read_feed(spark, data_dir), read_flows(spark, data_dir)
    )


def stream_attack_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a detector on the export, then use it to score every message."""
    return _replay_feed(
        jobs.ScoringJob, read_feed(spark, data_dir), read_flows(spark, data_dir)
    )


class _RestoredFileNameBronzeJob(jobs.BronzeJob):
    def file_name(self) -> Column:
        return restored_file_name()


def _replay_feed(
    kind: type[jobs.StreamJob], feed: DataFrame, export: DataFrame | None = None
) -> DataFrame:
    delivery = deliver_feed(feed)
    job = kind(
        feed.sparkSession, delivery.folder, new_folder(feed.sparkSession, "stream")
    )
    if export is not None:
        job.prepare(export)
    return _replay_through_job(delivery, job)


def _replay_through_job(delivery: BatchedDelivery, job: jobs.StreamJob) -> DataFrame:
    for _ in delivery:
        job.catch_up()
    return job.result()
