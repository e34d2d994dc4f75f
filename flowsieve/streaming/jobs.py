"""Streaming jobs that watch a ``landing`` directory and store their output, state and checkpoint under ``root``."""

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowsieve.models.detector import AttackDetector
from flowsieve.operators.cleaning import column_means
from flowsieve.operators.reports import union_reports
from flowsieve.plans.gold import read_reports
from flowsieve.plans.growing_silver import IncrementalSilver
from flowsieve.schema import EXPORT_SCHEMA, with_table_names
from flowsieve.sources.csv_files import source_file_name, watch_csv
from flowsieve.sources.layers import read_layer, write_layer
from flowsieve.sources.storage import exists, require_disjoint_paths
from flowsieve.streaming.alerts import alerts_stream, alerts_table
from flowsieve.streaming.episodes import episodes_stream, episodes_table
from flowsieve.streaming.feed import (
    start_stream,
    disable_state_row_tracking,
    read_feed_stream,
)
from flowsieve.streaming.layers import bronze_stream, gold_stream, silver_stream
from flowsieve.streaming.port_windows import port_windows_stream, port_windows_table
from flowsieve.streaming.screening import (
    known_attackers,
    known_attackers_stream,
    read_matches,
    scoring_stream,
)

log = logging.getLogger(__name__)

_REPORT_SECONDS = 5


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for streaming jobs. A new instance with the same paths resumes from the existing checkpoint.

    A ``horizon`` such as ``"7 days"`` bounds the state of a stateful job, which then drops older messages and logs
    how many. Stateless jobs reject a horizon.
    """

    keeps_state: ClassVar[bool] = False

    spark: SparkSession
    landing: str
    root: str
    horizon: str | None = None

    def __post_init__(self) -> None:
        require_disjoint_paths(self.spark, self.landing, self.root)
        if self.horizon and not self.keeps_state:
            raise ValueError(
                f"{type(self).__name__} keeps no state that a horizon could bound"
            )

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the stream writer without starting it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output that the job has written so far."""

    def prepare(self, flows: DataFrame) -> None:
        """Build and save the job's artifacts from an export. Jobs that use them need this once, before starting."""
        raise TypeError(f"{type(self).__name__} learns nothing from an export")

    def start(self) -> StreamingQuery:
        """Process files as they arrive, until the returned query is stopped."""
        return self._start(self.writer())

    def run(self) -> None:
        """Process files as they arrive, blocking until the application is stopped."""
        self._follow(self.start())

    def catch_up(self) -> int:
        """Process all available input, then stop. Return the number of late rows dropped by the watermark."""
        return self._follow(self._start(self.writer().trigger(availableNow=True)))

    @property
    def table_path(self) -> str:
        return f"{self.root}/table"

    @property
    def learned_path(self) -> str:
        return f"{self.root}/learned"

    def _feed(self) -> DataFrame:
        return read_feed_stream(self.spark, self.landing)

    def _learned(self) -> str:
        if not exists(self.spark, self.learned_path):
            raise ValueError(
                f"{type(self).__name__} must be prepared with an export before its first start"
            )
        return self.learned_path

    def _follow(self, query: StreamingQuery) -> int:
        total_dropped = 0
        next_batch_id = 0
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(_REPORT_SECONDS)
            for progress in query.recentProgress if self.horizon else []:
                late_count = sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                )
                if late_count and progress.batchId >= next_batch_id:
                    log.warning(
                        "batch %d dropped %d rows beyond the horizon",
                        progress.batchId,
                        late_count,
                    )
                    total_dropped = total_dropped + late_count
                    next_batch_id = progress.batchId + 1
        return total_dropped

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        return start_stream(self.spark, writer, f"{self.root}/checkpoint")


class BronzeJob(StreamJob):
    """Appends incoming CSV exports to bronze."""

    def file_name(self) -> Column:
        return source_file_name()

    def writer(self) -> DataStreamWriter:
        exports = watch_csv(
            self.spark, self.landing, EXPORT_SCHEMA, file_name=self.file_name()
        )
        return bronze_stream(exports, self.table_path)

    def result(self) -> DataFrame:
        return with_table_names(read_layer(self.spark, self.table_path))


class SilverJob(StreamJob):
    """Cleans the feed using an export's column means, which are persisted so a restart imputes the same values."""

    def prepare(self, flows: DataFrame) -> None:
        column_means(flows).select("column_name", "mean_value").write.parquet(
            self.learned_path
        )

    def writer(self) -> DataStreamWriter:
        means = dict(self.spark.read.parquet(self._learned()).collect())
        return silver_stream(self._feed(), means, self.table_path)

    def result(self) -> DataFrame:
        return IncrementalSilver(self.spark, self.table_path).read()


class GoldJob(StreamJob):
    """Incrementally updates the four gold tables. The result is their union."""

    def writer(self) -> DataStreamWriter:
        return gold_stream(self._feed(), f"{self.root}/state", self.table_path)

    def result(self) -> DataFrame:
        return union_reports(read_reports(self.spark, self.table_path))


class PortWindowsJob(StreamJob):
    """Maintains the attack rate of each port over sliding windows."""

    keeps_state = True

    def writer(self) -> DataStreamWriter:
        return port_windows_stream(
            self._feed(), self.table_path, allowed_lateness=self.horizon
        )

    def result(self) -> DataFrame:
        return (
            port_windows_table(self.spark, self.table_path).read().drop("window_date")
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        with disable_state_row_tracking(self.spark):
            return super()._start(writer)


class EpisodesJob(StreamJob):
    """Maintains the attack episodes of each target."""

    keeps_state = True

    def writer(self) -> DataStreamWriter:
        return episodes_stream(self._feed(), self.table_path, horizon=self.horizon)

    def result(self) -> DataFrame:
        return episodes_table(self.spark, self.table_path).read().drop("start_date")


class AlertsJob(StreamJob):
    """Raises flood alerts."""

    def writer(self) -> DataStreamWriter:
        return alerts_stream(self._feed(), f"{self.root}/log", self.table_path)

    def result(self) -> DataFrame:
        return alerts_table(self.spark, self.table_path).read().drop("alert_date")


class KnownAttackersJob(StreamJob):
    """Records messages whose source IP appears as an attacker in an export."""

    keeps_state = True

    def prepare(self, flows: DataFrame) -> None:
        write_layer(known_attackers(flows), self.learned_path, "parquet")

    def writer(self) -> DataStreamWriter:
        attackers = read_layer(self.spark, self._learned())
        return known_attackers_stream(
            self._feed(), attackers, self.table_path, self.horizon
        )

    def result(self) -> DataFrame:
        return read_matches(self.spark, self.table_path)


class ScoringJob(StreamJob):
    """Scores every message with a detector trained on an export."""

    keeps_state = True

    def prepare(self, flows: DataFrame) -> None:
        AttackDetector.train(flows).save(self.learned_path)

    def writer(self) -> DataStreamWriter:
        return scoring_stream(
            self._feed(), self._detector, self.table_path, self.horizon
        )

    def result(self) -> DataFrame:
        return read_layer(self.spark, self.table_path)

    @cached_property
    def _detector(self) -> AttackDetector:
        return AttackDetector.load(self._learned())


STREAM_JOBS: dict[str, type[StreamJob]] = {
    "bronze": BronzeJob,
    "silver": SilverJob,
    "gold": GoldJob,
    "port-windows": PortWindowsJob,
    "episodes": EpisodesJob,
    "alerts": AlertsJob,
    "known-attackers": KnownAttackersJob,
    "scoring": ScoringJob,
}
