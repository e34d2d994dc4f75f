"""An append-only silver table that deduplicates rows across batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from flowsieve.functions.columns import null_safe_join_condition
from flowsieve.functions.flows import flow_date
from flowsieve.functions.times import on_dates
from flowsieve.operators.cleaning import deduplicate
from flowsieve.schema import BRONZE_SCHEMA, FLOW_COLUMNS
from flowsieve.sources.batch_log import BatchLog, semi_join_on_hash
from flowsieve.sources.dated_table import distinct_dates

_STORED_SCHEMA = StructType(
    [
        *BRONZE_SCHEMA,
        StructField("flow_date", DateType()),
        StructField("_hash", LongType()),
    ]
)


class IncrementalSilver:
    """Deduplicated flow records in a batch log, sorted by their stored date and row hash.

    Duplicates share both values, so even a late-arriving batch scans only the hashes for its own dates and reads
    full rows only where a hash matches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._log = BatchLog(spark, path, _STORED_SCHEMA, ["flow_date", "_hash"])

    def read(self) -> DataFrame:
        return self._log.read().select(*FLOW_COLUMNS)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the distinct rows of ``df`` that are not already in the table."""
        if not len(self._log):
            return deduplicate(df)
        incoming = _with_date_and_hash(df)
        existing = self._log.read().where(
            on_dates(F.col("flow_date"), distinct_dates(incoming, "flow_date"))
        )
        matching_hashes = existing.select("_hash").join(
            incoming.select("_hash").distinct(), "_hash", "left_semi"
        )
        candidates = semi_join_on_hash(existing, matching_hashes)
        join_condition = null_safe_join_condition(
            "new", "old", ["_hash", *FLOW_COLUMNS]
        )
        deduplicated = _with_date_and_hash(deduplicate(df)).alias("new")
        return deduplicated.join(
            candidates.alias("old"), join_condition, "left_anti"
        ).select(*FLOW_COLUMNS)

    def append_unseen(self, df: DataFrame, batch_id: int) -> None:
        """Append rows that are not already in the table. Batch IDs start at 0, and replaying a batch is a no-op."""
        if batch_id >= len(self._log):
            self._log.append(_with_date_and_hash(self.unseen(df)), batch_id)


def _with_date_and_hash(df: DataFrame) -> DataFrame:
    return df.select(
        *FLOW_COLUMNS, flow_date(), F.xxhash64(*FLOW_COLUMNS).alias("_hash")
    )
