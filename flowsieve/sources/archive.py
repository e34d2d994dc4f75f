"""Restore archived input to files so that jobs can reprocess it.

Raw files are archived as tables of ``file_name``, ``line_no`` and ``line_text``, and the live feed as a table of
messages. Both can be replayed, all at once or in batches (``waves``), into the input directory of a job or stream.
An empty archive produces a single empty file.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.numbers import integer_divide
from flowsieve.functions.times import micros
from flowsieve.sources import storage
from flowsieve.sources.scratch import new_folder

LINES_PER_PART = 50_000

_HEX_DIGITS_PER_FOLDER = 200


class BatchedDelivery:
    """Staged batches of files. Iterating moves one batch at a time into ``folder``."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        root = new_folder(spark, "delivery")
        self.waiting = f"{root}/waiting"
        self.folder = f"{root}/arrived"
        storage.make_folder(spark, self.folder)

    def __iter__(self) -> Iterator[str]:
        """Deliver each batch in order and yield its destination path."""
        batch_dirs = storage.glob_names(self._spark, f"{self.waiting}/wave=*")
        for batch_id in sorted(int(name.removeprefix("wave=")) for name in batch_dirs):
            destination = f"{self.folder}/wave-{batch_id}"
            storage.rename(self._spark, f"{self.waiting}/wave={batch_id}", destination)
            yield destination


def restored_file_name() -> Column:
    """Return the original name of the restored file that each row is read from.

    A restored file is a directory of part files. Its name is hex-encoded in the path to allow any character, and
    long names are split across nested directories.
    """
    hex_chunks = F.regexp_extract_all(
        "_metadata.file_path", F.lit(r"/name\d+=x([0-9A-F]*)(?=/)")
    )
    return F.unhex(F.concat_ws("", hex_chunks)).cast("string")


def restore_files(lines: DataFrame) -> str:
    """Write archived lines as text files to a new scratch directory and return its path."""
    output_dir = f"{new_folder(lines.sparkSession, 'restored')}/files"
    _write_files(lines, output_dir, [])
    return output_dir


def deliver_files(lines: DataFrame, waves: int = 2) -> BatchedDelivery:
    """Stage archived lines as text files for batched delivery. A file is never split across batches."""
    delivery = BatchedDelivery(lines.sparkSession)
    _write_files(
        _assign_delivery_batches(lines, waves, F.hash("file_name")),
        delivery.waiting,
        ["wave"],
    )
    return delivery


def deliver_feed(messages: DataFrame, waves: int = 2) -> BatchedDelivery:
    """Stage archived messages as Parquet files for batched delivery in ``sent_at`` order.

    Falls back to ``message_id`` order if all messages have the same timestamp.
    """
    delivery = BatchedDelivery(messages.sparkSession)
    batched = _assign_delivery_batches(
        messages, waves, micros("sent_at"), F.col("message_id")
    )
    batched.write.parquet(delivery.waiting, partitionBy="wave")
    if not any(storage.glob_names(messages.sparkSession, f"{delivery.waiting}/wave=*")):
        messages.write.parquet(f"{delivery.waiting}/wave=0")
    return delivery


def _assign_delivery_batches(
    df: DataFrame, num_batches: int, key: Column, *fallback_keys: Column
) -> DataFrame:
    """Add batch ID ``wave`` from quantiles of the first non-constant integer key, keeping its max out of batch 0."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    bounds, min_key, max_key = df.agg(
        F.percentile_approx(key, quantiles, 100), F.min(key), F.max(key)
    ).first()
    if min_key == max_key and fallback_keys:
        return _assign_delivery_batches(df, num_batches, *fallback_keys)
    bounds_exceeded = (
        (key > min(bound, max_key - 1)).cast("int") for bound in (bounds or [])[:-1]
    )
    return df.withColumn("wave", sum(bounds_exceeded, F.lit(0)))


def _write_files(lines: DataFrame, path: str, parent_cols: list[str]) -> None:
    """Write lines as text partitioned by file name, splitting large files so no single task has to write one."""
    hex_length = 2 * (lines.agg(F.max(F.octet_length("file_name"))).first()[0] or 1)
    hex_chunks = {
        f"name{start}": F.concat(
            F.lit("x"),
            F.substring(F.hex("file_name"), start + 1, _HEX_DIGITS_PER_FOLDER),
        )
        for start in range(0, hex_length, _HEX_DIGITS_PER_FOLDER)
    }
    partition_cols = [*parent_cols, *hex_chunks]
    partitioned = lines.repartition(
        "file_name", integer_divide("line_no", LINES_PER_PART)
    ).withColumns(hex_chunks)
    ordered = partitioned.sortWithinPartitions(*partition_cols, "line_no")
    ordered.select(*partition_cols, "line_text").write.partitionBy(
        *partition_cols
    ).text(path)
    if not any(storage.glob_names(lines.sparkSession, f"{path}/*=*")):
        storage.write_text(
            lines.sparkSession,
            "/".join([path, *(f"{c}=0" for c in partition_cols), "empty.txt"]),
            "",
        )
