"""Scratch space in the cluster's shared directory, for intermediate results that must survive executor loss."""

import tempfile
from dataclasses import dataclass
from itertools import cycle
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from flowsieve.sources.storage import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. In local mode, create a temporary one if none is configured."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(_new_folder_in(spark, f"file:{tempfile.gettempdir()}", "local"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Create a unique, empty subdirectory of the shared directory. It is deleted when the application exits."""
    return _new_folder_in(spark, shared_folder(spark), purpose)


def _new_folder_in(spark: SparkSession, parent_dir: str, purpose: str) -> str:
    path = f"{parent_dir.rstrip('/')}/flowsieve-{purpose}-{uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


@dataclass(frozen=True)
class Workspace:
    """A directory of named intermediate tables. Reusing a name overwrites the table, so reruns need no extra storage.

    Unlike a checkpoint, a written table gives the planner accurate size statistics and supports column pruning.
    """

    folder: str

    def store(
        self, df: DataFrame, name: str, compression: str | None = None
    ) -> DataFrame:
        """Materialize the DataFrame as Parquet and read it back."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path, mode="overwrite", compression=compression)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def write_scratch_table(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize the DataFrame in a new workspace under the shared directory."""
    return Workspace(new_folder(df.sparkSession, purpose)).store(df, "rows")


class DoubleBufferedTable:
    """The latest version of an iteratively recomputed table, stored in the shared directory.

    Writes alternate between two paths, so a version stays readable during the next write, but not the one after.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._work = Workspace(new_folder(spark, purpose))
        self._names = cycle(("even", "odd"))

    def store(self, df: DataFrame) -> DataFrame:
        return self._work.store(df, next(self._names))
