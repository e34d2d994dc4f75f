"""The gold layer: named report tables, each overwritten independently."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowsieve.operators.reports import REPORT_NAMES, TOP_ROWS, FlowTally
from flowsieve.operators.tasks import cached, run_concurrently
from flowsieve.sources.layers import read_layer, write_layer


def write_report(
    report: DataFrame, gold_path: str, name: str, file_format: str = "json"
) -> None:
    """Overwrite one gold table without affecting the others."""
    if not name.isidentifier():
        raise ValueError(f"not a table name: {name!r}")
    write_layer(report, f"{gold_path}/{name}", file_format)


def read_report(spark: SparkSession, gold_path: str, name: str) -> DataFrame:
    return read_layer(spark, f"{gold_path}/{name}")


def publish_reports(
    tally: FlowTally, gold_path: str, file_format: str = "json", top_n: int = TOP_ROWS
) -> None:
    """Overwrite all four report tables using a single scan of the underlying flows."""
    combined = tally.combined()

    def publish(name: str) -> None:
        write_report(combined.report(name, top_n), gold_path, name, file_format)

    with cached(combined.rows) as df:
        run_concurrently(
            df.sparkSession, [partial(publish, name) for name in REPORT_NAMES]
        )


def read_reports(spark: SparkSession, gold_path: str) -> dict[str, DataFrame]:
    return {name: read_report(spark, gold_path, name) for name in REPORT_NAMES}
