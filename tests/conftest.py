import os
from collections.abc import Callable, Iterator, Mapping

import pytest
from pyspark.sql import SparkSession

from flowsieve.operators.skew import MAX_BROADCAST_SETTING, ROWS_PER_SALT_SETTING
from flowsieve.session import start_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables

type Configure = Callable[[Mapping[str, object]], None]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # DST starts in this time zone on 9 March 2025; the transition must not shift any flow timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample dataset directory: 10,000 realistic flows, with their feed and raw files."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture
def configure(spark) -> Iterator[Configure]:
    """Yield a function that overrides Spark session settings, and restore them after the test."""
    original_settings = {}

    def override_settings(settings: Mapping[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure: Configure) -> None:
    """Force large-data code paths on small inputs: slice groups, salt keys and disable broadcast joins."""
    configure(
        {
            ROWS_PER_SALT_SETTING: 3,
            MAX_BROADCAST_SETTING: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 4,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 16,
        }
    )


@pytest.fixture
def written_plans(spark, configure: Configure, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written or checkpointed during the test."""
    plans, df_class = [], type(spark.range(0))
    configure({"spark.sql.maxMetadataStringLength": 1_000})

    def with_plan_capture(original: Callable) -> Callable:
        def wrapper(df, *args):
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return original(df, *args)

        return wrapper

    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    monkeypatch.setattr(df_class, "checkpoint", with_plan_capture(df_class.checkpoint))
    return plans
