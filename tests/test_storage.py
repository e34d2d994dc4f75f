from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from flowsieve.operators.cleaning import build_silver
from flowsieve.plans import queries
from flowsieve.sources import batch_log
from flowsieve.sources.dated_table import ChangeSet, DatePartitionedTable
from flowsieve.sources.layers import read_layer, split_into_layers, write_layer
from flowsieve.sources.scratch import SHARED_FOLDER_SETTING, new_folder, shared_folder
from flowsieve.sources.storage import resolve_hadoop_path, require_disjoint_paths
from flowsieve.sources.tables import read_flows
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    list_data_files,
    make_flows_df,
    make_df,
    write_lines,
)

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
_DATED_SCHEMA = "key STRING, amount INT, day DATE"
_STORED_ROWS = [("a", 1, MONDAY), ("b", 2, TUESDAY), ("c", 3, TUESDAY), (None, 4, None)]


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_layer_round_trip_preserves_types_and_rows(spark, tmp_path, file_format):
    edge_case = {
        "byte_rate": -INF,
        "pkt_len_mean": NAN,
        "started_at": datetime(2025, 3, 9, 2, 30, 0, 1),
        "label": "",
    }
    for flows_df in (
        make_flows_df(spark, {}, edge_case, {"src_ip": 'line\nbreak "é"'}),
        make_flows_df(spark),
    ):
        write_layer(flows_df, str(tmp_path / "layer"), file_format)
        stored_df = read_layer(spark, str(tmp_path / "layer"))
        assert stored_df.dtypes == flows_df.dtypes
        assert_same_rows(stored_df, flows_df)


def test_read_layer_fails_on_corrupt_records(spark, tmp_path):
    write_layer(make_flows_df(spark, {}), str(tmp_path))
    # Inject a synthetic truncated record.
    write_lines(tmp_path / "part-extra.json", '{"src_ip": "10.')
    with pytest.raises(Exception, match="part-extra.json"):
        read_layer(spark, str(tmp_path)).collect()


def test_write_layer_overwrites_only_table_directories(spark, tmp_path):
    write_layer(
        spark.range(1), write_lines(tmp_path / "table" / "stale.json", '{"id": 7}')
    )
    assert_same_rows(read_layer(spark, str(tmp_path / "table")), [(0,)])
    export_path = tmp_path / "raw" / "export.csv"
    write_lines(export_path, "precious")
    for invalid_path in (export_path, export_path.parent, tmp_path):
        with pytest.raises(ValueError, match="will not be replaced"):
            write_layer(spark.range(1), str(invalid_path))
    assert export_path.exists()


@pytest.mark.parametrize(
    "precious", ["raw_export.csv", "flows.parquet", "flows.json/part-0.json"]
)
def test_single_unrelated_entry_among_part_files_prevents_overwrite(
    spark, tmp_path, precious
):
    for name in (*(f"part-{i:03}.json" for i in range(250)), precious):
        write_lines(tmp_path / name)
    with pytest.raises(ValueError, match="will not be replaced"):
        write_layer(spark.range(1), str(tmp_path))


def test_batch_log_appends_idempotently_and_compacts_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_log, "FAN_IN", 3)
    log = batch_log.BatchLog(
        spark, str(tmp_path), StructType.fromDDL("id BIGINT"), ["id"]
    )
    for batch_id in (*range(11), 10, 8):
        log.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert_same_rows(log.read(), spark.range(11))
    assert len(list(tmp_path.iterdir())) == 5
    with pytest.raises(ValueError, match="cannot take batch 12"):
        log.append(spark.range(1), 12)


def test_silver_read_with_inferred_schema_preserves_all_values(spark, odd_dir):
    silver_df = build_silver(read_flows(spark, odd_dir)).drop("bulk_rate")
    inferred_df = queries.silver_json_scan(spark, odd_dir)
    assert inferred_df.columns == sorted(silver_df.columns)
    assert_same_rows(
        inferred_df.select(
            [inferred_df[name].cast(dtype) for name, dtype in silver_df.dtypes]
        ),
        silver_df,
    )


def test_split_layers_have_their_own_columns_and_may_be_empty(spark, tmp_path):
    df = make_df(
        spark,
        "layer STRING, value INT, note STRING",
        [("good", 1, "fine"), ("bad", 2, "too high")],
    )
    paths = split_into_layers(
        df,
        str(tmp_path),
        {"good": ["value"], "bad": ["value", "note"], "ugly": ["note"]},
    )
    assert_same_rows(spark.read.json(paths["good"]), [(1,)])
    assert_same_rows(read_layer(spark, paths["bad"]), [(2, "too high")])
    assert_same_rows(read_layer(spark, paths["ugly"]), [])


def test_overlapping_paths_are_rejected(spark, tmp_path):
    require_disjoint_paths(spark, f"{tmp_path}/raw", f"{tmp_path}/raw2")
    for overlapping_path in (
        f"{tmp_path}/raw/",
        f"file:{tmp_path}",
        f"{tmp_path}/x/../raw/bronze",
    ):
        with pytest.raises(ValueError, match="overlap"):
            require_disjoint_paths(spark, f"{tmp_path}/raw", overlapping_path)


def test_scratch_path_is_under_shared_folder(spark):
    assert Path(new_folder(spark, "test")).parent == Path(
        spark.conf.get(SHARED_FOLDER_SETTING)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_local_mode_defaults_to_shared_folder_deleted_on_exit(spark):
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    shared_dir = shared_folder(
        SimpleNamespace(
            sparkContext=spark_context, conf={}, _jvm=spark._jvm, _jsc=spark._jsc
        )
    )
    fs, hadoop_path = resolve_hadoop_path(spark, shared_dir)
    assert fs.cancelDeleteOnExit(hadoop_path) and fs.deleteOnExit(hadoop_path)


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = DatePartitionedTable(
        spark, str(tmp_path), StructType.fromDDL(_DATED_SCHEMA), "day"
    )
    partitioned_table.create(make_df(spark, _DATED_SCHEMA, _STORED_ROWS))
    return partitioned_table


def double_b(stored, work):
    matched_df = stored.where(stored.key == "b")
    return ChangeSet(
        insert=matched_df.withColumn("amount", matched_df.amount * 2),
        delete=matched_df.select("key", "day"),
    )


def test_apply_is_idempotent_and_rewrites_only_affected_partitions(table, tmp_path):
    monday_files = list_data_files(tmp_path / f"day={MONDAY}")
    for _ in range(2):
        assert table.apply(0, double_b).dates == [str(TUESDAY)]
    assert_same_rows(
        table.read(),
        [("a", 1, MONDAY), ("b", 4, TUESDAY), ("c", 3, TUESDAY), (None, 4, None)],
    )
    assert list_data_files(tmp_path / f"day={MONDAY}") == monday_files


def test_apply_can_delete_all_rows_in_partition(spark, table):
    change_set = ChangeSet(
        make_df(spark, _DATED_SCHEMA, []),
        make_df(spark, "key STRING, day DATE", [("a", MONDAY), (None, None)]),
    )
    assert set(table.apply(0, lambda stored, work: change_set).emptied) == {
        str(MONDAY),
        None,
    }
    assert_same_rows(table.read(), _STORED_ROWS[1:3])


def test_interrupted_rewrite_recovers_without_data_loss(table, monkeypatch):
    def fail_during_publish(self, batch):
        self.clear_dates([str(TUESDAY)])
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(DatePartitionedTable, "_publish", fail_during_publish)
        table.apply(0, double_b)
    table.apply(0, double_b)
    assert_same_rows(table.read([str(TUESDAY)]), [("b", 4, TUESDAY), ("c", 3, TUESDAY)])
