"""Tests for jobs that update stored tables incrementally instead of overwriting them."""

from datetime import timedelta
from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest

from flowsieve.cli import main
from flowsieve.operators.cleaning import clean
from flowsieve.operators.reports import FlowTally, union_reports
from flowsieve.operators.versions import latest_per_flow
from flowsieve.plans.current_flows import CurrentFlows, LatestMessages
from flowsieve.plans.daily_traffic import (
    backfill_daily_traffic,
    daily_traffic_table,
    publish_daily_traffic,
)
from flowsieve.plans.flow_archive import FlowArchive
from flowsieve.plans.gold import read_reports
from flowsieve.plans.growing_silver import IncrementalSilver
from flowsieve.plans.history import label_history
from flowsieve.plans.incremental import IncrementalRefresh
from flowsieve.plans.live_gold import IncrementalGold
from flowsieve.plans.releases import GoldReleases
from flowsieve.schema import FLOW_COLUMNS
from flowsieve.sources import batch_log
from flowsieve.sources.csv_files import watch_csv
from flowsieve.sources.dated_table import DatePartitionedTable
from flowsieve.sources.scratch import Workspace
from tests.support import (
    CSV_HEADER,
    NOON,
    assert_same_rows,
    seconds_after_noon,
    make_csv_line,
    list_data_files,
    make_flows_df,
    make_messages_df,
    get_query_plan,
    write_lines,
)

NEXT_NOON = NOON + timedelta(days=1)


@pytest.fixture
def job(spark, tmp_path):
    return IncrementalRefresh(
        spark, str(tmp_path / "landing"), str(tmp_path / "tables")
    )


def write_landing_file(tmp_path, file_name, *row_overrides):
    write_lines(
        tmp_path / "landing" / file_name,
        CSV_HEADER,
        *(make_csv_line(**row) for row in row_overrides),
    )


def test_imputed_values_are_updated_when_new_files_change_means(job, tmp_path):
    def read_silver():
        return job.silver().select("byte_rate", "bulk_rate")

    write_landing_file(tmp_path, "1.csv", {"byte_rate": 2}, {"byte_rate": "inf"})
    job.run()
    assert_same_rows(read_silver(), [(2.0, None)])

    # The imputed row is no longer a duplicate, and the previously all-null column now has a mean.
    write_landing_file(
        tmp_path, "2.csv", {"byte_rate": 2}, {"byte_rate": 8, "bulk_rate": 1}
    )
    job.run()
    assert_same_rows(read_silver(), [(2.0, 1.0), (4.0, 1.0), (8.0, 1.0)])

    files_before = list_data_files(tmp_path / "tables")
    assert main(["incremental", "--landing", job.landing, "--root", job.root]) == 0
    assert list_data_files(tmp_path / "tables") == files_before


def test_restart_after_failure_does_not_reingest_files(job, tmp_path, monkeypatch):
    def simulate_failure(*_):
        raise OSError("stopped")

    write_landing_file(tmp_path, "1.csv", {"byte_rate": 2}, {"byte_rate": None})
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(IncrementalRefresh, "_fill_again", simulate_failure)
        job.run()
    write_landing_file(tmp_path, "2.csv", {"byte_rate": 2}, {"byte_rate": 5})
    job.run()
    assert job.bronze().count() == 4
    assert_same_rows(job.silver(), clean(job.bronze()))


def test_merge_keeps_latest_version_regardless_of_batch_order(spark, tmp_path):
    current = CurrentFlows(spark, str(tmp_path))
    current.start_from(
        make_flows_df(
            spark,
            {"flow_id": "a"},
            {"flow_id": "b"},
            {"flow_id": "b", "label": "last row"},
        )
    )
    newer_df = make_messages_df(
        spark,
        {
            "flow_id": "a",
            "sent_at": seconds_after_noon(9),
            "label": None,
            "started_at": NEXT_NOON,
        },
    )
    older_df = make_messages_df(
        spark,
        {"flow_id": "a", "message_id": 5, "label": "old"},
        {"flow_id": "c", "started_at": None},
    )
    for batch_id, messages_df in [(0, newer_df), (1, older_df), (1, older_df)]:
        current.merge(messages_df, batch_id)
    expected = [
        ("a", 0, NEXT_NOON, None),
        ("b", None, NOON, "last row"),
        ("c", 1, None, "ddos"),
    ]
    assert_same_rows(
        current.read().select("flow_id", "message_id", "started_at", "label"), expected
    )


def measure_shuffle_bytes(spark, action):
    def get_total_shuffle_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def test_single_version_exported_flows_are_not_shuffled(spark, tmp_path):
    def merge_and_read():
        current.start_from(flows_df)
        current.merge(make_messages_df(spark, {"flow_id": "f1"}), 0)
        assert current.read().toArrow().num_rows == 1_000

    current = CurrentFlows(spark, str(tmp_path))
    # Random labels add 2 MB of incompressible padding in total.
    flows_df = make_flows_df(
        spark,
        *({"label": Random(n).randbytes(1_000).hex()} for n in range(1_000)),
        {"flow_id": "f0"},
    )
    assert measure_shuffle_bytes(spark, merge_and_read) < 200_000


@pytest.mark.parametrize("words", [1, 1_000])
def test_current_flows_are_exact_regardless_of_bloom_filter_saturation(
    spark, tmp_path, monkeypatch, as_if_large, words
):
    monkeypatch.setattr("flowsieve.operators.bloom.FILTER_WORDS", words)
    current = CurrentFlows(spark, str(tmp_path))
    ids = [None, *map(str, range(200))]
    first, second, sent = (
        [{"flow_id": flow_id, "label": label} for flow_id in flow_ids]
        for label, flow_ids in (
            ("first", ids),
            ("second", ids[:50]),
            ("sent", ids[30:80]),
        )
    )
    current.start_from(make_flows_df(spark, *first, *second))
    current.merge(make_messages_df(spark, *sent), 0)
    expected = {
        version["flow_id"]: version["label"] for version in (*first, *second, *sent)
    }
    assert_same_rows(current.read().select("flow_id", "label"), expected.items())


def test_single_segment_is_read_without_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_log, "FAN_IN", 3)
    latest = LatestMessages(spark, str(tmp_path), ("label",))
    assert_same_rows(latest.read(), [])
    for batch_id, expect_shuffle in enumerate([False, True, False]):
        versions = [
            {
                "flow_id": flow_id,
                "sent_at": seconds_after_noon(batch_id),
                "label": str(batch_id),
            }
            for flow_id in ("a", "a", None)
        ]
        messages_df = make_messages_df(spark, *versions)
        latest.merge(messages_df.union(messages_df), batch_id)
        assert ("Exchange" in get_query_plan(latest.read())) == expect_shuffle
        assert_same_rows(
            latest.read().drop("sent_at"),
            [("a", 1, str(batch_id)), (None, 2, str(batch_id))],
        )


@pytest.mark.parametrize(
    ("sent_count", "is_stored"), [(0, True), (10, True), (80, False)]
)
def test_read_with_workspace_matches_exported_flows_once(
    spark, tmp_path, monkeypatch, as_if_large, sent_count, is_stored
):
    monkeypatch.setattr("flowsieve.operators.bloom.FILTER_WORDS", 1)
    current = CurrentFlows(spark, str(tmp_path / "current"))
    ids = [None, "", *map(str, range(200))]
    exported_df = make_flows_df(
        spark, *({"flow_id": flow_id, "label": None} for flow_id in ids)
    )
    current.start_from(exported_df.union(exported_df))
    current.merge(
        make_messages_df(
            spark,
            *({"flow_id": flow_id, "label": "sent"} for flow_id in ids[:sent_count]),
        ),
        0,
    )
    flows_df = current.read(Workspace(str(tmp_path / "work")))

    # A message with a null flow ID does not supersede any exported row.
    unchanged = [(flow_id, None) for flow_id in {None, *ids[sent_count:]}]
    assert_same_rows(
        flows_df.select("flow_id", "label"),
        unchanged + [(flow_id, "sent") for flow_id in ids[:sent_count]],
    )
    assert_same_rows(flows_df, current.read())
    assert "Aggregate" not in get_query_plan(flows_df)
    assert ("LeftAnti" not in get_query_plan(flows_df)) == is_stored


def test_backfill_is_idempotent_and_rewrites_only_partitions_with_late_flows(
    spark, tmp_path
):
    flows_df = make_flows_df(spark, {}, {"started_at": NEXT_NOON})
    feed_df = make_messages_df(
        spark,
        {"flow_id": "f0"},
        {"started_at": NEXT_NOON, "bwd_pkts": None},
        {"started_at": None},
    )
    table = daily_traffic_table(spark, str(tmp_path))
    publish_daily_traffic(flows_df, table)
    files_before = list_data_files(tmp_path / f"flow_date={NOON.date()}")
    for _ in range(2):
        assert set(backfill_daily_traffic(flows_df, feed_df, table)) == {
            str(NEXT_NOON.date()),
            None,
        }
    expected = [
        (NOON.date(), 1, 2, 1, False),
        (NEXT_NOON.date(), 2, 4, 1, True),
        (None, 1, 2, 1, True),
    ]
    assert_same_rows(table.read().drop("label"), expected)
    assert list_data_files(tmp_path / f"flow_date={NOON.date()}") == files_before


def test_reverted_label_starts_new_history_version(spark):
    feed_df = make_messages_df(
        spark,
        *({"flow_id": "f0", "label": label} for label in ("ddos", None, None, "ddos")),
    )
    expected = [
        ("f0", 1, "ddos", None, seconds_after_noon(1)),
        ("f0", 2, None, seconds_after_noon(1), seconds_after_noon(3)),
        ("f0", 3, "ddos", seconds_after_noon(3), None),
        ("f1", 1, None, None, None),
    ]
    assert_same_rows(
        label_history(
            make_flows_df(spark, {}, {"label": None}), feed_df.union(feed_df)
        ),
        expected,
    )


def count_rows_written(directory, write_fn):
    files_before = list_data_files(directory)
    write_fn()
    return sum(
        pq.read_metadata(path).num_rows
        for path in list_data_files(directory) - files_before
    )


def test_single_message_batch_writes_one_row_except_during_compaction(spark, tmp_path):
    latest = LatestMessages(spark, str(tmp_path), ("label",))
    latest.merge(make_messages_df(spark, *[{}] * 2_000), 0)
    updates = (
        make_messages_df(spark, {"sent_at": seconds_after_noon(n), "label": str(n)})
        for n in range(1, 21)
    )
    rows_written = [
        count_rows_written(tmp_path, partial(latest.merge, df, n))
        for n, df in enumerate(updates, 1)
    ]
    assert rows_written == [*[1] * 6, 2_000, *[1] * 13]
    assert_same_rows(
        latest.read().groupBy("label").count(), [("ddos", 1_999), ("20", 1)]
    )


def test_incremental_gold_retracts_old_versions_and_rescans_only_for_removed_min_or_max(
    spark, tmp_path, written_plans
):
    initial_df = make_messages_df(
        spark,
        {"label": "gone", "dst_port": 1},
        *({"flow_duration": n // 2} for n in range(500)),
    )
    tied_min_update_df = make_messages_df(
        spark, {"flow_id": "m1", "sent_at": seconds_after_noon(900), "flow_duration": 7}
    )
    relabel_overrides = {
        "sent_at": seconds_after_noon(900),
        "label": None,
        "bwd_pkts": None,
    }
    last_extrema_update_df = make_messages_df(
        spark,
        {"flow_id": "m0", **relabel_overrides},
        {"flow_id": "m2", **relabel_overrides},
    )
    gold = IncrementalGold(spark, str(tmp_path / "state"), str(tmp_path / "gold"))
    gold.update(initial_df, 0)
    written_plans.clear()
    assert (
        count_rows_written(
            tmp_path / "state", partial(gold.update, tied_min_update_df, 1)
        )
        < 10
    )
    assert sum("state/flows/segment" in plan for plan in written_plans) == 1
    gold.update(last_extrema_update_df, 2)

    reports = read_reports(spark, str(tmp_path / "gold"))
    tally = FlowTally.of(
        latest_per_flow(
            initial_df.union(tied_min_update_df).union(last_extrema_update_df)
        )
    )
    assert_same_rows(
        union_reports(reports),
        union_reports({name: tally.report(name) for name in reports}),
    )


def test_silver_reads_full_rows_only_for_matching_hashes(spark, tmp_path, monkeypatch):
    def make_batch(*ports):
        return make_flows_df(spark, *({"src_port": port} for port in ports)).select(
            *FLOW_COLUMNS
        )

    silver = IncrementalSilver(spark, str(tmp_path))
    silver.append_unseen(make_batch(*range(100)), 0)
    assert "Scan parquet" not in get_query_plan(silver.unseen(make_batch(100)))
    assert "EqualTo(_hash" in get_query_plan(silver.unseen(make_batch(5, 100)))
    monkeypatch.setattr(batch_log, "_LISTED_HASHES", 2)
    assert_same_rows(silver.unseen(make_batch(1, 2, 3, 100, 100)), make_batch(100))


def test_multi_batch_run_imputes_missing_values_once(job, tmp_path, monkeypatch):
    impute_calls = []
    original_impute = IncrementalRefresh._fill_again
    monkeypatch.setattr(
        IncrementalRefresh,
        "_fill_again",
        lambda *args: impute_calls.append(original_impute(*args)),
    )
    monkeypatch.setattr(
        "flowsieve.plans.incremental.watch_csv",
        partial(watch_csv, max_bytes_per_batch=1),
    )
    for i in range(3):
        write_landing_file(tmp_path, f"{i}.csv", {"byte_rate": i}, {"byte_rate": "nan"})
    job.run()
    assert (
        len(list((tmp_path / "tables" / "means").iterdir())),
        len(impute_calls),
    ) == (3, 1)
    assert_same_rows(job.silver().select("byte_rate"), [(0.0,), (1.0,), (2.0,)])


def test_releases_are_published_atomically(spark, tmp_path, monkeypatch):
    releases = GoldReleases(spark, str(tmp_path))
    new_tally = FlowTally.of(make_flows_df(spark, {"src_ip": None}, {"label": None}))
    releases.publish(FlowTally.of(make_flows_df(spark, {})), 1)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FlowTally, "flow_duration_stats", lambda _: 1 / 0)
        releases.publish(new_tally, 2)
    assert_same_rows(releases.read()["top_source_ips"], [("10.0.0.1", 1)])
    releases.publish(new_tally, 2)
    changes_df = (
        releases.record_changes(1, 2)
        .where("measure_name LIKE 'attack%'")
        .drop("report_name", "measure_name")
    )
    expected = [
        ("10.0.0.1", 1.0, None, "removed"),
        (None, None, 1.0, "added"),
        ("80", 1.0, 1.0, "same"),
    ]
    assert_same_rows(changes_df, [*expected, ("80", 1.0, 0.5, "changed")])


def test_expiry_interrupted_after_writing_totals_causes_no_loss_or_double_counting(
    spark, tmp_path, monkeypatch
):
    def fail_before_delete(table, *args):
        if table == archive.rows:
            raise OSError("stopped")
        original_stage(table, *args)

    archive = FlowArchive(spark, str(tmp_path))
    original_stage = DatePartitionedTable._stage
    flows_df = make_flows_df(
        spark, {}, {}, {"started_at": NEXT_NOON}, {"started_at": None}
    )
    archive.load("meter", flows_df)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(DatePartitionedTable, "_stage", fail_before_delete)
        archive.expire(NEXT_NOON.date())
    assert archive.summary().count() == 3
    archive.expire(NEXT_NOON.date())
    archive.load("meter", flows_df)
    summary_df = archive.summary().select("flow_date", "total_flows", "stored_flows")
    assert_same_rows(
        summary_df, [(NOON.date(), 2, 0), (NEXT_NOON.date(), 1, 1), (None, 1, 1)]
    )


def test_archive_compacts_small_files(spark, tmp_path, configure):
    archive = FlowArchive(spark, str(tmp_path))
    configure({"spark.sql.files.maxRecordsPerFile": 1})
    archive.load("meter", make_flows_df(spark, {}, {}, {}, {"started_at": NEXT_NOON}))
    configure({"spark.sql.files.maxRecordsPerFile": 0})
    assert archive.compact() == [str(NOON.date())]
    assert (archive.rows.read().count(), len(archive.rows.read().inputFiles())) == (
        4,
        2,
    )
