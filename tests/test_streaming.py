"""Tests for out-of-order batches, duplicate deliveries, and failures between a write and its checkpoint commit."""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flowsieve.cli import main
from flowsieve.functions.times import micros
from flowsieve.models.detector import AttackDetector
from flowsieve.sources.tables import read_feed, read_flows, table_path
from flowsieve.streaming import jobs, queries, sql
from flowsieve.streaming.alerts import (
    FloodRule,
    group_by_second,
    find_candidate_alert_times,
    filter_reachable_seconds,
)
from flowsieve.streaming.feed import (
    deduplicate_within_arrow_batches,
    deduplicate_stream,
    start_stream,
    read_feed_stream,
)
from tests.support import (
    CSV_HEADER,
    area_under_curve,
    assert_matches_sql,
    assert_same_rows,
    seconds_after_noon,
    make_csv_line,
    make_message_records,
    get_query_plan,
    write_lines,
    write_tables,
)


@pytest.fixture
def land(tmp_path):
    """Return a function that writes a table of messages to a new Parquet file in the landing directory."""
    (tmp_path / "landing").mkdir()
    file_ids = count()
    return lambda messages: pq.write_table(
        messages, tmp_path / "landing" / f"{next(file_ids)}.parquet"
    )


@pytest.fixture
def new_job(spark, tmp_path):
    return lambda job_cls, **kwargs: job_cls(
        spark, str(tmp_path / "landing"), str(tmp_path / "job"), **kwargs
    )


def simulate_uncommitted_batch(tmp_path, batch_id):
    """Delete a batch's checkpoint commit files to simulate a crash after its writes, so that Spark replays it."""
    for file_name in (str(batch_id), f".{batch_id}.crc", f"{batch_id}.crc"):
        (tmp_path / "job" / "checkpoint" / "commits" / file_name).unlink(
            missing_ok=file_name != str(batch_id)
        )


def deliver_random_batches_with_replay(job, land, tmp_path, data_dir):
    """Randomly split the feed into two batches, process both, and replay the second."""
    feed = pq.read_table(table_path(data_dir, "flow_feed"))
    first_batch_mask = np.random.default_rng(0).random(feed.num_rows) < 0.5
    for mask in (first_batch_mask, ~first_batch_mask):
        land(feed.filter(mask))
        job.catch_up()
    simulate_uncommitted_batch(tmp_path, 1)
    job.catch_up()


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        pytest.param("silver", sql.FEED_SILVER, id="silver"),
        pytest.param("gold", sql.FEED_GOLD, id="gold"),
        pytest.param("port-windows", sql.PORT_WINDOWS, id="port-windows"),
        pytest.param("episodes", sql.FEED_EPISODES, id="episodes"),
        pytest.param("alerts", sql.FLOOD_ALERTS, id="alerts"),
        pytest.param(
            "known-attackers", sql.KNOWN_ATTACKER_MESSAGES, id="known-attackers"
        ),
    ],
)
def test_out_of_order_messages_and_batch_replay_do_not_change_results(
    spark, odd_dir, tmp_path, land, new_job, name, statement
):
    job = new_job(jobs.STREAM_JOBS[name])
    if name in ("silver", "known-attackers"):
        job.prepare(read_flows(spark, odd_dir))
    deliver_random_batches_with_replay(job, land, tmp_path, odd_dir)
    assert_matches_sql(job.result(), statement, odd_dir)


def test_streaming_scores_match_batch_scores(spark, odd_dir, tmp_path, land, new_job):
    job = new_job(jobs.ScoringJob)
    job.prepare(read_flows(spark, odd_dir))
    deliver_random_batches_with_replay(job, land, tmp_path, odd_dir)
    scores_df = AttackDetector.load(job.learned_path).score(read_feed(spark, odd_dir))
    assert_same_rows(
        job.result(),
        scores_df.select("message_id", "flow_id", "label", "attack_score").distinct(),
    )


def test_streaming_detector_identifies_attacks_in_unseen_flows(spark, sample_dir):
    scores_df = queries.stream_attack_scoring(spark, sample_dir).join(
        read_flows(spark, sample_dir), "flow_id", "anti"
    )
    assert area_under_curve(scores_df.toPandas(), "attack_score") > 0.9


def test_bronze_ingests_each_file_exactly_once_across_restarts(
    spark, tmp_path, new_job
):
    job = new_job(jobs.BronzeJob)
    command = [
        "stream",
        "bronze",
        "--landing",
        job.landing,
        "--root",
        job.root,
        "--once",
    ]
    write_lines(
        tmp_path / "landing" / "day 1+é.csv",
        CSV_HEADER,
        make_csv_line(),
        make_csv_line(),
    )
    assert main(command) == 0
    simulate_uncommitted_batch(tmp_path, 0)
    write_lines(
        tmp_path / "landing" / "day2.csv", CSV_HEADER, make_csv_line(dst_port="n/a")
    )
    assert main(command) == 0
    assert_same_rows(
        job.result().select("file_name", "dst_port"),
        [("day 1+é.csv", 80)] * 2 + [("day2.csv", None)],
    )


def test_late_message_merges_two_episodes_in_running_stream(land, new_job):
    job = new_job(jobs.EpisodesJob)
    land(
        make_message_records(
            [
                {"started_at": seconds_after_noon(0)},
                {"started_at": seconds_after_noon(600)},
            ]
        )
    )
    query = job.start()
    try:
        query.processAllAvailable()
        assert job.result().count() == 2
        land(
            make_message_records(
                [{"message_id": 2, "started_at": seconds_after_noon(300)}]
            )
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.result(),
        [("10.9.0.1", seconds_after_noon(0), seconds_after_noon(600), 3, 6)],
    )


def test_alert_cooldown_is_enforced_and_not_extended_by_suppressed_alerts(
    land, new_job
):
    sent_seconds = [0, 1, 1, 1, 300, 300, *[2099] * 5, 2100]
    job = new_job(jobs.AlertsJob)
    land(
        make_message_records(
            {"sent_at": seconds_after_noon(seconds)} for seconds in sent_seconds
        )
    )
    job.catch_up()
    assert_same_rows(
        job.result(),
        [
            ("10.9.0.1", seconds_after_noon(300), 5, 1),
            ("10.9.0.1", seconds_after_noon(2100), 6, 1),
        ],
    )


def test_skewed_target_with_microsecond_timestamps_is_split_across_partitions(
    spark, tmp_path, land, new_job, as_if_large
):
    sent_seconds = np.random.default_rng(0).uniform(0, 9_000, 3_000)
    feed = make_message_records(
        {"sent_at": seconds_after_noon(t), "dst_ip": str(n % 40 * bool(n % 3))}
        for n, t in enumerate(sent_seconds)
    )
    job = new_job(jobs.AlertsJob)
    land(feed)
    job.catch_up()
    assert_matches_sql(
        job.result(),
        sql.FLOOD_ALERTS,
        write_tables(tmp_path / "tables", flow_feed=feed),
    )

    flood_df = (
        spark.read.parquet(job.landing)
        .where("dst_ip = '0'")
        .withColumn("moment", micros("sent_at"))
    )
    candidates_df = find_candidate_alert_times(flood_df, FloodRule())
    assert "row_number(), 5, Partial" in get_query_plan(candidates_df)
    assert candidates_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_reachability_filter_prunes_long_flood_without_dropping_alerts(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 901})
    timestamps = np.cumsum(np.random.default_rng(0).integers(1, 900_000, 50_000))
    flood_df = spark.createDataFrame(
        pa.table({"dst_ip": pa.repeat("a", len(timestamps)), "moment": timestamps})
    )
    reachable_times = {
        ts
        for row in filter_reachable_seconds(
            group_by_second(flood_df), FloodRule()
        ).collect()
        for ts in row.moments
    }
    alert_times = [timestamps[0]]
    while len(
        after_cooldown := timestamps[timestamps >= alert_times[-1] + FloodRule().quiet]
    ):
        alert_times.append(after_cooldown[0])
    assert (
        len(alert_times) > 10
        and reachable_times.issuperset(alert_times)
        and len(reachable_times) < len(timestamps) / 100
    )


def test_watermark_bounds_deduplication_state(spark, tmp_path, land):
    land(
        make_message_records(
            [
                {"sent_at": seconds_after_noon(0)},
                {"message_id": 0, "sent_at": seconds_after_noon(0)},
                {"sent_at": seconds_after_noon(7200)},
            ]
        )
    )
    messages_df = deduplicate_stream(
        read_feed_stream(spark, str(tmp_path / "landing")), horizon="1 hour"
    )
    writer = messages_df.writeStream.option("path", str(tmp_path / "out")).trigger(
        availableNow=True
    )
    query = start_stream(spark, writer, str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_watermark_drops_late_messages_but_keeps_stored_windows(land, new_job, caplog):
    job = new_job(jobs.PortWindowsJob, horizon="1 hour")
    land(
        make_message_records(
            [
                {"started_at": seconds_after_noon(0)},
                {"started_at": seconds_after_noon(7200)},
            ]
        )
    )
    assert job.catch_up() == 0
    land(make_message_records([{"message_id": 2, "started_at": seconds_after_noon(1)}]))
    assert job.catch_up() == 1 and "dropped 1 rows beyond the horizon" in caplog.text
    windows_df = job.result().select("window_start", "total_messages")
    assert_same_rows(
        windows_df,
        [(seconds_after_noon(seconds), 1) for seconds in (-300, 0, 6900, 7200)],
    )


def test_port_windows_write_one_file_per_small_date_partition(tmp_path, land, new_job):
    job = new_job(jobs.PortWindowsJob)
    ports = [None, *range(20)]
    attacks = make_message_records({"dst_port": port} for port in ports)
    messages_with_nulls = make_message_records(
        [
            {"message_id": 50, "dst_port": None, "label": None},
            {"message_id": 51, "started_at": None},
        ]
    )
    for messages in (
        attacks,
        pa.concat_tables([attacks, messages_with_nulls, messages_with_nulls]),
        make_message_records([]),
    ):
        land(messages)
        job.catch_up()
        assert len(list((tmp_path / "job" / "table").glob("window_date=*/part-*"))) == 1
    port_counts = [(None, 2, 1, 0.5), *((port, 1, 1, 1.0) for port in ports[1:])]
    assert_same_rows(
        job.result(),
        [
            (seconds_after_noon(start), *row)
            for start in (-300, 0)
            for row in port_counts
        ],
    )


def test_port_windows_track_state_row_count_only_when_enabled(land, new_job, configure):
    def process_and_count_state_rows(*messages):
        land(make_message_records(messages))
        query = job.start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return sum(state.numRowsTotal for state in query.lastProgress.stateOperators)

    job = new_job(jobs.PortWindowsJob)
    message_with_nulls = {"dst_port": None, "label": None}
    assert process_and_count_state_rows({}, message_with_nulls) == 0
    configure({"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": True})
    assert process_and_count_state_rows({}, message_with_nulls, {}) == 3 + 4
    port_counts = [(80, 2, 2, 1.0), (None, 1, 0, 0.0)]
    assert_same_rows(
        job.result(),
        [
            (seconds_after_noon(start), *row)
            for start in (-300, 0)
            for row in port_counts
        ],
    )


def test_hot_message_id_is_partially_deduplicated_before_shuffle(spark):
    messages_df = spark.range(90_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, -1, id) AS message_id"
    )
    deduplicated_df = deduplicate_within_arrow_batches(messages_df)
    assert deduplicated_df.distinct().count() == 60_001
    assert deduplicated_df.where("message_id = -1").count() == 9


def test_invalid_usage_raises_before_stream_starts(spark, odd_dir, new_job):
    with pytest.raises(ValueError, match="must be prepared"):
        new_job(jobs.SilverJob).catch_up()
    with pytest.raises(TypeError, match="learns nothing"):
        new_job(jobs.GoldJob).prepare(read_flows(spark, odd_dir))
    with pytest.raises(ValueError, match="keeps no state"):
        new_job(jobs.AlertsJob, horizon="1 hour")
    with pytest.raises(ValueError, match="positive"):
        FloodRule(min_messages=0)
