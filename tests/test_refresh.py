from dataclasses import replace

import pytest
from pyspark.sql.types import StructType

from flowsieve.cli import main
from flowsieve.plans import queries, refresh
from flowsieve.plans.gold import read_report, read_reports, write_report
from flowsieve.plans.settings import RefreshSettings
from flowsieve.schema import EXPORT_SCHEMA
from flowsieve.sources.csv_files import CsvDialect
from flowsieve.sources.layers import read_layer
from flowsieve.sources.sql import CSV_FIELDS, JSON_KEY_TYPES
from tests.support import (
    CSV_HEADER,
    INF,
    assert_same_rows,
    make_csv_line,
    list_data_files,
    collect_rows,
    run_sql,
    write_lines,
)

EXPORT_CSV = """Unnamed: 0,Flow ID,Src IP,Dst Port,Flow Duration,Tot Fwd Pkts,Tot Bwd Pkts,Rate,Label
0,f0,10.0.0.1,80,100,2,1,10.0,ddos
1,f1,10.0.0.1,80,100,2,1,10.0,ddos
2,f2,10.0.0.1,80,0,1,0,Infinity,ddos
3,f3,10.0.0.1,80,0,1,0,,ddos
4,f4,10.0.0.2,443,3000000000,5,,-Infinity,ddos
5,f5,10.0.0.3,53,51,1,1,40.0,ddos
6,f6,10.0.0.9,80,200,4,6,20.0,Benign
7,f7,10.0.0.9,443,,3,3,NaN,Benign
8,f8,10.0.0.8,,70,1,1,30.0,DDoS
9,f9,10.0.0.7,22,10,1,,10.0,"""

# Computed by hand. Flows 0 and 1 become duplicates once their IDs are dropped, and flows 2 and 3 after imputation.
EXPECTED_GOLD = {
    "top_source_ips": [("10.0.0.1", 2), ("10.0.0.2", 1), ("10.0.0.3", 1)],
    "traffic_by_label": [
        (None, 1, 1, None),
        ("Benign", 2, 7, 9),
        ("DDoS", 1, 1, 1),
        ("ddos", 4, 9, 2),
    ],
    "attack_rate_by_port": [
        (53, 1, 1, 1.0),
        (80, 3, 2, 0.6667),
        (443, 2, 1, 0.5),
        (22, 1, 0, 0.0),
        (None, 1, 0, 0.0),
    ],
    "flow_duration_stats": [
        (None, 10.0, 10, 10),
        ("Benign", 200.0, 200, 200),
        ("DDoS", 70.0, 70, 70),
        ("ddos", 750000037.75, 0, 3000000000),
    ],
}


@pytest.fixture
def settings(tmp_path):
    return RefreshSettings.under(
        str(tmp_path),
        input_path=write_lines(tmp_path / "raw" / "export.csv", EXPORT_CSV),
    )


@pytest.mark.parametrize("layer_format", ["json", "parquet"])
def test_full_refresh_produces_expected_reports(spark, settings, layer_format):
    refresh.full_refresh(spark, replace(settings, layer_format=layer_format))
    bronze_df = read_layer(spark, settings.bronze_path)
    silver_df = read_layer(spark, settings.silver_path)
    assert bronze_df.columns == EXPORT_CSV.splitlines()[0].split(",")[2:]
    assert (bronze_df.count(), silver_df.count()) == (10, 8)
    # The imputed mean includes both copies of the first flow; after deduplication it would be 22.
    assert collect_rows(silver_df.where("`Flow Duration` = 0").select("Rate")) == [
        (20.0,)
    ]
    for name, report_df in read_reports(spark, settings.gold_path).items():
        assert_same_rows(report_df, EXPECTED_GOLD[name])
    assert (
        collect_rows(read_report(spark, settings.gold_path, "attack_rate_by_port"))
        == EXPECTED_GOLD["attack_rate_by_port"]
    )


def write_export_with_type_outlier(tmp_path, num_lines):
    write_lines(
        tmp_path / "raw" / "export.csv",
        "Packets,Rate,Label",
        *["1,,0"] * (num_lines - 2),
        "1.5,Infinity,ddos",
    )


@pytest.mark.parametrize("lines", [999, 1_000, 20_000])
def test_inference_preserves_single_type_outlier_at_any_input_size(
    spark, settings, tmp_path, lines
):
    write_export_with_type_outlier(tmp_path, lines)
    refresh.ingest(spark, settings)
    assert_same_rows(
        read_layer(spark, settings.bronze_path).distinct(),
        [(1.0, None, "0"), (1.5, INF, "ddos")],
    )


def test_unsampled_type_mismatch_fails_ingest_or_is_written_to_rejects(
    spark, settings, tmp_path
):
    write_export_with_type_outlier(tmp_path, 2_000)
    sampling_settings = replace(settings, sampling_ratio=0.01)
    with pytest.raises(Exception, match="Packets was inferred as int but holds: 1.5"):
        refresh.ingest(spark, sampling_settings)
    refresh.ingest(
        spark, replace(sampling_settings, rejects_path=str(tmp_path / "rejects"))
    )
    raw_fields = ["1.5", "Infinity", "ddos"]
    assert_same_rows(
        read_layer(spark, str(tmp_path / "rejects")),
        [("Packets", "1.5", raw_fields), ("Label", "ddos", raw_fields)],
    )


def test_external_layer_is_cleaned_and_aggregated_without_schema(
    spark, settings, tmp_path
):
    common_fields = (
        '"Src IP": "a", "Label": "ddos", "Tot Bwd Pkts": 1, "Flow Duration": 5'
    )
    write_lines(
        tmp_path / "bronze" / "theirs.json",
        f'{{{common_fields}, "Dst Port": 80, "Tot Fwd Pkts": 2, "rate": "Infinity", "Rate": 1.5, "label": "x"}}',
        f'{{{common_fields}, "Dst Port": 80, "Tot Fwd Pkts": 2, "rate": 3, "label": "x"}}',
        f'{{{common_fields}, "Dst Port": "n/a", "Tot Fwd Pkts": "n/a"}}',
        '{"cut off',
    )
    refresh.transform(spark, settings)
    refresh.aggregate(spark, settings)
    reports = read_reports(spark, settings.gold_path)
    assert_same_rows(reports["traffic_by_label"], [("ddos", 2, 2.0, 2)])
    assert_same_rows(
        reports["attack_rate_by_port"], [(80, 1, 1, 1.0), (None, 1, 1, 1.0)]
    )


def test_inferred_refresh_stores_every_non_empty_field(spark, odd_dir):
    schema_df = queries.inferred_refresh(spark, odd_dir).where(
        "report_name = 'bronze_schema'"
    )
    count_exprs = ", ".join(
        f"count(nullif(fields[{index}], ''))" for index in range(3, 23)
    )
    (expected,) = collect_rows(
        run_sql(f"SELECT {count_exprs} FROM ({CSV_FIELDS})", odd_dir)
    )
    assert_same_rows(
        schema_df.select("column_name", "value_count"),
        zip(EXPORT_SCHEMA.names[2:], expected, strict=True),
    )


def test_external_layer_refresh_preserves_all_keys_and_types(spark, odd_dir):
    schema_df = queries.foreign_layer_refresh(spark, odd_dir).where(
        "report_name = 'silver_schema'"
    )
    assert_same_rows(
        schema_df.select("column_name", "data_type"),
        run_sql(JSON_KEY_TYPES, odd_dir).select([0, 1]),
    )


def test_rerun_removes_stale_rows_and_preserves_other_gold_tables(
    spark, settings, tmp_path
):
    refresh.full_refresh(spark, settings)
    write_report(spark.range(3), settings.gold_path, "other_team")
    other_files = list_data_files(tmp_path / "gold" / "other_team")

    write_lines(tmp_path / "raw" / "export.csv", CSV_HEADER)
    refresh.full_refresh(spark, replace(settings, input_schema=EXPORT_SCHEMA))
    layer_dfs = [
        read_layer(spark, path) for path in (settings.bronze_path, settings.silver_path)
    ]
    assert all(
        df.isEmpty()
        for df in [*layer_dfs, *read_reports(spark, settings.gold_path).values()]
    )
    assert list_data_files(tmp_path / "gold" / "other_team") == other_files


def test_overlapping_input_and_output_paths_are_rejected_before_writing(
    spark, settings, tmp_path
):
    with pytest.raises(ValueError, match="overlap"):
        refresh.full_refresh(spark, replace(settings, gold_path=settings.input_path))
    assert [path.name for path in tmp_path.iterdir()] == ["raw"]


def test_ingest_rejects_header_that_differs_from_schema(spark, settings, tmp_path):
    write_lines(
        tmp_path / "raw" / "export.csv",
        CSV_HEADER.replace("Src IP,Src Port", "Src Port,Src IP"),
        make_csv_line(),
    )
    with pytest.raises(Exception, match="header differs from the schema"):
        refresh.ingest(
            spark,
            replace(
                settings, input_schema=EXPORT_SCHEMA, csv=CsvDialect(check_headers=True)
            ),
        )


def test_stage_rejects_input_layer_after_failed_upstream_write(
    spark, settings, tmp_path
):
    refresh.full_refresh(spark, settings)
    with pytest.raises(Exception, match="header differs from the schema"):
        refresh.ingest(
            spark,
            replace(
                settings, input_schema=EXPORT_SCHEMA, csv=CsvDialect(check_headers=True)
            ),
        )
    with pytest.raises(ValueError, match="holds no data files"):
        refresh.transform(spark, replace(settings, input_schema=EXPORT_SCHEMA))
    assert read_layer(spark, settings.silver_path).count() == 8


def make_failing_stages(calls, **failure_counts):
    def make_stage(name):
        def run(spark, settings):
            calls.append(name)
            if calls.count(name) <= failure_counts.get(name, 0):
                raise OSError(f"{name} stopped")

        return run

    return {name: make_stage(name) for name in refresh.STAGES}


def test_retries_only_failed_stage_after_delay(spark, settings, monkeypatch):
    calls, retry_delays = [], []
    monkeypatch.setattr(refresh, "sleep", retry_delays.append)
    attempts = refresh.scheduled_refresh(
        spark, settings, stages=make_failing_stages(calls, transform=1, aggregate=2)
    )
    assert attempts == {"ingest": 1, "transform": 2, "aggregate": 3}
    assert calls == ["ingest"] + ["transform"] * 2 + ["aggregate"] * 3
    assert retry_delays == [30] * 3


def test_refresh_aborts_after_three_failed_attempts(spark, settings):
    calls = []
    with pytest.raises(refresh.StageFailed) as exc_info:
        refresh.scheduled_refresh(
            spark,
            settings,
            pause_seconds=0,
            stages=make_failing_stages(calls, transform=3),
        )
    assert (exc_info.value.stage, exc_info.value.attempts) == ("transform", 3)
    assert isinstance(exc_info.value.__cause__, OSError)
    assert "aggregate" not in calls


def test_settings_are_read_from_toml(spark):
    toml_text = """
        input_schema = "id INT, verdict STRING"
        drop_columns = ["id"]
        roles = { label = "verdict", attack_label = "attack" }
        csv = { delimiter = ";" }
    """
    settings = RefreshSettings.from_toml(toml_text)
    assert settings.layer_schema == StructType.fromDDL("verdict STRING")
    assert (settings.roles.label, settings.roles.port, settings.csv.delimiter) == (
        "verdict",
        "Dst Port",
        ";",
    )


@pytest.mark.parametrize(
    "text", ['bronze = "x"', 'layer_format = "xml"', 'roles = { lable = "x" }']
)
def test_invalid_settings_are_rejected(text):
    with pytest.raises(ValueError):
        RefreshSettings.from_toml(text)


def test_cli_runs_stages_individually(spark, settings, tmp_path):
    write_lines(tmp_path / "settings.toml", "top_rows = 1", 'gold_path = "overridden"')
    bronze_path, silver_path, gold_path = settings.paths(
        "bronze_path", "silver_path", "gold_path"
    )
    assert (
        main(
            [
                "ingest",
                "--input",
                f"{settings.input_path}/export.csv",
                "--bronze",
                bronze_path,
            ]
        )
        == 0
    )
    assert main(["transform", "--bronze", bronze_path, "--silver", silver_path]) == 0
    assert (
        main(
            [
                "aggregate",
                "--silver",
                silver_path,
                "--gold",
                gold_path,
                "--settings",
                str(tmp_path / "settings.toml"),
            ]
        )
        == 0
    )
    assert (
        collect_rows(read_report(spark, gold_path, "top_source_ips"))
        == EXPECTED_GOLD["top_source_ips"][:1]
    )


def test_cli_returns_nonzero_exit_code_on_failure(spark, tmp_path, caplog):
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("input", "bronze", "silver", "gold")
    ]
    assert main(["refresh", *path_args, "--retries=1", "--pause-seconds=0"]) == 1
    assert "stage ingest failed on attempt 2" in caplog.text


def test_cli_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "attack_vector_mix" in capsys.readouterr().out
    command = [
        "query",
        "attack_vector_mix",
        "--data",
        odd_dir,
        "--output",
        str(tmp_path / "mix"),
    ]
    assert main(command) == 0
    assert "flow_share" in spark.read.parquet(str(tmp_path / "mix")).columns
    assert main(command) == 1
