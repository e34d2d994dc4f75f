"""Preconfigured batch job runs over a directory of input tables (see :mod:`flowsieve.sources.tables`).

Each query writes its output to a new scratch directory and returns the result read back from there.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.columns import quote_all
from flowsieve.operators import reports
from flowsieve.operators.cleaning import drop_columns, fit_means, build_silver
from flowsieve.operators.tasks import cached, case_sensitive_names
from flowsieve.plans import history, refresh
from flowsieve.plans.current_flows import CurrentFlows
from flowsieve.plans.daily_traffic import (
    backfill_daily_traffic,
    daily_traffic_table,
    publish_daily_traffic,
)
from flowsieve.plans.flow_archive import FlowArchive
from flowsieve.plans.gold import read_report, read_reports, write_report
from flowsieve.plans.incremental import IncrementalRefresh
from flowsieve.plans.settings import RefreshSettings
from flowsieve.schema import (
    EXPORT_SCHEMA,
    FEED_SCHEMA,
    ID_COLUMNS,
    INFERRED_TYPE,
    TABLE_ROLES,
    ColumnRoles,
    with_table_names,
)
from flowsieve.sources.archive import deliver_feed, deliver_files, restore_files
from flowsieve.sources.json_files import infer_json_schema, read_json
from flowsieve.sources.layers import read_layer, write_layer
from flowsieve.sources.queries import (
    RESTORED_EXPORT_DIALECT,
    bronze_json_scan,
    csv_scan,
)
from flowsieve.sources.scratch import new_folder
from flowsieve.sources.tables import (
    read_feed,
    read_flows,
    read_table,
    create_small_dataframe,
    table_path,
)

# Retention cutoff: the earliest date kept in the archive.
ARCHIVE_START = date(2025, 2, 15)

PROBE_ROLES = ColumnRoles(
    label="verdict",
    source="client_addr",
    port="server_port",
    fwd_packets="pkts_out",
    bwd_packets="pkts_back",
    duration="span_us",
    attack_label="attack",
    benign_label="normal",
)


def export_settings(spark: SparkSession, data_dir: str) -> RefreshSettings:
    """Restore the archived CSV exports and return settings that load them into new scratch layers."""
    input_path = restore_files(read_table(spark, data_dir, "csv_lines"))
    return RefreshSettings.under(
        new_folder(spark, "refresh"), input_path=input_path, input_schema=EXPORT_SCHEMA
    )


def bronze_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived CSV exports and return the bronze layer."""
    settings = export_settings(spark, data_dir)
    refresh.ingest(spark, settings)
    return with_table_names(read_layer(spark, settings.bronze_path))


def silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the archived JSON Lines layer and return the silver layer."""
    bronze_path = restore_files(read_table(spark, data_dir, "json_lines"))
    settings = RefreshSettings.under(
        new_folder(spark, "refresh"),
        bronze_path=bronze_path,
        input_schema=EXPORT_SCHEMA,
    )
    refresh.transform(spark, settings)
    return with_table_names(read_layer(spark, settings.silver_path))


def gold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned flows to silver, aggregate them, and return the union of the four gold tables."""
    settings = RefreshSettings.under(new_folder(spark, "refresh"), roles=TABLE_ROLES)
    write_layer(build_silver(read_flows(spark, data_dir)), settings.silver_path)
    refresh.aggregate(spark, settings)
    return _read_combined_gold(spark, settings)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh on the archived CSV exports and return the union of the four gold tables."""
    settings = export_settings(spark, data_dir)
    refresh.full_refresh(spark, settings)
    return with_table_names(_read_combined_gold(spark, settings))


def configured_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh on the second flow meter's wide export, changing only the settings."""
    settings = RefreshSettings.under(
        new_folder(spark, "refresh"),
        input_path=table_path(data_dir, "probe_flows"),
        input_format="parquet",
        layer_format="parquet",
        drop_columns=("record_no", *ID_COLUMNS),
        roles=PROBE_ROLES,
    )
    refresh.full_refresh(spark, settings)
    return _read_combined_gold(spark, settings)


def inferred_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from the archived CSV exports with schema inference; return gold plus the bronze column types."""
    settings = replace(
        export_settings(spark, data_dir), input_schema=None, csv=RESTORED_EXPORT_DIALECT
    )
    refresh.full_refresh(spark, settings)
    return _read_gold_with_column_types(spark, settings, "bronze").drop("mean_value")


def foreign_layer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from the archived JSON Lines layer with schema inference; return gold plus a silver column profile."""
    bronze_path = restore_files(read_table(spark, data_dir, "json_lines"))
    settings = RefreshSettings.under(
        new_folder(spark, "refresh"), bronze_path=bronze_path
    )
    refresh.transform(spark, settings)
    refresh.aggregate(spark, settings)
    return _read_gold_with_column_types(spark, settings, "silver")


def flow_archive(
    spark: SparkSession, data_dir: str, expire_before: date = ARCHIVE_START
) -> DataFrame:
    """Archive the JSON, CSV and typed flows, expire old rows, and return totals by origin, date and label."""
    archive = FlowArchive(spark, new_folder(spark, "archive"))
    for origin, reader in {
        "json_lines": bronze_json_scan,
        "csv_lines": csv_scan,
        "flows": read_flows,
    }.items():
        archive.load(origin, reader(spark, data_dir))
    archive.expire(expire_before)
    archive.compact()
    return archive.summary()


def bronze_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw flows as a JSON Lines layer and read them back, preserving types and non-finite values."""
    return read_layer(
        spark,
        _write_scratch_layer(
            drop_columns(read_flows(spark, data_dir), ID_COLUMNS), "bronze"
        ),
    )


def silver_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned flows as a JSON Lines layer and read them back."""
    return read_layer(
        spark, _write_scratch_layer(build_silver(read_flows(spark, data_dir)), "silver")
    )


def silver_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and read it with schema inference: widened numeric types, string timestamps, no all-null columns."""
    path = _write_scratch_layer(build_silver(read_flows(spark, data_dir)), "silver")
    return read_json(spark, path, infer_json_schema(spark, path))


def gold_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the two per-label reports to gold sequentially, read them back, and join them on label."""
    aggregates = reports.FlowTally.of(
        build_silver(read_flows(spark, data_dir))
    ).combined()
    gold_path = new_folder(spark, "gold")
    report_names = (reports.TRAFFIC_BY_LABEL, reports.FLOW_DURATION_STATS)
    with cached(aggregates.rows):
        for name in report_names:
            write_report(aggregates.report(name), gold_path, name)
    traffic, durations = (read_report(spark, gold_path, name) for name in report_names)
    return traffic.join(durations, traffic.label.eqNullSafe(durations.label)).drop(
        durations.label
    )


def top_source_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the 20 source IPs with the most attack flows in silver."""
    return _publish_and_read_report(spark, data_dir, reports.TOP_SOURCE_IPS)


def traffic_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the flow and packet totals per label in silver."""
    return _publish_and_read_report(spark, data_dir, reports.TRAFFIC_BY_LABEL)


def attack_rate_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the 20 destination ports with the highest attack rate in silver."""
    return _publish_and_read_report(spark, data_dir, reports.ATTACK_RATE_BY_PORT)


def flow_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the mean, minimum and maximum flow duration per label in silver."""
    return _publish_and_read_report(spark, data_dir, reports.FLOW_DURATION_STATS)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh after each batch of archived CSV exports and once more with no new files, then return silver."""
    exports = deliver_files(read_table(spark, data_dir, "csv_lines"))
    job = IncrementalRefresh(spark, exports.folder, new_folder(spark, "incremental"))
    for _ in exports:
        job.run()
    job.run()
    return job.silver()


def feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, upsert the feed in batches, and return the latest record for each flow."""
    current_flows = CurrentFlows(spark, f"{new_folder(spark, 'upsert')}/current")
    current_flows.start_from(read_flows(spark, data_dir))
    for batch_id, path in enumerate(deliver_feed(read_feed(spark, data_dir))):
        current_flows.merge(spark.read.schema(FEED_SCHEMA).parquet(path), batch_id)
    return current_flows.read()


def daily_traffic_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the export's daily report, backfill flows found only in the feed, and return the report."""
    flows = read_flows(spark, data_dir)
    table = daily_traffic_table(spark, f"{new_folder(spark, 'backfill')}/daily_traffic")
    publish_daily_traffic(flows, table)
    backfill_daily_traffic(flows, read_feed(spark, data_dir), table)
    return table.read()


def label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each flow's label history as validity intervals (SCD Type 2)."""
    intervals = history.label_history(
        read_flows(spark, data_dir), read_feed(spark, data_dir)
    )
    return read_layer(
        spark, _write_scratch_layer(intervals, "label_history", "parquet")
    )


def _write_scratch_layer(rows: DataFrame, name: str, file_format: str = "json") -> str:
    path = f"{new_folder(rows.sparkSession, 'layer')}/{name}"
    write_layer(rows, path, file_format)
    return path


def _publish_and_read_report(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    gold_path = new_folder(spark, "gold")
    write_report(
        reports.FlowTally.of(build_silver(read_flows(spark, data_dir))).report(name),
        gold_path,
        name,
    )
    return read_report(spark, gold_path, name).orderBy(reports.report_order(name))


def _read_combined_gold(spark: SparkSession, settings: RefreshSettings) -> DataFrame:
    return reports.union_reports(
        read_reports(spark, settings.gold_path), settings.roles
    )


def _read_gold_with_column_types(
    spark: SparkSession, settings: RefreshSettings, layer: str
) -> DataFrame:
    """Return gold cast to types independent of schema inference, plus one profile row per column of ``layer``."""
    with case_sensitive_names(spark):
        df = read_layer(spark, *settings.paths(f"{layer}_path"))
        counts = df.select([F.count(name) for name in quote_all(df.columns)]).first()
        means = fit_means(df)
    profile_rows = [
        (
            f"{layer}_schema",
            name,
            df.schema[name].metadata.get(INFERRED_TYPE, dtype),
            count,
            means.get(name),
        )
        for (name, dtype), count in zip(df.dtypes, counts, strict=True)
    ]
    schema = "report_name STRING, column_name STRING, data_type STRING, value_count BIGINT, mean_value DOUBLE"
    measures = (
        "total_fwd_packets",
        "total_bwd_packets",
        "min_duration",
        "max_duration",
    )
    target_types = {"src_ip": "string", "label": "string"} | dict.fromkeys(
        measures, "double"
    )
    gold = with_table_names(_read_combined_gold(spark, settings))
    gold = gold.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in target_types.items()}
    )
    return gold.unionByName(
        create_small_dataframe(spark, profile_rows, schema), allowMissingColumns=True
    )
