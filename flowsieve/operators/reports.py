"""The four gold reports: top attack sources, traffic per label, attack rate per port and flow durations."""

from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from flowsieve.functions.columns import any_of, column, quote, quote_all
from flowsieve.functions.numbers import rounded_ratio
from flowsieve.functions.parsing import parse_as
from flowsieve.schema import TABLE_ROLES, ColumnRoles

# Table names in the gold layer.
TOP_SOURCE_IPS = "top_source_ips"
TRAFFIC_BY_LABEL = "traffic_by_label"
ATTACK_RATE_BY_PORT = "attack_rate_by_port"
FLOW_DURATION_STATS = "flow_duration_stats"
REPORT_NAMES = (
    TOP_SOURCE_IPS,
    TRAFFIC_BY_LABEL,
    ATTACK_RATE_BY_PORT,
    FLOW_DURATION_STATS,
)

# Row limit for top-N reports, and rounding precision for rates and mean durations.
TOP_ROWS = 20
RATE_DECIMALS = 4
DURATION_DECIMALS = 2

_SUM_COLUMNS = (
    "flows",
    "attacks",
    "fwd_sum",
    "fwd_count",
    "bwd_sum",
    "bwd_count",
    "duration_sum",
    "duration_count",
)
_MIN_MAX_AGGREGATES = {"shortest": F.min, "longest": F.max}
# Report grouping keys and the metrics required for each.
_METRICS_BY_KEY = {
    "label": (*_SUM_COLUMNS, *_MIN_MAX_AGGREGATES),
    "port": ("flows", "attacks"),
    "attacker": ("attacks",),
}


def cast_numeric_role_columns(flows: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Cast role columns whose types were widened by malformed values: ports to bigint and measures to double.

    Values that cannot be converted become null.
    """
    dtypes = dict(flows.dtypes)
    port = column(roles.port)
    measures = (roles.fwd_packets, roles.bwd_packets, roles.duration)
    casts = {
        name: parse_as(column(name), "double")
        for name in measures
        if dtypes.get(name) == "string"
    }
    if dtypes.get(roles.port) == "string":
        casts[roles.port] = parse_as(port, "bigint")
    elif dtypes.get(roles.port) == "double":
        casts[roles.port] = F.when(port % 1 == 0, port.try_cast("bigint"))
    return flows.withColumns(casts)


@dataclass(frozen=True)
class FlowTally:
    """Mergeable partial aggregates (sum, min and max) of a set of flows, used to build the reports.

    A single scan of silver serves all four reports, and aggregates from separate batches can be merged.
    Reports take their key column names from ``roles``. Null keys form their own groups.
    """

    rows: DataFrame
    roles: ColumnRoles = TABLE_ROLES

    @classmethod
    def of(
        cls,
        flows: DataFrame,
        roles: ColumnRoles = TABLE_ROLES,
        *extra_columns: str,
        weight: Column | int = 1,
    ) -> "FlowTally":
        """Build one tally row per flow, passing ``extra_columns`` through. A ``weight`` of -1 retracts a flow."""
        roles.require(flows)
        is_attack = column(roles.label).cast("string").eqNullSafe(roles.attack_label)
        duration, weight = column(roles.duration), F.lit(weight).cast("long")
        # A 64-bit sum of microseconds can overflow, and a floating-point sum depends on row order.
        is_integral = isinstance(flows.schema[roles.duration].dataType, IntegralType)
        measures = {
            "fwd": column(roles.fwd_packets),
            "bwd": column(roles.bwd_packets),
            "duration": duration.cast("decimal(38,0)" if is_integral else "double"),
        }
        tally_df = flows.select(
            *extra_columns,
            column(roles.label).alias("label"),
            column(roles.port).alias("port"),
            F.when(is_attack, column(roles.source)).alias("attacker"),
            is_attack.alias("is_attack"),
            weight.alias("flows"),
            (weight * is_attack.cast("int")).alias("attacks"),
            *(
                (weight * value).alias(f"{name}_sum")
                for name, value in measures.items()
            ),
            *(
                (weight * value.isNotNull().cast("int")).alias(f"{name}_count")
                for name, value in measures.items()
            ),
            *(duration.alias(name) for name in _MIN_MAX_AGGREGATES),
        )
        return cls(tally_df, roles)

    def without_extremes(self) -> "FlowTally":
        """Set the min and max columns to null, since they cannot be retracted."""
        null_columns = {
            name: F.lit(None).cast(self.rows.schema[name].dataType)
            for name in _MIN_MAX_AGGREGATES
        }
        return replace(self, rows=self.rows.withColumns(null_columns))

    def by_key(self) -> "FlowTally":
        """Explode each row into one row per applicable grouping ``key``, keeping only that key's value and metrics."""
        if "key" in self.rows.columns:
            return self
        keys = F.when(F.col("is_attack"), F.lit(list(_METRICS_BY_KEY))).otherwise(
            F.lit(["label", "port"])
        )
        keys_by_column = {
            name: [
                key
                for key, metrics in _METRICS_BY_KEY.items()
                if name in (key, *metrics)
            ]
            for name in (*_METRICS_BY_KEY, *_SUM_COLUMNS, *_MIN_MAX_AGGREGATES)
        }
        masked = {
            name: F.when(F.col("key").isin(col_keys), F.col(name))
            for name, col_keys in keys_by_column.items()
        }
        return replace(
            self,
            rows=self.rows.withColumn("key", F.explode(keys))
            .withColumns(masked)
            .drop("is_attack"),
        )

    def combined(self, *extra_columns: str) -> "FlowTally":
        """Aggregate to one row for each label, each port and each attacker, also grouping by ``extra_columns``."""
        aggregated = (
            self.by_key()
            .rows.groupBy(*extra_columns, "key", *_METRICS_BY_KEY)
            .agg(
                *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
                *(
                    agg_fn(name).alias(name)
                    for name, agg_fn in _MIN_MAX_AGGREGATES.items()
                ),
            )
        )
        return replace(
            self,
            rows=aggregated.where(any_of(F.col(name) != 0 for name in _SUM_COLUMNS)),
        )

    def top_source_ips(self, top_n: int = TOP_ROWS) -> DataFrame:
        """Return the source IPs with the most attack flows."""
        counts = self._grouped("attacker", self.roles.source).agg(
            F.sum("attacks").alias("attack_count")
        )
        return counts.orderBy(report_order(TOP_SOURCE_IPS, self.roles)).limit(top_n)

    def traffic_by_label(self) -> DataFrame:
        """Return flow and packet totals per label."""
        packet_totals = (
            F.when(F.sum(f"{direction}_count") > 0, F.sum(f"{direction}_sum")).alias(
                f"total_{direction}_packets"
            )
            for direction in ("fwd", "bwd")
        )
        totals = self._grouped("label", self.roles.label).agg(
            F.sum("flows").alias("total_flows"), *packet_totals
        )
        return totals.orderBy(report_order(TRAFFIC_BY_LABEL, self.roles))

    def attack_rate_by_port(
        self, top_n: int = TOP_ROWS, decimals: int = RATE_DECIMALS
    ) -> DataFrame:
        """Return the ports with the highest attack rate. No minimum flow count is applied."""
        total_flows = F.sum("flows")
        attack_flows = F.sum("attacks")
        rates = self._grouped("port", self.roles.port).agg(
            total_flows.alias("total_flows"),
            attack_flows.alias("attack_flows"),
            F.round(attack_flows / total_flows, decimals).alias("attack_rate"),
        )
        return rates.orderBy(report_order(ATTACK_RATE_BY_PORT, self.roles)).limit(top_n)

    def flow_duration_stats(self, decimals: int = DURATION_DECIMALS) -> DataFrame:
        """Return mean, min and max duration per label. For integer durations, the mean is exact in any row order."""
        total = F.sum("duration_sum")
        count = F.nullif(F.sum("duration_count"), F.lit(0))
        is_integral = isinstance(self.rows.schema["duration_sum"].dataType, DecimalType)
        mean = (
            rounded_ratio(total, count, decimals)
            if is_integral
            else F.round(total / count, decimals)
        )
        return self._grouped("label", self.roles.label).agg(
            mean.alias("mean_duration"),
            F.min("shortest").alias("min_duration"),
            F.max("longest").alias("max_duration"),
        )

    def _grouped(self, key: str, alias: str) -> GroupedData:
        if "key" in self.rows.columns:
            df = self.rows.where(F.col("key") == key)
        else:
            df = self.rows.where("is_attack") if key == "attacker" else self.rows
        return df.groupBy(F.col(key).alias(alias))

    def report(self, name: str, top_n: int = TOP_ROWS) -> DataFrame:
        """Build the named report, which must be one of :data:`REPORT_NAMES`."""
        builders = {
            TOP_SOURCE_IPS: partial(self.top_source_ips, top_n),
            TRAFFIC_BY_LABEL: self.traffic_by_label,
            ATTACK_RATE_BY_PORT: partial(self.attack_rate_by_port, top_n),
            FLOW_DURATION_STATS: self.flow_duration_stats,
        }
        return builders[name]()


def report_order(name: str, roles: ColumnRoles = TABLE_ROLES) -> list[Column]:
    """Return a report's sort order. It has no ties, so top-N results are deterministic under any partitioning."""
    if name == TOP_SOURCE_IPS:
        return [F.desc("attack_count"), F.asc_nulls_last(quote(roles.source))]
    if name == ATTACK_RATE_BY_PORT:
        return [
            F.desc("attack_rate"),
            F.desc("total_flows"),
            F.asc_nulls_last(quote(roles.port)),
        ]
    return [F.asc_nulls_first(quote(roles.label))]


def union_reports(
    reports: dict[str, DataFrame], roles: ColumnRoles = TABLE_ROLES
) -> DataFrame:
    """Union all four reports into one table: ``report_name``, the three key columns, then the metrics."""
    tagged = (
        report.withColumn("report_name", F.lit(name))
        for name, report in reports.items()
    )
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged
    )
    keys = ["report_name", roles.source, roles.label, roles.port]
    return unioned.select(
        quote_all(keys + [name for name in unioned.columns if name not in keys])
    )
