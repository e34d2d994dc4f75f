"""Flow record schemas and the column roles used by the reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The two valid flow labels. Any other spelling is neither attack nor benign.
ATTACK_LABEL = "ddos"
BENIGN_LABEL = "Benign"

# Column metadata key under which schema inference stores the inferred type name.
INFERRED_TYPE = "inferred_type"

# Flow export columns in file order: (table column name, CSV header, data type).
EXPORT_LAYOUT = (
    ("row_idx", "Unnamed: 0", LongType()),
    ("flow_id", "Flow ID", StringType()),
    ("src_ip", "Src IP", StringType()),
    ("src_port", "Src Port", IntegerType()),
    ("dst_ip", "Dst IP", StringType()),
    ("dst_port", "Dst Port", IntegerType()),
    ("protocol", "Protocol", IntegerType()),
    ("started_at", "Start Time", TimestampNTZType()),
    ("flow_duration", "Flow Duration", LongType()),
    ("fwd_pkts", "Tot Fwd Pkts", IntegerType()),
    ("bwd_pkts", "Tot Bwd Pkts", IntegerType()),
    ("fwd_bytes", "Fwd Bytes", LongType()),
    ("bwd_bytes", "Bwd Bytes", LongType()),
    ("syn_count", "SYN Count", IntegerType()),
    ("ack_count", "ACK Count", IntegerType()),
    ("byte_rate", "Bytes/s", DoubleType()),
    ("pkt_rate", "Pkts/s", DoubleType()),
    ("iat_mean", "IAT Mean", DoubleType()),
    ("iat_std", "IAT Std.Dev", DoubleType()),
    ("pkt_len_mean", "Pkt Len Mean", FloatType()),
    ("bulk_rate", "Bulk Rate", DoubleType()),
    ("label", "Label", StringType()),
)

FLOW_SCHEMA = StructType([StructField(name, dtype) for name, _, dtype in EXPORT_LAYOUT])
EXPORT_SCHEMA = StructType(
    [StructField(header, dtype) for _, header, dtype in EXPORT_LAYOUT]
)

# Identifier columns dropped in bronze, as table column names and as CSV headers.
ID_COLUMNS = ("row_idx", "flow_id")
ID_HEADERS = ("Unnamed: 0", "Flow ID")

FLOW_COLUMNS = tuple(name for name in FLOW_SCHEMA.names if name not in ID_COLUMNS)
MEASURES = FLOW_COLUMNS[
    FLOW_COLUMNS.index("flow_duration") : FLOW_COLUMNS.index("label")
]
BRONZE_SCHEMA = StructType([FLOW_SCHEMA[name] for name in FLOW_COLUMNS])
BRONZE_FILE_SCHEMA = StructType(
    [field for field in EXPORT_SCHEMA if field.name not in ID_HEADERS]
)

MESSAGE_FIELDS = (
    StructField("message_id", LongType()),
    StructField("sent_at", TimestampNTZType()),
)
FEED_SCHEMA = StructType([*MESSAGE_FIELDS, FLOW_SCHEMA["flow_id"], *BRONZE_SCHEMA])


@dataclass(frozen=True)
class ColumnRoles:
    """Mapping of logical roles to column names in a flow meter's export, plus its attack and benign label values."""

    label: str = "label"
    source: str = "src_ip"
    port: str = "dst_port"
    fwd_packets: str = "fwd_pkts"
    bwd_packets: str = "bwd_pkts"
    duration: str = "flow_duration"
    attack_label: str = ATTACK_LABEL
    benign_label: str = BENIGN_LABEL

    @property
    def columns(self) -> tuple[str, ...]:
        return (
            self.label,
            self.source,
            self.port,
            self.fwd_packets,
            self.bwd_packets,
            self.duration,
        )

    def require(self, flows: DataFrame) -> None:
        """Raise ``ValueError`` if ``flows`` is missing a required column or a measure is not numeric."""
        missing = sorted(set(self.columns) - set(flows.columns))
        if missing:
            raise ValueError(f"the flows lack required columns: {', '.join(missing)}")
        measures = (self.fwd_packets, self.bwd_packets, self.duration)
        non_numeric = [
            name
            for name in measures
            if not isinstance(flows.schema[name].dataType, NumericType)
        ]
        if non_numeric:
            raise ValueError(f"these columns must be numeric: {', '.join(non_numeric)}")


TABLE_ROLES = ColumnRoles()
HEADER_ROLES = ColumnRoles(
    "Label", "Src IP", "Dst Port", "Tot Fwd Pkts", "Tot Bwd Pkts", "Flow Duration"
)


def with_table_names(df: DataFrame) -> DataFrame:
    """Rename CSV headers to table column names, e.g. ``Src IP`` to ``src_ip``. Other columns are unchanged."""
    header_to_name = {header: name for name, header, _ in EXPORT_LAYOUT}
    return df.toDF(*(header_to_name.get(column, column) for column in df.columns))
