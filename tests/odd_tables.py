"""Small synthetic test tables with frequent edge-case values, ties, duplicates and hot keys."""

import json
import math
from datetime import datetime, timedelta
from random import Random

import pyarrow as pa

from flowsieve.operators.sql import PROBE_FLOATS
from flowsieve.schema import EXPORT_LAYOUT
from tests.support import (
    CSV_HEADER,
    INF,
    NAN,
    make_arrow_table,
    make_csv_line,
    make_flow_records,
    make_message_records,
)

HOT_SOURCE, HOT_TARGET = "10.1.1.1", "10.9.0.1"

_EDGE_CASE_ADDRESSES = [
    None,
    "",
    " 10.1.1.1",
    "010.1.1.1",
    "10.1.1.256",
    "fd00::1",
    "FD00::1",
    "é",
    "10.1.1.1, 10.2.2.2",
]
_EDGE_CASE_LABELS = [None, "", "DDoS", "ddos ", "benign", "атака"]
_MISSING_VALUES = [None, NAN, INF, -INF]

# Covers midnight boundaries, a DST gap, the model scoring dates, and the minutes before the Unix epoch.
_BURST_START_TIMES = [
    datetime(2025, 3, 7, 23, 50),
    datetime(2025, 3, 9, 1, 55),
    datetime(2025, 3, 10, 8),
    datetime(2025, 3, 14, 23, 55),
    datetime(1969, 12, 31, 23, 50),
]

_LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_no BIGINT, line_text STRING"


def generate_edge_case_tables(seed: int = 1) -> dict[str, pa.Table]:
    rng = Random(seed)
    return {
        "flows": make_flow_records(
            _with_flow_ids(rng, _flows(rng, 500) + _generate_scan_flows(), 450)
        ),
        "flow_feed": _feed(rng),
        "csv_lines": _generate_csv_lines(rng),
        "json_lines": _generate_json_lines(rng),
        "probe_flows": _generate_probe_flows(rng),
        "address_blocks": _generate_address_blocks(),
    }


def _generate_flow(rng: Random) -> dict:
    def pick(typical: list, edge_cases: list) -> object:
        return rng.choice(edge_cases if rng.random() < 0.15 else typical)

    src_ip = f"10.{rng.randrange(1, 4)}.{rng.randrange(3)}.{rng.randrange(5)}"
    started_at = rng.choice(_BURST_START_TIMES) + timedelta(
        seconds=30 * rng.randrange(40), microseconds=pick([0], [1])
    )
    return {
        "src_ip": pick(
            [HOT_SOURCE, src_ip, src_ip],
            [*_EDGE_CASE_ADDRESSES, HOT_TARGET, f"172.16.0.{rng.randrange(99)}"],
        ),
        "src_port": pick([40000, 53, 123], [None, -1]),
        "dst_ip": pick(
            [HOT_TARGET, f"10.9.0.{rng.randrange(8)}"], [None, "", HOT_SOURCE]
        ),
        "dst_port": pick([80, 443, rng.randrange(40)], [None, -1, 65535, 65536]),
        "protocol": pick([6, 6, 17], [None, 1]),
        "started_at": pick([started_at], [None, started_at]),
        "flow_duration": pick(
            [1, 30_000_000, 60_000_000, 200_000_001],
            [None, 0, -5, 86_400_000_000, 86_400_000_001],
        ),
        "fwd_pkts": pick([1, 2, 40], [None, 0, -1, 2**31 - 1]),
        "bwd_pkts": pick([0, 1, 9], [None, -1, 2**31 - 1]),
        "fwd_bytes": pick([60, 900, rng.randrange(10**6)], [None, -7, 2**40]),
        "bwd_bytes": pick([0, 1500], [None, -7]),
        "syn_count": pick([0, 1, 1], [None, -1]),
        "ack_count": pick([0, 0, 3], [None]),
        "byte_rate": pick([rng.randrange(800) / 8], _MISSING_VALUES),
        "pkt_rate": pick([0.0, -0.0, 2.5], _MISSING_VALUES),
        "iat_mean": pick([1.0, 4096.0], _MISSING_VALUES),
        "iat_std": pick([3.0], _MISSING_VALUES),
        "pkt_len_mean": pick([64.0, 1400.5], _MISSING_VALUES),
        "bulk_rate": rng.choice(_MISSING_VALUES),
        "label": pick(["ddos", "ddos", "Benign"], _EDGE_CASE_LABELS),
    }


def _flows(rng: Random, count: int) -> list[dict]:
    """Generate flows plus exact duplicates, variants with other labels or missing values, and one heavily repeated flow."""
    flows = [_generate_flow(rng) for _ in range(count)]
    for flow in rng.sample(flows, count // 10):
        flows += [
            flow,
            flow | {"label": "Benign"},
            flow | {"iat_std": rng.choice(_MISSING_VALUES), "bulk_rate": None},
        ]
    flows += [flows[0]] * (count // 10)
    rng.shuffle(flows)
    return flows


def _generate_scan_flows() -> list[dict]:
    """Generate scans from two sources, covering nine and ten endpoints, with each endpoint probed twice."""
    return 2 * [
        {
            "src_ip": f"10.5.0.{num_endpoints}",
            "dst_ip": f"10.9.0.{i % 3}",
            "dst_port": i // 2,
            "ack_count": 0,
        }
        for num_endpoints in (9, 10)
        for i in range(num_endpoints)
    ]


def _with_flow_ids(rng: Random, flows: list[dict], num_ids: int) -> list[dict]:
    return [
        flow
        | {"flow_id": "hot" if rng.random() < 0.1 else f"f{rng.randrange(num_ids)}"}
        for flow in flows
    ]


def _feed(rng: Random) -> pa.Table:
    start_time = datetime(2025, 3, 17, 23)
    messages = [
        flow
        | {
            "message_id": message_id,
            "sent_at": start_time + timedelta(minutes=rng.randrange(100)),
        }
        for message_id, flow in enumerate(_with_flow_ids(rng, _flows(rng, 250), 600))
    ]
    return make_message_records(messages + rng.choices(messages, k=40))


def _generate_csv_lines(rng: Random) -> pa.Table:
    def to_csv_field(value: object) -> object:
        if isinstance(value, float) and not math.isfinite(value):
            return rng.choice([str(value), json.dumps(value)])
        return f'"{value}"' if isinstance(value, str) and "," in value else value

    lines = [
        make_csv_line(**{name: to_csv_field(value) for name, value in flow.items()})
        for flow in _flows(rng, 100)
    ]
    # Deliberately malformed lines.
    lines += [
        "",
        "  ",
        CSV_HEADER,
        "7,f7,10.1.1.1",
        make_csv_line() + ",surplus",
        make_csv_line(label='"say ""ddos"""'),
        make_csv_line(src_ip='"never closed'),
        make_csv_line(dst_port="1.5", fwd_pkts="99999999999"),
        make_csv_line(row_idx="#ERR"),
        make_csv_line(bwd_pkts=" 1"),
        make_csv_line(byte_rate="1d", pkt_rate="2.5E2"),
        make_csv_line(started_at="2025-02-30 00:00:00.000000"),
        make_csv_line(started_at="2025-03-05"),
    ]
    return _assign_lines_to_files(rng, lines, [CSV_HEADER])


def _generate_json_lines(rng: Random) -> pa.Table:
    def to_json_value(value: object) -> object:
        if isinstance(value, float) and not math.isfinite(value):
            return json.dumps(value)
        return (
            value.isoformat(timespec="microseconds")
            if isinstance(value, datetime)
            else value
        )

    lines = [
        json.dumps(
            {
                header: to_json_value(flow[name])
                for name, header, _ in EXPORT_LAYOUT
                if flow.get(name) is not None
            }
        )
        for flow in _flows(rng, 100)
    ]
    # Deliberately malformed lines.
    lines += [
        "",
        lines[0][:40],
        lines[1] + lines[2],
        f"[{lines[3]}]",
        "{}",
        "null",
        "{'Label': 'ddos'}",
        '{"Label": null, "label": "ddos", "Note": {"nested": "}"}, "Empty": null}',
        '{"Label": 7, "Dst Port": "80", "Tot Fwd Pkts": 1.5, "Bytes/s": "fast", "Start Time": "noon"}',
        '{"Src Port": 99999999999, "Fwd Bytes": 99999999999999999999}',
    ]
    return _assign_lines_to_files(rng, lines, [])


def _assign_lines_to_files(
    rng: Random, lines: list[str], header: list[str]
) -> pa.Table:
    rng.shuffle(lines)
    files = {"a.txt": lines[:5], "day 2/é=%20+.txt": lines[5:50], "_hidden": lines[50:]}
    numbered_lines = (
        (name, line_no, text)
        for name in files
        for line_no, text in enumerate(header + files[name], 1)
    )
    return make_arrow_table(
        (
            {
                "line_id": line_id,
                "file_name": name,
                "line_no": line_no,
                "line_text": text,
            }
            for line_id, (name, line_no, text) in enumerate(numbered_lines)
        ),
        _LINES_SCHEMA,
    )


def _generate_probe_flows(rng: Random) -> pa.Table:
    def make_record(record_no: int, flow: dict) -> dict:
        latent_factors = [rng.randrange(64) / 8 for _ in range(30)]
        features = {
            name: (
                rng.choice(_MISSING_VALUES)
                if rng.random() < 0.1
                else latent_factors[i % 30] * (i - 45)
            )
            for i, name in enumerate(PROBE_FLOATS)
        }
        return features | {
            "record_no": record_no,
            "client_addr": flow["src_ip"],
            "server_port": flow["dst_port"],
            "span_us": flow["flow_duration"],
            "pkts_out": flow["fwd_pkts"],
            "pkts_back": flow["bwd_pkts"],
            "verdict": rng.choice(["attack", "normal", "ddos", None]),
            "bwd_idle_rate": rng.choice(_MISSING_VALUES),
        }

    records = [make_record(record_no, _generate_flow(rng)) for record_no in range(60)]
    duplicates = [
        records[0],
        *(record | {"record_no": 100 + i} for i, record in enumerate(records[:5])),
    ]
    base_ddl = "record_no BIGINT, client_addr STRING, server_port INT, span_us BIGINT, pkts_out INT, pkts_back INT"
    features_ddl = ", ".join(f"{name} DOUBLE" for name in PROBE_FLOATS)
    return make_arrow_table(
        records + duplicates, f"{base_ddl}, verdict STRING, {features_ddl}"
    )


def _generate_address_blocks() -> pa.Table:
    blocks = [
        ("10.0.0.0/8", "outer"),
        ("10.1.0.0/16", "former owner"),
        ("10.1.0.0/16", "inner"),
        ("10.1.1.1/32", "one host"),
        ("10.2.1.0/24", None),
        ("10.3.0.0/33", "too long"),
        ("10.3.0.0", "no length"),
        ("fd00::/8", "not IPv4"),
    ]
    records = (
        {"block_id": i, "cidr_block": cidr, "network_name": name}
        for i, (cidr, name) in enumerate(blocks)
    )
    return make_arrow_table(
        records, "block_id BIGINT, cidr_block STRING, network_name STRING"
    )
