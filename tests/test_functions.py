from datetime import date, datetime, timedelta
from ipaddress import IPv4Address, IPv4Network

import pytest
from pyspark.sql import functions as F

from flowsieve.functions.addresses import network_address, ipv4_number, format_ipv4
from flowsieve.functions.numbers import (
    finite,
    integer_divide,
    aggregate_without_overflow,
)
from flowsieve.functions.parsing import parse_as
from flowsieve.functions.times import HOUR, from_micros, micros, on_dates, period_start
from tests.support import INF, NAN, assert_same_rows, make_df


def evaluate(spark, type_name, values, column_fn):
    df = make_df(spark, f"x {type_name}", [(value,) for value in values])
    return df.select(column_fn(F.col("x"))).toArrow()[0].to_pylist()


def test_ipv4_number_accepts_only_canonical_dotted_quads(spark):
    valid = ["0.0.0.0", "10.4.0.255", "255.255.255.255"]
    invalid = [
        None,
        "",
        "1.2.3",
        "1.2.3.4.5",
        "1.2.3.256",
        "01.2.3.4",
        " 1.2.3.4",
        "1.2.3.4\n",
        "١.2.3.4",
        "::1",
    ]
    expected = [int(IPv4Address(text)) for text in valid] + [None] * len(invalid)
    assert evaluate(spark, "STRING", valid + invalid, ipv4_number) == expected


def test_network_address_for_every_prefix_length(spark):
    address = IPv4Address("203.0.113.77")
    actual = evaluate(
        spark,
        "INT",
        range(33),
        lambda length: format_ipv4(network_address(F.lit(int(address)), length)),
    )
    assert actual == [
        str(IPv4Network((address, length), strict=False).network_address)
        for length in range(33)
    ]


@pytest.mark.parametrize(
    ("type_name", "readable", "unreadable"),
    [
        (
            "int",
            {"-2147483648": -(2**31), "+7": 7, "007": 7},
            ["2147483648", "1.0", "1e3", " 1", "-", "1-", "+-1"],
        ),
        ("float", {"1.": 1.0, "-5E+1": -50.0}, [".", "e", "1e", "1.2.3", "--1", "n/a"]),
        (
            "double",
            {"1e-2": 0.01, ".5": 0.5, "-inf": -INF, "Infinity": INF, "nan": NAN},
            ["1d", "0x1p3", "INF", "1 "],
        ),
        (
            "timestamp_ntz",
            {"2025-03-09 02:30:00.000001": datetime(2025, 3, 9, 2, 30, 0, 1)},
            [
                "2025",
                "2025-03-09 02:30:00",
                "2025-02-30 00:00:00.000000",
                "2025-03-09 24:00:00.000000",
            ],
        ),
    ],
)
def test_parse_as_accepts_only_valid_literals(spark, type_name, readable, unreadable):
    expected = readable | dict.fromkeys(unreadable)
    df = make_df(spark, "text STRING", [(text,) for text in expected])
    assert_same_rows(
        df.withColumn("value", parse_as(F.col("text"), type_name)), expected.items()
    )


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(2025, 11, 2, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59, 9),
    ]
    epoch_micros = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    assert evaluate(spark, "TIMESTAMP_NTZ", timestamps, micros) == epoch_micros
    hours = evaluate(
        spark,
        "TIMESTAMP_NTZ",
        timestamps,
        lambda ts: from_micros(period_start(ts, HOUR)),
    )
    assert hours == [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]


@pytest.mark.parametrize("dates", [[], [None], ["2025-03-05"], ["2025-03-05", None]])
def test_date_filter_supports_null_dates(spark, dates):
    df = make_df(spark, "day DATE", [(date(2025, 3, 5),), (date(2025, 3, 6),), (None,)])
    filtered_df = df.where(on_dates(df.day, dates)).select(df.day.cast("string"))
    assert_same_rows(filtered_df, [(day,) for day in dates])


def test_finite_replaces_nan_and_infinity_with_null(spark):
    assert evaluate(spark, "DOUBLE", [-1.7e308, INF, -INF, NAN, None], finite) == [
        -1.7e308,
        None,
        None,
        None,
        None,
    ]


def test_integer_divide_is_exact_beyond_double_precision(spark):
    assert evaluate(
        spark, "BIGINT", [2**62 + 3], lambda value: integer_divide(value, 2)
    ) == [2**61 + 1]


def test_mean_and_stddev_of_large_values_do_not_overflow(spark):
    df = make_df(spark, "x DOUBLE", [(1.5e308,), (1.7e308,)])
    assert_same_rows(
        df.agg(
            aggregate_without_overflow(F.avg, "x"),
            aggregate_without_overflow(F.stddev_pop, "x"),
        ),
        [(1.6e308, 1e307)],
    )
