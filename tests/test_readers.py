"""CSV and JSON input. The damaged lines here are made up for the tests."""

import gzip
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsieve.schema import EXPORT_SCHEMA
from flowsieve.sources import queries
from flowsieve.sources.archive import deliver_feed, restore_files, restored_file_name
from flowsieve.sources.csv_files import CsvDialect, read_csv, read_text_fields
from flowsieve.sources.csv_types import (
    infer_column_types,
    infer_csv_schema,
    cast_fields,
)
from flowsieve.sources.json_files import infer_json_schema, infer_key_types, read_json
from flowsieve.sources.tables import read_feed, read_table
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    seconds_after_noon,
    make_messages_df,
    make_df,
    write_lines,
)


def test_an_unreadable_field_damages_only_itself(spark, tmp_path):
    header = "n,rate,name"
    lines = [
        header,
        "1,inf,a",
        "",
        header,
        'x,-Infinity,"b, ""c"""',
        "3,nan",
        '4,,"",surplus',
        '5,1e2,"d,',
    ]
    schema = StructType.fromDDL("n INT, rate DOUBLE, name STRING")
    expected = [
        (1, INF, "a"),
        (None, -INF, 'b, "c"'),
        (3, NAN, None),
        (4, None, None),
        (5, 100.0, "d,"),
    ]
    assert_same_rows(
        read_csv(spark, write_lines(tmp_path / "a.csv", *lines), schema), expected
    )


def test_delimiter_encoding_and_null_text_can_be_set(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("n;größe\r\n1;groß\r\n-;-\r\n".encode("latin-1"))
    dialect = CsvDialect(delimiter=";", encoding="ISO-8859-1", null_value="-")
    schema = infer_csv_schema(spark, str(tmp_path), 1, dialect)
    assert schema.simpleString() == "struct<n:bigint,größe:string>"
    assert_same_rows(
        read_csv(spark, str(tmp_path), schema, dialect), [(1, "groß"), (None, None)]
    )


def test_inference_picks_the_narrowest_type_that_fits(spark, tmp_path):
    columns = {
        "int": ["1", "-2147483648"],
        "bigint": ["1", "2147483648"],
        "double": ["1", "-inf"],
        "timestamp": ["2025-03-09 02:30:00.000000", ""],
        "string": ["1", "n/a"],
        "empty": ["", ""],
    }
    lines = [
        ",".join(columns),
        *(",".join(row) for row in zip(*columns.values(), strict=True)),
    ]
    types = infer_column_types(
        spark, write_lines(tmp_path / "a.csv", *lines), sampling_ratio=1
    )
    assert_same_rows(
        types,
        [
            (name, n, name.replace("empty", "string"))
            for n, name in enumerate(columns, 1)
        ],
    )


def test_the_sample_is_drawn_from_every_file(spark, tmp_path):
    folder = write_lines(tmp_path / "a.csv", "n", *["1"] * 2000)
    write_lines(tmp_path / "later" / "z.csv", "n", *["1.5"] * 200)
    assert_same_rows(
        infer_column_types(spark, folder, sampling_ratio=0.1), [("n", 1, "double")]
    )


def test_tolerance_forgives_stray_text_but_not_a_rare_fraction(spark, tmp_path):
    folder = write_lines(tmp_path / "a.csv", "packets,rate", *["1,1"] * 500, "n/a,1.5")
    assert (
        infer_csv_schema(spark, folder, 1, tolerance=0.01).simpleString()
        == "struct<packets:bigint,rate:double>"
    )


def test_booleans_dates_and_times_in_usual_or_given_formats_are_inferred(
    spark, tmp_path
):
    lines = [
        "flag,day,time,local,mixed",
        "true,2025-03-09,2025-03-09 02:30:00,09/03/2025 02:30,true",
        "False,,2025-03-09T02:30:00.000001,31/12/2025 23:59,1",
    ]
    folder = write_lines(tmp_path / "a.csv", *lines)
    dialect = CsvDialect(time_format="dd/MM/yyyy HH:mm")
    rows = cast_fields(
        read_text_fields(spark, folder),
        infer_csv_schema(spark, folder, dialect=dialect),
        dialect,
    )
    early = datetime(2025, 3, 9, 2, 30)
    late = (
        False,
        None,
        early.replace(microsecond=1),
        datetime(2025, 12, 31, 23, 59),
        "1",
    )
    assert_same_rows(rows, [(True, early.date(), early, early, "true"), late])


def test_dates_and_usual_times_do_not_reach_parsers_that_must_fail(
    spark, tmp_path, monkeypatch
):
    def cast_unless_to_number(text, type_name):
        is_number = type_name in ("int", "bigint", "double")
        return (
            F.raise_error(text).cast(type_name) if is_number else text.cast(type_name)
        )

    monkeypatch.setattr(type(F.lit(0)), "try_cast", cast_unless_to_number)
    monkeypatch.setattr(F, "try_to_timestamp", lambda text, _: F.raise_error(text))
    folder = write_lines(
        tmp_path / "a.csv", "day,time", "2025-03-09,2025-03-09 02:30:00", ","
    )
    schema = infer_csv_schema(
        spark, folder, dialect=CsvDialect(time_format="dd/MM/yyyy HH:mm")
    )
    assert schema.simpleString() == "struct<day:date,time:timestamp_ntz>"


@pytest.mark.parametrize(
    ("time_format", "time"),
    [
        ("dd.MM.yyyy[ HH:mm]", "09.03.2025"),
        ("yyyy-dd-MM HH:mm", "2025-09-03 00:00"),
        ("'['d/M/yyyy']'", "[9/3/2025]"),
    ],
)
def test_odd_time_formats_and_values_that_resemble_dates_keep_their_types(
    spark, tmp_path, time_format, time
):
    folder = write_lines(
        tmp_path / "a.csv",
        "time,whole,no_day",
        *[f"{time},1234567890,2025-13-45"] * 2,
        ",,",
    )
    dialect = CsvDialect(time_format=time_format)
    rows = cast_fields(
        read_text_fields(spark, folder),
        infer_csv_schema(spark, folder, dialect=dialect),
        dialect,
    )
    assert_same_rows(
        rows,
        [*[(datetime(2025, 3, 9), 1234567890, "2025-13-45")] * 2, (None, None, None)],
    )


def test_columns_of_different_files_are_matched_by_their_exact_names(spark, tmp_path):
    write_lines(tmp_path / "day 1.csv", "", ",n,name", "0,1, a", ",n,name", "1,2")
    write_lines(tmp_path / "later" / "b.csv", "name,rate,n", "n,inf,3")
    fields = read_text_fields(spark, str(tmp_path), CsvDialect(match_by_header=True))
    assert fields.columns == ["n", "name", "rate"]
    assert_same_rows(fields, [("1", " a", None), ("2", None, None), ("3", "n", "inf")])


@pytest.mark.parametrize(
    "limits", [{}, {"_MAX_OPENED_FILES": 1}, {"_OPENING_BYTES": 8}]
)
def test_files_are_scanned_for_headers_only_beyond_the_limits(
    spark, tmp_path, monkeypatch, written_plans, limits
):
    files = {
        "marked é+%20 [1]#.csv": b"\xef\xbb\xbfn,name\r\n1,a\r\n1,a\r\nn,name\r\n,\r\n",
        "padded.csv": b"\r \t\rname,n\rb,2",
        "packed.csv.gz": gzip.compress(b"n\n3\n"),
        "damaged.csv": b"n,\xff\n4,c\nn,\xff\n",
        "header.csv": b"n,unused",
        "blank.csv": b" \n",
        "empty.csv": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    for name, limit in limits.items():
        monkeypatch.setattr(f"flowsieve.sources.csv_files.{name}", limit)
    fields = read_text_fields(spark, str(tmp_path), CsvDialect(match_by_header=True))
    assert any("FileScan text" in plan for plan in written_plans) == bool(limits)
    assert fields.columns == ["n", "name", "unused", "\ufffd"]
    plain = [("1", "a"), ("1", "a"), (None, None), ("2", "b"), ("3", None)]
    assert_same_rows(
        fields, [*((*row, None, None) for row in plain), ("4", None, None, "c")]
    )


def test_unnamed_and_repeated_headers_get_names_of_their_own(spark, tmp_path):
    folder = write_lines(tmp_path / "a.csv", ",Length,Length", "0,1,2", ",3,4")
    schema = infer_csv_schema(spark, folder, 1)
    assert schema.names == ["Unnamed: 0", "Length", "Length.1"]
    assert_same_rows(read_csv(spark, folder, schema), [(0, 1, 2), (None, 3, 4)])


def test_inference_refuses_nonsense(spark, tmp_path):
    with pytest.raises(ValueError, match="sampling_ratio"):
        infer_column_types(spark, str(tmp_path), sampling_ratio=0)
    with pytest.raises(ValueError, match="no CSV header"):
        infer_csv_schema(spark, write_lines(tmp_path / "a.csv", ""))


def test_inference_finds_the_header_of_restored_exports(spark, odd_dir):
    types = sorted(
        queries.csv_schema_inference(spark, odd_dir).collect(),
        key=lambda row: row.column_no,
    )
    assert [row.column_name for row in types] == EXPORT_SCHEMA.names
    by_name = {row.column_name: row.data_type for row in types}
    assert (by_name["Protocol"], by_name["IAT Mean"], by_name["Label"]) == (
        "int",
        "double",
        "string",
    )


def test_only_lines_that_are_one_json_object_give_rows(spark, tmp_path):
    good = [
        '{"rate": "-Infinity", "at": "2025-03-09T02:30:00.000001"}',
        ' {"name": "a", "rate": "fast"} ',
        "{}",
    ]
    bad = [
        "",
        '{"name": "a"',
        '{"name": "a"} x',
        '{"name": "a"}{"name": "b"}',
        '[{"name": "a"}]',
        '{"rate": NaN}',
        "7",
    ]
    schema = StructType.fromDDL("name STRING, rate DOUBLE, at TIMESTAMP_NTZ")
    expected = [
        (None, -INF, datetime(2025, 3, 9, 2, 30, 0, 1)),
        ("a", None, None),
        (None, None, None),
    ]
    assert_same_rows(
        read_json(spark, write_lines(tmp_path / "a.json", *good, *bad), schema),
        expected,
    )


def test_quoted_infinity_keeps_a_json_column_numeric(spark, tmp_path):
    folder = write_lines(
        tmp_path / "a.json",
        '{"whole": 1, "rate": 2, "fraction": 1.0, "huge": 9223372036854775808, "digits": "1", "never": null}',
        '{"whole": -1, "rate": "Infinity", "Rate": true}',
    )
    expected = [
        ("whole", "bigint", 2, 0),
        ("rate", "double", 2, 1),
        ("fraction", "double", 1, 0),
        ("huge", "double", 1, 0),
        ("digits", "string", 1, 0),
        ("Rate", "string", 1, 0),
    ]
    assert_same_rows(infer_key_types(spark, folder), expected)


def test_json_without_values_has_no_schema(spark, tmp_path):
    with pytest.raises(ValueError, match="no JSON values"):
        infer_json_schema(spark, write_lines(tmp_path / "a.json", "{}"))


def test_archived_lines_come_back_under_their_file_names(spark, odd_dir):
    lines = read_table(spark, odd_dir, "csv_lines")
    restored = spark.read.text(restore_files(lines), recursiveFileLookup=True)
    assert_same_rows(
        restored.select(restored_file_name(), "value"),
        lines.select("file_name", "line_text"),
    )


def test_the_feed_is_delivered_whole_and_in_the_order_it_was_sent(spark, odd_dir):
    feed = read_feed(spark, odd_dir)
    delivery = deliver_feed(feed, waves=3)
    first, second, third = (
        spark.read.parquet(path).toArrow()["sent_at"].to_pylist() for path in delivery
    )
    assert max(first) < min(second) and max(second) < min(third)
    assert_same_rows(
        spark.read.parquet(delivery.folder, recursiveFileLookup=True), feed
    )


def test_keys_that_differ_only_in_case_and_mixed_values_can_be_read(spark, tmp_path):
    folder = write_lines(
        tmp_path / "a.json", '{"rate": 1, "Rate": 2}', '{"Rate": "high"}'
    )
    assert_same_rows(
        read_json(spark, folder, infer_json_schema(spark, folder)),
        [("2", 1), ("high", None)],
    )


def test_a_file_with_a_long_name_is_restored(spark):
    lines = [("é" * 125, 1, "long"), ("", 1, "unnamed")]
    folder = restore_files(
        make_df(spark, "file_name STRING, line_no BIGINT, line_text STRING", lines)
    )
    restored = spark.read.text(folder, recursiveFileLookup=True).select(
        restored_file_name(), "value"
    )
    assert_same_rows(restored, [(name, text) for name, _, text in lines])


def test_messages_sent_at_one_moment_still_arrive_in_waves(spark):
    assert (
        len(
            list(
                deliver_feed(
                    make_messages_df(spark, *[{"sent_at": seconds_after_noon(0)}] * 4)
                )
            )
        )
        == 2
    )
