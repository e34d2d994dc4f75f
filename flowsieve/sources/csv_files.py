"""Batch and streaming readers for CSV flow exports.

Exports are often concatenated, so a header can appear anywhere in a file; it is detected by its first column name.
Spark's reader splits lines into string fields and :func:`parse_as` casts them. This allows files with different
spellings of infinity in one directory, and keeps a malformed field from affecting the rest of its row.
"""

import csv
import re
from codecs import BOM_UTF8
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import partial
from itertools import compress

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from flowsieve.functions.columns import column, is_true, quote_all
from flowsieve.functions.parsing import parse_as
from flowsieve.operators.skew import lookup_join
from flowsieve.operators.tasks import run_concurrently
from flowsieve.sources.scratch import write_scratch_table
from flowsieve.sources.storage import MAX_BYTES_PER_BATCH, read_file_prefix
from flowsieve.sources.tables import create_small_dataframe

# Matches the names that read_header generates for unnamed and duplicate columns.
_GENERATED_NAME_PATTERN = re.compile(r"Unnamed: \d+|.*\.\d+")

# Limits for reading headers on the driver: number of files opened and bytes read per file.
_MAX_OPENED_FILES = 1_000
_OPENING_BYTES = 64 << 10


@dataclass(frozen=True)
class CsvDialect:
    """CSV format options. Fields may be double-quoted, with inner quotes doubled, and are never trimmed.

    ``first_header`` lets schema inference locate the header when files were split and some start without one.
    With ``check_headers``, the read fails if a header does not match the schema.

    The remaining options apply to schema inference. With ``match_by_header``, each file starts with its own header,
    columns are matched by name and unnamed ones are dropped. ``time_format`` is a Spark pattern for non-ISO 8601
    timestamps. ``export_types_only`` leaves booleans, dates and timestamps without microseconds as strings.
    """

    delimiter: str = ","
    encoding: str = "UTF-8"
    null_value: str = ""
    first_header: str | None = None
    check_headers: bool = False
    match_by_header: bool = False
    time_format: str | None = None
    export_types_only: bool = False

    @property
    def reader_options(self) -> dict[str, str]:
        return {
            "sep": self.delimiter,
            "encoding": self.encoding,
            "nullValue": self.null_value,
            "escape": '"',
        }


PLAIN_CSV = CsvDialect()


def read_csv(
    spark: SparkSession, path: str, schema: StructType, dialect: CsvDialect = PLAIN_CSV
) -> DataFrame:
    """Read CSV files, skipping blank lines and headers and mapping fields to ``schema`` by position.

    Empty, missing and malformed fields become null; extra fields are ignored.
    """
    return _read_fields(spark.read, path, schema.names, dialect).select(
        _parse_columns(schema)
    )


def read_text_fields(
    spark: SparkSession,
    path: str,
    dialect: CsvDialect = PLAIN_CSV,
    sampling_ratio: float = 1,
) -> DataFrame:
    """Read all data rows, or a random sample, as string columns named by the header. Empty if there is no header."""
    if not 0 < sampling_ratio <= 1:
        raise ValueError("sampling_ratio must be above 0 and at most 1")
    lines = read_lines(spark, path, dialect)
    if dialect.match_by_header:
        return _align_fields_by_header(lines, dialect, sampling_ratio)
    if not (names := read_header(lines, dialect)):
        return lines.select().limit(0)
    if sampling_ratio == 1:
        return _read_fields(spark.read, path, names, dialect)
    sample = lines.sample(fraction=sampling_ratio, seed=0)
    return drop_header_rows(
        sample.select(split_line(F.col("line_text"), names, dialect)), dialect
    )


def watch_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dialect: CsvDialect = PLAIN_CSV,
    file_name: Column | None = None,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream CSV files as they land in a directory, parsing them like :func:`read_csv`.

    If given, ``file_name`` (an expression such as :func:`source_file_name`) is prepended as a column of that name.
    """
    reader = spark.readStream.option("maxBytesPerTrigger", max_bytes_per_batch)
    metadata_cols = [] if file_name is None else [file_name.alias("file_name")]
    return _read_fields(reader, path, schema.names, dialect).select(
        *metadata_cols, *_parse_columns(schema)
    )


def source_file_name() -> Column:
    """Return the name of each row's source file."""
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def read_lines(
    spark: SparkSession, path: str, dialect: CsvDialect = PLAIN_CSV
) -> DataFrame:
    """Read raw, unparsed lines into a ``line_text`` column."""
    line = F.col("value")
    if dialect.encoding.upper() != "UTF-8":
        line = F.decode(line.cast("binary"), dialect.encoding)
    return spark.read.text(path, recursiveFileLookup=True).select(
        line.alias("line_text")
    )


def is_blank(line: Column) -> Column:
    return ~line.rlike(r"[^\x00- ]")


def split_line(
    line: Column, names: list[str], dialect: CsvDialect = PLAIN_CSV
) -> Column:
    """Split a CSV line into string columns with the given names.

    Returns a Spark generator so each line is parsed once; a struct would be re-evaluated for every field filtered on.
    """
    return F.inline(
        F.array(F.from_csv(line, _text_schema(names), dialect.reader_options))
    )


def read_header(lines: DataFrame, dialect: CsvDialect = PLAIN_CSV) -> list[str]:
    """Return the column names from the first header in :func:`read_lines` output, or an empty list if there is none.

    Names are made unique as in pandas: an empty first name becomes ``Unnamed: 0``, a second ``Length`` ``Length.1``.
    """
    line = F.col("line_text")
    candidates = lines.where(~is_blank(line))
    if dialect.first_header is not None:
        parsed = candidates.select(line, split_line(line, ["first_name"], dialect))
        candidates = parsed.where(F.col("first_name") == dialect.first_header)
    header = candidates.first()
    return (
        []
        if header is None
        else _make_names_unique(_parse_header_names(header.line_text, dialect))
    )


def _parse_header_names(header: str, dialect: CsvDialect) -> list[str]:
    return next(csv.reader([header], delimiter=dialect.delimiter))


def _make_names_unique(raw_names: list[str]) -> list[str]:
    names, seen = [], Counter()
    for position, raw_name in enumerate(raw_names):
        name = raw_name or f"Unnamed: {position}"
        occurrences = seen[name.lower()]
        names.append(f"{name}.{occurrences}" if occurrences else name)
        seen[name.lower()] += 1
    return names


def drop_header_rows(df: DataFrame, dialect: CsvDialect = PLAIN_CSV) -> DataFrame:
    """Drop header rows from parsed lines, detected by a first field that equals its column name."""
    names = df.columns
    is_header = column(names[0]) == names[0]
    if _GENERATED_NAME_PATTERN.fullmatch(names[0]) and len(names) > 1:
        is_header |= column(names[0]).isNull() & (column(names[1]) == names[1])
    if dialect.check_headers:
        is_header = F.when(is_header, _assert_header_matches(names))
    return df.where(~is_true(is_header))


def _align_fields_by_header(
    lines: DataFrame, dialect: CsvDialect, sampling_ratio: float
) -> DataFrame:
    """Align fields by name, joining each line to its file's header layout. Only distinct headers are collected."""
    line = F.col("line_text")
    file = F.col("_metadata.file_path").alias("file")
    layout = F.col("layout")
    headers = write_scratch_table(
        _file_headers(lines, dialect).withColumn("layout", F.xxhash64("header")),
        "headers",
    )
    layouts = sorted(
        headers.groupBy("header", "layout")
        .agg(F.sum(F.octet_length("file") + 32))
        .collect()
    )

    field_mapping, max_fields = defaultdict(dict), 1
    for header, layout_id, _ in layouts:
        raw_names = _parse_header_names(header, dialect)
        max_fields = max(max_fields, len(raw_names))
        for position, name in compress(
            enumerate(_make_names_unique(raw_names)), raw_names
        ):
            field_mapping[name][layout_id] = f"field_{position}"
    sample = (
        lines.where(~is_blank(line))
        .select(file, line)
        .sample(fraction=float(sampling_ratio), seed=0)
    )
    joined = lookup_join(
        sample, headers.drop("header"), ["file"], sum(size for _, _, size in layouts)
    )
    fields = split_line(
        line, [f"field_{position}" for position in range(max_fields)], dialect
    )
    columns = [
        F.coalesce(
            *(
                F.when(layout == layout_id, F.col(field))
                for layout_id, field in by_layout.items()
            )
        ).alias(name)
        for name, by_layout in field_mapping.items()
    ]
    return (
        joined.where(F.xxhash64(line) != layout).select(layout, fields).select(columns)
    )


def _file_headers(lines: DataFrame, dialect: CsvDialect) -> DataFrame:
    """Return the first non-blank line of each ``file`` as ``header``.

    A Spark scan cannot stop after one line per file, so it is only a fallback for reading headers on the driver.
    """
    spark = lines.sparkSession
    files = lines.inputFiles()
    if len(files) <= _MAX_OPENED_FILES and dialect.encoding.upper() == "UTF-8":
        results = run_concurrently(
            spark, [partial(_peek_header, spark, uri) for uri in files]
        )
        if None not in results:
            headers = create_small_dataframe(
                spark, results, "file STRING, header BINARY"
            ).dropna()
            return headers.withColumn("header", F.col("header").cast("string"))
    line = F.col("line_text")
    file = F.col("_metadata.file_path").alias("file")
    first_block_lines = lines.where(
        (F.col("_metadata.file_block_start") == 0) & ~is_blank(line)
    )
    numbered = first_block_lines.select(
        file, line, F.monotonically_increasing_id().alias("place")
    )
    return numbered.groupBy("file").agg(F.min_by(line, "place").alias("header"))


def _peek_header(spark: SparkSession, uri: str) -> tuple[str, bytes | None] | None:
    """Return a file's path and header (if any), or None if the file prefix is unreadable or inconclusive."""
    try:
        file, prefix = read_file_prefix(spark, uri, _OPENING_BYTES)
    except Py4JJavaError:
        return None
    lines = prefix.removeprefix(BOM_UTF8).splitlines()
    is_truncated = len(prefix) == _OPENING_BYTES
    complete_lines = lines[:-1] if is_truncated else lines
    header = next(
        (line for line in complete_lines if max(line, default=0) > ord(" ")), None
    )
    return (file, header) if header or not is_truncated else None


def _assert_header_matches(names: list[str]) -> Column:
    """Return an expression that is true if the header fields match their column names and raises otherwise."""
    expected = [name for name in names if not _GENERATED_NAME_PATTERN.fullmatch(name)]
    actual = F.concat_ws(", ", *quote_all(expected))
    mismatch_error = F.raise_error(
        F.concat(F.lit("a CSV header differs from the schema: "), actual)
    )
    return F.when(actual == ", ".join(expected), True).otherwise(mismatch_error)


def _read_fields(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    names: list[str],
    dialect: CsvDialect,
) -> DataFrame:
    df = reader.options(recursiveFileLookup=True, **dialect.reader_options).csv(
        path, _text_schema(names)
    )
    return drop_header_rows(df, dialect)


def _text_schema(names: list[str]) -> str:
    return ", ".join(f"{name} STRING" for name in quote_all(names))


def _parse_columns(schema: StructType) -> list[Column]:
    return [
        parse_as(column(field.name), field.dataType.simpleString()).alias(field.name)
        for field in schema
    ]
