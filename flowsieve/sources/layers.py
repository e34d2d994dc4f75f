"""Read and write layers: self-describing directories of JSON Lines or Parquet files that are overwritten in full.

Re-inferring a schema from JSON takes an extra scan and loses narrow types, timestamps, column order and all-null
columns. Each layer therefore stores its format and schema in a small metadata file that Spark's readers ignore.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from flowsieve.functions.columns import column, quote_all
from flowsieve.sources import storage
from flowsieve.sources.json_files import infer_json_schema, read_json

METADATA_FILE = "_layer.json"

# Writer options. By default Spark truncates JSON timestamps to milliseconds, which would make distinct flows equal.
FORMAT_OPTIONS = {
    "json": {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
    "parquet": {},
}


def write_layer(df: DataFrame, path: str, file_format: str = "json") -> None:
    """Overwrite the layer at ``path``. The metadata file is written last and acts as a completion marker."""
    storage.require_replaceable(df.sparkSession, path)
    df.write.save(path, file_format, "overwrite", **FORMAT_OPTIONS[file_format])
    _write_layer_metadata(df, path, file_format)


def split_into_layers(
    df: DataFrame,
    root: str,
    columns_by_layer: Mapping[str, Sequence[str]],
    file_format: str = "json",
) -> dict[str, str]:
    """Overwrite ``root`` with several layers in a single pass and return their paths by layer name.

    Each row is routed by its ``layer`` column and keeps the columns listed for that layer in ``columns_by_layer``.
    """

    def null_if_unused(name: str) -> Column:
        target_layers = [
            layer for layer, columns in columns_by_layer.items() if name in columns
        ]
        return F.when(F.col("layer").isin(target_layers), column(name)).alias(name)

    storage.require_replaceable(df.sparkSession, root)
    all_columns = dict.fromkeys(
        name for columns in columns_by_layer.values() for name in columns
    )
    writer = df.select("layer", *map(null_if_unused, all_columns)).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.save(
        root,
        file_format,
        "overwrite",
        partitionBy="layer",
        **FORMAT_OPTIONS[file_format],
    )
    paths = {layer: f"{root}/layer={layer}" for layer in columns_by_layer}
    for layer, path in paths.items():
        _write_layer_metadata(
            df.select(quote_all(columns_by_layer[layer])), path, file_format
        )
    return paths


def append_to_layer(
    stream: DataFrame, path: str, file_format: str = "json"
) -> DataStreamWriter:
    """Return a writer that appends a stream to a layer. Spark's file sink commits each batch exactly once."""
    if not has_layer_metadata(stream.sparkSession, path):
        _write_layer_metadata(stream, path, file_format)
    return stream.writeStream.format(file_format).options(
        path=path, **FORMAT_OPTIONS[file_format]
    )


def has_layer_metadata(spark: SparkSession, path: str) -> bool:
    return storage.exists(spark, f"{path}/{METADATA_FILE}")


def read_layer(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    file_format: str = "json",
) -> DataFrame:
    """Read a layer using the format and schema in its metadata file. A malformed record fails the read.

    ``schema`` and ``file_format`` apply only to externally written directories, which have no metadata file. Their
    JSON is validated line by line, and its schema is inferred if none is given.
    """
    if has_layer_metadata(spark, path):
        metadata = json.loads(storage.read_text(spark, f"{path}/{METADATA_FILE}"))
        stored_format = metadata["format"]
        stored_schema = StructType.fromJson(metadata["schema"])
        return spark.read.load(path, stored_format, stored_schema, mode="FAILFAST")
    # A failed write leaves an empty directory. Reading it as an empty layer would wipe out the downstream layer.
    if not spark.read.text(path, recursiveFileLookup=True).inputFiles():
        raise ValueError(f"{path} holds no data files")
    if file_format == "json":
        return read_json(spark, path, schema or infer_json_schema(spark, path))
    return spark.read.load(path, file_format, schema)


def _write_layer_metadata(df: DataFrame, path: str, file_format: str) -> None:
    metadata = {"format": file_format, "schema": df.schema.jsonValue()}
    storage.write_text(df.sparkSession, f"{path}/{METADATA_FILE}", json.dumps(metadata))
