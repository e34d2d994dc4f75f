"""Shared helpers for corpus operators: row join keys, and columns computed from size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from flowsieve.llm.arrays import slice_by_size
from flowsieve.operators.tasks import session_setting, register_pickle_by_value

register_pickle_by_value(__name__)

BATCH_BYTES = 1 << 20

# Per-row overhead counted towards the batch size, so that a batch of empty texts is bounded too.
_ROW_BYTES = 64


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def row_key() -> Column:
    """Return a key for joining results back to a row, even if its ``doc_id`` is null or shared with another text."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced, even in array functions."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any of the same name.

    Filters cannot be pushed through the generator that unpacks it, so the struct is computed once per row.
    """
    fields = F.inline(F.array(struct_col))
    names = df.select(fields).columns
    extended = df.select("*", fields.alias(*(f"_new_{name}" for name in names))).drop(
        *names
    )
    return extended.toDF(*extended.columns[: -len(names)], *names)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete a query's shuffle files once its result is written, without waiting for garbage collection."""
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    )


def batch_slices(values: pa.Array, max_size: int = BATCH_BYTES) -> Iterator[slice]:
    """Return slices that batch whole strings or lists into about ``max_size`` bytes or elements each."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return slice_by_size(
        length_fn(values).fill_null(0).to_numpy() + _ROW_BYTES, max_size
    )


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    *inputs: Column,
    batch_size: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns of ``schema`` with an Arrow UDF, replacing any of the same name. Only ``inputs`` leave the JVM.

    ``func`` receives one Arrow array per input, batched by the size of the first, and returns one array per new column.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)
    names = struct_type.names

    def apply_in_batches(*arrays: pa.Array) -> pa.Array:
        results = (
            func(*(array[batch] for array in arrays))
            for batch in batch_slices(arrays[0], batch_size)
        )
        chunks = [
            pa.StructArray.from_arrays(columns, names).cast(arrow_type)
            for columns in results
        ]
        return pa.concat_arrays(chunks or [pa.array([], arrow_type)])

    return with_struct_fields(df, F.arrow_udf(apply_in_batches, struct_type)(*inputs))


def cache_per_worker(spark: SparkSession, factory: Callable, *args: object) -> Callable:
    """Return a getter for ``factory(*args)``, which each Python worker computes once and caches across tasks.

    The arguments are broadcast, so they must be plain data of bounded size, such as a vocabulary.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create
