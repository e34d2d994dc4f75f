"""Salted joins for skewed join keys.

Attack traffic is inherently skewed: one source, target or duplicated record can make up a third of a table. Salting
spreads the rows of a hot key over several tasks and replicates the matching rows on the other side to each of them.
"""

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from flowsieve.functions.columns import quote_all

ROWS_PER_SALT_SETTING = "spark.flowsieve.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 25_000

MAX_BROADCAST_SETTING = "spark.flowsieve.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 << 20

# Any key outside the 1,000 most frequent holds less than 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1_000
MAX_SALTS = 16_384

SALT_COLUMN = "_salt"

_SAMPLES_PER_SALT = 100


@dataclass(frozen=True)
class HotKeys:
    """The most frequent join keys of a table, as a map from key hash to salt count.

    This only affects partitioning, so a stale, missing or colliding entry can slow a join but never changes its result.
    """

    salts: dict[int, int]
    key_types: list[DataType]

    @classmethod
    def from_counts(
        cls, key_counts: DataFrame, keys: list[str], count_column: str
    ) -> "HotKeys":
        """Build from a DataFrame with one row per key and that key's row count in ``count_column``."""
        rows_per_salt = _rows_per_salt(key_counts)
        hot_key_counts = key_counts.where(F.col(count_column) > rows_per_salt).select(
            F.xxhash64(*keys), count_column
        )
        top_keys = hot_key_counts.orderBy(F.desc(count_column)).limit(MAX_HOT_KEYS)
        salts = {
            key_hash: min(2 ** int(row_count // rows_per_salt).bit_length(), MAX_SALTS)
            for key_hash, row_count in top_keys.collect()
        }
        return cls(salts, [key_counts.schema[key].dataType for key in keys])

    @classmethod
    def find(cls, df: DataFrame, keys: list[str]) -> "HotKeys":
        """Detect hot keys by estimating row counts from a small sample, which keeps the shuffle small."""
        fraction = min(1.0, _SAMPLES_PER_SALT / _rows_per_salt(df))
        estimates = (
            df.sample(fraction=fraction, seed=0)
            .groupBy(*keys)
            .agg((F.count("*") / fraction).alias("_rows"))
        )
        return cls.from_counts(estimates, keys, "_rows")

    def scatter(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Add a salt to each row, derived from the row hash so that task retries are deterministic."""
        if not self.salts:
            return df
        # Salt counts are powers of two. A modulo would be nullable, so Spark would evaluate it twice to check for null.
        return df.withColumn(
            SALT_COLUMN,
            F.hash(*quote_all(df.columns)).bitwiseAND(self._count(keys) - 1),
        )

    def replicate(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        if not self.salts:
            return df
        return df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._count(keys) - 1))
        )

    def salted(self, keys: list[str]) -> list[str]:
        """Return the join keys, including the salt column if there are any hot keys."""
        return [*keys, SALT_COLUMN] if self.salts else keys

    def join(
        self, left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
    ) -> DataFrame:
        """Run a salted join, equivalent to ``left.join(right, keys, how)`` for inner, left, semi and anti joins."""
        return (
            self.scatter(left, keys)
            .join(self.replicate(right, keys), self.salted(keys), how)
            .drop(SALT_COLUMN)
        )

    def _count(self, keys: list[str]) -> Column:
        # Equal int and bigint values match in a join but hash differently, so cast both sides to the same key types.
        hash_expr = F.xxhash64(
            *(
                F.col(key).try_cast(dtype)
                for key, dtype in zip(keys, self.key_types, strict=True)
            )
        )
        hashes_by_count = defaultdict(list)
        for key_hash, salt_count in self.salts.items():
            hashes_by_count[salt_count].append(key_hash)
        cases = (
            F.when(hash_expr.isin(hashes), salt_count)
            for salt_count, hashes in hashes_by_count.items()
        )
        return F.coalesce(*cases, F.lit(1))


def salted_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Scan ``left`` for hot keys, then join with those keys salted.

    The salt is derived from row content, so exact duplicates should be pre-aggregated or carry a unique ID.
    """
    return HotKeys.find(left, keys).join(left, right, keys, how)


def can_broadcast(table: DataFrame, table_bytes: int) -> bool:
    return table_bytes <= int(
        table.sparkSession.conf.get(
            MAX_BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)
        )
    )


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: list[str],
    table_bytes: int,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table of known size, using a broadcast join if it is small enough or a salted join if not."""
    if can_broadcast(table, table_bytes):
        return df.join(F.broadcast(table), keys, how)
    return salted_join(df, table, keys, how)


def _rows_per_salt(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT))
    )
