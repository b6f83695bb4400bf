"""Size-based repartitioning and skew-aware joins, e.g. for when one key has a third of the rows.

A table's size is estimated before it is broadcast. If it is too large, a shuffle join is used and
each hot key is salted into shards. Rows on the other side are replicated for those keys only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StringType

from trackside.scratch import materialize, materialize_with_metrics
from trackside.session import shuffle_partitions

BROADCAST_BYTES = 32 << 20
# Keys with up to this many rows fit in one task and are never salted.
ROWS_PER_TASK = 100_000
# Any key outside the top 10,000 has less than 0.01% of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000
# Uncompressed bytes that a task can sort, even several times over, without spilling.
TASK_BYTES = 64 << 20


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate estimating the in-memory size of ``df``, ignoring nested contents."""
    var_width_cols = [
        field.name
        for field in df.schema
        if field.dataType in (StringType(), BinaryType())
    ]
    lengths = [coalesce(octet_length(name), lit(0)) for name in var_width_cols]
    fixed_bytes = lit(8 * (len(df.columns) + 1)).cast("long")
    return coalesce(F.sum(sum(lengths, fixed_bytes)), lit(0))


def estimate_task_count(size: int) -> int:
    """Return the number of tasks needed to process ``size`` bytes."""
    return size // TASK_BYTES + 1


def spread(
    df: DataFrame, keys: Sequence[str], size: int | None = None, in_ranges: bool = False
) -> DataFrame:
    """Repartition by ``keys`` into as many partitions of about ``TASK_BYTES`` as needed.

    Downstream windows and aggregations that include the keys need no further shuffle. Unless
    ``size`` is given (see ``estimate_total_bytes``), it is computed eagerly, reading ``df`` twice.
    """
    spark = df.sparkSession
    num_tasks = estimate_task_count(
        df.agg(estimate_total_bytes(df)).first()[0] if size is None else size
    )
    default_tasks = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    repartition = df.repartitionByRange if in_ranges else df.repartition
    return (
        repartition(num_tasks, *keys)
        if num_tasks > default_tasks
        else repartition(*keys)
    )


def most_pieces(spark: SparkSession) -> int:
    """Return the maximum useful number of splits: enough to fill all shuffle partitions evenly."""
    return 8 * shuffle_partitions(spark)


def salt(columns: Sequence[Column | str], num_salts: Column | int) -> Column:
    """Return a deterministic salt in ``[0, num_salts)``, so task retries give the same result."""
    return pmod(xxhash64(*columns), lit(num_salts)).cast("int")


def explode_salts(num_salts: Column | int) -> Column:
    """Return a generator expression that replicates a row for each salt in ``[0, num_salts)``."""
    return explode(sequence(lit(0), lit(num_salts).cast("int") - 1))


def _materialize_with_stats(df: DataFrame) -> tuple[DataFrame, int, bool]:
    """Materialize ``df``; also return its row count and whether it is small enough to broadcast."""
    row_bytes = octet_length(struct(*df.columns).cast("string")) + 8 * len(df.columns)
    df, metrics = materialize_with_metrics(df, count=count("*"), size=F.sum(row_bytes))
    return df, metrics["count"], (metrics["size"] or 0) <= BROADCAST_BYTES


class _HotKeyShards:
    """The hot keys of a DataFrame and the number of shards each one needs."""

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        # Wrapping the keys in a struct makes the join null-safe, so null can be a hot key too.
        self._key = struct(*keys).alias("_key")
        tasks_per_key = df.groupBy(*keys).agg(
            ceil(count("*") / ROWS_PER_TASK).alias("_tasks")
        )
        hot_keys = (
            tasks_per_key.filter("_tasks > 1")
            .orderBy(desc("_tasks"))
            .limit(MAX_HOT_KEYS)
        )
        num_shards = least("_tasks", lit(most_pieces(df.sparkSession))).alias("_shards")
        self._hot_keys = broadcast(materialize(hot_keys.select(self._key, num_shards)))

    def split(self, df: DataFrame) -> DataFrame:
        """Add ``_shard``, assigning each row to one of its key's shards."""
        return self._with_shard(df, salt(df.columns, col("_shards")))

    def copy(self, df: DataFrame) -> DataFrame:
        """Add ``_shard``, replicating each row across all of its key's shards."""
        return self._with_shard(df, explode_salts(col("_shards")))

    def _with_shard(self, df: DataFrame, shard: Column) -> DataFrame:
        joined = df.select("*", self._key).join(self._hot_keys, "_key", "left")
        return (
            joined.fillna({"_shards": 1})
            .withColumn("_shard", shard)
            .drop("_key", "_shards")
        )


class SkewAwareLookup:
    """A lookup table with few rows per key, for joining to DataFrames that may be skewed."""

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self._keys = list(keys)
        self._table, self.count, self._small = _materialize_with_stats(table)

    def join_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Return ``df.join(table)``. Supports inner joins and all left join types.

        If the table is too large to broadcast, the key counts of ``df`` are computed eagerly.
        """
        if self._small:
            return df.join(broadcast(self._table), self._keys, how)
        shards = _HotKeyShards(df, self._keys)
        joined = shards.split(df).join(
            shards.copy(self._table), [*self._keys, "_shard"], how
        )
        return joined.drop("_shard")


class FanOutTable:
    """A possibly skewed table, for repeated joins to DataFrames with few rows per key."""

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self._keys = list(keys)
        self._table, _, can_broadcast = _materialize_with_stats(table)
        self._shards = None if can_broadcast else _HotKeyShards(self._table, keys)
        if self._shards:
            self._table = materialize(self._shards.split(self._table))

    def join_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Return ``df.join(table)``. Supports inner and left outer joins."""
        if not self._shards:
            return df.join(broadcast(self._table), self._keys, how)
        joined = self._shards.copy(df).join(self._table, [*self._keys, "_shard"], how)
        return joined.drop("_shard")
