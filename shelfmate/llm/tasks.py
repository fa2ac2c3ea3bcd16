"""Helpers for running NumPy and Arrow code inside Spark tasks, on batches of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmate.llm.arrays import run_offsets
from shelfmate.session import get_parallelism

Batches = Iterator[pa.RecordBatch]

# Soft limit: a batch ends after the row that exceeds it. Working arrays are a multiple of this.
BATCH_BYTES = 4 << 20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Below this size, a group is not worth the overhead of a separate task.
MIN_BYTES_PER_GROUP = 128 << 10
MAX_WAVES = 8


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def with_arrow_columns(
    df: DataFrame, inputs: Sequence[Column], func: Callable[..., Sequence], schema: str
) -> DataFrame:
    """Add the columns of `schema` using an Arrow UDF, replacing any with the same names.

    `func` takes one Arrow array per input and returns the values of each output column. Other
    columns stay in the JVM.
    """
    _limit_arrow_batch_size(df.sparkSession)
    struct_type = StructType.fromDDL(schema)
    names = struct_type.names
    types = to_arrow_schema(struct_type).types

    def compute_struct(*arrays: pa.Array) -> pa.Array:
        columns = list(map(pa.array, func(*arrays), types))
        _release_memory()
        return pa.StructArray.from_arrays(columns, names)

    struct_col = F.arrow_udf(compute_struct, struct_type)(*inputs)
    return df.withColumns({name: struct_col[name] for name in names})


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition."""
    _limit_arrow_batch_size(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[int, Batches], Batches],
    schema: str,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Group each partition's rows by an integer key and stream each group through `func`.

    Unlike `applyInArrow`, this sorts the rows of each group and leaves partitioning to the caller.
    """

    def split_by_key(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(run_offsets(keys)):
                yield int(keys[start]), batch.slice(start, end - start)

    def process_groups(batches: Batches) -> Batches:
        for key_value, group in groupby(split_by_key(batches), itemgetter(0)):
            yield from func(key_value, map(itemgetter(1), group))

    return map_batches(df.sortWithinPartitions(key, *order_by), process_groups, schema)


def repartition_round_robin(
    df: DataFrame, group_col: str, num_groups: int
) -> DataFrame:
    """Assign numbered groups to partitions round-robin, avoiding the skew of hashing few keys."""
    return df.repartitionById(
        min(num_groups, MAX_WAVES * get_parallelism(df.sparkSession)), group_col
    )


def estimate_group_count(
    spark: SparkSession, total_bytes: int, bytes_per_group: int
) -> int:
    """Return enough groups to stay within `bytes_per_group` and, data permitting, use all cores."""
    useful_parallelism = min(get_parallelism(spark), total_bytes // MIN_BYTES_PER_GROUP)
    return max(1, useful_parallelism, math.ceil(total_bytes / bytes_per_group))


def hash_sample(df: DataFrame, key: str, sample_size: int, row_count: int) -> DataFrame:
    """Deterministically sample at most `sample_size` of `row_count` rows by hashing `key`.

    Rows are filtered before sorting, so only about twice the sample size reaches a single task.
    """
    hash_bucket = F.pmod(F.xxhash64(key), max(row_count, 1))
    return (
        df.where(hash_bucket < 2 * sample_size + 30)
        .orderBy(hash_bucket, key)
        .limit(sample_size)
    )


def _release_memory() -> None:
    """Release unused Arrow pool memory, which idle Python workers would otherwise retain."""
    pa.default_memory_pool().release_unused()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size for the whole session, since Spark reads it at execution time."""
    if spark._jconf.arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
