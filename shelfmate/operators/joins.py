"""Skew-resistant joins for data in which one key holds a large share of the rows.

Adaptive query execution splits a skewed join by input size, and only when both sides come directly
from a shuffle. That is not enough here: a heavy user's basket is a tiny input with quadratic
output, and most lookup tables are aggregates on the join key. So unless one side is small enough
to broadcast, these joins count the rows per key first and salt the largest keys. Their results
equal those of a plain join.

Counting reads the input a second time: pass materialized tables, or cheap views of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate.functions.numeric import clamp
from shelfmate.session import (
    configured,
    fits_broadcast,
    is_estimated_broadcastable,
    get_parallelism,
)
from shelfmate.sources import scratch

# Only the largest keys are salted, which bounds what is collected and broadcast. Any other key
# accounts for at most 1/10,000 of the work and is joined unsalted.
MAX_SALTED_KEYS = 10_000

# Keys with more rows than this are salted. Lookup joins use one salt per ROWS_PER_SALT rows.
CROWDED_KEY = 50_000
ROWS_PER_SALT = 5_000

# A many-to-many join splits a key into tiles of about this many rows on each side.
TILE_SIDE = 500

# Target rows per task for a many-to-many join. Tasks are made smaller to keep all cores busy, and
# larger to avoid running more than MAX_WAVES tasks per core.
ROWS_PER_TASK = 1_000_000
LEAST_ROWS_PER_TASK = 100_000
MAX_WAVES = 64

# Number of hash slots in an ApproximateKeyFilter, which bounds its broadcast size.
KEY_FILTER_SLOTS = 1 << 21


def with_unique_row_id(rows: DataFrame) -> DataFrame:
    """Materialize the rows with a unique `_row` ID.

    Salts are derived from row content, so exact duplicates need an ID to get different salts.
    """
    return scratch.save(rows.withColumn("_row", F.monotonically_increasing_id()))


def count_rows_per_key(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return each key with its row count as `key_rows`."""
    return rows.groupBy(*on).agg(F.count("*").alias("key_rows"))


def find_skewed_keys(key_counts: DataFrame, threshold: int) -> DataFrame | None:
    """Return the largest key counts above `threshold`, capped for broadcast, or None if none."""
    top_keys = _largest_keys(
        key_counts.filter(F.col("key_rows") > threshold), F.col("key_rows")
    ).toArrow()
    return (
        F.broadcast(key_counts.sparkSession.createDataFrame(top_keys))
        if top_keys.num_rows
        else None
    )


@dataclass(frozen=True)
class SaltingPlan:
    """Describes how the skewed keys of a join are salted.

    A key's left rows are split into `_left_parts` parts and its right rows into `_right_parts`.
    Each row is replicated once per part of the other side, so each pair is joined exactly once.
    """

    on: Sequence[str]
    parts: DataFrame | None
    tasks: int

    @classmethod
    def for_lookup(cls, key_counts: DataFrame, on: Sequence[str]) -> SaltingPlan:
        """Plan a many-to-one join from the left side's row counts per key."""
        num_tasks = get_parallelism(key_counts.sparkSession)
        skewed_keys = find_skewed_keys(key_counts, CROWDED_KEY)
        if skewed_keys is None:
            return cls(on, None, num_tasks)
        left_parts = _parts("key_rows", ROWS_PER_SALT, num_tasks).alias("_left_parts")
        return cls(
            on,
            skewed_keys.select(*on, left_parts, F.lit(1).alias("_right_parts")),
            num_tasks,
        )

    @classmethod
    def for_pairs(
        cls,
        left: DataFrame,
        right: DataFrame,
        on: Sequence[str],
        tile_size: int | None = None,
    ) -> SaltingPlan:
        """Plan a many-to-many join from each key's input and output row counts."""
        return cls.for_sizes(_key_counts_by_side(left, right, on), on, tile_size)

    @classmethod
    def for_sizes(
        cls, key_counts: DataFrame, on: Sequence[str], tile_size: int | None = None
    ) -> SaltingPlan:
        """Plan tiles of `tile_size` rows per side from known `_left_rows` and `_right_rows`."""
        spark = key_counts.sparkSession
        tile_size = tile_size or TILE_SIDE
        output_rows = F.col("_left_rows").cast("double") * F.col("_right_rows")
        input_rows = F.col("_left_rows") + F.col("_right_rows")
        total_work = key_counts.agg(
            F.zeroifnull(F.sum(output_rows + input_rows)).alias("_work")
        )
        top_keys = _largest_keys(
            key_counts.filter(
                (output_rows > tile_size**2) | (input_rows > CROWDED_KEY)
            ),
            output_rows + input_rows,
        )
        stats = total_work.unionByName(top_keys, allowMissingColumns=True).toArrow()

        num_tasks = _estimate_task_count(
            stats["_work"].drop_null()[0].as_py(), get_parallelism(spark)
        )
        skewed_keys = stats.filter(stats["_work"].is_null())
        if not skewed_keys.num_rows:
            return cls(on, None, num_tasks)
        parts = spark.createDataFrame(skewed_keys).select(
            *on,
            _parts("_left_rows", tile_size, num_tasks).alias("_left_parts"),
            _parts("_right_rows", tile_size, num_tasks).alias("_right_parts"),
        )
        return cls(on, parts, num_tasks)

    @property
    def keys(self) -> list[str]:
        """The join keys, including the salt column if any key is salted."""
        return list(self.on) if self.parts is None else [*self.on, "_salt"]

    def left(self, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Salt the left side. Rows with the same key and `by` values get the same salts."""
        return self._salted(rows, by or rows.columns, own="_left", other="_right")

    def right(self, rows: DataFrame) -> DataFrame:
        """Salt the right side."""
        return self._salted(rows, rows.columns, own="_right", other="_left")

    def spread(self, salted_df: DataFrame) -> DataFrame:
        """Repartition a salted side with an explicit count, which Spark will not coalesce."""
        return salted_df.repartition(self.tasks, *self.keys)

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Join two salted sides with a sort-merge join, which spills safely at any size."""
        return left.join(right.hint("merge"), self.keys, how).drop("_salt")

    def _salted(
        self, rows: DataFrame, by: Sequence[str], own: str, other: str
    ) -> DataFrame:
        if self.parts is None:
            return rows
        # Hash the row's content so that a retried task assigns it to the same part.
        own_part = F.pmod(F.xxhash64(*by), F.col(f"{own}_parts"))
        other_parts = F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1))
        salt = F.col("_left") * F.col("_right_parts") + F.col("_right")
        return (
            rows.join(F.broadcast(self.parts), list(self.on), "left")
            .fillna(1, ["_left_parts", "_right_parts"])
            .select("*", own_part.alias(own), other_parts.alias(other))
            .select(*rows.columns, salt.alias("_salt"))
        )


@dataclass(frozen=True)
class ApproximateKeyFilter:
    """Filters rows by a key set of any size, without shuffling the rows.

    There are no false negatives, but keys that hash to an occupied slot are false positives.
    """

    slot: Column
    slots: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, key: Column | str) -> ApproximateKeyFilter:
        """Build a filter from these rows' keys. Rows to be filtered need a key of the same type."""
        slot = F.pmod(F.xxhash64(key), KEY_FILTER_SLOTS)
        return cls(slot, rows.select(slot.alias("_slot")).distinct())

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the set."""
        return rows.join(F.broadcast(self.slots), self.slot == F.col("_slot"), "semi")

    def held_back(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the set."""
        return rows.join(F.broadcast(self.slots), self.slot == F.col("_slot"), "anti")


class LookupJoiner:
    """Joins rows to lookup tables with few rows per key. The rows' join keys must not be null.

    Small tables are broadcast, which makes skew harmless. For larger tables the skewed keys are
    salted, using key counts that are computed once and reused by all joins on this instance.
    """

    def __init__(self, key_counts: DataFrame, on: Sequence[str]) -> None:
        self.sizes = key_counts
        self.on = on

    @classmethod
    def of(cls, rows: DataFrame, on: Sequence[str]) -> LookupJoiner:
        """Create a joiner for these rows, or for any with a similar key distribution."""
        return cls(count_rows_per_key(rows, on), on)

    @cached_property
    def salting(self) -> SaltingPlan:
        """The salting plan for the skewed keys."""
        return SaltingPlan.for_lookup(self.sizes, self.on)

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the rows to a lookup table with an inner, left, semi or anti join."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"A lookup cannot be a {how!r} join.")
        if fits_broadcast(lookup_df):
            return rows.join(F.broadcast(lookup_df), list(self.on), how)
        return self.salting.join(
            self.salting.left(rows), self.salting.right(lookup_df), how
        )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a one-off `LookupJoiner` join."""
    return LookupJoiner.of(rows, on).join(rows, lookup_df, how)


def grouped_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    group_joiner: LookupJoiner,
    by: str,
    block: str,
) -> DataFrame:
    """Run an inner lookup join partitioned by a subset of its keys, those of `group_joiner`.

    Rows with the same values for those keys and `by` go to the same partition. Unless the lookup
    table is broadcast, the partition ID is added as the `block` column, and grouping by it lets a
    subsequent aggregation avoid a shuffle.
    """
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(on))
    plan = group_joiner.salting
    num_tasks = max(plan.tasks, _estimate_task_count(lookup_df.count(), plan.tasks))
    partition_id = F.pmod(
        F.hash(*(F.col(key).cast("string") for key in plan.keys)), num_tasks
    )
    left, right = (
        side.withColumn(block, partition_id).repartitionById(num_tasks, block)
        for side in (plan.left(rows, [by]), plan.right(lookup_df))
    )
    join_keys = list(dict.fromkeys([*on, *plan.keys, block]))
    return left.join(right.hint("merge"), join_keys).drop("_salt")


def nullable_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run a left lookup join on nullable keys. Null-key rows bypass the join to avoid skew."""
    has_keys = reduce(Column.__and__, map(F.isnotnull, on))
    joined_df = lookup_join(rows.filter(has_keys), lookup_df, on, "left")
    return joined_df.unionByName(rows.filter(~has_keys), allowMissingColumns=True)


@contextmanager
def repeated_lookup(
    rows: DataFrame, on: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins the same rows to a given lookup table, for iterative use.

    The rows are salted, shuffled and sorted once, and cached until the context exits.
    """
    plan = SaltingPlan.for_lookup(count_rows_per_key(rows, on), on)
    cached_df = plan.spread(plan.left(rows)).sortWithinPartitions(*plan.keys).persist()
    try:
        cached_df.count()
        yield lambda lookup_df: plan.join(cached_df, plan.right(lookup_df))
    finally:
        cached_df.unpersist()


@contextmanager
def shuffles_sized_for(spark: SparkSession, rows: float) -> Iterator[None]:
    """Give aggregations and sorts run in this context enough shuffle partitions for `rows` rows.

    Unlike a repartition, this preserves Spark's partial aggregation before the shuffle.
    """
    num_cores = get_parallelism(spark)
    num_tasks = _estimate_task_count(rows, num_cores)
    with configured(
        spark,
        (
            {"spark.sql.shuffle.partitions": str(num_tasks)}
            if num_tasks > num_cores
            else {}
        ),
    ):
        yield


def pair_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, balancing tasks by output size rather than input size."""
    if fits_broadcast(right):
        return broadcast_join(left, right, on, left.columns)
    right = prefilter_by_join_keys(right, left, on)
    return salted_join(SaltingPlan.for_pairs(left, right, on), left, right)


def self_join(
    rows: DataFrame,
    on: Sequence[str],
    condition: Column | None = None,
    **columns_by_prefix: str,
) -> DataFrame:
    """Join the rows to themselves as in `pair_join`, keeping pairs that satisfy `condition`.

    Each keyword names two output columns: `item="item_id"` gives `item_a` and `item_b`.
    """
    left, right = self_join_sides(rows, on, **columns_by_prefix)
    if fits_broadcast(right):
        pairs = broadcast_join(left, right, on, left.columns)
    else:
        pairs = salted_join(SaltingPlan.for_pairs(rows, rows, on), left, right)
    return pairs if condition is None else pairs.filter(condition)


def self_join_sides(
    rows: DataFrame, on: Sequence[str], **columns_by_prefix: str
) -> list[DataFrame]:
    """Return the left and right sides of a `self_join`."""
    return [
        rows.select(
            *on,
            *(
                F.col(name).alias(f"{prefix}_{side}")
                for prefix, name in columns_by_prefix.items()
            ),
        )
        for side in "ab"
    ]


def lookup_both_sides(pairs: DataFrame, lookup_df: DataFrame, prefix: str) -> DataFrame:
    """Join `<prefix>_a` and `<prefix>_b` to a table on `<prefix>_id`, suffixing its columns."""
    joined_df = pairs
    for side in "ab":
        base_names = [
            prefix if name == f"{prefix}_id" else name for name in lookup_df.columns
        ]
        renamed_df = lookup_df.toDF(*(f"{name}_{side}" for name in base_names))
        joined_df = LookupJoiner.of(pairs, [f"{prefix}_{side}"]).join(
            joined_df, renamed_df
        )
    return joined_df


def broadcast_join(
    left: DataFrame, small_df: DataFrame, on: Sequence[str], partition_by: Sequence[str]
) -> DataFrame:
    """Broadcast-join a DataFrame that has passed `fits_broadcast`.

    The join multiplies the left rows, so even a small left side is first repartitioned across
    all cores.
    """
    spark = left.sparkSession
    num_tasks = (
        spark.sparkContext.defaultParallelism
        if is_estimated_broadcastable(left)
        else get_parallelism(spark)
    )
    return left.repartition(num_tasks, *partition_by).join(
        F.broadcast(small_df), list(on)
    )


def prefilter_by_join_keys(
    rows: DataFrame, other: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop unmatched rows before an inner join's shuffle if the other side can be broadcast."""
    if not fits_broadcast(other):
        return rows
    return rows.join(F.broadcast(other.select(*on).distinct()), list(on), "semi")


def salted_join(plan: SaltingPlan, left: DataFrame, right: DataFrame) -> DataFrame:
    """Salt, repartition and join both sides according to the plan."""
    return plan.join(plan.spread(plan.left(left)), plan.spread(plan.right(right)))


def _key_counts_by_side(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    def tag_side(rows: DataFrame, in_left: int, in_right: int) -> DataFrame:
        return rows.select(
            *on, F.lit(in_left).alias("_left"), F.lit(in_right).alias("_right")
        )

    tagged_keys = (
        tag_side(left, 1, 1)
        if left is right
        else tag_side(left, 1, 0).union(tag_side(right, 0, 1))
    )
    return (
        tagged_keys.dropna(subset=on)
        .groupBy(*on)
        .agg(F.sum("_left").alias("_left_rows"), F.sum("_right").alias("_right_rows"))
    )


def _largest_keys(key_counts: DataFrame, size: Column) -> DataFrame:
    return key_counts.orderBy(size.desc()).limit(MAX_SALTED_KEYS)


def _estimate_task_count(rows: float, num_cores: int) -> int:
    num_waves = min(math.ceil(rows / (ROWS_PER_TASK * num_cores)), MAX_WAVES)
    return max(1, min(num_waves * num_cores, math.ceil(rows / LEAST_ROWS_PER_TASK)))


def _parts(size: str, rows_per_part: int, num_tasks: int) -> Column:
    """Return the number of parts to split a key into. A few per task suffice to balance load."""
    return clamp(F.ceil(F.col(size) / rows_per_part), 1, 4 * num_tasks)
