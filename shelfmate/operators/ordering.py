"""Ranks, row numbers and running totals that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmate.session import get_parallelism
from shelfmate.sources import scratch

Order = Sequence[Column | str]

# Groups of up to this many rows use a plain window. Larger ones are range-partitioned.
MAX_WINDOW_ROWS = 50_000

# Group sizes are counted in this many hash buckets, as there can be nearly as many groups as rows.
SIZE_BUCKETS = 1 << 16


def top_k(rows: DataFrame, per: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the first k rows of each group, with a 1-based `rank`.

    Spark pushes a small limit below the shuffle, so a large group sends only k rows per task.
    A larger limit is first applied to salted subgroups.
    """

    def limit_per_group(df: DataFrame, group_keys: Order) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
        return df.withColumn("rank", rank).filter(F.col("rank") <= k)

    spark = rows.sparkSession
    if k <= int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        return limit_per_group(rows, per)
    return limit_per_group(
        limit_per_group(
            rows, [*per, F.xxhash64(*rows.columns) % get_parallelism(spark)]
        ),
        per,
    )


def with_positions(rows: DataFrame, blocks: Sequence[str], order: Order) -> DataFrame:
    """Add a 1-based `position` that continues across blocks in ascending block order.

    A block is one task's share of the rows, such as a file split, so there are few of them.
    """
    block_stats = rows.groupBy(*blocks).agg(
        F.count("*").alias("count"), F.lit(1).alias("first")
    )
    position_in_block = F.row_number().over(Window.partitionBy(*blocks).orderBy(*order))
    return _apply_block_offsets(
        rows.withColumn("position", position_in_block), blocks, block_stats
    )


def with_scan_positions(rows: DataFrame, blocks: Sequence[str]) -> DataFrame:
    """Like `with_positions`, but in read order, for a plain scan whose blocks are its file splits.

    A split's rows are read sequentially, so numbering them needs no sort or shuffle.
    """
    numbered_df = rows.withColumn("position", F.monotonically_increasing_id())
    aggregates = F.count("*").alias("count"), F.min("position").alias("first")
    return _apply_block_offsets(
        numbered_df, blocks, numbered_df.groupBy(*blocks).agg(*aggregates)
    )


def _apply_block_offsets(
    rows: DataFrame, blocks: Sequence[str], block_stats: DataFrame
) -> DataFrame:
    """Offset each block's `count` positions, starting at `first`, to follow the previous block."""
    sorted_stats = block_stats.toArrow().sort_by(
        [(block, "ascending") for block in blocks]
    )
    preceding_counts = pc.subtract(
        pc.cumulative_sum(sorted_stats["count"]), sorted_stats["count"]
    )
    offset_values = pc.subtract(pc.add(preceding_counts, 1), sorted_stats["first"])
    offsets = sorted_stats.select(blocks).append_column("_offset", offset_values)
    return (
        rows.join(F.broadcast(rows.sparkSession.createDataFrame(offsets)), list(blocks))
        .withColumn("position", F.col("_offset") + F.col("position"))
        .drop("_offset")
    )


def with_global_row_number(rows: DataFrame, order: Order) -> DataFrame:
    """Add `position`, numbering all rows from 1. The order must have no ties."""
    return with_positions(_in_ranges(rows, order), ["_range"], order).drop("_range")


def running_total(
    rows: DataFrame, per: Sequence[str], order: Order, count: Column, output_col: str
) -> DataFrame:
    """Add the running total of `count` as `output_col`. See `add_running_totals`."""
    return add_running_totals(rows, per, order, **{output_col: count})


def add_running_totals(
    rows: DataFrame, per: Sequence[str], order: Order, **sums: Column
) -> DataFrame:
    """Add each named column's cumulative sum within its group, including the current row.

    Group keys must not be null, and the order must have no ties within a group.
    """

    def cumulative_sums(group_keys: Sequence[str]) -> dict[str, Column]:
        ordered_window = Window.partitionBy(*group_keys).orderBy(*order)
        window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {name: F.sum(value).over(window) for name, value in sums.items()}

    if (is_large := _build_large_group_filter(rows, per)) is None:
        return rows.withColumns(cumulative_sums(per))
    ranged_df = _in_ranges(rows.filter(is_large), [*per, *order])
    range_keys = [*per, "_range"]
    preceding_ranges = (
        Window.partitionBy(*per)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a group that continues from the previous range has an offset: at most one per range.
    offsets = (
        ranged_df.groupBy(*range_keys)
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            *range_keys,
            *(F.sum(name).over(preceding_ranges).alias(f"_{name}") for name in sums),
        )
        .dropna("all", subset=[f"_{name}" for name in sums])
    )
    totals = ((F.col(name) + F.zeroifnull(f"_{name}")).alias(name) for name in sums)
    return (
        _repartition_by_range_id(ranged_df)
        .withColumns(cumulative_sums(range_keys))
        .join(F.broadcast(offsets), range_keys, "left")
        .select(*rows.columns, *totals)
        .unionByName(rows.filter(~is_large).withColumns(cumulative_sums(per)))
    )


def add_prior_total(
    rows: DataFrame, events: DataFrame, per: Sequence[str], amount_col: str
) -> DataFrame:
    """Add to each row the sum of `amount_col` over its group's events with an earlier `moment`."""
    query_rows = rows.select(*per, "moment", F.struct("*").alias("_asker"))
    timeline = query_rows.unionByName(
        events.select(*per, "moment", amount_col), allowMissingColumns=True
    )
    order = ["moment", F.isnull("_asker"), F.xxhash64("_asker")]
    cumulative_df = running_total(
        timeline, per, order, F.zeroifnull(amount_col), "_total"
    )
    return cumulative_df.filter(F.isnotnull("_asker")).select(
        "_asker.*", F.col("_total").alias(amount_col)
    )


def explode_lag_values(
    rows: DataFrame,
    per: Sequence[str],
    order: Sequence[str],
    value_col: str,
    max_lag: int = 1,
) -> DataFrame:
    """Emit each row once per preceding row in its group, looking back up to `max_lag` rows.

    `previous` holds the preceding row's value of `value_col`, which must not be null.
    """

    def explode_lags(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*group_keys).orderBy(*order)
        lag_values = F.array(
            *(F.lag(value_col, i + 1).over(window) for i in range(max_lag))
        )
        exploded_df = df.withColumn("previous", lag_values).withColumn(
            "previous", F.explode("previous")
        )
        return exploded_df.dropna(subset="previous")

    if _build_large_group_filter(rows, per) is None:
        return explode_lags(rows, per)
    ranged_df = _in_ranges(rows, [*per, *order]).withColumn("_lent_by", F.lit(0))
    # Copy the last rows of each range into the following ones so lags can cross range boundaries.
    overlap_df = (
        top_k(ranged_df, ["_range"], [F.desc(key) for key in [*per, *order]], max_lag)
        .withColumn("_lent_by", F.explode(F.sequence(F.lit(1), F.lit(max_lag))))
        .withColumn("_range", F.col("_range") + F.col("_lent_by"))
    )
    lagged_df = explode_lags(
        _repartition_by_range_id(ranged_df.unionByName(overlap_df.drop("rank"))),
        [*per, "_range"],
    )
    return lagged_df.filter(F.col("_lent_by") == 0).drop("_range", "_lent_by")


def split_value_ranges(
    rows: DataFrame, column: Column, count: int
) -> list[tuple[int, int]]:
    """Return up to `count` equal-width, inclusive ranges that together cover an integer column."""
    min_value, max_value = rows.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return []
    width = (max_value - min_value) // count + 1
    return [
        (start, min(start + width - 1, max_value))
        for start in range(min_value, max_value + 1, width)
    ]


def _build_large_group_filter(rows: DataFrame, per: Sequence[str]) -> Column | None:
    """Return a predicate matching all large groups, or None if there are none.

    It also matches the few small groups that share a hash bucket with a large one.
    """
    bucket = F.pmod(F.xxhash64(*per), SIZE_BUCKETS)
    bucket_sizes = rows.groupBy(bucket).count().filter(F.col("count") > MAX_WINDOW_ROWS)
    large_buckets = [bucket_id for bucket_id, _ in bucket_sizes.collect()]
    return bucket.isin(large_buckets) if large_buckets else None


def _in_ranges(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition the rows and materialize them so that each row's `_range` is stable."""
    partitioned_df = rows.repartitionByRange(get_parallelism(rows.sparkSession), *order)
    return scratch.save(partitioned_df.withColumn("_range", F.spark_partition_id()))


def _repartition_by_range_id(ranged_df: DataFrame) -> DataFrame:
    """Use `_range` as the partition ID.

    Hash partitioning would put several of the few ranges into one task and leave others idle.
    """
    return ranged_df.repartitionById(get_parallelism(ranged_df.sparkSession), "_range")
