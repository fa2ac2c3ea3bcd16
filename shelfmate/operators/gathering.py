"""Fused join and aggregation for sparse matrix products, where the join dwarfs inputs and output.

A plain join followed by a groupBy would shuffle every intermediate term. Here all terms of an
output row are produced in the same task, so they can be summed and ranked without a shuffle.

The key that identifies an output row is called its owner. Each task processes a block of owners and
receives each right row once, however many of them join to it. Owners with overlapping results are
co-located in the same block, which limits the replication of right rows across blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmate.functions.numeric import integer_divide
from shelfmate.operators.joins import (
    LookupJoiner,
    SaltingPlan,
    broadcast_join,
    find_skewed_keys,
    count_rows_per_key,
    prefilter_by_join_keys,
    pair_join,
    self_join_sides,
    salted_join,
)
from shelfmate.session import fits_broadcast
from shelfmate.sources import scratch

# Maximum number of right rows packed into one array for the shuffle.
ROWS_PER_PACKET = 1_000

# Owners with more left rows than this are treated as skewed and aggregated across many tasks.
LARGE_OWNER = 500

# Related owners are co-located until their load exceeds this fraction of the mean block load.
MAX_BLOCK_SHARE = 0.25

BLOCK_COLUMN = "_block"


def join_aggregate(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    owner_col: str,
    aggregate: Callable[[DataFrame], DataFrame],
    size_proxy: DataFrame | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Compute `aggregate(left.join(right, on))`, where `aggregate` groups by the left `owner_col`.

    Group by `owner_grouping_keys` in `aggregate` to avoid a shuffle. The first non-key column of
    `right` should be the output matrix's column index: owners that join to the same values of it
    are considered related. If `right` is expensive to read, pass a `size_proxy` with all of its
    keys to use for size estimates. Within a block, joined rows are produced sorted by the left
    columns in `order`, if any, and then by owner.
    """
    sizing_df = right if size_proxy is None else size_proxy
    if fits_broadcast(sizing_df):
        return aggregate(
            broadcast_join(left.drop(BLOCK_COLUMN), right, on, [owner_col])
        )
    owner_stats = (
        count_rows_per_key(left, [owner_col])
        if BLOCK_COLUMN in left.columns
        else _owner_stats(left, [owner_col], on)
    )
    skewed_owners = find_skewed_keys(
        owner_stats.select(owner_col, "key_rows"), LARGE_OWNER
    )
    unskewed_left = (
        left if skewed_owners is None else left.join(skewed_owners, owner_col, "anti")
    )
    key_stats = _join_key_stats(
        unskewed_left, prefilter_by_join_keys(sizing_df, left, on), on
    )
    salting = SaltingPlan.for_sizes(key_stats, on)
    if BLOCK_COLUMN not in left.columns:
        unskewed_owners = (
            owner_stats
            if skewed_owners is None
            else owner_stats.join(skewed_owners, owner_col, "anti")
        )
        unskewed_left = _add_block_column(
            unskewed_left,
            _assign_anchors(unskewed_owners, key_stats, on),
            [owner_col],
            salting.tasks,
        )
    joined = _join_packed(
        unskewed_left,
        prefilter_by_join_keys(right, left, on),
        salting,
        owner_col,
        order,
    )
    aggregated = aggregate(joined).drop(BLOCK_COLUMN)
    if skewed_owners is None:
        return aggregated
    skewed_left = scratch.save(
        left.drop(BLOCK_COLUMN).join(skewed_owners, owner_col, "semi")
    )
    return aggregated.unionByName(
        aggregate(
            pair_join(prefilter_by_join_keys(right, skewed_left, on), skewed_left, on)
        )
    )


def self_join_aggregate(
    df: DataFrame,
    owner_cols: Sequence[str],
    member_col: str,
    aggregate: Callable[[DataFrame], DataFrame],
    by: Sequence[str],
    **aliases: str,
) -> DataFrame:
    """Compute `aggregate(self_join(df, owner_cols, **aliases))`, where `aggregate` sums per `by` key.

    Owners with the same `member_col` values tend to share a block. `aggregate` should group by
    `owner_grouping_keys`, so that their common pairs are pre-aggregated to one row per block. The
    partial sums are then range-partitioned on `by` and merged, which co-locates similar keys and
    splits large key ranges across partitions.
    """
    left, right = self_join_sides(df, owner_cols, **aliases)
    if fits_broadcast(right):
        return aggregate(broadcast_join(left, right, owner_cols, left.columns))
    owner_stats = _owner_stats(df.dropna(subset=owner_cols), owner_cols, [member_col])
    n_rows = F.col("key_rows")
    key_sizes = owner_stats.select(
        *owner_cols, n_rows.alias("_left_rows"), n_rows.alias("_right_rows")
    )
    salting = SaltingPlan.for_sizes(key_sizes, owner_cols)
    skewed_owners = None if salting.parts is None else F.broadcast(salting.parts)

    def exclude_skewed(table: DataFrame) -> DataFrame:
        return (
            table
            if skewed_owners is None
            else table.join(skewed_owners, list(owner_cols), "anti")
        )

    owner_loads = owner_stats.select(
        *owner_cols, F.col("_lead").alias("_anchor"), (n_rows**2).alias("_load")
    )
    with_blocks = _add_block_column(
        exclude_skewed(df), exclude_skewed(owner_loads), owner_cols, salting.tasks
    )
    block_left, block_right = self_join_sides(
        with_blocks.repartitionById(salting.tasks, BLOCK_COLUMN),
        [*owner_cols, BLOCK_COLUMN],
        **aliases,
    )
    partial_sums = aggregate(
        block_left.join(block_right.hint("merge"), [*owner_cols, BLOCK_COLUMN])
    ).drop(BLOCK_COLUMN)
    if skewed_owners is not None:
        skewed_sides = (
            side.join(skewed_owners, list(owner_cols), "semi") for side in (left, right)
        )
        partial_sums = partial_sums.unionByName(
            aggregate(salted_join(salting, *skewed_sides))
        )
    sum_exprs = (F.sum(name).alias(name) for name in partial_sums.drop(*by).columns)
    return (
        partial_sums.repartitionByRange(salting.tasks, *by).groupBy(*by).agg(*sum_exprs)
    )


def owner_grouping_keys(df: DataFrame, owner_col: str) -> list[str]:
    """Return the owner column plus the block column, if present, so Spark reuses the partitioning."""
    return [owner_col, BLOCK_COLUMN] if BLOCK_COLUMN in df.columns else [owner_col]


def assign_blocks(
    left: DataFrame, right: DataFrame, on: Sequence[str], owner_col: str
) -> DataFrame:
    """Precompute the left rows' blocks, for reuse in `join_aggregate` with tables like `right`."""
    key_stats = _join_key_stats(left, right, on)
    joiner = LookupJoiner(
        key_stats.select(*on, F.col("_left_rows").alias("key_rows")), on
    )
    matched_keys = key_stats.filter(F.col("_right_rows") > 0).select(*on)
    matched_left = joiner.join(left.dropna(subset=on), matched_keys, "semi").select(
        *left.columns
    )
    owner_loads = _assign_anchors(_owner_stats(left, [owner_col], on), key_stats, on)
    return scratch.save(
        _add_block_column(
            matched_left,
            owner_loads,
            [owner_col],
            SaltingPlan.for_sizes(key_stats, on).tasks,
        )
    )


def _join_key_stats(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Materialize each join key's row count per side and a MinHash of its right values (`_anchor`)."""
    value_hash = F.hash(right.drop(*on).columns[0]).alias("_anchor")
    combined = left.select(*on).unionByName(
        right.select(*on, value_hash), allowMissingColumns=True
    )
    key_stats = combined.groupBy(*on).agg(
        F.count_if(F.isnull("_anchor")).alias("_left_rows"),
        F.count("_anchor").alias("_right_rows"),
        F.min("_anchor").alias("_anchor"),
    )
    return scratch.save(key_stats.dropna(subset=on).filter(F.col("_left_rows") > 0))


def _owner_stats(
    df: DataFrame, owner_cols: Sequence[str], on: Sequence[str]
) -> DataFrame:
    """Materialize each owner's row count and a MinHash of its keys (`_lead`)."""
    agg_exprs = F.count("*").alias("key_rows"), F.min(F.hash(*on)).alias("_lead")
    return scratch.save(df.groupBy(*owner_cols).agg(*agg_exprs))


def _assign_anchors(
    owner_stats: DataFrame, key_stats: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Materialize each owner's `_anchor`, looked up by `_lead`, and estimated join size (`_load`)."""
    n_joined_rows = F.sum(F.col("_left_rows").cast("double") * F.col("_right_rows"))
    mean_fanout = (
        key_stats.agg(F.try_divide(n_joined_rows, F.sum("_left_rows"))).first()[0]
        or 0.0
    )
    # Key hashes can collide, so group by hash to give each owner exactly one anchor.
    hash_stats = key_stats.groupBy(F.hash(*on).alias("_lead")).agg(
        F.min("_anchor").alias("_anchor"),
        F.max("_right_rows").alias("_load"),
        F.sum("_left_rows").alias("key_rows"),
    )
    joiner = LookupJoiner(hash_stats.select("_lead", "key_rows"), ["_lead"])
    estimates = {
        "_anchor": F.coalesce("_anchor", "_lead"),
        "_load": F.col("key_rows") * F.greatest("_load", F.lit(mean_fanout)),
    }
    joined = joiner.join(owner_stats, hash_stats.drop("key_rows"), "left")
    return scratch.save(joined.withColumns(estimates).drop("_lead", "key_rows"))


def _add_block_column(
    df: DataFrame, owner_loads: DataFrame, owner_cols: Sequence[str], blocks: int
) -> DataFrame:
    """Add each owner's block by hashing its anchor, salting skewed anchors across several blocks."""
    max_anchor_load = (
        int(
            MAX_BLOCK_SHARE * (owner_loads.agg(F.sum("_load")).first()[0] or 0) / blocks
        )
        + 1
    )
    anchor_loads = owner_loads.groupBy("_anchor").agg(F.sum("_load").alias("key_rows"))
    block_id = F.pmod(F.xxhash64("_anchor"), blocks)
    if (skewed_anchors := find_skewed_keys(anchor_loads, max_anchor_load)) is not None:
        owner_loads = owner_loads.join(skewed_anchors, "_anchor", "left")
        n_salts = F.coalesce(F.ceil(F.col("key_rows") / max_anchor_load), F.lit(1))
        block_id = (
            block_id + F.pmod(F.xxhash64(*owner_cols), F.least(n_salts, F.lit(blocks)))
        ) % blocks
    owner_blocks = owner_loads.select(
        *owner_cols, block_id.cast("int").alias(BLOCK_COLUMN)
    )
    # Rows with a null owner never match the join, so they all default to block 0.
    joined = df.join(owner_blocks.hint("merge"), list(owner_cols), "left")
    return joined.select(*df.columns, F.zeroifnull(BLOCK_COLUMN).alias(BLOCK_COLUMN))


def _join_packed(
    left: DataFrame,
    right: DataFrame,
    salting: SaltingPlan,
    owner_col: str,
    order: Sequence[str],
) -> DataFrame:
    """Join by shuffling the right rows to each left block as packed arrays and exploding them there.

    Processing one owner at a time keeps the running sums in the CPU cache.
    """
    on = salting.on
    left_cols = left.drop(*on, BLOCK_COLUMN).columns
    right_cols = right.drop(*on).columns
    packed_left = (
        salting.spread(salting.left(left, by=[BLOCK_COLUMN]))
        .groupBy(*salting.keys, BLOCK_COLUMN)
        .agg(_pack_rows(left_cols).alias("_askers"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*salting.keys).orderBy(*right_cols)
    )
    packed_right = (
        salting.spread(salting.right(right))
        .withColumn("_number", integer_divide(row_number - 1, ROWS_PER_PACKET))
        .groupBy(*salting.keys, "_number")
        .agg(_pack_rows(right_cols).alias("_packet"))
    )
    return (
        salting.join(packed_left, packed_right)
        .repartitionById(salting.tasks, BLOCK_COLUMN)
        .select(*on, BLOCK_COLUMN, "_packet", _unpack_rows("_askers", left_cols))
        .sortWithinPartitions(*order, owner_col)
        .select(*left.columns, _unpack_rows("_packet", right_cols))
    )


def _pack_rows(fields: Sequence[str]) -> Column:
    """Aggregate a group's rows into a struct of arrays, which is smaller than an array of structs."""
    rows = F.collect_list(F.struct(*fields))
    return F.struct(*(rows[name].alias(name) for name in fields))


def _unpack_rows(packed_col: str, fields: Sequence[str]) -> Column:
    return F.inline(
        F.arrays_zip(*(F.col(packed_col)[name].alias(name) for name in fields))
    )
