"""Mix sources to target weights using Pfair scheduling (Baruah et al., 1996).

For a source of weight w, block j (zero-based) is released at slot floor(j / w) and has deadline
ceil((j + 1) / w). Each slot goes to the released block with the earliest deadline, so after any t
slots every source is less than one block away from w * t. With integer weights the schedule is
periodic, so one cycle is precomputed and each block's slot is derived from it arithmetically.

In a weights mapping, the key None covers all unlisted sources, including null.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmate.functions.numeric import integer_divide
from shelfmate.llm.arrays import lengths_to_offsets
from shelfmate.session import get_parallelism
from shelfmate.sources import scratch

Weights = Mapping[str | None, float]

# Weights have a resolution of about 1 / MAX_CYCLE, which bounds the size of the broadcast cycle.
MAX_CYCLE = 100_000
BLOCK_DOCS = 4

# Sources are hash-partitioned into slices for row numbering, with about this many slices per task.
SLICES_PER_TASK = 8


def pfair_cycle(shares: Sequence[int]) -> list[int]:
    """Return the source index for each slot of a cycle in which source i has `shares[i]` blocks."""
    cycle_length = sum(shares)
    pending = [(0, source, 0) for source, share in enumerate(shares) if share]
    released: list[tuple[int, int, int]] = []
    cycle = []
    for slot in range(cycle_length):
        while pending and pending[0][0] <= slot:
            _, source, block = heapq.heappop(pending)
            deadline = -(-(block + 1) * cycle_length // shares[source])
            heapq.heappush(released, (deadline, source, block))
        _, source, block = heapq.heappop(released)
        cycle.append(source)
        heapq.heappush(
            pending, ((block + 1) * cycle_length // shares[source], source, block + 1)
        )
    return cycle


def compute_damped_weights(
    docs: DataFrame, block_docs: int = BLOCK_DOCS
) -> dict[str | None, int]:
    """Compute weights that stop large sources from dominating the mixture.

    A source's weight is its block count or, if that is above average, the geometric mean of its
    block count and the average. Sources too small for one slot per cycle are pooled under None.
    """
    source_counts = scratch.save(
        docs.groupBy(F.col("source").cast("string").alias("source")).count()
    )
    total_docs = source_counts.agg(F.zeroifnull(F.sum("count"))).first()[0]
    source_key = F.when(F.col("count") * MAX_CYCLE >= 2 * total_docs, F.col("source"))
    pooled_counts = source_counts.groupBy(source_key).agg(F.sum("count")).collect()
    block_counts = {
        source: math.ceil(count / block_docs) for source, count in pooled_counts
    }
    avg_blocks = sum(block_counts.values()) / max(len(block_counts), 1)
    damped = {
        source: min(n, round(math.sqrt(n * avg_blocks)))
        for source, n in block_counts.items()
    }
    n_cycles = math.ceil(sum(damped.values()) / MAX_CYCLE)
    return {source: n // n_cycles for source, n in damped.items()}


def schedule_mixture(
    docs: DataFrame,
    weights: Weights,
    block_docs: int = BLOCK_DOCS,
    total_blocks: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return every row as a `document` struct, along with its position in the mixture.

    Each source's rows are shuffled by `seed` and split into blocks, the last of which may be
    partial. By default the mixture ends just before any source would run out. If `total_blocks` is
    set, it has that many blocks, and an exhausted source repeats its rows in a new `epoch`.

    The other columns are the source's `weight`, the `block` with its `release`, `deadline` and
    `slot`, the row's `position`, and `selected`. Rows outside the mixture are not selected and have
    a null slot and position. Deadline ties are broken by source name. Null ids, null texts and
    duplicate rows are scheduled normally, and empty input gives empty output. Weights for sources
    with no rows are ignored.
    """
    spark = docs.sparkSession
    source_names = [*sorted(name for name in weights if name is not None), None]
    indexed = _assign_source_index(docs, source_names)
    counts_by_index = dict(indexed.groupBy("lane").count().collect())
    doc_counts = np.array(
        [counts_by_index.get(index, 0) for index in range(len(source_names))]
    )
    shares = _to_integer_shares(
        [weights.get(name, 0) if n else 0 for name, n in zip(source_names, doc_counts)]
    )
    cycle_length = max(int(shares.sum()), 1)
    slots = np.argsort(pfair_cycle(shares.tolist()), kind="stable")
    share_offsets = lengths_to_offsets(shares)[:-1]
    block_counts = -(-doc_counts // block_docs)
    if total_blocks is None:
        full_cycles, remainders = np.divmod(
            block_counts[shares > 0], shares[shares > 0]
        )
        total_blocks = int(
            min(
                full_cycles * cycle_length
                + slots[share_offsets[shares > 0] + remainders],
                default=0,
            )
        )

    total_slices = SLICES_PER_TASK * get_parallelism(spark)
    source_lookup = pa.table(
        {
            "lane": np.arange(len(source_names)),
            "share": pa.array(shares, mask=shares == 0),
            "first_turn": share_offsets,
            "lane_offset": lengths_to_offsets(doc_counts)[:-1],
            "blocks": block_counts,
            "blocks_used": _blocks_per_source(shares, slots, total_blocks),
            "slices": doc_counts * total_slices // max(doc_counts.sum(), 1) + 1,
        }
    )
    slot_lookup = pa.table({"turn": np.arange(len(slots)), "cycle_slot": slots})
    numbered = _number_within_source(
        indexed.join(F.broadcast(spark.createDataFrame(source_lookup)), "lane"), seed
    )
    return _assign_slots(
        numbered, spark.createDataFrame(slot_lookup), cycle_length, block_docs
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    block_docs: int = BLOCK_DOCS,
    total_blocks: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by `schedule_mixture`, in mixture order with columns unchanged."""
    scheduled = schedule_mixture(docs, weights, block_docs, total_blocks, seed)
    return scheduled.filter("selected").orderBy("position").select("document.*")


def _to_integer_shares(weights: Sequence[float]) -> np.ndarray:
    """Convert weights to proportional integers, rounding only if the cycle would be too long."""
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("Weights must be finite and not negative.")
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights) or 1
    cycle_length = min(
        math.lcm(*((weight / total).denominator for weight in exact_weights)), MAX_CYCLE
    )
    return np.array(
        [
            max(round(weight / total * cycle_length), int(weight > 0))
            for weight in exact_weights
        ]
    )


def _blocks_per_source(
    shares: np.ndarray, slots: np.ndarray, total_blocks: int
) -> np.ndarray:
    """Count how many of the first `total_blocks` slots are assigned to each source."""
    full_cycles, remainder = divmod(total_blocks, max(len(slots), 1))
    return full_cycles * shares + np.diff(
        lengths_to_offsets(slots < remainder)[lengths_to_offsets(shares)]
    )


def _assign_source_index(
    docs: DataFrame, source_names: Sequence[str | None]
) -> DataFrame:
    """Return (document, lane), where `lane` is the source's index, or the last index if unlisted."""
    index_lookup = pa.table(
        {
            "source": pa.array(source_names, pa.string()),
            "lane": np.arange(len(source_names)),
        }
    )
    rows = docs.select(F.col("source").cast("string"), F.struct("*").alias("document"))
    indexed = rows.join(
        F.broadcast(docs.sparkSession.createDataFrame(index_lookup)), "source", "left"
    )
    return indexed.select(
        "document", F.coalesce("lane", F.lit(len(source_names) - 1)).alias("lane")
    )


def _number_within_source(indexed: DataFrame, seed: int) -> DataFrame:
    """Add a zero-based `number` per source, windowing by slice so no task gets a whole source."""
    sliced = indexed.withColumn(
        "draw", F.xxhash64(F.lit(seed), "document.doc_id", "document.text")
    )
    sliced = sliced.withColumn("slice", F.pmod("draw", "slices"))
    slice_keys = ["lane", "slice"]
    slice_sizes = (
        sliced.groupBy(*slice_keys)
        .count()
        .toArrow()
        .sort_by([(key, "ascending") for key in slice_keys])
    )
    offsets = slice_sizes.append_column(
        "offset", pa.array(lengths_to_offsets(slice_sizes["count"].to_numpy())[:-1])
    )
    rank_in_slice = F.row_number().over(
        Window.partitionBy(*slice_keys).orderBy("draw", "document.doc_id")
    )
    with_offsets = sliced.join(
        F.broadcast(indexed.sparkSession.createDataFrame(offsets)), slice_keys
    )
    return with_offsets.withColumn(
        "number", F.col("offset") - F.col("lane_offset") + rank_in_slice - 1
    )


def _assign_slots(
    numbered: DataFrame, slot_lookup: DataFrame, cycle_length: int, block_docs: int
) -> DataFrame:
    last_epoch = F.expr("greatest(0, (blocks_used - 1 - own_block) div blocks)")
    slot = F.when(
        F.col("selected"), F.expr(f"(block div share) * {cycle_length} + cycle_slot")
    )
    return (
        numbered.withColumn("own_block", integer_divide(F.col("number"), block_docs))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("block", F.expr("epoch * blocks + own_block"))
        .withColumn("selected", F.expr("block < blocks_used"))
        .withColumn("turn", F.expr("first_turn + block % share"))
        .join(F.broadcast(slot_lookup), "turn", "left")
        .select(
            "document",
            (F.zeroifnull("share") / cycle_length).alias("weight"),
            "epoch",
            "block",
            F.expr(f"(block * {cycle_length}) div share").alias("release"),
            F.expr(f"((block + 1) * {cycle_length} + share - 1) div share").alias(
                "deadline"
            ),
            slot.alias("slot"),
            (slot * block_docs + F.col("number") % block_docs).alias("position"),
            "selected",
        )
    )
