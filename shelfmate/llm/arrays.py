"""Array helpers for code that runs inside tasks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TokenizedTexts(NamedTuple):
    """The words of several texts. Text i has `codes[offsets[i]:offsets[i + 1]]` of `distinct`."""

    offsets: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts, none of them null, at ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    present = codes != encoded.dictionary.index("").as_py()
    return TokenizedTexts(
        lengths_to_offsets(present)[lists.offsets.to_numpy()],
        codes[present],
        encoded.dictionary,
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs over which all keys stay the same."""
    starts = np.zeros(len(keys[0]) + 1, bool)
    starts[[0, -1]] = True
    for key in keys:
        starts[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(starts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: unsigned 64-bit numbers to evenly spread ones, one to one."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value per run, holding the run's numbers as they lie in memory."""
    ends = pa.array(np.asarray(offsets) * values.itemsize).cast(pa.int32())
    buffers = [None, ends.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, buffers)


def from_binary(
    column: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a binary or string column, end to end, and the offsets of its values."""
    large = column.cast(pa.large_binary())
    _, ends, data = large.buffers()
    ends = np.frombuffer(ends, np.int64)[large.offset : large.offset + len(large) + 1]
    values = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]].view(dtype)
    return values, (ends - ends[0]) // values.itemsize


def pack_buckets(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per `bucket`, with its share of each column as a binary value.

    A number then crosses a shuffle as its own few bytes instead of as a row.
    """
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    ordered = buckets[order]
    bounds = run_offsets(ordered)
    packed = {
        name: to_binary(values[order], bounds) for name, values in columns.items()
    }
    return pa.record_batch({"bucket": ordered[bounds[:-1]].astype(np.int32), **packed})


def unpack_buckets(
    batches: list[pa.RecordBatch], **dtypes: np.dtype | str
) -> list[np.ndarray]:
    """The numbers of each named column of packed rows, end to end."""
    return [
        np.concatenate([from_binary(batch[name], dtype)[0] for batch in batches])
        for name, dtype in dtypes.items()
    ]
