"""Byte-pair encoding (BPE) merges using a segment tree over byte positions.

Leaf p stores `rank << 32 | p` for the token pair starting at byte p, and each internal node stores
the minimum of its children, so the root identifies the leftmost lowest-rank pair. A merge updates
three leaves: those of the merged token, the removed right token and the preceding active token.
"""

from __future__ import annotations

from array import array

import numpy as np

from shelfmate.llm.arrays import splitmix64

# Sentinel for the rank of an unmergeable pair, and for a position where no token starts.
NO_TOKEN = (1 << 30) - 1
POSITION_MASK = (1 << 32) - 1
NO_PAIR = NO_TOKEN << 32


class PairRanks:
    """Linear-probing hash table from `left << 32 | right` to the rank (id) of the merged token."""

    def __init__(self, ranks: dict[int, int]) -> None:
        self.by_key = ranks
        self._mask = (4 << len(ranks).bit_length()) - 1
        self._keys = np.full(self._mask + 1, -1, np.int64)
        self._ranks = np.full(self._mask + 1, NO_TOKEN, np.int32)
        initial_slots = self._homes(np.fromiter(ranks, np.int64, len(ranks))).tolist()
        for slot, (key, rank) in zip(initial_slots, ranks.items()):
            while self._keys[slot] >= 0:
                slot = (slot + 1) & self._mask
            self._keys[slot], self._ranks[slot] = key, rank

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or NO_TOKEN if it cannot be merged."""
        keys = left << 32 | right
        slots = self._homes(keys)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
            slots[pending] = (slots[pending] + 1) & self._mask
        return self._ranks[slots].astype(np.int64)

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return splitmix64(keys.view(np.uint64)).view(np.int64) & self._mask


def merge_batch(pieces: np.ndarray, ranks: PairRanks) -> np.ndarray:
    """Merge short pieces as a vectorized batch, one tree each, and return the token per position.

    Each row holds a piece's byte tokens, padded to a power of two with at least one NO_TOKEN.
    """
    n_pieces, width = pieces.shape
    tokens = pieces.astype(np.int64).ravel()
    positions = np.arange(n_pieces * width)
    next_pos, prev_pos = positions + 1, positions - 1
    trees = np.full((n_pieces, 2 * width), NO_PAIR)
    pair_starts = np.flatnonzero((tokens[:-1] != NO_TOKEN) & (tokens[1:] != NO_TOKEN))
    leaves = ranks.of(tokens[pair_starts], tokens[pair_starts + 1]) << 32 | pair_starts
    trees[pair_starts // width, width + pair_starts % width] = leaves
    for level in reversed(range(width.bit_length() - 1)):
        children = trees[:, 2 << level : 4 << level]
        trees[:, 1 << level : 2 << level] = np.minimum(
            children[:, ::2], children[:, 1::2]
        )
    nodes = trees.ravel()

    def update_leaves(position: np.ndarray, value: np.ndarray | int) -> None:
        column = position & (width - 1)
        tree_offset = 2 * (position - column)
        node = width + column
        nodes[tree_offset + node] = value
        for _ in range(width.bit_length() - 1):
            value = np.minimum(value, nodes[tree_offset + (node ^ 1)])
            node >>= 1
            nodes[tree_offset + node] = value

    roots = np.arange(n_pieces) * 2 * width + 1
    while len(roots := roots[nodes[roots] < NO_PAIR]):
        best_pairs = nodes[roots]
        left = best_pairs & POSITION_MASK
        right = next_pos[left]
        tokens[left], tokens[right] = best_pairs >> 32, NO_TOKEN
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        update_leaves(right, NO_PAIR)
        for changed in (left, prev_pos[left[left & (width - 1) > 0]]):
            update_leaves(
                changed,
                ranks.of(tokens[changed], tokens[next_pos[changed]]) << 32 | changed,
            )
    return tokens.reshape(n_pieces, width)


def merge_single(piece: np.ndarray, ranks: PairRanks) -> np.ndarray:
    """Scalar version of `merge_batch` for one unpadded piece that is too long to batch."""
    size = len(piece)
    width = 1 << size.bit_length()
    tokens = array("q", np.append(piece, NO_TOKEN).astype(np.int64).tobytes())
    next_pos = array("q", range(1, size + 2))
    prev_pos = array("q", range(-1, size))
    nodes = array("q", [NO_PAIR]) * (2 * width)

    def update_leaf(position: int) -> None:
        rank = ranks.by_key.get(tokens[position] << 32 | tokens[next_pos[position]])
        value = NO_PAIR if rank is None else rank << 32 | position
        node = width + position
        while node and nodes[node] != value:
            nodes[node] = value
            value = min(value, nodes[node ^ 1])
            node >>= 1

    for position in range(size):
        update_leaf(position)
    while nodes[1] < NO_PAIR:
        left = nodes[1] & POSITION_MASK
        right = next_pos[left]
        tokens[left], tokens[right] = nodes[1] >> 32, NO_TOKEN
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        update_leaf(right)
        update_leaf(left)
        if left:
            update_leaf(prev_pos[left])
    return np.frombuffer(tokens, np.int64)[:size]
