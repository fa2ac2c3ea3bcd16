"""Shuffle-free byte-level BPE encoding and decoding using a merge rank file.

Each batch of texts is pre-tokenized into pieces, and each distinct piece is merged only once
(see `merge_tree`).
"""

from __future__ import annotations

import base64
import os
from collections.abc import Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.llm.arrays import from_binary, lengths_to_offsets, to_binary
from shelfmate.llm.merge_tree import NO_TOKEN, PairRanks, merge_batch, merge_single
from shelfmate.llm.tasks import sanitize_text, with_arrow_columns

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenizer used to train the rank files: contractions, words, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that became letters or digits after Unicode 16. Tiktoken splits them as symbols, and
# matching that keeps token ids stable across `regex` versions.
NEWER_UNICODE_LETTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD-A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EEE 11B0A 11DB0-11DF1 1246F 12475-1247F 12550-12686
    16EA0-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-3FC3F
"""
NEWER_LETTER_PATTERN = (
    "[" + regex.sub(r"\s*(\w+)\s*", r"\\x{\1}", NEWER_UNICODE_LETTERS) + "]"
)
NONCHARACTER = "\uffff"

# Pieces shorter than one of these widths are padded to it and merged in vectorized batches of
# up to POSITIONS_PER_BATCH byte positions.
TREE_WIDTHS = (4, 8, 16, 32, 64, 128)
POSITIONS_PER_BATCH = 1 << 16


class Tokenizer:
    """Byte-level BPE tokenizer. Every byte is a token, and a token's id is its merge rank."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.size = max(tokens_by_id) + 1
        self._tokens = pa.array(map(tokens_by_id.get, range(self.size)), pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pattern = regex.compile(pattern)
        self._pairs = PairRanks(
            {
                ranks[token[:split]] << 32 | ranks[token[split:]]: rank
                for token, rank in ranks.items()
                for split in range(1, len(token))
                if token[:split] in ranks and token[split:] in ranks
            }
        )

    @classmethod
    def read(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Load a file with one base64 token and rank per line, by default from $TOKENIZER_DIR."""
        rank_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        lines = filter(None, map(bytes.split, rank_file.read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets."""
        has_newer_letters = pc.match_substring_regex(
            texts, NEWER_LETTER_PATTERN
        ).to_pylist()
        matches = map(self._split, texts.to_pylist(), has_newer_letters)
        pieces_per_text = [
            pa.array(text_pieces, pa.string()) for text_pieces in matches
        ]
        pieces = pa.concat_arrays(pieces_per_text).cast(pa.binary()).dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        ids, piece_offsets = from_binary(encoded, np.int32)
        return (
            ids,
            piece_offsets[
                lengths_to_offsets(
                    [len(text_pieces) for text_pieces in pieces_per_text]
                )
            ],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence to bytes, or to null if it has an out-of-vocabulary id."""
        in_range = (ids >= 0) & (ids < self.size)
        tokens = self._tokens.take(pa.array(ids, mask=~in_range))
        data, token_offsets = from_binary(tokens, np.uint8)
        unknown_positions = np.flatnonzero(
            tokens.is_null().to_numpy(zero_copy_only=False)
        )
        has_unknown_id = np.diff(np.searchsorted(unknown_positions, offsets)) > 0
        return pc.if_else(has_unknown_id, None, to_binary(data, token_offsets[offsets]))

    def _split(self, text: str, has_newer_letters: bool) -> list[str]:
        if not has_newer_letters:
            return self._pattern.findall(text, concurrent=False)
        masked = pc.replace_substring_regex(
            text, NEWER_LETTER_PATTERN, NONCHARACTER
        ).as_py()
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        data, offsets = from_binary(pieces, np.uint8)
        starts, lengths = offsets[:-1], np.diff(offsets)
        tokens = self._byte_ids[data]

        # A piece in the vocabulary becomes a single token, even if no merge sequence produces it.
        piece_ids = pc.index_in(pieces, self._tokens).fill_null(NO_TOKEN).to_numpy()
        pending = piece_ids == NO_TOKEN
        tokens[np.repeat(~pending, lengths)] = NO_TOKEN
        tokens[starts[~pending]] = piece_ids[~pending]

        for width in TREE_WIDTHS:
            piece_indices = np.flatnonzero(pending & (lengths < width))
            pending[piece_indices] = False
            batch_size = POSITIONS_PER_BATCH // width
            for batch_start in range(0, len(piece_indices), batch_size):
                batch_indices = piece_indices[
                    batch_start : batch_start + batch_size, None
                ]
                valid_mask = np.arange(width) < lengths[batch_indices]
                positions = (starts[batch_indices] + np.arange(width))[valid_mask]
                padded = np.full(valid_mask.shape, NO_TOKEN)
                padded[valid_mask] = tokens[positions]
                tokens[positions] = merge_batch(padded, self._pairs)[valid_mask]
        for start, end in zip(starts[pending], offsets[1:][pending]):
            tokens[start:end] = merge_single(tokens[start:end], self._pairs)
        is_token = tokens != NO_TOKEN
        return to_binary(tokens[is_token], lengths_to_offsets(is_token)[offsets])


def encode(
    docs: DataFrame, tokenizer: Tokenizer, id_bytes: int | None = None
) -> DataFrame:
    """Tokenize `text` into `token_ids` and `n_tokens`, without truncation or special tokens.

    The ids are an array or, if `id_bytes` is set, a binary value of little-endian unsigned integers
    of that width. Null text is treated as empty and yields no ids. Among pairs of equal rank, the
    leftmost merges first. All rows are preserved, and existing output columns are overwritten.
    """
    encode_fn = partial(_encode_batch, tokenizer, id_bytes)
    return with_arrow_columns(
        docs, [sanitize_text()], encode_fn, _encoded_schema(tokenizer, id_bytes)
    )


def decode(
    df: DataFrame, tokenizer: Tokenizer, id_bytes: int | None = None
) -> DataFrame:
    """Decode `token_ids`, in either `encode` format, adding or replacing binary column `decoded`.

    The result is null if `token_ids` is null or contains a null or out-of-vocabulary id.
    """

    def decode_fn(encoded: pa.Array) -> list[pa.Array]:
        return [_decode_batch(tokenizer, id_bytes, encoded)]

    return with_arrow_columns(df, [F.col("token_ids")], decode_fn, "decoded binary")


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, id_bytes: int | None = None
) -> DataFrame:
    """Apply `encode` and then `decode`, using one Python worker per task instead of two."""

    def round_trip_fn(texts: pa.Array) -> list:
        encoded, n_tokens = _encode_batch(tokenizer, id_bytes, texts)
        return [encoded, n_tokens, _decode_batch(tokenizer, id_bytes, encoded)]

    schema = f"{_encoded_schema(tokenizer, id_bytes)}, decoded binary"
    return with_arrow_columns(docs, [sanitize_text()], round_trip_fn, schema)


def _encoded_schema(tokenizer: Tokenizer, id_bytes: int | None) -> str:
    if id_bytes and tokenizer.size > 256**id_bytes:
        raise ValueError(f"{tokenizer.size} ids do not fit into {id_bytes} bytes each.")
    return f"token_ids {'binary' if id_bytes else 'array<int>'}, n_tokens long"


def _encode_batch(
    tokenizer: Tokenizer, id_bytes: int | None, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    ids, offsets = tokenizer.encode(texts)
    if id_bytes:
        return to_binary(ids.astype(f"<u{id_bytes}"), offsets), np.diff(offsets)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids), np.diff(
        offsets
    )


def _decode_batch(
    tokenizer: Tokenizer, id_bytes: int | None, encoded: pa.Array
) -> pa.Array:
    if id_bytes:
        ids, offsets = from_binary(encoded, f"<u{id_bytes}")
    else:
        ids = encoded.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(encoded.value_lengths().fill_null(0).to_numpy())
    return pc.if_else(encoded.is_valid(), tokenizer.decode(ids, offsets), None)
