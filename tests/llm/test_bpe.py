"""Tests for BPE parity with tiktoken and lossless round trips."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmate.llm import bpe, queries
from tests.comparing import assert_rows_equal, make_df, run_query
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_empty_documents,
    make_edge_case_documents,
)

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}

TEXT_STRATEGY = st.one_of(
    st.text(),
    st.text("ab 's\n\t\x1c 9é!", max_size=60),
    st.text("aethn", min_size=100, max_size=400),
)


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_token_ids_match_tiktoken_and_round_trip(tokenizer, expected_ids, texts):
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [chunk.tolist() for chunk in np.split(ids, offsets[1:-1])] == list(
        map(expected_ids, texts)
    )
    assert tokenizer.decode(ids, offsets).to_pylist() == [
        text.encode() for text in texts
    ]


def test_unicode_character_classes_match_tiktoken(tokenizer, expected_ids):
    # Cover every Unicode plane that has letters. Pre-tokenization groups the apostrophe with a
    # preceding symbol, but with the "s" when it follows a letter or digit.
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    assert np.array_equal(tokenizer.encode(pa.array([text]))[0], expected_ids(text))


@pytest.mark.parametrize("length", [3, 7, 127, 129, 1_001])
def test_equal_pairs_merge_left_to_right(length):
    ids, _ = bpe.Tokenizer(BYTE_VOCAB | {b"aa": 256}).encode(pa.array(["a" * length]))
    assert ids.tolist() == [256] * (length // 2) + [ord("a")]


def test_lowest_rank_merges_first_and_exact_vocab_match_skips_merges():
    small_tokenizer = bpe.Tokenizer(BYTE_VOCAB | {b"bc": 256, b"ab": 257, b"xyz": 258})
    assert small_tokenizer.encode(pa.array(["abc", "xyz"]))[0].tolist() == [
        ord("a"),
        256,
        258,
    ]


@pytest.mark.parametrize("id_bytes", [None, 2])
def test_edge_case_rows(spark, tokenizer, expected_ids, id_bytes):
    encoded_df = bpe.encode(make_edge_case_documents(spark), tokenizer, id_bytes)
    result_rows = bpe.decode(encoded_df, tokenizer, id_bytes).collect()
    assert len(result_rows) == len(EDGE_CASE_ROWS)
    for row in result_rows:
        ids = (
            np.frombuffer(row.token_ids, "<u2").tolist() if id_bytes else row.token_ids
        )
        assert ids == expected_ids(row.text) and row.n_tokens == len(ids)
        assert row.decoded == (row.text or "").encode()


@pytest.mark.parametrize("id_bytes", [None, 2])
def test_round_trip_matches_encode_then_decode_in_one_udf_pass(
    spark, tokenizer, id_bytes
):
    docs = make_edge_case_documents(spark)
    expected_df = bpe.decode(bpe.encode(docs, tokenizer, id_bytes), tokenizer, id_bytes)
    result_df = bpe.round_trip(docs, tokenizer, id_bytes)
    assert (
        result_df._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython")
        == 1
    )
    assert (
        result_df.schema == expected_df.schema
        and result_df.collect() == expected_df.collect()
    )


def test_unknown_and_null_ids_decode_to_null(spark, tokenizer):
    df = make_df(
        spark,
        "n int, token_ids array<int>",
        enumerate([[64], [], None, [None], [10**6]]),
    )
    decoded_df = bpe.decode(df, tokenizer).select("n", "decoded")
    assert_rows_equal(decoded_df, enumerate([b"a", b"", None, None, None]))


def test_empty_input(spark, tokenizer):
    assert bpe.decode(
        bpe.encode(make_empty_documents(spark), tokenizer), tokenizer
    ).isEmpty()
    assert bpe.round_trip(make_empty_documents(spark), tokenizer).isEmpty()


def test_rejects_id_width_too_small_for_vocab(spark, tokenizer):
    with pytest.raises(ValueError, match="do not fit"):
        bpe.encode(make_empty_documents(spark), tokenizer, id_bytes=1)


def test_document_digests_match_reference(spark, small_shop, expected_ids):
    def make_expected_row(doc_id, text):
        ids = np.array(expected_ids(text), "<u4")
        return (
            doc_id,
            len(ids),
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    rows = run_query(small_shop, "SELECT doc_id, coalesce(text, '') FROM documents")
    assert_rows_equal(
        queries.token_round_trips(spark, small_shop),
        [make_expected_row(*row) for row in rows],
    )
