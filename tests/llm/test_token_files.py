"""Test per-document token counts in flat token files against a pure-Python reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmate.llm.token_files import count_tokens, write_token_files
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_empty_documents,
    make_edge_case_documents,
)

EOS_TOKEN_ID = 0x0102

TOKEN_FILES = {
    "ordinary": [5, 6, EOS_TOKEN_ID, 7, EOS_TOKEN_ID],
    "empty documents": [EOS_TOKEN_ID, EOS_TOKEN_ID, 5, EOS_TOKEN_ID, EOS_TOKEN_ID],
    "long 100%": [5, EOS_TOKEN_ID, *[9] * 40, EOS_TOKEN_ID, 8, EOS_TOKEN_ID],
    "cut off": [5, EOS_TOKEN_ID, *[6] * 9],
    "never ended": [5] * 7,
    "misaligned": [0x0200, 0x0001, EOS_TOKEN_ID],
    "nothing": [],
}


def expected_document_spans(name, ids):
    doc_index = start = 0
    for offset, token in enumerate(ids):
        if token == EOS_TOKEN_ID:
            yield name, doc_index, start, offset - start, True
            doc_index, start = doc_index + 1, offset + 1
    if start < len(ids):
        yield name, doc_index, start, len(ids) - start, False


@pytest.mark.parametrize(
    ("id_bytes", "block_tokens"), [(2, 1), (2, 3), (4, 5), (2, 1_000)]
)
def test_document_spans_are_independent_of_block_size(
    spark, tmp_path, id_bytes, block_tokens
):
    for name, ids in TOKEN_FILES.items():
        trailing_byte = b"\x02" if name == "cut off" else b""
        (tmp_path / name).write_bytes(
            np.array(ids, f"<u{id_bytes}").tobytes() + trailing_byte
        )
    actual = count_tokens(spark, str(tmp_path), EOS_TOKEN_ID, id_bytes, block_tokens)
    expected = [
        row
        for name, ids in TOKEN_FILES.items()
        for row in expected_document_spans(name, ids)
    ]
    assert_rows_equal(
        actual.withColumn("file", F.substring_index("file", "/", -1)), expected
    )


def test_edge_case_rows_are_written_and_counted(
    spark, tmp_path, tokenizer, expected_ids
):
    output_dir = tmp_path / "tokens"
    eos_id = tokenizer.size
    write_token_files(
        make_edge_case_documents(spark), str(output_dir), tokenizer, eos_id
    )
    encoded = [expected_ids(text) for _, text, _, _ in EDGE_CASE_ROWS]
    written = b"".join(part.read_bytes() for part in sorted(output_dir.glob("part-*")))
    assert np.frombuffer(written, "<u2").tolist() == [
        i for ids in encoded for i in [*ids, eos_id]
    ]
    counts = count_tokens(spark, str(output_dir), eos_id, block_tokens=10_000)
    assert_rows_equal(counts.select("n_tokens"), [(len(ids),) for ids in encoded])


def test_empty_input(spark, tmp_path, tokenizer):
    write_token_files(
        make_empty_documents(spark), str(tmp_path / "tokens"), tokenizer, tokenizer.size
    )
    assert count_tokens(spark, str(tmp_path / "tokens"), tokenizer.size).isEmpty()


def test_rejects_end_id_already_in_vocabulary(spark, tmp_path, tokenizer):
    with pytest.raises(ValueError, match="ordinary token"):
        write_token_files(
            make_empty_documents(spark), str(tmp_path / "tokens"), tokenizer, end_id=0
        )
