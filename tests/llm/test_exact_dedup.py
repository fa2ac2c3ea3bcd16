"""Tests for the cuckoo filter, the digest index built on it, and exact deduplication."""

from hashlib import sha256

import pytest

from shelfmate.llm import queries, queries_sql
from shelfmate.llm.cuckoo import CuckooFilter
from shelfmate.llm.exact_dedup import (
    DigestIndex,
    Shard,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.comparing import assert_rows_equal, make_df, make_sql_parity_check
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_unchanged_rows,
    make_documents,
    make_empty_documents,
    make_edge_case_documents,
)


def digest(text):
    return sha256(str(text).encode()).digest()


def make_dedup_entry(text):
    return {
        "digest": digest(text),
        "content": str(text).encode(),
        "keep_id": 1,
        "copies": 1,
    }


@pytest.fixture
def shard():
    populated_shard = Shard()
    for n in range(3_000):
        populated_shard.insert(make_dedup_entry(n))
    return populated_shard


def test_filter_has_no_false_negatives_and_few_false_positives():
    keys = [digest(n) for n in range(5_000)]
    reloaded = CuckooFilter(bytes(CuckooFilter.of(keys)))
    for key in keys[::2]:
        reloaded.remove(key)
    assert all(key in reloaded for key in keys[1::2])
    assert sum(key in reloaded for key in keys[::2]) <= 3


def test_overflow_rebuilds_larger_filter_from_stored_keys(shard):
    assert Shard().filter.buckets < shard.filter.buckets <= 2_048
    assert all(key in shard.filter for key in shard.entries)


def test_false_positive_is_not_deleted_or_treated_as_duplicate(shard):
    false_positive = next(n for n in range(3_000, 10**6) if digest(n) in shard.filter)
    shard.delete(make_dedup_entry(false_positive))
    assert all(key in shard.filter for key in shard.entries)
    shard.insert(make_dedup_entry(false_positive))
    assert len(shard.entries) == 3_001


def test_digest_match_is_verified_against_stored_text(shard):
    # Real texts do not collide, so corrupt this entry to simulate a hash collision.
    with pytest.raises(ValueError, match="another text"):
        shard.insert(make_dedup_entry(7) | {"content": b"other"})


def test_persisted_index_supports_inserts_and_deletes(spark, tmp_path):
    DigestIndex.of(make_documents(spark, ["a", "b", "a"]), shards=5).write(
        str(tmp_path / "index")
    )
    new_docs = make_df(
        spark, "doc_id bigint, text string", [(7, "b"), (-1, "a"), (9, "c")]
    )
    index = DigestIndex.read(spark, str(tmp_path / "index"))
    updated = index.delete(make_documents(spark, ["a", "unknown"])).insert(new_docs)
    assert_rows_equal(
        updated.groups(),
        [(digest("a"), -1, 1), (digest("b"), 7, 2), (digest("c"), 9, 1)],
    )


def test_texts_are_not_normalised_and_skewed_group_is_not_split(spark, as_if_large):
    texts = ["é", "é", "É", "é ", *["same"] * 5_000]
    deduped_df = (
        find_exact_duplicates(make_documents(spark, texts))
        .filter("kept")
        .select("keep_id", "group_size")
    )
    assert_rows_equal(deduped_df, [(0, 1), (1, 1), (2, 1), (3, 1), (5_003, 5_000)])


def test_edge_case_rows(spark):
    result_df = find_exact_duplicates(make_edge_case_documents(spark))
    assert result_df.count() == len(EDGE_CASE_ROWS)
    assert_rows_equal(
        result_df.filter("NOT kept"),
        [
            (1, 1, 2, False, digest(EDGE_CASE_ROWS[0][1]).hex()),
            (5, 6, 2, False, digest("").hex()),
        ],
    )
    assert_unchanged_rows(
        drop_exact_duplicates(make_edge_case_documents(spark)),
        EDGE_CASE_ROWS[1:5] + EDGE_CASE_ROWS[6:],
    )


def test_empty_input(spark):
    assert find_exact_duplicates(make_empty_documents(spark)).isEmpty()


def test_matches_reference_sql(spark, medium_shop):
    make_sql_parity_check(queries.exact_copies, queries_sql.EXACT_DUPLICATES_SQL)(
        spark, medium_shop
    )
