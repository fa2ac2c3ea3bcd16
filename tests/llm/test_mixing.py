"""Tests for Pfair source mixing: scheduling windows, the lag bound and source exhaustion."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmate.llm import mixing, queries
from tests.comparing import assert_df_equal, make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_unchanged_rows,
    make_empty_documents,
    make_edge_case_documents,
)

SOURCE_WEIGHTS = {"web": 0.5, "books": 0.3, "code": 0.2}


def make_corpus(spark, **sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [(doc_id, "text", source) for doc_id, source in enumerate(sources)]
    return make_df(spark, "doc_id bigint, text string, source string", rows)


def assert_within_one_block(schedule, shares):
    counts, total = Counter(), sum(shares.values())
    for n_slots, source in enumerate(schedule, 1):
        counts[source] += 1
        assert all(
            abs(counts[s] - Fraction(n_slots * n, total)) < 1 for s, n in shares.items()
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40), max_size=8))
def test_source_lag_stays_below_one_block(shares):
    cycle = mixing.pfair_cycle(shares)
    assert len(cycle) == sum(shares)
    assert_within_one_block(cycle * 2, dict(enumerate(shares)))


def test_schedule_respects_windows_until_a_source_is_exhausted(spark):
    docs = make_corpus(spark, web=900, books=200, code=40)
    scheduled_rows = (
        mixing.schedule_mixture(docs, SOURCE_WEIGHTS, block_docs=2)
        .sort("position")
        .collect()
    )
    selected_rows = [row for row in scheduled_rows if row.selected]
    assert sorted(row.document.doc_id for row in scheduled_rows) == list(range(1_140))
    assert [row.position for row in selected_rows] == list(range(len(selected_rows)))
    assert all(row.release <= row.slot < row.deadline for row in selected_rows)
    sources = [row.document.source for row in selected_rows]
    assert sources[::2] == sources[1::2] and sources.count("code") == 40
    assert_within_one_block(sources[::2], {"web": 5, "books": 3, "code": 2})


def test_fixed_length_mixture_upsamples_small_sources_evenly(spark):
    docs = make_corpus(spark, web=90, books=30, code=8)
    mixed_rows = mixing.mix_documents(
        docs, SOURCE_WEIGHTS, block_docs=1, total_blocks=100
    ).collect()
    assert_within_one_block(
        [row.source for row in mixed_rows], {"web": 5, "books": 3, "code": 2}
    )
    repeat_counts = Counter(row.doc_id for row in mixed_rows if row.source == "code")
    assert (
        len(mixed_rows) == 100 and sorted(repeat_counts.values()) == [2] * 4 + [3] * 4
    )


def test_order_is_independent_of_input_partitioning(spark):
    docs = make_corpus(spark, web=50, books=30, code=20)
    baseline_df, repartitioned_df = (
        mixing.schedule_mixture(df, SOURCE_WEIGHTS)
        for df in (docs, docs.repartition(7))
    )
    assert_df_equal(
        *(
            df.select("document.doc_id", "position")
            for df in (baseline_df, repartitioned_df)
        )
    )


def test_unlisted_sources_are_excluded_without_fallback_weight(spark):
    docs = make_corpus(spark, web=4, books=2, code=2)
    assert {
        row.source
        for row in mixing.mix_documents(docs, {"web": 1, "absent": 9}).collect()
    } == {"web"}
    assert mixing.mix_documents(docs, {"web": 1, None: 1}).count() == 8


def test_damped_weights_downsample_large_sources_and_pool_small_ones(
    spark, monkeypatch
):
    docs = make_corpus(spark, web=900, books=98, a=1, b=1)
    assert mixing.compute_damped_weights(docs, 1) == {
        "web": 474,
        "books": 98,
        "a": 1,
        "b": 1,
    }
    monkeypatch.setattr(mixing, "MAX_CYCLE", 400)
    assert mixing.compute_damped_weights(docs, 1) == {"web": 274, "books": 49, None: 1}


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    weights = Counter(source for *_, source in EDGE_CASE_ROWS)
    assert_unchanged_rows(
        mixing.mix_documents(docs, weights, block_docs=1), EDGE_CASE_ROWS
    )


def test_empty_input(spark):
    assert mixing.mix_documents(
        make_empty_documents(spark),
        mixing.compute_damped_weights(make_empty_documents(spark)),
    ).isEmpty()


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="not negative"):
        mixing.mix_documents(make_corpus(spark, web=1), {"web": -1})


def test_every_document_is_scheduled_once(spark, small_shop):
    scheduled_df = queries.source_mixture(spark, small_shop)
    docs = queries.read_table(spark, small_shop, "documents")
    assert_df_equal(
        scheduled_df.select("doc_id", "source"), docs.select("doc_id", "source")
    )
