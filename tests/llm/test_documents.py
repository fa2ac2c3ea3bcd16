"""Tests for selecting which rows to keep after deduplication, using synthetic texts."""

from shelfmate.llm import documents as row_choice
from shelfmate.llm.exact_dedup import drop_exact_duplicates
from tests.llm.corpus import make_documents


def test_sorts_texts_only_for_ids_with_dropped_rows(spark, monkeypatch):
    sorted_row_counts = []

    def top_k_spy(df, *args, top_k=row_choice.top_k):
        sorted_row_counts.append(df.count())
        return top_k(df, *args)

    monkeypatch.setattr(row_choice, "top_k", top_k_spy)
    deduped_df = drop_exact_duplicates(
        make_documents(spark, [f"text {n % 48}" for n in range(50)])
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(2, 50))
    assert sorted_row_counts == [2]
