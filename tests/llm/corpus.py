"""Small synthetic test corpora. The edge-case texts are deliberately malformed."""

from __future__ import annotations

import random

from tests.comparing import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "aa": "ka mi to ra ne su ho".split(),
    "bb": "sch ung ber lich eit zwo pf".split(),
    "cc": "eau oi é qu ment è ais".split(),
}

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "score predicted rejected nearest_lang document row_id text_hash digest shard tie_break rank"
    " lane slot position count bucket token_ids n_tokens decoded label features row"
).split()


def prose(seed: int, words: int = 80, lang: str = "aa") -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def make_junk_text(seed: int) -> str:
    words = prose(seed).split()
    return (
        " ".join(f"{word}###" for word in words)
        if seed % 2
        else " ".join(words[:2] * 40)
    )


def make_documents(spark, texts):
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


EDGE_CASE_ROWS = [
    (1, prose(1), "aa", "web"),
    (1, prose(1), "aa", "web"),
    (1, prose(2), "aa", "web"),
    (None, prose(3, lang="bb"), "bb", "web"),
    (None, prose(4, lang="bb"), None, None),
    (5, None, "aa", "books"),
    (6, "", None, "books"),
    (7, " \t\r\n", "bb", None),
    (8, "12 + 34 = 46", "bb", "web"),
    (9, prose(5, words=60_000), "aa", "books"),
    (10, "x" * 20_000, "aa", "web"),
    (-(2**40), "Ünï çödé \U0001f600 \x00 漢字", "cc", ""),
]


def make_edge_case_documents(spark):
    df = make_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS)
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "a.b"])
    )


def make_empty_documents(spark):
    return make_df(spark, DOCUMENT_SCHEMA, [])


def assert_unchanged_rows(actual_df, expected_rows):
    """Assert that `actual_df` has exactly the given edge-case rows, with extra columns intact."""
    extra_values = ("mine",) * (len(CONFLICTING_COLUMN_NAMES) + 1)
    assert actual_df.columns == make_edge_case_documents(actual_df.sparkSession).columns
    assert sorted(map(repr, map(tuple, actual_df.collect()))) == sorted(
        repr(row + extra_values) for row in expected_rows
    )
