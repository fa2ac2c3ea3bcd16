"""Test that users who rated the same items share one copy of those items' model entries."""

from datetime import UTC, datetime

import pytest

from shelfmate.operators import joins
from shelfmate.plans import reports, variants
from shelfmate.session import configured
from shelfmate.sources.tables import SCHEMAS
from tests.comparing import make_df

USERS, ITEMS = range(60), range(6)


@pytest.fixture(scope="module")
def crowded_shop(spark, tmp_path_factory):
    """Write a synthetic dataset in which many users rate the same few items."""
    timestamps = [datetime(2024, month, 15, tzinfo=UTC) for month in (3, 12)]
    pairs = [
        (user, (user + offset) % len(ITEMS)) for user in USERS for offset in range(2)
    ]
    tables = {
        "ratings": [
            (n, *pair, 4.0, timestamps[n % 2], timestamps[n % 2])
            for n, pair in enumerate(pairs)
        ],
        "visitor_ratings": [(*pair, 4.0) for pair in pairs],
        "products": [(item, "toys", item % 2, [], True, None) for item in ITEMS],
        "shoppers": [(user, "north", None) for user in USERS],
    }
    data_dir = tmp_path_factory.mktemp("crowded")
    for name, rows in tables.items():
        make_df(spark, SCHEMAS[name], rows).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        variants.time_decayed_scores,
        reports.approx_score_quantiles,
        reports.catalog_exposure,
    ],
)
def test_model_entries_are_shuffled_as_one_array_per_column(
    spark, crowded_shop, monkeypatch, job
):
    def intercept_join(*args, join=joins.SaltingPlan.join):
        joined = join(*args)
        if "_packet" in joined.columns:
            raise InterruptedError(dict(joined.dtypes)["_packet"])
        return joined

    monkeypatch.setattr(joins.SaltingPlan, "join", intercept_join)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with pytest.raises(
            InterruptedError, match="^struct<candidate_id:array<bigint>"
        ):
            job(spark, crowded_shop)
