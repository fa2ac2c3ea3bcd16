"""Tests for streaming jobs, including recovery from a crash between batch write and checkpoint commit."""

import math
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelfmate import fit
from shelfmate.learning.factors import RatingFactors
from shelfmate.operators.profiles import summarize_items
from shelfmate.operators.ratings import (
    deduplicate_ratings,
    filter_finite_ratings,
    split_at_cutoff,
)
from shelfmate.plans.periods import HOLDOUT_START, MIDYEAR
from shelfmate.session import configured
from shelfmate.sources import folders, scratch
from shelfmate.sources.tables import SCHEMAS, read_table
from shelfmate.streaming.conversions import ConversionAttributionJob
from shelfmate.streaming.factors import IncrementalFactorsJob
from shelfmate.streaming.inbox import read_line_stream, read_table_stream
from shelfmate.streaming.ratings import (
    LatestRatingsJob,
    UserBasketsJob,
    CooccurrenceCountsJob,
    RatingIngestionJob,
)
from shelfmate.streaming.serving import TrendingItemsJob, VisitorRecommendationsJob
from tests.awkward_shop import BASE_TIME, write_rows
from tests.comparing import assert_rows_equal, make_df
from tests.text_folders import write_text_folder


def make_timestamp(days=0, **kwargs):
    return BASE_TIME + timedelta(days=days, **kwargs)


def rating(rating_id, user_id, item_id, value=3.0, rated_at=BASE_TIME):
    return rating_id, user_id, item_id, value, rated_at, BASE_TIME


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that adds a file to a table's input directory and returns a stream over it."""

    def write_input_file(table, *rows):
        input_dir = tmp_path / table
        write_rows(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet", table, list(rows)
        )
        return read_table_stream(spark, str(input_dir), table)

    return write_input_file


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "job")


def catch_up(job, *streams):
    job.start(*streams, availableNow=True).awaitTermination()


def crash_after_storing(job, *streams):
    original_store = job.store

    def store_and_fail(label, batch_df):
        original_store(label, batch_df)
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "store", store_and_fail)
        with pytest.raises(StreamingQueryException, match="power cut"):
            catch_up(job, *streams)


def test_each_file_is_ingested_exactly_once(spark, tmp_path, path):
    job = RatingIngestionJob(spark, path)
    input_dir = tmp_path / "inbox"
    # The malformed line is synthetic test data.
    crash_after_storing(
        job,
        read_line_stream(
            spark, write_text_folder(input_dir, {"a": ["u,k:1,2", "oops"]})
        ),
    )
    write_text_folder(input_dir, {"b": ["u,k:1,NaN"], "c": ["v,k:1,4", "v,x,Infinity"]})
    catch_up(job, read_line_stream(spark, str(input_dir), files_per_batch=1))
    assert_rows_equal(
        summarize_items(job.read()), [("k:1", 3, 2, 3.0), ("x", 1, 1, None)]
    )
    assert_rows_equal(job.quarantined(), [("a", "oops", "field_count")])


def test_out_of_order_rating_does_not_overwrite_newer_rating(spark, deliver, path):
    job = LatestRatingsJob(spark, path)
    latest_rating = rating(1, 1, 7, math.nan, make_timestamp(300))
    crash_after_storing(job, deliver("ratings", latest_rating, rating(2, 2, 7, 1.0)))
    late_ratings = (
        rating(3, 1, 7, 2.0, make_timestamp(0)),
        rating(4, 1, 7, 2.0, None),
        rating(6, 1, 7, None, make_timestamp(301)),
    )
    catch_up(
        job, deliver("ratings", latest_rating, *late_ratings, rating(5, 2, 7, 5.0))
    )
    assert_rows_equal(job.read(), [(1, 7, 1, math.nan, 3), (2, 7, 5, 5.0, 2)])


def test_baskets_accumulate_across_batches(spark, deliver, path):
    job = UserBasketsJob(spark, path)
    crash_after_storing(job, deliver("ratings", rating(1, 1, 10), rating(2, 2, 7)))
    catch_up(
        job, deliver("ratings", rating(1, 1, 10), rating(3, 1, 9), rating(4, None, 9))
    )
    assert_rows_equal(job.read(), [(1, [9, 10, 10], 3, 2), (2, [7], 1, 1)])


def test_cooccurrence_pairs_new_ratings_with_full_history(spark, deliver, path):
    job = CooccurrenceCountsJob(spark, path)
    crash_after_storing(
        job, deliver("ratings", rating(1, 1, 7), rating(2, 2, 8, math.nan))
    )
    catch_up(job, deliver("ratings", rating(1, 1, 7), rating(3, 1, 8)))
    assert_rows_equal(job.read(), [(7, 7, 4), (7, 8, 2), (8, 7, 2), (8, 8, 2)])


def test_visitor_recommendations_are_overwritten_even_by_empty_list(
    spark, deliver, path
):
    history_df = make_df(spark, SCHEMAS["visitor_ratings"], [(0, 7, 1.0), (0, 8, 1.0)])
    job = VisitorRecommendationsJob(spark, path, scratch.save(fit(history_df)))
    crash_after_storing(
        job, deliver("visitor_ratings", (1, 7, 4.0), (2, 7, 4.0), (3, 8, 1.0))
    )
    catch_up(job, deliver("visitor_ratings", (1, 7, 2.0), (2, 8, 4.0), (4, 99, 4.0)))
    assert_rows_equal(job.read(), [(1, 1, 8, 3.0), (3, 1, 7, 0.5)])


def test_late_rows_update_earlier_windows(spark, deliver, path, as_if_large):
    products_df = make_df(
        spark, "item_id bigint, department string", [(7, "toys"), (8, "toys")]
    )
    job = TrendingItemsJob(spark, path, products_df, k=1, days=2)
    initial_ratings = rating(1, 1, 7, rated_at=make_timestamp(1)), rating(
        2, 1, 8, rated_at=make_timestamp(2, seconds=-1)
    )
    crash_after_storing(
        job,
        deliver(
            "ratings", *initial_ratings, rating(3, 1, 9, rated_at=make_timestamp(20))
        ),
    )
    catch_up(
        job,
        deliver(
            "ratings", initial_ratings[0], rating(4, 1, 8, rated_at=make_timestamp(2))
        ),
    )
    top_items = [(1, "toys", 7, 1), (2, "toys", 8, 2), (3, "toys", 8, 1)]
    top_items += [(20, "unknown", 9, 1), (21, "unknown", 9, 1)]
    assert_rows_equal(
        job.read(),
        [
            (date(2024, 1, day), department, 1, item, n)
            for day, department, item, n in top_items
        ],
    )


def test_conversions_join_regardless_of_arrival_order(spark, deliver, path):
    job = ConversionAttributionJob(spark, path)
    impression = 1, 1, 1, 7, 1, make_timestamp(0), None
    early_rating = rating(1, 2, 7, rated_at=make_timestamp(300))
    crash_after_storing(
        job, deliver("impressions", impression), deliver("ratings", early_rating)
    )
    rated_at_by_id = {
        2: make_timestamp(seconds=-1),
        3: make_timestamp(0),
        4: make_timestamp(7),
        5: make_timestamp(7, microseconds=1),
    }
    catch_up(
        job,
        deliver(
            "impressions",
            impression,
            (2, 2, 2, 7, 1, make_timestamp(300, seconds=-1.5), True),
        ),
        deliver(
            "ratings",
            early_rating,
            *(
                rating(n, 1, 7, rated_at=timestamp)
                for n, timestamp in rated_at_by_id.items()
            ),
        ),
    )
    assert_rows_equal(
        job.read(), [(1, 3, 1, 7, 0), (1, 4, 1, 7, 604_800), (2, 1, 2, 7, 1)]
    )


def test_incremental_factor_updates_reduce_holdout_rmse(
    spark, medium_shop, tmp_path, path
):
    seen_df, holdout_df = split_at_cutoff(
        filter_finite_ratings(read_table(spark, medium_shop, "ratings")), HOLDOUT_START
    )
    train_df, incremental_df = split_at_cutoff(seen_df, MIDYEAR)
    stale_model = RatingFactors.fit(deduplicate_ratings(train_df), iterations=1)
    incremental_df.repartition(2).write.parquet(str(tmp_path / "inbox"))
    stream = read_table_stream(
        spark, str(tmp_path / "inbox"), "ratings", files_per_batch=1
    )
    job = IncrementalFactorsJob(spark, path, stale_model)
    crash_after_storing(job, stream)
    catch_up(job, stream)

    def compute_rmse(model):
        mse_df = model.predict(holdout_df).select(
            F.avg(F.pow(F.expr("rating - prediction"), 2))
        )
        return math.sqrt(mse_df.first()[0])

    assert compute_rmse(job.model()) < 0.95 * compute_rmse(stale_model)
    n_seen = deduplicate_ratings(seen_df).count()
    assert_rows_equal(
        job.read().groupBy("kind").sum("n_ratings"),
        [("item", n_seen), ("user", n_seen)],
    )


def test_popular_item_offset_decreases_after_low_ratings(spark, deliver, path):
    high_ratings = [rating(n, n, 7, 5.0) for n in range(1_200)]
    model = RatingFactors.fit(
        make_df(spark, SCHEMAS["ratings"], high_ratings), iterations=0
    )
    job = IncrementalFactorsJob(spark, path, model)
    catch_up(
        job, deliver("ratings", *(rating(n, n, 7, 1.0) for n in range(1_200, 1_800)))
    )
    item = job.read().filter("kind = 'item'").first()
    assert item.n_ratings == 1_800 and item.offset < model.items.first().offset - 1


def test_skewed_join_key_is_spread_across_state_partitions(spark, deliver, path):
    job = ConversionAttributionJob(spark, path)
    impressions_stream = deliver(
        "impressions", *((n, n, 1, 7, 1, make_timestamp(0), None) for n in range(40))
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "6"}):
        catch_up(
            job,
            impressions_stream,
            deliver("ratings", *(rating(n, 1, 7) for n in range(3))),
        )
    state_df = (
        spark.read.format("statestore")
        .option("joinSide", "left")
        .load(f"{path}/_checkpoint")
    )
    partition_counts_df = state_df.groupBy("value.period").agg(
        F.count_distinct("partition_id").alias("n")
    )
    assert job.read().count() == 120 and all(
        row.n > 1 for row in partition_counts_df.collect()
    )


def test_ratings_are_shuffled_before_partial_aggregation(spark, capsys):
    ratings_df = make_df(
        spark, SCHEMAS["ratings"], [rating(n, n % 4, n % 3) for n in range(12)]
    )
    model = RatingFactors.fit(ratings_df, rank=2, iterations=0)
    user_stats_df = model.evidence(model.tallies, "user_id", model.items)
    user_stats_df.explain()
    assert "partial_sum" in capsys.readouterr().out.split("Exchange")[0]
    assert_rows_equal(
        user_stats_df.selectExpr("user_id", "sums[9]"),
        [(user, 3.0) for user in range(4)],
    )


@pytest.mark.parametrize("only_salts_recorded, copies", [(False, 2), (True, 4)])
def test_rating_is_replicated_across_one_salt_grid_column(
    spark, deliver, path, only_salts_recorded, copies
):
    if only_salts_recorded:
        folders.get_or_record_number(spark, f"{path}/_salts", 4)
    job = ConversionAttributionJob(spark, path)
    impressions_stream = deliver(
        "impressions", *((n, n, 1, 7, 1, make_timestamp(0), None) for n in range(8))
    )
    catch_up(
        job,
        impressions_stream,
        deliver("ratings", *(rating(n, 1, 7) for n in range(8))),
    )
    assert_rows_equal(
        job.read(),
        [
            (impression_id, rating_id, 1, 7, 0)
            for impression_id in range(8)
            for rating_id in range(8)
        ],
    )
    state_df = (
        spark.read.format("statestore")
        .option("joinSide", "right")
        .load(f"{path}/_checkpoint")
    )
    assert state_df.count() == 8 * copies
