"""Tests for stored tables under batch replays, interrupted writes and late-arriving changes."""

import shutil
from datetime import date, timedelta
from functools import wraps
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfmate import fit
from shelfmate.plans import maintenance
from shelfmate.sources.scratch import new_scratch_path
from shelfmate.sources.tables import SCHEMAS
from shelfmate.stores import batches
from shelfmate.stores.batches import BatchTables, TableSpec, merge_by_sum
from shelfmate.stores.current_ratings import CurrentRatings
from shelfmate.stores.model_store import ModelStore
from shelfmate.stores.monthly_models import MonthlyModels
from shelfmate.stores.served_lists import ServedLists
from tests import awkward_shop, worked_example
from tests.awkward_shop import BASE_TIME
from tests.comparing import assert_rows_equal, assert_df_equal, make_df

COUNT_SCHEMA = "key string, n bigint"


def timestamp_for_day(day_offset):
    return BASE_TIME + timedelta(days=day_offset)


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@pytest.fixture
def counters(spark, tmp_path):
    table_specs = {
        "sums": TableSpec(COUNT_SCHEMA, merge_by_sum(["key"], "n")),
        "log": TableSpec(COUNT_SCHEMA),
    }
    return BatchTables(spark, str(tmp_path), table_specs)


def add(tables, label, *rows):
    batch_df = make_df(tables.spark, COUNT_SCHEMA, rows)
    return tables.apply(label, lambda: {"sums": batch_df, "log": batch_df})


def test_partially_written_batch_is_not_visible_and_is_overwritten(spark, counters):
    add(counters, "first", ("a", 1))
    valid_df = make_df(spark, COUNT_SCHEMA, [("a", 100)])
    failing_df = valid_df.withColumn("n", F.raise_error(F.lit("lost")).cast("long"))
    with pytest.raises(Exception, match="lost"):
        counters.apply("second", lambda: {"sums": valid_df, "log": failing_df})
    assert_rows_equal(counters.read("sums"), [("a", 1)])
    add(counters, "third", ("a", 2))
    assert_rows_equal(counters.read("sums"), [("a", 3)])


def test_reader_sees_batches_committed_by_another_instance(spark, counters):
    reader = BatchTables(spark, counters.path, counters.tables)
    assert reader.read("sums").isEmpty()
    add(counters, "first", ("a", 1))
    assert_rows_equal(reader.read("sums"), [("a", 1)])
    assert not add(reader, "first", ("a", 1))


def test_compaction_preserves_rows_and_labels_and_reduces_parts_read(
    counters, monkeypatch
):
    monkeypatch.setattr(batches, "MERGE_EVERY", 3)
    for batch_index in range(6):
        assert add(
            counters, f"2024/{batch_index}: a-b", ("a", 1), ("b", (-1) ** batch_index)
        )
    assert not add(counters, "2024/0: a-b", ("a", 1))
    assert_rows_equal(counters.read("sums"), [("a", 6)])
    assert counters.read("log").count() == 12
    assert len({Path(name).parent for name in counters.read("sums").inputFiles()}) == 2


def test_model_store_reflects_additions_and_erasures(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "MERGE_EVERY", 2)
    ratings_df = make_df(
        spark, "user_id string, item_id string, rating double", worked_example.RATINGS
    )
    store = ModelStore(spark, str(tmp_path), id_type="string")
    assert store.add("low", ratings_df.filter("rating < 4"))
    assert store.add("high", ratings_df.filter("rating >= 4"))
    assert not store.add("high", ratings_df.filter("rating >= 4"))
    assert_rows_equal(store.model(), worked_example.MODEL)

    users_to_erase_df = make_df(spark, "user_id string", [("3",), ("3",), ("unknown",)])
    store.erase(users_to_erase_df)
    assert_df_equal(store.model(), fit(ratings_df.filter("user_id <> '3'")))
    stored_users_df = (
        spark.read.parquet(str(tmp_path / "ratings")).select("user_id").distinct()
    )
    assert_rows_equal(stored_users_df, [("1",), ("2",), ("4",), ("5",)])

    mtimes_before = get_file_mtimes(tmp_path)
    assert store.effect_of_last(store.erase(users_to_erase_df)).isEmpty()
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_catch_up_ingests_each_appended_row_exactly_once(spark, tmp_path):
    log = [
        (1, 1, 7, 1.0, None, timestamp_for_day(1)),
        (2, 1, 7, 1.0, None, timestamp_for_day(2)),
    ]
    store = ModelStore(spark, str(tmp_path))
    applied = [
        store.catch_up(make_df(spark, SCHEMAS["ratings"], log[:n]))
        for n in (1, 2, 2, 1)
    ]
    assert applied == [True, True, False, False]
    assert_rows_equal(store.ratings(), [(1, 7, 1.0, 2)])
    assert_rows_equal(store.counts(), [(7, 7, 4)])
    assert_rows_equal(store.added_since(timestamp_for_day(2)), [(7, 7, 3)])


def test_interrupted_erasure_completes_on_retry_and_decrements_once(
    spark, tmp_path, monkeypatch
):
    store = ModelStore(spark, str(tmp_path))
    store.add(
        "all", make_df(spark, SCHEMAS["visitor_ratings"], [(1, 7, 1.0), (2, 7, 1.0)])
    )
    users_to_erase_df = make_df(spark, "user_id bigint", [(1,)])

    def fail_purge(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(BatchTables, "purge", fail_purge)
        store.erase(users_to_erase_df)
    store.erase(users_to_erase_df)
    assert_rows_equal(store.counts(), [(7, 7, 1)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "ratings")).select("user_id"), [(2,)]
    )


def test_out_of_order_upsert_does_not_undo_delete(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "MERGE_EVERY", 2)
    table = CurrentRatings(spark, str(tmp_path))
    log = [
        (1, 1, 7, 2.0, timestamp_for_day(99), timestamp_for_day(0)),
        (2, 1, 8, 3.0, timestamp_for_day(99), timestamp_for_day(0)),
    ]
    table.start_from(make_df(spark, SCHEMAS["ratings"], log))
    table.merge(
        "a",
        make_df(
            spark,
            SCHEMAS["rating_changes"],
            [(1, "delete", 1, 7, None, timestamp_for_day(5))],
        ),
    )
    late_changes = [
        (2, "upsert", 1, 7, 5.0, timestamp_for_day(4)),
        (3, "UPSERT", 1, 8, 1.0, timestamp_for_day(9)),
    ]
    for label in ("b", "b", "b again"):
        table.merge(label, make_df(spark, SCHEMAS["rating_changes"], late_changes))
    assert_rows_equal(table.read(), [(1, 8, 3.0, None)])
    assert_rows_equal(
        table.quarantined().select("change_id", "reason"), [(3, "unknown_kind")]
    )


def test_published_changes_update_served_lists_idempotently(spark, tmp_path):
    schema = "user_id bigint, rank int, item_id bigint"
    old_rows = [(1, 1, 7), (1, 2, 8), (2, 1, 7)]
    new_rows = [(1, 1, 8), (1, 2, 9), (2, 1, 7)]
    store = ServedLists(spark, str(tmp_path))
    store.publish("old", make_df(spark, schema, old_rows))
    changes_df = store.publish("new", make_df(spark, schema, new_rows))
    assert_rows_equal(
        changes_df,
        [(1, 7, "remove", 1, None), (1, 8, "move", 2, 1), (1, 9, "add", None, 2)],
    )
    assert_rows_equal(store.read(), new_rows)
    store.merge("new, sent twice", changes_df)
    assert_rows_equal(store.read(), new_rows)


def test_monthly_partitions_are_backfilled_once_and_rebuilt_independently(
    spark, tmp_path
):
    january = date(2024, 1, 1)
    april = date(2024, 4, 1)
    log = [
        (1, 1, 7, 1.0, timestamp_for_day(0), timestamp_for_day(200)),
        (2, 1, 8, 1.0, timestamp_for_day(100), timestamp_for_day(200)),
    ]
    ratings_df = make_df(spark, SCHEMAS["ratings"], log)
    models = MonthlyModels(spark, str(tmp_path))
    models.build(ratings_df, [january])
    january_mtimes = get_file_mtimes(tmp_path / f"model_month={january}")

    assert models.backfill(ratings_df) == [april]
    assert models.backfill(ratings_df) == []
    models.build(ratings_df.union(ratings_df), [april])
    assert get_file_mtimes(tmp_path / f"model_month={january}") == january_mtimes
    assert_rows_equal(
        models.read(), [(january, 7, 7, 1, 1, 1.0), (april, 8, 8, 4, 4, 1.0)]
    )


def test_catch_up_ingests_late_row_with_earlier_arrival_time(spark, tmp_path):
    log = [
        (1, 1, 7, 1.0, None, timestamp_for_day(5)),
        (2, 1, 8, 1.0, None, timestamp_for_day(1)),
    ]
    store = ModelStore(spark, str(tmp_path))
    assert all(
        store.catch_up(make_df(spark, SCHEMAS["ratings"], log[:n])) for n in (1, 2)
    )
    assert store.counts().count() == 4


def test_single_user_add_and_erase_access_only_one_bucket(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    store.add(
        "all", spark.range(300).selectExpr("id user_id", "id % 3 item_id", "1D rating")
    )
    files = list((tmp_path / "ratings").rglob("*.parquet"))
    other_bucket_files = [
        file for file in files if 7 not in pq.read_table(file)["user_id"].to_pylist()
    ]
    assert len(other_bucket_files) == len(files) - 1 >= 15
    # Corrupt the other buckets' files so that any attempt to read them fails.
    for file in other_bucket_files:
        file.write_bytes(b"unreadable")

    store.add("one", make_df(spark, SCHEMAS["visitor_ratings"], [(7, 9, 1.0)]))
    assert_rows_equal(store.counts().filter("item_a = 9"), [(9, 1, 1), (9, 9, 1)])
    store.erase(make_df(spark, "user_id bigint", [(7,)]))
    assert_rows_equal(store.counts(), [(0, 0, 100), (1, 1, 99), (2, 2, 100)])
    assert all(file.read_bytes() == b"unreadable" for file in other_bucket_files)


def test_compaction_skips_older_parts_and_superseded_folders_are_safe_to_delete(
    counters, monkeypatch
):
    monkeypatch.setattr(batches, "MERGE_EVERY", 2)
    for batch_index, delta in enumerate([5, 1, 1, 1, -3, -4, 1]):
        add(counters, str(batch_index), ("a", delta))
    for folder in counters.superseded():
        shutil.rmtree(folder)
    remaining_parts = sorted(
        folder.name for folder in Path(counters.path, "sums").iterdir()
    )
    assert remaining_parts == [
        "part=00000000-00000003",
        "part=00000004-00000005",
        "part=00000006",
    ]
    assert_rows_equal(counters.read("sums"), [("a", 2)])
    assert counters.read("log").count() == 7


@pytest.fixture(scope="module")
def growing_shop(tmp_path_factory):
    """Write two shop snapshots; the second adds tied timestamps, a duplicate and an out-of-order ID."""
    ratings = [
        (n, n // 2, 7 + n % 2, 1.0, None, timestamp_for_day(330 + 10 * n))
        for n in range(3)
    ]
    changes = [(n, "upsert", n, 7, 2.0, timestamp_for_day(400)) for n in (1, 9)]
    extended_ratings = [*ratings, ratings[-1], (3, 2, 8, 1.0, None, ratings[-1][-1])]
    extended_changes = [*changes, (5, "upsert", 5, 7, 2.0, timestamp_for_day(400))]
    return [
        awkward_shop.write(
            tmp_path_factory.mktemp("shop"), {"ratings": r, "rating_changes": c}
        )
        for r, c in [(ratings, changes), (extended_ratings, extended_changes)]
    ]


def make_rerun_check(job, read_output):
    @wraps(job)
    def check(spark, shops):
        rerun_path = new_scratch_path(spark, "rerun")
        fresh_path = new_scratch_path(spark, "fresh")
        for shop, output_path in [
            (shops[0], rerun_path),
            (shops[1], rerun_path),
            (shops[1], fresh_path),
        ]:
            job(spark, shop, output_path)
        assert_df_equal(read_output(spark, rerun_path), read_output(spark, fresh_path))

    return check


STORED_TABLE_READERS = {
    maintenance.merge_rating_changes: lambda *args: CurrentRatings(*args).read(),
    maintenance.update_model_incrementally: lambda *args: ModelStore(*args).model(),
    maintenance.erase_shoppers: lambda *args: ModelStore(*args).model(),
    maintenance.publish_recommendation_changes: lambda *args: ServedLists(*args).read(),
}


@pytest.mark.parametrize("shop", ["growing_shop"])
@pytest.mark.parametrize(
    "check",
    [
        make_rerun_check(*job_and_reader)
        for job_and_reader in STORED_TABLE_READERS.items()
    ],
)
def test_incremental_rerun_matches_full_rebuild(check, shop, outcomes):
    outcomes[check, shop].result()
