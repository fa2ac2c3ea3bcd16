"""The serving table of recommendation lists, updated incrementally from diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate.operators.ratings import USER_ITEM_KEY
from shelfmate.sources import scratch
from shelfmate.stores.batches import BatchTables, TableSpec, merge_by_latest

TABLES = {
    "entries": TableSpec(
        "user_id bigint, item_id bigint, action string, old_rank int, new_rank int",
        merge_by_latest(USER_ITEM_KEY),
        live="new_rank IS NOT NULL",
    )
}


def diff_lists(old_lists: DataFrame, new_lists: DataFrame) -> DataFrame:
    """Return the entries whose rank changed, with an `action` of 'add', 'remove' or 'move'."""
    action = (
        F.when(F.isnull("old_rank"), "add")
        .when(F.isnull("new_rank"), "remove")
        .otherwise("move")
    )
    return (
        old_lists.select(*USER_ITEM_KEY, F.col("rank").alias("old_rank"))
        .join(
            new_lists.select(*USER_ITEM_KEY, F.col("rank").alias("new_rank")),
            USER_ITEM_KEY,
            "full",
        )
        .filter(~F.equal_null("old_rank", "new_rank"))
        .select(*USER_ITEM_KEY, action.alias("action"), "old_rank", "new_rank")
    )


class ServedLists:
    """Stores (user_id, rank, item_id) lists. Each release writes and emits only changed rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._tables = BatchTables(spark, path, TABLES)

    def publish(self, name: str, recommendations: DataFrame) -> DataFrame:
        """Sync the table to `recommendations` and return the applied changes.

        A non-empty diff is committed as a release labelled with `name` and a sequence number.
        """
        release = f"{name}-{len(self.releases())}"
        with scratch.scope(recommendations.sparkSession):
            changes = scratch.save(diff_lists(self.read(), recommendations))
            if not changes.isEmpty():
                self.merge(release, changes)
        return self._tables.read_batches("entries", [release])

    def merge(self, release: str, changes: DataFrame) -> bool:
        """Apply a release's changes, e.g. on a replica. No-op if it was already applied."""
        return self._tables.apply(release, lambda: {"entries": changes})

    def releases(self) -> list[str]:
        """Return the release labels, oldest first."""
        return self._tables.labels()

    def read(self) -> DataFrame:
        """Return the current recommendation lists."""
        rank = F.col("new_rank").alias("rank")
        return self._tables.read("entries").select("user_id", rank, "item_id")
