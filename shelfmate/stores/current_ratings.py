"""A table of current ratings, maintained from a change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate.operators.ratings import USER_ITEM_KEY, filter_usable_ratings
from shelfmate.sources.tables import SCHEMAS, compute_content_digest
from shelfmate.stores.batches import BatchTables, TableSpec, merge_by_latest

# CDC records always supersede rating log rows; log timestamps are only compared with each other.
_merge_latest_rating = merge_by_latest(USER_ITEM_KEY, ["rated_at", "rating_id"])
_merge_latest_change = merge_by_latest(USER_ITEM_KEY, ["changed_at", "change_id"])

TABLES = {
    "ratings": TableSpec(
        "user_id bigint, item_id bigint, rating double, change_id bigint, changed_at timestamp,"
        " rating_id bigint, rated_at timestamp",
        merge_by_latest(
            USER_ITEM_KEY, ["changed_at", "change_id", "rated_at", "rating_id"]
        ),
    ),
    "quarantine": TableSpec(
        f"{SCHEMAS['rating_changes']}, reason string", merge_by_latest(["change_id"])
    ),
}


class CurrentRatings:
    """Stores one rating per user and item, regardless of change order, batching or duplicates.

    Each user-item pair keeps the timestamp of its latest change. A delete is stored as a tombstone
    with a null rating, so an older, late-arriving upsert cannot restore the pair.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._tables = BatchTables(spark, path, TABLES)

    def start_from(self, ratings: DataFrame) -> bool:
        """Load the latest rating per user and item, skipping a log that was already loaded."""
        rating_log = filter_usable_ratings(ratings).select(
            *USER_ITEM_KEY, "rating", "rated_at", "rating_id"
        )
        changes_by_table = {
            "ratings": _add_null_columns(
                _merge_latest_rating(rating_log), "change_id", "changed_at"
            )
        }
        return self._tables.apply(
            f"log-{compute_content_digest(rating_log)}", lambda: changes_by_table
        )

    def merge(self, label: str, changes: DataFrame) -> bool:
        """Apply valid upserts and deletes, and quarantine invalid changes.

        The batch is skipped if one with the same label and content was already applied.
        """
        change_kind = F.col("change_kind")
        rejection_reason = (
            F.when(F.isnull("user_id") | F.isnull("item_id"), "missing_id")
            .when(F.isnull("changed_at"), "missing_time")
            .when(
                change_kind.isNull() | ~change_kind.isin("upsert", "delete"),
                "unknown_kind",
            )
            .when((change_kind == "upsert") & F.isnull("rating"), "missing_rating")
        )
        flagged_changes = changes.withColumn("reason", rejection_reason)
        valid_changes = flagged_changes.filter(F.isnull("reason"))
        new_rating = F.when(change_kind == "upsert", F.col("rating"))
        latest_changes = _merge_latest_change(
            valid_changes.withColumn("rating", new_rating)
        )
        changes_by_table = {
            "ratings": _add_null_columns(latest_changes, "rating_id", "rated_at"),
            "quarantine": flagged_changes.filter(F.isnotnull("reason")),
        }
        return self._tables.apply(
            f"changes-{label}-{compute_content_digest(changes)}",
            lambda: changes_by_table,
        )

    def read(self) -> DataFrame:
        """Return the current ratings as (user_id, item_id, rating, change_id).

        `change_id` is null for pairs that the CDC feed has never updated.
        """
        active_ratings = self._tables.read("ratings").filter(F.isnotnull("rating"))
        return active_ratings.select(*USER_ITEM_KEY, "rating", "change_id")

    def quarantined(self) -> DataFrame:
        """Return invalid changes with their rejection `reason`, deduplicated by `change_id`."""
        return self._tables.read("quarantine")


def _add_null_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns, filled with nulls."""
    return df.withColumns(dict.fromkeys(column_names, F.lit(None)))
