"""A co-occurrence model that applies new ratings and user erasures incrementally."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate.functions.dates import EPOCH, to_microseconds
from shelfmate.functions.numeric import integer_divide
from shelfmate.operators.joins import LookupJoiner, pair_join
from shelfmate.operators.model import symmetrize, row_totals, add_weights
from shelfmate.operators.ratings import filter_usable_ratings
from shelfmate.sources import scratch
from shelfmate.stores.batches import BatchTables, TableSpec, merge_by_sum

RATING_COLUMNS = ["user_id", "item_id", "rating"]
CELL_KEY = ["item_a", "item_b"]

# The label of a batch ingested from a rating log consists of this prefix, the high-water mark of
# `received_at` and the cumulative number of ingested rows.
LOG_LABEL_PREFIX = "received-through:"


class ModelStore:
    """Stores user ratings and the co-occurrence counts and row totals derived from them.

    After any sequence of additions and erasures, the model equals a full fit on the stored ratings.
    An update joins the changed rows only with the affected users' rating histories.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint") -> None:
        rating_schema = (
            f"user_id {id_type}, item_id {id_type}, rating double, n_rows bigint"
        )
        count_schema = f"item_a {id_type}, item_b {id_type}, co_count bigint"
        total_schema = f"item_a {id_type}, row_total bigint"
        table_specs = {
            "ratings": TableSpec(
                rating_schema,
                merge_by_sum(RATING_COLUMNS, "n_rows"),
                "user_id",
                "n_rows > 0",
            ),
            "counts": TableSpec(
                count_schema, merge_by_sum(CELL_KEY, "co_count"), "item_a"
            ),
            "totals": TableSpec(
                total_schema, merge_by_sum(["item_a"], "row_total"), "item_a"
            ),
            "taken": TableSpec(
                "rating_id bigint, received_at timestamp, n_rows bigint"
            ),
        }
        self.spark = spark
        self._tables = BatchTables(spark, path, table_specs)

    def add(self, label: str, ratings: DataFrame) -> bool:
        """Merge a batch of ratings into the model. No-op if the label was already applied."""
        rating_counts = ratings.withColumn("n_rows", F.lit(1))
        return self._tables.apply(label, lambda: self._additions(rating_counts))

    def catch_up(self, rating_log: DataFrame) -> bool:
        """Merge any rating log rows that previous catch-ups have not ingested.

        New rows usually arrive at or after the high-water mark, so only the tail of the log is
        read. If the tail does not account for all new rows, the full log is reconciled against
        the record of ingested rows.
        """
        high_water_mark, n_ingested = max(self._log_marks().values(), default=(None, 0))
        tail_filter = (
            F.col("received_at") >= F.timestamp_micros(F.lit(high_water_mark))
            if n_ingested
            else F.lit(True)
        )
        new_rows, n_new, max_received_at = self._not_taken(rating_log, tail_filter)
        if n_ingested and n_ingested + n_new < rating_log.count():
            new_rows, n_new, max_received_at = self._not_taken(rating_log, F.lit(True))
        if not n_new:
            return False
        label = f"{LOG_LABEL_PREFIX}{max(high_water_mark, max_received_at) if n_ingested else max_received_at}:{n_ingested + n_new}"
        return self._tables.apply(
            label, lambda: self._additions(new_rows) | {"taken": new_rows}
        )

    def erase(self, users: DataFrame) -> str:
        """Remove users from the model and purge their ratings from every stored file.

        Returns the batch label. Erasing the same users again is idempotent and completes any
        interrupted erasure.
        """
        label = f"erasure-{uuid.uuid4().hex}"
        with scratch.scope(self.spark):
            users = scratch.save(users.select("user_id").dropna().distinct())
            user_ratings = self._tables.read("ratings", only=users)
            retractions = scratch.save(
                user_ratings.withColumn("n_rows", -F.col("n_rows"))
            )
            if not retractions.isEmpty():
                self._tables.apply(label, lambda: self._differences(retractions))
            self._tables.purge("ratings", users)
        return label

    def ratings(self) -> DataFrame:
        """Return the stored ratings with occurrence counts: (user_id, item_id, rating, n_rows)."""
        return self._tables.read("ratings")

    def counts(self) -> DataFrame:
        """Return the co-occurrence counts: (item_a, item_b, co_count)."""
        return self._tables.read("counts")

    def model(self) -> DataFrame:
        """Return the current model: (item_a, item_b, co_count, row_total, weight)."""
        return add_weights(scratch.save(self.counts()), self._tables.read("totals"))

    def added_since(self, since: datetime) -> DataFrame:
        """Return (item_a, item_b, added) for catch-ups with a high-water mark >= `since`."""
        since_micros = to_microseconds(since - EPOCH)
        log_positions = self._log_marks()
        return self._added_by(
            [
                label
                for label, (high_water_mark, _) in log_positions.items()
                if high_water_mark >= since_micros
            ]
        )

    def superseded(self) -> list[str]:
        """Return the directories that the model no longer needs and that can be expired."""
        return self._tables.superseded()

    def effect_of_last(self, label: str) -> DataFrame:
        """Return old_count, new_count and new_total for the cells changed by the latest batch."""
        deltas = self._added_by([label])
        affected_items = deltas.select("item_a").distinct()
        cells = deltas.join(
            self._tables.read("counts", only=affected_items), CELL_KEY, "left"
        )
        totals = self._tables.read("totals", only=affected_items)
        new_count = F.zeroifnull("co_count")
        with_totals = LookupJoiner.of(deltas, ["item_a"]).join(cells, totals, "left")
        return with_totals.select(
            *CELL_KEY,
            (new_count - F.col("added")).alias("old_count"),
            new_count.alias("new_count"),
            F.zeroifnull("row_total").alias("new_total"),
        )

    def _log_marks(self) -> dict[str, tuple[int, ...]]:
        labels = (
            label
            for label in self._tables.labels()
            if label.startswith(LOG_LABEL_PREFIX)
        )
        return {label: tuple(map(int, label.split(":")[1:])) for label in labels}

    def _not_taken(
        self, rating_log: DataFrame, predicate: Column
    ) -> tuple[DataFrame, int, int | None]:
        """Find the log rows that match `predicate` and have not been ingested.

        Returns the materialized rows, with their pending occurrence counts in `n_rows`, the sum of
        those counts and the latest `received_at` in epoch microseconds.
        """
        log_counts = (
            rating_log.filter(predicate)
            .groupBy("rating_id", "received_at", *RATING_COLUMNS)
            .count()
        )
        ingested_by_id = (
            self._tables.read("taken").filter(predicate).groupBy("rating_id")
        )
        new_rows = scratch.save(
            log_counts.join(
                ingested_by_id.agg(F.sum("n_rows").alias("n_taken")),
                "rating_id",
                "left",
            )
            .withColumn("n_rows", F.col("count") - F.zeroifnull("n_taken"))
            .filter(F.col("n_rows") > 0)
        )
        stats = new_rows.agg(
            F.zeroifnull(F.sum("n_rows")), F.max(F.unix_micros("received_at"))
        )
        return new_rows, *stats.first()

    def _additions(self, rating_counts: DataFrame) -> dict[str, DataFrame]:
        rating_deltas = (
            filter_usable_ratings(rating_counts)
            .groupBy(*RATING_COLUMNS)
            .agg(F.sum("n_rows").alias("n_rows"))
        )
        return self._differences(scratch.save(rating_deltas))

    def _added_by(self, labels: list[str]) -> DataFrame:
        deltas = self._tables.read_batches("counts", labels)
        return deltas.groupBy(*CELL_KEY).agg(F.sum("co_count").alias("added"))

    def _differences(self, rating_deltas: DataFrame) -> dict[str, DataFrame]:
        """Compute each table's deltas from materialized rating deltas with signed `n_rows`.

        If a user's row counts go from `old` to `new`, a co-occurrence count changes by
        new(a) * new(b) - old(a) * old(b). That is the mean of change(a) * (old(b) + new(b)) and the
        same term with a and b swapped, so one side of the join needs only the changed items.
        """
        history = self._tables.read(
            "ratings", only=rating_deltas.select("user_id").distinct()
        )
        user_item_counts = scratch.save(
            history.withColumnRenamed("n_rows", "old")
            .unionByName(
                rating_deltas.withColumnRenamed("n_rows", "change"),
                allowMissingColumns=True,
            )
            .fillna(0, ["old", "change"])
            .groupBy("user_id", "item_id")
            .agg(
                F.sum("change").alias("change"),
                F.sum(2 * F.col("old") + F.col("change")).alias("old_and_new"),
            )
        )
        changed_items = user_item_counts.filter(F.col("change") != 0).drop(
            "old_and_new"
        )
        other_items = user_item_counts.select(
            "user_id", F.col("item_id").alias("other_id"), "old_and_new"
        )
        diagonal_factor = F.when(F.col("item_id") == F.col("other_id"), 2).otherwise(1)
        upper_triangle = (
            pair_join(changed_items, other_items, ["user_id"])
            .groupBy(F.least("item_id", "other_id"), F.greatest("item_id", "other_id"))
            .agg(
                integer_divide(
                    F.sum(F.col("change") * F.col("old_and_new") * diagonal_factor), 2
                )
            )
            .toDF(*CELL_KEY, "co_count")
        )
        count_deltas = symmetrize(scratch.save(upper_triangle))
        return {
            "ratings": rating_deltas,
            "counts": count_deltas,
            "totals": row_totals(count_deltas),
        }
