"""Merge-on-read Parquet tables updated in atomic batches, each applied exactly once.

A batch writes only its changed rows to its own partitions, followed by a commit marker:

    <path>/<table>/part=00000007/bucket=3/            rows from batch 7 with keys in bucket 3
    <path>/<table>/part=00000000-00000015/bucket=3/   compacted rows from batches 0 to 15
    <path>/_applied/00000007-<label>                  commit marker for batch 7

Readers merge rows from committed batches only, so an interrupted write leaves the tables
unchanged. Files are sorted by key, so looking up or purging a few keys touches only their buckets,
and only some Parquet pages within them. Each path supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmate.operators.joins import ApproximateKeyFilter, LookupJoiner
from shelfmate.operators.ordering import top_k
from shelfmate.session import fits_broadcast, get_parallelism
from shelfmate.sources import folders, scratch

# Compact this many parts spanning equal numbers of batches into one. This keeps both read and
# write amplification logarithmic in the number of batches.
MERGE_EVERY = 16

# Minimum bucket count for new tables, which otherwise get one bucket per shuffle partition.
MIN_BUCKETS = 16

# Maximum number of keys to push down as a Parquet filter. Larger lookups use a join.
MAX_PUSHDOWN_KEYS = 500

MergeFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and its strategy for merging rows across batches.

    `merge` also receives each row's `batch` number and is reapplied to its own output. Without it,
    the table is append-only. Merged rows that fail the `live` predicate are tombstones.
    The `key` column is used for lookups and purges.
    """

    schema: str
    merge: MergeFunction | None = None
    key: str | None = None
    live: str = "true"


def merge_by_sum(key_cols: Sequence[str], count: str) -> MergeFunction:
    """Return a merge function that sums count deltas per key and drops keys that total zero."""
    return (
        lambda df: df.groupBy(*key_cols)
        .agg(F.sum(count).alias(count))
        .filter(F.col(count) != 0)
    )


def merge_by_latest(
    key_cols: Sequence[str], version_cols: Sequence[str] = ("batch",)
) -> MergeFunction:
    """Return a merge function that keeps the highest-version row per key. Nulls rank lowest."""
    return lambda df: top_k(
        df.select(F.struct("*").alias("row"), *key_cols, *version_cols),
        key_cols,
        [F.desc_nulls_last(name) for name in version_cols],
        1,
    ).select(*(name if name in key_cols else f"row.{name}" for name in df.columns))


class BatchTables:
    """A group of tables under one path that are updated together atomically."""

    def __init__(
        self, spark: SparkSession, path: str, tables: Mapping[str, TableSpec]
    ) -> None:
        self.spark = spark
        self.path = path
        self.tables = tables
        self._known: dict[str, str] = {}

    def apply(
        self, label: str, compute_changes: Callable[[], Mapping[str, DataFrame]]
    ) -> bool:
        """Commit a batch and return True, or return False if `label` was already committed.

        `compute_changes` returns the new rows for each changed table and may read the tables'
        current state.
        """
        applied_batches = self._applied()
        if label in applied_batches:
            return False
        batch_id = len(applied_batches)
        part = f"{batch_id:08d}"
        with scratch.scope(self.spark):
            changes_by_table = compute_changes()
            for name in self.tables:
                self._write(
                    name,
                    part,
                    changes_by_table.get(name) or self._scan(name, []),
                    batch_id,
                )
        folders.write_marker(
            self.spark, f"{self.path}/_applied/{part}-{quote(label, safe='')}"
        )
        applied_batches[label] = part
        self._merge_through(batch_id)
        return True

    def read(self, name: str, only: DataFrame | None = None) -> DataFrame:
        """Return a table's current rows, optionally filtered to the keys in `only`.

        `only` must have a single column of distinct keys.
        """
        spec = self.tables[name]
        if only is None:
            df = self._scan(name, self._live_parts(name))
        else:
            keys = scratch.save(only.withColumn("bucket", self._bucket(name)))
            collected_keys = keys.take(MAX_PUSHDOWN_KEYS + 1)
            df = self._scan(
                name, self._live_parts(name), _collect_distinct(keys, "bucket")
            )
            if len(collected_keys) <= MAX_PUSHDOWN_KEYS:
                df = df.filter(F.col(spec.key).isin([key for key, _ in collected_keys]))
            else:
                df = _filter_by_keys(df, keys.drop("bucket"), spec.key)
        merged = spec.merge(df) if spec.merge else df
        return merged.filter(spec.live).select(*self._fields(name).names)

    def labels(self) -> list[str]:
        """Return the labels of all committed batches, oldest first."""
        return list(self._applied())

    def read_batches(self, name: str, labels: Collection[str]) -> DataFrame:
        """Return the unmerged rows written to a table by the batches with the given labels."""
        parts = [part for label, part in self._applied().items() if label in labels]
        return self._scan(name, parts).select(*self._fields(name).names)

    def superseded(self) -> list[str]:
        """Return the folders that were superseded by compaction and can be expired.

        Only `read_batches` still needs them, to return the changes made by individual batches.
        """
        return [
            self._folder(name, part)
            for name in self.tables
            for part in sorted(self._stored_parts(name) - set(self._live_parts(name)))
            if int(part[-8:]) < len(self._applied())
        ]

    def purge(self, name: str, keys: DataFrame) -> None:
        """Hard-delete rows matching `keys` by rewriting their buckets, including superseded ones.

        `keys` must already be materialized.
        """
        buckets = _collect_distinct(keys, self._bucket(name))
        stored_rows = self._scan(name, self._stored_parts(name), buckets)
        joiner = LookupJoiner.of(stored_rows, keys.columns)
        flagged_rows = joiner.join(
            stored_rows, keys.withColumn("erased", F.lit(True)), "left"
        )
        affected_buckets = scratch.save(
            flagged_rows.groupBy("part", "bucket")
            .agg(F.count("erased").alias("n_erased"), F.count("*").alias("n_rows"))
            .filter(F.col("n_erased") > 0)
        )
        if affected_buckets.isEmpty():
            return
        # Dynamic partition overwrite replaces a partition only once its new files are complete,
        # but skips partitions with no output rows, so those must be cleared separately.
        retained_rows = flagged_rows.filter(F.isnull("erased")).join(
            affected_buckets, ["part", "bucket"], "semi"
        )
        writer = self._sorted(
            name, retained_rows.drop("erased"), "part", "bucket"
        ).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            f"{self.path}/{name}", "overwrite", ["part", "bucket"]
        )
        buckets_to_clear = (
            affected_buckets.filter("n_erased = n_rows")
            .groupBy("part")
            .agg(F.collect_list("bucket"))
        )
        for part, part_buckets in sorted(buckets_to_clear.collect()):
            self._empty(name, part, part_buckets)

    def _empty(self, name: str, part: str, buckets: Sequence[int]) -> None:
        folder = self._folder(name, part)
        empty_df = self._scan(name, [])
        if sum("=" in entry for entry in folders.list_names(self.spark, folder)) == len(
            buckets
        ):
            self._write(name, part, empty_df, 0)
            return
        for bucket in buckets:
            empty_df.drop("part", "bucket").write.parquet(
                f"{folder}/bucket={bucket}", "overwrite"
            )

    def _merge_through(self, batch_id: int) -> None:
        """Compact the most recent batches, up to and including `batch_id`.

        The number compacted is the largest power of MERGE_EVERY that divides the batch count.
        """
        n_batches = 1
        while (batch_id + 1) % (n_batches * MERGE_EVERY) == 0:
            n_batches *= MERGE_EVERY
        if n_batches == 1:
            return
        first_part = f"{batch_id + 1 - n_batches:08d}"
        compacted_part = f"{first_part}-{batch_id:08d}"
        for name, spec in self.tables.items():
            if spec.merge:
                parts = [part for part in self._live_parts(name) if part >= first_part]
                self._write(
                    name, compacted_part, spec.merge(self._scan(name, parts)), batch_id
                )
        folders.write_marker(self.spark, f"{self.path}/_merged/{compacted_part}")

    def _applied(self) -> dict[str, str]:
        """Return a mapping of committed batch labels to parts, oldest first.

        Commit markers are append-only, so the cache is valid as long as their count is unchanged.
        """
        folder = f"{self.path}/_applied"
        if folders.count_names(self.spark, folder) != len(self._known):
            markers = (
                name.split("-", 1) for name in folders.list_names(self.spark, folder)
            )
            self._known = {unquote(label): part for part, label in markers}
        return self._known

    def _live_parts(self, name: str) -> list[str]:
        """Return the minimal list of parts that covers each committed batch exactly once."""
        if not self.tables[name].merge:
            return list(self._applied().values())
        compacted_parts = folders.list_names(self.spark, f"{self.path}/_merged")
        widest_part_by_start = {int(part[:8]): part for part in compacted_parts}
        parts = []
        batch_id = 0
        n_batches = len(self._applied())
        while batch_id < n_batches:
            parts.append(widest_part_by_start.get(batch_id, f"{batch_id:08d}"))
            batch_id = int(parts[-1][-8:]) + 1
        return parts

    def _stored_parts(self, name: str) -> set[str]:
        entries = folders.list_names(self.spark, f"{self.path}/{name}")
        return {
            entry.removeprefix("part=")
            for entry in entries
            if entry.startswith("part=")
        }

    @cached_property
    def _n_buckets(self) -> int:
        default_n_buckets = max(MIN_BUCKETS, get_parallelism(self.spark))
        return folders.get_or_record_number(
            self.spark, f"{self.path}/_buckets", default_n_buckets
        )

    def _bucket(self, name: str) -> Column:
        key_field = self._fields(name)[self.tables[name].key]
        return F.pmod(
            F.xxhash64(F.col(key_field.name).cast(key_field.dataType)), self._n_buckets
        )

    def _fields(self, name: str) -> StructType:
        return StructType.fromDDL(self.tables[name].schema)

    def _folder(self, name: str, part: str) -> str:
        return f"{self.path}/{name}/part={part}"

    def _scan(
        self, name: str, parts: Iterable[str], buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the given parts, pruning file listing to `buckets` if at most half are requested."""
        paths = [self._folder(name, part) for part in parts]
        if buckets is not None and 2 * len(buckets) <= self._n_buckets:
            bucket_globs = (
                f"{path}/bucket={{{','.join(map(str, buckets))}}}" for path in paths
            )
            paths = [
                pattern
                for pattern in bucket_globs
                if folders.glob_exists(self.spark, pattern)
            ]
        schema = f"{self.tables[name].schema}, batch bigint, part string, bucket bigint"
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{name}"
        )
        return reader.parquet(*paths)

    def _sorted(self, name: str, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Rebalance and sort by key to produce few, sorted files per partition.

        Rebalancing still splits a bucket that contains a heavily skewed key.
        """
        return df.hint("rebalance", *partition_cols).sortWithinPartitions(
            *partition_cols, self.tables[name].key
        )

    def _write(self, name: str, part: str, df: DataFrame, batch_id: int) -> None:
        schema = self._fields(name)
        batch_col = F.lit(batch_id).cast("long")
        typed_rows = df.select(*schema.names).to(schema).withColumn("batch", batch_col)
        writer = typed_rows.write
        if self.tables[name].key:
            bucketed_rows = self._sorted(
                name, typed_rows.withColumn("bucket", self._bucket(name)), "bucket"
            )
            writer = bucketed_rows.write.partitionBy("bucket").option(
                "partitionOverwriteMode", "static"
            )
        writer.parquet(self._folder(name, part), "overwrite")


def _filter_by_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Semi-join `df` with materialized `keys`, dropping most unmatched rows before any shuffle."""
    joiner = LookupJoiner.of(df, [key])
    if not fits_broadcast(keys):
        df = ApproximateKeyFilter.of(
            keys, F.col(key).cast(df.schema[key].dataType)
        ).passed(df)
    return joiner.join(df, keys, "semi")


def _collect_distinct(df: DataFrame, column: Column | str) -> list:
    return [value for (value,) in df.select(column).distinct().collect()]
