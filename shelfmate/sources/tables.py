"""Schemas and Parquet I/O for the shop's input tables and job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate.sources import scratch

# Read schema for each table. The source files may contain additional columns.
SCHEMAS = {
    "ratings": (
        "rating_id bigint, user_id bigint, item_id bigint, rating double,"
        " rated_at timestamp, received_at timestamp"
    ),
    "visitor_ratings": "user_id bigint, item_id bigint, rating double",
    "rating_changes": (
        "change_id bigint, change_kind string, user_id bigint, item_id bigint, rating double,"
        " changed_at timestamp"
    ),
    "impressions": (
        "impression_id bigint, request_id bigint, user_id bigint, item_id bigint, slot int,"
        " shown_at timestamp, clicked boolean"
    ),
    "products": (
        "item_id bigint, department string, category_id bigint, tags array<string>,"
        " available boolean, replaced_by bigint"
    ),
    "shoppers": "user_id bigint, market string, erase_requested_at timestamp",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def compute_content_digest(df: DataFrame) -> str:
    """Return an order-independent digest of all rows, including duplicates."""
    # xxhash64 skips nulls, so include null flags to detect a value moving between columns.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(38,0)")
    row_count, hash_sum = df.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"


def resolve_output_folder(spark: SparkSession, output: str | None, label: str) -> str:
    """Return `output` if given, otherwise a new path in the shared checkpoint folder."""
    return output or scratch.new_scratch_path(spark, label)
