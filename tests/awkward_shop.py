"""A small synthetic shop dataset with edge cases such as nulls, duplicates and skewed keys."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ID, TIME = pa.int64(), pa.timestamp("us", "UTC")
RATING_FIELDS = {"user_id": ID, "item_id": ID, "rating": pa.float64()}
TABLE_SCHEMAS = {
    "ratings": {
        "rating_id": ID,
        **RATING_FIELDS,
        "rated_at": TIME,
        "received_at": TIME,
    },
    "visitor_ratings": RATING_FIELDS,
    "rating_changes": {
        "change_id": ID,
        "change_kind": pa.string(),
        **RATING_FIELDS,
        "changed_at": TIME,
    },
    "impressions": {
        "impression_id": ID,
        "request_id": ID,
        "user_id": ID,
        "item_id": ID,
        "slot": pa.int32(),
        "shown_at": TIME,
        "clicked": pa.bool_(),
    },
    "products": {
        "item_id": ID,
        "department": pa.string(),
        "category_id": ID,
        "tags": pa.list_(pa.string()),
        "available": pa.bool_(),
        "replaced_by": ID,
    },
    "shoppers": {"user_id": ID, "market": pa.string(), "erase_requested_at": TIME},
    "orders": {"o_orderkey": ID, "o_custkey": ID},
    "lineitem": {"l_orderkey": ID, "l_partkey": ID, "l_quantity": pa.float64()},
}

GUEST, COLLECTOR, BESTSELLER = 0, -5, 2**40
BASE_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)
USERS = [*range(1, 70), 2**41]
ITEMS = [-3, *range(30)]

# Covers a six-hop chain, a cycle with an incoming edge, a self-loop and a dangling reference.
REPLACED_BY = {
    1: 2,
    2: 3,
    3: 4,
    4: 5,
    5: 6,
    6: 7,
    10: 11,
    11: 12,
    12: 10,
    13: 12,
    14: 14,
    15: 999,
}


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)

    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    def random_rating():
        edge_cases = [0.0, -1.0, 10.0, math.nan, math.inf, None]
        return rng.choice(edge_cases) if rng.random() < 0.04 else rng.randint(1, 10) / 2

    def random_timestamp():
        """Pick a timestamp. Some fall on split boundaries and some are exactly 30 minutes apart."""
        day = rng.choice([0, 30, 31, 181, 182, 270, 304, 305, 306, 312, 334, 335, 350])
        return BASE_TIME + timedelta(
            days=day, minutes=rng.choice([0, 0, 30, 61, 75, 1430])
        )

    def add_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 20) + rows[:1] * 30

    def random_user_item():
        return maybe_null(rng.choice(USERS)), maybe_null(rng.choice(ITEMS))

    pairs = [(GUEST, rng.choice([BESTSELLER, 1, 2])) for _ in range(250)]
    pairs += [(user, BESTSELLER) for user in USERS[::2]]
    pairs += [(COLLECTOR, item) for item in ITEMS]
    pairs += [random_user_item() for _ in range(300)]
    pairs += [(user, item) for user in range(20, 34) for item in range(20, 25)]
    overlapping_pairs = [(100 + n, item) for n in range(5) for item in range(n, 24)]
    chain_pairs = [(200 + n, 200 + n + step) for n in range(12) for step in (0, 1)]
    ratings = [
        (
            rating_id,
            *pair,
            random_rating(),
            maybe_null(random_timestamp()),
            random_timestamp(),
        )
        for rating_id, pair in enumerate(
            pairs + overlapping_pairs + chain_pairs + [(300, 300)]
        )
    ]
    change_kinds = ["upsert"] * 5 + ["delete"] * 3 + ["UPSERT", None]
    click_labels = [True, False, None]
    tags = ["red", "RED", "blue", "wool", "soft", "Été", "tall", None]
    return {
        "ratings": add_duplicates(ratings),
        "visitor_ratings": add_duplicates(
            [(*random_user_item(), random_rating()) for _ in range(60)]
            + [(500, item, 3.0) for item in ITEMS]
            + [(501, 999, 4.0), (502, 205, 4.0)]
        ),
        "rating_changes": add_duplicates(
            [
                (
                    n,
                    rng.choice(change_kinds),
                    *rng.choice(pairs),
                    random_rating(),
                    maybe_null(random_timestamp()),
                )
                for n in range(200)
            ]
        ),
        "impressions": add_duplicates(
            [
                (
                    n,
                    max(n // 4, 25),
                    *pair,
                    n % 3 + 1,
                    random_timestamp(),
                    rng.choice(click_labels),
                )
                for n, pair in enumerate(
                    [random_user_item() for _ in range(200)] + pairs[::7]
                )
            ]
        ),
        "products": [
            (
                item,
                rng.choice(["tools", "Tools", "décor", "unknown", None]),
                rng.choice([1, 1, 1, 1, 2, 3, None]),
                maybe_null(rng.choices(tags, k=rng.randint(0, 7))),
                rng.choice([True, True, True, False, None]),
                REPLACED_BY.get(item),
            )
            for item in [BESTSELLER, *range(28), *range(40, 80), *range(200, 210)]
        ],
        "shoppers": [
            (
                user,
                rng.choice(["north", "North ", "south", " ", None]),
                BASE_TIME if user in (3, 21, 100, 200, 300) else None,
            )
            for user in [GUEST, COLLECTOR, *range(1, 60), 100, 200, 201, 300, 400]
        ],
        "orders": [(n, maybe_null(n % 9)) for n in range(40)],
        "lineitem": add_duplicates(
            [
                (
                    max(rng.randrange(45), 15),
                    random_user_item()[1],
                    maybe_null(quantity),
                )
                for quantity in [*range(-7, 60), 0.5, math.nan, math.inf] * 2
            ]
        ),
    }


def write(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every shop table as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(output_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(output_dir)


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    records = [dict(zip(TABLE_SCHEMAS[table], row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[table])), path)
