"""Test data builders. All customers, orders and corrupted values are synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from patronage.silver.cleaning import clean_lines, clean_options
from patronage.tables import BRONZE_LINES, BRONZE_OPTIONS, BRONZE_TABLES, Table

PULL_TIMESTAMP = "20240701T030000"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
}
_order_ids = count(1_000_000)


def line(
    day: date | str = "2024-06-01", price: str | None = "10.00", **columns
) -> dict:
    """Build a raw order line with a unique order ID, unless ``order_id`` is given."""
    return {
        "order_id": next(_order_ids),
        "lineitem_id": 1,
        "user_id": "ann",
        "restaurant_id": "007",
        "creation_time_utc": f"{day} 12:00:00",
        "item_category": "Bowls",
        "item_price": price,
        "item_quantity": 1,
        "is_loyalty": False,
        "pulled_at": PULL_TIMESTAMP,
    } | columns


def option(order_id: int | None, price: str | None = "1.00", **columns) -> dict:
    """Build a raw option row for the first line of an order."""
    return {
        "order_id": order_id,
        "lineitem_id": 1,
        "option_group_name": "Add-ons",
        "option_name": "Egg",
        "option_price": price,
        "option_quantity": 1,
        "pulled_at": PULL_TIMESTAMP,
    } | columns


def calendar_day(day: date | str, **columns) -> dict:
    """Build a raw calendar row."""
    day = date.fromisoformat(str(day))
    return {
        "date_key": day,
        "year": day.year,
        "month": day.month,
        "week": day.isocalendar().week,
        "is_weekend": day.weekday() >= 5,
        "is_holiday": False,
        "pulled_at": PULL_TIMESTAMP,
    } | columns


def arrow(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_bronze_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from raw rows using a Bronze table's schema."""
    return spark.createDataFrame(arrow(table, rows), table.schema)


def make_table_df(
    spark: SparkSession, table: Table, columns: str, *rows: tuple
) -> DataFrame:
    """Cast string values for ``columns`` to a table's schema, leaving other columns null."""
    string_schema = pa.schema((name, pa.string()) for name in table.columns)
    data = pa.Table.from_pylist(
        [dict(zip(columns.split(), row)) for row in rows], string_schema
    )
    return table.conform(spark.createDataFrame(data).coalesce(2))


def make_silver_lines(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return clean_lines(make_bronze_df(spark, BRONZE_LINES, rows))


def make_silver_options(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return clean_options(make_bronze_df(spark, BRONZE_OPTIONS, rows))


def write_source(
    folder: Path, lines=(), options=(), calendar=(), prefix="source_"
) -> str:
    """Write a Parquet export of the source database."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, rows in zip(BRONZE_TABLES, (lines, options, calendar)):
        exported = arrow(table, rows).drop_columns("pulled_at")
        pq.write_table(exported, folder / f"{prefix}{table.name}.parquet")
    return str(folder)


def write_archive(folder: Path, lines=(), options=(), calendar=(), marks=None) -> str:
    """Write an archive of extracts. ``marks`` maps table names to watermark JSON strings."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, rows in zip(BRONZE_TABLES, (lines, options, calendar)):
        pq.write_table(arrow(table, rows), folder / f"{table.name}.parquet")
    marks = marks or {}
    manifest = {"table_name": list(marks), "body": list(marks.values())}
    schema = pa.schema((name, pa.string()) for name in manifest)
    pq.write_table(pa.table(manifest, schema), folder / "watermark_manifest.parquet")
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    """Write an empty archive and two empty nightly source exports."""
    for prefix in ("source_", "next_source_"):
        write_source(folder, prefix=prefix)
    return write_archive(folder)


def write_dirty_tables(folder: Path, seed: int = 1, n_orders: int = 700) -> str:
    """Write an archive and two nightly source exports with frequent, varied data quality issues."""
    rng = random.Random(seed)
    days = [date(2022, 6, 1) + timedelta(n) for n in range(0, 700, 14)]
    days += [date(2024, 4, 28) + timedelta(n) for n in range(76) if rng.random() < 0.5]
    days += map(
        date.fromisoformat, ["2023-02-28", "2023-08-29", "2023-12-30", "2024-06-30"]
    )
    users = [f"user{n}" for n in range(120)] + ["counter"] * 60
    categories = ["Bowls", "Soups"]
    pull_times = [
        "20230201T030000",
        "20240601T030000",
        "20240615T235959",
        PULL_TIMESTAMP,
    ]

    def maybe_corrupt(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.12 else value

    def random_price() -> str | None:
        invalid = (
            "N/A",
            "",
            "1e2",
            ".5",
            "5.",
            "12,50",
            None,
            "100000000",
            "99999999.995",
        )
        edge_cases = (" 4.505 ", "-0.005", "+3", "0", "99999999.99")
        return maybe_corrupt(f"{rng.randrange(100, 9000) / 100}", *invalid, *edge_cases)

    def random_timestamp(day: date) -> str | None:
        time = rng.choice(["00:00:00", "02:59:30", "23:59:59"])
        edge_cases = (
            f" {day}T{time}.123456Z ",
            f"{day}T{time}.5",
            f"{day} {time}\n",
            f"{day}",
        )
        invalid = (
            "2023-02-29 10:00:00",
            f"{day} 24:00:00",
            f"{day}T{time}+02:00",
            "",
            None,
        )
        return maybe_corrupt(f"{day} {time}", *edge_cases, *invalid)

    def generate_lines(order_id: int, day: date) -> list[dict]:
        user = rng.choice(users)
        restaurant = f"{rng.randrange(4):03d}"
        return [
            line(
                order_id=maybe_corrupt(order_id, order_id, None, 7),
                lineitem_id=maybe_corrupt(rng.choice([1, 2, 9, 10]), 1, 2, None),
                user_id=maybe_corrupt(
                    user, None, "", "USER1", "é" * 33, rng.choice(users)
                ),
                restaurant_id=maybe_corrupt(
                    restaurant, None, "", "1", "a/b=%2F *", "9" * 65
                ),
                creation_time_utc=random_timestamp(
                    maybe_corrupt(day, day + timedelta(7), rng.choice(days))
                ),
                item_category=maybe_corrupt(
                    rng.choice(categories), None, "", "bowls", "季" * 22
                ),
                item_price=random_price(),
                item_quantity=maybe_corrupt(1, None, 0, -3, 500, 2**31),
                is_loyalty=maybe_corrupt(day > date(2023, 9, 1), True, False, None),
                pulled_at=rng.choice(pull_times),
            )
            for _ in range(rng.randint(1, 4))
        ]

    def generate_options(order_id: int) -> list[dict]:
        return [
            option(
                maybe_corrupt(order_id, None, 7, order_id + 10 * n_orders),
                maybe_corrupt(
                    rng.choice(["-2.50", "-30", "0", "1.25"]), random_price()
                ),
                lineitem_id=maybe_corrupt(rng.choice([1, 2, 10]), None, 77),
                option_group_name=maybe_corrupt("Discount", None, "", "Add-ons"),
                option_name=maybe_corrupt(
                    rng.choice(["Promo", "promo"]), None, "", 'a "note"\n🙂'
                ),
                option_quantity=maybe_corrupt(1, None, 0, -1, 3, 2**31),
                pulled_at=rng.choice(pull_times),
            )
            for _ in range(rng.randint(0, 3))
        ]

    def generate_calendar(pulled_at: str) -> list[dict]:
        null_fields = dict.fromkeys(
            ["year", "month", "week", "is_weekend", "is_holiday"]
        )
        rows = [
            calendar_day(date(2023, 1, 1) + timedelta(n), pulled_at=pulled_at)
            | maybe_corrupt(
                {"is_holiday": rng.random() < 0.2},
                null_fields,
                {"month": None},
                {"week": None},
            )
            for n in range(570)
            if rng.random() < 0.9
        ]
        return rows + rows[::9]

    def flatten_with_duplicates(groups: Iterable[list[dict]]) -> list[dict]:
        rows = [row for group in groups for row in group]
        return rng.sample(rows + rows[::11], len(rows + rows[::11]))

    lines = flatten_with_duplicates(
        generate_lines(order, rng.choice(days)) for order in range(n_orders)
    )
    options = flatten_with_duplicates(map(generate_options, range(n_orders)))
    recent_ids = range(n_orders * 9 // 10, n_orders * 11 // 10)
    write_source(
        folder,
        lines[::3]
        + flatten_with_duplicates(
            generate_lines(order, rng.choice(days[-16:])) for order in recent_ids
        ),
        options[::7] + flatten_with_duplicates(map(generate_options, recent_ids)),
        generate_calendar(PULL_TIMESTAMP),
    )
    watermarks = {
        "order_items": '{"last_watermark": "2024-07-01 02:59:30"}',
        "retired": '{"last_wat',
    }
    write_archive(
        folder,
        lines,
        options,
        generate_calendar(pull_times[0]) + generate_calendar(PULL_TIMESTAMP),
        watermarks,
    )
    next_batch_ids = range(0, n_orders * 12 // 10, 15)
    return write_source(
        folder,
        lines[::5]
        + flatten_with_duplicates(
            generate_lines(order, date(2024, 7, 20)) for order in next_batch_ids
        ),
        flatten_with_duplicates(map(generate_options, next_batch_ids[::2]))
        + flatten_with_duplicates(map(generate_options, range(1, 40))),
        generate_calendar(PULL_TIMESTAMP),
        prefix="next_source_",
    )
