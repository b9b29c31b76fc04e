"""Rules for casting, validating and deduplicating raw order lines and options.

IDs keep their source type here, because numbers sort and join faster than strings. They are cast
to strings when written with the Silver schema. Undeclared columns are passed through.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, nullif, trunc, when

from patronage.functions.dates import utc_date
from patronage.functions.parsing import parse_price, parse_time
from patronage.operators.keys import KeySet
from patronage.operators.repeats import split_duplicate_candidates
from patronage.operators.versions import deduplicate_by_key, deduplicate_in_chunks
from patronage.sources.bronze import latest_pull
from patronage.tables import (
    BRONZE_LINES,
    BRONZE_OPTIONS,
    CALENDAR_ATTRIBUTES,
    LINE_KEY,
    OPTION_KEY,
    SILVER_LINES,
    SILVER_OPTIONS,
    Table,
)

# The latest pull takes precedence. The other columns break ties within a pull deterministically.
LINE_PRECEDENCE = (
    "pulled_at",
    "creation_time_utc",
    "item_price",
    "item_quantity",
    "user_id",
    "restaurant_id",
    "item_category",
    "is_loyalty",
)
OPTION_PRECEDENCE = ("pulled_at", "option_price", "option_quantity")

_QUARTER = "_quarter_start"


def cast_lines(raw: DataFrame) -> DataFrame:
    """Cast all line versions that have a non-null key. Unparseable values become null."""
    return raw.filter(_has_key()).withColumns(
        {
            "restaurant_id": nullif("restaurant_id", lit("")),
            "creation_time_utc": parse_time(col("creation_time_utc")),
            "item_price": parse_price(col("item_price")),
            "item_quantity": col("item_quantity").try_cast("int"),
        }
    )


def clean_lines(raw: DataFrame) -> DataFrame:
    """Deduplicate lines with a valid timestamp by precedence, keeping guest orders and refunds."""
    has_timestamp = col("creation_time_utc").isNotNull()
    precedence = (*LINE_PRECEDENCE, *_undeclared_columns(raw, BRONZE_LINES))
    deduplicated = deduplicate_in_chunks(
        cast_lines(raw), LINE_KEY, precedence, has_timestamp
    )
    return deduplicated.withColumns(_derived_columns())


def clean_stored_lines(raw: DataFrame) -> DataFrame:
    """Clean stored pulls like ``clean_lines``, with extra scans to avoid shuffling unique lines."""
    unique_lines, duplicate_candidates = split_duplicate_candidates(
        raw.filter(_has_key()), LINE_KEY
    )
    event_time = col("creation_time_utc")
    # Filter with explode: predicate pushdown on a plain filter would parse every timestamp twice.
    non_null_time = explode(when(event_time.isNotNull(), array(event_time)))
    typed = cast_lines(unique_lines).withColumn("creation_time_utc", non_null_time)
    return clean_lines(duplicate_candidates).unionByName(
        typed.withColumns(_derived_columns())
    )


def arranged_lines(raw: DataFrame) -> DataFrame:
    """Clean lines and rebalance them by restaurant and quarter.

    Derived columns are dropped and then recomputed to reduce the shuffle size.
    """
    lines = clean_stored_lines(raw).withColumn(_QUARTER, trunc("order_date", "quarter"))
    rebalanced = lines.drop(*_derived_columns()).hint(
        "rebalance", "restaurant_id", _QUARTER
    )
    return rebalanced.drop(_QUARTER).withColumns(_derived_columns())


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Return the raw rows that ``clean_lines`` rejects, with a ``reason`` column."""
    return _get_rejected_rows(
        raw, parse_time(col("creation_time_utc")).isNull(), "bad_time"
    )


def cast_options(raw: DataFrame) -> DataFrame:
    """Cast all option versions that have a non-null line key."""
    return raw.filter(_has_key()).withColumns(
        {
            "option_price": parse_price(col("option_price")),
            "option_quantity": col("option_quantity").try_cast("int"),
        }
    )


def clean_options(raw: DataFrame) -> DataFrame:
    """Deduplicate options with a positive quantity by precedence, keeping discounts."""
    precedence = (*OPTION_PRECEDENCE, *_undeclared_columns(raw, BRONZE_OPTIONS))
    return deduplicate_by_key(
        cast_options(raw.filter(_has_valid_quantity())), OPTION_KEY, precedence
    )


def arranged_options(raw: DataFrame) -> DataFrame:
    """Range-partition options by key and clean them, reusing the shuffle for deduplication."""
    return clean_options(raw.repartitionByRange(*OPTION_KEY))


def rejected_options(raw: DataFrame) -> DataFrame:
    """Return the raw rows that ``clean_options`` rejects, with a ``reason`` column."""
    return _get_rejected_rows(
        raw, ~_has_valid_quantity().eqNullSafe(True), "bad_quantity"
    )


def filter_to_batch_lines(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the stored lines or options whose line key appears in the batch."""
    return KeySet(_line_keys(stored, batch).distinct()).matching(stored)


def prefilter_to_batch_lines(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return a superset of ``filter_to_batch_lines`` without a shuffle, ahead of an exact join."""
    return KeySet(_line_keys(stored, batch)).around(stored)


def option_amount() -> Column:
    """Return an option's price times its quantity, which is negative for a discount."""
    return col("option_price") * col("option_quantity")


def is_discount() -> Column:
    """Return a condition that is true for any option with a negative price, regardless of name."""
    return col("option_price") < 0


def clean_calendar(raw: DataFrame) -> DataFrame:
    """Return the latest calendar pull, deduplicated by date to prevent join fan-out."""
    return deduplicate_by_key(latest_pull(raw), ["date_key"], list(CALENDAR_ATTRIBUTES))


def _derived_columns() -> dict[str, Column]:
    return {
        "order_date": utc_date(col("creation_time_utc")),
        "line_revenue": col("item_price") * col("item_quantity"),
    }


def _line_keys(stored: DataFrame, batch: DataFrame) -> DataFrame:
    # Cast to the stored type, because key ranges differ between numeric and string ordering.
    keys = (col(name).try_cast(stored.schema[name].dataType) for name in LINE_KEY)
    return batch.filter(_has_key()).select(*keys).toDF(*LINE_KEY)


def _undeclared_columns(raw: DataFrame, table: Table) -> list[str]:
    return sorted(set(raw.columns) - set(table.columns))


def _has_key() -> Column:
    return col("order_id").isNotNull() & col("lineitem_id").isNotNull()


def _has_valid_quantity() -> Column:
    return col("option_quantity").try_cast("bigint").between(1, 2**31 - 1)


def _get_rejected_rows(
    raw: DataFrame, is_invalid: Column, invalid_reason: str
) -> DataFrame:
    reason = when(_has_key(), invalid_reason).otherwise("missing_key")
    return raw.filter(~_has_key() | is_invalid).withColumn("reason", reason)


@dataclass(frozen=True)
class Feed:
    """A Bronze source table, its Silver target table and the transformations between them.

    ``arranged`` returns the same rows as ``clean``, partitioned to match the Silver storage layout.
    """

    bronze: Table
    silver: Table
    clean: Callable[[DataFrame], DataFrame]
    rejected: Callable[[DataFrame], DataFrame]
    precedence: tuple[str, ...]
    arranged: Callable[[DataFrame], DataFrame]


LINES = Feed(
    BRONZE_LINES,
    SILVER_LINES,
    clean_lines,
    rejected_lines,
    LINE_PRECEDENCE,
    arranged_lines,
)
OPTIONS = Feed(
    BRONZE_OPTIONS,
    SILVER_OPTIONS,
    clean_options,
    rejected_options,
    OPTION_PRECEDENCE,
    arranged_options,
)
FEEDS = (LINES, OPTIONS)
