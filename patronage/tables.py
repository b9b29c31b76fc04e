"""Declared schemas, keys and file layouts of the Bronze, Silver and Gold tables.

Tables are always read with an explicit schema: inference would turn the partition value
``restaurant_id=000007`` into the number 7.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

# The top-level partition column of batched tables.
BATCH_COLUMN = "batch"


@dataclass(frozen=True)
class Table:
    """The schema, key and storage layout of a table.

    ``required`` columns are NOT NULL in the warehouse. Merges rewrite whole partitions.
    ``partition_by`` lists columns or ``derived`` expressions, which appear only in directory names,
    and ``cluster_by`` sets the sort order within a partition. ``in_batches`` tables are appended to
    in named batches. ``is_open`` enables schema evolution, which preserves undeclared columns.
    """

    layer: str
    name: str
    columns: Mapping[str, str] = field(hash=False)
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    derived: Mapping[str, str] = field(default_factory=dict, hash=False)
    in_batches: bool = False
    is_open: bool = False

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def day_column(self) -> str | None:
        """The date partition column, or None if the table is not partitioned by day."""
        return next(
            (name for name in self.partition_by if self.columns.get(name) == "date"),
            None,
        )

    def with_columns(self, columns: Mapping[str, str]) -> "Table":
        """Return a copy of this table definition with columns added or their types overridden."""
        return replace(self, columns={**self.columns, **columns})

    def fitted_to(self, df: DataFrame) -> "Table":
        """Return this table with its schema evolved to match ``df``, if ``is_open`` is set.

        Adds new columns, takes struct types from ``df`` and widens bigint to string where needed.
        """

        def should_use_incoming_type(
            declared_type: str | None, incoming_type: str
        ) -> bool:
            widens_to_string = (declared_type, incoming_type) == ("bigint", "string")
            return (
                not declared_type
                or declared_type.startswith("struct")
                or widens_to_string
            )

        incoming_types = df.dtypes if self.is_open else ()
        return self.with_columns(
            {
                name: dtype
                for name, dtype in incoming_types
                if should_use_incoming_type(self.columns.get(name), dtype)
            }
        )

    def conform(self, df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
        """Select the declared columns and cast to their types. Values that overflow become null."""
        names = self.columns if subset is None else subset
        return df.selectExpr(
            *(
                f"try_cast(`{name}` AS {self.columns[name]}) AS `{name}`"
                for name in names
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the declared schema."""
        null_columns = (
            f"cast(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        )
        return spark.range(1).selectExpr(*null_columns).limit(0)

    def literal(self, spark: SparkSession, rows: Iterable[Iterable]) -> DataFrame:
        """Build a single-partition DataFrame from a few literal rows, such as model coefficients."""
        structs = (struct(*map(lit, row)) for row in rows)
        df = spark.range(0, 1, numPartitions=1).select(inline(array(*structs)))
        return self.conform(df.toDF(*self.columns))

    def quarantine(self) -> "Table":
        """Return the quarantine table for this table's rejected rows and their rejection reasons."""
        name = f"{self.layer}_{self.name}"
        columns = {**self.columns, "reason": "string"}
        return Table(
            "quarantine",
            name,
            columns,
            in_batches=self.in_batches,
            is_open=self.is_open,
        )

    def change_log(self) -> "Table":
        """Return the change log table, with before and after images per key for the latest update."""
        key_columns = {name: self.columns[name] for name in self.key}
        fields = (
            f"{name}: {dtype}"
            for name, dtype in self.columns.items()
            if name not in key_columns
        )
        row_type = f"struct<{', '.join(fields)}>"
        columns = {
            **key_columns,
            "change": "string",
            "before": row_type,
            "after": row_type,
        }
        name = f"{self.name}_changes"
        return Table(self.layer, name, columns, in_batches=True, is_open=self.is_open)


def by_quarter(date_column: str) -> dict[str, str]:
    """Return a derived quarterly partition, for tables where changes mostly affect recent dates."""
    return {"quarter": f"concat(year({date_column}), 'Q', quarter({date_column}))"}


# Order IDs increase over time, so their length and first two characters co-locate recent orders.
BY_ORDER_RANGE = {
    "order_range": "concat(length(order_id), '-', left(order_id, least(length(order_id) - 7, 2)))"
}
BY_CUSTOMER_BUCKET = {"bucket": "pmod(xxhash64(user_id), 16)"}

LINE_KEY = ("order_id", "lineitem_id")
OPTION_KEY = (*LINE_KEY, "option_group_name", "option_name")

CALENDAR_ATTRIBUTES = {
    "year": "int",
    "month": "int",
    "week": "int",
    "is_weekend": "boolean",
    "is_holiday": "boolean",
}

# Widths, in UTF-8 bytes, of the warehouse's text columns.
TEXT_WIDTHS = {
    "user_id": 64,
    "restaurant_id": 64,
    "item_category": 64,
    "segment": 20,
    "clv_tier": 10,
}

BRONZE_LINES = Table(
    "bronze",
    "order_items",
    {
        "order_id": "bigint",
        "lineitem_id": "bigint",
        "user_id": "string",
        "restaurant_id": "string",
        "creation_time_utc": "string",
        "item_category": "string",
        "item_price": "string",
        "item_quantity": "bigint",
        "is_loyalty": "boolean",
        "pulled_at": "string",
    },
    key=LINE_KEY,
    partition_by=("pulled_at",),
    in_batches=True,
    is_open=True,
)

BRONZE_OPTIONS = Table(
    "bronze",
    "order_item_options",
    {
        "order_id": "bigint",
        "lineitem_id": "bigint",
        "option_group_name": "string",
        "option_name": "string",
        "option_price": "string",
        "option_quantity": "bigint",
        "pulled_at": "string",
    },
    key=OPTION_KEY,
    partition_by=("pulled_at",),
    in_batches=True,
    is_open=True,
)

BRONZE_CALENDAR = Table(
    "bronze",
    "date_dim",
    {"date_key": "date", **CALENDAR_ATTRIBUTES, "pulled_at": "string"},
    key=("date_key",),
    partition_by=("pulled_at",),
    in_batches=True,
    is_open=True,
)

BRONZE_TABLES = (BRONZE_LINES, BRONZE_OPTIONS, BRONZE_CALENDAR)

# Silver rows retain their ingestion timestamp so they can be ranked against later versions.
SILVER_LINES = Table(
    "silver",
    "order_items",
    {
        "user_id": "string",
        "order_id": "string",
        "lineitem_id": "string",
        "restaurant_id": "string",
        "creation_time_utc": "timestamp",
        "order_date": "date",
        "item_category": "string",
        "is_loyalty": "boolean",
        "item_price": "decimal(10,2)",
        "item_quantity": "int",
        "line_revenue": "decimal(21,2)",
        "pulled_at": "string",
    },
    key=LINE_KEY,
    partition_by=("restaurant_id", "quarter"),
    cluster_by=("order_date", *LINE_KEY),
    derived=by_quarter("order_date"),
    is_open=True,
)

SILVER_OPTIONS = Table(
    "silver",
    "order_item_options",
    {
        "order_id": "string",
        "lineitem_id": "string",
        "option_group_name": "string",
        "option_name": "string",
        "option_price": "decimal(10,2)",
        "option_quantity": "int",
        "pulled_at": "string",
    },
    key=OPTION_KEY,
    partition_by=("order_range",),
    cluster_by=LINE_KEY,
    derived=BY_ORDER_RANGE,
    is_open=True,
)

CLV = Table(
    "gold",
    "customer_clv_daily",
    {
        "user_id": "string",
        "snapshot_date": "date",
        "daily_spend": "decimal(12,2)",
        "cumulative_spend": "decimal(12,2)",
        "order_count_to_date": "int",
        "avg_order_value": "decimal(10,2)",
        "clv_to_date": "decimal(12,2)",
        "clv_tier": "string",
        "days_since_first_order": "int",
        "insert_date": "timestamp",
        "daily_order_count": "int",
    },
    key=("user_id", "snapshot_date"),
    required=("user_id", "snapshot_date"),
    partition_by=("snapshot_date",),
    cluster_by=("user_id",),
)

# The CLV files also store the full daily spend when it overflows, so totals can be recomputed.
CLV_WITH_OVERFLOW = CLV.with_columns({"outsized_spend": "decimal(38,2)"})

# The latest state of each customer. Written with the CLV history and kept in sync with it.
CURRENT_CLV = Table(
    "gold",
    "customer_clv_current",
    {
        "user_id": "string",
        "first_order_date": "date",
        "last_order_date": "date",
        "clv_to_date": "decimal(12,2)",
        "order_count_to_date": "int",
    },
    key=("user_id",),
)

RFM = Table(
    "gold",
    "customer_rfm_segments",
    {
        "user_id": "string",
        "recency_days": "int",
        "frequency": "int",
        "monetary": "decimal(12,2)",
        "r_score": "smallint",
        "f_score": "smallint",
        "m_score": "smallint",
        "segment": "string",
        "last_order_date": "date",
    },
    key=("user_id",),
    required=("user_id",),
)

CHURN = Table(
    "gold",
    "customer_churn_indicators",
    {
        "user_id": "string",
        "days_since_last_order": "int",
        "avg_inter_order_gap_days": "decimal(8,2)",
        "spend_change_pct": "decimal(8,2)",
        "is_at_risk": "boolean",
    },
    key=("user_id",),
    required=("user_id",),
)

SALES = Table(
    "gold",
    "sales_trends_daily",
    {
        "sales_date": "date",
        "restaurant_id": "string",
        "item_category": "string",
        "total_revenue": "decimal(12,2)",
        "order_count": "int",
        **CALENDAR_ATTRIBUTES,
    },
    key=("sales_date", "restaurant_id", "item_category"),
    required=("sales_date",),
    partition_by=("year", "month"),
    cluster_by=("sales_date", "restaurant_id"),
)

LOYALTY = Table(
    "gold",
    "loyalty_program_comparison",
    {
        "is_loyalty": "boolean",
        "avg_spend": "decimal(10,2)",
        "repeat_orders": "int",
        "avg_clv": "decimal(12,2)",
        "customer_count": "int",
    },
    key=("is_loyalty",),
    required=("is_loyalty",),
)

LOCATIONS = Table(
    "gold",
    "location_performance",
    {
        "restaurant_id": "string",
        "total_revenue": "decimal(12,2)",
        "avg_order_value": "decimal(10,2)",
        "orders_per_day": "decimal(10,2)",
        "revenue_rank": "int",
    },
    key=("restaurant_id",),
    required=("restaurant_id",),
)

DISCOUNTS = Table(
    "gold",
    "discount_effectiveness",
    {
        "has_discount": "boolean",
        "order_count": "int",
        "avg_order_revenue": "decimal(10,2)",
        "total_revenue": "decimal(14,2)",
    },
    key=("has_discount",),
    required=("has_discount",),
)

# Fully rebuilt and reloaded nightly, after the CLV table, which one of them depends on.
SUMMARY_TABLES = (RFM, CHURN, SALES, LOYALTY, LOCATIONS, DISCOUNTS)
GOLD_TABLES = (CLV, *SUMMARY_TABLES)
