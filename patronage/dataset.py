"""Unified read access to every table in the data model, whether stored or derived on demand."""

from collections.abc import Callable
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from patronage import tables
from patronage.defaults import AS_OF
from patronage.gold import churn, clv, comparisons, rfm, sales
from patronage.silver.cleaning import (
    FEEDS,
    LINES,
    OPTIONS,
    Feed,
    clean_calendar,
    clean_stored_lines,
)
from patronage.sources.bronze import read_bronze
from patronage.sources.files import Folder
from patronage.sources.lake import Lake
from patronage.sources.scratch import materialize, materialize_as_table
from patronage.tables import Table

_LAKE_OR_ARCHIVE_GLOB = "{control,bronze,silver,gold,order_item*.parquet}"
# Silver columns used only to deduplicate record versions and to compute ``line_revenue``.
_CLEANING_COLUMNS = ("pulled_at", "item_price", "item_quantity")


class Dataset:
    """Read access to a lake. Tables that are not stored are derived from the upstream layer.

    With ``rescanned``, derived Silver tables are materialized to scratch space, which avoids
    recomputing them across multiple actions. A job that has stored the ``customer_activity``
    aggregate can assign it to ``activity``; customer-level tables are then derived from it.
    """

    def __init__(self, lake: Lake, as_of: date = AS_OF, rescanned: bool = False):
        self.lake = lake
        self.as_of = as_of
        self.activity: DataFrame | None = None
        self._rescanned = rescanned

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        as_of: date = AS_OF,
        rescanned: bool = False,
    ) -> "Dataset":
        """Open a lake's base folder, or an archive of Bronze pulls."""
        if not Folder(spark, str(folder)).last_name(_LAKE_OR_ARCHIVE_GLOB):
            raise FileNotFoundError(f"{folder} is neither a lake nor an archive")
        return cls(Lake(spark, folder, read_only=True), as_of, rescanned)

    def bronze(self, table: Table) -> DataFrame:
        return read_bronze(self.lake, table)

    @cached_property
    def lines(self) -> DataFrame:
        return self._silver(LINES)

    @cached_property
    def options(self) -> DataFrame:
        return self._silver(OPTIONS)

    @cached_property
    def calendar(self) -> DataFrame:
        return clean_calendar(self.bronze(tables.BRONZE_CALENDAR))

    @cached_property
    def value_history(self) -> DataFrame:
        """The lifetime value history, skipping the extra pass needed to compute tiers."""
        return self.value_history_of(lambda df: df)

    def value_history_of(
        self, customer_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read or derive lifetime value history only for customers matching the filter."""
        if self.lake.exists(tables.CLV):
            return customer_filter(self.lake.read(tables.CLV))
        history_df = clv.daily_history(
            clv.priced_lines(customer_filter(self.lines), self.options)
        )
        return tables.CLV.conform(history_df, history_df.columns)

    @cached_property
    def current_values(self) -> DataFrame:
        """Each customer's latest lifetime value."""
        if self.lake.exists(tables.CURRENT_CLV):
            return self.lake.read(tables.CURRENT_CLV)
        if self.activity is not None:
            return clv.current_values(self.activity, counts="day_orders")
        return clv.current_values(clv.priced_lines(self.lines, self.options))

    def gold(self, table: Table) -> DataFrame:
        """Read a stored Gold table, or derive it if it does not exist."""
        return self.lake.read(table) if self.lake.exists(table) else self.derive(table)

    def stored_gold(self, table: Table) -> DataFrame:
        """Like ``gold``, but always a file scan; derived tables are written to scratch space."""
        df = self.gold(table)
        return df if self.lake.exists(table) else materialize_as_table(table, df)

    def derive(self, table: Table) -> DataFrame:
        """Recompute a Gold table from its inputs."""
        has_activity = self.activity is not None
        match table:
            case tables.CLV:
                return clv.clv_daily(self.lines, self.options)
            case tables.RFM if has_activity:
                return rfm.rfm_segments(self.activity, self.as_of, counts="orders")
            case tables.RFM:
                return rfm.rfm_segments(self.lines, self.as_of)
            case tables.CHURN:
                source_df = self.activity if has_activity else self.lines
                return churn.churn_indicators(source_df, self.as_of)
            case tables.SALES:
                return sales.sales_trends(self.lines, self.calendar)
            case tables.LOYALTY if has_activity:
                clv_df = self.current_values
                return comparisons.loyalty_comparison(
                    self.activity, clv_df, counts="flag_orders"
                )
            case tables.LOYALTY:
                return comparisons.loyalty_comparison(self.lines, self.current_values)
            case tables.LOCATIONS:
                return sales.location_performance(self.lines)
            case tables.DISCOUNTS:
                return comparisons.discount_effectiveness(self.lines, self.options)
        raise ValueError(f"{table.name} is not a Gold table")

    def register_views(self) -> list[str]:
        """Register Bronze and the stored Silver and Gold tables as temp views for ``spark.sql``.

        Gold views use the table name; the others add a layer prefix, e.g. ``silver_order_items``.
        """
        views = {
            f"bronze_{table.name}": self.bronze(table) for table in tables.BRONZE_TABLES
        }
        for table in (LINES.silver, OPTIONS.silver, *tables.GOLD_TABLES):
            if self.lake.exists(table):
                name = f"{table.layer}_{table.name}".removeprefix("gold_")
                views[name] = self.lake.read(table)
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return list(views)

    def _silver(self, feed: Feed) -> DataFrame:
        is_stored = self.lake.exists(feed.silver)
        clean = clean_stored_lines if self._rescanned and feed is LINES else feed.clean
        df = (
            self.lake.read(feed.silver)
            if is_stored
            else clean(self.bronze(feed.bronze))
        )
        if not is_stored and self._has_text_ids:
            df = df.withColumns(
                {name: df[name].cast("string") for name in tables.LINE_KEY}
            )
        df = df.select(
            *(name for name in feed.silver.columns if name not in _CLEANING_COLUMNS)
        )
        return materialize(df) if self._rescanned and not is_stored else df

    @cached_property
    def _has_text_ids(self) -> bool:
        """Whether any Bronze pull has string IDs, which rules out numeric join keys."""
        bronze_dfs = (
            self.lake.read(feed.bronze)
            for feed in FEEDS
            if self.lake.exists(feed.bronze)
        )
        return any(
            (name, "string") in df.dtypes
            for df in bronze_dfs
            for name in tables.LINE_KEY
        )
