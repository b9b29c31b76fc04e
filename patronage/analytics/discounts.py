"""Net order revenue and discount cost reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when

from patronage.functions.dates import utc_date
from patronage.functions.money import mean, ratio, total
from patronage.operators.keys import join_in_runs, join_large, join_null_safe, union_all
from patronage.silver.cleaning import is_discount, option_amount
from patronage.sources.scratch import materialize
from patronage.tables import LINE_KEY

_OFFER_KEY = ("option_group_name", "option_name")


def order_totals(lines: DataFrame, options: DataFrame) -> DataFrame:
    """Compute item revenue, add-on revenue, discounts and net revenue per order.

    If an order's lines differ in customer, restaurant or time, the earliest line's values are used.
    """
    option_totals = (
        _priced_options(options)
        .groupBy(*LINE_KEY)
        .agg(F.sum("addons").alias("addons"), F.sum("discounts").alias("discounts"))
    )
    return _aggregate_by_order(join_in_runs(lines, option_totals, LINE_KEY))


def discounted_lines(lines: DataFrame, options: DataFrame) -> DataFrame:
    """Return discounted lines with their discount count and total discount amount."""
    discounts = (
        options.filter(is_discount())
        .groupBy(*LINE_KEY)
        .agg(
            count("*").alias("discount_count"),
            total(-option_amount()).alias("discount_amount"),
        )
    )
    line_sales = lines.select(*LINE_KEY, "restaurant_id", "order_date", "line_revenue")
    return join_large(line_sales, discounts, LINE_KEY, "inner")


def depth_by_location(orders: DataFrame) -> DataFrame:
    """Compute discount depth (share of list price) and average net order value per restaurant."""
    is_discounted = col("discount_amount") > 0
    net_revenue = col("net_revenue")
    discount_total = total("discount_amount")
    list_price = total(col("item_revenue") + col("addon_revenue"), is_discounted)
    return (
        orders.filter(col("restaurant_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(
            count("*").alias("order_count"),
            count_if(is_discounted).alias("discounted_orders"),
            discount_total.alias("discount_total"),
            when(list_price > 0, ratio(discount_total, list_price)).alias(
                "discount_depth"
            ),
            mean(when(is_discounted, net_revenue)).alias("avg_net_discounted"),
            mean(when(~is_discounted, net_revenue)).alias("avg_net_full_price"),
        )
    )


def offer_performance(lines: DataFrame, options: DataFrame) -> DataFrame:
    """Compute reach, cost and order revenue per discount offer, counting an order once per offer.

    Options are joined to lines only once. Both joins shuffle each side separately, so a skewed line
    or order with many options is split across tasks.
    """
    matched = materialize(
        join_null_safe(_priced_options(options), lines, LINE_KEY, "left_semi")
    )
    redemptions = (
        matched.filter(col("discounts").isNotNull())
        .groupBy(*_OFFER_KEY, col("order_id").cast("string").alias("order_id"))
        .agg(count("*").alias("times"), F.sum("discounts").alias("cost"))
    )
    orders = _aggregate_by_order(union_all([lines, matched])).filter(
        col("discount_amount") > 0
    )
    return (
        join_null_safe(redemptions, orders, ["order_id"], "inner")
        .groupBy(*_OFFER_KEY)
        .agg(
            F.sum("times").alias("redemptions"),
            total("cost").alias("discount_total"),
            count("*").alias("order_count"),
            count_distinct("user_id").alias("customer_count"),
            total("net_revenue").alias("order_net_revenue"),
        )
    )


def _priced_options(options: DataFrame) -> DataFrame:
    return options.filter(col("option_price") != 0).select(
        *LINE_KEY,
        *_OFFER_KEY,
        when(~is_discount(), option_amount()).alias("addons"),
        when(is_discount(), -option_amount()).alias("discounts"),
    )


def _aggregate_by_order(rows: DataFrame) -> DataFrame:
    """Aggregate lines by order. ``addons`` and ``discounts`` may be on separate rows."""
    is_line = col("creation_time_utc").isNotNull()
    header = struct(
        col("creation_time_utc").alias("order_time"),
        col("lineitem_id").try_cast("bigint").alias("number"),
        "user_id",
        "restaurant_id",
    )
    orders = rows.groupBy("order_id").agg(
        F.min(when(is_line, header)).alias("header"),
        count_if(is_line).alias("line_count"),
        total("line_revenue").alias("item_revenue"),
        total("addons").alias("addon_revenue"),
        total("discounts").alias("discount_amount"),
    )
    net_revenue = col("item_revenue") + col("addon_revenue") - col("discount_amount")
    return orders.select(
        col("order_id").cast("string"),
        "header.user_id",
        "header.restaurant_id",
        "header.order_time",
        utc_date(col("header.order_time")).alias("order_date"),
        "line_count",
        "item_revenue",
        "addon_revenue",
        "discount_amount",
        net_revenue.alias("net_revenue"),
    )
