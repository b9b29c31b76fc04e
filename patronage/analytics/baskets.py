"""Market basket analysis of menu categories."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_set,
    explode,
    size,
    sort_array,
)

from patronage.sources.scratch import materialize

MIN_ORDERS = 10
MIN_SUPPORT = 0.001


def mine_category_rules(
    lines: DataFrame, min_orders: int = MIN_ORDERS, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Mine one association rule per frequent itemset and consequent, with no minimum confidence.

    A basket is the set of categories purchased in an order. An itemset is frequent if it appears in
    at least ``min_orders`` baskets and at least a ``min_support`` fraction of all baskets.
    ``confidence`` is the fraction of baskets with the antecedent that also contain the consequent,
    and ``lift`` is the confidence divided by the consequent's support.
    """
    purchased = lines.filter(
        (col("item_quantity") > 0) & col("item_category").isNotNull()
    )
    baskets = purchased.groupBy("order_id").agg(
        collect_set("item_category").alias("items")
    )
    baskets = materialize(baskets.select("items"))
    basket_count = max(baskets.count(), 1)
    min_count = max(min_orders, ceil(Fraction(str(min_support)) * basket_count), 1)
    # Subtract 0.5 so that floating-point rounding of the support cannot shift the count threshold.
    fp_growth = FPGrowth(minSupport=min((min_count - 0.5) / basket_count, 1))
    itemsets = fp_growth.fit(baskets).freqItemsets.filter(col("freq") >= min_count)
    counts = materialize(itemsets.select(sort_array("items").alias("items"), "freq"))

    rules = counts.select("*", explode("items").alias("then_category")).select(
        array_remove("items", col("then_category")).alias("if_categories"),
        "then_category",
        col("freq").alias("order_count"),
    )
    category_counts = counts.filter(size("items") == 1).select(col("items")[0], "freq")
    confidence = col("order_count") / col("if_count")
    return (
        rules.join(counts.toDF("if_categories", "if_count"), "if_categories")
        .join(category_counts.toDF("then_category", "then_count"), "then_category")
        .select(
            *rules.columns,
            (col("order_count") / basket_count).alias("support"),
            confidence.alias("confidence"),
            (confidence / (col("then_count") / basket_count)).alias("lift"),
        )
    )
