"""Decomposition of ticket size into restaurant and customer fixed effects."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, lit, octet_length

from patronage.functions.money import total
from patronage.operators.keys import fits_broadcast, join_null_safe
from patronage.sources.scratch import materialize


def estimate_ticket_effects(lines: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each restaurant's mean ticket size, raw and adjusted to the chain's average customer.

    Customer and restaurant effects are fitted alternately, each as the mean residual of the other.
    Tickets are pre-aggregated by customer and restaurant, so a shared account has one row per
    restaurant, and all iterations reuse one shuffle of those rows by customer.
    """
    tickets, spend = col("tickets"), col("spend")
    visits = materialize(
        lines.filter(col("user_id").isNotNull() & col("restaurant_id").isNotNull())
        .groupBy("user_id", "restaurant_id")
        .agg(
            count_distinct("order_id").alias("tickets"),
            total("line_revenue").cast("double").alias("spend"),
        )
    )
    mean_ticket = F.sum(spend) / F.sum(tickets)
    restaurant_count, max_id_bytes, chain_mean = visits.agg(
        count_distinct("restaurant_id"),
        F.max(octet_length("restaurant_id")),
        mean_ticket,
    ).first()
    can_broadcast = fits_broadcast(
        lines.sparkSession, restaurant_count, restaurant_count * (max_id_bytes or 0)
    )

    by_customer = visits.repartition("user_id")
    customer_window = Window.partitionBy("user_id")
    customer_effect = F.sum(spend - tickets * col("effect")).over(
        customer_window
    ) / F.sum(tickets).over(customer_window)
    restaurant_effect = (F.sum(spend - tickets * col("habit")) / F.sum(tickets)).alias(
        "effect"
    )
    fitted = by_customer.withColumn("effect", lit(0.0))
    for _ in range(iterations):
        effects = (
            fitted.withColumn("habit", customer_effect)
            .groupBy("restaurant_id")
            .agg(restaurant_effect)
        )
        effects = broadcast(effects) if can_broadcast else effects
        fitted = join_null_safe(by_customer, effects, ["restaurant_id"], "left")

    return fitted.groupBy("restaurant_id").agg(
        F.sum(tickets).alias("ticket_count"),
        mean_ticket.alias("raw_ticket"),
        (F.max("effect") + lit(chain_mean)).alias("adjusted_ticket"),
    )
