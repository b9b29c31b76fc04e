"""Datasets for the segmentation and churn pages."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    least,
    lit,
    row_number,
)

from patronage.functions.money import mean, ratio
from patronage.gold.churn import AT_RISK_DAYS
from patronage.gold.rfm import CHURN_RISK, VIP
from patronage.operators.ranking import compute_rank_ranges

HISTOGRAM_BINS = 40


def segment_kpis(rfm_df: DataFrame) -> DataFrame:
    """Return one row with counts of all segmented, VIP and churn-risk customers."""
    return rfm_df.agg(
        count_distinct("user_id").alias("customer_count"),
        count_if(col("segment") == VIP).alias("vip_count"),
        count_if(col("segment") == CHURN_RISK).alias("churn_risk_count"),
    )


def segment_counts(rfm_df: DataFrame) -> DataFrame:
    """Count customers per segment and rank the four segments by descending size."""
    rank_window = Window.orderBy(desc("customer_count"), "segment")
    counts_df = rfm_df.groupBy("segment").agg(count("*").alias("customer_count"))
    return counts_df.withColumn("position", row_number().over(rank_window))


def rfm_points(rfm_df: DataFrame) -> DataFrame:
    """Return one point per customer for the RFM scatter chart."""
    return rfm_df.select("user_id", "frequency", "monetary", "recency_days", "segment")


def churn_kpis(churn_df: DataFrame) -> DataFrame:
    """Return one row with the at-risk count and share, mean inactivity and mean order gap."""
    customer_count = count("*")
    at_risk_count = count_if("is_at_risk")
    return churn_df.agg(
        customer_count.alias("customer_count"),
        at_risk_count.alias("at_risk_count"),
        ratio(at_risk_count, customer_count).alias("at_risk_share"),
        mean("days_since_last_order").alias("avg_days_since_last_order"),
        mean("avg_inter_order_gap_days").alias("avg_gap_days"),
    )


def inactivity_histogram(
    churn_df: DataFrame, bins: int = HISTOGRAM_BINS, at_risk_days: int = AT_RISK_DAYS
) -> DataFrame:
    """Count customers in equal-width bins from min to max inactivity, including empty bins."""
    days = col("days_since_last_order")
    min_days, max_days = churn_df.agg(F.min(days), F.max(days)).first()
    output_bin_count = 0 if min_days is None else bins
    min_days, span = (min_days, max_days - min_days) if output_bin_count else (0, 0)

    def get_bin_edge(index):
        return (min_days + index * lit(Decimal(span)) / bins).cast("decimal(12,3)")

    bin_index = call_function(
        "div", (days - min_days).cast("bigint") * bins, lit(max(span, 1))
    )
    counts_df = churn_df.groupBy(least(bin_index + 1, lit(bins)).alias("bin")).agg(
        count("*").alias("customers"), count_if(days > at_risk_days).alias("at_risk")
    )
    bins_df = churn_df.sparkSession.range(
        1, output_bin_count + 1, numPartitions=1
    ).toDF("bin")
    return bins_df.join(counts_df, "bin", "left").select(
        col("bin").cast("int"),
        get_bin_edge(col("bin") - 1).alias("lower_days"),
        get_bin_edge(col("bin")).alias("upper_days"),
        coalesce("customers", lit(0)).alias("customer_count"),
        coalesce("at_risk", lit(0)).alias("at_risk_count"),
    )


def at_risk_customers(churn_df: DataFrame) -> DataFrame:
    """Rank at-risk customers by descending inactivity; ties share a rank."""
    at_risk_df = churn_df.filter("is_at_risk")
    # Safe to broadcast: one row per distinct day count, so the date range bounds its size.
    ranks_df = broadcast(
        compute_rank_ranges(at_risk_df, "days_since_last_order", descending=True)
    )
    return at_risk_df.join(ranks_df, "days_since_last_order").select(
        "user_id",
        "days_since_last_order",
        "avg_inter_order_gap_days",
        "spend_change_pct",
        col("first_place").alias("inactivity_rank"),
    )
