"""Customer lifetime value (CLV) distribution and growth over time."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    call_function,
    coalesce,
    col,
    count_distinct,
    date_add,
    date_sub,
    desc,
    explode,
    first,
    greatest,
    last_day,
    lead,
    least,
    lit,
    row_number,
    sequence,
    transform,
    when,
)

from patronage.functions.dates import month_number, month_start
from patronage.functions.money import ratio, rounded_ratio, total
from patronage.gold.clv import TIER_QUANTILES, Cutoffs
from patronage.operators.ranking import quantile_from_ranks, compute_rank_ranges
from patronage.sources.scratch import materialize
from patronage.tables import CLV

_CLV_TYPE = CLV.columns["clv_to_date"]


def latest_tiers(clv_df: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Return each customer's current CLV and tier, along with the tier cutoffs."""
    return cutoffs.tag(clv_df).select(
        "user_id",
        col("last_order_date").alias("snapshot_date"),
        "clv_to_date",
        "clv_tier",
        lit(cutoffs.low).cast(_CLV_TYPE).alias("low_cutoff"),
        lit(cutoffs.high).cast(_CLV_TYPE).alias("high_cutoff"),
    )


def month_end_tiers(
    history_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each customer's CLV and tier at each month end in a range, using that date's cutoffs.

    A customer's last snapshot of a month is forward-filled to all month ends until their next
    order. Rows are exploded only after materialization, then broadcast-joined to the cutoffs,
    which have one row per month.
    """
    snapshot_date = col("snapshot_date")
    next_date = lead(snapshot_date).over(
        Window.partitionBy("user_id").orderBy(snapshot_date)
    )
    intervals_df = history_df.filter(snapshot_date <= end_date).select(
        "user_id",
        snapshot_date.alias("last_order_date"),
        "clv_to_date",
        month_start(greatest(snapshot_date, lit(start_date))).alias("start"),
        month_start(coalesce(next_date, date_add(lit(end_date), 1))).alias("end"),
    )
    offsets = sequence(lit(0), month_number("end") - month_number("start") - 1)
    month_ends = transform(
        offsets, lambda offset: last_day(add_months("start", offset))
    )
    clv_df = materialize(intervals_df.filter(col("start") < col("end"))).select(
        explode(month_ends).alias("as_of_date"),
        "user_id",
        "last_order_date",
        "clv_to_date",
    )
    cutoff_cols = ("low_cutoff", "high_cutoff")
    cutoffs_df = (
        compute_rank_ranges(clv_df, "clv_to_date", within=["as_of_date"])
        .groupBy("as_of_date")
        .agg(
            *(
                quantile_from_ranks("clv_to_date", quantile)
                for quantile in TIER_QUANTILES
            )
        )
        .toDF("as_of_date", *cutoff_cols)
    )
    joined_df = clv_df.join(broadcast(materialize(cutoffs_df)), "as_of_date", "left")
    return (
        Cutoffs(*map(col, cutoff_cols))
        .tag(joined_df)
        .select(*clv_df.columns, "clv_tier", *cutoff_cols)
    )


def top_customers_by_value(clv_df: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` customers by current CLV, with their ``value_rank``."""
    ordering = (desc("clv_to_date"), "user_id")
    top_df = (
        clv_df.filter(col("clv_to_date").isNotNull()).orderBy(*ordering).limit(top_n)
    )
    return top_df.select(
        "user_id", row_number().over(Window.orderBy(*ordering)).alias("value_rank")
    )


def value_history(
    history_df: DataFrame, customers_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the given customers' snapshots in a date range, keeping extra customer columns."""
    extra_cols = [name for name in customers_df.columns if name != "user_id"]
    metric_cols = ("daily_spend", "clv_to_date", "order_count_to_date")
    return (
        history_df.filter(col("snapshot_date").between(start_date, end_date))
        .join(customers_df, "user_id")
        .select("user_id", "snapshot_date", *extra_cols, *metric_cols)
    )


def value_deciles(clv_df: DataFrame) -> DataFrame:
    """Aggregate CLV by customer decile, where decile 1 has the highest values.

    Tied customers are not ranked individually: their rank range is split across the deciles
    it overlaps.
    """
    clv = col("clv_to_date")
    decile = col("decile")
    population = col("population")

    def get_decile(rank_col: str) -> Column:
        return (call_function("div", 10 * (col(rank_col) - 1), population) + 1).cast(
            "int"
        )

    def get_max_rank(decile_number: Column) -> Column:
        return call_function("div", decile_number * population + 9, lit(10))

    overlap = least("last_place", get_max_rank(decile)) - greatest(
        col("first_place") - 1, get_max_rank(decile - 1)
    )
    allocations_df = (
        compute_rank_ranges(clv_df, "clv_to_date", descending=True)
        .withColumn(
            "decile", explode(sequence(*map(get_decile, ("first_place", "last_place"))))
        )
        .withColumn("customers", overlap)
        .filter(col("customers") > 0)
    )
    deciles_df = allocations_df.groupBy("decile").agg(
        F.sum("customers").alias("customer_count"),
        F.min(clv).alias("min_clv"),
        F.max(clv).alias("max_clv"),
        total(clv * col("customers")).alias("total_clv"),
    )
    running_total = F.sum("total_clv").over(Window.orderBy("decile"))
    grand_total = F.sum("total_clv").over(Window.partitionBy())
    return deciles_df.withColumn("cumulative_share", ratio(running_total, grand_total))


def cohort_curves(history_df: DataFrame, as_of: date) -> DataFrame:
    """Compute monthly active customers and spend for each cohort, defined by first order month."""
    cohort = month_start(date_sub("snapshot_date", "days_since_first_order"))
    offset = month_number("snapshot_date") - month_number(cohort)
    activity_df = (
        history_df.filter(col("snapshot_date") <= as_of)
        .groupBy(cohort.alias("cohort_month"), offset.alias("active_offset"))
        .agg(
            count_distinct("user_id").alias("customers"),
            total("daily_spend").alias("spent"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("active_offset")
    last_offset = month_number(lit(as_of)) - month_number("cohort_month")
    cumulative_df = activity_df.withColumns(
        {
            "cohort_size": first("customers").over(cohort_window),
            "value": F.sum("spent").over(cohort_window),
            "quiet_until": coalesce(
                lead("active_offset").over(cohort_window) - 1, last_offset
            ),
        }
    )
    is_active = col("month_offset") == col("active_offset")
    value_per_customer = rounded_ratio(col("value"), col("cohort_size"))
    month_offsets = explode(sequence("active_offset", "quiet_until"))
    return cumulative_df.withColumn("month_offset", month_offsets).select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        when(is_active, col("customers")).otherwise(0).alias("active_customers"),
        when(is_active, col("spent")).otherwise(0).alias("spend"),
        value_per_customer.try_cast("decimal(18,2)").alias("value_per_customer"),
    )
