"""Exact ranks and quantiles without sorting a whole table in one task."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, signum, sqrt, when


def compute_rank_ranges(
    df: DataFrame, column: str, descending: bool = False, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the rank range of each non-null value in a monetary or integer column.

    Returns one row per distinct value with the 1-based ranks ``first_place`` and ``last_place``,
    and ``population``, the number of ranked rows. Each ``within`` group is ranked separately.

    Equal values are counted before the shuffle. Values are then bucketed by the square root of
    their amount in cents, ranked per bucket, and offset by the sizes of the preceding buckets. Both
    the bucket count and the values per bucket grow with the square root of the largest value, not
    with the row count: there are at most two million of either for a ``decimal(12,2)``.
    """
    sort_key = -col(column) if descending else col(column)
    bucket = (signum(sort_key) * sqrt(F.abs(sort_key.cast("double")) * 100)).cast(
        "bigint"
    )
    value_counts = (
        df.filter(col(column).isNotNull())
        .groupBy(*within, column)
        .agg(count("*").alias("ties"))
        .withColumn("band", coalesce(bucket, lit(0)))
    )
    group_window = Window.partitionBy(*within)
    bucket_offsets = (
        value_counts.groupBy(*within, "band")
        .agg(F.sum("ties").alias("size"))
        .select(
            *within,
            "band",
            (F.sum("size").over(group_window.orderBy("band")) - col("size")).alias(
                "earlier"
            ),
            F.sum("size").over(group_window).alias("population"),
        )
    )
    rank_in_bucket = F.sum("ties").over(
        Window.partitionBy(*within, "band").orderBy(sort_key)
    )
    max_rank = col("earlier") + col("within_band")
    return (
        value_counts.withColumn("within_band", rank_in_bucket)
        .join(bucket_offsets, [*within, "band"])
        .select(
            *within,
            column,
            (max_rank - col("ties") + 1).alias("first_place"),
            max_rank.alias("last_place"),
            "population",
        )
    )


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[Decimal | int | None]:
    """For each probability p, return the value at rank ceil(p * n) of n non-null values, or None."""
    quantiles = (
        quantile_from_ranks(column, probability) for probability in probabilities
    )
    return list(compute_rank_ranges(df, column).agg(*quantiles).first())


def quantile_from_ranks(column: str, probability: float) -> Column:
    """Aggregate ``compute_rank_ranges`` output to the value at rank ceil(probability * population)."""
    target_rank = col("population") * lit(Decimal(str(probability)))
    return F.min(when(col("last_place") >= target_rank, col(column)))
