"""K-means clustering of customers by behaviour, initialised from the rule-based segments."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    bool_and,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from patronage.sources.scratch import materialize

_FEATURE_COLUMNS = ("recency", "orders", "spend")


def refine_segments(rfm: DataFrame, max_iterations: int = 20) -> DataFrame:
    """Return each customer's cluster, named after its initial segment, and the cluster size.

    Spark ML's k-means does not accept initial clusters. Here each iteration is one aggregation
    that returns a row per cluster. Assignment is a column expression over those few centroids, so
    no per-customer state is stored or shuffled between iterations.
    """
    features = _standardize_features(materialize(_build_features(rfm)))
    previous, cluster = lit(None), col("segment")
    for iteration in range(max_iterations + 1):
        clusters = (
            features.groupBy(cluster.alias("cluster"))
            .agg(
                array(*map(avg, _FEATURE_COLUMNS)).alias("centre"),
                count("*").alias("size"),
                bool_and(cluster.eqNullSafe(previous)).alias("settled"),
            )
            .collect()
        )
        if iteration == max_iterations or all(row.settled for row in clusters):
            break
        previous = cluster
        cluster = _nearest_centroid({row.cluster: row.centre for row in clusters})
    sizes = (when(col("cluster") == row.cluster, row.size) for row in clusters)
    return features.select("user_id", "segment", cluster.alias("cluster")).withColumn(
        "cluster_size", coalesce(*sizes, lit(0)).cast("bigint")
    )


def _build_features(rfm: DataFrame) -> DataFrame:
    return rfm.select(
        "user_id",
        "segment",
        col("recency_days").cast("double").alias("recency"),
        log1p("frequency").alias("orders"),
        log1p(greatest("monetary", lit(0))).alias("spend"),
    )


def _standardize_features(features: DataFrame) -> DataFrame:
    def compute_stats(column: str) -> Column:
        # Compare min and max, since rounding error can give a constant column a non-zero stddev.
        stddev = when(F.min(column) < F.max(column), stddev_pop(column))
        return struct(avg(column), stddev).alias(column)

    stats = features.agg(*map(compute_stats, _FEATURE_COLUMNS)).first()
    return features.withColumns(
        {
            column: (col(column) - mean) / stddev if stddev else lit(0.0)
            for column, (mean, stddev) in zip(_FEATURE_COLUMNS, stats)
        }
    )


def _nearest_centroid(centroids: Mapping[str, Sequence[float]]) -> Column:
    """Return the name of the nearest centroid, breaking ties by name in ascending order."""

    def squared_distance_sql(name: str) -> str:
        return " + ".join(
            f"pow({column} - {value!r}D, 2)"
            for column, value in zip(_FEATURE_COLUMNS, centroids[name])
        )

    names = sorted(centroids)
    distances = expr(f"array({', '.join(map(squared_distance_sql, names))})")
    return lit(names)[array_position(distances, array_min(distances)) - 1]
