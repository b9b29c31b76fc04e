"""Customer segment history, transitions and projections."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_sub,
    datediff,
    element_at,
    explode,
    expr,
    last_day,
    lit,
    map_from_arrays,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from patronage.analytics.activity import customer_activity, count_orders_between
from patronage.functions.dates import month_start
from patronage.gold.rfm import SEGMENTS, DEFAULT_RFM_RULES, RfmRules, with_segment
from patronage.tables import Table

# States for customers without a segment: no orders in the lookback window, or no orders yet.
LAPSED, NOT_YET = "Lapsed", "Not Yet"
STATES = (*SEGMENTS, LAPSED)

SEGMENT_HISTORY = Table(
    "gold",
    "customer_rfm_month_ends",
    {
        "as_of_date": "date",
        "user_id": "string",
        "recency_days": "int",
        "frequency": "int",
        "monetary": "decimal(12,2)",
        "segment": "string",
    },
    key=("as_of_date", "user_id"),
    partition_by=("as_of_date",),
    cluster_by=("user_id",),
)


def month_end_segments(
    lines: DataFrame,
    period: tuple[date, date] | None = None,
    rules: RfmRules = DEFAULT_RFM_RULES,
) -> DataFrame:
    """Compute point-in-time segments at every month end, optionally limited to ``period``.

    All snapshots are computed in a single pass. Daily activity is exploded to the month ends whose
    lookback window covers it only after the last shuffle, so the exploded rows are never shuffled.
    """
    day = col("order_date")
    as_of = col("as_of_date")
    in_range = day >= rules.window_start(as_of)
    if period:
        start, end = period
        lines = lines.filter(day.between(rules.window_start(lit(start)), end))
        in_range &= as_of.between(start, end)
    month_ends = [
        last_day(add_months(day, n)) for n in range(rules.lookback_months + 1)
    ]
    rfm_metrics = (
        customer_activity(lines)
        .repartition("user_id")
        .withColumn("as_of_date", explode(array(*month_ends)))
        .filter(in_range)
        .groupBy("user_id", "as_of_date")
        .agg(
            datediff(as_of, F.max(day)).alias("recency_days"),
            count_orders_between(rules.window_start(as_of), as_of).alias("frequency"),
            F.sum("revenue").alias("monetary"),
        )
    )
    return SEGMENT_HISTORY.conform(with_segment(rfm_metrics, rules))


def segment_transitions(
    lines: DataFrame, history: DataFrame, start: date, end: date
) -> DataFrame:
    """Count customers per state transition between consecutive month ends in ``history``."""
    first_orders = (
        lines.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("order_date").alias("first_order"))
    )
    # Each customer's map is bounded: at most one entry per month end.
    segment_maps = history.groupBy("user_id").agg(
        map_from_entries(collect_list(struct("as_of_date", "segment"))).alias(
            "segments"
        )
    )

    def get_state(day: Column) -> Column:
        fallback_state = when(col("first_order") <= day, LAPSED).otherwise(NOT_YET)
        return coalesce(try_element_at("segments", day), fallback_state)

    months = sequence(month_start(lit(start)), lit(end), expr("INTERVAL 1 MONTH"))
    prev_month_end = date_sub("month", 1)
    month_end = last_day("month")
    return (
        first_orders.join(segment_maps, "user_id", "left")
        .withColumn("month", explode(months))
        .filter((prev_month_end >= start) & month_end.between(col("first_order"), end))
        .groupBy(
            month_end.alias("as_of_date"),
            get_state(prev_month_end).alias("from_state"),
            get_state(month_end).alias("to_state"),
        )
        .agg(count("*").alias("customer_count"))
    )


def project_segments(
    transitions: DataFrame, start: date, months: int = 12
) -> DataFrame:
    """Project expected customer counts per state forward from the month end ``start``.

    Uses a Markov chain with probabilities estimated from the pooled historical transitions. A state
    never observed as a ``from_state`` is treated as absorbing, and no new customers are added.
    """
    from_state = col("from_state")
    to_state = col("to_state")

    def sum_customers(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("customer_count"))), lit(0.0))

    def estimate_probability(src: str, dst: str) -> Column:
        pair_count = sum_customers((from_state == src) & (to_state == dst))
        src_count = sum_customers(from_state == src)
        return coalesce(try_divide(pair_count, src_count), lit(float(src == dst)))

    def dot(left: Column, right: Column) -> Column:
        products = zip_with(left, right, lambda a, b: a * b)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    def append_next_month(acc: Column, _: Column) -> Column:
        latest = element_at(acc, -1)
        return concat(acc, array(transform("inflows", lambda row: dot(row, latest))))

    at_start = col("as_of_date") == start
    initial_counts = array(
        *(sum_customers(at_start & (to_state == state)) for state in STATES)
    )
    transition_matrix = array(
        *(array(*(estimate_probability(src, dst) for src in STATES)) for dst in STATES)
    )
    chain = transitions.agg(
        initial_counts.alias("today"), transition_matrix.alias("inflows")
    )
    initial_value = array("today").cast("array<array<double>>")
    projection = aggregate(
        array_repeat(lit(0), months), initial_value, append_next_month
    )
    counts_by_state = map_from_arrays(lit(list(STATES)), "amounts")
    return chain.select(posexplode(projection).alias("months_ahead", "amounts")).select(
        "months_ahead", explode(counts_by_state).alias("state", "expected_customers")
    )
