"""Lapse alerts for customers who stop ordering, including the date they return."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    date_add,
    get,
    inline,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.streaming import StreamingQuery

from patronage.functions.dates import utc_date
from patronage.functions.parsing import parse_time
from patronage.gold.churn import AT_RISK_DAYS
from patronage.operators.keys import KeySet
from patronage.sources.lake import Lake
from patronage.sources.scratch import cached
from patronage.streaming.runner import start_stream
from patronage.tables import BY_CUSTOMER_BUCKET, Table

ALERTS = Table(
    "live",
    "lapse_alerts",
    {
        "user_id": "string",
        "last_active_date": "date",
        "alert_date": "date",
        "returned_date": "date",
    },
    key=("user_id", "last_active_date"),
    partition_by=("bucket",),
    cluster_by=("user_id",),
    derived=BY_CUSTOMER_BUCKET,
)


def start_lapse_alert_stream(
    lake: Lake,
    raw_lines_df: DataFrame,
    at_risk_days: int = AT_RISK_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that updates the alerts table from raw line items.

    The state is each customer's set of active dates, which is bounded by the number of calendar
    days and partially aggregated before the shuffle. Each micro-batch emits only the customers it
    updated. All of their alerts are replaced, so a late-arriving line item that fills a gap
    retracts the alert.
    """
    order_date = utc_date(parse_time(col("creation_time_utc")))
    active_dates_df = (
        raw_lines_df.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(sort_array(collect_set(order_date)).alias("days"))
    )

    def update_alerts(batch_df: DataFrame, _batch: str) -> None:
        # The batch is read more than once. Uncached, each read would reload and recommit the state.
        with cached(batch_df):
            updated_keys = KeySet(batch_df.select("user_id"))
            lake.replace_keys(ALERTS, updated_keys, lapses(batch_df, at_risk_days))

    return start_stream(lake, "lapses", active_dates_df, update_alerts, every)


def lapses(active_dates_df: DataFrame, at_risk_days: int) -> DataFrame:
    """Return one alert per lapse in activity, given each customer's sorted active ``days``.

    The open gap after the latest active date is included even before it reaches the threshold.
    Inactive customers produce no further rows, so their alerts must be stored before they are due.
    """

    def build_alert(active_date: Column, index: Column) -> Column:
        return struct(
            active_date.alias("last_active_date"),
            date_add(active_date, at_risk_days + 1).alias("alert_date"),
            get("days", index + 1).alias("returned_date"),
        )

    returned_date = col("returned_date")
    gaps_df = active_dates_df.select("user_id", inline(transform("days", build_alert)))
    return gaps_df.filter(returned_date.isNull() | (returned_date > col("alert_date")))


def get_due_alerts(lake: Lake, as_of: date) -> DataFrame:
    """Return the alerts due on or before ``as_of``."""
    return lake.read(ALERTS).filter(col("alert_date") <= as_of)
