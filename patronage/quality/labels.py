"""Detection of inconsistently spelled IDs and names, which split one sales group into several."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, regexp_replace, struct

from patronage.functions.money import total

LABEL_COLUMNS = ("user_id", "restaurant_id", "item_category")

# Matches surrounding spaces and leading zeros, which normalization ignores along with case.
_PADDING_PATTERN = r"^ *0*(?=[^ ])| +\z"


def label_variants(lines: DataFrame) -> DataFrame:
    """Return each non-canonical spelling of a label with its line count and revenue.

    The canonical spelling, ``usual_value``, is the most frequent; ties go to the first in code
    point order. ``label_revenue`` is the total across all spellings. Spellings are grouped by
    normalized value, never compared pairwise.
    """
    variants = (
        lines.unpivot("line_revenue", LABEL_COLUMNS, "column_name", "value")
        .filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(count("*").alias("line_count"), total("line_revenue").alias("revenue"))
        .withColumn("label", lower(regexp_replace("value", _PADDING_PATTERN, "")))
    )
    most_frequent_value = F.min(struct(-col("line_count"), "value"))["value"]
    inconsistent_labels = (
        variants.groupBy("column_name", "label")
        .agg(
            most_frequent_value.alias("usual_value"),
            total("revenue").alias("label_revenue"),
            count("*").alias("spellings"),
        )
        .filter(col("spellings") > 1)
    )
    return (
        variants.join(inconsistent_labels, ["column_name", "label"])
        .filter(col("value") != col("usual_value"))
        .select(
            "column_name",
            "value",
            "usual_value",
            "line_count",
            "revenue",
            "label_revenue",
        )
    )
