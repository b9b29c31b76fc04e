"""Datasets for the loyalty and discount pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when


def loyalty_view(loyalty_df: DataFrame) -> DataFrame:
    """Return the loyalty comparison with a display label for each group."""
    return _replace_flag_with_label(loyalty_df, "is_loyalty", "Loyalty", "Non-Loyalty")


def discount_view(discounts_df: DataFrame) -> DataFrame:
    """Return the discount comparison with a display label for each group."""
    return _replace_flag_with_label(
        discounts_df, "has_discount", "Discounted", "Full Price"
    )


def _replace_flag_with_label(
    df: DataFrame, flag_col: str, true_label: str, false_label: str
) -> DataFrame:
    label = when(col(flag_col), true_label).otherwise(false_label).alias("group_label")
    return df.select(label, *(name for name in df.columns if name != flag_col))
