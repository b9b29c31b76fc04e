"""Holdout evaluation metrics for models and their baselines."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide, var_pop

from patronage.operators.keys import union_all
from patronage.operators.ranking import compute_rank_ranges
from patronage.tables import Table


def quality_table(model_name: str) -> Table:
    """Return the table definition for a model's latest holdout metrics."""
    columns = {"metric": "string", "predictor": "string", "value": "double"}
    return Table(
        "models", f"{model_name}_quality", columns, key=("metric", "predictor")
    )


def compute_mse(
    df: DataFrame, actual: Column, predictors: Mapping[str, Column]
) -> DataFrame:
    """Compute the mean squared error of each predictor and of the best constant baseline."""
    actual = actual.cast("double")
    errors = {
        name: avg((prediction - actual) ** 2) for name, prediction in predictors.items()
    }
    errors["best_constant"] = var_pop(actual)
    return (
        df.agg(*(error.alias(name) for name, error in errors.items()))
        .unpivot([], list(errors), "predictor", "value")
        .withColumn("metric", lit("mean_squared_error"))
    )


def compute_roc_auc(
    df: DataFrame, outcome: Column, predictors: Mapping[str, Column]
) -> DataFrame:
    """Compute each predictor's ROC AUC, which is null unless both classes are present.

    AUC is the normalised rank sum of the positive class, using average ranks for ties.
    Scores must be whole numbers so that ``compute_rank_ranges`` can rank them.
    """

    def compute_auc(name: str, score: Column) -> DataFrame:
        scored = df.select(score.alias("score"), outcome.alias("outcome"))
        positives_by_score = (
            scored.filter("outcome").groupBy("score").agg(count("*").alias("hits"))
        )
        positive_count = F.sum("hits").cast("double")
        rank_sum = F.sum(col("hits") * ((col("first_place") + col("last_place")) / 2))
        pair_count = positive_count * (F.max("population") - positive_count)
        return positives_by_score.join(
            compute_rank_ranges(scored, "score"), "score"
        ).agg(
            lit("area_under_roc").alias("metric"),
            lit(name).alias("predictor"),
            try_divide(
                rank_sum - positive_count * (positive_count + 1) / 2, pair_count
            ).alias("value"),
        )

    return union_all(compute_auc(name, score) for name, score in predictors.items())
