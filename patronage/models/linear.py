"""Generalised linear models: fitted by Spark ML, stored as a table, scored as an expression."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from patronage.sources.lake import Lake
from patronage.sources.scratch import cached
from patronage.tables import Table

# Just enough L2 regularisation to keep collinear features from making the fit singular.
_RIDGE_PENALTY = 1e-4
# Partial sums are added in task completion order. Rounding removes the floating-point noise.
_COEFFICIENT_DECIMALS = 6
_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LinearModel:
    """A linear model whose ``weights`` map feature column names to coefficients."""

    intercept: float
    weights: Mapping[str, float]

    def score(self) -> Column:
        terms = (col(name) * weight for name, weight in sorted(self.weights.items()))
        return sum(terms, lit(self.intercept))

    def probability(self) -> Column:
        """Convert the score from log-odds to a probability."""
        return 1 / (1 + exp(-self.score()))

    def save(self, lake: Lake, name: str) -> None:
        table = _coefficients_table(name)
        coefficients = {_INTERCEPT: self.intercept, **self.weights}
        lake.replace(table, table.literal(lake.spark, coefficients.items()))

    @classmethod
    def load(cls, lake: Lake, name: str) -> "LinearModel":
        coefficients = dict(lake.read(_coefficients_table(name)).collect())
        if not coefficients:
            raise LookupError(f"no {name} model has been trained in {lake.base}")
        return cls(coefficients.pop(_INTERCEPT), coefficients)


def fit_logistic(
    examples: DataFrame, features: Sequence[str], outcome: Column
) -> LinearModel:
    """Fit a logistic regression on a binary outcome."""
    return _fit(examples, features, outcome, lit(1.0), "binomial")


def fit_linear(
    examples: DataFrame,
    features: Sequence[str],
    amount: Column,
    weight: Column | None = None,
) -> LinearModel:
    """Fit a linear regression on ``amount`` by weighted least squares."""
    return _fit(
        examples, features, amount, lit(1.0) if weight is None else weight, "gaussian"
    )


def _fit(
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
    weight: Column,
    family: str,
) -> LinearModel:
    train_df = examples.select(
        *features, label.cast("double").alias("label"), weight.alias("weight")
    )
    with cached(train_df):
        count, min_label, max_label = train_df.agg(
            F.count("*"), F.min("label"), F.max("label")
        ).first()
        if min_label == max_label:
            return _fit_intercept_only(min_label or 0.0, count, family)
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(train_df)
        estimator = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=_RIDGE_PENALTY
        )
        model = estimator.fit(vectors)
    weights = (
        round(float(value), _COEFFICIENT_DECIMALS) for value in model.coefficients
    )
    return LinearModel(
        round(model.intercept, _COEFFICIENT_DECIMALS), dict(zip(features, weights))
    )


def _fit_intercept_only(label: float, count: int, family: str) -> LinearModel:
    """Fit an intercept-only model for a training set that is empty or has a constant label."""
    if family == "gaussian":
        return LinearModel(label, {})
    return LinearModel(math.log((count * label + 1) / (count * (1 - label) + 1)), {})


def _coefficients_table(name: str) -> Table:
    return Table(
        "models", name, {"term": "string", "coefficient": "double"}, key=("term",)
    )
