"""Document quality filter: two heuristic rules and a calibrated classifier on hashed n-grams.

The classifier is a logistic regression on word and character n-grams, fitted on labelled
documents. Its margins are converted to probabilities by Platt scaling on a held-out calibration
set, so that thresholds are comparable across training runs.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, StructField, StructType

from patronage.llm.arrays import (
    to_list_array,
    parent_indices,
    segment_sums,
    unique_counts,
    window_hashes,
    window_starts,
)
from patronage.llm.execution import (
    Columns,
    batch_udf,
    checkpoint,
    map_batches,
    text_column,
    with_struct_fields,
)
from patronage.llm.text import Texts, code_points
from patronage.llm.text_statistics import STATISTICS_SCHEMA, compute_text_statistics
from patronage.sources.scratch import cached

MAX_TRAINING_ROWS = 10_000
WORD_ORDERS = (1, 2)
CHARACTER_ORDERS = (3,)

_FEATURE_BITS = 16
_NUM_FEATURES = (len(WORD_ORDERS) + len(CHARACTER_ORDERS)) << _FEATURE_BITS
# One of these folds is held out from training and used for calibration.
_CALIBRATION_FOLDS = 5
_ROWS_PER_TRAINING_TASK = 2_000
_SLICE_BYTES = 1 << 18
_TRAINING_SCHEMA = StructType(
    [StructField("label", DoubleType()), StructField("features", VectorUDT())]
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for filtering and grading documents.

    A document with too few words, or too many in repeated phrases, fails regardless of its score.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    keep_from: float = 0.5
    high_from: float = 0.9


@dataclass(frozen=True)
class QualityModel:
    """Linear classifier where ``P(good) = sigmoid(slope * (weights . features) + offset)``."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the log-odds for each text."""
        dot_products = np.zeros(len(texts))
        for offsets, feature_indices, values in _extract_features(texts):
            dot_products += segment_sums(
                self.weights[feature_indices] * values, offsets
            )
        return self.slope * dot_products + self.offset


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    reg_param: float = 1e-4,
) -> QualityModel:
    """Fit the classifier on at most ``max_rows`` labelled documents, sampled by a hash of the id.

    ``labels`` has a ``doc_id`` and a ``label_col`` that is 1 for good and 0 for bad. Null labels
    are ignored, and conflicting labels resolve to bad. With fewer than two classes the model
    predicts a constant probability, which is 0.5 if there are no labels.
    """
    spark = documents.sparkSession
    sample_hash = xxhash64("doc_id", lit("training"))
    valid_labels = (
        labels.select(
            col("doc_id").cast("long"), (col(label_col).cast("int") > 0).alias("good")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("good").cast("double").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = broadcast(
        valid_labels.orderBy(sample_hash, "doc_id").limit(max_rows)
    )
    texts = documents.select(col("doc_id").cast("long"), text_column().alias("text"))
    sample = checkpoint(texts.join(sampled_labels, "doc_id").distinct())
    is_held_out = pmod(xxhash64("doc_id", lit("calibration")), _CALIBRATION_FOLDS) == 0

    training = sample.where(~is_held_out)
    n_rows, n_positive = training.agg(count("*"), count_if(col("label") == 1)).first()
    if n_positive in (0, n_rows):
        return QualityModel(
            np.zeros(_NUM_FEATURES),
            0.0,
            float(np.log((n_positive + 1) / (n_rows - n_positive + 1))),
        )
    model = _fit_logistic_regression(
        training.coalesce(1 + n_rows // _ROWS_PER_TRAINING_TASK), reg_param
    )
    broadcast_model = spark.sparkContext.broadcast(model)
    margin_udf = batch_udf(
        spark,
        lambda text: {"value": broadcast_model.value.margins(text)},
        "value double",
    )
    scored = sample.where(is_held_out).select(
        margin_udf("text")["value"].alias("margin"), "label"
    )
    scored = scored.toArrow().sort_by("margin")
    slope, offset = fit_platt_scaling(
        scored["margin"].to_numpy(), scored["label"].to_numpy() == 1
    )
    return replace(model, slope=slope, offset=slope * model.offset + offset)


def score_quality(
    documents: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the text statistics, ``probability``, ``base_failed``, ``kept`` and ``grade`` columns.

    The grade is ``high`` or ``medium`` for kept documents and ``low`` otherwise. A null or
    empty text has no words and fails. Probability thresholds are inclusive.
    """
    n_words = col("n_words")
    probability = col("probability")
    fails_rules = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeated_percent * n_words
    )
    is_kept = ~fails_rules & (probability >= rules.keep_from)
    grade = (
        when(~is_kept, "low")
        .when(probability >= rules.high_from, "high")
        .otherwise("medium")
    )
    with_metrics = with_struct_fields(
        documents, _compute_quality_metrics(documents.sparkSession, model)
    )
    return with_metrics.withColumns(
        {"base_failed": fails_rules, "kept": is_kept, "grade": grade}
    )


def fit_platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and offset that map margins to calibrated log-odds (Platt, 1999).

    Label smoothing keeps the fit finite when the classes are separable. If either class is
    missing, calibration is not possible and the identity transform is returned.
    """
    n_positive = int(is_positive.sum())
    n_negative = int((~is_positive).sum())
    if not n_positive or not n_negative:
        return 1.0, 0.0
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(params: np.ndarray) -> float:
        return (np.logaddexp(0, design @ params) - targets * (design @ params)).sum()

    params = np.zeros(2)
    for _ in range(100):
        predicted = _sigmoid(design @ params)
        hessian = design.T * (predicted * (1 - predicted)) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - predicted))
        while log_loss(params + step) > log_loss(params):
            step /= 2
        params += step
        if np.abs(step).max() < 1e-9:
            break
    return float(params[0]), float(params[1])


def _compute_quality_metrics(spark: SparkSession, model: QualityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)

    def compute_metrics(texts: pa.Array) -> Columns:
        return {
            **compute_text_statistics(texts),
            "probability": _sigmoid(broadcast_model.value.margins(texts)),
        }

    metrics_udf = batch_udf(
        spark, compute_metrics, f"{STATISTICS_SCHEMA}, probability double", _SLICE_BYTES
    )
    return metrics_udf(text_column())


def _fit_logistic_regression(training: DataFrame, reg_param: float) -> QualityModel:
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=40, tol=1e-4
    )
    with cached(
        map_batches(training, _build_training_examples, _TRAINING_SCHEMA, _SLICE_BYTES)
    ) as examples:
        lr_model = estimator.fit(examples)
    return QualityModel(lr_model.coefficients.toArray(), offset=lr_model.intercept)


def _build_training_examples(batch: pa.RecordBatch) -> Columns:
    """Return labels and features, with the features in Spark ML's sparse vector layout."""
    feature_groups = [
        (parent_indices(offsets), *rest)
        for offsets, *rest in _extract_features(batch["text"])
    ]
    rows, feature_indices, values = map(np.concatenate, zip(*feature_groups))
    order = np.argsort(rows, kind="stable")
    offsets = np.searchsorted(rows[order], np.arange(len(batch) + 1))
    vector_parts = (
        pa.array(np.zeros(len(batch), np.int8)),
        pa.array(np.full(len(batch), _NUM_FEATURES)),
        to_list_array(feature_indices[order], offsets),
        to_list_array(values[order], offsets),
    )
    fields = list(to_arrow_type(VectorUDT.sqlType()))
    arrays = [part.cast(field.type) for part, field in zip(vector_parts, fields)]
    return {
        "label": batch["label"],
        "features": pa.StructArray.from_arrays(arrays, fields=fields),
    }


def _extract_features(
    column: pa.Array,
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return CSR arrays (row offsets, feature indices, values) for each n-gram type and order.

    Values are square roots of relative n-gram frequencies, so each feature group is L2-normalised
    per text.
    """
    texts = Texts(column)
    words = texts.words()
    continuation_positions = np.flatnonzero(~texts.character_starts())
    character_offsets = texts.offsets - np.searchsorted(
        continuation_positions, texts.offsets
    )
    ngram_sources = (
        (words.hashes(), words.offsets, WORD_ORDERS),
        (code_points(texts.data), character_offsets, CHARACTER_ORDERS),
    )
    feature_groups = []
    for tokens, offsets, orders in ngram_sources:
        for order in orders:
            starts, ngram_offsets = window_starts(offsets, order)
            buckets = (
                window_hashes(tokens, order)[starts] >> (64 - _FEATURE_BITS)
            ).view(np.int64)
            packed_keys, counts = unique_counts(
                parent_indices(ngram_offsets) << _FEATURE_BITS | buckets
            )
            rows = packed_keys >> _FEATURE_BITS
            feature_indices = (len(feature_groups) << _FEATURE_BITS) + packed_keys % (
                1 << _FEATURE_BITS
            )
            values = np.sqrt(counts / np.diff(ngram_offsets)[rows])
            feature_groups.append(
                (
                    np.searchsorted(rows, np.arange(len(offsets))),
                    feature_indices,
                    values,
                )
            )
    return feature_groups


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
