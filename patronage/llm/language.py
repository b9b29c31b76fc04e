"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, 2014).

Each language is modelled as a distribution over hashed byte n-grams, counted across all labelled
texts. A word's likelihood under a language is computed from its n-grams, and a document is a
mixture of languages whose proportions are estimated by expectation-maximisation (EM). Languages are
added greedily in descending order of weight, each only if it improves the log-likelihood by more
than a penalty. A uniform background component absorbs words in scripts not seen during training.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from patronage.llm.arrays import (
    to_list_array,
    factorize,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from patronage.llm.execution import (
    Columns,
    batch_udf,
    map_batches,
    text_column,
    with_struct_fields,
)
from patronage.llm.text import NEWLINE, Texts

UNDETERMINED = "und"
# The model is broadcast and takes 1 MB per language.
MAX_LANGUAGES = 256
# Log-likelihood gain required to add a language, on top of half the log of the word count.
LANGUAGE_PENALTY = 10.0

_NGRAM_ORDERS = (1, 2, 3, 4)
_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
_SMOOTHING_WEIGHT = 0.01
# Likelihood floor relative to a word's best language, so one proper noun cannot add a language.
_MIN_LIKELIHOOD = 1e-4
_MAX_ITERATIONS = 50
_TOLERANCE = 1e-4
# Size of each scoring slice, in text bytes times number of languages.
_SLICE_CELLS = 8 << 20

_RESULT_SCHEMA = (
    "lang_pred string, score double, languages array<struct<lang string, share double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood of each n-gram bucket per language, relative to the uniform distribution.

    An extra row of zeros is used for positions that have no n-gram.
    """

    languages: tuple[str, ...]
    log_odds: np.ndarray


def train_language_model(labelled: DataFrame, label: str = "lang") -> LanguageModel:
    """Train a model on the n-gram counts of all labelled texts. Rows are not deduplicated."""
    training_df = labelled.select(
        col(label).cast("string").alias("label"), text_column().alias("text")
    )
    training_df = training_df.filter(col("label").isNotNull())
    labels = (
        training_df.select("label").distinct().orderBy("label").take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} different values")
    languages = pa.array([row.label for row in labels], pa.string())

    def count_ngrams(batch: pa.RecordBatch) -> Columns:
        language_ids = pc.index_in(batch["label"], languages).to_numpy()
        cells, counts = [], []
        for language_id in np.unique(language_ids):
            bucket_counts = _Vocabulary(
                batch["text"].filter(language_ids == language_id)
            ).ngram_counts()
            nonzero_buckets = np.flatnonzero(bucket_counts)
            cells.append(nonzero_buckets * len(languages) + language_id)
            counts.append(bucket_counts[nonzero_buckets])
        return {"cell": np.concatenate(cells), "count": np.concatenate(counts)}

    partial_counts = map_batches(
        training_df, count_ngrams, "cell long, count long", slice_bytes=4 << 20
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((_NUM_BUCKETS + 1, len(languages)), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    scale = (
        (1 - _SMOOTHING_WEIGHT)
        * _NUM_BUCKETS
        / np.maximum(counts.sum(0, np.float64), 1)
    )
    log_odds = np.log(counts * scale.astype(np.float32) + np.float32(_SMOOTHING_WEIGHT))
    log_odds[_NUM_BUCKETS] = 0
    return LanguageModel(tuple(languages.to_pylist()), log_odds)


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty: float = LANGUAGE_PENALTY
) -> DataFrame:
    """Add ``lang_pred``, its share of the words as ``score``, and all detected ``languages``.

    Only the text column is used. A text that is null or contains no letters gets ``und`` with score
    0, as does every text if the model has no languages. A text in an unknown script gets the
    closest known language with score 0. Ties go to the language that sorts first.
    """
    return with_struct_fields(
        documents, _infer_language_mixture(documents.sparkSession, model, penalty)
    )


def filter_by_language_share(
    documents: DataFrame, model: LanguageModel, min_share: float = 0.5
) -> DataFrame:
    """Keep documents that have at least ``min_share`` of their words in a single known language."""
    score = _infer_language_mixture(documents.sparkSession, model, LANGUAGE_PENALTY)[
        "score"
    ]
    return documents.filter(score >= min_share)


def _infer_language_mixture(
    spark: SparkSession, model: LanguageModel, penalty: float
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    slice_bytes = _SLICE_CELLS // (len(model.languages) + 1)
    infer_udf = batch_udf(
        spark,
        lambda texts: _infer(texts, broadcast_model.value, penalty),
        _RESULT_SCHEMA,
        slice_bytes,
    )
    return infer_udf(text_column())


class _Vocabulary:
    """The lowercased words of a batch. N-grams are computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        words = Texts(pc.ascii_lower(texts)).letter_runs()
        self.offsets = words.offsets
        self.words, unique_words = factorize(words.strings())
        self._spellings = Texts(pc.utf8_lower(unique_words))

    def ngram_counts(self) -> np.ndarray:
        """Count the occurrences of each n-gram bucket in the batch."""
        weights = np.repeat(
            np.bincount(self.words), np.diff(self._spellings.offsets)
        ).astype(float)
        counts = sum(
            np.bincount(buckets, weights, _NUM_BUCKETS + 1)
            for buckets in self._buckets()
        )
        return counts[:_NUM_BUCKETS].astype(np.int64)

    def likelihoods(self, model: LanguageModel) -> np.ndarray:
        """Return language-by-word relative likelihoods (max 1). The last row is the background."""
        byte_scores = sum(
            model.log_odds.take(buckets, axis=0) for buckets in self._buckets()
        )
        # Each byte appears in an n-gram of every order, so average over orders to count it once.
        word_scores = segment_sums(
            np.ascontiguousarray(byte_scores.T), self._spellings.offsets
        ) / len(_NGRAM_ORDERS)
        word_scores = np.pad(word_scores, ((0, 1), (0, 0)))
        relative_likelihoods = np.exp(
            np.maximum(word_scores - word_scores.max(0), np.log(_MIN_LIKELIHOOD))
        )
        return relative_likelihoods.astype(np.float32).take(self.words, axis=1)

    def _buckets(self) -> list[np.ndarray]:
        """Return, per order, the bucket of the n-gram ending at each byte of the distinct words.

        The newlines separating the words act as word boundary markers.
        """
        data = self._spellings.data
        ngrams = np.zeros(len(data), np.uint32)
        within_word = np.ones(len(data), bool)
        buckets = []
        for order in _NGRAM_ORDERS:
            shifted = np.roll(data, order - 1)
            ngrams = ngrams << 8 | shifted
            hashed = ngrams * np.uint32(2654435761) >> (32 - _BUCKET_BITS)
            buckets.append(np.where(within_word, hashed, _NUM_BUCKETS).astype(np.intp))
            if order > 1:
                within_word &= shifted != NEWLINE
        return buckets


@dataclass(frozen=True)
class _Evidence:
    """Per-word likelihoods for a set of non-empty documents."""

    likelihoods: np.ndarray
    offsets: np.ndarray

    def only(self, doc_selector: np.ndarray) -> "_Evidence":
        lengths = np.diff(self.offsets)[doc_selector]
        word_indices = concat_ranges(self.offsets[:-1][doc_selector], lengths)
        return _Evidence(
            self.likelihoods.take(word_indices, axis=1), lengths_to_offsets(lengths)
        )

    def log_likelihood(self, shares: np.ndarray) -> np.ndarray:
        return segment_sums(np.log(self._mixed(shares)), self.offsets, np.float64)

    def growth(self, shares: np.ndarray) -> np.ndarray:
        """Return the multiplicative update that one EM step applies to the shares."""
        return segment_sums(
            self.likelihoods / self._mixed(shares), self.offsets
        ) / np.diff(self.offsets)

    def fit(self, allowed: np.ndarray) -> np.ndarray:
        """Estimate the shares of the allowed languages by EM, checking convergence per document."""
        shares = allowed / allowed.sum(0)
        active_docs = np.arange(shares.shape[1])
        evidence = self
        for _ in range(_MAX_ITERATIONS):
            old_shares = shares[:, active_docs]
            shares[:, active_docs] = new_shares = old_shares * evidence.growth(
                old_shares
            )
            unconverged = np.abs(new_shares - old_shares).max(0) > _TOLERANCE
            if not unconverged.any():
                break
            if not unconverged.all():
                active_docs = active_docs[unconverged]
                evidence = evidence.only(unconverged)
        return shares / shares.sum(0)

    def _mixed(self, shares: np.ndarray) -> np.ndarray:
        weighted = np.repeat(shares.astype(np.float32), np.diff(self.offsets), axis=1)
        weighted *= self.likelihoods
        return weighted.sum(0)


def _select_languages(evidence: _Evidence, penalty: float) -> np.ndarray:
    """Greedily select each document's languages by penalised likelihood and return their shares."""
    lengths = np.diff(evidence.offsets)
    n_languages = len(evidence.likelihoods)
    min_gain = penalty + np.log(lengths) / 2
    full_shares = evidence.fit(np.ones((n_languages, len(lengths)), bool))
    # By Jensen's inequality, this bounds the log-likelihood of any mixture.
    upper_bound = evidence.log_likelihood(full_shares) + lengths * np.log(
        evidence.growth(full_shares).max(0)
    )
    top_language, *candidates = np.argsort(-full_shares, axis=0, kind="stable")
    language_ids = np.arange(n_languages)[:, None]
    shares = (language_ids == top_language).astype(float)
    best_loglik = evidence.log_likelihood(shares)
    for candidate in candidates:
        active_docs = np.flatnonzero(upper_bound - best_loglik > min_gain)
        if not len(active_docs):
            break
        active_evidence = evidence.only(active_docs)
        trial_shares = active_evidence.fit(
            (shares[:, active_docs] > 0) | (language_ids == candidate[active_docs])
        )
        trial_loglik = active_evidence.log_likelihood(trial_shares)
        improved = trial_loglik - best_loglik[active_docs] > min_gain[active_docs]
        shares[:, active_docs[improved]], best_loglik[active_docs[improved]] = (
            trial_shares[:, improved],
            trial_loglik[improved],
        )
    return shares


def _infer(texts: pa.Array, model: LanguageModel, penalty: float) -> Columns:
    vocabulary = _Vocabulary(texts)
    n_languages = len(model.languages)
    has_words = np.diff(vocabulary.offsets) > 0
    shares = np.zeros((len(texts), n_languages))
    predicted_ids = np.full(len(texts), n_languages)
    if n_languages and has_words.any():
        evidence = _Evidence(
            vocabulary.likelihoods(model), np.unique(vocabulary.offsets)
        )
        shares[has_words] = fitted_shares = _select_languages(evidence, penalty)[
            :n_languages
        ].T
        fallback_ids = segment_sums(
            np.log(evidence.likelihoods[:n_languages]), evidence.offsets
        ).argmax(0)
        predicted_ids[has_words] = np.where(
            fitted_shares.any(1), fitted_shares.argmax(1), fallback_ids
        )
    labels = pa.array([*model.languages, UNDETERMINED])
    rows, language_ids = np.nonzero(shares)
    order = np.lexsort((-shares[rows, language_ids], rows))
    entries = pa.StructArray.from_arrays(
        [labels.take(language_ids[order]), shares[rows, language_ids][order]],
        ["lang", "share"],
    )
    return {
        "lang_pred": labels.take(predicted_ids),
        "score": shares.max(1, initial=0),
        "languages": to_list_array(
            entries, lengths_to_offsets(np.count_nonzero(shares, axis=1))
        ),
    }
