"""Predict document quality from ratings using ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed features scores each text, and ordered thresholds map the score to grades::

    P(grade >= g) = sigmoid(score - threshold of g)

All ratings therefore train the same weights, and the grade probabilities are always consistent. The features are
words, word shapes (case and trailing punctuation), and shape bigrams with a flag for repeated words. Each feature
value is the square root of its count divided by the word count, which normalizes for text length.

The model is fitted on a bounded sample and then grades every document in one pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.batches import run_start_mask, split_words, with_text_metrics
from kerbline.llm.learning import (
    SampleLimits,
    SparseTermMatrix,
    count_terms,
    hash_strings,
    collect_labelled_sample,
    minimise,
    normalize_words,
    sigmoid,
)

TERM_BITS = 17
RIDGE_PENALTY = 1.0
ITERATIONS = 60
BIGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def quality_terms(texts: pa.Array) -> SparseTermMatrix:
    """Extract the hashed features of each text, with values ``sqrt(term count / word count)``."""
    words = split_words(texts)
    word_ids, vocabulary = words.numbered()
    last_chars = pc.utf8_slice_codeunits(vocabulary, -1)
    vocab_shapes = hash_strings(
        pc.if_else(pc.utf8_is_alpha(last_chars), "", last_chars), seed=1
    )
    for case_check in (pc.utf8_is_upper, pc.utf8_is_lower):
        vocab_shapes = (
            vocab_shapes + case_check(vocabulary).to_numpy(zero_copy_only=False)
        ) * BIGRAM_HASH_MULTIPLIER

    shapes = vocab_shapes[word_ids]
    n_words = np.diff(words.bounds)
    prev_shapes = np.roll(shapes, 1) + run_start_mask(word_ids)
    prev_shapes[words.bounds[:-1][n_words > 0]] = 0
    hashes = (
        hash_strings(normalize_words(vocabulary), seed=0)[word_ids],
        shapes,
        (prev_shapes * BIGRAM_HASH_MULTIPLIER) ^ ~shapes,
    )
    counts = count_terms(words.bounds, hashes, TERM_BITS)
    return SparseTermMatrix(
        counts.bounds,
        counts.terms,
        np.sqrt(counts.values / np.repeat(n_words, np.diff(counts.bounds))),
    )


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model with ascending ``grades`` and ``thresholds``. Every grade but the lowest has a threshold."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def tails(self, features: SparseTermMatrix) -> np.ndarray:
        """Return ``P(grade >= g)`` for each text and grade, plus a final zero column for exceeding the top grade."""
        return sigmoid(
            features.times(self.weights)[:, None]
            - np.array([-np.inf, *self.thresholds, np.inf])
        )


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    grade_col: str = "grade",
    limits: SampleLimits = SampleLimits(),
) -> OrdinalModel:
    """Fit a quality model on a sample, capped by ``limits``, of the documents whose ``doc_id`` has a rating.

    ``grade_col`` holds integer grades; higher is better. Null grades are ignored, and the highest grade is used
    when an id has several.
    """
    return fit_ordinal(
        *collect_labelled_sample(docs, ratings, F.col(grade_col), quality_terms, limits)
    )


def fit_ordinal(features: SparseTermMatrix, ratings: np.ndarray) -> OrdinalModel:
    """Fit by ridge-penalised maximum likelihood. Threshold gaps are learned in log space to keep them positive."""
    grades, rank, counts = np.unique(ratings, return_inverse=True, return_counts=True)
    n_features = 1 << TERM_BITS
    row_indices = np.arange(len(features))
    if len(grades) < 2:
        return OrdinalModel(np.zeros(n_features), np.zeros(0), grades)

    def build_model(params: np.ndarray) -> OrdinalModel:
        return OrdinalModel(
            params[:n_features],
            np.cumsum([params[n_features], *np.exp(params[n_features + 1 :])]),
            grades,
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        tail_probs = model.tails(features)
        p_at_least = tail_probs[row_indices, rank]
        p_above = tail_probs[row_indices, rank + 1]
        likelihood = np.maximum(p_at_least - p_above, 1e-300)
        grad_lower = p_at_least * (1 - p_at_least) / likelihood
        grad_upper = -p_above * (1 - p_above) / likelihood
        grad_thresholds = (
            np.bincount(rank, grad_lower)[1:] + np.bincount(rank, grad_upper)[:-1]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.array(
            [1, *np.diff(model.thresholds)]
        )
        grad_weights = RIDGE_PENALTY * model.weights - features.transposed_times(
            grad_lower + grad_upper, n_features
        )
        loss = (
            RIDGE_PENALTY * (model.weights @ model.weights) / 2
            - np.log(likelihood).sum()
        )
        return loss, np.concatenate([grad_weights, grad_gaps])

    cumulative_probs = np.cumsum(counts)[:-1] / len(features)
    prior_logits = np.log(cumulative_probs / (1 - cumulative_probs))
    initial_params = np.concatenate(
        [np.zeros(n_features), prior_logits[:1], np.log(np.diff(prior_logits))]
    )
    return build_model(minimise(objective, initial_params, ITERATIONS))


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or better) and ``selected``.

    A document is selected if its tail probability is at least ``min_probability``. The grade depends only on the
    text, and a null or empty text scores 0. A model trained on a single grade predicts it for every text. A model
    trained on no ratings rejects nothing: the expected grade is null and the probability is 1.
    """

    def predict_batch(texts: pa.Array) -> dict:
        tail_probs = model.tails(quality_terms(texts))
        expected = (
            -np.diff(tail_probs) @ model.grades
            if len(model.grades)
            else pa.nulls(len(texts), pa.float64())
        )
        probability = tail_probs[:, np.searchsorted(model.grades, min_grade)].copy()
        return {
            "expected_grade": expected,
            "tail_probability": probability,
            "selected": probability >= min_probability,
        }

    return with_text_metrics(
        docs,
        predict_batch,
        "expected_grade double, tail_probability double, selected boolean",
    )
