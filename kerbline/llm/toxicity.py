"""Toxicity scoring with a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a short latent vector, and each pair of terms in a text adds the dot product of
their vectors. This captures interactions that a linear model cannot, such as an insult and the mention of a group
that are harmless separately but toxic together. All pairs are summed in time linear in the number of terms.

A term is a word or the stem of a long word. Term values are not normalized by text length, so one toxic sentence
is not diluted by the rest. The model is fitted on a bounded sample and scores every document without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.batches import offsets_to_run_ids, split_words, with_text_metrics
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

TERM_BITS = 22
STEM_CHARS = 5
# BM25-style saturation: a term's value is 1 for one occurrence and approaches 1 + MAX_TERM_FREQUENCY for many.
MAX_TERM_FREQUENCY = 2
MAX_TERMS = 4096
# Critical value of the G-test at p = 0.01.
MIN_G_STATISTIC = 6.63
# Number of most frequent terms that are also tested for pairwise interactions.
PAIRED_TERMS = 256
FACTORS = 4
WEIGHT_PENALTY = 0.25
FACTOR_PENALTY = 4.0
MIN_PENALTY_SCALE = 0.25
SMOOTHING = 0.05
ITERATIONS = 100


def toxicity_terms(texts: pa.Array) -> SparseTermMatrix:
    """Return the saturated term frequencies of each text's hashed words and stems."""
    words = split_words(texts)
    word_indices, vocabulary = words.numbered()
    normalized = normalize_words(vocabulary)
    has_suffix = pc.greater(pc.utf8_length(normalized), STEM_CHARS)
    term_arrays = normalized, pc.if_else(
        has_suffix, pc.utf8_slice_codeunits(normalized, 0, STEM_CHARS), ""
    )
    counts = count_terms(
        words.bounds,
        (
            hash_strings(terms, seed)[word_indices]
            for seed, terms in enumerate(term_arrays)
        ),
        TERM_BITS,
    )
    return SparseTermMatrix(
        counts.bounds,
        counts.terms,
        (1 + MAX_TERM_FREQUENCY) * counts.values / (counts.values + MAX_TERM_FREQUENCY),
    )


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model. ``weights`` and each row of ``factors`` have one entry per term in ``vocabulary``."""

    vocabulary: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(self, features: SparseTermMatrix) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log odds and latent vector sum. Terms must be indexed by the model's vocabulary."""
        factor_sums = np.array(
            [features.times(factor) for factor in self.factors]
        ).reshape(len(self.factors), len(features))
        # Half the squared sum counts every pair once, plus half of each term's self-interaction.
        linear = features.times(self.weights - np.square(self.factors).sum(axis=0) / 2)
        return self.bias + linear + np.square(factor_sums).sum(axis=0) / 2, factor_sums


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    factors: int = FACTORS,
    limits: SampleLimits = SampleLimits(),
) -> FactorizationMachine:
    """Fit a model on the texts whose ``doc_id`` has a ``label``; above 0 is toxic. ``limits`` caps the sample size.

    Null labels are ignored, and an id with several labels uses the highest. With no labels, every score is 0.5.
    """
    features, targets = collect_labelled_sample(
        docs, labels, F.col(label), toxicity_terms, limits
    )
    return fit_factorization_machine(features, (targets > 0).astype(float), factors)


def _g_statistic(
    doc_counts: np.ndarray, toxic_counts: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Compute the G statistic of each binary feature against the label, from its total and toxic document counts."""

    def log_likelihood(successes, trials):
        return sum(
            n * np.log(np.maximum(n, 1) / np.maximum(trials, 1))
            for n in (successes, trials - successes)
        )

    alt_log_likelihood = log_likelihood(toxic_counts, doc_counts) + log_likelihood(
        targets.sum() - toxic_counts, len(targets) - doc_counts
    )
    return (
        2
        * (alt_log_likelihood - log_likelihood(targets.sum(), len(targets)))
        * (doc_counts > 1)
    )


def _score_single_terms(
    features: SparseTermMatrix, targets: np.ndarray, terms: np.ndarray
) -> np.ndarray:
    """Score each term by the G statistic of its presence or of its repetition, whichever is higher."""
    is_toxic = np.repeat(targets > 0, np.diff(features.bounds))
    size = terms.max(initial=0) + 1

    def score_indicator(indicator: np.ndarray) -> np.ndarray:
        counts = (
            np.bincount(features.terms[mask], minlength=size)[terms]
            for mask in (indicator, indicator & is_toxic)
        )
        return _g_statistic(*counts, targets)

    return np.maximum(
        score_indicator(features.values > 0), score_indicator(features.values > 1)
    )


def _score_term_pairs(
    features: SparseTermMatrix, targets: np.ndarray, terms: np.ndarray
) -> np.ndarray:
    """Score each term by its best pair's G statistic gain over the two single terms, corrected for multiple comparisons."""
    features, presence = features.within(terms), np.zeros((len(features), len(terms)))
    presence[offsets_to_run_ids(features.bounds), features.terms] = 1
    pair_scores = _g_statistic(
        presence.T @ presence, presence[targets > 0].T @ presence[targets > 0], targets
    )
    single_scores = np.diag(pair_scores)
    return (pair_scores - single_scores - single_scores[:, None]).max(
        axis=1, initial=0
    ) - 2 * np.log(max(len(terms), 1))


def _select_informative_terms(
    features: SparseTermMatrix, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms most associated with the label, individually or in a pair, and their penalty scales.

    The scale is 1 at the highest score expected by chance and is inversely proportional to the squared score.
    """
    doc_counts = np.bincount(features.terms)
    terms = np.flatnonzero(doc_counts > 1)
    scores = _score_single_terms(features, targets, terms)
    most_frequent = np.argsort(-doc_counts[terms], kind="stable")[:PAIRED_TERMS]
    scores[most_frequent] = np.maximum(
        scores[most_frequent],
        _score_term_pairs(features, targets, terms[most_frequent]),
    )
    selected = np.argsort(-scores, kind="stable")[:MAX_TERMS]
    selected = selected[scores[selected] >= MIN_G_STATISTIC]
    chance_score = 2 * np.log(max(len(terms), 1))
    return terms[selected], np.maximum(
        np.square(chance_score / scores[selected]), MIN_PENALTY_SCALE
    )


def fit_factorization_machine(
    features: SparseTermMatrix, targets: np.ndarray, factors: int = FACTORS
) -> FactorizationMachine:
    """Minimise the log loss with adaptive lasso penalties (Zou, 2006) on the weights and latent vectors.

    Less significant terms get larger penalties, which suppresses spurious terms with little shrinkage of strong ones.
    """
    vocabulary, penalty_scales = _select_informative_terms(features, targets)
    features, n_terms = features.within(vocabulary), len(vocabulary)

    def build_model(params: np.ndarray) -> FactorizationMachine:
        return FactorizationMachine(
            vocabulary,
            params[0],
            params[1 : 1 + n_terms],
            params[1 + n_terms :].reshape(factors, n_terms),
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        logits, factor_sums = model.log_odds(features)
        errors = sigmoid(logits) - targets
        weight_grad = features.transposed_times(errors, n_terms)
        factor_grad = np.array(
            [
                features.transposed_times(errors * total, n_terms)
                for total in factor_sums
            ]
        ).reshape(factors, n_terms)
        weight_norms = np.hypot(model.weights, SMOOTHING)
        vector_norms = np.hypot(np.linalg.norm(model.factors, axis=0), SMOOTHING)
        penalty = penalty_scales @ (
            WEIGHT_PENALTY * (weight_norms - SMOOTHING)
            + FACTOR_PENALTY * (vector_norms - SMOOTHING)
        )
        gradient = (
            [errors.sum()],
            weight_grad
            + WEIGHT_PENALTY * penalty_scales * model.weights / weight_norms,
            (
                factor_grad
                + (FACTOR_PENALTY * penalty_scales / vector_norms - weight_grad)
                * model.factors
            ).ravel(),
        )
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + penalty, np.concatenate(gradient)

    initial_params = np.concatenate(
        [
            np.zeros(1 + n_terms),
            np.random.default_rng(0).normal(0, 0.05, factors * n_terms),
        ]
    )
    return build_model(minimise(objective, initial_params, ITERATIONS))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add ``toxicity``, the probability that the text is toxic.

    The score depends only on the text. A null or empty text scores the same as any text with no vocabulary terms.
    """

    def score_batch(texts: pa.Array) -> dict:
        logits, _ = model.log_odds(toxicity_terms(texts).within(model.vocabulary))
        return {"toxicity": sigmoid(logits)}

    return with_text_metrics(docs, score_batch, "toxicity double")
