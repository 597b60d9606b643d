"""Shared utilities for the text classifiers: feature hashing, bounded sampling of labelled documents, and L-BFGS."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from kerbline.llm.batches import (
    lengths_to_offsets,
    doc_id,
    offsets_to_run_ids,
    run_start_mask,
    sum_runs,
    sanitize_text,
    with_text_metrics,
)
from kerbline.staging import stage

PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»¡¿‘’“”„…"


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the training sample: the number of documents and the sum of their distinct term counts.

    Documents are sampled by a hash of their id and are never truncated. The limits apply to training only.
    """

    rows: int = 10_000
    terms: int = 8_000_000


@dataclass(frozen=True)
class SparseTermMatrix:
    """A CSR document-term matrix. Row ``i`` has the distinct ``terms[bounds[i]:bounds[i + 1]]`` and their ``values``."""

    bounds: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``, with one value per document."""
        return sum_runs(weights.take(self.terms) * self.values, self.bounds)

    def transposed_times(self, row_weights: np.ndarray, n_terms: int) -> np.ndarray:
        """Return the transposed product ``X.T @ row_weights``, with one value per term."""
        return np.bincount(
            self.terms,
            np.repeat(row_weights, np.diff(self.bounds)) * self.values,
            n_terms,
        )

    def within(self, vocabulary: np.ndarray) -> SparseTermMatrix:
        """Restrict the matrix to the terms in ``vocabulary``, reindexed by their position in it."""
        term_to_index = np.full(
            max(self.terms.max(initial=0), vocabulary.max(initial=0)) + 1, -1, np.int32
        )
        term_to_index[vocabulary] = np.arange(len(vocabulary))
        indices = term_to_index[self.terms]
        matched = np.flatnonzero(indices >= 0)
        return SparseTermMatrix(
            np.searchsorted(matched, self.bounds),
            indices[matched].astype(np.int64),
            self.values[matched],
        )


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase each word and strip leading and trailing punctuation."""
    return pc.utf8_trim(pc.utf8_lower(words), PUNCTUATION)


def hash_strings(strings: pa.Array, seed: int) -> np.ndarray:
    """Return a 64-bit hash of each string. Use a different seed for each feature type."""
    encoded = strings.cast(pa.large_binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, distinct, repeat(seed)), np.uint64)[
        encoded.indices.to_numpy()
    ]


def count_terms(
    word_offsets: np.ndarray, feature_hashes: Iterable[np.ndarray], bits: int
) -> SparseTermMatrix:
    """Count each document's terms in ``2 ** bits`` hash buckets, given one or more hashes per word."""
    row_prefix = offsets_to_run_ids(word_offsets) << bits
    keys = np.concatenate(
        [
            row_prefix | (hashes >> np.uint64(64 - bits)).view(np.int64)
            for hashes in feature_hashes
        ]
    )
    keys.sort()
    run_starts = np.flatnonzero(run_start_mask(keys))
    counts = np.diff(run_starts, append=len(keys))
    keys = keys[run_starts]
    return SparseTermMatrix(
        np.searchsorted(keys, np.arange(len(word_offsets)) << bits),
        keys & ((1 << bits) - 1),
        counts,
    )


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: Column,
    featurize: Callable[[pa.Array], SparseTermMatrix],
    limits: SampleLimits,
) -> tuple[SparseTermMatrix, np.ndarray]:
    """Collect a sample of labelled documents to the driver as a term matrix and integer labels.

    Null labels, null ids and labels with no matching document are dropped. Duplicate ids are reduced to one row
    with the highest label and the text that sorts last.
    """
    sample_order = F.xxhash64("doc_id"), "doc_id"
    valid_labels = labels.select(doc_id(), label.cast("long").alias("label")).dropna()
    matched_labels = valid_labels.join(
        docs.select(doc_id()).hint("merge"), "doc_id", "left_semi"
    )
    sampled_labels = (
        matched_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(*sample_order)
        .limit(limits.rows)
    )
    texts = (
        docs.select(doc_id(), "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(sanitize_text()).alias("text"))
    )

    def build_feature_columns(batch: pa.Array) -> dict:
        matrix = featurize(batch)
        columns = {
            "terms": matrix.terms.astype(np.int32),
            "values": matrix.values.astype(np.float32),
        }
        return {
            name: pa.ListArray.from_arrays(matrix.bounds.astype(np.int32), flat)
            for name, flat in columns.items()
        }

    features = stage(
        with_text_metrics(
            texts, build_feature_columns, "terms array<int>, values array<float>"
        ).drop("text")
    )
    term_counts = features.select("doc_id", F.size("terms").alias("n_terms"))
    running_totals = term_counts.withColumn(
        "total", F.sum("n_terms").over(Window.orderBy(*sample_order))
    )
    within_limit = running_totals.where(F.col("total") <= limits.terms)
    sample = (
        features.join(F.broadcast(within_limit), "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )
    terms, values = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("terms", "values")
    )
    offsets = lengths_to_offsets(pc.list_value_length(sample["terms"]).to_numpy())
    return SparseTermMatrix(offsets, terms, values), sample["label"].to_numpy()


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Minimise ``objective``, which returns its value and gradient, using L-BFGS with backtracking line search."""
    params, history = initial_params, deque(maxlen=8)
    loss, gradient = objective(params)
    for _ in range(max_iterations):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step

        for step_size in 0.5 ** np.arange(30):
            step = step_size * direction
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
        if not loss - new_loss > 1e-7 * max(abs(loss), 1):
            break
        if step @ (new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params
