"""Quality rules that flag short and repetitive documents, using a word-level suffix array to find exact repeats.

Suffixes with a common prefix are adjacent in a suffix array: they form an interval of its longest common prefix
(LCP) array. The depth of the innermost interval around a suffix is the length of the longest repeat starting there,
and that repeat is maximal unless the repeat starting one word earlier contains it. The rules limit both the union
of these spans and the longest span, so looping text is detected regardless of its period.

Each task sorts the suffixes of a whole batch of documents at once. No shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.batches import (
    WordBatch,
    lengths_to_offsets,
    offsets_to_run_ids,
    run_start_mask,
    sum_runs,
    group_spans_by_text,
    split_words,
    merge_overlapping_spans,
    with_text_metrics,
)

SYMBOLS = b"#*$%&|<>"
METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    longest_repeat long, covered_fraction double, repeat_spans array<struct<start: long, end: long>>"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. A value equal to a threshold passes.

    ``phrase_words`` and ``passage_words`` are the minimum lengths for a repeat to count as a phrase or a passage.
    """

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    passage_words: int = 20
    max_covered_fraction: float = 0.3
    max_longest_repeat: int = 200


def apply_quality_rules(
    docs: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add quality metrics and pass/fail flags. Words are split on ASCII whitespace and compared verbatim.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in repeated phrases, including first and overlapping occurrences.
    - ``repeat_spans``: the merged repeated passages as zero-based word offsets, end exclusive. ``covered_fraction``
      is their share of ``word_chars``, and ``longest_repeat`` is the length in words of the longest repeat overall.
    - ``base_failed``: too few words, or too many in repeated phrases. ``kept``: passes every rule.

    Null, empty and blank texts have 0 for every metric and fail the length check. Rows are evaluated independently,
    so ids and duplicate rows do not affect the result.
    """
    base_failed = F.expr(
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_phrase_percent} * n_words"
    )
    within_repeat_limits = (F.col("covered_fraction") <= rules.max_covered_fraction) & (
        F.col("longest_repeat") <= rules.max_longest_repeat
    )
    metrics_df = with_text_metrics(
        docs.drop("base_failed", "kept"),
        partial(_compute_metrics, rules=rules),
        METRICS_SCHEMA,
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_repeat_limits}
    )


def _compute_metrics(texts: pa.Array, rules: QualityThresholds) -> dict:
    words = split_words(texts)
    char_offsets = lengths_to_offsets(pc.utf8_length(words.values).to_numpy())
    word_chars = np.diff(char_offsets[words.bounds])
    starts, lengths = find_maximal_repeats(words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(
        longest_repeat,
        offsets_to_run_ids(np.searchsorted(starts, words.bounds)),
        lengths,
    )

    (phrase_starts, phrase_ends), (passage_starts, passage_ends) = (
        merge_overlapping_spans(
            starts[lengths >= min_length], (starts + lengths)[lengths >= min_length]
        )
        for min_length in (rules.phrase_words, rules.passage_words)
    )
    covered_chars = sum_runs(
        char_offsets[passage_ends] - char_offsets[passage_starts],
        np.searchsorted(passage_starts, words.bounds),
    )
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    nonblank_lines = (
        list(filter(bytes.strip, text.split(b"\n"))) for text in raw_texts
    )
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": word_chars,
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts]
        ),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in nonblank_lines]
        ),
        "n_repeat_words": sum_runs(
            phrase_ends - phrase_starts, np.searchsorted(phrase_starts, words.bounds)
        ),
        "longest_repeat": longest_repeat,
        "covered_fraction": covered_chars / np.maximum(word_chars, 1),
        "repeat_spans": group_spans_by_text(passage_starts, passage_ends, words.bounds),
    }


def find_maximal_repeats(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each word span that repeats in its text and is not inside a longer repeat."""
    word_ids, vocabulary = words.numbered()
    # Give each text its own alphabet and end sentinel so that matches cannot cross text boundaries.
    terminated_ids = np.insert(word_ids, words.bounds[1:], len(vocabulary))
    symbols = terminated_ids + (len(vocabulary) + 1) * offsets_to_run_ids(
        words.bounds + np.arange(len(words.bounds))
    )
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    repeat_lengths = repeat_lengths[terminated_ids < len(vocabulary)]
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return starts, repeat_lengths[starts]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. The last symbol must be unique.

    Uses prefix doubling, re-sorting only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    suffix_array = np.argsort(symbols)
    rank = np.empty_like(suffix_array)
    unresolved = np.arange(len(suffix_array))
    keys = symbols[suffix_array]
    prefix_length = 1
    while len(unresolved):
        is_run_start = run_start_mask(keys)
        rank[suffix_array[unresolved]] = np.maximum.accumulate(
            unresolved * is_run_start
        )
        unresolved = unresolved[~(is_run_start & np.roll(is_run_start, -1))]
        tied = suffix_array[unresolved]
        keys = rank[tied] * len(suffix_array) + rank[tied + prefix_length]
        sort_order = np.argsort(keys)
        suffix_array[unresolved], keys, prefix_length = (
            tied[sort_order],
            keys[sort_order],
            2 * prefix_length,
        )
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each suffix and its predecessor in ``suffix_array``.

    If the same symbol precedes both suffixes, their match ends where the previous position's does. Comparing only
    the remaining pairs takes O(n log n) steps in total (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    position = np.arange(len(suffix_array))
    predecessor = np.empty_like(suffix_array)
    predecessor[suffix_array] = np.roll(suffix_array, 1)
    to_compare = (symbols == symbols[predecessor]) & (
        np.roll(symbols, 1) != symbols[predecessor - 1]
    )
    match_end = position + to_compare
    active = np.flatnonzero(to_compare)
    stride = 1
    while len(active):
        indices = match_end[active] + np.arange(stride)[:, None]
        prev_indices = indices + (predecessor[active] - active)
        equal = np.logical_and.accumulate(
            symbols.take(indices, mode="clip")
            == symbols.take(prev_indices, mode="clip")
        )
        match_end[active] += equal.sum(axis=0)
        active, stride = active[equal[-1]], 2 * stride
    return (np.maximum.accumulate(match_end) - position)[suffix_array]
