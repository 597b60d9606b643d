"""Detect benchmark contamination in documents using Wu-Manber (1994) multi-pattern search.

The patterns are word n-grams of the benchmark items, and the alphabet is the benchmark's vocabulary. The last two
words in the search window determine how far it can shift without missing a pattern. When the shift is zero, the hash
of those words selects a bucket of candidate patterns, and a word-by-word comparison verifies the match.

The benchmark is broadcast in blocks of bounded size, and each block requires one pass over the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.batches import (
    WordBatch,
    slice_by_size,
    lengths_to_offsets,
    expand_ranges,
    sum_runs,
    group_spans_by_text,
    split_words,
    merge_overlapping_spans,
    get_unused_column_name,
    sanitize_text,
    with_text_metrics,
)
from kerbline.staging import stage_lookup_table

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
BLOCK_BYTES = 4 * 1024 * 1024
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# The scan is vectorized across chunks of this many words, each with its own search window.
SCAN_CHUNK_WORDS = 256
COMPARISONS_PER_BATCH = 100_000
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
HITS_SCHEMA = "hit_spans array<struct<start: long, end: long>>, item_ids array<string>"


class WuManber:
    """Wu-Manber search tables for distinct, equal-length patterns, given as the rows of a matrix of word IDs."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(2, self.length)
        self.bits = max((8 * len(patterns)).bit_length(), 16)
        flat = patterns.ravel()
        starts = np.arange(len(patterns)) * self.length
        self.longest_shift = self.length - self.block + 1
        self.shifts = np.full(
            1 << self.bits, self.longest_shift, np.min_scalar_type(self.longest_shift)
        )
        for offset in range(self.longest_shift):
            self.shifts[self._block_hash(flat, starts + offset)] = (
                self.longest_shift - 1 - offset
            )
        keys = self._bucket_key(flat, starts)
        self.by_bucket = np.argsort(keys)
        self.bucket_keys = keys[self.by_bucket]

    def _block_hash(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self.block):
            hashes = (hashes + words[starts + offset]) * HASH_MULTIPLIER
        return (hashes >> np.uint64(64 - self.bits)).view(np.int64)

    def _suffix_hash(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._block_hash(words, starts + self.length - self.block)

    def _bucket_key(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Combine the suffix and prefix hashes. Shared suffixes are common, so the prefix is a secondary sort key."""
        return self._suffix_hash(words, starts) << self.bits | self._block_hash(
            words, starts
        )

    def _stops(self, words: np.ndarray) -> np.ndarray:
        """Return the candidate window positions that the shift table cannot skip."""
        n_windows = len(words) - self.length + 1
        positions = np.arange(0, n_windows, SCAN_CHUNK_WORDS)
        chunk_ends = np.minimum(positions + SCAN_CHUNK_WORDS, n_windows)
        candidates = [positions[:0]]
        while len(positions):
            shift = self.shifts[self._suffix_hash(words, positions)]
            candidates.append(positions[shift == 0])
            positions = positions + np.maximum(shift, 1)
            positions, chunk_ends = (
                positions[positions < chunk_ends],
                chunk_ends[positions < chunk_ends],
            )
        return np.concatenate(candidates)

    def search(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start position and pattern index of every match, in batches."""
        positions = self._stops(words)
        keys = self._bucket_key(words, positions)
        bucket_starts = np.searchsorted(self.bucket_keys, keys)
        counts = np.searchsorted(self.bucket_keys, keys, side="right") - bucket_starts
        for chunk in slice_by_size(counts, COMPARISONS_PER_BATCH):
            starts = np.repeat(positions[chunk], counts[chunk])
            pattern_ids = self.by_bucket[
                expand_ranges(bucket_starts[chunk], counts[chunk])
            ]
            is_match = (
                words[starts[:, None] + np.arange(self.length)]
                == self.patterns[pattern_ids]
            ).all(axis=1)
            yield starts[is_match], pattern_ids[is_match]


def _split_lowercase_words(texts: pa.Array) -> WordBatch:
    return split_words(pc.ascii_lower(texts), SEPARATORS)


class BenchmarkBlock:
    """N-gram index for a block of items. Each length has its own tables, so short items do not slow down the rest."""

    def __init__(self, items: pa.Table, window_words: int):
        words = _split_lowercase_words(items["text"].combine_chunks())
        word_ids, self.vocabulary = words.numbered()
        self.item_ids = items["item_id"].to_pylist()
        n_words = np.diff(words.bounds)
        lengths = np.minimum(n_words, window_words)
        self.tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            n_windows = n_words[item_indices] - length + 1
            ngrams = np.lib.stride_tricks.sliding_window_view(
                word_ids.astype(np.uint32), length
            )
            patterns, pattern_ids, counts = np.unique(
                ngrams[expand_ranges(words.bounds[item_indices], n_windows)],
                axis=0,
                return_inverse=True,
                return_counts=True,
            )
            postings = np.repeat(item_indices, n_windows)[np.argsort(pattern_ids)]
            self.tables.append(
                (WuManber(patterns), postings, lengths_to_offsets(counts))
            )

    def scan(self, texts: pa.Array, prior_hits: pa.StructArray) -> dict:
        """Find the hits in a slice of texts and merge them with ``prior_hits`` from other blocks."""
        words = _split_lowercase_words(texts)
        vocab_indices = pc.index_in(words.values, value_set=self.vocabulary)
        word_ids = (
            vocab_indices.fill_null(len(self.vocabulary)).to_numpy().view(np.uint32)
        )

        prior_spans, prior_item_ids = prior_hits.flatten()
        text_starts = words.bounds[pc.list_parent_indices(prior_spans).to_numpy()]
        starts, ends = (
            [text_starts + endpoints.to_numpy()]
            for endpoints in prior_spans.flatten().flatten()
        )
        item_ids = [set(ids or ()) for ids in prior_item_ids.to_pylist()]
        for matcher, postings, posting_offsets in self.tables:
            for positions, pattern_ids in matcher.search(word_ids):
                rows = np.searchsorted(words.bounds, positions, side="right") - 1
                within_text = positions + matcher.length <= words.bounds[rows + 1]
                starts.append(positions[within_text])
                ends.append(positions[within_text] + matcher.length)
                for row, pattern_id in set(
                    zip(rows[within_text].tolist(), pattern_ids[within_text].tolist())
                ):
                    item_indices = postings[
                        posting_offsets[pattern_id] : posting_offsets[pattern_id + 1]
                    ]
                    item_ids[row].update(
                        self.item_ids[index] for index in item_indices.tolist()
                    )

        starts, ends = merge_overlapping_spans(
            np.concatenate(starts), np.concatenate(ends)
        )
        return {
            "n_words": np.diff(words.bounds),
            "n_hit": sum_runs(ends - starts, np.searchsorted(starts, words.bounds)),
            "hit_spans": group_spans_by_text(starts, ends, words.bounds),
            "item_ids": pa.array(
                [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
            ),
        }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated``.

    ``benchmark`` items have an ``item_id`` and a ``text``. Each document's result depends only on its text.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Every n-gram of
    ``window_words`` words in an item is a pattern, and a shorter item is a single pattern. A word is a hit if a
    pattern match covers it; ``hit_spans`` uses zero-based, end-exclusive word offsets. A document is
    contaminated if it has hits and they make up at least ``min_hit_percent`` of its words.

    Null and empty texts, including those of items, have no words, and an empty benchmark produces no hits.
    ``item_ids`` is deduplicated and sorted lexicographically. An item with a null ID produces hits but is not listed.
    """
    *other_blocks, last_block = _split_benchmark(benchmark, block_bytes)
    prior_hits_col = get_unused_column_name(docs, "earlier")
    digest_col = get_unused_column_name(docs, "digest")
    no_hits = F.lit(None).cast(f"struct<{HITS_SCHEMA}>")

    def match_block(df: DataFrame, items: DataFrame) -> DataFrame:
        block = docs.sparkSession.sparkContext.broadcast(
            BenchmarkBlock(items.toArrow(), window_words)
        )
        schema = f"n_words long, n_hit long, {HITS_SCHEMA}"
        return with_text_metrics(
            df,
            lambda *columns: block.value.scan(*columns),
            schema,
            F.col(prior_hits_col),
        ).drop(prior_hits_col)

    df = docs.withColumn(prior_hits_col, no_hits)
    if other_blocks:
        # Hits depend only on the text, so aggregate them by its digest and count duplicate texts once.
        keyed = df.withColumn(digest_col, F.unhex(F.sha2(sanitize_text(), 256)))
        hits = (
            match_block(keyed.select(digest_col, "text", prior_hits_col), items).where(
                "n_hit > 0"
            )
            for items in other_blocks
        )
        agg_exprs = (
            F.flatten(F.collect_set(name)).alias(name)
            for name in ("hit_spans", "item_ids")
        )
        prior_hits = (
            reduce(DataFrame.union, hits)
            .groupBy(digest_col)
            .agg(F.struct(*agg_exprs).alias(prior_hits_col))
        )
        df = (
            keyed.drop(prior_hits_col)
            .join(stage_lookup_table(prior_hits), digest_col, "left")
            .drop(digest_col)
        )
    is_contaminated = F.expr(
        f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words"
    )
    return (
        match_block(df, last_block)
        .drop("contaminated")
        .withColumn("contaminated", is_contaminated)
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the items into blocks of at most ``block_bytes``, excluding each block's largest item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    item_bytes = F.octet_length("text") + F.coalesce(
        F.octet_length("item_id"), F.lit(0)
    )
    num_blocks = 1
    while True:
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        largest_block_bytes = block_sizes.agg(F.max("bytes")).first()[0] or 0
        if largest_block_bytes <= block_bytes:
            return [items.where(block_id == index) for index in range(num_blocks)]
        num_blocks = math.ceil(1.1 * num_blocks * largest_block_bytes / block_bytes)
