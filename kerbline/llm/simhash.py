"""Near-duplicate detection using SimHash (Charikar, 2002) and pigeonring search (Qin and Xiao, 2018).

Treat the 64 bits as a ring of ``m`` segments. If two fingerprints differ in at most ``t`` bits, there is a start
segment from which every chain of ``l`` consecutive segments differs in at most ``l * t / m`` bits. With
``m = t + 1``, the first segment of that chain is equal and the second differs in at most one bit, so one of its
halves is equal too. Those bits form the shuffle key. Longer chains then prune the candidate pairs in each bucket,
and the full Hamming distance is computed only for the remaining pairs.

Size limits never drop a match: fingerprints are deduplicated before the search, oversized buckets are split on
the bits that vary within them, and each task emits a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kerbline.graphs import connected_components, merge_roots
from kerbline.llm.batches import (
    doc_id,
    map_arrow_batches,
    get_unused_column_name,
    with_text_metrics,
)
from kerbline.staging import (
    broadcast_if_small,
    stage_lookup_table,
    shuffled,
    size_in_bytes,
    stage,
    stage_with_metrics,
)

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_BUCKET_SIZE = 4096
# Salt the join key with up to this many values to reduce skew from repeated fingerprints.
NUM_SALTS = 4096
# The largest batch whose per-bit counts fit in a 16-bit counter.
HASHES_PER_BATCH = 65535


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, a long holding the bitwise majority of the XXH64 hashes of the text's shingles.

    Text is split on ASCII whitespace, with A to Z lowercased. Repeated shingles count each time, and a text with
    too few words forms one shingle. Tied bits are 0, and a text without words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> dict:
        values = [
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return {"fingerprint": np.frombuffer(b"".join(values), "<i8")}

    return with_text_metrics(docs, compute_fingerprints, "fingerprint long")


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


@dataclass(frozen=True)
class SegmentRing:
    """The fingerprint segment layout for finding pairs within a Hamming distance of ``max_distance``."""

    max_distance: int

    @property
    def segments(self) -> int:
        """The number of segments: ``max_distance + 1``, so a matching pair has at least one identical segment."""
        return self.max_distance + 1

    def bits(self, segment: int) -> range:
        """Return the bit positions of a segment. Segment indices wrap around."""
        segment %= self.segments
        return range(
            FINGERPRINT_BITS * segment // self.segments,
            FINGERPRINT_BITS * (segment + 1) // self.segments,
        )

    def key_masks(self) -> Iterator[tuple[int, int]]:
        """Yield two ``(start, mask)`` tuples per segment. A pair whose chain starts there is equal under one mask."""
        for start in range(self.segments):
            for half in (0, 1):
                yield start, sum(
                    1 << bit
                    for bit in {*self.bits(start), *self.bits(start + 1)[half::2]}
                )

    def chains(self) -> Iterator[tuple[np.ndarray, int]]:
        """Yield the per-start masks and the distance threshold for each chain length from 2 to ``segments - 1``."""
        for length in range(2, self.segments):
            masks = [
                sum(
                    1 << bit
                    for segment in range(start, start + length)
                    for bit in self.bits(segment)
                )
                for start in range(self.segments)
            ]
            yield np.array(
                masks, np.uint64
            ), length * self.max_distance // self.segments


def _signed_long_literal(mask: int) -> Column:
    return F.lit(mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)).cast(
        "long"
    )


def find_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``src``/``dst`` edges that connect the distinct ``fingerprint`` values as all matching pairs would.

    ``max_bucket_size`` only limits the work per task. It does not affect the connected components.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}")
    ring = SegmentRing(max_distance)
    keys = (
        F.struct(
            F.lit(start).alias("start"),
            F.xxhash64(
                _signed_long_literal(mask),
                F.col("fingerprint").bitwiseAND(_signed_long_literal(mask)),
            ).alias("bucket"),
        )
        for start, mask in dict.fromkeys(ring.key_masks())
    )
    entries = _split_oversized_buckets(
        fingerprints.select("fingerprint", F.inline(F.array(*keys))),
        ring,
        max_bucket_size,
    )
    buckets = entries.repartition("bucket").sortWithinPartitions("bucket")
    return map_arrow_batches(
        buckets, partial(_find_bucket_edges, ring=ring), "src long, dst long"
    )


def _split_oversized_buckets(
    entries: DataFrame, ring: SegmentRing, max_bucket_size: int
) -> DataFrame:
    """Split oversized buckets on ``t + 1`` disjoint masks of their varying bits. A match is equal under at least one."""
    masks_expr = f"""transform(sequence(0, {ring.max_distance}), hand -> aggregate(
        filter(varying, (bit, place) -> place % {ring.segments} = hand),
        0L, (mask, bit) -> mask | shiftleft(1L, bit)))"""
    finalized_parts = []
    while True:
        oversized = (
            entries.groupBy("bucket")
            .agg(
                F.count("*").alias("members"),
                F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS mixed"),
            )
            .where(
                f"members > {max_bucket_size} AND bit_count(mixed) > {ring.max_distance}"
            )
            .selectExpr(
                "bucket",
                f"filter(sequence(0, {FINGERPRINT_BITS - 1}), bit -> bit_get(mixed, bit) = 1) AS varying",
            )
            .selectExpr("bucket", f"{masks_expr} AS hands")
        )
        oversized, metrics = stage_with_metrics(
            oversized, bytes=size_in_bytes(oversized)
        )
        if not metrics["bytes"]:
            return reduce(DataFrame.unionByName, finalized_parts, entries)
        oversized = broadcast_if_small(oversized, metrics["bytes"])
        finalized_parts.append(entries.join(oversized, "bucket", "left_anti"))
        exploded = entries.join(oversized, "bucket").withColumn(
            "hand", F.explode("hands")
        )
        sub_bucket_expr = "xxhash64(bucket, hand, fingerprint & hand) AS bucket"
        entries = stage(exploded.selectExpr("fingerprint", "start", sub_bucket_expr))


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], ring: SegmentRing
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        entries = pa.concat_batches([*pending, batch])
        buckets = entries["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        yield _build_spanning_forest(entries[:last_bucket_start], ring)
        pending = [entries[last_bucket_start:]]
    yield from (_build_spanning_forest(entries, ring) for entries in pending)


def _build_spanning_forest(
    entries: pa.RecordBatch, ring: SegmentRing
) -> pa.RecordBatch:
    """Build a spanning forest of matching pairs by comparing entries at increasing offsets in all buckets at once."""
    bucket = entries["bucket"].to_numpy()
    start = entries["start"].to_numpy()
    fingerprints, nodes = np.unique(
        entries["fingerprint"].to_numpy(), return_inverse=True
    )
    bits = fingerprints.view(np.uint64)[nodes]
    roots = np.arange(len(fingerprints))
    chains = list(ring.chains())
    bucket_end = np.searchsorted(bucket, bucket, side="right")
    active, offset = np.arange(len(entries)), 1
    while len(active := active[active + offset < bucket_end[active]]):
        candidates = active
        diff_bits = bits[active] ^ bits[active + offset]
        for masks, threshold in chains:
            within_threshold = (
                np.bitwise_count(diff_bits & masks[start[candidates]]) <= threshold
            )
            candidates = candidates[within_threshold]
            diff_bits = diff_bits[within_threshold]
        matches = candidates[np.bitwise_count(diff_bits) <= ring.max_distance]
        roots = merge_roots(roots, nodes[matches], nodes[matches + offset])
        offset = offset + 1
    has_parent = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {"src": fingerprints[has_parent], "dst": fingerprints[roots[has_parent]]}
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``group_key`` and ``component_id`` for each row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component (edges of at most ``max_distance``
    bits), and is null only if all its ids are null. ``group_key``, one of the group's fingerprints, identifies the
    group even if ids are duplicated or null. Null, empty and blank texts have fingerprint 0 and form a group.
    """
    fingerprinted = with_fingerprints(docs.select(doc_id(), "text"), shingle_words)
    doc_hashes = stage(
        fingerprinted.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint"
        )
    )
    doc_hashes = doc_hashes.withColumn(
        "salt", F.pmod(F.hash("doc_id"), F.lit(NUM_SALTS))
    )
    fingerprints = stage(
        doc_hashes.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.collect_set("salt").alias("salts")
        )
    )

    edges = find_fingerprint_edges(fingerprints, max_distance, max_bucket_size)
    components = connected_components(
        edges.selectExpr("string(src) AS src", "string(dst) AS dst")
    )
    connected = stage(
        fingerprints.select("fingerprint", "first_id").join(
            stage_lookup_table(
                components.selectExpr("bigint(node) AS fingerprint", "component")
            ),
            "fingerprint",
        )
    )
    min_ids = stage_lookup_table(
        connected.groupBy("component").agg(F.min("first_id").alias("least_id"))
    )
    component_lookup = stage_lookup_table(
        connected.join(min_ids, "component").select(
            "fingerprint", "component", "least_id"
        )
    )
    salted_groups = fingerprints.join(
        component_lookup, "fingerprint", "left"
    ).selectExpr(
        "fingerprint",
        "explode(salts) AS salt",
        "coalesce(bigint(component), fingerprint) AS group_key",
        "coalesce(least_id, first_id) AS component_id",
    )
    grouped = doc_hashes.join(shuffled(salted_groups), ["fingerprint", "salt"])
    return grouped.select(
        "doc_id", "text_hash", "fingerprint", "group_key", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group: the one with the smallest id, or one with a null id if all ids are null.

    Ties on id are broken by the smallest text hash, then arbitrarily if both id and text are equal. Only these
    final candidates are shuffled with their text for deduplication.
    """
    groups = stage(group_near_duplicates(docs, shingle_words, max_distance))
    key_col = get_unused_column_name(docs, "copy")
    has_min_id = F.expr("doc_id <=> component_id")
    join_key = F.struct("doc_id", "text_hash").alias(key_col)
    ties = (
        groups.where(has_min_id)
        .groupBy("group_key", "doc_id")
        .agg(F.min("text_hash").alias("text_hash"), F.count("*").alias("firsts"))
        .where("firsts > 1")
    )
    ties, metrics = stage_with_metrics(ties, bytes=size_in_bytes(ties))

    join_condition = F.expr(
        f"bigint(doc_id) <=> {key_col}.doc_id AND xxhash64(text) = {key_col}.text_hash"
    )
    duplicate_keys = groups.where(~has_min_id).select(join_key)
    if not metrics["bytes"]:
        return docs.join(
            stage_lookup_table(duplicate_keys), join_condition, "left_anti"
        )
    ties = broadcast_if_small(ties, metrics["bytes"])
    tied_keys = (
        groups.where(has_min_id).join(ties, "group_key", "left_semi").select(join_key)
    )
    resolved_ties = (
        docs.join(ties.select(join_key), join_condition)
        .dropDuplicates([key_col])
        .drop(key_col)
    )
    return docs.join(
        stage_lookup_table(duplicate_keys.union(tied_keys)), join_condition, "left_anti"
    ).union(resolved_ties)
