import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kerbline.graphs import EDGES_PER_BLOCK_SETTING
from kerbline.llm import jobs
from kerbline.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    group_near_duplicates,
    with_fingerprints,
)
from kerbline.staging import BROADCAST_LIMIT_SETTING
from tests.builders import make_df, read_stored_rows
from tests.llm.corpora import (
    ASCII_LOWER,
    documents,
    make_edge_case_rows,
    random_text,
    assert_same_rows,
    split_words,
)


def fingerprint(text):
    words = split_words((text or "").translate(ASCII_LOWER))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def cluster_by_hamming_distance(fingerprints, max_distance):
    return find_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if (a ^ b).bit_count() <= max_distance
        ),
    )


def brute_force_simhash(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = cluster_by_hamming_distance({bits for _, bits in fingerprints}, 3)
    for doc_id, bits in fingerprints:
        yield doc_id, bits, min(
            (
                other_id
                for other_id, other_bits in fingerprints
                if other_bits in components[bits] and other_id is not None
            ),
            default=None,
        )


def test_components_match_brute_force_with_broadcast_disabled(spark, setting):
    setting(BROADCAST_LIMIT_SETTING, 0)
    setting(EDGES_PER_BLOCK_SETTING, 40)
    rng = random.Random(1)
    words = random_text(rng, 600).split()
    variants = []
    for _ in range(60):
        words[rng.randrange(len(words))] = random_text(rng, 1)
        variants.append(" ".join(words))
    rows = make_edge_case_rows(
        [
            *rng.sample(variants, 60),
            variants[0].upper(),
            *(random_text(rng, 30) for _ in range(9)),
        ]
    )
    expected = list(brute_force_simhash(rows))
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 20
    actual = group_near_duplicates(documents(spark, rows)).collect()
    assert_same_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual],
        expected,
    )


def test_keeps_one_document_per_component(spark):
    rows = [
        (5, "a b c"),
        (2, "A  b\nc"),
        (None, "a b c"),
        (5, "other text"),
        (7, None),
        (6, " "),
        (None, "no id"),
    ]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)).collect(),
        [rows[n] for n in (1, 3, 5, 6)],
    )


@pytest.mark.parametrize("broadcast_limit", [2**26, 0])
def test_keeps_one_row_when_min_doc_id_is_duplicated_or_null(
    spark, setting, broadcast_limit
):
    setting(BROADCAST_LIMIT_SETTING, broadcast_limit)
    duplicate_rows = [(1, "a b c")] * 50 + [
        (1, "A B C"),
        (2, "a b c"),
        (1, "other text"),
        (3, None),
        (3, None),
    ]
    rows = [
        *duplicate_rows,
        (None, "no id"),
        (None, "NO ID"),
        (None, "nor has this"),
        (4, "alone"),
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, rows).withColumn("count", F.create_map(F.lit("own"), F.lit(1)))
    )
    assert deduped_df.columns == ["doc_id", "text", "count"]
    expected = [
        (1, "a b c"),
        (1, "other text"),
        (3, None),
        (None, "no id"),
        (None, "nor has this"),
        (4, "alone"),
    ]
    assert_same_rows(deduped_df.select("doc_id", F.lower("text")).collect(), expected)


@pytest.mark.parametrize(
    "distance, max_bucket", [(0, 4096), (1, 4096), (3, 4096), (3, 60), (6, 4096)]
)
def test_edges_preserve_connectivity_with_chains_and_oversized_buckets(
    spark, setting, distance, max_bucket
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    rng, fingerprints = random.Random(distance), set()

    def flip_random_bits(bits, count):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    for _ in range(300):
        fingerprints |= {
            bits := rng.getrandbits(64),
            flip_random_bits(bits, distance + rng.randrange(2)),
        }
    fingerprints |= {
        flip_random_bits(bits, rng.choice([2, 3, 3, 4, 4, 4])) for _ in range(300)
    }
    signed_fingerprints = (
        np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    )
    edges = find_fingerprint_edges(
        make_df(spark, zip(signed_fingerprints), "fingerprint long"),
        distance,
        max_bucket,
    ).collect()
    assert find_components(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in edges]
    ) == cluster_by_hamming_distance(fingerprints, distance)


def test_bit_counts_do_not_overflow_on_very_long_text(spark):
    hashes_df = with_fingerprints(documents(spark, ["GO " * 140_000])).select(
        "fingerprint", F.xxhash64(F.lit("go go go"))
    )
    assert len(set(hashes_df.first())) == 1


def test_sample_report_matches_brute_force(spark, small_data_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(small_data_dir, "documents")
    ]
    expected = [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in brute_force_simhash(rows)
    ]
    assert_same_rows(jobs.near_duplicates(spark, small_data_dir).collect(), expected)
