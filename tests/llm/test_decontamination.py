import random
import re

import pytest

from kerbline.llm import jobs
from kerbline.llm.decontamination import find_contamination
from tests.builders import assert_same, make_df
from tests.llm.corpora import (
    ASCII_LOWER,
    documents,
    make_edge_case_rows,
    expand_spans,
    random_text,
    assert_same_rows,
)


def benchmark(spark, items):
    return make_df(spark, items, "item_id long, text string")


def brute_force_contamination(rows, items):
    def tokenize(text):
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
            )
        )

    item_ids_by_ngram = {}
    for item_id, text in items:
        for i in range(max(len(tokenize(text)) - 12, 1)):
            item_ids_by_ngram.setdefault(tokenize(text)[i : i + 13], set()).add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + 13, len(words)) + 1):
                if words[start:end] in item_ids_by_ngram:
                    hit_positions.update(range(start, end))
                    item_ids |= item_ids_by_ngram[words[start:end]]
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), len(hit_positions), sorted(hit_positions), sorted(
            map(str, item_ids - {None})
        ), is_contaminated


def collect_contamination(docs, benchmark_df, **options):
    return [
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            expand_spans(row.hit_spans),
            row.item_ids,
            row.contaminated,
        )
        for row in find_contamination(docs, benchmark_df, **options).collect()
    ]


@pytest.mark.parametrize("block_bytes", [2**20, 500])
def test_matches_brute_force_with_single_or_multiple_blocks(spark, block_bytes):
    rng = random.Random(1)
    items = [
        (n, random_text(rng, length, vocabulary=4))
        for n, length in enumerate([5, 8, 12, 13, 14, *[40] * 12], start=3)
    ]
    items += [
        (100, items[7][1]),
        items[6],
        (None, "Two words"),
        (1, "ÉTÉ"),
        (2, None),
        (0, "?!"),
    ]
    texts = []
    for _ in range(80):
        excerpt = rng.choice(items[:17])[1].split()[
            rng.randrange(3) : rng.randrange(8, 45)
        ]
        prefix, suffix = (
            random_text(rng, rng.randrange(300), vocabulary=4) for _ in range(2)
        )
        texts.append(
            f"{prefix} {rng.choice([' ', ', ', '_']).join(excerpt).upper()} {suffix}"
        )
    # Split one benchmark item across adjacent documents; matches must not cross document boundaries.
    rows = make_edge_case_rows([items[3][1][:11], items[3][1][11:], *texts])
    actual = collect_contamination(
        documents(spark, rows), benchmark(spark, items), block_bytes=block_bytes
    )
    assert_same_rows(actual, brute_force_contamination(rows, items))


def test_flags_five_percent_overlap_and_finds_match_at_end_of_long_text(spark):
    item = random_text(random.Random(2), 13)
    docs = documents(
        spark,
        ["x " * n_filler_words + item for n_filler_words in (247, 248, 1_500_000)],
    )
    actual = sorted(collect_contamination(docs, benchmark(spark, [(1, item)])))
    assert [(hits[0], is_contaminated) for *_, hits, _, is_contaminated in actual] == [
        (247, True),
        (248, False),
        (1_500_000, False),
    ]


def test_empty_benchmark_produces_no_matches(spark):
    assert collect_contamination(documents(spark, ["a b"]), benchmark(spark, [])) == [
        (0, 2, 0, [], [], False)
    ]


def test_sample_report_matches_reference_sql(spark, sql, small_data_dir):
    expected = sql(jobs.CONTAMINATION_SQL, small_data_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same(jobs.contamination(spark, small_data_dir), expected)
