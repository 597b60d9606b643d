import random
from collections import Counter
from itertools import count, pairwise
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm import jobs
from kerbline.llm.quality_rules import (
    apply_quality_rules,
    build_lcp_array,
    build_suffix_array,
)
from tests.builders import read_stored_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    expand_spans,
    random_text,
    assert_same_rows,
    split_words,
)


def brute_force_quality_metrics(text):
    words = split_words(text)

    def find_repeat_positions(length):
        ngrams = [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        ngram_counts = Counter(ngrams)
        return sorted(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(length)
            }
        )

    n_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    longest_repeat = next(
        length - 1 for length in count(1) if not find_repeat_positions(length)
    )
    repeat_char_fraction = sum(len(words[i]) for i in find_repeat_positions(20)) / max(
        n_chars, 1
    )
    base_failed = len(words) < 50 or 2 * len(find_repeat_positions(3)) > len(words)
    counts = (
        len(words),
        n_chars,
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(find_repeat_positions(3)),
        longest_repeat,
        repeat_char_fraction,
        find_repeat_positions(20),
        base_failed,
        not base_failed and repeat_char_fraction <= 0.3,
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.sampled_from([-1, 3]))
def test_suffix_and_lcp_arrays_match_naive_sort(body, sentinel):
    symbols = [*body, sentinel]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols)).tolist() == suffix_array
    expected_lcp = [
        0,
        *(
            len(commonprefix([symbols[a:], symbols[b:]]))
            for a, b in pairwise(suffix_array)
        ),
    ]
    assert (
        build_lcp_array(np.array(symbols), np.array(suffix_array)).tolist()
        == expected_lcp
    )


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(1)
    passage = random_text(rng, 25)
    texts = [
        random_text(rng, rng.randrange(120), rng.choice([2, 4, 9, 999]))
        for _ in range(100)
    ]
    texts += [
        "a|b\na|b\n \n \na|b \n<#>",
        *(f"{passage} {random_text(rng, n)}\n{passage}" for n in (0, 70, 200)),
    ]
    rows = make_edge_case_rows(texts)
    actual = apply_quality_rules(documents(spark, rows)).drop("text").collect()
    assert {(row.base_failed, row.kept) for row in actual} == {
        (True, False),
        (False, False),
        (False, True),
    }
    assert_same_rows(
        [(*row[:8], expand_spans(row.repeat_spans), *row[9:]) for row in actual],
        [(doc_id, *brute_force_quality_metrics(text)) for doc_id, text in rows],
    )


def test_longest_repeat_limit_applies_regardless_of_text_length(spark):
    def make_text_with_repeat(length):
        passage = " ".join(f"p{n}" for n in range(length))
        return f"{passage} {' '.join(map(str, range(5000)))} {passage}"

    result_df = apply_quality_rules(
        documents(
            spark,
            [make_text_with_repeat(200), make_text_with_repeat(201), "la " * 300_000],
        )
    ).orderBy("doc_id")
    assert result_df.select("longest_repeat", "kept").collect() == [
        (200, True),
        (201, False),
        (299_999, False),
    ]


def test_high_quality_sample_documents_pass_repetition_limits(spark, data_dir):
    high_quality_ids = {
        row["doc_id"] for row in read_stored_rows(data_dir, "labels") if row["quality"]
    }
    actual = [
        row
        for row in jobs.repetition_verdicts(spark, data_dir).collect()
        if row.doc_id in high_quality_ids
    ]
    assert len(actual) == len(high_quality_ids) and all(
        row.kept != row.base_failed for row in actual
    )
