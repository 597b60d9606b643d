import math
import random

import pytest

from kerbline.llm import jobs
from kerbline.llm.line_dedup import deduplicate_lines, build_keep_bitmaps
from kerbline.staging import BROADCAST_LIMIT_SETTING
from tests.builders import assert_same
from tests.llm.corpora import (
    ASCII_LOWER,
    documents,
    make_edge_case_rows,
    assert_same_rows,
)


def brute_force_line_dedup(rows):
    def dedup_key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)

    ranked_docs = [
        (math.inf if doc_id is None else doc_id, (text or "").split("\n"))
        for doc_id, text in rows
    ]
    min_rank_by_key = {
        dedup_key(line): rank
        for rank, lines in sorted(ranked_docs, reverse=True)
        for line in lines
    }
    for (doc_id, text), (rank, lines) in zip(rows, ranked_docs):
        retained_lines = [
            line
            for line in lines
            if len(dedup_key(line)) < 10 or min_rank_by_key[dedup_key(line)] == rank
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(
    "partitions, batch_rows, broadcast_limit", [(1, 10_000, 2**26), (23, 7, 0)]
)
def test_matches_brute_force_when_duplicates_span_partitions(
    spark, setting, partitions, batch_rows, broadcast_limit
):
    setting("spark.sql.shuffle.partitions", partitions)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    setting(BROADCAST_LIMIT_SETTING, broadcast_limit)
    rng = random.Random(1)
    lines = [
        *["All rights reserved"] * 40,
        "\tALL rights reserved \r",
        "",
        "é" * 9,
        "é" * 10,
        "É" * 10,
        " ten chars",
    ]
    lines += [f"line number {n}" for n in range(60)]
    texts = [
        "\n".join(rng.choices(lines, k=n_lines))
        for n_lines in [300, *(rng.randrange(1, 20) for _ in range(60))]
    ]
    rows = make_edge_case_rows(texts)
    assert_same_rows(
        deduplicate_lines(documents(spark, rows)).collect(),
        brute_force_line_dedup(rows),
    )


def test_keep_bitmaps_are_run_length_encoded(spark):
    long_text = "\n".join(
        [
            "a shared header",
            *(f"own line {n}" for n in range(100_000)),
            "a shared header",
            "end",
        ]
    )
    bitmaps = build_keep_bitmaps(
        documents(spark, ["a shared header", long_text, "A shared header"])
    )
    actual = [
        (row.doc_id, row.n_dropped, list(map(tuple, row.keep_runs)))
        for row in bitmaps.collect()
    ]
    assert_same_rows(actual, [(1, 2, [(1, 100_000), (100_002, 1)]), (2, 1, [])])


def test_sample_report_matches_reference_sql(spark, sql, small_data_dir):
    assert_same(
        jobs.shared_lines(spark, small_data_dir),
        sql(jobs.SHARED_LINES_SQL, small_data_dir),
    )
