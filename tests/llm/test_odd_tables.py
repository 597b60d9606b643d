"""Every operator handles empty input, all-null input, and extra columns whose names collide with its own."""

import uuid

import pytest
from pyspark.sql import functions as F

from kerbline.llm import (
    decontamination,
    line_dedup,
    packing,
    pii,
    quality_rules,
    simhash,
    token_files,
    toxicity,
)
from kerbline.llm import quality_classifier as quality
from kerbline.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import documents, assert_same_rows

INTERNAL_COLUMN_NAMES = "whole matches gaps found items span lines run bitmap_0 copy_0 earlier_0 salt label text_hash".split()


def make_labels_df(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).alias("y"))


def through_token_files(docs, folder):
    token_files.write_token_files(
        docs, folder, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    return token_files.read_token_files(docs.sparkSession, folder)


OPERATORS = {
    "personal data": lambda docs, _: pii.redact(pii.find_personal_data(docs)),
    "toxicity": lambda docs, _: toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, make_labels_df(docs), "y")
    ),
    "shared lines": lambda docs, _: line_dedup.deduplicate_lines(docs),
    "grades": lambda docs, _: quality.grade_documents(
        docs, quality.fit_quality(docs, make_labels_df(docs), "y"), 1
    ),
    "packing": lambda docs, _: packing.pack_examples(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1
    ),
    "near copies": lambda docs, _: simhash.group_near_duplicates(docs),
    "contamination": lambda docs, _: decontamination.find_contamination(
        docs, docs.selectExpr("1 item_id", "text")
    ),
    "rules": lambda docs, _: quality_rules.apply_quality_rules(docs),
    "token files": through_token_files,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_output_schema_is_stable_for_edge_case_inputs(spark, tmp_path, name):
    def run_operator(docs):
        return OPERATORS[name](docs, f"{tmp_path}/{uuid.uuid4().hex}")

    docs = documents(
        spark, ["write to a@example.com", "write to a@example.com\nand more"]
    )
    baseline_df = run_operator(docs)
    empty_df = run_operator(documents(spark, []))
    nulls_df = run_operator(documents(spark, [(None, None)] * 2))
    assert baseline_df.dtypes == empty_df.dtypes == nulls_df.dtypes
    assert (len(empty_df.collect()), len(nulls_df.collect())) == (0, 2)

    added_columns = [
        column for column in baseline_df.columns if column not in docs.columns
    ]
    extra_columns = (
        F.lit("extra").alias(column)
        for column in [
            *INTERNAL_COLUMN_NAMES,
            *added_columns,
            *map(str.upper, added_columns),
            "a.b",
        ]
    )
    assert_same_rows(
        run_operator(docs.select("*", *extra_columns))
        .select(*baseline_df.columns)
        .collect(),
        baseline_df.collect(),
    )
