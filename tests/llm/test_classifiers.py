"""Tests for the toxicity and quality classifiers. The toxic and graded texts here are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline.llm import jobs
from kerbline.llm.learning import SampleLimits, collect_labelled_sample
from kerbline.llm.quality_classifier import fit_quality, grade_documents
from kerbline.llm.toxicity import fit_toxicity, score_toxicity, toxicity_terms
from tests.builders import make_df, read_stored_rows
from tests.llm.corpora import documents, make_edge_case_rows, random_text


def make_labels_df(spark, pairs, label_column):
    return make_df(spark, pairs, f"doc_id long, {label_column} long")


def test_latent_factors_learn_interactions_that_linear_model_cannot(spark):
    # Each insult is toxic only with its own target group, so the four combinations are not linearly separable.
    rng, texts, y_true = random.Random(1), [], []
    for _ in range(2000):
        insult = rng.choice(["rusty", "soggy", ""])
        group = rng.choice(["robots", "mermaids", ""])
        texts.append(f"{random_text(rng, 9)} {insult} {random_text(rng, 9)} {group}")
        y_true.append(
            int((insult, group) in {("rusty", "robots"), ("soggy", "mermaids")})
        )
    docs_df = documents(spark, texts)
    labels_df = make_labels_df(spark, list(enumerate(y_true[:1500])), "toxic")

    def compute_held_out_accuracy(**options):
        scores = score_toxicity(
            docs_df.where("doc_id >= 1500"), fit_toxicity(docs_df, labels_df, **options)
        ).collect()
        return np.mean([(row.toxicity > 0.5) == y_true[row.doc_id] for row in scores])

    assert (
        compute_held_out_accuracy() > 0.99
        and compute_held_out_accuracy(factors=0) < 0.9
    )


def test_learns_interaction_when_neither_term_is_predictive_alone(spark):
    rng = random.Random(3)
    cases = [("rusty robots", 1), ("rusty", 0), ("robots", 0), ("", 1)] * 200
    docs_df = documents(
        spark, [f"{random_text(rng, 9)} {phrase}" for phrase, _ in cases]
    )
    labels_df = make_labels_df(
        spark,
        [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(cases[:600])],
        "toxic",
    )
    scores = score_toxicity(
        docs_df.where("doc_id >= 600"), fit_toxicity(docs_df, labels_df)
    ).collect()
    assert (
        np.mean([(row.toxicity > 0.5) == cases[row.doc_id][1] for row in scores]) > 0.99
    )


def test_learns_from_term_frequency_when_term_is_in_every_document(spark):
    rng = random.Random(4)
    y_true = [int(doc_id % 8 == 0) for doc_id in range(400)]
    docs_df = documents(
        spark, [random_text(rng, 40) + " soggy" * (1 + 4 * toxic) for toxic in y_true]
    )
    model = fit_toxicity(
        docs_df, make_labels_df(spark, list(enumerate(y_true[:200])), "toxic")
    )
    scores = score_toxicity(docs_df.where("doc_id >= 200"), model).collect()
    assert all((row.toxicity > 0.5) == y_true[row.doc_id] for row in scores)


def test_detects_toxicity_in_held_out_sample_documents(spark, data_dir):
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_stored_rows(data_dir, "labels")
    }
    rows = [
        row
        for row in jobs.toxicity_scores(spark, data_dir).collect()
        if row.held_out and row.doc_id in labels_by_id
    ]
    y_true, y_pred = np.array(
        [(labels_by_id[row.doc_id], row.predicted) for row in rows]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) > 0.7


def test_held_out_labels_do_not_affect_scores(spark, small_data_dir, tmp_path):
    flipped_label = F.when(jobs.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df, docs_df = (
        jobs.read_corpus_table(spark, small_data_dir, name)
        for name in ("labels", "documents")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df.drop("lang", "source").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected, actual = (
        sorted(jobs.toxicity_scores(spark, str(folder)).collect())
        for folder in (small_data_dir, tmp_path)
    )
    assert expected == actual


def test_held_out_grades_track_uppercase_word_ratio(spark):
    rng = random.Random(2)
    grades = [rng.choice([1, 2, 3, 5]) for _ in range(1000)]
    uppercase_rates = {1: 0.9, 2: 0.5, 3: 0.2, 5: 0.0}
    texts = [
        " ".join(
            f"{word.upper()}!" if rng.random() < uppercase_rates[grade] else word
            for word in random_text(rng, 150).split()
        )
        for grade in grades
    ]
    docs_df = documents(spark, texts)
    model = fit_quality(
        docs_df, make_labels_df(spark, list(enumerate(grades[:800])), "grade")
    )
    assert (np.diff(model.thresholds) > 0).all()
    predictions = grade_documents(
        docs_df.where("doc_id >= 800"), model, min_grade=3
    ).collect()
    assert (
        np.mean([abs(row.expected_grade - grades[row.doc_id]) for row in predictions])
        < 0.25
    )
    assert (
        np.mean([row.selected == (grades[row.doc_id] >= 3) for row in predictions])
        > 0.98
    )


def test_rejects_low_quality_held_out_sample_documents(spark, data_dir):
    labels_by_id = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(data_dir, "labels")
    }
    rows = [
        row
        for row in jobs.quality_grades(spark, data_dir).collect()
        if row.held_out and row.doc_id in labels_by_id
    ]
    assert np.mean([row.kept == labels_by_id[row.doc_id] for row in rows]) > 0.97


@pytest.mark.parametrize(
    "bound, size",
    [(SampleLimits(rows=7), 7), (SampleLimits(terms=11), 5), (SampleLimits(), 30)],
)
def test_labelled_sample_respects_limits(spark, bound, size):
    docs_df = documents(spark, [f"word{n}" for n in range(30)])
    labels_df = make_labels_df(spark, [(n, 1) for n in range(99)], "y")
    rows, targets = collect_labelled_sample(
        docs_df.union(docs_df),
        labels_df.union(labels_df),
        F.col("y"),
        toxicity_terms,
        bound,
    )
    assert len(rows) == len(targets) == size


@pytest.mark.parametrize(
    "pairs",
    [[], [(5, 1)], [(-3, 0), (5, 1), (5, 0), (6, None), (None, 1), (7, 1), (8, 0)]],
)
def test_returns_valid_probabilities_for_edge_case_rows_and_few_labels(spark, pairs):
    rows = make_edge_case_rows(
        ["a b", "c", "a d", "long " * 500_000, "e", "f", "g", "h"]
    )
    docs_df = documents(spark, rows)
    labels_df = make_labels_df(spark, pairs, "y")
    scored_df = score_toxicity(docs_df, fit_toxicity(docs_df, labels_df, "y"))
    graded_df = grade_documents(
        scored_df, fit_quality(docs_df, labels_df, "y"), min_grade=1
    )
    probabilities = np.array(graded_df.select("toxicity", "tail_probability").collect())
    assert (
        len(probabilities) == len(rows)
        and ((probabilities >= 0) & (probabilities <= 1)).all()
    )
    assert pairs or (probabilities == [0.5, 1.0]).all()
