from unittest import mock

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.builders import read_stored_rows
from tests.llm import test_decontamination, test_line_dedup, test_simhash
from tests.llm.corpora import documents, make_edge_case_rows, assert_same_rows


def test_pipeline_chains_stages_and_resumes_after_failure(
    spark, small_data_dir, tmp_path
):
    *upstream_stages, final_stage = corpus_pipeline.STAGES
    failing_step = mock.Mock(side_effect=OSError("stopped for the test"))
    with mock.patch.object(
        corpus_pipeline, "STAGES", [*upstream_stages, (final_stage[0], failing_step)]
    ), pytest.raises(OSError):
        corpus_pipeline.run(spark, small_data_dir, str(tmp_path))
    with mock.patch.object(
        corpus_pipeline,
        "STAGES",
        [*((name, failing_step) for name, _ in upstream_stages), final_stage],
    ):
        pieces = corpus_pipeline.run(spark, small_data_dir, str(tmp_path)).collect()

    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/{name}").collect()
        for name, _ in upstream_stages
    ]
    assert all(
        row.n_chars == len(row.text) and len(row) == 5
        for output in stage_outputs
        for row in output
    )
    quality_filtered, line_deduped, near_deduped, decontaminated = (
        [(row.doc_id, row.text) for row in output] for output in stage_outputs
    )
    labels = read_stored_rows(small_data_dir, "labels")
    assert sum(
        (row["doc_id"] in dict(quality_filtered)) == row["quality"] for row in labels
    ) > 0.95 * len(labels)
    assert_same_rows(
        line_deduped,
        [row[:2] for row in test_line_dedup.brute_force_line_dedup(quality_filtered)],
    )
    assert set(dict(near_deduped)) == {
        component_id
        for *_, component_id in test_simhash.brute_force_simhash(line_deduped)
    }
    items = [
        (row["item_id"], row["text"])
        for row in read_stored_rows(small_data_dir, "benchmark")
    ]
    assert set(dict(decontaminated)) == {
        row[0]
        for row in test_decontamination.brute_force_contamination(near_deduped, items)
        if not row[-1]
    }
    assert {piece.doc_id for piece in pieces} == set(dict(decontaminated))
    assert len(decontaminated) < len(near_deduped) < len(quality_filtered)


@pytest.mark.parametrize("name, step", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_column_collisions_and_empty_input(
    spark, small_data_dir, name, step
):
    extra_columns = [
        "selected",
        "n_lines",
        "n_dropped",
        "fingerprint",
        "contaminated",
        "column_3",
        "start",
    ]
    texts = [row["text"] for row in read_stored_rows(small_data_dir, "documents")[:12]]
    docs = documents(spark, make_edge_case_rows([texts[0] * 200, *texts])).withColumns(
        dict.fromkeys(extra_columns, F.lit("own"))
    )
    docs = docs.withColumn("n_chars", F.lit(None).cast("long"))
    result_df = step(spark, docs, small_data_dir)
    empty_df = step(spark, docs.where("doc_id > 999"), small_data_dir)
    rows = result_df.collect()
    assert rows and empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes
    if name != "packing":
        assert result_df.dtypes == docs.dtypes and {
            row[column] for row in rows for column in extra_columns
        } == {"own"}
