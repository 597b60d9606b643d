"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` contains the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns, regardless
of name. Null text is treated as empty, and empty input yields empty output. Rows with the same id and text are kept
or dropped together, except that near-deduplication keeps at most one of them.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.decontamination import find_contamination
from kerbline.llm.jobs import (
    fit_and_grade_documents,
    pack_for_pretraining,
    read_corpus_table,
    read_texts,
)
from kerbline.llm.line_dedup import deduplicate_lines
from kerbline.llm.simhash import drop_near_duplicates
from kerbline.sources.files import exists, move
from kerbline.staging import resolve_output_dir

log = logging.getLogger("kerbline.corpus_pipeline")


def _apply_with_column_isolation(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform with pass-through columns temporarily aliased, so computed columns cannot overwrite them."""
    input_cols = ("doc_id", "text", "n_chars")
    aliases = [
        name if name.lower() in input_cols else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def keep_well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labels, keep all documents."""
    return _apply_with_column_isolation(
        docs, lambda df: fit_and_grade_documents(df, sf_dir).where("selected")
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document and update ``n_chars``. No documents are dropped."""

    def drop_duplicate_lines(df: DataFrame) -> DataFrame:
        deduped_df = deduplicate_lines(df)
        if "n_chars" not in df.columns:
            return deduped_df
        return deduped_df.withColumn(
            "n_chars", F.expr("IF(n_dropped > 0, length(text), n_chars)")
        )

    return _apply_with_column_isolation(docs, drop_duplicate_lines)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Documents with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _apply_with_column_isolation(
        docs, lambda df: find_contamination(df, benchmark).where("NOT contaminated")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token ids into chunks and pack them into 1024-token sequences."""
    return pack_for_pretraining(docs)


STAGES = [
    ("quality_classifier", keep_well_formed),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, each writing the Parquet table that the next one reads.

    Tables are written to ``output_dir`` (a new directory by default). Each is renamed from a staging path only once
    complete, so rerunning with the same directory resumes after the last completed stage.
    """
    base_dir = resolve_output_dir(spark, "corpus", output_dir)
    docs = read_texts(spark, sf_dir)
    for name, stage in STAGES:
        table_path = f"{base_dir}/{name}"
        if not exists(spark, table_path):
            log.info("Writing %s", table_path)
            staging_path = f"{base_dir}/_draft-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            move(spark, staging_path, table_path)
        docs = spark.read.parquet(table_path)
    return docs
