"""Predefined jobs of the form ``job(spark, data_dir)``. Each applies one operator to a corpus and returns a report.

``data_dir`` holds ``documents`` and, for the jobs that need them, ``labels`` and ``benchmark``. Reports contain
digests instead of texts and IDs, so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.batches import sanitize_text
from kerbline.llm.decontamination import find_contamination
from kerbline.llm.line_dedup import deduplicate_lines
from kerbline.llm.packing import SequenceLimits, pack_examples
from kerbline.llm.pii import CONTEXT_FREE_RECOGNIZERS, find_personal_data
from kerbline.llm.quality_classifier import fit_quality, grade_documents
from kerbline.llm.quality_rules import apply_quality_rules
from kerbline.llm.simhash import group_near_duplicates
from kerbline.llm.token_files import read_token_files, write_token_files
from kerbline.llm.tokenizing import resolve_tokenizer_path
from kerbline.llm.toxicity import fit_toxicity, score_toxicity
from kerbline.sources.tables import get_table_size_bytes, get_table_path
from kerbline.staging import resolve_output_dir

TEXT_BYTES_PER_CORE = 4 * 1024 * 1024
TOXICITY_THRESHOLD = 0.3
JUNK, WELL_FORMED, WELL_FORMED_AND_CIVIL = 0, 1, 2
SEQUENCE_LIMITS = SequenceLimits(tokens=1024, segments=64, loss_tokens=1024)
MAX_PADDING = 8


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def read_texts(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table of texts, repartitioning it if its files are too small to use all cores."""
    df = read_corpus_table(spark, data_dir, table_name)
    num_cores = spark.sparkContext.defaultParallelism
    if (
        get_table_size_bytes(spark, data_dir, table_name)
        < num_cores * TEXT_BYTES_PER_CORE
    ):
        return df.repartition(num_cores, df.columns[0])
    return df


def is_held_out() -> Column:
    """Flag the 25% holdout set, whose labels are excluded from training and reserved for evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").where(~is_held_out())


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's spans of personal data, with counts and a digest of the four kinds that need no context."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind.isin(*kinds))

    context_free_kinds = [recognizer.kind for recognizer in CONTEXT_FREE_RECOGNIZERS]
    return find_personal_data(read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in context_free_kinds
        ),
        F.sha2(format_spans(filter_spans(*context_free_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability, using a model fitted on the labels outside the holdout set."""
    model = fit_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir),
    )
    return score_toxicity(read_texts(spark, data_dir), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of lines dropped as duplicates of earlier documents, and a digest of the rest."""
    deduplicated = deduplicate_lines(read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(sanitize_text(), 256).alias("kept_sha256"),
    )


SHARED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM numbered),
judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def fit_and_grade_documents(docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a quality model on the labels in ``data_dir``, grade ``docs``, and select those unlikely to be junk.

    The ``quality`` and ``toxic`` labels map to three grades: junk, well formed but toxic, and well formed and civil.
    """
    spark = docs.sparkSession
    well_formed_grade = F.when(F.col("toxic") > 0, WELL_FORMED).otherwise(
        WELL_FORMED_AND_CIVIL
    )
    grade = F.when(F.col("quality") > 0, well_formed_grade).when(
        F.col("quality") <= 0, JUNK
    )
    grade_labels = _read_training_labels(spark, data_dir).select(
        "doc_id", grade.alias("grade")
    )
    model = fit_quality(read_corpus_table(spark, data_dir, "documents"), grade_labels)
    return grade_documents(docs, model, min_grade=WELL_FORMED)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's expected grade from 0 to 2 and the probability that it is not junk."""
    return fit_and_grade_documents(read_texts(spark, data_dir), data_dir).select(
        "doc_id",
        F.col("selected").alias("kept"),
        "expected_grade",
        "tail_probability",
        is_held_out().alias("held_out"),
    )


def pack_for_pretraining(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return the segments, each with the ``ids_crc32`` of its ``ids``."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    segments = pack_examples(
        docs, tokenizer_path, end_id=0, limits=SEQUENCE_LIMITS, max_gap=MAX_PADDING
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document segment in the packed training sequences."""
    return pack_for_pretraining(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the first document in its near-duplicate cluster."""
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return group_near_duplicates(read_texts(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id"
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matching item IDs."""
    results = find_contamination(
        read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return results.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark),
split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
sized AS (
    SELECT *, least(len(words), 13) AS size FROM split WHERE doc_id IS NULL AND len(words) > 0
    UNION ALL
    SELECT *, unnest((SELECT list(DISTINCT least(len(words), 13)) FROM split WHERE doc_id IS NULL AND len(words) > 0))
    FROM split WHERE doc_id IS NOT NULL),
placed AS (SELECT doc_id, item_id, size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM sized),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id, item_id, size ORDER BY place
        ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS following_words
    FROM placed),
windows AS (
    SELECT doc_id, item_id, size, place, array_to_string(following_words[:size], ' ') AS phrase
    FROM ahead WHERE len(following_words) >= size),
hit AS (
    SELECT d.doc_id, b.item_id, unnest(range(d.place, d.place + d.size)) AS place
    FROM windows d JOIN windows b USING (phrase) WHERE d.doc_id IS NOT NULL AND b.doc_id IS NULL),
summed AS (
    SELECT doc_id, count(DISTINCT place) AS hits, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS names
    FROM hit GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(names, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN summed USING (doc_id) WHERE doc_id IS NOT NULL
"""


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's length and repetition metrics, and whether it passes the quality rules."""
    return apply_quality_rules(
        read_texts(spark, data_dir).select("doc_id", "text")
    ).drop("text", "repeat_spans")


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token IDs, then read the files back and report on each document."""
    token_files_dir = resolve_output_dir(spark, "token-files", output_dir)
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        token_files_dir,
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        end_id=1,
    )
    return read_token_files(spark, token_files_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
