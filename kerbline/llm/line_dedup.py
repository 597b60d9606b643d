"""Deduplicate lines across documents, such as menus and licences, keeping them only in the first document.

Lines are shuffled as 128-bit hashes, never as text. Rows are range-partitioned and sorted by hash, document and
position, so the first row of a hash identifies the document that keeps it and a task can stream the rest.
Including the document in the range key avoids skew: a line found in every document is spread over many tasks.
The result is a run-length encoded bitmap of the lines that each document keeps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from kerbline.functions.sql_text import let
from kerbline.llm.batches import (
    doc_id,
    map_arrow_batches,
    run_start_mask,
    split_batches,
    get_unused_column_name,
    sanitize_text,
)
from kerbline.staging import stage_lookup_table, stage

MIN_CHARS = 10
LINE_HASH_SCHEMA = (
    "doc_id long, text_hash long, n_lines int, line int, key_high long, key_low long"
)
LINE_KEY_COLUMNS = ["key_high", "key_low"]


def deduplicate_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Remove cross-document duplicate lines from ``text``, and add ``n_lines`` (original count) and ``n_dropped``.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing A to Z, and
    only if at least ``min_chars`` code points remain. The smallest ``doc_id`` containing a line keeps all its
    occurrences, so rows with the same id, including null, are never deduplicated against each other. A null or
    empty text counts as one empty line and is unchanged. A text with every line removed becomes empty.
    """
    return apply_keep_bitmaps(docs, build_keep_bitmaps(docs, min_chars))


def build_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return ``n_dropped`` and ``keep_runs`` for each ``doc_id`` and ``text_hash`` that has lines to remove.

    ``keep_runs`` is the encoded bitmap: the zero-based ``first`` line and the ``length`` of each run of kept lines.
    """
    texts = docs.select(
        doc_id(), F.xxhash64("text").alias("text_hash"), sanitize_text().alias("text")
    )
    # Stage the hashes so that sampling the range bounds does not rescan the texts.
    line_hashes = stage(
        map_arrow_batches(
            texts, partial(_hash_lines, min_chars=min_chars), LINE_HASH_SCHEMA
        )
    )
    sort_keys = [*LINE_KEY_COLUMNS, F.asc_nulls_last("doc_id"), "text_hash", "line"]
    sorted_hashes = line_hashes.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    marked = stage(
        map_arrow_batches(
            sorted_hashes,
            _mark_later_documents,
            f"{LINE_HASH_SCHEMA}, is_later boolean",
        )
    )

    # At most two hashes per partition are still unresolved: the first and the last.
    first_docs = (
        marked.where("NOT is_later")
        .groupBy(LINE_KEY_COLUMNS)
        .agg(F.min("doc_id").alias("keeper"))
    )
    duplicates = marked.join(F.broadcast(first_docs), LINE_KEY_COLUMNS, "left").where(
        "is_later OR NOT doc_id <=> keeper"
    )
    keep_runs_sql = """zip_with(array_prepend(drops, -1), array_append(drops, n_lines),
        (before, after) -> named_struct('first', before + 1, 'length', after - before - 1))"""
    return (
        duplicates.groupBy("doc_id", "text_hash", "n_lines")
        .agg(F.sort_array(F.collect_set("line")).alias("drops"))
        .selectExpr(
            "doc_id",
            "text_hash",
            "bigint(size(drops)) AS n_dropped",
            f"filter({keep_runs_sql}, run -> run.length > 0) AS keep_runs",
        )
    )


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        line_metadata, hashes = [], []
        for row_index, text in enumerate(
            batch["text"].cast(pa.large_binary()).to_pylist()
        ):
            # On bytes, lower() and strip() only affect ASCII characters.
            lines = text.lower().split(b"\n")
            for position, key in enumerate(map(bytes.strip, lines)):
                if len(key) >= 4 * min_chars or len(key.decode()) >= min_chars:
                    line_metadata += row_index, len(lines), position
                    hashes.append(xxh3_128_digest(key))
        row_indices, n_lines, positions = (
            np.array(line_metadata, np.int32).reshape(-1, 3).T
        )
        high, low = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2).T
        doc_keys = {
            name: batch[name].take(row_indices) for name in ("doc_id", "text_hash")
        }
        yield pa.record_batch(
            {
                **doc_keys,
                "n_lines": n_lines,
                "line": positions,
                "key_high": high,
                "key_low": low,
            }
        )


def _mark_later_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of a sorted partition whose document is not the first for their hash, flagged ``is_later``.

    The first and last hashes may cross partition boundaries, so the remaining rows of the first hash and the
    first row of the last hash are also emitted, to be resolved across partitions.
    """
    carryover_row, in_first_hash = None, True
    for batch in filter(len, batches):
        n_carried = 0 if carryover_row is None else 1
        rows = pa.concat_batches([carryover_row, batch]) if n_carried else batch
        is_run_start = run_start_mask(rows["key_high"].to_numpy()) | run_start_mask(
            rows["key_low"].to_numpy()
        )
        run_starts = np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]
        doc_codes = (
            rows["doc_id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
        )
        is_later = doc_codes != doc_codes[run_starts]
        should_emit = is_later | (in_first_hash & (run_starts == 0))
        yield rows.append_column("is_later", pa.array(is_later))[n_carried:].filter(
            should_emit[n_carried:]
        )
        carryover_row = rows.take(run_starts[-1:])
        in_first_hash = in_first_hash and run_starts[-1] == 0
    if not in_first_hash:
        yield carryover_row.append_column("is_later", pa.array([False]))


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each ``text`` to the lines in its bitmap. Documents without a bitmap keep all their lines."""
    bitmap_col = get_unused_column_name(docs, "bitmap")
    lookup = stage_lookup_table(bitmaps.select(F.struct("*").alias(bitmap_col)))
    join_condition = F.expr(
        f"bigint(doc_id) <=> {bitmap_col}.doc_id AND xxhash64(text) = {bitmap_col}.text_hash"
    )
    kept_lines_sql = f"flatten(transform({bitmap_col}.keep_runs, run -> slice(lines, run.first + 1, run.length)))"
    deduplicated_text_sql = let(
        "lines", r"split(text, '\n')", rf"array_join({kept_lines_sql}, '\n')"
    )
    columns = {
        "n_lines": r"1L + coalesce(octet_length(text) - octet_length(replace(text, '\n', '')), 0)",
        "n_dropped": f"coalesce({bitmap_col}.n_dropped, 0L)",
        "text": f"IF({bitmap_col} IS NULL, text, {deduplicated_text_sql})",
    }
    joined = docs.drop("n_lines", "n_dropped").join(lookup, join_condition, "left")
    return joined.withColumns(
        {name: F.expr(sql) for name, sql in columns.items()}
    ).drop(bitmap_col)
