"""Shared array utilities and helpers for processing text in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.staging import distribute_package

ASCII_WHITESPACE = b" \t\n\x0b\x0c\r"
# Approximate amount of text a task processes at a time. A longer text is still processed whole.
SLICE_BYTES = 2 * 1024 * 1024


def sanitize_text(col_name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def get_unused_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"{prefix}_{suffix}") not in existing_names
    )


def with_text_metrics(
    docs: DataFrame, metrics_fn: Callable[..., dict], schema: str, *extra_cols: Column
) -> DataFrame:
    """Add the columns of ``schema``, which ``metrics_fn(texts, *extra_cols)`` returns by name for each row slice.

    Only the text and ``extra_cols`` are sent to Python, and only the metrics are returned. No shuffle is needed.
    """
    distribute_package(docs.sparkSession)
    fields = StructType.fromDDL(schema)

    def compute_batch_metrics(*columns):
        results = (
            metrics_fn(*(column[chunk] for column in columns))
            for chunk in iter_text_slices(columns[0])
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(
                    [values[name] for name in fields.names], fields.names
                )
                for values in results
            ]
        )

    metrics = F.arrow_udf(compute_batch_metrics, fields)(sanitize_text(), *extra_cols)
    # The inline generator prevents Catalyst from duplicating the UDF call in filters on its result.
    return docs.drop(*fields.names).select("*", F.inline(F.array(metrics)))


def map_arrow_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Distribute this package to the executors, then apply ``func`` with ``mapInArrow``."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split ``sizes`` into consecutive slices that each sum to under ``target_size``, excluding their last element."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // target_size)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch of texts into slices of roughly ``SLICE_BYTES``."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds a bounded amount of ``text``."""
    return (
        batch[chunk] for batch in batches for chunk in iter_text_slices(batch["text"])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each position belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each run. Empty runs sum to 0."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def merge_overlapping_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans into sorted, disjoint spans. Adjacent spans are not merged."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] >= max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def group_spans_by_text(
    starts: np.ndarray, ends: np.ndarray, text_offsets: np.ndarray
) -> pa.ListArray:
    """Group a slice's sorted word spans into one list per text, with ``start`` and ``end`` relative to that text."""
    list_offsets = np.searchsorted(starts, text_offsets)
    text_starts = text_offsets[offsets_to_run_ids(list_offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), spans)


def strings_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and zero-based offsets of a string array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from UTF-8 bytes and offsets."""
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


@dataclass(frozen=True)
class WordBatch:
    """The flattened words of a slice of texts. The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their indices and the vocabulary."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def split_words(texts: pa.Array, separators: bytes = ASCII_WHITESPACE) -> WordBatch:
    """Split texts into non-empty words on the ASCII ``separators``."""
    data, offsets = strings_to_buffers(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(raw) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    values = strings_from_buffers(
        raw.translate(None, separators), lengths_to_offsets(inclusive_ends + 1 - starts)
    )
    return WordBatch(values, np.searchsorted(starts, offsets))
