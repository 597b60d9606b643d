"""Pack examples into training sequences under three limits at once: tokens, segments and loss tokens.

This is vector bin packing with the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011). Among the
pieces that fit, each step adds the one whose demand has the largest dot product with the remaining capacity, both
normalized by the limits. A sequence with little loss-token capacity left favours long prompts with short answers.

A single shuffle hash-partitions the examples into small pools. This mixes the sources, balances the tasks and makes
the result independent of the input partitioning. Each pool is tokenized and packed within one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, count, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.batches import doc_id, map_arrow_batches, split_batches, sanitize_text
from kerbline.llm.tokenizing import TOKEN_ID_DTYPE, encode_documents

POOL_EXAMPLES = 1024
POOLS_PER_TASK = 64
# A pool of very long examples is packed in several batches of at most this many pieces.
PIECES_PER_BATCH = 8192
INTEGER_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "loss_tokens",
    "doc_tokens",
    "sequence_id",
    "offset",
)


class SequenceLimits(NamedTuple):
    """The capacity of one packed sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


@dataclass(frozen=True, slots=True)
class Piece:
    """The slice ``ids[start:end]`` of an example. Tokens from index ``prompt_tokens`` on contribute to the loss."""

    pool: int
    doc_id: int | None
    ids: np.ndarray
    prompt_tokens: int
    start: int
    end: int

    @property
    def demand(self) -> tuple[int, int, int]:
        """The capacity this piece requires, as (tokens, segments, loss tokens)."""
        return (
            self.end - self.start,
            1,
            max(self.end - max(self.start, self.prompt_tokens), 0),
        )

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple[Piece, Piece]:
        """Split the piece into the longest prefix within the given limits and the remainder."""
        split_at = min(
            self.start + max_tokens,
            max(self.start, self.prompt_tokens) + max_loss_tokens,
            self.end,
        )
        shared_fields = self.pool, self.doc_id, self.ids, self.prompt_tokens
        return Piece(*shared_fields, self.start, split_at), Piece(
            *shared_fields, split_at, self.end
        )


def pack_examples(
    examples: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    max_gap: int | None = None,
    pool_examples: int = POOL_EXAMPLES,
) -> DataFrame:
    """Tokenize and pack examples, returning one row per piece. Each token belongs to exactly one piece.

    An example consists of the token ids of the optional ``prompt`` column, then those of ``text``, then ``end_id``.
    Only prompt tokens are excluded from the loss. An example is split if it exceeds ``limits`` on its own. If
    ``max_gap`` is set, it may also be split to fill a sequence that would have more unused tokens than that.

    Each row has the example's ``doc_id`` and ``doc_tokens``, and the piece's ``start`` within the example,
    ``length``, ``sequence_id``, ``offset`` and ``ids``, of which the last ``loss_tokens`` contribute to the loss.
    Sequence ids are not consecutive.

    A null or empty text encodes to ``end_id`` alone. Duplicate rows and rows with a null id are packed like any
    other. Ties between pieces go to the smallest ``doc_id``. Other columns are ignored.
    """
    if min(limits) < 1:
        raise ValueError("Every limit must be at least 1")
    n_pools = max(math.ceil(examples.count() / pool_examples), 1)
    shuffle_partitions = int(
        examples.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_tasks = max(min(n_pools, shuffle_partitions), n_pools // POOLS_PER_TASK)
    prompt_col = sanitize_text(prompt) if prompt else F.lit("")
    pooled = (
        examples.select(
            doc_id(), prompt_col.alias("prompt"), sanitize_text().alias("text")
        )
        .withColumn("draw", F.xxhash64("doc_id", "prompt", "text"))
        .withColumn("pool", F.pmod("draw", F.lit(n_pools)))
        .repartitionById(n_tasks, (F.col("pool") % n_tasks).cast("int"))
        .sortWithinPartitions("pool", F.asc_nulls_last("doc_id"), "draw")
    )

    def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool, pieces in groupby(
            _split_examples(batches, tokenizer_file, end_id, limits), attrgetter("pool")
        ):
            sequence_ids = count(pool << 32)
            for piece_batch in batched(pieces, PIECES_PER_BATCH):
                yield _rows(
                    zip(fill_sequences(piece_batch, limits, max_gap), sequence_ids)
                )

    return map_arrow_batches(
        pooled,
        pack_pools,
        f"{', '.join(f'{name} long' for name in INTEGER_COLUMNS)}, ids binary",
    )


def _split_examples(
    batches: Iterator[pa.RecordBatch],
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits,
) -> Iterator[Piece]:
    """Tokenize the examples and split them into pieces that each fit in an empty sequence."""
    for batch in split_batches(batches):
        encoded = (
            encode_documents(tokenizer_file, batch[name], end_id)
            for name in ("prompt", "text")
        )
        for pool, document_id, prompt_ids, answer_ids in zip(
            batch["pool"].to_pylist(), batch["doc_id"].to_pylist(), *encoded
        ):
            token_ids = np.concatenate([prompt_ids[:-1], answer_ids])
            remainder = Piece(
                pool, document_id, token_ids, len(prompt_ids) - 1, 0, len(token_ids)
            )
            while remainder.start < remainder.end:
                piece, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
                yield piece


def fill_sequences(
    pieces: Iterable[Piece], limits: SequenceLimits, max_gap: int | None
) -> Iterator[list[Piece]]:
    """Greedily fill one sequence at a time until every piece is packed."""
    candidates = []
    for piece in pieces:
        if piece.end - piece.start == limits.tokens:
            yield [piece]
        else:
            candidates.append(piece)

    demands = (
        np.array([piece.demand for piece in candidates], float).reshape(-1, 3).T.copy()
    )
    # Weight each dimension by the number of sequences that its limit alone would require.
    is_pending = np.ones(len(candidates), bool)
    weights = demands.sum(axis=1) / limits / np.square(limits)
    is_split = np.array(
        [piece.end - piece.start < len(piece.ids) for piece in candidates], bool
    )
    while is_pending.any():
        capacity, sequence = np.array(limits, float), []
        while (fits := is_pending & (demands <= capacity[:, None]).all(axis=0)).any():
            best_index = (
                fits * (demands * (capacity * weights)[:, None]).sum(axis=0)
            ).argmax()
            sequence.append(candidates[best_index])
            capacity -= demands[:, best_index]
            is_pending[best_index] = False
        free_tokens, free_segments, free_loss_tokens = map(int, capacity)
        if (
            max_gap is not None
            and free_tokens > max_gap
            and free_segments
            and free_loss_tokens
            and is_pending.any()
        ):
            # Prefer splitting an already split example over an intact one.
            split_index = (is_pending * (1 + is_split)).argmax()
            prefix, candidates[split_index] = candidates[split_index].cut(
                free_tokens, free_loss_tokens
            )
            demands[:, split_index], is_split[split_index] = (
                candidates[split_index].demand,
                True,
            )
            sequence.append(prefix)
        yield sequence


def _rows(sequences: Iterable[tuple[list[Piece], int]]) -> pa.RecordBatch:
    metadata, token_bytes = [], []
    for pieces, sequence_id in sequences:
        offset = 0
        for piece in pieces:
            length, _, loss_tokens = piece.demand
            metadata.append(
                (
                    piece.doc_id,
                    piece.start,
                    length,
                    loss_tokens,
                    len(piece.ids),
                    sequence_id,
                    offset,
                )
            )
            token_bytes.append(piece.ids[piece.start : piece.end].tobytes())
            offset += length
    columns = (pa.array(column, pa.int64()) for column in zip(*metadata))
    return pa.record_batch(
        [*columns, pa.array(token_bytes, pa.binary())], [*INTEGER_COLUMNS, "ids"]
    )


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and the ``segments`` needed for attention and loss masks.

    A sequence is padded to ``length``, unless its own length is a power of two.
    """
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "loss_tokens", "doc_id", "ids"))
    )
    pad_hex = np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()
    padding_sql = f"unhex(repeat('{pad_hex}', IF(bit_count(n_tokens) = 1, 0, int({length} - n_tokens))))"
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            F.transform("parts", lambda part: part.dropFields("ids")).alias("segments"),
            F.expr(
                f"concat(aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)), {padding_sql}) AS ids"
            ),
        )
    )
