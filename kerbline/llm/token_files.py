"""Read and write a corpus as files of range-coded token ids, sorted by ``doc_id``.

A folder contains the shards ``shard-000000.ids``, ``shard-000001.ids`` and so on, and ``index``, a Parquet table with
one row per block. A shard is a sequence of blocks. Each block holds whole documents and can be read independently::

    header    magic, vocabulary size, token count, table size in bytes, payload size in bytes, CRC-32 of the raw ids
    table     zlib-compressed: each document's id, whether that id is non-null, and its token count
    payload   the token ids, encoded by :mod:`kerbline.llm.range_coder`
    trailer   CRC-32 of all the above

Numbers are little-endian. A single range shuffle sorts the documents, and each partition becomes a shard. Set
``spark.sql.shuffle.partitions`` to control the shard size.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.llm.batches import (
    lengths_to_offsets,
    doc_id,
    map_arrow_batches,
    split_batches,
    sanitize_text,
)
from kerbline.llm.range_coder import decode_ids, encode_ids
from kerbline.llm.tokenizing import TOKEN_ID_DTYPE, encode_documents
from kerbline.sources.files import qualify_path
from kerbline.sources.tables import write_table
from kerbline.sources.task_files import create_folder, open_file, publishing
from kerbline.staging import stage

MAGIC = b"KID1"
HEADER = struct.Struct("<4sIQQQI")
TRAILER = struct.Struct("<I")
TABLE_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
IDS_PER_BLOCK = 4 * 1024 * 1024
BLOCK_INDEX_SCHEMA = "shard long, offset long, n_bytes long, n_docs long, n_tokens long"
BLOCKS_PER_TASK = 32

Document = tuple[int | None, np.ndarray]


def shard_name(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:06d}.ids"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = IDS_PER_BLOCK,
) -> DataFrame:
    """Write each document's token ids, followed by ``end_id``, to a new folder and return the index.

    A block is flushed after the document that brings it to ``block_ids`` tokens. Its index row has ``shard``,
    ``offset``, ``n_bytes``, ``n_docs``, ``n_tokens`` and ``start``, the token count of all preceding blocks. The
    index is written last, so its presence marks the folder as complete.

    A null or empty text encodes to just ``end_id``. Rows with the same ``doc_id`` are all written, ordered by text
    hash, and null ids sort last. Other columns are ignored. Empty input produces an empty index.
    """
    uri = create_folder(docs.sparkSession, folder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = chain.from_iterable(
            zip(
                batch["doc_id"].to_pylist(),
                encode_documents(tokenizer_file, batch["text"], end_id),
            )
            for batch in split_batches(batches)
        )
        if (first_doc := next(documents, None)) is None:
            return
        shard, index = TaskContext.get().partitionId(), []
        with publishing(f"{uri}/{shard_name(shard)}") as stream:
            for block_docs in _group_into_blocks(
                chain([first_doc], documents), block_ids
            ):
                block = encode_block(block_docs)
                sizes = {
                    "n_bytes": len(block),
                    "n_docs": len(block_docs),
                    "n_tokens": sum(len(ids) for _, ids in block_docs),
                }
                index.append({"shard": shard, "offset": stream.tell(), **sizes})
                stream.write(block)
        yield pa.RecordBatch.from_pylist(index)

    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    sorted_docs = (
        docs.select(doc_id(), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    blocks = stage(
        map_arrow_batches(
            sorted_docs.withColumn("text", sanitize_text()),
            write_shard,
            BLOCK_INDEX_SCHEMA,
        )
    )

    # The unpartitioned window and the broadcast are safe because there is only one row per shard.
    shard_window = Window.orderBy("shard")
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("own"))
    shards = shards.select(
        "shard", (F.sum("own").over(shard_window) - F.col("own")).alias("shard_start")
    )
    start_in_shard = F.sum("n_tokens").over(
        Window.partitionBy("shard").orderBy("offset")
    ) - F.col("n_tokens")
    index = blocks.join(F.broadcast(shards), "shard").withColumn(
        "start", F.col("shard_start") + start_in_shard
    )
    return write_table(index.drop("shard_start"), f"{folder}/index")


def _group_into_blocks(
    documents: Iterable[Document], block_ids: int
) -> Iterator[list[Document]]:
    block_docs, n_ids = [], 0
    for document in documents:
        block_docs.append(document)
        n_ids += len(document[1])
        if n_ids >= block_ids:
            yield block_docs
            block_docs, n_ids = [], 0
    if block_docs:
        yield block_docs


def encode_block(documents: list[Document]) -> bytes:
    """Serialize ``(doc_id, token_ids)`` pairs into one block."""
    entries = np.array(
        [(id_ or 0, id_ is not None, len(ids)) for id_, ids in documents],
        TABLE_ENTRY_DTYPE,
    )
    ids = np.concatenate([ids for _, ids in documents], dtype=TOKEN_ID_DTYPE)
    vocab_size = int(ids.max()) + 1
    table = zlib.compress(entries.tobytes())
    payload = encode_ids(ids, vocab_size)
    body = (
        HEADER.pack(
            MAGIC, vocab_size, len(ids), len(table), len(payload), zlib.crc32(ids)
        )
        + table
        + payload
    )
    return body + TRAILER.pack(zlib.crc32(body))


def decode_block(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's document table and token ids. Raises ``ValueError`` if the block is corrupt."""
    body = block[: -TRAILER.size]
    trailer = block[-TRAILER.size :]
    if not body.startswith(MAGIC) or trailer != TRAILER.pack(zlib.crc32(body)):
        raise ValueError("The block's bytes do not match their checksum")
    _, vocab_size, n_ids, table_bytes, _, checksum = HEADER.unpack_from(body)
    table = body[HEADER.size : HEADER.size + table_bytes]
    payload = body[HEADER.size + table_bytes :]
    ids = decode_ids(payload, n_ids, vocab_size).astype(TOKEN_ID_DTYPE)
    if zlib.crc32(ids) != checksum:
        raise ValueError("The block's ids do not match their checksum")
    return np.frombuffer(zlib.decompress(table), TABLE_ENTRY_DTYPE), ids


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    Tasks read the blocks independently. A corrupt block fails the job with an error giving its file and offset.
    """
    uri = qualify_path(spark, folder)

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            path = f"{uri}/{shard_name(block['shard'])}"
            try:
                with open_file(path) as stream:
                    table, ids = decode_block(
                        stream.read_at(block["n_bytes"], block["offset"])
                    )
            except ValueError as error:
                raise ValueError(f"{path} at byte {block['offset']}: {error}") from None
            offsets = lengths_to_offsets(table["n_tokens"])
            buffers = [
                None,
                pa.py_buffer(TOKEN_ID_DTYPE.itemsize * offsets),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(table["doc_id"].copy(), mask=~table["has_id"]),
                    "start": block["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(table), buffers
                    ).cast(pa.binary()),
                }
            )

    index = spark.read.schema(f"{BLOCK_INDEX_SCHEMA}, start long").parquet(
        f"{folder}/index"
    )
    n_partitions = max(
        index.count() // BLOCKS_PER_TASK, 2 * spark.sparkContext.defaultParallelism
    )
    return map_arrow_batches(
        index.repartition(n_partitions),
        read_blocks,
        "doc_id long, start long, n_tokens long, ids binary",
    )
