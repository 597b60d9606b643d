"""Audit the fixity (integrity) of replicated WARC files using Merkle trees.

One tree is built per file and replica. Its leaves are the hashes of the stored records, plus one for any trailing
bytes after the last record. An internal node hashes its children's byte ranges and digests in order. The catalog
provides a reference tree of the file as originally written, which distinguishes corrupted replicas from intact ones.

The audit compares the roots and then only the children of mismatched nodes. Each site can hash its own replica,
so only trees are exchanged, and the comparison scales with the amount of corruption rather than the archive size.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Mapping
from functools import reduce
from hashlib import sha256
from itertools import batched, count
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.sources.files import qualify_path
from kerbline.sources.task_files import open_file
from kerbline.staging import (
    broadcast_if_small,
    distribute_package,
    size_in_bytes,
    stage_with_metrics,
    stage_as_parquet,
)

FANOUT = 16
READ_CHUNK_BYTES = 4 * 1024 * 1024
NODE_SCHEMA = "file string, depth long, node long, is_leaf boolean, start long, end long, digest binary"


class MerkleNode(NamedTuple):
    """A byte range of a file and its digest."""

    start: int
    end: int
    digest: bytes


def build_merkle_trees(
    catalog: DataFrame, replica_dir: str | None, fanout: int = FANOUT
) -> DataFrame:
    """Build a Merkle tree per file of a replica, or the catalog's reference trees if ``replica_dir`` is None.

    Each row is a tree node with its ``file``, ``depth`` below the root, ``node`` index at that depth, ``is_leaf``,
    ``start``, ``end`` and ``digest``. A task streams one file at a time and keeps only its hashes in memory.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    distribute_package(catalog.sparkSession)
    replica_uri = replica_dir and qualify_path(catalog.sparkSession, replica_dir)

    def build_file_tree(records: pa.Table) -> pa.Table:
        file_name = records["file"][0].as_py()
        leaves = sorted(
            {MerkleNode(**entry) for entry in records.drop("file").to_pylist()}
        )
        leaves.append(MerkleNode(leaves[-1].end, leaves[-1].end, sha256().digest()))
        levels = [
            (
                list(_hash_stored_leaves(f"{replica_uri}/{quote(file_name)}", leaves))
                if replica_uri
                else leaves
            )
        ]
        while len(levels[0]) > 1:
            levels.insert(
                0,
                [
                    _build_parent_node(children)
                    for children in batched(levels[0], fanout)
                ],
            )
        return pa.Table.from_pylist(
            [
                {
                    "file": file_name,
                    "depth": depth,
                    "node": index,
                    "is_leaf": level is levels[-1],
                    **node._asdict(),
                }
                for depth, level in enumerate(levels)
                for index, node in enumerate(level)
            ]
        )

    ranges = catalog.selectExpr(
        "file", "offset AS start", "offset + length AS end", "sha256 AS digest"
    ).dropna()
    return ranges.groupBy("file").applyInArrow(build_file_tree, NODE_SCHEMA)


def _hash_stored_leaves(uri: str, leaves: list[MerkleNode]) -> Iterator[MerkleNode]:
    """Yield the leaves with digests recomputed from the stored bytes. The last leaf covers the rest of the file."""
    try:
        stream = open_file(uri)
    except FileNotFoundError:
        stream = pa.BufferReader(b"")
    with stream:
        size = stream.size()
        for start, end, _ in [
            *leaves[:-1],
            leaves[-1]._replace(end=max(size, leaves[-1].end)),
        ]:
            hasher, stop = sha256(), min(end, size)
            for offset in range(start, stop, READ_CHUNK_BYTES):
                hasher.update(
                    stream.read_at(min(READ_CHUNK_BYTES, stop - offset), offset)
                )
            yield MerkleNode(start, end, hasher.digest())


def _build_parent_node(children: tuple[MerkleNode, ...]) -> MerkleNode:
    serialized = b"".join(struct.pack("<QQ32s", *child) for child in children)
    return MerkleNode(children[0].start, children[-1].end, sha256(serialized).digest())


def find_mismatched_nodes(trees: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """Traverse the trees top-down and return the nodes that differ from the catalog, with their ``damaged_replicas``.

    ``trees`` holds the rows of :func:`build_merkle_trees` plus a ``replica`` name, which is null for the catalog.
    """
    mismatches_by_depth = []
    candidates = trees.where("depth = 0")
    for depth in count(1):
        mismatches = (
            candidates.groupBy("file", "depth", "node", "is_leaf", "start")
            .agg(
                F.max("end").alias("end"),
                F.expr("max(digest) FILTER (WHERE replica IS NULL) AS sealed"),
                F.collect_list(F.struct("replica", "digest")).alias("copies"),
            )
            .withColumn(
                "damaged_replicas",
                F.expr(
                    "sort_array(filter(copies, copy -> copy.digest != sealed).replica)"
                ),
            )
            .where("size(damaged_replicas) > 0")
            .drop("sealed", "copies")
        )
        mismatches, metrics = stage_with_metrics(
            mismatches,
            bytes=size_in_bytes(mismatches),
            branches=F.count_if(~F.col("is_leaf")),
        )
        mismatches_by_depth.append(mismatches)
        if not metrics["branches"]:
            return reduce(DataFrame.union, mismatches_by_depth)
        parents = broadcast_if_small(
            mismatches.selectExpr("file", "node AS parent"), metrics["bytes"]
        )
        children = trees.where(F.col("depth") == depth).withColumn(
            "parent", F.expr(f"node div {fanout}")
        )
        candidates = children.join(parents, ["file", "parent"], "left_semi")


def audit_replicas(
    catalog: DataFrame, replicas: Mapping[str, str], fanout: int = FANOUT
) -> DataFrame:
    """Return the ``file``, ``offset``, ``length`` and ``damaged_replicas`` of each corrupted record.

    ``replicas`` maps replica names to directories. Records lost from a missing or truncated file count as
    corrupted, and trailing bytes after the last record are reported as an extra range. Corruption shared by all
    replicas is also detected. Files not in the catalog and catalog rows without a location or hash are ignored,
    and duplicate rows count once. An intact or empty archive produces no rows.
    """
    replica_trees = (
        build_merkle_trees(catalog, replica_dir, fanout).withColumn(
            "replica", F.lit(name).cast("string")
        )
        for name, replica_dir in [(None, None), *replicas.items()]
    )
    # Partition by depth so that each traversal step reads only one level.
    trees = stage_as_parquet(
        reduce(DataFrame.union, replica_trees), partition_by=["depth"]
    )
    leaves = find_mismatched_nodes(trees, fanout).where("is_leaf")
    return leaves.selectExpr(
        "file", "start AS offset", "end - start AS length", "damaged_replicas"
    )
