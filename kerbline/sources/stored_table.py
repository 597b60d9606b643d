"""A partitioned Parquet table with atomic, idempotent writes."""

from __future__ import annotations

import json
import uuid
from collections import Counter, deque
from collections.abc import Callable, Collection
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.sources import files
from kerbline.staging import shuffled, stage_with_metrics

MAX_WRITES_PER_PARTITION = 16
# Large enough to avoid small files, and small enough to sort in memory.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 500_000


class StoredTable:
    """A partitioned Parquet table whose current snapshot is tracked in a small manifest.

    Each write puts only the affected partitions in a new directory, then commits by publishing the next manifest
    with the write's labels, which act as idempotency keys. A job that fails before committing leaves the table
    unchanged, and a rerun of a committed job finds its labels in :meth:`applied`. Files are never overwritten or
    deleted. Concurrent writers are not supported.

    ``partition`` must be a non-null numeric expression with low cardinality once cast to long, such as an epoch day.
    A streaming query only replays its latest micro-batch, so it can set ``labels_kept`` to limit manifest growth.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: Column,
        labels_kept: int | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition = partition.cast("long")
        self.labels_kept = labels_kept
        manifest_names = files.list_names(spark, f"{self.path}/manifests")
        self._version = (
            int(manifest_names[-1].removesuffix(".json")) if manifest_names else 0
        )

    def applied(self) -> set[str]:
        """Return the committed labels recorded in the current manifest."""
        return set(self._manifest()["applied"])

    def partitions(self) -> list[int]:
        """Return the sorted values of all non-empty partitions."""
        return sorted({part for part, _ in self._manifest()["parts"]})

    def partition_bytes(self) -> Counter[int]:
        """Return the on-disk size of each partition in bytes."""
        sizes = Counter()
        for part, partition_dir in self._folders():
            sizes[part] += files.get_size_bytes(self.spark, partition_dir)
        return sizes

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``partitions``."""
        paths = [
            partition_dir
            for part, partition_dir in self._folders()
            if partitions is None or part in partitions
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def append(
        self,
        rows: DataFrame,
        labels: Collection[str],
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append rows and rewrite fragmented partitions, applying ``compact`` to their existing rows if given."""
        write_counts = Counter(part for part, _ in self._folders())
        fragmented_partitions = {
            part
            for part, count in write_counts.items()
            if count >= MAX_WRITES_PER_PARTITION
        }
        if fragmented_partitions:
            existing_df = self.read(fragmented_partitions)
            rows = rows.select(*self.schema.names).unionByName(
                compact(existing_df) if compact else existing_df
            )
        self.replace(fragmented_partitions, rows, labels)

    def merge(
        self,
        changes_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        labels: Collection[str],
    ) -> None:
        """Rewrite the partitions affected by ``changes_df`` as ``combine(existing_df, changes_df)``."""
        changes_df, metrics = stage_with_metrics(
            changes_df, parts=F.collect_set(self.partition)
        )
        affected_partitions = set(metrics["parts"])
        self.replace(
            affected_partitions,
            combine(self.read(affected_partitions), changes_df),
            labels,
        )

    def merge_groups(
        self,
        changes_df: DataFrame,
        sizing_df: DataFrame,
        key: list[str],
        aggregate: Callable[[GroupedData], DataFrame],
        labels: Collection[str],
    ) -> None:
        """Like :meth:`merge` for large change sets: apply ``aggregate`` to existing and new rows grouped by ``key``.

        The key must determine the partition. ``sizing_df`` should be cheap to scan and must have one row per change,
        in the same partition; a few extra rows are harmless. Its row counts are used to split the partitions into
        equal-sized ranges, one per task. This avoids staging, and lets the aggregation and the write share a single
        shuffle and sort.
        """

        def count_by_partition(rows: DataFrame) -> Counter[int]:
            return Counter(dict(rows.groupBy(self.partition).count().collect()))

        row_counts = count_by_partition(sizing_df)
        existing_df = self.read(row_counts)
        row_counts += count_by_partition(existing_df)
        rows_per_core = (
            row_counts.total() // self.spark.sparkContext.defaultParallelism + 1
        )
        rows_per_task = min(max(rows_per_core, MIN_ROWS_PER_TASK), MAX_ROWS_PER_TASK)
        counts_desc = dict(row_counts.most_common())
        row_ranges = zip(
            counts_desc.items(), accumulate(counts_desc.values(), initial=0)
        )
        map_entries = ", ".join(
            f"{part}L, array({offset}L, {count}L)"
            for (part, count), offset in row_ranges
        )
        row_range = F.expr(f"CAST(map({map_entries}) AS map<long, array<long>>)[part]")
        task_id = F.floor(
            (row_range[0] + F.pmod(F.xxhash64(*key), row_range[1])) / rows_per_task
        ).cast("int")

        rows = (
            existing_df.unionByName(changes_df)
            .withColumn("part", self.partition)
            .withColumn("task", task_id)
        )
        repartitioned_df = rows.repartitionById(
            row_counts.total() // rows_per_task + 1, "task"
        )
        self._commit(
            row_counts,
            aggregate(repartitioned_df.groupBy("part", *key, "task")).select(
                *self.schema.names, "part"
            ),
            labels,
        )

    def upsert(
        self, changes_df: DataFrame, key: list[str], labels: Collection[str]
    ) -> None:
        """Insert rows, replacing existing rows with the same ``key``."""
        self.merge(
            changes_df,
            lambda existing_df, new_df: existing_df.join(
                shuffled(new_df), key, "anti"
            ).unionByName(new_df),
            labels,
        )

    def replace(
        self, partitions: Collection[int], rows: DataFrame, labels: Collection[str]
    ) -> None:
        """Atomically drop ``partitions`` and add ``rows``. No-op if all ``labels`` are already committed."""
        partitioned_df = rows.select(*self.schema.names, self.partition.alias("part"))
        self._commit(partitions, partitioned_df.hint("rebalance", "part"), labels)

    def _commit(
        self,
        replaced_partitions: Collection[int],
        partitioned_df: DataFrame,
        labels: Collection[str],
    ) -> None:
        manifest = self._manifest()
        duplicate_labels = set(labels) & set(manifest["applied"])
        if duplicate_labels == set(labels):
            return
        if duplicate_labels:
            raise ValueError(
                f"{self.path} already holds part of this change: {sorted(duplicate_labels)}"
            )

        write_id = uuid.uuid4().hex
        write_dir = f"{self.path}/data/{write_id}"
        partitioned_df.write.partitionBy("part").parquet(write_dir)
        retained_entries = [
            entry for entry in manifest["parts"] if entry[0] not in replaced_partitions
        ]
        new_entries = [
            [int(name.removeprefix("part=")), write_id]
            for name in files.list_names(self.spark, write_dir)
        ]
        applied_labels = deque([*manifest["applied"], *labels], maxlen=self.labels_kept)
        new_manifest = {
            "version": manifest["version"] + 1,
            "parts": retained_entries + new_entries,
            "applied": list(applied_labels),
        }
        files.publish_text(
            self.spark,
            self._manifest_path(new_manifest["version"]),
            json.dumps(new_manifest),
        )

    def superseded_folders(self) -> list[str]:
        """List directories not in the current manifest, for a retention job to delete while no other job is running."""
        active_dirs = {
            f"{write_id}/part={part}" for part, write_id in self._manifest()["parts"]
        }
        return [
            f"{self.path}/data/{write_id}/{part}"
            for write_id in files.list_names(self.spark, f"{self.path}/data")
            for part in files.list_names(self.spark, f"{self.path}/data/{write_id}")
            if f"{write_id}/{part}" not in active_dirs
        ]

    def _folders(self) -> list[tuple[int, str]]:
        return [
            (part, f"{self.path}/data/{write_id}/part={part}")
            for part, write_id in self._manifest()["parts"]
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version:012d}.json"

    def _manifest(self) -> dict[str, Any]:
        while files.exists(self.spark, self._manifest_path(self._version + 1)):
            self._version += 1
        if not self._version:
            return {"version": 0, "parts": [], "applied": []}
        return json.loads(
            files.read_text(self.spark, self._manifest_path(self._version))
        )
