"""Readers and writers for GeoJSON files, with either one document per file or one per line.

The readers return the raw text in ``geojson``; ``kerbline.operators.features`` decodes it. The writers fail if
the output directory already exists.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerbline.sources.tables import write_table
from kerbline.sources.task_files import create_folder, open_file, publishing
from kerbline.staging import broadcast_if_small, distribute_package, stage_with_metrics

log = logging.getLogger(__name__)

BATCH_BYTES = 16 * 1024 * 1024
DECODED_COLUMNS = ("readable", "id", "properties", "geometry", "geometries")


def read_geojson_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under a path or glob as one row of ``file_path``, ``file_name`` and ``geojson``."""
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files_df.selectExpr(
        "_metadata.file_path", "_metadata.file_name", "value AS geojson"
    )


def read_boundary_files(spark: SparkSession, path: str, layer: str) -> DataFrame:
    """Read the boundary files of one zone layer as rows of ``file_name``, ``layer`` and ``geojson``."""
    files_df = read_geojson_files(spark, path)
    return files_df.select(
        F.col("file_path").alias("file_name"), F.lit(layer).alias("layer"), "geojson"
    )


def read_geojson_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-blank line as one row of ``file_path``, ``file_name`` and ``geojson``. Large files are split."""
    lines_df = spark.read.text(path, recursiveFileLookup=True).where(
        "trim(value) != ''"
    )
    return lines_df.selectExpr(
        "_metadata.file_path", "_metadata.file_name", "value AS geojson"
    )


def write_geojson_lines(documents_df: DataFrame, output_dir: str) -> None:
    """Write ``geojson`` with one document per line."""
    documents_df.select("geojson").write.text(output_dir)


def write_geojson_files(
    documents_df: DataFrame, key: str, output_dir: str, index_dir: str
) -> DataFrame:
    """Write each row's ``geojson`` to a separate newline-terminated file, and return the file index.

    The index is a Parquet table of the other columns plus ``file_path``, so readers can skip file listing. Files are
    named by a hash of the unique ``key``, and sharded across 4096 subdirectories by hash prefix.
    """
    distribute_package(documents_df.sparkSession)
    base_uri = create_folder(documents_df.sparkSession, output_dir)
    key_hash = F.sha2(F.col(key).cast("string"), 256)
    with_paths_df = documents_df.withColumn(
        "file_path",
        F.format_string("%s/%.3s/%s.geojson", F.lit(base_uri), key_hash, key_hash),
    )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, text in zip(batch["file_path"].to_pylist(), batch["geojson"]):
                with publishing(path) as stream:
                    stream.write(text.as_buffer())
                    stream.write(b"\n")
            yield batch.drop_columns("geojson")

    return write_table(
        with_paths_df.mapInArrow(write_batches, with_paths_df.drop("geojson").schema),
        index_dir,
    )


def read_indexed_files(index_df: DataFrame) -> DataFrame:
    """Read the file at each row's ``file_path`` into a new ``geojson`` column."""
    distribute_package(index_df.sparkSession)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, buffered_bytes = [], 0
            for end, path in enumerate(batch["file_path"].to_pylist(), start=1):
                with open_file(path) as stream:
                    texts.append(stream.read())
                buffered_bytes += len(texts[-1])
                if buffered_bytes >= BATCH_BYTES or end == len(batch):
                    yield batch[end - len(texts) : end].append_column(
                        "geojson", pa.array(texts, pa.string())
                    )
                    texts, buffered_bytes = [], 0

    return index_df.mapInArrow(
        read_batches, index_df.withColumn("geojson", F.lit(None).cast("string")).schema
    )


def write_geojson_parts(
    parts_df: DataFrame, output_dir: str, key: str, order: str
) -> None:
    """Write one file of ``geojson`` lines per ``key`` to ``output_dir/<key>=<value>/``, sorted by ``order``."""
    spark = parts_df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    sorted_df = parts_df.repartition(num_partitions, key).sortWithinPartitions(
        key, order
    )
    sorted_df.select(key, "geojson").write.option("maxRecordsPerFile", 0).partitionBy(
        key
    ).text(output_dir)


def quarantine_unreadable_rows(decoded_df: DataFrame, quarantine_dir: str) -> DataFrame:
    """Return the readable rows. Write the rest, with their raw text, to ``quarantine_dir`` and log their count."""
    pruned_df = decoded_df.withColumn("geojson", F.expr("IF(readable, NULL, geojson)"))
    pruned_df, metrics = stage_with_metrics(
        pruned_df, documents=F.count("*"), unreadable=F.expr("count_if(NOT readable)")
    )
    if metrics["unreadable"]:
        pruned_df.where("NOT readable").drop(*DECODED_COLUMNS).write.parquet(
            quarantine_dir
        )
        log.warning(
            "%d of %d documents are unreadable; see %s",
            metrics["unreadable"],
            metrics["documents"],
            quarantine_dir,
        )
    return pruned_df.where("readable").drop("geojson", "readable")


def quarantine_unreadable_files(
    decoded_df: DataFrame, files_df: DataFrame, key: str, quarantine_dir: str | None
) -> DataFrame:
    """Drop all rows of any ``key`` with an unreadable row. Write its ``files_df`` row to ``quarantine_dir``, if set."""
    decoded_df, metrics = stage_with_metrics(
        decoded_df,
        bytes=F.expr(
            f"sum(IF(readable, NULL, 32L + coalesce(octet_length(string({key})), 0)))"
        ),
    )
    if not metrics["bytes"]:
        return decoded_df.drop("readable")
    rejected_keys_df = broadcast_if_small(
        decoded_df.where("NOT readable").select(key), metrics["bytes"]
    )
    if quarantine_dir:
        observation = Observation()
        files_df.join(rejected_keys_df, key, "left_semi").observe(
            observation, F.count("*").alias("files")
        ).write.parquet(quarantine_dir)
        log.warning(
            "%d files are unreadable; see %s", observation.get["files"], quarantine_dir
        )
    return decoded_df.join(rejected_keys_df, key, "left_anti").drop("readable")
