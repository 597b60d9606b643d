"""Helpers to stream from a landing folder, run queries until they catch up, and replay a table into the folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kerbline.session import changed_settings
from kerbline.sources import files
from kerbline.sources.tables import SCHEMAS

MIN_ROWS_PER_FILE = 1000

# Store state on executor disks rather than the heap, and upload only each batch's changelog to the checkpoint.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Spark sizes Arrow batches to and from Python by row count, but each row may carry its group's entire state.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def read_landing_stream(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Stream the Parquet files that arrive under ``folder``, using the schema of the named input table.

    Each batch reads all new files. A file limit would split deliveries by modification time, which is not arrival order.
    """
    return spark.readStream.schema(SCHEMAS[table_name]).parquet(
        folder, recursiveFileLookup=True
    )


def append_to(df: DataFrame, folder: str, name: str) -> DataStreamWriter:
    """Build a stream writer that appends each row exactly once to the Parquet table ``folder/name``."""
    writer = df.writeStream.format("parquet")
    return writer.options(
        path=f"{folder}/{name}", checkpointLocation=f"{folder}/progress/{name}"
    )


def run_until_caught_up(
    spark: SparkSession,
    queries: Sequence[DataStreamWriter],
    state_partitions: int | None = None,
) -> None:
    """Run queries concurrently from their checkpoints until they have processed all available data.

    ``state_partitions`` defaults to the session's shuffle partitions, and is fixed by a query's first run.
    """
    partition_settings = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    active_queries = []
    try:
        # A query copies the session's settings when it starts, so they can be restored immediately afterwards.
        with changed_settings(spark, STATE_SETTINGS | partition_settings):
            for query in queries:
                active_queries.append(query.trigger(availableNow=True).start())
        for query in active_queries:
            query.awaitTermination()
    finally:
        for query in active_queries:
            query.stop()


def replay(
    df: DataFrame, folder: str, order_key: Column, num_batches: int
) -> Iterator[int]:
    """Copy a table into a landing folder in roughly equal batches, ordered by the long column ``order_key``.

    Yields after each batch, so that the caller can process it before the next one arrives. An interrupted replay
    resumes with the pending batches.
    """
    spark = df.sparkSession
    pending_folder = f"{folder}-waiting"
    if not files.exists(spark, pending_folder):
        temp_folder = f"{pending_folder}-{uuid.uuid4().hex}"
        _write_batches(df, temp_folder, order_key, num_batches)
        files.move(spark, temp_folder, pending_folder)
    files.make_folder(spark, folder)
    for batch_id in range(num_batches):
        if files.exists(spark, f"{pending_folder}/batch={batch_id}"):
            files.move(
                spark,
                f"{pending_folder}/batch={batch_id}",
                f"{folder}/batch-{batch_id}",
            )
        yield batch_id


def _write_batches(
    df: DataFrame, folder: str, order_key: Column, num_batches: int
) -> None:
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    row_count, upper_bounds = df.agg(
        F.count("*"), F.percentile_approx(order_key, quantiles, 100)
    ).first()
    batch_id = sum(
        ((order_key > bound).cast("int") for bound in (upper_bounds or [])[:-1]),
        F.lit(0),
    )
    # Write enough files for each batch to be read in parallel on all cores.
    rows_per_file = max(
        row_count // (num_batches * df.sparkSession.sparkContext.defaultParallelism),
        MIN_ROWS_PER_FILE,
    )
    writer = df.withColumn("batch", batch_id).write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy("batch").parquet(folder)
