"""Helpers for staging intermediate results, measuring their size and choosing join strategies.

Everything is staged in the shared directory set by ``spark.checkpoint.dir``, so staged data survives
executor loss.
"""

from __future__ import annotations

import io
import logging
import os
import uuid
import weakref
import zipfile
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from kerbline.sources.files import publish_bytes, qualify_path

log = logging.getLogger(__name__)

LOCAL_SCRATCH_ENV_VAR = "KERBLINE_LOCAL_SCRATCH"
OUTPUT_ROOT_SETTING = "spark.kerbline.outputRoot"
BROADCAST_LIMIT_SETTING = "spark.kerbline.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_contexts_with_library = weakref.WeakSet()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the staging directory shared by all executors.

    It must be configured on a cluster. In local mode it defaults to the ``KERBLINE_LOCAL_SCRATCH``
    environment variable set by the launcher, then to a subdirectory of the Spark warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = (
            os.environ.get(LOCAL_SCRATCH_ENV_VAR)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/_staging"
        )
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(
    spark: SparkSession, output_name: str, output_dir: str | None = None
) -> str:
    """Resolve and log a job's output directory.

    If ``output_dir`` is not given, use a new directory under ``spark.kerbline.outputRoot``, which defaults to
    ``outputs`` in the shared directory.
    """
    if not output_dir:
        root = (
            spark.conf.get(OUTPUT_ROOT_SETTING, None)
            or f"{get_shared_dir(spark)}/outputs"
        )
        output_dir = f"{root.rstrip('/')}/{output_name}-{uuid.uuid4().hex}"
    log.info("Writing %s to %s", output_name, output_dir)
    return output_dir.rstrip("/")


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so that Python workers can import it even if it is not installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    # A package running from an archive was submitted with --py-files, so the executors already have it.
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = qualify_path(spark, f"{new_staging_path(spark, package_dir.name)}.zip")
    publish_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_library.add(sc)


def stage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Like :func:`stage`, but write Parquet. Use this for large data when each reader needs only a subset."""
    path = new_staging_path(rows.sparkSession, "staged")
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`stage`, but also collect the named aggregate metrics in the same pass."""
    observation = Observation()
    staged = stage(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return staged, observation.get


def run_branches_concurrently(
    spark: SparkSession, *branches: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Build independent branches of a job concurrently, so that their stages share the cluster."""
    with ThreadPoolExecutor(len(branches)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(branch)) for branch in branches
        ]
        return [future.result() for future in futures]


def size_in_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression for the in-memory size of ``rows``, including strings and nested arrays."""
    field_sizes = (
        _size_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    return F.expr(f"coalesce(sum(8L + {' + '.join(field_sizes)}), 0L)")


def _size_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _size_sql(f"{expr}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_size = _size_sql("item", data_type.elementType)
        return f"coalesce(aggregate({expr}, 24L, (bytes, item) -> bytes + {element_size}), 8L)"
    return "8L"


def broadcast_if_small(rows: DataFrame, measured_bytes: int) -> DataFrame:
    """Hint a broadcast join if the measured size is within the broadcast limit, otherwise a sort-merge join."""
    limit = int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    return rows.hint("broadcast" if measured_bytes <= limit else "merge")


def shuffled(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the data, so Spark won't broadcast it on a size estimate."""
    return rows.hint("merge")


def stage_lookup_table(rows: DataFrame) -> DataFrame:
    """Stage the smaller side of a join and choose the join strategy from its measured size."""
    staged, metrics = stage_with_metrics(rows, bytes=size_in_bytes(rows))
    return broadcast_if_small(staged, metrics["bytes"])


def with_expensive_columns(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add or replace columns that are expensive to compute.

    After ``withColumns``, Catalyst inlines an expression into every filter that uses it. It does not inline
    through a generator, so these columns are computed once per row, while filters on other columns are
    still pushed down.
    """
    values = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    passthrough_columns = (f"`{name}`" for name in rows.columns if name not in columns)
    return rows.select(*passthrough_columns, F.inline(F.array(values)))
