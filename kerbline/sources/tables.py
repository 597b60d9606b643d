"""Input tables in a data directory, each stored as a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.sources.files import get_size_bytes

# The columns of a meter record, in the order of the trip CSV.
RAW_TRIP_COLUMNS = (
    "medallion",
    "hack_license",
    "vendor_id",
    "rate_code",
    "store_and_fwd_flag",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_time_in_secs",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)

SCHEMAS = {
    "raw_trips": f"trip_id long, {', '.join(f'{column} string' for column in RAW_TRIP_COLUMNS)}, received_at timestamp_ntz",
    "trip_lines": "line_id long, file_name string, line_no long, line_text string",
    "trip_routes": "trip_id long, geojson string",
    "boundary_files": "file_name string, layer string, geojson string",
    "feature_files": "file_id long, file_name string, geojson string",
    "map_features": "feature_id long, sheet_id long, geojson string",
    "geofences": "fence_id long, kind string, geojson string",
}

# Compressed GeoJSON takes far longer to decode than to read, so this much input is enough to keep a core busy.
DOCUMENT_BYTES_PER_CORE = 16 * 1024 * 1024


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table using its schema from :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def get_table_size_bytes(spark: SparkSession, data_dir: str, table_name: str) -> int:
    """Return the on-disk size of an input table in bytes."""
    return get_size_bytes(spark, get_table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of GeoJSON text, repartitioning it if its files are too small to use all cores."""
    documents_df = read_table(spark, data_dir, table_name)
    num_cores = spark.sparkContext.defaultParallelism
    if (
        get_table_size_bytes(spark, data_dir, table_name)
        < num_cores * DOCUMENT_BYTES_PER_CORE
    ):
        return documents_df.repartition(num_cores, documents_df.columns[0])
    return documents_df


def write_table(df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``output_dir`` must not already exist."""
    df.write.parquet(output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)


def write_with_quarantine(
    df: DataFrame, is_accepted: Column, raw_columns: Sequence[str], output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write ``output_dir/table=accepted`` and ``output_dir/table=quarantine`` in one pass, and read both back.

    The ``raw_columns`` are nested in a ``raw`` struct, which is populated only for quarantined rows.
    """
    tagged_df = df.withColumns(
        {
            "raw": F.when(~is_accepted, F.struct(*raw_columns)),
            "table": F.when(is_accepted, "accepted").otherwise("quarantine"),
        }
    ).drop(*raw_columns)
    tagged_df.write.partitionBy("table").parquet(output_dir)
    stored_df = df.sparkSession.read.schema(tagged_df.schema).parquet(output_dir)
    accepted_df, quarantined_df = (
        stored_df.where(F.col("table") == name).drop("table")
        for name in ("accepted", "quarantine")
    )
    return accepted_df.drop("raw"), quarantined_df
