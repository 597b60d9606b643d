"""Normalise GeoJSON documents and verify that the output round-trips unchanged."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geojson import (
    COLLECTION_END,
    FEATURE_COLLECTION_START,
    encode_geometry,
)
from kerbline.functions.shapes import vertex_count
from kerbline.operators.features import (
    decode_feature_collections,
    decode_geometries,
    encode_features,
)
from kerbline.sources.geojson_files import (
    read_indexed_files,
    quarantine_unreadable_rows,
    quarantine_unreadable_files,
    write_geojson_files,
)

log = logging.getLogger(__name__)


def normalise_collections(files: DataFrame, key: str, folder: str) -> DataFrame:
    """Write normalised collections to ``folder/collections`` and quarantine unreadable ones in ``folder/unreadable``.

    ``folder/index`` maps each unique ``key`` to its ``file_path``, which avoids a directory listing.
    Returns the key, the ``features`` and ``vertices`` counts, and the normalised ``geojson``.
    """
    documents = quarantine_unreadable_files(
        _serialise_collections(files.select(key, "geojson")),
        files,
        key,
        f"{folder}/unreadable",
    )
    hashed_documents = documents.select(
        key, F.sha2("geojson", 256).alias("digest"), "geojson"
    )
    verify_collections(
        write_geojson_files(
            hashed_documents, key, f"{folder}/collections", f"{folder}/index"
        )
    )
    return documents


def _serialise_collections(files: DataFrame) -> DataFrame:
    """Re-encode each file's features and reassemble the collection. Each group is bounded by the size of its file."""
    sorted_features = F.sort_array(F.collect_list(F.struct("feature_pos", "geojson")))[
        "geojson"
    ]
    document = F.concat(
        F.lit(FEATURE_COLLECTION_START),
        F.array_join(sorted_features, ","),
        F.lit(COLLECTION_END),
    )
    return (
        encode_features(decode_feature_collections(files))
        .groupBy(files.drop("geojson").columns)
        .agg(
            F.count("feature_pos").cast("int").alias("features"),
            F.coalesce(F.sum(vertex_count()), F.lit(0)).alias("vertices"),
            document.alias("geojson"),
            F.bool_and("readable").alias("readable"),
        )
    )


def verify_collections(index: DataFrame) -> None:
    """Round-trip each ``file_path`` and raise if it is unreadable or the result's SHA-256 differs from ``digest``."""
    mismatches = _serialise_collections(read_indexed_files(index)).where(
        "NOT readable OR sha2(geojson, 256) != digest"
    )
    count, example_file = mismatches.agg(F.count("*"), F.min("file_path")).first()
    if count:
        raise ValueError(
            f"{count} document(s) change when rewritten, such as {example_file}"
        )


def normalise_spatial_references(documents: DataFrame, folder: str) -> DataFrame:
    """Rewrite bare geometries so that each declares its own spatial reference as ``EPSG:<srid>``.

    Returns the readable rows with their ``geometry`` and the new ``geojson``. Both ``geojson`` and ``srid`` are null
    if the declared reference is unknown. These rows are counted in the log and written unchanged to
    ``folder/unknown-reference``. Unreadable rows are quarantined in ``folder/unreadable``.
    """
    decoded = decode_geometries(documents, own_crs=True)
    decoded = decoded.withColumn(
        "as_given", F.expr("IF(readable AND geometry.srid IS NULL, geojson, NULL)")
    )
    shapes = quarantine_unreadable_rows(decoded, f"{folder}/unreadable")
    unknown_crs_rows = (
        shapes.where("as_given IS NOT NULL")
        .drop("geometry")
        .withColumnRenamed("as_given", "geojson")
    )
    if count := unknown_crs_rows.count():
        unknown_crs_rows.write.parquet(f"{folder}/unknown-reference")
        log.warning(
            "%d documents declare an unknown spatial reference; see %s/unknown-reference",
            count,
            folder,
        )
    return shapes.drop("as_given").withColumn("geojson", encode_geometry(with_crs=True))
