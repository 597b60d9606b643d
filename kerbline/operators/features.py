"""Convert between DataFrames of GeoJSON documents and DataFrames of features or geometries.

The decoders parse the ``geojson`` column, retain every document and add a ``readable`` flag.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions import geojson
from kerbline.functions.json_parts import (
    parse_json_documents,
    explode_json_array,
    member_key,
)
from kerbline.functions.json_values import is_missing, to_json_value
from kerbline.functions.shapes import vertex_count
from kerbline.sources.geojson_files import (
    quarantine_unreadable_files,
    write_geojson_parts,
)
from kerbline.spatial.segments import paths
from kerbline.staging import (
    broadcast_if_small,
    size_in_bytes,
    stage,
    stage_with_metrics,
    with_expensive_columns,
)

ELEMENTS_PER_RUN = 1024
# A Spark row must be smaller than 2 GiB.
MAX_DOCUMENT_BYTES = 2_000_000_000


def _with_parsed_column(
    json_parts: DataFrame, name: str, parsed_col: Column
) -> DataFrame:
    return with_expensive_columns(json_parts, **{name: parsed_col}).withColumn(
        "readable", F.isnotnull(name)
    )


def decode_geometries(documents: DataFrame, own_crs: bool = False) -> DataFrame:
    """Parse each bare geometry document into a typed ``geometry``, using its declared CRS if ``own_crs`` is set."""
    json_parts = parse_json_documents(
        documents,
        "geojson",
        geojson.GEOMETRY_READER,
        "geometry",
        geojson.GEOMETRY_PARTS,
    )
    return _with_parsed_column(
        json_parts, "geometry", geojson.parse_geometry("geometry", own_crs)
    )


def _parse_features(json_parts: DataFrame) -> DataFrame:
    return (
        _with_parsed_column(json_parts, "feature", geojson.parse_feature("feature"))
        .select("*", "feature.*")
        .drop("feature")
    )


def decode_features(documents: DataFrame) -> DataFrame:
    """Add the ``id``, ``properties`` and ``geometry`` of each Feature document."""
    json_parts = parse_json_documents(
        documents,
        "geojson",
        geojson.FEATURE_READER,
        "feature",
        geojson.FEATURE_PARTS_SCHEMA,
    )
    return _parse_features(json_parts)


def decode_feature_collections(documents: DataFrame) -> DataFrame:
    """Explode each FeatureCollection into features, with ``feature_pos`` and the columns of :func:`decode_features`.

    A document without features yields one row with a null position, ``readable`` only if it is an empty collection.
    """
    json_parts = explode_json_array(
        documents,
        "geojson",
        "features",
        geojson.FEATURE_READER,
        "feature",
        geojson.FEATURE_PARTS_SCHEMA,
    )
    is_readable = F.expr("readable OR (well_formed AND feature_pos IS NULL)")
    return (
        _parse_features(json_parts)
        .withColumn("readable", is_readable)
        .drop("well_formed")
    )


def decode_geometry_collections(documents: DataFrame) -> DataFrame:
    """Parse each GeometryCollection into a ``geometries`` array. Any invalid member makes the document unreadable."""
    json_parts = parse_json_documents(
        documents,
        "geojson",
        geojson.GEOMETRIES_READER,
        "geometries",
        geojson.GEOMETRIES_PARTS_SCHEMA,
    )
    return _with_parsed_column(
        json_parts, "geometries", geojson.parse_geometries("geometries")
    )


def readable(decoded: DataFrame) -> DataFrame:
    """Return the successfully decoded rows, without the ``geojson`` and ``readable`` columns."""
    return decoded.where("readable").drop("geojson", "readable")


def explode_features(
    files: DataFrame, key: str, quarantine_folder: str | None = None
) -> DataFrame:
    """Return one row per feature of each fully readable FeatureCollection. ``key`` must uniquely identify a file.

    Unreadable files are counted in the log and written to ``quarantine_folder``, if given.
    """
    readable_rows = quarantine_unreadable_files(
        decode_feature_collections(files), files, key, quarantine_folder
    )
    return readable_rows.where(F.isnotnull("feature_pos"))


def explode_geometries(collections: DataFrame) -> DataFrame:
    """Return one row per element of ``geometries``, with ``geometry_pos`` and ``geometry``."""
    return collections.select(
        "*", F.posexplode("geometries").alias("geometry_pos", "geometry")
    ).drop("geometries")


def explode_vertices(shapes: DataFrame) -> DataFrame:
    """Return one row per vertex of ``geometry``, with its indices within the shape and its ``x`` and ``y``."""
    exploded = paths(shapes).select(
        "*", F.posexplode("path").alias("vertex_pos", "position")
    )
    return exploded.selectExpr("*", "position[0] AS x", "position[1] AS y").drop(
        "path", "position"
    )


@dataclass(frozen=True)
class PropertySpec:
    """A feature property to extract into a column. ``read`` is one of the ``json_*`` accessors."""

    name: str
    read: Callable[[Column], Column]
    required: bool = False


def extract_properties(
    features: DataFrame, specs: Sequence[PropertySpec], strict: bool = False
) -> DataFrame:
    """Add a typed column per property, and ``errors``, listing those that are mistyped or required but missing.

    With ``strict``, a feature that has errors fails the job.
    """
    columns, errors = {}, []
    for spec in specs:
        value = F.col("properties")[member_key(spec.name)]
        columns[spec.name] = spec.read(value)
        errors.append(
            F.when(
                columns[spec.name].isNull()
                & (F.lit(spec.required) | ~is_missing(value)),
                spec.name,
            )
        )
    extracted = features.withColumns({**columns, "errors": F.concat_ws(",", *errors)})
    if strict:
        return extracted.where(
            "assert_true(errors = '', concat('Missing or mistyped properties: ', errors)) IS NULL"
        )
    return extracted


def set_properties(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Copy columns into ``properties``, overwriting entries with the same names. Null becomes JSON null."""
    keys = list(map(member_key, columns))
    retained_properties = F.map_filter("properties", lambda key, _: ~key.isin(*keys))
    new_properties = F.map_from_arrays(
        F.lit(keys), F.array(*(to_json_value(F.col(name)) for name in columns))
    )
    return features.withColumn(
        "properties", F.map_concat(retained_properties, new_properties)
    )


def encode_geometries(shapes: DataFrame) -> DataFrame:
    """Serialise ``geometry`` as GeoJSON text in ``geojson``."""
    return shapes.withColumn("geojson", geojson.encode_geometry())


def encode_features(features: DataFrame) -> DataFrame:
    """Serialise ``id``, ``properties`` and ``geometry`` as a Feature document in ``geojson``."""
    return features.withColumn("geojson", geojson.encode_feature())


@dataclass(frozen=True)
class ChunkedCollections:
    """One ordered GeoJSON collection per ``key``, in chunks (``runs``) of at most :data:`ELEMENTS_PER_RUN` elements.

    Encoding, sorting and concatenation happen per chunk, so the work is distributed even for a single large
    collection. ``order`` names an integer column that is unique within each key. ``sizes`` holds each key's
    ``elements``, ``vertices`` and ``bytes``, and ``largest`` is the ``(bytes, key)`` of the largest collection.
    """

    runs: DataFrame
    sizes: DataFrame
    largest: tuple[int, object]
    key: str
    start: str

    @classmethod
    def of_features(
        cls, features: DataFrame, key: str, order: str
    ) -> ChunkedCollections:
        """Build FeatureCollections from rows with ``id``, ``properties`` and ``geometry``."""
        return cls._of(
            encode_features(features), key, order, geojson.FEATURE_COLLECTION_START
        )

    @classmethod
    def of_geometries(
        cls, shapes: DataFrame, key: str, order: str
    ) -> ChunkedCollections:
        """Build GeometryCollections from rows with ``geometry``."""
        return cls._of(
            encode_geometries(shapes), key, order, geojson.GEOMETRY_COLLECTION_START
        )

    @classmethod
    def _of(
        cls, elements: DataFrame, key: str, order: str, start: str
    ) -> ChunkedCollections:
        chunks = (
            elements.groupBy(key, F.expr(f"{order} div {ELEMENTS_PER_RUN} AS run_no"))
            .agg(
                F.sort_array(
                    F.collect_list(F.struct(order, "geometry.type", "geojson"))
                ).alias("run"),
                F.sum(vertex_count()).alias("vertices"),
            )
            .selectExpr(
                key,
                "run_no",
                "size(run) AS elements",
                "vertices",
                "array_join(run.type, ',') AS types",
                "array_join(run.geojson, ',') AS text",
            )
        )
        chunks = stage(chunks)
        sizes = chunks.groupBy(key).agg(
            F.sum("elements").alias("elements"),
            F.sum("vertices").alias("vertices"),
            F.sum(F.octet_length("text") + F.octet_length("types")).alias("bytes"),
            F.min("run_no").alias("first_run"),
            F.max("run_no").alias("last_run"),
        )
        sizes, metrics = stage_with_metrics(
            sizes,
            bytes=size_in_bytes(sizes),
            most=F.max("bytes"),
            key=F.max_by(key, "bytes"),
        )
        return cls(
            chunks,
            broadcast_if_small(sizes, metrics["bytes"]),
            (metrics["most"] or 0, metrics["key"]),
            key,
            start,
        )

    def write(self, folder: str) -> None:
        """Write one file per key. Chunks are streamed line by line, so there is no limit on file size."""
        line = F.concat(
            F.when(F.expr("run_no = first_run"), self.start).otherwise(","),
            "text",
            F.when(F.expr("run_no = last_run"), geojson.COLLECTION_END).otherwise(""),
        )
        lines = self.runs.join(self.sizes, self.key).select(
            self.key, "run_no", line.alias("geojson")
        )
        write_geojson_parts(lines, folder, self.key, order="run_no")

    def documents(self) -> DataFrame:
        """Return one row per key with ``elements``, ``vertices``, ``geometry_types`` and the ``geojson`` document.

        Raises ``ValueError`` naming the key if a collection is too large for one row. :meth:`write` has no such limit.
        """
        size, key = self.largest
        if size > MAX_DOCUMENT_BYTES:
            raise ValueError(
                f"The collection with {self.key} {key} takes {size} bytes, too many for one row"
            )

        def concat_chunks(col_name: str) -> Column:
            return F.array_join(
                F.sort_array(F.collect_list(F.struct("run_no", col_name)))[col_name],
                ",",
            )

        return (
            self.runs.groupBy(self.key)
            .agg(
                F.sum("elements").cast("int").alias("elements"),
                F.sum("vertices").alias("vertices"),
                concat_chunks("types").alias("geometry_types"),
                concat_chunks("text").alias("geojson"),
            )
            .withColumn(
                "geojson",
                F.concat(F.lit(self.start), "geojson", F.lit(geojson.COLLECTION_END)),
            )
        )
