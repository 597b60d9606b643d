"""Read directories of trip CSV files, resolving columns from each file's own header.

Spark's CSV reader applies one column order to all files. Source files differ in column order, padding and even
which columns are present, so they are read as splittable text and each line is joined to its file's header.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.sources.tables import RAW_TRIP_COLUMNS
from kerbline.staging import stage_lookup_table, shuffled, with_expensive_columns

LINES_PER_PART = 500_000
QUOTED_HEADER_NAMES_SQL = """transform(regexp_extract_all(header || ',', '((?:"[^"]*+"|[^,])*+),'),
    name -> regexp_replace(trim(name), '^"|"$|"(?=")', ''))"""


class TripFiles(NamedTuple):
    """Parsed records and headers from a directory of trip CSV files.

    ``records`` has ``file_name`` and the fourteen trip columns as strings; ``headers`` has one row per file with
    ``file_name`` and the array of its column ``names``.
    """

    records: DataFrame
    headers: DataFrame


def _strip_carriage_return(col_name: str) -> Column:
    return F.expr(
        rf"IF(endswith({col_name}, '\r'), left({col_name}, length({col_name}) - 1), {col_name})"
    )


def read_trip_csv(
    spark: SparkSession,
    path: str,
    file_name_sql: str = "file_path",
    quoted: bool = False,
    extra: Sequence[str] = (),
) -> TripFiles:
    """Read all files under a path or glob. ``file_name_sql`` derives each file's name from ``file_path``.

    Blank lines are skipped, and the first non-blank line is the header. Values are not trimmed. A field is null if it
    is empty, missing from a short line or absent from the header. ``extra`` lists additional columns to read.

    By default, lines are split on every comma. With ``quoted``, double-quoted fields may contain commas, line
    breaks and doubled quotes. Such files are not splittable, so each is read by a single task.
    """
    required_columns = [*extra, *RAW_TRIP_COLUMNS]
    lines = (
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        .select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            "value",
            _strip_carriage_return("value").alias("line"),
        )
        .where("trim(line) != ''")
    )
    # Within an input split, the generated IDs increase in line order.
    first_line = F.expr("min_by(value, struct(file_block_start, row_id)) AS header")
    header_names_sql = (
        QUOTED_HEADER_NAMES_SQL
        if quoted
        else "transform(split(header, ','), name -> trim(name))"
    )
    headers = stage_lookup_table(
        lines.withColumn("row_id", F.monotonically_increasing_id())
        .groupBy("file_path")
        .agg(first_line)
        .withColumns(
            {
                "header": _strip_carriage_return("header"),
                "has_returns": F.col("header").endswith("\r"),
            }
        )
        .selectExpr(
            "*", f"{file_name_sql} AS file_name", f"{header_names_sql} AS names"
        )
        .withColumn(
            "places",
            F.transform(
                F.lit(required_columns),
                lambda name: F.array_position("names", name).cast("int") - 1,
            ),
        )
    )
    parsed = (
        _read_quoted_records(path, headers)
        if quoted
        else _parse_unquoted_records(lines, headers)
    )
    field_exprs = (
        f"nullif(get(cells, places[{i}]), '') AS `{name}`"
        for i, name in enumerate(required_columns)
    )
    return TripFiles(
        parsed.selectExpr("file_name", *field_exprs),
        headers.select("file_name", "names"),
    )


def _parse_unquoted_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    joined = lines.join(headers, "file_path")
    columns = ("file_name", "places", "line")
    repeated_headers = _restore_repeated_headers(joined.where("line = header"), columns)
    record_lines = (
        joined.where("line != header").select(*columns).union(repeated_headers)
    )
    return with_expensive_columns(record_lines, cells=F.split("line", ","))


def _read_quoted_records(path: str, headers: DataFrame) -> DataFrame:
    """Read fields by position with Spark's CSV reader, using a schema sized to the widest header."""
    (max_columns,) = headers.agg(F.coalesce(F.max(F.size("names")), F.lit(1))).first()
    positional_columns = [f"cell_{i}" for i in range(max_columns)]
    reader = headers.sparkSession.read.schema(
        ", ".join(f"{name} string" for name in positional_columns)
    )
    # Set lineSep explicitly: auto-detection would also rewrite line endings inside quoted fields.
    raw_records = reader.csv(
        path,
        header=True,
        multiLine=True,
        lineSep="\n",
        escape='"',
        recursiveFileLookup=True,
    )
    is_last_field = (
        "forall(slice(cells, place + 2, size(cells)), later -> later IS NULL)"
    )
    trimmed_field = rf"IF(endswith(cell, '\r') AND {is_last_field}, left(cell, length(cell) - 1), cell)"
    joined = raw_records.select(
        "_metadata.file_path", F.array(*positional_columns).alias("cells")
    ).join(headers, "file_path")
    fields = F.expr(
        f"IF(has_returns, transform(cells, (cell, place) -> {trimmed_field}), cells)"
    )
    is_blank = "trim(cells[0]) <=> '' AND size(array_compact(cells)) = 1"
    return with_expensive_columns(joined, cells=fields).where(f"NOT ({is_blank})")


def _restore_repeated_headers(
    header_lines: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return all but the first occurrence of each file's header as records, counted and restored per input split."""
    is_first_split = (
        "row_number() OVER (PARTITION BY file_path ORDER BY file_block_start) = 1"
    )
    return (
        header_lines.groupBy("file_path", "file_block_start", *columns)
        .count()
        .selectExpr(*columns, f"int(count) - int({is_first_split}) AS copies")
        .repartition(header_lines.sparkSession.sparkContext.defaultParallelism)
        .withColumn("copy", F.expr("explode(array_repeat(true, copies))"))
        .select(*columns)
    )


def with_trip_ids(records: DataFrame) -> DataFrame:
    """Add a unique ``trip_id`` surrogate key. The IDs are stable only once the result is materialised."""
    return records.withColumn("trip_id", F.monotonically_increasing_id())


def restore_trip_csv(
    lines: DataFrame, output_dir: str, lines_per_part: int = LINES_PER_PART
) -> TripFiles:
    """Rebuild CSV files from archived lines (``file_name``, ``line_no``, ``line_id``, ``line_text``) and read them.

    Large files are split into parts that each start with the header, so no single task writes the whole
    file. Partition directories use a hash of the file name, because an archived name may not be a valid path.
    """
    lines = lines.selectExpr(
        "*",
        f"line_no div {lines_per_part} AS part_no",
        "struct(line_no, line_id) AS place",
    )
    is_non_blank = F.trim(_strip_carriage_return("line_text")) != ""
    parts = lines.groupBy("file_name", "part_no").agg(
        F.min(
            F.when(
                is_non_blank,
                F.struct("place", "line_text", F.col("part_no").alias("home")),
            )
        ).alias("header")
    )
    files = stage_lookup_table(
        parts.groupBy("file_name")
        .agg(F.min("header").alias("header"), F.collect_list("part_no").alias("parts"))
        .withColumn("file_key", F.sha2("file_name", 256))
    )
    repeated_headers = files.selectExpr(
        "file_name", "explode(parts) AS part_no", "header.*"
    ).where("part_no > home")
    # Spark strips a byte order mark (BOM) at the start of a file. Prepend a blank line to preserve the archived text.
    bom_safe_text = F.expr(
        r"IF(startswith(line_text, '\uFEFF'), '\n' || line_text, line_text)"
    )
    (
        lines.select("file_name", "part_no", "place", "line_text")
        .unionByName(repeated_headers.drop("home"))
        .join(files.select("file_name", "file_key"), "file_name")
        .repartition("file_key", "part_no")
        .sortWithinPartitions("file_key", "part_no", "place")
        .select("file_key", "part_no", bom_safe_text.alias("line_text"))
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("file_key", "part_no")
        .text(output_dir)
    )

    restored = read_trip_csv(
        lines.sparkSession,
        output_dir,
        "regexp_extract(file_path, '.*/file_key=([0-9a-f]+)/')",
    )
    name_lookup = files.selectExpr(
        "file_key AS file_name", "file_name AS archived_name"
    )
    records = restored.records.join(name_lookup, "file_name").selectExpr(
        "archived_name AS file_name", *RAW_TRIP_COLUMNS
    )
    headers = name_lookup.join(
        shuffled(restored.headers.distinct()), "file_name", "left"
    )
    return TripFiles(
        records,
        headers.selectExpr(
            "archived_name AS file_name", "coalesce(names, array()) AS names"
        ),
    )
