"""Split JSON documents into fields and elements, preserving their raw text.

Spark's built-in JSON functions round long numbers, lose some escapes and are limited to 128 MB. This module uses the
standard library's scanner only to find value boundaries, and passes each value through verbatim, minus whitespace.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Mapping
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from kerbline.staging import distribute_package

ELEMENTS_PER_BATCH = 1024

# A reader takes JSON text and a value's start offset. It returns the parsed value and its end offset, or raises.
Reader = Callable[[str, int], tuple[Any, int]]

# Decoded numbers are unused, and int() rejects NaN and Infinity, which are not valid JSON.
_DECODER = json.JSONDecoder(parse_int=len, parse_float=len, parse_constant=int)
_DELIMITER_PATTERN = re.compile(r"[ \t\n\r]*([][{},:])[ \t\n\r]*")
_TOKEN_PATTERN = re.compile(r'(?:"(?:[^"\\]++|\\.)*+"|[^" \t\n\r]++)++')


def member_key(name: str) -> str:
    """Return the JSON-escaped field name without the enclosing quotes. Names that need no escaping are unchanged."""
    return (
        json.encoder.encode_basestring(name)[1:-1]
        .encode(errors="backslashreplace")
        .decode()
    )


def _decode_value(text: str, at: int) -> tuple[Any, int]:
    return _DECODER.raw_decode(text, at)


def source(text: str, at: int) -> tuple[str, int]:
    """Read any JSON value as raw text, stripping whitespace between tokens."""
    _, end = _decode_value(text, at)
    return (
        "".join(_TOKEN_PATTERN.findall(text, at, end))
        if text[at] in "[{"
        else text[at:end]
    ), end


def _read_delimiter(text: str, at: int, allowed: str) -> tuple[str, int]:
    match = _DELIMITER_PATTERN.match(text, at)
    if not match or match[1] not in allowed:
        raise ValueError(f"Expected one of {allowed} at {at}")
    return match[1], match.end()


def make_array_reader(element_reader: Reader) -> Reader:
    """Build a reader that parses a JSON array into a list."""

    def read(text: str, at: int) -> tuple[list, int]:
        (delimiter, at), elements = _read_delimiter(text, at, "["), []
        if text.startswith("]", at):
            delimiter, at = _read_delimiter(text, at, "]")
        while delimiter != "]":
            value, at = element_reader(text, at)
            elements.append(value)
            delimiter, at = _read_delimiter(text, at, ",]")
        return elements, at

    return read


def make_object_reader(field_readers: Mapping[str, Reader]) -> Reader:
    """Build a reader that parses a JSON object into a dict keyed by :func:`member_key`.

    Fields not listed in ``field_readers`` are kept as raw text.
    """

    def read(text: str, at: int) -> tuple[dict, int]:
        (delimiter, at), fields = _read_delimiter(text, at, "{"), {}
        if text.startswith("}", at):
            delimiter, at = _read_delimiter(text, at, "}")
        while delimiter != "}":
            if not text.startswith('"', at):
                raise ValueError(f"Expected a name at {at}")
            name, at = _decode_value(text, at)
            fields[member_key(name)], at = field_readers.get(name, source)(
                text, _read_delimiter(text, at, ":")[1]
            )
            delimiter, at = _read_delimiter(text, at, ",}")
        return fields, at

    return read


def _parse_document(reader: Reader, text: str | None) -> Any:
    try:
        value, end = reader(text or "", 0)
    except (ValueError, RecursionError):
        return None
    return value if end == len(text) else None


def parse_json_documents(
    df: DataFrame, text: str, reader: Reader, name: str, schema: str
) -> DataFrame:
    """Parse column ``text`` with ``reader`` into the struct column ``name``, which is null for malformed documents."""
    distribute_package(df.sparkSession)
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)
    parse_udf = F.arrow_udf(
        lambda docs: pa.array(
            [_parse_document(reader, doc) for doc in docs.to_pylist()], arrow_type
        ),
        spark_type,
    )
    return df.withColumn(name, parse_udf(text))


def explode_json_array(
    df: DataFrame, text: str, array_field: str, reader: Reader, name: str, schema: str
) -> DataFrame:
    """Explode ``array_field`` into one row per element, replacing column ``text`` with ``name`` and ``<name>_pos``.

    No output row contains a full document. A document with no elements yields one row with a null element and
    position, for which ``well_formed`` is true only if the array is present and empty.
    """
    distribute_package(df.sparkSession)
    element_schema = StructType.fromDDL(
        f"well_formed boolean, {name}_pos int, {name} {schema}"
    )
    arrow_type = to_arrow_type(element_schema)
    doc_reader = make_object_reader({array_field: make_array_reader(reader)})

    def iter_elements(docs: pa.Array) -> Iterator[tuple[int, tuple]]:
        for row_index, doc in enumerate(docs):
            elements = (_parse_document(doc_reader, doc.as_py()) or {}).get(array_field)
            for indexed_element in enumerate(elements) if elements else [(None, None)]:
                yield row_index, (elements is not None, *indexed_element)

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batched(iter_elements(batch[text]), ELEMENTS_PER_BATCH):
                row_indices, values = zip(*chunk)
                passthrough = batch.drop_columns(text).take(pa.array(row_indices))
                columns = [
                    *passthrough.columns,
                    *pa.array(values, arrow_type).flatten(),
                ]
                yield pa.record_batch(
                    columns, [*passthrough.schema.names, *element_schema.names]
                )

    return df.mapInArrow(
        explode_batches, StructType([*df.drop(text).schema, *element_schema])
    )
