"""A stream-stream join that evicts both sides of a match from the state.

Without a watermark, Spark's built-in join retains every row indefinitely. Here the state is keyed by a block of
consecutive trip ids. It holds the unmatched meter records and routes, plus a bitmap of matched trips that is used
to drop late duplicates of their routes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kerbline.staging import distribute_package

BLOCK_BITS = 10
TRIPS_PER_BLOCK = 1 << BLOCK_BITS
MATCH_COLUMNS = ["trip_id", "license", "metered_km", "route_km"]
MATCH_SCHEMA = "trip_id long, license string, metered_km double, route_km double"
STATE_SCHEMA = """matched binary, trip_id array<long>, license array<string>, metered_km array<double>,
    route_id array<long>, route_km array<double>"""


def join_once_per_trip(metered_df: DataFrame, route_lengths_df: DataFrame) -> DataFrame:
    """Join a stream of ``license`` and ``metered_km`` with one of ``route_km``, once for each ``trip_id``."""
    distribute_package(metered_df.sparkSession)
    events_df = metered_df.withColumn("is_route", F.lit(False)).unionByName(
        route_lengths_df.withColumn("is_route", F.lit(True)), allowMissingColumns=True
    )
    grouped_by_block = events_df.withColumn(
        "block", F.shiftright("trip_id", BLOCK_BITS)
    ).groupBy("block")
    matches_df = grouped_by_block.applyInPandasWithState(
        match_block, MATCH_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    return matches_df.where(F.isnotnull("trip_id"))


def match_block(
    key: tuple[int], arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a block's state with its rows from one micro-batch, and yield the new matches.

    If there are no matches, yield one all-null row. A Python worker buffers state updates until it has a batch of
    output rows to send with them, so the state of blocks with no output would accumulate in its memory.
    """
    bitmap_bytes, trip_ids, licenses, metered_kms, route_ids, route_kms = (
        state.getOption or (b"", *[()] * 5)
    )
    matched_bitmap = int.from_bytes(bitmap_bytes)
    pending_records = dict(zip(trip_ids, zip(licenses, metered_kms)))
    pending_routes = dict(zip(route_ids, route_kms))
    for pdf in arrivals:
        for trip_id, license_id, metered_km, route_km, is_route in pdf[
            [*MATCH_COLUMNS, "is_route"]
        ].itertuples(False, None):
            if matched_bitmap >> trip_id % TRIPS_PER_BLOCK & 1:
                continue
            if is_route:
                pending_routes[trip_id] = route_km
            else:
                pending_records[trip_id] = license_id, metered_km

    matches = [
        (trip_id, *pending_records.pop(trip_id), pending_routes.pop(trip_id))
        for trip_id in sorted(pending_records.keys() & pending_routes.keys())
    ]
    matched_bitmap |= sum(1 << trip_id % TRIPS_PER_BLOCK for trip_id, *_ in matches)
    record_columns = (
        [record[field] for record in pending_records.values()] for field in range(2)
    )
    state.update(
        (
            matched_bitmap.to_bytes(TRIPS_PER_BLOCK // 8),
            list(pending_records),
            *record_columns,
            list(pending_routes),
            list(pending_routes.values()),
        )
    )
    # Spark pads these rows with nulls, so use object dtype to keep the ids from being coerced to floats.
    yield pd.DataFrame(
        matches or [[None] * len(MATCH_COLUMNS)], columns=MATCH_COLUMNS, dtype=object
    )
