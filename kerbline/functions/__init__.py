"""Row-level expressions: strict casts, trip metrics, JSON, GeoJSON and planar geometry.

All are native Spark expressions. The larger ones take column names and are built as SQL strings, because
every ``Column`` operation requires a JVM call.
"""
