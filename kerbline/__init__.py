"""Geospatial and temporal analytics for large taxi trip datasets, built on PySpark."""

__version__ = "0.2.0"
