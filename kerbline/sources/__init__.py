"""Readers and writers: input tables, trip CSV, GeoJSON files and stored tables."""
