"""Spatial joins, implemented as equi-joins on grid cells followed by exact geometric predicates."""
