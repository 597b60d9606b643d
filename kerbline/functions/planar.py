"""Spark SQL expression builders for predicates and distances on points and segments.

A point is a pair of SQL expressions for x and y. The predicates are exact as long as products of coordinates
neither overflow nor underflow, that is for zero and for magnitudes from about 1e-140 to 1e140.
"""

from __future__ import annotations

Point = tuple[str, str]
Segment = tuple[Point, Point]

# From Shewchuk, "Adaptive Precision Floating-Point Arithmetic and Fast Robust Geometric Predicates" (1997):
# a bound on the determinant's rounding error relative to either of its two products when they nearly cancel,
# and the factor that splits a double into high and low halves.
_ROUNDING_ERROR_BOUND = "8e-16"
_SPLITTER = "134217729D"


def position(array: str) -> Point:
    """Convert an ``[x, y]`` array expression to a point."""
    return f"{array}[0]", f"{array}[1]"


def ends(segment: str) -> Segment:
    """Return the endpoints of a segment struct with fields x1, y1, x2 and y2."""
    return (f"{segment}.x1", f"{segment}.y1"), (f"{segment}.x2", f"{segment}.y2")


def orientation(a: Point, b: Point, c: Point) -> str:
    """Compute the orientation: 1 if ``c`` is left of the line from ``a`` to ``b``, -1 if right, 0 if collinear."""
    return f"coalesce({fast_orientation(a, b, c)}, {exact_orientation(a, b, c)})"


def fast_orientation(a: Point, b: Point, c: Point) -> str:
    """Compute the orientation in floating point, or null in the rare case that rounding could affect the sign."""
    (ax, ay), (bx, by), (cx, cy) = a, b, c
    left = f"({ax} - {cx}) * ({by} - {cy})"
    right = f"({ay} - {cy}) * ({bx} - {cx})"
    is_sign_reliable = f"abs({left} - {right}) >= {_ROUNDING_ERROR_BOUND} * abs({left})"
    return f"IF({is_sign_reliable}, try_cast(signum({left} - {right}) AS INT), NULL)"


def exact_orientation(a: Point, b: Point, c: Point) -> str:
    """Compute the orientation by evaluating the determinant with exact arithmetic, which is slow."""
    (ax, ay), (bx, by), (cx, cy) = a, b, c
    xs = f"array({ax}, {bx}, {cx}, -{ax}, -{bx}, -{cx})"
    ys = f"array({by}, {cy}, {ay}, {cy}, {ay}, {by})"
    return f"try_cast(signum({_exact_dot_product(xs, ys)}) AS INT)"


def _exact_dot_product(left: str, right: str) -> str:
    """Compute a value with the same sign as the exact dot product of two arrays.

    Each double is split into halves that multiply exactly. The products are accumulated into a non-overlapping
    floating-point expansion that retains each addition's rounding error. Its last component has the sign of the sum.
    """
    u, v = (
        f"({_SPLITTER} * {name} - ({_SPLITTER} * {name} - {name}))"
        for name in ("_u", "_v")
    )
    products = (
        f"array({u} * {v}, {u} * (_v - {v}), (_u - {u}) * {v}, (_u - {u}) * (_v - {v}))"
    )
    rounded = "(_sum.high + _part)"
    error = f"(_sum.high - ({rounded} - ({rounded} - _sum.high))) + (_part - ({rounded} - _sum.high))"
    return f"""aggregate(
        flatten(zip_with({left}, {right}, (_u, _v) -> {products})),
        CAST(array() AS ARRAY<DOUBLE>),
        (_parts, _term) -> aggregate(
            _parts,
            named_struct('high', _term, 'lows', CAST(array() AS ARRAY<DOUBLE>)),
            (_sum, _part) -> named_struct('high', {rounded}, 'lows', concat(_sum.lows, array({error}))),
            _sum -> array_remove(concat(_sum.lows, array(_sum.high)), 0D)),
        _parts -> coalesce(try_element_at(_parts, -1), 0D))"""


def in_bounding_box(a: Point, b: Point, p: Point) -> str:
    """Check whether ``p`` lies in the bounding box of ``a`` and ``b``, including its boundary."""
    range_checks = (
        f"{coord} >= least({u}, {v}) AND {coord} <= greatest({u}, {v})"
        for u, v, coord in zip(a, b, p)
    )
    return f"({' AND '.join(range_checks)})"


def on_segment(a: Point, b: Point, p: Point) -> str:
    """Check whether ``p`` lies exactly on the segment from ``a`` to ``b``."""
    return f"({in_bounding_box(a, b, p)} AND {orientation(a, b, p)} = 0)"


def is_not_endpoint(a: Point, b: Point, p: Point) -> str:
    """Check whether ``p`` differs from both ``a`` and ``b``."""
    endpoint_checks = (f"({p[0]} != {x} OR {p[1]} != {y})" for x, y in (a, b))
    return f"({' AND '.join(endpoint_checks)})"


def in_segment_interior(a: Point, b: Point, p: Point) -> str:
    """Check whether ``p`` lies exactly on the segment from ``a`` to ``b``, excluding its endpoints."""
    return f"({is_not_endpoint(a, b, p)} AND {on_segment(a, b, p)})"


def axis_overlap(first: Segment, second: Segment, axis: int) -> str:
    """Compute the overlap of two segments' bounding boxes along x (0) or y (1); negative if there is a gap."""
    (a, b), (c, d) = ((start[axis], end[axis]) for start, end in (first, second))
    return f"(least(greatest({a}, {b}), greatest({c}, {d})) - greatest(least({a}, {b}), least({c}, {d})))"


def segments_intersect(first: Segment, second: Segment) -> str:
    """Check whether two segments share at least one point, using exact predicates."""
    bbox_checks = (f"{axis_overlap(first, second, axis)} >= 0" for axis in (0, 1))
    straddle_checks = (
        f"{orientation(*line, start)} * {orientation(*line, end)} <= 0"
        for line, (start, end) in ((first, second), (second, first))
    )
    return f"({' AND '.join([*bbox_checks, *straddle_checks])})"


def length(a: Point, b: Point) -> str:
    """Compute the distance between two points. ``hypot`` is slow, so it is only used when squaring could overflow."""
    dx, dy = (f"({end} - {start})" for start, end in zip(a, b))
    squared = f"{dx} * {dx} + {dy} * {dy}"
    return f"IF({squared} < 1e300, sqrt({squared}), hypot({dx}, {dy}))"


def cross(a: Point, b: Point, p: Point) -> str:
    """Compute the cross product (twice the triangle's signed area), subject to floating-point rounding."""
    return f"(({b[0]} - {a[0]}) * ({p[1]} - {a[1]}) - ({b[1]} - {a[1]}) * ({p[0]} - {a[0]}))"


def dot(a: Point, b: Point, p: Point) -> str:
    """Compute the dot product of the vectors from ``a`` to ``b`` and from ``a`` to ``p``."""
    return f"(({b[0]} - {a[0]}) * ({p[0]} - {a[0]}) + ({b[1]} - {a[1]}) * ({p[1]} - {a[1]}))"


def distance_to_segment(a: Point, b: Point, p: Point) -> str:
    """Compute the minimum distance from ``p`` to the segment, which may have zero length."""
    return f"""CASE WHEN {dot(a, b, p)} <= 0 THEN {length(a, p)}
                    WHEN {dot(b, a, p)} <= 0 THEN {length(b, p)}
                    ELSE try_divide(abs({cross(a, b, p)}), {length(a, b)}) END"""
