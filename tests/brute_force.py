"""Brute-force reference geometry, using exact rational arithmetic and algorithms independent of the library's.

The plane is decomposed into nodes, open subsegments and trapezoids, each lying entirely in a shape's interior,
boundary or exterior. One sample point from each is then located relative to every shape.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

INTERIOR, BOUNDARY, EXTERIOR = range(3)
COORDINATE_DEPTHS = {
    "Point": 0,
    "MultiPoint": 1,
    "LineString": 1,
    "MultiLineString": 2,
    "Polygon": 2,
    "MultiPolygon": 3,
}


def read_json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def read_geometry(value):
    """Return the geometry with only its type and 2D coordinates, or None if it is malformed."""
    if (
        not isinstance(value, dict)
        or not isinstance(value.get("type"), str)
        or value["type"] not in COORDINATE_DEPTHS
    ):
        return None
    geom_type = value["type"]

    def parse_coordinates(item, depth):
        if not isinstance(item, list) or not item:
            raise ValueError
        if depth == 0:
            if len(item) < 2 or any(
                type(number) not in (int, float) for number in item
            ):
                raise ValueError
            return [float(item[0]), float(item[1])]
        children = [parse_coordinates(child, depth - 1) for child in item]
        if depth == 1 and "Line" in geom_type and len(children) < 2:
            raise ValueError
        if (
            depth == 1
            and "Polygon" in geom_type
            and (len(children) < 4 or children[0] != children[-1])
        ):
            raise ValueError
        return children

    try:
        return {
            "type": geom_type,
            "coordinates": parse_coordinates(
                value.get("coordinates"), COORDINATE_DEPTHS[geom_type]
            ),
        }
    except ValueError:
        return None


def read_feature(value):
    if not isinstance(value, dict) or not isinstance(value.get("properties"), dict):
        return None
    geometry = read_geometry(value.get("geometry"))
    identifier = {"id": value["id"]} if "id" in value else {}
    return geometry and {
        "type": "Feature",
        **identifier,
        "properties": value["properties"],
        "geometry": geometry,
    }


def read_collection(value, key, read_element):
    if not isinstance(value, dict) or not isinstance(value.get(key), list):
        return None
    elements = [read_element(item) for item in value[key]]
    return elements if all(elements) else None


def turn(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def is_on_segment(point, a, b):
    return min(a, b) <= point <= max(a, b) and turn(a, b, point) == 0


def intersect_segments(first, second):
    """Return a set with the intersection point of two segments or the endpoints of their overlap, if any."""
    (a, b), (c, d) = first, second
    if max(a, b) < min(c, d) or max(c, d) < min(a, b):
        return set()
    if turn(a, b, c) * turn(a, b, d) < 0 and turn(c, d, a) * turn(c, d, b) < 0:
        t = turn(c, d, a) / (turn(c, d, a) - turn(c, d, b))
        return {(a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1]))}
    return {
        point
        for point in (a, b, c, d)
        if is_on_segment(point, a, b) and is_on_segment(point, c, d)
    }


def interpolate_y(segment, x):
    (x1, y1), (x2, y2) = segment
    return y1 + (x - x1) * (y2 - y1) / (x2 - x1)


def is_in_ring(point, ring):
    x, y = point
    return (
        sum(
            (a[0] > x) != (b[0] > x) and interpolate_y((a, b), x) > y
            for a, b in pairwise(ring)
        )
        % 2
        == 1
    )


def midpoint(a, b):
    return (a[0] + b[0]) / 2, (a[1] + b[1]) / 2


class Shape:
    def __init__(self, geometry):
        geom_type = geometry["type"]
        coordinates = geometry["coordinates"]
        members = coordinates if geom_type.startswith("Multi") else [coordinates]
        self.dimension = (
            2 if "Polygon" in geom_type else 1 if "Line" in geom_type else 0
        )
        members = [([[member]], [member], member)[self.dimension] for member in members]
        self.members = [
            [[(Fraction(p[0]), Fraction(p[1])) for p in path] for path in member]
            for member in members
        ]
        self.paths = [path for member in self.members for path in member]
        self.vertices = {point for path in self.paths for point in path}
        self.segments = [
            (a, b) for path in self.paths for a, b in pairwise(path) if a != b
        ]
        self.ends = Counter(
            endpoint for path in self.paths for endpoint in (path[0], path[-1])
        )
        xs, ys = zip(*self.vertices)
        self.box = tuple(map(float, (min(xs), min(ys), max(xs), max(ys))))

    def is_near(self, other, margin=0.0):
        return all(
            self.box[i] - margin <= other.box[i + 2]
            and other.box[i] - margin <= self.box[i + 2]
            for i in (0, 1)
        )

    def locate(self, point):
        if point in self.vertices or any(
            is_on_segment(point, a, b) for a, b in self.segments
        ):
            return BOUNDARY if self.dimension == 2 or self.ends[point] % 2 else INTERIOR
        return (
            INTERIOR if self.dimension == 2 and self.members_around(point) else EXTERIOR
        )

    def members_around(self, point):
        return sum(
            is_in_ring(point, shell)
            and not any(is_in_ring(point, hole) for hole in holes)
            for shell, *holes in self.members
        )


def extract_segments_and_nodes(*shapes):
    segments = [segment for shape in shapes for segment in shape.segments]
    nodes = set().union(
        *(shape.vertices for shape in shapes),
        *(intersect_segments(*pair) for pair in combinations(segments, 2)),
    )
    return segments, nodes


def decompose_into_trapezoids(segments, nodes):
    """Yield each trapezoid as (left x, right x, lower segment, upper segment, centre point, area)."""
    for left, right in pairwise(sorted({x for x, _ in nodes})):
        x = (left + right) / 2
        segments_by_y = {
            interpolate_y((a, b), x): (a, b)
            for a, b in segments
            if (a[0] > x) != (b[0] > x)
        }
        for low, high in pairwise(sorted(segments_by_y)):
            yield left, right, segments_by_y[low], segments_by_y[high], (
                x,
                (low + high) / 2,
            ), (right - left) * (high - low)


def matrix(a, b):
    segments, nodes = extract_segments_and_nodes(a, b)
    samples = [(0, node) for node in nodes]
    for segment in segments:
        samples += [
            (1, midpoint(*endpoints))
            for endpoints in pairwise(
                sorted(node for node in nodes if is_on_segment(node, *segment))
            )
        ]
    samples += [
        (2, point) for *_, point, _ in decompose_into_trapezoids(segments, nodes)
    ]
    cells = [-1] * 8 + [2]
    for dimension, point in samples:
        cell = 3 * a.locate(point) + b.locate(point)
        cells[cell] = max(cells[cell], dimension)
    return "".join("F012"[cell + 1] for cell in cells)


def is_intersecting(de9im):
    return de9im[:2] + de9im[3:5] != "FFFF"


def shared_area(a, b):
    trapezoids = decompose_into_trapezoids(*extract_segments_and_nodes(a, b))
    return float(
        sum(
            area
            for *_, point, area in trapezoids
            if a.members_around(point) and b.members_around(point)
        )
    )


def point_distance(point, shape):
    if shape.locate(point) != EXTERIOR:
        return 0.0
    squared_distances = [
        (point[0] - x) ** 2 + (point[1] - y) ** 2 for x, y in shape.vertices
    ]
    for a, b in shape.segments:
        dx, dy = b[0] - a[0], b[1] - a[1]
        if 0 < (point[0] - a[0]) * dx + (point[1] - a[1]) * dy < dx * dx + dy * dy:
            squared_distances.append(turn(a, b, point) ** 2 / (dx * dx + dy * dy))
    return math.sqrt(min(squared_distances))


def distance(a, b):
    if any(
        intersect_segments(segment_a, segment_b)
        for segment_a in a.segments
        for segment_b in b.segments
    ):
        return 0.0
    return min(
        point_distance(point, target)
        for source, target in ((a, b), (b, a))
        for point in source.vertices
    )


def is_valid(shape):
    rings = [[(a, b) for a, b in pairwise(path) if a != b] for path in shape.paths]
    if any(len(edges) < 3 for edges in rings):
        return False
    indexed_edges = [
        (ring_idx, edge_idx, edge)
        for ring_idx, edges in enumerate(rings)
        for edge_idx, edge in enumerate(edges)
    ]
    for (ring_i, edge_i, first), (ring_j, edge_j, second) in combinations(
        indexed_edges, 2
    ):
        may_touch = ring_i != ring_j or edge_j - edge_i in (1, len(rings[ring_i]) - 1)
        if len(intersect_segments(first, second)) > may_touch:
            return False
    trapezoids = list(decompose_into_trapezoids(*extract_segments_and_nodes(shape)))
    for shell, *holes in shape.members:
        depths = [
            is_in_ring(point, shell) - sum(is_in_ring(point, hole) for hole in holes)
            for *_, point, _ in trapezoids
        ]
        if min(depths) < 0 or not _is_connected(
            [trapezoid for trapezoid, depth in zip(trapezoids, depths) if depth]
        ):
            return False
    return all(shape.members_around(point) <= 1 for *_, point, _ in trapezoids)


def _is_connected(trapezoids):
    def are_adjacent(first, second):
        x = (
            first[1]
            if first[1] == second[0]
            else first[0] if first[0] == second[1] else None
        )
        return x is not None and max(
            interpolate_y(first[2], x), interpolate_y(second[2], x)
        ) < min(interpolate_y(first[3], x), interpolate_y(second[3], x))

    visited = trapezoids[:1]
    for current in visited:
        visited += [
            candidate
            for candidate in trapezoids
            if candidate not in visited and are_adjacent(current, candidate)
        ]
    return len(visited) == len(trapezoids)


def random_polygon(rng, size=6):
    """Generate a possibly invalid polygon on a small integer grid, where rings are likely to touch."""

    def random_ring(low, high):
        if rng.random() < 0.3:
            (x1, x2), (y1, y2) = (
                sorted(rng.sample(range(low, high + 1), 2)) for _ in "xy"
            )
            vertices = [[x1, y1], [x2, y1], [x2, y2], [x1, y2]][:: rng.choice((1, -1))]
        else:
            vertices = [
                [rng.randint(low, high), rng.randint(low, high)]
                for _ in range(rng.choice((3, 3, 3, 4, 5)))
            ]
        return vertices[:1] * rng.choice((0, 0, 0, 1)) + vertices + vertices[:1]

    def random_member():
        if rng.random() < 0.5:
            return [random_ring(0, size)]
        shell = (
            [[0, 0], [size, 0], [size, size], [0, size], [0, 0]]
            if rng.random() < 0.8
            else random_ring(0, size)
        )
        return [
            shell,
            *(
                random_ring(rng.randint(0, 1), size - rng.randint(0, 1))
                for _ in range(rng.choice((1, 1, 2)))
            ),
        ]

    if rng.random() < 0.6:
        return {"type": "Polygon", "coordinates": random_member()}
    return {
        "type": "MultiPolygon",
        "coordinates": [random_member() for _ in range(rng.randint(1, 2))],
    }


def random_geometry(rng, size=6):
    """Generate a valid geometry of any type on a small integer grid, where shared points and segments are common."""

    def random_points(min_count, max_count):
        return [
            [rng.randint(0, size), rng.randint(0, size)]
            for _ in range(rng.randint(min_count, max_count))
        ]

    def random_line():
        path = random_points(1, 4)
        return path + path[:1] if len(path) == 1 or rng.random() < 0.2 else path

    geom_type = rng.choice(
        [
            "Point",
            "MultiPoint",
            "LineString",
            "LineString",
            "MultiLineString",
            "MultiLineString",
            *[None] * 5,
        ]
    )
    if geom_type is None:
        while not is_valid(Shape(polygon := random_polygon(rng, size))):
            pass
        return polygon
    coordinates = {
        "Point": random_points(1, 1)[0],
        "MultiPoint": random_points(1, 4),
        "LineString": random_line(),
    }
    return {
        "type": geom_type,
        "coordinates": coordinates.get(geom_type)
        or [random_line() for _ in range(rng.randint(1, 3))],
    }


def transform_geometry(geometry, transform):
    """Return a copy of the geometry with ``transform(x, y)`` applied to every position."""

    def apply(item):
        return (
            [apply(child) for child in item]
            if isinstance(item[0], list)
            else list(transform(*item))
        )

    return {"type": geometry["type"], "coordinates": apply(geometry["coordinates"])}
