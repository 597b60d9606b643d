"""Helpers for building Spark SQL expression strings."""

from __future__ import annotations


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``, so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine_template: str) -> str:
    """Build an inclusive prefix scan over an integer array.

    ``combine_template`` combines ``{own}`` and ``{earlier}``, and must have zero as its identity element.
    Doubling the stride takes O(n log n) steps, whereas appending to an array would take O(n^2).
    """
    step = combine_template.format(
        own="own", earlier="coalesce(get(folded, slot - shiftleft(1, stride)), 0)"
    )
    strides = "sequence(0, int(log2(greatest(size(items) - 0.5D, 1))))"
    scan = f"aggregate({strides}, items, (folded, stride) -> transform(folded, (own, slot) -> {step}))"
    return let("items", values, scan)
