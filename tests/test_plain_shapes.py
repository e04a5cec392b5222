"""The quick pass over polygons: it may only leave out valid ones."""

from __future__ import annotations

from vectorlake.catalog import GEOM_DDL
from vectorlake.operators.plain_shapes import doubtful_polygons


def _box(x, y, size):
    return [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]


def test_only_plainly_valid_polygons_are_left_out(spark):
    shapes = {
        "square": [[_box(0, 0, 9)]],
        "two holes": [[_box(0, 0, 9), _box(1, 1, 2), _box(5, 5, 2)]],
        "two parts": [[_box(0, 0, 2)], [_box(5, 5, 2)]],
        "part in the hole of another": [[_box(0, 0, 9), _box(1, 1, 7)], [_box(3, 3, 2)]],
        "crossing itself": [[[(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]]],
        "turning back": [[[(0, 0), (4, 0), (4, 4), (4, 1), (0, 0)]]],
        "hole outside": [[_box(0, 0, 2), _box(5, 5, 2)]],
        "hole in a hole": [[_box(0, 0, 9), _box(1, 1, 6), _box(2, 2, 2)]],
        "part inside another": [[_box(0, 0, 9)], [_box(3, 3, 2)]],
    }
    rows = [(name, ("MultiPolygon", [(2, [[(float(x), float(y), None) for x, y in r] for r in rings]) for rings in parts]))
            for name, parts in shapes.items()]
    found = doubtful_polygons(spark.createDataFrame(rows, f"id string, geometry {GEOM_DDL}").coalesce(1))
    # A part in the hole of another one is valid, but left to the full check.
    assert {r["id"] for r in found.collect()} == set(list(shapes)[3:])
