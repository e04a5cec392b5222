"""Builders for hand-made geometries in the nested struct form."""

from __future__ import annotations

import math

from vectorlake.catalog import GEOM_DDL

FEATURE_DDL = f"id bigint, layer_id bigint, geometry {GEOM_DDL}, properties string"


def pt(x, y, z=None):
    return {"x": float(x), "y": float(y), "z": None if z is None else float(z)}


def ring(*xy):
    return [pt(*p) for p in xy]


def point(x, y, z=None):
    return {"type": "Point", "parts": [{"dim": 0, "rings": [[pt(x, y, z)]]}]}


def line(*xy):
    return {"type": "LineString", "parts": [{"dim": 1, "rings": [ring(*xy)]}]}


def polygon(*rings):
    return {"type": "Polygon", "parts": [{"dim": 2, "rings": [ring(*r) for r in rings]}]}


def multipolygon(*polys):
    return {"type": "MultiPolygon", "parts": [{"dim": 2, "rings": [ring(*r) for r in p]} for p in polys]}


SQUARE = [(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)]
HOLE = [(1, 1), (2, 1), (2, 2), (1, 2), (1, 1)]
BOWTIE = [(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]


def features_df(spark, rows):
    """rows: (id, layer_id, geometry dict or None, properties text or None)."""
    return spark.createDataFrame(rows, FEATURE_DDL)


def point_distance(p, a, b):
    """From point p to the segment a-b."""
    dx, dy = b[0] - a[0], b[1] - a[1]
    size = dx * dx + dy * dy
    share = min(1.0, max(0.0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / size)) if size else 0.0
    return math.hypot(p[0] - a[0] - share * dx, p[1] - a[1] - share * dy)
