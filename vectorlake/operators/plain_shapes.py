"""A quick pass over polygons of few segments that tells which ones are valid beyond doubt.

It looks at whole column batches with numpy.  Shapes with rings that touch, cross or lie wrongly to each other, and those of many
segments, are left for the joins in ``validity``, which find the reason.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vectorlake.catalog import GEOM_DDL

FEW = 256            # segments of a shape that are compared pair by pair here
PAIRS_AT_ONCE = 2_000_000


def _turn(ax, ay, bx, by, x, y):
    return np.sign((bx - ax) * (y - ay) - (by - ay) * (x - ax))


def _within_groups(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each k, the numbers from ``first[k]`` on, ``count[k]`` of them, next to k itself."""
    owner = np.repeat(np.arange(len(count)), count)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + first[owner]


def _touching(shape, ring, s) -> np.ndarray:
    """Numbers of the shapes in which two segments share more than the vertex between neighbours."""
    ax, ay, bx, by = s
    last = np.searchsorted(shape, shape, side="right")
    i, j = _within_groups(np.arange(len(shape)) + 1, last - np.arange(len(shape)) - 1)
    low_x, high_x, low_y, high_y = np.minimum(ax, bx), np.maximum(ax, bx), np.minimum(ay, by), np.maximum(ay, by)
    near = (low_x[i] <= high_x[j]) & (low_x[j] <= high_x[i]) & (low_y[i] <= high_y[j]) & (low_y[j] <= high_y[i])
    i, j = i[near], j[near]
    ends = [_turn(ax[p], ay[p], bx[p], by[p], x[q], y[q]) for p, q in ((i, j), (j, i)) for x, y in ((ax, ay), (bx, by))]
    meet = (ends[0] * ends[1] < 1) & (ends[2] * ends[3] < 1)
    start, stop = np.searchsorted(ring, ring), np.searchsorted(ring, ring, side="right")
    follows = (ring[i] == ring[j]) & ((j == i + 1) | ((i == start[i]) & (j == stop[i] - 1)))
    # Neighbours may only turn back on themselves.
    back = (bx[i] - ax[i]) * (bx[j] - ax[j]) + (by[i] - ay[i]) * (by[j] - ay[j]) <= 0
    flat = (ends[0] == 0) & (ends[1] == 0)
    return shape[i[meet & (~follows | (flat & back))]]


def _misplaced(shape, part, ring, s) -> np.ndarray:
    """Numbers of the shapes with a hole outside its shell or in another hole, or with a part inside another one; no rings touch."""
    ax, ay, bx, by = s
    firsts = np.flatnonzero(np.append(True, ring[1:] != ring[:-1])) if len(ring) else np.zeros(0, int)
    begin, end = np.searchsorted(shape, shape[firsts]), np.searchsorted(shape, shape[firsts], side="right")
    several = np.flatnonzero(ring[begin] != ring[end - 1])
    firsts, begin, end = firsts[several], begin[several], end[several]
    owner, k = _within_groups(begin, end - begin)
    other = ring[k] != ring[firsts[owner]]
    owner, k = owner[other], k[other]
    x, y = ax[firsts[owner]], ay[firsts[owner]]
    below = ((x >= np.minimum(ax[k], bx[k])) & (x < np.maximum(ax[k], bx[k]))
             & (_turn(ax[k], ay[k], bx[k], by[k], x, y) * np.sign(bx[k] - ax[k]) > 0))
    new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (ring[k[1:]] != ring[k[:-1]]))) if len(k) else np.zeros(0, int)
    inside = np.add.reduceat(below.astype(int), new) % 2 == 1 if len(k) else np.zeros(0, bool)
    mine, theirs = firsts[owner[new]], k[new]
    shell_of = ring[np.searchsorted(part, part)]
    hole_in_own_shell = (part[mine] == part[theirs]) & (ring[theirs] == shell_of[theirs])
    return shape[mine[inside != hole_in_own_shell]]


def _doubtful(batches):
    for batch in batches:
        geometry = batch.column(1)
        parts = geometry.field(1)
        rings = parts.values.field(1)
        vertices = rings.values.values
        x, y = (vertices.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        part_ends, ring_ends, ends = parts.offsets.to_numpy(), rings.offsets.to_numpy(), rings.values.offsets.to_numpy()
        # Segments with the numbers of their ring, part and shape; the step from one ring to the next is none.
        ring = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        at = np.arange(ends[0], ends[-1] - 1) if len(ring) else np.zeros(0, int)
        at = at[(ring[1:] == ring[:-1]) & ((x[at] != x[at + 1]) | (y[at] != y[at + 1]))]
        ring = ring[at - ends[0]]
        part = np.searchsorted(ring_ends, ring, side="right") - 1
        shape = np.searchsorted(part_ends, part, side="right") - 1
        size = np.bincount(shape, minlength=len(batch))
        doubtful = size > FEW
        cuts = np.searchsorted(np.cumsum(np.where(doubtful, 0, size * size)), np.arange(0, (size * size)[~doubtful].sum() + 1, PAIRS_AT_ONCE))
        for low, high in zip(cuts, [*cuts[1:], len(batch)]):
            own = np.flatnonzero((shape >= low) & (shape < high) & ~doubtful[shape])
            s = [v[at[own] + k] for k in (0, 1) for v in (x, y)]
            doubtful[_touching(shape[own], ring[own], s)] = True
            doubtful[_misplaced(shape[own], part[own], ring[own], s)] = True
        yield batch.filter(pa.array(doubtful))


def doubtful_polygons(polygons: DataFrame) -> DataFrame:
    """The rows of ``polygons`` (id, geometry) that may be invalid.

    The geometries are Polygons and MultiPolygons with finite coordinates and closed rings.
    """
    return polygons.select("id", "geometry").mapInArrow(_doubtful, f"id {polygons.schema['id'].dataType.simpleString()}, geometry {GEOM_DDL}")
