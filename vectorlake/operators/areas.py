"""Union of overlapping, self-crossing or adjoining polygon parts into valid polygons.

The segments of a shape are snapped to a fine grid and cut where they meet, until none crosses another one.  A piece stays if the
shape lies on just one side of it, which follows from the segments below it.  These steps are joins and aggregations over
segments.  What is left is the outline, and only that is put together by shape.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorlake.catalog import GEOM_DDL
from vectorlake.functions import geometry as geo
from vectorlake.functions.segments import ONE_CELL, meeting_pairs, ring_segments, segments_below, split_segments, touched_points
from vectorlake.session import checkpoint_counting, checkpoint_dir

GRID_BITS = 25  # of the shape's extent; products of grid coordinates are exact


def _snapped(shapes: DataFrame) -> DataFrame:
    """id, row (a number), geometry, the shape's grid (ox, oy, step), and ``_snapped``, the geometry in whole grid steps."""
    box = shapes.select("id", geo.bbox(F.col("geometry")).alias("b")).groupBy("id").agg(
        F.min("b.xmin").alias("ox"), F.min("b.ymin").alias("oy"), F.max("b.xmax").alias("_x"), F.max("b.ymax").alias("_y"))
    far = F.greatest(F.col("_x") - F.col("ox"), F.col("_y") - F.col("oy"), F.lit(1e-300))
    size = F.greatest(F.abs("_x"), F.abs("ox"), F.abs("_y"), F.abs("oy"))
    step = F.greatest(F.pow(F.lit(2.0), F.ceil(F.log2(far)) - GRID_BITS), size * 2.0**-51, F.lit(1e-300))
    gridded = shapes.select("id", "geometry").join(box.select("id", "ox", "oy", step.alias("step")), "id")
    return gridded.withColumn("row", F.monotonically_increasing_id()).withColumn("_snapped", geo.map_vertices(F.col("geometry"), lambda v: geo.point(
        F.rint((v["x"] - F.col("ox")) / F.col("step")), F.rint((v["y"] - F.col("oy")) / F.col("step")))))


def _gridded_segments(snapped: DataFrame) -> DataFrame:
    """The polygon segments of all rows of each shape, with one cell size for the shape."""
    own = ring_segments(snapped.select(F.struct("id", "row").alias("_key"), F.col("_snapped").alias("geometry")), "_key").select(
        "_key.id", F.xxhash64("_key.row", "part").alias("part"), "s").checkpoint()
    length = F.abs(F.col("s.bx") - F.col("s.ax")) + F.abs(F.col("s.by") - F.col("s.ay"))
    cells = own.groupBy("id").agg(F.when(F.count("*") > ONE_CELL, F.greatest(2 * F.avg(length), F.lit(2.0))).alias("cell"))
    return own.join(cells, "id").withColumns({"x0": F.lit(0.0), "y0": F.lit(0.0)})


def _odd_pieces(segments: DataFrame) -> DataFrame:
    """Each part's distinct pieces, from their lower left end on; a piece that a part has twice bounds nothing."""
    upward = "if(s.ax < s.bx or (s.ax = s.bx and s.ay < s.by), s, named_struct('ax', s.bx, 'ay', s.by, 'bx', s.ax, 'by', s.ay))"
    return (segments.selectExpr("id", "x0", "y0", "cell", "part", f"{upward} as s").groupBy("id", "x0", "y0", "cell", "part", "s").count()
            .filter("count % 2 = 1").selectExpr("id", "x0", "y0", "cell", "part", "s", "xxhash64(part, s) as uid"))


def _cut_points(pairs: DataFrame) -> DataFrame:
    """id, uid, x, y: inner points of segments where another one ends or, on the nearest grid point, crosses."""
    crossed = (pairs.filter("crosses").selectExpr(
        "id", "a", "b", "((b.s.ax - a.s.ax) * (b.s.by - b.s.ay) - (b.s.ay - a.s.ay) * (b.s.bx - b.s.ax))"
        " / ((a.s.bx - a.s.ax) * (b.s.by - b.s.ay) - (a.s.by - a.s.ay) * (b.s.bx - b.s.ax)) as share")
               .selectExpr("id", "rint(a.s.ax + share * (a.s.bx - a.s.ax)) as x", "rint(a.s.ay + share * (a.s.by - a.s.ay)) as y", "a", "b"))
    both = touched_points(pairs).unionByName(crossed).selectExpr("id", "x", "y", "explode(array(a, b)) as _s")
    return (both.filter("not (x = _s.s.ax and y = _s.s.ay) and not (x = _s.s.bx and y = _s.s.by)")
            .selectExpr("id", "_s.uid", "x", "y").distinct())


def outline_pieces(segments: DataFrame) -> DataFrame:
    """id and s: the pieces that bound the union of the parts, directed so that the union lies on their left.

    A part covers the points inside an odd number of its rings.  ``segments`` have whole-number coordinates.
    """
    pieces = _odd_pieces(segments).checkpoint()
    while True:  # ends: every cut adds one of finitely many grid points to a segment
        cuts, count = checkpoint_counting(_cut_points(meeting_pairs(pieces)), F.lit(True))
        if not count:
            break
        pieces = _odd_pieces(split_segments(pieces, cuts)).checkpoint()
    edges = pieces.selectExpr("id", "s as probe", "(s.ax + s.bx) / 2 as x", "(s.ay + s.by) / 2 as y").distinct()
    below = segments_below(edges, pieces.selectExpr("*", "0 as ring")).selectExpr("id", "probe", "part", "1 as below", "0 as own")
    sides = (below.unionByName(pieces.selectExpr("id", "s as probe", "part", "0 as below", "1 as own"))
             .groupBy("id", "probe", "part").agg(F.expr("sum(below) % 2 = 1 as low"), F.expr("(sum(below) + sum(own)) % 2 = 1 as high")))
    return (sides.groupBy("id", "probe").agg(F.expr("bool_or(low) as low"), F.expr("bool_or(high) as high")).filter("low <> high")
            .selectExpr("id", "if(high, probe, named_struct('ax', probe.bx, 'ay', probe.by, 'bx', probe.ax, 'by', probe.ay)) as s"))


def trace_rings(ax, ay, bx, by) -> list[np.ndarray]:
    """Simple closed rings (rows of start points, by index) from directed pieces with the inside on their left.

    Where several rings meet in a point, each turns as far to the left as it can; a ring that comes back to a point is cut there.
    """
    start, end = list(zip(ax, ay)), list(zip(bx, by))
    leaving = defaultdict(list)
    for k, point in enumerate(start):
        leaving[point].append(k)
    angle = np.arctan2(np.subtract(by, ay), np.subtract(bx, ax))
    unused, rings = np.ones(len(start), bool), []
    for first in range(len(start)):
        path: list[int] = []
        at: dict = {}
        k = first
        while unused[k]:
            unused[k] = False
            at[start[k]] = len(path)
            path.append(k)
            point = end[k]
            if point in at:  # a closed loop: set it apart
                cut = at[point]
                rings.append(np.array(path[cut:]))
                for gone in path[cut:]:
                    at.pop(start[gone], None)
                del path[cut:]
            options = [o for o in leaving[point] if unused[o]]
            if not options:
                break
            back = angle[k] + np.pi
            k = min(options, key=lambda o: (back - angle[o]) % (2 * np.pi) or 2 * np.pi)
    return rings


def nest_rings(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Polygons from simple rings (points as rows): counter-clockwise ones are shells, the others holes of the smallest shell around them."""
    def area(r: np.ndarray) -> float:
        x, y = (r - r[0]).T
        return float(x @ np.roll(y, -1) - y @ np.roll(x, -1)) / 2

    areas = [area(r) for r in rings]
    shells = sorted((k for k, a in enumerate(areas) if a > 0), key=lambda k: areas[k])
    boxes = {k: (rings[k].min(axis=0), rings[k].max(axis=0)) for k in shells}
    polygons = {k: [rings[k]] for k in shells}
    for hole in (k for k, a in enumerate(areas) if a < 0):
        x, y = (rings[hole][0] + rings[hole][1]) / 2
        for k in shells:
            low, high = boxes[k]
            if areas[k] > -areas[hole] and low[0] <= x <= high[0] and low[1] <= y <= high[1]:
                a, b = rings[k], np.roll(rings[k], -1, axis=0)
                spans = (a[:, 0] <= x) != (b[:, 0] <= x)
                a, b = a[spans], b[spans]
                if np.count_nonzero(a[:, 1] + (x - a[:, 0]) * (b[:, 1] - a[:, 1]) / (b[:, 0] - a[:, 0]) < y) % 2:
                    polygons[k].append(rings[hole])
                    break
    return list(polygons.values())


def _lists(sizes: list[int], values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), values)


def _whole_shapes(batches):
    """Tables that hold all rows of their ids, from batches in order of id."""
    held: list[pa.RecordBatch] = []
    for batch in (b for b in batches if len(b)):
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        earlier = np.flatnonzero(ids != ids[-1])
        cut = earlier[-1] + 1 if len(earlier) else 0
        if cut or held and held[-1].column(0)[0] != batch.column(0)[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _put_together(batches):
    """Geometries from outlines: pieces (id, ax, ay, bx, by) in order of id, with the coordinates x and y of their starts."""
    for table in _whole_shapes(batches):
        ids, *columns = (c.to_numpy() for c in table.columns)
        first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        parts, rings, sizes, points = [], [], [], [np.zeros((0, 2))]
        for low, high in zip(first, [*first[1:], len(ids)]):
            *pieces, x, y = (c[low:high] for c in columns)
            start = np.column_stack([x, y])
            polygons = nest_rings([start[r] for r in trace_rings(*(c.tolist() for c in pieces))])
            parts.append(len(polygons))
            rings += [len(polygon) for polygon in polygons]
            for ring in (r for polygon in polygons for r in polygon):
                sizes.append(len(ring) + 1)
                points += [ring, ring[:1]]
        x, y = np.concatenate(points).T
        vertices = pa.StructArray.from_arrays([pa.array(x), pa.array(y), pa.nulls(len(x), pa.float64())], ["x", "y", "z"])
        part = pa.StructArray.from_arrays([pa.array(np.full(len(rings), 2), pa.int32()), _lists(rings, _lists(sizes, vertices))], ["dim", "rings"])
        kinds = pa.array(["Polygon" if n == 1 else "MultiPolygon" for n in parts], pa.string())
        shapes = pa.StructArray.from_arrays([kinds, _lists(parts, part)], ["type", "parts"])
        yield pa.record_batch([table.column(0).take(pa.array(first)).combine_chunks(), shapes], names=["id", "geometry"])


def merged_areas(shapes: DataFrame) -> DataFrame:
    """id and geometry: one valid Polygon or MultiPolygon for each id of ``shapes`` (id, geometry), whose parts may stand in many rows.

    It covers the points that lie inside an odd number of rings of some part.  Vertices keep their coordinates; new ones, where
    segments cross, lie within 2^-25 of the extent.  Coordinates must be finite, and parts that aren't polygons don't count.
    A shape without any area gives a geometry without parts.
    """
    checkpoint_dir(shapes.sparkSession)
    gridded = _snapped(shapes).checkpoint()
    outline = outline_pieces(_gridded_segments(gridded))
    corners = gridded.select("id", F.explode(F.arrays_zip(geo.vertices(F.col("_snapped")).alias("g"), geo.vertices(F.col("geometry")).alias("v"))).alias("_v"))
    known = (corners.select("id", F.col("_v").getField("g").alias("g"), F.col("_v").getField("v").alias("v"))
             .groupBy("id", F.col("g.x").alias("ax"), F.col("g.y").alias("ay")).agg(F.min(F.struct("v.x", "v.y")).alias("_own")))
    placed = (outline.select("id", "s.*").join(known, ["id", "ax", "ay"], "left")
              .join(gridded.select("id", "ox", "oy", "step").distinct(), "id")
              .select("id", "ax", "ay", "bx", "by", F.coalesce("_own.x", F.col("ox") + F.col("ax") * F.col("step")).alias("x"),
                      F.coalesce("_own.y", F.col("oy") + F.col("ay") * F.col("step")).alias("y")))
    kind = shapes.schema["id"].dataType.simpleString()
    made = (placed.repartition("id").sortWithinPartitions("id")
            .mapInArrow(_put_together, f"id {kind}, geometry {GEOM_DDL}").checkpoint())
    return gridded.select("id").distinct().join(made, "id", "left").select("id", F.coalesce("geometry", _nothing()).alias("geometry"))


def _nothing() -> Column:
    return F.from_json(F.lit('{"type": "MultiPolygon", "parts": []}'), GEOM_DDL)
