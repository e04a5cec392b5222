"""Geometry column expressions evaluated in the JVM with higher-order functions.

A geometry is ``struct<type, parts: array<struct<dim, rings: array<array<struct<x, y, z>>>>>>``:
dim 0 is a point part, 1 a line, 2 a polygon whose ring 0 is the shell and the
other rings holes.  No part means an empty geometry and NULL a missing one.
Every function here returns a Column, so Catalyst prunes and pushes down around
it and no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def is_finite(c: Column) -> Column:
    """True for a finite double, false for NaN and infinities, NULL for NULL."""
    return ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def vertex_finite(v: Column) -> Column:
    return F.coalesce(is_finite(v["x"]) & is_finite(v["y"]), F.lit(False))


def rings(g: Column) -> Column:
    """All rings and line strings of all parts, as one array."""
    return F.flatten(F.transform(g["parts"], lambda p: p["rings"]))


def vertices(g: Column) -> Column:
    """All vertices of all parts and rings, in order."""
    return F.flatten(rings(g))


def finite_vertices(g: Column) -> Column:
    return F.filter(vertices(g), vertex_finite)


def all_finite(g: Column) -> Column:
    """True when every vertex has finite x and y (vacuously true when empty)."""
    return F.forall(vertices(g), vertex_finite)


def vertex_count(g: Column) -> Column:
    return F.coalesce(F.aggregate(F.transform(rings(g), F.size), F.lit(0).cast("long"), lambda a, n: a + n),
                      F.lit(0).cast("long"))


def bbox(g: Column) -> Column:
    """struct<xmin, ymin, xmax, ymax> over finite vertices; NULL fields when none."""
    pts = finite_vertices(g)
    xs = F.transform(pts, lambda v: v["x"])
    ys = F.transform(pts, lambda v: v["y"])
    return F.struct(F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
                    F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"))


def _ring_signed_area(r: Column) -> Column:
    """Shoelace signed area of a ring, closing it implicitly; vertices are taken
    relative to the first one to limit cancellation on large coordinates."""
    n = F.size(r)
    o = r[0]
    terms = F.aggregate(
        F.sequence(F.lit(0), n - 1), F.lit(0.0),
        lambda acc, i: acc
        + (r[i]["x"] - o["x"]) * (r[(i + 1) % n]["y"] - o["y"])
        - (r[(i + 1) % n]["x"] - o["x"]) * (r[i]["y"] - o["y"]))
    return F.when(n >= 3, terms / 2.0).otherwise(F.lit(0.0))


def _ring_length(r: Column) -> Column:
    n = F.size(r)
    total = F.aggregate(
        F.sequence(F.lit(1), n - 1), F.lit(0.0),
        lambda acc, i: acc + F.hypot(r[i]["x"] - r[i - 1]["x"], r[i]["y"] - r[i - 1]["y"]))
    return F.when(n >= 2, total).otherwise(F.lit(0.0))


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda a, b: a + b)


def planar_area(g: Column) -> Column:
    """Polygon area with holes subtracted, summed over polygon parts; 0 for
    points, lines and empty geometry; NULL for NULL or non-finite geometry."""
    part_areas = F.transform(
        F.filter(g["parts"], lambda p: p["dim"] == 2),
        lambda p: F.when(F.size(p["rings"]) == 0, F.lit(0.0)).otherwise(
            F.abs(_ring_signed_area(p["rings"][0]))
            - _sum(F.transform(F.slice(p["rings"], 2, 1 << 30), lambda r: F.abs(_ring_signed_area(r))))))
    return F.when(g.isNull() | ~all_finite(g), F.lit(None).cast("double")).otherwise(_sum(part_areas))


def planar_length(g: Column) -> Column:
    """Sum of segment lengths of every line part and polygon ring."""
    lens = F.transform(
        F.filter(g["parts"], lambda p: p["dim"] >= 1),
        lambda p: _sum(F.transform(p["rings"], _ring_length)))
    return F.when(g.isNull() | ~all_finite(g), F.lit(None).cast("double")).otherwise(_sum(lens))


def map_vertices(g: Column, fn) -> Column:
    """Apply ``fn(vertex) -> struct<x, y, z>`` to every vertex, keeping structure."""
    return F.when(g.isNull(), g).otherwise(F.struct(
        g["type"].alias("type"),
        F.transform(g["parts"], lambda p: F.struct(
            p["dim"].alias("dim"),
            F.transform(p["rings"], lambda r: F.transform(r, fn)).alias("rings"))).alias("parts")))


def point(x: Column, y: Column, z: Column | None = None) -> Column:
    return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"),
                    (z if z is not None else F.lit(None)).cast("double").alias("z"))


def force_2d(g: Column) -> Column:
    """The same geometry with every z set to NULL."""
    return map_vertices(g, lambda v: point(v["x"], v["y"]))


def make_point(x: Column, y: Column) -> Column:
    """A 2D Point geometry."""
    return F.struct(F.lit("Point").alias("type"),
                    F.array(F.struct(F.lit(0).alias("dim"),
                                     F.array(F.array(point(x, y))).alias("rings"))).alias("parts"))


def make_linestring(points: Column) -> Column:
    """A LineString through an array of struct<x, y, z>."""
    return F.struct(F.lit("LineString").alias("type"),
                    F.array(F.struct(F.lit(1).alias("dim"), F.array(points).alias("rings"))).alias("parts"))


def is_empty(g: Column) -> Column:
    return g.isNotNull() & (F.coalesce(F.size(g["parts"]), F.lit(0)) <= 0)


def point_in_ring_crossings(px: Column, py: Column, r: Column) -> Column:
    """Number of ring edges a rightward ray from (px, py) crosses (even-odd rule)."""
    n = F.size(r)

    def crosses(i):
        a = r[i]
        b = r[(i + 1) % n]
        straddles = (a["y"] > py) != (b["y"] > py)
        x_at = a["x"] + (py - a["y"]) * (b["x"] - a["x"]) / (b["y"] - a["y"])
        return F.when(straddles & (px < x_at), 1).otherwise(0)

    return F.when(n >= 3, F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), lambda acc, i: acc + crosses(i))) \
        .otherwise(F.lit(0))


def _ring_moments(r: Column, o: Column) -> Column:
    """struct<a, mx, my>: signed area and first moments of a ring about ``o``."""
    n = F.size(r)

    def step(acc, i):
        p, q = r[i], r[(i + 1) % n]
        px, py = p["x"] - o["x"], p["y"] - o["y"]
        qx, qy = q["x"] - o["x"], q["y"] - o["y"]
        cross = px * qy - qx * py
        return F.struct((acc["a"] + cross / 2).alias("a"), (acc["mx"] + (px + qx) * cross / 6).alias("mx"),
                        (acc["my"] + (py + qy) * cross / 6).alias("my"))

    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    return F.when(n >= 3, F.aggregate(F.sequence(F.lit(0), n - 1), zero, step)).otherwise(zero)


def _segment_moments(r: Column, o: Column) -> Column:
    """struct<l, mx, my>: length and length-weighted midpoint sums about ``o``."""
    n = F.size(r)

    def step(acc, i):
        p, q = r[i - 1], r[i]
        seg = F.hypot(q["x"] - p["x"], q["y"] - p["y"])
        return F.struct((acc["l"] + seg).alias("l"),
                        (acc["mx"] + seg * ((p["x"] + q["x"]) / 2 - o["x"])).alias("mx"),
                        (acc["my"] + seg * ((p["y"] + q["y"]) / 2 - o["y"])).alias("my"))

    zero = F.struct(F.lit(0.0).alias("l"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    return F.when(n >= 2, F.aggregate(F.sequence(F.lit(1), n - 1), zero, step)).otherwise(zero)


def centroid_moments(g: Column, o: Column) -> Column:
    """struct of the sums a centroid needs, each computed once: polygon area and
    moments (holes subtracted), line length and moments, vertex count and sums,
    all about the origin ``o``; plus ``ok`` (non-null, non-empty, finite)."""
    verts = vertices(g)

    def part_moments(p):
        def signed(k, r):
            m = _ring_moments(r, o)
            sign = F.signum(m["a"])
            s = F.when(k == 0, sign).otherwise(-sign)
            return F.struct((m["a"] * s).alias("a"), (m["mx"] * s).alias("mx"), (m["my"] * s).alias("my"))
        return F.transform(p["rings"], lambda r, k: signed(k, r))

    def add3(x, y, z):
        return lambda acc, m: F.struct((acc[x] + m[x]).alias(x), (acc[y] + m[y]).alias(y), (acc[z] + m[z]).alias(z))

    ring_moms = F.flatten(F.transform(F.filter(g["parts"], lambda p: p["dim"] == 2), part_moments))
    zero_a = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    area = F.aggregate(ring_moms, zero_a, add3("a", "mx", "my"))
    line_rings = F.flatten(F.transform(F.filter(g["parts"], lambda p: p["dim"] >= 1), lambda p: p["rings"]))
    zero_l = F.struct(F.lit(0.0).alias("l"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    seg = F.aggregate(F.transform(line_rings, lambda r: _segment_moments(r, o)), zero_l, add3("l", "mx", "my"))
    zero_v = F.struct(F.lit(0.0).alias("n"), F.lit(0.0).alias("sx"), F.lit(0.0).alias("sy"))
    vsum = F.aggregate(verts, zero_v, lambda acc, v: F.struct(
        (acc["n"] + 1).alias("n"), (acc["sx"] + (v["x"] - o["x"])).alias("sx"),
        (acc["sy"] + (v["y"] - o["y"])).alias("sy")))
    ok = g.isNotNull() & (F.coalesce(F.size(verts), F.lit(0)) > 0) & all_finite(g)
    return F.struct(area.alias("area"), seg.alias("seg"), vsum.alias("v"), ok.alias("ok"))


def centroid_from_moments(m: Column, o: Column) -> Column:
    area, seg, v = m["area"], m["seg"], m["v"]
    x = (F.when(area["a"] > 0, o["x"] + area["mx"] / area["a"])
         .when(seg["l"] > 0, o["x"] + seg["mx"] / seg["l"])
         .otherwise(o["x"] + v["sx"] / v["n"]))
    y = (F.when(area["a"] > 0, o["y"] + area["my"] / area["a"])
         .when(seg["l"] > 0, o["y"] + seg["my"] / seg["l"])
         .otherwise(o["y"] + v["sy"] / v["n"]))
    return F.when(m["ok"], F.struct(x.alias("x"), y.alias("y"))) \
        .otherwise(F.struct(F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("y")))


def with_centroid(df, geometry: str = "geometry", name: str = "centroid"):
    """Add ``name``: area-weighted centroid of polygon parts (holes subtracted);
    else the length-weighted mean of segment midpoints; else the vertex mean;
    NULL for NULL, empty or non-finite geometry.

    Three projections: the origin vertex, then the moment sums, then the
    centroid, so each sum is computed once per row and lambdas only read
    plain columns.
    """
    staged = df.withColumn("_origin", try_first_vertex(F.col(geometry)))
    staged = staged.withColumn("_moments", centroid_moments(F.col(geometry), F.col("_origin")))
    return staged.withColumn(name, centroid_from_moments(F.col("_moments"), F.col("_origin"))) \
        .drop("_origin", "_moments")


def try_first_vertex(g: Column) -> Column:
    return F.try_element_at(vertices(g), F.lit(1))


# -- segment predicates for spatial joins ------------------------------------------------
SEGMENT_DDL = "array<struct<ax:double,ay:double,bx:double,by:double>>"


def segments(g: Column, min_dim: int = 1) -> Column:
    """All segments (ax, ay, bx, by) of line parts and polygon rings with dim >= min_dim."""
    rs = F.flatten(F.transform(F.filter(g["parts"], lambda p: p["dim"] >= min_dim), lambda p: p["rings"]))
    return F.flatten(F.transform(rs, lambda r: F.transform(
        F.filter(F.sequence(F.lit(0), F.size(r) - 2), lambda i: F.size(r) >= 2),
        lambda i: F.struct(r[i]["x"].alias("ax"), r[i]["y"].alias("ay"),
                           r[i + 1]["x"].alias("bx"), r[i + 1]["y"].alias("by")))))


def _cross(ox, oy, ax, ay, bx, by):
    return (ax - ox) * (by - oy) - (ay - oy) * (bx - ox)


def point_on_segment(px: Column, py: Column, s: Column) -> Column:
    return ((_cross(s["ax"], s["ay"], s["bx"], s["by"], px, py) == 0)
            & (px >= F.least(s["ax"], s["bx"])) & (px <= F.greatest(s["ax"], s["bx"]))
            & (py >= F.least(s["ay"], s["by"])) & (py <= F.greatest(s["ay"], s["by"])))


def crossings(px: Column, py: Column, segs: Column) -> Column:
    """Number of segments a rightward ray from (px, py) crosses."""
    def hit(s):
        straddles = (s["ay"] > py) != (s["by"] > py)
        x_at = s["ax"] + (py - s["ay"]) * (s["bx"] - s["ax"]) / (s["by"] - s["ay"])
        return F.when(straddles & (px < x_at), 1).otherwise(0)
    return F.aggregate(segs, F.lit(0), lambda acc, s: acc + hit(s))


def point_in_area(px: Column, py: Column, polygon_segs: Column) -> Column:
    """Strictly inside the area bounded by polygon ring segments (even-odd rule):
    on a boundary segment counts as outside."""
    on_edge = F.exists(polygon_segs, lambda s: point_on_segment(px, py, s))
    return ~on_edge & (crossings(px, py, polygon_segs) % 2 == 1)


def _point_segment_distance(px, py, s):
    dx, dy = s["bx"] - s["ax"], s["by"] - s["ay"]
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((px - s["ax"]) * dx + (py - s["ay"]) * dy) / len2))) \
        .otherwise(F.lit(0.0))
    return F.hypot(px - (s["ax"] + t * dx), py - (s["ay"] + t * dy))


def _segments_touch(s: Column, t: Column) -> Column:
    d1 = _cross(s["ax"], s["ay"], s["bx"], s["by"], t["ax"], t["ay"])
    d2 = _cross(s["ax"], s["ay"], s["bx"], s["by"], t["bx"], t["by"])
    d3 = _cross(t["ax"], t["ay"], t["bx"], t["by"], s["ax"], s["ay"])
    d4 = _cross(t["ax"], t["ay"], t["bx"], t["by"], s["bx"], s["by"])
    proper = (d1 * d2 < 0) & (d3 * d4 < 0)
    return (proper | point_on_segment(t["ax"], t["ay"], s) | point_on_segment(t["bx"], t["by"], s)
            | point_on_segment(s["ax"], s["ay"], t) | point_on_segment(s["bx"], s["by"], t))


def segment_distance(s: Column, t: Column) -> Column:
    """Euclidean distance between two segments (0 when they meet)."""
    d = F.least(_point_segment_distance(s["ax"], s["ay"], t), _point_segment_distance(s["bx"], s["by"], t),
                _point_segment_distance(t["ax"], t["ay"], s), _point_segment_distance(t["bx"], t["by"], s))
    return F.when(_segments_touch(s, t), F.lit(0.0)).otherwise(d)


def part_anchors(g: Column) -> Column:
    """First vertex of every part (one point per polygon or line part)."""
    return F.transform(F.filter(g["parts"], lambda p: F.size(p["rings"]) > 0),
                       lambda p: p["rings"][0][0])
