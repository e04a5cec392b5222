"""OGC validity of stored geometries, as joins over their ring segments.

Rules on single rings are column expressions.  Crossings come from a join of the segments that share a grid cell, so one ring of any
length is the work of many tasks.  How rings lie to each other follows from counting the segments below points of them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorlake import catalog
from vectorlake.functions import geometry as geo
from vectorlake.functions.segments import meeting_pairs, ring_segments, segments_below, split_segments, touched_points
from vectorlake.operators.plain_shapes import doubtful_polygons
from vectorlake.session import checkpoint_dir

# In the order in which they are reported.
REASONS = ["non_finite", "too_few_points", "ring_not_closed", "self_intersection", "hole_outside_shell", "nested_holes",
           "disconnected_interior", "overlapping_parts"]


def _reason_of_rings(g: Column) -> Column:
    """The first rule that single lines and rings break, or null."""
    def few(p: Column, r: Column) -> Column:
        steps = F.filter(r, lambda v, i: (v["x"] != F.get(r, i - 1)["x"]) | (v["y"] != F.get(r, i - 1)["y"]))  # no repeated vertices
        return F.when(p["dim"] == 1, F.size(steps) < 1).when(p["dim"] == 2, F.size(steps) < 3).otherwise(False)

    def open_ring(p: Column, r: Column) -> Column:
        first, last = F.try_element_at(r, F.lit(1)), F.try_element_at(r, F.lit(-1))
        return (p["dim"] == 2) & ((first["x"] != last["x"]) | (first["y"] != last["y"]))

    return (F.when(~geo.all_finite(g), "non_finite")
            .when(F.exists(g["parts"], lambda p: F.exists(p["rings"], lambda r: few(p, r))), "too_few_points")
            .when(F.exists(g["parts"], lambda p: F.exists(p["rings"], lambda r: open_ring(p, r))), "ring_not_closed"))


def _reason_of_pair() -> Column:
    """What a pair of meeting segments breaks by itself."""
    a, b = F.col("a"), F.col("b")
    gap = F.abs(a["seq"] - b["seq"])
    neighbours = (gap == 1) | (gap == a["n"] - 1)
    shared = F.col("crosses") | F.col("overlaps")
    return (F.when(a["part"] != b["part"], F.when(shared & F.col("_one"), "overlapping_parts"))
            .when(a["ring"] != b["ring"], F.when(shared, "self_intersection"))
            .when(~neighbours | F.col("overlaps"), "self_intersection"))


def _touch_cycles(touches: pd.DataFrame) -> pd.DataFrame:
    """The shape's id if rings of one part touch in a circle, which cuts the part's inside in two."""
    home: dict = {}

    def root(node):
        while home.setdefault(node, node) != node:
            home[node] = node = home[home[node]]
        return node

    for ring, x, y in touches[["ring", "x", "y"]].itertuples(index=False):
        a, b = root(ring), root((x, y))
        if a == b:
            return touches[["id"]].head(1)
        home[a] = b
    return touches[["id"]].head(0)


def _reasons_of_rings_together(segments: DataFrame, pairs: DataFrame) -> DataFrame:
    """id and reason from how the rings of a shape lie to each other; no two segments cross or share a piece."""
    touches = touched_points(pairs.filter("a.part <> b.part or a.ring <> b.ring"))
    sides = [touches.select("id", F.col(f"{of}.uid").alias("uid"), "x", "y") for of in "ab"]
    pieces = split_segments(segments, sides[0].unionByName(sides[1])).checkpoint()
    probes = pieces.select("id", "_one", F.struct("uid", "s").alias("probe"), F.col("part").alias("own_part"), F.col("ring").alias("own_ring"),
                           ((F.col("s.ax") + F.col("s.bx")) / 2).alias("x"), ((F.col("s.ay") + F.col("s.by")) / 2).alias("y"))
    below = segments_below(probes, segments).filter("part <> own_part or ring <> own_ring")
    own = ["id", "_one", "own_part", "own_ring"]
    counted = below.groupBy(*own, "probe", "part", "ring").agg(F.count("*").alias("n")).checkpoint()
    # Parts: a point of one part inside another one.
    parts = (counted.filter("part <> own_part and _one").groupBy(*own, "probe", "part").agg(F.sum("n").alias("n")).filter("n % 2 = 1")
             .select("id", F.lit("overlapping_parts").alias("reason")))
    # Rings of one part: how many of a ring's pieces lie inside another ring.
    total = probes.groupBy(*own).agg(F.count("*").alias("total"))
    rings = segments.select("id", "part", "ring").distinct()
    inside = (counted.filter("part = own_part and n % 2 = 1").groupBy("id", "own_part", "own_ring", "ring").agg(F.count("*").alias("inside")))
    lying = (total.join(rings.select("id", F.col("part").alias("own_part"), "ring"), ["id", "own_part"]).filter("own_ring > 0 and ring <> own_ring")
             .join(inside, ["id", "own_part", "own_ring", "ring"], "left").withColumn("inside", F.coalesce("inside", F.lit(0))))
    reason = (F.when((F.col("inside") > 0) & (F.col("inside") < F.col("total")), "self_intersection")
              .when((F.col("ring") == 0) & (F.col("inside") == 0), "hole_outside_shell")
              .when((F.col("ring") > 0) & (F.col("inside") > 0), "nested_holes"))
    holes = lying.select("id", reason.alias("reason")).filter("reason is not null")
    links = touches.filter("a.part = b.part").select("id", F.col("a.part").alias("part"), "x", "y", F.array("a.ring", "b.ring").alias("_r"))
    circles = (links.select("id", "part", "x", "y", F.explode("_r").alias("ring")).distinct().groupBy("id", "part")
               .applyInPandas(lambda t: _touch_cycles(t), segments.select("id").schema)
               .select("id", F.lit("disconnected_interior").alias("reason")))
    return parts.unionByName(holes).unionByName(circles)


def invalid_reasons(shapes: DataFrame) -> DataFrame:
    """id and reason of every invalid geometry of ``shapes`` (id, geometry), each id once; null and empty ones are valid.

    The parts of a GeometryCollection may overlap.
    """
    checkpoint_dir(shapes.sparkSession)
    g = F.col("geometry")
    simple = shapes.filter(g.isNotNull()).select("id", "geometry", _reason_of_rings(g).alias("reason"))
    polygons = simple.filter(F.col("reason").isNull() & F.exists(g["parts"], lambda p: p["dim"] == 2)).select("id", "geometry")
    plain = g["type"].isin("Polygon", "MultiPolygon") & F.forall(g["parts"], lambda p: p["dim"] == 2)
    open_shapes = doubtful_polygons(polygons.filter(plain)).unionByName(polygons.filter(~plain))
    segments = ring_segments(open_shapes).checkpoint()
    several = F.aggregate(g["parts"], F.lit(0), lambda n, p: n + F.size(p["rings"])) > 1
    simple = simple.select("id", "reason", (g["type"] != "GeometryCollection").alias("_one"), several.alias("_several")).checkpoint()
    kinds = simple.filter("reason is null").select("id", "_one", "_several")
    pairs = meeting_pairs(segments)
    # Neighbours in a ring share an end and nothing else: no need to carry them on.
    apart = pairs.filter("a.part <> b.part or a.ring <> b.ring or overlaps or (abs(a.seq - b.seq) <> 1 and abs(a.seq - b.seq) <> a.n - 1)")
    marked = apart.join(kinds, "id").withColumn("reason", _reason_of_pair()).checkpoint()
    crossing = marked.filter("reason is not null").select("id", "reason").distinct()
    open_ones = kinds.filter("_several").join(crossing.filter("reason = 'self_intersection'"), "id", "left_anti").select("id", "_one")
    together = _reasons_of_rings_together(segments.join(open_ones, "id").checkpoint(), marked.filter("reason is null"))
    order = F.array_position(F.array(*[F.lit(r) for r in REASONS]), F.col("reason"))
    return (simple.filter("reason is not null").select("id", "reason").unionByName(crossing).unionByName(together)
            .groupBy("id").agg(F.min_by("reason", order).alias("reason")))


def invalid_geometries(features: DataFrame) -> DataFrame:
    """Distinct features with an invalid geometry, and the first reason that applies: id, layer_id, geometry_type, reason."""
    own = catalog.distinct_rows(features.select("id", "layer_id", "geometry"), "id")
    return own.select("id", "layer_id", F.col("geometry.type").alias("geometry_type")).join(invalid_reasons(own), "id")
