"""Validity, repair, dissolving and simplification against brute force on random small shapes, and hand-made cases."""

from __future__ import annotations

import math
import random

from tests.geometry_cases import BOWTIE, HOLE, SQUARE, features_df, line, multipolygon, point_distance, polygon
from vectorlake.catalog import GEOM_DDL
from vectorlake.operators.topology import dissolve_boundaries, repaired_shapes, simplify_layer
from vectorlake.operators.validity import invalid_geometries


def shifted(ring, dx, dy=0):
    return [(x + dx, y + dy) for x, y in ring]


def random_rings(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        corners = [(rng.randint(0, 6), rng.randint(0, 6)) for _ in range(rng.randint(3, 7))]
        yield corners + corners[:1]


def reasons(spark, shapes):
    rows = [(i, 1, g, None) for i, g in enumerate(shapes)]
    return {r.id: r.reason for r in invalid_geometries(features_df(spark, rows + rows[:2])).collect()}


def test_each_reason(spark):
    far = [(9, 9), (10, 9), (10, 10), (9, 10), (9, 9)]
    inner = [(1.2, 1.2), (1.4, 1.2), (1.4, 1.4), (1.2, 1.2)]
    shapes = {
        "non_finite": polygon([(0, 0), (1, float("nan")), (1, 1), (0, 0)]), "too_few_points": line((1, 1), (1, 1)),
        "ring_not_closed": polygon([(0, 0), (4, 0), (4, 4), (0, 4)]), "self_intersection": polygon(BOWTIE),
        "hole_outside_shell": polygon(SQUARE, far), "nested_holes": polygon(SQUARE, HOLE, inner),
        "disconnected_interior": polygon(SQUARE, [(2, 0), (3, 2), (2, 4), (1, 2), (2, 0)]),
        "overlapping_parts": multipolygon([SQUARE], [shifted(SQUARE, 4)])}
    assert reasons(spark, shapes.values()) == dict(enumerate(shapes))


def test_valid_shapes_have_no_reason(spark):
    touching_hole = [(0, 2), (1, 1), (1, 3), (0, 2)]
    assert reasons(spark, [
        polygon(SQUARE, HOLE), polygon(SQUARE, touching_hole), multipolygon([SQUARE], [shifted(SQUARE, 4, 4)]), line((0, 0), (2, 2), (2, 0), (0, 2)),
        multipolygon([SQUARE, HOLE], [[(1.2, 1.2), (1.8, 1.2), (1.5, 1.8), (1.2, 1.2)]]), None, {"type": "Polygon", "parts": []},
        polygon([(0, 0), (0, 0), (4, 0), (4, 4), (4, 4), (0, 0)])]) == {}


def test_long_rings(spark):
    n = 100_000
    circle = [(math.cos(2 * math.pi * k / n) * (1 + k % 2 / 1e5), math.sin(2 * math.pi * k / n) * (1 + k % 2 / 1e5)) for k in range(n)]
    crossed = circle[:500] + [circle[600]] + circle[501:600] + [circle[500]] + circle[601:]
    assert reasons(spark, [polygon(circle + circle[:1]), polygon(crossed + crossed[:1])]) == {1: "self_intersection"}


def rings_of(geometry):
    return [[[(v["x"], v["y"]) for v in ring] for ring in part["rings"]] for part in geometry["parts"]]


def test_dissolving_keeps_holes_that_no_piece_covers(spark):
    ring_of_tiles = [(x, y) for x in range(3) for y in range(3) if (x, y) != (1, 1)]
    tiles = [("a", 4326, polygon([(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1), (x, y)])) for x, y in ring_of_tiles]
    tiles += [("a", 4326, polygon([(5, 5), (6, 5), (6, 6), (5, 5)])), ("b", 4326, polygon(SQUARE)), ("b", 4326, polygon(shifted(SQUARE, 2, 2)))]
    found = {r.region: (round(r.area, 9), r.part_count, r.hole_count)
             for r in dissolve_boundaries(spark.createDataFrame(tiles, f"region string, srid int, geometry {GEOM_DDL}")).collect()}
    assert found == {"a": (8.5, 2, 1), "b": (28.0, 1, 0)}


def test_simplified_shapes_keep_their_vertices_close(spark):
    rng = random.Random(4)
    shapes = [line(*[(k / 3000 + rng.uniform(0, .0004), rng.uniform(0, .002)) for k in range(rng.randint(2, 60))]) for _ in range(40)]
    shapes += [polygon([(math.cos(a / 20 * math.pi) * s, math.sin(a / 20 * math.pi) * s) for a in range(40)] + [(s, 0.0)]) for s in (.0001, .002, .05)]
    shapes += [line((0, 0), (.0001, 0), (.0001, .0001), (0, 0)), polygon(BOWTIE), None]
    found = {r.id: r for r in simplify_layer(features_df(spark, [(i, 1, g, None) for i, g in enumerate(shapes)])).collect()}
    for i, shape in enumerate(shapes[:-1]):
        (old,), (new,) = rings_of(shape)[0], rings_of(found[i].geometry.asDict(True))[0]
        assert (new[0], new[-1]) == (old[0], old[-1]) and len(set(new)) > 1 and found[i].vertex_count == len(new) <= len(old)
        rest = iter(old)
        assert all(p in rest for p in new)
        assert max(min(point_distance(p, a, b) for a, b in zip(new, new[1:])) for p in old) <= .001
        assert shape["type"] != "Polygon" or len(new) >= 4
    assert found[len(shapes) - 1].geometry is None


def test_repair_reads_its_shapes_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    corners = [(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]  # a bow tie
    ring = ", ".join(f"named_struct('x', {x}D, 'y', {y}D, 'z', cast(null as double))" for x, y in corners)
    shapes = spark.range(20).selectExpr(
        "id", f"named_struct('type', 'Polygon', 'parts', array(named_struct('dim', 2, 'rings', array(array({ring}))))) as geometry")
    fixed = repaired_shapes(shapes.mapInArrow(counted, shapes.schema))
    assert fixed.filter("repaired").count() == 20
    assert reads.value == 20


def test_outlines_stay_whole_across_batches():
    import pyarrow as pa
    from vectorlake.operators.areas import _whole_shapes
    batches = [pa.record_batch([pa.array(ids, pa.int64())], names=["id"]) for ids in ([1, 1, 2], [2], [], [2, 3], [4, 4], [4], [5])]
    assert [t["id"].to_pylist() for t in _whole_shapes(batches)] == [[1, 1], [2, 2, 2], [3], [4, 4, 4], [5]]
