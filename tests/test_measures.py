"""Hand-worked shapes: bounds, area, length, 2D form and reprojection."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.geometry_cases import BOWTIE, HOLE, SQUARE, features_df, line, multipolygon, point, polygon
from vectorlake.functions import crs
from vectorlake.operators import layer_stats


def test_density_hand_worked(spark):
    one = features_df(spark, [(1, 7, point(0, 0), None)])
    two = features_df(spark, [(1, 7, point(0, 0), None), (2, 7, point(2, 4), None), (2, 7, point(2, 4), None)])
    r1 = layer_stats.feature_density(layer_stats._feature_facts(one)).first()
    r2 = layer_stats.feature_density(layer_stats._feature_facts(two)).first()
    assert (r1["feature_count"], r1["area"], r1["density"]) == (1, 0.0, 0.0)
    assert (r2["feature_count"], r2["area"], r2["density"]) == (2, 8.0, 0.25)


def test_web_mercator_known_point(spark):
    df = spark.createDataFrame([(-122.3321, 47.6062)], "lon double, lat double")
    x, y = crs.lonlat_to_mercator(F.col("lon"), F.col("lat"))
    r = df.select(x.alias("x"), y.alias("y")).first()
    assert r["x"] == pytest.approx(-13617947.08, abs=0.01)
    assert r["y"] == pytest.approx(6041588.82, abs=0.01)


def test_centroids_hand_worked(spark):
    from vectorlake.functions import geometry as geo
    df = features_df(spark, [(1, 1, point(1, 2, 9), None), (2, 1, line((0, 0), (3, 4), (3, 9)), None),
                             (3, 1, polygon(SQUARE), None), (4, 1, polygon(SQUARE, HOLE), None),
                             (5, 1, multipolygon([[(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]],
                                                 [[(2, 0), (3, 0), (3, 1), (2, 1), (2, 0)]]), None),
                             (6, 1, None, None)])
    c = {r["id"]: r["centroid"] for r in geo.with_centroid(df).collect()}
    assert (c[1]["x"], c[1]["y"]) == (1.0, 2.0)
    assert (c[2]["x"], c[2]["y"]) == pytest.approx((2.25, 4.25))
    assert (c[3]["x"], c[3]["y"]) == pytest.approx((2.0, 2.0))
    assert (c[4]["x"], c[4]["y"]) == pytest.approx((61 / 30, 61 / 30))
    assert (c[5]["x"], c[5]["y"]) == pytest.approx((1.5, 0.5))
    assert c[6]["x"] is None


def test_centroids_of_batches_equal_those_of_single_shapes(spark):
    from vectorlake.functions import geometry as geo
    from vectorlake.operators.topology import centroids
    mixed = {"type": "GeometryCollection", "parts": point(9, 9)["parts"] + line((0, 0), (3, 4), (3, 9))["parts"]}
    many = {"type": "MultiPoint", "parts": point(9, 9)["parts"] + point(2, 3)["parts"]}
    shapes = [point(1, 2, 9), line((0, 0), (3, 4), (3, 9)), None, polygon(SQUARE, HOLE), polygon(BOWTIE), {"type": "Polygon", "parts": []}, mixed, many,
              line((1, float("nan")), (2, 2)), multipolygon([SQUARE[::-1], HOLE], [[(12, 0), (13, 0), (13, 1), (12, 0)]]), line((5, 5), (5, 5))]
    df = features_df(spark, [(k, 1, g, None) for k, g in enumerate(shapes)]).coalesce(1)
    single = {r["id"]: r["centroid"] for r in geo.with_centroid(df).collect()}
    found = {r["id"]: r for r in centroids(df).collect()}
    assert found.keys() == single.keys()
    for k, c in single.items():
        assert (found[k]["x"], found[k]["y"]) == ((None, None) if c["x"] is None else pytest.approx((c["x"], c["y"]), rel=1e-12))
