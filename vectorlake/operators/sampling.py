"""Repeatable spatial sampling inside regions: points and non-overlapping zones.

Draws come from an MD5 hash of (seed, region, index, draw), so results do not
depend on partitioning.  Candidates are generated per region in batches sized
from the region's share of its bounding box, tested in the JVM, and topped up
only for regions that still lack points.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorlake import catalog
from vectorlake.functions import geometry as geo
from vectorlake.functions.draws import unit_draw
from vectorlake.operators.spatial_join import CLEARANCE, MEET_DISTANCE, select_non_overlapping
from vectorlake.operators.topology import dissolve_boundaries
from vectorlake.operators.validity import invalid_reasons
from vectorlake.plans.store import with_sequence
from vectorlake.session import checkpoint_dir, spark_job

SEED = 42
POINTS_PER_REGION = 1000
ZONES_PER_REGION = 50
ZONE_TRIES = 10
START = "2026-01-01 00:00:00"
ZONE_CATEGORIES = ("residential", "commercial", "industrial")
METRES_PER_DEGREE = 111000.0
MAX_BATCHES = 1000


def _region_frames(boundaries: DataFrame) -> DataFrame:
    d = dissolve_boundaries(boundaries)
    bb = geo.bbox(F.col("geometry"))
    return d.select("region", "area", geo.segments(F.col("geometry"), 2).alias("rsegs"),
                    bb["xmin"].alias("minx"), bb["ymin"].alias("miny"), bb["xmax"].alias("maxx"),
                    bb["ymax"].alias("maxy"))


def sample_points(boundaries: DataFrame, n: int = POINTS_PER_REGION, seed: int = SEED) -> DataFrame:
    """Exactly ``n`` uniform points in each region's interior, first by candidate index."""
    spark = boundaries.sparkSession
    checkpoint_dir(spark)
    regions = _region_frames(boundaries).checkpoint(eager=True)
    box = (F.col("maxx") - F.col("minx")) * (F.col("maxy") - F.col("miny"))
    share = F.greatest(F.when(box > 0, F.col("area") / box).otherwise(F.lit(1.0)), F.lit(0.01))
    todo = regions.select("region", "rsegs", "minx", "miny", "maxx", "maxy",
                          F.ceil(F.lit(1.5 * n) / share).cast("long").alias("batch"),
                          F.lit(0).cast("long").alias("start"), F.lit(n).cast("long").alias("missing"))
    kept = None
    for _ in range(MAX_BATCHES):
        cand = todo.select("region", "rsegs", "minx", "miny", "maxx", "maxy",
                           F.explode(F.sequence(F.col("start"), F.col("start") + F.col("batch") - 1)).alias("j"))
        u0 = unit_draw(seed, F.col("region"), F.col("j"), 0)
        u1 = unit_draw(seed, F.col("region"), F.col("j"), 1)
        pts = cand.select("region", "rsegs", "j", (F.col("minx") + u0 * (F.col("maxx") - F.col("minx"))).alias("x"),
                          (F.col("miny") + u1 * (F.col("maxy") - F.col("miny"))).alias("y"))
        inside = pts.where(geo.point_in_area(F.col("x"), F.col("y"), F.col("rsegs"))).select("region", "j", "x", "y")
        kept = inside if kept is None else kept.unionByName(inside)
        kept = kept.checkpoint(eager=True)
        counts = kept.groupBy("region").agg(F.count("*").alias("have"))
        todo = todo.join(counts, "region", "left").where(F.coalesce("have", F.lit(0)) < n).select(
            "region", "rsegs", "minx", "miny", "maxx", "maxy", (F.col("batch") * 2).alias("batch"),
            (F.col("start") + F.col("batch")).alias("start"), F.lit(n).cast("long").alias("missing"))
        if todo.isEmpty():
            break
    else:
        raise RuntimeError(f"could not place {n} points within {MAX_BATCHES} batches")
    w = Window.partitionBy("region").orderBy("j")
    first = kept.withColumn("point_id", F.row_number().over(w) - 1).where(F.col("point_id") < n)
    u2 = unit_draw(seed, F.col("region"), F.col("j"), 2)
    u3 = unit_draw(seed, F.col("region"), F.col("j"), 3)
    return first.select(
        "region", F.col("point_id").cast("long").alias("point_id"), "x", "y",
        (F.to_timestamp(F.lit(START)) + F.make_dt_interval(mins=F.col("point_id").cast("int"))).alias("ts"),
        (50 + 10 * F.sqrt(-2 * F.log(u2)) * F.cos(2 * math.pi * u3)).alias("value"))


def zone_candidates(centres: DataFrame, tries: int = ZONE_TRIES, seed: int = SEED) -> DataFrame:
    """Up to ``tries`` jittered rings per centre: 6 to 9 vertices at evenly spaced
    angles from 0 to 360 degrees, radius 0.001 to 0.003 with +-0.0005 per vertex."""
    t = centres.select("region", "point_id", "x", "y", F.explode(F.sequence(F.lit(0), F.lit(tries - 1))).alias("try"))
    key = F.concat_ws(":", F.lit("zone"), F.col("region"), F.col("point_id"))
    draw = F.col("point_id") * tries + F.col("try")
    k = (6 + F.floor(4 * unit_draw(seed, key, draw, 0))).cast("int")
    radius = 0.001 + 0.002 * unit_draw(seed, key, draw, 1)
    t = t.select("region", "point_id", "try", "x", "y", k.alias("k"), radius.alias("r"),
                 draw.alias("draw"), key.alias("key"))

    def vertex(a):
        jitter = (unit_draw(seed, F.col("key"), F.col("draw") * 16 + a, 2) - 0.5) * 0.001
        ang = F.lit(2 * math.pi) * a / (F.col("k") - 1)
        return geo.point(F.col("x") + (F.col("r") + jitter) * F.cos(ang), F.col("y") + (F.col("r") + jitter) * F.sin(ang))

    ring = F.transform(F.sequence(F.lit(0), F.col("k") - 1), vertex)
    closed = F.concat(ring, F.array(ring[0]))
    geom = F.struct(F.lit("Polygon").alias("type"),
                    F.array(F.struct(F.lit(2).alias("dim"), F.array(closed).alias("rings"))).alias("parts"))
    return t.select("region", "point_id", "try", geom.alias("geometry"))


def sample_zones(boundaries: DataFrame, zones: int = ZONES_PER_REGION, tries: int = ZONE_TRIES,
                 seed: int = SEED) -> DataFrame:
    """Valid zones inside each region with clearance, kept in (centre, try)
    order unless they meet a kept zone, at most one per centre."""
    from vectorlake.operators.spatial_join import overlapping_pairs, polygons_in_boundary

    centres = sample_points(boundaries, zones, seed)
    cands = zone_candidates(centres, tries, seed)
    # Candidate ids order zones by (region, centre, try); regions act as layers.
    region_ids = with_sequence(boundaries.select("region").distinct(), ["region"], 1, "layer_id")
    numbered = cands.join(region_ids, "region") \
        .withColumn("id", (F.col("layer_id") * (zones * tries) + F.col("point_id") * tries + F.col("try")).cast("long"))
    numbered = numbered.checkpoint(eager=True)
    valid = numbered.join(invalid_reasons(numbered.select("id", "geometry")), "id", "left_anti")
    layers = numbered.select(F.col("layer_id").alias("id"), F.lit(4326).alias("srid")).distinct()
    contained = polygons_in_boundary(valid.select("id", "layer_id", "geometry"), layers, boundaries, CLEARANCE)
    ok = valid.join(contained, ["id", "region"], "left_semi").checkpoint(eager=True)
    pairs = overlapping_pairs(ok.select("id", "layer_id", "geometry"), MEET_DISTANCE)
    same_centre = ok.alias("a").join(ok.alias("b"), (F.col("a.layer_id") == F.col("b.layer_id"))
                                     & (F.col("a.point_id") == F.col("b.point_id")) & (F.col("a.id") < F.col("b.id"))) \
        .select(F.col("a.layer_id").alias("layer_id"), F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"))
    chosen = select_non_overlapping(ok.select("layer_id", "id"), pairs.unionByName(same_centre).distinct())
    zones_df = ok.join(chosen.select("id"), "id")
    w = Window.partitionBy("region").orderBy("id")
    key = F.concat_ws(":", F.lit("zone-attr"), F.col("region"))
    out = zones_df.withColumn("zone_id", (F.row_number().over(w) - 1).cast("long"))
    cat = F.element_at(F.array(*[F.lit(c) for c in ZONE_CATEGORIES]),
                       F.floor(3 * unit_draw(seed, key, F.col("zone_id"), 0)).cast("int") + 1)
    return out.select(
        "region", "zone_id",
        (geo.planar_area(F.col("geometry")) * METRES_PER_DEGREE * METRES_PER_DEGREE).alias("area"),
        cat.alias("category"),
        (100 + F.floor(9900 * unit_draw(seed, key, F.col("zone_id"), 1))).cast("long").alias("population"),
        (1000 + 4000 * unit_draw(seed, key, F.col("zone_id"), 2)).alias("density"),
        "geometry")


@spark_job
def sample_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_points(catalog.read_table(spark, data_dir, "boundaries"))


@spark_job
def sample_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_zones(catalog.read_table(spark, data_dir, "boundaries"))
