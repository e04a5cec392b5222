"""Repair, simplification, normalization, centroids and boundary dissolve.

Repair and dissolving go through the union of areas, and only for the shapes that need it.  Simplification works on whole column
batches; results that would break a valid shape are found by the validity job and simplified less.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlake import catalog
from vectorlake.catalog import GEOM_DDL
from vectorlake.functions import crs
from vectorlake.functions import geometry as geo
from vectorlake.operators.areas import merged_areas
from vectorlake.operators.exchange import cleaned_properties_column
from vectorlake.operators.validity import invalid_geometries, invalid_reasons
from vectorlake.session import checkpoint_dir, spark_job

SIMPLIFY_TOLERANCE = 0.001
SIMPLIFY_TRIES = 5  # each with a quarter of the tolerance before; then a shape stays as it is

VERTEX_ARROW = pa.struct([("x", pa.float64()), ("y", pa.float64()), ("z", pa.float64())])
GEOM_ARROW = pa.struct([("type", pa.string()), ("parts", pa.list_(pa.struct(
    [("dim", pa.int32()), ("rings", pa.list_(pa.list_(VERTEX_ARROW)))])))])


def repaired_shapes(shapes: DataFrame) -> DataFrame:
    """(id, geometry, repaired, flagged) for every row of ``shapes`` (id, geometry, ...; ids are unique).

    Invalid shapes of polygons only, with finite coordinates, become the valid union of their parts.  Other invalid ones
    stay as they are and are flagged.
    """
    checkpoint_dir(shapes.sparkSession)
    # Saved, since every step below reads the shapes, which may come from files or a change of coordinates.
    shapes = shapes.select("id", "geometry").checkpoint()
    reasons = invalid_reasons(shapes).checkpoint()
    polygonal = F.coalesce(F.forall("geometry.parts", lambda p: p["dim"] == 2), F.lit(False))
    broken = shapes.join(reasons.filter("reason <> 'non_finite'").select("id"), "id").filter(polygonal)
    fixed = merged_areas(broken).select("id", F.col("geometry").alias("_fixed"))
    return (shapes.join(reasons, "id", "left").join(fixed, "id", "left")
            .select("id", F.coalesce("_fixed", "geometry").alias("geometry"), F.col("_fixed").isNotNull().alias("repaired"),
                    (F.col("reason").isNotNull() & F.col("_fixed").isNull()).alias("flagged")))


def repair_geometries(features: DataFrame) -> DataFrame:
    """Distinct features with repaired polygons, whether they were repaired or flagged, and the resulting area."""
    fixed = repaired_shapes(catalog.distinct_rows(features.select("id", "geometry"), "id"))
    return fixed.withColumn("area", geo.planar_area(F.col("geometry")))


def kept_vertices(x: np.ndarray, y: np.ndarray, ends: np.ndarray, area: np.ndarray, tolerance: np.ndarray) -> np.ndarray:
    """Which vertices of many lines stay: all others lie within the line's tolerance of what stays.

    Line i has the vertices ``ends[i]:ends[i + 1]``; ``area`` marks the rings of polygons, which keep four.  Every round looks at all
    open stretches at once and keeps the vertex of each that lies farthest from the stretch's chord.
    """
    line = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    keep = np.zeros(len(x), bool)
    some = np.diff(ends) > 0
    keep[ends[:-1][some]] = keep[ends[1:][some] - 1] = True

    def farthest(rows: np.ndarray, far: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per group (they follow each other) the largest distance, and the first row that has it."""
        starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])) if len(rows) else np.zeros(0, int)
        most = np.maximum.reduceat(far, starts) if len(rows) else far
        hits = np.flatnonzero(far == np.repeat(most, np.diff(np.append(starts, len(rows)))))
        first = hits[np.append(True, groups[hits][1:] != groups[hits][:-1])] if len(hits) else hits
        return most, rows[first]

    def from_chord(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's distance from the chord between the kept vertices around it, and the number of that stretch."""
        cuts = np.flatnonzero(keep)
        stretch = np.searchsorted(cuts, rows) - 1
        a, b = cuts[stretch], cuts[stretch + 1]
        dx, dy = x[b] - x[a], y[b] - y[a]
        size = dx * dx + dy * dy
        share = np.clip(((x[rows] - x[a]) * dx + (y[rows] - y[a]) * dy) / np.where(size > 0, size, 1), 0, 1)
        return np.hypot(x[rows] - x[a] - share * dx, y[rows] - y[a] - share * dy), stretch

    first, last = ends[:-1][line], ends[1:][line] - 1
    loops = np.flatnonzero((x[first] == x[last]) & (y[first] == y[last]) & ~keep)
    keep[farthest(loops, np.hypot(x[loops] - x[first[loops]], y[loops] - y[first[loops]]), line[loops])[1]] = True
    rows = np.flatnonzero(~keep)
    while len(rows):
        far, stretch = from_chord(rows)
        most, split = farthest(rows, far, stretch)
        wide = most > tolerance[line[split]]
        keep[split[wide]] = True
        rows = rows[np.repeat(wide, np.unique(stretch, return_counts=True)[1]) & ~keep[rows]]
    few = area & (np.bincount(line[keep], minlength=len(area)) < 4)
    rows = np.flatnonzero(~keep & few[line])
    keep[farthest(rows, from_chord(rows)[0], line[rows])[1]] = True
    return keep


def _simplified(batches):
    for batch in batches:
        parts = batch.column(1).field(1)
        part = parts.values
        rings = part.field(1)
        ring = rings.values
        vertices = ring.values
        ends = ring.offsets.to_numpy()
        dims = np.repeat(part.field(0).to_numpy(), np.diff(rings.offsets.to_numpy()))
        of_part = np.repeat(batch.column(2).to_numpy(), np.diff(parts.offsets.to_numpy()))
        keep = kept_vertices(vertices.field(0).to_numpy(), vertices.field(1).to_numpy(), ends, dims == 2,
                             np.repeat(of_part, np.diff(rings.offsets.to_numpy())))
        new_ends = np.concatenate([[0], np.cumsum(keep)])[ends]
        new_ring = pa.ListArray.from_arrays(pa.array(new_ends, pa.int32()), vertices.filter(pa.array(keep)))
        new_part = pa.StructArray.from_arrays([part.field(0), pa.ListArray.from_arrays(rings.offsets, new_ring)], ["dim", "rings"])
        geometry = pa.StructArray.from_arrays([batch.column(1).field(0), pa.ListArray.from_arrays(parts.offsets, new_part)], ["type", "parts"])
        yield pa.record_batch([batch.column(0), geometry], names=["id", "geometry"])


def simplified_shapes(shapes: DataFrame, tolerance: float = SIMPLIFY_TOLERANCE) -> DataFrame:
    """(id, geometry, vertex_count) of every row of ``shapes`` (id, geometry; ids are unique), simplified within ``tolerance``.

    Valid shapes stay valid: those that a simplification breaks get a smaller tolerance, down to none.
    """
    g = F.col("geometry")
    long = F.exists(g["parts"], lambda p: (p["dim"] >= 1) & F.exists(p["rings"], lambda r: F.size(r) > F.when(p["dim"] == 2, 4).otherwise(2)))
    fit = F.coalesce(long & geo.all_finite(g), F.lit(False))
    done = [shapes.filter(~fit).select("id", "geometry")]
    rest = shapes.filter(fit).select("id", "geometry")
    broken_before = None
    for k in range(SIMPLIFY_TRIES):
        tried = (rest.withColumn("tolerance", F.lit(tolerance / 4**k))
                 .mapInArrow(_simplified, f"id {shapes.schema['id'].dataType.simpleString()}, geometry {GEOM_DDL}").checkpoint())
        broken = invalid_reasons(tried).select("id")
        if broken_before is None:  # what was invalid before may stay so
            suspects = rest.join(broken, "id", "left_semi").checkpoint()
            broken_before = invalid_reasons(suspects).select("id")
            broken = suspects.select("id").join(broken_before, "id", "left_anti").checkpoint()
        else:
            broken = broken.checkpoint()
        done.append(tried.join(broken, "id", "left_anti"))
        rest = rest.join(broken, "id", "left_semi").checkpoint()
        if rest.isEmpty():
            break
    else:
        done.append(rest)
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.withColumn("vertex_count", geo.vertex_count(g))


def simplify_layer(features: DataFrame, tolerance: float = SIMPLIFY_TOLERANCE) -> DataFrame:
    return simplified_shapes(catalog.distinct_rows(features.select("id", "geometry"), "id"), tolerance)


def normalize_features(features: DataFrame, layers: DataFrame) -> DataFrame:
    """Reproject to EPSG:4326, repair, drop Z and clean properties; quarantine
    rows without a layer, or with null, empty or non-finite geometry."""
    reg = layers.select(F.col("id").alias("layer_id"), "srid", F.lit(True).alias("known"))
    j = catalog.distinct_rows(features, "id").join(reg, "layer_id", "left")
    g = F.col("geometry")
    reason = (F.when(F.col("known").isNull(), F.lit("no_layer"))
              .when(g.isNull(), F.lit("null_geometry"))
              .when(geo.is_empty(g), F.lit("empty_geometry"))
              .when(~geo.all_finite(g), F.lit("non_finite")))
    marked = j.select("id", "layer_id", "geometry", "properties", "srid", reason.alias("reason"))
    kept = marked.where(F.col("reason").isNull()).select(
        "id", "layer_id", crs.to_lonlat(g, F.col("srid")).alias("geometry"),
        cleaned_properties_column().alias("properties")).withColumn("geometry", geo.force_2d(g))
    repaired = repaired_shapes(kept.select("id", "geometry")).select("id", "geometry")
    good = kept.drop("geometry").join(repaired, "id").select(
        "id", "layer_id", "geometry", "properties", F.lit(False).alias("rejected"),
        F.lit(None).cast("string").alias("reason"))
    bad = marked.where(F.col("reason").isNotNull()).select(
        "id", "layer_id", F.lit(None).cast(GEOM_DDL).alias("geometry"),
        cleaned_properties_column().alias("properties"), F.lit(True).alias("rejected"), "reason")
    return good.unionByName(bad)


def _centroids(batches):
    for batch in batches:
        parts = batch.column(1).field(1)
        part, rings = parts.values, parts.values.field(1)
        part_ends, ring_ends, ends = parts.offsets.to_numpy(), rings.offsets.to_numpy(), rings.values.offsets.to_numpy()
        x, y = (rings.values.values.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        # Numbers of each vertex's ring, and of each ring's part and shape.
        size, n = np.diff(ends), len(batch)
        ring = np.repeat(np.arange(len(size)), size)
        of_part = np.repeat(np.arange(len(part)), np.diff(ring_ends))
        of_shape = np.repeat(np.arange(n), np.diff(part_ends))[of_part]
        dim = part.field(0).to_numpy(zero_copy_only=False)[of_part]
        shape = of_shape[ring]
        first = np.searchsorted(shape, shape)

        def per_shape(values, weight):
            """Sums over the vertices of each ring, and then over the weighted rings of each shape."""
            return np.bincount(of_shape, np.bincount(ring, values, len(size)) * weight, n)

        with np.errstate(all="ignore"):
            after = np.arange(1, len(x) + 1)
            after[ends[1:][size > 0] - 1] = ends[:-1][size > 0]
            # Relative to the shape's first vertex, to keep digits on large coordinates.
            px, py = x - x[first], y - y[first]
            qx, qy = px[after], py[after]
            cross = px * qy - qx * py
            hole = np.arange(len(size)) > ring_ends[of_part]
            turn = np.sign(np.bincount(ring, cross, len(size))) * np.where(hole, -1, 1)
            area = np.where((dim == 2) & (size >= 3), turn, 0)
            length = np.hypot(qx - px, qy - py) * (after > np.arange(len(x)))
            length[size[ring] == 1] = 0
            line = (dim >= 1).astype(float)
            every = np.ones(len(size))
            sums = [(per_shape(cross / 2, area), per_shape((px + qx) * cross / 6, area), per_shape((py + qy) * cross / 6, area)),
                    (per_shape(length, line), per_shape(length * (px + qx) / 2, line), per_shape(length * (py + qy) / 2, line)),
                    (per_shape(np.ones(len(x)), every), per_shape(px, every), per_shape(py, every))]
            which = [sums[0][0] > 0, sums[1][0] > 0]
            count = sums[2][0]
            some = count > 0
            origin = np.minimum(np.searchsorted(shape, np.arange(n)), max(len(x) - 1, 0))
            some &= np.bincount(shape, ~(np.isfinite(x) & np.isfinite(y)), n) == 0
            found = [np.select(which, [sums[0][k] / sums[0][0], sums[1][k] / sums[1][0]], sums[2][k] / count)
                     + (v[origin] if len(v) else 0.0) for k, v in ((1, x), (2, y))]
        yield pa.record_batch([batch.column(0), *[pa.array(v, mask=~some) for v in found]], names=["id", "x", "y"])


def centroids(shapes: DataFrame) -> DataFrame:
    """(id, x, y) of ``shapes`` (id, geometry), worked out on whole column batches; the same points as ``geometry.with_centroid``."""
    kind = shapes.schema["id"].dataType.simpleString()
    found = shapes.where("geometry.parts is not null").select("id", "geometry").mapInArrow(_centroids, f"id {kind}, x double, y double")
    return found.unionByName(shapes.where("geometry.parts is null").selectExpr("id", "double(null) as x", "double(null) as y"))


def feature_centroids(features: DataFrame, layers: DataFrame) -> DataFrame:
    """Centroid in EPSG:3857 metres after bringing to 4326 and repairing."""
    reg = layers.select(F.col("id").alias("layer_id"), "srid")
    lonlat = catalog.distinct_rows(features, "id").join(reg, "layer_id").select("id", crs.to_lonlat(F.col("geometry"), F.col("srid"))
                                                   .alias("geometry"))
    polygonal = F.exists(F.col("geometry.parts"), lambda p: p["dim"] == 2)
    to_repair = lonlat.where(F.coalesce(polygonal, F.lit(False)))
    rest = lonlat.where(~F.coalesce(polygonal, F.lit(False)))
    fixed = repaired_shapes(to_repair).select("id", "geometry")
    merc = rest.unionByName(fixed).select("id", crs.to_web_mercator(F.col("geometry")).alias("geometry"))
    return centroids(merc)


# -- boundaries ------------------------------------------------------------------------------
def dissolve_boundaries(boundaries: DataFrame) -> DataFrame:
    """Union each region's pieces (brought to EPSG:4326) into one geometry.

    A region is a shape of many rows, so no task holds its pieces: only the outline comes together.
    """
    shapes = boundaries.select(F.col("region").alias("id"), crs.to_lonlat(F.col("geometry"), F.col("srid")).alias("geometry"))
    out = merged_areas(shapes)
    g = F.col("geometry")
    return out.select(F.col("id").alias("region"), "geometry", geo.planar_area(g).alias("area"), F.size(g["parts"]).alias("part_count"),
                      F.aggregate(g["parts"], F.lit(0), lambda n, p: n + F.size(p["rings"]) - 1).alias("hole_count"))


def prepare_boundaries(boundaries: DataFrame, tolerance: float = SIMPLIFY_TOLERANCE) -> DataFrame:
    d = dissolve_boundaries(boundaries).select(F.col("region").alias("id"), "geometry")
    s = simplified_shapes(d.checkpoint(), tolerance)
    return s.select(F.col("id").alias("region"), "geometry", "vertex_count")


def _raw(spark, data_dir):
    return catalog.read_table(spark, data_dir, "stored_features")


@spark_job
def invalid_geometries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return invalid_geometries(_raw(spark, data_dir))


@spark_job
def repair_geometries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_geometries(_raw(spark, data_dir))


@spark_job
def simplify_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return simplify_layer(_raw(spark, data_dir))


def write_normalized(normalized: DataFrame, out_dir: str) -> DataFrame:
    """Write kept features partitioned by layer and rejected rows with their
    reason to a quarantine folder; return what was written."""
    spark = normalized.sparkSession
    normalized.where(~F.col("rejected")).drop("rejected", "reason").write.mode("errorifexists") \
        .partitionBy("layer_id").parquet(f"{out_dir}/features")
    normalized.where(F.col("rejected")).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    kept = spark.read.parquet(f"{out_dir}/features").select(
        "id", "layer_id", "geometry", "properties", F.lit(False).alias("rejected"),
        F.lit(None).cast("string").alias("reason"))
    return kept.unionByName(spark.read.parquet(f"{out_dir}/quarantine").select(
        "id", "layer_id", "geometry", "properties", "rejected", "reason"))


@spark_job
def normalize_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from vectorlake.session import scratch_path
    out = normalize_features(_raw(spark, data_dir), catalog.layers(spark, data_dir))
    return write_normalized(out, scratch_path(spark, "normalized"))


@spark_job
def feature_centroids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_centroids(_raw(spark, data_dir), catalog.layers(spark, data_dir))


@spark_job
def dissolve_boundaries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dissolve_boundaries(catalog.read_table(spark, data_dir, "boundaries"))


@spark_job
def prepare_boundaries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_boundaries(catalog.read_table(spark, data_dir, "boundaries"))
