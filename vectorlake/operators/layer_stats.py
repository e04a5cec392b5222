"""Per-layer spatial summaries: extent, density, density grid, measure
statistics, geometry type and CRS report.

All of them are one partial-plus-final aggregate by layer over per-feature
values, so a layer holding a large share of the rows only adds map-side work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlake import catalog
from vectorlake.session import spark_job
from vectorlake.functions import crs
from vectorlake.functions import geometry as geo


def _feature_facts(raw: DataFrame) -> DataFrame:
    """layer_id, id, geometry type and bbox per distinct feature."""
    bb = geo.bbox(F.col("geometry"))
    slim = raw.select("id", "layer_id", F.col("geometry.type").alias("gtype"),
                      bb["xmin"].alias("xmin"), bb["ymin"].alias("ymin"),
                      bb["xmax"].alias("xmax"), bb["ymax"].alias("ymax"))
    return catalog.distinct_rows(slim, "id")


def _type_decision(types: F.Column) -> F.Column:
    """The single type in upper case, else GEOMETRY (several types or none)."""
    lo, hi = F.min(types), F.max(types)
    return F.when(lo.isNotNull() & (lo == hi), F.upper(lo)).otherwise(F.lit("GEOMETRY"))


def spatial_extent(facts: DataFrame) -> DataFrame:
    return (facts.groupBy("layer_id")
            .agg(F.min("xmin").alias("minx"), F.min("ymin").alias("miny"),
                 F.max("xmax").alias("maxx"), F.max("ymax").alias("maxy"))
            .withColumn("center_x", (F.col("minx") + F.col("maxx")) / 2)
            .withColumn("center_y", (F.col("miny") + F.col("maxy")) / 2))


def _box_area(minx, miny, maxx, maxy):
    return F.coalesce((maxx - minx) * (maxy - miny), F.lit(0.0))


def _density(count, area):
    return F.when(area > 0, count / area).otherwise(F.lit(0.0))


def feature_density(facts: DataFrame) -> DataFrame:
    agg = facts.groupBy("layer_id").agg(
        F.count("*").alias("feature_count"), F.min("xmin").alias("minx"), F.min("ymin").alias("miny"),
        F.max("xmax").alias("maxx"), F.max("ymax").alias("maxy"))
    area = _box_area(F.col("minx"), F.col("miny"), F.col("maxx"), F.col("maxy"))
    return agg.select("layer_id", "feature_count", area.alias("area"),
                      _density(F.col("feature_count"), area).alias("density"))


def density_grid(facts: DataFrame, grid_size: float = 0.01) -> DataFrame:
    """Features per square cell of side ``grid_size``, anchored at bbox midpoints."""
    ax = (F.col("xmin") + F.col("xmax")) / 2
    ay = (F.col("ymin") + F.col("ymax")) / 2
    cells = facts.where(F.col("xmin").isNotNull()).select(
        "layer_id", F.floor(ax / grid_size).cast("long").alias("cell_x"),
        F.floor(ay / grid_size).cast("long").alias("cell_y"))
    return (cells.groupBy("layer_id", "cell_x", "cell_y").agg(F.count("*").alias("feature_count"))
            .withColumn("density", F.col("feature_count") / F.lit(grid_size * grid_size)))


def feature_statistics(raw: DataFrame) -> DataFrame:
    m = catalog.distinct_rows(
        raw.select("id", "layer_id", geo.planar_area(F.col("geometry")).alias("area"),
                   geo.planar_length(F.col("geometry")).alias("length")), "id")
    q = m.where(F.col("area").isNotNull() & F.col("length").isNotNull())
    layer_ids = m.select("layer_id").distinct()
    stats = q.groupBy("layer_id").agg(
        F.min("area").alias("area_min"), F.max("area").alias("area_max"),
        F.avg("area").alias("area_mean"), F.stddev_samp("area").alias("area_std"),
        F.min("length").alias("length_min"), F.max("length").alias("length_max"),
        F.avg("length").alias("length_mean"), F.stddev_samp("length").alias("length_std"))
    return layer_ids.join(stats, "layer_id", "left")


def layer_geometry_type(facts: DataFrame, layers: DataFrame) -> DataFrame:
    decided = facts.groupBy("layer_id").agg(_type_decision(F.col("gtype")).alias("geometry_type"))
    reg = layers.select(F.col("id").alias("layer_id"), F.col("geometry_type").alias("registered"))
    return (decided.join(reg, "layer_id", "left")
            .select("layer_id", "geometry_type",
                    F.when(F.col("registered").isNull(), F.lit(None).cast("boolean"))
                    .otherwise(F.col("geometry_type") == F.col("registered")).alias("matches_registry")))


def layer_overview(facts: DataFrame) -> DataFrame:
    """Count, geometry type, extent and density of every layer in one aggregate."""
    agg = facts.groupBy("layer_id").agg(
        F.count("*").alias("feature_count"), _type_decision(F.col("gtype")).alias("geometry_type"),
        F.min("xmin").alias("minx"), F.min("ymin").alias("miny"),
        F.max("xmax").alias("maxx"), F.max("ymax").alias("maxy"))
    area = _box_area(F.col("minx"), F.col("miny"), F.col("maxx"), F.col("maxy"))
    return agg.withColumn("density", _density(F.col("feature_count"), area))


# What crs_report computes, as SQL over the layer registry.
CRS_REPORT_SQL = """
SELECT id AS layer_id,
       srid IS NOT NULL AS has_crs,
       CASE WHEN srid IS NOT NULL THEN 'EPSG:' || CAST(srid AS VARCHAR) END AS crs,
       CASE srid WHEN 4326 THEN TRUE WHEN 3857 THEN FALSE WHEN 32610 THEN FALSE END AS is_geographic
FROM spatial_layers
"""


def crs_report(layers: DataFrame) -> DataFrame:
    srid = F.col("srid")
    return layers.select(
        F.col("id").alias("layer_id"), srid.isNotNull().alias("has_crs"),
        F.when(srid.isNotNull(), F.concat(F.lit("EPSG:"), srid.cast("string"))).alias("crs"),
        crs.srid_is_geographic(srid).alias("is_geographic"))


def _facts(spark, data_dir):
    return _feature_facts(catalog.read_table(spark, data_dir, "stored_features"))


@spark_job
def spatial_extent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial_extent(_facts(spark, data_dir))


@spark_job
def feature_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_density(_facts(spark, data_dir))


@spark_job
def density_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return density_grid(_facts(spark, data_dir))


@spark_job
def feature_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_statistics(catalog.read_table(spark, data_dir, "stored_features"))


@spark_job
def layer_geometry_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return layer_geometry_type(_facts(spark, data_dir), catalog.layers(spark, data_dir))


@spark_job
def layer_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return layer_overview(_facts(spark, data_dir))


@spark_job
def crs_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return crs_report(catalog.layers(spark, data_dir))
