"""Feature exchange forms: cleaned and packed property objects, key/value
property rows, GeoJSON Features, and one layer's features.

Property objects are rebuilt as ``map<string, variant>`` and written with
``to_json``, which keeps key order and writes nulls, so every job here is a
single projection (plus a small join to layer-level lists where needed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlake import catalog
from vectorlake.functions import properties as props
from vectorlake.functions.geojson import geometry_json
from vectorlake.operators.profile import LayerProfile
from vectorlake.session import spark_job



def _null_variant():
    return F.lit(None).cast("variant")


def _clean_value(v):
    return F.when(props.value_kind(v).isNull(), _null_variant()).otherwise(v)


def _non_finite(v):
    t = F.schema_of_variant(v)
    return t.rlike("^(DOUBLE|FLOAT)") & props.value_kind(v).isNull()


def clean_properties(features: DataFrame) -> DataFrame:
    """Top-level NaN and infinite values replaced by null; ``changed`` flags rows."""
    mv = props.variant_map(F.col("properties"))
    cleaned = F.to_json(F.map_from_arrays(F.map_keys(mv), F.transform(F.map_values(mv), _clean_value)))
    changed = F.coalesce(F.exists(F.map_values(mv), _non_finite), F.lit(False))
    return features.select("id", F.when(mv.isNull(), F.col("properties")).otherwise(cleaned).alias("properties"),
                           changed.alias("changed"))


def cleaned_properties_column(col: str = "properties"):
    """Column expression: the property object with NaN and infinities as null."""
    mv = props.variant_map(F.col(col))
    return F.when(mv.isNull(), F.col(col)).otherwise(
        F.to_json(F.map_from_arrays(F.map_keys(mv), F.transform(F.map_values(mv), _clean_value))))


def layer_attribute_lists(p: LayerProfile) -> DataFrame:
    """layer_id and its attribute names in attribute order (one small row per layer)."""
    return p.stats.groupBy("layer_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "attribute"))),
                    lambda s: s["attribute"]).alias("attributes"))


def pack_properties(p: LayerProfile) -> DataFrame:
    """Every attribute of the feature's layer, in layer order, value or null."""
    lists = layer_attribute_lists(p)
    feats = p.features.select("id", "layer_id", "properties").join(lists, "layer_id", "left")
    mv = props.variant_map(F.col("properties"))
    attrs = F.coalesce(F.col("attributes"), F.array().cast("array<string>"))
    values = F.transform(attrs, lambda k: F.when(mv.isNull(), _null_variant())
                         .otherwise(_clean_value(F.try_element_at(mv, k))))
    return feats.select("id", "layer_id", F.to_json(F.map_from_arrays(attrs, values)).alias("packed"))


def property_table(features: DataFrame, layers: DataFrame) -> DataFrame:
    """One row per (feature, key): position, key and value text under the layer name."""
    vals = props.explode_values(features, keep=["id", "layer_id"])
    value = F.when(F.col("kind") == props.KIND_STRING, F.col("text")).otherwise(F.col("json"))
    names = layers.select(F.col("id").alias("layer_id"), F.col("name").alias("layer_name"))
    return vals.join(names, "layer_id", "left").select(
        "id", "layer_name", F.col("pos").cast("int").alias("position"), F.col("attribute").alias("key"),
        value.alias("value"))


def feature_json(id_col: str = "id", geometry: str = "geometry", properties: str = "properties"):
    """GeoJSON Feature text: the id first in properties, a stored ``id`` property
    replacing it, NaN and infinities written as null."""
    mv = props.variant_map(F.col(properties))
    own = F.map_from_arrays(F.map_keys(mv), F.transform(F.map_values(mv), _clean_value))
    id_map = F.create_map(F.lit("id"), F.parse_json(F.col(id_col).cast("string")))
    merged = F.when(mv.isNull(), id_map).otherwise(F.map_concat(id_map, own))
    geom = F.coalesce(geometry_json(F.col(geometry)), F.lit("null"))
    return F.concat(F.lit('{"type":"Feature","geometry":'), geom, F.lit(',"properties":'), F.to_json(merged),
                    F.lit("}"))


def features_as_geojson(features: DataFrame) -> DataFrame:
    return features.select("id", feature_json().alias("feature"))


# What layer_features computes for layer 1, as SQL over the feature table (copies are exact).
LAYER_FEATURES_SQL = """
SELECT DISTINCT id, layer_id, geometry, properties, created_at
FROM stored_features
WHERE layer_id = 1
"""


def layer_features(raw_features: DataFrame, layer_id: int) -> DataFrame:
    """All distinct features of one layer; the filter reaches the scan."""
    one = raw_features.where(F.col("layer_id") == F.lit(layer_id))
    return catalog.distinct_rows(one, "id").select("id", "layer_id", "geometry", "properties", "created_at")


@spark_job
def clean_properties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = catalog.read_table(spark, data_dir, "stored_features").select("id", "properties")
    return catalog.distinct_rows(clean_properties(raw), "id")


@spark_job
def pack_properties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pack_properties(LayerProfile(catalog.read_table(spark, data_dir, "stored_features")))


@spark_job
def property_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = catalog.read_table(spark, data_dir, "stored_features").select("id", "layer_id", "properties")
    return property_table(catalog.distinct_rows(raw, "id"), catalog.layers(spark, data_dir))


@spark_job
def features_as_geojson_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = catalog.read_table(spark, data_dir, "stored_features")
    return catalog.distinct_rows(features_as_geojson(raw), "id")


@spark_job
def layer_features_job(spark: SparkSession, data_dir: str, layer_id: int = 1) -> DataFrame:
    return layer_features(catalog.read_table(spark, data_dir, "stored_features"), layer_id)
