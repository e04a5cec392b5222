"""Attribute profiles of every layer at once.

The attributes of a layer are the top-level keys of its features' property
objects, in order of first appearance by feature id and then position.  A
missing key, a JSON null, NaN or an infinity is a null value.

Everything is derived from one exploded table of (layer, feature, attribute,
value) rows.  Aggregates by (layer, attribute) combine map-side, distinct
counts aggregate (layer, attribute, value) first, and "first n" selections use
a row-number limit that Spark applies per partition before the shuffle, so no
task ever holds a whole layer even when one layer has most of the features.
"""

from __future__ import annotations

import copy
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorlake import catalog
from vectorlake.session import checkpoint_dir, spark_job
from vectorlake.functions import properties as props

SAMPLE_SIZE = 10
TOP_TERMS = 5
KEY_ATTRIBUTES = 3
KEY_EXAMPLES = 3
TOKEN_PATTERN = r"(?U)\w+|[^\w\s]"
LETTERS_ONLY = r"^\p{L}+$"


def distinct_features(raw: DataFrame) -> DataFrame:
    """id, layer_id, properties, geometry type and presence per distinct feature."""
    slim = raw.select("id", "layer_id", "properties", F.col("geometry.type").alias("gtype"),
                      F.col("geometry").isNotNull().alias("has_geometry"))
    return catalog.distinct_rows(slim, "id")


def attribute_values(feats: DataFrame) -> DataFrame:
    return props.explode_values(feats)


def layer_sizes(feats: DataFrame) -> DataFrame:
    """Distinct feature count per layer, with the first feature's geometry type."""
    return feats.groupBy("layer_id").agg(
        F.count("*").alias("n"),
        F.min_by("gtype", "id").alias("first_geometry_type"),
        F.count_if(F.col("has_geometry")).alias("geometry_cells"))


def attribute_stats(vals: DataFrame) -> DataFrame:
    """One row per (layer_id, attribute): order, counts by kind, moments."""
    k = F.col("kind")
    agg = vals.groupBy("layer_id", "attribute").agg(
        F.min(F.struct("id", "pos")).alias("first"),
        F.count(k).alias("nonnull"),
        F.count_if(k == props.KIND_INTEGER).alias("n_int"),
        F.count_if(k == props.KIND_DOUBLE).alias("n_dbl"),
        F.count_if(k == props.KIND_STRING).alias("n_str"),
        F.count_if(k == props.KIND_BOOLEAN).alias("n_bool"),
        F.count_if(k == props.KIND_ARRAY).alias("n_arr"),
        F.count_if(k == props.KIND_OBJECT).alias("n_obj"),
        F.count_distinct("vkey").alias("distinct"),
        F.avg("num").alias("mean"),
        F.stddev_samp("num").alias("std"),
        F.avg(F.when(k == props.KIND_STRING, F.length("text"))).alias("avg_length"))
    order = Window.partitionBy("layer_id").orderBy(F.col("first.id"), F.col("first.pos"))
    nonnull = F.col("nonnull")
    data_type = (F.when(nonnull == 0, F.lit(None).cast("string"))
                 .when(F.col("n_int") == nonnull, F.lit("integer"))
                 .when(F.col("n_int") + F.col("n_dbl") == nonnull, F.lit("double"))
                 .when(F.col("n_bool") == nonnull, F.lit("boolean"))
                 .when(F.col("n_str") == nonnull, F.lit("string"))
                 .otherwise(F.lit("mixed")))
    return agg.withColumn("position", F.row_number().over(order)).withColumn("data_type", data_type)


class LayerProfile:
    """The shared intermediate tables of the attribute profiles."""

    def __init__(self, raw_features: DataFrame):
        self.features = distinct_features(raw_features)
        self.values = attribute_values(self.features)
        self.sizes = layer_sizes(self.features)
        self.stats = attribute_stats(self.values)
        self._saved = False

    def saved(self) -> LayerProfile:
        """The same profile with its rows per layer and per attribute computed once, for jobs that use them several times."""
        if self._saved:
            return self
        checkpoint_dir(self.features.sparkSession)
        p = copy.copy(self)
        p.sizes, p.stats, p._saved = self.sizes.checkpoint(), self.stats.checkpoint(), True
        return p

    def with_values_of(self, attributes: DataFrame) -> LayerProfile:
        """The same profile with only the values of ``attributes`` (layer_id, attribute), a few for each layer."""
        p = copy.copy(self)
        p.values = self.values.join(F.broadcast(attributes), ["layer_id", "attribute"], "left_semi")
        return p

    def attributes(self) -> DataFrame:
        return self.stats.join(self.sizes.select("layer_id", "n"), "layer_id")


def attribute_completeness(p: LayerProfile) -> DataFrame:
    a = p.attributes()
    null_count = F.col("n") - F.col("nonnull")
    return a.select("layer_id", "attribute", F.col("n").alias("total_rows"), null_count.alias("null_count"),
                    (F.lit(1.0) - null_count / F.col("n")).alias("completeness_ratio"))


def data_quality_profile(p: LayerProfile) -> DataFrame:
    a = p.attributes()
    numeric = F.col("data_type").isin("integer", "double")
    return a.select(
        "layer_id", "attribute",
        (F.lit(100.0) * F.col("nonnull") / F.col("n")).alias("completeness"),
        (F.col("distinct") + F.when(F.col("nonnull") < F.col("n"), 1).otherwise(0)).cast("long").alias("unique_values"),
        "data_type",
        F.when(numeric, F.col("mean")).alias("mean"),
        F.when(numeric, F.col("std")).alias("std"),
        F.when(F.col("data_type") == "string", F.col("avg_length")).alias("avg_length"))


def dataset_summary(p: LayerProfile) -> DataFrame:
    per_layer = p.stats.groupBy("layer_id").agg(
        F.count("*").alias("attribute_count"),
        F.count_if(F.col("data_type").isin("integer", "double")).alias("numeric_count"),
        F.count_if(F.col("data_type").isin("string", "mixed")).alias("text_count"),
        F.sum("nonnull").alias("value_cells"))
    s = p.sizes.join(per_layer, "layer_id", "left")
    attrs = F.coalesce(F.col("attribute_count"), F.lit(0)).cast("long")
    cells = F.coalesce(F.col("value_cells"), F.lit(0)) + F.col("geometry_cells")
    return s.select(
        "layer_id", F.col("n").alias("feature_count"), attrs.alias("attribute_count"),
        F.coalesce(F.col("numeric_count"), F.lit(0)).cast("long").alias("numeric_count"),
        F.coalesce(F.col("text_count"), F.lit(0)).cast("long").alias("text_count"),
        "first_geometry_type",
        (F.lit(100.0) * cells / (F.col("n") * (attrs + 1))).alias("completeness"))


def column_samples(p: LayerProfile, size: int = SAMPLE_SIZE) -> DataFrame:
    """First ``size`` non-null values of each attribute in ascending feature id."""
    w = Window.partitionBy("layer_id", "attribute").orderBy("id")
    return (p.values.where(F.col("kind").isNotNull())
            .select("layer_id", "attribute", "id", "text")
            .withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= size)
            .select("layer_id", "attribute", "position", F.col("text").alias("value")))


def common_terms(samples: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """Most frequent tokens of the joined samples; only alphabetic ones are kept."""
    joined = samples.groupBy("layer_id", "attribute").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "value"))),
                                 lambda s: s["value"]), " ").alias("sample_text"))
    tokens = joined.select("layer_id", "attribute",
                           F.posexplode(F.regexp_extract_all("sample_text", F.lit(TOKEN_PATTERN), 0)))
    counted = tokens.groupBy("layer_id", "attribute", F.col("col").alias("term")).agg(
        F.count("*").alias("count"), F.min("pos").alias("first_pos"))
    w = Window.partitionBy("layer_id", "attribute").orderBy(F.desc("count"), F.asc("first_pos"))
    ranked = counted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.where(F.col("term").rlike(LETTERS_ONLY)).select("layer_id", "attribute", "rank", "term", "count")


def _value_counts(p: LayerProfile) -> DataFrame:
    """(layer, attribute, value) with its feature count, first feature id and text."""
    return (p.values.where(F.col("kind").isNotNull())
            .groupBy("layer_id", "attribute", "vkey")
            .agg(F.count("*").alias("count"), F.min("id").alias("first_id"),
                 F.min_by("text", "id").alias("text"), F.first("num").alias("num")))


def key_attributes(p: LayerProfile, top: int = KEY_ATTRIBUTES, examples: int = KEY_EXAMPLES) -> DataFrame:
    """First attributes (in attribute order) whose distinct non-null count is
    above 0 and below half the layer's feature count, with first values."""
    a = p.attributes().where((F.col("distinct") > 0) & (F.col("distinct") * 2 < F.col("n")))
    ranked = (a.withColumn("attr_rank", F.row_number().over(Window.partitionBy("layer_id").orderBy("position")))
              .where(F.col("attr_rank") <= top).select("layer_id", "attribute", "attr_rank"))
    firsts = _value_counts(p).join(ranked.select("layer_id", "attribute"), ["layer_id", "attribute"])
    w = Window.partitionBy("layer_id", "attribute").orderBy("first_id")
    first_values = (firsts.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= examples)
                    .groupBy("layer_id", "attribute")
                    .agg(F.transform(F.array_sort(F.collect_list(F.struct("rn", "text"))), lambda s: s["text"])
                         .alias("examples")))
    return ranked.join(first_values, ["layer_id", "attribute"]).select("layer_id", "attr_rank", "attribute", "examples")


def column_modes(p: LayerProfile) -> DataFrame:
    """Most frequent non-null value; ties go to the smallest (numbers by value
    in all-number attributes, otherwise by text)."""
    vc = _value_counts(p)
    numeric = p.stats.select("layer_id", "attribute",
                             (F.col("n_int") + F.col("n_dbl") == F.col("nonnull")).alias("all_numbers"))
    j = vc.join(numeric, ["layer_id", "attribute"])
    order = F.struct((-F.col("count")).alias("c"),
                     F.when(F.col("all_numbers"), F.col("num")).alias("num"),
                     # Whole numbers above 2^53 that share a double still compare by value.
                     F.when(F.col("all_numbers"), F.col("text").try_cast("decimal(38,0)")).alias("exact"),
                     F.col("text").alias("t"))
    return j.groupBy("layer_id", "attribute").agg(
        F.min_by(F.struct(F.col("text").alias("mode"), F.col("count").alias("mode_count")), order).alias("m")) \
        .select("layer_id", "attribute", "m.mode", "m.mode_count")


def approx_attribute_cardinality(p: LayerProfile, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct non-null values, one pass, no value shuffle.

    A sketch of few values holds just these, so many small attributes need little memory.
    """
    log_registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / relative_sd))))
    return p.values.groupBy("layer_id", "attribute").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("vkey", log_registers)).cast("double").alias("distinct_estimate"))


def catalog_layer_attributes(p: LayerProfile) -> DataFrame:
    """Position and type of each attribute: that of the quality profile, and also array or object when all values are such."""
    s = p.stats
    attr_type = (F.when((F.col("n_arr") > 0) & (F.col("n_arr") == F.col("nonnull")), F.lit("array"))
                 .when((F.col("n_obj") > 0) & (F.col("n_obj") == F.col("nonnull")), F.lit("object"))
                 .otherwise(F.col("data_type")))
    return s.select("layer_id", F.col("position").cast("int").alias("position"), "attribute",
                    attr_type.alias("attribute_type"))


def mixed_type_attributes(p: LayerProfile) -> DataFrame:
    s = p.stats
    kinds = F.array_compact(F.array(
        F.when(F.col("n_arr") > 0, F.lit("array")), F.when(F.col("n_bool") > 0, F.lit("boolean")),
        F.when(F.col("n_int") + F.col("n_dbl") > 0, F.lit("number")),
        F.when(F.col("n_obj") > 0, F.lit("object")), F.when(F.col("n_str") > 0, F.lit("string"))))
    return s.select("layer_id", "attribute", F.array_sort(kinds).alias("found_types")) \
        .where(F.size("found_types") >= 2)


def _profile(spark: SparkSession, data_dir: str) -> LayerProfile:
    return LayerProfile(catalog.read_table(spark, data_dir, "stored_features"))


@spark_job
def attribute_completeness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribute_completeness(_profile(spark, data_dir))


@spark_job
def data_quality_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_quality_profile(_profile(spark, data_dir))


@spark_job
def dataset_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset_summary(_profile(spark, data_dir))


@spark_job
def column_samples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_samples(_profile(spark, data_dir))


@spark_job
def common_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return common_terms(column_samples(_profile(spark, data_dir)))


@spark_job
def key_attributes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_attributes(_profile(spark, data_dir))


@spark_job
def column_modes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_modes(_profile(spark, data_dir))


@spark_job
def approx_attribute_cardinality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_attribute_cardinality(_profile(spark, data_dir))


@spark_job
def catalog_layer_attributes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the store's layer_attributes table and return the catalog rows."""
    from vectorlake.plans.store import seeded_store, with_sequence
    cat = catalog_layer_attributes(_profile(spark, data_dir))
    store = seeded_store(spark, data_dir)
    rows = with_sequence(cat.select("layer_id", "position", F.col("attribute").alias("name"), "attribute_type",
                                    F.lit(None).cast("string").alias("description")),
                         ["layer_id", "position"], 1, "id")
    store.overwrite("layer_attributes", rows.drop("position"))
    return store.read("layer_attributes").join(
        cat.select("layer_id", F.col("attribute").alias("name"), "position"), ["layer_id", "name"]).select(
        "layer_id", F.col("position").cast("int").alias("position"), F.col("name").alias("attribute"),
        "attribute_type")


@spark_job
def mixed_type_attributes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mixed_type_attributes(_profile(spark, data_dir))
