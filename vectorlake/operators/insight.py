"""Layer insight: name suggestions, plain-text descriptions and clustering.

Everything works on all layers at once.  Naming scores attributes from their
header words and sample values; descriptions join per-layer facts from the
profiles; k-means runs Lloyd rounds for every layer together (one small
table of cluster sums per round, joined back by layer), so a layer count in the
thousands costs the same number of jobs as one layer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vectorlake import catalog
from vectorlake.functions import properties as props
from vectorlake.functions.draws import unit_draw
from vectorlake.operators import layer_stats, profile
from vectorlake.operators.topology import feature_centroids
from vectorlake.session import checkpoint_counting, checkpoint_dir, spark_job

CLUSTER_MIN_FEATURES = 100
MAX_CLUSTERS = 5
KMEANS_SEED = 42
KMEANS_TOLERANCE = 1e-7  # the share of its squared distance that a vector may still gain by changing its cluster
NAME_LENGTH = 50
WORD_PATTERN = r"[A-Za-z]+"
# Common English words that are not nouns, used by the noun rule for names.
NON_NOUNS = ["new", "old", "big", "small", "large", "high", "low", "long", "short", "good", "bad", "open",
             "closed", "main", "total", "other", "first", "last", "next", "north", "south", "east", "west",
             "upper", "lower", "active", "inactive", "public", "private", "true", "false", "yes", "no", "is",
             "has", "was", "are", "be", "do", "get", "set", "make", "built", "made", "used", "very", "more",
             "most", "less", "least", "each", "every", "some", "any", "all", "many", "much", "few", "own"]


def _stop_words() -> list[str]:
    from pyspark.ml.feature import StopWordsRemover
    return StopWordsRemover.loadDefaultStopWords("english")


def _format_fixed(values: pd.Series, digits: pd.Series) -> pd.Series:
    return pd.Series([None if v is None or pd.isna(v) else f"{v:.{int(d)}f}" for v, d in zip(values, digits)])


def format_fixed(value, digits) -> F.Column:
    """Fixed-point text correctly rounded from the exact binary value (a small
    vectorized helper, used on one row per layer)."""
    return pandas_udf(_format_fixed, "string")(value, digits)


# -- naming ---------------------------------------------------------------------------------
def score_name_columns(p: profile.LayerProfile) -> DataFrame:
    """Per attribute a name score in tenths: per lower-cased header word +10 if a
    noun and +5 if not a stop word; with non-blank samples, +2 per distinct
    non-stop noun in them and +10 if 0.01 < unique / rows < 0.9."""
    spark = p.values.sparkSession
    stops = spark.createDataFrame([(w,) for w in _stop_words()], "word string").withColumn("stop", F.lit(True))
    non_nouns = spark.createDataFrame([(w,) for w in NON_NOUNS], "word string").withColumn("non_noun", F.lit(True))

    def classify(words: DataFrame) -> DataFrame:
        return (words.join(F.broadcast(stops), "word", "left").join(F.broadcast(non_nouns), "word", "left")
                .withColumn("is_stop", F.col("stop").isNotNull())
                .withColumn("is_noun", F.col("non_noun").isNull() & ~F.col("is_stop")))

    attrs = p.attributes()
    header = classify(attrs.select("layer_id", "attribute",
                                   F.explode(F.regexp_extract_all(F.lower("attribute"), F.lit(WORD_PATTERN), 0))
                                   .alias("word")))
    header_score = header.groupBy("layer_id", "attribute").agg(
        F.sum(F.when(F.col("is_noun"), 10).otherwise(0) + F.when(~F.col("is_stop"), 5).otherwise(0))
        .alias("header_score"))
    samples = profile.column_samples(p)
    sample_words = classify(samples.select("layer_id", "attribute", F.explode(
        F.regexp_extract_all(F.lower("value"), F.lit(WORD_PATTERN), 0)).alias("word")))
    noun_score = sample_words.where("is_noun").groupBy("layer_id", "attribute").agg(
        (F.count_distinct("word") * 2).alias("noun_score"))
    blank = samples.groupBy("layer_id", "attribute").agg(
        F.bool_and(F.length(F.trim("value")) == 0).alias("blank"))
    ratio = (F.col("distinct") + F.when(F.col("nonnull") < F.col("n"), 1).otherwise(0)) / F.col("n")
    j = (attrs.select("layer_id", "attribute", "position", ratio.alias("ratio"))
         .join(header_score, ["layer_id", "attribute"], "left").join(noun_score, ["layer_id", "attribute"], "left")
         .join(blank, ["layer_id", "attribute"], "left"))
    has_samples = F.col("blank").isNotNull() & ~F.col("blank")
    score = (F.coalesce("header_score", F.lit(0))
             + F.when(has_samples, F.coalesce("noun_score", F.lit(0))
                      + F.when((F.col("ratio") > 0.01) & (F.col("ratio") < 0.9), 10).otherwise(0)).otherwise(0))
    return j.select("layer_id", "attribute", "position", (score / 10.0).alias("score"))


def slug(text: F.Column) -> F.Column:
    return F.substring(F.regexp_replace(F.lower(F.trim(text)), r"\s+", "_"), 1, NAME_LENGTH)


def suggest_layer_name(p: profile.LayerProfile, as_of: DataFrame | None = None) -> DataFrame:
    """Slug of the most common value of the best-scoring attribute (first wins a
    tie), else ``layer_YYYYMMDD_HHMMSS`` at the layer's ``as_of`` time
    (``as_of``: layer_id, as_of; the current time without it)."""
    p = p.saved()
    scores = score_name_columns(p)
    best = scores.groupBy("layer_id").agg(
        F.max_by("attribute", F.struct("score", -F.col("position"))).alias("attribute")).checkpoint()
    modes = profile.column_modes(p.with_values_of(best))
    j = p.sizes.select("layer_id").join(best, "layer_id", "left").join(modes, ["layer_id", "attribute"], "left")
    if as_of is not None:
        j = j.join(as_of, "layer_id", "left")
    stamp = F.coalesce(F.col("as_of"), F.current_timestamp()) if as_of is not None else F.current_timestamp()
    usable = F.col("mode").isNotNull() & ~F.col("mode").isin("0", "False", "") & (F.length(F.trim("mode")) > 0)
    name = F.when(usable, slug(F.col("mode"))).otherwise(
        F.concat(F.lit("layer_"), F.date_format(stamp, "yyyyMMdd_HHmmss")))
    return j.select("layer_id", name.alias("name"), F.when(usable, F.col("attribute")).alias("source_attribute"))


# -- descriptions -------------------------------------------------------------------------------
def describe_layers(p: profile.LayerProfile, raw: DataFrame, layers: DataFrame) -> DataFrame:
    p = p.saved()
    summary = profile.dataset_summary(p)
    extent = layer_stats.spatial_extent(layer_stats._feature_facts(raw))
    keys = profile.key_attributes(p).select(
        "layer_id", "attr_rank",
        F.concat("attribute", F.lit(" (e.g., "), F.array_join("examples", ", "), F.lit(")")).alias("key_text"))
    key_list = keys.groupBy("layer_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("attr_rank", "key_text"))), lambda s: s["key_text"])
        .alias("keys"))
    names = layers.select(F.col("id").alias("layer_id"), "name")
    j = (summary.join(names, "layer_id").join(extent, "layer_id", "left").join(key_list, "layer_id", "left"))
    two = F.lit(2)
    s1 = F.concat(F.col("name"), F.lit(" contains "), F.col("feature_count").cast("string"), F.lit(" "),
                  F.lower("first_geometry_type"), F.lit(" features with "), F.col("attribute_count").cast("string"),
                  F.lit(" attributes."))
    s2 = F.concat(F.lit("The data covers a spatial extent of ("), format_fixed("minx", two), F.lit(", "),
                  format_fixed("miny", two), F.lit(") to ("), format_fixed("maxx", two), F.lit(", "),
                  format_fixed("maxy", two), F.lit(")."))
    s3 = F.when(F.col("numeric_count") > 0, F.when(
        F.col("text_count") > 0,
        F.concat(F.lit("It includes "), F.col("numeric_count").cast("string"), F.lit(" numeric fields and "),
                 F.col("text_count").cast("string"), F.lit(" text fields.")))
        .otherwise(F.concat(F.lit("It includes "), F.col("numeric_count").cast("string"), F.lit(" numeric fields."))))
    s4 = F.when(F.size(F.coalesce("keys", F.array().cast("array<string>"))) > 0,
                F.concat(F.lit("Key attributes include: "), F.array_join("keys", "; "), F.lit(".")))
    s5 = F.concat(F.lit("The dataset is approximately "), format_fixed("completeness", F.lit(1)), F.lit("% complete."))
    full = F.concat_ws(" ", s1, s2, s3, s4, s5)
    short = F.concat(F.lit("Dataset containing "), F.col("feature_count").cast("string"), F.lit(" features."))
    missing = F.col("first_geometry_type").isNull() | F.col("minx").isNull()
    return j.select("layer_id", F.when(missing, short).otherwise(full).alias("description"))


# -- clustering ---------------------------------------------------------------------------------
def cluster_inputs(p: profile.LayerProfile, raw: DataFrame, layers: DataFrame) -> DataFrame:
    """(layer_id, id, input_name, value, input_pos) standardized inputs of layers
    with more than 100 features and a numeric attribute."""
    p = p.saved()
    attrs = p.attributes().where(F.col("data_type").isin("integer", "double") & (F.col("n") > CLUSTER_MIN_FEATURES))
    registered = layers.select(F.col("id").alias("layer_id"))
    attrs = attrs.join(registered, "layer_id", "left_semi").select("layer_id", "attribute", "position")
    qualifying = attrs.select("layer_id").distinct()
    feats = p.features.select("layer_id", "id").join(qualifying, "layer_id", "left_semi")
    grid = feats.join(attrs, "layer_id")
    vals = p.values.where(F.col("kind").isin(props.KIND_INTEGER, props.KIND_DOUBLE)).select(
        "layer_id", "id", "attribute", "num")
    numeric = grid.join(vals, ["layer_id", "id", "attribute"], "left").select(
        "layer_id", "id", F.col("attribute").alias("input_name"), F.col("position").alias("input_pos"),
        F.coalesce("num", F.lit(0.0)).alias("raw"))
    cents = feature_centroids(raw.join(qualifying, "layer_id", "left_semi"), layers)
    cent = feats.join(cents, "id", "left")
    places = cent.select("layer_id", "id", F.inline(F.array(*[
        F.struct(F.lit(f"centroid_{c}").alias("input_name"), F.lit((1 << 20) + k).alias("input_pos"), F.coalesce(c, F.lit(0.0)).alias("raw"))
        for k, c in enumerate("xy")])))
    # Saved, since both the means and the rows below read all values.
    allv = numeric.unionByName(places).checkpoint()
    stats = allv.groupBy("layer_id", "input_name").agg(F.avg("raw").alias("mu"), F.stddev_pop("raw").alias("sd"))
    return allv.join(stats, ["layer_id", "input_name"]).select(
        "layer_id", "id", "input_name", "input_pos",
        F.when(F.col("sd") > 0, (F.col("raw") - F.col("mu")) / F.col("sd")).otherwise(F.lit(0.0)).alias("value"))


def _vectors(inputs: DataFrame) -> DataFrame:
    return inputs.groupBy("layer_id", "id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("input_pos", "value"))), lambda s: s["value"]).alias("v"))


def _in_blocks(batches):
    """The vectors (layer_id, id, v) of each layer in a batch as one row: layer_id, ids and all values in a row."""
    for batch in batches:
        layers = batch.column(0).to_numpy()
        if len(layers):
            firsts = np.flatnonzero(np.append(True, layers[1:] != layers[:-1])).astype(np.int32)
            ids = pa.ListArray.from_arrays(np.append(firsts, len(layers)).astype(np.int32), batch.column(1))
            ends = np.append(0, np.cumsum(batch.column(2).value_lengths().to_numpy()))
            values = pa.ListArray.from_arrays(ends[np.append(firsts, len(layers))].astype(np.int32), batch.column(2).flatten())
            yield pa.record_batch([pa.array(layers[firsts]), ids, values], names=["layer_id", "ids", "v"])


def _distances(v: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to each cluster's centre; ``sums`` has a cluster's size and the sums of its vectors."""
    with np.errstate(invalid="ignore", divide="ignore"):
        centres = sums[:, 1:] / sums[:, :1]
        far = np.column_stack([((v - c) ** 2).sum(axis=1) for c in centres])
    return np.where(np.isnan(far), np.inf, far)  # nothing is near a cluster without vectors


def _block_columns(batch):
    """layer_id, ids, vectors and the clusters ``before`` and ``now`` of each block."""
    for i in range(batch.num_rows):
        ids, v, before, now = (batch.column(name)[i].values.to_numpy() for name in ("ids", "v", "before", "now"))
        v = v.reshape(len(ids), -1)
        yield i, ids, v, *(c.reshape(-1, v.shape[1] + 1) for c in (before, now))


def _lloyd_round(batches):
    """One round for each block; a block that holds its whole layer goes on until no vector has a nearer centre."""
    for batch in batches:
        rows = []
        for i, ids, v, before, now in _block_columns(batch):
            whole = batch.column("n")[i].as_py() == len(ids)
            own = _distances(v, before).argmin(axis=1)
            started = batch.column("moved")[i].as_py() is None
            while True:
                far = _distances(v, now)
                best = far.argmin(axis=1)
                every = np.arange(len(v))
                moved = len(v) if started else int((far[every, best] < far[every, own] * (1 - KMEANS_TOLERANCE)).sum())
                sums = np.zeros_like(now)
                np.add.at(sums, best, np.column_stack([np.ones(len(v)), v]))
                if not whole or not moved:
                    break
                before, now, own, started = now, sums, best, False
            rows.append((before.ravel(), now.ravel(), sums.ravel(), moved))
        columns = [pa.array(c) for c in zip(*rows)] if rows else [pa.array([], pa.list_(pa.float64()))] * 3 + [pa.array([], pa.int64())]
        yield pa.record_batch([batch.column("layer_id"), batch.column("n"), *columns], names=["layer_id", "n", "before", "now", "next", "moved"])


def _nearest_labels(batches):
    for batch in batches:
        for i, ids, v, before, _now in _block_columns(batch):
            yield pa.record_batch([pa.array(np.full(len(ids), batch.column("layer_id")[i].as_py())), pa.array(ids),
                                   pa.array(_distances(v, before).argmin(axis=1).astype(np.int32))], names=["layer_id", "id", "label"])


def _next_clusters(blocks: DataFrame, clusters: DataFrame) -> tuple[DataFrame, int]:
    """The clusters (layer_id, n, before, now, moved) after a round, and the number of layers that go on."""
    kept = "layer_id bigint, n bigint, before array<double>, now array<double>, next array<double>, moved bigint"
    total = "reduce(array_sort(collect_list(next)), transform(first(next), x -> 0D), (a, b) -> zip_with(a, b, (x, y) -> x + y))"
    found = blocks.join(clusters, "layer_id").mapInArrow(_lloyd_round, kept).groupBy("layer_id", "n").agg(
        F.first("before").alias("before"), F.first("now").alias("now"), F.expr(total).alias("next"), F.sum("moved").alias("moved"))
    # Where nothing moved, the clusters stay those that the vectors are labelled by.
    return checkpoint_counting(found.selectExpr("layer_id", "n", "if(moved > 0, now, before) as before", "if(moved > 0, next, now) as now", "moved"),
                               F.col("moved") > 0)


def kmeans_all_layers(vectors: DataFrame, k_max: int = MAX_CLUSTERS, seed: int = KMEANS_SEED) -> DataFrame:
    """Lloyd's k-means for every layer at once: (layer_id, id, label).

    Seeds are the first k distinct vectors of each layer in hash order of
    (seed, layer, id), so a fixed seed and input repeat the same fit.  Rounds end
    when no vector is nearer to another centre by more than KMEANS_TOLERANCE: then
    each one is with a nearest centre of the final clusters.  Vectors are kept in
    blocks, of which a round returns only sums.  Layers of one block are done after
    the first round, and settled layers take no part in later ones.
    """
    checkpoint_dir(vectors.sparkSession)
    vectors = vectors.select("layer_id", "id", "v").checkpoint()
    blocks = vectors.repartitionByRange("layer_id", "id").sortWithinPartitions("layer_id").mapInArrow(
        _in_blocks, "layer_id bigint, ids array<bigint>, v array<double>").checkpoint()
    ranked = vectors.withColumn("h", unit_draw(seed, F.col("layer_id"), F.col("id"), 0))
    distinct_vecs = ranked.groupBy("layer_id", "v").agg(F.min("h").alias("h"))
    w = Window.partitionBy("layer_id").orderBy("h")
    seeds = distinct_vecs.withColumn("label", F.row_number().over(w) - 1).where(F.col("label") < k_max)
    now = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("label", "v"))), lambda s: F.concat(F.array(F.lit(1.0)), s["v"])))
    clusters = seeds.groupBy("layer_id").agg(now.alias("now")).join(vectors.groupBy("layer_id").agg(F.count("*").alias("n")), "layer_id")
    clusters, unsettled = _next_clusters(blocks, clusters.selectExpr("layer_id", "n", "now as before", "now", "bigint(null) as moved"))
    settled = clusters.where("moved = 0")
    large = blocks.join(clusters.where("moved > 0").select("layer_id"), "layer_id", "left_semi").checkpoint() if unsettled else None
    while unsettled:
        clusters, still = _next_clusters(large, F.broadcast(clusters.where("moved > 0")))
        if still < unsettled:
            settled = settled.unionByName(clusters.where("moved = 0"))
        unsettled = still
    return blocks.join(settled, "layer_id").mapInArrow(_nearest_labels, "layer_id bigint, id bigint, label int")


def cluster_features(inputs: DataFrame) -> DataFrame:
    """(layer_id, id, label, n_clusters): labels renumbered by first appearance in id order."""
    labels = kmeans_all_layers(_vectors(inputs))
    first = labels.groupBy("layer_id", "label").agg(F.min("id").alias("first_id"))
    order = first.withColumn("new", (F.row_number().over(Window.partitionBy("layer_id").orderBy("first_id")) - 1)
                             .cast("int"))
    counts = order.groupBy("layer_id").agg(F.count("*").cast("int").alias("n_clusters"))
    return labels.join(order, ["layer_id", "label"]).join(counts, "layer_id").select(
        "layer_id", "id", F.col("new").alias("label"), "n_clusters")


def features_used(inputs: DataFrame) -> DataFrame:
    """Per clustered layer the attribute inputs in order (centroid excluded)."""
    names = inputs.where(~F.col("input_name").isin("centroid_x", "centroid_y")) \
        .select("layer_id", "input_pos", "input_name").distinct()
    return names.groupBy("layer_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("input_pos", "input_name"))), lambda s: s["input_name"])
        .alias("features_used"))


@dataclass
class LayerAnalysis:
    """What an analysis finds: one row per layer, and the tables that it sums up."""
    layers: DataFrame
    quality: DataFrame
    labels: DataFrame
    features_used: DataFrame


def analyze_layers(p: profile.LayerProfile, raw: DataFrame, layers: DataFrame) -> LayerAnalysis:
    p = p.saved()
    summary = profile.dataset_summary(p).select("layer_id", "feature_count")
    registered = layers.select(F.col("id").alias("layer_id"))
    quality = profile.data_quality_profile(p).join(registered, "layer_id", "left_semi").checkpoint(eager=True)
    inputs = cluster_inputs(p, raw, layers).checkpoint(eager=True)
    labels = cluster_features(inputs).checkpoint(eager=True)
    clusters = labels.groupBy("layer_id").agg(F.first("n_clusters").alias("n_clusters"))
    quality_rows = quality.groupBy("layer_id").agg(F.count("*").alias("quality_rows"))
    desc = describe_layers(p, raw, layers)
    j = (summary.join(registered, "layer_id", "left_semi").join(quality_rows, "layer_id", "left")
         .join(clusters, "layer_id", "left").join(desc, "layer_id", "left"))
    clustered = F.col("n_clusters").isNotNull()
    text = F.when(clustered, F.concat(F.col("description"), F.lit(" The data can be naturally grouped into "),
                                      F.col("n_clusters").cast("string"),
                                      F.lit(" clusters based on its attributes."))).otherwise(F.col("description"))
    found = j.select("layer_id", "feature_count", F.coalesce("quality_rows", F.lit(0)).cast("long").alias("quality_rows"),
                     clustered.alias("clustered"), F.col("n_clusters").cast("int").alias("n_clusters"),
                     text.alias("description"))
    return LayerAnalysis(found, quality, labels, features_used(inputs))


def _load(spark, data_dir):
    raw = catalog.read_table(spark, data_dir, "stored_features")
    return profile.LayerProfile(raw), raw, catalog.layers(spark, data_dir)


@spark_job
def score_name_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_name_columns(_load(spark, data_dir)[0])


@spark_job
def suggest_layer_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p, raw, _layers = _load(spark, data_dir)
    stamps = raw.groupBy("layer_id").agg(F.min("created_at").alias("as_of"))
    return suggest_layer_name(p, stamps)


@spark_job
def describe_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_layers(*_load(spark, data_dir))


@spark_job
def cluster_inputs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_inputs(*_load(spark, data_dir)).drop("input_pos")


@spark_job
def cluster_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster labels; the store's ``cluster_attributes`` table gets the attributes that each layer was clustered by."""
    from vectorlake.plans.store import seeded_store
    checkpoint_dir(spark)
    inputs = cluster_inputs(*_load(spark, data_dir)).checkpoint(eager=True)
    seeded_store(spark, data_dir).replace_folder("cluster_attributes", features_used(inputs))
    return cluster_features(inputs)


@spark_job
def analyze_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis of each layer; the store gets its parts as the tables ``layer_quality``, ``cluster_labels`` and
    ``cluster_attributes``."""
    from vectorlake.plans.store import seeded_store
    checkpoint_dir(spark)
    found = analyze_layers(*_load(spark, data_dir))
    store = seeded_store(spark, data_dir)
    with store.transaction():
        store.replace_folder("layer_quality", found.quality)
        store.replace_folder("cluster_labels", found.labels)
        store.replace_folder("cluster_attributes", found.features_used)
    return found.layers
