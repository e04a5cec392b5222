"""The layer store: four Parquet tables and the jobs that maintain them.

Tables: ``spatial_layers`` (the registry), ``stored_features`` (partitioned by
layer_id), ``layer_attributes`` and ``upload_history``; jobs may add their own.
A table is a list of Parquet folders.  Appends add a folder, rewrites replace
the list, and deletes add a folder of deleted keys that readers leave out, so
nothing is changed in place.

Numbered commit files list the folders of all tables.  Each is moved into place
whole and never replaced: readers see all changes of a transaction or none, a
stop at any point leaves the last commit valid, and of two writers that start
from the same commit the later one gets a ``StoreConflict`` and loses no rows of
the other.
"""

from __future__ import annotations

import json
import uuid
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorlake import catalog
from vectorlake.catalog import GEOM_DDL
from vectorlake.session import checkpoint_dir, spark_job, store_root

LAYERS_DDL = ("id bigint, name string, description string, geometry_type string, srid int, style string, "
              "created_at timestamp, updated_at timestamp")
FEATURES_DDL = f"id bigint, layer_id bigint, geometry {GEOM_DDL}, properties string, created_at timestamp"
ATTRIBUTES_DDL = "id bigint, layer_id bigint, name string, attribute_type string, description string"
HISTORY_DDL = ("id bigint, filename string, file_type string, layer_id bigint, status string, "
               "error_message string, uploaded_at timestamp")

STORE_TABLES = {
    "spatial_layers": LAYERS_DDL,
    "stored_features": FEATURES_DDL,
    "layer_attributes": ATTRIBUTES_DDL,
    "upload_history": HISTORY_DDL,
}
PARTITION_COLUMNS = {"stored_features": ["layer_id"]}


DELETED_KEYS = "deleted:"  # marks a folder of deleted keys in a table's list; it applies to the folders before it


class StoreConflict(RuntimeError):
    """Another writer committed since this transaction began; run it again."""


class LayerStore:
    """Versioned Parquet tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._hadoop.Path(self.root).getFileSystem(self._conf)
        self._staged: dict[str, list[str] | None] | None = None  # all tables, while a transaction is open

    # -- commits -------------------------------------------------------
    def _commit_path(self, name: str):
        return self._hadoop.Path(f"{self.root}/_commits/{name}")

    def _last_commit(self) -> tuple[int, dict[str, list[str] | None]]:
        """Number and table lists of the newest commit; 0 and none in a new store."""
        folder = self._hadoop.Path(f"{self.root}/_commits")
        if not self._fs.exists(folder):
            return 0, {}
        names = [f.getPath().getName() for f in self._fs.listStatus(folder)]
        number = max((int(n) for n in names if n.isdigit()), default=0)
        if number == 0:
            return 0, {}
        stream = self._fs.open(self._commit_path(f"{number:012d}"))
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return number, json.loads(text)

    def _publish(self, number: int, tables: dict[str, list[str] | None]) -> None:
        draft, final = self._commit_path(f"draft-{uuid.uuid4().hex}"), self._commit_path(f"{number:012d}")
        out = self._fs.create(draft, False)
        try:
            out.write(bytearray(json.dumps(tables).encode("utf-8")))
        finally:
            out.close()
        keep_existing = self.spark.sparkContext._gateway.new_array(self._hadoop.Options.Rename, 0)
        try:
            self._hadoop.FileContext.getFileContext(draft.toUri(), self._conf).rename(draft, final, keep_existing)
        except Py4JJavaError as error:
            if self._fs.exists(final):
                raise StoreConflict(f"commit {number} of {self.root} was made by another writer") from error
            raise

    @contextmanager
    def transaction(self):
        """Make all changes inside the block visible together, or none if it fails.

        Inside the block this store object reads its own changes.  A block within another joins it.
        """
        if self._staged is not None:
            yield self
            return
        number, before = self._last_commit()
        self._staged = dict(before)
        try:
            yield self
            if self._staged != before:
                self._publish(number + 1, self._staged)
        finally:
            self._staged = None

    def folders(self, name: str) -> list[str] | None:
        """The folders of a table, or None when the table does not exist."""
        tables = self._staged if self._staged is not None else self._last_commit()[1]
        return tables.get(name)

    def _set_folders(self, name: str, folders: list[str] | None) -> None:
        with self.transaction():
            self._staged[name] = folders

    # -- table operations ------------------------------------------------
    def exists(self, name: str) -> bool:
        return self.folders(name) is not None

    def schema(self, name: str) -> T.StructType:
        return T._parse_datatype_string(STORE_TABLES[name])

    def read(self, name: str) -> DataFrame:
        folders = self.folders(name)
        if folders is None:
            raise ValueError(f"table {name} does not exist")
        schema = self.schema(name)
        df = self.spark.createDataFrame([], schema)
        for f in folders:
            if f.startswith(DELETED_KEYS):
                keys = self.spark.read.parquet(f.removeprefix(DELETED_KEYS))
                df = df.join(keys, keys.columns, "left_anti")
                continue
            # A partitioned folder written with no rows holds no file to take a schema from.
            own = f.startswith(f"{self.root}/")
            part = (self.spark.read.schema(schema) if own else self.spark.read).parquet(f)
            df = df.unionByName(part.select(*[F.col(c.name).cast(c.dataType) for c in schema.fields]))
        return df

    def _write_folder(self, name: str, df: DataFrame) -> str:
        folder = f"{self.root}/{name}/v-{uuid.uuid4().hex[:12]}"
        schema = self.schema(name)
        w = df.select(*[F.col(c.name).cast(c.dataType) for c in schema.fields]).write.mode("errorifexists")
        if name in PARTITION_COLUMNS:
            w = w.partitionBy(*PARTITION_COLUMNS[name])
        w.parquet(folder)
        return folder

    def create(self, name: str) -> None:
        """Create an empty table (replacing the pointer of a dropped one)."""
        empty = self.spark.createDataFrame([], self.schema(name))
        self._set_folders(name, [self._write_folder(name, empty)])

    def overwrite(self, name: str, df: DataFrame) -> None:
        with self.transaction():
            self._set_folders(name, [self._write_folder(name, df)])

    def append(self, name: str, df: DataFrame) -> None:
        with self.transaction():
            if not self.exists(name):
                self.create(name)
            self._set_folders(name, self.folders(name) + [self._write_folder(name, df)])

    def delete(self, name: str, keys: DataFrame) -> None:
        """Delete the rows whose values in the columns of ``keys`` stand there.

        Only the keys are written.  Later reads leave the rows out, and ``compact`` drops them for good.
        """
        with self.transaction():
            folder = f"{self.root}/{name}/deleted-{uuid.uuid4().hex[:12]}"
            keys.distinct().write.mode("errorifexists").parquet(folder)
            self._set_folders(name, self.folders(name) + [DELETED_KEYS + folder])

    def compact(self, name: str) -> None:
        """Write a table anew as one folder without its deleted rows."""
        with self.transaction():
            self.overwrite(name, self.read(name))

    def add_folder(self, name: str, df: DataFrame) -> None:
        """Append rows to a table of a job's own, with the columns that ``df`` has; ``folders`` lists its Parquet."""
        with self.transaction():
            folder = f"{self.root}/{name}/v-{uuid.uuid4().hex[:12]}"
            df.write.mode("errorifexists").parquet(folder)
            self._set_folders(name, (self.folders(name) or []) + [folder])

    def replace_folder(self, name: str, df: DataFrame) -> None:
        """Like ``add_folder``, but the new rows take the place of all earlier ones."""
        with self.transaction():
            self._set_folders(name, None)
            self.add_folder(name, df)

    def drop(self, name: str) -> None:
        self._set_folders(name, None)

    def attach(self, name: str, folder: str) -> None:
        """Register an existing Parquet folder or file as the table's content."""
        self._set_folders(name, [folder])

    def row_count(self, name: str) -> int:
        return self.read(name).count() if self.exists(name) else 0


def seeded_store(spark: SparkSession, data_dir: str, root: str | None = None) -> LayerStore:
    """A store whose registry and features are the given input tables."""
    store = LayerStore(spark, root or store_root(spark))
    with store.transaction():
        for name in ("spatial_layers", "stored_features"):
            if not store.exists(name):
                store.attach(name, f"{data_dir.rstrip('/')}/{name}.parquet")
    return store


# -- style helpers ---------------------------------------------------------
def json_object_text(text: F.Column) -> F.Column:
    """The text when it parses as a JSON object, else NULL."""
    v = F.try_parse_json(text)
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), text)


def iso_utc(ts: F.Column) -> F.Column:
    """ISO-8601 text in UTC with six fraction digits and an explicit offset."""
    utc = F.to_utc_timestamp(ts, F.current_timezone())
    return F.concat(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


# -- registry jobs -------------------------------------------------------------
def list_layers(layers: DataFrame) -> DataFrame:
    style = json_object_text(F.col("style"))
    color = F.try_variant_get(F.try_parse_json(style), "$.color", "string")
    return layers.select("id", "name", "description", "geometry_type", style.alias("style"),
                         color.alias("style_color"), iso_utc(F.col("created_at")).alias("created_at"))


def find_layer(requests: DataFrame, layers: DataFrame) -> DataFrame:
    reg = layers.select(F.col("id").alias("layer_id"), F.lit(True).alias("found"), "name",
                        json_object_text(F.col("style")).alias("style"))
    return requests.select("request_id", "layer_id").join(reg, "layer_id", "left").select(
        "request_id", "layer_id", F.coalesce(F.col("found"), F.lit(False)).alias("found"), "name", "style")


def with_sequence(df: DataFrame, order: list[str], start: F.Column | int, name: str = "seq") -> DataFrame:
    """Add consecutive numbers start, start + 1, ... in ``order``.

    The rows are range-partitioned and numbered from per-partition offsets, so
    no single task or window holds the whole table.
    """
    checkpoint_dir(df.sparkSession)
    # An id is its partition's number in the upper bits and the row's place in the lower 33.
    placed = df.sort(*order).withColumn("_place", F.monotonically_increasing_id()).checkpoint(eager=True)
    placed = placed.withColumn("_part", F.shiftright("_place", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.count("*").alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    place = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.join(F.broadcast(offsets), "_part")  # one row for each partition
            .withColumn(name, start_col + F.col("_before") + place).drop("_part", "_place", "_before"))


def register_layers(landing: DataFrame, layers: DataFrame) -> DataFrame:
    """Candidates per upload request; new names get the next ids in arrival order."""
    files = catalog.distinct_rows(landing, "file_id")
    trimmed = F.trim(F.col("requested_name"))
    cand = (files.where(trimmed.isNotNull() & (F.length(trimmed) > 0))
            .groupBy("request_id")
            .agg(F.min_by(F.struct(trimmed.alias("name"), "arrived_at", "file_id"),
                          F.struct("arrived_at", "file_id")).alias("c"))
            .select("request_id", "c.name", "c.arrived_at", "c.file_id"))
    existing = layers.select("name").distinct().withColumn("taken", F.lit(True))
    first_of_name = Window.partitionBy("name").orderBy("arrived_at", "file_id")
    marked = (cand.join(existing, "name", "left")
              .withColumn("name_rank", F.row_number().over(first_of_name))
              .withColumn("registered", F.col("taken").isNull() & (F.col("name_rank") == 1)))
    max_id = layers.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    reg = with_sequence(marked.where("registered").select("request_id", "arrived_at", "file_id"),
                        ["arrived_at", "file_id"], int(max_id) + 1, "layer_id")
    return marked.join(reg.select("request_id", "layer_id"), "request_id", "left").select(
        "request_id", "name", "registered", "layer_id")


def valid_restyles(requests: DataFrame) -> DataFrame:
    return requests.where((F.lower("action") == "restyle") & json_object_text(F.col("style")).isNotNull())


def restyle_layers(layers: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New registry with each layer's latest valid requested style, and rows
    affected per restyle request."""
    winners = valid_restyles(requests).groupBy("layer_id").agg(
        F.max_by(F.struct("style", "requested_at", "request_id"),
                 F.struct("requested_at", "request_id")).alias("w"))
    j = layers.join(winners.withColumnRenamed("layer_id", "id"), "id", "left")
    updated = j.select(
        "id", "name", "description", "geometry_type", "srid",
        F.when(F.col("w").isNotNull(), F.col("w.style")).otherwise(F.col("style")).alias("style"),
        "created_at",
        F.when(F.col("w").isNotNull(), F.col("w.requested_at")).otherwise(F.col("updated_at")).alias("updated_at"))
    known = layers.select(F.col("id").alias("layer_id"), F.lit(1).alias("hit"))
    affected = (requests.where(F.lower("action") == "restyle").join(known, "layer_id", "left")
                .select("request_id", "layer_id",
                        F.when(json_object_text(F.col("style")).isNotNull(), F.coalesce("hit", F.lit(0)))
                        .otherwise(F.lit(0)).alias("rows_affected")))
    return updated, affected


def delete_report(layers: DataFrame, features: DataFrame, requests: DataFrame) -> DataFrame:
    targets = requests.where(F.lower("action") == "delete").select("layer_id").distinct()
    counts = (features.select("layer_id", "id").join(targets, "layer_id", "left_semi")
              .groupBy("layer_id").agg(F.count_distinct("id").alias("features_deleted")))
    existed = layers.select(F.col("id").alias("layer_id"), F.lit(True).alias("layer_existed"))
    return (targets.join(existed, "layer_id", "left").join(counts, "layer_id", "left")
            .select("layer_id", F.coalesce("layer_existed", F.lit(False)).alias("layer_existed"),
                    F.coalesce("features_deleted", F.lit(0)).cast("long").alias("features_deleted")))


def delete_layers(store: LayerStore, requests: DataFrame) -> DataFrame:
    """Remove requested layers with their features, attributes and history in one
    commit, without rewriting other layers.  Returns the report; a rerun removes
    nothing more."""
    with store.transaction():
        # The report is computed lazily from the folders listed here, so the deletes below don't change it.
        report = delete_report(store.read("spatial_layers"), store.read("stored_features"), requests)
        targets = requests.where(F.lower("action") == "delete").select("layer_id").where("layer_id is not null").distinct()
        for name in ("stored_features", "layer_attributes", "upload_history"):
            if store.exists(name):
                store.delete(name, targets)
        store.delete("spatial_layers", targets.select(F.col("layer_id").alias("id")))
    return report


# What table_counts reports for a store seeded with the input registry and features.
TABLE_COUNTS_SQL = """
SELECT 'spatial_layers' AS table_name, COUNT(*) AS row_count, COUNT(DISTINCT id) AS distinct_ids FROM spatial_layers
UNION ALL SELECT 'stored_features', COUNT(*), COUNT(DISTINCT id) FROM stored_features
UNION ALL SELECT 'layer_attributes', 0, 0
UNION ALL SELECT 'upload_history', 0, 0
"""


def table_counts(store: LayerStore) -> DataFrame:
    spark = store.spark
    frames = []
    for name in STORE_TABLES:
        if store.exists(name):
            frames.append(store.read(name).agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"),
                                               F.count_distinct("id").alias("distinct_ids")))
        else:
            frames.append(spark.createDataFrame([(name, 0, 0)], "table_name string, row_count bigint, distinct_ids bigint"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def reset_tables(store: LayerStore, mode: str = "init") -> DataFrame:
    """init creates missing tables; check changes nothing; truncate empties all
    four; reset drops and recreates them.  Reports each table afterwards."""
    if mode not in ("init", "check", "truncate", "reset"):
        raise ValueError(f"unknown mode {mode}")
    before = {name: store.exists(name) for name in STORE_TABLES}
    for name in STORE_TABLES:
        if mode == "init" and not before[name]:
            store.create(name)
        elif mode == "truncate":
            store.create(name)
        elif mode == "reset":
            store.drop(name)
            store.create(name)
    rows = [(name, before[name], store.exists(name), store.row_count(name)) for name in STORE_TABLES]
    return store.spark.createDataFrame(
        rows, "table_name string, existed_before boolean, exists_after boolean, row_count bigint")


def export_layer_geojson(layers: DataFrame, features: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Status per registered layer; with ``out_dir``, write one FeatureCollection
    document per written layer and line-delimited Features."""
    from vectorlake.operators.exchange import feature_json

    feats = catalog.distinct_rows(features, "id").select("id", "layer_id", feature_json().alias("feature"))
    if out_dir:  # several steps read the encoded features
        checkpoint_dir(features.sparkSession)
        feats = feats.checkpoint(eager=True)
    counts = feats.groupBy("layer_id").agg(F.count("*").alias("feature_count"))
    report = layers.select(F.col("id").alias("layer_id"), "name").join(counts, "layer_id", "left").select(
        "layer_id", "name", F.coalesce("feature_count", F.lit(0)).cast("long").alias("feature_count"),
        F.when(F.coalesce("feature_count", F.lit(0)) > 0, F.lit("written")).otherwise(F.lit("not_found"))
        .alias("status"))
    if out_dir:
        registered = feats.join(layers.select(F.col("id").alias("layer_id")), "layer_id", "left_semi")
        write_feature_collections(registered, out_dir)
    return report


def write_feature_collections(feats: DataFrame, out_dir: str) -> None:
    """One FeatureCollection document per layer and line-delimited Features.

    ``features/layer_id=<id>/`` holds one Feature per line.  In
    ``collections/layer_id=<id>/`` the part files, concatenated in name order,
    form the layer's FeatureCollection: rows are range-partitioned on
    (layer, section, id), so a large layer is written by many tasks and no
    task holds a whole layer.  A task writes few layers, so there are not many more files than layers.
    """
    (feats.repartitionByRange("layer_id", "id").select("layer_id", "feature").write.mode("errorifexists")
     .partitionBy("layer_id").text(f"{out_dir}/features"))
    firsts = feats.groupBy("layer_id").agg(F.min("id").alias("first_id"))
    header = firsts.select("layer_id", F.lit(0).alias("k"), F.col("first_id").alias("id"),
                           F.lit('{"type":"FeatureCollection","features":[').alias("line"))
    body = feats.join(firsts, "layer_id").select(
        "layer_id", F.lit(1).alias("k"), "id",
        F.when(F.col("id") == F.col("first_id"), F.col("feature"))
        .otherwise(F.concat(F.lit(","), F.col("feature"))).alias("line"))
    footer = firsts.select("layer_id", F.lit(2).alias("k"), F.col("first_id").alias("id"), F.lit("]}").alias("line"))
    lines = header.unionByName(body).unionByName(footer)
    (lines.repartitionByRange("layer_id", "k", "id").sortWithinPartitions("layer_id", "k", "id")
     .select("layer_id", "line").write.mode("errorifexists").partitionBy("layer_id").text(f"{out_dir}/collections"))


FEATURES_PER_PIECE = 100


def layer_documents(layers: DataFrame, features: DataFrame, per_piece: int = FEATURES_PER_PIECE) -> DataFrame:
    """Each registered layer as one GeoJSON FeatureCollection, in pieces that are joined in ``piece_no`` order.

    A piece holds up to ``per_piece`` features, so a layer of any size is written by many tasks.
    """
    from vectorlake.operators.exchange import feature_json

    registered = layers.select(F.col("id").alias("layer_id")).distinct()
    feats = catalog.distinct_rows(features, "id").join(registered, "layer_id", "left_semi")
    placed = with_sequence(feats.select("id", "layer_id", feature_json().alias("feature")), ["layer_id", "id"], 0)
    spans = placed.groupBy("layer_id").agg(F.min("seq").alias("first_seq"), F.count("*").alias("feature_count"))
    piece = F.floor((F.col("seq") - F.col("first_seq")) / per_piece).cast("int") + 1
    pieces = (placed.join(spans, "layer_id").groupBy("layer_id", piece.alias("piece_no"), "feature_count")
              .agg(F.array_join(F.collect_list("feature"), ",").alias("features")))
    start = F.when(F.col("piece_no") == 1, F.lit('{"type":"FeatureCollection","features":[')).otherwise(F.lit(","))
    end = F.when(F.col("piece_no") * F.lit(per_piece).cast("long") >= F.col("feature_count"), F.lit("]}")).otherwise(F.lit(""))
    return pieces.select("layer_id", "piece_no", F.concat(start, "features", end).alias("body"), "feature_count")


# -- jobs over input tables -------------------------------------------------------
@spark_job
def list_layers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_layers(catalog.layers(spark, data_dir))


@spark_job
def find_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_layer(catalog.read_table(spark, data_dir, "layer_requests"), catalog.layers(spark, data_dir))


@spark_job
def register_layers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = catalog.read_table(spark, data_dir, "landing_files")
    store = seeded_store(spark, data_dir)
    layers = store.read("spatial_layers")
    result = register_layers(landing, layers)
    new_rows = (result.where("registered")
                .join(catalog.distinct_rows(landing, "file_id").groupBy("request_id")
                      .agg(F.min_by("requested_description", F.struct("arrived_at", "file_id")).alias("description")),
                      "request_id", "left")
                .select(F.col("layer_id").alias("id"), "name", "description",
                        F.lit("GEOMETRY").alias("geometry_type"), F.lit(4326).alias("srid"),
                        F.lit(None).cast("string").alias("style"), F.current_timestamp().alias("created_at"),
                        F.lit(None).cast("timestamp").alias("updated_at")))
    store.append("spatial_layers", new_rows)
    return result


@spark_job
def restyle_layers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the registry with the requested styles; the store's ``restyle_report`` table gets the rows affected
    by each request."""
    store = seeded_store(spark, data_dir)
    with store.transaction():
        updated, affected = restyle_layers(store.read("spatial_layers"),
                                           catalog.read_table(spark, data_dir, "layer_requests"))
        store.add_folder("restyle_report", affected)
        store.overwrite("spatial_layers", updated)
    return store.read("spatial_layers")


@spark_job
def delete_layers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = seeded_store(spark, data_dir)
    return delete_layers(store, catalog.read_table(spark, data_dir, "layer_requests"))


@spark_job
def table_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_counts(seeded_store(spark, data_dir))


@spark_job
def reset_tables_job(spark: SparkSession, data_dir: str, mode: str = "init") -> DataFrame:
    return reset_tables(seeded_store(spark, data_dir), mode)


@spark_job
def export_layer_geojson_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from vectorlake.session import scratch_path
    return export_layer_geojson(catalog.layers(spark, data_dir), catalog.read_table(spark, data_dir, "stored_features"),
                                scratch_path(spark, "geojson-export"))


@spark_job
def layer_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return layer_documents(catalog.layers(spark, data_dir), catalog.read_table(spark, data_dir, "stored_features"))
