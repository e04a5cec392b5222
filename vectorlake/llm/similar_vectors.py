"""Near-duplicate embeddings by Euclidean p-stable hashing and exact cosines.

Vectors are scaled to length 1, where a high cosine is a short distance.  Each of several tables puts a vector into a
bucket by quantised random projections; close vectors share a bucket of some table.  Exact cosines within the buckets
give the links that connect vectors, and exact cosines within each connected group count every vector's links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlake.catalog import read_table
from vectorlake.llm.components import connected_components, in_blocks, local_components, saved, tasks_together, whole_tasks
from vectorlake.llm.words import mix
from vectorlake.session import spark_job

COSINE = 0.95
TABLES, PROJECTIONS, CELL = 40, 16, 2.0  # a pair with cosine 0.95 meets in 99 of 100 cases, with 0.97 in 9998 of 10,000
BLOCK_VECTORS = 1000                     # compared with each other in one task
SMALL_BUCKET = 8


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The column's values scaled to unit vectors, the offsets of its rows, and which rows are usable.

    A null or zero vector, and one with null or non-finite components, is not usable.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.array(column.value_lengths().fill_null(0), np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).copy()
    row = np.repeat(np.arange(len(lengths)), lengths)
    finite = np.isfinite(values)
    usable = (lengths > 0) & (np.bincount(row, ~finite, len(lengths)) == 0)
    values[~finite] = 0
    largest = np.zeros(len(lengths))
    np.maximum.at(largest, row, np.abs(values))
    usable &= largest > 0
    values /= np.where(largest > 0, largest, 1)[row]  # squares stay finite
    norms = np.sqrt(np.bincount(row, values * values, len(lengths)))
    return values / np.where(norms > 0, norms, 1)[row], offsets, usable


def bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """The bucket of each unit vector in every table."""
    size = vectors.shape[1]
    rng = np.random.default_rng([29, size])
    directions = rng.normal(size=(size, TABLES * PROJECTIONS))
    shifts = rng.uniform(0, CELL, TABLES * PROJECTIONS)
    cells = np.floor((vectors @ directions + shifts) / CELL).astype(np.int64).view(np.uint64)
    factors = mix(np.arange(1, PROJECTIONS + 1, dtype=np.uint64))
    keys = (mix(cells.reshape(len(vectors), TABLES, PROJECTIONS) + np.uint64(1 << 32)) * factors).sum(axis=2, dtype=np.uint64)
    return mix(keys + mix(np.arange(TABLES, dtype=np.uint64) + np.uint64(size << 16))).view(np.int64)


def _hashed(vectors: DataFrame) -> DataFrame:
    """vec_id and buckets (null for unusable vectors)."""
    def hashed(batches):
        for batch in batches:
            values, offsets, usable = unit_vectors(batch.column(1))
            keys: list = [None] * len(usable)
            sizes = np.diff(offsets)
            for size in np.unique(sizes[usable]).tolist():
                rows = np.flatnonzero(usable & (sizes == size))
                for part in np.array_split(rows, len(rows) // 2048 + 1):
                    own = values[(offsets[part][:, None] + np.arange(size)).ravel()].reshape(len(part), size)
                    for row, key in zip(part.tolist(), bucket_keys(own).tolist()):
                        keys[row] = key
            yield pa.record_batch([batch.column(0), pa.array(keys, pa.list_(pa.int64()))], names=["vec_id", "buckets"])

    return vectors.select("vec_id", "embedding").mapInArrow(hashed, "vec_id long, buckets array<long>")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Unit vectors of equal length as rows."""
    values, offsets, _ = unit_vectors(column)
    return values.reshape(len(offsets) - 1, -1)


def _links(dealt: DataFrame) -> DataFrame:
    """Links (a, b) that connect all vectors of each task as their cosines ask for; large buckets give no surplus links."""
    def linked(batches):
        for table, cuts in whole_tasks(batches):
            nodes = table.column("node").to_numpy()
            found = [np.zeros((0, 2), np.int64)]
            sizes = np.diff(cuts)
            values, offsets, _ = unit_vectors(table.column("embedding"))
            small = np.repeat(sizes <= SMALL_BUCKET, sizes)
            last = np.repeat(cuts[1:], sizes)
            for step in range(1, SMALL_BUCKET):
                left = np.flatnonzero(small & (np.arange(len(nodes)) + step < last))
                for size in np.unique(np.diff(offsets)[left]).tolist():
                    a = left[np.diff(offsets)[left] == size]
                    x, y = (values[(offsets[r][:, None] + np.arange(size))] for r in (a, a + step))
                    a = a[np.einsum("ij,ij->i", x, y) >= COSINE]
                    found.append(np.column_stack([nodes[a], nodes[a + step]]))
            for k in np.flatnonzero(sizes > SMALL_BUCKET):
                own = nodes[cuts[k]:cuts[k + 1]]
                order = np.argsort(own, kind="stable")
                unit = _matrix(table.column("embedding").slice(cuts[k], sizes[k]))[order]
                roots = local_components(unit @ unit.T >= COSINE)
                away = roots != np.arange(len(roots))
                found.append(np.column_stack([own[order][away], own[order][roots][away]]))
            pairs = np.unique(np.concatenate(found), axis=0)
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return tasks_together(dealt).mapInArrow(linked, "a long, b long")


def _link_counts(dealt: DataFrame) -> DataFrame:
    """node and the vectors it links with in its task; every pair of a group counts in one task."""
    def counted(batches):
        for table, cuts in whole_tasks(batches):
            for start, end in zip(cuts, cuts[1:]):
                task = table.slice(start, end - start)
                unit = _matrix(task.column("embedding"))
                linked = unit @ unit.T >= COSINE
                np.fill_diagonal(linked, False)
                block, other = task.column("_block").to_numpy(), task.column("_other").to_numpy()
                linked &= (block[:, None] != block[None, :]) | (block == other)[:, None]
                yield pa.record_batch([pa.array(task.column("node").to_numpy()), pa.array(linked @ task.column("copies").to_numpy())],
                                      names=["node", "n"])

    return tasks_together(dealt).mapInArrow(counted, "node long, n long").groupBy("node").agg(F.sum("n").alias("n"))


def similar_vector_groups(vectors: DataFrame) -> DataFrame:
    """Links and groups of vectors (vec_id, embedding) with a cosine of at least 0.95.

    Returns vec_id, n_links (other vectors linked directly), component_id (the smallest vec_id reachable over links, itself
    included) and kept (vec_id = component_id).  Null and zero vectors, and those with null or non-finite components, link
    with nothing; neither do vectors of different lengths.  Equal rows link with each other; a row without vec_id
    stands for itself, with no links and a null component_id.  Other columns are not read.
    """
    source = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding",
                            F.xxhash64("embedding").alias("name_a"), F.xxhash64(F.lit(1), "embedding").alias("name_b"))
    hashed = saved(_hashed(source.filter("vec_id is not null")).filter("buckets is not null").dropDuplicates(["vec_id"]))
    usable = source.join(hashed.select("vec_id"), "vec_id", "left_semi")
    classes = usable.groupBy("name_a", "name_b").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))  # equal vectors
    firsts = saved(usable.select(F.col("vec_id").alias("node"), "embedding").join(classes, "node").dropDuplicates(["node"]))
    rows = (hashed.join(firsts.select(F.col("node").alias("vec_id")), "vec_id", "left_semi")
            .select(F.col("vec_id").alias("node"), F.explode("buckets").alias("bucket")))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    met = in_blocks(rows.join(shared, "bucket", "left_semi"), "bucket", "node", BLOCK_VECTORS)
    links = _links(met.select("node", "_task").join(firsts.select("node", "embedding"), "node"))
    groups = connected_components(links)
    members = in_blocks(groups.join(firsts, "node"), "component", "node", BLOCK_VECTORS)
    counts = _link_counts(members.select("node", "embedding", "copies", "_task", "_block", "_other"))
    homes = (classes.join(groups, "node", "left").join(counts, "node", "left")
             .select("name_a", "name_b", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("_home")))
    found = usable.select("vec_id", "name_a", "name_b").join(homes, ["name_a", "name_b"]).select("vec_id", "n_links", "_home")
    return (source.select("vec_id").join(found.dropDuplicates(["vec_id"]), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("_home", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


@spark_job
def similar_vector_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all embeddings with their near duplicates."""
    return similar_vector_groups(read_table(spark, data_dir, "embeddings"))
