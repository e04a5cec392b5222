"""Near-duplicate documents by similarity sketches of their word shingles.

A document's set holds its distinct 5-word shingles.  Fast similarity sketching fills every coordinate of its sketch:
each round throws all shingles into the sketch's bins, keeps the smallest value of the earliest round in each bin,
and ends when no bin is empty; the last rounds serve one bin each, so that even a single shingle fills all.  Bands of
coordinates propose groups of documents, whose full sets then decide about every link.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlake.catalog import read_table
from vectorlake.llm.components import connected_components, in_blocks, local_components, saved, tasks_together, whole_tasks
from vectorlake.llm.row_keys import with_text_keys
from vectorlake.llm.words import column_bytes, hash_words, mix, shingle_sets, split_words, text_chunks
from vectorlake.session import spark_job

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
SKETCH_SIZE = 320               # coordinates of a sketch, at most
MISSED = 3e-6                   # share of the pairs at the threshold that have no band in common
BLOCK_DOCUMENTS = 1000          # compared with each other in one task
BLOCK_SHINGLES = 2_000_000
MATRIX_COLUMNS = 4096

_SEEDS = mix(np.arange(1, 2 * SKETCH_SIZE + 1, dtype=np.uint64))


def banding(percent: int) -> tuple[int, int]:
    """Number of bands and coordinates in each: the longest bands that miss no more than MISSED of the pairs at ``percent``."""
    fitting = []
    for rows in range(1, SKETCH_SIZE + 1):
        agree = min((percent / 100) ** rows, 1 - MISSED)
        bands = math.ceil(math.log(MISSED) / math.log1p(-agree))
        if bands * rows <= SKETCH_SIZE:
            fitting.append((bands, rows))
    if not fitting:
        raise ValueError(f"no sketch of {SKETCH_SIZE} coordinates finds pairs that are {percent} percent similar")
    return fitting[-1]


def sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` coordinates for each non-empty set."""
    sizes = np.array([len(s) for s in sets])
    items, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    empty = np.iinfo(np.uint64).max
    values = np.full((len(sets), bins), empty, np.uint64)
    flat = values.reshape(-1)
    for turn in range(2 * bins):
        hashed = mix(items ^ _SEEDS[turn])
        bin_of = (hashed >> np.uint64(40)) % np.uint64(bins) if turn < bins else np.full(len(items), turn - bins, np.uint64)
        ranked = np.uint64(turn << 40) | (hashed & np.uint64((1 << 40) - 1))
        np.minimum.at(flat, owner * bins + bin_of.astype(np.int64), ranked)
        open_sets = (values == empty).any(axis=1)
        if not open_sets.any():
            break
        going = open_sets[owner]
        if not going.all():
            items, owner = items[going], owner[going]
    return values


def band_keys(values: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A key of every band of each sketch."""
    keys = (mix(values.reshape(len(values), bands, rows)) * _SEEDS[:rows]).sum(axis=2, dtype=np.uint64)
    return mix(keys + _SEEDS[:bands])


def _sketch_table(docs: DataFrame, percent: int) -> DataFrame:
    """doc_id, n_shingles, two hashes that name the set, and the band keys; the last three are null for an empty set."""
    bands, rows = banding(percent)

    def sketched(batches):
        for batch in text_chunks(batches, 1):
            words = split_words(*column_bytes(batch.column(1)))
            sets = shingle_sets(words, hash_words(words, fold_case=True), SHINGLE_WORDS)
            full = [s for s in sets if len(s)]
            keys = iter(band_keys(sketches(full, bands * rows), bands, rows).view(np.int64).tolist() if full else [])
            names = [(int(mix(s).sum(dtype=np.uint64).view(np.int64)), int(mix(s ^ _SEEDS[0]).sum(dtype=np.uint64).view(np.int64)))
                     if len(s) else (None, None) for s in sets]
            yield pa.record_batch(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([a for a, _ in names], pa.int64()),
                 pa.array([b for _, b in names], pa.int64()), pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "name_a", "name_b", "bands"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(sketched, "doc_id long, n_shingles long, name_a long, name_b long, bands array<long>"))


def _verified_links(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the documents of each group as their full sets ask for.

    ``members`` has node, component and n_shingles.  Only links that join parts of a task's documents are returned, not
    all pairs.
    """
    dealt = in_blocks(members, "component", "node", BLOCK_DOCUMENTS, F.col("n_shingles"), BLOCK_SHINGLES)
    places = dealt.groupBy("node").agg(F.collect_list("_task").alias("_tasks"))
    texts = (docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(places, "node")
             .select("node", "text", "_tasks"))

    def with_sets(batches):
        for batch in text_chunks(batches, 1):
            words = split_words(*column_bytes(batch.column(1)))
            sets = shingle_sets(words, hash_words(words, fold_case=True), SHINGLE_WORDS)
            yield pa.record_batch([batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary()), batch.column(2)],
                                  names=["node", "shingles", "_tasks"])

    def linked(batches):
        for table, cuts in whole_tasks(batches):
            for start, end in zip(cuts, cuts[1:]):
                task = table.slice(start, end - start)
                nodes = task.column("node").to_numpy()
                order = np.unique(nodes, return_index=True)[1]  # by id, once each
                blobs = task.column("shingles").take(pa.array(order)).to_pylist()
                roots = local_components(similar_sets([np.frombuffer(b, np.uint64) for b in blobs], percent))
                nodes, away = nodes[order], roots != np.arange(len(order))
                yield pa.record_batch([pa.array(nodes[away]), pa.array(nodes[roots][away])], names=["a", "b"])

    dealt_sets = (texts.mapInArrow(with_sets, "node long, shingles binary, _tasks array<long>")
                  .select("node", "shingles", F.explode("_tasks").alias("_task")))
    return tasks_together(dealt_sets).mapInArrow(linked, "a long, b long")


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets are at least ``percent`` percent similar, from the exact sizes of all intersections."""
    sizes = np.array([len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS):
        a, b = np.searchsorted(column, [start, start + MATRIX_COLUMNS])
        part = np.zeros((len(sets), min(MATRIX_COLUMNS, int(column[-1]) + 1 - start)), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        common += part @ part.T
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def near_duplicate_groups(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Groups of documents that are linked by shingle sets of at least ``percent`` percent Jaccard similarity.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links, itself included) and kept
    (doc_id = component_id).  A-Z count as a-z.  A text of fewer than five words is one shingle; null texts and texts
    without words have none and are linked with nothing.  Rows that repeat a doc_id and its text are in one group; a
    row without doc_id has a null component_id and is kept.  Other columns of ``docs`` are not read.
    """
    table = saved(_sketch_table(docs, percent))
    named = table.filter(F.col("doc_id").isNotNull() & F.col("name_a").isNotNull())
    classes = named.groupBy("name_a", "name_b").agg(F.min("doc_id").alias("first_id"))  # equal sets act as one document
    firsts = named.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).filter("b < last")
    proposed = banded.join(buckets, "band").select(F.col("doc_id").alias("a"), "b")
    groups = connected_components(proposed).join(firsts.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    found = connected_components(_verified_links(docs, groups, percent))
    homes = (classes.join(found, F.col("first_id") == F.col("node"), "left")
             .select("name_a", "name_b", F.coalesce("component", "first_id").alias("_home")))
    return (table.drop("bands").join(homes, ["name_a", "name_b"], "left")
            .select("doc_id", "n_shingles", F.coalesce("_home", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The rows of ``docs``, with all their columns, that stay when one document of each group is kept.

    Of rows that repeat a doc_id and its text one stays; different texts count as different documents even if they share a
    doc_id.  Rows without doc_id all stay.
    """
    key, own = "_text_key", "_row_without_id"
    while key in docs.columns or own in docs.columns:
        key, own = f"_{key}", f"_{own}"
    keyed = with_text_keys(docs, key)
    groups = near_duplicate_groups(keyed.select(F.col(key).alias("doc_id"), "text"), percent)
    removed = groups.filter(~F.col("kept")).select(F.col("doc_id").alias(key)).distinct()
    rest = keyed.join(removed, key, "left_anti")
    return (rest.withColumn(own, F.when(F.col(key).isNull(), F.monotonically_increasing_id()))
            .dropDuplicates([key, own]).select(docs.columns))


@spark_job
def near_duplicate_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents with their near duplicates."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
