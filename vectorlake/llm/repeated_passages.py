"""Removal of passages that an earlier document already has.

A passage counts from WINDOW words on.  Every window has an anchor, its run of ANCHOR words with the smallest hash, so
equal windows have equal anchors.  An anchor's owner is the first document that has it.  Each later document's windows
around the anchor are searched in an FM-index of the owners' texts.  A window that the owner lacks may still stand
in another earlier document, so those are compared among themselves by their hashes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlake.catalog import read_table
from vectorlake.llm.components import saved, tasks_together, whole_tasks
from vectorlake.llm.fm_index import FmIndex
from vectorlake.llm.row_keys import HIGH, with_text_keys
from vectorlake.llm.words import Words, column_bytes, hash_runs, hash_words, ranges, split_words, text_chunks
from vectorlake.session import spark_job

WINDOW, ANCHOR = 50, 25
PROBE = 4                   # words around a mismatch that are looked up before single windows are
TASK_WORDS = 250_000        # words searched in one owner's text by one task; beyond that the owner's text goes to several
INDEX_WORDS = 1_000_000     # words of the texts in one index, or one longer text


def window_anchors(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The starts of all windows, the start of each one's anchor, and the hashes of all runs of ANCHOR words."""
    runs = hash_runs(hashes, ANCHOR)
    if len(hashes) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), runs
    best, width, span = np.arange(len(runs)), 1, WINDOW - ANCHOR + 1
    while width < span:
        step = min(width, span - width)
        left, right = best[:-step], best[step:]
        best = np.where(runs[right] < runs[left], right, left)
        width += step
    sizes = np.maximum(np.diff(words.first) - WINDOW + 1, 0)
    starts = ranges(words.first[:-1], sizes)
    return starts, best[starts], runs


def joined_words(words: Words, keep: np.ndarray | None = None) -> list[bytes]:
    """Each row's words, or those that ``keep`` marks, joined by one space."""
    keep = np.ones(len(words.start), bool) if keep is None else keep
    start, size = words.start[keep], (words.end - words.start)[keep] + 1
    flat = np.append(words.data, np.uint8(32))[ranges(start, size)]
    ends = np.cumsum(size)
    flat[ends - 1] = 32
    cuts = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(keep)])[words.first]].tolist()
    raw = flat.tobytes()
    return [raw[a:max(a, b - 1)] for a, b in zip(cuts, cuts[1:])]


def _scan(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, the digest of all words, and the positions and hashes of the anchors."""
    def scanned(batches):
        for batch in text_chunks(batches, 1):
            words = split_words(*column_bytes(batch.column(1)))
            _, anchor, runs = window_anchors(words, hash_words(words))
            at = np.unique(anchor)
            cuts = np.searchsorted(at, words.first).astype(np.int32)
            row_start = np.repeat(words.first[:-1], np.diff(cuts))
            yield pa.record_batch(
                [batch.column(0), pa.array(np.diff(words.first), pa.int64()),
                 pa.array([hashlib.sha256(t).hexdigest() for t in joined_words(words)], pa.string()),
                 pa.ListArray.from_arrays(pa.array(cuts), pa.array(at - row_start, pa.int32())),
                 pa.ListArray.from_arrays(pa.array(cuts), pa.array(runs[at].view(np.int64)))],
                names=["doc_id", "n_words", "sha256", "positions", "keys"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(scanned, "doc_id long, n_words long, sha256 string, positions array<int>, keys array<long>"))


def _searches(texts: DataFrame) -> DataFrame:
    """What the indexes have to hold and to find: _task, doc_id, start (null: an owner's text) and words.

    ``texts`` has doc_id, text and shared: the positions of the anchors that other documents have too, with their owners
    and the number of tasks that search an owner's text.
    """
    def cut(batches):
        for batch in text_chunks(batches, 1):
            words = split_words(*column_bytes(batch.column(1)))
            hashes = hash_words(words)
            starts, anchor, _ = window_anchors(words, hashes)
            rows: list[tuple] = []
            for row, (doc_id, shared) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())):
                low, high = int(words.first[row]), int(words.first[row + 1])
                parts = {s["owner"]: s["parts"] for s in shared}
                if doc_id in parts:
                    whole = hashes[low:high].tobytes()
                    rows += [(hash((doc_id, part)), doc_id, None, whole) for part in range(parts[doc_id])]
                owner_at = np.full(high - low, doc_id, np.int64)
                owner_at[[s["position"] for s in shared]] = [s["owner"] for s in shared]
                a, b = np.searchsorted(starts, [low, high])
                owners = owner_at[anchor[a:b] - low]
                edges = np.concatenate([[0], np.flatnonzero(owners[1:] != owners[:-1]) + 1, [len(owners)]]).tolist()
                for i, j in zip(edges, edges[1:]):
                    if i < j and owners[i] != doc_id:
                        owner = int(owners[i])
                        rows.append((hash((owner, hash((doc_id,)) % parts[owner])), doc_id, i, hashes[low + i:low + j + WINDOW - 1].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                ["_task", "doc_id", "start", "words"])

    return texts.mapInArrow(cut, "_task long, doc_id long, start int, words binary")


def search_windows(index: FmIndex, text: np.ndarray, ends: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """For each word of ``text`` whether the window from there stands in an indexed text with a smaller doc_id.

    ``text`` holds segments of at least WINDOW words, with their ends and the ids of their documents.
    """
    symbols = index.symbols(text)
    found = np.zeros(len(text) + 1, np.int64)       # +1 where a run of found windows begins, -1 after it
    low = np.concatenate([[0], ends[:-1]])
    start, end, owner = low, ends.copy(), doc_ids
    single = [np.zeros((0, 2), np.int64)]
    while len(end):
        reached, lowest = index.match_back(symbols, start, end)
        long = end - reached >= WINDOW
        good = long & (lowest < owner)
        np.add.at(found, reached[good], 1)
        np.add.at(found, end[good] - WINDOW + 1, -1)
        doubt = long & ~good                         # in a later document as far as it goes: look at each window
        sizes = (end - reached - WINDOW + 1)[doubt]
        single.append(np.column_stack([ranges(reached[doubt], sizes), np.repeat(owner[doubt], sizes)]))
        # No match goes past the word before ``reached``.  Windows over that word may still match up to an earlier end.
        wall = reached - 1
        open_ones = wall >= start
        probe_end = np.minimum(wall + PROBE, end)
        hit, _ = index.match_back(symbols, np.where(open_ones, wall, end), np.where(open_ones, probe_end, end))
        reach = np.where(hit <= wall, end - 1, probe_end - 1)  # such windows end here at the latest
        first = np.maximum(wall - WINDOW + 1, start)
        sizes = np.where(open_ones, np.maximum(reach - WINDOW + 1 - first, 0), 0)
        single.append(np.column_stack([ranges(first, sizes), np.repeat(owner, sizes)]))
        going = open_ones & (wall - start >= WINDOW)
        start, end, owner = start[going], wall[going], owner[going]
    windows = np.concatenate(single)
    for part in np.array_split(windows, len(windows) // 200_000 + 1):
        reached, lowest = index.match_back(symbols, part[:, 0], part[:, 0] + WINDOW)
        good = part[(reached == part[:, 0]) & (lowest < part[:, 1]), 0]
        np.add.at(found, good, 1)
        np.add.at(found, good + 1, -1)
    return np.cumsum(found)[:-1] > 0


def _found_windows(searches: DataFrame) -> DataFrame:
    """doc_id, start and count of consecutive windows that an earlier document has; for others the hash, and count 0."""
    def search(table: pa.Table):
        indexed = np.array(table.column("start").is_null())
        blobs, doc_ids = table.column("words").to_pylist(), table.column("doc_id").to_numpy()
        begin = table.column("start").fill_null(0).to_numpy()
        texts = [np.frombuffer(b, np.uint64) for b in blobs]
        own, rest = np.flatnonzero(indexed), np.flatnonzero(~indexed)
        if not len(own) or not len(rest):
            return
        index = FmIndex(np.concatenate([texts[i] for i in own]), np.cumsum([len(texts[i]) for i in own]), doc_ids[own])
        for part in np.array_split(rest, sum(len(texts[i]) for i in rest) // INDEX_WORDS + 1):
            if not len(part):
                continue
            sizes = np.array([len(texts[i]) for i in part])
            text, ends = np.concatenate([texts[i] for i in part]), np.cumsum(sizes)
            found = search_windows(index, text, ends, doc_ids[part])
            at = ranges(ends - sizes, sizes - WINDOW + 1)      # the starts of all windows
            segment = np.searchsorted(ends, at, "right")
            hit = found[at]
            new = np.append(True, (segment[1:] != segment[:-1]) | (hit[1:] != hit[:-1])) | ~hit
            first = np.flatnonzero(new)
            counts = np.where(hit[first], np.diff(np.append(first, len(at))), 0)
            where, which = at[first], segment[first]
            yield pa.record_batch(
                [pa.array(doc_ids[part][which]), pa.array(begin[part][which] + where - (ends - sizes)[which], pa.int32()),
                 pa.array(counts, pa.int32()), pa.array(hash_runs(text, WINDOW)[where].view(np.int64))],
                names=["doc_id", "start", "count", "hash"])

    def searched(batches):
        for table, cuts in whole_tasks(batches):
            lengths = pc.binary_length(table.column("words")).to_numpy() // 8
            sizes = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
            first = 0
            for last in range(1, len(cuts)):
                if last == len(cuts) - 1 or sizes[cuts[last + 1]] - sizes[cuts[first]] > INDEX_WORDS:
                    yield from search(table.slice(cuts[first], cuts[last] - cuts[first]))
                    first = last

    return tasks_together(searches).mapInArrow(searched, "doc_id long, start int, count int, hash long")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document without the passages of 50 or more words that a document with a smaller doc_id has.

    Words are the runs between ASCII white space, as they are.  Returns doc_id, n_words, n_removed, kept_sha256 (of the kept
    words joined by one space) and kept_text (null where nothing was removed).  Passages are judged on the input,
    not on what is left.  A null text has no words.  Rows that repeat a doc_id and its text get the same result.  Of different texts
    under one doc_id, all but one count as documents with very large ids.  Rows without doc_id lose nothing.  Other
    columns of ``docs`` are not read.
    """
    named = with_text_keys(docs.select("doc_id", "text"), "_key")
    docs = named.select(F.col("_key").alias("doc_id"), "text", F.col("doc_id").cast("long").alias("_named"))
    scanned = saved(_scan(docs))
    anchors = (scanned.filter("doc_id is not null").select("doc_id", F.explode(F.arrays_zip("positions", "keys")).alias("a"))
               .select("doc_id", F.col("a.positions").alias("position"), F.col("a.keys").alias("key")))
    repeated = saved(anchors.groupBy("key").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
                     .filter("owner < last").drop("last"))
    parts = F.ceil(F.sum("n") * (WINDOW - ANCHOR) / 2 / TASK_WORDS).cast("int")
    busy = repeated.groupBy("owner").agg(parts.alias("parts")).filter("parts > 1")
    owners = repeated.join(busy, "owner", "left").select("key", "owner", F.coalesce("parts", F.lit(1)).alias("parts"))
    shared = (anchors.join(owners, "key").groupBy("doc_id")
              .agg(F.collect_list(F.struct("position", "owner", "parts")).alias("shared")))
    texts = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(shared, "doc_id")
                  .dropDuplicates(["doc_id"]).select("doc_id", "text", "shared"))
    windows = saved(_found_windows(_searches(texts)))
    unknown = windows.filter("count = 0").select("doc_id", "start", "hash")
    firsts = unknown.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    later = unknown.join(firsts, "hash").filter("doc_id > first").select("doc_id", "start", F.lit(1).alias("count"))
    removed = (windows.filter("count > 0").select("doc_id", "start", "count").unionByName(later)
               .groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("removed")))

    def shortened(batches):
        for batch in text_chunks(batches, 1):
            words = split_words(*column_bytes(batch.column(1)))
            edge = np.zeros(len(words.start) + 1, np.int64)
            for row, spans in enumerate(batch.column(2).to_pylist()):
                for span in spans:
                    at = int(words.first[row]) + span["start"]
                    edge[at] += 1
                    edge[at + span["count"] + WINDOW - 1] -= 1
            gone = np.cumsum(edge)[:-1] > 0
            texts = joined_words(words, ~gone)
            total = np.concatenate([[0], np.cumsum(gone)])[words.first]
            yield pa.record_batch([batch.column(0), pa.array(np.diff(total), pa.int64()),
                                   pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                                   pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())],
                                  names=["doc_id", "n_removed", "new_sha256", "kept_text"])

    changed = (texts.select("doc_id", "text").join(removed, "doc_id").select("doc_id", "text", "removed")
               .mapInArrow(shortened, "doc_id long, n_removed long, new_sha256 string, kept_text string"))
    further = docs.filter(F.col("doc_id") >= HIGH).select("doc_id", "_named").distinct()
    return (scanned.select("doc_id", "n_words", "sha256").join(changed, "doc_id", "left").join(further, "doc_id", "left")
            .select(F.coalesce("_named", "doc_id").alias("doc_id"), "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
                    F.coalesce("new_sha256", "sha256").alias("kept_sha256"), "kept_text"))


@spark_job
def remove_repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents after the removal of repeated passages."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).drop("kept_text")
