"""Documents that contain passages of benchmark items.

Windows as long as the items, and whole documents that are a little shorter, get a SimHash fingerprint of their words.  Fingerprints within RADIUS bits agree in one
of RADIUS + 1 blocks at least, so an index by block values finds every item within the radius.  The exact similarity of
the weighted shingles then decides.  Since a window can only pass with enough of its shingles among the items' own,
only such windows are fingerprinted.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from vectorlake.catalog import read_table
from vectorlake.llm.words import Words, column_bytes, hash_runs, hash_words, ranges, split_words, text_chunks
from vectorlake.session import spark_job

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 20             # bits of 64; the index has RADIUS + 1 blocks of BLOCK_BITS bits
BLOCKS, BLOCK_BITS = RADIUS + 1, 3
ITEMS_AT_ONCE = 20_000  # a larger benchmark is searched in several parts, each sent to all tasks
_FILTER_BITS = 20


class Match(NamedTuple):
    row: int
    item: int
    start_word: int
    end_word: int
    similarity: float


def lower_words(column: pa.Array) -> Words:
    """The words of a text column in lower case."""
    return split_words(*column_bytes(pc.utf8_lower(column)))


def fingerprints(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """SimHash of the ``sizes`` words from each start: bit by bit the majority among the words' hashes."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    return np.packbits(sums[starts + sizes] > sums[starts], axis=1).view("<u8").ravel()


class ItemIndex:
    """Benchmark items, indexed by the blocks of their fingerprints."""

    def __init__(self, texts: list[str | None]):
        words = lower_words(pa.array(texts, pa.large_string()))
        hashes = hash_words(words)
        sizes = np.diff(words.first)
        self.items = np.flatnonzero(sizes >= SHINGLE_WORDS)
        self.sizes = sizes[self.items]
        runs = hash_runs(hashes, SHINGLE_WORDS)
        own = [runs[words.first[i]:words.first[i + 1] - SHINGLE_WORDS + 1] for i in self.items]
        self.shingles = [np.unique(s, return_counts=True) for s in own]
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *own]))
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.known >> np.uint64(64 - _FILTER_BITS)] = True
        self.prints = np.array([fingerprints(hashes[words.first[i]:words.first[i + 1]], np.zeros(1, np.int64), np.array([n]))[0]
                                for i, n in zip(self.items, self.sizes)], np.uint64)
        # The items that have a given length, block and block value lie together, in order of these three.
        self.lengths = np.unique(self.sizes)
        cells = self._cells(self.prints, self.sizes).ravel()
        order = np.argsort(cells, kind="stable")
        self.members = order // BLOCKS
        self.cell_starts = np.searchsorted(cells[order], np.arange(len(self.lengths) * BLOCKS << BLOCK_BITS, dtype=np.int64))
        self.cell_sizes = np.diff(np.append(self.cell_starts, len(cells)))

    def _cells(self, prints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """For every block of each fingerprint the number of its cell of the index."""
        blocks = np.arange(BLOCKS)
        values = (prints[:, None] >> (BLOCK_BITS * blocks).astype(np.uint64)) & np.uint64((1 << BLOCK_BITS) - 1)
        groups = np.searchsorted(self.lengths, sizes)[:, None] * BLOCKS + blocks
        return (groups << BLOCK_BITS) + values.astype(np.int64)

    def near(self, prints: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (window, item) within RADIUS bits where the item has the length in ``sizes``, the closest first."""
        cells = self._cells(prints, sizes)
        items = self.members[ranges(self.cell_starts[cells].ravel(), self.cell_sizes[cells].ravel())]
        windows = np.repeat(np.arange(len(prints)), self.cell_sizes[cells].sum(axis=1))
        pairs = np.unique(windows * len(self.items) + items)
        window, item = pairs // len(self.items), pairs % len(self.items)
        distance = np.bitwise_count(prints[window] ^ self.prints[item])
        order = np.argsort(distance, kind="stable")
        order = order[distance[order] <= RADIUS]
        return window[order], item[order]

    def matches(self, words: Words) -> list[Match]:
        """For each row and item the window that resembles the item, if there is one."""
        hashes = hash_words(words)
        runs = hash_runs(hashes, SHINGLE_WORDS)
        if not len(runs) or not len(self.items):
            return []
        hits = np.flatnonzero(self.filter[runs >> np.uint64(64 - _FILTER_BITS)])
        place = np.minimum(np.searchsorted(self.known, runs[hits]), len(self.known) - 1)
        hits = hits[self.known[place] == runs[hits]]
        rows = np.searchsorted(words.first, hits, "right") - 1
        inside = hits + SHINGLE_WORDS <= words.first[rows + 1]
        hits, rows, found = hits[inside], rows[inside], []
        reach = int(self.sizes.max())
        splits = np.flatnonzero((np.diff(hits) > reach) | (np.diff(rows) > 0)) + 1
        for group in np.split(np.arange(len(hits)), splits) if len(hits) else []:
            row = int(rows[group[0]])
            low = max(int(words.first[row]), int(hits[group[0]]) - reach)
            high = min(int(words.first[row + 1]), int(hits[group[-1]]) + SHINGLE_WORDS + reach)
            found += self._region(row, low - int(words.first[row]), hashes[low:high], runs[low:high - SHINGLE_WORDS + 1], hits[group] - low)
        best: dict[tuple[int, int], Match] = {}
        for match in found:
            if match.similarity > best.get(match[:2], match._replace(similarity=0.0)).similarity:
                best[match[:2]] = match
        return list(best.values())

    def _region(self, row: int, offset: int, hashes: np.ndarray, runs: np.ndarray, hits: np.ndarray) -> list[Match]:
        """Matches of the windows in one stretch of a row that begins at word ``offset``; hits are known shingles.

        Only a whole row can be shorter than the longest item.  It is one window for the longer items that it may resemble.
        """
        shared = np.concatenate([[0], np.cumsum(np.bincount(hits, minlength=len(runs)))])
        lengths = self.lengths[SIMILARITY * (self.lengths - SHINGLE_WORDS + 1) <= len(runs)]
        starts = []
        for length in lengths.tolist():
            n = min(length, len(hashes))
            starts.append(np.flatnonzero(shared[n - SHINGLE_WORDS + 1:] - shared[:len(hashes) - n + 1] >= SIMILARITY * (length - SHINGLE_WORDS + 1)))
        lengths, starts = np.repeat(lengths, [len(s) for s in starts]), np.concatenate([np.zeros(0, np.int64), *starts])
        if not len(starts):
            return []
        sizes = np.minimum(lengths, len(hashes))
        found: dict[int, Match] = {}
        for window, item in zip(*(x.tolist() for x in self.near(fingerprints(hashes, starts, sizes), lengths))):
            if item not in found:
                start, size = int(starts[window]), int(sizes[window])
                own = np.unique(runs[start:start + size - SHINGLE_WORDS + 1], return_counts=True)
                score = weighted_similarity(own, self.shingles[item])
                if score >= SIMILARITY:
                    found[item] = Match(row, int(self.items[item]), offset + start, offset + start + size, score)
        return list(found.values())


def weighted_similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller over sum of the larger weights of two sets of (shingle, number of occurrences)."""
    _, at, to = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = int(np.minimum(a[1][at], b[1][to]).sum())
    return common / (int(a[1].sum()) + int(b[1].sum()) - common)


def _item_parts(items: DataFrame) -> list[tuple[list, ItemIndex]]:
    """The items in parts of about ITEMS_AT_ONCE: their ids and index."""
    rows = items.select("item_id", "text").filter(F.col("text").isNotNull())
    parts = -(-rows.count() // ITEMS_AT_ONCE)
    found = []
    for part in range(parts):
        own = rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        found.append(([r[0] for r in own], ItemIndex([r[1] for r in own])))
    return found


def find_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents with a passage that is at least 80 percent similar to a benchmark item (item_id, text).

    Returns doc_id, item_id, start_word, end_word (the most similar window) and similarity, one row for each document row
    and item.  Windows are as long as the item; a document shorter than the item is compared as a whole.  Case does not count.  Items of fewer than five words, null texts and empty tables match nothing.  Other
    columns of both tables are not read.
    """
    kinds = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType
    schema = f"doc_id {kinds[0]}, item_id {kinds[1].simpleString()}, start_word int, end_word int, similarity double"

    def search(ids: list, index: ItemIndex) -> DataFrame:
        def found(batches):
            for batch in text_chunks(batches, 1):
                hits = index.matches(lower_words(batch.column(1)))
                rows = batch.column(0).take(pa.array([m.row for m in hits], pa.int64()))
                yield pa.record_batch(
                    [rows, pa.array([ids[m.item] for m in hits], id_type), pa.array([m.start_word for m in hits], pa.int32()),
                     pa.array([m.end_word for m in hits], pa.int32()), pa.array([m.similarity for m in hits], pa.float64())],
                    names=["doc_id", "item_id", "start_word", "end_word", "similarity"])

        return docs.select("doc_id", "text").mapInArrow(found, schema)

    id_type = to_arrow_type(kinds[1])
    result = None
    for ids, index in _item_parts(items) or [([], ItemIndex([]))]:
        part = search(ids, index)
        result = part if result is None else result.unionByName(part)
    return result


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that have no passage of a benchmark item."""
    text = docs.columns.index("text")

    def without(index: ItemIndex):
        def clean(batches):
            for batch in text_chunks(batches, text):
                keep = np.ones(batch.num_rows, bool)
                keep[[m.row for m in index.matches(lower_words(batch.column(text)))]] = False
                yield batch.filter(pa.array(keep))
        return clean

    for _, index in _item_parts(items):
        docs = docs.mapInArrow(without(index), docs.schema)
    return docs


@spark_job
def find_benchmark_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark passages in all documents."""
    return find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
