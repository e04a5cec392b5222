"""Exact ranked word search over all documents with a sparse ball tree.

A document is a vector with one whole-number weight for each term of the queries, and a query is one with the rarity of
its terms, so a score is an inner product.  Each task builds trees over its documents.  A ball knows its centroid, its
radius and the largest weight of each term in it, which bound the scores below it from above; the search opens the
most promising ball first and ends when no other can hold a document among the best.  Leaves are scored exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorlake.catalog import read_table
from vectorlake.llm.components import saved
from vectorlake.llm.words import row_hashes, text_chunks
from vectorlake.session import spark_job

BEST = 10
LEAF = 64                   # documents that are scored together
TREE_WEIGHTS = 1 << 23      # documents times terms of one tree
QUERY_BYTES = 1 << 22       # query text searched in one pass over the documents, or one longer query
SKETCH = 16                 # random directions that split the documents of a ball
_BREAKS = np.isin(np.arange(256), [b for b in range(128) if not chr(b).isalnum()])  # other bytes belong to terms


class Queries(NamedTuple):
    """Term hashes in order, and the terms of each query as positions in them."""
    terms: np.ndarray
    wanted: list[np.ndarray]


def read_queries(texts: list[str | None]) -> Queries:
    hashes, first = row_hashes(pa.array(texts, pa.string()), _BREAKS, fold_case=True)
    terms, at = np.unique(hashes, return_inverse=True)
    return Queries(terms, [np.unique(at[a:b]) for a, b in zip(first[:-1], first[1:])])


def _occurrences(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms with repeats of each text, and the (row, term, count) triples of the searched terms."""
    hashes, first = row_hashes(texts, _BREAKS, fold_case=True)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    hit = np.flatnonzero(terms[at] == hashes)
    row = np.searchsorted(first, hit, "right") - 1
    pairs, count = np.unique(row * len(terms) + at[hit], return_counts=True)
    return np.diff(first), pairs // len(terms), pairs % len(terms), count


def _statistics(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms with repeats, and the documents that hold each searched term."""
    def counted(batches: Iterator[pa.RecordBatch]):
        totals, holders = np.zeros(2, np.int64), np.zeros(len(terms), np.int64)
        for batch in text_chunks(batches, 0):
            sizes, _, term, _ = _occurrences(batch.column(0), terms)
            totals += [np.count_nonzero(sizes), sizes.sum()]
            np.add.at(holders, term, 1)
        found = np.flatnonzero(holders)
        yield pa.record_batch([pa.array(np.concatenate([[-2, -1], found])), pa.array(np.concatenate([totals, holders[found]]))], names=["key", "n"])

    rows = docs.select("text").mapInArrow(counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).collect()
    found = {r.key: r.n for r in rows}  # one short row for each searched term at most
    return found.get(-2, 0), found.get(-1, 0), np.array([found.get(k, 0) for k in range(len(terms))], np.int64)


class Ball(NamedTuple):
    """Documents ``start:end`` in the order of the tree; ``inner`` has the two balls that it splits into."""
    start: int
    end: int
    centroid: np.ndarray
    radius: float
    largest: np.ndarray
    inner: tuple


def build_tree(weights: np.ndarray) -> tuple[np.ndarray, Ball]:
    """The order of the documents (rows of ``weights``) in the tree, and its outermost ball."""
    sketch = weights @ np.random.default_rng(5).normal(size=(weights.shape[1], SKETCH)).astype(np.float32)
    order = np.arange(len(weights))

    def ball(start: int, end: int) -> Ball:
        inner: tuple = ()
        if end - start > LEAF:
            own = sketch[order[start:end]]
            far = own[((own - own.mean(axis=0)) ** 2).sum(axis=1).argmax()]
            farther = own[((own - far) ** 2).sum(axis=1).argmax()]
            order[start:end] = order[start:end][np.argsort(own @ (farther - far), kind="stable")]
            middle = (start + end) // 2
            inner = (ball(start, middle), ball(middle, end))
            largest = np.maximum(inner[0].largest, inner[1].largest)
            share = (middle - start) / (end - start)
            centroid = inner[0].centroid * share + inner[1].centroid * (1 - share)
            radius = max(b.radius + math.sqrt(float(((b.centroid - centroid) ** 2).sum())) for b in inner)
        else:
            own = weights[order[start:end]].astype(float)
            largest, centroid = own.max(axis=0), own.mean(axis=0)
            radius = math.sqrt(float(((own - centroid) ** 2).sum(axis=1).max()))
        return Ball(start, end, centroid, radius, largest, inner)

    return order, ball(0, len(weights))


def upper_bound(ball: Ball, terms: np.ndarray, rarity: np.ndarray, length: float) -> float:
    """No document of the ball scores higher; a part in a billion is added for rounding."""
    by_radius = float(ball.centroid[terms] @ rarity) + ball.radius * length
    return min(by_radius, float(ball.largest[terms] @ rarity)) * (1 + 1e-9) + 1


def search_tree(weights: np.ndarray, ids: np.ndarray, tree: tuple[np.ndarray, Ball], terms: np.ndarray, rarity: np.ndarray,
                best: list[tuple[int, int]], keep: int) -> None:
    """Put the tree's documents among the ``keep`` highest (score, -id) pairs of the heap ``best``."""
    order, top = tree
    exact, length = rarity.astype(np.int64), math.sqrt(float(rarity @ rarity))
    waiting, serial = [(-upper_bound(top, terms, rarity, length), 0, top)], 1
    while waiting:
        bound, _, ball = heapq.heappop(waiting)
        if len(best) == keep and -bound < best[0][0]:
            return
        for inner in ball.inner:
            heapq.heappush(waiting, (-upper_bound(inner, terms, rarity, length), serial, inner))
            serial += 1
        if not ball.inner:
            rows = order[ball.start:ball.end]
            scores = weights[rows[:, None], terms].astype(np.int64) @ exact
            least = best[0][0] if len(best) == keep else 1
            for k in np.flatnonzero(scores >= least).tolist():
                pair = (int(scores[k]), -int(ids[rows[k]]))
                if len(best) < keep:
                    heapq.heappush(best, pair)
                elif pair > best[0]:
                    heapq.heapreplace(best, pair)


def _search_all(docs: DataFrame, texts: list[str | None], best: int) -> DataFrame:
    """query (its number), doc_id and score of the best documents of each partition."""
    queries = read_queries(texts)
    terms = queries.terms if len(queries.terms) else np.zeros(1, np.uint64)
    documents, all_terms, holders = _statistics(docs, terms)
    rarity = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holders], float)
    wanted = [t[holders[t] > 0] for t in queries.wanted]

    def searched(batches: Iterator[pa.RecordBatch]):
        heaps: list[list[tuple[int, int]]] = [[] for _ in wanted]
        room = max(1, TREE_WEIGHTS // len(terms))
        held: list[tuple[np.ndarray, ...]] = []

        def search() -> None:
            ids = np.concatenate([h[0] for h in held])
            weights = np.zeros((len(ids), len(terms)), np.int32)  # all below 1,000,000
            start = 0
            for own, row, term, weight in held:
                weights[start + row, term] = weight
                start += len(own)
            tree = build_tree(weights)
            for heap, own in zip(heaps, wanted):
                if len(own):
                    search_tree(weights, ids, tree, own, rarity[own], heap, best)
            held.clear()

        for chunk in text_chunks(batches, 1):
            for start in range(0, chunk.num_rows, room):
                batch = chunk.slice(start, room)
                sizes, row, term, count = _occurrences(batch.column(1), terms)
                length = np.array([100 - 90 + 90 * n * documents // max(all_terms, 1) for n in sizes.tolist()], np.int64)
                if sum(len(h[0]) for h in held) + len(sizes) > room:
                    search()
                held.append((batch.column(0).to_numpy(), row, term, 1_000_000_000 * count // (1000 * count + 8 * length[row])))
        if held:
            search()
        rows = [(k, -pair[1], pair[0]) for k, heap in enumerate(heaps) for pair in heap]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.int64()),
                                          pa.array([r[2] for r in rows], pa.int64())], ["query", "doc_id", "score"])

    return docs.filter("doc_id is not null").select("doc_id", "text").mapInArrow(searched, "query int, doc_id long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` highest-scoring documents (doc_id, text) for each query (item_id, text).

    Terms are runs of ASCII letters, digits and all other characters beyond ASCII; only A-Z are lower-cased.  A term counts by its
    rarity among all documents and by its occurrences against the document's length; a query's repeated terms count
    once.  Returns item_id, rank (from 1), doc_id and score, a whole number above 0.  Equal scores rank by doc_id.

    Null and empty texts match nothing.  Documents without doc_id count for the rarity of terms but aren't ranked; repeated rows
    are ranked each.  Equal queries (same item_id and text) are answered once, queries that share only an item_id each
    on their own.  Other columns are not read.  Large query tables are searched in several passes over the documents.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    queries = queries.select("item_id", "text").filter("text is not null").distinct()
    sized = queries.withColumn("_size", F.octet_length("text") + 64)
    passes = max(1, math.ceil((sized.agg(F.sum("_size")).first()[0] or 0) / QUERY_BYTES))
    dealt = saved(sized.withColumn("_pass", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))).drop("_size"))
    found = []
    for number in range(passes):
        own = dealt.filter(F.col("_pass") == number).orderBy("item_id", "text").collect()  # about QUERY_BYTES
        hits = _search_all(docs, [r.text for r in own], best).withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
        order = [F.desc("score"), F.asc("doc_id")]
        for group in (["query", "_part"], ["query"]):  # the best of parts first, so that no query gathers all partitions' rows
            hits = hits.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).filter(F.col("rank") <= best)
        names = docs.sparkSession.createDataFrame([(k, r.item_id) for k, r in enumerate(own)], f"query int, item_id {_type(queries)}")
        part = hits.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        found.append(saved(part) if passes > 1 else part)
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result


def _type(queries: DataFrame) -> str:
    return queries.schema["item_id"].dataType.simpleString()


@spark_job
def best_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
