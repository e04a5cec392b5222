"""Even shards from a consistent-hash ring with virtual nodes and bounded loads.

The ring has RING_SLOTS slots.  Every shard owns several virtual nodes, and a document belongs to the first node
clockwise from the slot that its id hashes to.  A shard takes documents up to its quota; what overflows continues
clockwise to the next node whose shard has room.  The quotas sum to the number of documents and differ by one at
most, so the shards come out even, while most documents stay on the shard that the plain ring gives them.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorlake.catalog import read_table
from vectorlake.session import spark_job

RING_SLOTS = 4096
VIRTUAL_NODES = 64  # of each shard


def ring(shards: int) -> list[tuple[int, int]]:
    """The virtual nodes clockwise: (ring slot, shard)."""
    nodes = []
    for shard in range(shards):
        for k in range(VIRTUAL_NODES):
            digest = hashlib.sha256(f"shard {shard} node {k}".encode()).digest()
            nodes.append((int.from_bytes(digest[:8], "big") % RING_SLOTS, digest, shard))
    return [(slot, shard) for slot, _, shard in sorted(nodes)]


def allot(counts: dict[int, int], shards: int) -> list[dict[str, int]]:
    """Share the documents of every ring slot out, given how many it has.

    Each result row says that the documents ranked first to last (exclusive) within ``ring_slot`` go to ``shard``, where
    the first of them has the place ``base``.
    """
    nodes, total = ring(shards), sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    placed, rows, waiting, node = [0] * shards, [], [], 0
    for slot in sorted(counts):
        while node < len(nodes) and nodes[node][0] < slot:
            node += 1
        waiting.append((slot, 0, counts[slot], node % len(nodes)))
    while waiting:
        further = []
        for slot, first, last, node in waiting:
            shard = nodes[node][1]
            taken = min(last - first, room[shard])
            if taken:
                rows.append({"ring_slot": slot, "first": first, "last": first + taken, "shard": shard, "base": placed[shard]})
                placed[shard] += taken
                room[shard] -= taken
            if first + taken < last:
                further.append((slot, first + taken, last, (node + 1) % len(nodes)))
        waiting = further
    return rows


def _ring_slot(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - RING_SLOTS.bit_length() + 1).cast("int")


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """A shard and a place in it for every document, with shard sizes at most one row apart.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law ("rows"), shard, slot (0, 1, ... without gaps
    in each shard) and grown_shard (null: where a document goes when a shard is added depends on all documents).  A null text
    counts as empty, rows without doc_id are placed by their text, and repeated rows get a place each.  Other columns of
    ``docs`` are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64(text)).alias("_key"),
    ).withColumn("_ring_slot", _ring_slot(F.col("_key")))
    # One count for each ring slot: RING_SLOTS rows at most, whatever the number of documents.
    counts = {r["_ring_slot"]: r["count"] for r in keyed.groupBy("_ring_slot").count().collect()}
    shares = docs.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(allot(counts, shards))),
        "array<struct<ring_slot:int,first:bigint,last:bigint,shard:int,base:bigint>>")))
    order = Window.partitionBy("_ring_slot").orderBy("_key", "doc_id", "text_crc32", "size")
    ranked = keyed.withColumn("_rank", F.row_number().over(order).cast("long") - 1)
    inside = ((F.col("_ring_slot") == F.col("ring_slot")) & (F.col("_rank") >= F.col("first")) & (F.col("_rank") < F.col("last")))
    return ranked.join(F.broadcast(shares), inside).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        (F.col("base") + F.col("_rank") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


@spark_job
def assign_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of eight shards."""
    return assign_shards(read_table(spark, data_dir, "documents"))
