"""Connected components of links, and groups of rows cut into blocks of bounded size.

Links and labels stay distributed.  A group that is too large for one task is cut into blocks, and every pair of
blocks becomes a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorlake.session import checkpoint_dir, scratch_path


def saved(table: DataFrame) -> DataFrame:
    """The table, written to the shared checkpoint folder and read again: later steps survive the loss of executors.

    Parquet with zstd takes a fraction of the space of a checkpoint.
    """
    path = scratch_path(table.sparkSession, "saved")
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node of ``links`` (a, b).

    Alternates large-star and small-star steps until each component is a star around its smallest node.  Every step
    is saved to the shared checkpoint folder, so a lost executor costs no earlier step.
    """
    checkpoint_dir(links.sparkSession)
    edges = (links.filter("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
             .distinct().checkpoint())
    while not _are_stars(edges):
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        centres = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter("v > u").join(centres, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        edges = (large.join(lowest, "hi").filter("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .unionByName(lowest.select("hi", F.col("m").alias("lo"))).distinct().checkpoint())
    return (edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .unionByName(edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()))


def _are_stars(edges: DataFrame) -> bool:
    """True if every node has one smaller neighbour, or only larger ones."""
    roles = edges.select(F.col("hi").alias("node"), F.lit(1).alias("low"), F.lit(0).alias("high")).unionByName(
        edges.select(F.col("lo").alias("node"), F.lit(0).alias("low"), F.lit(1).alias("high")))
    count = roles.groupBy("node").agg(F.sum("low").alias("low"), F.sum("high").alias("high"))
    return count.filter("low > 1 or (low = 1 and high > 0)").isEmpty()


def in_blocks(members: DataFrame, group: str, key: str, rows: int, weight: Column | None = None,
              most_weight: int = 1 << 62) -> DataFrame:
    """Deal groups out as tasks of at most two blocks, each of about ``rows`` rows and ``most_weight`` weight.

    Adds _task (the same number for all rows of a task), _block (the row's own block) and _other (the task's other block,
    or the same).  Any two rows of a group meet in at least one task; they meet in just one when pairs within a block
    are taken only where _block equals _other.
    """
    blocks = F.ceil(F.greatest(F.count("*") / rows, F.sum(weight if weight is not None else F.lit(0)) / most_weight))
    large = members.groupBy(group).agg(blocks.cast("int").alias("_n")).filter("_n > 1")
    dealt = members.join(large, group, "left").withColumn("_n", F.coalesce("_n", F.lit(1)))
    dealt = dealt.withColumn("_block", F.pmod(F.xxhash64(key, F.lit(3)), F.col("_n")).cast("int"))
    return (dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
            .withColumn("_task", F.xxhash64(group, F.least("_block", "_other"), F.greatest("_block", "_other")))
            .drop("_n"))


def tasks_together(dealt: DataFrame) -> DataFrame:
    """Bring the rows of each task together, in order of _task."""
    return dealt.repartition("_task").sortWithinPartitions("_task")


def whole_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold every task they touch in full, with the row offsets of their tasks.

    The rows come sorted by the column _task.
    """
    held: list[pa.RecordBatch] = []

    def cut() -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(held)
        tasks = table.column("_task").to_numpy()
        return table, np.concatenate([[0], np.flatnonzero(tasks[1:] != tasks[:-1]) + 1, [len(tasks)]])

    for batch in batches:
        if not batch.num_rows:
            continue
        tasks = batch.column("_task").to_numpy()
        last = int(np.searchsorted(tasks == tasks[-1], True))  # the first row of the last task
        if last or (held and held[-1].column("_task")[-1].as_py() != int(tasks[0])):
            held.append(batch.slice(0, last))
            yield cut()
            held = []
        held.append(batch.slice(last))
    if held:
        yield cut()


def local_components(linked: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each row of a symmetric Boolean matrix."""
    labels = np.arange(len(linked))
    while True:
        near = np.where(linked, labels[None, :], len(linked)).min(axis=1)
        lower = np.minimum(labels, near)
        np.minimum.at(lower, labels, lower.copy())
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower
