"""Bounded training samples of labelled documents, and the fold that stays out of training."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vectorlake.llm.components import saved

SAMPLE_PER_CLASS = 2500     # labelled documents of each class that a classifier is fitted on, at most
SAMPLE_BYTES = 8 << 20      # of their texts for each class, at most


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents whose labels no classifier sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def within_bytes(rows: DataFrame, group: str, most: int) -> DataFrame:
    """The rows (_id, _text, ...) whose texts fit into ``most`` bytes for each group, taken in the order of a hash of the ids.

    ``rows`` is a sample that one task can rank.  A text that doesn't fit any more is passed over as a whole.
    """
    rows = saved(rows.withColumn("_order", F.xxhash64("_id", F.lit(7))).withColumn("_size", F.octet_length("_text")))
    size, before = F.col("_size"), Window.partitionBy(group).orderBy("_order", "_id", "_size")
    fitting = rows.filter(size <= most).select("_id", group, "_order", "_size").withColumn("_total", F.sum("_size").over(before))
    chosen = fitting.filter(F.col("_total") <= most).select("_id", group)
    return rows.join(F.broadcast(chosen), ["_id", group], "left_semi").orderBy("_order", "_id")


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int = SAMPLE_PER_CLASS,
                    max_bytes: int = SAMPLE_BYTES) -> pd.DataFrame:
    """At most ``per_class`` documents and ``max_bytes`` of text of each class, in the order of a hash: columns text, label.

    Texts of any length take part, as a whole.  Rows with a null id, label or text, and held-out ids, are not used; of
    rows that repeat an id one is.
    """
    known = (labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_label"))
             .filter(F.col("_id").isNotNull() & ~held_out(F.col("_id"))))
    order = [F.xxhash64(F.col("_id"), F.lit(7)), F.col("_id")]
    chosen = [known.filter(F.col("_label") == value).orderBy(*order).limit(per_class) for value in (0, 1)]
    ids = F.broadcast(chosen[0].unionByName(chosen[1]))  # two rows per_class at most
    rows = (docs.select(F.col("doc_id").alias("_id"), F.col("text").alias("_text")).filter(F.length("_text") > 0)
            .join(ids, "_id").dropDuplicates(["_id", "_label"]))
    found = within_bytes(rows, "_label", max_bytes).select("_text", "_label").collect()
    return pd.DataFrame({"text": [r[0] for r in found], "label": [r[1] for r in found]})
