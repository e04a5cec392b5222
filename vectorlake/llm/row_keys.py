"""Own keys for different texts that share a doc_id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorlake.llm.components import saved

HIGH = 1 << 62  # keys from here on stand for further texts of a doc_id


def with_text_keys(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with a column ``key`` that differs between different texts: doc_id for the first text of an id.

    Other texts of that id get a number from 2^62 on, made of a hash; null ids stay null.  Only tables that have such texts are
    joined, so others cost one pass that hashes the texts.
    """
    doc_id = F.col("doc_id").cast("long")
    name = F.xxhash64("text")
    several = saved(docs.filter("doc_id is not null").groupBy(doc_id.alias("_several")).agg(F.min(name).alias("_low"), F.max(name).alias("_top"))
                    .filter("_low < _top").select("_several", "_low"))
    if several.isEmpty():
        return docs.withColumn(key, doc_id)
    further = F.xxhash64(doc_id, name).bitwiseAND(HIGH - 1) + HIGH
    return (docs.join(several, doc_id == F.col("_several"), "left")
            .withColumn(key, F.when(F.col("_low").isNull() | (name == F.col("_low")), doc_id).otherwise(further))
            .drop("_several", "_low"))
