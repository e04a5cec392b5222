"""Reading the input tables of a layer service and removing replayed copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

GEOM_DDL = "struct<type:string,parts:array<struct<dim:int,rings:array<array<struct<x:double,y:double,z:double>>>>>>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """The same table as a stream of its Parquet files, whether it is stored as one file or as a folder of files.

    A micro-batch takes at most ``max_files`` files, or all that have arrived.
    """
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A pattern, since a stream takes a plain path for a folder.
    return reader.parquet(f"{data_dir.rstrip('/')}/{{{name}.parquet}}")


def distinct_rows(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Drop replayed copies: rows equal in ``key`` are exact copies, keep one.

    The shuffle is hash-partitioned on the key, so no single task sees more
    than its share even when one layer or file holds most rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored features (one row per feature id)."""
    return distinct_rows(read_table(spark, data_dir, "stored_features"), "id")


def layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The layer registry (one row per layer id)."""
    return read_table(spark, data_dir, "spatial_layers")
