"""Whitening of embeddings: scores along the leading principal components, scaled to unit variance.

Vectors are counted on a grid of 1/256, and each distinct grid vector counts once.  The covariance matrix is never built:
the components come from passes over the data that multiply the centred vectors with a few directions at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlake.catalog import read_table
from vectorlake.llm.components import saved
from vectorlake.llm.eigen import leading_eigenpairs
from vectorlake.session import spark_job

GRID = 256
COMPONENTS = 4
BLOCK_VALUES = 1 << 19      # grid values in one stored block
SUMMED_PARTS = 256          # partial sums that one task or the caller adds up
LARGEST = 2.0 ** 63
WIDTHS = (np.int16, np.int32, np.int64)


def grid_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``size`` finite numbers, and their values in steps of the grid, rounded down."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    fitting = pc.fill_null(pc.equal(pc.list_value_length(column), size), False)
    values = column.filter(fitting).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    usable = fitting.to_numpy(zero_copy_only=False).copy()
    with np.errstate(over="ignore", invalid="ignore"):
        steps = np.floor(values * GRID)
        whole = (np.abs(steps) < LARGEST).all(axis=1)  # false for nulls too, which read as NaN
    usable[usable] = whole
    return usable, steps[whole].astype(np.int64)


def _packed(grid: np.ndarray) -> list[bytes]:
    """Each row's bytes in the narrowest whole-number type that holds the row."""
    far = np.abs(grid.astype(float)).max(axis=1, initial=0)
    width = (far > 2.0**15 - 1).astype(int) + (far > 2.0**31 - 1)
    out: list = [b""] * len(grid)
    for k, kind in enumerate(WIDTHS):
        for row in np.flatnonzero(width == k).tolist():
            out[row] = grid[row].astype(kind).tobytes()
    return out


def _unpacked(column: pa.Array, size: int) -> np.ndarray:
    return np.array([np.frombuffer(v, WIDTHS[len(v) // size // 4]) for v in column.to_pylist()], np.int64).reshape(-1, size)


def _fit_blocks(vectors: DataFrame, size: int) -> DataFrame:
    """The distinct grid vectors, many to a row: the bytes of their 64-bit, 32-bit or 16-bit numbers."""
    def packed(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            yield pa.record_batch([pa.array(_packed(grid_vectors(batch.column(0), size)[1]), pa.binary())], names=["x"])

    def joined(batches: Iterator[pa.RecordBatch]):
        rows = max(1, BLOCK_VALUES // size)
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                block = _unpacked(batch.column(0).slice(start, rows), size)
                far = np.abs(block.astype(float)).max(initial=0)
                kind = WIDTHS[int(far > 2.0**15 - 1) + int(far > 2.0**31 - 1)]
                yield pa.record_batch([pa.array([len(block)], pa.int32()), pa.array([block.astype(kind).tobytes()], pa.binary())],
                                      names=["n", "x"])

    return saved(vectors.select("embedding").mapInArrow(packed, "x binary").distinct().mapInArrow(joined, "n int, x binary"))


def _summed(blocks: DataFrame, partial: Callable[[np.ndarray], np.ndarray], size: int, kind: type) -> np.ndarray | None:
    """The sum of ``partial(rows)`` over all blocks: each task adds up its own, the rest happens in few steps."""
    def own(batches: Iterator[pa.RecordBatch]):
        total = None
        for batch in batches:
            for n, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = np.frombuffer(raw.as_buffer(), WIDTHS[len(raw.as_buffer()) // (n * size) // 4]).reshape(n, size)
                part = partial(rows)
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array([np.ascontiguousarray(total).tobytes()], pa.binary())], names=["total"])

    def added(batches: Iterator[pa.RecordBatch]):
        total = None
        for batch in batches:
            for raw in batch.column(0).to_pylist():
                part = np.frombuffer(raw, kind)
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], names=["total"])

    sums, parts = blocks.select("n", "x").mapInArrow(own, "total binary"), blocks.rdd.getNumPartitions()
    while parts > SUMMED_PARTS:
        parts = -(-parts // SUMMED_PARTS)
        sums = sums.repartition(parts).mapInArrow(added, "total binary")
    found = [np.frombuffer(r.total, kind) for r in sums.collect()]  # SUMMED_PARTS short rows at most
    return np.sum(found, axis=0) if found else None


def _deviations(grid: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Exact sums of (n * x - S) squared; null where that takes over 63 bits."""
    total = np.array(sums, float)
    rough = ((n * grid.astype(float) - total) ** 2).sum(axis=1)
    if n * np.abs(grid.astype(float)).max(initial=0) + np.abs(total).max(initial=0) < 2.0**62 and rough.max(initial=0) < 2.0**62:
        return ((n * grid - np.array(sums, np.int64)) ** 2).sum(axis=1).tolist()
    exact = [sum((n * x - s) ** 2 for x, s in zip(row.tolist(), sums)) if about < 2.0**64 else 2**63 for row, about in zip(grid, rough)]
    return [value if value < 2**63 else None for value in exact]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened scores of each vector (vec_id, embedding) along the leading components, one row for each component.

    An entry c counts as floor(256 * c).  Mean and covariance are those of the distinct grid vectors.  Returns vec_id, component
    (from 1, by falling variance), n (distinct grid vectors), deviation (the squared distance from the mean times n squared, a
    whole number; null beyond 63 bits), whitened, explained (the component's share of the total variance) and
    identity_error (the largest entry by which the covariance of the scores misses the identity).

    Left out are null vectors, those with null or non-finite entries or entries too large for 64 bits, and those of another
    length than most (the greater one of equally frequent lengths).  Repeated rows and rows without vec_id give rows of
    their own.  Components without variance have no scores, so equal vectors, a single one or an empty table give no rows.
    """
    source, spark = vectors.select("vec_id", "embedding"), vectors.sparkSession
    lengths = (source.filter(F.size("embedding") > 0).groupBy(F.size("embedding").alias("size")).count()
               .orderBy(F.desc("count"), F.desc("size")).limit(1).collect())
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if not lengths:
        return spark.createDataFrame([], schema)
    size = lengths[0]["size"]
    blocks = _fit_blocks(source, size)
    halves = _summed(blocks, lambda x: np.concatenate([[len(x)], (x >> 16 >> 16).sum(axis=0, dtype=np.int64),
                                                       (x.astype(np.int64) & 0xFFFFFFFF).sum(axis=0)]), size, np.int64)
    if halves is None:
        return spark.createDataFrame([], schema)
    n, sums = int(halves[0]), [int(high) * 2**32 + int(low) for high, low in zip(halves[1:size + 1], halves[size + 1:])]
    mean = np.array([s / n for s in sums])

    def product(block: np.ndarray) -> np.ndarray:
        def partial(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return centred.T @ (centred @ block)
        return _summed(blocks, partial, size, float).reshape(block.shape) / n

    trace = float(_summed(blocks, lambda x: np.array([((x - mean) ** 2).sum()]), size, float)[0]) / n
    if not trace > 0:
        return spark.createDataFrame([], schema)
    values, directions = leading_eigenpairs(product, size, components)
    some = values > values[0] * size * np.finfo(float).eps
    values, directions = values[some], directions[:, some]
    scaled = directions / np.sqrt(values)
    error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max())

    def scored(batches: Iterator[pa.RecordBatch]):
        count = len(values)
        for batch in batches:
            usable, grid = grid_vectors(batch.column(1), size)
            rows = len(grid)
            ids = batch.column(0).filter(pa.array(usable)).take(pa.array(np.repeat(np.arange(rows), count)))
            exact = np.repeat(np.array(_deviations(grid, n, sums), object), count).tolist()
            yield pa.record_batch(
                [ids.cast(pa.int64()), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                 pa.array(np.full(rows * count, n)), pa.array(exact, pa.int64()), pa.array(((grid - mean) @ scaled).ravel()),
                 pa.array(np.tile(values / trace, rows)), pa.array(np.full(rows * count, error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return source.mapInArrow(scored, schema)


@spark_job
def whiten_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened scores of all embeddings along the four leading components."""
    return whiten(read_table(spark, data_dir, "embeddings"))
