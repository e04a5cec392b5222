"""Text quality from compressed sizes.

Two zstandard dictionaries are built, one from good and one from bad labelled text.  A text is compressed with
each; the dictionary that resembles it gives the smaller result.  The difference of the two sizes, divided by
the text's length and by its size without a dictionary, becomes a probability by logistic calibration.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlake.catalog import read_table
from vectorlake.llm.labelled import held_out, training_sample
from vectorlake.llm.words import column_bytes, text_chunks
from vectorlake.session import spark_job

DICTIONARY_BYTES = 110_000
BLOCK_BYTES = 2048    # texts are compressed in blocks, so that a dictionary counts all along a long text
DEFAULT_SCORE = 0.5   # of texts without any byte when nothing else is learnt


def logistic_fit(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 40) -> np.ndarray:
    """Weights (last: intercept) of a logistic regression with balanced classes, by Newton steps."""
    x = np.column_stack([features, np.ones(len(features))])
    share = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ weights)
        gradient = x.T @ (share * (p - labels)) + penalty * weights
        hessian = (x * (share * p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max() / 5)
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class CompressionClassifier:
    """Probability that a text is of class 1, from its sizes under two dictionaries."""

    def __init__(self, dictionaries: tuple[bytes, bytes], scale: np.ndarray | None = None,
                 weights: np.ndarray | None = None):
        self.dictionaries, self.scale, self.weights = dictionaries, scale, weights
        self._compressors: list | None = None

    def __getstate__(self):
        return self.dictionaries, self.scale, self.weights

    def __setstate__(self, state):
        self.__init__(*state)

    @classmethod
    def fit(cls, texts: list[str], labels: list[int]) -> "CompressionClassifier":
        """Dictionaries come from the even texts of each class, the calibration from the odd ones."""
        blobs, marks = [t.encode("utf-8", "replace") for t in texts], np.asarray(labels)
        built = []
        for value in (0, 1):
            own = [b for b, mark in zip(blobs, marks) if mark == value][::2]
            blocks = [b[k:k + BLOCK_BYTES] for b in own for k in range(0, len(b), BLOCK_BYTES)]
            built.append(_dictionary(blocks))
        model = cls((built[0], built[1]))
        rest = np.zeros(len(blobs), bool)
        for value in (0, 1):
            rest[np.flatnonzero(marks == value)[1::2]] = True
        if len(set(marks[rest].tolist())) == 2:
            features = np.array([model.features(b) for b, use in zip(blobs, rest) if use])
            model.scale = np.maximum(np.abs(features).mean(axis=0), 1e-9)
            model.weights = logistic_fit(features / model.scale, marks[rest])
        return model

    def features(self, text: bytes) -> list[float]:
        if self._compressors is None:
            flags = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
            self._compressors = [zstandard.ZstdCompressor(level=3, **flags)]
            for blob in self.dictionaries:
                shared = zstandard.ZstdCompressionDict(blob)
                shared.precompute_compress(level=3)
                self._compressors.append(zstandard.ZstdCompressor(level=3, dict_data=shared, **flags))
        sizes = [0, 0, 0]
        for k in range(0, max(len(text), 1), BLOCK_BYTES):
            block = text[k:k + BLOCK_BYTES]
            for i, compressor in enumerate(self._compressors):
                sizes[i] += len(compressor.compress(block))
        plain, bad, good = sizes
        gain, length = bad - good, max(len(text), 1)
        return [gain / length, gain / plain, plain / length, min(len(text), 200) / 200]

    def score(self, texts: list[bytes]) -> np.ndarray:
        if self.weights is None or not texts:
            return np.full(len(texts), DEFAULT_SCORE)
        x = np.array([self.features(t) for t in texts]) / self.scale
        return sigmoid(x @ self.weights[:-1] + self.weights[-1])


def _dictionary(blocks: list[bytes]) -> bytes:
    """A trained dictionary; with too little text to train one, the text itself."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:] or b"\n" * 8


def with_scores(docs: DataFrame, model) -> DataFrame:
    """doc_id and the model's score of every text.  ``model.score`` takes a list of UTF-8 texts."""
    def scored(batches):
        for batch in text_chunks(batches, 1):
            data, offsets = column_bytes(batch.column(1))
            raw, cuts = data.tobytes(), offsets.tolist()
            scores = model.score([raw[a:b] for a, b in zip(cuts, cuts[1:])])
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document: doc_id, held_out, score (0 to 1), predicted (1 from 0.5 on).

    The classifier is fitted on a bounded sample of ``labels`` (doc_id, quality) outside the held-out fold.
    Null and empty texts get the score of a text of length 0; without labels of both classes every score is
    0.5.  Repeated rows are scored alike, and other columns of ``docs`` are not read.
    """
    sample = training_sample(docs, labels, "quality")
    model = CompressionClassifier.fit(sample["text"].tolist(), sample["label"].tolist())
    return with_scores(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


@spark_job
def score_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's text quality."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
