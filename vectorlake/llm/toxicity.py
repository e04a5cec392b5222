"""Toxicity of texts from averaged subword embeddings.

A word's vector is the mean of the vectors of its character n-grams, a window of words has the mean of its
words' vectors, and a linear softmax gives its class; all are trained jointly.  A document is as toxic as its most
toxic window, so a few words count alike in short and in long texts, and a misspelt word shares most n-grams with
the word it stands for.
"""

from __future__ import annotations

import re
import zlib
from array import array
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlake.catalog import read_table
from vectorlake.llm.labelled import held_out, training_sample
from vectorlake.llm.quality import logistic_fit, sigmoid, with_scores
from vectorlake.llm.words import column_bytes, ranges, text_chunks
from vectorlake.session import spark_job

BUCKETS = 1 << 17       # n-grams share this many vectors
DIMENSIONS = 8
NGRAM_SIZES = (3, 4, 5)
WINDOW = 2              # words
SMOOTHING = 1.0         # documents added to each n-gram's counts before training, split as the classes are
THRESHOLD = 0.7         # documents that score at least this much are toxic
CACHED_WORDS = 300_000  # a task forgets its word scores beyond this number

_WORD = re.compile(r"[^\W\d_]+")


def ngram_buckets(word: str) -> list[int]:
    """Buckets of the word's n-grams and of the word as a whole."""
    framed = f"<{word}>".encode()
    crc = zlib.crc32
    grams = [crc(framed[i:i + n]) % BUCKETS for n in NGRAM_SIZES for i in range(len(framed) - n + 1)]
    return [*grams, crc(b"=" + framed) % BUCKETS]


class _WordScores(dict):
    """Scores of words, computed when a word is first met."""

    def __init__(self, bucket_scores: np.ndarray):
        super().__init__()
        self.bucket_scores = bucket_scores

    def __missing__(self, word: str) -> float:
        score = self[word] = float(self.bucket_scores[ngram_buckets(word)].mean())
        return score


class SubwordClassifier:
    """Probability of class 1 from the strongest window of a text.

    The softmax is linear in the averaged vectors, so scoring needs one number for each bucket: the difference of the
    two classes' logits.
    """

    def __init__(self, bucket_scores: np.ndarray | None = None, line: tuple[float, float] = (0.0, 0.0)):
        self.bucket_scores, self.line = bucket_scores, line
        self._words: _WordScores | None = None

    def __getstate__(self):
        return self.bucket_scores, self.line

    def __setstate__(self, state):
        self.__init__(*state)

    @classmethod
    def fit(cls, texts: list[str], labels: list[int], steps: int = 15, seed: int = 5) -> "SubwordClassifier":
        """Four fifths of the texts train the embeddings, the rest calibrate the probability."""
        marks = np.asarray(labels)
        if len(set(marks.tolist())) < 2:
            return cls()
        vocabulary: dict[str, int] = {}
        tokens = [array("i", (vocabulary.setdefault(w, len(vocabulary)) for w, _ in groupby(_WORD.findall(t.lower()))))
                  for t in texts]
        use = np.array([bool(t) for t in tokens])
        train = np.flatnonzero(use & (np.arange(len(tokens)) % 5 != 0))
        if not len(train) or len(set(marks[train].tolist())) < 2:
            return cls()
        grams = [array("i", ngram_buckets(w)) for w in vocabulary]
        model = cls(_train(tokens, marks, train, grams, steps, seed))
        rest = np.flatnonzero(use & (np.arange(len(tokens)) % 5 == 0))
        if len(set(marks[rest].tolist())) < 2:
            rest = train
        peaks = np.array([model.peak(texts[i]) for i in rest])
        slope, intercept = logistic_fit(peaks[:, None], marks[rest], ridge=0.01)
        model.line = (float(slope), float(intercept))
        return model

    def peak(self, text: str) -> float:
        """The highest mean word score of a window; 0 for a text without words."""
        if self._words is None or len(self._words) > CACHED_WORDS:
            self._words = _WordScores(self.bucket_scores)
        found = _WORD.findall(text.lower())
        if not found:
            return 0.0
        scores = np.fromiter(map(self._words.__getitem__, found), np.float64, len(found))
        sums = np.cumsum(scores[np.append(True, scores[1:] != scores[:-1])])  # a word repeated on end counts once
        if len(sums) <= WINDOW:
            return float(sums[-1] / WINDOW)
        return float(max(sums[WINDOW - 1], (sums[WINDOW:] - sums[:-WINDOW]).max()) / WINDOW)

    def score(self, texts: list[bytes]) -> np.ndarray:
        if self.bucket_scores is None:
            return np.zeros(len(texts))
        peaks = np.array([self.peak(t.decode("utf-8", "replace")) for t in texts], np.float64)
        return sigmoid(peaks * self.line[0] + self.line[1])


def _train(tokens: list[array], marks: np.ndarray, train: np.ndarray, grams: list[array], steps: int,
           seed: int) -> np.ndarray:
    """Joint full-batch training of n-gram vectors and softmax; returns each bucket's logit difference.

    A bucket's first coordinate starts at the smoothed log ratio of how often the classes' documents use its words.
    Then each step follows the gradient of every document's strongest window.
    """
    rng = np.random.default_rng(seed)
    flat, widths = np.concatenate(grams), np.array([len(g) for g in grams])
    starts = np.concatenate([[0], np.cumsum(widths)[:-1]])
    lengths = np.array([len(tokens[i]) for i in train])
    words = np.concatenate([np.asarray(tokens[i]) for i in train])
    begin = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    docs, last, place = np.repeat(np.arange(len(train)), lengths), begin + lengths, np.arange(len(words))
    window_end = np.minimum(place + WINDOW, last[docs])
    whole = (place + WINDOW <= last[docs]) | (place == begin[docs])
    target, share = np.eye(2)[marks[train]], 1 / np.bincount(marks[train], minlength=2)[marks[train]]

    pairs = np.unique(docs * len(grams) + words)
    used = np.bincount((pairs % len(grams)) * 2 + marks[train][pairs // len(grams)], minlength=2 * len(grams))
    rates = [np.bincount(flat, np.repeat(used[side::2], widths), BUCKETS) for side in (0, 1)]
    sizes = np.bincount(marks[train], minlength=2)
    rates = [np.log((r + SMOOTHING * n / sizes.sum()) / n) for n, r in zip(sizes, rates)]
    seen = np.bincount(flat, minlength=BUCKETS) > 0
    params = [rng.normal(0, 0.01, (BUCKETS, DIMENSIONS)), rng.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2)]
    params[0][:, 0] = np.where(seen, rates[1] - rates[0], 0)
    params[1][0] = (-0.5, 0.5)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, steps + 1):
        score = params[0] @ (params[1][:, 1] - params[1][:, 0])
        sums = np.concatenate([[0.0], np.cumsum((np.add.reduceat(score[flat], starts) / widths)[words])])
        strength = np.where(whole, sums[window_end] - sums[:-1], -np.inf)
        at = np.flatnonzero(strength == np.maximum.reduceat(strength, begin)[docs])
        at = at[np.unique(docs[at], return_index=True)[1]]  # the first strongest window of each document
        spans = window_end[at] - at
        chosen = words[ranges(at, spans)]
        chosen_grams = flat[ranges(starts[chosen], widths[chosen])]
        weight = np.repeat(1 / (WINDOW * widths[chosen]), widths[chosen])
        owner = np.repeat(np.repeat(np.arange(len(at)), spans), widths[chosen])
        mean = np.column_stack([np.bincount(owner, weight * params[0][chosen_grams, d], len(at))
                                for d in range(DIMENSIONS)])
        logits = mean @ params[1] + params[2]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (odds / odds.sum(axis=1, keepdims=True) - target) * share[:, None]
        back = error @ params[1].T
        on_grams = np.column_stack([np.bincount(chosen_grams, weight * back[owner, d], BUCKETS)
                                    for d in range(DIMENSIONS)])
        for k, slope in enumerate((on_grams, mean.T @ error, error.sum(axis=0))):
            first, second = moments[k]
            first += 0.1 * (slope - first)
            second += 0.02 * (slope * slope - second)
            params[k] -= 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.98 ** step)) + 1e-6)
    return (params[0] @ (params[1][:, 1] - params[1][:, 0])).astype(np.float32)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> SubwordClassifier:
    """A classifier fitted on a bounded sample of ``labels`` (doc_id, toxic) outside the held-out fold."""
    sample = training_sample(docs, labels, "toxic")
    return SubwordClassifier.fit(sample["text"].tolist(), sample["label"].tolist())


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score (0 to 1), predicted (1 from 0.7 on).

    Null texts and texts without words get the score of a window without any signal; without labels of both
    classes every score is 0.  Repeated rows are scored alike, and other columns of ``docs`` are not read.
    """
    return with_scores(docs, fit_toxicity(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not toxic, with all their columns.

    Rows with a null or empty text stay, and so does everything when the labels lack a class.
    """
    model, text = fit_toxicity(docs, labels), docs.columns.index("text")

    def clean(batches):
        for batch in text_chunks(batches, text):
            data, offsets = column_bytes(batch.column(text))
            raw, cuts = data.tobytes(), offsets.tolist()
            keep = model.score([raw[a:b] for a, b in zip(cuts, cuts[1:])]) < THRESHOLD
            yield batch.filter(pa.array(keep | (np.diff(offsets) == 0)))

    return docs.mapInArrow(clean, docs.schema)


@spark_job
def score_toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
