"""Line-first cleaning of documents.

Each line is judged by itself: too little sentence punctuation, navigation and boilerplate make a line fail.  Failed lines go,
and a document that loses too many of its words that way is rejected.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlake.catalog import read_table
from vectorlake.llm.words import column_bytes, hash_runs, mix, ranges, row_hashes, text_chunks
from vectorlake.session import spark_job

LEAST_WORDS = 10            # shorter documents are rejected
REPEATED_PERCENT = 20       # of the words may stand in windows that the document has twice
LOST_PERCENT = 50           # of the words may go with failed lines
RUN = 5                     # words of a window
NOISE_PER_WORD = 0.3        # symbols and doubled marks that a line may have for each word
MENU_PER_WORD = 0.25        # separators that a line may have for each word, from three on
NOTICE_WORDS = 40           # a line with a notice is boilerplate up to this length

SEPARATORS = ["|", "»", "›", "•", "·", "→", " / ", " > ", " - "]
NOISE = b"#*$%&|<>{}\\^~="
DOUBLED = re.compile(rb"!!+|\?\?+|,,+|;;+|::+")
# Phrases of site notices.
NOTICE = re.compile(
    r"all rights reserved|privacy policy|terms of (use|service)|cookie (policy|settings)|(uses|accept) cookies|enable javascript"
    r"|click here|read more|sign (in|up)|log ?in to|subscribe to|share (on|this)|skip to content|lorem ipsum", re.IGNORECASE)
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def line_fails(line: str, words: int) -> str | None:
    """The rule that a line of ``words`` words breaks: punctuation, navigation or boilerplate."""
    if sum(map(line.count, SEPARATORS)) >= max(3, MENU_PER_WORD * words):
        return "navigation"
    raw = line.encode()
    if len(raw) - len(raw.translate(None, NOISE)) + len(DOUBLED.findall(raw)) > NOISE_PER_WORD * words:
        return "punctuation"
    if words <= NOTICE_WORDS and NOTICE.search(line):
        return "boilerplate"
    return None


def clean_text(text: str) -> tuple[str, int, int]:
    """The text without failed and repeated lines, the number of words it lost, and the number of repeated lines.

    Lines without words stay.  A line that equals an earlier one counts as boilerplate.
    """
    kept, seen, lost, repeated = [], set(), 0, 0
    for line in text.split("\n"):
        words = len(line.encode().split())  # bytes split at ASCII white space only
        if words:
            again = line in seen
            seen.add(line)
            repeated += again
            if again or line_fails(line, words):
                lost += words
                continue
        kept.append(line)
    return "\n".join(kept), lost, repeated


def repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each row the words that stand in a window of RUN words which the row has twice or more."""
    starts = ranges(first[:-1], np.maximum(np.diff(first) - RUN + 1, 0))
    row = np.repeat(np.arange(len(first) - 1), np.maximum(np.diff(first) - RUN + 1, 0))
    keys = mix(hash_runs(hashes, RUN)[starts] ^ mix(row.astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = starts[order[np.append(same, False) | np.append(False, same)]] if len(order) else starts
    edge = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edge, twice, 1)
    np.add.at(edge, twice + RUN, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edge[:-1]) > 0)])
    return covered[first[1:]] - covered[first[:-1]]


def _byte_counts(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[offsets[1:]] - total[offsets[:-1]]


def clean_lines(docs: DataFrame) -> DataFrame:
    """Clean each document (doc_id, text) line by line, and tell whether it is worth keeping.

    Words are runs between ASCII white space.  Returns doc_id, text (without failed lines), n_words, word_chars (code points in
    words), n_symbols (characters of ``#*$%&|<>``), n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words in 5-word windows that stand twice or more in the text), n_lost_words (in failed lines),
    base_failed (under 10 words, or over 20 percent of them repeated) and kept (not failed, and at most half of the words lost).
    All counts but text are those of the whole input text.  A null text counts as empty and is rejected.  Every row is
    judged by itself, so repeated rows and null ids stay as they are.  Other columns are not read.
    """
    def cleaned(batches):
        for batch in text_chunks(batches, 1):
            data, offsets = column_bytes(batch.column(1))
            hashes, first = row_hashes(batch.column(1))
            words, again = np.diff(first), repeated_words(hashes, first)
            inside = ~_SPACES[data] & ((data & 0xC0) != 0x80)  # first bytes of characters
            results = [clean_text(text or "") for text in batch.column(1).to_pylist()]
            lost = np.array([r[1] for r in results], np.int64)
            failed = (words < LEAST_WORDS) | (100 * again > REPEATED_PERCENT * words)
            columns = [batch.column(0).cast(pa.int64()), pa.array([r[0] for r in results], pa.string()), pa.array(words),
                       pa.array(_byte_counts(inside, offsets)), pa.array(_byte_counts(_SYMBOLS[data], offsets)),
                       pa.array([r[2] for r in results], pa.int64()), pa.array(again), pa.array(lost), pa.array(failed),
                       pa.array(~failed & (100 * lost <= LOST_PERCENT * words))]
            yield pa.record_batch(columns, names=["doc_id", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                                  "n_lost_words", "base_failed", "kept"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cleaned, "doc_id long, text string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                 "n_lost_words long, base_failed boolean, kept boolean")


@spark_job
def judge_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and the verdict of line-first cleaning for all documents."""
    return clean_lines(read_table(spark, data_dir, "documents")).drop("text")
