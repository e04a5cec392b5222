"""Byte-level BPE encoding and decoding with numpy merge rounds.

The symbols of many text pieces lie in one flat array.  Every round looks all neighbouring pairs up by binary search
over the sorted pair keys, and merges each piece's pair of lowest rank, until no known pair is left.  Texts share
most of their pieces, so each task keeps the tokens of those it has met in a sorted table.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from vectorlake.catalog import read_table
from vectorlake.llm.words import Words, column_bytes, hash_words, ranges, text_chunks
from vectorlake.session import spark_job

VOCABULARY_FILE = "byte_bpe_50k.json"
KNOWN_PIECES = 1_000_000  # a task forgets the tokens of its pieces beyond this number

# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
LETTER, NUMBER, SPACE, OTHER = 0, 1, 2, 3

_NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, as letter -> byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def _character_kinds() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[WHITE_SPACE] = SPACE
    return table


class Pool(NamedTuple):
    """Variable-length items in one flat array: item i is ``flat[start[i]:start[i] + size[i]]``."""
    flat: np.ndarray
    start: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, items: list[bytes]) -> "Pool":
        size = np.array([len(x) for x in items], np.int64)
        return cls(np.frombuffer(b"".join(items), np.uint8), np.cumsum(size) - size, size)

    def take(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen items one after the other, and the offset of each (one more than items)."""
        size = self.size[which]
        return self.flat[ranges(self.start[which], size)], np.concatenate([[0], np.cumsum(size)])


class BytePairCodec:
    """Encodes and decodes texts with the vocabulary and merges of one tokenizer file's JSON."""

    def __init__(self, definition: dict):
        letters = byte_letters()
        vocabulary, merges = definition["model"]["vocab"], definition["model"]["merges"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        self.special = {t["content"].encode(): t["id"] for t in definition.get("added_tokens", [])}
        texts = {i: bytes(letters[c] for c in t) for t, i in vocabulary.items() if t.encode() not in self.special}
        texts |= {i: t for t, i in self.special.items()}
        self.token_texts = Pool.of([texts.get(i, b"") for i in range(max(texts) + 1)])
        self.token_numbers = Pool.of([b"%d," % i for i in range(max(texts) + 1)])
        self.first_symbols = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.first_symbols[byte] = vocabulary[letter]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.kinds = _character_kinds()
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._known = Pool(np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64))

    def merge(self, data: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, whose bytes stand in ``data`` one after the other, and their number by piece."""
        symbols, owner = self.first_symbols[data], np.repeat(np.arange(len(size)), size)
        done_symbols, done_owner = [], []
        while len(symbols):
            keys = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            rank = np.where((self.keys[at] == keys) & (owner[:-1] == owner[1:]), self.ranks[at], _NO_RANK)
            rank = np.append(rank, _NO_RANK)
            begin = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, begin), np.diff(np.append(begin, len(owner))))
            ended = best == _NO_RANK
            if ended.any():
                done_symbols.append(symbols[ended])
                done_owner.append(owner[ended])
                going = ~ended
                symbols, owner, rank, best = symbols[going], owner[going], rank[going], best[going]
            # A pair may overlap the next one (a a a): take every second of a run, from the left.
            hit, place = rank == best, np.arange(len(rank))
            run_start = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), place, 0)) if len(hit) else place
            hit &= (place - run_start) % 2 == 0
            symbols = np.where(hit, self.merged[np.where(hit, rank, 0)], symbols)
            keep = ~np.append(False, hit[:-1])[:len(hit)]
            symbols, owner = symbols[keep], owner[keep]
        owner = np.concatenate(done_owner)
        return np.concatenate(done_symbols)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(size))

    def pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
        """Cut every row as byte-level vocabularies ask for, and tell which pieces are special tokens (their id, else -1).

        A piece is a run of letters, of numbers or of other characters, with one space before it if there is one;
        an apostrophe with the ending s, t, m, d, re, ve or ll; or white space.
        """
        raw = data.tobytes()
        marked = [(at, at + len(token), i) for token, i in self.special.items() for at in _occurrences(raw, token)]
        marked = [m for m in marked if np.searchsorted(offsets, m[0], "right") == np.searchsorted(offsets, m[1], "left")]
        cuts = np.unique(np.concatenate([offsets, [x for m in marked for x in m[:2]]]).astype(np.int64))
        lead = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        points = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        kind, n = self.kinds[points], len(points)
        first = np.zeros(n + 1, bool)  # the characters that begin a row or touch a special token
        first[np.searchsorted(lead, cuts)] = True
        start = first.copy()
        start[1:n] |= kind[1:] != kind[:-1]
        # The last white space before other text: a space joins that text, any other character stands alone.
        border = np.flatnonzero(start[1:n] & ~first[1:n] & (kind[:-1] == SPACE)) if n else np.zeros(0, np.int64)
        start[border] = True
        start[border[points[border] == 32] + 1] = False
        quote = np.flatnonzero((points == 39) & start[:n] & ~first[1:])
        quote = quote[kind[quote + 1] == LETTER]
        one, two = points[quote + 1], points[np.minimum(quote + 2, n - 1)]
        two = np.where((quote + 2 < n) & ~first[quote + 2], two, 0)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        start[quote[short | long] + 1] = False
        start[quote[short] + 2] = True
        start[quote[long] + 3] = True
        begin = lead[np.flatnonzero(start[:n])]
        for a, b, _ in marked:
            begin = begin[(begin <= a) | (begin >= b)]
        fixed = np.full(len(begin), -1, np.int64)
        for a, _, i in marked:
            fixed[np.searchsorted(begin, a)] = i
        return Words(data, begin, np.append(begin[1:], len(data))[:len(begin)], np.searchsorted(begin, offsets)), fixed

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all rows one after the other, and the offset of each row's."""
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        words, fixed = self.pieces(data, offsets)
        hashes = hash_words(words)
        at = self._find(hashes)
        fresh = np.flatnonzero(at < 0)
        if len(fresh):
            self._learn(words, hashes, fresh)
            at = self._find(hashes)
        ids, cuts = self._known.take(at)
        ids[cuts[:-1][fixed >= 0]] = fixed[fixed >= 0]
        whole = np.ones(len(ids), bool)  # of a special token only the one id stays
        for k in np.flatnonzero(fixed >= 0):
            whole[cuts[k] + 1:cuts[k + 1]] = False
        return ids[whole].astype(np.int64), np.concatenate([[0], np.cumsum(whole)])[cuts[words.first]]

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self._hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
        return np.where(self._hashes[at] == hashes, at, -1)

    def _learn(self, words: Words, hashes: np.ndarray, fresh: np.ndarray) -> None:
        if len(self._hashes) > KNOWN_PIECES:
            self._forget()
            fresh = np.arange(len(hashes))
        new, first = np.unique(hashes[fresh], return_index=True)
        start, size = words.start[fresh[first]], (words.end - words.start)[fresh[first]]
        ids, counts = self.merge(words.data[ranges(start, size)], size)
        known = self._known
        place = np.searchsorted(self._hashes, new)
        self._hashes = np.insert(self._hashes, place, new)
        self._known = Pool(np.concatenate([known.flat, ids.astype(np.int32)]),
                           np.insert(known.start, place, len(known.flat) + np.cumsum(counts) - counts),
                           np.insert(known.size, place, counts))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The UTF-8 text of every row of token ids."""
        flat, cuts = self.token_texts.take(ids)
        return [t.decode("utf-8", "replace").encode() for t in _slices(flat, cuts[offsets])]

    def numbers(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Every row's ids as decimal numbers joined by commas."""
        flat, cuts = self.token_numbers.take(ids)
        return [t[:-1] for t in _slices(flat, cuts[offsets])]


def _slices(flat: np.ndarray, cuts: np.ndarray) -> list[bytes]:
    raw, cuts = flat.tobytes(), cuts.tolist()
    return [raw[a:b] for a, b in zip(cuts, cuts[1:])]


def _occurrences(raw: bytes, token: bytes) -> list[int]:
    found, at = [], raw.find(token)
    while at >= 0:
        found.append(at)
        at = raw.find(token, at + len(token))
    return found


def _codec_source(spark: SparkSession, path: str) -> str:
    """Send the tokenizer file to all executors; returns its name there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def _local_codec(name: str, known: dict = {}) -> BytePairCodec:  # one per Python worker
    if name not in known:
        with open(SparkFiles.get(name), encoding="utf-8") as file:
            known[name] = BytePairCodec(json.load(file))
    return known[name]


def token_columns(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every text and decode the ids again.

    ``tokenizer`` is the path of a byte-level BPE file.  Returns doc_id, token_ids (array of int), decoded.  A null
    text is encoded as the empty text, which has no tokens.  Repeated rows give repeated rows; other columns of
    ``docs`` are not read.
    """
    name = _codec_source(docs.sparkSession, tokenizer)

    def encoded(batches):
        codec = _local_codec(name)
        for batch in text_chunks(batches, 1):
            ids, offsets = codec.encode(*_valid_bytes(batch.column(1)))
            tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            texts = [t.decode() for t in codec.decode(ids, offsets)]
            yield pa.record_batch([batch.column(0), tokens, pa.array(texts, pa.string())],
                                  names=["doc_id", "token_ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, token_ids array<int>, decoded string")


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token counts and digests of every document, with the rules of ``token_columns``.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and decoded_sha256 (of the decoded
    text in UTF-8), both in lower-case hex.
    """
    name = _codec_source(docs.sparkSession, tokenizer)

    def digested(batches):
        codec = _local_codec(name)
        for batch in text_chunks(batches, 1):
            ids, offsets = codec.encode(*_valid_bytes(batch.column(1)))
            digests = [pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())
                       for texts in (codec.numbers(ids, offsets), codec.decode(ids, offsets))]
            yield pa.record_batch([batch.column(0), pa.array(np.diff(offsets), pa.int64()), *digests],
                                  names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        digested, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _valid_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and offsets, with bytes that are no UTF-8 replaced."""
    data, offsets = column_bytes(column)
    try:
        data.tobytes().decode()
    except UnicodeDecodeError:
        return column_bytes(pa.array([t.decode("utf-8", "replace") for t in _slices(data, offsets)], pa.large_string()))
    return data, offsets


def vocabulary_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@spark_job
def token_digests_job(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokenize every document and decode it again."""
    return token_digests(read_table(spark, data_dir, "documents"), tokenizer or vocabulary_path())
