"""Secrets in texts, found through a trigram index.

Every rule's regular expression is turned into a Boolean trigram query: trigrams that each match must contain.
Each chunk of texts gets an inverted index of the trigrams that any query names; intersecting their postings leaves
the texts that a rule has to be run on.  A rule without mandatory trigrams is run on every text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable
from re import _constants as ops
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vectorlake.catalog import read_table
from vectorlake.llm.words import column_bytes, text_chunks
from vectorlake.session import spark_job


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern``, from left to right without overlap, that pass ``accept``."""
    kind: str
    pattern: str
    flags: int = 0
    accept: Callable[[re.Match], bool] = lambda match: True


RULES = [
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         re.ASCII | re.IGNORECASE, lambda match: match.end(2) - match.start(2) >= 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, lambda match: match.end() - match.start() >= 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}+"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}+"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+"),
    Rule("url_login", r"://[^\s:/@]++:[^\s:/@]++@[A-Za-z0-9]"),
]
BASE_KINDS = ("assign", "access", "hex")
MOST_STRINGS = 64  # alternatives that a stretch of a pattern may have and still count as known text

Query = list[list[frozenset[bytes]]]  # every clause must hold: one of its sets has all its trigrams in the text


def trigram_query(pattern: str, flags: int = 0) -> Query:
    """Trigrams (in lower case) that texts with a match must have; empty if the pattern asks for none."""
    query: Query = []

    def close(strings: set[str]) -> None:
        if all(len(s) >= 3 for s in strings):
            query.append([frozenset(s[i:i + 3].lower().encode() for i in range(len(s) - 2)) for s in sorted(strings)])

    def walk(nodes: Iterable, before: set[str]) -> set[str]:
        """The strings that the pattern's current stretch of known text can be, after ``nodes``."""
        known = before
        for op, value in nodes:
            options = strings_of(op, value)
            if options is not None and len(known) * len(options) <= MOST_STRINGS:
                known = {a + b for a in known for b in options}
                continue
            close(known)
            known = {""}
            if op is ops.SUBPATTERN:
                known = walk(value[3], known)
            elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT) and value[0] > 0:
                close(walk(value[2], {""}))
        return known

    def strings_of(op, value) -> set[str] | None:
        if op is ops.LITERAL and value < 128:
            return {chr(value)}
        if op is ops.IN and all(o is ops.LITERAL and v < 128 for o, v in value):
            return {chr(v) for _, v in value}
        if op is ops.SUBPATTERN:
            return sequence(value[3])
        if op is ops.BRANCH:
            parts = [sequence(branch) for branch in value[1]]
            return None if None in parts else set().union(*parts)
        if op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[1] <= 8:
            part = sequence(value[2])
            if part is not None and len(part) ** value[1] <= MOST_STRINGS:
                out, power = set(), {""}
                for count in range(value[1] + 1):
                    out = out | power if count >= value[0] else out
                    power = {a + b for a in power for b in part}
                return out
        return None

    def sequence(nodes: Iterable) -> set[str] | None:
        known = {""}
        for op, value in nodes:
            options = strings_of(op, value)
            if options is None or len(known) * len(options) > MOST_STRINGS:
                return None
            known = {a + b for a in known for b in options}
        return known

    close(walk(_parser.parse(pattern, flags), {""}))
    return query


class TrigramScanner:
    """Runs rules on the rows of a text column that their trigram queries leave."""

    def __init__(self, rules: list[Rule]):
        self.rules = [(rule, re.compile(rule.pattern, rule.flags), trigram_query(rule.pattern, rule.flags)) for rule in rules]
        named = sorted({t for _, _, query in self.rules for clause in query for option in clause for t in option})
        self.number = {t: i for i, t in enumerate(named)}
        self.codes = np.array([t[0] << 16 | t[1] << 8 | t[2] for t in named], np.int32)
        self.pairs = np.zeros(1 << 16, bool)  # the first two bytes of any named trigram
        self.pairs[self.codes >> 8] = True
        self.lower = np.arange(256, dtype=np.int32)
        self.lower[65:91] += 32

    def index(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which named trigrams (rows) each text (column) has."""
        postings = np.zeros((len(self.codes), len(offsets) - 1), bool)
        if len(data) < 3 or not len(self.codes):
            return postings
        low = self.lower[data]
        at = np.flatnonzero(self.pairs[(low[:-2] << 8) | low[1:-1]])
        code = low[at] << 16 | low[at + 1] << 8 | low[at + 2]
        place = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        at, place = at[self.codes[place] == code], place[self.codes[place] == code]
        row = np.searchsorted(offsets, at, "right") - 1
        inside = at + 3 <= offsets[row + 1]
        postings[place[inside], row[inside]] = True
        return postings

    def scan(self, data: np.ndarray, offsets: np.ndarray) -> list[list[tuple[int, int, int]]]:
        """Per text its spans (start, rule number, end) in code points, sorted."""
        postings, found = self.index(data, offsets), [[] for _ in offsets[1:]]
        raw, texts = data.tobytes(), {}
        for k, (rule, pattern, query) in enumerate(self.rules):
            rows = np.ones(len(found), bool)
            for clause in query:
                rows &= np.any([postings[[self.number[t] for t in option]].all(axis=0) for option in clause], axis=0)
            for row in np.flatnonzero(rows & (np.diff(offsets) > 0)).tolist():
                if row not in texts:
                    texts[row] = raw[offsets[row]:offsets[row + 1]].decode("utf-8", "replace")
                found[row] += [(m.start(), k, m.end()) for m in pattern.finditer(texts[row]) if rule.accept(m)]
        return [sorted(spans) for spans in found]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every document.

    Returns doc_id; n_assign, n_access, n_hex; base_sha256, the digest of these three kinds' spans; and spans, the
    spans of all kinds.  Spans are written kind:start:end in code points, ordered by start and then by the order of
    RULES, and joined by commas.  A null or empty text has none.  Repeated rows give repeated rows; other columns of
    ``docs`` are not read.
    """
    def scanned(batches):
        scanner = TrigramScanner(RULES)
        for batch in text_chunks(batches, 1):
            spans = scanner.scan(*column_bytes(batch.column(1)))
            named = [[(RULES[k].kind, f"{RULES[k].kind}:{a}:{b}") for a, k, b in row] for row in spans]
            counts = [pa.array([sum(kind == base for kind, _ in row) for row in named], pa.int64()) for base in BASE_KINDS]
            digests = [hashlib.sha256(",".join(s for kind, s in row if kind in BASE_KINDS).encode()).hexdigest() for row in named]
            yield pa.record_batch([batch.column(0), *counts, pa.array(digests, pa.string()),
                                   pa.array([",".join(s for _, s in row) for row in named], pa.string())],
                                  names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scanned, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


@spark_job
def find_secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in every document."""
    return find_secrets(read_table(spark, data_dir, "documents"))
