"""Personal data in texts: fixed formats, and boosted trees that judge looser candidates.

Four fixed formats (email, ip, card, phone) are always reported.  Beside them, high-recall patterns propose spans that
may be personal data in a looser form: spelt-out mail addresses and number groups.  Gradient-boosted trees score these
by format and context, and a threshold calibrated for precision selects those to report.
"""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlake.catalog import read_table
from vectorlake.llm.components import saved
from vectorlake.llm.words import column_bytes, text_chunks
from vectorlake.session import spark_job

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = BASE_KINDS + ("email_like", "number_like")
ROUNDS = 60                 # trees
STEPS = 100                 # of a score's unit, between which thresholds lie
FIT_PARTS = 8               # partitions of the distinct lessons, which every round reads
PRECISION = 0.995           # of the selected candidates, on the calibration half of the texts

_MAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SPELT_MAIL = re.compile(r"(?:\x20?[\[(]at[\])]\x20?|\x20at\x20)([A-Za-z0-9-]{1,63})(?:\x20?[\[(]dot[\])]\x20?|\x20dot\x20|\.)[a-z]{2,10}\b")
_NAME_BEFORE = re.compile(r"[A-Za-z0-9._%+-]{1,64}\Z")
_NUMBERS = re.compile(r"(?<![\w+.-])\(?[0-9][0-9().\x20-]{5,22}[0-9](?![\w-])")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_DATE = re.compile(r"(?:19|20)[0-9]{2}([.-])(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12][0-9]|3[01])|(?:0?[1-9]|[12][0-9]|3[01])([.-])(?:0?[1-9]|[12][0-9]|3[01])\2(?:19|20)[0-9]{2}")
_YEARS = re.compile(r"((?:19|20)[0-9]{2})\x20?-\x20?((?:19|20)[0-9]{2})")
_PLACE_WORDS = frozenset("available based found hosted live located look online published see visit".split())
_HINTS = re.compile(r"phone|call|tel|mobile|fax|mail|contact|card|account|ssn|reach|write", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of the fixed formats, by kind and start; matches of one kind don't overlap."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        begin = free + len(text[free:at].rstrip(_MAIL_NAME))
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            spans.append((0, begin, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    spans += [(1, m.start(), m.end()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m.groups())]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            spans.append((2, m.start(), m.end()))
    if "+" in text:
        spans += [(3, m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


def candidate_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of looser forms, which may overlap each other and the fixed formats."""
    spans = []
    for m in _SPELT_MAIL.finditer(text):
        name = _NAME_BEFORE.search(text, max(0, m.start() - 64), m.start())
        if name:
            spans.append((4, name.start(), m.end()))
    return spans + [(5, m.start(), m.end()) for m in _NUMBERS.finditer(text)]


def features(text: str, kind: int, start: int, end: int) -> list[float]:
    """Format of a span and what stands around it."""
    span = text[start:end]
    digits = _NOT_DIGIT.sub("", span) if kind == 5 else ""
    groups = [] if kind == 4 else [len(g) for g in _NOT_DIGIT.split(span) if g]
    marks = [span.count(c) for c in "().- "]
    return [kind, len(span), len(digits), len(groups), max(groups, default=0), min(groups, default=0),
            groups[-1] if groups else 0, *marks, span.count("["), len(set(digits)), len(digits) >= 12 and luhn(digits),
            len(_HINTS.findall(text, max(0, start - 40), start)), span.count(" dot ") + span.count("dot)") + span.count("dot]"),
            any(c.isdigit() for c in text[max(0, start - 3):start]), any(c.isdigit() for c in text[end:end + 3])]


def surely_harmless(text: str, kind: int, start: int, end: int) -> bool:
    """Whether a candidate's form alone shows that it names nobody.

    Numbers are harmless with too few digits for a phone, or too many and no card's check digit, and as dates, spans of
    years, amounts of money and percentages.  Of spelt-out addresses, plain hosts after words like "available at" are.
    """
    span = text[start:end]
    if kind == 4:
        name, _, host = span.partition(" at ")
        return name.lower() in _PLACE_WORDS and " dot " not in host and "dot)" not in host and "dot]" not in host
    digits, years = _NOT_DIGIT.sub("", span), _YEARS.fullmatch(span)
    return (len(digits) < 7 or len(digits) > 15 and not luhn(digits) or _DATE.fullmatch(span) is not None
            or years is not None and years[1] < years[2] or text[max(0, start - 1):start] in tuple("$€£¥") or text[end:end + 1] == "%")


class BoostedTrees:
    """The two-level trees of a fitted model as (feature, cut, low, high), where both sides are (feature, cut, value up to the cut, value above)."""

    def __init__(self, model: GBTClassificationModel | None = None):
        self.trees: list[tuple[int, float, tuple, tuple]] = []
        for tree, rate in zip(model.trees, model.treeWeights) if model else ():
            root = tree._java_obj.rootNode()
            feature, cut, left, right = _branch(root)
            self.trees.append((feature, cut, *((k, c, rate * a.prediction(), rate * b.prediction()) for k, c, a, b in (_branch(left), _branch(right)))))

    def margin(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        for feature, cut, low, high in self.trees:
            leaves = [np.where(x[:, k] > c, b, a) for k, c, a, b in (low, high)]
            total += np.where(x[:, feature] > cut, leaves[1], leaves[0])
        return total


def _branch(node) -> tuple:
    """Feature, cut and both sides of a tree's node; a leaf has itself on both."""
    if node.getClass().getSimpleName() == "LeafNode":
        return 0, 0.0, node, node
    return node.split().featureIndex(), node.split().threshold(), node.leftChild(), node.rightChild()


def lessons(text: str) -> list[tuple[list[float], bool]]:
    """Features of candidates in a text, and whether each is personal.

    The text's fixed formats are rewritten in a looser form or as something harmless.  Candidates on what is still personal
    are positive, those on what became harmless negative.  Whether a candidate that the text had before is personal is not
    known: it may be a phone number without country code.  So it is left out unless its form shows that it is harmless.
    """
    found = []
    loose, rewritten = _loosen(text, zlib.crc32(text.encode()) >> 8)
    base = base_spans(loose)
    for kind, start, end in candidate_spans(loose):
        if any(a < end and start < b for _, a, b in base):
            continue
        known = [personal for a, b, personal in rewritten if a < end and start < b]
        if known or surely_harmless(loose, kind, start, end):
            found.append(([float(f) for f in features(loose, kind, start, end)], any(known)))
    return found


class CandidateJudge:
    """Scores candidate spans and holds each kind's threshold; without training it selects nothing."""

    def __init__(self, trees: BoostedTrees | None = None, thresholds: dict[int, float] | None = None):
        self.trees, self.thresholds = trees or BoostedTrees(), thresholds or {}

    def select(self, text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Candidates above their threshold that touch no span of ``base`` nor each other, by kind and start."""
        if not self.thresholds:
            return []
        open_ones = [s for s in candidate_spans(text) if s[0] in self.thresholds
                     and not any(a < s[2] and s[1] < b for _, a, b in base)]
        if not open_ones:
            return []
        scores = self.trees.margin(np.array([features(text, *s) for s in open_ones], np.float64))
        chosen: list[tuple[int, int, int]] = []
        for score, span in sorted(zip(-scores, open_ones)):
            if -score >= self.thresholds[span[0]] and not any(a < span[2] and span[1] < b for _, a, b in chosen):
                chosen.append(span)
        return sorted(chosen)


def _loosen(text: str, salt: int) -> tuple[str, list[tuple[int, int, bool]]]:
    """The text with its mail addresses and phone numbers rewritten, where these now are, and whether they are personal.

    Half of them are spelt out or lose their country code.  The others become text of a like form that names nobody: a
    host after the word "at", a date, or a plain count.
    """
    out, done, places = [], 0, []
    spans = sorted((s for s in base_spans(text) if s[0] in (0, 3)), key=lambda s: s[1])
    for turn, (kind, start, end) in enumerate(spans, salt):
        if start < done:
            continue
        at, dot = ((" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "(dot)"))[turn // 2 % 3]
        span, personal = text[start:end], turn % 2 == 0
        digits = _NOT_DIGIT.sub("", span)
        if kind == 0:
            new = span.replace("@", at).replace(".", dot) if personal else "look at " + span.partition("@")[2]
        elif personal:
            new = re.sub(r"^\+[0-9]{1,3}[ .-]*", "", span)
        else:
            new = (digits, f"20{digits[:2]}-0{digits[-1]}-1{digits[-2]}", f"{digits[:5]} {digits[-4:]}")[turn // 2 % 3]
        out.append(text[done:start])
        begin = sum(map(len, out))
        out.append(new)
        places.append((begin, begin + len(new), personal))
        done = end
    return "".join(out) + text[done:], places


def _all_lessons(docs: DataFrame) -> DataFrame:
    """How often (n) each x and personal occur in the lessons of all texts; half of the texts are for calibration."""
    def learn(batches):
        for batch in text_chunks(batches, 0):
            rows = [(x, personal, zlib.crc32(text.encode()) % 2 == 1) for text in _texts(batch.column(0)) for x, personal in lessons(text)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.list_(pa.float64())), *(
                pa.array([r[k] for r in rows], pa.bool_()) for k in (1, 2))], ["x", "personal", "calibrates"])

    text = F.col("text")
    return (docs.select("text").filter(text.contains("@") | text.contains("+") | text.rlike("[0-9]{3}"))
            .mapInArrow(learn, "x array<double>, personal boolean, calibrates boolean")
            .groupBy("x", "personal", "calibrates").agg(F.count("*").alias("n")))


def fit_judge(docs: DataFrame) -> CandidateJudge:
    """Fit the trees on one half of all texts and set the thresholds on the other half.

    Equal lessons count as one with a weight.  The caller gets the trees and a count for each step of the score.
    """
    known = saved(_all_lessons(docs).coalesce(FIT_PARTS))
    learnt = known.filter("not calibrates").select(
        array_to_vector("x").alias("features"), F.col("personal").cast("double").alias("label"), F.col("n").cast("double").alias("weight"))
    if learnt.select("label").distinct().count() < 2:
        return CandidateJudge()
    trees = BoostedTrees(GBTClassifier(maxDepth=2, maxIter=ROUNDS, stepSize=0.3, maxBins=256, weightCol="weight", seed=1).fit(learnt))

    @F.pandas_udf("long")
    def step(x: pd.Series) -> pd.Series:
        return pd.Series(np.floor(trees.margin(np.stack(x)) * STEPS).astype(np.int64)) if len(x) else pd.Series([], dtype="int64")

    steps = (known.filter("calibrates").select(F.col("x")[0].cast("int").alias("kind"), step("x").alias("step"), "personal", "n")
             .groupBy("kind", "step").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("personal"), F.col("n")).otherwise(0)).alias("right")))
    thresholds, sums = {}, {}
    for kind, at, n, right in sorted(steps.collect(), key=lambda r: -r[1]):
        total, good = sums[kind] = tuple(np.add(sums.get(kind, (0, 0)), (n, right)))
        if total > 10 and good >= PRECISION * total:
            thresholds[kind] = at / STEPS
    return CandidateJudge(trees, thresholds)


def _texts(column: pa.Array) -> list[str]:
    data, offsets = column_bytes(column)
    raw, cuts = data.tobytes(), offsets.tolist()
    return [raw[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every document.

    Returns doc_id; n_email, n_ip, n_card, n_phone; base_sha256, the digest of these four kinds' spans; and spans, the
    spans of all kinds.  Spans are written kind:start:end in code points, ordered by kind and start, and joined by
    commas.  A null or empty text has none.  Repeated rows give repeated rows; other columns of ``docs`` are not read.
    """
    judge = fit_judge(docs)

    def found(batches):
        for batch in text_chunks(batches, 1):
            rows = []
            for text in _texts(batch.column(1)):
                base = base_spans(text)
                named = [f"{KINDS[k]}:{a}:{b}" for k, a, b in base]
                more = [f"{KINDS[k]}:{a}:{b}" for k, a, b in judge.select(text, base)]
                rows.append((*(sum(k == kind for k, _, _ in base) for kind in range(4)),
                             hashlib.sha256(",".join(named).encode()).hexdigest(), ",".join(named + more)))
            table = pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(table[c]) for c in table)], ["doc_id", *table])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        found, f"doc_id {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with every span replaced by its kind in brackets, such as [EMAIL]; n_chars follows the text.

    Texts without personal data, null ones among them, stay as they are, and so do all other columns.
    """
    judge, names = fit_judge(docs), docs.columns
    text_at = names.index("text")
    size_at = names.index("n_chars") if "n_chars" in names else None

    def redacted(batches):
        for batch in text_chunks(batches, text_at):
            texts, columns = [], batch.columns
            for known, text in zip(batch.column(text_at).is_valid().to_pylist(), _texts(batch.column(text_at))):
                base = base_spans(text) if known else []
                spans = base + judge.select(text, base) if known else []
                texts.append(_replace(text, spans) if known else None)
            new = pa.array(texts, columns[text_at].type)
            if size_at is not None:
                changed = [t is not None and t != old for t, old in zip(texts, columns[text_at].to_pylist())]
                sizes = [len(t) if c else n for t, c, n in zip(texts, changed, columns[size_at].to_pylist())]
                columns[size_at] = pa.array(sizes, columns[size_at].type)
            columns[text_at] = new
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(redacted, docs.schema)


def _replace(text: str, spans: list[tuple[int, int, int]]) -> str:
    """Overlapping spans become one, named after the first."""
    out, done = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in spans):
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind].removesuffix('_like').upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


@spark_job
def find_personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document."""
    return find_personal_data(read_table(spark, data_dir, "documents"))
