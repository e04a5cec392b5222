"""Grouping and passage removal against brute force, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from vectorlake.llm.decontamination import drop_contaminated, find_benchmark_passages
from vectorlake.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from vectorlake.llm.repeated_passages import remove_repeated_passages
from vectorlake.llm.similar_vectors import similar_vector_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed: int, count: int) -> list[tuple[int, str | None]]:
    """Texts of shared passages with a changed word here and there, and some odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(40)]
    passages = [[rng.choice(words) for _ in range(rng.randint(40, 160))] for _ in range(10)]
    rows: list[tuple[int, str | None]] = []
    for i in range(count):
        text: list[str] = []
        for _ in range(rng.randint(0, 3)):
            part = list(rng.choice(passages))
            if rng.random() < 0.5:
                part[rng.randrange(len(part))] = rng.choice(words)
            text += part
        rows.append((i, " ".join(text)))
    odd = [None, "", " \n ", "One two", "one TWO", "a " * 500, "a " * 70, "b " * 49, "b " * 50, "b\t" * 50]
    return rows + [(count + i, text) for i, text in enumerate(odd)]


def components(nodes, links) -> dict:
    home = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(home[a], home[b])
            if (home[a], home[b]) != (low, low):
                home[a] = home[b] = low
                changed = True
    return home


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_brute_force(spark, percent):
    rows = made_up_texts(1, 150)
    sets = {}
    for i, text in rows:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    home = components(sets, links)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs, percent).collect()}
    assert found == {i: (len(sets[i]), home[i], home[i] == i) for i in sets}


def test_the_pipeline_drops_copies_from_80_percent_on(spark):
    words = [f"w{i}" for i in range(50)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:25] + ["new"] + words[26:])), (3, " ".join(words[:35]))],
                                 "doc_id long, text string")  # 41 of 51 shingles in common, and 31 of 46
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [1, 3]


def test_repeated_and_clashing_rows_keep_one_document(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 5), (1, "a b c d e f", 5), (2, "A b c d e f", 6), (None, "a b c d e f", 7), (3, None, 8)],
                                 "doc_id long, text string, component_id int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted(
        [(1, "a b c d e f", 5), (None, "a b c d e f", 7), (3, None, 8)], key=str)


def test_repeated_passages_equal_brute_force(spark):
    rows = made_up_texts(2, 200)
    words = {i: WORD.findall(text or "") for i, text in rows}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k:k + 50]), i)
    want = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - 49):
            if first[tuple(own[k:k + 50])] < i:
                gone |= set(range(k, k + 50))
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        want[i] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeated_passages(docs).collect()}
    assert found == want


def test_benchmark_passages(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    docs = spark.createDataFrame([(1, f"x y {passage} z", 0), (2, f"x {passage.upper()}", 0), (3, "p1 p2 p3 p4 p5 p6 other words here", 0), (4, None, 0)],
                                 "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(7, passage), (8, "x y"), (9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.start_word, r.end_word) for r in find_benchmark_passages(docs, items).collect()}
    assert found == {(1, 7, 2, 22), (2, 7, 1, 21)}
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == [3, 4]
    assert find_benchmark_passages(docs, items.limit(0)).count() == 0


def test_documents_a_little_shorter_than_a_benchmark_item(spark):
    words = [f"p{i}" for i in range(50)]
    docs = spark.createDataFrame([(1, " ".join(words[:49])), (2, " ".join(words[3:44])), (3, " ".join(words[:40]))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = {(r.doc_id, r.start_word, r.end_word, round(r.similarity, 3)) for r in find_benchmark_passages(docs, items).collect()}
    assert found == {(1, 0, 49, 0.978), (2, 0, 41, 0.804)}  # 45, 37 and 36 of 46 shingles
    assert [r.doc_id for r in drop_contaminated(docs, items).collect()] == [3]


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 16))
    rows = [(i, [float(x) for x in centres[i % 6] + rng.normal(scale=0.12, size=16)]) for i in range(60)]
    rows += [(60, rows[0][1]), (61, None), (62, [0.0] * 16), (63, [float("nan")] * 16), (64, [1.0, None] * 8)]
    unit = np.array([r[1] for r in rows[:61]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    home = components(range(61), np.argwhere(linked).tolist())
    want = {i: (int(linked[i].sum()), home[i]) for i in range(61)} | {i: (0, i) for i in range(61, 65)}
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {r.vec_id: (r.n_links, r.component_id) for r in similar_vector_groups(vectors).collect()} == want


@pytest.mark.parametrize("job", [near_duplicate_groups, remove_repeated_passages])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_different_texts_under_one_id_are_different_documents(spark):
    first, second = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(80))
    docs = spark.createDataFrame([(1, second), (2, first), (2, f"{second} c"), (2, "x y z"), (3, f"{first} d e")], "doc_id long, text string")
    kept = sorted(map(tuple, drop_near_duplicates(docs).collect()))
    assert [r[0] for r in kept].count(2) in (1, 2) and (2, "x y z") in kept and len(kept) == 3
    removed = sorted((r.doc_id, r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert [r[:2] for r in removed] == [(1, 80), (2, 3), (2, 60), (2, 81), (3, 62)]
    assert {r[1]: r[2] for r in removed if r[1] in (80, 81, 3)} == {80: 0, 81: 80, 3: 0}
