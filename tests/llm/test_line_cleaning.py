"""Line-first cleaning: measures against plain counts, and verdicts on small texts made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

from vectorlake.llm.line_cleaning import clean_lines, clean_text, line_fails
from tests.llm.test_duplicates import made_up_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "The river rose in the night, and by morning the lower fields were gone."


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words, lines, windows, again = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)], Counter(), set()
    for k in range(len(words) - 4):
        windows[tuple(words[k:k + 5])] += 1
    for k in range(len(words) - 4):
        if windows[tuple(words[k:k + 5])] > 1:
            again |= set(range(k, k + 5))
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again),
            len(words) < 10 or 100 * len(again) > 20 * len(words))


def test_measures_equal_plain_counts(spark):
    texts = [t for _, t in made_up_texts(5, 80)] + ["é ü x 日本 # $\n\n \n#\n#", "a b\x1cc\nd", "ab " * 600_000, "x" * 2_500_000, "a b c d e " * 3]
    rows = [(i, text, 1) for i, text in enumerate(texts)] + [(None, PROSE, 2), (0, texts[0], 3)]
    found = clean_lines(spark.createDataFrame(rows, "doc_id long, text string, kept int").repartition(3)).collect()
    got = sorted(((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found), key=str)
    assert got == sorted(((i, *plain_measures(text)) for i, text, _ in rows), key=str)
    assert not any(r.kept and r.base_failed for r in found)


def test_lines_fail_by_their_own_rules():
    assert line_fails(PROSE, 14) is None
    assert line_fails("Home | About | News | Contact", 7) == "navigation"
    assert line_fails("Buy!! now$$ cheap** deals", 4) == "punctuation"
    assert line_fails("We use it. Read our privacy policy.", 7) == "boilerplate"
    assert clean_text(f"Home | About | News | Contact\n{PROSE}\n\n{PROSE}\nEnd.") == (f"{PROSE}\n\nEnd.", 21, 1)


def test_documents_that_lose_too_much_are_rejected(spark):
    menu = "Home | About | News | Contact | Shop | Jobs | Help"
    rows = [(1, f"{menu}\n{PROSE}"), (2, f"{menu}\n{menu} | More\n{PROSE}"), (3, None), (4, ""), (5, PROSE)]
    found = {r.doc_id: (r.kept, r.text) for r in clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {k: v[0] for k, v in found.items()} == {1: True, 2: False, 3: False, 4: False, 5: True}
    assert found[1][1] == PROSE
    assert clean_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
