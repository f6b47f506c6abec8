"""Quality rules against direct counts, on texts made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from landfall.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SMALL = ["the", "of", "and", "to", "in", "is", "it", "for"]


def direct_counts(text: str | None) -> tuple:
    """(words, their characters, symbols, repeated lines, words in repeated windows)."""
    w = WORD.findall(text or "")
    seen: set[str] = set()
    repeated_lines = 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    times = Counter(zip(w, w[1:], w[2:]))
    inside = {i + k for i in range(len(w) - 2) if times[tuple(w[i : i + 3])] > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(w), sum(map(len, w)), symbols, repeated_lines, len(inside)


def prose(r: random.Random, n: int) -> str:
    out = []
    for i in range(n):
        out.append(r.choice(SMALL) if r.random() < 0.45 else "".join(r.choice("abcdefghijklmnoprstu") for _ in range(r.randint(3, 9))))
        if i % 12 == 11:
            out[-1] += "."
    return " ".join(out)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(1)
    texts = [prose(r, r.randint(60, 300)) for _ in range(60)]
    texts += [None, "", " \n\t ", "a b c a b c", "x " * 500, "é\x0bü ß\n\n\né\x0bü ß\n", "one two\r\none two\r\n", "𝒳𝒴 " * 80]
    texts += [" ".join(r.choice("ab") for _ in range(n)) for n in (2, 3, 4, 40, 90)]
    texts += [" | ".join(f"{r.random():.6f}" for _ in range(120)), " ".join(prose(r, 1).upper() + "###" for _ in range(120))]
    texts.append(prose(r, 60_000))
    return [(i, t, "xx" if i % 9 else None, "odd", "rare" if i == 5 else None) for i, t in enumerate(texts + texts[:2])]


@pytest.fixture(scope="module")
def judged(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, word string, n string").repartition(5)
    return {r.doc_id: r for r in quality.quality(docs, ["doc_id", "text", "word"]).collect()}


def test_counts_equal_a_direct_count(rows, judged):
    assert len(judged) == len(rows)
    for i, text, *_ in rows:
        got = judged[i]
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == direct_counts(text)
        assert got.base_failed == (got.n_words < 50 or 100 * got.n_repeat_words > 50 * got.n_words)
        assert got.word == "odd" and got.text == text


def test_prose_is_kept_and_tables_and_shouting_are_not(rows, judged):
    kept = [judged[i].kept for i in range(60)]
    assert all(kept)
    for i, text, *_ in rows:
        if text and ("###" in text or " | " in text):
            assert not judged[i].base_failed and not judged[i].kept


def test_distance_equals_its_definition(spark):
    pairs = [([3, 0, 7], [1, 1, 8]), ([5, 5], [5, 5]), ([4, 0], [0, 9]), ([0, 0], [1, 2])]

    def direct(a, b):
        if not sum(a) or not sum(b):
            return 0.0
        p, q = [x / sum(a) for x in a], [x / sum(b) for x in b]
        terms = [x * math.log2(2 * x / (x + y)) for u, v in ((p, q), (q, p)) for x, y in zip(u, v) if x]
        return math.sqrt(sum(terms) / 2)

    table = spark.createDataFrame(pairs, "a array<long>, b array<long>")
    got = table.select(quality.jensen_shannon(F.col("a"), F.col("b"))).collect()
    assert [r[0] for r in got] == pytest.approx([direct(a, b) for a, b in pairs])


def test_empty_table_and_tables_without_languages(spark):
    schema = "doc_id long, text string, lang string"
    assert quality.quality(spark.createDataFrame([], schema), ["doc_id"]).collect() == []
    (row,) = quality.quality(spark.createDataFrame([(1, None, None)], schema), ["doc_id"]).collect()
    assert row.base_failed and not row.kept


def test_texts_stay_inside_spark(spark):
    docs = spark.createDataFrame([(1, "a b c", "xx")], "doc_id long, text string, lang string")
    plan = quality.quality(docs, ["doc_id"])._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
