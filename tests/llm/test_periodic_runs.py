"""Periodic runs against a search of all stretches. All texts are made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tierkit.llm import periodic_runs
from tierkit.llm.periodic_runs import find_runs, summarize_runs
from tierkit.llm.suffixes import SortedSuffixes, next_lower


def plain_runs(words, least, repeats):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, repeats * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def plain_collapse(words, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_suffixes_and_common_parts():
    rng = np.random.default_rng(1)
    for _ in range(30):
        values = rng.integers(0, 3, rng.integers(2, 60))
        suffixes = SortedSuffixes(values)
        assert suffixes.order.tolist() == sorted(range(len(values)), key=lambda i: values[i:].tolist())
        a, b = np.triu_indices(len(values), 1)
        same = lambda x, y: next((k for k, (u, v) in enumerate(zip(x, y)) if u != v), min(len(x), len(y)))
        assert suffixes.common_prefix(a, b).tolist() == [same(values[i:], values[j:]) for i, j in zip(a, b)]
        assert suffixes.common_suffix(a, b).tolist() == [same(values[:i][::-1], values[:j][::-1]) for i, j in zip(a, b)]


@pytest.mark.parametrize("or_equal", [False, True])
def test_next_lower(or_equal):
    rng = np.random.default_rng(2)
    for size in range(1, 60):
        values = np.append(rng.integers(0, 9, size), -1)
        expected = [next(j for j in range(i + 1, size + 1) if values[j] < values[i] + or_equal) for i in range(size)]
        assert next_lower(values, np.arange(size), or_equal).tolist() == expected


@pytest.mark.parametrize("least,repeats", [(24, 3), (4, 2), (1, 2), (6, 3)])
def test_runs_of_random_texts(least, repeats, monkeypatch):
    monkeypatch.setattr(periodic_runs, "PAIRS_AT_ONCE", 50)
    rng = random.Random(least)
    texts = []
    for _ in range(300):
        words = [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(0, 40))]
        part = [rng.choice("abX") for _ in range(rng.randint(1, 9))]
        texts.append(words + part * rng.randint(0, 8) + part[: rng.randint(0, 5)] + [rng.choice("ab") for _ in range(3)])
    counts, runs, collapsed = periodic_runs._runs_of_texts(pa.array(map(" ".join, texts)), least, repeats)
    assert counts.to_pylist() == [len(words) for words in texts]
    for words, found, left in zip(texts, runs.to_pylist(), collapsed.to_pylist()):
        expected = plain_runs(words, least, repeats)
        assert [(r["start"], r["length"], r["period"]) for r in found] == expected
        assert left == plain_collapse(words, expected)


def test_odd_rows(spark):
    texts = {
        0: None, 1: "", 2: " \n\t ", 3: "one", 4: "  no break \x0b ça va\r\n", 5: "go " * 24, 6: "go " * 23,
        7: "A a " * 12, 8: "word " * 30000, 9: "la li lu " * 8 + "le lo " * 12, 10: "é ü\n" * 40 + "end",
    }
    rows = [(i, t, "x") for i, t in texts.items()] + [(5, texts[5], "x"), (None, "go " * 30, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = find_runs(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        words = [w for w in re.split("[\x20\x09-\x0d]+", texts.get(row.doc_id, "go " * 30) or "") if w]
        expected = [(0, 30000, 1)] if row.doc_id == 8 else plain_runs(words, 24, 3)
        assert [tuple(r) for r in row.runs] == expected and row.n_words == len(words)
        assert row.collapsed == plain_collapse(words, expected)
    assert find_runs(docs.limit(0)).collect() == []


def test_summary(spark):
    from hashlib import sha256

    texts = [(1, "a b c " * 9 + "x " * 27), (2, "a b " * 12 + "end c d " + "c d " * 11), (3, "plain"), (4, None)]
    rows = {r.doc_id: r for r in summarize_runs(find_runs(spark.createDataFrame(texts, "doc_id long, text string"))).collect()}
    assert rows[1][1:6] == (2, 27, 27, 1, 27000)
    assert rows[1].runs_sha256 == sha256(b"0,27,3\n27,27,1\n").hexdigest()
    assert rows[2][1:6] == (2, 0, 24, 2, 12000)
    assert rows[3][1:6] == rows[4][1:6] == (0, None, None, None, None)
    assert rows[4].runs_sha256 == rows[4].collapsed_sha256 == sha256(b"").hexdigest()
    assert rows[2].collapsed_sha256 == sha256(b"a b end c d").hexdigest()
