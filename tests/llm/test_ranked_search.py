"""Ranked search against scoring every document for every item. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tierkit.llm import ranked_search
from tierkit.llm.ranked_search import Queries, Search, impacts, search_documents, term_weights

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    return TERM.findall((text or "").translate(lower))


def plain_search(docs, items, best=10):
    bags = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    n_docs = sum(1 for _, bag in bags if bag)
    all_terms = sum(sum(bag.values()) for _, bag in bags)
    holding = Counter(term for _, bag in bags for term in bag)
    asked = {}
    for item_id, text in items:
        asked.setdefault(item_id, set()).update(terms_of(text))
    rows = []
    for item_id, terms in asked.items():
        scores = []
        for doc_id, bag in bags:
            size = 100 - 90 + (90 * sum(bag.values()) * n_docs) // max(all_terms, 1)
            score = 0
            for term in terms & bag.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                score += weight * ((1_000_000_000 * bag[term]) // (1000 * bag[term] + 8 * size))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        rows += [(item_id, rank, row[2], -row[0]) for rank, row in enumerate(sorted(scores)[:best], 1)]
    return sorted(rows, key=repr)


@pytest.fixture
def small_steps(monkeypatch):
    for name, value in {"SKETCH_CELLS": 16, "QUERIES_AT_ONCE": 3, "SCORED_AT_ONCE": 2, "TEXTS_AT_ONCE": 7}.items():
        monkeypatch.setattr(ranked_search, name, value)


def made_up(rng, n, words):
    return [" ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(n)]


def test_same_as_scoring_everything(spark, small_steps, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 500)
    rng = random.Random(3)
    words = [f"W{i % 7}x{i}" for i in range(60)] + ["Été", "l'été", "x-Y", "ÉTÉ", "10%", "東京"]
    docs = [(rng.randint(0, 400), text) for text in made_up(rng, 300, words)]
    docs += [(5, docs[0][1])] * 12 + [(None, docs[1][1]), (900, None), (901, ""), (902, "- ! \n"), (903, "W1x1 " * 5000)]
    items = list(enumerate(made_up(rng, 25, words))) + [(3, "w0x0 W1X1"), (None, "w2x2"), (77, None), (78, "unknown"), (1, "W1X1")]
    found = search_documents(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5),
        spark.createDataFrame(items * 2, "item_id long, text string"),
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == plain_search(docs, items)


def test_no_rows(spark):
    docs, items = [(1, "a b")], [(1, "a b")]
    frame = lambda rows, name: spark.createDataFrame(rows, f"{name} long, text string")
    for some_docs, some_items in ((docs, []), ([], items), ([], []), ([(1, None)], items)):
        assert search_documents(frame(some_docs, "doc_id"), frame(some_items, "item_id")).collect() == []


def test_few_documents_are_scored():
    rng = random.Random(4)
    docs = [" ".join(rng.choices([f"w{i}" for i in range(3000)], k=80)) for _ in range(3000)]
    queries = Queries([[text[:60]] for text in docs[:20]])
    lengths, held, often = queries.frequencies(pa.array(docs))
    weights = term_weights(len(docs), np.bincount(held % len(queries.terms), minlength=len(queries.terms)))
    search = Search(queries, weights, len(docs), int(lengths.sum()), 1)
    search.add(pa.array(range(len(docs))), pa.array(docs))
    assert [ids.to_pylist() for _, ids in search.rows] == [[i] for i in range(20)]
    assert search.scored < 20 * len(docs) / 20


def test_no_overflow_for_long_texts():
    assert impacts(np.array([5]), np.array([1]), np.array([10**9]), 10**12, 10**14).tolist() == [0]
