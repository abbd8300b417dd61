"""Benchmark items in documents. All items and texts are made up for the tests."""

import random

import numpy as np

from tierkit.llm.contamination import common_runs, common_subsequence, drop_contaminated, find_items


def made_up_tables():
    rng = random.Random(8)
    names = [f"w{i}" for i in range(3000)]
    draw = lambda n: rng.choices(["the", "of", "and"], k=n // 3) + rng.choices(names, k=n - n // 3)
    shuffled = lambda words: rng.sample(words, len(words))
    items = [shuffled(draw(n)) for n in (6, 12, 25, 40, 60, 90, 130)] * 1
    documents, leaks = [], []
    for i in range(300):
        words = shuffled(draw(rng.randrange(5, 700)))
        if i % 10 == 3:
            item = rng.randrange(len(items))
            copy = list(items[item])
            if i % 20 == 3:  # edited: a fifth of the words replaced
                for at in rng.sample(range(len(copy)), len(copy) // 5):
                    copy[at] = rng.choice(names)
            at = rng.randrange(len(words))
            words[at:at] = [w.upper() + "!!" for w in copy] if i % 30 == 3 else copy
            leaks.append((i, item))
        documents.append((i, " ".join(words), i))
    documents += [(1000, None, 0), (1001, "", 0), (1002, "the of and", 0)]
    return documents, [(i, " ".join(w)) for i, w in enumerate(items)] + [(50, None), (51, ""), (52, "...")], leaks


def test_copies_are_found_and_clean_documents_left_alone(spark):
    documents, items, leaks = made_up_tables()
    docs = spark.createDataFrame(documents, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_items(docs, benchmark).collect()}
    assert found == set(leaks)
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {d[0] for d in documents} - {d for d, _ in leaks}


def test_copies_with_parts_in_another_order_are_found(spark):
    rng = random.Random(4)
    items = [[f"w{rng.randrange(3000)}" for _ in range(n)] for n in (6, 12, 40, 90)]
    around = lambda: [f"w{rng.randrange(3000)}" for _ in range(100)]
    swapped = [around() + item[len(item) // 2 :] + item[: len(item) // 2] + around() for item in items]
    fifths = [items[3][at : at + 18] for at in (72, 54, 36, 18, 0)]
    scattered = around() + rng.sample(items[3], 90) + around()
    texts = [*swapped, around() + sum(fifths, []) + around(), scattered]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.share for r in find_items(docs, benchmark).collect()}
    assert found == {(i, min(i, 3)): 1.0 for i in range(5)}


def test_common_runs_count_words_once():
    a = np.array([1, 2, 3] * 4, np.uint64)
    assert common_runs(a, np.array([9, 1, 2, 3, 9], np.uint64)) == 3
    assert common_runs(a, a) == 12 and common_runs(a, a[:2]) == 0


def test_common_subsequence():
    rng = np.random.default_rng(3)
    for _ in range(50):
        a, b = rng.integers(0, 6, rng.integers(0, 40)), rng.integers(0, 6, rng.integers(0, 90))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(len(a)):
            for j in range(len(b)):
                table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        assert common_subsequence(a, b) == table[-1, -1]


def test_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_items(docs, none).collect() == [] and drop_contaminated(docs, none).count() == 1
    assert find_items(docs.limit(0), spark.createDataFrame([(1, "a b")], "item_id long, text string")).collect() == []
