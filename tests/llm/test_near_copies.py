"""Near-copy groups against all pairs compared one by one. All texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tierkit.llm import near_copies
from tierkit.llm.components import connected_components
from tierkit.llm.near_copies import group_near_copies, keep_one_of_each_group


def shingles(text):
    words = (text or "").encode().lower().split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def brute_groups(rows):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {}
    for (doc_id, _), g in zip(rows, group):
        first[g] = min(first.get(g, doc_id), doc_id)
    return [(doc_id, len(s), first[g]) for (doc_id, _), s, g in zip(rows, sets, group)]


def made_up_rows():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    texts = []
    for size in (3, 12, 40, 150, 600):
        for _ in range(4):
            base = rng.choices(words, k=size)
            for edits in range(8):
                copy = list(base)
                for _ in range(edits * max(1, size // 100)):
                    copy[rng.randrange(size)] = rng.choice(words)
                texts.append(" ".join(copy))
    texts += [passage + " " + " ".join(rng.choices(words, k=k)) for k in range(0, 60, 3)]
    texts += [passage.upper(), passage.replace(" ", "\n\t"), "", None, " \n ", "one", "ONE", "é é é", "É É É", texts[7], texts[7]]
    rng.shuffle(texts)
    return [(i, text) for i, text in enumerate(texts)]


def test_groups_match_all_pairs(spark):
    rows = made_up_rows()
    found = group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == sorted(brute_groups(rows))
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_small_sketches_match_all_pairs(spark):
    rows = made_up_rows()
    found = group_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), sketch_size=96).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == sorted(brute_groups(rows))


@pytest.mark.parametrize("sketch_size", [64, 512])
def test_long_lists_match_all_pairs(spark, monkeypatch, sketch_size):
    monkeypatch.setattr(near_copies, "SHORT_LIST", 2)
    monkeypatch.setattr(near_copies, "TILE_NODES", 7)
    rows = made_up_rows()
    found = group_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), sketch_size=sketch_size).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == sorted(brute_groups(rows))


def test_a_family_of_unlike_texts_makes_no_row_for_each_pair(spark, monkeypatch):
    """Texts with a common frame, each too different from the others, and a few real copies among them."""
    rng = random.Random(6)
    frame, texts = [f"w{i}" for i in range(300)], []
    for i in range(150):
        text = list(frame)
        for place in rng.sample(range(300), 12):
            text[place] = f"own{i}x{place}"
        texts.append(" ".join(text))
    texts += [text + " more" for text in texts[::30]]
    judged = []
    count = near_copies._judge_pairs
    monkeypatch.setattr(near_copies, "_judge_pairs", lambda pairs, *more: judged.append(pairs.count()) or count(pairs, *more))
    found = group_near_copies(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found if not r.kept} == {150 + i: 30 * i for i in range(5)}
    assert sum(judged) < 10 * len(texts)


def test_marked_ids_are_found_again(spark):
    texts = spark.createDataFrame([(i, "t") for i in range(-2000, 2000)] + [(None, "t")], "doc_id long, text string")
    wanted = [row for row in texts.select("doc_id").collect() if row.doc_id is None or row.doc_id % 7 == 0]
    marks = near_copies._mark_ids(spark.createDataFrame(wanted, "doc_id long"))
    found = {row.doc_id for row in near_copies._with_marked_ids(texts, "doc_id", marks).collect()}
    assert {row.doc_id for row in wanted} <= found and len(found) < len(wanted) + 20


def test_ids_are_looked_up_without_python(spark):
    """Python steps that follow each other in one task hold a worker each."""
    rows = spark.createDataFrame([(1, "t"), (2, "t")], "doc_id long, text string").select("doc_id", "text")
    found = near_copies._with_marked_ids(rows, "doc_id", near_copies._mark_ids(rows.select("doc_id")))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "InArrow" not in plan and "Python" not in plan and "BroadcastHashJoin" in plan
    assert sorted(row.doc_id for row in found.collect()) == [1, 2]


def test_one_row_of_each_group_stays(spark):
    text = "a b c d e f g h"
    rows = [(4, text, 1), (2, text, 2), (2, text, 3), (2, "x y", 4), (None, "z", 5), (None, "z", 6), (7, None, 7), (7, None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    found = sorted((str(r.doc_id), str(r.text)) for r in kept.collect())
    assert found == [("2", text), ("2", "x y"), ("7", "None"), ("7", "None"), ("None", "z")]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert group_near_copies(docs).collect() == []
    assert keep_one_of_each_group(docs).collect() == []


@pytest.mark.parametrize("shape", ["chain", "star", "rings"])
def test_components(spark, shape):
    size = 60
    links = {
        "chain": [(i, i + 1) for i in range(size)],
        "star": [(size, i) for i in range(size)],
        "rings": [(i, (i + 3) % size) for i in range(size)],
    }[shape]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {n: (n % 3 if shape == "rings" else 0) for n in {x for link in links for x in link}}


def test_long_texts_reach_python_in_small_batches(spark):
    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    rows = spark.range(0, 60, 1, 1).select(F.expr("cast(repeat('x', 1000000) as binary)").alias("hashes"))
    sizes = [r.size for r in near_copies._store(rows.mapInArrow(measure, "size long"), "sizes").collect()]
    assert sum(sizes) >= 60_000_000 and max(sizes) <= near_copies.BATCH_BYTES + 2_000_000


def test_central_documents_meet_each_member_once_and_only_sizes_that_can_match(spark):
    rows = [(1, 10, 100, 10, 100), (1, 11, 90, 10, 100), (2, 10, 100, 11, 90), (2, 12, 80, 11, 90), (3, 13, 20, 10, 100)]
    shared = spark.createDataFrame(rows, "list long, node long, n int, hub long, hub_n int")
    pairs = near_copies._pairs_with_hubs(shared, 0.75)
    assert sorted(map(tuple, pairs.collect())) == [(11, 10), (12, 11)]


def test_sketches_keep_order_in_six_bytes_a_hash():
    from tierkit.llm.near_copies import _pack, _unpack

    hashes = np.unique(np.random.default_rng(5).integers(0, 2**64 - 1, 512, np.uint64))
    packed = _pack(hashes)
    assert len(packed) == 6 * len(hashes)
    assert (_unpack(packed) == hashes >> np.uint64(16)).all() and (np.diff(_unpack(packed).astype(np.int64)) > 0).all()
    assert not len(_unpack(_pack(hashes[:0])))
