"""Mixing targets, reading order and applied mixes. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from tierkit.llm.mixing import MOST_REPEATS, SHARE, apply_mix, mix_sources, source_targets

SCHEMA = "doc_id long, text string, source string, due int"


def made_up_documents():
    rng = random.Random(3)
    rows = []
    for i in range(900):
        source = rng.choice(["a"] * 6 + ["b", "c", "é", None])
        rows.append((i, " ".join(["word"] * int(rng.paretovariate(1.1) * 5)), source, 0))
    return rows + [(5, None, "a", 0), (6, "", "b", 0), (None, "x y", "z", 0)] + [(7, "a b c", "a", 0)] * 50


def test_targets_share_the_excess():
    sizes, weights = [100, 10, 1000, 0], [3, 1, 2, 3]
    targets = source_targets(sizes, weights, 1600)
    assert targets.tolist() == [200, 20, 1380, 0]
    assert source_targets([], [], 0).tolist() == []


def test_each_source_reaches_its_target(spark):
    rows = made_up_documents()
    found = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    ordered = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    targets = source_targets([sizes[s] for s in ordered], [3, 1, 2, 3, 1, 2], SHARE * sum(sizes.values()))
    for source, target in zip(ordered, targets):
        of = [r for r in found if abs(r.target - target) < 1e-6 and r.source_size == sizes[source]]
        assert sum(r.taken for r in of) == pytest.approx(target, abs=51)
    assert all(0 <= r.taken <= MOST_REPEATS * r.size for r in found)
    first = [r.due[0] for r in found if r.due[0] is not None]
    assert first == sorted(first) and 0 <= min(first) and max(first) <= 1


def test_schedule_follows_the_weights(spark):
    rows = [(i, "w " * 10, "ab"[i % 2], 0) for i in range(4000)]
    found = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    # Source a starts with 1.2 times its mean weight and ends with 0.8 times: 0.55 of it is due by half-time.
    due = np.array([m for r in found if r.doc_id % 2 == 0 for m in r.due if m is not None])
    assert (due < 0.5).mean() == pytest.approx(0.55, abs=0.01)


def test_reruns_agree_on_any_partitioning(spark):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    first = sorted(map(str, mix_sources(docs.repartition(7)).collect()))
    assert first == sorted(map(str, mix_sources(docs.coalesce(1)).collect()))


def test_applied_mix_repeats_rows(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    applied = apply_mix(docs)
    assert applied.columns == docs.columns
    words = sum(len(r.text.split()) for r in applied.collect())
    assert words == pytest.approx(SHARE * sum(len((r[1] or "").split()) for r in rows), rel=0.1)


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mix_sources(docs).collect() == [] and apply_mix(docs).collect() == []
