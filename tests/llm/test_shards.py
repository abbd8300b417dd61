"""Sharding by virtual slots. All rows are made up for the tests."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd

from tierkit.llm.shards import add_shards, assign_shards, make_slot_map, read_slot_map, rebalance
from tierkit.session import new_work_dir


def made_up_rows():
    rows = [(i, "ä" * (i * 37 % 900)) for i in range(3000)]
    return rows + [(5, "copy " * 40)] * 1500 + [(None, "x"), (None, None), (9, None), (9, "")]


def test_shards_hold_equal_bytes(spark):
    rows = made_up_rows()
    path = new_work_dir(spark, "map")
    found = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 10, path).collect()
    assert sorted((r.doc_id or -1, r["size"], r.text_crc32) for r in found) == sorted(
        (i or -1, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows
    )
    loads, positions = Counter(), defaultdict(list)
    for r in found:
        loads[r.shard] += r["size"]
        positions[r.shard].append(r.position)
    assert set(loads) == set(range(10))
    assert max(loads.values()) < 1.02 * min(loads.values())
    assert all(sorted(p) == list(range(len(p))) for p in positions.values())


def test_very_long_documents_keep_all_rows(spark):
    rows = [(i, "word " * (i % 7)) for i in range(300)] + [(300, "long " * 50_000), (301, "longer " * 9_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for place in (assign_shards, add_shards):
        found = place(docs, 10, new_work_dir(spark, "map")).collect()
        assert sorted(r.doc_id for r in found) == list(range(302))
        assert all(r.shard in range(10) for r in found)


def test_rebalancing_moves_few_slots():
    rng = np.random.default_rng(1)
    slots = pd.DataFrame({"slot": range(5000), "piece": 0, "pieces": 1, "bytes": rng.integers(50, 150, 5000)})
    old = make_slot_map(slots, 20)
    for n_shards in (21, 19):
        new = rebalance(old, n_shards)
        moved = old.merge(new, on=["slot", "piece"]).query("shard_x != shard_y")["bytes_x"].sum()
        loads = new.groupby("shard")["bytes"].sum()
        assert len(loads) == n_shards and loads.max() < 1.02 * loads.min()
        assert moved < 1.1 * old["bytes"].sum() / min(20, n_shards)


def test_versions_stay_readable(spark):
    path = new_work_dir(spark, "map")
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string")
    assign_shards(docs, 4, path, version=1)
    assign_shards(docs, 5, path, version=2)
    assert {r.shard for r in read_slot_map(spark, path, 1).collect()} == set(range(4))
    assert {r.shard for r in read_slot_map(spark, path, 2).collect()} == set(range(5))


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert assign_shards(docs, 3, new_work_dir(spark, "map")).collect() == []
