"""Links between similar vectors against all pairs compared one by one. All vectors are made up for the tests."""

import math

import numpy as np

from tierkit.llm import near_vectors
from tierkit.llm.near_vectors import link_near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_up_rows():
    rng = np.random.default_rng(4)
    rows = []
    for label in (0, 1, None):
        centre = rng.standard_normal(16)
        for spread in (0.01, 0.04, 0.06, 0.4, 5):
            rows += [((centre + spread * rng.standard_normal(16)).astype(np.float32).tolist(), label) for _ in range(40)]
    rows += [(rows[3][0], 0)] * 30 + [(rows[3][0], 1)] * 2
    rows += [(None, 0), ([], 0), ([0.0] * 16, 0), ([None] * 16, 0), ([math.nan] * 16, 0), ([math.inf] + [1.0] * 15, 0)]
    rows += [([1.0, 2.0], 0), ([2.0, 4.0], 0), ([1e-30] * 16, 1), ([3e30] * 16, 1)]
    return [(i, *row) for i, row in enumerate(rows)]


def brute(rows, least=0.98):
    units = {}
    for i, vector, label in rows:
        if label is not None and vector and None not in vector and np.isfinite(vector).all() and any(vector):
            v = np.array(vector, np.float64)
            units[i] = v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max())
    group, links = {i: i for i, _, _ in rows}, {i: 0 for i, _, _ in rows}
    labels = {i: label for i, _, label in rows}
    for i, a in units.items():
        for j, b in units.items():
            if i < j and labels[i] == labels[j] and len(a) == len(b) and a @ b >= least:
                links[i] += 1
                links[j] += 1
                low, high = sorted((group[i], group[j]))
                group = {n: low if g == high else g for n, g in group.items()}
    return sorted((i, links[i], group[i]) for i in group)


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE_VECTORS", 50)
    rows = made_up_rows()
    found = link_near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == brute(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_no_rows(spark):
    assert link_near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
