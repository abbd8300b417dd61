"""Toxicity on held-out texts. All words, insults included, are made up for the tests."""

import random

import numpy as np
import pyarrow as pa

from tierkit.llm import toxicity
from tierkit.llm.toxicity import drop_toxic, labelled_sample, score_toxicity, train_on, train_toxicity

SCHEMA = "doc_id long, text string, score int"


def made_up_documents(count, seed):
    rng = random.Random(seed)
    plain = [f"pl{a}{b}" for a in "aeiou" for b in "bcdfghklmnprst"]
    rude = ["grumf", "snorv", "blekh"]
    rows = []
    for i in range(count):
        words = rng.choices(plain, k=rng.randrange(3, 200))
        toxic = i % 4 == 0
        for _ in range(rng.randrange(1, 5) if toxic else 0):
            insult = rng.choice(rude)
            words.insert(rng.randrange(len(words) + 1), rng.choice([insult, insult.upper() + "!!", insult + "est"]))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_unseen_documents_are_told_apart(spark):
    train = spark.createDataFrame([(i, t, 0) for i, t, _ in made_up_documents(400, 1)], SCHEMA)
    labels = spark.createDataFrame([(i, y) for i, _, y in made_up_documents(400, 1)] + [(3, None), (None, 1)], "doc_id long, toxic int")
    model = train_on(train, labels)
    unseen = made_up_documents(200, 2) + [(900, None, 0), (901, "", 0), (None, "plab plec", 0), (903, "plab " * 9000, 0)]
    docs = spark.createDataFrame(unseen, SCHEMA)
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == len(unseen) and all(0 <= r.score <= 1 for r in scored)
    expected = {i: y for i, _, y in unseen}
    assert np.mean([(r.score >= 0.5) == expected[r.doc_id] for r in scored]) > 0.95
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(r.doc_id) for r in scored if r.score < 0.5)


def test_an_insult_is_seen_behind_a_changed_beginning():
    rows = made_up_documents(600, 3)
    model = train_toxicity(pa.array([t for _, t, _ in rows]), np.array([y for *_, y in rows]))
    plain = " ".join(rows[1][1].split()[:40])
    scores = model.score(pa.array([plain + " ungrumf", "xxsnorv " + plain, plain + " 2blekhest", plain, plain + " ungrum"]))
    assert (scores[:3] > 0.5).all() and scores[3] < 0.5


def test_the_sample_is_bounded_in_documents_and_bytes(spark):
    docs = spark.createDataFrame([(i, "word " * 20) for i in range(50)] + [(99, "long " * 5000), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, toxic int")
    assert labelled_sample(docs, labels, 10_000, 10**9).count() == 51
    assert labelled_sample(docs, labels, 7, 10**9).count() <= 7
    some = labelled_sample(docs, labels, 10_000, 1000).collect()
    assert 0 < sum(len(r.text) for r in some) <= 1000


def test_gradients_match_small_changes():
    rng = np.random.default_rng(0)
    words, mask = rng.standard_normal((5, 3, 4)), np.array([[1, 1, 1], [1, 1, 1], [1, 1, 0], [1, 1, 0], [1, 0, 0]], float)
    labels = np.array([1.0, 0.0, 1.0])
    weights = {name: w.astype(np.float64) for name, w in toxicity._new_weights(4).items()}

    def loss():
        chance = toxicity._sigmoid(toxicity._logits(weights, words, mask))
        return -np.mean(labels * np.log(chance) + (1 - labels) * np.log(1 - chance))

    for name, slope in toxicity._gradients(weights, words, mask, labels).items():
        at = tuple(0 for _ in weights[name].shape)
        before = weights[name][at]
        sides = []
        for change in (1e-2, -1e-2):
            weights[name][at] = before + change
            sides.append(loss())
        weights[name][at] = before
        assert abs((sides[0] - sides[1]) / 2e-2 - slope[at]) < 1e-3, name


def test_without_labels(spark):
    model = train_toxicity(pa.array([], pa.string()), np.array([]))
    docs = spark.createDataFrame([(1, "a b", 0)], SCHEMA)
    assert score_toxicity(docs, model).first().score == 0.5
    assert score_toxicity(docs.limit(0), model).collect() == []
