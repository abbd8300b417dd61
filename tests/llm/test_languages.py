"""Language identification on held-out texts. The languages are made up for the tests."""

import random

import numpy as np

from tierkit.llm.languages import UNKNOWN, identify_languages, train_on

SYLLABLES = {"xa": "the ing tion er and st".split(), "xb": "ción que ar os ez mente".split(), "xc": "ung keit sch ein für ß".split()}
SCHEMA = "doc_id long, text string, lang string, score int"


def made_up_documents(count, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        name = rng.choice(["xa", "xa", "xb", "xc"])
        words = ["".join(rng.choices(SYLLABLES[name], k=rng.randrange(1, 4))) for _ in range(rng.randrange(3, 120))]
        rows.append((i, " ".join(words), name, 0))
    return rows


def test_unseen_documents_are_named(spark):
    odd = [(1, None, "xa", 0), (2, "some text", None, 0), (None, "", "xb", 0)]
    model = train_on(spark.createDataFrame(made_up_documents(300, 1) + odd, SCHEMA))
    unseen = made_up_documents(200, 2)
    rest = [(900, None, "", 0), (901, "", "", 0), (902, "12 !? 34", "", 0), (903, "THE " * 9000, "xa", 0), (None, "é", "", 0)]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(unseen + rest, SCHEMA), model).collect()}
    assert np.mean([found[i].lang_pred == name for i, _, name, _ in unseen]) > 0.98
    assert [(found[i].lang_pred, found[i].score) for i in (900, 901, 902)] == [(UNKNOWN, 0)] * 3
    assert found[903].lang_pred == "xa" and found[None].lang_pred in SYLLABLES
    assert all(0 <= r.score <= 1 for r in found.values())


def test_far_texts_can_be_rejected(spark):
    model = train_on(spark.createDataFrame(made_up_documents(200, 1), SCHEMA))
    docs = spark.createDataFrame([(1, "wkwk vjvj pqpq", "", 0), (2, "the thing standing tion and", "", 0)], SCHEMA)
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, model, least=0.3).collect()}
    assert found == {1: UNKNOWN, 2: "xa"}


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    model = train_on(docs)
    assert identify_languages(docs, model).collect() == []
    assert identify_languages(spark.createDataFrame([(1, "a", "", 0)], SCHEMA), model).first().lang_pred == UNKNOWN
