"""The language model against a plain count of the same corpus. All texts are made up for the tests."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tierkit.llm.language_model import discounts, score_texts, train_language_model
from tierkit.session import new_work_dir


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


def brute_scorer(texts):
    """Interpolated modified Kneser-Ney over bigrams with dictionaries."""
    words, pairs = Counter(), Counter()
    for text in texts:
        line = tokens(text)
        words.update(line)
        pairs.update(zip(["end", *line], line))
    after, before = defaultdict(Counter), Counter()
    for (v, w), n in pairs.items():
        after[v][min(n, 3)] += 1
        before[w] += 1
    levels = lambda counts: [sum(1 for n in counts if n == k) for k in (1, 2, 3, 4)]
    d2, d1 = discounts(levels(pairs.values())), discounts(levels(before.values()))
    n_pairs, n_words = len(pairs), len(words)
    spare = sum(d1[min(n, 3) - 1] for n in before.values()) / n_pairs

    def lower(w):
        n = before[w]
        return (n - d1[min(n, 3) - 1] if n else 0) / n_pairs + spare / (n_words + 1)

    def chance(v, w):
        if not words[v]:
            return lower(w)
        n = pairs[v, w]
        back = sum(d2[k - 1] * after[v][k] for k in (1, 2, 3)) / words[v]
        return (n - d2[min(n, 3) - 1] if n else 0) / words[v] + back * lower(w)

    def score(text):
        line = tokens(text)
        total = sum(math.log10(chance(v, w)) for v, w in zip(["end", *line], line))
        base = sum(math.log10((words[w] + 1) / (sum(words.values()) + n_words + 1)) for w in line)
        return len(line), sum(words[w] > 0 for w in line), base, total

    return score, chance, words


def made_up_texts():
    rng = random.Random(2)
    vocabulary = [f"é{i}" for i in range(300)]
    odd = ["", None, " \n", "the " * 700, "The THE the", "unique-word"]
    return odd + [" ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(300)], k=rng.randrange(1, 80))) for _ in range(400)]


def test_scores_match_plain_counts(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = train_language_model(docs.filter("doc_id % 4 != 1"), new_work_dir(spark, "model"))
    score, _, words = brute_scorer([t for i, t in enumerate(texts) if i % 4 != 1])
    assert model.tokens == sum(words.values())
    found = score_texts(docs.repartition(5), model).collect()
    assert len(found) == len(texts)
    for row in found:
        n, known, base, total = score(texts[row.doc_id])
        assert (row.n_tokens, row.n_known) == (n, known)
        assert row.base_score == pytest.approx(base) and row.score == pytest.approx(total)


def test_chances_after_a_word_add_up_to_one():
    chance, words = brute_scorer(made_up_texts())[1:]
    for context in (b"\xc3\xa90", b"unique-word", "end", b"unseen"):
        assert sum(chance(context, w) for w in [*words, b"unseen"]) == pytest.approx(1)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    model = train_language_model(docs, new_work_dir(spark, "model"))
    assert score_texts(docs, model).collect() == []
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score_texts(one, model).first().n_known == 0
