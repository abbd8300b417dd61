"""Finding benchmark items inside documents by latent semantic retrieval.

Benchmark items are TF-IDF vectors, with document frequencies taken from the whole corpus. A
randomised singular value decomposition, computed over distributed items, maps them to a few hundred
latent dimensions. Every overlapping passage of every document is compared with all items there; what
looks alike is checked word by word: the longest common subsequence must cover most of the item, or
runs of words in any order must, and the item's most telling words must occur. So edited copies are
found, and those with parts in another order.

Items are handled in blocks no larger than the number of latent dimensions, for which the mapping
loses nothing. A passage that shares too little weight with any item is passed over early, by a bound
that is never below its similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierkit.llm.words import LETTERS, hash_spans, shingle_hashes, slices_by_bytes, text_bytes, word_bounds

DIMENSIONS = 256
POWER_ROUNDS = 2
LEAST_COSINE = 0.2
LEAST_COMMON = 0.6
RUN_WORDS = 3
TELLING_WORDS, LEAST_TELLING = 6, 0.5
SHORTEST_HALF = 32
ITEM_TASKS = 8


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of letters and digits of all texts, without case, and the texts' bounds."""
    data, starts = text_bytes(pc.utf8_lower(texts))
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    begins, ends = word_bounds(data, starts, LETTERS)
    return hash_spans(data, begins, ends), np.searchsorted(begins, starts)


def _find(vocabulary: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Places of words in the sorted vocabulary; its length for words that are not in it."""
    if not len(vocabulary):
        return np.zeros(len(words), np.int64)
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    return np.where(vocabulary[at] == words, at, len(vocabulary))


def _rarity(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Inverse document frequency of each vocabulary word over all documents; last that of any other word."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        known = shared.value
        seen, n_texts = np.zeros(len(known) + 1, np.int64), 0
        for batch in slices_by_bytes(batches):
            words, bounds = _words(batch["text"])
            places = _find(known, words)
            owners = np.repeat(np.arange(len(batch)), np.diff(bounds))
            inside = places < len(known)
            pairs = np.unique(owners[inside] * (len(known) + 1) + places[inside])
            seen += np.bincount(pairs % (len(known) + 1), minlength=len(known) + 1)
            n_texts += len(batch)
        seen[-1] = n_texts
        yield pa.RecordBatch.from_pydict({"word": np.arange(len(seen)), "n": seen})

    # One row per word of the benchmark comes back, whatever the number of documents.
    counts = documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    seen = np.zeros(len(vocabulary) + 1)
    for row in counts.collect():
        seen[row.word] = row.n
    rarity = np.log((seen[-1] + 1) / (seen + 1)) + 0.01
    rarity[-1] = np.median(rarity[:-1]) if len(vocabulary) else 1.0
    return rarity.astype(np.float32)


def _item_vectors(texts: pa.Array, vocabulary: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors of items, one row each."""
    words, bounds = _words(texts)
    vectors = np.zeros((len(texts), len(vocabulary) + 1), np.float32)
    np.add.at(vectors, (np.repeat(np.arange(len(texts)), np.diff(bounds)), _find(vocabulary, words)), 1)
    vectors = (vectors * rarity)[:, :-1]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _latent_basis(items: DataFrame, vocabulary: np.ndarray, rarity: np.ndarray, size: int) -> np.ndarray:
    """An orthonormal basis (word by dimension) of the items' leading right singular vectors.

    Tasks multiply their items with the current basis and back; only products as large as the
    basis itself reach the Spark driver, from a fixed number of tasks.
    """
    context = items.sparkSession.sparkContext
    basis = np.random.default_rng(3).standard_normal((len(vocabulary), size)).astype(np.float32)
    for _ in range(POWER_ROUNDS + 1):
        shared = context.broadcast((vocabulary, rarity, basis))

        def multiply(batches):
            known, weights, current = shared.value
            product = np.zeros_like(current)
            for batch in batches:
                vectors = _item_vectors(batch["text"], known, weights)
                product += vectors.T @ (vectors @ current)
            yield pa.RecordBatch.from_pydict({"product": [product.tobytes()]})

        total = np.zeros_like(basis)
        for row in items.select("text").mapInArrow(multiply, "product binary").toLocalIterator():
            total += np.frombuffer(row.product, np.float32).reshape(basis.shape)
        basis = np.linalg.qr(total)[0].astype(np.float32)
        shared.unpersist()
    return basis


@dataclass
class ItemBlock:
    """Items of similar length, ready for search; everything grows with the block, not with the corpus."""

    ids: list
    words: list[np.ndarray]
    telling: list[np.ndarray]
    half: int
    vocabulary: np.ndarray
    rarity: np.ndarray
    basis: np.ndarray
    latent: np.ndarray
    most_shared: np.ndarray

    def find(self, texts: pa.Array) -> list[tuple[int, int, float]]:
        """Rows and items that match, with the share of the item found in the best passage."""
        words, bounds = _words(texts)
        if not len(words):
            return []
        places = _find(self.vocabulary, words)
        # Passages are two halves long and begin at every half, so an item lies wholly in one of them.
        counts = np.diff(bounds)
        made = np.where(counts > 0, np.maximum(1, -(-counts // self.half) - 1), 0)
        row = np.repeat(np.arange(len(counts)), made)
        place = np.arange(len(row)) - np.repeat(np.cumsum(made) - made, made)
        begin = bounds[:-1][row] + place * self.half
        end = np.minimum(begin + 2 * self.half, bounds[1:][row])
        running = lambda values: np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
        sizes, shared = running(self.rarity[places] ** 2), running(self.most_shared[places])
        norms = np.sqrt(np.maximum(sizes[end] - sizes[begin], 1e-9))
        likely = np.flatnonzero(shared[end] - shared[begin] >= LEAST_COSINE * norms)
        found: dict[tuple[int, int], float] = {}
        for at in likely:
            inside = places[begin[at] : end[at]]
            inside = inside[inside < len(self.vocabulary)]
            passage = self.rarity[inside] @ self.basis[inside]
            for item in np.flatnonzero(self.latent @ passage >= LEAST_COSINE * norms[at]):
                share = self._confirm(words[begin[at] : end[at]], int(item))
                if share:
                    key = (int(row[at]), int(item))
                    found[key] = max(share, found.get(key, 0.0))
        return [(r, i, share) for (r, i), share in found.items()]

    def _confirm(self, passage: np.ndarray, item: int) -> float:
        """The share of the item's words found in order or in runs, or 0 if that or its telling words fall short."""
        telling = self.telling[item]
        if np.isin(telling, passage).sum() < LEAST_TELLING * len(telling):
            return 0.0
        words = self.words[item]
        if np.isin(words, passage).sum() / len(words) < LEAST_COMMON:  # neither count below can be higher
            return 0.0
        share = max(common_subsequence(words, passage), common_runs(words, passage)) / len(words)
        return share if share >= LEAST_COMMON else 0.0


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per element of ``a``."""
    masks: dict[int, int] = {}
    for place, word in enumerate(a.tolist()):
        masks[word] = masks.get(word, 0) | 1 << place
    whole = (1 << len(a)) - 1
    row = whole
    for word in b.tolist():
        match = row & masks.get(word, 0)
        row = (row + match | row - match) & whole
    return len(a) - row.bit_count()


def common_runs(a: np.ndarray, b: np.ndarray) -> int:
    """How many words of ``a`` stand in runs that ``b`` holds too, in any order; a word of ``b`` counts once.

    Runs have three words, or two where ``a`` has fewer than six.
    """
    size = min(RUN_WORDS, len(a) // 2)
    if size < 2 or len(b) < size:
        return 0
    runs = [shingle_hashes(words, np.array([0, len(words)]), size)[0] for words in (a, b)]

    def covered(own: np.ndarray, other: np.ndarray) -> int:
        held = np.zeros(len(own) + size - 1, bool)
        held[(np.flatnonzero(np.isin(own, other))[:, None] + np.arange(size)).ravel()] = True
        return int(held.sum())

    return min(covered(*runs), covered(*reversed(runs)))


def prepare_items(documents: DataFrame, benchmark: DataFrame) -> list[ItemBlock]:
    """Blocks of at most ``DIMENSIONS`` items, each with its own latent space. Items without words are left out.

    A benchmark is small next to a corpus; its texts come to the Spark driver.
    """
    table = benchmark.select("item_id", "text").filter("text is not null").distinct().orderBy("item_id", "text").toArrow()
    texts = table["text"].combine_chunks()
    words, bounds = _words(texts)
    counts = np.diff(bounds)
    vocabulary = np.unique(words)
    rarity = _rarity(documents, vocabulary)
    blocks = []
    halves = np.maximum(SHORTEST_HALF, 2 ** np.ceil(np.log2(np.maximum(counts, 1)))).astype(int)
    for half in np.unique(halves[counts > 0]):
        of_length = np.flatnonzero((halves == half) & (counts > 0))
        for low in range(0, len(of_length), DIMENSIONS):
            chosen = of_length[low : low + DIMENSIONS]
            own = [words[bounds[i] : bounds[i + 1]] for i in chosen]
            known = np.unique(np.concatenate(own))
            weights = np.append(rarity[_find(vocabulary, known)], rarity[-1])
            part = texts.take(pa.array(chosen))
            items = documents.sparkSession.createDataFrame([(t,) for t in part.to_pylist()], "text string")
            items = items.repartition(min(ITEM_TASKS, len(chosen)))
            basis = _latent_basis(items, known, weights, min(len(chosen), len(known)))
            vectors = _item_vectors(part, known, weights)
            telling = [np.array(sorted(set(w.tolist()), key=lambda x: -weights[_find(known, np.array([x], np.uint64))[0]])[:TELLING_WORDS], np.uint64) for w in own]
            most_shared = np.append(vectors.max(0), 0) * weights
            ids = [table["item_id"][int(i)].as_py() for i in chosen]
            blocks.append(ItemBlock(ids, own, telling, int(half), known, weights, basis, vectors @ basis, most_shared))
    return blocks


def find_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain benchmark items: ``doc_id``, ``item_id`` and ``share`` of the item found, once per pair.

    Whole texts are searched. Null and empty texts hold nothing; without items the result is empty.
    """
    blocks = documents.sparkSession.sparkContext.broadcast(prepare_items(documents, benchmark))

    def run(batches):
        for batch in slices_by_bytes(batches):
            hits = [(row, block.ids[item], share) for block in blocks.value for row, item, share in block.find(batch["text"])]
            rows, items, shares = zip(*hits) if hits else ((), (), ())
            found = {"item_id": pa.array(items, pa.int64()), "share": pa.array(shares, pa.float64())}
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].take(pa.array(rows, pa.int64())), **found})

    kind = documents.schema["doc_id"].dataType.simpleString()
    hits = documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, item_id long, share double")
    return hits.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the rows that contain a benchmark item (see ``find_items``); all columns kept."""
    blocks = documents.sparkSession.sparkContext.broadcast(prepare_items(documents, benchmark))

    def run(batches):
        for batch in slices_by_bytes(batches):
            clean = np.ones(len(batch), bool)
            for block in blocks.value:
                clean[[row for row, _, _ in block.find(batch["text"])]] = False
            yield batch.filter(pa.array(clean))

    return documents.mapInArrow(run, documents.schema)
