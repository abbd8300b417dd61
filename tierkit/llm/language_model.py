"""A bigram language model with interpolated modified Kneser-Ney smoothing, counted in Spark.

Tokens are a text's words and one end; the end also stands before the first word. Counts are
stored as sorted arrays in a shared folder: the hashes of all words, by which a word gets its
number, and the number pairs of all bigrams. Workers map these files into memory to score texts.

Both arrays are cut into segments by hash, as many as the corpus needs for segments of bounded size.
A very frequent word stands before much of the vocabulary, so its bigrams are spread over all segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierkit.llm.array_files import map_array, save_array
from tierkit.llm.words import mix, slices_by_bytes, word_hashes
from tierkit.session import materialize

END = np.uint64(0x5BD1E9955BD1E995)
SEGMENT_BYTES = 1 << 24  # of text, for each segment
MOST_SEGMENTS = 1 << 14
FLUSH_TOKENS = 3_000_000
MANY = 255  # a bigram count of this or more is stored apart

_PACKED = pa.schema([("segment", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
_PACKED_SQL = "segment int, keys binary, counts binary"


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text closed by an end, and the texts' bounds."""
    words, bounds = word_hashes(texts)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def _count(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with their summed counts."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[firsts], np.add.reduceat(counts, firsts) if len(firsts) else counts


def _pack(segments: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row per segment with its keys and counts; the keys' order is kept within each."""
    order = np.argsort(segments, kind="stable")
    found, firsts = np.unique(segments[order], return_index=True)
    cuts = [*firsts, len(order)]
    part = lambda values, kind: [values[order[a:b]].astype(kind).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
    return pa.RecordBatch.from_arrays(
        [pa.array(found, pa.int32()), pa.array(part(keys, np.uint64), pa.binary()), pa.array(part(counts, np.int64), pa.binary())],
        schema=_PACKED,
    )


def _merge(groups: Iterator[pa.RecordBatch]) -> tuple[int, np.ndarray, np.ndarray]:
    """All packed rows of one segment as one sorted array, merged whenever the parts have doubled it."""
    keys, counts, waiting, held, segment = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0, 0
    for batch in groups:
        segment = batch["segment"][0].as_py()
        for packed, numbers in zip(batch["keys"], batch["counts"]):
            waiting.append((np.frombuffer(packed.as_buffer(), np.uint64), np.frombuffer(numbers.as_buffer(), np.int64)))
            held += len(waiting[-1][0])
        if held > len(keys):
            keys, counts = _count(*(np.concatenate(parts) for parts in zip((keys, counts), *waiting)))
            waiting, held = [], 0
    if waiting:
        keys, counts = _count(*(np.concatenate(parts) for parts in zip((keys, counts), *waiting)))
    return segment, keys, counts


@dataclass
class Vocabulary:
    """Word numbers and counts, mapped from the sorted hash arrays of all segments."""

    folder: str
    segments: int
    sizes: np.ndarray
    _open: dict = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return {"folder": self.folder, "segments": self.segments, "sizes": self.sizes, "_open": {}}

    def array(self, kind: str, segment: int) -> np.ndarray:
        name = f"{kind}-{segment}"
        if name not in self._open:
            self._open[name] = map_array(self.folder, name)
        return self._open[name]

    def segment_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)) * np.uint64(self.segments) >> np.uint64(32)

    def look_up(self, hashes: np.ndarray, kinds: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Numbers of sorted word hashes (-1 if unknown) and their values in the arrays named by ``kinds``."""
        numbers = np.full(len(hashes), -1, np.int64)
        found = [np.zeros(len(hashes), np.float64) for _ in kinds]
        starts = np.concatenate([[0], np.cumsum(self.sizes)])
        cuts = np.searchsorted(self.segment_of(hashes), np.arange(self.segments + 1))
        for segment in np.flatnonzero((np.diff(cuts) > 0) & (self.sizes > 0)):
            asked = slice(cuts[segment], cuts[segment + 1])
            stored = self.array("words", segment)
            at = np.minimum(np.searchsorted(stored, hashes[asked]), len(stored) - 1)
            known = stored[at] == hashes[asked]
            numbers[asked] = np.where(known, at + starts[segment], -1)
            for values, kind in zip(found, kinds):
                values[asked] = np.where(known, self.array(kind, segment)[at], 0)
        return numbers, found


def _count_words(texts: DataFrame, folder: str, segments: int) -> tuple[Vocabulary, int]:
    """Counts all tokens, stores them by segment and returns the vocabulary with the number of tokens."""
    shell = Vocabulary(folder, segments, np.zeros(segments, np.int64))

    def count(batches):
        parts, held = [], 0
        for batch in slices_by_bytes(batches):
            parts.append(_count(_tokens(batch["text"])[0]))
            held += len(parts[-1][0])
            if held >= FLUSH_TOKENS:
                keys, counts = _count(*(np.concatenate(p) for p in zip(*parts)))
                yield _pack(shell.segment_of(keys), keys, counts)
                parts, held = [], 0
        if parts:
            keys, counts = _count(*(np.concatenate(p) for p in zip(*parts)))
            yield _pack(shell.segment_of(keys), keys, counts)

    def store(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, keys, counts = _merge(groups)
        save_array(folder, f"words-{segment}", keys)
        save_array(folder, f"counts-{segment}", counts)
        stored = {"segment": pa.array([segment], pa.int32()), "n": [len(keys)], "total": [int(counts.sum())]}
        yield pa.RecordBatch.from_pydict(stored)

    packed = texts.mapInArrow(count, _PACKED_SQL)
    stored = packed.groupBy("segment").applyInArrow(store, "segment int, n long, total long").collect()
    for row in stored:
        shell.sizes[row.segment] = row.n
    return shell, sum(row.total for row in stored)


def _number_pairs(vocabulary: Vocabulary, texts: pa.Array, kinds: list[str]):
    """Distinct words of the texts, each token's place among them, text bounds, and the words' numbers and values."""
    tokens, bounds = _tokens(texts)
    words, places = np.unique(tokens, return_inverse=True)
    return places, bounds, *vocabulary.look_up(words, kinds)


def _previous(places: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each token the place of the one before it; the first has the text's own end."""
    before = np.roll(places, 1)
    before[bounds[:-1]] = places[bounds[1:] - 1]
    return before


def _pair_segment(first: np.ndarray, second: np.ndarray, frequent: np.ndarray, segments: int) -> np.ndarray:
    """A bigram's segment: by its first word, or by both words after a frequent one."""
    spread = np.where(frequent, second + np.uint64(1), np.uint64(0))
    return (mix(first + (spread << np.uint64(32))) >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)


def _count_bigrams(texts: DataFrame, vocabulary: Vocabulary, frequent_from: float) -> DataFrame:
    """Stores all bigram counts by segment; returns what each segment adds to the statistics of single words.

    Rows hold packed word numbers and counts: ``kind`` 1, 2 and 3 count the words seen once, twice
    and more often after a word, and kind 0 the different words seen before it. Kind -1 has
    the number of bigrams seen once, twice, three and four times.
    """
    folder, segments = vocabulary.folder, vocabulary.segments
    starts = np.concatenate([[0], np.cumsum(vocabulary.sizes)])

    def count(batches):
        parts, held = [], 0

        def flush():
            keys, counts = _count(*(np.concatenate(p) for p in zip(*[(k, c) for k, c, _ in parts])))
            loud = np.unique(np.concatenate([f for _, _, f in parts]))
            first, second = keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF)
            return _pack(_pair_segment(first, second, np.isin(first, loud), segments), keys, counts)

        for batch in slices_by_bytes(batches):
            places, bounds, numbers, (counts,) = _number_pairs(vocabulary, batch["text"], ["counts"])
            numbers = numbers.astype(np.uint64)
            keys = (numbers[_previous(places, bounds)] << np.uint64(32)) | numbers[places]
            parts.append((*_count(keys), numbers[counts >= frequent_from]))
            held += len(parts[-1][0])
            if held >= FLUSH_TOKENS:
                yield flush()
                parts, held = [], 0
        if parts:
            yield flush()

    def store(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, keys, counts = _merge(groups)
        save_array(folder, f"pairs-{segment}", keys)
        save_array(folder, f"pair_counts-{segment}", np.minimum(counts, MANY).astype(np.uint8))
        save_array(folder, f"many_pairs-{segment}", keys[counts >= MANY])
        save_array(folder, f"many_counts-{segment}", counts[counts >= MANY])
        levels = np.array([(counts == n).sum() for n in (1, 2, 3, 4)])
        yield _kind(-1, pa.RecordBatch.from_pydict({"segment": [-1], "keys": [b""], "counts": [levels.tobytes()]}, _PACKED))
        first, second = keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF)
        chosen = [(0, second), (1, first[counts == 1]), (2, first[counts == 2]), (3, first[counts > 2])]
        for kind, numbers in chosen:
            numbers, seen = np.unique(numbers, return_counts=True)
            of = np.searchsorted(starts, numbers.astype(np.int64), "right") - 1
            yield _kind(kind, _pack(of, numbers, seen))

    packed = texts.mapInArrow(count, _PACKED_SQL)
    return materialize(packed.groupBy("segment").applyInArrow(store, f"kind int, {_PACKED_SQL}"), "bigram-statistics")


def _kind(kind: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([kind] * len(batch), pa.int32()), *batch.columns], names=["kind", *batch.schema.names]
    )


def _store_word_statistics(statistics: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Adds up the statistics of each word and stores them by segment; returns counts of the counts of kind 0."""
    starts = np.concatenate([[0], np.cumsum(vocabulary.sizes)])

    def store(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, segment = None, 0
        for batch in groups:
            segment = batch["segment"][0].as_py()
            if totals is None:
                totals = np.zeros((4, vocabulary.sizes[segment]), np.int64)
            for kind, keys, counts in zip(batch["kind"].to_pylist(), batch["keys"], batch["counts"]):
                at = np.frombuffer(keys.as_buffer(), np.uint64).astype(np.int64) - starts[segment]
                totals[kind, at] += np.frombuffer(counts.as_buffer(), np.int64)
        for kind, name in enumerate(("before", "once", "twice", "often")):
            save_array(vocabulary.folder, f"{name}-{segment}", totals[kind])
        levels = [int((totals[0] == n).sum()) for n in (1, 2, 3, 4)]
        more = [int((totals[0] >= 3).sum()), int(totals[0].sum())]
        yield pa.RecordBatch.from_pydict({"levels": pa.array([levels + more], pa.list_(pa.int64()))})

    words = statistics.filter("kind >= 0").groupBy("segment").applyInArrow(store, "levels array<long>")
    return np.array([row.levels for row in words.collect()] or [[0] * 6]).sum(0)


def discounts(levels: np.ndarray) -> np.ndarray:
    """What to take off counts of 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4.

    Where a level is empty, as in very small corpora, the discount is half of the count.
    """
    n1, n2, n3, n4 = (float(n) for n in levels[:4])
    if min(n1, n2) == 0:
        return np.array([0.5, 1.0, 1.5])
    y = n1 / (n1 + 2 * n2)
    taken = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 1.5]
    return np.array([t if 0 < t < n else n / 2 for n, t in enumerate(taken, 1)])


@dataclass
class LanguageModel:
    """Everything a worker needs to score texts: small numbers here, the arrays in the shared folder."""

    vocabulary: Vocabulary
    tokens: int
    bigrams: int
    frequent_from: float
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    spare: float

    def _pair_counts(self, first: np.ndarray, second: np.ndarray, frequent: np.ndarray) -> np.ndarray:
        """Counts of bigrams given by word numbers."""
        keys = (first << np.uint64(32)) | second
        segments = _pair_segment(first, second, frequent, self.vocabulary.segments)
        order = np.lexsort((keys, segments))
        cuts = np.searchsorted(segments[order], np.arange(self.vocabulary.segments + 1))
        counts = np.zeros(len(keys), np.int64)
        for segment in np.flatnonzero(np.diff(cuts)):
            at = order[cuts[segment] : cuts[segment + 1]]
            try:
                stored = self.vocabulary.array("pairs", segment)
            except FileNotFoundError:  # no bigram of the corpus fell in this segment
                continue
            place = np.minimum(np.searchsorted(stored, keys[at]), len(stored) - 1)
            found = np.where(stored[place] == keys[at], self.vocabulary.array("pair_counts", segment)[place], 0)
            counts[at] = found
            many = at[found == MANY]
            if len(many):
                place = np.searchsorted(self.vocabulary.array("many_pairs", segment), keys[many])
                counts[many] = self.vocabulary.array("many_counts", segment)[place]
        return counts

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Per text: tokens, known tokens, and log10 probability by smoothed single words and by the model."""
        kinds = ["counts", "before", "once", "twice", "often"]
        places, bounds, numbers, (counts, before, *after) = _number_pairs(self.vocabulary, texts, kinds)
        different = int(self.vocabulary.sizes.sum())
        single = np.log10((counts + 1) / (self.tokens + different + 1))
        level = np.clip(before, 1, 3).astype(int) - 1
        lower = np.where(before > 0, before - self.word_discounts[level], 0) / max(1, self.bigrams)
        lower += self.spare / (different + 1)
        back_off = np.divide(self.pair_discounts @ np.array(after), counts, out=np.ones(len(counts)), where=counts > 0)

        previous = _previous(places, bounds)
        known = (numbers[places] >= 0) & (numbers[previous] >= 0)
        pairs, which = np.unique(previous[known] * len(numbers) + places[known], return_inverse=True)
        first, second = np.divmod(pairs, max(1, len(numbers)))
        seen = self._pair_counts(
            numbers[first].astype(np.uint64), numbers[second].astype(np.uint64), counts[first] >= self.frequent_from
        )
        level = np.clip(seen, 1, 3) - 1
        direct = np.where(seen > 0, seen - self.pair_discounts[level], 0) / counts[first]
        chance = back_off[previous] * lower[places]
        chance[known] += direct[which]
        add = lambda values: np.add.reduceat(values, bounds[:-1]) if len(values) else np.zeros(0)
        return {
            "n_tokens": np.diff(bounds),
            "n_known": add((counts[places] > 0).astype(np.int64)),
            "base_score": add(single[places]),
            "score": add(np.log10(chance)),
        }


def train_language_model(documents: DataFrame, folder: str) -> LanguageModel:
    """Counts all texts of ``documents`` and stores the model's arrays in ``folder``, which all executors share."""
    texts = documents.select("text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segments = int(np.clip(size // SEGMENT_BYTES, 4, MOST_SEGMENTS))
    vocabulary, tokens = _count_words(texts, folder, segments)
    frequent_from = max(2.0, tokens / segments / 8)
    statistics = _count_bigrams(texts, vocabulary, frequent_from)
    rows = statistics.filter("kind = -1").select("counts").collect()
    pair_levels = sum((np.frombuffer(row.counts, np.int64) for row in rows), np.zeros(4, np.int64))
    levels = _store_word_statistics(statistics, vocabulary)
    word_discounts = discounts(levels)
    bigrams = int(levels[5])
    spare = float(word_discounts @ levels[[0, 1, 4]]) / bigrams if bigrams else 1.0
    return LanguageModel(
        vocabulary, tokens, bigrams, frequent_from, discounts(pair_levels), word_discounts, spare
    )


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Scores every whole text: ``doc_id, n_tokens, n_known, base_score, score``.

    ``score`` is the log10 probability of the text with its end, ``base_score`` the same by add-one
    smoothed single words. A null text counts as empty and has only its end.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in slices_by_bytes(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], **shared.value.score(batch["text"])})

    kind = documents.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double"
    return documents.select("doc_id", "text").mapInArrow(run, columns)
