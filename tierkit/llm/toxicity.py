"""Toxicity scores from a small recurrent network that reads every window of a text.

Each word enters as evidence from labelled documents: how much more often the word itself, its
beginnings of several lengths, and the runs of characters anywhere in it occur in toxic ones. So an
insult is seen behind a changed beginning, too. A bidirectional gated recurrent network reads
overlapping windows of words, attention pools its states into one logit per window, and a document's
score comes from its most suspicious windows. The network is trained with numpy on the Spark driver
from a bounded sample of labelled rows; scoring runs in the tasks over whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierkit.llm.words import LETTERS, hash_spans, slices_by_bytes, text_bytes, word_bounds

# The network is fitted on at most this many labelled documents, picked by a hash of their ids.
SAMPLE_DOCUMENTS = 8000
# ... with at most so many bytes of text together; the Spark driver holds them.
SAMPLE_BYTES = 8 << 20
PREFIX_BYTES = (3, 5, 7, 9)
RUN_BYTES = 4
PART_BYTES = 1 << 19
EVIDENCE_CELLS = 1 << 21
WINDOW_WORDS, WINDOW_STEP = 32, 16
HIDDEN = 8
STEPS, BATCH, LEARNING_RATE = 450, 256, 0.01
# In this share of the windows it learns from, the network reads characters only, so that it comes to rely on them, too.
HIDDEN_WORDS = 0.3
# After these steps the network picks anew which window of each text it learns from.
PICK_AFTER = (30, 60, 120, 220, 350, STEPS)
WINDOWS_AT_ONCE = 4096
INPUTS = 1 + len(PREFIX_BYTES) + 2


@dataclass
class Units:
    """What the words of some texts are looked up by: evidence cells of words and of the runs of characters in them."""

    words: np.ndarray  # a column for the word and one per beginning, -1 if it is too short
    runs: np.ndarray
    first_run: np.ndarray  # of each word, with the end last
    bounds: np.ndarray  # first word of each text, with the end last

    def of(self, texts: np.ndarray) -> Units:
        """The units of the texts that a mask picks."""
        words = np.repeat(texts, np.diff(self.bounds))
        runs = np.repeat(words, np.diff(self.first_run))
        starts = lambda counts: np.concatenate([[0], np.cumsum(counts)])
        return Units(
            self.words[words], self.runs[runs], starts(np.diff(self.first_run)[words]), starts(np.diff(self.bounds)[texts])
        )


def _units(column: pa.Array) -> Units:
    data, starts = text_bytes(pc.utf8_lower(column))
    if not len(data):
        none = np.zeros(0, np.int32)
        return Units(np.zeros((0, 1 + len(PREFIX_BYTES)), np.int32), none, np.zeros(1, np.int64), np.zeros(len(starts), np.int64))
    begins, ends = word_bounds(data, starts, LETTERS)
    cells = np.full((len(begins), 1 + len(PREFIX_BYTES)), -1, np.int32)
    for kind, size in enumerate((None, *PREFIX_BYTES)):
        long = slice(None) if size is None else np.flatnonzero(ends - begins >= size)
        stop = ends if size is None else begins[long] + size
        hashes = hash_spans(data, begins[long], stop) + np.uint64(kind)
        cells[long, kind] = (hashes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(43)).astype(np.int32)
    counts = np.maximum(ends - begins - RUN_BYTES + 1, 0)
    first_run = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(first_run[-1]) + np.repeat(begins - first_run[:-1], counts)
    spelled = sum(data[at + place].astype(np.uint32) << np.uint32(8 * place) for place in range(RUN_BYTES))
    runs = (spelled * np.uint32(2654435761) >> np.uint32(11)).astype(np.int32)
    return Units(cells, runs, first_run, np.searchsorted(begins, starts))


def _units_in_parts(texts: pa.Array) -> Units:
    """The units of many texts, found a part at a time, which takes a fraction of the memory."""
    batches = slices_by_bytes([pa.RecordBatch.from_arrays([texts], ["text"])], most=PART_BYTES)
    parts = [_units(batch["text"]) for batch in batches] or [_units(texts)]
    joined = lambda counts: np.concatenate([[0], np.cumsum(np.concatenate([np.diff(c) for c in counts]))])
    return Units(
        np.concatenate([part.words for part in parts]),
        np.concatenate([part.runs for part in parts]),
        joined([part.first_run for part in parts]),
        joined([part.bounds for part in parts]),
    )


def _evidence(cells: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Shrunken log odds of each cell: how much likelier a toxic document holds it than another."""
    counts = np.zeros((2, EVIDENCE_CELLS), np.float32)
    for low, high, label in zip(bounds[:-1], bounds[1:], toxic):
        held = np.unique(cells[low:high])
        counts[int(label), held[held >= 0]] += 1
    seen = counts.sum(0)
    documents = np.bincount(toxic.astype(int), minlength=2) + 2
    documents = documents.astype(np.float32)
    odds = np.log((counts[1] + 1) / documents[1]) - np.log((counts[0] + 1) / documents[0])
    return (odds * seen / (seen + 2) / 4).astype(np.float32)


@dataclass
class Evidence:
    """What labelled texts say about words, their beginnings, and runs of characters."""

    words: np.ndarray
    runs: np.ndarray

    @staticmethod
    def learn(units: Units, toxic: np.ndarray) -> Evidence:
        return Evidence(
            _evidence(units.words, units.bounds, toxic), _evidence(units.runs, units.first_run[units.bounds], toxic)
        )

    def inputs(self, units: Units) -> np.ndarray:
        """What the network reads of each word: evidence of word and beginnings, then highest and mean of its runs."""
        read = np.zeros((len(units.words), INPUTS), np.float32)
        read[:, :-2] = np.where(units.words >= 0, self.words[units.words], np.float32(0))
        counts = np.diff(units.first_run)
        some = np.flatnonzero(counts)
        if len(some):
            found, firsts = self.runs[units.runs], units.first_run[some]
            read[some, -2] = np.maximum.reduceat(found, firsts)
            read[some, -1] = np.add.reduceat(found, firsts) / counts[some]
        return read


def _windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and text of all overlapping windows; a text without words has one empty window."""
    counts = np.diff(bounds)
    made = 1 + np.maximum(0, -(-(counts - WINDOW_WORDS) // WINDOW_STEP))
    owner = np.repeat(np.arange(len(counts)), made)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(made) - made, made)
    last = np.maximum(0, counts - WINDOW_WORDS)[owner]
    return bounds[:-1][owner] + np.minimum(place * WINDOW_STEP, last), np.minimum(counts, WINDOW_WORDS)[owner], owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _new_weights(inputs: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(7)
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    weights = {"attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
    for way in ("ahead", "back"):
        weights |= {f"{way}_in": draw(inputs, 3 * HIDDEN), f"{way}_state": draw(HIDDEN, 3 * HIDDEN)}
        weights |= {f"{way}_bias": np.zeros(3 * HIDDEN, np.float32)}
    return weights


def _read_one_way(weights: dict, way: str, words: np.ndarray, mask: np.ndarray, trace: list | None) -> np.ndarray:
    """States after each word (time first); ``trace`` takes what the gradient needs."""
    given = words @ weights[f"{way}_in"] + weights[f"{way}_bias"]
    state = np.zeros((words.shape[1], HIDDEN), np.float32)
    states = np.empty((*words.shape[:2], HIDDEN), np.float32)
    for t in range(len(words)):
        carried = state @ weights[f"{way}_state"]
        gates = _sigmoid(given[t, :, : 2 * HIDDEN] + carried[:, : 2 * HIDDEN])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        fresh = np.tanh(given[t, :, 2 * HIDDEN :] + reset * carried[:, 2 * HIDDEN :])
        before = state
        state = before + mask[t][:, None] * (1 - update) * (fresh - before)
        if trace is not None:
            trace.append((before, carried[:, 2 * HIDDEN :], update, reset, fresh))
        states[t] = state
    return states


def _logits(weights: dict, words: np.ndarray, mask: np.ndarray, trace: dict | None = None) -> np.ndarray:
    """One logit per window; ``words`` is (time, window, input) and ``mask`` is 0 past a window's end."""
    traces = {way: None if trace is None else [] for way in ("ahead", "back")}
    ahead = _read_one_way(weights, "ahead", words, mask, traces["ahead"])
    back = _read_one_way(weights, "back", words[::-1], mask[::-1], traces["back"])[::-1]
    states = np.concatenate([ahead, back], axis=2)
    focus = np.where(mask > 0, states @ weights["attend"], np.float32(-1e9))
    focus = np.exp(focus - focus.max(0))
    focus /= focus.sum(0)
    pooled = np.einsum("tb,tbh->bh", focus, states)
    if trace is not None:
        trace.update(traces, states=states, focus=focus, pooled=pooled)
    return pooled @ weights["out"] + weights["bias"]


def _gradients(weights: dict, words: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean logistic loss, by backpropagation through time."""
    trace: dict = {}
    error = (_sigmoid(_logits(weights, words, mask, trace)) - labels) / len(labels)
    states, focus, pooled = trace["states"], trace["focus"], trace["pooled"]
    found = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
    to_pooled = error[:, None] * weights["out"]
    to_focus = focus * (np.einsum("tbh,bh->tb", states, to_pooled) - (pooled * to_pooled).sum(1))
    found["attend"] = np.einsum("tb,tbh->h", to_focus, states)
    to_states = focus[:, :, None] * to_pooled + to_focus[:, :, None] * weights["attend"]
    for way, part in (("ahead", slice(0, HIDDEN)), ("back", slice(HIDDEN, None))):
        turn = slice(None) if way == "ahead" else slice(None, None, -1)
        found |= _gradients_one_way(weights, way, words[turn], mask[turn], to_states[turn][:, :, part], trace[way])
    return found


def _gradients_one_way(weights, way, words, mask, to_states, trace) -> dict[str, np.ndarray]:
    to_given = np.empty((*words.shape[:2], 3 * HIDDEN), np.float32)
    to_recurrent = np.zeros_like(weights[f"{way}_state"])
    later = np.zeros_like(to_states[0])
    for t in range(len(words) - 1, -1, -1):
        before, carried, update, reset, fresh = trace[t]
        total = to_states[t] + later
        moved = mask[t][:, None] * total
        to_fresh = moved * (1 - update) * (1 - fresh**2)
        to_update = moved * (before - fresh) * update * (1 - update)
        to_reset = to_fresh * carried * reset * (1 - reset)
        to_given[t] = np.concatenate([to_update, to_reset, to_fresh], axis=1)
        to_carried = np.concatenate([to_update, to_reset, to_fresh * reset], axis=1)
        to_recurrent += before.T @ to_carried
        later = total - moved * (1 - update) + to_carried @ weights[f"{way}_state"].T
    flat = to_given.reshape(-1, 3 * HIDDEN)
    return {
        f"{way}_in": words.reshape(len(flat), -1).T @ flat,
        f"{way}_bias": flat.sum(0),
        f"{way}_state": to_recurrent,
    }


def _gather(words: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs of the windows, time first, with their mask."""
    steps = np.arange(max(1, int(length.max(initial=0))))[:, None]
    mask = (steps < length).astype(np.float32)
    if not len(words):
        return np.zeros((*mask.shape, words.shape[1]), np.float32), mask
    at = np.minimum(first + steps, len(words) - 1)
    return words[at] * mask[:, :, None], mask


def _score_windows(weights: dict, words: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    parts = range(0, len(first), WINDOWS_AT_ONCE)
    read = lambda i: _gather(words, first[i : i + WINDOWS_AT_ONCE], length[i : i + WINDOWS_AT_ONCE])
    return np.concatenate([_logits(weights, *read(i)) for i in parts]) if len(first) else np.zeros(0, np.float32)


def _summaries(logits: np.ndarray, owner: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text: the highest window logit, the mean of the three highest, the log of the number of windows, and 1."""
    order = np.lexsort((-logits, owner))
    ranked, of = logits[order], owner[order]
    firsts = np.searchsorted(of, np.arange(n_texts))
    counts = np.bincount(of, minlength=n_texts)
    place = np.arange(len(of)) - firsts[of]
    top = place < 3
    highest = np.bincount(of[top], ranked[top], minlength=n_texts) / np.minimum(counts, 3)
    return np.column_stack([ranked[firsts], highest, np.log(counts), np.ones(n_texts)])


def _fit_logistic(features: np.ndarray, labels: np.ndarray, steps: int = 30) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        chance = _sigmoid(features @ weights)
        slope = features.T @ (chance - labels) + 0.1 * weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + 0.1 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


@dataclass
class ToxicityModel:
    """What scoring needs: word evidence, network weights and the final weighting of windows."""

    evidence: Evidence
    weights: dict[str, np.ndarray]
    combine: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Chance that each whole text is toxic. A text without words gets the score of an empty window."""
        units = _units(texts)
        first, length, owner = _windows(units.bounds)
        logits = _score_windows(self.weights, self.evidence.inputs(units), first, length)
        return _sigmoid(_summaries(logits, owner, len(texts)) @ self.combine)


def train_toxicity(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Fits the model on labelled texts.

    Word evidence for training comes from the other half of the texts, so that the network learns
    how far to trust it. It learns from each text's highest window, which is picked anew as it improves.
    """
    toxic = np.asarray(toxic, np.float32)
    units = _units_in_parts(texts)
    words = np.zeros((len(units.words), INPUTS), np.float32)
    half = np.random.default_rng(5).permutation(len(toxic)) % 2 == 0
    in_half = np.repeat(half, np.diff(units.bounds))
    for side in (True, False):
        learned = Evidence.learn(units.of(half == side), toxic[half == side])
        words[in_half != side] = learned.inputs(units.of(half != side))
    first, length, owner = _windows(units.bounds)
    sums = np.concatenate([[0], np.cumsum(np.maximum(words, 0).sum(1))])
    logits = (sums[first + length] - sums[first]).astype(np.float32)
    weights = _new_weights(words.shape[1])
    means = {name: np.zeros_like(w) for name, w in weights.items()}
    squares = {name: np.zeros_like(w) for name, w in weights.items()}
    rng, waiting = np.random.default_rng(11), np.zeros(0, int)
    pick = lambda: np.lexsort((-logits, owner))[np.searchsorted(owner, np.arange(len(toxic)))]
    highest = pick()
    for step in range(1, STEPS + 1 if len(toxic) else 1):
        while len(waiting) < BATCH:
            waiting = np.concatenate([waiting, rng.permutation(len(toxic))])
        chosen, waiting = waiting[:BATCH], waiting[BATCH:]
        at = highest[chosen]
        read, mask = _gather(words, first[at], length[at])
        read[:, rng.random(BATCH) < HIDDEN_WORDS, :-2] = 0
        for name, slope in _gradients(weights, read, mask, toxic[chosen]).items():
            means[name] = 0.9 * means[name] + 0.1 * slope
            squares[name] = 0.99 * squares[name] + 0.01 * slope**2
            size = np.sqrt(squares[name] / (1 - 0.99**step)) + 1e-8
            weights[name] = (weights[name] - LEARNING_RATE * means[name] / (1 - 0.9**step) / size).astype(np.float32)
        if step in PICK_AFTER:
            logits = _score_windows(weights, words, first, length)
            highest = pick()
    combine = _fit_logistic(_summaries(logits, owner, len(toxic)), toxic) if len(toxic) else np.zeros(4)
    return ToxicityModel(Evidence.learn(units, toxic > 0), weights, combine)


def labelled_sample(
    documents: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS, most_bytes: int = SAMPLE_BYTES
) -> DataFrame:
    """Labelled documents (text and toxic) in the order of a hash of their ids, one row per id.

    At most ``most`` documents with ``most_bytes`` of text together; texts are taken whole or not at all.
    """
    known = labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = F.broadcast(known.orderBy(*order).limit(most))  # at most ``most`` ids
    sizes = documents.select("doc_id", F.octet_length("text").alias("bytes")).join(picked, "doc_id").groupBy("doc_id", "toxic")
    total = F.sum("bytes").over(Window.orderBy(*order))
    fitting = sizes.agg(F.max("bytes").alias("bytes")).withColumn("total", total).filter(F.coalesce("total", F.lit(0)) <= most_bytes)
    texts = documents.select("doc_id", "text").join(F.broadcast(fitting.select("doc_id", "toxic")), "doc_id").groupBy("doc_id")
    return texts.agg(F.max("text").alias("text"), F.first("toxic").alias("toxic")).orderBy("doc_id").select("text", "toxic")


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row, from its whole text only; a null text counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in slices_by_bytes(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": shared.value.score(batch["text"])})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def drop_toxic(documents: DataFrame, model: ToxicityModel, most: float = 0.5) -> DataFrame:
    """``documents`` without the rows that score ``most`` or more; all columns kept."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in slices_by_bytes(batches):
            yield batch.filter(pa.array(shared.value.score(batch["text"]) < most))

    return documents.mapInArrow(run, documents.schema)


def train_on(documents: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Trains on a bounded sample of the labelled documents (see ``labelled_sample``)."""
    sample = labelled_sample(documents, labels, most).toArrow()
    return train_toxicity(sample["text"].combine_chunks(), sample["toxic"].to_numpy())
