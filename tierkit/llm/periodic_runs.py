"""Stretches of a text in which a sequence of words is repeated again and again.

Where two neighbouring copies of a sequence of words end differently, they show up in the sorted suffixes of
the text: both copies begin with the same words, as many as the sequence has, and then differ. So in each
range of suffixes with a common prefix, every suffix of the smaller part asks whether the suffix that lies
one prefix length further on, or back, is in the other part. No suffix tree is built: ranges follow from
the lengths of common prefixes, membership from a suffix's place in the order. A pair of copies found this
way is then moved to the left as long as words agree, which gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierkit.llm.suffixes import SortedSuffixes, next_lower
from tierkit.llm.words import WORD_BYTES, mix, slices_by_bytes, text_bytes, word_bounds

LEAST_WORDS = 24
LEAST_REPEATS = 3
PAIRS_AT_ONCE = 1 << 22
RUN = "struct<start: bigint, length: bigint, period: bigint>"


def _neighbouring_copies(suffixes: SortedSuffixes, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a sequence of up to ``most`` words stands twice in a row, the next word breaking the rhythm: starts, lengths."""
    order, place, size = suffixes.order, suffixes.place, len(suffixes.order)
    shared = np.full(size + 1, -1, np.int64)
    shared[1:-1] = suffixes.common_prefix(order[:-1], order[1:])
    cuts = np.flatnonzero((shared > 0) & (shared <= most))
    if not len(cuts):
        return cuts, cuts
    depth = shared[cuts]
    high = next_lower(shared, cuts)
    low = size - next_lower(shared[::-1].copy(), size - cuts, or_equal=True)
    left_smaller = cuts - low <= high - cuts
    first, count = np.where(left_smaller, low, cuts), np.where(left_smaller, cuts - low, high - cuts)
    other_low, other_high = np.where(left_smaller, cuts, low), np.where(left_smaller, high, cuts)
    starts, lengths = [], []
    ends = np.cumsum(count)
    done = 0
    while done < len(cuts):
        taken = ends[done - 1] if done else 0
        until = max(done + 1, int(np.searchsorted(ends, taken + PAIRS_AT_ONCE, "right")))
        part = slice(done, until)
        owner = np.repeat(np.arange(done, until), count[part])
        at = order[first[owner] + np.arange(len(owner)) - np.repeat(ends[part] - count[part] - taken, count[part])]
        for begin, partner in ((at, at + depth[owner]), (at - depth[owner], at - depth[owner])):
            slot = place[np.clip(partner, 0, size)]
            met = (partner >= 0) & (slot >= other_low[owner]) & (slot < other_high[owner])
            starts.append(begin[met])
            lengths.append(depth[owner[met]])
        done = until
    return np.concatenate(starts), np.concatenate(lengths)


def runs_of(sequence: np.ndarray, most: int, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> np.ndarray:
    """All runs of a sequence of numbers with a period of up to ``most``, as rows of start, length and period, in order.

    A run is a stretch in which numbers one period apart are equal, and which no neighbour extends. Its period
    is the smallest it has. Runs shorter than ``least`` or than ``repeats`` periods are left out.
    """
    if len(sequence) < least:
        return np.zeros((0, 3), np.int64)
    suffixes = SortedSuffixes(sequence)
    starts, periods = _neighbouring_copies(suffixes, most)
    back = suffixes.common_suffix(starts, starts + periods)
    runs = np.stack([starts - back, back + 2 * periods, periods], axis=1)
    runs = runs[(runs[:, 1] >= least) & (runs[:, 1] >= repeats * periods)]
    # A run of period 2 is found with periods 4, 6, ... as well, over the same words.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = np.zeros(len(runs), bool)
    again[1:] = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[~again]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _number_words(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each word, equal for equal words."""
    offsets = np.concatenate([[0], np.cumsum(ends - begins)])
    letters = data[WORD_BYTES[data]]
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]
    )
    return words.dictionary_encode().indices.to_numpy().astype(np.int64)


def _stretches(texts: np.ndarray, words: np.ndarray, least: int, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where runs can lie, and the number of the stretch each belongs to.

    Every word of a run occurs in it ``repeats`` times, so a word that its text holds less often parts the
    text. Counts are taken in a table of fixed size: words that share a cell only keep more of the text.
    """
    cells = 1 << max(16, int(2 * len(words)).bit_length())
    cell = (mix((texts * (int(words.max(initial=0)) + 1) + words).astype(np.uint64)) % np.uint64(cells)).astype(np.int64)
    often = np.bincount(cell, minlength=1)[cell] >= repeats
    begins = np.ones(len(words), bool)
    begins[1:] = (texts[1:] != texts[:-1]) | (often[1:] != often[:-1])
    stretch = np.cumsum(begins) - 1
    places = np.flatnonzero(often & (np.bincount(stretch, minlength=1)[stretch] >= least))
    return places, stretch[places]


def _collapse(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, firsts: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of every text, with one space between them."""
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))[kept]
    followed = np.zeros(len(text), np.int64)
    followed[:-1] = text[1:] == text[:-1]
    begins, ends = begins[kept], ends[kept] + followed
    # A word takes the byte behind it along, as the space before the next one.
    change = np.zeros(len(data) + 1, np.int8)
    change[begins] += 1
    np.subtract.at(change, ends, 1)
    letters = data[np.cumsum(change[:-1], dtype=np.int8) > 0]
    letters[~WORD_BYTES[letters]] = ord(" ")
    sizes = np.bincount(text, weights=ends - begins, minlength=len(firsts) - 1).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.LargeStringArray.from_buffers(len(firsts) - 1, pa.py_buffer(offsets), pa.py_buffer(letters))


def _runs_of_texts(column: pa.Array, least: int, repeats: int) -> list[pa.Array]:
    """For each text of a column its number of words, its runs, and what is left without the repeats."""
    data, starts = text_bytes(column)
    begins, ends = word_bounds(data, starts)
    firsts = np.searchsorted(begins, starts)
    counts = np.diff(firsts)
    texts = np.repeat(np.arange(len(counts)), counts)
    words = _number_words(data, begins, ends)
    places, stretch = _stretches(texts, words, least, repeats)
    # Stretches are searched together; different numbers keep them apart.
    _, sequence = np.unique(stretch * (int(words.max(initial=0)) + 1) + words[places], return_inverse=True)
    longest = int(np.bincount(stretch).max(initial=0)) if len(stretch) else 0
    runs = runs_of(sequence, longest // repeats, least, repeats)
    runs[:, 0] = places[runs[:, 0]]

    repeated = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.subtract.at(repeated, runs[:, 0] + runs[:, 1], 1)
    kept = np.flatnonzero(np.cumsum(repeated[:-1]) == 0)
    bounds = np.searchsorted(runs[:, 0], firsts)
    fields = [pa.array(runs[:, 0] - firsts[texts[runs[:, 0]]]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
    listed = pa.ListArray.from_arrays(
        pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    )
    collapsed = _collapse(data, begins, ends, firsts, kept)
    return [pa.array(counts, pa.int64()), listed, collapsed.cast(pa.string())]


def find_runs(documents: DataFrame, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """The periodic runs of every whole text, one row per row of ``documents`` (columns doc_id and text).

    Words are what stands between ASCII white space; they are numbered from 0 and compared exactly. A run is a
    longest stretch of words in which words one period apart are the same, for its smallest period; it has at
    least ``least_words`` words and ``least_repeats`` periods. Output:

    - ``n_words``;
    - ``runs``: start, length and period of each run, by start, then period;
    - ``collapsed``: the text with one period of each run, and one space between words.

    A null text counts as empty: no words, no runs, an empty ``collapsed``. Rows with equal or null ids are
    searched each on its own; other columns are not returned.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_bytes(batches):
            found = _runs_of_texts(batch["text"], least_words, least_repeats)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *found], ["doc_id", "n_words", "runs", "collapsed"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {doc_id}, n_words long, runs array<{RUN}>, collapsed string"
    return documents.select("doc_id", "text").mapInArrow(search, columns)


def summarize_runs(found: DataFrame) -> DataFrame:
    """One line per document of ``find_runs``: how many runs, the one with most repeats, and digests to compare results by.

    The run with the greatest length for its period is given by ``start``, ``length``, ``period`` and
    ``exponent_milli`` (thousandths of a period, rounded down); of equal ones the first, then the shortest.
    All four are null without runs. ``runs_sha256`` is taken of a line ``start,length,period`` per run.
    """
    ranked = F.transform(
        "runs", lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), -r["start"], -r["period"], r.alias("run"))
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    best = found.withColumn("best", F.array_max(ranked)["run"])
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
