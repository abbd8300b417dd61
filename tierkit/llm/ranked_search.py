"""The best documents for each of many queries, scored by the words they share.

A document's impacts (what each of its terms adds to a score) are folded into a short sketch: every term has
a cell, and a cell keeps the greatest impact of its terms. The sum of a query's cells can only be too high, so
it bounds the query's score, and one matrix product bounds all queries over a batch of documents. Documents
are then scored exactly in the order of their bounds, until no bound reaches the worst score worth keeping.

Texts are read twice: once to count the documents that hold each term, once to search. Terms that no query
holds count towards a text's length and are otherwise left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierkit.llm.words import LETTERS, hash_spans, mix, slices_by_bytes, text_bytes, word_bounds
from tierkit.session import materialize

BEST = 10
SKETCH_CELLS = 1024
BLOCK_BYTES = 16 << 20  # of query texts searched in one pass over the documents
QUERIES_AT_ONCE = 512
SCORED_AT_ONCE = 32
TEXTS_AT_ONCE = 2048
MERGE_PARTS = 256


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a column's texts, with each text's first index and the end last."""
    data, starts = text_bytes(column)
    begins, ends = word_bounds(data, starts, LETTERS)
    return hash_spans(data, begins, ends), np.searchsorted(begins, starts)


class Queries:
    """Distinct terms of a block of queries: ``terms`` sorted, ``held`` a row of term numbers for each query, -1 behind."""

    def __init__(self, texts: list[list[str]]) -> None:
        sets = []
        for parts in texts:
            hashes, _ = _terms(pa.array([*parts, ""]))
            sets.append(np.unique(hashes))
        self.terms = np.unique(np.concatenate(sets)) if sets else np.zeros(0, np.uint64)
        self.held = np.full((len(sets), max(map(len, sets), default=0)), -1, np.int64)
        for row, terms in zip(self.held, sets):
            row[: len(terms)] = np.searchsorted(self.terms, terms)

    def frequencies(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of a column's texts: all terms of each; and which query terms each holds (text x terms + term), how often."""
        hashes, firsts = _terms(column)
        lengths = np.diff(firsts)
        if not len(self.terms):
            return lengths, np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[at] == hashes
        texts = np.repeat(np.arange(len(lengths)), lengths)[known]
        held, often = np.unique(texts * len(self.terms) + at[known], return_counts=True)
        return lengths, held, often


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """The weight of terms that so many of all documents hold: rare terms weigh more."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding], np.int64)


def impacts(weights: np.ndarray, often: np.ndarray, lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What terms add to the score of texts of these lengths; long texts must hold a term more often."""
    # Python's integers, since the product outgrows 64 bits for long texts of large collections.
    distinct, back = np.unique(lengths, return_inverse=True)
    size = np.array([10 + (90 * int(n) * documents) // terms for n in distinct], np.int64)[back]
    return weights * ((1_000_000_000 * often) // (1000 * often + 8 * size))


class Search:
    """The best documents seen so far for each query."""

    def __init__(self, queries: Queries, weights: np.ndarray, documents: int, terms: int, best: int) -> None:
        self.queries, self.weights, self.documents, self.all_terms, self.best = queries, weights, documents, terms, best
        self.cells = (mix(queries.terms) % np.uint64(SKETCH_CELLS)).astype(np.int64)
        self.rows = [(np.zeros(0, np.int64), pa.array([], pa.int64())) for _ in queries.held]
        self.threshold = np.ones(len(queries.held), np.int64)
        self.scored = 0

    def _sketches(self, held: np.ndarray, impact: np.ndarray, size: int) -> np.ndarray:
        """A row for each text with the greatest impact in each cell."""
        texts, terms = np.divmod(held, len(self.cells))
        sketches = np.zeros(size * SKETCH_CELLS)
        np.maximum.at(sketches, texts * SKETCH_CELLS + self.cells[terms], impact.astype(np.float64))
        return sketches.reshape(size, SKETCH_CELLS)

    def add(self, doc_ids: pa.Array, column: pa.Array) -> None:
        lengths, held, often = self.queries.frequencies(column)
        if not len(held):
            return
        texts, terms = np.divmod(held, len(self.cells))
        impact = impacts(self.weights[terms], often, lengths[texts], self.documents, self.all_terms)
        sketches = self._sketches(held, impact, len(lengths))
        for low in range(0, len(self.queries.held), QUERIES_AT_ONCE):
            wanted = self.queries.held[low : low + QUERIES_AT_ONCE]
            asked = np.zeros((SKETCH_CELLS, len(wanted)))
            row, place = np.nonzero(wanted >= 0)
            np.add.at(asked, (self.cells[wanted[row, place]], row), 1)
            # Sums of whole numbers below 2**53 are exact.
            bounds = (sketches @ asked).T.astype(np.int64)
            for query, bound in enumerate(bounds, low):
                self._rescore(query, bound, held, impact, doc_ids)

    def _rescore(self, query: int, bound: np.ndarray, held: np.ndarray, impact: np.ndarray, doc_ids: pa.Array) -> None:
        """Scores texts exactly from the highest bound down, until no bound reaches the worst of the best."""
        hopeful = np.flatnonzero(bound >= self.threshold[query])
        hopeful = hopeful[np.argsort(-bound[hopeful], kind="stable")]
        terms = self.queries.held[query]
        terms = terms[terms >= 0]
        for low in range(0, len(hopeful), SCORED_AT_ONCE):
            texts = hopeful[low : low + SCORED_AT_ONCE]
            if bound[texts[0]] < self.threshold[query]:
                break
            keys = texts[:, None] * len(self.cells) + terms
            at = np.minimum(np.searchsorted(held, keys), len(held) - 1)
            scores = np.where(held[at] == keys, impact[at], 0).sum(axis=1)
            self.scored += len(texts)
            good = np.flatnonzero(scores >= self.threshold[query])
            if len(good):
                self._keep(query, scores[good], doc_ids.take(pa.array(texts[good])))

    def _keep(self, query: int, scores: np.ndarray, doc_ids: pa.Array) -> None:
        old_scores, old_ids = self.rows[query]
        scores, doc_ids = np.concatenate([old_scores, scores]), pa.concat_arrays([old_ids.cast(doc_ids.type), doc_ids])
        order = pc.sort_indices(
            pa.table({"score": scores, "doc_id": doc_ids}), [("score", "descending"), ("doc_id", "ascending")]
        ).to_numpy()[: self.best]
        self.rows[query] = scores[order], doc_ids.take(pa.array(order))
        if len(order) == self.best:
            self.threshold[query] = scores[order[-1]]


def _count(texts: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and how many documents hold each query term."""
    shared = texts.sparkSession.sparkContext.broadcast(queries)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(shared.value.terms) + 2, np.int64)
        for batch in slices_by_bytes(batches):
            lengths, held, _ = shared.value.frequencies(batch["text"])
            totals[:2] += np.count_nonzero(lengths), lengths.sum()
            if len(held):
                totals[2:] += np.bincount(held % len(shared.value.terms), minlength=len(totals) - 2)
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"place": pa.array(some, pa.int64()), "amount": totals[some]})

    # One row for each term of the block of queries, whose size is bounded.
    counted = texts.select("text").mapInArrow(count, "place long, amount long").groupBy("place").agg(F.sum("amount")).collect()
    totals = np.zeros(len(queries.terms) + 2, np.int64)
    for place, amount in counted:
        totals[place] = amount
    shared.destroy()
    return int(totals[0]), int(totals[1]), totals[2:]


def _search_block(texts: DataFrame, block: list, best: int) -> DataFrame:
    """The best documents of every part of the collection for the queries of one block (rows of place and texts)."""
    queries = Queries([row.texts for row in block])
    documents, terms, holding = _count(texts, queries)
    shared = texts.sparkSession.sparkContext.broadcast(
        (queries, term_weights(documents, holding), np.array([row.place for row in block], np.int64))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, places = shared.value
        found = Search(queries, weights, documents, max(terms, 1), best)
        for batch in slices_by_bytes(batches):
            for low in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(low, TEXTS_AT_ONCE)
                found.add(part["doc_id"], part["text"])
        for place, (scores, doc_ids) in zip(places, found.rows):
            if len(scores):
                yield pa.RecordBatch.from_pydict(
                    {"place": np.full(len(scores), place), "doc_id": doc_ids, "score": pa.array(scores, pa.int64())}
                )

    doc_id = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(search, f"place long, doc_id {doc_id}, score long")


def _first(rows: DataFrame, best: int, *groups: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)


def search_documents(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents (columns doc_id, text) for each item (item_id, text), as item_id, rank, doc_id and score.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z in lower case. An
    item's distinct terms add up; only scores above 0 count, and equal scores go by ascending doc_id, null last.

    An item_id in several rows is one item with the terms of all of them; null is an id like others. Rows of
    documents are searched each on its own, repeated ones too. Items or documents without terms find nothing.
    Items are searched in blocks of about ``BLOCK_BYTES`` of text, each with two passes over the documents.
    """
    texts = documents.select("doc_id", "text")
    grouped = materialize(
        items.groupBy("item_id").agg(F.collect_set("text").alias("texts")).withColumn("place", F.monotonically_increasing_id()),
        "items",
    )
    size = F.aggregate("texts", F.lit(0).cast("long"), lambda total, text: total + F.octet_length(text))
    blocks = 1 + (grouped.agg(F.sum(size)).first()[0] or 0) // BLOCK_BYTES
    found = None
    for number in range(blocks):
        block = grouped.filter(F.pmod(F.xxhash64("place"), F.lit(blocks)) == number).select("place", "texts").collect()
        rows = _search_block(texts, block, best)
        found = rows if found is None else found.union(rows)
    # Every task brings its best; they are merged in parts first, so that no task gets the rows of all others.
    merged = _first(found.withColumn("part", F.spark_partition_id() % MERGE_PARTS), best, "place", "part")
    merged = _first(merged.drop("rank"), best, "place")
    return merged.join(grouped.select("place", "item_id"), "place").select("item_id", "rank", "doc_id", "score")
