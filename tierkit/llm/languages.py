"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed character 3-grams, weighted by term frequency and inverse document
frequency and scaled to length one. Each language has a few centroids from spherical k-means, so that
short texts, lists and prose need not share one. The centroid with the highest cosine names the
language; a text that is far from all of them can be rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierkit.llm.words import LETTERS, slices_by_bytes, text_bytes

UNKNOWN = "und"
# Centroids are fitted on at most this many documents of each language, picked by a hash of their content.
SAMPLE_PER_LANGUAGE = 3000
CELLS = 1 << 12
CENTROIDS = 4
ROUNDS = 10
ROWS_AT_ONCE = 512

_LETTER = np.where(LETTERS & ~np.isin(np.arange(256), list(b"0123456789")), np.arange(256), 0x20).astype(np.uint32)


def gram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of each text's hashed 3-grams of lower-case letters and the gaps between words, one row per text."""
    data, starts = text_bytes(pc.utf8_lower(texts))
    letters = np.concatenate([[0x20, 0x20], _LETTER[data], [0x20, 0x20]]).astype(np.uint32)
    grams = (letters[:-2] << np.uint32(16)) | (letters[1:-1] << np.uint32(8)) | letters[2:]
    cells = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - CELLS.bit_length() + 1)
    # Grams of gaps alone say nothing; each text begins and ends with the byte next to it left out.
    useful = (grams != 0x202020)[2:][: len(data)]
    cells = cells[2:][: len(data)]
    counts = np.zeros((len(starts) - 1, CELLS), np.float32)
    for row, (low, high) in enumerate(zip(starts[:-1], np.maximum(starts[:-1], starts[1:] - 2))):
        counts[row] = np.bincount(cells[low:high][useful[low:high]], minlength=CELLS)
    return counts


def _weigh(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Turns counts into unit TF-IDF vectors, in place."""
    np.log1p(counts, out=counts)
    counts *= rarity
    counts /= np.maximum(np.sqrt(np.einsum("ij,ij->i", counts, counts)), 1e-12)[:, None]
    return counts


def _cluster(vectors: np.ndarray, count: int) -> np.ndarray:
    """Spherical k-means from evenly spaced starting rows; empty clusters go."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(count, len(vectors))).astype(int)]
    for _ in range(ROUNDS):
        nearest = (vectors @ centres.T).argmax(1)
        centres = np.array([vectors[nearest == c].mean(0) for c in np.unique(nearest)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


@dataclass
class LanguageCentroids:
    """Inverse document frequencies, centroids and the language of each; languages by how common they are."""

    rarity: np.ndarray
    centres: np.ndarray
    languages: list[str]

    def nearest(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each whole text and its cosine with the nearest centroid."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        cosines = np.zeros((len(texts), len(self.centres)), np.float32)
        for row in range(0, len(texts), ROWS_AT_ONCE):
            vectors = _weigh(gram_counts(texts.slice(row, ROWS_AT_ONCE)), self.rarity)
            cosines[row : row + ROWS_AT_ONCE] = vectors @ self.centres.T
        best = cosines.argmax(1)
        return [self.languages[b] for b in best], np.clip(cosines[np.arange(len(best)), best], 0, 1)


def train_centroids(texts: pa.Array, languages: list[str]) -> LanguageCentroids:
    """Fits centroids on labelled texts."""
    if not len(texts):
        return LanguageCentroids(np.ones(CELLS, np.float32), np.zeros((0, CELLS), np.float32), [])
    counts = np.empty((len(texts), CELLS), np.float32)
    for row in range(0, len(texts), ROWS_AT_ONCE):
        counts[row : row + ROWS_AT_ONCE] = gram_counts(texts.slice(row, ROWS_AT_ONCE))
    rarity = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))).astype(np.float32) + np.float32(0.1)
    vectors, named = _weigh(counts, rarity), np.array(languages)
    ordered = sorted(set(languages), key=lambda name: (-(named == name).sum(), name))
    centres = [_cluster(vectors[named == name], CENTROIDS) for name in ordered]
    of = [name for name, found in zip(ordered, centres) for _ in found]
    return LanguageCentroids(rarity, np.concatenate(centres).astype(np.float32), of)


def train_on(documents: DataFrame, most: int = SAMPLE_PER_LANGUAGE) -> LanguageCentroids:
    """Fits centroids on a bounded sample of the rows with a language: at most ``most`` of each.

    The rows with the smallest content hashes are taken, found by partial aggregation, so a language
    with most of the rows is never gathered; equal texts count once.
    """
    known = documents.filter("text is not null and lang is not null").select("text", "lang")
    hashed = known.select("lang", F.xxhash64("text", "lang").alias("key"))
    sizes = {row.lang: row.n for row in hashed.groupBy("lang").agg(F.approx_count_distinct("key").alias("n")).collect()}
    # Hashes are uniform, so a bound on them takes the wanted share of each language.
    bound = F.lit(None).cast("double")
    for name, size in sizes.items():
        share = min(1.0, 0.9 * most / size)
        bound = F.when(F.col("lang") == name, F.lit((2 * share - 1) * 2.0**63)).otherwise(bound)
    chosen = known.filter(F.xxhash64("text", "lang") <= bound).dropDuplicates(["text", "lang"])
    sample = chosen.orderBy(F.xxhash64("text", "lang")).limit(most * max(1, len(sizes))).toArrow()
    return train_centroids(sample["text"].combine_chunks(), sample["lang"].to_pylist())


def identify_languages(documents: DataFrame, model: LanguageCentroids, least: float = 0.0) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (cosine with the nearest centroid) of every row, from its whole text.

    A text that is null, has no letter, or has a cosine under ``least`` is ``und``, with score 0 in the first two cases.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in slices_by_bytes(batches):
            names, scores = shared.value.nearest(batch["text"])
            lettered = pc.fill_null(pc.match_substring_regex(batch["text"], r"\p{L}"), False).to_numpy(zero_copy_only=False)
            scores = np.where(lettered, scores, 0).astype(np.float64)
            accepted = pa.array(lettered & (scores >= least))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pc.if_else(accepted, pa.array(names, pa.string()), UNKNOWN),
                    "score": scores,
                }
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
