"""Mixing sources to target weights along a training curriculum.

Each source has a weight that may change over training. Integrating the weight over training time
gives how many words of the source have been asked for by any moment; inverting that integral turns
the words that precede a document in its source into the moment at which the document is due.
Sorting all documents by that moment is the training order, and no source runs ahead of its schedule.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tierkit.llm.frames import free_name
from tierkit.session import materialize

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2
# A source's weight at the start and at the end of training, relative to its mean, in turn by source.
SLOPES = ((1.2, 0.8), (0.8, 1.2), (1.0, 1.0))
# Running sums are taken within this many parts of a source, so a large source is spread over many tasks.
PARTS = 1 << 14

CONTENT = ["doc_id", "source", "size", "text_key"]


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, most: float = MOST_REPEATS
) -> np.ndarray:
    """Shares ``total`` by weight; a source gets at most ``most`` times its size, and the others share the excess."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, unfilled = np.zeros(len(sizes)), sizes > 0
    while unfilled.any():
        wanted = np.where(unfilled, (total - targets.sum()) * weights / weights[unfilled].sum(), 0)
        full = unfilled & (wanted > most * sizes)
        if not full.any():
            return targets + wanted
        targets[full] = most * sizes[full]
        unfilled &= ~full
    return targets


def due_moment(share: Column, start: Column, end: Column) -> Column:
    """When this share of a source's demand has been asked for, in training time from 0 to 1.

    The weight runs linearly from ``start`` to ``end``; this solves its integral for the time.
    """
    demand = share * (start + end)
    return demand / (start + F.sqrt(start * start + (end - start) * demand))


def _plan_sources(rows: DataFrame) -> DataFrame:
    """One row per source: its words, target and slopes. Sources are few: each is named in a training plan."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    ordered = sorted(sizes, key=lambda r: (r.source is None, (r.source or "").encode()))
    weights = [WEIGHTS[i % len(WEIGHTS)] for i in range(len(ordered))]
    targets = source_targets([r["size"] for r in ordered], weights, SHARE * sum(r["size"] for r in ordered))
    plan = [
        (r.source, int(r["size"]), float(target), *SLOPES[i % len(SLOPES)])
        for i, (r, target) in enumerate(zip(ordered, targets))
    ]
    names = "source string, source_size long, target double, start double, end double"
    return rows.sparkSession.createDataFrame(plan, names)


def _words_before(contents: DataFrame) -> DataFrame:
    """``before``: the words of a source that come earlier in a fixed random order of its documents."""
    order = F.xxhash64("doc_id", "size", "text_key")
    placed = contents.withColumn("order", order).withColumn("part", F.pmod("order", F.lit(PARTS)))
    words = F.col("size") * F.col("copies")
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("source", "part").agg(F.sum(words).alias("words"))
    offsets = sums.select(
        F.col("source").alias("of"), F.col("part").alias("at"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("source", "part").orderBy("order", "doc_id", "text_key", "size")
    inside = F.sum(words).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - words
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at"))
    joined = placed.withColumn("inside", inside).join(offsets, same)
    return joined.withColumn("before", F.col("offset") + F.col("inside")).drop("of", "at", "offset", "inside", "part", "order")


def _decide(rows: DataFrame) -> DataFrame:
    """Each distinct document content with the words taken of one copy and the moments they are due.

    The mix reads a source's documents in a fixed order, again from the start after the last one,
    until the target is reached; the document it reaches the target in is taken in part.
    """
    plan = _plan_sources(rows)
    contents = rows.groupBy(*CONTENT).agg(F.count(F.lit(1)).alias("copies"))
    plan = plan.withColumnRenamed("source", "planned")
    # One row per source, as bounded as the list of sources itself.
    placed = _words_before(contents).join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("planned")))
    words = F.col("size") * F.col("copies")
    taken, due = F.lit(0), []
    for lap in range(MOST_REPEATS):
        begin = F.col("before") + F.lit(lap) * F.col("source_size")
        taken = taken + F.greatest(F.lit(0), F.least(words, F.round("target").cast("long") - begin))
        moment = due_moment(begin / F.col("target"), F.col("start"), F.col("end"))
        due.append(F.when(begin < F.col("target"), moment))
    return placed.select(
        *CONTENT, "source_size", "target", F.floor(taken / F.col("copies")).alias("taken"), F.array(*due).alias("due")
    )


def _sized(documents: DataFrame) -> list[Column]:
    return [F.col("doc_id"), F.col("source"), word_count().alias("size"), F.xxhash64("text").alias("text_key")]


def _same_content(left: DataFrame, right: DataFrame, names: dict[str, str]) -> Column:
    condition = F.lit(True)
    for name, other in names.items():
        condition = condition & left[other].eqNullSafe(right[name])
    return condition


def mix_sources(documents: DataFrame) -> DataFrame:
    """How much of each document a training mix takes, and when, in training order.

    Sources take the weights 3, 1 and 2 in turn (by code point, a null source last) and share one
    and a half times the words of all documents; none is read more than twice. Output, one row per
    row of ``documents`` (columns doc_id, text and source): ``doc_id``, ``size`` in words,
    ``source_size``, the source's ``target``, the words ``taken`` and ``due``, the moment of each
    reading in training time from 0 to 1 (null for one that does not happen). Rows are sorted by the first.

    The choice depends only on the rows' content, so reruns agree. A text that is null or blank has
    no words and nothing is taken of it. Equal rows share what is taken of them evenly.
    """
    rows = materialize(documents.select(*_sized(documents)), "mix-rows")
    decided = _decide(rows)
    renamed = decided.select(*[F.col(c).alias(f"{c}_") for c in CONTENT], "source_size", "target", "taken", "due")
    joined = rows.join(renamed, _same_content(rows, renamed, {f"{c}_": c for c in CONTENT}))
    return joined.select("doc_id", "size", "source_size", "target", "taken", "due").orderBy(F.col("due")[0].asc_nulls_last())


def apply_mix(documents: DataFrame) -> DataFrame:
    """``documents`` as the mix reads them: rows left out, kept or repeated whole, all columns kept.

    A document is repeated as often as ``mix_sources`` takes its words, rounded. Rows without words
    carry nothing to a mix and are left out.
    """
    rows = materialize(documents.select(*_sized(documents)), "mix-rows")
    readings = F.round(F.col("taken") / F.col("size")).cast("int")
    chosen = _decide(rows).filter("size > 0").withColumn("readings", readings).filter("readings > 0")
    chosen = chosen.select(*[F.col(c).alias(f"{c}_") for c in CONTENT], "readings")
    key, size = free_name(documents, "text_key"), free_name(documents, "size")
    keyed = documents.withColumns({key: F.xxhash64("text"), size: word_count()})
    names = {"doc_id_": "doc_id", "source_": "source", "size_": size, "text_key_": key}
    joined = keyed.join(chosen, _same_content(keyed, chosen, names))
    again = F.explode(F.sequence(F.lit(1), chosen["readings"]))
    return joined.select(*[documents[f"`{c}`"] for c in documents.columns], again.alias(free_name(documents, "reading"))).select(
        *[f"`{c}`" for c in documents.columns]
    )
