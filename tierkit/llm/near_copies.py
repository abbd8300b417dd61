"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; a document's sketch is its ``SKETCH_SIZE`` smallest hashes.
Documents with equal shingle sets are one node. Inverted lists of retained hashes bring candidates
together, the sketch of the union estimates their similarity, and the full sets decide.

Two similar nodes must share many retained hashes, so each node enters only the lists of its rarest
ones, as many as make a shared list certain (the order of rarity comes from a count table of fixed
size). A passage that many documents share then brings together only those that consist of it. In
each list all nodes are first compared with the most central one, which joins a large group of
copies by as many pairs as it has members. Nodes that are still in different groups follow: pair by pair
in short lists. Nodes of long lists are put in tiles of neighbours, tiles that meet in a list are compared
by one task, and only pairs that pass leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tierkit.llm.components import connected_components
from tierkit.llm.frames import free_name
from tierkit.llm.words import shingle_hashes, slices_by_bytes, word_hashes
from tierkit.session import materialize, release

SKETCH_SIZE = 512
SIMILARITY_PERCENT = 75
# Kept of each hash in a sketch; a multiple of 8.
SKETCH_BITS = 48
# Chance that the sketches of two documents as similar as the threshold share fewer hashes than are asked for.
MISS_CHANCE = 1e-9
COUNT_CELLS = 1 << 20
COUNT_BLOCKS = 64
ID_CELLS = 1 << 26
BUCKET_BITS = 1 << 15  # of Spark's bitmap functions
SHORT_LIST = 8
TILE_NODES = 64
TILES_TOGETHER = 16
# Pairs carry the hashes of two documents: without a limit in bytes, one batch of long texts takes gigabytes.
BATCH_BYTES = 8 << 20
STORE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
}


def least_shared(similarity: float, size: int, chance: float = MISS_CHANCE) -> int:
    """How many of the union's ``size`` smallest hashes two sets of this similarity share, but for ``chance``."""
    total = 0.0
    for shared in range(size + 1):
        total += comb(size, shared) * similarity**shared * (1 - similarity) ** (size - shared)
        if total > chance:
            return shared
    return size


def _pack(hashes: np.ndarray) -> bytes:
    """A sketch as it is stored and sent: the upper ``SKETCH_BITS`` of each hash, which keep its order.

    Two unlike hashes of one pair of sketches agree in them with a chance of about 1e-9.
    """
    upper = (hashes >> np.uint64(64 - SKETCH_BITS)).astype("<u8")
    return upper.view(np.uint8).reshape(-1, 8)[:, : SKETCH_BITS // 8].tobytes()


def _unpack(sketch: bytes) -> np.ndarray:
    hashes = np.zeros((len(sketch) * 8 // SKETCH_BITS, 8), np.uint8)
    hashes[:, : SKETCH_BITS // 8] = np.frombuffer(sketch, np.uint8).reshape(-1, SKETCH_BITS // 8)
    return hashes.view("<u8").reshape(-1)


def _digest(hashes: np.ndarray) -> bytes:
    from hashlib import blake2b

    return blake2b(hashes.tobytes(), digest_size=16).digest()


def _shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    shingles, bounds = shingle_hashes(*word_hashes(texts))
    return [np.unique(shingles[low:high]) for low, high in zip(bounds[:-1], bounds[1:])]


def _describe_texts(sketch_size: int | None):
    """Batches of (doc_id, text) to shingle counts and set digests, with the sketch or, at size 0, the whole set."""

    def run(batches):
        for batch in slices_by_bytes(batches):
            sets = _shingle_sets(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array([_digest(s) if len(s) else None for s in sets], pa.binary()),
            }
            if sketch_size is not None:
                kept = [_pack(s[:sketch_size]) if sketch_size else s.tobytes() for s in sets]
                columns["hashes"] = pa.array(kept, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _count_cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(SKETCH_BITS - COUNT_CELLS.bit_length() + 1)).astype(np.int64)


def _cell_counts(nodes: DataFrame) -> np.ndarray:
    """How many retained hashes fall in each of a fixed number of cells, over all nodes."""

    def count(batches):
        totals = np.zeros(COUNT_CELLS, np.int64)
        for batch in batches:
            held = [_unpack(h) for h in batch["hashes"].to_pylist()]
            if held:
                totals += np.bincount(_count_cells(np.concatenate(held)), minlength=COUNT_CELLS)
        if totals.any():
            parts = [part.astype(np.uint32).tobytes() for part in np.split(totals, COUNT_BLOCKS)]
            yield pa.RecordBatch.from_pydict({"block": pa.array(range(COUNT_BLOCKS), pa.int32()), "counts": parts})

    def add(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, block = np.zeros(COUNT_CELLS // COUNT_BLOCKS, np.int64), None
        for batch in groups:
            block = batch["block"][0]
            for counts in batch["counts"].to_pylist():
                total += np.frombuffer(counts, np.uint32)
        yield pa.RecordBatch.from_pydict({"block": [block.as_py()], "counts": [total.tobytes()]}, schema=_COUNTS)

    parts = nodes.select("hashes").mapInArrow(count, "block int, counts binary")
    counts = np.zeros(COUNT_CELLS, np.int64)
    width = COUNT_CELLS // COUNT_BLOCKS
    with _sparing(nodes.sparkSession):
        totals = parts.groupBy("block").applyInArrow(add, "block int, counts binary").collect()
    for row in totals:
        counts[row.block * width : (row.block + 1) * width] = np.frombuffer(row.counts, np.int64)
    return counts


JUDGED = "a long, b long, linked boolean"
_COUNTS = pa.schema([("block", pa.int32()), ("counts", pa.binary())])


def _postings(nodes: DataFrame, counts: np.ndarray, similarity: float, sketch_size: int) -> DataFrame:
    """Each node in the lists of its rarest retained hashes, with the hash's place in that order."""
    needed = least_shared(similarity, sketch_size)
    # Only the order of the counts matters; a broadcast byte per cell holds it on a fine log scale.
    ranks = nodes.sparkSession.sparkContext.broadcast(
        np.minimum(255, np.round(np.log2(counts + 1.0) * 6)).astype(np.uint8)
    )

    def run(batches):
        ranking = ranks.value
        for batch in batches:
            lists, places = [], []
            for held in batch["hashes"].to_pylist():
                held = _unpack(held)
                listed = len(held) - min(needed, ceil(similarity * len(held))) + 1
                rarest = np.lexsort((held, ranking[_count_cells(held)]))[:listed]
                lists.append(held[rarest])
                places.append(np.arange(len(rarest), dtype=np.int32))
            if not lists:
                continue
            sizes = [len(part) for part in lists]
            yield pa.RecordBatch.from_pydict(
                {
                    "list": np.concatenate(lists).view(np.int64),
                    "node": np.repeat(batch["node"].to_numpy(), sizes),
                    "n": np.repeat(batch["n_shingles"].to_numpy(), sizes).astype(np.int32),
                    "place": np.concatenate(places),
                }
            )

    return nodes.select("node", "n_shingles", "hashes").mapInArrow(run, "list long, node long, n int, place int")


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _judge_sketches(percent: int, sketch_size: int):
    """Pairs to 'linked', or 'open' where only the full sets can tell; pairs estimated as unlike are left out."""
    needed = least_shared(percent / 100, sketch_size)

    def run(batches):
        for batch in batches:
            keep, linked = [], []
            columns = (batch[c].to_pylist() for c in ("hashes_a", "hashes_b", "n_a", "n_b"))
            for at, (ha, hb, na, nb) in enumerate(zip(*columns)):
                a, b = _unpack(ha), _unpack(hb)
                whole = na <= sketch_size and nb <= sketch_size
                if whole:
                    passed = _similar(a, b, percent)
                else:
                    union = np.union1d(a, b)[:sketch_size]
                    passed = len(np.intersect1d(np.intersect1d(a, b, True), union, True)) >= needed
                if passed:
                    keep.append(at)
                    linked.append(whole)
            at = pa.array(keep, pa.int64())
            yield pa.RecordBatch.from_pydict(
                {"a": batch["a"].take(at), "b": batch["b"].take(at), "linked": pa.array(linked, pa.bool_())}
            )

    return run


def _judge_sets(percent: int):
    def run(batches):
        for batch in batches:
            pairs = zip(batch["hashes_a"].to_pylist(), batch["hashes_b"].to_pylist())
            passed = [_similar(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), percent) for a, b in pairs]
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    return run


def _with_hashes(pairs: DataFrame, a: DataFrame, b: DataFrame) -> DataFrame:
    """Pairs with both sides' hashes, each side joined by its node."""
    for side, nodes in (("a", a), ("b", b)):
        held = nodes.select(
            F.col("node").alias(side),
            F.col("hashes").alias(f"hashes_{side}"),
            F.col("n_shingles").alias(f"n_{side}"),
        )
        pairs = pairs.join(held, side)
    return pairs


@contextmanager
def _sparing(spark: SparkSession) -> Iterator[None]:
    """Passes rows to Python in small batches, and has Spark delete the shuffle files behind a result at once.

    By default they stay until the driver collects the plan as garbage, for which one with free memory sees no need.
    """
    before = {key: spark.conf.get(key) for key in STORE_SETTINGS}
    for key, value in STORE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _store(df: DataFrame, name: str) -> DataFrame:
    with _sparing(df.sparkSession):
        return materialize(df, name)


def _id_cell(name: str) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(ID_CELLS)) + 1


def _mark_ids(ids: DataFrame) -> DataFrame:
    """A bit for each of a fixed number of cells, set where one of the ids falls."""
    cell = ids.select(_id_cell(ids.columns[0]).alias("cell"))
    marks = cell.groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")
    )
    return ids.sparkSession.createDataFrame(marks.toArrow())  # ID_CELLS bits at most


def _with_marked_ids(rows: DataFrame, name: str, marks: DataFrame) -> DataFrame:
    """The rows whose id, in the column of that name, may be among the marked ones; no row is shuffled for it.

    Nor is a row sent to Python, where this step would hold a second worker's memory beside the one that reads the result.
    """
    cell = _id_cell(name)
    place = F.bitmap_bit_position(cell)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (place % 8).cast("int")) == 1
    return rows.join(F.broadcast(marks), (F.bitmap_bucket_number(cell) == F.col("bucket")) & marked, "left_semi")


def _judge_pairs(pairs: DataFrame, nodes: DataFrame, percent: int, sketch_size: int) -> DataFrame:
    """The pairs that may be similar by their sketches, and whether the sketches prove it (``linked``), stored.

    Each side is sent the sketches of its own nodes only, so pairs with few different ``b`` move little more than ``a``.
    """
    pairs = _store(pairs, "pairs")
    sides = [_with_marked_ids(_sketches(nodes), "node", _mark_ids(pairs.select(side))) for side in ("a", "b")]
    held = _with_hashes(pairs, *sides).select("a", "b", "n_a", "n_b", "hashes_a", "hashes_b")
    judged = _store(held.mapInArrow(_judge_sketches(percent, sketch_size), JUDGED), "judged")
    release(pairs)
    return judged


def _sketches(nodes: DataFrame) -> DataFrame:
    return nodes.select("node", "n_shingles", "hashes")


def _confirm(parts: list[DataFrame], nodes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough, stored; the stored parts with judged pairs are deleted."""
    judged = reduce(DataFrame.union, parts)
    undecided = judged.filter("not linked").select("a", "b").distinct()
    wanted = undecided.select(F.col("a").alias("node")).union(undecided.select("b")).distinct()
    wanted = nodes.join(wanted, "node", "left_semi").select("node", "digest", F.col("doc_id").alias("wanted_id"))
    again = _with_marked_ids(texts, "doc_id", _mark_ids(wanted.select(F.col("wanted_id").alias("doc_id"))))
    sets = again.mapInArrow(_describe_texts(0), f"{_described(texts)}, hashes binary")
    # A node is one digest: grouped by it, the sets stay where the join looks for them.
    sets = sets.groupBy("digest").agg(F.first("n_shingles").alias("n_shingles"), F.first("hashes").alias("hashes"))
    sets = _store(sets.join(wanted.select("node", "digest"), "digest").drop("digest"), "sets")
    exact = _with_hashes(undecided, sets, sets).select("a", "b", "hashes_a", "hashes_b")
    links = judged.filter("linked").select("a", "b").union(exact.mapInArrow(_judge_sets(percent), "a long, b long"))
    links = _store(links, "links")
    for stored in (*parts, sets):
        release(stored)
    return links


def _described(texts: DataFrame) -> str:
    return f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_shingles long, digest binary"


def _close_sizes(a: str, b: str, similarity: float) -> Column:
    """Whether sets of these sizes can be similar enough at all."""
    return F.least(a, b) >= similarity * F.greatest(a, b) - 1e-6


def _pairs_with_hubs(shared: DataFrame, similarity: float) -> DataFrame:
    """Each pair of a list's central node and another member once, with the central one as ``b``."""
    pairs = shared.filter((F.col("node") != F.col("hub")) & _close_sizes("n", "hub_n", similarity))
    once = pairs.groupBy(F.least("node", "hub").alias("low"), F.greatest("node", "hub").alias("high")).agg(F.min("hub").alias("b"))
    return once.select((F.when(F.col("b") == F.col("low"), F.col("high")).otherwise(F.col("low"))).alias("a"), "b")


def _with_groups(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """List members with their group ``g``, and whether it is another one than that of the list's central node."""
    own = shared.join(groups, "node", "left").withColumn("g", F.coalesce("component", "node")).drop("component")
    hubs = groups.select(F.col("node").alias("hub"), F.col("component").alias("hub_group"))
    own = own.join(hubs, "hub", "left")
    return own.withColumn("outside", F.col("g") != F.coalesce("hub_group", "hub")).drop("hub", "hub_group")


def _pairs_between_groups(own: DataFrame, similarity: float, sketch_size: int) -> DataFrame:
    """Pairs of one list in different groups that could still be similar, judged by sizes and places.

    Nodes outside their list's central group meet all others; those inside it are done with each other.
    """
    needed = least_shared(similarity, sketch_size)
    left = own.filter("outside").select("list", *[F.col(c).alias(f"{c}_a") for c in ("node", "n", "place", "g")])
    right = own.select("list", *[F.col(c).alias(f"{c}_b") for c in ("node", "n", "place", "g", "outside")])
    size = lambda side: F.least(F.col(f"n_{side}"), F.lit(sketch_size))
    reach = F.least(size("a") - F.col("place_a"), size("b") - F.col("place_b"))
    enough = F.when(
        F.greatest("n_a", "n_b") <= sketch_size,
        F.ceil(similarity / (1 + similarity) * (F.col("n_a") + F.col("n_b")) - 1e-6),
    ).otherwise(F.lit(needed))
    once = ~F.col("outside_b") | (F.col("node_a") < F.col("node_b"))
    pairs = left.join(right, "list").filter((F.col("g_a") != F.col("g_b")) & once & _close_sizes("n_a", "n_b", similarity) & (reach >= enough))
    return pairs.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def _compare_tiles(percent: int, sketch_size: int):
    """Judges all pairs between tiles and their partners that are in different groups, as ``_judge_sketches`` does."""
    needed = least_shared(percent / 100, sketch_size) / sketch_size

    def run(table: pa.Table) -> pa.Table:
        places = {tile: at for at, tile in enumerate(table["tile"].to_pylist())}
        pairs = [(own, places[tile]) for own, tiles in enumerate(table["partners"].to_pylist()) for tile in tiles]
        return pa.concat_tables([compare(table.take(list(dict.fromkeys(pair)))) for pair in pairs])

    def compare(table: pa.Table) -> pa.Table:
        members = table["members"].combine_chunks()
        first = np.repeat(np.arange(len(members)) == 0, members.value_lengths())
        members = members.flatten()
        node, group, size = (members.field(c).to_numpy() for c in ("node", "g", "n_shingles"))
        held = [_unpack(h) for h in members.field("hashes").to_pylist()]
        left = np.flatnonzero(first)
        right = left if first.all() else np.flatnonzero(~first)
        # Up to the lower of two sketches' limits both are complete; a sketch of a whole set has none.
        no_limit = np.uint64(2**64 - 1)
        limit = np.array([h[-1] if n > sketch_size else no_limit for h, n in zip(held, size)], np.uint64)
        covered = np.stack([np.searchsorted(h, limit, "right") for h in held])
        counts = lambda rows, others: np.minimum(covered[np.ix_(rows, others)], covered[rows, rows][:, None])
        common = np.intersect1d(*(np.unique(np.concatenate([held[i] for i in rows])) for rows in (left, right)), True)
        marks = []
        for rows in (left, right):
            mark = np.zeros((len(rows), len(common)), np.float32)
            for at, row in enumerate(rows):
                mark[at, np.searchsorted(common, np.intersect1d(held[row], common, True))] = 1
            marks.append(mark)
        shared = (marks[0] @ marks[1].T).astype(np.int64)
        union = counts(left, right) + counts(right, left).T - shared
        whole = (size[left] <= sketch_size)[:, None] & (size[right] <= sketch_size)
        passed = np.where(whole, 100 * shared >= percent * union, shared >= needed * union)
        passed &= group[left][:, None] != group[right]
        a, b = np.nonzero(passed)
        whole, a, b = whole[a, b], left[a], right[b]
        # One proven pair joins two groups.
        joined = np.sort(np.stack([group[a], group[b]], axis=1), axis=1)
        _, once = np.unique(joined[whole], axis=0, return_index=True)
        keep = np.concatenate([np.flatnonzero(whole)[once], np.flatnonzero(~whole & ((right is not left) | (a < b)))])
        a, b = node[a[keep]], node[b[keep]]
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b), "linked": pa.array(whole[keep])})

    return run


def _judge_long_lists(own: DataFrame, nodes: DataFrame, percent: int, sketch_size: int) -> DataFrame:
    """Pairs of long lists in different groups that may be similar, stored as ``_judge_pairs`` does.

    Nodes with the same least list and group are neighbours, so the many lists that a family of documents
    shares name few pairs of tiles. Tiles without nodes outside a list's central group are not compared with
    each other, as they are linked already. A tile with its sketches is one row. Pairs of tiles are judged in
    squares of ``TILES_TOGETHER`` neighbours a side, and a tile is sent once to each square that it is part of.
    """
    mixed = own.join(own.filter("outside").select("list").distinct(), "list", "left_semi")
    placed = mixed.groupBy("node").agg(F.min("list").alias("family"), F.first("g").alias("g"))
    placed = placed.repartitionByRange("family", "g", "node").sortWithinPartitions("family", "g", "node")
    tiles = _store(
        placed.select("node", "g", F.floor(F.monotonically_increasing_id() / TILE_NODES).alias("tile")), "tiles"
    )
    met = mixed.join(tiles.select("node", "tile"), "node").groupBy("list", "tile").agg(F.max("outside").alias("outside"))
    side = lambda name: met.select("list", F.col("tile").alias(f"tile_{name}"), F.col("outside").alias(f"outside_{name}"))
    pairs = side("a").join(side("b"), "list").filter("tile_a <= tile_b and (outside_a or outside_b)")
    pairs = pairs.select("tile_a", "tile_b").distinct()
    placed = _with_marked_ids(_sketches(nodes), "node", _mark_ids(tiles.select("node")))
    members = tiles.join(placed, "node").groupBy("tile").agg(
        F.collect_list(F.struct("node", "g", "n_shingles", "hashes")).alias("members")  # TILE_NODES at most
    )
    square = [F.floor(F.col(tile) / TILES_TOGETHER).alias(f"block_{tile[-1]}") for tile in ("tile_a", "tile_b")]
    sides = pairs.select(*square, F.col("tile_a").alias("tile"), F.col("tile_b").alias("partner")).union(
        pairs.select(*square, "tile_b", F.lit(None))
    )
    sent = sides.groupBy("block_a", "block_b", "tile").agg(F.collect_list("partner").alias("partners")).join(members, "tile")
    squares = sent.groupBy("block_a", "block_b")
    judged = _store(squares.applyInArrow(_compare_tiles(percent, sketch_size), JUDGED), "judged")
    release(tiles)
    return judged


def _name_groups(texts: DataFrame, percent: int, sketch_size: int) -> DataFrame:
    """Every distinct shingle set (``digest``, ``first_id``) with its group's smallest id and whether it stands for the group."""
    similarity = percent / 100
    described = f"{_described(texts)}, hashes binary"
    sketched = texts.mapInArrow(_describe_texts(sketch_size), described).filter("digest is not null")
    distinct = sketched.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("hashes").alias("hashes")
    )
    nodes = _store(distinct.withColumn("node", F.monotonically_increasing_id()), "nodes")

    postings = _postings(nodes, _cell_counts(nodes), similarity, sketch_size)
    # Windows send the postings through one shuffle; counting them and joining the counts would take two.
    of_list = Window.partitionBy("list")
    placed = postings.withColumns(
        {"members": F.count(F.lit(1)).over(of_list), "centre": F.min(F.struct("place", "node", "n")).over(of_list)}
    ).filter("members > 1")
    long = (F.col("members") > SHORT_LIST).alias("long")
    hub = [F.col("centre.node").alias("hub"), F.col("centre.n").alias("hub_n")]
    shared = _store(placed.select("list", "node", "n", "place", *hub, long), "postings")
    to_hub = _pairs_with_hubs(shared, similarity)
    links = _confirm([_judge_pairs(to_hub, nodes, percent, sketch_size)], nodes, texts, percent)

    own = _with_groups(shared, connected_components(links))
    done = to_hub.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    apart = _pairs_between_groups(own.filter("not long"), similarity, sketch_size).join(done, ["a", "b"], "left_anti")
    in_short = _judge_pairs(apart, nodes, percent, sketch_size)
    in_long = _judge_long_lists(own.filter("long"), nodes, percent, sketch_size)
    more = _confirm([in_short, in_long], nodes, texts, percent)
    release(shared)
    groups = connected_components(links.union(more))

    named = nodes.select("digest", "node", F.col("doc_id").alias("first_id")).join(groups, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    first = F.min(F.struct(F.col("first_id").isNull(), "first_id", "node")).alias("first")
    heads = named.groupBy("component").agg(first)
    named = named.join(heads, "component").select(
        "digest", "first_id", F.col("first.first_id").alias("component_id"), (F.col("first.node") == F.col("node")).alias("head")
    )
    named = _store(named, "groups")
    for stored in (nodes, links, more):
        release(stored)
    return named


def group_near_copies(
    documents: DataFrame,
    similarity_percent: int = SIMILARITY_PERCENT,
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """Each document's group of near copies, as one row per row of ``documents`` (columns doc_id and text).

    Two documents are linked when 100 x shared shingles >= ``similarity_percent`` x shingles of both;
    shingles are distinct runs of five words, and a shorter text is one shingle. Output:

    - ``n_shingles``: the size of the document's shingle set;
    - ``component_id``: the smallest doc_id that links lead to, itself included;
    - ``kept``: whether that is the document's own doc_id.

    A text that is null or has no words is linked with nothing. Repeated rows come out as often as
    they came in. A null doc_id joins groups but names none that has another id, and is never kept.
    """
    texts = documents.select("doc_id", "text")
    named = _name_groups(texts, similarity_percent, sketch_size).select("digest", "component_id")
    rows = texts.mapInArrow(_describe_texts(None), _described(texts))
    alone = rows.filter("digest is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    out = rows.join(named, "digest").select("doc_id", "n_shingles", "component_id").union(alone)
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def keep_one_of_each_group(
    documents: DataFrame,
    similarity_percent: int = SIMILARITY_PERCENT,
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """``documents`` with one row of each group of near copies (see ``group_near_copies``), all columns kept.

    The row with the smallest doc_id stays; of rows repeated with the same id and shingles, any one.
    Rows whose text is null or has no words all stay.
    """
    texts = documents.select("doc_id", "text")
    heads = _name_groups(texts, similarity_percent, sketch_size).filter("head")
    mark = free_name(documents, "digest")

    def add_digest(batches):
        for batch in slices_by_bytes(batches):
            digests = pa.array([_digest(s) if len(s) else None for s in _shingle_sets(batch["text"])], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, digests], names=[*batch.schema.names, mark])

    rows = documents.mapInArrow(add_digest, StructType([*documents.schema.fields, StructField(mark, BinaryType())]))
    once = rows.filter(F.col(mark).isNotNull()).dropDuplicates(["doc_id", mark])
    same = once["doc_id"].eqNullSafe(heads["first_id"]) & (once[mark] == heads["digest"])
    kept = once.join(heads.select("first_id", "digest"), same, "left_semi")
    return kept.union(rows.filter(F.col(mark).isNull())).drop(mark)
