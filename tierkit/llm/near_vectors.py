"""Near-duplicate embeddings by tiled comparison along principal components.

Unit vectors are turned so that their leading dimensions hold most of the length. Vectors whose leading
coordinates differ too much cannot be similar, so a grid over them leaves only neighbouring cells to
compare. Cells are cut into tiles of bounded size, and each pair of tiles is one group of rows. A
tile pair adds up products over leading dimensions first; what the rest can still add is bounded by
the lengths of the remaining parts, and the comparison stops once no pair can reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierkit.llm.components import connected_components
from tierkit.session import materialize

LEAST_COSINE = 0.98
GRID_DIMENSIONS = 2
TILE_VECTORS = 1024
STEPS = (8, 16, 32)

_MOMENTS = pa.schema([("size", pa.int32()), ("moments", pa.binary())])


def _units(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    vectors = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_axes(nodes: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length an orthogonal matrix whose columns are principal axes, over all rows."""

    def multiply(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = batch["size"].to_numpy()
            for size in np.unique(lengths):
                units = _units(batch["embedding"].filter(pa.array(lengths == size)))
                totals[int(size)] = totals.get(int(size), 0) + units.T @ units
        for size, moments in totals.items():
            yield pa.RecordBatch.from_pydict({"size": [size], "moments": [moments.tobytes()]}, _MOMENTS)

    def add(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, size = 0, None
        for batch in groups:
            size = batch["size"][0].as_py()
            total = total + sum(np.frombuffer(m, np.float64) for m in batch["moments"].to_pylist())
        yield pa.RecordBatch.from_pydict({"size": [size], "moments": [total.tobytes()]}, _MOMENTS)

    parts = nodes.select("size", "embedding").mapInArrow(multiply, "size int, moments binary")
    sums = parts.groupBy("size").applyInArrow(add, "size int, moments binary").collect()
    return {r["size"]: np.linalg.eigh(np.frombuffer(r.moments).reshape(r["size"], -1))[1][:, ::-1] for r in sums}


def similar_pairs(a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` (turned unit vectors) have a cosine of at least ``least``."""
    sums, done = np.zeros((len(a), len(b))), 0
    for step in (*STEPS, a.shape[1]):
        step = min(step, a.shape[1])
        sums += a[:, done:step] @ b[:, done:step].T
        done = step
        if done == a.shape[1]:
            break
        rest = np.linalg.norm(a[:, done:], axis=1)[:, None] * np.linalg.norm(b[:, done:], axis=1)
        if not (sums + rest >= least - 1e-9).any():
            return np.zeros(sums.shape, bool)
    return sums >= least


def _spanning_links(near: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as all pairs in ``near``, one a node at most: each to its group's smallest."""
    rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
    near, a, b = near[np.ix_(rows, columns)], a[rows], b[columns]
    none = np.iinfo(np.int64).max
    left, right = a.copy(), b.copy()
    while len(a):
        to_right = np.minimum(right, np.where(near, left[:, None], none).min(0))
        to_left = np.minimum(left, np.where(near, to_right, none).min(1))
        if (to_left == left).all() and (to_right == right).all():
            break
        left, right = to_left, to_right
    return np.concatenate([a, b]), np.concatenate([left, right])


def _compare_tiles(axes, least: float):
    """Compares the two tiles of a group; gives each node its linked rows and a link to its group."""

    def run(group: pa.Table) -> pa.Table:
        side = group["second"].to_numpy()
        nodes, copies = group["node"].to_numpy(), group["copies"].to_numpy()
        turned = _units(group["embedding"]) @ axes.value[group["size"][0].as_py()]
        within = group["within"][0].as_py()
        first = np.flatnonzero(~side)
        other = first if within else np.flatnonzero(side)
        near = similar_pairs(turned[first], turned[other], least)
        if within:
            np.fill_diagonal(near, False)
        linked = [near @ copies[other]] + ([] if within else [copies[first] @ near])
        counted = nodes[first] if within else np.concatenate([nodes[first], nodes[other]])
        of, root = _spanning_links(near, nodes[first], nodes[other])
        roots = dict(zip(of.tolist(), root.tolist()))
        n_links = np.concatenate(linked)
        kept = np.flatnonzero(n_links)
        return pa.table(
            {
                "node": pa.array(counted[kept], pa.int64()),
                "n_links": pa.array(n_links[kept], pa.int64()),
                "root": pa.array([roots[n] for n in counted[kept].tolist()], pa.int64()),
            }
        )

    return run


def _tile_pairs(nodes: DataFrame, least: float) -> DataFrame:
    """Each tile with the numbers of all groups it is compared in; neighbouring cells differ by one at most."""
    cells = nodes.groupBy("label", "size", "cell").agg(F.count(F.lit(1)).alias("n"))
    tiles = cells.select("label", "size", "cell", F.ceil(F.col("n") / TILE_VECTORS).cast("int").alias("tiles"))
    near = F.array(*[F.expr(f"sequence(cell[{i}] - 1, cell[{i}] + 1)") for i in range(GRID_DIMENSIONS)])
    around = tiles.withColumn("near", near)
    for i in range(GRID_DIMENSIONS):
        around = around.withColumn(f"n{i}", F.explode(F.col("near")[i]))
    around = around.select(
        "label", "size", F.col("cell").alias("from"), F.col("tiles").alias("from_tiles"), F.array(*[f"n{i}" for i in range(GRID_DIMENSIONS)]).alias("cell")
    )
    pairs = around.join(tiles, ["label", "size", "cell"])
    pairs = pairs.withColumn("tile", F.explode(F.expr("sequence(0, tiles - 1)")))
    pairs = pairs.withColumn("from_tile", F.explode(F.expr("sequence(0, from_tiles - 1)")))
    one, two = F.struct(F.col("from").alias("cell"), F.col("from_tile").alias("tile")), F.struct("cell", "tile")
    pairs = pairs.filter(one <= two).withColumn("within", one == two)
    pairs = materialize(pairs.withColumn("group", F.monotonically_increasing_id()), "tile-pairs")
    first = pairs.select("label", "size", F.col("from").alias("cell"), F.col("from_tile").alias("tile"), "group", "within", F.lit(False).alias("second"))
    second = pairs.filter("not within").select("label", "size", "cell", "tile", "group", "within", F.lit(True).alias("second"))
    return first.union(second).join(tiles, ["label", "size", "cell"])


def link_near_vectors(embeddings: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """How many vectors of the same label each vector is similar to, and its group of linked vectors.

    One row per row of ``embeddings`` (columns vec_id, embedding and label): ``vec_id``, ``n_links``
    (other rows with a cosine of at least ``least``), ``component_id`` (the smallest vec_id that links
    lead to) and ``kept`` (whether that is its own). Rows without a label, and vectors that are null,
    empty, zero or hold a null or non-finite value, are linked with nothing; so are vectors of different lengths.
    """
    rows = embeddings.select("vec_id", "embedding", "label")
    usable = F.expr(
        "label is not null and embedding is not null and exists(embedding, x -> x != 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    equal = rows.filter("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    equal = equal.withColumns({"size": F.size("embedding"), "node": F.monotonically_increasing_id()})
    nodes = materialize(equal, "vectors")
    axes = nodes.sparkSession.sparkContext.broadcast(principal_axes(nodes))
    # Two unit vectors this similar are no further apart than a cell is wide, in any coordinate.
    width = float(np.sqrt(2 - 2 * least)) + 1e-6

    def locate(batches):
        for batch in batches:
            lengths, cells = batch["size"].to_numpy(), np.zeros((len(batch), GRID_DIMENSIONS), np.int32)
            for size in np.unique(lengths):
                chosen = lengths == size
                turned = _units(batch["embedding"].filter(pa.array(chosen))) @ axes.value[int(size)][:, :GRID_DIMENSIONS]
                cells[chosen, : turned.shape[1]] = np.floor(turned / width)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.tolist(), pa.list_(pa.int32()))], [*batch.schema.names, "cell"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema.fields)
    placed = materialize(nodes.mapInArrow(locate, f"{schema}, cell array<int>"), "vector-cells")
    pairs = _tile_pairs(placed, least).withColumnRenamed("tile", "of")
    tile = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    grouped = placed.join(pairs, ["label", "size", "cell"]).filter(tile == F.col("of"))
    grouped = grouped.select("group", "within", "second", "node", "copies", "size", "embedding").groupBy("group")
    found = materialize(grouped.applyInArrow(_compare_tiles(axes, least), "node long, n_links long, root long"), "vector-links")

    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    named = nodes.join(counts, "node", "left").join(groups, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    heads = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(heads, "component").select(
        "label", "embedding", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    alone = rows.filter("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    joined = rows.filter("usable").join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return joined.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
