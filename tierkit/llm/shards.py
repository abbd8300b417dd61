"""Sharding through fixed virtual slots and a versioned slot-to-shard map.

A record's slot is a hash of its id and content, so it never changes. Only the map from slots to
shards does: it is made from the bytes of each slot, stored with a version number, and edited when
shards are added or fill unevenly, so that few records move. A slot that holds much of a shard (one
record repeated very often, or one very long record) is cut into pieces, and the map places each piece,
also those that hold no record.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tierkit.llm.frames import free_name
from tierkit.session import materialize

N_SLOTS = 8192
ROW_OVERHEAD_BYTES = 16
# A slot larger than this share of a mean shard is cut into pieces of about that size.
PIECE_SHARE = 0.05
MAP_COLUMNS = ["slot", "piece", "pieces", "shard", "bytes"]


def text_size(text="text"):
    """Bytes a record takes in a shard: its UTF-8 text (a null takes none) and a fixed overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES


def slot_of(columns, n_slots: int = N_SLOTS):
    """The fixed slot of a record, from the columns that identify it."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_slots)).cast("int")


def make_slot_map(slot_bytes: pd.DataFrame, n_shards: int) -> pd.DataFrame:
    """Places slot pieces (``slot, piece, pieces, bytes``) on shards, largest first, each on the emptiest shard."""
    ordered = slot_bytes.sort_values(["bytes", "slot", "piece"], ascending=[False, True, True])
    loads = [(0, shard) for shard in range(n_shards)]
    placed = []
    for size in ordered["bytes"]:
        load, shard = heapq.heappop(loads)
        placed.append(shard)
        heapq.heappush(loads, (load + int(size), shard))
    return ordered.assign(shard=placed)[MAP_COLUMNS].reset_index(drop=True)


def rebalance(slot_map: pd.DataFrame, n_shards: int) -> pd.DataFrame:
    """The map edited for ``n_shards`` shards: pieces leave only shards that are over the mean or gone.

    Each such shard gives up its smallest pieces until it is no fuller than the mean; the given
    pieces go to the emptiest shards, largest first. All other pieces stay where they are.
    """
    edited = slot_map.sort_values(["bytes", "slot", "piece"], ascending=[False, True, True]).reset_index(drop=True)
    mean = edited["bytes"].sum() / n_shards
    kept = edited.groupby("shard")["bytes"].cumsum() <= mean
    first = ~edited.duplicated("shard")
    moving = (edited["shard"] >= n_shards) | ~(kept | first)
    loads = edited[~moving].groupby("shard")["bytes"].sum().reindex(range(n_shards), fill_value=0)
    heap = [(int(load), shard) for shard, load in loads.items()]
    heapq.heapify(heap)
    shards = edited["shard"].to_numpy(copy=True)
    for at in np.flatnonzero(moving):
        load, shard = heapq.heappop(heap)
        shards[at] = shard
        heapq.heappush(heap, (load + int(edited["bytes"][at]), shard))
    return edited.assign(shard=shards)


def store_slot_map(spark: SparkSession, slot_map: pd.DataFrame, path: str, version: int) -> None:
    """Adds a version of the map to the table at ``path``; earlier versions stay readable."""
    schema = ", ".join(f"{name} long" for name in MAP_COLUMNS)
    rows = spark.createDataFrame(slot_map[MAP_COLUMNS].astype("int64"), schema)
    rows.coalesce(1).write.mode("errorifexists").parquet(f"{path}/version={version}")


def read_slot_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One version of the map: ``slot, piece, pieces, shard, bytes``."""
    return spark.read.parquet(f"{path}/version={version}")


def _slot_pieces(rows: DataFrame, n_shards: int) -> pd.DataFrame:
    """Bytes of every slot piece; a few thousand rows, whatever the input."""
    totals = rows.groupBy("slot").agg(F.sum("size").alias("bytes")).toPandas().astype("int64")
    piece_bytes = max(1.0, totals["bytes"].sum() / n_shards * PIECE_SHARE)
    totals["pieces"] = np.maximum(1, np.ceil(totals["bytes"] / piece_bytes)).astype("int64")
    whole = totals[totals["pieces"] == 1].assign(piece=0)
    cut = totals[totals["pieces"] > 1]
    if not len(cut):
        return whole
    pieces = rows.sparkSession.createDataFrame(cut[["slot", "pieces"]])
    piece = _piece_of(F.col("row"), F.col("pieces")).alias("piece")
    parts = rows.join(F.broadcast(pieces), "slot").groupBy("slot", piece).agg(F.sum("size").alias("bytes"))
    every = cut.loc[cut.index.repeat(cut["pieces"]), ["slot", "pieces"]]
    every["piece"] = every.groupby("slot").cumcount()
    filled = every.merge(parts.toPandas().astype("int64"), "left", ["slot", "piece"]).fillna({"bytes": 0})
    return pd.concat([whole, filled.astype("int64")], ignore_index=True)


def _piece_of(row, pieces):
    return F.pmod(F.xxhash64(row), pieces).cast("long")


def _identity() -> list:
    """What a record's slot is made from: its id, its text's checksum and its size."""
    return [F.col("doc_id"), F.coalesce(F.crc32("text"), F.lit(0)), text_size()]


def _store_map(documents: DataFrame, n_shards: int, map_path: str, version: int, n_slots: int) -> tuple[DataFrame, DataFrame]:
    """Measures all records, and makes and stores the slot map; returns the records' stored measures and the map."""
    doc_id, checksum, size = _identity()
    rows = documents.select(doc_id, size.alias("size"), checksum.alias("text_crc32"), slot_of(_identity(), n_slots).alias("slot"))
    # Stored once: a row's number and part then stay the same in every later step.
    rows = materialize(
        rows.withColumns({"row": F.monotonically_increasing_id(), "part": F.spark_partition_id()}), "shard-rows"
    )
    spark = documents.sparkSession
    store_slot_map(spark, make_slot_map(_slot_pieces(rows, n_shards), n_shards), map_path, version)
    return rows, read_slot_map(spark, map_path, version)


def _place(rows: DataFrame, slot_map: DataFrame, slot: str, row: str, shard: str) -> DataFrame:
    """Adds the shard of each row, given its slot and number.

    The map has a few thousand rows at any input size: slots, and at most 1 / PIECE_SHARE pieces a shard.
    """
    shards = F.map_from_entries(F.collect_list(F.struct("piece", "shard"))).alias("__shards")
    found = slot_map.groupBy(F.col("slot").alias("__slot"), F.col("pieces").alias("__pieces")).agg(shards)
    placed = rows.join(F.broadcast(found), F.col(slot) == F.col("__slot"))
    piece = _piece_of(F.col(row), F.col("__pieces"))
    return placed.withColumn(shard, F.element_at("__shards", piece).cast("int")).drop("__slot", "__pieces", "__shards")


def assign_shards(
    documents: DataFrame, n_shards: int, map_path: str, version: int = 1, n_slots: int = N_SLOTS
) -> DataFrame:
    """Puts every document in a shard so that shards hold nearly equal bytes, and stores the map used.

    Output, one row per row of ``documents`` (columns doc_id and text): ``doc_id``, ``size`` in
    bytes, ``text_crc32`` (0 for a null text), ``shard``, ``position`` (0, 1, 2 ... within the
    shard) and ``virtual_slot``. Null ids and repeated rows are placed like any others.
    """
    rows, slot_map = _store_map(documents, n_shards, map_path, version, n_slots)
    placed = _place(rows, slot_map, "slot", "row", "shard")
    return _number_in_shards(placed).select(
        "doc_id", "size", "text_crc32", "shard", "position", F.col("slot").alias("virtual_slot")
    )


def add_shards(documents: DataFrame, n_shards: int, map_path: str, version: int = 1, n_slots: int = N_SLOTS) -> DataFrame:
    """``documents`` with a column ``shard`` (see ``assign_shards``); a column of that name is replaced."""
    documents = documents.drop("shard")
    slot, row = free_name(documents, "slot"), free_name(documents, "row")
    _, slot_map = _store_map(documents, n_shards, map_path, version, n_slots)
    numbered = documents.withColumns({slot: slot_of(_identity(), n_slots), row: F.monotonically_increasing_id()})
    return _place(numbered, slot_map, slot, row, "shard").drop(slot, row)


def _number_in_shards(placed: DataFrame) -> DataFrame:
    """Numbers the rows of each shard without gaps: within each input part first, then by the parts' counts."""
    within = Window.partitionBy("part", "shard").orderBy("row")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("part", "shard").agg(F.count(F.lit(1)).alias("rows"))
    offsets = counts.select("part", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    numbered = placed.withColumn("place", F.row_number().over(within) - 1)
    return numbered.join(offsets, ["part", "shard"]).withColumn("position", F.col("offset") + F.col("place"))
