"""Documents packed into training sequences of a fixed number of token ids.

Pieces are placed from the longest to the shortest. Of all open sequences in which a piece fits, it goes to one
that leaves the sum of squares of the numbers of open sequences per remaining gap smallest: gaps that many
sequences have are used up first, so that gaps of all sizes stay on offer. A new sequence is begun only when a
piece fits nowhere.

Pieces are dealt evenly to groups of bounded size, and each group is packed by a task of its own. A group has
thousands of sequences and leaves a few of them partly empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierkit.llm.token_files import encoder_of
from tierkit.llm.words import slices_by_bytes

SEQUENCE_IDS = 1024
GROUP_BYTES = 32 << 20  # of text, whose ids a task holds in memory
ROWS_AT_ONCE = 4096
NOWHERE = 1 << 40


def pack_lengths(lengths: np.ndarray, capacity: int = SEQUENCE_IDS) -> tuple[np.ndarray, np.ndarray]:
    """For pieces of these lengths (1 to ``capacity``) the number of their sequence and their place in it."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_at = np.zeros(capacity + 1, np.int64)  # open sequences by how full they are; full ones are not open
    closed = np.full(capacity + 1, NOWHERE)  # added to the cost of fillings that no sequence has
    numbers: list[list[int]] = [[] for _ in range(capacity + 1)]
    begun = 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        room = capacity - length
        # Moving a sequence from one filling to another changes the sum of squares by twice this, and a constant.
        change = open_at[length:] - open_at[: room + 1] + closed[: room + 1]
        filled = room - int(change[::-1].argmin())  # the fullest of equal ones
        if change[filled] >= NOWHERE // 2:
            filled, number, begun = 0, begun, begun + 1
        else:
            number = numbers[filled].pop()
            open_at[filled] -= 1
            if not open_at[filled]:
                closed[filled] = NOWHERE
        sequence[piece], offset[piece] = number, filled
        filled += length
        if filled < capacity:
            numbers[filled].append(number)
            open_at[filled] += 1
            closed[filled] = 0
    return sequence, offset


def cut_documents(lengths: np.ndarray, capacity: int = SEQUENCE_IDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of documents of these lengths: whose, which, where they begin and end. Only the first may be short of ``capacity``."""
    counts = -(-lengths // capacity)
    owner = np.repeat(np.arange(len(lengths)), counts)
    piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    ends = lengths[owner] - (counts[owner] - 1 - piece) * capacity
    return owner, piece, np.maximum(ends - capacity, 0), ends


def _encode(tokenizer_file: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer_file)
        for batch in slices_by_bytes(batches):
            ids, lengths = encoder.encode(batch["text"])
            owner, piece, starts, ends = cut_documents(lengths, capacity)
            bounds = pa.py_buffer((4 * np.concatenate([[0], np.cumsum(ends - starts)])).astype(np.int32))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"].take(pa.array(owner)),
                    "piece": pa.array(piece, pa.int32()),
                    "start": starts,
                    "length": ends - starts,
                    "ids": pa.Array.from_buffers(pa.binary(), len(owner), [None, bounds, pa.py_buffer(ids.astype("<u4"))]),
                }
            )

    return run


def _pack(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if len(batch)]
        if not held:
            return
        pieces = pa.Table.from_batches(held)
        sequence, offset = pack_lengths(pieces["length"].to_numpy(), capacity)
        first = TaskContext.get().partitionId() << 32
        order = np.lexsort((offset, sequence))
        for low in range(0, len(order), ROWS_AT_ONCE):
            rows = order[low : low + ROWS_AT_ONCE]
            part = pieces.take(pa.array(rows)).combine_chunks().to_batches()[0]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(sequence[rows] + first), pa.array(offset[rows])],
                [*part.schema.names, "sequence_id", "offset"],
            )

    return run


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_IDS) -> DataFrame:
    """The token ids of all whole texts (columns doc_id and text), packed into sequences of up to ``capacity`` ids.

    A document's ids end with an end id, which is all that a null or empty text has. A document longer than a
    sequence is cut into pieces: the last ones are full sequences, the first has the rest. Output, a row per piece:

    - ``piece``: its number in the document; ``start``: ids of the document before it; ``length``;
    - ``ids``: little-endian 32-bit integers;
    - ``sequence_id`` and ``offset``: where it is placed. The rows of a sequence stand together, in order.

    Repeated rows and rows with null ids are packed like others. Pieces are dealt by their place in
    ``documents``, which should be a stored table, so that a repeated task deals them alike.
    ``tokenizer_file`` must be readable on all executors.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = int(size // GROUP_BYTES) + 1
    columns = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    pieces = documents.select("doc_id", "text").mapInArrow(_encode(tokenizer_file, capacity), columns)
    group = F.pmod(F.monotonically_increasing_id(), F.lit(groups)).cast("int")
    dealt = pieces.withColumn("group", group).repartitionById(groups, "group").drop("group")
    return dealt.mapInArrow(_pack(capacity), f"{columns}, sequence_id long, offset long")
