"""Token ids of documents in compressed binary files.

A file holds the ids of consecutive documents in chunks of a fixed number of ids. Each chunk is turned
into byte planes (all lowest bytes, then all second bytes, and so on), and each plane is compressed
with zstandard on its own: the high planes of small ids shrink to almost nothing. At the end stand
the documents with their lengths and an index of the chunks, so that any range can be read alone.

Layout: planes of all chunks; an Arrow stream with doc_id and n_tokens; the index as little-endian
64-bit integers (a row per chunk: where it begins, and the bytes of each plane); then the number of
chunks, the bytes of the Arrow stream and the magic number, 8 bytes each.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tierkit.llm.array_files import open_stored, store_whole
from tierkit.llm.words import slices_by_bytes
from tierkit.session import materialize

END_ID = 2
CHUNK_IDS = 1 << 16
PLANES = 4
FILE_BYTES = 32 << 20  # of text, for each file
MAGIC = int.from_bytes(b"idplanes", "little")
CACHED_PIECES = 800_000
RUN_PIECES = 256  # new words encoded as one text
# White space of any script, or a control character that some call so, after a space.
WIDE_GAP = r" [\s\v\x1c-\x1f\x{85}\p{Z}]"


def _token_bytes(tokenizer) -> np.ndarray:
    """How many bytes of text each id of a byte-level tokenizer stands for; its tokens spell a byte as a character."""
    sizes = np.zeros(max(tokenizer.get_vocab().values(), default=0) + 1, np.int64)
    for token, at in tokenizer.get_vocab(with_added_tokens=False).items():
        sizes[at] = len(token)
    for at, added in tokenizer.get_added_tokens_decoder().items():
        sizes[at] = len(added.content.encode())
    return sizes


class Encoder:
    """Encodes texts with a tokenizer file, remembering the ids of pieces it has seen.

    The tokenizer never joins a character before a space with the space when a word follows, so a text
    may be cut there and its pieces encoded alone. A text with a space before other white space, or with
    a special token spelled out, is encoded whole.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([WIDE_GAP, *added])
        self.token_bytes = _token_bytes(self.tokenizer)
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0
        self.ends = np.zeros(1, np.int64)

    def _keep(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), np.uint32)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.ends = np.concatenate([self.ends, self.used + np.cumsum(lengths)])
        self.used += len(ids)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [encoded.ids for encoded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        """Encodes new pieces: those after a space many at a time, as one text, and all others alone.

        Where a word's ids end in such a text follows from the bytes that each id stands for. If the ids
        do not meet the ends of all words, these are encoded alone too.
        """
        words, others = [], []
        for piece in pieces:
            (words if piece and piece[-1] != " " else others).append(piece)
        if words:
            runs = [" " + " ".join(words[low : low + RUN_PIECES]) for low in range(0, len(words), RUN_PIECES)]
            ids = np.fromiter(chain.from_iterable(self._ids(runs)), np.uint32)
            reached = np.cumsum(self.token_bytes[ids])
            wanted = np.cumsum(pc.binary_length(pa.array(words, pa.large_string())).to_numpy() + 1)
            last = np.searchsorted(reached, wanted)
            if len(ids) and reached[-1] == wanted[-1] and np.array_equal(reached[last], wanted):
                self._add(words)
                self._keep(ids, np.diff(last, prepend=-1))
            else:
                others = words + others
        if others:
            ids = self._ids([piece[:-1] if piece.endswith(" ") else " " + piece for piece in others])
            self._add(others)
            self._keep(np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64))

    def _add(self, pieces: list[str]) -> None:
        self.places.update(zip(pieces, range(len(self.places), len(self.places) + len(pieces))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, an end after each, and how many each text has. A null counts as empty.

        A piece after a space is remembered without it; a text's beginning, or a whole text, with a space behind.
        """
        if len(self.places) > CACHED_PIECES:
            self.forget()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, self.whole)
        nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        parts = pc.split_pattern(pc.if_else(whole, nothing, texts), " ")
        counts, pieces = pc.list_value_length(parts).to_numpy(), parts.flatten()
        first = np.cumsum(counts) - counts
        beginnings = pc.binary_join_element_wise(pc.if_else(whole, texts, pieces.take(pa.array(first))), nothing, space)
        is_first = np.zeros(len(pieces), bool)
        is_first[first] = True
        coded = pc.replace_with_mask(pieces, pa.array(is_first), beginnings).dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        new = list(filterfalse(self.places.__contains__, distinct))
        if new:
            self._learn(new)
        used = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        ends = self.ends[1:][used]
        lengths = ends - self.ends[used]
        totals = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(ends - totals[1:], lengths) + np.arange(totals[-1])]
        bounds = totals[np.concatenate([[0], np.cumsum(counts)]).astype(int)]
        return np.insert(ids, bounds[1:], END_ID), np.diff(bounds) + 1


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str, changed: float) -> Encoder:
    return Encoder(tokenizer_file)


def encoder_of(tokenizer_file: str) -> Encoder:
    """The encoder of a tokenizer file, kept with its pieces for the next tasks of the same worker process."""
    return _encoder(tokenizer_file, os.path.getmtime(tokenizer_file))


def pack_ids(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of one chunk."""
    import zstandard

    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, PLANES).T)
    pack = zstandard.ZstdCompressor(level=1).compress
    return [pack(plane.tobytes()) for plane in planes]


def unpack_ids(planes: list[bytes]) -> np.ndarray:
    """The ids of one chunk."""
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    return np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes], axis=1).reshape(-1).view("<u4")


def write_file(out, encoded: Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]) -> tuple[int, int]:
    """Writes documents given as (doc_ids, ids, lengths) batches; returns how many documents and ids there were."""
    index, documents, waiting, written, total = [], [], np.zeros(0, np.uint32), 0, 0

    def put(chunk):
        nonlocal written
        planes = pack_ids(chunk)
        index.append([written, *map(len, planes)])
        for plane in planes:
            out.write(plane)
            written += len(plane)

    for doc_ids, ids, lengths in encoded:
        documents.append(pa.RecordBatch.from_arrays([doc_ids, pa.array(lengths, pa.int64())], ["doc_id", "n_tokens"]))
        total += len(ids)
        waiting = np.concatenate([waiting, ids])
        full = len(waiting) // CHUNK_IDS * CHUNK_IDS
        for low in range(0, full, CHUNK_IDS):
            put(waiting[low : low + CHUNK_IDS])
        waiting = waiting[full:]
    if len(waiting):
        put(waiting)
    listed = pa.BufferOutputStream()
    with pa.ipc.new_stream(listed, documents[0].schema) as stream:
        for batch in documents:
            stream.write_batch(batch)
    listed = listed.getvalue()
    out.write(listed)
    out.write(np.array(index, "<i8").tobytes())
    out.write(np.array([len(index), len(listed), MAGIC], "<i8").tobytes())
    return sum(len(batch) for batch in documents), total


def read_file(data) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The documents of an open file, each batch with its ids, holding a batch and a chunk in memory."""
    size = data.seek(0, os.SEEK_END) or data.tell()
    data.seek(size - 24)
    n_chunks, listed, magic = np.frombuffer(data.read(24), "<i8")
    if magic != MAGIC:
        raise ValueError("not a file of token ids, or cut short")
    row = 8 * (1 + PLANES)
    data.seek(size - 24 - n_chunks * row - listed)
    documents = pa.ipc.open_stream(data.read(int(listed)))
    index = np.frombuffer(data.read(int(n_chunks * row)), "<i8").reshape(-1, 1 + PLANES)
    waiting, chunk = np.zeros(0, np.uint32), 0
    for batch in documents:
        needed, parts = int(np.sum(batch["n_tokens"].to_numpy())), [waiting]
        held = len(waiting)
        while held < needed:
            data.seek(int(index[chunk][0]))
            parts.append(unpack_ids([data.read(int(n)) for n in index[chunk][1:]]))
            held += len(parts[-1])
            chunk += 1
        waiting = np.concatenate(parts)
        yield batch, waiting[:needed]
        waiting = waiting[needed:]


def write_token_files(documents: DataFrame, tokenizer_file: str, folder: str) -> DataFrame:
    """Encodes every whole text and writes the ids to files in ``folder``, in ascending order of doc_id (nulls first).

    ``tokenizer_file`` must be readable on all executors. Returns one row per file: ``part`` (files in order),
    ``n_documents`` and ``n_ids``. A null text counts as empty and has only the end id.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Rows that share an id, however many, are told apart by their content and number, and so can be spread.
    order = ["doc_id", "__content", "__row"]
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("__content"), F.monotonically_increasing_id().alias("__row"))
    ranged = rows.repartitionByRange(int(size // FILE_BYTES) + 1, *order).sortWithinPartitions(*order)

    def write(batches):
        encoder = encoder_of(tokenizer_file)
        first = next((batch for batch in batches if len(batch)), None)
        if first is None:
            return
        part = TaskContext.get().partitionId()

        def encoded():
            yield first["doc_id"].slice(0, 0), np.zeros(0, np.uint32), np.zeros(0, np.int64)
            for source in ([first], batches):
                for batch in slices_by_bytes(source):
                    yield batch["doc_id"], *encoder.encode(batch["text"])

        with store_whole(folder, f"part-{part:06d}.ids") as out:
            n_documents, n_ids = write_file(out, encoded())
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "n_documents": [n_documents], "n_ids": [n_ids]})

    written = ranged.select("doc_id", "text").mapInArrow(write, "part int, n_documents long, n_ids long")
    return materialize(written, "token-files")


def read_token_files(files: DataFrame, folder: str, doc_id_type: str = "long") -> DataFrame:
    """What the files hold, a row per document: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``."""
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # One small row per file; each is read by its own task.
    placed = materialize(files.select("part", F.coalesce(before, F.lit(0)).alias("begin")), "token-file-starts")

    def read(batches):
        for batch in batches:
            for part, start in zip(batch["part"].to_pylist(), batch["begin"].to_pylist()):
                with open_stored(folder, f"part-{part:06d}.ids") as data:
                    for documents, ids in read_file(data):
                        ends = np.cumsum(documents["n_tokens"].to_numpy())
                        begins = ends - documents["n_tokens"].to_numpy()
                        checks = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(begins, ends)]
                        columns = [documents["doc_id"], pa.array(begins + start, pa.int64()), documents["n_tokens"]]
                        yield pa.RecordBatch.from_arrays(
                            [*columns, pa.array(checks, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"]
                        )
                        start += len(ids)

    spread = placed.repartition(max(1, files.count()), "part")
    return spread.mapInArrow(read, f"doc_id {doc_id_type}, start long, n_tokens long, ids_crc32 long")
