"""Token files against the tokenizer itself, and exact round trips. All texts are made up for the tests."""

import io
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tierkit.llm.token_files import CHUNK_IDS, END_ID, Encoder, pack_ids, read_file, read_token_files, unpack_ids, write_file, write_token_files
from tierkit.session import new_work_dir

TEXTS = [
    "It's a test, isn't it?  Two gaps.", " starts with a gap", "ends with one ", "tab\t and line\n breaks\n\n here", "", None,
    "naïve café 123 4567 <|endoftext|> ###$$$", "a b  c 　d", "x \x1c y", "a <|endoftext|> b", "<|endoftext|>", "end<|endoftext|>", "a <|endoftext| > b", "word " * 3000, "ÉTÉ l'été qu'il\r\n", "é" * 5000, " ", "   ", "a  ",
]


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [END_ID] for t in texts]


def test_pieces_give_the_same_ids():
    encoder = Encoder(tokenizer_file())
    for _ in range(2):
        ids, lengths = encoder.encode(pa.array(TEXTS))
        assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == plain_ids(TEXTS)


def test_pieces_are_encoded_alone_where_bytes_do_not_tell_them_apart():
    encoder = Encoder(tokenizer_file())
    encoder.token_bytes[:] = 1
    ids, _ = encoder.encode(pa.array(TEXTS))
    assert ids.tolist() == sum(plain_ids(TEXTS), [])


@pytest.mark.parametrize("high", [1, 50_000, 2**32 - 1])
def test_planes_round_trip(high):
    ids = np.random.default_rng(1).integers(0, high, 1001, dtype=np.uint32)
    assert (unpack_ids(pack_ids(ids)) == ids).all()


def test_file_round_trip():
    rng = np.random.default_rng(2)
    batches = []
    for size in (3, 0, 5):
        lengths = rng.integers(1, CHUNK_IDS, size)
        batches.append((pa.array(range(size), pa.int64()), rng.integers(0, 50_000, lengths.sum(), dtype=np.uint32), lengths))
    file = io.BytesIO()
    assert write_file(file, iter(batches)) == (8, sum(len(ids) for _, ids, _ in batches))
    for (documents, found), (_, ids, lengths) in zip(read_file(file), batches, strict=True):
        assert (found == ids).all() and documents["n_tokens"].to_pylist() == lengths.tolist()


def test_documents_come_back_in_order(spark, monkeypatch):
    monkeypatch.setattr("tierkit.llm.token_files.FILE_BYTES", 5000)
    rows = [(100 - i, t) for i, t in enumerate(TEXTS)] + [(None, "no id")] + [(7, "same")] * 40
    folder = new_work_dir(spark, "ids")
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    files = write_token_files(docs, tokenizer_file(), folder)
    assert files.count() > 2
    found = sorted(read_token_files(files, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    start = 0
    for row in found:
        assert row.start == start
        start += row.n_tokens
    ids = {i: plain_ids([t])[0] for i, t in rows}
    assert all((r.n_tokens, r.ids_crc32) == (len(ids[r.doc_id]), zlib.crc32(np.array(ids[r.doc_id], "<u4").tobytes())) for r in found)


def test_no_rows(spark):
    folder = new_work_dir(spark, "ids")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(write_token_files(docs, tokenizer_file(), folder), folder).collect() == []
