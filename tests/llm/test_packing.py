"""Packing into sequences: laws of the result, and an exact round trip. All texts are made up for the tests."""

import os

import numpy as np
import pytest

from tierkit.llm import packing
from tierkit.llm.packing import cut_documents, pack_documents, pack_lengths
from tierkit.llm.token_files import END_ID


def assert_packed(sequence, offset, length, capacity):
    order = np.lexsort((offset, sequence))
    sequence, offset, length = sequence[order], offset[order], length[order]
    same = sequence[1:] == sequence[:-1]
    assert (offset[1:] == np.where(same, offset[:-1] + length[:-1], 0)).all() and offset[0] == 0
    assert (offset + length).max() <= capacity


def test_little_room_is_left():
    rng = np.random.default_rng(1)
    for high in (30, 300, 1024):
        lengths = rng.integers(1, high + 1, 5000)
        sequence, offset = pack_lengths(lengths)
        assert_packed(sequence, offset, lengths, 1024)
        # Long pieces alone cannot share sequences, so the bound counts those over half, too.
        least = max(-(-lengths.sum() // 1024), (lengths > 512).sum())
        assert len(np.unique(sequence)) <= 1.02 * least + 1


def test_common_gaps_are_used_first():
    # After 6, 6 and 5 of 10, a piece of 3 fits all; two sequences have a gap of 4.
    sequence, _ = pack_lengths(np.array([6, 6, 5, 3]), 10)
    assert sequence[3] in (0, 1)
    assert pack_lengths(np.array([10, 4, 6, 10]), 10)[0].tolist() == [0, 2, 2, 1]


def test_documents_are_cut_from_the_end():
    owner, piece, starts, ends = cut_documents(np.array([1, 10, 25, 20]), 10)
    rows = list(zip(*(column.tolist() for column in (owner, piece, starts, ends))))
    assert rows == [(0, 0, 0, 1), (1, 0, 0, 10), (2, 0, 0, 5), (2, 1, 5, 15), (2, 2, 15, 25), (3, 0, 0, 10), (3, 1, 10, 20)]


@pytest.mark.parametrize("group_bytes", [20_000, 1 << 30])
def test_round_trip(spark, monkeypatch, group_bytes):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "GROUP_BYTES", group_bytes)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = [None, "", "a <|endoftext|> b", "é" * 3000, "word " * 9000] + ["some more words " * (i % 90) for i in range(300)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [(None, "no id", "y")], "doc_id long, text string, piece string").repartition(3)
    found = pack_documents(docs, file).toPandas()
    assert_packed(found.sequence_id.to_numpy(), found.offset.to_numpy(), found.length.to_numpy(), 1024)
    assert len(found[found.doc_id.isna()]) == 1
    for doc_id, pieces in found.dropna(subset="doc_id").groupby("doc_id"):
        pieces = pieces.sort_values("piece")
        ids = np.frombuffer(b"".join(pieces.ids), "<u4").tolist()
        assert ids == tokenizer.encode(texts[int(doc_id)] or "", add_special_tokens=False).ids + [END_ID]
        assert pieces.piece.tolist() == list(range(len(pieces))) and (pieces.length[1:] == 1024).all()
        assert pieces.start.tolist() == [0, *np.cumsum(pieces.length)[:-1]]
    assert found.doc_id.nunique() == len(texts)
    assert pack_documents(docs.limit(0), file).collect() == []


def test_repeated_rows(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, "same text")] * 50, "doc_id long, text string")
    found = pack_documents(docs, file).collect()
    assert len(found) == 50 and len({row.sequence_id for row in found}) == 1
