"""Encodings against trying every segmentation, and exact round trips, in chunks and whole."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tradewind.llm import piece_codec
from tradewind.llm.rolling import text_slices


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def total(pieces, text, ids):
    """Score of a segmentation, read off its ids."""
    assert pieces.decode(np.array(ids, int)) == text.encode()
    return float(pieces.score[ids].sum())


def best(pieces, text):
    """The best score by recursion over all segmentations."""
    raw, found = text.encode(), {len(text.encode()): 0.0}
    scores = {t: s for t, s in zip(pieces.text, pieces.score) if t}
    for at in range(len(raw) - 1, -1, -1):
        found[at] = max(scores.get(raw[at : at + n], pieces.byte_score if n == 1 else -1e9) + found[at + n]
                        for n in range(1, min(pieces.longest, len(raw) - at) + 1))
    return found[0]


def made_up_texts():
    rng = random.Random(6)
    parts = ["the", " the", "  ", "\n", "representation", "é", "😀", "▁", "ing", "=====", " ", "x", "\t", "日本"]
    return [None, "", " ", "\n", *("".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(60)), "ab" * 300, " " * 200]


def test_best_segmentation(path):
    pieces = piece_codec.Pieces(path)
    texts = made_up_texts()
    for part in text_slices(pa.array(texts), 500):
        ids, edges = pieces.encode(part)
        for i in range(part.size):
            text = texts[part.first + i] or ""
            assert total(pieces, text, ids[edges[i] : edges[i + 1]]) == pytest.approx(best(pieces, text))


def test_chunks_give_the_same_score(spark, path, monkeypatch):
    monkeypatch.setattr(piece_codec, "CHUNK", 40)
    pieces, texts = piece_codec.Pieces(path), made_up_texts()
    texts += texts[-5:]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, chunk int")
    found = {r.doc_id: r for r in piece_codec.decode(piece_codec.encode(docs, path), path).collect()}
    assert len(found) == len(texts)
    for i, row in found.items():
        text = texts[i] or ""
        assert row.text == text
        assert total(pieces, text, list(row.ids)) == pytest.approx(best(pieces, text))


def test_round_trips_of_short_and_long_texts(spark, path, monkeypatch):
    monkeypatch.setattr(piece_codec, "CHUNK", 100)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_pieces string")
    ids = {r.doc_id: list(r.ids) for r in piece_codec.encode(docs, path).collect()}
    found = {r.doc_id: tuple(r)[1:] for r in piece_codec.round_trips(docs, path).collect()}
    assert found == {i: (len(ids[i]), zlib.crc32(np.array(ids[i], "<u4").tobytes()), len(t or ""), hashlib.sha256((t or "").encode()).hexdigest())
                     for i, t in enumerate(texts)}


def test_empty_table(spark, path):
    assert piece_codec.encode(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
