"""Passage and string removal against brute force over small made-up texts."""

import random

import numpy as np
import pytest

from tradewind.llm import repeats, rolling, substring_dedup, suffix_dedup


def test_long_texts_are_winnowed_in_ranges(monkeypatch):
    grams = np.random.default_rng(1).integers(0, 40, 5000, dtype=np.uint64) << np.uint64(40)
    whole = rolling.winnow(grams, 30)
    assert all(whole[i] == i + np.argmin(grams[i : i + 30]) for i in range(len(whole)))
    monkeypatch.setattr(rolling, "WINNOWED", 64)
    assert (rolling.winnow(grams, 30) == whole).all()


def made_up_texts(seed):
    """Texts that share passages: copies, edits, repeats within one text, odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abé") for _ in range(rng.randint(1, 3)))
    passages = [" ".join(word() for _ in range(rng.randint(5, 40))) for _ in range(6)]
    texts = [None, "", "   \n", "x" * 300, "ab" * 200]
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.6 else word() for _ in range(rng.randint(1, 8))]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    texts += texts[5:9]
    return [(i, t) for i, t in enumerate(texts)]


def passages_removed(rows, size):
    first, words = {}, {i: (t or "").encode().split() for i, t in rows}
    for i in sorted(words):
        for j in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][j : j + size]), i)
    out = {}
    for i, w in words.items():
        gone = {k for j in range(len(w) - size + 1) if first[tuple(w[j : j + size])] < i for k in range(j, j + size)}
        out[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    return out


def strings_removed(rows, size):
    raw, count = {i: (t or "").encode() for i, t in rows}, {}
    for b in raw.values():
        for j in range(len(b) - size + 1):
            count[b[j : j + size]] = count.get(b[j : j + size], 0) + 1
    out = {}
    for i, b in raw.items():
        gone = {k for j in range(len(b) - size + 1) if count[b[j : j + size]] > 1 for k in range(j, j + size)}
        out[i] = (len(b), len(gone), sum(k - 1 not in gone for k in gone), bytes(x for k, x in enumerate(b) if k not in gone))
    return out


@pytest.mark.parametrize("busy", [1, 16])
def test_passages_match_brute_force(spark, monkeypatch, busy):
    monkeypatch.setattr(repeats, "BUSY", busy)
    rows = made_up_texts(1)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r[0]: tuple(r[1:]) for r in substring_dedup.drop_repeated_passages(docs, min_words=8).collect()}
    assert found == passages_removed(rows, 8)
    assert sum(v[1] for v in found.values()) > 50


@pytest.mark.parametrize("busy", [1, 16])
def test_strings_match_brute_force(spark, monkeypatch, busy):
    monkeypatch.setattr(suffix_dedup, "BUSY", busy)
    monkeypatch.setattr(repeats, "BUSY", busy)
    rows = made_up_texts(2)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r[0]: (*r[1:4], bytes(r[4])) for r in suffix_dedup.drop_repeated_strings(docs, min_bytes=20).collect()}
    assert found == strings_removed(rows, 20)


def test_repeated_ids_and_clashing_columns(spark):
    text = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(5, text, 1, "k"), (5, text, 2, "k"), (None, "other words", 3, "k")],
                                 "doc_id long, text string, start int, key string")
    rows = substring_dedup.drop_repeated_passages(docs, min_words=10).collect()
    assert sorted((r.doc_id or -1, r.n_removed) for r in rows) == [(-1, 0), (5, 0), (5, 0)]
    both = suffix_dedup.drop_repeated_strings(docs, min_bytes=20).collect()
    assert [r.n_removed for r in both if r.doc_id == 5] == [len(text)] * 2


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert substring_dedup.drop_repeated_passages(docs).count() == 0
    assert suffix_dedup.drop_repeated_strings(docs).count() == 0
