"""The network's gradient against differences, base scores against plain counts, and held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tradewind.llm import recurrent_lm as lm


def test_gradient_matches_differences():
    rng = np.random.Generator(np.random.PCG64(1))
    flat = lm.initial_weights(rng.integers(1, 50, lm.UNITS)).astype(np.float64)
    sizes = np.array([5, 3, 9, 4])
    units = rng.integers(0, lm.UNITS, sizes.sum())
    seen, fresh, wanted, real, _ = next(lm.windows(units, sizes))
    start = np.zeros((lm.HIDDEN, seen.shape[1]))

    def loss(values):
        net = lm.Network(values)
        hidden, _ = net.states(seen, fresh, start)
        return -net.log_chances(hidden.transpose(1, 0, 2)[:, real], wanted[real])[0].sum()

    slope, _ = lm.Network(flat).gradient(seen, fresh, wanted, real, start)
    for place in rng.choice(np.flatnonzero(np.abs(slope) > 1e-3), 40, replace=False):
        moved = [flat.copy(), flat.copy()]
        moved[0][place] += 1e-2
        moved[1][place] -= 1e-2
        assert (loss(moved[0]) - loss(moved[1])) / 2e-2 == pytest.approx(slope[place], rel=0.05, abs=1e-3)


def test_size_of_model_and_updates():
    sizes = np.full(2000, 40)
    assert (lm.HIDDEN, lm.ROUNDS) == (24, 3)
    assert max(real.sum() for _, _, _, real, _ in lm.windows(np.zeros(sizes.sum(), np.int64), sizes)) == 2048


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(lm, "HEAD", 300)
    rng = random.Random(8)
    tongues = [[f"{end}{i}{end}" for i in range(300)] for end in ("ab", "cd", "ef")]
    texts = [None, "", "Never-seen WORDS"] + [" ".join(rng.choices(rng.choice(tongues), k=rng.randint(5, 80))) for _ in range(900)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, word int").repartition(2)
    found = {r.doc_id: r for r in lm.score_documents(docs).collect()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, own in tokens.items() if not held[i] for w in own)
    total = sum(counts.values())
    for i, own in tokens.items():
        row = found[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held[i], len(own), sum(w in counts for w in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own), abs=1e-6)
    test = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in test) > sum(r.base_score for r in test) * 0.95


def test_small_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    assert lm.score_documents(docs).count() == 2
    assert lm.score_documents(docs.limit(0)).count() == 0
