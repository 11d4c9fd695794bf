"""Fingerprints of made-up texts, and the order in which documents follow each other."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from tradewind.llm.lexicon_fingerprint import (LEAST_SHARE, MOST_SHARE, PARTS, Subsets, compare_with_edits, fingerprints, lexicon,
                                               likeness)
from tradewind.llm.rolling import text_slices


def hashed(words):
    return next(text_slices(pa.array([" ".join(words)]))).words().hash


def test_parts_are_equal_where_the_terms_of_a_subset_are(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    texts = ["common " + " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 300]))) for _ in range(300)]
    texts += [t.replace("w1", "W1", 1) + " common" for t in texts[:20]] + [" ".join(t.split()[:-1]) for t in texts[:40]] + ["only unknown", "", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    terms = [set((t or "").lower().split()) for t in texts]
    counts = Counter(w for t in terms for w in t)
    band = {w for w, n in counts.items() if max(2, LEAST_SHARE * len(texts)) <= n <= max(2, MOST_SHARE * len(texts))}
    known = lexicon(docs.repartition(3))
    assert set(known.tolist()) == set(hashed(sorted(band)).tolist())

    every = sorted(counts)
    place, part = Subsets(hashed(every)).of(np.arange(len(every)))
    subsets = [set() for _ in PARTS]
    for w, i in zip(place, part):
        subsets[i].add(every[w])
    assert subsets[0] == set(every)
    kept = [t & band or t for t in terms]
    found = fingerprints(pa.array(texts, pa.string()), known, Subsets(known))
    n_sets = n_hashes = 0
    for i, subset in enumerate(subsets):
        chosen = [frozenset(t & subset) for t in kept]
        number = {}
        assert all(number.setdefault(c, f) == f for c, f in zip(chosen, found[:, i].tolist()))
        assert number.get(frozenset(), 0) == 0 and all(f > 0 for c, f in number.items() if c)
        n_sets, n_hashes = n_sets + len(number), n_hashes + len(set(number.values()))
    assert n_hashes > 0.99 * n_sets  # parts have 16 bits, so a few sets share a hash


def test_likeness_estimates_the_share_of_common_terms():
    rng = random.Random(6)
    words = [f"w{i}" for i in range(20000)]
    known = np.sort(hashed(words))
    for common, changed in ((100, 0), (900, 100), (50, 50), (1000, 1000), (30, 270), (0, 200)):
        pairs = [rng.sample(words, common + changed) for _ in range(100)]
        one, other = ([" ".join(p[:common] + p[common + side :: 2]) for p in pairs] for side in (0, 1))
        near = likeness(*(fingerprints(pa.array(t), known, Subsets(known)) for t in (one, other)))
        assert abs(near.mean() - common / (common + changed)) < 0.06


def test_edits_and_following_documents(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(4000)]
    texts = [None, "", "é", "a b", "same text here now", "same text here now"]
    texts += [" ".join(rng.sample(words, 60)) for _ in range(60)]
    ids = rng.sample(range(1000), len(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, following string")
    found = {r.doc_id: r for r in compare_with_edits(docs.repartition(3)).collect()}
    order, text = sorted(ids), dict(zip(ids, texts))
    assert sorted(found) == order
    for at, i in enumerate(order):
        own, following = text[i] or "", text[order[(at + 1) % len(order)]] or ""
        half = len(own) // 2
        edited = own[: len(own) - half] + following[:half]
        assert found[i].n_chars == len(own)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if edited == own:
            assert found[i].near_edited == 1
    long = [r for r in found.values() if r.n_chars > 100]
    assert sum(r.near_edited for r in long) / len(long) > 0.2 + sum(r.near_next for r in long) / len(long)
    assert found[ids[4]].fingerprint == found[ids[5]].fingerprint
    assert len({r.fingerprint for r in long}) == len(long)


def test_missing_ids_and_small_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (3, None)], "doc_id long, text string")
    assert compare_with_edits(docs).count() == 3
    assert compare_with_edits(docs.limit(1)).first().near_next == 1
    assert compare_with_edits(docs.limit(0)).count() == 0
