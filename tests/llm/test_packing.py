"""Packed pieces put together again, and the plan against trying every cut."""

import itertools
import os
import random
import subprocess
import sys
import zlib

import numpy as np
from tokenizers import Tokenizer

from tradewind.llm import packing


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_restore_every_document(spark, monkeypatch):
    monkeypatch.setattr(packing, "STRETCH", 900)
    rng = random.Random(4)
    texts = [None, "", "a", "x" * 900, "<|endoftext|> mid\x1cdle x", "No sentence ends here " * 60]
    texts += [" ".join(rng.choice(["Word", "other.", "énd!", "12", "it's"]) for _ in range(rng.randint(1, 300))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(3)
    pieces = packing.pack(docs, tokenizer_path(), length=128).collect()
    reference = Tokenizer.from_file(tokenizer_path())
    own, sequences = {}, {}
    for p in pieces:
        own.setdefault(p.doc_id, []).append(p)
        sequences.setdefault(p.sequence_id, []).append(p)
    assert set(own) == set(range(len(texts)))
    for i, parts in own.items():
        ids = np.array(reference.encode(texts[i] or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for p in sorted(parts, key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    total = padded = 0
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert 0 < at <= 128
        total, padded = total + at, padded + (0 if at & (at - 1) == 0 else 128 - at)
    assert padded < 0.12 * total


def test_plan_is_the_cheapest():
    rng = random.Random(1)
    for _ in range(60):
        places = np.array([0, *sorted(rng.sample(range(1, 40), 8))])
        costs = np.array([0, *(rng.choice([0, 3, 9]) for _ in range(8))])
        if np.diff(places).max() > 15:
            continue

        def price(cuts):
            edges = [0, *cuts]
            if any(places[b] - places[a] > 15 for a, b in itertools.pairwise(edges)):
                return 1e9
            return sum(15 - places[b] + places[a] + costs[b] for a, b in itertools.pairwise(edges))

        inner = range(1, 8)
        best = min(price([*c, 8]) for n in range(8) for c in itertools.combinations(inner, n))
        assert price(packing.plan_cuts(places, costs, 15, True)) == best


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path()).count() == 0


def test_tokenizer_starts_no_threads():
    """Each thread would keep memory of its own in every worker process."""
    script = """
import os, sys
import pyarrow as pa
from tradewind.llm.packing import WordTokens
from tradewind.llm.rolling import text_slices
tokens = WordTokens(sys.argv[1])
before = len(os.listdir("/proc/self/task"))
for texts in text_slices(pa.array([" ".join(f"w{i}" for i in range(20000))])):
    assert sum(len(ids) for ids, _ in tokens.encode(texts)) > 20000
print(len(os.listdir("/proc/self/task")) - before)
"""
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"}
    env["PYTHONPATH"] = os.pathsep.join(p for p in sys.path if p)
    found = subprocess.run([sys.executable, "-c", script, tokenizer_path()], env=env, capture_output=True, text=True, check=True)
    assert int(found.stdout) == 0
