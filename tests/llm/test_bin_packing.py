"""Packed pieces put together again, and the plan against trying every combination."""

import itertools
import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tradewind.llm import bin_packing


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_restore_every_document(spark):
    rng = random.Random(8)
    texts = [None, "", "a", "x" * 3000, "<|endoftext|> mid\x1cdle x", "one " * 127, "one " * 128, "one " * 255, "énd! " * 700]
    texts += [" ".join(rng.choice(["Word", "other.", "énd!", "12", "it's"]) for _ in range(rng.randint(1, 200))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 0, 1) for i, t in enumerate(texts)], "doc_id int, text string, start int, task int").repartition(3)
    pieces = bin_packing.pack_whole(docs, tokenizer_path(), length=128).collect()
    reference = Tokenizer.from_file(tokenizer_path())
    own, sequences = {}, {}
    for p in pieces:
        own.setdefault(p.doc_id, []).append(p)
        sequences.setdefault(p.sequence_id, []).append(p)
    assert set(own) == set(range(len(texts)))
    for i, parts in own.items():
        ids = np.array(reference.encode(texts[i] or "", add_special_tokens=False).ids + [0], "<u4")
        for k, p in enumerate(sorted(parts, key=lambda p: p.piece)):
            part = ids[128 * k : 128 * k + 128]
            assert (p.piece, p.start, p.length, p.ids_crc32) == (k, 128 * k, len(part), zlib.crc32(part.tobytes()))
        assert len(parts) == -(-len(ids) // 128)
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 128
    bins = []  # first fit, longest piece first
    for size in sorted((p.length for p in pieces), reverse=True):
        i = next((i for i, room in enumerate(bins) if room >= size), len(bins))
        bins[i:i + 1] = [(bins[i] if i < len(bins) else 128) - size]
    assert len(sequences) <= len(bins)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "same text")] * 50 + [(7, None)] * 2, "doc_id long, text string")
    pieces = bin_packing.pack_whole(docs, tokenizer_path(), length=9).collect()
    assert len(pieces) == 52 and len({(p.sequence_id, p.offset) for p in pieces}) == 52
    assert len({p.sequence_id for p in pieces}) == 17
    assert bin_packing.pack_whole(docs.limit(0), tokenizer_path()).count() == 0


def test_fullest_combination_against_all():
    rng = random.Random(6)
    for _ in range(200):
        capacity = rng.randint(0, 40)
        pieces = [rng.randint(1, 20) for _ in range(rng.randint(0, 8))]
        sums = {sum(c) for k in range(len(pieces) + 1) for c in itertools.combinations(pieces, k)}
        counts = np.bincount(pieces, minlength=50)
        used = bin_packing.fullest(counts, capacity)
        assert all(n <= counts[size] for size, n in used.items())
        assert sum(size * n for size, n in used.items()) == max(s for s in sums if s <= capacity)


def test_plan_uses_every_piece_and_stays_small():
    counts = np.zeros(2049, np.int64)
    counts[1:] = np.random.default_rng(1).integers(0, 10**9, 2048)
    steps = bin_packing.plan(counts)
    assert len(steps) < 8000
    assert all(sum(size * n for size, n in used.items()) <= 2048 for _, used in steps)
    assert [sum(t * used.get(size, 0) for t, used in steps) for size in (1, 700, 2048)] == [counts[size] for size in (1, 700, 2048)]
    fewest = max(-(-int((counts * np.arange(2049)).sum()) // 2048), int(counts[1025:].sum()))
    assert sum(t for t, _ in steps) <= fewest * 1.01


def test_plan_against_best_fit():
    for seed in range(8):
        counts = np.random.default_rng(seed).integers(0, 20, 513)
        counts[0] = 0
        room, fitted = np.zeros(513, np.int64), 0  # bins by the room left in them
        for size in np.repeat(np.arange(513), counts)[::-1].tolist():
            fits = np.flatnonzero(room[size:])
            left = size + int(fits[0]) if len(fits) else 512
            room[left] -= bool(len(fits))
            fitted += not len(fits)
            room[left - size] += 1
        assert sum(times for times, _ in bin_packing.plan(counts)) <= fitted * 1.002
