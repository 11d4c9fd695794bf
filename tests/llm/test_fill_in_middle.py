"""Rearranged texts against a regular expression, and their way back."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tradewind.llm import fill_in_middle as fim


def expected(name, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if name is None else name}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return n, form, len(prefix), len(middle), output


def made_up_texts():
    rng = random.Random(3)
    passage = " ".join("".join(rng.choices("abcdeXYZ", k=rng.randint(1, 9))) for _ in range(800))
    parts = ["word", "Énd", " ", "\n", "😀", "x1y", "...", "<", "P>", "ß", "a" * 5000, "é" * 3000, passage]
    texts = ["".join(rng.choices(parts, weights=[9] * 10 + [1, 1, 2], k=rng.randint(1, 40))) for _ in range(300)]
    return [None, "", "a", "é", "a" * 300_000, "😀" * 50_000, "see <M> here", "\x00\r\n", *texts, *texts[:20]]


def test_matches_the_pattern_and_restores(spark):
    texts = made_up_texts()
    rows = [(i, t, "extra", 7) for i, t in enumerate(texts)] + [(None, "no id here", "extra", 7), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n int").repartition(3)
    found = fim.fill_in_middle(docs).withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    text_of = {r[0]: r[1] for r in rows[: len(texts)]}
    for r in found:
        if r.doc_id is not None:
            assert tuple(r)[1:6] == expected(r.doc_id, text_of[r.doc_id]), r.doc_id
            assert r.back == (text_of[r.doc_id] or "")
    assert sorted(r.back for r in found if r.doc_id is None) == ["", "no id here"]
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_a_small_memory_gives_the_same(spark, monkeypatch):
    texts = [t or "" for t in made_up_texts()]
    column = fim.pa.array(texts)
    monkeypatch.setattr(fim, "REMEMBERED", 1000)
    memory = fim.ChunkMemory()
    for part in fim.text_slices(column, 20_000):
        index = fim.UnitIndex(part, memory)
        assert index.counts.tolist() == [len(re.findall(r"[A-Za-z]+|[^A-Za-z]", t, re.S)) for t in texts[part.rows()]]


def test_equal_passages_give_equal_chunks():
    rng = random.Random(5)
    passage = "".join(rng.choices("abcdef ", k=5000)).encode()
    chunks = []
    for start in (b"one two ", b"something else stands before it "):
        data = fim.np.frombuffer(start + passage, fim.np.uint8)
        edges = fim.chunk_edges(data, fim.np.array([0, len(data)]))
        chunks.append({data[a:b].tobytes() for a, b in zip(edges, edges[1:])})
    assert len(chunks[0] & chunks[1]) >= len(chunks[0]) - 2 > 5
