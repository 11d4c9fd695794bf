"""Digests and proofs against trees built in plain Python."""

import hashlib
import random
import zlib

from pyspark.sql import functions as F

from tradewind.llm import merkle_manifest as mm


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return sha(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def climb(nodes):
    """The last node above some nodes, and each node's steps to it."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place - place % 8 : place - place % 8 + 8]
            proofs[i].append(("".join(run[: place % 8]), "".join(run[place % 8 + 1 :])))
            at[i] = place // 8
        nodes = [sha(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def expected(rows):
    """(id, leaf, subroot, root, proof) of rows whose first field is the id and third the tree."""
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(*row), row[0]))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    done = [climb([r[2] for r in sorted(trees[n], key=lambda r: r[:3])]) for n in names]
    root, above = climb([top for top, _ in done])
    return [(r[3], r[2], top, root, proof + rest) for n, (top, proofs), rest in zip(names, done, above)
            for r, proof in zip(sorted(trees[n], key=lambda r: r[:3]), proofs)]


def made_up_rows():
    rng = random.Random(2)
    sizes = {"en": 600, None: 65, "de": 64, "é": 9, "z": 8, "": 1, "Z": 1, "fr": 2, "it": 513, "ja": 1}
    rows = [(0, f"s{rng.randint(0, 5)}", lang, rng.randint(0, 9), rng.choice(["Aé", "b: c", "", None, "x" * 3000])) for lang, n in sizes.items() for _ in range(n)]
    ids = rng.sample(range(10**9), len(rows))
    rows = [(i, *row[1:]) for i, row in zip(ids, rows)]
    return rows + rows[:5] + [(None, None, None, None, None), (None, "s", "en", 1, "t"), (None, "s", "en", 1, "t")]


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def test_proofs_match_plain_python(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA + ", rank int, digest string").repartition(5)
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    found = mm.manifest(docs, mm.leaf_digest(*fields), "doc_id", "lang").withColumn("again", mm.folded(F.col("leaf"), F.col("proof"))).collect()
    assert all(r.again == r.root for r in found)
    order = repr
    assert sorted([(r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found], key=order) == sorted(expected(rows), key=order)


def test_small_and_empty_tables(spark):
    for rows in ([], [(7, None, None, None, "A")], [(7, None, "en", None, "A"), (8, None, "de", None, "A")]):
        docs = spark.createDataFrame(rows, SCHEMA)
        found = mm.manifest(docs, mm.leaf_digest(*docs), "doc_id", "lang").collect()
        assert sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found) == sorted(expected(rows) if rows else [])


def test_changed_documents_are_found(spark, small):
    found = mm.manifest_proofs(spark, small).collect()
    docs = {r.doc_id: tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()}
    steps = {i: proof for i, *_, proof in expected(list(docs.values()))}
    assert len(found) == len(docs)
    for r in found:
        text = docs[r.doc_id][4] or ""
        changed = zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in text)
        assert r.verified == (not changed) == (r.folded_root == r.root)
        assert r.proof_sha256 == sha(*(left + right for left, right in steps[r.doc_id]))
