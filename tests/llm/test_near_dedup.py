"""Near-duplicate groups against comparing all pairs of made-up texts."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tradewind.llm import near_dedup
from tradewind.llm.components import connected_components
from tradewind.llm.near_dedup import near_duplicate_groups


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(rows, size, percent):
    sets, group = {i: shingles(t, size) for i, t in rows}, {i: i for i, _ in rows}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "One", "one two", "a b c d e", "A b c d e"]
    for size in (1, 2, 5, 40):
        base = [f"w{rng.randint(0, 3000)}" for _ in range(120)]
        for _ in range(size):
            copy = base[:]
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = f"e{rng.randint(0, 999)}"
            texts.append(" ".join(copy))
    texts += texts[8:14]
    rows = list(enumerate(texts, 3))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component int").repartition(3)
    found = {r[0]: tuple(r[1:]) for r in near_duplicate_groups(docs, shingle=4).collect()}
    assert found == plain_groups(rows, 4, 80)


def test_copies_that_only_their_source_links(spark):
    rng = random.Random(6)
    source = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(600):
        copy = source[:]
        for place in rng.sample(range(4, 196, 4), 5):
            copy[place] = f"e{i}-{place}"
        rows.append((i, " ".join(copy)))
    rows.append((600, " ".join(source)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {r.component_id for r in near_duplicate_groups(docs, shingle=4).collect()} == {0}


def test_many_texts_just_below_the_limit(spark, monkeypatch):
    """Copies too far from their source to be linked with it; a few of them share their changes."""
    monkeypatch.setattr(near_dedup, "FEW", 12)
    rng = random.Random(7)
    source = [f"w{i}" for i in range(150)]
    rows = [(1000, " ".join(source))]
    for i in range(150):
        copy = source[:]
        for place in rng.sample(range(4, 146, 4), rng.randint(4, 6)):
            copy[place] = f"e{i}-{place}"
        if i % 3 == 0:
            copy = copy[: rng.randint(120, 150)]
        rows.append((i, " ".join(copy)))
        if i % 10 == 0:
            for place in rng.sample(range(150), 2):
                copy[place % len(copy)] = "x"
            rows.append((500 + i, " ".join(copy)))
    rows += [(2000 + i, " ".join(source[i : i + 40] + [f"v{i}-{k}" for k in range(60)])) for i in range(0, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r[0]: tuple(r[1:]) for r in near_duplicate_groups(docs, shingle=4).collect()}
    assert found == plain_groups(rows, 4, 80)
    assert 100 < len({component for _, component, _ in found.values()}) < len(rows) - 10


def test_differences_find_every_link():
    """The prefixes of two linked sets' differences from any source share a shingle."""
    rng = np.random.default_rng(3)
    frequent = (np.arange(0, 200, 3, dtype=np.uint64), np.arange(67))
    checked = 0
    for _ in range(4000):
        words = np.arange(rng.integers(5, 200), dtype=np.uint64)
        source = words[rng.random(len(words)) < rng.choice([0.2, 0.6, 0.9, 1.0])]
        x = words[rng.random(len(words)) < rng.choice([0.5, 0.8, 0.9, 0.95])]
        y = np.setxor1d(x, rng.choice(300, rng.integers(0, 12), replace=False).astype(np.uint64))
        shared = len(np.intersect1d(x, y))
        if not len(source) or not shared or 100 * shared < 80 * (len(x) + len(y) - shared):
            continue
        light, heavy = sorted((near_dedup.differences(s, source, 80, frequent) for s in (x, y)), key=lambda d: d[3])
        if heavy[3] > heavy[4] and light[3] > 0:
            checked += 1
            assert set(light[0][: light[1]]) & set(heavy[0][: heavy[2]])
    assert checked > 300


def test_shingles_of_all_texts_are_counted(spark):
    docs = spark.range(0, 25_000, numPartitions=3).selectExpr("id AS doc", "concat('a b c ', id % 5000, ' ', id) AS text")
    counts = near_dedup._shingle_counts(docs, 4)
    assert counts.sum() == 50_000
    codes = near_dedup._sets(pa.array([f"a b c {i}" for i in range(5000)]), 4)
    assert near_dedup._times(np.concatenate(codes), near_dedup._ranges(counts)).min() >= 5


def test_linked_sets_share_enough_of_their_rarest(spark):
    rng = np.random.default_rng(8)
    ranges = (np.arange(0, 2000, 7, dtype=np.uint64), rng.integers(0, 50, 286))
    found = []
    for percent in (5, 50, 80, 95) * 200:
        x = np.sort(rng.choice(2000, rng.integers(1, 400), replace=False).astype(np.uint64))
        y = np.setxor1d(x, rng.choice(2000, rng.integers(0, 1 + len(x) // 4), replace=False).astype(np.uint64))
        shared = len(np.intersect1d(x, y))
        if shared and 100 * shared >= percent * (len(x) + len(y) - shared):
            own = [near_dedup.rarest(np.zeros(len(s), np.int64), s, percent, ranges)[1] for s in (x, y)]
            found.append((percent, min(len(x), len(y)), max(len(x), len(y)), len(np.intersect1d(*own))))
    assert len(found) > 300
    sizes = spark.createDataFrame(found, "percent int, small int, large int, shared int")
    for percent in (5, 50, 80, 95):
        some = sizes.where(F.col("percent") == percent)
        assert some.where(F.col("shared") < near_dedup.least_shared(F.col("small"), percent)).count() == 0
        assert some.where(F.col("shared") < near_dedup.least_shared(F.col("large") * percent / 100, percent)).count() == 0


def test_texts_with_only_a_phrase_in_common_are_left_out(spark):
    # Texts 0 to 199 share 3 shingles of 400 with others, too few for a link; 500 and 501 share 50.
    rows = [(i, 400, code) for i in range(200) for code in range(3)] + [(i, 400, code) for i in (500, 501) for code in range(50)]
    shared = near_dedup._with_source(spark.createDataFrame(rows, "doc long, n_shingles long, code long"), 80)
    assert {r.doc for r in shared.collect()} == {500, 501}


def test_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "other")], "doc_id long, text string")
    assert near_duplicate_groups(docs).count() == 3
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = dict(map(tuple, connected_components(links).collect()))
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
