"""Groups of near-duplicate documents, by a forest of sorted MinHash signatures.

Two documents are linked if their sets of ``shingle``-word sequences have a Jaccard
similarity of ``percent`` per cent or more; linked documents form groups.

Documents with equal sets are one node from the start.  Each node gets ``TREES`` signatures
of ``DEPTH`` MinHash values.  Every tree sorts the nodes by their signature, so similar
nodes come to stand side by side, and the longest common prefixes are found between
neighbours: in a crowded region neighbours agree to a greater depth than in an empty one,
without a bucket size to choose.  Neighbours that agree on ``LEAST_DEPTH`` values are
candidates.  In a large group most pairs are less similar than any of them is to the text
they were copied from, so within a region every node is also compared with the node whose
whole signature is the most frequent there.  That makes a few candidates for each node
and tree, never all pairs of a group.

A text that is more similar to one text than to all others may not stand next to it.  So
every set's rarest shingles are compared too, more of them than a linked set can lack: two
linked sets always share ``least_shared`` of them.  A text that shares fewer with all others
together is linked with nothing and is left out from there on.  The text that shares the most
stands for the source of its copies and is a candidate for each text that has such a shingle
in common with it.
Once these links are known, texts of different groups that share one of the rarest shingles
are left.  Where few texts share it, all pairs are candidates.  Where many do, they are mostly
copies of one source that are too far from it and from each other, and their pairs would be
too many.  Two such copies are linked only if they differ from the source in the same way, so
they are joined by their rarest differences from it.  Sources with which a text has only a few
shingles in common are passed over, as long as a link must show elsewhere.  This leaves out no
link between groups.

Candidates that their signatures show to be far apart are dropped, at ``SLACK`` below the
limit, four standard errors, and in the last step at ``WIDE_SLACK``, which a linked pair
exceeds less than once in 10^10.  The others are confirmed on their full sets.

Defined cases: letters A-Z count as lower case.  A text with fewer words than a shingle is
one shingle; a null or empty text has none and is linked with nothing.  Rows that share an
id are one document with several texts.  A missing id forms no group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.llm.components import connected_components
from tradewind.llm.key_filter import likely_among, not_among
from tradewind.llm.rolling import TextSlice, gram_hash, mix, prefix_sums, span_hash, starts_inside, text_slices
from tradewind.llm.staging import original_id, row_key, stage
from tradewind.sources.tables import read_table

TREES, DEPTH, LEAST_DEPTH = 24, 8, 2
SLACK, WIDE_SLACK = 0.12, 0.25
#: Shingles are counted in up to 2**19 ranges of their hashes, which tasks hand on in pages.
MOST_BITS, PAGE = 19, 1 << 12
#: One more shingle of a set is compared for each so many that a link needs.
SPARE = 16
#: Bytes of text whose shingles are worked out together.
BLOCK_BYTES = 1 << 18
#: Texts with a shingle in common that are compared with each other one by one.
FEW = 100
_DIFFERENCE = "difference long, doc long, left long, probe boolean, far boolean, weight long, room long"
_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: TextSlice, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Document within the slice and hash of each distinct shingle, sorted by both."""
    words = texts.words(lower=True)
    prefix = prefix_sums(words.hash)
    grams = gram_hash(prefix, shingle)
    at = np.flatnonzero(starts_inside(words.bounds, shingle)[: len(grams)])
    short = np.flatnonzero((words.counts > 0) & (words.counts < shingle))
    document = np.concatenate([words.document()[at], short])
    code = np.concatenate([grams[at], span_hash(prefix, words.bounds[short], words.bounds[short + 1])])
    order = np.lexsort((code, document))
    document, code = document[order], code[order]
    fresh = np.ones(len(code), bool)
    fresh[1:] = (document[1:] != document[:-1]) | (code[1:] != code[:-1])
    return document[fresh], code[fresh]


def _column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def _numbers(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return _column(batch, name).to_numpy(zero_copy_only=False)


def _count_shingles(shingle: int, bits: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for texts in text_slices(_column(batch, "text"), BLOCK_BYTES):
                n += np.bincount((shingle_sets(texts, shingle)[1] >> np.uint64(64 - bits)).astype(np.int64), minlength=len(n))
        pages = [page.astype(np.int32).tobytes() for page in n.reshape(-1, PAGE)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(pages)), pa.int32()), pa.array(pages, pa.binary())], names=["page", "n"])

    return run


def _add_pages(pages: pa.Table) -> pa.Table:
    n = sum(np.frombuffer(page.as_buffer(), np.int32).astype(np.int64) for page in pages.column("n"))
    return pa.table({"page": pages.column("page")[:1], "n": pa.array([np.minimum(n, (1 << 31) - 1).astype(np.int32).tobytes()], pa.binary())})


def _shingle_counts(texts: DataFrame, shingle: int) -> np.ndarray:
    """How many shingles all texts have in each of equal ranges of hashes."""
    bits = min(MOST_BITS, max(PAGE.bit_length() - 1, (4 * texts.count()).bit_length()))
    pages = texts.select("text").mapInArrow(_count_shingles(shingle, bits), "page int, n binary")
    found = pages.groupBy("page").applyInArrow(_add_pages, "page int, n binary").collect()
    n = np.zeros(1 << bits, np.int32).reshape(-1, PAGE)
    for page, counts in found:
        n[page] = np.frombuffer(counts, np.int32)
    return n.ravel()


def _ranges(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first hash of each range, and the range's count."""
    return np.arange(len(counts), dtype=np.uint64) << np.uint64(65 - len(counts).bit_length()), counts


def _times(code: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How often shingles with hashes in the same range stand in all texts: much for frequent ones."""
    return frequent[1][np.searchsorted(frequent[0], code, side="right") - 1].astype(np.int64)


def least_shared(size: Column, percent: int) -> Column:
    """How many of their ``rarest`` shingles two linked sets share at least, if the smaller one has ``size`` shingles."""
    return F.floor(size * percent / (100 * SPARE)) + 1


def rarest(document: np.ndarray, code: np.ndarray, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The first shingles of each set, from rare to frequent: ``least_shared`` more than a linked set can lack."""
    often = _times(code, frequent)
    order = np.argsort((document.astype(np.int64) << 32) + often, kind="stable")
    first = np.flatnonzero(np.diff(document, prepend=-1))
    size = np.diff(np.append(first, len(code)))
    enough = size - (percent * size + 99) // 100 + 1 + percent * size // (100 * SPARE)
    own = order[np.arange(len(code)) - np.repeat(first, size) < np.repeat(enough, size)]
    return document[own], code[own]


def _sign(shingle: int, percent: int, counts: np.ndarray) -> Callable:
    """Size, identity, signatures and rarest shingles of each document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = _ranges(counts)
        for batch in batches:
            size, node = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            signature = np.zeros((batch.num_rows, TREES * DEPTH), ">u2")
            rare, n_rare = [np.zeros(0, np.uint64)], np.zeros(batch.num_rows, np.int64)
            for texts in text_slices(_column(batch, "text"), BLOCK_BYTES):
                document, code = shingle_sets(texts, shingle)
                if not len(code):
                    continue
                first = np.flatnonzero(np.diff(document, prepend=-1))
                rows = texts.first + document[first]
                size[rows] = np.diff(np.append(first, len(code)))
                node[rows] = np.add.reduceat(mix(code), first).view(np.int64)
                for i, factor in enumerate(_FACTORS):
                    signature[rows, i] = mix(np.minimum.reduceat(code * factor, first)) >> np.uint64(48)
                document, code = rarest(document, code, percent, frequent)
                rare.append(code)
                n_rare[texts.first : texts.first + texts.size] = np.bincount(document, minlength=texts.size)
            raw, width = signature.tobytes(), signature.shape[1] * 2
            yield pa.RecordBatch.from_arrays(
                [_column(batch, "doc"), pa.array(size), pa.array(node), pa.array([raw[i : i + width] for i in range(0, len(raw), width)], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_rare)).astype(np.int32)), pa.array(np.concatenate(rare).view(np.int64)))],
                names=["doc", "n_shingles", "node", "signature", "rare"])

    return run


def _signatures(column: pa.Array, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each node and tree: the tree's signature as two numbers that sort like it."""
    for batch in batches:
        halves = _signatures(_column(batch, "signature"), ">i8", TREES * 2).astype(np.int64)
        doc = _numbers(batch, "doc")
        for tree in range(TREES):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(doc), tree, np.int8)), pa.array(halves[:, 2 * tree]), pa.array(halves[:, 2 * tree + 1]), pa.array(doc)],
                names=["tree", "high", "low", "doc"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates within a stretch of the sorted order; a region's leader is carried on to the next batch."""
    carried = [np.zeros(0, t) for t in (np.int8, np.int64, np.int64, np.int64)]
    for batch in batches:
        if not batch.num_rows:
            continue
        tree, high, low, doc = (np.concatenate([c, _numbers(batch, n)]) for c, n in zip(carried, ("tree", "high", "low", "doc")))
        prefix = high >> (64 - 16 * LEAST_DEPTH)
        new = np.ones(len(doc), bool)
        new[1:] = (tree[1:] != tree[:-1]) | (prefix[1:] != prefix[:-1])
        region = np.cumsum(new) - 1
        whole = new.copy()
        whole[1:] |= (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        first = np.flatnonzero(whole)
        often = np.diff(np.append(first, len(doc)))
        order = np.lexsort((first, -often, region[first]))
        lead = first[order[np.flatnonzero(np.diff(region[first[order]], prepend=-1))]]
        one = np.flatnonzero(region[1:] == region[:-1])
        two = np.flatnonzero(region[2:] == region[:-2])
        a, b = np.concatenate([doc[one], doc[two], doc[lead][region]]), np.concatenate([doc[one + 1], doc[two + 2], doc])
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1)[a != b], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])
        last = [lead[-1], len(doc) - 1]
        carried = [c[last] for c in (tree, high, low, doc)]


def _promising(least: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                one, other = (_signatures(_column(batch, n), ">u2", TREES * DEPTH) for n in ("one", "other"))
                near = pa.array((one == other).mean(axis=1) >= least)
                yield pa.RecordBatch.from_arrays([_column(batch, "a"), _column(batch, "b")], names=["a", "b"]).filter(near)

    return run


def _sets(column: pa.Array, shingle: int) -> list[np.ndarray]:
    """Each text's shingles, sorted."""
    out = []
    for texts in text_slices(column, BLOCK_BYTES):
        document, code = shingle_sets(texts, shingle)
        out += np.split(code, np.searchsorted(document, np.arange(1, texts.size)))
    return out


def _confirm(shingle: int, percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for row in range(0, batch.num_rows, 500):
                part = batch.slice(row, 500)
                for x, y in zip(_sets(_column(part, "one"), shingle), _sets(_column(part, "other"), shingle)):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(shared > 0 and 100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([_column(batch, "a"), _column(batch, "b")], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _least_weight(size: int, source: int, missing: int, percent: int) -> int:
    """The least that a text can weigh which is linked with one of ``size`` shingles.

    By the triangle inequality of the Jaccard distance, it is not much more like the source than that one.
    """
    alike = (source - missing) / (size + missing) + 1 - percent / 100
    weights = [100 * source + percent * n - (100 + percent) * alike / (1 + alike) * (source + n) for n in (size * percent / 100, size * 100 / percent)]
    return max(percent, int(min(weights)) - 1)


def differences(x: np.ndarray, source: np.ndarray, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, int, int, int, int]:
    """Shingles that only one of a text and its source has, rare ones first; how many to probe and to keep; weight and room.

    With M shingles missing and A added, a text weighs ``100 M + percent A``; it is linked with
    its source if that is at most ``room``.  Two texts are linked if ``100 + percent`` times
    the number of their common differences is at least their weights less ``room``.  So the
    lighter one has a shingle among its first ``probe`` that the other has among its first ``far``.
    """
    added, missing = np.setdiff1d(x, source, assume_unique=True), np.setdiff1d(source, x, assume_unique=True)
    own = np.concatenate([added, missing])
    often = _times(own, frequent)
    often[len(added) :] = (1 << 40) - often[len(added) :]
    own, n = own[np.lexsort((own, often))], len(own)
    weight, room = 100 * len(missing) + percent * len(added), (100 - percent) * len(source)
    least = _least_weight(len(x), len(source), len(missing), percent)
    probe = n + 1 + (room - weight - max(weight, room + 1, least)) // (100 + percent)
    # Only texts that are not linked with the source can be the heavier one of a link that is not known yet.
    far = n + 1 + min(-1, (room - weight - least) // (100 + percent)) if weight > room else 0
    return own, probe, far, weight, room


def _differ(shingle: int, percent: int, counts: np.ndarray) -> Callable:
    """What sets each text (a) apart from its source (b): hashes of source and shingle, and how many are ``left`` from there on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = _ranges(counts)
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                part, found = batch.slice(row, 500), []
                salt = mix(_numbers(part, "b").astype(np.int64).view(np.uint64))
                for i, (x, source) in enumerate(zip(_sets(_column(part, "one"), shingle), _sets(_column(part, "other"), shingle))):
                    own, probe, far, weight, room = differences(x, source, percent, frequent)
                    kept = max(0, min(len(own), max(probe, far)))
                    place = np.arange(kept)
                    found.append((np.full(kept, i), mix(own[:kept] ^ salt[i]).view(np.int64), len(own) - place, place < probe, place < far,
                                  np.full(kept, weight), np.full(kept, room)))
                of_row, *columns = (np.concatenate(c) for c in zip(*found))
                of_row = pa.array(of_row.astype(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(columns[0]), _column(part, "a").take(of_row), *map(pa.array, columns[1:])],
                                                 names=["difference", "doc", "left", "probe", "far", "weight", "room"])

    return run


def _both_sides(pairs: DataFrame, rows: DataFrame, value: str) -> DataFrame:
    one = rows.select(F.col("doc").alias("a"), F.col(value).alias("one"))
    other = rows.select(F.col("doc").alias("b"), F.col(value).alias("other"))
    return pairs.join(one, "a").join(other, "b")


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs``, a stored table, with both texts.  Other texts are left out first, so that few pairs shuffle few texts."""
    ends = stage(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), "ends")
    return _both_sides(pairs, likely_among(texts, ends), "text")


def _with_source(shared: DataFrame, percent: int) -> DataFrame:
    """For every shingle that texts have in common, ``source``: the one of them that shares the largest part of its shingles with others.

    Texts that share too few to be linked with any other are left out.
    """
    degree = shared.groupBy("doc").agg(F.count("*").alias("n"), F.min("n_shingles").alias("size"))
    degree = degree.where(F.col("n") >= least_shared(F.col("size") * percent / 100, percent)).select("doc", (F.col("n") / F.col("size")).alias("n"))
    shared = shared.join(degree, "doc")
    source = shared.groupBy("code").agg(F.max(F.struct("n", "doc"))["doc"].alias("source"))
    return shared.drop("n").join(source, "code")


def _source_pairs(shared: DataFrame) -> DataFrame:
    """Each text with the sources of all its shingles."""
    return shared.where("doc != source").select(F.least("doc", "source").alias("a"), F.greatest("doc", "source").alias("b"))


def _between_groups(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """The texts of each shingle that several groups have, with their group and the number of texts."""
    own = shared.join(groups, F.col("doc") == F.col("id"), "left").select("code", "source", "doc", "n_shingles", F.coalesce("component", "doc").alias("component"))
    several = own.groupBy("code").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("texts"))
    return own.join(several.where("least != most").select("code", "texts"), "code")


def _few_pairs(own: DataFrame, percent: int) -> DataFrame:
    """All pairs from different groups that share enough shingles of few texts and are not too unequal in size.

    Half of what a link needs is enough, as ``_crowded`` passes over less than the other half.
    """
    own = own.where(F.col("texts") <= FEW)
    a, b = (own.select("code", *[F.col(c).alias(f"{c}_{side}") for c in ("doc", "n_shingles", "component")]) for side in "ab")
    alike = [F.col(f"n_shingles_{x}") * 100 >= F.col(f"n_shingles_{y}") * percent for x, y in ("ab", "ba")]
    pairs = a.join(b, "code").where((F.col("doc_a") < F.col("doc_b")) & (F.col("component_a") != F.col("component_b")) & alike[0] & alike[1])
    shared = pairs.groupBy(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")).agg(
        F.count("*").alias("n"), F.min(F.least("n_shingles_a", "n_shingles_b")).alias("size"))
    return shared.where(2 * F.col("n") > least_shared(F.col("size"), percent)).select("a", "b")


def _crowded(own: DataFrame, percent: int) -> DataFrame:
    """Each text (a) with the sources (b) of its shingles that many texts share.

    Sources of the fewest shingles are passed over, up to a quarter of what a link needs: two
    linked texts pass over less than half of what they share.
    """
    each = own.where(F.col("texts") > FEW).groupBy("doc", "source").agg(F.count("*").alias("n"), F.min("n_shingles").alias("size"))
    passed = F.sum("n").over(Window.partitionBy("doc").orderBy("n", "source"))
    each = each.withColumn("passed", passed).where(4 * F.col("passed") > least_shared(F.col("size") * percent / 100, percent) - 1)
    return each.where("doc != source").select(F.col("doc").alias("a"), F.col("source").alias("b"))


def _pairs_by_difference(differences: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of texts from different groups that differ from a source in the same way."""
    own = differences.join(groups, F.col("doc") == F.col("id"), "left").withColumn("component", F.coalesce("component", "doc"))
    columns = ("doc", "component", "left", "weight")
    light = own.where("probe").select("difference", "room", *[F.col(c).alias(f"{c}_a") for c in columns])
    heavy = own.where("far").select("difference", *[F.col(c).alias(f"{c}_b") for c in columns])
    common = F.greatest(F.lit(1), F.ceil((F.col("weight_a") + F.col("weight_b") - F.col("room")) / (100 + percent)))
    # The first difference that two texts share leaves room for all that they must share.
    enough = [F.col(f"left_{x}") >= common for x in "ab"]
    lighter = F.struct("weight_a", "doc_a") < F.struct("weight_b", "doc_b")
    pairs = light.join(heavy, "difference").where(lighter & (F.col("component_a") != F.col("component_b")) & enough[0] & enough[1])
    return pairs.select(F.least("doc_a", "doc_b").alias("a"), F.greatest("doc_a", "doc_b").alias("b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` for every document."""
    texts = docs.select(row_key(id_col, text_col)[0], F.col(text_col).alias("text"))
    counts = _shingle_counts(texts, shingle)
    sign = _sign(shingle, percent, counts)
    signed = stage(texts.mapInArrow(sign, "doc long, n_shingles long, node long, signature binary, rare array<bigint>"), "signatures")
    # Equal sets have equal signatures and shingles, so any of them will do.
    member = stage(signed.where("n_shingles > 0").groupBy("node").agg(F.min("doc").alias("first")), "nodes")
    copies = signed.select("doc", "node").join(member, "node").where("doc != first").select("doc", "node")
    nodes = not_among(signed.where("n_shingles > 0"), stage(copies.distinct(), "copies"))

    def confirmed(pairs: DataFrame, slack: float) -> DataFrame:
        near = _both_sides(pairs, nodes, "signature").mapInArrow(_promising(percent / 100 - slack), "a long, b long")
        near = stage(near, "candidates")
        return stage(_with_texts(near, texts).mapInArrow(_confirm(shingle, percent), "a long, b long"), "links")

    shared = nodes.select("doc", "n_shingles", F.explode("rare").alias("code"))
    shared = shared.withColumn("texts", F.count("*").over(Window.partitionBy("code"))).where("texts > 1").drop("texts")
    shared = stage(_with_source(stage(shared, "shared_shingles"), percent), "shingle_sources")
    sharing = stage(shared.select("doc").distinct(), "sharing")
    nodes = stage(likely_among(nodes, sharing).select("doc", "signature").join(sharing, "doc", "left_semi"), "sharing_signatures")
    planted = nodes.mapInArrow(_plant, "tree byte, high long, low long, doc long")
    order = ["tree", "high", "low", "doc"]
    pairs = planted.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, "a long, b long")
    links = confirmed(pairs.union(_source_pairs(shared)).distinct(), SLACK)
    groups = connected_components(links)
    between = stage(_between_groups(shared, groups), "between_groups")
    crowded = stage(_crowded(between, percent), "sources")
    differences = _with_texts(crowded, texts).mapInArrow(_differ(shingle, percent, counts), _DIFFERENCE)
    pairs = _few_pairs(between, percent).union(crowded.select(F.least("a", "b"), F.greatest("a", "b"))).union(_pairs_by_difference(stage(differences, "differences"), groups, percent))
    more = confirmed(pairs.distinct(), WIDE_SLACK)
    if not more.isEmpty():
        groups = connected_components(links.union(more))
    member = member.join(groups, F.col("first") == F.col("id"), "left").select("node", F.coalesce("component", "first").alias("component"))
    found = signed.select("doc", "n_shingles", "node").join(member, "node", "left")
    group = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc"))
    found = found.select("doc", "n_shingles", group.alias("component"), (group == F.col("doc")).alias("kept"))
    return found.select(original_id(docs, id_col), "n_shingles", original_id(docs, id_col, "component").alias("component_id"), "kept")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on sequences of four words."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle=4)
