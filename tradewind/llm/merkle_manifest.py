"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are the leaves of trees, one for each value of a column such as the language.  In a
tree the leaves are ranked by id, and every ``FANOUT`` consecutive nodes become one node
above them, until one is left.  What is left of all trees is joined into one root likewise.

A node is labelled with the interval of leaf ranks that it covers.  On each level these
intervals begin at multiples of a power of ``FANOUT``, so the node that contains another
one is found by an equality join on the rank where it begins, with no range comparison; and a
node's siblings are its parent's children without the interval that is its own.  Siblings
are gathered from the root down: each level hands its own on to the next, which is eight
times as large, so only the last step makes rows as many as the dataset has.

A proof is a list of steps from the leaf to the root: the digests left and right of the
node.  ``folded`` recomputes the root from a leaf and its proof alone.

Ranks come from a sort into ranges, so one tree may hold most rows without ending in one
task.  The driver sees one number for each partition.

Defined cases: a missing id ranks first, a missing tree name is a tree of its own and comes
first.  Rows with equal ids rank by their digests; equal rows are leaves of their own.  An
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.staging import stage
from tradewind.sources.tables import read_table

FANOUT = 8
_PLACE_BITS = 33  #: Of ``monotonically_increasing_id``: the row within its partition.
_PROOF = "array<struct<left: string, right: string>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields, each with its size in bytes, so that no two rows run together."""
    written = [F.coalesce(F.concat(F.octet_length(f.cast("string")), F.lit(":"), f), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*written), 256)


def _ranked(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """``rows`` with their ``rank`` from 0 in the order of some columns."""
    spread = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stage(spread.withColumn("place", F.monotonically_increasing_id()), name)
    part = F.shiftright("place", _PLACE_BITS)
    sizes = dict(placed.groupBy(part).count().collect())
    before, first = 0, []
    for i in range(max(sizes, default=0) + 1):
        first.append(before)
        before += sizes.get(i, 0)
    within = F.col("place").bitwiseAND((1 << _PLACE_BITS) - 1)
    return placed.withColumn("rank", F.get(F.lit(first).cast("array<bigint>"), part.cast("int")) + within).drop("place")


def _combined(nodes: DataFrame, level: int) -> DataFrame:
    """The nodes one level above ``nodes``, each with its children in order."""
    size = FANOUT**level
    above = nodes.where(F.col("leaves") > size // FANOUT).groupBy("tree", "leaves", (F.col("low") - F.col("low") % size).alias("low"))
    child = [c for c in nodes.columns if c not in ("tree", "leaves", "children")]
    found = above.agg(F.max("high").alias("high"), F.array_sort(F.collect_list(F.struct(*child))).alias("children"))
    return found.withColumn("digest", F.sha2(F.array_join("children.digest", ""), 256))


def _with_proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves, each with the ``proof`` from it to the root.

    ``tops`` has, for each tree, the ``proof`` from its last node on, and columns to pass down.
    """
    passed = [c for c in tops.columns if c not in ("tree", "proof")]
    before, after = (F.filter("children", keep) for keep in (lambda c: c["low"] < F.col("child.low"), lambda c: c["low"] > F.col("child.low")))
    step = F.struct(F.array_join(before["digest"], "").alias("left"), F.array_join(after["digest"], "").alias("right"))
    proven = None
    for level, nodes in reversed(list(enumerate(levels))):
        found = nodes.where(F.col("leaves") <= FANOUT**level).join(tops, "tree")
        if proven is not None:
            children = proven.select("*", F.explode("children").alias("child")).withColumn("proof", F.concat(F.array(step), "proof"))
            if level:
                children = nodes.join(children.select("tree", "child.low", *passed, "proof"), ["tree", "low"])
            else:
                children = children.select("tree", "leaves", *passed, "child.*", "proof")
            found = found.unionByName(children)
        proven = found
    return proven


def _levels(leaves: DataFrame, largest: int, name: str) -> list[DataFrame]:
    """All levels of the trees over ``leaves``; the largest tree has so many."""
    levels = [leaves]
    while FANOUT ** (len(levels) - 1) < largest:
        levels.append(stage(_combined(levels[-1], len(levels)), f"{name}_{len(levels)}"))
    return levels


def _subroots(levels: list[DataFrame]) -> DataFrame:
    """The last node of each tree."""
    return reduce(DataFrame.unionByName, [nodes.where(F.col("leaves") <= FANOUT**level).select("tree", "digest")
                                          for level, nodes in enumerate(levels)])


def manifest(rows: DataFrame, digest: Column, id_col: str, tree_col: str, carried: Sequence[str] = ()) -> DataFrame:
    """For each row: its id, the ``carried`` columns, ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``digest`` is the row's own digest, as ``leaf_digest`` gives it.
    """
    kept = F.struct(F.col(id_col), *carried).alias("row")
    digests = stage(rows.select(F.col(tree_col).alias("name"), F.col(id_col).alias("id"), digest.alias("digest"), kept), "digests")
    leaves = _ranked(digests, ["name", "id", "digest"], "leaves")  # samples its input first, so texts are read before
    sizes = stage(leaves.groupBy("name").agg(F.min("rank").alias("first"), F.count("*").alias("leaves")), "trees")
    trees = stage(_ranked(sizes, ["name"], "tree_order").withColumnRenamed("rank", "tree"), "ranked_trees")
    largest, count = trees.agg(F.coalesce(F.max("leaves"), F.lit(0)), F.count("*")).first()
    # A name may be missing, so rows find their tree by the rank where it begins.
    place = F.col("rank") - F.col("first")
    named = leaves.join(trees.withColumnRenamed("name", "own"), F.col("name").eqNullSafe(F.col("own")))
    nodes = named.select("tree", "leaves", place.alias("low"), (place + 1).alias("high"), "digest", "row")
    levels = _levels(nodes, largest, "nodes")
    tops = stage(_subroots(levels), "subroots")
    forest = tops.select(F.lit(0).alias("tree"), F.lit(count).alias("leaves"), F.col("tree").alias("low"), (F.col("tree") + 1).alias("high"), "digest")
    above = _levels(forest, count, "forest")
    root = _subroots(above).select(F.lit(0).alias("tree"), F.col("digest").alias("root"), F.array().cast(_PROOF).alias("proof"))
    to_root = _with_proofs(above, root).select(F.col("low").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    found = _with_proofs(levels, stage(to_root, "above"))
    return found.select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof, checked against the root.

    To show that changes are found, a third of the documents are checked as if their text had
    been put in lower case.
    """
    docs = read_table(spark, tables_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, leaf_digest(*fields[:-1], lowered))
    found = manifest(docs.withColumn("changed", changed), leaf_digest(*fields), "doc_id", "lang", ["changed"])
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    found = found.withColumn("folded_root", folded(F.coalesce("changed", "leaf"), F.col("proof")))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
