"""Fingerprints from the terms that characterise a text (I-Match).

Very common terms say nothing about a text and very rare ones change with every typo, so
only terms whose document frequency lies in a band count: the lexicon.  A text's distinct
lexicon terms are sorted and hashed, once for the whole lexicon and once for each of its
fixed random subsets.  The subsets have ``HALVINGS`` sizes, a half of the lexicon, a quarter
and so on, with ``PER_SIZE`` of each, so that long and short texts alike have some subsets
in which they have just a few terms.

Two texts agree in a subset if they have the same terms in it, at least one.  Of the subsets
of one size, summed over all sizes, they agree in about log2(1 / (1 - s)) if the share s of
their terms is common to both; solved for s, this gives their likeness.

The band is relative to the number of documents.  No more terms than the mean number of
distinct terms in a document divided by ``LEAST_SHARE`` can be that frequent, however large
the corpus, so the lexicon is small enough to send to every task.

Defined cases: a null text counts as empty; texts without words share one fingerprint.  A
text without lexicon terms is described by its other terms in the same way.  Equal texts
have equal fingerprints.  A repeated row counts in the document frequencies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.llm.rolling import TextSlice, mix, text_slices
from tradewind.llm.staging import original_id, row_key
from tradewind.sources.tables import read_table

HALVINGS, PER_SIZE = 16, 8
#: How often the lexicon is halved for each part of a fingerprint; the first part has all of it.
PARTS = (0, *(size for size in range(1, HALVINGS + 1) for _ in range(PER_SIZE)))
LEAST_SHARE, MOST_SHARE = 0.001, 0.05
#: Distinct terms that a task counts before it hands its counts on.
COUNTED = 1 << 20
_SEEDS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, len(PARTS), dtype=np.uint64)


def _distinct_terms(texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Document within the slice and hash of each distinct lower-case term."""
    words = texts.words(lower=True)
    document = words.document()
    order = np.lexsort((words.hash, document))
    document, term = document[order], words.hash[order]
    fresh = np.ones(len(term), bool)
    fresh[1:] = (document[1:] != document[:-1]) | (term[1:] != term[:-1])
    return document[fresh], term[fresh]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Document frequencies within a task, handed on in parts of bounded size."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        terms, place = np.unique(np.concatenate([t for t, _ in held]), return_inverse=True)
        return terms, np.bincount(place, np.concatenate([c for _, c in held])).astype(np.int64)

    def out() -> pa.RecordBatch:
        terms, count = merged()
        return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(count)], names=["term", "n"])

    for batch in batches:
        for texts in text_slices(batch.column(0)):
            held.append(np.unique(_distinct_terms(texts)[1], return_counts=True))
            if sum(len(t) for t, _ in held) > COUNTED:
                held = [merged()]
                if len(held[0][0]) > COUNTED // 2:
                    yield out()
                    held = []
    if held:
        yield out()


def lexicon(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Sorted hashes of the terms whose document frequency lies in the band."""
    total = docs.count()
    counts = docs.select(text_col).mapInArrow(_count_terms, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    band = counts.where((F.col("n") >= max(2, LEAST_SHARE * total)) & (F.col("n") <= max(2, MOST_SHARE * total)))
    return np.sort(band.select("term").toArrow().column("term").to_numpy().view(np.uint64))


class Subsets:
    """For each of some terms, the parts of a fingerprint whose lexicon subset has it."""

    def __init__(self, terms: np.ndarray):
        chosen = [np.flatnonzero(mix(terms ^ seed) <= np.uint64((1 << 64 - halvings) - 1)) for seed, halvings in zip(_SEEDS, PARTS)]
        term = np.concatenate(chosen)
        by_term = np.argsort(term, kind="stable")
        self.part = np.repeat(np.arange(len(PARTS)), [len(c) for c in chosen])[by_term]
        self.first = np.searchsorted(term[by_term], np.arange(len(terms) + 1))

    def of(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part of each term in ``places``, with the index of the term in ``places``."""
        size = self.first[places + 1] - self.first[places]
        index = np.repeat(np.arange(len(places)), size)
        within = np.arange(len(index)) - np.repeat(np.cumsum(size) - size, size)
        return index, self.part[self.first[places][index] + within]


def fingerprints(column: pa.Array, terms: np.ndarray, subsets: Subsets) -> np.ndarray:
    """A row of 16-bit parts for each text; a part without terms is 0."""
    out = np.zeros((len(column), len(PARTS)), np.uint16)
    for texts in text_slices(column):
        document, term = _distinct_terms(texts)
        place = np.searchsorted(terms, term)
        known = np.append(terms, np.uint64(0))[place] == term
        known &= place < len(terms)
        other = np.bincount(document[known], minlength=texts.size)[document] == 0
        total = np.zeros(texts.size * len(PARTS), np.uint64)
        for chosen, index, part in ((known, *subsets.of(place[known])), (other, *Subsets(term[other]).of(np.arange(other.sum())))):
            np.add.at(total, document[chosen][index] * len(PARTS) + part, mix(term[chosen])[index])
        short = np.maximum(mix(total) >> np.uint64(48), np.uint64(1))
        out[texts.rows()] = np.where(total > 0, short, 0).reshape(texts.size, len(PARTS))
    return out


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimated share of common terms for each pair of fingerprints."""
    agree = ((one == other) & (one > 0)).sum(axis=1)
    return np.where((one == other).all(axis=1), 1.0, 1 - 0.5 ** (agree / PER_SIZE))


def _as_text(parts: np.ndarray) -> pa.Array:
    raw = parts.astype(">u2").tobytes().hex()
    width = len(PARTS) * 4
    return pa.array([raw[i : i + width] for i in range(0, len(raw), width)], pa.string())


def _compare(terms: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subsets = Subsets(terms)
        for batch in batches:
            get = lambda name: batch.column(batch.schema.get_field_index(name))
            own, edited, following = (fingerprints(get(n), terms, subsets) for n in ("text", "edited", "following"))
            yield pa.RecordBatch.from_arrays(
                [get("doc"), get("n_chars"), get("edited_sha256"), _as_text(own), _as_text(edited),
                 pa.array(likeness(own, edited)), pa.array(likeness(own, following))],
                names=["doc", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return run


def with_following(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc``, ``text`` and the text of the next document by id; the first follows the last.

    Documents are dealt into ranges of ids.  The first of each range is also sent to the range
    before it, so that every range can be ordered by itself.
    """
    spark = docs.sparkSession
    rows = docs.select(*row_key(id_col, text_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = rows.select(F.col("doc").cast("double").alias("place"))
    splits = sorted(set(place.approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.2 / ranges)))
    dealt = rows.withColumn("place", F.col("doc").cast("double"))
    if splits:
        bucketizer = Bucketizer(splits=[-float("inf"), *splits, float("inf")], inputCol="place", outputCol="range")
        dealt = bucketizer.transform(dealt).withColumn("range", F.col("range").cast("int"))
    else:
        dealt = dealt.withColumn("range", F.lit(0))
    heads = dealt.groupBy("range").agg(F.min(F.struct("doc", "tag")).alias("head")).orderBy("range").collect()
    copies = [(h.head.doc, h.head.tag, heads[i - 1].range) for i, h in enumerate(heads)]
    copies = spark.createDataFrame(copies, "doc long, tag int, before int")
    dealt = dealt.join(F.broadcast(copies), ["doc", "tag"], "left")  # one row for each range
    dealt = dealt.select("doc", "tag", "text", F.explode(F.filter(F.array(
        F.struct(F.col("range"), F.lit(False).alias("copy")), F.struct(F.col("before").alias("range"), F.lit(True).alias("copy"))),
        lambda x: x["range"].isNotNull())).alias("at"))
    order = Window.partitionBy("at.range").orderBy("at.copy", "doc", "tag")
    return dealt.withColumn("following", F.lead("text").over(order)).where(~F.col("at.copy")).select("doc", "text", "following")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, the same text with its second half replaced by the next document's start, and compare."""
    terms = lexicon(docs, text_col)
    half = F.floor(F.length("text") / 2).cast("int")
    pairs = with_following(docs, id_col, text_col).withColumn("n_chars", F.length("text").cast("long"))
    pairs = pairs.withColumn("edited", F.concat(F.left("text", F.length("text") - half), F.left("following", half)))
    pairs = pairs.withColumn("edited_sha256", F.sha2("edited", 256))
    schema = "doc long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    found = pairs.mapInArrow(_compare(terms), schema)
    return found.select(original_id(docs, id_col), *found.columns[1:])


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and how near they are to an edited copy and to the next document."""
    return compare_with_edits(read_table(spark, tables_dir, "documents"))
