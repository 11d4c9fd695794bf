"""Judge documents by rules, and whole hosts by how often their documents break them.

Each document is measured once: its words, symbols, repeated lines and repeated phrases.
A document fails if it has too few words or repeats itself too much.  Failures are counted
by host and rule.  A host with few documents says little about itself, so its failure rate
is shrunk towards the corpus: a beta prior, fitted to the rates of all hosts by their mean
and variance, adds its pseudo-counts.  Where the shrunk rate of a rule passes
``host_limit``, the host is judged bad and all its documents go.

Defined cases: a null or empty text has no words and fails.  Documents without a host form
one host of their own.  Repeated rows count as often as they stand.  With no host, one
host, or equal rates everywhere, the prior is the corpus rate with the weight of
``least_weight`` documents.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.rolling import TextSlice, byte_codes, gram_hash, prefix_sums, span_hash, starts_inside, text_slices
from tradewind.llm.staging import stage
from tradewind.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
PHRASE_WORDS = 8
RULES = ("short", "repetitive")
#: Up to so many hosts are sent to every task; more are joined by a shuffle.
SENT_HOSTS = 100_000
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Bytes of text measured together.
BLOCK_BYTES = 1 << 18
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_CONTINUES = (np.arange(256) & 0xC0) == 0x80  # UTF-8 continuation bytes start no code point


def _sums(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=total[1:])
    return np.diff(total[bounds])


def _seen_before(document: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: does an equal one stand earlier in its document, and anywhere else in it?"""
    order = np.lexsort((code, document))
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = (document[order[1:]] == document[order[:-1]]) & (code[order[1:]] == code[order[:-1]])
    earlier, twice = np.zeros(len(order), bool), np.zeros(len(order), bool)
    earlier[order] = same[:-1]
    twice[order] = same[:-1] | same[1:]
    return earlier, twice


def measure(texts: TextSlice) -> list[np.ndarray]:
    """The columns ``MEASURES`` for each document of a slice."""
    words = texts.words()
    data = texts.data
    inside = np.zeros(len(data) + 1, np.int32)
    inside[words.start] += 1
    np.subtract.at(inside, words.end, 1)
    in_word = np.cumsum(inside[:-1]) > 0

    start = np.union1d(texts.bounds[:-1], np.flatnonzero(data == 10) + 1)
    start = start[start < len(data)] if len(data) else start[:0]
    document = np.searchsorted(texts.bounds, start, side="right") - 1
    end = np.minimum(np.append(start[1:], len(data)), texts.bounds[document + 1])
    end = np.where(data[end - 1] == 10, end - 1, end)
    filled = np.searchsorted(words.start, start) < np.searchsorted(words.start, end)
    start, end, document = start[filled], end[filled], document[filled]
    lines = span_hash(prefix_sums(byte_codes(data)), start, end)
    repeated_lines = np.bincount(document[_seen_before(document, lines)[0]], minlength=texts.size)

    grams = gram_hash(prefix_sums(words.hash), PHRASE_WORDS)
    at = np.flatnonzero(starts_inside(words.bounds, PHRASE_WORDS)[: len(grams)])
    at = at[_seen_before(words.document()[at], grams[at])[1]]
    cover = np.zeros(len(words.hash) + 1, np.int32)
    cover[at] += 1
    cover[at + PHRASE_WORDS] -= 1
    repeated_words = _sums(np.cumsum(cover[:-1]) > 0, words.bounds)
    return [words.counts, _sums(in_word & ~_CONTINUES[data], texts.bounds), _sums(_IS_SYMBOL[data], texts.bounds), repeated_lines, repeated_words]


def _measuring(with_text: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slices = [measure(t) for t in text_slices(batch.column(batch.schema.get_field_index("text")), BLOCK_BYTES)]
            columns = [np.concatenate(c) for c in zip(*slices)] if slices else [[] for _ in MEASURES]
            own = [i for i, name in enumerate(batch.schema.names) if with_text or name != "text"]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in own] + [pa.array(c, pa.int64()) for c in columns],
                                             names=[batch.schema.names[i] for i in own] + MEASURES)

    return run


def document_measures(docs: DataFrame, carried: list[str], host_col: str = "source", text_col: str = "text", with_text: bool = False,
                      min_words: int = 20, repeat_percent: int = 30) -> DataFrame:
    """The ``carried`` columns as a struct ``own``, ``host``, the measures and one boolean for each rule that the document fails.

    ``with_text`` adds the column ``text``.
    """
    rows = docs.select(F.struct(*carried).alias("own"), F.col(host_col).cast("string").alias("host"), F.col(text_col).alias("text"))
    schema = f"own {rows.schema['own'].dataType.simpleString()}, host string, " + "text string, " * with_text + ", ".join(f"{m} long" for m in MEASURES)
    return rows.mapInArrow(_measuring(with_text), schema).withColumns({
        "short": F.col("n_words") < min_words,
        "repetitive": 100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"),
    })


def host_verdicts(measures: DataFrame, host_limit: float = 0.8, least_weight: float = 20.0) -> DataFrame:
    """One row for each host: documents, shrunk failure rate of each rule, and ``host_bad``."""
    hosts = stage(measures.groupBy("host").agg(F.count("*").alias("n_docs"), *[F.count_if(r).alias(r) for r in RULES]), "hosts")
    rate = lambda r: F.col(r) / F.col("n_docs")
    fitted = hosts.agg(F.count("*").alias("hosts"), *[f for r in RULES for f in (
        (F.sum(r) / F.sum("n_docs")).alias(f"{r}_mean"), F.var_samp(rate(r)).alias(f"{r}_spread"))])
    prior = fitted.first()
    columns = {}
    for rule in RULES:
        mean, spread = prior[f"{rule}_mean"] or 0.0, prior[f"{rule}_spread"] or 0.0
        # A beta distribution with this mean and variance has mean * (1 - mean) / variance - 1 pseudo-documents.
        weight = max(least_weight, mean * (1 - mean) / spread - 1) if spread > 0 else least_weight
        columns[f"{rule}_rate"] = (F.col(rule) + mean * weight) / (F.col("n_docs") + weight)
    hosts = hosts.withColumns(columns)
    hosts = hosts.withColumn("host_bad", F.greatest(*[F.col(f"{r}_rate") for r in RULES]) > host_limit)
    return F.broadcast(hosts) if prior.hosts <= SENT_HOSTS else hosts


def _with_verdicts(measures: DataFrame, hosts: DataFrame) -> DataFrame:
    hosts = hosts.select("host", *[f"{r}_rate" for r in RULES], "host_bad")
    joined = measures.alias("m").join(hosts.alias("h"), F.col("m.host").eqNullSafe(F.col("h.host")), "left").drop(F.col("h.host"))
    failed = F.col("short") | F.col("repetitive")
    return joined.withColumn("base_failed", failed).withColumn("kept", ~failed & ~F.coalesce("host_bad", F.lit(False)))


def judge(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text") -> DataFrame:
    """``id_col``, measures, ``base_failed``, the host's rates and ``kept`` for every document."""
    measures = stage(document_measures(docs, [id_col], host_col, text_col), "measures")
    found = _with_verdicts(measures, host_verdicts(measures))
    return found.select(F.col(f"own.{id_col}").alias(id_col), *[c for c in found.columns if c != "own"])


def passing(docs: DataFrame, host_col: str = "source", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are kept, with their own columns.

    Documents are measured twice, first for their hosts, so that no text is shuffled.
    """
    hosts = host_verdicts(document_measures(docs, [host_col], host_col, text_col))
    others = [c for c in docs.columns if c != text_col]
    rows = _with_verdicts(document_measures(docs, others, host_col, text_col, with_text=True), hosts)
    return rows.where("kept").select(*[F.col("text").alias(c) if c == text_col else F.col(f"own.{c}") for c in docs.columns])


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    rows = judge(read_table(spark, tables_dir, "documents"))
    return rows.select("doc_id", *MEASURES, "base_failed", "kept", *[f"{r}_rate" for r in RULES], "host_bad")
