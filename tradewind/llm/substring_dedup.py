"""Remove passages that an earlier document already has (seed and extend).

Documents meet on winnowed anchors, each match is extended both ways, and the maximal
repeats of at least ``min_words`` words are cut from every document but the one with the
smallest id.  See ``repeats`` for how the work is spread.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return; matching is exact.  Repeats are judged on the input, not on what is
left after other removals.

Defined cases: a null or empty text has no words and stays as it is.  A document shorter
than ``min_words`` loses nothing.  Rows that share an id are one document for the purpose
of "smaller id", so neither loses words to the other.  A missing id counts as the
smallest.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.repeats import COVERED, OPEN, Repeat, extend, keep_mask, per_text, seeds
from tradewind.llm.rolling import text_slices
from tradewind.llm.staging import original_id, row_key, stage
from tradewind.sources.tables import read_table


def word_repeat(min_words: int) -> Repeat:
    def tokens(texts):
        words = texts.words()
        return words.hash, words.bounds

    return Repeat(min_words, max(1, min_words // 2), True, tokens)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words, drop the covered ones and join the rest by single spaces; other columns go through."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index("text"))
        totals, removed, kept = [], [], []
        for texts in text_slices(column):
            words = texts.words()
            keep = keep_mask(batch, texts, words.bounds)
            gone = np.append(0, np.cumsum(~keep))
            gone = gone[words.bounds[1:]] - gone[words.bounds[:-1]]
            raw = texts.data.tobytes()
            for i in range(texts.size):
                pieces = raw[texts.bounds[i] : texts.bounds[i + 1]].split()
                if gone[i]:
                    pieces = [p for p, k in zip(pieces, keep[words.bounds[i] : words.bounds[i + 1]]) if k]
                kept.append(b" ".join(pieces))
            totals.append(words.counts)
            removed.append(gone)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(i) for i in range(batch.num_columns) if batch.schema.names[i] not in ("text", "spans")),
             pa.array(np.concatenate(totals).astype(np.int64) if totals else [], pa.int64()),
             pa.array(np.concatenate(removed).astype(np.int64) if removed else [], pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())],
            names=[*(n for n in batch.schema.names if n not in ("text", "spans")), "n_words", "n_removed", "kept_text"],
        )


def covered_spans(texts: DataFrame, repeat: Repeat, name: str) -> DataFrame:
    """All covered spans of ``texts`` (doc, tag, text), one row for each text that has any."""
    found = stage(seeds(texts, repeat), name)
    more = extend(texts, found.where(F.col("state") == OPEN), repeat)
    return per_text(found.where(F.col("state") == COVERED).unionByName(more.where(F.col("state") == COVERED)))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50,
                           carried: list[str] | None = None) -> DataFrame:
    """``n_words``, ``n_removed`` and ``kept_text`` for every document, with its id or with the ``carried`` columns in a struct ``own``."""
    texts = docs.select(*row_key(id_col, text_col), F.col(text_col).alias("text"))
    spans = covered_spans(texts, word_repeat(min_words), "passages")
    if carried is None:
        kept = texts.join(spans, ["doc", "tag"], "left").select("doc", "text", "spans")
        kept = kept.mapInArrow(_cut, "doc long, n_words long, n_removed long, kept_text string")
        return kept.select(original_id(docs, id_col), "n_words", "n_removed", "kept_text")
    rows = docs.select(*row_key(id_col, text_col), F.col(text_col).alias("text"), F.struct(*carried).alias("own"))
    kept = rows.join(spans, ["doc", "tag"], "left").select("own", "text", "spans")
    own = rows.schema["own"].dataType.simpleString()
    return kept.mapInArrow(_cut, f"own {own}, n_words long, n_removed long, kept_text string")


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps once passages of 50 words known from smaller ids are gone."""
    kept = drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
