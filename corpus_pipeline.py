"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns documents with the
same columns; the last returns the packed pieces.  ``run`` applies all stages, with each
result written to shared storage before the next begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm import near_dedup, packing, personal_data, quality_rules, substring_dedup
from tradewind.llm.key_filter import not_among
from tradewind.llm.staging import stage
from tradewind.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a bad host."""
    return quality_rules.passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = near_dedup.near_duplicate_groups(docs)
    return not_among(docs, stage(groups.where(~F.col("kept")).select("doc_id"), "near_copies"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document has; documents left without words go."""
    kept = substring_dedup.drop_repeated_passages(docs, carried=docs.columns)
    kept = kept.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("own.text"))
    return _with_text(kept.select(*[text.alias(c) if c == "text" else F.col(f"own.`{c}`") for c in docs.columns]), docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _with_text(personal_data.mask_personal_data(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns, with ``n_chars`` counted anew."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed pieces of all documents that pass."""
    docs = read_table(spark, tables_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
