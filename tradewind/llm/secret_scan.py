"""Find credentials, and tell copied examples from live-looking ones by who has them.

Patterns propose candidates.  An example key from a manual stands in the texts of many
owners; a real one is known to its owner alone.  So the values are hashed and the distinct
owners and repositories of each hash are counted over the whole corpus: a value that
``copied_owners`` owners or more have is a copied example, any other is specific to its
owner.

Only built-in column functions are used.  Counts are combined within each task before they
are shuffled, first by value and owner, so a value that a third of all texts hold is no hot
key.

Defined cases: a null text has no candidates.  Texts without an owner share one unnamed
owner.  A row that is repeated adds no owner and no repository.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.spans import count_kind, joined, matches
from tradewind.llm.staging import stage
from tradewind.sources.tables import read_table

_ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
#: kind: pattern, simpler pattern that it needs, group that holds the value.
PATTERNS = {
    "assign": (_ASSIGN, r"(?i)(?:passw|secret|token|api_?key)", 2),
    "access": (r"AKIA[A-Z0-9]{14,}", "AKIA", 0),
    "hex": (r"[0-9a-f]{16,}", r"[0-9a-f]{16}", 0),
    "issued": (r"(?:gh[opsru]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|-----BEGIN [A-Z ]*PRIVATE KEY-----)", r"gh[opsru]_|xox[abprs]-|PRIVATE KEY", 0),
}
BASE = ("assign", "access", "hex")
LEAST_VALUE = 12


def _candidates(text: Column, kind: str, rank: int) -> Column:
    pattern, needs, group = PATTERNS[kind]
    value = lambda s: F.regexp_extract(s["found"], pattern, group) if group else s["found"]
    spans = F.transform(matches(text, pattern, needs), lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end"), value(s).alias("value")))
    long = F.filter(spans, lambda s: F.length(s["value"]) >= LEAST_VALUE)
    return F.transform(long, lambda s: F.struct(s["start"], s["rank"], s["kind"], s["end"], F.sha2(s["value"], 256).alias("hash")))


def find_secrets(docs: DataFrame, text_col: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with an array of (start, rank, kind, end, hash), by start and then by kind."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumn(into, F.array_sort(F.concat(*[_candidates(text, k, i) for i, k in enumerate(PATTERNS)])))


def ownership(candidates: DataFrame) -> DataFrame:
    """Distinct owners and repositories of each ``hash``."""
    places = candidates.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("one"))
    owners = places.groupBy("hash", "owner").agg(F.count("*").alias("n"))
    return owners.groupBy("hash").agg(F.count("*").alias("n_owners"), F.sum("n").alias("n_repositories"))


def scan(docs: DataFrame, id_col: str = "doc_id", owner_col: str = "source", repository_col: str | None = None,
         text_col: str = "text", copied_owners: int = 3) -> DataFrame:
    """``id_col``, ``secrets``, and for each text how many values are copied or specific to their owner.

    Without ``repository_col`` every document is a repository of its own.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
                       F.coalesce(F.col(repository_col or id_col).cast("string"), F.lit("")).alias("repository"), F.col(text_col).alias("text"))
    found = find_secrets(rows).drop("text").withColumn("row", F.monotonically_increasing_id())
    found = stage(found, "secrets")  # the row numbers are fixed from here on
    each = found.select("row", "owner", "repository", F.explode("secrets.hash").alias("hash"))
    known = ownership(each)
    copied = F.count_if(F.col("n_owners") >= copied_owners)
    verdicts = each.join(known, "hash").groupBy("row").agg(
        copied.alias("n_copied"), (F.count("*") - copied).alias("n_owner_specific"), F.max("n_owners").alias("most_owners"))
    none = F.lit(0).cast("long")
    return found.join(verdicts, "row", "left").select(
        F.col("id").alias(id_col), "secrets", *[F.coalesce(c, none).alias(c) for c in ("n_copied", "n_owner_specific", "most_owners")])


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document; each source is an owner."""
    found = scan(read_table(spark, tables_dir, "documents"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *[count_kind(F.col("secrets"), k).alias(f"n_{k}") for k in BASE],
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"),
                        "n_copied", "n_owner_specific", "most_owners")
