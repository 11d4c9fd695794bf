"""Find and mask personal data with built-in column functions.

Regular expressions propose spans.  Validators confirm them: Luhn's checksum for card
numbers, modulo 97 for bank accounts (IBAN), value ranges for addresses and digit counts
for phone numbers.  Each kind has a score, which words shortly before the span raise, such
as "call" before a phone number.  Some patterns are too weak to count by themselves and only
reach ``LEAST_SCORE`` with such a word.

The patterns are written so that a long run of letters or digits is read once.

A bank account has as many characters as its country's accounts have, so what follows it is
never taken for a part of it.  Each start is tried, also within a span that fails its checksum.

Defined cases: a null text counts as empty and has no spans.  Spans of one kind never
overlap, except for bank accounts that both pass their checksum; spans of different kinds
may, and masking covers them together.  Country codes without a known length start no account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.spans import count_kind, in_blocks, joined, matches
from tradewind.sources.tables import read_table

#: Characters of a bank account number, and the countries whose numbers have so many.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNT = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in ACCOUNT_LENGTHS.items())
#: kind: pattern, simpler pattern that it needs, score, words before it that raise the score.
PATTERNS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", r"@[A-Za-z0-9-]", 0.9, "mail|contact|write"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", 0.6, "ip|host|server|address"),
    "card": (r"[0-9](?:[ -]?[0-9])++", r"[0-9](?:[ -]?[0-9]){12}", 0.8, "card|visa|credit|pay"),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", 0.7, "phone|tel|call|mobile|fax"),
    "iban": (rf"(?<![A-Z0-9])(?=({_ACCOUNT})(?![A-Z0-9]))[A-Z]{{2}}[0-9]{{2}}", r"[A-Z]{2}[0-9]{2}[ A-Z0-9]{11}", 0.9, "iban|account|bank"),
    "local_phone": (r"(?<![0-9+()-])(?:\([0-9]{3}\) ?|[0-9]{3}[ -])[0-9]{3}[ -][0-9]{4}(?![0-9-])", r"[0-9]{3}[ -][0-9]{4}", 0.3, "phone|tel|call|mobile|fax"),
}
BASE = ("email", "ip", "card", "phone")
LEAST_SCORE, CONTEXT_BONUS, CONTEXT_CHARS = 0.5, 0.3, 40


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Every second digit from the right is doubled; the digit sums add up to a multiple of ten."""
    def value(char: Column, place: Column) -> Column:
        doubled = char.cast("int") * (1 + place % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    values = F.transform(F.split(F.reverse(digits), ""), value)
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def _mod_97(account: Column) -> Column:
    """The first four characters go last, letters count as 10 to 35, and the number leaves 1."""
    plain = F.regexp_replace(account, " ", "")
    turned = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    codes = F.transform(F.split(turned, ""), lambda c: F.when(c < "A", c.cast("int")).otherwise(F.ascii(c) - 55))
    return F.aggregate(codes, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        short = lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "")
        return F.forall(F.split(found, r"\."), lambda p: (F.length(short(p)) <= 3) & (F.left(short(p), F.lit(3)).cast("int") <= 255))
    if kind == "card":
        return F.length(_digits(found)).between(13, 19) & _luhn(_digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    if kind == "iban":
        return _mod_97(found)
    return F.lit(True)


def _scored(text: Column, kind: str) -> Column:
    pattern, needs, score, words = PATTERNS[kind]
    valid = F.filter(matches(text, pattern, needs, 4 if kind == "iban" else None, CONTEXT_CHARS), lambda s: _valid(kind, s["found"]))

    def span(s: Column) -> Column:
        near = F.when(s["before"].rlike(rf"(?i)\b(?:{words})"), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(F.lit(kind).alias("kind"), s["start"], s["end"], F.least(F.lit(1.0), F.lit(score) + near).alias("score"))

    return F.filter(F.transform(valid, span), lambda s: s["score"] >= LEAST_SCORE)


def find_personal_data(docs: DataFrame, text_col: str = "text", into: str = "personal") -> DataFrame:
    """``docs`` with an array of (kind, start, end, score), by kind and then by start."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumn(into, F.concat(*[_scored(text, kind) for kind in PATTERNS]))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each span replaced by its kind in angle brackets; a null text stays null."""
    found = find_personal_data(docs, text_col, "_personal")
    text = F.col(text_col)

    def step(state: Column, s: Column) -> Column:
        gap = F.substr(state["piece"], (state["at"] - state["first"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        fresh = F.concat(state["out"], gap, F.lit("<"), s["kind"], F.lit(">"))
        return F.struct(state["first"].alias("first"), state["piece"].alias("piece"), F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= state["at"], fresh).otherwise(state["out"]).alias("out"))

    def mask_block(state: Column, block: Column) -> Column:
        """Only the piece of text that a block of spans lies in is searched for their places."""
        size = F.greatest(F.array_max(block["end"]) - state["at"], F.lit(0))
        piece = F.substr(text, (state["at"] + 1).cast("int"), size.cast("int"))
        zero = F.struct(state["at"].alias("first"), piece.alias("piece"), state["at"].alias("at"), F.lit("").alias("out"))
        return F.aggregate(block, zero, step, lambda end: F.struct(end["at"].alias("at"), F.concat(state["out"], F.array(end["out"])).alias("out")))

    by_start = F.array_sort(F.transform("_personal", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    zero = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out"))
    masked = F.aggregate(in_blocks(by_start), zero, mask_block,
                         lambda s: F.concat(F.array_join(s["out"], ""), F.substr(text, (s["at"] + 1).cast("int"))))
    return found.withColumn(text_col, F.when(F.size("_personal") > 0, masked).otherwise(text)).drop("_personal")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("personal", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *[count_kind(F.col("personal"), k).alias(f"n_{k}") for k in BASE],
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("personal")).alias("spans"),
                        *[count_kind(F.col("personal"), k).alias(f"n_{k}") for k in PATTERNS if k not in BASE])
