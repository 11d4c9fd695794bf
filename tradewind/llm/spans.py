"""Where patterns match in a text, with built-in column functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FOUND = "array<struct<start:bigint,end:bigint,found:string,before:string>>"
#: Items of an array that are folded together.  A fold copies its result at each step, so long arrays are folded in blocks.
BLOCK = 256


def in_blocks(items: Column) -> Column:
    """``items`` as an array of arrays of at most ``BLOCK`` items."""
    cut = lambda all_items: F.transform(F.sequence(F.lit(1), F.size(all_items), F.lit(BLOCK)), lambda i: F.slice(all_items, i, BLOCK))
    blocks = F.transform(F.array(items), lambda all_items: F.when(F.size(all_items) > 0, cut(all_items)))
    return F.coalesce(blocks[0], F.array())


def matches(text: Column, pattern: str, needs: str, taken: int | None = None, context: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as an array of (start, end, found, before).

    Positions count code points; ``end`` is exclusive.  ``before`` holds up to ``context``
    characters before the match.  ``needs`` is a simpler pattern without which ``pattern`` can't
    match; texts without it are not searched further.  The gaps between the matches and the
    matches themselves add up to the places.

    With ``taken``, the pattern takes only so many characters and what is found is its first
    group, in a look-ahead from the same start; such spans may overlap.
    """
    none = F.array().cast(_FOUND)
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0 if taken is None else 1)).alias("found"))
    last = lambda *pieces: F.right(F.concat(*pieces), F.lit(context)) if context else F.lit("")

    def place(state: Column, part: Column) -> Column:
        found = part["found"]
        start = state["at"] + F.length(part["gap"])
        span = F.struct(start.alias("start"), (start + F.length(found)).alias("end"), found.alias("found"), last(state["before"], part["gap"]).alias("before"))
        read = found if taken is None else F.left(found, F.lit(taken))
        following = F.struct((start + F.length(read)).alias("at"), last(state["before"], part["gap"], read).alias("before"),
                             F.concat(state["spans"], F.array(span)).alias("spans"))
        return F.when(found.isNull(), state).otherwise(following)  # nothing is found after the last gap

    def place_block(state: Column, block: Column) -> Column:
        fresh = F.struct(state["at"].alias("at"), state["before"].alias("before"), none.alias("spans"))
        return F.aggregate(block, fresh, place, lambda end: F.struct(
            end["at"].alias("at"), end["before"].alias("before"), F.concat(state["blocks"], F.array(end["spans"])).alias("blocks")))

    zero = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("before"), F.array().cast(f"array<{_FOUND}>").alias("blocks"))
    found = F.aggregate(in_blocks(parts), zero, place_block, lambda state: F.flatten(state["blocks"]))
    return F.when(text.rlike(needs), found).otherwise(none)


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
