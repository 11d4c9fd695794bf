"""Find the places where texts repeat each other over at least ``window`` tokens.

Comparing every window of every text would shuffle a row per token.  Instead:

1. *Seed.*  Each window names one anchor, its smallest ``gram``-token shingle.  Equal
   windows name the same anchor, so only one row per anchor travels, with a hash of its
   region: the tokens of all windows that named it.
2. *Settle.*  Rows meet by anchor.  Equal regions settle all their windows at once.
   Anchors that nobody shares are dropped.
3. *Extend.*  What remains are anchors near the ends of a repeat, where the surroundings
   differ.  Their texts are visited again and the match is extended both ways.

Each task first settles what it can within its own batch and sends one row for each set
of equal regions, so a passage that stands in a third of all texts is no hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.rolling import TextSlice, gram_hash, prefix_sums, span_hash, starts_inside, text_slices, winnow

#: What a row says: COVERED tokens; an OPEN anchor to extend; a region that ASKs whether
#: others share it; an ECHO that only answers others.
COVERED, OPEN, ASK, ECHO = range(4)
#: Regions of one anchor in one batch beyond which they go straight to the extension.
BUSY = 16
ROW = "state byte, key long, sub long, doc long, tag int, start int, count int"
NAMES = ["state", "key", "sub", "doc", "tag", "start", "count"]
_TYPES = [np.int8, np.int64, np.int64, np.int64, np.int32, np.int32, np.int32]


@dataclass(frozen=True)
class Repeat:
    """What counts as a repeat.

    ``tokens`` gives a slice's 64-bit token codes and the bounds of its documents.  With
    ``first_stays``, a window is a repeat where a document with a smaller id has it too;
    otherwise wherever it stands twice.
    """

    window: int
    gram: int
    first_stays: bool
    tokens: Callable[[TextSlice], tuple[np.ndarray, np.ndarray]]


def row_batch(columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.astype(t, copy=False)) for c, t in zip(columns, _TYPES)], names=NAMES)


def column_of(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(batch.schema.get_field_index(name)).to_numpy(zero_copy_only=False)


def merge_spans(group: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join touching or overlapping spans of the same group; ``group`` counts from 0."""
    if not len(start):
        return group, start, end
    order = np.lexsort((start, group))
    group, start, end = group[order], start[order].astype(np.int64), end[order].astype(np.int64)
    shift = group.astype(np.int64) * (int(end.max()) + 2)  # spans of different groups never touch
    reach = np.maximum.accumulate(end + shift)
    fresh = np.ones(len(start), bool)
    fresh[1:] = start[1:] + shift[1:] > reach[:-1]
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(start)) - 1
    return group[first], start[first], reach[last] - shift[first]


def _settle(key: np.ndarray, sub: np.ndarray, doc: np.ndarray, first_stays: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per row: is it repeated elsewhere, must it speak for its region, how many regions share its key, first of its key.

    The first of equal regions speaks for them, and so does each that can't be settled here.
    """
    order = np.lexsort((doc, sub, key))
    k, s, d = key[order], sub[order], doc[order]
    new_key = np.ones(len(k), bool)
    new_key[1:] = k[1:] != k[:-1]
    new = new_key.copy()
    new[1:] |= s[1:] != s[:-1]
    run = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    group = np.cumsum(new_key) - 1
    regions = np.bincount(group[first], minlength=group[-1] + 1)[group]
    repeated = d > d[first][run] if first_stays else np.bincount(run)[run] > 1
    back = np.empty(len(order), np.int64)
    back[order] = np.arange(len(order))
    return repeated[back], (new | ~repeated)[back], regions[back], new_key[back]


def _ask(rows: list[np.ndarray], repeat: Repeat) -> pa.RecordBatch:
    """Settle one batch's regions among themselves and say what still has to be asked.

    ``rows``: key, sub, doc, tag, start, count and the number of the document in the batch.
    """
    key, sub, doc, tag, start, count, place = rows
    repeated, first, regions, leads = _settle(key, sub, doc, repeat.first_stays)
    busy = regions > BUSY
    at = np.flatnonzero(repeated)
    group, begin, end = merge_spans(place[at], start[at], start[at] + count[at] - 1 + repeat.window)
    some = np.zeros(int(place.max()) + 1, np.int64)
    some[place] = np.arange(len(place))
    some = some[group]
    spread = (doc[some] * 31 + begin).astype(np.int64)  # no one asks for these; any key will do
    covered = [np.full(len(group), COVERED), spread, spread, doc[some], tag[some], begin, end - begin]
    parts = [covered]
    for state, chosen in ((ASK, first & ~busy), (OPEN, first & busy), (ECHO, leads & busy)):
        at = np.flatnonzero(chosen)
        own = doc[at] * 31 + start[at] if state == OPEN else key[at]
        parts.append([np.full(len(at), state), own, sub[at], doc[at], tag[at], start[at], count[at]])
    return row_batch([np.concatenate(c) for c in zip(*parts)])


def slices_with_keys(batch: pa.RecordBatch, repeat: Repeat) -> Iterator[tuple]:
    docs, tags = column_of(batch, "doc"), column_of(batch, "tag")
    for texts in text_slices(batch.column(batch.schema.get_field_index("text"))):
        codes, bounds = repeat.tokens(texts)
        yield texts, docs[texts.rows()], tags[texts.rows()], prefix_sums(codes), bounds


def _anchors(repeat: Repeat) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for texts, docs, tags, prefix, bounds in slices_with_keys(batch, repeat):
                grams = gram_hash(prefix, repeat.gram)
                owner = winnow(grams, repeat.window - repeat.gram + 1)
                if not len(owner):
                    continue
                owner[~starts_inside(bounds, repeat.window)[: len(owner)]] = -1
                edge = np.flatnonzero(np.diff(owner, prepend=-2))
                stop = np.append(edge[1:], len(owner))
                inside = owner[edge] >= 0
                start, stop = edge[inside], stop[inside]
                place = np.searchsorted(bounds, start, side="right") - 1
                key = grams[owner[start]].view(np.int64)
                sub = span_hash(prefix, start, stop - 1 + repeat.window).view(np.int64)
                found.append([key, sub, docs[place], tags[place], start - bounds[place], stop - start, place + texts.first])
            found = [f for f in found if len(f[0])]
            if found:
                yield _ask([np.concatenate(c) for c in zip(*found)], repeat)

    return run


def whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut a stream sorted by ``key`` anew, so that no key is split between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = column_of(batch, "key")
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if cut or (held and column_of(held[-1], "key")[-1] != keys[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _answering(repeat: Repeat) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches):
            cols = [table.column(n).to_numpy() for n in NAMES]
            state, key, sub, doc, tag, start, count = cols
            told = state <= OPEN
            asks = np.flatnonzero(~told)
            out = [[c[told] for c in cols]]
            if len(asks):
                repeated, first, regions, _ = _settle(key[asks], sub[asks], doc[asks], repeat.first_stays)
                mine = state[asks] == ASK
                at = asks[repeated & mine]
                out.append([np.full(len(at), COVERED), key[at], sub[at], doc[at], tag[at], start[at], count[at] - 1 + repeat.window])
                busy = np.isin(key[asks], key[state == ECHO])
                at = asks[first & mine & ((regions > 1) | busy)]
                out.append([np.full(len(at), OPEN), key[at], sub[at], doc[at], tag[at], start[at], count[at]])
            merged = [np.concatenate(c) for c in zip(*out)]
            if len(merged[0]):
                yield row_batch(merged)

    return run


def answers(rows: DataFrame, repeat: Repeat) -> DataFrame:
    """Answer the rows that ASK; the others but ECHO pass through."""
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(_answering(repeat), ROW)


def seeds(texts: DataFrame, repeat: Repeat) -> DataFrame:
    """Covered spans and open anchors of ``texts`` (doc, tag, text)."""
    return answers(texts.mapInArrow(_anchors(repeat), ROW), repeat)


def list_column(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, pa.StructArray]:
    """Row number and value of the elements of a list column."""
    column = batch.column(batch.schema.get_field_index(name))
    column = pa.array([], column.type) if not len(column) else column
    rows = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(rows)), rows), column.flatten()


def _extensions(repeat: Repeat) -> Callable:
    """Every window around the open anchors of each text, from the farthest left to the farthest right."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, spans = list_column(batch, "spans")
            first, many = (spans.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
            found = []
            for texts, docs, tags, prefix, bounds in slices_with_keys(batch, repeat):
                mine = slice(*np.searchsorted(row, [texts.first, texts.first + texts.size]))
                place, count = row[mine] - texts.first, many[mine]
                if not len(place):
                    continue
                begin = np.repeat(bounds[place] + first[mine] - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
                place = np.repeat(place, count)
                key = span_hash(prefix, begin, begin + repeat.window).view(np.int64)
                found.append([key, key, docs[place], tags[place], begin - bounds[place], np.ones(len(key), np.int64), place + texts.first])
            if found:
                yield _ask([np.concatenate(c) for c in zip(*found)], repeat)

    return run


def per_text(rows: DataFrame) -> DataFrame:
    """One row for each text with the list of its (start, count)."""
    return rows.groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "count")).alias("spans"))


def extend(texts: DataFrame, anchors: DataFrame, repeat: Repeat) -> DataFrame:
    """Covered spans found by extending open anchors both ways within their texts."""
    around = texts.join(per_text(anchors), ["doc", "tag"])
    return answers(around.mapInArrow(_extensions(repeat), ROW), repeat)


def keep_mask(batch: pa.RecordBatch, texts: TextSlice, bounds: np.ndarray) -> np.ndarray:
    """Which tokens of a slice no span covers; ``spans`` holds (start, count) by row."""
    row, spans = list_column(batch, "spans")
    mine = slice(*np.searchsorted(row, [texts.first, texts.first + texts.size]))
    base = bounds[row[mine] - texts.first]
    start, count = (spans.field(i).to_numpy(zero_copy_only=False)[mine].astype(np.int64) for i in (0, 1))
    depth = np.zeros(int(bounds[-1]) + 1, np.int32)
    np.add.at(depth, base + start, 1)
    np.add.at(depth, base + start + count, -1)
    return np.cumsum(depth[:-1]) == 0
