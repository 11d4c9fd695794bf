"""Remove every byte string that the corpus holds twice (suffix sort).

A byte goes if it lies in a string of ``min_bytes`` bytes that also starts anywhere else,
in the same document or another; all copies go, and no match crosses a document's end.

Sorting the suffixes of a whole corpus would move it many times over.  ``repeats`` first
settles long equal regions and leaves the surroundings of the anchors where a repeat
begins or ends.  Only the suffixes that start there are sorted: those that share an anchor
at the same distance go to one task, where a merge sort orders them.  Two suffixes are
compared by prefix polynomial hashes: a binary search finds their common extension, so a
comparison costs the logarithm of the length.  Neighbours that agree on ``min_bytes`` are
compared byte by byte before they count, so a hash collision removes nothing.

Anchors with very many surroundings are dealt over several tasks; what a task can't settle
by itself is then matched between tasks by hash.

Defined cases: a null text counts as empty.  Texts shorter than ``min_bytes`` stay whole.
Equal rows repeat each other, so both lose their text if it is long enough.  Where a cut
leaves part of a multi-byte character, ``kept`` is not valid UTF-8; it is binary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.repeats import (
    ASK, BUSY, COVERED, ECHO, OPEN, ROW, Repeat, answers, column_of, keep_mask, list_column, merge_spans,
    per_text, row_batch, seeds, slices_with_keys,
)
from tradewind.llm.rolling import byte_codes, gram_hash, powers, prefix_sums, text_slices, winnow
from tradewind.llm.staging import original_id, row_key, stage
from tradewind.sources.tables import read_table

_CONTEXT = "key long, doc long, tag int, start int, count int, lead int, shared boolean, bytes binary"


def byte_repeat(min_bytes: int) -> Repeat:
    return Repeat(min_bytes, max(1, min_bytes // 2), False, lambda texts: (byte_codes(texts.data), texts.bounds))


def _surroundings(repeat: Repeat) -> Callable:
    """The bytes around each open anchor, keyed by the anchor.

    Where one batch has very many of them, they get a key of their own and are marked as
    shared, and one empty row tells the others under the anchor's key.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, spans = list_column(batch, "spans")
            first, many = (spans.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
            for texts, docs, tags, prefix, bounds in slices_with_keys(batch, repeat):
                mine = slice(*np.searchsorted(row, [texts.first, texts.first + texts.size]))
                place, count = row[mine] - texts.first, many[mine]
                if not len(place):
                    continue
                grams = gram_hash(prefix, repeat.gram)
                begin = bounds[place] + first[mine]
                anchor = winnow(grams, repeat.window - repeat.gram + 1)[begin]
                key = grams[anchor].view(np.int64)
                _, group, size = np.unique(key, return_inverse=True, return_counts=True)
                busy = size[group] > BUSY
                told = np.flatnonzero(busy)[np.unique(key[busy], return_index=True)[1]]
                raw = texts.data.tobytes()
                cut = [raw[b : b + c - 1 + repeat.window] for b, c in zip(begin.tolist(), count.tolist())]
                own = np.where(busy, key ^ hash((int(docs[place[0]]), int(tags[place[0]]))), key)
                both = lambda a, b: np.concatenate([a, b])
                none = np.zeros(len(told), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(both(own, key[told])), pa.array(both(docs[place], docs[place[told]])),
                     pa.array(both(tags[place], tags[place[told]]).astype(np.int32)),
                     pa.array(both(begin - bounds[place], none).astype(np.int32)), pa.array(both(count, none).astype(np.int32)),
                     pa.array(both(anchor - begin, none).astype(np.int32)), pa.array(both(busy, np.ones(len(told), bool))),
                     pa.array(cut + [b""] * len(told), pa.binary())],
                    names=["key", "doc", "tag", "start", "count", "lead", "shared", "bytes"],
                )

    return run


class SuffixOrder:
    """Orders suffixes of one byte array by their first ``length`` bytes."""

    def __init__(self, data: np.ndarray, length: int):
        self.data, self.length = data, length
        self.prefix = prefix_sums(byte_codes(data))
        self.back = powers(len(self.prefix))[1]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of suffixes a and b, by binary search over prefix hashes."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.length)
        for _ in range(int(self.length).bit_length()):
            middle = (low + high + 1) >> 1
            same = (self.prefix[a + middle] - self.prefix[a]) * self.back[a] == (self.prefix[b + middle] - self.prefix[b]) * self.back[b]
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Is suffix a less than suffix b?  ``ties`` answers for equal ones."""
        x, y = self.data[a], self.data[b]
        out = x < y
        level = np.flatnonzero(x == y)  # the first byte often decides
        if len(level):
            a, b = a[level], b[level]
            shared = self.common(a, b)
            equal = shared == self.length
            shared = np.minimum(shared, self.length - 1)
            out[level] = np.where(equal, ties[level], self.data[a + shared] < self.data[b + shared])
        return out

    def sort(self, suffix: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Indices that order ``suffix`` within each ``group``: all groups' merge sorts run side by side."""
        order = np.argsort(group, kind="stable")
        starts = np.flatnonzero(np.diff(group[order], prepend=-1))
        sizes = np.diff(np.append(starts, len(order)))
        base, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
        rank = np.arange(len(order)) - base
        width = 1
        while width < (sizes.max() if len(sizes) else 0):
            block = rank // width
            low = (block ^ 1) * width  # the run to merge with
            at = np.flatnonzero(low < size)
            low, left = low[at] + base[at], (block[at] & 1) == 0
            first, high = low.copy(), np.minimum(low + width, base[at] + size[at])
            own = suffix[order[at]]
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) >> 1
                less = self.before(suffix[order[middle]], own[open_], ~left[open_])
                low[open_] = np.where(less, middle + 1, low[open_])
                high[open_] = np.where(less, high[open_], middle)
            target = np.arange(len(order))
            target[at] = at + (low - first) - np.where(left, 0, width)
            merged = np.empty_like(order)
            merged[target] = order
            order = merged
            width *= 2
        return order

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Do the suffixes agree on ``length`` bytes?  Hashes propose, bytes decide."""
        out = (self.prefix[a + self.length] - self.prefix[a]) * self.back[a] == (self.prefix[b + self.length] - self.prefix[b]) * self.back[b]
        step = np.arange(self.length)
        said = np.flatnonzero(out)
        for i in range(0, len(said), 20_000):
            at = said[i : i + 20_000]
            out[at] = (self.data[a[at, None] + step] == self.data[b[at, None] + step]).all(axis=1)
        return out


def _sorted_matches(batch: pa.RecordBatch, window: int, split: list[int]) -> pa.RecordBatch | None:
    """Covered spans among some surroundings, and what must be asked elsewhere."""
    key, doc, tag, start, count, lead, shared = (column_of(batch, n) for n in ("key", "doc", "tag", "start", "count", "lead", "shared"))
    column = batch.column(batch.schema.get_field_index("bytes")).cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    count = count.astype(np.int64)
    total = int(count.sum())
    if not total:
        return None
    owner = np.repeat(np.arange(len(count)), count)
    step = np.arange(total) - np.repeat(np.cumsum(count) - count, count)
    distinct, code = np.unique(key, return_inverse=True)
    group = code[owner] * (window + 1) + (lead[owner] - step)  # equal windows have their anchor at the same distance
    suffix = offsets[owner] - offsets[0] + step
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    suffixes = SuffixOrder(data, window)
    order = suffixes.sort(suffix, group)
    near = np.flatnonzero(group[order[1:]] == group[order[:-1]])
    near = near[suffixes.equal(suffix[order[near]], suffix[order[near + 1]])]
    twin = np.zeros(total + 1, bool)  # by rank: equal to the one before
    twin[near + 1] = True
    repeated = np.zeros(total, bool)
    repeated[order] = twin[:-1] | twin[1:]
    at = np.flatnonzero(repeated)
    own, begin, end = merge_spans(owner[at], start[owner[at]] + step[at], start[owner[at]] + step[at] + window)
    spread = doc[own] * 31 + begin
    parts = [[np.full(len(own), COVERED), spread, spread, doc[own], tag[own], begin, end - begin]]
    open_keys = (np.bincount(code, shared) > 0) | np.isin(distinct, split)
    leads = np.zeros(total, bool)
    leads[order] = ~twin[:-1]
    for state, chosen in ((ASK, leads & ~repeated), (ECHO, leads & repeated)):
        at = np.flatnonzero(chosen & open_keys[code[owner]])
        whole = ((suffixes.prefix[suffix[at] + window] - suffixes.prefix[suffix[at]]) * suffixes.back[suffix[at]]).view(np.int64)
        parts.append([np.full(len(at), state), whole, whole, doc[owner[at]], tag[owner[at]], start[owner[at]] + step[at], np.ones(len(at))])
    return row_batch([np.concatenate(c) for c in zip(*parts)])


def _suffix_sort(window: int) -> Callable:
    """Sort a stream of surroundings batch by batch; keys that reach over a batch's end are asked for again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before = None, None
        for batch in _with_end(batches):
            if held is not None:
                keys = column_of(held, "key")
                after = column_of(batch, "key")[0] if batch is not None else None
                found = _sorted_matches(held, window, [k for k in (before, after) if k is not None])
                if found is not None:
                    yield found
                before = keys[-1]
            held = batch

    return run


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None


def covered_bytes(texts: DataFrame, repeat: Repeat) -> DataFrame:
    """All spans of ``texts`` (doc, tag, text) to remove, one row for each text that has any."""
    found = stage(seeds(texts, repeat), "suffixes")
    around = texts.join(per_text(found.where(F.col("state") == OPEN)), ["doc", "tag"])
    around = around.mapInArrow(_surroundings(repeat), _CONTEXT)
    more = around.repartition("key").sortWithinPartitions("key").mapInArrow(_suffix_sort(repeat.window), ROW)
    more = answers(more, repeat)
    return per_text(found.where(F.col("state") == COVERED).unionByName(more.where(F.col("state") == COVERED)))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, runs, kept = [], [], [], []
        for texts in text_slices(batch.column(batch.schema.get_field_index("text"))):
            keep = keep_mask(batch, texts, texts.bounds)
            gone = np.append(0, np.cumsum(~keep))
            fresh = ~keep
            fresh[1:] &= keep[:-1] | np.isin(np.arange(1, len(keep)), texts.bounds)
            fresh = np.append(0, np.cumsum(fresh))
            left, edge = texts.data[keep].tobytes(), (texts.bounds - gone[texts.bounds]).tolist()
            kept += [left[a:b] for a, b in zip(edge, edge[1:])]
            sizes.append(np.diff(texts.bounds))
            removed.append(np.diff(gone[texts.bounds]))
            runs.append(np.diff(fresh[texts.bounds]))
        numbers = [pa.array(np.concatenate(x).astype(np.int64) if x else [], pa.int64()) for x in (sizes, removed, runs)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(batch.schema.get_field_index("doc")), *numbers, pa.array(kept, pa.binary())],
            names=["doc", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 200) -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` and the remaining bytes ``kept`` for every document."""
    texts = docs.select(*row_key(id_col, text_col), F.col(text_col).alias("text"))
    spans = covered_bytes(texts, byte_repeat(min_bytes))
    kept = texts.join(spans, ["doc", "tag"], "left").select("doc", "text", "spans")
    kept = kept.mapInArrow(_cut, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.select(original_id(docs, id_col), "n_bytes", "n_removed", "n_spans", "kept")


def repeated_strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps once strings of 200 bytes that the corpus holds twice are gone."""
    kept = drop_repeated_strings(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
