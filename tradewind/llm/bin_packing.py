"""Pack tokenised documents into as few training sequences as possible.

Documents stay whole; only those longer than a sequence are cut, into full sequences and a
rest.  What remains is bin packing.  Sequences are filled one after the other: the longest
piece that is left goes in first, and dynamic programming over the sums that the other
lengths can reach, held as the bits of one number, finds the fullest combination that fits
beside it (minimum bin slack).

Pieces of equal length are interchangeable, so the plan needs only how many pieces there are
of each length.  That is at most ``length`` numbers however large the table is.  A combination
found once is used for as many sequences as the pieces left allow, which also keeps the plan
small: every step uses up a length or at least halves what is left of it.  Pieces then find
their place by their rank among those of their length.

Defined cases: a null or empty text is only its end token.  Repeated rows are packed as often
as they stand, and rows without id like others.  An empty table gives no pieces.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.llm.packing import WordTokens
from tradewind.llm.rolling import text_slices
from tradewind.llm.staging import stage
from tradewind.sources.tables import read_table

LENGTH, END = 2048, 0
#: Texts encoded together, in bytes.
BLOCK_BYTES = 2 << 20
_PIECE = ["piece int", "start long", "length long", "ids_crc32 long", "task int", "nth long"]
_PLACE = ["sequence_id long", "offset long"]


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> WordTokens:
    """Kept by the worker process, so that its next task knows the words already."""
    return WordTokens(path)


def _cutting(tokenizer: str, length: int) -> Callable:
    """Pieces of a task's documents, numbered within the task for each length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, known, seen = TaskContext.get().partitionId(), _word_tokens(tokenizer).known, [0] * (length + 1)
        for batch in batches:
            for texts in text_slices(batch.column(1), BLOCK_BYTES):
                words = texts.words()
                ids, total = known.look_up(texts.data, words.hash, words.start, words.end)
                edges, rows = total[words.bounds].tolist(), []
                for row in range(texts.size):
                    own = np.append(ids[edges[row] : edges[row + 1]], np.uint32(END)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), length)):
                        part = own[start : start + length]
                        rows.append((texts.first + row, piece, start, len(part), zlib.crc32(part.tobytes()), task, seen[len(part)]))
                        seen[len(part)] += 1
                of_row, *columns = zip(*rows)
                arrays = [pa.array(c, pa.int32() if kind.endswith("int") else pa.int64()) for c, kind in zip(columns, _PIECE)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(of_row)), *arrays], names=["id", *(c.split()[0] for c in _PIECE)])

    return run


def fullest(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """How many pieces of each length to put together so that they fill ``capacity`` best.

    ``counts[n]`` pieces have the length n.  Of equally full combinations it is one with long pieces.
    """
    reached, steps = 1, []  # bit s: some pieces add up to s
    within = (1 << (capacity + 1)) - 1
    for size in np.flatnonzero(counts[: capacity + 1])[::-1].tolist():
        left, group = min(int(counts[size]), capacity // size), 1
        while left:  # groups of 1, 2, 4, ... pieces give every number of them
            group = min(group, left)
            steps.append((size, group, reached))
            reached |= reached << (size * group) & within
            left, group = left - group, group * 2
        if reached >> capacity:
            break
    total, used = reached.bit_length() - 1, {}
    for size, group, before in reversed(steps):
        if not before >> total & 1:
            used[size] = used.get(size, 0) + group
            total -= size * group
    return used


def plan(counts: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """How many sequences to fill with which pieces; ``counts[n]`` pieces have the length n."""
    left, found, capacity = counts.copy(), [], len(counts) - 1
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        used = fullest(left, capacity - longest)
        left[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        times = min(int(left[size]) // n for size, n in used.items())
        for size, n in used.items():
            left[size] -= n * times
        found.append((times, used))
    return found


def _places(steps: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Where the pieces of each length go.

    Columns: length, first rank among the pieces of that length, pieces in a sequence, first sequence, offset.
    """
    rows, taken, sequence = [], {}, 0
    for times, used in steps:
        offset = 0
        for size, n in sorted(used.items(), reverse=True):
            rows.append((size, taken.get(size, 0), n, sequence, offset))
            taken[size] = taken.get(size, 0) + n * times
            offset += n * size
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _placing(places: np.ndarray) -> Callable:
    """Add sequence and offset to pieces, whose last two columns are length and rank."""
    lengths = places[:, 0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            row = np.empty(len(size), np.int64)
            for length in np.unique(size):
                first, last = np.searchsorted(lengths, [length, length + 1])
                own = size == length
                row[own] = first + np.searchsorted(places[first:last, 1], rank[own], side="right") - 1
            _, start, together, sequence, offset = places[row].T
            copy, within = np.divmod(rank - start, together)
            arrays = [*batch.columns[:-1], pa.array(sequence + copy), pa.array(offset + within * size)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    return run


def pack_whole(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """One row for each piece of a document: its sequence and its offset there.

    ``tokenizer`` is the path of a word-level tokenizer file that all executors can read.
    """
    kind = f"id {docs.schema[id_col].dataType.simpleString()}"
    pieces = stage(docs.select(id_col, text_col).mapInArrow(_cutting(tokenizer, length), ", ".join([kind, *_PIECE])), "pieces")
    sizes = stage(pieces.groupBy("length", "task").count(), "piece_counts")
    counts = np.zeros(length + 1, np.int64)
    for size, n in sizes.groupBy("length").agg(F.sum("count")).collect():
        counts[size] = n
    before = F.sum("count").over(Window.partitionBy("length").orderBy("task")) - F.col("count")
    ranked = pieces.join(sizes.select("length", "task", before.alias("before")), ["length", "task"])
    ranked = ranked.select("id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"))
    packed = ranked.mapInArrow(_placing(_places(plan(counts))), ", ".join([kind, *_PIECE[:4], *_PLACE]))
    return packed.withColumnRenamed("id", id_col)


def fullest_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in as few sequences of 2048 tokens as possible, by the tokenizer ``word_bpe_49k``."""
    return pack_whole(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
