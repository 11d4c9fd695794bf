"""Rearrange documents so that a language model learns to fill in their middle.

A document is cut at two of its units (a run of Latin letters, or any other single
character) into prefix, middle and suffix, and written with the middle last.  Where to cut
follows from the document's id alone, so a rerun gives the same text.

Finding the cuts needs the number of units before each place.  Much of a corpus repeats, so
the texts are cut into chunks where a rolling hash of the last ``WINDOW`` bytes says so:
equal passages give equal chunks wherever they stand.  A worker remembers a summary of each
chunk, looked up by its whole content: its units and characters, and whether letters touch
its edges.  Summaries add up to a document's, less one unit wherever a run of letters
crosses from one chunk into the next, and only the chunks that hold a cut are looked at
again.

Defined cases: null and empty texts, and texts that contain one of the marks, stay plain,
which loses nothing.  Rows whose id is missing are all cut by the hash of an empty id.
Repeated rows are cut alike.  Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.rolling import TextSlice, text_slices
from tradewind.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 documents, how many are rearranged, and how many of those have the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20
#: Bytes that decide whether a chunk ends after them; the mean and the largest size of a chunk.
WINDOW, MEAN_CHUNK, LARGEST_CHUNK = 16, 256, 4096
#: Bytes of chunks that a worker remembers; beyond that it forgets them and starts anew.
REMEMBERED = 32 << 20

_CODES = np.random.Generator(np.random.PCG64(11)).integers(0, 1 << 32, 256, dtype=np.uint32)
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[65:91] = _IS_LETTER[97:123] = True
_OUTPUT = pa.schema([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])


def _characters(data: np.ndarray) -> np.ndarray:
    """Which bytes begin a character in UTF-8?"""
    return (data & 0xC0) != 0x80


def _unit_starts(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Which bytes begin a unit, if each of the chunks that begin at ``edges`` stood alone?"""
    letter = _IS_LETTER[data]
    goes_on = np.zeros(len(data), bool)
    goes_on[1:] = letter[1:] & letter[:-1]
    goes_on[edges] = False
    return _characters(data) & ~goes_on


def chunk_edges(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the chunks of several documents begin, and the end of the last one."""
    rolling = _CODES[data]
    for step in (1, 2, 4, 8):  # sums over the last 2, 4, 8 and 16 bytes
        rolling[step:] += rolling[:-step] << np.uint32(step)
    cuts = np.flatnonzero(rolling < (1 << 32) // MEAN_CHUNK) + 1
    in_document = cuts - bounds[np.searchsorted(bounds, cuts, side="right") - 1]
    edges = np.union1d(cuts[in_document >= WINDOW], bounds)
    sizes = np.diff(edges)
    for long in np.flatnonzero(sizes > LARGEST_CHUNK):
        edges = np.concatenate([edges, np.arange(edges[long], edges[long + 1], LARGEST_CHUNK)])
    within = np.append(~_characters(data), False)
    for _ in range(3):  # back to the start of a character
        edges = edges - within[edges]
    return np.unique(edges)


class ChunkMemory:
    """Summaries of chunks by their content: units, characters, and whether letters begin and end it."""

    def __init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.summaries, self.bytes = np.zeros((0, 4), np.int64), 0

    def look_up(self, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        if self.bytes > REMEMBERED:
            self._forget()
        raw, known, new = data.tobytes(), self.known, []
        rows = np.empty(len(edges) - 1, np.int64)
        places = edges.tolist()
        for i, (start, end) in enumerate(zip(places, places[1:])):
            chunk = raw[start:end]
            row = known.get(chunk)
            if row is None:
                row = known[chunk] = len(known)
                new.append(chunk)
            rows[i] = row
        if new:
            self.summaries = np.concatenate([self.summaries, self._summarise(new)])
        return self.summaries[rows]

    def _summarise(self, chunks: list[bytes]) -> np.ndarray:
        data = np.frombuffer(b"".join(chunks), np.uint8)
        self.bytes += len(data)
        ends = np.cumsum([len(c) for c in chunks])
        starts = np.concatenate([[0], ends[:-1]])
        units = np.add.reduceat(_unit_starts(data, starts), starts, dtype=np.int64)
        characters = np.add.reduceat(_characters(data), starts, dtype=np.int64)
        return np.stack([units, characters, _IS_LETTER[data[starts]], _IS_LETTER[data[ends - 1]]], axis=1)


class UnitIndex:
    """The units of a slice's documents, counted from the summaries of their chunks."""

    def __init__(self, texts: TextSlice, memory: ChunkMemory):
        self.data, self.edges = texts.data, chunk_edges(texts.data, texts.bounds)
        units, characters, opens, closes = memory.look_up(self.data, self.edges).T
        #: Does the chunk begin within a run of letters that the chunk before it began?
        self.joined = np.zeros(len(units), bool)
        self.joined[1:] = (opens[1:] & closes[:-1]).astype(bool)
        self.chunks = np.searchsorted(self.edges, texts.bounds)
        self.joined[self.chunks[:-1][np.diff(texts.bounds) > 0]] = False
        self.units = np.concatenate([[0], np.cumsum(units - self.joined)])
        self.characters = np.concatenate([[0], np.cumsum(characters)])
        self.counts = np.diff(self.units[self.chunks])

    def place(self, document: int, units: int) -> tuple[int, int]:
        """The byte in the slice, and the characters of the document, after its first ``units`` units."""
        first, last = self.chunks[document], self.chunks[document + 1]
        wanted = self.units[first] + units
        if units == self.counts[document]:
            return int(self.edges[last]), int(self.characters[last] - self.characters[first])
        chunk = int(np.searchsorted(self.units, wanted, side="right")) - 1
        start = int(self.edges[chunk])
        data = self.data[start : self.edges[chunk + 1]]
        at = np.flatnonzero(_unit_starts(data, np.zeros(1, np.int64)))[wanted - self.units[chunk] + self.joined[chunk]]
        return start + int(at), int(self.characters[chunk] - self.characters[first] + np.count_nonzero(_characters(data[:at])))


def _draws(seed: int, name: object) -> list[int]:
    """Four numbers below 2**32 for a document's id."""
    digest = hashlib.sha256(f"{seed}:{'' if name is None else name}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12)]


def _rearranging(seed: int) -> Callable:
    marks = prefix_mark, suffix_mark, middle_mark = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = ChunkMemory()
        for batch in batches:
            names = batch.column(0).to_pylist()
            for texts in text_slices(batch.column(1)):
                index, raw, bounds, rows = UnitIndex(texts, memory), texts.data.tobytes(), texts.bounds.tolist(), []
                for i, name in enumerate(names[texts.rows()]):
                    begin, end, n = bounds[i], bounds[i + 1], int(index.counts[i])
                    one, other, share, order = _draws(seed, name)
                    if begin == end or share % 100 >= REARRANGED or any(raw.find(m, begin, end) >= 0 for m in marks):
                        rows.append((n, "plain", None, None, raw[begin:end]))
                        continue
                    first, second = sorted((one % (n + 1), other % (n + 1)))
                    (left, before), (right, until) = index.place(i, first), index.place(i, second)
                    prefix, middle, suffix = raw[begin:left], raw[left:right], raw[right:end]
                    if order % 100 < SUFFIX_FIRST:
                        form, output = "spm", (suffix_mark, suffix, prefix_mark, prefix, middle_mark, middle)
                    else:
                        form, output = "psm", (prefix_mark, prefix, suffix_mark, suffix, middle_mark, middle)
                    rows.append((n, form, before, until - before, b"".join(output)))
                columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), _OUTPUT)]
                own = batch.column(0).slice(texts.first, texts.size)
                yield pa.RecordBatch.from_arrays([own, *columns], names=["id", *_OUTPUT.names])

    return run


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """For each document: its units ``n``, its ``form`` (plain, psm or spm), the characters of prefix and middle, and ``output``."""
    columns = "n long, form string, prefix_chars long, middle_chars long, output string"
    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(id_col, text_col).mapInArrow(_rearranging(seed), f"id {kind}, {columns}")
    return found.withColumnRenamed("id", id_col)


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from what it returned."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    in_order = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(in_order)


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their middle last: sizes, and digests of the new and of the restored text."""
    found = fill_in_middle(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
