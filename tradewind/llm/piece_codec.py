"""Encode texts into vocabulary pieces and back, also texts too long for one task.

An encoding is the segmentation with the highest sum of piece scores.  The vocabulary file
ranks its pieces; a piece of rank r scores ``-log(r + 1)`` less ``PIECE_COST``, by Zipf's law.
Every byte is also a piece of its own, with a low score, so every text has an encoding.

No piece spans the start of a word (a run of spaces and what follows it), so the best
segmentation is found word by word, and each distinct word once.

A text of more than ``CHUNK`` characters is cut into chunks that are encoded in parallel.  A
piece may reach over a chunk's end; the number of bytes by which it does is the state
between two chunks.  Each chunk yields a matrix with the best score for each state before and
after it.  These matrices combine by (max, +), which is associative, so a scan in log(n) steps
gives the best state at each boundary.  Each chunk then traces its own pieces back.

Defined cases: a null or empty text has no pieces.  Decoding restores every text exactly,
also runs of spaces and the mark that the file uses for spaces.  Repeated rows are encoded
once if they are long.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.rolling import TextSlice, byte_codes, gram_hash, prefix_sums, span_hash, text_slices
from tradewind.llm.staging import original_id, row_key, stage
from tradewind.llm.word_ids import WordIds
from tradewind.sources.tables import read_table

CHUNK = 1 << 17
PIECE_COST = 4.0
#: Texts encoded together, in bytes.
BLOCK_BYTES = 1 << 20
_LOW = -1e18


class Pieces:
    """A vocabulary file's pieces as byte strings, with spaces written as spaces."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        self.text, self.bytes, scores, ids = [b""] * count, np.zeros(256, np.int64), [], []
        for i in range(count):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:5], 16)
                self.bytes[value], self.text[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.text[i] = model.id_to_piece(i).replace("▁", " ").encode()
                ids.append(i)
        self.byte_score = -math.log(count) - PIECE_COST
        self.score = np.full(count, self.byte_score)
        self.score[ids] = -np.log(np.array(ids) + 1.0) - PIECE_COST
        sizes = np.array([len(t) for t in self.text])
        self.size, self.longest = sizes, int(sizes.max())
        self.first = np.cumsum(sizes) - sizes
        self.letters = np.frombuffer(b"".join(self.text), np.uint8)
        hashes = span_hash(prefix_sums(byte_codes(self.letters)), self.first[ids], (self.first + sizes)[ids])
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(ids)[order]
        self.possible = np.zeros(1 << 22, bool)
        self.possible[self.hashes >> np.uint64(42)] = True
        self.known = WordIds(self.segment)

    def hits(self, data: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and id of every piece that occurs in ``data`` and ends within the ``left`` bytes from its start."""
        prefix = prefix_sums(byte_codes(data))
        starts, ids = [np.arange(len(data))], [self.bytes[data]]
        for size in range(1, min(self.longest, len(data)) + 1):
            grams = gram_hash(prefix, size)
            at = np.flatnonzero(self.possible[grams >> np.uint64(42)] & (left[: len(grams)] >= size))
            place = np.minimum(np.searchsorted(self.hashes, grams[at]), len(self.hashes) - 1)
            real = self.hashes[place] == grams[at]
            starts.append(at[real])
            ids.append(self.ids[place[real]])
        return np.concatenate(starts), np.concatenate(ids)

    def ways(self, start: np.ndarray, piece: np.ndarray, step: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Fill ``best`` (places, states) with the best score of reaching each place; returns the last piece on the way there.

        ``step`` is the turn of each piece: its start counted from its word's.  Words take their turns side by side.
        """
        order = np.argsort(step, kind="stable")
        start, piece, score = start[order], piece[order], self.score[piece[order]]
        end, last = start + self.size[piece], np.zeros(len(best), np.int64)
        edges = np.searchsorted(step[order], np.arange(int(step.max()) + 2)) if len(step) else np.zeros(1, int)
        for low, high in zip(edges, edges[1:]):
            reached = best[start[low:high]] + score[low:high, None]
            target = end[low:high]
            before = best[target]
            last[target] = np.where(reached[:, 0] > before[:, 0], piece[low:high], last[target])
            best[target] = np.maximum(reached, before)
        return last

    def segment(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the best segmentation of each word, in a row, and their number for each word."""
        size = end - start
        base = np.cumsum(size + 1) - size - 1  # one place more than bytes for each word
        word = np.repeat(np.arange(len(size)), size + 1)
        step = np.arange(len(word)) - base[word]
        own = np.append(data, np.uint8(0))[start[word] + step]
        at, piece = self.hits(own, size[word] - step)
        real = step[at] < size[word[at]]
        at, piece = at[real], piece[real]
        best = np.full((len(word), 1), _LOW)
        best[base] = 0
        last = self.ways(at, piece, step[at], best)
        return self.trace(last, base, base + size)

    def trace(self, last: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow the pieces back from ``end`` to ``begin`` for all words at once."""
        words, ids, active, place = [], [], np.flatnonzero(end > begin), end.copy()
        while len(active):
            piece = last[place[active]]
            words.append(active)
            ids.append(piece)
            place[active] -= self.size[piece]
            active = active[place[active] > begin[active]]
        if not ids:
            return np.zeros(0, np.int64), np.zeros(len(begin), np.int64)
        word = np.concatenate(words)[::-1]
        return np.concatenate(ids)[::-1][np.argsort(word, kind="stable")], np.bincount(word, minlength=len(begin))

    def encode(self, texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many there are before each text and after the last."""
        start = word_starts(texts.data, texts.bounds)
        end = np.append(start[1:], len(texts.data))
        hashes = span_hash(prefix_sums(byte_codes(texts.data)), start, end)
        ids, total = self.known.look_up(texts.data, hashes, start, end)
        return ids, total[np.searchsorted(start, texts.bounds)]

    def decode(self, ids: np.ndarray) -> bytes:
        size = self.size[ids]
        total = np.cumsum(size)
        return self.letters[np.repeat(self.first[ids] - total + size, size) + np.arange(size.sum())].tobytes()

    def transfer(self, text: str, size: int) -> np.ndarray:
        """Best score from each state before a chunk of ``size`` characters to each state after it.

        ``text`` goes on beyond the chunk by what a piece may reach over.  Between the first
        and the last start of a word all ways share the same places, so that part counts once.
        """
        data, size, states = np.frombuffer(text.encode(), np.uint8), len(text[:size].encode()), self.longest
        out, after = np.full((states, states), _LOW), min(len(data) - size, states - 1) + 1
        cuts = word_starts(data[:size], np.array([0, size]))
        cuts = cuts[cuts >= states]
        first, last = (cuts[0], cuts[-1]) if len(cuts) else (0, 0)
        tail = np.full((len(data) - last + 1, 1 if first else states), _LOW)
        if first:
            tail[0] = 0
        else:
            np.fill_diagonal(tail, 0)
        at, piece = self.hits(data[last:], len(data) - last - np.arange(len(data) - last))
        mine = at < size - last
        self.ways(at[mine], piece[mine], at[mine], tail)
        if first:
            head = np.full((first + 1, states), _LOW)
            np.fill_diagonal(head, 0)
            at, piece = self.hits(data[:first], first - np.arange(first))
            self.ways(at, piece, at, head)
            ids, _ = self.encode(TextSlice(data[first:last], np.array([0, last - first]), 0))
            tail = tail + head[first] + self.score[ids].sum()
        out[:, :after] = tail[size - last : size - last + after].T
        return out

    def between(self, text: str, size: int, before: int, after: int) -> np.ndarray:
        """Ids of a chunk's best way from one state to another."""
        data, size = np.frombuffer(text.encode(), np.uint8), len(text[:size].encode())
        data = data[before : size + after]
        cuts = word_starts(data, np.array([0, len(data)]))
        cuts = cuts[cuts <= size - before]
        last = cuts[-1] if len(cuts) else 0
        ids, _ = self.encode(TextSlice(data[:last], np.array([0, last]), 0))
        at, piece = self.hits(data[last:], len(data) - last - np.arange(len(data) - last))
        mine = at < size - before - last
        best = np.full((len(data) - last + 1, 1), _LOW)
        best[0] = 0
        way = self.ways(at[mine], piece[mine], at[mine], best)
        return np.concatenate([ids, self.trace(way, np.zeros(1, int), np.array([len(data) - last]))[0]])


def word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where words start: at a run of spaces, at and after a line feed, and at the start of a text."""
    start = np.ones(len(data), bool)
    start[1:] = ((data[1:] == 32) & (data[:-1] != 32)) | (data[1:] == 10) | (data[:-1] == 10)
    start[bounds[:-1][bounds[:-1] < len(data)]] = True
    return np.flatnonzero(start)


@lru_cache(maxsize=1)
def _pieces(path: str) -> Pieces:
    return Pieces(path)


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The (max, +) products of two stacks of matrices."""
    return (a[..., :, :, None] + b[..., None, :, :]).max(axis=-2)


def boundary_states(matrices: np.ndarray) -> np.ndarray:
    """The states before the first chunk, between all chunks and after the last, on the best way from 0 to 0."""
    scan, step = matrices.copy(), 1
    while step < len(scan):  # after each round, scan[i] spans twice as many chunks that end with i
        scan[step:] = max_plus(scan[:-step], scan[step:])
        step *= 2
    states = np.zeros(len(matrices) + 1, np.int64)
    for i in range(len(matrices) - 1, 0, -1):
        states[i] = np.argmax(scan[i - 1][0] + matrices[i][:, states[i + 1]])
    return states


def _encode_texts(path: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(path)
        for batch in batches:
            for texts in text_slices(batch.column(2), BLOCK_BYTES):
                ids, edges = pieces.encode(texts)
                part = batch.slice(texts.first, texts.size)
                own = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), own], names=["doc", "tag", "ids"])

    return run


def _transfers(path: str) -> Callable:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = _pieces(path)
        for frame in frames:
            found = [pieces.transfer(t, n).ravel().tolist() for t, n in zip(frame.text, frame["size"])]
            yield frame[["doc", "tag", "chunk"]].assign(matrix=found)

    return run


def _states(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("chunk")
    width = math.isqrt(len(group.matrix.iloc[0]))
    states = boundary_states(np.stack(group.matrix.to_list()).reshape(-1, width, width))
    return group[["doc", "tag", "chunk"]].assign(before=states[:-1], after=states[1:])


def _trace_chunks(path: str) -> Callable:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = _pieces(path)
        for frame in frames:
            ids = [pieces.between(t, n, a, b) for t, n, a, b in zip(frame.text, frame["size"], frame.before, frame.after)]
            yield frame[["doc", "tag", "chunk"]].assign(ids=ids)

    return run


def _encode_long(texts: DataFrame, path: str) -> DataFrame:
    """``doc``, ``tag`` and ``ids`` of long texts, chunk by chunk."""
    reach = _pieces(path).longest - 1
    length = F.length("text")
    starts = F.sequence(F.lit(0), F.floor((length - 1) / CHUNK).cast("int"))
    chunks = texts.dropDuplicates(["doc", "tag"]).select("doc", "tag", F.explode(F.transform(starts, lambda i: F.struct(
        i.alias("chunk"), F.least(F.lit(CHUNK), length - i * CHUNK).alias("size"),
        F.substr("text", i * CHUNK + 1, F.lit(CHUNK + reach)).alias("text")))).alias("c")).select("doc", "tag", "c.*")
    chunks = stage(chunks, "chunks").repartition("doc", "tag", "chunk")
    matrices = chunks.mapInPandas(_transfers(path), "doc long, tag int, chunk int, matrix array<double>")
    states = matrices.groupBy("doc", "tag").applyInPandas(_states, "doc long, tag int, chunk int, before int, after int")
    traced = chunks.join(states, ["doc", "tag", "chunk"]).mapInPandas(_trace_chunks(path), "doc long, tag int, chunk int, ids array<int>")
    whole = traced.groupBy("doc", "tag").agg(F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
    return texts.select("doc", "tag").join(whole.select("doc", "tag", F.flatten("parts.ids").alias("ids")), ["doc", "tag"])


def _short_and_long(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    texts = docs.select(*row_key(id_col, text_col), F.col(text_col).alias("text"))
    long = F.coalesce(F.length("text"), F.lit(0)) > CHUNK
    return texts.where(~long), texts.where(long)


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the array ``ids`` for every document.  ``vocabulary``: path of a piece model that all executors can read."""
    short, long = _short_and_long(docs, id_col, text_col)
    encoded = short.mapInArrow(_encode_texts(vocabulary), "doc long, tag int, ids array<int>")
    return encoded.unionByName(_encode_long(long, vocabulary)).select(original_id(docs, id_col), "ids")


def decode(encoded: DataFrame, vocabulary: str, into: str = "text") -> DataFrame:
    """``encoded`` with the text of its ``ids``."""
    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        pieces = _pieces(vocabulary)
        return ids.map(lambda own: pieces.decode(own).decode())

    return encoded.withColumn(into, text("ids"))


def _digest(path: str) -> Callable:
    """Checksums of ids and of the text decoded from them, for batches with columns doc, tag and ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(path)
        for batch in batches:
            rows = []
            for own in batch.column(2):
                ids = own.values.to_numpy()
                text = pieces.decode(ids)
                rows.append((len(ids), zlib.crc32(ids.astype("<u4").tobytes()), len(text.decode()), hashlib.sha256(text).hexdigest()))
            columns = [pa.array(c) for c in zip(*rows)] if rows else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc", "n_pieces", "ids_crc32", "decoded_chars", "decoded_sha256"])

    return run


def round_trips(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's number of pieces, a checksum of their ids, and size and digest of the text decoded from them.

    Short texts are encoded and decoded by one worker, slice by slice, so their ids go nowhere.
    """
    short, long = _short_and_long(docs, id_col, text_col)
    encode_texts, digest = _encode_texts(vocabulary), _digest(vocabulary)
    columns = "doc long, n_pieces long, ids_crc32 long, decoded_chars long, decoded_sha256 string"
    found = short.mapInArrow(lambda batches: digest(encode_texts(batches)), columns).unionByName(_encode_long(long, vocabulary).mapInArrow(digest, columns))
    return found.select(original_id(docs, id_col), *found.columns[1:])


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents encoded and decoded."""
    return round_trips(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
