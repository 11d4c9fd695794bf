"""Pack tokenised documents into training sequences in their order, with little padding.

The documents of a task form one stream of tokens.  Dynamic programming chooses where to
cut it into sequences of at most ``length`` tokens, at ends of documents or sentences where
possible.  The cost of a cut is what it breaks (nothing at the end of a document,
``SENTENCE_COST`` at the end of a sentence, ``WORD_COST`` elsewhere) and the cost of a
sequence is its padding.  Because padding is ``length`` minus the distance of two cuts, the
best earlier cut is the minimum of one number per cut over a sliding range, which a
monotone queue keeps at constant cost.

Sequences whose length is a power of two need no padding, so the last tokens of a stream
are dealt out in such lengths.  A stream is planned in stretches of about ``STRETCH``
tokens, whose unfinished end goes on to the next, so memory stays bounded.

Defined cases: a null or empty text is only its end token.  A document longer than a
sequence is cut and lies in several pieces.  Repeated rows are packed as often as they
stand.  An empty table gives no pieces.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tradewind.llm.rolling import TextSlice, text_slices
from tradewind.llm.word_ids import WordIds
from tradewind.sources.tables import read_table

LENGTH = 2048
END = 1
#: A special token of the tokenizer's.
BETWEEN = b"<|startoftext|>"
SENTENCE_COST, WORD_COST = 4, 24
STRETCH = 1 << 21
#: In a long stretch without a sentence's end, a cut is possible after every so many tokens.
FORCED_EVERY = 64
#: Texts encoded together, in bytes.
BLOCK_BYTES = 1 << 20
_PIECE = "length long, start long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class WordTokens:
    """Token ids of texts by a tokenizer that never joins text across white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        # Each thread of the tokenizer's keeps memory of its own, and a task has one core anyway.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.between = self.tokenizer.token_to_id(BETWEEN.decode())
        self.known = WordIds(self._encode_words)

    def _encode_words(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode many words as one text, with a special token between them to tell their ids apart."""
        raw = data.tobytes()
        words = [raw[a:b] for a, b in zip(start.tolist(), end.tolist())]
        odd = {i: w for i, w in enumerate(words) if BETWEEN in w}  # encoded by themselves
        for i in odd:
            words[i] = b""
        texts = [BETWEEN.join([*words[i : i + 2000], b""]).decode() for i in range(0, len(words), 2000)]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(f.ids, np.uint32) for f in found])
        marks = np.flatnonzero(ids == self.between)
        sizes = np.diff(marks, prepend=-1) - 1
        if not odd:
            return np.delete(ids, marks), sizes
        own = np.split(np.delete(ids, marks), np.cumsum(sizes)[:-1])
        for i, word in odd.items():
            own[i] = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(own), np.array([len(x) for x in own])

    def encode(self, texts: TextSlice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text: its ids with the end token, and the number of ids up to the end of each sentence."""
        words = texts.words()
        ids, total = self.known.look_up(texts.data, words.hash, words.start, words.end)
        edge = total[words.bounds]
        ids = np.insert(ids, edge[1:], np.uint32(END))
        closing = np.flatnonzero(np.isin(texts.data[words.end - 1], list(b".!?")))
        within, after = np.searchsorted(closing, words.bounds), total[closing + 1]
        for i in range(texts.size):
            yield ids[edge[i] + i : edge[i + 1] + i + 1], after[within[i] : within[i + 1]] - edge[i]


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> WordTokens:
    """Kept by the worker process, so that its next task knows the words already."""
    return WordTokens(path)


def plan_cuts(places: np.ndarray, costs: np.ndarray, length: int, closed: bool) -> list[int]:
    """Indices into ``places`` (ascending, from 0) of the cheapest cuts.

    ``places[0]`` is where the stream starts.  Unless ``closed``, the plan may end at any of
    the last places within one sequence of the end.
    """
    where, price = places.tolist(), costs.tolist()
    best, back = [0.0] * len(where), [0] * len(where)
    queue: deque[int] = deque([0])  # cuts in reach, their best + place rising
    for j in range(1, len(where)):
        here = where[j]
        while where[queue[0]] < here - length:
            queue.popleft()
        i = queue[0]
        back[j] = i
        best[j] = value = best[i] + length - here + where[i] + price[j]
        value += here
        while queue and best[queue[-1]] + where[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    last = len(where) - 1
    if not closed:
        late = int(np.searchsorted(places, places[-1] - length, side="right"))
        if late < last:
            last = late + int(np.argmin(np.array(best[late:]) / np.maximum(1, places[late:])))
    cuts = []
    while last:
        cuts.append(last)
        last = back[last]
    return cuts[::-1]


class Stream:
    """The tokens of one task and the documents they belong to."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.sequence = length, first_sequence
        self.docs: list[tuple[int, np.ndarray, np.ndarray, int]] = []  # row, ids, sentence ends, already packed
        self.size = 0

    def add(self, row: int, ids: np.ndarray, ends: np.ndarray) -> None:
        self.docs.append((row, ids, ends, 0))
        self.size += len(ids)

    def _places(self) -> tuple[np.ndarray, np.ndarray]:
        at, cost, base = [np.zeros(1, np.int64)], [np.zeros(1)], 0
        for _, ids, ends, done in self.docs:
            left = len(ids) - done
            inner = ends[(ends > done) & (ends < len(ids))] - done
            edges = np.concatenate([[0], inner, [left]])
            gaps = np.flatnonzero(np.diff(edges) > FORCED_EVERY)
            forced = [np.arange(edges[g] + FORCED_EVERY, edges[g + 1], FORCED_EVERY) for g in gaps]
            forced = np.concatenate(forced) if forced else np.zeros(0, np.int64)
            place = np.concatenate([inner, forced, [left]]).astype(np.int64)
            price = np.repeat([SENTENCE_COST, WORD_COST, 0], [len(inner), len(forced), 1])
            order = np.argsort(place, kind="stable")
            at.append(place[order] + base)
            cost.append(price[order])
            base += left
        return np.concatenate(at), np.concatenate(cost)

    def pack(self, closed: bool) -> Iterator[tuple]:
        """Pieces of all finished sequences: row, length, start, crc, tokens of the document, sequence, offset."""
        if not self.size:
            return
        places, costs = self._places()
        cuts = places[plan_cuts(places, costs, self.length, closed)].tolist()
        if closed:
            begin = cuts[-2] if len(cuts) > 1 else 0
            rest = cuts.pop() - begin
            while rest:  # in powers of two, without padding
                part = min(self.length, 1 << (rest.bit_length() - 1))
                begin, rest = begin + part, rest - part
                cuts.append(begin)
        done, at, begin = 0, 0, 0  # tokens before document ``at``
        for cut in cuts:
            here = begin
            while here < cut:
                row, ids, ends, start = self.docs[at]
                take = min(cut - here, len(ids) - start)
                yield row, take, start, zlib.crc32(ids[start : start + take].astype("<u4").tobytes()), len(ids), self.sequence, here - begin
                here += take
                self.docs[at] = (row, ids, ends, start + take)
                at += start + take == len(ids)
            self.sequence += 1
            done += cut - begin
            begin = cut
        self.docs = self.docs[at:]
        self.size -= done


def _packing(tokenizer: str, length: int, id_type: pa.DataType) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        stream = Stream(length, (task.partitionId() if task else 0) << 33)
        tokens = _word_tokens(tokenizer)
        names: list = []

        def pieces(closed: bool) -> Iterator[pa.RecordBatch]:
            found = list(stream.pack(closed))
            if found:
                columns = list(zip(*found))
                kept = [names[i] for i in columns[0]]
                yield pa.RecordBatch.from_arrays([pa.array(kept, id_type), *(pa.array(c, pa.int64()) for c in columns[1:])],
                                                 names=["id", "length", "start", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            ids = batch.column(0).to_pylist()
            for texts in text_slices(batch.column(1), BLOCK_BYTES):
                for name, (own, ends) in zip(ids[texts.rows()], tokens.encode(texts)):
                    stream.add(len(names), own, ends)
                    names.append(name)
                if stream.size > STRETCH:
                    yield from pieces(False)
                    names = [names[d[0]] for d in stream.docs]
                    stream.docs = [(k, *d[1:]) for k, d in enumerate(stream.docs)]
        yield from pieces(True)

    return run


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """One row for each piece of a document: where it stands in the document and in its sequence.

    ``tokenizer`` is the path of a word-level tokenizer file that all executors can read.
    Read ``docs`` from storage, so that a task that runs again sees its rows in the same order.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    kind = docs.schema[id_col].dataType
    packed = docs.select(id_col, text_col).mapInArrow(_packing(tokenizer, length, to_arrow_type(kind)), f"id {kind.simpleString()}, {_PIECE}")
    return packed.withColumnRenamed("id", id_col)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens of the tokenizer ``word_bpe_49k``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, tables_dir, "documents"), path)
