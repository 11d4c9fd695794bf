"""Score documents with a recurrent language model trained on the corpus itself.

Every word's probability has two factors.  A gated recurrent network, which reads the text
word by word, predicts the word's unit; the corpus counts say how likely the word is within
its unit.  The most frequent words and the end of a document are units of their own; all
others share ``CLUSTERS`` units by their last letters.  The softmax over the units is
factored once more, into ``GROUPS`` groups and the units of a group, so a prediction costs
the square root of the number of units.

Training is truncated backpropagation in numpy.  Documents run side by side in lanes, and the
state goes on from one window to the next until the document ends, in training as in scoring,
so a score covers the whole text.  Each task trains on its own documents; after each of
``ROUNDS`` rounds, each over another share of the documents, the weights are averaged.

Counts cover all training words.  The ``HEAD`` most frequent are sent to every task, a table
of fixed size; rarer words are matched by a join.

Documents whose ``crc32(id) % 7`` is 2 are held out: neither counts nor weights know them.

Defined cases: letters A-Z count as lower case.  A null or empty text is only its end.  With
no training documents every word is unknown.  A repeated row is read as often as it stands.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.rolling import TextSlice, text_slices
from tradewind.llm.staging import stage
from tradewind.sources.tables import read_table

HIDDEN, GROUPS, WIDTH = 24, 16, 16
UNITS, CLUSTERS = GROUPS * WIDTH, 64
SINGLES = UNITS - CLUSTERS - 1
HEAD = 1 << 16
WINDOW, LANES, ROUNDS = 16, 128, 3
#: Weights change once the gradient covers so many tokens.
LEAST_TOKENS = 512
END_UNIT = 0
#: Texts that run side by side, in bytes.
BLOCK_BYTES = 8 << 20
_SHAPES = {"read": (3 * HIDDEN, UNITS), "keep": (3 * HIDDEN, HIDDEN), "bias": (3 * HIDDEN,), "group": (GROUPS, HIDDEN),
           "group_bias": (GROUPS,), "unit": (GROUPS, WIDTH, HIDDEN), "unit_bias": (GROUPS, WIDTH)}


def _unpack(flat: np.ndarray) -> dict[str, np.ndarray]:
    out, at = {}, 0
    for name, shape in _SHAPES.items():
        size = int(np.prod(shape))
        out[name] = flat[at : at + size].reshape(shape)
        at += size
    return out


def initial_weights(unit_counts: np.ndarray) -> np.ndarray:
    """Small random weights whose first prediction is each unit's share of the corpus."""
    size = sum(int(np.prod(s)) for s in _SHAPES.values())
    flat = np.random.Generator(np.random.PCG64(3)).normal(0, 0.1, size).astype(np.float32)
    shares = (unit_counts + 0.5).reshape(GROUPS, WIDTH)
    weights = _unpack(flat)
    weights["bias"][:] = 0
    weights["group_bias"][:] = np.log(shares.sum(axis=1) / shares.sum())
    weights["unit_bias"][:] = np.log(shares / shares.sum(axis=1, keepdims=True))
    return flat


def _log_softmax(x: np.ndarray) -> np.ndarray:
    """Over the first axis."""
    x -= x.max(axis=0)
    x -= np.log(np.exp(x).sum(axis=0))
    return x


class Network:
    """The recurrent network over windows of (steps, lanes); states are columns."""

    def __init__(self, flat: np.ndarray):
        self.flat, self.w = flat, _unpack(flat)

    def states(self, seen: np.ndarray, fresh: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states (steps, HIDDEN, lanes) after reading ``seen``; ``fresh`` marks where a document starts."""
        h, out, trace = HIDDEN, np.empty((len(seen), HIDDEN, seen.shape[1]), self.flat.dtype), []
        inputs = np.take(self.w["read"], seen.ravel(), axis=1).reshape(3 * h, *seen.shape)
        inputs += self.w["bias"][:, None, None]
        goes_on = (~fresh).astype(self.flat.dtype)
        for t in range(len(seen)):
            state = state * goes_on[t]
            kept = self.w["keep"] @ state
            gates = inputs[: 2 * h, t] + kept[: 2 * h]
            gates *= 0.5  # a logistic function by way of tanh
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            new = gates[:h] * kept[2 * h :]
            new += inputs[2 * h :, t]
            np.tanh(new, out=new)
            trace.append((state, kept, gates, new))
            state = state - new
            state *= gates[h:]
            state += new
            out[t] = state
        return out, trace

    def log_chances(self, hidden: np.ndarray, wanted: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log probability of each wanted unit after a column of ``hidden``; with ``grads``, adds up the gradients of their negative sum."""
        order = np.argsort(wanted.astype(np.int16), kind="stable")
        hidden, group, place = np.ascontiguousarray(hidden[:, order]), wanted[order] // WIDTH, wanted[order] % WIDTH
        columns = np.arange(len(wanted))
        logs = _log_softmax(self.w["group"] @ hidden + self.w["group_bias"][:, None])
        chance, back = logs[group, columns], None
        if grads is not None:
            error = np.exp(logs)
            error[group, columns] -= 1
            grads["group"] += error @ hidden.T
            grads["group_bias"] += error.sum(axis=1)
            back = self.w["group"].T @ error
        edges = np.searchsorted(group, np.arange(GROUPS + 1))
        for g in np.flatnonzero(np.diff(edges)):
            at = slice(edges[g], edges[g + 1])
            own, some = hidden[:, at], columns[: edges[g + 1] - edges[g]]
            logs = _log_softmax(self.w["unit"][g] @ own + self.w["unit_bias"][g][:, None])
            chance[at] += logs[place[at], some]
            if grads is not None:
                error = np.exp(logs)
                error[place[at], some] -= 1
                grads["unit"][g] += error @ own.T
                grads["unit_bias"][g] += error.sum(axis=1)
                back[:, at] += self.w["unit"][g].T @ error
        out = np.empty_like(chance)
        out[order] = chance
        if back is not None:
            turned = np.empty_like(back)
            turned[:, order] = back
            back = turned
        return out, back

    def gradient(self, seen: np.ndarray, fresh: np.ndarray, wanted: np.ndarray, real: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of the summed loss over one window, and the state after it."""
        flat = np.zeros_like(self.flat)
        grads, h = _unpack(flat), HIDDEN
        hidden, trace = self.states(seen, fresh, state)
        at = np.flatnonzero(real.ravel())
        columns = hidden.transpose(1, 0, 2).reshape(h, -1)
        _, error = self.log_chances(columns[:, at], wanted.ravel()[at], grads)
        above = np.zeros_like(columns)
        above[:, at] = error
        above = above.reshape(h, *seen.shape)
        later = np.zeros_like(state)
        inputs = np.empty((3 * h, *seen.shape), self.flat.dtype)
        goes_on = (~fresh).astype(self.flat.dtype)
        for t in range(len(seen) - 1, -1, -1):
            before, kept, gates, new = trace[t]
            d = above[:, t] + later
            own = inputs[:, t]
            slope = gates * (1 - gates)
            d_new = d * (1 - gates[h:]) * (1 - new * new)
            own[:h] = d_new * kept[2 * h :] * slope[:h]
            own[h : 2 * h] = d * (before - new) * slope[h:]
            own[2 * h :] = d_new
            d_kept = own.copy()
            d_kept[2 * h :] *= gates[:h]
            grads["keep"] += d_kept @ before.T
            later = d * gates[h:] + self.w["keep"].T @ d_kept
            later *= goes_on[t]
        inputs = inputs.reshape(3 * h, -1)
        grads["bias"] += inputs.sum(axis=1)
        read = seen.ravel()
        for i in range(3 * h):
            grads["read"][i] += np.bincount(read, inputs[i], UNITS)
        return flat, hidden[-1]


def lanes(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lane and first step of each document, and the lanes' lengths, longest first.

    A long document has a lane of its own; the others share lanes of about equal length.
    """
    count = min(LANES, len(sizes), 1 + int(sizes.sum()) // 512)
    lane, start, heap = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64), [(0, i) for i in range(count)]
    for doc in np.argsort(-sizes, kind="stable").tolist():
        load, own = heap[0]
        lane[doc], start[doc] = own, load
        heapq.heapreplace(heap, (load + int(sizes[doc]), own))
    length = np.zeros(count, np.int64)
    length[[own for _, own in heap]] = [load for load, _ in heap]
    order = np.argsort(-length, kind="stable")
    place = np.empty(count, np.int64)
    place[order] = np.arange(count)
    return place[lane], start, length[order]


def windows(units: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Documents (units in a row, each with its end) as windows: read, fresh, wanted, real, and places in ``units``.

    Lanes that have ended are left out, so later windows may be narrower.
    """
    lane, start, length = lanes(sizes)
    first = np.cumsum(sizes) - sizes
    step = np.arange(len(units)) - np.repeat(first - start, sizes)
    lane = np.repeat(lane, sizes)
    fresh = np.zeros(len(units) + 1, bool)
    fresh[first] = True
    before = np.append(END_UNIT, units[:-1])
    before[first] = END_UNIT
    turn = step // WINDOW
    order = np.argsort(turn, kind="stable")
    edges = np.searchsorted(turn[order], np.arange(turn.max() + 2))
    for t, (low, high) in enumerate(zip(edges, edges[1:])):
        width = int(np.searchsorted(-length, -t * WINDOW, side="left"))
        mine = order[low:high]
        part = np.full((WINDOW, width), -1)
        part[step[mine] - t * WINDOW, lane[mine]] = mine
        real = part >= 0
        yield np.where(real, before[part], END_UNIT), fresh[part] & real, units[part], real, part


@dataclass
class Vocabulary:
    """The frequent words: sorted hashes, their counts and units; and what is known about each unit."""

    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    unit_counts: np.ndarray
    unit_words: np.ndarray
    ends: int

    def look_up(self, texts: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Units of all words and ends, their numbers by document, and for each word its count (-1: not frequent) and hash."""
        words = texts.words(lower=True)
        count, unit = np.full(len(words.hash), -1), SINGLES + 1 + cluster(texts, words)
        if len(self.words):
            place = np.minimum(np.searchsorted(self.words, words.hash), len(self.words) - 1)
            known = self.words[place] == words.hash
            count = np.where(known, self.counts[place], -1)
            unit = np.where(known, self.units[place], unit)
        units = np.insert(unit, words.bounds[1:], END_UNIT)
        return units, words.counts + 1, count, words.hash


def cluster(texts: TextSlice, words) -> np.ndarray:
    """A cluster for each word by its last two bytes."""
    last = texts.data[words.end - 1].astype(np.int64) | 32
    before = texts.data[np.maximum(words.end - 2, words.start)].astype(np.int64) | 32
    return (last * 37 + before * 11) % CLUSTERS


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for texts in text_slices(batch.column(0)):
            words = texts.words(lower=True)
            word, first, n = np.unique(words.hash, return_index=True, return_counts=True)
            found.append((word, cluster(texts, words)[first], n))
        if found:
            word, own, n = (np.concatenate(c) for c in zip(*found))
            distinct, first, place = np.unique(word, return_index=True, return_inverse=True)
            total = np.bincount(place, n).astype(np.int64) if len(place) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(own[first].astype(np.int32)), pa.array(total)],
                                             names=["word", "cluster", "n"])


def _vocabulary(counts: DataFrame, ends: int) -> Vocabulary:
    head = counts.orderBy(F.desc("n"), "word").limit(HEAD).toArrow()
    word, own, n = (head.column(c).to_numpy() for c in ("word", "cluster", "n"))
    unit = np.where(np.arange(len(word)) < SINGLES, np.arange(len(word)) + 1, SINGLES + 1 + own)
    unit_counts, unit_words = np.zeros(UNITS), np.zeros(UNITS)
    for row in counts.groupBy("cluster").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        unit_counts[SINGLES + 1 + row.cluster], unit_words[SINGLES + 1 + row.cluster] = row.n, row.words
    single = unit <= SINGLES
    np.subtract.at(unit_counts, SINGLES + 1 + own[single], n[single])
    np.subtract.at(unit_words, SINGLES + 1 + own[single], 1)
    unit_counts[unit[single]], unit_words[unit[single]] = n[single], 1
    unit_counts[END_UNIT], unit_words[END_UNIT] = ends, 1
    order = np.argsort(word.view(np.uint64))
    return Vocabulary(word.view(np.uint64)[order], n[order], unit[order], unit_counts, unit_words, ends)


def _train(flat: np.ndarray, vocabulary: Vocabulary, rate: float) -> Callable:
    """Adam over one task's documents; returns the weights in parts, weighted by the tokens read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, read, step = Network(flat.copy()), 0, 0
        mean, spread = np.zeros_like(flat), np.zeros_like(flat)
        slope, tokens = np.zeros_like(flat), 0
        for batch in batches:
            for texts in text_slices(batch.column(0), BLOCK_BYTES):
                units, sizes, _, _ = vocabulary.look_up(texts)
                state, read = np.zeros((HIDDEN, LANES), np.float32), read + len(units)
                for seen, fresh, wanted, real, _ in windows(units, sizes):
                    more, state = net.gradient(seen, fresh, wanted, real, state[:, : seen.shape[1]])
                    slope, tokens = slope + more, tokens + int(real.sum())
                    if tokens < LEAST_TOKENS:
                        continue
                    slope, step = slope / tokens, step + 1
                    mean += 0.1 * (slope - mean)
                    spread += 0.01 * (slope * slope - spread)
                    net.flat -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
                    slope, tokens = np.zeros_like(flat), 0
        if read:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(net.flat.astype(np.float64) * read), pa.array(np.full(len(flat), float(read)))],
                names=["place", "value", "weight"])

    return run


def train(texts: DataFrame, vocabulary: Vocabulary, rate: float = 0.01) -> np.ndarray:
    """Weights after ``ROUNDS`` rounds over ``texts`` (text, share)."""
    flat = initial_weights(vocabulary.unit_counts)
    for turn in range(ROUNDS):
        own = texts.where(F.col("share") == turn).select("text")
        parts = own.mapInArrow(_train(flat, vocabulary, rate / (1 + turn)), "place int, value double, weight double")
        found = parts.groupBy("place").agg((F.sum("value") / F.sum("weight")).alias("value")).toArrow()
        if found.num_rows:
            flat = flat.copy()
            flat[found.column("place").to_numpy()] = found.column("value").to_numpy()
    return flat


def _score(flat: np.ndarray, vocabulary: Vocabulary) -> Callable:
    """What frequent words and units add to each document's scores, and the hashes of its rarer words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = Network(flat)
        single = np.arange(UNITS) <= SINGLES
        inside = np.where(single, 0, -np.log10(vocabulary.unit_counts + vocabulary.unit_words + 1))
        for batch in batches:
            rows = batch.schema.get_field_index("text")
            for texts in text_slices(batch.column(rows), BLOCK_BYTES):
                units, sizes, count, word = vocabulary.look_up(texts)
                chance, state = np.zeros(len(units)), np.zeros((HIDDEN, LANES), np.float32)
                for seen, fresh, wanted, real, at in windows(units, sizes):
                    hidden, _ = net.states(seen, fresh, state[:, : seen.shape[1]])
                    state = hidden[-1]
                    chance[at[real]] = net.log_chances(hidden.transpose(1, 0, 2)[:, real], wanted[real])[0]
                first = np.cumsum(sizes) - sizes
                model = np.add.reduceat(chance / np.log(10) + inside[units], first)
                document = np.repeat(np.arange(texts.size), sizes - 1)
                known = count >= 0
                logs = np.where(known, np.log10(np.maximum(count, 0) + 1), 0)
                shared = np.where(units[np.delete(np.arange(len(units)), first + sizes - 1)] > SINGLES, logs, 0)
                rare = np.append(0, np.cumsum(~known))[np.append(0, np.cumsum(sizes - 1))]
                total = lambda x: pa.array(np.bincount(document, x, texts.size))
                part = batch.slice(texts.first, texts.size)
                own = [i for i in range(batch.num_columns) if i != rows]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i) for i in own), pa.array(sizes), total(known), total(logs), pa.array(model + np.bincount(document, shared, texts.size)),
                     pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(word[~known].view(np.int64)))],
                    names=[*(batch.schema.names[i] for i in own), "n_tokens", "known", "logs", "model", "rare"])

    return run


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``held_out``, token counts, the unigram ``base_score`` and the model's ``score``, as log10 probabilities."""
    fold = F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary"))
    rows = docs.select(F.col(id_col).alias("id"), (fold % 7 == 2).alias("held_out"), F.col(text_col).alias("text"),
                       F.pmod(F.xxhash64(fold), F.lit(ROUNDS)).alias("share"))
    known = rows.where(~F.col("held_out"))
    counts = known.select("text").mapInArrow(_count_words, "word long, cluster int, n long")
    counts = stage(counts.groupBy("word").agg(F.min("cluster").alias("cluster"), F.sum("n").alias("n")), "words")
    ends = known.count()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    n_tokens, n_distinct = total.n + ends, total.words + (ends > 0)
    vocabulary = _vocabulary(counts, ends)
    flat = train(known.select("text", "share"), vocabulary)
    kind = docs.schema[id_col].dataType.simpleString()
    scored = rows.select("id", "held_out", "text").mapInArrow(
        _score(flat, vocabulary), f"id {kind}, held_out boolean, n_tokens long, known double, logs double, model double, rare array<bigint>")
    scored = stage(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    more, more_logs = F.coalesce("more", F.lit(0)), F.coalesce("more_logs", F.lit(0.0))
    end = float(np.log10(ends + 1))
    base = F.col("logs") + more_logs + end - F.col("n_tokens") * float(np.log10(n_tokens + n_distinct + 1))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("known") + more + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (F.col("model") + more_logs).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all documents under the recurrent model and the word counts."""
    return score_documents(read_table(spark, tables_dir, "documents"))
