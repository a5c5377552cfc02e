"""Language identification by a small recurrent network over bytes.

Two gated recurrent layers read each stretch of text in both directions and label
every byte with a distribution over languages; a document's distribution is the
mean over all its bytes.  The network is trained here, in numpy, by
backpropagation through time on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callstream.llm.texts import byte_texts, pieces

UNDETERMINED = "und"
#: Bytes read in one stretch.  The recurrent state starts anew at each, so a text
#: of any length is read whole, many stretches at a time.
STRETCH = 64
#: Hidden units of each direction.
HIDDEN = 8
#: Labelled documents that the network is fitted on, each with its whole text.
TRAIN_DOCS = 4000
#: Stretches that go through the network together.
LANES = 4096
#: Bytes of text that a task holds as numbers at a time.
PIECE = 1 << 19
PAD = 256


@dataclass
class Network:
    """Weights with units first: ``read`` maps a byte to the inputs of the
    update, reset and candidate gates (3H x 257), ``back`` maps the state to
    them (3H x H), ``out`` maps both states to languages (L x 2H + 1)."""

    languages: list[str]
    read: list[np.ndarray]
    back: list[np.ndarray]
    out: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [*self.read, *self.back, self.out]


def new_network(languages: list[str], hidden: int, rng: np.random.Generator) -> Network:
    def matrix(rows: int, columns: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, (rows, columns)).astype(np.float32)

    return Network(languages, [matrix(3 * hidden, 257, 0.3) for _ in "lr"],
                   [matrix(3 * hidden, hidden, hidden**-0.5) for _ in "lr"],
                   matrix(len(languages), 2 * hidden + 1, 0.1))


def recur(read: np.ndarray, back: np.ndarray, symbols: np.ndarray,
          trace: list | None = None) -> np.ndarray:
    """States after each symbol: (steps, H, lanes) from symbols (steps, lanes)."""
    steps, lanes = symbols.shape
    h = back.shape[1]
    states = np.empty((steps, h, lanes), np.float32)
    state = np.zeros((h, lanes), np.float32)
    inputs, fed = np.empty((3 * h, lanes), np.float32), np.empty((3 * h, lanes), np.float32)
    for t in range(steps):
        np.take(read, symbols[t], axis=1, out=inputs, mode="clip")
        np.matmul(back, state, out=fed)
        gates = inputs[:2 * h]
        gates += fed[:2 * h]
        np.negative(gates, out=gates)
        np.exp(gates, out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        update, reset, candidate = inputs[:h], inputs[h:2 * h], inputs[2 * h:]
        if trace is not None:
            trace.append((update.copy(), reset.copy(), fed[2 * h:].copy(), state))
        np.multiply(reset, fed[2 * h:], out=reset)
        candidate += reset
        np.tanh(candidate, out=candidate)
        after = states[t]
        np.subtract(state, candidate, out=after)
        after *= update
        after += candidate
        state = after
    return states


def both_ways(net: Network, symbols: np.ndarray, traces: tuple[list, list] | None = None):
    forward = recur(net.read[0], net.back[0], symbols, traces and traces[0])
    backward = recur(net.read[1], net.back[1], symbols[::-1], traces and traces[1])[::-1]
    return forward, backward


def label_positions(net: Network, symbols: np.ndarray, traces=None):
    """Language probabilities of every position: (steps, L, lanes), and states."""
    forward, backward = both_ways(net, symbols, traces)
    h = forward.shape[1]
    odds = np.matmul(net.out[:, :h], forward)
    odds += np.matmul(net.out[:, h:2 * h], backward)
    odds += net.out[:, 2 * h:]
    odds -= odds.max(axis=1, keepdims=True)
    np.exp(odds, out=odds)
    odds /= odds.sum(axis=1, keepdims=True)
    return odds, forward, backward


def unroll(back: np.ndarray, symbols: np.ndarray, states: np.ndarray, trace: list,
           wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagation through time of one direction: the gradients of ``read``
    and ``back`` when the states' gradients are ``wanted``."""
    steps, h, lanes = states.shape
    flow = np.zeros((h, lanes), np.float32)
    of_back, inputs = np.zeros_like(back), np.empty((steps, 3 * h, lanes), np.float32)
    for t in reversed(range(steps)):
        update, reset, fed, before = trace[t]
        flow = flow + wanted[t]
        candidate = (states[t] - update * before) / np.maximum(1 - update, 1e-6)
        to_candidate = flow * (1 - update) * (1 - candidate**2)
        to_update = flow * (before - candidate) * update * (1 - update)
        to_reset = to_candidate * fed * reset * (1 - reset)
        inputs[t] = np.concatenate([to_update, to_reset, to_candidate])
        gates = np.concatenate([to_update, to_reset, to_candidate * reset])
        of_back += gates @ before.T
        flow = flow * update + back.T @ gates
    flat = symbols.ravel()
    of_read = np.stack([np.bincount(flat, row, 257) for row in
                        inputs.transpose(1, 0, 2).reshape(3 * h, -1)]).astype(np.float32)
    return of_read, of_back


def gradients(net: Network, symbols: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all positions but padding."""
    traces: tuple[list, list] = ([], [])
    error, forward, backward = label_positions(net, symbols, traces)
    error[:, labels, np.arange(len(labels))] -= 1
    real = symbols != PAD
    error *= (real / max(1, real.sum()))[:, None].astype(np.float32)
    h = forward.shape[1]
    of_out = np.concatenate([
        np.einsum("tln,thn->lh", error, forward, optimize=True),
        np.einsum("tln,thn->lh", error, backward, optimize=True),
        error.sum(axis=(0, 2))[:, None]], axis=1)
    left = unroll(net.back[0], symbols, forward, traces[0],
                  np.matmul(net.out[:, :h].T, error))
    right = unroll(net.back[1], symbols[::-1], backward[::-1], traces[1],
                   np.matmul(net.out[:, h:2 * h].T, error)[::-1])
    return [left[0], right[0], left[1], right[1], of_out]


def stretches(texts: list[bytes], length: int = STRETCH) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into stretches, padded: symbols (lanes, length), and the
    text that each lane belongs to."""
    sizes = np.array([len(t) for t in texts], np.int64)
    lanes = -(-sizes // length)
    symbols = np.full(lanes.sum() * length, PAD, np.int16)
    starts = (np.cumsum(lanes) - lanes) * length
    joined = np.frombuffer(b"".join(texts), np.uint8)
    shift = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    symbols[np.arange(len(joined)) + shift] = joined
    return symbols.reshape(-1, length), np.repeat(np.arange(len(texts)), lanes)


def train(texts: list[bytes], labels: list[str], hidden: int = HIDDEN, rounds: int = 500,
          lanes: int = 512, rate: float = 0.02, seed: int = 42) -> Network:
    """Fit a network with Adam; the same texts in the same order give the same
    network."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    net = new_network(languages, hidden, rng)
    symbols, owner = stretches(texts)
    if len(languages) < 2 or not len(symbols):
        return net
    label = np.array([languages.index(x) for x in labels])[owner]
    # a long text has no more say than a short one
    firsts = np.unique(owner, return_index=True)[1]
    counts = np.diff(firsts, append=len(owner))
    first = [np.zeros_like(w) for w in net.weights()]
    second = [np.zeros_like(w) for w in net.weights()]
    for i in range(1, rounds + 1):
        text = rng.integers(0, len(firsts), lanes)
        rows = firsts[text] + rng.integers(0, counts[text])
        found = gradients(net, np.ascontiguousarray(symbols[rows].T), label[rows])
        norm = max(1.0, float(np.sqrt(sum((g**2).sum() for g in found))))
        step = rate * (1 - i / (rounds + 1))
        for w, g, m, v in zip(net.weights(), found, first, second):
            g = g / norm
            m += 0.1 * (g - m)
            v += 0.01 * (g**2 - v)
            w -= step * (m / (1 - 0.9**i)) / (np.sqrt(v / (1 - 0.99**i)) + 1e-8)
    return net


def pool(net: Network, texts: list[bytes]) -> np.ndarray:
    """Mean language distribution over all bytes of each text; zeros if empty."""
    symbols, owner = stretches(texts)
    sums = np.zeros((len(texts), len(net.languages)))
    for start in range(0, len(symbols), LANES):
        part = np.ascontiguousarray(symbols[start:start + LANES].T)
        odds = label_positions(net, part)[0]
        if (part[-1] == PAD).any():
            odds *= (part != PAD)[:, None]
        np.add.at(sums, owner[start:start + LANES], odds.sum(axis=0).T)
    return sums / np.maximum([[len(t)] for t in texts], 1)


def training_sample(docs: DataFrame, rows: int = TRAIN_DOCS) -> tuple[list[bytes], list[str]]:
    """A bounded sample of labelled documents, about as many of each language:
    those with the smallest seeded hash times the size of their language."""
    order = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(42)), F.lit(1 << 40))
    labelled = docs.where("lang is not null and text is not null").select(
        "lang", "text", order.alias("h"))
    # one row for each language, as many as the network has outputs
    sizes = F.broadcast(labelled.groupBy("lang").count().withColumn(
        "languages", F.count(F.lit(1)).over(Window.partitionBy())))
    # about twice the rows wanted pass this limit, however large the corpus
    key = F.col("h") * F.col("count")
    few = key * F.col("languages") < 2 * rows * float(1 << 40)
    picked = (labelled.join(sizes, "lang").where(few).select("lang", "text", key.alias("key"))
              .orderBy("key", "text").limit(rows).collect())
    return [r["text"].encode() for r in picked], [r["lang"] for r in picked]


def identify(docs: DataFrame, learn: Column, **options) -> DataFrame:
    """Add lang_pred and score to documents, learning from those that ``learn``
    accepts and that have a language.

    Only the text counts in a prediction.  A text that is null or has no letter
    is 'und' with score 0, and so is every text when nothing can be learned;
    with one language to learn, the others get it with score 1.  Columns of
    ``docs`` other than lang_pred and score stay as they are.
    """
    net = train(*training_sample(docs.where(learn)), **options)
    schema = docs.drop("lang_pred", "score").schema
    kept = schema.fieldNames()

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "_read", PIECE):
            texts = byte_texts(batch.column("_read"))
            shares = pool(net, texts) if net.languages else np.zeros((len(texts), 1))
            known = np.array([bool(t) for t in texts]) & bool(net.languages)
            names = np.array([*net.languages, UNDETERMINED])
            best = np.where(known, shares.argmax(axis=1), -1)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(names[best].tolist(), pa.string()),
                 pa.array(np.clip(shares.max(axis=1), 0, 1) * known)],
                [*kept, "lang_pred", "score"])

    readable = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    out = schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*kept, readable.alias("_read")).mapInArrow(label, out)


def in_fold(doc_id: Column, fold: int, folds: int = 5) -> Column:
    """Whether a document belongs to one of several folds by its id's checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def document_languages(docs: DataFrame) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled
    ones: doc_id, held_out (it was in the other fifth), lang_pred, score."""
    held = F.coalesce(in_fold(F.col("doc_id"), 0), F.lit(False))
    return identify(docs.select("doc_id", "text", "lang"), ~held).select(
        "doc_id", held.alias("held_out"), "lang_pred", "score")
