"""Fingerprints of texts as weighted sets of words, by consistent weighted sampling.

Each of ``SAMPLES`` independent draws picks one word of a text together with a level
of its weight, which is how often the word occurs.  Every word has its own gamma
variates in every draw, derived from the word alone, so two texts pick the same word
and level with a probability equal to the generalised Jaccard similarity of their
word counts: the sum of the smaller counts over the sum of the greater ones.  The
share of equal samples in two fingerprints estimates it.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from callstream.llm.texts import byte_texts

#: Draws in a fingerprint.  The estimate's standard error is at most 0.5 / sqrt(SAMPLES).
SAMPLES = 64
#: Words whose variates a task makes at a time.
TOGETHER = 192


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix 64-bit numbers in place, so that each bit depends on high and low ones."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


#: Five 16-bit numbers for each draw, four of which come from one product.
SEEDS = scramble(np.arange(1, 5 * SAMPLES // 4 + 1, dtype=np.uint64)
                 * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
#: Makes each of the four odd, so that it stands for the middle of its share of 0 to 1.
MIDDLES = np.uint64(0x0001_0001_0001_0001)
ONE = np.float32(2.0**-16)


def draw(words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The samples of a weighted set, as 16-bit numbers above 0 that each stand for a
    word and a level.  ``words`` are distinct hashes, ``weights`` whole numbers above 0.

    A word of weight S stands at level t = floor(ln S / width + shift) in a draw, and
    the least ln(chance) - width * (t - shift + 1) is picked; width and chance are gamma
    variates of shape 2, shift is uniform.
    """
    # single words come first: they all stand at level 0
    order = np.lexsort((words, weights > 1))
    words, weights = words[order], weights[order]
    least = np.full(SAMPLES, np.inf, np.float32)
    picked, every = np.zeros(SAMPLES, np.uint64), np.arange(SAMPLES)
    for start in range(0, len(words), TOGETHER):
        part, weight = words[start:start + TOGETHER], weights[start:start + TOGETHER]
        bits = scramble(part[:, None] * SEEDS)
        bits |= MIDDLES
        a, b, c, d, shift = (bits.view(np.uint16).reshape(len(part), 5, SAMPLES)
                             .transpose(1, 0, 2).astype(np.float32) * ONE)
        width = np.log(np.multiply(a, b, out=a), out=a)  # below 0, as ln of the chance is
        chance = np.log(np.multiply(c, d, out=c), out=c)
        ranks = np.log(np.negative(chance, out=chance), out=chance)
        ranks += width * (1 - shift)
        single = int(np.searchsorted(weight > 1, True))
        steps = np.floor(np.log(weight[single:, None], dtype=np.float32) / -width[single:]
                         + shift[single:])
        ranks[single:] += steps * width[single:]
        best = ranks.argmin(axis=0)
        level = np.zeros(SAMPLES, np.uint64)
        high = np.flatnonzero(best >= single)
        level[high] = steps[best[high] - single, high]
        rank = ranks[best, every]
        picked = np.where(rank < least, part[best] + level, picked)
        least = np.minimum(rank, least)
    return (scramble(picked) % np.uint64(65535) + np.uint64(1)).astype("<u2")


def fingerprint(text: bytes) -> str:
    """The fingerprint of a text in hexadecimal; all zeros without words."""
    counts = Counter(text.split())
    if not counts:
        return "0000" * SAMPLES
    words = np.fromiter(map(xxhash.xxh64_intdigest, counts), np.uint64, len(counts))
    return draw(words, np.fromiter(counts.values(), np.int64, len(counts))).tobytes().hex()


def fingerprint_of(text: Column) -> Column:
    """The fingerprint of each text, as a hexadecimal string.

    A null text counts as empty, and texts without words share a fingerprint of
    zeros.  Texts with the same words, each as often, have the same one.
    """

    @F.arrow_udf("string")
    def read(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t) for t in byte_texts(texts)], pa.string())

    return read(text)


def likeness(one: Column, other: Column) -> Column:
    """The share of equal samples in two fingerprints, from 0 to 1: an estimate of the
    generalised Jaccard similarity of the texts.  Two texts without words are equal."""

    @F.arrow_udf("double")
    def share(a: pa.Array, b: pa.Array) -> pa.Array:
        sides = [np.frombuffer(bytes.fromhex("".join(s.to_pylist())), "<u2").reshape(-1, SAMPLES)
                 for s in (a, b)]
        return pa.array((sides[0] == sides[1]).mean(axis=1))

    return share(one, other)
