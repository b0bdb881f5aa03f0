"""Bigram language model in a log-frequency Bloom filter.

N-gram counts are rounded to powers of two.  An n-gram of level q is a member
of the filter q times, once per level, so its count is read back by probing
level after level until one is missing.  The filter is broadcast, so its size has
a bound: if the n-grams of a corpus don't fit, the filter holds the most frequent
ones, and the counts of the others are joined to the texts that have them.

The counts give each token's probability after the token before it, interpolated
with the token's own frequency.  The frequencies are divided by the sum of the counts as
they are read; a pair's count is never read too high, and that of its first token never
too low.  So the probabilities of all tokens that may come next add up to at most one,
but for the filter's rare false hits.

Exact token counts serve the add-one baseline: those of the most frequent tokens are
broadcast too, and the others are joined.  Tokens are known by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from sessionlens.llm.texts import LOWER, explode_texts, stored

#: Bits of one filter segment; segments are built by separate tasks.
SEGMENT_BITS = 1 << 20
#: Bits per entry and probes per lookup: about 0.3% false hits.
ENTRY_BITS, PROBES = 12, 6
#: What of a key chooses its segment: all but the sign.
KEY_BITS = (1 << 63) - 1
#: Keys whose bit positions are in memory at a time.
PROBED_KEYS = 1 << 16
#: Size bound of the broadcast filter: 128 MB.
MAX_SEGMENTS = 1024
#: Tokens whose exact counts are broadcast.
FREQUENT_TOKENS = 1 << 18
#: Share of the bigram estimate in a token's probability.
BIGRAM_WEIGHT = 0.2

END = np.uint64(xxh3_64_intdigest(b"\n"))
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)

#: Sets apart the hashes that one key needs.
_SALTS = np.array([xxh3_64_intdigest(b"", seed) for seed in range(256)], np.uint64)


def mixed(keys: np.ndarray, salt: int = 0) -> np.ndarray:
    keys = (keys ^ _SALTS[salt]) * _MIX[0]
    keys = (keys ^ (keys >> np.uint64(32))) * _MIX[2]
    return keys ^ (keys >> np.uint64(29))


def tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words, each text followed by an end; and tokens per text."""
    words = [(t or b"").translate(LOWER).split() for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    out = np.full(sizes.sum(), END, np.uint64)
    inner = np.ones(len(out), bool)
    inner[np.cumsum(sizes) - 1] = False
    out[inner] = np.fromiter((xxh3_64_intdigest(w) for row in words for w in row), np.uint64, len(out) - len(words))
    return out, sizes


def pairs(words: np.ndarray) -> np.ndarray:
    """Keys of each token with the one before it; a text starts after an end."""
    before = np.concatenate([[END], words[:-1]])
    return mixed(before * _MIX[1] ^ words, 1)


def _count(texts: list) -> list:
    words, _ = tokens(texts)
    (single, n), (double, m) = (np.unique(x, return_counts=True) for x in (words, pairs(words)))
    keys = np.concatenate([single, double]).view(np.int64)
    return [np.zeros(len(keys), np.int64), np.repeat([1, 2], [len(single), len(double)]), keys, np.concatenate([n, m])]


def ngram_counts(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts of all tokens (size 1) and token pairs (size 2): (size, key, n)."""
    counts = explode_texts(docs, id, text, "size int, key long, n long", _count)
    return stored(counts.groupBy("size", "key").agg(F.sum("n").alias("n")), "ngram-counts")


def level(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts.astype(np.float64))[1]


def levels() -> Column:
    """The level of the column ``n``."""
    return F.floor(F.log2("n") + 1e-9).cast("int") + 1


def rounded(levels: np.ndarray) -> np.ndarray:
    """The lowest count of each level, 0 for level 0.  The highest one is twice that less one."""
    return np.where(levels > 0, 2.0 ** (levels - 1), 0.0)


@dataclass
class Filter:
    """Which n-grams reach which count level, of those that reach the level ``least``."""

    bits: np.ndarray
    least: int = 1

    def _has(self, keys: np.ndarray, starts: np.ndarray, at: int) -> np.ndarray:
        """Which keys (by place) reach a level.  Each probe only looks at what the last one found."""
        one, two = strides(keys, at)
        left = np.arange(len(keys))
        for i in range(PROBES):
            spots = starts[left] + within(one[left] + two[left] * np.uint64(i))
            left = left[self.bits[spots >> np.uint64(3)] >> (spots & np.uint64(7)).astype(np.uint8) & 1 == 1]
        return left

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Rounded counts, 0 for n-grams not held."""
        if len(keys) > PROBED_KEYS:
            return np.concatenate([self.counts(keys[i:i + PROBED_KEYS]) for i in range(0, len(keys), PROBED_KEYS)])
        found = np.zeros(len(keys), np.int64)
        left = np.arange(len(keys))
        starts = segment_starts(keys, len(self.bits) * 8 // SEGMENT_BITS)
        at = 1
        while len(left := left[self._has(keys[left], starts[left], at)]):
            found[left] = at
            at += 1
        return rounded(np.where(found < self.least, 0, found))


def segment_starts(keys: np.ndarray, segments: int) -> np.ndarray:
    """First bit of each key's segment; keys are hashes, so their remainders spread them evenly."""
    return (keys & np.uint64(KEY_BITS)) % np.uint64(segments) * np.uint64(SEGMENT_BITS)


def strides(keys: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and step of the probes for one level of each key."""
    return mixed(keys, 5 + 2 * at), mixed(keys, 6 + 2 * at) | np.uint64(1)


def within(steps: np.ndarray) -> np.ndarray:
    """Bit positions inside a segment."""
    return steps >> np.uint64(20) & np.uint64(SEGMENT_BITS - 1)


def build_filter(counts: DataFrame) -> Filter:
    """The filter of the n-grams in ``counts``, as many of the most frequent as fit."""
    sizes = sorted(((r[0], r[1] * r[0]) for r in counts.groupBy(levels()).count().collect()), reverse=True)
    entries, least = 0, sizes[0][0] + 1 if sizes else 1
    for at, n in sizes:
        if entries + n > MAX_SEGMENTS * SEGMENT_BITS // ENTRY_BITS:
            break
        entries, least = entries + n, at
    # Levels that no n-gram has are complete too.
    least = 1 if sizes and least == sizes[-1][0] else least
    segments = max(1, -(-entries * ENTRY_BITS // SEGMENT_BITS))

    def segment(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(SEGMENT_BITS, bool)
        keys, top = rows["key"].to_numpy().view(np.uint64), level(rows["n"].to_numpy())
        for at in range(1, int(top.max()) + 1):
            one, two = strides(keys[top >= at], at)
            for i in range(PROBES):
                bits[within(one + two * np.uint64(i))] = True
        return pd.DataFrame({"segment": rows["segment"].iloc[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    kept = counts.where(levels() >= least).select(
        "key", "n", (F.col("key").bitwiseAND(F.lit(KEY_BITS)) % segments).cast("int").alias("segment"))
    bits = np.zeros((segments, SEGMENT_BITS // 8), np.uint8)
    for row in kept.groupBy("segment").applyInPandas(segment, "segment int, bits binary").toLocalIterator():
        bits[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return Filter(bits.ravel(), least)


def frequent_counts(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Hashes, sorted, and exact counts of the most frequent tokens: all above a count that at
    most FREQUENT_TOKENS tokens exceed.  Then the sum of all tokens' counts, those of the others rounded."""
    step = F.floor(F.log2("n") * 8)
    single = counts.where("size = 1")
    least, total = None, 0
    for at, n in sorted(map(tuple, single.groupBy(step).count().collect()), reverse=True):
        if total + n > FREQUENT_TOKENS:
            break
        least, total = at, total + n
    rows = [] if least is None else single.where(step >= least).select("key", "n").collect()
    keys = np.array([r[0] for r in rows], np.int64).view(np.uint64)
    order = np.argsort(keys)
    others = single if least is None else single.where(step < least)
    mass = others.agg(F.coalesce(F.sum(F.pow(F.lit(2.0), levels() - 1)), F.lit(0.0))).first()[0]
    return keys[order], np.array([r[1] for r in rows], np.int64)[order], mass + sum(r[1] for r in rows)


def with_rare_counts(docs: DataFrame, counts: DataFrame, held: Broadcast, least: int, id: str, text: str) -> DataFrame:
    """Add ``rare``: the counts (key, n) of each text's n-grams below the filter's least level."""

    def wanted(texts: list) -> list:
        words, sizes = tokens(texts)
        row = np.tile(np.repeat(np.arange(len(sizes)), sizes), 2)
        keys, at = np.unique(np.concatenate([words, pairs(words)]), return_inverse=True)
        open_ = (Filter(held.value[0], least).counts(keys) == 0)[at]
        found = np.unique(row[open_] * len(keys) + at[open_])
        return [found // len(keys), keys[found % len(keys)].view(np.int64)]

    # Texts that share a place only see more counts than they need.
    placed = docs.select(id, text, F.xxhash64(id, text).alias("_place"))
    rare = explode_texts(placed, "_place", text, "key long", wanted).join(
        counts.where(levels() < least).select("key", "n"), "key")
    return placed.join(rare.groupBy("_place").agg(F.collect_set(F.struct("key", "n")).alias("rare")), "_place", "left")


def score(docs: DataFrame, training: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of each text under the model learned from ``training``.

    Returns (id, n_tokens, n_known, train_tokens, base_score, score).  Tokens are
    lower-case words and one end per text.  ``base_score`` adds one to exact token
    counts; ``score`` is the bigram model's.  A null text is an empty one.  Rows
    that share an id, or have none, are scored together as one text.
    """
    counts = ngram_counts(training, id, text)
    total, distinct = counts.where("size = 1").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    held = build_filter(counts)
    least = held.least
    *frequent, mass = frequent_counts(counts)
    shared = docs.sparkSession.sparkContext.broadcast((held.bits, *frequent))
    del held
    rest = float(np.log10(total + distinct + 1))

    def rate(texts: list, rare_counts: pa.Array | None = None) -> list:
        bits, frequent, exact = shared.value
        model = Filter(bits, least)
        joined = None if rare_counts is None else pc.list_flatten(rare_counts)

        def read(keys: np.ndarray) -> np.ndarray:
            n = model.counts(keys)
            if joined is None or not len(joined):
                return n
            held, first = np.unique(joined.field("key").to_numpy().view(np.uint64), return_index=True)
            place = np.minimum(np.searchsorted(held, keys), len(held) - 1)
            more = rounded(level(joined.field("n").to_numpy()[first]))[place]
            return np.where((n == 0) & (held[place] == keys), more, n)

        words, sizes = tokens(texts)
        row = np.repeat(np.arange(len(sizes)), sizes)
        types, at = np.unique(words, return_inverse=True)
        place = np.minimum(np.searchsorted(frequent, types), max(0, len(frequent) - 1))
        common = frequent[place] == types if len(frequent) else np.zeros(len(types), bool)
        n = np.where(common, exact[place] if len(exact) else 0, 0).astype(np.float64)
        n[~common] = read(types[~common])
        own = (n + 1) / (mass + distinct + 1)
        most = np.where(common | (n == 0), n, 2 * n - 1)
        context = np.concatenate([most[np.searchsorted(types, END)][None], most[at[:-1]]])
        after = np.minimum(read(pairs(words)) / np.maximum(context, 1), 1)
        # A token seen before the end of training only has its own frequency to go by.
        weight = np.where(context > 0, BIGRAM_WEIGHT, 0)
        logs = np.log10(weight * after + (1 - weight) * own[at])
        known = common[at]
        base = np.where(known, np.log10(n + 1)[at], 0) - rest
        add = lambda values: np.bincount(row, values, len(sizes))
        # One row per text, and one per text and rarer token, whose exact count is joined.  A text's
        # own row needs no count (times 0); its key only spreads such rows, copies of a text too.
        rare, times = np.unique(row[~known] * len(types) + at[~known], return_counts=True)
        n_rare = len(rare)
        spread = mixed(words[np.cumsum(sizes) - sizes] ^ np.arange(len(sizes), dtype=np.uint64) * _MIX[1], 2)
        keys = np.concatenate([spread, types[rare % len(types)]]).view(np.int64)
        sums = [np.concatenate([x, np.zeros(n_rare, x.dtype)]) for x in (sizes, add(known).astype(np.int64), add(base), add(logs))]
        return [np.concatenate([np.arange(len(sizes)), rare // len(types)]), keys,
                np.concatenate([np.zeros(len(sizes), np.int64), times]), *sums]

    more = []
    if least > 1:
        docs, more = with_rare_counts(docs, counts, shared, least, id, text), ["rare"]
    parts = explode_texts(docs, id, text, "key long, times long, n_tokens long, n_known long, base double, score double", rate, more)
    exact = counts.where("size = 1").select("key", F.col("n").alias("count"))
    return parts.join(exact, "key", "left").groupBy(id).agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        F.sum(F.col("base") + F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + 1)).alias("base_score"),
        F.sum("score").alias("score"))
