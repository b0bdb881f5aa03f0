"""Language of each word in code-switched text, by a linear-chain conditional random field.

A word's features are its byte n-grams, those with a word edge being its
affixes, and the word itself (the lexicon).  They are hashed into one table of
learned weights per language.  Learned transitions tie neighbouring words
together, and forward-backward gives each word's probability of each language.
A text's language is the one that holds most of its words' probability.

The field is fitted on a bounded sample of passages with known languages, cut
into runs and shuffled, so that it sees switches between all languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.samples import balanced
from sessionlens.llm.texts import map_texts

#: ASCII letters in lower case and all bytes of other characters; the rest separates words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Buckets of the feature table.
BUCKETS_BITS = 18
#: Words that are labelled together; longer texts are several such sequences.
SEQUENCE = 64
#: Passages per language that the field is fitted on, and their characters.
PASSAGES, PASSAGE_CHARS = 600, 500
#: Bytes whose features are in memory at a time.
BLOCK = 1 << 20
UNDETERMINED = "und"

_MIX = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(64, 0xC2B2AE3D27D4EB4F, np.uint64))


def _bucket(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(29))) * _MIX
    return (keys >> np.uint64(64 - BUCKETS_BITS)).astype(np.int32)


@dataclass
class Words:
    """The words of some texts: where each starts, and in which text."""

    raw: np.ndarray
    starts: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes | None]) -> Words:
        plain = [(t or b"").translate(LETTERS) for t in texts]
        raw = np.frombuffer(b" " + b" ".join(plain) + b"    ", np.uint8)
        letter = raw != 32
        starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
        begins = np.cumsum([1] + [len(t) + 1 for t in plain[:-1]])
        return cls(raw, starts, np.searchsorted(begins, starts, side="right") - 1)

    def features(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers, counted from ``first``, and feature buckets of the words [first, last)."""
        low = self.starts[first] - 1
        high = self.starts[last] - 1 if last < len(self.starts) else len(self.raw) - 4
        raw = self.raw[low:high + 4].astype(np.uint64)
        letter = raw != 32
        starts = self.starts[first:last] - low
        number = np.zeros(len(raw), np.int32)
        number[starts] = 1
        number = np.cumsum(number, dtype=np.int32) - 1
        three = np.flatnonzero(letter[1:-3])
        four = np.flatnonzero(letter[1:-3] & letter[2:-2])
        grams = raw[:-2] | raw[1:-1] << np.uint64(8) | raw[2:] << np.uint64(16)
        inside = np.where(letter, raw * _POWERS[(np.arange(len(raw)) - starts[np.maximum(number, 0)]) & 63], 0)
        words = np.add.reduceat(inside, starts)
        return (np.concatenate([number[three + 1], number[four + 1], np.arange(len(starts), dtype=np.int32)]),
                np.concatenate([_bucket(grams[three]), _bucket(grams[four] | raw[four + 3] << np.uint64(24) | np.uint64(1 << 40)),
                                _bucket(words)]))

    def blocks(self):
        """Ranges of words that take about BLOCK bytes each."""
        cuts = np.searchsorted(self.starts, np.arange(0, len(self.raw), BLOCK))
        cuts = np.unique(np.append(cuts, len(self.starts)))
        return zip(cuts[:-1], cuts[1:])


def marginals(emission: np.ndarray, transition: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over (sequence, word, label) scores.

    Returns each word's label probabilities, and the expected number of each
    transition.  ``valid`` marks real words; the rest pads sequences at their end.
    """
    move = np.exp(transition)
    local = np.exp(emission - emission.max(axis=2, keepdims=True))
    ahead = np.empty_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, local.shape[1]):
        now = (ahead[:, t - 1] @ move) * local[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    out, back, moves = np.empty_like(local), np.ones_like(local[:, 0]), np.zeros_like(move)
    for t in range(local.shape[1] - 1, -1, -1):
        both = ahead[:, t] * back
        out[:, t] = both / both.sum(axis=1, keepdims=True)
        if t:
            follow = local[:, t] * back
            pair = follow / ((ahead[:, t - 1] @ move) * follow).sum(axis=1, keepdims=True) * valid[:, t, None]
            moves += ahead[:, t - 1].T @ pair * move
            back = follow @ move.T
            back = np.where(valid[:, t, None], back / back.sum(axis=1, keepdims=True), 1)
    return out, moves


@dataclass
class Field:
    """A fitted field: its languages, feature weights and transitions."""

    languages: list[str]
    weights: np.ndarray
    transition: np.ndarray

    def emissions(self, words: Words) -> np.ndarray:
        out = np.zeros((len(words.starts), len(self.languages)), np.float32)
        for first, last in words.blocks():
            number, bucket = words.features(first, last)
            for i, weights in enumerate(self.weights):
                out[first:last, i] = np.bincount(number, weights[bucket], last - first)
        return out

    def label(self, texts: list[bytes | None]) -> tuple[Words, np.ndarray]:
        """The words of all texts and their probability of each language."""
        words = Words.of(texts)
        n = len(words.starts)
        if not n:
            return words, np.zeros((0, len(self.languages)))
        first = np.searchsorted(words.text, words.text)  # each word's text starts with this word
        begins = np.flatnonzero((np.arange(n) - first) % SEQUENCE == 0)
        at = begins[:, None] + np.arange(min(SEQUENCE, np.diff(np.append(begins, n)).max()))
        valid = at < np.append(begins[1:], n)[:, None]
        found, _ = marginals(self.emissions(words)[np.minimum(at, n - 1)], self.transition, valid)
        return words, found[valid]

    def languages_of(self, texts: list[bytes | None]) -> tuple[list[str], np.ndarray]:
        """Each text's language and the share of its words' probability that it holds."""
        words, found = self.label(texts)
        total = np.stack([np.bincount(words.text, p, len(texts)) for p in found.T], axis=1)
        best = total.argmax(axis=1)
        share = total[np.arange(len(texts)), best] / np.maximum(total.sum(axis=1), 1e-9)
        return [self.languages[i] for i in best], np.clip(share, 0, 1)


def fit(passages: list[bytes], languages: list[str], rounds: int = 30, seed: int = 1) -> Field:
    """Fit by gradient ascent on the likelihood of the words' languages."""
    names = sorted(set(languages))
    words = Words.of(passages)
    n, rng = len(words.starts), np.random.default_rng(seed)
    field = Field(names, np.zeros((len(names), 1 << BUCKETS_BITS), np.float32), np.zeros((len(names), len(names))))
    if n < 2 or len(names) < 2:
        return field
    gold = np.array([names.index(x) for x in languages])[words.text]
    # Runs of neighbouring words in a random order, cut into sequences of equal length.
    runs = np.split(np.arange(n), np.unique(np.append(np.flatnonzero(np.diff(words.text)) + 1, np.flatnonzero(rng.random(n) < 1 / 30))))
    order = np.concatenate([runs[i] for i in rng.permutation(len(runs))])
    order = np.resize(order, (-(-n // SEQUENCE), SEQUENCE))
    valid = np.ones(order.shape, bool)
    truth = np.eye(len(names), dtype=np.float32)[gold[order]]
    seen = sum(truth[:, t - 1].T @ truth[:, t] for t in range(1, SEQUENCE))
    blocks = [(first, *words.features(first, last)) for first, last in words.blocks()]
    number, bucket = (np.concatenate(x) for x in ([b[1] + b[0] for b in blocks], [b[2] for b in blocks]))
    parts = [field.weights, field.transition]
    speed, size = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, rounds + 1):
        emission = np.stack([np.bincount(number, w[bucket], n) for w in field.weights], axis=1).astype(np.float32)
        found, moves = marginals(emission[order], field.transition, valid)
        wrong = np.zeros((n, len(names)), np.float32)
        wrong[order.ravel()] = (truth - found).reshape(-1, len(names))
        slopes = [np.stack([np.bincount(bucket, w[number], 1 << BUCKETS_BITS) for w in wrong.T]) - 0.01 * field.weights,
                  seen - moves - 0.01 * field.transition]
        for part, slope, v, s in zip(parts, slopes, speed, size):  # Adam
            v += 0.1 * (slope - v)
            s += 0.05 * (slope * slope - s)
            part += 0.1 * (v / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.95 ** step)) + 1e-3)
    return field


def learn(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang") -> Field:
    """Fit a field on PASSAGES documents of each language, PASSAGE_CHARS from any place in each.

    Documents without a text or a language are left out.
    """
    known = balanced(docs.where(F.col(text).isNotNull()), lang, PASSAGES, F.col(id))
    room = F.greatest(F.length(text) - PASSAGE_CHARS, F.lit(0)) + 1
    start = F.pmod(F.xxhash64(id), room).cast("int") + 1
    rows = known.select(F.col(lang).cast("string"), F.substring(text, start, F.lit(PASSAGE_CHARS)), F.col(id)).collect()
    rows.sort(key=lambda r: (r[0], str(r[2]), r[1]))
    return fit([r[1].encode() for r in rows], [r[0] for r in rows])


def identify(docs: DataFrame, field: Field, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language's share of the text from 0 to 1.

    A null text, one without letters, or any text under a field without
    languages is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def work(texts):
        if not shared.value.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        names, scores = shared.value.languages_of(texts)
        lettered = [t is not None and any(map(str.isalpha, t.decode())) for t in texts]
        return [[name if ok else UNDETERMINED for name, ok in zip(names, lettered)], np.where(lettered, scores, 0.0)]

    return map_texts(docs, text, "lang_pred string, score double", work, keep)
