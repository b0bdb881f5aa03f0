"""Toxic texts, found by a weighted grammar over clauses.

Five small transducers read a clause word by word: insults, threats, targets,
negation and reported speech.  Each passes the words on and may change their
weight: "you" makes an insult in the same clause weigh more, "not" and "said"
make it weigh less, and a threat only counts with a target.  They are composed
into one transducer, which scores whole clauses.

Insults are learned: words, and beginnings of words, that toxic texts use far
more often than others.  A logistic curve, fitted on the same labelled sample,
turns a text's clause scores into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.samples import balanced
from sessionlens.llm.texts import explode_texts, map_texts, stored

#: Words by their part in a clause.
GRAMMAR = {
    "threat": "kill hurt destroy shoot stab burn strangle punch beat töten umbringen tuer frapper matar golpear",
    "target": "you your yours yourself u ur he him she her they them these those du dich dein tu toi vous tú usted",
    "negation": "not no never isn't aren't don't doesn't nicht kein keine nie pas jamais nunca jamás",
    "report": "said says say wrote writes called quoted quote claimed told according sagte schrieb dit dijo",
}
KINDS = ["word", "insult", *GRAMMAR]
_PARTS = {word: kind for kind, words in GRAMMAR.items() for word in words.split()}
_TOKENS = regex.compile(r"[\p{L}\p{M}\p{N}_]+(?:'[\p{L}]+)?|[.!?;:\n]").findall
CLAUSE_ENDS = frozenset(".!?;:\n")

#: A transducer: its start state, and per (state, kind) the next state and the
#: factor on the word's weight.  Pairs that are not listed change nothing.
Transducer = tuple[str, dict[tuple[str, str], tuple[str, float]]]

INSULTS: Transducer = ("start", {("start", "insult"): ("more", 1.0), ("more", "insult"): ("more", 1.2)})
THREATS: Transducer = ("start", {("start", "threat"): ("armed", 0.0), ("start", "target"): ("aimed", 0.0),
                                 ("armed", "threat"): ("armed", 0.0), ("armed", "target"): ("aimed", 1.0),
                                 ("aimed", "target"): ("aimed", 0.0)})
TARGETS: Transducer = ("start", {("start", "target"): ("aimed", 1.0), ("aimed", "insult"): ("aimed", 1.5)})
NEGATION: Transducer = ("start", {
    **{(state, "negation"): ("next", 1.0) for state in ("start", "next", "later")},
    ("next", "word"): ("later", 1.0), ("next", "insult"): ("start", 0.3), ("next", "threat"): ("next", 0.3),
    ("next", "target"): ("later", 0.3), ("later", "word"): ("start", 1.0), ("later", "insult"): ("start", 0.3),
    ("later", "threat"): ("next", 0.3), ("later", "target"): ("start", 0.3)})
REPORTS: Transducer = ("start", {("start", "report"): ("told", 1.0), ("told", "insult"): ("told", 0.5),
                                 ("told", "threat"): ("told", 0.5), ("told", "target"): ("told", 0.5)})
#: Weight of a threat, given by the threat or by its target, whichever comes last.
THREAT_WEIGHT = 2.0

#: Labelled texts per label value that the lexicon and the curve are fitted on.
SAMPLE = 20_000
#: A lexicon term occurs in at least this share of the sampled toxic texts, and in this many.
LEAST_SHARE, LEAST_TEXTS = 0.005, 5
#: How many times likelier toxic texts use a term.
LEAST_RATIO = 5.0
#: Letters of the shortest and longest beginnings that can be terms.
STEMS = range(4, 9)
#: Steps of the scale on which the curve is fitted, and its top.
STEPS, TOP = 100, 10.0
CACHE_WORDS = 400_000


def compose(one: Transducer, two: Transducer) -> Transducer:
    """The transducer that runs both side by side; factors multiply."""
    start, arcs, todo = f"{one[0]} {two[0]}", {}, [(one[0], two[0])]
    seen = set(todo)
    while todo:
        a, b = todo.pop()
        for kind in KINDS:
            (c, x), (d, y) = one[1].get((a, kind), (a, 1.0)), two[1].get((b, kind), (b, 1.0))
            arcs[f"{a} {b}", kind] = (f"{c} {d}", x * y)
            if (c, d) not in seen:
                seen.add((c, d))
                todo.append((c, d))
    return start, arcs


def clause_grammar() -> Transducer:
    out = INSULTS
    for part in (THREATS, TARGETS, NEGATION, REPORTS):
        out = compose(out, part)
    return out


def terms(word: str) -> list[str]:
    """What a word can match in the lexicon, the most specific first."""
    return [word, *[word[:n] + "*" for n in reversed(STEMS) if n < len(word)]]


class Grammar:
    """Scores texts with one lexicon of insults and their weights."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.start, self.arcs = clause_grammar()
        self._known: dict[str, tuple[str, float] | None] = {}

    def _meaning(self, word: str) -> tuple[str, float] | None:
        weight = next((self.lexicon[t] for t in terms(word) if t in self.lexicon), None)
        if weight is not None:
            return "insult", weight
        kind = _PARTS.get(word)
        return kind and (kind, THREAT_WEIGHT if kind in ("threat", "target") else 0.0)

    def clause(self, words: list[tuple[str, float] | None]) -> float:
        """Weight that the composed transducer gives a clause's words."""
        state, total = self.start, 0.0
        for kind, weight in (w or ("word", 0.0) for w in words):
            state, factor = self.arcs[state, kind]
            total += weight * factor
        return total

    def clauses(self, text: bytes | None) -> list[tuple[str, float]]:
        """The clauses that score, with their scores."""
        found = []
        words = _TOKENS((text or b"").decode().lower())
        if len(self._known) > CACHE_WORDS:
            self._known.clear()
        for word in set(words).difference(self._known):
            self._known[word] = self._meaning(word)
        heavy = [i for i, m in enumerate(map(self._known.__getitem__, words)) if m and m[0] in ("insult", "threat")]
        last = 0
        for i in heavy:
            if i >= last:
                first = i
                while first > last and words[first - 1] not in CLAUSE_ENDS:
                    first -= 1
                last = i + 1
                while last < len(words) and words[last] not in CLAUSE_ENDS:
                    last += 1
                if score := self.clause([self._known[w] for w in words[first:last]]):
                    found.append((" ".join(words[first:last]), score))
        return found

    def score(self, text: bytes | None) -> float:
        """Sum of all clause scores on a logarithmic scale; 0 for clean or null texts."""
        return math.log1p(sum(score for _, score in self.clauses(text)))


@dataclass
class Model:
    """A lexicon and the logistic curve from scores to probabilities."""

    lexicon: dict[str, float]
    offset: float
    slope: float


def _term_counts(texts: list) -> list:
    counts = Counter(t for text in texts for t in {t for w in set(_TOKENS((text or b"").decode().lower()))
                                                     if w not in CLAUSE_ENDS for t in terms(w)})
    return [np.zeros(len(counts), np.int64), list(counts), list(counts.values())]


def logistic(step: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> tuple[float, float]:
    """Offset and slope of the likeliest curve, by Newton's method with a weak prior."""
    x = np.stack([np.ones(len(step)), step], axis=1)
    beta = np.array([math.log((toxic.sum() + 1) / (clean.sum() + 1)), 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (toxic - (toxic + clean) * p) - 0.01 * beta
        curve = (x * ((toxic + clean) * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        change = np.linalg.solve(curve, slope)
        beta += np.clip(change, -2, 2)
        if np.abs(change).max() < 1e-8:
            break
    return float(beta[0]), float(max(beta[1], 0))


def learn(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Fit lexicon and curve on at most about SAMPLE labelled texts per label value (1 toxic, 0 not).

    The sample's ids are broadcast, so that no text is shuffled.  Labels other
    than 0 and 1 are left out; an id with several labels has the largest.
    """
    marks = labels.where(F.col(label).isin(0, 1)).groupBy(id).agg(F.max(label).alias("_toxic"))
    marks = marks.join(docs.select(id), id, "left_semi")
    shares = {r[0]: r[1] for r in marks.groupBy("_toxic").count().collect()}
    drawn = balanced(marks, "_toxic", SAMPLE, F.col(id))
    sample = stored(docs.select(id, text).join(F.broadcast(drawn), id), "toxicity-sample")
    n = {r[0]: r[1] for r in sample.groupBy("_toxic").count().collect()}
    if not n.get(1) or not n.get(0):
        return Model({}, math.log((shares.get(1, 0) + 0.01) / (shares.get(0, 0) + 1)), 0.0)
    counted = "term string, n long"
    least = max(LEAST_TEXTS, math.ceil(LEAST_SHARE * n[1]))
    often = dict(map(tuple, explode_texts(sample.where("_toxic = 1"), id, text, counted, _term_counts)
                     .groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n") >= least).collect()))

    def among(texts):
        rows, names, counts = _term_counts(texts)
        kept = [(t, c) for t, c in zip(names, counts) if t in often]
        return [np.zeros(len(kept), np.int64), [t for t, _ in kept], [c for _, c in kept]]

    clean = dict(map(tuple, explode_texts(sample.where("_toxic = 0"), id, text, counted, among)
                     .groupBy("term").agg(F.sum("n")).collect()))
    ratio = {t: (c + 0.5) / (n[1] + 1) / ((clean.get(t, 0) + 0.5) / (n[0] + 1)) for t, c in often.items()}
    lexicon = {t: math.log(r) for t, r in ratio.items() if r >= LEAST_RATIO}
    steps = scored(sample, lexicon, text, ["_toxic"]).groupBy(
        F.least(F.round(F.col("raw") / TOP * STEPS), F.lit(float(STEPS))).alias("step"), "_toxic").count().collect()
    at = np.array([r[0] for r in steps]) * TOP / STEPS
    # Each label value counts as often as it does among all labelled texts.
    weight = np.array([r[2] * shares[r[1]] / n[r[1]] for r in steps])
    toxic = np.array([r[1] for r in steps])
    return Model(lexicon, *logistic(at, weight * toxic, weight * (1 - toxic)))


def scored(docs: DataFrame, lexicon: dict[str, float], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``raw``, the grammar's score of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    built: list[Grammar] = []

    def work(texts):
        if not built:
            built.append(Grammar(shared.value))
        return [list(map(built[0].score, texts))]

    return map_texts(docs, text, "raw double", work, keep)


def rated(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a text is toxic.  Null texts count as empty."""
    found = scored(docs, model.lexicon, text, keep)
    curve = 1 / (1 + F.exp(-(F.lit(model.offset) + F.lit(model.slope) * F.col("raw"))))
    return found.withColumn("score", curve).drop("raw")
