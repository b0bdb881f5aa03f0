"""Quality rules whose cutoffs carry a bound on wrongly rejected good texts.

Each rule measures one symptom of bad text, such as symbols per character, on
a scale that all rules share.  Per stratum (by default the language), all rules
are tightened together, from the mildest to the strictest step, on labelled good
texts.  A step counts as proven while an exact binomial test rejects "more than
the allowed share of good texts would go".  Testing in that fixed order needs no
correction within a stratum; strata share the error probability equally
(Bonferroni), but for those with too few good texts to prove anything.

Milder cutoffs than the proven step only reject fewer good texts.  So each rule
is free to use the one that best separates bad from good texts, and a rule that
doesn't separate them stays off.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.texts import map_texts, put_back, set_aside, stored

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_lines long, n_capitals long, n_exclamations long")
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))

#: Each rule rejects texts whose ratio (part, whole) reaches the stratum's cutoff;
#: the third value is the ratio at the top of the rule's scale, and the fourth the one
#: in its middle, from which texts are commonly suspect.
RULES = {
    "symbol_share": ("n_symbols", "word_chars", 1, 0.02),
    "duplicate_line_share": ("n_dup_lines", "n_lines", 1, 0.3),
    "repeated_word_share": ("n_repeat_words", "n_words", 1, 0.2),
    "capital_share": ("n_capitals", "word_chars", 1, 0.3),
    "exclamation_share": ("n_exclamations", "word_chars", 1, 0.02),
    "word_length": ("word_chars", "n_words", 40, 10),
}
#: Steps of the scale, which is logarithmic; cutoffs are whole steps.
STEPS = 200
#: Stands for all rules together.
ANY = "any"


def step(rule: str) -> Column:
    """Where a text stands on a rule's scale, from 0 to STEPS."""
    part, whole, top, middle = RULES[rule]
    ratio = F.greatest(F.col(part) / F.greatest(F.col(whole), F.lit(1)) / top, F.lit(1e-12))
    height = 1 - F.log(ratio) / (2 * math.log(middle / top))
    return F.floor(F.greatest(F.least(height, F.lit(1.0)), F.lit(0.0)) * STEPS).cast("int")


def measure(text: bytes | None) -> tuple[int, ...]:
    """The values of MEASURES for one text; words end at ASCII white space."""
    text = text or b""
    words = text.split()
    n = len(words)
    chars = len(b"".join(words).decode())
    lines = [x for x in text.split(b"\n") if x.strip()]
    repeated = 0
    if n > 3:
        first: dict[bytes, int] = {}
        ids = np.fromiter(map(first.setdefault, words, range(n)), np.int64, n)
        pairs = ids[:-1] * n + ids[1:]
        if n > 2_000_000:
            pairs = np.unique(pairs, return_inverse=True)[1]
        _, window, times = np.unique(pairs[:-1] * n + ids[2:], return_inverse=True, return_counts=True)
        twice = times[window] > 1
        hit = np.zeros(n, bool)
        for i in range(3):
            hit[i:n - 2 + i] |= twice
        repeated = int(hit.sum())
    return (n, chars, len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated,
            len(lines), len(text) - len(text.translate(None, CAPITALS)), text.count(b"!"))


def measured(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the MEASURES of each text and ``base_failed``: under 50 words, or more
    than half of the words in repeated three-word windows."""
    return map_texts(docs, text, MEASURES, lambda texts: list(zip(*map(measure, texts))), keep).withColumn(
        "base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))


def binomial_below(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), by the continued fraction of the incomplete beta function."""
    if k >= n:
        return 1.0
    a, b, x = n - k, k + 1, 1 - p
    if x >= (a + 1) / (a + b + 2):
        return 1 - _beta(b, a, p)
    return _beta(a, b, x)


def _beta(a: float, b: float, x: float) -> float:
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) / a
    tiny = 1e-300
    c, d = 1.0, 1 / max(1 - (a + b) * x / (a + 1), tiny)
    out = d
    for m in range(1, 1_000_000):
        for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                     -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1 / ((1 + term * d) or tiny)
            c = (1 + term / c) or tiny
            out *= c * d
        if abs(c * d - 1) < 1e-14:
            break
    return front * out


def proven_step(good: np.ndarray, allowed: float, error: float) -> int:
    """The strictest proven step, from counts of good texts per step; beyond the scale if none is."""
    n, lost = int(good.sum()), 0
    for cut in range(len(good) - 1, 0, -1):
        lost += int(good[cut])
        if n == 0 or binomial_below(lost, n, allowed) > error:
            return cut + 1
    return 1


def choose_cutoff(good: np.ndarray, bad: np.ndarray, strictest: int) -> int | None:
    """The cutoff of one rule, from ``strictest`` up, that best separates bad from good
    texts, from their counts per step; None if none is useful."""
    best, gain = None, 0.0
    n, n_bad = max(1, int(good.sum())), max(1, int(bad.sum()))
    lost, caught = 0, 0
    for cut in range(len(good) - 1, strictest - 1, -1):
        lost, caught = lost + int(good[cut]), caught + int(bad[cut])
        if caught / n_bad - lost / n > gain:
            best, gain = cut, caught / n_bad - lost / n
    # A rule that catches hardly more bad than good texts isn't worth its rejections.
    return best if gain >= 0.01 else None


def calibrate(measures: DataFrame, labels: DataFrame, stratum: str = "lang", id: str = "doc_id",
              label: str = "quality", allowed: float = 0.02, error: float = 0.05) -> DataFrame:
    """Cutoffs per stratum: one column per rule, null where the rule is off.

    ``labels`` has 1 for good and 0 for bad texts; other values and texts that
    fail the base rules are left out.  With probability 1 - ``error``, each
    rule set rejects at most the share ``allowed`` of every stratum's good texts.
    """
    places = {rule: step(rule) for rule in RULES}
    places[ANY] = F.greatest(*places.values())
    steps = F.array(*[F.struct(F.lit(rule).alias("rule"), place.alias("step")) for rule, place in places.items()])
    marks = labels.where(F.col(label).isin(0, 1)).groupBy(id).agg(F.min(label).alias("good"))
    # Few rows, stored because they are read twice and may stand for many texts to measure.
    counts = stored(measures.where("not base_failed").join(marks, id)
                    .select(F.col(stratum).alias("stratum"), "good", F.explode(steps).alias("s"))
                    .groupBy("stratum", "s.rule", "s.step").agg(F.sum("good").alias("good"), F.count("*").alias("n")), "quality-counts")
    sizes = counts.where(F.col("rule") == ANY).groupBy("stratum").agg(F.sum("good").alias("good"))
    level = error / max(1, sizes.where(F.pow(F.lit(1 - allowed), "good") <= error).count())

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        def per_step(rule: str, column: str) -> np.ndarray:
            own = rows[rows["rule"] == rule]
            return np.bincount(own["step"], own[column], STEPS + 1)

        out = {"stratum": [rows["stratum"].iloc[0]]}
        strictest = proven_step(per_step(ANY, "good"), allowed, level)
        for rule in RULES:
            good = per_step(rule, "good")
            out[rule] = [choose_cutoff(good, per_step(rule, "n") - good, strictest)]
        return pd.DataFrame(out).astype({rule: "Int32" for rule in RULES})

    kind = measures.schema[stratum].dataType.simpleString()
    return counts.groupBy("stratum").applyInPandas(choose, f"stratum {kind}, " + ", ".join(f"{r} int" for r in RULES))


def judged(measures: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``kept``: false where a base rule or a rule of the text's stratum rejects it.

    Strata without cutoffs reject by the base rules only.
    """
    cuts = cutoffs.select(F.col("stratum").alias("_stratum"), *[F.col(r).alias(f"_{r}") for r in RULES])
    rejected = reduce(or_, [F.coalesce(step(rule) >= F.col(f"_{rule}"), F.lit(False)) for rule in RULES])
    joined = measures.join(cuts, measures[stratum].eqNullSafe(cuts["_stratum"]), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & ~rejected).select(*measures.columns, "kept")


def accepted(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """The documents that the base rules and the calibrated rules keep.

    Texts are measured twice, once to calibrate and once to judge, which costs
    less than shuffling them.
    """
    cutoffs = stored(calibrate(measured(docs, text, [id, stratum]), labels, stratum, id), "quality-cutoffs")
    own, given = set_aside(docs)
    return put_back(judged(measured(own, given[text]), cutoffs, given[stratum]).where("kept"), given)
