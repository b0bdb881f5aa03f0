import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from sessionlens.llm import language_model as lm


def words(text):
    return (text or "").encode().lower().split() + [None]


def test_base_scores_equal_plain_counts_and_the_model_knows_more(spark, monkeypatch):
    rng = random.Random(4)
    phrases = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(30)]
    rows = [(i, " ".join(rng.choices(phrases, k=rng.randint(1, 12))) + rng.choice(["", " É", "\tQ", f" w{i}"])) for i in range(300)]
    rows += [(900, None), (901, ""), (902, "  "), (903, "unseen " * 3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    train = [t for i, t in rows if i % 5 and i < 900]
    counts = Counter(w for t in train for w in words(t))
    n, v = sum(counts.values()), len(counts)
    for frequent in (lm.FREQUENT_TOKENS, 12, 0):  # most counts broadcast, some, none
        monkeypatch.setattr(lm, "FREQUENT_TOKENS", frequent)
        got = {r.doc_id: r for r in lm.score(df, df.where("doc_id % 5 != 0 and doc_id < 900")).collect()}
        assert len(got) == len(rows)
        for i, text in rows:
            r, own = got[i], words(text)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), n)
            assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
            assert r.score < 0 or r.score == 0
        held = [got[i] for i in range(0, 300, 5)]
        assert sum(r.score for r in held) > sum(r.base_score for r in held)
    none = lm.score(df, df.where(F.lit(False))).collect()
    assert len(none) == len(rows) and all(math.isfinite(r.score) for r in none)
    assert lm.score(df.limit(0), df).count() == 0


def test_filter_reads_counts_back_within_their_level(spark):
    counts = [(1, int(k) - 2**62, int(n)) for k, n in enumerate(np.random.default_rng(1).geometric(0.02, 20_000))]
    made = lm.build_filter(spark.createDataFrame(counts, "size int, key long, n long"))
    n = np.array([c[2] for c in counts])
    got = made.counts(np.array([c[1] for c in counts]).view(np.uint64))
    assert (got >= 2.0 ** (lm.level(n) - 1)).all()  # never below the level
    assert (got <= n).mean() > 0.98
    assert (made.counts(np.arange(2**50, 2**50 + 20_000, dtype=np.uint64)) > 0).mean() < 0.02


def test_scores_do_not_depend_on_what_fits_the_filter(spark, monkeypatch):
    rng = random.Random(7)
    rows = [(i % 250 or None, " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(rng.randint(0, 40)))) for i in range(300)]
    df = spark.createDataFrame([*rows, (901, None)], "doc_id long, text string")
    train = df.where("doc_id % 5 != 0")
    monkeypatch.setattr(lm, "FREQUENT_TOKENS", 10)
    whole = {r.doc_id: r for r in lm.score(df, train).collect()}
    monkeypatch.setattr(lm, "ENTRY_BITS", 2000)
    for segments in (1, 0):  # the filter holds some n-grams, none
        monkeypatch.setattr(lm, "MAX_SEGMENTS", segments)
        got = {r.doc_id: r for r in lm.score(df, train).collect()}
        assert got.keys() == whole.keys()
        for i, r in got.items():
            assert r[1:4] == whole[i][1:4]
            assert math.isclose(r.score, whole[i].score, rel_tol=1e-9) and math.isclose(r.base_score, whole[i].base_score, rel_tol=1e-9)


def test_pairs_seen_once_count(spark):
    df = spark.createDataFrame([(1, "a b"), (2, "c d"), (3, "e f"), (4, "a b"), (5, "a d")], "doc_id long, text string")
    got = {r.doc_id: r for r in lm.score(df, df.where("doc_id < 4")).collect()}
    assert got[4].base_score == got[5].base_score
    assert got[4].score > got[5].score + 0.1


def test_probabilities_of_all_next_words_add_up_to_one_at_most(spark, monkeypatch):
    """Also after a word whose 200 followers occur once each, with exact and with rounded counts."""
    rng = random.Random(8)
    train = [f"hub x{i}" for i in range(200)] + [" ".join(rng.choices("abcd", (9, 5, 2, 1), k=9)) for _ in range(40)]
    counts = Counter(w for t in train for w in words(t))
    starts = Counter(words(t)[0] for t in train)
    vocabulary = [*{w.decode() for w in counts if w}, "unseen"]
    texts = [*train, *[f"{c} {w}".strip() for c in ("", "hub", "a", "d", "x7") for w in vocabulary]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for frequent, low in ((lm.FREQUENT_TOKENS, lambda n: n), (0, lambda n: 2 ** (n.bit_length() - 1) if n else 0)):
        monkeypatch.setattr(lm, "FREQUENT_TOKENS", frequent)
        got = {texts[r.doc_id]: r.score for r in lm.score(df, df.where(F.col("doc_id") < len(train))).collect()}
        size = sum(map(low, counts.values())) + len(counts) + 1
        ends = len(train) if frequent else 2 * low(len(train)) - 1

        def first(w):  # probability that a text starts with w
            seen = starts[w.encode()]
            return lm.BIGRAM_WEIGHT * (2 ** (seen.bit_length() - 1) if seen else 0) / ends + (1 - lm.BIGRAM_WEIGHT) * (low(counts[w.encode()]) + 1) / size

        for c in ("hub", "a", "d", "x7"):
            # The end after w is in both texts, so it cancels out.
            total = sum(10 ** (got[f"{c} {w}"] - got[w]) * first(w) / first(c) for w in vocabulary)
            assert 0.4 < total <= 1.001
