import math
import random
import re

from sessionlens.llm import quality
from sessionlens.llm.texts import stored


def plain(text):
    words = [w for w in re.split("[ \t-\r]+", text or "") if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    hit = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search("[^ \t-\r]", x)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(hit))


def test_measures_equal_plain_counts():
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "a", "a a a a", "é ü x\x85y # |", "one\n\none\ntwo\r\n two\none", "a b\x1cc " * 9]
    texts += [" ".join(rng.choices("ab cd é\n # x\n".split(" "), k=rng.randint(1, 90))) for _ in range(200)]
    for text in texts:
        assert quality.measure(None if text is None else text.encode())[:5] == plain(text), text


def test_binomial_bound_is_exact():
    for n, p in ((1, 0.3), (20, 0.02), (300, 0.01), (300, 0.6)):
        for k in range(0, n + 1, max(1, n // 17)):
            exact = sum(math.comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1))
            assert math.isclose(quality.binomial_below(k, n, p), exact, rel_tol=1e-9), (k, n, p)


def made_texts(n, seed):
    rng = random.Random(seed)
    rows, marks = [], []
    for i in range(n):
        bad = i % 4 == 0
        words = ["".join(rng.choices("abcdeinst", k=rng.randint(2, 8))) for _ in range(80)]
        if bad and i % 8 == 0:
            words = [w + "&&&" for w in words]
        rows.append((i, " ".join(words), ["en", "de", None][i % 3], "x"))
        marks.append((i, int(not bad)))
    return rows, marks


def test_rules_keep_good_texts_and_reject_symbols(spark):
    rows, marks = made_texts(12_000, 2)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words string")
    labels = spark.createDataFrame(marks + [(None, 1), (5, None), (7, 9)], "doc_id long, quality int")
    measures = quality.measured(docs, keep=["doc_id", "lang"])
    cutoffs = stored(quality.calibrate(measures, labels), "cutoffs")
    assert cutoffs.count() == 3
    kept = {r.doc_id: r.kept for r in quality.judged(measures, cutoffs).collect()}
    assert len(kept) == len(rows)
    assert not any(kept[i] for i in range(0, len(rows), 8))
    good = [kept[i] for i in range(len(rows)) if i % 4]
    assert good.count(False) <= 0.01 * len(good)


def test_a_few_hundred_good_texts_prove_cutoffs(spark):
    rows, marks = made_texts(1_200, 3)  # 300 good texts a language
    rows += [(i, rows[i % 1_200][1], "fr", "x") for i in range(1_200, 1_300)]  # too few to prove any
    marks += [(i, int(i % 4 > 0)) for i in range(1_200, 1_300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words string")
    measures = quality.measured(docs, keep=["doc_id", "lang"])
    cutoffs = stored(quality.calibrate(measures, spark.createDataFrame(marks, "doc_id long, quality int")), "cutoffs")
    kept = {r.doc_id: r.kept for r in quality.judged(measures, cutoffs).collect()}
    assert not any(kept[i] for i in range(0, 1_200, 8))
    assert sum(not kept[i] for i in range(1_200) if i % 4) <= 0.02 * 900
    assert all(kept[i] for i in range(1_200, 1_300))


def test_without_labels_only_base_rules_reject(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "w " * 60, "en"), (None, "", None)] + [
        (i, " ".join(map(str, range(60))), None) for i in (3, 3)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    measures = quality.measured(docs)
    out = quality.judged(measures, stored(quality.calibrate(measures, labels), "cutoffs"))
    assert sorted((str(r.doc_id), r.kept) for r in out.collect()) == [
        ("1", False), ("2", False), ("3", True), ("3", True), ("None", False)]
    assert quality.judged(measures.limit(0), stored(quality.calibrate(measures.limit(0), labels), "cutoffs")).count() == 0
