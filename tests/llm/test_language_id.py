import itertools
import random

import numpy as np

from sessionlens.llm import language_id

SOUNDS = {"xa": ["ka", "to", "mi", "ru"], "xb": ["sch", "ein", "ung", "ver"], "xc": ["éa", "oux", "ment", "le"]}


def words(rng, lang, n):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_marginals_equal_all_paths():
    rng = np.random.default_rng(3)
    emission, transition = rng.normal(size=(1, 5, 3)), rng.normal(size=(3, 3))
    valid = np.array([[True, True, True, True, False]])
    expected, moves, total = np.zeros((5, 3)), np.zeros((3, 3)), 0.0
    for path in itertools.product(range(3), repeat=4):
        weight = np.exp(sum(emission[0, t, y] for t, y in enumerate(path)) + sum(transition[a, b] for a, b in zip(path, path[1:])))
        total += weight
        for t, y in enumerate(path):
            expected[t, y] += weight
        for a, b in zip(path, path[1:]):
            moves[a, b] += weight
    found, counted = language_id.marginals(emission, transition, valid)
    assert np.allclose(found[0, :4], expected[:4] / total)
    assert np.allclose(counted, moves / total)


def test_words_of_mixed_texts_get_their_own_language(spark):
    rng = random.Random(4)
    rows = [(i, words(rng, lang, 60), lang) for i, lang in enumerate(list(SOUNDS) * 60)]
    docs = spark.createDataFrame(rows + [(None, "x y", None), (900, None, "xa")], "doc_id long, text string, lang string")
    field = language_id.learn(docs)
    assert field.languages == ["xa", "xb", "xc"]
    mixed = f"{words(rng, 'xb', 40)} {words(rng, 'xa', 25)}".encode()
    text, found = field.label([None, mixed])
    assert len(found) == 65 and set(text.text) == {1} and np.allclose(found.sum(axis=1), 1)
    right = found.argmax(axis=1) == [1] * 40 + [0] * 25
    assert right.mean() > 0.9
    odd = [(1, None, 0), (2, "", 0), (3, "12 € …", 0), (4, words(rng, "xa", 30_000), 1), (5, words(rng, "xc", 1), 1), (5, "ka", 1)]
    new = spark.createDataFrame(odd, "doc_id long, text string, score int")
    out = language_id.identify(new, field).collect()
    assert [r.lang_pred for r in out[:3]] == ["und"] * 3 and [r.score for r in out[:3]] == [0] * 3
    assert out[3].lang_pred == "xa" and all(0 <= r.score <= 1 for r in out) and len(out) == len(odd)
    held = spark.createDataFrame([(i, words(rng, lang, 8), lang) for i, lang in enumerate(list(SOUNDS) * 50)], "doc_id long, text string, lang string")
    assert language_id.identify(held, field).where("lang = lang_pred").count() >= 145


def test_without_languages_all_texts_are_undetermined(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    field = language_id.learn(docs)
    assert [r.lang_pred for r in language_id.identify(docs, field).collect()] == ["und"]
    assert language_id.identify(docs.limit(0), field).count() == 0
