import random

import pytest

from sessionlens.llm import suffixes


def plain(rows, length):
    """What remains of each text, by comparing all strings in the order of batch, id and place."""
    seen, out = set(), {}
    for _, id, text in sorted({(b, i, t or "") for b, i, t in rows if i is not None}):
        raw = text.encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - length + 1):
            if raw[i:i + length] in seen:
                gone[i:i + length] = [True] * length
            seen.add(raw[i:i + length])
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out[id] = (len(raw), sum(gone), runs, bytes(b for b, g in zip(raw, gone) if not g))
    return out


def made_rows(seed, n):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abé", k=rng.randint(1, 5)))
    words = lambda k: " ".join(word() for _ in range(k))
    shared = [words(rng.randint(20, 90)) for _ in range(5)] + ["a" * 300, "ab" * 150]
    rows = [(i, " ".join([words(rng.randint(0, 40)), rng.choice(shared)[rng.randint(0, 60):], words(rng.randint(0, 9)),
                          rng.choice(shared)])) for i in range(n)]
    return rows + [(n, rows[0][1]), (n, rows[0][1]), (n + 1, None), (n + 2, ""), (n + 3, "x" * 99), (n + 4, "y" * 101)]


def run(spark, batches, length=100):
    levels, out = suffixes.SuffixLevels(length), {}
    for rows in batches:
        df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
        for r in suffixes.without_repeats(df, levels.add(df)).collect():
            out[r.doc_id] = (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
    return out, levels


@pytest.mark.parametrize("length, large", [(100, 5_000), (40, 5_000), (100, 3)])
def test_equals_brute_force(spark, monkeypatch, length, large):
    monkeypatch.setattr(suffixes, "LARGE", large)
    rows = made_rows(length, 60)
    found, _ = run(spark, [rows], length)
    expected = plain([(0, *r) for r in rows], length)
    assert {i: found[i][:3] for i in found} == {i: expected[i][:3] for i in expected}
    assert found == expected


def test_batches_are_held_against_all_levels(spark):
    rows = made_rows(7, 50)
    rows = [r for i, r in enumerate(rows) if i != 51]
    random.Random(1).shuffle(rows)
    batches = [rows[:20], rows[20:30], rows[30:41], rows[41:]]
    found, levels = run(spark, batches)
    assert found == plain([(b, *r) for b, part in enumerate(batches) for r in part], 100)
    assert len(levels.levels) < 4


def test_rows_without_id_stay_whole(spark):
    text = "".join(random.Random(2).choices("abcdefgh", k=400))
    found, _ = run(spark, [[(None, text), (1, text), (2, text)]])
    assert found[None][1] == found[1][1] == 0 and found[2][1] == 400
    df = spark.createDataFrame([], "doc_id long, text string")
    assert suffixes.without_repeats(df, suffixes.SuffixLevels().add(df)).count() == 0
