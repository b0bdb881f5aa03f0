import random

from sessionlens.llm import chunks


def words(rng, n):
    return " ".join("".join(rng.choices("abcdeghilnorstuvé", k=rng.randint(2, 9))) for _ in range(n))


def test_chunks_cover_each_text_and_resist_shifts():
    rng = random.Random(8)
    passage = words(rng, 400)
    texts = [t.encode() for t in ("", "x", "é" * 3000, "a" * 2000, " " * 900, "ab\0\0cd" * 90, passage, words(rng, 3) + " " + passage)]
    ends = chunks.chunk_ends(texts)
    parts = []
    for text, stops in zip(texts, ends):
        assert stops == sorted(set(stops)) and (stops[-1:] or [0])[0] == len(text)
        parts.append([text[a:b] for a, b in zip([0, *stops], stops)])
        assert all(len(p) <= chunks.LONGEST for p in parts[-1]) and b"".join(parts[-1]) == text
        [p.decode() for p in parts[-1]]
    assert chunks.chunk_ends(texts[6:7]) == ends[6:7]  # other texts of the batch change nothing
    assert len(set(parts[6]) & set(parts[7])) >= 0.9 * len(parts[6])


def test_repeated_passages_go_and_clean_texts_stay(spark):
    rng = random.Random(9)
    shared = [words(rng, 55) for _ in range(12)]
    rows = [(i, " ".join([words(rng, rng.randint(0, 60)), shared[i % 12], words(rng, 30)]), "z") for i in range(60)]
    clean = [(i, words(rng, 200), "z") for i in range(100, 130)]
    odd = [(200, None, None), (201, "", None), (202, clean[0][1], None), (None, clean[1][1], None), (203, "é" * 5000, None)]
    df = spark.createDataFrame(rows + clean + odd, "doc_id long, text string, start string")
    out = {}
    for r in chunks.repeated_passages(df).collect():
        out.setdefault(r.doc_id, []).append(r)
    for i, text, _ in rows:
        if i < 12:
            assert i not in out
        else:
            found = [r for r in out[i] if i % 12 in r.first_ids]
            assert sum(r.stop - r.start for r in found) > 0.5 * len(shared[i % 12].encode())
    assert not set(out) & {r[0] for r in clean} and 202 in out
    kept = {r.doc_id: r.text for r in chunks.without_repeats(df).collect()}
    assert len(kept) == len(rows + clean + odd)
    assert kept[202] == "" and kept[200] is None and kept[201] == "" and kept[None] == clean[1][1]
    for i, text, _ in rows:
        raw = text.encode()
        for r in sorted(out.get(i, []), key=lambda r: -r.start):
            raw = raw[:r.start] + raw[r.stop:]
        assert kept[i] == raw.decode()
    assert chunks.without_repeats(df.limit(0)).count() == 0


def test_repeated_rows_count_once(spark):
    text = words(random.Random(1), 100)
    df = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert chunks.repeated_passages(df).count() == 0


def test_common_chunks_change_nothing(spark, monkeypatch):
    rng = random.Random(10)
    shared = words(rng, 60)
    df = spark.createDataFrame([(i, f"{words(rng, i % 5)} {shared} {words(rng, 20)}") for i in range(80)], "doc_id long, text string")
    found = []
    for common in (1, 20, 10_000):  # no digest is common, some are, all are
        monkeypatch.setattr(chunks, "COMMON", common)
        found.append(sorted(map(tuple, chunks.repeated_passages(df).collect())))
    assert len(found[0]) >= 79 and found[0] == found[1] == found[2]
