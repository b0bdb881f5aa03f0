import random

import xxhash

from sessionlens.llm import simhash


def plain_fingerprint(text, k=4):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    group = {i: i for i, _ in prints}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in prints:
        for j, b in prints:
            if i < j and (a ^ b).bit_count() <= distance:
                low, high = sorted((find(i), find(j)))
                group[high] = low
    return {i: find(i) for i, _ in prints}


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("aeinrst", k=rng.randint(2, 7))) for _ in range(400)]
    texts = [None, "", " \t", "One", "one", "two words", "É à", "x" * 50_000]
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.randint(5, 400))
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):  # near copies, some in chains
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append("  ".join(words).upper())
    rows = [(i * 3 + 1, t, i) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(df).collect()}
    prints = [(i, plain_fingerprint(t)) for i, t, _ in rows]
    assert {i: p for i, (p, _) in got.items()} == dict(prints)
    assert {i: c for i, (_, c) in got.items()} == plain_groups(prints, 4)


def clustered(n, seed):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(n // 40)]
    out = set()
    while len(out) < n:
        p = rng.choice(centres)
        for _ in range(rng.randint(0, 9)):
            p ^= 1 << rng.randrange(64)
        out.add(p)
    return list(enumerate(sorted(out)))


def test_links_connect_all_pairs_in_range_also_in_cut_cells(spark, monkeypatch):
    prints = clustered(900, 4)
    signed = [(p - 2**64 if p >> 63 else p, i) for i, p in prints]
    df = spark.createDataFrame(signed, "fingerprint long, id long")
    expected = plain_groups(prints, 4)
    for rows in (simhash.CELL_ROWS, 5):
        monkeypatch.setattr(simhash, "CELL_ROWS", rows)
        links = simhash.link_fingerprints(df, 4)
        found = {r.node: r.component for r in simhash.components(links, "a", "b").collect()}
        assert {i: found.get(i, i) for i, _ in prints} == expected


def test_odd_rows_and_empty_tables(spark):
    rows = [(1, "a b c d e", "x"), (1, "a b c d e", "x"), (None, "a b c d e", "y"), (None, None, "z"), (7, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sorted((str(r.doc_id), r.component_id) for r in simhash.near_duplicates(df).collect())
    assert got == [("1", 1), ("1", 1), ("7", 7), ("None", 1), ("None", 7)]
    kept = simhash.one_per_group(df)
    assert kept.columns == df.columns and kept.count() == 5
    assert simhash.near_duplicates(df.limit(0)).count() == 0
