import random
import re

from pyspark.sql import functions as F

from sessionlens.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def plain(text, items, size):
    words = WORD.findall(lower(text))
    hit, found = set(), set()
    for item, body in items:
        own = WORD.findall(lower(body))
        for i in range(max(1, len(own) - size + 1) if own else 0):
            window = own[i:i + size]
            for j in range(len(words) - len(window) + 1):
                if words[j:j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    found.add(str(item))
    return len(words), hit, found


def test_hits_equal_brute_force(spark, monkeypatch):
    rng = random.Random(6)
    text = lambda n: "".join(w + rng.choice([" ", ", ", "\n", "_", "-"]) for w in rng.choices(["a", "B", "é", "7", "ça", "İx"], k=n))
    items = [(i, text(rng.randint(0, 9))) for i in range(12)] + [(3, text(5)), (40, None), (41, "!?")]
    rows = [(i, text(rng.randint(0, 60)), "old") for i in range(150)] + [(900, None, None), (901, "", None), (None, "a b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hits string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for limit in (decontamination.AUTOMATON_WORDS, 40):  # one automaton, then several
        monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", limit)
        out = decontamination.contamination(docs, benchmark, window=4).withColumn("n_hit", decontamination.hit_words())
        got = {r.doc_id: r for r in out.collect()}
        assert len(got) == len(rows)
        for i, body, _ in rows:
            n, hit, found = plain(body, items, 4)
            assert (got[i].n_words, got[i].n_hit, set(got[i]["items"])) == (n, len(hit), found), body
            for h in got[i].hits:
                part = WORD.findall(lower((body or "").encode()[h.start:h.stop].decode()))
                assert len(part) == h.last - h.first + 1
    kept = decontamination.decontaminated(docs, benchmark, 4)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, body, _ in rows if not plain(body, items, 4)[1]}
    assert decontamination.decontaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert decontamination.decontaminated(docs.where(F.lit(False)), benchmark).count() == 0
