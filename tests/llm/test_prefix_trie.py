import hashlib
import random

from pyspark.sql import functions as F

from sessionlens.llm import prefix_trie
from sessionlens.llm.list_ranking import list_positions

FIELDS = "conv_id long, turn int, role string, text string, depth string"


def plain_trie(rows):
    convs = {}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = {}, {}
    for conv, turns in convs.items():
        turns = [t[2:] for t in sorted(turns)]
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    out = {}
    for node, who in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in members if len(n) == len(node) + 1 and n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        out[min(who), len(node)] = (min(members[node[:-1]]) if node else None, len(who), len(children), len(leaves), saved, digest)
    return out


def trie_of(df, **args):
    return {(r[0], r[1]): tuple(r)[2:] for r in prefix_trie.prefix_trie(prefix_trie.numbered_turns(df), **args).collect()}


def made_up_conversations(rng):
    """Invented chat turns: short ones from a small stock, so that many openings are shared."""
    rows = [(5000, None, None, None, "x"), (5000, 3, "user", "é𝄞", "x"), (5001, None, "", "", "x"), (None, 1, "user", "lost", "x")]
    for conv in range(150):
        for turn in range(rng.choice((1, 2, 3, 3, 9))):
            rows.append((conv * 7 - 300, turn, "user" if turn % 2 else None, rng.choice(("a", "bb", "", "ccc" * 2000)), "x"))
    copy = [(turn, role, text) for conv, turn, role, text, _ in rows if conv == 400]
    return rows + [(c, *t, "x") for c in range(9000, 10500) for t in copy]  # one conversation, many times


def test_trie_equals_brute_force(spark, monkeypatch):
    rows = made_up_conversations(random.Random(1))
    df = spark.createDataFrame(rows, FIELDS).repartition(6)
    assert trie_of(df) == plain_trie(rows)
    monkeypatch.setattr(prefix_trie, "BLOCK", 3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    try:  # short batches leave many list elements to the rounds of merging
        assert trie_of(df.where("conv_id < 9050"), few=20) == plain_trie([r for r in rows if (r[0] or 0) < 9050])
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_conversations_make_no_nodes(spark):
    assert trie_of(spark.createDataFrame([], FIELDS)) == {}


def test_a_long_conversation_is_a_long_path(spark):
    rows = [(1, t, "user", str(t), None) for t in range(3000)] + [(2, 0, "user", "0", None)]
    got = trie_of(spark.createDataFrame(rows, FIELDS))
    assert len(got) == 3001 and got[1, 0] == (None, 2, 1, 1, 1, hashlib.sha256().hexdigest())
    assert got[1, 3000][:5] == (1, 1, 0, 1, 0)


def test_positions_of_a_scattered_list(spark):
    order = random.Random(2).sample(range(2000), 2000)
    links = spark.createDataFrame([(a, b) for a, b in zip(order, order[1:] + [-1])], "id long, next long")
    got = {r.id: r.position for r in list_positions(links.withColumn("near", F.col("id") % 3), ["near"], few=100).collect()}
    assert got == {e: i for i, e in enumerate(order)}
