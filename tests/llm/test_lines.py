import random
import string
from collections import defaultdict

from pyspark.sql import functions as F

from sessionlens.llm import lines

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
FIELDS = "doc_id long, text string, n_lines string, line string, id int"


def plain(rows, least=3, shortest=20):
    """(id, lines, dropped, rest) of each row."""
    keys = lambda text: [k if len(k := line.strip(" \t\n\x0b\x0c\r").translate(LOWER)) >= shortest else None
                         for line in (text or "").split("\n")]
    docs, newest = defaultdict(int), {}
    for doc, text, *_ in rows:
        for k in set(keys(text)) - {None}:
            docs[k] += 1
            newest[k] = max(newest.get(k, -1), -1 if doc is None else doc)
    out = []
    for doc, text, *_ in rows:
        split = (text or "").split("\n")
        kept = [line for line, k in zip(split, keys(text)) if docs.get(k, 0) < least or newest[k] == (-1 if doc is None else doc)]
        out.append((-1 if doc is None else doc, len(split), len(split) - len(kept), "\n".join(kept)))
    return sorted(out)


def found(df, **args):
    return sorted((-1 if r.doc_id is None else r.doc_id, r.n_lines, r.n_dropped, r.text)
                  for r in lines.without_common_lines(df, **args).collect())


def odd_documents(rng):
    stock = ["All rights reserved, %d" % i for i in range(30)] + ["ÄÖÜ äöü ÉÈ 𝄞 line number %d" % i for i in range(9)] + ["short", "", " \t"]
    rows = [(1, None), (2, ""), (3, "\n\n"), (None, stock[0] + "\nx"), (None, stock[1]), (4, "\n".join(stock * 300)), (900, stock[2] + "\r")]
    for doc in range(10, 400):
        text = "\n".join(rng.choice((" ", "", "\t")) + rng.choice((str.upper, str))(rng.choice(stock)) + rng.choice(("", "  ", "\r"))
                         for _ in range(rng.randint(0, 12)))
        rows.append((doc, text + rng.choice(("", "\n", "\nThe line of document %d alone" % doc))))
    return [(*r, "x", "y", 7) for r in rows + rows[20:30] + [(30, "another text of the same id\n" + stock[5])]]


def test_result_equals_brute_force(spark, monkeypatch):
    rows = odd_documents(random.Random(1))
    df = spark.createDataFrame(rows, FIELDS).repartition(5)
    assert found(df) == plain(rows)
    monkeypatch.setattr(lines, "HOT_SHARE", 0.01)
    assert found(df, batches=7, least=5, shortest=6) == plain(rows, 5, 6)
    assert lines.without_common_lines(df).columns == ["doc_id", "text", "line", "id", "n_lines", "n_dropped"]


def test_no_documents(spark):
    assert found(spark.createDataFrame([], FIELDS)) == []


def test_runs_merge_in_place_and_find_only_new_lines(spark):
    runs = lines.LineRuns()
    batches = [range(0, 100), range(50, 120), range(0, 10), range(110, 300)]
    for i, batch in enumerate(batches):
        runs.add(spark.createDataFrame([(v, i) for v in batch], "line long, id int"))
    assert sum(n for n, _ in runs.levels) == 300 and len(runs.levels) < len(batches)
    assert {r.line: (r.docs, r.newest) for r in runs.common(2).collect()} == {
        v: (sum(v in b for b in batches), max(i for i, b in enumerate(batches) if v in b))
        for v in range(300) if sum(v in b for b in batches) > 1}
    a, b = runs._run(spark.range(10).select(F.col("id").alias("line"))), runs._run(spark.range(5).select(F.col("id").alias("line")))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = a.join(b, "line", "left_anti")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    runs.forget()
