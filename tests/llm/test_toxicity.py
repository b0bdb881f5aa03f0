import random

from sessionlens.llm import toxicity

# Insults are made up for the tests.
INSULTS = ["grobnik", "plofhead", "snurkel"]


def text(rng, toxic, n=60):
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7))) for _ in range(n)]
    for _ in range(3 if toxic else 0):
        words.insert(rng.randrange(n), rng.choice(INSULTS))
    return " ".join(words)


def test_clauses_weigh_targets_negation_and_reports():
    grammar = toxicity.Grammar({"grobnik": 2.0, "plofh*": 1.0})
    score = lambda text: sum(s for _, s in grammar.clauses(text.encode()))
    assert score("a grobnik") == 2.0
    assert score("you grobnik") > score("a grobnik") > score("said the grobnik") > 0
    assert score("you are not a grobnik") < 0.5 * score("you are a grobnik")
    assert score("not today. a grobnik") == score("a grobnik")
    assert score("PLOFHEAD") == 1.0 and score("plofh") == 0.0
    assert score("I will kill you") == score("you I will kill") == toxicity.THREAT_WEIGHT
    assert score("kill the process") == 0.0
    assert grammar.clauses(None) == grammar.clauses(b"") == []
    assert [c for c, _ in grammar.clauses("all well! you grobnik, you. fine".encode())] == ["you grobnik you"]


def test_learns_insults_and_finds_them_in_other_texts(spark):
    rng = random.Random(5)
    rows = [(i, text(rng, i % 5 == 0), "x") for i in range(600)]
    docs = spark.createDataFrame(rows + [(None, "a", None), (700, None, None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (1, None), (2, 7), (700, 0), (999, 1)],
                                   "doc_id long, toxic int")
    model = toxicity.learn(docs.where("doc_id < 400 or doc_id = 700"), labels)
    assert set(INSULTS) <= set(model.lexicon)
    out = {r.doc_id: r for r in toxicity.rated(docs, model).collect()}
    assert len(out) == 602 and all(0 <= r.score <= 1 for r in out.values())
    right = [(out[i].score >= 0.3) == (i % 5 == 0) for i in range(400, 600)]
    assert sum(right) >= 195 and out[700].score < 0.3
    assert toxicity.rated(docs.limit(0), model).count() == 0


def test_without_labels_no_text_stands_out(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, None)], "doc_id long, text string")
    model = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.score < 0.3 for r in toxicity.rated(docs, model).collect())
