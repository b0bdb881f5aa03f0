import math
import random

import numpy as np
from pyspark.sql import functions as F

from sessionlens.llm import hard_negatives
from sessionlens.llm.texts import stored

FIELDS = "vec_id long, embedding array<float>, label int, id string, vector string"


def plain(rows, step):
    good = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, *_ in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, q, own in good:
        if anchor % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(q, v)), i, label) for i, v, label in good)
        for s, positive, _ in [x for x in scored if x[2] == own and x[1] != anchor][:5]:
            fits = [(-t, i) for t, i, label in scored if label != own and -80 * s <= -100 * t <= -100 * s][:5]
            out += [(anchor, positive, rank, i, -s, t) for rank, (t, i) in enumerate(fits, 1)]
    return sorted(out)


def found(df, step):
    return sorted(map(tuple, hard_negatives.hard_negatives(df, F.col("vec_id") % step == 0).collect()))


def clustered(rng, n, size):
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(12)]
    return [(i, [c + rng.gauss(0, 0.2) for c in rng.choice(centres)], rng.choice((0, 1, 1, 1, 2)), "a", None) for i in range(n)]


def test_result_equals_brute_force(spark):
    rng = random.Random(4)
    rows = clustered(rng, 500, 7)
    rows += [(i, rows[3][1], rng.choice((0, 1)), "a", None) for i in range(1000, 1200)]  # one vector very often
    rows += [(2000, None, 1, "", ""), (2010, [1.0, None], 1, "", ""), (2020, [1.0, math.nan], 1, "", ""), (2030, [1.0, -math.inf], 1, "", ""),
             (2040, [1.0], None, "", ""), (None, [1.0], 1, "", ""), (2050, [], 1, "", ""), (2060, [900.0, -900.0], 2, "", ""), (2070, [9.0], 5, "", "")]
    df = spark.createDataFrame(rows, FIELDS).repartition(4)
    expected = plain(rows, 10)
    assert len(expected) > 500 and found(df, 10) == expected


def test_clustered_vectors_need_few_visits(spark):
    rows = clustered(random.Random(5), 3000, 4)
    index = hard_negatives.build_index(spark.createDataFrame(rows, FIELDS), "vec_id", "embedding", "label")
    anchors = index.rows.where("id % 100 = 0").select("id", "label", "vector", F.expr(
        "array(struct(cast(-1e15 as bigint) as low, cast(1e15 as bigint) as high)) as windows"), F.lit(0).alias("cells"),
        F.array().cast(hard_negatives._FOUND).alias("found"))
    state = stored(hard_negatives._planned(index, anchors, 5), "visits")
    more = hard_negatives._visited(index, state, True, 5)
    state = state.drop("blocks").join(more, "id").withColumn("found", F.col("more")).drop("more")
    assert hard_negatives._planned(index, state, 5).where(F.size("blocks") == 0).count() > 10


def test_empty_tables_and_lone_rows(spark):
    assert found(spark.createDataFrame([], FIELDS), 1) == []
    assert found(spark.createDataFrame([(0, [0.5, 1.0], 1, "", ""), (1, None, 1, "", "")], FIELDS), 1) == []
    assert found(spark.createDataFrame([(0, None, 1, "", "")], FIELDS), 1) == []
