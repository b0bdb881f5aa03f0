from pyspark.sql import functions as F

from sessionlens.functions.encoding import SENTINEL, decode_features, encode_features, float_vector
from sessionlens.operators.features import session_features
from sessionlens.schemas import SESSION_FEATURES

from .fixtures import clicks_from_spec, golden_clicks


def test_sentinel_roundtrip(spark):
    clicks = golden_clicks(spark).unionByName(clicks_from_spec(spark, "A@0", session_id=77))
    sf = session_features(clicks)
    enc = encode_features(sf)
    assert enc.where(F.col("p5") == SENTINEL).count() == 1
    assert enc.where(F.col("p11") == SENTINEL).count() == 3
    assert enc.where(F.col("p3") == 0).count() == 2
    types = dict(sf.dtypes)
    back = decode_features(enc, types)
    assert back.exceptAll(sf).count() == 0 and sf.exceptAll(back).count() == 0


def test_float_vectors(spark):
    sf = session_features(clicks_from_spec(spark, "A@0"))
    v = sf.select(float_vector().alias("v")).collect()[0]["v"]
    assert len(v) == len(SESSION_FEATURES)
    assert v[4] > 3.4e38 and v[7] > 3.4e38 and v[0] == 1.0
