"""Encoding of undefined feature values for model input.

Tables keep an undefined value as NULL.  Model input cannot hold NULL, so
the largest float32 value stands for "undefined"; it is far above every
real duration or count, and decoding maps it back to NULL without loss.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import SESSION_FEATURES

#: The largest float32 value, 3.4028234663852886e38, marking an undefined value.
SENTINEL = 3.4028234663852886e38


def encode(c) -> Column:
    """The value as a double, or SENTINEL where it is NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("double"), F.lit(SENTINEL))


def decode(c) -> Column:
    """Inverse of :func:`encode`: SENTINEL becomes NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col < F.lit(SENTINEL), col)


def encode_features(df: DataFrame, names: Iterable[str] = SESSION_FEATURES) -> DataFrame:
    """Replace each feature column by its encoded double."""
    names = list(names)
    return df.select(*[encode(c).alias(c) if c in names else F.col(c) for c in df.columns])


def decode_features(df: DataFrame, types: dict[str, str], names: Iterable[str] = SESSION_FEATURES) -> DataFrame:
    """Undo :func:`encode_features`, casting each feature back to ``types[name]``."""
    names = list(names)
    return df.select(*[decode(c).cast(types[c]).alias(c) if c in names else F.col(c)
                       for c in df.columns])


def float_vector(names: Iterable[str] = SESSION_FEATURES) -> Column:
    """``array<float>`` of the features in order, each the nearest float32,
    undefined values as the largest float32."""
    return F.array(*[F.coalesce(F.col(c).cast("float"), F.lit(SENTINEL).cast("float"))
                     for c in names])
