"""Bounded samples of labelled rows, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def balanced(rows: DataFrame, label: str, per_value: int, key: Column) -> DataFrame:
    """About ``per_value`` rows of each label value, or all where there are fewer.

    Rows are drawn by a hash of ``key``, so that equal input gives the same
    sample.  Null labels are left out.  Labels are few: one count per value
    reaches the driver.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    if not counts:
        return rows.limit(0)
    rate = F.create_map(*[F.lit(x) for value, n in counts for x in (value, min(1.0, per_value / n))])
    draw = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    return rows.where(F.col(label).isNotNull()).where(draw < rate[F.col(label)])
