"""Text forms of log rows and numbers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from .timefmt import format_log_ts

#: Text written for a missing value in a log file.
NULL_TEXT = "NA"


def csv_field(c) -> Column:
    """A text value as one CSV field: quoted, with quotes doubled, when it holds
    a comma, a quote or a line break; NULL as ``NA``; otherwise unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    needs_quotes = col.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(col.isNull(), F.lit(NULL_TEXT)).when(needs_quotes, quoted).otherwise(col)


def _num(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(NULL_TEXT))


def click_line(session="session_id", ts="ts", item="item_id", category="category") -> Column:
    """``session_id,ts,item_id,category`` in the click log's own text format."""
    return F.concat_ws(",", _num(session), F.coalesce(format_log_ts(ts), F.lit(NULL_TEXT)),
                       _num(item), csv_field(category))


def buy_line(session="session_id", ts="ts", item="item_id", price="price",
             quantity="quantity") -> Column:
    """``session_id,ts,item_id,price,quantity`` in the buy log's own text format."""
    return F.concat_ws(",", _num(session), F.coalesce(format_log_ts(ts), F.lit(NULL_TEXT)),
                       _num(item), _num(price), _num(quantity))


@pandas_udf(T.StringType())
def shortest_decimal(values: pd.Series) -> pd.Series:
    """The shortest decimal text that reads back as the same double, with a
    decimal point and no exponent for values of at least 0.0001."""
    def one(v):
        if v is None or pd.isna(v):
            return None
        text = repr(float(v))
        if "e" in text and abs(v) >= 1e-4:
            text = format(float(v), "f")
        return text
    return values.map(one)
