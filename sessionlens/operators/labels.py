"""Purchase labels of click sessions and the training table.

A click session is labelled 1 when the buy log has any row for it.  The
item, time, price and quantity of the buy play no part, and sessions that
only appear in the buy log get no label.  Both sides are reduced to one row
per session before they meet, so a session with many buy lines costs no
more than one with a single line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import SESSION


def buying_sessions(buys: DataFrame, session: str = SESSION) -> DataFrame:
    """Distinct sessions of the buy log, with ``label`` 1."""
    return buys.select(session).distinct().select(session, F.lit(1).alias("label"))


def attach_labels(keyed: DataFrame, buys: DataFrame, session: str = SESSION) -> DataFrame:
    """Add ``label`` (1 bought, 0 not) to a table with one row per click session."""
    return (keyed.join(buying_sessions(buys, session), session, "left")
            .withColumn("label", F.coalesce(F.col("label"), F.lit(0)).cast("int")))


def session_labels(clicks: DataFrame, buys: DataFrame, session: str = SESSION) -> DataFrame:
    """One row per distinct click session: ``session_id``, ``label``."""
    return attach_labels(clicks.select(session).distinct(), buys, session)


def unclicked_buy_sessions(clicks: DataFrame, buys: DataFrame, session: str = SESSION) -> DataFrame:
    """Buy-log sessions with no click, and their number of buy lines."""
    lines = buys.groupBy(session).agg(F.count(F.lit(1)).alias("buy_lines"))
    return lines.join(clicks.select(session).distinct(), session, "left_anti")


def training_table(session_features: DataFrame, buys: DataFrame, session: str = SESSION) -> DataFrame:
    """Session features with their bought-or-not label, matched by session id."""
    return attach_labels(session_features, buys, session)
