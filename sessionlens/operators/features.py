"""Item and session behaviour features of click sessions.

Per (session, item):

* ``f3``  clicks on the item;
* ``f6``  the item's clicks whose previous or next click in session order
  is on the same item, summed over all runs; 1 if there are none;
* ``f7``  the largest gap in whole milliseconds from a repeat's previous
  click to the repeat (a repeat being a click right after a click on the
  same item); NULL if the item has no repeat, 0 for simultaneous repeats.

Per session:

* ``p1`` clicks; ``p2`` clicks per distinct item; ``p3`` first-to-last
  duration; ``p4`` largest gap between consecutive clicks (0 for one
  click); ``p5`` mean gap ``p3 / (p1 - 1)`` (NULL for one click);
  ``p6`` largest ``f3``; ``p10`` largest ``f6``; ``p11`` largest ``f7``.

All features come from one session-ordered window and two aggregates,
the second over the first, so the whole computation is a single shuffle
on ``session_id`` (plus one per extra level when hot sessions are split).
Undefined values are NULL here; ``functions.encoding`` turns them into the
model's sentinel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timefmt import elapsed_ms
from ..schemas import ITEM, SEQ, SESSION, SESSION_FEATURES, TS
from .ordering import DEFAULT_ROWS_PER_CHUNK, click_annotations


def item_partials(clicks: DataFrame, *, session: str = SESSION, item: str = ITEM, ts: str = TS,
                  seq: str = SEQ, rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Item features plus the per-item pieces the session features need.

    Columns: session, item, f3, f6, f7, first_ts, last_ts, max_gap
    (largest gap ending at one of the item's clicks).
    """
    a = click_annotations(clicks, session=session, item=item, ts=ts, seq=seq,
                          rows_per_chunk=rows_per_chunk)
    return a.groupBy(session, item).agg(
        F.count(F.lit(1)).alias("f3"),
        F.greatest(F.count(F.when(F.col("in_run"), 1)), F.lit(1)).alias("f6"),
        F.max(F.when(F.col("is_repeat"), F.col("gap_ms"))).alias("f7"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        F.max("gap_ms").alias("max_gap"),
    )


def item_features(clicks: DataFrame, **kw) -> DataFrame:
    """One row per (session_id, item_id): f3, f6, f7."""
    session = kw.get("session", SESSION)
    item = kw.get("item", ITEM)
    return item_partials(clicks, **kw).select(session, item, "f3", "f6", "f7")


# Session features as aggregates over the item partials.  Each entry is a
# function returning a fresh aggregate Column; callers may add their own.
def _p1() -> Column:
    return F.sum("f3").cast("bigint")


def _p3() -> Column:
    return elapsed_ms(F.min("first_ts"), F.max("last_ts"))


BUILTIN_SESSION_FEATURES: dict[str, Callable[[], Column]] = {
    "p1": _p1,
    "p2": lambda: (_p1() / F.count(F.lit(1))).cast("double"),
    "p3": _p3,
    "p4": lambda: F.coalesce(F.max("max_gap"), F.lit(0).cast("bigint")),
    "p5": lambda: F.try_divide(_p3().cast("double"), (_p1() - 1).cast("double")),
    "p6": lambda: F.max("f3"),
    "p10": lambda: F.max("f6"),
    "p11": lambda: F.max("f7"),
}


def session_features_from_items(items: DataFrame, names: Iterable[str] = SESSION_FEATURES,
                                extra: Mapping[str, Column | Callable[[], Column]] | None = None,
                                session: str = SESSION) -> DataFrame:
    """Aggregate item partials into the chosen session features, in one ``agg``."""
    exprs = []
    for name in names:
        if name not in BUILTIN_SESSION_FEATURES:
            raise KeyError(f"unknown session feature {name!r}")
        exprs.append(BUILTIN_SESSION_FEATURES[name]().alias(name))
    for name, expr in (extra or {}).items():
        exprs.append((expr() if callable(expr) else expr).alias(name))
    return items.groupBy(session).agg(*exprs)


def session_features(clicks: DataFrame, names: Iterable[str] = SESSION_FEATURES,
                     extra: Mapping[str, Column | Callable[[], Column]] | None = None,
                     **kw) -> DataFrame:
    """One row per session with the chosen features (default: all eight).

    ``extra`` maps new feature names to aggregates over the item partials
    (``f3``, ``f6``, ``f7``, ``first_ts``, ``last_ts``, ``max_gap``), so a
    caller can add features that are computed in the same pass.
    """
    return session_features_from_items(item_partials(clicks, **kw), names, extra,
                                       session=kw.get("session", SESSION))


def item_click_counts(clicks: DataFrame, session: str = SESSION, item: str = ITEM) -> DataFrame:
    """f3 alone: clicks per (session, item).  Needs no ordering."""
    return clicks.groupBy(session, item).agg(F.count(F.lit(1)).alias("f3"))


def session_click_counts(clicks: DataFrame, session: str = SESSION) -> DataFrame:
    """p1 alone: clicks per session."""
    return clicks.groupBy(session).agg(F.count(F.lit(1)).alias("p1"))


def session_durations(clicks: DataFrame, session: str = SESSION, ts: str = TS) -> DataFrame:
    """p3 alone: first-to-last duration in whole milliseconds, rounded down."""
    return clicks.groupBy(session).agg(elapsed_ms(F.min(ts), F.max(ts)).alias("p3"))


def session_mean_gaps(clicks: DataFrame, session: str = SESSION, ts: str = TS) -> DataFrame:
    """p5 alone: duration over clicks minus one; NULL for one click."""
    p3 = elapsed_ms(F.min(ts), F.max(ts)).cast("double")
    n = F.count(F.lit(1))
    return clicks.groupBy(session).agg(F.try_divide(p3, (n - 1).cast("double")).alias("p5"))


def session_item_stats(clicks: DataFrame, session: str = SESSION, item: str = ITEM) -> DataFrame:
    """p2 and p6 alone, from the per-item counts: mean and largest clicks per item."""
    f3 = item_click_counts(clicks, session, item)
    return f3.groupBy(session).agg(
        (F.sum("f3") / F.count(F.lit(1))).cast("double").alias("p2"),
        F.max("f3").alias("p6"))
