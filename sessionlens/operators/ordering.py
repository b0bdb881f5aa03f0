"""Session order: each click's position and neighbours within its session.

A session's clicks are ordered by time, then by file position (``line_no``),
so equal times are broken the same way on every run.  Sessions are never
mixed and items do not partition the order, so ``A,B,A`` has no repeat.

Plan shape.  The usual case is one shuffle on ``session_id``, a sort on
``(session_id, ts, line_no)`` and one Window operator, whose partitioning
the item and session aggregates downstream reuse without another shuffle.

Skew.  A session can hold a large share of all rows (crawlers click for
months).  Only sessions with more than ``rows_per_chunk`` rows take another
way: their clicks are range-partitioned in session order, which cuts them
into chunks of about equal size, bursts included, and the window runs per
``(session_id, chunk)``, so one hot session spreads over many tasks.
Only the first and last row of a chunk see a wrong neighbour; a summary of
one row per chunk (its row count and edge rows) supplies the true
neighbours and the position offset.  There are fewer hot sessions than
``rows / rows_per_chunk`` and at most twice as many chunks; both numbers are
checked before a table is broadcast, with a shuffle join beyond the limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefmt import elapsed_ms
from ..schemas import ITEM, SEQ, SESSION, TS
from ..session import ensure_checkpoint_dir

#: Rows of one session that one task orders at most before the session is split.
DEFAULT_ROWS_PER_CHUNK = 1 << 22

#: Clicks that one task orders, about, once a log is large.
ROWS_PER_TASK = 1 << 18

#: Parts that a task deals its rows out to without sorting them in memory first; more take memory for every row.
UNSORTED_PARTS = 200

#: Clicks that one task orders at most before there are more than ``UNSORTED_PARTS`` parts, about.
MOST_ROWS_PER_TASK = 1 << 21

#: Slots that sessions are counted by at first, for each chunk that the clicks would fill.
SLOTS_PER_CHUNK = 16

#: Largest number of rows of a summary table that is broadcast.
MAX_BROADCAST_ROWS = 200_000


def session_window(session: str = SESSION, ts: str = TS, seq: str = SEQ, *extra_keys: str):
    """Window over a session's clicks in session order."""
    return Window.partitionBy(session, *extra_keys).orderBy(ts, seq)


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= MAX_BROADCAST_ROWS else df


def sessions_to_split(clicks: DataFrame, rows: int, rows_per_chunk: int, session: str = SESSION) -> DataFrame:
    """Sessions with more than ``rows_per_chunk`` of the ``rows`` clicks, and their rows ``_n``.

    Clicks are first counted by slots that many sessions share, with few enough
    slots that hardly anything is shuffled.  Only the sessions of slots with more
    than ``rows_per_chunk`` clicks are then counted one by one: mostly none.
    """
    slot = F.pmod(F.xxhash64(session), F.lit(SLOTS_PER_CHUNK * (rows // rows_per_chunk + 1)))
    full = clicks.groupBy(slot.alias("_slot")).count().where(F.col("count") > rows_per_chunk).select("_slot")
    full = _maybe_broadcast(full, rows // rows_per_chunk)
    return (clicks.select(session, slot.alias("_slot")).join(full, "_slot", "left_semi")
            .groupBy(session).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_chunk))


def dealt(clicks: DataFrame, rows: int, key: str) -> DataFrame:
    """Deal the ``rows`` clicks out by ``key``, so that a task's share is bounded however large the log.

    Small logs are left to the shuffle of the step that follows.
    """
    tasks = max(min(-(-rows // ROWS_PER_TASK), UNSORTED_PARTS), -(-rows // MOST_ROWS_PER_TASK))
    return clicks.repartition(tasks, key) if tasks > clicks.sparkSession.sparkContext.defaultParallelism else clicks


def with_neighbours(clicks: DataFrame, *, session: str = SESSION, item: str = ITEM,
                    ts: str = TS, seq: str = SEQ,
                    rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Add ``position``, ``prev_item``, ``next_item`` and ``prev_ts`` in session order.

    ``position`` is the 1-based rank of the click in its session; the
    neighbour columns are NULL where there is no previous or next click.
    Repeated rows are separate clicks.  ``rows_per_chunk=None`` disables
    the split of hot sessions.
    """
    # No session can exceed rows_per_chunk when the whole input does not;
    # counting rows of a Parquet scan reads only the file footers.
    total = 0 if rows_per_chunk is None else clicks.count()
    if rows_per_chunk is not None and total > rows_per_chunk:
        hot = sessions_to_split(clicks, total, rows_per_chunk, session)
        sessions, rows = hot.agg(F.count(F.lit(1)), F.sum("_n")).first()
        if sessions:
            chunks = -(-rows // rows_per_chunk) + 1
            hot = _maybe_broadcast(hot.select(session), sessions)
            names = {"session": session, "item": item, "ts": ts, "seq": seq}
            rest = _neighbours(dealt(clicks.join(hot, session, "left_anti"), total - rows, session), **names)
            return rest.unionByName(_chunked_neighbours(
                clicks.join(hot, session, "left_semi"), chunks, sessions + chunks, **names))
    return _neighbours(dealt(clicks, total, session), session=session, item=item, ts=ts, seq=seq)


def _neighbours(clicks: DataFrame, *, session: str, item: str, ts: str, seq: str) -> DataFrame:
    w = session_window(session, ts, seq)
    return clicks.select(
        "*",
        F.row_number().over(w).cast("bigint").alias("position"),
        F.lag(item).over(w).alias("prev_item"),
        F.lead(item).over(w).alias("next_item"),
        F.lag(ts).over(w).alias("prev_ts"),
    )


def _chunked_neighbours(clicks: DataFrame, chunks: int, summary_rows: int, *, session: str,
                        item: str, ts: str, seq: str) -> DataFrame:
    """Neighbours within hot sessions, whose clicks are cut into ``chunks`` ranges."""
    cols = clicks.columns
    ensure_checkpoint_dir(clicks.sparkSession)
    # Range limits come from a sample; the checkpoint makes every later step see the same cut.
    tagged = (clicks.repartitionByRange(chunks, session, ts, seq)
              .withColumn("_chunk", F.spark_partition_id()).checkpoint())

    edge = F.struct(F.col(ts).alias("ts"), F.col(seq).alias("seq"), F.col(item).alias("item"))
    summary = tagged.groupBy(session, "_chunk").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(edge).alias("_first"), F.max(edge).alias("_last"))
    sw = Window.partitionBy(session).orderBy("_chunk")
    summary = _maybe_broadcast(summary.select(
        session, "_chunk",
        F.coalesce(F.sum("_rows").over(sw.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).cast("bigint").alias("_offset"),
        F.lag("_last").over(sw).alias("_prev_last"),
        F.lead("_first").over(sw).alias("_next_first"),
    ), summary_rows)

    w = session_window(session, ts, seq, "_chunk")
    joined = tagged.select(
        "*",
        F.row_number().over(w).cast("bigint").alias("_pos"),
        F.lag(item).over(w).alias("_lag_item"),
        F.lead(item).over(w).alias("_lead_item"),
        F.lag(ts).over(w).alias("_lag_ts"),
        F.lead(F.lit(True)).over(w).isNull().alias("_is_last"),
    ).join(summary, [session, "_chunk"])
    is_first = F.col("_pos") == 1
    return joined.select(
        *[F.col(c) for c in cols],
        (F.col("_pos") + F.col("_offset")).alias("position"),
        F.when(is_first, F.col("_prev_last.item")).otherwise(F.col("_lag_item")).alias("prev_item"),
        F.when(F.col("_is_last"), F.col("_next_first.item")).otherwise(F.col("_lead_item")).alias("next_item"),
        F.when(is_first, F.col("_prev_last.ts")).otherwise(F.col("_lag_ts")).alias("prev_ts"),
    )


def click_annotations(clicks: DataFrame, *, session: str = SESSION, item: str = ITEM,
                      ts: str = TS, seq: str = SEQ,
                      rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per click: ``position``, ``is_repeat``, ``in_run`` and ``gap_ms``.

    * ``is_repeat``: the previous click in session order is on the same item.
    * ``in_run``: the previous or the next click is on the same item.
    * ``gap_ms``: whole milliseconds since the previous click, rounded down;
      NULL for the session's first click, 0 for equal times.
    """
    n = with_neighbours(clicks, session=session, item=item, ts=ts, seq=seq,
                        rows_per_chunk=rows_per_chunk)
    is_repeat: Column = F.coalesce(F.col("prev_item") == F.col(item), F.lit(False))
    next_same: Column = F.coalesce(F.col("next_item") == F.col(item), F.lit(False))
    return n.select(
        *[c for c in n.columns if c not in ("prev_item", "next_item", "prev_ts")],
        is_repeat.alias("is_repeat"),
        (is_repeat | next_same).alias("in_run"),
        elapsed_ms("prev_ts", ts).alias("gap_ms"),
    )
