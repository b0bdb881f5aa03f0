"""Reproducible samples of whole sessions, head partitions, splits and folds.

Draws take the sessions with the smallest seeded 64-bit hashes, so they depend
only on the seed and the set of sessions, never on row order or partitioning,
and every session has the same chance.  The hash of the last drawn session is
found first; the draw is then a filter on the hash.  Session ids are whole
numbers, for which the hash is one to one.  Sampling, the holdout split and the
folds use different seeds.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import seeded_hash, unit_uniform
from ..schemas import SEQ, SESSION
from .ranges import global_rank, nth_smallest, with_line_positions

SAMPLE_SEED = 17
SPLIT_SEED = 2015
FOLD_SEED = 42


def _fraction(frac: float) -> Callable[[int], int]:
    if not 0 < frac <= 1:
        raise ValueError("frac must lie in (0, 1]")
    f = Decimal(repr(float(frac)))
    return lambda total: int((f * total).to_integral_value(rounding="ROUND_FLOOR"))


def _number(n: int) -> Callable[[int], int]:
    if n < 1:
        raise ValueError("n must be positive")

    def k_of(total: int) -> int:
        if total < n:
            raise ValueError(f"cannot draw {n} sessions: the log has {total}")
        return n
    return k_of


def drawn(log: DataFrame, size: Callable[[int], int], seed: int, session: str = SESSION) -> Column:
    """Whether a session is among the ``size(S)`` drawn from the S sessions of ``log``."""
    h = seeded_hash(session, seed)
    last = nth_smallest(log.select(session).distinct(), h, size, -1 << 63, (1 << 63) - 1)
    return F.lit(False) if last is None else h <= F.lit(last)


def draw_sessions_fraction(clicks: DataFrame, frac: float, seed: int = SAMPLE_SEED,
                           session: str = SESSION) -> DataFrame:
    """Exactly ``floor(frac * S)`` distinct sessions, without replacement."""
    return sample_sessions_fraction(clicks, frac, seed, session).select(session).distinct()


def draw_sessions_count(clicks: DataFrame, n: int, seed: int = SAMPLE_SEED,
                        session: str = SESSION) -> DataFrame:
    """Exactly ``n`` distinct sessions; fails when the log has fewer."""
    return sample_sessions_count(clicks, n, seed, session).select(session).distinct()


def rows_of_sessions(log: DataFrame, sessions: DataFrame, session: str = SESSION) -> DataFrame:
    """Every row of ``log`` whose session is in ``sessions`` (a semi-join)."""
    return log.join(sessions, session, "left_semi")


def sample_sessions_fraction(clicks: DataFrame, frac: float, seed: int = SAMPLE_SEED,
                             session: str = SESSION) -> DataFrame:
    """All rows of an exact ``frac`` of whole sessions."""
    return clicks.where(drawn(clicks, _fraction(frac), seed, session))


def sample_sessions_count(clicks: DataFrame, n: int, seed: int = SAMPLE_SEED,
                          session: str = SESSION) -> DataFrame:
    """All rows of exactly ``n`` whole sessions."""
    return clicks.where(drawn(clicks, _number(n), seed, session))


def sampled_buys(clicks: DataFrame, buys: DataFrame, frac: float, seed: int = SAMPLE_SEED,
                 session: str = SESSION) -> DataFrame:
    """Buy rows of the sessions of a click sample, so no sampled buy loses its clicks."""
    chosen = drawn(clicks, _fraction(frac), seed, session)
    return rows_of_sessions(buys.where(chosen), clicks.where(chosen).select(session).distinct(), session)


def sampled_buying_sessions(clicks: DataFrame, buys: DataFrame, frac: float,
                            seed: int = SAMPLE_SEED, session: str = SESSION) -> DataFrame:
    """Sampled click sessions that also bought."""
    drawn = draw_sessions_fraction(clicks, frac, seed, session)
    return drawn.intersect(buys.select(session))


def bernoulli_sessions(clicks: DataFrame, frac: float, seed: int = SAMPLE_SEED,
                       session: str = SESSION) -> DataFrame:
    """All rows of sessions kept independently with probability ``frac``.

    One pass and no shuffle: the decision is a hash of seed and session id.
    """
    if not 0 < frac < 1:
        raise ValueError("frac must lie in (0, 1)")
    return clicks.where(unit_uniform(session, seed) < F.lit(float(frac)))


def head_sessions(log: DataFrame, frac: float = 0.25, session: str = SESSION,
                  seq: str = SEQ) -> DataFrame:
    """Sessions among the first ``floor(frac * rows)`` rows in file order.

    The last line number of the head is found first, so that the scan for the
    sessions reads only the head.  Copies of one line share its number.
    """
    last = nth_smallest(log, F.col(seq), _fraction(frac))
    head = log.where(F.lit(False) if last is None else F.col(seq) <= F.lit(last))
    return head.select(session).distinct()


def median_line_cut(log: DataFrame, seq: str = SEQ) -> DataFrame:
    """``log`` split at the median ``line_no``: adds ``first_half``, true for
    the rows at or below the median."""
    median = nth_smallest(log, F.col(seq), lambda total: (total + 1) // 2)
    return log.withColumn("first_half", F.col(seq) <= F.lit(median).cast("bigint"))


def head_partition(log: DataFrame, frac: float = 0.25, session: str = SESSION,
                   seq: str = SEQ) -> DataFrame:
    """Every row of each session seen among the first ``frac`` of the log's rows,
    late rows and repeated rows included."""
    return rows_of_sessions(log, head_sessions(log, frac, session, seq), session)


def head_partition_indexed(log: DataFrame, frac: float = 0.25, session: str = SESSION,
                           seq: str = SEQ) -> DataFrame:
    """``head_partition`` with ``row_index``, the 0-based file position before the cut."""
    return with_line_positions(head_partition(log, frac, session, seq), log, seq, "row_index")


def train_validation_split(keys: DataFrame, seed: int = SPLIT_SEED, session: str = SESSION,
                           validation_share: int = 5) -> DataFrame:
    """``split`` = 'validation' for exactly ``ceil(n / validation_share)`` sessions, else 'train'.

    The default share of 5 holds out ``ceil(0.2 n)`` sessions.
    """
    held = drawn(keys, lambda total: -(-total // validation_share), seed, session)
    return keys.select(session).distinct().withColumn("split", F.when(held, "validation").otherwise("train"))


def kfold_assignment(keys: DataFrame, k: int = 4, seed: int = FOLD_SEED,
                     session: str = SESSION) -> DataFrame:
    """``fold`` in 0..k-1; folds below ``n mod k`` hold one session more."""
    hashed = keys.select(session).distinct().withColumn("_hash", seeded_hash(session, seed))
    return global_rank(hashed, ["_hash"]).select(session, F.pmod(F.col("rank") - 1, F.lit(k)).cast("int").alias("fold"))
