"""Ranks and running totals over a global order, without one task for all rows.

Rows are dealt out by ranges of the order that Spark takes from the data's own
distribution, so far-off values don't crowd the others into one range.  Each
range is numbered or summed on its own, and offset by the ranges before it: one
small row per range.  The dealt rows are checkpointed, so both steps see the same ranges.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

#: Counts gathered per narrowing step, as a power of two.
STEP_BITS = 12
#: Values that are few enough to gather and sort.
FEW_VALUES = 100_000


def nth_smallest(rows: DataFrame, value: Column, rank_of_total: Callable[[int], int],
                 low: int | None = None, high: int | None = None) -> int | None:
    """The whole-number ``value`` at rank ``rank_of_total(rows)``; None if that is below 1.

    Each step counts the rows in up to 4,096 equal ranges and goes on in the one
    that holds the rank, until its values are few.  ``low`` and ``high`` bound the
    values where they are known.
    """
    if low is None or high is None:
        low, high = rows.agg(F.min(value), F.max(value)).first()
        if low is None:
            return None if rank_of_total(0) < 1 else low
    left = None
    while True:
        shift = max(0, (high - low).bit_length() - STEP_BITS)
        inside = rows.where(value.between(F.lit(low), F.lit(high)))
        counts = sorted(map(tuple, inside.groupBy(F.shiftright(value, shift)).count().collect()))
        if left is None:
            left = rank_of_total(sum(n for _, n in counts))
            if left < 1 or not counts:
                return None
        for at, n in counts:
            if left <= n:
                break
            left -= n
        else:
            return high
        low, high = at << shift, (at + 1 << shift) - 1
        if not shift:
            return low
        if n <= FEW_VALUES:
            values = rows.where(value.between(F.lit(low), F.lit(high))).select(value).collect()
            return sorted(v[0] for v in values)[left - 1]


def global_rank(df: DataFrame, order: list[str], rank_col: str = "rank", total_col: str | None = None) -> DataFrame:
    """Add a 1-based rank over the whole table in ``order``, and the number of rows."""
    ensure_checkpoint_dir(df.sparkSession)
    # The upper bits of the number are the range's, the lower 33 the row's place in it.
    dealt = (df.repartitionByRange(*order).sortWithinPartitions(*order)
             .withColumn("_place", F.monotonically_increasing_id()).checkpoint())
    dealt = dealt.withColumn("_range", F.shiftright("_place", 33))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = dealt.groupBy("_range").count().select(
        "_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_earlier"),
        F.sum("count").over(Window.partitionBy(F.lit(0))).alias("_total"))
    place = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    total = [F.col("_total").alias(total_col)] if total_col else []
    return dealt.join(F.broadcast(ranges), "_range").select(
        *df.columns, (F.col("_earlier") + place + 1).alias(rank_col), *total)


def running_totals(counts: DataFrame, group: list[str], value: str, totals: list[str]) -> DataFrame:
    """Add ``<total>_below`` for each of ``totals``: its sum over the group's smaller values.

    ``counts`` has one row per group and value.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    dealt = counts.repartitionByRange(*group, value).withColumn("_range", F.spark_partition_id()).checkpoint()
    keys = [*group, "_range"]

    def before(total: str, window) -> Column:
        return F.coalesce(F.sum(total).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    by_range = Window.partitionBy(*(group or [F.lit(0)])).orderBy("_range")
    by_value = Window.partitionBy(*keys).orderBy(value)
    earlier = dealt.groupBy(*keys).agg(*[F.sum(t).alias(t) for t in totals]).select(
        *keys, *[before(t, by_range).alias(f"_{t}_earlier") for t in totals])
    inside = dealt.select("*", *[before(t, by_value).alias(f"_{t}_inside") for t in totals])
    return inside.join(earlier, keys).select(
        *counts.columns, *[(F.col(f"_{t}_earlier") + F.col(f"_{t}_inside")).alias(f"{t}_below") for t in totals])


def with_line_positions(rows: DataFrame, log: DataFrame, line: str, position: str) -> DataFrame:
    """Add to some ``rows`` of a log their 0-based position among all its lines.

    The log's line numbers become bitmaps of 32,768 numbers each, one bit per line,
    so neither the log nor a column of it is shuffled.  Lines may be numbered with gaps;
    copies of one line share its position, and rows without a number have none.
    """
    block = lambda number: F.shiftright(number, 15).alias("_block")
    place = F.col(line).cast("bigint").bitwiseAND(F.lit((1 << 15) - 1))
    bitmaps = log.where(F.col(line).isNotNull()).groupBy(block(line)).agg(F.bitmap_construct_agg(place).alias("_bits"))
    bitmaps = running_totals(bitmaps.withColumn("_lines", F.bitmap_count("_bits")), [], "_block", ["_lines"])
    byte, bit = F.shiftright(place, 3).cast("int"), place.bitwiseAND(F.lit(7)).cast("int")
    own_byte = F.conv(F.hex(F.substring("_bits", byte + 1, F.lit(1))), 16, 10).cast("int")
    lower_bits = F.element_at(F.array(*[F.lit((1 << n) - 1) for n in range(8)]), bit + 1)
    before = F.bitmap_count(F.substring("_bits", F.lit(1), byte)) + F.bit_count(own_byte.bitwiseAND(lower_bits))
    return rows.select("*", block(line)).join(bitmaps, "_block", "left").select(
        *rows.columns, (F.col("_lines_below") + before).alias(position))


def group_running(rows: DataFrame, group: list[str], order: list, sums: dict[str, Column] | None = None,
                  xors: dict[str, Column] | None = None) -> DataFrame:
    """Add running values, this row included, that start anew with each group.

    ``sums`` and ``xors`` name the new columns and the whole numbers that they add
    up or combine by exclusive or; a sum of ones numbers the rows.  ``order`` has
    column names or expressions.  A group can span many ranges, so the rows of a
    large one are dealt to many tasks.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    dealt = (rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
             .withColumn("_place", F.monotonically_increasing_id()).checkpoint()
             .withColumn("_range", F.shiftright("_place", 33)))
    steps = ([(name, value, F.sum, lambda a, b: a + b) for name, value in (sums or {}).items()]
             + [(name, value, F.bit_xor, lambda a, b: a.bitwiseXOR(b)) for name, value in (xors or {}).items()])
    keys = [*group, "_range"]
    inside = Window.partitionBy(*keys).orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*(group or [F.lit(0)])).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # Only the group at the start of a range can have earlier rows: one row per range at most.
    earlier = dealt.groupBy(*keys).agg(*[total(value).alias(f"_{name}") for name, value, total, _ in steps]).select(
        *[F.col(k).alias(f"_of_{k}") for k in keys], F.count(F.lit(1)).over(before).alias("_pieces"),
        *[total(f"_{name}").over(before).alias(f"_earlier_{name}") for name, _, total, _ in steps]).where("_pieces > 0")
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return (dealt.select("*", *[total(value).over(inside).alias(f"_inside_{name}") for name, value, total, _ in steps])
            .join(F.broadcast(earlier), same, "left")
            .select(*rows.columns, *[both(F.col(f"_inside_{name}"), F.coalesce(f"_earlier_{name}", F.lit(0))).alias(name)
                                     for name, _, _, both in steps]))
