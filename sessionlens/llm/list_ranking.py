"""Positions of the elements of a distributed linked list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.texts import stored

#: Elements that one task ranks at the end.
FEW = 20_000

_PIECE = "id long, head long, place long, next long, length long"
_PIECE_ARROW = pa.schema([(c.split()[0], pa.int64()) for c in _PIECE.split(", ")])


def _chains(ids: np.ndarray, nexts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of elements whose successors may be among them: the index of the first element
    of each one's chain, and the length of the chain before it.  ``nexts`` holds -1 at the list's end."""
    n = len(ids)
    order = np.argsort(ids)
    at = np.minimum(np.searchsorted(ids, nexts, sorter=order), n - 1)
    linked = ids[order[at]] == nexts
    back = np.arange(n)
    back[order[at[linked]]] = np.flatnonzero(linked)
    before = np.where(back == np.arange(n), 0, lengths[back])
    while (back != back[back]).any():
        before, back = before + before[back], back[back]
    return back, before


def _contract(batches):
    """Join the chains inside each batch.  Every element names its chain's first
    element, its place behind it and, if it is the first, the chain's successor and length."""
    for batch in batches:
        ids, nexts = (c.to_numpy() for c in (batch.column(0), batch.column(1)))
        if not len(ids):
            continue
        head, place = _chains(ids, nexts, np.ones(len(ids), np.int64))
        last = np.lexsort((place, head))
        last = last[np.append(np.diff(head[last]) != 0, True)]
        after, length = np.full(len(ids), -1), np.zeros(len(ids), np.int64)
        after[head[last]], length[head[last]] = nexts[last], place[last] + 1
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, ids[head], place, after, length)], schema=_PIECE_ARROW)


def _rank_rest(table: pa.Table) -> pa.Table:
    ids, nexts, lengths = (table.column(c).to_numpy() for c in ("id", "next", "length"))
    return pa.table({"id": ids, "position": _chains(ids, nexts, lengths)[1]})


def list_positions(links: DataFrame, near: list[str], few: int = FEW) -> DataFrame:
    """Position of each element of a linked list, from 0: (id, position).

    ``links`` has a row per element: ``id`` (long, from 0), ``next`` (the id after it,
    -1 at the end) and the columns ``near``, by which elements that often follow one
    another lie close together.  Chains within a batch of that order are contracted
    first.  Then rounds of coin flips merge elements with their successors, a quarter
    of them in each, until one task can rank the rest; the merged elements get their
    positions back in reverse.  Each step is stored, so a lost executor repeats one at
    most.  An empty list has no positions.
    """
    pieces = stored(links.repartitionByRange(*near, "id").sortWithinPartitions(*near, "id").select("id", "next")
                    .mapInArrow(_contract, _PIECE), "list-pieces")
    rest = pieces.where("id = head").select("id", "next", "length")
    merged = []
    while rest.count() > few:
        heads = F.xxhash64("id", F.lit(len(merged))) % 2 == 0
        a, b = rest.where(heads).alias("a"), rest.where(~heads).alias("b")
        both = F.col("a.id").isNotNull() & F.col("b.id").isNotNull()
        step = stored(a.join(b, F.col("a.next") == F.col("b.id"), "full").select(
            F.coalesce("a.id", "b.id").alias("id"), F.coalesce("b.next", "a.next").alias("next"),
            (F.coalesce("a.length", F.lit(0)) + F.coalesce("b.length", F.lit(0))).alias("length"),
            F.when(both, F.col("b.id")).alias("gone"), F.when(both, F.col("a.length")).alias("place")), "list-merged")
        merged.append(step.where("gone is not null").select(F.col("gone"), F.col("id").alias("head"), "place"))
        rest = step.select("id", "next", "length")
    found = rest.groupBy().applyInArrow(_rank_rest, "id long, position long")
    for step in reversed(merged):
        found = stored(found, "list-positions")
        found = found.union(step.join(found, step["head"] == found["id"]).select("gone", F.col("position") + F.col("place")))
    found = stored(found, "list-positions").withColumnRenamed("id", "head")
    return pieces.join(found, "head").select("id", (F.col("position") + F.col("place")).alias("position"))
