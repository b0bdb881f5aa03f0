"""Hard negatives for contrastive training: near misses that score just below a positive.

Vectors are cut into halves, and each half has its own codebook; a pair of codes is a cell
of the index.  No vector's half can score higher than its code does by more than the code's
radius allows, so the two half bounds together bound the scores of a cell.  Each anchor
visits cells in falling order of that bound and stops once no further cell can change its
answer.  Results are exact whatever the codebooks are; good ones save visits.

Scores are inner products of whole numbers, floor(256 x) of each component x, and exact
while they stay below 2**53.  Components have to lie within +-8 million.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.texts import stored

#: Rows of one block of a cell: this many at most, and at most this share of all rows.
BLOCK_ROWS, BLOCK_SHARE = 1 << 18, 1 / 64
#: Rows that the codebooks are learned from, about.
SAMPLE_ROWS = 20_000
#: Share of all rows that the cells of an anchor's first round hold; its second round may take the rest.
FIRST_SHARE = 1 / 8
#: Products of vectors computed at a time.
PRODUCTS = 1 << 22

_FOUND = "array<struct<window: int, score: long, id: long>>"
_STATE = f"id long, label long, vector binary, windows array<struct<low: long, high: long>>, cells int, found {_FOUND}"
_FOUND_ARROW = pa.list_(pa.struct([("window", pa.int32()), ("score", pa.int64()), ("id", pa.int64())]))


def _packed(numbers: np.ndarray) -> pa.Array:
    """Each row of a whole-number matrix as bytes, of two per number if all fit."""
    small = numbers.size == 0 or np.abs(numbers).max() < 1 << 15
    data = numbers.astype("<i2" if small else "<i4")
    ends = np.arange(len(data) + 1, dtype=np.int32) * (data.shape[1] * data.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])


def _unpacked(column: pa.Array, size: int) -> np.ndarray:
    rows = column.to_pylist()
    if all(len(r) == 2 * size for r in rows):
        return np.frombuffer(b"".join(rows), "<i2").reshape(len(rows), size)
    return np.stack([np.frombuffer(r, "<i2" if len(r) == 2 * size else "<i4") for r in rows]).reshape(len(rows), size).astype("<i4")


def _numbers(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """floor(256 x) of each vector, with zeros after a short one's end, and which vectors are null or have a null or non-finite component."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype("f8")
    out = np.zeros((len(column), size))
    out[np.arange(size) < lengths[:, None]] = np.floor(256 * values)
    bad = ~np.isfinite(out).all(axis=1) | column.is_null().to_numpy(zero_copy_only=False)
    return np.where(bad[:, None], 0, out), bad


def _codebook(points: np.ndarray, codes: int, steps: int = 12) -> np.ndarray:
    """Centres of a k-means clustering of the points."""
    centres = np.unique(points, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(codes, len(centres))).astype(int)]
    for _ in range(steps):
        code = _nearest(points, centres)[0]
        centres = np.stack([points[code == c].mean(axis=0) if (code == c).any() else centres[c] for c in range(len(centres))])
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's closest centre and its distance from it."""
    code = ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
    return code, np.linalg.norm(points - centres[code], axis=1)


@dataclass
class MultiIndex:
    """Vectors by block of their cell, and what bounds the scores in each cell."""

    rows: DataFrame
    size: int
    books: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray]
    counts: np.ndarray
    first_block: np.ndarray

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int]]:
        """Non-empty cells in falling order of the highest score that they can hold."""
        half = self.size // 2
        bounds, orders = [], []
        for q, book, radius in zip((anchor[:half], anchor[half:]), self.books, self.radii):
            # A little is added for the rounding of centres and radii.
            high = book @ q + np.linalg.norm(q) * radius
            high += 1 + 1e-9 * np.abs(high)
            orders.append(np.argsort(-high))
            bounds.append(high[orders[-1]])
        heap = [(-bounds[0][0] - bounds[1][0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = int(orders[0][i] * len(bounds[1]) + orders[1][j])
            if self.counts[cell]:
                yield -bound, cell
            if j + 1 < len(bounds[1]):
                heapq.heappush(heap, (-bounds[0][i] - bounds[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(bounds[0]):
                heapq.heappush(heap, (-bounds[0][i + 1] - bounds[1][0], i + 1, 0))


def build_index(vectors: DataFrame, id: str, vector: str, label: str, codes: int = 8) -> MultiIndex:
    """Index every row that has an id, a label and a vector of finite components."""
    source = vectors.where(F.col(id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()).select(
        F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"))
    size, n = source.agg(F.max(F.size("vector")), F.count(F.lit(1))).first()
    size = max(2, size or 0)
    half = size // 2
    draw = F.pmod(F.xxhash64("id", F.lit("codebook")), F.lit(1 << 30)) < (1 << 30) * min(1.0, SAMPLE_ROWS / max(1, n))
    sample, bad = _numbers(source.where(draw).select("vector").toArrow().column(0).combine_chunks(), size)
    sample = sample[~bad] if (~bad).any() else np.zeros((1, size))
    books = _codebook(sample[:, :half], codes), _codebook(sample[:, half:], codes)

    def coded(batches):
        for batch in batches:
            numbers, bad = _numbers(batch.column(2), size)
            (a, far_a), (b, far_b) = _nearest(numbers[:, :half], books[0]), _nearest(numbers[:, half:], books[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), _packed(numbers), pa.array((a * len(books[1]) + b).astype("i4")), pa.array(far_a), pa.array(far_b)],
                names=["id", "label", "vector", "cell", "far_a", "far_b"]).filter(pa.array(~bad))

    rows = stored(source.mapInArrow(coded, "id long, label long, vector binary, cell int, far_a double, far_b double"), "vectors")
    counts, radii = np.zeros(len(books[0]) * len(books[1]), int), tuple(np.zeros(len(b)) for b in books)
    for r in rows.groupBy("cell").agg(F.count(F.lit(1)), F.max("far_a"), F.max("far_b")).collect():
        counts[r[0]] = r[1]
        for half_radii, code, far in zip(radii, divmod(r[0], len(books[1])), r[2:]):
            half_radii[code] = max(half_radii[code], far)
    blocks = np.ceil(counts / max(1, min(BLOCK_ROWS, counts.sum() * BLOCK_SHARE))).astype(int)
    first = np.concatenate([[0], np.cumsum(blocks)])
    of_cell = [F.array(*[F.lit(int(x)) for x in values])[F.col("cell")] for values in (first[:-1], np.maximum(1, blocks))]
    block = (of_cell[0] + F.pmod(F.xxhash64("id"), of_cell[1])).cast("int")
    return MultiIndex(rows.select(block.alias("block"), "id", "label", "vector"), size, books, radii, counts, first)


def _best(found: list[dict], limit: int) -> list[dict]:
    """The first ``limit`` of each window: higher scores first, then smaller ids."""
    out, taken = [], {}
    for f in sorted(found, key=lambda f: (f["window"], -f["score"], f["id"])):
        taken[f["window"]] = taken.get(f["window"], 0) + 1
        if taken[f["window"]] <= limit:
            out.append(f)
    return out


def _open(windows: list[dict], found: list[dict], bound: float, limit: int) -> bool:
    """Whether a row that scores up to ``bound`` could still enter a window."""
    for i, w in enumerate(windows):
        own = [f["score"] for f in found if f["window"] == i]
        if bound >= max(w["low"], own[-1] if len(own) == limit else w["low"]) and w["low"] <= w["high"]:
            return True
    return False


def _planned(index: MultiIndex, state: DataFrame, limit: int) -> DataFrame:
    """Each anchor with the best rows so far and the blocks to visit next; none when it is done."""
    size, counts, first = index.size, index.counts, index.first_block
    plan = MultiIndex(None, size, index.books, index.radii, counts, first)

    def run(batches):
        for batch in batches:
            rows = batch.to_pylist()
            for row, anchor in zip(rows, _unpacked(batch.column("vector"), size).astype("f8") if rows else []):
                row["found"] = found = _best(row["found"], limit)
                seen, row["blocks"], visited, full = row["cells"], [], 0, counts.sum() * (1 if row["cells"] else FIRST_SHARE)
                for at, (bound, cell) in enumerate(plan.cells(anchor)):
                    if at < seen:
                        continue
                    if visited >= full or not _open(row["windows"], found, bound, limit):
                        break
                    row["blocks"] += range(first[cell], first[cell + 1])
                    row["cells"] += 1
                    visited += counts[cell]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([*batch.schema, ("blocks", pa.list_(pa.int32()))]))

    return state.mapInArrow(run, _STATE + ", blocks array<int>")


def _visited(index: MultiIndex, anchors: DataFrame, same_label: bool, limit: int) -> DataFrame:
    """What each anchor finds in the blocks that it visits: (id, more)."""
    size = index.size
    windows = anchors.schema["windows"].dataType
    visits = anchors.select(F.explode("blocks").alias("block"), "id", "label", "vector", "windows")
    both = index.rows.withColumn("windows", F.lit(None).cast(windows)).unionByName(visits)
    # A block's rows come first, then the anchors that visit it, in batches of any size.
    both = both.repartition("block").sortWithinPartitions("block", F.col("windows").isNotNull())

    def run(batches):
        block, parts, rows = None, [], None
        for batch in batches:
            blocks, anchor = (x.to_numpy(zero_copy_only=False) for x in (batch.column("block"), batch.column("windows").is_valid()))
            edges = np.flatnonzero(np.diff(blocks * 2 + anchor)) + 1
            for start, stop in zip([0, *edges], [*edges, len(blocks)]):
                part = batch.slice(start, stop - start)
                if stop > start and blocks[start] != block:
                    block, parts, rows = blocks[start], [], None
                if stop > start and not anchor[start]:
                    parts.append((part.column("id").to_numpy(), part.column("label").to_numpy(), _unpacked(part.column("vector"), size)))
                elif stop > start and parts:
                    rows = rows or tuple(np.concatenate(p) for p in zip(*parts))
                    step = max(1, PRODUCTS // len(rows[0]))
                    for at in range(0, part.num_rows, step):
                        yield _scored(part.slice(at, step), *rows, size, same_label, limit)

    found = both.mapInArrow(run, f"id long, more {_FOUND}").where(F.size("more") > 0)
    return found.groupBy("id").agg(F.flatten(F.collect_list("more")).alias("more"))


def _scored(anchors: pa.RecordBatch, ids, labels, vectors, size: int, same_label: bool, limit: int) -> pa.RecordBatch:
    own_ids, own_labels = anchors.column("id").to_numpy(), anchors.column("label").to_numpy()
    queries = _unpacked(anchors.column("vector"), size).astype("f8")
    scores = np.concatenate([queries @ vectors[at:at + 16384].T.astype("f8") for at in range(0, len(vectors), 16384)], axis=1)
    ends, found = [0], []
    for i, windows in enumerate(anchors.column("windows").to_pylist()):
        fits = (labels == own_labels[i]) & (ids != own_ids[i]) if same_label else labels != own_labels[i]
        rows = np.flatnonzero(fits & (scores[i] >= min((w["low"] for w in windows), default=0)))
        for number, w in enumerate(windows):
            inside = rows[(scores[i, rows] >= w["low"]) & (scores[i, rows] <= w["high"])]
            if len(inside) > limit:
                least = np.partition(scores[i, inside], -limit)[-limit]
                inside = inside[scores[i, inside] >= least]
                inside = inside[np.lexsort((ids[inside], -scores[i, inside]))[:limit]]
            found += [(number, int(scores[i, r]), int(ids[r])) for r in inside]
        ends.append(len(found))
    columns = [pa.array([f[c] for f in found], t.type) for c, t in enumerate(_FOUND_ARROW.value_type)]
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(_FOUND_ARROW.value_type)))
    return pa.RecordBatch.from_arrays([anchors.column("id"), lists], names=["id", "more"])


def search(index: MultiIndex, anchors: DataFrame, same_label: bool, limit: int) -> DataFrame:
    """Each anchor's first ``limit`` rows in each of its windows of scores, in the column ``found``.

    ``anchors`` has id, label, vector and windows.  Higher scores come first, then smaller ids.
    """
    state = anchors.select("id", "label", "vector", "windows", F.lit(0).alias("cells"), F.array().cast(_FOUND).alias("found"))
    while True:
        state = stored(_planned(index, state, limit), "negatives-round")
        if state.where(F.size("blocks") > 0).isEmpty():
            return state.drop("cells", "blocks")
        more = _visited(index, state, same_label, limit)
        state = state.drop("blocks").join(more, "id", "left").withColumn(
            "found", F.concat("found", F.coalesce("more", F.array().cast(_FOUND)))).drop("more")


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                   id: str = "vec_id", vector: str = "embedding", label: str = "label", codes: int = 8) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels whose score is
    ``low`` to ``high`` percent of the positive's.

    ``anchors`` is a condition on the id column.  Positives are the anchor's best other rows of
    its label.  Higher scores come first, then smaller ids.  Returns (anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score).

    Rows without an id, label or vector, or with a null or non-finite component, take no part;
    short vectors are filled up with zeros.  Rows that share an id are candidates of their own,
    and the smallest of them is the anchor.
    """
    index = build_index(vectors, id, vector, label, codes)
    chosen = index.rows.withColumnRenamed("id", id).where(anchors).groupBy(F.col(id).alias("id")).agg(
        F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    any_score = F.struct(F.lit(-(1 << 62)).alias("low"), F.lit(1 << 62).alias("high"))
    near = search(index, chosen.withColumn("windows", F.array(any_score)), True, positives)
    window = F.transform("found", lambda f: F.struct(F.ceil(f["score"] * low / 100).alias("low"), F.floor(f["score"] * high / 100).alias("high")))
    near = stored(near.withColumn("windows", window).withColumnRenamed("found", "positives"), "positives")
    found = search(index, near, False, negatives).join(near.select("id", "positives"), "id")
    pairs = found.select("id", "found", F.posexplode("positives").alias("window", "positive"))
    own = F.filter("found", lambda f: f["window"] == F.col("window"))
    return pairs.select("id", "positive", F.posexplode(own).alias("rank", "negative")).select(
        F.col("id").alias("anchor_id"), F.col("positive.id").alias("positive_id"), (F.col("rank") + 1).alias("rank"),
        F.col("negative.id").alias("negative_id"), F.col("positive.score").alias("positive_score"), F.col("negative.score").alias("negative_score"))
