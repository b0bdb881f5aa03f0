"""SimHash near-duplicates, joined on segment popcounts.

A fingerprint is embedded as 32 popcounts, one per segment of two bits.  The
Manhattan distance of two embeddings never exceeds the number of differing
bits, so fingerprints within ``distance`` bits are within that range in the
embedding too.  For the range join, the segments form ``distance + n`` blocks:
two embeddings in range differ in at most ``distance`` blocks, hence share the
grid cell of at least one choice of n whole blocks.  Pairs that meet in a cell
are held against the Manhattan bound and then against the exact bit distance.

Cells do not emit their pairs, only a spanning forest of the links found, and
cells with many fingerprints are cut into blocks that meet pairwise in tasks of
bounded size.  Documents with equal fingerprints count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sessionlens.llm.components import components
from sessionlens.llm.texts import LOWER, map_texts
from sessionlens.session import ensure_checkpoint_dir

SEED = 42
SEGMENTS = 32
#: Fingerprints of one cell that one task compares with each other or with as many others.
CELL_ROWS = 4096

_ODD = 0x5555555555555555
#: For each byte value, eight bytes that hold its bits.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles; zero without words."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0] + [e + 1 for e in ends]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in
                       zip(starts, ends[min(shingle, len(words)) - 1:])], np.uint64)
    counts = np.zeros(64, np.int64)
    # Up to 255 shingles add up within a byte.
    spread = _SPREAD[hashes.view(np.uint8).reshape(-1, 8)]
    for sums in np.add.reduceat(spread, np.arange(0, len(spread), 255), axis=0):
        counts += sums.view(np.uint8)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add each text's SimHash as a signed 64-bit ``fingerprint``."""
    return map_texts(docs, text, "fingerprint long", lambda texts: [[fingerprint(t, shingle) for t in texts]], keep)


def blocks_to_share(fingerprints_: int, distance: int) -> int:
    """How many whole blocks a cell fixes: the choice with the least cells and meetings.

    Every choice finds the same links.  A two-bit popcount holds 1.5 bits.
    """
    def cost(n: int) -> float:
        return comb(distance + n, n) * (1 + fingerprints_ / 2 ** (1.5 * SEGMENTS * n / (distance + n)))

    return min(range(1, SEGMENTS - distance), key=cost)


def cell_masks(distance: int, shared: int) -> list[int]:
    """Bit masks of the embedding, one per choice of ``shared`` blocks."""
    edges = [round(i * SEGMENTS / (distance + shared)) for i in range(distance + shared + 1)]
    block = [sum(3 << 2 * s for s in range(a, b)) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(block, shared)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])
        while (root != (up := root[root])).any():
            root = up


def forest(cells: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is within ``distance`` inside each cell (sorted): a spanning forest."""
    value = prints.view(np.uint64)
    embedded = value - ((value >> np.uint64(1)) & np.uint64(_ODD))
    root = np.arange(len(cells))
    left = np.arange(len(cells))
    for step in range(1, len(cells)):
        left = left[left + step < len(cells)]
        left = left[cells[left] == cells[left + step]]
        if not len(left):
            break
        a = left[root[left] != root[left + step]]
        apart = embedded[a] ^ embedded[a + step]
        one, two = apart & np.uint64(_ODD), (apart >> np.uint64(1)) & np.uint64(_ODD)
        a = a[np.bitwise_count(one) + 2 * np.bitwise_count(two & ~one) <= distance]  # Manhattan distance
        a = a[np.bitwise_count(value[a] ^ value[a + step]) <= distance]
        if len(a):
            root = _unite(root, a, a + step)
    child = np.flatnonzero(root != np.arange(len(root)))
    return child, root[child]


def _sorted_cells(batches, distance: int) -> Iterator[pa.RecordBatch]:
    """Link what meets in each cell of a partition that is sorted by cell."""
    for cells, prints, ids in _whole_cells(batches):
        # Large cells go alone, so that the small ones' common passes stay few.
        starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
        sizes = np.diff(np.append(starts, len(cells)))
        small = np.repeat(sizes <= 32, sizes)
        groups = [np.flatnonzero(small)] + [np.arange(s, s + n) for s, n in zip(starts, sizes) if n > 32]
        for rows in groups:
            a, b = forest(cells[rows], prints[rows], distance)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(ids[rows[a]]), pa.array(ids[rows[b]])], names=["a", "b"])


def _whole_cells(batches):
    """Arrow batches as arrays that end where a cell ends."""
    rest = [np.empty(0, np.int64)] * 3
    for batch in batches:
        now = [np.concatenate([r, batch.column(c).to_numpy()]) for r, c in zip(rest, ("cell", "fingerprint", "id"))]
        cut = int(np.searchsorted(now[0], now[0][-1])) if len(now[0]) else 0
        if cut:
            yield [x[:cut] for x in now]
        rest = [x[cut:] for x in now]
    if len(rest[0]):
        yield rest


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits.

    ``prints`` has one row per fingerprint with its ``id``.  Every linked pair is
    connected by the result, though not always by a link of its own.
    """
    value = F.col("fingerprint")
    one, other = value.bitwiseAND(F.lit(_ODD)), F.shiftrightunsigned(value, 1).bitwiseAND(F.lit(_ODD))
    embedded = one.bitwiseXOR(other).bitwiseOR(F.shiftleft(one.bitwiseAND(other), 1))
    masks = cell_masks(distance, blocks_to_share(prints.count(), distance))
    cells = prints.select("fingerprint", "id", F.explode(F.array(*[
        F.xxhash64(F.lit(i), embedded.bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])).alias("cell"))
    shared = cells.groupBy("cell").count().where("count > 1")
    parts = F.ceil(F.col("count") / CELL_ROWS).cast("int")
    part = F.pmod(F.xxhash64("fingerprint", F.lit(1)), parts).cast("int")
    # A large cell's parts meet pairwise: part p goes to (p, q) for every q.
    meetings = F.transform(F.sequence(F.lit(0), parts - 1), lambda q: F.xxhash64(
        "cell", F.least(F.col("part"), q), F.greatest(F.col("part"), q)))
    met = (cells.join(shared, "cell").withColumn("part", part)
           .select("fingerprint", "id", F.explode(F.when(F.col("count") <= CELL_ROWS, F.array("cell"))
                                                  .otherwise(meetings)).alias("cell"))
           .repartition("cell").sortWithinPartitions("cell"))
    return met.mapInArrow(lambda batches: _sorted_cells(batches, distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4,
                    id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns (id, fingerprint, component_id): the smallest id of the group.  A
    null or wordless text has fingerprint zero and links like any other.  Rows
    without an id are fingerprinted but belong to no group of their own: they
    carry the group of their fingerprint, or null.  Repeated rows stay repeated.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs.select(id, text), shingle, text, [id]).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(id).alias("id")).where("id is not null").checkpoint()
    grouped = components(link_fingerprints(distinct, distance), "a", "b")
    groups = distinct.join(grouped, distinct["id"] == grouped["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select(id, "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle: int = 4, distance: int = 4,
                  id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep each group's document with the smallest id; rows without an id stay."""
    groups = near_duplicates(docs, shingle, distance, id, text)
    copies = groups.where(F.col(id) != F.col("component_id")).select(id)
    return docs.join(copies, id, "left_anti").select(*docs.columns)
