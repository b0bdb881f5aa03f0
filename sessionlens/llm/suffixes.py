"""Repeated byte strings, found with a logarithmic family of suffix arrays.

Each batch of documents gets a suffix array: suffixes in the order of their
first bytes, so that equal beginnings are neighbours.  It is sparse.  Of every
string of ``length`` bytes, the place with the smallest hash of ANCHOR bytes is
its anchor, wherever the string stands, so only suffixes that start at anchors are
held, about one in 35, and their order is that of a 64-bit digest of their
beginning.  A new batch is merge-scanned against the arrays of all levels.
Levels of about equal size merge, so n batches leave about log(n) levels.

The scan finds all strings that also start earlier.  Around an anchor, copies
whose whole surroundings are equal are settled at once.  Where surroundings
differ, at the ends of copied passages, the strings themselves are compared.
Copies within one batch of texts meet there and then, so a passage that
countless documents share sends few rows to any task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionlens.llm.texts import as_bytes, bounded, stored

#: Bytes whose hash picks a string's anchor.
ANCHOR = 32
#: Runs with one anchor digest from which on they are compared string by string, in many tasks.
LARGE = 5_000
#: Bits that hold a place while the smallest hash is searched.
PLACE_BITS = np.uint64(30)
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of strings from the hashes of their two parts."""
    mixed = (left * _ODD[0]) ^ (right + _ODD[1])
    mixed ^= mixed >> np.uint64(31)
    mixed *= _ODD[1]
    mixed ^= mixed >> np.uint64(33)
    return mixed


def string_hashes(raw: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each length, a 64-bit hash of the string of that many bytes at every
    place of ``raw``, which is at least as long."""
    parts: list[np.ndarray | None] = [None] * len(lengths)
    now, size = raw.astype(np.uint64) + np.uint64(1), 1
    while size <= max(lengths):
        for i, length in enumerate(lengths):
            if length & size:  # parts grow from a string's end to its start
                tail = parts[i]
                parts[i] = now if tail is None else _join(now[:len(tail) - size], tail[size:])
        now, size = _join(now[:-size], now[size:]) if len(now) > size else now[:0], size * 2
    return parts


def anchored(raw: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings that share an anchor: start of the first, number of
    strings, digest at the anchor, digest of the whole run.

    ``ends`` has the end of each text in ``raw``; strings stay within a text.
    """
    n = len(raw) - length + 1
    room = np.repeat(ends, np.diff(ends, prepend=0))[:max(n, 0)] - np.arange(max(n, 0))
    own = np.flatnonzero(room >= length)
    if not len(own):
        return (np.zeros(0, np.int64),) * 4
    short, whole = string_hashes(raw, ANCHOR, length)
    mask = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    least, size, width = (short & ~mask) | np.arange(len(short), dtype=np.uint64), 1, length - ANCHOR + 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    if width > size:
        least = np.minimum(least[:size - width], least[width - size:])
    place = (least & mask).astype(np.int64)
    first = np.flatnonzero((np.diff(place[own], prepend=-1) != 0) | (np.diff(own, prepend=-2) != 1))
    count = np.diff(np.append(first, len(own)))
    start = own[first]
    run = _join(whole[start], whole[start + count - 1]) + count.astype(np.uint64)
    return start, count, short[place[start]].view(np.int64), run.view(np.int64)


def _later_copies(keys: list[np.ndarray], doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which rows have the keys of a row at an earlier place."""
    order = np.lexsort([start, doc, *keys])
    new = np.concatenate([[True], np.any([key[order[1:]] != key[order[:-1]] for key in keys], axis=0)])
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    out = np.zeros(len(order), bool)
    out[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    return out


def _rows(part: pa.RecordBatch, doc: np.ndarray, start: np.ndarray, count: np.ndarray, known: np.ndarray,
          keys: list[np.ndarray], schema: StructType) -> pa.RecordBatch:
    """Rows for the scan; neighbouring runs of known copies become one row, without keys."""
    follows = np.zeros(len(doc), bool)
    follows[1:] = known[1:] & known[:-1] & (doc[1:] == doc[:-1]) & (start[1:] == start[:-1] + count[:-1])
    heads = np.flatnonzero(~follows)
    given = [part.column(name).take(pa.array(doc[heads])) for name in schema.names[:-2 - len(keys)]]
    total = np.add.reduceat(count, heads)
    return pa.RecordBatch.from_arrays(
        [*given, pa.array(start[heads].astype(np.int32)), pa.array(total.astype(np.int32)),
         *[pa.array(key[heads], mask=known[heads]) for key in keys]], names=schema.names)


def _rank(ids: pa.Array) -> np.ndarray:
    """The rank of each id; equal ids rank alike."""
    return np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)[1]


def suffix_array(docs: DataFrame, length: int, id: str, text: str) -> DataFrame:
    """The batch's anchors: (id, start, count, digest, run), where ``count`` strings
    from ``start`` on share the anchor.  Rows without a digest are copies of what
    stands earlier among the same few texts."""
    schema = StructType([docs.schema[id]] + StructType.fromDDL("start int, count int, digest long, run long").fields)

    def work(batches):
        for batch in batches:
            for part in bounded(batch, text):
                texts = [t or b"" for t in as_bytes(part.column(text))]
                ends = np.cumsum([len(t) for t in texts])
                start, count, digest, run = anchored(np.frombuffer(b"".join(texts), np.uint8), ends, length)
                if len(start):
                    doc = np.searchsorted(ends, start, side="right")
                    start = start - np.append(0, ends)[doc]
                    known = _later_copies([run, digest], _rank(part.column(id))[doc], start)
                    yield _rows(part, doc, start, count, known, [digest, run], schema)

    return docs.select(id, text).mapInArrow(work, schema)


PIECES = "batch int, start int, count int, key long, around binary"


def pieces(edges: DataFrame, length: int, id: str, text: str) -> DataFrame:
    """The bytes around the given runs of strings: (id, batch, start, count, key, around).

    Pieces that may hold equal strings share a key: the digest at the anchor or,
    for a digest that very many runs share, the hash of each single string.  Of the
    latter, copies of what stands earlier among the same few texts come without bytes.
    ``edges`` has id, text, batch and ``runs``, an array of (start, count, digest, large).
    """
    schema = StructType([edges.schema[id]] + StructType.fromDDL(PIECES).fields)

    def work(batches):
        for batch in batches:
            for part in bounded(batch, text):
                texts = [t or b"" for t in as_bytes(part.column(text))]
                runs = part.column("runs")
                doc = np.repeat(np.arange(len(texts)), runs.value_lengths().to_numpy())
                start, count, digest, large = (runs.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(4))
                known = np.zeros(len(doc), bool)
                if large.any():
                    own, *single = _strings(texts, doc[large], start[large], count[large], length)
                    order = _rank(part.column(id))[own] + len(texts) * part.column("batch").to_numpy().astype(np.int64)[own]
                    known = np.append(known[~large], _later_copies([single[1]], order, single[0]))
                    doc, start, digest = (np.append(x[~large], y) for x, y in zip((doc, start, digest), (own, *single)))
                    count = np.append(count[~large], np.ones(len(own), np.int32))
                    digest = np.where(known, digest ^ (doc * 2**40 + start), digest)  # known copies need no company
                around = [None if k else texts[d][a:a + n + length - 1] for d, a, n, k in
                          zip(doc.tolist(), start.tolist(), count.tolist(), known.tolist())]
                given = [part.column(name).take(pa.array(doc)) for name in (id, "batch")]
                yield pa.RecordBatch.from_arrays([*given, pa.array(start, pa.int32()), pa.array(count, pa.int32()), pa.array(digest, pa.int64()),
                                                  pa.array(around, pa.binary())], names=schema.names)

    return edges.mapInArrow(work, schema)


def _strings(texts: list[bytes], doc: np.ndarray, start: np.ndarray, count: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text, start and hash of every string of some runs."""
    begins = np.cumsum([0] + [len(t) for t in texts])
    hashes, = string_hashes(np.frombuffer(b"".join(texts) + bytes(length), np.uint8), length)
    starts = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
    doc = np.repeat(doc, count)
    return doc, starts, hashes[np.minimum(begins[doc] + starts, len(hashes) - 1)].view(np.int64)


def later_strings(found: DataFrame, length: int, id: str) -> DataFrame:
    """Strings of the pieces that also start earlier: (id, batch, start, count)."""
    schema = StructType([found.schema[c] for c in (id, "batch", "start", "count")])

    def work(batches):
        for part in _whole_keys(batches):
            around = part.column("around")
            bare = around.is_null().to_numpy(zero_copy_only=False)
            row, offset, string = _strings([a or b"" for a in around.to_pylist()], np.arange(len(bare))[~bare], np.zeros((~bare).sum(), np.int64),
                                           part.column("count").to_numpy()[~bare], length)
            start = part.column("start").to_numpy()[row] + offset
            order = _rank(part.column(id)) + part.num_rows * part.column("batch").to_numpy().astype(np.int64)
            later = _later_copies([string], order[row], start) if len(row) else np.zeros(0, bool)
            row, start = row[later], start[later]
            heads = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
            rows = np.append(np.flatnonzero(bare), row[heads])
            starts = np.append(part.column("start").to_numpy()[bare], start[heads])
            counts = np.append(part.column("count").to_numpy()[bare], np.diff(np.append(heads, len(row))))
            given = [part.column(name).take(pa.array(rows)) for name in (id, "batch")]
            yield pa.RecordBatch.from_arrays([*given, pa.array(starts, pa.int32()), pa.array(counts, pa.int32())], names=schema.names)

    return found.repartition("key").sortWithinPartitions("key").mapInArrow(work, schema)


def _whole_keys(batches):
    """Arrow batches that end where a key ends."""
    rest = None
    for batch in batches:
        now = batch if rest is None else pa.concat_batches([rest, batch])
        keys = now.column("key").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut:
            yield now.slice(0, cut)
        rest = now.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest


@dataclass
class SuffixLevels:
    """The suffix arrays of all batches so far, in levels of geometric size.

    Arrays are written to the shared working folder.  The batches' own tables
    stay where they are and are read again where strings have to be compared.
    """

    length: int = 100
    id: str = "doc_id"
    text: str = "text"
    batches: list[DataFrame] = field(default_factory=list)
    levels: list[tuple[int, DataFrame]] = field(default_factory=list)

    def add(self, docs: DataFrame) -> DataFrame:
        """Take in a batch; return what it repeats, as (id, spans) of documents with repeats.

        ``spans`` are bytes [start, stop) covered by strings that also start earlier:
        in an earlier batch, at a smaller id, or further up in the same document.
        They may overlap.  Null texts are empty; rows without an id take no part;
        rows that share an id within a batch are one document given repeatedly.
        """
        batch, id = len(self.batches), self.id
        docs = docs.select(id, self.text).where(F.col(id).isNotNull())
        array = stored(suffix_array(docs, self.length, id, self.text), "suffix-array")
        fresh = array.where("digest is not null").withColumn("batch", F.lit(batch))
        self.batches.append(docs)
        self.levels.append((fresh.count(), fresh))
        place = F.struct("batch", id, "start")
        near, equal = Window.partitionBy("digest"), Window.partitionBy("digest", "run")
        scan = self._merged(self.levels).withColumns({
            "mixed": F.min("run").over(near) != F.max("run").over(near), "newest": F.max("batch").over(near),
            "large": F.count("*").over(near) > LARGE, "copy": place != F.min(place).over(equal)})
        found = stored(scan.where(f"newest = {batch} and if(copy, batch = {batch}, mixed)").select(
            id, "batch", "start", "count", "digest", "large", "copy"), "suffix-matches")
        later = self._compared(found.where("not copy")).where(f"batch = {batch}")
        spans = (array.where("digest is null").select(id, "start", "count")
                 .union(found.where("copy").select(id, "start", "count")).union(later.select(id, "start", "count")))
        self._settle()
        return spans.groupBy(id).agg(F.collect_list(F.struct(
            "start", (F.col("start") + F.col("count") + self.length - 1).alias("stop"))).alias("spans"))

    def _merged(self, levels: list[tuple[int, DataFrame]]) -> DataFrame:
        rows = levels[0][1]
        for _, level in levels[1:]:
            rows = rows.unionByName(level)
        return rows.repartition("digest").sortWithinPartitions("digest", "run")

    def _compared(self, edges: DataFrame) -> DataFrame:
        """The strings of the given runs that also start earlier."""
        runs = edges.groupBy(self.id, "batch").agg(F.collect_list(F.struct("start", "count", "digest", "large")).alias("runs"))
        last = len(self.batches) - 1
        texts = self.batches[-1].join(runs.where(F.col("batch") == last), self.id)
        if last:
            old = self.batches[0].withColumn("batch", F.lit(0))
            for i, docs in enumerate(self.batches[1:last], 1):
                old = old.unionByName(docs.withColumn("batch", F.lit(i)))
            texts = texts.unionByName(old.join(runs, [self.id, "batch"]))
        return later_strings(pieces(texts, self.length, self.id, self.text), self.length, self.id)

    def _settle(self) -> None:
        """Merge the newest levels while they are of about equal size."""
        while len(self.levels) > 1 and self.levels[-2][0] <= 2 * self.levels[-1][0]:
            rows = sum(n for n, _ in self.levels[-2:])
            self.levels[-2:] = [(rows, stored(self._merged(self.levels[-2:]), "suffix-level"))]


def without_repeats(docs: DataFrame, spans: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text without its ``spans``: (id, n_bytes, n_removed, n_spans, kept).

    ``kept`` has the remaining bytes, ``n_spans`` counts runs of removed ones.
    """
    schema = StructType([docs.schema[id]] + StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept binary").fields)

    def work(batches):
        for batch in batches:
            for part in bounded(batch, text):
                made = [_cut(t or b"", s or []) for t, s in zip(as_bytes(part.column(text)), part.column("spans").to_pylist())]
                columns = [pa.array(v, t) for v, t in zip(zip(*made), [pa.int64()] * 3 + [pa.binary()])]
                yield pa.RecordBatch.from_arrays([part.column(id), *columns], names=schema.names)

    own = docs.select(id, text)
    joined = own.where(F.col(id).isNotNull()).join(spans, id, "left")
    rest = own.where(F.col(id).isNull()).withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return joined.unionByName(rest).mapInArrow(work, schema)


def _cut(text: bytes, spans: list[dict]) -> tuple[int, int, int, bytes]:
    runs: list[list[int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], stop)
        else:
            runs.append([start, stop])
    edges = [0, *[x for run in runs for x in run], len(text)]
    kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return len(text), len(text) - len(kept), len(runs), kept
