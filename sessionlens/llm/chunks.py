"""Repeated passages, found by content-defined chunks.

A gear rolling hash over the last 16 bytes decides where chunks end, so equal
passages are cut alike wherever they stand, and an insertion changes only the
chunks around it.  Cuts move to the next white space (or to the next character
where none is near).  Chunks with equal digests are copies: the one in the
document with the smallest id, and there the first, stays; a run of later
copies that is long enough is a repeated passage.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from sessionlens.llm.texts import explode_texts, put_back, set_aside, stored

#: Bytes of the shortest and of the longest chunk (but for a text's last one).
SHORTEST, LONGEST = 16, 512
#: A cut may follow where these bits of the rolling hash are zero: after every 16th byte on average.
CUT_BITS = np.uint16(0xF000)
#: How far a cut moves to reach white space.
REACH = 48
#: A digest is common if it has more than one in this many of all repeated chunks.
COMMON = 10_000

#: A 16-bit value per byte; zero for NUL, so that NULs between texts leave no trace.
GEAR = np.array([0] + [xxh3_64_intdigest(bytes([b]), 7) & 0xFFFF for b in range(1, 256)], np.uint16)


def chunk_ends(texts: list[bytes]) -> list[list[int]]:
    """Where the chunks of each text end."""
    gap = b"\0" * 16
    joined = np.frombuffer(gap.join(texts) + gap, np.uint8)
    rolling = GEAR[joined]
    for span in (1, 2, 4, 8):  # sums over twice as many bytes each time
        rolling[span:] += rolling[:-span] << np.uint16(span)
    cuts = np.flatnonzero(rolling & CUT_BITS == 0) + 1
    spaces = np.flatnonzero((joined == 32) | (joined - np.uint8(9) < 5) | (joined == 0))
    moved = spaces[np.minimum(np.searchsorted(spaces, cuts), len(spaces) - 1)]
    far = np.flatnonzero((moved - cuts > REACH) | (moved < cuts))
    cuts, moved = np.minimum(cuts, len(joined) - 1), moved.copy()
    moved[far] = cuts[far]
    while len(far := far[joined[moved[far]] & 0xC0 == 0x80]):
        moved[far] += 1
    starts = np.cumsum([0] + [len(t) + len(gap) for t in texts])
    moved = np.unique(moved)
    parts = np.searchsorted(moved, starts)
    out = []
    for text, start, low, high in zip(texts, starts.tolist(), parts, parts[1:]):
        ends, last = [], 0
        for cut in [*(moved[low:high] - start).tolist(), len(text)]:
            cut = min(cut, len(text))
            while cut - last > LONGEST:
                last += LONGEST
                while text[last] & 0xC0 == 0x80:
                    last -= 1
                ends.append(last)
            if cut - last >= SHORTEST or cut == len(text) > last:
                ends.append(cut)
                last = cut
        out.append(ends)
    return out


def _chunk_rows(texts: list[bytes | None]) -> list[list[int]]:
    texts = [t or b"" for t in texts]
    rows, digests, starts, stops = [], [], [], []
    for row, (text, ends) in enumerate(zip(texts, chunk_ends(texts))):
        begins = [0, *ends[:-1]] if ends else []
        rows += [row] * len(ends)
        digests += [xxh3_64_intdigest(text[a:b]) for a, b in zip(begins, ends)]
        starts += begins
        stops += ends
    return [rows, np.array(digests, np.uint64).view(np.int64), starts, stops]


def chunks(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every chunk: id, digest, and the bytes [start, stop) that it takes."""
    return explode_texts(docs, id, text, "digest long, start int, stop int", _chunk_rows)


def repeated_passages(docs: DataFrame, shortest: int = 100, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of at least ``shortest`` bytes that occur earlier in the corpus.

    Returns (id, start, stop, first_ids): the passage's bytes, and the documents
    that hold the first copies of its chunks.  Earlier means a smaller id, or
    the same document further up.  Null texts have no chunks; rows without an
    id are left out; rows that share an id count as one document.
    """
    pieces = chunks(docs.where(F.col(id).isNotNull()), id, text)
    first = stored(pieces.groupBy("digest").agg(F.min(F.struct(id, "start")).alias("first"), F.count("*").alias("n"))
                   .where("n > 1"), "first-chunks")
    repeated = first.agg(F.sum("n")).first()[0] or 0
    # At most COMMON digests are common, so their first copies can be broadcast.  The other
    # copies then need no join, and a key of their own deals them out evenly.
    common = F.broadcast(first.where(F.col("n") > repeated / COMMON).select("digest", F.col("first").alias("common")))
    place = F.struct(id, "start")
    key = F.when(F.col("common").isNull(), F.col("digest")).otherwise(F.xxhash64(id, "start"))
    later = pieces.join(common, "digest", "left").where(F.col("common").isNull() | (place != F.col("common"))).select(
        id, "start", "stop", "common", key.alias("digest")).join(first.select("digest", "first"), "digest", "left").select(
        id, "start", "stop", F.coalesce("common", "first").alias("first")).where(place != F.col("first")).select(
        id, "start", "stop", F.col(f"first.{id}").alias("first_id")).distinct()
    order = Window.partitionBy(id).orderBy("start")
    begins = F.coalesce(F.col("start") != F.lag("stop").over(order), F.lit(True)).cast("int")
    runs = later.withColumn("begins", begins).withColumn("run", F.sum("begins").over(order))
    return (runs.groupBy(id, "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"),
                                        F.sort_array(F.collect_set("first_id")).alias("first_ids"))
            .where(F.col("stop") - F.col("start") >= shortest).drop("run"))


def without_repeats(docs: DataFrame, shortest: int = 100, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut repeated passages out of the texts; everything else stays as it is.

    A text that consists of repeats only becomes empty.
    """
    docs, given = set_aside(docs)
    id, text = given[id], given[text]
    spans = repeated_passages(docs, shortest, id, text).groupBy(F.col(id).alias("_id")).agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("_spans"))
    raw = F.encode(F.col(text), "UTF-8")

    def kept(i):
        start = F.when(i == 0, 0).otherwise(F.try_element_at("_spans", i)["stop"])
        stop = F.coalesce(F.try_element_at("_spans", i + 1)["start"], F.length(raw))
        return F.decode(F.substring(raw, start + 1, stop - start), "UTF-8")

    rest = F.array_join(F.transform(F.sequence(F.lit(0), F.size("_spans")), kept), "")
    joined = docs.join(spans, docs[id] == spans["_id"], "left")
    return put_back(joined.withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(rest)), given)
