"""Benchmark passages in training texts, found in one scan per text.

Questions and answers of a benchmark are normalised to lower-case words and
cut into windows of consecutive words.  All windows make one Aho-Corasick
automaton over word numbers, which reads each text once; the words it hits are
mapped back to the bytes of the original text.
"""

from __future__ import annotations

from itertools import repeat

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.texts import map_texts, put_back, set_aside

#: Digits, ASCII letters in lower case and all bytes of other characters; the rest separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))
#: Words that the windows of one automaton hold; a larger benchmark is scanned in several parts.
AUTOMATON_WORDS = 2_000_000

HITS = "hits array<struct<first:int,last:int,start:int,stop:int>>, items array<string>"


class Windows:
    """The windows of some benchmark items, ready to scan texts."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], size: int):
        found: dict[tuple[int, ...], set] = {}
        self._numbers: dict[bytes, int] = {}
        for item, text in items:
            words = [self._numbers.setdefault(w, len(self._numbers) + 1) for w in (text or b"").translate(WORD_BYTES).split()]
            for i in range(max(1, len(words) - size + 1) if words else 0):
                found.setdefault(tuple(words[i:i + size]), set()).add(item)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, ids in found.items():
            self._automaton.add_word(window, (len(window), ids))
        self._automaton.make_automaton()
        self._empty = not found

    def scan(self, text: bytes | None) -> tuple[int, list[tuple], list[str]]:
        """Number of words; runs of hit words with their place in the text; items found."""
        plain = (text or b"").translate(WORD_BYTES)
        words = plain.split()
        runs: list[list[int]] = []
        items = set()
        if words and not self._empty:
            for last, (size, ids) in self._automaton.iter(tuple(map(self._numbers.get, words, repeat(0)))):
                items |= ids
                first = last - size + 1
                while runs and runs[-1][1] >= first - 1:
                    first = min(first, runs.pop()[0])
                runs.append([first, last])
        if not runs:
            return len(words), [], []
        inside = np.concatenate([[False], np.frombuffer(plain, np.uint8) != 32, [False]])
        starts, stops = np.flatnonzero(np.diff(inside.view(np.int8)) == 1), np.flatnonzero(np.diff(inside.view(np.int8)) == -1)
        return len(words), [(a, b, int(starts[a]), int(stops[b])) for a, b in runs], sorted(items - {None})


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                  item: str = "item_id", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``hits`` and ``items`` to each text.

    ``hits`` are the runs of words inside any occurrence of a window, as word
    numbers (first, last) and as bytes [start, stop) of the text; ``items`` are the
    ids, as strings, of items with occurring windows.  Items with fewer words than
    a window are one window; items and texts without words match nothing.
    Items without an id still hit.
    """
    items = benchmark.select(F.col(item).cast("string"), F.col(text)).where(F.col(text).isNotNull())
    words = items.agg(F.coalesce(F.sum(F.length(text)), F.lit(0))).first()[0] // 2 * window
    parts = max(1, -(-words // AUTOMATON_WORDS))
    spark, found = docs.sparkSession, []
    names = [c for c in (docs.columns if keep is None else keep) if c not in ("n_words", "hits", "items")]
    out = docs
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64(*items.columns), F.lit(parts)) == part).collect()
        shared = spark.sparkContext.broadcast([(r[0], r[1].encode()) for r in rows])
        columns = HITS.replace("hits", f"_hits{part}").replace("items", f"_items{part}")
        carried = [*names, *found, *([text] if part < parts - 1 and text not in names else [])]
        out = map_texts(out, text, f"n_words int, {columns}", _scanner(shared, window), carried)
        found += [f"_hits{part}", f"_items{part}"]
    return out.select(*names, "n_words", F.flatten(F.array(*found[::2])).alias("hits"),
                      F.array_distinct(F.flatten(F.array(*found[1::2]))).alias("items"))


def _scanner(shared, window: int):
    built = []

    def work(texts):
        if not built:
            built.append(Windows(shared.value, window))
        return list(zip(*map(built[0].scan, texts)))

    return work


def hit_words() -> F.Column:
    """Number of distinct words in ``hits``."""
    return F.size(F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["first"], h["last"])))))


def decontaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text") -> DataFrame:
    """The documents without any hit, in the columns they came with."""
    own, given = set_aside(docs)
    marked = contamination(own, benchmark.withColumnRenamed(text, given[text]), window, given[text])
    return put_back(marked.where(F.size("hits") == 0), given)
