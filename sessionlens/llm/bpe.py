"""Byte-level BPE encoding and decoding with numpy matrices of whole word batches.

A text is cut into pieces by the vocabulary's split pattern.  The distinct new
pieces of a batch are encoded together: pieces of similar byte length share a
padded matrix of token ids, and in every round each row merges its leftmost
pair of minimum rank.  Pair ranks come from a hash table in two arrays; rows
without a mergeable pair leave the matrix.

Null texts encode like empty ones: no ids.  Decoding gives back the text's bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame

from sessionlens.llm.texts import map_texts

#: How the rank files' vocabularies split text into pieces.  Words come first, since most
#: pieces are words; no piece that starts with a letter or a space can be a contraction.
SPLIT_PATTERN = r""" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Stands for "no such pair", above every rank.
NO_RANK = np.int32(2**31 - 1)
#: Pieces of more bytes are merged one by one, all equal pairs of a round at once.
LONG_PIECE = 256
#: Encoded pieces a worker remembers before it starts afresh.
CACHE_PIECES = 250_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """Token id of each mergeable pair, in an open-addressed hash table."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        bits = max(4, (4 * len(pairs)).bit_length())
        self._shift = np.uint64(64 - bits)
        self._keys = np.full(1 << bits, -1, np.int64)
        self._ranks = np.full(1 << bits, NO_RANK, np.int32)
        self._last = (1 << bits) - 1
        keys = np.fromiter(pairs.keys(), np.int64, len(pairs))
        ranks_ = np.fromiter(pairs.values(), np.int32, len(pairs))
        slots = self._slot(keys)
        while len(keys):
            free = self._keys[slots] == -1
            first = np.zeros(len(keys), bool)
            first[np.unique(slots, return_index=True)[1]] = True
            put = free & first
            self._keys[slots[put]], self._ranks[slots[put]] = keys[put], ranks_[put]
            keys, ranks_, slots = keys[~put], ranks_[~put], (slots[~put] + 1) & self._last

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _MULTIPLIER) >> self._shift).view(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs (left, right); a negative id pairs with nothing."""
        keys = (left.astype(np.int64) << 32) | (right.astype(np.int64) & 0xFFFFFFFF)
        keys[(left < 0) | (right < 0)] = -2
        slots = self._slot(keys)
        found = self._keys[slots]
        out = np.where(found == keys, self._ranks[slots], NO_RANK)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self._last
            found = self._keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self._ranks[slots[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out


class ByteBPE:
    """Encoder and decoder of one rank file (base64 token and rank per line)."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in
                      (line.split() for line in rank_file.splitlines() if line.strip())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self._pairs = PairTable(self.ranks)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._known: dict[str, bytes] = {}

    def encode(self, texts: Sequence[bytes | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        pieces = [self._split((t or b"").decode()) for t in texts]
        if len(self._known) > CACHE_PIECES:
            self._known.clear()
        new = list(set().union(*pieces).difference(self._known))
        self._known.update(zip(new, self.encode_pieces([p.encode() for p in new])))
        return [b"".join(map(self._known.__getitem__, p)) for p in pieces]

    def decode(self, ids: Sequence[bytes | None]) -> list[bytes]:
        token = self.tokens.__getitem__
        return [b"".join(map(token, np.frombuffer(i or b"", "<u4").tolist())) for i in ids]

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        out = [b""] * len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(sizes, kind="stable")
        low = 0
        for width in (2, 4, 6, 8, 10, 12, 16, 24, 32, 64, 128, LONG_PIECE):
            high = int(np.searchsorted(sizes[order], width, side="right"))
            for start in range(low, high, 65536 // width * 4):
                rows = order[start:min(high, start + 65536 // width * 4)]
                for row, ids in zip(rows, self._merge_rows([pieces[r] for r in rows], width)):
                    out[row] = ids
            low = high
        for row in order[low:]:
            out[row] = self._merge_long(pieces[row])
        return out

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        padded = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8)
        ids = self._byte_ids[padded].reshape(-1, width)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids[np.arange(width) >= sizes[:, None]] = -1
        ranks = np.full(ids.shape, NO_RANK, np.int32)
        ranks[:, :-1] = self._pairs.rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        rows, done, columns = np.arange(len(ids)), [b""] * len(ids), np.arange(width)
        while len(rows):
            at = ranks.argmin(axis=1)
            line = np.arange(len(rows))
            best = ranks[line, at]
            ended = best == NO_RANK
            if ended.any():
                block = ids[ended].astype("<u4").tobytes()
                for i, (row, size) in enumerate(zip(rows[ended].tolist(), sizes[rows[ended]].tolist())):
                    done[row] = block[4 * width * i:4 * (width * i + size)]
                stay = ~ended
                rows, ids, ranks, at, best = rows[stay], ids[stay], ranks[stay], at[stay], best[stay]
                if not len(rows):
                    break
                line = np.arange(len(rows))
            ids[line, at] = best
            # Close the gap that the merged right half leaves.
            source = np.minimum(columns + (columns > at[:, None]), width - 1)
            ids, ranks = np.take_along_axis(ids, source, 1), np.take_along_axis(ranks, source, 1)
            ids[:, -1], ranks[:, -1] = -1, NO_RANK
            sizes[rows] -= 1
            after = np.minimum(at + 1, width - 1)
            ranks[line, at] = np.where(at + 1 < width, self._pairs.rank(ids[line, at], ids[line, after]), NO_RANK)
            left = np.flatnonzero(at > 0)
            ranks[left, at[left] - 1] = self._pairs.rank(ids[left, at[left] - 1], ids[left, at[left]])
        return done

    def _merge_long(self, piece: bytes) -> bytes:
        """One long piece: merges all equal minimum pairs of a round at once where
        that gives the same ids as merging them one after the other."""
        ids = self._byte_ids[np.frombuffer(piece, np.uint8)]
        ranks = self._pairs.rank(ids[:-1], ids[1:])
        while len(ranks) and (best := ranks.min()) != NO_RANK:
            at = np.flatnonzero(ranks == best)
            run = np.concatenate([[True], np.diff(at) > 1])
            at = at[(np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0]
            merged = ids.copy()
            merged[at] = best
            # Neighbours as each merge would meet them from left to right.
            before = np.where(at > 0, ids[at - 1], -1)
            before[1:][at[1:] - at[:-1] == 2] = best
            after = np.where(at + 2 < len(ids), ids[np.minimum(at + 2, len(ids) - 1)], -1)
            token = np.full(len(at), best, np.int32)
            if len(at) > 1 and min(self._pairs.rank(before, token).min(), self._pairs.rank(token, after).min()) < best:
                at, merged = at[:1], ids.copy()
                merged[at] = best
            ids = np.delete(merged, at + 1)
            ranks = np.delete(ranks, np.minimum(at + 1, len(ranks) - 1) if at[-1] + 1 < len(ranks) else
                              np.append(at[:-1] + 1, at[-1]))
            spots = at - np.arange(len(at))
            for near in (spots - 1, spots):
                near = near[(near >= 0) & (near < len(ranks))]
                ranks[near] = self._pairs.rank(ids[near], ids[near + 1])
        return ids.astype("<u4").tobytes()


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> ByteBPE:
    """The codec of a rank file's content, built once per worker."""
    return ByteBPE(rank_file)


def _shared(df: DataFrame, rank_path: str):
    with open(rank_path, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode(df: DataFrame, rank_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each text as one binary value of little-endian
    unsigned 32-bit integers.  ``rank_path`` is read where this is called; its
    vocabulary (about a megabyte) is broadcast."""
    ranks = _shared(df, rank_path)
    return map_texts(df, text, f"`{ids}` binary", lambda texts: [codec(ranks.value).encode(texts)])


def decode(df: DataFrame, rank_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that token ids stand for; null ids give no bytes."""
    ranks = _shared(df, rank_path)
    return map_texts(df, ids, f"`{decoded}` binary", lambda rows: [codec(ranks.value).decode(rows)])
