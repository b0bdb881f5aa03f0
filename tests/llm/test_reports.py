"""Reports over whole tables, compared with plain Python on the smallest tables and some odd rows."""

import base64
import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
import tiktoken
import xxhash

from sessionlens.llm import reports

from .test_bpe import PATTERN, RANKS

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACES = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reports"))
    for name in ("documents", "benchmark", "labels"):
        df = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        if name == "documents":
            # Made-up odd rows: no text, blanks, one word many times, and a text with a copy.
            odd = [None, "", " \n\t", "ab " * 300, "Ünï\r\n" * 50, "one two", "one two"]
            first = df.agg({"doc_id": "max"}).first()[0] + 1
            df = df.unionByName(spark.createDataFrame([(first + i, t) for i, t in enumerate(odd)], "doc_id long, text string"),
                                allowMissingColumns=True)
        df.write.parquet(f"{folder}/{name}.parquet")
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    return folder, dict(sorted(docs.items()))


def compare(report, spark, folder, expected, *columns):
    rows = report(spark, folder).select("doc_id", *columns).collect()
    assert len(rows) == len(expected)
    assert {r[0]: tuple(r)[1:] for r in rows} == expected


def test_benchmark_contamination(spark, tables):
    folder, docs = tables
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))
    windows = {}
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        of_item = words(item.text or "")
        for i in range(max(1, len(of_item) - 9) if of_item else 0):
            windows.setdefault(tuple(of_item[i:i + 10]), set()).add(str(item.item_id))
    expected = {}
    for id, text in docs.items():
        own, hit, items = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if found := windows.get(tuple(own[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        expected[id] = (len(own), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    assert any(e[-1] for e in expected.values())
    compare(reports.benchmark_contamination, spark, folder, expected, "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def test_near_duplicate_groups(spark, tables):
    folder, docs = tables
    prints = {}
    for id, text in docs.items():
        words = WORD.findall(text.translate(LOWER))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3) if words else 0)]
        prints[id] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {id: id for id in docs}
    changed = True
    while changed:
        changed = False
        for a in docs:
            for b in docs:
                if group[a] < group[b] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[b], changed = group[a], True
    compare(reports.near_duplicate_groups, spark, folder, {id: (f"{prints[id]:016x}", group[id]) for id in docs}, "fingerprint", "component_id")


def test_repeated_bytes(spark, tables):
    folder, docs = tables
    seen, expected = set(), {}
    for id, text in docs.items():
        raw = text.encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(raw[i:i + 100])
        spans = len(re.findall(b"\1+", bytes(gone)))
        expected[id] = (len(raw), sum(gone), spans, sha(bytes(b for b, g in zip(raw, gone) if not g)))
    compare(reports.repeated_bytes, spark, folder, expected, "n_bytes", "n_removed", "n_spans", "kept_sha256")


def test_text_probability_baseline(spark, tables):
    folder, docs = tables
    tokens = {id: WORD.findall(text.translate(LOWER)) + ["\n"] for id, text in docs.items()}
    held_out = {id: zlib.crc32(str(id).encode()) % 7 == 2 for id in docs}
    counts = Counter(t for id, of_text in tokens.items() if not held_out[id] for t in of_text)
    total = counts.total()
    rows = {r.doc_id: r for r in reports.text_probability(spark, folder).collect()}
    assert set(rows) == set(docs)
    for id, of_text in tokens.items():
        r = rows[id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[id], len(of_text), sum(t in counts for t in of_text), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in of_text))
        assert r.score <= 0


def test_token_round_trip(spark, tables):
    folder, docs = tables
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    codec = tiktoken.Encoding("check", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = {id: codec.encode_ordinary(text) for id, text in docs.items()}
    expected = {id: (len(of_text), sha(b"".join(i.to_bytes(4, "little") for i in of_text)), sha(docs[id])) for id, of_text in ids.items()}
    compare(reports.token_round_trip, spark, folder, expected, "n_tokens", "ids_sha256", "decoded_sha256")


def test_text_quality_counts(spark, tables):
    folder, docs = tables
    expected = {}
    for id, text in docs.items():
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected[id] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
    compare(reports.text_quality, spark, folder, expected, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert reports.text_quality(spark, folder).where("base_failed and kept").count() == 0


def test_common_lines(spark, tables):
    folder, docs = tables
    key = lambda line: line.strip(SPACES).translate(LOWER)
    holders = {}
    for id, text in docs.items():
        for line in text.split("\n"):
            holders.setdefault(key(line), set()).add(id)
    goes = lambda id, line: len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and id != max(holders[key(line)])
    expected = {}
    for id, text in docs.items():
        lines = text.split("\n")
        kept = [line for line in lines if not goes(id, line)]
        expected[id] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    compare(reports.common_lines, spark, folder, expected, "n_lines", "n_dropped", "kept_sha256")
