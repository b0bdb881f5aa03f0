import os
import random

import numpy as np
import pytest
import tiktoken

from sessionlens.llm import bpe

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
#: The split pattern as the vocabulary's documentation gives it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "  \n\t x", "a", "it's we'LL I'd", "Ünïcödé straße 中文字符 ١٢٣ ½²", "   x\x1c\x1d y\x85",
       "aaaaaaaaaaaaa", "👩‍👩‍👧 🏳️‍🌈", "<|endoftext|> #*$%&", "a" * 3000, "abcab" * 900, "ththethat" * 400, "=" * 777, " " * 500]


@pytest.fixture(scope="module")
def codecs():
    with open(RANKS, "rb") as f:
        own = bpe.ByteBPE(f.read())
    return own, tiktoken.Encoding("check", pat_str=PATTERN, mergeable_ranks=own.ranks, special_tokens={})


def test_ids_equal_the_public_library(codecs):
    own, other = codecs
    rng = random.Random(5)
    alphabet = "abcdefghijklmnopqrstuvwxyz   ETAOIN'.,\n\t0123éß中🙂"
    texts = ODD + ["".join(rng.choices(alphabet, k=rng.randint(1, 700))) for _ in range(300)]
    texts += ["".join(rng.choices("ethanior", k=rng.randint(250, 900))) for _ in range(60)]
    got = own.encode([None if t is None else t.encode() for t in texts])
    for text, ids in zip(texts, got):
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text or ""), text
    assert own.decode(got) == [(t or "").encode() for t in texts]


def test_round_trip_on_spark_with_clashing_columns(spark):
    rows = [(i, t, b"old") for i, t in enumerate(ODD)] + [(3, "twice", None), (3, "twice", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids binary")
    out = bpe.decode(bpe.encode(df, RANKS), RANKS)
    assert out.columns == ["doc_id", "text", "ids", "decoded"]
    got = out.collect()
    assert len(got) == len(rows)
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in got)
    assert bpe.encode(df.limit(0), RANKS).count() == 0
