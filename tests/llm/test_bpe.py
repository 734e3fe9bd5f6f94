"""BPE: tokens equal the tokenizer library's, and decoding restores every byte."""

import hashlib
import os
import random

import pytest

from cirrus.llm import bpe, jobs

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(open(RANKS, "rb").read(), leaf=16)


def test_joined_halves_equal_one_pass(codec):
    rng = random.Random(5)
    alphabet = ["a", "the", " ", "  ", "\n", "\t", "'", "'re", "'ll", "1", "é", "ß", "你", "。", ",", ".", "!",
                " ", "\x1c", " ", "🙂", "S", "<|endoftext|>", "x" * 40, "\r\n"]
    for _ in range(3000):
        text = "".join(rng.choices(alphabet, k=rng.randint(0, 90)))
        ids = codec.encode(text)
        assert ids == codec._encoding.encode_ordinary(text), repr(text)
        assert codec.decode(ids) == text.encode()


@pytest.mark.parametrize("text", ["a" * 60_000, " " * 60_000, "\n" * 9_999 + "x", "ab'" * 20_000, "你好" * 20_000])
def test_long_runs_without_a_stable_place(text):
    codec = bpe.Codec(open(RANKS, "rb").read())
    assert codec.encode(text) == codec._encoding.encode_ordinary(text)


def test_operator_keeps_columns_and_defines_odd_rows(spark):
    rows = [(1, None, "k"), (2, "", "k"), (3, "The same.", "k"), (3, "The same.", "k"), (None, "word " * 50_000, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = bpe.decode_ids(bpe.encode_texts(df, RANKS), RANKS).collect()
    assert len(out) == 5
    for r in out:
        assert bytes(r.decoded) == (r.text or "").encode()
        assert len(r.ids) == 0 or r.text
    assert bpe.encode_texts(df.limit(0), RANKS).count() == 0


def test_job_digests(spark, data_root, codec):
    d = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{d}/documents.parquet").collect()}
    rows = jobs.bpe_round_trip(spark, d).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = codec._encoding.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
