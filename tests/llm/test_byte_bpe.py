import hashlib
import random

import tiktoken
from pyspark.sql import functions as F

from kassa.llm import byte_bpe


def test_ids_match_tiktoken_and_decode_to_the_text(spark, make_docs, odd_texts, words):
    ranks = byte_bpe.load_ranks(spark)
    rng = random.Random(2)
    texts = [*odd_texts, words(300, 1), "ab" * 3000, "aaab" * 500, "  two  spaces\n\n\tand tabs ", "don't 12345 x!?", "<|endoftext|>"]
    texts += ["".join(rng.choice("etaoinsh") for _ in range(800)), "\x1c a\x85b \u2003c", "é" * 500]
    encoder = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.Codec(ranks.value).ranks, special_tokens={})
    docs = make_docs(texts).withColumn("token_ids", F.lit("clash"))
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["token_ids"] == encoder.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()


def test_digests_are_those_of_ids_and_bytes(spark, make_docs, odd_texts):
    ranks = byte_bpe.load_ranks(spark)
    docs = byte_bpe.encode(make_docs(odd_texts), ranks)
    for r in byte_bpe.digests(docs, ranks).collect():
        ids = b"".join(i.to_bytes(4, "little") for i in r["token_ids"])
        text = (odd_texts[r["doc_id"]] or "").encode()
        expected = (len(r["token_ids"]), hashlib.sha256(ids).hexdigest(), hashlib.sha256(text).hexdigest())
        assert tuple(r["coded"]) == expected


def test_empty_table(spark, make_docs):
    ranks = byte_bpe.load_ranks(spark)
    assert byte_bpe.decode(byte_bpe.encode(make_docs(["x"]).limit(0), ranks), ranks).count() == 0
