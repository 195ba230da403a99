from collections import Counter

from kassa.llm import byte_bpe, token_lengths


def test_curve_answers_any_limit(spark):
    lengths = [0, 1, 1, 5, 4095, 4096, 4097, 20_000, 20_000]
    histogram = spark.createDataFrame([(n, lengths.count(n)) for n in set(lengths)], "n_tokens long, n_docs long")
    curve = token_lengths.length_curve(histogram)
    rows = {r["n_tokens"]: r for r in curve.collect()}
    assert set(rows) == set(lengths)
    for limit, r in rows.items():
        assert r["tokens_cut"] == sum(min(n, limit) for n in lengths)
        assert r["docs_within"] == sum(n <= limit for n in lengths)
        assert r["docs_beyond"] == sum(n > limit for n in lengths)
    for limit in (0, 3, 5000, 10**6):
        assert token_lengths.tokens_at(curve, limit).first()["tokens_cut"] == sum(min(n, limit) for n in lengths)


def test_histogram_counts_odd_texts(spark, make_docs, odd_texts):
    ranks = byte_bpe.load_ranks(spark)
    rows = token_lengths.length_histogram(make_docs(odd_texts), ranks).collect()
    assert sum(r["n_docs"] for r in rows) == len(odd_texts)
    assert {r["n_tokens"]: r["n_docs"] for r in rows}[0] == 2
    assert token_lengths.length_curve(token_lengths.length_histogram(make_docs(["x"]).limit(0), ranks)).count() == 0


def test_lengths_are_those_of_the_encoder(spark, make_docs, odd_texts, words):
    ranks = byte_bpe.load_ranks(spark)
    docs = make_docs(odd_texts + [words(n, n) for n in range(1, 40)] + ["  a\n\n b's 12345 <|endoftext|>"])
    encoded = [len(r["token_ids"]) for r in byte_bpe.encode(docs, ranks).collect()]
    found = {r["n_tokens"]: r["n_docs"] for r in token_lengths.length_histogram(docs, ranks).collect()}
    assert found == Counter(encoded)
