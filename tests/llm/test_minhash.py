import random
import re

import numpy as np
from pyspark.sql import functions as F

from kassa.llm import minhash


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


def components_by_hand(texts):
    """Every text against every other, on plain sets."""
    sets = [plain_set(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def near_copies(words, seed):
    """Texts of which each differs from one before it in some words, so that links form chains."""
    rng = random.Random(seed)
    texts = [words(rng.randint(5, 200), seed * 100 + k) for k in range(30)]
    for k in range(120):
        own = rng.choice(texts).split()
        for _ in range(rng.randint(0, max(1, len(own) // 9))):
            own[rng.randrange(len(own))] = f"new{k}"
        texts.append(" ".join(own))
    return texts


def test_components_match_comparing_all(monkeypatch, make_docs, odd_texts, words):
    texts = [*odd_texts, "one", "ONE ", "one one one", "a b", "b a", *near_copies(words, 1)]
    expected = components_by_hand(texts)
    docs = make_docs(texts).withColumn("signature", F.lit("clash")).repartition(5)
    for part_rows, part_shingles in ((10_000, 4_000_000), (3, 500)):  # whole groups, and groups compared in parts
        monkeypatch.setattr(minhash, "PART_ROWS", part_rows)
        monkeypatch.setattr(minhash, "PART_SHINGLES", part_shingles)
        found = {r["doc_id"]: r for r in minhash.near_duplicates(docs).collect()}
        assert [found[i]["component_id"] for i in range(len(texts))] == expected
        assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(plain_set(t)) for t in texts]


def test_rows_without_doc_id_and_empty_table(make_docs, words):
    text = words(60, 3)
    ids = F.expr("case when doc_id = 1 or doc_id = 2 then null else doc_id end")
    docs = make_docs([text, text, words(60, 4), "", None]).withColumn("doc_id", ids)
    found = sorted(map(tuple, minhash.near_duplicates(docs).collect()), key=str)
    assert found == sorted([(0, 59, 0), (None, 59, 0), (None, 59, None), (3, 0, 3), (4, 0, 4)], key=str)
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_bounds_rarely_drop_similar_pairs_and_mostly_drop_others():
    rng = np.random.default_rng(1)

    def kept(similarity, pairs=20_000):
        agree = np.cumsum(rng.random((pairs, minhash.HASHES)) < similarity, axis=1)[:, minhash.BATCH - 1 :: minhash.BATCH]
        return (agree >= minhash.least_agreements(0.8)).all(axis=1).mean()

    assert kept(0.8) > 0.998 and kept(0.5) < 0.01
