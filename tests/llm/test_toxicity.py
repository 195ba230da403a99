import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from kassa.llm import toxicity


def test_pairs_count_beyond_their_terms():
    """A text is toxic only if it has both an insult and a group, which no sum of weights can say."""
    rng, texts, labels = random.Random(1), [], []
    for _ in range(3000):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words = [f"filler{rng.randint(0, 500)}" for _ in range(20)] + ["insulting"] * insult + ["grouped"] * group
        texts.append(toxicity.text_columns(" ".join(words)))
        labels.append(float(insult and group))
    machine = toxicity.fit(texts[:2000], np.array(labels[:2000]))
    odds = machine.log_odds(np.concatenate(texts[2000:]), np.concatenate(([0], np.cumsum([len(t) for t in texts[2000:]]))))
    assert np.mean((odds > 0) == (np.array(labels[2000:]) > 0)) > 0.97


def test_pairs_count_where_neither_term_tells_anything():
    """A text is toxic if it has one of two words but not both, so that each word alone is as common in both classes."""
    rng, texts, labels = random.Random(2), [], []
    for _ in range(3000):
        one, other = rng.random() < 0.5, rng.random() < 0.5
        words = [f"filler{rng.randint(0, 500)}" for _ in range(20)] + ["northern"] * one + ["southern"] * other
        texts.append(toxicity.text_columns(" ".join(words)))
        labels.append(float(one != other))
    machine = toxicity.fit(texts[:2000], np.array(labels[:2000]))
    odds = machine.log_odds(np.concatenate(texts[2000:]), np.concatenate(([0], np.cumsum([len(t) for t in texts[2000:]]))))
    assert np.mean((odds > 0) == (np.array(labels[2000:]) > 0)) > 0.97


def test_log_odds_are_the_sum_over_all_pairs():
    rng = np.random.default_rng(3)
    machine = toxicity.FactorizationMachine(0.5, rng.normal(size=50), rng.normal(size=(50, 4)))
    texts = [rng.choice(50, n, replace=False) for n in (0, 1, 2, 30)]
    odds = machine.log_odds(np.concatenate(texts), np.concatenate(([0], np.cumsum([len(t) for t in texts]))))
    for found, t in zip(odds, texts):
        pairs = sum(machine.vectors[a] @ machine.vectors[b] for a, b in itertools.combinations(t, 2))
        assert np.isclose(found, 0.5 + machine.weights[t].sum() + pairs)


def test_scores_held_out_texts_right(make_docs, odd_texts, words):
    # The insults are made up for the test.
    texts = [words(60, i) + (" grumphead zoftling" if i % 4 == 0 else "") for i in range(400)]
    docs = make_docs(texts).withColumn("toxic", F.when(F.col("doc_id") % 4 == 0, 1).otherwise(0))
    machine = toxicity.train(toxicity.sampled(docs.where("doc_id < 300")))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs.where("doc_id >= 300"), machine).collect()}
    assert all((s >= toxicity.THRESHOLD) == (i % 4 == 0) for i, s in scores.items())
    odd = toxicity.score(make_docs(odd_texts).withColumn("score", F.lit("clash")), machine).collect()
    assert all(0 <= r["score"] < toxicity.THRESHOLD for r in odd)
    assert toxicity.score(docs.limit(0), machine).count() == 0


def test_one_class_or_no_rows_still_give_scores(make_docs):
    docs = make_docs(["a", "b"]).withColumn("toxic", F.lit(0))
    for labelled in (docs, docs.limit(0)):
        scores = [r["score"] for r in toxicity.score(docs, toxicity.train(toxicity.sampled(labelled))).collect()]
        assert all(0 <= s <= 0.5 for s in scores)
