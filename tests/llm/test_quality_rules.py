import os
import re
from collections import Counter

import numpy as np

from kassa.llm import quality_rules
from kassa.llm.tables import stored


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    times, covered = Counter(windows), set()
    for k, w in enumerate(windows):
        if times[w] > 1:
            covered |= {k, k + 1, k + 2}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_statistics_match_a_plain_count(make_docs, odd_texts, words):
    texts = odd_texts + ["a b c a b c", "x\nx\n\n x\ny", "## a|b <c>\x0b$5", "a a a a", words(500, 1), "\u00a0a\u2003b"]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = quality_rules.text_statistics(make_docs(texts), ["doc_id"]).collect()
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in rows} == {i: by_hand(t) for i, t in enumerate(texts)}


def test_outliers_of_a_group_go_and_ordinary_texts_stay(make_docs, words):
    ordinary = [words(80 + 3 * i, i) for i in range(150)]
    strange = [" ".join(w + "$$$###" for w in words(120, 900 + i).split()) for i in range(5)]
    rows = {r["doc_id"]: r for r in quality_rules.judge(make_docs(ordinary + strange)).collect()}
    assert all(rows[i]["kept"] for i in range(150))
    assert not any(rows[i]["kept"] or rows[i]["base_failed"] for i in range(150, 155))


def test_distances_match_a_plain_computation(make_docs, words):
    docs = make_docs([words(60 + 2 * i, i) + " #" * (i % 7) + "\nsame line" * (i % 4) for i in range(130)])
    stats = stored(quality_rules.text_statistics(docs, ["doc_id", "lang", "source"]), "statistics")
    rows = quality_rules.robust_distances(stats, ["lang", "source"]).orderBy("doc_id").collect()
    x = np.array(
        [
            [np.log(r["n_words"]), np.log(r["word_chars"] / r["n_words"]), np.sqrt(r["n_symbols"] / r["n_words"]),
             r["n_dup_lines"] / r["n_lines"], r["n_repeat_words"] / r["n_words"]]
            for r in rows
        ]
    )
    least = np.array(quality_rules.LEAST_VARIANCE)
    low, centre, high = np.percentile(x, [25, 50, 75], axis=0, method="inverted_cdf")
    spread = np.diag(np.maximum(((high - low) / 1.349) ** 2, least))
    for step in range(quality_rules.STEPS + 1):
        distance2 = np.einsum("ni,ij,nj->n", x - centre, np.linalg.inv(spread), x - centre)
        core = x[distance2 <= np.percentile(distance2, 75, method="inverted_cdf")]
        centre, spread = core.mean(axis=0), np.cov(core.T, bias=True) * quality_rules.CORE_FACTOR
        np.fill_diagonal(spread, np.maximum(np.diag(spread), least))
    assert np.allclose([r["distance2"] for r in rows], distance2)


def test_small_groups_are_judged_by_the_next_wider_one(spark, make_docs, words):
    """By their language if that has enough texts, else by all texts."""
    strange = " ".join(w + "$$$###" for w in words(120, 900).split())
    small = [(500, words(90, 500), "en", "forum"), (501, strange, "en", "forum"), (502, words(95, 502), "de", None), (503, strange, "de", None)]
    docs = make_docs([words(80 + 3 * i, i) for i in range(120)]).select("doc_id", "text", "lang", "source")
    rows = {r["doc_id"]: r for r in quality_rules.judge(docs.union(spark.createDataFrame(small, docs.schema))).collect()}
    assert len(rows) == 124 and all(r["distance2"] is not None for r in rows.values())
    assert {i for i, r in rows.items() if not r["kept"]} == {501, 503}


def test_verdicts_agree_with_labels_that_no_limit_was_fitted_to(spark):
    """Of the labelled texts that pass the fixed limits, all poor ones are outliers and no good one is."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null").select("doc_id", "quality")
    judged = quality_rules.quality_verdicts(spark, folder).where("not base_failed").join(labels, "doc_id")
    kept = {(r["quality"], r["kept"]): r["count"] for r in judged.groupBy("quality", "kept").count().collect()}
    assert set(kept) == {(0, False), (1, True)}


def test_empty_table_and_null_groups(spark, make_docs, words):
    assert quality_rules.judge(make_docs([]).limit(0)).count() == 0
    docs = spark.createDataFrame([(1, words(60, 1), None, None), (2, None, None, None)], "doc_id long, text string, lang string, source string")
    assert {r["doc_id"]: r["kept"] for r in quality_rules.judge(docs).collect()} == {1: True, 2: False}
