import re

import pytest

from kassa.llm import decontamination
from kassa.llm.decontamination import build_index, find_phrases


def tokens(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items):
    doc, hit, found = tokens(text), set(), set()
    for item_id, item in items:
        item = tokens(item)
        for k in range(max(1, len(item) - 12) if item else 0):
            window = item[k : k + 13]
            for at in range(len(doc) - len(window) + 1):
                if doc[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item_id))
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("phrase_chars", [decontamination.PHRASE_CHARS, 100])
def test_hits_match_a_plain_search(spark, make_docs, odd_texts, words, monkeypatch, phrase_chars):
    """Also when the items take several blocks."""
    monkeypatch.setattr(decontamination, "PHRASE_CHARS", phrase_chars)
    a, b = words(40, 1), words(13, 2)
    items = [(1, a), (2, b), (10, "two THREE"), (11, None), (12, "..."), (2, b), (13, "no such words here")]
    texts = odd_texts[:5] + ["one two three " * 50, f"{words(30, 3)} {a} {words(9, 4)}", b.replace(" ", ", ").upper()]
    texts += [f"{a} {b}", " ".join(a.split()[5:17]), " ".join(a.split()[5:18]), b[: len(b) // 2], b[len(b) // 2 :], words(300, 5) + " " + b]
    table = spark.createDataFrame(items, "item_id int, text string")
    rows = decontamination.judge(make_docs(texts), table).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows} == {i: by_hand(t, items) for i, t in enumerate(texts)}
    for r in rows:
        ends = [(s["begin"], s["end"]) for s in r["spans"]]
        assert all(end < begin for (_, end), (begin, _) in zip(ends, ends[1:]))
    verdicts = {r["doc_id"]: r["contaminated"] for r in rows}
    assert verdicts[6] and verdicts[7] and not verdicts[13]


def test_slop_allows_words_out_of_place(spark, make_docs):
    index = build_index(make_docs(["the red old fox ran", "red fox", "fox and then at last red"]))
    phrases = spark.createDataFrame([(7, "red fox")], "item_id int, text string")
    near = {slop: {r["doc_id"] for r in find_phrases(index, phrases, slop=slop).collect() if r["items"]} for slop in (0, 1)}
    assert near == {0: {1}, 1: {0, 1}}


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "item_id int, text string")
    assert [r["n_hit"] for r in decontamination.judge(make_docs(["a b"]), none).collect()] == [0]
    assert decontamination.judge(make_docs(["a"]).limit(0), none).count() == 0
