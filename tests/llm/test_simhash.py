import random
import re

import xxhash
from pyspark.sql import functions as F

from kassa.llm import simhash
from kassa.llm.components import connected_components


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_count(odd_texts, words):
    for text in [*odd_texts, words(50, 1), "A b C", "É é E e x"]:
        assert simhash.text_fingerprint(text) == by_hand(text)


def components_by_hand(prints, distance):
    group = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, x in prints:
            for j, y in prints:
                if (x ^ y).bit_count() <= distance and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def test_trie_join_finds_all_links_whole_and_in_parts(spark):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for x in prints[:12]:  # chains whose ends are further apart than the distance
        for _ in range(6):
            for b in rng.sample(range(64), rng.randint(1, 5)):
                x ^= 1 << b
            prints.append(x)
    prints = list(enumerate(dict.fromkeys(prints)))
    signed = [(i, x - (1 << 64) if x >> 63 else x) for i, x in prints]
    table = spark.createDataFrame(signed, "node long, fingerprint long")
    expected = components_by_hand(prints, 4)
    for part_rows in (50_000, 3):
        members = connected_components(simhash.fingerprint_links(table, 4, part_rows))
        found = {i: i for i, _ in prints} | {r["node"]: r["component"] for r in members.collect()}
        assert found == expected


def test_copies_and_odd_rows_share_components(make_docs, odd_texts, words):
    long = words(400, 5)
    texts = [*odd_texts, long, long.replace(" ", "  ").upper(), long + " end", words(400, 6)]
    docs = make_docs(texts).withColumn("fingerprint", F.lit("clash"))
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert [found[i] for i in range(3)] == [0, 0, 0] and found[3] == found[7] == 3
    assert found[8] == found[9] == found[10] == 8 and found[11] == 11
    assert simhash.near_duplicates(make_docs(["x"]).limit(0)).count() == 0
