"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums up the hashes of a text's word shingles in 64 bits, so that
near copies differ in few of them. All pairs of fingerprints within a Hamming
distance are found by joining a binary trie with itself: pairs of nodes go down
together, the bits in which they differ add up, and a pair that has spent the
distance is dropped with everything below it.

For a cluster the trie is laid out once for each of distance + 1 blocks of bits.
Two fingerprints within the distance agree in at least one whole block, so in that
block's trie they share the top node, and each top node can be joined on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.components import connected_components
from kassa.llm.tables import read, stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
# Shingle hashes whose bits are counted at a time, and node pairs of the trie that go down at a time.
_BITS_AT_ONCE = 100_000
_PAIRS_AT_ONCE = 1_000_000
# Fingerprints joined by one task under one top node; larger nodes are dealt out as pairs of parts.
PART_ROWS = 50_000


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a whole text, 0 for one without words.

    A-Z count as a-z, words are runs of anything but ASCII white space, shingles count as often as
    they occur, and a text with fewer words is one shingle. A bit is set if over half the hashes have it.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    cuts = zip(starts[:n].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in cuts], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for k in range(0, n, _BITS_AT_ONCE):
        part = hashes[k : k + _BITS_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, keep: list[str], text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The keep columns and the fingerprint of each text as a (signed) long."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = np.array([text_fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return docs.select(*keep, fingerprints(F.col(text)).alias("fingerprint"))


def _blocks(distance: int) -> list[tuple[int, int]]:
    """(first bit, bits) of distance + 1 blocks that make up the 64 bits, counted from the highest."""
    cuts = [64 * k // (distance + 1) for k in range(distance + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _trie_links(keys: np.ndarray, tops: np.ndarray, sides: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within the distance, a batch at a time.

    keys are sorted within each top node (equal values in tops), so a node of the trie is a range.
    Where sides differ from 0 within a top node, only pairs of a row of side 1 and one of side 2 count.
    """
    new = np.flatnonzero(np.concatenate(([True], (tops[1:] != tops[:-1]) | (sides[1:] != sides[:-1]))))
    ends = np.append(new[1:], len(keys))
    first = np.flatnonzero((sides[new] == 1) & np.append((tops[new][1:] == tops[new][:-1]), False))
    alone = np.flatnonzero(sides[new] == 0)
    a, b = np.concatenate((alone, first)), np.concatenate((alone, first + 1))
    # A node pair: the two ranges, the bits that differ so far, and the depth.
    todo = [(new[a], ends[a], new[b], ends[b], np.zeros(len(a), np.int64), 0)]
    while todo:
        a0, a1, b0, b1, spent, depth = todo.pop()
        if len(a0) > _PAIRS_AT_ONCE:
            half = len(a0) // 2
            todo += [tuple(x[s] for x in (a0, a1, b0, b1, spent)) + (depth,) for s in (slice(half), slice(half, None))]
            continue
        small = (a1 - a0 == 1) & (b1 - b0 == 1)
        x, y = a0[small], b0[small]
        near = (x != y) & (np.bitwise_count(keys[x] ^ keys[y]) <= distance)
        if near.any():
            yield x[near], y[near]
        a0, a1, b0, b1, spent = (v[~small] for v in (a0, a1, b0, b1, spent))
        if not len(a0):
            continue
        if depth == 64:  # equal keys, which a table of distinct fingerprints has only across two parts
            continue
        bit = np.uint64(63 - depth)
        ones = np.concatenate(([0], np.cumsum((keys >> bit) & np.uint64(1)).astype(np.int64)))
        a_cut, b_cut = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = (a0 == b0) & (a1 == b1)
        children = [(a0, a_cut, b0, b_cut, spent), (a_cut, a1, b_cut, b1, spent), (a0, a_cut, b_cut, b1, spent + 1)]
        children.append(tuple(v[~same] for v in (a_cut, a1, b0, b_cut, spent + 1)))
        joined = [np.concatenate(v) for v in zip(*children)]
        fits = (joined[0] < joined[1]) & (joined[2] < joined[3]) & (joined[4] <= distance)
        # A node with itself and only one row has no pair.
        fits &= ~((joined[0] == joined[2]) & (joined[1] - joined[0] == 1) & (joined[3] - joined[2] == 1))
        todo.append(tuple(v[fits] for v in joined) + (depth + 1,))


def _forest(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of n rows the least row that the links connect it with."""
    root = np.arange(n)
    for x, y in links:
        while True:
            rx, ry = root[x], root[y]
            open_ = rx != ry
            if not open_.any():
                break
            x, y, rx, ry = x[open_], y[open_], rx[open_], ry[open_]
            np.minimum.at(root, np.maximum(rx, ry), np.minimum(rx, ry))
            while (root[root] != root).any():
                root = root[root]
    return root


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE, part_rows: int = PART_ROWS) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within the distance of each other, directly or by steps.

    prints has distinct fingerprints and a node for each. A task returns at most one edge for each
    row that it reads, not all pairs. A top node with more than part_rows fingerprints is cut in
    parts, and each pair of parts is joined by itself.
    """
    key = F.col("fingerprint")
    turned = [
        F.struct(
            F.lit(k).alias("block"),
            (F.shiftleft(key, at).bitwiseOR(F.shiftrightunsigned(key, 64 - at)) if at else key).alias("key"),
            F.lit(bits).alias("bits"),
        )
        for k, (at, bits) in enumerate(_blocks(distance))
    ]
    rows = prints.select("node", F.explode(F.array(*turned)).alias("t")).select(
        "node", "t.key", F.expr("shiftrightunsigned(t.key, 64 - t.bits) * 64 + t.block").alias("top")
    )
    large = rows.groupBy("top").count().where(F.col("count") > part_rows)
    large = large.select("top", F.ceil(F.col("count") / part_rows).cast("int").alias("parts"))
    dealt = rows.join(large, "top", "left").withColumn("part", F.pmod(F.xxhash64("key"), F.coalesce("parts", F.lit(1))).cast("int"))
    # Part i meets itself in cell (i, i) and part j in cell (i, j), i < j.
    cells = F.transform(
        F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1),
        lambda j: F.struct(
            F.least("part", j).alias("i"),
            F.greatest("part", j).alias("j"),
            F.when(j == F.col("part"), 0).when(F.col("part") < j, 1).otherwise(2).alias("side"),
        ),
    )
    dealt = dealt.select("node", "key", "top", F.explode(cells).alias("c")).select(
        "node", "key", "top", F.col("c.i").alias("i"), F.col("c.j").alias("j"), F.col("c.side").alias("side")
    )

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        cell = rows.groupby(["top", "i", "j"], sort=False).ngroup().to_numpy()
        keys, sides, nodes = rows["key"].to_numpy().view(np.uint64), rows["side"].to_numpy(), rows["node"].to_numpy()
        order = np.lexsort((keys, sides, cell))
        keys, sides, nodes, cell = keys[order], sides[order], nodes[order], cell[order]
        root = _forest(len(keys), _trie_links(keys, cell, sides, distance))
        linked = np.flatnonzero(root != np.arange(len(keys)))
        yield pd.DataFrame({"a": nodes[linked], "b": nodes[root[linked]]})

    kind = prints.schema["node"].dataType.simpleString()
    return dealt.repartition("top", "i", "j").mapInPandas(join, f"a {kind}, b {kind}")


def near_duplicates(
    docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """doc_id, fingerprint and component_id of each row of docs.

    Documents are in one component if a chain of fingerprints leads from one to the other, each within
    the distance of the next; component_id is the least doc_id in it. Equal fingerprints are one
    node, so copies cost nothing beyond their own row. Texts without words have fingerprint 0 and
    are linked like others. A row without doc_id gets the component of its fingerprint.
    """
    prints = stored(with_fingerprint(docs, ["doc_id"], text, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    members = connected_components(fingerprint_links(distinct.where(F.col("node").isNotNull()), distance))
    named = distinct.join(members, "node", "left").select(
        F.col("fingerprint").alias("of"), F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, prints["fingerprint"] == named["of"]).select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read(spark, source_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
