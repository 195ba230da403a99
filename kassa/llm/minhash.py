"""Near-duplicate documents by MinHash, checked batch by batch with Bayesian bounds and then exactly.

Two texts are near duplicates if their sets of word shingles overlap enough (Jaccard similarity). Each set
gets a signature of least hashes, in which two sets agree about as often as they are similar:

1. Equal sets are one node, so copies cost nothing beyond their own row.
2. Nodes whose signatures agree in a whole band are candidates. Most bands stand alone, and many pairs meet
   in the same company in several; each such company is looked at once.
3. Candidates are compared a batch of hashes at a time. After each batch, the share of agreements gives the
   posterior probability that the pair is similar enough, and the pair is dropped once that falls below MISS.
4. What survives forms clusters. Only their texts are read again, and their full sets are compared.

Within a group, every node that is reached is compared with those not reached yet. So a dense group takes
little more than one comparison each, no pairs are listed, and no link between different texts is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.components import connected_components
from kassa.llm.tables import read, stored
from kassa.operators.joins import join_dimension

SHINGLE_WORDS = 2
SIMILARITY_PERCENT = 80
# Two sets of similarity 0.8 agree in none of 28 bands of 5 hashes once in 68,000 cases.
BANDS, BAND_ROWS = 28, 5
HASHES = BANDS * BAND_ROWS
# Hashes compared at a time, and the probability of similarity below which a pair is dropped.
BATCH, MISS = 20, 1e-4

CHARS_AT_ONCE = 4_000_000
# Signatures of one company, and shingles of one cluster, that one task compares; larger groups are dealt out as pairs of parts.
PART_ROWS = 10_000
PART_SHINGLES = 4_000_000
PAIRS_AT_ONCE = 200_000

_RANDOM = np.random.default_rng(13)
_ODD = _RANDOM.integers(1 << 62, 1 << 63, SHINGLE_WORDS + 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _RANDOM.integers(1 << 30, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, HASHES, dtype=np.uint32)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def _mix(x: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct shingles of each whole text as sorted hashes.

    A-Z count as a-z, and words are runs of anything but ASCII white space. A text with fewer words than a
    shingle is one shingle; one without words, or null, has none.
    """
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join([b"", *parts, b""]), np.uint8)
    inside = ~_SPACE[data]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[inside]])])
    coded = words.dictionary_encode()
    names = np.array([*coded.dictionary.to_pylist(), None], dtype=object)[:-1]
    hashes = pd.util.hash_array(names, categorize=False)[coded.indices.to_numpy()] if len(starts) else np.zeros(0, np.uint64)
    first = np.searchsorted(starts, np.cumsum([1, *(len(p) + 1 for p in parts)]))
    n = max(0, len(hashes) - SHINGLE_WORDS + 1)
    shingles = _mix(sum((hashes[k : n + k] * _ODD[k] for k in range(SHINGLE_WORDS)), np.zeros(n, np.uint64)))
    out = []
    for a, b in zip(first, first[1:]):
        if b - a >= SHINGLE_WORDS:
            out.append(np.unique(shingles[a : b - SHINGLE_WORDS + 1]))
        else:
            whole = np.append(hashes[a:b], np.uint64(1)) * np.append(_ODD[: b - a], _ODD[-1])
            out.append(_mix(whole.sum(keepdims=True)) if b > a else whole[:0])
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The least of each of HASHES hashes over each set (none empty), shortened to 16 bits."""
    codes = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    least = [np.minimum.reduceat(codes * f + s, starts) for f, s in zip(_FACTORS, _SHIFTS)]
    return np.stack(least, axis=1).astype("<u2")


def with_signature(docs: DataFrame, text: str = "text", with_set: bool = False) -> DataFrame:
    """doc_id, n_shingles, set_id (a hash of the whole set) and signature of each text, and its shingles if with_set.

    Texts without words have neither set_id nor signature.
    """

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b for b in batches if len(b)):
            sizes = batch["text"].str.len().fillna(0).to_numpy(np.int64)
            for _, part in batch.groupby(np.cumsum(sizes) // CHARS_AT_ONCE):
                sets = shingle_sets(part["text"].tolist())
                full = np.flatnonzero([len(s) > 0 for s in sets])
                ids, signs, bodies = (np.full(len(sets), None, object) for _ in range(3))
                if len(full):
                    found = signatures([sets[k] for k in full])
                    for k, sign in zip(full, found):
                        ids[k] = int(_mix(sets[k] * _ODD[0]).sum(dtype=np.uint64).view(np.int64))
                        signs[k] = sign.tobytes()
                        bodies[k] = sets[k].tobytes() if with_set else None
                out = {"doc_id": part["doc_id"].to_numpy(), "n_shingles": [len(s) for s in sets], "set_id": pd.array(ids, "Int64"), "signature": signs}
                yield pd.DataFrame(out | ({"shingles": bodies} if with_set else {}))

    columns = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_id long, signature binary"
    return docs.select("doc_id", F.col(text).alias("text")).mapInPandas(coded, columns + (", shingles binary" if with_set else ""))


def least_agreements(similarity: float, miss: float = MISS) -> list[int]:
    """After each batch, the least number of agreeing hashes with which a pair can still be as similar as that.

    With every similarity equally likely at first, m agreements in n hashes leave a probability of at least
    `similarity` that equals the chance of at most m successes in n + 1 trials.
    """
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        out.append(m)
    return out


def _able(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes can be similar enough at all."""
    return 100 * np.minimum(a, b) >= SIMILARITY_PERCENT * np.maximum(a, b)


class _Candidates:
    """Rows of a task whose signatures, and full sets if there are any, are compared pair by pair."""

    def __init__(self, rows: pd.DataFrame) -> None:
        self.sizes = rows["n_shingles"].to_numpy(np.int64)
        self.signs = np.frombuffer(b"".join(rows["signature"]), "<u2").reshape(len(rows), HASHES)
        self.sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]] if "shingles" in rows else None
        self.least = least_agreements(SIMILARITY_PERCENT / 100)

    def near(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        out = np.zeros(len(x), bool)
        for k in range(0, len(x), PAIRS_AT_ONCE):
            part = slice(k, k + PAIRS_AT_ONCE)
            out[part] = self._near(x[part], y[part])
        return out

    def _near(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        left = np.flatnonzero(_able(self.sizes[x], self.sizes[y]))
        agree = np.zeros(len(x), np.int64)
        for k, least in enumerate(self.least):
            batch = slice(k * BATCH, (k + 1) * BATCH)
            agree[left] += (self.signs[x[left], batch] == self.signs[y[left], batch]).sum(axis=1)
            left = left[agree[left] >= least]
        out = np.zeros(len(x), bool)
        if self.sets is not None:
            left = [k for k in left if x[k] == y[k] or self._similar(self.sets[x[k]], self.sets[y[k]])]
        out[left] = True
        return out

    @staticmethod
    def _similar(a: np.ndarray, b: np.ndarray) -> bool:
        both = np.sort(np.concatenate((a, b)))
        common = np.count_nonzero(both[1:] == both[:-1])
        return 100 * common >= SIMILARITY_PERCENT * (len(both) - common)


def _forest(group: np.ndarray, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that connect all near rows of each group, one pair for a row at most. group is sorted."""
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    sizes = np.diff(np.append(starts, len(group)))
    everyone, first = np.arange(len(group)), np.repeat(starts, sizes)
    close = near(everyone, first)
    linked = close & (first != everyone)
    yield everyone[linked], first[linked]
    apart = np.add.reduceat(~close, starts) > 0
    for start, size in zip(starts[apart & (sizes > 2)], sizes[apart & (sizes > 2)]):
        own = np.arange(start, start + size)
        todo, left = own[close[own]].tolist(), own[~close[own]]
        while len(left):
            if not todo:
                todo, left = [left[0]], left[1:]
            x = todo.pop()
            found = near(left, np.full(len(left), x))
            yield left[found], np.full(found.sum(), x)
            todo += left[found].tolist()
            left = left[~found]


def _linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parts = [b for b in batches if len(b)]
    if not parts:
        return
    rows = pd.concat(parts, ignore_index=True)
    group = rows.groupby(["key", "i", "j"], sort=False).ngroup().to_numpy()
    order = np.argsort(group, kind="stable")
    rows, nodes = rows.iloc[order], rows["set_id"].to_numpy()[order]
    for x, y in _forest(group[order], _Candidates(rows).near):
        if len(x):
            yield pd.DataFrame({"a": nodes[x], "b": nodes[y]})


def _links(rows: DataFrame, parts: Column) -> DataFrame:
    """Edges (a, b) that connect all near set_ids with the same key. A key in several parts has its parts compared two by two."""
    part = F.pmod(F.xxhash64("set_id"), parts).cast("int")
    cells = F.transform(F.sequence(F.lit(0), parts - 1), lambda j: F.struct(F.least(part, j).alias("i"), F.greatest(part, j).alias("j")))
    carried = [c for c in ("n_shingles", "signature", "shingles") if c in rows.columns]
    dealt = rows.select("key", "set_id", *carried, F.explode(cells).alias("cell")).select("key", "cell.*", "set_id", *carried)
    return dealt.repartition("key", "i", "j").mapInPandas(_linked, "a long, b long")


def candidate_clusters(sets: DataFrame) -> DataFrame:
    """(node, component) for the sets that bands and signatures link to others. sets has distinct set_ids and their signatures."""
    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(k, F.substring("signature", 2 * BAND_ROWS * k + 1, F.lit(2 * BAND_ROWS)))))
    bands = sets.select("set_id", band.alias("band"))
    company = bands.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("x"), F.bit_xor(F.xxhash64("set_id", F.lit(1))).alias("y")
    )
    met = stored(company.where("n > 1").groupBy("n", "x", "y").agg(F.min("band").alias("band")).select("band", "n"), "minhash-bands")
    members = join_dimension(bands, met, "band").select(F.col("band").alias("key"), "set_id", "n")
    rows = members.join(sets.select("set_id", "n_shingles", "signature"), "set_id")
    return connected_components(_links(rows, F.ceil(F.col("n") / PART_ROWS).cast("int")))


def near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id of each row of docs.

    Documents are in one component if a chain of links leads from one to the other, each between sets of
    shingles with a Jaccard similarity of SIMILARITY_PERCENT % or more; component_id is the least doc_id in it.
    Null texts and those without words are linked with nothing. A row without doc_id gets the component
    of its text, which is null if no copy or near copy has a doc_id.
    """
    prints = stored(with_signature(docs, text), "minhash-signatures")
    sets = prints.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")
    )
    sets = stored(sets, "minhash-sets")
    clusters = stored(candidate_clusters(sets.where("first_id is not null")), "minhash-clusters")
    wanted = sets.join(clusters, F.col("set_id") == F.col("node")).select(F.col("first_id").alias("doc_id")).distinct()
    again = with_signature(join_dimension(docs.select("doc_id", text), stored(wanted, "minhash-wanted"), "doc_id", "left_semi"), text, with_set=True)
    full = clusters.join(again.dropDuplicates(["set_id"]), F.col("set_id") == F.col("node")).withColumnRenamed("component", "key")
    sizes = clusters.join(sets, F.col("set_id") == F.col("node")).groupBy(F.col("component").alias("key")).agg(F.sum("n_shingles").alias("total"))
    links = _links(full.join(sizes, "key"), F.ceil(F.col("total") / PART_SHINGLES).cast("int"))

    members = sets.select("set_id", "first_id").join(connected_components(links), F.col("set_id") == F.col("node"), "left")
    members = stored(members.select("set_id", "first_id", F.coalesce("component", "set_id").alias("component")), "minhash-members")
    least = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(least, "component").select("set_id", "component_id")
    out = prints.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
    return out.select("doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate component of every document, and whether it is the one to keep."""
    found = near_duplicates(read(spark, source_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
