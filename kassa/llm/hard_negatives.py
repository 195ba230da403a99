"""Hard negatives for training embeddings: rows of another label that score almost as high as a true partner.

Every vector is turned by one fixed rotation and kept as its signs, one bit a number, with two
lengths: how far the vector reaches along its own code (the alignment), and what is left across it. A
popcount per bit plane of the query gives the product of query and code. By the Cauchy-Schwarz inequality
the part across the code adds no more than the product of what both have across it, so the score lies in an
interval that holds for certain. Rows whose interval misses what is asked for are dropped unseen;
all others are scored exactly, in whole numbers.

The anchors are searched a block at a time: a block of bounded size is broadcast, and each task
keeps its own best partners, so vectors are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.tables import stored
from kassa.operators.ranking import top_k_per_group
from kassa.sources.tables import shared_dir

# Components become whole numbers of 1 / SCALE.
SCALE = 256
PARTNERS = 5
# A negative scores at least this percentage of the positive, and at most as much.
LEAST_PERCENT = 80
# Numbers in the vectors of one block of anchors, about (8 bytes each).
BLOCK_NUMBERS = 2_000_000
# Bits that an anchor's turned numbers are rounded to.
PLANES = 8
SEED = 11


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(SEED).normal(size=(size, size)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def encode(vectors: DataFrame, size: int, vector: str = "embedding") -> DataFrame:
    """vectors with whole, their numbers floor(SCALE * x) as bytes, their code, its alignment and the length across it.

    size is the length of the longest vector; shorter ones count as ending in zeros.
    """

    @F.pandas_udf("whole binary, code binary, along double, across double")
    def coded(rows: pd.Series) -> pd.DataFrame:
        numbers = np.zeros((len(rows), size))
        for k, x in enumerate(rows):
            numbers[k, : len(x)] = x
        numbers = np.floor(SCALE * numbers)
        turned = numbers @ _rotation(size)
        along = np.abs(turned).sum(axis=1) / math.sqrt(size or 1)
        across = np.sqrt(np.maximum((numbers**2).sum(axis=1) - along**2, 0))
        whole, code = numbers.astype("<i8"), _packed(turned > 0)
        return pd.DataFrame({"whole": [x.tobytes() for x in whole], "code": [x.tobytes() for x in code], "along": along, "across": across})

    return vectors.withColumn("__coded", coded(F.col(vector))).select("*", "__coded.*").drop("__coded", vector)


class _Anchor:
    """One query vector: its whole numbers, its bit planes, and the best partners found so far in each window of scores."""

    def __init__(self, row: int, label: int, whole: bytes, rotation: np.ndarray, windows: list[tuple[float, float]]) -> None:
        self.row, self.label, self.numbers = row, label, np.frombuffer(whole, "<i8").astype(float)
        turned = self.numbers @ rotation
        self.low = turned.min(initial=0.0)
        self.step = (turned.max(initial=0.0) - self.low) / (2**PLANES - 1) or 1.0
        rounded = np.rint((turned - self.low) / self.step).astype(np.int64)
        self.planes = _packed((rounded >> np.arange(PLANES)[:, None] & 1).astype(bool))
        self.total = self.low * len(turned) + self.step * rounded.sum()
        # What rounding can change in the product with a code, and the squared length.
        self.error = np.abs(turned - self.low - self.step * rounded).sum() / math.sqrt(len(turned) or 1)
        self.length2 = float((self.numbers**2).sum())
        none = np.zeros(0, np.int64)
        self.best = {window: (none, none, none) for window in windows}

    def bounds(self, codes: np.ndarray, along: np.ndarray, across: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Between which values the score of each row lies, from its code alone."""
        ones = self.low * np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
        for k, plane in enumerate(self.planes):
            ones = ones + self.step * 2**k * np.bitwise_count(codes & plane).sum(axis=1, dtype=np.int64)
        product = (2 * ones - self.total) / math.sqrt(len(self.numbers) or 1)
        rest = np.sqrt(np.maximum(self.length2 - np.maximum(np.abs(product) - self.error, 0) ** 2, 0))
        reach = rest * across + self.error * along + 1
        return product * along - reach, product * along + reach

    def search(self, rows: np.ndarray, ids: np.ndarray, whole: np.ndarray, low: np.ndarray, high: np.ndarray, partners: int) -> None:
        """Updates the best partners with those among the given rows; equal scores go by id."""
        for (least, most), (scores, old_ids, old_rows) in self.best.items():
            floor = max(least, scores.min()) if len(scores) == partners else least
            left = np.flatnonzero((high >= floor) & (low <= most) & (rows != self.row))  # an anchor is no partner of itself
            found = (whole[left] @ self.numbers).astype(np.int64)
            fits = (found >= floor) & (found <= most)
            left, found = left[fits], found[fits]
            if len(found) > partners:
                good = found >= np.partition(found, -partners)[-partners]
                left, found = left[good], found[good]
            merged = np.concatenate((scores, found)), np.concatenate((old_ids, ids[left])), np.concatenate((old_rows, rows[left]))
            order = np.lexsort((merged[2], merged[1], -merged[0]))[:partners]
            self.best[least, most] = tuple(x[order] for x in merged)


def _best_partners(rows: DataFrame, anchors: list, size: int, partners: int, same: bool) -> DataFrame:
    """(anchor, most, score, partner_id, partner): the best partners of each anchor in each of its windows.

    anchors are (row, label, whole, windows), of a bounded number; partners have the anchor's label if same, else another.
    """
    sent = rows.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rotation = _rotation(size)
        queries = [_Anchor(row, label, whole, rotation, windows) for row, label, whole, windows in sent.value]
        for part in (b for b in batches if len(b)):
            labels, numbers, ids = part["label"].to_numpy(), part["row"].to_numpy(), part["vec_id"].to_numpy()
            whole = np.frombuffer(b"".join(part["whole"]), "<i8").reshape(len(part), size).astype(float)
            codes = np.frombuffer(b"".join(part["code"]), "<u8").reshape(len(part), -1)
            along, across = part["along"].to_numpy(), part["across"].to_numpy()
            for label in {q.label for q in queries}:
                mine = np.flatnonzero(labels == label if same else labels != label)
                some = [x[mine] for x in (numbers, ids, whole, codes, along, across)]
                for q in (q for q in queries if q.label == label):
                    q.search(*some[:3], *q.bounds(*some[3:]), partners)
        for q in queries:
            for (_, most), (scores, ids, numbers) in q.best.items():
                if len(scores):
                    yield pd.DataFrame({"anchor": q.row, "most": most, "score": scores, "partner_id": ids, "partner": numbers})

    found = rows.mapInPandas(search, "anchor long, most double, score long, partner_id long, partner long")
    best = top_k_per_group(found, ["anchor", "most"], "score", ["partner_id", "partner"], partners)
    out = stored(best, "best-partners")
    sent.unpersist()
    return out


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, vector: str = "embedding", partners: int = PARTNERS, least_percent: int = LEAST_PERCENT
) -> DataFrame:
    """For each anchor and each of its positives, the negatives that are hardest to tell from that positive.

    vectors has vec_id, label and the vector; a row's score is the product of its whole numbers with the
    anchor's. An anchor's positives are its best other rows of the same label; the negatives of a pair are
    the best rows of other labels that score between least_percent % of the positive and the positive itself.
    Higher scores come first, then smaller ids. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score; there are fewer rows where fewer fit, and none below a score of 0.

    Rows without vec_id, label or vector, or with a null or non-finite number, take no part. Rows that
    repeat, with their vec_id or without, are rows of their own. Scores are exact up to 2^53.
    """
    x = F.col(vector)
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & ~odd)
    size = whole.agg(F.max(F.size(x))).first()[0] or 0
    named = whole.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), x.alias("__vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = stored(encode(named, size, "__vector").withColumn("row", F.monotonically_increasing_id()), "vector-codes")

    anchors = rows.where("is_anchor")
    blocks = math.ceil(anchors.count() * max(size, 1) / BLOCK_NUMBERS)
    path = shared_dir(vectors.sparkSession, "hard-negatives")
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    vectors.sparkSession.createDataFrame([], columns).write.parquet(path)
    for k in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == k).select("row", "label", "whole", "vec_id").collect()
        anyone = [(-math.inf, math.inf)]
        positives = _best_partners(rows, [(a["row"], a["label"], a["whole"], anyone) for a in block], size, partners, True)
        windows: dict[int, list[tuple[float, float]]] = {}
        for anchor, score in positives.where("score >= 0").select("anchor", "score").distinct().collect():
            windows.setdefault(anchor, []).append((math.ceil(least_percent * score / 100), score))
        asked = [(a["row"], a["label"], a["whole"], windows[a["row"]]) for a in block if a["row"] in windows]
        negatives = _best_partners(rows, asked, size, partners, False)
        pairs = positives.select("anchor", F.col("partner_id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("score").cast("double").alias("most"))
        names = anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
        found = negatives.join(pairs, ["anchor", "most"]).join(names, "anchor")
        found.select(
            "anchor_id", "positive_id", "rank", F.col("partner_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(path)
    return vectors.sparkSession.read.schema(columns).parquet(path)
