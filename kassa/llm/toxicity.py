"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its distinct words and their beginnings, hashed to columns. Besides a
weight for each term, the machine learns a short vector for each, and the product of two vectors
weighs the pair: an insult that is harmless by itself can count together with the mention
of a group. Linear weights alone miss that.

The machine is fitted in one task on a bounded sample of labelled texts; scoring runs
wherever the texts are.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.tables import read, stored

THRESHOLD = 0.7
# One fold of this many is held out from training.
FOLDS, HELD_OUT = 3, 1

# Columns that terms are hashed to, and numbers in a term's vector.
COLUMNS = 1 << 18
FACTORS = 4
# Labelled texts of each class that the machine is fitted on, about; all, if there are fewer.
ROWS_PER_CLASS = 4_000
EPOCHS, BATCH_ROWS, RATE, SEED = 12, 64, 0.1, 7
# Pulls weights to zero, so that a long text's many ordinary words add up to little.
SHRINK = 2e-3
# A term takes part if the classes differ in it beyond chance: its chi-square statistic is at least this.
# Of a million terms that mean nothing, fewer than ten reach it.
MIN_CHI2 = 20.0
# Terms in this share of the texts or more take part anyway, as they may tell something in pairs only.
FREQUENT = 0.1
# Letters of a word's beginning, which stands for its other forms.
STEM = 5

_WORD = re.compile(r"[^\W_]+")


def text_columns(text: str | None) -> np.ndarray:
    """The distinct columns of a whole text's terms. A null text has none."""
    words = set(_WORD.findall((text or "").lower()))
    terms = {w.encode("utf-8", "replace") for w in words}
    terms |= {b"^" + w[:STEM].encode("utf-8", "replace") for w in words if len(w) >= STEM}
    return np.unique(np.fromiter((zlib.crc32(t) % COLUMNS for t in terms), np.int32, len(terms)))


class FactorizationMachine:
    """bias + the sum of weights + the sum of products of all pairs of vectors, as log odds."""

    def __init__(self, bias: float, weights: np.ndarray, vectors: np.ndarray) -> None:
        self.bias, self.weights, self.vectors = bias, weights, vectors

    def log_odds(self, columns: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One value a text; the columns of text k are those from starts[k] to starts[k + 1]."""
        text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        n = len(starts) - 1
        out = self.bias + np.bincount(text, self.weights[columns], n)
        for v in self.vectors.T:
            x = v[columns]
            out += 0.5 * (np.bincount(text, x, n) ** 2 - np.bincount(text, x * x, n))
        return out


def _telling(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Which columns occur more often in one class than chance explains, or in very many texts."""
    one, other = (np.bincount(np.concatenate([np.zeros(0, np.int32), *x]), minlength=COLUMNS).astype(float) for x in (
        [t for t, y in zip(texts, labels) if y == 1], [t for t, y in zip(texts, labels) if y != 1]))
    n, n_one = len(labels), float((labels == 1).sum())
    seen = one + other
    spread = np.maximum(seen * (n - seen) * n_one * (n - n_one), 1)
    return (n * (one * (n - n_one - other) - other * (n_one - one)) ** 2 / spread >= MIN_CHI2) | (seen >= max(FREQUENT * n, 1))


def fit(texts: list[np.ndarray], labels: np.ndarray) -> FactorizationMachine:
    """Fits by adaptive gradient steps with shrinkage, both classes weighing the same."""
    rng = np.random.default_rng(SEED)
    telling = _telling(texts, labels)
    texts = [t[telling[t]] for t in texts]
    weights, vectors = np.zeros(COLUMNS), rng.normal(0, 0.01, (COLUMNS, FACTORS))
    machine = FactorizationMachine(0.0, weights, vectors)
    if len(set(labels.tolist())) < 2:  # nothing to tell apart: every text gets the class that there is
        machine.bias = 0.0 if not len(labels) else 4.0 if labels[0] else -4.0
        vectors[:] = 0
        return machine
    share = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    past_bias, past_w, past_v = 1e-8, np.full(COLUMNS, 1e-8), np.full((COLUMNS, FACTORS), 1e-8)
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for k in range(0, len(order), BATCH_ROWS):
            rows = order[k : k + BATCH_ROWS]
            columns = np.concatenate([texts[i] for i in rows])
            sizes = np.array([len(texts[i]) for i in rows])
            starts = np.concatenate(([0], np.cumsum(sizes)))
            p = 1 / (1 + np.exp(-np.clip(machine.log_odds(columns, starts), -30, 30)))
            error = (p - labels[rows]) * share[rows] / len(rows)
            past_bias += error.sum() ** 2
            machine.bias -= RATE * error.sum() / np.sqrt(past_bias)
            each = np.repeat(error, sizes)
            used, where = np.unique(columns, return_inverse=True)
            step = np.bincount(where, each, len(used))
            past_w[used] += step**2
            rate = RATE / np.sqrt(past_w[used])
            moved = weights[used] - rate * step
            weights[used] = np.sign(moved) * np.maximum(np.abs(moved) - rate * SHRINK / len(rows), 0)
            text = np.repeat(np.arange(len(rows)), sizes)
            for f in range(FACTORS):
                x = vectors[columns, f]
                pull = each * (np.bincount(text, x, len(rows))[text] - x)
                step = np.bincount(where, pull, len(used))
                past_v[used, f] += step**2
                rate = RATE / np.sqrt(past_v[used, f]) / 4
                moved = vectors[used, f] - rate * step
                vectors[used, f] = np.sign(moved) * np.maximum(np.abs(moved) - rate * SHRINK / len(rows), 0)
    vectors[~telling] = 0
    return machine


def sampled(labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS, label: str = "toxic") -> DataFrame:
    """About rows_per_class rows of each label, 0 and 1; rows with others are left out.

    The sample follows a hash of doc_id, so it does not depend on how the table is stored.
    """
    known = labels.where(F.col(label).isin(0, 1))
    numbers = {int(r[0]): r[1] for r in known.groupBy(label).count().collect()}
    spread = F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    share = [min(1.0, rows_per_class / numbers.get(k, 1)) for k in range(2)]
    return known.where(spread < F.when(F.col(label) == 1, share[1]).otherwise(share[0]))


def train(sample: DataFrame, text: str = "text", label: str = "toxic") -> Broadcast:
    """A machine fitted on a bounded sample of labelled texts, in one task. Null texts are left out."""

    @F.pandas_udf("array<int>")
    def columns(texts: pd.Series) -> pd.Series:
        return pd.Series([text_columns(t) for t in texts], dtype=object)

    coded = stored(sample.where(F.col(text).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"), columns(text).alias("columns")), "toxicity-sample")

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "label": [], "columns": []}), *batches]).sort_values("doc_id")
        machine = fit([np.asarray(c, np.int32) for c in rows["columns"]], rows["label"].to_numpy(np.float64))
        numbers = np.column_stack([machine.weights, machine.vectors])
        used = np.flatnonzero(np.abs(numbers).sum(axis=1) > 0)
        yield pd.DataFrame({"column": [-1, *used], "numbers": [[machine.bias], *numbers[used].tolist()]})

    found = coded.repartition(1).mapInPandas(fitted, "column int, numbers array<double>").collect()  # COLUMNS + 1 rows at most
    numbers = np.zeros((COLUMNS, 1 + FACTORS))
    bias = 0.0
    for column, values in found:
        if column < 0:
            bias = values[0]
        else:
            numbers[column] = values
    machine = FactorizationMachine(bias, numbers[:, 0].copy(), numbers[:, 1:].copy())
    return sample.sparkSession.sparkContext.broadcast(machine)


def score(docs: DataFrame, machine: Broadcast, text: str = "text") -> DataFrame:
    """docs with score, the probability that a text is toxic; null and empty texts get one too."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        columns = [text_columns(t) for t in texts]
        starts = np.concatenate(([0], np.cumsum([len(c) for c in columns]))).astype(np.int64)
        odds = machine.value.log_odds(np.concatenate([*columns, np.zeros(0, np.int32)]), starts)
        return pd.Series(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

    return docs.withColumn("score", scores(F.col(text)))


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == HELD_OUT, F.lit(False))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document, by a machine that has not seen the labels of the held-out fold."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    labels = read(spark, source_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    machine = train(docs.join(F.broadcast(sampled(labels)), "doc_id"))  # ROWS_PER_CLASS bounds what is broadcast
    return score(docs, machine).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
