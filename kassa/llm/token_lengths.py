"""How many tokens texts have, for every context limit at once.

Texts are encoded and counted by length. Sums over all shorter and all longer texts turn this
histogram into a table that answers, for any limit, how many texts fit, how many tokens they
have, and how many tokens are left if longer texts are cut.
"""

from __future__ import annotations

import base64
import functools

import pandas as pd
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.llm.byte_bpe import SPLIT, load_ranks
from kassa.llm.tables import read, stored

# Lengths summed by one task; longer tables have more such blocks.
BLOCK_LENGTHS = 4096


@functools.lru_cache(maxsize=1)
def _encoding(rank_lines: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in rank_lines.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def length_histogram(docs: DataFrame, ranks: Broadcast, text: str = "text") -> DataFrame:
    """(n_tokens, n_docs): how many texts have each length. Null texts count as empty ones."""

    @F.pandas_udf("long")
    def lengths(texts: pd.Series) -> pd.Series:
        encoding = _encoding(ranks.value)
        return pd.Series([len(encoding.encode_ordinary(t or "")) for t in texts], dtype="int64")

    return docs.select(lengths(F.col(text)).alias("n_tokens")).groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))


def length_curve(histogram: DataFrame) -> DataFrame:
    """For each length that occurs, taken as a context limit, exact totals over all texts.

    n_docs and tokens: texts of just this length and what they hold; docs_within and tokens_within:
    texts that fit; docs_beyond: longer ones; tokens_cut: tokens left if those are cut at the limit;
    quantile: share of texts that fit. An empty histogram gives an empty table.
    """
    rows = stored(histogram, "length-histogram").select(
        "n_tokens", "n_docs", (F.col("n_tokens") * F.col("n_docs")).alias("tokens"), F.floor(F.col("n_tokens") / BLOCK_LENGTHS).alias("block")
    )
    blocks = rows.groupBy("block").agg(F.sum("n_docs").alias("block_docs"), F.sum("tokens").alias("block_tokens"))
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)  # one row a block
    shorter = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("block_docs").over(longer), F.lit(0)).alias("docs_after"),
        F.coalesce(F.sum("block_docs").over(shorter), F.lit(0)).alias("docs_before"),
        F.coalesce(F.sum("block_tokens").over(shorter), F.lit(0)).alias("tokens_before"),
    )
    up_to = Window.partitionBy("block").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("block").orderBy("n_tokens").rowsBetween(1, Window.unboundedFollowing)
    out = rows.join(blocks, "block").select(
        "n_tokens",
        "n_docs",
        "tokens",
        (F.sum("n_docs").over(up_to) + F.col("docs_before")).alias("docs_within"),
        (F.sum("tokens").over(up_to) + F.col("tokens_before")).alias("tokens_within"),
        (F.coalesce(F.sum("n_docs").over(after), F.lit(0)) + F.col("docs_after")).alias("docs_beyond"),
    )
    return out.withColumn("tokens_cut", F.col("tokens_within") + F.col("docs_beyond") * F.col("n_tokens")).withColumn(
        "quantile", F.col("docs_within") / (F.col("docs_within") + F.col("docs_beyond"))
    )


def tokens_at(curve: DataFrame, limit: int) -> DataFrame:
    """One row: docs_within, docs_beyond and tokens_cut for any limit, whether or not a text has that length."""
    below, beyond = F.col("n_tokens") <= limit, F.col("n_tokens") > limit
    sums = curve.agg(
        F.coalesce(F.sum(F.when(below, F.col("n_docs"))), F.lit(0)).alias("docs_within"),
        F.coalesce(F.sum(F.when(beyond, F.col("n_docs"))), F.lit(0)).alias("docs_beyond"),
        F.coalesce(F.sum(F.when(below, F.col("tokens"))), F.lit(0)).alias("tokens"),
    )
    return sums.select("docs_within", "docs_beyond", (F.col("tokens") + F.col("docs_beyond") * limit).alias("tokens_cut"))


def document_token_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """The length curve of all documents."""
    return length_curve(length_histogram(read(spark, source_dir, "documents"), load_ranks(spark)))
