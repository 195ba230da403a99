"""Joins of facts to dimensions, with a size check before any broadcast.

A dimension side is broadcast only after an explicit count proves it
small (in rows and bytes). Beyond that bound a row-level join splits
off its hot keys: a sample of the fact side's key finds the few keys that
hold a large share of the rows, their dimension rows (a bounded set, one per
key) are broadcast to the hot fact rows, and only the remaining rows take the
shuffle join. So one branch or product holding a third of all sales never
lands in one shuffle partition. The fact side is never broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.sources.tables import stored

# Upper bounds of a broadcast dimension side: its rows, and the bytes of its values.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 100_000_000

# A key is hot when it holds at least this share of the sampled fact rows;
# so there are at most 1 / HOT_SHARE hot keys.
HOT_SHARE = 0.01
# Share of fact rows sampled to find hot keys, the seed of the sample, and the
# fewest sampled rows a hot key must have (so a tiny sample flags nothing).
HOT_SAMPLE_FRACTION = 0.001
HOT_SAMPLE_SEED = 17
HOT_MIN_SAMPLED = 10
# Dimension rows broadcast for the hot keys at most (keys are unique in dimensions).
HOT_DIM_MAX_ROWS = 100_000


def row_count_at_most(df: DataFrame, max_rows: int, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when df has at most max_rows rows and max_bytes of values; one partial sum per task is all that moves."""
    width = sum(
        (
            F.coalesce(F.octet_length(F.col(f.name).cast("string")), F.lit(0)) if isinstance(f.dataType, (T.StringType, T.ArrayType)) else F.lit(16)
            for f in df.schema.fields
        ),
        F.lit(0),
    )
    rows, size = df.agg(F.count(F.lit(1)), F.sum(width.cast("long"))).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def hot_keys(fact: DataFrame, key: str, share: float = HOT_SHARE, fraction: float | None = None) -> list:
    """Keys holding at least `share` of a sample of the fact rows (at most 1 / share keys)."""
    fraction = HOT_SAMPLE_FRACTION if fraction is None else fraction
    sample = fact.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=HOT_SAMPLE_SEED)
    counted = sample.groupBy(key).agg(F.count(F.lit(1)).alias("n")).persist()  # read twice, sampled once
    total = counted.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        counted.unpersist()
        return []
    limit = max(1, int(round(1 / share)))
    hot = counted.where(F.col("n") >= F.lit(max(share * total, HOT_MIN_SAMPLED)))
    rows = hot.orderBy(F.desc("n")).limit(limit).collect()
    counted.unpersist()
    return [r[key] for r in rows]


def skew_split_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    share: float = HOT_SHARE,
    fraction: float | None = None,
) -> DataFrame:
    """A shuffle join whose hot keys are joined by broadcast instead.

    Gives exactly the rows of fact.join(dim, key, how) for how in inner,
    left, left_semi and left_anti: a hot fact key can only match dimension
    rows of that key, and NULL keys stay with the shuffled rest.
    """
    hot = hot_keys(fact, key, share, fraction)
    if not hot:
        return fact.join(dim, key, how)
    hot_dim = dim.where(F.col(key).isin(hot))
    if not row_count_at_most(hot_dim, HOT_DIM_MAX_ROWS):
        return fact.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = fact.where(is_hot).join(F.broadcast(hot_dim), key, how)
    cold_part = fact.where(F.col(key).isNull() | ~is_hot).join(dim.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | list[str],
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
    split_hot_keys: bool = False,
) -> DataFrame:
    """Joins a dimension to a fact table.

    The dimension is broadcast when proven small. Otherwise the join is
    shuffled; with split_hot_keys (for facts that are raw rows rather than
    pre-aggregated groups) the hot keys are split off and broadcast.
    """
    if row_count_at_most(dim, max_rows):
        return fact.join(F.broadcast(dim), on=on, how=how)
    if split_hot_keys and isinstance(on, str) and how in ("inner", "left", "left_semi", "left_anti"):
        return skew_split_join(fact, dim, on, how)
    return fact.join(dim, on=on, how=how)


# Ids in one row of an id set, as ID_WORDS numbers of 64 bits, and the bytes of such a row.
ID_WORDS = 64
ID_BLOCK = 64 * ID_WORDS
ID_BLOCK_BYTES = 8 * ID_WORDS + 32


def _id_block() -> Column:
    return F.expr(f"shiftright(id, {ID_BLOCK.bit_length() - 1})")


def id_set(ids: DataFrame) -> DataFrame:
    """The whole numbers in ids as one bit each: id_block and the 64-bit words of its ID_BLOCK neighbouring numbers."""
    words = ids.where("id is not null").groupBy(_id_block().alias("id_block"), F.expr(f"cast(pmod(id, {ID_BLOCK}) div 64 as int)").alias("word"))
    words = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(id, 64) as int))")).alias("bits"))
    by_word = words.groupBy("id_block").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("w"))
    every = F.transform(F.sequence(F.lit(0), F.lit(ID_WORDS - 1)), lambda i: F.coalesce(F.try_element_at("w", i), F.lit(0).cast("long")))
    return by_word.select("id_block", every.alias("words"))


def join_ids(rows: DataFrame, ids: DataFrame, how: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """rows whose id is among ids (left_semi) or not (left_anti), without moving the rows if that can be helped.

    Ids too many to be broadcast as they are still fit as a set of bits, unless they lie very far
    apart. Only then both sides are shuffled.
    """
    if row_count_at_most(ids, max_rows):
        return rows.join(F.broadcast(ids), "id", how)
    known = stored(id_set(ids), "id-set")
    if known.count() * ID_BLOCK_BYTES > BROADCAST_MAX_BYTES:
        return rows.join(ids, "id", how)
    placed = rows.withColumn("id_block", _id_block())
    found = F.expr(f"getbit(words[cast(pmod(id, {ID_BLOCK}) div 64 as int)], cast(pmod(id, 64) as int)) = 1")
    joined = placed.join(F.broadcast(known), "id_block", "left")
    found = F.coalesce(found, F.lit(False))
    return joined.where(found if how == "left_semi" else ~found).select(*rows.columns)
