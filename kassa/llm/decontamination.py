"""Benchmark passages in documents, found by a distributed positional inverted index.

The index keeps, for every block of documents, where each term stands. A phrase is
looked up from its rarest term: that term's places, shifted by its offset in the
phrase, are the candidates, and each further term's list thins them out. With slop 0
all terms must stand in their place (exact phrases); a larger slop lets each stand up
to so many words away from it (proximity).

Blocks are searched where they lie, so documents are never shuffled. The index is
stored once and serves any number of phrases.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.tables import read, stored

WINDOW_WORDS = 13
# A document is contaminated if at least one word in this many lies in a benchmark passage.
WORDS_PER_HIT = 20

# Text in one block of the index, and text of phrases in one broadcast (more phrases are searched one broadcast after the other).
BLOCK_CHARS = 2_000_000
PHRASE_CHARS = 4_000_000
# Candidate places that are looked at together.
PLACES_AT_ONCE = 250_000

# Words are runs of ASCII letters and digits and all characters beyond ASCII; A-Z count as a-z.
_WORD_BYTES = np.zeros(256, np.uint8)
_WORD_BYTES[48:58] = np.arange(48, 58)
_WORD_BYTES[65:91] = _WORD_BYTES[97:123] = np.arange(97, 123)
_WORD_BYTES[128:] = np.arange(128, 256)


def tokens(texts: list[str | None]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Of all words in order: the number of each one's term, and the terms. Then the words before each text, and in all."""
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    data = _WORD_BYTES[np.frombuffer(b"\0".join([b"", *parts, b""]), np.uint8)]
    inside = data != 0
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    coded = words.dictionary_encode()
    text_starts = np.concatenate(([0], np.cumsum([len(p) + 1 for p in parts])))
    return coded.indices.to_numpy(), coded.dictionary, np.searchsorted(starts, text_starts)


def build_index(docs: DataFrame, text: str = "text") -> DataFrame:
    """The positional index of whole texts: one row for each block of documents.

    A row holds a name for the block, doc_ids, where each document begins, and for each term its places, counted through
    the block with one place left free between documents. Null texts have no words.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["text"].str.len().fillna(0).to_numpy(np.int64)
            for _, block in batch.groupby(np.cumsum(sizes) // BLOCK_CHARS):
                terms, names, first = tokens(block["text"].tolist())
                places = np.arange(len(terms)) + np.repeat(np.arange(len(block)), np.diff(first))
                counts = np.bincount(terms, minlength=len(names))
                yield pd.DataFrame(
                    {
                        "block": uuid.uuid4().hex,
                        "doc_ids": [block["doc_id"].tolist()],
                        "first": [first.astype("<i4").tobytes()],
                        "terms": [b"\0".join(names.to_pylist())],
                        "counts": [counts.astype("<i4").tobytes()],
                        "places": [places[np.argsort(terms, kind="stable")].astype("<i4").tobytes()],
                    }
                )

    columns = f"block string, doc_ids array<{id_type}>, first binary, terms binary, counts binary, places binary"
    return docs.select("doc_id", F.col(text).alias("text")).mapInPandas(blocks, columns)


def _phrases(items: list[tuple[str | None, str | None]], window: int) -> dict:
    """The distinct windows of the items: their terms as rows of numbers (-1 beyond short ones), and whose they are."""
    terms, names, first = tokens([text for _, text in items])
    rows, owners = {}, []
    for k in range(len(items)):
        own = terms[first[k] : first[k + 1]]
        for at in range(max(1, len(own) - window + 1) if len(own) else 0):
            cut = own[at : at + window]
            row = rows.setdefault(tuple(cut.tolist()) + (-1,) * (window - len(cut)), len(rows))
            owners.append((row, k))
    return {
        "terms": names.to_pylist(),
        "windows": np.array(list(rows), np.int64).reshape(-1, window),
        "owners": np.array(sorted(owners), np.int64).reshape(-1, 2),
        "ids": [None if i is None else str(i) for i, _ in items],
    }


def _phrase_blocks(items: DataFrame, window: int) -> Iterator[dict]:
    """The windows of all items, in blocks of at most PHRASE_CHARS of text or one item each, of which only one is held at a time.

    An item with fewer words than a window is one window; one without words or text has none.
    """
    block, chars = [], 0
    for item_id, text in items.select("item_id", "text").where("text is not null").toLocalIterator():
        if block and chars + len(text) > PHRASE_CHARS:
            yield _phrases(block, window)
            block, chars = [], 0
        block.append((item_id, text))
        chars += len(text)
    if block:
        yield _phrases(block, window)


def _search(names: pa.Array, counts: np.ndarray, places: np.ndarray, phrases: dict, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(window, begin, end) of all matches, in places of one index block."""
    known = pc.index_in(pa.array(phrases["terms"], pa.binary()), value_set=names).to_numpy(zero_copy_only=False)
    known = np.where(np.isnan(known), -1, known).astype(np.int64)
    windows = phrases["windows"]
    used = windows >= 0
    terms = np.where(used, known[windows], -1)
    row = np.flatnonzero((used & (terms < 0)).sum(axis=1) == 0)
    terms, used = terms[row], used[row]
    frequency = np.where(used, counts[terms], np.iinfo(np.int64).max)
    by_rarity = np.argsort(frequency, axis=1, kind="stable")
    heads = np.concatenate(([0], np.cumsum(counts)))
    # A term's places in order, after those of the terms before it: one sorted list of all.
    step = int(places.max(initial=0)) + 2 * (slop + windows.shape[1]) + 2
    listed = np.repeat(np.arange(len(counts)), counts) * step + places
    rarest = np.take_along_axis(terms, by_rarity[:, :1], axis=1)[:, 0]
    total = np.cumsum(counts[rarest]) if len(row) else np.zeros(0)
    for part in np.split(np.arange(len(row)), np.flatnonzero(np.diff(total // PLACES_AT_ONCE)) + 1):
        n = counts[rarest[part]]
        which = np.repeat(part, n)
        at = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n) + heads[rarest[which]]
        begin = places[at] - by_rarity[which, 0]
        low = high = places[at]
        for k in range(1, windows.shape[1]):
            column = by_rarity[which, k]
            term = terms[which, column]
            # The first place of the term that is not too early for its own place in the phrase.
            wanted = term * step + begin + column
            found = np.searchsorted(listed, wanted - slop)
            there = listed[np.minimum(found, len(listed) - 1)]
            beyond = term < 0
            keep = beyond | ((found < len(listed)) & (there >= wanted - slop) & (there <= wanted + slop))
            place = np.where(beyond, low, there - term * step)
            which, begin = which[keep], begin[keep]
            low, high = np.minimum(low, place)[keep], np.maximum(high, place)[keep]
        yield row[which], low, high + 1


def _find(index: DataFrame, phrase_block: Broadcast | None, slop: int) -> DataFrame:
    """Every document of the index with what one block of phrases, or none, matches in it. block and place tell documents apart."""
    id_type = index.schema["doc_ids"].dataType.elementType.simpleString()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in (row for batch in batches for row in batch.itertuples(index=False)):
            first, counts, places = (np.frombuffer(x, "<i4").astype(np.int64) for x in (block.first, block.counts, block.places))
            n = len(block.doc_ids)
            begins = first[:-1] + np.arange(n)
            items: list[set] = [set() for _ in range(n)]
            edges = np.zeros(first[-1] + n + 1, np.int64)
            names = pa.array(block.terms.split(b"\0") if len(counts) else [], pa.binary())
            for phrase in [phrase_block] if phrase_block and len(counts) else []:
                owners = phrase.value["owners"]
                for window, low, high in _search(names, counts, places, phrase.value, slop):
                    doc = np.searchsorted(begins, low, side="right") - 1
                    inside = high <= begins[doc] + np.diff(first)[doc]
                    window, low, high, doc = window[inside], low[inside], high[inside], doc[inside]
                    np.add.at(edges, low, 1)
                    np.add.at(edges, high, -1)
                    for w, d in np.unique(np.stack([window, doc], axis=1), axis=0):
                        a, b = np.searchsorted(owners[:, 0], [w, w + 1])
                        items[d].update(phrase.value["ids"][k] for k in owners[a:b, 1])
            hit = np.concatenate(([False], np.cumsum(edges) > 0, [False]))
            low, high = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(hit[:-1] & ~hit[1:])
            cuts = np.searchsorted(low, np.append(begins, len(edges)))
            yield pd.DataFrame(
                {
                    "block": block.block,
                    "place": range(n),
                    "doc_id": pd.Series(list(block.doc_ids), dtype=object),
                    "n_words": np.diff(first),
                    "spans": [
                        [{"begin": int(b - s), "end": int(e - s)} for b, e in zip(low[i:j], high[i:j])]
                        for s, i, j in zip(begins, cuts, cuts[1:])
                    ],
                    "items": [sorted(x - {None}) for x in items],
                }
            )

    columns = f"block string, place int, doc_id {id_type}, n_words long, spans array<struct<begin:int,end:int>>, items array<string>"
    return index.mapInPandas(search, columns)


def _merged(spans: Column) -> Column:
    """Spans in order, with those that touch or overlap made one."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["begin"].alias("begin"), F.greatest(last["end"], span["end"]).alias("end"))
        touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["begin"])
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.sort_array(spans), F.array().cast("array<struct<begin:int,end:int>>"), add)


def find_phrases(index: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0) -> DataFrame:
    """Every document of a stored index with its n_words, spans and items: what the windows of the items (item_id, text) match.

    spans are the merged runs of words (begin, end) that lie in any match, counted within the
    document; items are the ids of the items with a match, sorted as text. An item without an id
    gives spans only. Documents without a match have empty lists.

    Items of any total size are searched one bounded block after the other; the usual benchmark is one block.
    """
    spark, parts = index.sparkSession, []
    blocks = _phrase_blocks(items, window)
    phrases = next(blocks, None)
    while phrases:
        following = next(blocks, None)
        sent = spark.sparkContext.broadcast(phrases)
        if not parts and not following:
            return _find(index, sent, slop).drop("block", "place")
        parts.append(stored(_find(index, sent, slop).where(F.size("spans") > 0), "phrase-matches"))
        sent.destroy()
        phrases = following
    found = _find(index, None, slop)
    if parts:
        found = reduce(DataFrame.union, parts, found).groupBy("block", "place").agg(
            F.first("doc_id").alias("doc_id"),
            F.first("n_words").alias("n_words"),
            _merged(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    return found.drop("block", "place")


def judge(docs: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """find_phrases for all windows of the items, with n_hit words in them and the verdict contaminated."""
    index = stored(build_index(docs, text), "positional-index")
    found = find_phrases(index, items, window)
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return found.withColumn("n_hit", hits).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words"))
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is benchmark text, of which items, and whether that is too much."""
    found = judge(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
