"""Byte-level BPE token ids of texts, and texts from token ids.

Each task keeps the vocabulary in an in-memory DuckDB. Words of a batch become rows of
(place, token); a recursive query joins neighbouring tokens with the merge table and
contracts each word's leftmost pair of least rank until none is left. Decoding joins ids
with the vocabulary and puts their bytes together in order.

Words that a task's process has seen are looked up, so that the query sees each one once.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Iterator

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.tables import read

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# How a text is cut into words, each encoded by itself.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Words remembered by a process at most; words, characters or tokens that are worked on together.
REMEMBERED_WORDS = 400_000
WORDS_AT_ONCE = 50_000
CHARS_AT_ONCE = 1_000_000
TOKENS_AT_ONCE = 250_000
# Words of more bytes take the query that contracts all places of a pair in one step; at most 255.
LONG_WORD = 100

# One row is a token at (word << 8, or 32 for long words) + its place in the word. Each step keeps the rows of words
# that still change; `open` turns false when a word has no pair left. A pair's key sorts by rank, then
# by place, and also holds where the second token stands, which the contraction removes.
SHORT_WORDS_SQL = """
WITH RECURSIVE state(loc, tok, open) AS (
    SELECT loc, tok, true FROM words
    UNION ALL
    SELECT s.loc, CASE WHEN s.loc & 255 = (best.key >> 8) & 255 THEN best.key >> 16 ELSE s.tok END, best.key IS NOT NULL
    FROM state s LEFT JOIN (
        SELECT p.loc >> 8 AS word, min((m.merged << 16) + ((p.loc & 255) << 8) + (p.next_loc & 255)) AS key
        FROM (
            SELECT loc, tok, lead(tok) OVER w AS next_tok, lead(loc) OVER w AS next_loc
            FROM state WHERE open WINDOW w AS (ORDER BY loc)
        ) p JOIN merges m ON p.tok = m.first AND p.next_tok = m.second
        WHERE p.loc >> 8 = p.next_loc >> 8
        GROUP BY ALL
    ) best ON s.loc >> 8 = best.word
    WHERE s.open AND (best.key IS NULL OR s.loc & 255 <> best.key & 255)
)
SELECT loc, tok FROM state WHERE NOT open ORDER BY loc
"""

# The same, but a step contracts every place of the least pair, from the left and without overlap, up
# to the first where the merged token and a neighbour would have a lower rank yet: that pair is next.
LONG_WORDS_SQL = """
WITH RECURSIVE state(loc, tok, open) AS (
    SELECT loc, tok, true FROM words
    UNION ALL
    SELECT loc, CASE WHEN picked THEN least_merged ELSE tok END, least_merged IS NOT NULL
    FROM (
        SELECT *, lag(picked) OVER (ORDER BY loc) AS gone
        FROM (
            SELECT loc, tok, least_merged,
                hit AND loc <= last_loc AND row_number() OVER (PARTITION BY word, hit, idx - nth ORDER BY loc) % 2 = 1 AS picked
            FROM (
                SELECT h.*, row_number() OVER (PARTITION BY word, hit ORDER BY loc) AS nth,
                    coalesce(min(CASE WHEN self_lower OR a.merged < h.merged OR b.merged < h.merged THEN loc END)
                        OVER (PARTITION BY word, hit), 9223372036854775807) AS last_loc
                FROM (
                    SELECT *, coalesce(merged = min(merged) OVER (PARTITION BY word), false) AS hit,
                        min(merged) OVER (PARTITION BY word) AS least_merged
                    FROM (
                        SELECT p.*, p.loc >> 32 AS word, m.merged, m.self_lower
                        FROM (
                            SELECT loc, tok, lead(tok) OVER w AS next_tok, lead(loc) OVER w AS next_loc, row_number() OVER w AS idx,
                                lag(tok) OVER w AS tok_before, lead(tok, 2) OVER w AS tok_after
                            FROM state WHERE open WINDOW w AS (ORDER BY loc)
                        ) p LEFT JOIN merges m
                            ON p.tok = m.first AND p.next_tok = m.second AND p.loc >> 32 = p.next_loc >> 32
                    )
                ) h
                LEFT JOIN lower_merges a ON h.hit AND a.first = h.merged AND a.second = h.tok_after
                LEFT JOIN lower_merges b ON h.hit AND b.first = h.tok_before AND b.second = h.merged
            )
        )
    ) WHERE NOT coalesce(gone, false)
)
SELECT loc, tok FROM state WHERE NOT open ORDER BY loc
"""

DECODE_SQL = """
SELECT text, string_agg(piece, '' ORDER BY place) AS bytes
FROM (SELECT ids.text, ids.place, vocabulary.piece FROM ids JOIN vocabulary USING (tok)) GROUP BY text
"""


class Codec:
    """Encodes and decodes with one vocabulary, given as the lines of its rank file."""

    def __init__(self, rank_lines: bytes) -> None:
        self.ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in rank_lines.splitlines() if line)}
        self.bytes_to_id = np.array([self.ranks[bytes([k])] for k in range(256)], np.int64)
        self.words: dict[str, bytes] = {}
        rows = []
        for token, rank in self.ranks.items():
            for k in range(1, len(token)):
                a, b = self.ranks.get(token[:k]), self.ranks.get(token[k:])
                if a is not None and b is not None:
                    rows.append((a, b, rank))
        merges = pd.DataFrame(rows, columns=["first", "second", "merged"]).astype("int64")
        lower = merges[merges["merged"] < merges[["first", "second"]].max(axis=1)]
        merges["self_lower"] = merges["merged"].isin(lower["first"][lower["first"] == lower["second"]])
        self.db = duckdb.connect()
        self.db.execute("SET threads = 1")
        self.db.execute("SET temp_directory = ''")  # nothing is written beside the task
        self._load("merges", merges)
        self._load("lower_merges", lower)
        self._load("vocabulary", pd.DataFrame({"tok": list(self.ranks.values()), "piece": [t.hex() for t in self.ranks]}))

    def _load(self, name: str, rows: pd.DataFrame) -> None:
        self.db.register("loading", rows)
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM loading")
        self.db.unregister("loading")

    def _learn(self, words: list[str]) -> None:
        """Remembers the ids of words, as the bytes of unsigned 32-bit numbers."""
        coded = [w.encode("utf-8", "replace") for w in words]
        rest: tuple[list[int], list[int]] = ([], [])
        for k, word in enumerate(coded):
            rank = self.ranks.get(word)
            if rank is None:
                rest[len(word) > LONG_WORD].append(k)
            else:
                self.words[words[k]] = np.array([rank], "<u4").tobytes()
        for numbers, sql, shift in zip(rest, (SHORT_WORDS_SQL, LONG_WORDS_SQL), (8, 32)):
            for k in range(0, len(numbers), WORDS_AT_ONCE):
                part = numbers[k : k + WORDS_AT_ONCE]
                sizes = np.array([len(coded[i]) for i in part])
                places = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                data = np.frombuffer(b"".join(coded[i] for i in part), np.uint8)
                loc = (np.repeat(np.arange(len(part)), sizes) << shift) + places
                self._load("words", pd.DataFrame({"loc": loc, "tok": self.bytes_to_id[data]}))
                found = self.db.execute(sql).fetchnumpy()
                ids = np.asarray(found["tok"]).astype("<u4").tobytes()
                cuts = 4 * np.searchsorted(np.asarray(found["loc"]), np.arange(len(part) + 1) << shift)
                for i, a, b in zip(part, cuts.tolist(), cuts[1:].tolist()):
                    self.words[words[i]] = ids[a:b]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text. A stretch between two single spaces is looked up as a whole, once it is known."""
        out: list[np.ndarray] = []
        sizes = np.cumsum([len(t or "") for t in texts])
        for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes // CHARS_AT_ONCE)) + 1):
            cut = [_stretches(texts[i] or "") for i in part]
            new = set().union(*cut).difference(self.words)
            if len(self.words) + len(new) > REMEMBERED_WORDS:
                self.words.clear()
                new = set().union(*cut)
            split = {stretch: _splitter().findall(stretch) for stretch in new}
            self._learn(list({w for words in split.values() for w in words}.difference(self.words)))
            for stretch, words in split.items():
                self.words[stretch] = b"".join([self.words[w] for w in words])
            out += [np.frombuffer(b"".join([self.words[x] for x in stretches]), "<u4") for stretches in cut]
        return out

    def decode(self, texts: list[np.ndarray]) -> list[bytes]:
        out: list[bytes] = []
        sizes = np.array([len(t) for t in texts], np.int64)
        for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(np.cumsum(sizes) // TOKENS_AT_ONCE)) + 1):
            if not len(part):
                continue
            ids = np.concatenate([np.asarray(texts[i], np.int64) for i in part])
            text = np.repeat(np.arange(len(part)), sizes[part])
            self.db.register("ids", pd.DataFrame({"text": text, "place": np.arange(len(ids)), "tok": ids}))
            found = dict(self.db.execute(DECODE_SQL).fetchall())
            self.db.unregister("ids")
            out += [bytes.fromhex(found.get(k, "")) for k in range(len(part))]
        return out


# A single space between two other characters always begins a word.
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def _stretches(text: str) -> list[str]:
    first, *rest = _SINGLE_SPACE.split(text)
    return [first, *[" " + x for x in rest]]


@functools.cache
def _splitter() -> regex.Pattern:
    return regex.compile(SPLIT)


_codecs: dict[str, Codec] = {}


def _codec(rank_lines: Broadcast) -> Codec:
    """The codec of this process; tasks that follow each other share it."""
    key = hashlib.sha256(rank_lines.value).hexdigest()
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(rank_lines.value)
    return _codecs[key]


def load_ranks(spark: SparkSession, folder: str | None = None, name: str = RANK_FILE) -> Broadcast:
    """A rank file (about a megabyte) for all executors; the folder is TOKENIZER_DIR unless given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, ranks: Broadcast, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """docs with the token ids of each whole text; a null text has none. An ids column that exists is replaced."""

    @F.arrow_udf("array<int>")  # a Series of arrays would become lists of Python numbers on its way out
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(ranks)
        for texts in batches:
            found = codec.encode(texts.to_pylist())
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            numbers = np.concatenate([np.zeros(0, "<u4"), *found]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(numbers))

    return docs.withColumn(ids, encoded(F.col(text)))


def decode(docs: DataFrame, ranks: Broadcast, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """docs with the bytes that each row's token ids stand for; no ids give no bytes."""

    @F.pandas_udf("binary")
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series(_codec(ranks).decode([np.zeros(0) if r is None else r for r in rows]), dtype=object)

    return docs.withColumn(decoded, joined(F.col(ids)))


def digests(docs: DataFrame, ranks: Broadcast, text: str = "text", name: str = "coded") -> DataFrame:
    """docs with the struct (n_tokens, ids_sha256, decoded_sha256) of each whole text.

    The first hash is over the ids as little-endian unsigned 32-bit numbers, the second over the
    bytes decoded from them. Both come from one pass, so that ids and bytes never leave their task.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(ranks)
        for texts in batches:
            ids = codec.encode(texts.tolist())
            yield pd.DataFrame(
                {
                    "n_tokens": [len(x) for x in ids],
                    "ids_sha256": [hashlib.sha256(x.tobytes()).hexdigest() for x in ids],
                    "decoded_sha256": [hashlib.sha256(x).hexdigest() for x in codec.decode(ids)],
                }
            )

    return docs.withColumn(name, coded(F.col(text)))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    return digests(read(spark, source_dir, "documents").select("doc_id", "text"), load_ranks(spark)).select("doc_id", "coded.*")
