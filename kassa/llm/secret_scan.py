"""Secrets in texts: known formats and random-looking strings.

Three patterns find credentials by their form. Strings that follow no known form are
judged by two character Markov models, one of random strings and one of ordinary words
and identifiers: a string is reported if the log-likelihood ratio of its character pairs
says that it is random.

Everything runs as DataFrame expressions inside the scan; no row is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.tables import read

# Kind, pattern, the group whose length counts, and its least length.
PATTERNS = (
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)
# Any match of these is long enough to have a match that counts: cheap tests that most texts fail.
PREFILTERS = {"assign": r"(?i)(?:passw|secret|token|api_?key)", "access": "AKIA[A-Z0-9]{16}", "hex": "[0-9a-f]{24}"}

# Candidates for the models: unbroken runs of the characters that encoded keys consist of, not numbers alone.
CANDIDATE = r"(?<![\p{L}\p{N}+/_-])(?![0-9]+(?![A-Za-z0-9+/_-]))[A-Za-z0-9+/_-]{16,}(?![\p{L}\p{N}])"
# A candidate is random if it is this much likelier by the random model (natural logarithm).
MIN_RATIO = math.log(10_000)

# Rows whose words train the model of ordinary strings, about; and generated strings for the other one.
TRAINING_ROWS = 2_000
RANDOM_STRINGS = 3_000
# Characters of candidates have ASCII codes from _FIRST on, _CODES in all. Unseen ones count as _UNSEEN, and
# what follows a character is mixed with _BACK_OFF observations of what is common anywhere.
_FIRST, _CODES, _UNSEEN, _BACK_OFF = 43, 80, 0.5, 20.0


def _matches(text: Column, pattern: str, group: int, least: int) -> Column:
    """(begin, end, found) of each leftmost match that does not overlap the one before; then the short ones go.

    Matches and the texts between them add up to the positions, in characters.
    """
    steps = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, m: F.struct(gap.alias("gap"), m.alias("m"))
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,end:int,found:string>>").alias("out"))

    def add(done: Column, step: Column) -> Column:
        begin = done["at"] + F.length(step["gap"])
        end = begin + F.length(F.coalesce(step["m"], F.lit("")))
        long_enough = F.length(F.regexp_extract(F.coalesce(step["m"], F.lit("")), pattern, group)) >= least
        match = F.struct(begin.alias("begin"), end.alias("end"), step["m"].alias("found"))
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(done["out"], F.array(match))).otherwise(done["out"]).alias("out"))

    return F.aggregate(steps, start, add)["out"]


def pair_ratios(spark: SparkSession, texts: DataFrame, text: str = "text") -> list[float]:
    """The log-likelihood ratio, random against ordinary, of every pair of characters.

    Random strings are generated in hexadecimal, capital and mixed alphabets; ordinary ones are the
    words of the texts that match no pattern. Both samples are labelled by where they come from.
    """
    digest = F.sha2(F.col("id").cast("string"), 512)
    mixed = F.translate(F.base64(F.unhex(digest)), "=\r\n", "")
    capital = F.upper(F.translate(mixed, "+/", ""))
    random = spark.range(RANDOM_STRINGS).select(F.explode(F.array(digest, mixed, capital)).alias("s"), F.lit(1).alias("random"))
    plain = F.coalesce(F.col(text), F.lit(""))
    for kind, pattern, _, _ in PATTERNS[:2]:
        plain = F.regexp_replace(plain, pattern, " ")
    ordinary = texts.select(
        F.explode(F.regexp_extract_all(plain, F.lit(r"(?<![\p{L}\p{N}])[A-Za-z_/+-]{4,}(?![\p{L}\p{N}])"), F.lit(0))).alias("s"),
        F.lit(0).alias("random"),
    )
    pairs = random.union(ordinary).select(
        "random", F.explode(F.transform(F.sequence(F.lit(1), F.length("s") - 1), lambda i: F.substring(F.col("s"), i, F.lit(2)))).alias("pair")
    )
    rows = pairs.groupBy("random", "pair").count().collect()  # at most two for each pair of characters
    counts = [[0.0] * _CODES**2 for _ in range(2)]
    for kind, pair, n in rows:
        counts[kind][(ord(pair[0]) - _FIRST) * _CODES + ord(pair[1]) - _FIRST] += n
    log_p = []
    for table in counts:
        firsts = [sum(table[a * _CODES : (a + 1) * _CODES]) for a in range(_CODES)]
        seconds = [sum(table[b::_CODES]) + _UNSEEN for b in range(_CODES)]
        total = sum(seconds)
        # What rarely or never follows a character is as likely as it is anywhere.
        log_p.append(
            [
                math.log((n + _BACK_OFF * seconds[k % _CODES] / total) / (firsts[k // _CODES] + _BACK_OFF))
                for k, n in enumerate(table)
            ]
        )
    return [r - o for o, r in zip(*log_p)]


def _ratio(found: Column, ratios: list[float]) -> Column:
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")

    def code(i: Column) -> Column:
        return F.ascii(F.substring(found, i, F.lit(1))) - _FIRST

    return F.aggregate(
        F.sequence(F.lit(1), F.length(found) - 1), F.lit(0.0), lambda total, i: total + F.get(table, code(i) * _CODES + code(i + 1))
    )


def find_secrets(docs: DataFrame, text: str = "text", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """docs with secrets: (begin, kind, end) of every span, by begin, then assign, access, hex, random.

    Positions count characters from 0, the end is exclusive. Spans of different kinds may overlap,
    but a random string is not reported where a pattern has matched. Null texts have no secrets.
    A column of docs called secrets is replaced.
    """
    spark = docs.sparkSession
    # About training_rows rows by a hash of their text, wherever they lie; all, if there are fewer.
    every = max(1, docs.count() // training_rows)
    sample = docs.where(F.pmod(F.xxhash64(text), F.lit(every)) == 0)
    ratios = pair_ratios(spark, sample, text)
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<struct<begin:int,order:int,kind:string,end:int>>")

    def spans(found: Column, kind: str, order: int) -> Column:
        return F.transform(
            found, lambda m: F.struct(m["begin"].alias("begin"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), m["end"].alias("end"))
        )

    known = [
        F.when(body.rlike(PREFILTERS[kind]), spans(_matches(body, pattern, group, least), kind, k)).otherwise(none)
        for k, (kind, pattern, group, least) in enumerate(PATTERNS)
    ]
    random = F.filter(_matches(body, CANDIDATE, 0, 16), lambda m: _ratio(m["found"], ratios) >= MIN_RATIO)
    random = F.when(body.rlike(CANDIDATE), spans(random, "random", len(PATTERNS))).otherwise(none)
    both = docs.withColumns({"__known": F.concat(*known), "__random": random})
    new = F.filter("__random", lambda r: ~F.exists("__known", lambda k: (k["begin"] < r["end"]) & (r["begin"] < k["end"])))
    return both.withColumn("secrets", F.sort_array(F.concat("__known", new))).drop("__known", "__random")


def redact(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """text with the mask in place of each run of secrets."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(done: Column, s: Column) -> Column:
        between = F.substring(text, done["at"] + 1, F.greatest(s["begin"] - done["at"], F.lit(0)))
        out = F.when(s["begin"] >= done["at"], F.concat(done["out"], between, F.lit(mask))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), out.alias("out"))

    done = F.aggregate(secrets, start, add, lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, done).otherwise(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secrets in every document: numbers by pattern, and all spans."""
    found = find_secrets(read(spark, source_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    return found.select(
        "doc_id",
        *[F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind, *_ in PATTERNS],
        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
