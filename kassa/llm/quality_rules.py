"""Quality rules for documents: fixed limits and robust multivariate outliers.

Word statistics of every text go through two rules. The fixed one rejects
texts that are very short or mostly repeat themselves. The other rejects texts
whose statistics are far from those of their own language and source: a
minimum-covariance-determinant (MCD) estimate gives each group a centre and a
covariance that its outliers cannot pull, and a text whose Mahalanobis distance
exceeds a chi-square limit goes. Texts of a small group are measured against the
next wider one: their language, or else all texts.

Everything runs as DataFrame expressions. Estimates are sums per group, so a
source that holds most of the rows is summed where it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.tables import read, stored

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Share of a group's rows that the estimate rests on, and rounds of refinement.
CORE_SHARE = 0.75
STEPS = 3
# Groups with fewer rows have no stable covariance of their own; the next wider group stands in for them.
MIN_GROUP = 100
# A squared distance beyond this is an outlier: the 0.999 quantile of chi-square for five values.
MAX_DISTANCE2 = 20.515
# Spread that each statistic has at least (as a variance), so that one which is constant in
# a group does not make every small deviation an outlier.
FEATURES = ("f_length", "f_word", "f_symbols", "f_lines", "f_repeats")
LEAST_VARIANCE = (0.25, 0.04, 0.01, 0.01, 0.01)
# Mean squared distance of a normal vector's nearest CORE_SHARE, against that of all: scales the core's covariance up.
CORE_FACTOR = 1.41


def text_statistics(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The keep columns with n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    They cover each whole text. Words are runs of anything but ASCII white space; n_repeat_words
    counts those inside any window of three words that the text has twice or more. A null text has
    no words, like an empty one.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(SPACES))
    texts = docs.select(
        *keep,
        F.length(F.translate(body, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+", -1)).alias("__w"),
        F.filter(F.split(body, "\n", -1), lambda x: F.translate(x, SPACES, "") != "").alias("__lines"),
    )
    # Each step names what the next one uses several times, so that it is computed once a row.
    hashed = texts.select(
        "*",
        F.transform(
            "__w", lambda w, i: F.struct(F.xxhash64(w, F.get("__w", i + 1), F.get("__w", i + 2)).alias("h"), i.alias("at"))
        ).alias("__windows"),
    )
    in_order = hashed.withColumn("__windows", F.sort_array(F.slice("__windows", 1, F.greatest(F.size("__w") - 2, F.lit(0)))))

    def same(x: Column, i: Column) -> Column:
        return F.coalesce(F.get("__windows", i)["h"] == x["h"], F.lit(False))

    twice = in_order.withColumn("__at", F.filter("__windows", lambda x, i: same(x, i - 1) | same(x, i + 1)))
    starts = twice.withColumn("__at", F.sort_array(F.transform("__at", lambda x: x["at"])))
    gaps = F.transform("__at", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("__at", i + 1) - p, F.lit(3))))
    return starts.select(
        *keep,
        F.size("__w").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap).alias("n_repeat_words"),
    )


def _features() -> dict[str, Column]:
    """Statistics on scales where ordinary texts spread about evenly around their mean."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "f_length": F.log(words.cast("double")),
        "f_word": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        "f_symbols": F.sqrt(F.col("n_symbols") / words),
        "f_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "f_repeats": F.col("n_repeat_words") / words,
    }


def _group_keys(groups: list[str]) -> list[Column]:
    """The groups a row belongs to, narrowest first: by all columns, by all but the last, and so on to that of all rows."""
    return [
        F.struct(F.lit(n).alias("n"), *[F.when(F.lit(i < n), F.col(g)).alias(f"g{i}") for i, g in enumerate(groups)])
        for n in range(len(groups), -1, -1)
    ]


def _spread(rows: DataFrame, factor: float) -> DataFrame:
    """Centre (m_i) and covariance of each group, the latter as its lower Cholesky factor (l_i_j)."""
    d = range(len(FEATURES))
    sums = {f"m_{i}": F.avg(FEATURES[i]) for i in d}
    sums |= {f"c_{i}_{j}": F.covar_pop(FEATURES[i], FEATURES[j]) * factor for i in d for j in range(i + 1)}
    out = rows.groupBy("__group").agg(*[v.alias(k) for k, v in sums.items()])
    for j in d:
        below = sum((F.col(f"l_{j}_{k}") ** 2 for k in range(j)), F.lit(0.0))
        own = F.greatest(F.col(f"c_{j}_{j}"), F.lit(LEAST_VARIANCE[j])) - below
        out = out.withColumn(f"l_{j}_{j}", F.sqrt(F.greatest(own, F.lit(LEAST_VARIANCE[j] / 10))))
        for i in range(j + 1, len(FEATURES)):
            dot = sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            out = out.withColumn(f"l_{i}_{j}", (F.col(f"c_{i}_{j}") - dot) / F.col(f"l_{j}_{j}"))
    return out.drop(*[c for c in sums if c.startswith("c_")])


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """rows with distance2, their squared Mahalanobis distance, null where the group has no estimate."""
    out = rows.join(estimates, "__group", "left")
    for i, name in enumerate(FEATURES):  # forward substitution
        dot = sum((F.col(f"l_{i}_{k}") * F.col(f"y_{k}") for k in range(i)), F.lit(0.0))
        out = out.withColumn(f"y_{i}", (F.col(name) - F.col(f"m_{i}") - dot) / F.col(f"l_{i}_{i}"))
    out = out.withColumn("distance2", sum((F.col(f"y_{i}") ** 2 for i in range(len(FEATURES))), F.lit(0.0)))
    return out.select(*rows.columns, "distance2", *[c for c in estimates.columns if c == "core2"])


def robust_distances(stats: DataFrame, groups: list[str], steps: int = STEPS, min_group: int = MIN_GROUP) -> DataFrame:
    """stats with distance2, the squared robust distance of each row within its group.

    The first estimate takes each statistic's median and the spread of its middle half. Each
    refinement then takes centre and covariance of the CORE_SHARE of rows that are nearest by the
    estimate before, which never raises the determinant. Rows whose group has under min_group rows
    are measured by the estimate of the narrowest wider group that has as many (the last of groups
    is left out first), or by that of all rows. stats is read several times: pass a stored table.
    """
    features = stats.withColumns(_features())
    rows = features.select(F.explode(F.array(*_group_keys(groups))).alias("__group"), *FEATURES)
    d = range(len(FEATURES))
    quartiles = rows.groupBy("__group").agg(
        F.count(F.lit(1)).alias("n_group"),
        *[F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i, name in enumerate(FEATURES)],
    )
    quartiles = stored(quartiles, "quality-quartiles")
    own = quartiles.where(F.col("__group.n") == len(groups)).select(
        F.col("__group").alias("__own"),
        F.posexplode(F.array(*_group_keys([f"__group.g{i}" for i in range(len(groups))]))).alias("__wider", "__group"),
    )
    large = quartiles.where((F.col("n_group") >= min_group) | (F.col("__group.n") == 0)).select("__group")
    serving = own.join(large, "__group").groupBy("__own").agg(F.min_by("__group", "__wider").alias("__group"))
    serving = stored(serving, "quality-groups")
    estimate = quartiles.join(serving.select("__group").distinct(), "__group").select(
        "__group",
        *[F.col(f"q_{i}")[1].alias(f"m_{i}") for i in d],
        *[
            F.sqrt(F.greatest(((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349) ** 2, F.lit(LEAST_VARIANCE[i]))).alias(f"l_{i}_{i}")
            for i in d
        ],
        *[F.lit(0.0).alias(f"l_{i}_{j}") for i in d for j in range(i)],
    )
    for step in range(steps):
        estimate = stored(estimate, f"quality-estimate-{step}")
        near = _with_distance(rows, estimate).where(F.col("distance2").isNotNull())
        core = near.groupBy("__group").agg(F.percentile_approx("distance2", CORE_SHARE, 1000).alias("core2"))
        limits = estimate.join(stored(core, f"quality-core-{step}"), "__group")
        inside = _with_distance(rows, limits).where(F.col("distance2") <= F.col("core2"))
        estimate = _spread(inside, CORE_FACTOR)
    estimate = serving.join(stored(estimate, "quality-estimate"), "__group").drop("__group").withColumnRenamed("__own", "__group")
    return _with_distance(features.withColumn("__group", _group_keys(groups)[0]), estimate).drop("__group", *FEATURES)


def judge(docs: DataFrame, text: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """doc_id with the statistics of its text, base_failed, distance2 and kept, one row per row of docs.

    Null languages or sources form groups of their own. Rows that repeat count as often as they
    occur. An empty table gives an empty result.
    """
    stats = text_statistics(docs, ["doc_id", *groups], text)
    rows = robust_distances(stored(stats, "quality-statistics"), list(groups))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    outlier = F.coalesce(F.col("distance2") > MAX_DISTANCE2, F.lit(False))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & ~outlier)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judge(read(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance2"
    )
