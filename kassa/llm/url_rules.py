"""Allow and block rules for URLs, matched by a sort-merge range join.

A rule names a host and the start of a path; it holds for the host's subdomains too. With the
host's labels in reverse order, rule and URL become text keys, and a rule covers exactly the keys
that start with its own: an interval of the sorted keys. Intervals are nested or apart, so one
sweep over rules and URLs in key order can keep the stack of rules that are open, and the last
open one decides.

For a cluster the sorted keys are cut into ranges of equal size, and each range starts with the
stack that the one before it left. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.llm.tables import read, stored

RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# For URLs that no rule fits.
DEFAULT_VERDICT = "allow"

# Stands between host and path in keys; no host holds it, and it sorts before all that hosts hold.
_END = "\u0001"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (after the first ://, A-Z lower-cased) and path (up to ? or #); both empty without ://."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit(_END), path)


def _with_stack(rules: DataFrame) -> DataFrame:
    """Each distinct rule as (key, stack): itself and the rules around it, outermost first.

    A rule that is given twice with different verdicts blocks.
    """
    keyed = rules.select(
        _key(F.split("host", r"\.", -1), F.col("path")).alias("key"),
        F.size(F.split("host", r"\.", -1)).alias("labels"),
        F.concat("host", "path").alias("rule"),
        "verdict",
    )
    keyed = keyed.groupBy("key", "labels", "rule").agg(F.max("verdict").alias("verdict"))
    starts = keyed.select("key", F.explode(F.transform(F.sequence(F.lit(1), F.length("key")), lambda n: F.left("key", n))).alias("start"))
    around = keyed.select(F.col("key").alias("start"), F.struct(F.length("key").alias("n"), "key", "rule", "verdict").alias("r"))
    return starts.join(around, "start").groupBy("key").agg(F.sort_array(F.collect_list("r")).alias("stack"))


def apply_rules(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """pages with host, path, rule and verdict. Columns of these names are replaced.

    rules has host, path and verdict (allow or block). The longest rule that fits wins; where none
    does, rule is null and the default holds. Null URLs and those without :// have no host, so no
    rule fits them. An equal URL gets an equal verdict, however often it occurs.
    """
    host, path = url_parts(F.col(url))
    pages = pages.withColumns({"host": host, "path": path})
    stacks = _with_stack(rules)
    # A URL is looked up once for each number of labels that rules have; hosts have few.
    levels = [r[0] for r in rules.select(F.size(F.split("host", r"\.", -1))).distinct().collect()]
    labels = F.split("host", r"\.", -1)
    urls = pages.where(F.col("host") != "").select("host", "path").distinct()
    points = urls.select(
        "host", "path", F.explode(F.filter(F.array(*[F.lit(n) for n in levels]), lambda n: n <= F.size(labels))).alias("n")
    ).select("host", "path", _key(F.slice(labels, -F.col("n"), F.col("n")), F.col("path")).alias("key"))
    # Rules come before the URLs with the same key, as those start with it.
    events = stacks.select(F.lit(None).cast("string").alias("host"), F.lit("").alias("path"), "key", "stack").unionByName(
        points, allowMissingColumns=True
    )
    ranges = events.repartitionByRange(F.col("key"), F.col("host").asc_nulls_first()).withColumn("range", F.spark_partition_id())
    ranges = stored(ranges, "url-ranges")  # so that all that follows sees the same ranges
    left = ranges.where(F.col("stack").isNotNull()).groupBy("range").agg(F.max_by("stack", "key").alias("left"))
    all_ranges = ranges.select("range").distinct().join(left, "range", "left")  # a row for each range
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = all_ranges.select("range", F.last("left", ignorenulls=True).over(before).alias("carried"))
    sweep = Window.partitionBy("range").orderBy(F.col("key"), F.col("host").asc_nulls_first())
    swept = ranges.withColumn("open", F.last("stack", ignorenulls=True).over(sweep.rowsBetween(Window.unboundedPreceding, 0)))
    swept = swept.where(F.col("host").isNotNull()).join(carried, "range")
    # What the last rule opened, without the rules that have ended since.
    still_open = F.filter(F.coalesce("open", "carried"), lambda r: F.startswith("key", r["key"]))
    fits = swept.select("host", "path", F.element_at(F.when(F.size(still_open) > 0, still_open), -1).alias("r")).where("r is not null")
    best = fits.groupBy("host", "path").agg(F.max(F.struct(F.length("r.rule").alias("n"), "r.rule", "r.verdict")).alias("r"))
    best = best.select("host", "path", "r.rule", "r.verdict")
    joined = pages.drop("rule", "verdict").join(best, ["host", "path"], "left")
    return joined.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    rules = spark.createDataFrame(list(RULES), "host string, path string, verdict string")
    judged = apply_rules(read(spark, source_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")
