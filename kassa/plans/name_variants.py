"""Names that differ only by spacing, letter case or one typo, which reports by name would keep apart.

Two texts are one edit apart only if they become equal when a character is deleted from the longer one, or from
both at the same place. So each name is stored under its own hash and under those of all its
deletions, names that share a hash meet, and the exact edit distance decides. No other names are compared.

A name has as many hashes as characters, far more than the size of the stored names lets expect. So all joins
here are sorted ones: none of their sides is ever gathered in one place to be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.sources.tables import Tables, stored


def folded(name: str | Column) -> Column:
    """Lower-cased, without any white space."""
    return F.regexp_replace(F.lower(name), r"(?U)\s", "")


def similar_pairs(names: DataFrame) -> DataFrame:
    """table_name, name_a, name_b and typo for distinct names (table_name, name) that are alike.

    typo is false if the names are equal once folded. Otherwise both hold the same digits, and one character is
    inserted, deleted or replaced.
    """
    forms = stored(names.select("table_name", "name", folded("name").alias("form")), "folded-names")
    equal = forms.alias("a").join(forms.alias("b").hint("merge"), ["table_name", "form"]).where("a.name < b.name")
    equal = equal.select("table_name", F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"), F.lit(False).alias("typo"))

    # From here on equal forms are one and go by a number; place 0 is the whole form, k the form without its k-th character.
    distinct = forms.select("table_name", "form").distinct().withColumn("n", F.monotonically_increasing_id())
    distinct = stored(distinct.withColumn("digits", F.regexp_replace("form", "[^0-9]", "")), "distinct-forms")
    places = F.sequence(F.lit(0), F.length("form"))
    shortened = F.transform(places, lambda k: F.struct(
        k.alias("place"), F.xxhash64("digits", F.when(k == 0, F.col("form")).otherwise(F.concat(F.substring("form", F.lit(1), k - 1), F.substring("form", k + 1, F.length("form"))))).alias("h")
    ))
    keys = distinct.select("table_name", "n", F.explode(shortened).alias("key")).select("table_name", "n", "key.*")
    whole, cut = keys.where("place = 0"), keys.where("place > 0")
    columns = ["table_name", F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b")]
    longer = whole.alias("a").join(cut.alias("b").hint("merge"), ["table_name", "h"]).select(*columns)
    replaced = cut.alias("a").join(cut.alias("b").hint("merge"), ["table_name", "h", "place"]).where("a.n < b.n").select(*columns)
    near = longer.union(replaced).distinct()
    for x in "ab":
        texts = distinct.select("table_name", F.col("n").alias(f"n_{x}"), F.col("form").alias(f"form_{x}"), F.col("digits").alias(f"digits_{x}"))
        near = near.join(texts.hint("merge"), ["table_name", f"n_{x}"])
    near = near.where((F.col("digits_a") == F.col("digits_b")) & (F.levenshtein("form_a", "form_b") == 1)).select("table_name", "form_a", "form_b")
    sides = [forms.select("table_name", F.col("name").alias(f"name_{x}"), F.col("form").alias(f"form_{x}")) for x in "ab"]
    typos = near.join(sides[0].hint("merge"), ["table_name", "form_a"]).join(sides[1].hint("merge"), ["table_name", "form_b"])
    typos = typos.select("table_name", F.least("name_a", "name_b").alias("name_a"), F.greatest("name_a", "name_b").alias("name_b"), F.lit(True).alias("typo"))
    return equal.union(typos)


def similar_names(t: Tables) -> DataFrame:
    """Pairs of alike product, branch and town names."""
    columns = {"goods": (t.goods, "product_name"), "branches": (t.branches, "branch_name"), "towns": (t.towns, "city_name")}
    first, *others = (df.select(F.lit(name).alias("table_name"), F.col(c).alias("name")) for name, (df, c) in columns.items())
    for rows in others:
        first = first.union(rows)
    return similar_pairs(first.where("name is not null").distinct())


SIMILAR_NAMES_SQL = r"""
WITH names AS (
  SELECT DISTINCT 'goods' AS table_name, product_name AS name FROM goods WHERE product_name IS NOT NULL
  UNION ALL SELECT DISTINCT 'branches', branch_name FROM branches WHERE branch_name IS NOT NULL
  UNION ALL SELECT DISTINCT 'towns', city_name FROM towns WHERE city_name IS NOT NULL
),
forms AS (SELECT *, regexp_replace(lower(name), '[\s\v\p{Z}]', '', 'g') AS form FROM names)
SELECT a.table_name, a.name AS name_a, b.name AS name_b, a.form <> b.form AS typo
FROM forms a JOIN forms b ON a.table_name = b.table_name AND a.name < b.name
WHERE a.form = b.form OR (
  regexp_replace(a.form, '[^0-9]', '', 'g') = regexp_replace(b.form, '[^0-9]', '', 'g')
  AND CASE length(a.form) - length(b.form)
    WHEN 0 THEN len(list_filter(range(1, length(a.form) + 1), lambda i: substr(a.form, i, 1) <> substr(b.form, i, 1))) = 1
    WHEN 1 THEN list_contains(list_transform(range(1, length(a.form) + 1), lambda i: substr(a.form, 1, i - 1) || substr(a.form, i + 1)), b.form)
    WHEN -1 THEN list_contains(list_transform(range(1, length(b.form) + 1), lambda i: substr(b.form, 1, i - 1) || substr(b.form, i + 1)), a.form)
    ELSE false END
)
"""
