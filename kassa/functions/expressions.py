"""Column expressions used by every report.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and are pushed below joins by the optimizer.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keyword that marks a warehouse in a branch's full or short name ("warehouse").
WAREHOUSE_KEYWORD = "склад"

# Keywords that mark a service product: "delivery" and "freight" (a prefix, so
# "грузовой", "грузовое" and the toy truck "грузовик" all match).
SERVICE_KEYWORDS = ("доставка", "грузов")

# ISO weekday numbers, Monday = 1 ... Sunday = 7, and their Russian names.
WEEKDAY_NAMES = {
    1: "Понедельник",
    2: "Вторник",
    3: "Среда",
    4: "Четверг",
    5: "Пятница",
    6: "Суббота",
    7: "Воскресенье",
}

# Product class labels: least, medium and best selling.
LEAST_SELLING = "Наименее продаваемый"
MEDIUM_SELLING = "Средне продаваемый"
BEST_SELLING = "Наиболее продаваемый"

# Branch kinds.
STORE = "store"
WAREHOUSE = "warehouse"
NEITHER = "neither"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_text(c: str | Column) -> Column:
    """Unicode lower-casing; Cyrillic included."""
    return F.lower(col_of(c))


def contains_keyword(c: str | Column, keyword: str) -> Column:
    """True when the lower-cased text contains the keyword; NULL for NULL text."""
    return lower_text(c).contains(keyword.lower())


def contains_any(c: str | Column, keywords: Iterable[str]) -> Column:
    """OR of contains_keyword over several keywords (NULL for NULL text)."""
    tests = [contains_keyword(c, k) for k in keywords]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def is_service_name(name: str | Column, keywords: Iterable[str] = SERVICE_KEYWORDS) -> Column:
    """True for a delivery or freight service name; NULL names are never services."""
    return F.coalesce(contains_any(name, keywords), F.lit(False))


def warehouse_match(
    branch_name: str | Column = "branch_name",
    short_name: str | Column = "short_name",
    keyword: str = WAREHOUSE_KEYWORD,
) -> Column:
    """Three-valued warehouse test over both names.

    TRUE when either name contains the keyword, FALSE when both names are
    present and neither does, NULL otherwise. Filtering on it keeps
    warehouses; filtering on its negation keeps stores; a branch with one NULL
    name and a non-matching other name is neither and drops out of both.
    """
    return contains_keyword(branch_name, keyword) | contains_keyword(short_name, keyword)


def branch_kind(
    branch_name: str | Column = "branch_name",
    short_name: str | Column = "short_name",
    keyword: str = WAREHOUSE_KEYWORD,
) -> Column:
    """'warehouse', 'store' or 'neither' by the keyword rule."""
    m = warehouse_match(branch_name, short_name, keyword)
    return F.when(m, F.lit(WAREHOUSE)).when(~m, F.lit(STORE)).otherwise(F.lit(NEITHER))


def hour_of_day(ts: str | Column) -> Column:
    """Hour 0-23 of a zone-less timestamp."""
    return F.hour(col_of(ts)).cast("int")


def iso_weekday(ts: str | Column) -> Column:
    """ISO weekday, Monday = 1 ... Sunday = 7."""
    return (F.weekday(col_of(ts)) + F.lit(1)).cast("int")


def weekday_label(c: str | Column, names: Mapping[int, str] = WEEKDAY_NAMES) -> Column:
    """Maps 1-7 to the weekday names; anything else gives NULL."""
    pairs = []
    for k in sorted(names):
        pairs += [F.lit(k), F.lit(names[k])]
    return F.try_element_at(F.create_map(*pairs), col_of(c))


def band_label(
    c: str | Column,
    low: str | Column,
    high: str | Column,
    labels: tuple[str, str, str] = (LEAST_SELLING, MEDIUM_SELLING, BEST_SELLING),
) -> Column:
    """Three bands over two cuts: below low, low..high inclusive, above high."""
    v = col_of(c)
    return (
        F.when(v < col_of(low), F.lit(labels[0]))
        .when(v <= col_of(high), F.lit(labels[1]))
        .otherwise(F.lit(labels[2]))
    )


def positive(quantity: str | Column = "quantity") -> Column:
    """Only sales of a positive quantity count; returns, zero and NULL do not."""
    return col_of(quantity) > F.lit(0)
