import math
import random

import pytest
from pyspark.sql import functions as F

from kassa.llm import hard_negatives as hn

VECTORS = "vec_id long, label int, embedding array<float>, score string"


def by_hand(rows, anchor_every):
    """Every anchor against every row, one number at a time."""
    whole = [
        (i, label, [math.floor(256 * x) for x in vector], n)
        for n, (i, label, vector, _) in enumerate(rows)
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector)
    ]
    out = []
    for i, label, q, n in whole:
        if i % anchor_every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(q, v)), j, m, other) for j, other, v, m in whole if m != n)
        for s, j, _, _ in [x for x in scored if x[3] == label][:5]:
            hard = [x for x in scored if x[3] != label and 80 * -s <= 100 * -x[0] <= 100 * -s][:5]
            out += [(i, j, rank, x[1], -s, -x[0]) for rank, x in enumerate(hard, 1)]
    return sorted(out)


def rows_of(n, size, seed):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.3) for _ in range(size)] for _ in range(3)]
    rows = []
    for i in range(n):
        # Eighths are exact as floats, so that the plain version sees the same numbers.
        vector = [round(8 * (c + rng.gauss(0, 0.25))) / 8 for c in rng.choice(centres)]
        rows.append((i, rng.randrange(4), vector, "clash"))
    return rows


@pytest.mark.parametrize("size, block_numbers", [(12, 2_000_000), (70, 300)])
def test_all_hard_negatives_are_found(spark, monkeypatch, size, block_numbers):
    monkeypatch.setattr(hn, "BLOCK_NUMBERS", block_numbers)
    rows = rows_of(220, size, size)
    rows += [(rows[5][0] + 1000, 2, rows[10][2], None), (2000, 1, [0.0] * size, None), (2010, 1, rows[0][2][:5], None)]  # a copy, zeros, a short vector
    rows += [(3000, None, rows[0][2], None), (3010, 1, None, None), (3020, 1, [None] * size, None), (3030, 1, [math.nan] * size, None), (3040, 1, [math.inf] * size, None), (None, 1, rows[0][2], None)]
    found = hn.hard_negatives(spark.createDataFrame(rows, VECTORS).repartition(3), F.col("vec_id") % 10 == 0)
    expected = by_hand(rows, 10)
    assert expected and sorted(map(tuple, found.collect())) == expected


def test_no_vectors_and_one_vector(spark):
    for rows in ([], [(0, 1, [0.5, 0.5], None)], [(0, 1, [], None), (10, 1, [], None), (20, 2, [], None)]):
        found = hn.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0)
        assert sorted(map(tuple, found.collect())) == by_hand(rows, 10)


def test_bounds_hold_and_drop_far_rows(spark):
    rows = rows_of(300, 64, 5)
    coded = hn.encode(spark.createDataFrame(rows, VECTORS), 64).toPandas()
    whole = hn.np.stack([hn.np.frombuffer(x, "<i8") for x in coded["whole"]]).astype(float)
    codes = hn.np.stack([hn.np.frombuffer(x, "<u8") for x in coded["code"]])
    for k in range(0, 300, 30):
        query = hn._Anchor(k, 0, coded["whole"][k], hn._rotation(64), [])
        low, high = query.bounds(codes, coded["along"].to_numpy(), coded["across"].to_numpy())
        scores = whole @ whole[k]
        assert (low <= scores).all() and (scores <= high).all()
        assert (high < scores[k]).any()
