"""Exact medians of groups, and the declarations held against them."""

from __future__ import annotations

import random
from collections import defaultdict
from statistics import median

from catchlens.operators.medians import group_medians


def test_medians_equal_a_plain_computation(spark):
    pick = random.Random(3)
    sizes = {(1, 1): 1, (1, 2): 2, (2, None): 501, (None, 2): 500, (None, None): 7, (3, 3): 4}
    rows = [(*key, pick.choice([pick.lognormvariate(0, 3), 1.0, 1.0 + 2**-40])) for key, n in sizes.items() for _ in range(n)]
    rows += [(3, 3, None), (3, 3, float("nan")), (3, 3, 0.0), (3, 3, -5.0), (4, 4, None), (5, 5, 5e-324), (5, 5, 1.7e308)]
    groups = defaultdict(list)
    for a, b, value in rows:
        if value is not None and value > 0:
            groups[a, b].append(value)
    found = group_medians(spark.createDataFrame(rows, "a int, b int, v double"), ["a", "b"], "v").collect()
    assert {(row.a, row.b): row.median for row in found} == {key: median(values) for key, values in groups.items()}


def test_no_rows_have_no_medians(spark):
    assert group_medians(spark.createDataFrame([], "a int, v double"), ["a"], "v").collect() == []
