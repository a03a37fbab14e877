"""Ranks found by counting against sorting."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from lapsekit.operators.selection import order_statistics, quantiles


def columns() -> dict[str, list[float | None]]:
    draw = random.Random(5)
    return {
        "seconds": [draw.lognormvariate(8, 2) for _ in range(3000)] + [-9.22e15, -9.2e15, 1e300, None],
        "few": [float(draw.randrange(4)) for _ in range(500)],
        "near": [1e9 + k * 1e-6 for k in range(2000)],
        "signs": [draw.gauss(0, 1e-3) for _ in range(900)] + [0.0, -0.0] * 50,
        "ends": [math.inf, -math.inf, math.nan, 5.0, math.nan, None],
        "one": [7.5],
    }


@pytest.mark.parametrize("few", [100_000, 10], ids=["few values", "many passes"])
def test_every_rank_equals_the_sorted_value(spark, few):
    rows = [(name, v) for name, values in columns().items() for v in values]
    ranks = {name: range(0, len(values), max(1, len(values) // 40)) for name, values in columns().items()}
    found = order_statistics(spark.createDataFrame(rows, "name string, v double").repartition(4), ranks, few)
    expected = {}
    for name, values in columns().items():
        ordered = np.sort([v for v in values if v is not None])  # NaN last
        expected |= {(name, r): float(ordered[r]) for r in ranks[name] if r < len(ordered)}
    assert found.keys() == expected.keys()
    assert all(found[k] == v or (math.isnan(found[k]) and math.isnan(v)) for k, v in expected.items())


def test_whole_numbers_are_exact(spark):
    draw = random.Random(6)
    values = [draw.randrange(1 << 60) for _ in range(2000)] + [(1 << 60) + k for k in range(500)]
    found = order_statistics(spark.createDataFrame([("h", v) for v in values], "name string, v long"), {"h": range(0, 2500, 7)}, few=5)
    assert found == {("h", r): sorted(values)[r] for r in range(0, 2500, 7)}


def test_quantiles_equal_numpy(spark):
    values = [v for v in columns()["seconds"] if v is not None]
    found = quantiles(spark.createDataFrame([("s", v) for v in values], "name string, v double"), {"s": len(values), "none": 0}, (0.05, 0.5, 0.99))
    assert found["s"] == pytest.approx(np.quantile(values, (0.05, 0.5, 0.99)).tolist()) and found["none"] == [None] * 3
