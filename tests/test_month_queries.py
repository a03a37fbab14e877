"""Monthly tables against their reference SQL, and the laws that they promise."""

from __future__ import annotations

import pytest

from lapsekit.operators.metrics import calibration_bins


def test_calibration_bins_of_tied_scores(spark):
    rows = [(0.2, 0)] * 4 + [(0.5, 1)] * 3 + [(0.7, 0), (0.9, 1), (0.9, 1), (None, 1)]
    found = {r["bin"]: tuple(r)[1:] for r in calibration_bins(spark.createDataFrame(rows, "p double, y int"), "y", "p").collect()}
    assert found == {
        1: (4, 0.2, 0.2, 0.2, 0.0), 5: (3, 0.5, 0.5, 0.5, 1.0), 8: (1, 0.7, 0.7, 0.7, 0.0), 9: (2, 0.9, 0.9, 0.9, 1.0)}
