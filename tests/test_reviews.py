"""Reviews of live scoring and the retraining table: reference SQL, ties, retries
and missing records.  Transactions below are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tillguard.operators.drift import distribution_drift


def test_drift_of_small_samples(spark):
    def drift(a, b):
        side = lambda values: spark.createDataFrame([("x", v) for v in values], "feature string, value double")
        return tuple(distribution_drift(side(a), side(b)).first() or ())

    assert drift([1.0, 2.0, 3.0, 4.0], [6.0, 5.0, 4.0, 3.0]) == ("x", 4, 4, 2.5, 4.5, 0.5)
    assert drift([0.0, 1.0, None], [1.0, -0.0])[5] == 0.0
    assert drift([1.0], [2.0, 3.0])[5] == 1.0
    assert drift([1.0], []) == ("x", 1, 0, 1.0, None, None)
    assert drift([], []) == ()
