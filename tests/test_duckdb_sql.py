"""Jobs against their DuckDB SQL on the small tables and the odd copy."""

from __future__ import annotations

import os

import pytest

from helpers import assert_same_rows, duck
from ratecast.operators import accuracy
from ratecast.plans import  inputs, monitoring


def test_accuracy_breakdown_matches_duckdb_sql(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    assert_same_rows(monitoring.accuracy_breakdown(spark, data_dir), duck(data_dir, monitoring.ACCURACY_BREAKDOWN_SQL), tol=1e-7)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unrounded_accuracy_breakdown_matches_duckdb_sql(spark, data_root, folder):
    # Unrounded, so that a mean lying exactly on a rounding half cannot flip with the summation order.
    data_dir = os.path.join(data_root, folder)
    got = accuracy.accuracy_breakdown(inputs.published(spark, data_dir), rounded=False)
    assert_same_rows(got, duck(data_dir, monitoring.ACCURACY_BREAKDOWN_UNROUNDED_SQL), tol=1e-9)
