"""Fleets, estimates and models: the SQL statement of the same result where one exists, otherwise
brute-force computations on the collected rows of the smallest tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from conftest import assert_same_rows, duck_rows, rows_of
from tierlake.plans import fleets, trips

FLEET_NAMES = [n for n in dir(fleets) if hasattr(fleets, n.upper() + "_SQL") and callable(getattr(fleets, n))]


@pytest.mark.parametrize("name", FLEET_NAMES)
def test_fleet_queries_match_sql_statement(spark, medium, name):
    actual = rows_of(getattr(fleets, name)(spark, medium))
    assert_same_rows(actual, duck_rows(getattr(fleets, name.upper() + "_SQL"), medium))


@pytest.fixture(scope="module")
def silver_pdf(spark, medium):
    return trips.silver_yellow(spark, medium).toPandas()
