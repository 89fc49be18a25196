"""Every step with expected-result SQL matches DuckDB on the small tables and on the odd-row copy."""

from __future__ import annotations

import os

import pytest

from leakless.plans import cars, census, loans
from leakless.plans.sql import step_sql
from tests.compare import assert_same, duck

STEPS = {name: fn for mod in (census, cars, loans) for name, fn in vars(mod).items() if name in step_sql()}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(step_sql()))
def test_matches_expected_sql(spark, data_root, name, folder_name):
    folder = os.path.join(data_root, folder_name)
    got = STEPS[name](spark, folder)
    expected = duck(folder, step_sql()[name])
    assert_same(got, expected)
