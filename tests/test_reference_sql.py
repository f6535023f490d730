"""Every query with reference SQL agrees with it on DuckDB over the same raw tables."""

import os

import pytest

from compare import compare, duck_connection
from mercato import jobs
from mercato.plans.sql import available, reference_sql

# Queries whose output includes wall-clock timings have no reference SQL.
NAMES = available()


@pytest.fixture(scope="module")
def duck_sf(data_dir):
    return duck_connection(os.path.join(data_dir, "sf0.01"))


@pytest.fixture(scope="module")
def duck_odd(data_dir):
    return duck_connection(os.path.join(data_dir, "odd"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, duck_sf, name):
    folder = os.path.join(data_dir, "sf0.01")
    problems = compare(getattr(jobs, name)(spark, folder), duck_sf, reference_sql(name))
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, data_dir, duck_odd, name):
    folder = os.path.join(data_dir, "odd")
    problems = compare(getattr(jobs, name)(spark, folder), duck_odd, reference_sql(name))
    assert not problems, "\n".join(problems)
