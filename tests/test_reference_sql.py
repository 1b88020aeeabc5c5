"""Every query with a SQL statement beside it gives the same rows as that statement in DuckDB."""

import importlib
import pkgutil

import pytest

import salesops.plans
import salesops.streaming
from salesops.plans import reference_sql, reference_sql_names
from tests.compare import assert_same_rows


def plan_function(name):
    for package in (salesops.plans, salesops.streaming):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            fn = getattr(module, name, None)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__:
                return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(plan_function(name)(spark, sf001), reference_sql(name), sf001)


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql_on_odd_tables(spark, odd, name):
    assert_same_rows(plan_function(name)(spark, odd), reference_sql(name), odd)


def test_sort_order_matches(spark, sf001):
    assert_same_rows(plan_function("sort_multi_key")(spark, sf001), reference_sql("sort_multi_key"), sf001,
                     ordered=True)
