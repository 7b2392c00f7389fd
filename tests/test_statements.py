"""Test that every report and job with a reference SQL statement returns the same rows as that statement."""

from importlib.resources import files

import pytest

from hearthlake import plans, reports
from hearthlake.plans import geography as geography_jobs
from hearthlake.plans import validation
from hearthlake.reports import (
    demand,
    geography,
    networks,
    quality,
    searches,
    visitors,
    wishes,
)
from hearthlake.sql import load_statement
from tests.support.spark import assert_matches_sql

MODULES = {
    reports: (demand, geography, networks, quality, searches, visitors, wishes),
    plans: (geography_jobs, validation),
}


def discover_sql_cases():
    for package, modules in MODULES.items():
        for name in sorted(
            file.name.removesuffix(".sql")
            for file in files(package).joinpath("sql").iterdir()
        ):
            function = next(
                getattr(module, name) for module in modules if hasattr(module, name)
            )
            yield pytest.param(function, load_statement(package, name), id=name)


parametrize_statements = pytest.mark.parametrize(
    ("function", "sql"), list(discover_sql_cases())
)


@parametrize_statements
def test_matches_sql_on_portal_sample(spark, portal_tables, function, sql):
    assert_matches_sql(function(spark, portal_tables), sql, portal_tables)


@parametrize_statements
def test_matches_sql_on_edge_cases_across_partitions(
    spark, awkward_tables, as_if_large, function, sql
):
    assert_matches_sql(function(spark, awkward_tables), sql, awkward_tables)
