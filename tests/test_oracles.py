"""Every SQL file in plans/sql gives the same rows as the query of the same name."""

from __future__ import annotations

import pytest

from linetally.plans import audit, corpus, genome, graph, movies
from linetally.plans.sql import available, load
from linetally.streaming import jobs
from tests.compare import assert_same_as_sql

MODULES = (corpus, movies, genome, graph, audit, jobs)


def query(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", available())
def test_sql_matches_query(spark, sf001, name):
    assert_same_as_sql(query(name)(spark, sf001), sf001, load(name))
