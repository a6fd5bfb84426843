"""Every report with reference SQL gives the same rows as that SQL at sf0.01."""

from __future__ import annotations

import pytest

from marketlens import jobs, loads
from marketlens.reference_sql import load_all
from tests.compare import diff, duck, rows_of_spark, rows_of_sql

REFERENCE = load_all()


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql(spark, sf001, con, name):
    got = rows_of_spark(getattr(jobs if hasattr(jobs, name) else loads, name)(spark, sf001))
    want = rows_of_sql(con, REFERENCE[name])
    problems = diff(got, want)
    assert not problems, f"{name}:\n" + "\n".join(problems)
