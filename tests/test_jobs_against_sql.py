"""Check that every job with a reference SQL query matches that query on the sample tables."""

import sys

import pytest

from tallyhouse.cli import jobs
from tests.helpers import assert_matches_sql


def discover_jobs_with_sql() -> dict[str, tuple]:
    """Map each job `name` to (job, SQL) if its sibling `_sql` module defines a `NAME` constant."""
    pairs = {
        name: (
            job,
            getattr(sys.modules.get(f"{job.__module__}_sql"), name.upper(), None),
        )
        for name, job in jobs().items()
    }
    return {name: pair for name, pair in pairs.items() if pair[1]}


@pytest.mark.parametrize("name", discover_jobs_with_sql())
def test_job_output_matches_reference_sql(spark, data_dir, duck, name):
    job, query = discover_jobs_with_sql()[name]
    assert_matches_sql(job(spark, data_dir), duck, query)
