"""Check that each job with a reference SQL definition matches its result exactly on corrupted and random input."""

import importlib
import importlib.util
from functools import partial

import pytest

from areapulse.cli import find_jobs
from areapulse.jobs.merges_sql import FEED_CURRENT_UPSERT_SQL
from areapulse.plans.benefits_sql import BENEFIT_RECIPIENTS_SQL, RELIEF_SHARES_SQL
from areapulse.plans.consents_sql import QUARTERLY_CONSENTS_SQL
from areapulse.plans.mobility_sql import MOBILITY_TREND_SQL
from areapulse.sources.feed_pages_sql import PULLED_RECORDS_SQL
from tests.support.compare import assert_matches_sql
from tests.support.parallel import check_in_parallel

JOBS = find_jobs()

# Jobs that reuse another SQL definition because they compute the same result with a different implementation.
SHARED_DEFINITIONS = {
    "feed_pages_load": PULLED_RECORDS_SQL,
    "pulled_records": PULLED_RECORDS_SQL,
    "relief_shares": RELIEF_SHARES_SQL,
    "consents_by_building_type": QUARTERLY_CONSENTS_SQL,
    "stream_feed_current": FEED_CURRENT_UPSERT_SQL,
    "stream_mobility_trend": MOBILITY_TREND_SQL,
    "stream_benefit_recipients": BENEFIT_RECIPIENTS_SQL,
}


def get_sql_definition(name: str) -> str | None:
    """Return the job's shared definition or ``<NAME>_SQL`` from its sibling ``_sql`` module, or None if absent."""
    module_name = f"{JOBS[name].__module__}_sql"
    if name in SHARED_DEFINITIONS or not importlib.util.find_spec(module_name):
        return SHARED_DEFINITIONS.get(name)
    return getattr(importlib.import_module(module_name), f"{name.upper()}_SQL", None)


JOBS_WITH_SQL = [name for name in JOBS if get_sql_definition(name)]


def check_definition(spark, input_dir, name):
    assert_matches_sql(
        JOBS[name](spark, input_dir), get_sql_definition(name), input_dir
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition_on_corrupted_samples(
    request, spark, rough_dir, name
):
    check_in_parallel(request, partial(check_definition, spark, rough_dir))


@pytest.mark.parametrize(
    "name", [name for name in JOBS_WITH_SQL if ".recipes." not in JOBS[name].__module__]
)
def test_job_matches_sql_definition_on_random_rows(request, spark, jumbled_dir, name):
    check_in_parallel(request, partial(check_definition, spark, jumbled_dir))
