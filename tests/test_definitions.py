"""Check that every job with a reference SQL definition matches it on sample, messy and empty inputs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyward.definitions import list_definitions
from tallyward.functions.joins import HOT_KEY_SETTING
from tallyward.jobs import JOBS
from tests.compare import assert_matches_reference

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in list_definitions()]

# Jobs without reference SQL that return rows even on empty input: the bridge view, and one row per profiled column.
FIXED_ROW_COUNTS = {
    "publish_as_view": 10,
    "approx_feed_profile": 32,
    "publish_model_catalog": 111,
}

# Use a time zone with daylight saving, and force the join strategies and hot-key handling used for large inputs.
NON_DEFAULT_SESSION_CONF = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_SETTING: "3",
}


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def comparisons(request, spark, messy, feeds):
    """Run the selected jobs' comparisons concurrently, since a single small job leaves most cores idle."""
    source = {"messy": messy, "empty": feeds()}.get(
        request.param
    ) or f"{request.getfixturevalue('data_dir')}/sf0.001"
    settings = NON_DEFAULT_SESSION_CONF if request.param == "messy" else {}

    def compare(name):
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        assert_matches_reference(JOBS[name](session, source), source, name)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    selected = [case["name"] for case in cases if case["comparisons"] == request.param]
    batch_pool = ThreadPoolExecutor(4)
    stream_pool = ThreadPoolExecutor(1)
    yield {
        name: (stream_pool if name.startswith("stream_") else batch_pool).submit(
            compare, name
        )
        for name in selected
    }
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITH_REFERENCE_SQL]
)
def test_jobs_without_reference_sql_accept_empty_feeds(spark, feeds, name):
    assert JOBS[name](spark, feeds()).count() == FIXED_ROW_COUNTS.get(name, 0)
