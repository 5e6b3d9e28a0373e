"""Check every query that has an exact result against its reference SQL or brute-force reference model."""

import functools
import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from jobglean.cli import JOBS
from jobglean.operators import adverts, discovery, history, monitoring, normalization
from jobglean.plans.harvest import EmptySiteListError
from jobglean.sources import storage
from jobglean.streaming import jobs as streaming_jobs
from tests.brute_force.crawl import Crawl
from tests.support import assert_same_rows, collect_rows, sql_rows

SQL_REFERENCES = {
    "load_site_list": discovery.LISTED_SITES_SQL,
    "rejected_site_lines": discovery.REJECTED_LINES_SQL,
    "site_spelling_groups": discovery.SPELLING_GROUPS_SQL,
    "placeholder_detail_pages": adverts.PLACEHOLDER_PAGES_SQL,
    "strip_html_tags": normalization.STRIPPED_PAGES_SQL,
    "export_jobs_json": storage.EXPORTED_JOBS_SQL,
    "append_stats_csv": storage.STATS_HISTORY_SQL,
    "site_health": monitoring.SITE_HEALTH_SQL,
    "failure_streaks": monitoring.FAILURE_STREAKS_SQL,
    "yield_drop_alerts": monitoring.YIELD_DROPS_SQL,
    "daily_run_report": monitoring.DAILY_REPORT_SQL,
    "postings_since_last_run": monitoring.POSTINGS_SINCE_LAST_RUN_SQL,
    "retry_queue": monitoring.RETRY_QUEUE_SQL,
    "host_request_rates": monitoring.HOST_RATES_SQL,
    "job_changes": history.JOB_CHANGES_SQL,
    "job_versions": history.JOB_VERSIONS_SQL,
    "job_open_spells": history.OPEN_SPELLS_SQL,
    "weekly_new_jobs": history.WEEKLY_NEW_JOBS_SQL,
    "top_titles_by_location": history.TOP_TITLES_SQL,
    "dedup_collisions": history.KEY_COLLISIONS_SQL,
    "cross_site_duplicates": history.CROSS_SITE_DUPLICATES_SQL,
    "stream_fetch_health": streaming_jobs.FETCH_HEALTH_SQL,
    "stream_site_visits": streaming_jobs.SITE_VISITS_SQL,
    "stream_page_progress": streaming_jobs.PAGE_PROGRESS_SQL,
}
JOBS_WITH_MODEL = [name for name in JOBS if hasattr(Crawl, name)]
JOBS_REQUIRING_SITES = (
    "harvest_jobs",
    "harvest_jobs_list_only",
    "harvest_resume",
    "harvest_new_jobs",
    "harvest_and_monitor",
    "harvest_losses",
    "expire_closed_jobs",
)
JOBS_WITHOUT_REFERENCE = [
    name for name in JOBS if name not in [*SQL_REFERENCES, *JOBS_WITH_MODEL]
]
# Physical operators that compare every pair of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

get_reference_model = functools.cache(Crawl)


@pytest.fixture(scope="module")
def result_of(request, spark):
    """``result_of(name, data_dir)`` checks a query's physical plan for unscalable operators and returns its rows.

    Small jobs leave most cores idle, so the queries for all selected tests are submitted to a thread pool up front.
    """
    pool = ThreadPoolExecutor(max_workers=5)

    def run_query(name, data_dir):
        result = JOBS[name](spark, data_dir)
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
        return collect_rows(result)

    @functools.cache
    def submit_query(name, data_dir):
        return pool.submit(run_query, name, data_dir)

    for params in (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ):
        submit_query(params["name"], request.getfixturevalue(params["data_dir"]))
    yield lambda name, data_dir: submit_query(name, data_dir).result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_REFERENCES)
def test_query_matches_reference_sql(result_of, data_dir, name):
    assert_same_rows(
        result_of(name, data_dir), sql_rows(data_dir, SQL_REFERENCES[name])
    )


@pytest.mark.parametrize("name", JOBS_WITH_MODEL)
def test_query_matches_reference_model(result_of, data_dir, name):
    if name in JOBS_REQUIRING_SITES and not get_reference_model(data_dir).listings:
        with pytest.raises(EmptySiteListError):
            result_of(name, data_dir)
        return
    reference_fn = getattr(get_reference_model(data_dir), name)
    args = []
    if "markups" in inspect.signature(reference_fn).parameters:
        # HTML serialization is unspecified, so the model reuses the extracted markup and checks the text independently.
        args = [
            {
                row["capture_id"]: row["markup"]
                for row in result_of("detail_html_description", data_dir)
            }
        ]
    assert_same_rows(result_of(name, data_dir), reference_fn(*args))


@pytest.mark.parametrize("data_dir", ["empty_dir"], indirect=True)
@pytest.mark.parametrize("name", JOBS_WITHOUT_REFERENCE)
def test_query_without_reference_handles_empty_tables(result_of, data_dir, name):
    if name in JOBS_REQUIRING_SITES:
        with pytest.raises(EmptySiteListError):
            result_of(name, data_dir)
    else:
        assert result_of(name, data_dir) == []
