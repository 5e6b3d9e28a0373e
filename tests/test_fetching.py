"""Test the fetch schedule against the reference model's crawl frontiers and in an end-to-end crawl."""

import datetime as dt
import json
from collections import Counter

from jobglean.plans.harvest import fetch_schedule, harvest_jobs
from tests.brute_force.crawl import Crawl
from tests.brute_force.postings import group_rows
from tests.odd_tables import START, write_rows, write_tables
from tests.support import collect_rows


def test_schedule_deduplicates_pending_requests_and_rate_limits_hosts(
    spark, sample_dir
):
    model = Crawl(sample_dir)
    schedule = collect_rows(fetch_schedule(spark, sample_dir))
    sent = {(row["kind"], *row["endpoint"], row["request"]) for row in model.captures}
    assert len({(row["method"], row["url"], row["params"]) for row in schedule}) == len(
        schedule
    )
    scheduled = []
    for row in schedule:
        request = (
            row["method"],
            row["url"],
            frozenset(json.loads(row["params"]).items()),
        )
        site_requests = [
            (requester["kind"], requester["site_url"], *request)
            for requester in row["awaited_by"]
        ]
        assert bool(sent.intersection(site_requests)) == (row["retry_at"] is not None)
        scheduled += site_requests

    pending_probe_sites = {row["site_url"] for row in model.probe_frontier()}
    next_pages = {
        (
            "list",
            site,
            model.detected[site]["method"],
            model.detected[site]["url"],
            frozenset(params.items()),
        )
        for site, (_, params) in model.walks.items()
        if params is not None and site not in pending_probe_sites
    }
    assert {
        request for request in scheduled if request[0] == "list"
    } - sent == next_pages - sent
    for _, rows in group_rows(schedule, "host"):
        assert max(Counter(row["send_minute"] for row in rows).values()) <= 30


def test_retries_respect_backoff_and_rate_limit(spark, tmp_path):
    site = "https://made-up.example"
    succeeded = [
        ("home", "", ""),
        ("probe", "/api/jobs", '{"jobs": []}'),
        ("list", "/api/jobs", '{"jobs": []}'),
    ]
    rows = [
        dict(kind=kind, url=site + path, body=body, status=200, fetched_at=START)
        for kind, path, body in succeeded
    ]
    # The failed probe ranks below the successful one. Detail retries are due a minute after these offsets (in seconds).
    failed = [
        ("probe", "/api/v1/jobs", 0),
        *(("detail", f"/job/{n}", n) for n in (-99, -98, -97, 200, 201, 202, 250)),
    ]
    for kind, path, seconds in failed:
        rows.append(
            dict(
                kind=kind,
                url=site + path,
                status=503,
                fetched_at=START + dt.timedelta(seconds=seconds),
            )
        )
    common_fields = dict(site_url=site, method="GET", content_type="application/json")
    captures = [
        row | common_fields | dict(capture_id=n, seq=n) for n, row in enumerate(rows)
    ]
    write_tables(
        tmp_path, {"site_lines": [dict(line_no=1, line=site)], "captures": captures}
    )

    schedule = collect_rows(
        fetch_schedule(spark, str(tmp_path), requests_per_minute=2, start=START)
    )
    assert f"{site}/api/v1/jobs" not in {row["url"] for row in schedule}
    deferred_minutes = sorted(
        row["send_minute"] for row in schedule if (row["retry_at"] or START) > START
    )
    due_minutes = sorted(
        row["send_minute"] for row in schedule if (row["retry_at"] or START) <= START
    )
    assert deferred_minutes == [5, 5, 6, 6] and due_minutes == [
        index // 2 for index in range(len(due_minutes))
    ]


def test_schedule_drives_crawl_to_completion(spark, tmp_path):
    site = "https://made-up.example"
    # Expected requests in crawl order, each with its mock response body. A body of None means HTTP 404.
    expected_requests = [
        ("", {}, "<script>apiUrl = '/api/v1/jobs'</script>"),
        ("/api/v1/jobs", {}, '{"jobs": [], "cursor": null}'),
        (
            "/api/v1/jobs",
            {"pageSize": "50"},
            '{"jobs": [{"id": 1, "title": "Cook"}], "cursor": "b"}',
        ),
        (
            "/api/v1/jobs",
            {"pageSize": "50", "cursor": "b"},
            '{"jobs": [{"id": 2, "title": "COOK"}], "cursor": "b"}',
        ),
        ("/job/1", {}, None),
        ("/jobs/1", {}, "<main>Cook for us</main>"),
    ]
    write_tables(tmp_path, {"site_lines": [dict(line_no=1, line=site)]})
    sent_count = 0
    while pending := collect_rows(fetch_schedule(spark, str(tmp_path))):
        for request in sorted(pending, key=lambda row: row["url"]):
            path, params, body = expected_requests[sent_count]
            assert (request["url"], json.loads(request["params"])) == (
                site + path,
                params,
            )
            response = dict(
                status=200 if body else 404,
                content_type="application/json",
                body=body,
                fetched_at=START,
            )
            capture = (
                request
                | response
                | dict(params=params, capture_id=sent_count, seq=sent_count)
            )
            write_rows(
                tmp_path / f"captures.parquet/sent-{sent_count}.parquet",
                "captures",
                [capture],
            )
            sent_count += 1
    assert sent_count == len(expected_requests)
    jobs = harvest_jobs(spark, str(tmp_path)).collect()
    assert [(job.title, job.description_text) for job in jobs] == [
        ("Cook", "Cook for us")
    ]
