"""Small synthetic career sites for tests that simulate a specific site change or failure."""

import datetime as dt
import json

from tests.odd_tables import START, write_tables

TITLES = [
    "Senior Cook",
    "Junior Cook",
    "Senior Pilot",
    "Junior Pilot",
    "Lead Baker",
    "Lead Pilot",
]
WEEK = dt.timedelta(days=7)


def make_site_url(site):
    return f"https://{site}.example"


def parse_site_name(url):
    return url.removeprefix("https://").removesuffix(".example")


def make_response(site, kind, path, body, status=200, **params):
    content = dict(body=body, content_type="text/html")
    if not isinstance(body, str):
        content = dict(body=json.dumps(body), content_type="application/json")
    url_fields = dict(
        site_url=make_site_url(site), url=make_site_url(site) + path, params=params
    )
    return dict(kind=kind, method="GET", seq=1, status=status) | url_fields | content


def make_probe(site, path="/api/jobs", pagination_hint="homepage"):
    """Build an accepted probe response whose ``pagination_hint`` key suggests the pagination style."""
    return make_response(site, "probe", path, {"jobs": [], pagination_hint: "/"})


def page(site, page_number, body, status=200, path="/api/jobs"):
    return make_response(
        site, "list", path, body, status, page=str(page_number), pageSize="50"
    )


def write_crawls(data_dir, sites, first_crawl, second_crawl=()):
    """Write the site list and the responses from two crawls one week apart."""
    tables = dict(
        site_lines=[
            dict(line_no=line_no, line=make_site_url(site))
            for line_no, site in enumerate(sites)
        ]
    )
    for table_name, rows, fetched_at in (
        ("captures", first_crawl, START),
        ("recaptures", second_crawl, START + WEEK),
    ):
        tables[table_name] = [
            row | dict(capture_id=capture_id, fetched_at=fetched_at)
            for capture_id, row in enumerate(rows)
        ]
    write_tables(data_dir, tables)
