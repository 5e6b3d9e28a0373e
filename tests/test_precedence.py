"""Tests that each output column is read from the highest-precedence source key present.

The key orders are hardcoded instead of imported, so that removing or reordering a key in the library fails a test.
"""

import json

from jobglean.operators import adverts, enrichment, listing, normalization
from tests.odd_tables import START, write_rows

SITE = "https://a.example"

# Source keys for each output column, highest precedence first.
POSTING_FIELDS = {
    "job_id": "id jobId job_id requisitionId requisition_id positionId position_id jobNumber job_number",
    "title": "title jobTitle job_title name position positionTitle position_title",
    "location": "location city cityState city_state address workLocation work_location officeLocation office_location",
    "apply_url": "application_url applyUrl apply_url applicationUrl url jobUrl job_url link href",
    "description_html": (
        "full_description description fullDescription jobDescription job_description details content body text"
    ),
    "date_posted": (
        "datePosted date_posted postedDate posted_date createdDate created_date publishDate publish_date posted "
        "created date"
    ),
}
LINK_FIELDS = {
    "link_id": "id jobId job_id requisitionId requisition_id positionId",
    "link": "url jobUrl job_url detailUrl detail_url link href applicationUrl",
}
DETAIL_FIELDS = {
    "description": (
        "description fullDescription full_description jobDescription job_description details content body text"
    ),
    "application_url": "applyUrl apply_url applicationUrl application_url applyLink apply_link url link",
}
CURSOR_FIELDS = {"next_cursor": "nextCursor next_cursor cursor continuationToken"}
ARRAY_FIELDS = {
    "title": "jobs requisitions positions results items data postings jobListings job_listings"
}


def make_precedence_cases(fields):
    """Build a (column, expected value, payload) test case for each source key.

    The payload lists the key after all lower-precedence keys. Values are dates, since every column accepts those.
    """
    cases = []
    for column, key_order in fields.items():
        items = [
            (key, f"2024-01-{day:02d}") for day, key in enumerate(key_order.split(), 1)
        ]
        cases += [
            (column, value, dict(reversed(items[rank:])))
            for rank, (_, value) in enumerate(items)
        ]
    return cases


def assert_precedence(result_df, id_col, fields):
    rows_by_id = {row[id_col]: row for row in result_df.collect()}
    for case_id, (column, expected, payload) in enumerate(
        make_precedence_cases(fields)
    ):
        assert (
            str(rows_by_id[case_id][column]).removeprefix(f"{SITE}/") == expected
        ), payload


def write_postings(data_dir, fields):
    postings = [
        dict(
            posting_id=case_id,
            site_url=SITE,
            payload=json.dumps(payload),
            fetched_at=START,
        )
        for case_id, (_, _, payload) in enumerate(make_precedence_cases(fields))
    ]
    write_rows(data_dir / "raw_postings.parquet", "raw_postings", postings)


def write_captures(data_dir, kind, bodies):
    response = dict(
        site_url=SITE,
        kind=kind,
        method="GET",
        url=SITE,
        status=200,
        content_type="application/json",
    )
    captures = [
        response | dict(capture_id=case_id, body=json.dumps(body))
        for case_id, body in enumerate(bodies)
    ]
    write_rows(data_dir / "captures.parquet", "captures", captures)


def test_job_fields(spark, tmp_path):
    write_postings(tmp_path, POSTING_FIELDS)
    assert_precedence(
        normalization.normalize_postings(spark, str(tmp_path)),
        "posting_id",
        POSTING_FIELDS,
    )


def test_links(spark, tmp_path):
    write_postings(tmp_path, LINK_FIELDS)
    assert_precedence(
        enrichment.posting_links(spark, str(tmp_path)), "posting_id", LINK_FIELDS
    )


def test_detail_fields(spark, tmp_path):
    write_captures(
        tmp_path,
        "detail",
        [payload for _, _, payload in make_precedence_cases(DETAIL_FIELDS)],
    )
    assert_precedence(
        adverts.detail_json_fields(spark, str(tmp_path)), "capture_id", DETAIL_FIELDS
    )


def test_cursors(spark, tmp_path):
    write_captures(
        tmp_path,
        "list",
        [payload for _, _, payload in make_precedence_cases(CURSOR_FIELDS)],
    )
    assert_precedence(
        listing.list_page_signals(spark, str(tmp_path)), "capture_id", CURSOR_FIELDS
    )


def test_posting_arrays(spark, tmp_path):
    pages = [
        {key: [{"title": value}] for key, value in payload.items()}
        for _, _, payload in make_precedence_cases(ARRAY_FIELDS)
    ]
    write_captures(tmp_path, "list", pages)
    assert_precedence(
        listing.list_page_items(spark, str(tmp_path)), "capture_id", ARRAY_FIELDS
    )
