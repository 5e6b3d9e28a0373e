"""Explicit schemas for the input tables, and the formats of the files that a run publishes."""

SITE_LINES_SCHEMA = "line_no bigint, line string"
CAPTURES_SCHEMA = (
    "capture_id bigint, site_url string, kind string, method string, url string, params map<string, string>, "
    "seq bigint, status int, content_type string, body string, fetched_at timestamp"
)
RAW_POSTINGS_SCHEMA = "posting_id bigint, batch_no int, site_url string, payload string, fetched_at timestamp"
JOB_ARCHIVE_SCHEMA = (
    "archive_id bigint, run_date date, source_site string, job_id string, title string, location string, "
    "apply_url string, description_html string, date_posted date"
)
STATS_LOG_SCHEMA = (
    "entry_no bigint, site_url string, logged_at string, status string, total_jobs_scraped string, "
    "endpoint_used string, error_message string"
)
CAPTURE_LABELS_SCHEMA = "capture_id bigint, genuine boolean, held_out boolean"
FIELD_EXAMPLES_SCHEMA = "example_id bigint, site_url string, key_name string, value_json string, label string, held_out boolean"
PAGES_SCHEMA = "page_id bigint, url string, html string"

TABLE_SCHEMAS = {
    "site_lines": SITE_LINES_SCHEMA,
    "captures": CAPTURES_SCHEMA,
    "recaptures": CAPTURES_SCHEMA,
    "raw_postings": RAW_POSTINGS_SCHEMA,
    "job_archive": JOB_ARCHIVE_SCHEMA,
    "stats_log": STATS_LOG_SCHEMA,
    "capture_labels": CAPTURE_LABELS_SCHEMA,
    "field_examples": FIELD_EXAMPLES_SCHEMA,
    "pages": PAGES_SCHEMA,
}

# Capture kinds, in crawl order.
CAPTURE_KINDS = ["home", "probe", "list", "detail"]

# The canonical job record, published as UTF-8 JSON Lines with null fields included.
JOB_SCHEMA = (
    "source_site string, job_id string, title string, location string, apply_url string, "
    "description_html string, description_text string, date_posted date"
)
JOB_FIELDS = (
    "source_site",
    "job_id",
    "title",
    "location",
    "apply_url",
    "description_html",
    "description_text",
    "date_posted",
)
JSON_OPTIONS = {"ignoreNullFields": "false", "encoding": "UTF-8", "lineSep": "\n"}

# The statistics history: CSV with RFC 4180 quoting. Its "timestamp" column maps to ``logged_at`` in tables.
STATS_FIELDS = (
    "site_url",
    "logged_at",
    "status",
    "total_jobs_scraped",
    "endpoint_used",
    "error_message",
)
STATS_HEADER = (
    "site_url",
    "timestamp",
    "status",
    "total_jobs_scraped",
    "endpoint_used",
    "error_message",
)
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # If unset, this defaults to the NUL character, which is then dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
NO_ENDPOINT = "No endpoint detected"

# Data that a run failed to harvest: a listed site, its list from a given page onward, or a single item on a page.
LOSSES_SCHEMA = "site_ord bigint, page_no int, item_no int, site_url string, reason string, capture_id bigint"
