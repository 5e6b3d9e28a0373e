"""Match postings to their detail responses and enrich them with the extracted fields.

A posting's detail page may be at its own link or at any of ten URLs built from its id. Rather than join
eleven candidates per posting, the posting id is parsed out of each captured URL, so a
posting needs only two lookups: one by link and one by id.

Matching uses URLs only. The selected responses are then parsed once each, without shuffling their bodies.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobglean.functions import json_values
from jobglean.functions.text import (
    readable_text,
    resolve_link,
    site_base_url,
    without_dot_segments,
)
from jobglean.operators.adverts import (
    advert_contents,
    classify_details,
    detail_responses,
    usable_answers,
)
from jobglean.operators.normalization import POSTING_KEYS, extract_field_value
from jobglean.operators.partitioning import extract_by_ids
from jobglean.schemas import CAPTURES_SCHEMA, RAW_POSTINGS_SCHEMA
from jobglean.sources.folders import new_temp_path, stored

# Keys used to locate a posting's detail page, in order of preference.
LINK_ID_KEYS = (
    "id",
    "jobId",
    "job_id",
    "requisitionId",
    "requisition_id",
    "positionId",
)
LINK_KEYS = (
    "url",
    "jobUrl",
    "job_url",
    "detailUrl",
    "detail_url",
    "link",
    "href",
    "applicationUrl",
)

# Site-relative path prefixes that form a detail URL when the posting id is appended, in priority order.
DETAIL_PATHS = [
    "job/",
    "jobs/",
    "careers/",
    "position/",
    "requisition/",
    "job-detail/",
    "job-details/",
    "api/job/",
    "api/jobs/",
    "services/JobDetail?id=",
]
# Paths retried as a final fallback, as API calls that accept only JSON.
API_PATHS = ["api/job/", "api/jobs/", "services/JobDetail?id="]

# Broadcast threshold for the site selector table, whose size is estimated as its text plus 64 bytes per row.
_MAX_BROADCAST_BYTES = 100_000_000

_DOT_SEGMENT = r"(?:\A|/)\.\.?(?:[/?#]|\z)"
_DETAIL_PATH_PATTERN = r"(?s)\A({})(.*)".format("|".join(map(re.escape, DETAIL_PATHS)))


# ---------------------------------------------------------------------------------------------------------------------
# Candidate detail URLs
# ---------------------------------------------------------------------------------------------------------------------


def with_links(postings: DataFrame) -> DataFrame:
    """Add ``link_id``, ``link`` and the absolute ``link_url`` to rows with a parsed ``posting``.

    All three are null for a posting without a ``site_url``.
    """
    posting = F.col("posting")
    has_site = F.col("site_url") != ""
    link_id = json_values.first_truthy_text(posting, LINK_ID_KEYS)
    link = F.get(
        F.filter(
            json_values.get_string_values(posting, LINK_KEYS), lambda text: text != ""
        ),
        0,
    )
    linked = postings.withColumns(
        {"link_id": F.when(has_site, link_id), "link": F.when(has_site, link)}
    )
    return linked.withColumn("link_url", resolve_link(F.col("site_url"), F.col("link")))


def _candidate_urls(paths: Sequence[str]) -> Column:
    """Build a posting's candidate URLs, indexed by candidate number; null where the link or id is missing."""
    base_urls = F.array_repeat(site_base_url(F.col("site_url")), len(paths))
    id_urls = F.zip_with(
        base_urls,
        F.lit(paths),
        lambda base_url, path: F.concat(base_url, path, "link_id"),
    )
    return F.concat(F.array("link_url"), F.transform(id_urls, without_dot_segments))


def posting_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail page id and absolute URL for each posting that has a site."""
    raw = spark.read.schema(RAW_POSTINGS_SCHEMA).parquet(
        f"{data_dir}/raw_postings.parquet"
    )
    return (
        raw.filter(F.col("site_url") != "")
        .withColumn(
            "posting",
            F.explode(
                json_values.parse_members(F.col("payload"), LINK_ID_KEYS + LINK_KEYS)
            ),
        )
        .transform(with_links)
        .select("posting_id", "link_id", "link", "link_url")
    )


def detail_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's candidate detail URLs, numbered in order of preference."""
    raw = spark.read.schema(RAW_POSTINGS_SCHEMA).parquet(
        f"{data_dir}/raw_postings.parquet"
    )
    return (
        raw.withColumn(
            "posting",
            F.explode(
                json_values.parse_members(F.col("payload"), LINK_ID_KEYS + LINK_KEYS)
            ),
        )
        .transform(with_links)
        .select(
            "posting_id",
            F.posexplode(_candidate_urls(DETAIL_PATHS + API_PATHS)).alias(
                "candidate_no", "url"
            ),
        )
        .filter(F.col("url").isNotNull())
        .withColumn("json_only", F.col("candidate_no") > len(DETAIL_PATHS))
    )


# ---------------------------------------------------------------------------------------------------------------------
# Matching
# ---------------------------------------------------------------------------------------------------------------------


def _join_candidate_urls(links: DataFrame, captured_urls: DataFrame) -> DataFrame:
    """Left join postings to the ``captured_urls`` that match their candidate URLs, adding ``candidate_no``.

    Both sides come straight from this join's shuffles, so AQE can split skewed partitions when postings share a link.
    """

    def make_key(by_id: bool, value: Column, candidate_no: Column) -> Column:
        return F.struct(
            F.lit(by_id).alias("by_id"),
            value.alias("lookup"),
            candidate_no.cast("int").alias("number"),
        )

    # An id such as "../7" cannot be recovered from a URL, so use all its candidate URLs as join keys.
    default_keys = F.array(
        make_key(False, F.col("link_url"), F.lit(0)),
        make_key(True, F.col("link_id"), F.lit(None)),
    )
    fallback_keys = F.transform(
        _candidate_urls(DETAIL_PATHS),
        lambda candidate, i: make_key(False, candidate, i),
    )
    posting_keys = F.when(
        F.col("link_id").rlike(_DOT_SEGMENT), fallback_keys
    ).otherwise(default_keys)
    keyed_links = links.select(
        "*",
        F.inline_outer(
            F.filter(posting_keys, lambda entry: entry["lookup"].isNotNull())
        ),
    )

    # Key each captured URL by the full URL and, if it is under a detail path, by the id after that path.
    url = F.col("url")
    base_url = F.col("folder")
    relative_url = F.col("below_site")
    path, parsed_id = (
        F.regexp_extract(relative_url, _DETAIL_PATH_PATTERN, group) for group in (1, 2)
    )
    url_key = make_key(False, url, F.lit(None))
    id_key = make_key(True, parsed_id, F.array_position(F.lit(DETAIL_PATHS), path))
    capture_keys = F.when(path != "", F.array(url_key, id_key)).otherwise(
        F.array(url_key)
    )
    keyed_urls = (
        captured_urls.withColumn("folder", site_base_url(F.col("site_url")))
        .withColumn("folder", without_dot_segments(base_url))
        .withColumn(
            "below_site",
            F.when(url.startswith(base_url), F.substr(url, F.length(base_url) + 1)),
        )
        .select(*captured_urls.columns, F.inline(capture_keys))
        .withColumnRenamed("number", "path_no")
    )

    # Force a sort-merge join: URLs compress so well that Spark would underestimate their size and broadcast them.
    joined = keyed_links.join(
        keyed_urls.hint("merge"), ["lookup", "by_id", "site_url"], "left"
    )
    return joined.withColumn(
        "candidate_no", F.when(url.isNotNull(), F.coalesce("number", "path_no"))
    )


def best_details(
    links: DataFrame, details: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return each posting's ``key_cols``, which must uniquely identify it, with its best match in ``details``.

    ``links`` comes from ``with_links``, and ``details`` has one row per ``site_url`` and ``url``. The detail columns
    and ``candidate_no`` are null for unmatched postings.
    """
    candidate = F.struct("candidate_no", *details.drop("site_url").columns)
    return (
        _join_candidate_urls(links, details)
        .groupBy(*key_cols)
        .agg(F.min_by(candidate, "candidate_no").alias("winner"))
        .select(*key_cols, "winner.*")
    )


def select_detail_captures(
    links: DataFrame, captures: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return each posting's ``key_cols``, which must uniquely identify it, with its detail ``capture_id`` or null.

    The result is materialized because ``with_contents`` reads it several times.
    """
    matches = best_details(
        links, usable_answers(detail_responses(captures)), key_cols
    ).select(*key_cols, "capture_id")
    return stored(matches, new_temp_path(links.sparkSession, "winners"))


def with_contents(
    matches: DataFrame, captures: DataFrame, selectors: DataFrame | None = None
) -> DataFrame:
    """Add ``description`` and ``application_url`` to the output of ``select_detail_captures``; null if unmatched.

    The matched ids filter the scan, so no other body is parsed or sent to Python. Captures are deduplicated after
    the join, so that AQE can split skewed partitions when postings share a detail page. ``selectors`` provides
    site-specific description selectors as ``(site_url, selector)``.
    """
    is_matched = F.col("capture_id").isNotNull()
    if selectors is not None:
        size = (
            selectors.agg(
                F.sum(64 + F.octet_length(F.concat_ws("", "site_url", "selector")))
            ).first()[0]
            or 0
        )
        selectors = selectors.hint(
            "broadcast" if size <= _MAX_BROADCAST_BYTES else "merge"
        )

    def extract_contents(responses: DataFrame) -> DataFrame:
        if selectors is None:
            return advert_contents(responses)
        return advert_contents(
            responses.join(selectors, "site_url", "left"), "selector"
        )

    contents = extract_by_ids(captures, F.col("capture_id"), matches, extract_contents)
    return (
        matches.filter(is_matched)
        .join(contents.hint("merge"), "capture_id")
        .unionByName(matches.filter(~is_matched), allowMissingColumns=True)
        .dropDuplicates(matches.drop("capture_id").columns)
    )


def _match_postings(raw_postings: DataFrame, details: DataFrame) -> DataFrame:
    """Return each posting's id and site with its first candidate URL found in ``details``."""
    posting = F.explode(
        json_values.parse_members(F.col("payload"), LINK_ID_KEYS + LINK_KEYS)
    )
    links = with_links(raw_postings.withColumn("posting", posting))
    return best_details(links, details, ["posting_id", "site_url"])


def match_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each posting to its first candidate URL with a usable response; null if there is none."""
    raw = spark.read.schema(RAW_POSTINGS_SCHEMA).parquet(
        f"{data_dir}/raw_postings.parquet"
    )
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    matches = _match_postings(raw, usable_answers(classify_details(captures), "format"))
    return matches.select("posting_id", "candidate_no", "url", "capture_id", "format")


def detail_pattern_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site's URL patterns by how often they were selected, so later crawls can try the best first."""
    raw = spark.read.schema(RAW_POSTINGS_SCHEMA).parquet(
        f"{data_dir}/raw_postings.parquet"
    )
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    # Each window partition has at most eleven rows.
    site_window = Window.partitionBy("site_url")
    return (
        _match_postings(raw, usable_answers(detail_responses(captures)))
        .filter(F.col("candidate_no").isNotNull())
        .groupBy("site_url", "candidate_no")
        .agg(F.count("*").alias("wins"))
        .withColumn("share", F.col("wins") / F.sum("wins").over(site_window))
        .withColumn(
            "preference",
            F.row_number().over(site_window.orderBy(F.desc("wins"), "candidate_no")),
        )
    )


def pending_details(links: DataFrame, captures: DataFrame, key: str) -> DataFrame:
    """Return ``(key, site_url, url)`` with the first untried candidate URL of each posting without a usable detail."""
    failed = captures.filter(
        (F.col("kind") == "detail")
        & ~F.col("status").between(200, 299).eqNullSafe(True)
    )
    tried_urls = (
        detail_responses(captures)
        .select(
            "site_url", "url", F.struct("seq", "capture_id", "usable").alias("response")
        )
        .unionByName(failed.select("site_url", "url"), allowMissingColumns=True)
        .groupBy("site_url", "url")
        .agg(F.min("response")["usable"].alias("usable"))
    )
    untried_urls = F.filter(
        _candidate_urls(DETAIL_PATHS),
        lambda url, i: url.isNotNull() & ~F.array_contains("tried_numbers", i),
    )
    return (
        _join_candidate_urls(links, tried_urls)
        .groupBy(key, "site_url", "link_id", "link_url")
        .agg(
            F.count_if("usable").alias("usable_answers"),
            F.collect_set("candidate_no").alias("tried_numbers"),
        )
        .filter(F.col("usable_answers") == 0)
        .select(key, "site_url", F.explode(F.slice(untried_urls, 1, 1)).alias("url"))
    )


def detail_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct detail URLs to fetch next, with the count and lowest id of their pending postings."""
    raw = spark.read.schema(RAW_POSTINGS_SCHEMA).parquet(
        f"{data_dir}/raw_postings.parquet"
    )
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    posting = F.explode(
        json_values.parse_members(F.col("payload"), LINK_ID_KEYS + LINK_KEYS)
    )
    links = with_links(raw.withColumn("posting", posting))
    return (
        pending_details(links, captures, "posting_id")
        .groupBy("site_url", "url")
        .agg(
            F.count("*").alias("postings"),
            F.min("posting_id").alias("first_posting_id"),
        )
    )


# ---------------------------------------------------------------------------------------------------------------------
# Enrichment
# ---------------------------------------------------------------------------------------------------------------------

_BETWEEN_BRACES = r"(?s)\{\s*+(.*)}"
_ESCAPED_ASCII = r"\\u00[2-7]"


def _merge_json(payload: Column, additions: Column, added_keys: Column) -> Column:
    """Merge the JSON object ``additions`` into ``payload``, overwriting existing keys, and return the JSON string.

    Most payloads have none of the added keys and use string concatenation; only the rest are parsed and reserialized.
    """

    def serialize_entry(entry: Column) -> Column:
        quoted_key = F.btrim(F.to_json(F.array(entry["key"])), F.lit("[]"))
        return F.concat_ws(":", quoted_key, json_values.as_json(entry["value"]))

    entries = F.map_entries(F.get(json_values.parse_object(payload), 0))
    retained_entries = F.filter(
        entries, lambda entry: ~F.array_contains(added_keys, entry["key"])
    )
    reserialized_text = F.array_join(
        F.transform(retained_entries, serialize_entry), ","
    )
    may_conflict = F.exists(
        added_keys, lambda key: payload.contains(F.concat(key, F.lit('"')))
    )
    original_text = F.regexp_extract(payload, _BETWEEN_BRACES, 1)
    retained_text = F.when(
        may_conflict | payload.rlike(_ESCAPED_ASCII), reserialized_text
    ).otherwise(original_text)

    parts = F.array_remove(
        F.array(retained_text, F.regexp_extract(additions, _BETWEEN_BRACES, 1)), ""
    )
    return F.when(additions == "{}", payload).otherwise(
        F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}"))
    )


def enrich_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the description and application URL from each posting's detail page, as columns and in its JSON.

    Postings with a missing or empty detail are left unchanged. Matching uses only the links; the
    payloads are joined back afterwards.
    """
    raw = spark.read.schema(RAW_POSTINGS_SCHEMA).parquet(
        f"{data_dir}/raw_postings.parquet"
    )
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )

    posting = F.explode(
        json_values.parse_members(F.col("payload"), LINK_ID_KEYS + LINK_KEYS)
    )
    links = with_links(raw.withColumn("posting", posting))
    matches = with_contents(
        select_detail_captures(links, captures, ["posting_id"]), captures
    )

    description = F.col("description")
    is_html = description.contains("<") & description.contains(">")
    additions = F.struct(
        description.alias("full_description"),
        is_html.alias("description_html"),
        "application_url",
    )
    return (
        matches.join(raw.select("posting_id", "payload").hint("merge"), "posting_id")
        .withColumn("additions", F.to_json(additions, {"ignoreNullFields": "true"}))
        .withColumn("added_keys", F.json_object_keys("additions"))
        .select(
            "posting_id",
            "capture_id",
            F.when(description.isNotNull(), readable_text(description)).alias(
                "description_text"
            ),
            is_html.alias("is_html"),
            "application_url",
            _merge_json(
                F.col("payload"), F.col("additions"), F.col("added_keys")
            ).alias("job_json"),
        )
    )


def enrichment_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fields that detail pages add or change per site, to show where fetching them is worthwhile."""
    raw = spark.read.schema(RAW_POSTINGS_SCHEMA).parquet(
        f"{data_dir}/raw_postings.parquet"
    )
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    postings = (
        raw.filter(F.col("site_url") != "")
        .withColumn(
            "posting",
            F.explode(
                json_values.parse_members(F.col("payload"), POSTING_KEYS + LINK_KEYS)
            ),
        )
        .withColumn(
            "listed_url",
            F.coalesce(extract_field_value(F.col("posting"), "apply_url"), F.lit("")),
        )
        .withColumn(
            "listed_description",
            extract_field_value(F.col("posting"), "description_html"),
        )
        .withColumn("was_described", readable_text(F.col("listed_description")) != "")
        .transform(with_links)
    )
    matches = select_detail_captures(
        postings, captures, ["posting_id", "site_url", "was_described", "listed_url"]
    )
    listed_url = F.col("listed_url")
    application_url = F.col("application_url")
    return (
        with_contents(matches, captures)
        .withColumn("describes", readable_text(F.col("description")) != "")
        .groupBy("site_url")
        .agg(
            F.count("*").alias("postings"),
            F.count("capture_id").alias("matched"),
            F.count_if(F.col("describes") & ~F.col("was_described")).alias(
                "descriptions_gained"
            ),
            F.count_if((listed_url == "") & application_url.isNotNull()).alias(
                "apply_urls_gained"
            ),
            F.count_if((listed_url != "") & (listed_url != application_url)).alias(
                "apply_urls_changed"
            ),
        )
    )
