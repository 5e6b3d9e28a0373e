"""Detect sites that changed between two crawls, infer repairs and re-harvest them.

Most jobs are still listed after a site changes, so the previous harvest serves as a baseline for the new crawl:

==========================  ==========================================================================
change                      repair
==========================  ==========================================================================
endpoint or pagination      use the probed endpoint and pagination type that match the most old values
posting key names           rename each key to the key that previously held its values
detail page layout          use the CSS selector that recovers the most old descriptions
==========================  ==========================================================================

Values and texts are compared by hash and counted with partial aggregation, so no site is collected into a single task.
The previous harvest is only used to select repairs; repaired jobs take all their values from the new crawl.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobglean.functions import json_values
from jobglean.functions.text import WHITE_SPACE, readable_text
from jobglean.operators.adverts import classify_details, selectable_spans
from jobglean.operators.discovery import PAGINATION_WORDS, UNPAGED, parse_site_list
from jobglean.operators.enrichment import LINK_KEYS
from jobglean.operators.listing import (
    LIST_COLUMNS,
    explode_page_items,
    extract_probe_schema_keys,
    walk_lists,
)
from jobglean.operators.normalization import (
    DATE_KEYS,
    POSTING_KEYS,
    may_be_date,
    with_date_posted,
)
from jobglean.operators.partitioning import filter_by_ids
from jobglean.plans.concurrency import run_concurrently
from jobglean.plans.harvest import (
    Harvest,
    prepare_harvest_inputs,
    harvest_sites,
    working_endpoints,
)
from jobglean.schemas import CAPTURES_SCHEMA, SITE_LINES_SCHEMA
from jobglean.sources.folders import new_temp_path, next_version, stored

# A site is healthy if at least this fraction of its jobs is intact.
MIN_HEALTHY_RATIO = 0.5
JOB_FINGERPRINT_SCHEMA = "site_url string, dedup_key string, traits struct<id string, text bigint, dated boolean, linked boolean>"

_ROUTE_COLUMNS = ["method", "url", "pagination_type"]
_NO_RENAMES = "{}"


# ---------------------------------------------------------------------------------------------------------------------
# Change detection
# ---------------------------------------------------------------------------------------------------------------------


def compute_job_fingerprints(jobs: DataFrame) -> DataFrame:
    """Compute a compact fingerprint of each job for ``compare_crawls``, with a hash in place of its description."""
    fingerprint = F.struct(
        F.col("job_id").alias("id"),
        F.xxhash64("description_text").alias("text"),
        F.col("date_posted").isNotNull().alias("dated"),
        F.col("apply_url").isNotNull().alias("linked"),
    )
    return jobs.select(
        F.col("source_site").alias("site_url"), "dedup_key", fingerprint.alias("traits")
    )


def compare_crawls(
    old_fingerprints: DataFrame, new_fingerprints: DataFrame
) -> DataFrame:
    """Return the old, new, found and intact job counts and the ``symptom`` for each site that previously had jobs.

    An old job is *found* if the new crawl has it with the same ID and has not lost its date. It is *intact* if it also
    has the same description and has not lost its apply URL. A site is healthy if at least half its old jobs are intact.
    """
    old, new = F.col("old"), F.col("new")
    is_found = old["id"].eqNullSafe(new["id"]) & (new["dated"] >= old["dated"])
    is_intact = (
        is_found & (old["text"] == new["text"]) & (new["linked"] >= old["linked"])
    )
    old_count = F.col("jobs_before")
    new_count = F.col("jobs_now")
    found_count = F.col("jobs_found")
    symptom = (
        F.when(F.col("jobs_intact") >= MIN_HEALTHY_RATIO * old_count, None)
        .when(new_count == 0, "endpoint")
        .when(found_count < MIN_HEALTHY_RATIO * F.least(new_count, old_count), "keys")
        .when(found_count < MIN_HEALTHY_RATIO * old_count, "paging")
        .otherwise("layout")
    )
    return (
        old_fingerprints.withColumnRenamed("traits", "old")
        .join(
            new_fingerprints.withColumnRenamed("traits", "new"),
            ["site_url", "dedup_key"],
            "full",
        )
        .groupBy("site_url")
        .agg(
            F.count(old).alias("jobs_before"),
            F.count(new).alias("jobs_now"),
            F.count_if(is_found).alias("jobs_found"),
            F.count_if(is_intact).alias("jobs_intact"),
        )
        .filter(old_count > 0)
        .withColumn("symptom", symptom)
    )


def _harvest_both_crawls(
    sites: DataFrame, old_captures: DataFrame, new_captures: DataFrame
) -> list[Harvest]:
    """Harvest both crawls with per-site deduplication. They are independent, so they run concurrently."""

    def harvest_crawl(captures: DataFrame) -> Harvest:
        endpoints, page_table = prepare_harvest_inputs(sites, captures)
        return harvest_sites(endpoints, captures, each_site=True, page_table=page_table)

    return run_concurrently(
        sites.sparkSession,
        lambda: harvest_crawl(old_captures),
        lambda: harvest_crawl(new_captures),
    )


def detect_site_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect breaking changes to each site's endpoint, posting keys, pagination or page layout between two crawls."""
    sites = parse_site_list(
        spark.read.schema(SITE_LINES_SCHEMA).parquet(f"{data_dir}/site_lines.parquet")
    )
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    recaptures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/recaptures.parquet"
    )
    old_harvest, new_harvest = _harvest_both_crawls(sites, captures, recaptures)
    changes = compare_crawls(
        compute_job_fingerprints(old_harvest.jobs),
        compute_job_fingerprints(new_harvest.jobs),
    )
    return changes.join(recaptures.select("site_url").distinct(), "site_url")


# ---------------------------------------------------------------------------------------------------------------------
# Repair selection
# ---------------------------------------------------------------------------------------------------------------------


def _explode_value_hashes(postings: DataFrame, *columns: str) -> DataFrame:
    """Explode postings to one row per non-empty ``key``, with value hashes ``as_text`` and, for dates, ``as_date``."""
    text, date = F.col("text"), F.col("date_posted")
    non_empty_text = F.array_remove(
        F.array(F.btrim(json_values.as_text(F.col("value")), F.lit(WHITE_SPACE))), ""
    )
    return (
        postings.select(
            *columns, "fetched_at", F.inline(json_values.entries_below(F.col("item")))
        )
        .filter(F.col("value").isNotNull())
        .withColumn("text", F.explode(non_empty_text))
        .withColumn("date_text", F.when(may_be_date(text), text))
        .transform(with_date_posted)
        .withColumns(
            {
                "as_text": F.xxhash64(text),
                "as_date": F.when(date.isNotNull(), F.xxhash64(date)),
            }
        )
    )


def count_shared_values(old_postings: DataFrame, new_postings: DataFrame) -> DataFrame:
    """Count the distinct ``values`` that each ``key`` of each new list shares with each known ``old_key``.

    Values not previously seen on the site are counted under a null ``old_key``. Dates are compared after parsing, since
    relative dates shift between crawls ("3 days ago" becomes "10 days ago").
    """
    digest = F.coalesce(
        F.when(F.col("key").isin(*DATE_KEYS), F.col("as_date")), "as_text"
    ).alias("digest")
    old_values = (
        _explode_value_hashes(old_postings, "site_url")
        .filter(F.col("key").isin(*POSTING_KEYS, *LINK_KEYS))
        .select("site_url", F.col("key").alias("old_key"), digest)
        .distinct()
    )
    candidate_digest = F.explode(F.array_compact(F.array("as_text", "as_date"))).alias(
        "digest"
    )
    return (
        _explode_value_hashes(new_postings, *LIST_COLUMNS)
        .select(*LIST_COLUMNS, "key", candidate_digest)
        .distinct()
        .join(old_values, ["site_url", "digest"], "left")
        .groupBy(*LIST_COLUMNS, "key", "old_key")
        .agg(F.count("*").alias("values"))
    )


def choose_routes(match_counts: DataFrame) -> DataFrame:
    """Select each site's list in ``count_shared_values`` with the most old values (at least one), then most overall."""
    return (
        match_counts.groupBy(*LIST_COLUMNS)
        .agg(
            F.sum(F.when(F.col("old_key").isNotNull(), F.col("values"))).alias("old"),
            F.sum("values").alias("all"),
        )
        .filter(F.col("old") > 0)
        .groupBy("site_url")
        .agg(F.max(F.struct("old", "all", *_ROUTE_COLUMNS)).alias("best"))
        .select("site_url", *(f"best.{name}" for name in _ROUTE_COLUMNS))
    )


def choose_renames(match_counts: DataFrame) -> DataFrame:
    """Infer ``(site_url, key_renames)`` from the ``count_shared_values`` output for one list per site.

    Each old key is matched to the new key sharing the most values; a new key with several matches keeps the strongest.
    Ties prefer an unchanged key name, then a new key that is not already a known posting or link key.
    """
    key, value_count = F.col("key"), F.col("values")
    is_unchanged = (key == F.col("old_key")).alias("stays")
    return (
        match_counts.filter(F.col("old_key").isNotNull())
        .groupBy("site_url", "old_key")
        .agg(
            F.max(
                F.struct(
                    value_count, is_unchanged, ~key.isin(*POSTING_KEYS, *LINK_KEYS), key
                )
            ).alias("heir")
        )
        .groupBy("site_url", "heir.key")
        .agg(
            F.max_by("old_key", F.struct("heir.values", "heir.stays", "old_key")).alias(
                "old_key"
            )
        )
        .filter(key != F.col("old_key"))
        .groupBy("site_url")
        .agg(
            F.to_json(
                F.map_from_entries(
                    F.sort_array(F.collect_list(F.struct(key, "old_key")))
                )
            ).alias("key_renames")
        )
    )


def choose_selectors(old_fingerprints: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the ``(site_url, selector)`` matching the most old descriptions; a null selector means default rules."""
    page = F.col("page")
    elements = F.transform(
        "spans", lambda span: F.substr(page, span["start"], span["length"])
    )
    texts = F.transform(elements, readable_text)
    matches = (
        classify_details(captures)
        .filter(page.isNotNull())
        .withColumn("spans", selectable_spans(page))
        .select(
            "site_url",
            F.inline(
                F.arrays_zip(
                    texts.alias("text"), F.col("spans.selectors").alias("selectors")
                )
            ),
        )
        .filter(F.col("text") != "")
        .withColumn("text", F.xxhash64("text"))
        .join(
            old_fingerprints.select("site_url", "traits.text"),
            ["site_url", "text"],
            "left_semi",
        )
        .select(
            "site_url",
            "text",
            F.posexplode("selectors").alias("preference", "selector"),
        )
        .groupBy("site_url", "selector", "text")
        .agg(F.min("preference").alias("preference"))
    )
    sort_key = F.struct(
        -F.col("descriptions"), F.col("selector").isNotNull(), "preference", "selector"
    )
    return (
        matches.groupBy("site_url", "selector")
        .agg(
            F.count("*").alias("descriptions"), F.min("preference").alias("preference")
        )
        .groupBy("site_url")
        .agg(F.min(sort_key)["selector"].alias("selector"))
    )


def heal_sites(
    sites: DataFrame, old_captures: DataFrame, new_captures: DataFrame, output_dir: str
) -> DataFrame:
    """Repair the sites flagged by ``compare_crawls`` and return one row for each.

    Writes a new version in ``output_dir`` with these rows as ``repairs``, which ``run_harvest`` accepts, and the
    re-harvested ``jobs``. ``jobs_recovered`` counts the old jobs intact after the repair; a site is ``healed`` if at
    least half are. A repair that lowers the intact count is discarded, and the row reports the detected endpoint.
    """
    spark = sites.sparkSession
    site_hash = F.xxhash64("site_url")
    work_dir = new_temp_path(spark, "healing")
    version_dir = next_version(spark, output_dir)
    old_harvest, new_harvest = _harvest_both_crawls(sites, old_captures, new_captures)
    old_fingerprints, unrepaired_jobs = run_concurrently(
        spark,
        lambda: stored(compute_job_fingerprints(old_harvest.jobs), f"{work_dir}/old"),
        lambda: stored(new_harvest.jobs, f"{work_dir}/new"),
    )
    changes = compare_crawls(
        old_fingerprints, compute_job_fingerprints(unrepaired_jobs)
    ).filter(F.col("symptom").isNotNull())
    broken_sites = stored(
        changes.join(new_captures.select("site_url").distinct(), "site_url"),
        f"{work_dir}/broken",
    )

    responses = filter_by_ids(new_captures, site_hash, broken_sites)
    new_pages = new_harvest.walk.page_table

    def evaluate_candidate_routes() -> DataFrame:
        # Try every responding endpoint with every pagination type, since renamed keys can make a job list undetectable.
        pagination_types = F.explode(F.lit([*PAGINATION_WORDS, UNPAGED]))
        candidate_routes = (
            extract_probe_schema_keys(responses)
            .dropna()
            .withColumn("pagination_type", pagination_types)
        )
        pagination = walk_lists(candidate_routes, responses, page_table=new_pages)
        old_pages = filter_by_ids(
            old_harvest.walk.pages, site_hash, broken_sites
        ).select("site_url", "page_id", "array_key")
        counts = count_shared_values(
            explode_page_items(old_pages, old_harvest.walk.page_table),
            pagination.items(*LIST_COLUMNS),
        )
        return stored(counts, f"{work_dir}/evidence")

    match_counts, selectors = run_concurrently(
        spark,
        evaluate_candidate_routes,
        lambda: stored(
            choose_selectors(old_fingerprints, responses), f"{work_dir}/selectors"
        ),
    )

    routes = choose_routes(match_counts)
    route = F.struct("method", F.col("url").alias("endpoint"), "pagination_type")
    proposed_repairs = (
        broken_sites.join(
            routes.select("site_url", route.alias("route")), "site_url", "left"
        )
        .join(
            new_harvest.endpoints.select("site_url", route.alias("detected")),
            "site_url",
            "left",
        )
        .join(
            choose_renames(match_counts.join(routes, LIST_COLUMNS)), "site_url", "left"
        )
        .join(selectors, "site_url", "left")
        .withColumn("route", F.coalesce("route", "detected"))
        .fillna({"key_renames": _NO_RENAMES})
    )
    proposed_repairs = stored(proposed_repairs, f"{work_dir}/proposals")

    endpoints = working_endpoints(
        sites.join(broken_sites, "site_url", "left_semi"),
        responses,
        repairs=proposed_repairs.select("*", "route.*"),
    )
    repaired_harvest = harvest_sites(
        endpoints, responses, each_site=True, page_table=new_pages
    )
    repaired_jobs = stored(repaired_harvest.jobs, f"{work_dir}/repaired")
    recovery_counts = compare_crawls(
        old_fingerprints, compute_job_fingerprints(repaired_jobs)
    ).select(
        "site_url",
        F.col("jobs_now").alias("jobs_after"),
        F.col("jobs_intact").alias("jobs_recovered"),
    )
    is_applied = F.col("is_made")
    fallback_values = {
        "route": F.col("detected"),
        "key_renames": F.lit(_NO_RENAMES),
        "selector": F.lit(None),
        "jobs_after": F.col("jobs_now"),
        "jobs_recovered": F.col("jobs_intact"),
    }
    outcomes = (
        proposed_repairs.join(recovery_counts, "site_url")
        .withColumn("is_made", F.col("jobs_recovered") >= F.col("jobs_intact"))
        .withColumns(
            {
                name: F.when(is_applied, F.col(name)).otherwise(value)
                for name, value in fallback_values.items()
            }
        )
        .withColumn(
            "healed",
            F.col("jobs_recovered") >= MIN_HEALTHY_RATIO * F.col("jobs_before"),
        )
        .checkpoint()
    )

    candidate_jobs = repaired_jobs.withColumn("is_made", F.lit(True)).unionByName(
        unrepaired_jobs.withColumn("is_made", F.lit(False))
    )
    repair_flags = outcomes.select(F.col("site_url").alias("source_site"), is_applied)
    candidate_jobs.join(repair_flags, repair_flags.columns, "left_semi").select(
        *repaired_jobs.columns
    ).write.parquet(f"{version_dir}/jobs")
    repairs = outcomes.select(
        "site_url",
        "symptom",
        "jobs_before",
        "jobs_now",
        "route.*",
        "key_renames",
        "selector",
        "jobs_after",
        "jobs_recovered",
        "healed",
    )
    return stored(repairs, f"{version_dir}/repairs")


def heal_changed_sites(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair sites that broke between two crawls and return each one's endpoint, key renames, selector and outcome."""
    sites = parse_site_list(
        spark.read.schema(SITE_LINES_SCHEMA).parquet(f"{data_dir}/site_lines.parquet")
    )
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    recaptures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/recaptures.parquet"
    )
    return heal_sites(
        sites, captures, recaptures, output_dir or new_temp_path(spark, "repairs")
    )
