"""End-to-end harvest pipeline: build unique jobs, per-site statistics and a loss report from captured responses.

All sites are processed in the same Spark jobs: detect each site's endpoint, paginate its job list, deduplicate the
postings, enrich them from detail pages and normalize them. Selection runs on narrow rows of keys and positions. Only
the selected postings and details are then read in full, and the jobs are written once.
"""

import datetime
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobglean.functions import json_values
from jobglean.functions.text import HTTP_URL, WHITE_SPACE, dedup_key
from jobglean.operators.deduplication import key_index, reset_seen_set, seen_keys
from jobglean.operators.discovery import (
    DEFAULT_VENDOR,
    OFFSET_BASED,
    pending_probes,
    parse_site_list,
    evaluate_probes,
)
from jobglean.operators.enrichment import (
    LINK_ID_KEYS,
    LINK_KEYS,
    pending_details,
    select_detail_captures,
    with_contents,
    with_links,
)
from jobglean.operators.listing import (
    ENDPOINT_COLUMNS,
    LIST_COLUMNS,
    PageTable,
    PaginationResult,
    find_truncated_lists,
    get_next_list_requests,
    parse_list_pages,
    extract_probe_schema_keys,
    walk_lists,
    with_items,
)
from jobglean.operators.monitoring import plan_retries, site_health
from jobglean.operators.normalization import (
    STAGING_COLUMNS,
    FIELD_ALIASES,
    POSTING_KEYS,
    extract_fields,
    extract_field_value,
    finish_jobs,
)
from jobglean.operators.partitioning import with_running_total
from jobglean.plans.concurrency import run_concurrently
from jobglean.schemas import (
    CAPTURES_SCHEMA,
    JOB_SCHEMA,
    JOB_FIELDS,
    CAPTURE_KINDS,
    LOSSES_SCHEMA,
    NO_ENDPOINT,
    SITE_LINES_SCHEMA,
    STATS_LOG_SCHEMA,
)
from jobglean.sources.buckets import BucketedTable
from jobglean.sources.folders import (
    list_committed_versions,
    new_temp_path,
    next_version,
    stored,
)
from jobglean.sources.storage import append_stats_history, publish_jobs

# Sort order of postings within a run; deduplication keeps the first posting of each job.
POSITION_COLUMNS = ("site_ord", "page_no", "item_no")


class EmptySiteListError(ValueError):
    """Raised when the site list contains no sites."""


# ---------------------------------------------------------------------------------------------------------------------
# Pipeline stages
# ---------------------------------------------------------------------------------------------------------------------


class Harvest(NamedTuple):
    """Outputs of the harvest stages. All are materialized except ``jobs``; materialize it before reusing it.

    ``firsts`` has the key and position of each job's first posting and, with enrichment, its detail's ``capture_id``.
    """

    endpoints: DataFrame
    walk: PaginationResult
    firsts: DataFrame
    jobs: DataFrame


def require_sites(sites: DataFrame) -> None:
    """Raise ``EmptySiteListError`` if the site list is empty."""
    if sites.isEmpty():
        raise EmptySiteListError("The site list is empty.")


def _get_selected_endpoints(sites: DataFrame, probe_results: DataFrame) -> DataFrame:
    unique_sites = sites.groupBy("site_url").agg(
        F.min("site_ord").alias("site_ord"), F.count("*").alias("listings")
    )
    return (
        probe_results.filter(F.col("chosen"))
        .select(*LIST_COLUMNS, "schema_keys")
        .join(unique_sites, "site_url")
    )


def _with_repaired_routes(
    probe_results: DataFrame, captures: DataFrame, repairs: DataFrame
) -> DataFrame:
    """Override each site's endpoint and pagination type with the repaired ones if that probe returned a JSON object."""
    routes = repairs.select("site_url", "method", "endpoint", "pagination_type").toDF(
        *LIST_COLUMNS
    )
    repaired = (
        extract_probe_schema_keys(captures).dropna().join(routes, ENDPOINT_COLUMNS)
    )
    unchanged = probe_results.select(*LIST_COLUMNS, "schema_keys", "chosen").join(
        repaired, "site_url", "left_anti"
    )
    return unchanged.unionByName(repaired.withColumn("chosen", F.lit(True)))


def working_endpoints(
    sites: DataFrame,
    captures: DataFrame,
    inspect_scripts: bool = True,
    vendor: str = DEFAULT_VENDOR,
    repairs: DataFrame | None = None,
) -> DataFrame:
    """Return each site's selected endpoint, first ``site_ord`` and number of site list entries (``listings``).

    If ``repairs`` (one row per site) is given, also include ``key_renames`` and ``selector`` for downstream stages.
    """
    probe_results = evaluate_probes(sites, captures, inspect_scripts, vendor)
    if repairs is None:
        endpoints = _get_selected_endpoints(sites, probe_results)
    else:
        repaired_endpoints = _get_selected_endpoints(
            sites, _with_repaired_routes(probe_results, captures, repairs)
        )
        endpoints = repaired_endpoints.join(
            repairs.select("site_url", "key_renames", "selector"), "site_url", "left"
        )
    return stored(endpoints, new_temp_path(sites.sparkSession, "endpoints"))


def prepare_harvest_inputs(
    sites: DataFrame,
    captures: DataFrame,
    inspect_scripts: bool = True,
    vendor: str = DEFAULT_VENDOR,
    repairs: DataFrame | None = None,
) -> tuple[DataFrame, PageTable]:
    """Build the inputs for ``harvest_sites`` by running ``working_endpoints`` and parsing list pages concurrently."""
    endpoints, page_table = run_concurrently(
        sites.sparkSession,
        lambda: working_endpoints(sites, captures, inspect_scripts, vendor, repairs),
        lambda: parse_list_pages(captures),
    )
    return endpoints, page_table


def _get_existing_columns(df: DataFrame, *optional_columns: str) -> list[str]:
    return [name for name in optional_columns if name in df.columns]


def _with_posting(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``posting`` column with the given ``keys`` of each ``item``, after applying any ``key_renames``."""
    item = F.col("item")
    if "key_renames" in items.columns:
        # Use a column so the renames are parsed once per posting; an inline expression parses them twice per field.
        items = items.withColumn(
            "renames", F.from_json("key_renames", "map<string, string>")
        )
        item = json_values.rename_keys(item, F.col("renames"))
    return items.withColumn("posting", json_values.get_members(item, keys))


def _extract_list_postings(pagination: PaginationResult, *columns: str) -> DataFrame:
    """Extract postings from the accepted pages, with the given page columns, their links and their ``dedup_key``."""
    posting = F.col("posting")
    return (
        pagination.items("site_url", *columns)
        .transform(
            _with_posting,
            FIELD_ALIASES["title"]
            + FIELD_ALIASES["location"]
            + LINK_ID_KEYS
            + LINK_KEYS,
        )
        .transform(with_links)
        .withColumn(
            "dedup_key",
            dedup_key(
                extract_field_value(posting, "title"),
                extract_field_value(posting, "location"),
                "site_url",
            ),
        )
    )


def harvest_sites(
    endpoints: DataFrame,
    captures: DataFrame,
    enrich: bool = True,
    seen: BucketedTable | None = None,
    each_site: bool = False,
    page_table: PageTable | None = None,
) -> Harvest:
    """Harvest jobs not in ``seen`` from ``working_endpoints``, keeping each job's first posting, key and position.

    With ``each_site``, deduplication is per site, so two URL variants of the same site both keep their jobs.
    Pass ``page_table`` to reuse list pages already parsed from ``captures``.
    """
    site_columns = ["site_ord", *_get_existing_columns(endpoints, "key_renames")]
    page_columns = [*site_columns, "page_no"]
    page_keys = ["site_url", *page_columns, "page_id", "array_key"]
    pagination = walk_lists(endpoints, captures, *site_columns, page_table=page_table)

    posting_ref = F.struct(
        *page_keys, "item_no", *(["link_id", "link_url"] if enrich else [])
    )
    first_postings = (
        _extract_list_postings(pagination, *page_columns)
        .groupBy("dedup_key", *(["site_ord"] if each_site else []))
        .agg(F.min_by(posting_ref, F.struct(*POSITION_COLUMNS)).alias("first"))
        .select("dedup_key", "first.*")
    )
    if seen is not None:
        first_postings = seen.joined_to(first_postings, "left_anti")
    if enrich:
        first_postings = select_detail_captures(
            first_postings, captures, ["dedup_key", *page_keys, "item_no"]
        )
    else:
        first_postings = stored(
            first_postings, new_temp_path(captures.sparkSession, "firsts")
        )

    selected_items = F.transform(
        "numbers", lambda item_no: F.element_at("items", item_no)
    )
    staged_jobs = (
        with_items(
            first_postings.groupBy(*page_keys).agg(
                F.collect_list("item_no").alias("numbers")
            ),
            pagination.page_table,
        )
        .select(
            *page_keys,
            "fetched_at",
            F.inline(F.arrays_zip("numbers", selected_items)).alias("item_no", "item"),
        )
        .transform(_with_posting, POSTING_KEYS)
        .transform(extract_fields)
        .select(*POSITION_COLUMNS, *STAGING_COLUMNS)
    )
    if enrich:
        selectors = (
            endpoints.select("site_url", "selector").dropna()
            if _get_existing_columns(endpoints, "selector")
            else None
        )
        details = with_contents(
            first_postings.select(*POSITION_COLUMNS, "capture_id"), captures, selectors
        )
        staged_jobs = staged_jobs.join(
            details.hint("merge"), list(POSITION_COLUMNS)
        ).withColumns(
            {
                "description_html": F.coalesce(
                    F.btrim("description", F.lit(WHITE_SPACE)), "description_html"
                ),
                "apply_url": F.coalesce(
                    F.btrim("application_url", F.lit(WHITE_SPACE)), "apply_url"
                ),
            }
        )
    key = dedup_key("title", "location", "source_site").alias("dedup_key")
    return Harvest(
        endpoints,
        pagination,
        first_postings,
        finish_jobs(staged_jobs).select(key, *POSITION_COLUMNS, *JOB_FIELDS),
    )


def _compute_losses(sites: DataFrame, harvest: Harvest) -> DataFrame:
    """Report losses per site list entry: missing endpoints, truncated lists, dropped postings and missing details.

    Positions that do not apply are 0. A posting whose job was published by an earlier run counts as a duplicate. The
    report is derived from the harvest's narrow tables, so nothing is parsed again.
    """
    no_endpoint = sites.join(harvest.endpoints, "site_url", "left_anti").withColumn(
        "reason", F.lit("no_endpoint")
    )
    truncated_lists = sites.join(
        find_truncated_lists(harvest.endpoints, harvest.walk), "site_url"
    )

    lacks_detail = (
        F.col("capture_id").isNull()
        if _get_existing_columns(harvest.firsts, "capture_id")
        else F.lit(False)
    )
    skipped_positions = F.col("skipped")[F.col("array_key")]
    object_positions = F.array_except(
        F.sequence(F.lit(1), "item_count"), skipped_positions
    )
    positions_by_type = F.create_map(
        F.lit(True), object_positions, F.lit(False), skipped_positions
    )
    reason = (
        F.when(~F.col("is_object"), "not_object")
        .when(F.col("lacks_detail").isNull(), "duplicate")
        .when(F.col("lacks_detail"), "no_detail")
    )
    item_losses = (
        harvest.walk.pages.select(
            "site_url",
            "page_no",
            "capture_id",
            F.explode(positions_by_type).alias("is_object", "numbers"),
        )
        .join(sites, "site_url")
        .withColumn("item_no", F.explode("numbers"))
        .join(
            harvest.firsts.select(
                *POSITION_COLUMNS, lacks_detail.alias("lacks_detail")
            ),
            list(POSITION_COLUMNS),
            "left",
        )
        .select(*POSITION_COLUMNS, "site_url", reason.alias("reason"), "capture_id")
        .filter(F.col("reason").isNotNull())
    )
    return (
        item_losses.unionByName(truncated_lists, allowMissingColumns=True)
        .unionByName(no_endpoint, allowMissingColumns=True)
        .fillna(0, ["page_no", "item_no"])
    )


def _compute_site_statistics(
    sites: DataFrame,
    endpoints: DataFrame,
    jobs: DataFrame,
    run_at: datetime.datetime | None = None,
) -> DataFrame:
    """Compute one statistics row per site list entry, timestamped with ``run_at`` in UTC (default: now).

    A site fails only if it has no endpoint. Duplicate entries get a job count of zero.
    """
    run_at = run_at or datetime.datetime.now(datetime.UTC)
    timestamp = (
        (run_at.astimezone(datetime.UTC) if run_at.tzinfo else run_at)
        .replace(tzinfo=None)
        .isoformat()
    )
    failed = F.col("url").isNull()
    return (
        sites.join(endpoints.select("site_url", "url"), "site_url", "left")
        .join(jobs.groupBy("site_ord").count(), "site_ord", "left")
        .select(
            "site_ord",
            "site_url",
            F.lit(timestamp).alias("timestamp"),
            F.when(failed, "failure").otherwise("success").alias("status"),
            F.coalesce("count", F.lit(0)).alias("total_jobs_scraped"),
            F.coalesce("url", F.lit("")).alias("endpoint_used"),
            F.when(failed, NO_ENDPOINT).otherwise("").alias("error_message"),
        )
    )


# ---------------------------------------------------------------------------------------------------------------------
# Single-batch runs
# ---------------------------------------------------------------------------------------------------------------------


def run_harvest(
    sites: DataFrame,
    captures: DataFrame,
    output_dir: str,
    enrich: bool = True,
    inspect_scripts: bool = True,
    vendor: str = DEFAULT_VENDOR,
    seen_dir: str | None = None,
    repairs: DataFrame | None = None,
    run_at: datetime.datetime | None = None,
) -> DataFrame:
    """Harvest the listed sites, publish jobs, statistics and losses, and return the jobs with keys and positions.

    The jobs overwrite ``<output_dir>/jobs/current``; an empty result leaves it unchanged. One row per listed site is
    appended to the CSV in ``<output_dir>/site_stats``. Use ``read_losses`` to read the loss report.

    Args:
        sites: ``(site_ord, site_url)``, as returned by ``discovery.parse_site_list``.
        captures: the captured responses.
        output_dir: the output directory for jobs and statistics.
        enrich: whether to take descriptions and application URLs from detail pages.
        inspect_scripts: whether home page scripts may reorder the endpoint probes.
        vendor: the vendor name that identifies the site software's configuration in those scripts.
        seen_dir: the directory of a persistent seen set. Jobs in it are excluded, and published jobs are added to it.
        repairs: the endpoints, key renames and selectors that ``healing.heal_sites`` selected for changed sites.
        run_at: the UTC timestamp for the statistics. Defaults to now.
    """
    require_sites(sites)
    spark, seen = sites.sparkSession, None
    if seen_dir:
        generation_dir = max(
            list_committed_versions(spark, seen_dir, "known"), default=None
        ) or reset_seen_set(spark, seen_dir)
        seen = seen_keys(spark, generation_dir)
    endpoints, page_table = prepare_harvest_inputs(
        sites, captures, inspect_scripts, vendor, repairs
    )
    harvest = harvest_sites(endpoints, captures, enrich, seen, page_table=page_table)
    jobs = stored(harvest.jobs, new_temp_path(spark, "jobs"))

    publish_jobs(jobs, f"{output_dir}/jobs")
    _compute_losses(sites, harvest).write.parquet(
        next_version(spark, f"{output_dir}/losses")
    )
    append_stats_history(
        _compute_site_statistics(sites, endpoints, jobs, run_at),
        "site_ord",
        f"{output_dir}/site_stats",
    )
    # Commit the keys last, so that after an earlier failure a rerun republishes the jobs instead of losing them.
    if seen_dir:
        jobs.select("dedup_key").write.parquet(
            next_version(spark, f"{generation_dir}/passed")
        )
    return jobs


def read_losses(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest run's losses from ``output_dir``, each with its site entry, position, reason and list page."""
    return spark.read.schema(LOSSES_SCHEMA).parquet(
        *list_committed_versions(spark, f"{output_dir}/losses")[-1:]
    )


def harvest_jobs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Harvest deduplicated, enriched, normalized jobs from all sites and save them as JSON with per-site statistics."""
    sites = parse_site_list(
        spark.read.schema(SITE_LINES_SCHEMA).parquet(f"{data_dir}/site_lines.parquet")
    )
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    return run_harvest(sites, captures, output_dir or new_temp_path(spark, "harvest"))


def harvest_jobs_list_only(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full harvest from list entries only, without detail page enrichment."""
    sites = parse_site_list(
        spark.read.schema(SITE_LINES_SCHEMA).parquet(f"{data_dir}/site_lines.parquet")
    )
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    return run_harvest(
        sites, captures, output_dir or new_temp_path(spark, "harvest"), enrich=False
    )


def harvest_losses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a full harvest and return each missing endpoint, truncated list, skipped item and missing detail."""
    output_dir = output_dir or new_temp_path(spark, "harvest")
    harvest_jobs(spark, data_dir, output_dir)
    return read_losses(spark, output_dir)


def harvest_new_jobs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Harvest two crawls incrementally with a persistent seen set, so the second run publishes only new jobs."""
    output_dir = output_dir or new_temp_path(spark, "harvest")
    sites = parse_site_list(
        spark.read.schema(SITE_LINES_SCHEMA).parquet(f"{data_dir}/site_lines.parquet")
    )
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    recaptures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/recaptures.parquet"
    )

    first_run_jobs = run_harvest(
        sites, captures, output_dir, seen_dir=f"{output_dir}/seen"
    )
    second_run_jobs = run_harvest(
        sites, recaptures, output_dir, seen_dir=f"{output_dir}/seen"
    )

    jobs = first_run_jobs.withColumn("run_no", F.lit(1)).unionByName(
        second_run_jobs.withColumn("run_no", F.lit(2))
    )
    totals = jobs.groupBy("run_no", "site_ord").agg(F.count("*").alias("site_total"))
    fields = [name for name in JOB_FIELDS if name != "description_html"]
    # Rebalance the lookup table so AQE can split the skewed partition of a very large site.
    jobs_with_totals = jobs.join(totals.hint("rebalance"), ["run_no", "site_ord"])
    return jobs_with_totals.select(
        "dedup_key", "run_no", "site_ord", *fields, "site_total"
    )


def harvest_site_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each site list entry's status, endpoint and unique job count, and append them to the stats history."""
    sites = parse_site_list(
        spark.read.schema(SITE_LINES_SCHEMA).parquet(f"{data_dir}/site_lines.parquet")
    )
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    endpoints = working_endpoints(sites, captures)
    postings = _extract_list_postings(
        walk_lists(endpoints, captures, "site_ord"), "site_ord"
    )
    jobs = postings.groupBy("dedup_key").agg(F.min("site_ord").alias("site_ord"))
    site_stats = _compute_site_statistics(sites, endpoints, jobs).checkpoint()

    history_dir = f"{output_dir or new_temp_path(spark, 'harvest')}/site_stats"
    append_stats_history(site_stats, "site_ord", history_dir)
    return site_stats.drop("timestamp")


def harvest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of run totals, counting each site and its postings once per site list entry."""
    sites = parse_site_list(
        spark.read.schema(SITE_LINES_SCHEMA).parquet(f"{data_dir}/site_lines.parquet")
    )
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    endpoints = working_endpoints(sites, captures)
    postings = _extract_list_postings(
        walk_lists(endpoints, captures, "listings"), "listings"
    )

    site_entries = sites.join(endpoints.select("site_url", "url"), "site_url", "left")
    jobs = postings.groupBy("dedup_key").agg(F.sum("listings").alias("copies"))
    posting_count = F.coalesce(F.sum("copies"), F.lit(0))
    return site_entries.unionByName(jobs, allowMissingColumns=True).agg(
        F.count("site_ord").alias("sites_processed"),
        (F.count("site_ord") - F.count("url")).alias("sites_failed"),
        posting_count.alias("postings_collected"),
        (posting_count - F.count("dedup_key")).alias("duplicates_removed"),
        F.count("dedup_key").alias("unique_jobs"),
    )


# ---------------------------------------------------------------------------------------------------------------------
# Resumable runs
# ---------------------------------------------------------------------------------------------------------------------

SITES_PER_STEP = 1_000_000
# Steps of up to this many sites broadcast an 8-byte hash per site to filter out other sites' responses before parsing.
_MAX_BROADCAST_SITES = 2_000_000

_STORED_SITES_SCHEMA = "site_ord bigint, site_url string"
_STORED_JOBS_SCHEMA = (
    f"dedup_key string, site_ord bigint, page_no int, item_no int, {JOB_SCHEMA}"
)
_STORED_STATS_SCHEMA = (
    f"{_STORED_SITES_SCHEMA}, timestamp string, status string, total_jobs_scraped bigint, endpoint_used string, "
    "error_message string"
)


class StoredRun(NamedTuple):
    """Output of a run's committed steps, and the number of site list entries left to process."""

    jobs: DataFrame
    site_stats: DataFrame
    sites_left: int


def run_in_steps(
    sites: DataFrame,
    captures: DataFrame,
    state_dir: str,
    sites_per_step: int = SITES_PER_STEP,
    max_steps: int | None = None,
    enrich: bool = True,
    inspect_scripts: bool = True,
    vendor: str = DEFAULT_VENDOR,
    output_dir: str | None = None,
    run_at: datetime.datetime | None = None,
) -> StoredRun:
    """Harvest the remaining sites of the run in ``state_dir``, in list order and in batches of ``sites_per_step``.

    The run can be interrupted at any point and resumes with its original site list. Each step writes its jobs, losses
    and then statistics, and is committed once the statistics are complete. The job keys form the seen set for later
    steps and the statistics record the completed sites, so the two are always consistent.

    If ``output_dir`` is given, a completed run publishes its jobs, losses and statistics there, like ``run_harvest``.
    Publishing is idempotent.
    """
    if sites_per_step < 1:
        raise ValueError("A step must take at least one site.")
    spark = captures.sparkSession
    sites_dir = f"{state_dir}/sites"
    steps_dir = f"{state_dir}/steps"
    if not list_committed_versions(spark, sites_dir):
        require_sites(sites)
        sites.write.parquet(next_version(spark, sites_dir))
    sites = spark.read.schema(_STORED_SITES_SCHEMA).parquet(
        list_committed_versions(spark, sites_dir)[0]
    )
    site_count, steps_run = sites.count(), 0

    while True:
        step_dirs = list_committed_versions(spark, steps_dir, "site_stats")
        job_dirs = [f"{step_dir}/jobs" for step_dir in step_dirs]
        jobs = spark.read.schema(_STORED_JOBS_SCHEMA).parquet(*job_dirs)
        site_stats = spark.read.schema(_STORED_STATS_SCHEMA).parquet(
            *(f"{step_dir}/site_stats" for step_dir in step_dirs)
        )
        completed_count = site_stats.count()
        if completed_count == site_count and output_dir:
            if not list_committed_versions(spark, f"{state_dir}/outbox"):
                publish_jobs(jobs, f"{output_dir}/jobs")
                losses = spark.read.schema(LOSSES_SCHEMA).parquet(
                    *(f"{step_dir}/losses" for step_dir in step_dirs)
                )
                losses.write.parquet(next_version(spark, f"{output_dir}/losses"))
            append_stats_history(
                site_stats,
                "site_ord",
                f"{output_dir}/site_stats",
                f"{state_dir}/outbox",
            )
        if completed_count == site_count or steps_run == max_steps:
            return StoredRun(jobs, site_stats, site_count - completed_count)

        step_sites = sites.filter(
            F.col("site_ord").between(
                completed_count + 1, completed_count + sites_per_step
            )
        )
        step_captures = captures
        if sites_per_step <= _MAX_BROADCAST_SITES:
            site_hashes = F.broadcast(
                step_sites.select(F.xxhash64("site_url").alias("site_hash"))
            )
            step_captures = captures.join(
                site_hashes, F.xxhash64("site_url") == F.col("site_hash"), "left_semi"
            )
        endpoints = working_endpoints(
            step_sites, step_captures, inspect_scripts, vendor
        )
        harvest = harvest_sites(
            endpoints,
            step_captures,
            enrich,
            key_index(spark, f"{state_dir}/seen", job_dirs),
        )

        step_dir = next_version(spark, steps_dir)
        step_jobs = stored(harvest.jobs, f"{step_dir}/jobs")
        _compute_losses(step_sites, harvest).write.parquet(f"{step_dir}/losses")
        _compute_site_statistics(
            step_sites, endpoints, step_jobs, run_at
        ).write.parquet(f"{step_dir}/site_stats")
        steps_run += 1


def harvest_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stop a run halfway, resume it, and return the stored jobs with their per-site totals."""
    state_dir = output_dir or new_temp_path(spark, "resumable")
    sites = parse_site_list(
        spark.read.schema(SITE_LINES_SCHEMA).parquet(f"{data_dir}/site_lines.parquet")
    )
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )

    run_in_steps(
        sites,
        captures,
        state_dir,
        sites_per_step=max(sites.count() // 2, 1),
        max_steps=1,
    )
    jobs, site_stats, _ = run_in_steps(sites, captures, state_dir)

    totals = site_stats.select(
        "site_ord", F.col("total_jobs_scraped").alias("site_total")
    )
    return jobs.join(totals, "site_ord").select(
        "dedup_key",
        "site_ord",
        "source_site",
        "job_id",
        "title",
        "location",
        "apply_url",
        "site_total",
    )


def harvest_and_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run_at: datetime.datetime = datetime.datetime(2024, 4, 3),
    second_run_at: datetime.datetime = datetime.datetime(2024, 4, 10),
) -> DataFrame:
    """Compute site health from one CSV history combining the imported log, a full run and a resumed run."""
    output_dir = output_dir or new_temp_path(spark, "harvest")
    history_dir = f"{output_dir}/site_stats"
    state_dir = f"{output_dir}/state"
    sites = parse_site_list(
        spark.read.schema(SITE_LINES_SCHEMA).parquet(f"{data_dir}/site_lines.parquet")
    )
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    recaptures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/recaptures.parquet"
    )
    stats_log = spark.read.schema(STATS_LOG_SCHEMA).parquet(
        f"{data_dir}/stats_log.parquet"
    )

    log_entries = (
        stats_log.withColumnRenamed("logged_at", "timestamp")
        .fillna("")
        .filter(F.col("site_url") != "site_url")
    )
    append_stats_history(
        log_entries, "entry_no", history_dir, f"{output_dir}/imported_log"
    )
    run_harvest(sites, captures, output_dir, run_at=first_run_at)

    first_step_size = max(sites.count() // 2, 1)
    run_in_steps(
        sites,
        recaptures,
        state_dir,
        first_step_size,
        max_steps=1,
        output_dir=output_dir,
        run_at=second_run_at,
    )
    run_in_steps(
        sites, recaptures, state_dir, output_dir=output_dir, run_at=second_run_at
    )
    return site_health(spark, data_dir, history_dir)


# ---------------------------------------------------------------------------------------------------------------------
# Request scheduling
# ---------------------------------------------------------------------------------------------------------------------


def fetch_schedule(
    spark: SparkSession,
    data_dir: str,
    requests_per_minute: int = 30,
    start: datetime.datetime | None = None,
) -> DataFrame:
    """Schedule the pending requests for the crawl loop: fetch them, append the captures, then call this again.

    Each site progresses from its home page to probes, then to list and detail pages. Failed requests are rescheduled
    only through the retry queue, so the loop terminates. Requests are deduplicated, so each response must be recorded
    for every site and kind in ``awaited_by``.

    ``send_minute`` is relative to ``start`` (default: the latest capture time). It is the first minute at or after
    ``retry_at`` allowed by the host's rate limit. Among due requests, kinds that lead to further requests go first.
    """
    sites = parse_site_list(
        spark.read.schema(SITE_LINES_SCHEMA).parquet(f"{data_dir}/site_lines.parquet")
    )
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    site_urls = sites.select("site_url").distinct().checkpoint()
    probe_results = evaluate_probes(sites, captures).checkpoint()
    endpoints = _get_selected_endpoints(sites, probe_results).checkpoint()
    pagination = walk_lists(endpoints, captures, "site_ord")

    def serialize_params(**params: Column) -> Column:
        string_params = F.struct(
            *(
                value.cast("string").alias(name)
                for name, value in sorted(params.items())
            )
        )
        return F.to_json(string_params, {"ignoreNullFields": "true"}).alias("params")

    visited_sites = (
        captures.filter(F.col("kind") == "home").select("site_url").distinct()
    )
    home_requests = site_urls.join(visited_sites, "site_url", "left_anti").select(
        "site_url",
        F.lit("home").alias("kind"),
        F.rtrim("site_url", F.lit("/")).alias("url"),
    )

    outstanding_probes = pending_probes(probe_results)
    probe_params = serialize_params(page=F.col("page"), pageSize=F.col("page_size"))
    probe_requests = outstanding_probes.join(
        visited_sites, "site_url", "left_semi"
    ).select("site_url", F.lit("probe").alias("kind"), "method", "url", probe_params)

    is_offset_based = F.col("pagination_type") == OFFSET_BASED
    list_params = serialize_params(
        page=F.col("next_page"),
        offset=F.col("next_offset"),
        cursor=F.col("next_cursor"),
        limit=F.when(is_offset_based, F.col("page_size")),
        pageSize=F.when(~is_offset_based, F.col("page_size")),
    )
    list_requests = (
        get_next_list_requests(
            endpoints.join(outstanding_probes, "site_url", "left_anti"),
            pagination.pages,
            captures,
        )
        .filter(F.col("failed_attempts") == 0)
        .select(
            "site_url",
            F.lit("list").alias("kind"),
            "method",
            F.col("endpoint").alias("url"),
            list_params,
        )
    )

    job_links = (
        _extract_list_postings(pagination, "site_ord", "page_no")
        .groupBy("dedup_key")
        .agg(
            F.min_by(
                F.struct("site_url", "link_id", "link_url"), F.struct(*POSITION_COLUMNS)
            ).alias("first")
        )
        .select("dedup_key", "first.*")
    )
    detail_requests = pending_details(job_links, captures, "dedup_key").select(
        "site_url", F.lit("detail").alias("kind"), "url"
    )

    # Retry a probe only if it ranks ahead of the site's selected probe, or none has been selected.
    selected_order = F.min(F.when(F.col("chosen"), F.col("try_order"))).over(
        Window.partitionBy("site_url")
    )
    is_candidate = F.coalesce(F.col("try_order") < selected_order, F.lit(True)).alias(
        "may_win"
    )
    request_keys = ["method", "url", "params"]
    retry_requests = (
        plan_retries(captures.filter(F.col("kind").isin(CAPTURE_KINDS)))
        .filter(F.col("retry_at").isNotNull())
        .join(site_urls, "site_url", "left_semi")
        .join(
            probe_results.select("site_url", "method", "url", is_candidate),
            ["site_url", "method", "url"],
            "left",
        )
        .filter((F.col("kind") != "probe") | F.col("may_win"))
        .withColumn("params", F.to_json("params"))
        .select("site_url", "kind", *request_keys, "retry_at")
    )

    start_time = F.lit(start) if start else F.max("fetched_at")
    start_micros = captures.agg(F.unix_micros(start_time)).first()[0] or 0
    due_minute = F.greatest(
        F.ceil((F.unix_micros("retry_at") - start_micros) / 60_000_000), F.lit(0)
    )
    pending_requests = (
        retry_requests.unionByName(home_requests, allowMissingColumns=True)
        .unionByName(probe_requests, allowMissingColumns=True)
        .unionByName(list_requests, allowMissingColumns=True)
        .unionByName(detail_requests, allowMissingColumns=True)
        .fillna({"method": "GET", "params": "{}"})
        .filter(F.col("url").rlike(HTTP_URL))
        .groupBy(*request_keys)
        .agg(
            F.sort_array(F.collect_set(F.struct("site_url", "kind"))).alias(
                "awaited_by"
            ),
            F.max("retry_at").alias("retry_at"),
            F.min(F.array_position(F.lit(CAPTURE_KINDS), F.col("kind"))).alias(
                "urgency"
            ),
        )
        .withColumns(
            {
                "host": F.lower(F.regexp_extract("url", HTTP_URL, 1)),
                "due_minute": due_minute,
            }
        )
        .checkpoint()
    )

    # A request's slot is its position in the host's queue, plus the slots left idle while no request was due.
    queued_requests = with_running_total(
        pending_requests,
        "place",
        F.lit(1),
        ["host"],
        ["due_minute", "urgency", *request_keys],
    )
    idle_slots = (
        queued_requests.groupBy("host", "due_minute")
        .agg(
            (F.col("due_minute") * requests_per_minute - F.min("place") + 1).alias(
                "idle"
            )
        )
        .withColumn(
            "idle", F.max("idle").over(Window.partitionBy("host").orderBy("due_minute"))
        )
    )
    send_minute = F.floor(
        (F.col("place") - 1 + F.col("idle")) / requests_per_minute
    ).alias("send_minute")
    return (
        queued_requests.join(idle_slots, ["host", "due_minute"])
        .withColumn("first", F.col("awaited_by")[0])
        .select("first.*", *request_keys, "retry_at", "host", send_minute, "awaited_by")
    )
