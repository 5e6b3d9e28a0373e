"""Maintain a store of open vacancies across crawls and expire the ones that have closed.

A job missing from a crawl is marked closed only if the crawl can be trusted to cover its whole site. If the site had no
endpoint, its list was truncated, or its endpoint, keys or paging appear to have changed, the job stays *unconfirmed*.

Each crawl adds a version. Its ``jobs`` table has two partitions: current jobs and jobs closed by that crawl. Its
``baseline`` holds each site's last trusted fingerprint, so a site that stays broken never has its jobs closed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobglean.operators.deduplication import deduplicate_jobs
from jobglean.operators.discovery import DEFAULT_VENDOR, parse_site_list
from jobglean.operators.listing import find_truncated_lists
from jobglean.plans.harvest import (
    POSITION_COLUMNS,
    prepare_harvest_inputs,
    harvest_sites,
    require_sites,
)
from jobglean.plans.healing import (
    JOB_FINGERPRINT_SCHEMA,
    compare_crawls,
    compute_job_fingerprints,
)
from jobglean.schemas import CAPTURES_SCHEMA, JOB_SCHEMA, JOB_FIELDS, SITE_LINES_SCHEMA
from jobglean.sources.folders import (
    list_committed_versions,
    glob_paths,
    new_temp_path,
    next_version,
    stored,
)

# A page layout change breaks descriptions but does not cause missing jobs.
_SYMPTOMS_THAT_HIDE_JOBS = ("endpoint", "keys", "paging")
_STORED_JOBS_SCHEMA = f"dedup_key string, state string, {JOB_SCHEMA}"


def _read_job_partition(
    spark: SparkSession, versions: list[str], name: str
) -> DataFrame:
    paths = [
        path
        for version in versions
        for path in glob_paths(spark, version, f"jobs/shelf={name}")
    ]
    return spark.read.schema(f"{_STORED_JOBS_SCHEMA}, version string").parquet(*paths)


def read_open_jobs(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the store's current jobs, with their ``state`` as of the latest crawl: new, open or unconfirmed."""
    return _read_job_partition(
        spark, list_committed_versions(spark, store_dir, "jobs")[-1:], "current"
    ).drop("version")


def read_closed_jobs(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the latest record of each job that was closed by any crawl and has not reopened."""
    return (
        _read_job_partition(
            spark, list_committed_versions(spark, store_dir, "jobs"), "closed"
        )
        .groupBy("dedup_key")
        .agg(F.max_by(F.struct("state", *JOB_FIELDS), "version").alias("job"))
        .join(read_open_jobs(spark, store_dir), "dedup_key", "left_anti")
        .select("dedup_key", "job.*")
    )


def apply_crawl(
    sites: DataFrame,
    captures: DataFrame,
    store_dir: str,
    enrich: bool = True,
    inspect_scripts: bool = True,
    vendor: str = DEFAULT_VENDOR,
    repairs: DataFrame | None = None,
) -> None:
    """Harvest a crawl, with the same options as ``run_harvest``, and merge it into a new or existing store.

    Jobs present in the crawl take all their fields from it. Reapplying the same crawl, or failing partway, leaves the
    current and closed jobs unchanged. Removing a site from the site list does not close its jobs.
    """
    require_sites(sites)
    spark = sites.sparkSession
    endpoints, page_table = prepare_harvest_inputs(
        sites, captures, inspect_scripts, vendor, repairs
    )
    harvest = harvest_sites(
        endpoints, captures, enrich, each_site=True, page_table=page_table
    )
    site_jobs = stored(harvest.jobs, new_temp_path(spark, "jobs"))

    baseline_paths = [
        f"{version}/baseline"
        for version in list_committed_versions(spark, store_dir, "jobs")[-1:]
    ]
    baseline = spark.read.schema(JOB_FINGERPRINT_SCHEMA).parquet(*baseline_paths)
    fingerprints = compute_job_fingerprints(site_jobs)
    changes = compare_crawls(baseline, fingerprints).filter(
        F.col("symptom").isin(*_SYMPTOMS_THAT_HIDE_JOBS)
    )
    untrusted_sites = (
        find_truncated_lists(endpoints, harvest.walk)
        .select("site_url")
        .union(changes.select("site_url"))
    )
    trusted_sites = (
        endpoints.select("site_url")
        .join(untrusted_sites, "site_url", "left_anti")
        .checkpoint()
    )

    version = next_version(spark, store_dir)
    retained = baseline.join(trusted_sites, "site_url", "left_anti")
    updated = fingerprints.join(
        retained.select("site_url").distinct().hint("rebalance"),
        "site_url",
        "left_anti",
    )
    retained.unionByName(updated).write.parquet(f"{version}/baseline")

    # Derive each existing job's state from its key and site alone, to avoid shuffling its text columns by site.
    existing_jobs = read_open_jobs(spark, store_dir).drop("state")
    missing_keys = (
        existing_jobs.select("dedup_key", "source_site")
        .join(site_jobs.select("dedup_key"), "dedup_key", "left_anti")
        .join(trusted_sites, F.col("source_site") == F.col("site_url"), "left")
        .select(
            "dedup_key",
            F.when(F.col("site_url").isNull(), "unconfirmed")
            .otherwise("closed")
            .alias("state"),
        )
    )
    open_keys = existing_jobs.select("dedup_key", F.lit("open").alias("state"))
    crawled_jobs = (
        deduplicate_jobs(site_jobs, POSITION_COLUMNS)
        .join(open_keys, "dedup_key", "left")
        .fillna({"state": "new"})
    )
    (
        crawled_jobs.select("dedup_key", "state", *JOB_FIELDS)
        .unionByName(existing_jobs.join(missing_keys, "dedup_key"))
        .withColumn("version", F.lit(version.rpartition("/")[2]))
        .withColumn(
            "shelf", F.when(F.col("state") == "closed", "closed").otherwise("current")
        )
        .write.partitionBy("shelf")
        .parquet(f"{version}/jobs")
    )


def expire_closed_jobs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every job from two crawls as new, open, closed, or unconfirmed if the second crawl may have missed it.

    A new store is initialized from the first crawl, and the second is then applied to it.
    """
    store_dir = output_dir or new_temp_path(spark, "vacancies")
    sites = parse_site_list(
        spark.read.schema(SITE_LINES_SCHEMA).parquet(f"{data_dir}/site_lines.parquet")
    )
    if not list_committed_versions(spark, store_dir, "jobs"):
        apply_crawl(
            sites,
            spark.read.schema(CAPTURES_SCHEMA).parquet(f"{data_dir}/captures.parquet"),
            store_dir,
        )
    apply_crawl(
        sites,
        spark.read.schema(CAPTURES_SCHEMA).parquet(f"{data_dir}/recaptures.parquet"),
        store_dir,
    )
    jobs = read_open_jobs(spark, store_dir).unionByName(
        read_closed_jobs(spark, store_dir)
    )
    return jobs.drop("description_html", "description_text")
