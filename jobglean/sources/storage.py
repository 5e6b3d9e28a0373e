"""Ingestion and export: landed captures, raw postings, JSON exports and the CSV statistics history."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobglean.functions import json_values
from jobglean.functions.text import HTTP_URL, WHITE_SPACE, dedup_key, readable_text
from jobglean.operators.partitioning import with_global_row_number
from jobglean.schemas import (
    CAPTURES_SCHEMA,
    CSV_OPTIONS,
    JOB_SCHEMA,
    JOB_ARCHIVE_SCHEMA,
    JOB_FIELDS,
    JSON_OPTIONS,
    CAPTURE_KINDS,
    RAW_POSTINGS_SCHEMA,
    STATS_FIELDS,
    STATS_HEADER,
    STATS_LOG_SCHEMA,
)
from jobglean.sources.folders import (
    CURRENT_FOLDER,
    list_committed_versions,
    glob_paths,
    move,
    new_temp_path,
    next_version,
    publish,
    publish_partitions,
    list_published_folders,
    restore_published,
)

# ---------------------------------------------------------------------------------------------------------------------
# Capture store: one partition per kind, so that a job scans only the bodies it needs, plus a quarantine partition
# ---------------------------------------------------------------------------------------------------------------------

QUARANTINE = "quarantine"


def read_capture_store(
    spark: SparkSession, store_dir: str, shelves: Sequence[str] = CAPTURE_KINDS
) -> DataFrame:
    """Read the partitions named in ``shelves`` from all committed loads. Defaults to valid captures of every kind.

    ``verdict`` is "stored" or the quarantine reason; ``raw_line`` holds the original text of a corrupt record.
    """
    pattern = "shelf={" + ",".join(shelves) + "}"
    paths = [
        path
        for load in list_committed_versions(spark, store_dir)
        for path in glob_paths(spark, load, pattern)
    ]
    return spark.read.schema(
        f"{CAPTURES_SCHEMA}, raw_line string, record_id string, verdict string"
    ).parquet(*paths)


def load_captures(spark: SparkSession, landed_path: str, store_dir: str) -> None:
    """Load JSON Lines records landed by fetchers into the store, skipping duplicates and quarantining invalid ones."""
    reader = spark.read.schema(f"{CAPTURES_SCHEMA}, raw_line string")
    landed = reader.json(landed_path, columnNameOfCorruptRecord="raw_line")
    existing_ids = read_capture_store(
        spark, store_dir, [*CAPTURE_KINDS, QUARANTINE]
    ).select("record_id")

    # Deduplicate by capture ID, falling back to a content hash for malformed records.
    is_well_formed = F.col("raw_line").isNull() & F.col("capture_id").isNotNull()
    row_hash = F.sha2(F.to_json(F.struct(*landed.columns)), 256)
    validation_rules = {
        "bad_record": is_well_formed,
        "bad_kind": F.col("kind").isin(CAPTURE_KINDS),
        "bad_method": F.col("method").isin("GET", "POST"),
        "bad_url": F.col("url").rlike(HTTP_URL),
        "bad_status": F.col("status").isNull() | F.col("status").between(100, 599),
    }
    violations = (
        F.when(~is_valid.eqNullSafe(True), reason)
        for reason, is_valid in validation_rules.items()
    )
    new_records = (
        landed.withColumn(
            "record_id",
            F.when(is_well_formed, F.col("capture_id").cast("string")).otherwise(
                row_hash
            ),
        )
        .dropDuplicates(["record_id"])
        .join(existing_ids, "record_id", "left_anti")
        .withColumn("verdict", F.coalesce(*violations, F.lit("stored")))
        .withColumn(
            "shelf",
            F.when(F.col("verdict") == "stored", F.col("kind")).otherwise(QUARANTINE),
        )
    )
    new_records.write.partitionBy("shelf").parquet(next_version(spark, store_dir))


# ---------------------------------------------------------------------------------------------------------------------
# Raw postings
# ---------------------------------------------------------------------------------------------------------------------


def quarantine_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write postings partitioned by validity, and return those that cannot be normalized, with the reason."""
    raw_postings = spark.read.schema(RAW_POSTINGS_SCHEMA).parquet(
        f"{data_dir}/raw_postings.parquet"
    )
    payload = F.col("payload")
    reason = (
        F.when(F.size(json_values.parse_members(payload, keys=[])) > 0, None)
        .when(
            payload.isNull() | (F.btrim(payload, F.lit(WHITE_SPACE)) == ""), "missing"
        )
        .when(F.size(json_values.parse_value(payload)) == 0, "not_json")
        .otherwise("not_object")
    )
    classified = raw_postings.withColumn("reason", reason).withColumn(
        "shelf", F.when(F.col("reason").isNull(), "valid").otherwise(QUARANTINE)
    )
    version = next_version(spark, output_dir or new_temp_path(spark, "postings"))
    classified.write.partitionBy("shelf").parquet(version)

    stored = spark.read.schema(classified.schema).parquet(version)
    return stored.filter(F.col("shelf") == QUARANTINE).select(
        "posting_id", "batch_no", "site_url", "reason", "payload"
    )


# ---------------------------------------------------------------------------------------------------------------------
# Exports
# ---------------------------------------------------------------------------------------------------------------------


def publish_jobs(jobs: DataFrame, jobs_dir: str) -> None:
    """Replace ``<jobs_dir>/current`` with ``jobs`` as JSON Lines. If ``jobs`` is empty, keep the previous version."""
    restore_published(jobs.sparkSession, jobs_dir)
    if not jobs.isEmpty():
        publish(
            jobs.sparkSession,
            jobs_dir,
            jobs.select(*JOB_FIELDS).write.options(**JSON_OPTIONS).json,
        )


def read_current_jobs(spark: SparkSession, jobs_dir: str) -> DataFrame:
    """Read the jobs last published to ``jobs_dir``, one row per job. Consume the result before the next publish."""
    return spark.read.schema(JOB_SCHEMA).json(list_published_folders(spark, jobs_dir))


def publish_current_jobs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the archived runs in order to a fixed path, and return the snapshot external readers see after each.

    Each run is deduplicated to the first archived row per job. A final empty run shows that the path is left unchanged.
    """
    jobs_dir = output_dir or new_temp_path(spark, "jobs")
    work_dir = new_temp_path(spark, "publications")
    archive = spark.read.schema(JOB_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/job_archive.parquet"
    )
    key = dedup_key("title", "location", "source_site").alias("dedup_key")
    runs = (
        archive.groupBy("run_date", key)
        .agg(F.min_by(F.struct(*archive.columns), "archive_id").alias("first"))
        .select(
            "first.*",
            readable_text(F.col("first.description_html")).alias("description_text"),
        )
    )
    runs.write.partitionBy("run_date").parquet(f"{work_dir}/runs")

    paths_per_run = [
        [path] for path in glob_paths(spark, f"{work_dir}/runs", "run_date=*")
    ]
    for run_no, paths in enumerate([*paths_per_run, []], 1):
        publish_jobs(spark.read.schema(JOB_SCHEMA).parquet(*paths), jobs_dir)
        snapshot = spark.read.schema(JOB_SCHEMA).json(
            glob_paths(spark, jobs_dir, CURRENT_FOLDER)
        )
        snapshot.withColumn("publication_no", F.lit(run_no)).write.parquet(
            next_version(spark, f"{work_dir}/shown")
        )

    snapshots = spark.read.schema(f"publication_no int, {JOB_SCHEMA}").parquet(
        *list_committed_versions(spark, f"{work_dir}/shown")
    )
    return snapshots.select("publication_no", key, *JOB_FIELDS)


def export_jobs_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the archive as JSON Lines partitioned by run, and return all records now published in ``output_dir``.

    Each run is available at ``<output_dir>/current/run=<date>``. An export replaces only the runs that it contains.
    """
    archive = spark.read.schema(JOB_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/job_archive.parquet"
    )
    # Partition by a copy of ``run_date`` so that the original column stays in the records.
    writer = (
        archive.withColumn("run", F.col("run_date"))
        .write.partitionBy("run")
        .options(**JSON_OPTIONS)
    )
    run_paths = publish_partitions(
        spark, output_dir or new_temp_path(spark, "export"), writer.json
    )
    return spark.read.schema(JOB_ARCHIVE_SCHEMA).json(run_paths)


EXPORTED_JOBS_SQL = """
    SELECT archive_id, run_date, source_site, job_id, title, location, apply_url, description_html, date_posted
    FROM job_archive
"""


def append_stats_history(
    entries: DataFrame, order_col: str, history_dir: str, staging_dir: str | None = None
) -> None:
    """Append entries to a CSV history, with file names in append order and rows sorted by ``order_col``.

    Files are written to ``staging_dir``, which must be on the history's file system, and then moved into place. A retry
    with the same staging directory moves only the remaining files, so a restart neither loses nor duplicates entries.
    """
    spark = entries.sparkSession
    staging_dir = staging_dir or next_version(spark, f"{history_dir}/_staging")
    if not list_committed_versions(spark, staging_dir):
        entries.orderBy(order_col).select(*STATS_HEADER).write.options(
            **CSV_OPTIONS
        ).csv(next_version(spark, staging_dir))

    prefix = next_version(spark, history_dir)
    for staged_file in glob_paths(
        spark, list_committed_versions(spark, staging_dir)[0], "part-*"
    ):
        move(spark, staged_file, f"{prefix}-{staged_file.rpartition('/')[2]}")


def read_stats_history(
    spark: SparkSession, history_dir: str, numbered: bool = False
) -> DataFrame:
    """Read the full CSV history as non-null strings, with the timestamp in ``logged_at``. A missing history is empty.

    If ``numbered`` is set, add ``entry_no`` in history order, so the result can be used as a ``stats_log`` table.
    """
    schema = ", ".join(f"{name} string" for name in STATS_HEADER)
    try:
        history = (
            spark.read.schema(schema)
            .options(multiLine="true", **CSV_OPTIONS)
            .csv(history_dir)
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        history = spark.createDataFrame([], schema)
    entries = history.toDF(*STATS_FIELDS).fillna("")
    if not numbered:
        return entries
    order_cols = {
        "file": F.input_file_name(),
        "read_order": F.monotonically_increasing_id(),
    }
    return with_global_row_number(
        entries.withColumns(order_cols), "entry_no", list(order_cols)
    ).drop(*order_cols)


def append_stats_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the statistics log to a CSV history, successful entries first, and return the full history.

    Every append adds new files. Header rows embedded in the log are filtered out.
    """
    history_dir = output_dir or new_temp_path(spark, "stats")
    stats_log = spark.read.schema(STATS_LOG_SCHEMA).parquet(
        f"{data_dir}/stats_log.parquet"
    )
    entries = (
        stats_log.select(*STATS_FIELDS)
        .toDF(*STATS_HEADER)
        .fillna("")
        .filter(F.col("site_url") != "site_url")
    )

    is_success = F.col("status") == "success"
    entries.filter(is_success).write.mode("append").options(**CSV_OPTIONS).csv(
        history_dir
    )
    entries.filter(~is_success).write.mode("append").options(**CSV_OPTIONS).csv(
        history_dir
    )
    return read_stats_history(spark, history_dir)


STATS_HISTORY_SQL = """
    SELECT coalesce(site_url, '') AS site_url, coalesce(logged_at, '') AS logged_at, coalesce(status, '') AS status,
           coalesce(total_jobs_scraped, '') AS total_jobs_scraped, coalesce(endpoint_used, '') AS endpoint_used,
           coalesce(error_message, '') AS error_message
    FROM stats_log
    WHERE stats_log.site_url IS DISTINCT FROM 'site_url'
"""
