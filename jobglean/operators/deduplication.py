"""Deduplicate jobs within a table, incrementally across batches, or by upserting batches into a job store.

Postings with the same ``dedup_key`` are the same job. The first is selected with ``min_by``, so partial aggregation
shuffles only one row per job from each task, regardless of the number of duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from jobglean.functions import json_values
from jobglean.functions.text import dedup_key
from jobglean.operators.normalization import (
    STAGING_COLUMNS,
    POSTING_KEYS,
    extract_fields,
    finish_jobs,
)
from jobglean.schemas import JOB_ARCHIVE_SCHEMA, JOB_FIELDS, RAW_POSTINGS_SCHEMA
from jobglean.sources import buckets
from jobglean.sources.buckets import BucketedTable
from jobglean.sources.folders import (
    list_committed_versions,
    glob_paths,
    new_temp_path,
    next_version,
    source_bytes,
)

# Payload keys that identify a job before normalization, in priority order.
RAW_IDENTITY_KEYS = {
    "title": ("title", "jobTitle", "job_title", "name"),
    "location": ("location", "city", "cityState", "workLocation"),
    "source_site": ("source_site", "sourceSite", "site"),
}
# A dedup key is a hex-encoded SHA-256 digest.
_KEY_BYTES = 64


# ---------------------------------------------------------------------------------------------------------------------
# Single-table deduplication
# ---------------------------------------------------------------------------------------------------------------------


def deduplicate_jobs(
    jobs: DataFrame, order: Sequence[str | Column], report: Observation | None = None
) -> DataFrame:
    """Deduplicate a DataFrame on ``title``, ``location`` and ``source_site``, keeping the first row by ``order``.

    Adds or replaces ``dedup_key`` and ``copies`` (the row count per key) and preserves all other columns. After the
    first action on the result, ``report`` holds the ``unique_jobs`` and ``duplicates_removed`` metrics.
    """
    deduplicated = (
        jobs.drop("dedup_key", "copies")
        .groupBy(dedup_key("title", "location", "source_site").alias("dedup_key"))
        .agg(
            F.min_by(F.struct("*"), F.struct(*order)).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("dedup_key", "first.*", "copies")
    )
    if report is None:
        return deduplicated
    removed_count = F.coalesce(F.sum(F.col("copies") - 1), F.lit(0))
    return deduplicated.observe(
        report,
        F.count("*").alias("unique_jobs"),
        removed_count.alias("duplicates_removed"),
    )


def dedup_canonical_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's first archived row across all runs, with the number of times it was archived."""
    archive = spark.read.schema(JOB_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/job_archive.parquet"
    )
    return deduplicate_jobs(archive, ["archive_id"])


def normalize_and_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first posting of each job, normalized. Text and dates are cleaned only after deduplication."""
    raw_postings = spark.read.schema(RAW_POSTINGS_SCHEMA).parquet(
        f"{data_dir}/raw_postings.parquet"
    )
    return (
        raw_postings.withColumn(
            "posting",
            F.explode(json_values.parse_members(F.col("payload"), POSTING_KEYS)),
        )
        .transform(extract_fields)
        .select("posting_id", *STAGING_COLUMNS)
        .transform(deduplicate_jobs, ["posting_id"])
        .transform(finish_jobs)
        .select("dedup_key", "posting_id", *JOB_FIELDS)
    )


def dedup_raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on payload fields only, returning each job's first payload unchanged and its row count."""
    raw_postings = spark.read.schema(RAW_POSTINGS_SCHEMA).parquet(
        f"{data_dir}/raw_postings.parquet"
    )
    all_keys = [key for keys in RAW_IDENTITY_KEYS.values() for key in keys]
    key_cols = {
        name: json_values.first_truthy_text(F.col("posting"), keys)
        for name, keys in RAW_IDENTITY_KEYS.items()
    }
    return (
        raw_postings.withColumn(
            "posting", F.explode(json_values.parse_members(F.col("payload"), all_keys))
        )
        .groupBy(dedup_key(**key_cols).alias("dedup_key"))
        .agg(
            F.min("posting_id").alias("posting_id"),
            F.min_by("payload", "posting_id").alias("payload"),
            F.count("*").alias("copies"),
        )
    )


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings kept and removed per batch and site when deduplicating across all batches.

    Grouping sets count postings per batch and site and pick the first posting per key in one aggregation,
    so the payloads are parsed only once.
    """
    raw_postings = spark.read.schema(RAW_POSTINGS_SCHEMA).parquet(
        f"{data_dir}/raw_postings.parquet"
    )
    batch_and_site = F.struct("batch_no", "source_site")
    grouped_counts = (
        raw_postings.withColumn(
            "posting",
            F.explode(json_values.parse_members(F.col("payload"), POSTING_KEYS)),
        )
        .transform(extract_fields)
        .withColumn("dedup_key", dedup_key("title", "location", "source_site"))
        .withColumns({"origin": batch_and_site, "owner": batch_and_site})
        .groupingSets([["dedup_key"], ["origin"]], "dedup_key", "origin")
        .agg(F.min_by("owner", "posting_id").alias("owner"), F.count("*").alias("rows"))
    )
    return (
        grouped_counts.groupBy("owner.batch_no", "owner.source_site")
        .agg(
            F.sum(F.when(F.col("dedup_key").isNull(), F.col("rows"))).alias("postings"),
            F.count("dedup_key").alias("kept"),
        )
        .withColumn("removed", F.col("postings") - F.col("kept"))
    )


# ---------------------------------------------------------------------------------------------------------------------
# Incremental deduplication
#
# The seen set is versioned by generation, and each reset starts a new one. A generation stores its initial keys under
# "known" and each batch's new jobs under "passed". One write commits both output and state, keeping them consistent.
# Lookups use a bucketed, compacted index of these keys, which is brought up to date whenever it is opened.
# ---------------------------------------------------------------------------------------------------------------------


def _jobs_by_batch(
    raw_postings: DataFrame, fields: Sequence[str]
) -> dict[int, DataFrame]:
    """Map each ``batch_no``, in order, to that batch's first posting per job, with the given normalized fields.

    All batches are normalized in one pass and staged in shared storage, where each reads only its own partition.
    """
    spark = raw_postings.sparkSession
    jobs = (
        raw_postings.withColumn(
            "posting",
            F.explode(json_values.parse_members(F.col("payload"), POSTING_KEYS)),
        )
        .transform(extract_fields)
        .transform(finish_jobs)
        .groupBy(
            dedup_key("title", "location", "source_site").alias("dedup_key"), "batch_no"
        )
        .agg(F.min_by(F.struct("posting_id", *fields), "posting_id").alias("first"))
        .select("dedup_key", "first.*", "batch_no")
    )
    staging_dir = new_temp_path(spark, "batches")
    jobs.write.partitionBy("batch_no").parquet(staging_dir)

    staged_jobs = spark.read.schema(jobs.schema).parquet(staging_dir)
    batch_numbers = sorted(
        int(folder.rpartition("=")[2])
        for folder in glob_paths(spark, staging_dir, "batch_no=*")
    )
    return {
        batch_no: staged_jobs.filter(F.col("batch_no") == batch_no)
        for batch_no in batch_numbers
    }


def reset_seen_set(spark: SparkSession, state_dir: str) -> str:
    """Reset or initialize the seen set in ``state_dir`` and return the path of its new, empty generation."""
    generation = next_version(spark, state_dir)
    spark.range(0).select(F.lit("").alias("dedup_key")).write.parquet(
        f"{generation}/known"
    )
    return generation


def _ensure_index_capacity(jobs: DataFrame, index: BucketedTable) -> None:
    """Ensure the index has enough buckets for these stored jobs. Skip the count if their files fit in one bucket."""
    if source_bytes(jobs) > buckets.BYTES_PER_BUCKET:
        index.make_room(jobs.count() * _KEY_BYTES)


def key_index(
    spark: SparkSession, index_dir: str, folders: Sequence[str]
) -> BucketedTable:
    """Update and return a bucketed index of every ``dedup_key`` in an append-only list of folders.

    Each folder is one append, so the append count determines where to resume, even after a crash.
    """
    index = BucketedTable(spark, index_dir, "dedup_key string", "dedup_key")
    for folder in folders[index.appends() :]:
        keys = spark.read.schema(index.schema).parquet(folder)
        _ensure_index_capacity(keys, index)
        index.append(keys)
    return index


def seen_keys(spark: SparkSession, generation: str) -> BucketedTable:
    """Return the index of a seen set generation's initial keys and all keys emitted since.

    Joining a batch to the index shuffles only the batch, regardless of its size.
    """
    state_dir, _, generation_id = generation.rpartition("/")
    batch_dirs = list_committed_versions(spark, f"{generation}/passed")
    return key_index(
        spark,
        f"{state_dir}/index/{generation_id}",
        [f"{generation}/known", *batch_dirs],
    )


def _store_unseen_jobs(batch: DataFrame, generation: str) -> str:
    """Write the batch's unseen jobs to the generation, which marks them as seen, and return the output path."""
    version_dir = next_version(batch.sparkSession, f"{generation}/passed")
    seen_index = seen_keys(batch.sparkSession, generation)
    _ensure_index_capacity(batch, seen_index)
    seen_index.joined_to(batch, "left_anti").write.parquet(version_dir)
    return version_dir


def dedup_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate each batch against the archive and all earlier batches and runs, emitting only new jobs.

    Returns all jobs emitted to ``output_dir`` so far. Reprocessing a batch is idempotent.
    """
    state_dir = output_dir or new_temp_path(spark, "seen")
    if not list_committed_versions(spark, state_dir, "known"):
        archive = spark.read.schema(JOB_ARCHIVE_SCHEMA).parquet(
            f"{data_dir}/job_archive.parquet"
        )
        archived_keys = archive.select(
            dedup_key("title", "location", "source_site").alias("dedup_key")
        ).distinct()
        archived_keys.write.parquet(f"{next_version(spark, state_dir)}/known")
    generation = list_committed_versions(spark, state_dir, "known")[-1]

    raw_postings = spark.read.schema(RAW_POSTINGS_SCHEMA).parquet(
        f"{data_dir}/raw_postings.parquet"
    )
    for batch in _jobs_by_batch(
        raw_postings, ["source_site", "job_id", "title", "location"]
    ).values():
        _store_unseen_jobs(batch, generation)

    schema = (
        "dedup_key string, posting_id bigint, batch_no int, source_site string, job_id string, title string, "
        "location string"
    )
    return spark.read.schema(schema).parquet(
        *list_committed_versions(spark, f"{generation}/passed")
    )


def dedup_with_reset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a full snapshot of each batch's jobs by resetting the seen set before every batch.

    Afterwards the seen set in ``output_dir`` holds only the last batch's keys, and ``dedup_incremental`` can resume
    from that state.
    """
    state_dir = output_dir or new_temp_path(spark, "seen")
    raw_postings = spark.read.schema(RAW_POSTINGS_SCHEMA).parquet(
        f"{data_dir}/raw_postings.parquet"
    )
    snapshot_dirs = []
    for batch in _jobs_by_batch(
        raw_postings, ["source_site", "job_id", "title", "location"]
    ).values():
        snapshot_dirs.append(
            _store_unseen_jobs(batch, reset_seen_set(spark, state_dir))
        )

    schema = "batch_no int, dedup_key string, posting_id bigint, source_site string, title string, location string"
    return spark.read.schema(schema).parquet(*snapshot_dirs)


# ---------------------------------------------------------------------------------------------------------------------
# Job store
# ---------------------------------------------------------------------------------------------------------------------

STORED_FIELDS = (
    "source_site",
    "job_id",
    "title",
    "location",
    "apply_url",
    "description_html",
    "date_posted",
)
JOB_STORE = (
    "dedup_key string, source_site string, job_id string, title string, location string, apply_url string, "
    "description_html string, date_posted date, last_batch int, posting_id bigint, origin string"
)
# The store is its latest snapshot plus the batches merged since. It is compacted after this many batches.
BATCHES_PER_SNAPSHOT = 16


def _current_records(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each job's first posting in the latest batch that contains it, even if that batch arrived in parts."""
    generation = list_committed_versions(spark, store_dir, "snapshot")[-1]
    last_batch = F.max("last_batch")
    is_archived = F.bool_or(F.col("origin") != "inserted")
    record = F.struct(*STORED_FIELDS, "last_batch", "posting_id")
    return (
        spark.read.schema(JOB_STORE)
        .parquet(f"{generation}/snapshot", *list_committed_versions(spark, generation))
        .groupBy("dedup_key")
        .agg(
            F.max_by(record, F.struct("last_batch", F.bitwise_not("posting_id"))).alias(
                "job"
            ),
            F.when(last_batch.isNull(), "archive")
            .when(is_archived, "updated")
            .otherwise("inserted")
            .alias("origin"),
        )
        .select("dedup_key", "job.*", "origin")
    )


def read_job_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the current record of every job. ``origin`` is archive, inserted (batch only) or updated (in both)."""
    return _current_records(spark, store_dir).drop("posting_id")


def upsert_job_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each batch of postings into the job store and return the current record of every job.

    A new store is seeded with each archived job's first row from the latest run that contains it. A batch inserts or
    fully replaces records and never deletes any. Each merge writes only its batch's jobs and becomes visible on commit,
    so an interrupted merge is safe. A batch already merged with the same row count and posting ID checksum is skipped
    without parsing, so a batch delivered in parts is still merged in full.
    """
    store_dir = output_dir or new_temp_path(spark, "job-store")
    if not list_committed_versions(spark, store_dir, "snapshot"):
        archive = spark.read.schema(JOB_ARCHIVE_SCHEMA).parquet(
            f"{data_dir}/job_archive.parquet"
        )
        latest_archived = (
            archive.groupBy(
                dedup_key("title", "location", "source_site").alias("dedup_key")
            )
            .agg(
                F.min_by(
                    F.struct(*STORED_FIELDS),
                    F.struct(-F.unix_date("run_date"), "archive_id"),
                ).alias("job")
            )
            .select(
                "dedup_key",
                "job.*",
                F.lit(None).cast("int").alias("last_batch"),
                F.lit("archive").alias("origin"),
            )
        )
        latest_archived.write.parquet(f"{next_version(spark, store_dir)}/snapshot")

    generations = list_committed_versions(spark, store_dir, "snapshot")
    merge_dirs = [
        path
        for generation in generations
        for path in list_committed_versions(spark, generation)
    ]
    merged = {
        row.delivery
        for row in spark.read.schema("delivery string")
        .parquet(*merge_dirs)
        .distinct()
        .collect()
    }
    raw_postings = spark.read.schema(RAW_POSTINGS_SCHEMA).parquet(
        f"{data_dir}/raw_postings.parquet"
    )
    fingerprint = F.concat_ws(
        ":", "batch_no", F.count("*"), F.bit_xor(F.xxhash64("posting_id"))
    )
    pending = {
        n: fp
        for n, fp in raw_postings.groupBy("batch_no").agg(fingerprint).collect()
        if fp not in merged
    }

    for n, batch in _jobs_by_batch(
        raw_postings.filter(F.col("batch_no").isin(list(pending))), STORED_FIELDS
    ).items():
        generation = list_committed_versions(spark, store_dir, "snapshot")[-1]
        metadata_cols = {"origin": F.lit("inserted"), "delivery": F.lit(pending[n])}
        changes = batch.withColumnRenamed("batch_no", "last_batch").withColumns(
            metadata_cols
        )
        changes.write.parquet(next_version(spark, generation))
        if len(list_committed_versions(spark, generation)) >= BATCHES_PER_SNAPSHOT:
            _current_records(spark, store_dir).write.parquet(
                f"{next_version(spark, store_dir)}/snapshot"
            )
    return read_job_store(spark, store_dir)
