"""Structured Streaming jobs over the Parquet files that arrive in a table's directory.

Each job stores its checkpoint and output in ``output_dir`` and resumes from that checkpoint when called again with the
same directory. By default it processes all available data, stops and returns its result; with a ``trigger`` such as
``{"processingTime": "1 minute"}`` it keeps running.

By default late rows are never dropped, so state grows with the number of keys. State is kept off-heap in RocksDB unless
the session configures another provider. Setting ``horizon``, a watermark delay such as ``"12 hours"``, bounds the state
at the cost of dropping rows whose ``fetched_at`` is behind the watermark. Each micro-batch reads all available files,
so file order and modification times never make a row late.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from jobglean.functions import json_values
from jobglean.functions.text import dedup_key
from jobglean.operators.enrichment import LINK_ID_KEYS, LINK_KEYS, with_links
from jobglean.operators.listing import ARRAY_KEYS, ENDPOINT_COLUMNS
from jobglean.operators.monitoring import DISTINCT_CAPTURES_SQL, TOO_MANY_REQUESTS
from jobglean.operators.normalization import (
    STAGING_COLUMNS,
    POSTING_KEYS,
    extract_fields,
    finish_jobs,
    with_date_posted,
)
from jobglean.operators.partitioning import NUM_SALTS
from jobglean.schemas import CAPTURES_SCHEMA, JOB_FIELDS, RAW_POSTINGS_SCHEMA
from jobglean.sources.folders import (
    list_committed_versions,
    glob_paths,
    move,
    new_temp_path,
    next_version,
    point_to,
    read_current_pointer,
)

AVAILABLE_NOW_TRIGGER = {"availableNow": True}
STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# State format version 3 requires RocksDB and keeps join state in one store per task instead of four.
JOIN_STATE_FORMAT_CONF = "spark.sql.streaming.join.stateFormatVersion"

# Use glob patterns because the file stream source rejects a literal path to a single file.
CAPTURE_FILES = "{captures}.parquet"
POSTING_FILES = "{raw_postings}.parquet"
# Extracts the task number and the per-task file counter from a Spark part file name.
_TASK_AND_FILE = re.compile(r"/part-(\d+)-[^/]*[-.]c(\d+)\.[^/]*\Z")


def _deduplicate_arrow_batches(
    stream: DataFrame, key: str, newest: bool = False
) -> DataFrame:
    """Keep one row per ``key`` within each Arrow batch: the first, or the latest if ``newest`` is set."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.sort_by([("fetched_at", "descending")]) if newest else batch
            yield rows.take(pc.index_in(rows[key].unique(), rows[key]))

    return stream.mapInArrow(deduplicate, stream.schema)


def first_sightings(
    stream: DataFrame, key: str, horizon: str | None = None
) -> DataFrame:
    """Deduplicate by ``key``, keeping a row from each key's first micro-batch; state expires after ``horizon``.

    Spark shuffles all duplicates of a key to the task that holds its state, with no map-side deduplication.
    Rows are therefore deduplicated within each Arrow batch before the shuffle. With a watermark, that step
    keeps the latest row, because any older one might be dropped as late.
    """
    pre_deduplicated = _deduplicate_arrow_batches(
        stream, key, newest=horizon is not None
    )
    if horizon is None:
        return pre_deduplicated.dropDuplicates([key])
    return pre_deduplicated.withWatermark(
        "fetched_at", horizon
    ).dropDuplicatesWithinWatermark([key])


# ---------------------------------------------------------------------------------------------------------------------
# Append-mode jobs
# ---------------------------------------------------------------------------------------------------------------------


def _explode_postings(list_responses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each response's first recognized array into one row per object, with ``item_no`` and fields ``keys``."""
    page = F.col("page")
    first_array = F.coalesce(
        *(F.when(page[key].startswith("["), page[key]) for key in ARRAY_KEYS)
    )
    items = F.posexplode(json_values.get_elements(first_array)).alias("index", "item")
    return (
        list_responses.withColumn(
            "page", F.explode(json_values.parse_object(F.col("body")))
        )
        .select("capture_id", "site_url", "fetched_at", items)
        .filter(F.col("item").startswith("{"))
        .withColumns(
            {
                "item_no": F.col("index") + 1,
                "posting": json_values.get_members(F.col("item"), keys),
            }
        )
    )


def _extract_staging_postings(captures: DataFrame) -> DataFrame:
    """Extract postings from successful list responses as staging rows with their position and ``dedup_key``."""
    list_responses = captures.filter(
        (F.col("kind") == "list") & F.col("status").between(200, 299)
    )
    return (
        extract_fields(_explode_postings(list_responses, POSTING_KEYS))
        .withColumn("dedup_key", dedup_key("title", "location", "source_site"))
        .select("dedup_key", "capture_id", "item_no", *STAGING_COLUMNS)
    )


def stream_harvest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Deduplicate and normalize the jobs in list responses, appending each one only when it is first seen."""
    base_dir = output_dir or new_temp_path(spark, "stream")
    spark.conf.set(
        STATE_STORE_PROVIDER_CONF,
        spark.conf.get(STATE_STORE_PROVIDER_CONF, ROCKSDB_PROVIDER),
    )
    captures = spark.readStream.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/{CAPTURE_FILES}"
    )

    jobs = (
        _extract_staging_postings(captures)
        .transform(first_sightings, "dedup_key")
        .transform(finish_jobs)
        .select("dedup_key", "capture_id", "item_no", *JOB_FIELDS)
    )

    writer = jobs.writeStream.format("parquet").option(
        "checkpointLocation", f"{base_dir}/checkpoint"
    )
    writer.trigger(**trigger).start(f"{base_dir}/output").awaitTermination()
    return spark.read.schema(jobs.schema).parquet(f"{base_dir}/output")


def _add_to_backlog(
    drafts: DataFrame, batch_id: int, backlog_dir: str, postings_per_file: int
) -> None:
    """Write a micro-batch sorted by ``capture_id``, then a manifest listing its files in that order.

    Only files in the manifest are committed. A replayed micro-batch is skipped if its manifest already exists.
    """
    spark = drafts.sparkSession
    batch_dir = f"{backlog_dir}/{batch_id:020d}"
    if not read_current_pointer(spark, batch_dir):
        attempt_dir = next_version(spark, batch_dir)
        drafts.orderBy("capture_id").write.option(
            "maxRecordsPerFile", postings_per_file
        ).parquet(attempt_dir)
        files = glob_paths(spark, attempt_dir, "part-*")
        point_to(
            spark,
            batch_dir,
            sorted(
                files,
                key=lambda file: list(map(int, _TASK_AND_FILE.search(file).groups())),
            ),
        )


def _list_pending_files(spark: SparkSession, backlog_dir: str) -> list[str]:
    """List the files remaining in the backlog, ordered by micro-batch and then by manifest position."""
    existing = dict.fromkeys(glob_paths(spark, backlog_dir, "*/*/part-*"))
    batch_dirs = dict.fromkeys(file.rsplit("/", 2)[0] for file in existing)
    return [
        file
        for batch_dir in batch_dirs
        for file in read_current_pointer(spark, batch_dir)
        if file in existing
    ]


def stream_harvest_bounded(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    horizon: str = "1 hour",
    postings_per_file: int = 100_000,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Append normalized jobs with bounded state, deduplicating only within ``horizon`` of fetch time.

    One query sorts incoming postings into a backlog. Files then move to a queue in ``capture_id`` order,
    ``files_per_batch`` at a time, and a second query drains the queue before more are added. This lets state expire
    while a backlog is processed, and neither batch sizes nor file modification times can make a posting late. Full job
    records are written; the returned DataFrame only identifies the emitted postings and their fetch times.
    """
    base_dir = output_dir or new_temp_path(spark, "stream")
    spark.conf.set(
        STATE_STORE_PROVIDER_CONF,
        spark.conf.get(STATE_STORE_PROVIDER_CONF, ROCKSDB_PROVIDER),
    )
    postings = _extract_staging_postings(
        spark.readStream.schema(CAPTURES_SCHEMA).parquet(f"{data_dir}/{CAPTURE_FILES}")
    )
    jobs = (
        spark.readStream.schema(postings.schema)
        .parquet(f"{base_dir}/queue/*")
        .transform(first_sightings, "dedup_key", horizon)
        .transform(finish_jobs)
        .select("capture_id", "item_no", "dedup_key", "fetched_at", *JOB_FIELDS)
    )

    def enqueue_and_process(files: Sequence[str]) -> None:
        for file in files:
            move(spark, file, f"{base_dir}/queue/{file.rpartition('/')[2]}")
        writer = jobs.writeStream.format("parquet").option(
            "checkpointLocation", f"{base_dir}/checkpoint"
        )
        writer.trigger(**AVAILABLE_NOW_TRIGGER).start(
            f"{base_dir}/output"
        ).awaitTermination()

    sink = partial(
        _add_to_backlog,
        backlog_dir=f"{base_dir}/backlog",
        postings_per_file=postings_per_file,
    )
    sort_writer = postings.writeStream.foreachBatch(sink).option(
        "checkpointLocation", f"{base_dir}/sorting_checkpoint"
    )
    sort_query = sort_writer.trigger(**trigger).start()
    terminated = False
    try:
        # Process any files that an interrupted run left in the queue.
        enqueue_and_process([])
        while not terminated:
            terminated = sort_query.awaitTermination(timeout=5)
            for files in batched(
                _list_pending_files(spark, f"{base_dir}/backlog"), files_per_batch
            ):
                enqueue_and_process(files)
    finally:
        sort_query.stop()
    return (
        spark.read.schema(jobs.schema).parquet(f"{base_dir}/output").drop(*JOB_FIELDS)
    )


def _hour() -> Column:
    return F.floor(F.unix_seconds("fetched_at") / 3600)


def _replicate_details_by_salt(
    details: DataFrame, sightings: DataFrame, horizon: str | None
) -> DataFrame:
    """Replicate each detail for every ``hour`` it can match and salt (``lane``) in which postings link to its URL.

    Each URL has one row per active bucket, however many postings share it. The row's event time is the end of its hour,
    so it is neither dropped as late nor evicted from state while any of its postings can still arrive.
    """
    join_keys = ["site_url", "url", "hour"]
    one_hour = F.make_dt_interval(hours=F.lit(1))
    buckets = sightings.select(
        F.to_json(F.struct(*join_keys, "lane")).alias("lane_key"),
        *join_keys,
        "lane",
        F.timestamp_seconds((F.col("hour") + 1) * 3600).alias("closes_at"),
    )
    buckets = _deduplicate_arrow_batches(buckets, "lane_key")
    buckets = (
        buckets.withWatermark("closes_at", horizon) if horizon else buckets
    ).dropDuplicates(["lane_key", "closes_at"])

    candidates = details.withColumn("hour", F.explode(F.array(_hour(), _hour() - 1)))
    keys_match = [F.col(f"offer.{key}") == F.col(f"used.{key}") for key in join_keys]
    # Implied by the join on hour, but Spark needs an event-time range condition to evict state on both sides.
    in_range = F.col("fetched_at").between(
        F.col("closes_at") - one_hour, F.col("closes_at") + one_hour
    )
    return (
        candidates.alias("offer")
        .join(buckets.alias("used"), [*keys_match, in_range])
        .select("offer.*", "used.lane")
    )


def stream_detail_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    horizon: str | None = None,
    lanes: int = NUM_SALTS,
) -> DataFrame:
    """Join each posting to the detail responses for its link fetched up to an hour later, in any arrival order.

    To handle skew, postings that share a link are partitioned by hour and by one of ``lanes`` salt values. A detail is
    replicated only to the salt buckets that contain postings, so a typical link needs one copy, while a hot link shared
    by a third of all postings is joined across many tasks. ``lanes`` may change between runs.
    """
    base_dir = output_dir or new_temp_path(spark, "stream")
    spark.conf.set(
        STATE_STORE_PROVIDER_CONF,
        spark.conf.get(STATE_STORE_PROVIDER_CONF, ROCKSDB_PROVIDER),
    )
    if spark.conf.get(STATE_STORE_PROVIDER_CONF) == ROCKSDB_PROVIDER:
        spark.conf.set(
            JOIN_STATE_FORMAT_CONF, spark.conf.get(JOIN_STATE_FORMAT_CONF, "3")
        )
    captures = spark.readStream.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/{CAPTURE_FILES}"
    )
    responses = captures.filter(F.col("status").between(200, 299))

    # Use explode to drop postings without a link; a filter would make Spark parse each posting again.
    posting_links = (
        responses.filter(F.col("kind") == "list")
        .transform(_explode_postings, LINK_ID_KEYS + LINK_KEYS)
        .transform(with_links)
        .withColumn("url", F.explode(F.array_compact(F.array("link_url"))))
        .withColumn("sighting", F.concat_ws("/", "capture_id", "item_no"))
        .select("sighting", "capture_id", "item_no", "site_url", "url", "fetched_at")
        .withColumns(
            {"hour": _hour(), "lane": F.pmod(F.hash("capture_id", "item_no"), lanes)}
        )
    )
    postings = (
        first_sightings(posting_links, "sighting", horizon)
        .withColumnsRenamed(
            {"capture_id": "list_capture_id", "fetched_at": "listed_at"}
        )
        .select(
            "list_capture_id", "item_no", "site_url", "url", "hour", "lane", "listed_at"
        )
    )
    details = (
        responses.filter(F.col("kind") == "detail")
        .select(
            F.col("capture_id").alias("detail_capture_id"),
            "site_url",
            "url",
            "fetched_at",
        )
        .transform(first_sightings, "detail_capture_id", horizon)
        .transform(_replicate_details_by_salt, posting_links, horizon)
    )
    keys_match = [
        F.col(f"posting.{key}") == F.col(f"detail.{key}")
        for key in ("site_url", "url", "hour", "lane")
    ]
    in_range = F.col("fetched_at").between(
        F.col("listed_at"), F.col("listed_at") + F.make_dt_interval(hours=F.lit(1))
    )
    matches = (
        postings.alias("posting")
        .join(details.alias("detail"), [*keys_match, in_range])
        .select(
            "list_capture_id",
            "item_no",
            "detail_capture_id",
            "detail.site_url",
            "detail.url",
        )
    )

    writer = matches.writeStream.format("parquet").option(
        "checkpointLocation", f"{base_dir}/checkpoint"
    )
    writer.trigger(**trigger).start(f"{base_dir}/output").awaitTermination()
    return spark.read.schema(matches.schema).parquet(f"{base_dir}/output")


# ---------------------------------------------------------------------------------------------------------------------
# Update-mode jobs that upsert into a table
#
# These streaming aggregations use fine-grained groups (a job, a time window, a page bitmap word) with partial
# aggregation before the shuffle, so neither a busy site nor a long list ends up in one task or state entry. Totals come
# from Spark's versioned state, so replaying a micro-batch after a restart is idempotent.
# ---------------------------------------------------------------------------------------------------------------------

# A table is its latest snapshot plus the deltas stored beside it. Beyond this many, they are compacted into a snapshot.
CHANGES_PER_SNAPSHOT = 32


def read_latest_rows(
    spark: SparkSession, table_dir: str, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """Return the most recently upserted row for each key. Safe to call while the job is running."""
    generation_dir = max(
        list_committed_versions(spark, table_dir, "snapshot"),
        default=f"{table_dir}/initial",
    )
    return (
        spark.read.schema(StructType([*schema, StructField("batch_id", LongType())]))
        .parquet(
            *glob_paths(spark, generation_dir, "snapshot"),
            *list_committed_versions(spark, generation_dir),
        )
        .groupBy(*keys)
        .agg(
            F.max_by(
                F.struct(*(name for name in schema.names if name not in keys)),
                "batch_id",
            ).alias("latest")
        )
        .select(*keys, "latest.*")
    )


def upsert_rows(
    changed: DataFrame, batch_id: int, table_dir: str, keys: Sequence[str]
) -> None:
    """Upsert a micro-batch by writing only its changed rows as a delta, periodically compacting into a snapshot."""
    spark = changed.sparkSession
    batch_columns = {"batch_id": F.lit(batch_id).cast("bigint")}
    generation_dir = max(
        list_committed_versions(spark, table_dir, "snapshot"),
        default=f"{table_dir}/initial",
    )
    changed.withColumns(batch_columns).write.parquet(
        next_version(spark, generation_dir)
    )
    if len(list_committed_versions(spark, generation_dir)) > CHANGES_PER_SNAPSHOT:
        snapshot = read_latest_rows(spark, table_dir, changed.schema, keys)
        snapshot.withColumns(batch_columns).write.parquet(
            f"{next_version(spark, table_dir)}/snapshot"
        )


def stream_job_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Upsert each job's latest record, with when and how often it was seen; late rows never overwrite newer ones."""
    base_dir = output_dir or new_temp_path(spark, "stream")
    keys = ["dedup_key"]
    spark.conf.set(
        STATE_STORE_PROVIDER_CONF,
        spark.conf.get(STATE_STORE_PROVIDER_CONF, ROCKSDB_PROVIDER),
    )
    raw_postings = spark.readStream.schema(RAW_POSTINGS_SCHEMA).parquet(
        f"{data_dir}/{POSTING_FILES}"
    )

    record = F.struct(
        "posting_id",
        "source_site",
        "job_id",
        "title",
        "location",
        "apply_url",
        "date_posted",
    )
    jobs = (
        raw_postings.withColumn(
            "posting",
            F.explode(json_values.parse_members(F.col("payload"), POSTING_KEYS)),
        )
        .transform(extract_fields)
        .transform(with_date_posted)
        .groupBy(dedup_key("title", "location", "source_site").alias("dedup_key"))
        .agg(
            F.max_by(record, F.struct("fetched_at", "posting_id")).alias("latest"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count("*").alias("sightings"),
        )
        .select("dedup_key", "latest.*", "first_seen", "last_seen", "sightings")
    )

    writer = jobs.writeStream.outputMode("update").option(
        "checkpointLocation", f"{base_dir}/checkpoint"
    )
    writer = writer.foreachBatch(
        lambda changed, batch_id: upsert_rows(
            changed, batch_id, f"{base_dir}/output", keys
        )
    )
    writer.trigger(**trigger).start().awaitTermination()
    return read_latest_rows(spark, f"{base_dir}/output", jobs.schema, keys)


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    horizon: str | None = None,
) -> DataFrame:
    """Aggregate live crawl metrics (requests, outcomes and bytes received) per 15-minute window and capture kind."""
    base_dir = output_dir or new_temp_path(spark, "stream")
    keys = ["window_start", "kind"]
    spark.conf.set(
        STATE_STORE_PROVIDER_CONF,
        spark.conf.get(STATE_STORE_PROVIDER_CONF, ROCKSDB_PROVIDER),
    )
    captures = spark.readStream.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/{CAPTURE_FILES}"
    )

    status = F.col("status")
    body_size = F.coalesce(F.octet_length("body"), F.lit(0))
    metrics = (
        captures.select(
            "capture_id", "kind", "status", "fetched_at", body_size.alias("size")
        )
        .transform(first_sightings, "capture_id", horizon)
        .groupBy(F.window("fetched_at", "15 minutes"), "kind")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(status.between(200, 299)).alias("succeeded"),
            F.count_if(status == TOO_MANY_REQUESTS).alias("throttled"),
            F.count_if(status.isNull()).alias("no_response"),
            F.count_if(~status.between(200, 299) & (status != TOO_MANY_REQUESTS)).alias(
                "other_errors"
            ),
            F.sum("size").alias("body_bytes"),
        )
        .withColumn("window_start", F.col("window.start"))
        .drop("window")
    )

    writer = metrics.writeStream.outputMode("update").option(
        "checkpointLocation", f"{base_dir}/checkpoint"
    )
    writer = writer.foreachBatch(
        lambda changed, batch_id: upsert_rows(
            changed, batch_id, f"{base_dir}/output", keys
        )
    )
    writer.trigger(**trigger).start().awaitTermination()
    return read_latest_rows(spark, f"{base_dir}/output", metrics.schema, keys)


FETCH_HEALTH_SQL = f"""
    SELECT to_timestamp(floor(epoch(fetched_at) / 900) * 900) AS window_start, kind, count(*) AS requests,
           count(*) FILTER (ok) AS succeeded, count(*) FILTER (status = 429) AS throttled,
           count(*) FILTER (status IS NULL) AS no_response,
           requests - succeeded - throttled - no_response AS other_errors,
           sum(coalesce(strlen(body), 0))::BIGINT AS body_bytes
    FROM ({DISTINCT_CAPTURES_SQL})
    GROUP BY window_start, kind
"""

VISIT_GAP_SECONDS = 30 * 60


def stream_site_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    horizon: str | None = None,
) -> DataFrame:
    """Sessionize each site's captures into visits, starting a new visit after a gap of more than 30 minutes.

    Captures in the same 30-minute tumbling window always share a visit, so the job stores windows and merges adjacent
    ones on read. Unlike session windows, this exposes open visits and lets any late row merge two visits.
    """
    base_dir = output_dir or new_temp_path(spark, "stream")
    keys = ["site_url", "window"]
    spark.conf.set(
        STATE_STORE_PROVIDER_CONF,
        spark.conf.get(STATE_STORE_PROVIDER_CONF, ROCKSDB_PROVIDER),
    )
    captures = spark.readStream.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/{CAPTURE_FILES}"
    )

    window_stats = (
        captures.select("capture_id", "site_url", "status", "fetched_at")
        .transform(first_sightings, "capture_id", horizon)
        .groupBy("site_url", F.window("fetched_at", f"{VISIT_GAP_SECONDS} seconds"))
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("requests"),
            F.count_if(
                F.col("status").isNull() | ~F.col("status").between(200, 299)
            ).alias("failures"),
        )
    )

    writer = window_stats.writeStream.outputMode("update").option(
        "checkpointLocation", f"{base_dir}/checkpoint"
    )
    writer = writer.foreachBatch(
        lambda changed, batch_id: upsert_rows(
            changed, batch_id, f"{base_dir}/output", keys
        )
    )
    writer.trigger(**trigger).start().awaitTermination()

    site_window = Window.partitionBy("site_url").orderBy("started_at")
    gap_micros = F.unix_micros("started_at") - F.unix_micros(
        F.lag("ended_at").over(site_window)
    )
    return (
        read_latest_rows(spark, f"{base_dir}/output", window_stats.schema, keys)
        .withColumn("after_pause", gap_micros > VISIT_GAP_SECONDS * 1_000_000)
        .withColumn("visit_no", F.count_if("after_pause").over(site_window))
        .groupBy("site_url", "visit_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("requests").alias("requests"),
            F.sum("failures").alias("failures"),
        )
        .drop("visit_no")
    )


SITE_VISITS_SQL = f"""
    WITH gaps AS (
        SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER site AS pause
        FROM ({DISTINCT_CAPTURES_SQL})
        WINDOW site AS (PARTITION BY site_url ORDER BY fetched_at)
    ), visits AS (
        SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY site_url ORDER BY fetched_at) AS visit
        FROM gaps
    )
    SELECT site_url, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS requests,
           count(*) FILTER (NOT ok) AS failures
    FROM visits
    GROUP BY site_url, visit
"""

_PAGES_PER_WORD = 32


def stream_page_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Track the page count, highest page and last contiguous page received for each page-based list.

    Each page sets one bit in its list's bitmap, so duplicates and arrival order do not affect the result.
    """
    base_dir = output_dir or new_temp_path(spark, "stream")
    keys = [*ENDPOINT_COLUMNS, "word_no"]
    spark.conf.set(
        STATE_STORE_PROVIDER_CONF,
        spark.conf.get(STATE_STORE_PROVIDER_CONF, ROCKSDB_PROVIDER),
    )
    captures = spark.readStream.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/{CAPTURE_FILES}"
    )

    page = F.col("params")["page"]
    page_index = page.try_cast("int") - 1
    bitmap_words = (
        captures.filter((F.col("kind") == "list") & F.col("status").between(200, 299))
        .filter(page.rlike(r"\A\d{1,9}\z") & (page_index >= 0))
        .groupBy(
            *ENDPOINT_COLUMNS, F.floor(page_index / _PAGES_PER_WORD).alias("word_no")
        )
        .agg(
            F.bit_or(F.pow(2, page_index % _PAGES_PER_WORD).cast("bigint")).alias(
                "bits"
            )
        )
    )

    writer = bitmap_words.writeStream.outputMode("update").option(
        "checkpointLocation", f"{base_dir}/checkpoint"
    )
    writer = writer.foreachBatch(
        lambda changed, batch_id: upsert_rows(
            changed, batch_id, f"{base_dir}/output", keys
        )
    )
    writer.trigger(**trigger).start().awaitTermination()

    # The first gap may be in a bitmap word that was never stored, so zero-fill word 0 and each stored word's successor.
    word_no, bits = F.col("word_no"), F.col("bits")
    padded_words = (
        read_latest_rows(spark, f"{base_dir}/output", bitmap_words.schema, keys)
        .withColumn("named", F.explode(F.array(F.lit(0), word_no, word_no + 1)))
        .groupBy(
            *ENDPOINT_COLUMNS, (F.col("named") * _PAGES_PER_WORD).alias("pages_before")
        )
        .agg(F.max(F.when(F.col("named") == word_no, bits).otherwise(0)).alias("bits"))
    )
    highest_bit = F.length(F.bin(bits))
    trailing_ones = F.bit_count(bits.bitwiseAND(F.bitwise_not(bits + 1)))
    return padded_words.groupBy(*ENDPOINT_COLUMNS).agg(
        F.sum(F.bit_count(bits)).alias("pages"),
        F.max(F.when(bits != 0, F.col("pages_before") + highest_bit)).alias(
            "highest_page"
        ),
        F.min(
            F.when(
                trailing_ones < _PAGES_PER_WORD, F.col("pages_before") + trailing_ones
            )
        ).alias("complete_through"),
    )


PAGE_PROGRESS_SQL = """
    WITH arrived AS (
        SELECT DISTINCT site_url, method, url, try_cast(params['page'] AS BIGINT) AS page
        FROM captures
        WHERE kind = 'list' AND status BETWEEN 200 AND 299 AND regexp_full_match(params['page'], '[0-9]{1,9}')
          AND page > 0
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY site_url, method, url ORDER BY page) AS place FROM arrived
    )
    SELECT site_url, method, url, count(*) AS pages, max(page) AS highest_page,
           count(*) FILTER (page = place) AS complete_through
    FROM ranked
    GROUP BY site_url, method, url
"""
