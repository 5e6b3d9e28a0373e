"""Monitor site health from the statistics history and crawl health from the captures.

Each job is followed by the DuckDB reference query it is tested against. The queries use windows partitioned by site
or host; the Spark jobs avoid these because of data skew, as one site may account for a large share of all rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobglean.functions.text import HTTP_URL
from jobglean.operators.normalization import SECONDS_PER_DAY
from jobglean.operators.partitioning import with_running_total
from jobglean.schemas import (
    CAPTURES_SCHEMA,
    NO_ENDPOINT,
    RAW_POSTINGS_SCHEMA,
    STATS_FIELDS,
    STATS_LOG_SCHEMA,
)
from jobglean.sources.storage import read_stats_history

# ---------------------------------------------------------------------------------------------------------------------
# Site health from the statistics history (one entry per site per run)
# ---------------------------------------------------------------------------------------------------------------------

ENTRY_ORDER = ["run_at", "entry_no"]


def filter_valid_entries(stats_log: DataFrame) -> DataFrame:
    """Drop header, malformed and duplicate rows from the all-string log; add ``run_at``, ``total`` and ``success``."""
    return (
        stats_log.filter(
            (F.col("site_url") != "") & F.col("status").isin("success", "failure")
        )
        .filter(F.col("total_jobs_scraped").rlike(r"\A\d{1,9}\z"))
        .filter(
            F.col("logged_at").rlike(
                r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{6})?\z"
            )
        )
        .groupBy(*STATS_FIELDS)
        .agg(F.min("entry_no").alias("entry_no"))
        .withColumns(
            {
                "run_at": F.concat("logged_at", F.lit("Z")).try_cast("timestamp"),
                "total": F.col("total_jobs_scraped").try_cast("bigint"),
                "success": F.col("status") == "success",
            }
        )
        .filter(F.col("run_at").isNotNull())
    )


def _load_log_entries(
    spark: SparkSession, data_dir: str, history_dir: str | None
) -> DataFrame:
    """Load valid entries from the CSV history of harvest runs in ``history_dir`` if given, else from ``stats_log``."""
    if history_dir:
        return filter_valid_entries(
            read_stats_history(spark, history_dir, numbered=True)
        )
    return filter_valid_entries(
        spark.read.schema(STATS_LOG_SCHEMA).parquet(f"{data_dir}/stats_log.parquet")
    )


VALID_ENTRIES_SQL = r"""
    SELECT min(entry_no) AS entry_no, site_url, try_cast(logged_at || '+00' AS TIMESTAMPTZ) AS run_at, status,
           try_cast(total_jobs_scraped AS BIGINT) AS total, endpoint_used, error_message
    FROM stats_log
    WHERE site_url <> '' AND status IN ('success', 'failure')
      AND regexp_full_match(total_jobs_scraped, '[0-9]{1,9}')
      AND regexp_full_match(logged_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?')
      AND logged_at >= '0001' AND try_cast(logged_at AS TIMESTAMP) IS NOT NULL
    GROUP BY site_url, logged_at, status, total_jobs_scraped, endpoint_used, error_message
"""


def site_health(
    spark: SparkSession, data_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Return each site's success rate, latest run result, last success time and last error."""
    entries = _load_log_entries(spark, data_dir, history_dir)
    is_success = F.col("success")
    sort_key = F.struct(*ENTRY_ORDER)
    return entries.groupBy("site_url").agg(
        F.count("*").alias("runs"),
        (F.count_if(is_success) / F.count("*")).alias("success_rate"),
        F.max("run_at").alias("last_run_at"),
        F.max_by("status", sort_key).alias("last_status"),
        F.max_by("total", sort_key).alias("last_total"),
        F.max(F.when(is_success, F.col("run_at"))).alias("last_success_at"),
        F.max_by("error_message", F.when(~is_success, sort_key)).alias("last_error"),
    )


SITE_HEALTH_SQL = f"""
    SELECT site_url, count(*) AS runs, avg((status = 'success')::INT) AS success_rate, max(run_at) AS last_run_at,
           last(status ORDER BY run_at, entry_no) AS last_status,
           last(total ORDER BY run_at, entry_no) AS last_total,
           max(run_at) FILTER (status = 'success') AS last_success_at,
           last(error_message ORDER BY run_at, entry_no) FILTER (status = 'failure') AS last_error
    FROM ({VALID_ENTRIES_SQL})
    GROUP BY site_url
"""


def failure_streaks(
    spark: SparkSession, data_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Return each site's streaks of consecutive failures, with the recovery time if there is one.

    Grouping by the number of preceding successes puts a streak's failures in one group with the success that ended it.
    """
    entries = _load_log_entries(spark, data_dir, history_dir)
    is_success = F.col("success")
    run_at = F.col("run_at")
    outcomes = entries.select("site_url", *ENTRY_ORDER, "success")
    return (
        with_running_total(
            outcomes, "successes", is_success.cast("int"), ["site_url"], ENTRY_ORDER
        )
        .groupBy(
            "site_url",
            (F.col("successes") - is_success.cast("int")).alias("successes_before"),
        )
        .agg(
            F.min_by("entry_no", F.struct(*ENTRY_ORDER)).alias("first_entry_no"),
            F.min(run_at).alias("started_at"),
            F.max(F.when(~is_success, run_at)).alias("last_failed_at"),
            F.count_if(~is_success).alias("failures"),
            F.max(F.when(is_success, run_at)).alias("recovered_at"),
        )
        .filter(F.col("failures") > 0)
        .select(
            "first_entry_no",
            "site_url",
            "started_at",
            "last_failed_at",
            "failures",
            "recovered_at",
        )
    )


FAILURE_STREAKS_SQL = f"""
    WITH numbered AS (
        SELECT *, lead(run_at) OVER site AS next_run_at,
               row_number() OVER site
                   - row_number() OVER (PARTITION BY site_url, status ORDER BY run_at, entry_no) AS streak
        FROM ({VALID_ENTRIES_SQL})
        WINDOW site AS (PARTITION BY site_url ORDER BY run_at, entry_no)
    )
    SELECT first(entry_no ORDER BY run_at, entry_no) AS first_entry_no, site_url, min(run_at) AS started_at,
           max(run_at) AS last_failed_at, count(*) AS failures,
           last(next_run_at ORDER BY run_at, entry_no) AS recovered_at
    FROM numbered
    WHERE status = 'failure'
    GROUP BY site_url, streak
"""


def yield_drop_alerts(
    spark: SparkSession,
    data_dir: str,
    baseline_runs: int = 3,
    threshold: float = 0.5,
    history_dir: str | None = None,
) -> DataFrame:
    """Return successful runs whose job count is below ``threshold`` times the site's baseline.

    The baseline is the mean job count of the previous ``baseline_runs`` successful runs.
    """
    entries = _load_log_entries(spark, data_dir, history_dir)
    successful_runs = entries.filter(F.col("success")).select(
        "site_url", *ENTRY_ORDER, "total"
    )
    is_current_run = F.col("ahead") == 0
    # Replicate each entry to its own position and to every later position whose baseline includes it.
    return (
        with_running_total(
            successful_runs, "position", F.lit(1), ["site_url"], ENTRY_ORDER
        )
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(baseline_runs))))
        .groupBy("site_url", (F.col("position") + F.col("ahead")).alias("position"))
        .agg(
            F.max(F.when(is_current_run, F.col("entry_no"))).alias("entry_no"),
            F.max(F.when(is_current_run, F.col("run_at"))).alias("run_at"),
            F.max(F.when(is_current_run, F.col("total"))).alias("jobs"),
            F.avg(F.when(~is_current_run, F.col("total"))).alias("baseline"),
            F.count("*").alias("entries"),
        )
        .filter(
            (F.col("entries") > baseline_runs)
            & (F.col("jobs") < threshold * F.col("baseline"))
        )
        .select("entry_no", "site_url", "run_at", "jobs", "baseline")
    )


YIELD_DROPS_SQL = f"""
    SELECT entry_no, site_url, run_at, total AS jobs, avg(total) OVER earlier AS baseline
    FROM ({VALID_ENTRIES_SQL})
    WHERE status = 'success'
    WINDOW earlier AS (PARTITION BY site_url ORDER BY run_at, entry_no ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 3 AND jobs < baseline / 2
"""


def daily_run_report(
    spark: SparkSession, data_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Aggregate dashboard metrics per UTC day: sites run, successes, failures by type and jobs scraped."""
    entries = _load_log_entries(spark, data_dir, history_dir)
    run_date = F.date_from_unix_date(
        F.floor(F.unix_seconds("run_at") / SECONDS_PER_DAY).cast("int")
    )
    is_success = F.col("success")
    no_endpoint = F.col("error_message").eqNullSafe(NO_ENDPOINT)
    return entries.groupBy(run_date.alias("run_date")).agg(
        F.count("*").alias("entries"),
        F.count_distinct("site_url").alias("sites"),
        F.count_if(is_success).alias("successes"),
        F.count_if(is_success & (F.col("total") == 0)).alias("empty_successes"),
        F.count_if(~is_success & no_endpoint).alias("no_endpoint"),
        F.count_if(~is_success & ~no_endpoint).alias("other_failures"),
        F.sum(F.when(is_success, F.col("total")).otherwise(0)).alias("jobs"),
    )


DAILY_REPORT_SQL = f"""
    SELECT (run_at AT TIME ZONE 'UTC')::DATE AS run_date, count(*) AS entries, count(DISTINCT site_url) AS sites,
           count(*) FILTER (status = 'success') AS successes,
           count(*) FILTER (status = 'success' AND total = 0) AS empty_successes,
           count(*) FILTER (status = 'failure' AND error_message = '{NO_ENDPOINT}') AS no_endpoint,
           entries - successes - no_endpoint AS other_failures,
           coalesce(sum(total) FILTER (status = 'success'), 0)::BIGINT AS jobs
    FROM ({VALID_ENTRIES_SQL})
    GROUP BY run_date
"""


def postings_since_last_run(
    spark: SparkSession, data_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Return postings fetched after their site's last successful run (all if it has none), for incremental loads."""
    postings = spark.read.schema(RAW_POSTINGS_SCHEMA).parquet(
        f"{data_dir}/raw_postings.parquet"
    )
    entries = _load_log_entries(spark, data_dir, history_dir)
    last_runs = (
        entries.filter(F.col("success"))
        .groupBy("site_url")
        .agg(F.max("run_at").alias("last_success"))
    )
    # Rebalance the lookup table so that AQE can split the skewed join partitions of a very large site.
    return (
        postings.join(last_runs.hint("rebalance"), "site_url", "left")
        .filter(
            F.col("last_success").isNull()
            | (F.col("fetched_at") > F.col("last_success"))
        )
        .select("posting_id", "site_url", "fetched_at", "last_success")
    )


POSTINGS_SINCE_LAST_RUN_SQL = f"""
    WITH last_runs AS (
        SELECT site_url, max(run_at) AS last_success
        FROM ({VALID_ENTRIES_SQL})
        WHERE status = 'success'
        GROUP BY site_url
    )
    SELECT posting_id, site_url, fetched_at, last_success
    FROM raw_postings LEFT JOIN last_runs USING (site_url)
    WHERE last_success IS NULL OR fetched_at > last_success
"""


# ---------------------------------------------------------------------------------------------------------------------
# Crawl health: retry scheduling and per-host request rates
# ---------------------------------------------------------------------------------------------------------------------

TOO_MANY_REQUESTS = 429
MAX_ATTEMPTS = 5
_MICROS_PER_MINUTE = 60_000_000

DISTINCT_CAPTURES_SQL = """
    SELECT DISTINCT ON (capture_id) *, coalesce(status BETWEEN 200 AND 299, false) AS ok FROM captures
"""


def plan_retries(captures: DataFrame) -> DataFrame:
    """Schedule retries for requests that never succeeded and whose last attempt timed out or returned 429 or 5xx.

    The backoff starts at one minute and doubles per attempt; ``retry_at`` is null once ``MAX_ATTEMPTS`` is reached.
    """
    request_keys = ["site_url", "kind", "method", "url", "sorted_params"]
    status = F.col("last.status")
    attempts = F.col("attempts")
    backoff_minutes = F.when(
        attempts < MAX_ATTEMPTS, F.pow(2, attempts - 1).cast("int")
    )
    return (
        captures.withColumn(
            "sorted_params",
            F.coalesce(F.sort_array(F.map_entries("params")), F.array()),
        )
        .select(*request_keys, "seq", "capture_id", "status", "fetched_at")
        .distinct()
        .groupBy(*request_keys)
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("status").between(200, 299)).alias("answers"),
            F.max(F.struct("seq", "capture_id", "status", "fetched_at")).alias("last"),
        )
        .filter(
            (F.col("answers") == 0)
            & (
                status.isNull()
                | (status == TOO_MANY_REQUESTS)
                | status.between(500, 599)
            )
        )
        .withColumn("params", F.map_from_entries("sorted_params"))
        .withColumn(
            "retry_at",
            F.col("last.fetched_at") + F.make_dt_interval(mins=backoff_minutes),
        )
        .select(
            "last.capture_id",
            "site_url",
            "kind",
            "method",
            "url",
            "params",
            "attempts",
            "retry_at",
        )
    )


def retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retry time of each request that failed with a transient error, using exponential backoff."""
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    return plan_retries(captures).select(
        "capture_id", "site_url", "kind", "url", "attempts", "retry_at"
    )


RETRY_QUEUE_SQL = f"""
    SELECT capture_id, site_url, kind, url, count(*) OVER request AS attempts,
           fetched_at + to_minutes([1, 2, 4, 8][attempts]) AS retry_at
    FROM ({DISTINCT_CAPTURES_SQL})
    WINDOW request AS (PARTITION BY site_url, kind, method, url, coalesce(list_sort(map_entries(params)), []))
    QUALIFY row_number() OVER (request ORDER BY seq DESC, capture_id DESC) = 1 AND NOT bool_or(ok) OVER request
        AND (status IS NULL OR status = 429 OR status BETWEEN 500 AND 599)
"""


def host_request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's total, throttled and peak 60-second request counts, for setting rate limits.

    A request enters the sliding window when it is sent and exits at the same offset in the next minute, so
    each (host, minute) partition can be processed independently.
    """
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    request_counts = (
        captures.filter(F.col("url").rlike(HTTP_URL))
        .withColumn("host", F.lower(F.regexp_extract("url", HTTP_URL, 1)))
        .select(
            "capture_id", "host", F.unix_micros("fetched_at").alias("sent"), "status"
        )
        .distinct()
        .groupBy("host", "sent")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("status") == TOO_MANY_REQUESTS).alias("throttled"),
        )
    )

    is_entering = F.col("enters")
    requests = F.col("requests")
    sent_ts = F.col("sent")
    event_ts = F.col("instant")
    minute_window = Window.partitionBy(
        "host", event_ts - F.pmod(event_ts, _MICROS_PER_MINUTE)
    ).orderBy(event_ts)
    full_minute_window = minute_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prev_minute_count = F.sum(F.when(is_entering, 0).otherwise(requests)).over(
        full_minute_window
    )
    running_delta = F.sum(F.when(is_entering, requests).otherwise(-requests)).over(
        minute_window
    )
    return (
        request_counts.withColumn("enters", F.explode(F.lit([True, False])))
        .withColumn(
            "instant",
            F.when(is_entering, sent_ts).otherwise(sent_ts + _MICROS_PER_MINUTE),
        )
        .withColumn("rate", prev_minute_count + running_delta)
        .filter(is_entering)
        .groupBy("host")
        .agg(
            F.sum(requests).alias("requests"),
            F.sum("throttled").alias("throttled"),
            F.max("rate").alias("peak_per_minute"),
            F.timestamp_micros(
                F.min_by(sent_ts, F.struct(-F.col("rate"), sent_ts))
            ).alias("peak_at"),
        )
    )


HOST_RATES_SQL = f"""
    WITH requests AS (
        SELECT lower(regexp_extract(url, '^https?://([^/?#]*)', 1)) AS host, fetched_at, status
        FROM ({DISTINCT_CAPTURES_SQL})
        WHERE regexp_matches(url, '^https?://')
    ), rated AS (
        SELECT *, count(*) OVER (PARTITION BY host ORDER BY epoch_us(fetched_at) RANGE 59999999 PRECEDING) AS rate
        FROM requests
    )
    SELECT host, count(*) AS requests, count(*) FILTER (status = 429) AS throttled, max(rate) AS peak_per_minute,
           first(fetched_at ORDER BY rate DESC, fetched_at) AS peak_at
    FROM rated
    GROUP BY host
"""
