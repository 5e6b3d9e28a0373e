"""Change tracking and entity resolution over the job archive, which has one row per job and run.

Rows are aggregated to one per run (or week) before any window function, so window partitions are bounded by the number
of dates, regardless of site size. Most operators are followed by an equivalent DuckDB query, against which they are
tested.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobglean.functions.text import (
    HTTP_URL,
    OUTER_SPACE,
    dedup_key,
    normalize_for_comparison,
)
from jobglean.operators.partitioning import NUM_SALTS
from jobglean.schemas import JOB_ARCHIVE_SCHEMA
from jobglean.sources.folders import ensure_checkpoint_dir

KEYED_ARCHIVE_SQL = f"""
    SELECT *,
           lower(regexp_replace(coalesce(title, ''), '{OUTER_SPACE}', '', 'g')) AS folded_title,
           lower(regexp_replace(coalesce(location, ''), '{OUTER_SPACE}', '', 'g')) AS folded_location,
           lower(regexp_replace(source_site, '{OUTER_SPACE}', '', 'g')) AS folded_site,
           sha256(folded_title || '|' || folded_location || '|' || folded_site) AS dedup_key
    FROM job_archive
"""


# ---------------------------------------------------------------------------------------------------------------------
# Change tracking across runs
# ---------------------------------------------------------------------------------------------------------------------


def job_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs added, removed or changed between consecutive runs of each site."""
    archive = spark.read.schema(JOB_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/job_archive.parquet"
    )
    site_window = Window.partitionBy("source_site").orderBy("run_date")
    site_runs = (
        archive.select("source_site", "run_date")
        .distinct()
        .withColumn("previous_run", F.lag("run_date").over(site_window))
        .withColumn("next_run", F.lead("run_date").over(site_window))
    )

    # Compare a hash of the tracked columns to avoid shuffling the descriptions.
    content_hash = F.unhex(
        F.sha2(
            F.to_json(
                F.struct("job_id", "apply_url", "description_html", "date_posted")
            ),
            256,
        )
    )
    job_window = Window.partitionBy("dedup_key", "source_site").orderBy("run_date")
    job_snapshots = (
        archive.withColumns(
            {
                "dedup_key": dedup_key("title", "location", "source_site"),
                "content": content_hash,
            }
        )
        .groupBy("dedup_key", "source_site", "run_date")
        .agg(F.min_by("content", "archive_id").alias("content"))
        .withColumn("seen_before", F.lag("run_date").over(job_window))
        .withColumn("seen_next", F.lead("run_date").over(job_window))
        .withColumn("content_before", F.lag("content").over(job_window))
    )

    # Each snapshot emits up to two events: "added" or "changed" in its own run, and "removed" in the site's next run.
    is_added = ~F.col("seen_before").eqNullSafe(F.col("previous_run"))
    is_changed = F.col("content") != F.col("content_before")
    is_removed = ~F.col("seen_next").eqNullSafe(F.col("next_run"))
    upsert_event = F.struct(
        "run_date",
        "previous_run",
        F.when(is_added, "added").when(is_changed, "changed").alias("change"),
    )
    removal_event = F.struct(
        F.col("next_run").alias("run_date"),
        F.col("run_date").alias("previous_run"),
        F.when(is_removed, "removed").alias("change"),
    )
    return (
        job_snapshots.join(site_runs, ["source_site", "run_date"])
        .select(
            "source_site", "dedup_key", F.inline(F.array(upsert_event, removal_event))
        )
        .dropna(subset=["run_date", "previous_run", "change"])
        .select("source_site", "run_date", "dedup_key", "previous_run", "change")
    )


JOB_CHANGES_SQL = f"""
    WITH jobs AS (
        SELECT DISTINCT ON (source_site, run_date, dedup_key) * FROM ({KEYED_ARCHIVE_SQL}) ORDER BY archive_id
    ), steps AS (
        SELECT source_site, run_date, lag(run_date) OVER (PARTITION BY source_site ORDER BY run_date) AS previous_run
        FROM (SELECT DISTINCT source_site, run_date FROM job_archive)
        QUALIFY previous_run IS NOT NULL
    )
    SELECT steps.source_site, steps.run_date, dedup_key, previous_run,
           CASE WHEN min(jobs.run_date) > previous_run THEN 'added'
                WHEN max(jobs.run_date) = previous_run THEN 'removed'
                WHEN count(DISTINCT (job_id, apply_url, description_html, date_posted)) = 2 THEN 'changed'
           END AS change
    FROM steps JOIN jobs ON jobs.source_site = steps.source_site AND jobs.run_date IN (steps.run_date, previous_run)
    GROUP BY steps.source_site, steps.run_date, dedup_key, previous_run
    HAVING change IS NOT NULL
"""


def job_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history for each site and job id, with each version's validity period."""
    archive = spark.read.schema(JOB_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/job_archive.parquet"
    )
    tracked_columns = F.struct(
        "title", "location", "apply_url", "description_html", "date_posted"
    )
    job_window = Window.partitionBy("job_id", "source_site").orderBy("run_date")
    unbounded_window = job_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        archive.filter(F.col("job_id") != "")
        .withColumn("content", F.unhex(F.sha2(F.to_json(tracked_columns), 256)))
        .groupBy("job_id", "source_site", "run_date")
        .agg(F.min(F.struct("archive_id", "title", "location", "content")).alias("row"))
        .withColumn(
            "starts_version",
            ~F.col("row.content").eqNullSafe(F.lag("row.content").over(job_window)),
        )
        .withColumn("seen_before", F.lag("run_date").over(job_window))
        .withColumn("seen_last", F.max("run_date").over(unbounded_window))
        .filter(F.col("starts_version"))
        .select(
            "source_site",
            "job_id",
            F.row_number().over(job_window).alias("version_no"),
            "row.archive_id",
            "row.title",
            "row.location",
            F.col("run_date").alias("valid_from"),
            F.coalesce(F.lead("seen_before").over(job_window), "seen_last").alias(
                "last_seen"
            ),
            F.lead("run_date").over(job_window).alias("valid_to"),
        )
    )


JOB_VERSIONS_SQL = """
    WITH jobs AS (
        SELECT DISTINCT ON (source_site, job_id, run_date) *,
               (title, location, apply_url, description_html, date_posted) AS content
        FROM job_archive
        WHERE job_id <> ''
        ORDER BY archive_id
    ), edits AS (
        SELECT *,
               content IS DISTINCT FROM lag(content) OVER (PARTITION BY source_site, job_id ORDER BY run_date) AS edited
        FROM jobs
    ), numbered AS (
        SELECT *, (sum(edited::INT) OVER (PARTITION BY source_site, job_id ORDER BY run_date))::INT AS version_no
        FROM edits
    )
    SELECT source_site, job_id, version_no, first(archive_id ORDER BY run_date) AS archive_id,
           first(title ORDER BY run_date) AS title, first(location ORDER BY run_date) AS location,
           min(run_date) AS valid_from, max(run_date) AS last_seen,
           lead(min(run_date)) OVER (PARTITION BY source_site, job_id ORDER BY version_no) AS valid_to
    FROM numbered
    GROUP BY source_site, job_id, version_no
"""


def job_open_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's listing periods: the sequences of consecutive site runs in which it appears."""
    archive = spark.read.schema(JOB_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/job_archive.parquet"
    )
    recency_window = Window.partitionBy("source_site").orderBy(F.desc("run_date"))
    site_runs = (
        archive.select("source_site", "run_date")
        .distinct()
        .withColumn("age", F.rank().over(recency_window))
    )

    # Gaps and islands: across consecutive runs, age falls by one as the row number rises, so their sum is constant.
    job_window = Window.partitionBy("dedup_key", "source_site")
    return (
        archive.select(
            dedup_key("title", "location", "source_site").alias("dedup_key"),
            "source_site",
            "run_date",
        )
        .distinct()
        .join(site_runs, ["source_site", "run_date"])
        .withColumn(
            "spell", F.col("age") + F.row_number().over(job_window.orderBy("run_date"))
        )
        .groupBy("dedup_key", "source_site", "spell")
        .agg(
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
            F.count("*").alias("runs"),
            (F.min("age") == 1).alias("still_open"),
        )
        .withColumn("spell_no", F.row_number().over(job_window.orderBy("first_run")))
        .select(
            "source_site",
            "dedup_key",
            "spell_no",
            "first_run",
            "last_run",
            "runs",
            "still_open",
        )
    )


OPEN_SPELLS_SQL = f"""
    WITH sightings AS (
        SELECT DISTINCT source_site, dedup_key, run_date,
               dense_rank() OVER (PARTITION BY source_site ORDER BY run_date DESC) AS age
        FROM ({KEYED_ARCHIVE_SQL})
    ), steps AS (
        SELECT *, lag(age) OVER (PARTITION BY source_site, dedup_key ORDER BY run_date) - age AS runs_passed
        FROM sightings
    ), spells AS (
        SELECT *, count(*) FILTER (runs_passed IS DISTINCT FROM 1)
                      OVER (PARTITION BY source_site, dedup_key ORDER BY run_date) AS spell_no
        FROM steps
    )
    SELECT source_site, dedup_key, spell_no::INT AS spell_no, min(run_date) AS first_run, max(run_date) AS last_run,
           count(*) AS runs, min(age) = 1 AS still_open
    FROM spells
    GROUP BY source_site, dedup_key, spell_no
"""


def weekly_new_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new jobs per site and week, with a running total, by first posted date (or first run date if missing)."""
    archive = spark.read.schema(JOB_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/job_archive.parquet"
    )
    cumulative_window = Window.partitionBy("source_site").orderBy("week_start")
    return (
        archive.groupBy(
            "source_site",
            normalize_for_comparison("title").alias("title"),
            normalize_for_comparison("location").alias("location"),
        )
        .agg(F.coalesce(F.min("date_posted"), F.min("run_date")).alias("since"))
        .groupBy(
            "source_site", F.date_sub("since", F.weekday("since")).alias("week_start")
        )
        .agg(F.count("*").alias("new_jobs"))
        .withColumn("total_jobs", F.sum("new_jobs").over(cumulative_window))
    )


WEEKLY_NEW_JOBS_SQL = f"""
    WITH jobs AS (
        SELECT source_site, date_trunc('week', coalesce(min(date_posted), min(run_date)))::DATE AS week_start
        FROM ({KEYED_ARCHIVE_SQL})
        GROUP BY source_site, folded_title, folded_location
    )
    SELECT source_site, week_start, count(*) AS new_jobs,
           (sum(count(*)) OVER (PARTITION BY source_site ORDER BY week_start))::BIGINT AS total_jobs
    FROM jobs
    GROUP BY source_site, week_start
"""


def top_titles_by_location(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return the top ``places`` titles in each location by distinct job count.

    Spark applies the limit within every task before the last shuffle, so a large location does not cause skew.
    """
    archive = spark.read.schema(JOB_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/job_archive.parquet"
    )
    rank_window = Window.partitionBy("location").orderBy(F.desc("jobs"), "title")
    return (
        archive.withColumns(
            {
                "title": normalize_for_comparison("title"),
                "location": normalize_for_comparison("location"),
            }
        )
        .filter((F.col("title") != "") & (F.col("location") != ""))
        .groupBy("location", "title")
        .agg(
            F.count_distinct("source_site", F.coalesce("job_id", F.lit(""))).alias(
                "jobs"
            )
        )
        .select(
            "location", F.row_number().over(rank_window).alias("place"), "title", "jobs"
        )
        .filter(F.col("place") <= places)
    )


TOP_TITLES_SQL = f"""
    WITH counted AS (
        SELECT folded_location AS location, folded_title AS title,
               count(DISTINCT (source_site, coalesce(job_id, ''))) AS jobs
        FROM ({KEYED_ARCHIVE_SQL})
        WHERE folded_title <> '' AND folded_location <> ''
        GROUP BY folded_location, folded_title
    )
    SELECT location, (row_number() OVER (PARTITION BY location ORDER BY jobs DESC, title))::INT AS place, title, jobs
    FROM counted
    QUALIFY place <= 5
"""


# ---------------------------------------------------------------------------------------------------------------------
# Deduplication key collisions and missed duplicates
# ---------------------------------------------------------------------------------------------------------------------


def dedup_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys shared by multiple job ids within a run, where deduplication drops distinct postings."""
    archive = spark.read.schema(JOB_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/job_archive.parquet"
    )
    return (
        archive.filter(F.col("job_id") != "")
        .groupBy(
            "run_date", dedup_key("title", "location", "source_site").alias("dedup_key")
        )
        .agg(
            F.count_distinct("job_id").alias("job_ids"),
            F.count("*").alias("postings"),
            F.min_by("job_id", "archive_id").alias("kept_job_id"),
            F.min_by(normalize_for_comparison("title") == "", "archive_id").alias(
                "untitled"
            ),
        )
        .filter(F.col("job_ids") > 1)
    )


KEY_COLLISIONS_SQL = f"""
    SELECT run_date, dedup_key, count(DISTINCT job_id) AS job_ids, count(*) AS postings,
           arg_min(job_id, archive_id) AS kept_job_id, arg_min(folded_title = '', archive_id) AS untitled
    FROM ({KEYED_ARCHIVE_SQL})
    WHERE job_id <> ''
    GROUP BY run_date, dedup_key
    HAVING job_ids > 1
"""


def cross_site_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title and location pairs listed on multiple sites in one run, which per-site deduplication misses."""
    archive = spark.read.schema(JOB_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/job_archive.parquet"
    )
    return (
        archive.withColumns(
            {
                "title": normalize_for_comparison("title"),
                "location": normalize_for_comparison("location"),
            }
        )
        .filter((F.col("title") != "") & (F.col("location") != ""))
        .groupBy("run_date", "title", "location")
        .agg(
            F.count_distinct(normalize_for_comparison("source_site")).alias("sites"),
            F.count("*").alias("postings"),
            F.min("archive_id").alias("first_archive_id"),
        )
        .filter(F.col("sites") > 1)
    )


CROSS_SITE_DUPLICATES_SQL = f"""
    SELECT run_date, folded_title AS title, folded_location AS location, count(DISTINCT folded_site) AS sites,
           count(*) AS postings, min(archive_id) AS first_archive_id
    FROM ({KEYED_ARCHIVE_SQL})
    WHERE folded_title <> '' AND folded_location <> ''
    GROUP BY run_date, folded_title, folded_location
    HAVING sites > 1
"""


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each non-root node, where ``component`` is the root (smallest) node id.

    ``edges`` is ``(high, low)`` with ``high > low``. This is the alternating star contraction of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which never collects a whole component. The lookup tables are
    rebalanced so that adaptive query execution can split partitions skewed by high-degree nodes.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    high = F.col("high")
    low = F.col("low")
    lowest = F.col("lowest")
    while True:
        edges = edges.distinct().checkpoint()

        # The graph has converged to stars once every node with a smaller neighbour has no other neighbours.
        unconverged_nodes = (
            edges.select(F.posexplode(F.array(low, high)).alias("is_high", "node"))
            .groupBy("node")
            .agg(
                F.sum("is_high").alias("smaller_neighbours"),
                F.count("*").alias("neighbours"),
            )
            .filter((F.col("smaller_neighbours") > 0) & (F.col("neighbours") > 1))
        )
        if unconverged_nodes.isEmpty():
            return edges.select(high.alias("node"), low.alias("component"))

        # Large star: link each node's larger neighbours to its smallest neighbour.
        min_neighbours = (
            edges.groupBy(high.alias("low"))
            .agg(F.min(low).alias("lowest"))
            .hint("rebalance")
        )
        edges = edges.join(min_neighbours, "low", "left").select(
            high, F.coalesce(lowest, low).alias("low")
        )

        # Small star: link each node and its smaller neighbours to the smallest of them.
        min_neighbours = (
            edges.groupBy(high).agg(F.min(low).alias("lowest")).hint("rebalance")
        )
        relinked_node = F.when(low == lowest, high).otherwise(low)
        edges = edges.join(min_neighbours, "high").select(
            relinked_node.alias("high"), lowest.alias("low")
        )


def job_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster archive rows that refer to the same vacancy across title changes, new ids and related sites.

    Rows are clustered if they share a match key, directly or transitively: title, location and site; site and job id;
    or an absolute application URL. Each row is linked only to the first row for each of its match keys rather than to
    every matching row, so the graph has at most three edges per row.
    """
    ensure_checkpoint_dir(spark)
    archive = spark.read.schema(JOB_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/job_archive.parquet"
    )
    match_keys = (
        F.when(
            normalize_for_comparison("title") != "",
            F.array(
                normalize_for_comparison("title"),
                normalize_for_comparison("location"),
                normalize_for_comparison("source_site"),
            ),
        ),
        F.when(F.col("job_id") != "", F.array("source_site", "job_id")),
        F.when(F.col("apply_url").rlike(HTTP_URL), F.array("apply_url")),
    )
    key_hashes = F.array(
        *(F.unhex(F.sha2(F.to_json(match_key), 256)) for match_key in match_keys)
    )
    salt = F.pmod(F.hash("archive_id"), NUM_SALTS).alias("salt")
    keyed_rows = (
        archive.select("archive_id", salt, F.explode(key_hashes).alias("identity"))
        .dropna()
        .checkpoint()
    )
    min_ids_by_key = (
        keyed_rows.groupBy("identity", "salt")
        .agg(F.min("archive_id").alias("first_row"))
        .withColumn("low", F.min("first_row").over(Window.partitionBy("identity")))
    )
    edges = (
        keyed_rows.join(min_ids_by_key, ["identity", "salt"])
        .filter(F.col("archive_id") > F.col("low"))
        .select(F.col("archive_id").alias("high"), "low")
    )

    cluster_members = (
        archive.join(
            connected_components(edges), F.col("archive_id") == F.col("node"), "left"
        )
        .select(
            "archive_id",
            salt,
            F.coalesce("component", "archive_id").alias("cluster_id"),
        )
        .checkpoint()
    )
    cluster_sizes = (
        cluster_members.groupBy("cluster_id", "salt")
        .count()
        .withColumn(
            "cluster_size", F.sum("count").over(Window.partitionBy("cluster_id"))
        )
    )
    return cluster_members.join(cluster_sizes, ["cluster_id", "salt"]).select(
        "archive_id", "cluster_id", "cluster_size"
    )
