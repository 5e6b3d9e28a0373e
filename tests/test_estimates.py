"""Test that approximate queries stay within their documented error bounds."""

import bisect
from collections import Counter

from pyspark.sql import functions as F

from jobglean.operators import estimates
from tests.brute_force.crawl import Crawl
from tests.brute_force.postings import group_rows, select
from tests.brute_force.values import job_key
from tests.support import assert_same_rows, collect_rows, settings, table_rows


def test_distinct_jobs(spark, data_dir):
    actual = {
        row["run_date"]: row
        for row in collect_rows(estimates.approx_distinct_jobs(spark, data_dir))
    }
    cumulative_keys = set()
    for run, rows in group_rows(
        sorted(table_rows(data_dir, "job_archive"), key=lambda row: row["run_date"]),
        "run_date",
    ):
        keys = {
            job_key(row["title"], row["location"], row["source_site"]) for row in rows
        }
        cumulative_keys |= keys
        estimate = actual.pop(run["run_date"])
        assert estimate["postings"] == len(rows)
        assert abs(estimate["jobs_in_run"] - len(keys)) <= max(2, 0.05 * len(keys))
        assert abs(estimate["jobs_so_far"] - len(cumulative_keys)) <= max(
            2, 0.05 * len(cumulative_keys)
        )
    assert not actual


def test_body_size_quantiles(spark, data_dir):
    actual = {
        row["kind"]: row
        for row in collect_rows(estimates.approx_body_size_quantiles(spark, data_dir))
    }
    for group_key, rows in group_rows(
        [row for row in Crawl(data_dir).captures if row["ok"]], "kind"
    ):
        sizes = sorted(len((row["body"] or "").encode()) for row in rows)
        estimate = actual.pop(group_key["kind"])
        assert (estimate["responses"], estimate["max_bytes"]) == (len(sizes), sizes[-1])
        for percentile in (50, 90, 99):
            size = estimate[f"p{percentile}_bytes"]
            tolerance = 0.005 * len(sizes) + 1
            assert (
                sizes.index(size) + 1 - tolerance
                <= percentile * len(sizes) / 100
                <= bisect.bisect(sizes, size) + tolerance
            )
    assert not actual


def test_frequent_titles(spark, data_dir):
    counts = Counter(
        row["title"].lower() for row in Crawl(data_dir).rows if row["title"]
    )
    actual = dict(estimates.approx_frequent_titles(spark, data_dir).collect())
    total = counts.total()
    assert {
        title for title, count in counts.items() if count > 0.004 * total
    } <= actual.keys()
    assert all(
        abs(estimate - counts[title]) <= 0.002 * total <= counts[title]
        for title, estimate in actual.items()
    )


def test_frequent_titles_when_cardinality_exceeds_counter_capacity(spark, tmp_path):
    row_id = F.col("id")
    title = (
        F.when(row_id % 240 == 0, "Cook")
        .when(row_id % 600 == 1, "Rare")
        .otherwise(row_id.cast("string"))
    )
    postings_df = spark.range(500_000).select(
        F.to_json(F.struct(title.alias("title"))).alias("payload")
    )
    postings_df.write.parquet(f"{tmp_path}/raw_postings.parquet")
    actual = dict(estimates.approx_frequent_titles(spark, str(tmp_path)).collect())
    assert list(actual) == ["cook"] and abs(actual["cook"] - 2084) <= 1000


def test_seen_filter_has_no_false_negatives(spark, data_dir):
    model = Crawl(data_dir)
    actual = collect_rows(estimates.approx_seen_filter(spark, data_dir))
    assert_same_rows(
        select(actual, "posting_id", "dedup_key"),
        select(model.rows, "posting_id", "dedup_key"),
    )
    assert all(row["maybe_seen"] for row in actual if row["dedup_key"] in model.archive)
    unseen_results = {
        (row["dedup_key"], row["maybe_seen"])
        for row in actual
        if row["dedup_key"] not in model.archive
    }
    assert len(unseen_results) == len(dict(unseen_results))
    assert (
        sum(maybe_seen for _, maybe_seen in unseen_results)
        <= 0.02 * len(unseen_results) + 3
    )


def test_seen_filter_returns_same_results_without_broadcast(
    spark, odd_dir, monkeypatch
):
    expected = collect_rows(estimates.approx_seen_filter(spark, odd_dir))
    monkeypatch.setattr(estimates, "MAX_BROADCAST_WORDS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(estimates.approx_seen_filter(spark, odd_dir), expected)


def test_seen_filter_meets_size_and_false_positive_bounds_with_unique_keys(
    spark, tmp_path
):
    jobs_df = spark.range(400_000).select(
        F.col("id").alias("posting_id"), F.col("id").cast("string").alias("title")
    )
    is_archived = F.col("posting_id") < 200_000
    jobs_df.filter(is_archived).write.parquet(f"{tmp_path}/job_archive.parquet")
    jobs_df.withColumn("payload", F.to_json(F.struct("title"))).write.parquet(
        f"{tmp_path}/raw_postings.parquet"
    )

    maybe_seen_df = estimates.approx_seen_filter(
        spark, str(tmp_path), f"{tmp_path}/filter"
    ).filter(F.col("maybe_seen"))
    assert (
        0
        < sum(path.stat().st_size for path in tmp_path.glob("filter/*/*"))
        <= 4 * 200_000 + 65_536
    )
    assert maybe_seen_df.filter(is_archived).count() == 200_000
    assert maybe_seen_df.filter(~is_archived).count() <= 0.02 * 200_000
