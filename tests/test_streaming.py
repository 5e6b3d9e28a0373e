"""Tests for streaming jobs with incremental input, including restarts and micro-batch replay."""

import datetime as dt
import json
import os
from itertools import count, pairwise
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobglean.cli import main
from jobglean.streaming import jobs
from tests.brute_force.crawl import Crawl
from tests.brute_force.postings import group_rows, select
from tests.odd_tables import START, write_rows
from tests.support import assert_same_rows, collect_rows, sql_rows, table_rows

HOUR = dt.timedelta(hours=1)


def feed(spark, tmp_path, job, table, batches, **options):
    """Run the job once per input batch, restarting from the same checkpoint, and return the final rows.

    The latest checkpoint commit is deleted after the first run to force Spark to replay that micro-batch.
    """
    input_dir = tmp_path / f"{table}.parquet"
    input_dir.mkdir()
    for index, batch in enumerate(batches):
        write_rows(input_dir / f"{index}.parquet", table, batch)
        result_df = job(spark, str(tmp_path), str(tmp_path / "job"), **options)
        if index == 0:
            last_commit = max((tmp_path / "job/checkpoint/commits").glob("[0-9]"))
            last_commit.with_name(f".{last_commit.name}.crc").unlink()
            last_commit.unlink()
    return collect_rows(result_df)


def split_into_three_batches(data_dir, table):
    return [table_rows(data_dir, table)[start::3] for start in range(3)]


def assert_one_posting_per_job(rows, model):
    postings = {
        (item["capture_id"], item["item_no"]): item for item in model.streamed_postings
    }
    assert sorted(row["dedup_key"] for row in rows) == sorted(
        {item["dedup_key"] for item in postings.values()}
    )
    assert_same_rows(
        rows,
        [
            select([postings[row["capture_id"], row["item_no"]]], *row)[0]
            for row in rows
        ],
    )


def assert_bounded_deduplication(rows, model):
    late_ids = set()
    max_event_time = dt.datetime.min.replace(tzinfo=dt.UTC)
    for capture in sorted(model.captures, key=lambda row: row["capture_id"]):
        if max_event_time - capture["fetched_at"] >= HOUR:
            late_ids.add(capture["capture_id"])
        max_event_time = max(max_event_time, capture["fetched_at"])
    postings = {
        (item["capture_id"], item["item_no"]): item for item in model.streamed_postings
    }
    on_time_keys = {
        item["dedup_key"]
        for item in postings.values()
        if item["capture_id"] not in late_ids
    }
    assert on_time_keys <= {row["dedup_key"] for row in rows}
    assert_same_rows(
        rows,
        [
            select([postings.pop((row["capture_id"], row["item_no"]))], *row)[0]
            for row in rows
        ],
    )
    for _, group in group_rows(
        [row for row in rows if row["capture_id"] not in late_ids], "dedup_key"
    ):
        assert all(
            after - before >= HOUR
            for before, after in pairwise(sorted(row["fetched_at"] for row in group))
        )


def test_harvest_queries(spark, data_dir):
    model = Crawl(data_dir)
    assert_one_posting_per_job(
        collect_rows(jobs.stream_harvest(spark, data_dir)), model
    )
    assert_bounded_deduplication(
        collect_rows(jobs.stream_harvest_bounded(spark, data_dir)), model
    )


def test_harvest_emits_each_job_once(spark, odd_dir, tmp_path):
    assert_one_posting_per_job(
        feed(
            spark,
            tmp_path,
            jobs.stream_harvest,
            "captures",
            split_into_three_batches(odd_dir, "captures"),
        ),
        Crawl(odd_dir),
    )


def test_bounded_harvest_in_arrival_order(spark, sample_dir, tmp_path):
    rows = sorted(table_rows(sample_dir, "captures"), key=lambda row: row["capture_id"])
    batches = [rows[start : start + 1000] for start in range(0, len(rows), 1000)]
    assert_bounded_deduplication(
        feed(spark, tmp_path, jobs.stream_harvest_bounded, "captures", batches),
        Crawl(sample_dir),
    )


def make_list_response(capture_id, hours, title):
    body = json.dumps({"jobs": [{"title": title}]})
    return dict(
        capture_id=capture_id,
        site_url="s",
        kind="list",
        status=200,
        fetched_at=START + hours * HOUR,
        body=body,
    )


def test_bounded_harvest_evicts_expired_keys(spark, tmp_path):
    events = [(0, "cook"), (0.5, "cook"), (3, "pilot"), (4, "cook")]
    batches = [
        [make_list_response(capture_id, *event)]
        for capture_id, event in enumerate(events)
    ]
    output_rows = feed(
        spark, tmp_path, jobs.stream_harvest_bounded, "captures", batches
    )
    assert sorted(row["capture_id"] for row in output_rows) == [0, 2, 3]


def test_bounded_harvest_reads_backlog_in_capture_order_regardless_of_mtime(
    spark, tmp_path, monkeypatch
):
    original_move, move_counter = jobs.move, count(1)

    def move_backdate_and_fail_once(spark, source, target):
        original_move(spark, source, target)
        call_count = next(move_counter)
        os.utime(target, (1000 - call_count, 1000 - call_count))
        if call_count == 2:
            raise OSError("The job was killed.")

    monkeypatch.setattr(jobs, "move", move_backdate_and_fail_once)
    input_dir = tmp_path / "captures.parquet"
    input_dir.mkdir()
    for index, title in enumerate(["cook", "pilot", "baker", "cook"]):
        write_rows(
            input_dir / f"{index}.parquet",
            "captures",
            [make_list_response(index, 3 * index, title)],
        )
        os.utime(input_dir / f"{index}.parquet", (9 - index, 9 - index))
    options = dict(output_dir=f"{tmp_path}/job", postings_per_file=1, files_per_batch=1)
    with pytest.raises(OSError):
        jobs.stream_harvest_bounded(spark, str(tmp_path), **options)
    output_df = jobs.stream_harvest_bounded(spark, str(tmp_path), **options)
    assert sorted(row.capture_id for row in output_df.collect()) == [0, 1, 2, 3]


def test_late_duplicate_does_not_suppress_on_time_record(spark, tmp_path):
    batches = [
        [make_list_response(0, 5, "pilot")],
        [make_list_response(1, 1, "cook"), make_list_response(2, 5, "cook")],
    ]
    output_rows = feed(
        spark, tmp_path, jobs.stream_harvest_bounded, "captures", batches
    )
    assert sorted(row["capture_id"] for row in output_rows) == [0, 2]


@pytest.mark.parametrize(
    "job", [jobs.stream_detail_match, jobs.stream_fetch_health, jobs.stream_site_visits]
)
def test_watermark_bounds_state_size(spark, tmp_path, job):
    input_dir = tmp_path / "captures.parquet"
    input_dir.mkdir()
    original_await = StreamingQuery.awaitTermination
    state_sizes = []
    for day in range(4):
        page = make_list_response(2 * day, 24 * day, "") | dict(
            body='{"jobs": [{"url": "https://s/1"}]}'
        )
        detail = page | dict(capture_id=2 * day + 1, kind="detail", url="https://s/1")
        write_rows(input_dir / f"{day}.parquet", "captures", [page, detail])
        with mock.patch.object(
            StreamingQuery,
            "awaitTermination",
            autospec=True,
            side_effect=original_await,
        ) as await_spy:
            result_df = job(
                spark, str(tmp_path), str(tmp_path / "job"), horizon="1 hour"
            )
        (query,) = await_spy.call_args.args
        state_operators = query.recentProgress[-1].stateOperators
        assert all("rocksdbSstFileSize" in op.customMetrics for op in state_operators)
        state_sizes.append([op.numRowsTotal for op in state_operators])
    assert len(state_sizes) >= 4 and state_sizes[-1] == state_sizes[0]
    assert result_df.count() >= 4


def test_job_store(spark, odd_dir, tmp_path):
    stored_rows = feed(
        spark,
        tmp_path,
        jobs.stream_job_store,
        "raw_postings",
        split_into_three_batches(odd_dir, "raw_postings"),
    )
    assert_same_rows(stored_rows, Crawl(odd_dir).stream_job_store())


@pytest.mark.parametrize("horizon", [None, "2 days"])
def test_detail_matches(spark, odd_dir, tmp_path, horizon):
    matches = feed(
        spark,
        tmp_path,
        jobs.stream_detail_match,
        "captures",
        split_into_three_batches(odd_dir, "captures"),
        horizon=horizon,
    )
    assert_same_rows(matches, Crawl(odd_dir).stream_detail_match())


def make_list_response_with_links(capture_id, links):
    return make_list_response(capture_id, 0, "") | dict(
        body=json.dumps({"jobs": [{"url": link} for link in links]})
    )


def make_detail_response(capture_id, link, hours=0):
    return make_list_response(capture_id, hours, "") | dict(kind="detail", url=link)


def test_skewed_join_key_is_distributed_across_all_tasks(spark, tmp_path):
    links = [f"https://s/{index}" for index in range(100)]
    captures = [
        make_list_response_with_links(index, [links[0]] * 40) for index in range(100)
    ] + [make_list_response_with_links(100, links[1:])]
    captures += [
        make_detail_response(200 + index, link) for index, link in enumerate(links)
    ]
    write_rows(tmp_path / "captures.parquet", "captures", captures)
    original_await = StreamingQuery.awaitTermination
    with mock.patch.object(
        StreamingQuery, "awaitTermination", autospec=True, side_effect=original_await
    ) as await_spy:
        matches_df = jobs.stream_detail_match(spark, str(tmp_path))

    rows_per_task = [
        row["count"]
        for row in matches_df.select(F.input_file_name().alias("f"))
        .groupBy("f")
        .count()
        .collect()
    ]
    assert (
        sum(rows_per_task) == 4099
        and len(rows_per_task) == 8
        and max(rows_per_task) < 0.2 * 4099
    )
    # Join state holds the postings, the hot key's detail row once per salt bucket, and every other detail row once.
    (query,) = await_spy.call_args.args
    assert (
        max(op.numRowsTotal for op in query.recentProgress[-1].stateOperators)
        == 4099 + 256 + 99
    )


@pytest.mark.parametrize("horizon", [None, "2 hours"])
def test_buffered_details_are_replicated_to_new_salt_buckets(spark, tmp_path, horizon):
    link = "https://s/1"
    input_dir = tmp_path / "captures.parquet"
    input_dir.mkdir()
    first_batch = [
        make_detail_response(1, link),
        make_detail_response(2, link, hours=1),
        make_list_response_with_links(3, [link] * 9),
    ]
    for num_salts, batch in (
        (2, first_batch),
        (
            64,
            [
                make_list_response_with_links(3, [link] * 9),
                make_list_response_with_links(4, [link] * 9),
            ],
        ),
    ):
        write_rows(input_dir / f"{num_salts}.parquet", "captures", batch)
        matches_df = jobs.stream_detail_match(
            spark, str(tmp_path), f"{tmp_path}/job", horizon=horizon, lanes=num_salts
        )
    actual = sorted(
        matches_df.select("list_capture_id", "item_no", "detail_capture_id").collect()
    )
    assert actual == [
        (page, item, detail)
        for page in (3, 4)
        for item in range(1, 10)
        for detail in (1, 2)
    ]


@pytest.mark.parametrize(
    ("job", "options", "statement"),
    [
        (jobs.stream_fetch_health, {}, jobs.FETCH_HEALTH_SQL),
        (jobs.stream_fetch_health, {"horizon": "2 days"}, jobs.FETCH_HEALTH_SQL),
        (jobs.stream_site_visits, {}, jobs.SITE_VISITS_SQL),
        (jobs.stream_site_visits, {"horizon": "2 days"}, jobs.SITE_VISITS_SQL),
        (jobs.stream_page_progress, {}, jobs.PAGE_PROGRESS_SQL),
    ],
    ids=["health", "bounded-health", "visits", "bounded-visits", "progress"],
)
def test_monitoring(spark, odd_dir, tmp_path, job, options, statement):
    result = feed(
        spark,
        tmp_path,
        job,
        "captures",
        split_into_three_batches(odd_dir, "captures"),
        **options,
    )
    assert_same_rows(result, sql_rows(odd_dir, statement))


def test_upserted_table_survives_a_failed_write_and_compacts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(jobs, "CHANGES_PER_SNAPSHOT", 2)
    failing_df = spark.range(100).withColumn(
        "value", F.when(F.col("id") == 99, F.raise_error("lost")).otherwise(-1)
    )
    for batch_id in range(4):
        updates_df = spark.range(batch_id, batch_id + 2).withColumn(
            "value", F.nullif(F.lit(batch_id), F.lit(2))
        )
        jobs.upsert_rows(updates_df, batch_id, str(tmp_path), ["id"])
        with pytest.raises(PySparkException):
            jobs.upsert_rows(failing_df, batch_id + 1, str(tmp_path), ["id"])
    latest_df = jobs.read_latest_rows(spark, str(tmp_path), updates_df.schema, ["id"])
    assert dict(latest_df.collect()) == {0: 0, 1: 1, 2: None, 3: 3, 4: 3}
    assert len({path.split("/")[-2] for path in latest_df.inputFiles()}) == 2


def test_late_pages_fill_pagination_gaps_in_long_lists(spark, tmp_path):
    def make_page_captures(url, page_numbers):
        return [
            dict(
                site_url="s",
                method="GET",
                url=url,
                kind="list",
                status=200,
                params={"page": str(n)},
            )
            for n in page_numbers
        ]

    first_batch = (
        make_page_captures("a", range(2, 200))
        + make_page_captures("b", [*range(1, 65), 999_999_999])
        + make_page_captures("c", [40])
    )
    progress = feed(
        spark,
        tmp_path,
        jobs.stream_page_progress,
        "captures",
        [first_batch, make_page_captures("a", [1, 7])],
    )
    actual = {
        row["url"]: (row["pages"], row["highest_page"], row["complete_through"])
        for row in progress
    }
    assert actual == {"a": (199, 199, 199), "b": (65, 999_999_999, 64), "c": (1, 40, 0)}


def test_stream_command(spark, odd_dir, tmp_path):
    assert (
        main(
            ["run", "stream_harvest", "--data", odd_dir, "--output", str(tmp_path)],
            spark,
        )
        == 0
    )
    assert_one_posting_per_job(
        collect_rows(spark.read.parquet(f"{tmp_path}/output")), Crawl(odd_dir)
    )
