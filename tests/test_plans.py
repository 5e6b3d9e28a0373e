"""Tests for batch jobs that persist output and state: reruns, failure recovery and the CLI."""

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from jobglean.cli import main
from jobglean.operators import deduplication, discovery, monitoring, normalization
from jobglean.plans.harvest import (
    harvest_and_monitor,
    read_losses,
    run_harvest,
    run_in_steps,
)
from jobglean.schemas import JOB_SCHEMA, JOB_FIELDS
from jobglean.sources.folders import list_committed_versions
from jobglean.sources.storage import read_current_jobs, read_stats_history
from tests.brute_force.crawl import Crawl
from tests.brute_force.postings import select
from tests.odd_tables import START, write_rows, write_tables
from tests.support import (
    assert_same_rows,
    inject_write_failure,
    collect_rows,
    settings,
    sql_rows,
    table_rows,
)


def read_seen_keys(spark, state_dir):
    latest_version = list_committed_versions(spark, state_dir, "known")[-1]
    return spark.read.schema("dedup_key string").parquet(
        latest_version, recursiveFileLookup=True
    )


def test_harvest_command_replaces_jobs_and_appends_statistics(
    spark, odd_dir, tmp_path, caplog
):
    model = Crawl(odd_dir)
    site_file = tmp_path / "sites.txt"

    def run_harvest_command(lines, *options):
        site_file.write_text("\n".join(lines), encoding="utf-8")
        path_args = [
            "--sites",
            str(site_file),
            "--captures",
            f"{odd_dir}/captures.parquet",
            "--output",
            str(tmp_path),
        ]
        return main(["harvest", *path_args, *options], spark)

    site_urls = [site["site_url"] for site in model.listings]
    assert run_harvest_command(site_urls[:20], "--no-scripts") == 0
    assert run_harvest_command(site_urls, "--no-details") == 0
    assert (
        run_harvest_command(["oops", "https://never-fetched.example"], "--no-details")
        == 0
    )
    assert run_harvest_command(["# nothing"]) == 1
    assert "line 1: oops" in caplog.text

    assert [path.read_text() for path in tmp_path.glob("rejected_lines/*/*.csv")] == [
        "line_no,line\n1,oops\n"
    ]
    published = spark.read.schema(JOB_SCHEMA).json(
        (tmp_path / "jobs/_CURRENT").read_text().splitlines()
    )
    assert_same_rows(published, select(model.harvest_jobs_list_only(), *JOB_FIELDS))
    records = [
        json.loads(line)
        for path in tmp_path.glob("jobs/**/*.json")
        for line in path.read_bytes().splitlines()
    ]
    assert {tuple(record) for record in records} == {JOB_FIELDS}
    history = collect_rows(read_stats_history(spark, f"{tmp_path}/site_stats"))
    assert len(history) == 20 + len(site_urls) + 1
    assert len({dt.datetime.fromisoformat(row["logged_at"]) for row in history}) == 3


def test_interrupted_run_resumes_from_stored_state(
    spark, odd_dir, tmp_path, monkeypatch
):
    model = Crawl(odd_dir)
    sites = discovery.load_site_list(spark, odd_dir)
    captures = spark.read.parquet(f"{odd_dir}/captures.parquet")
    state_dir = str(tmp_path)

    def count_committed_steps():
        return len(list_committed_versions(spark, f"{state_dir}/steps", "site_stats"))

    first_step = run_in_steps(
        sites, captures, state_dir, sites_per_step=11, max_steps=1, enrich=False
    )
    assert (count_committed_steps(), first_step.sites_left) == (
        1,
        len(model.listings) - 11,
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_write_failure(patch, "site_stats")
        run_in_steps(sites, captures, state_dir, enrich=False)
    assert_same_rows(
        run_in_steps(sites, captures, state_dir, max_steps=0).jobs,
        collect_rows(first_step.jobs),
    )

    other_sites = spark.createDataFrame(
        [(1, "https://another-list.example")], sites.schema
    )
    is_finished = F.col("site_url").isin(
        [site["site_url"] for site in model.listings[:11]]
    )
    pending_captures = captures.filter(~is_finished | (F.col("kind") != "list"))
    run_in_steps(
        other_sites, pending_captures, state_dir, sites_per_step=40, enrich=False
    )
    assert count_committed_steps() == 3

    jobs, site_stats, sites_left = run_in_steps(
        sites, captures, state_dir, enrich=False
    )
    assert (count_committed_steps(), sites_left) == (3, 0)
    assert_same_rows(jobs, model.harvest_jobs_list_only())
    assert_same_rows(site_stats.drop("timestamp"), model.harvest_site_stats())


def test_resume_command_publishes_jobs_once_all_sites_are_finished(
    spark, odd_dir, tmp_path
):
    model = Crawl(odd_dir)
    (tmp_path / "sites.txt").write_text(
        "\n".join(site["site_url"] for site in model.listings), encoding="utf-8"
    )
    command = [
        "resume",
        "--sites",
        f"{tmp_path}/sites.txt",
        "--captures",
        f"{odd_dir}/captures.parquet",
    ]
    command += [
        "--output",
        str(tmp_path),
        "--no-details",
        "--sites-per-step",
        "40",
        "--max-steps",
        "1",
    ]
    assert main(command, spark) == 0 and not (tmp_path / "jobs").exists()
    assert main(command, spark) == 0
    assert main(command, spark) == 0
    assert read_stats_history(spark, f"{tmp_path}/site_stats").count() == len(
        model.listings
    )
    (output_dir,) = (str(marker.parent) for marker in tmp_path.glob("jobs/**/_SUCCESS"))
    assert output_dir == f"{tmp_path}/jobs/current"
    assert_same_rows(
        spark.read.schema(JOB_SCHEMA).json(output_dir),
        select(model.harvest_jobs_list_only(), *JOB_FIELDS),
    )
    expected_losses = [
        row for row in model.harvest_losses() if row["reason"] != "no_detail"
    ]
    assert_same_rows(read_losses(spark, str(tmp_path)), expected_losses)


def test_full_and_resumed_runs_append_to_same_stats_history(spark, odd_dir, tmp_path):
    log = sorted(table_rows(odd_dir, "stats_log"), key=lambda row: row["entry_no"])
    # Rows with the literal value "site_url" are repeated headers, which the CSV history skips.
    log = [row for row in log if row["site_url"] != "site_url"]
    for crawl, day in (("captures", "03"), ("recaptures", "10")):
        for row in Crawl(odd_dir, crawl).harvest_site_stats():
            total = str(row["total_jobs_scraped"])
            log.append(
                row
                | dict(logged_at=f"2024-04-{day}T00:00:00", total_jobs_scraped=total)
            )
    entries = [
        {name: value or "" for name, value in row.items()} | dict(entry_no=n)
        for n, row in enumerate(log)
    ]
    write_tables(tmp_path, {"stats_log": entries})
    assert_same_rows(
        harvest_and_monitor(spark, odd_dir),
        sql_rows(str(tmp_path), monitoring.SITE_HEALTH_SQL),
    )


def test_harvest_skips_seen_jobs_until_reset(spark, tmp_path):
    # "page" only appears in a value overwritten by a duplicate JSON key, so no pagination is detected.
    body = '{"jobs": [{"title": "Cook"}], "meta": {"m": "page", "m": "x"}}'
    response = dict(
        site_url="https://s",
        url="https://s/api/jobs",
        method="GET",
        status=200,
        body=body,
        seq=1,
    )
    response |= dict(content_type="application/json", fetched_at=START)
    rows = [
        response | dict(capture_id=n, kind=kind)
        for n, kind in enumerate(["probe", "list"])
    ]
    write_rows(tmp_path / "captures.parquet", "captures", rows)
    sites = spark.createDataFrame([(1, "https://s")], "site_ord long, site_url string")

    def harvest_and_count():
        captures = spark.read.parquet(f"{tmp_path}/captures.parquet")
        return run_harvest(
            sites, captures, str(tmp_path), enrich=False, seen_dir=f"{tmp_path}/seen"
        ).count()

    assert (
        harvest_and_count(),
        harvest_and_count(),
        read_current_jobs(spark, f"{tmp_path}/jobs").count(),
    ) == (1, 0, 1)
    deduplication.reset_seen_set(spark, f"{tmp_path}/seen")
    assert (
        harvest_and_count(),
        read_current_jobs(spark, f"{tmp_path}/jobs").count(),
    ) == (1, 1)


def test_normalizes_and_deduplicates_user_supplied_dataframe(spark):
    rows = [
        (2, '{"name": "COOK ", "city": {"a": 1, "a": 2}}'),
        (1, '{"title": "Cook", "city": {"a": 2}}'),
        (3, "[]"),
    ]
    jobs = normalization.normalize_jobs(
        spark.createDataFrame(rows, "posting int, payload string"), "https://s"
    )
    observation = Observation()
    (job,) = deduplication.deduplicate_jobs(jobs, ["posting"], observation).collect()
    assert (job.posting, job.title, job.location, job.source_site, job.copies) == (
        1,
        "Cook",
        '{"a":2}',
        "https://s",
        2,
    )
    assert observation.get == {"unique_jobs": 1, "duplicates_removed": 1}


def test_upsert_writes_only_new_batches_across_compactions(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(deduplication, "BATCHES_PER_SNAPSHOT", 2)
    deduplication.upsert_job_store(spark, odd_dir, str(tmp_path))
    files = set(tmp_path.rglob("*"))
    assert_same_rows(
        deduplication.upsert_job_store(spark, odd_dir, str(tmp_path)),
        Crawl(odd_dir).upsert_job_store(),
    )
    assert (
        set(tmp_path.rglob("*")) == files
        and len(list_committed_versions(spark, str(tmp_path), "snapshot")) > 1
    )
    assert spark.read.parquet(f"{tmp_path}/*/0*").count() == len(
        list(Crawl(odd_dir).dedup_with_reset())
    )


def test_seen_set_persists_across_runs_until_reset(spark, tmp_path):
    state_dir = f"{tmp_path}/state"
    write_rows(tmp_path / "job_archive.parquet", "job_archive", [])

    def run_dedup(dedup_fn, *postings):
        rows = [
            dict(
                posting_id=posting_id,
                batch_no=1,
                site_url=site,
                payload=json.dumps(dict(title=title, location=location)),
            )
            for posting_id, title, location, site in postings
        ]
        write_rows(tmp_path / "raw_postings.parquet", "raw_postings", rows)
        return sorted(
            row.posting_id
            for row in dedup_fn(spark, str(tmp_path), state_dir).collect()
        )

    first_batch = [
        (2, " dev", "ny ", "S1"),
        (1, "Dev", "NY", "s1"),
        (3, "Dev", "NY", "s2"),
    ]
    second_batch = [(4, None, "", "s1"), (5, "", None, "s1"), (6, "DEV", "NY", "s2")]
    assert run_dedup(deduplication.dedup_incremental, *first_batch) == [1, 3]
    assert run_dedup(deduplication.dedup_incremental, *first_batch) == [1, 3]
    assert run_dedup(deduplication.dedup_incremental, *second_batch) == [1, 3, 4]
    assert run_dedup(deduplication.dedup_with_reset, first_batch[0]) == [2]
    assert read_seen_keys(spark, state_dir).count() == 1
    assert run_dedup(deduplication.dedup_incremental, *first_batch) == [2, 3]


def test_seen_set_contains_only_last_batch_after_resets(spark, odd_dir, tmp_path):
    snapshots = collect_rows(
        deduplication.dedup_with_reset(spark, odd_dir, str(tmp_path))
    )
    last_batch_no = max(row["batch_no"] for row in snapshots)
    expected = select(
        [row for row in snapshots if row["batch_no"] == last_batch_no], "dedup_key"
    )
    assert_same_rows(read_seen_keys(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "job", [deduplication.dedup_incremental, deduplication.upsert_job_store]
)
def test_rerun_recovers_from_mid_batch_failure(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_write_failure(patch, "0000000002")
        job(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        job(spark, odd_dir, str(tmp_path)), getattr(Crawl(odd_dir), job.__name__)()
    )


def test_upsert_of_latest_batch_is_idempotent(spark, odd_dir, tmp_path):
    merged = collect_rows(
        deduplication.upsert_job_store(spark, odd_dir, f"{tmp_path}/store")
    )
    assert {row["origin"] for row in merged} == {"archive", "inserted", "updated"}

    postings = table_rows(odd_dir, "raw_postings")
    latest_batch_no = max(row["batch_no"] for row in postings)
    latest_batch = [row for row in postings if row["batch_no"] == latest_batch_no]
    write_rows(tmp_path / "raw_postings.parquet", "raw_postings", latest_batch)
    assert_same_rows(
        deduplication.upsert_job_store(spark, str(tmp_path), f"{tmp_path}/store"),
        merged,
    )


def test_upsert_merges_batch_split_across_runs(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(deduplication, "BATCHES_PER_SNAPSHOT", 3)
    write_rows(
        tmp_path / "job_archive.parquet",
        "job_archive",
        table_rows(odd_dir, "job_archive"),
    )
    for part in (0, 1):
        write_rows(
            tmp_path / "raw_postings.parquet",
            "raw_postings",
            table_rows(odd_dir, "raw_postings")[part::2],
        )
        store = deduplication.upsert_job_store(
            spark, str(tmp_path), f"{tmp_path}/store"
        )
    assert_same_rows(store, Crawl(odd_dir).upsert_job_store())


def test_key_index_compaction_limits_file_count(spark, tmp_path):
    batch_paths = [f"{tmp_path}/{batch_no}.parquet" for batch_no in range(100)]
    for path in batch_paths:
        pq.write_table(pa.table({"dedup_key": [path]}), path)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        deduplication.key_index(spark, f"{tmp_path}/index", batch_paths[:60])
    index = deduplication.key_index(spark, f"{tmp_path}/index", batch_paths)
    assert sorted(row.dedup_key for row in index.read().collect()) == sorted(
        batch_paths
    )
    assert len(index.read().inputFiles()) == 9


def test_repeated_cache_refresh_preserves_endpoints(spark, tmp_path):
    old = {
        site: f"https://{site}/api/jobs"
        for site in ("same", "moved", "lost", "unlisted")
    }
    discovered = {
        "same": old["same"],
        "moved": "https://moved/api/v1/jobs",
        "new": "https://new/api/jobs",
    }
    log_row = dict(
        logged_at="2024-03-01T00:00:00", status="success", total_jobs_scraped="1"
    )
    probe = dict(
        kind="probe",
        method="GET",
        seq=1,
        status=200,
        content_type="application/json",
        fetched_at=START,
    )
    tables = dict(
        site_lines=[
            dict(line_no=n, line=f"https://{site}")
            for n, site in enumerate([*discovered, "lost", "never"])
        ],
        stats_log=[
            dict(
                log_row, entry_no=n, site_url=f"https://{site}", endpoint_used=old[site]
            )
            for n, site in enumerate(old)
        ],
        captures=[
            dict(
                probe,
                capture_id=n,
                site_url=f"https://{site}",
                url=discovered[site],
                body='{"jobs": []}',
            )
            for n, site in enumerate(discovered)
        ],
    )
    write_tables(tmp_path, tables)

    first, second = (
        collect_rows(
            discovery.refresh_endpoint_cache(spark, str(tmp_path), f"{tmp_path}/c")
        )
        for _ in range(2)
    )
    assert [row["site_url"] == f"https://{row['change']}" for row in first] == [
        True
    ] * 5
    assert {row["change"] for row in second} == {"same", "unlisted"}
    cached = {
        row["site_url"].removeprefix("https://"): row["endpoint"] for row in second
    }
    assert cached == discovered | {"unlisted": old["unlisted"]}


def test_run_command_writes_its_result(spark, odd_dir, tmp_path):
    assert (
        main(
            [
                "run",
                "infer_source_site",
                "--data",
                odd_dir,
                "--result",
                f"{tmp_path}/out",
            ],
            spark,
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), Crawl(odd_dir).infer_source_site()
    )
    with pytest.raises(SystemExit, match="takes no --horizon"):
        main(
            ["run", "infer_source_site", "--data", odd_dir, "--horizon", "1 hour"],
            spark,
        )
