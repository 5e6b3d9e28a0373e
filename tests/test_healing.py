"""Tests for site healing on the sample crawls and on a synthetic crawl with a different change per site."""

import json

import pytest

from jobglean.operators.discovery import load_site_list
from jobglean.plans.harvest import run_harvest
from jobglean.plans.healing import choose_renames, heal_changed_sites
from tests.brute_force.crawl import Crawl, is_found_and_intact
from tests.brute_force.postings import firsts, select
from tests.made_up_sites import (
    TITLES,
    parse_site_name,
    page,
    make_probe,
    make_response,
    write_crawls,
)
from tests.support import assert_same_rows, collect_rows

SITES = (
    "steady",
    "moved",
    "hidden",
    "repaged",
    "renamed",
    "restyled",
    "bare",
    "everything",
)
NEW_KEYS = {
    "id": "f1",
    "title": "name2",
    "location": "title",
    "posted": "since",
    "detailUrl": "more",
}
LAYOUTS = {
    "restyled": '<ul class="detail-bar"><li>On site</ul><div class="box">Share</div><div class="box copy">{}</div>',
    "bare": "<nav><section>Menu</section></nav><main><aside>Similar</aside><section>{}</section></main>",
    "everything": '<p class="company-description">Us</p><div>Print</div><div itemprop="about">{}</div>',
}


def make_site_responses(site, days_later=0):
    """Yield one site's crawl responses. If ``days_later`` is nonzero, apply the change the site is named after."""
    change = site if days_later else "steady"
    path = {
        "moved": "/api/v1/jobs",
        "hidden": "/talent/openings",
        "everything": "/find",
    }.get(change, "/api/jobs")
    key_renames = NEW_KEYS if change in ("renamed", "everything") else {}
    jobs = []
    for i, title in enumerate(TITLES):
        job = dict(
            id=i + 1,
            title=title,
            location="Oslo",
            posted=f"{days_later + 20 * i} days ago",
        )
        jobs.append(
            {
                key_renames.get(key, key): value
                for key, value in (job | dict(detailUrl=f"/ad/{i}")).items()
            }
        )
        layout = LAYOUTS.get(change, "<article>{}</article>")
        yield make_response(
            site, "detail", f"/ad/{i}", layout.format(f"We need a {title}.")
        )
    yield (
        make_response(site, "probe", path, {"data": [{"f1": 1}]})
        if change == "everything"
        else make_probe(site, path)
    )
    if change == "moved":
        yield from (make_probe(site), page(site, 1, {"jobs": []}))
    if change == "repaged":
        yield page(site, 1, {"jobs": jobs[:2]})
        yield make_response(site, "list", path, {"jobs": jobs}, offset="0", limit="50")
    else:
        yield page(site, 1, {"jobs": jobs}, path=path)


def test_detects_and_repairs_each_change_type(spark, tmp_path):
    before = [
        row for site in (*SITES, "gone", "skipped") for row in make_site_responses(site)
    ]
    after = [row for site in SITES for row in make_site_responses(site, 7)] + [
        make_response("gone", "probe", "/api/jobs", "", 404)
    ]
    write_crawls(tmp_path, (*SITES, "gone", "skipped"), before, after)
    repairs = heal_changed_sites(spark, str(tmp_path), f"{tmp_path}/healed")

    def summarize_repair(row):
        path = row["endpoint"] and row["endpoint"].removeprefix(row["site_url"])
        repair = (
            path,
            row["pagination_type"],
            json.loads(row["key_renames"]),
            row["selector"],
        )
        return row["symptom"], *repair, row["jobs_recovered"], row["healed"]

    expected_renames = {new: old for old, new in NEW_KEYS.items()}
    assert {
        parse_site_name(row["site_url"]): summarize_repair(row)
        for row in collect_rows(repairs)
    } == {
        "moved": ("endpoint", "/api/v1/jobs", "page_based", {}, None, 6, True),
        "hidden": ("endpoint", "/talent/openings", "page_based", {}, None, 6, True),
        "repaged": ("paging", "/api/jobs", "offset_based", {}, None, 6, True),
        "renamed": ("keys", "/api/jobs", "page_based", expected_renames, None, 6, True),
        "restyled": ("layout", "/api/jobs", "page_based", {}, ".copy", 6, True),
        "bare": ("layout", "/api/jobs", "page_based", {}, "main > section", 6, True),
        "everything": (
            "endpoint",
            "/find",
            "page_based",
            expected_renames,
            'div[itemprop="about"]',
            6,
            True,
        ),
        "gone": ("endpoint", None, None, {}, None, 0, False),
    }

    sites = load_site_list(spark, str(tmp_path))
    captures = spark.read.parquet(f"{tmp_path}/recaptures.parquet")
    harvested = run_harvest(
        sites,
        captures,
        f"{tmp_path}/out",
        repairs=spark.read.parquet(f"{tmp_path}/healed/*/repairs"),
    )
    for jobs, site_names in (
        (spark.read.parquet(f"{tmp_path}/healed/*/jobs"), SITES[1:]),
        (harvested, SITES),
    ):
        actual = [
            (parse_site_name(job["source_site"]), job["title"], job["description_text"])
            for job in collect_rows(jobs)
        ]
        assert sorted(actual) == sorted(
            (site, title, f"We need a {title}.")
            for site in site_names
            for title in TITLES
        )


def test_renames_are_one_to_one_and_keep_existing_name_on_tie(spark):
    overlaps = [
        ("url", "url", 5),
        ("url", "applyUrl", 5),
        ("x", "url", 5),
        ("x", "applyUrl", 5),
        ("x", None, 9),
    ]
    overlaps += [
        ("slogan", "title", 1),
        ("headline", "title", 4),
        ("headline", "name", 2),
        ("id", "id", 3),
    ]
    overlap_df = spark.createDataFrame(
        [("a", *row) for row in overlaps], ["site_url", "key", "old_key", "values"]
    )
    assert json.loads(choose_renames(overlap_df).first().key_renames) == {
        "headline": "title",
        "x": "applyUrl",
    }


@pytest.mark.parametrize("data_dir", ["sample_dir", "odd_dir"], indirect=True)
def test_reported_repair_outcomes_match_reference_model(spark, data_dir, tmp_path):
    model = Crawl(data_dir)
    repairs = collect_rows(heal_changed_sites(spark, data_dir, str(tmp_path)))
    changes = {
        row["site_url"]: row for row in model.detect_site_changes() if row["symptom"]
    }
    detection_cols = ("site_url", "symptom", "jobs_before", "jobs_now")
    assert repairs
    assert_same_rows(
        select(repairs, *detection_cols), select(changes.values(), *detection_cols)
    )

    old_jobs = firsts(model.enriched_postings, "site_url", "dedup_key")
    expected_jobs = []
    for repair in repairs:
        jobs_by_key = {
            job["dedup_key"]: job for job in model.next_crawl.repaired_jobs(repair)
        }
        old_site_jobs = [
            old for old in old_jobs if old["site_url"] == repair["site_url"]
        ]
        intact_count = sum(
            is_found_and_intact(old, jobs_by_key.get(old["dedup_key"]))[1]
            for old in old_site_jobs
        )
        assert (repair["jobs_after"], repair["jobs_recovered"]) == (
            len(jobs_by_key),
            intact_count,
        )
        assert (
            repair["healed"] == (2 * intact_count >= len(old_site_jobs))
            and intact_count >= changes[repair["site_url"]]["jobs_intact"]
        )
        expected_jobs += jobs_by_key.values()
    fields = (
        "dedup_key",
        "source_site",
        "job_id",
        "title",
        "location",
        "apply_url",
        "description_text",
        "date_posted",
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/*/jobs").select(*fields),
        select(expected_jobs, *fields),
    )

    if len(repairs) >= 50:
        assert sum(row["healed"] for row in repairs) >= 0.65 * len(repairs)
        assert sum(row["jobs_recovered"] for row in repairs) >= 0.65 * sum(
            row["jobs_before"] for row in repairs
        )
