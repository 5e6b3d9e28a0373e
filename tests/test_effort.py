"""Test that harvests avoid recomputation and run independent steps concurrently. All test data is synthetic."""

import re
import threading
from html.entities import html5

import pytest
from pyspark.sql import functions as F

from jobglean.functions.text import decode_entities
from jobglean.operators import discovery, normalization
from jobglean.plans import harvest, healing, vacancies
from jobglean.plans.concurrency import run_concurrently
from tests.made_up_sites import TITLES, page, make_probe, make_response, write_crawls
from tests.support import evaluate, collect_rows, settings


@pytest.fixture(scope="module")
def renamed_dir(tmp_path_factory):
    """Write two crawls of one site, with the title key renamed in the second."""
    crawls = (
        [
            make_probe("a"),
            page(
                "a",
                1,
                {"jobs": [{"id": n + 1, key: title} for n, title in enumerate(TITLES)]},
            ),
        ]
        for key in ("title", "headline")
    )
    write_crawls(data_dir := tmp_path_factory.mktemp("renamed"), ["a"], *crawls)
    return str(data_dir)


def plan_nodes(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out.split("\n\n")


def test_healing_parses_lists_once_per_crawl_and_renames_once_per_posting(
    spark, renamed_dir, written, capsys
):
    (repair,) = collect_rows(healing.heal_changed_sites(spark, renamed_dir))
    assert (repair["key_renames"], repair["jobs_recovered"]) == (
        '{"headline":"title"}',
        len(TITLES),
    )
    assert sum("arrays" in df.columns for df in written) == len(
        ["old crawl", "new crawl"]
    )

    repaired_df = [df for df in written if "description_html" in df.columns][1]
    assert (
        len(
            re.findall(
                r"from_json\(MapType\S* \S*key_renames",
                "".join(plan_nodes(repaired_df, capsys)),
            )
        )
        == 1
    )


def test_date_prefilter_accepts_parseable_dates(spark):
    dates = [
        "\xa0 MAY\n5, 2024",
        "Sep 5, 2024",
        "5 june 2024",
        "+17e8",
        "-.5",
        ".5",
        "3 days ago, or so",
        "1/2/2024",
    ]
    non_dates = ["Marketing Lead", "<p>2024-01-02</p>", "may", ""]
    input_df = spark.createDataFrame(
        zip(dates + non_dates), "date_text string"
    ).withColumn("fetched_at", F.now())
    result_df = normalization.with_date_posted(input_df).withColumn(
        "may", normalization.may_be_date(F.col("date_text"))
    )
    actual = {
        row["date_text"]: (row["may"], row["date_posted"] is not None)
        for row in collect_rows(result_df)
    }
    assert actual == dict.fromkeys(dates, (True, True)) | dict.fromkeys(
        non_dates, (False, False)
    )


def test_concurrent_steps_inherit_local_properties_and_propagate_errors(spark):
    barrier = threading.Barrier(2, timeout=60)
    sc = spark.sparkContext

    def run_step(name):
        barrier.wait()
        return name, sc.getLocalProperty("caller")

    sc.setLocalProperty("caller", "test")
    try:
        assert run_concurrently(
            spark, lambda: run_step("a"), lambda: run_step("b")
        ) == [("a", "test"), ("b", "test")]
    finally:
        sc.setLocalProperty("caller", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_job_store_shuffles_existing_descriptions_once(
    spark, renamed_dir, written, capsys
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        jobs = collect_rows(vacancies.expire_closed_jobs(spark, renamed_dir))
        shuffles = [
            node for node in plan_nodes(written[-1], capsys) if ") Exchange" in node
        ]
    assert {job["title"]: job["state"] for job in jobs} == dict.fromkeys(
        TITLES, "unconfirmed"
    ) | {None: "new"}
    assert (
        sum(bool(re.search(r"\b(old|description_html)#", node)) for node in shuffles)
        == 1
    )


def test_pagination_detection_lowercases_probe_values_once(spark, renamed_dir, capsys):
    profiles_df = discovery.probe_profiles(spark, renamed_dir).select("pagination_type")
    assert (
        len(
            re.findall(
                r"map_values\(page#\d+\)\)\)", "".join(plan_nodes(profiles_df, capsys))
            )
        )
        == 1
    )
    assert collect_rows(profiles_df) == [{"pagination_type": "page_based"}]


def test_extracts_all_hint_types_and_ignores_unrelated_scripts(spark, tmp_path):
    scripts = [
        f"{name} = '/x'" for name in ("APIENDPOINT", "apiUrl", "baseUrl", "endpoint")
    ]
    scripts += [f"{name}: 7" for name in ("pageSize", "PAGE_SIZE", "itemsPerPage")]
    scripts += ['Portal.Config = {"api": "/x"};', "track()"]
    pages = (f"<script>é()</script><script>{script}</script>" for script in scripts)
    write_crawls(
        tmp_path,
        [],
        [make_response(f"s{n}", "home", "", body) for n, body in enumerate(pages)],
    )
    hints_df = discovery.site_hints(spark, str(tmp_path)).orderBy("site_url")
    actual = [
        (set(row["endpoints"]), row["page_size"]) for row in collect_rows(hints_df)
    ]
    assert actual == [({"/x"}, None)] * 4 + [(set(), 7)] * 3 + [({"/x"}, None)]


def wrap_with_barrier(barrier, func):
    """Wrap ``func`` so that each call blocks until another thread reaches the same barrier."""

    def wait_and_call(*args, **kwargs):
        barrier.wait()
        return func(*args, **kwargs)

    return wait_and_call


def test_harvests_both_crawls_concurrently(spark, renamed_dir, monkeypatch):
    monkeypatch.setattr(
        harvest,
        "walk_lists",
        wrap_with_barrier(threading.Barrier(2, timeout=300), harvest.walk_lists),
    )
    (change,) = collect_rows(healing.detect_site_changes(spark, renamed_dir))
    assert (change["jobs_before"], change["jobs_now"], change["symptom"]) == (
        len(TITLES),
        1,
        "keys",
    )


def test_list_parsing_and_endpoint_detection_run_concurrently(
    spark, renamed_dir, monkeypatch
):
    barrier = threading.Barrier(2, timeout=300)
    for name in ("working_endpoints", "parse_list_pages"):
        monkeypatch.setattr(
            harvest, name, wrap_with_barrier(barrier, getattr(harvest, name))
        )
    assert sorted(
        job["title"] for job in collect_rows(harvest.harvest_jobs(spark, renamed_dir))
    ) == sorted(TITLES)


def test_lookup_maps_cover_all_named_entities(spark):
    assert evaluate(
        spark, decode_entities(F.col("text")), [f"&{name}" for name in html5]
    ) == list(html5.values())
