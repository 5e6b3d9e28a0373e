"""Tests that the models meet their accuracy targets on held-out labels, which are excluded from training."""

import shutil
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from jobglean.operators import learning
from jobglean.operators.normalization import FIELD_ALIASES
from tests.brute_force.crawl import Crawl
from tests.brute_force.postings import group_rows
from tests.odd_tables import write_rows, write_tables
from tests.support import assert_same_rows, collect_rows, table_rows


def fraction_true(flags):
    return sum(flags) / len(flags)


def test_field_classifier_accuracy(spark, sample_dir):
    predicted = dict(learning.learn_field_classifier(spark, sample_dir).collect())
    held_out = {
        row["example_id"]: row["label"]
        for row in table_rows(sample_dir, "field_examples")
        if row["held_out"]
    }
    assert predicted.keys() == held_out.keys()
    assert (
        fraction_true(
            [
                predicted[example_id] == label
                for example_id, label in held_out.items()
                if label
            ]
        )
        >= 0.85
    )


def test_classifies_long_url_with_unknown_key_as_apply_url(spark, sample_dir, tmp_path):
    url_json = (
        '"https://jobs.example/apply/4711?utm_source=feed&token=' + "k3x" * 90 + '"'
    )
    example = dict(
        example_id=-1, site_url="s", key_name="zq", value_json=url_json, held_out=True
    )
    write_tables(
        tmp_path,
        {"field_examples": [*table_rows(sample_dir, "field_examples"), example]},
    )
    assert (
        dict(learning.learn_field_classifier(spark, str(tmp_path)).collect())[-1]
        == "apply_url"
    )


def test_site_mappings_resolve_unknown_aliases(spark, sample_dir):
    field_by_key = {}
    for key, rows in group_rows(
        [row for row in table_rows(sample_dir, "field_examples") if row["label"]],
        "key_name",
    ):
        label, count = Counter(row["label"] for row in rows).most_common(1)[0]
        field_by_key[key["key_name"]] = label if count > len(rows) / 2 else None

    mappings = {
        (row.site_url, row.field): row.key_name
        for row in learning.learn_site_mappings(spark, sample_dir).collect()
    }
    hits, unknown_alias_hits = [], []
    for site, rows in group_rows(Crawl(sample_dir).sited, "site_url"):
        counts = Counter(key for row in rows for key in row["job_json"])
        site_mapping = {
            field: mappings.pop((site["site_url"], field)) for field in FIELD_ALIASES
        }
        assert Counter(filter(None, site_mapping.values())) <= Counter(set(counts))
        for field, key in site_mapping.items():
            expected_keys = [
                name
                for name, count in counts.items()
                if count > len(rows) / 2 and field_by_key.get(name) == field
            ]
            if len(expected_keys) == 1:
                hits.append(key == expected_keys[0])
                unknown_alias_hits += (
                    hits[-1:] if expected_keys[0] not in FIELD_ALIASES[field] else []
                )
    assert not mappings
    assert fraction_true(hits) >= 0.9 and fraction_true(unknown_alias_hits) >= 0.7


def test_known_aliases_take_precedence_over_training_examples(spark, tmp_path):
    example = dict(
        example_id=1, key_name="openings", value_json="7", label="other", held_out=False
    )
    posting = dict(
        posting_id=1, site_url="s", payload='{"id": 7, "openings": 7, "title": ""}'
    )
    write_tables(tmp_path, dict(field_examples=[example], raw_postings=[posting]))
    mappings = learning.learn_site_mappings(spark, str(tmp_path)).dropna()
    assert [(row.field, row.key_name) for row in mappings.collect()] == [
        ("job_id", "id")
    ]


@pytest.mark.parametrize(
    ("query", "kind", "target"),
    [
        (learning.learn_listing_detector, "probe", 0.85),
        (learning.learn_placeholder_detector, "detail", 0.8),
    ],
)
def test_detector_balanced_accuracy(spark, sample_dir, query, kind, target):
    rows = collect_rows(query(spark, sample_dir))
    expected_ids = [
        row["capture_id"]
        for row in Crawl(sample_dir).captures
        if row["ok"] and row["kind"] == kind
    ]
    assert sorted(row["capture_id"] for row in rows) == sorted(expected_ids)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    predicted = {row["capture_id"]: row["predicted"] for row in rows}
    labels = [
        row
        for row in table_rows(sample_dir, "capture_labels")
        if row["held_out"] and row["capture_id"] in predicted
    ]
    recalls = [
        fraction_true(
            [predicted[row["capture_id"]] == row["genuine"] for row in class_rows]
        )
        for _, class_rows in group_rows(labels, "genuine")
    ]
    assert len(recalls) == 2 and fraction_true(recalls) >= target


@pytest.mark.parametrize(
    "query", [learning.learn_field_classifier, learning.learn_listing_detector]
)
def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path, query):
    shutil.copy(f"{sample_dir}/captures.parquet", tmp_path)
    for table, label_override in (
        ("field_examples", {"label": "title"}),
        ("capture_labels", {"genuine": False}),
    ):
        rows = [
            row | label_override if row["held_out"] else row
            for row in table_rows(sample_dir, table)
        ]
        write_rows(tmp_path / f"{table}.parquet", table, rows)
    assert_same_rows(
        query(spark, str(tmp_path)), collect_rows(query(spark, sample_dir))
    )


def test_saved_model_reproduces_predictions(spark, sample_dir, tmp_path):
    predicted = dict(
        learning.learn_field_classifier(spark, sample_dir, str(tmp_path)).collect()
    )
    (model_path,) = tmp_path.iterdir()
    examples = learning.featurize_examples(
        spark.read.parquet(f"{sample_dir}/field_examples.parquet")
    )
    scored = PipelineModel.load(str(model_path)).transform(examples).collect()
    assert {
        row.example_id: learning.LABELS[int(row.prediction)]
        for row in scored
        if row.held_out
    } == predicted


def test_edge_case_rows_get_predictions_without_training_data(spark, odd_dir):
    scores = collect_rows(learning.learn_placeholder_detector(spark, odd_dir))
    assert scores and all(0 <= row["score"] <= 1 for row in scores)
    sites = {row["site_url"] for row in Crawl(odd_dir).sited}
    assert learning.learn_site_mappings(spark, odd_dir).count() == 6 * len(sites)


def test_detectors_score_after_session_uses_observation(spark, odd_dir):
    session = spark.newSession()
    observation = Observation()
    session.range(3).observe(observation, F.count("*")).collect()
    for detector in (
        learning.learn_listing_detector,
        learning.learn_placeholder_detector,
    ):
        assert collect_rows(detector(session, odd_dir))
