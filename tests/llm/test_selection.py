"""Test that filters return the selected rows unchanged and do not shuffle document text."""

import re

import pytest
from pyspark.sql import functions as F

from jobglean.llm import classifiers, exact_copies, resampling
from jobglean.llm.selection import filter_chosen_rows
from jobglean.operators import partitioning
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import assert_same_rows, collect_rows, settings


def make_labelled_documents(spark, *extra_rows):
    """Return synthetic documents, every fourth of them low quality, and labels for a subset."""
    rows = [
        (n, prose(n, 40 + n) if n % 4 else f"{prose(n, 1)}$$$ " * 50)
        for n in range(100)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 4 > 0)) for n in range(60)], "doc_id long, quality int"
    )
    return make_documents_df(spark, [*rows, *extra_rows]), labels


@pytest.mark.parametrize("broadcast_words", [1000, 1])
def test_null_and_duplicate_ids_are_filtered_per_row(
    spark, monkeypatch, broadcast_words
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_WORDS", broadcast_words)
    rows = [(70 * n - 200, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (2**63 - 1, "long")
    ]
    rows += [
        (None, "long"),
        (None, "x"),
        (5, "long"),
        (5, "long"),
        (5, "x"),
        (6, "x"),
        (6, None),
    ]
    docs = make_documents_df(spark, rows).withColumns(
        dict.fromkeys(("chosen", "wanted_word", "n_rows"), F.lit("extra"))
    )
    is_long = F.length("text") > 3
    filtered_df = filter_chosen_rows(
        docs,
        docs.select("doc_id", is_long.alias("chosen")),
        lambda df: df.filter(is_long),
    )
    assert_same_rows(filtered_df, collect_rows(docs.filter(is_long)))


def test_quality_filter_matches_per_row_scoring(spark):
    docs, labels = make_labelled_documents(
        spark,
        (97, "junk$$$ " * 50),
        (None, prose("no id", 80)),
        (None, None),
        (99, prose(99, 139)),
    )
    scored = classifiers.score_quality(
        docs, classifiers.fit_quality_model(docs, labels)
    )
    accepted = collect_rows(
        scored.filter(F.col("predicted") == 1).drop("score", "predicted")
    )
    assert [row["doc_id"] for row in accepted].count(97) == 1 and len(accepted) >= 77
    assert_same_rows(classifiers.drop_low_quality(docs, labels), accepted)


@pytest.mark.parametrize("name", ["quality", "copies", "draw"])
def test_filters_do_not_shuffle_or_reprocess_text(spark, tmp_path, capsys, name):
    docs, labels = make_labelled_documents(spark, (100, prose(1, 41)))
    docs.write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        if name == "quality":
            filtered_df = classifiers.drop_low_quality(docs, labels)
        elif name == "copies":
            filtered_df = exact_copies.drop_exact_copies(
                docs, exact_copies.open_digest_index(spark, f"{tmp_path}/index")
            )
        else:
            filtered_df = resampling.keep_sampled(
                docs,
                resampling.sample_documents(
                    docs, resampling.fit_importance(docs, docs)
                ),
            )
        filtered_df.explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search(
        r"\) Exchange\nInput.*\b(doc|text)#|Python|sha2|xxhash64", plan
    )
    assert filtered_df.count() == {"quality": 76, "copies": 100, "draw": 10}[name]
