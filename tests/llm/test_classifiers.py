import zlib
from statistics import mean

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobglean.llm import classifiers
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    keeps_extra_columns,
    prose,
)
from tests.support import collect_rows, table_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_quality_accuracy(spark, sample_dir):
    predictions = collect_by_doc_id(classifiers.quality_scores(spark, sample_dir))
    assert len(predictions) == len(table_rows(sample_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    held_out = [
        row
        for row in table_rows(sample_dir, "labels")
        if predictions[row["doc_id"]]["held_out"]
    ]
    for quality in (0, 1):
        assert (
            mean(
                predictions[row["doc_id"]]["predicted"] == quality
                for row in held_out
                if row["quality"] == quality
            )
            > 0.9
        )


def test_quality_scoring_handles_edge_cases_and_explicit_quantile(spark):
    # The low-quality text is synthetic. In the last document it appears only at the end.
    rows = [
        (n, prose(n, 40 + n) if n % 4 else f"{prose(n, 1)}$$$ " * 50)
        for n in range(100)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(60)] + [
        (1, 1),
        (None, 0),
        (70, None),
        (999, 0),
    ]
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    model = classifiers.fit_quality_model(make_documents_df(spark, rows), labels)
    assert model.quantile == 0.25

    edge_rows = [(None, text) for text in EDGE_CASE_TEXTS] + [
        rows[1],
        (200, prose(1, 3000) + " junk$$$" * 100_000),
    ]
    scored = collect_rows(
        classifiers.score_quality(
            make_documents_df(spark, rows + edge_rows).withColumn(
                "score", F.lit("old")
            ),
            model,
        )
    )
    assert len(scored) == len(rows + edge_rows) and keeps_extra_columns(scored)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in scored
    )
    assert all(
        row["predicted"] == (row["doc_id"] % 4 > 0)
        for row in scored
        if row["doc_id"] is not None
    )

    strict_model = classifiers.fit_quality_model(
        make_documents_df(spark, rows), labels, quantile=0.6
    )
    accepted_df = classifiers.score_quality(
        make_documents_df(spark, rows), strict_model
    ).filter(F.col("predicted") == 1)
    assert 40 <= accepted_df.count() <= 43


def test_bradley_terry_fit_minimises_pairwise_loss(spark):
    texts = [prose(n, 5 + n, "abc!1X" if n % 2 else "abcdef") for n in range(30)]
    preferences = [(a, b) for a in range(30) for b in range(30) if (a * b + a) % 7 == 1]
    weights = classifiers.fit_bradley_terry(
        make_documents_df(spark, enumerate(texts)), preferences, penalty=0.1
    )
    features = classifiers._quality_features(pa.array(texts))

    def loss(w):
        return (
            sum(
                np.log1p(np.exp((features[b] - features[a]) @ w))
                for a, b in preferences
            )
            + 0.1 * w @ w / 2
        )

    steps = 0.01 * np.eye(len(weights))
    assert weights.any() and loss(weights) < min(
        loss(weights + step) for step in (*steps, *-steps)
    )


def test_quality_model_accepts_all_rows_when_a_class_is_missing(spark):
    docs = make_documents_df(spark, [(1, "text"), (2, None)])
    empty_docs = make_documents_df(spark, [])
    model = classifiers.fit_quality_model(
        docs, spark.createDataFrame([(1, 0)], LABELS_SCHEMA)
    )
    assert [
        (row.score, row.predicted)
        for row in classifiers.score_quality(docs, model).collect()
    ] == [(0.5, 1)] * 2
    model = classifiers.fit_quality_model(
        empty_docs, spark.createDataFrame([(1, 0), (2, 1)], LABELS_SCHEMA)
    )
    assert classifiers.score_quality(empty_docs, model).collect() == []


@settings(database=None, deadline=None)
@given(
    st.text("abc", max_size=40),
    st.lists(st.text("abcd", max_size=30), min_size=1, max_size=4),
)
def test_automaton_phrase_counts_match_substring_search(reference, texts):
    texts = [text.encode() * 70 for text in texts]
    counts = classifiers.count_phrases(
        texts, [classifiers.build_phrase_automaton(reference.encode())]
    )
    expected = [brute_force.phrase_count(text, reference.encode()) for text in texts]
    assert counts[:, 0].tolist() == expected


def test_held_out_language_accuracy(spark, sample_dir):
    predictions = collect_by_doc_id(
        classifiers.predict_document_languages(spark, sample_dir)
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    held_out = [
        row
        for row in table_rows(sample_dir, "documents")
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert (
        mean(predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out)
        > 0.98
    )


def test_phrase_can_span_multiple_segments():
    reference = prose(1, 20_000).encode()
    texts = [reference[5:3000], b"", reference[:700] + b"?" + reference[900:2000]]
    assert classifiers.count_phrases(
        texts, [classifiers.build_phrase_automaton(reference)]
    )[:, 0].tolist() == [1, 0, 3]


def test_language_accuracy_is_robust_to_shared_training_prefix(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    is_held_out = F.col("doc_id") % 4 == 2
    prefix = (
        "This page was taken from an archive of the web, and is shown here as it was first published. "
        * 2
    )
    train_docs = docs.filter(~is_held_out).withColumn(
        "text", F.concat(F.lit(prefix), "text")
    )
    rows = collect_rows(
        classifiers.identify_language(
            docs.filter(is_held_out), classifiers.build_language_references(train_docs)
        )
    )
    assert mean(row["lang_pred"] == row["lang"] for row in rows) > 0.98


def test_language_identification_handles_edge_cases(spark):
    # Two synthetic languages with heavily imbalanced training data.
    labelled = [(n, prose(n, 200, "aeklmn"), None, "xx") for n in range(30)]
    labelled += [(None, prose(1, 80, "αβγδ"), None, "yy")]
    labelled += [
        (40, None, None, "zz"),
        (41, "123", None, "zz"),
        (42, "unlabelled", None, None),
        labelled[0],
    ]
    references = classifiers.build_language_references(
        make_documents_df(spark, labelled)
    )
    assert references.keys() == {"xx", "yy"}

    expected = {
        None: "und",
        "": "und",
        "12 + 34 😀": "und",
        prose(50, 5, "aeklmn").upper(): "xx",
    }
    expected[f"{prose(51, 2000, 'aeklmn')} {prose(52, 40_000, 'αβγδ')}"] = "yy"
    docs = make_documents_df(spark, [(None, text) for text in expected] * 2)
    rows = collect_rows(classifiers.identify_language(docs, references))
    assert [row["lang_pred"] for row in rows] == [*expected.values()] * 2
    assert all(0 <= row["score"] <= 1 for row in rows) and keeps_extra_columns(rows)

    tie = classifiers.identify_language(
        make_documents_df(spark, [(1, "abc")]), {"b": b"abc", "a": b"abc"}
    ).first()
    assert (tie.lang_pred, tie.score) == ("a", 0)


def test_language_identification_handles_empty_tables(spark):
    empty_docs = make_documents_df(spark, [])
    assert classifiers.build_language_references(empty_docs) == {}
    assert (
        classifiers.identify_language(make_documents_df(spark, [(1, "text")]), {})
        .first()
        .lang_pred
        == "und"
    )
    assert classifiers.identify_language(empty_docs, {"xx": b"abc"}).collect() == []
