from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    replace_random_words,
    keeps_extra_columns,
    prose,
)
from tests.support import collect_rows


def run_pipeline(spark, data_dir, rows, benchmark_text):
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(n, int(n < 40)) for n in (*range(20), *range(40, 45))]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return docs.columns, corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_text = prose("item", 30)
    clean = {n: prose(n, 100 + n) for n in range(40)}
    rows = [
        (n, f"{text}\nshared footer line", (None, "a", "b")[n % 3])
        for n, text in clean.items()
    ]
    # Synthetic low-quality documents.
    rows += [(n, f"{prose(n, 1)}### " * 80, "a") for n in range(40, 50)]
    rows += [
        (50, replace_random_words(clean[5], 1, 1), "a"),
        (51, f"{prose(51, 90)} {replace_random_words(benchmark_text, 1, 3)}", "b"),
        (52, None),
        rows[7],
    ]
    columns, mix_df = run_pipeline(spark, tmp_path, rows, benchmark_text)

    *filter_outputs, mix_rows = (
        collect_rows(spark.read.parquet(f"{tmp_path}/out/{name}"))
        for name, _ in corpus_pipeline.STAGES
    )
    ids_by_stage = [
        sorted(row["doc_id"] for row in stage if row["text"])
        for stage in filter_outputs
    ]
    assert ids_by_stage == [
        sorted([*clean, 7, 50, 51]),
        sorted([*clean, 7, 50, 51]),
        [*clean, 51],
        [*clean],
    ]
    assert all(list(stage[0]) == columns for stage in filter_outputs)
    assert {row["doc_id"]: row["text"] for row in filter_outputs[-1]} == clean | {
        0: rows[0][1]
    }
    assert all(
        row["n_chars"] == len(row["text"]) for row in mix_rows
    ) and keeps_extra_columns(mix_rows)
    a_count, b_count, null_count = (
        sum(row["source"] == source for row in mix_rows) for source in ("a", "b", None)
    )
    assert a_count < b_count < null_count and mix_df.count() == len(mix_rows)


def test_deduplicates_rare_passages_and_drops_whole_near_duplicate_documents(spark):
    unique_texts = {n: prose(n, 60) for n in range(9)}
    passages = [
        prose(f"held by {n_docs}", 70) for n_docs in (2, 3, 4) for _ in range(n_docs)
    ]
    texts = {n: f"{unique_texts[n]}\n{passages[n]}" for n in unique_texts}
    # The body has 80 shingles, so appending 20 words gives exactly 80% Jaccard similarity and 21 falls below it.
    body = prose("body", 84)
    at_limit = prose("limit", 20)
    over_limit = prose("beyond", 21)
    texts |= {10: body, 11: f"{body}\n{at_limit}", 12: f"{body}\n{over_limit}"}
    # Two duplicates, each with a passage that is removed because it first appears in an unrelated document.
    article = f"{prose('title', 6)}\n{prose('article', 60)}"
    texts |= dict.fromkeys((20, 21), f"{article}\n{passages[0]}")

    cleaned = corpus_pipeline.drop_recurring_lines(
        spark, make_documents_df(spark, texts.items()), ""
    ).checkpoint()
    expected = (
        unique_texts
        | {n: texts[n] for n in (0, 2, 5, 10)}
        | {12: over_limit, 20: article}
    )
    assert {
        n: row["text"] for n, row in collect_by_doc_id(cleaned).items()
    } == expected | {11: texts[11], 21: article}
    assert (
        collect_by_doc_id(corpus_pipeline.keep_one_per_group(spark, cleaned, "")).keys()
        == expected.keys()
    )


def test_drops_blank_texts_and_preserves_very_long_text(spark, tmp_path):
    rows = [
        (1, prose(1, 100_000), "a"),
        (2, " \n\t", "a"),
        (3, "", None),
        (4, None, "a"),
    ]
    _, mix_df = run_pipeline(spark, tmp_path, rows, prose("item", 30))
    assert [
        (row["doc_id"], row["text"], row["source"]) for row in collect_rows(mix_df)
    ] == rows[:1]


def test_empty_table(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], "some test item")[1].count() == 0
