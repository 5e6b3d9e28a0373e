"""Build a training mix from raw documents: ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage consumes the previous stage's output. Results are written to Parquet and read back, so losing an executor
recomputes at most part of one stage, and every stage's output can be inspected.

Null and blank texts are dropped by the end of stage two, and duplicate rows by the end of stage three. Long texts are
never truncated. Deduplication of lines and documents keeps the lowest doc_id, and documents with tied scores are kept
or dropped together. Extra columns and nulls in other columns pass through. Empty input yields empty output at every
stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobglean.llm.classifiers import drop_low_quality
from jobglean.llm.decontamination import flag_contamination
from jobglean.llm.lines import drop_template_lines
from jobglean.llm.mixing import apply_mix, plan_mix
from jobglean.llm.similarity import drop_near_duplicates
from jobglean.sources.folders import new_temp_path

SHINGLE_WORDS = 5
NEAR_DUPLICATE_PERCENT = 80


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a ranking model trained on the quality labels. Keep all of them if there are no labels.

    Null texts are scored as empty strings and long texts are scored in full. Duplicates are kept or dropped together.
    """
    return drop_low_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines whose template recurs across documents, then drop documents with no words left.

    This also drops null and blank texts. Long texts are processed in full. Duplicate rows count once and are all kept.
    """
    # Near-duplicates retain their long passages so the next stage can still match them and drop the entire document.
    metadata = F.struct(
        *(
            F.lit("").alias(name) if name == "text" else F.col(f"`{name}`")
            for name in docs.columns
        )
    )
    texts = docs.select(metadata.alias("row"), "doc_id", "text")
    cleaned = drop_template_lines(
        texts,
        min_documents=5,
        copy_percent=NEAR_DUPLICATE_PERCENT,
        shingle_words=SHINGLE_WORDS,
    )
    updated_row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    return (
        cleaned.filter(F.col("text").rlike(r"\S"))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (at least 80% similarity on five-word shingles).

    Texts with no words never match other texts. Long texts are compared in full, and identical rows are deduplicated.
    """
    return drop_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, percent=NEAR_DUPLICATE_PERCENT
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited.

    Null and empty texts are kept and long texts are searched in full. Duplicates are kept or dropped together.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    flagged = flag_contamination(
        docs.select(F.struct("*").alias("row"), "doc_id", "text"), benchmark
    )
    return flagged.filter(~F.col("contaminated")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to source weights that cycle through 1, 2 and 3. Return one row per copy.

    A null source is its own group and sorts last. Texts are weighted by word count, so null and blank texts count as 0.
    """
    return apply_mix(docs, plan_mix(docs, weights=(1, 2, 3), share=1.0, max_copies=3))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_recurring_lines),
    ("ngram_jaccard_join", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages and return the training mix. Each stage writes to a new subdirectory of ``output_dir``."""
    output_dir = output_dir or new_temp_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, decontaminate and mix a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="new folder for the output of every stage")
    args = parser.parse_args()
    session = (
        SparkSession.builder.appName("corpus-pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    mix = run(session, args.data_dir, args.output_dir)
    print(f"{mix.count()} documents in {args.output_dir}/{STAGES[-1][0]}")
