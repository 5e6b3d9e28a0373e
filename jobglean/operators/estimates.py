"""Approximate aggregations using mergeable sketches, for queries where an exact result requires a full shuffle."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobglean.functions import json_values
from jobglean.functions.text import dedup_key
from jobglean.operators.normalization import (
    FIELD_ALIASES,
    extract_field_value,
    normalize_postings,
)
from jobglean.schemas import CAPTURES_SCHEMA, JOB_ARCHIVE_SCHEMA, RAW_POSTINGS_SCHEMA
from jobglean.sources.folders import new_temp_path, next_version

# 2^14 registers: about 8 KB per run, with a standard error below 1%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Five keys per 64-bit word and five bits per key give about 1% false positives at 3.2 stored bytes per key.
_KEYS_PER_WORD = 5
_BITS_PER_KEY = 5
# Broadcast threshold for the Bloom filter: at most 64 bytes per word in a hash table, or 128 MB in total.
MAX_BROADCAST_WORDS = 2_000_000


def approx_distinct_jobs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate per-run and cumulative distinct job counts, saving one HyperLogLog sketch per run."""
    archive = spark.read.schema(JOB_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/job_archive.parquet"
    )
    sketches = archive.groupBy("run_date").agg(
        F.count("*").alias("postings"),
        F.hll_sketch_agg(
            dedup_key("title", "location", "source_site"), _HLL_PRECISION
        ).alias("sketch"),
    )
    version_path = next_version(
        spark, output_dir or new_temp_path(spark, "run-sketches")
    )
    sketches.write.parquet(version_path)

    # An unpartitioned window is safe here: there is only one small row per run, regardless of archive size.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("run_date"))
    stored_sketches = spark.read.schema(sketches.schema).parquet(version_path)
    return stored_sketches.select(
        "run_date",
        "postings",
        F.hll_sketch_estimate("sketch").alias("jobs_in_run"),
        F.hll_sketch_estimate(cumulative_sketch).alias("jobs_so_far"),
    )


def approx_body_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate body size percentiles of successful responses per request kind, for storage and timeout planning."""
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    quantiles = F.percentile_approx("size", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        captures.filter(F.col("status").between(200, 299))
        .select(
            "capture_id",
            "kind",
            F.coalesce(F.octet_length("body"), F.lit(0)).cast("bigint").alias("size"),
        )
        .distinct()
        .groupBy("kind")
        .agg(
            F.count("*").alias("responses"),
            quantiles[0].alias("p50_bytes"),
            quantiles[1].alias("p90_bytes"),
            quantiles[2].alias("p99_bytes"),
            F.max("size").alias("max_bytes"),
        )
    )


def approx_frequent_titles(
    spark: SparkSession, data_dir: str, min_share: float = 0.003
) -> DataFrame:
    """Return lowercased titles whose estimated share of titled postings exceeds ``min_share``, in bounded memory.

    The frequent-items sketch has a maximum error of 3.5 * postings / counters, here a tenth of that threshold.
    """
    raw_postings = spark.read.schema(RAW_POSTINGS_SCHEMA).parquet(
        f"{data_dir}/raw_postings.parquet"
    )
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(35 / min_share)
    top_titles = F.call_function(
        "approx_top_k", F.col("title"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        raw_postings.withColumn(
            "posting",
            F.explode(
                json_values.parse_members(F.col("payload"), FIELD_ALIASES["title"])
            ),
        )
        .withColumn("title", F.lower(extract_field_value(F.col("posting"), "title")))
        .filter(F.col("title") != "")
        .agg(top_titles.alias("top"), F.count("*").alias("titled"))
        .select("titled", F.inline("top").alias("title", "postings"))
        .filter(F.col("postings") > min_share * F.col("titled"))
        .drop("titled")
    )


def approx_seen_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a Bloom filter of all archived jobs and flag the new postings it may contain, with no false negatives.

    The filter is blocked: all bits of a key fall in one 64-bit word, and each word is stored as a table row. The
    membership test is therefore a join: a broadcast join for a small filter, and a shuffle join otherwise.
    """
    archive = spark.read.schema(JOB_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/job_archive.parquet"
    )
    num_words = archive.count() // _KEYS_PER_WORD + 1
    key = dedup_key("title", "location", "source_site")
    key_hash = F.xxhash64("dedup_key")
    mask = F.lit(0)
    for seed in range(_BITS_PER_KEY):
        bit_index = F.pmod(F.xxhash64("dedup_key", F.lit(seed)), 64).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )

    bloom_filter = (
        archive.withColumn("dedup_key", key)
        .groupBy(F.pmod(key_hash, num_words).alias("word_no"))
        .agg(F.bit_or(mask).alias("bits"))
        .withColumn("words", F.lit(num_words).cast("bigint"))
    )
    version_path = next_version(
        spark, output_dir or new_temp_path(spark, "seen-filter")
    )
    bloom_filter.write.parquet(version_path)

    # The lookup depends only on the stored filter; every row records the filter's size in words.
    stored_filter = spark.read.schema(bloom_filter.schema).parquet(version_path)
    stored_num_words = max((row.words for row in stored_filter.take(1)), default=1)
    if stored_num_words <= MAX_BROADCAST_WORDS:
        stored_filter = F.broadcast(stored_filter)
    return (
        normalize_postings(spark, data_dir)
        .withColumn("dedup_key", key)
        .withColumns({"word_no": F.pmod(key_hash, stored_num_words), "mask": mask})
        .join(stored_filter, "word_no", "left")
        .withColumn(
            "maybe_seen",
            F.col("bits").bitwiseAND(F.col("mask")).eqNullSafe(F.col("mask")),
        )
        .select("posting_id", "dedup_key", "maybe_seen")
    )
