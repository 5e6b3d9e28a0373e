"""Incremental exact deduplication against a persistent index of text digests.

The index has one row per distinct text and is bucketed and sorted by digest. Each batch is reduced to its distinct
digests and sort-merge anti-joined with the index, and the new digests are appended. Joins neither shuffle nor sort the
index, and earlier texts are never reread. Partial aggregation handles skew: even a text shared by a third of all rows
is reduced to one row per task before any shuffle.
"""

import string
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobglean.llm.selection import filter_chosen_rows
from jobglean.operators.partitioning import NUM_SALTS
from jobglean.sources.buckets import BucketedTable
from jobglean.sources.folders import new_temp_path, source_bytes, stored


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 of the full text with ASCII letters lowercased. Null is treated as empty."""
    text = F.coalesce(text, F.lit(""))
    # ``lower`` is many times faster, but would also lowercase non-ASCII letters.
    ascii_lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(
        F.sha2(
            F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
                ascii_lower
            ),
            256,
        )
    )


def open_digest_index(spark: SparkSession, index_dir: str) -> BucketedTable:
    """Open or create the index in ``index_dir``, which maps each ``digest`` to its canonical document, ``keep_id``."""
    return BucketedTable(spark, index_dir, "digest binary, keep_id bigint", "digest")


def index_batch(digests: DataFrame, index: BucketedTable) -> None:
    """Append the digests in ``(doc_id, digest)`` that are not yet indexed, each with its largest doc_id."""
    distinct_digests = digests.groupBy("digest").agg(
        F.max("doc_id").cast("bigint").alias("keep_id")
    )
    index.append(index.joined_to(distinct_digests, "left_anti"))


def _split_by_id_descending(digests: DataFrame, steps: int) -> list[DataFrame]:
    """Split the rows into ``steps`` doc_id ranges of roughly equal size, in descending order with null ids last."""
    sort_key = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    quantiles = [step / steps for step in range(1, steps)]
    split_points = (
        digests.approxQuantile("doc_id", quantiles, 0.01) if quantiles else []
    )
    bounds = sorted({float("inf"), *split_points, float("-inf")}, reverse=True)
    return [
        digests.filter((sort_key < upper) & (sort_key >= lower))
        for upper, lower in pairwise(bounds)
    ]


def find_exact_copies(
    docs: DataFrame, index: BucketedTable, steps: int = 1
) -> DataFrame:
    """Add a batch to the index and return ``(doc_id, keep_id, group_size, kept, digest)`` for each of its rows.

    A text indexed by an earlier batch keeps its canonical document. For a new text, the largest doc_id is kept.
    ``group_size`` is the number of rows in this batch with that text. A large batch can be indexed in several
    ``steps``, each of which is durable and shuffles only its own rows. The result does not depend on ``steps``, and
    reprocessing a batch is idempotent.

    Null text is treated as empty, and long texts are hashed in full. Any non-null doc_id takes precedence over a null
    one. Duplicate rows are each counted and get the same result. Other columns are ignored, and empty input returns no
    rows.
    """
    digests = docs.select("doc_id", text_digest(F.col("text")).alias("digest"))
    digests = stored(digests, new_temp_path(docs.sparkSession, "digests"))
    index.make_room(source_bytes(digests))
    for sub_batch in _split_by_id_descending(digests, steps):
        index_batch(sub_batch, index)

    salted = digests.withColumn("salt", F.pmod(F.hash("doc_id"), NUM_SALTS))
    groups = index.joined_to(
        salted.groupBy("digest", "salt").count(), "inner"
    ).withColumn("group_size", F.sum("count").over(Window.partitionBy("digest")))
    return (
        salted.join(groups.hint("merge"), ["digest", "salt"])
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .select("doc_id", "keep_id", "group_size", "kept", "digest")
    )


def drop_exact_copies(
    docs: DataFrame, index: BucketedTable, steps: int = 1
) -> DataFrame:
    """Add a batch to the index and return the rows that ``find_exact_copies`` keeps, unchanged.

    Rows with the same doc_id and text are deduplicated. Only rows with a null or duplicate doc_id are rehashed.
    """
    keep_flags = find_exact_copies(docs, index, steps).withColumnRenamed(
        "kept", "chosen"
    )
    join_key = F.struct("doc_id", "digest").alias("key")

    def deduplicate_and_filter(df: DataFrame) -> DataFrame:
        deduped = (
            df.withColumn("digest", text_digest(F.col("text")))
            .select("doc", join_key)
            .dropDuplicates(["key"])
        )
        return deduped.join(
            keep_flags.filter(F.col("chosen"))
            .select(join_key)
            .distinct()
            .hint("merge"),
            "key",
        )

    return filter_chosen_rows(docs, keep_flags, deduplicate_and_filter)


def flag_exact_copies(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Index all documents in two steps and map each one to the canonical document for its text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    keep_flags = find_exact_copies(
        docs,
        open_digest_index(spark, index_dir or new_temp_path(spark, "digest-index")),
        steps=2,
    )
    return keep_flags.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


EXACT_COPIES_SQL = """
    SELECT doc_id, max(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
           doc_id = keep_id AS kept, text_sha256
    FROM (
        SELECT doc_id,
               sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
        FROM documents
    ) AS hashed(doc_id, text_sha256)
    WINDOW same_text AS (PARTITION BY text_sha256)
"""
