"""Sample documents that resemble a target corpus, using importance resampling on hashed n-grams (Xie et al., 2023).

One scan counts the n-grams of each corpus, and a second computes each document's importance weight. Adding Gumbel noise
to the weights and taking the top k samples without replacement. Texts are never shuffled: each counting task emits one
count per bucket, and only the IDs and scores of candidate rows are sorted.
"""

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobglean.llm.selection import filter_chosen_rows
from jobglean.llm.words import text_slices
from jobglean.operators.partitioning import with_global_row_number
from jobglean.sources.folders import new_temp_path, stored

# Gains, weights and noise are natural logs stored as integer thousandths, so sums do not depend on summation order.
_UNIT = 1000
# Matches digits, letters and all non-ASCII bytes in lowercased UTF-8.
_WORD = re.compile(rb"([0-9a-z\x80-\xff]+)")
_SENTINEL = b"\x00"
# The rank error of an approximate quantile is at most one in this many rows.
_QUANTILE_ACCURACY = 10_000


@dataclass(frozen=True)
class Features:
    """N-grams of ``min_words`` to ``max_words`` words, joined with spaces and hashed with CRC-32 into ``n_buckets``."""

    min_words: int = 1
    max_words: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if not (1 <= self.min_words <= self.max_words and self.n_buckets >= 1):
            raise ValueError(
                "Features need 1 <= min_words <= max_words and at least one bucket."
            )

    def of_batch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each feature's bucket, the index of the text containing it, and each text's word count.

        The texts, passed as bytes, are concatenated and tokenized in one pass. The sentinel between them acts as a word
        boundary, and n-grams that span multiple texts are masked out.
        """
        contents = texts.fill_null(b"").to_pylist()
        text_ends = np.cumsum([len(content) + len(_SENTINEL) for content in contents])
        # The split alternates separators and words, so the cumulative lengths give each word's start offset.
        segments = _WORD.split(_SENTINEL.join(contents).lower())
        word_starts = np.cumsum(
            np.fromiter(map(len, segments), np.int64, len(segments))
        )[:-1:2]
        words = segments[1::2]
        word_text_indices = np.searchsorted(text_ends, word_starts, side="right")

        hashes, text_indices = [], []
        for size in range(self.min_words, self.max_words + 1):
            end_text_indices = word_text_indices[size - 1 :]
            in_same_text = (
                word_text_indices[: len(end_text_indices)] == end_text_indices
            )
            ngrams = compress(
                zip(*(words[offset:] for offset in range(size))), in_same_text
            )
            hashes.append(
                np.fromiter(
                    map(zlib.crc32, map(b" ".join, ngrams) if size > 1 else words),
                    np.int64,
                )
            )
            text_indices.append(end_text_indices[in_same_text])
        n_words = np.bincount(word_text_indices, minlength=len(texts))
        return (
            np.concatenate(hashes) % self.n_buckets,
            np.concatenate(text_indices),
            n_words,
        )


@dataclass(frozen=True)
class ImportanceModel:
    """The target-to-source log-likelihood ratio (gain) for each bucket of ``features``."""

    features: Features
    gains: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory, so that later batches can be scored without refitting."""
        row = pa.table({"features": [asdict(self.features)], "gains": [self.gains]})
        spark.createDataFrame(row).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ImportanceModel":
        """Load a model written by ``save``."""
        (row,) = spark.read.parquet(path).collect()
        return cls(
            Features(**row["features"].asDict()), np.array(row["gains"], np.int64)
        )


def count_features(docs: DataFrame, features: Features) -> np.ndarray:
    """Count the features in each bucket across the full text of all documents."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.n_buckets, np.int64)
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                counts += np.bincount(
                    features.of_batch(batch["text"][chunk])[0],
                    minlength=features.n_buckets,
                )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            [nonzero_buckets, counts[nonzero_buckets]], names=["bucket", "count"]
        )

    partial_counts = docs.select(F.col("text").cast("binary")).mapInArrow(
        count_partition, "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(features.n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def fit_importance(
    source: DataFrame, target: DataFrame, features: Features = Features()
) -> ImportanceModel:
    """Fit a model on the ``text`` of all rows in both corpora. Uses add-one smoothing, so either may be empty."""
    source_counts, target_counts = (
        count_features(docs, features) + 1 for docs in (source, target)
    )
    ratios = (
        target_counts
        * float(source_counts.sum())
        / (source_counts * float(target_counts.sum()))
    )
    return ImportanceModel(
        features, np.array([math.floor(_UNIT * math.log(ratio)) for ratio in ratios])
    )


def with_importance(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add or replace ``n_words``, ``n_features`` and ``weight``, the sum of the gains of a text's features.

    Each row is scored independently on its full text, with ASCII letters lowercased. A null or empty text has no
    features and weight 0. Other columns pass through, and empty input returns no rows.
    """
    output_columns = ["n_words", "n_features", "weight"]

    @F.arrow_udf("n_words long, n_features long, weight long")
    def compute_importance(texts: pa.Array) -> pa.Array:
        n_words, n_features, weights = columns = np.zeros((3, len(texts)), np.int64)
        for chunk in text_slices(texts):
            buckets, text_indices, n_words[chunk] = model.features.of_batch(
                texts[chunk]
            )
            n_features[chunk] = np.bincount(
                text_indices, minlength=chunk.stop - chunk.start
            )
            np.add.at(weights[chunk], text_indices, model.gains[buckets])
        return pa.StructArray.from_arrays(list(columns), output_columns)

    importance = compute_importance(F.col("text").cast("binary")).alias("weighed")
    return (
        docs.drop(*output_columns)
        .select(F.struct("*").alias("doc"), importance)
        .select("doc.*", "weighed.*")
    )


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Derive Gumbel noise from the seed and ID only, so that reruns and retried tasks sample the same documents."""
    digest = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        2**32
    )
    return F.floor(-_UNIT * F.log(-F.log(uniform)))


def _estimate_score_cutoff(scores: DataFrame, percent: int) -> tuple[int, int | None]:
    """Return the sample size for ``percent`` and a score cutoff that at least that many rows meet (None if empty)."""
    # Lower the quantile by twice its maximum error, so the cutoff never excludes a row that belongs in the sample.
    quantile = max(1 - percent / 100 - 2 / _QUANTILE_ACCURACY, 0.0)
    n_rows, cutoff = scores.agg(
        F.count("*"), F.percentile_approx("score", quantile, _QUANTILE_ACCURACY)
    ).first()
    return percent * n_rows // 100, cutoff


def sample_documents(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Return ``(doc_id, n_features, weight, score, rank, n_words, fingerprint)`` per row; rank is null if not sampled.

    Among rows with at least ``min_words`` words, the top ``percent`` by score, rounded down, are sampled and ranked
    from 1. Ties are broken by ascending doc_id. Rows without an ID share one noise value and sort last in ties.
    Duplicate rows are counted separately and get consecutive ranks. Null and empty texts have no words, and long texts
    are not truncated. Other columns are ignored, and empty input returns no rows.
    """
    weighted_docs = with_importance(
        docs.select("doc_id", "text", F.xxhash64("text").alias("fingerprint")), model
    )
    scores = weighted_docs.drop("text").withColumn(
        "score", F.col("weight") + _gumbel_noise(F.col("doc_id"), seed)
    )
    scores = stored(scores, new_temp_path(docs.sparkSession, "scores"))

    is_long_enough = F.col("n_words") >= min_words
    sample_size, cutoff = _estimate_score_cutoff(
        scores.filter(is_long_enough), min(max(percent, 0), 100)
    )
    is_candidate = is_long_enough & (F.col("score") >= F.lit(cutoff))
    sort_order = [F.desc("score"), F.asc_nulls_last("doc_id"), "fingerprint"]
    return (
        with_global_row_number(scores.filter(is_candidate), "place", sort_order)
        .unionByName(scores.filter(~is_candidate), allowMissingColumns=True)
        .withColumn("rank", F.when(F.col("place") <= sample_size, F.col("place")))
        .select(
            "doc_id", "n_features", "weight", "score", "rank", "n_words", "fingerprint"
        )
    )


def keep_sampled(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the rows that ``sample_documents`` selected from these same ``docs``, unchanged.

    All duplicates of a sampled row are kept.
    """
    selection = sample.withColumn("chosen", F.col("rank").isNotNull())
    key = F.struct("doc_id", "fingerprint").alias("key")

    def filter_by_sampled_keys(df: DataFrame) -> DataFrame:
        keyed_docs = df.withColumn("fingerprint", F.xxhash64("text")).select("doc", key)
        return keyed_docs.join(
            selection.filter(F.col("chosen")).select(key), "key", "left_semi"
        )

    return filter_chosen_rows(docs, selection, filter_by_sampled_keys)


def sample_documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by how closely its unigrams resemble the benchmark's, and sample 10%."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    model = fit_importance(docs, benchmark, Features(max_words=1))
    return sample_documents(docs, model).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


IMPORTANCE_SAMPLE_SQL = r"""
    WITH texts AS (
        SELECT doc_id, text, true AS in_source FROM documents UNION ALL SELECT NULL, text, false FROM benchmark
    ),
    words AS (
        SELECT doc_id, in_source, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
        FROM texts
    ),
    -- CRC-32, bit by bit from the low end of each byte.
    hashed AS (
        SELECT word, xor(list_reduce(
            list_transform(range(8 * strlen(word)), lambda i: get_bit(encode(word)::BIT, xor(i, 7)::INT)::BIGINT),
            lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384),
            4294967295), 4294967295) % 10000 AS bucket
        FROM (SELECT DISTINCT word FROM words)
    ),
    counts AS (
        SELECT bucket, count_if(in_source)::DOUBLE AS s, count_if(NOT in_source)::DOUBLE AS t
        FROM words JOIN hashed USING (word)
        GROUP BY bucket
    ),
    gains AS (
        SELECT bucket,
               floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
        FROM counts
    ),
    scored AS (
        SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
               (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296 AS uniform,
               weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score
        FROM documents LEFT JOIN (words JOIN hashed USING (word) JOIN gains USING (bucket)) USING (doc_id)
        GROUP BY doc_id
    ),
    placed AS (
        SELECT *, row_number() OVER (ORDER BY n_features < 20, score DESC, doc_id) AS place,
               10 * count_if(n_features >= 20) OVER () // 100 AS n_drawn
        FROM scored
    )
    SELECT doc_id, n_features, weight, score, CASE WHEN place <= n_drawn THEN place END AS rank
    FROM placed
"""
