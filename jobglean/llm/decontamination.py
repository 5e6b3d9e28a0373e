"""Detect benchmark items in training documents, including edited or paraphrased copies.

Uses seed-and-extend, as in sequence search. Rare word n-grams from the items are joined to every n-gram of the corpus,
and the passage around each hit is aligned with its item using Smith-Waterman. N-grams are also generated with a gap
before the last word (spaced seeds; Ma et al., 2002), to catch copies where edits break every contiguous n-gram.

A seed is rare if its words are unlikely to co-occur by chance, given their frequencies in the whole corpus. Using
n-gram frequencies instead would miss exactly the items that leaked most often.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from jobglean.llm.words import hash_words, text_slices
from jobglean.sources.folders import ensure_checkpoint_dir

MATCH, MISMATCH, GAP = 2, -1, -1

# Long items are split into overlapping chunks to bound the size of each alignment.
_PIECE_WORDS, _PIECE_STRIDE = 128, 80
_OTHER_WORD_BREAK = r"[^\PZ ]|[\x{85}\x{200B}\p{Han}]"
_ALIGNMENT = pa.struct(
    dict.fromkeys(["points", "first", "last", "item_start", "item_end"], pa.int32())
)


def _normalize_words(spellings: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(spellings), r"[^\pL\pM\pN]+", "")


def _tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on any Unicode space and hash the words. Each Han character is a word, since that script has no spaces."""
    hashes, row_indices = hash_words(
        pc.replace_substring_regex(texts, _OTHER_WORD_BREAK, r" \0 "), _normalize_words
    )
    return hashes.view(np.int64), row_indices


def _hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch["text"]):
            sub_batch = batch[rows]
            hashes, row_indices = _tokenize_and_hash(sub_batch["text"])
            offsets = np.searchsorted(
                row_indices, np.arange(len(sub_batch) + 1)
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "key": sub_batch["key"],
                    "words": pa.ListArray.from_arrays(offsets, hashes),
                }
            )


def _to_word_hashes(df: DataFrame) -> DataFrame:
    """Convert ``(key, text)`` to ``(key, words)``, hashing each word after lowercasing and removing punctuation."""
    schema = StructType([df.schema["key"], StructField("words", ArrayType(LongType()))])
    return df.select("key", F.make_valid_utf8("text").alias("text")).mapInArrow(
        _hash_texts, schema
    )


def _word_counts(docs: DataFrame) -> DataFrame:
    """Return ``(word, count)`` over all texts. Counts are pre-aggregated within each batch slice."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"]):
                hashes, _ = _tokenize_and_hash(batch["text"][rows])
                yield pa.record_batch(
                    pc.value_counts(hashes).flatten(), names=["word", "count"]
                )

    subtotals = docs.select(F.make_valid_utf8("text").alias("text")).mapInArrow(
        count_words, "word long, count long"
    )
    return subtotals.groupBy("word").agg(F.sum("count").alias("count"))


def _best_alignment_end(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its exclusive end positions in the item and the passage.

    The score matrix is filled row by row. With a linear gap penalty, the gaps along a row reduce to a running maximum.
    """
    match_scores = np.where(item[:, None] == passage, MATCH, MISMATCH)
    gap_penalties = GAP * np.arange(len(passage))
    matrix = np.zeros((len(item) + 1, len(passage) + 1), np.int64)
    for prev_row, row, row_match_scores in zip(matrix, matrix[1:], match_scores):
        from_prev_row = np.maximum(
            np.maximum(prev_row[:-1] + row_match_scores, prev_row[1:] + GAP), 0
        )
        row[1:] = np.maximum.accumulate(from_prev_row - gap_penalties) + gap_penalties
    return int(matrix.max()), *divmod(int(matrix.argmax()), matrix.shape[1])


def smith_waterman(
    item: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int, int, int]:
    """Return the best local alignment's score, first and last positions in the passage, and slice bounds in the item."""
    score, item_end, passage_end = _best_alignment_end(item, passage)
    _, item_span, passage_span = _best_alignment_end(
        item[:item_end][::-1], passage[:passage_end][::-1]
    )
    return (
        score,
        passage_end - passage_span,
        passage_end - 1,
        item_end - item_span,
        item_end,
    )


def _align(items: pa.Array, passages: pa.Array) -> pa.Array:
    pairs = zip(items, passages)
    return pa.array(
        [smith_waterman(a.values.to_numpy(), b.values.to_numpy()) for a, b in pairs],
        _ALIGNMENT,
    )


def _align_passages(
    corpus: DataFrame,
    chunks: DataFrame,
    counts: DataFrame,
    total_words: int,
    seed_words: int,
    max_seed_prob: float,
) -> DataFrame:
    """Align each item chunk with the passages containing one of its seeds. ``chunks`` must be small enough to broadcast."""
    chunk_words = chunks.select(
        "piece", "length", "words", F.posexplode("words").alias("position", "word")
    )
    word_counts = counts.join(
        F.broadcast(chunk_words.select("word").distinct()), "word", "left_semi"
    )

    position = F.col("position")
    length = F.col("length")
    gap = F.explode(F.lit([0, 1])).alias("gap")
    last_position = position + seed_words - 1 + F.col("gap")
    leading_words = (
        F.get("words", position + offset) for offset in range(seed_words - 1)
    )
    ngram = F.xxhash64("gap", *leading_words, F.get("words", last_position)).alias(
        "seed"
    )

    chunk_window = Window.partitionBy("piece", "gap")
    log_freq = F.log(F.coalesce("count", F.lit(1)) / total_words)
    log_freqs = [
        F.lead(log_freq, offset).over(chunk_window.orderBy("position"))
        for offset in range(seed_words + 1)
    ]
    log_prob = sum(
        log_freqs[:-2],
        F.when(F.col("gap") == 0, log_freqs[-2]).otherwise(log_freqs[-1]),
    )
    rare_log_prob = F.lit(math.log(max(max_seed_prob, 1 / total_words)))
    # An item containing only common words still keeps the rarer half of its n-grams.
    max_log_prob = F.greatest(F.median("log_chance").over(chunk_window), rare_log_prob)
    seeds = (
        chunk_words.select("*", gap)
        .select("piece", "length", "position", "gap", "word", ngram)
        .join(F.broadcast(word_counts), "word", "left")
        .withColumn("log_chance", log_prob)
        .filter(last_position < length)
        .withColumn("is_rare", F.col("log_chance") <= max_log_prob)
        .filter(F.col("is_rare"))
        .select("seed", "piece", "length")
        .distinct()
    )

    # Snap passages to a grid so nearby hits deduplicate to one passage, which extends a chunk length past each hit.
    start = F.greatest(position - position % length - length, F.lit(0))
    passages = (
        corpus.select("key", "words", gap)
        .select("key", "words", "gap", F.posexplode("words").alias("position", "word"))
        .select("key", "words", "position", ngram)
        .join(F.broadcast(seeds), "seed")
        .select(
            "key",
            "piece",
            start.alias("start"),
            F.slice("words", start + 1, 3 * length).alias("passage"),
        )
        .distinct()
    )
    align_udf = F.arrow_udf(
        _align, "points int, first int, last int, item_start int, item_end int"
    )
    return (
        passages.join(F.broadcast(chunks), "piece")
        .withColumn("alignment", align_udf("words", "passage"))
        .select("key", "item", "offset", "length", "start", "alignment.*")
    )


def _chain_alignments(alignments: DataFrame) -> DataFrame:
    """Combine chunk alignments into one ``(key, item, similarity, first_word, last_word)`` row per document and item.

    Takes the best alignment of each chunk and sums the scores in item order, weighting each by the fraction not yet
    covered. This is exact for verbatim spans, and approximates a full-item alignment where edits fall in an overlap.
    """
    span = F.struct(
        (F.col("offset") + F.col("item_start")).alias("start"),
        (F.col("offset") + F.col("item_end")).alias("end"),
        "points",
        (F.col("start") + F.col("first")).cast("long").alias("first_word"),
        (F.col("start") + F.col("last")).cast("long").alias("last_word"),
    )

    def merge_span(acc: Column, span: Column) -> Column:
        uncovered = F.greatest(
            span["end"] - F.greatest(span["start"], acc["end"]), F.lit(0)
        )
        score = acc["points"] + span["points"] * uncovered / (
            span["end"] - span["start"]
        )
        return F.struct(
            score.alias("points"), F.greatest(span["end"], acc["end"]).alias("end")
        )

    initial_value = F.struct(F.lit(0.0).alias("points"), F.lit(0).alias("end"))
    total_score = F.aggregate(
        F.sort_array(F.collect_list("link")), initial_value, merge_span
    )["points"]
    return (
        alignments.groupBy("key", "item", "offset")
        .agg(F.min_by(span, F.struct(-F.col("points"), span)).alias("link"))
        .groupBy("key", "item")
        .agg(
            (total_score / MATCH / F.col("item.n_words")).alias("similarity"),
            F.min("link.first_word").alias("first_word"),
            F.max("link.last_word").alias("last_word"),
        )
    )


def find_unsearchable_items(benchmark: DataFrame, seed_words: int = 3) -> DataFrame:
    """Return ``(item_id, n_words)`` for items shorter than a seed, which ``flag_contamination`` cannot detect."""
    items = _to_word_hashes(benchmark.select(F.col("item_id").alias("key"), "text"))
    return (
        items.select("key", F.size("words"))
        .toDF("item_id", "n_words")
        .filter(F.col("n_words") < seed_words)
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    seed_words: int = 3,
    max_seed_prob: float = 1e-7,
    min_similarity: float = 0.4,
    min_words: int = 8,
    always_flag_words: int = 13,
    block_words: int = 1_000_000,
) -> DataFrame:
    """Flag each row of ``docs`` (doc_id, text) that contains an item from ``benchmark`` (item_id, text).

    Adds or replaces ``contaminated``, ``n_items`` (items matched) and, for the best match, ``item_id``, ``similarity``
    (its score relative to an exact copy of the whole item) and the zero-based document positions ``first_word`` and
    ``last_word``. An alignment matches if it reaches ``min_similarity`` and scores the equivalent of ``min_words``
    matching words, or of the whole item if that is shorter. A score equivalent to ``always_flag_words`` matching words
    always matches. Ties between items go to the smallest item_id.

    Seeds have ``seed_words`` words and occur by chance with probability at most ``max_seed_prob`` per position. The
    benchmark is broadcast in blocks of about ``block_words`` words, and each block is matched against all documents.
    Corpus word counts are computed once and reused across blocks.

    Null and empty texts are never flagged, and long texts are searched in full. Duplicate rows and rows with a null
    doc_id are each evaluated on their own text. Items shorter than a seed, including null ones, are skipped (see
    ``find_unsearchable_items``). Items with a null item_id are still detected. An empty benchmark flags nothing. Other
    columns pass through.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    output_columns = (
        "contaminated",
        "n_items",
        "item_id",
        "similarity",
        "first_word",
        "last_word",
    )
    join_key = F.struct("doc_id", F.xxhash64("text").alias("fingerprint")).alias("key")
    corpus = _to_word_hashes(docs.select(join_key, "text"))

    last_start = F.greatest(F.size("words") - _PIECE_WORDS, F.lit(0))
    chunk_starts = F.array_union(
        F.sequence(F.lit(0), last_start, F.lit(_PIECE_STRIDE)), F.array(last_start)
    )
    item = F.struct(
        F.col("key").alias("item_id"),
        F.xxhash64("words").alias("text"),
        F.size("words").alias("n_words"),
    )
    chunks = (
        _to_word_hashes(benchmark.select(F.col("item_id").alias("key"), "text"))
        .withColumn("item", item)
        .select("item", F.explode(chunk_starts).alias("offset"), "words")
        .withColumn("words", F.slice("words", F.col("offset") + 1, _PIECE_WORDS))
        .withColumns({"piece": F.xxhash64("item", "offset"), "length": F.size("words")})
        .filter(F.col("length") >= seed_words)
        .distinct()
        .checkpoint()
    )
    n_blocks = math.ceil((chunks.agg(F.sum("length")).first()[0] or 1) / block_words)
    blocks = (
        chunks.filter(F.pmod("piece", F.lit(n_blocks)) == block_id)
        for block_id in range(n_blocks)
    )
    word_counts = _word_counts(docs).checkpoint()
    total_words = word_counts.agg(F.sum("count")).first()[0] or 1
    alignments = [
        _align_passages(
            corpus, block, word_counts, total_words, seed_words, max_seed_prob
        ).checkpoint()
        for block in blocks
    ]

    score_in_words = F.col("points") / MATCH
    length = F.col("length")
    threshold = F.least(
        F.greatest(min_similarity * length, F.lit(min_words)),
        F.lit(always_flag_words),
        length,
    )
    sort_key = F.struct(
        (-F.col("similarity")).alias("rank"), "item.item_id", "first_word", "last_word"
    )
    matches = (
        _chain_alignments(
            reduce(DataFrame.unionByName, alignments).filter(
                score_in_words >= threshold
            )
        )
        .groupBy("key")
        .agg(
            F.count_distinct(F.struct("item.item_id")).alias("n_items"),
            F.min(sort_key).alias("best"),
        )
    )
    return (
        docs.drop(*output_columns)
        .select(F.struct("*").alias("doc"), join_key)
        .join(matches, "key", "left")
        .select(
            "doc.*",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "best.item_id",
            F.coalesce(-F.col("best.rank"), F.lit(0.0)).alias("similarity"),
            "best.first_word",
            "best.last_word",
        )
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, with the position and similarity of the best match."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return flag_contamination(docs, benchmark).drop("text")
