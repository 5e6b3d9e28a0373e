"""Skew-resistant row numbering and running totals, and ID filters that avoid shuffling rows.

Three other skew mitigations need no helper and are implemented inline in the jobs:

* The first row per key is selected with ``min_by``, so partial aggregation emits one row per key from each task.
* Totals that are joined back to their source rows are aggregated by key and salt, combined in a window over the key's
  few subtotals, and joined on both columns.
* Other lookups rely on adaptive query execution, which splits a hot key only if both sides come directly from the
  join's own shuffles. A lookup just grouped by the join key would skip its shuffle, so it gets ``hint("rebalance")``.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from jobglean.sources.folders import new_temp_path, stored, ensure_checkpoint_dir

# Number of salt buckets per key.
NUM_SALTS = 256
# About 100 MB as a broadcast table: two million sparse IDs, or any subset of 128 million consecutive IDs.
MAX_BROADCAST_WORDS = 2_000_000


def _compute_bitmap_stats(ids_df: DataFrame, row_id: Column) -> Row:
    """Return the number of bitmap ``words`` needed for the IDs, and the ``lowest`` and ``highest`` ID."""
    stats_df = ids_df.agg(
        F.count_distinct(F.shiftright(row_id, 6)), F.min(row_id), F.max(row_id)
    )
    return stats_df.toDF("words", "lowest", "highest").first()


def _filter_with_bitmap(
    df: DataFrame, row_id: Column, ids_df: DataFrame, stats: Row
) -> DataFrame:
    word_index = F.shiftright(row_id, 6)
    bit_index = F.pmod(row_id, 64).cast("int")
    mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index))
    bitmap_df = (
        ids_df.filter(row_id.isNotNull())
        .groupBy(word_index.alias("wanted_word"))
        .agg(mask.alias("wanted_bits"))
    )
    is_match = (word_index == F.col("wanted_word")) & (
        F.getbit("wanted_bits", bit_index) == 1
    )
    strategy = "broadcast" if stats.words <= MAX_BROADCAST_WORDS else "rebalance"
    return df.filter(row_id.between(stats.lowest, stats.highest)).join(
        bitmap_df.hint(strategy), is_match, "left_semi"
    )


def filter_by_ids(df: DataFrame, row_id: Column, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose ``row_id`` (a long) appears in ``ids_df``, which is read twice.

    The IDs are packed into a broadcast bitmap, 64 per word, and their range is pushed down to the scan. A bitmap too
    large to broadcast falls back to a shuffle join. The result is exact in both cases.
    """
    return _filter_with_bitmap(
        df, row_id, ids_df, _compute_bitmap_stats(ids_df, row_id)
    )


def extract_by_ids(
    df: DataFrame,
    row_id: Column,
    ids_df: DataFrame,
    extract: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply the row-wise transform ``extract`` to the result of ``filter_by_ids``, for rows too wide to shuffle.

    A bitmap too large to broadcast is split into ID ranges, which are processed and materialized sequentially. If IDs
    increase with ingestion order, each range reads only its own files.
    """
    stats = _compute_bitmap_stats(ids_df, row_id)
    if stats.words <= MAX_BROADCAST_WORDS:
        return extract(_filter_with_bitmap(df, row_id, ids_df, stats))

    # The quantiles are approximate, so leave some headroom below the broadcast limit.
    n_ranges = math.ceil(1.1 * stats.words / MAX_BROADCAST_WORDS)
    words_df = ids_df.select(F.shiftright(row_id, 6).alias("word")).distinct()
    bounds = words_df.agg(
        F.percentile_approx("word", [i / n_ranges for i in range(1, n_ranges)])
    ).first()[0]
    starts = sorted(
        {
            stats.lowest,
            *(min(64 * (bound + 1), stats.highest + 1) for bound in bounds),
            stats.highest + 1,
        }
    )
    temp_dir = new_temp_path(df.sparkSession, "ranges")
    range_dfs = []
    for start, end in pairwise(starts):
        range_df = filter_by_ids(
            df, row_id, ids_df.filter(row_id.between(start, end - 1))
        )
        range_dfs.append(stored(extract(range_df), f"{temp_dir}/{len(range_dfs)}"))
    return reduce(DataFrame.unionByName, range_dfs)


def with_global_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[str | Column]
) -> DataFrame:
    """Add a global 1-based row number ordered by ``order_by``, which must be unique.

    An unpartitioned window would sort all rows in one task. Instead, each partition of a parallel sort numbers its own
    rows and is offset by the sizes of the preceding partitions, so only one count per partition is collected.
    """
    ensure_checkpoint_dir(df.sparkSession)
    id_cols = {
        "block": F.spark_partition_id(),
        "row_id": F.monotonically_increasing_id(),
    }
    sorted_df = df.orderBy(*order_by).withColumns(id_cols).checkpoint()
    stats = sorted_df.groupBy("block").agg(F.min("row_id"), F.count("*")).collect()

    offsets = [0] * (max((partition_id for partition_id, _, _ in stats), default=0) + 1)
    next_row_number = 1
    for partition_id, first_id, row_count in sorted(stats):
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    return sorted_df.select(
        *df.columns,
        (F.col("row_id") + F.get(F.lit(offsets), "block")).alias(output_col),
    )


def with_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add a running total of ``amount`` per key, including the current row. Keys must not be null.

    A plain window would sort all rows of a key in one task. Instead, range partitioning creates partitions of roughly
    equal size, splitting hot keys across them. Partitions are summed independently, and only one subtotal per partition
    passes through the per-key window.
    """
    ensure_checkpoint_dir(df.sparkSession)
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    amounts_df = partitioned_df.withColumns(
        {"block": F.spark_partition_id(), "summand": amount}
    ).checkpoint()

    prior_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        amounts_df.groupBy(*keys, "block")
        .agg(F.sum("summand").alias("subtotal"))
        .select(
            *keys,
            "block",
            F.sum("subtotal").over(prior_window).alias("summand"),
            F.lit(True).alias("is_carry"),
        )
        .filter(F.col("summand").isNotNull())
    )
    running_window = Window.partitionBy(*keys, "block").orderBy(
        F.asc_nulls_last("is_carry"), *order_by
    )
    return (
        amounts_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumn(
            output_col,
            F.sum("summand").over(
                running_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter(F.col("is_carry").isNull())
        .select(*df.columns, output_col)
    )
