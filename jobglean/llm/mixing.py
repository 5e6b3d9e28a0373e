"""Mix sources to target weights by sampling an integer number of copies of each document.

A source's target determines the expected number of copies of each of its documents, for example 1.3. Rounding each 0.3
with an independent Bernoulli trial would miss the target by the accumulated sampling error. Pivotal sampling (Deville
and Tille, 1998) instead pairs the fractional parts and randomly transfers mass, measured in words, between them until
one reaches zero or a full copy. Total mass is preserved, so a source misses its target only by the last remaining
fraction. That fraction tends to belong to the longest document, so long documents are rounded first and the short ones
compensate for their rounding error.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobglean.operators.partitioning import with_global_row_number
from jobglean.sources.folders import ensure_checkpoint_dir

Weights = Sequence[float] | DataFrame

# A document is long if one copy of it exceeds this fraction of its source's target.
_LONG_SHARE = 0.01


def _source_targets(
    doc_sizes: DataFrame, weights: Weights, share: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget to sources by weight.

    Each target is capped at ``max_copies`` times the source's size, and the excess is redistributed to other sources.
    """
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(F.col("source").alias("weighted")).agg(
            F.max("weight").alias("weight")
        )
        sources = sources.join(
            source_weights, F.col("source").eqNullSafe(F.col("weighted")), "left"
        ).checkpoint()
        weight = F.greatest("weight", F.lit(0.0))
    else:
        sources = with_global_row_number(
            sources.withColumn("unnamed", F.isnull("source")),
            "place",
            ["unnamed", "source"],
        )
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            ((F.col("place") - 1) % len(weights)).cast("int"),
        )

    # Water-filling: raise the level (words per unit of weight) until no further source reaches its cap.
    cap = max_copies * F.col("source_size")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        remaining_words = share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.select(
                "source",
                "source_size",
                "n_docs",
                F.least(cap, level * weight).alias("target"),
            )
        level = next_level


def _pivotal_sampling_step(state: Column, newcomer: Column) -> Column:
    """Randomly round one of two fractions and carry the other forward, preserving the expected ``mass`` of both."""
    pivot = state["open"]
    total_mass = pivot["mass"] + newcomer["mass"]
    min_mass = F.greatest(total_mass - newcomer["size"], F.lit(0.0))
    max_mass = F.least(total_mass, pivot["size"])

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        is_full_copy = total_mass >= recipient["size"]
        remainder = F.when(
            is_full_copy, donor.withField("mass", total_mass - recipient["size"])
        )
        selected_keys = F.when(
            is_full_copy, F.array_append(state["won"], recipient["key"])
        )
        return F.struct(
            remainder.otherwise(recipient.withField("mass", total_mass)).alias("open"),
            selected_keys.otherwise(state["won"]).alias("won"),
        )

    is_pivot_recipient = (
        newcomer["draw"] * (max_mass - min_mass) < pivot["mass"] - min_mass
    )
    return F.when(is_pivot_recipient, transfer_mass(pivot, newcomer)).otherwise(
        transfer_mass(newcomer, pivot)
    )


def _select_rounded_up_keys(
    fractions: DataFrame, max_docs: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the keys of the fractions (source, n_docs, key, size, mass) that are rounded up to a full copy.

    Each node of a source's reduction tree rounds about ``fan_in`` fractions and passes one remainder to its parent.
    The root's remainder is rounded to zero or a full copy, whichever is nearer.
    """
    selected_dfs, span = [], 1
    units = F.col("units")
    initial_state = F.struct(
        units[0].alias("open"), F.slice(units["key"], 1, 0).alias("won")
    )
    while span < max_docs:
        span *= fan_in
        node_hash, order_hash, draw_hash = (
            F.xxhash64(F.lit(f"{seed} {span} {salt}"), "key")
            for salt in ("node", "order", "draw")
        )
        unit = F.struct(
            order_hash.alias("order"),
            "key",
            "size",
            "mass",
            (draw_hash / 2.0**64 + 0.5).alias("draw"),
        )
        nodes = (
            fractions.groupBy(
                "source", "n_docs", F.pmod(node_hash, F.ceil(F.col("n_docs") / span))
            )
            .agg(F.sort_array(F.collect_list(unit)).alias("units"))
            .select(
                "source",
                "n_docs",
                F.aggregate(
                    F.slice(units, 2, F.size(units)),
                    initial_state,
                    _pivotal_sampling_step,
                ).alias("state"),
            )
            .checkpoint()
        )
        selected_dfs.append(nodes.select(F.explode("state.won").alias("key")))
        fractions = nodes.select(
            "source", "n_docs", "state.open.key", "state.open.size", "state.open.mass"
        )
    return reduce(
        DataFrame.unionByName,
        selected_dfs,
        fractions.filter(2 * F.col("mass") >= F.col("size")).select("key"),
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights = (1, 2, 3),
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Compute how many copies of each document (doc_id, source, text) to include in the mix.

    ``weights`` is either a DataFrame (source, weight), where missing sources get weight 0, or a sequence assigned
    round-robin to the sources in code point order, nulls last. The mix contains ``share`` times the word count of
    ``docs``, subject to a limit of ``max_copies`` per document. Returns ``doc_id``, ``size`` in words, ``source_size``,
    the source's ``target``, the words ``taken``, ``copies``, ``source`` and the join ``key`` for ``apply_mix``. A source
    misses its target by at most half a percent or, if it has too few short documents, by half its longest document.
    The plan is deterministic for the same rows and ``seed`` regardless of partitioning, and documents of equal size
    have equal selection probability.

    Null sources form their own group. Null or blank texts have size 0 and are not sampled, and long texts are never
    truncated. Duplicate rows count as one document; rows without a doc_id are identified by source and text. Other
    columns are ignored, and empty input returns no rows.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    ensure_checkpoint_dir(docs.sparkSession)
    key = F.struct(
        "doc_id", F.xxhash64(F.isnull("source"), "source", "text").alias("fingerprint")
    ).alias("key")
    size = (
        F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))
        .cast("long")
        .alias("size")
    )
    doc_sizes = docs.select(key, "source", size).distinct().checkpoint()
    targets = _source_targets(doc_sizes, weights, share, max_copies).withColumnRenamed(
        "source", "targeted"
    )

    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    doc_rates = doc_sizes.join(
        targets, F.col("source").eqNullSafe(F.col("targeted"))
    ).withColumn("rate", rate)
    fraction = F.col("rate") % 1
    is_long = F.col("size") > _LONG_SHARE * F.col("target")
    max_docs = targets.agg(F.max("n_docs")).first()[0] or 0
    extra_copy = F.coalesce("extra", F.lit(0))

    long_docs = (
        doc_rates.filter(is_long & (fraction > 0))
        .withColumn("mass", fraction * F.col("size"))
        .checkpoint()
    )
    long_rounded_up = _select_rounded_up_keys(
        long_docs, max_docs, fan_in, seed
    ).withColumn("extra", F.lit(1))
    long_totals = (
        long_docs.join(long_rounded_up, "key", "left")
        .groupBy(F.col("source").alias("owing"))
        .agg(
            F.sum("size").alias("long_size"),
            F.sum(extra_copy * F.col("size")).alias("long_extra"),
        )
    )
    correction = F.try_divide(
        fraction * F.col("long_size") - F.col("long_extra"),
        F.col("source_size") - F.col("long_size"),
    )
    short_docs = (
        doc_rates.filter(~is_long)
        .join(
            long_totals.hint("rebalance"),
            F.col("source").eqNullSafe(F.col("owing")),
            "left",
        )
        .withColumn(
            "mass",
            F.least(fraction + F.coalesce(correction, F.lit(0.0)), F.lit(1.0))
            * F.col("size"),
        )
        .filter(F.col("mass") > 0)
    )
    short_rounded_up = _select_rounded_up_keys(
        short_docs, max_docs, fan_in, seed
    ).withColumn("extra", F.lit(1))

    copies = F.floor("rate") + extra_copy
    return doc_rates.join(
        long_rounded_up.unionByName(short_rounded_up), "key", "left"
    ).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
        "key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per copy planned by ``plan_mix``, with all columns of ``docs`` and a one-based ``copy_no``.

    Input rows are deduplicated before being replicated. An existing ``copy_no`` column is replaced.
    """
    key = F.struct(
        "doc_id", F.xxhash64(F.isnull("source"), "source", "text").alias("fingerprint")
    ).alias("key")
    return (
        docs.drop("copy_no")
        .select(F.struct("*").alias("doc"), key)
        .dropDuplicates(["key"])
        .join(plan.filter(F.col("copies") > 0).select("key", "copies"), "key")
        .select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy_no"))
        .select("doc.*", "copy_no")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix the size of the corpus, with source weights cycling through 1, 2, 3 and at most three copies."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return plan_mix(docs, weights=(1, 2, 3), share=1.0, max_copies=3).drop("key")
