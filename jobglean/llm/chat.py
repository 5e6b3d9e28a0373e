"""Convert chat logs to training text, dropping snapshots that are a prefix of a longer conversation.

A service that logs every request stores the same chat many times: after the first response, the second, and so on.
Training on every snapshot would heavily overweight the early turns.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobglean.operators.partitioning import with_running_total
from jobglean.sources.folders import ensure_checkpoint_dir

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
_MAX_TURN = 2**63 - 1
# About 50 MB as a broadcast table.
_MAX_BROADCAST_IDS = 1_000_000


def _digest(role: Column, text: Column) -> Column:
    return F.unhex(F.md5(F.concat(F.md5(role), text)))


def _rolling_hash_term() -> Column:
    """Return a 90-bit hash of a turn's ``digest`` and ``position``. A prefix's rolling hash is the sum of its terms."""
    high_digits = F.xxhash64("position", "digest").cast("decimal(19,0)") * 10**8
    return (
        high_digits + F.pmod(F.xxhash64("digest", "position"), F.lit(10**8))
    ).cast("decimal(28,0)")


def _split_conversations(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn a ``part``. The first turn of each later part gets ``carry``, the rolling hash of prior turns.

    Only conversations longer than one part are numbered. Numbering runs on digests and in blocks, so even a very long
    conversation is distributed across many tasks. Turns of shorter conversations pass through.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    long_conv_ids = (
        turns.groupBy("conv_id")
        .count()
        .filter(F.col("count") > turns_per_part)
        .select("conv_id")
        .checkpoint()
    )
    long_conv_ids = long_conv_ids.hint(
        "broadcast" if long_conv_ids.count() <= _MAX_BROADCAST_IDS else "rebalance"
    )

    turn_key = ["conv_id", "turn", "digest"]
    turn_index = F.col("position") - 1
    long_conv_turns = turns.join(long_conv_ids, "conv_id", "left_semi")
    long_conv_turns = long_conv_turns.withColumn(
        "digest", _digest(F.col("role"), F.col("text"))
    )
    distinct_turns = long_conv_turns.select(turn_key).distinct()
    numbered_turns = with_running_total(
        distinct_turns, "position", F.lit(1), ["conv_id"], ["turn", "digest"]
    )
    part_assignments = with_running_total(
        numbered_turns, "prefix", _rolling_hash_term(), ["conv_id"], ["position"]
    ).select(
        *turn_key,
        F.floor(turn_index / turns_per_part).alias("part"),
        F.when(
            turn_index % turns_per_part == 0, F.col("prefix") - _rolling_hash_term()
        ).alias("carry"),
    )
    assigned_turns = (
        long_conv_turns.dropDuplicates(turn_key)
        .join(part_assignments, turn_key)
        .drop("digest")
        .checkpoint()
    )
    short_conv_turns = turns.join(long_conv_ids, "conv_id", "left_anti")
    return short_conv_turns.unionByName(
        assigned_turns, allowMissingColumns=True
    ).fillna({"part": 0})


def format_chats(conversations: DataFrame, turns_per_part: int = 1000) -> DataFrame:
    """Deduplicate the conversations in a table of turns (conv_id, turn, role, text) and render them as ChatML.

    A conversation is dropped if its roles and texts are a prefix of a longer one. Among identical conversations, the
    lowest conv_id is kept and ``copies`` holds their count. Returns ``conv_id``, ``part``, ``n_turns``, ``copies``,
    ``text`` and ``assistant_spans`` (zero-based, end-exclusive code point ranges for the loss mask). Conversations
    longer than ``turns_per_part`` turns are split across ``n_parts`` rows, so none has to fit in a single task.

    Turn numbers are used only for ordering: nulls sort last and ties are broken by content hash. Null roles become
    "unknown", null texts become empty strings, and long texts are not truncated. Pipes are stripped from turn markers
    inside a role or text to prevent turn injection. Duplicate rows count once, rows with a null conv_id are dropped,
    extra columns are ignored, and empty input yields no rows.
    """
    turns = conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce("turn", F.lit(_MAX_TURN)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )

    def with_sort_key(turn: Column) -> Column:
        return F.struct(
            turn["turn"],
            _digest(turn["role"], turn["text"]).alias("digest"),
            turn.alias("content"),
        )

    # This is the only shuffle of the text. Hashing and rendering both reuse it and preserve its partitioning.
    part_key = ["conv_id", "part"]
    ordered_turns = (
        _split_conversations(turns, turns_per_part)
        .groupBy(part_key)
        .agg(F.collect_set(F.struct("turn", "role", "text", "carry")).alias("turns"))
        .select(
            *part_key,
            F.posexplode_outer(F.sort_array(F.transform("turns", with_sort_key))),
        )
        .withColumn("position", F.col("part") * turns_per_part + F.col("pos") + 1)
        .select(*part_key, "position", "col.digest", "col.content.*")
    )

    running_window = Window.partitionBy(part_key).orderBy("position")
    prefixes = ordered_turns.withColumn(
        "prefix",
        F.sum(F.coalesce("carry", F.lit(0)) + _rolling_hash_term()).over(
            running_window
        ),
    )
    proper_prefixes = prefixes.select(
        (F.col("prefix") - _rolling_hash_term()).alias("prefix")
    ).distinct()
    maximal_convs = (
        prefixes.groupBy("conv_id")
        .agg(
            F.max_by("prefix", "position").alias("prefix"),
            F.max("part").alias("last_part"),
        )
        .groupBy("prefix")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("copies"),
            F.max("last_part").alias("last_part"),
        )
        .join(proper_prefixes, "prefix", "left_anti")
    )
    # Generate part numbers in batches of 1,000 to avoid building a huge array for a very long conversation.
    retained_parts = maximal_convs.withColumn(
        "first_part", F.explode(F.sequence(F.lit(0), "last_part", F.lit(1000)))
    ).select(
        "conv_id",
        F.explode(
            F.sequence("first_part", F.least(F.col("first_part") + 999, "last_part"))
        ).alias("part"),
        (F.col("last_part") + 1).alias("n_parts"),
        "copies",
    )

    marker_pattern = r"<\|(im_start|im_end)\|>"
    header = F.concat(
        F.lit(TURN_START), F.regexp_replace("role", marker_pattern, "<$1>"), F.lit("\n")
    )
    body = F.concat(F.regexp_replace("text", marker_pattern, "<$1>"), F.lit(TURN_END))
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    rendered_turns = F.sort_array(
        F.collect_list(
            F.struct("position", F.concat("header", "body", F.lit("\n")).alias("text"))
        )
    )
    return (
        ordered_turns.join(retained_parts.hint("merge"), part_key)
        .select(
            *part_key,
            "n_parts",
            "position",
            "copies",
            "role",
            header.alias("header"),
            body.alias("body"),
        )
        .withColumn(
            "end",
            F.sum(F.length("header") + F.length("body") + 1).over(running_window) - 1,
        )
        .groupBy("conv_id", "part")
        .agg(
            F.count("*").alias("n_turns"),
            F.max("copies").alias("copies"),
            F.array_join(rendered_turns["text"], "").alias("text"),
            F.sort_array(
                F.collect_list(F.when(F.col("role") == "assistant", span))
            ).alias("assistant_spans"),
            F.max("n_parts").alias("n_parts"),
        )
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate logged conversation snapshots and render the remaining conversations for training."""
    return format_chats(spark.read.parquet(f"{data_dir}/conversations.parquet"))
