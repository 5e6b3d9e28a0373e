"""Remove lines shared across documents: per-host boilerplate and lines generated from a common template.

Lines are counted and joined by hash. Only the numbers of the lines to remove are joined back to each document, so no
text is split and reassembled across a shuffle. Skewed keys, such as a line found in a third of all documents, are
counted with partial aggregation, and the counts are rebalanced before each join so that AQE can split those partitions.
"""

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobglean.operators.partitioning import filter_by_ids
from jobglean.sources.folders import new_temp_path, stored, ensure_checkpoint_dir

WILDCARD = "<*>"

# About 100 MB as a broadcast table.
_MAX_BROADCAST_LINES = 1_000_000


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the given zero-based numbers. Return the text unchanged if ``line_numbers`` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_numbers, lambda number: lines[number]), "\n"
        )

    # The one-element array binds the lines to a lambda variable, which avoids splitting the text again for every line.
    return F.when(line_numbers.isNull(), text).otherwise(
        F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
    )


def with_text_statistics(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add or replace the counts used by the basic quality rules and the resulting ``base_failed`` flag.

    Words are delimited by ASCII whitespace. ``n_words`` and ``word_chars`` count the words and their code points,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by trigrams that occur more than once. A document fails if it has fewer than
    ``min_words`` words or more than ``max_repeat_percent`` of them are repeated.

    Each row is evaluated independently on its full text. A null text is treated as empty and fails.
    """
    output_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    words = F.col("words")
    trigrams = F.col("windows")
    n_words = F.size("words")

    # Encode each trigram as one number, hash * n_words + position, so that sorting makes equal trigrams adjacent.
    def encode_trigram(word: Column, position: Column) -> Column:
        trigram_hash = F.xxhash64(
            word, F.get(words, position + 1), F.get(words, position + 2)
        )
        return F.coalesce(
            F.pmod(trigram_hash, F.col("hash_range")) * n_words + position, F.lit(0)
        )

    def is_same_trigram(trigram: Column, other: Column) -> Column:
        left_words, right_words = (
            F.slice(words, (code % n_words + 1).cast("int"), 3)
            for code in (trigram, other)
        )
        return (F.abs(trigram - other) < n_words) & (left_words == right_words)

    def is_repeated(trigram: Column, i: Column) -> Column:
        return is_same_trigram(trigram, F.get(trigrams, i - 1)) | is_same_trigram(
            trigram, F.get(trigrams, i + 1)
        )

    repeated_spans = F.transform(
        F.filter(trigrams, is_repeated),
        lambda t: F.sequence(t % n_words, t % n_words + 2),
    )
    counts = {
        "n_words": n_words,
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(F.array_distinct(F.flatten(repeated_spans))),
    }
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return (
        docs.drop(*output_columns)
        .select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("words", F.regexp_extract_all("text", F.lit(r"\S+"), 0))
        .withColumn("hash_range", (2.0**62 / (n_words + 1)).cast("long"))
        .withColumn("windows", F.sort_array(F.transform(words, encode_trigram)))
        .withColumn(
            "lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
        )
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .select("doc.*", *counts)
        .withColumn("base_failed", (F.col("n_words") < min_words) | too_repetitive)
    )


def remove_host_boilerplate(
    docs: DataFrame,
    host: str = "source",
    max_documents: int = 3,
    max_loss: float = 0.5,
) -> DataFrame:
    """Remove lines from ``text`` that appear in too many documents of the same ``host``.

    Lines are compared ignoring case, digits and whitespace. A line is removed if it appears in more than
    ``max_documents`` distinct documents of the host, regardless of host size. Adds or replaces ``n_removed_lines``,
    ``removed_share`` (the fraction of normalized characters removed) and ``depleted``, which is true when that
    fraction exceeds ``max_loss``.

    Null hosts form their own group. Null texts and lines that are empty after normalization are unchanged, and long
    texts are not truncated. Duplicate rows count as one document but are all returned. Rows without a doc_id are
    identified by their text. Other columns pass through, and empty input returns no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    key = F.struct(
        "doc_id", F.xxhash64(F.xxhash64(host), "text").alias("fingerprint")
    ).alias("key")
    normalized_text = F.regexp_replace(
        F.replace(F.lower("text"), F.lit(" ")), r"[0123456789\t\x0B\f\r]+", ""
    )
    hashed_docs = (
        docs.select(
            key,
            F.xxhash64(host).alias("host"),
            F.split(normalized_text, "\n").alias("lines"),
        )
        .select(
            "key",
            "host",
            F.transform(
                "lines", lambda line: F.when(line != "", F.xxhash64(line))
            ).alias("hashes"),
            F.transform("lines", lambda line: F.length(line)).alias("lengths"),
        )
        .distinct()
        .withColumn(
            "total_length",
            F.aggregate("lengths", F.lit(0), lambda total, length: total + length),
        )
        .checkpoint()
    )

    boilerplate = (
        hashed_docs.select(
            "host", F.explode(F.array_distinct(F.array_compact("hashes"))).alias("line")
        )
        .groupBy("host", "line")
        .agg(F.count("*").alias("documents"))
        .filter(F.col("documents") > max_documents)
        .select("host", "line")
    )
    removals = (
        hashed_docs.select(
            "key",
            "host",
            "lengths",
            "total_length",
            F.posexplode("hashes").alias("number", "line"),
        )
        .select(
            "key",
            "host",
            "line",
            "number",
            "total_length",
            F.get("lengths", "number").alias("length"),
        )
        .join(boilerplate.hint("rebalance"), ["host", "line"])
        .groupBy("key")
        .agg(
            F.collect_list("number").alias("numbers"),
            (F.sum("length") / F.max("total_length")).alias("share"),
        )
    )

    removed_share = F.coalesce("share", F.lit(0.0))
    return (
        docs.drop("n_removed_lines", "removed_share", "depleted")
        .select(F.struct("*").alias("doc"), key)
        .join(removals, "key", "left")
        .withColumn(
            "doc",
            F.col("doc").withField(
                "text", _remove_lines(F.col("doc.text"), F.col("numbers"))
            ),
        )
        .select(
            "doc.*",
            F.coalesce(F.array_size("numbers"), F.lit(0))
            .cast("long")
            .alias("n_removed_lines"),
            removed_share.alias("removed_share"),
            (removed_share > max_loss).alias("depleted"),
        )
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents as ``kept`` if they are long enough, not repetitive, and not mostly their source's boilerplate."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "source", "text"
    )
    return remove_host_boilerplate(with_text_statistics(docs)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~F.col("depleted")).alias("kept"),
        "n_removed_lines",
        "removed_share",
    )


def _mask_line(line: Column) -> Column:
    """Normalize whitespace and replace numbers and codes with wildcards, unless only wildcards would remain.

    A token containing a digit is fully masked if it is short and ASCII, or has no letters. Any other token may be a URL
    or a sentence in a script without spaces, so only its digits and long hexadecimal IDs are masked.
    """
    code_pattern = r"(?<![^ ])(?=[^ \d]*+\d)(?:[!-~]{1,20}+|[^ \p{L}]++)(?![^ ])"
    hex_id_pattern = r"(?<![\p{XDigit}-])(?=[a-fA-F-]*+\d)[\p{XDigit}-]{21,}+"
    normalized = F.regexp_replace(line, r"\s+", " ")
    masked = F.regexp_replace(
        normalized, rf"{code_pattern}|{hex_id_pattern}|\d+", WILDCARD
    )
    rewritten = F.when(
        F.trim(F.replace(masked, F.lit(WILDCARD))) != "", masked
    ).otherwise(normalized)
    # Fast path: most lines need no rewriting, and this check is much cheaper than the replacements.
    return F.trim(
        F.when(
            line.rlike(r"[0123456789\t\x0B\f\r]") | line.contains("  "), rewritten
        ).otherwise(line)
    )


def _text_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("fingerprint")).alias("key")


def _masked_lines(docs: DataFrame) -> DataFrame:
    """Return ``(key, number, masked, line)`` for each non-blank line, where ``line`` is the hash of ``masked``."""
    return (
        docs.select(_text_key(), "text")
        .select("key", F.posexplode(F.split("text", "\n")).alias("number", "raw"))
        .filter(F.col("raw").rlike(r"\S"))
        .select("key", "number", _mask_line(F.col("raw")).alias("masked"))
        .withColumn("line", F.xxhash64("masked"))
    )


def _max_differing_tokens(n_tokens: Column, depth: int, percent: int) -> Column:
    """Return how many tokens of a line may differ from its template. The prefix and two more tokens must match."""
    return F.least(F.ceil(n_tokens * percent / 100), n_tokens - depth - 2).cast("int")


def _blocking_keys(variants: DataFrame, depth: int, percent: int) -> DataFrame:
    """Return blocking keys as ``(place, strand)``. A line shares at least one key with every template it matches.

    Tokens after the prefix are assigned round-robin to one more group than the maximum number of variable fields, so
    at least one group has no variable field. Each key is the hash of one group and the line's leaf.
    """
    start = F.col("first")
    n_groups = F.col("n_strands")
    steps = range(max(math.ceil(100 / max(percent, 1)), 2))
    blocking_key = F.xxhash64(
        "leaf", start, *(F.get("tokens", start + step * n_groups) for step in steps)
    )
    return (
        variants.withColumn("tokens", F.split("masked", " "))
        .withColumn(
            "n_strands", _max_differing_tokens(F.size("tokens"), depth, percent) + 1
        )
        .withColumn("first", F.explode(F.sequence(F.lit(depth), depth + n_groups - 1)))
        .select("place", blocking_key.alias("strand"))
    )


def _line_variants(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``(line, leaf, place, masked)`` for each distinct line that shares its leaf with a different line.

    ``place`` is the line's first occurrence.
    """
    work_dir = new_temp_path(docs.sparkSession, "variants")
    leaf = F.col("leaf")
    leaf_stats = lines.groupBy(leaf).agg(
        (F.min("line") != F.max("line")).alias("varies")
    )
    leaves = stored(
        leaf_stats.filter(F.col("varies")).select(leaf), f"{work_dir}/leaves"
    )
    first_position = F.min(F.struct("key", "number", "line")).alias("place")
    first_seen = stored(
        filter_by_ids(lines, leaf, leaves).groupBy("line", leaf).agg(first_position),
        f"{work_dir}/firsts",
    )

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("fingerprint"))
    texts = filter_by_ids(
        texts, F.col("fingerprint"), first_seen.select("place.key.fingerprint")
    )
    line_texts = (
        filter_by_ids(_masked_lines(texts), F.col("line"), first_seen)
        .select("line", "masked")
        .dropDuplicates(["line"])
    )
    return stored(
        first_seen.join(line_texts.hint("merge"), "line"), f"{work_dir}/spelled"
    )


def _match_templates(variants: DataFrame, depth: int, percent: int) -> DataFrame:
    """Return ``(line, template)`` for each distinct line that matches the first line with one of its blocking keys.

    Each line is therefore compared at most once per blocking key, regardless of the size of its leaf.
    """
    keyed_lines = _blocking_keys(variants, depth, percent)
    blocks = keyed_lines.groupBy("strand").agg(
        F.min("place")["line"].alias("template"), F.count("*").alias("holders")
    )
    candidate_pairs = (
        keyed_lines.select("strand", "place.line")
        .join(blocks.filter(F.col("holders") > 1).hint("rebalance"), "strand")
        .filter(F.col("line") != F.col("template"))
        .select("line", "template")
        .distinct()
    )
    candidate_pairs = stored(
        candidate_pairs, new_temp_path(variants.sparkSession, "comparisons")
    )

    candidate_lines = candidate_pairs.select(
        F.explode(F.array("line", "template")).alias("line")
    )
    line_texts = (
        filter_by_ids(variants, F.col("line"), candidate_lines)
        .select("line", "masked")
        .hint("merge")
    )
    line_tokens = F.split("ours", " ")
    template_tokens = F.split("theirs", " ")
    matching_tokens = F.zip_with(
        line_tokens, template_tokens, lambda token, other: F.when(token == other, token)
    )
    n_fields = F.size("kept") - F.size(F.array_compact("kept"))
    n_literal_matches = F.size(
        F.filter(
            "kept", lambda token, position: (position >= depth) & (token != WILDCARD)
        )
    )
    return (
        candidate_pairs.join(line_texts.toDF("line", "ours"), "line")
        .join(line_texts.toDF("template", "theirs"), "template")
        .withColumn("kept", F.explode(F.array(matching_tokens)))
        .filter(
            (n_fields <= _max_differing_tokens(F.size("kept"), depth, percent))
            & (n_literal_matches >= 2)
        )
        .select("line", "template")
    )


def _exempt_near_duplicates(
    docs: DataFrame, lines_to_drop: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Exclude from ``lines_to_drop`` (key, number, holder) the passages a near duplicate shares with its original.

    The original (``holder``) is the first document containing the passage. Both texts are compared in their output
    form, using the same similarity measure as ``drop_near_duplicates``. A passage is therefore retained only in a
    document that near-duplicate detection is guaranteed to drop.
    """
    lines_to_drop = lines_to_drop.checkpoint()
    key = F.col("key")
    first_doc_key = F.col("holder")
    original = F.col("original")

    # For both documents in each pair, collect the lines that are removed even if the two are near duplicates.
    removals = (
        lines_to_drop.filter(first_doc_key.isNotNull())
        .select(
            F.explode(F.array(key, first_doc_key)).alias("key"),
            first_doc_key.alias("original"),
        )
        .distinct()
        .join(lines_to_drop, "key", "left")
        .groupBy("key", "original")
        .agg(
            F.collect_set(
                F.when(~first_doc_key.eqNullSafe(original), F.col("number"))
            ).alias("numbers")
        )
        .checkpoint()
    )
    if removals.select(F.explode_outer("numbers")).count() <= _MAX_BROADCAST_LINES:
        removals = F.broadcast(removals)

    text = F.translate(
        _remove_lines(F.col("text"), F.col("numbers")),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    )
    shingles = F.transform(
        starts, lambda start: F.xxhash64(F.slice("words", start, shingle_words))
    )
    shingle_sets = (
        docs.select(_text_key(), "text")
        .join(removals, "key")
        .distinct()
        .withColumn("words", F.regexp_extract_all(text, F.lit(r"\S+"), 0))
        .select("key", "original", F.array_distinct(shingles).alias("shingles"))
        .checkpoint()
    )
    overlap = F.size(F.array_intersect("shingles", "theirs"))
    near_duplicates = (
        shingle_sets.filter(key != original)
        .join(
            shingle_sets.filter(key == original).select(
                "original", F.col("shingles").alias("theirs")
            ),
            "original",
        )
        .filter(
            (100 + percent) * overlap
            >= percent * (F.size("shingles") + F.size("theirs"))
        )
        .select("key", "original")
        .checkpoint()
    )
    # Skip originals that are themselves near duplicates, since they may be returned with more lines than were compared.
    exemptions = (
        near_duplicates.join(
            near_duplicates.select(key.alias("original")), "original", "left_anti"
        )
        .groupBy("key")
        .agg(F.min("original").alias("holder"))
    )
    return lines_to_drop.join(exemptions, ["key", "holder"], "left_anti")


def drop_template_lines(
    docs: DataFrame,
    min_documents: int = 5,
    depth: int = 2,
    field_percent: int = 15,
    keep_first: bool = True,
    passage_tokens: int = 50,
    min_passage_documents: int = 2,
    copy_percent: int | None = None,
    shingle_words: int = 5,
) -> DataFrame:
    """Remove lines from ``text`` whose template recurs in at least ``min_documents`` documents.

    As in the Drain log parser (He et al., 2017), numbers and codes become wildcards, and a fixed-depth tree assigns
    each line to a leaf by its token count and its prefix of ``depth`` tokens. Every line is a template. Another line in
    the leaf matches it if they differ in at most ``field_percent`` of their tokens, rounded up, and agree on two words
    after the prefix; the differing tokens are the variable fields. Each line is compared with the first line, by doc_id
    and line number, for each of its blocking keys (see ``_blocking_keys``). With ``keep_first``, a template never
    removes its own first occurrence, so only variable field values are lost from the corpus entirely.

    Long passages are unlikely to recur by chance, so the threshold drops to ``min_passage_documents`` if the documents
    after the first repeat more than ``passage_tokens`` tokens of a template in total.
    Removing only such passages from a near duplicate would stop it from matching its original. If
    ``drop_near_duplicates`` runs next, pass its threshold as ``copy_percent`` and use the same ``shingle_words``. A
    passage found in fewer than ``min_documents`` documents is then retained in near duplicates of the first document
    that contains it.

    Blank lines and null texts are unchanged, long texts are not truncated, and a document with every line removed has
    an empty text. Duplicate rows count as one document but are all returned. Rows without a doc_id are identified by
    their text and sort first. Other columns pass through, and empty input returns no rows.
    """
    work_dir = new_temp_path(docs.sparkSession, "lines")
    masked = F.col("masked")
    lines = (
        _masked_lines(docs)
        .withColumn(
            "n_tokens",
            F.octet_length(masked) - F.octet_length(F.replace(masked, F.lit(" "))) + 1,
        )
        .withColumn(
            "leaf", F.xxhash64("n_tokens", F.substring_index(masked, " ", depth))
        )
        .drop("masked")
    )
    lines = stored(lines, f"{work_dir}/lines")
    variants = _line_variants(
        docs,
        lines.filter(
            _max_differing_tokens(F.col("n_tokens"), depth, field_percent) > 0
        ),
    )
    matches = stored(
        _match_templates(variants, depth, field_percent), f"{work_dir}/fitted"
    )

    # Most templates have a single line. A row count filters those out more cheaply than a distinct document count.
    members = lines.withColumn("template", F.col("line")).unionByName(
        lines.join(matches, "line")
    )
    repeated = stored(
        members.groupBy("template").count().filter(F.col("count") > 1),
        f"{work_dir}/repeated",
    )
    template_lines = stored(
        filter_by_ids(members, F.col("template"), repeated).drop("line", "leaf"),
        f"{work_dir}/templated",
    )

    position = F.struct("key", "number")
    n_docs = F.col("documents")
    is_passage = (n_docs >= min_passage_documents) & (
        (n_docs - 1) * F.col("n_tokens") > passage_tokens
    )
    frequent_templates = (
        template_lines.groupBy("template", "n_tokens")
        .agg(F.count_distinct("key").alias("documents"), F.min(position).alias("first"))
        .filter((n_docs >= min_documents) | is_passage)
        .select("template", "documents", "first")
    )
    lines_to_drop = template_lines.join(
        frequent_templates.hint("rebalance"), "template"
    )
    if keep_first:
        lines_to_drop = lines_to_drop.filter(position != F.col("first"))
    if copy_percent is not None:
        can_be_exempt = (F.col("documents") < min_documents) & (
            F.col("first.key.doc_id") < F.col("key.doc_id")
        )
        first_doc_key = F.when(can_be_exempt, F.col("first.key")).alias("holder")
        lines_to_drop = _exempt_near_duplicates(
            docs,
            lines_to_drop.select("key", "number", first_doc_key),
            shingle_words,
            copy_percent,
        )

    return (
        docs.drop("n_dropped_lines")
        .select(F.struct("*").alias("doc"), _text_key())
        .join(
            lines_to_drop.groupBy("key").agg(F.collect_set("number").alias("numbers")),
            "key",
            "left",
        )
        .withColumn(
            "doc",
            F.col("doc").withField(
                "text", _remove_lines(F.col("doc.text"), F.col("numbers"))
            ),
        )
        .select(
            "doc.*",
            F.coalesce(F.array_size("numbers"), F.lit(0))
            .cast("long")
            .alias("n_dropped_lines"),
        )
    )


def documents_without_template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines whose template recurs across documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_template_lines(docs)
