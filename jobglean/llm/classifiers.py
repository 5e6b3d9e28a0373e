"""Document-level quality and language classifiers trained on labelled documents.

Both models are fitted on a bounded, hash-based sample, so reruns are deterministic. Inference requires no shuffle.
"""

import string
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobglean.llm.selection import filter_chosen_rows
from jobglean.llm.words import hash_shingles, hash_words, text_slices
from jobglean.sources.folders import new_temp_path, stored

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.ascii_lowercase,
    string.digits,
    string.punctuation,
)
_SHORT_TEXT_WORDS = np.array([2, 8, 32, 128])
_LOGIT_BINS_PER_UNIT = 1000

UNDETERMINED = "und"
# Texts are split into segments of this many bytes, so automaton transitions can be vectorized across a whole batch.
SEGMENT_BYTES = 512
# Parses from different states converge quickly, so this many preceding bytes nearly always give a segment's start state.
_WARMUP_BYTES = 64
_MAX_SAMPLED_DOCUMENTS = 1_000_000
_MAX_AUTOMATA_BYTES = 512 * 1024 * 1024


@dataclass(frozen=True)
class QualityModel:
    """Feature weights for the quality logit, and the logit threshold at ``quantile`` below which documents are dropped."""

    weights: np.ndarray
    quantile: float
    threshold: float


def _quality_features(texts: pa.Array) -> np.ndarray:
    """Compute features in [0, 1] for each text: character distribution, shortness and repetition."""
    encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
    counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in encoded]
    )
    class_counts = [
        counts[:, list(characters.encode())].sum(axis=1)
        for characters in _CHARACTER_CLASSES
    ]
    char_counts = np.column_stack(
        [counts[:, :128], counts[:, 128:].sum(axis=1), *class_counts]
    )

    word_hashes, word_rows = hash_words(texts, pc.ascii_lower)
    n_words = np.bincount(word_rows, minlength=len(texts))
    features = [
        np.sqrt(char_counts / counts.sum(axis=1, keepdims=True).clip(1)),
        np.exp(-n_words[:, None] / _SHORT_TEXT_WORDS),
    ]
    for hashes, row_indices in (
        (word_hashes, word_rows),
        hash_shingles(word_hashes, word_rows, 3),
    ):
        keys, frequencies = np.unique(
            row_indices << 44 | (hashes >> 20).view(np.int64), return_counts=True
        )
        total = np.bincount(row_indices, minlength=len(texts)).clip(1)
        features.append(np.bincount(keys >> 44, frequencies - 1, len(texts)) / total)
        features.append(
            np.sqrt(
                np.bincount(keys >> 44, frequencies * (frequencies - 1), len(texts))
            )
            / total
        )
    return np.column_stack(features)


def _quality_logit(text: Column, weights: np.ndarray) -> Column:
    @F.arrow_udf("double")
    def compute_logits(texts: pa.Array) -> pa.Array:
        chunks = [
            (_quality_features(texts[rows]) * weights).sum(axis=1)
            for rows in text_slices(texts)
        ]
        return pa.array(np.concatenate([[], *chunks]))

    return compute_logits(text)


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    return labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).dropna()


def preferences_from_labels(
    labels: DataFrame, max_per_class: int = 4000, pairs_per_doc: int = 4
) -> list[tuple[int, int]]:
    """Build preference pairs of doc_ids, where the first has quality 1 and the second has quality 0.

    Samples up to ``max_per_class`` documents per class and pairs each with at least ``pairs_per_doc`` of the other class.
    """
    labelled = _deduplicate_labels(labels).orderBy(F.xxhash64("doc_id"))
    pos_ids, neg_ids = (
        [
            row.doc_id
            for row in labelled.filter(F.col("quality") == q).take(max_per_class)
        ]
        for q in (1, 0)
    )
    indices = range(max(len(pos_ids), len(neg_ids)) if pos_ids and neg_ids else 0)
    return sorted(
        {
            (pos_ids[i % len(pos_ids)], neg_ids[(i + shift) % len(neg_ids)])
            for i in indices
            for shift in range(pairs_per_doc)
        }
    )


def fit_bradley_terry(
    docs: DataFrame, preferences: list[tuple[int, int]], penalty: float = 0.1
) -> np.ndarray:
    """Fit weights so that the first document of each pair is preferred with probability ``sigmoid(w * (x1 - x2))``.

    Newton's method minimises the logistic loss on the feature differences, with an L2 ``penalty``. Only the features
    of documents in ``preferences`` are collected. Pairs with an unknown doc_id are skipped. If no pairs remain, all
    weights are 0.
    """

    @F.arrow_udf("binary")
    def pack_features(texts: pa.Array) -> pa.Array:
        chunks = (
            _quality_features(texts[rows]).astype(np.float32)
            for rows in text_slices(texts)
        )
        return pa.array(
            [row.tobytes() for chunk in chunks for row in chunk], pa.binary()
        )

    doc_ids = pa.array(
        sorted({doc_id for pair in preferences for doc_id in pair}), pa.int64()
    )
    rows = (
        docs.select("doc_id", "text")
        .join(
            F.broadcast(
                docs.sparkSession.createDataFrame(pa.table({"doc_id": doc_ids}))
            ),
            "doc_id",
        )
        .select("doc_id", pack_features("text").alias("features"))
        .groupBy("doc_id")
        .agg(F.min("features"))
        .collect()
    )
    features = {
        doc_id: np.frombuffer(packed, np.float32).astype(float)
        for doc_id, packed in rows
    }
    weights = np.zeros(_quality_features(pa.array([""])).shape[1])
    valid_pairs = [pair for pair in preferences if features.keys() >= set(pair)]
    diffs = np.array(
        [features[winner] - features[loser] for winner, loser in valid_pairs]
    ).reshape(-1, len(weights))

    for _ in range(25):
        misrank_prob = (1 - np.tanh(diffs @ weights / 2)) / 2
        hessian = (
            diffs.T * (misrank_prob * (1 - misrank_prob))
        ) @ diffs + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, diffs.T @ misrank_prob - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    max_per_class: int = 4000,
) -> QualityModel:
    """Fit a ranking model for ``docs`` (doc_id, text) from ``labels`` (doc_id, quality), thresholded at a quantile.

    Training uses at most ``max_per_class`` labelled documents per class. The quantile is computed over the logits of
    all documents, binned to 0.001, so tied documents fall on the same side of the threshold. If ``quantile`` is omitted,
    the one that misclassifies the fewest labelled documents is used. Label rows containing a null are ignored, and a
    document with conflicting labels is treated as negative. If either class is missing, the model accepts everything.
    """
    return _fit_model_with_logits(docs, labels, quantile, max_per_class)[0]


def _fit_model_with_logits(
    docs: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    max_per_class: int = 4000,
) -> tuple[QualityModel, DataFrame]:
    """Return the fitted model and its materialized ``(doc_id, strength)`` logits, to avoid rescoring ``docs``."""
    weights = fit_bradley_terry(docs, preferences_from_labels(labels, max_per_class))
    logits = docs.select(
        "doc_id", _quality_logit(F.col("text"), weights).alias("strength")
    )
    if not weights.any():
        return QualityModel(weights, 0.0, 0.0), logits
    logits = stored(logits, new_temp_path(docs.sparkSession, "strengths"))

    # Features are in [0, 1], so the weights bound the number of bins regardless of the number of documents.
    histogram = (
        logits.select(
            "doc_id", F.floor(F.col("strength") * _LOGIT_BINS_PER_UNIT).alias("bin")
        )
        .join(_deduplicate_labels(labels), "doc_id", "left")
        .groupBy("bin")
        .agg(
            F.count("*"),
            F.count_if(F.col("quality") == 1),
            F.count_if(F.col("quality") == 0),
        )
        .collect()
    )
    bins, *counts = np.array(sorted(histogram)).T

    # Candidate threshold i is the midpoint between non-empty bins i - 1 and i.
    docs_below, positives_below, negatives_below = (
        np.concatenate([[0], np.cumsum(count)]) for count in counts
    )
    lower = np.concatenate([bins[:1], bins + 1])
    upper = np.concatenate([bins, bins[-1:] + 1])
    quantiles = docs_below / docs_below[-1]
    if quantile is None:
        misclassified = positives_below + negatives_below[-1] - negatives_below
        quantile = quantiles[np.lexsort((lower - upper, misclassified))[0]]
    threshold_idx = np.searchsorted(quantiles, quantile, side="right") - 1
    threshold = (
        float(lower[threshold_idx] + upper[threshold_idx]) / 2 / _LOGIT_BINS_PER_UNIT
    )
    return QualityModel(weights, float(quantile), threshold), logits


def _with_score(df: DataFrame, logit: Column, model: QualityModel) -> DataFrame:
    scored = df.withColumn("score", 1 / (1 + F.exp(model.threshold - logit)))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the quality columns ``score`` and ``predicted``.

    ``score`` is the probability of outranking a document at the threshold, and ``predicted`` is 1 if ``score >= 0.5``.
    Each row is scored independently on its full text, so identical texts get the same score. Null text is treated as
    empty. Other columns pass through, and empty input returns no rows.
    """
    return _with_score(docs, _quality_logit(F.col("text"), model.weights), model)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, quantile: float | None = None
) -> DataFrame:
    """Fit a model as ``fit_quality_model`` does, and return the rows that ``score_quality`` accepts, unchanged.

    The logits computed for the threshold are reused for filtering, so only rows with a null or duplicate doc_id are
    rescored. Null text is treated as empty, long texts are not truncated, and identical texts get the same prediction.
    Empty input returns no rows.
    """
    model, logits = _fit_model_with_logits(docs, labels, quantile)
    is_accepted = F.col("predicted") == 1
    predictions = _with_score(logits, F.col("strength"), model).withColumn(
        "chosen", is_accepted
    )
    return filter_chosen_rows(
        docs, predictions, lambda df: score_quality(df, model).filter(is_accepted)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, training on two thirds of the labels and holding out the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model, logits = _fit_model_with_logits(docs, labels.filter(~held_out))
    scored = _with_score(logits, F.col("strength"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def build_phrase_automaton(reference: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Build a transition table that greedily splits any text into the longest phrases found in ``reference``.

    This is the suffix automaton of the reference, where a missing transition starts a new phrase with the same byte.
    Returns the table, the byte-to-column mapping, and the first of the extra states that mark the start of a phrase.
    """
    transitions, suffix_link, length, last = [{}], [-1], [0], 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = transitions[state][byte]
        if length[target] > length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            length.append(length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_link[state]

    # Bytes missing from the reference map to column 0. Each one counts as a separate phrase.
    alphabet = sorted(transitions[0])
    first_phrase_state = len(transitions)
    byte_to_column = np.zeros(256, np.uint8)
    byte_to_column[alphabet] = range(1, len(alphabet) + 1)
    transitions += [{}, *(transitions[transitions[0][byte]] for byte in alphabet)]
    table = np.tile(
        np.arange(first_phrase_state, len(transitions), dtype=np.int32),
        (len(transitions), 1),
    )
    for state, targets in enumerate(transitions):
        for byte, target in targets.items():
            table[state, byte_to_column[byte]] = target
    return table, byte_to_column, first_phrase_state


def count_phrases(
    texts: list[bytes], automata: list[tuple[np.ndarray, np.ndarray, int]]
) -> np.ndarray:
    """Count the phrases in a greedy parse of each full text by each automaton.

    All segments are parsed in one vectorized pass, each starting from an estimate of the previous segment's end state.
    The few segments with a wrong estimate are then reparsed sequentially.
    """
    lengths = np.array([len(text) for text in texts])
    padding = -lengths % SEGMENT_BYTES
    padded = b"".join(
        text + bytes(pad_size) for text, pad_size in zip(texts, padding.tolist())
    )
    bytes_by_step = np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT_BYTES).T.copy()
    row_indices = np.repeat(np.arange(len(texts)), (lengths + padding) // SEGMENT_BYTES)
    is_continuation = np.diff(row_indices, prepend=-1, append=-1) == 0

    counts = []
    for table, byte_to_column, first_phrase_state in automata:
        states = np.full(len(row_indices), first_phrase_state, np.int32)
        for step_bytes in bytes_by_step[-_WARMUP_BYTES:]:
            states = table.take(
                states * np.int64(table.shape[1]) + byte_to_column.take(step_bytes)
            )
        states = start_states = np.where(
            is_continuation[:-1], np.roll(states, 1), first_phrase_state
        )
        phrase_counts = np.zeros(len(row_indices), np.uint16)
        for step_bytes in bytes_by_step:
            states = table.take(
                states * np.int64(table.shape[1]) + byte_to_column.take(step_bytes)
            )
            phrase_counts += states >= first_phrase_state

        for segment in np.flatnonzero(
            is_continuation[:-1] & (start_states != np.roll(states, 1))
        ):
            while (
                is_continuation[segment]
                and start_states[segment] != states[segment - 1]
            ):
                start_states[segment] = states[segment - 1]
                _, *path = accumulate(
                    byte_to_column[bytes_by_step[:, segment]].tolist(),
                    table.item,
                    initial=start_states[segment],
                )
                states[segment], phrase_counts[segment] = path[-1], sum(
                    state >= first_phrase_state for state in path
                )
                segment += 1
        # No reference contains the padding byte, so each one was counted as a phrase.
        counts.append(np.bincount(row_indices, phrase_counts, len(texts)) - padding)
    return np.column_stack(counts)


def _normalize_letters(text: Column) -> Column:
    """Lowercase the text and replace each run of non-letter characters with a single space."""
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(F.lower(text), r"[^\p{L} \p{M}]+ ?", " "), "  +", " "
        )
    )


def build_language_references(
    labelled_docs: DataFrame,
    docs_per_language: int = 300,
    reference_bytes: int = 64_000,
) -> dict[str, bytes]:
    """Build a reference text for each language by sampling whole documents from ``labelled_docs`` (doc_id, text, lang).

    Samples at most ``docs_per_language`` documents and keeps those that fit within a total of ``reference_bytes``. If
    every document of a language exceeds that limit, the shortest is used. Rows with a null lang or no letters are
    ignored, and duplicate rows have no effect.
    """
    valid_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    hashed_docs = valid_docs.select(
        "lang", F.xxhash64("doc_id", "text", "lang").alias("draw"), "text"
    )

    # Taking the minimum hash in a fixed number of buckets allows partial aggregation, so no task gets a whole language.
    size = F.octet_length("text")
    candidate = F.struct(F.greatest(size - reference_bytes, F.lit(0)), "draw", size)
    buckets = hashed_docs.groupBy("lang", F.pmod("draw", F.lit(docs_per_language))).agg(
        F.min(candidate)
    )
    candidates = buckets.take(_MAX_SAMPLED_DOCUMENTS + 1)
    if len(candidates) > _MAX_SAMPLED_DOCUMENTS:
        raise ValueError("There are too many languages for this docs_per_language")

    sampled_hashes, bytes_used = [], defaultdict(int)
    for (_, doc_hash, n_bytes), lang in sorted(
        (tuple(bucket_min), lang) for lang, _, bucket_min in candidates
    ):
        if not bytes_used[lang] or bytes_used[lang] + n_bytes <= reference_bytes:
            sampled_hashes.append(doc_hash)
            bytes_used[lang] += n_bytes
    # An automaton takes well over eight bytes for each byte of its reference.
    if 8 * sum(bytes_used.values()) > _MAX_AUTOMATA_BYTES:
        raise ValueError(
            "The references of so many languages are too large to broadcast; lower reference_bytes"
        )

    sample_keys = labelled_docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(sampled_hashes, pa.int64())})
    )
    sample = hashed_docs.join(F.broadcast(sample_keys), "draw").select(
        "lang", _normalize_letters(F.col("text")).alias("letters")
    )
    references = sample.groupBy("lang").agg(
        F.array_join(F.sort_array(F.collect_set("letters")), " ")
    )
    return {lang: text.encode() for lang, text in sorted(references.collect())}


def identify_language(docs: DataFrame, references: dict[str, bytes]) -> DataFrame:
    """Add or replace ``lang_pred``, the language whose reference gives the text the lowest estimated cross entropy.

    Cross entropy is estimated as the phrase count times the log of the reference length (Ziv and Merhav, 1993), which
    makes references of different lengths comparable. ``score`` is the relative margin over the second-best language,
    or 1 if there is only one language. Ties go to the language that sorts first.

    Each row is classified independently on its full text. It gets "und" and score 0 if its text is null or has no
    letters, or if there are no references. Other columns pass through, and empty input returns no rows.
    """
    if not references:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    languages = sorted(references)
    if (
        sum(8 * len(text) * len(set(text)) for text in references.values())
        > _MAX_AUTOMATA_BYTES
    ):
        raise ValueError(
            "The automata of these references are too large to broadcast; use shorter references"
        )
    automata = docs.sparkSession.sparkContext.broadcast(
        [build_phrase_automaton(references[lang]) for lang in languages]
    )
    bits_per_phrase = np.log2([len(references[lang]) + 256 for lang in languages])

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary())
        phrase_counts = [
            count_phrases(encoded[rows].to_pylist(), automata.value)
            for rows in text_slices(texts)
        ]
        bits = (
            np.concatenate([np.empty((0, len(languages))), *phrase_counts])
            * bits_per_phrase
        )
        best, second_best = np.sort(
            np.column_stack([bits, np.full(len(bits), np.inf)])
        )[:, :2].T
        predicted = np.where(
            best > 0, np.array(languages, object)[bits.argmin(axis=1)], UNDETERMINED
        )
        score = np.where(best > 0, 1 - best / second_best.clip(1), 0.0)
        return pa.StructArray.from_arrays(
            [pa.array(predicted, pa.string()), score], ["lang_pred", "score"]
        )

    normalized_text = F.when(
        F.col("text").rlike(r"\p{L}"), _normalize_letters(F.col("text"))
    ).otherwise("")
    return (
        docs.drop("lang_pred", "score")
        .select(
            F.struct("*").alias("doc"),
            predict_language(normalized_text).alias("verdict"),
        )
        .select("doc.*", "verdict.*")
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on three quarters of the documents and holding out the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predictions = identify_language(
        docs, build_language_references(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
