"""Spark MLlib classifiers for cases that fixed keyword rules misclassify.

Every model is a logistic regression over hashed ``tokens``; they differ in how rows are tokenized.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobglean.functions import json_values
from jobglean.operators.normalization import FIELD_ALIASES, get_canonical_field
from jobglean.schemas import (
    CAPTURE_LABELS_SCHEMA,
    CAPTURES_SCHEMA,
    FIELD_EXAMPLES_SCHEMA,
    RAW_POSTINGS_SCHEMA,
)
from jobglean.sources.folders import new_temp_path, next_version, ensure_checkpoint_dir

# Feature hashing fixes the number of weights per class, regardless of vocabulary size.
_FEATURES = 2**14
_PRIOR_WEIGHT = 1e-3
# About 100 MB as a broadcast table.
_MAX_BROADCAST_LABELS = 2_000_000


def _fit_classifier(
    examples: DataFrame, classes: int, balanced: bool = False
) -> PipelineModel:
    """Fit a classifier on ``(tokens, label, count)`` rows with zero-based labels.

    If ``balanced`` is set, every class gets the same total weight. Duplicate examples are aggregated into one
    weighted row, and each class gets a small prior so that the model includes classes with no examples.
    """
    spark = examples.sparkSession
    ensure_checkpoint_dir(spark)
    weighted = (
        examples.groupBy("tokens", "label")
        .agg(F.sum("count").cast("double").alias("weight"))
        .checkpoint()
    )
    if balanced:
        class_totals = dict(weighted.groupBy("label").sum("weight").collect())
        class_weights = [
            sum(class_totals.values()) / class_totals.get(label, 1)
            for label in range(classes)
        ]
        weighted = weighted.withColumn(
            "weight", F.col("weight") * F.get(F.lit(class_weights), "label")
        )
    priors = spark.range(classes, numPartitions=1).select(
        F.array().cast("array<string>").alias("tokens"),
        F.col("id").alias("label"),
        F.lit(_PRIOR_WEIGHT).alias("weight"),
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_FEATURES, binary=True
    )
    classifier = LogisticRegression(
        weightCol="weight", regParam=1e-3, standardization=False, maxIter=30, tol=1e-4
    )
    # Save and reload to drop the training summary, which references the session and can break task serialization.
    model_dir = new_temp_path(spark, "model")
    Pipeline(stages=[hashing_tf, classifier]).fit(weighted.unionByName(priors)).save(
        model_dir
    )
    return PipelineModel.load(model_dir)


# ---------------------------------------------------------------------------------------------------------------------
# Field classification of key-value pairs, including unknown aliases
# ---------------------------------------------------------------------------------------------------------------------

FIELDS = list(FIELD_ALIASES)
LABELS = [*FIELDS, "other"]


def _value_signature(value: Column) -> Column:
    """Return a JSON value's type, size bucket and digit-masked text. Most of a site's ids or dates share these."""
    size = F.coalesce(F.octet_length(value), F.lit(0))
    masked_text = F.regexp_replace(
        F.coalesce(json_values.as_text(value), F.lit("")), r"\d+", "9"
    )
    return F.struct(
        json_values.type_name(value).alias("type"),
        F.floor(3 * F.log2(size + 1)).alias("size"),
        masked_text.alias("text"),
    )


def _field_tokens(key_name: Column, signature: Column) -> Column:
    """Build tokens from a key's name, words and character 4-grams, and its value's type, size, shape and all words."""
    text = signature["text"]
    key_words = F.split(
        F.lower(F.regexp_replace(key_name, r"(?<=\p{Ll})(?=\p{Lu})", " ")), r"\P{L}+"
    )
    key_ngrams = F.regexp_extract_all(F.lower(key_name), F.lit(r"(?=(\p{L}{4}))"), 1)
    key_tokens = F.concat(
        F.array(
            F.concat(F.lit("key:"), key_name),
            F.concat(F.lit("spelling of:"), get_canonical_field(key_name)),
        ),
        F.transform(key_words, lambda word: F.concat(F.lit("key word:"), word)),
        F.transform(key_ngrams, lambda ngram: F.concat(F.lit("key part:"), ngram)),
    )
    value_features = F.array(
        F.concat(F.lit("type:"), signature["type"]),
        F.concat(F.lit("size:"), signature["size"].cast("string")),
        F.concat(F.lit("shape:"), F.regexp_replace(text, r"\p{L}+", "a")),
        F.concat(
            F.lit("blanks:"),
            F.floor(F.log2(F.regexp_count(text, F.lit(r"\s+")) + 1)).cast("string"),
        ),
        F.when(text.rlike(r"\A\s*(?:\w+:/)?/\S*\s*\z"), "trait:address"),
        F.when(text.rlike(r"</?\w[^<>]*>"), "trait:tags"),
    )
    value_words = F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"(?U)\b\p{L}+\b|[^\w\s]"), 0)
    )
    return F.array_compact(
        F.flatten(F.array_compact(F.array(key_tokens, value_features, value_words)))
    )


def _fit_field_model(training_data: DataFrame) -> PipelineModel:
    """Fit the field classifier on the ``(key_name, outline, label)`` rows whose label is in ``LABELS``."""
    label_index = (F.array_position(F.lit(LABELS), F.col("label")) - 1).cast("int")
    examples = (
        training_data.filter(F.col("label").isin(LABELS))
        .groupBy("key_name", "outline", label_index.alias("label"))
        .count()
        .withColumn("tokens", _field_tokens(F.col("key_name"), F.col("outline")))
    )
    return _fit_classifier(examples, len(LABELS))


def featurize_examples(examples: DataFrame) -> DataFrame:
    """Add the field classifier's ``outline`` and ``tokens`` feature columns to ``(key_name, value_json)`` rows."""
    value = F.explode_outer(
        F.array_remove(json_values.parse_value(F.col("value_json")), "null")
    )
    return (
        examples.withColumn("value", value)
        .withColumn("outline", _value_signature(F.col("value")))
        .withColumn("tokens", _field_tokens(F.col("key_name"), F.col("outline")))
    )


def learn_field_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the field classifier, then predict the canonical field of each held-out key-value pair."""
    examples = featurize_examples(
        spark.read.schema(FIELD_EXAMPLES_SCHEMA).parquet(
            f"{data_dir}/field_examples.parquet"
        )
    )
    model = _fit_field_model(examples.filter(~F.col("held_out")))
    model.save(
        next_version(spark, output_dir or new_temp_path(spark, "field-classifier"))
    )

    predictions = model.transform(
        examples.filter(F.col("held_out")).select("example_id", "tokens")
    )
    return predictions.select(
        "example_id",
        F.get(F.lit(LABELS), F.col("prediction").cast("int")).alias("predicted"),
    )


def predict_key_fields(postings: DataFrame, model: PipelineModel) -> DataFrame:
    """Predict the canonical ``field`` and its ``support`` for each site's ``payload`` keys.

    Class probabilities are summed over a key's values (soft voting). A known alias with a non-empty value on the site
    maps to its canonical field, as in normalization; any other key gets the label with the highest total.
    """
    signature_counts = (
        postings.filter(F.col("site_url") != "")
        .withColumn("members", F.explode(json_values.parse_object(F.col("payload"))))
        .select("site_url", F.explode_outer("members").alias("key_name", "value"))
        .groupBy(
            "site_url", "key_name", _value_signature(F.col("value")).alias("outline")
        )
        .count()
        .withColumn("tokens", _field_tokens(F.col("key_name"), F.col("outline")))
    )
    votes = F.array(
        *(
            F.sum(F.col("count") * F.col("probabilities")[label])
            for label in range(len(LABELS))
        )
    )
    non_empty_count = F.sum(
        F.when(F.col("outline.text").eqNullSafe(""), 0).otherwise(F.col("count"))
    )
    alias_label_pos = F.when(
        F.col("filled") > 0,
        F.array_position(F.lit(LABELS), get_canonical_field(F.col("key_name"))),
    )
    voted_label_pos = F.array_position("votes", F.array_max("votes"))
    return (
        model.transform(signature_counts)
        .withColumn("probabilities", vector_to_array("probability"))
        .groupBy("site_url", "key_name")
        .agg(votes.alias("votes"), non_empty_count.alias("filled"))
        .withColumn(
            "label", F.coalesce(alias_label_pos, voted_label_pos).cast("int") - 1
        )
        .withColumns(
            {
                "field": F.get(F.lit(LABELS), "label"),
                "support": F.round(F.get("votes", "label"), 6),
            }
        )
        .select("site_url", "key_name", "field", "support")
    )


def site_mappings(postings: DataFrame, model: PipelineModel) -> DataFrame:
    """Return ``(site_url, field, key_name)`` rows with the ``payload`` key each site uses for each field, or null.

    Each field maps to the key with the highest support among those predicted for it, so no key maps to two fields.
    """
    best_keys = (
        F.max_by(
            "key_name", F.when(F.col("field") == field, F.struct("support", "key_name"))
        ).alias(field)
        for field in FIELDS
    )
    keys_by_site = (
        predict_key_fields(postings, model).groupBy("site_url").agg(*best_keys)
    )
    return keys_by_site.unpivot("site_url", FIELDS, "field", "key_name")


def learn_site_mappings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn and save each site's mapping from canonical fields to payload keys, including unknown aliases."""
    examples = spark.read.schema(FIELD_EXAMPLES_SCHEMA).parquet(
        f"{data_dir}/field_examples.parquet"
    )
    raw_postings = spark.read.schema(RAW_POSTINGS_SCHEMA).parquet(
        f"{data_dir}/raw_postings.parquet"
    )
    model = _fit_field_model(featurize_examples(examples.filter(~F.col("held_out"))))

    mappings = site_mappings(raw_postings, model)
    version_path = next_version(
        spark, output_dir or new_temp_path(spark, "site-mappings")
    )
    mappings.write.parquet(version_path)
    return spark.read.schema(mappings.schema).parquet(version_path)


# ---------------------------------------------------------------------------------------------------------------------
# Response classification: listing and placeholder detection
# ---------------------------------------------------------------------------------------------------------------------


def _train_and_score(
    captures: DataFrame, labels: DataFrame, model_dir: str
) -> DataFrame:
    """Train and save a classifier for ``genuine``, excluding held-out labels, then score all successful captures.

    The features are the distinct words of the full response body, including markup and keys, plus its leading
    characters, size and media type.
    """
    body = F.lower("body")
    metadata_tokens = F.array(
        F.concat(F.lit("opens:"), F.regexp_extract(body, r"\A\W?\W?", 0)),
        F.concat(
            F.lit("size:"), F.floor(F.log2(F.octet_length("body") + 1)).cast("string")
        ),
        F.concat(F.lit("type:"), F.substring_index(F.lower("content_type"), ";", 1)),
    )
    tokens = F.concat(
        F.array_distinct(F.regexp_extract_all(body, F.lit(r"\p{L}{2,}"), 0)),
        metadata_tokens,
    ).alias("tokens")
    responses = captures.fillna("", ["body", "content_type"])

    # Broadcast the labels when they fit, so that only the tokens of labelled responses are shuffled.
    training_labels = labels.filter(~F.col("held_out")).select(
        "capture_id", F.col("genuine").cast("int").alias("label")
    )
    if training_labels.count() <= _MAX_BROADCAST_LABELS:
        training_labels = F.broadcast(training_labels)
    examples = (
        responses.join(training_labels, "capture_id")
        .select("capture_id", tokens, "label", F.lit(1).alias("count"))
        .distinct()
    )
    model = _fit_classifier(examples, classes=2, balanced=True)
    model.save(next_version(captures.sparkSession, model_dir))

    return (
        model.transform(
            responses.filter(F.col("status").between(200, 299)).select(
                "capture_id", tokens
            )
        )
        .select(
            "capture_id", F.round(vector_to_array("probability")[1], 6).alias("score")
        )
        .dropDuplicates(["capture_id"])
        .withColumn("predicted", F.col("score") >= 0.5)
    )


def learn_listing_detector(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each probe response is a real job listing, not a keyword-check false positive."""
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    labels = spark.read.schema(CAPTURE_LABELS_SCHEMA).parquet(
        f"{data_dir}/capture_labels.parquet"
    )
    probes = captures.filter(F.col("kind") == "probe")
    return _train_and_score(
        probes, labels, output_dir or new_temp_path(spark, "listing-detector")
    )


def learn_placeholder_detector(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each detail response is a real posting, not a soft 404 for a removed job."""
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    labels = spark.read.schema(CAPTURE_LABELS_SCHEMA).parquet(
        f"{data_dir}/capture_labels.parquet"
    )
    details = captures.filter(F.col("kind") == "detail")
    return _train_and_score(
        details, labels, output_dir or new_temp_path(spark, "placeholder-detector")
    )
