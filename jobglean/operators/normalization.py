"""Normalize site-specific postings to the canonical job schema, and profile the quality of the mapping.

Normalization has two stages, neither of which shuffles. ``extract_fields`` produces *staging records*, which are enough
to identify a job. ``finish_jobs`` does the more expensive description cleaning and date parsing, so pipelines that
deduplicate call it after deduplication.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobglean.functions import json_values
from jobglean.functions.text import (
    SCHEME,
    SPACE,
    IRREGULAR_SPACE,
    WHITE_SPACE,
    readable_text,
)
from jobglean.schemas import (
    JOB_ARCHIVE_SCHEMA,
    JOB_FIELDS,
    PAGES_SCHEMA,
    RAW_POSTINGS_SCHEMA,
)
from jobglean.sources.folders import ensure_checkpoint_dir

# Known aliases of each canonical field, in priority order.
FIELD_ALIASES = {
    "job_id": (
        "id",
        "jobId",
        "job_id",
        "requisitionId",
        "requisition_id",
        "positionId",
        "position_id",
        "jobNumber",
        "job_number",
    ),
    "title": (
        "title",
        "jobTitle",
        "job_title",
        "name",
        "position",
        "positionTitle",
        "position_title",
    ),
    "location": (
        "location",
        "city",
        "cityState",
        "city_state",
        "address",
        "workLocation",
        "work_location",
        "officeLocation",
        "office_location",
    ),
    "apply_url": (
        "application_url",
        "applyUrl",
        "apply_url",
        "applicationUrl",
        "url",
        "jobUrl",
        "job_url",
        "link",
        "href",
    ),
    "description_html": (
        "full_description",
        "description",
        "fullDescription",
        "jobDescription",
        "job_description",
        "details",
        "content",
        "body",
        "text",
    ),
    "date_posted": (
        "datePosted",
        "date_posted",
        "postedDate",
        "posted_date",
        "createdDate",
        "created_date",
        "publishDate",
        "publish_date",
        "posted",
        "created",
        "date",
    ),
}
# URL keys used to infer a posting's source site, in priority order.
SITE_URL_KEYS = ("url", "jobUrl", "apply_url", "application_url", "source_site")

POSTING_KEYS = (
    *(key for keys in FIELD_ALIASES.values() for key in keys),
    *SITE_URL_KEYS,
)
DATE_KEYS = FIELD_ALIASES["date_posted"]
STAGING_COLUMNS = (
    "source_site",
    "job_id",
    "title",
    "location",
    "apply_url",
    "description_html",
    "date_text",
    "fetched_at",
)
# Maps each canonical field to the staging column that holds its raw text.
STAGING_FIELDS = {field: field for field in FIELD_ALIASES} | {
    "date_posted": "date_text"
}


# ---------------------------------------------------------------------------------------------------------------------
# Job normalization
# ---------------------------------------------------------------------------------------------------------------------


def extract_field_value(posting: Column, field: str) -> Column:
    """Return the trimmed text of the field's first non-null alias, even if it is an empty string."""
    value = F.coalesce(*(posting[key] for key in FIELD_ALIASES[field]))
    return F.btrim(json_values.as_text(value), F.lit(WHITE_SPACE))


def get_canonical_field(key_name: Column) -> Column:
    """Return the canonical field name for a key, or null if the key is not a known alias."""
    return F.coalesce(
        *(F.when(key_name.isin(*keys), field) for field, keys in FIELD_ALIASES.items())
    )


def _infer_site(posting: Column) -> Column:
    """Return the first origin (scheme and authority) in the posting's URLs as ``struct<site, from_key>``, or null."""

    def extract_origin(url: Column, key: Column) -> Column:
        scheme = F.when(url.startswith("//"), "https").otherwise(
            F.lower(F.substring_index(url, ":", 1))
        )
        site = F.concat(scheme, F.lit(":"), F.regexp_extract(url, r"//[^/?#]+", 0))
        return F.when(
            url.rlike(rf"\A(?:{SCHEME}:)?//[^/?#]"),
            F.struct(site.alias("site"), key.alias("from_key")),
        )

    urls = json_values.get_string_values(posting, SITE_URL_KEYS)
    return F.get(
        F.array_compact(F.zip_with(urls, F.lit(list(SITE_URL_KEYS)), extract_origin)), 0
    )


def extract_fields(postings: DataFrame) -> DataFrame:
    """Add the staging columns to rows with ``site_url`` and ``posting`` (the parsed ``POSTING_KEYS`` members).

    The source site is ``site_url``, falling back to the origin of a URL in the posting.
    """
    posting = F.col("posting")
    site_url = F.col("site_url")
    source_site = F.coalesce(
        F.when(site_url != "", site_url), _infer_site(posting)["site"], F.lit("")
    )
    # Use an array so that all six fields share one copy of the large text conversion expression.
    values = F.array(
        *(
            F.coalesce(*(posting[key] for key in keys))
            for keys in FIELD_ALIASES.values()
        )
    )
    texts = F.transform(
        values, lambda value: F.btrim(json_values.as_text(value), F.lit(WHITE_SPACE))
    )
    return (
        postings.withColumns({"source_site": source_site, "field_texts": texts})
        .withColumns(
            {
                name: F.col("field_texts")[index]
                for index, name in enumerate(STAGING_FIELDS.values())
            }
        )
        .drop("field_texts")
    )


def finish_jobs(drafts: DataFrame) -> DataFrame:
    """Add ``description_text`` and ``date_posted`` to staging records. Unparseable dates become null."""
    return with_date_posted(drafts).withColumn(
        "description_text", readable_text(F.col("description_html"))
    )


def normalize_jobs(postings: DataFrame, source_site: str | None = None) -> DataFrame:
    """Replace the JSON ``payload`` column with the eight job fields, dropping rows where it is not a JSON object.

    The site is ``source_site``, falling back to the ``site_url`` column, then to the origin of a URL in the posting.
    Relative dates resolve against ``fetched_at``, or the current time if that column is absent. Other columns pass
    through.
    """
    defaults = {
        "site_url": F.lit(None).cast("string"),
        "fetched_at": F.current_timestamp(),
    }
    passthrough_df = postings.drop("payload", *JOB_FIELDS)
    metadata_cols = {
        name: F.col(name) if name in postings.columns else default
        for name, default in defaults.items()
    }
    return (
        postings.select(
            F.struct(*(F.col(f"`{name}`") for name in passthrough_df.columns)).alias(
                "others"
            ),
            (F.lit(source_site) if source_site else metadata_cols["site_url"]).alias(
                "site_url"
            ),
            metadata_cols["fetched_at"].alias("fetched_at"),
            F.explode(json_values.parse_members(F.col("payload"), POSTING_KEYS)).alias(
                "posting"
            ),
        )
        .transform(extract_fields)
        .transform(finish_jobs)
        .select("others.*", *JOB_FIELDS)
    )


def normalize_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every JSON object payload to the canonical eight-field job record."""
    raw_df = spark.read.schema(RAW_POSTINGS_SCHEMA).parquet(
        f"{data_dir}/raw_postings.parquet"
    )
    return normalize_jobs(raw_df).select("posting_id", *JOB_FIELDS)


def infer_source_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each posting's source site from its URLs, defaulting to an empty string."""
    raw_df = spark.read.schema(RAW_POSTINGS_SCHEMA).parquet(
        f"{data_dir}/raw_postings.parquet"
    )
    return (
        raw_df.withColumn(
            "posting",
            F.explode(json_values.parse_members(F.col("payload"), SITE_URL_KEYS)),
        )
        .withColumn("found", _infer_site(F.col("posting")))
        .select(
            "posting_id",
            F.coalesce("found.site", F.lit("")).alias("site"),
            "found.from_key",
        )
    )


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert archived job descriptions from HTML to plain text."""
    archive_df = spark.read.schema(JOB_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/job_archive.parquet"
    )
    description_text = readable_text(F.col("description_html"))
    return archive_df.select("archive_id", description_text.alias("description_text"))


def strip_html_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean full pages with the fallback for unparseable markup, which only strips tags and collapses whitespace."""
    pages_df = spark.read.schema(PAGES_SCHEMA).parquet(f"{data_dir}/pages.parquet")
    # The second alternative preserves an unclosed trailing tag in one match; retrying at each "<" would be quadratic.
    stripped_text = F.regexp_replace(
        F.coalesce("html", F.lit("")), r"<(?>[^>]+)>|(<[^>]++\z)", "$1"
    )
    plain_text = F.trim(F.regexp_replace(stripped_text, IRREGULAR_SPACE, " "))
    return pages_df.select("page_id", plain_text.alias("plain_text"))


STRIPPED_PAGES_SQL = f"""
    SELECT page_id,
           trim(regexp_replace(regexp_replace(coalesce(html, ''), '<[^>]+>', '', 'g'), '{SPACE}+', ' ', 'g'))
               AS plain_text
    FROM pages
"""


# ---------------------------------------------------------------------------------------------------------------------
# Date parsing
#
# All results are UTC, regardless of the session time zone. A regex selects the matching format and rewrites the text as
# year-month-day; trying a parser per format would throw and catch an exception inside Spark for every mismatch.
# ---------------------------------------------------------------------------------------------------------------------

SECONDS_PER_DAY = 86_400
_EPOCH = datetime.date(1970, 1, 1)
_FIRST_DAY = (datetime.date.min - _EPOCH).days
_LAST_DAY = (datetime.date.max - _EPOCH).days

_MONTHS = "january february march april may june july august september october november december".split()
_MONTH_NAME_PATTERN = "|".join(f"{name}|{name[:3]}" for name in _MONTHS)
_TIME_PATTERN = r"(?:2[0-3]|[01]?\d):[0-5]?\d:[0-5]?\d"

# Date patterns in priority order, matched against lowercase text. Month-first takes precedence over day-first.
_DAY_FIRST_PATTERN = r"(?<d>\d\d?)/(?<m>\d\d?)/(?<y>\d{4})"
_NUMERIC_DATE_PATTERNS = (
    rf"(?<y>\d{{4}})-(?<m>\d\d?)-(?<d>\d\d?)(?:t{_TIME_PATTERN}(?:\.\d{{1,6}})?z?| {_TIME_PATTERN})?",
    r"(?<m>1[0-2]|0?\d)/(?<d>\d\d?)/(?<y>\d{4})",
    _DAY_FIRST_PATTERN,
    r"(?<d>\d\d?)-(?<m>\d\d?)-(?<y>\d{4})",
    r"(?<y>\d{4})/(?<m>\d\d?)/(?<d>\d\d?)",
)
_MONTH_NAME_DATE_PATTERN = rf"\A(?:(?:{_MONTH_NAME_PATTERN}) \d\d?,|\d\d? (?:{_MONTH_NAME_PATTERN})) (?!0000)\d{{4}}\z"
_EXTENDED_DATE_PATTERNS = (
    r"(?<y>\d{4})(?<m>\d\d)(?<d>\d\d)",
    r"(?<d>\d\d)\.(?<m>\d\d)\.(?<y>\d{4})",
)
_OFFSET_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dt(?:2[0-3]|[01]\d):[0-5]\d:[0-5]\d[+-](?:2[0-3]|[01]\d):[0-5]\d\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?\z"

# Days per unit in relative dates such as "3 weeks ago".
_UNIT_DAYS = {"day": 1, "week": 7, "month": 30, "year": 365}
_RELATIVE_DATE_PATTERN = r"\A(\d+) ?({})s? ?ago".format("|".join(_UNIT_DAYS))
# Matches the start of every string that the standard rules can parse.
_DATE_PREFIX_PATTERN = rf"(?iU)\A\s*+(?:[\d+.-]|(?:{_MONTH_NAME_PATTERN})\s)"


def _date_from_epoch_days(days: Column) -> Column:
    """Convert days since 1970-01-01 to a date, or null outside the years 1 to 9999."""
    return F.when(
        (days >= _FIRST_DAY) & (days < _LAST_DAY + 1),
        F.date_from_unix_date(F.floor(days).cast("int")),
    )


def _parse_date_with_patterns(text: Column, patterns: Sequence[str]) -> Column:
    """Parse text with the first pattern that fully matches. Return null if none does or the date is invalid."""
    anchored = [rf"\A{pattern}\z" for pattern in patterns]
    candidates = (
        F.when(text.rlike(regex), F.regexp_replace(text, regex, "${y}-${m}-${d}"))
        for regex in anchored
    )
    return F.regexp_replace(F.coalesce(*candidates), r"\A0000-.*", "").try_cast("date")


def _parse_standard_date(text: Column) -> Column:
    """Parse lowercase, single-spaced text as a formatted date, epoch seconds or a relative date like "3 weeks ago".

    Relative dates resolve against the row's ``fetched_at``, so reruns are deterministic.
    """
    month = F.find_in_set(
        F.regexp_extract(text, "[a-z]{3}", 0),
        F.lit(",".join(name[:3] for name in _MONTHS)),
    )
    ymd_text = F.concat_ws(
        "-",
        F.substring(text, -4, 4),
        month.cast("string"),
        F.regexp_extract(text, r"\d+", 0),
    )

    unit_days = F.create_map(
        *(F.lit(item) for pair in _UNIT_DAYS.items() for item in pair)
    )
    amount = F.regexp_extract(text, _RELATIVE_DATE_PATTERN, 1)
    unit = F.regexp_extract(text, _RELATIVE_DATE_PATTERN, 2)
    fetch_day = F.floor(F.unix_seconds("fetched_at") / SECONDS_PER_DAY)
    return (
        F.when(
            text.rlike(_DECIMAL_PATTERN),
            _date_from_epoch_days(text.try_cast("double") / SECONDS_PER_DAY),
        )
        .when(
            text.rlike(_RELATIVE_DATE_PATTERN),
            _date_from_epoch_days(
                fetch_day - amount.try_cast("double") * unit_days[unit]
            ),
        )
        .when(text.rlike(_MONTH_NAME_DATE_PATTERN), ymd_text.try_cast("date"))
        .otherwise(_parse_date_with_patterns(text, _NUMERIC_DATE_PATTERNS))
    )


def may_be_date(text: Column) -> Column:
    """Check whether text starts like a date. False only for text that ``with_date_posted`` cannot parse."""
    return text.rlike(_DATE_PREFIX_PATTERN)


def with_date_posted(rows: DataFrame) -> DataFrame:
    """Normalize ``date_text`` into ``date_phrase`` and parse it into ``date_posted`` using the standard rules."""
    normalized = F.lower(F.trim(F.regexp_replace("date_text", IRREGULAR_SPACE, " ")))
    return rows.withColumn("date_phrase", normalized).withColumn(
        "date_posted", _parse_standard_date(F.col("date_phrase"))
    )


def parse_posted_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's raw and parsed date, and the rule that matched: format, epoch or relative."""
    raw_df = spark.read.schema(RAW_POSTINGS_SCHEMA).parquet(
        f"{data_dir}/raw_postings.parquet"
    )
    rule = (
        F.when(F.col("date_posted").isNull(), None)
        .when(F.col("date_phrase").rlike(_DECIMAL_PATTERN), "epoch")
        .when(F.col("date_phrase").rlike(_RELATIVE_DATE_PATTERN), "relative")
        .otherwise("format")
    )
    return (
        raw_df.withColumn(
            "posting", F.explode(json_values.parse_members(F.col("payload"), DATE_KEYS))
        )
        .withColumn("date_text", extract_field_value(F.col("posting"), "date_posted"))
        .transform(with_date_posted)
        .select("posting_id", "date_text", rule.alias("rule"), "date_posted")
    )


def parse_posted_dates_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse posting dates, including formats the standard rules miss or misparse, and flag results that changed.

    The extended formats take precedence: timestamps with a UTC offset, epoch milliseconds, "today" and "yesterday",
    any standard date prefixed with "posted", ``YYYYMMDD`` and ``DD.MM.YYYY``.
    """
    raw_df = spark.read.schema(RAW_POSTINGS_SCHEMA).parquet(
        f"{data_dir}/raw_postings.parquet"
    )

    text = F.lower("date_text")
    fetch_day = F.floor(F.unix_seconds("fetched_at") / SECONDS_PER_DAY)
    local_seconds = F.unix_seconds(
        F.concat(F.upper(F.substring(text, 1, 19)), F.lit("Z")).try_cast("timestamp")
    )
    offset = (
        F.substring(text, 21, 2).try_cast("int") * 3600
        + F.substring(text, 24, 2).try_cast("int") * 60
    )
    utc_seconds = local_seconds - F.when(text.contains("+"), offset).otherwise(-offset)
    extended_date = (
        F.when(
            text.rlike(_OFFSET_TIMESTAMP_PATTERN),
            _date_from_epoch_days(utc_seconds / SECONDS_PER_DAY),
        )
        .when(
            text.rlike(r"\A\d{13}\z"),
            _date_from_epoch_days(text.try_cast("bigint") / (1000 * SECONDS_PER_DAY)),
        )
        .when(text == "today", _date_from_epoch_days(fetch_day))
        .when(text == "yesterday", _date_from_epoch_days(fetch_day - 1))
        .when(text.startswith("posted "), _parse_standard_date(F.col("after_posted")))
        .otherwise(_parse_date_with_patterns(text, _EXTENDED_DATE_PATTERNS))
    )
    return (
        raw_df.withColumn(
            "posting", F.explode(json_values.parse_members(F.col("payload"), DATE_KEYS))
        )
        .withColumn("date_text", extract_field_value(F.col("posting"), "date_posted"))
        .transform(with_date_posted)
        .withColumnRenamed("date_posted", "standard")
        .withColumn("after_posted", F.substr("date_phrase", F.lit(len("posted ") + 1)))
        .withColumn("date_posted", F.coalesce(extended_date, "standard"))
        .select(
            "posting_id",
            "date_posted",
            (~F.col("date_posted").eqNullSafe(F.col("standard"))).alias("changed"),
        )
    )


def _infer_date_orders(dated: DataFrame) -> DataFrame:
    """Infer each site's day/month order from slash-separated ``date_text`` values, and count misparsed dates."""
    slash_pattern = rf"\A{_DAY_FIRST_PATTERN}\z"
    first, second = (
        F.regexp_extract("date_text", slash_pattern, group).try_cast("int")
        for group in (1, 2)
    )
    day_first = F.col("day_first")
    month_first = F.col("month_first")
    date_order = F.when(day_first > month_first, "day_first").when(
        day_first < month_first, "month_first"
    )
    return (
        dated.filter(
            (F.col("site_url") != "") & F.col("date_text").rlike(slash_pattern)
        )
        .groupBy("site_url")
        .agg(
            F.count_if(first.between(13, 31) & second.between(1, 12)).alias(
                "day_first"
            ),
            F.count_if(second.between(13, 31) & first.between(1, 12)).alias(
                "month_first"
            ),
            F.count_if(
                first.between(1, 12) & second.between(1, 12) & (first != second)
            ).alias("ambiguous"),
        )
        .withColumn("date_order", date_order.otherwise("unknown"))
        .withColumn(
            "misread", F.when(day_first > month_first, F.col("ambiguous")).otherwise(0)
        )
    )


def site_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's date order to identify day-first sites, whose ambiguous dates are misparsed as month-first."""
    raw_df = spark.read.schema(RAW_POSTINGS_SCHEMA).parquet(
        f"{data_dir}/raw_postings.parquet"
    )
    return (
        raw_df.withColumn(
            "posting", F.explode(json_values.parse_members(F.col("payload"), DATE_KEYS))
        )
        .withColumn("date_text", extract_field_value(F.col("posting"), "date_posted"))
        .transform(_infer_date_orders)
    )


def parse_posted_dates_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse posting dates, treating slash-separated dates as day-first for sites inferred to use that order."""
    ensure_checkpoint_dir(spark)
    raw_df = spark.read.schema(RAW_POSTINGS_SCHEMA).parquet(
        f"{data_dir}/raw_postings.parquet"
    )
    dates_df = (
        raw_df.withColumn(
            "posting", F.explode(json_values.parse_members(F.col("payload"), DATE_KEYS))
        )
        .select(
            "posting_id",
            "site_url",
            "fetched_at",
            extract_field_value(F.col("posting"), "date_posted").alias("date_text"),
        )
        .checkpoint()
    )
    is_day_first = F.col("date_order") == "day_first"
    day_first_sites_df = (
        _infer_date_orders(dates_df)
        .filter(is_day_first)
        .select("site_url", "date_order")
    )
    day_first_date = F.when(
        is_day_first,
        _parse_date_with_patterns(F.col("date_text"), [_DAY_FIRST_PATTERN]),
    )
    # Rebalance the lookup so that adaptive query execution can split the skewed partition of a very large site.
    return (
        dates_df.join(day_first_sites_df.hint("rebalance"), "site_url", "left")
        .transform(with_date_posted)
        .withColumnRenamed("date_posted", "standard")
        .withColumn("date_posted", F.coalesce(day_first_date, "standard"))
        .select(
            "posting_id",
            "date_posted",
            (~F.col("date_posted").eqNullSafe(F.col("standard"))).alias("corrected"),
        )
    )


# ---------------------------------------------------------------------------------------------------------------------
# Source data profiling
# ---------------------------------------------------------------------------------------------------------------------


def alias_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per site and field, how often each alias supplies the value and how often it shadows a later alias."""
    raw_df = spark.read.schema(RAW_POSTINGS_SCHEMA).parquet(
        f"{data_dir}/raw_postings.parquet"
    )
    posting = F.col("posting")
    present_aliases = [
        F.struct(
            F.lit(field).alias("field"),
            F.array_compact(
                F.array(*(F.when(posting[key].isNotNull(), key) for key in keys))
            ).alias("present"),
        )
        for field, keys in FIELD_ALIASES.items()
    ]
    return (
        raw_df.withColumn(
            "posting",
            F.explode(json_values.parse_members(F.col("payload"), POSTING_KEYS)),
        )
        .select(
            F.coalesce("site_url", F.lit("")).alias("site_url"),
            F.inline(F.array(*present_aliases)),
        )
        .filter(F.size("present") > 0)
        .groupBy("site_url", "field", F.col("present")[0].alias("spelling"))
        .agg(
            F.count("*").alias("postings"),
            F.count_if(F.size("present") > 1).alias("shadowing"),
        )
    )


def posting_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings and sites per key and value type, and report the key's canonical field, if any."""
    raw_df = spark.read.schema(RAW_POSTINGS_SCHEMA).parquet(
        f"{data_dir}/raw_postings.parquet"
    )
    return (
        raw_df.withColumn(
            "members", F.explode(json_values.parse_object(F.col("payload")))
        )
        .select("site_url", F.explode("members").alias("key_name", "value"))
        .groupBy("key_name", json_values.type_name(F.col("value")).alias("value_type"))
        .agg(
            F.count("*").alias("postings"),
            F.count_distinct(F.nullif("site_url", F.lit(""))).alias("sites"),
        )
        .select(
            "key_name",
            "value_type",
            get_canonical_field(F.col("key_name")).alias("field"),
            "postings",
            "sites",
        )
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per site, how many normalized postings populate each field and the fraction that populate all fields."""
    populated_flags = {
        "with_job_id": F.col("job_id") != "",
        "with_title": F.col("title") != "",
        "with_location": F.col("location") != "",
        "with_apply_url": F.col("apply_url") != "",
        "with_description": F.col("description_text") != "",
        "with_date": F.col("date_posted").isNotNull(),
    }
    is_complete = sum(F.col(flag).cast("int") for flag in populated_flags) == len(
        populated_flags
    )
    return (
        normalize_postings(spark, data_dir)
        .withColumns(populated_flags)
        .groupBy("source_site")
        .agg(
            F.count("*").alias("postings"),
            *(F.count_if(flag).alias(flag) for flag in populated_flags),
            (F.count_if(is_complete) / F.count("*")).alias("complete_share"),
        )
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect keys present in a majority of a site's postings in one batch but not its previous batch, or vice versa."""
    ensure_checkpoint_dir(spark)
    raw_df = spark.read.schema(RAW_POSTINGS_SCHEMA).parquet(
        f"{data_dir}/raw_postings.parquet"
    )

    # Each posting also emits a null sentinel key, whose count gives the number of postings.
    key_counts_df = (
        raw_df.filter(F.col("site_url") != "")
        .withColumn("members", F.explode(json_values.parse_object(F.col("payload"))))
        .withColumn(
            "key_name",
            F.explode(
                F.array_append(F.map_keys("members"), F.lit(None).cast("string"))
            ),
        )
        .groupBy("site_url", "batch_no", "key_name")
        .count()
        .checkpoint()
    )
    batch_window = Window.partitionBy("site_url").orderBy("batch_no")
    batches_df = key_counts_df.filter(F.col("key_name").isNull()).select(
        "site_url",
        "batch_no",
        F.col("count").alias("postings"),
        F.lag("batch_no").over(batch_window).alias("previous_batch"),
        F.lead("batch_no").over(batch_window).alias("next_batch"),
    )
    majority_keys_df = (
        key_counts_df.filter(F.col("key_name").isNotNull())
        .join(batches_df, ["site_url", "batch_no"])
        .filter(2 * F.col("count") > F.col("postings"))
    )

    # Each majority key emits +1 (added) for its batch and -1 (removed) for the next, so unchanged keys sum to zero.
    added_delta = F.struct("batch_no", "previous_batch", F.lit(1).alias("claim"))
    removed_delta = F.struct(
        F.col("next_batch").alias("batch_no"),
        F.col("batch_no").alias("previous_batch"),
        F.lit(-1).alias("claim"),
    )
    return (
        majority_keys_df.select(
            "site_url", "key_name", F.inline(F.array(added_delta, removed_delta))
        )
        .dropna(subset=["batch_no", "previous_batch"])
        .groupBy("site_url", "batch_no", "key_name", "previous_batch")
        .agg(
            F.when(F.sum("claim") > 0, "added")
            .when(F.sum("claim") < 0, "removed")
            .alias("change")
        )
        .filter(F.col("change").isNotNull())
    )
