"""Discover the job search endpoint of each site in the site list.

Every listed site gets a *plan* of six probes, ordered by the hints in its home page scripts. Joining the plan to the
captured responses gives the site's *probe results*, which are aggregated to detect endpoints, select the next probe
and compute template statistics.

A request may have been sent several times; its first capture with a 2xx status is used as its response. Bodies are
reduced to hints or profiles in the scan stage, before any shuffle.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobglean.functions import json_values
from jobglean.functions.text import HTTP_URL, MARKUP, OUTER_SPACE, SCHEME, WHITE_SPACE
from jobglean.operators.monitoring import ENTRY_ORDER, filter_valid_entries
from jobglean.operators.partitioning import with_global_row_number
from jobglean.schemas import (
    CAPTURES_SCHEMA,
    CAPTURE_KINDS,
    SITE_LINES_SCHEMA,
    STATS_LOG_SCHEMA,
)
from jobglean.sources.folders import (
    list_committed_versions,
    new_temp_path,
    next_version,
)

# ---------------------------------------------------------------------------------------------------------------------
# Site list parsing
# ---------------------------------------------------------------------------------------------------------------------


def read_site_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 text file by input split into ``(line_no, line)`` rows. A missing file yields no rows."""
    try:
        text = spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SITE_LINES_SCHEMA)
    lines = text.select(
        F.col("value").alias("line"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("read_order"),
    )
    return with_global_row_number(
        lines, "line_no", ["file_path", "file_block_start", "read_order"]
    ).select("line_no", "line")


def site_entries(lines: DataFrame) -> DataFrame:
    """Return ``(line_no, site_url, is_address)`` for each trimmed line, skipping blanks and ``#`` comments."""
    site_url = F.col("site_url")
    return (
        lines.select("line_no", F.btrim("line", F.lit(WHITE_SPACE)).alias("site_url"))
        .filter((site_url != "") & ~site_url.startswith("#"))
        .withColumn("is_address", site_url.rlike(HTTP_URL))
    )


def parse_site_list(lines: DataFrame, require_scheme: bool = True) -> DataFrame:
    """Return ``(site_ord, site_url)`` for each site entry, numbered from 1. Duplicates are preserved.

    Set ``require_scheme=False`` to accept entries that do not start with ``http://`` or ``https://``.
    """
    entries = site_entries(lines)
    if require_scheme:
        entries = entries.filter(F.col("is_address"))
    return with_global_row_number(entries, "site_ord", ["line_no"]).select(
        "site_ord", "site_url"
    )


def load_site_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sites to crawl, numbered in list order."""
    return parse_site_list(
        spark.read.schema(SITE_LINES_SCHEMA).parquet(f"{data_dir}/site_lines.parquet")
    )


LISTED_SITES_SQL = f"""
    SELECT row_number() OVER (ORDER BY line_no) AS site_ord, site_url
    FROM (SELECT line_no, regexp_replace(line, '{OUTER_SPACE}', '', 'g') AS site_url FROM site_lines)
    WHERE regexp_matches(site_url, '^https?://')
"""


def rejected_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank site list lines that are neither comments nor HTTP URLs, for manual correction."""
    lines = spark.read.schema(SITE_LINES_SCHEMA).parquet(
        f"{data_dir}/site_lines.parquet"
    )
    return (
        site_entries(lines)
        .filter(~F.col("is_address"))
        .select("line_no", F.col("site_url").alias("line"))
    )


REJECTED_LINES_SQL = f"""
    SELECT *
    FROM (SELECT line_no, regexp_replace(line, '{OUTER_SPACE}', '', 'g') AS line FROM site_lines)
    WHERE NOT regexp_matches(line, '^(https?://|#|$)')
"""


def site_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sites, ignoring case, scheme and trailing slashes, and report which URL variant to keep."""
    lines = spark.read.schema(SITE_LINES_SCHEMA).parquet(
        f"{data_dir}/site_lines.parquet"
    )
    normalized_url = F.rtrim(
        F.regexp_replace(F.lower("site_url"), r"\Ahttps?://", ""), F.lit("/")
    )
    return (
        site_entries(lines)
        .filter(F.col("is_address"))
        .groupBy(normalized_url.alias("site"))
        .agg(
            F.count("*").alias("listings"),
            F.sort_array(F.collect_set("site_url")).alias("spellings"),
            F.min_by("site_url", "line_no").alias("keep_url"),
        )
        .filter(F.col("listings") > 1)
    )


SPELLING_GROUPS_SQL = f"""
    SELECT rtrim(regexp_replace(lower(site_url), '^https?://', ''), '/') AS site, count(*) AS listings,
           list_sort(list(DISTINCT site_url)) AS spellings, arg_min(site_url, site_ord) AS keep_url
    FROM ({LISTED_SITES_SQL})
    GROUP BY site
    HAVING listings > 1
"""


# ---------------------------------------------------------------------------------------------------------------------
# Response validation
# ---------------------------------------------------------------------------------------------------------------------


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each capture as usable JSON or HTML, or give the reason it is unusable.

    Probes need both a JSON content type and a JSON body. Lists only need a JSON body, since their endpoint is already
    known to be an API. Details that fail either check are treated as HTML.
    """
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    kind, document = F.col("kind"), F.col("document")
    succeeded = F.col("status").between(200, 299)
    has_json_content_type = F.lower("content_type").contains("application/json")
    expects_json = succeeded & (
        (kind == "list") | (kind.isin("probe", "detail") & has_json_content_type)
    )
    verdict = (
        F.when(F.col("status").isNull(), "no_response")
        .when(~succeeded, "http_error")
        .when(~kind.isin(CAPTURE_KINDS), "unknown_kind")
        .when(json_values.is_truthy(document), "json")
        .when(document.isNotNull(), "empty_json")
        .when(kind.isin("home", "detail"), "html")
        .when(expects_json, "bad_json")
        .otherwise("wrong_type")
    )
    return (
        captures.withColumn(
            "document",
            F.explode_outer(
                F.when(expects_json, json_values.parse_value(F.col("body")))
            ),
        )
        .select("capture_id", "kind", verdict.alias("verdict"))
        .distinct()
    )


# ---------------------------------------------------------------------------------------------------------------------
# Hint extraction from home page scripts
# ---------------------------------------------------------------------------------------------------------------------

# The vendor prefix in the name of the site software's config object, and the patterns for that name.
DEFAULT_VENDOR = "portal"
_CONFIG_NAMES = (
    r"window\.__{vendor}_config__",
    r"window\.{vendor}Config",
    r"var\s+{vendor}Config",
    r"const\s+{vendor}Config",
    r"{vendor}_config",
    r"{vendor}\.config",
)

# Endpoint and page size names to look for in JSON configs, in scripts with a non-JSON
# config, and in assignments anywhere in a script.
_JSON_ENDPOINT_KEYS = ("api", "apiUrl", "apiEndpoint", "baseUrl", "endpoint")
_JSON_SIZE_KEYS = ("pageSize", "page_size", "itemsPerPage", "limit")
_FALLBACK_ENDPOINT_NAMES = ("apiEndpoint", "apiUrl", "endpoint")
_LOOSE_ENDPOINT_NAMES = ("apiEndpoint", "apiUrl", "baseUrl", "endpoint")
_SIZE_NAMES = ("pageSize", "page_size", "itemsPerPage")
# A script can only yield hints if it contains one of these keywords. Every config name includes "config".
_HINT_WORDS = (
    "config",
    *(name.lower() for name in _LOOSE_ENDPOINT_NAMES + _SIZE_NAMES),
)

# Regex templates for string and number assignments; the placeholder takes the names to match.
_ASSIGNED_STRING = r"""(?i)(?:{})\s*[:=]\s*['"]([^'"]+)['"]"""
_ASSIGNED_NUMBER = r"(?i)(?:{})\s*[:=]\s*(\d+)"


def extract_configs(script: Column, vendor: str) -> Column:
    """Extract a script's config objects as ``array<struct<pattern_no, config, is_json, endpoints, page_size>>``.

    If a config is JavaScript rather than JSON, fall back to a regex search of the whole script.
    """
    fallback_endpoints = F.regexp_extract_all(
        script, F.lit(_ASSIGNED_STRING.format("|".join(_FALLBACK_ENDPOINT_NAMES))), 1
    )
    fallback_size = F.regexp_extract(
        script, _ASSIGNED_NUMBER.format("|".join(_SIZE_NAMES)), 1
    )

    def parse_config(config: Column, index: Column) -> Column:
        members = F.get(
            json_values.parse_members(config, _JSON_ENDPOINT_KEYS + _JSON_SIZE_KEYS), 0
        )
        return F.when(
            config != "",
            F.struct(
                index.alias("index"), config.alias("config"), members.alias("members")
            ),
        )

    def normalize_size(value: Column) -> Column:
        trimmed = F.btrim(json_values.as_text(value), F.lit(WHITE_SPACE))
        return (
            F.when(value == "true", "1").when(value == "false", "0").otherwise(trimmed)
        )

    def build_config_struct(parsed: Column) -> Column:
        members = parsed["members"]
        is_json = members.isNotNull()
        endpoints = F.array_compact(
            json_values.get_string_values(members, _JSON_ENDPOINT_KEYS)
        )
        sizes = F.transform(
            F.array(*(members[key] for key in _JSON_SIZE_KEYS)), normalize_size
        )
        last_size = F.try_element_at(
            F.filter(sizes, lambda text: text.rlike(r"\A[+-]?\d+\z")), F.lit(-1)
        )
        return F.struct(
            (parsed["index"] + 1).alias("pattern_no"),
            parsed["config"].alias("config"),
            is_json.alias("is_json"),
            F.when(is_json, endpoints).otherwise(fallback_endpoints).alias("endpoints"),
            F.when(is_json, last_size)
            .otherwise(fallback_size)
            .try_cast("bigint")
            .alias("page_size"),
        )

    names = (name.format(vendor=re.escape(vendor)) for name in _CONFIG_NAMES)
    matches = F.array(
        *(
            F.regexp_extract(script, rf"(?i){name}\s*=\s*(\{{[^;]+\}})", 1)
            for name in names
        )
    )
    return F.transform(
        F.array_compact(F.transform(matches, parse_config)), build_config_struct
    )


def _extract_loose_hints(script: Column) -> Column:
    """Extract assignments anywhere in a script as ``array<struct<endpoints, page_size>>`` (one element, or empty)."""
    endpoints = F.concat(
        *(
            F.regexp_extract_all(script, F.lit(_ASSIGNED_STRING.format(name)), 1)
            for name in _LOOSE_ENDPOINT_NAMES
        )
    )
    sizes = F.array(
        *(
            F.regexp_extract(script, _ASSIGNED_NUMBER.format(name), 1)
            for name in _SIZE_NAMES
        )
    )
    last_size = F.try_element_at(F.array_remove(sizes, ""), F.lit(-1))
    hints = F.array(F.struct(endpoints.alias("endpoints"), last_size.alias("size")))
    return F.transform(
        F.filter(
            hints,
            lambda hint: (F.size(hint["endpoints"]) > 0) | hint["size"].isNotNull(),
        ),
        lambda hint: F.struct(
            hint["endpoints"].alias("endpoints"),
            hint["size"].try_cast("bigint").alias("page_size"),
        ),
    )


def _home_page_scripts(captures: DataFrame) -> DataFrame:
    """Return successful home page captures with ``scripts``, the non-empty script bodies outside HTML comments."""
    home_pages = captures.filter(
        (F.col("kind") == "home") & F.col("status").between(200, 299)
    )
    return home_pages.withColumn(
        "scripts", F.array_remove(F.regexp_extract_all("body", F.lit(MARKUP), 1), "")
    )


def inline_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the inline scripts from each site's home page, numbered in document order."""
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    return (
        _home_page_scripts(captures)
        .groupBy("site_url")
        .agg(F.min_by("scripts", F.struct("seq", "capture_id")).alias("scripts"))
        .select("site_url", F.posexplode("scripts").alias("index", "script"))
        .select("site_url", (F.col("index") + 1).alias("script_no"), "script")
    )


def script_configs(
    spark: SparkSession, data_dir: str, vendor: str = DEFAULT_VENDOR
) -> DataFrame:
    """Extract the config objects from home page scripts, with their endpoints and page size."""
    configs = extract_configs(F.col("script"), vendor)
    return inline_scripts(spark, data_dir).select(
        "site_url", "script_no", F.inline(configs)
    )


def script_loose_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the endpoints and page size assigned anywhere in each home page script, skipping scripts with neither."""
    return inline_scripts(spark, data_dir).select(
        "site_url", "script_no", F.inline(_extract_loose_hints(F.col("script")))
    )


def _merge_hints(captures: DataFrame, vendor: str) -> DataFrame:
    """Merge hints in script order into ``(site_url, endpoints, page_size)``, omitting sites without hints.

    A JSON config is authoritative and overrides earlier hints; all other hints are merged into them.
    """

    def tag_hint(hint: Column, authoritative: Column) -> Column:
        endpoints = hint["endpoints"].alias("endpoints")
        page_size = hint["page_size"].alias("page_size")
        return F.struct(authoritative.alias("authoritative"), endpoints, page_size)

    def has_hint_keyword(script: Column) -> Column:
        return F.exists(
            F.array(F.lower(script)),
            lambda text: reduce(or_, map(text.contains, _HINT_WORDS)),
        )

    def extract_hints(script: Column) -> Column:
        return F.concat(
            F.transform(
                extract_configs(script, vendor),
                lambda config: tag_hint(config, config["is_json"]),
            ),
            F.transform(
                _extract_loose_hints(script), lambda hint: tag_hint(hint, F.lit(False))
            ),
        )

    def merge_hint(acc: Column, hint: Column) -> Column:
        overwrite = acc.isNull() | (
            hint["authoritative"] & (F.size(hint["endpoints"]) > 0)
        )
        endpoints = F.when(overwrite, hint["endpoints"]).otherwise(
            F.concat(acc["endpoints"], hint["endpoints"])
        )
        page_size = F.coalesce(
            hint["page_size"], F.when(~hint["authoritative"], acc["page_size"])
        )
        return F.struct(endpoints.alias("endpoints"), page_size.alias("page_size"))

    initial_value = F.lit(None).cast(
        "struct<endpoints: array<string>, page_size: bigint>"
    )
    hints = F.flatten(F.transform(F.filter("scripts", has_hint_keyword), extract_hints))
    return (
        _home_page_scripts(captures)
        .withColumn("hints", F.aggregate(hints, initial_value, merge_hint))
        .groupBy("site_url")
        .agg(F.min_by("hints", F.struct("seq", "capture_id")).alias("hints"))
        .filter(F.col("hints").isNotNull())
        .select("site_url", "hints.*")
    )


def site_hints(
    spark: SparkSession, data_dir: str, vendor: str = DEFAULT_VENDOR
) -> DataFrame:
    """Merge each site's script hints into one ordered list of endpoints and one page size."""
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    return _merge_hints(captures, vendor)


# ---------------------------------------------------------------------------------------------------------------------
# Probe response profiling
# ---------------------------------------------------------------------------------------------------------------------

PAGE_BASED = "page_based"
OFFSET_BASED = "offset_based"
CURSOR_BASED = "cursor_based"
UNPAGED = "unknown"

# Key names that suggest a job listing, and the maximum nesting depth to search for them.
JOB_INDICATORS = (
    "jobId",
    "job_id",
    "id",
    "title",
    "jobTitle",
    "job_title",
    "description",
    "location",
    "department",
    "jobs",
    "requisitions",
    "positions",
    "results",
    "items",
    "data",
    "postings",
)
JOB_FIELD_DEPTH = 3

# Keywords that identify a pagination style, in order of precedence.
PAGINATION_WORDS = {
    PAGE_BASED: ("page",),
    OFFSET_BASED: ("offset", "limit"),
    CURSOR_BASED: ("cursor", "continuation"),
}
# Keys that hold the total result count, in order of preference.
TOTAL_KEYS = ("totalCount", "total_count", "total")


def _detect_pagination_style(lower_case_text: Column) -> Column:
    """Return the first pagination style with a keyword in the text. The text expression is evaluated only once."""

    def match_style(text: Column) -> Column:
        matches = (
            F.when(text.contains(word), style)
            for style, words in PAGINATION_WORDS.items()
            for word in words
        )
        return F.coalesce(*matches, F.lit(UNPAGED))

    return F.transform(F.array(lower_case_text), match_style)[0]


def _profile_probes(captures: DataFrame) -> DataFrame:
    """Profile each probe capture. ``page`` is null unless the response is a 2xx JSON object with a JSON content type.

    ``job_fields`` lists the keys with a job indicator as a substring (so "valid" matches "id"). A probe with at least
    one such key is ``accepted``.
    """
    page = F.col("page")
    expects_json = F.col("status").between(200, 299) & F.lower("content_type").contains(
        "application/json"
    )

    def has_indicator(key: Column) -> Column:
        return F.lower(key).rlike("|".join(JOB_INDICATORS).lower())

    def add_level(levels: Column, _: Column) -> Column:
        next_level = F.flatten(
            F.transform(F.element_at(levels, -1)["value"], json_values.entries_below)
        )
        return F.concat(levels, F.array(next_level))

    top_level = F.array(F.map_entries(page)).cast(
        "array<array<struct<key: string, value: string>>>"
    )
    keys_to_depth = F.flatten(
        F.aggregate(F.sequence(F.lit(1), F.lit(JOB_FIELD_DEPTH)), top_level, add_level)
    )["key"]
    job_fields = F.sort_array(F.filter(F.array_distinct(keys_to_depth), has_indicator))
    totals = F.filter(
        F.array(*(page[key] for key in TOTAL_KEYS)),
        lambda value: value.rlike(r"\A#?-?\d+\z"),
    )

    # Ignore values overridden by a duplicate key. Only deduplicate when the values could change the key-based style.
    key_style = _detect_pagination_style(F.lower(F.concat_ws(" ", F.map_keys(page))))
    raw_text_style = _detect_pagination_style(
        F.lower(F.concat_ws(" ", F.map_keys(page), F.map_values(page)))
    )
    can_skip_values = (key_style == PAGE_BASED) | (key_style == raw_text_style)
    values = F.transform(
        F.when(~can_skip_values, F.map_values(page)),
        lambda value: F.when(
            value.rlike(r"\A[\[{]"), json_values.deduplicate_keys(value)
        ).otherwise(value),
    )
    return (
        captures.filter(F.col("kind") == "probe")
        .withColumn(
            "page",
            F.explode_outer(
                F.when(expects_json, json_values.parse_object(F.col("body")))
            ),
        )
        .withColumn("all_text", F.lower(F.concat_ws(" ", F.map_keys(page), values)))
        .withColumns(
            {
                "schema_keys": F.map_keys(page),
                "job_fields": job_fields,
                # Most listings have a top-level indicator, which short-circuits the nested search.
                "accepted": page.isNotNull()
                & (
                    F.exists(F.map_keys(page), has_indicator) | (F.size(job_fields) > 0)
                ),
                "pagination_type": _detect_pagination_style(F.col("all_text")),
                "declared_total": F.ltrim(F.get(totals, 0), F.lit("#")).try_cast(
                    "bigint"
                ),
            }
        )
    )


def probe_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each JSON probe response's keys, its pagination style and whether it looks like a job listing."""
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    return (
        _profile_probes(captures)
        .filter(F.col("page").isNotNull())
        .select(
            "capture_id", "schema_keys", "job_fields", "accepted", "pagination_type"
        )
        .dropDuplicates(["capture_id"])
    )


def probe_heuristic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted probes that fail exact key matching or get a different pagination style from key names alone."""
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    indicators = [word.lower() for word in JOB_INDICATORS]
    return (
        _profile_probes(captures)
        .filter(F.col("accepted"))
        .select(
            "capture_id",
            "site_url",
            F.exists("job_fields", lambda key: F.lower(key).isin(indicators)).alias(
                "strict_accepted"
            ),
            "pagination_type",
            _detect_pagination_style(F.lower(F.array_join("schema_keys", " "))).alias(
                "strict_type"
            ),
        )
        .dropDuplicates(["capture_id"])
        .filter(
            ~F.col("strict_accepted")
            | (F.col("strict_type") != F.col("pagination_type"))
        )
    )


# ---------------------------------------------------------------------------------------------------------------------
# Endpoint detection
# ---------------------------------------------------------------------------------------------------------------------

# Common career site search endpoints, in default probe order.
TEMPLATES = (
    ("POST", "/services/JobSearch"),
    ("POST", "/careers/SearchJobs"),
    ("GET", "/api/jobs"),
    ("GET", "/api/v1/jobs"),
    ("POST", "/api/jobs/search"),
    ("GET", "/careers/api/jobs"),
)
PROBE_PAGE_SIZE = 10

_TEMPLATE_NUMBERS = list(range(1, len(TEMPLATES) + 1))
# Matches a site URL up to, but excluding, its path, query and fragment.
_SITE_ROOT = rf"\A(?:{SCHEME}://)?[^/?#]*"


def _plan_probes(
    sites: DataFrame, captures: DataFrame, inspect_scripts: bool, vendor: str
) -> DataFrame:
    """Plan six probes per distinct ``site_url``. Templates whose path matches a hint come first, in hint order."""
    sites = sites.select("site_url").distinct()
    if inspect_scripts:
        hinted_sites = sites.join(_merge_hints(captures, vendor), "site_url", "left")
    else:
        hinted_sites = sites.withColumns(
            {"endpoints": F.lit(None).cast("array<string>"), "page_size": F.lit(None)}
        )

    methods, paths = (F.lit(list(values)) for values in zip(*TEMPLATES))

    def extract_suffix(hint: Column) -> Column:
        last_two_segments = F.concat(F.lit("/"), F.substring_index(hint, "/", -2))
        return F.lower(F.when(hint.contains("/"), last_two_segments).otherwise(hint))

    def match_templates(suffix: Column) -> Column:
        return F.transform(
            paths,
            lambda path, i: F.when(
                suffix.contains(F.lower(path)) | F.lower(path).contains(suffix), i + 1
            ),
        )

    default_order = F.lit(_TEMPLATE_NUMBERS)
    hinted_order = F.array_compact(
        F.flatten(
            F.transform(F.transform("endpoints", extract_suffix), match_templates)
        )
    )
    template_order = F.coalesce(
        F.array_distinct(F.concat(hinted_order, default_order)), default_order
    )
    template_no = F.col("template_no")
    is_post = F.col("method") == "POST"
    return (
        hinted_sites.withColumn("root", F.regexp_extract("site_url", _SITE_ROOT, 0))
        .select("*", F.posexplode(template_order).alias("index", "template_no"))
        .withColumn("method", F.element_at(methods, template_no))
        .select(
            "site_url",
            "template_no",
            (F.col("index") + 1).alias("try_order"),
            "method",
            F.concat("root", F.element_at(paths, template_no)).alias("url"),
            F.when(is_post, 1).alias("page"),
            F.coalesce("page_size", F.when(is_post, PROBE_PAGE_SIZE))
            .cast("bigint")
            .alias("page_size"),
        )
    )


def evaluate_probes(
    sites: DataFrame,
    captures: DataFrame,
    inspect_scripts: bool = True,
    vendor: str = DEFAULT_VENDOR,
    extras: Sequence[str] = (),
) -> DataFrame:
    """Return each site's six planned probes with the flags ``tried``, ``answered``, ``accepted`` and ``chosen``.

    The chosen probe is the first accepted one. Each row has the ``capture_id``, ``pagination_type`` and ``schema_keys``
    of its response; ``extras`` selects the more expensive profile columns to include: job_fields or declared_total.

    The site list, the hints and the outcomes are each aggregated to one row per site. After those three shuffles,
    the joins and the per-site window reuse the existing partitioning.
    """
    root, url = F.col("root"), F.col("url")
    template_no = F.coalesce(
        *(
            F.when(
                (F.col("method") == method) & (url == F.concat(root, F.lit(path))),
                number,
            )
            for number, (method, path) in enumerate(TEMPLATES, 1)
        )
    )
    profile_cols = ["capture_id", "pagination_type", "schema_keys", *extras]
    capture_order = F.struct(~F.col("answered"), "seq", "capture_id")
    by_template = (
        F.min_by("outcome", F.when(F.col("template_no") == n, capture_order))
        for n in _TEMPLATE_NUMBERS
    )
    outcomes = (
        _profile_probes(captures)
        .withColumn("root", F.regexp_extract("site_url", _SITE_ROOT, 0))
        .withColumns(
            {
                "template_no": template_no,
                "answered": F.col("status").between(200, 299).eqNullSafe(True),
            }
        )
        .withColumn("outcome", F.struct("answered", "accepted", *profile_cols))
        .groupBy("site_url")
        .agg(F.array(*by_template).alias("outcomes"))
    )

    plan = _plan_probes(sites, captures, inspect_scripts, vendor)
    first_accepted = F.min(F.when(F.col("accepted"), F.col("try_order"))).over(
        Window.partitionBy("site_url")
    )
    return (
        plan.join(outcomes, "site_url", "left")
        .withColumn("outcome", F.element_at("outcomes", F.col("template_no")))
        .select(
            *plan.columns,
            *(f"outcome.{name}" for name in profile_cols),
            F.col("outcome").isNotNull().alias("tried"),
            F.col("outcome.answered").eqNullSafe(True).alias("answered"),
            F.col("outcome.accepted").eqNullSafe(True).alias("accepted"),
        )
        .withColumn("chosen", F.col("try_order").eqNullSafe(first_accepted))
    )


def probe_plan(
    spark: SparkSession, data_dir: str, vendor: str = DEFAULT_VENDOR
) -> DataFrame:
    """Return each listed site's six endpoint probes and their request parameters, prioritizing hinted endpoints."""
    lines = spark.read.schema(SITE_LINES_SCHEMA).parquet(
        f"{data_dir}/site_lines.parquet"
    )
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    sites = site_entries(lines).filter(F.col("is_address"))
    return _plan_probes(sites, captures, inspect_scripts=True, vendor=vendor)


def detect_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each listed site's working search endpoint, pagination style and response keys; null if it has none."""
    lines = spark.read.schema(SITE_LINES_SCHEMA).parquet(
        f"{data_dir}/site_lines.parquet"
    )
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    sites = site_entries(lines).filter(F.col("is_address"))
    probe = F.struct(
        "try_order",
        "method",
        "endpoint",
        "capture_id",
        "pagination_type",
        "schema_keys",
        "job_fields",
    )
    return (
        evaluate_probes(sites, captures, extras=["job_fields"])
        .withColumnRenamed("url", "endpoint")
        .groupBy("site_url")
        .agg(F.first(F.when(F.col("chosen"), probe), ignorenulls=True).alias("winner"))
        .select("site_url", "winner.*")
    )


def detect_endpoints_without_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each site's endpoint without hints, and report whether hints agree and how many probes they save."""
    lines = spark.read.schema(SITE_LINES_SCHEMA).parquet(
        f"{data_dir}/site_lines.parquet"
    )
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    sites = site_entries(lines).filter(F.col("is_address"))
    baseline_probe = F.struct(
        "template_no", "method", F.col("url").alias("endpoint"), "pagination_type"
    )
    return (
        evaluate_probes(sites, captures)
        .groupBy("site_url")
        .agg(
            F.min(F.when(F.col("accepted"), baseline_probe)).alias("plain"),
            F.min(F.when(F.col("chosen"), F.struct("try_order", "url"))).alias(
                "hinted"
            ),
        )
        .select(
            "site_url",
            "plain.*",
            (F.col("plain.endpoint") == F.col("hinted.url")).alias("same_with_hints"),
            (F.col("plain.template_no") - F.col("hinted.try_order")).alias(
                "probes_saved"
            ),
        )
    )


def pending_probes(probe_results: DataFrame) -> DataFrame:
    """Return each site's first untried probe from ``evaluate_probes``, unless an accepted probe precedes it."""
    return (
        probe_results.filter(F.col("accepted") | ~F.col("tried"))
        .groupBy("site_url")
        .agg(
            F.min(
                F.struct("try_order", "method", "url", "page", "page_size", "tried")
            ).alias("decisive")
        )
        .select("site_url", "decisive.*")
        .filter(~F.col("tried"))
        .drop("tried")
    )


def probe_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next probe to send for each site whose plan has an untried probe before any accepted one."""
    lines = spark.read.schema(SITE_LINES_SCHEMA).parquet(
        f"{data_dir}/site_lines.parquet"
    )
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    return pending_probes(
        evaluate_probes(site_entries(lines).filter(F.col("is_address")), captures)
    )


def template_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sites on which each of the six endpoint templates was tried, answered, accepted and chosen."""
    lines = spark.read.schema(SITE_LINES_SCHEMA).parquet(
        f"{data_dir}/site_lines.parquet"
    )
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    sites = site_entries(lines).filter(F.col("is_address"))
    all_templates = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(_TEMPLATE_NUMBERS)).alias("template_no")
    )
    return (
        evaluate_probes(sites, captures)
        .unionByName(all_templates, allowMissingColumns=True)
        .groupBy("template_no")
        .agg(
            *(
                F.count_if(stage).alias(stage)
                for stage in ("tried", "answered", "accepted", "chosen")
            )
        )
    )


def refresh_endpoint_cache(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new detections into the stored endpoint cache and return each site's endpoint and change type.

    A new cache is seeded with each site's last successful endpoint. Unlisted sites keep their cached endpoint,
    since there is no evidence that it is stale.
    """
    cache_dir = output_dir or new_temp_path(spark, "endpoint-cache")
    if not list_committed_versions(spark, cache_dir):
        entries = filter_valid_entries(
            spark.read.schema(STATS_LOG_SCHEMA).parquet(f"{data_dir}/stats_log.parquet")
        )
        last_used = (
            entries.filter(F.col("success") & (F.col("endpoint_used") != ""))
            .groupBy("site_url")
            .agg(F.max_by("endpoint_used", F.struct(*ENTRY_ORDER)).alias("endpoint"))
        )
        last_used.write.parquet(next_version(spark, cache_dir))

    cache = spark.read.schema("site_url string, endpoint string").parquet(
        list_committed_versions(spark, cache_dir)[-1]
    )
    detections = detect_endpoints(spark, data_dir).select(
        "site_url", F.col("endpoint").alias("detected"), F.lit(True).alias("listed")
    )
    old = F.col("old_endpoint")
    detected = F.col("detected")
    unlisted = F.col("listed").isNull()
    change = (
        F.when(unlisted, "unlisted")
        .when(old.isNull(), "new")
        .when(detected.isNull(), "lost")
        .when(detected == old, "same")
        .otherwise("moved")
    )
    merged = (
        cache.withColumnRenamed("endpoint", "old_endpoint")
        .join(detections, "site_url", "full")
        .filter(old.isNotNull() | detected.isNotNull())
        .select(
            "site_url",
            old,
            F.when(unlisted, old).otherwise(detected).alias("endpoint"),
            change.alias("change"),
        )
    )
    version_path = next_version(spark, cache_dir)
    merged.write.parquet(version_path)
    return spark.read.schema(merged.schema).parquet(version_path)
