"""Extract job descriptions and application URLs from JSON and HTML detail responses (full job adverts).

Response bodies are parsed before any shuffle, so only the extracted fields are shuffled.
"""

import html
import re
import sys
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from jobglean.functions import json_values
from jobglean.functions.text import (
    ATTRIBUTES,
    COMMENT,
    DECLARATION,
    readable_text,
    resolve_link,
)
from jobglean.schemas import CAPTURES_SCHEMA
from jobglean.sources.folders import ensure_checkpoint_dir

# Pickle this module's UDFs by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _has_json_content_type() -> Column:
    return F.lower("content_type").contains("application/json").eqNullSafe(True)


def detail_responses(captures: DataFrame) -> DataFrame:
    """Return 2xx detail captures with a ``usable`` flag that is false only for empty JSON. Bodies are not parsed."""
    responses = captures.where(
        (F.col("kind") == "detail") & F.col("status").between(200, 299)
    )
    return responses.withColumn(
        "usable", ~(_has_json_content_type() & json_values.is_falsy_json(F.col("body")))
    )


def classify_details(captures: DataFrame) -> DataFrame:
    """Return ``detail_responses`` with a ``format`` column set to json or html.

    ``document`` holds the JSON value. ``page`` holds the HTML, with invalid UTF-8 replaced so Python can decode it.
    """
    document = F.col("document")
    return (
        detail_responses(captures)
        .withColumn(
            "document",
            F.explode_outer(
                F.when(_has_json_content_type(), json_values.parse_value(F.col("body")))
            ),
        )
        .withColumn("page", F.when(document.isNull(), F.make_valid_utf8("body")))
        .withColumn("format", F.when(document.isNull(), "html").otherwise("json"))
    )


# ---------------------------------------------------------------------------------------------------------------------
# JSON adverts
# ---------------------------------------------------------------------------------------------------------------------

# Candidate JSON keys for the description and the application URL, in priority order.
DESCRIPTION_KEYS = (
    "description",
    "fullDescription",
    "full_description",
    "jobDescription",
    "job_description",
    "details",
    "content",
    "body",
    "text",
)
APPLY_KEYS = (
    "applyUrl",
    "apply_url",
    "applicationUrl",
    "application_url",
    "applyLink",
    "apply_link",
    "url",
    "link",
)


def _with_json_fields(details: DataFrame) -> DataFrame:
    """Add ``json_description``, searching nested "data" wrappers to any depth, and the unresolved ``json_link``.

    Both are null unless ``document`` is a JSON object.
    """
    keys = (*DESCRIPTION_KEYS, *APPLY_KEYS, "data")
    document = F.col("document")

    def unwrap(members: Column, _: Column) -> Column:
        has_description = F.exists(
            F.array(*(members[key] for key in DESCRIPTION_KEYS)), json_values.is_truthy
        )
        nested = F.filter(
            F.array(json_values.expand_if_collapsed(members["data"])),
            lambda x: x.startswith("{"),
        )
        return F.coalesce(
            F.when(~has_description, json_values.get_members(F.get(nested, 0), keys)),
            members,
        )

    wrapper_matches = F.regexp_extract_all(
        json_values.expand_nested(document), F.lit(r'data":\{'), 0
    )
    return (
        details.withColumn(
            "advert",
            F.when(document.startswith("{"), json_values.get_members(document, keys)),
        )
        .withColumn("unwrapped", F.aggregate(wrapper_matches, F.col("advert"), unwrap))
        .withColumn(
            "json_description",
            json_values.first_truthy_text(F.col("unwrapped"), DESCRIPTION_KEYS),
        )
        .withColumn(
            "json_link", json_values.first_truthy_text(F.col("advert"), APPLY_KEYS)
        )
    )


def detail_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the description and application URL from each detail response that is a JSON object."""
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    description = F.col("json_description")
    return (
        classify_details(captures)
        .where(F.col("document").startswith("{"))
        .transform(_with_json_fields)
        .select(
            "capture_id",
            description.alias("description"),
            (description.contains("<") & description.contains(">")).alias("is_html"),
            resolve_link(F.col("site_url"), F.col("json_link")).alias(
                "application_url"
            ),
        )
        .dropDuplicates(["capture_id"])
    )


# ---------------------------------------------------------------------------------------------------------------------
# HTML adverts
#
# Finding the end of an element requires tracking open tags, which no built-in expression can do. Parsing therefore
# runs in an Arrow UDF that extracts both the description and the link in a single pass over the page's tags.
# ---------------------------------------------------------------------------------------------------------------------

# Selectors in priority order, as (tag name, attribute, value regex); None matches anything.
DESCRIPTION_SELECTORS = (
    (None, "class", "description"),
    (None, "class", "detail"),
    (None, "id", "description"),
    (None, "id", "detail"),
    ("article", None, None),
    (None, "class", r"(?<!\S)content(?!\S)"),
    ("main", None, None),
)
APPLY_SELECTORS = (
    ("a", "href", "apply"),
    ("a", "href", "application"),
    ("a", "class", "apply"),
    ("a", "id", "apply"),
    ("button", "onclick", "apply"),
    (None, "class", r"(?<!\S)apply-button(?!\S)"),
    (None, "class", r"(?<!\S)apply-btn(?!\S)"),
    (None, "id", r"\Aapply\Z"),
)

# Elements with no children: HTML void elements, and raw text elements, which are tokenized with their content.
_LEAF_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr script style".split()
)

# Matches a comment, an end tag, a start tag (including the raw text of a script or style), or a declaration.
_TAG = re.compile(
    rf"<(?:{COMMENT}"
    rf"|/(?P<closes>[a-z][^\s/>]*+){ATTRIBUTES}>?"
    rf"|(?P<opens>(?P<raw>script|style)(?=[\s/>])|[a-z][^\s/>]*+)(?P<attributes>{ATTRIBUTES})(?P<whole>>)?"
    r"(?(raw)(?:[^<]++|<(?!/(?P=raw)[\s/>]))*+(?:<[^>]*+>?)?)"
    rf"|{DECLARATION})",
    re.IGNORECASE | re.ASCII,
)
# Prefilter: a tag without any of these substrings cannot match a selector, so its attributes are not parsed.
_MAY_MATCH = re.compile(r"description|detail|content|appl|article|main|&")
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Names and attribute values that need no escaping in a CSS selector.
_CSS_NAME = re.compile(r"[A-Za-z_][\w-]*", re.ASCII)
_CSS_VALUE = re.compile(r"[\w :-]+")
_SELF_CLOSING = re.compile(r"""(?:\A|[\s"'])/\Z""")
_ENTITY = re.compile(
    r"&(?:#(\d++);?|#x([\da-f]++);?|([\da-z]++(?:;|(?!=))))", re.ASCII | re.IGNORECASE
)

_ADVERT_PARTS = pa.struct(
    {
        "rule_no": pa.int32(),
        "tag": pa.string(),
        "markup": pa.string(),
        "selector_no": pa.int32(),
        "link": pa.string(),
    }
)
_SPANS = pa.list_(
    pa.struct(
        {"start": pa.int32(), "length": pa.int32(), "selectors": pa.list_(pa.string())}
    )
)


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode an entity in an attribute value. Names must match in full, so ``?a=1&copy=2&region=3`` is preserved."""
    decimal, hexadecimal, name = entity.groups()
    if name:
        return html.entities.html5.get(name, entity[0])
    # Eight significant digits already exceed the Unicode range and decode to the replacement character.
    digits = (decimal or hexadecimal).lstrip("0")[:8]
    return html.unescape(f"&#{'x' if hexadecimal else ''}0{digits};")


def _parse_attributes(text: str) -> dict[str, str]:
    attributes = {}
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(text):
        value = double_quoted or single_quoted or unquoted
        attributes.setdefault(
            name.lower(),
            _ENTITY.sub(_decode_attribute_entity, value) if "&" in value else value,
        )
    return attributes


def _candidate_tags(tags: list[re.Match]) -> list[tuple[re.Match, str, dict[str, str]]]:
    """Return ``(tag, name, attributes)`` for each start tag that could match a selector."""
    start_tags = (
        tag for tag in tags if tag["whole"] and _MAY_MATCH.search(tag[0].lower())
    )
    return [
        (tag, tag["opens"].lower(), _parse_attributes(tag["attributes"]))
        for tag in start_tags
    ]


def _first_matches(
    candidates: list, selectors: tuple
) -> Iterator[tuple[int, re.Match, dict[str, str]]]:
    """Yield ``(selector number, tag, attributes)`` for the first match of each selector, if any."""
    for selector_no, (expected_name, attribute, pattern) in enumerate(selectors, 1):
        for tag, name, attributes in candidates:
            if expected_name and expected_name != name:
                continue
            if attribute is None or (
                attribute in attributes and re.search(pattern, attributes[attribute])
            ):
                yield selector_no, tag, attributes
                break


def _iter_elements(tags: list[re.Match]) -> Iterator[tuple[re.Match, str, int]]:
    """Yield ``(start tag, parent name, end offset)`` for each element.

    An element ends after its end tag or, if unclosed, at an ancestor's end tag or the end of the page.
    """
    stack, open_counts = [], defaultdict(int)
    for tag in tags:
        closing_name, opening_name, _, attributes, _ = tag.groups()
        if opening_name:
            name = opening_name.lower()
            parent = stack[-1][0] if stack else ""
            if name in _LEAF_TAGS or (
                attributes.endswith("/") and _SELF_CLOSING.search(attributes)
            ):
                yield tag, parent, tag.end()
            else:
                stack.append((name, tag, parent))
                open_counts[name] += 1
        elif closing_name and open_counts[name := closing_name.lower()]:
            popped_name = None
            while popped_name != name:
                popped_name, start_tag, parent = stack.pop()
                open_counts[popped_name] -= 1
                yield start_tag, parent, (
                    tag.end() if popped_name == name else tag.start()
                )
    for _, start_tag, parent in stack:
        yield start_tag, parent, len(start_tag.string)


def _element_selectors(tag: re.Match, parent: str) -> Iterator[str]:
    """Yield an element's simple CSS selectors: ``#id``, ``.class``, ``p``, ``main > p`` and ``p[role="x"]``."""
    name = tag["opens"].lower()
    attributes = _parse_attributes(tag["attributes"])
    yield from (
        f"#{element_id}"
        for element_id in [attributes.get("id", "")]
        if _CSS_NAME.fullmatch(element_id)
    )
    yield from (
        f".{css_class}"
        for css_class in attributes.get("class", "").split()
        if _CSS_NAME.fullmatch(css_class)
    )
    if _CSS_NAME.fullmatch(name):
        yield from (
            [name, f"{parent} > {name}"] if _CSS_NAME.fullmatch(parent) else [name]
        )
        for attribute, value in attributes.items():
            if _CSS_NAME.fullmatch(attribute) and _CSS_VALUE.fullmatch(value):
                yield f'{name}[{attribute}="{value}"]'


def _index_by_selector(tags: list[re.Match]) -> dict[str, tuple[re.Match, int]]:
    """Map each simple selector on a page to the start tag and end offset of its first matching element."""
    index = {}
    for tag, parent, end in sorted(
        _iter_elements(tags), key=lambda element: element[0].start()
    ):
        for selector in _element_selectors(tag, parent) if tag["whole"] else ():
            index.setdefault(selector, (tag, end))
    return index


def _find_default_description(
    tags: list[re.Match], candidates: list
) -> tuple[int, re.Match, int] | None:
    """Return ``(rule number, start tag, end offset)`` for the first matching description selector, or None."""
    for rule_no, start_tag, _ in _first_matches(candidates, DESCRIPTION_SELECTORS):
        return (
            rule_no,
            start_tag,
            next(end for tag, _, end in _iter_elements(tags) if tag is start_tag),
        )
    return None


def _parse_advert(page: str | None, selector: str | None = None) -> dict:
    if not page:
        return {}
    tags, parts = list(_TAG.finditer(page)), {}
    candidates = _candidate_tags(tags)
    custom_match = selector and _index_by_selector(tags).get(selector)
    if description := (
        (0, *custom_match)
        if custom_match
        else _find_default_description(tags, candidates)
    ):
        selector_no, tag, end = description
        parts.update(
            rule_no=selector_no,
            tag=tag["opens"].lower(),
            markup=page[tag.start() : end],
        )
    for selector_no, _, attributes in _first_matches(candidates, APPLY_SELECTORS):
        if link := attributes.get("href") or attributes.get("data-href"):
            return parts | {"selector_no": selector_no, "link": link}
    return parts


def _selector_spans(page: str) -> list[tuple]:
    tags = list(_TAG.finditer(page))
    selectors_by_element = defaultdict(list)
    if default_match := _find_default_description(tags, _candidate_tags(tags)):
        selectors_by_element[default_match[1:]].append(None)
    for selector, element in _index_by_selector(tags).items():
        selectors_by_element[element].append(selector)
    return [
        (tag.start() + 1, end - tag.start(), selectors)
        for (tag, end), selectors in selectors_by_element.items()
    ]


@F.arrow_udf(from_arrow_type(_ADVERT_PARTS))
def advert_parts(pages: pa.Array) -> pa.Array:
    """Parse each page into ``struct<rule_no, tag, markup, selector_no, link>``, with null for missing fields.

    ``markup`` is the raw HTML of the first element found by the highest-priority description selector
    that matches. ``link`` is the unresolved ``href`` or ``data-href`` from the first apply selector
    whose first match has one.
    """
    return pa.array(map(_parse_advert, pages.to_pylist()), _ADVERT_PARTS)


@F.arrow_udf(from_arrow_type(_ADVERT_PARTS))
def selected_advert_parts(pages: pa.Array, selectors: pa.Array) -> pa.Array:
    """Like ``advert_parts``, but try each page's custom selector (from ``selectable_spans``) first, as rule 0."""
    return pa.array(
        map(_parse_advert, pages.to_pylist(), selectors.to_pylist()), _ADVERT_PARTS
    )


@F.arrow_udf(from_arrow_type(_SPANS))
def selectable_spans(pages: pa.Array) -> pa.Array:
    """Return ``array<struct<start, length, selectors>>`` of the elements that are a simple selector's first match.

    A null in ``selectors`` marks the element that the default rules select as the description.
    """
    return pa.array([_selector_spans(page or "") for page in pages.to_pylist()], _SPANS)


def detail_html_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the job description from each HTML detail page as markup and text, along with the matching rule."""
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    markup = F.col("markup")
    return (
        classify_details(captures)
        .where(F.col("format") == "html")
        .withColumn("parts", advert_parts("page"))
        .select("capture_id", "parts.rule_no", "parts.tag", "parts.markup")
        .dropDuplicates(["capture_id"])
        .withColumn(
            "description_text", F.when(markup.isNotNull(), readable_text(markup))
        )
    )


def detail_html_apply_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the application URL from each HTML detail page, along with the matching selector's number."""
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    application_url = resolve_link(F.col("site_url"), F.col("parts.link"))
    return (
        classify_details(captures)
        .where(F.col("format") == "html")
        .withColumn("parts", advert_parts("page"))
        .select(
            "capture_id", "parts.selector_no", application_url.alias("application_url")
        )
        .distinct()
    )


# ---------------------------------------------------------------------------------------------------------------------
# Responses per detail URL
# ---------------------------------------------------------------------------------------------------------------------


def advert_contents(captures: DataFrame, selector: str | None = None) -> DataFrame:
    """Return ``(capture_id, description, application_url)`` for each successful detail capture, without a shuffle.

    ``selector`` names a nullable column of description selectors that take precedence over the defaults.
    """
    return (
        classify_details(captures)
        .transform(_with_json_fields)
        .withColumn(
            "parts",
            (
                selected_advert_parts("page", selector)
                if selector
                else advert_parts("page")
            ),
        )
        .withColumn("description", F.coalesce("parts.markup", "json_description"))
        .withColumn("link", F.coalesce("parts.link", "json_link"))
        .withColumn("application_url", resolve_link(F.col("site_url"), F.col("link")))
        .select("capture_id", "description", "application_url")
    )


def usable_answers(responses: DataFrame, *columns: str) -> DataFrame:
    """Return ``(site_url, url, capture_id, *columns)`` for each URL's first ``detail_responses`` row, if usable."""
    return (
        responses.groupBy("site_url", "url")
        .agg(F.min(F.struct("seq", "capture_id", "usable", *columns)).alias("answer"))
        .where(F.col("answer.usable"))
        .select(
            "site_url", "url", *(f"answer.{name}" for name in ("capture_id", *columns))
        )
    )


def placeholder_detail_pages(
    spark: SparkSession, data_dir: str, min_urls: int = 3
) -> DataFrame:
    """Find error pages with a 2xx status: identical bodies that a site serves at ``min_urls`` or more detail URLs."""
    ensure_checkpoint_dir(spark)
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(
        f"{data_dir}/captures.parquet"
    )
    body_counts = (
        captures.where((F.col("kind") == "detail") & F.col("status").between(200, 299))
        .withColumn("body_sha256", F.sha2(F.coalesce("body", F.lit("")), 256))
        .groupBy("site_url", "url")
        .agg(F.min(F.struct("seq", "capture_id", "body_sha256")).alias("answer"))
        .groupBy("site_url", "answer.body_sha256")
        .agg(
            F.count("*").alias("urls"),
            F.min("answer.capture_id").alias("first_capture_id"),
        )
        .checkpoint()
    )
    site_totals = body_counts.groupBy("site_url").agg(F.sum("urls").alias("site_urls"))
    # Rebalance the lookup side so AQE can split the skewed partition of a very large site.
    return (
        body_counts.where(F.col("urls") >= min_urls)
        .join(site_totals.hint("rebalance"), "site_url")
        .select(
            *body_counts.columns, (F.col("urls") / F.col("site_urls")).alias("share")
        )
    )


PLACEHOLDER_PAGES_SQL = """
    WITH answers AS (
        SELECT DISTINCT ON (site_url, url) site_url, capture_id, sha256(coalesce(body, '')) AS body_sha256
        FROM captures
        WHERE kind = 'detail' AND status BETWEEN 200 AND 299
        ORDER BY seq, capture_id
    )
    SELECT site_url, body_sha256, count(*) AS urls, min(capture_id) AS first_capture_id,
           count(*) / sum(count(*)) OVER (PARTITION BY site_url) AS share
    FROM answers
    GROUP BY site_url, body_sha256
    QUALIFY urls >= 3
"""
