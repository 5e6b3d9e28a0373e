"""Column expressions for scraped text: job deduplication keys, HTML and URLs.

Spark's built-in ``trim`` only strips ASCII spaces, so text is trimmed with ``btrim`` and ``WHITE_SPACE``.
"""

import json
import zlib
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, followed by the equivalent regex character class.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"[\t-\r\x{85}\p{Z}]"
OUTER_SPACE = f"^{SPACE}+|{SPACE}+$"
# Matches any whitespace sequence except a single space, which is already normalized.
IRREGULAR_SPACE = r"(?U)\s(?:\s++|(?<! ))"


def normalize_for_comparison(text: Column | str) -> Column:
    """Normalize a title, location or site for comparison: trim, lowercase and treat null as an empty string."""
    return F.lower(F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE)))


def dedup_key(
    title: Column | str, location: Column | str, source_site: Column | str
) -> Column:
    """Return a job's deduplication key: the SHA-256 of its normalized title, location and site.

    Job IDs are excluded because sites assign new ones when they repost a job.
    """
    return F.sha2(
        F.concat_ws(
            "|",
            normalize_for_comparison(title),
            normalize_for_comparison(location),
            normalize_for_comparison(source_site),
        ),
        256,
    )


# ---------------------------------------------------------------------------------------------------------------------
# HTML
#
# The patterns are possessive and accept end of input in place of any closing token, so truncated and malformed
# pages are parsed in linear time. They are valid in both Java and Python.
# ---------------------------------------------------------------------------------------------------------------------

# Matches the attributes after a tag name. A ">" inside a quoted attribute value does not end the tag.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
COMMENT = r"!--(?:-?>|(?:[^-]++|-(?!->))*+(?:-->)?)"
DECLARATION = r"[!?/][^>]*+>?"
_RAW_TEXT_ELEMENTS = [
    rf"{name}(?=[\s/>]){ATTRIBUTES}>((?:(?>[^<]+)|<(?!/{name}[\s/>]))*+)(?:</{name}[^>]*+>?)?"
    for name in ("script", "style")
]
# Matches any markup token; group 1 captures the body of a script element.
MARKUP = "(?i)<(?:{})".format(
    "|".join([COMMENT, *_RAW_TEXT_ELEMENTS, rf"/?[a-z]{ATTRIBUTES}>?", DECLARATION])
)

_ENTITIES = {f"&{name}": characters for name, characters in html5.items()}
# Spark map lookups are linear scans, so entities are bucketed by checksum into this many small maps.
_ENTITY_MAPS = 128
# A few entities are also recognized without a semicolon, even as the prefix of a longer word.
_BARE_ENTITY = r"\A(?:{})".format(
    "|".join(sorted((name for name in _ENTITIES if name[-1] != ";"), reverse=True))
)
_ENTITY_OR_TEXT = r"&(?:#\d++|#[xX]\p{XDigit}++|\p{Alnum}*+);?|[^&]++"
# HTML decodes numeric entities 128 to 159 as Windows-1252.
_WINDOWS_1252 = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(128, 160)
)


def _decode_named_entity(entity: Column) -> Column:
    """Decode a named entity such as ``&amp;``, or return null if it is unknown."""
    buckets = [{} for _ in range(_ENTITY_MAPS)]
    for name, characters in _ENTITIES.items():
        buckets[zlib.crc32(name.encode()) % _ENTITY_MAPS][name] = characters
    bucket_index = (F.crc32(entity.cast("binary")) % _ENTITY_MAPS).cast("int")
    return F.from_json(F.lit(json.dumps(buckets)), "array<map<string, string>>")[
        bucket_index
    ][entity]


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities in a single pass, leaving unknown entities unchanged."""

    def with_code_point(token: Column) -> Column:
        hex_value = F.conv(
            F.regexp_extract(token, r"[xX]0*(\p{XDigit}{1,7})", 1), 16, 10
        )
        digits = F.coalesce(hex_value, F.btrim(token, F.lit("&#;")))
        return F.struct(
            token.alias("text"),
            F.when(token.startswith("&#"), digits.try_cast("int")).alias("code"),
        )

    def decode_token(token: Column) -> Column:
        raw_text = token["text"]
        code_point = token["code"]
        is_valid_code_point = code_point.between(1, 0x10FFFF) & ~code_point.between(
            0xD800, 0xDFFF
        )
        exact_match = F.when(raw_text.endswith(";"), _decode_named_entity(raw_text))
        bare_name = F.regexp_extract(raw_text, _BARE_ENTITY, 0)
        suffix = F.regexp_replace(raw_text, _BARE_ENTITY, "")
        prefix_match = F.when(
            bare_name != "", F.concat(_decode_named_entity(bare_name), suffix)
        )
        return (
            F.when(~raw_text.startswith("&"), raw_text)
            .when(
                ~raw_text.startswith("&#"),
                F.coalesce(exact_match, prefix_match, raw_text),
            )
            .when(
                code_point.between(128, 159),
                F.substring(F.lit(_WINDOWS_1252), code_point - 127, 1),
            )
            .when(
                is_valid_code_point,
                F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32"),
            )
            .otherwise("\N{REPLACEMENT CHARACTER}")
        )

    tokens = F.regexp_extract_all(text, F.lit(_ENTITY_OR_TEXT), 0)
    return F.array_join(
        F.transform(F.transform(tokens, with_code_point), decode_token), ""
    )


def readable_text(html: Column) -> Column:
    """Extract plain text from an HTML description. Never returns null.

    Tags, comments, scripts and styles are each replaced with a space, entities are decoded and whitespace is
    collapsed. Input without angle brackets is treated as plain text and only trimmed.
    """
    stripped = F.regexp_replace(html, MARKUP, " ")
    decoded = F.when(html.contains("&"), decode_entities(stripped)).otherwise(stripped)
    return (
        F.when(html.isNull(), "")
        .when(
            html.contains("<") | html.contains(">"),
            F.trim(F.regexp_replace(decoded, IRREGULAR_SPACE, " ")),
        )
        .otherwise(F.btrim(html, F.lit(WHITE_SPACE)))
    )


# ---------------------------------------------------------------------------------------------------------------------
# URLs
# ---------------------------------------------------------------------------------------------------------------------

# Matches an HTTP(S) URL; group 1 captures the host.
HTTP_URL = r"\Ahttps?://([^/?#]*)"
SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*"
_ORIGIN = rf"{SCHEME}://[^/?#]*+"


def without_dot_segments(url: Column) -> Column:
    """Resolve ``.`` and ``..`` segments in a URL path per RFC 3986, section 5.2.4."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(
                segment == "/..",
                F.regexp_replace(acc, rf"(?s)\A((?:{_ORIGIN})?+.*)/[^/]*\z", "$1"),
            )
            .when(segment == "/.", acc)
            .otherwise(F.concat(acc, segment))
        )

    with_trailing_slash = F.regexp_replace(
        url, rf"\A(?:{_ORIGIN})?+[^?#]*/\.\.?(?=[?#]|\z)", "$0/"
    )
    segments = F.regexp_extract_all(
        with_trailing_slash, F.lit(rf"(?s)\A{_ORIGIN}|[?#].*|/?[^/?#]*"), 0
    )
    return F.when(
        url.contains("/."), F.aggregate(segments, F.lit(""), apply_segment)
    ).otherwise(url)


def site_base_url(site_url: Column) -> Column:
    """Return the site's base URL, with no query or fragment and a single trailing slash."""
    base = F.concat(F.rtrim(site_url, F.lit("/")), F.lit("/"))
    return F.concat(
        F.regexp_extract(base, rf"\A(?:{_ORIGIN})?+(?:[^?#]*(?=/))?", 0), F.lit("/")
    )


def resolve_link(site_url: Column, link: Column) -> Column:
    """Resolve a link to an absolute URL per RFC 3986, relative to the site's base path.

    Career sites are often hosted under a path such as ``/careers`` and intend ``/job/7`` to be relative to it, so
    the link's leading slashes are stripped and the site URL is treated as a directory. Absolute HTTP(S) URLs are
    returned unchanged.
    """
    base = F.concat(F.rtrim(site_url, F.lit("/")), F.lit("/"))
    relative = F.ltrim(link, F.lit("/"))
    merged = F.when(relative.rlike(rf"\A{SCHEME}:"), relative).otherwise(
        F.concat(site_base_url(site_url), relative)
    )
    return (
        F.when(link.isNull() | link.rlike(HTTP_URL), link)
        .when(
            (relative == "") | relative.startswith("#"),
            F.concat(F.substring_index(base, "#", 1), relative),
        )
        .when(
            relative.startswith("?"),
            F.concat(F.regexp_extract(base, r"\A[^?#]*", 0), relative),
        )
        .otherwise(without_dot_segments(merged))
    )
