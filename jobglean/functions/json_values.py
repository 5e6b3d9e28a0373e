"""Strict, typed access to JSON with an unknown schema, built on ``from_json``.

Sites send any JSON type under any key, and the extraction rules depend on it: ``0`` is not a valid id but ``"0"``
is, and the id ``1.10`` differs from ``1.1``. Parsing into strings loses the type and reformats decimals,
while VARIANT sorts keys and rejects duplicates; both ignore trailing text. Type markers are therefore
inserted before Spark parses the text, and members are returned as *encoded values*, strings whose first
character identifies their type:

====================  ===========================================
JSON                  Encoded value
====================  ===========================================
``"abc"``             a space followed by ``abc``
``1.10``              ``#1.10``
``7``, ``true``       ``7``, ``true``
array or object       ``[...]`` or ``{...}``, with nested markers
``null`` or missing   SQL null
====================  ===========================================

Duplicate keys resolve to their last value. ``as_text`` and ``as_json`` decode values back to plain text.

Spark can validate JSON of any depth, but cannot return a value nested more than 1,000 levels deep. Rejected input is
therefore retried once with its deepest subtrees *collapsed* into strings prefixed with ``~``. Only rejected input
incurs this cost, and ``as_text`` and ``as_json`` expand the subtrees again.

The ``parse_*`` functions return a single-element array, or an empty array if the text is not JSON of the
expected type. Use ``explode`` to keep only valid rows, or ``explode_outer`` to keep all rows. Either way the text
is parsed once, whereas Spark would inline an ordinary column's expression into every filter on it.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ["maxNestingDepth", "maxStringLen"], str(2**31 - 1)
)
_STRICT_JSON_OPTIONS = _UNLIMITED_JSON_OPTIONS | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_COLLAPSE_DEPTH = 900

# Numbers that a parser may reformat: those with an exponent or a fractional part, and negative zero. Short decimals
# of at least 1 with no trailing zero, such as prices and coordinates, round-trip through a double unchanged.
# Integers of 1,000 or more digits are also quoted, since the parser would reject them.
_SHORT_FRACTION = r"\D[1-9]\d{0,6}\.\d{0,6}[1-9]"
_REFORMATTABLE_NUMBER = rf"\d(?:\.\d++(?<!{_SHORT_FRACTION})|[eE][+-]?\d++|(?<=-0)|\d{{999}})\s*+(?:[,\]}}]|\z)"
_NEXT_FRACTION = (
    r'\G((?:(?>[^"\d-]+)|"(?>[^"]*)"|(?!-0)-?\d{1,999}+(?![.eE\d]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+(?:[,\]}]|\z))"
)
# A quoted number (group 1) or the opening quote of a string (group 2) inside an array or object.
_NESTED_TYPE_MARKER = r'"(?<=[\[{,:]")#([^"]*)"|(")(?<=[\[{,:]") '
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SURROGATE_PAIR_HALF = r"uD[89AB]..\\uD[C-F]|(?<=\\uD[89AB]..\\)uD[C-F]"
_FALSY = r"\A(?: |null|false|\[]|\{}|#?-?0(?:\.0+)?(?:[eE].*)?)\z"
_JSON_WHITESPACE = r"[ \t\n\r]*+"
_FALSY_TEXT = rf'\A{_JSON_WHITESPACE}(?:""|null|false|\[{_JSON_WHITESPACE}]|\{{{_JSON_WHITESPACE}}}|-?0(?:\.0++)?(?:[eE][+-]?\d++)?){_JSON_WHITESPACE}\z'

# The longer lambdas are SQL strings, because every query contains several copies and strings are much faster to build.

# Given (key, place, value) structs, return the last value of each key, ordered by the key's first occurrence. The input
# must be sorted, so that each key's first and last occurrences are at the boundaries of its group.
_KEEP_LAST_VALUES = """members -> sort_array(zip_with(
    filter(members, (member, i) -> NOT member.key <=> get(members, i - 1).key),
    filter(members, (member, i) -> NOT member.key <=> get(members, i + 1).key),
    (earliest, latest) -> named_struct('place', earliest.place, 'value', latest.value))).value"""

# Strip the markers from a parsed object's keys and deduplicate them, keeping source order and each key's last value.
_NORMALIZE_MAP = f"""marked -> map_from_arrays(
    transform(array_distinct(map_keys(marked)), key -> substr(key, 2)),
    IF(size(array_distinct(map_keys(marked))) = size(marked), map_values(marked), transform(
        array(sort_array(transform(
            map_entries(marked),
            (entry, place) -> named_struct('key', entry.key, 'place', place, 'value', entry.value)))),
        {_KEEP_LAST_VALUES})[0]))"""

# Split the text after each bracket. A segment's depth follows from its overall index and its index among the opening or
# closing segments, so no running sum is needed. Control characters cannot occur in JSON, so they are safe delimiters.
_COLLAPSE_NESTED = rf"""text -> array_join(transform(
    split(array_join(sort_array(flatten(transform(array(true, false), opens -> transform(
        filter(
            transform(
                regexp_extract_all(text, r'(?:{_STRING}?|[^"\[\]{{}}]++)*+[\[\]{{}}]?', 0),
                (piece, place) -> named_struct('place', place, 'text', piece)),
            piece -> (endswith(piece.text, '[') OR endswith(piece.text, '{{')) = opens),
        (piece, earlier) -> named_struct('place', piece.place, 'text', CASE
            WHEN opens AND 2 * earlier - piece.place + 1 = {_COLLAPSE_DEPTH}
                THEN regexp_replace(piece.text, r'.\z', '\u0001$0')
            WHEN NOT opens AND piece.place - 2 * earlier = {_COLLAPSE_DEPTH} THEN piece.text || '\u0001'
            ELSE piece.text END))))).text, ''), '\u0001'),
    (part, number) -> IF(number % 2 = 0, part, '"~' || url_encode(array_join(transform(
        regexp_extract_all(part, r'{_STRING}?|[^"\s]++', 0),
        token -> IF(startswith(token, '"'), btrim(get_json_object('[' || token || ']', '$'), '[]'), token)
    ), '')) || '"')), '')"""

_EXPAND_NESTED = rf"""text -> IF(NOT contains(text, '"~'), text, array_join(transform(
    regexp_extract_all(text, r'{_STRING}|[^"]++', 0),
    part -> IF(startswith(part, '"~'), try_url_decode(btrim(part, '"~')), part)), ''))"""

# VARIANT rejects the text only if an object has duplicate keys, so nearly all values need just one pass. For the
# rest, braces are prefixed with control character 1, and keys are delimited by 2 and 3. Each iteration deduplicates the
# innermost objects and strips their markers, until a wrapper around the whole text has been processed.
_DEDUPLICATE_KEYS = rf"""text -> IF(try_parse_json(text) IS NOT NULL, text, aggregate(
    sequence(0, regexp_count(text, r'\{{')),
    '\u0001{{\u0002' || regexp_replace(
        regexp_replace(text, r'\G((?:[^"{{}}]++|{_STRING})*+)([{{}}])', '$1\u0001$2'),
        r'(?:,|(?<=\{{))(?=" )({_STRING}):', '\u0002$1\u0003') || '\u0001}}',
    (rest, step) -> IF(NOT startswith(rest, '\u0001'), rest, array_join(transform(
        regexp_extract_all(rest, r'\x01\{{[^\x01]*+\x01}}|\x01?[^\x01]++', 0),
        piece -> IF(NOT (startswith(piece, '\u0001{{') AND endswith(piece, '\u0001}}')), piece, '{{' || array_join(
            transform(
                array(sort_array(transform(
                    regexp_extract_all(piece, r'\x02([^\x01\x02]*+)', 1),
                    (member, place) ->
                        named_struct('key', substring_index(member, '\u0003', 1), 'place', place, 'value', member)))),
                {_KEEP_LAST_VALUES})[0],
            ',') || '}}')), '')),
    wrapped -> replace(substr(wrapped, 2, length(wrapped) - 2), '\u0003', ':')))"""


def _transform_with_lambda(sql_lambda: str, array_col: Column) -> Column:
    return F.call_function("transform", array_col, F.expr(sql_lambda))


def _apply_lambda(sql_lambda: str, argument: Column) -> Column:
    return _transform_with_lambda(sql_lambda, F.array(argument))[0]


def expand_nested(value: Column) -> Column:
    """Expand all collapsed subtrees in an array or object."""
    return _apply_lambda(_EXPAND_NESTED, value)


def expand_if_collapsed(value: Column) -> Column:
    """Expand a collapsed subtree, leaving other values unchanged. Required for traversal to arbitrary depth."""
    return F.when(
        value.startswith("~"),
        _apply_lambda(_COLLAPSE_NESTED, F.url_decode(F.substr(value, F.lit(2)))),
    ).otherwise(value)


def _parse(text: Column, schema: str) -> Column:
    """Insert type markers and parse the text if it is exactly one JSON value matching ``schema``.

    A space is inserted after every quote. After an opening quote it marks the string; after a closing quote it is just
    whitespace. Escaped quotes are first converted to Unicode escapes to preserve string contents. Decimals are quoted
    where needed. Neither step makes invalid JSON valid.
    """
    escaped = F.replace(
        F.replace(text, F.lit("\\\\"), F.lit("\\u005c")), F.lit('\\"'), F.lit("\\u0022")
    )
    marked = F.replace(
        F.when(text.contains('\\"'), escaped).otherwise(text), F.lit('"'), F.lit('" ')
    )
    quoted = F.regexp_replace(marked, _NEXT_FRACTION, '$1"#$2"')
    marked = F.when(text.rlike(_REFORMATTABLE_NUMBER), quoted).otherwise(marked)

    def try_parse(acc: Column, source: Column) -> Column:
        # Marked text cannot contain the unmarked sentinel key "end", so it is second only if there is no trailing text.
        plain = F.concat(source, F.lit(',"end":null}'))
        # Collapsing would hide syntax errors, so the parser must also validate the uncollapsed text.
        collapsed = F.concat(
            _apply_lambda(_COLLAPSE_NESTED, source),
            F.lit(',"end":null},"checked":'),
            source,
        )
        envelope = F.concat(
            F.lit('{"doc":{"value":'),
            F.when(acc.isNull(), plain).otherwise(collapsed),
            F.lit("}"),
        )
        parsed = F.array(
            F.from_json(
                envelope,
                f"doc map<string, {schema}>, unreadable string",
                _STRICT_JSON_OPTIONS,
            )
        )
        is_valid = F.expr(
            "found -> found.unreadable IS NULL AND get(map_keys(found.doc), 1) = 'end'"
        )
        values = F.transform(
            F.call_function("filter", parsed, is_valid),
            lambda record: record["doc"]["value"],
        )
        return F.when(F.size(acc) > 0, acc).otherwise(values)

    max_attempts = F.when(F.octet_length(text) > 2 * _COLLAPSE_DEPTH, 2).otherwise(1)
    return F.aggregate(
        F.array_repeat(marked, max_attempts),
        F.lit(None).cast(f"array<{schema}>"),
        try_parse,
    )


def _struct_schema(keys: Sequence[str], mark: str = "") -> str:
    return "struct<{}>".format(
        ", ".join(f"`{mark}{key}`: string" for key in dict.fromkeys(keys))
    )


def deduplicate_keys(value: Column) -> Column:
    """Expand an array or object and deduplicate keys at every level, keeping each key's first position and last value.

    Takes one pass over the text if there are no duplicate keys, otherwise one pass per level of object nesting.
    """
    return _transform_with_lambda(
        _DEDUPLICATE_KEYS, _transform_with_lambda(_EXPAND_NESTED, F.array(value))
    )[0]


def parse_value(text: Column) -> Column:
    """Parse JSON of any type into an encoded value. A top-level null yields the string ``null``, not SQL null."""
    return F.transform(
        _parse(text, "string"), lambda value: F.coalesce(value, F.lit("null"))
    )


def parse_members(text: Column, keys: Sequence[str]) -> Column:
    """Parse a JSON object into a struct of encoded values for ``keys``, ignoring other members."""
    return F.array_compact(_parse(text, _struct_schema(keys, mark=" "))).cast(
        f"array<{_struct_schema(keys)}>"
    )


def parse_object(text: Column) -> Column:
    """Parse a JSON object into a map of keys to encoded values, preserving key order."""
    return _transform_with_lambda(
        _NORMALIZE_MAP, F.array_compact(_parse(text, "map<string, string>"))
    )


def get_members(value: Column, keys: Sequence[str]) -> Column:
    """Extract ``keys`` from an encoded object as a struct of encoded values."""
    return F.from_json(
        value, _struct_schema(keys, mark=" "), _UNLIMITED_JSON_OPTIONS
    ).cast(_struct_schema(keys))


def get_elements(value: Column) -> Column:
    """Extract the elements of an encoded array as an array of encoded values."""
    return F.from_json(value, "array<string>", _UNLIMITED_JSON_OPTIONS)


def entries_below(value: Column) -> Column:
    """Return an object's members, or an array's first element under an empty key, as ``array<struct<key, value>>``."""
    members = _apply_lambda(
        _NORMALIZE_MAP,
        F.from_json(value, "map<string, string>", _UNLIMITED_JSON_OPTIONS),
    )
    element = F.struct(
        F.lit("").alias("key"), F.get(get_elements(value), 0).alias("value")
    )
    return (
        F.when(value.startswith("{"), F.map_entries(members))
        .when(value.startswith("["), F.array(element))
        .otherwise(F.array())
    )


def rename_keys(value: Column, key_mapping: Column) -> Column:
    """Rename an encoded object's keys using ``key_mapping``. On a collision, the renamed member takes precedence."""

    def serialize_entry(entry: Column) -> Column:
        key = F.concat(F.lit(" "), F.coalesce(key_mapping[entry["key"]], entry["key"]))
        member = entry["value"]
        serialized = F.when(
            F.substring(member, 1, 1).isin(" ", "#"), _quote_json_string(member)
        ).otherwise(member)
        return F.concat(
            _quote_json_string(key), F.lit(":"), F.coalesce(serialized, F.lit("null"))
        )

    def to_sortable_entry(entry: Column, index: Column) -> Column:
        return F.struct(
            key_mapping[entry["key"]].isNotNull(),
            index.alias("place"),
            serialize_entry(entry).alias("text"),
        )

    renamed_last = F.array_join(
        F.sort_array(F.transform(entries_below(value), to_sortable_entry))["text"], ","
    )
    return F.when(
        F.size(key_mapping) > 0, F.concat(F.lit("{"), renamed_last, F.lit("}"))
    ).otherwise(value)


def _quote_json_string(text: Column) -> Column:
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def type_name(value: Column) -> Column:
    """Return the JSON type of an encoded value: null, string, array, object, boolean or number."""
    first_char = F.substring(value, 1, 1)
    return (
        F.when(value.isNull() | (first_char == "n"), "null")
        .when(first_char == " ", "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def is_truthy(value: Column) -> Column:
    """Return false for null, false, zero, ``""``, ``[]`` and ``{}``, and true otherwise."""
    return F.coalesce(~value.rlike(_FALSY), F.lit(False))


def is_falsy_json(text: Column) -> Column:
    """Check whether raw text is a falsy JSON value. The leading characters determine this, so no parsing is needed."""
    return F.coalesce(text.rlike(_FALSY_TEXT), F.lit(False))


def as_text(value: Column) -> Column:
    """Decode a value to text: strings unquoted, numbers verbatim, and other types as compact JSON in source key order."""
    # Spark serializes emoji inside arrays and objects as escaped surrogate pairs. Parsing the JSON text as a string,
    # with all other escapes protected, decodes only those pairs.
    unmarked = F.regexp_replace(deduplicate_keys(value), _NESTED_TYPE_MARKER, "$1$2")
    protected = F.replace(unmarked, F.lit("\\\\"), F.lit("\\u005c\\u005c"))
    escaped = F.regexp_replace(
        protected, rf'"|\\(?!u005c|{_SURROGATE_PAIR_HALF})', r"\\$0"
    )
    compact_json = F.get_json_object(
        F.concat(F.lit('["'), escaped, F.lit('"]')), "$[0]"
    )
    first_char = F.substring(value, 1, 1)
    return (
        F.when(first_char.isin(" ", "#"), F.substr(value, F.lit(2)))
        .when(first_char.isin("[", "{"), compact_json)
        .otherwise(value)
    )


def as_json(value: Column) -> Column:
    """Serialize an encoded value as plain JSON text."""
    unmarked = F.substr(value, F.lit(2))
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(" "), _quote_json_string(unmarked))
        .when(value.startswith("#"), unmarked)
        .otherwise(F.regexp_replace(expand_nested(value), _NESTED_TYPE_MARKER, "$1$2"))
    )


def first_truthy_text(members: Column, keys: Sequence[str]) -> Column:
    """Return the first truthy value among ``keys`` in a parsed object as text, or null if there is none."""
    values = F.array(*(members[key] for key in keys))
    return F.get(F.transform(F.filter(values, is_truthy), as_text), 0)


def get_string_values(members: Column, keys: Sequence[str]) -> Column:
    """Return the decoded string for each of ``keys`` in a parsed object, with null for non-string values."""
    values = F.array(*(members[key] for key in keys))
    return F.transform(
        values, lambda value: F.when(value.startswith(" "), F.substr(value, F.lit(2)))
    )
