"""Test column functions on hand-picked inputs. All malformed JSON and HTML is synthetic."""

import datetime as dt
import html
import json
import random
import time

import pytest
from pyspark.sql import functions as F

from jobglean.functions import json_values, text
from jobglean.operators.adverts import advert_contents, advert_parts
from jobglean.operators.discovery import extract_configs
from jobglean.operators.normalization import (
    POSTING_KEYS,
    extract_field_value,
    normalize_jobs,
    strip_html_tags,
    with_date_posted,
)
from tests.brute_force import values
from tests.odd_tables import (
    MALFORMED_JSON,
    EDGE_CASE_JSON,
    ROCKET,
    RandomRowGenerator,
    write_rows,
)
from tests.support import evaluate, collect_rows


def assert_expression_results(spark, expression, expected):
    assert dict(zip(expected, evaluate(spark, expression, list(expected)))) == expected


def generate_mutations(seeds, alphabet, count):
    """Yield copies of the seed strings with up to two random insertions, deletions, substitutions or truncations."""
    rng = random.Random(1)
    for _ in range(count):
        mutated = rng.choice(seeds)
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(mutated))
            mutated = (
                mutated[:pos]
                + rng.choice(["", *alphabet])
                + mutated[pos + rng.choice([0, 1, 1, 999]) :]
            )
        yield mutated


def test_json_parsing_matches_strict_parser(spark):
    generator = RandomRowGenerator(3)
    seeds = [
        *EDGE_CASE_JSON,
        *filter(None, MALFORMED_JSON),
        *(generator.posting() for _ in range(200)),
    ]
    seeds = [seed for seed in seeds if "\\ud" not in seed] + [
        json.dumps([ROCKET, "\\uD83D"], ensure_ascii=False)
    ]
    inputs = seeds + list(generate_mutations(seeds, "{}[]\",:\\ \t\n.-+eE01#'/", 6000))
    actual = evaluate(
        spark,
        F.transform(json_values.parse_value(F.col("text")), json_values.as_text),
        inputs,
    )
    object_flags = evaluate(
        spark, F.size(json_values.parse_members(F.col("text"), ["id"])), inputs
    )
    for source, as_text, is_object in zip(inputs, actual, object_flags):
        value = values.parse_json(source)
        assert (len(as_text), is_object) == (
            value is not values.INVALID,
            isinstance(value, dict),
        ), source
        if value is None or isinstance(value, (dict, list)):
            assert values.parse_json(as_text[0]) == value, source
        elif as_text:
            assert as_text == [values.as_text(value)], source


def test_duplicate_keys_keep_last_value_at_any_depth(spark):
    expected = {
        '{"city": "X", "city": "Y"}': '{"city":"Y"}',
        '[{"a": 1, "b": {"a": [], "a": [1.10, {}]}, "a": "x:"}, {"a": 2}]': '[{"a":"x:","b":{"a":[1.10,{}]}},{"a":2}]',
        '{"a": "\\"a\\":{", "ab": [1, 1, null], "\\u0061": "],"}': '{"a":"],","ab":[1,1,null]}',
        f'{{"n": [{"7" * 1100}]}}': f'{{"n":[{"7" * 1100}]}}',
    }
    assert_expression_results(
        spark, json_values.as_text(json_values.parse_value(F.col("text"))[0]), expected
    )


def compact_json(source):
    return json.dumps(json.loads(source), separators=(",", ":"), ensure_ascii=False)


def test_random_duplicate_key_handling_matches_strict_parser(spark):
    rng = random.Random(6)
    strings = [
        json.dumps(text)
        for text in (
            "a",
            "b",
            "",
            " ",
            ",",
            ":",
            "{",
            '}," a":',
            "\\",
            "\x01{",
            ',"~',
            "é",
        )
    ]

    def generate_json(depth):
        children = [
            generate_json(depth - 1) for _ in range(rng.randrange(5) if depth else 0)
        ]
        members = ",".join(f"{rng.choice(strings)}: {child}" for child in children)
        return rng.choice(
            [
                rng.choice([*strings, "1", "null"]),
                f"[{','.join(children)}]",
                *[f"{{{members}}}"] * 2,
            ]
        )

    inputs = [f"[{generate_json(4)}]" for _ in range(3000)]
    assert_expression_results(
        spark,
        json_values.as_text(json_values.parse_value(F.col("text"))[0]),
        {s: compact_json(s) for s in inputs},
    )


@pytest.mark.parametrize("repeats", [0, 1, 32_000])
def test_parses_large_object_array_in_linear_time(spark, repeats):
    objects = (
        f'{{"city":"c{n}","zip":{n}' + ',"city":"again"' * (n < repeats) + "}"
        for n in range(32_000)
    )
    locations_json = f"[{','.join(objects)}]"
    jobs_df = normalize_jobs(
        spark.createDataFrame([(f'{{"location":{locations_json}}}',)], "payload string")
    )
    start_time = time.monotonic()
    assert jobs_df.select("location").collect()[0].location == compact_json(
        locations_json
    )
    # Parsing would take minutes if it were quadratic in the number of objects.
    assert time.monotonic() - start_time < 20


def make_nested_json(depth, inner_json):
    return '{"k": [0, ' * (depth // 2) + inner_json + " ]}" * (depth // 2)


@pytest.mark.parametrize("depth", [896, 898, 900, 998, 1100, 4000])
def test_normalizes_deeply_nested_payloads(spark, depth):
    nested_json = make_nested_json(
        depth, r'{"a": 1, "b": "é ]\"~ 100% \\", "a": [2.5, {}, []]}'
    )
    payloads = [
        f'{{"x": {nested_json}, "title": "Cook"}}',
        f'{{"city": {nested_json}, "title": "Pilot", "y": {nested_json}}}',
    ]
    payloads += [
        f'{{"title": "Broken", "city": {make_nested_json(depth, inner_json)}}}'
        for inner_json in ("[1,]", "[}", '"\x01"', "[", "]")
    ]
    jobs_df = normalize_jobs(spark.createDataFrame(zip(payloads), "payload string"))
    assert {job.title: job.location for job in jobs_df.collect()} == {
        "Cook": None,
        "Pilot": compact_json(nested_json),
    }


def test_extracts_description_at_any_nesting_depth(spark):
    rows = [
        (n, '{"data": ' * n + f'{{"text": "at {n}", "data": {{}}}}' + "}" * n)
        for n in (3, 899, 1100, 2000)
    ]
    expected = {n: f"at {n}" for n, _ in rows} | {0: None}
    rows.append((0, json.dumps('a string that looks folded: "~100%"')))
    response = dict(
        kind="detail", status=200, content_type="application/json", site_url="https://s"
    )
    captures_df = spark.createDataFrame(
        [response | dict(capture_id=n, body=body) for n, body in rows]
    )
    assert {
        row.capture_id: row.description
        for row in advert_contents(captures_df).collect()
    } == expected


def test_rename_keys_supports_overwrites_and_swaps(spark):
    renames = F.from_json(
        F.lit('{"a": "b", "b": "a", "x\\"": "c"}'), "map<string, string>"
    )
    renamed = json_values.rename_keys(
        json_values.parse_value(F.col("text"))[0], renames
    )
    expected = {
        '{"a": 1.10, "b": ["]"]}': '{"b":1.10,"a":["]"]}',
        '{"x\\"": null, "c": 1, "d": "[\\"]"}': '{"c":null,"d":"[\\"]"}',
        '{"c": {"a": 1}}': '{"c":{"a":1}}',
        "{}": "{}",
    }
    assert_expression_results(spark, json_values.as_text(renamed), expected)


def test_parses_wide_object_with_duplicate_key(spark):
    source = "{" + ",".join(f'"k{n % 32_000}":{n}' for n in range(32_001)) + "}"
    (members,) = evaluate(spark, json_values.parse_object(F.col("text"))[0], [source])
    assert members == [(key, str(value)) for key, value in json.loads(source).items()]


def test_decodes_entities_of_any_length_in_links(spark):
    links = {
        f"&#{'0' * 5000}65;&#x{'0' * 40}42z": "ABz",
        f"&#{'9' * 5000};": "\ufffd",
        "?a&copy=2&amp;amp;&amp_b&notit;": "?a&copy=2&amp;&_b&notit;",
    }
    assert_expression_results(
        spark,
        advert_parts("text")["link"],
        {f'<a class=apply href="{k}">': link for k, link in links.items()},
    )


def test_preserves_number_formatting(spark):
    rng = random.Random(4)

    def generate_digits(max_length):
        return "".join(rng.choices("0123456789", k=rng.randint(1, max_length)))

    numbers = [
        f"{rng.choice(['', '-'])}{int(generate_digits(9))}.{generate_digits(10)}"
        for _ in range(20_000)
    ]
    first_element = json_values.as_text(
        F.from_json(json_values.parse_value(F.col("text"))[0], "array<string>")[0]
    )
    assert_expression_results(
        spark, first_element, {f"[{number} ]": number for number in numbers}
    )


def test_field_values(spark):
    posting = json_values.parse_members(F.col("text"), POSTING_KEYS)
    expected = {
        '{"jobId": 7, "id": null}': "7",
        '{"id": "", "jobId": "x"}': "",
        '{"id": 1, "id": 2}': "2",
        '{"id": 1, "jobId": 3, "id": null}': "3",
        '{"ID": 1}': None,
        '{"id": 1.10}': "1.10",
        '{"id": 1703352959.5}': "1703352959.5",
        '{"id": 123456789012345678901234567890}': "123456789012345678901234567890",
        '{"\\u0069d": " \\u0022 a\\" b\\u00a0"}': '" a" b',
        '{"id": {"z": "\\u00e9\\ud83d\\ude80", "a": [1e2, true]}}': f'{{"z":"é{ROCKET}","a":[1e2,true]}}',
    }
    assert_expression_results(
        spark,
        F.transform(posting, lambda members: extract_field_value(members, "job_id"))[0],
        expected,
    )


def test_truthiness_depends_on_json_type(spark):
    falsy = ["null", "false", "0", "-0", "0.00", "0e5", '""', "[]", "{ }"]
    truthy = [
        "true",
        "1",
        "0.01",
        '"0"',
        '"false"',
        '"[]"',
        '" "',
        "[null]",
        '{"a": null}',
    ]
    is_truthy = json_values.is_truthy(json_values.parse_value(F.col("text"))[0])
    assert_expression_results(
        spark, is_truthy, dict.fromkeys(falsy, False) | dict.fromkeys(truthy, True)
    )

    inputs = [None, *generate_mutations(falsy + truthy, ' \t\n\x0b{}[]"0.eE+-', 3000)]
    is_falsy_when_parsed = F.exists(
        json_values.parse_value(F.col("text")),
        lambda value: ~json_values.is_truthy(value),
    )
    assert evaluate(
        spark, json_values.is_falsy_json(F.col("text")), inputs
    ) == evaluate(spark, is_falsy_when_parsed, inputs)


def test_html_to_text(spark):
    expected = {
        None: "",
        " a  &amp; b ": "a  &amp; b",
        "<p>a &amp;lt; b</p>": "a &lt; b",
        "<b>S</b>oftware": "S oftware",
        "<style>x</style><p>a</p><SCRIPT>'</p>'</SCRIPT >b": "a b",
        "<scripted>a</scripted>": "a",
        "<p title=it's>a</p> isn't": "a isn't",
        "a<!-->b<!-- <i> -- -->c<?php ?>d</ >e": "a b c d e",
        "1 <2 <- >": "1 <2 <- >",
        'cut <a href="x': "cut",
        "cut <!-- off": "cut",
        "cut <script>off": "cut",
        "<br>&#0;&#xD800;&#99999999999999999999;&#x110000;&#;": "\N{REPLACEMENT CHARACTER}"
        * 4
        + "&#;",
    }
    assert_expression_results(spark, text.readable_text(F.col("text")), expected)


def test_decodes_named_and_numeric_entities(spark):
    entities = [f"&{name}x" for name in html.entities.html5]
    entities += [
        f"&#{code};&#x{code:x} "
        for code in (*range(32, 127), *range(128, 300), 0x1F680)
    ]
    assert_expression_results(
        spark,
        text.decode_entities(F.col("text")),
        {entity: html.unescape(entity) for entity in entities},
    )


def test_malformed_entity_decoding_matches_standard_library(spark):
    seeds = [
        "Q&A &amp; R&D",
        "&notit; &notin;",
        "a&ampb&copy=2",
        "&lt;&&gt",
        "&Eacute;t&eacute",
    ]
    expected = {
        mutated: html.unescape(mutated)
        for mutated in generate_mutations(seeds, "&;ampnot ", 3000)
    }
    assert_expression_results(spark, text.decode_entities(F.col("text")), expected)


@pytest.mark.parametrize(
    "unit",
    ["<", "<a ", '<a b="', "<!--", "<script>", "&", '\\"', "1", " ", "<i>", "</i>"],
)
def test_parses_long_repetitive_input_without_truncating_or_hanging(
    spark, tmp_path, unit
):
    body = unit * 100_000
    payload = json.dumps({"text": body + "end", "n": 1.5})
    text_field = F.transform(
        json_values.parse_object(F.col("text")),
        lambda members: json_values.as_text(members["text"]),
    )
    assert evaluate(spark, text_field, [payload, payload[:-20]]) == [[body + "end"], []]
    extraction_exprs = F.array(
        text.readable_text(F.col("text")), advert_parts("text")["markup"]
    )
    assert all(
        "start" in extracted
        for extracted in evaluate(spark, extraction_exprs, [f"<main>start{body}"])[0]
    )
    write_rows(
        tmp_path / "pages.parquet",
        "pages",
        [dict(page_id=1, html=f"<main>start{body}")],
    )
    assert "start" in strip_html_tags(spark, str(tmp_path)).first().plain_text


def test_advert_parts_finds_element_boundaries_and_links(spark):
    expected = {
        "<div><p class=description>a<b>c</div>d": "<p class=description>a<b>c",
        "<div id=detail><div>a</div></span>b</div>c": "<div id=detail><div>a</div></span>b</div>",
        "<main>a<script>'</main>'</script>b": "<main>a<script>'</main>'</script>b",
        '<div class="detail"/>a': '<div class="detail"/>',
        '<!-- <main> --><p class="Description">': None,
    }
    assert_expression_results(spark, advert_parts("text")["markup"], expected)
    links = {
        '<a href="apply?a=1&amp;b=2&copy=3&region=4" href=x>': "apply?a=1&b=2&copy=3&region=4",
        "": None,
    }
    assert_expression_results(spark, advert_parts("text")["link"], links)


@pytest.mark.parametrize(
    "damage",
    [b"caf\xe9 \xff", b'<a title="&#' + b"9" * 5000 + b';">'],
    ids=["bytes", "entity"],
)
def test_extracts_content_from_malformed_page(spark, damage):
    capture = (
        1,
        1,
        "detail",
        200,
        "text/html",
        "https://s",
        "https://s/1",
        b"<main><a href=apply>" + damage,
    )
    columns = [
        "capture_id",
        "seq",
        "kind",
        "status",
        "content_type",
        "site_url",
        "url",
        "bytes",
    ]
    captures_df = spark.createDataFrame([capture], columns).withColumn(
        "body", F.col("bytes").cast("string")
    )
    (advert,) = advert_contents(captures_df).collect()
    assert (
        advert.description.startswith("<main>")
        and advert.application_url == "https://s/apply"
    )


def test_resolves_links_relative_to_site_url(spark):
    site = "https://a.example/b/c"
    expected = {
        None: None,
        "http://x.example/../y": "http://x.example/../y",
        "mailto:a@b.example": "mailto:a@b.example",
        "//host/x": f"{site}/host/x",
        "g//h": f"{site}/g//h",
        "?y": f"{site}/?y",
        "#s": f"{site}/#s",
        ".": f"{site}/",
        "g/./h/../i?x/../y": f"{site}/g/i?x/../y",
        "..g/.h": f"{site}/..g/.h",
        "..": "https://a.example/b/",
        "../../../../g": "https://a.example/g",
    }
    assert_expression_results(
        spark, text.resolve_link(F.lit(site + "//"), F.col("text")), expected
    )


def test_dot_segment_removal_matches_stack_based_reference(spark):
    rng, expected = random.Random(6), {}
    for _ in range(3000):
        segments = rng.choices(
            ["a", "", ".", "..", "...", ".b", "c:", "\n"], k=rng.randint(1, 6)
        )
        stack = []
        for segment in segments:
            if segment == "..":
                stack = stack[:-1]
            elif segment != ".":
                stack.append(segment)
        if segments[-1] in (".", ".."):
            stack.append("")
        suffix = rng.choice(["", "?x/../y", "#/.", "?/./#/.."])
        expected[f"https://a.example/{'/'.join(segments)}{suffix}"] = (
            f"https://a.example/{'/'.join(stack)}{suffix}"
        )
    assert_expression_results(spark, text.without_dot_segments(F.col("text")), expected)


def parse_date_texts(spark, date_texts, fetched_at):
    df = spark.createDataFrame(
        [(date_text, fetched_at) for date_text in date_texts],
        "date_text string, fetched_at timestamp",
    )
    return {
        row["date_text"]: row["date_posted"]
        for row in collect_rows(with_date_posted(df))
    }


def test_date_parsing(spark):
    inputs_by_date = {
        "2024-01-15": [
            "2024-1-15T8:30:00.5z",
            "15-01-2024",
            "january 15, 2024",
            "15  Jan 2024",
            "1705276800",
        ],
        "2024-01-02": ["01/02/2024", "2024/1/2"],
        "2024-02-13": ["13/02/2024"],
        "1970-08-23": ["20240115"],
        "1969-12-31": ["-0.5"],
        "2024-03-29": ["2 Days Ago, updated"],
        "2024-03-01": ["1month ago"],
        "2023-04-01": ["1 year ago"],
        None: [
            "2024-02-30",
            "01/15/24",
            "2024-01-15T08:30:60",
            "1705276800000",
            "1e999",
            "today",
            "",
            None,
        ],
    }
    expected = {
        date_text: iso_date and dt.date.fromisoformat(iso_date)
        for iso_date, inputs in inputs_by_date.items()
        for date_text in inputs
    }
    assert (
        parse_date_texts(
            spark, expected, dt.datetime(2024, 3, 31, 0, 30, tzinfo=dt.UTC)
        )
        == expected
    )


def test_malformed_date_parsing_matches_reference_model(spark):
    seeds = [
        "2024-02-29T23:59:59.5Z",
        "12/11/2024",
        "1-2-0001",
        "May 31, 9999",
        "3 weeks ago",
        "1.5e9",
        "2024/12/31",
    ]
    inputs = list(generate_mutations(seeds, "0123456789-/:. eT,", 3000))
    now = dt.datetime(2024, 3, 31, tzinfo=dt.UTC)
    expected = {
        date_text: values.parse_standard_date(date_text, now)[1] for date_text in inputs
    }
    assert parse_date_texts(spark, expected, now) == expected


def test_normalization_handles_unicode_case_and_whitespace(spark):
    samples = [
        f"{text.WHITE_SPACE}A  B{text.WHITE_SPACE}",
        "İSTANBUL",
        "ΟΔΟΣ",
        "STRAẞE",
        "\N{ZERO WIDTH SPACE}x",
    ]
    assert_expression_results(
        spark,
        text.normalize_for_comparison("text"),
        {sample: sample.strip().lower() for sample in samples} | {None: ""},
    )


def test_vendor_name_is_configurable(spark):
    expected = {
        'window.AcmeConfig = {"limit": 5}': [5],
        'window.portalConfig = {"limit": 5}': [],
    }
    assert_expression_results(
        spark, extract_configs(F.col("text"), "acme")["page_size"], expected
    )
