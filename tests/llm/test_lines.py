import random
from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

from jobglean.llm import lines
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    replace_random_words,
    keeps_extra_columns,
    prose,
)
from tests.support import collect_rows, table_rows


def test_sample_statistics_match_brute_force(spark, sample_dir):
    results = collect_by_doc_id(lines.apply_quality_rules(spark, sample_dir))
    rows = table_rows(sample_dir, "documents")
    boilerplate_ratios = brute_force.compute_boilerplate_ratios(
        [(row["doc_id"], row["text"], row["source"]) for row in rows]
    )
    for row in rows:
        result = results.pop(row["doc_id"])
        assert brute_force.text_statistics(row["text"]).items() <= result.items()
        assert result["removed_share"] == boilerplate_ratios[row["doc_id"]]
        assert result["kept"] == (
            not result["base_failed"] and boilerplate_ratios[row["doc_id"]] <= 0.5
        )
    assert not results


def test_edge_case_statistics_match_brute_force(spark):
    half_repeated = f"{prose(1, 25)} x {prose(1, 25)} {prose(2, 49)}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b a b",
        "x\nx\n \n \nx ",
        "#*$ %&|<>",
        half_repeated,
        "ab " * 60_000,
        "one",
    ]
    docs = make_documents_df(spark, [(None, text) for text in texts]).withColumn(
        "n_words", F.lit("stale")
    )
    rows = collect_rows(lines.with_text_statistics(docs))
    assert len(rows) == len(texts) and keeps_extra_columns(rows)
    for row in rows:
        assert brute_force.text_statistics(row["text"]).items() <= row.items()


def test_boilerplate_is_counted_per_host(spark):
    footer = "Copyright {} by  the Makers"
    rows = [(n, f"{prose(n, 60)}\n\n{footer.format(2000 + n)}", "a") for n in range(3)]
    rows += [
        (3, f"ok\n{footer.format(1).upper()}\r", "a"),
        (None, f"{footer.format(2)}\n{prose(4, 30_000)}", "a"),
    ]
    # Three distinct documents are exactly at the threshold, regardless of duplicate rows or lines.
    rows += [
        (10 + n, f"{footer.format(n)}\n{footer.format(n)}", "b") for n in range(3)
    ] * 2
    rows += [(20 + n, f"{prose(n, 9)}\nmenu", None) for n in range(4)]
    rows += [(30 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]

    cleaned = collect_rows(
        lines.remove_host_boilerplate(make_documents_df(spark, rows))
    )
    expected = {doc_id: text for doc_id, text, _ in rows} | {
        3: "ok",
        None: prose(4, 30_000),
    }
    expected |= {n: f"{prose(n, 60)}\n" for n in range(3)} | {
        20 + n: prose(n, 9) for n in range(4)
    }
    assert {row["doc_id"]: row["text"] for row in cleaned} == expected
    assert [row["doc_id"] for row in cleaned if row["depleted"]] == [3]
    assert len(cleaned) == len(rows) and keeps_extra_columns(cleaned)


def test_boilerplate_threshold_is_independent_of_host_size(spark):
    unique_lines = {n: prose(n, 8) for n in range(8_000)}
    notice = prose("notice", 40)
    footer = prose("footer", 2)
    at_threshold = prose("limit", 5)
    shared_lines = dict(enumerate([notice] * 36 + [footer] * 4 + [at_threshold] * 3))
    texts = unique_lines | {
        n: f"{unique_lines[n]}\n{line}" for n, line in shared_lines.items()
    }

    cleaned = collect_by_doc_id(
        lines.remove_host_boilerplate(
            make_documents_df(spark, [(n, text, "a") for n, text in texts.items()])
        )
    )
    assert {n for n, row in cleaned.items() if row["depleted"]} == set(range(36))
    assert {n: row["text"] for n, row in cleaned.items()} == texts | {
        n: unique_lines[n] for n in range(40)
    }


def test_templates_with_variable_fields_are_dropped_after_first_occurrence(spark):
    paragraph = prose(0, 80)

    def make_clean_and_raw_text(n):
        content_lines = [
            prose(100 + n, 30),
            "",
            # These lines map to the same leaf as the first template but do not match it.
            f"Posted by {prose(200 + n, 6)}",
            "Rare line" if n < 4 else prose(300 + n, 2),
        ]
        template_lines = [
            f"Posted by {prose(400 + n, 1)} in the {('news', 'sports', 'arts')[n % 3]} section today",
            f"Page {n}  of\t{n + 9}x",
            paragraph if n != 7 else paragraph.rsplit(" ", 1)[0] + " changed",
        ]
        return "\n".join(content_lines), "\n".join(template_lines + content_lines)

    rows = [(n, make_clean_and_raw_text(n)[1]) for n in range(18)] + [
        (30 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    long_text = "\n".join(prose(f"long {n}", 6) for n in range(20_000))
    rows += [
        (50, paragraph),
        (51, f"{long_text}\n{paragraph}"),
        (None, replace_random_words(paragraph, 1, 70)),
        *rows[:3],
    ]

    cleaned = collect_rows(lines.drop_template_lines(make_documents_df(spark, rows)))
    expected = (
        dict(rows)
        | {n: make_clean_and_raw_text(n)[0] for n in range(1, 18)}
        | {50: "", 51: long_text}
    )
    assert {row["doc_id"]: row["text"] for row in cleaned} == expected
    assert len(cleaned) == len(rows) and keeps_extra_columns(cleaned)


def test_long_passage_is_kept_only_in_first_document(spark):
    passage = prose(1, 51)
    at_threshold = prose(2, 50)
    single_doc_passage = prose(3, 60)
    rows = [
        (1, f"{passage}\n{at_threshold}"),
        (2, f"{at_threshold}\n{passage}\nend"),
        *[(3, f"{single_doc_passage}\n{single_doc_passage}")] * 2,
    ]
    docs = make_documents_df(spark, rows)

    cleaned = collect_rows(lines.drop_template_lines(docs))
    assert {row["doc_id"]: row["text"] for row in cleaned} == dict(rows) | {
        2: f"{at_threshold}\nend"
    }
    assert not any(
        row["n_dropped_lines"]
        for row in collect_rows(
            lines.drop_template_lines(docs, min_passage_documents=3)
        )
    )


def test_near_duplicate_passage_is_kept_only_in_first_document(spark):
    texts, expected = [], []
    # Groups of two to four near-duplicates, covering a word edit at every position after the prefix.
    for position in range(2, 60):
        words = prose(f"passage {position}", 60).split(" ")
        near_duplicates = [
            " ".join([*words[:i], "changed", *words[i + 1 :]])
            for i in range(position, min(position + 1 + position % 3, 60))
        ]
        same_leaf_only = " ".join([*words[:20], prose(f"other {position}", 40)])
        texts += [" ".join(words), same_leaf_only, *near_duplicates]
        expected += [" ".join(words), same_leaf_only, *[""] * len(near_duplicates)]
    at_threshold = [f"{prose('short', 49)} {last_word}" for last_word in ("one", "two")]

    cleaned = collect_by_doc_id(
        lines.drop_template_lines(
            make_documents_df(spark, enumerate(texts + at_threshold))
        )
    )
    assert {n: row["text"] for n, row in cleaned.items()} == dict(
        enumerate(expected + at_threshold)
    )


def test_keeps_paragraphs_with_enough_unique_content(spark):
    words = prose(1, 60).split()
    texts = {
        n: " ".join([*words[: 60 - n], *prose(f"own {n}", n).split()])
        for n in (0, 9, 10, 30)
    }
    texts |= dict.fromkeys((40, 41, 42), prose(2, 26)) | dict.fromkeys(
        (50, 51, 52), prose(3, 25)
    )
    cleaned = collect_by_doc_id(
        lines.drop_template_lines(make_documents_df(spark, texts.items()))
    )
    assert {n: row["text"] for n, row in cleaned.items()} == texts | dict.fromkeys(
        (9, 41, 42), ""
    )


def test_skewed_leaf_matches_brute_force_at_constant_cost_per_line(spark, written):
    rng = random.Random(3)
    templates = [
        prose(f"model {n}", rng.choice([1, 3, 6, 12, 28, 58])) for n in range(150)
    ]

    def make_line():
        template = rng.choice(templates[: rng.choice([15, 150])])
        n_edits = round(
            len(template.split()) * rng.choice([0, 0, 0.05, 0.1, 0.15, 0.3, 1])
        )
        return f"Same start {replace_random_words(template, rng.random(), n_edits)}"

    texts = {n: f"Same start {template}" for n, template in enumerate(templates)}
    texts |= {n: "\n".join(make_line() for _ in range(4)) for n in range(200, 400)}
    cleaned = collect_by_doc_id(
        lines.drop_template_lines(
            make_documents_df(spark, texts.items()).repartition(5)
        )
    )
    assert (
        {n: row["text"] for n, row in cleaned.items()}
        == brute_force.remove_template_lines(texts)
        != texts
    )
    comparisons = next(df for df in written if df.columns == ["line", "template"])
    assert comparisons.count() < sum(len(text.split("\n")) for text in texts.values())


def test_digit_masking_preserves_text_in_lines_without_spaces(spark):
    # The sentences, URLs and IDs are synthetic.
    def make_clean_and_raw_text(n):
        sentence = prose(n, 12, "山川日月水火木金土人天地").replace(" ", "，")
        content_lines = [
            f"{2000 + n}年{sentence}。",
            f"- {n}月{sentence[:6]}",
            f"https://example.org/{2000 + n}/{prose(n, 3).replace(' ', '-')}",
            f"{n}.5 {n + 7}kg",
        ]
        template_lines = [
            f"版权所有{2000 + n}年某某公司",
            f"Request {sha256(bytes(n)).hexdigest()} failed",
            "404",
        ]
        return "\n".join(content_lines), "\n".join(template_lines + content_lines)

    rows = [(n, make_clean_and_raw_text(n)[1]) for n in range(6)]
    cleaned = collect_by_doc_id(
        lines.drop_template_lines(make_documents_df(spark, rows))
    )
    assert {n: row["text"] for n, row in cleaned.items()} == dict(rows) | {
        n: make_clean_and_raw_text(n)[0] for n in range(1, 6)
    }


def test_cleaned_sample_has_no_frequent_lines(spark, sample_dir):
    cleaned = collect_rows(lines.documents_without_template_lines(spark, sample_dir))
    original_lines = {
        row["doc_id"]: row["text"].split("\n")
        for row in table_rows(sample_dir, "documents")
    }
    doc_frequencies = Counter(
        line for row in cleaned for line in set(row["text"].split("\n")) if line.strip()
    )
    assert max(doc_frequencies.values()) < 5
    # Longer lines are checked individually in the next test.
    short_lines = {
        line
        for doc_lines in original_lines.values()
        for line in doc_lines
        if len(line.split()) <= 50
    }
    assert len(short_lines & doc_frequencies.keys()) > 0.99 * len(short_lines)
    for row in cleaned:
        remaining = iter(original_lines.pop(row["doc_id"]))
        assert all(line in remaining for line in row["text"].splitlines())
    assert not original_lines


def test_drops_exactly_the_sample_passages_similar_to_earlier_ones(spark, sample_dir):
    passages_by_leaf, is_new = {}, {}
    for row in sorted(
        table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        for line in row["text"].split("\n"):
            if len(words := brute_force.split_words(line)) > 50:
                seen_passages = passages_by_leaf.setdefault(
                    (len(words), *words[:2]), []
                )
                max_matching_words = max(
                    (
                        sum(a == b for a, b in zip(words, other))
                        for other in seen_passages
                    ),
                    default=0,
                )
                is_new.setdefault(line, 2 * max_matching_words < len(words))
                seen_passages.append(words)

    cleaned = collect_rows(lines.documents_without_template_lines(spark, sample_dir))
    retained_passages = {
        line for row in cleaned for line in row["text"].split("\n") if line in is_new
    }
    assert retained_passages == {line for line, new in is_new.items() if new}


def test_empty_table(spark):
    docs = make_documents_df(spark, [])
    assert (
        lines.remove_host_boilerplate(lines.with_text_statistics(docs)).collect() == []
    )
    assert lines.drop_template_lines(docs, keep_first=False).collect() == []
