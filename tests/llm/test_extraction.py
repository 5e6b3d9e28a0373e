import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobglean.llm.extraction import (
    extract_main_text,
    fit_block_model,
    label_pair_marginals,
    parse_page_blocks,
    viterbi,
)
from tests.llm.corpus import CONFLICTING_COLUMNS, keeps_extra_columns, prose
from tests.support import collect_rows

LABELLED_PAGES_SCHEMA = "html string, main_text string"


def made_up_page(seed):
    rng = random.Random(seed)
    blocks = [
        prose(f"{seed} {n}", rng.choice([1, 5, 40])) for n in range(rng.randint(2, 6))
    ]
    article = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}" for block in blocks[1:])
    boilerplate = [
        "<nav><a href=/>{}</a></nav>",
        "<div class=ad>{}</div>",
        "<aside><p>{}</p></aside>",
        "<div id=readerComments><p>{}</p></div>",
        "<footer>&copy; {}</footer>",
    ]
    parts = [
        template.format(prose(f"{seed} {template}", rng.choice([2, 60])))
        for template in rng.sample(boilerplate, 4)
    ]
    wrapper = rng.choice(["<article>{}</article>", "<div class=post>{}</div>"])
    parts.insert(rng.randrange(5), wrapper.format(article))
    return f"<html><title>{blocks[0]}</title><body>{''.join(parts)}", "\n".join(blocks)


@pytest.fixture(scope="module")
def model(spark):
    labelled = [*map(made_up_page, range(80)), (None, "x"), ("", None), ("", "")]
    return fit_block_model(spark.createDataFrame(labelled, LABELLED_PAGES_SCHEMA))


def test_decoding_and_marginals_match_enumeration():
    rng = np.random.default_rng(1)
    for length in range(1, 7):
        scores = rng.normal(size=length)
        distances = rng.integers(3, size=length)
        transitions = rng.normal(size=(3, 2, 2))
        potentials = np.exp(transitions[distances] + scores[:, None, None] * [0, 1])
        weights, expected = {}, np.zeros((length, 2, 2))
        for labels in itertools.product((0, 1), repeat=length):
            path = range(length), (0, *labels[:-1]), labels
            weights[labels] = potentials[path].prod()
            expected[path] += weights[labels]
        assert tuple(viterbi(scores, distances, transitions)) == max(
            weights, key=weights.get
        )
        two_chain_marginals = label_pair_marginals(
            np.tile(potentials, (2, 1, 1)), np.tile(np.arange(length), 2)
        )
        assert two_chain_marginals == pytest.approx(
            np.tile(expected / sum(weights.values()), (2, 1, 1))
        )


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a<b>b</b> \n c<br>d<p>&lt;e&gt;&nbsp;&#x1F600;&amp",
            ["ab c d", "<e> 😀&"],
        ),
        ("<div>a<div>b</div>c</div></span></p>d", ["a", "b", "c", "d"]),
        (
            '<script>"</p>"</script><style>p{}</style><!-- <p>x --><p hidden>x</p><p style="display: none">x<p>a',
            ["a"],
        ),
        ("<![odd]><p>&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";", ["A�"]),
        ("<div>" * 50_000 + "deep", ["deep"]),
    ],
    ids=["inline", "unbalanced", "unread", "references", "deep"],
)
def test_parses_leaf_blocks(html, blocks):
    assert parse_page_blocks(html)[0] == blocks


def test_extracts_main_text_from_held_out_and_edge_case_pages(spark, model):
    paragraphs = [prose(n, 20) for n in range(5000)]
    pages = [
        *map(made_up_page, [100, *range(100, 140)]),
        (None, ""),
        ("", ""),
        ("<nav><a href=/>home</a></nav>", ""),
    ]
    pages.append(
        (f"<html><body><article><p>{'<p>'.join(paragraphs)}", "\n".join(paragraphs))
    )
    extra_columns = dict.fromkeys(
        (*CONFLICTING_COLUMNS, "text", "n_chars"), F.lit("extra")
    )
    rows = collect_rows(
        extract_main_text(
            spark.createDataFrame(pages, LABELLED_PAGES_SCHEMA).withColumns(
                extra_columns
            ),
            model,
        )
    )
    assert keeps_extra_columns(rows)
    assert [(row["text"], row["n_chars"]) for row in rows] == [
        (text, len(text)) for _, text in pages
    ]


def test_empty_tables(spark, model):
    empty_df = spark.createDataFrame([], LABELLED_PAGES_SCHEMA)
    assert extract_main_text(empty_df, model).collect() == []
    single_page_df = spark.createDataFrame([made_up_page(1)], LABELLED_PAGES_SCHEMA)
    assert (
        extract_main_text(single_page_df, fit_block_model(empty_df)).first().text == ""
    )


def test_inline_ad_does_not_split_paragraph_and_ties_decode_as_boilerplate():
    assert parse_page_blocks(
        "<p>Before <span class=advert>Buy <b>now</b></span> after."
    )[0] == ["Before after.", "Buy now"]
    assert viterbi([0.0, 1.0, 0.0], [0, 0, 0], np.zeros((3, 2, 2)).tolist()) == [
        0,
        1,
        0,
    ]
