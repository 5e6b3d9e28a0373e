from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobglean.llm import decontamination
from jobglean.llm.decontamination import (
    contaminated_documents,
    flag_contamination,
    smith_waterman,
    find_unsearchable_items,
)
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

ITEMS_SCHEMA = "item_id long, text string"
sequences = st.lists(st.integers(0, 3), max_size=14)


@settings(database=None, deadline=None)
@given(sequences, sequences)
def test_smith_waterman_matches_brute_force(item, passage):
    score, first, last, item_start, item_end = smith_waterman(
        np.array(item), np.array(passage)
    )
    assert score == brute_force.compute_alignment_score(item, passage)
    assert score == brute_force.compute_alignment_score(
        item[item_start:item_end], passage[first : last + 1]
    )


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir
):
    items = [
        " ".join(row["text"].split()) for row in table_rows(sample_dir, "benchmark")
    ]
    results = collect_by_doc_id(contaminated_documents(spark, sample_dir))
    for row in table_rows(sample_dir, "documents"):
        text, result = " ".join(row["text"].split()), results[row["doc_id"]]
        if any(item in text for item in items):
            assert result["similarity"] == 1
        elif result["contaminated"]:
            passage = text.lower().split()[
                result["first_word"] : result["last_word"] + 1
            ]
            assert (
                brute_force.compute_alignment_score(
                    items[result["item_id"]].lower().split(), passage
                )
                >= 16
            )


def test_flags_edited_copies_but_not_clean_rows(spark):
    item = prose(1, 40)
    long_item = prose(2, 1000)
    frequent_item = prose(3, 20)
    null_id_item = prose(4, 20)
    words = item.split()
    items = [
        (1, item),
        (7, item),
        (1, item),
        (2, long_item),
        (3, frequent_item),
        (None, null_id_item),
        (5, None),
        (6, "one"),
    ]
    contaminated = {
        1: f"{prose(10, 30)} {item} {prose(11, 30)}",
        2: ",\n".join(words).upper(),
        3: replace_random_words(item, 1, 12),
        4: " ".join(
            [*words[:9], "put", "in", *words[9:20], *words[24:33], "more", *words[33:]]
        ),
        5: f"{prose(12, 50_000)} {item}",
        6: " ".join(long_item.split()[870:900]),
        7: null_id_item,
    } | {
        100 + n: f"{prose(100 + n, 5)} {replace_random_words(frequent_item, 2, 3)}"
        for n in range(100)
    }
    clean = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                " ".join(words[:5]),
                " ".join(sorted(words)),
                prose(13, 500),
            ],
            20,
        )
    )
    docs = make_documents_df(
        spark,
        [
            *contaminated.items(),
            *clean.items(),
            (1, contaminated[1]),
            (None, item),
            (None, "fine"),
        ],
    )

    rows = collect_rows(
        flag_contamination(
            docs, spark.createDataFrame(items, ITEMS_SCHEMA), block_words=1000
        )
    )
    results = {row["doc_id"]: row for row in rows}
    assert len(rows) == len(contaminated) + len(clean) + 3 and keeps_extra_columns(rows)
    assert {row["text"] for row in rows if row["contaminated"]} == {
        *contaminated.values(),
        item,
    }
    assert (
        dict(item_id=1, n_items=2, similarity=1, first_word=30, last_word=69).items()
        <= results[1].items()
    )
    assert results[5]["first_word"] == 50_000
    assert 0.4 <= results[3]["similarity"] < 1


def test_flags_copies_without_long_exact_matches_or_ascii_spaces(spark):
    words = prose(1, 42).split()
    replacements = prose(2, 42).split()
    # Synthetic CJK text: ideographs in code point order.
    cjk_item, unrelated = (
        "".join(map(chr, range(start, start + 30))) for start in (0x4E00, 0x5000)
    )
    texts = {
        1: " ".join(
            replacements[n] if n % 3 == 2 else word for n, word in enumerate(words)
        ),
        2: "\N{NO-BREAK SPACE}".join(words),
        3: "\N{ZERO WIDTH SPACE}".join(words),
        4: f"{unrelated}{cjk_item[:15]}\N{IDEOGRAPHIC COMMA}{cjk_item[16:]}{unrelated}",
        5: unrelated + cjk_item[:5],
        6: " ".join(
            word if n % 3 == 2 else replacements[n] for n, word in enumerate(words)
        ),
    }
    items = spark.createDataFrame([(1, " ".join(words)), (2, cjk_item)], ITEMS_SCHEMA)
    results = collect_by_doc_id(
        flag_contamination(make_documents_df(spark, texts.items()), items)
    )
    assert {doc_id: row["item_id"] for doc_id, row in results.items()} == {
        1: 1,
        2: 1,
        3: 1,
        4: 2,
        5: None,
        6: None,
    }


def test_long_item_is_scored_and_located_as_a_whole(spark):
    words = prose(1, 1000).split()
    excerpts = {
        1: words,
        2: words[:128],
        3: words[300:790],
        4: words[:500] + prose(2, 10).split() + words[510:],
    }
    items = spark.createDataFrame(
        [(1, " ".join(words)), (2, "too short"), (3, None)], ITEMS_SCHEMA
    )
    docs = make_documents_df(
        spark,
        [
            (n, f"{prose(3, 7)} {' '.join(excerpt)} {prose(4, 7)}")
            for n, excerpt in excerpts.items()
        ],
    )
    results = collect_by_doc_id(flag_contamination(docs, items))
    assert {
        n: (round(row["similarity"], 3), row["first_word"], row["last_word"])
        for n, row in results.items()
    } == {
        1: (1.0, 7, 1006),
        2: (0.128, 7, 134),
        3: (0.49, 7, 496),
        4: (pytest.approx((2 * 990 - 10) / 2000, abs=0.005), 7, 1006),
    }
    assert sorted(find_unsearchable_items(items).collect()) == [(2, 2), (3, 0)]


def test_seeded_search_has_high_recall_against_exhaustive_alignment(spark):
    items = [prose(n, 30) for n in range(4)]
    texts = {
        n: f"{prose(-n, 10)} {replace_random_words(items[n % 4], n, n % 21)} {prose(n + 999, 10)}"
        for n in range(1, 211)
    }

    def is_contaminated(text):
        return any(
            brute_force.compute_alignment_score(item.split(), text.split())
            >= 0.4 * 2 * 30
            for item in items
        )

    results = collect_by_doc_id(
        flag_contamination(
            make_documents_df(spark, texts.items()),
            spark.createDataFrame(enumerate(items), ITEMS_SCHEMA),
        )
    )
    flagged_ids = {n for n in texts if results[n]["contaminated"]}
    expected_ids = {n for n in texts if is_contaminated(texts[n])}
    assert flagged_ids <= expected_ids < texts.keys() and len(flagged_ids) >= 0.9 * len(
        expected_ids
    )


def test_corpus_word_counts_are_reused_across_benchmark_blocks(spark):
    items = spark.createDataFrame([(n, prose(n, 30)) for n in range(6)], ITEMS_SCHEMA)
    docs = make_documents_df(
        spark,
        [
            (n, f"{prose(n + 50, 9)} {replace_random_words(prose(n, 30), n, n)}")
            for n in range(9)
        ],
    )
    with mock.patch.object(
        decontamination, "_word_counts", wraps=decontamination._word_counts
    ) as word_counts_spy:
        blockwise_results = collect_by_doc_id(
            flag_contamination(docs, items, block_words=60)
        )
    assert word_counts_spy.call_count == 1
    assert blockwise_results == collect_by_doc_id(flag_contamination(docs, items))
    assert {n for n, row in blockwise_results.items() if row["contaminated"]} == set(
        range(6)
    )


def test_empty_tables(spark):
    empty_items = spark.createDataFrame([], ITEMS_SCHEMA)
    items = spark.createDataFrame([(1, prose(1, 20))], ITEMS_SCHEMA)
    assert (
        not flag_contamination(
            make_documents_df(spark, [(1, prose(1, 20))]), empty_items
        )
        .first()
        .contaminated
    )
    assert flag_contamination(make_documents_df(spark, []), items).count() == 0
