import random

import pytest
from pyspark.sql import functions as F

from jobglean.llm import rarity, similarity
from jobglean.llm.similarity import (
    drop_near_duplicates,
    build_trees,
    jaccard_groups,
    group_similar_documents,
    traverse_trees,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    keeps_extra_columns,
    prose,
)
from tests.support import assert_same_rows, collect_rows, table_rows


def test_sample_documents_match_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in table_rows(sample_dir, "documents")}
    assert_same_rows(
        group_similar_documents(spark, sample_dir),
        brute_force.jaccard_groups(texts, 4, 85),
    )


def test_multi_hop_counting_produces_same_groups(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(rarity, "MAX_FANOUT", 2)
    texts = {row["doc_id"]: row["text"] for row in table_rows(sample_dir, "documents")}
    assert_same_rows(
        group_similar_documents(spark, sample_dir),
        brute_force.jaccard_groups(texts, 4, 85),
    )


def test_salting_skewed_anchor_preserves_all_tree_pairs(spark):
    anchors = {
        tree: {tree // 2, *([-1] if tree % 3 == 0 else [])} for tree in range(601)
    }
    entries = spark.createDataFrame(
        [(tree, list(tree_anchors)) for tree, tree_anchors in anchors.items()],
        ["tree", "anchors"],
    )
    tree_pairs = sorted(
        (row.tree_a, row.tree_b) for row in similarity.root_pairs(entries).collect()
    )
    assert tree_pairs == [
        (a, b) for a in anchors for b in anchors if a <= b and anchors[a] & anchors[b]
    ]


@pytest.mark.parametrize("shingle_words, percent", [(5, 80), (1, 60)])
def test_deep_trees_match_brute_force_on_edge_cases(spark, shingle_words, percent):
    base = prose(1, 120)
    long_text = prose(2, 30_000)
    chain = prose(3, 400).split()
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[base] * 40,
        base.upper().replace(" ", "\t "),
        *(replace_random_words(base, seed, seed % 4) for seed in range(60)),
        long_text,
        replace_random_words(long_text, 5, 200),
        replace_random_words(long_text, 6, 2000),
        # Adjacent sliding windows are similar, but the first and last are not.
        # The two texts after them have exactly 80% Jaccard similarity on five-word shingles.
        *(" ".join(chain[start : start + 100]) for start in range(0, 200, 8)),
        " ".join(chain[340:354]),
        " ".join(chain[340:352]),
        # These texts have no rare shingles.
        *(
            " ".join(rng.choices("abcdefghijkl", k=rng.randint(1, 9)))
            for _ in range(80)
        ),
    ]
    rng.shuffle(texts)
    rows = [(doc_id - 5, text) for doc_id, text in enumerate(texts)]
    docs = make_documents_df(spark, [*rows, *rows[:20], (None, base)])
    result_df = jaccard_groups(
        docs, shingle_words, percent, leaf_shingles=400, fanout=4
    )
    assert_same_rows(
        result_df, brute_force.jaccard_groups(dict(rows), shingle_words, percent)
    )


def test_traversal_prunes_by_bitmap_and_by_size(spark):
    low_bitmap = [-1, 0] + [0] * 62
    high_bitmap = [0, -1] + [0] * 62
    leaves = [
        (64, low_bitmap, 0),
        (64, low_bitmap, 0),
        (64, high_bitmap, 0),
        (640, low_bitmap, 576),
    ]
    entries = spark.createDataFrame(
        [(7, leaf, leaf, [7], *signature) for leaf, signature in enumerate(leaves)],
        "tree long, leaf long, set_id long, anchors array<long>, n_shingles long, bitmap array<long>, collisions long",
    ).withColumns({"copies": F.lit(1), "core": F.lit(None).cast("array<long>")})
    leaf_pairs, accepted = traverse_trees(entries, build_trees(entries, 2), 80)
    assert {(row.node_a, row.node_b) for row in leaf_pairs.collect()} == {
        (0, 0),
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 3),
    }
    assert accepted.isEmpty()


def test_large_near_duplicate_cluster_is_counted_exactly_with_few_comparisons(
    spark, monkeypatch
):
    traversals = []

    def record_traversal(*args):
        traversals.append(traverse_trees(*args))
        return traversals[-1]

    monkeypatch.setattr(similarity, "traverse_trees", record_traversal)
    base = prose(1, 110)
    near_duplicates = [f"{base} visitor{n}" for n in range(400)]
    # These texts are longer, so they fill separate leaves, and the longest match only some of the others.
    extended = [f"{base} {prose(seed, seed)}" for seed in range(2, 40)]
    rows = list(
        enumerate(
            [
                *near_duplicates,
                *near_duplicates[:30],
                *extended,
                *(replace_random_words(base, seed, 1) for seed in range(30)),
            ]
        )
    )
    result_df = jaccard_groups(
        make_documents_df(spark, rows), leaf_shingles=1000, fanout=8
    )
    assert_same_rows(result_df, brute_force.jaccard_groups(dict(rows), 5, 80))

    ((leaf_pairs, accepted),) = traversals
    assert {row.level for row in accepted.collect()} == {0, 1, 2}
    assert leaf_pairs.count() < 250


def test_deduplication_keeps_one_document_per_group(spark):
    text = prose(1, 200)
    rows = [
        (3, text),
        (2, replace_random_words(text, 1, 1)),
        (2, replace_random_words(text, 1, 1)),
        (9, text),
        (4, prose(2, 50)),
    ]
    deduplicated = collect_rows(
        drop_near_duplicates(
            make_documents_df(spark, [*rows, (5, None), (6, ""), (None, text)])
        )
    )
    assert sorted(row["doc_id"] or 0 for row in deduplicated) == [0, 2, 4, 5, 6]
    assert keeps_extra_columns(deduplicated)


def test_empty_table(spark):
    assert jaccard_groups(make_documents_df(spark, [])).count() == 0
