import random
from collections import Counter

import numpy as np
import pytest

from jobglean.llm import rarity
from jobglean.llm.rarity import Butterfly, compute_rarity_classes
from tests.support import executed_plan


@pytest.mark.parametrize(
    "butterfly",
    [Butterfly(1, 1), Butterfly(27, 1), Butterfly(5, 2), Butterfly(17, 3)],
    ids=str,
)
def test_rarity_classes_match_brute_force_for_any_hop_count(spark, butterfly):
    rng = random.Random(1)
    shingle_pool = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3000))]
    block_ids = rng.sample(range(butterfly.n_nodes), min(butterfly.n_nodes, 20))
    shingles_by_block = {
        block: [*rng.choices(shingle_pool, k=400), *shingle_pool[:3] * 50]
        for block in block_ids
    }
    shingles_by_block |= dict.fromkeys(block_ids[1:2], [])
    shingle_counts = Counter(
        shingle for shingles in shingles_by_block.values() for shingle in shingles
    )

    def count_block_shingles(texts):
        return np.unique(
            np.array([int(text) for text in texts.to_pylist()], np.uint64),
            return_counts=True,
        )

    rows = [
        (block, list(map(str, shingles)))
        for block, shingles in shingles_by_block.items()
    ]
    result_df = compute_rarity_classes(
        spark.createDataFrame(rows, "block long, texts array<string>"),
        butterfly,
        count_block_shingles,
    )
    assert {row.block: list(b"".join(row.classes)) for row in result_df.collect()} == {
        block: [
            (shingle_counts[shingle] - 1).bit_length()
            for shingle in sorted(set(shingles))
        ]
        for block, shingles in shingles_by_block.items()
        if shingles
    }
    assert executed_plan(result_df).count("MapInArrow") == 1


@pytest.mark.parametrize(
    "n_blocks, hops", [(1, 1), (512, 1), (513, 2), (10_000, 2), (33_000_000, 3)]
)
def test_fanout_is_bounded_for_any_block_count(n_blocks, hops):
    butterfly = Butterfly.for_blocks(n_blocks)
    assert butterfly.hops == hops and butterfly.fanout <= rarity.MAX_FANOUT
    assert n_blocks <= butterfly.n_nodes <= 1.1 * n_blocks
