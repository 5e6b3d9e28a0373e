"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

Each node of a signature tree stores the bitwise OR of its descendants' token bitmaps and the range of their set sizes.
This bounds the overlap between any set under one node and any set under another, so a dual-tree traversal can prune
entire pairs of subtrees. A single tree over the corpus would prune nothing, because the bitmaps of unrelated documents
would saturate its upper nodes. The job therefore builds a forest. A *link* is an edge of the similarity graph: a pair
that meets the threshold.

1. Deduplicate identical texts and compute each shingle's document frequency over the distinct texts.
2. Apply prefix filtering: with shingles ordered by ascending frequency, two similar sets must share a prefix shingle.
   A set's *anchors* are its prefix shingles that also occur in another set. Each set is assigned to the tree of one
   anchor, so that near-duplicates land in the same tree.
3. Start the dual-tree traversal at the roots of trees that share an anchor, and descend one level per join. Stop early
   where all sets under two nodes must link, so large near-duplicate clusters are counted without pairwise comparison.
4. Verify the remaining leaf pairs exactly. Each emits link counts and a spanning forest, never its matching pairs.
5. Assign group IDs using connected components.

There are no false negatives, barring a collision of 64-bit shingle hashes. A task holds at most one block of texts, one
bucket of counts or two leaves, regardless of how many duplicates a text has or how frequent a shingle is.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from jobglean.llm.rarity import Butterfly, compute_rarity_classes
from jobglean.llm.words import hash_shingles, hash_words
from jobglean.operators.history import connected_components
from jobglean.operators.partitioning import with_running_total
from jobglean.sources.folders import ensure_checkpoint_dir

_BLOCK_BYTES = 3_000_000
_BITMAP_BITS = 4096
_SETS_PER_LEAF = 256
_MATRIX_COLUMNS = 8192
_TREES_PER_SALT = 64
# Shingles in this frequency class or above occur in more sets than fit in one leaf.
_HIGH_FREQUENCY_CLASS = _SETS_PER_LEAF.bit_length()

_SET_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "n_shingles": pa.int64(),
        "tree": pa.int64(),
        "anchors": pa.list_(pa.int64()),
        "bitmap": pa.list_(pa.int64()),
        "collisions": pa.int64(),
        "shingles": pa.binary(),
        "core": pa.list_(pa.int64()),
    }
)
_LINK_SCHEMA = pa.schema(
    {"set_id": pa.int64(), "root": pa.int64(), "links": pa.int64()}
)


def _shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingles, and its sets as sorted (text index, shingle index) pairs."""
    shingles, text_indices = hash_shingles(
        *hash_words(texts, pc.ascii_lower), shingle_words
    )
    vocabulary, codes = np.unique(shingles, return_inverse=True)
    pairs = np.sort(text_indices << 32 | codes)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return vocabulary, pairs >> 32, pairs & 0xFFFFFFFF


def _count_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingles and their document frequencies within the block."""
    vocabulary, _, codes = _shingle_sets(texts, shingle_words)
    return vocabulary, np.bincount(codes)


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], shingle_words: int, percent: int
) -> Iterator[pa.RecordBatch]:
    """Compute each distinct text's set size and, if it has anchors, its tree, signature and shingles.

    Shingles unique to one set are omitted because they cannot contribute to an overlap. A set with high-frequency
    anchors also gets a ``core``: its shingles that are roughly as frequent as its last anchor, or more frequent.
    Near-duplicates have nearly identical cores.
    """
    for batch in batches:
        for texts, class_chunks in zip(batch["texts"], batch["classes"]):
            vocabulary, text_indices, codes = _shingle_sets(texts.values, shingle_words)
            classes = np.frombuffer(b"".join(class_chunks.as_py() or []), np.uint8)[
                codes
            ]
            sizes = np.bincount(text_indices, minlength=len(texts))
            end_offsets = np.cumsum(sizes)
            n_unique = np.bincount(text_indices[classes == 0], minlength=len(texts))
            prefix_lengths = sizes * (100 - percent) // 100 + 1

            signatures = [
                {"digest": hashlib.sha256(text).digest(), "n_shingles": size}
                for text, size in zip(
                    texts.values.cast(pa.binary()).to_pylist(), sizes.tolist()
                )
            ]
            for index in np.flatnonzero((sizes > 0) & (n_unique < prefix_lengths)):
                span = slice(end_offsets[index] - sizes[index], end_offsets[index])
                shingles = vocabulary[codes[span]].view(np.int64)
                anchors = np.argsort(classes[span], kind="stable")[
                    n_unique[index] : prefix_lengths[index]
                ]
                shared_shingles = shingles[classes[span] > 0]
                anchor_class = classes[span][anchors[-1]]
                bits = (
                    np.bincount(shared_shingles % _BITMAP_BITS, minlength=_BITMAP_BITS)
                    > 0
                )
                signatures[index] |= {
                    # Near-duplicates differ in their rarest shingles but share the first in the highest anchor class.
                    "tree": shingles[np.argmax(classes[span] == anchor_class)],
                    "anchors": shingles[anchors],
                    "bitmap": np.packbits(bits).view(np.int64),
                    "collisions": len(shared_shingles) - bits.sum(),
                    "shingles": shared_shingles.tobytes(),
                }
                if anchor_class >= _HIGH_FREQUENCY_CLASS:
                    signatures[index]["core"] = shingles[
                        classes[span] >= anchor_class - 1
                    ]
            yield pa.RecordBatch.from_pylist(signatures, _SET_SCHEMA)


def _build_signature_table(
    docs: DataFrame, n_blocks: int, shingle_words: int, percent: int
) -> DataFrame:
    """Return one ``_SET_SCHEMA`` row per distinct text.

    Texts are deduplicated map-side and shuffled once, into blocks. Each block is shingled twice, first to count
    shingles and then to apply their rarity classes, because the shingles would take more space than the texts.
    """
    butterfly = Butterfly.for_blocks(n_blocks)
    block_id = F.pmod(F.xxhash64("text"), F.lit(butterfly.n_nodes))
    blocks = docs.groupBy(F.coalesce(block_id, F.lit(0)).alias("block")).agg(
        F.collect_set("text").alias("texts")
    )
    classes = compute_rarity_classes(
        blocks, butterfly, partial(_count_shingles, shingle_words=shingle_words)
    )
    map_func = partial(
        _compute_signatures, shingle_words=shingle_words, percent=percent
    )
    return blocks.join(classes.hint("shuffle_hash"), "block", "left").mapInArrow(
        map_func, from_arrow_schema(_SET_SCHEMA)
    )


def _parent_nodes(children: DataFrame) -> DataFrame:
    """Aggregate signatures by ``tree`` and ``parent``: OR the bitmaps, merge the size ranges and union the cores.

    A union at least twice the size of the smallest core cannot prove a link, so it is dropped. This bounds node size.
    """
    zeros = F.array_repeat(F.lit(0).cast("long"), _BITMAP_BITS // 64)
    bitmap = F.aggregate(
        F.collect_list("bitmap"),
        zeros,
        lambda a, b: F.zip_with(a, b, lambda x, y: x.bitwiseOR(y)),
    )
    parents = children.groupBy("tree", F.col("parent").alias("node")).agg(
        F.collect_list("node").alias("children"),
        F.min("set_id").alias("set_id"),
        F.sum("copies").alias("copies"),
        F.min("min_size").alias("min_size"),
        F.max("max_size").alias("max_size"),
        F.max("collisions").alias("collisions"),
        bitmap.alias("bitmap"),
        F.min("min_core").alias("min_core"),
        F.array_distinct(F.flatten(F.collect_set("core"))).alias("core"),
    )
    keep_core = F.size("core") < 2 * F.col("min_core")
    return parents.withColumns(
        {
            "core": F.when(keep_core, F.col("core")),
            "min_core": F.when(keep_core, F.col("min_core")).otherwise(0),
        }
    )


def build_trees(entries: DataFrame, fanout: int) -> list[DataFrame]:
    """Build all signature trees and return one DataFrame of nodes per level, from the leaves to the roots."""
    size = F.col("n_shingles")
    core_size = F.coalesce(F.array_size("core"), F.lit(0))
    entry_nodes = entries.withColumns(
        {
            "node": F.col("set_id"),
            "parent": F.col("leaf"),
            "min_size": size,
            "max_size": size,
            "min_core": core_size,
        }
    )
    levels = [_parent_nodes(entry_nodes).checkpoint()]
    max_node_id = levels[0].agg(F.max("node")).first()[0]
    while max_node_id:
        levels.append(
            _parent_nodes(
                levels[-1].withColumn("parent", F.floor(F.col("node") / fanout))
            ).checkpoint()
        )
        max_node_id //= fanout
    return levels


def root_pairs(entries: DataFrame) -> DataFrame:
    """Return the traversal's initial root pairs: each tree with itself and with higher-ID trees that share an anchor.

    Each anchor is salted in proportion to its tree count, which spreads the pairs of a hot anchor across many tasks.
    """
    anchors = entries.select("tree", F.explode("anchors").alias("anchor")).distinct()
    n_salts = F.ceil(F.col("count") / _TREES_PER_SALT).alias("n_salts")
    shared_anchors = (
        anchors.groupBy("anchor")
        .count()
        .where(F.col("count") > 1)
        .select("anchor", n_salts)
    )
    anchor_trees = anchors.join(shared_anchors.hint("rebalance"), "anchor")
    tree_salt = F.pmod(F.xxhash64("tree"), F.col("n_salts"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1))
    root = F.lit(0).cast("long")
    return (
        anchor_trees.select("anchor", tree_salt, "tree")
        .toDF("anchor", "salt", "tree_a")
        .hint("merge")
        .join(
            anchor_trees.select("anchor", all_salts, "tree").toDF(
                "anchor", "salt", "tree_b"
            ),
            ["anchor", "salt"],
        )
        .where(F.col("tree_a") < F.col("tree_b"))
        .select("tree_a", "tree_b")
        .union(entries.select("tree", "tree"))
        .distinct()
        .select("tree_a", root.alias("node_a"), "tree_b", root.alias("node_b"))
    )


def traverse_trees(
    entries: DataFrame, levels: list[DataFrame], percent: int
) -> tuple[DataFrame, DataFrame]:
    """Traverse node pairs top-down. Return the candidate leaf pairs to verify and the fully linked node pairs.

    The overlap of two sets is at most their shared bit count plus within-set bitmap collisions. A node pair is pruned
    if this upper bound misses the threshold even for its smallest sets. The overlap is at least the sum of the two core
    sizes minus the size of the union of all cores. A node pair is accepted if this lower bound meets the threshold even
    for its largest sets.
    """
    pairs = root_pairs(entries)

    shared_bits = F.zip_with(
        "bitmap_a", "bitmap_b", lambda a, b: F.bit_count(a.bitwiseAND(b))
    )
    bitmap_bound = F.aggregate(
        shared_bits,
        F.least("collisions_a", "collisions_b"),
        lambda acc, bits: acc + bits,
    )
    max_overlap = F.least(bitmap_bound, "max_size_a", "max_size_b")
    min_overlap = (
        F.col("min_core_a")
        + F.col("min_core_b")
        - F.array_size(F.array_union("core_a", "core_b"))
    )
    may_link = (100 + percent) * max_overlap >= percent * (
        F.col("min_size_a") + F.col("min_size_b")
    )
    must_link = (100 + percent) * min_overlap >= percent * (
        F.col("max_size_a") + F.col("max_size_b")
    )
    pair_cols = [
        f"{name}_{side}"
        for side in "ab"
        for name in ("tree", "node", "set_id", "copies")
    ]

    accepted = []
    for level, nodes in reversed(list(enumerate(levels))):
        candidates = (
            pairs.join(
                nodes.toDF(*(f"{name}_a" for name in nodes.columns)),
                ["tree_a", "node_a"],
            )
            .join(
                nodes.toDF(*(f"{name}_b" for name in nodes.columns)),
                ["tree_b", "node_b"],
            )
            .where(may_link)
            .select(
                *pair_cols,
                "children_a",
                "children_b",
                must_link.eqNullSafe(True).alias("accepted"),
            )
            .checkpoint()
        )
        accepted.append(
            candidates.where(F.col("accepted")).select(
                F.lit(level).alias("level"), *pair_cols
            )
        )
        unresolved = candidates.where(~F.col("accepted"))
        pairs = (
            unresolved.select(
                "tree_a",
                F.explode("children_a").alias("node_a"),
                "tree_b",
                "children_b",
            )
            .select(
                "tree_a", "node_a", "tree_b", F.explode("children_b").alias("node_b")
            )
            .where(
                (F.col("tree_a") < F.col("tree_b"))
                | (F.col("node_a") <= F.col("node_b"))
            )
        )
    return unresolved.select("tree_a", "node_a", "tree_b", "node_b"), reduce(
        DataFrame.unionByName, accepted
    )


def _expand_accepted_pairs(
    accepted: DataFrame, assignments: DataFrame, n_levels: int, fanout: int
) -> DataFrame:
    """Expand fully linked node pairs into ``_LINK_SCHEMA`` rows: one per pair, and one per set under each node."""
    is_self_pair = (
        (F.col("tree_a") == F.col("tree_b")) & (F.col("node_a") == F.col("node_b"))
    ).alias("itself")
    node_totals = (
        accepted.select(
            "level", "tree_a", "node_a", "set_id_a", "copies_b", is_self_pair
        )
        .union(
            accepted.where(~is_self_pair).select(
                "level", "tree_b", "node_b", "set_id_b", "copies_a", is_self_pair
            )
        )
        .toDF("level", "tree", "node", "root", "partners", "itself")
        .groupBy("level", "tree", "node", "root")
        .agg(F.sum("partners").alias("partners"), F.bool_or("itself").alias("itself"))
    )
    ancestors = F.array(
        *(F.floor(F.col("leaf") / fanout**level) for level in range(n_levels))
    )
    self_links = F.when(F.col("itself"), F.col("copies")).otherwise(0)
    return (
        assignments.select(
            "tree", "set_id", "copies", F.posexplode(ancestors).alias("level", "node")
        )
        .join(node_totals, ["level", "tree", "node"])
        .select("set_id", "root", (F.col("partners") - self_links).alias("links"))
        .union(
            accepted.select(
                F.greatest("set_id_a", "set_id_b"),
                F.least("set_id_a", "set_id_b"),
                F.lit(0),
            )
        )
    )


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute intersection sizes between different sets as an incidence matrix product over their shared shingles."""
    set_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    _, codes, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    set_indices = set_indices[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]

    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, n_shared := is_shared.sum(), _MATRIX_COLUMNS):
        in_range = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(sets), min(_MATRIX_COLUMNS, n_shared - start)), np.float32
        )
        incidence[set_indices[in_range], columns[in_range] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _compare_leaves(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """For each linked set in a leaf pair, emit its linked document count and the minimum set ID reachable in that pair.

    ``sets_b`` is null when a leaf is paired with itself.
    """
    for batch in batches:
        results = []
        for sets_a, sets_b in zip(batch["sets_a"], batch["sets_b"]):
            entries = sets_a.as_py() + (sets_b.as_py() or [])
            ids, doc_counts = np.array(
                [(entry["set_id"], entry["copies"]) for entry in entries]
            ).T
            sets = [np.frombuffer(entry["shingles"], np.int64) for entry in entries]
            sizes = np.array([entry["n_shingles"] for entry in entries])
            side = (
                np.arange(len(sets)) >= len(sets_a)
                if sets_b.is_valid
                else np.arange(len(sets))
            )
            adjacency = (100 + percent) * _intersection_sizes(sets) >= percent * (
                sizes + sizes[:, None]
            )
            adjacency &= side != side[:, None]

            roots = ids
            while (
                (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1))
                < roots
            ).any():
                roots = min_roots
            results.append(
                np.stack([ids, roots, adjacency @ doc_counts])[:, adjacency.any(axis=1)]
            )
        if results:
            yield pa.RecordBatch.from_arrays(
                list(np.concatenate(results, axis=1)), schema=_LINK_SCHEMA
            )


def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    leaf_shingles: int = 131_072,
    fanout: int = 16,
) -> DataFrame:
    """Link and group documents whose word shingle sets have a Jaccard similarity of at least ``percent``.

    Returns ``doc_id``, ``n_shingles`` (set size), ``component_id`` (the minimum doc_id in the connected component) and
    ``n_links`` (the number of other linked documents, including exact duplicates). Text is tokenized on ASCII
    whitespace, with A-Z lowercased. ``leaf_shingles`` and ``fanout`` tune the tree layout and never affect the result.

    A text with fewer than ``shingle_words`` words yields one shingle. Null or blank texts have no shingles and no
    links. The threshold is inclusive, and texts are never truncated. Duplicate rows count once, rows with a null doc_id
    are dropped, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < percent <= 100 or shingle_words < 1 or fanout < 2:
        raise ValueError(
            "percent must be from 1 to 100, shingle_words at least 1 and fanout at least 2"
        )
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    ).dropna()

    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    doc_digests = (
        docs.select("doc_id", digest, F.octet_length("text").alias("n_bytes"))
        .distinct()
        .checkpoint()
    )
    distinct_texts = doc_digests.groupBy("digest").agg(
        F.min("doc_id").alias("set_id"), F.count("*").alias("copies")
    )
    total_bytes = doc_digests.agg(F.sum("n_bytes")).first()[0] or 0
    n_blocks = max(
        math.ceil(total_bytes / _BLOCK_BYTES),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    signatures = _build_signature_table(
        docs, n_blocks, shingle_words, percent
    ).checkpoint()

    # Assign sets to each tree's leaves in size order to keep the nodes' size ranges narrow.
    anchored_sets = signatures.where(F.col("tree").isNotNull())
    weight = F.greatest("n_shingles", F.lit(math.ceil(leaf_shingles / _SETS_PER_LEAF)))
    sizes = anchored_sets.select("digest", "tree", "n_shingles")
    assignments = with_running_total(
        sizes, "filled", weight, ["tree"], ["n_shingles", "digest"]
    )
    assignments = assignments.select(
        "digest",
        "tree",
        F.floor((F.col("filled") - weight) / leaf_shingles).alias("leaf"),
    )
    assignments = assignments.join(distinct_texts, "digest").checkpoint()
    entries = anchored_sets.join(assignments.drop("tree"), "digest")
    levels = build_trees(entries, fanout)
    leaf_pairs, accepted = traverse_trees(entries, levels, percent)

    leaves = entries.groupBy("tree", "leaf").agg(
        F.collect_list(F.struct("set_id", "copies", "n_shingles", "shingles"))
    )
    is_cross_leaf = (F.col("tree_a") != F.col("tree_b")) | (
        F.col("node_a") != F.col("node_b")
    )
    links = (
        leaf_pairs.join(
            leaves.toDF("tree_a", "node_a", "sets_a").hint("merge"),
            ["tree_a", "node_a"],
        )
        .join(
            leaves.toDF("tree_b", "node_b", "sets_b").hint("merge"),
            ["tree_b", "node_b"],
        )
        .select("sets_a", F.when(is_cross_leaf, F.col("sets_b")).alias("sets_b"))
        .mapInArrow(
            partial(_compare_leaves, percent=percent), from_arrow_schema(_LINK_SCHEMA)
        )
        .unionByName(_expand_accepted_pairs(accepted, assignments, len(levels), fanout))
        .checkpoint()
    )

    edges = (
        links.where(F.col("set_id") > F.col("root"))
        .select("set_id", "root")
        .toDF("high", "low")
    )
    components = connected_components(edges).withColumnRenamed("node", "set_id")
    link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    text_stats = (
        distinct_texts.join(signatures.select("digest", "n_shingles"), "digest")
        .join(components, "set_id", "left")
        .join(link_counts, "set_id", "left")
    )
    has_words = F.col("n_shingles") > 0
    return doc_digests.join(text_stats, "digest").select(
        "doc_id",
        "n_shingles",
        F.when(has_words, F.coalesce("component", "set_id"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        F.when(has_words, F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .otherwise(0)
        .alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the minimum doc_id in each ``jaccard_groups`` group, preserving all columns.

    Duplicate rows are reduced to one. Rows with a null doc_id or no words belong to no group and are retained.
    """
    groups = jaccard_groups(docs, shingle_words, percent)
    duplicates = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(duplicates, "doc_id", "left_anti").dropDuplicates(
        ["doc_id", "text"]
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents using four-word shingles and a Jaccard similarity threshold of 85%."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return jaccard_groups(docs, shingle_words=4, percent=85)
