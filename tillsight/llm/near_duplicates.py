"""Near-duplicate detection with min-max hashing, verifying every match on full shingle sets.

Documents with identical sets collapse into one node. Nodes that share a band key are clustered
into a *canopy*, which reduces the problem to finding the exact groups within each canopy. Pairs are
never materialised: a task compares one block of sets and returns one edge per node. A canopy larger
than a block is first compared block by block, which connects a large near-duplicate group in linear
time. Only nodes that could still connect two different groups are then compared across blocks.

Skewed buckets, canopies and shingles are aggregated map-side before any shuffle. Each aggregate is
materialised before it is joined back, which lets Spark's skew handling split that join.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sha1,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillsight.llm import arrays, components, groups, shingles
from tillsight.sources.scratch import materialize, materialize_step

THRESHOLD = 0.8
SHINGLE_WORDS = 5
MISS_RATE = 1e-6
SETS_PER_BLOCK = 512

# Larger sets count as multiple sets towards the block size, which bounds a task's memory.
_SHINGLES_PER_SET = 1024
_MEMBERS_PER_BRIDGE = 8


def find_duplicate_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    miss_rate: float = MISS_RATE,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Label each document with its near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``kept``, ``group`` and ``text_key`` for
    each input row. ``component_id`` is the smallest id in the row's connected component, and
    ``kept`` is true when that is the row's own id.

    Texts match when the Jaccard similarity of their shingle sets is at least ``threshold``. The
    false negative rate is ``miss_rate`` at the threshold and lower above it. Texts that are null or
    have no words never match. Rows with duplicate or null ids are matched on their own texts, and
    null ids sort last. Other columns are ignored, and empty input returns an empty result.
    """
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), "text", _text_key())

    def build_groups() -> DataFrame:
        sketches = materialize(
            _compute_sketches(texts, shingle_words, threshold, miss_rate)
        )
        nodes = _deduplicate_sets(sketches)
        members = _build_canopies(nodes, block_sets)
        shingle_sets = _compute_shingle_sets(
            texts, nodes.join(members, "node", "semi"), shingle_words
        )
        roots = components.find_component_roots(
            _find_block_edges(_assign_blocks(members), shingle_sets, exact_threshold)
        )
        unresolved = _find_unresolved_members(
            members.where("blocks > 1"), roots, shingle_sets, exact_threshold
        )
        if not unresolved.isEmpty():
            cross_block_edges = _find_block_edges(
                _build_block_pairs(unresolved, block_sets),
                shingle_sets,
                exact_threshold,
            )
            roots = components.find_component_roots(cross_block_edges.union(roots))
        return _label_components(sketches, nodes, roots)

    return materialize_step(docs.sparkSession, build_groups)


def drop_duplicates(docs: DataFrame, duplicate_groups: DataFrame) -> DataFrame:
    """Keep one unchanged row of ``docs`` per group returned by ``find_duplicate_groups``.

    Rows with the same id and text count as one document, even if the text has no words.
    """
    representatives = (
        duplicate_groups.where("kept")
        .groupBy("group", "doc_id")
        .agg(F.min("text_key").alias("text_key"))
    )
    join_key = struct(col("doc_id").cast("long").alias("doc_id"), _text_key()).alias(
        "key"
    )
    return (
        docs.select(join_key, struct("*").alias("row"))
        .dropDuplicates(["key"])
        .join(
            representatives.select(struct("doc_id", "text_key").alias("key")),
            "key",
            "semi",
        )
        .select("row.*")
    )


def _text_key() -> Column:
    return unhex(sha1(col("text").cast("binary"))).alias("text_key")


def _compute_sketches(
    texts: DataFrame, shingle_words: int, threshold: float, miss_rate: float
) -> DataFrame:
    """Replace each text with its shingle set's size, 128-bit fingerprint and band keys."""
    bands = shingles.MinMaxBands(threshold, miss_rate)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            shingle_sets = shingles.compute_shingle_sets(batch["text"], shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_key": batch["text_key"],
                    "n_shingles": [len(hashes) for hashes in shingle_sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets
                    ],
                    "keys": [bands.keys(hashes) for hashes in shingle_sets],
                }
            )

    schema = "doc_id long, text_key binary, n_shingles long, fingerprint binary, keys array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per unique non-empty set, with its smallest ``doc_id`` and a text key."""
    first_values = (
        first(name).alias(name) for name in ("text_key", "n_shingles", "keys")
    )
    by_fingerprint = sketches.where("n_shingles > 0").groupBy("fingerprint")
    return groups.numbered(
        by_fingerprint.agg(F.min("doc_id").alias("doc_id"), *first_values), "node"
    )


def _set_weight() -> Column:
    return greatest(col("n_shingles") / _SHINGLES_PER_SET, lit(1.0))


def _build_canopies(nodes: DataFrame, block_sets: int) -> DataFrame:
    """Cluster nodes that share a band key into canopies.

    Returns ``canopy``, ``node`` and ``n_shingles``, with the canopy's ``blocks`` and ``hub``.

    A bucket's leader is its smallest node. Similar nodes collide in many buckets with different
    leaders, so each bucket is assigned to the canopy of its leader's own smallest leader. Any two
    nodes with a common key then share a canopy, and most nodes belong to only one. The hub is the
    member with the largest total bucket size; among near-duplicates, that is the least edited.
    """
    band_keys = nodes.select("node", explode("keys").alias("key"))
    buckets = band_keys.groupBy("key").agg(
        F.min("node").alias("leader"), count("*").alias("n")
    )
    total_bucket_size = F.sum("n").alias("n")
    collisions = band_keys.join(
        materialize(buckets.where("n > 1")).hint("merge"), "key"
    )
    node_leaders = materialize(
        collisions.groupBy("leader", "node").agg(total_bucket_size)
    )
    leader_canopies = materialize(
        node_leaders.groupBy("node").agg(F.min("leader")).toDF("leader", "canopy")
    )
    members = materialize(
        node_leaders.join(leader_canopies, "leader")
        .groupBy("canopy", "node")
        .agg(total_bucket_size)
        .join(nodes.select("node", "n_shingles"), "node")
    )
    canopy_stats = members.groupBy("canopy").agg(
        ceil(F.sum(_set_weight()) / block_sets).alias("blocks"),
        max_by("node", "n").alias("hub"),
    )
    return materialize(members.join(materialize(canopy_stats), "canopy").drop("n"))


def _compute_shingle_sets(
    texts: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute ``shingles`` for ``nodes`` only, as storing all sets would exceed the corpus size."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            shingle_sets = [
                hashes.view(np.int64)
                for hashes in shingles.compute_shingle_sets(
                    batch["text"], shingle_words
                )
            ]
            yield pa.record_batch({"node": batch["node"], "shingles": shingle_sets})

    return materialize(
        texts.select("text_key", "text")
        .dropDuplicates(["text_key"])
        .join(nodes.select("text_key", "node"), "text_key")
        .select("node", "text")
        .mapInArrow(shingle_batches, "node long, shingles array<long>")
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each canopy into overlapping blocks so that groups connect across them.

    The hub is replicated to every block, and some members are also assigned to a second block.
    """
    primary, secondary = (
        pmod(xxhash64(lit(seed), "node"), "blocks") for seed in (0, 1)
    )
    is_bridge = pmod(xxhash64("node"), lit(_MEMBERS_PER_BRIDGE)) == 0
    assignments = [
        (primary, "node"),
        (primary, "hub"),
        (when(is_bridge, secondary).otherwise(primary), "node"),
    ]
    structs = (
        struct(block.alias("block"), col(node_col).alias("node"))
        for block, node_col in assignments
    )
    return members.select("canopy", inline(array(*structs))).distinct()


def _find_block_edges(
    blocks: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges from each ``node`` to the smallest ``other`` connected to it within a block."""

    def compare_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        nodes = block["node"].to_numpy()
        roots = nodes[shingles.group_similar_sets(block["shingles"], threshold)]
        return pa.table({"node": nodes, "other": roots}).filter(nodes != roots)

    by_block = blocks.join(shingle_sets.hint("merge"), "node").groupBy(
        "canopy", "block"
    )
    return by_block.applyInArrow(compare_block, "node long, other long")


def _find_unresolved_members(
    members: DataFrame, roots: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the members, with their ``root``, that could still match a member of another group.

    The upper bound on Jaccard similarity assumes that all of a set's shingles that occur in other
    groups are shared with one set as small as the canopy's smallest. This prunes texts that share a
    canopy only because of boilerplate, and copies with too many unique edits.
    """
    members_with_roots = materialize(_with_roots(members, roots))
    if members_with_roots.isEmpty():
        return members_with_roots
    node_shingles = (
        members_with_roots.select("node", "root").distinct().join(shingle_sets, "node")
    )
    node_shingles = node_shingles.select(
        "node", "root", explode("shingles").alias("shingle")
    )
    shingle_flags = node_shingles.groupBy("shingle").agg(
        (F.min("root") != F.max("root")).alias("is_shared")
    )
    shared_shingles = node_shingles.join(
        materialize(shingle_flags.where("is_shared")), "shingle", "semi"
    )
    max_overlap = col("count")

    def can_meet_threshold(other_size: Column) -> Column:
        union_size = col("n_shingles") + greatest(other_size, max_overlap) - max_overlap
        return threshold.denominator * max_overlap >= threshold.numerator * union_size

    overlap_counts = members_with_roots.join(
        shared_shingles.groupBy("node").count(), "node"
    )
    candidates = materialize(overlap_counts.where(can_meet_threshold(max_overlap)))
    min_sizes = materialize(
        candidates.groupBy("canopy").agg(F.min("n_shingles").alias("smallest"))
    )
    return materialize(
        candidates.join(min_sizes, "canopy").where(can_meet_threshold(col("smallest")))
    )


def _build_block_pairs(members: DataFrame, block_sets: int) -> DataFrame:
    """Build blocks that pair each node outside its canopy's main group with every other member.

    These minority nodes are hashed into a canopy's first partitions and the main group into the
    rest. A block is a pair of partitions, at least one of which holds minority nodes, so a canopy
    with a single group produces no blocks.
    """
    group_weights = members.groupBy("canopy", "root").agg(
        F.sum(_set_weight()).alias("load")
    )
    layout = group_weights.groupBy("canopy").agg(
        max_by("root", struct("load", "root")).alias("main"),
        ceil((F.sum("load") - F.max("load")) / block_sets).alias("stray_parts"),
        ceil(F.max("load") / block_sets).alias("main_parts"),
    )
    multi_group_canopies = materialize(layout.where("stray_parts > 0"))
    minority_parts = col("stray_parts")
    main_parts = col("main_parts")
    node_hash = xxhash64("node")
    is_minority = col("root") != col("main")
    partition = when(is_minority, pmod(node_hash, minority_parts)).otherwise(
        minority_parts + pmod(node_hash, main_parts)
    )
    paired_partitions = sequence(
        lit(0),
        when(is_minority, minority_parts + main_parts).otherwise(minority_parts) - 1,
    )
    block = least(partition, "partner") * (minority_parts + main_parts) + greatest(
        partition, "partner"
    )
    return (
        members.join(multi_group_canopies, "canopy")
        .withColumn("partner", explode(paired_partitions))
        .select("canopy", block.alias("block"), "node")
    )


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _label_components(
    sketches: DataFrame, nodes: DataFrame, roots: DataFrame
) -> DataFrame:
    nodes_with_roots = materialize(
        _with_roots(nodes.select("node", "fingerprint", "doc_id"), roots)
    )
    min_doc_ids = nodes_with_roots.groupBy("root").agg(
        F.min("doc_id").alias("smallest")
    )
    labels = groups.salted_join(nodes_with_roots, min_doc_ids, ["root"], ["node"]).drop(
        "node", "doc_id"
    )
    labelled = groups.salted_join(
        sketches.drop("keys"), labels, ["fingerprint"], ["doc_id"], "left"
    )
    component_id = coalesce("smallest", "doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        col("root").alias("group"),
        "text_key",
    )
