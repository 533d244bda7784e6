"""Tests for near-duplicate grouping, checked against brute-force pairwise comparison."""

import random
import re
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    TEXT_SCHEMA,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows
from tillsight.llm import components, near_duplicates, queries, shingles


def reference_shingles(text):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def brute_force_groups(records, threshold_pct):
    shingle_sets = {doc_id: reference_shingles(text) for doc_id, text in records}
    group_by_id = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = group_by_id[a] | group_by_id[b]
            group_by_id.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingle_sets[n]), min(group_by_id[n]), n == min(group_by_id[n]))
        for n in sorted(shingle_sets)
    ]


def collect_duplicate_groups(spark, records, *args, **kwargs):
    docs = with_conflicting_columns(create_df(spark, records, TEXT_SCHEMA))
    groups = near_duplicates.find_duplicate_groups(docs, *args, **kwargs)
    return rows(groups, "doc_id", "n_shingles", "component_id", "kept")


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("block_sets", [512, 6])
def test_groups_match_brute_force_for_clusters_chains_and_boilerplate(
    spark, block_sets
):
    rng = random.Random(1)
    texts = [
        apply_random_edits(generate_text(1, 150), rng.randint(0, 3), rng)
        for _ in range(150)
    ]
    chain = [generate_text(2, 100)]
    while len(chain) < 40:
        chain.append(apply_random_edits(chain[-1], 1, rng))
    texts += chain + [apply_random_edits(text, 1, rng) for text in texts[:50]]
    texts += [
        f"{generate_text(3, 80)} {generate_text(100 + n, 1 + n % 20)}"
        for n in range(80)
    ]
    texts += [generate_text(4, 30)] * 50
    rng.shuffle(texts)
    records = list(enumerate(texts))
    assert collect_duplicate_groups(
        spark, records, 0.85, block_sets=block_sets
    ) == brute_force_groups(records, 85)


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    words = [f"w{n}" for n in range(24)]
    long_text = generate_text(5, 300_000)
    texts = [
        *[" ".join(words), " ".join(words[:21]), " ".join(words[4:])],
        *["A b", " a\x0b\r\nB ", "É b", "é b", "a b", "x " * 9, "x " * 5],
        *[None, "", " ", " ", long_text, long_text + " and an end"],
    ]
    records = list(enumerate(texts))
    expected = brute_force_groups(records, 85)
    assert [row[2] for row in expected] == [
        0,
        0,
        2,
        3,
        3,
        5,
        6,
        7,
        8,
        8,
        10,
        11,
        12,
        13,
        14,
        14,
    ]
    assert collect_duplicate_groups(spark, records, 0.85) == expected


def test_repeating_decimal_threshold_is_inclusive(spark):
    records = [(n, " ".join(f"w{word}" for word in range(n + 4))) for n in (2000, 3000)]
    assert collect_duplicate_groups(spark, records, 2 / 3) == [
        (2000, 2000, 2000, True),
        (3000, 3000, 2000, False),
    ]


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    a, b, c = (generate_text(seed, 100) for seed in range(3))
    records = [
        (5, a),
        (5, a),
        (7, a + " more"),
        (None, a),
        (7, b),
        (None, c),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(create_df(spark, records, TEXT_SCHEMA))
    deduplicated_df = near_duplicates.drop_duplicates(
        docs, near_duplicates.find_duplicate_groups(docs)
    )
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        (5, a),
        (7, b),
        (8, None),
        (9, ""),
        (None, c),
    ]


def test_empty_input_returns_no_groups(spark):
    assert collect_duplicate_groups(spark, []) == []


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    bands = shingles.MinMaxBands(0.85, 1e-6)
    rng = np.random.default_rng(1)
    assert 2 * len(bands.permutations) == 30 * shingles.VALUES_PER_BAND
    hash_sets = rng.integers(2**64, size=(500, 100), dtype=np.uint64)
    matches = np.array(
        [
            bands.signature(hashes[:80]) == bands.signature(hashes[20:])
            for hashes in hash_sets
        ]
    )
    assert [half.mean() for half in np.hsplit(matches, 2)] == pytest.approx(
        [0.6, 0.6], abs=0.01
    )
    assert matches.mean(axis=1).var() == pytest.approx(0.6 * 0.4 / 180, rel=0.25)


def test_shuffled_path_and_star_graphs_form_two_components(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(500, 800)),
        (999, 999),
        (1000, 1000),
    ]
    roots = components.find_component_roots(
        create_df(spark, edges, {"node": "long", "other": "long"})
    )
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 500) for n in [*range(501, 800), 999]
    ]
    assert rows(roots) == expected


def test_sample_corpus_groups_match_brute_force(spark, small_dir):
    docs = pq.read_table(Path(small_dir, "documents.parquet")).to_pydict()
    expected = brute_force_groups(zip(docs["doc_id"], docs["text"]), 85)
    assert rows(queries.near_duplicate_groups(spark, small_dir)) == expected
