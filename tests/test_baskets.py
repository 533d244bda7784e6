"""Tests for co-purchases, frequent itemsets and recommendations against brute-force counts."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, permutations

import numpy as np
import pytest

from tests.support import rows, run_sql
from tillsight.models import recommendation
from tillsight.operators import baskets
from tillsight.operators.baskets import Baskets
from tillsight.plans import products
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import create_small_table


def create_sales_df(spark, transactions):
    """Create sales with one invoice and one customer per basket, duplicating every line."""
    lines = [
        (str(n), n, code) for n, basket in enumerate(transactions) for code in basket
    ] * 2
    schema = {"invoice_no": "string", "customer_id": "bigint", "stock_code": "string"}
    return materialize(create_small_table(spark, lines, schema).repartition(3))


def generate_baskets(seed):
    rng = random.Random(seed)
    codes = [f"{prefix}{n}" for prefix in "aB" for n in range(20)]
    weights = [1 / rank for rank in range(1, len(codes) + 1)]
    sizes = rng.choices([1, 2, 3, 5, 8, 30], k=60)
    return [set(rng.choices(codes, weights, k=size)) for size in sizes] + [
        set(codes[25:])
    ] * 3


@pytest.mark.parametrize("ordinary_size", [0, 4, 9, 100])
def test_top_partners_are_independent_of_large_basket_threshold(spark, ordinary_size):
    transactions = generate_baskets(ordinary_size)
    counts = Counter(
        pair for basket in transactions for pair in permutations(basket, 2)
    )
    expected = []
    for code in sorted(set().union(*transactions)):
        partners = sorted(
            (-n, partner)
            for (item, partner), n in counts.items()
            if item == code and n > 2
        )
        expected += [
            (code, rank, partner, -n)
            for rank, (n, partner) in enumerate(partners[:3], 1)
        ]

    indexed = Baskets.of(
        create_sales_df(spark, transactions), 3, ordinary_size=ordinary_size
    )
    assert indexed.has_large == (ordinary_size < 100)
    actual = baskets.find_top_partners(indexed, best=3)
    assert (
        rows(actual, "stock_code", "position", "partner_code", "together") == expected
    )


@pytest.mark.parametrize("ordinary_size", [4, 100])
def test_finds_all_frequent_itemsets(spark, ordinary_size):
    transactions = generate_baskets(1)
    counts = Counter(
        codes
        for basket in transactions
        for n in (2, 3, 4)
        for codes in combinations(sorted(basket), n)
    )
    expected = sorted(
        (*(*codes, "", "")[:4], len(codes), n) for codes, n in counts.items() if n > 4
    )
    actual = baskets.find_frequent_itemsets(
        Baskets.of(create_sales_df(spark, transactions), 5, ordinary_size=ordinary_size)
    )
    assert rows(actual.drop("support")) == expected


def test_repeated_full_catalogue_baskets_avoid_pair_explosion(spark):
    """Enumerating the item pairs in these baskets would produce 1.6 billion rows."""
    codes = [f"{n:05d}" for n in range(20_000)]
    sales = create_sales_df(spark, [codes] * 4 + [codes[-2:]])
    actual = materialize(baskets.find_top_partners(Baskets.of(sales, 3), best=2))
    assert actual.count() == 2 * len(codes)
    assert rows(
        actual.where("stock_code IN ('00000', '19999')").drop("confidence", "lift")
    ) == [
        ("00000", 1, "00001", 4),
        ("00000", 2, "00002", 4),
        ("19999", 1, "19998", 5),
        ("19999", 2, "00000", 4),
    ]


def test_distinct_large_baskets_avoid_pair_explosion(spark):
    """Enumerating the item pairs in these baskets would produce over 200 million rows."""
    incidence = np.random.default_rng(1).random((24, 6000)) < 0.5
    codes = np.array([f"{n:04d}" for n in range(6000)])
    cooccurrence = incidence.T.astype(np.float32) @ incidence
    np.fill_diagonal(cooccurrence, 0)
    expected = [
        (codes[item], rank, codes[partner], counts[partner])
        for item, counts in enumerate(cooccurrence.astype(np.int8))
        for rank, partner in enumerate(np.argsort(-counts, kind="stable")[:5], start=1)
        if counts[partner] >= 3
    ]
    sales = create_sales_df(spark, [codes[basket].tolist() for basket in incidence])
    actual = baskets.find_top_partners(Baskets.of(sales, 3), best=5)
    assert (
        rows(actual, "stock_code", "position", "partner_code", "together") == expected
    )


def test_multi_word_bitmaps_match_pair_counts_across_blocks(spark, as_if_huge):
    transactions = [basket for seed in range(3) for basket in generate_baskets(seed)]
    sales = create_sales_df(spark, transactions)
    as_bitmaps, as_pairs = (
        Baskets.of(sales, 3, ordinary_size=size) for size in (1, 100)
    )
    assert rows(baskets.find_top_partners(as_bitmaps, 2)) == rows(
        baskets.find_top_partners(as_pairs, 2)
    )


def test_subsets_of_duplicate_baskets_are_enumerated_once(spark):
    """Without basket deduplication, the 4-itemsets alone would produce half a billion rows."""
    sales = spark.range(600_000).selectExpr(
        "string(id DIV 30) AS invoice_no", "string(id % 30) AS stock_code"
    )
    actual = baskets.find_frequent_itemsets(Baskets.of(sales, 5))
    assert rows(actual.groupBy("size", "baskets").count()) == [
        (size, 20_000, math.comb(30, size)) for size in (2, 3, 4)
    ]


def test_recommendations_prefer_co_purchases_and_fall_back_to_bestsellers(spark):
    transactions = (
        [{"pot", "lid"}] * 3 + [{"mug"}] * 9 + [{"pot"}, {"pot", "lid", "mug", "jar"}]
    )
    actual = recommendation.recommend(
        create_sales_df(spark, transactions), count=2
    ).where("customer_id > 10")
    assert rows(actual, "customer_id", "position", "stock_code") == [
        (11, 1, "pot"),
        (11, 2, "lid"),
        (12, 1, "lid"),
        (12, 2, "mug"),
    ]


def test_recommendations_are_unpurchased_complete_and_beat_bestseller_baseline(
    spark, small_dir
):
    sales = run_sql(small_dir, "clean_sales").to_pandas()
    is_history = sales.invoice_date <= sales.invoice_date.max() - timedelta(days=90)
    history = sales[is_history]
    holdout = set(zip(sales[~is_history].customer_id, sales[~is_history].stock_code))
    purchased = history.groupby("customer_id").stock_code.agg(set)
    buyer_counts = history.groupby("stock_code").customer_id.nunique()
    bestsellers = sorted(
        buyer_counts.index, key=lambda code: (-buyer_counts[code], code)
    )

    actual = (
        products.recommend_products(spark, small_dir).toPandas().sort_values("position")
    )
    assert set(actual.customer_id) == set(purchased.index)
    assert set(actual.stock_code) <= set(bestsellers)
    recommended = zip(actual.customer_id, actual.stock_code)
    assert list(actual.bought_later) == [pair in holdout for pair in recommended]
    bestseller_hits = 0
    for customer, customer_recs in actual.groupby("customer_id"):
        assert list(customer_recs.position) == list(range(1, 11))
        assert len(set(customer_recs.stock_code) - purchased[customer]) == 10
        assert customer_recs.score.is_monotonic_decreasing
        unpurchased = [
            c
            for c in bestsellers[: len(purchased[customer]) + 10]
            if c not in purchased[customer]
        ]
        bestseller_hits += sum((customer, code) in holdout for code in unpurchased[:10])
    assert actual.bought_later.sum() > 1.5 * bestseller_hits
