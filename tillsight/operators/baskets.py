"""Market basket analysis: exact product co-occurrence counts and frequent itemsets.

A basket of n products has O(n^2) pairs, so one wholesale invoice could cost more than all others
combined. Only small baskets, whose pairs fit within the per-task row limit, are exploded, which
keeps that work linear in the number of invoice lines. Large baskets carry the same weight, but are
counted with per-product bitmaps, and only for pairs whose result they can still change.

Product ids are assigned in ascending order of frequency, so the expensive steps work on integers
and itemsets are extended from a rare product to the few that are more frequent.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillsight.functions.columns import union_by_name
from tillsight.functions.numbers import ratio
from tillsight.operators import bitmaps
from tillsight.operators.joins import lookup_join
from tillsight.operators.ordered import RunningSum, with_window_measures
from tillsight.session import run_concurrently, spread, task_rows
from tillsight.sources.scratch import materialize

MAX_ITEMSET_SIZE = 4

_PAIR_KEY = ["product", "partner"]


@dataclass(frozen=True)
class Baskets:
    """Sales baskets, filtered to the products that meet the minimum support.

    ``products`` has ``product`` (an integer id), ``stock_code``, ``baskets`` and ``large_baskets``;
    ``entries`` has ``basket``, ``product`` and ``is_large``. ``pairs`` is an upper bound on the
    total number of pairs in small baskets.
    """

    products: DataFrame
    entries: DataFrame
    count: int
    has_large: bool
    min_together: int
    pairs: int

    @classmethod
    def of(
        cls,
        sales: DataFrame,
        min_together: int,
        min_share: float = 0.0,
        ordinary_size: int | None = None,
    ) -> Baskets:
        """Index sales with minimum support count ``min_together`` and fraction ``min_share``."""
        if ordinary_size is None:
            ordinary_size = math.isqrt(2 * task_rows(sales.sparkSession))
        items = materialize(
            sales.select(col("invoice_no").alias("basket"), "stock_code").distinct()
        )
        size = F.count("*")
        basket_sizes = materialize(
            items.groupBy("basket").agg(
                (size > ordinary_size).alias("is_large"),
                when(size <= ordinary_size, size * (size - 1) / 2).alias("pairs"),
            )
        )
        basket_count, large_count, pair_count = basket_sizes.agg(
            F.count("*"), count_if("is_large"), zeroifnull(F.sum("pairs")).cast("long")
        ).first()
        min_together = max(min_together, math.ceil(round(basket_count * min_share, 6)))
        if large_count:
            large_baskets = basket_sizes.where("is_large").drop("pairs")
            items = lookup_join(items, large_baskets, ["basket"], "left").fillna(False)
        else:
            items = items.withColumn("is_large", lit(False))
        frequent_items = materialize(
            items.groupBy("stock_code")
            .agg(
                F.count("*").alias("baskets"),
                count_if("is_large").alias("large_baskets"),
            )
            .where(col("baskets") >= min_together)
        )
        frequency_order = ["baskets", "stock_code"]
        products = materialize(
            with_window_measures(
                frequent_items, [], frequency_order, product=RunningSum(lit(1))
            )
        )
        entries = lookup_join(
            items, products.select("stock_code", "product"), ["stock_code"]
        )
        entries = entries.drop("stock_code")
        return cls(
            products, entries, basket_count, large_count > 0, min_together, pair_count
        )

    def describe(self, rows: DataFrame, product: str, **aliases: str) -> DataFrame:
        """Join aliased columns from ``products``, using the ``product`` column as the join key."""
        renamed = (col(column).alias(name) for name, column in aliases.items())
        lookup = self.products.select(col("product").alias(product), *renamed)
        return lookup_join(rows, lookup, [product], costly_facts=True)


def _add_reversed_pairs(pairs: DataFrame) -> DataFrame:
    swapped = struct(col("partner").alias("product"), col("product").alias("partner"))
    value_columns = (column for column in pairs.columns if column not in _PAIR_KEY)
    return pairs.select(inline(array(struct(*_PAIR_KEY), swapped)), *value_columns)


def _set_fingerprint(*columns: str) -> Column:
    """Return a 128-bit aggregate hash that identifies a set without collecting its members."""
    halves = (
        bit_xor(xxhash64(lit(half), *columns)).alias(f"half_{half}") for half in (0, 1)
    )
    return struct(*halves).alias("fingerprint")


def _top_n_per_group(
    rows: DataFrame, group_key: str, order_by: list[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group; Spark limits them in each task before the shuffle."""
    position = row_number().over(Window.partitionBy(group_key).orderBy(*order_by))
    return rows.withColumn("position", position).where(col("position") <= n)


def _count_small_basket_pairs(baskets: Baskets) -> DataFrame:
    """Count the small baskets containing each pair, with the lower product id first.

    A product's partners in a basket are shuffled as one array, far smaller than a row per pair.
    The array holds only the more frequent partners, so it stays short for popular products.
    """
    later_products = F.slice("products", col("place") + 2, F.size("products"))
    partners = (
        spread(baskets.entries.where("NOT is_large"), baskets.pairs, "basket")
        .groupBy("basket")
        .agg(sort_array(collect_list(col("product").cast("int"))).alias("products"))
        .select("products", posexplode("products").alias("place", "product"))
        .where(col("place") + 1 < F.size("products"))
        .select(col("product").cast("long"), later_products.alias("partners"))
    )
    return (
        spread(partners, baskets.pairs, "product")
        .select(
            "product", explode(col("partners").cast("array<long>")).alias("partner")
        )
        .groupBy(*_PAIR_KEY)
        .agg(F.count("*").alias("together"))
    )


def _count_pairs(baskets: Baskets, best: int | None = None) -> DataFrame:
    """Return exact counts, in both directions, for the pairs that meet the minimum support.

    If ``best`` is set, pairs that cannot rank in a product's top ``best`` may be pruned.
    """
    pairs = _count_small_basket_pairs(baskets)
    if not baskets.has_large:
        return _add_reversed_pairs(pairs.where(col("together") >= baskets.min_together))

    pairs = baskets.describe(pairs, "product", own_large="large_baskets")
    pairs = baskets.describe(pairs, "partner", other_large="large_baskets")
    upper_bound = col("together") + least("own_large", "other_large")
    pair_bounds = pairs.select(*_PAIR_KEY, "together", upper_bound.alias("at_most"))
    pair_bounds, large_bitmaps = run_concurrently(
        pairs.sparkSession,
        lambda: _add_reversed_pairs(
            materialize(pair_bounds.where(col("at_most") >= baskets.min_together))
        ),
        lambda: bitmaps.build_product_bitmaps(
            baskets.entries.where("is_large").drop("is_large")
        ),
    )
    thresholds = _compute_partner_thresholds(baskets, pair_bounds, best)
    candidates = materialize(
        lookup_join(pair_bounds, thresholds, ["product"])
        .where("at_most >= bar")
        .select(*_PAIR_KEY, "bar", "together")
        .unionByName(
            _find_large_basket_partners(baskets, large_bitmaps, thresholds, best),
            allowMissingColumns=True,
        )
        .groupBy(*_PAIR_KEY, "bar")
        .agg(zeroifnull(F.max("together")).alias("together"))
    )
    return (
        _add_large_basket_counts(candidates, large_bitmaps)
        .where("together >= bar")
        .drop("bar")
    )


def _compute_partner_thresholds(
    baskets: Baskets, pairs: DataFrame, best: int | None
) -> DataFrame:
    """Return each product's co-occurrence threshold (``bar``) and large-basket count."""
    products = baskets.products.select("product", "large_baskets")
    if best is None:
        return products.withColumn("bar", lit(baskets.min_together))
    above_min_support = pairs.where(col("together") > baskets.min_together)
    top_n_cutoffs = (
        _top_n_per_group(above_min_support, "product", [desc("together")], best)
        .where(col("position") == best)
        .select("product", col("together").alias("bar"))
    )
    return materialize(
        products.join(top_n_cutoffs, "product", "left").fillna(baskets.min_together)
    )


def _find_large_basket_partners(
    baskets: Baskets, large_bitmaps: DataFrame, thresholds: DataFrame, best: int | None
) -> DataFrame:
    """Find partners that could meet a product's threshold through large baskets alone.

    Only products whose large-basket count meets their threshold are eligible. Products with
    identical bitmaps have the same partners, so they are deduplicated before counting: a recurring
    order for the whole catalogue is processed once, not once per product.
    """
    eligible_products = thresholds.where("large_baskets >= bar").select(
        "product", "bar"
    )
    fingerprints = materialize(
        lookup_join(large_bitmaps, eligible_products, ["product"])
        .groupBy("product", "bar")
        .agg(_set_fingerprint("word", "bits"))
    )
    representatives = materialize(
        fingerprints.groupBy("fingerprint").agg(
            *(F.min(name).alias(name) for name in ("product", "bar"))
        )
    )
    eligible_partners = baskets.products.where(
        col("large_baskets") >= baskets.min_together
    )
    overlaps = bitmaps.count_overlaps(
        materialize(
            lookup_join(large_bitmaps, representatives.drop("fingerprint"), ["product"])
        ),
        materialize(
            lookup_join(
                large_bitmaps,
                eligible_partners.select("product", "stock_code"),
                ["product"],
            )
        ),
        None if best is None else best + 1,
    )
    if best is not None:
        overlaps = _top_n_per_group(
            overlaps, "product", [desc("together"), "partner_code"], best + 1
        )
    partners = lookup_join(
        overlaps.select(*_PAIR_KEY), representatives, ["product"], costly_facts=True
    )
    return (
        lookup_join(
            fingerprints,
            materialize(partners.select("fingerprint", "partner")),
            ["fingerprint"],
        )
        .where("product != partner")
        .select(*_PAIR_KEY, "bar")
    )


def _add_large_basket_counts(pairs: DataFrame, large_bitmaps: DataFrame) -> DataFrame:
    """Add each pair's bitmap intersection size to ``together``, joining the rarer product first."""
    ordered_pairs = pairs.select(
        *_PAIR_KEY,
        "bar",
        least(*_PAIR_KEY).alias("rarer"),
        greatest(*_PAIR_KEY).alias("commoner"),
    )
    other_bitmaps = large_bitmaps.withColumnsRenamed(
        {"product": "commoner", "bits": "other_bits"}
    )
    return (
        lookup_join(
            large_bitmaps.withColumnRenamed("product", "rarer"),
            ordered_pairs,
            ["rarer"],
        )
        .join(other_bitmaps, ["word", "commoner"])
        .select(*_PAIR_KEY, "bar", expr("bit_count(bits & other_bits) AS together"))
        .unionByName(pairs)
        .groupBy(*_PAIR_KEY, "bar")
        .agg(F.sum("together").alias("together"))
    )


def find_top_partners(baskets: Baskets, best: int) -> DataFrame:
    """Return each product's top ``best`` partners by co-occurrence, with confidence and lift."""
    pairs = baskets.describe(
        _count_pairs(baskets, best),
        "partner",
        partner_code="stock_code",
        partner_baskets="baskets",
    )
    top_pairs = _top_n_per_group(
        pairs, "product", [desc("together"), "partner_code"], best
    )
    confidence = ratio("together", "baskets")
    return baskets.describe(
        top_pairs, "product", stock_code="stock_code", baskets="baskets"
    ).select(
        "stock_code",
        "position",
        "partner_code",
        "together",
        confidence.alias("confidence"),
        ratio(confidence, ratio("partner_baskets", lit(baskets.count))).alias("lift"),
    )


def _member_columns(size: int) -> list[str]:
    return [f"member_{i}" for i in range(1, size + 1)]


def _generate_candidate_itemsets(itemsets: DataFrame, size: int) -> DataFrame:
    """Generate itemsets of ``size + 1`` products whose subsets of ``size`` are all frequent."""
    members = _member_columns(size + 1)
    suffixes = itemsets.select(*members[:-1]).toDF(*members[1:])
    candidates = lookup_join(itemsets.select(*members[:-1]), suffixes, members[1:-1])
    for excluded in members[1:-1]:
        subset = [member for member in members if member != excluded]
        candidates = candidates.join(suffixes.toDF(*subset), subset, "semi")
    return materialize(candidates.select(*members))


def _prune_basket_entries(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    """Keep the entries that could be in itemsets of three or more, given the frequent pairs.

    Baskets that are identical after pruning are deduplicated, with their count in ``copies``, so
    the subsets of a recurring order are looked up only once.
    """
    paired = pairs.select(
        explode(array(*_member_columns(2))).alias("product")
    ).distinct()
    entries = lookup_join(
        baskets.entries.select("basket", "product"), paired, ["product"], "semi"
    )
    representatives = materialize(
        entries.groupBy("basket")
        .agg(_set_fingerprint("product"), F.count("*").alias("size"))
        .where("size > 2")
        .groupBy("fingerprint")
        .agg(F.min("basket").alias("basket"), F.count("*").alias("copies"))
        .drop("fingerprint")
    )
    return materialize(lookup_join(entries, representatives, ["basket"]))


def _extend_occurrences(
    occurrences: DataFrame, candidates: DataFrame, entries: DataFrame
) -> DataFrame:
    """Find the baskets containing each candidate itemset, given those containing its prefix."""
    *prefix, last_member = candidates.columns
    last_member_entries = entries.select("basket", col("product").alias(last_member))
    extended = lookup_join(occurrences, candidates, prefix)
    # Force a sort-merge join: entries compress so well that Spark would wrongly broadcast them.
    return extended.join(
        last_member_entries.hint("merge"), ["basket", last_member], "semi"
    )


def _with_stock_codes(baskets: Baskets, itemsets: DataFrame, size: int) -> DataFrame:
    code_columns = [f"product_{i}" for i in range(1, MAX_ITEMSET_SIZE + 1)]
    for member, column in zip(_member_columns(size), code_columns, strict=False):
        itemsets = baskets.describe(itemsets, member, **{column: "stock_code"})
    sorted_codes = sort_array(array(*code_columns[:size]))
    return itemsets.select(
        *(
            sorted_codes[i].alias(column)
            for i, column in enumerate(code_columns[:size])
        ),
        *(lit("").alias(column) for column in code_columns[size:]),
        lit(size).alias("size"),
        "baskets",
        ratio("baskets", lit(baskets.count)).alias("support"),
    )


def find_frequent_itemsets(baskets: Baskets) -> DataFrame:
    """Find all itemsets of two to four products that meet the minimum support, using Apriori.

    MLlib's FP-growth has no size limit and would list every subset of a repeated large order.
    """
    itemsets = materialize(
        _count_pairs(baskets)
        .where("product < partner")
        .toDF(*_member_columns(2), "baskets")
    )
    entries = _prune_basket_entries(baskets, itemsets)
    singletons = entries.withColumnRenamed("product", "member_1")
    occurrences = _extend_occurrences(
        singletons, itemsets.select(*_member_columns(2)), entries
    )
    results = [_with_stock_codes(baskets, itemsets, 2)]
    for size in range(3, MAX_ITEMSET_SIZE + 1):
        occurrences = _extend_occurrences(
            occurrences, _generate_candidate_itemsets(itemsets, size - 1), entries
        )
        if size < MAX_ITEMSET_SIZE:
            occurrences = materialize(occurrences)
        itemsets = materialize(
            occurrences.groupBy(*_member_columns(size))
            .agg(F.sum("copies").alias("baskets"))
            .where(col("baskets") >= baskets.min_together)
        )
        results.append(_with_stock_codes(baskets, itemsets, size))
    return union_by_name(results)
