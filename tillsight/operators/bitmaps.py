"""Per-product basket bitmaps and their pairwise intersection counts.

Bitmaps are stored sparsely as rows of ``product``, ``word`` and ``bits``, one row per non-zero
word of 64 baskets. This keeps even the most popular product from overloading a task.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr, lit, pmod, xxhash64

from tillsight.operators.joins import lookup_join
from tillsight.operators.ordered import RunningSum, with_window_measures
from tillsight.session import get_parallelism, register_pickle_by_value, task_rows
from tillsight.sources.scratch import materialize

register_pickle_by_value(__name__)

BLOCK_PRODUCTS = 2048

_TILE_KEY = ["own_block", "other_block"]


def build_product_bitmaps(entries: DataFrame) -> DataFrame:
    """Build and materialize product bitmaps from distinct ``basket`` and ``product`` rows."""
    entries = materialize(entries)
    baskets = materialize(entries.select("basket").distinct())
    bit_positions = materialize(
        with_window_measures(baskets, [], ["basket"], place=RunningSum(lit(1)))
    )
    return materialize(
        lookup_join(entries, bit_positions, ["basket"])
        .groupBy("product", expr("place DIV 64").alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits"))
    )


def count_overlaps(own: DataFrame, others: DataFrame, leaders: int | None) -> DataFrame:
    """Count shared baskets (``together``) per ``product``, ``partner`` and ``partner_code``.

    ``own`` bitmaps must include the minimum count ``bar``, and ``others`` must include
    ``stock_code``; both should be materialized. Each task compares one block from each side on
    their shared words. If ``leaders`` is set, it emits only that many top partners per product,
    breaking ties by lowest stock code, so the remaining pairs are counted but never shuffled.
    """
    own = _with_block_id(own, _TILE_KEY[0])
    others = _with_block_id(others, _TILE_KEY[1])
    own_words = own.select(_TILE_KEY[0], "word").distinct()
    tiles = materialize(
        own_words.join(others.select(_TILE_KEY[1], "word").distinct(), "word")
    )

    def group_by_tile(rows: DataFrame, block_column: str):
        replicated = lookup_join(rows, tiles, [block_column, "word"])
        # Fix the partition count because the data is small but expensive to process.
        partitioned = replicated.toDF(*replicated.columns).repartition(
            get_parallelism(rows.sparkSession), *_TILE_KEY
        )
        return partitioned.groupBy(*_TILE_KEY)

    cogrouped = group_by_tile(own, _TILE_KEY[0]).cogroup(
        group_by_tile(others, _TILE_KEY[1])
    )
    schema = "product bigint, partner bigint, partner_code string, together bigint"
    return cogrouped.applyInArrow(partial(_intersect_bitmaps, leaders), schema)


def _with_block_id(bitmaps: DataFrame, name: str) -> DataFrame:
    num_rows, num_products = bitmaps.agg(count("*"), count_distinct("product")).first()
    num_blocks = math.ceil(
        max(
            num_rows / task_rows(bitmaps.sparkSession), num_products / BLOCK_PRODUCTS, 1
        )
    )
    return bitmaps.withColumn(name, pmod(xxhash64("product"), lit(num_blocks)))


def _intersect_bitmaps(
    leaders: int | None, own: pa.Table, others: pa.Table
) -> pa.Table:
    left, right = (
        side.to_pandas().astype({"bits": np.uint64}) for side in (own, others)
    )
    _, product_indices, left["place"] = np.unique(left["product"], True, True)
    _, partner_indices, right["place"] = np.unique(right["stock_code"], True, True)
    pair_counts = np.zeros((len(product_indices), len(partner_indices)), np.int64)
    right_by_word = right.groupby("word")
    for word, left_rows in left.groupby("word"):
        right_rows = right_by_word.get_group(word)
        overlap = np.bitwise_count(
            np.bitwise_and.outer(left_rows["bits"].values, right_rows["bits"].values)
        )
        pair_counts[np.ix_(left_rows["place"], right_rows["place"])] += overlap

    keep_mask = pair_counts >= left["bar"].values[product_indices, None]
    if leaders is not None and leaders < len(partner_indices):
        rank_key = pair_counts * len(partner_indices) - np.arange(len(partner_indices))
        keep_mask &= rank_key >= np.partition(rank_key, -leaders, axis=1)[:, [-leaders]]
    row, column = np.nonzero(keep_mask)
    return pa.table(
        {
            "product": own["product"].take(product_indices[row]),
            "partner": others["product"].take(partner_indices[column]),
            "partner_code": others["stock_code"].take(partner_indices[column]),
            "together": pair_counts[row, column],
        }
    )
