"""Test windows, quantiles and joins against reference results, and check their skew handling."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, struct

from tests.support import rows, settings
from tillsight.operators import ordered
from tillsight.operators.joins import as_of_join, lookup_join
from tillsight.operators.ordered import (
    Following,
    Previous,
    RunningSum,
    GroupTotal,
    with_window_measures,
)
from tillsight.operators.quantiles import exact_quantiles
from tillsight.session import BROADCAST_ROWS_KEY, SHUFFLE_PARTITIONS_KEY, TASK_ROWS_KEY
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import create_small_table

QUANTILE_PROBABILITIES = [0.0, 0.25, 0.5, 0.75, 1.0]


def create_materialized_df(spark, records, **schema):
    return materialize(create_small_table(spark, records, schema).repartition(3))


def random_skewed_key(rng):
    return rng.choice(["hot", "hot", "hot", "warm", "", f"cold {rng.randrange(60)}"])


def largest_partition_fraction(df):
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_measures_match_brute_force(spark, either_size, keys):
    rng = random.Random(3)
    records = []
    for position in range(500):
        key = random_skewed_key(rng) if keys else "all"
        records.append(
            (key, position, rng.randrange(9), rng.choice([None] * 15 + [position]))
        )
    expected = []
    for _, group in groupby(sorted(records), key=lambda record: record[0]):
        group = list(group)
        for index, record in enumerate(group):
            preceding = [r[3] for r in group[:index] if r[3] is not None] or [None]
            following = [r[3] for r in group[index + 1 :] if r[3] is not None] or [None]
            sums = sum(r[2] for r in group[: index + 1]), sum(r[2] for r in group)
            expected.append((*record, preceding[-1], following[0], *sums))

    actual = with_window_measures(
        create_materialized_df(
            spark, records, key="string", place="int", amount="int", mark="int"
        ),
        keys,
        ["place"],
        before=Previous("mark"),
        after=Following("mark"),
        so_far=RunningSum("amount"),
        total=GroupTotal("amount"),
    )
    assert rows(actual) == expected


def test_window_spreads_skewed_group_across_partitions(spark):
    df = spark.range(40_000).withColumn("key", greatest(col("id"), lit(36_000)))
    with settings(
        spark, {TASK_ROWS_KEY: "2000", "spark.sql.adaptive.enabled": "false"}
    ):
        ranked = with_window_measures(df, ["key"], ["id"], rank=RunningSum(lit(1)))
        assert largest_partition_fraction(ranked.where("rank > 0")) < 0.3


def test_high_parallelism_yields_multiple_ranges_per_partition(spark):
    df = spark.range(300_000)
    with settings(spark, {TASK_ROWS_KEY: "16", SHUFFLE_PARTITIONS_KEY: "3000"}):
        assert ordered._sample_range_boundaries(df, [], struct("id")).count > 3 * 3000
        ranked = with_window_measures(df, [], ["id"], rank=RunningSum(lit(1)))
        assert ranked.where("rank = id + 1").count() == 300_000


def test_quantiles_match_numpy_with_heavy_ties_and_tiny_groups(spark, either_size):
    rng = random.Random(4)
    records = [
        (random_skewed_key(rng), rng.choice([1, 1, 1, rng.randrange(9)]), rng.random())
        for _ in range(400)
    ]
    df = create_materialized_df(
        spark, records, key="string", tied="bigint", spread="double"
    )

    grouped = exact_quantiles(
        df, ["tied", "spread"], QUANTILE_PROBABILITIES, by=["key"]
    ).collect()
    assert {row.key: row.row_count for row in grouped} == Counter(r[0] for r in records)
    for row in grouped:
        group_values = [record[1:] for record in records if record[0] == row.key]
        np.testing.assert_allclose(
            [row.tied, row.spread],
            np.quantile(group_values, QUANTILE_PROBABILITIES, axis=0).T,
        )

    (overall,) = exact_quantiles(df, ["spread"], QUANTILE_PROBABILITIES).collect()
    np.testing.assert_allclose(
        overall.spread, np.quantile([r[2] for r in records], QUANTILE_PROBABILITIES)
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_builtin_join(spark, either_size, how):
    rng = random.Random(5)
    records = [
        (rng.choice([random_skewed_key(rng), None]), rng.randrange(50))
        for _ in range(400)
    ]
    facts = create_materialized_df(spark, records, key="string", amount="int")
    lookup = create_materialized_df(
        spark, [("hot", 1), ("hot", 2), ("", 3), ("unused", 4)], key="string", n="int"
    )
    assert rows(lookup_join(facts, lookup, ["key"], how)) == rows(
        facts.join(lookup, "key", how)
    )


def test_lookup_join_keeps_all_rows_when_hot_keys_exceed_salting_limit(
    spark, as_if_huge
):
    facts = spark.range(20_000).withColumn("key", col("id") % 500)
    lookup = spark.range(500).toDF("key")
    assert rows(lookup_join(facts, lookup, ["key"])) == rows(facts.join(lookup, "key"))


def test_lookup_join_spreads_hot_key_across_partitions(spark):
    facts = spark.range(40_000).withColumn("key", greatest(col("id"), lit(36_000)))
    lookup = spark.range(40_000).toDF("key")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(
        spark, {TASK_ROWS_KEY: "500", BROADCAST_ROWS_KEY: "0", **shuffle_join_conf}
    ):
        assert largest_partition_fraction(lookup_join(facts, lookup, ["key"])) < 0.3


@pytest.mark.parametrize("direction", ["before", "at_or_before", "after"])
def test_as_of_join_matches_brute_force(spark, either_size, direction):
    rng = random.Random(6)
    queries = [
        (random_skewed_key(rng), rng.choice([50, rng.randrange(100)]), n % 200)
        for n in range(300)
    ]
    events = sorted(
        {(random_skewed_key(rng), rng.randrange(0, 100, 10)) for _ in range(25)}
    )

    def find_nearest_event_time(key, query_time):
        event_times = [ts for event_key, ts in events if event_key == key]
        if direction == "after":
            return min((ts for ts in event_times if ts > query_time), default=None)
        return max(
            (ts for ts in event_times if ts < query_time + (direction != "before")),
            default=None,
        )

    joined = as_of_join(
        create_materialized_df(spark, queries, key="string", asked_at="int", n="int"),
        create_materialized_df(spark, events, key="string", happened_at="int"),
        ["key"],
        "asked_at",
        "happened_at",
        direction,
    )
    assert rows(joined) == [
        (*record, find_nearest_event_time(*record[:2])) for record in sorted(queries)
    ]
