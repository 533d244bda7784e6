"""Edge-case tests for column expressions."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from tests.support import parse_timestamp
from tillsight.functions import dates, draws, numbers, rules
from tillsight.sources.tables import create_small_table


def apply(spark, expression, values, data_type="double"):
    df = create_small_table(spark, ([value] for value in values), {"x": data_type})
    return [row[0] for row in df.select(expression(col("x"))).collect()]


def test_elapsed_days_counts_full_24_hour_periods_across_dst(spark):
    start = parse_timestamp("2021-03-28 01:30")
    offsets = [
        timedelta(hours=23),
        timedelta(days=1),
        timedelta(days=31, microseconds=-1),
    ]
    end_times = [start + offset for offset in (*offsets, timedelta(days=31))]
    elapsed = apply(
        spark,
        lambda end: dates.elapsed_days(dates.shop_time(start), end),
        end_times,
        "timestamp_ntz",
    )
    assert elapsed == [0, 1, 30, 31]


def test_day_and_month_parsing_requires_full_english_names(spark):
    days = ["Monday", "Sunday", "sunday", "Sun", " Monday", None]
    assert apply(spark, dates.day_number, days, "string") == [
        0,
        6,
        None,
        None,
        None,
        None,
    ]
    assert apply(spark, dates.month_number, ["January", "December", ""], "string") == [
        1,
        12,
        None,
    ]


@pytest.mark.parametrize("decimals", [1, 2])
def test_number_labels_match_python_float_rounding(spark, decimals):
    rng = random.Random(1)
    values = [0.125, 2.675, 6.25, 0.05, 0.005, 0.25, 80709.925, 2.0**43 + 0.125]
    values += [n / 1000 for n in range(5, 3000, 10)] + [
        n / 100 for n in range(5, 3000, 10)
    ]
    values += [
        rng.uniform(-1, 1) * 10.0**power for power in range(2, 27) for _ in range(20)
    ]
    labels = apply(
        spark, lambda x: numbers.format_number_label(x, decimals, commas=True), values
    )
    assert labels == [f"{value:,.{decimals}f}" for value in values]


def test_money_and_percent_labels(spark):
    assert apply(spark, numbers.money_label, [80709.925, None]) == ["$80709.93", None]
    assert apply(spark, numbers.percent_label, [99.953]) == ["100.0%"]


def test_propensity_band_lower_bounds_are_inclusive(spark):
    bands = apply(spark, rules.propensity_band, [0.299, 0.3, 0.699, 0.7, None])
    assert bands == ["Low", "Moderate", "Moderate", "High", None]


def test_every_rfm_score_maps_to_a_segment(spark):
    names = ["At Risk"] * 2 + ["Potential Loyalists"] * 2 + ["Loyal Customers"] * 2
    assert (
        apply(spark, rules.rfm_segment, range(3, 13), "int")
        == names + ["Champions"] * 4
    )


def test_cluster_strategy_matches_high_and_low_in_frequency_or_spending_tier(spark):
    expected = {
        ("Recent", "High", "Low"): "High-Value Active Customers",
        ("Recent", "Medium", "Low"): "New or Low-Spend Customers",
        ("Inactive", "Low", "High"): "Churning High-Value Customers",
        ("Inactive", "Medium", "Low"): "Lapsed Customers",
        ("Recent", "Medium", "Medium"): "Moderate Value/Engagement Customers",
        ("Moderate", "High", "High"): "Moderate Value/Engagement Customers",
    }
    template = "{} customers with {} purchase frequency and {} spending"
    descriptions = [template.format(*tiers) for tiers in expected]
    assert apply(spark, rules.cluster_strategy, descriptions, "string") == list(
        expected.values()
    )


def test_holdout_split_has_expected_size_and_is_independent_of_partitioning(spark):
    def get_holdout_ids(num_partitions, seed=draws.SEED):
        ids = spark.range(0, 10_000, numPartitions=num_partitions)
        return {
            row.id for row in ids.where(draws.is_test_row(["id"], seed=seed)).collect()
        }

    assert abs(len(get_holdout_ids(1)) - 2500) <= 201
    assert get_holdout_ids(1) == get_holdout_ids(7) != get_holdout_ids(7, seed=1)
