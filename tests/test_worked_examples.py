"""Tests on small datasets with hand-calculated expected results."""

import pytest
from pyspark.sql.functions import lit

from tests.support import parse_timestamp, make_invoice_line, rows, table
from tillsight.models.scaler import Scaler
from tillsight.operators import (
    campaigns,
    cleaning,
    clusters,
    customers,
    evaluation,
    purchases,
    rfm,
)
from tillsight.sources.schemas import FEATURES
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import create_small_table

LINES = [
    make_invoice_line("1001", 1, "2011-01-01 23:00", "A", 2, "5"),
    make_invoice_line("1001", 1, "2011-01-01 23:00", "B", 1, "10"),
    make_invoice_line("1002", 1, "2011-01-02 01:00", "A", 3, "5"),
    make_invoice_line("1003", 1, "2011-02-02 00:00", "A", 4, "5"),
    make_invoice_line("1004", 1, "2011-02-02 00:00", "B", 1, "10"),
    make_invoice_line("1005", 1, "2011-03-05 00:00", "B", 4, "10"),
    make_invoice_line("1006", 1, "2011-03-10 12:00", "A", 10, "5"),
    make_invoice_line("2001", 2, "2011-01-10 09:00", "A", 1, "5"),
    make_invoice_line("2001", 2, "2011-01-10 09:00", "A", 1, "5"),
    make_invoice_line("c2002", 2, "2011-03-09 13:00", "B", 1, "10"),
    make_invoice_line("3001", 3, "2011-01-05 10:00", "D", 1, "0.001"),
    make_invoice_line("C4001", 1, "2011-04-01 10:00", quantity=-1),
    make_invoice_line("C4002", 1, "2011-04-02 10:00"),
    make_invoice_line("4003", 4, "2011-04-03 10:00", description=None),
    make_invoice_line("4004", None, "2011-04-04 10:00"),
    make_invoice_line("4005", 4, "2011-04-05 10:00", price="0"),
    make_invoice_line("4006", 4, "2011-04-06 10:00", quantity=0),
]


@pytest.fixture(scope="module")
def lines(spark):
    return materialize(table(spark, "invoice_lines", LINES))


def test_filters_apply_before_splitting_sales_and_returns(lines):
    assert rows(cleaning.sales(lines), "invoice_no") == sorted(
        (r[0],) for r in LINES[:11]
    )
    assert rows(cleaning.returns(lines), "invoice_no") == [("C4002",)]
    assert rows(cleaning.cancellations(lines), "invoice_no", "quantity") == [
        ("C4001", 1),
        ("C4002", 1),
    ]


def test_features_and_rfm_scores_exclude_non_sale_lines(lines):
    features = customers.customer_features(cleaning.sales(lines))
    assert rows(features) == [
        (1, 0, 6, 155.0, 25, 2, 155 / 6, 25 / 6),
        (2, 0, 2, 20.0, 3, 2, 10.0, 1.5),
        (3, 64, 1, 0.001, 1, 1, 0.001, 1.0),
    ]
    assert rows(rfm.rfm_results(features), "customer_id", *rfm.SCORE_COLUMNS) == [
        (1, 4, 4, 4, 12, "Champions"),
        (2, 4, 2, 2, 8, "Loyal Customers"),
        (3, 1, 1, 1, 3, "At Risk"),
    ]


def test_repurchase_labels_and_next_value_targets(lines):
    data = purchases.prediction_data(
        materialize(purchases.purchase_events(cleaning.sales(lines)))
    )
    feature_cols = (
        "days_since_prev_purchase",
        "prev_quantity",
        "prev_total_price",
        "purchase_count",
    )
    label_cols = ("days_until_next_purchase", "will_purchase_next_month")
    assert rows(data, "customer_id", "invoice_date", *feature_cols, *label_cols) == [
        (1, parse_timestamp("2011-01-02 01:00"), 0, 3, 20.0, 5, 30, 1),
        (1, parse_timestamp("2011-02-02 00:00"), 30, 3, 15.0, 5, 31, 0),
        (1, parse_timestamp("2011-03-05 00:00"), 31, 5, 30.0, 5, 5, 1),
        (1, parse_timestamp("2011-03-10 12:00"), 5, 4, 40.0, 5, 999, 0),
        (2, parse_timestamp("2011-03-09 13:00"), 58, 2, 10.0, 2, 999, 0),
    ]
    assert rows(
        purchases.next_value_data(data), "invoice_date", "next_purchase_value"
    ) == [
        (parse_timestamp("2011-01-02 01:00"), 30.0),
        (parse_timestamp("2011-02-02 00:00"), 40.0),
    ]


@pytest.mark.parametrize(
    ("score", "values", "expected"),
    [
        ("r_quartile", [1, 2, 3, 4, 5, 6, 7, 8], [4, 4, 3, 3, 2, 2, 1, 1]),
        ("f_quartile", [1, 2, 3, 4, 5], [1, 1, 2, 3, 4]),
        ("r_quartile", [0, 0, 0, 5, 10, 15, 20, 21, 40], [4, 4, 4, 4, 3, 2, 2, 1, 1]),
        ("f_quartile", [1, 1, 1, 1, 2, 2, 3, 4, 9], [1, 1, 1, 1, 2, 2, 3, 3, 4]),
        ("m_quartile", [5, 5, 5, 5, 5, 5, 8, 10, 11], [2, 2, 2, 2, 2, 2, 3, 3, 4]),
    ],
)
def test_quartile_scores_and_median_fallback(spark, score, values, expected):
    schema = dict.fromkeys(rfm.METRICS, "double")
    scored = rfm.with_scores(
        create_small_table(spark, ([value] * 3 for value in values), schema)
    )
    assert [row[1] for row in rows(scored, "recency", score)] == expected


def test_two_clusters_get_opposite_tiers_and_single_cluster_gets_middle_tier(spark):
    stat_cols = ("recency", "frequency", "monetary", "avg_purchase_value", "percentage")
    schema = {
        "cluster_id": "bigint",
        **dict.fromkeys(stat_cols, "double"),
        "customers": "bigint",
    }
    cluster_stats = create_small_table(
        spark,
        [
            (0, 90.0, 4.25, 2000.0, 380.125, 99.96, 4998),
            (1, 160.0, 1.5, 1e5, 8e4, 0.04, 2),
        ],
        schema,
    )
    label_cols = ("percentage", "avg_purchase_value", "description")
    assert rows(clusters.build_profiles(cluster_stats), *label_cols) == [
        (
            "0.0%",
            "$80000.00",
            "Inactive customers with Low purchase frequency and High spending",
        ),
        (
            "100.0%",
            "$380.12",
            "Recent customers with High purchase frequency and Low spending",
        ),
    ]
    assert rows(clusters.build_profiles(cluster_stats.limit(1)), "description") == [
        ("Moderate customers with Medium purchase frequency and Medium spending",)
    ]


def test_campaign_conversions_are_truncated_and_zero_roi_is_not_positive(spark):
    clustered = spark.range(200).select(
        lit(0).alias("cluster_id"), lit(10.0).alias("avg_purchase_value")
    )
    plans = [
        (1, 0, 280.0, 29.0, None),
        (2, 0, 0.0, None, 100),
        (3, 0, None, 50.0, 2000),
    ]
    projected = campaigns.projected_roi(clustered, table(spark, "campaigns", plans))
    assert rows(
        projected, "campaign_id", "reached", "conversions", "roi_pct", "verdict"
    ) == [
        (1, 100, 28, 0.0, "Negative"),
        (2, 100, 5, 0.0, "Negative"),
        (3, 2000, 1000, 100.0, "Positive"),
    ]


def test_scaler_uses_population_stddev_and_zeroes_constant_features(spark):
    records = [[value, *[0.1] * 6] for value in (1.0, 3.0)]
    features = create_small_table(spark, records, dict.fromkeys(FEATURES, "double"))
    scaled = Scaler.fit(features).transform(features)
    assert rows(scaled, "z_recency", "z_monetary") == [(-1.0, 0.0), (1.0, 0.0)]


def test_metrics_are_computed_for_positive_class(spark):
    predictions = [(1, 0.9)] * 2 + [(0, 0.6)] * 2 + [(1, 0.5)] + [(0, 0.5)] * 3
    scored = create_small_table(
        spark, predictions, {"label": "int", "probability": "double"}
    )
    assert rows(evaluation.classification_metrics(scored)) == [
        (2, 2, 1, 3, 5 / 8, 1 / 2, 2 / 3, 4 / 7)
    ]
    (ranking_metrics,) = rows(evaluation.ranking_metrics(scored))
    assert ranking_metrics == pytest.approx((3, 5, 11.5 / 15, (1 + 1 + 3 / 8) / 3))
