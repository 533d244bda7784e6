"""Report tests on a three-customer dataset with hand-calculated expected results."""

from datetime import date

import pytest

from tests.support import parse_timestamp, make_invoice_line, rows, write_tables
from tillsight.operators import clusters
from tillsight.plans import catalog
from tillsight.sources.tables import create_small_table

JANUARY, FEBRUARY, MARCH = (date(2021, month, 1) for month in (1, 2, 3))
LINES = [
    make_invoice_line("1", 1, "2021-01-01", price="10"),
    make_invoice_line("2", 1, "2021-01-21", price="10"),
    make_invoice_line("3", 1, "2021-02-10", price="30"),
    make_invoice_line("4", 1, "2021-03-02", price="20"),
    make_invoice_line("5", 2, "2021-01-05", "B", price="40"),
    make_invoice_line("6", 2, "2021-03-06", "B", price="5"),
    make_invoice_line("7", 3, "2021-02-14", price="1000"),
]
SHOP_TABLES = {
    "invoice_lines": LINES,
    "campaigns": [(7, 0, 20.0, 50.0, 2), (8, 0, 4000.0, 5.0, None)],
    "campaign_contacts": [
        (1, 7, 1, parse_timestamp("2021-02-01")),
        (2, 7, 2, parse_timestamp("2021-02-01")),
        (3, 8, 1, parse_timestamp("2021-02-20")),
    ],
    "campaign_holdouts": [
        (1, 7, 3, parse_timestamp("2021-01-01")),
        (2, 7, 99, parse_timestamp("2021-02-01")),
        (3, 8, 1, parse_timestamp("2021-02-20")),
    ],
    "score_log": [
        (1, 1, parse_timestamp("2021-01-10"), "m", 0.9, 1234.5),
        (2, 2, parse_timestamp("2021-01-10"), "m", 0.6, -0.001),
        (3, 3, parse_timestamp("2021-02-01"), "m", 0.3, None),
        (4, 3, parse_timestamp("2021-01-01"), "m", 0.0625, 2.675),
        (5, None, parse_timestamp("2021-01-01"), "m", 1.5, -3.5),
    ],
    "scoring_requests": [
        (
            request_id,
            parse_timestamp("2021-03-01"),
            days,
            1,
            10.0,
            1,
            4,
            "Monday",
            "March",
        )
        for request_id, days in ((1, 20), (2, 100))
    ],
    "feature_scaler": [("monetary", 0.0, 1.0)],
    "segment_centres": [(0, *[0.0] * 7)],
}


def run(spark, folder, name, **overrides):
    return catalog.discover_jobs()[name](
        spark, write_tables(folder, **{**SHOP_TABLES, **overrides})
    )


def test_request_drift_reports_ks_statistic(spark, tmp_path):
    drift = run(spark, tmp_path, "request_drift").where(
        "feature = 'days_since_prev_purchase'"
    )
    assert rows(drift.drop("feature")) == [(4, 2, 30, 60, 0.5)]


def test_replenishment_reminder_starts_one_week_before_due_date(spark, tmp_path):
    assert rows(run(spark, tmp_path, "replenishment_reminders")) == []
    extended_lines = [*LINES, make_invoice_line("8", 2, "2021-03-15")]
    assert rows(
        run(spark, tmp_path, "replenishment_reminders", invoice_lines=extended_lines)
    ) == [(1, "A", 4, date(2021, 3, 2), 20, date(2021, 3, 22), -7)]


def test_detects_quantity_outliers_for_low_volume_products(spark, tmp_path):
    lines = [
        make_invoice_line(str(n), 1, "2021-01-01", quantity=n) for n in (1, 2, 900)
    ]
    outliers = run(spark, tmp_path, "unusual_sale_lines", invoice_lines=lines)
    assert rows(outliers, "invoice_no", "product_lines", "fault") == [
        ("900", 3, "quantity")
    ]


def test_streaming_centroid_moves_halfway_to_mean_spend_each_batch(spark, tmp_path):
    """Mean spend after each batch is 30, 45 and 1,115 / 3."""
    versions = run(spark, tmp_path, "stream_update_centres")
    assert rows(versions, "version", "customers", "z_monetary", "is_latest") == [
        (1, 2, 15, False),
        (2, 2, 30, False),
        (3, 3, pytest.approx(15 + 1115 / 6), True),
    ]


def test_profiles_with_two_customer_outlier_cluster(spark):
    mean_fields = dict.fromkeys(
        ("recency", "frequency", "monetary", "avg_purchase_value"), "double"
    )
    schema = {
        "cluster_id": "bigint",
        **mean_fields,
        "customers": "bigint",
        "percentage": "double",
    }
    # Cluster means from one year of a gift shop's sales.
    cluster_stats = [
        (0, 91.503690, 4.273293, 1998.558995, 382.131807, 4336, 99.953896),
        (1, 162.5, 1.5, 122828.05, 80709.925, 2, 0.046104),
    ]
    profiles = clusters.build_profiles(create_small_table(spark, cluster_stats, schema))
    assert rows(profiles.drop("description")) == [
        (0, 4336, "100.0%", "High", "Low", "Recent", "$382.13"),
        (1, 2, "0.0%", "Low", "High", "Inactive", "$80709.93"),
    ]
    assert rows(profiles, "description") == [
        ("Inactive customers with Low purchase frequency and High spending",),
        ("Recent customers with High purchase frequency and Low spending",),
    ]
