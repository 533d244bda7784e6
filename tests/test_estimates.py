"""Test that sketch-based jobs stay within their stated error bounds."""

import numpy as np
import pytest

from tests.awkward_shop import write_shop_dataset
from tests.support import run_sql
from tillsight.plans import reports


@pytest.fixture(params=["sample", "awkward"])
def data_dir(spark, small_dir, tmp_path, request):
    return small_dir if request.param == "sample" else write_shop_dataset(tmp_path)


def test_distinct_counts_from_sketches_are_within_five_percent(spark, data_dir):
    sales = run_sql(data_dir, "clean_sales").to_pandas()
    sales_by_country_year = dict(list(sales.groupby(["country", "year"])))
    estimates = reports.approx_active_customers(spark, data_dir).collect()
    assert len(estimates) == sales.groupby(["country", "year", "month"]).ngroups
    for row in estimates:
        year_sales = sales_by_country_year[row.country, row.sale_month.year]
        month_sales = year_sales[year_sales.month == row.sale_month.month]
        ytd_sales = year_sales[year_sales.month <= row.sale_month.month]
        exact_counts = [
            ids.nunique()
            for ids in (
                month_sales.customer_id,
                month_sales.invoice_no,
                ytd_sales.customer_id,
            )
        ]
        assert row.n_lines == len(month_sales)
        assert list(row[3:]) == pytest.approx(exact_counts, rel=0.05, abs=2)
