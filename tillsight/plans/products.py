"""Jobs that select products for marketing campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.models import recommendation
from tillsight.operators import baskets, customers, retention, revenue, rfm
from tillsight.operators.baskets import Baskets
from tillsight.plans.inputs import Inputs
from tillsight.sources.store import Store

_LINE_COLUMNS = ("customer_id", "invoice_no", "invoice_date", "stock_code")


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten products by customer count in each RFM segment.

    A ``lift`` above 1 means the product is more popular in the segment than across all customers.
    """
    sales = Inputs(spark, data_dir).written_sales(
        *_LINE_COLUMNS, "total_price", "description"
    )
    return revenue.top_products(sales, rfm.rfm_results(customers.rfm_features(sales)))


def cross_sell_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's top five cross-sell partners that co-occur on at least three invoices.

    ``confidence`` is the share of a product's invoices that also contain the partner, and ``lift``
    is the ratio of that share to the partner's share of all invoices.
    """
    return baskets.find_top_partners(
        Baskets.of(Inputs(spark, data_dir).sales(), min_together=3), best=5
    )


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products, as candidates for bundle offers.

    An itemset must appear on at least five invoices and at least 0.1% of all invoices. Counts are
    exact and the search is exhaustive.
    """
    sales = Inputs(spark, data_dir).sales()
    return baskets.find_frequent_itemsets(
        Baskets.of(sales, min_together=5, min_share=0.001)
    )


def replenishment_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the regularly purchased products that customers are due to reorder, for reminders.

    A negative ``days_overdue`` means that the due date is in the future.
    """
    sales = Inputs(spark, data_dir).written_sales(
        "customer_id", "invoice_date", "stock_code"
    )
    return retention.replenishments_due(sales)


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    neighbours: int = recommendation.NEIGHBOURS,
    min_together: int = recommendation.MIN_COOCCURRENCES,
) -> DataFrame:
    """Recommend ten new products to each customer and backtest them against later purchases.

    Each product a customer has bought adds to the scores of its ``neighbours`` most similar
    products, among those that co-occur with it on at least ``min_together`` invoices. The last 90
    days are held out from training, so ``bought_later`` measures recommendation quality.
    """
    sales = Inputs(spark, data_dir).written_sales(*_LINE_COLUMNS)
    recommendations = recommendation.backtest_recommendations(
        sales, neighbours=neighbours, min_together=min_together
    )
    return Store(spark, out_dir).write("recommendations", recommendations)
