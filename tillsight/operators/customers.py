"""Feature engineering for the seven customer behaviour features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from tillsight.functions.columns import union_by_name
from tillsight.functions.dates import elapsed_days, shop_time, interval_since_epoch
from tillsight.functions.numbers import MONEY_TYPE, ratio
from tillsight.session import spread
from tillsight.sources.scratch import materialize

# Sale columns required to derive features and purchases.
SALE_COLUMNS = (
    "customer_id",
    "invoice_no",
    "stock_code",
    "invoice_date",
    "quantity",
    "total_price",
)

# Per-customer aggregates that can be updated incrementally.
TOTALS_SCHEMA = {
    "customer_id": "bigint",
    "last_sale": "timestamp_ntz",
    "frequency": "bigint",
    "monetary": MONEY_TYPE,
    "total_items": "bigint",
    "unique_products": "bigint",
}

# An invoice number or stock code already seen for a customer.
CUSTOMER_CODE_SCHEMA = {
    "customer_id": "bigint",
    "is_invoice": "boolean",
    "code": "string",
}


def get_snapshot_time(df: DataFrame, time_col: str) -> Column:
    """Return the maximum of ``time_col`` as a literal, used as the reference time for ages."""
    return shop_time(df.agg(F.max(time_col)).first()[0])


def explode_sale_codes(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Explode each sale into an invoice row with its amounts and a product row without them."""
    is_invoice = col("is_invoice")
    return sales.withColumn("is_invoice", explode(lit([True, False]))).select(
        "customer_id",
        *group_cols,
        "is_invoice",
        when(is_invoice, col("invoice_no")).otherwise(col("stock_code")).alias("code"),
        when(is_invoice, col("invoice_date")).alias("last_sale"),
        when(is_invoice, col("total_price")).alias("monetary"),
        when(is_invoice, col("quantity")).alias("total_items"),
    )


def code_aggregates() -> list[Column]:
    """Return the aggregate expressions for the output of ``explode_sale_codes``."""
    sums = (F.sum(name).alias(name) for name in ("monetary", "total_items"))
    return [F.max("last_sale").alias("last_sale"), *sums]


def customer_codes(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Return one row per customer and invoice, with its sums, and one per customer and product.

    Both distinct counts are derived from this single shuffle, whose key distributes even the
    largest customer across all tasks. ``group_cols`` are added to the grouping key.
    """
    exploded = explode_sale_codes(sales, *group_cols)
    keys = ("customer_id", *group_cols, "is_invoice", "code")
    return exploded.groupBy(*keys).agg(*code_aggregates())


def aggregate_totals(codes: DataFrame) -> DataFrame:
    """Aggregate the output of ``customer_codes`` into per-customer totals."""
    return codes.groupBy("customer_id").agg(
        F.max("last_sale").alias("last_sale"),
        count_if("is_invoice").alias("frequency"),
        F.sum("monetary").alias("monetary"),
        F.sum("total_items").alias("total_items"),
        count_if(~col("is_invoice")).alias("unique_products"),
    )


def merge_totals(*partial_totals: DataFrame) -> DataFrame:
    """Merge partial customer totals. Each input may omit some of the columns."""
    sum_cols = ("frequency", "monetary", "total_items", "unique_products")
    return (
        union_by_name(partial_totals)
        .groupBy("customer_id")
        .agg(
            F.max("last_sale").alias("last_sale"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )


def features_from_totals(totals: DataFrame, snapshot_time: Column) -> DataFrame:
    """Derive features from customer totals as of ``snapshot_time``; extra columns pass through."""
    return totals.select(
        "customer_id",
        elapsed_days("last_sale", snapshot_time).alias("recency"),
        "frequency",
        col("monetary").cast("double"),
        "total_items",
        "unique_products",
        ratio("monetary", "frequency").alias("avg_purchase_value"),
        ratio("total_items", "frequency").alias("avg_items_per_purchase"),
        *(column for column in totals.columns if column not in TOTALS_SCHEMA),
    )


def invoice_amounts(sales: DataFrame) -> DataFrame:
    """Return the line count, latest sale time, spend and quantity per customer and invoice."""
    return sales.groupBy("customer_id", "invoice_no").agg(
        count("*").alias("n_lines"),
        F.max("invoice_date").alias("last_sale"),
        F.sum("total_price").alias("monetary"),
        F.sum("quantity").alias("total_items"),
    )


def _totals_from_materialized(sales: DataFrame) -> DataFrame:
    """Compute customer totals with separate scans for invoices and higher-cardinality products."""
    invoices = invoice_amounts(sales).drop("n_lines")
    product_key = ("customer_id", "stock_code")
    products = spread(
        sales.select(*product_key), sales.count(), *product_key
    ).distinct()
    return merge_totals(
        invoices.drop("invoice_no").withColumn("frequency", lit(1)),
        products.select("customer_id", lit(1).alias("unique_products")),
    )


def customer_features(sales: DataFrame, is_written: bool = False) -> DataFrame:
    """Compute features for each customer with a sale, as of the latest sale overall.

    Scans ``sales`` once unless ``is_written`` marks it as materialized. Counts and column-pruned
    scans are then cheap, so partitions can be sized by row count instead of file size.
    """
    totals = materialize(
        _totals_from_materialized(sales)
        if is_written
        else aggregate_totals(customer_codes(sales))
    )
    return features_from_totals(totals, get_snapshot_time(totals, "last_sale"))


def rfm_features(sales: DataFrame) -> DataFrame:
    """Compute only recency, frequency and monetary value, which avoids shuffling product rows."""
    totals = materialize(
        sales.groupBy("customer_id").agg(
            F.max("invoice_date").alias("last_sale"),
            count_distinct("invoice_no").alias("frequency"),
            F.sum("total_price").cast("double").alias("monetary"),
        )
    )
    recency = elapsed_days("last_sale", get_snapshot_time(totals, "last_sale"))
    return totals.select(
        "customer_id", recency.alias("recency"), "frequency", "monetary"
    )


def invoice_totals(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Sum sales by customer, timestamp, invoice and ``group_cols``, and materialize the result.

    The result is much smaller than the line-level data. Use it in jobs that need no product
    detail and would otherwise scan the lines twice.
    """
    return materialize(
        sales.groupBy("customer_id", "invoice_date", "invoice_no", *group_cols).agg(
            F.sum("total_price").alias("total_price")
        )
    )


def latest_countries(sales: DataFrame) -> DataFrame:
    """Return the country of each customer's latest sale; ties go to the first in sort order."""
    sort_key = struct(-interval_since_epoch("last_sale"), "country")
    return (
        sales.groupBy("customer_id", "country")
        .agg(F.max("invoice_date").alias("last_sale"))
        .groupBy("customer_id")
        .agg(F.min(sort_key)["country"].alias("country"))
    )
