"""Detect sale lines that pass cleaning but are likely data entry errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillsight.operators.joins import lookup_join
from tillsight.operators.quantiles import quantiles_by_rank
from tillsight.sources.scratch import materialize

QUANTITY_FACTOR = 100
PRICE_FACTOR = 10

LINE_COLUMNS = (
    "invoice_no",
    "customer_id",
    "invoice_date",
    "stock_code",
    "quantity",
    "unit_price",
)


def find_outlier_lines(
    sales: DataFrame,
    quantity_factor: float = QUANTITY_FACTOR,
    price_factor: float = PRICE_FACTOR,
) -> DataFrame:
    """Return lines with a quantity far above, or a price far from, the product's median.

    A single outlier can put its customer in a singleton cluster. ``excess_value`` is the decrease
    in the line total if the value named in ``fault`` were replaced by the median. All products are
    checked; when ``product_lines`` is only two or three, the median itself may be the error.
    """
    medians = quantiles_by_rank(
        sales, ["quantity", "unit_price"], [0.5], by=["stock_code"]
    )
    product_stats = medians.select(
        "stock_code",
        col("row_count").alias("product_lines"),
        col("quantity")[0].alias("usual_quantity"),
        col("unit_price")[0].alias("usual_price"),
    )
    quantity = col("quantity").cast("double")
    price = col("unit_price").cast("double")
    median_quantity = col("usual_quantity")
    median_price = col("usual_price")
    reason = (
        when(quantity > median_quantity * quantity_factor, "quantity")
        .when(price > median_price * price_factor, "high_price")
        .when(price * price_factor < median_price, "low_price")
    )
    excess = when(
        col("fault") == "quantity", (quantity - median_quantity) * price
    ).otherwise(quantity * (price - median_price))
    return (
        lookup_join(
            sales.select(*LINE_COLUMNS), materialize(product_stats), ["stock_code"]
        )
        .select(
            *LINE_COLUMNS,
            "product_lines",
            median_quantity,
            median_price,
            reason.alias("fault"),
        )
        .where("fault IS NOT NULL")
        .withColumn("excess_value", excess)
    )
