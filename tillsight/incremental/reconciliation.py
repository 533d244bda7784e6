"""Reconcile the stored sales table with its source and repair the months that differ."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, lit, when, xxhash64

from tillsight.functions.numbers import money_or_zero
from tillsight.incremental.sales import SalesTable, year_month_key
from tillsight.operators import cleaning
from tillsight.session import bounded_scans
from tillsight.sources.schemas import SALE_SCHEMA
from tillsight.sources.scratch import materialize

_MONTH_COLUMNS = ["year", "month"]


def _union_with_sign(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Union both inputs, with a ``sign`` of 1 for source rows and -1 for stored rows."""
    return source.select(*SALE_SCHEMA, lit(1).alias("sign")).union(
        stored.select(*SALE_SCHEMA, lit(-1))
    )


def _diff_row_counts(signed_rows: DataFrame) -> DataFrame:
    """Return each mismatched row with its number of missing or surplus copies in the table."""
    return (
        signed_rows.groupBy(*SALE_SCHEMA)
        .agg(
            greatest(F.sum("sign"), lit(0)).alias("missing"),
            greatest(-F.sum("sign"), lit(0)).alias("surplus"),
        )
        .where("missing + surplus > 0")
    )


def reconcile(table: SalesTable, raw_lines: DataFrame) -> DataFrame:
    """Repair the table to match the sales in the full ``raw_lines`` and return a monthly report.

    Months are first compared by 128-bit checksums of their rows, so only mismatched months are
    shuffled. Their new files are diffed against the old ones before the commit, which saves
    a scan of the source. The missing and surplus rows are stored as ``sales_differences``, and
    the report as ``sales_reconciliation``.
    """
    source = cleaning.sales(raw_lines, "received_at")
    stored = table.read()
    hashes = {f"hash_{seed}": xxhash64(lit(seed), *SALE_SCHEMA) for seed in (0, 1)}
    signed_rows = _union_with_sign(source, stored).withColumns(hashes)
    is_stored = col("sign") < 0
    # Summing 64-bit hashes would need slow decimals; sums of their signed halves fit in a bigint.
    hash_halves = (
        expr(f"{name} {op} {2**32}") for name in hashes for op in ("div", "%")
    )
    checksum_differs = reduce(
        or_, (F.sum(half * col("sign")) != 0 for half in hash_halves)
    )
    monthly_stats = materialize(
        signed_rows.groupBy(*_MONTH_COLUMNS).agg(
            count_if(~is_stored).alias("source_lines"),
            count_if(is_stored).alias("stored_lines"),
            checksum_differs.alias("repaired"),
            money_or_zero(F.sum(when(is_stored, col("total_price")))).alias(
                "revenue_before"
            ),
        )
    )
    row_count = greatest("source_lines", "stored_lines")
    month_sizes = dict(
        monthly_stats.where("repaired").select(year_month_key(), row_count).collect()
    )
    mismatched_months = list(month_sizes)

    def write_differences(sales: DataFrame) -> DataFrame:
        rows_to_compare = _union_with_sign(sales, stored).where(
            year_month_key().isin(mismatched_months)
        )
        with bounded_scans(table.store.spark, sum(month_sizes.values())):
            return table.store.write(
                "sales_differences", _diff_row_counts(rows_to_compare)
            )

    if mismatched_months:
        differences = table.replace_months(
            source, mismatched_months, inspect=write_differences
        )
    else:
        differences = write_differences(source)

    diff_counts = (
        F.sum(diff_type).alias(f"{diff_type}_lines")
        for diff_type in ("missing", "surplus")
    )
    revenue_delta = F.sum((col("missing") - col("surplus")) * col("total_price")).alias(
        "change"
    )
    report = (
        monthly_stats.join(
            differences.groupBy(*_MONTH_COLUMNS).agg(*diff_counts, revenue_delta),
            _MONTH_COLUMNS,
            "left",
        )
        .fillna(0, ["missing_lines", "surplus_lines"])
        .withColumn("revenue_after", col("revenue_before") + money_or_zero("change"))
    )
    count_cols = (
        f"{prefix}_lines" for prefix in ("source", "stored", "missing", "surplus")
    )
    report = report.select(
        *_MONTH_COLUMNS, *count_cols, "repaired", "revenue_before", "revenue_after"
    )
    return table.store.write("sales_reconciliation", report)
