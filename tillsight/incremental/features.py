"""Incremental customer features, updated from new sales without rescanning history."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, broadcast, col, isnull, lit, when

from tillsight.functions.columns import union_by_name
from tillsight.operators import customers
from tillsight.operators.customers import CUSTOMER_CODE_SCHEMA, TOTALS_SCHEMA
from tillsight.session import (
    get_broadcast_row_limit,
    estimate_shuffle_partitions,
    spread,
)
from tillsight.sources.batches import (
    AppendTable,
    KeyedTable,
    bucket_id,
    get_bucket_sizes,
)
from tillsight.sources.scratch import materialize
from tillsight.sources.store import Store

# A bucket is skewed if it holds more than 1 / _BUCKETS_PER_TASK of the average rows per task.
_BUCKETS_PER_TASK = 4


def _select_codes(rows: DataFrame, column: str) -> DataFrame:
    is_invoice = lit(column == "invoice_no").alias("is_invoice")
    return rows.select("customer_id", is_invoice, col(column).alias("code"))


def _union_with_new_flag(codes: DataFrame, existing_codes: DataFrame) -> DataFrame:
    return codes.withColumn("is_new", lit(True)).unionByName(
        existing_codes.withColumn("is_new", lit(False))
    )


def _filter_new_codes(marked: DataFrame, *group_cols: Column) -> DataFrame:
    grouped = marked.groupBy(*group_cols, *CUSTOMER_CODE_SCHEMA).agg(
        bool_and("is_new").alias("is_new")
    )
    return grouped.where("is_new").select(*CUSTOMER_CODE_SCHEMA)


def _find_new_by_code(marked: DataFrame, rows: int) -> DataFrame:
    """Find new codes by shuffling on the full key to avoid skew, then rebalance by bucket."""
    new_codes = _filter_new_codes(spread(marked, rows, *CUSTOMER_CODE_SCHEMA))
    rebalanced = new_codes.withColumn("bucket", bucket_id("customer_id")).hint(
        "rebalance", "bucket"
    )
    return rebalanced.drop("bucket")


def _find_new_by_bucket(marked: DataFrame, rows: int) -> DataFrame:
    """Find new codes and partition them by bucket in a single shuffle."""
    bucket = bucket_id("customer_id")
    return _filter_new_codes(spread(marked, rows, bucket), bucket)


class CustomerFeatureState:
    """Running totals per customer, and the invoice and product codes already counted in them.

    Codes are stored as rows rather than a set per customer, so large accounts scale. The last sale
    timestamp is stored instead of recency, so a batch rewrites only the affected customers and
    reads only their buckets.
    """

    def __init__(self, store: Store) -> None:
        key = "customer_id"
        self.totals = KeyedTable(
            store, "customer_totals", TOTALS_SCHEMA, [key], bucket_by=key
        )
        self.counted = AppendTable(
            store, "counted_codes", CUSTOMER_CODE_SCHEMA, bucket_by=key
        )

    def merge(self, sales: DataFrame, batch: int, note: str | None = None) -> None:
        """Merge a batch of sales, including late-arriving ones. Idempotent per batch."""
        invoices = materialize(customers.invoice_amounts(sales))
        bucket_sizes = get_bucket_sizes(invoices, "customer_id", col("n_lines") + 1)
        affected_buckets = sorted(bucket_sizes)
        codes = _select_codes(invoices, "invoice_no").unionByName(
            _select_codes(sales, "stock_code")
        )
        new_codes = self.counted.add(
            self._uncounted(codes, bucket_sizes, batch), batch, is_gathered=True
        )
        # Stored codes are co-located by customer, so they are pre-aggregated before the shuffle.
        counts = new_codes.select(
            "customer_id",
            col("is_invoice").cast("int").alias("frequency"),
            (~col("is_invoice")).cast("int").alias("unique_products"),
        )
        partial_totals = [invoices, counts]
        if self.counted.last_before(batch) is not None:
            previous_totals = self.totals.read(before=batch, buckets=affected_buckets)
            batch_customers = invoices.select("customer_id").distinct()
            partial_totals.append(
                previous_totals.join(batch_customers, "customer_id", "semi")
            )
        self.totals.upsert(customers.merge_totals(*partial_totals), batch, note)

    def _uncounted(
        self, codes: DataFrame, bucket_sizes: dict[int, int], batch: int
    ) -> DataFrame:
        """Return the distinct codes not seen in any earlier batch, partitioned by bucket.

        ``bucket_sizes`` is the row count of ``codes`` per bucket. Existing codes are unioned in
        and grouped in the same shuffle, which avoids a sort.
        """
        spark = codes.sparkSession
        row_count = sum(bucket_sizes.values())
        existing_codes = self.counted.read(before=batch, buckets=sorted(bucket_sizes))
        if row_count <= get_broadcast_row_limit(spark):
            # Broadcast a small batch so that its stored buckets are scanned without a shuffle.
            existing_codes = existing_codes.join(
                broadcast(codes), list(CUSTOMER_CODE_SCHEMA), "semi"
            )
            return _find_new_by_code(
                _union_with_new_flag(codes, existing_codes), row_count
            )

        union_sizes = Counter(bucket_sizes) + Counter(
            get_bucket_sizes(existing_codes, "customer_id", lit(1))
        )
        threshold = union_sizes.total() / (
            _BUCKETS_PER_TASK * estimate_shuffle_partitions(spark, union_sizes.total())
        )
        skewed_sizes = Counter(
            {bucket: size for bucket, size in union_sizes.items() if size > threshold}
        )
        marked = _union_with_new_flag(codes, existing_codes)
        is_skewed = bucket_id("customer_id").isin(list(skewed_sizes))
        strategies = (
            (
                _find_new_by_bucket,
                ~is_skewed,
                union_sizes.total() - skewed_sizes.total(),
            ),
            (_find_new_by_code, is_skewed, skewed_sizes.total()),
        )
        return union_by_name(
            find_new(marked.where(condition), size)
            for find_new, condition, size in strategies
            if size
        )

    def features(self, before: float = math.inf) -> DataFrame:
        """Return the features of all customers as of the latest merged sale."""
        totals = materialize(self.totals.read(before))
        return customers.features_from_totals(
            totals, customers.get_snapshot_time(totals, "last_sale")
        )

    def with_changes(self, features: DataFrame, batch: int) -> DataFrame:
        """Add a ``change`` column for ``batch``: inserted, updated or carried (unchanged)."""
        existing = self.totals.read(before=batch).select(
            "customer_id", lit(True).alias("known")
        )
        changed = self.totals.changed_by(batch).select(
            "customer_id", lit(True).alias("touched")
        )
        change_type = (
            when(isnull("touched"), "carried")
            .when(isnull("known"), "inserted")
            .otherwise("updated")
        )
        return (
            features.join(existing, "customer_id", "left")
            .join(changed, "customer_id", "left")
            .select(*features.columns, change_type.alias("change"))
        )
