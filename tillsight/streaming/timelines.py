"""Streaming jobs that maintain customer timelines and correct them for late-arriving invoice lines.

These jobs keep their state in tables with one row per purchase or active period (spell). Per-customer
state would put the largest account's entire history into one task, and Spark's session windows and
stream-stream joins need a watermark, which drops late data.

No rule here spans more than 31 days, so a micro-batch only reprocesses rows from 31 days before its
earliest event onwards, regardless of the size of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, count, expr

from tillsight.functions.dates import shop_time
from tillsight.functions.numbers import MONEY_TYPE
from tillsight.operators import cleaning, spells
from tillsight.operators.campaigns import CONVERSION_SCHEMA, conversions, sent_contacts
from tillsight.operators.joins import lookup_join
from tillsight.operators.purchases import (
    SETTLED_LABEL_SCHEMA,
    purchase_values,
    purchases_after,
    settled_labels,
)
from tillsight.session import get_broadcast_row_limit, repartition_if_large
from tillsight.sources.batches import AppendTable, KeyedTable, collect_bucket_ids
from tillsight.sources.schemas import PURCHASE_KEY
from tillsight.sources.scratch import materialize
from tillsight.sources.store import Store
from tillsight.streaming.clock import SalesClock, compute_horizon
from tillsight.streaming.job import Flow, StreamJob

_PURCHASE_SCHEMA = {
    "customer_id": "bigint",
    "invoice_date": "timestamp_ntz",
    "total_price": MONEY_TYPE,
}
_CONTACT_COLUMNS = ("contact_id", "campaign_id", "customer_id", "sent_at")
_ACTIVITY_TIME = "coalesce(sent_at, invoice_date)"


def _select_sale_amounts(invoice_lines: DataFrame) -> DataFrame:
    return cleaning.sales(invoice_lines).select(*_PURCHASE_SCHEMA)


def _get_distinct_customers(df: DataFrame) -> DataFrame:
    return materialize(df.select("customer_id").distinct())


def _filter_by_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    return lookup_join(df, customers, ["customer_id"], "semi")


class RepurchaseLabels(StreamJob):
    """Labels each repeat purchase once its outcome is known, and corrects labels for late data.

    Purchases are stored twice: by time, to find expired label windows, and bucketed by customer,
    to look up purchase history.
    """

    inputs = ("invoice_lines",)

    def __init__(self, store: Store) -> None:
        super().__init__(store)
        self.clock = SalesClock(store, "label_clock")
        self.purchase_parts = AppendTable(
            store, "purchase_parts", _PURCHASE_SCHEMA, time="invoice_date"
        )
        self.histories = AppendTable(
            store, "purchase_histories", _PURCHASE_SCHEMA, bucket_by="customer_id"
        )
        self.labels = KeyedTable(
            store,
            "repurchase_labels",
            SETTLED_LABEL_SCHEMA,
            PURCHASE_KEY,
            time="invoice_date",
        )

    def flows(self, invoice_lines: DataFrame) -> list[Flow]:
        return [
            Flow(
                "repurchase_labels",
                _select_sale_amounts(invoice_lines),
                self.store_batch,
            )
        ]

    def store_batch(self, sales: DataFrame, batch_id: int) -> None:
        """Recompute labels for customers with new purchases or a newly expired label window."""
        new_purchases = self.purchase_parts.add(purchase_values(sales), batch_id)
        clock = self.clock.advance(
            new_purchases, "invoice_date", "invoice_date", batch_id
        )
        pending = self.purchase_parts.read(
            before=batch_id, after=compute_horizon(clock.previous)
        )
        expired = pending.where(col("invoice_date") <= compute_horizon(clock.latest))
        affected_ids = _get_distinct_customers(expired.unionByName(new_purchases))
        self.histories.add(new_purchases, batch_id)
        history = self.histories.read(
            before=batch_id + 1, buckets=collect_bucket_ids(affected_ids, "customer_id")
        )
        recent_purchases = materialize(
            purchases_after(_filter_by_customers(history, affected_ids), clock.horizon)
        )
        existing = _filter_by_customers(
            self.labels.read(before=batch_id, after=clock.horizon), affected_ids
        )
        self.labels.revise(
            existing, settled_labels(recent_purchases, clock.latest), batch_id
        )

    def result(self) -> DataFrame:
        return self.labels.read()


class ActivePeriods(StreamJob):
    """Sessionizes each customer's purchases into spells, merging two when a late sale links them."""

    inputs = ("invoice_lines",)

    def __init__(self, store: Store) -> None:
        super().__init__(store)
        self.clock = SalesClock(store, "spell_clock")
        self.spells = KeyedTable(
            store,
            "active_spells",
            spells.SPELL_SCHEMA,
            spells.SPELL_KEY,
            time="ended_at",
        )

    def flows(self, invoice_lines: DataFrame) -> list[Flow]:
        return [
            Flow("active_spells", _select_sale_amounts(invoice_lines), self.store_batch)
        ]

    def store_batch(self, sales: DataFrame, batch_id: int) -> None:
        """Extend and merge recent spells, and flag those that have just lapsed."""
        new_spells = materialize(spells.build_partial_spells(sales))
        clock = self.clock.advance(new_spells, "started_at", "ended_at", batch_id)
        recent_spells = self.spells.read(before=batch_id, after=clock.horizon)
        partial_spells = recent_spells.drop("is_lapsed").unionByName(new_spells)
        self.spells.revise(
            recent_spells, spells.merge(partial_spells, clock.latest), batch_id
        )

    def result(self) -> DataFrame:
        return self.spells.read()


class CampaignConversions(StreamJob):
    """Joins campaign contacts to subsequent purchases, regardless of arrival order."""

    inputs = ("campaign_contacts", "invoice_lines")

    def __init__(self, store: Store) -> None:
        super().__init__(store)
        schema = {
            **_PURCHASE_SCHEMA,
            **{column: CONVERSION_SCHEMA[column] for column in _CONTACT_COLUMNS},
        }
        self.activity = AppendTable(
            store, "contacts_and_purchases", schema, time=_ACTIVITY_TIME
        )
        self.conversions = KeyedTable(
            store,
            "campaign_conversions",
            CONVERSION_SCHEMA,
            _CONTACT_COLUMNS,
            time="sent_at",
        )

    def flows(self, contacts: DataFrame, invoice_lines: DataFrame) -> list[Flow]:
        events = sent_contacts(contacts).unionByName(
            _select_sale_amounts(invoice_lines), allowMissingColumns=True
        )
        return [Flow("campaign_conversions", events, self.store_batch)]

    def store_batch(self, events: DataFrame, batch_id: int) -> None:
        """Recompute recent conversions for customers with a contact or purchase in this micro-batch.

        If there are too many affected customers to broadcast, filtering by them would sort all recent
        rows several times. In that case all customers are recomputed, which leaves the results for
        unaffected customers unchanged.
        """
        aggregated = events.groupBy(*_CONTACT_COLUMNS, "invoice_date").agg(
            F.sum("total_price").alias("total_price")
        )
        new_events = self.activity.add(aggregated, batch_id)
        min_event_time, n_customers = new_events.agg(
            F.min(expr(_ACTIVITY_TIME)), approx_count_distinct("customer_id")
        ).first()
        horizon = compute_horizon(shop_time(min_event_time))
        history = self.activity.read(before=batch_id + 1, after=horizon)
        existing = self.conversions.read(before=batch_id, after=horizon)
        if n_customers <= get_broadcast_row_limit(self.spark):
            affected_ids = _get_distinct_customers(new_events)
            history = _filter_by_customers(history, affected_ids)
            existing = _filter_by_customers(existing, affected_ids)
        n_rows, n_contacts = history.agg(count("*"), count("contact_id")).first()
        contact_events = history.where("contact_id IS NOT NULL").select(
            *_CONTACT_COLUMNS
        )
        purchase_events = history.where("contact_id IS NULL")
        contacts = repartition_if_large(
            contact_events, n_contacts, *_CONTACT_COLUMNS
        ).distinct()
        purchases = purchase_values(
            repartition_if_large(purchase_events, n_rows - n_contacts, *PURCHASE_KEY)
        )
        self.conversions.revise(
            existing, conversions(contacts, purchases), batch_id, n_contacts
        )

    def result(self) -> DataFrame:
        return self.conversions.read()
