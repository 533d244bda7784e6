"""Jobs that replay historical data through the streaming jobs, with stops and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.models.purchase import PurchaseModels
from tillsight.plans import stages
from tillsight.plans.inputs import Inputs
from tillsight.sources.store import Store
from tillsight.streaming.ingestion import FileIngestion
from tillsight.streaming.replay import replay
from tillsight.streaming.revenue import DailyRevenue
from tillsight.streaming.scores import BandMonitor, RequestScoring
from tillsight.streaming.segments import CentreUpdates, CustomerClusters
from tillsight.streaming.timelines import (
    ActivePeriods,
    CampaignConversions,
    RepurchaseLabels,
)


def stream_ingest_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest and clean CSV lines as they arrive, and report line counts per file.

    Sales, returns and malformed lines are written to separate tables. Resent lines are
    deduplicated no matter how late they arrive.
    """
    return replay(FileIngestion(Store(spark, out_dir)), data_dir)


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily revenue per country, separating out sales that arrive over a week late.

    Late sales are aggregated separately and written to a side table, so a day's totals are final
    after a week.
    """
    return replay(DailyRevenue(Store(spark, out_dir)), data_dir)


def stream_customer_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update customer features as lines arrive and assign each customer to a cluster.

    The result always matches that of ``assign_clusters`` on the lines received so far.
    """
    model = Inputs(spark, data_dir).segment_model()
    return replay(CustomerClusters(Store(spark, out_dir), model), data_dir)


def stream_update_centres(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the cluster centres incrementally as sales arrive, saving every version.

    After each micro-batch, a centre moves halfway to the mean of its cluster. Returns one row per
    version and centre, with the distance it shifted in ``moved``.
    """
    model = Inputs(spark, data_dir).segment_model()
    return replay(CentreUpdates(Store(spark, out_dir), model), data_dir)


def stream_repurchase_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label purchases as their outcome becomes known, correcting labels when late data arrives.

    An outcome is known once the customer buys again or 31 days have passed, so retraining never
    uses immature labels.
    """
    return replay(RepurchaseLabels(Store(spark, out_dir)), data_dir)


def stream_active_spells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each customer's active periods (spells) and flag those that have lapsed.

    A 31-day gap ends a spell. A late-arriving sale that closes the gap merges the two spells.
    """
    return replay(ActivePeriods(Store(spark, out_dir)), data_dir)


def stream_campaign_conversions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the campaign message stream with the sales stream to attribute conversions.

    Each message is matched to the customer's first purchase within 30 days, if any. Either stream
    may lag behind the other.
    """
    return replay(CampaignConversions(Store(spark, out_dir)), data_dir)


def stream_score_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each incoming request exactly once with the saved models.

    Invalid requests are quarantined. The scores match those of a batch run. A model is trained
    first only if it has no saved version.
    """
    store = Store(spark, out_dir)
    stages.fit_missing_models(store, Inputs(spark, data_dir).training_rows)
    return replay(RequestScoring(store, PurchaseModels.load(store)), data_dir)


def stream_band_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor served scores: the daily distribution of bands and invalid scores per model.

    Outcomes take a month to arrive, but a broken model shifts this distribution within a day.
    """
    return replay(BandMonitor(Store(spark, out_dir)), data_dir)
