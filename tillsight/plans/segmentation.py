"""Jobs that segment customers by RFM score and k-means clustering, and profile the segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, when

from tillsight.models import clustering
from tillsight.models.scaler import Scaler
from tillsight.operators import clusters, customers, purchases, rfm, rfm_history
from tillsight.plans import stages
from tillsight.plans.inputs import Inputs
from tillsight.session import run_concurrently
from tillsight.sources.schemas import FEATURES, SCALED_FEATURES
from tillsight.sources.scratch import materialize
from tillsight.sources.store import Store

NUM_INLIER_CLUSTERS = 5


def rfm_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact quartile edges of each RFM metric and whether ties force the fallback.

    These are the bin edges used for scoring. If many customers bought only once, for example, two
    frequency edges coincide and that metric is scored against its median instead.
    """
    return rfm.edge_report(customers.rfm_features(Inputs(spark, data_dir).sales()))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 4 on recency, frequency and spend, and assign a segment.

    The sum of the three scores maps to Champions, Loyal Customers, Potential Loyalists or At Risk.
    Customers with equal metrics always get equal scores.
    """
    return Inputs(spark, data_dir).rfm_results()


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers against single-pass approximate quartiles, and report the edges used.

    A cheaper alternative to ``rfm_scores`` for very large customer bases; only customers close to
    an edge can score differently.
    """
    return rfm.with_approximate_scores(
        customers.rfm_features(Inputs(spark, data_dir).sales())
    )


def rfm_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores within each country, so that small markets also have Champions.

    Each customer is assigned the country of their latest sale. Their metrics still cover all their
    sales; only the quartiles are computed per country.
    """
    invoices = customers.invoice_totals(Inputs(spark, data_dir).sales(), "country")
    countries = customers.latest_countries(invoices)
    features = materialize(
        customers.rfm_features(invoices).join(countries, "customer_id")
    )
    return rfm.with_scores_within(features, "country").select(
        *countries.columns, *rfm.SCORE_COLUMNS
    )


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and share of each RFM segment, largest first.

    Gives a quick summary of the health of the customer base.
    """
    return rfm.segment_distribution(Inputs(spark, data_dir).rfm_results())


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month customer transitions between RFM segments.

    All customers are rescored as of the start of each month, which shows where Champions come from
    and how quickly they leave the segment. First-time customers transition from ``New``.
    """
    sales = Inputs(spark, data_dir).sales()
    return rfm_history.count_segment_transitions(
        rfm_history.segments_at_cutoffs(sales, "month")
    )


def standardized_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardize the seven features to zero mean and unit variance, and save the scaler.

    Without scaling, monetary features would dominate days and counts in every distance. A constant
    feature is scaled to 0.
    """
    features = Inputs(spark, data_dir).features()
    scaler = Scaler.fit(features)
    Store(spark, out_dir).write("feature_moments", scaler.to_table(spark))
    return scaler.transform(features).select("customer_id", *SCALED_FEATURES)


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means for k from 2 to 10 and compare silhouette scores to choose k.

    Each k keeps the best of ten initializations. Returns one row per k and cluster, with
    ``is_best`` marking the k that ``segment_customers`` would choose.
    """
    return clustering.sweep_cluster_counts(Inputs(spark, data_dir).features()).to_table(
        spark
    )


def segment_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute RFM scores, fit the best clustering model, and save the results and the model.

    Returns each customer's RFM segment, cluster and cluster description. Outliers are not removed
    and can form their own clusters.
    """
    store = Store(spark, out_dir)
    store.write("customer_features", Inputs(spark, data_dir).features())
    stages.segment(store)
    profiles = store.read("cluster_profiles").select(
        "cluster_id", "size", "description"
    )
    assignments = store.read("clustered_customers").select("customer_id", "cluster_id")
    # Profiles are safe to broadcast: one row per cluster, and the sweep stops at ten clusters.
    return (
        store.read("rfm_results")
        .join(assignments, "customer_id")
        .join(broadcast(profiles), "cluster_id")
        .select(
            "customer_id",
            "rfm_score",
            "rfm_segment",
            lit(profiles.count()).alias("k"),
            "cluster_id",
            col("size").alias("cluster_size"),
            "description",
        )
    )


def kmeans_without_outliers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag outliers and group the remaining customers into five clusters.

    An outlier is more than three standard deviations from the mean in any feature. The scaler is
    refitted on the inliers, so that outliers do not compress the differences between them.
    """
    store = Store(spark, out_dir)
    features = Inputs(spark, data_dir).features()
    outlier_scaler = Scaler.fit(features)
    flagged = clustering.flag_outliers(features, outlier_scaler)
    is_inlier = ~col("is_outlier")
    model = clustering.fit_model(flagged.where(is_inlier), NUM_INLIER_CLUSTERS)
    model_store = Store(spark, store.path("ordinary_customers_model"))
    run_concurrently(
        spark,
        lambda: model_store.write("outlier_scaler", outlier_scaler.to_table(spark)),
        lambda: model.save(model_store),
    )
    cluster_columns = (
        when(is_inlier, col(name)).alias(name) for name in ("cluster_id", "distance")
    )
    return model.assign(flagged).select("customer_id", "is_outlier", *cluster_columns)


def assign_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each customer to the nearest centroid of the current segment model.

    The model is not refitted, so the cluster ids that campaigns rely on stay stable. A large
    ``distance`` indicates that the model fits the customer poorly.
    """
    return Store(spark, out_dir).write(
        "assigned_customers", Inputs(spark, data_dir).clustered()
    )


def refine_centres(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit the centroids on current customers, preserving the cluster ids used by campaigns.

    K-means is warm-started from the saved centroids and runs until convergence. The result is saved
    as a candidate; the current model is unchanged.
    """
    inputs = Inputs(spark, data_dir)
    model, features = run_concurrently(spark, inputs.segment_model, inputs.features)
    return Store(spark, out_dir).write(
        "refined_centres", clustering.refined(model, features)
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the current segment model.

    Values near 1 indicate well-separated clusters and values near 0 overlapping ones, so a falling
    score means the model should be refitted.
    """
    inputs = Inputs(spark, data_dir)
    return clustering.compute_silhouette_scores(
        *run_concurrently(spark, inputs.segment_model, inputs.features)
    )


def cluster_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's feature means, size and share of customers.

    Customers are weighted equally, regardless of how much they buy. Empty clusters are omitted.
    """
    return clusters.compute_statistics(Inputs(spark, data_dir).clustered())


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a text description of each cluster, relative to the other clusters.

    A cluster is labelled High, Low, Recent or Inactive when its mean is outside the interquartile
    range of all cluster means. These labels determine the marketing strategies.
    """
    return clusters.build_profiles(cluster_statistics(spark, data_dir))


def cluster_comparison(
    spark: SparkSession, data_dir: str, metrics: Sequence[str] = FEATURES
) -> DataFrame:
    """Compare clusters on all features or the given ``metrics``, both raw and min-max scaled.

    Values are scaled to [0, 1] by the customer-level minimum and maximum, so that features with
    different units fit on one chart.
    """
    return clusters.compare_clusters(Inputs(spark, data_dir).clustered(), metrics)


def cluster_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each RFM segment within each cluster.

    Shows how closely the learned clusters agree with the rule-based segments.
    """
    inputs = Inputs(spark, data_dir)
    model, features = run_concurrently(spark, inputs.segment_model, inputs.features)
    return clusters.segment_mix(model.assign(rfm.with_scores(features)))


def refresh_dashboard_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    metrics: Sequence[str] = FEATURES,
) -> DataFrame:
    """Publish the dashboard tables using the current segment model and return the overview.

    The tables are derived from the same stored customers and replaced atomically to keep the pages
    consistent. Clusters are compared on ``metrics``.
    """
    inputs = Inputs(spark, data_dir)
    with Store(spark, out_dir).replacing_together() as store:
        stages.segment_with(
            store, *run_concurrently(spark, inputs.segment_model, inputs.features)
        )
        return stages.publish(store, inputs.table("playbook_actions"), metrics)


def publish_dashboard_charts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    metrics: Sequence[str] = rfm.METRICS,
) -> DataFrame:
    """Publish the data for the overview and segmentation charts as one table.

    The charts are ``segments``, ``top_factors``, ``segment_mix`` and a ``comparison`` of the
    clusters on ``metrics``, in that order. The comparison is omitted if ``metrics`` is empty.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, out_dir)
    sales = inputs.written_sales(*customers.SALE_COLUMNS)

    def build_prediction_data() -> DataFrame:
        events = purchases.purchase_events(sales).drop("invoice_no")
        return purchases.prediction_data(materialize(events))

    def export_feature_importances() -> None:
        importances = stages.rank_factors(store, build_prediction_data)
        stages.export_table(store, "csv/feature_importances", importances)

    def run_segmentation() -> None:
        features = customers.customer_features(sales, is_written=True)
        stages.segment_with(store, inputs.segment_model(), features)

    run_concurrently(spark, export_feature_importances, run_segmentation)
    return stages.publish_charts(store, metrics)
