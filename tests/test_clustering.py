"""Tests for clustering jobs against NumPy reference implementations and synthetic clusters."""

import math

import numpy as np
import pytest

from tests.awkward_shop import CENTROIDS, SCALER, write_shop_dataset
from tests.support import make_invoice_line, rows, run_sql, table, write_tables
from tillsight.errors import InvalidModelError
from tillsight.models import clustering, kmeans
from tillsight.models.scaler import Scaler
from tillsight.models.segments import SegmentModel
from tillsight.models.silhouette import silhouettes
from tillsight.plans import segmentation
from tillsight.plans.inputs import Inputs
from tillsight.sources.schemas import FEATURES, SCALED_FEATURES
from tillsight.sources.scratch import materialize
from tillsight.sources.store import Store
from tillsight.sources.tables import create_small_table

SCALED_COLUMNS = list(SCALED_FEATURES)


def create_customers_df(spark, vectors):
    schema = {"customer_id": "bigint", **dict.fromkeys(FEATURES, "double")}
    records = (
        (customer_id, *vector)
        for customer_id, vector in enumerate(np.asarray(vectors).tolist())
    )
    return materialize(create_small_table(spark, records, schema).repartition(3))


def make_collinear_vectors(*positions):
    return np.outer(positions, np.eye(7)[0])


def make_unscaled_model(centres):
    return SegmentModel.numbered(Scaler(dict.fromkeys(FEATURES, (0.0, 1.0))), centres)


def assign_nearest_centroid(vectors, centres):
    return np.square(vectors[:, None] - centres).sum(axis=2).argmin(axis=1)


def compute_cluster_means(vectors, labels):
    return np.array(
        [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def exact_silhouettes(vectors, labels):
    labels = np.unique(labels, return_inverse=True)[1]
    sizes, scores = np.bincount(labels), []
    for vector, label in zip(vectors, labels):
        sums = np.bincount(labels, np.linalg.norm(vectors - vector, axis=1))
        a = sums[label] / max(sizes[label] - 1, 1)
        b = np.delete(sums / sizes, label).min()
        scores.append((b - a) / max(a, b) if sizes[label] > 1 else 0.0)
    return np.array(scores)


def sort_by_customer(pdf):
    return pdf.sort_values("customer_id", ignore_index=True)


@pytest.fixture(scope="module")
def standardized(small_dir):
    return sort_by_customer(run_sql(small_dir, "standardized_features").to_pandas())[
        SCALED_COLUMNS
    ].to_numpy()


@pytest.fixture(scope="module", params=["sample", "awkward"])
def model_in_use(spark, small_dir, tmp_path_factory, request):
    is_sample = request.param == "sample"
    inputs = Inputs(
        spark,
        small_dir if is_sample else write_shop_dataset(tmp_path_factory.mktemp("shop")),
    )
    model = inputs.segment_model()
    return (
        inputs.data_dir,
        model,
        model.vectors(inputs.features()).toPandas()[SCALED_COLUMNS].to_numpy(),
    )


def test_sweep_recovers_synthetic_clusters_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    true_centres = np.repeat(rng.normal(0, 50, (3, 7)), [60, 40, 20], axis=0)
    customers = create_customers_df(
        spark, true_centres + rng.normal(size=true_centres.shape)
    )
    sweep = clustering.sweep_cluster_counts(customers)
    assert sweep.best_k == 3
    assert sweep.clusterings[3].sizes.tolist() == [60, 40, 20]
    repartitioned_sweep = clustering.sweep_cluster_counts(customers.repartition(5))
    assert repartitioned_sweep.silhouettes == pytest.approx(sweep.silhouettes)


def test_sweep_only_tries_k_below_distinct_vector_count(spark):
    customers = create_customers_df(spark, make_collinear_vectors(*[0] * 500, 1, 5, 9))
    assert list(clustering.sweep_cluster_counts(customers).clusterings) == [2, 3]
    assert len(clustering.fit_model(customers, 5).centres) == 4


def test_identical_customers_form_a_single_cluster(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        invoice_lines=[make_invoice_line("1", n, "2021-01-01") for n in (1, 2)],
    )
    segments = segmentation.segment_customers(spark, data_dir)
    assert rows(segments, "k", "cluster_id", "cluster_size") == [(1, 0, 2)] * 2
    assert rows(segmentation.kmeans_without_outliers(spark, data_dir)) == [
        (1, False, 0, 0.0),
        (2, False, 0, 0.0),
    ]


def test_silhouettes_use_euclidean_distance_and_require_two_clusters(spark):
    model = make_unscaled_model(make_collinear_vectors(0, 5, 100))
    actual = clustering.compute_silhouette_scores(
        model, create_customers_df(spark, make_collinear_vectors(0, 1, 4, 5))
    )
    assert rows(actual)[0] == pytest.approx((0, 2, 0.746032, 0.746032), abs=1e-6)
    with_singleton = clustering.compute_silhouette_scores(
        model, create_customers_df(spark, make_collinear_vectors(0, 0, 5))
    )
    assert rows(with_singleton, "cluster_id", "silhouette") == [(0, 1.0), (1, 0.0)]
    assert rows(
        clustering.compute_silhouette_scores(
            model, create_customers_df(spark, make_collinear_vectors(0, 1))
        )
    ) == [(0, 2, None, None)]


def test_silhouette_estimate_on_heavy_tails_with_few_anchors_and_shuffled_sums(
    spark, monkeypatch
):
    monkeypatch.setattr("tillsight.models.blocks.DIRECT_SUMS", 1)
    vectors = np.random.default_rng(1).lognormal(sigma=1.5, size=(4000, 7))
    model = make_unscaled_model(
        compute_cluster_means(vectors, assign_nearest_centroid(vectors, vectors[:4]))
    )
    points = kmeans.as_points(model.vectors(create_customers_df(spark, vectors)))
    (estimate,) = silhouettes(
        points, kmeans.evaluate_centres(points, [model.centres]), anchors=300
    )
    labels = assign_nearest_centroid(vectors, model.centres)
    exact = exact_silhouettes(vectors, labels)
    assert estimate.per_cluster == pytest.approx(
        compute_cluster_means(exact, labels), abs=0.02
    )
    assert estimate.overall == pytest.approx(exact.mean(), abs=0.01)


def test_silhouettes_stay_accurate_with_hundreds_of_clusters(spark):
    vectors = np.random.default_rng(2).lognormal(size=(12_000, 7))
    model = make_unscaled_model(vectors[:300])
    labels = assign_nearest_centroid(vectors, model.centres)
    actual = clustering.compute_silhouette_scores(
        model, create_customers_df(spark, vectors)
    )
    exact = compute_cluster_means(exact_silhouettes(vectors, labels), labels)
    assert [row[2] for row in rows(actual)] == pytest.approx(exact, abs=1e-6)


def test_initial_centres_are_sampled_independently_from_all_customers(
    spark, monkeypatch
):
    monkeypatch.setattr("tillsight.models.blocks.DIRECT_SUMS", 1)
    vectors = np.r_[
        np.random.default_rng(3).normal(size=(5000, 7)), make_collinear_vectors(5000)
    ]
    points = kmeans.as_points(
        make_unscaled_model(vectors[:1]).vectors(create_customers_df(spark, vectors))
    )
    initializations = kmeans.init_centres(points, [3] * 10, np.random.default_rng(0))
    assert len({centres.tobytes() for centres in initializations}) == 10
    assert all(centres[1, 0] == 5000 for centres in initializations)


def test_saved_scalers_and_centres_reproduce_job_output(spark, tiny_dir):
    store = Store(spark)
    features = Inputs(spark, tiny_dir).features()
    scaled = segmentation.standardized_features(spark, tiny_dir, store.root)
    scaler = Scaler.from_table(store.read("feature_moments"))
    assert rows(scaler.transform(features), *scaled.columns) == rows(scaled)

    assigned = segmentation.kmeans_without_outliers(spark, tiny_dir, store.root)
    model_store = Store(spark, store.path("ordinary_customers_model"))
    flagged = clustering.flag_outliers(
        features, Scaler.from_table(model_store.read("outlier_scaler"))
    )
    reassigned = SegmentModel.load(model_store).assign(flagged.where("NOT is_outlier"))
    assert rows(reassigned, *assigned.columns) == rows(assigned.where("NOT is_outlier"))


def test_sweep_converges_and_reports_correct_metrics_for_every_k(
    spark, small_dir, standardized
):
    sweep = (
        segmentation.kmeans_sweep(spark, small_dir)
        .toPandas()
        .sort_values(["k", "cluster_id"])
    )
    assert sorted(set(sweep.k)) == list(range(2, 11))
    assert set(sweep.k[sweep.is_best]) == {sweep.k[sweep.silhouette.idxmax()]}
    for k, fit in sweep.groupby("k"):
        centres = fit[SCALED_COLUMNS].to_numpy()
        labels = assign_nearest_centroid(standardized, centres)
        inertias = np.bincount(
            labels, np.square(standardized - centres[labels]).sum(axis=1)
        )
        next_inertia = np.square(
            standardized - compute_cluster_means(standardized, labels)[labels]
        ).sum()
        assert list(fit.cluster_id) == list(range(k))
        assert (
            list(fit.customers) == np.bincount(labels).tolist()
            and fit.customers.min() > 0
        )
        assert list(fit.inertia) == pytest.approx(inertias, abs=1e-6)
        assert next_inertia > 0.999 * inertias.sum()
        exact = exact_silhouettes(standardized, labels).mean()
        assert fit.silhouette.iloc[0] == pytest.approx(exact, abs=0.01)


def test_outliers_are_excluded_and_inliers_are_rescaled(spark, small_dir, standardized):
    actual = sort_by_customer(
        segmentation.kmeans_without_outliers(spark, small_dir).toPandas()
    )
    is_outlier = (np.abs(standardized) > 3).any(axis=1)
    assert list(actual.is_outlier) == list(is_outlier) == list(actual.cluster_id.isna())
    inliers = standardized[~is_outlier]
    inliers = (inliers - inliers.mean(axis=0)) / inliers.std(axis=0)
    labels = actual.cluster_id.dropna().to_numpy(int)
    means = compute_cluster_means(inliers, labels)
    assert set(labels) == set(range(5))
    assert (assign_nearest_centroid(inliers, means) == labels).mean() >= 0.99
    distances = np.linalg.norm(inliers - means[labels], axis=1)
    np.testing.assert_allclose(actual.distance.dropna(), distances, atol=0.05)


def test_refined_centres_match_reference_lloyd_algorithm(spark, model_in_use):
    data_dir, model, vectors = model_in_use
    centres = model.centres.copy()
    iterations = 0
    centre_shift = math.inf
    while centre_shift > 1e-4:
        labels = assign_nearest_centroid(vectors, centres)
        previous_centres = centres.copy()
        centres[np.unique(labels)] = compute_cluster_means(vectors, labels)
        iterations = iterations + 1
        centre_shift = np.square(centres - previous_centres).sum()
    squared_distances = np.square(vectors - centres[labels]).sum(axis=1)

    actual = (
        segmentation.refine_centres(spark, data_dir)
        .toPandas()
        .sort_values("cluster_id")
    )
    assert tuple(actual.cluster_id) == model.cluster_ids and set(actual["rounds"]) == {
        iterations
    }
    assert (
        list(actual.customers) == np.bincount(labels, minlength=len(centres)).tolist()
    )
    np.testing.assert_allclose(actual[SCALED_COLUMNS], centres, atol=1e-9)
    np.testing.assert_allclose(
        actual.inertia, np.bincount(labels, squared_distances, len(centres)), atol=1e-7
    )


def test_active_model_silhouettes_match_reference(spark, model_in_use):
    data_dir, model, vectors = model_in_use
    labels = assign_nearest_centroid(vectors, model.centres)
    exact = exact_silhouettes(vectors, labels)
    actual = (
        segmentation.cluster_silhouette(spark, data_dir)
        .toPandas()
        .sort_values("cluster_id")
    )
    assert list(actual.customers) == np.unique(labels, return_counts=True)[1].tolist()
    np.testing.assert_allclose(
        actual.silhouette, compute_cluster_means(exact, labels), atol=0.01
    )
    np.testing.assert_allclose(actual.overall_silhouette, exact.mean(), atol=0.01)


@pytest.mark.parametrize(
    ("scaler", "centres", "message"),
    [
        (SCALER, [], "no centres"),
        (SCALER, [(1, math.nan, *[0.0] * 6)], "non-finite"),
        ([("recency", 0.0, math.inf)], CENTROIDS, "recency"),
    ],
)
def test_rejects_invalid_model(spark, scaler, centres, message):
    with pytest.raises(InvalidModelError, match=message):
        SegmentModel.from_tables(
            table(spark, "feature_scaler", scaler),
            table(spark, "segment_centres", centres),
        )
