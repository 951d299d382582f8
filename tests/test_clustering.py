from datetime import date

import numpy as np
import pandas as pd
import pytest
from clickvalue.operators.segments import MEDIAN_SCORE_ALIASES
from clickvalue.plans import segmentation
from clickvalue.plans.ingestion_sql import CLEAN_ARCHIVE
from clickvalue.plans.segmentation_sql import BEHAVIOUR_SCORES
from clickvalue.schemas import (
    ADVICE_COLUMNS,
    BACKTEST_SCORES_SCHEMA,
    FLAT_SESSIONS_SCHEMA,
    PLAYBOOK_SCHEMA,
)
from clickvalue.sources.csv_files import read_csv
from tests.builders import save_sample_dataset, save_table, session
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_sample_data_dir,
    collect_by_key,
    get_latest_stage_path,
)

SCORES_DDL = "tier string, p_buy double, e_revenue double"


def pairwise_distances(points, other_points):
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def reference_kmeans_cost(points, k):
    """Return the lowest cost over ten randomly initialized runs of Lloyd's k-means."""
    rng = np.random.default_rng(0)
    unique_points = np.unique(points, axis=0)
    costs = []
    for _ in range(10):
        centroids = rng.choice(unique_points, k, replace=False)
        for _ in range(40):
            centroids = compute_centroids(
                points, pairwise_distances(points, centroids).argmin(axis=1)
            )
        costs.append((pairwise_distances(points, centroids).min(axis=1) ** 2).sum())
    return min(costs)


def brute_force_cluster_metrics(points, labels):
    """Compute WCSS, Calinski-Harabasz, Davies-Bouldin and silhouette scores by brute force."""
    labels, centroids = np.unique(labels, return_inverse=True)[1], compute_centroids(
        points, labels
    )
    n = len(points)
    k = len(centroids)
    sizes = np.bincount(labels)
    centroid_distances = np.linalg.norm(points - centroids[labels], axis=1)
    bcss = sizes @ ((centroids - points.mean(axis=0)) ** 2).sum(axis=1)
    scatter = np.bincount(labels, centroid_distances) / sizes
    similarity = (scatter[:, None] + scatter) / (
        pairwise_distances(centroids, centroids) + np.diag([np.inf] * k)
    )
    silhouettes = []
    for point, label in zip(points, labels):
        distance_sums = np.bincount(labels, np.linalg.norm(points - point, axis=1))
        a = distance_sums[label] / max(sizes[label] - 1, 1)
        b = np.delete(distance_sums / sizes, label).min()
        silhouettes.append((b - a) / max(a, b) if sizes[label] > 1 else 0)
    wcss = (centroid_distances**2).sum()
    return (
        wcss,
        bcss / (k - 1) / (wcss / (n - k)),
        similarity.max(axis=1).mean(),
        np.mean(silhouettes),
    )


def standardize_features(pdf):
    points = pdf[["p_buy", "e_revenue"]].to_numpy()
    return (points - points.mean(axis=0)) / points.std(axis=0)


@pytest.fixture(scope="module", params=["sf0.001", "built"])
def sample(request, tmp_path_factory) -> str:
    if request.param == "built":
        return save_sample_dataset(tmp_path_factory.mktemp("shop"))
    return get_sample_data_dir(request.param)


@pytest.fixture(scope="module")
def scores(sample) -> pd.DataFrame:
    return connect_duckdb(sample).sql(BEHAVIOUR_SCORES).to_arrow_table().to_pandas()


@pytest.fixture(scope="module")
def clustered(spark, sample, scores) -> pd.DataFrame:
    clusters_pdf = segmentation.cluster_visitors(spark, sample).toArrow().to_pandas()
    return scores.merge(
        clusters_pdf, on=["visitor_id", "buyer_flag"], how="outer", validate="1:1"
    )


@pytest.mark.parametrize("kind", ["buyer", "nonbuyer"])
def test_segment_profiles_match_stored_assignments(
    spark, sample, scores, tmp_path, kind
):
    job = getattr(segmentation, f"{kind}_segment_profiles")
    profiles = collect_by_key(job(spark, sample, str(tmp_path)), "cluster_id")
    visitors_pdf = pd.read_parquet(
        get_latest_stage_path(tmp_path, f"{kind}_segments")
    ).merge(scores)
    assert len(visitors_pdf) == (scores.buyer_flag == (kind == "buyer")).sum()
    for cluster_id, members in visitors_pdf.groupby("cluster_id"):
        profile = profiles[cluster_id].asDict()
        assert profile["customer_share"] == pytest.approx(
            len(members) / len(visitors_pdf)
        )
        assert set(members.segment_name) == {profile["segment_name"]}
        for alias in profile.keys() & MEDIAN_SCORE_ALIASES.keys():
            assert profile[alias] == members[MEDIAN_SCORE_ALIASES[alias]].median()


def test_score_separation_matches_stored_clusters(spark, sample, scores, tmp_path):
    rows = segmentation.score_separation(spark, sample, str(tmp_path)).collect()
    visitors_pdf = pd.read_parquet(
        get_latest_stage_path(tmp_path, "visitor_clusters")
    ).merge(scores)
    assert len(rows) == 17 + 14
    for row in rows:
        group = visitors_pdf[visitors_pdf.buyer_flag == row.buyer_flag]
        medians = group.groupby("cluster_id")[row.score_name].median()
        assert row[2:] == (
            len(medians),
            min(medians),
            max(medians),
            np.ptp(medians),
            medians.nunique(),
        )


def test_assigns_segment_and_advice_to_every_clean_visitor(spark, sample, tmp_path):
    result_df = segmentation.segment_customers(spark, sample, str(tmp_path))
    query = f"""SELECT visitor_id, count(*) AS frequency, sum(revenue)::BIGINT AS monetary
                FROM ({CLEAN_ARCHIVE}) WHERE visit_date IS NOT NULL GROUP BY 1"""
    expected = connect_duckdb(sample).sql(query).to_arrow_table()
    assert_same_rows(result_df.select(*expected.column_names), expected)

    playbook = collect_by_key(
        spark.read.parquet(f"{sample}/playbook.parquet"), "segment_name"
    )
    clusters_df = result_df.select(
        "final_cluster", "segment_name", *ADVICE_COLUMNS
    ).distinct()
    assert len(collect_by_key(clusters_df, "final_cluster")) == 8
    for _, name, *advice in clusters_df.collect():
        assert advice == (list(playbook[name][1:]) if name in playbook else [None] * 4)
    assert_same_rows(
        read_stored_extract(spark, tmp_path, "segments_csv", result_df), result_df
    )


def read_stored_extract(spark, output_dir, name, reference_df):
    return read_csv(
        spark, str(get_latest_stage_path(output_dir, name)), dict(reference_df.dtypes)
    )


def test_dashboard_export_matches_hand_computed_values(spark, tmp_path):
    rows = [
        session("007", 0, revenue=30_000_000, hits=10),
        session("007", 9, 21, revenue=10_000_000),
        session("007", 14),
        session("7", 1, revenue=5),
        session("7", 4, revenue=5),
        session("7", 5, revenue=-20),
        session("staff", 2, city="Mountain View"),
    ]
    save_table(tmp_path, "flat_sessions", rows, FLAT_SESSIONS_SCHEMA)
    data_dir = save_table(tmp_path, "playbook", [], PLAYBOOK_SCHEMA)
    result_df = segmentation.segment_dashboard_export(spark, data_dir, data_dir)
    expected = {
        "buyer_segment": ("Buyer", "Non-Buyer"),
        "buyer_cluster": (0, None),
        "nonbuyer_cluster": (None, 0),
        "objective": (None, None),
        "recency": (1, 10),
        "log_monetary": (pytest.approx(np.log1p(4e7)), 0),
        "log_purchase_frequency": (pytest.approx(np.log(3)),) * 2,
        "purchase_gap": (9, 3),
        "repeat_buyer_flag": (1, 1),
        "hits_sum": (16, 9),
        "first_visit_date": (date(2022, 1, 1), date(2022, 1, 2)),
        "last_visit_date": (date(2022, 1, 15), date(2022, 1, 6)),
        "last_purchase_date": (date(2022, 1, 10), date(2022, 1, 5)),
    }
    buyer, refunded = result_df.orderBy("visitor_id").collect()
    assert {name: (buyer[name], refunded[name]) for name in expected} == expected
    assert len(result_df.columns) == 39
    assert_same_rows(
        read_stored_extract(spark, tmp_path, "segment_dashboard_csv", result_df),
        result_df,
    )


def test_tier_cluster_quality_matches_brute_force(spark):
    data_dir = get_sample_data_dir("sf0.01")
    scores_pdf = pd.read_parquet(f"{data_dir}/visitor_scores.parquet").dropna()
    *exact_metrics, silhouette = brute_force_cluster_metrics(
        standardize_features(scores_pdf), scores_pdf.tier.to_numpy()
    )
    row = segmentation.tier_cluster_quality(spark, data_dir).first()
    assert row[:5] == pytest.approx((len(scores_pdf), 2, *exact_metrics))
    assert row.silhouette == pytest.approx(silhouette, abs=0.005)


def test_kmeans_converges_and_labels_higher_value_cluster_as_stars(spark):
    data_dir = get_sample_data_dir("sf0.01")
    result_pdf = segmentation.predictive_segments(spark, data_dir).toArrow().to_pandas()
    latest_fold_pdf = pd.read_parquet(f"{data_dir}/backtest_scores.parquet").query(
        "fold == 7"
    )
    mean_scores = (
        latest_fold_pdf.dropna()
        .drop_duplicates()
        .groupby("visitor_id")
        .mean()
        .query("p_buy > 0")
    )
    assert dict(zip(result_pdf.visitor_id, result_pdf.p_buy)) == pytest.approx(
        mean_scores.p_buy.to_dict()
    )

    points = standardize_features(result_pdf)
    labels = (result_pdf.cluster_label == "Stars").to_numpy(int)
    centroid_distances = pairwise_distances(points, compute_centroids(points, labels))
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (
        centroid_distances[range(len(points)), labels] ** 2
    ).sum() <= 1.1 * reference_kmeans_cost(points, 2)
    assert (
        result_pdf.groupby("cluster_label").expected_revenue_usd.mean().idxmax()
        == "Stars"
    )


def test_tiers_use_deduplicated_non_null_predictions_from_latest_fold(spark, tmp_path):
    predictions = [
        ("star", 2, 0, 0.9, 20.0),
        ("star", 2, 0, 0.9, 20.0),
        ("star", 2, 1, 0.7, 20.0),
        ("star", 2, 2, 0.0, None),
        ("042", 2, 0, 0.01, 15.0),
        ("42", 2, 0, 0.02, 15.0),
        ("hopeless", 2, 0, 0.0, 20.0),
        ("former", 1, 0, 0.9, 20.0),
    ]
    rows = [dict(zip(BACKTEST_SCORES_SCHEMA, (*row, 0))) for row in predictions]
    data_dir = save_table(tmp_path, "backtest_scores", rows, BACKTEST_SCORES_SCHEMA)
    tiers_df = segmentation.predictive_segments(spark, data_dir).orderBy("visitor_id")
    assert tiers_df.select("visitor_id", "p_buy", "cluster_label").collect() == [
        ("042", 0.01, "Low Priority"),
        ("42", 0.02, "Low Priority"),
        ("star", 0.8, "Stars"),
    ]
