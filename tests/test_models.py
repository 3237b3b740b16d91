"""Test each model on holdout data and on a minimal training dataset."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyloom.analytics.craftsmen import craftsman_network_rank
from tallyloom.models.completion_days import completion_days_model
from tallyloom.models.product_type import product_type_model
from tallyloom.models.recommendations import craftsman_recommendations, recommend
from tallyloom.models.repeat_purchase import repeat_purchase_model
from tallyloom.models.segments import customer_segments
from tallyloom.sources.sql import STAR_ORDERS
from tests.support.compare import to_multiset, run_sql
from tests.support.marketplace import craftsman, customer, order, product, write_tables
from tests.support.running import run_concurrently, values

MODELS = (
    completion_days_model,
    product_type_model,
    craftsman_recommendations,
    repeat_purchase_model,
    customer_segments,
)


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return run_concurrently(spark, sample_dir, MODELS)


@pytest.fixture(scope="module")
def orders(sample_dir):
    orders_table = run_sql(sample_dir, f"WITH {STAR_ORDERS} FROM star_orders")
    return orders_table.to_pandas(date_as_object=False)


def test_completion_days_model_beats_median_baseline(results, orders):
    predictions = results[completion_days_model].result().to_pandas()
    train = orders.query(
        "order_completion_date < '2024-07-01' and diff_order_date >= 0"
    )
    baseline_mae = (
        (predictions.actual_days - train.diff_order_date.median()).abs().mean()
    )

    assert sorted(predictions.order_id) == sorted(
        orders.query("report_period >= '2024-07'").order_id
    )
    assert (
        np.isfinite(predictions.predicted_days).all()
        and (predictions.predicted_days >= 0).all()
    )
    assert (
        predictions.actual_days - predictions.predicted_days
    ).abs().mean() <= 0.8 * baseline_mae


def test_product_type_model_meets_holdout_accuracy_threshold(results):
    predictions = results[product_type_model].result().to_pandas()
    labeled = predictions.dropna(subset="product_type")

    assert (
        predictions.predicted_type.notna().all()
        and predictions.confidence.between(0, 1).all()
    )
    assert len(labeled) < len(predictions)
    assert (labeled.predicted_type == labeled.product_type).mean() >= 0.75


def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    results, orders
):
    def get_pairs(df):
        return set(zip(df.customer_id, df.craftsman_id))

    train_pairs = get_pairs(orders.query("report_period < '2024-07'"))
    holdout_pairs = get_pairs(orders.query("report_period >= '2024-07'"))
    popularity = Counter(seller for _, seller in train_pairs)
    ranking = sorted(popularity, key=lambda seller: (-popularity[seller], seller))
    recommendations = defaultdict(list)
    for buyer, *entry in sorted(
        to_multiset(results[craftsman_recommendations].result()).elements()
    ):
        recommendations[buyer].append(entry)

    hits = baseline_hits = 0
    for buyer in {buyer for buyer, _ in train_pairs}:
        eligible = [seller for seller in ranking if (buyer, seller) not in train_pairs]
        ranks, sellers, scores = list(zip(*recommendations.pop(buyer, []))) or [
            (),
            (),
            (),
        ]
        assert list(ranks) == list(range(1, len(eligible[:10]) + 1))
        assert len(set(sellers) & set(eligible)) == len(ranks)
        assert list(scores) == sorted(scores, reverse=True)
        hits += sum((buyer, seller) in holdout_pairs for seller in sellers)
        baseline_hits += sum(
            (buyer, seller) in holdout_pairs for seller in eligible[:10]
        )
    assert not recommendations
    assert hits > baseline_hits


def test_repeat_purchase_model_meets_auc_threshold_and_is_calibrated(results, orders):
    predictions = (
        results[repeat_purchase_model].result().to_pandas().set_index("customer_id")
    )
    prior_ids = orders.query("report_period < '2024-09'").customer_id
    holdout_ids = orders.query("'2024-09' <= report_period <= '2024-11'").customer_id
    labels = predictions.ordered_again
    ranks = predictions.probability.rank()
    auc = (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()

    assert predictions.prior_orders.to_dict() == Counter(prior_ids)
    assert set(predictions.index[labels]) == set(prior_ids) & set(holdout_ids)
    assert auc >= 0.8
    assert predictions.probability.mean() == pytest.approx(labels.mean(), abs=0.1)


def test_segments_are_compact_and_match_nearest_centroid(results, orders):
    segments = results[customer_segments].result().to_pandas().set_index("customer_id")
    last_order_dates = orders.groupby("customer_id").order_created_date.max()
    turnover = segments.turnover.astype(float).clip(lower=0)
    features = np.column_stack(
        [np.log1p(segments.count_order), np.log1p(turnover), segments.recency_days]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)

    assert (
        segments.recency_days.to_dict()
        == (last_order_dates.max() - last_order_dates).dt.days.to_dict()
    )
    assert set(segments.segment) == set(range(5))
    assert (nearest == segments.segment).mean() >= 0.95
    assert ((features - centroids[segments.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()


def test_models_handle_minimal_training_data(spark, tmp_path):
    sellers = [craftsman(1), craftsman(2)]
    buyers = [customer(1), customer(2), customer(3)]
    null_product = product(1, None, name=None, description=None, type=None)
    fact_rows = [
        order(1, sellers[0], null_product, buyers[0], on="2024-06-01"),
        order(2, sellers[1], null_product, buyers[1], on="2024-06-01"),
        order(3, sellers[1], null_product, buyers[2], on="2024-10-01", days=-1),
    ]
    data_dir = write_tables(
        tmp_path,
        d_craftsman=sellers,
        d_product=[null_product],
        d_customer=buyers,
        f_order=fact_rows,
    )

    futures = run_concurrently(spark, data_dir, [*MODELS, craftsman_network_rank])

    rows = {
        model: sorted(to_multiset(future.result())) for model, future in futures.items()
    }
    assert rows[completion_days_model] == [(3, 0.0, None)]
    assert rows[product_type_model] == [(1, None, None, 0.0)]
    assert [row[:3] for row in rows[craftsman_recommendations]] == [
        (1, 1, 2),
        (2, 1, 1),
    ]
    assert rows[repeat_purchase_model] == [(1, 1, 0.5, False), (2, 1, 0.5, False)]
    first_segment, second_segment, third_segment = (
        row[-1] for row in rows[customer_segments]
    )
    assert first_segment == second_segment != third_segment
    assert rows[craftsman_network_rank] == [(1, 1, 1.0), (2, 2, 1.0)]


def test_candidate_score_includes_type_and_global_popularity_regardless_of_rank(spark):
    orders = [(1, 10, "rare"), (2, 11, "rare")]
    orders += [(buyer, seller, "common") for buyer in (3, 4) for seller in (20, 21)]
    df = spark.createDataFrame(
        orders, "customer_id long, craftsman_id long, product_type string"
    )
    actual = values(
        recommend(df, count=1).where("customer_id = 1"), "craftsman_id", "score"
    )
    assert actual == [(11, pytest.approx(1 * 1 / 2 + 2 * 1 / 6))]


def test_network_scores_match_pagerank_on_deduplicated_edges(spark, tmp_path):
    adjacency = np.array([[1, 1, 1, 0], [0, 1, 0, 0], [0, 1, 1, 1]])
    edges = np.argwhere(adjacency).tolist() + [[1, 1]] * 20
    data_dir = write_tables(
        tmp_path,
        d_craftsman=[craftsman(n) for n in range(3)],
        d_product=[product(1)],
        d_customer=[customer(n) for n in range(4)],
        f_order=[
            order(n, craftsman(a), product(1), customer(b))
            for n, (a, b) in enumerate(edges)
        ],
    )
    transition = (adjacency / adjacency.sum(axis=1, keepdims=True)) @ (
        adjacency / adjacency.sum(axis=0)
    ).T
    expected = np.linalg.solve(np.eye(3) - 0.85 * transition.T, np.full(3, 0.15))

    _, customer_counts, scores = zip(*values(craftsman_network_rank(spark, data_dir)))

    assert customer_counts == (3, 1, 3) and scores == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize(
    "model, predicted, table, later, outcome",
    [
        (
            completion_days_model,
            ("order_id", "round(predicted_days, 6)"),
            "f_order",
            "order_completion_date >= '2024-07-01'",
            "order_completion_date + 40 AS order_completion_date, 'returned' AS order_status",
        ),
        (
            product_type_model,
            ("product_id", "predicted_type"),
            "d_product",
            "load_dttm >= '2024-01-01'",
            "'unheard of' AS product_type",
        ),
        (
            craftsman_recommendations,
            ("customer_id", "place", "craftsman_id"),
            "f_order",
            "order_created_date >= '2024-07-01'",
            "min(craftsman_id) OVER () AS craftsman_id",
        ),
        (
            repeat_purchase_model,
            ("customer_id", "round(probability, 6)"),
            "f_order",
            "order_created_date >= '2024-09-01'",
            "min(customer_id) OVER () AS customer_id",
        ),
    ],
    ids=["completion days", "product type", "recommendations", "repeat purchase"],
)
def test_outcomes_after_cutoff_do_not_leak_into_predictions(
    spark, odd_dir, tmp_path, model, predicted, table, later, outcome
):
    query = f"""FROM {table} WHERE ({later}) IS NOT TRUE
        UNION ALL SELECT * REPLACE ({outcome}) FROM {table} WHERE {later}"""
    modified_dir = write_tables(tmp_path, odd_dir)
    pq.write_table(run_sql(odd_dir, query), f"{modified_dir}/{table}.parquet")
    before, after = (
        values(model(spark, path), *predicted) for path in (odd_dir, modified_dir)
    )
    assert before and before == after
