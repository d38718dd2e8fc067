"""Test that each model outperforms a simple baseline on held-out data, without data leakage."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from remanso import schemas
from remanso.models.cancellation_risk import predict_cancellation_risk
from remanso.models.forecasting import forecast_hourly_sales
from remanso.models.product_categories import predict_categories
from remanso.models.recommendations import recommend_products
from remanso.models.segments import segment_customers
from remanso.queries import learning
from remanso.queries.learning import TRAINING_CUTOFF
from remanso.session import get_shuffle_partitions
from remanso.sources.retail import ADJUSTMENTS, EVENTS
from tests.support import (
    DAY,
    assert_rows,
    at,
    make_event,
    events,
    make_df,
    collect_rows,
    collect_sql_rows,
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_forecast_outperforms_category_mean_baseline(spark, data_dir):
    recent_means_sql = f"""SELECT categoria, count(*) / (28 * 24) FROM eventos_venda
        WHERE data_venda < '{TRAINING_CUTOFF}' AND data_venda + INTERVAL 28 DAY >= '{TRAINING_CUTOFF}' GROUP BY ALL"""
    means = dict(list(collect_sql_rows(data_dir, recent_means_sql)))
    forecasts = learning.forecast_hourly_sales(spark, data_dir).toPandas()
    assert len(forecasts) == 14 * 168 and (forecasts.forecast >= 0).all()
    baseline_error = (
        (forecasts.actual - forecasts.categoria.map(means).fillna(0)).abs().sum()
    )
    assert (forecasts.actual - forecasts.forecast).abs().sum() <= 0.9 * baseline_error


def test_forecast_ignores_future_data_and_isolated_spike(spark):
    regular_sales = [
        make_event(sold=-days_ago * DAY + 3_600) for days_ago in range(1, 22)
    ] * 2
    sales = events(
        spark,
        [
            *regular_sales,
            *[make_event(sold=-DAY + 7_200)] * 500,
            make_event(sold=0, categoria="Nova"),
        ],
    )
    categories = make_df(spark, "categoria string", [("Livros",), ("Nova",)])
    assert_rows(
        forecast_hourly_sales(sales, categories, at(0), hours=24).where(
            "actual > 0 OR forecast > 0"
        ),
        [("Livros", at(3_600), 0, 2.0), ("Nova", at(0), 1, 0.0)],
    )


def compute_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_cancellation_risk_auc_exceeds_sale_value_baseline(spark, data_dir):
    held_out_sales_sql = f"""SELECT evento_id, coalesce(max(valor_total), 0)::DOUBLE FROM eventos_venda
        GROUP BY ALL HAVING min(data_venda) >= '{TRAINING_CUTOFF}'"""
    sale_values = dict(list(collect_sql_rows(data_dir, held_out_sales_sql)))
    cancelled_ids = {
        key
        for (key,) in collect_sql_rows(
            data_dir, "SELECT evento_id FROM ajustes_venda WHERE operacao = 'D'"
        )
    }
    predictions = learning.predict_cancellations(spark, data_dir).toPandas()
    assert (
        sorted(predictions.evento_id) == sorted(sale_values)
        and predictions.risk.between(0, 1).all()
    )
    assert (predictions.cancelled == predictions.evento_id.isin(cancelled_ids)).all()
    baseline_auc = compute_auc(
        predictions.evento_id.map(sale_values), predictions.cancelled
    )
    assert compute_auc(predictions.risk, predictions.cancelled) > baseline_auc


def test_cancellations_after_cutoff_do_not_affect_risk(spark, retail_dir):
    sales = EVENTS.read(spark, retail_dir)
    adjustments = ADJUSTMENTS.read(spark, retail_dir)
    full_history_risk, pre_cutoff_risk = (
        dict(
            predict_cancellation_risk(sales, history, TRAINING_CUTOFF)
            .drop("cancelled")
            .collect()
        )
        for history in (
            adjustments,
            adjustments.where(F.col("ajustado_em") < TRAINING_CUTOFF),
        )
    )
    assert full_history_risk == pytest.approx(pre_cutoff_risk)


def test_risk_is_zero_without_cancellations_in_training_data(spark):
    sales = events(
        spark,
        [
            make_event(1, sold=-1),
            make_event(2, sold=0, valor_total=None),
            make_event(3, sold=None),
        ],
    )
    assert_rows(
        predict_cancellation_risk(
            sales, make_df(spark, schemas.SALE_ADJUSTMENT_SCHEMA, []), at(0)
        ),
        [(2, False, 0.0)],
    )


def test_category_prediction_outperforms_majority_class_baseline(spark, data_dir):
    ((majority_class,),) = collect_sql_rows(
        data_dir,
        "SELECT mode(categoria) FROM cadastro_produtos WHERE produto_id % 5 <> 0",
    )
    held_out = (
        learning.predict_product_category(spark, data_dir)
        .dropna(subset="categoria")
        .toPandas()
    )
    assert (held_out.predicted != held_out.categoria).sum() <= 0.5 * (
        held_out.categoria != majority_class
    ).sum()


def test_category_prediction_ignores_case_and_requires_training_data(spark):
    schema = "nome string, descricao string, categoria string"
    labelled = [("Café", None, "a"), (None, "sabão em pó", ""), ("", "sabão", "")]
    training_df = make_df(spark, schema, [*labelled, ("x", "", None)])
    products = make_df(
        spark, schema, [("CAFÉ", None, None), (None, "SABÃO", "a"), (None, None, None)]
    )
    assert [
        row.predicted for row in predict_categories(products, training_df).collect()
    ] == ["a", "", ""]
    assert collect_rows(
        predict_categories(products, training_df.limit(1)), "predicted"
    ) == {("a",): 3}
    assert collect_rows(
        predict_categories(products, training_df.limit(0)), "predicted"
    ) == {(None,): 3}


def test_segments_have_lower_inertia_than_spending_quintiles(spark, data_dir):
    customers = (
        learning.customer_segments(spark, data_dir)
        .orderBy("faturamento", "cliente_id")
        .toPandas()
    )
    features = np.log1p(
        customers[["qtd_eventos", "faturamento", "idle_days"]]
        .clip(lower=0)
        .to_numpy(float)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    indices = np.arange(len(features))
    segments = customers.segment.to_numpy()
    quintiles = indices * 5 // len(features)
    assert set(segments) == set(range(5))
    assert (
        compute_squared_distances(segments).argmin(axis=1) == segments
    ).mean() >= 0.95
    assert (
        compute_squared_distances(segments)[indices, segments].sum()
        <= 0.8 * compute_squared_distances(quintiles)[indices, quintiles].sum()
    )


def test_customers_with_identical_features_share_a_segment(spark):
    sales = events(
        spark, [make_event(cliente_id=key, valor_total=None) for key in (1, 2, None)]
    )
    assert_rows(segment_customers(sales), [(1, 1, 0, 0, 0), (2, 1, 0, 0, 0)])


def purchases(data_dir, comparison_op):
    products_by_customer = defaultdict(set)
    purchases_sql = f"SELECT cliente_id, produto_id FROM eventos_venda WHERE data_venda {comparison_op} '{TRAINING_CUTOFF}'"
    for customer, product in collect_sql_rows(data_dir, purchases_sql):
        if None not in (customer, product):
            products_by_customer[customer].add(product)
    return products_by_customer


def test_recommends_up_to_five_unpurchased_products_per_customer(spark, any_dir):
    train_purchases = purchases(any_dir, "<")
    test_purchases = purchases(any_dir, ">=")
    products = set().union(*train_purchases.values())
    recommendations = defaultdict(list)
    for row in learning.recommend_products(spark, any_dir).orderBy("place").collect():
        assert row.bought_later == (row.produto_id in test_purchases[row.cliente_id])
        assert row.produto_id in products - train_purchases[row.cliente_id] - set(
            recommendations[row.cliente_id]
        )
        recommendations[row.cliente_id].append(row.produto_id)
        assert row.place == len(recommendations[row.cliente_id])
    assert all(
        len(recommendations[customer]) == min(5, len(products - purchased))
        for customer, purchased in train_purchases.items()
    )


def test_recommendations_outperform_popularity_baseline(spark, data_dir):
    train_purchases = purchases(data_dir, "<")
    test_purchases = purchases(data_dir, ">=")
    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = 0
    for customer, purchased in train_purchases.items():
        new_products = [
            product
            for product in popular_products[: len(purchased) + 5]
            if product not in purchased
        ]
        baseline_hits += len(test_purchases[customer].intersection(new_products[:5]))
    assert (
        learning.recommend_products(spark, data_dir).where("bought_later").count()
        > baseline_hits
    )


def test_recommendations_rank_preferred_category_above_bestseller(spark):
    bestseller_sales = [
        make_event(cliente_id=key, produto_id=1, categoria="Bebidas")
        for key in range(3)
    ]
    other_sales = [
        make_event(cliente_id=0, produto_id=key, categoria="Bebidas")
        for key in range(100, 130)
    ]
    book_sales = [make_event(cliente_id=9, produto_id=key) for key in (20, 21, 22)] + [
        make_event(cliente_id=8, produto_id=23)
    ]
    recommendations = recommend_products(
        events(spark, bestseller_sales + other_sales + book_sales), count=2
    ).where("cliente_id = 9")
    assert_rows(recommendations, [(9, 1, 23), (9, 2, 1)])


def test_partition_count_scales_with_recommendation_candidates(spark, capsys):
    def get_partition_count(num_customers):
        sales = spark.range(num_customers).selectExpr(
            "id AS cliente_id", "id % 500 AS produto_id", "'a' AS categoria"
        )
        recommend_products(sales, count=200).explain()
        return max(
            map(
                int,
                re.findall(
                    r"hashpartitioning\(cliente_id[^)]*, (\d+)\)",
                    capsys.readouterr().out,
                ),
            )
        )

    num_customers = 3_000 * max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    assert get_partition_count(4 * num_customers) > 3 * get_partition_count(
        num_customers
    )


def test_recommends_new_products_regardless_of_bestsellers_purchased(
    spark, large_tables
):
    # Customer n has bought products 1 to n, so popularity decreases as the product ID increases.
    customers = spark.range(1, 301).selectExpr("id AS cliente_id", "'a' AS categoria")
    sales = customers.withColumn(
        "produto_id", F.expr("explode(sequence(1L, cliente_id))")
    )
    expected = [
        (key, rank, key + rank)
        for key in range(1, 301)
        for rank in range(1, 6)
        if key + rank <= 300
    ]
    assert_rows(recommend_products(sales), expected)


def test_category_prediction_keeps_rare_tokens_in_large_vocabulary(spark):
    common_df = spark.range(280_000).selectExpr(
        "concat('w', id div 2) AS nome", "'' AS descricao", "'usual' AS categoria"
    )
    rare_df = spark.range(200).selectExpr(
        "concat('r', id) AS nome", "'' AS descricao", "concat('c', id) AS categoria"
    )
    assert (
        predict_categories(rare_df, common_df.union(rare_df))
        .where("predicted = categoria")
        .count()
        == 200
    )
