"""Check that models outperform naive baselines on held-out data without data leakage."""

import re
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tallyhouse.models import recommendations
from tallyhouse.models.effects import fit_effects
from tallyhouse.plans import learning
from tests.messy import generate_messy_tables
from tests.support import at, as_multiset, get_physical_plan, collect_tuples, sql

VALID_ORDERS_SQL = """
    SELECT DISTINCT * FROM shop_orders
    SEMI JOIN products USING (product_id) SEMI JOIN customer_profiles USING (customer_id)
    WHERE product_quantity > 0 AND order_date IS NOT NULL
"""


def area_under_curve(scores, labels):
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * (~labels).sum())


def test_cancellation_model_beats_room_structure_rate_baseline(spark, large_sample):
    baseline = sql(
        large_sample,
        """
        SELECT booking_id,
            avg(if(booking_placement_date < '2023-10-01', (entry_date IS NULL)::INT, NULL))
                OVER (PARTITION BY structure_id) AS rate
        FROM bookings LEFT JOIN rooms USING (room_id)
        QUALIFY booking_placement_date >= '2023-10-01'
        """,
    ).to_pandas()
    predictions = learning.predict_cancellations(spark, large_sample).toPandas()
    joined = predictions.merge(baseline, on="booking_id", validate="1:1")

    assert len(joined) == len(predictions) == len(baseline)
    assert joined.probability.between(0, 1).all()
    model_auc, baseline_auc = (
        area_under_curve(joined[col], joined.cancelled)
        for col in ("probability", "rate")
    )
    assert model_auc > baseline_auc + 0.03


def test_delivery_model_beats_median_baseline(spark, large_sample):
    ((median,),) = collect_tuples(
        sql(
            large_sample,
            """
            SELECT median(delivery_date::DATE - order_date::DATE)
            FROM (SELECT DISTINCT * FROM shop_orders)
            WHERE order_date < delivery_date AND order_date < '2023-11-01'
            """,
        )
    )
    predictions = learning.predict_delivery_days(spark, large_sample).toPandas()

    assert predictions.order_id.is_unique and (predictions.predicted_days >= 0).all()
    model_error = (predictions.actual_days - predictions.predicted_days).abs().mean()
    assert model_error < 0.5 * (predictions.actual_days - median).abs().mean()


def test_demand_forecast_beats_last_week_and_zero_baselines(spark, large_sample):
    weekly_demand = sql(
        large_sample,
        """
        SELECT product_id, date_trunc('week', order_date)::DATE, sum(product_quantity)::BIGINT
        FROM (SELECT DISTINCT * FROM shop_orders WHERE product_quantity > 0) GROUP BY ALL
        """,
    )
    demand = {
        (product, week): units for product, week, units in collect_tuples(weekly_demand)
    }
    rows = collect_tuples(learning.forecast_product_demand(spark, large_sample))
    last_week = at("2023-12-18").date()

    assert all(
        actual == demand.get((product, week), 0) for product, week, actual, _ in rows
    )
    model_error = sum(abs(actual - forecast) for *_, actual, forecast in rows)
    naive_error = sum(
        abs(actual - demand.get((p, last_week), 0)) for p, _, actual, _ in rows
    )
    assert model_error < 0.9 * min(naive_error, sum(actual for *_, actual, _ in rows))


def test_occupancy_forecast_beats_trailing_mean_baseline(spark, large_sample):
    occupancy = sql(
        large_sample,
        """
        SELECT lower(rtrim(room_type, ' ')) AS room_type, night::DATE AS night,
            count(DISTINCT room_id) AS rooms
        FROM bookings JOIN rooms USING (room_id) JOIN room_structures USING (structure_id),
            unnest(range(entry_date::DATE, exit_date::DATE, INTERVAL 1 DAY)) AS nights(night)
        GROUP BY ALL
        """,
    )
    rooms = defaultdict(
        int,
        {
            (room_type, night): count
            for room_type, night, count in collect_tuples(occupancy)
        },
    )
    start = at("2023-12-31").date()
    rows = collect_tuples(learning.forecast_occupancy(spark, large_sample))

    def get_trailing_mean(room_type):
        return (
            sum(rooms[room_type, start - timedelta(lag)] for lag in range(1, 85)) / 84
        )

    assert all(
        actual == rooms[room_type, night] for room_type, night, actual, _ in rows
    )
    model_error = sum(abs(actual - forecast) for *_, actual, forecast in rows)
    assert model_error < 0.5 * sum(
        abs(actual - get_trailing_mean(room_type)) for room_type, _, actual, _ in rows
    )


def test_recommendations_beat_popularity_baseline(spark, large_sample):
    history, holdout = (
        purchases_by_customer(large_sample, operator) for operator in ("<", ">=")
    )
    buyer_counts = defaultdict(int)
    for products in history.values():
        for product in products:
            buyer_counts[product] += 1
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        product in holdout[customer]
        for customer, products in history.items()
        for product in [
            p for p in ranked_products[: len(products) + 5] if p not in products
        ][:5]
    )
    rows = collect_tuples(learning.recommend_products(spark, large_sample))

    check_recommendations(rows, history)
    assert (
        sum(product in holdout[customer] for customer, _, product, _ in rows)
        > 1.5 * baseline_hits
    )


def test_recommendations_fill_top_k_unless_candidates_are_exhausted(spark, extract):
    # Customer n bought products 1 to n, so the last customers have few or no candidates left.
    pairs = [
        (customer, product)
        for customer in range(1, 13)
        for product in range(1, customer + 1)
    ]
    source = extract(
        customer_profiles=[(n, None, None, None, None) for n in range(1, 13)],
        products=[(n, "Lamp", Decimal(1), 0) for n in range(1, 20)],
        shop_orders=[
            (n, *pair, 1, None, at("2023-05-01"), None) for n, pair in enumerate(pairs)
        ],
    )
    rows = collect_tuples(learning.recommend_products(spark, source))
    check_recommendations(rows, purchases_by_customer(source, "<"))


def test_recommendations_shuffle_by_customer_to_avoid_product_skew(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    history = {customer: {0, 1 + customer % 20} for customer in range(300)}
    result = recommendations.recommend(make_ownership_df(spark, history), 5)
    check_recommendations(collect_tuples(result), history)

    plan = get_physical_plan(result)
    exchange_ids = re.findall(
        r"\bExchange \((\d+)\)", plan.partition("== Initial Plan ==")[0]
    )
    shuffle_keys = dict(re.findall(r"\((\d+)\) Exchange\n.*\nArguments: (.*)", plan))
    assert exchange_ids
    assert [
        shuffle_keys[node_id]
        for node_id in exchange_ids
        if "customer_id" not in shuffle_keys[node_id]
    ] == []


@pytest.mark.parametrize("bought", [1019, 1020, 1100])
def test_heavy_buyer_gets_next_ranked_unpurchased_products(spark, bought):
    # Only customer 3 has not bought the best seller, and so has no preference group.
    history = {0: {0}, 1: range(bought), 2: range(1200), 3: {1200}}
    result = recommendations.recommend(make_ownership_df(spark, history), 5, groups=1)
    expected = [(2, 1, 1200, 1 / 2), (3, 1, 0, 3 / 4)]
    expected += [(0, rank, rank, 2 + 2 / 3) for rank in range(1, 6)]
    expected += [(1, rank, bought + rank - 1, 1 + 1 / 2) for rank in range(1, 6)]
    expected += [(3, rank, rank - 1, 2 / 3) for rank in range(2, 6)]
    assert as_multiset(result) == as_multiset(expected)


def make_ownership_df(spark, history):
    pairs = [
        (customer, product)
        for customer, products in history.items()
        for product in products
    ]
    return spark.createDataFrame(pairs, "customer_id long, product_id long")


def purchases_by_customer(source, operator):
    query = f"""
        SELECT customer_id, product_id FROM ({VALID_ORDERS_SQL}) WHERE order_date {operator} '2023-11-01'
    """
    products = defaultdict(set)
    for customer, product in collect_tuples(sql(source, query)):
        products[customer].add(product)
    return products


def check_recommendations(rows, history):
    catalogue = set().union(*history.values())
    recs = defaultdict(list)
    for customer, *rec in sorted(rows):
        recs[customer].append(rec)
    assert set(recs) <= set(history)
    for customer, products in history.items():
        ranks, recommended, scores = (
            zip(*recs[customer]) if recs[customer] else ((), (), ())
        )
        assert ranks == tuple(range(1, min(5, len(catalogue) - len(products)) + 1))
        assert len(set(recommended)) == len(recommended)
        assert all(
            product in catalogue and product not in products for product in recommended
        )
        assert list(scores) == sorted(scores, reverse=True)


def test_segmentation_converges_to_compact_clusters(spark, large_sample):
    segments = learning.segment_customers(spark, large_sample).toPandas()
    log_spend = np.log1p(segments.spend.astype(float).clip(lower=0))
    features = np.column_stack(
        [segments.recency_days, np.log(segments.order_count), log_spend]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = segments.segment.to_numpy() - 1

    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert ((features - centroids[labels]) ** 2).sum() <= 0.3 * (features**2).sum()
    assert (np.diff(centroids[:, 2]) > 0).all()


@pytest.mark.parametrize(
    ("quantities", "expected"),
    [
        ([1, 1, 1], [1, 1, 1]),
        ([9, 1, 9, 3], [3, 1, 3, 2]),
        ([1, 10, 100, 101, 1_000, 30_000], [1, 2, 3, 3, 4, 5]),
    ],
)
def test_segmentation_handles_few_distinct_feature_vectors(
    spark, extract, quantities, expected
):
    source = extract(
        customer_profiles=[(n, None, None, None, None) for n in range(len(quantities))],
        products=[(1, "Lamp", Decimal(5), 0)],
        shop_orders=[
            (n, n, 1, q, None, at("01-01"), None) for n, q in enumerate(quantities)
        ],
    )
    rows = sorted(learning.segment_customers(spark, source).collect())
    assert [row.segment for row in rows] == expected


def test_injected_payment_anomalies_rank_highest(spark, extract):
    placed_at = at("01-01 09:00")
    check_in = at("01-10 14:00")
    check_out = at("01-12 11:00")
    normal_payments = [(n, n, 7, Decimal(100), placed_at) for n in range(297)]
    anomalies = [
        (900, 1, 7, Decimal(10_000), placed_at),
        (901, 2, 8, Decimal(100), placed_at),
        (902, 3, 7, Decimal(100), at("2023-01-01")),
    ]
    source = extract(
        room_structures=[(1, "Single", Decimal(50), 4, 4, 1, 1, "Twin", 1, 1, 1, 1, 1)],
        rooms=[(1, 1, "First-Floor")],
        bookings=[(n, 1, 7, placed_at, check_in, check_out) for n in range(297)],
        booking_payments=normal_payments + anomalies + normal_payments[:20],
    )
    rows = learning.flag_unusual_payments(spark, source).collect()

    assert sorted(row.place for row in rows) == list(range(1, 301))
    reasons = {
        row.confirmation_id: row.reason.split(":")[0] for row in rows if row.flagged
    }
    assert reasons == {900: "amount", 901: "payer", 902: "placement"}


def forget_stays(row):
    return (*row[:4], None, None) if row[3] and row[3] >= datetime(2023, 10, 1) else row


def forget_deliveries(row):
    return (*row[:6], None) if row[5] and row[5] >= datetime(2023, 11, 1) else row


def inflate_orders_from(cutoff):
    return lambda row: (*row[:3], 999, *row[4:]) if row[5] and row[5] >= cutoff else row


def end_stays_early(row):
    return (*row[:5], row[5] and min(row[5], datetime(2023, 12, 31, 11)))


@pytest.mark.parametrize(
    ("job", "table", "rewrite", "held_out"),
    [
        (learning.predict_cancellations, "bookings", forget_stays, ["cancelled"]),
        (
            learning.predict_delivery_days,
            "shop_orders",
            forget_deliveries,
            ["actual_days"],
        ),
        (learning.forecast_occupancy, "bookings", end_stays_early, ["actual_rooms"]),
        (
            learning.recommend_products,
            "shop_orders",
            inflate_orders_from(at("2023-11-01")),
            [],
        ),
        (
            learning.forecast_product_demand,
            "shop_orders",
            inflate_orders_from(at("2023-12-25")),
            ["actual_units"],
        ),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, messy, extract, job, table, rewrite, held_out
):
    tables = generate_messy_tables(seed=1)
    modified_source = extract(
        **tables | {table: [rewrite(row) for row in tables[table]]}
    )
    before, after = (
        collect_tuples(job(spark, source).drop(*held_out))
        for source in (messy, modified_source)
    )

    assert before and as_multiset(before) == as_multiset(after)
    assert all(np.isfinite(row[-1]) and row[-1] >= 0 for row in before)


def test_effects_are_recovered_and_unseen_categories_have_zero_effect(spark):
    rows = [
        (a, b, 10.0 + 4 * (a == "x") - 2 * (b is None)) for a in "xy" for b in (1, None)
    ] * 50
    train_df = spark.createDataFrame(rows, "a string, b int, label double")
    model = fit_effects(train_df, "label", {"a": 0, "b": 0})
    test_df = spark.createDataFrame(
        [("x", None), ("y", 1), ("z", 9)], "a string, b int"
    )

    assert as_multiset(model.predict(test_df)) == as_multiset(
        [("x", None, 12.0), ("y", 1, 10.0), ("z", 9, 11.0)]
    )
