"""Relational reports match their reference SQL run in DuckDB, on the
regular sample and on the sample with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from bazaar.plans import customers, oracle_sql as q, sales, star, warehouse
from tests.compare import assert_same, duck

CASES = [
    ("clean_orders", warehouse.clean_orders, q.CLEAN_ORDERS_SQL),
    ("clean_order_items", warehouse.clean_order_items, q.CLEAN_ORDER_ITEMS_SQL),
    ("clean_order_payments", warehouse.clean_order_payments, q.CLEAN_ORDER_PAYMENTS_SQL),
    ("clean_order_reviews", warehouse.clean_order_reviews, q.CLEAN_ORDER_REVIEWS_SQL),
    ("clean_products", warehouse.clean_products, q.CLEAN_PRODUCTS_SQL),
    ("dim_order", warehouse.dim_order, q.DIM_ORDER_SQL),
    ("dim_products", warehouse.dim_products, q.DIM_PRODUCTS_SQL),
    ("dim_reviews", warehouse.dim_reviews, q.DIM_REVIEWS_SQL),
    ("dim_sellers", warehouse.dim_sellers, q.DIM_SELLERS_SQL),
    ("dim_time", warehouse.dim_time, q.DIM_TIME_SQL),
    ("fact_payments", warehouse.fact_payments, q.FACT_PAYMENTS_SQL),
    ("fact_sales", warehouse.fact_sales, q.FACT_SALES_SQL),
    ("order_payment_totals", sales.order_payment_totals, q.ORDER_PAYMENT_TOTALS_SQL),
    ("order_revenue", sales.order_revenue, q.ORDER_REVENUE_SQL),
    ("daily_revenue", sales.daily_revenue, q.DAILY_REVENUE_SQL),
    ("monthly_revenue", sales.monthly_revenue, q.MONTHLY_REVENUE_SQL),
    ("top_revenue_days", sales.top_revenue_days, q.TOP_REVENUE_DAYS_SQL),
    ("orders_with_person", customers.orders_with_person, q.ORDERS_WITH_PERSON_SQL),
    ("first_order", customers.first_order, q.FIRST_ORDER_SQL),
    ("first_order_customer", customers.first_order_customer, q.FIRST_ORDER_CUSTOMER_SQL),
    ("first_order_items", customers.first_order_items, q.FIRST_ORDER_ITEMS_SQL),
    ("first_order_payment", customers.first_order_payment, q.FIRST_ORDER_PAYMENT_SQL),
    ("repeat_purchase_label", customers.repeat_purchase_label, q.REPEAT_PURCHASE_LABEL_SQL),
    ("new_customers_by_month", customers.new_customers_by_month, q.NEW_CUSTOMERS_BY_MONTH_SQL),
    ("repeat_label_shares", customers.repeat_label_shares, q.REPEAT_LABEL_SHARES_SQL),
    ("payment_type_shares", customers.payment_type_shares, q.PAYMENT_TYPE_SHARES_SQL),
    ("repeat_rate_by_weekday", customers.repeat_rate_by_weekday, q.REPEAT_RATE_BY_WEEKDAY_SQL),
    ("repeat_rate_top_states", customers.repeat_rate_top_states, q.REPEAT_RATE_TOP_STATES_SQL),
    ("top_first_order_categories", customers.top_first_order_categories, q.TOP_FIRST_ORDER_CATEGORIES_SQL),
    ("repeat_rate_by_month", customers.repeat_rate_by_month, q.REPEAT_RATE_BY_MONTH_SQL),
    ("repeat_rate_top_categories", customers.repeat_rate_top_categories, q.REPEAT_RATE_TOP_CATEGORIES_SQL),
    ("first_gmv", customers.first_gmv, q.FIRST_GMV_SQL),
    ("seller_monthly_trend", sales.seller_monthly_trend, q.SELLER_MONTHLY_TREND_SQL),
    ("review_response_by_seller", sales.review_response_by_seller, q.REVIEW_RESPONSE_BY_SELLER_SQL),
]


@pytest.mark.parametrize("sample", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, sample, name, job, sql):
    data_dir = request.getfixturevalue(sample)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


from bazaar.plans import exploration

EXPLORATION_CASES = [
    ("wide_orders", exploration.wide_orders, q.WIDE_ORDERS_SQL),
    ("daily_item_sales", exploration.daily_item_sales, q.DAILY_ITEM_SALES_SQL),
    ("iqr_daily_sales_filter", exploration.iqr_daily_sales_filter, q.IQR_DAILY_SALES_FILTER_SQL),
    ("reviews_by_score", exploration.reviews_by_score, q.REVIEWS_BY_SCORE_SQL),
    ("orders_by_weekday", exploration.orders_by_weekday, q.ORDERS_BY_WEEKDAY_SQL),
    ("orders_by_hour", exploration.orders_by_hour, q.ORDERS_BY_HOUR_SQL),
    ("orders_by_month", exploration.orders_by_month, q.ORDERS_BY_MONTH_SQL),
    ("avg_price_by_month", exploration.avg_price_by_month, q.AVG_PRICE_BY_MONTH_SQL),
    ("avg_delivery_by_month", exploration.avg_delivery_by_month, q.AVG_DELIVERY_BY_MONTH_SQL),
    ("avg_delivery_by_score", exploration.avg_delivery_by_score, q.AVG_DELIVERY_BY_SCORE_SQL),
    ("avg_answer_time_by_score", exploration.avg_answer_time_by_score, q.AVG_ANSWER_TIME_BY_SCORE_SQL),
    ("top_categories_by_sales", exploration.top_categories_by_sales, q.TOP_CATEGORIES_BY_SALES_SQL),
    ("letter_values", exploration.letter_values, q.LETTER_VALUES_SQL),
]


@pytest.mark.parametrize("sample", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", EXPLORATION_CASES, ids=[c[0] for c in EXPLORATION_CASES])
def test_exploration_matches_reference_sql(spark, request, sample, name, job, sql):
    data_dir = request.getfixturevalue(sample)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


ADDED_CASES = [
    ("delivery_performance_by_state", sales.delivery_performance_by_state, q.DELIVERY_PERFORMANCE_BY_STATE_SQL),
    ("customer_rfm_scores", customers.customer_rfm_scores, q.CUSTOMER_RFM_SCORES_SQL),
    ("monthly_revenue_by_category", sales.monthly_revenue_by_category, q.MONTHLY_REVENUE_BY_CATEGORY_SQL),
    ("repeat_rate_by_payment_type", customers.repeat_rate_by_payment_type, q.REPEAT_RATE_BY_PAYMENT_TYPE_SQL),
    ("revenue_by_state_month", sales.revenue_by_state_month, q.REVENUE_BY_STATE_MONTH_SQL),
    ("seller_scorecard", sales.seller_scorecard, q.SELLER_SCORECARD_SQL),
]


@pytest.mark.parametrize("sample", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", ADDED_CASES, ids=[c[0] for c in ADDED_CASES])
def test_added_reports_match_reference_sql(spark, request, sample, name, job, sql):
    data_dir = request.getfixturevalue(sample)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


from bazaar.plans import evaluation, forecasting

SERIES_CASES = [
    ("revenue_series", forecasting.revenue_series, q.REVENUE_SERIES_SQL),
    ("revenue_moving_average", forecasting.revenue_moving_average, q.REVENUE_MOVING_AVERAGE_SQL),
    ("forecast_holdout_split", forecasting.forecast_holdout_split, q.FORECAST_HOLDOUT_SPLIT_SQL),
    ("future_dates", forecasting.future_dates, q.FUTURE_DATES_SQL),
    ("forecast_errors", forecasting.forecast_errors, q.FORECAST_ERRORS_SQL),
    ("precision_recall_curve", evaluation.precision_recall_curve, q.PRECISION_RECALL_CURVE_SQL),
    ("best_f1_threshold", evaluation.best_f1_threshold, q.BEST_F1_THRESHOLD_SQL),
    ("apply_threshold", evaluation.apply_threshold, q.APPLY_THRESHOLD_SQL),
    ("roc_auc", evaluation.roc_auc, q.ROC_AUC_SQL),
]


@pytest.mark.parametrize("sample", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", SERIES_CASES, ids=[c[0] for c in SERIES_CASES])
def test_series_and_evaluation_match_reference_sql(spark, request, sample, name, job, sql):
    data_dir = request.getfixturevalue(sample)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


LOAD_CASES = [
    ("cleaning_audit", warehouse.cleaning_audit, q.CLEANING_AUDIT_SQL),
    ("clean_raw_tables", warehouse.clean_raw_tables, q.CLEAN_RAW_TABLES_SQL),
    ("load_typed_tables", warehouse.load_typed_tables, q.LOAD_TYPED_TABLES_SQL),
    ("build_star_schema", star.build_star_schema, q.BUILD_STAR_SCHEMA_SQL),
]


@pytest.mark.parametrize("sample", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", LOAD_CASES, ids=[c[0] for c in LOAD_CASES])
def test_loading_matches_reference_sql(spark, request, sample, name, job, sql):
    data_dir = request.getfixturevalue(sample)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_star_export_round_trips(spark, request, sample):
    rows = warehouse.export_star_schema_csv(spark, request.getfixturevalue(sample)).collect()
    assert len(rows) == 8 and all(r.mismatched_rows == 0 and r.rows_written > 0 for r in rows)


from bazaar.plans import models as model_jobs


@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_labelled_bins_match_reference_sql(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    assert_same(model_jobs.assign_labelled_bins(spark, data_dir), duck(data_dir), q.ASSIGN_LABELLED_BINS_SQL)


from bazaar.plans import profiling

CHECK_CASES = [
    ("preview_rows", profiling.preview_rows, q.PREVIEW_ROWS_SQL),
    ("check_table_links", profiling.check_table_links, q.CHECK_TABLE_LINKS_SQL),
    ("clean_by_custom_recipe", warehouse.clean_by_custom_recipe, q.CLEAN_BY_CUSTOM_RECIPE_SQL),
    ("item_cost_letter_values", exploration.item_cost_letter_values, q.ITEM_COST_LETTER_VALUES_SQL),
    ("cohort_retention", customers.cohort_retention, q.COHORT_RETENTION_SQL),
    ("reconcile_payments", sales.reconcile_payments, q.RECONCILE_PAYMENTS_SQL),
    ("categories_bought_together", sales.categories_bought_together, q.CATEGORIES_BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("sample", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CHECK_CASES, ids=[c[0] for c in CHECK_CASES])
def test_checks_match_reference_sql(spark, request, sample, name, job, sql):
    data_dir = request.getfixturevalue(sample)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_approximate_reports_stay_within_bounds(spark, sf001):
    con = duck(sf001)
    exact = dict(con.execute(
        f"select strftime(order_purchase_timestamp, '%Y-%m'), count(distinct customer_unique_id) "
        f"from ({q.ORDERS_WITH_PERSON_SQL}) o where order_purchase_timestamp is not null group by 1").fetchall())
    for r in sales.approx_distinct_buyers_by_month(spark, sf001).collect():
        assert abs(r.buyers - exact[r.month]) <= 0.05 * exact[r.month]
    prices = {}
    for cat, price in con.execute(
            f"select coalesce(p.product_category_name, 'UNKNOWN'), s.price from ({q.FACT_SALES_SQL}) s "
            f"left join ({q.DIM_PRODUCTS_SQL}) p on s.product_id = p.product_id").fetchall():
        prices.setdefault(cat, []).append(price)
    import math
    for r in sales.approx_price_quantiles(spark, sf001).collect():
        values = sorted(prices[r.category])
        n = len(values)
        assert r.n == n and r.value in values
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_forecast_basis_matches_reference_sql(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    assert_same(forecasting.forecast_basis(spark, data_dir), duck(data_dir), q.FORECAST_BASIS_SQL, places=9)
