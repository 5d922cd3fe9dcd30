"""Hand-built rows for the tricky rules: parsing, first-row picks, label
boundaries, bins, calendar parts, quantile interpolation and text rules."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pytest
from pyspark.sql import functions as F

from bazaar.functions.columns import (
    decimal_from_text,
    parse_timestamp,
    sunday_week,
    whole_days_between,
)
from bazaar.functions.stats import exact_quantiles, pearson
from bazaar.operators import cleaning, customers, sales, text, warehouse
from bazaar.sources.tables import POSITION

T = dt.datetime


def test_junk_timestamp_keeps_row_as_null(spark):
    cols = [c for c, _ in [("order_id", 0), ("customer_id", 0), ("order_status", 0), ("order_purchase_timestamp", 0),
                           ("order_approved_at", 0), ("order_delivered_carrier_date", 0),
                           ("order_delivered_customer_date", 0), ("order_estimated_delivery_date", 0)]]
    rows = [("o1", "c1", "delivered", "2017-01-01 10:00:00", "bad", "N/A", "2017-01-05 10:00:00", "2017-01-10 00:00:00"),
            ("o2", "c2", "delivered", "2017-01-01 10:00:00", None, "  ", "2017-01-05 10:00:00", "2017-01-10 00:00:00")]
    df = spark.createDataFrame(rows, cols)
    out = cleaning.clean_table(df, cleaning.RECIPES["shop_orders"]).collect()
    assert len(out) == 1 and out[0].order_id == "o1"
    assert out[0].order_approved_at is None and out[0].order_delivered_carrier_date is None


def test_decimal_comma_and_blank(spark):
    df = spark.createDataFrame([("1,5",), ("",), ("-23.5461",), ("x",)], "s string")
    got = [r[0] for r in df.select(decimal_from_text("s", 10, 2)).collect()]
    assert got == [decimal.Decimal("1.50"), None, decimal.Decimal("-23.55"), None]


def test_parse_timestamp_strict(spark):
    df = spark.createDataFrame([("2017-02-30 10:00:00",), ("0000-00-00 00:00:00",), ("2017-01-01 01:02:03",)], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got == [None, None, T(2017, 1, 1, 1, 2, 3)]


def test_first_coordinates_per_zip_and_missing_zip(spark):
    geo = spark.createDataFrame(
        [(10, "-1,5", "-2,5", "a", "SP", (("f", 0),)), (10, "-9.0", "-9.0", "b", "SP", (("f", 1),)),
         (20, "", "1", "c", "RJ", (("f", 2),))],
        "geolocation_zip_code_prefix int, geolocation_lat string, geolocation_lng string, geolocation_city string, "
        "geolocation_state string, p array<struct<file:string,row:int>>",
    ).withColumn(POSITION, F.col("p")[0]).drop("p")
    clean = cleaning.clean_table(geo, cleaning.RECIPES["geolocation"])
    cust = spark.createDataFrame([("c1", "u1", 10, "x", "SP"), ("c2", "u2", 30, "y", "SP")],
                                 "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
                                 "customer_city string, customer_state string")
    rows = {r.customer_id: r for r in warehouse.dim_customer(cust, clean).collect()}
    assert rows["c1"].geolocation_lat == decimal.Decimal("-1.5") and rows["c2"].geolocation_lat is None
    z20 = clean.where("geolocation_zip_code_prefix = 20").first()
    assert z20.geolocation_lat is None


def test_sunday_weeks(spark):
    df = spark.createDataFrame([(dt.date(2017, 1, 1),), (dt.date(2018, 1, 1),)], "d date")
    assert [r[0] for r in df.select(sunday_week("d")).collect()] == [1, 0]


def test_equal_payments_both_count(spark):
    pays = spark.createDataFrame([("o1", "voucher", 1, 10.0), ("o1", "voucher", 1, 10.0)],
                                 "order_id string, payment_type string, payment_installments int, payment_value double")
    totals = sales.order_payment_totals(warehouse.fact_payments(pays)).first()
    assert totals.order_payment_value == decimal.Decimal("20.00")


def _owp(spark, rows):
    return spark.createDataFrame(rows, "customer_unique_id string, order_id string, customer_id string, "
                                       "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz")


def test_first_order_ties_and_null_approval(spark):
    owp = _owp(spark, [("u", "b", "cb", T(2017, 1, 1), None), ("u", "a", "ca", T(2017, 1, 1), None),
                       ("v", "z", "cz", T(2017, 1, 2), T(2017, 1, 3))])
    rows = {r.customer_unique_id: r for r in customers.first_order(owp).collect()}
    assert rows["u"].t0_order_id == "a" and rows["u"].t0_order_date == T(2017, 1, 1)
    assert rows["v"].t0_order_date == T(2017, 1, 3)


def test_repeat_label_boundaries(spark):
    t0 = T(2017, 1, 1, 12)
    rows = []
    for person, later in (("same", t0), ("ninety", t0 + dt.timedelta(days=90)),
                          ("over", t0 + dt.timedelta(days=90, seconds=1))):
        rows += [(person, person + "1", "c", t0, None), (person, person + "2", "c", later, None)]
    owp = _owp(spark, rows)
    labels = {r[0]: r[1] for r in customers.repeat_purchase_label(customers.first_order(owp), owp).collect()}
    assert labels == {"same": 0, "ninety": 1, "over": 0}


def test_unknown_category_and_main_payment(spark):
    first = spark.createDataFrame([("u", T(2017, 1, 1), "o", "c")],
                                  "customer_unique_id string, t0_order_date timestamp_ntz, t0_order_id string, t0_customer_id string")
    items = spark.createDataFrame([("o", "missing", "s", 50.0, 5.0), ("o", "p1", "s", 10.0, 1.0)],
                                  "order_id string, product_id string, seller_id string, price double, freight_cost double")
    prods = spark.createDataFrame([("p1", "toys")], "product_id string, product_category_name string")
    agg = customers.first_order_items(first, items, prods).first()
    assert agg.top_category_by_priciest_item == "UNKNOWN" and agg.n_distinct_categories == 2
    pays = spark.createDataFrame([("o", "voucher", 1, 30.0), ("o", "voucher", 1, 30.0), ("o", "credit_card", 3, 40.0)],
                                 "order_id string, payment_type string, payment_installments int, payment_value double")
    p = customers.first_order_payment(first, pays).first()
    assert p.payment_type == "credit_card" and p.payment_value == decimal.Decimal("100.00")


def test_empty_month_is_zero(spark):
    daily = spark.createDataFrame([(dt.date(2017, 10, 5), decimal.Decimal("3.00")), (dt.date(2017, 12, 1), decimal.Decimal("4.00"))],
                                  "order_date date, daily_revenue decimal(20,2)")
    got = {r.month_end: r.revenue for r in sales.monthly_revenue(daily).collect()}
    assert got[dt.date(2017, 11, 30)] == decimal.Decimal("0.00") and len(got) == 3


def test_spike_threshold_interpolates(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 100)], "y double")
    q = exact_quantiles(df, "y", [0.995]).first()["quantile"]
    assert abs(q - 98.545) < 1e-9


def test_whole_days_round_down(spark):
    df = spark.createDataFrame([(T(2017, 1, 1, 23), T(2017, 1, 2, 1)), (T(2017, 1, 1, 23), T(2017, 1, 1, 22))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(whole_days_between("a", "b")).collect()] == [0, -1]


def test_sentiment_bytes_and_words(spark):
    # Made-up review texts for the test.
    keyed = spark.createDataFrame([("r1", 1, "  ótimo, não é ruim  "), ("r2", 5, "curto")],
                                  "review_id string, review_score int, review_comment_message string")
    ds = text.sentiment_dataset(keyed).collect()
    assert [r.review_id for r in ds] == ["r1"] and ds[0].text_pt == "ótimo, não é ruim"
    w = spark.createDataFrame([("Não é ótimo",)], "t string").select(text.words("t")).first()[0]
    assert w == ["não", "é", "ótimo"]


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "a double, b double")
    assert df.select(pearson(F.col("a"), F.col("b"))).first()[0] is None


def test_moving_average_counts_rows(spark):
    from pyspark.sql import Window

    df = spark.createDataFrame([(dt.date(2017, 1, d), float(v)) for d, v in zip((1, 2, 3, 5, 8, 9, 10, 20), range(1, 9))],
                               "ds date, y double")
    w = Window.orderBy("ds").rowsBetween(-6, 0)
    rows = df.select("ds", F.when(F.count("y").over(w) == 7, F.avg("y").over(w)).alias("ma")).collect()
    got = [r.ma for r in sorted(rows, key=lambda r: r.ds)]
    assert got[:6] == [None] * 6 and got[6:] == [4.0, 5.0]


def test_star_views_answer_sql(spark, sf001):
    from bazaar.plans import sales as sales_jobs
    from bazaar.plans import warehouse as warehouse_jobs

    names = warehouse_jobs.register_star_views(spark, sf001)
    assert "fact_payments" in names
    via_sql = spark.sql(
        "select o.order_purchase_date as order_date, cast(sum(p.v) as decimal(20,2)) as daily_revenue "
        "from dim_order o join (select order_id, sum(payment_value) v from fact_payments group by order_id) p "
        "on o.order_id = p.order_id where o.order_purchase_date is not null group by 1"
    )
    assert sorted(via_sql.collect()) == sorted(sales_jobs.daily_revenue(spark, sf001).collect())


def test_sentiment_export_reads_back_and_keyed_load_is_idempotent(spark, odd):
    from bazaar.plans import text as text_jobs
    from bazaar.plans.marketplace import Marketplace

    exported = text_jobs.sentiment_dataset(spark, odd)
    direct = text.sentiment_dataset(text.keyed_reviews(Marketplace(spark, odd).raw("order_reviews", with_position=True)))
    assert sorted(map(tuple, exported.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)
    first = sorted(map(tuple, text_jobs.load_keyed_reviews(spark, odd).collect()), key=str)
    again = sorted(map(tuple, text_jobs.load_keyed_reviews(spark, odd).collect()), key=str)
    assert first == again
    assert len({r[0] for r in first}) == len(first)


def test_distances_of_unknown_and_invalid_positions(spark):
    points = [(1, 0.0, 0.0), (2, 0.0, 90.0), (3, 91.0, 0.0), (4, 0.0, -180.5), (5, None, 10.0), (6, -90.0, 0.0)]
    geolocation = spark.createDataFrame(points, "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double")
    places = spark.createDataFrame([(f"p{z}", z) for z in (1, 2, 3, 4, 5, 6, 7, None)], "id string, zip_code int")
    found = {r.id: (r.lat, r.lng) for r in sales.positions(places, "id", "zip_code", geolocation).collect()}
    assert found == {"p1": (0, 0), "p2": (0, math.pi / 2), "p6": (-math.pi / 2, 0)} | {p: (None, None) for p in ("p3", "p4", "p5", "p7", "pNone")}
    quarter = sales.great_circle_km(*(F.lit(v) for v in (0.0, 0.0, 0.0, math.pi / 2)))
    opposite = sales.great_circle_km(*(F.lit(v) for v in (0.3, 1.0, -0.3, 1.0 - math.pi)))
    row = spark.range(1).select(quarter, opposite).first()
    assert row[0] == pytest.approx(math.pi / 2 * 6371) and row[1] == pytest.approx(math.pi * 6371)
