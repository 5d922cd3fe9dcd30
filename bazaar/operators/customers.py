"""Customer analytics: each person's first order, its contents and payment,
the 90-day repeat-purchase label and the per-person feature table.

A *person* is ``customer_unique_id``; every order carries its own
``customer_id``. All "first" picks are ``min``/``min_by`` over sortable
structs: they aggregate partially on each task before the shuffle, so a
person with a huge number of orders never gathers on one task, and ties are
broken explicitly (by order id, category or payment type) so results do not
depend on row order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.columns import month_key, weekday_monday1, whole_days_between
from bazaar.functions.stats import join_groups
from bazaar.session import checkpoint_root

MONEY = "decimal(20,2)"
PERSON = "customer_unique_id"


def orders_with_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleaned orders with the person behind their customer id (inner join)."""
    people = customers.select("customer_id", PERSON)
    return orders.join(people, "customer_id", "inner").select(*orders.columns, PERSON)


def order_time(c_approved: str = "order_approved_at", c_purchase: str = "order_purchase_timestamp"):
    """An order's time: approval, or purchase when approval is null."""
    return F.coalesce(F.col(c_approved), F.col(c_purchase))


def first_order(orders_person: DataFrame) -> DataFrame:
    """Each person's earliest order time with that order's ids.

    Orders with no time rank after all timed ones; equal times go to the
    lowest order id. The whole pick is one ``min`` over a struct whose first
    field is the "time is null" flag (false sorts first).
    """
    timed = orders_person.select(PERSON, "order_id", "customer_id", order_time().alias("t"))
    best = timed.groupBy(PERSON).agg(
        F.min(F.struct(F.col("t").isNull().alias("no_time"), "t", "order_id", "customer_id")).alias("b")
    )
    return best.select(
        PERSON,
        F.col("b.t").alias("t0_order_date"),
        F.col("b.order_id").alias("t0_order_id"),
        F.col("b.customer_id").alias("t0_customer_id"),
    )


def first_order_items(first: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Contents of each person's first order.

    Lines of the first order (inner join) with their product category
    (left join; missing is 'UNKNOWN'). The dearest line's category is
    ``min_by`` over (-price, category), i.e. highest price, then category
    ascending.
    """
    lines = first.select(PERSON, F.col("t0_order_id").alias("order_id")).join(
        items.select(
            "order_id",
            "product_id",
            "seller_id",
            F.col("price").cast("decimal(10,2)").alias("price"),
            F.col("freight_cost").cast("decimal(10,2)").alias("freight"),
        ),
        "order_id",
        "inner",
    )
    cats = products.select("product_id", "product_category_name")
    lines = lines.join(cats, "product_id", "left").withColumn(
        "category", F.coalesce(F.col("product_category_name"), F.lit("UNKNOWN"))
    )
    return lines.groupBy(PERSON).agg(
        F.sum("price").cast(MONEY).alias("total_items_value"),
        F.sum("freight").cast(MONEY).alias("total_freight_value"),
        F.count(F.lit(1)).cast("bigint").alias("n_items"),
        F.count_distinct("seller_id").cast("bigint").alias("n_sellers"),
        F.count_distinct("category").cast("bigint").alias("n_distinct_categories"),
        F.min_by("category", F.struct((-F.col("price")).alias("p"), F.col("category"))).alias(
            "top_category_by_priciest_item"
        ),
    )


def first_order_payment(first: DataFrame, payments: DataFrame) -> DataFrame:
    """Main payment type (largest single payment, ties by type), total paid
    and maximum installments of each person's first order."""
    pays = first.select(PERSON, F.col("t0_order_id").alias("order_id")).join(
        payments.select(
            "order_id",
            "payment_type",
            "payment_installments",
            F.col("payment_value").cast("decimal(10,2)").alias("value"),
        ),
        "order_id",
        "inner",
    )
    return pays.groupBy(PERSON).agg(
        F.min_by("payment_type", F.struct((-F.col("value")).alias("v"), F.col("payment_type"))).alias(
            "payment_type"
        ),
        F.sum("value").cast(MONEY).alias("payment_value"),
        F.max("payment_installments").cast("int").alias("payment_installments"),
    )


def first_order_customer(first: DataFrame, customers: DataFrame) -> DataFrame:
    """State and city recorded on the first order's customer id."""
    cust = customers.select(
        F.col("customer_id").alias("t0_customer_id"), "customer_state", "customer_city"
    )
    return first.join(cust, "t0_customer_id", "inner").select(PERSON, "customer_state", "customer_city")


def repeat_purchase_label(first: DataFrame, orders_person: DataFrame, days: int = 90) -> DataFrame:
    """1 if the person has another order in (t0, t0 + ``days`` days], else 0.

    The one-row-per-person first orders are joined back to all orders of
    the person and reduced with ``max``; both aggregations combine partially
    before their shuffle and AQE splits a skewed join partition, so a person
    with very many orders stays spread over tasks. The bound is an exact
    interval, keeping the time of day.
    """
    orders = orders_person.select(PERSON, "order_id", order_time().alias("t")).where(F.col("t").isNotNull())
    joined = first.select(PERSON, "t0_order_date", "t0_order_id").join(orders, PERSON, "left")
    hit = (
        F.col("order_id").isNotNull()
        & (F.col("order_id") != F.col("t0_order_id"))
        & (F.col("t") > F.col("t0_order_date"))
        & (F.col("t") <= F.col("t0_order_date") + F.expr(f"INTERVAL {int(days)} DAYS"))
    )
    return joined.groupBy(PERSON).agg(
        F.coalesce(F.max(F.when(hit, 1).otherwise(0)), F.lit(0)).cast("int").alias("y_repeat_90d")
    )


def installments_bin(c) -> "F.Column":
    """Installment bins closed on the right: 0-5, 6-11, 12-17, 18-24; any
    other value, null included, is the text 'nan'."""
    x = F.col(c) if isinstance(c, str) else c
    return (
        F.when((x >= 0) & (x <= 5), "0-5")
        .when((x > 5) & (x <= 11), "6-11")
        .when((x > 11) & (x <= 17), "12-17")
        .when((x > 17) & (x <= 24), "18-24")
        .otherwise("nan")
    )


def top_values(df: DataFrame, column: str, n: int) -> DataFrame:
    """The ``n`` most frequent non-null values of ``column`` (ties by value
    ascending) with their counts. Counting is a partial aggregation; the
    top-k keeps at most ``n`` rows per task before merging."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc(column)).limit(n)


def collapse_rare(df: DataFrame, column: str, out: str, n: int = 20, reference: DataFrame | None = None) -> DataFrame:
    """Keep ``column`` when it is one of the ``n`` most frequent values of
    ``reference`` (default ``df``), else 'others'. The kept list has at most
    ``n`` rows, so it is broadcast."""
    ref = df if reference is None else reference
    keep = top_values(ref, column, n).select(F.col(column).alias("_keep"))
    joined = df.join(F.broadcast(keep), df[column] == keep["_keep"], "left")
    return joined.withColumn(out, F.when(F.col("_keep").isNotNull(), F.col(column)).otherwise("others")).drop(
        "_keep"
    )


def cyclical(c, period: int) -> tuple:
    x = F.col(c) if isinstance(c, str) else c
    angle = F.lit(2 * math.pi) * x / F.lit(period)
    return F.sin(angle), F.cos(angle)


def repeat_purchase_features(
    first: DataFrame, items_agg: DataFrame, payment_agg: DataFrame, customer_agg: DataFrame, labels: DataFrame
) -> DataFrame:
    """One row per person whose first order has a payment: counts and totals,
    payment, state, calendar encodings, collapsed category and installment
    bin, with the repeat label.

    The top-20 category list is taken over all people with a first order,
    before people without payment drop out.
    """
    base = (
        first.join(items_agg, PERSON, "left")
        .join(customer_agg.select(PERSON, "customer_state"), PERSON, "left")
        .join(labels, PERSON, "left")
    )
    base = collapse_rare(base, "top_category_by_priciest_item", "top20_categories_and_others", 20)
    t0 = F.col("t0_order_date")
    dow_sin, dow_cos = cyclical(weekday_monday1(t0), 7)
    month_sin, month_cos = cyclical(F.month(t0), 12)
    feats = base.join(payment_agg, PERSON, "inner")
    return feats.select(
        PERSON,
        "n_distinct_categories",
        "n_sellers",
        "n_items",
        "payment_value",
        "total_freight_value",
        dow_sin.alias("dow_sin"),
        dow_cos.alias("dow_cos"),
        month_sin.alias("month_sin"),
        month_cos.alias("month_cos"),
        "payment_type",
        "customer_state",
        "top20_categories_and_others",
        installments_bin("payment_installments").alias("installments_bins"),
        "y_repeat_90d",
    )


def new_customers_by_month(first: DataFrame) -> DataFrame:
    return (
        first.where(F.col("t0_order_date").isNotNull())
        .groupBy(month_key("t0_order_date").alias("month"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_people"))
    )


def value_shares(df: DataFrame, column: str, keep_null: bool = False) -> DataFrame:
    """Count and share of rows per value of ``column``.

    The total comes from a one-row aggregate used as a scalar subquery, so
    no window spans the data.
    """
    src = df if keep_null else df.where(F.col(column).isNotNull())
    total = src.agg(F.count(F.lit(1))).scalar()
    counts = src.groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    return counts.withColumn("share", F.col("n").cast("double") / total.cast("double"))


def mean_with_interval(df: DataFrame, key, value: str, z: float = 1.96) -> DataFrame:
    """Per key: n, mean and a normal 95% interval from the sample deviation
    (null when n = 1)."""
    g = df.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(F.col(value).cast("double")).alias("repeat_rate"),
        F.stddev_samp(F.col(value).cast("double")).alias("_s"),
    )
    half = F.when(F.col("n") > 1, F.lit(z) * F.col("_s") / F.sqrt(F.col("n").cast("double")))
    return g.select(
        "*", (F.col("repeat_rate") - half).alias("ci_low"), (F.col("repeat_rate") + half).alias("ci_high")
    ).drop("_s")


def repeat_rate_by_weekday(first: DataFrame, labels: DataFrame) -> DataFrame:
    df = first.where(F.col("t0_order_date").isNotNull()).join(labels, PERSON, "inner")
    df = df.withColumn("dow", weekday_monday1("t0_order_date").cast("int"))
    return mean_with_interval(df, "dow", "y_repeat_90d").select("dow", "n", "repeat_rate", "ci_low", "ci_high")


def repeat_rate_top(df: DataFrame, column: str, n: int = 15) -> DataFrame:
    """Repeat rate for the ``n`` most frequent values of ``column`` (chosen by
    frequency, not by rate)."""
    g = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(F.col("y_repeat_90d").cast("double")).alias("repeat_rate"))
    )
    return g.orderBy(F.desc("n"), F.asc(column)).limit(n)


def top_first_order_categories(items_agg: DataFrame, n: int = 15) -> DataFrame:
    total = items_agg.agg(F.count(F.lit(1))).scalar()
    top = top_values(items_agg, "top_category_by_priciest_item", n)
    return top.select(
        F.col("top_category_by_priciest_item").alias("category"),
        F.col("n").cast("bigint").alias("n"),
        (F.col("n").cast("double") / total.cast("double")).alias("share"),
    )


def rank_rows(df: DataFrame, *order) -> DataFrame:
    """Number an already-limited result 1..k in ``order`` (small inputs only)."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def cohort_retention(orders_person: DataFrame) -> DataFrame:
    """Of the people whose first order fell in a month, how many ordered again in each later month.

    A person is reduced to the months they ordered in, at most one entry per
    calendar month, so one shuffle by person is all the work that grows with the orders.
    """
    month = F.year("t") * 12 + F.month("t") - 1
    timed = orders_person.select(PERSON, order_time().alias("t")).where(F.col("t").isNotNull())
    people = timed.groupBy(PERSON).agg(F.collect_set(month).alias("months"))
    counts = people.select(F.array_min("months").alias("first"), F.explode("months").alias("m")).groupBy("first", "m").agg(
        F.count(F.lit(1)).alias("n_people")
    )
    size = F.max(F.when(F.col("m") == F.col("first"), F.col("n_people"))).over(Window.partitionBy("first"))
    start = F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1))
    return counts.withColumn("cohort_size", size).select(
        month_key(start).alias("cohort"), (F.col("m") - F.col("first")).cast("int").alias("month_offset"), "n_people", "cohort_size",
        (F.col("n_people") / F.col("cohort_size")).alias("retention"),
    )


def count_below(people: DataFrame, value: str, width: int) -> DataFrame:
    """Each distinct ``value`` with the number of people below it as ``below``.

    Distinct values are counted within ranges of ``width``, whose totals are summed up apart, so no task orders all values.
    """
    counts = people.groupBy(value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_range", F.floor(F.col(value) / width))
    ranges = counts.groupBy("_range").agg(F.sum("_n").alias("_before"))
    upto = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_before").over(upto), F.lit(0)))
    inside = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_n").over(inside), F.lit(0)) + F.col("_before")
    return counts.join(ranges, "_range").select(value, below.alias("below"))


def rfm_scores(orders_person: DataFrame, payment_totals: DataFrame) -> DataFrame:
    """Each person's recency, number of orders and total paid, and a score from 1 to 5 for each.

    The score tells in which fifth of all people a person lies, counting those who do
    strictly worse, so equal values share a score and the worst always get 1. Orders
    without a time are left out.
    """
    timed = orders_person.withColumn("t", order_time()).where("t is not null")
    # An order id may come with several times, but is paid for once.
    ids = timed.groupBy(PERSON, "order_id").agg(F.max("t").alias("t"))
    totals = payment_totals.select("order_id", F.col("order_payment_value").alias("paid"))
    people = ids.join(totals, "order_id", "left").groupBy(PERSON).agg(
        F.max("t").alias("latest"), F.count(F.lit(1)).alias("n_orders"), F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY).alias("total_paid")
    )
    last = timed.agg(F.max("t").alias("last"))
    people = people.crossJoin(F.broadcast(last)).withColumn("recency_days", whole_days_between("latest", "last")).withColumn("fresh", -F.col("recency_days"))
    # Every count and score reads these rows, which are made once.
    checkpoint_root(people.sparkSession)
    people = people.select(PERSON, "recency_days", "n_orders", "total_paid", "fresh").checkpoint()
    everyone = people.count()
    for value, score, width in (("fresh", "recency_score", 1000), ("n_orders", "frequency_score", 1000), ("total_paid", "value_score", 100)):
        people = join_groups(people, count_below(people, value, width), [value], F.col(PERSON))
        people = people.withColumn(score, (1 + F.floor(5 * F.col("below") / F.lit(everyone))).cast("int")).drop("below")
    return people.select(PERSON, "recency_days", "n_orders", "total_paid", "recency_score", "frequency_score", "value_score")
