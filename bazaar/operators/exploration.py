"""The wide exploration join and the reports defined over it.

``wide_orders`` joins raw orders to their lines, then left-joins payments,
reviews, customers, sellers and products. A line therefore repeats once per
payment times review of its order, and the exploration reports count those
repeated rows on purpose.

The reports do not materialise that product. A line's number of copies is
the product of per-key multiplicities (payments and reviews per order, rows
per customer, seller and product id; 1 when nothing matches). Each report
joins the lines to small count tables and aggregates ``value * weight``, or
uses weighted exact quantiles. Results equal aggregating the exploded join,
but the work grows with the number of lines rather than with lines times
payments times reviews, and an order with very many payments and reviews
cannot blow up one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.columns import month_key, parse_timestamp, weekday_monday1, whole_days_between
from bazaar.functions.stats import exact_quantiles

MONEY = "decimal(20,2)"

WIDE_COLUMNS = (
    "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value", "order_status",
    "order_purchase_timestamp", "payment_sequential", "payment_type", "payment_value", "review_id",
    "review_score", "customer_unique_id", "customer_state", "seller_state", "product_category_name",
)


def wide_orders(orders, items, payments, reviews, customers, sellers, products) -> DataFrame:
    """Raw orders inner-joined to lines, then left-joined to payments,
    reviews, customers, sellers and products, one row per combination.

    The three order-keyed joins share one hash partitioning on
    ``order_id``; the dimension joins are left to AQE (broadcast when the
    measured side is small).
    """
    o = orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
    i = items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    p = payments.select("order_id", "payment_sequential", "payment_type", "payment_value")
    r = reviews.select("order_id", "review_id", "review_score")
    c = customers.select("customer_id", "customer_unique_id", "customer_state")
    s = sellers.select("seller_id", "seller_state")
    d = products.select("product_id", "product_category_name")
    wide = (
        o.join(i, "order_id", "inner")
        .join(p, "order_id", "left")
        .join(r, "order_id", "left")
        .join(c, "customer_id", "left")
        .join(s, "seller_id", "left")
        .join(d, "product_id", "left")
    )
    return wide.select(*WIDE_COLUMNS)


def _multiplicity(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


class WideLines:
    """Order lines of the exploration join with their copy counts.

    ``lines()`` has one row per (raw order row, line) and ``weight`` = the
    number of wide rows it stands for. ``review_lines()`` expands reviews
    (weight excludes the review factor) and ``product_lines()`` expands
    product rows (weight excludes the product factor).
    """

    def __init__(self, orders, items, payments, reviews, customers, sellers, products):
        self.reviews = reviews
        self.products = products
        o = orders.select(
            "order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date"
        )
        i = items.select("order_id", "product_id", "seller_id", "price", "freight_value")
        base = o.join(i, "order_id", "inner")
        base = (
            base.join(_multiplicity(payments, "order_id", "_np"), "order_id", "left")
            .join(_multiplicity(reviews, "order_id", "_nr"), "order_id", "left")
            .join(_multiplicity(customers, "customer_id", "_nc"), "customer_id", "left")
            .join(_multiplicity(sellers, "seller_id", "_ns"), "seller_id", "left")
            .join(_multiplicity(products, "product_id", "_nd"), "product_id", "left")
        )
        m = {k: F.coalesce(F.col(k), F.lit(1)).cast("bigint") for k in ("_np", "_nr", "_nc", "_ns", "_nd")}
        self._base = base.select(
            "order_id", "product_id", "price", "freight_value", "order_purchase_timestamp", "order_delivered_customer_date",
            (m["_np"] * m["_nc"] * m["_ns"]).alias("_w_common"), m["_nr"].alias("_wr"), m["_nd"].alias("_wd"),
        )

    def lines(self) -> DataFrame:
        b = self._base
        return b.select(
            "order_id", "product_id", "price", "order_purchase_timestamp", "order_delivered_customer_date",
            (F.col("_w_common") * F.col("_wr") * F.col("_wd")).alias("weight"),
        )

    def review_lines(self) -> DataFrame:
        r = self.reviews.select("order_id", "review_score", "review_creation_date", "review_answer_timestamp")
        return self._base.join(r, "order_id", "left").select(
            "price", "freight_value", "order_purchase_timestamp", "order_delivered_customer_date", "review_score",
            "review_creation_date", "review_answer_timestamp",
            (F.col("_w_common") * F.col("_wd")).alias("weight"),
        )

    def product_lines(self) -> DataFrame:
        d = self.products.select("product_id", "product_category_name")
        return self._base.join(d, "product_id", "left").select(
            "price", "product_category_name", (F.col("_w_common") * F.col("_wr")).alias("weight")
        )


def _purchase(df: DataFrame) -> DataFrame:
    return df.withColumn("_ts", parse_timestamp("order_purchase_timestamp")).where(F.col("_ts").isNotNull())


def daily_item_sales(lines: DataFrame) -> DataFrame:
    df = _purchase(lines)
    return df.groupBy(F.to_date("_ts").alias("order_date")).agg(
        F.sum(F.col("price") * F.col("weight")).cast(MONEY).alias("daily_sales")
    )


def rows_by(lines: DataFrame, key_exprs: list, name: str = "n") -> DataFrame:
    df = _purchase(lines)
    return df.groupBy(*key_exprs).agg(F.sum("weight").cast("bigint").alias(name))


def orders_by_weekday(lines: DataFrame) -> DataFrame:
    return rows_by(
        lines,
        [F.date_format("_ts", "EEEE").alias("day_name"), weekday_monday1("_ts").cast("int").alias("weekday")],
    )


def orders_by_hour(lines: DataFrame) -> DataFrame:
    return rows_by(lines, [F.hour("_ts").cast("int").alias("hour")])


def orders_by_month(lines: DataFrame) -> DataFrame:
    return rows_by(lines, [month_key("_ts").alias("month")])


def avg_price_by_month(lines: DataFrame) -> DataFrame:
    df = _purchase(lines).where(F.col("price").isNotNull())
    return df.groupBy(month_key("_ts").alias("month")).agg(
        (F.sum(F.col("price").cast("double") * F.col("weight")) / F.sum("weight")).alias("avg_price")
    )


def _delivery_days(df: DataFrame) -> DataFrame:
    df = _purchase(df).withColumn("_del", parse_timestamp("order_delivered_customer_date"))
    return df.where(F.col("_del").isNotNull()).withColumn("_days", whole_days_between("_ts", "_del"))


def _weighted_mean(value: str) -> "F.Column":
    return F.sum(F.col(value).cast("double") * F.col("weight")) / F.sum("weight")


def avg_delivery_by_month(lines: DataFrame) -> DataFrame:
    df = _delivery_days(lines)
    return df.groupBy(month_key("_ts").alias("month")).agg(_weighted_mean("_days").alias("avg_delivery_days"))


def reviews_by_score(review_lines: DataFrame) -> DataFrame:
    df = review_lines.where(F.col("review_score").isNotNull())
    return df.groupBy("review_score").agg(F.sum("weight").cast("bigint").alias("n"))


def avg_delivery_by_score(review_lines: DataFrame) -> DataFrame:
    df = _delivery_days(review_lines).where(F.col("review_score").isNotNull())
    return df.groupBy("review_score").agg(_weighted_mean("_days").alias("avg_delivery_days"))


def avg_answer_time_by_score(review_lines: DataFrame) -> DataFrame:
    df = review_lines.withColumns(
        {"_c": parse_timestamp("review_creation_date"), "_a": parse_timestamp("review_answer_timestamp")}
    ).where(F.col("_c").isNotNull() & F.col("_a").isNotNull() & F.col("review_score").isNotNull())
    df = df.withColumn("_days", whole_days_between("_c", "_a"))
    return df.groupBy("review_score").agg(_weighted_mean("_days").alias("avg_answer_days"))


def top_categories_by_sales(product_lines: DataFrame, n: int = 10) -> DataFrame:
    df = product_lines.where(F.col("product_category_name").isNotNull())
    sums = df.groupBy("product_category_name").agg(
        F.coalesce(F.sum(F.col("price") * F.col("weight")), F.lit(0)).cast(MONEY).alias("sales")
    )
    return sums.orderBy(F.desc("sales"), F.asc("product_category_name")).limit(n)


MAX_LETTER_LEVELS = 60


def letter_values(lines: DataFrame, value: str = "price", by: tuple[str, ...] = ("review_score",)) -> DataFrame:
    """Letter-value tail quantiles of ``value`` per group: level i has the
    2^-(i+1) and 1 - 2^-(i+1) quantiles, for i = 1 .. max(1, floor(log2 n) - 3).
    Rows with a null group are left out. All candidate levels come from one
    exact quantile pass; each quantile row is mapped back to its level and
    side, then cut to the group's own depth."""
    df = lines.where(F.col(value).isNotNull()).dropna(subset=list(by))
    levels = range(1, MAX_LETTER_LEVELS + 1)
    qs = sorted({2.0 ** -(i + 1) for i in levels} | {1 - 2.0 ** -(i + 1) for i in levels})
    qv = exact_quantiles(df, value, qs, by=by, weight="weight", buckets=64)
    lower = F.col("q") < 0.5
    tail = F.when(lower, F.col("q")).otherwise(1 - F.col("q"))
    qv = qv.withColumn("level", (F.round(-F.log2(tail)) - 1).cast("int"))
    out = qv.groupBy(*by, "level", "n").agg(
        F.max(F.when(lower, F.col("quantile"))).alias("lower"),
        F.max(F.when(~lower, F.col("quantile"))).alias("upper"),
    )
    depth = F.greatest(F.lit(1), F.length(F.bin("n")) - 4)  # binary digits less one are floor(log2 n)
    return out.where(F.col("level") <= depth).select(*by, "level", "lower", "upper")


def item_cost_letter_values(wide: WideLines) -> DataFrame:
    """Letter values of line price per product category and of freight per review score."""
    price = wide.product_lines().select(
        F.lit("price").alias("measure"), F.col("product_category_name").alias("group_value"), F.col("price").alias("cost"), "weight"
    )
    freight = wide.review_lines().select(
        F.lit("freight_value").alias("measure"), F.col("review_score").cast("string").alias("group_value"),
        F.col("freight_value").alias("cost"), "weight",
    )
    return letter_values(price.unionByName(freight), "cost", ("measure", "group_value"))


def iqr_upper_filter(df: DataFrame, value: str, k: float = 1.5) -> DataFrame:
    """Rows whose ``value`` is at most Q3 + k * (Q3 - Q1) over all rows; no
    lower fence. The fence is a one-row scalar subquery."""
    qv = exact_quantiles(df, value, [0.25, 0.75])
    fence = qv.agg(
        (F.max(F.when(F.col("q") == 0.75, F.col("quantile")))
         + F.lit(k) * (F.max(F.when(F.col("q") == 0.75, F.col("quantile")))
                       - F.max(F.when(F.col("q") == 0.25, F.col("quantile")))))
    ).scalar()
    return df.where(F.col(value).cast("double") <= fence)
