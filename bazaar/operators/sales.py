"""Revenue reporting over the star schema: order totals, daily, monthly and
regional revenue, seller scorecards and top days.

Payments are summed per order *before* joining orders (Catalyst does not
push an aggregate below a join by itself), so the join sees one row per
order on each side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.columns import month_key, whole_days_between

MONEY = "decimal(20,2)"


def order_payment_totals(fact_payments: DataFrame) -> DataFrame:
    """Sum of payments per order (equal payment rows both count)."""
    return fact_payments.groupBy("order_id").agg(
        F.sum("payment_value").cast(MONEY).alias("order_payment_value")
    )


def order_revenue(dim_order: DataFrame, totals: DataFrame) -> DataFrame:
    """Cleaned orders with purchase date and total paid; unpaid orders and
    payments of unknown orders drop out (inner join on ``order_id``)."""
    orders = dim_order.select("order_id", "customer_id", F.col("order_purchase_date").alias("order_date"))
    return orders.join(totals, "order_id", "inner").select(
        "order_id", "customer_id", "order_date", "order_payment_value"
    )


def daily_revenue(order_revenue_df: DataFrame) -> DataFrame:
    """Revenue per purchase day; days without paid orders are absent."""
    return (
        order_revenue_df.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.sum("order_payment_value").cast(MONEY).alias("daily_revenue"))
    )


def monthly_revenue(daily: DataFrame) -> DataFrame:
    """Revenue per calendar month labelled by month end; months between the
    first and last sale with no sale show 0.

    The month calendar is generated from the one-row min/max aggregate
    (its size is the number of months spanned, not the data size) and
    left-joined to the monthly sums.
    """
    monthly = daily.groupBy(F.last_day("order_date").alias("month_end")).agg(
        F.sum("daily_revenue").alias("revenue")
    )
    bounds = daily.agg(
        F.trunc(F.min("order_date"), "month").alias("lo"), F.trunc(F.max("order_date"), "month").alias("hi")
    )
    calendar = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    ).select(F.last_day("month_start").alias("month_end"))
    return calendar.join(monthly, "month_end", "left").select(
        "month_end", F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY).alias("revenue")
    )


def revenue_by_state_month(order_revenue_df: DataFrame, dim_customer_df: DataFrame) -> DataFrame:
    """Revenue, distinct orders and average order value per state and month.

    Orders without a customer record form their own null-state group.
    """
    cust = dim_customer_df.select("customer_id", "customer_state")
    joined = order_revenue_df.join(cust, "customer_id", "left").withColumn("month", month_key("order_date"))
    out = joined.groupBy("customer_state", "month").agg(
        F.sum("order_payment_value").cast(MONEY).alias("revenue"),
        F.count_distinct("order_id").alias("n_orders"),
    )
    return out.withColumn(
        "avg_order_value", (F.col("revenue").cast("double") / F.col("n_orders").cast("double"))
    )


def seller_scorecard(fact_sales_df: DataFrame, orders: DataFrame, dim_reviews_df: DataFrame) -> DataFrame:
    """Per seller: lines, orders, sales, freight, delivery days, late share
    and mean review score.

    Everything is aggregated per (seller, order) first, so the per-seller
    step only merges partial aggregates: a seller holding a large share of
    all lines is combined map-side and never gathered into one task.
    ``orders`` supplies the purchase timestamp for delivery days.
    """
    purchase = orders.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("order_purchase_timestamp"))
    per_order = fact_sales_df.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").alias("sales"),
        F.sum("freight_value").alias("freight"),
        F.max("order_delivered_customer_date").alias("delivered"),
        F.max("order_estimated_delivery_date").alias("estimated"),
    )
    per_order = per_order.join(purchase, "order_id", "left").withColumns(
        {
            "delivery_days": whole_days_between("order_purchase_timestamp", "delivered").cast("double"),
            "late": F.when(
                F.col("delivered").isNotNull() & F.col("estimated").isNotNull(),
                F.when(F.col("delivered") > F.col("estimated"), 1).otherwise(0),
            ),
        }
    )
    # Mean over distinct (seller, order, review) rows, without forming the
    # seller x review pairs of an order: each order contributes the sum and
    # count of its distinct reviews to every seller it has lines from.
    per_review = dim_reviews_df.select("order_id", "review_id", "review_score").distinct()
    review_totals = per_review.where(F.col("review_score").isNotNull()).groupBy("order_id").agg(
        F.sum("review_score").alias("_rs"), F.count(F.lit(1)).alias("_rc")
    )
    scores = (
        per_order.select("seller_id", "order_id")
        .join(review_totals, "order_id", "inner")
        .groupBy("seller_id")
        .agg((F.sum("_rs").cast("double") / F.sum("_rc")).alias("avg_review_score"))
    )
    card = per_order.groupBy("seller_id").agg(
        F.sum("lines").cast("bigint").alias("n_lines"),
        F.count(F.lit(1)).cast("bigint").alias("n_orders"),
        F.sum("sales").cast(MONEY).alias("gross_sales"),
        F.sum("freight").cast(MONEY).alias("freight"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.avg("late").cast("double").alias("late_share"),
    )
    return card.join(scores, "seller_id", "left")


def top_revenue_days(daily: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best days, ties to the earlier date; rank 1 is the best.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, and the
    rank is numbered over those ``n`` rows only.
    """
    top = daily.orderBy(F.desc("daily_revenue"), F.asc("order_date")).limit(n)
    w = Window.orderBy(F.desc("daily_revenue"), F.asc("order_date"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "order_date", "daily_revenue")


def delivery_performance(orders: DataFrame, dim_customer_df: DataFrame) -> DataFrame:
    """On-time share and mean delivery days per customer state and month.

    ``orders`` are cleaned orders; rows that are equal in customer and dates
    count once. Days are whole 24-hour spans from the purchase. States come from
    a left join, so unknown customers form their own null-state group.
    """
    dates = ["order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"]
    o = orders.select("order_id", "customer_id", *dates).dropna(subset=dates).distinct()
    days = whole_days_between("order_purchase_timestamp", "order_delivered_customer_date")
    o = o.join(dim_customer_df.select("customer_id", "customer_state"), "customer_id", "left").select(
        "customer_state",
        month_key("order_purchase_timestamp").alias("month"),
        F.when(F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date"), 1).otherwise(0).alias("_on_time"),
        days.cast("double").alias("_days"),
    )
    return o.groupBy("customer_state", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_orders"),
        F.avg("_on_time").cast("double").alias("on_time_share"),
        F.avg("_days").alias("avg_delivery_days"),
    )


def revenue_by_category_month(fact_sales_df: DataFrame, dim_products_df: DataFrame) -> DataFrame:
    """Line revenue, line count and distinct orders per category and month."""
    cats = dim_products_df.select("product_id", "product_category_name")
    lines = fact_sales_df.select("order_id", "product_id", "date", "price").join(cats, "product_id", "left")
    lines = lines.withColumns({
        "category": F.coalesce("product_category_name", F.lit("UNKNOWN")),
        "month": month_key("date"),
    }).where(F.col("month").isNotNull())
    return lines.groupBy("category", "month").agg(
        F.sum("price").cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count_distinct("order_id").cast("bigint").alias("n_orders"),
    )


def reconcile_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose lines cost something else than was paid for them.

    Both sides are summed in one grouping, so there is no join. An order known
    to one side only is listed with null on the other.
    """
    nothing = F.lit(None).cast("decimal(12,2)")
    cost = F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))
    lines = items.distinct().select("order_id", cost.cast("decimal(12,2)").alias("cost"), nothing.alias("paid"))
    paid = F.coalesce("payment_value", F.lit(0)).cast("decimal(12,2)")
    sums = lines.unionByName(payments.distinct().select("order_id", nothing.alias("cost"), paid.alias("paid"))).groupBy("order_id").agg(
        F.sum("cost").cast(MONEY).alias("items_value"), F.sum("paid").cast(MONEY).alias("paid_value")
    )
    difference = F.coalesce("paid_value", F.lit(0)) - F.coalesce("items_value", F.lit(0))
    return sums.where(~F.col("items_value").eqNullSafe(F.col("paid_value"))).withColumn("difference", difference.cast(MONEY))


def categories_bought_together(sold: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of categories in the same order, with confidence both ways and lift.

    Orders with the same set of categories are counted together before any pair
    is made, so the pairs grow with the variety of baskets, not with the orders.
    """
    category = F.col("product_category_name")
    kinds = products.where(category.isNotNull()).select("product_id", "product_category_name").distinct()
    baskets = (
        sold.select("order_id", "product_id").join(kinds, "product_id")
        .groupBy("order_id").agg(F.array_sort(F.collect_set(category)).alias("basket"))
        .groupBy("basket").agg(F.count(F.lit(1)).alias("n"))
    )
    single = baskets.select(F.explode("basket").alias("c"), "n").groupBy("c").agg(F.sum("n").alias("n"))
    pairs = (
        baskets.where(F.size("basket") > 1)
        .select("basket", "n", F.posexplode("basket").alias("at", "category_a"))
        .select("category_a", "n", F.explode(F.slice("basket", F.col("at") + 2, F.size("basket"))).alias("category_b"))
        .groupBy("category_a", "category_b").agg(F.sum("n").alias("n_orders"))
    )
    with_a = pairs.join(single.select(F.col("c").alias("category_a"), F.col("n").alias("n_a")), "category_a")
    with_both = with_a.join(single.select(F.col("c").alias("category_b"), F.col("n").alias("n_b")), "category_b")
    total = baskets.agg(F.sum("n").cast("double")).scalar()
    return with_both.select(
        "category_a", "category_b", "n_orders", (F.col("n_orders") / F.col("n_a")).alias("confidence_ab"),
        (F.col("n_orders") / F.col("n_b")).alias("confidence_ba"),
        (F.col("n_orders") * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


EARTH_RADIUS_KM = 6371
KM_STEP = 100


def positions(places: DataFrame, key: str, zip_prefix: str, geolocation: DataFrame) -> DataFrame:
    """``key`` of each place with ``lat`` and ``lng`` in radians, null unless both are known and on the globe."""
    lat, lng = (F.col(f"geolocation_{c}").cast("double") for c in ("lat", "lng"))
    valid = lat.between(-90, 90) & lng.between(-180, 180)
    points = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("zip"),
        F.when(valid, F.radians(lat)).alias("lat"), F.when(valid, F.radians(lng)).alias("lng"),
    )
    return places.join(points, F.col(zip_prefix) == F.col("zip"), "left").select(key, "lat", "lng")


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Distance on the globe between two points in radians (haversine formula)."""
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lng_b - lng_a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def delivery_by_distance(items: DataFrame, orders: DataFrame, buyers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Freight, delivery days and lateness of order lines by the distance from seller to buyer, in steps of 100 km.

    ``buyers`` and ``sellers`` have one row per id with its position (see :func:`positions`).
    Lines where either position is unknown form a row without a distance.
    """
    lines = items.select("order_id", "seller_id", F.col("freight_cost").alias("freight")).join(
        orders.select("order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"),
        "order_id",
    )
    lines = lines.join(buyers.withColumnsRenamed({"lat": "to_lat", "lng": "to_lng"}), "customer_id", "left").join(sellers, "seller_id", "left")
    km = great_circle_km(*map(F.col, ("lat", "lng", "to_lat", "to_lng")))
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    return lines.groupBy((F.floor(km / KM_STEP) * KM_STEP).cast("int").alias("distance_km")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.avg("freight").alias("avg_freight"),
        F.avg(whole_days_between("order_purchase_timestamp", "order_delivered_customer_date")).alias("avg_delivery_days"),
        F.avg(late.cast("int")).alias("late_share"),
    )
