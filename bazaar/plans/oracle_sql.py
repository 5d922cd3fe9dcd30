"""Reference SQL (DuckDB dialect) stating what the relational reports return.

Each constant is a self-contained query over the raw tables registered as
views under their own names. The test suite runs them in DuckDB and compares
the results with the Spark jobs row for row. They are written the plain way
(a join where the job uses a window, a full scan where the job prunes), so a
match checks the Spark plan's rewrites.
"""

from bazaar.sources.tables import RAW_SCHEMAS as _SCHEMAS

# -- cleaned tables ---------------------------------------------------------

_TS = "try_strptime({c}, '%Y-%m-%d %H:%M:%S')"
_BLANK = "({c} is null or regexp_full_match({c}, '[\\s\\p{{Z}}]*'))"


def _ts(c: str) -> str:
    return _TS.format(c=c)


def _missing(c: str) -> str:
    return _BLANK.format(c=c)


CLEAN_ORDERS_SQL = f"""
select order_id, customer_id, order_status,
  {_ts('order_purchase_timestamp')} as order_purchase_timestamp,
  {_ts('order_approved_at')} as order_approved_at,
  {_ts('order_delivered_carrier_date')} as order_delivered_carrier_date,
  {_ts('order_delivered_customer_date')} as order_delivered_customer_date,
  {_ts('order_estimated_delivery_date')} as order_estimated_delivery_date
from (select distinct * from shop_orders) o
where not {_missing('order_delivered_carrier_date')} and not {_missing('order_delivered_customer_date')}
"""

CLEAN_ORDER_ITEMS_SQL = f"""
select order_id, order_item_id as items_ordered, product_id, seller_id,
  {_ts('shipping_limit_date')} as shipping_limit_date,
  cast(price as double) as price, cast(freight_value as double) as freight_cost
from (select distinct * from order_items) i
"""

CLEAN_ORDER_PAYMENTS_SQL = """
select order_id, payment_sequential as payment_methods, payment_type, payment_installments,
  cast(payment_value as double) as payment_value
from (select distinct * from order_payments) p
"""

_STRIP = "regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"

CLEAN_ORDER_REVIEWS_SQL = f"""
select review_id, order_id, review_score, review_comment_title,
  {_STRIP.format(c="regexp_replace(review_comment_message, '[\\r\\n]+', ' ', 'g')")} as review_comment_message,
  {_ts('review_creation_date')} as review_creation_date,
  {_ts('review_answer_timestamp')} as review_answer_timestamp
from (select distinct * from order_reviews) r
where not {_missing('review_id')} and review_score is not null
  and not {_missing('review_creation_date')} and not {_missing('review_answer_timestamp')}
  and not {_missing('review_comment_message')}
"""

CLEAN_PRODUCTS_SQL = f"""
select * from (select distinct * from products) p
where not {_missing('product_category_name')} and product_name_lenght is not null
  and product_description_lenght is not null and product_photos_qty is not null
"""

# -- star schema --------------------------------------------------------------

DIM_ORDER_SQL = f"""
select distinct order_id, customer_id, cast(order_purchase_timestamp as date) as order_purchase_date,
  order_status, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
  order_estimated_delivery_date
from ({CLEAN_ORDERS_SQL}) o
"""

DIM_PRODUCTS_SQL = f"""
select distinct product_id, product_category_name,
  cast(product_name_lenght as decimal(8,2)) as product_name_length,
  cast(product_description_lenght as decimal(8,2)) as product_description_length,
  cast(product_photos_qty as decimal(8,2)) as product_photos_qty,
  cast(product_weight_g as decimal(8,2)) as product_weight_g,
  cast(product_length_cm as decimal(8,2)) as product_length_cm,
  cast(product_height_cm as decimal(8,2)) as product_height_cm,
  cast(product_width_cm as decimal(8,2)) as product_width_cm
from ({CLEAN_PRODUCTS_SQL}) p
"""

DIM_REVIEWS_SQL = f"""
select distinct review_id, order_id, review_score, review_creation_date, review_answer_timestamp
from ({CLEAN_ORDER_REVIEWS_SQL}) r
"""

DIM_SELLERS_SQL = "select distinct seller_id, seller_city, seller_state from sellers"

DIM_TIME_SQL = f"""
select distinct order_purchase_timestamp as full_date, year(order_purchase_timestamp) as year,
  month(order_purchase_timestamp) as month, day(order_purchase_timestamp) as day,
  cast(strftime(order_purchase_timestamp, '%U') as integer) as week
from ({CLEAN_ORDERS_SQL}) o where order_purchase_timestamp is not null
"""

FACT_PAYMENTS_SQL = f"""
select order_id, payment_type, payment_installments, cast(payment_value as decimal(10,2)) as payment_value
from ({CLEAN_ORDER_PAYMENTS_SQL}) p
"""

FACT_SALES_SQL = f"""
select i.order_id, o.customer_id, i.product_id, i.seller_id,
  cast(o.order_purchase_timestamp as date) as date,
  cast(i.price as decimal(10,2)) as price, cast(i.freight_cost as decimal(10,2)) as freight_value,
  o.order_status, o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date,
  o.order_estimated_delivery_date
from ({CLEAN_ORDER_ITEMS_SQL}) i join ({CLEAN_ORDERS_SQL}) o on i.order_id = o.order_id
"""

# -- revenue --------------------------------------------------------------------

ORDER_PAYMENT_TOTALS_SQL = f"""
select order_id, cast(sum(payment_value) as decimal(20,2)) as order_payment_value
from ({FACT_PAYMENTS_SQL}) p group by order_id
"""

ORDER_REVENUE_SQL = f"""
select o.order_id, o.customer_id, o.order_purchase_date as order_date, t.order_payment_value
from ({DIM_ORDER_SQL}) o join ({ORDER_PAYMENT_TOTALS_SQL}) t on o.order_id = t.order_id
"""

DAILY_REVENUE_SQL = f"""
select order_date, cast(sum(order_payment_value) as decimal(20,2)) as daily_revenue
from ({ORDER_REVENUE_SQL}) r where order_date is not null group by order_date order by order_date
"""

MONTHLY_REVENUE_SQL = f"""
with d as ({DAILY_REVENUE_SQL}),
months as (
  select cast(last_day(m) as date) as month_end
  from (select unnest(generate_series(date_trunc('month', min(order_date)), date_trunc('month', max(order_date)),
                                      interval 1 month)) as m from d)
)
select months.month_end, cast(coalesce(sum(d.daily_revenue), 0) as decimal(20,2)) as revenue
from months left join d on cast(last_day(d.order_date) as date) = months.month_end
group by months.month_end
"""

TOP_REVENUE_DAYS_SQL = f"""
select cast(row_number() over (order by daily_revenue desc, order_date) as integer) as rank, order_date, daily_revenue
from ({DAILY_REVENUE_SQL}) d order by daily_revenue desc, order_date limit 5
"""

# -- people -----------------------------------------------------------------------

ORDERS_WITH_PERSON_SQL = f"""
select o.*, c.customer_unique_id from ({CLEAN_ORDERS_SQL}) o join customers c on o.customer_id = c.customer_id
"""

FIRST_ORDER_SQL = f"""
select customer_unique_id, t as t0_order_date, order_id as t0_order_id, customer_id as t0_customer_id
from (
  select customer_unique_id, order_id, customer_id, coalesce(order_approved_at, order_purchase_timestamp) as t,
    row_number() over (partition by customer_unique_id
                       order by coalesce(order_approved_at, order_purchase_timestamp) is null,
                                coalesce(order_approved_at, order_purchase_timestamp), order_id) as rn
  from ({ORDERS_WITH_PERSON_SQL}) owp
) where rn = 1
"""

FIRST_ORDER_CUSTOMER_SQL = f"""
select f.customer_unique_id, c.customer_state, c.customer_city
from ({FIRST_ORDER_SQL}) f join customers c on f.t0_customer_id = c.customer_id
"""

FIRST_ORDER_ITEMS_SQL = f"""
with lines as (
  select f.customer_unique_id, i.seller_id, cast(i.price as decimal(10,2)) as price,
    cast(i.freight_cost as decimal(10,2)) as freight, coalesce(p.product_category_name, 'UNKNOWN') as category
  from ({FIRST_ORDER_SQL}) f
  join ({CLEAN_ORDER_ITEMS_SQL}) i on i.order_id = f.t0_order_id
  left join ({CLEAN_PRODUCTS_SQL}) p on p.product_id = i.product_id
)
select customer_unique_id,
  cast(sum(price) as decimal(20,2)) as total_items_value,
  cast(sum(freight) as decimal(20,2)) as total_freight_value,
  cast(count(*) as bigint) as n_items,
  cast(count(distinct seller_id) as bigint) as n_sellers,
  cast(count(distinct category) as bigint) as n_distinct_categories,
  arg_min(category, (-price, category)) as top_category_by_priciest_item
from lines group by customer_unique_id
"""

FIRST_ORDER_PAYMENT_SQL = f"""
with pays as (
  select f.customer_unique_id, p.payment_type, p.payment_installments,
    cast(p.payment_value as decimal(10,2)) as value
  from ({FIRST_ORDER_SQL}) f join ({CLEAN_ORDER_PAYMENTS_SQL}) p on p.order_id = f.t0_order_id
)
select customer_unique_id,
  (select q.payment_type from pays q where q.customer_unique_id = pays.customer_unique_id
   order by q.value desc, q.payment_type limit 1) as payment_type,
  cast(sum(value) as decimal(20,2)) as payment_value,
  cast(max(payment_installments) as integer) as payment_installments
from pays group by customer_unique_id
"""

REPEAT_PURCHASE_LABEL_SQL = f"""
with owp as ({ORDERS_WITH_PERSON_SQL}), f as ({FIRST_ORDER_SQL})
select f.customer_unique_id,
  cast(coalesce(max(case when o.order_id is not null then 1 else 0 end), 0) as integer) as y_repeat_90d
from f left join owp o
  on o.customer_unique_id = f.customer_unique_id
  and o.order_id <> f.t0_order_id
  and coalesce(o.order_approved_at, o.order_purchase_timestamp) > f.t0_order_date
  and coalesce(o.order_approved_at, o.order_purchase_timestamp) <= f.t0_order_date + interval 90 day
group by f.customer_unique_id
"""

NEW_CUSTOMERS_BY_MONTH_SQL = f"""
select strftime(t0_order_date, '%Y-%m') as month, cast(count(*) as bigint) as n_people
from ({FIRST_ORDER_SQL}) f where t0_order_date is not null group by 1
"""

REPEAT_LABEL_SHARES_SQL = f"""
select y_repeat_90d, cast(count(*) as bigint) as n, count(*) / sum(count(*)) over () as share
from ({REPEAT_PURCHASE_LABEL_SQL}) l group by y_repeat_90d
"""

PAYMENT_TYPE_SHARES_SQL = f"""
select payment_type, cast(count(*) as bigint) as n, count(*) / sum(count(*)) over () as share
from ({FIRST_ORDER_PAYMENT_SQL}) p group by payment_type
"""

REPEAT_RATE_BY_WEEKDAY_SQL = f"""
select cast(isodow(f.t0_order_date) as integer) as dow, cast(count(*) as bigint) as n,
  avg(l.y_repeat_90d) as repeat_rate,
  avg(l.y_repeat_90d) - case when count(*) > 1 then 1.96 * stddev_samp(l.y_repeat_90d) / sqrt(count(*)) end as ci_low,
  avg(l.y_repeat_90d) + case when count(*) > 1 then 1.96 * stddev_samp(l.y_repeat_90d) / sqrt(count(*)) end as ci_high
from ({FIRST_ORDER_SQL}) f join ({REPEAT_PURCHASE_LABEL_SQL}) l on f.customer_unique_id = l.customer_unique_id
where f.t0_order_date is not null group by 1
"""

REPEAT_RATE_TOP_STATES_SQL = f"""
select c.customer_state, cast(count(*) as bigint) as n, avg(l.y_repeat_90d) as repeat_rate
from ({FIRST_ORDER_CUSTOMER_SQL}) c join ({REPEAT_PURCHASE_LABEL_SQL}) l on c.customer_unique_id = l.customer_unique_id
where c.customer_state is not null
group by c.customer_state order by n desc, c.customer_state limit 15
"""

TOP_FIRST_ORDER_CATEGORIES_SQL = f"""
select top_category_by_priciest_item as category, cast(count(*) as bigint) as n,
  count(*) / (select count(*) from ({FIRST_ORDER_ITEMS_SQL}) a) as share
from ({FIRST_ORDER_ITEMS_SQL}) i where top_category_by_priciest_item is not null
group by 1 order by n desc, category limit 15
"""

# -- exploration (the wide join, materialised) ----------------------------------

WIDE_EXTENDED_SQL = """
select o.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value, o.order_status,
  o.order_purchase_timestamp, p.payment_sequential, p.payment_type, p.payment_value, r.review_id,
  r.review_score, c.customer_unique_id, c.customer_state, s.seller_state, d.product_category_name,
  o.order_delivered_customer_date, r.review_creation_date, r.review_answer_timestamp
from shop_orders o
join order_items i on i.order_id = o.order_id
left join order_payments p on p.order_id = o.order_id
left join order_reviews r on r.order_id = o.order_id
left join customers c on c.customer_id = o.customer_id
left join sellers s on s.seller_id = i.seller_id
left join products d on d.product_id = i.product_id
"""

WIDE_ORDERS_SQL = f"""
select order_id, order_item_id, product_id, seller_id, price, freight_value, order_status,
  order_purchase_timestamp, payment_sequential, payment_type, payment_value, review_id, review_score,
  customer_unique_id, customer_state, seller_state, product_category_name
from ({WIDE_EXTENDED_SQL}) w
"""

_WIDE_TS = f"""
select *, {_ts('order_purchase_timestamp')} as ts, {_ts('order_delivered_customer_date')} as delivered,
  {_ts('review_creation_date')} as created, {_ts('review_answer_timestamp')} as answered
from ({WIDE_EXTENDED_SQL}) w
"""

DAILY_ITEM_SALES_SQL = f"""
select cast(ts as date) as order_date, cast(sum(price) as decimal(20,2)) as daily_sales
from ({_WIDE_TS}) w where ts is not null group by 1
"""

IQR_DAILY_SALES_FILTER_SQL = f"""
with d as ({DAILY_ITEM_SALES_SQL}),
q as (select quantile_cont(cast(daily_sales as double), 0.25) as q1,
             quantile_cont(cast(daily_sales as double), 0.75) as q3 from d)
select d.* from d, q where cast(d.daily_sales as double) <= q.q3 + 1.5 * (q.q3 - q.q1)
"""

REVIEWS_BY_SCORE_SQL = f"""
select review_score, cast(count(*) as bigint) as n from ({WIDE_EXTENDED_SQL}) w
where review_score is not null group by 1
"""

ORDERS_BY_WEEKDAY_SQL = f"""
select dayname(ts) as day_name, cast(isodow(ts) as integer) as weekday, cast(count(*) as bigint) as n
from ({_WIDE_TS}) w where ts is not null group by 1, 2
"""

ORDERS_BY_HOUR_SQL = f"""
select cast(hour(ts) as integer) as hour, cast(count(*) as bigint) as n
from ({_WIDE_TS}) w where ts is not null group by 1
"""

ORDERS_BY_MONTH_SQL = f"""
select strftime(ts, '%Y-%m') as month, cast(count(*) as bigint) as n
from ({_WIDE_TS}) w where ts is not null group by 1 order by 1
"""

AVG_PRICE_BY_MONTH_SQL = f"""
select strftime(ts, '%Y-%m') as month, avg(cast(price as double)) as avg_price
from ({_WIDE_TS}) w where ts is not null and price is not null group by 1
"""

AVG_DELIVERY_BY_MONTH_SQL = f"""
select strftime(ts, '%Y-%m') as month, avg(floor(epoch(delivered - ts) / 86400)) as avg_delivery_days
from ({_WIDE_TS}) w where ts is not null and delivered is not null group by 1
"""

AVG_DELIVERY_BY_SCORE_SQL = f"""
select review_score, avg(floor(epoch(delivered - ts) / 86400)) as avg_delivery_days
from ({_WIDE_TS}) w where ts is not null and delivered is not null and review_score is not null group by 1
"""

AVG_ANSWER_TIME_BY_SCORE_SQL = f"""
select review_score, avg(floor(epoch(answered - created) / 86400)) as avg_answer_days
from ({_WIDE_TS}) w where created is not null and answered is not null and review_score is not null group by 1
"""

TOP_CATEGORIES_BY_SALES_SQL = f"""
select cast(row_number() over (order by sum(price) desc, product_category_name) as integer) as rank,
  product_category_name, cast(sum(price) as decimal(20,2)) as sales
from ({WIDE_EXTENDED_SQL}) w where product_category_name is not null
group by product_category_name order by sum(price) desc, product_category_name limit 10
"""

LETTER_VALUES_SQL = f"""
with w as (select review_score, cast(price as double) as p from ({WIDE_EXTENDED_SQL}) x
           where review_score is not null and price is not null),
g as (select review_score, count(*) as n, list(p order by p) as l from w group by 1),
lv as (select review_score, n, l,
         unnest(generate_series(1, cast(greatest(1, floor(log2(n)) - 3) as bigint))) as level from g),
x as (select review_score, level, n, l, pow(2, -(level + 1)) * (n - 1) as pl,
        (1 - pow(2, -(level + 1))) * (n - 1) as pu from lv)
select review_score, cast(level as integer) as level,
  l[cast(floor(pl) as bigint) + 1] + (l[cast(least(floor(pl) + 1, n - 1) as bigint) + 1]
    - l[cast(floor(pl) as bigint) + 1]) * (pl - floor(pl)) as lower,
  l[cast(floor(pu) as bigint) + 1] + (l[cast(least(floor(pu) + 1, n - 1) as bigint) + 1]
    - l[cast(floor(pu) as bigint) + 1]) * (pu - floor(pu)) as upper
from x
"""

# -- profiles ----------------------------------------------------------------------


_NUMERIC_TABLES = ("order_items", "order_payments", "products")


def _numeric(table: str) -> list[str]:
    return [c for c, t in _SCHEMAS[table] if t == "int" or t == "double" or t.startswith("decimal")]


TABLE_OVERVIEW_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, '{c}' as column_name, {i + 1} as ordinal, '{ty}' as data_type, "
    f"cast(count(*) as bigint) as n_rows, cast(count({c}) as bigint) as n_non_null from {t}"
    for t, cols in _SCHEMAS.items() for i, (c, ty) in enumerate(cols)
)

NULL_COUNTS_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, '{c}' as column_name, cast(count(*) filter (where {c} is null) as bigint) as n_null, "
    + (f"cast(count(*) filter (where regexp_full_match({c}, '[\\s\\p{{Z}}]*')) as bigint)" if ty == "string" else "cast(0 as bigint)")
    + f" as n_blank from {t}"
    for t, cols in _SCHEMAS.items() for c, ty in cols
)

DUPLICATE_COUNT_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, cast(count(*) as bigint) as n_rows, "
    f"cast(count(*) - (select count(*) from (select distinct * from {t})) as bigint) as n_duplicates from {t}"
    for t in _SCHEMAS
)

NULL_PATTERNS_SQL = f"""
select {_missing('order_purchase_timestamp')} as purchase_missing, {_missing('order_approved_at')} as approved_missing,
  {_missing('order_delivered_carrier_date')} as carrier_missing,
  {_missing('order_delivered_customer_date')} as delivered_missing,
  {_missing('order_estimated_delivery_date')} as estimated_missing, cast(count(*) as bigint) as n
from shop_orders group by all
"""

NEGATIVE_CHECK_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, '{c}' as column_name, count(*) filter (where {c} < 0) > 0 as has_negative, "
    f"cast(count(*) filter (where {c} < 0) as bigint) as n_negative from {t}"
    for t in _NUMERIC_TABLES for c in _numeric(t)
)

DESCRIBE_NUMERIC_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, '{c}' as column_name, cast(count({c}) as bigint) as n, avg(cast({c} as double)) as mean, "
    f"case when count({c}) >= 2 then stddev_samp(cast({c} as double)) end as std, min(cast({c} as double)) as min, "
    f"quantile_cont(cast({c} as double), 0.25) as q25, quantile_cont(cast({c} as double), 0.5) as median, "
    f"quantile_cont(cast({c} as double), 0.75) as q75, max(cast({c} as double)) as max from {t}"
    for t in _NUMERIC_TABLES for c in _numeric(t)
)

DISTINCT_VALUES_SQL = """
select 'customer_city' as attribute, customer_city as value, cast(count(*) as bigint) as n
from customers where customer_city is not null group by 2
union all
select 'customer_state', customer_state, cast(count(*) as bigint) from customers where customer_state is not null group by 2
union all
select 'product_category_name', product_category_name, cast(count(*) as bigint)
from products where product_category_name is not null group by 2
"""

PRICE_HISTOGRAM_SQL = """
with v as (
  select 'linear' as scale, cast(price as double) as x from order_items where price is not null
  union all
  select 'log10', log10(cast(price as double)) from order_items where price > 0
),
r0 as (select scale, min(x) as lo0, max(x) as hi0 from v group by scale),
r as (select scale, case when lo0 = hi0 then lo0 - 0.5 else lo0 end as lo,
             case when lo0 = hi0 then hi0 + 0.5 else hi0 end as hi from r0),
w as (select scale, lo, (hi - lo) / 50 as w from r),
b as (select v.scale, cast(least(floor((v.x - w.lo) / w.w) + 1, 50) as integer) as bin from v join w on v.scale = w.scale),
c as (select scale, bin, count(*) as n from b group by all),
g as (select scale, lo, w, cast(unnest(generate_series(1, 50)) as integer) as bin from w)
select g.scale, g.bin, g.lo + (g.bin - 1) * g.w as bin_low, g.lo + g.bin * g.w as bin_high,
  cast(coalesce(c.n, 0) as bigint) as n
from g left join c on g.scale = c.scale and g.bin = c.bin
"""

REPEAT_PURCHASE_FEATURES_SQL = f"""
with f as ({FIRST_ORDER_SQL}), i as ({FIRST_ORDER_ITEMS_SQL}), p as ({FIRST_ORDER_PAYMENT_SQL}),
c as ({FIRST_ORDER_CUSTOMER_SQL}), l as ({REPEAT_PURCHASE_LABEL_SQL}),
base as (
  select f.customer_unique_id, f.t0_order_date, i.n_distinct_categories, i.n_sellers, i.n_items,
    i.total_freight_value, i.top_category_by_priciest_item, c.customer_state, l.y_repeat_90d
  from f left join i on i.customer_unique_id = f.customer_unique_id
  left join c on c.customer_unique_id = f.customer_unique_id
  left join l on l.customer_unique_id = f.customer_unique_id
),
top as (
  select top_category_by_priciest_item as cat from base where top_category_by_priciest_item is not null
  group by 1 order by count(*) desc, 1 limit 20
)
select b.customer_unique_id, b.n_distinct_categories, b.n_sellers, b.n_items, p.payment_value, b.total_freight_value,
  sin(2 * pi() * isodow(b.t0_order_date) / 7) as dow_sin, cos(2 * pi() * isodow(b.t0_order_date) / 7) as dow_cos,
  sin(2 * pi() * month(b.t0_order_date) / 12) as month_sin, cos(2 * pi() * month(b.t0_order_date) / 12) as month_cos,
  p.payment_type, b.customer_state,
  case when b.top_category_by_priciest_item in (select cat from top) then b.top_category_by_priciest_item
       else 'others' end as top20_categories_and_others,
  case when p.payment_installments between 0 and 5 then '0-5' when p.payment_installments between 6 and 11 then '6-11'
       when p.payment_installments between 12 and 17 then '12-17' when p.payment_installments between 18 and 24 then '18-24'
       else 'nan' end as installments_bins,
  b.y_repeat_90d
from base b join p on p.customer_unique_id = b.customer_unique_id
"""

DENSITY_CURVE_SQL = f"""
with d as (
  select l.y_repeat_90d as k, cast(p.payment_value as double) as x
  from ({FIRST_ORDER_PAYMENT_SQL}) p join ({REPEAT_PURCHASE_LABEL_SQL}) l on p.customer_unique_id = l.customer_unique_id
  where p.payment_value is not null
),
s as (select k, count(*) as n, stddev_samp(x) as sd, min(x) as mn, max(x) as mx from d group by k
      having count(*) >= 2 and stddev_samp(x) > 0),
h as (select *, sd * pow(n, -0.2) as h from s),
g as (select k, n, h, unnest(generate_series(0, 199)) as point, mn - 3 * h as g0,
        ((mx + 3 * h) - (mn - 3 * h)) / 199 as step from h)
select g.k as y_repeat_90d, cast(g.point as integer) as point, g.g0 + g.point * g.step as x,
  sum(exp(-pow((g.g0 + g.point * g.step - d.x) / g.h, 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) as density
from g join d on g.k = d.k group by g.k, g.point, g.g0, g.step, g.n, g.h
"""

BOX_STATS_SQL = f"""
with v as (select y_repeat_90d as k, cast(payment_value as double) as x from ({REPEAT_PURCHASE_FEATURES_SQL}) f
           where payment_value is not null),
q as (select k, count(*) as n, quantile_cont(x, 0.25) as q1, quantile_cont(x, 0.5) as median,
        quantile_cont(x, 0.75) as q3 from v group by k),
b as (select *, q1 - 1.5 * (q3 - q1) as lo, q3 + 1.5 * (q3 - q1) as hi from q),
w as (select b.k, min(v.x) filter (where v.x >= b.lo) as whisker_low, max(v.x) filter (where v.x <= b.hi) as whisker_high
      from b join v on b.k = v.k group by b.k)
select b.k as y_repeat_90d, cast(b.n as bigint) as n, b.q1, b.median, b.q3, w.whisker_low, w.whisker_high,
  cast((select count(*) from v where v.k = b.k and (v.x < w.whisker_low or v.x > w.whisker_high)) as bigint) as n_outliers
from b join w on b.k = w.k
"""

_PERSON_NUMERIC = ("n_distinct_categories", "n_sellers", "n_items", "payment_value", "total_freight_value",
                   "dow_sin", "dow_cos", "month_sin", "month_cos")


def _corr(a: str, b: str) -> str:
    x, y = f"cast({a} as double)", f"cast({b} as double)"
    r = (f"case when regr_sxx({y}, {x}) * regr_syy({y}, {x}) > 0 "
         f"then regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) end")
    if a == b:
        r = f"case when ({r}) is not null then 1.0 end"
    return f"select '{a}' as a, '{b}' as b, {r} as r from feats"


CORRELATION_MATRIX_SQL = f"with feats as ({REPEAT_PURCHASE_FEATURES_SQL})\n" + "\nunion all\n".join(
    _corr(a, b) for a in _PERSON_NUMERIC for b in _PERSON_NUMERIC
)

DELIVERY_PERFORMANCE_BY_STATE_SQL = f"""
with o as (select distinct order_id, customer_id, order_purchase_timestamp, order_delivered_customer_date,
             order_estimated_delivery_date from ({CLEAN_ORDERS_SQL}) d
           where order_delivered_customer_date is not null and order_estimated_delivery_date is not null
             and order_purchase_timestamp is not null),
c as (select distinct customer_id, customer_state from customers)
select c.customer_state, strftime(o.order_purchase_timestamp, '%Y-%m') as month, cast(count(*) as bigint) as n_orders,
  avg(case when o.order_delivered_customer_date <= o.order_estimated_delivery_date then 1 else 0 end) as on_time_share,
  avg(floor(epoch(o.order_delivered_customer_date - o.order_purchase_timestamp) / 86400)) as avg_delivery_days
from o left join c on o.customer_id = c.customer_id group by 1, 2
"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = f"""
select coalesce(p.product_category_name, 'UNKNOWN') as category, strftime(s.date, '%Y-%m') as month,
  cast(sum(s.price) as decimal(20,2)) as revenue, cast(count(*) as bigint) as n_lines,
  cast(count(distinct s.order_id) as bigint) as n_orders
from ({FACT_SALES_SQL}) s left join ({DIM_PRODUCTS_SQL}) p on s.product_id = p.product_id
where s.date is not null group by 1, 2
"""

REPEAT_RATE_BY_PAYMENT_TYPE_SQL = f"""
select p.payment_type, cast(count(*) as bigint) as n, avg(l.y_repeat_90d) as repeat_rate,
  avg(l.y_repeat_90d) - case when count(*) > 1 then 1.96 * stddev_samp(l.y_repeat_90d) / sqrt(count(*)) end as ci_low,
  avg(l.y_repeat_90d) + case when count(*) > 1 then 1.96 * stddev_samp(l.y_repeat_90d) / sqrt(count(*)) end as ci_high
from ({FIRST_ORDER_PAYMENT_SQL}) p join ({REPEAT_PURCHASE_LABEL_SQL}) l on p.customer_unique_id = l.customer_unique_id
where p.payment_type is not null group by 1
"""

REVENUE_BY_STATE_MONTH_SQL = f"""
select c.customer_state, strftime(r.order_date, '%Y-%m') as month,
  cast(sum(r.order_payment_value) as decimal(20,2)) as revenue, cast(count(distinct r.order_id) as bigint) as n_orders,
  cast(sum(r.order_payment_value) as double) / count(distinct r.order_id) as avg_order_value
from ({ORDER_REVENUE_SQL}) r left join (select distinct customer_id, customer_state from customers) c
  on r.customer_id = c.customer_id
group by 1, 2
"""

SELLER_SCORECARD_SQL = f"""
with fs as ({FACT_SALES_SQL}),
o as (select order_id, min(order_purchase_timestamp) as p from ({CLEAN_ORDERS_SQL}) x group by 1),
po as (select seller_id, order_id, count(*) as lines, sum(price) as sales, sum(freight_value) as freight,
         max(order_delivered_customer_date) as delivered, max(order_estimated_delivery_date) as est
       from fs group by 1, 2),
pd as (select po.*, floor(epoch(po.delivered - o.p) / 86400) as days,
         case when po.delivered is not null and po.est is not null then case when po.delivered > po.est then 1 else 0 end end as late
       from po left join o on po.order_id = o.order_id),
sc as (select seller_id, avg(review_score) as s from (
         select distinct po.seller_id, po.order_id, r.review_id, r.review_score
         from po join ({DIM_REVIEWS_SQL}) r on po.order_id = r.order_id) z group by 1)
select pd.seller_id, cast(sum(pd.lines) as bigint) as n_lines, cast(count(*) as bigint) as n_orders,
  cast(sum(pd.sales) as decimal(20,2)) as gross_sales, cast(sum(pd.freight) as decimal(20,2)) as freight,
  avg(pd.days) as avg_delivery_days, avg(pd.late) as late_share, min(sc.s) as avg_review_score
from pd left join sc on pd.seller_id = sc.seller_id group by pd.seller_id
"""

# -- revenue series and stand-in evaluation ------------------------------------------

REVENUE_SERIES_SQL = f"""
with d as (select order_date as ds, cast(daily_revenue as double) as y from ({DAILY_REVENUE_SQL}) x),
q as (select quantile_cont(y, 0.995) as thr from d)
select d.ds, d.y from d, q where d.y <= q.thr and d.ds between date '2017-02-01' and date '2018-08-01'
"""

REVENUE_MOVING_AVERAGE_SQL = f"""
select ds, y, case when count(y) over w = 7 then avg(y) over w end as ma7
from ({REVENUE_SERIES_SQL}) s
window w as (order by ds rows between 6 preceding and current row)
"""

FORECAST_HOLDOUT_SPLIT_SQL = f"""
select ds, y, case when row_number() over (order by ds desc) <= 30 then 'test' else 'train' end as split
from ({REVENUE_SERIES_SQL}) s
"""

FUTURE_DATES_SQL = f"""
with s as ({REVENUE_SERIES_SQL})
select ds, false as is_future, 0 as step from s
union all
select cast(m.last + cast(r.i as integer) as date), true, cast(r.i as integer)
from (select max(ds) as last from s) m, range(1, 31) r(i)
"""

FORECAST_ERRORS_SQL = f"""
with s as ({REVENUE_SERIES_SQL}),
t as (select ds, y from (select ds, y, row_number() over (order by ds desc) as rn from s) x where rn <= 30),
e as (select t.y, p.y as yhat, t.y - p.y as err from t join s p on p.ds = t.ds - interval 7 day)
select cast(count(*) as bigint) as n, avg(abs(err)) as mae, avg(err * err) as mse, sqrt(avg(err * err)) as rmse,
  100 * avg(case when y <> 0 then abs(err / y) end) as mape,
  cast(count(*) filter (where y = 0) as bigint) as n_zero_actuals
from e
"""

_STANDIN_SCORES = f"""
select customer_unique_id, y_repeat_90d as y,
  round(cast(payment_value as double) / (cast(payment_value as double) + 100), 4) as score
from ({REPEAT_PURCHASE_FEATURES_SQL}) f
"""

PRECISION_RECALL_CURVE_SQL = f"""
with s as ({_STANDIN_SCORES}),
c as (select score, count(*) filter (where y = 1) as pos, count(*) filter (where y = 0) as neg
      from s where score is not null group by score),
p as (select count(*) filter (where y = 1) as n_pos from s)
select c.score as threshold, cast(sum(pos) over w as bigint) as tp, cast(sum(neg) over w as bigint) as fp,
  sum(pos) over w / (sum(pos) over w + sum(neg) over w) as precision,
  case when p.n_pos > 0 then sum(pos) over w / p.n_pos end as recall
from c, p
window w as (order by c.score desc rows between unbounded preceding and current row)
"""

BEST_F1_THRESHOLD_SQL = f"""
select threshold, precision, recall, 2 * precision * recall / (precision + recall + 1e-8) as f1
from ({PRECISION_RECALL_CURVE_SQL}) c where recall is not null
order by f1 desc, threshold limit 1
"""

APPLY_THRESHOLD_SQL = f"""
with s as ({_STANDIN_SCORES}),
t as (select coalesce((select threshold from ({BEST_F1_THRESHOLD_SQL}) b), 0.5) as t)
select s.customer_unique_id, s.y, s.score, cast(case when s.score > t.t then 1 else 0 end as integer) as prediction
from s, t
"""

ROC_AUC_SQL = f"""
with s as ({_STANDIN_SCORES}),
pos as (select score from s where y = 1), neg as (select score from s where y = 0),
w as (select sum(case when pos.score > neg.score then 1.0 when pos.score = neg.score then 0.5 else 0.0 end) as wins
      from pos, neg)
select cast((select count(*) from pos) as bigint) as n_pos, cast((select count(*) from neg) as bigint) as n_neg,
  case when (select count(*) from pos) > 0 and (select count(*) from neg) > 0
       then w.wins / ((select count(*) from pos) * (select count(*) from neg)) end as auc
from w
"""

# -- cleaning audit, loading and star counts -----------------------------------------

_REQUIRED = {
    "shop_orders": ("order_delivered_carrier_date", "order_delivered_customer_date"),
    "order_reviews": ("review_id", "review_score", "review_creation_date", "review_answer_timestamp",
                      "review_comment_message"),
    "products": ("product_category_name", "product_name_lenght", "product_description_lenght", "product_photos_qty"),
}


def _audit_row(table: str) -> str:
    types = dict(_SCHEMAS[table])
    if table == "geolocation":
        return (f"select 'geolocation' as table_name, cast(count(*) as bigint) as rows_in, "
                f"cast(count(*) - count(distinct geolocation_zip_code_prefix) as bigint) as duplicates_removed, "
                f"cast(0 as bigint) as missing_removed, cast(count(distinct geolocation_zip_code_prefix) as bigint) as rows_out "
                f"from geolocation")
    req = _REQUIRED.get(table, ())
    miss = " or ".join(_missing(c) if types[c] == "string" else f"{c} is null" for c in req) or "false"
    return (f"select '{table}' as table_name, cast((select count(*) from {table}) as bigint) as rows_in, "
            f"cast((select count(*) from {table}) - count(*) as bigint) as duplicates_removed, "
            f"cast(count(*) filter (where {miss}) as bigint) as missing_removed, "
            f"cast(count(*) filter (where not ({miss})) as bigint) as rows_out "
            f"from (select distinct * from {table}) d")


CLEANING_AUDIT_SQL = "\nunion all\n".join(_audit_row(t) for t in _SCHEMAS)

CLEAN_RAW_TABLES_SQL = CLEANING_AUDIT_SQL

LOAD_TYPED_TABLES_SQL = f"select table_name, rows_out as rows_loaded from ({CLEANING_AUDIT_SQL}) a"

BUILD_STAR_SCHEMA_SQL = f"""
select 'dim_customer' as table_name, cast(count(*) as bigint) as row_count
from (select distinct customer_id, customer_unique_id, customer_city, customer_state from customers) c
union all select 'dim_order', cast(count(*) as bigint) from ({DIM_ORDER_SQL}) x
union all select 'dim_products', cast(count(*) as bigint) from ({DIM_PRODUCTS_SQL}) x
union all select 'dim_reviews', cast(count(*) as bigint) from ({DIM_REVIEWS_SQL}) x
union all select 'dim_sellers', cast(count(*) as bigint) from ({DIM_SELLERS_SQL}) x
union all select 'dim_time', cast(count(*) as bigint) from ({DIM_TIME_SQL}) x
union all select 'fact_payments', cast(count(*) as bigint) from ({FACT_PAYMENTS_SQL}) x
union all select 'fact_sales', cast(count(*) as bigint) from ({FACT_SALES_SQL}) x
"""

ASSIGN_LABELLED_BINS_SQL = f"""
select customer_unique_id, payment_installments,
  case when payment_installments between 0 and 5 then '0-5' when payment_installments between 6 and 11 then '6-11'
       when payment_installments between 12 and 17 then '12-17' when payment_installments between 18 and 24 then '18-24'
  end as bin_label
from ({FIRST_ORDER_PAYMENT_SQL}) p
"""


def _fourier_sql(period: float, order: int) -> str:
    terms = []
    for k in range(1, order + 1):
        terms += [f"sin(2 * pi() * {k} * d / {period})", f"cos(2 * pi() * {k} * d / {period})"]
    return "[" + ", ".join(terms) + "]"


FORECAST_BASIS_SQL = f"""
with s as ({REVENUE_SERIES_SQL}),
b as (select min(ds) as t0, max(ds) as t1, count(*) as n, floor(0.8 * count(*)) as h,
        least(25, floor(0.8 * count(*)) - 1) as c from s),
r as (select ds, row_number() over (order by ds) - 1 as i from s),
j as (select unnest(generate_series(1, cast(c as bigint))) as j from b where c > 0),
cp as (select coalesce(list(cast(r.ds - b.t0 as double) / greatest(b.t1 - b.t0, 1) order by j.j), []) as cps
       from j, b, r where r.i = round_even(j.j * (b.h - 1) / b.c, 0)),
x as (select s.ds, cast(s.ds - b.t0 as double) / greatest(b.t1 - b.t0, 1) as t,
        cast(s.ds - date '1970-01-01' as double) as d, cp.cps from s, b, cp)
select ds, t, list_transform(cps, lambda v: greatest(t - v, 0)) as ramps,
  {_fourier_sql(365.25, 10)} as yearly, {_fourier_sql(7.0, 3)} as weekly
from x
"""

REPEAT_RATE_BY_MONTH_SQL = f"""
select cast(month(f.t0_order_date) as integer) as month, cast(count(*) as bigint) as n, avg(l.y_repeat_90d) as repeat_rate,
  avg(l.y_repeat_90d) - case when count(*) > 1 then 1.96 * stddev_samp(l.y_repeat_90d) / sqrt(count(*)) end as ci_low,
  avg(l.y_repeat_90d) + case when count(*) > 1 then 1.96 * stddev_samp(l.y_repeat_90d) / sqrt(count(*)) end as ci_high
from ({FIRST_ORDER_SQL}) f join ({REPEAT_PURCHASE_LABEL_SQL}) l on f.customer_unique_id = l.customer_unique_id
where f.t0_order_date is not null group by 1
"""

REPEAT_RATE_TOP_CATEGORIES_SQL = f"""
select i.top_category_by_priciest_item as category, cast(count(*) as bigint) as n, avg(l.y_repeat_90d) as repeat_rate
from ({FIRST_ORDER_ITEMS_SQL}) i join ({REPEAT_PURCHASE_LABEL_SQL}) l on i.customer_unique_id = l.customer_unique_id
group by 1 order by n desc, category limit 15
"""

FIRST_GMV_SQL = f"""
select f.customer_unique_id, cast((select sum(cast(i.price as decimal(10,2)) + cast(i.freight_cost as decimal(10,2)))
  from ({CLEAN_ORDER_ITEMS_SQL}) i where i.order_id = f.t0_order_id) as decimal(20,2)) as first_gmv
from ({FIRST_ORDER_SQL}) f
"""

SELLER_MONTHLY_TREND_SQL = f"""
with s as (select *, strftime(date, '%Y-%m') as month from ({FACT_SALES_SQL}) x where date is not null),
o as (select distinct seller_id, month, order_id, order_delivered_customer_date as d, order_estimated_delivery_date as e
      from s where order_delivered_customer_date is not null and order_estimated_delivery_date is not null)
select s.seller_id, s.month, cast(count(*) as bigint) as n_lines, cast(sum(s.price) as decimal(20,2)) as revenue,
  (select avg(case when d > e then 1.0 else 0.0 end) from o
   where o.seller_id is not distinct from s.seller_id and o.month = s.month) as late_share
from s group by s.seller_id, s.month
"""

REVIEW_RESPONSE_BY_SELLER_SQL = f"""
with r as (select distinct review_id, order_id, {_ts('review_creation_date')} as a, {_ts('review_answer_timestamp')} as b
           from order_reviews),
i as (select distinct order_id, seller_id from order_items)
select i.seller_id, cast(count(*) as bigint) as n_reviews, avg(floor(epoch(r.b - r.a) / 86400)) as avg_answer_days
from r join i on r.order_id = i.order_id where r.a is not null and r.b is not null group by i.seller_id
"""

# -- previews, links and cross-table checks --------------------------------------

PREVIEW_ROWS_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, '{c}' as column_name, {i + 1} as ordinal, (select cast({c} as varchar) from {t} limit 1) as value"
    for t, cols in _SCHEMAS.items() for i, (c, _) in enumerate(cols)
)


def _link(table: str, column: str, parent: str, parent_column: str) -> str:
    orphan = f"{column} is not null and not exists (select 1 from {parent} p where p.{parent_column} = t.{column})"
    return f"""
select '{table}' as table_name, '{column}' as column_name, '{parent}' as parent_table, count(*) as n_rows,
  count(*) - count({column}) as n_null,
  (select count(*) from {table} t where {orphan}) as n_orphans,
  (select count(distinct {column}) from {table} t where {orphan}) as n_missing_keys
from {table}
"""


CHECK_TABLE_LINKS_SQL = "union all".join((
    _link("shop_orders", "customer_id", "customers", "customer_id"),
    _link("order_items", "order_id", "shop_orders", "order_id"),
    _link("order_payments", "order_id", "shop_orders", "order_id"),
    _link("order_reviews", "order_id", "shop_orders", "order_id"),
    _link("order_items", "product_id", "products", "product_id"),
    _link("order_items", "seller_id", "sellers", "seller_id"),
    _link("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    _link("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
))

CLEAN_BY_CUSTOM_RECIPE_SQL = f"""
select order_id, cast(order_item_id as varchar) as order_item_id, seller_id,
  {_ts('shipping_limit_date')} as shipping_limit_date, cast(price as double) as price, freight_value <> 0 as has_freight
from (select distinct * from order_items) i
where not {_missing('shipping_limit_date')}
"""

ITEM_COST_LETTER_VALUES_SQL = f"""
with w as materialized (select * from ({WIDE_EXTENDED_SQL}) x),
v as (
  select 'price' as measure, product_category_name as group_value, cast(price as double) as cost from w
  union all select 'freight_value', cast(review_score as varchar), cast(freight_value as double) from w),
g as (select measure, group_value, count(*) as n, list(cost order by cost) as costs from v
      where group_value is not null and cost is not null group by all),
lv as (select *, unnest(generate_series(1, cast(greatest(1, length(bin(n)) - 4) as bigint))) as level from g),
x as (select *, pow(2, -(level + 1)) * (n - 1) as low, (1 - pow(2, -(level + 1))) * (n - 1) as high from lv)
select measure, group_value, cast(level as integer) as level,
  costs[cast(floor(low) as bigint) + 1]
    + (costs[cast(ceil(low) as bigint) + 1] - costs[cast(floor(low) as bigint) + 1]) * (low - floor(low)) as lower,
  costs[cast(floor(high) as bigint) + 1]
    + (costs[cast(ceil(high) as bigint) + 1] - costs[cast(floor(high) as bigint) + 1]) * (high - floor(high)) as upper
from x
"""

COHORT_RETENTION_SQL = f"""
with o as (select customer_unique_id as person, coalesce(order_approved_at, order_purchase_timestamp) as t
           from ({ORDERS_WITH_PERSON_SQL}) x where coalesce(order_approved_at, order_purchase_timestamp) is not null),
f as (select person, min(t) as t0 from o group by 1),
s as (select strftime(t0, '%Y-%m') as cohort, count(*) as cohort_size from f group by 1),
r as (select strftime(t0, '%Y-%m') as cohort, datediff('month', t0, t) as month_offset, count(distinct coalesce(o.person, '')) as n_people
      from o join f on o.person is not distinct from f.person group by 1, 2)
select r.cohort, cast(month_offset as integer) as month_offset, n_people, cohort_size, n_people / cohort_size as retention
from r join s on r.cohort = s.cohort
"""

RECONCILE_PAYMENTS_SQL = """
with i as (select order_id, sum(price + freight_value) as v from (select distinct * from order_items) x group by 1),
p as (select order_id, sum(payment_value) as v from (select distinct * from order_payments) x group by 1)
select coalesce(i.order_id, p.order_id) as order_id, i.v as items_value, p.v as paid_value,
  coalesce(p.v, 0) - coalesce(i.v, 0) as difference
from i full join p on i.order_id = p.order_id
where i.v is distinct from p.v
"""

CATEGORIES_BOUGHT_TOGETHER_SQL = f"""
with oc as materialized (
  select distinct s.order_id, p.product_category_name as c from ({FACT_SALES_SQL}) s
  join ({CLEAN_PRODUCTS_SQL}) p on p.product_id = s.product_id where p.product_category_name is not null),
one as (select c, count(*) as n from oc group by 1),
two as (select a.c as a, b.c as b, count(*) as n from oc a join oc b on a.order_id = b.order_id and a.c < b.c group by 1, 2)
select two.a as category_a, two.b as category_b, two.n as n_orders, two.n / x.n as confidence_ab, two.n / y.n as confidence_ba,
  two.n * (select count(distinct order_id) from oc) / (x.n * y.n) as lift
from two join one x on x.c = two.a join one y on y.c = two.b
"""

CUSTOMER_RFM_SCORES_SQL = f"""
with o as (select customer_unique_id, order_id, max(coalesce(order_approved_at, order_purchase_timestamp)) as t
           from ({ORDERS_WITH_PERSON_SQL}) w where coalesce(order_approved_at, order_purchase_timestamp) is not null group by 1, 2),
p as (select o.customer_unique_id, max(o.t) as latest, count(*) as n_orders, coalesce(sum(t.order_payment_value), 0) as total_paid
      from o left join ({ORDER_PAYMENT_TOTALS_SQL}) t on o.order_id = t.order_id group by 1),
r as (select *, cast(floor(epoch((select max(t) from o) - latest) / 86400) as bigint) as recency_days from p)
select customer_unique_id, recency_days, cast(n_orders as bigint) as n_orders, cast(total_paid as decimal(20,2)) as total_paid,
  cast(1 + (5 * (rank() over (order by recency_days desc) - 1)) // count(*) over () as integer) as recency_score,
  cast(1 + (5 * (rank() over (order by n_orders) - 1)) // count(*) over () as integer) as frequency_score,
  cast(1 + (5 * (rank() over (order by total_paid) - 1)) // count(*) over () as integer) as value_score
from r
"""
