"""Queries whose rule depends on file order (first row per key) checked
against DuckDB reading the same files with their row numbers."""

from __future__ import annotations

import pytest

from bazaar.plans import sales
from bazaar.plans import text as text_jobs
from bazaar.plans import warehouse
from bazaar.plans.oracle_sql import CLEAN_ORDER_ITEMS_SQL, CLEAN_ORDERS_SQL
from tests.compare import assert_same, duck

TS = "try_strptime({c}, '%Y-%m-%d %H:%M:%S')"


def _geo(d):
    return f"""
select geolocation_zip_code_prefix,
  try_cast(nullif(replace(trim(geolocation_lat), ',', '.'), '') as decimal(33,30)) as geolocation_lat,
  try_cast(nullif(replace(trim(geolocation_lng), ',', '.'), '') as decimal(33,30)) as geolocation_lng,
  geolocation_city, geolocation_state
from (select *, row_number() over (partition by geolocation_zip_code_prefix order by file_row_number) as rn
      from read_parquet('{d}/geolocation.parquet', file_row_number = true)) g
where rn = 1
"""


def _keyed(d):
    return f"""
select review_id, order_id, cast(review_score as integer) as review_score, review_comment_title, review_comment_message,
  {TS.format(c='review_creation_date')} as review_creation_date,
  {TS.format(c='review_answer_timestamp')} as review_answer_timestamp
from (select *, row_number() over (partition by review_id order by file_row_number) as rn
      from read_parquet('{d}/order_reviews.parquet', file_row_number = true)) r
where rn = 1 and review_id is not null
"""


def _dataset(d):
    return f"""
select review_id, trim(review_comment_message, ' ') as text_pt,
  case when review_score in (1, 2) then 0 when review_score = 3 then 1 when review_score in (4, 5) then 2 end as label
from ({_keyed(d)}) k
where review_comment_message is not null and strlen(trim(review_comment_message, ' ')) >= 20
"""


def _normalized(d):
    return f"""
select review_id, t as text, label from (
  select review_id, regexp_replace(regexp_replace(text_pt, '[\\s\\p{{Z}}]+', ' ', 'g'), '^ | $', '', 'g') as t, label
  from ({_dataset(d)}) s) x
where t <> '' and label is not null
"""


def _length_stats(d):
    return f"""
with b as (select label, length(text) as chars, len(string_split(text, ' ')) as words from ({_normalized(d)}) n)
select label, cast(count(*) as bigint) as n,
  avg(chars) as chars_mean, case when count(*) > 1 then stddev_samp(chars) end as chars_std,
  cast(min(chars) as integer) as chars_min, quantile_cont(chars, 0.5) as chars_median, cast(max(chars) as integer) as chars_max,
  avg(words) as words_mean, case when count(*) > 1 then stddev_samp(words) end as words_std,
  cast(min(words) as integer) as words_min, quantile_cont(words, 0.5) as words_median, cast(max(words) as integer) as words_max
from b group by label
"""


def _top_words(d):
    return f"""
with w as (select label, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{Nd}}_]+')) as word
           from ({_normalized(d)}) n),
c as (select label, word, count(*) as n from w group by 1, 2),
r as (select label, word, n, row_number() over (partition by label order by n desc, word) as rank from c)
select label, cast(rank as integer) as rank, word, cast(n as bigint) as n from r where rank <= 20
"""


def _vocabulary(d):
    return f"""
with m as (select regexp_extract_all(text, ' ?(?:[\\p{{L}}\\p{{Nd}}_]+|[^ ])') as ms from ({_normalized(d)}) n),
t as (select unnest(list_transform(ms, lambda m, i: case when m[1] = ' ' then m[2:] when i > 1 then '##' || m else m end)) as token from m),
c as (select token, count(*) as n from t group by token having count(*) >= 2)
select cast(3 + row_number() over (order by n desc, token) as integer) as token_id, token, n from c
"""


def _dim_customer(d):
    return f"""
select distinct c.customer_id, c.customer_unique_id, c.customer_city, c.customer_state, g.geolocation_lat, g.geolocation_lng
from customers c left join ({_geo(d)}) g on c.customer_zip_code_prefix = g.geolocation_zip_code_prefix
"""


def _delivery_by_distance(d):
    lines = f"""
with g as (select geolocation_zip_code_prefix as zip, radians(cast(geolocation_lat as double)) as lat, radians(cast(geolocation_lng as double)) as lng
           from ({_geo(d)}) g where geolocation_lat between -90 and 90 and geolocation_lng between -180 and 180),
c as (select distinct * from customers), s as (select distinct * from sellers),
l as (select i.freight_cost, o.*, 12742 * asin(least(1, sqrt(pow(sin((b.lat - a.lat) / 2), 2)
        + cos(a.lat) * cos(b.lat) * pow(sin((b.lng - a.lng) / 2), 2)))) as km
      from ({CLEAN_ORDER_ITEMS_SQL}) i join ({CLEAN_ORDERS_SQL}) o on i.order_id = o.order_id
      left join c on o.customer_id = c.customer_id left join s on i.seller_id = s.seller_id
      left join g b on c.customer_zip_code_prefix = b.zip left join g a on s.seller_zip_code_prefix = a.zip)"""
    return f"""{lines}
select cast(floor(km / 100) * 100 as integer) as distance_km, count(*) as n_lines, avg(freight_cost) as avg_freight,
  avg(floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400)) as avg_delivery_days,
  avg(cast(order_delivered_customer_date > order_estimated_delivery_date as integer)) as late_share
from l group by 1
"""


CASES = [
    ("delivery_by_distance", sales.delivery_by_distance, _delivery_by_distance),
    ("clean_geolocation", warehouse.clean_geolocation, _geo),
    ("dim_customer", warehouse.dim_customer, _dim_customer),
    ("load_keyed_reviews", text_jobs.load_keyed_reviews, _keyed),
    ("sentiment_dataset", text_jobs.sentiment_dataset, _dataset),
    ("normalize_review_text", text_jobs.normalize_review_text, _normalized),
    ("text_length_stats", text_jobs.text_length_stats, _length_stats),
    ("learn_review_vocabulary", text_jobs.learn_review_vocabulary, _vocabulary),
    ("top_words_by_label", text_jobs.top_words_by_label, _top_words),
]


@pytest.mark.parametrize("sample", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_file_order_rules_match_duckdb(spark, request, sample, name, job, sql):
    data_dir = request.getfixturevalue(sample)
    assert_same(job(spark, data_dir), duck(data_dir), sql(data_dir))
