"""Profiles and distribution summaries match their reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from bazaar.plans import customers, oracle_sql as q, profiling
from tests.compare import assert_same, duck

CASES = [
    ("table_overview", profiling.table_overview, q.TABLE_OVERVIEW_SQL),
    ("null_counts", profiling.null_counts, q.NULL_COUNTS_SQL),
    ("duplicate_count", profiling.duplicate_count, q.DUPLICATE_COUNT_SQL),
    ("null_patterns", profiling.null_patterns, q.NULL_PATTERNS_SQL),
    ("negative_check", profiling.negative_check, q.NEGATIVE_CHECK_SQL),
    ("describe_numeric", profiling.describe_numeric, q.DESCRIBE_NUMERIC_SQL),
    ("distinct_values", profiling.distinct_values, q.DISTINCT_VALUES_SQL),
    ("price_histogram", profiling.price_histogram, q.PRICE_HISTOGRAM_SQL),
    ("density_curve", profiling.density_curve, q.DENSITY_CURVE_SQL),
    ("box_stats", profiling.box_stats, q.BOX_STATS_SQL),
    ("correlation_matrix", profiling.correlation_matrix, q.CORRELATION_MATRIX_SQL),
    ("repeat_purchase_features", customers.repeat_purchase_features, q.REPEAT_PURCHASE_FEATURES_SQL),
]


@pytest.mark.parametrize("sample", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, sample, name, job, sql):
    data_dir = request.getfixturevalue(sample)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
