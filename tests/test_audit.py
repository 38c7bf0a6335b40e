import os

import pytest

from capwarden.plans import audit, statements as R


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def root(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


CASES = [
    (audit.run_profile_shape, R.PROFILE_SHAPE_SQL),
    (audit.run_profile_nulls, R.PROFILE_NULLS_SQL),
    (audit.run_top_null_columns, R.TOP_NULL_COLUMNS_SQL),
    (audit.run_profile_duplicates, R.PROFILE_DUPLICATES_SQL),
    (audit.run_dedup_exact, R.DEDUP_EXACT_SQL),
    (audit.run_check_primary_key, R.CHECK_PRIMARY_KEY_SQL),
    (audit.run_check_foreign_keys, R.CHECK_FOREIGN_KEYS_SQL),
    (audit.run_row_counts, R.ROW_COUNTS_SQL),
    (audit.run_check_column_bounds, R.CHECK_COLUMN_BOUNDS_SQL),
    (audit.run_quality_gate, R.QUALITY_GATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_statements(spark, root, job, sql):
    from tests.compare import assert_same
    assert_same(job(spark, root), root, sql)
