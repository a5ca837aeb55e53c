"""Every query with an independent SQL statement agrees with it.

Run on the smallest generated tables and on the small table set that holds
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest
from conftest import data_dir
from frames import diff_frames
from oracle_cases import CASES, duckdb_for


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    base = data_dir(folder)
    fn, sql = CASES[name]
    actual = fn(spark, base).toPandas()
    expected = duckdb_for(base).execute(sql).df()
    # The reconciliation difference is a difference of two large sums taken
    # in different orders, so it is only zero within rounding.
    rel = 1e-6 if name == "settlement_reconciliation" else 1e-9
    msg = diff_frames(actual, expected, rel=rel)
    assert msg is None, f"{name} on {folder}: {msg}"
