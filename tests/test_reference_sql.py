"""Every exact query against its DuckDB reference SQL, on a small scale and on the odd tables.

The odd tables hold nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from shopstream.plans import batch
from shopstream.plans.reference_sql import REFERENCE_SQL
from tests.oracle import compare

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, data_root, dataset, name):
    data_dir = f"{data_root}/{dataset}"
    df = getattr(batch, name)(spark, data_dir)
    ok, message = compare(df, REFERENCE_SQL[name], data_dir)
    assert ok, message
