"""Each job equals its reference SQL (run by DuckDB) on the sf0.01 and odd tables."""

from __future__ import annotations

import pandas as pd
import pytest

from barlab import jobs
from barlab.reference_sql import reference_sql, reference_sql_names
from tests.frames import assert_same_rows, duckdb_result

NAMES = reference_sql_names()


def _keys(df: pd.DataFrame) -> list[str]:
    exact = [c for c in df.columns if not pd.api.types.is_float_dtype(df[c])]
    return exact + [c for c in df.columns if c not in exact]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, folder_name, request):
    folder = request.getfixturevalue("sf001" if folder_name == "sf0.01" else "odd")
    actual = getattr(jobs, name)(spark, folder).toPandas()
    expected = duckdb_result(folder, reference_sql(name))
    expected = expected[[c for c in actual.columns if c in expected.columns] + [c for c in expected.columns if c not in actual.columns]]
    assert_same_rows(actual, expected, rel=1e-9, keys=_keys(actual))
