"""Every named query with an expected-result statement equals it, row for row.

The statements are line-level DuckDB SQL; the Spark plans aggregate before joining,
so agreement checks the plan rewrites too. Both the smallest scale and the table
copy with nulls, repeats and dirty keys are used.
"""

import os

import pytest

from compare import assert_same_rows
from conftest import data_root, duck_for
from tillroll.plans import expected_sql, queries_with_sql
from tillroll.plans import queries as q

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", queries_with_sql())
def test_query_matches_expected_sql(spark, name, folder):
    root = os.path.join(data_root(), folder)
    if not os.path.isdir(root):
        pytest.skip(f"no table folder {folder}")
    result = getattr(q, name)(spark, root)
    con = duck_for(root)
    rel = con.sql(expected_sql(name))
    expected_cols = rel.columns
    want = rel.fetchall()
    assert result.columns == expected_cols
    assert_same_rows(result.collect(), want)
