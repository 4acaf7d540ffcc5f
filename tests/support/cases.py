"""Test cases that pair each query with its reference SQL."""

import pytest


def parametrize_queries(sql_module, *queries):
    """Run a test once per query, paired with the SQL constant of the same (upper-cased) name in `sql_module`."""
    cases = [
        pytest.param(
            query, getattr(sql_module, query.__name__.upper()), id=query.__name__
        )
        for query in queries
    ]
    return pytest.mark.parametrize(("query", "sql"), cases)
