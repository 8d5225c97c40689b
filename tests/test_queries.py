"""Test every catalog query against its reference SQL on stored, edge-case and empty tables."""

from __future__ import annotations

import pytest

from changetide.operators.sequences import SLICE_ROWS_SETTING
from changetide.plans.catalog import build_catalog
from changetide.session import session_settings
from tests.compare import assert_matches_sql

QUERIES = build_catalog()
WITH_SQL = [name for name, query in QUERIES.items() if query.sql]

# The result does not depend on the trigger interval, so shorten it to avoid a 30-second wait.
QUERY_ARGUMENTS = {"live_trigger_revisions": {"interval": 1}}

# These queries return no rows on the smaller tables, so the comparison would pass trivially there.
RARE_RESULT_QUERIES = {"cross_wiki_sprees"}


def run(spark, name, folder):
    return QUERIES[name].run(spark, folder, **QUERY_ARGUMENTS.get(name, {}))


@pytest.mark.parametrize("name", WITH_SQL)
def test_stored_tables(spark, data_dir, larger_dir, name):
    folder = larger_dir if name in RARE_RESULT_QUERIES else data_dir
    assert assert_matches_sql(run(spark, name, folder), QUERIES[name].sql, folder) > 0


@pytest.mark.parametrize("name", WITH_SQL)
def test_edge_case_rows_with_sliced_hot_keys(spark, awkward_dir, name):
    with session_settings(spark, {SLICE_ROWS_SETTING: "16"}):
        assert_matches_sql(
            run(spark, name, awkward_dir), QUERIES[name].sql, awkward_dir
        )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_dir, name):
    result_df = run(spark, name, empty_dir)
    if QUERIES[name].sql:
        assert_matches_sql(result_df, QUERIES[name].sql, empty_dir)
    else:
        assert result_df.collect() == []
