"""Tests for running SQL over DataFrames registered as temporary views."""

import pytest
from pyspark.errors import AnalysisException

from forecourt.sources.views import run_sql_with_views
from tests.comparing import collect_sorted_rows


def test_temp_views_are_scoped_to_statement_and_existing_views_are_restored(spark):
    session = spark.newSession()
    session.range(7, 8).createTempView("mine")
    views = {"mine": session.range(3), "other": session.range(2, 5)}
    joined_df = run_sql_with_views(
        session, "SELECT * FROM mine JOIN other USING (id)", **views
    )
    assert collect_sorted_rows(joined_df) == [(2,)]
    with pytest.raises(AnalysisException):
        run_sql_with_views(session, "SELECT nothing FROM other", **views)
    assert collect_sorted_rows(session.table("mine")) == [(7,)]
    assert not session.catalog.tableExists("other")
