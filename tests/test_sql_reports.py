"""Check that every report with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from tests.support.compare import assert_same_rows
from tickloom.catalog import load_reference_sql, discover_reports

REPORTS_WITH_SQL = {
    name: report
    for name, report in discover_reports().items()
    if load_reference_sql(report)
}


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_reference_sql(spark, tables, name):
    actual = REPORTS_WITH_SQL[name](spark, tables.path)
    expected = tables.sql(load_reference_sql(REPORTS_WITH_SQL[name]))
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)
