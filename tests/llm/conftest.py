import re

import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture
def assert_native(monkeypatch, capsys):
    """Assert that the plans of a result and its materialized intermediates have no Python UDFs or cross joins."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(writer, path):
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    def check_plans(result):
        capsys.readouterr()
        for df in (*written_dfs, result):
            df.explain()
        assert not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
        )
        return result

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return check_plans
