"""Helpers for inspecting a DataFrame's physical plan."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def get_shuffle_keys(df: DataFrame) -> list[tuple[str, ...]]:
    """Return the key columns of each shuffle in the physical plan of `df`, last shuffle first."""
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return [
        tuple(re.findall(r"(\w+)#\d+", line))
        for line in re.findall(r"\bExchange .*", plan.getvalue())
    ]
