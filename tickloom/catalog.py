"""Report discovery. A report is a public function whose first parameters are `spark` and `data_dir`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickloom import plans, producer, streaming

Report = Callable[[SparkSession, str], DataFrame]


def discover_reports() -> dict[str, Report]:
    reports = {}
    for package in (producer, streaming, plans):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                has_report_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if (
                    has_report_signature
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    reports[name] = function
    return reports


def load_reference_sql(function: Callable, name: str | None = None) -> str | None:
    """Load the DuckDB SQL in `<name>.sql` next to the function's module, or return None if it is missing.

    `name` defaults to the function's name.
    """
    path = Path(inspect.getfile(function)).with_name(f"{name or function.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
