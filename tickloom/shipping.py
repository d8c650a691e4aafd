"""Serialize Python helpers so they can run on executors that do not have this package installed."""

import sys

from pyspark import cloudpickle


def pickle_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
