"""Check that task helpers can be unpickled on executors where this package cannot be imported."""

import subprocess
import sys

from pyspark import cloudpickle

from tickloom.operators import components, correlation
from tickloom.plans.topics import drift, salvage
from tickloom.sources.http import HttpApi

LOAD_WITHOUT_PACKAGE = (
    "import pickle, sys; sys.modules['tickloom'] = None; pickle.load(sys.stdin.buffer)"
)


def test_task_helpers_are_pickled_by_value():
    helpers = [
        components._find_local_roots,
        components._buffer_batches,
        correlation._correlate_block,
        drift._profile_deep_payloads,
        salvage.leading_elements,
        HttpApi(),
    ]
    subprocess.run(
        [sys.executable, "-c", LOAD_WITHOUT_PACKAGE],
        input=cloudpickle.dumps(helpers),
        check=True,
    )
