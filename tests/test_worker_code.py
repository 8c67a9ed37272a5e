"""Tests that Python worker code is pickled by value, so workers do not need the package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from wickwatch.kernels import clustering, paths, smoothing, tracks
from wickwatch.models import examples, scoring, tokens

UNPICKLE_WITHOUT_PACKAGE_SCRIPT = (
    "import pickle, sys; sys.modules['wickwatch'] = None; pickle.load(sys.stdin.buffer)"
)


def test_worker_code_unpickles_without_package_installed():
    members = [
        member
        for module in (clustering, paths, smoothing, tracks, examples, scoring, tokens)
        for member in vars(module).values()
        if getattr(member, "__module__", None) == module.__name__
    ]
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT],
        input=cloudpickle.dumps(members),
        check=True,
    )
