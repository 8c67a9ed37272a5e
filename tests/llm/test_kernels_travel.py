import importlib
import pkgutil
import subprocess
import sys

from pyspark import cloudpickle

from tests.test_worker_code import UNPICKLE_WITHOUT_PACKAGE_SCRIPT
from wickwatch.llm import kernels


def test_kernels_unpickle_without_package_installed():
    module_names = [
        module_info.name
        for module_info in pkgutil.iter_modules(
            kernels.__path__, f"{kernels.__name__}."
        )
    ]
    members = [
        member
        for module_name in module_names
        for member in vars(importlib.import_module(module_name)).values()
        if getattr(member, "__module__", None) == module_name
    ]
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT],
        input=cloudpickle.dumps(members),
        check=True,
    )
