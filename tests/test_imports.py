"""Importing the library starts no Spark session and needs none."""

import pkgutil
import subprocess
import sys

import spindle


def test_every_module_imports_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(spindle.__path__, "spindle.")]
    code = (
        "import importlib, sys\n"
        f"for n in {names!r}: importlib.import_module(n)\n"
        "from pyspark import SparkContext\n"
        "sys.exit(0 if SparkContext._active_spark_context is None else 3)\n"
    )
    result = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300)
    assert result.returncode == 0, result.stderr[-2000:]
    assert len(names) > 20
