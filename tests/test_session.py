"""Test jobs that run this library's Python code on workers in a caller-provided SparkSession."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import spokewise
from spokewise.dispatch.neighbours import pickup_dropoff_matching
from spokewise.dispatch.routes import truck_routes

DRIVER_SCRIPT = """
import sys
from importlib import import_module

from pyspark.sql import SparkSession

root, module, job, data_dir = sys.argv[1:]
sys.path.insert(0, root)
settings = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2"}
spark = SparkSession.builder.master("local[2]").config(map=settings).getOrCreate()
assert getattr(import_module(module), job)(spark, data_dir).collect()
"""


@pytest.mark.parametrize("job", [truck_routes, pickup_dropoff_matching])
def test_local_workers_import_package_without_installation(sample_dir, tmp_path, job):
    args = [
        Path(spokewise.__file__).parents[1],
        job.__module__,
        job.__name__,
        sample_dir,
    ]
    result = subprocess.run(
        [sys.executable, "-c", DRIVER_SCRIPT, *args],
        cwd=tmp_path,
        env={name: value for name, value in os.environ.items() if name != "PYTHONPATH"},
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr
