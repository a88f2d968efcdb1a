"""Stored state is found again by a later process."""

import os
import subprocess
import sys

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from airshed.sources.store import publish, read_published, work_dir
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate()
root = work_dir(spark, "state")
before = read_published(spark, root, "numbers")
print("FOUND", None if before is None else before.count())
publish(spark.range(7), root, "numbers")
"""


def test_a_second_process_finds_the_first_ones_table(scratch):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": repo + os.pathsep + os.environ.get("PYTHONPATH", "")}
    said = [
        subprocess.run([sys.executable, "-c", SCRIPT, scratch], env=env, capture_output=True, text=True, check=True).stdout
        for _ in range(2)
    ]
    assert ["FOUND None" in said[0], "FOUND 7" in said[1]] == [True, True]
