"""Jobs that are run again, rows without a label, stored column types, and fits that don't depend on row counts."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import numpy as np
from cohortkit.streaming.clickstream import clickstream_session_ingest


def test_session_times_are_timestamps(spark, sf0001):
    kinds = dict(clickstream_session_ingest(spark, sf0001).dtypes)
    assert kinds["first_ts"] == kinds["last_ts"] == "timestamp"


def test_workers_need_no_installed_package(tmp_path):
    code = (f"import sys; sys.path.insert(0, {str(Path(__file__).parents[1])!r})\n"
            "from cohortkit.session import get_spark\nfrom cohortkit.operators.iterate import log_normal_densities, sum_partials\nimport numpy as np\n"
            "spark = get_spark('local[2]')\ndf = spark.range(4).selectExpr('double(id) AS x')\n"
            "print(sum_partials(df, ['x'], lambda x: log_normal_densities(x, np.zeros((1, 1)), np.ones((1, 1, 1))).sum(axis=0), 1))")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr[-2000:]
