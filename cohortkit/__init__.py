"""cohortkit: customer analytics and statistical learning on Spark DataFrames.

Sub-packages:

* ``sources``   - readers for Parquet tables and text inputs (CSV, session lines, training logs)
* ``functions`` - column expressions (cleaning, hashing, tokenising) and small numeric helpers
* ``operators`` - reusable DataFrame operators (statistics, encoders, Markov chains, models)
* ``plans``     - whole analytic jobs, each a function ``(spark, root) -> DataFrame``
* ``streaming`` - incremental ingest jobs that survive restarts
"""

__version__ = "0.1.0"
