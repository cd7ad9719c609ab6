"""Whole analytic jobs, each a function ``(spark, root) -> DataFrame``."""
