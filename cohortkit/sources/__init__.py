"""Readers for the analytic tables and for text inputs."""

from cohortkit.sources.tables import read_table

__all__ = ["read_table"]
