"""Reusable DataFrame operators: statistics, encoders, models."""
