"""Composed plans: the shared model of a load, pipelines, reports and SQL functions."""
