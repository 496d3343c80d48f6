"""Readers of landed API responses and of the warehouse, and database export."""
