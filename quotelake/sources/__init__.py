"""Readers of landed API responses and of the warehouse tables."""
