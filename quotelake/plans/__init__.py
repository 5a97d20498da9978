"""Warehouse tables and the batch jobs that fill them."""
