"""Streaming loads over the landing zone."""
