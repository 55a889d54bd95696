"""Shared test data and pure-Python reference implementations."""
