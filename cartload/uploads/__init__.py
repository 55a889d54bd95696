"""Inspect and validate files in the raw zone before they are loaded."""
