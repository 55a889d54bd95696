"""Imputation and forecasting models for the stored tables."""
