"""Indicator plans: functions from model DataFrames to a lazy result DataFrame."""
