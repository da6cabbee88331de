"""Drift checks on scoring features and monitoring of the forecast log."""
