"""Datasets for the dashboard and the static report."""
