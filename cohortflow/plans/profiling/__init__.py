"""Descriptive reports on the cohort."""
