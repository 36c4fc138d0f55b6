"""Outlier and sparse data removal."""
