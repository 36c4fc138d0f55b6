"""Nearest-neighbour search and missing-value imputation."""
