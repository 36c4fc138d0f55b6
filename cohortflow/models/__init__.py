"""Regressors and classifiers for DataFrames with named feature columns."""
