"""Fitting models and predicting totals and classes."""
