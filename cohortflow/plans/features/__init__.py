"""Derived features per participant."""
