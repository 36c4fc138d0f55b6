"""Preparation of modelling tables from raw tables."""
