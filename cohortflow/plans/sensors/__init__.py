"""Jobs for wrist-sensor time series."""
