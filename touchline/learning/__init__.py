"""Forecasting, scoring and segmentation models built on the source tables."""
