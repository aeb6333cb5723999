"""Forecasting, scoring and segmentation models trained on spend and customer history."""
