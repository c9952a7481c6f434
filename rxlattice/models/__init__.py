"""Prediction and clustering models trained on publication and sales data."""
