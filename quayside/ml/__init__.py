"""Prediction, forecasting, segmentation and recommendation models trained on order data."""
