"""Forecasting, risk scoring, recommendation and segmentation models trained on Spark."""
