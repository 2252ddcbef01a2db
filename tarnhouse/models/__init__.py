"""Forecasting, segmentation and classification models trained on the Silver tables."""
