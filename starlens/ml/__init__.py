"""Predicting a sale's product category: examples, models, metrics, tuning and scoring."""
