"""Supervised models, model comparison and hyperparameter tuning."""
