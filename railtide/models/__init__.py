"""Delay prediction: feature engineering, the three member models, their weighted ensemble, and scoring."""
