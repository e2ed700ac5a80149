"""Gradient-boosted tree models for rent, with categorical encodings and model persistence."""
