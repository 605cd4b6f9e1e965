"""Fitting forests, linear models and k-means."""
