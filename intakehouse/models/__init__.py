"""Prediction and estimation models, retrained on warehouse data on every call."""
