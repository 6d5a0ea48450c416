"""Learners, out-of-fold stacking and the two-stage price forecaster."""
