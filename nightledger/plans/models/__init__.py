"""Outlier detection models, with baselines fitted on stored transactions."""
